"""Many disbursement files at once: their entries, lines and checks, and the division of a batch over files.

A file is named by ``file_no``. Its entries are numbered from 1 by the smallest claim id of their
provider, and its control records cover its own entries only.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, fields

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimflow.functions import ach
from claimflow.functions.money import to_cents
from claimflow.operators.claims import first_bank_row
from claimflow.operators.common import global_row_number
from claimflow.operators.disbursement import failed_checks

# Characters of a file's lines by their first character: the batch control line is one longer than the others.
LINE_WIDTHS = {"1": 94, "5": 94, "6": 77, "8": 95, "9": 94}
PART_ROWS = 100_000  # claims that are checked against a file's limits as one
STATE = "file_no long, entries long, total long, provider string, entry long"


def recorded_entries(payments: DataFrame, provider_bank: DataFrame) -> DataFrame:
    """Every batch date's providers with the total of all their recorded payments, whatever their status.

    ``left_out`` tells why a provider can't be in the file (NO_NPI, NO_BANK_ROW or the rendering checks
    that fail) and is null for those that are; these have their ``entry_seq``. Payments are added up
    before anything is joined or numbered, so at most one row per date and provider moves.
    """
    totals = payments.groupBy(F.col("payment_batch_date").alias("batch_date"), "provider_npi").agg(
        F.sum("final_payment_amount_usd").alias("total_amount"), F.count(F.lit(1)).alias("claim_count"),
        F.min("claim_id").alias("first_claim_id"))
    banked = totals.join(first_bank_row(provider_bank).withColumn("_banked", F.lit(True)), "provider_npi", "left")
    routing, account = F.col("provider_routing_number"), F.col("provider_account_number")
    problems = F.array_join(failed_checks(routing, account, F.col("total_amount")), ",")
    left_out = (F.when(F.col("provider_npi").isNull(), "NO_NPI").when(F.col("_banked").isNull(), "NO_BANK_ROW")
                .when(problems != "", problems))
    # A date has at most as many rows here as there are providers.
    in_file = Window.partitionBy("batch_date", F.col("left_out").isNull()).orderBy("first_claim_id")
    return banked.withColumn("left_out", left_out).select(
        "batch_date", "provider_npi", routing.alias("routing_number"), account.alias("account_number"), "total_amount",
        "claim_count", F.when(F.col("left_out").isNull(), F.row_number().over(in_file)).alias("entry_seq"), "left_out")


def lines_of_files(entries: DataFrame, company_id: str = ach.COMPANY_ID,
                   company_name: str = ach.COMPANY_NAME) -> DataFrame:
    """``entries`` (file_no, batch_date, entry_seq, routing_number, account_number, total_amount) to the
    lines of their files: (file_no, line_no, line)."""
    cents, d = to_cents(F.col("total_amount")), F.col("batch_date")
    rows = entries.select("file_no", (F.col("entry_seq") + 2).cast("long").alias("line_no"), ach.entry_line(
        F.col("routing_number"), F.col("account_number"), cents, F.col("entry_seq"), company_id).alias("line"))
    totals = entries.groupBy("file_no", "batch_date").agg(F.count(F.lit(1)).alias("n"), F.sum(cents).cast("long").alias("cents"))
    n, total = F.col("n"), F.col("cents")
    around = [(F.lit(1), ach.file_header(d, company_id, company_name)), (F.lit(2), ach.batch_header(d, company_id, company_name)),
              (n + 3, ach.batch_control(n, total, company_id)), (n + 4, ach.file_control(n, total))]
    others = totals.select("file_no", F.inline(F.array(*[
        F.struct(at.cast("long").alias("line_no"), line.alias("line")) for at, line in around])))
    return rows.unionByName(others)


def file_faults(lines: DataFrame) -> DataFrame:
    """One row per file whose lines, read back as (file_name, line_no, line), don't add up.

    Checks every line's width and place, and both control records' count and cents against the entries.
    """
    kind, line_no = F.substring("line", 1, 1), F.col("line_no")
    width = F.create_map(*[F.lit(x) for pair in LINE_WIDTHS.items() for x in pair])[kind]

    def number(start: int, length: int, of: str) -> F.Column:
        return F.when(kind == of, F.substring("line", start, length).cast("long"))

    found = lines.groupBy("file_name").agg(
        F.count_if((F.length("line") != width) | width.isNull()).alias("wrong_widths"),
        F.count_if(kind == "6").alias("entries"), F.coalesce(F.sum(number(30, 10, "6")), F.lit(0)).alias("cents"),
        F.count_if((kind == "6") & (number(71, 7, "6") != line_no - 2)).alias("wrong_places"),
        F.array_join(F.transform(F.array_sort(F.collect_list(F.when(kind != "6", F.struct("line_no", kind.alias("k"))))),
                                 lambda x: x["k"]), "").alias("others"),
        F.max(number(10, 6, "8")).alias("batch_entries"), F.max(number(16, 12, "8")).alias("batch_cents"),
        F.max(number(20, 8, "9")).alias("file_entries"), F.max(number(28, 12, "9")).alias("file_cents"))
    right = ((F.col("wrong_widths") + F.col("wrong_places") == 0) & (F.col("others") == "1589")
             & (F.col("entries") == F.col("batch_entries")) & (F.col("entries") == F.col("file_entries"))
             & (F.col("cents") == F.col("batch_cents")) & (F.col("cents") == F.col("file_cents")))
    return found.filter(~F.coalesce(right, F.lit(False)))


@dataclass(frozen=True)
class Limits:
    """What one file holds: entries, characters of an entry's cents and of the file's total."""

    entries: int = ach.MAX_ENTRIES
    entry_width: int = ach.AMOUNT_WIDTH
    total_width: int = ach.TOTAL_WIDTH


def fits(cents: int, width: int) -> bool:
    return -10 ** (width - 1) < cents < 10 ** width


@dataclass(frozen=True)
class OpenFile:
    """The file that claims are being added to: its number, entries, total, and last provider's entry."""

    file_no: int = 1
    entries: int = 0
    total: int = 0
    provider: str | None = None
    entry: int = 0

    def add(self, provider: str, cents: int, limits: Limits) -> OpenFile | None:
        """The file with one more claim; None if it doesn't fit."""
        entry = cents + (self.entry if self.entries and provider == self.provider else 0)
        entries = self.entries + (not self.entries or provider != self.provider)
        total = self.total + cents
        if entries > limits.entries or not fits(entry, limits.entry_width) or not fits(total, limits.total_width):
            return None
        return OpenFile(self.file_no, entries, total, provider, entry)


def fill(state: OpenFile, providers: list, cents: list, limits: Limits) -> tuple[OpenFile, list[int | None]]:
    """Add claims in order, opening the next file when one doesn't fit. Their file numbers are null where
    not even an empty file could take them."""
    numbers: list[int | None] = []
    for provider, amount in zip(providers, cents, strict=True):
        if not (fits(amount, limits.entry_width) and fits(amount, limits.total_width)):
            numbers.append(None)
            continue
        state = state.add(provider, amount, limits) or OpenFile(state.file_no + 1).add(provider, amount, limits)
        numbers.append(state.file_no)
    return state, numbers


@dataclass(frozen=True)
class Stretch:
    """What a run of claims in order adds to a file: enough to tell whether it fits as a whole.

    ``first`` and ``last`` are its outer providers. A provider's claims are adjacent, so only the first
    one's entry can have begun before the run; ``low`` and ``high`` bound its running sum and
    ``others_fit`` answers for the entries after it.
    """

    first: str
    last: str
    providers: int
    total: int
    total_low: int
    total_high: int
    low: int
    high: int
    last_entry: int
    others_fit: bool

    def after(self, state: OpenFile, limits: Limits) -> OpenFile | None:
        """The state after this whole run, or None if a claim of it may not fit."""
        goes_on = bool(state.entries) and state.provider == self.first
        carried = state.entry if goes_on else 0
        entries = state.entries + self.providers - goes_on
        within = [(carried + self.low, limits.entry_width), (carried + self.high, limits.entry_width),
                  (state.total + self.total_low, limits.total_width), (state.total + self.total_high, limits.total_width)]
        if not self.others_fit or entries > limits.entries or not all(fits(c, w) for c, w in within):
            return None
        entry = self.last_entry + (carried if self.providers == 1 else 0)
        return OpenFile(state.file_no, entries, state.total + self.total, self.last, entry)


def stretches(ordered: DataFrame, limits: Limits) -> DataFrame:
    """One row per ``part`` of ``ordered`` (part, position, provider_npi, cents), with its ``Stretch``.

    Running sums stay within a part, so no task sees more than one part.
    """
    by_part = Window.partitionBy("part").orderBy("position")
    by_provider = Window.partitionBy("part", "provider_npi").orderBy("position")
    rows = ordered.select("part", "position", "provider_npi", "cents", F.sum("cents").over(by_part).alias("total"),
                          F.sum("cents").over(by_provider).alias("entry"),
                          F.first("provider_npi").over(by_part).alias("first"))
    own = F.col("provider_npi") == F.col("first")
    entry = F.col("entry")
    within = (entry > -10 ** (limits.entry_width - 1)) & (entry < 10 ** limits.entry_width)
    return rows.groupBy("part").agg(
        F.first("first").alias("first"), F.max_by("provider_npi", "position").alias("last"),
        F.count_distinct("provider_npi").alias("providers"), F.sum("cents").alias("total"),
        F.min("total").alias("total_low"), F.max("total").alias("total_high"),
        F.min(F.when(own, entry)).alias("low"), F.max(F.when(own, entry)).alias("high"),
        F.max_by("entry", "position").alias("last_entry"), F.bool_and(own | within).alias("others_fit"))


def _filled(batches: Iterator[pd.DataFrame], limits: Limits) -> Iterator[tuple[pd.DataFrame, list[int | None], OpenFile]]:
    """Batches of parts in order, with their file numbers and the state after them."""
    part, state = None, OpenFile()
    for batch in batches:
        for number, rows in batch.groupby("part", sort=False):
            if number != part:
                part, state = number, OpenFile(*(rows[f"at_{f.name}"].iloc[0] for f in fields(OpenFile)))
            state, numbers = fill(state, rows["provider_npi"].tolist(), rows["cents"].tolist(), limits)
            yield rows, numbers, state


def fill_parts(parts: DataFrame, limits: Limits) -> DataFrame:
    """(claim_id, file_no) of every claim, each part filled on its own from the state that it begins with.

    ``parts`` has (part, position, claim_id, provider_npi, cents) and the state, its names led by
    ``at_``, with each part's rows together and in order.
    """
    def number(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows, numbers, _ in _filled(batches, limits):
            yield pd.DataFrame({"claim_id": rows["claim_id"], "file_no": pd.array(numbers, dtype="Int64")})

    return parts.mapInPandas(number, "claim_id string, file_no long")


def state_after(part: DataFrame, limits: Limits) -> OpenFile:
    """The state that filling one part, given as to ``fill_parts``, ends with."""
    def last(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        state = None
        for _, _, state in _filled(batches, limits):
            pass
        if state:
            yield pd.DataFrame([vars(state)])

    return OpenFile(*part.mapInPandas(last, STATE).first())


def with_state(parts: DataFrame, starts: dict[int, OpenFile]) -> DataFrame:
    """``parts`` with the state that each begins with, its rows together and in order."""
    rows = [(part, *vars(state).values()) for part, state in starts.items()]
    states = parts.sparkSession.createDataFrame(rows, "part long, " + ", ".join(f"at_{c}" for c in STATE.split(", ")))
    # One row per part of PART_ROWS claims.
    return (parts.join(F.broadcast(states), "part").repartition("part").sortWithinPartitions("part", "position"))


def divide(claims: DataFrame, limits: Limits = Limits(), part_rows: int = PART_ROWS) -> DataFrame:
    """``claims`` (claim_id, provider_npi, final_payment_amount_usd) to (claim_id, file_no).

    Claims are taken by their provider's smallest claim id, then their own, and join the current file
    unless that breaks a limit; then they open the next one. A claim too large for any file has a null.

    Where a file ends depends on all claims before it, yet no task reads them all: claims in order are
    cut into parts, and a few numbers per part tell whether it fits the current file as a whole. Only
    parts in which a file may end, about one a file, are gone through one after another to find the
    state behind them. Then all parts are numbered at once.
    """
    first = claims.groupBy("provider_npi").agg(F.min("claim_id").alias("first_claim_id"))
    rows = claims.select("claim_id", "provider_npi", to_cents(F.col("final_payment_amount_usd")).alias("cents")).join(first, "provider_npi")
    parts = global_row_number(rows, ["first_claim_id", "claim_id"], "position").select(
        F.floor((F.col("position") - 1) / part_rows).alias("part"), "position", "claim_id", "provider_npi", "cents").checkpoint()
    state, starts = OpenFile(), {}
    for row in stretches(parts, limits).orderBy("part").collect():
        part, *numbers = row
        starts[part] = state
        state = Stretch(*numbers).after(state, limits) or state_after(
            with_state(parts.filter(F.col("part") == part), {part: state}), limits)
    return fill_parts(with_state(parts, starts), limits)
