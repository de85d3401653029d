"""Property tests: Spark results equal plain-Python brute-force versions on generated odd rows."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict
from decimal import ROUND_HALF_EVEN, Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from claimflow import schemas
from claimflow.operators import claims as claim_ops
from claimflow.operators import reconciliation as recon_ops
from claimflow.operators import responses as resp_ops
from claimflow.sources.ledger import ledger_lines
from claimflow.sources.responses import confirmation_entries, rejection_entries
from tests.builders import UTC

D = dt.date(2025, 11, 28)
SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))

claim_ids = st.sampled_from(["C1", "C2", "C3", "C4"])
npis = st.sampled_from(["P1", "P2", "P3", "P1 ", None])
decision_texts = st.sampled_from(["APPROVED", "PARTIAL", "DENIED", "approved", "APPROVED "])
amounts = st.decimals(min_value=Decimal("-5"), max_value=Decimal("50"), places=3, allow_nan=False)
times = st.one_of(st.none(), st.sampled_from([
    dt.datetime(2025, 11, 27, 10, tzinfo=UTC), dt.datetime(2025, 11, 28, 23, 59, 59, tzinfo=UTC),
    dt.datetime(2025, 11, 29, tzinfo=UTC), dt.datetime(2025, 11, 20, tzinfo=UTC)]))
decision_rows = st.lists(st.tuples(claim_ids, st.sampled_from(["M1", "M2", None]), npis, amounts, decision_texts,
                                   st.sampled_from(["IN", "OON", None]), times), max_size=14)
bank_rows = st.lists(st.tuples(st.sampled_from(["P1", "P2", "P1 "]), st.sampled_from(["123456789", "012345678"]),
                               st.sampled_from(["A1", "A2", None])), max_size=5)
paid_claims = st.sets(claim_ids, max_size=2)


def _key(v):
    """Ascending with nulls first."""
    return (v is not None, v)


def brute_payable(decisions, banks, paid):
    end = dt.datetime(2025, 11, 29, tzinfo=UTC)
    cands = []
    for c, m, p, a, dec, net, at in decisions:
        if dec not in ("APPROVED", "PARTIAL") or at is None or at >= end or c in paid or p is None:
            continue
        for bp, r, acc in banks:
            if bp == p:
                cands.append((c, m, p, a, dec, net, at, r, acc))
    best = {}
    for row in cands:
        c, m, p, a, dec, net, at, r, acc = row
        order = (-at.timestamp(), _key(p), _key(a), _key(dec), _key(net), _key(m), _key(r), _key(acc))
        if c not in best or order < best[c][0]:
            best[c] = (order, row)
    return sorted((c, m, p, a.quantize(Decimal("0.01"), rounding=ROUND_HALF_EVEN), dec, net, r, acc)
                  for _, (c, m, p, a, dec, net, at, r, acc) in best.values())


@SETTINGS
@given(decision_rows, bank_rows, paid_claims)
def test_payable_claims_equal_brute_force(spark, decisions, banks, paid):
    adj = spark.createDataFrame(decisions, schemas.ADJUDICATIONS)
    bank = spark.createDataFrame(banks, schemas.PROVIDER_BANK)
    payments = spark.createDataFrame(
        [(c, "M", "P1", Decimal("1"), "APPROVED", D, "B", "REJECTED", None, None) for c in paid], schemas.PAYMENTS)
    got = sorted(tuple(r) for r in claim_ops.payable_claims(adj.repartition(3), bank, payments, D).collect())
    assert got == brute_payable(decisions, banks, paid)


entry_claims = st.one_of(st.none(), st.sampled_from(["C1", "C2", "C3", "C9"]))
files = st.lists(st.tuples(st.integers(0, 2), st.integers(0, 3),
                           st.lists(st.tuples(entry_claims, st.sampled_from(["X", None])), max_size=4)),
                 max_size=5)


def _file_rows(kind, generated):
    folder, stem = ("confirmations", "CONFIRM") if kind == "s" else ("rejections", "REJECT")
    rows = []
    for number, hour, entries in generated:
        name = f"{folder}/2025-11-27/ACH_20251127_{stem}_{number:05d}.json"
        landed = dt.datetime(2025, 11, 28, hour, tzinfo=UTC)
        if kind == "s":
            rows.append((name, landed, [(c, None if v is None else dt.date(2025, 11, 28)) for c, v in entries]))
        else:
            rows.append((name, landed, [(c, None if v is None else "REJ-01") for c, v in entries]))
    return rows


def brute_apply(payments, settle_rows, reject_rows, batch):
    def last(rows):
        first_landing = {}
        for name, landed, entries in rows:
            first_landing[name] = min(first_landing.get(name, landed), landed)
        chosen, seen = {}, set()
        for name, landed, entries in sorted(rows, key=lambda r: (r[1], r[0])):
            if landed != first_landing[name] or (name, landed) in seen:
                continue
            seen.add((name, landed))
            for pos, (c, v) in enumerate(entries):
                if c is not None:
                    chosen[c] = v
        return chosen
    settled, rejected = last(settle_rows), last(reject_rows)
    out = []
    for c, status, sdate, reason, b in payments:
        if b == batch and c in settled:
            status, sdate = "SETTLED", settled[c]
        if b == batch and c in rejected:
            status, reason = "REJECTED", rejected[c] if rejected[c] is not None else "UNKNOWN"
        out.append((c, status, sdate, reason))
    return sorted(out, key=repr)


@SETTINGS
@given(files, files)
def test_response_application_equals_brute_force(spark, settle_gen, reject_gen):
    batch = "ACH_20251127_schedule"
    base = [("C1", "SUBMITTED", None, None, batch), ("C2", "SETTLED", dt.date(2025, 11, 27), None, batch),
            ("C3", "SUBMITTED", None, None, "ACH_20251126_schedule")]
    payments = spark.createDataFrame(
        [(c, "M", "P1", Decimal("1"), "APPROVED", D, b, s, sd, r) for c, s, sd, r, b in base], schemas.PAYMENTS)
    s_rows, r_rows = _file_rows("s", settle_gen), _file_rows("r", reject_gen)
    conf = confirmation_entries(resp_ops.first_deliveries(spark.createDataFrame(s_rows, schemas.SETTLEMENT_FILES)))
    rej = rejection_entries(resp_ops.first_deliveries(spark.createDataFrame(r_rows, schemas.REJECTION_FILES)))
    out = resp_ops.apply_responses(payments, conf, rej, dt.date(2025, 11, 27), batch)
    got = sorted(((r.claim_id, r.payment_status, r.settlement_date, r.rejection_reason) for r in out.collect()),
                 key=repr)
    assert got == brute_apply(base, s_rows, r_rows, batch)


ledger_items = st.lists(st.tuples(npis, st.one_of(st.none(), amounts),
                                  st.sampled_from(["CLAIM PAYMENT", "CLAIM PAYMENT ADJ", "claim payment",
                                                   "BANK FEE", " CLAIM PAYMENT"]),
                                  st.sampled_from([dt.date(2025, 11, 27), dt.date(2025, 11, 28)])), max_size=8)
paid_rows = st.lists(st.tuples(npis, amounts, st.sampled_from(["SUBMITTED", "SETTLED"]),
                               st.sampled_from([dt.date(2025, 11, 27), dt.date(2025, 11, 26)])), max_size=8)


@SETTINGS
@given(paid_rows, ledger_items)
def test_reconciliation_equals_brute_force(spark, paid, items):
    d = dt.date(2025, 11, 27)
    payments = spark.createDataFrame(
        [(f"C{i}", "M", p, a.quantize(Decimal("0.01")), "APPROVED", day, "B", s, None, None)
         for i, (p, a, s, day) in enumerate(paid)], schemas.PAYMENTS)
    page_items = [(day, desc, p, a, Decimal("0"), i) for i, (p, a, desc, day) in enumerate(items)]
    pages = spark.createDataFrame([(1, 1, d, 0, dt.datetime(2025, 11, 28, tzinfo=UTC), page_items, False)],
                                  schemas.LEDGER_PAGES)
    got = {r.provider_npi: (r.payments_amount_usd, r.ledger_amount_usd, r.status)
           for r in recon_ops.reconcile(payments, ledger_lines(pages), d).collect()}
    paid_sum, ledger_sum = defaultdict(Decimal), defaultdict(Decimal)
    for p, a, s, day in paid:
        if day == d and s == "SUBMITTED":
            paid_sum[p] += a.quantize(Decimal("0.01"))
    for p, a, desc, day in items:
        if day == d and desc.startswith("CLAIM PAYMENT"):
            ledger_sum[p] += a if a is not None else Decimal(0)
    want = {}
    for p in set(paid_sum) | set(ledger_sum):
        v = abs(paid_sum[p] - ledger_sum[p])
        want[p] = (paid_sum[p], ledger_sum[p], "ALERT" if v > 10000 else "REVIEW" if v > 1 else "MATCHED")
    assert got == want
