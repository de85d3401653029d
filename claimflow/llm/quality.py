"""Quality rules over whole documents, compiled from a threshold table into one Spark projection.

Every measure is a built-in expression over the row's own text, so the filter needs no shuffle and
no user function; a document of any length is read to its end.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimflow.llm.texts import SPACE_CLASS, SPACES, let, read, unused

WINDOW = 5
SYMBOLS = "#*$%&|<>"

#: Frequent function words of English, German, French and Spanish.
STOP_WORDS = (
    "the of and to in a is that it for on with as was be by are this from at "
    "der die das und in den von zu mit sich des auf für ist im dem nicht ein eine als "
    "le la les de des et un une du en que qui dans pour sur pas par au avec est "
    "el los las de que y en un una por con para del se no lo como más su al"
).split()

#: Measure, lowest and highest value kept (None: open). Ratios are per word, or per line for lines.
THRESHOLDS = [
    ("mean_word_chars", 1.5, 20.0),
    ("symbol_ratio", None, 0.08),
    ("stop_word_ratio", 0.02, None),
    ("duplicate_line_ratio", None, 0.5),
]


def repeated_words(words: Column) -> Column:
    """How many words stand in a ``WINDOW``-word window that occurs at least twice in the text.

    Each window's hash is packed with its position into one long, which sorts fast; neighbours with
    equal hashes are the repeated windows, and the words they cover are counted from the gaps
    between their positions.
    """
    n = F.size(words)
    starts = F.sequence(F.lit(0), n - WINDOW)
    hashes = F.transform(starts, lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(WINDOW)]))

    def count(h: Column) -> Column:
        bits = F.length(F.bin(F.size(h)))  # enough for a position; the rest holds the hash's low bits
        mask = F.call_function("shiftleft", F.lit(1).cast("long"), bits) - 1
        packed = F.transform(h, lambda x, i: F.call_function("shiftleft", x, bits).bitwiseOR(i.cast("long")))

        def covered(s: Column) -> Column:
            at = lambda k: F.get(h, F.get(s, k).bitwiseAND(mask).cast("int"))
            repeated = F.filter(s, lambda x, k: F.coalesce(at(k) == at(k - 1), F.lit(False))
                                | F.coalesce(at(k) == at(k + 1), F.lit(False)))
            positions = F.sort_array(F.transform(repeated, lambda x: x.bitwiseAND(mask)))
            return F.aggregate(positions, F.struct(F.lit(0).cast("long").alias("n"), F.lit(-WINDOW).cast("long").alias("last")),
                               lambda a, p: F.struct((a["n"] + F.least(p - a["last"], F.lit(WINDOW))).alias("n"), p.alias("last")),
                               lambda a: a["n"])

        return F.when(F.size(F.array_distinct(h)) == F.size(h), F.lit(0).cast("long")).otherwise(
            let(F.sort_array(packed), covered))

    return F.when(n > WINDOW, let(hashes, count)).otherwise(F.lit(0).cast("long"))


def measures(text: Column) -> Column:
    """A struct of a text's counts: words, their characters, symbols, repeated lines and words,
    stop words and lines with a word. A null text counts as empty."""
    text = F.coalesce(text, F.lit(""))
    symbols = F.regexp_count(text, F.lit(f"[{SYMBOLS}]"))
    lines = F.transform(F.filter(F.split(text, "\n"), lambda line: F.length(F.trim(line, F.lit(SPACES))) > 0),
                        lambda line: F.xxhash64(line))

    def of_parts(words: Column, lines: Column) -> Column:
        stops = F.size(F.filter(words, lambda w: w.isin(STOP_WORDS + [w.capitalize() for w in STOP_WORDS])))
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
            symbols.cast("long").alias("n_symbols"),
            (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"),
            repeated_words(words).alias("n_repeat_words"),
            stops.cast("long").alias("n_stop_words"),
            F.size(lines).cast("long").alias("n_lines"))

    words = F.filter(F.split(text, f"[{SPACE_CLASS}]+"), lambda w: w != "")
    return let(lines, lambda x: let(words, lambda w: of_parts(w, x)))


def ratios(m: Column) -> dict[str, Column]:
    """The measures that thresholds refer to, by name; a ratio of nothing is 0."""
    per = lambda count, of: F.coalesce(F.try_divide(count, of), F.lit(0.0))
    return {
        "mean_word_chars": per(m["word_chars"], m["n_words"]),
        "symbol_ratio": per(m["n_symbols"], m["word_chars"]),
        "stop_word_ratio": per(m["n_stop_words"] + 1, m["n_words"]),  # a text of a line or two may have none
        "duplicate_line_ratio": per(m["n_dup_lines"], m["n_lines"]),
    }


def passes(m: Column, thresholds: list[tuple[str, float | None, float | None]]) -> Column:
    """The threshold table as one boolean expression: every measure within its bounds."""
    values = ratios(m)
    bounds = [values[name] >= low for name, low, _ in thresholds if low is not None]
    bounds += [values[name] <= high for name, _, high in thresholds if high is not None]
    return reduce(lambda a, b: a & b, bounds, F.lit(True))


def judge(docs: DataFrame, text: str = "text", thresholds=None) -> DataFrame:
    """``docs`` with its counts, ``base_failed`` (fewer than 10 words, or over 20 % of the words in
    repeated windows) and ``kept``. Columns of those names in the input are replaced; a null, empty
    or blank text has no words and is not kept."""
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    held = unused(docs, "measures")
    measured = docs.withColumn(held, measures(F.col(text)))
    m = F.col(held)
    failed = (m["n_words"] < 10) | (100 * m["n_repeat_words"] > 20 * m["n_words"])
    verdict = passes(m, THRESHOLDS if thresholds is None else thresholds)
    return measured.withColumns({c: m[c] for c in counts} | {"base_failed": failed, "kept": ~failed & verdict}).drop(held)


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and the quality verdict of every document."""
    judged = judge(read(spark, tables_dir, "documents").select("doc_id", "text"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         "base_failed", "kept")
