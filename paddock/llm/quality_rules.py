"""Quality rules whose cutoffs come with a guarantee against rejecting good documents.

A rule compares one statistic of a text with a cutoff.  Half of the labelled good
documents of a stratum propose cutoffs: at every strictness level, each rule's
cutoff is the value that so small a share of them exceeds.  The other half, the
holdout, decides how strict the stratum may be: going from mild to strict, a
level passes if the exact binomial test shows that it rejects less than the
allowed share of good documents, and the first level that fails ends the search.
Testing in this fixed order needs no correction for the number of levels; the
error probability is split over the strata.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paddock.llm.arrow_rows import map_values

SYMBOLS = b"#*$%&|<>"
CAPITALS = bytes(range(65, 91))
WHITE_SPACE = b" \t\n\x0b\x0c\r"
WINDOW = 5

#: Statistics that rules bound from above.
RULES = {
    "symbols": "n_symbols / n_words",
    "capitals": "n_capitals / word_chars",
    "repeated_words": "n_repeat_words / n_words",
    "repeated_lines": "n_dup_lines / n_lines",
    "word_length": "word_chars / n_words",
}

#: Shares of good documents that a single rule may exceed, from mild to strict.
LEVELS = [0.0, 0.0002, 0.0005, 0.001, 0.002, 0.005, 0.01, 0.02]

#: At most this share of a stratum's good documents may be rejected, and the chance that any stratum breaks this.
MAX_FALSE_REJECTION = 0.05
ERROR_PROBABILITY = 0.05

MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20

STATISTICS = (
    "n_words BIGINT, word_chars BIGINT, n_symbols BIGINT, n_lines BIGINT, n_dup_lines BIGINT, "
    "n_repeat_words BIGINT, n_capitals BIGINT"
)


def repeated_words(words: list[bytes]) -> int:
    """Words that lie in a window of five words found twice or more in the text."""
    starts = len(words) - WINDOW + 1
    if starts < 2:
        return 0
    windows = np.fromiter(map(hash, zip(*(words[i:] for i in range(WINDOW)), strict=False)), np.int64, starts)
    _, which, counts = np.unique(windows, return_inverse=True, return_counts=True)
    if len(counts) == starts:
        return 0
    again = counts[which] > 1
    covered = np.zeros(len(words), bool)
    for i in range(WINDOW):
        covered[i : i + starts] |= again
    return int(covered.sum())


def text_statistics(text: bytes | None) -> tuple[int, ...]:
    """The values of ``STATISTICS`` for one text; all zero for a null text."""
    words = (text or b"").split()
    if not words:
        return (0,) * 7
    joined = b"".join(words)
    lines = [line for line in text.split(b"\n") if line.strip(WHITE_SPACE)]
    return (
        len(words),
        len(joined.decode("utf-8", "replace")),
        len(joined) - len(joined.translate(None, SYMBOLS)),
        len(lines),
        len(lines) - len(set(lines)),
        repeated_words(words),
        len(joined) - len(joined.translate(None, CAPITALS)),
    )


def with_statistics(df: DataFrame, keep: list[str], text: str = "text") -> DataFrame:
    """Columns ``keep`` and the ``STATISTICS`` of each whole text, with ``base_failed`` for the fixed minimum rules."""
    names = [column.split()[0] for column in STATISTICS.split(", ")]

    def run(texts: list[bytes | None]) -> dict[str, list]:
        return dict(zip(names, map(list, zip(*map(text_statistics, texts), strict=True)), strict=True))

    base_failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    return map_values(df, keep, text, STATISTICS, run).withColumn("base_failed", base_failed)


def rejects_less_than(share: float, rejected: int, total: int, error: float) -> bool:
    """Exact binomial test: would at most ``rejected`` of ``total`` be this unlikely if ``share`` were rejected?"""
    if total == 0:
        return False
    steps = np.arange(1, rejected + 1)
    logs = np.log((total - steps + 1) / steps) + np.log(share / (1 - share))
    terms = np.concatenate([[0.0], np.cumsum(logs)]) + total * np.log1p(-share)
    return float(np.logaddexp.reduce(terms)) <= np.log(error)


def strictest_useful_level(good: int, good_rejected: list[int], bad: int, bad_rejected: list[int], error: float) -> int | None:
    """Place in ``LEVELS`` of the certified level that tells bad from good best; None if none helps."""
    best, gain = None, 0.0
    for level, (wrong, right) in enumerate(zip(good_rejected, bad_rejected, strict=True)):
        if not rejects_less_than(MAX_FALSE_REJECTION, int(wrong), int(good), error):
            break
        if bad and right / bad - wrong / good > gain:
            best, gain = level, right / bad - wrong / good
    return best


def _ratio(rule: str):
    """A rule's statistic, null where its divisor is zero."""
    above, below = RULES[rule].split(" / ")
    return F.col(above) / F.nullif(F.col(below), F.lit(0))


def choose_cutoffs(labelled: DataFrame, stratum: str, good: str, doc_id: str = "doc_id") -> DataFrame:
    """``stratum``, ``level`` and one cutoff per rule for every stratum where a certified level helps.

    ``labelled`` has the statistics of labelled documents and ``good BOOLEAN``.
    Documents that fail the fixed rules, and rows without a label, take no part.
    Everything is counted in Spark; what is tested is one row per stratum.
    """
    known = labelled.where(F.col(good).isNotNull() & ~F.col("base_failed")).select(
        F.col(stratum).alias("stratum"),
        F.col(good).alias("good"),
        (F.pmod(F.xxhash64(doc_id, F.lit("holdout")), F.lit(2)) == 1).alias("holdout"),
        *(_ratio(rule).alias(rule) for rule in RULES),
    )
    shares = F.array(*(F.lit(1 - level) for level in LEVELS))
    proposed = (
        known.where("good AND NOT holdout")
        .groupBy("stratum")
        .agg(*(F.percentile_approx(rule, shares, 100_000).alias(f"{rule}_cutoffs") for rule in RULES))
    )
    tested = known.where("holdout").alias("k").join(proposed.alias("p"), F.expr("k.stratum <=> p.stratum"))

    def rejected(level: int):
        over = [F.coalesce(F.col(rule) > F.col(f"{rule}_cutoffs")[level], F.lit(False)) for rule in RULES]
        return F.greatest(*over) if len(over) > 1 else over[0]

    levels = range(len(LEVELS))
    counts = tested.groupBy("k.stratum").agg(
        F.count_if("good").alias("good"),
        F.array(*(F.count_if(F.col("good") & rejected(i)) for i in levels)).alias("good_rejected"),
        F.count_if(~F.col("good")).alias("bad"),
        F.array(*(F.count_if(~F.col("good") & rejected(i)) for i in levels)).alias("bad_rejected"),
    )
    counts = counts.withColumn("error", F.lit(ERROR_PROBABILITY) / F.count("*").over(Window.partitionBy()))

    @F.pandas_udf("int")
    def level(
        good: pd.Series, good_rejected: pd.Series, bad: pd.Series, bad_rejected: pd.Series, error: pd.Series
    ) -> pd.Series:
        rows = zip(good, good_rejected, bad, bad_rejected, error, strict=True)
        return pd.Series([strictest_useful_level(*row) for row in rows], dtype="Int32")

    chosen = counts.select(
        "stratum", level("good", "good_rejected", "bad", "bad_rejected", "error").alias("level")
    )
    return (
        chosen.alias("c")
        .join(proposed.alias("p"), F.expr("c.stratum <=> p.stratum"))
        .where("level IS NOT NULL")
        .select("c.stratum", "level", *(F.col(f"{rule}_cutoffs")[F.col("level")].alias(f"{rule}_cutoff") for rule in RULES))
    )


def judge(measured: DataFrame, cutoffs: DataFrame, stratum: str) -> DataFrame:
    """``measured`` with ``kept`` and ``failed_rules``.

    A document stays if it passes the fixed rules and exceeds none of its
    stratum's cutoffs.  Strata without certified cutoffs only have the fixed
    rules.  A null stratum is a stratum of its own; texts that are null or empty
    fail the fixed rules; repeated rows get the same answer.
    """
    over = F.array_compact(
        F.array(*(F.when(_ratio(rule) > F.col(f"{rule}_cutoff"), F.lit(rule)) for rule in RULES))
    )
    return (
        measured.alias("m")
        .join(cutoffs.alias("c"), F.col(f"m.{stratum}").eqNullSafe(F.col("c.stratum")), "left")
        .withColumn("failed_rules", over)
        .withColumn("kept", ~F.col("base_failed") & (F.size("failed_rules") == 0))
        .select("m.*", "kept", "failed_rules")
    )
