"""Mixing sources to target weights by weighted sampling without replacement.

Every source gets a budget of words.  Whole passes over the source come first;
what is left of the budget is filled by Efraimidis-Spirakis sampling: each
document draws an exponential key whose rate is its quality weight, documents
are taken in the order of their keys, and a running total of their sizes says
where the budget ends.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paddock.llm.arrow_rows import map_values
from paddock.llm.work import stored

#: Signs that mark junk; the more a text has for its words, the smaller its weight.
SIGNS = b"#*$%&|<>!"

#: The smallest quality weight: every document keeps a chance.
LEAST_WEIGHT = 0.1


def measured(df: DataFrame, keep: list[str], text: str = "text") -> DataFrame:
    """Columns ``keep``, ``size BIGINT`` (words) and ``weight DOUBLE`` (1 for clean text, less with junk signs)."""

    def run(texts: list[bytes | None]) -> dict[str, list]:
        sizes = [len(t.split()) if t else 0 for t in texts]
        signs = [len(t) - len(t.translate(None, SIGNS)) if t else 0 for t in texts]
        weights = [max(LEAST_WEIGHT, 1 - s / n) if n else LEAST_WEIGHT for s, n in zip(signs, sizes, strict=True)]
        return {"size": sizes, "weight": weights}

    return map_values(df, keep, text, "size BIGINT, weight DOUBLE", run)


def source_targets(sizes: DataFrame, share: Column, total_ratio: float, most_passes: float) -> DataFrame:
    """Budgets by source: ``source``, ``source_size``, ``target``.

    ``sizes`` has one row per source (``source``, ``source_size``), and ``share``
    is a source's part of the mix.  The targets add up to ``total_ratio`` times
    all sizes.  None exceeds ``most_passes`` times its source's size: what a
    source cannot take is shared out again among the others.

    A source is full if an even level of ``target / share`` over all sources not
    yet full reaches its limit.  Ordered by the level at which they fill up,
    sources are full up to some point, which running sums find in one pass.
    """
    by_level = Window.orderBy("full_at", "source")
    up_to_here = by_level.rowsBetween(Window.unboundedPreceding, -1)
    from_here = by_level.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    return (
        sizes.withColumn("share", share.cast("double"))
        .withColumn("limit", F.lit(float(most_passes)) * F.col("source_size"))
        .withColumn("full_at", F.col("limit") / F.col("share"))
        .withColumn("budget", F.lit(float(total_ratio)) * F.sum("source_size").over(everything))
        .withColumn("given", F.coalesce(F.sum("limit").over(up_to_here), F.lit(0.0)))
        .withColumn("level", (F.col("budget") - F.col("given")) / F.sum("share").over(from_here))
        .withColumn("open", F.when(F.col("level") < F.col("full_at"), F.struct("full_at", "source", "level")))
        .withColumn("level", F.min("open").over(everything)["level"])
        .select(
            "source",
            "source_size",
            F.coalesce(F.least("limit", F.col("level") * F.col("share")), "limit").alias("target"),
        )
    )


def cyclic_shares(sizes: DataFrame, shares: list[float]) -> DataFrame:
    """``sizes`` with a column ``share``: the given numbers in turn over the sources in code point order, null last."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return sizes.withColumn("share", F.element_at(F.array(*map(F.lit, shares)), (place % len(shares) + 1).cast("int")))


def mix(
    documents: DataFrame,
    shares: list[float],
    total_ratio: float,
    most_passes: float = 2.0,
    seed: int = 0,
    doc_id: str = "doc_id",
) -> DataFrame:
    """How often the mix takes each document.

    ``documents`` has ``doc_id``, ``source``, ``size`` and ``weight`` (a written
    table: it is read more than once).  The result has one row for each of its
    rows: ``doc_id``, ``source``, ``size``, ``source_size``, ``target`` and
    ``copies``, the passes over the whole source plus one for a document that
    the sampling selects.  The document in which the budget ends is taken if at
    least half of it fits.  A null source is a source of its own, a null size
    counts as 0, and a weight that is null or not positive as the smallest.

    The running total covers one source, which may hold most of the corpus, so
    rows are dealt out by ranges of (source, key), summed up within each range,
    and moved by the totals of the ranges before.
    """
    draw = (F.shiftrightunsigned(F.xxhash64(doc_id, F.lit(seed)), 11) + F.lit(0.5)) / F.lit(2.0**53)
    weight = F.greatest(F.coalesce("weight", F.lit(0.0)), F.lit(1e-6))
    rows = stored(
        documents.select(
            doc_id, "source", F.coalesce("size", F.lit(0)).cast("bigint").alias("size"), (-F.log(draw) / weight).alias("key")
        )
        .repartitionByRange(F.col("source").asc_nulls_last(), "key", doc_id, "size")
        .withColumn("range", F.spark_partition_id()),
        "mix-ranges",
    )
    ranges = rows.groupBy("source", "range").agg(F.sum("size").alias("range_size"))
    before = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranges.withColumn("range_start", F.coalesce(F.sum("range_size").over(before), F.lit(0)))
    sizes = cyclic_shares(rows.groupBy("source").agg(F.sum("size").alias("source_size")), shares)
    plan = source_targets(sizes, F.col("share"), total_ratio, most_passes)
    starts = (
        ranges.alias("r")
        .join(plan.alias("p"), F.col("r.source").eqNullSafe(F.col("p.source")))
        .select("r.source", "range", "range_start", "source_size", "target")
    )
    within = Window.partitionBy("source", "range").orderBy("key", doc_id, "size").rowsBetween(Window.unboundedPreceding, 0)
    passes = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    return (
        rows.withColumn("upto", F.sum("size").over(within))
        .alias("d")
        .join(starts.alias("s"), F.col("d.source").eqNullSafe(F.col("s.source")) & (F.col("d.range") == F.col("s.range")))
        .withColumn("passes", passes)
        .withColumn("rest", F.col("target") - F.col("passes") * F.col("source_size"))
        .withColumn("selected", F.col("range_start") + F.col("upto") - F.col("size") / 2 < F.col("rest"))
        .select(
            doc_id,
            "d.source",
            "size",
            "source_size",
            "target",
            (F.col("passes") + F.col("selected").cast("int")).cast("int").alias("copies"),
        )
    )
