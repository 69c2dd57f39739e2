"""The feed archive: one Parquet table per feed holding every drop's rows.

Each archived row keeps the raw feed's own column names and types plus
``file_date``, the drop that delivered it.  Analyses that look across drops
(history, late rows, reconciliation) read the archive directly; the loaders can
also take a drop from it instead of from the raw CSV/JSON files, which skips the
text parsing but applies exactly the same shaping and upsert rules.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .feeds import FEED_ORDER, raw_schema


def archive_path(root: str, table: str) -> str:
    return f"{root.rstrip('/')}/{table}.parquet"


def read_archive(spark: SparkSession, root: str, table: str) -> DataFrame:
    """An archived table, as stored."""
    return spark.read.parquet(archive_path(root, table))


def archive_drop(spark: SparkSession, root: str, feed_name: str, file_date: str) -> DataFrame:
    """One drop of one feed, shaped like the raw reader's output.

    The filter on ``file_date`` reaches the Parquet scan, and only the feed's
    declared columns are read (the drivers feed declares no ``url``).
    """
    cols = [f.name for f in raw_schema(feed_name).fields]
    return (
        read_archive(spark, root, feed_name)
        .where(F.col("file_date") == F.lit(file_date))
        .select(*cols)
    )


def archive_dates(spark: SparkSession, root: str, tables: Sequence[str] = FEED_ORDER) -> list[str]:
    """Every drop date present in the given feeds, oldest first.

    A drop need not hold every feed, so all are asked unless some are named; of
    each only the dates are read, and only distinct ones reach the driver.
    """
    frames = [read_archive(spark, root, t).select("file_date") for t in tables]
    union = frames[0]
    for f in frames[1:]:
        union = union.unionByName(f)
    return sorted(r[0] for r in union.distinct().collect() if r[0] is not None)


def feed_dates(spark: SparkSession, root: str, feeds: Sequence[str] = FEED_ORDER) -> dict[str, list[str]]:
    """For each feed the dates of the drops that hold rows of it, oldest first."""
    frames = [read_archive(spark, root, f).select(F.lit(f).alias("feed"), "file_date").distinct() for f in feeds]
    found: dict[str, list[str]] = {f: [] for f in feeds}
    for r in reduce(DataFrame.unionByName, frames).where("file_date IS NOT NULL").collect():
        found[r.feed].append(r.file_date)
    return {f: sorted(dates) for f, dates in found.items()}


def latest_drop(spark: SparkSession, root: str, table: str) -> DataFrame:
    """Rows of the latest drop of a dimension feed: its current state."""
    df = read_archive(spark, root, table)
    last = df.agg(F.max("file_date")).first()[0]
    return df.where(F.col("file_date") == F.lit(last))
