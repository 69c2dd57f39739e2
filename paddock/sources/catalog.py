"""SQL tables over raw drops: the raw layer.

``register_raw_layer`` makes one drop's eight feeds queryable in SQL without
copying any data: each becomes an external table over the drop's files with the
feed's declared schema and reader options (header, multi-line JSON), so
``SELECT`` reads the files in place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from .feeds import FEED_ORDER, feed
from .raw import drop_path


def _location(raw_root: str, file_date: str, feed_name: str) -> str:
    f = feed(feed_name)
    if "*" in f.layout:
        # A table's location is a folder: every split file of the feed is in it.
        return drop_path(raw_root, file_date, feed_name).rsplit("/", 1)[0]
    return drop_path(raw_root, file_date, feed_name)


def register_raw_table(
    spark: SparkSession, database: str, feed_name: str, raw_root: str, file_date: str
) -> str:
    f = feed(feed_name)
    opts = {"path": _location(raw_root, file_date, feed_name)}
    if f.fmt == "csv":
        opts["header"] = str(f.header).lower()
        opts["escape"] = '"'
    else:
        opts["multiLine"] = str(f.multiline).lower()
    options = ", ".join(f"{k} '{v}'" for k, v in opts.items())
    name = f"{database}.{feed_name}"
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.sql(f"CREATE TABLE {name} ({f.schema}) USING {f.fmt} OPTIONS ({options})")
    return name


def register_raw_layer(
    spark: SparkSession, database: str, raw_root: str, file_date: str, location: str | None = None
) -> list[str]:
    """Register the eight feeds of one drop as external tables in ``database``."""
    loc = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}{loc}")
    return [register_raw_table(spark, database, f, raw_root, file_date) for f in FEED_ORDER]


def raw_layer_counts(spark: SparkSession, database: str) -> DataFrame:
    """Rows of each raw table, counted through SQL."""
    parts = [
        f"SELECT '{f}' AS table_name, CAST(count(*) AS BIGINT) AS rows FROM {database}.{f}"
        for f in FEED_ORDER
    ]
    return spark.sql(" UNION ALL ".join(parts))
