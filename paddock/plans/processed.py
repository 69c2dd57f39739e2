"""The processed tables: where they live, how a feed's raw rows become theirs, and how they are read."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ..functions.columns import full_name, race_timestamp, rename_columns, with_lineage
from ..session import list_names, write_small_file
from ..sources.feeds import LINEAGE_COLUMNS, PROCESSED_COLUMNS, feed, raw_schema


@dataclass(frozen=True)
class Layers:
    """Where the tables of one deployment live.

    Both layers are folders under ``root`` unless they are given a place of
    their own.  ``root`` also holds the load journal and the delivered rows.
    """

    root: str
    processed_root: str | None = None
    presentation_root: str | None = None

    def _under(self, *parts: str) -> str:
        return "/".join([self.root.rstrip("/"), *parts])

    def processed(self, table: str) -> str:
        return f"{(self.processed_root or self._under('processed')).rstrip('/')}/{table}"

    def presentation(self, table: str) -> str:
        return f"{(self.presentation_root or self._under('presentation')).rstrip('/')}/{table}"

    def deliveries(self, table: str) -> str:
        return self._under("_deliveries", table)

    @property
    def journal(self) -> str:
        return self._under("_load_journal")

    @property
    def erased(self) -> str:
        return self._under("_erased_drivers")


# --- erased drivers ---------------------------------------------------------


def erased_drivers(spark: SparkSession, layers: Layers) -> list[int]:
    """The ids that no load may bring back: one small file for each privacy request."""
    return [int(name.removeprefix("driver-")) for name in list_names(spark, layers.erased) if name.startswith("driver-")]


def forget_driver(spark: SparkSession, layers: Layers, driver_id: int) -> None:
    """Keep a driver's rows out of all later loads."""
    if driver_id not in erased_drivers(spark, layers):
        write_small_file(spark, f"{layers.erased}/driver-{driver_id}", "")


def without_erased(spark: SparkSession, layers: Layers, rows: DataFrame, column: str = "driver_id") -> DataFrame:
    """Rows of feeds or snapshots without those of erased drivers; rows without a driver stay."""
    erased = erased_drivers(spark, layers) if column in rows.columns else []
    return rows.where(F.col(column).isNull() | ~F.col(column).isin(erased)) if erased else rows


# --- shaping --------------------------------------------------------------


def shape(
    feed_name: str, raw: DataFrame, data_source: str, file_date: str, now=None
) -> DataFrame:
    """Raw feed rows -> processed rows (with lineage and partition column)."""
    f = feed(feed_name)
    df = raw
    if feed_name == "races":
        df = df.withColumn("race_timestamp", race_timestamp("date", "time"))
    if feed_name == "drivers":
        df = df.withColumn("name", full_name("name"))
    df = rename_columns(df.drop(*f.dropped), f.renames)
    df = with_lineage(df.select(*PROCESSED_COLUMNS[feed_name]), data_source, file_date, now)
    if f.partition_column and f.partition_column not in df.columns:
        df = df.withColumn(f.partition_column, F.expr(f.partition_expr))
    return df


_STORED: dict[str, StructType] = {}


def stored_schema(spark: SparkSession, feed_name: str) -> StructType:
    """Schema of a processed table as stored: partition column last."""
    if feed_name not in _STORED:
        _STORED[feed_name] = _stored_schema(spark, feed_name)
    return _STORED[feed_name]


def _stored_schema(spark: SparkSession, feed_name: str) -> StructType:
    f = feed(feed_name)
    empty = spark.createDataFrame([], raw_schema(feed_name))
    s = shape(feed_name, empty, "", "").schema
    if f.partition_column:
        fields = [x for x in s.fields if x.name != f.partition_column] + [s[f.partition_column]]
        s = StructType(fields)
    return s


def processed_columns(feed_name: str) -> list[str]:
    return list(PROCESSED_COLUMNS[feed_name]) + list(LINEAGE_COLUMNS)


def read_processed_stored(spark: SparkSession, layers: Layers, feed_name: str) -> DataFrame:
    """A processed table with its partition column, as stored."""
    return spark.read.schema(stored_schema(spark, feed_name)).parquet(layers.processed(feed_name))


def read_processed(spark: SparkSession, layers: Layers, feed_name: str) -> DataFrame:
    """A processed table in its published column order (storage-only partition
    blocks left out); the stored schema is passed, so partition values keep
    their types."""
    return read_processed_stored(spark, layers, feed_name).select(*processed_columns(feed_name))
