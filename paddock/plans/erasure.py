"""Erasing a driver for good, as a privacy request demands.

The driver's rows leave the processed tables, the kept rows of every drop, from
which those tables can be worked out anew, and recorded histories.  Each table
file with such a row is replaced.  The id goes on a list that every later load
obeys, so neither a new drop nor a rebuild from old ones brings the driver back.
The drops' own files belong to their supplier and are not changed.

The id is listed first, and every later step does only what is left to do: after a
stop, erase the driver again.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from ..operators.sinks import is_table_folder, rewrite, write_path
from ..sources.feeds import FEED_ORDER, PROCESSED_COLUMNS, feed
from .deliveries import DONE, finish_interrupted, history, journal_entries, record
from .ingest import run_side_by_side
from .marts import MART_TABLES, read_mart, refresh_marts
from .processed import Layers, forget_driver, read_processed_stored, stored_schema

REPORT = "layer STRING, table_name STRING, rows_erased BIGINT, rows_left BIGINT"


def erase_rows(spark: SparkSession, path: str, schema: StructType, column: str, value: int, partition: str | None = None) -> int:
    """Remove the rows with ``column = value`` from a table's files and return their number.

    Of a partitioned table only the partitions that hold such rows are written
    anew.  Rows in which the column is null stay.
    """
    rows = spark.read.schema(schema).parquet(path)
    theirs = F.col(column).eqNullSafe(F.lit(value))
    erased = rows.where(theirs).count()
    if erased and not partition:
        rewrite(spark, rows.where(~theirs), path)
    elif erased:
        touched = rows.where(theirs).select(partition).distinct()
        # One value for each partition is sent to all tasks, so that the rows stay in the layout in which they are read.
        left = rows.join(F.broadcast(touched), partition, "left_semi").where(~theirs)
        # An overwrite cannot empty a partition, so those without any other row are written one by one.
        emptied = [r[0] for r in touched.join(left.select(partition).distinct(), partition, "left_anti").collect()]
        rewrite(spark, left, path, [partition], dynamic=True, cluster=False)
        nothing = spark.createDataFrame([], StructType([f for f in schema.fields if f.name != partition]))
        for name in emptied:
            write_path(nothing, f"{path}/{partition}={name}")
    return erased


def _erase_feed(spark: SparkSession, layers: Layers, feed_name: str, driver_id: int) -> int:
    finish_interrupted(spark, layers, feed_name, journal_entries(spark, layers))
    schema = stored_schema(spark, feed_name)
    kept = layers.deliveries(feed_name)
    if is_table_folder(spark, kept):
        # All deliveries, also those taken back or from before a rebuild.
        erase_rows(spark, kept, StructType([*schema.fields, StructField("delivery", StringType())]), "driver_id", driver_id, "delivery")
    return erase_rows(spark, layers.processed(feed_name), schema, "driver_id", driver_id, feed(feed_name).partition_column)


def erase_driver(
    spark: SparkSession, layers: Layers, driver_id: int, file_date: str, histories: Mapping[str, tuple[str, StructType]] | None = None
) -> DataFrame:
    """Erase a driver from all tables and rebuild the presentation tables as of ``file_date``.

    ``histories`` gives the folder and schema of recorded histories by table name;
    their driver column is ``driverId``.  Returns one row per table with the rows
    erased and left.  Erasing a driver again, or an unknown one, erases nothing.
    """
    forget_driver(spark, layers, driver_id)
    stored = [name for name in FEED_ORDER if is_table_folder(spark, layers.processed(name))]
    erased = dict.fromkeys(stored, 0)

    def erase(name: str) -> None:
        erased[name] = _erase_feed(spark, layers, name, driver_id)

    run_side_by_side(erase, [name for name in stored if "driver_id" in PROCESSED_COLUMNS[name]])
    report = []
    for name in stored:
        left = read_processed_stored(spark, layers, name).count()
        report.append(("processed", name, erased[name], left))
        loaded = [e for e in history(journal_entries(spark, layers), name) if e.status == DONE]
        if erased[name] and loaded:
            record(spark, layers, replace(loaded[-1], rows_stored=left))
    for name, (path, schema) in (histories or {}).items():
        gone = erase_rows(spark, path, schema, "driverId", driver_id)
        report.append(("history", name, gone, spark.read.schema(schema).parquet(path).count()))
    before = {t: read_mart(spark, layers, t).count() for t in MART_TABLES if is_table_folder(spark, layers.presentation(t))}
    for r in refresh_marts(spark, layers, file_date).collect():
        report.append(("presentation", r.table_name, before.get(r.table_name, r.rows) - r.rows, r.rows))
    return spark.createDataFrame(report, REPORT)
