"""Ingest results drops as a file stream.

Drop folders ``<raw_root>/<file_date>/`` are watched with Structured
Streaming's file source; each micro-batch holds the results files of the drops
that appeared since the last one.  ``foreachBatch`` applies those drops one at
a time, in date order, with the same upsert as the batch loader, and records
each in the load journal.

Exactly once: the stream's checkpoint remembers which files were consumed, and
the journal remembers which drops were applied and from which files, so a batch
replayed after a crash skips drops already recorded and finishes one that was
being written from its delivered rows.  Drops must be moved into the watched
folder complete (write elsewhere, then rename), as the file source expects of
all its input.  Where a drop is copied file by file instead and a part of it
comes in a later batch, the stream stops with ``LateFilesError`` and does not
pass over the rows; once the folder is complete, ``reload_drop`` applies it whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..plans.deliveries import backfill_drop, withdraw_drop
from ..plans.ingest import Layers, load_once
from ..session import ANY_FILE_AGE
from ..sources.feeds import feed
from ..sources.raw import read_drop

DATE_IN_PATH = r"/(\d{4}-\d{2}-\d{2})/[^/]+(/[^/]*)?$"


class LateFilesError(RuntimeError):
    """Files of a drop arrived after the drop was applied."""


def results_drop_stream(spark: SparkSession, raw_root: str) -> DataFrame:
    """The results files of every drop folder under ``raw_root`` as a stream,
    with each row's file and the drop date taken from its folder name."""
    f = feed("results")
    return (
        spark.readStream.schema(f.schema)
        .option("multiLine", "false")
        .option("maxFileAge", ANY_FILE_AGE)
        .json(f"{raw_root.rstrip('/')}/*/{f.layout}")
        .withColumn("__file", F.col("_metadata.file_path"))
        .withColumn("file_date", F.regexp_extract("__file", DATE_IN_PATH, 1))
    )


def apply_drop_batch(spark: SparkSession, layers: Layers, batch: DataFrame, data_source: str = "feed") -> None:
    """Upsert the drops of one micro-batch into the processed results table."""
    batch = batch.persist()
    try:
        # One row per drop reaches the driver: its date, and a checksum over the names of its files.
        files = batch.select("file_date", "__file").distinct()
        drops = files.groupBy("file_date").agg(F.count("*").alias("n"), F.sum(F.xxhash64("__file").cast("decimal(38,0)")).alias("names"))
        for drop in sorted(drops.collect()):
            known = f"{drop.n}:{drop.names}"
            rows = batch.where(F.col("file_date") == drop.file_date).drop("file_date", "__file")
            entry = load_once(spark, layers, "results", drop.file_date, lambda rows=rows: rows, data_source, files=known)
            if entry.files not in (None, known):
                raise LateFilesError(f"more files arrived for the drop {drop.file_date} after it was applied")
    finally:
        batch.unpersist()


def reload_drop(spark: SparkSession, layers: Layers, raw_root: str, file_date: str, data_source: str = "feed") -> None:
    """Apply a results drop again, whole and in its place among the drops, from its folder.

    The stream then accepts all files that the folder holds now.
    """
    withdraw_drop(spark, layers, file_date, ["results"])
    backfill_drop(spark, layers, lambda name: read_drop(spark, raw_root, file_date, name), file_date, data_source, ["results"])


def start_results_ingest(
    spark: SparkSession,
    raw_root: str,
    layers: Layers,
    checkpoint_dir: str,
    data_source: str = "feed",
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Start the stream; with ``available_now`` it stops once every drop present
    has been applied (rerun it when new drops arrive), otherwise it polls."""
    writer = (
        results_drop_stream(spark, raw_root)
        .writeStream.foreachBatch(lambda df, _epoch: apply_drop_batch(spark, layers, df, data_source))
        .option("checkpointLocation", checkpoint_dir)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()
