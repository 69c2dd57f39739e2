"""Live race leaders from lap times read as a stream.

Per race, the state is two values: the greatest lap seen, and the greatest
``(lap, -driverId)`` among rows with position 1.  Both are ``max`` aggregates,
so Spark keeps them in its state store across micro-batches, merges partial
results map-side, and the answer does not depend on the order or repetition of
rows: the leader is the driver placed first on the last lap seen (the smallest
id if several are), or null when no such row has arrived yet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..operators.sinks import rewrite
from ..session import ANY_FILE_AGE, fresh_dir
from ..sources.feeds import feed

LEADERS_SCHEMA = "race_id BIGINT, last_lap INT, leader_id BIGINT, race_block BIGINT"


def read_leaders(spark: SparkSession, table_path: str) -> DataFrame:
    return spark.read.schema(LEADERS_SCHEMA).parquet(table_path).select("race_id", "last_lap", "leader_id")


def lap_times_stream(spark: SparkSession, raw_root: str) -> DataFrame:
    """Every drop's lap-time CSV files under ``raw_root`` as a stream."""
    f = feed("lap_times")
    return (
        spark.readStream.schema(f.schema)
        .option("header", "false")
        .option("maxFileAge", ANY_FILE_AGE)
        .csv(f"{raw_root.rstrip('/')}/*/{f.layout}")
    )


def race_leaders(laps: DataFrame) -> DataFrame:
    """Per race: last lap seen and the leader on it (batch or streaming input)."""
    agg = laps.groupBy("raceId").agg(
        F.max("lap").alias("last_lap"),
        F.max(
            F.when(
                (F.col("position") == 1) & F.col("lap").isNotNull() & F.col("driverId").isNotNull(),
                F.struct(F.col("lap").alias("lap"), (-F.col("driverId")).alias("neg_driver")),
            )
        ).alias("__lead"),
    )
    return agg.select(
        F.col("raceId").alias("race_id"),
        F.col("last_lap"),
        F.when(F.col("__lead.lap") == F.col("last_lap"), -F.col("__lead.neg_driver")).alias("leader_id"),
    )


def start_race_leaders(
    spark: SparkSession, raw_root: str, table_path: str, checkpoint_dir: str, available_now: bool = True
) -> StreamingQuery:
    """Keep a table of race leaders up to date from the lap-time stream.

    Each micro-batch emits the races whose state changed (update mode); they
    are merged into the stored table by race id, rewriting only the race-block
    partitions that hold changed races.
    """
    from ..operators.changes import upsert
    from ..operators.sinks import is_table_folder, write_path

    schema = "race_id BIGINT, last_lap INT, leader_id BIGINT, race_block BIGINT"
    block = F.expr(feed("lap_times").partition_expr)

    def merge_batch(changed: DataFrame, _epoch: int) -> None:
        # Stored once: every use of the batch would run its aggregation again.  Read back outside
        # the stream, whose plans are not adaptive and would write a file per task and block.
        path = fresh_dir(spark, "changed-races")
        write_path(changed.dropDuplicates(["race_id"]).withColumn("race_block", block), path)
        changed = spark.read.schema(schema).parquet(path)
        cols = ["race_id", "last_lap", "leader_id", "race_block"]
        if not is_table_folder(spark, table_path):
            # The first write creates the table (and its completion marker).
            write_path(changed.select(*cols), table_path, ["race_block"])
            return
        touched = changed.select("race_block").distinct()
        current = spark.read.schema(schema).parquet(table_path).join(touched, "race_block", "left_semi")
        new = upsert(current, changed, ["race_id"], check=False)
        rewrite(spark, new.select(*cols), table_path, ["race_block"], dynamic=True)

    writer = (
        race_leaders(lap_times_stream(spark, raw_root))
        .writeStream.outputMode("update")
        .foreachBatch(merge_batch)
        .option("checkpointLocation", checkpoint_dir)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
