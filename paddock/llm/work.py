"""Intermediate tables of the corpus jobs.

Jobs that need a result twice, or that loop, write it as Parquet under the
shared folder named in ``spark.checkpoint.dir`` and read it back.  The lineage
then starts at files which every executor can reach, so a lost executor costs
only the tasks it was running.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paddock.session import fresh_dir


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to a new folder under the shared work root and read it back."""
    path = fresh_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One Parquet table of a corpus folder."""
    return spark.read.parquet(f"{folder}/{name}.parquet")
