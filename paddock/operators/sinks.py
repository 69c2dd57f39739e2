"""Sinks: writing DataFrames to Parquet folders and catalog tables.

All writes go through Spark's file writers.  Partitioned writes ask the
adaptive planner to rebalance rows by the partition column first, so each
partition is written by a few well-sized tasks instead of one file per task and
value, and a hot partition is split instead of landing in one task.

``rewrite`` covers the case where the new content is computed from the very
table being replaced: it writes to a fresh staging folder first, then copies the
staged files over the target, so a failure before the copy leaves the target as
it was and a failure during the copy can be finished by copying again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ..session import file_system, fresh_dir


def _partitioned_writer(df: DataFrame, partition_by: Sequence[str] | None, cluster: bool = True):
    if partition_by and cluster:
        df = df.hint("rebalance", *partition_by)
    # Sizes of values are counted for every row, and Spark does not read them.
    writer = df.write.option("parquet.size.statistics.enabled", "false")
    return writer.partitionBy(*partition_by) if partition_by else writer


def write_path(
    df: DataFrame, path: str, partition_by: Sequence[str] | None = None, cluster: bool = True
) -> None:
    """Replace whatever the folder held (all partitions), no catalog entry.

    ``cluster=False`` skips the rebalance when ``df`` is already laid out by
    partition (read from a table partitioned the same way), saving a shuffle.
    """
    _partitioned_writer(df, partition_by, cluster).mode("overwrite").option(
        "partitionOverwriteMode", "static"
    ).parquet(path)


def overwrite_partitions(
    df: DataFrame, path: str, partition_by: Sequence[str], cluster: bool = True
) -> None:
    """Replace only the partitions present in ``df``; create the table when absent.

    Partitions that receive no rows keep their files untouched.
    """
    if not partition_by:
        raise ValueError("overwrite_partitions needs at least one partition column")
    _partitioned_writer(df, partition_by, cluster).mode("overwrite").option(
        "partitionOverwriteMode", "dynamic"
    ).parquet(path)


def append_path(df: DataFrame, path: str, partition_by: Sequence[str] | None = None) -> None:
    _partitioned_writer(df, partition_by).mode("append").parquet(path)


def stage(
    spark: SparkSession, df: DataFrame, partition_by: Sequence[str] | None = None, cluster: bool = True
) -> str:
    """Write ``df`` to a new staging folder and return its path."""
    path = fresh_dir(spark, "stage")
    write_path(df, path, partition_by, cluster)
    return path


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written to the work folder and read back: what builds on it runs it once, and lost tasks need not go behind it."""
    path = fresh_dir(df.sparkSession, label)
    write_path(df, path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def copy_stage(
    spark: SparkSession,
    staged: str,
    schema: StructType,
    target: str,
    partition_by: Sequence[str] | None = None,
    dynamic: bool = False,
) -> None:
    """Copy a staged table over ``target``: all of it, or (``dynamic``) only
    the partitions the stage holds.  Safe to repeat.  The staged files are
    already laid out by partition, so they are copied without a shuffle."""
    df = spark.read.schema(schema).parquet(staged)
    if dynamic:
        overwrite_partitions(df, target, partition_by, cluster=False)
    else:
        write_path(df, target, partition_by, cluster=False)


def remove_stage(spark: SparkSession, staged: str) -> None:
    """Delete a staging folder made by ``stage`` in this run."""
    fs, p = file_system(spark, staged)
    fs.delete(p, True)


def rewrite(
    spark: SparkSession,
    df: DataFrame,
    target: str,
    partition_by: Sequence[str] | None = None,
    dynamic: bool = False,
    cluster: bool = True,
) -> None:
    """Replace ``target`` (or, ``dynamic``, its partitions present in ``df``) with
    ``df``, which may read ``target`` itself.  ``cluster`` is as in ``write_path``."""
    staged = stage(spark, df, partition_by, cluster)
    copy_stage(spark, staged, df.schema, target, partition_by, dynamic)
    remove_stage(spark, staged)


def is_table_folder(spark: SparkSession, path: str) -> bool:
    """True when a table was written to ``path``: it holds a data file, or the
    success marker of a write without rows.

    The marker alone proves nothing, since clusters may switch it off.  The
    listing stops at the first data file; files of unfinished tasks lie in
    hidden folders and do not count."""
    fs, p = file_system(spark, path)
    if not fs.exists(p):
        return False
    base = str(fs.makeQualified(p).toString()).rstrip("/") + "/"
    files = fs.listFiles(p, True)
    while files.hasNext():
        below = str(files.next().getPath().toString()).removeprefix(base)
        if below == "_SUCCESS" or not any(part.startswith(("_", ".")) for part in below.split("/")):
            return True
    return False


# --- catalog tables -------------------------------------------------------


def create_table_strict(df: DataFrame, name: str) -> None:
    """Create a managed table; fails when the name exists, leaving it unchanged.

    Dropping a managed table deletes its files.
    """
    df.write.format("parquet").mode("errorifexists").saveAsTable(name)


def create_table_if_absent(df: DataFrame, name: str) -> bool:
    """Materialise ``df`` as a table only when no table of that name exists.

    Returns True when the table was created.  The query is not run at all when
    the table exists.
    """
    spark = df.sparkSession
    if spark.catalog.tableExists(name):
        return False
    df.write.format("parquet").mode("errorifexists").saveAsTable(name)
    return True


def write_external_table(df: DataFrame, name: str, path: str) -> None:
    """Write ``df`` to ``path`` and register it as ``name``; dropping the
    registration later keeps the files."""
    df.write.format("parquet").mode("overwrite").option("path", path).saveAsTable(name)


def declare_table(
    spark: SparkSession,
    name: str,
    columns_ddl: str,
    path: str | None = None,
    partitioned_by: Sequence[str] | None = None,
) -> None:
    """CREATE TABLE with a declared schema before any data exists."""
    parts = f" PARTITIONED BY ({', '.join(partitioned_by)})" if partitioned_by else ""
    loc = f" LOCATION '{path}'" if path else ""
    spark.sql(f"CREATE TABLE {name} ({columns_ddl}) USING parquet{parts}{loc}")


def insert_by_position(df: DataFrame, name: str) -> None:
    """Append ``df`` to a declared table, binding columns by position.

    Each value is cast to the column's declared type first: fractional numbers
    to whole ones truncate toward zero, and a value outside the target type's
    range fails the append instead of wrapping.
    """
    spark = df.sparkSession
    target = spark.table(name).schema
    if len(target.fields) != len(df.columns):
        raise ValueError(f"{name} has {len(target.fields)} columns, the query {len(df.columns)}")
    cols = []
    for field, src in zip(target.fields, df.columns):
        cols.append(_checked_cast(F.col(src), df.schema[src].dataType, field.dataType).alias(field.name))
    df.select(*cols).write.insertInto(name)


_INT_RANGE = {
    "tinyint": (-(2**7), 2**7 - 1),
    "smallint": (-(2**15), 2**15 - 1),
    "int": (-(2**31), 2**31 - 1),
    "bigint": (-(2**63), 2**63 - 1),
}


def _checked_cast(c, src_type, dst_type):
    dst = dst_type.simpleString()
    if dst in _INT_RANGE and src_type.simpleString() in ("double", "float") or (
        dst in _INT_RANGE and src_type.simpleString().startswith("decimal")
    ):
        lo, hi = _INT_RANGE[dst]
        trunc = F.when(c >= 0, F.floor(c)).otherwise(F.ceil(c))
        return F.when(c.isNull(), F.lit(None).cast(dst_type)).when(
            (trunc >= F.lit(lo)) & (trunc <= F.lit(hi)), trunc.cast(dst_type)
        ).otherwise(F.raise_error(F.lit(f"value out of range for {dst}")).cast(dst_type))
    if dst in _INT_RANGE and src_type.simpleString() in _INT_RANGE:
        lo, hi = _INT_RANGE[dst]
        return F.when(c.isNull() | ((c >= F.lit(lo)) & (c <= F.lit(hi))), c.cast(dst_type)).otherwise(
            F.raise_error(F.lit(f"value out of range for {dst}")).cast(dst_type)
        )
    return c.cast(dst_type)


def register_location(
    spark: SparkSession, name: str, path: str, columns_ddl: str, partitioned_by: Sequence[str] = ()
) -> DataFrame:
    """Attach an existing table folder under a catalog name without writing data,
    and return the table read by name.

    Attaching the same folder again brings the name up to date with the files and
    partitions now there; a name that stands for another folder raises
    ``ValueError``.
    """
    if spark.catalog.tableExists(name):
        described = spark.sql(f"DESCRIBE TABLE EXTENDED {name}").where("col_name = 'Location'").first()
        fs, wanted = file_system(spark, path)
        if described is None or file_system(spark, described.data_type)[1].toUri().getPath() != (
            fs.makeQualified(wanted).toUri().getPath()
        ):
            raise ValueError(f"{name} exists and is not the table at {path}")
    parts = f" PARTITIONED BY ({', '.join(partitioned_by)})" if partitioned_by else ""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({columns_ddl}) USING parquet{parts} LOCATION '{path}'")
    if partitioned_by:
        spark.sql(f"MSCK REPAIR TABLE {name} SYNC PARTITIONS")
    spark.catalog.refreshTable(name)
    return spark.table(name)


def schema_ddl(schema: StructType, last: Sequence[str] = ()) -> str:
    """Column list DDL of a schema, e.g. for CREATE TABLE; ``last`` columns
    (partition columns) are moved to the end, where a partitioned table keeps them."""
    fields = [f for f in schema.fields if f.name not in last] + [
        f for n in last for f in schema.fields if f.name == n
    ]
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in fields)
