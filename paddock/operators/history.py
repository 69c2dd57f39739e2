"""Table history on ordinary tables: versions as validity ranges.

A history table holds every state a keyed table has had, one row per key and
maximal run of versions with one state, with ``valid_from`` (first version of
the run) and ``valid_to`` (first version after it; null while current).  A
separate versions table lists ``version, committed_at, operation, expired``.

* ``record_version`` applies one new snapshot: open rows whose state changed or
  whose key vanished are closed, and new states are opened.  States are
  compared column by column with null-safe equality.
* ``summarize`` is the newest-first log: rows added and removed per version.
* ``as_of_version`` / ``as_of_timestamp`` read the table as it stood; an
  unknown or expired version raises instead of returning a partial table.
* ``expire`` drops superseded rows closed at or before a retention cutoff and
  marks the versions that needed them as expired.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

VERSIONS_SCHEMA = "version INT, committed_at TIMESTAMP, operation STRING, expired BOOLEAN"


class VersionError(LookupError):
    """A version or time that the history cannot answer."""


def empty_history(snapshot_schema_df: DataFrame) -> DataFrame:
    """An empty history for tables shaped like ``snapshot_schema_df``."""
    return (
        snapshot_schema_df.limit(0)
        .withColumn("valid_from", F.lit(None).cast("int"))
        .withColumn("valid_to", F.lit(None).cast("int"))
    )


def record_version(
    history: DataFrame, snapshot: DataFrame, keys: Sequence[str], version: int
) -> DataFrame:
    """History after the table is replaced by ``snapshot`` at ``version``.

    ``snapshot`` must hold each key once.  Closed rows pass through untouched;
    only open rows are joined with the snapshot (on the key).
    """
    keys = list(keys)
    state_cols = [c for c in snapshot.columns]
    closed = history.where(F.col("valid_to").isNotNull())
    open_rows = history.where(F.col("valid_to").isNull())
    o = open_rows.select(*[F.col(c).alias(f"o__{c}") for c in state_cols], F.col("valid_from").alias("o__from"))
    s = snapshot.select(*[F.col(c).alias(f"s__{c}") for c in state_cols], F.lit(True).alias("s__present"))
    j = o.join(s, reduce(lambda a, b: a & b, [o[f"o__{k}"] == s[f"s__{k}"] for k in keys]), "full_outer")
    in_open = F.col("o__from").isNotNull()
    in_snap = F.col("s__present").isNotNull()
    same = reduce(
        lambda a, b: a & b, [F.col(f"o__{c}").eqNullSafe(F.col(f"s__{c}")) for c in state_cols]
    )
    v = F.lit(version).cast("int")
    # Rows carried from the open set: kept open if unchanged, else closed now.
    carried = j.where(in_open).select(
        *[F.col(f"o__{c}").alias(c) for c in state_cols],
        F.col("o__from").alias("valid_from"),
        F.when(in_snap & same, F.lit(None).cast("int")).otherwise(v).alias("valid_to"),
    )
    # New states: keys not open before, or whose state changed.
    opened = j.where(in_snap & (~in_open | ~same)).select(
        *[F.col(f"s__{c}").alias(c) for c in state_cols],
        v.alias("valid_from"),
        F.lit(None).cast("int").alias("valid_to"),
    )
    return closed.unionByName(carried).unionByName(opened)


def versions_frame(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Build a versions table from ``(version, committed_at, operation)`` rows."""
    return spark.createDataFrame([(v, t, op, False) for v, t, op in rows], VERSIONS_SCHEMA)


def summarize(history: DataFrame, versions: DataFrame) -> DataFrame:
    """One row per version, newest first: commit time, operation, rows added
    (opened) and removed (closed) by it."""
    added = history.groupBy(F.col("valid_from").alias("version")).agg(F.count(F.lit(1)).alias("rows_added"))
    removed = history.where(F.col("valid_to").isNotNull()).groupBy(F.col("valid_to").alias("version")).agg(
        F.count(F.lit(1)).alias("rows_removed")
    )
    return (
        versions.join(added, "version", "left")
        .join(removed, "version", "left")
        .select(
            F.col("version").cast("int").alias("version"),
            "committed_at",
            "operation",
            F.coalesce("rows_added", F.lit(0)).cast("bigint").alias("rows_added"),
            F.coalesce("rows_removed", F.lit(0)).cast("bigint").alias("rows_removed"),
        )
        .orderBy(F.col("version").desc())
    )


def _check_version(versions: DataFrame, version: int) -> None:
    row = versions.where(F.col("version") == version).select("expired").limit(1).collect()
    if not row:
        raise VersionError(f"version {version} does not exist")
    if row[0].expired:
        raise VersionError(f"version {version} has expired")


def as_of_version(history: DataFrame, versions: DataFrame, version: int) -> DataFrame:
    """The table's rows as they stood at ``version`` (history columns dropped)."""
    _check_version(versions, version)
    v = F.lit(version)
    return history.where(
        (F.col("valid_from") <= v) & (F.col("valid_to").isNull() | (v < F.col("valid_to")))
    ).drop("valid_from", "valid_to")


def version_at(versions: DataFrame, ts) -> int:
    """The last version committed at or before ``ts``."""
    row = versions.where(F.col("committed_at") <= F.lit(ts).cast("timestamp")).agg(F.max("version")).first()
    if row is None or row[0] is None:
        raise VersionError(f"no version was committed at or before {ts}")
    return int(row[0])


def as_of_timestamp(history: DataFrame, versions: DataFrame, ts) -> DataFrame:
    return as_of_version(history, versions, version_at(versions, ts))


def expire(
    history: DataFrame,
    versions: DataFrame,
    now: _dt.datetime,
    retention_hours: float,
    allow_zero_retention: bool = False,
) -> tuple[DataFrame, DataFrame]:
    """Drop rows closed by a version committed at or before ``now - retention``.

    Returns ``(kept_history, versions)`` where versions that needed a removed
    row are marked ``expired``.  Zero retention removes every closed row and
    needs ``allow_zero_retention``.
    """
    if retention_hours < 0:
        raise ValueError("retention must not be negative")
    if retention_hours == 0 and not allow_zero_retention:
        raise ValueError("zero retention removes all history; pass allow_zero_retention=True")
    cutoff = now - _dt.timedelta(hours=retention_hours)
    closing = versions.select(F.col("version").alias("__closed_by"), F.col("committed_at").alias("__closed_at"))
    h = history.join(closing, history["valid_to"] == closing["__closed_by"], "left")
    if retention_hours == 0:
        keep = F.col("valid_to").isNull()
    else:
        keep = F.col("valid_to").isNull() | (F.col("__closed_at") > F.lit(cutoff).cast("timestamp"))
    kept = h.where(keep).drop("__closed_by", "__closed_at")
    # Distinct ranges only: at most one per pair of versions, however many rows.
    removed = h.where(~keep).select("valid_from", "valid_to").distinct()
    # A version needs a removed row when valid_from <= version < valid_to.
    needed = (
        versions.select("version")
        .join(removed, (F.col("valid_from") <= F.col("version")) & (F.col("version") < F.col("valid_to")), "left_semi")
        .select("version", F.lit(True).alias("__gone"))
    )
    marked = (
        versions.join(needed, "version", "left")
        .withColumn("expired", F.col("expired") | F.coalesce(F.col("__gone"), F.lit(False)))
        .drop("__gone")
    )
    return kept, marked
