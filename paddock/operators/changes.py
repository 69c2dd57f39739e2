"""Row-level changes as DataFrame operators: upsert, merge, update, delete.

Plain Parquet tables have no MERGE, UPDATE or DELETE, so each change is a
function from DataFrames to the DataFrame of the table's new rows; a sink then
writes it.  The semantics follow SQL MERGE:

* keys are a list of columns compared with ``=``; a null key never matches, so
  a source row with a null key is always inserted;
* one source row updates every target row with its key (target duplicates stay
  duplicates); two source rows for one stored key are an error
  (``MergeConflictError``) and nothing is changed;
* a null in the source overwrites the stored value;
* every assignment and the predicate of an update see the old row.

Joins are on the key columns only and always build on the source's side, so
when the source (one drop) is small Spark's adaptive planner broadcasts it and
the target is only scanned, never shuffled.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.columns import key_text

_T = "__in_target"
_S = "__in_source"


class MergeConflictError(ValueError):
    """Several source rows carry the key of one stored row."""

    def __init__(self, keys: Sequence[str], examples: list[str]):
        self.keys = tuple(keys)
        self.examples = examples
        super().__init__(
            f"merge on {list(keys)}: several source rows match one target row, e.g. {examples}"
        )


def _keys_not_null(keys: Sequence[str]) -> Column:
    return reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys])


def repeated_source_keys(source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Non-null keys held by two or more source rows, with their row counts."""
    return (
        source.where(_keys_not_null(keys))
        .groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("rows"))
        .where(F.col("rows") > 1)
    )


def conflicting_keys(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Source keys held by two or more source rows and present in the target.

    Columns: the key columns and ``rows`` (source rows with that key).
    """
    return repeated_source_keys(source, keys).join(target.select(*keys), list(keys), "left_semi")


def check_no_conflicts(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> None:
    """Raise ``MergeConflictError`` when the merge would be ambiguous.

    The source is checked on its own first; only when it repeats a key is the
    target consulted, so the usual case never scans the target for this.
    """
    repeated = repeated_source_keys(source, keys)
    if not repeated.limit(1).collect():
        return
    # The stored keys among the repeated ones: the target's keys are scanned
    # and probed against the (small) repeated set, which is the side built.
    sample = target.select(*keys).join(repeated.select(*keys), list(keys), "left_semi")
    sample = sample.select(key_text(keys).alias("k")).limit(5).collect()
    if sample:
        raise MergeConflictError(keys, [r.k for r in sample])


def upsert(
    target: DataFrame, source: DataFrame, keys: Sequence[str], check: bool = True, outcome: str | None = None
) -> DataFrame:
    """New rows of ``target`` after matched rows take every source value and
    unmatched source rows are inserted (repeats included).

    ``check`` first verifies that no stored key is matched by two source rows
    and raises ``MergeConflictError`` otherwise.  Output columns are the
    target's, in its order; the source must carry all of them.  ``outcome``
    names a further column that tells ``kept``, ``updated`` and ``inserted`` rows
    apart.

    The target is read twice: once whole, left-joined to the source on the
    keys (each stored row meets at most one source row, so the join never
    multiplies rows; a matched row takes the source's values), and once for
    its keys alone, to find the source rows that match nothing.  A small
    source is broadcast, so neither pass shuffles the target.
    """
    keys = list(keys)
    cols = target.columns
    if check:
        check_no_conflicts(target, source, keys)
    values = [c for c in cols if c not in keys]
    src = source.where(_keys_not_null(keys)).select(
        *keys, *[F.col(c).alias(f"__s_{c}") for c in values], F.lit(True).alias(_S)
    )
    updated = target.join(src, keys, "left").select(
        *[
            F.col(c) if c in keys else F.when(F.col(_S), F.col(f"__s_{c}")).otherwise(F.col(c)).alias(c)
            for c in cols
        ],
        *([F.when(F.col(_S), "updated").otherwise("kept").alias(outcome)] if outcome else []),
    )
    # Stored keys the source carries: the target's keys semi-joined to the
    # source's (the small side is the one built), so the anti-join that finds
    # new rows only ever holds keys of the drop.
    src_keys = src.select(*keys).distinct()
    matched = target.select(*keys).join(src_keys, keys, "left_semi").distinct()
    inserted = source.join(matched, keys, "left_anti").select(*cols, *([F.lit("inserted").alias(outcome)] if outcome else []))
    return updated.unionByName(inserted)


def merge(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    update: Mapping[str, Column] | None,
    insert: Mapping[str, Column] | None,
    check: bool = True,
) -> DataFrame:
    """MERGE with separate assignments for matched and unmatched rows.

    Expressions refer to the stored row as ``t.<col>`` and to the source row as
    ``s.<col>``.  On a match, columns missing from ``update`` keep their stored
    value; on an insert, columns missing from ``insert`` are null.  ``update``
    or ``insert`` set to None leaves out that clause.  Output columns are the
    target's.
    """
    keys = list(keys)
    if check:
        check_no_conflicts(target, source, keys)
    t = target.withColumn(_T, F.lit(True)).alias("t")
    s = source.withColumn(_S, F.lit(True)).alias("s")
    cond = reduce(lambda a, b: a & b, [F.col(f"t.{k}") == F.col(f"s.{k}") for k in keys])
    j = t.join(s, cond, "full_outer")
    in_t = F.col(f"t.{_T}").isNotNull()
    in_s = F.col(f"s.{_S}").isNotNull()
    if insert is None:
        j = j.where(in_t)
    out = []
    for c in target.columns:
        dtype = target.schema[c].dataType
        stored = F.col(f"t.{c}")
        new_val = update.get(c, stored) if update is not None else stored
        ins_val = (insert or {}).get(c, F.lit(None))
        out.append(
            F.when(in_t & in_s, new_val.cast(dtype))
            .when(in_t, stored)
            .otherwise(ins_val.cast(dtype))
            .alias(c)
        )
    return j.select(*out)


def update_where(df: DataFrame, values: Mapping[str, Column], where: Column | None = None) -> DataFrame:
    """UPDATE: set columns on rows where ``where`` is true.

    A null predicate leaves the row alone; each new value is cast to the
    column's type and is computed from the old row.
    """
    hit = F.lit(True) if where is None else F.coalesce(where, F.lit(False))
    unknown = set(values) - set(df.columns)
    if unknown:
        raise ValueError(f"unknown columns {sorted(unknown)}")
    return df.select(
        *[
            (F.when(hit, values[c].cast(df.schema[c].dataType)).otherwise(F.col(c)).alias(c))
            if c in values
            else F.col(c)
            for c in df.columns
        ]
    )


def recode(df: DataFrame, column: str, branches: Sequence[tuple[Column, Column]]) -> DataFrame:
    """UPDATE ... SET c = CASE WHEN p1 THEN v1 WHEN p2 THEN v2 ... ELSE c END.

    The first true branch wins; a row no branch matches keeps its value.
    """
    expr = None
    for pred, val in branches:
        expr = F.when(pred, val) if expr is None else expr.when(pred, val)
    new = expr.otherwise(F.col(column)) if expr is not None else F.col(column)
    return update_where(df, {column: new})


def delete_where(df: DataFrame, where: Column) -> DataFrame:
    """DELETE: drop rows where the predicate is true; unknown (null) keeps the row."""
    return df.where(~F.coalesce(where, F.lit(False)))
