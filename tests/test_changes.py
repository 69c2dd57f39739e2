from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from paddock.operators.changes import (
    MergeConflictError,
    delete_where,
    merge,
    recode,
    update_where,
    upsert,
)

SCHEMA = "k BIGINT, v STRING"


def rows(df):
    return Counter(tuple(r) for r in df.collect())


def test_upsert_updates_inserts_and_keeps(spark):
    target = spark.createDataFrame([(1, "a"), (2, "b"), (2, "b"), (None, "n")], SCHEMA)
    source = spark.createDataFrame([(2, "B"), (3, "c"), (3, "c2"), (None, "m")], SCHEMA)
    got = rows(upsert(target, source, ["k"]))
    # both stored copies of key 2 take the new value; both new rows of key 3
    # are inserted; a null key never matches, so it is inserted again.
    assert got == Counter({(1, "a"): 1, (2, "B"): 2, (3, "c"): 1, (3, "c2"): 1, (None, "n"): 1, (None, "m"): 1})


def test_upsert_null_overwrites(spark):
    target = spark.createDataFrame([(1, "a")], SCHEMA)
    source = spark.createDataFrame([(1, None)], SCHEMA)
    assert rows(upsert(target, source, ["k"])) == Counter({(1, None): 1})


def test_two_source_rows_for_a_stored_key_fail(spark):
    target = spark.createDataFrame([(1, "a")], SCHEMA)
    source = spark.createDataFrame([(1, "x"), (1, "y")], SCHEMA)
    with pytest.raises(MergeConflictError):
        upsert(target, source, ["k"])


@settings(max_examples=15, deadline=None)
@given(
    st.lists(st.tuples(st.one_of(st.none(), st.integers(0, 4)), st.sampled_from("abc")), max_size=8),
    st.lists(st.tuples(st.one_of(st.none(), st.integers(0, 6)), st.sampled_from("xyz")), max_size=8),
)
def test_upsert_matches_a_model(spark, target_rows, source_rows):
    counts = Counter(k for k, _ in source_rows if k is not None)
    stored = {k for k, _ in target_rows if k is not None}
    target = spark.createDataFrame(target_rows, SCHEMA)
    source = spark.createDataFrame(source_rows, SCHEMA)
    if any(counts[k] > 1 for k in stored):
        with pytest.raises(MergeConflictError):
            upsert(target, source, ["k"])
        return
    new = {k: v for k, v in source_rows if k is not None}
    expected = Counter()
    for k, v in target_rows:
        expected[(k, new[k]) if k in new else (k, v)] += 1
    for k, v in source_rows:
        if k is None or k not in stored:
            expected[(k, v)] += 1
    assert rows(upsert(target, source, ["k"])) == expected


def test_merge_keeps_unlisted_columns_and_nulls_on_insert(spark):
    target = spark.createDataFrame([(1, "a", "2020-01-01", None)], "k BIGINT, v STRING, created STRING, updated STRING")
    source = spark.createDataFrame([(1, "A"), (2, "b")], SCHEMA)
    got = merge(
        target,
        source,
        ["k"],
        update={"v": F.col("s.v"), "updated": F.lit("2020-02-02")},
        insert={"k": F.col("s.k"), "v": F.col("s.v"), "created": F.lit("2020-02-02")},
    )
    assert rows(got) == Counter({(1, "A", "2020-01-01", "2020-02-02"): 1, (2, "b", "2020-02-02", None): 1})


def test_update_and_delete_leave_unknown_rows(spark):
    df = spark.createDataFrame([(1, "a"), (2, None), (3, "c")], SCHEMA)
    upd = update_where(df, {"k": F.col("k") * 10, "v": F.concat(F.col("v"), F.col("k").cast("string"))}, F.col("v") == "a")
    # every assignment sees the old row
    assert rows(upd) == Counter({(10, "a1"): 1, (2, None): 1, (3, "c"): 1})
    assert rows(delete_where(df, F.col("v") == "a")) == Counter({(2, None): 1, (3, "c"): 1})


def test_recode_first_true_branch_wins(spark):
    df = spark.createDataFrame([(1, "a"), (2, "b"), (3, None)], SCHEMA)
    got = recode(df, "v", [(F.col("k") <= 2, F.lit("low")), (F.col("k") == 2, F.lit("two"))])
    assert rows(got) == Counter({(1, "low"): 1, (2, "low"): 1, (3, None): 1})
