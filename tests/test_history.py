import datetime as dt

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from paddock.operators import history as H
from paddock.plans.table_jobs import TYPED_DRIVERS, driver_merge_batches

SNAP = "id BIGINT, v STRING"


def _versions(spark, n):
    base = dt.datetime(2026, 1, 1)
    return H.versions_frame(
        spark, [(0, base, "CREATE TABLE")] + [(i, base + dt.timedelta(days=7 * i), "REPLACE TABLE") for i in range(1, n + 1)]
    )


def _history(spark, snapshots):
    hist = H.empty_history(spark.createDataFrame([], SNAP))
    for i, rows in enumerate(snapshots, start=1):
        hist = H.record_version(hist, spark.createDataFrame(rows, SNAP), ["id"], i)
        hist = spark.createDataFrame(hist.collect(), hist.schema)
    return hist


def test_record_closes_changed_and_missing_rows_and_reopens_returning_states(spark):
    hist = _history(spark, [[(1, "a"), (2, None)], [(1, "b"), (2, None)], [(1, "a")], [(1, "a"), (2, None)]])
    got = {(r.id, r.v, r.valid_from, r.valid_to) for r in hist.collect()}
    assert got == {
        (1, "a", 1, 2), (1, "b", 2, 3), (1, "a", 3, None),
        (2, None, 1, 3), (2, None, 4, None),
    }
    versions = _versions(spark, 4)
    summary = [(r.version, r.rows_added, r.rows_removed) for r in H.summarize(hist, versions).collect()]
    assert summary == [(4, 1, 0), (3, 1, 2), (2, 1, 1), (1, 2, 0), (0, 0, 0)]
    at2 = {(r.id, r.v) for r in H.as_of_version(hist, versions, 2).collect()}
    assert at2 == {(1, "b"), (2, None)}
    at_time = {(r.id, r.v) for r in H.as_of_timestamp(hist, versions, dt.datetime(2026, 1, 22, 12)).collect()}
    assert at_time == {(1, "a")}
    with pytest.raises(H.VersionError):
        H.as_of_version(hist, versions, 9)
    with pytest.raises(H.VersionError):
        H.as_of_timestamp(hist, versions, dt.datetime(2025, 12, 1))


def test_expire_marks_versions_and_guards_zero_retention(spark):
    hist = _history(spark, [[(1, "a")], [(1, "b")], [(1, "c")]])
    versions = _versions(spark, 3)
    with pytest.raises(ValueError):
        H.expire(hist, versions, dt.datetime(2026, 2, 1), 0)
    kept, marked = H.expire(hist, versions, dt.datetime(2026, 1, 23), 24 * 3)
    # cutoff 2026-01-20: the row closed by version 2 (committed 01-15) goes
    assert {(r.v, r.valid_from) for r in kept.collect()} == {("b", 2), ("c", 3)}
    expired = {r.version: r.expired for r in marked.collect()}
    assert expired == {0: False, 1: True, 2: False, 3: False}
    with pytest.raises(H.VersionError):
        H.as_of_version(kept, marked, 1)
    kept0, _ = H.expire(hist, versions, dt.datetime(2026, 2, 1), 0, allow_zero_retention=True)
    assert [r.v for r in kept0.collect()] == ["c"]


def test_three_overlapping_driver_batches(spark):
    source = spark.createDataFrame(
        [(i, dt.date(1990, 1, 1), f"F{i}", f"S{i}") for i in range(1, 21)],
        "driverId BIGINT, dob DATE, forename STRING, surname STRING",
    )
    target = spark.createDataFrame([], TYPED_DRIVERS)
    out = {r.driverId: r for r in driver_merge_batches(source, target, dt.date(2026, 4, 12)).collect()}
    assert len(out) == 20
    assert {i for i, r in out.items() if r.updatedDate is not None} == set(range(1, 11))
    assert out[7].updatedDate == dt.date(2026, 4, 14) and out[3].updatedDate == dt.date(2026, 4, 15)
    assert out[3].createdDate == dt.date(2026, 4, 13) and out[18].createdDate == dt.date(2026, 4, 15)
    assert out[12].updatedDate is None and out[12].createdDate == dt.date(2026, 4, 14)


_SNAPSHOT = st.dictionaries(st.integers(1, 5), st.one_of(st.none(), st.sampled_from("abc")), max_size=5)


@settings(max_examples=10, deadline=None)
@given(st.lists(_SNAPSHOT, min_size=1, max_size=4))
def test_every_recorded_version_reads_back(spark, snapshots):
    hist = _history(spark, [sorted(s.items()) for s in snapshots])
    versions = _versions(spark, len(snapshots))
    for v, snap in enumerate(snapshots, start=1):
        got = sorted((r.id, r.v) for r in H.as_of_version(hist, versions, v).collect())
        assert got == sorted(snap.items())
    assert H.as_of_version(hist, versions, 0).count() == 0
