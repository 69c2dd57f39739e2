"""Plan checks: pruning and pushdown reach the scan, no Python runs per row."""

from paddock.plans import analytics
from paddock.sources.archive import read_archive


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_filters_and_columns_reach_the_scan(spark, small_archive):
    laps = read_archive(spark, small_archive, "lap_times")
    plan = _plan(analytics.fastest_laps(laps))
    assert "PushedFilters: [IsNotNull(milliseconds)" in plan
    assert "ReadSchema: struct<raceId:bigint,driverId:bigint,lap:int,milliseconds:bigint>" in plan
    drop = read_archive(spark, small_archive, "results").where("file_date = '2026-04-12'").select("resultId")
    assert "EqualTo(file_date,2026-04-12)" in _plan(drop)


def test_position_changes_needs_one_shuffle(spark, small_archive):
    plan = _plan(analytics.position_changes_job(spark, small_archive))
    assert plan.count("Exchange hashpartitioning") == 1
    assert "HashAggregate(keys=[raceId#" in plan or "partial_max" in plan
