"""Queries over the small archive checked against brute force in pandas."""

import math

import pandas as pd

from paddock.plans import analytics
from paddock.sources.archive import latest_drop, read_archive
from paddock.streaming.leaders import race_leaders


def _pdf(spark, root, name):
    return read_archive(spark, root, name).toPandas()


def test_lap_time_quantiles_within_rank_tolerance(spark, small_archive):
    got = analytics.lap_time_quantiles_job(spark, small_archive).toPandas()
    laps = _pdf(spark, small_archive, "lap_times").drop_duplicates(["raceId", "driverId", "lap"])
    races = latest_drop(spark, small_archive, "races").toPandas()[["raceId", "circuitId"]]
    laps = laps[laps.milliseconds.notna()].merge(races, on="raceId")
    for row in got.itertuples():
        values = sorted(laps[laps.circuitId == row.circuit_id].milliseconds.tolist())
        assert row.laps == len(values)
        for q, est in ((0.5, row.median_ms), (0.9, row.p90_ms)):
            target = math.ceil(q * len(values))
            ranks = [i + 1 for i, v in enumerate(values) if v == est]
            assert ranks and min(abs(r - target) for r in ranks) <= max(1, 0.01 * len(values))


def test_drivers_per_season_close_to_exact(spark, small_archive):
    got = analytics.drivers_per_season_approx_job(spark, small_archive).toPandas().set_index("race_year")
    cur = analytics.results_current_job(spark, small_archive).toPandas()
    races = latest_drop(spark, small_archive, "races").toPandas()[["raceId", "year"]]
    exact = cur.merge(races, left_on="race_id", right_on="raceId").groupby("year").driver_id.nunique()
    for year, n in exact.items():
        assert abs(got.loc[year, "drivers"] - n) <= (0 if n < 100 else 0.05 * n)


def test_race_leaders_match_brute_force(spark, small_archive):
    laps = read_archive(spark, small_archive, "lap_times")
    got = {r.race_id: (r.last_lap, r.leader_id) for r in race_leaders(laps).collect()}
    pdf = laps.toPandas()
    for race, g in pdf.groupby("raceId"):
        last = g.lap.max()
        leaders = g[(g.lap == last) & (g.position == 1)].driverId
        expected = (last, int(leaders.min()) if len(leaders) else None)
        assert got[race] == expected


def test_teammate_pairs_balance(spark, small_archive):
    df = analytics.teammate_head_to_head_job(spark, small_archive).toPandas()
    both = df.merge(df, left_on=["race_year", "constructor_id", "driver_id", "teammate_id"],
                    right_on=["race_year", "constructor_id", "teammate_id", "driver_id"], suffixes=("", "_other"))
    # every pair appears in both orders with the same shared races, and no
    # race has two winners of a comparison
    assert len(both) == len(df)
    assert (both.races_together == both.races_together_other).all()
    assert (both.ahead + both.ahead_other <= both.races_together).all()
    assert isinstance(df, pd.DataFrame)


def test_upper_names_match_python_upper(spark, small_archive):
    got = {r.driver_id: (r.forename, r.surname) for r in analytics.upper_names_job(spark, small_archive).collect()}
    drivers = latest_drop(spark, small_archive, "drivers").collect()
    assert len(got) == len(drivers)
    for d in drivers:
        name = d["name"]
        fore = name.forename.upper() if name is not None and name.forename is not None else None
        sur = name.surname.upper() if name is not None and name.surname is not None else None
        assert got[d.driverId] == (fore, sur)


def test_upsert_builds_on_the_drop_side(spark, small_archive):
    from paddock.operators.changes import upsert

    laps = read_archive(spark, small_archive, "lap_times").drop("file_date")
    drop = laps.limit(10)
    plan = upsert(laps, drop, ["raceId", "driverId", "lap"], check=False)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" not in plan
    assert plan.count("BuildRight") >= 3
