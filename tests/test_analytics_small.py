"""Race analyses on small made-up rows with the awkward cases spelled out."""

import math

from paddock.plans import analytics
from paddock.sources.feeds import feed

LAPS = feed("lap_times").schema + ", file_date STRING"
D = "2026-01-01"


def test_position_changes_without_a_first_lap(spark):
    laps = spark.createDataFrame(
        [(1, 1, 1, 5, None, 90000, D), (1, 1, 2, 3, None, 89000, D), (1, 1, 2, 3, None, 89000, D),
         (1, 2, 2, 1, None, 88000, D), (1, 2, 3, None, None, 88000, D)],
        LAPS,
    )
    got = {(r.race_id, r.driver_id): (r.first_position, r.last_lap, r.last_position, r.gained)
           for r in analytics.position_changes(laps).collect()}
    assert got == {(1, 1): (5, 2, 3, 2), (1, 2): (None, 3, None, None)}


def test_fastest_lap_ties_and_repeats(spark):
    laps = spark.createDataFrame(
        [(1, 1, 3, 1, None, 80000, D), (1, 1, 3, 1, None, 80000, D), (1, 2, 4, 2, None, 80000, D),
         (1, 3, 5, 3, None, None, D), (2, 1, 1, 1, None, 70000, D)],
        LAPS,
    )
    got = sorted(tuple(r) for r in analytics.fastest_laps(laps).collect())
    assert got == [(1, 1, 3, 80000), (1, 2, 4, 80000), (2, 1, 1, 70000)]


def test_clean_laps_skip_lap_one_pit_laps_and_repeats(spark):
    laps = spark.createDataFrame(
        [(1, 1, 1, 1, None, 95000, D), (1, 1, 2, 1, None, 90000, D), (1, 1, 2, 1, None, 90000, D),
         (1, 1, 3, 1, None, 110000, D), (1, 1, 4, 1, None, 92000, D), (1, 2, 2, 2, None, 91000, D)],
        LAPS,
    )
    pits = spark.createDataFrame([(1, 1, 1, 3, None, "20.0", 20000, D)], feed("pit_stops").schema + ", file_date STRING")
    got = {(r.race_id, r.driver_id): (r.clean_laps, r.avg_ms, r.stddev_ms)
           for r in analytics.clean_lap_pace(laps, pits).collect()}
    assert got[(1, 1)][0] == 2 and got[(1, 1)][1] == 91000.0
    assert math.isclose(got[(1, 1)][2], math.sqrt(2) * 1000)
    assert got[(1, 2)] == (1, 91000.0, None)


def test_qualifying_gaps_parse_and_latest_drop(spark):
    q = spark.createDataFrame(
        [(1, 10, 1, 1, 1, 1, "1:20.100", "1:19.900", "", "2026-01-01"),
         (2, 10, 2, 1, 2, 2, "1:21.000", None, "bad", "2026-01-01"),
         (2, 11, 2, 1, 2, 3, "1:22.000", None, None, "2026-01-08"),
         (3, 10, 3, 1, 3, 3, None, "", None, "2026-01-01")],
        feed("qualifying").schema + ", file_date STRING",
    )
    got = {r.qualify_id: (r.race_id, r.best_ms, r.gap_ms) for r in analytics.qualifying_gaps(q).collect()}
    assert got == {1: (10, 79900, 0), 2: (11, 82000, 0), 3: (10, None, None)}
