import pytest
from pyspark.sql import functions as F

from paddock.plans import marts

# The small golden case: race results of two seasons.
GOLDEN = [
    (1, 2013, "A", "X", 1, 25.0),
    (1, 2013, "B", "Y", None, None),
    (2, 2014, "A", "X", 1, 10.0),
    (2, 2014, "B", "Y", 2, 5.0),
    (2, 2014, "C", "Y", 3, 4.0),
    (2, 2014, "D", "X", 10, 1.0),
    (3, 2014, "D", "X", 1, 8.0),
    (3, 2014, "C", "Y", 2, 6.0),
    (3, 2014, "B", "Y", 3, 5.0),
    (3, 2014, "A", "X", 11, 0.0),
]


@pytest.fixture()
def golden(spark):
    df = spark.createDataFrame(
        GOLDEN, "race_id BIGINT, race_year INT, driver_name STRING, team STRING, position INT, points DOUBLE"
    )
    return df.withColumn("driver_nationality", F.lit("N"))


def test_driver_standings_golden(golden):
    got = {(r.race_year, r.driver_name, r.total_points, r.wins, r.rank) for r in marts.driver_standings(golden).collect()}
    assert got == {
        (2013, "A", 25.0, 1, 1), (2013, "B", None, 0, 2),
        (2014, "A", 10.0, 1, 1), (2014, "B", 10.0, 0, 2), (2014, "C", 10.0, 0, 2), (2014, "D", 9.0, 1, 4),
    }


def test_constructor_standings_golden(golden):
    got = {(r.race_year, r.team, r.total_points, r.wins, r.rank) for r in marts.constructor_standings(golden).collect()}
    assert got == {(2013, "X", 25.0, 1, 1), (2013, "Y", None, 0, 2), (2014, "Y", 20.0, 0, 1), (2014, "X", 19.0, 2, 2)}


def _calculated(golden):
    return golden.where(F.col("position") <= 10).select(
        "race_year", F.col("team").alias("team_name"), "driver_name", "position", "points",
        (F.lit(11) - F.col("position")).cast("int").alias("calculated_points"),
    )


def test_calculated_and_dominance_golden(spark, golden):
    calc = _calculated(golden)
    assert calc.count() == 8
    drivers = [(r.driver_name, r.total_races, r.total_points, r.avg_points)
               for r in marts.dominant_drivers(calc, 2014, 2).collect()]
    assert sorted(drivers[:2]) == [("B", 2, 17, 8.5), ("C", 2, 17, 8.5)] and drivers[2] == ("D", 2, 11, 5.5)
    teams = [(r.team_name, r.total_races, r.total_points, r.avg_points) for r in marts.dominant_teams(calc, 2).collect()]
    assert teams == [("Y", 4, 34, 8.5), ("X", 4, 31, 7.75)]


def test_fifty_rows_pass_forty_nine_do_not(spark):
    rows = [(2015, "T1", "P", 1, 25.0, 10)] * 50 + [(2015, "T2", "Q", 1, 25.0, 10)] * 49
    calc = spark.createDataFrame(
        rows, "race_year INT, team_name STRING, driver_name STRING, position INT, points DOUBLE, calculated_points INT"
    )
    assert [r.driver_name for r in marts.dominant_drivers(calc).collect()] == ["P"]


def test_race_results_drops_orphans(spark):
    results = spark.createDataFrame(
        [(1, 10, 100, 1000, 1, 1, "1:00:00.000", 25.0, 1), (2, 99, 100, 1000, 2, 1, None, 0.0, None),
         (3, 11, 100, 1000, 3, 1, None, 0.0, None)],
        "result_id BIGINT, race_id BIGINT, driver_id BIGINT, constructor_id BIGINT, grid INT, fastest_lap INT, "
        "time STRING, points DOUBLE, position INT",
    )
    races = spark.createDataFrame(
        [(10, 2020, "GP", None, 5), (11, 2020, "GP2", None, 6)],
        "race_id BIGINT, race_year INT, name STRING, race_timestamp TIMESTAMP, circuit_id BIGINT",
    )
    circuits = spark.createDataFrame([(5, "Here")], "circuit_id BIGINT, location STRING")
    drivers = spark.createDataFrame([(100, "A B", 7, "X")], "driver_id BIGINT, name STRING, number INT, nationality STRING")
    teams = spark.createDataFrame([(1000, "T")], "constructor_id BIGINT, name STRING")
    rr = marts.race_results(results, races, circuits, drivers, teams, "2026-01-01")
    assert [r.race_id for r in rr.collect()] == [10]
    orphans = {(r.result_id, r.reason) for r in marts.orphan_results(results, races, circuits, drivers, teams).collect()}
    assert orphans == {(2, "unknown_race"), (3, "unknown_circuit")}
    calc = marts.calculated_race_results(results, races, drivers, teams)
    assert [r.race_year for r in calc.collect()] == [2020]


def test_revisions_list_new_gone_and_changed_groups(spark):
    # Made-up standings after three drops; driver B has no nationality, and C's name changes case.
    states = {
        "d1": [("A", "x", 5.0, 1, 1), ("B", None, None, 0, 2), ("C", "y", 1.0, 0, 3)],
        "d2": [("A", "x", 5.0, 1, 1), ("B", None, 2.0, 0, 2), ("c", "y", 1.0, 0, 3)],
        "d3": [("A", "x", 5.0, 1, 1), ("B", None, 2.0, 0, 2)],
    }
    rows = [(2020, *r, d) for d, found in states.items() for r in found]
    frame = spark.createDataFrame(
        rows, "race_year INT, driver_name STRING, driver_nationality STRING, total_points DOUBLE, wins BIGINT, rank INT, file_date STRING"
    )
    found = {tuple(r) for r in marts.standings_revisions(frame, list(states)).collect()}
    assert found == {
        ("d2", 2020, "B", None, None, 2.0, 0, 0, 2, 2),
        ("d2", 2020, "C", "y", 1.0, None, 0, None, 3, None),
        ("d2", 2020, "c", "y", None, 1.0, None, 0, None, 3),
        ("d3", 2020, "c", "y", 1.0, None, 0, None, 3, None),
    }
    assert marts.standings_revisions(frame.where("file_date = 'd1'"), ["d1"]).count() == 0
