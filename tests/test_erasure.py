"""Erasing a driver from made-up drops: no table, kept delivery, history or later load shows the driver again."""

from collections import Counter

from pyspark.sql import functions as F

from paddock.plans import erasure, ingest, marts
from paddock.plans.deliveries import withdraw_drop
from paddock.plans.erasure import erase_driver
from paddock.session import file_stamps, fresh_dir
from paddock.sources.feeds import FEED_ORDER, feed

DATES = ("2026-01-01", "2026-01-08")
GONE = 5


def _source(spark, date):
    """Driver 5 is alone in race 900, and shares his name with driver 6; one result has no driver."""
    late = date == DATES[1]
    rows = {
        "races": ([(1, 2020, 1), (900, 2021, 1)], "raceId BIGINT, year INT, circuitId BIGINT"),
        "circuits": ([(1, "Loop")], "circuitId BIGINT, name STRING"),
        "constructors": ([(1, "Team")], "constructorId BIGINT, name STRING"),
        "drivers": ([(GONE, ("Ann", "Lee")), (6, ("Ann", "Lee"))], "driverId BIGINT, name STRUCT<forename: STRING, surname: STRING>"),
        "results": (
            [(n, race, driver, 1, 1, 2.0 + late) for n, race, driver in [(1, 1, GONE), (2, 1, 6), (3, 900, GONE), (4, 1, None)]],
            "resultId BIGINT, raceId BIGINT, driverId BIGINT, constructorId BIGINT, position INT, points DOUBLE",
        ),
        "lap_times": ([(1, GONE, 1), (1, 6, 1), (900, GONE, 1)], "raceId BIGINT, driverId BIGINT, lap INT"),
    }

    def read(name):
        nothing = spark.createDataFrame([], feed(name).schema)
        return spark.createDataFrame(*rows[name]).unionByName(nothing, allowMissingColumns=True) if name in rows else nothing

    return read


def _load(spark, layers, date):
    ingest.load_drop(spark, layers, _source(spark, date), date)


def _shown(spark, layers):
    """How many rows of any table file under the layers' root hold the driver."""
    folders = {f"{layers.root}/{name.rsplit('/', 1)[0]}" for name in file_stamps(spark, layers.root) if name.endswith(".parquet")}
    tables = [spark.read.parquet(folder) for folder in folders]
    return sum(t.where(F.col("driver_id") == GONE).count() for t in tables if "driver_id" in t.columns)


def test_an_erased_driver_never_comes_back(spark):
    layers, past = ingest.Layers(fresh_dir(spark, "layers")), fresh_dir(spark, "history")
    for d in DATES:
        _load(spark, layers, d)
    marts.refresh_marts(spark, layers, DATES[-1])
    states = spark.createDataFrame([(GONE, "a", 1), (GONE, "b", None), (6, "a", None), (None, "c", None)], "driverId BIGINT, code STRING, valid_to INT")
    states.write.parquet(past)
    histories = {"drivers": (past, states.schema)}
    others = {t: ingest.read_processed(spark, layers, t).where(f"NOT driver_id <=> {GONE}").collect() for t in ("drivers", "results", "lap_times")}
    assert _shown(spark, layers) > 10

    report = {(r.layer, r.table_name): (r.rows_erased, r.rows_left) for r in erase_driver(spark, layers, GONE, DATES[-1], histories).collect()}
    assert len(report) == 13
    assert report["processed", "results"] == (2, 2) and report["processed", "lap_times"] == (2, 1) and report["processed", "races"] == (0, 2)
    assert report["history", "drivers"] == (2, 2) and report["presentation", "race_results"] == (2, 1)
    assert report["presentation", "driver_standings"] == (1, 1)
    assert _shown(spark, layers) == 0
    for table, rows in others.items():
        assert Counter(ingest.read_processed(spark, layers, table).collect()) == Counter(rows)
    stored = {r.feed: r.rows_stored for r in ingest.load_report(spark, layers).where(f"file_date = '{DATES[-1]}'").collect()}
    assert stored["results"] == 2

    for again in (GONE, 12345):
        assert {r.rows_erased for r in erase_driver(spark, layers, again, DATES[-1], histories).collect()} == {0}
    _load(spark, layers, DATES[0])
    withdraw_drop(spark, layers, DATES[1])
    assert _shown(spark, layers) == 0
    assert ingest.read_processed(spark, layers, "results").count() == 2
    assert set(FEED_ORDER) == {r.feed for r in ingest.load_report(spark, layers).collect()}


def test_rows_that_stay_are_not_shuffled(spark, monkeypatch):
    path, written = fresh_dir(spark, "laps"), []
    laps = spark.createDataFrame([(GONE, 1), (6, 1), (6, 2)], "driver_id BIGINT, race_block BIGINT")
    laps.write.partitionBy("race_block").parquet(path)
    monkeypatch.setattr(erasure, "rewrite", lambda spark, df, *args, **options: written.append((df, options)))
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    # As for a table that is too large to be sent to all tasks.
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert erasure.erase_rows(spark, path, laps.schema, "driver_id", GONE, "race_block") == 1
        [(left, options)] = written
        assert "BroadcastHashJoin" in left._jdf.queryExecution().executedPlan().toString() and options["cluster"] is False
        assert [tuple(r) for r in left.select("driver_id", "race_block").collect()] == [(6, 1)]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
