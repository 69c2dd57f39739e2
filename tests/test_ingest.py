"""Loading raw drops the tests write themselves (small, with odd rows)."""

import json
import os
import time
import uuid

import pytest
from pyspark.sql import functions as F

from paddock.operators.changes import MergeConflictError
from paddock.plans import ingest, layer_jobs, marts
from paddock.session import file_stamps, fresh_dir, make_dirs, path_exists
from paddock.sources.feeds import FEED_ORDER, LINEAGE_COLUMNS, feed


def _write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)


def _drop(root, date, races, results, qualifying, drivers=None):
    # Made-up feed rows for the test, with deliberately malformed values
    # (a '14h00' start time, a 'dd/MM/yyyy' birth date, missing name parts).
    d = os.path.join(root, date)
    _write(f"{d}/circuits.csv", 'circuitId,circuitRef,name,location,country,lat,lng,alt,url\n'
           '1,"a","Alpha Ring ","Zürich","CH",47.1,8.5,,"u"\n2,"b","Beta","Kraków","PL",50.0,19.9,200,"u"\n')
    _write(f"{d}/races.csv", "raceId,year,round,circuitId,name,date,time,url\n" + races)
    _write(f"{d}/constructors.json", '{"constructorId":1,"constructorRef":"x","name":"X","nationality":"N","url":"u"}\n')
    _write(f"{d}/drivers.json", drivers or (
        '{"driverId":1,"driverRef":"a","number":7,"code":"AAA","name":{"forename":"Ana","surname":"Łoś"},"dob":"1990-01-02","nationality":"PL","url":"u"}\n'
        '{"driverId":2,"driverRef":"b","name":{"forename":"Bo"},"dob":"01/01/1980","nationality":"SE","url":"u"}\n'))
    _write(f"{d}/results.json", "".join(json.dumps(r) + "\n" for r in results))
    _write(f"{d}/pit_stops.json", json.dumps([{"raceId": 1, "driverId": 1, "stop": 1, "lap": 3, "time": "13:00:00",
                                                "duration": "21.5", "milliseconds": 21500}], indent=1))
    _write(f"{d}/lap_times/lap_times_split_1.csv", "1,1,1,1,1:30.000,90000\n1,1,2,1,1:29.000,89000\n")
    _write(f"{d}/lap_times/lap_times_split_2.csv", "1,2,1,2,1:31.000,91000\n")
    _write(f"{d}/qualifying/q_1.json", json.dumps(qualifying, indent=1))


def _result(result_id, race_id, points, position=1):
    return {"resultId": result_id, "raceId": race_id, "driverId": 1, "constructorId": 1, "grid": 1,
            "position": position, "positionText": str(position), "positionOrder": position,
            "points": points, "laps": 50, "statusId": 1}


@pytest.fixture()
def two_drops(spark):
    root = fresh_dir(spark, "raw")
    make_dirs(spark, root)
    root = root.replace("file:", "")
    _drop(root, "2026-01-01",
          "1,2020,1,1,\"GP\",2020-03-01,13:10:00,u\n2,2020,2,9,\"GP2\",2020-03-08,\\N,u\n",
          [_result(1, 1, 25.0), _result(2, 1, 18.0, 2), _result(2, 1, 18.0, 2), _result(5, 250, 1.0)],
          [{"qualifyId": 1, "raceId": 1, "driverId": 1, "constructorId": 1, "position": 1, "q1": "1:20.000", "q2": ""}])
    _drop(root, "2026-01-08",
          "1,2020,1,1,\"GP\",2020-03-01,13:10:00,u\n2,2020,2,9,\"GP2\",2020-03-08,14h00,u\n3,2021,1,2,\"GP3\",2021-03-01,,u\n",
          [_result(2, 1, 12.5, 3), _result(3, 3, 25.0), {"resultId": 4, "points": 1.0}],
          [{"qualifyId": 1, "raceId": 3, "driverId": 1, "constructorId": 1, "position": 2, "q1": "1:21.000"}])
    return root


def test_two_drops_load(spark, two_drops):
    layers = ingest.Layers(fresh_dir(spark, "layers"))
    ingest.load_raw_drops(spark, layers, two_drops)
    races = {r.race_id: r for r in ingest.read_processed(spark, layers, "races").collect()}
    assert set(races) == {1, 2, 3}
    assert races[1].race_timestamp is not None and races[2].race_timestamp is None
    assert races[3].race_timestamp is None and races[1].file_date == "2026-01-08"
    circuits = {r.circuit_id: r for r in ingest.read_processed(spark, layers, "circuits").collect()}
    assert circuits[1].name == "Alpha Ring " and circuits[1].altitude is None and circuits[1].location == "Zürich"
    drivers = {r.driver_id: r for r in ingest.read_processed(spark, layers, "drivers").collect()}
    assert drivers[1].name == "Ana Łoś" and drivers[2].name is None and drivers[2].dob == "01/01/1980"
    results = sorted((r.result_id, r.race_id, r.points, r.file_date) for r in
                     ingest.read_processed(spark, layers, "results").collect() if r.result_id != 4)
    # both stored copies of result 2 take the correction; result 5 (unknown race) stays
    assert results == [(1, 1, 25.0, "2026-01-01"), (2, 1, 12.5, "2026-01-08"), (2, 1, 12.5, "2026-01-08"),
                       (3, 3, 25.0, "2026-01-08"), (5, 250, 1.0, "2026-01-01")]
    nulls = [r for r in ingest.read_processed(spark, layers, "results").collect() if r.result_id == 4]
    assert len(nulls) == 1 and nulls[0].race_id is None
    quali = [(r.qualify_id, r.race_id, r.q2) for r in ingest.read_processed(spark, layers, "qualifying").collect()]
    assert quali == [(1, 3, None)]  # moved to race 3, no stale copy under race 1
    assert ingest.read_processed(spark, layers, "lap_times").count() == 3
    assert ingest.read_processed(spark, layers, "pit_stops").count() == 1


def test_upsert_leaves_untouched_partitions_alone(spark, two_drops):
    layers = ingest.Layers(fresh_dir(spark, "layers"))
    src = ingest.raw_drop_source(spark, two_drops, "2026-01-01")
    ingest.load_feed(spark, layers, "results", src("results"), "2026-01-01")
    before = file_stamps(spark, layers.processed("results"))
    extra = spark.createDataFrame([(1, 1, 30.0)], "resultId BIGINT, raceId BIGINT, points DOUBLE")
    raw = src("results").limit(0).unionByName(extra, allowMissingColumns=True)
    ingest.load_feed(spark, layers, "results", raw, "2026-01-05")
    after = file_stamps(spark, layers.processed("results"))
    untouched = {k: v for k, v in before.items() if k.startswith("race_block=2/")}
    assert untouched and all(after.get(k) == v for k, v in untouched.items())


LAPS = "raceId BIGINT, driverId BIGINT, lap INT, position INT, time STRING, milliseconds BIGINT"


def test_new_laps_are_added_without_rewriting_stored_ones(spark):
    layers = ingest.Layers(fresh_dir(spark, "layers"))

    def load(rows, file_date):
        drop = spark.createDataFrame([(*key, 1, None, ms) for key, ms in rows], LAPS)
        e = ingest.load_feed(spark, layers, "lap_times", drop, file_date)
        return e.rows_updated, e.rows_inserted, e.rows_stored, file_stamps(spark, layers.processed("lap_times"))

    *_, first = load([((1, 1, 1), 90), ((150, 1, 1), 91)], "2026-01-01")
    # Both races get laps, but only in race 150 does a stored lap change.
    updated, inserted, stored, second = load([((1, 1, 2), 92), ((150, 1, 1), 93), ((150, 1, 2), 94), ((None, 1, 1), 95)], "2026-01-08")
    assert (updated, inserted, stored) == (1, 3, 5)
    kept = {k for k in first if k.startswith("race_block=0/")}
    assert kept and all(second.get(k) == first[k] for k in kept)
    rows = {(r.race_id, r.lap): r.milliseconds for r in ingest.read_processed(spark, layers, "lap_times").collect()}
    assert rows == {(1, 1): 90, (1, 2): 92, (150, 1): 93, (150, 2): 94, (None, 1): 95}


def test_number_of_partitions_does_not_grow_with_the_races(spark):
    laps = spark.range(0, 1_000_000, 50).select(F.col("id").alias("race_id"), F.col("id").alias("qualify_id"))
    for name in ("results", "pit_stops", "lap_times", "qualifying"):
        blocks = laps.select(F.expr(feed(name).partition_expr).alias("block")).distinct().count()
        assert blocks <= 100, name


def test_conflicting_drop_fails_and_changes_nothing(spark, two_drops):
    layers = ingest.Layers(fresh_dir(spark, "layers"))
    src = ingest.raw_drop_source(spark, two_drops, "2026-01-01")
    ingest.load_feed(spark, layers, "results", src("results"), "2026-01-01")
    before = sorted(tuple(r) for r in ingest.read_processed(spark, layers, "results").drop("ingested_date").collect())
    dup = spark.createDataFrame([(1, 1, 1.0), (1, 1, 2.0)], "resultId BIGINT, raceId BIGINT, points DOUBLE")
    raw = src("results").limit(0).unionByName(dup, allowMissingColumns=True)
    with pytest.raises(MergeConflictError):
        ingest.load_feed(spark, layers, "results", raw, "2026-01-05")
    after = sorted(tuple(r) for r in ingest.read_processed(spark, layers, "results").drop("ingested_date").collect())
    assert after == before


class Stop(RuntimeError):
    pass


@pytest.mark.parametrize("stop_at", ["commit 2026-01-08 results", "record 2026-01-08 qualifying", "prepare 2026-01-08 lap_times"])
def test_resume_after_a_stop_matches_one_run(spark, two_drops, stop_at):
    def table(layers, name):
        return sorted(
            tuple(r) for r in ingest.read_processed(spark, layers, name).drop("ingested_date").collect()
        )

    whole = ingest.Layers(fresh_dir(spark, "layers"))
    ingest.load_raw_drops(spark, whole, two_drops)
    resumed = ingest.Layers(fresh_dir(spark, "layers"))

    def stop(step):
        if step == stop_at:
            raise Stop(step)

    with pytest.raises(Stop):
        ingest.load_raw_drops(spark, resumed, two_drops, checkpoint=stop)
    summary = ingest.load_raw_drops(spark, resumed, two_drops)
    for name in ("results", "qualifying", "lap_times", "races"):
        assert table(resumed, name) == table(whole, name)
    assert {r.feed: r.last_file_date for r in summary.collect()}["results"] == "2026-01-08"
    # a further run changes nothing
    ingest.load_raw_drops(spark, resumed, two_drops)
    assert table(resumed, "results") == table(whole, "results")


def _values(spark, layers, name):
    rows = ingest.read_processed(spark, layers, name).drop(LINEAGE_COLUMNS[-1]).collect()
    return sorted(tuple(map(str, r)) for r in rows)


def test_drops_keep_all_rows_without_success_markers(spark, two_drops):
    expected = ingest.Layers(fresh_dir(spark, "layers"))
    ingest.load_raw_drops(spark, expected, two_drops)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    conf.set("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
    try:
        layers = ingest.Layers(fresh_dir(spark, "layers"))
        ingest.load_raw_drops(spark, layers, two_drops)
        assert not path_exists(spark, layers.processed("results") + "/_SUCCESS")
        assert _values(spark, layers, "results") == _values(spark, expected, "results")
    finally:
        conf.unset("mapreduce.fileoutputcommitter.marksuccessfuljobs")


def test_a_first_load_cut_short_is_written_again_in_full(spark, two_drops):
    # Made-up drop with a repeated key and a row without a key, which an upsert onto itself would fail on or repeat.
    _drop(two_drops, "2026-01-01", "1,2020,1,1,\"GP\",2020-03-01,13:10:00,u\n",
          [_result(1, 1, 25.0), _result(1, 1, 25.0), {"resultId": 4, "points": 1.0}],
          [{"qualifyId": 1, "raceId": 1, "driverId": 1, "constructorId": 1, "position": 1}])
    expected = ingest.Layers(fresh_dir(spark, "layers"))
    ingest.load_raw_drops(spark, expected, two_drops)
    layers = ingest.Layers(fresh_dir(spark, "layers"))

    def stop(step):
        if step == "record 2026-01-01 results":
            raise RuntimeError(step)

    with pytest.raises(RuntimeError):
        ingest.load_raw_drops(spark, layers, two_drops, checkpoint=stop)
    ingest.load_raw_drops(spark, layers, two_drops)
    assert _values(spark, layers, "results") == _values(spark, expected, "results")
    assert all(e.status != "failed" for e in ingest.journal_entries(spark, layers))


def test_the_stream_takes_a_drop_with_old_files(spark, two_drops):
    from paddock.streaming.drops import start_results_ingest

    month_ago = time.time() - 30 * 86400
    os.utime(f"{two_drops}/2026-01-08/results.json", (month_ago, month_ago))
    expected = ingest.Layers(fresh_dir(spark, "layers"))
    ingest.load_raw_drops(spark, expected, two_drops)
    layers = ingest.Layers(fresh_dir(spark, "layers"))
    start_results_ingest(spark, two_drops, layers, fresh_dir(spark, "checkpoint")).awaitTermination()
    assert _values(spark, layers, "results") == _values(spark, expected, "results")


def test_a_drop_that_arrives_in_parts_is_never_half_applied(spark, two_drops):
    from paddock.streaming import drops

    layers, checkpoint = ingest.Layers(fresh_dir(spark, "layers")), fresh_dir(spark, "checkpoint")
    expected = ingest.Layers(fresh_dir(spark, "layers"))
    # The first drop's results become a folder of files, one of which comes late.
    whole = f"{two_drops}/2026-01-01/results.json"
    lines = open(whole, encoding="utf-8").read().splitlines(keepends=True)
    os.rename(whole, f"{two_drops}/all.json")
    _write(f"{whole}/part-1.json", "".join(lines[:2]))
    drops.start_results_ingest(spark, two_drops, layers, checkpoint).awaitTermination()
    _write(f"{whole}/part-2.json", "".join(lines[2:]))
    for _ in range(2):
        with pytest.raises(Exception, match="more files arrived for the drop 2026-01-01"):
            drops.start_results_ingest(spark, two_drops, layers, checkpoint).awaitTermination()
    drops.reload_drop(spark, layers, two_drops, "2026-01-01")
    drops.start_results_ingest(spark, two_drops, layers, checkpoint).awaitTermination()
    ingest.load_raw_drops(spark, expected, two_drops)
    assert _values(spark, layers, "results") == _values(spark, expected, "results")


def test_rebuilt_layers_hold_nothing_from_before(spark, two_drops):
    root, tag = fresh_dir(spark, "deployment"), uuid.uuid4().hex[:8]
    layers = ingest.Layers(root, f"{root}/a/processed", f"{root}/b/presentation")
    # A made-up drop that is gone when the layers are rebuilt.
    known = ingest.raw_drop_source(spark, two_drops, "2026-01-08")
    ingest.load_drop(spark, layers, known, "2025-12-31", database=f"processed_{tag}")
    spark.sql(f"CREATE TABLE processed_{tag}.foreign_table AS SELECT 1 AS x")
    counts = {r.table_name: r.rows for r in ingest.rebuild_layers(spark, layers, two_drops, f"processed_{tag}", f"presentation_{tag}").collect()}
    expected = ingest.Layers(fresh_dir(spark, "layers"))
    ingest.load_raw_drops(spark, expected, two_drops)
    for name in FEED_ORDER:
        assert _values(spark, layers, name) == _values(spark, expected, name)
        assert spark.table(f"processed_{tag}.{name}").count() == counts[name]
    assert {r.tableName for r in spark.sql(f"SHOW TABLES IN processed_{tag}").collect()} == set(FEED_ORDER)


def test_a_conflicting_drop_is_skipped_and_later_drops_load(spark, two_drops):
    # Made-up third and fourth drops: the third repeats a stored result key.
    _drop(two_drops, "2026-01-15",
          "1,2020,1,1,\"GP\",2020-03-01,13:10:00,u\n",
          [_result(1, 1, 1.0), _result(1, 1, 2.0)],
          [{"qualifyId": 2, "raceId": 1, "driverId": 1, "constructorId": 1, "position": 1}])
    _drop(two_drops, "2026-01-22",
          "1,2020,1,1,\"GP\",2020-03-01,13:10:00,u\n",
          [_result(1, 1, 7.0)],
          [{"qualifyId": 2, "raceId": 1, "driverId": 1, "constructorId": 1, "position": 3}])
    layers = ingest.Layers(fresh_dir(spark, "layers"))
    summary = {r.feed: r.last_file_date for r in ingest.load_raw_drops(spark, layers, two_drops).collect()}
    assert summary["results"] == "2026-01-22" and summary["qualifying"] == "2026-01-22"
    failed = [e for e in ingest.journal_entries(spark, layers) if e.status == "failed"]
    assert [(e.file_date, e.feed) for e in failed] == [("2026-01-15", "results")]
    points = {r.result_id: r.points for r in ingest.read_processed(spark, layers, "results").collect()}
    assert points[1] == 7.0
    quali = {r.qualify_id: r.position for r in ingest.read_processed(spark, layers, "qualifying").collect()}
    assert quali[2] == 3


def test_tables_read_by_name_show_every_drop(spark, two_drops):
    layers = ingest.Layers(fresh_dir(spark, "layers"))
    database = f"loaded_{uuid.uuid4().hex[:8]}"
    for date, races, results in (("2026-01-01", 2, 4), ("2026-01-08", 3, 6)):
        ingest.load_drop(spark, layers, ingest.raw_drop_source(spark, two_drops, date), date, database=database)
        assert spark.table(f"{database}.races").count() == races
        assert spark.table(f"{database}.results").count() == results
        assert {r.file_date for r in spark.table(f"{database}.circuits").collect()} == {date}
    spark.sql(f"DROP DATABASE {database} CASCADE")
    assert ingest.read_processed(spark, layers, "races").count() == 3


def test_touched_seasons_without_year_or_rows_equal_a_rebuild(spark):
    root = fresh_dir(spark, "raw").replace("file:", "")
    quali = [{"qualifyId": 1, "raceId": 1, "driverId": 1, "constructorId": 1, "position": 1}]
    # Made-up seasons: one race without a year, and one whose circuit is unknown in the second drop.
    _drop(root, "2026-01-01", '1,2020,1,1,"GP",2020-03-01,,u\n2,,1,2,"GP2",2020-03-08,,u\n3,2021,1,1,"GP3",2021-03-08,,u\n',
          [_result(1, 1, 25.0), _result(2, 2, 18.0), _result(3, 3, 1.0)], quali)
    _drop(root, "2026-01-08", '1,2020,1,9,"GP",2020-03-01,,u\n2,,1,2,"GP2",2020-03-08,,u\n3,2021,1,1,"GP3",2021-03-08,,u\n',
          [_result(1, 1, 7.0), _result(2, 2, 8.0)], quali)
    layers = ingest.Layers(fresh_dir(spark, "layers"))
    ingest.load_drop(spark, layers, ingest.raw_drop_source(spark, root, "2026-01-01"), "2026-01-01")
    marts.build_race_results(spark, layers, "2026-01-01")
    ingest.load_drop(spark, layers, ingest.raw_drop_source(spark, root, "2026-01-08"), "2026-01-08")
    drop = spark.createDataFrame([(1,), (2,)], "race_id BIGINT")
    got = marts.refresh_touched_seasons(spark, layers, drop, "2026-01-08")
    assert sorted((r.race_id, r.race_year, r.points, r.result_file_date) for r in got.collect()) == [
        (2, None, 8.0, "2026-01-08"), (3, 2021, 1.0, "2026-01-01")]


def _note_loads(monkeypatch):
    """The feeds of every call that loads a drop for a job."""
    calls = []

    def load_drop(spark, layers, source, file_date, data_source, feeds=FEED_ORDER, **named):
        calls.append((file_date, tuple(feeds)))
        return ingest.load_drop(spark, layers, source, file_date, data_source, feeds, **named)

    monkeypatch.setattr(layer_jobs, "load_drop", load_drop)
    return calls
