"""Taking drops back and putting late ones in, on small made-up drops with repeated, clashing and missing keys."""

import itertools
from collections import Counter

import pytest
from pyspark.sql import functions as F

from paddock.operators.changes import MergeConflictError
from paddock.plans import deliveries, ingest
from paddock.session import fresh_dir

FEEDS = ["circuits", "results"]
#: Per drop its results as (result, race, points), and the name of circuit 1.
DROPS = {
    "2026-01-01": ([(1, 1, 1.0), (2, 1, 2.0), (2, 1, 2.5), (None, 1, 9.0), (3, 250, 3.0)], "Old"),
    "2026-01-08": ([(1, 1, 10.0), (4, 1, 4.0), (4, 1, 4.0), (5, 900, 5.0), (None, None, 8.0)], "New"),
    "2026-01-15": ([(2, 1, 20.0), (6, 250, 6.0), (7, 1200, 7.0)], None),
    # Repeats a key that the second drop brought, and so fails unless that one is missing.
    "2026-01-22": ([(4, 1, 40.0), (4, 1, 41.0), (1, 1, 100.0)], "Newest"),
}


def _source(spark, date):
    results, circuit = DROPS[date]

    def rows(feed_name):
        if feed_name == "circuits":
            found = [(1, circuit)] if circuit else []
            return spark.createDataFrame(found, "circuitId BIGINT, name STRING").selectExpr(
                "circuitId", "'' circuitRef", "name", "'' location", "'' country", "0D lat", "0D lng", "0 alt", "'' url")
        known = spark.createDataFrame(results, "resultId BIGINT, raceId BIGINT, points DOUBLE")
        return known.unionByName(spark.createDataFrame([], ingest.feed(feed_name).schema), allowMissingColumns=True)

    return rows


def _load(spark, dates):
    layers = ingest.Layers(fresh_dir(spark, "layers"))
    for d in dates:
        ingest.load_drop(spark, layers, _source(spark, d), d, feeds=FEEDS)
    return layers


def _tables(spark, layers):
    results = ingest.read_processed(spark, layers, "results").select("result_id", "race_id", "points", "file_date")
    circuits = ingest.read_processed(spark, layers, "circuits").select("name", "file_date")
    return Counter(map(tuple, results.collect())), Counter(map(tuple, circuits.collect()))


def _one_by_one(dates):
    """The results after upserting the drops row by row."""
    stored = []
    for d in dates:
        rows, keys = DROPS[d][0], Counter((r[0], r[1]) for r in DROPS[d][0])
        old = {s[:2] for s in stored if None not in s[:2]}
        if any(n > 1 and k in old for k, n in keys.items()):
            continue
        new = {r[:2]: (*r, d) for r in rows if r[:2] in old}
        stored = [new.get(s[:2], s) for s in stored] + [(*r, d) for r in rows if r[:2] not in old]
    return Counter(stored)


def test_withdrawn_drops_leave_no_trace(spark):
    for gone in DROPS:
        layers = _load(spark, DROPS)
        deliveries.withdraw_drop(spark, layers, gone, FEEDS)
        left = [d for d in DROPS if d != gone]
        found = _tables(spark, layers)
        assert found[0] == _one_by_one(left), gone
        assert found == _tables(spark, _load(spark, left)), gone
        entries = len(ingest.journal_entries(spark, layers))
        deliveries.withdraw_drop(spark, layers, gone, FEEDS)
        assert _tables(spark, layers) == found and len(ingest.journal_entries(spark, layers)) == entries
        # Loaded again, it counts as newly arrived.
        ingest.load_drop(spark, layers, _source(spark, gone), gone, feeds=FEEDS)
        assert _tables(spark, layers)[0] == _one_by_one([*left, gone]), gone


@pytest.mark.parametrize("order", list(itertools.permutations(DROPS))[5::6])
def test_late_drops_end_as_if_in_time(spark, order):
    layers = ingest.Layers(fresh_dir(spark, "layers"))
    for d in order:
        deliveries.backfill_drop(spark, layers, _source(spark, d), d, feeds=FEEDS)
    deliveries.backfill_drop(spark, layers, _source(spark, order[0]), order[0], feeds=FEEDS)
    found = _tables(spark, layers)
    assert found[0] == _one_by_one(sorted(DROPS)) and found[1] == Counter([("Newest", "2026-01-22")])


def test_stopped_withdrawal_and_load_are_finished_by_the_next_load(spark, monkeypatch):
    layers = _load(spark, list(DROPS)[:3])
    real = deliveries.overwrite_partitions

    def stop(*args, **kwargs):
        raise RuntimeError("stopped")

    monkeypatch.setattr(deliveries, "overwrite_partitions", stop)
    with pytest.raises(RuntimeError):
        deliveries.withdraw_drop(spark, layers, "2026-01-08", ["results"])
    monkeypatch.setattr(deliveries, "overwrite_partitions", real)
    monkeypatch.setattr(ingest, "overwrite_partitions", stop)
    with pytest.raises(RuntimeError):
        ingest.load_feed(spark, layers, "results", _source(spark, "2026-01-22")("results"), "2026-01-22")
    monkeypatch.setattr(ingest, "overwrite_partitions", real)
    ingest.load_once(spark, layers, "results", "2026-01-22", lambda: None)
    assert _tables(spark, layers)[0] == _one_by_one(["2026-01-01", "2026-01-15", "2026-01-22"])


def test_report_counts_rows_and_names_failures(spark):
    layers = _load(spark, DROPS)
    found = {(r.feed, r.file_date): r for r in ingest.load_report(spark, layers).collect()}
    counts = {k: (r.status, r.rows_read, r.rows_updated, r.rows_inserted, r.rows_stored) for k, r in found.items()}
    assert counts["results", "2026-01-01"] == ("loaded", 5, 0, 5, 5)
    assert counts["results", "2026-01-08"] == ("loaded", 5, 1, 4, 9)
    assert counts["results", "2026-01-15"] == ("loaded", 3, 2, 2, 11)
    assert counts["results", "2026-01-22"] == ("failed", 3, 0, 0, 11)
    assert "match one target row" in found["results", "2026-01-22"].reason
    assert counts["circuits", "2026-01-15"] == ("loaded", 0, 0, 0, 0) and counts["circuits", "2026-01-22"] == ("loaded", 1, 0, 1, 1)
    with pytest.raises(MergeConflictError):
        ingest.load_feed(spark, layers, "results", _source(spark, "2026-01-22")("results"), "2026-01-29")
    # A drop without rows changes nothing.
    empty = _source(spark, "2026-01-01")("results").limit(0)
    entry = ingest.load_feed(spark, layers, "results", empty, "2026-02-05")
    assert (entry.status, entry.rows_read, entry.rows_updated, entry.rows_inserted, entry.rows_stored) == ("done", 0, 0, 0, 11)


def test_an_upsert_reads_only_the_partitions_it_touches(spark):
    layers = _load(spark, list(DROPS)[:1])
    name = ingest.deliver(spark, layers, "results", ingest.shape("results", _source(spark, "2026-01-15")("results"), "feed", "2026-01-15"), "2026-01-15")
    drop = ingest.delivered(spark, layers, "results", [name]).drop("delivery")
    target, _ = ingest.plan_upsert(spark, layers, "results", drop, "2026-01-15")
    assert "dynamicpruning" in target._jdf.queryExecution().executedPlan().toString()


def test_stored_keys_are_searched_once_and_the_first_delivery_is_not_counted(spark, monkeypatch):
    layers = ingest.Layers(fresh_dir(spark, "layers"))

    def searched_again(*_):
        raise AssertionError("no stored row is matched twice")

    monkeypatch.setattr(ingest, "check_no_conflicts", searched_again)
    # Both drops repeat a key, but none that is stored when they arrive.
    names = [ingest.load_feed(spark, layers, "results", _source(spark, d)("results"), d).delivery for d in ("2026-01-01", "2026-01-08")]
    kept, real = {}, deliveries.stored
    monkeypatch.setattr(deliveries, "stored", lambda df, label: kept.setdefault(label, real(df, label)))
    assert deliveries.failing(spark, layers, "results", names) == set()
    assert [tuple(r) for r in kept["repeated-keys"].collect()] == [(names[1], 4, 1)]


def test_the_first_rows_of_a_fact_are_written_once_until_they_change(spark):
    layers = _load(spark, ["2026-01-01"])
    first = deliveries.history(ingest.journal_entries(spark, layers), "results")[0].delivery
    assert not deliveries.kept_apart(spark, layers, "results", first)
    values = ["result_id", "race_id", "points", "file_date"]
    before = Counter(map(tuple, deliveries.delivered(spark, layers, "results", [first]).select(*values).collect()))
    assert before == _one_by_one(["2026-01-01"])
    # A second drop of the same date, which adds a made-up row, is still told from the first one.
    new = _source(spark, "2026-01-01")("results").limit(1).withColumn("resultId", F.lit(99).cast("bigint"))
    ingest.load_feed(spark, layers, "results", new, "2026-01-01")
    ingest.load_feed(spark, layers, "results", _source(spark, "2026-01-15")("results"), "2026-01-15")
    assert Counter(map(tuple, deliveries.delivered(spark, layers, "results", [first]).select(*values).collect())) == before


def test_a_changed_table_leaves_the_first_delivery_whole(spark):
    layers = _load(spark, ["2026-01-01", "2026-01-15"])
    first = deliveries.history(ingest.journal_entries(spark, layers), "results")[0].delivery
    assert deliveries.kept_apart(spark, layers, "results", first)
    assert deliveries.delivered(spark, layers, "results", [first]).count() == len(DROPS["2026-01-01"][0])
