"""The course of a race from its laps: gaps, stints, overtakes, and one wide row per car.

A car's laps in one race are at most a few hundred, so windows and lists over
them stay small however many races there are.  Repeated laps are merged on the
map side before anything is counted.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..sources.archive import read_archive
from .analytics import (
    CURRENT_RESULTS_SQL,
    PIT_STOP_SUMMARY_SQL,
    QUALIFYING_GAPS_SQL,
    pit_stop_summary,
    qualifying_gaps,
    results_current,
)

CAR = ("race_id", "driver_id")


def distinct_laps(lap_times: DataFrame) -> DataFrame:
    """Each lap of a car once: ``race_id``, ``driver_id``, ``lap``, ``position``, ``milliseconds``."""
    laps = lap_times.select(F.col("raceId").alias("race_id"), F.col("driverId").alias("driver_id"), "lap", "position", "milliseconds")
    return laps.dropDuplicates([*CAR, "lap"])


def race_trace(lap_times: DataFrame) -> DataFrame:
    """Elapsed time of every car after each lap, and its gap to the quickest car at the same lap.

    The sum runs while laps follow one another from the first on and are timed;
    after the first gap a car's elapsed time is unknown for the rest of the race.
    """
    to_here = Window.partitionBy(*CAR).orderBy("lap").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    complete = F.count("milliseconds").over(to_here) == F.col("lap")
    elapsed = F.when(complete, F.sum("milliseconds").over(to_here))
    laps = distinct_laps(lap_times.where("lap >= 1")).withColumn("elapsed_ms", elapsed)
    quickest = F.min("elapsed_ms").over(Window.partitionBy("race_id", "lap"))
    return laps.select(*CAR, "lap", "position", "elapsed_ms", (F.col("elapsed_ms") - quickest).alias("gap_ms"))


def stint_pace(lap_times: DataFrame, pit_stops: DataFrame) -> DataFrame:
    """Pace of every car between its pit stops, and the drift of its lap times over a stint.

    A lap's stint follows from how many of the car's stops lie before it.  The list
    of a car's stops travels to its laps, so no lap is compared with other cars'
    stops.  Races without any pit stop are left out: their stints are unknown.
    """
    stops = pit_stops.groupBy(F.col("raceId").alias("race_id"), F.col("driverId").alias("driver_id")).agg(F.collect_set("lap").alias("stops"))
    laps = distinct_laps(lap_times).join(stops.select("race_id").distinct(), "race_id", "left_semi")
    known = F.coalesce("stops", F.array().cast("array<int>"))
    laps = laps.join(stops, list(CAR), "left").withColumn("stops", known)
    # The first lap and those into and out of the pits say nothing about pace.
    beside = F.array_contains("stops", F.col("lap")) | F.array_contains("stops", F.col("lap") - 1)
    ms = F.when((F.col("lap") != 1) & ~beside, F.col("milliseconds"))
    laps = laps.withColumn("stint", F.size(F.filter("stops", lambda stop: stop < F.col("lap"))) + 1).withColumn("ms", ms)
    return laps.groupBy(*CAR, "stint").agg(
        F.min("lap").alias("first_lap"),
        F.max("lap").alias("last_lap"),
        F.count("*").alias("laps"),
        F.count("ms").alias("timed_laps"),
        F.avg("ms").alias("avg_ms"),
        F.when(F.count("ms") >= 2, F.regr_slope("ms", "lap")).alias("drift_ms"),
    )


def overtakes(lap_times: DataFrame, pit_stops: DataFrame) -> DataFrame:
    """Who passed whom in each race, on the track or while the other was in the pits.

    A car passes another on a lap if it was behind it one lap earlier and is ahead
    now.  Cars of one race meet on that lap only, a field at a time.  Stops count
    for the lap that they end and for the next one.
    """
    laps = distinct_laps(lap_times).where("position IS NOT NULL")
    before = laps.select(*CAR, (F.col("lap") + 1).alias("lap"), F.col("position").alias("was"))
    pitted = pit_stops.where("lap IS NOT NULL AND driverId IS NOT NULL").select(
        F.col("raceId").alias("race_id"), F.col("driverId").alias("driver_id"), F.explode(F.array(F.col("lap"), F.col("lap") + 1)).alias("lap")
    )
    steps = laps.join(before, [*CAR, "lap"]).join(pitted.distinct().withColumn("pitted", F.lit(True)), [*CAR, "lap"], "left")
    steps = steps.select(*CAR, "lap", "position", "was", F.coalesce("pitted", F.lit(False)).alias("pitted"))
    field = F.collect_list(F.struct("driver_id", "position", "was", "pitted"))
    fields = steps.groupBy("race_id", "lap").agg(field.alias("cars")).withColumn("a", F.explode("cars"))
    passes = fields.withColumn("b", F.explode(F.filter("cars", lambda b: (F.col("a.was") > b["was"]) & (F.col("a.position") < b["position"]))))
    return passes.groupBy("race_id", F.col("a.driver_id").alias("driver_id"), F.col("b.driver_id").alias("passed_driver_id")).agg(
        F.count_if(~F.col("b.pitted")).alias("track_passes"), F.count_if(F.col("b.pitted")).alias("pit_passes"), F.max("lap").alias("last_lap")
    )


def race_entry_profile(results: DataFrame, qualifying: DataFrame, pit_stops: DataFrame, lap_times: DataFrame) -> DataFrame:
    """One row per car and race with what its result, qualifying, pit stops and laps say.

    Each source is first reduced to one row per car and race.  These rows then meet
    in a single aggregation instead of three outer joins, so a pair that only one
    source has appears like any other, and all is shuffled once.
    """
    from_results = results_current(results).groupBy(*CAR).agg(F.min("grid").alias("grid"), F.min("position").alias("position"), F.sum("points").alias("points"))
    from_qualifying = qualifying_gaps(qualifying).groupBy(*CAR).agg(F.min("best_ms").alias("quali_ms"), F.min("gap_ms").alias("pole_gap_ms"))
    from_stops = pit_stop_summary(pit_stops).select(*CAR, "stops", F.col("total_ms").alias("pit_ms"))
    from_laps = distinct_laps(lap_times).groupBy(*CAR).agg(
        F.count("*").alias("laps"),
        F.count_if(F.col("position") == 1).alias("laps_led"),
        F.min("milliseconds").alias("fastest_lap_ms"),
        F.median("milliseconds").alias("median_lap_ms"),
    )
    sources = [from_results, from_qualifying, from_stops, from_laps]
    values = [c for df in sources for c in df.columns if c not in CAR]
    rows = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), sources)
    known = rows.where("race_id IS NOT NULL AND driver_id IS NOT NULL")
    return known.groupBy(*CAR).agg(*(F.max(c).alias(c) for c in values))


def race_trace_job(spark: SparkSession, root: str) -> DataFrame:
    return race_trace(read_archive(spark, root, "lap_times"))


def stint_pace_job(spark: SparkSession, root: str) -> DataFrame:
    return stint_pace(read_archive(spark, root, "lap_times"), read_archive(spark, root, "pit_stops"))


def overtakes_job(spark: SparkSession, root: str) -> DataFrame:
    return overtakes(read_archive(spark, root, "lap_times"), read_archive(spark, root, "pit_stops"))


def race_entry_profile_job(spark: SparkSession, root: str) -> DataFrame:
    return race_entry_profile(*(read_archive(spark, root, t) for t in ("results", "qualifying", "pit_stops", "lap_times")))


# --- reference SQL (DuckDB, over the archived feeds as views) -------------------

RACE_TRACE_SQL = """
WITH laps AS (SELECT DISTINCT raceId, driverId, lap, position, milliseconds FROM lap_times WHERE lap >= 1),
sums AS (
    SELECT l.raceId, l.driverId, l.lap, l.position,
           (SELECT CASE WHEN count(p.milliseconds) = l.lap THEN sum(p.milliseconds) END
            FROM laps p WHERE p.raceId = l.raceId AND p.driverId = l.driverId AND p.lap <= l.lap) AS elapsed
    FROM laps l
)
SELECT raceId AS race_id, driverId AS driver_id, lap, position, CAST(elapsed AS BIGINT) AS elapsed_ms,
       CAST(elapsed - min(elapsed) OVER (PARTITION BY raceId, lap) AS BIGINT) AS gap_ms
FROM sums
"""

STINT_PACE_SQL = """
WITH laps AS (
    SELECT DISTINCT raceId, driverId, lap, milliseconds FROM lap_times WHERE raceId IN (SELECT raceId FROM pit_stops)
), stops AS (SELECT DISTINCT raceId, driverId, lap FROM pit_stops WHERE lap IS NOT NULL),
placed AS (
    SELECT l.*, 1 + (SELECT count(*) FROM stops s WHERE s.raceId = l.raceId AND s.driverId = l.driverId AND s.lap < l.lap) AS stint,
           CASE WHEN l.lap <> 1 AND NOT EXISTS (
               SELECT 1 FROM stops s WHERE s.raceId = l.raceId AND s.driverId = l.driverId AND s.lap IN (l.lap, l.lap - 1)
           ) THEN milliseconds END AS ms
    FROM laps l
)
SELECT raceId AS race_id, driverId AS driver_id, CAST(stint AS INTEGER) AS stint, min(lap) AS first_lap, max(lap) AS last_lap,
       count(*) AS laps, count(ms) AS timed_laps, avg(ms) AS avg_ms, CASE WHEN count(ms) >= 2 THEN regr_slope(ms, lap) END AS drift_ms
FROM placed GROUP BY ALL
"""

OVERTAKES_SQL = """
WITH laps AS (SELECT DISTINCT raceId, driverId, lap, position FROM lap_times),
steps AS (
    SELECT n.*, p.position AS was FROM laps n JOIN laps p ON n.raceId = p.raceId AND n.driverId = p.driverId AND n.lap = p.lap + 1
), passes AS (
    SELECT a.raceId, a.driverId AS passing, b.driverId AS passed, a.lap,
           EXISTS (SELECT 1 FROM pit_stops s WHERE s.raceId = b.raceId AND s.driverId = b.driverId AND s.lap IN (a.lap - 1, a.lap)) AS pitted
    FROM steps a JOIN steps b ON a.raceId = b.raceId AND a.lap = b.lap AND a.was > b.was AND a.position < b.position
)
SELECT raceId AS race_id, passing AS driver_id, passed AS passed_driver_id, count(*) FILTER (NOT pitted) AS track_passes,
       count(*) FILTER (pitted) AS pit_passes, max(lap) AS last_lap
FROM passes GROUP BY ALL
"""

RACE_ENTRY_PROFILE_SQL = f"""
WITH r AS (SELECT race_id, driver_id, min(grid) AS grid, min(position) AS position, sum(points) AS points
           FROM ({CURRENT_RESULTS_SQL}) WHERE race_id IS NOT NULL AND driver_id IS NOT NULL GROUP BY ALL),
q AS (SELECT race_id, driver_id, min(best_ms) AS quali_ms, min(gap_ms) AS pole_gap_ms
      FROM ({QUALIFYING_GAPS_SQL}) WHERE race_id IS NOT NULL AND driver_id IS NOT NULL GROUP BY ALL),
p AS (SELECT race_id, driver_id, stops, total_ms AS pit_ms FROM ({PIT_STOP_SUMMARY_SQL}) WHERE driver_id IS NOT NULL),
l AS (SELECT raceId AS race_id, driverId AS driver_id, count(*) AS laps, count(*) FILTER (position = 1) AS laps_led,
             min(milliseconds) AS fastest_lap_ms, median(milliseconds) AS median_lap_ms
      FROM (SELECT DISTINCT raceId, driverId, lap, position, milliseconds FROM lap_times) GROUP BY ALL)
SELECT race_id, driver_id, grid, position, points, quali_ms, pole_gap_ms, stops, CAST(pit_ms AS BIGINT) AS pit_ms,
       laps, laps_led, fastest_lap_ms, median_lap_ms
FROM r FULL JOIN q USING (race_id, driver_id) FULL JOIN p USING (race_id, driver_id) FULL JOIN l USING (race_id, driver_id)
"""
