"""Where the feeds contradict each other about the same car in the same race.

Everything the feeds say about a car in a race is gathered into one row, by a
single aggregation over all of them.  A car has at most a few hundred laps in a
race, so these rows stay small, and the comparisons need no join.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.columns import lap_ms
from ..sources.archive import read_archive
from .analytics import CURRENT_RESULTS_SQL, latest_rows, results_current

CAR = ("race_id", "driver_id")
FOUND = "struct<reason: string, stated: bigint, found: bigint>"


def _claims(reason: str, stated: Column | None, found: Column) -> Column:
    return F.struct(F.lit(reason), F.lit(None) if stated is None else stated, found).cast(FOUND)


def feed_contradictions(results: DataFrame, lap_times: DataFrame, pit_stops: DataFrame, qualifying: DataFrame) -> DataFrame:
    """One row per distinct contradiction, with the value that the result has and the one found in another feed.

    ``reason`` is one of

    * ``laps``: the result counts other laps than the car has in the lap feed;
    * ``fastest_lap``, ``race_time``: the result's time is not the least, or the
      sum, of the car's lap times (unknown if one of them is missing);
    * ``team``: qualifying names another team;
    * ``no_result``: the car has laps but no result;
    * ``pit_lap``: the car stopped on a lap that it never drove.

    Values that are null or malformed contradict nothing, nor do rows without a
    race or driver.  Races without any laps are not asked for theirs.
    """
    car = [F.col("raceId").alias("race_id"), F.col("driverId").alias("driver_id")]
    said = [
        results_current(results).select(
            *CAR,
            F.struct(
                F.col("laps").cast("bigint").alias("laps"),
                lap_ms("fastest_lap_time").alias("fastest"),
                F.col("milliseconds").alias("total"),
                F.col("constructor_id").alias("team"),
            ).alias("result"),
        ),
        lap_times.select(*car, F.struct("lap", "milliseconds").alias("driven")),
        pit_stops.select(*car, F.col("lap").alias("stopped")),
        latest_rows(qualifying, "qualifyId").select(*car, F.col("constructorId").alias("team")),
    ]
    rows = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), said).where("race_id IS NOT NULL AND driver_id IS NOT NULL")
    # Sets merge repeated rows before they are shuffled; nulls are not gathered.
    cars = rows.groupBy(*CAR).agg(*(F.collect_set(c).alias(c) for c in ("result", "driven", "stopped", "team")))

    driven = F.size("driven").cast("bigint")
    times = F.transform("driven", lambda lap: lap["milliseconds"])
    timed = (driven > 0) & ~F.exists(times, lambda ms: ms.isNull())
    cars = cars.select(
        *CAR,
        "result",
        "stopped",
        "team",
        driven.alias("n"),
        F.transform("driven", lambda lap: lap["lap"]).alias("laps"),
        F.when(timed, F.array_min(times)).alias("least"),
        F.when(timed, F.aggregate(times, F.lit(0).cast("bigint"), lambda total, ms: total + ms)).alias("sum"),
        # The cars of a race are few.
        (F.max(driven).over(Window.partitionBy("race_id")) > 0).alias("lapped"),
    )
    compared = F.transform(
        "result",
        lambda r: F.concat(
            F.array(
                _claims("laps", F.when(F.col("lapped"), r["laps"]), F.col("n")),
                _claims("fastest_lap", r["fastest"], F.col("least")),
                _claims("race_time", r["total"], F.col("sum")),
            ),
            F.transform("team", lambda team: _claims("team", r["team"], team)),
        ),
    )
    differing = F.filter(F.flatten(compared), lambda c: c["stated"] != c["found"])
    nothing = F.array().cast(f"array<{FOUND}>")
    unexplained = F.when((F.size("result") == 0) & (F.col("n") > 0), F.array(_claims("no_result", None, F.col("n")))).otherwise(nothing)
    never_driven = F.transform(F.array_except("stopped", "laps"), lambda lap: _claims("pit_lap", None, lap))
    stops = F.when(F.col("lapped"), never_driven).otherwise(nothing)
    found = F.explode(F.array_distinct(F.concat(differing, unexplained, stops)))
    return cars.select(*CAR, found.alias("c")).select(*CAR, "c.reason", "c.stated", "c.found")


def feed_contradictions_job(spark: SparkSession, root: str) -> DataFrame:
    return feed_contradictions(*(read_archive(spark, root, t) for t in ("results", "lap_times", "pit_stops", "qualifying")))


# Reference SQL (DuckDB, over the archived feeds as views).
FEED_CONTRADICTIONS_SQL = f"""
WITH r AS (SELECT * FROM ({CURRENT_RESULTS_SQL}) WHERE race_id IS NOT NULL AND driver_id IS NOT NULL),
laps AS (SELECT DISTINCT raceId AS race_id, driverId AS driver_id, lap, milliseconds FROM lap_times
         WHERE raceId IS NOT NULL AND driverId IS NOT NULL),
cars AS (SELECT race_id, driver_id, count(*) AS n,
                CASE WHEN count(*) = count(milliseconds) THEN min(milliseconds) END AS least,
                CASE WHEN count(*) = count(milliseconds) THEN sum(milliseconds) END AS total
         FROM laps GROUP BY ALL),
q AS (SELECT raceId AS race_id, driverId AS driver_id, constructorId AS team FROM qualifying x
      WHERE file_date = (SELECT max(file_date) FROM qualifying y WHERE y.qualifyId = x.qualifyId)),
found AS (
    SELECT race_id, driver_id, 'laps' AS reason, r.laps AS stated, coalesce(n, 0) AS found
    FROM r LEFT JOIN cars USING (race_id, driver_id) WHERE race_id IN (SELECT race_id FROM laps)
    UNION ALL
    SELECT race_id, driver_id, 'fastest_lap',
           CASE WHEN regexp_full_match(fastest_lap_time, '[0-9]+:[0-9]{{2}}[.][0-9]{{3}}') THEN
               60000 * CAST(split_part(fastest_lap_time, ':', 1) AS BIGINT)
               + CAST(replace(split_part(fastest_lap_time, ':', 2), '.', '') AS BIGINT) END,
           least FROM r JOIN cars USING (race_id, driver_id)
    UNION ALL
    SELECT race_id, driver_id, 'race_time', milliseconds, total FROM r JOIN cars USING (race_id, driver_id)
    UNION ALL
    SELECT race_id, driver_id, 'team', constructor_id, team FROM r JOIN q USING (race_id, driver_id)
)
SELECT DISTINCT race_id, driver_id, reason, CAST(stated AS BIGINT) AS stated, CAST(found AS BIGINT) AS found
FROM found WHERE stated <> found
UNION ALL
SELECT race_id, driver_id, 'no_result', NULL, n FROM cars ANTI JOIN r USING (race_id, driver_id)
UNION ALL
SELECT DISTINCT raceId, driverId, 'pit_lap', CAST(NULL AS BIGINT), CAST(lap AS BIGINT) FROM pit_stops p
WHERE lap IS NOT NULL AND driverId IS NOT NULL AND raceId IN (SELECT race_id FROM laps)
  AND NOT EXISTS (SELECT 1 FROM laps l WHERE l.race_id = p.raceId AND l.driver_id = p.driverId AND l.lap = p.lap)
"""
