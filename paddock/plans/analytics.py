"""Race analyses over the feed archive.

All of these read the archived feeds (every drop's rows, tagged ``file_date``)
and are plain DataFrame plans: decomposable aggregates (``min``, ``max_by``,
``count_if``, ``percentile_approx``, ``approx_count_distinct``) run partially on
the map side, so a hot key such as a driver racing in every race never gathers
its rows in one task.  "Latest row per key" and "best per race" are partial
aggregates joined back rather than windows over the key, and windows only run
over already-aggregated rows (a driver's races in a season, a season's teams).

Lap and pit-stop rows may be repeated; rows equal in their key are equal in all
columns, so de-duplication is only done where a count or a mean would see the
repeats, and its partial aggregation merges copies before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.columns import lap_ms, snake_case
from ..sources.archive import latest_drop, read_archive

RESULT_COLUMNS = (
    "resultId", "raceId", "driverId", "constructorId", "number", "grid", "position", "positionText",
    "positionOrder", "points", "laps", "time", "milliseconds", "fastestLap", "rank", "fastestLapTime",
    "fastestLapSpeed", "statusId",
)


# --- current versions -------------------------------------------------------


def latest_rows(df: DataFrame, key: str) -> DataFrame:
    """Rows of each key's latest drop.

    The latest drop per key is a partial aggregate and is joined back on the
    key, so even a key whose copies make up a large share of the rows is
    reduced map-side instead of being gathered into one window partition.
    """
    latest = df.groupBy(key).agg(F.max("file_date").alias("__latest"))
    return df.join(latest, [key]).where(F.col("file_date") == F.col("__latest")).drop("__latest")


def results_current(results: DataFrame) -> DataFrame:
    """Each result as last delivered: the rows of its latest drop, exact repeats once.

    Differing rows of that drop are all kept.  Repeats are collapsed by a
    distinct whose partial aggregation merges copies before the shuffle.
    """
    cols = [F.col(c).alias(snake_case(c)) for c in RESULT_COLUMNS] + [F.col("file_date")]
    return latest_rows(results, "resultId").select(*cols).distinct()


def race_calendar(races_latest: DataFrame) -> DataFrame:
    """raceId -> year, date and circuit, from the current races feed."""
    return races_latest.select(
        F.col("raceId").alias("race_id"),
        F.col("year").alias("race_year"),
        F.col("date").alias("race_date"),
        F.col("circuitId").alias("circuit_id"),
    )


def current_results_with_races(results: DataFrame, races_latest: DataFrame) -> DataFrame:
    """Current results of races present in the current races feed."""
    return results_current(results).join(race_calendar(races_latest), "race_id", "inner")


# --- results-based analyses ------------------------------------------------


def driver_career_summary(results: DataFrame, races_latest: DataFrame) -> DataFrame:
    df = current_results_with_races(results, races_latest)
    return df.groupBy("driver_id").agg(
        F.min("race_year").alias("first_season"),
        F.max("race_year").alias("last_season"),
        F.countDistinct("race_id").alias("races"),
        F.count_if(F.col("position") == 1).alias("wins"),
        F.count_if(F.col("position") <= 3).alias("podiums"),
        F.sum("points").alias("points"),
    )


def season_points_progression(results: DataFrame, races_latest: DataFrame) -> DataFrame:
    """Each driver's running points total through a season, race by race.

    Points are first summed per driver and race, so the running-sum window sees
    one row per race of a driver-season.
    """
    df = current_results_with_races(results, races_latest)
    per_race = df.groupBy("driver_id", "race_id", "race_year", "race_date").agg(
        F.sum("points").alias("points")
    )
    w = (
        Window.partitionBy("driver_id", "race_year")
        .orderBy("race_date", "race_id")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    # A race without a date has no place in the season's order: it gets no
    # running total and adds to none.
    dated = F.col("race_date").isNotNull()
    to_date = F.when(dated, F.sum(F.when(dated, F.col("points"))).over(w))
    return per_race.withColumn("points_to_date", to_date).select(
        "driver_id", "race_id", "race_year", "race_date", "points", "points_to_date"
    )


def circuit_winners(results: DataFrame, races_latest: DataFrame) -> DataFrame:
    """Per circuit, the driver(s) with the most wins there (ties all kept)."""
    df = current_results_with_races(results, races_latest).where(F.col("position") == 1)
    wins = df.groupBy("circuit_id", "driver_id").agg(F.count(F.lit(1)).alias("wins"))
    w = Window.partitionBy("circuit_id")
    return (
        wins.withColumn("__best", F.max("wins").over(w))
        .where(F.col("wins") == F.col("__best"))
        .select("circuit_id", "driver_id", "wins")
    )


def drivers_per_season_approx(
    results: DataFrame, races_latest: DataFrame
) -> DataFrame:
    """Distinct drivers per season.

    Counted exactly: a driver has few results in a season, so the distinct pairs
    are formed map-side and are hardly more than what a sketch would have to read.
    """
    df = current_results_with_races(results, races_latest)
    return df.groupBy("race_year").agg(F.countDistinct("driver_id").cast("double").alias("drivers"))


def grid_vs_finish(results: DataFrame) -> DataFrame:
    """Per driver: classified starts from a grid slot and mean places gained."""
    df = results_current(results).where((F.col("grid") > 0) & F.col("position").isNotNull())
    return df.groupBy("driver_id").agg(
        F.count(F.lit(1)).alias("starts"),
        F.avg(F.col("grid") - F.col("position")).cast("double").alias("avg_gain"),
    )


def teammate_head_to_head(results: DataFrame, races_latest: DataFrame) -> DataFrame:
    """Per season and team, for each ordered pair of teammates: races driven
    together for the team and how often the first finished ahead.

    An entry is a driver's best finishing order for a team in a race.  Entries
    meet their teammates through an equi-join on (race, team): a team fields a
    handful of cars per race, so each join key holds a few rows however large
    the data, and the pairs are aggregated per season straight after.
    """
    df = current_results_with_races(results, races_latest).where(
        F.col("constructor_id").isNotNull() & F.col("driver_id").isNotNull()
    )
    entries = df.groupBy("race_year", "race_id", "constructor_id", "driver_id").agg(
        F.min("position_order").alias("order")
    )
    mate = entries.select(
        "race_id", "constructor_id",
        F.col("driver_id").alias("teammate_id"), F.col("order").alias("mate_order"),
    )
    pairs = entries.join(mate, ["race_id", "constructor_id"]).where(F.col("driver_id") != F.col("teammate_id"))
    return pairs.groupBy("race_year", "constructor_id", "driver_id", "teammate_id").agg(
        F.count(F.lit(1)).alias("races_together"),
        F.count_if(F.col("order") < F.col("mate_order")).alias("ahead"),
    )


# --- laps and pit stops ------------------------------------------------------


def fastest_laps(lap_times: DataFrame) -> DataFrame:
    """Fastest lap of every race, with who set it and on which lap (ties kept).

    The per-race minimum is a partial aggregate; joining it back touches only
    laps equal to their race's minimum, and repeats are removed at the end on
    that small result.
    """
    laps = lap_times.where(F.col("milliseconds").isNotNull()).select(
        "raceId", "driverId", "lap", "milliseconds"
    )
    best = laps.groupBy("raceId").agg(F.min("milliseconds").alias("milliseconds"))
    return (
        laps.join(best, ["raceId", "milliseconds"], "inner")
        .dropDuplicates(["raceId", "driverId", "lap"])
        .select(
            F.col("raceId").alias("race_id"),
            F.col("driverId").alias("driver_id"),
            "lap",
            "milliseconds",
        )
    )


LAP_COLUMNS = ("raceId", "driverId", "lap", "position", "time", "milliseconds", "file_date")


def dedupe_lap_times(lap_times: DataFrame) -> DataFrame:
    """Each lap row once.  Copies merge in the map-side partial aggregation of
    the distinct, so a much-repeated row never lands whole in one task."""
    return (
        lap_times.select(*LAP_COLUMNS)
        .distinct()
        .select(
            F.col("raceId").alias("race_id"),
            F.col("driverId").alias("driver_id"),
            "lap", "position", "time", "milliseconds", "file_date",
        )
    )


def position_changes(lap_times: DataFrame) -> DataFrame:
    """Per car and race: place after lap 1, last lap, place then, places gained.

    Repeated laps are identical, so no de-duplication is needed for ``max`` and
    ``max_by``, which combine partially before the shuffle.
    """
    agg = lap_times.groupBy("raceId", "driverId").agg(
        F.max(F.when(F.col("lap") == 1, F.col("position"))).alias("first_position"),
        F.max("lap").alias("last_lap"),
        F.max_by("position", "lap").alias("last_position"),
    )
    return agg.select(
        F.col("raceId").alias("race_id"),
        F.col("driverId").alias("driver_id"),
        "first_position",
        "last_lap",
        "last_position",
        (F.col("first_position") - F.col("last_position")).alias("gained"),
    )


def clean_lap_pace(lap_times: DataFrame, pit_stops: DataFrame) -> DataFrame:
    """Mean and sample deviation of clean laps per car and race.

    A clean lap is after lap 1, timed, and not a lap with a pit stop.  Repeated
    laps are removed by key with map-side partial aggregation, so copies of one
    lap never travel together to one task.
    """
    pits = pit_stops.where(F.col("lap").isNotNull()).select("raceId", "driverId", "lap").distinct()
    laps = (
        lap_times.where((F.col("lap") > 1) & F.col("milliseconds").isNotNull())
        .select("raceId", "driverId", "lap", "milliseconds")
        .join(pits, ["raceId", "driverId", "lap"], "left_anti")
        .dropDuplicates(["raceId", "driverId", "lap"])
    )
    return laps.groupBy("raceId", "driverId").agg(
        F.count(F.lit(1)).alias("clean_laps"),
        F.avg("milliseconds").alias("avg_ms"),
        F.stddev_samp("milliseconds").alias("stddev_ms"),
    ).select(
        F.col("raceId").alias("race_id"),
        F.col("driverId").alias("driver_id"),
        "clean_laps",
        "avg_ms",
        "stddev_ms",
    )


def lap_time_quantiles(
    lap_times: DataFrame, races_latest: DataFrame, accuracy: int = 10000
) -> DataFrame:
    """Approximate median and 90th percentile lap time per circuit.

    ``percentile_approx`` keeps a mergeable quantile summary per circuit, so a
    busy circuit is summarised piecewise on the map side; its rank error is at
    most ``laps / accuracy``.  The lap count is exact over distinct laps.
    """
    laps = (
        lap_times.where(F.col("milliseconds").isNotNull())
        .select("raceId", "driverId", "lap", "milliseconds")
        .dropDuplicates(["raceId", "driverId", "lap"])
    )
    cal = races_latest.select("raceId", F.col("circuitId").alias("circuit_id"))
    df = laps.join(cal, "raceId", "inner")
    agg = df.groupBy("circuit_id").agg(
        F.count(F.lit(1)).alias("laps"),
        F.percentile_approx("milliseconds", [0.5, 0.9], accuracy).alias("__q"),
    )
    return agg.select(
        "circuit_id",
        "laps",
        F.col("__q")[0].cast("double").alias("median_ms"),
        F.col("__q")[1].cast("double").alias("p90_ms"),
    )


PIT_COLUMNS = ("raceId", "driverId", "stop", "lap", "time", "duration", "milliseconds")


def distinct_pit_stops(pit_stops: DataFrame) -> DataFrame:
    """Each pit stop once; copies merge in the map-side partial aggregation."""
    return pit_stops.select(*PIT_COLUMNS).distinct()


def pit_stop_summary(pit_stops: DataFrame) -> DataFrame:
    """Per car and race: stops, total and shortest time in the pits."""
    df = distinct_pit_stops(pit_stops)
    return df.groupBy("raceId", "driverId").agg(
        F.countDistinct("stop").alias("stops"),
        F.sum("milliseconds").alias("total_ms"),
        F.min("milliseconds").alias("shortest_ms"),
    ).select(
        F.col("raceId").alias("race_id"),
        F.col("driverId").alias("driver_id"),
        "stops",
        "total_ms",
        "shortest_ms",
    )


def team_pit_stop_ranking(pit_stops: DataFrame, results: DataFrame, races_latest: DataFrame) -> DataFrame:
    """Per season, teams ranked by mean pit-stop time (fastest first; ties share a rank).

    A stop belongs to each team its car drove for in that race according to the
    current results (normally one).  Stops are aggregated per team and season
    before the ranking window, which then sees one row per team.
    """
    stops = distinct_pit_stops(pit_stops).where(F.col("milliseconds").isNotNull())
    cars = (
        current_results_with_races(results, races_latest)
        .where(F.col("constructor_id").isNotNull())
        .select(F.col("race_id").alias("raceId"), F.col("driver_id").alias("driverId"), "constructor_id", "race_year")
        .distinct()
    )
    per_team = (
        stops.join(cars, ["raceId", "driverId"], "inner")
        .groupBy("race_year", "constructor_id")
        .agg(F.count(F.lit(1)).alias("stops"), F.avg("milliseconds").alias("avg_ms"))
    )
    w = Window.partitionBy("race_year").orderBy(F.col("avg_ms").asc())
    return per_team.withColumn("rank", F.rank().over(w)).select(
        "race_year", "constructor_id", "stops", "avg_ms", "rank"
    )


def qualifying_gaps(qualifying: DataFrame) -> DataFrame:
    """Best qualifying lap per car and its gap to pole in the race.

    Each qualifyId keeps the rows of its latest drop, exact repeats once.
    """
    cols = ("qualifyId", "raceId", "driverId", "constructorId", "number", "position", "q1", "q2", "q3")
    current = latest_rows(qualifying, "qualifyId").select(*cols).distinct()
    best = current.withColumn("best_ms", F.least(lap_ms("q1"), lap_ms("q2"), lap_ms("q3")))
    # Pole per race as a partial aggregate joined back (null race ids too).
    pole = best.groupBy(F.col("raceId").alias("__race")).agg(F.min("best_ms").alias("__pole"))
    return best.join(pole, F.col("raceId").eqNullSafe(F.col("__race"))).select(
        F.col("qualifyId").alias("qualify_id"),
        F.col("raceId").alias("race_id"),
        F.col("driverId").alias("driver_id"),
        "best_ms",
        (F.col("best_ms") - F.col("__pole")).alias("gap_ms"),
    )


def upper_names(drivers_latest: DataFrame) -> DataFrame:
    """Forename and surname of every current driver, upper-cased (full Unicode
    mapping, so 'ß' becomes 'SS')."""
    return drivers_latest.select(
        F.col("driverId").alias("driver_id"),
        F.upper(F.col("name.forename")).alias("forename"),
        F.upper(F.col("name.surname")).alias("surname"),
    )


def table_row_count(df: DataFrame) -> DataFrame:
    """Rows in a whole table (repeats and nulls included), as a one-row report."""
    return df.agg(F.count(F.lit(1)).alias("rows"))


# --- jobs over an archive ------------------------------------------------------


def _t(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_archive(spark, root, name)


def results_current_job(spark: SparkSession, root: str) -> DataFrame:
    return results_current(_t(spark, root, "results"))


def driver_career_summary_job(spark: SparkSession, root: str) -> DataFrame:
    return driver_career_summary(_t(spark, root, "results"), latest_drop(spark, root, "races"))


def season_points_progression_job(spark: SparkSession, root: str) -> DataFrame:
    return season_points_progression(_t(spark, root, "results"), latest_drop(spark, root, "races"))


def circuit_winners_job(spark: SparkSession, root: str) -> DataFrame:
    return circuit_winners(_t(spark, root, "results"), latest_drop(spark, root, "races"))


def drivers_per_season_approx_job(spark: SparkSession, root: str) -> DataFrame:
    return drivers_per_season_approx(_t(spark, root, "results"), latest_drop(spark, root, "races"))


def grid_vs_finish_job(spark: SparkSession, root: str) -> DataFrame:
    return grid_vs_finish(_t(spark, root, "results"))


def teammate_head_to_head_job(spark: SparkSession, root: str) -> DataFrame:
    return teammate_head_to_head(_t(spark, root, "results"), latest_drop(spark, root, "races"))


def fastest_laps_job(spark: SparkSession, root: str) -> DataFrame:
    return fastest_laps(_t(spark, root, "lap_times"))


def dedupe_lap_times_job(spark: SparkSession, root: str) -> DataFrame:
    """Write the de-duplicated lap times (partitioned by race block) under the
    work folder and return the stored table."""
    from ..operators.sinks import write_path
    from ..session import fresh_dir
    from ..sources.feeds import feed

    out = fresh_dir(spark, "lap_times_distinct")
    df = dedupe_lap_times(read_archive(spark, root, "lap_times"))
    write_path(df.withColumn("race_block", F.expr(feed("lap_times").partition_expr)), out, ["race_block"])
    schema = (
        "race_id BIGINT, driver_id BIGINT, lap INT, position INT, time STRING, milliseconds BIGINT, "
        "file_date STRING, race_block BIGINT"
    )
    return spark.read.schema(schema).parquet(out).drop("race_block")


def position_changes_job(spark: SparkSession, root: str) -> DataFrame:
    return position_changes(_t(spark, root, "lap_times"))


def clean_lap_pace_job(spark: SparkSession, root: str) -> DataFrame:
    return clean_lap_pace(_t(spark, root, "lap_times"), _t(spark, root, "pit_stops"))


def lap_time_quantiles_job(spark: SparkSession, root: str) -> DataFrame:
    return lap_time_quantiles(_t(spark, root, "lap_times"), latest_drop(spark, root, "races"))


def pit_stop_summary_job(spark: SparkSession, root: str) -> DataFrame:
    return pit_stop_summary(_t(spark, root, "pit_stops"))


def team_pit_stop_ranking_job(spark: SparkSession, root: str) -> DataFrame:
    return team_pit_stop_ranking(
        _t(spark, root, "pit_stops"), _t(spark, root, "results"), latest_drop(spark, root, "races")
    )


def qualifying_gaps_job(spark: SparkSession, root: str) -> DataFrame:
    return qualifying_gaps(_t(spark, root, "qualifying"))


def upper_names_job(spark: SparkSession, root: str) -> DataFrame:
    return upper_names(latest_drop(spark, root, "drivers"))


def table_row_count_job(spark: SparkSession, root: str) -> DataFrame:
    return table_row_count(_t(spark, root, "lap_times"))


# --- reference SQL (DuckDB, over the archived feeds as views) -------------------
# Independent statements of what the analyses return, used by the tests.

CURRENT_RESULTS_SQL = """
SELECT DISTINCT resultId AS result_id, raceId AS race_id, driverId AS driver_id,
       constructorId AS constructor_id, number, grid, position, positionText AS position_text,
       positionOrder AS position_order, points, laps, time, milliseconds, fastestLap AS fastest_lap,
       rank, fastestLapTime AS fastest_lap_time, fastestLapSpeed AS fastest_lap_speed,
       statusId AS status_id, file_date
FROM results r
WHERE file_date = (SELECT max(file_date) FROM results x WHERE x.resultId = r.resultId)
"""

_CURRENT_WITH_RACES = f"""
WITH cur AS ({CURRENT_RESULTS_SQL}),
cal AS (SELECT raceId AS race_id, year AS race_year, date AS race_date, circuitId AS circuit_id
        FROM races WHERE file_date = (SELECT max(file_date) FROM races)),
cr AS (SELECT * FROM cur JOIN cal USING (race_id))
"""

DRIVER_CAREER_SUMMARY_SQL = _CURRENT_WITH_RACES + """
SELECT driver_id, min(race_year) AS first_season, max(race_year) AS last_season,
       count(DISTINCT race_id) AS races,
       count(CASE WHEN position = 1 THEN 1 END) AS wins,
       count(CASE WHEN position <= 3 THEN 1 END) AS podiums,
       sum(points) AS points
FROM cr GROUP BY driver_id
"""

SEASON_POINTS_PROGRESSION_SQL = _CURRENT_WITH_RACES + """
, per_race AS (SELECT driver_id, race_id, race_year, race_date, sum(points) AS points
               FROM cr GROUP BY ALL)
SELECT a.driver_id, a.race_id, a.race_year, a.race_date, a.points,
       (SELECT sum(b.points) FROM per_race b
        WHERE b.driver_id IS NOT DISTINCT FROM a.driver_id AND b.race_year IS NOT DISTINCT FROM a.race_year
          AND (b.race_date < a.race_date OR (b.race_date = a.race_date AND b.race_id <= a.race_id))
       ) AS points_to_date
FROM per_race a
"""

CIRCUIT_WINNERS_SQL = _CURRENT_WITH_RACES + """
, wins AS (SELECT circuit_id, driver_id, count(*) AS wins FROM cr WHERE position = 1 GROUP BY ALL)
SELECT circuit_id, driver_id, wins FROM wins w
WHERE wins = (SELECT max(wins) FROM wins v WHERE v.circuit_id IS NOT DISTINCT FROM w.circuit_id)
"""

DRIVERS_PER_SEASON_SQL = _CURRENT_WITH_RACES + """
SELECT race_year, CAST(count(DISTINCT driver_id) AS DOUBLE) AS drivers FROM cr GROUP BY race_year
"""

GRID_VS_FINISH_SQL = f"""
WITH cur AS ({CURRENT_RESULTS_SQL})
SELECT driver_id, count(*) AS starts, avg(grid - position) AS avg_gain
FROM cur WHERE grid > 0 AND position IS NOT NULL GROUP BY driver_id
"""

FASTEST_LAPS_SQL = """
WITH laps AS (SELECT DISTINCT raceId, driverId, lap, milliseconds FROM lap_times
              WHERE milliseconds IS NOT NULL)
SELECT raceId AS race_id, driverId AS driver_id, lap, milliseconds FROM laps l
WHERE milliseconds = (SELECT min(milliseconds) FROM laps m WHERE m.raceId = l.raceId)
"""

POSITION_CHANGES_SQL = """
WITH laps AS (SELECT DISTINCT raceId, driverId, lap, position FROM lap_times),
agg AS (SELECT raceId, driverId, max(lap) AS last_lap,
               max(CASE WHEN lap = 1 THEN position END) AS first_position
        FROM laps GROUP BY ALL)
SELECT a.raceId AS race_id, a.driverId AS driver_id, a.first_position, a.last_lap,
       l.position AS last_position, a.first_position - l.position AS gained
FROM agg a LEFT JOIN laps l
  ON l.raceId = a.raceId AND l.driverId IS NOT DISTINCT FROM a.driverId AND l.lap = a.last_lap
"""

CLEAN_LAP_PACE_SQL = """
WITH laps AS (SELECT DISTINCT raceId, driverId, lap, milliseconds FROM lap_times
              WHERE lap > 1 AND milliseconds IS NOT NULL),
clean AS (SELECT * FROM laps l WHERE NOT EXISTS (
    SELECT 1 FROM pit_stops p WHERE p.raceId = l.raceId AND p.driverId = l.driverId AND p.lap = l.lap))
SELECT raceId AS race_id, driverId AS driver_id, count(*) AS clean_laps,
       avg(milliseconds) AS avg_ms, stddev_samp(milliseconds) AS stddev_ms
FROM clean GROUP BY ALL
"""

PIT_STOP_SUMMARY_SQL = """
WITH s AS (SELECT DISTINCT raceId, driverId, stop, lap, time, duration, milliseconds FROM pit_stops)
SELECT raceId AS race_id, driverId AS driver_id, count(DISTINCT stop) AS stops,
       sum(milliseconds) AS total_ms, min(milliseconds) AS shortest_ms
FROM s GROUP BY ALL
"""

QUALIFYING_GAPS_SQL = """
WITH cur AS (
  SELECT DISTINCT qualifyId, raceId, driverId, constructorId, number, position, q1, q2, q3
  FROM qualifying q
  WHERE file_date = (SELECT max(file_date) FROM qualifying x WHERE x.qualifyId = q.qualifyId)),
ms AS (
  SELECT *, least(
    CASE WHEN regexp_full_match(q1, '[0-9]+:[0-5][0-9]\\.[0-9]{3}')
         THEN CAST(split_part(q1, ':', 1) AS BIGINT) * 60000
              + CAST(replace(split_part(q1, ':', 2), '.', '') AS BIGINT) END,
    CASE WHEN regexp_full_match(q2, '[0-9]+:[0-5][0-9]\\.[0-9]{3}')
         THEN CAST(split_part(q2, ':', 1) AS BIGINT) * 60000
              + CAST(replace(split_part(q2, ':', 2), '.', '') AS BIGINT) END,
    CASE WHEN regexp_full_match(q3, '[0-9]+:[0-5][0-9]\\.[0-9]{3}')
         THEN CAST(split_part(q3, ':', 1) AS BIGINT) * 60000
              + CAST(replace(split_part(q3, ':', 2), '.', '') AS BIGINT) END) AS best_ms
  FROM cur)
SELECT qualifyId AS qualify_id, raceId AS race_id, driverId AS driver_id, best_ms,
       best_ms - min(best_ms) OVER (PARTITION BY raceId) AS gap_ms
FROM ms
"""

TEAM_PIT_STOP_RANKING_SQL = _CURRENT_WITH_RACES + """
, stops AS (SELECT DISTINCT raceId, driverId, stop, lap, time, duration, milliseconds FROM pit_stops),
cars AS (SELECT DISTINCT race_id, driver_id, constructor_id, race_year FROM cr WHERE constructor_id IS NOT NULL),
per_team AS (SELECT race_year, constructor_id, count(*) AS stops, avg(milliseconds) AS avg_ms
             FROM stops s JOIN cars c ON s.raceId = c.race_id AND s.driverId = c.driver_id
             WHERE milliseconds IS NOT NULL GROUP BY ALL)
SELECT race_year, constructor_id, stops, avg_ms,
       CAST(rank() OVER (PARTITION BY race_year ORDER BY avg_ms) AS INTEGER) AS rank
FROM per_team
"""

TEAMMATE_HEAD_TO_HEAD_SQL = _CURRENT_WITH_RACES + """
, e AS (SELECT race_year, race_id, constructor_id, driver_id, min(position_order) AS ord
        FROM cr WHERE constructor_id IS NOT NULL AND driver_id IS NOT NULL GROUP BY ALL)
SELECT a.race_year, a.constructor_id, a.driver_id, b.driver_id AS teammate_id,
       count(*) AS races_together, count(CASE WHEN a.ord < b.ord THEN 1 END) AS ahead
FROM e a JOIN e b ON a.race_id = b.race_id AND a.constructor_id = b.constructor_id AND a.driver_id <> b.driver_id
GROUP BY ALL
"""

DISTINCT_LAP_TIMES_SQL = """
SELECT DISTINCT raceId AS race_id, driverId AS driver_id, lap, position, time, milliseconds, file_date
FROM lap_times
"""

LAP_ROW_COUNT_SQL = "SELECT count(*) AS rows FROM lap_times"
