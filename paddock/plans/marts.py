"""Presentation marts: race results, season standings and dominance rankings.

``race_results`` joins each stored result to its race, circuit, driver and team
(inner joins: a result with any missing parent is left out).  The standings
aggregate it per season and rank with ``rank()`` over the season, after the
aggregation so each window partition holds one season's groups, not its rows.
``calculated_race_results`` rescores top-ten finishes on one scale for all
seasons, and ``dominance`` ranks drivers or teams by their mean rescored finish.

The dimensions are small next to the results, so the planner broadcasts them
when their size estimate is under the broadcast threshold; otherwise the joins
shuffle on their keys and adaptive skew handling splits a hot driver's rows.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.columns import rescored_points
from ..operators.sinks import write_path
from .ingest import Layers, read_processed

RACE_RESULTS_COLUMNS = (
    "race_id", "race_year", "race_name", "race_date", "circuit_location", "driver_name",
    "driver_number", "driver_nationality", "team", "grid", "fastest_lap", "race_time", "points",
    "position", "created_date", "result_file_date",
)
MART_TABLES = ("race_results", "driver_standings", "constructor_standings", "calculated_race_results")


def _now_col(now):
    return F.current_timestamp() if now is None else F.lit(now).cast("timestamp")


def race_results(
    results: DataFrame,
    races: DataFrame,
    circuits: DataFrame,
    drivers: DataFrame,
    constructors: DataFrame,
    file_date: str,
    now=None,
) -> DataFrame:
    """One wide row per stored result with a known race, circuit, driver and team."""
    res = results.select(
        "race_id", "driver_id", "constructor_id", "grid", "fastest_lap",
        F.col("time").alias("race_time"), "points", "position",
    )
    rac = races.select(
        "race_id", "race_year", F.col("name").alias("race_name"),
        F.col("race_timestamp").alias("race_date"), "circuit_id",
    )
    cir = circuits.select("circuit_id", F.col("location").alias("circuit_location"))
    drv = drivers.select(
        "driver_id", F.col("name").alias("driver_name"), F.col("number").alias("driver_number"),
        F.col("nationality").alias("driver_nationality"),
    )
    team = constructors.select("constructor_id", F.col("name").alias("team"))
    joined = (
        res.join(rac, "race_id", "inner")
        .join(cir, "circuit_id", "inner")
        .join(drv, "driver_id", "inner")
        .join(team, "constructor_id", "inner")
    )
    return joined.withColumns(
        {"created_date": _now_col(now), "result_file_date": F.lit(file_date).cast("string")}
    ).select(*RACE_RESULTS_COLUMNS)


def _season_rank(df: DataFrame) -> DataFrame:
    """``rank()`` within each season by points (nulls last), then wins.

    A group's rank is 1 + the number of groups of its season with a better
    (points, wins) score, so it is computed over the season's distinct scores
    rather than its groups: the window partition of even the busiest season
    holds at most one row per distinct score, and each group then joins to its
    score's rank (a small table, broadcast).
    """
    score = ["race_year", "total_points", "wins"]
    levels = df.groupBy(*score).agg(F.count(F.lit(1)).alias("__n"))
    w = (
        Window.partitionBy("race_year")
        .orderBy(F.col("total_points").desc_nulls_last(), F.col("wins").desc())
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    levels = levels.withColumn(
        "rank", (F.coalesce(F.sum("__n").over(w), F.lit(0)) + 1).cast("int")
    ).select(*[F.col(c).alias(f"__{c}") for c in score], "rank")
    cond = [df[c].eqNullSafe(levels[f"__{c}"]) for c in score]
    return df.join(levels, cond, "inner").drop(*[f"__{c}" for c in score])


def standings(race_results_df: DataFrame, by: tuple[str, ...]) -> DataFrame:
    """Per season and ``by``: total points, wins and rank within the season.

    Full ties share a rank and leave a gap; null points rank last.  Points are
    added as decimals: sums of doubles depend on the order of the rows, and the
    ranking compares totals for equality.
    """
    agg = race_results_df.groupBy("race_year", *by).agg(
        F.sum(F.col("points").cast("decimal(28,8)")).cast("double").alias("total_points"),
        F.count_if(F.col("position") == 1).alias("wins"),
    )
    return _season_rank(agg).select("race_year", *by, "total_points", "wins", "rank")


def driver_standings(race_results_df: DataFrame) -> DataFrame:
    return standings(race_results_df, ("driver_name", "driver_nationality"))


def constructor_standings(race_results_df: DataFrame) -> DataFrame:
    return standings(race_results_df, ("team",))


def calculated_race_results(
    results: DataFrame, races: DataFrame, drivers: DataFrame, constructors: DataFrame, top: int = 10
) -> DataFrame:
    """Top-``top`` finishes scored ``top + 1 - position``; circuits are not read,
    so a race at an unknown circuit still counts."""
    res = results.where(F.col("position") <= top).select(
        "race_id", "driver_id", "constructor_id", "position", "points"
    )
    rac = races.select("race_id", "race_year")
    drv = drivers.select("driver_id", F.col("name").alias("driver_name"))
    team = constructors.select("constructor_id", F.col("name").alias("team_name"))
    joined = res.join(rac, "race_id").join(drv, "driver_id").join(team, "constructor_id")
    return joined.select(
        "race_year", "team_name", "driver_name", "position", "points",
        rescored_points("position", top).alias("calculated_points"),
    )


def dominance(
    calculated: DataFrame, by: str, from_year: int | None = None, min_rows: int = 50
) -> DataFrame:
    """Best mean rescored finish first, among groups with at least ``min_rows``
    rescored finishes (two cars of a team in the top ten count twice)."""
    df = calculated if from_year is None else calculated.where(F.col("race_year") >= from_year)
    agg = df.groupBy(by).agg(
        F.count(F.lit(1)).alias("total_races"),
        F.sum("calculated_points").cast("bigint").alias("total_points"),
    )
    return (
        agg.where(F.col("total_races") >= min_rows)
        .withColumn("avg_points", F.col("total_points") / F.col("total_races"))
        .select(by, "total_races", "total_points", "avg_points")
        .orderBy(F.col("avg_points").desc(), F.col(by).asc_nulls_last())
    )


def dominant_drivers(calculated: DataFrame, from_year: int = 2014, min_rows: int = 50) -> DataFrame:
    return dominance(calculated, "driver_name", from_year, min_rows)


def dominant_teams(calculated: DataFrame, min_rows: int = 50) -> DataFrame:
    return dominance(calculated, "team_name", None, min_rows)


def standings_revisions(states: DataFrame, dates: list[str]) -> DataFrame:
    """What each drop changed in the driver standings.

    ``states`` holds the standings as they stood after each of the drops ``dates``,
    marked by ``file_date``.  Every state is compared with the one before: it is the
    later side at its own drop and the earlier side at the next.  Both sides of a
    group meet in one aggregation, in which nulls equal nulls.
    """
    group, values = ["race_year", "driver_name", "driver_nationality"], ["total_points", "wins", "rank"]
    following = F.create_map(*(F.lit(x) for pair in zip(dates, [*dates[1:], None], strict=True) for x in pair))
    row = F.struct(*values)
    after = states.where(F.col("file_date") != dates[0]).select("file_date", *group, row.alias("after"))
    before = states.where(F.col("file_date") != dates[-1]).select(following[F.col("file_date")].alias("file_date"), *group, row.alias("before"))
    sides = after.unionByName(before, allowMissingColumns=True)
    both = sides.groupBy("file_date", *group).agg(
        F.first("before", ignorenulls=True).alias("before"), F.first("after", ignorenulls=True).alias("after")
    )
    named = {"total_points": "points", "wins": "wins", "rank": "rank"}
    return both.where(~F.col("before").eqNullSafe(F.col("after"))).select(
        "file_date", *group, *(F.col(f"{side}.{v}").alias(f"{named[v]}_{side}") for v in values for side in ("before", "after"))
    )


# --- writing the presentation layer ---------------------------------------

MART_SCHEMAS = {
    "race_results": (
        "race_id BIGINT, race_name STRING, race_date TIMESTAMP, circuit_location STRING, "
        "driver_name STRING, driver_number INT, driver_nationality STRING, team STRING, grid INT, "
        "fastest_lap INT, race_time STRING, points DOUBLE, position INT, created_date TIMESTAMP, "
        "result_file_date STRING, race_year INT"
    ),
    "driver_standings": (
        "driver_name STRING, driver_nationality STRING, total_points DOUBLE, wins BIGINT, "
        "rank INT, race_year INT"
    ),
    "constructor_standings": "team STRING, total_points DOUBLE, wins BIGINT, rank INT, race_year INT",
    "calculated_race_results": (
        "team_name STRING, driver_name STRING, position INT, points DOUBLE, "
        "calculated_points INT, race_year INT"
    ),
}
MART_COLUMNS = {
    "race_results": RACE_RESULTS_COLUMNS,
    "driver_standings": ("race_year", "driver_name", "driver_nationality", "total_points", "wins", "rank"),
    "constructor_standings": ("race_year", "team", "total_points", "wins", "rank"),
    "calculated_race_results": (
        "race_year", "team_name", "driver_name", "position", "points", "calculated_points",
    ),
}


def read_mart(spark: SparkSession, layers: Layers, table: str) -> DataFrame:
    """A presentation table read with its own schema, in published column order."""
    return (
        spark.read.schema(MART_SCHEMAS[table])
        .parquet(layers.presentation(table))
        .select(*MART_COLUMNS[table])
    )


def write_mart(layers: Layers, table: str, df: DataFrame) -> None:
    """Replace a presentation table (never merge into it), partitioned by season."""
    write_path(df, layers.presentation(table), ["race_year"])


def _processed(spark: SparkSession, layers: Layers) -> dict[str, DataFrame]:
    return {
        t: read_processed(spark, layers, t)
        for t in ("results", "races", "circuits", "drivers", "constructors")
    }


def build_race_results(spark: SparkSession, layers: Layers, file_date: str, now=None) -> DataFrame:
    p = _processed(spark, layers)
    df = race_results(
        p["results"], p["races"], p["circuits"], p["drivers"], p["constructors"], file_date, now
    )
    write_mart(layers, "race_results", df)
    return read_mart(spark, layers, "race_results")


def build_standings(spark: SparkSession, layers: Layers) -> tuple[DataFrame, DataFrame]:
    rr = read_mart(spark, layers, "race_results")
    write_mart(layers, "driver_standings", driver_standings(rr))
    write_mart(layers, "constructor_standings", constructor_standings(rr))
    return read_mart(spark, layers, "driver_standings"), read_mart(spark, layers, "constructor_standings")


def build_calculated(spark: SparkSession, layers: Layers) -> DataFrame:
    p = _processed(spark, layers)
    df = calculated_race_results(p["results"], p["races"], p["drivers"], p["constructors"])
    write_mart(layers, "calculated_race_results", df)
    return read_mart(spark, layers, "calculated_race_results")


def refresh_marts(spark: SparkSession, layers: Layers, file_date: str, now=None) -> DataFrame:
    """Rebuild the four presentation tables from the processed layer.

    Each table is replaced, never merged into, so a rerun gives the same tables.
    Returns ``table_name, rows``.
    """
    build_race_results(spark, layers, file_date, now)
    build_standings(spark, layers)
    build_calculated(spark, layers)
    counts = [(t, read_mart(spark, layers, t).count()) for t in MART_TABLES]
    return spark.createDataFrame(counts, "table_name STRING, rows BIGINT")


def _in_seasons(df: DataFrame, seasons: DataFrame, how: str = "left_semi") -> DataFrame:
    """The rows of the given seasons (``left_anti``: of all others); an unknown year matches an unknown year."""
    return df.alias("d").join(seasons.alias("s"), F.col("d.race_year").eqNullSafe(F.col("s.race_year")), how)


def refresh_touched_seasons(
    spark: SparkSession, layers: Layers, drop_results: DataFrame, file_date: str, now=None
) -> DataFrame:
    """Recompute race_results only for the seasons a drop touched.

    Touched seasons are the race years of the races named by the drop's result
    rows; races without a year form a season too.  Only those ``race_year``
    partitions are rewritten (dynamic partition overwrite); every other season
    keeps its files and its earlier rows.  An overwrite cannot empty a partition,
    so if a touched season is left without rows the whole mart is written anew.
    """
    from ..operators.sinks import overwrite_partitions, rewrite

    p = _processed(spark, layers)
    seasons = (
        drop_results.select("race_id")
        .join(p["races"].select("race_id", "race_year"), "race_id")
        .select("race_year")
        .distinct()
    )
    touched = p["results"].join(
        _in_seasons(p["races"].select("race_id", "race_year"), seasons),
        "race_id",
        "left_semi",
    )
    df = race_results(touched, p["races"], p["circuits"], p["drivers"], p["constructors"], file_date, now)
    stored = read_mart(spark, layers, "race_results")
    stale = _in_seasons(_in_seasons(stored, seasons), df.select("race_year").distinct(), "left_anti")
    if stale.isEmpty():
        overwrite_partitions(df, layers.presentation("race_results"), ["race_year"])
    else:
        whole = _in_seasons(stored, seasons, "left_anti").unionByName(df.select(*stored.columns))
        rewrite(spark, whole, layers.presentation("race_results"), ["race_year"])
    return read_mart(spark, layers, "race_results")


def orphan_results(
    results: DataFrame, races: DataFrame, circuits: DataFrame, drivers: DataFrame, constructors: DataFrame
) -> DataFrame:
    """Stored results the race_results mart leaves out, with the first missing parent.

    Four left joins against key sets (no row multiplication, since the key sets
    are distinct) and one ``CASE`` pick the reason in the fixed order race,
    circuit, driver, team.
    """
    race_keys = races.select("race_id", F.col("circuit_id").alias("__circuit"), F.lit(True).alias("__race"))
    race_keys = race_keys.dropDuplicates(["race_id"])
    cir = circuits.select(F.col("circuit_id").alias("__circuit"), F.lit(True).alias("__cir")).distinct()
    drv = drivers.select("driver_id", F.lit(True).alias("__drv")).distinct()
    team = constructors.select("constructor_id", F.lit(True).alias("__team")).distinct()
    j = (
        results.select("result_id", "race_id", "driver_id", "constructor_id")
        .join(race_keys, "race_id", "left")
        .join(cir, "__circuit", "left")
        .join(drv, "driver_id", "left")
        .join(team, "constructor_id", "left")
    )
    reason = (
        F.when(F.col("__race").isNull(), "unknown_race")
        .when(F.col("__cir").isNull(), "unknown_circuit")
        .when(F.col("__drv").isNull(), "unknown_driver")
        .when(F.col("__team").isNull(), "unknown_constructor")
    )
    return (
        j.withColumn("reason", reason)
        .where(F.col("reason").isNotNull())
        .select("result_id", "race_id", "driver_id", "constructor_id", "reason")
    )


def today_utc() -> str:
    return _dt.datetime.now(_dt.timezone.utc).date().isoformat()


# --- reference SQL (DuckDB, over the archived feeds as views) -------------------
# The processed layer after every drop, stated directly: a dimension is its last
# drop; a fact key keeps as many copies as the drop that first delivered it
# held, each equal to the row of the last drop that delivered it (when that is
# a later drop), and rows with a null key are all kept.  This assumes no drop
# holds two rows for a key already stored (such a load would fail).

PROCESSED_RESULTS_SQL = """
WITH keyed AS (SELECT * FROM results WHERE resultId IS NOT NULL AND raceId IS NOT NULL),
span AS (SELECT resultId, raceId, min(file_date) AS fd, max(file_date) AS ld FROM keyed GROUP BY ALL),
copies AS (SELECT k.resultId, k.raceId, count(*) AS n FROM keyed k JOIN span s USING (resultId, raceId)
           WHERE k.file_date = s.fd GROUP BY ALL)
SELECT k.* FROM keyed k JOIN span s USING (resultId, raceId) WHERE s.fd = s.ld AND k.file_date = s.fd
UNION ALL
SELECT k.* FROM keyed k JOIN span s USING (resultId, raceId) JOIN copies c USING (resultId, raceId),
       range(c.n) AS t(i)
WHERE s.fd < s.ld AND k.file_date = s.ld
UNION ALL
SELECT * FROM results WHERE resultId IS NULL OR raceId IS NULL
"""

_LAYER_SQL = f"""
WITH pres AS ({PROCESSED_RESULTS_SQL}),
res AS (SELECT raceId AS race_id, driverId AS driver_id, constructorId AS constructor_id, grid,
               fastestLap AS fastest_lap, time AS race_time, points, position FROM pres),
rac AS (SELECT raceId AS race_id, year AS race_year, name AS race_name, circuitId AS circuit_id
        FROM races WHERE file_date = (SELECT max(file_date) FROM races)),
cir AS (SELECT circuitId AS circuit_id, location AS circuit_location
        FROM circuits WHERE file_date = (SELECT max(file_date) FROM circuits)),
drv AS (SELECT driverId AS driver_id, name.forename || ' ' || name.surname AS driver_name,
               number AS driver_number, nationality AS driver_nationality
        FROM drivers WHERE file_date = (SELECT max(file_date) FROM drivers)),
team AS (SELECT constructorId AS constructor_id, name AS team
         FROM constructors WHERE file_date = (SELECT max(file_date) FROM constructors)),
rr AS (SELECT * FROM res JOIN rac USING (race_id) JOIN cir USING (circuit_id)
       JOIN drv USING (driver_id) JOIN team USING (constructor_id)),
calc AS (SELECT race_year, team AS team_name, driver_name, position, points,
                CAST(11 - position AS INTEGER) AS calculated_points
         FROM res JOIN rac USING (race_id) JOIN drv USING (driver_id) JOIN team USING (constructor_id)
         WHERE position <= 10)
"""

DRIVER_STANDINGS_SQL = _LAYER_SQL + """
, g AS (SELECT race_year, driver_name, driver_nationality, sum(points) AS total_points,
               count(CASE WHEN position = 1 THEN 1 END) AS wins
        FROM rr GROUP BY ALL)
SELECT race_year, driver_name, driver_nationality, total_points, wins,
       CAST(rank() OVER (PARTITION BY race_year ORDER BY total_points DESC NULLS LAST, wins DESC) AS INTEGER) AS rank
FROM g
"""

CONSTRUCTOR_STANDINGS_SQL = _LAYER_SQL + """
, g AS (SELECT race_year, team, sum(points) AS total_points,
               count(CASE WHEN position = 1 THEN 1 END) AS wins
        FROM rr GROUP BY ALL)
SELECT race_year, team, total_points, wins,
       CAST(rank() OVER (PARTITION BY race_year ORDER BY total_points DESC NULLS LAST, wins DESC) AS INTEGER) AS rank
FROM g
"""

CALCULATED_RACE_RESULTS_SQL = _LAYER_SQL + "SELECT * FROM calc"

DOMINANT_DRIVERS_SQL = _LAYER_SQL + """
SELECT driver_name, count(*) AS total_races, CAST(sum(calculated_points) AS BIGINT) AS total_points,
       sum(calculated_points) / count(*) AS avg_points
FROM calc WHERE race_year >= 2014 GROUP BY driver_name HAVING count(*) >= 50
ORDER BY avg_points DESC
"""

DOMINANT_TEAMS_SQL = _LAYER_SQL + """
SELECT team_name, count(*) AS total_races, CAST(sum(calculated_points) AS BIGINT) AS total_points,
       sum(calculated_points) / count(*) AS avg_points
FROM calc GROUP BY team_name HAVING count(*) >= 50
ORDER BY avg_points DESC
"""

ORPHAN_RESULTS_SQL = _LAYER_SQL + """
SELECT p.resultId AS result_id, p.raceId AS race_id, p.driverId AS driver_id,
       p.constructorId AS constructor_id,
       CASE WHEN r.race_id IS NULL THEN 'unknown_race'
            WHEN c.circuit_id IS NULL THEN 'unknown_circuit'
            WHEN d.driver_id IS NULL THEN 'unknown_driver'
            WHEN t.constructor_id IS NULL THEN 'unknown_constructor' END AS reason
FROM pres p
LEFT JOIN rac r ON r.race_id = p.raceId
LEFT JOIN cir c ON c.circuit_id = r.circuit_id
LEFT JOIN drv d ON d.driver_id = p.driverId
LEFT JOIN team t ON t.constructor_id = p.constructorId
WHERE r.race_id IS NULL OR c.circuit_id IS NULL OR d.driver_id IS NULL OR t.constructor_id IS NULL
"""

SEASON_SUMMARY_REFERENCE_SQL = _LAYER_SQL + """
SELECT race_year, count(DISTINCT race_id) AS races,
       (SELECT count(*) FROM res x JOIN rac y USING (race_id)
        WHERE y.race_year IS NOT DISTINCT FROM r.race_year AND x.position IS NOT NULL) AS finishers
FROM rac r GROUP BY race_year
"""

TEAM_POINTS_TYPED_SQL = _LAYER_SQL + """
, g AS (SELECT race_year, team, sum(points) AS total_points,
               count(CASE WHEN position = 1 THEN 1 END) AS wins
        FROM rr GROUP BY ALL)
SELECT race_year, team, CAST(trunc(total_points) AS INTEGER) AS total_points, CAST(wins AS INTEGER) AS wins,
       CAST(rank() OVER (PARTITION BY race_year ORDER BY total_points DESC NULLS LAST, wins DESC) AS INTEGER) AS rank
FROM g
"""

MART_SIZES_SQL = _LAYER_SQL + """
SELECT 'race_results' AS table_name, count(*) AS rows FROM rr
UNION ALL SELECT 'driver_standings', count(*) FROM (SELECT DISTINCT race_year, driver_name, driver_nationality FROM rr)
UNION ALL SELECT 'constructor_standings', count(*) FROM (SELECT DISTINCT race_year, team FROM rr)
UNION ALL SELECT 'calculated_race_results', count(*) FROM calc
"""
