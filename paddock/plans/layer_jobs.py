"""Jobs over the processed and presentation layers, built from a feed archive.

Each job takes ``(spark, archive_root)``: it loads every drop of the archive in
date order into a processed layer under the session's work folder (once per
session and archive; later jobs reuse it), then builds and writes its mart and
returns the stored table.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.sinks import overwrite_partitions, register_location, schema_ddl
from ..session import fresh_dir
from ..sources.archive import archive_dates, archive_drop, feed_dates
from . import marts
from ..sources.feeds import FEED_ORDER
from .deliveries import backfill_drop, withdraw_drop
from .erasure import erase_driver
from .ingest import (
    Layers,
    archive_drop_source,
    load_all_drops,
    load_archive,
    load_drop,
    load_report,
    load_valid_rows,
    processed_columns,
    read_processed,
    register_marts,
    shape,
    stored_schema,
)

_LAYERS: dict[tuple[str, str], Layers] = {}
DATA_SOURCE = "feed"


# The feeds the marts read; laps, pit stops and qualifying are not needed.
MART_FEEDS = ("circuits", "races", "constructors", "drivers", "results")


def processed_layer(spark: SparkSession, archive_root: str, feeds=FEED_ORDER) -> Layers:
    """The processed layer after loading every drop of the archive, for the
    given feeds (one layer per Spark application and archive; feeds already
    loaded into it are not loaded again)."""
    key = (spark.sparkContext.applicationId, archive_root)
    if key not in _LAYERS:
        _LAYERS[key] = Layers(fresh_dir(spark, "layers"))
    layers = _LAYERS[key]
    load_archive(spark, layers, archive_root, DATA_SOURCE, feeds=feeds)
    return layers


def latest_date(spark: SparkSession, archive_root: str) -> str:
    return archive_dates(spark, archive_root)[-1]


def race_results_job(spark: SparkSession, archive_root: str) -> DataFrame:
    layers = processed_layer(spark, archive_root, MART_FEEDS)
    return marts.build_race_results(spark, layers, latest_date(spark, archive_root))


def _standings(spark: SparkSession, archive_root: str) -> tuple[DataFrame, DataFrame]:
    layers = processed_layer(spark, archive_root, MART_FEEDS)
    marts.build_race_results(spark, layers, latest_date(spark, archive_root))
    return marts.build_standings(spark, layers)


def driver_standings_job(spark: SparkSession, archive_root: str) -> DataFrame:
    return _standings(spark, archive_root)[0]


def constructor_standings_job(spark: SparkSession, archive_root: str) -> DataFrame:
    return _standings(spark, archive_root)[1]


def calculated_race_results_job(spark: SparkSession, archive_root: str) -> DataFrame:
    return marts.build_calculated(spark, processed_layer(spark, archive_root, MART_FEEDS))


def dominant_drivers_job(spark: SparkSession, archive_root: str) -> DataFrame:
    return marts.dominant_drivers(calculated_race_results_job(spark, archive_root))


def dominant_teams_job(spark: SparkSession, archive_root: str) -> DataFrame:
    return marts.dominant_teams(calculated_race_results_job(spark, archive_root))


def refresh_marts_job(spark: SparkSession, archive_root: str) -> DataFrame:
    layers = processed_layer(spark, archive_root, MART_FEEDS)
    return marts.refresh_marts(spark, layers, latest_date(spark, archive_root))


def orphan_results_job(spark: SparkSession, archive_root: str) -> DataFrame:
    layers = processed_layer(spark, archive_root, MART_FEEDS)
    p = {t: read_processed(spark, layers, t) for t in ("results", "races", "circuits", "drivers", "constructors")}
    return marts.orphan_results(p["results"], p["races"], p["circuits"], p["drivers"], p["constructors"])


def _each_drop(spark: SparkSession, archive_root: str, layers: Layers, feeds=FEED_ORDER, **named):
    """Load the archive's drops one by one; gives the date after each."""
    held = feed_dates(spark, archive_root, list(feeds))
    for d in sorted({d for dates in held.values() for d in dates}):
        source = archive_drop_source(spark, archive_root, d)
        load_drop(spark, layers, source, d, DATA_SOURCE, [f for f in feeds if d in held[f]], **named)
        yield d


def load_outcomes_job(spark: SparkSession, archive_root: str) -> DataFrame:
    """How the load of every feed of every drop ended, and the rows it read, updated, inserted and left stored."""
    return load_report(spark, processed_layer(spark, archive_root)).drop("reason")


def load_valid_rows_job(spark: SparkSession, archive_root: str) -> DataFrame:
    """Load only valid rows, and account for every delivered row: read, rejected, and stored after the load."""
    layers = Layers(fresh_dir(spark, "layers"))
    checked = load_valid_rows(spark, layers, archive_root, DATA_SOURCE)
    counts = [
        df.groupBy("file_date").agg(F.count("*").alias("rows_read"), F.count_if(~F.col("passed")).alias("rows_rejected")).withColumn("feed", F.lit(f))
        for f, df in checked.items()
    ]
    stored = load_report(spark, layers).select("feed", "file_date", "rows_stored")
    return reduce(DataFrame.unionByName, counts).join(stored, ["feed", "file_date"]).select(
        "feed", "file_date", "rows_read", "rows_rejected", "rows_stored"
    )


def catalog_after_each_drop_job(spark: SparkSession, archive_root: str) -> DataFrame:
    """What SQL by name sees of both layers after each drop."""
    layers, tag = Layers(fresh_dir(spark, "layers")), uuid.uuid4().hex[:8]
    databases = {"processed": (f"processed_{tag}", FEED_ORDER), "presentation": (f"presentation_{tag}", marts.MART_TABLES)}
    seen = []
    for d in _each_drop(spark, archive_root, layers, database=databases["processed"][0]):
        marts.refresh_marts(spark, layers, d)
        register_marts(spark, layers, databases["presentation"][0])
        seen += [
            (d, layer, t, spark.sql(f"SELECT count(*) FROM {database}.{t}").first()[0]) for layer, (database, tables) in databases.items() for t in tables
        ]
    return spark.createDataFrame(seen, "file_date STRING, layer STRING, table_name STRING, rows BIGINT")


def withdraw_drop_job(spark: SparkSession, archive_root: str, file_date: str | None = None) -> DataFrame:
    """The results after a drop (unless given, the last but one) was taken back from all tables."""
    layers = Layers(fresh_dir(spark, "layers"))
    load_archive(spark, layers, archive_root, DATA_SOURCE)
    dates = archive_dates(spark, archive_root)
    marts.refresh_marts(spark, layers, dates[-1])
    file_date = file_date or dates[-2]
    withdraw_drop(spark, layers, file_date)
    marts.refresh_marts(spark, layers, max(d for d in dates if d != file_date))
    return read_processed(spark, layers, "results")


def backfill_drop_job(spark: SparkSession, archive_root: str, file_date: str | None = None) -> DataFrame:
    """The results after a drop (unless given, the last but one) arrived later than the drops that follow it."""
    layers = Layers(fresh_dir(spark, "layers"))
    held = feed_dates(spark, archive_root)
    dates = sorted({d for found in held.values() for d in found})
    file_date = file_date or dates[-2]
    in_time = {f: [d for d in found if d != file_date] for f, found in held.items()}
    load_all_drops(spark, layers, in_time, lambda d: archive_drop_source(spark, archive_root, d), DATA_SOURCE)
    marts.refresh_marts(spark, layers, dates[-1])
    late = [f for f, found in held.items() if file_date in found]
    backfill_drop(spark, layers, archive_drop_source(spark, archive_root, file_date), file_date, DATA_SOURCE, late)
    marts.refresh_marts(spark, layers, dates[-1])
    return read_processed(spark, layers, "results")


def erase_driver_job(spark: SparkSession, archive_root: str, driver_id: int = 1) -> DataFrame:
    """Erase a driver after all drops were loaded and the drivers' history recorded; rows erased and left per table."""
    from .table_jobs import driver_versions, record_drivers

    layers = Layers(fresh_dir(spark, "layers"))
    load_archive(spark, layers, archive_root, DATA_SOURCE)
    last = latest_date(spark, archive_root)
    marts.refresh_marts(spark, layers, last)
    recorded = record_drivers(spark, archive_root, driver_versions(spark, archive_root))
    return erase_driver(spark, layers, driver_id, last, {"drivers": recorded})


def standings_revisions_job(spark: SparkSession, archive_root: str) -> DataFrame:
    """Every change that a drop made to the published driver standings."""
    layers, states = Layers(fresh_dir(spark, "layers")), fresh_dir(spark, "standings")
    dates = []
    for d in _each_drop(spark, archive_root, layers, MART_FEEDS):
        p = {t: read_processed(spark, layers, t) for t in MART_FEEDS}
        results = marts.race_results(p["results"], p["races"], p["circuits"], p["drivers"], p["constructors"], d)
        marts.driver_standings(results).write.parquet(f"{states}/file_date={d}")
        dates.append(d)
    stored = spark.read.schema(f"{marts.MART_SCHEMAS['driver_standings']}, file_date STRING").parquet(states)
    return marts.standings_revisions(stored, dates)


SEASON_SUMMARY_SQL = """
SELECT r.race_year,
       CAST(count(DISTINCT r.race_id) AS BIGINT) AS races,
       CAST(coalesce(sum(f.finishers), 0) AS BIGINT) AS finishers
FROM races r
LEFT JOIN (
    SELECT race_id, count(*) AS finishers
    FROM results
    WHERE position IS NOT NULL
    GROUP BY race_id
) f ON f.race_id = r.race_id
GROUP BY r.race_year
"""


def sql_over_views_job(spark: SparkSession, archive_root: str) -> DataFrame:
    """Races and classified finishers per season, in SQL over session views.

    Finishers are counted per race before the join, so the join never
    multiplies rows and the big side is reduced map-side first.
    """
    layers = processed_layer(spark, archive_root, ("races", "results"))
    read_processed(spark, layers, "races").createOrReplaceTempView("races")
    read_processed(spark, layers, "results").createOrReplaceTempView("results")
    return spark.sql(SEASON_SUMMARY_SQL)


def refresh_touched_seasons_job(spark: SparkSession, archive_root: str) -> DataFrame:
    """Build race_results after all but the last drop, load the last drop, then
    rewrite only the seasons it touched.  Only the feeds that race_results reads
    are loaded."""
    dates = archive_dates(spark, archive_root)
    layers = Layers(fresh_dir(spark, "layers"))
    for d in dates[:-1]:
        load_drop(spark, layers, archive_drop_source(spark, archive_root, d), d, DATA_SOURCE, MART_FEEDS)
    marts.build_race_results(spark, layers, dates[-2])
    last = dates[-1]
    load_drop(spark, layers, archive_drop_source(spark, archive_root, last), last, DATA_SOURCE, MART_FEEDS)
    drop_results = archive_drop(spark, archive_root, "results", last).select(F.col("raceId").alias("race_id"))
    return marts.refresh_touched_seasons(spark, layers, drop_results, last)


def partition_overwrite_dynamic_job(spark: SparkSession, archive_root: str, season: int = 2026) -> DataFrame:
    """Races after the first drop, then the last drop's rows of one season
    written with dynamic partition overwrite: only that season is replaced."""
    dates = archive_dates(spark, archive_root)
    layers = Layers(fresh_dir(spark, "layers"))
    first, last = dates[0], dates[-1]
    load_drop(spark, layers, archive_drop_source(spark, archive_root, first), first, DATA_SOURCE, feeds=["races"])
    new = shape("races", archive_drop(spark, archive_root, "races", last), DATA_SOURCE, last)
    new = new.where(F.col("race_year") == season)
    schema = stored_schema(spark, "races")
    overwrite_partitions(new.select(*schema.fieldNames()), layers.processed("races"), ["race_year"])
    return read_processed(spark, layers, "races")


def read_table_by_path_job(spark: SparkSession, archive_root: str) -> DataFrame:
    """The processed races folder read by path with the table's own schema."""
    layers = processed_layer(spark, archive_root, ("races",))
    return read_processed(spark, layers, "races")


def register_table_location_job(spark: SparkSession, archive_root: str, name: str | None = None) -> DataFrame:
    """Attach the processed races folder under a catalog name, recover its
    partitions and read it by name; no data file is written."""
    layers = processed_layer(spark, archive_root, ("races",))
    name = name or f"races_attached_{abs(hash(layers.root)) % 10**8}"
    ddl = schema_ddl(stored_schema(spark, "races"), last=["race_year"])
    df = register_location(spark, name, layers.processed("races"), ddl, ["race_year"])
    return df.select(*processed_columns("races"))


STANDINGS_TARGET = "race_year INT, team STRING, total_points INT, wins INT, rank INT"


def insert_into_typed_job(spark: SparkSession, archive_root: str, path: str | None = None) -> DataFrame:
    """Declare a typed standings table (optionally at a folder), then append the
    constructor standings by position, cast to the declared types."""
    from ..operators.sinks import declare_table, insert_by_position
    from .table_jobs import work_database

    standings = constructor_standings_job(spark, archive_root)
    name = f"{work_database(spark)}.team_points"
    declare_table(spark, name, STANDINGS_TARGET, path=path)
    insert_by_position(standings.select("race_year", "team", "total_points", "wins", "rank"), name)
    return spark.table(name)
