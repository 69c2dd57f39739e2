"""The eight motor-racing feeds, described as data.

Each feed arrives in every dated drop under ``<raw_root>/<file_date>/``.  A
``Feed`` says how its files are laid out and parsed (format, declared schema,
multi-line JSON, header) and how the processed table is shaped and written
(column renames, dropped columns, merge keys, partitioning).  Readers, loaders
and the raw SQL layer all derive their behaviour from these descriptions, so a
feed's rules live in exactly one place.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql.types import StructType


@dataclass(frozen=True)
class Feed:
    name: str
    fmt: str                      # "csv" or "json"
    layout: str                   # path under raw/<file_date>/; may be a glob or a folder
    schema: str                   # declared raw schema as a DDL string (column order matters for CSV)
    header: bool = False          # CSV only
    multiline: bool = False       # JSON only: one document (an array) per file
    kind: str = "dimension"       # "dimension": replaced in full; "fact": upserted by key
    renames: dict = field(default_factory=dict)   # raw column -> processed column
    dropped: tuple = ()           # raw columns left out of the processed table
    keys: tuple = ()              # processed merge key (facts)
    partition_column: str | None = None
    partition_expr: str | None = None   # SQL expression over processed columns


# Rows of a race fall in one block of this many consecutive race ids; fact
# tables keyed by race are partitioned by block.
RACE_BLOCK = 100
# Qualifying is upserted on qualify_id alone, so it is partitioned by blocks of
# its own key: an upsert then touches only the partitions of its source keys and
# a row that moves to another race is replaced in place, never left behind.
QUALIFY_BLOCK = 1000
# Blocks are numbered anew after this many, so a table never has more partitions
# however many races it holds; each write costs some time for every partition.
BLOCKS = 100
# The block of rows without a key.
NO_BLOCK = -1


def _block(key: str, size: int) -> str:
    return f"CAST(coalesce(pmod(floor({key} / {size}), {BLOCKS}), {NO_BLOCK}) AS BIGINT)"


FEEDS: dict[str, Feed] = {
    "circuits": Feed(
        name="circuits",
        fmt="csv",
        layout="circuits.csv",
        header=True,
        schema=(
            "circuitId BIGINT, circuitRef STRING, name STRING, location STRING, country STRING, "
            "lat DOUBLE, lng DOUBLE, alt INT, url STRING"
        ),
        renames={
            "circuitId": "circuit_id",
            "circuitRef": "circuit_ref",
            "lat": "latitude",
            "lng": "longitude",
            "alt": "altitude",
        },
        dropped=("url",),
    ),
    "races": Feed(
        name="races",
        fmt="csv",
        layout="races.csv",
        header=True,
        schema=(
            "raceId BIGINT, year INT, round INT, circuitId BIGINT, name STRING, date DATE, "
            "time STRING, url STRING"
        ),
        renames={"raceId": "race_id", "year": "race_year", "circuitId": "circuit_id"},
        dropped=("url", "date", "time"),
        partition_column="race_year",
        partition_expr="race_year",
    ),
    "constructors": Feed(
        name="constructors",
        fmt="json",
        layout="constructors.json",
        schema="constructorId BIGINT, constructorRef STRING, name STRING, nationality STRING, url STRING",
        renames={"constructorId": "constructor_id", "constructorRef": "constructor_ref"},
        dropped=("url",),
    ),
    "drivers": Feed(
        name="drivers",
        fmt="json",
        layout="drivers.json",
        # url is present in the files but not declared, so the reader skips it
        schema=(
            "driverId BIGINT, driverRef STRING, number INT, code STRING, "
            "name STRUCT<forename: STRING, surname: STRING>, dob STRING, nationality STRING"
        ),
        renames={"driverId": "driver_id", "driverRef": "driver_ref"},
    ),
    "results": Feed(
        name="results",
        fmt="json",
        layout="results.json",
        schema=(
            "resultId BIGINT, raceId BIGINT, driverId BIGINT, constructorId BIGINT, number INT, "
            "grid INT, position INT, positionText STRING, positionOrder INT, points DOUBLE, laps INT, "
            "time STRING, milliseconds BIGINT, fastestLap INT, rank INT, fastestLapTime STRING, "
            "fastestLapSpeed FLOAT, statusId INT"
        ),
        kind="fact",
        renames={
            "resultId": "result_id",
            "raceId": "race_id",
            "driverId": "driver_id",
            "constructorId": "constructor_id",
            "positionText": "position_text",
            "positionOrder": "position_order",
            "fastestLap": "fastest_lap",
            "fastestLapTime": "fastest_lap_time",
            "fastestLapSpeed": "fastest_lap_speed",
        },
        dropped=("statusId",),
        keys=("result_id", "race_id"),
        partition_column="race_block",
        partition_expr=_block("race_id", RACE_BLOCK),
    ),
    "pit_stops": Feed(
        name="pit_stops",
        fmt="json",
        layout="pit_stops.json",
        multiline=True,
        schema=(
            "raceId BIGINT, driverId BIGINT, stop INT, lap INT, time STRING, duration STRING, "
            "milliseconds BIGINT"
        ),
        kind="fact",
        renames={"raceId": "race_id", "driverId": "driver_id"},
        keys=("race_id", "driver_id", "stop"),
        partition_column="race_block",
        partition_expr=_block("race_id", RACE_BLOCK),
    ),
    "lap_times": Feed(
        name="lap_times",
        fmt="csv",
        layout="lap_times/lap_times_split*.csv",
        schema=(
            "raceId BIGINT, driverId BIGINT, lap INT, position INT, time STRING, milliseconds BIGINT"
        ),
        kind="fact",
        renames={"raceId": "race_id", "driverId": "driver_id"},
        keys=("race_id", "driver_id", "lap"),
        partition_column="race_block",
        partition_expr=_block("race_id", RACE_BLOCK),
    ),
    "qualifying": Feed(
        name="qualifying",
        fmt="json",
        layout="qualifying",
        multiline=True,
        schema=(
            "qualifyId BIGINT, raceId BIGINT, driverId BIGINT, constructorId BIGINT, number INT, "
            "position INT, q1 STRING, q2 STRING, q3 STRING"
        ),
        kind="fact",
        renames={
            "qualifyId": "qualify_id",
            "raceId": "race_id",
            "driverId": "driver_id",
            "constructorId": "constructor_id",
        },
        keys=("qualify_id",),
        partition_column="qualify_block",
        partition_expr=_block("qualify_id", QUALIFY_BLOCK),
    ),
}

# The order in which one drop's feeds are loaded: dimensions first.
FEED_ORDER = (
    "circuits",
    "races",
    "constructors",
    "drivers",
    "results",
    "pit_stops",
    "lap_times",
    "qualifying",
)

LINEAGE_COLUMNS = ("data_source", "file_date", "ingested_date")

# Processed column order per feed (lineage columns follow).
PROCESSED_COLUMNS: dict[str, tuple[str, ...]] = {
    "circuits": (
        "circuit_id", "circuit_ref", "name", "location", "country", "latitude", "longitude", "altitude",
    ),
    "races": ("race_id", "race_year", "round", "circuit_id", "name", "race_timestamp"),
    "constructors": ("constructor_id", "constructor_ref", "name", "nationality"),
    "drivers": ("driver_id", "driver_ref", "number", "code", "name", "dob", "nationality"),
    "results": (
        "result_id", "race_id", "driver_id", "constructor_id", "number", "grid", "position",
        "position_text", "position_order", "points", "laps", "time", "milliseconds", "fastest_lap",
        "rank", "fastest_lap_time", "fastest_lap_speed",
    ),
    "pit_stops": ("race_id", "driver_id", "stop", "lap", "time", "duration", "milliseconds"),
    "lap_times": ("race_id", "driver_id", "lap", "position", "time", "milliseconds"),
    "qualifying": (
        "qualify_id", "race_id", "driver_id", "constructor_id", "number", "position", "q1", "q2", "q3",
    ),
}


def feed(name: str) -> Feed:
    try:
        return FEEDS[name]
    except KeyError:
        raise ValueError(f"unknown feed {name!r}; expected one of {sorted(FEEDS)}") from None


def raw_schema(name: str) -> StructType:
    """Declared raw schema of a feed (needs an active Spark session to parse)."""
    return StructType.fromDDL(feed(name).schema)
