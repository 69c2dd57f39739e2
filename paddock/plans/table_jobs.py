"""Jobs that exercise table changes, table history and catalog tables on the
feed archive's dimension feeds.

Each job takes ``(spark, archive_root)``.  Parameters that come from the data
(the name of a given team, the second drop's date) are looked up with one
single-row query each; everything else is a Spark plan.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ..functions.columns import date_or_null
from ..operators import history as H
from ..operators.changes import delete_where, merge, recode, update_where, upsert
from ..operators.sinks import (
    append_path,
    create_table_if_absent,
    create_table_strict,
    remove_stage,
    write_external_table,
    write_path,
)
from ..session import fresh_dir
from ..sources.archive import archive_dates, read_archive

DRIVER_STATE = ("driverId", "driverRef", "number", "code", "name", "dob", "nationality", "url")


def _drop(spark: SparkSession, root: str, table: str, file_date: str) -> DataFrame:
    return read_archive(spark, root, table).where(F.col("file_date") == F.lit(file_date))


def _last(spark: SparkSession, root: str, table: str) -> DataFrame:
    return _drop(spark, root, table, archive_dates(spark, root, [table])[-1])


def _name_of(df: DataFrame, id_col: str, id_value: int):
    row = df.where(F.col(id_col) == id_value).select("name").limit(1).collect()
    return row[0][0] if row else None


def _eq(col: str, value) -> F.Column:
    """``col = value`` with SQL semantics: unknown (null) when value is null."""
    return F.col(col) == F.lit(value) if value is not None else F.lit(None).cast("boolean")


# --- updates, deletes, filters -------------------------------------------------


def constructor_update_where_job(spark: SparkSession, root: str) -> DataFrame:
    df = _last(spark, root, "constructors")
    n = _name_of(df, "constructorId", 5)
    return update_where(
        df, {"constructorRef": F.lit("ref_updated"), "nationality": F.lit("BRAZIL")}, _eq("name", n)
    )


def constructor_update_case_job(spark: SparkSession, root: str) -> DataFrame:
    df = _last(spark, root, "constructors")
    n1, n2 = _name_of(df, "constructorId", 1), _name_of(df, "constructorId", 2)
    return recode(df, "constructorRef", [(_eq("name", n1), F.lit("F")), (_eq("name", n2), F.lit("T"))])


def constructor_update_expression_job(spark: SparkSession, root: str) -> DataFrame:
    df = _last(spark, root, "constructors")
    n1, n9 = _name_of(df, "constructorId", 1), _name_of(df, "constructorId", 9)
    differs = F.col("name") != F.lit(n1) if n1 is not None else F.lit(None).cast("boolean")
    new_id = F.when(differs, F.lit(1012)).otherwise(F.col("constructorId"))
    return update_where(df, {"constructorId": new_id}, _eq("name", n9))


def delete_where_predicate_job(spark: SparkSession, root: str) -> DataFrame:
    return delete_where(_last(spark, root, "circuits"), F.col("alt") < 0)


def filter_equality_job(spark: SparkSession, root: str) -> DataFrame:
    df = _last(spark, root, "constructors")
    return df.where(_eq("name", _name_of(df, "constructorId", 7)))


def filter_between_job(spark: SparkSession, root: str) -> DataFrame:
    return _last(spark, root, "races").where(F.col("year").between(2010, 2015))


def filter_ranges_text_job(spark: SparkSession, root: str) -> DataFrame:
    return _last(spark, root, "drivers").where(
        F.expr("driverId between 1 and 5 OR driverId between 16 and 20")
    )


def upsert_unique_keys_job(spark: SparkSession, root: str) -> DataFrame:
    """The first drop's drivers brought up to date with the last drop's."""
    dates = archive_dates(spark, root)
    older, newer = _drop(spark, root, "drivers", dates[0]), _drop(spark, root, "drivers", dates[-1])
    return upsert(older, newer, ["driverId"])


# --- typed driver tables: merges, appends and deletes --------------------------

TYPED_DRIVERS = "driverId BIGINT, dob DATE, forename STRING, surname STRING, createdDate DATE, updatedDate DATE"


def typed_driver_rows(drivers: DataFrame, upper: bool = False) -> DataFrame:
    f, s = F.col("name.forename"), F.col("name.surname")
    if upper:
        f, s = F.upper(f), F.upper(s)
    return drivers.select(
        "driverId", date_or_null("dob").alias("dob"), f.alias("forename"), s.alias("surname")
    )


def driver_merge_batches(source: DataFrame, target: DataFrame, start: _dt.date) -> DataFrame:
    """Merge three overlapping batches on consecutive days after ``start``.

    A match sets dob, names and updatedDate (createdDate is kept); a new key is
    inserted with createdDate and no updatedDate.
    """
    batches = [
        F.col("driverId") <= 10,
        F.col("driverId").between(6, 15),
        F.col("driverId").between(1, 5) | F.col("driverId").between(16, 20),
    ]
    for i, cond in enumerate(batches, start=1):
        day = F.lit(start + _dt.timedelta(days=i)).cast("date")
        batch = source.where(cond)
        target = merge(
            target,
            batch,
            ["driverId"],
            update={
                "dob": F.col("s.dob"),
                "forename": F.col("s.forename"),
                "surname": F.col("s.surname"),
                "updatedDate": day,
            },
            insert={
                "driverId": F.col("s.driverId"),
                "dob": F.col("s.dob"),
                "forename": F.col("s.forename"),
                "surname": F.col("s.surname"),
                "createdDate": day,
            },
        )
        # Each merge's result is written, so the next merge reads a table, not
        # a growing plan.
        path = fresh_dir(spark_of(target), "merge")
        write_path(target, path)
        target = spark_of(target).read.schema(TYPED_DRIVERS).parquet(path)
    return target


def spark_of(df: DataFrame) -> SparkSession:
    return df.sparkSession


def driver_merge_batches_job(spark: SparkSession, root: str) -> DataFrame:
    dates = archive_dates(spark, root)
    second = dates[1]
    source = typed_driver_rows(_drop(spark, root, "drivers", second), upper=True)
    target = spark.createDataFrame([], TYPED_DRIVERS)
    return driver_merge_batches(source, target, _dt.date.fromisoformat(second))


def insert_delete_sequence_job(spark: SparkSession, root: str) -> DataFrame:
    """Append drivers 1 and 2, delete driver 1, append drivers 3 to 19."""
    source = typed_driver_rows(_last(spark, root, "drivers")).select(
        "driverId", "dob", "forename", "surname",
        F.lit(None).cast("date").alias("createdDate"), F.lit(None).cast("date").alias("updatedDate"),
    )
    path = fresh_dir(spark, "typed_drivers")
    write_path(spark.createDataFrame([], TYPED_DRIVERS), path)
    append_path(source.where(F.col("driverId") == 1), path)
    append_path(source.where(F.col("driverId") == 2), path)
    current = spark.read.schema(TYPED_DRIVERS).parquet(path)
    after_delete = fresh_dir(spark, "typed_drivers")
    write_path(delete_where(current, F.col("driverId") == 1), after_delete)
    append_path(source.where(F.col("driverId").between(3, 19)), after_delete)
    return spark.read.schema(TYPED_DRIVERS).parquet(after_delete)


# --- catalog tables --------------------------------------------------------------


def work_database(spark: SparkSession) -> str:
    """A database whose managed tables live under the work folder."""
    name = f"paddock_work_{uuid.uuid4().hex[:10]}"
    spark.sql(f"CREATE DATABASE {name} LOCATION '{fresh_dir(spark, 'db')}'")
    return name


def create_table_strict_job(spark: SparkSession, root: str) -> DataFrame:
    """Create a managed table from the last drop's circuits; a second create
    under the same name fails and leaves the table as it was."""
    db = work_database(spark)
    name = f"{db}.circuits_snapshot"
    create_table_strict(_last(spark, root, "circuits"), name)
    try:
        create_table_strict(_drop(spark, root, "circuits", archive_dates(spark, root)[0]), name)
    except Exception as exc:  # the expected refusal: the table exists
        if "already exists" not in str(exc).lower() and "TABLE_OR_VIEW_ALREADY_EXISTS" not in str(exc):
            raise
    else:
        raise RuntimeError(f"creating {name} twice did not fail")
    return spark.table(name)


def create_table_if_absent_job(spark: SparkSession, root: str) -> DataFrame:
    db = work_database(spark)
    name = f"{db}.circuits_first"
    dates = archive_dates(spark, root)
    create_table_if_absent(_drop(spark, root, "circuits", dates[0]), name)
    create_table_if_absent(_drop(spark, root, "circuits", dates[-1]), name)
    return spark.table(name)


def write_path_overwrite_job(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """A folder holding the first drop's constructors is overwritten with the
    last drop's; no catalog entry is made.  Returns the folder read back."""
    dates = archive_dates(spark, root)
    path = path or fresh_dir(spark, "constructors_path")
    write_path(_drop(spark, root, "constructors", dates[0]), path)
    write_path(_drop(spark, root, "constructors", dates[-1]), path)
    return spark.read.parquet(path)


def write_external_table_job(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Write the last drop's constructors to a caller-given folder and register
    it (replacing an earlier table of that name); dropping the registration
    keeps the files, which are read back by path."""
    db = work_database(spark)
    name = f"{db}.constructors_external"
    path = path or fresh_dir(spark, "constructors_external")
    src = _last(spark, root, "constructors")
    write_external_table(src, name, path)
    spark.sql(f"DROP TABLE {name}")
    return spark.read.schema(src.schema).parquet(path)


# --- history of the drivers table ---------------------------------------------------

_HISTORY: dict[tuple, tuple[str, StructType]] = {}


def driver_versions(spark: SparkSession, root: str) -> list[tuple]:
    """Version 0 is the empty table, committed the day before the first drop;
    version v replaces it with the v-th drop's rows, committed on that date."""
    dates = archive_dates(spark, root, ["drivers"])
    first = _utc_midnight(dates[0])
    rows = [(0, first - _dt.timedelta(days=1), "CREATE TABLE")]
    rows += [(i, _utc_midnight(d), "REPLACE TABLE") for i, d in enumerate(dates, start=1)]
    return rows


def _utc_midnight(day: str) -> _dt.datetime:
    """Midnight UTC of a 'yyyy-MM-dd' day, as an aware datetime (so it names the
    same instant whatever the session or machine time zone is)."""
    return _dt.datetime.fromisoformat(day).replace(tzinfo=_dt.timezone.utc)


def record_drivers(spark: SparkSession, root: str, versions: list[tuple]) -> tuple[str, StructType]:
    """Record the drivers table drop by drop in a history of its own; returns its folder and schema.

    Each version's history is written before the next is recorded, so every step
    reads a stored table, and replaces the one before it.
    """
    drivers = read_archive(spark, root, "drivers").select(*DRIVER_STATE, "file_date")
    hist = H.empty_history(drivers.drop("file_date"))
    schema, path = hist.schema, None
    for version, committed, _op in versions[1:]:
        day = committed.astimezone(_dt.timezone.utc).date().isoformat()
        snapshot = drivers.where(F.col("file_date") == F.lit(day)).drop("file_date")
        hist = H.record_version(hist, snapshot, ["driverId"], version)
        replaced, path = path, fresh_dir(spark, "driver_history")
        write_path(hist, path)
        if replaced:
            remove_stage(spark, replaced)
        hist = spark.read.schema(schema).parquet(path)
    return path, schema


def driver_history(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """History and versions of the drivers table, recorded drop by drop.

    Memoised per application, archive and the drops it holds, so a later drop is
    seen.
    """
    versions = driver_versions(spark, root)
    key = (spark.sparkContext.applicationId, root, tuple(versions))
    if key not in _HISTORY:
        _HISTORY[key] = record_drivers(spark, root, versions)
    path, schema = _HISTORY[key]
    return spark.read.schema(schema).parquet(path), H.versions_frame(spark, versions)


def history_record_job(spark: SparkSession, root: str) -> DataFrame:
    return driver_history(spark, root)[0]


def history_summary_job(spark: SparkSession, root: str) -> DataFrame:
    hist, versions = driver_history(spark, root)
    return H.summarize(hist, versions)


def as_of_version_job(spark: SparkSession, root: str, version: int = 2) -> DataFrame:
    hist, versions = driver_history(spark, root)
    return H.as_of_version(hist, versions, version)


def as_of_timestamp_job(spark: SparkSession, root: str, ts: _dt.datetime | None = None) -> DataFrame:
    """The drivers table at noon of the day after the third drop (by default)."""
    hist, versions = driver_history(spark, root)
    if ts is None:
        third = archive_dates(spark, root)[2]
        ts = _utc_midnight(third) + _dt.timedelta(days=1, hours=12)
    return H.as_of_timestamp(hist, versions, ts)


def history_expire_job(
    spark: SparkSession, root: str, retention_hours: float = 168, now: _dt.datetime | None = None
) -> DataFrame:
    """Expire history older than a week before the day after the last drop;
    the kept history and the marked versions are written back."""
    hist, versions = driver_history(spark, root)
    if now is None:
        now = _utc_midnight(archive_dates(spark, root)[-1]) + _dt.timedelta(days=1)
    kept, marked = H.expire(hist, versions, now, retention_hours)
    out = fresh_dir(spark, "driver_history_expired")
    write_path(kept, f"{out}/history")
    write_path(marked, f"{out}/versions")
    return spark.read.schema(hist.schema).parquet(f"{out}/history")


# --- reference SQL (DuckDB, over the archived feeds as views) -------------------

_LAST = "(SELECT max(file_date) FROM {t})"
_DATES = "(SELECT DISTINCT file_date FROM drivers ORDER BY file_date)"


def _last_sql(table: str) -> str:
    return f"SELECT * FROM {table} WHERE file_date = {_LAST.format(t=table)}"


def _name_sql(table_cte: str, ident: int) -> str:
    return f"(SELECT name FROM {table_cte} WHERE constructorId = {ident} LIMIT 1)"


CONSTRUCTOR_UPDATE_WHERE_SQL = f"""
WITH c AS ({_last_sql('constructors')})
SELECT constructorId,
       CASE WHEN name = {_name_sql('c', 5)} THEN 'ref_updated' ELSE constructorRef END AS constructorRef,
       name,
       CASE WHEN name = {_name_sql('c', 5)} THEN 'BRAZIL' ELSE nationality END AS nationality,
       url, file_date
FROM c
"""

CONSTRUCTOR_UPDATE_CASE_SQL = f"""
WITH c AS ({_last_sql('constructors')})
SELECT constructorId,
       CASE WHEN name = {_name_sql('c', 1)} THEN 'F' WHEN name = {_name_sql('c', 2)} THEN 'T'
            ELSE constructorRef END AS constructorRef,
       name, nationality, url, file_date
FROM c
"""

CONSTRUCTOR_UPDATE_EXPRESSION_SQL = f"""
WITH c AS ({_last_sql('constructors')})
SELECT CASE WHEN name = {_name_sql('c', 9)}
            THEN CASE WHEN name <> {_name_sql('c', 1)} THEN 1012 ELSE constructorId END
            ELSE constructorId END AS constructorId,
       constructorRef, name, nationality, url, file_date
FROM c
"""

DELETE_NEGATIVE_ALTITUDE_SQL = f"SELECT * FROM ({_last_sql('circuits')}) WHERE NOT coalesce(alt < 0, false)"

CONSTRUCTOR_NAMED_LIKE_SEVEN_SQL = f"""
WITH c AS ({_last_sql('constructors')}) SELECT * FROM c WHERE name = {_name_sql('c', 7)}
"""

RACES_2010_TO_2015_SQL = f"SELECT * FROM ({_last_sql('races')}) WHERE year BETWEEN 2010 AND 2015"

DRIVERS_IN_TWO_RANGES_SQL = (
    f"SELECT * FROM ({_last_sql('drivers')}) "
    "WHERE driverId BETWEEN 1 AND 5 OR driverId BETWEEN 16 AND 20"
)

DRIVERS_BROUGHT_UP_TO_DATE_SQL = """
WITH older AS (SELECT * FROM drivers WHERE file_date = (SELECT min(file_date) FROM drivers)),
newer AS (SELECT * FROM drivers WHERE file_date = (SELECT max(file_date) FROM drivers))
SELECT * FROM newer
UNION ALL
SELECT * FROM older WHERE driverId NOT IN (SELECT driverId FROM newer)
"""

TYPED_DRIVERS_2_TO_19_SQL = """
SELECT driverId,
       CASE WHEN regexp_full_match(dob, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(dob, '%Y-%m-%d')::DATE END AS dob,
       name.forename AS forename, name.surname AS surname,
       CAST(NULL AS DATE) AS createdDate, CAST(NULL AS DATE) AS updatedDate
FROM drivers WHERE file_date = (SELECT max(file_date) FROM drivers) AND driverId BETWEEN 2 AND 19
"""

LAST_CIRCUITS_SQL = _last_sql("circuits")
LAST_CONSTRUCTORS_SQL = _last_sql("constructors")
FIRST_CIRCUITS_SQL = "SELECT * FROM circuits WHERE file_date = (SELECT min(file_date) FROM circuits)"

DRIVER_HISTORY_SQL = """
WITH d AS (SELECT driverId, driverRef, number, code, name, dob, nationality, url,
                  CAST(dense_rank() OVER (ORDER BY file_date) AS INTEGER) AS v FROM drivers),
x AS (SELECT *,
        CASE WHEN lag(v) OVER w = v - 1
              AND lag(driverRef) OVER w IS NOT DISTINCT FROM driverRef
              AND lag(number) OVER w IS NOT DISTINCT FROM number
              AND lag(code) OVER w IS NOT DISTINCT FROM code
              AND lag(name.forename) OVER w IS NOT DISTINCT FROM name.forename
              AND lag(name.surname) OVER w IS NOT DISTINCT FROM name.surname
              AND (lag(name) OVER w IS NULL) = (name IS NULL)
              AND lag(dob) OVER w IS NOT DISTINCT FROM dob
              AND lag(nationality) OVER w IS NOT DISTINCT FROM nationality
              AND lag(url) OVER w IS NOT DISTINCT FROM url
             THEN 0 ELSE 1 END AS brk
      FROM d WINDOW w AS (PARTITION BY driverId ORDER BY v)),
g AS (SELECT *, sum(brk) OVER (PARTITION BY driverId ORDER BY v) AS grp FROM x),
runs AS (SELECT driverId, grp, min(v) AS valid_from, max(v) AS last_v,
                arg_min(driverRef, v) AS driverRef, arg_min(number, v) AS number, arg_min(code, v) AS code,
                arg_min(name, v) AS name, arg_min(dob, v) AS dob, arg_min(nationality, v) AS nationality,
                arg_min(url, v) AS url
         FROM g GROUP BY driverId, grp)
SELECT driverId, driverRef, number, code, name, dob, nationality, url, valid_from,
       CAST(CASE WHEN last_v = (SELECT max(v) FROM d) THEN NULL ELSE last_v + 1 END AS INTEGER) AS valid_to
FROM runs
"""

DRIVER_HISTORY_LOG_SQL = f"""
WITH h AS ({DRIVER_HISTORY_SQL}),
v AS (SELECT 0 AS version, CAST(min(file_date) AS TIMESTAMP) - INTERVAL 1 DAY AS committed_at,
             'CREATE TABLE' AS operation FROM drivers
      UNION ALL
      SELECT CAST(dense_rank() OVER (ORDER BY file_date) AS INTEGER), CAST(file_date AS TIMESTAMP), 'REPLACE TABLE'
      FROM (SELECT DISTINCT file_date FROM drivers))
SELECT CAST(version AS INTEGER) AS version, committed_at, operation,
       (SELECT count(*) FROM h WHERE valid_from = v.version) AS rows_added,
       (SELECT count(*) FROM h WHERE valid_to = v.version) AS rows_removed
FROM v ORDER BY version DESC
"""

DRIVERS_AT_SECOND_DROP_SQL = """
SELECT driverId, driverRef, number, code, name, dob, nationality, url FROM drivers
WHERE file_date = (SELECT file_date FROM (SELECT DISTINCT file_date FROM drivers) ORDER BY file_date LIMIT 1 OFFSET 1)
"""

DRIVERS_AT_THIRD_DROP_SQL = """
SELECT driverId, driverRef, number, code, name, dob, nationality, url FROM drivers
WHERE file_date = (SELECT file_date FROM (SELECT DISTINCT file_date FROM drivers) ORDER BY file_date LIMIT 1 OFFSET 2)
"""

DRIVER_HISTORY_AFTER_WEEK_EXPIRY_SQL = f"""
WITH h AS ({DRIVER_HISTORY_SQL}),
v AS (SELECT CAST(dense_rank() OVER (ORDER BY file_date) AS INTEGER) AS version,
             CAST(file_date AS TIMESTAMP) AS committed_at
      FROM (SELECT DISTINCT file_date FROM drivers)),
cutoff AS (SELECT CAST(max(file_date) AS TIMESTAMP) + INTERVAL 1 DAY - INTERVAL 168 HOUR AS t FROM drivers)
SELECT h.* FROM h LEFT JOIN v ON v.version = h.valid_to
WHERE h.valid_to IS NULL OR v.committed_at > (SELECT t FROM cutoff)
"""
