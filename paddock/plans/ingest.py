"""Loading dated drops into the processed layer.

A drop's eight feeds are shaped into the processed tables (see ``processed``)
and written:

* dimensions (circuits, races, constructors, drivers) replace their table in
  full; races is partitioned by ``race_year``;
* facts (results, pit_stops, lap_times, qualifying) create their partitioned
  table on the first load and are upserted on their keys afterwards.  Facts are
  partitioned by a block of their merge key (see ``sources.feeds``), so an upsert
  reads only the partitions its drop touches and rewrites only those in which it
  changes a stored row, leaving every other partition's files as they were.

The drop's rows are kept as a delivery (see ``deliveries``), and an upsert then
writes the changed partitions once, straight over the old ones.  The first load of
a fact writes its rows to the table only.  A job stopped at any point can be
started again: finished loads are skipped, a table that was being created is loaded
again, and one that was being changed is worked out anew from its deliveries.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ..operators.changes import MergeConflictError, check_no_conflicts, upsert
from ..operators.sinks import append_path, is_table_folder, overwrite_partitions, register_location, schema_ddl, stored, write_path
from ..sources.feeds import FEED_ORDER, feed, raw_schema
from ..sources.raw import Layout, drop_path, raw_feed_dates, read_by_header, read_drop
from .deliveries import (
    CREATING,
    DONE,
    FAILED,
    RESTARTED,
    WRITING,
    JournalEntry,
    date_of,
    deliver,
    delivered,
    finish_interrupted,
    has_key,
    history,
    journal_entries,
    keep_apart,
    matching,
    new_delivery,
    read_journal,
    record,
)
from .processed import (
    Layers,
    processed_columns,
    read_processed,
    read_processed_stored,
    shape,
    stored_schema,
    without_erased,
)

__all__ = ["Layers", "journal_entries", "processed_columns", "read_journal", "read_processed", "read_processed_stored", "shape", "stored_schema"]

DrainSource = Callable[[str], DataFrame]


# --- one feed -------------------------------------------------------------


def plan_upsert(spark: SparkSession, layers: Layers, feed_name: str, drop: DataFrame, file_date: str) -> tuple[DataFrame, DataFrame]:
    """The stored rows of the partitions that a drop touches, and the drop's rows.

    The touched partitions are found in the drop and prune the table's scan while
    it runs.  They are sent to all tasks: one number for each partition, of which
    the planner holds a list in any case.
    """
    part = feed(feed_name).partition_column
    drop = drop.where(F.col("file_date") == file_date)
    touched = F.broadcast(drop.select(part).distinct())
    return read_processed_stored(spark, layers, feed_name).join(touched, part, "left_semi"), drop


def changed_partitions(target: DataFrame, drop: DataFrame, feed_name: str) -> list[int]:
    """The partitions in which a drop changes a stored row; ``MergeConflictError`` if two of its rows match one.

    Both are found in one pass over the stored keys.
    """
    f = feed(feed_name)
    part, keys = f.partition_column, list(f.keys)
    drop_keys = stored(drop.where(has_key(feed_name)).groupBy(*keys).agg(F.count("*").alias("__n")), "drop-keys")
    # One row for each partition reaches the driver.
    matched = matching(target.select(part, *keys), drop_keys, keys).groupBy(part).agg(F.max("__n").alias("n")).collect()
    if any(r.n > 1 for r in matched):
        check_no_conflicts(target, drop, keys)
    return [r[0] for r in matched]


def write_upsert(target: DataFrame, drop: DataFrame, feed_name: str, path: str, changed: list[int]) -> tuple[int, int]:
    """Upsert a drop into the partitions it touches; returns the numbers of updated and inserted rows.

    Only the partitions ``changed``, in which the drop changes a stored row, are
    written anew.  To the others it adds files with its own rows, so a drop of new
    laps costs what it holds and not what the table holds.
    """
    f = feed(feed_name)
    part, keys = f.partition_column, list(f.keys)
    in_changed = F.col(part).isin(changed)
    added = drop.where(~in_changed)
    updated, inserted = 0, added.count()
    if inserted:
        append_path(added, path, [part])
    if changed:
        counts = Observation()
        new = upsert(target.where(in_changed), drop.where(in_changed), keys, check=False, outcome="__outcome").observe(
            counts,
            F.count_if(F.col("__outcome") == "updated").alias("updated"),
            F.count_if(F.col("__outcome") == "inserted").alias("inserted"),
        )
        # A join that shuffles leaves rows of every partition in every task, so they are brought together again.
        overwrite_partitions(new.drop("__outcome"), path, [part])
        updated, inserted = counts.get["updated"], inserted + counts.get["inserted"]
    return updated, inserted


def _create(
    spark: SparkSession, layers: Layers, feed_name: str, shaped: DataFrame, file_date: str, step: Callable[[str], None]
) -> JournalEntry:
    """Write the first rows of a fact straight to its table.  Stopped before its last entry, it counts as never begun."""
    entry = record(spark, layers, JournalEntry(file_date, feed_name, CREATING, new_delivery(file_date)))
    step(f"commit {file_date} {feed_name}")
    rows = without_erased(spark, layers, shaped.select(*stored_schema(spark, feed_name).fieldNames()))
    write_path(rows, layers.processed(feed_name), [feed(feed_name).partition_column])
    step(f"record {file_date} {feed_name}")
    n = read_processed_stored(spark, layers, feed_name).count()
    return record(spark, layers, replace(entry, status=DONE, rows_read=n, rows_updated=0, rows_inserted=n, rows_stored=n))


def _load(
    spark: SparkSession,
    layers: Layers,
    feed_name: str,
    rows: DataFrame,
    file_date: str,
    data_source: str,
    now,
    past: list[JournalEntry],
    files: str | None = None,
    step: Callable[[str], None] = lambda name: None,
    repeatable: bool = True,
) -> JournalEntry:
    """Load one feed of one drop as the latest delivery and return its last journal entry.

    ``repeatable`` says that the caller loads the drop again if it is stopped.
    """
    f, path = feed(feed_name), layers.processed(feed_name)
    step(f"prepare {file_date} {feed_name}")
    shaped = shape(feed_name, rows, data_source, file_date, now)
    if f.kind == "fact" and repeatable and not past:
        return _create(spark, layers, feed_name, shaped, file_date, step)
    # Rows that are in the table only are told by their date, so another drop of that date needs them kept apart.
    keep_apart(spark, layers, feed_name, [e for e in past if date_of(e.delivery) == file_date])
    name = deliver(spark, layers, feed_name, shaped, file_date)
    drop = delivered(spark, layers, feed_name, [name]).drop("delivery")
    entry = JournalEntry(file_date, feed_name, WRITING, name, files=files, rows_read=drop.count())
    stored = next((e.rows_stored for e in reversed(past) if e.rows_stored is not None), 0)
    creates = f.kind == "dimension" or all(e.status == FAILED for e in past)
    if not creates:
        target, drop = plan_upsert(spark, layers, feed_name, drop, file_date)
        try:
            changed = changed_partitions(target, drop, feed_name)
        except MergeConflictError as exc:
            # The table stays as it was.  Recorded, so a rerun does not try it again.
            return record(
                spark, layers, replace(entry, status=FAILED, reason=str(exc)[:500], rows_updated=0, rows_inserted=0, rows_stored=stored)
            )
        if changed:
            keep_apart(spark, layers, feed_name, past)
    record(spark, layers, entry)
    step(f"commit {file_date} {feed_name}")
    if creates:
        write_path(drop, path, [f.partition_column] if f.partition_column else None)
        updated, inserted, stored = 0, entry.rows_read, 0
    else:
        updated, inserted = write_upsert(target, drop, feed_name, path, changed)
    step(f"record {file_date} {feed_name}")
    return record(
        spark, layers, replace(entry, status=DONE, rows_updated=updated, rows_inserted=inserted, rows_stored=stored + inserted)
    )


def _past(spark: SparkSession, layers: Layers, feed_name: str, entries: list[JournalEntry] | None) -> list[JournalEntry]:
    """The deliveries of a feed, after finishing one that was cut short."""
    entries = journal_entries(spark, layers) if entries is None else entries
    if finish_interrupted(spark, layers, feed_name, entries):
        entries = journal_entries(spark, layers)
    return history(entries, feed_name)


def load_feed(
    spark: SparkSession,
    layers: Layers,
    feed_name: str,
    raw: DataFrame,
    file_date: str,
    data_source: str = "feed",
    now=None,
    skip_conflicts: bool = False,
    entries: list[JournalEntry] | None = None,
) -> JournalEntry:
    """Load one feed of one drop (overwrite a dimension, upsert a fact).

    Returns the journal entry of the load: its status, and the rows read, updated,
    inserted and stored.  A drop whose upsert would match one stored row twice is
    not loaded; with ``skip_conflicts`` the entry says so, otherwise
    ``MergeConflictError`` is raised.  A drop that is loaded again counts as newly
    arrived.  If the first load of a fact is stopped, load it again.
    """
    entry = _load(spark, layers, feed_name, raw, file_date, data_source, now, _past(spark, layers, feed_name, entries))
    if entry.status == FAILED and not skip_conflicts:
        raise MergeConflictError(feed(feed_name).keys, [entry.reason or ""])
    return entry


# --- one drop -------------------------------------------------------------


def raw_drop_source(spark: SparkSession, raw_root: str, file_date: str) -> DrainSource:
    return lambda feed_name: read_drop(spark, raw_root, file_date, feed_name)


def archive_drop_source(spark: SparkSession, archive_root: str, file_date: str) -> DrainSource:
    from ..sources.archive import archive_drop

    return lambda feed_name: archive_drop(spark, archive_root, feed_name, file_date)


def load_by_header(
    spark: SparkSession, layers: Layers, feed_name: str, raw_root: str, file_date: str, data_source: str = "feed"
) -> Layout:
    """Load a CSV feed of one drop whose supplier changes its columns, and say which ones it lacks or adds.

    A file without the feed's identifier raises ``LayoutError`` and leaves the table as it was.
    """
    rows, layout = read_by_header(spark, feed_name, drop_path(raw_root, file_date, feed_name))
    load_feed(spark, layers, feed_name, rows, file_date, data_source)
    return layout


REPORT_COLUMNS = ("feed", "file_date", "status", "rows_read", "rows_updated", "rows_inserted", "rows_stored", "reason")


def load_drop(
    spark: SparkSession,
    layers: Layers,
    source: DrainSource,
    file_date: str,
    data_source: str = "feed",
    feeds: Iterable[str] = FEED_ORDER,
    now=None,
    database: str | None = None,
) -> DataFrame:
    """Load every feed of one drop; returns one report row per feed.  With
    ``database``, the tables can then be read by name there.

    A feed whose upsert would be ambiguous (two drop rows for one stored key)
    is left unchanged and the other feeds still load; its report row has the
    status ``failed`` and the reason, and shows the table as it stayed.
    """
    feeds = list(feeds)
    entries = journal_entries(spark, layers)
    reports: dict[str, JournalEntry] = {}

    def one(f: str) -> None:
        reports[f] = load_feed(spark, layers, f, source(f), file_date, data_source, now, skip_conflicts=True, entries=entries)

    # The feeds are separate tables, so they load side by side.
    run_side_by_side(one, feeds, parallel=True)
    if database:
        register_processed(spark, layers, database, feeds)
    return _report(spark, [reports[f] for f in feeds])


def _report(spark: SparkSession, entries: Iterable[JournalEntry]) -> DataFrame:
    schema = ", ".join(f"{c} {'BIGINT' if c.startswith('rows_') else 'STRING'}" for c in REPORT_COLUMNS)
    return spark.createDataFrame([tuple(getattr(e, c) for c in REPORT_COLUMNS) for e in entries], schema)


def load_report(spark: SparkSession, layers: Layers) -> DataFrame:
    """How each load that counts ended: ``loaded`` or ``failed`` and why, with the rows read, updated, inserted and stored."""
    entries = journal_entries(spark, layers)
    ended = [replace(e, status="loaded" if e.status == DONE else e.status) for f in FEED_ORDER for e in history(entries, f)]
    return _report(spark, ended)


# --- many drops, resumable --------------------------------------------------


def load_once(
    spark: SparkSession,
    layers: Layers,
    feed_name: str,
    file_date: str,
    rows: Callable[[], DataFrame],
    data_source: str = "feed",
    entries: list[JournalEntry] | None = None,
    files: str | None = None,
    step: Callable[[str], None] = lambda name: None,
) -> JournalEntry:
    """Load one feed of one drop unless the journal says that it is loaded or has failed.

    A load that was cut short while it wrote is finished from its delivery.
    """
    past = _past(spark, layers, feed_name, entries)
    known = [e for e in past if e.file_date == file_date]
    return known[-1] if known else _load(
        spark, layers, feed_name, rows(), file_date, data_source, None, past, files, step, repeatable=False
    )


def load_all_drops(
    spark: SparkSession,
    layers: Layers,
    dates: Iterable[str] | Mapping[str, Iterable[str]],
    source_for: Callable[[str], DrainSource],
    data_source: str = "feed",
    checkpoint: Callable[[str], None] | None = None,
    feeds: Iterable[str] = FEED_ORDER,
    parallel: bool = True,
) -> DataFrame:
    """Load every pending (drop, feed) in date order, resuming after a stop.

    ``dates`` are the drops, or for each feed the drops that hold it.  ``feeds``
    limits the load to some feeds; a later call with more feeds loads only what is
    still missing.  Each feed's drops load in date order; with ``parallel`` the
    feeds (separate tables) load side by side, which keeps the cluster busy while
    each small drop's jobs run.

    On a restart, finished loads are skipped and a load that was writing its table
    is finished from its delivered rows.  A load whose upsert would match one
    stored row with two drop rows is recorded as ``failed`` and skipped, leaving
    its table unchanged.  ``checkpoint`` is called with a step name between steps
    (used to stop the job at a chosen point).

    Returns one row per feed: ``feed, rows_stored, last_file_date``.
    """
    step = checkpoint or (lambda name: None)
    entries = journal_entries(spark, layers)
    wanted = [x for x in FEED_ORDER if x in set(feeds)]
    of_feed = {f: sorted(dates[f] if isinstance(dates, Mapping) else dates) for f in wanted}
    sources = {d: source_for(d) for d in sorted({d for found in of_feed.values() for d in found})}

    def load_feed_history(f: str) -> None:
        # One feed's drops strictly in date order; feeds are independent tables, so different feeds load side by side.
        known = _past(spark, layers, f, entries)
        for d in of_feed[f]:
            if all(e.file_date != d for e in known):
                known = [*known, _load(spark, layers, f, sources[d](f), d, data_source, None, known, step=step)]

    run_side_by_side(load_feed_history, wanted, parallel)
    return load_summary(spark, layers)


def run_side_by_side(fn: Callable[[str], None], items: list[str], parallel: bool = True) -> None:
    """Run ``fn`` for every item, concurrently when ``parallel`` (Spark accepts
    jobs from several threads and runs them together), and re-raise the first
    error once all have finished."""
    if not parallel or len(items) <= 1:
        for item in items:
            fn(item)
        return
    errors = []
    with ThreadPoolExecutor(max_workers=len(items)) as pool:
        for fut in [pool.submit(fn, item) for item in items]:
            try:
                fut.result()
            except BaseException as exc:  # collected, re-raised below
                errors.append(exc)
    if errors:
        raise errors[0]


def load_summary(spark: SparkSession, layers: Layers) -> DataFrame:
    """Per feed: rows in its processed table and the latest drop loaded."""
    entries = journal_entries(spark, layers)
    rows = []
    for f in FEED_ORDER:
        done = [e for e in history(entries, f) if e.status == DONE]
        if done:
            rows.append((f, read_processed_stored(spark, layers, f).count(), max(e.file_date for e in done)))
    return spark.createDataFrame(rows, "feed STRING, rows_stored BIGINT, last_file_date STRING")


def load_raw_drops(
    spark: SparkSession, layers: Layers, raw_root: str, data_source: str = "feed", checkpoint=None
) -> DataFrame:
    """Load every dated drop under a raw root, resuming after a stop."""
    return load_all_drops(
        spark,
        layers,
        raw_feed_dates(spark, raw_root),
        lambda d: raw_drop_source(spark, raw_root, d),
        data_source,
        checkpoint,
    )


def load_archive(
    spark: SparkSession,
    layers: Layers,
    archive_root: str,
    data_source: str = "feed",
    checkpoint=None,
    feeds: Iterable[str] = FEED_ORDER,
) -> DataFrame:
    """Load every drop held in a feed archive, in date order, resuming after a stop."""
    from ..sources.archive import feed_dates

    return load_all_drops(
        spark,
        layers,
        feed_dates(spark, archive_root, list(feeds)),
        lambda d: archive_drop_source(spark, archive_root, d),
        data_source,
        checkpoint,
        feeds,
    )


def load_valid_rows(
    spark: SparkSession, layers: Layers, archive_root: str, data_source: str = "feed", checkpoint=None
) -> dict[str, DataFrame]:
    """Load every archived drop like ``load_archive``, but only the rows that
    break no validation rule (see ``audit.with_failures``).

    Returns every feed's delivered rows with the rules they break: those that are
    not ``passed`` are the quarantine.
    """
    from ..sources.archive import feed_dates
    from .audit import validate_archive

    checked = validate_archive(spark, archive_root)

    def valid_drop(file_date: str) -> DrainSource:
        return lambda feed_name: checked[feed_name].where(F.col("passed") & (F.col("file_date") == file_date)).select(
            *raw_schema(feed_name).fieldNames()
        )

    load_all_drops(spark, layers, feed_dates(spark, archive_root), valid_drop, data_source, checkpoint)
    return checked


# --- catalog names and rebuilding the layers ----------------------------------


def register_processed(spark: SparkSession, layers: Layers, database: str, feeds: Iterable[str] = FEED_ORDER) -> None:
    """Make the processed tables readable as ``database.feed``, with the rows and
    partitions they hold now.  They are external tables: dropping a name never
    deletes data.  Call it again after each load."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    for name in feeds:
        if is_table_folder(spark, layers.processed(name)):
            column = feed(name).partition_column
            parts = [column] if column else []
            ddl = schema_ddl(stored_schema(spark, name), last=parts)
            register_location(spark, f"{database}.{name}", layers.processed(name), ddl, parts)


def register_marts(spark: SparkSession, layers: Layers, database: str) -> None:
    """Make the presentation tables readable as ``database.table``, as ``register_processed`` does for the others."""
    from .marts import MART_SCHEMAS, MART_TABLES

    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    for name in MART_TABLES:
        if is_table_folder(spark, layers.presentation(name)):
            register_location(spark, f"{database}.{name}", layers.presentation(name), MART_SCHEMAS[name], ["race_year"])


def rebuild_layers(
    spark: SparkSession,
    layers: Layers,
    raw_root: str,
    processed_db: str = "processed",
    presentation_db: str = "presentation",
    data_source: str = "feed",
) -> DataFrame:
    """Empty both layers, reload every drop in date order and rebuild the marts.

    Both databases are dropped with all their tables and made again at the layers'
    locations.  The tables' folders are overwritten in place by the first load, and
    the journal starts anew, so nothing from before the rebuild is left in any
    table.  Returns one row per table: ``layer, table_name, rows``.
    """
    from .marts import MART_TABLES, read_mart, refresh_marts

    for db, folder in ((processed_db, layers.processed("_database")), (presentation_db, layers.presentation("_database"))):
        spark.sql(f"DROP DATABASE IF EXISTS {db} CASCADE")
        spark.sql(f"CREATE DATABASE {db} LOCATION '{folder}'")
    record(spark, layers, JournalEntry("", "", RESTARTED))
    summary = load_raw_drops(spark, layers, raw_root, data_source)
    refresh_marts(spark, layers, summary.agg(F.max("last_file_date")).first()[0])
    register_processed(spark, layers, processed_db)
    register_marts(spark, layers, presentation_db)
    counts = [("processed", t, read_processed_stored(spark, layers, t).count()) for t in FEED_ORDER]
    counts += [("presentation", t, read_mart(spark, layers, t).count()) for t in MART_TABLES]
    return spark.createDataFrame(counts, "layer STRING, table_name STRING, rows BIGINT")
