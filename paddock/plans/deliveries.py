"""What the processed tables were loaded from: the load journal and every delivered row.

Each feed's rows of a drop are kept as one *delivery*.  A processed table is a
function of its deliveries and their order:

* a dimension holds the rows of the last one;
* a fact row takes its values from the last delivery with its key.  There are as
  many copies of it as the first delivery with the key held, since an upsert
  updates all copies and later deliveries hold one row each.  Rows without a
  full key are never matched and all stay;
* a delivery that holds two rows for a key which the table already has when it
  arrives has *failed* and does not count.

The first delivery of a fact is usually much the largest.  Its rows are not written
twice: they stay in the table alone, marked by their ``file_date``, until a load is
about to change them, and are kept apart from then on (see ``keep_apart``).

So a drop can be taken back, or put in between earlier ones, by working out anew
just the partitions that it touches.  A load that was stopped while it wrote its
table is finished in the same way, and never from the half-written table.  Only a
first load whose rows were not kept apart counts as if it had never begun.
"""

from __future__ import annotations

import datetime as _dt
import json
import time
import uuid
from collections.abc import Callable, Iterable
from dataclasses import asdict, dataclass, field, fields, replace
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from ..operators.sinks import overwrite_partitions, stored, write_path
from ..session import path_exists, read_small_files, rename, write_small_file
from ..sources.feeds import FEED_ORDER, feed
from .processed import Layers, read_processed_stored, stored_schema, without_erased

#: States of a load: its table is being written; finished; left out because of a conflict; being taken back; taken back.
WRITING, DONE, FAILED, LEAVING, WITHDRAWN = "writing", "done", "failed", "leaving", "withdrawn"
#: The table is being created from rows that are kept nowhere else yet.
CREATING = "creating"
RESTARTED = "restarted"


@dataclass(frozen=True)
class JournalEntry:
    """One step of a load.  ``after`` names the delivery behind which a late one was put ("" for the front)."""

    file_date: str
    feed: str
    status: str
    delivery: str | None = None
    after: str | None = None
    files: str | None = None
    reason: str | None = None
    rows_read: int | None = None
    rows_updated: int | None = None
    rows_inserted: int | None = None
    rows_stored: int | None = None
    recorded_at: str = field(default_factory=lambda: _dt.datetime.now(_dt.timezone.utc).isoformat())


JOURNAL_SCHEMA = ", ".join(
    f"{f.name} {'BIGINT' if f.name.startswith('rows_') else 'STRING'}" for f in fields(JournalEntry)
)


def record(spark: SparkSession, layers: Layers, entry: JournalEntry) -> JournalEntry:
    """Add an entry to the journal; each is one small file, named by the time it was written."""
    entry = replace(entry, recorded_at=_dt.datetime.now(_dt.timezone.utc).isoformat())
    name = f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}.json"
    write_small_file(spark, f"{layers.journal}/{name}", json.dumps(asdict(entry)))
    return entry


def journal_entries(spark: SparkSession, layers: Layers) -> list[JournalEntry]:
    """The load journal since the layers were last emptied, oldest entry first: a few entries per drop and feed."""
    entries = [JournalEntry(**json.loads(text)) for _, text in read_small_files(spark, layers.journal)]
    restarts = [i for i, e in enumerate(entries) if e.status == RESTARTED]
    return entries[restarts[-1] + 1 :] if restarts else entries


def read_journal(spark: SparkSession, layers: Layers) -> DataFrame:
    rows = [tuple(asdict(e).values()) for e in journal_entries(spark, layers)]
    return spark.createDataFrame(rows, JOURNAL_SCHEMA)


def history(entries: Iterable[JournalEntry], feed_name: str) -> list[JournalEntry]:
    """The latest entry of every delivery of a feed that was not taken back, in the order in which they count.

    A table whose creation was cut short has none: its rows have to be loaded again.
    """
    order: list[str] = []
    latest: dict[str, JournalEntry] = {}
    for e in entries:
        if e.feed != feed_name or not e.delivery:
            continue
        if e.delivery not in latest:
            order.insert(len(order) if e.after is None else order.index(e.after) + 1 if e.after else 0, e.delivery)
        latest[e.delivery] = e
    return [latest[d] for d in order if latest[d].status not in (WITHDRAWN, CREATING)]


# --- delivered rows -----------------------------------------------------------


def new_delivery(file_date: str) -> str:
    return f"{file_date}-{uuid.uuid4().hex[:12]}"


def date_of(delivery: str) -> str:
    return delivery.rpartition("-")[0]


def deliver(spark: SparkSession, layers: Layers, feed_name: str, shaped: DataFrame, file_date: str) -> str:
    """Keep a drop's rows, shaped like the table's, and return the delivery's name.

    The drop's files are parsed here once; every later step reads this copy.  Rows
    of erased drivers are left out.
    """
    name = new_delivery(file_date)
    columns = stored_schema(spark, feed_name).fieldNames()
    write_path(without_erased(spark, layers, shaped.select(*columns)), f"{layers.deliveries(feed_name)}/delivery={name}")
    return name


def kept_apart(spark: SparkSession, layers: Layers, feed_name: str, delivery: str) -> bool:
    """Whether a delivery has files of its own; otherwise its rows are those of its date in the table."""
    return path_exists(spark, f"{layers.deliveries(feed_name)}/delivery={delivery}")


def keep_apart(spark: SparkSession, layers: Layers, feed_name: str, past: Iterable[JournalEntry]) -> None:
    """Give deliveries that are only in the table files of their own, before the table's rows change.

    They are moved into place when complete, so a stop leaves a delivery whole in one of the two places.
    """
    for e in past:
        if not kept_apart(spark, layers, feed_name, e.delivery):
            base = layers.deliveries(feed_name)
            staged = f"{base}/_staged-{e.delivery}"
            write_path(delivered(spark, layers, feed_name, [e.delivery]).drop("delivery"), staged)
            rename(spark, staged, f"{base}/delivery={e.delivery}")


def delivered(spark: SparkSession, layers: Layers, feed_name: str, names: list[str]) -> DataFrame:
    """The rows of some deliveries, as the table stores them, with the name of their ``delivery``."""
    schema = StructType([*stored_schema(spark, feed_name).fields, StructField("delivery", StringType())])
    if not names:
        return spark.createDataFrame([], schema)
    base = layers.deliveries(feed_name)
    apart = [n for n in names if kept_apart(spark, layers, feed_name, n)]
    found = [spark.read.schema(schema).option("basePath", base).parquet(*(f"{base}/delivery={n}" for n in apart))] if apart else []
    for n in names:
        if n not in apart:
            rows = read_processed_stored(spark, layers, feed_name).where(F.col("file_date") == date_of(n))
            found.append(rows.withColumn("delivery", F.lit(n)))
    return reduce(DataFrame.unionByName, found)


def has_key(feed_name: str) -> Column:
    return reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in feed(feed_name).keys])


def matching(rows: DataFrame, few: DataFrame, keys: list[str]) -> DataFrame:
    """``rows`` joined to the stored rows ``few``, which are read twice, on their keys.

    Most rows of a large table differ from all of them in the first key column
    already.  They are let go by it alone, before whole keys are compared.
    """
    if len(keys) > 1:
        rows = rows.join(few.select(keys[0]).distinct(), keys[0], "left_semi")
    return rows.join(few, keys)


def failing(spark: SparkSession, layers: Layers, feed_name: str, names: list[str]) -> set[str]:
    """Which of the deliveries fail when they arrive in this order.

    A delivery can only fail for keys that it repeats, and these are few.  Spark
    finds which earlier deliveries hold such a key; the driver gets one row per
    two deliveries that share one.  The first delivery, often much the largest,
    meets an empty table and cannot fail.
    """
    if feed(feed_name).kind == "dimension" or len(names) < 2:
        return set()
    keys = list(feed(feed_name).keys)
    rows = delivered(spark, layers, feed_name, names).where(has_key(feed_name)).select("delivery", *keys)
    repeated = rows.where(F.col("delivery") != names[0]).groupBy("delivery", *keys).agg(F.count("*").alias("n")).where("n > 1")
    # Stored, so that the planner knows how few they are and does not shuffle all rows once more.
    repeated = stored(repeated.select(F.col("delivery").alias("later"), *keys), "repeated-keys")
    shared = matching(rows.withColumnRenamed("delivery", "earlier"), repeated, keys).where("earlier != later")
    earlier: dict[str, set[str]] = {}
    for r in shared.select("earlier", "later").distinct().collect():
        earlier.setdefault(r.later, set()).add(r.earlier)
    loaded: set[str] = set()
    for name in names:
        if loaded.isdisjoint(earlier.get(name, ())):
            loaded.add(name)
    return set(names) - loaded


def table_rows(spark: SparkSession, layers: Layers, feed_name: str, names: list[str], touched: DataFrame | None = None) -> DataFrame:
    """The rows of a table after these deliveries, none of which fails, in this order; only ``touched`` partitions if given.

    Most keys come in one delivery only, and their rows are taken as they are.  The
    copies of the others are counted on the map side and joined back as one row per
    key, so that a much repeated key does not meet in one task.
    """
    f, columns = feed(feed_name), stored_schema(spark, feed_name).fieldNames()
    if f.kind == "dimension":
        return delivered(spark, layers, feed_name, names[-1:]).select(*columns)
    rows = delivered(spark, layers, feed_name, names)
    if touched is not None:
        rows = rows.join(touched, f.partition_column, "left_semi")
    rows = rows.withColumn("__turn", F.array_position(F.array(*map(F.lit, names)).cast("array<string>"), F.col("delivery")))
    keys = list(f.keys)
    # A key that comes in several deliveries comes in one behind the first, so the first is only searched for those.
    turns = rows.where(has_key(feed_name)).select(*keys, "__turn")
    later = turns.where("__turn > 1").groupBy(*keys).agg(F.min("__turn").alias("__from"), F.max("__turn").alias("__to"))
    later = stored(later, "later-keys")
    again = matching(turns.where("__turn = 1"), later, keys).select(*keys)
    several = stored(later.where("__from < __to").select(*keys).unionByName(again).distinct(), "redelivered-keys")
    # A row without a full key matches none of them, so it stays as well.
    alone = rows.join(several, keys, "left_anti")
    keyed = rows.join(several, keys, "left_semi")
    per_turn = keyed.groupBy(*keys, "__turn").agg(F.count("*").alias("__n"))
    per_key = per_turn.groupBy(*keys).agg(
        F.min(F.struct("__turn", "__n")).alias("__first"), F.max("__turn").alias("__last")
    )
    latest = (
        keyed.join(per_key, keys)
        .where(F.col("__turn") == F.col("__last"))
        .withColumn("__copy", F.explode(F.sequence(F.lit(1).cast("bigint"), F.col("__first.__n").cast("bigint"))))
    )
    return latest.select(*columns).unionByName(alone.select(*columns))


def rebuild(spark: SparkSession, layers: Layers, feed_name: str, names: list[str], changed: Iterable[str]) -> None:
    """Bring a table to its state after the deliveries ``names``; only partitions that hold rows of ``changed`` differ from it.

    Reads delivered rows alone, so it can be repeated after a stop at any point.
    """
    f, path = feed(feed_name), layers.processed(feed_name)
    if f.kind == "dimension":
        write_path(table_rows(spark, layers, feed_name, names), path, [f.partition_column] if f.partition_column else None)
        return
    part = f.partition_column
    touched = delivered(spark, layers, feed_name, sorted(changed)).select(part).distinct()
    overwrite_partitions(table_rows(spark, layers, feed_name, names, touched), path, [part])
    # An overwrite cannot empty a partition.  Those that now have no row at all, such as the races that
    # only a withdrawn drop knew, are overwritten one by one.
    left = delivered(spark, layers, feed_name, names).select(part).distinct()
    nothing = spark.createDataFrame([], StructType([x for x in stored_schema(spark, feed_name).fields if x.name != part]))
    for r in touched.join(left, part, "left_anti").collect():
        write_path(nothing, f"{path}/{part}={r[0]}")


# --- changing the order -------------------------------------------------------


def _reorder(
    spark: SparkSession, layers: Layers, feed_name: str, past: list[JournalEntry], wanted: list[JournalEntry]
) -> None:
    """Make a table what it is after the deliveries ``wanted`` in this order, given that it was loaded from ``past``."""
    failed = failing(spark, layers, feed_name, [e.delivery for e in wanted])
    names = [e.delivery for e in wanted if e.delivery not in failed]
    sure = {e.delivery for e in past if e.status == DONE}
    changed = sure.symmetric_difference(names) | {e.delivery for e in past if e.status == LEAVING}
    if changed:
        keep_apart(spark, layers, feed_name, past)
        rebuild(spark, layers, feed_name, names, changed)
    stored = read_processed_stored(spark, layers, feed_name).count()
    for e in past:
        if e.status == LEAVING:
            record(spark, layers, replace(e, status=WITHDRAWN, rows_stored=stored))
    for e in wanted:
        status = FAILED if e.delivery in failed else DONE
        if status != e.status:
            reason = "two of its rows match one stored row" if status == FAILED else None
            record(spark, layers, replace(e, status=status, reason=reason, rows_stored=stored))


def finish_interrupted(spark: SparkSession, layers: Layers, feed_name: str, entries: list[JournalEntry]) -> bool:
    """Bring a table up to date whose last load or withdrawal was cut short while it wrote; True if there was one."""
    past = history(entries, feed_name)
    if not any(e.status in (WRITING, LEAVING) for e in past):
        return False
    _reorder(spark, layers, feed_name, past, [e for e in past if e.status != LEAVING])
    return True


def _for_each_feed(step: Callable[[str], None], feeds: Iterable[str]) -> None:
    from .ingest import run_side_by_side

    run_side_by_side(step, list(feeds))


def withdraw_drop(spark: SparkSession, layers: Layers, file_date: str, feeds: Iterable[str] = FEED_ORDER) -> None:
    """Take back a drop: every table becomes what it would be had the drop never arrived.

    Rows that the drop had overwritten get their earlier values back, unless a
    later drop overwrote them too.  A later drop that failed because of this one
    now counts.  Withdrawing a drop that is not loaded changes nothing, and it may
    be loaded again afterwards, as a newly arrived one.  The presentation tables
    have to be refreshed afterwards.
    """
    entries = journal_entries(spark, layers)

    def withdraw(feed_name: str) -> None:
        past = history(entries, feed_name)
        if all(e.file_date != file_date and e.status not in (WRITING, LEAVING) for e in past):
            return
        past = [
            record(spark, layers, replace(e, status=LEAVING)) if e.file_date == file_date and e.status != LEAVING else e for e in past
        ]
        _reorder(spark, layers, feed_name, past, [e for e in past if e.status != LEAVING])

    _for_each_feed(withdraw, feeds)


def backfill_drop(
    spark: SparkSession, layers: Layers, source: Callable[[str], DataFrame], file_date: str, data_source: str = "feed", feeds: Iterable[str] = FEED_ORDER
) -> None:
    """Load a forgotten drop after later ones, with the result of a load in date order.

    Its rows replace values of older drops, never those of newer ones.  A drop that
    is already loaded is left alone.  The presentation tables have to be refreshed
    afterwards.
    """
    from .processed import shape

    entries = journal_entries(spark, layers)

    def backfill(feed_name: str) -> None:
        finish_interrupted(spark, layers, feed_name, entries)
        past = history(journal_entries(spark, layers), feed_name)
        if any(e.file_date == file_date for e in past):
            return
        name = deliver(spark, layers, feed_name, shape(feed_name, source(feed_name), data_source, file_date), file_date)
        older = [e.delivery for e in past if e.file_date < file_date]
        rows = delivered(spark, layers, feed_name, [name]).count()
        late = record(spark, layers, JournalEntry(file_date, feed_name, WRITING, name, after=older[-1] if older else "", rows_read=rows))
        place = len(older)
        _reorder(spark, layers, feed_name, past, [*past[:place], late, *past[place:]])

    _for_each_feed(backfill, feeds)
