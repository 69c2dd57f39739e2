"""Exact de-duplication of a growing folder of documents, as a stream with lasting state.

The stream keeps one entry per distinct content, on disk and without expiry:
its digest, how many rows had it, the identifier of the row to keep and where
that row's text lies (file and row number).  A row whose digest is known is a
hit, and hits count as copies only after their full texts have been compared:
with each other, and with the kept text, which is fetched from where it lies.
Starting the job again on the same state folder continues with the files that
have arrived since, and compares only their texts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from paddock.llm.work import stored
from paddock.session import ANY_FILE_AGE, file_system, path_exists

STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.maxMemoryUsageMB": "256",
    # Otherwise every partition's store reserves megabytes of disk for its logs, however few keys it holds.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}


#: Files whose texts have been compared, and the last batch of the stream at that time.
CHECKED = "file STRING, batch INT"


@contextmanager
def _settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    before = {k: spark.conf.get(k, None) for k in values}
    for k, v in values.items():
        spark.conf.set(k, v)
    try:
        yield
    finally:
        for k, v in before.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def without_space(text: Column) -> Column:
    """The text without the characters space, tab, line feed, vertical tab, form feed and carriage return."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", "")


def sha256_hex(text: Column) -> Column:
    return F.sha2(text, 256)


def _stream_path(spark: SparkSession, path: str) -> str:
    """The path as a file stream takes it: folders as they are, a single file as a pattern that only it matches."""
    fs, p = file_system(spark, path)
    return f"{path[:-1]}[{path[-1]}]" if fs.getFileStatus(p).isFile() else path


def update_state(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    state: str,
    doc_id: str = "doc_id",
    text: str = "text",
    digest: Callable[[Column], Column] = sha256_hex,
    files_per_batch: int | None = None,
) -> None:
    """Take in the Parquet files of ``folder`` that ``state`` has not seen, then stop.

    Under ``state``, ``checkpoint`` holds the stream's progress and keyed state,
    and ``changes`` the new value of every entry that a batch touched.  A batch
    that is repeated after a failure replaces its own earlier output.
    """
    reader = spark.readStream.schema(schema).option("maxFileAge", ANY_FILE_AGE)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    row = F.struct(
        F.length(F.coalesce(text, F.lit(""))).alias("n_chars"),
        (-F.col(doc_id)).alias("order"),
        F.col(doc_id).alias("doc_id"),
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.row_index").alias("row"),
    )
    entries = (
        reader.parquet(_stream_path(spark, folder))
        .select(digest(without_space(F.col(text))).alias("digest"), row.alias("row"))
        .groupBy("digest")
        .agg(F.count("*").alias("rows"), F.max("row").alias("kept"))
    )

    def save(batch: DataFrame, number: int) -> None:
        batch.write.mode("overwrite").parquet(f"{state}/changes/batch={number}")

    with _settings(spark, STATE_SETTINGS):
        query = (
            entries.writeStream.outputMode("update")
            .option("checkpointLocation", f"{state}/checkpoint")
            .foreachBatch(save)
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()


def read_state(spark: SparkSession, state: str, batch: int | None = None) -> DataFrame:
    """The entries now, or after ``batch``: ``digest``, ``rows`` and ``kept`` (``n_chars``, ``doc_id``, ``file``, ``row``)."""
    changes = spark.read.parquet(f"{state}/changes")
    if batch is not None:
        changes = changes.where(F.col("batch") <= batch)
    return changes.groupBy("digest").agg(F.max_by(F.struct("rows", "kept"), "batch").alias("now")).select("digest", "now.*")


def _contents(rows: DataFrame, text: str, digest: Callable[[Column], Column]) -> DataFrame:
    content = without_space(F.col(text))
    return rows.select(digest(content).alias("digest"), content.alias("content"))


def _kept_texts(documents: DataFrame, entries: DataFrame, text: str, digest: Callable[[Column], Column]) -> DataFrame:
    """The texts that ``entries`` point to, read from the files that hold them alone."""
    places = stored(entries.select("kept.file", "kept.row"), "kept-places")
    files = [r.file for r in places.select("file").distinct().collect()]
    rows = documents.where(F.col("_metadata.file_path").isin(files)).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row"), text
    )
    return _contents(rows.join(places, ["file", "row"]), text, digest)


def check_hits(
    spark: SparkSession, documents: DataFrame, state: str, text: str = "text", digest: Callable[[Column], Column] = sha256_hex
) -> DataFrame:
    """All digests that stand for more than one content, after comparing the texts of files not checked before.

    The texts are compared as the keys of an aggregation, so copies are folded
    together before the shuffle and no large group of copies meets in one task.
    An earlier group is known to be equal, so its kept text speaks for all of it.
    Under ``state``, ``false-hits`` holds the digests found and ``checked`` the
    files done with the last batch that had been taken in by then.
    """
    checked, mistaken = f"{state}/checked", f"{state}/false-hits"
    files = {r[0] for r in documents.select("_metadata.file_path").distinct().collect()}
    done = spark.read.schema(CHECKED).parquet(checked) if path_exists(spark, checked) else None
    fresh = files - {r.file for r in done.select("file").collect()} if done is not None else files
    if fresh:
        rows = documents.where(F.col("_metadata.file_path").isin(list(fresh))) if done is not None else documents
        contents = _contents(rows, text, digest)
        if done is not None:
            earlier = read_state(spark, state, done.agg(F.max("batch")).first()[0])
            hit = earlier.join(contents.select("digest").distinct(), "digest", "left_semi")
            contents = contents.union(_kept_texts(documents, hit, text, digest))
        found = contents.distinct().groupBy("digest").count().where("count > 1").select("digest")
        found.write.mode("append").parquet(mistaken)
        last = spark.read.parquet(f"{state}/changes").agg(F.max("batch")).first()[0]
        spark.createDataFrame([(f, last) for f in sorted(fresh)], CHECKED).coalesce(1).write.mode("append").parquet(checked)
    if not path_exists(spark, mistaken):
        return spark.createDataFrame([], "digest STRING")
    return spark.read.schema("digest STRING").parquet(mistaken).distinct()


def duplicates(
    spark: SparkSession,
    folder: str,
    state: str,
    doc_id: str = "doc_id",
    text: str = "text",
    digest: Callable[[Column], Column] = sha256_hex,
    files_per_batch: int | None = None,
) -> DataFrame:
    """One row per document: ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``digest``.

    Texts are equal if they are identical without white space; a null text is an
    empty one.  Of equal texts the row with the most characters stays, then the
    one with the smallest id.  Repeated rows are copies of each other, and
    ``kept`` is true for each row that has the kept row's id.  An empty folder
    gives an empty table; columns other than the two named are not read.  Files
    must stay in the folder, since later hits are compared with texts in them.
    """
    documents, taken_in = spark.read.parquet(folder).select(doc_id, text), None
    # If files arrive meanwhile, take them in too, so that the state and the rows returned cover the same files.
    while taken_in != (listed := set(documents.inputFiles())):
        update_state(spark, folder, documents.schema, state, doc_id, text, digest, files_per_batch)
        documents, taken_in = spark.read.schema(documents.schema).parquet(folder), listed
    mistaken = None
    if path_exists(spark, f"{state}/changes"):
        mistaken = check_hits(spark, documents, state, text, digest)
        entries = read_state(spark, state).select("digest", F.col("kept.doc_id").alias("keep_id"), "rows")
    else:
        entries = spark.createDataFrame([], StructType([StructField("digest", StringType()), StructField(
            "keep_id", documents.schema[doc_id].dataType), StructField("rows", LongType())]))
    content = without_space(F.col(text))
    rows = documents.select(F.col(doc_id).alias("doc_id"), digest(content).alias("digest"))
    found = rows.join(entries, "digest")
    if mistaken is not None and not mistaken.isEmpty():
        found = found.join(mistaken, "digest", "left_anti").unionByName(
            _by_content(documents, doc_id, text, digest(content), mistaken)
        )
    return found.select(
        "doc_id", "keep_id", F.col("rows").alias("group_size"), F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "digest"
    )


def _by_content(documents: DataFrame, doc_id: str, text: str, digest: Column, mistaken: DataFrame) -> DataFrame:
    """The rows behind mistaken digests, grouped by their full content instead."""
    rows = documents.select(
        F.col(doc_id).alias("doc_id"), digest.alias("digest"), without_space(F.col(text)).alias("content"),
        F.length(F.coalesce(text, F.lit(""))).alias("n_chars"),
    ).join(mistaken, "digest", "left_semi")
    best = F.max(F.struct("n_chars", (-F.col("doc_id")).alias("order"), "doc_id"))["doc_id"]
    groups = rows.groupBy("content").agg(best.alias("keep_id"), F.count("*").alias("rows"))
    return rows.join(groups, "content").select("digest", "doc_id", "keep_id", "rows")
