"""Fixity audit of WARC archives: find the records in which two replicas differ.

Every record is hashed, and hashes are combined into a tree over ordered ranges
of each file.  Where a range ends is decided by the hashes of the records
themselves, so that behind a missing record both replicas have the same ranges
again.  Replicas are compared from the top, file by file, and only the branches
that the other one lacks are followed down.  Once built, the trees are tables
that later audits reuse, so an intact file costs one comparison.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paddock.llm.work import stored

VERSION, END = "WARC/1.", "\r\n\r\n"

#: What stands between two records: the end of one and the start of the next one's version line.
BETWEEN = END + VERSION

#: A range of level n starts at a record whose hash ends in n + 1 zeros: on average it holds 16 ranges of the level below.
BRANCHES = 16

#: Records after which a range ends in any case.  Only records that repeat one hash over and over come to that.
LONGEST_RANGE = 1024


@dataclass
class Tree:
    """Hashes of one replica: ``records`` (a row per record) and ``levels``, tables of nodes from the leaves up to one root a file."""

    records: DataFrame
    levels: list[DataFrame]


def _header(name: str) -> Column:
    head = F.substring_index("value", END, 1)
    return F.nullif(F.trim(F.regexp_extract(head, rf"(?im)^{name}:[ \t]*([^\r\n]*)", 1)), F.lit(""))


def _pieces(spark: SparkSession, folder: str) -> DataFrame:
    """The files cut wherever a record could start, with each piece's place, hash and headers."""
    lines = spark.read.option("lineSep", BETWEEN).text(folder).select(
        F.element_at(F.split("_metadata.file_path", "/"), -1).alias("file"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("row"),
        # The first piece of a file still has the start of its version line, and the last one its end.
        F.when(F.col("value").startswith(VERSION), F.expr(f"substring(value, {len(VERSION) + 1})")).otherwise(F.col("value")).alias("value"),
    )
    value = F.col("value").cast("binary")
    whole = F.struct(F.octet_length("value").alias("length"), F.sha2(value, 256).alias("digest"))
    ended = F.expr(f"substring(CAST(value AS BINARY), 1, octet_length(value) - {len(END)})")
    ended = F.struct((F.octet_length("value") - len(END)).alias("length"), F.sha2(ended, 256).alias("digest"))
    hashed = lines.select(
        "file", "block", "row", whole.alias("whole"), F.when(F.col("value").endswith(F.lit(END)), ended).alias("ended"),
        (F.octet_length(F.substring_index("value", END, 1)) + len(END) + _header("Content-Length").try_cast("bigint")).alias("stated"),
        _header("WARC-Record-ID").alias("record_id"),
        _header("WARC-Target-URI").alias("uri"),
    )
    in_order = Window.partitionBy("file").orderBy("block", "row")
    before = F.sum(F.col("whole.length") + F.lit(len(BETWEEN))).over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    last = F.lead("row").over(in_order).isNull()
    piece = F.when(last & F.col("ended").isNotNull(), F.col("ended")).otherwise(F.col("whole"))
    return hashed.withColumn("start", F.coalesce(before, F.lit(0)).cast("bigint")).select(
        "file", "start", piece["length"].cast("bigint").alias("length"), piece["digest"].alias("digest"), "stated", "record_id", "uri"
    )


def read_records(spark: SparkSession, folder: str) -> DataFrame:
    """One row per record of the WARC files in a folder, plain or compressed.

    ``file`` (its name), ``start`` (offset in the uncompressed file), ``length``,
    ``record_id``, ``uri`` and ``digest``, over the whole record.  Plain files are
    read in parallel pieces.  A payload that itself holds an empty line and a
    version line is one record if its Content-Length says so: if that ends where a
    later piece ends.  Headers that are missing are null, and an empty folder gives
    an empty table.
    """
    pieces = stored(_pieces(spark, folder), "warc-pieces")
    ends = pieces.select("file", (F.col("start") + F.col("length")).alias("reach"))
    longer = pieces.where("stated > length").select("file", "start", (F.col("start") + F.col("stated")).alias("reach"))
    longer = longer.join(ends, ["file", "reach"], "left_semi")
    in_order = Window.partitionBy("file").orderBy("start")
    covered = F.max("reach").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    starts = F.coalesce(F.col("start") >= covered, F.lit(True))
    numbered = pieces.join(longer, ["file", "start"], "left").withColumn("starts", starts).withColumn(
        "record", F.sum(F.col("starts").cast("int")).over(in_order)
    )
    parts = F.sort_array(F.collect_list(F.struct("start", "digest", "length", "record_id", "uri")))
    first, last = F.col("parts")[0], F.element_at("parts", -1)
    joined = F.sha2(F.array_join(F.transform("parts", lambda p: p["digest"]), "\n"), 256)
    return numbered.groupBy("file", "record").agg(parts.alias("parts")).select(
        "file", first["start"].alias("start"), (last["start"] + last["length"] - first["start"] + len(VERSION)).alias("length"),
        first["record_id"].alias("record_id"), first["uri"].alias("uri"),
        F.when(F.size("parts") == 1, first["digest"]).otherwise(joined).alias("digest"),
    )


def _nodes(children: DataFrame) -> DataFrame:
    """The ranges that ``children`` (``place``, ``zeros``, ``digest``, and the ``node`` they belong to) make up, each with one hash over them in order."""
    in_order = F.transform(F.sort_array(F.collect_list(F.struct("place", "digest"))), lambda child: child["digest"])
    return children.groupBy("file", "node").agg(F.min_by("zeros", "place").alias("zeros"), F.sha2(F.array_join(in_order, "\n"), 256).alias("digest"))


def _begun(starts: Column, place: str) -> Column:
    """The place of the latest row of the file so far at which a range starts; the first row always starts one."""
    in_order = Window.partitionBy("file").orderBy(place)
    return F.coalesce(F.last(F.when(starts, F.col(place)), ignorenulls=True).over(in_order), F.lit(1))


def build_tree(spark: SparkSession, folder: str) -> Tree:
    """Hash all records of a replica and combine them, range by range, up to one root for each file.

    A node is known by the place of its first record in the file, and ``above`` is
    the node that it belongs to.  Neither places nor offsets are part of any hash:
    ranges of equal records have equal hashes wherever they lie.
    """
    records = read_records(spark, folder).withColumn("zeros", F.length(F.regexp_extract("digest", "0*$", 0)))
    records = records.withColumn("place", F.row_number().over(Window.partitionBy("file").orderBy("start")))
    node = F.expr(f"begun + (place - begun) div {LONGEST_RANGE} * {LONGEST_RANGE}")
    records = stored(records.withColumn("begun", _begun(F.col("zeros") > 0, "place")).withColumn("node", node).drop("begun"), "warc-records")
    most = records.groupBy("file").count().agg(F.coalesce(F.max("count"), F.lit(0))).first()[0]
    levels, children = [], records
    while BRANCHES ** len(levels) < most or not levels:
        nodes = _nodes(children).withColumn("above", _begun(F.col("zeros") > len(levels) + 1, "node"))
        levels.append(stored(nodes, "warc-nodes"))
        children = levels[-1].select("file", F.col("node").alias("place"), "zeros", "digest", F.col("above").alias("node"))
    roots = _nodes(children.withColumn("node", F.lit(1)))
    levels[-1] = levels[-1].withColumn("above", F.lit(1))
    return Tree(records, [*levels, stored(roots, "warc-nodes")])


def _lacking(nodes: DataFrame, others: DataFrame) -> DataFrame:
    """The nodes that have no equal one in the same file of the other replica; of several equal ones each needs its own."""

    def counted(df: DataFrame) -> DataFrame:
        return df.withColumn("turn", F.row_number().over(Window.partitionBy("file", "digest").orderBy("node")))

    return counted(nodes).join(counted(others).select("file", "digest", "turn"), ["file", "digest", "turn"], "left_anti").select("file", "node")


def _suspected(tree: Tree, other: Tree, side: str) -> DataFrame:
    """The records of a replica in ranges that the other one lacks, found from the roots down."""
    # If one replica's longest file needs more levels, the other's root stands in for those that it has not.
    suspects = stored(_lacking(tree.levels[-1], other.levels[-1]), "warc-suspects")
    for level in reversed(range(len(tree.levels) - 1)):
        below = other.levels[min(level, len(other.levels) - 2)]
        files = suspects.select("file").distinct()
        lacking = _lacking(tree.levels[level].join(files, "file", "left_semi"), below.join(files, "file", "left_semi"))
        within = tree.levels[level].join(suspects.withColumnRenamed("node", "above"), ["file", "above"], "left_semi").select("file", "node")
        suspects = stored(lacking.join(within, ["file", "node"], "left_semi"), "warc-suspects")
    within = tree.records.join(suspects, ["file", "node"], "left_semi")
    turn = F.row_number().over(Window.partitionBy("file", "record_id").orderBy("start"))
    return within.select("file", "record_id", turn.alias("turn"), *(F.col(c).alias(f"{side}_{c}") for c in ("start", "uri", "digest")))


def differences(left: Tree, right: Tree) -> DataFrame:
    """The records in which two replicas differ.

    ``file``, ``record_id``, ``uri``, ``left_start``, ``right_start`` and
    ``status``: ``changed``, ``missing`` (only in the left replica) or ``added``
    (only in the right one).  Behind a record that is longer or missing on one side
    all others lie at other offsets; the first intact record seen there is reported
    once as ``moved``.  Records of equal identifier in a file are matched in their
    order; equal replicas give an empty table.
    """
    a, b = _suspected(left, right, "left").alias("a"), _suspected(right, left, "right").alias("b")
    same = F.expr("a.file = b.file AND a.record_id <=> b.record_id AND a.turn = b.turn")
    pairs = a.join(b, same, "full").select(
        F.coalesce("a.file", "b.file").alias("file"), F.coalesce("a.record_id", "b.record_id").alias("record_id"),
        F.coalesce("left_uri", "right_uri").alias("uri"), "left_start", "right_start", "left_digest", "right_digest",
    )
    intact = F.coalesce(F.col("left_digest") == F.col("right_digest"), F.lit(False))
    shift = F.when(intact, F.col("right_start") - F.col("left_start"))
    before = Window.partitionBy("file").orderBy(F.coalesce("left_start", "right_start")).rowsBetween(Window.unboundedPreceding, -1)
    known = F.coalesce(F.last(shift, ignorenulls=True).over(before), F.lit(0))
    status = (
        F.when(F.col("right_digest").isNull(), "missing")
        .when(F.col("left_digest").isNull(), "added")
        .when(~intact, "changed")
        .when(shift != known, "moved")
    )
    return pairs.withColumn("status", status).where("status IS NOT NULL").drop("left_digest", "right_digest")


def audit(spark: SparkSession, left: str, right: str) -> DataFrame:
    """``differences`` between the replicas in two folders."""
    return differences(build_tree(spark, left), build_tree(spark, right))
