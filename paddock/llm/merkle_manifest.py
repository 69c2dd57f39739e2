"""A Merkle tree over a dataset, with a proof for every row, by time-forward processing.

Rows are the leaves of one tree per group (such as a source), in the order of
their identifier; the roots of the groups are the leaves of a last tree.  Every
node is the SHA-256 of the digests of up to 16 children.

A tree that is larger than any memory is evaluated by sending values forward in
time: nodes are visited in the order of their labels (level, then place), and
each visited node sends its digest to its parent through a priority queue, from
which the parent takes them when its turn comes.  The queue is external: Spark
deals its messages out to blocks of neighbouring nodes, sorts them, and keeps
them on disk from one sweep to the next.  Within a block a heap holds the few
hundred messages under way.  A sweep in the reverse order then sends each node's
proof, as far as it is known from the root, to its children and at last to the
leaves.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass
from heapq import heapify, heappop, heappush

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from paddock.llm.work import stored

#: Children of a node, levels that one sweep climbs within a block, and the nodes that a block starts from.
FANOUT = 16
SWEEP_LEVELS = 2
BLOCK = FANOUT**SWEEP_LEVELS

#: One step of a proof: the digests of the siblings before a node and after it, joined.
STEP = "STRUCT<before: STRING, after: STRING>"


@dataclass
class Manifest:
    """The trees of a dataset, as the tables that the upward sweeps started from, leaves first.

    Each has ``tree``, ``place``, ``size`` (nodes of the tree at that level) and
    ``digest``.  The first of ``sweeps`` also has the dataset's own columns as
    ``row``, and the first of ``top``, the tree over the roots of all groups, the
    group's tree as ``below``.  The last of ``top`` has one row, the root.
    """

    sweeps: list[DataFrame]
    top: list[DataFrame]


def row_digest(*columns: str | Column) -> Column:
    """SHA-256 in hex of a row: of every value ``-`` if it is null, else its length in UTF-8 bytes, a colon and the value as text."""
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def _numbered(rows: DataFrame, group: str, order: list[str]) -> DataFrame:
    """Add ``tree``, a number that ascends with the group, ``place``, the row's number from 0 in its group, and ``size``, the group's rows.

    Rows are dealt out by ranges of (group, order), so a large group is spread
    over many tasks, and only one number per range and group is added up.
    """
    ranged = rows.repartitionByRange(group, *order).sortWithinPartitions(group, *order)
    ranged = stored(ranged.withColumn("at", F.monotonically_increasing_id()), "ranges")
    counts = ranged.groupBy(F.col(group).alias("of"), F.shiftright("at", 33).alias("range")).agg(F.min("at").alias("first"), F.count("*").alias("rows"))
    whole = Window.partitionBy("of")
    before = F.coalesce(F.sum("rows").over(whole.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    counts = counts.select(
        "of", "range", F.min("first").over(whole).alias("tree"), (before - F.col("first")).alias("shift"), F.sum("rows").over(whole).alias("size")
    )
    same = F.col(group).eqNullSafe(F.col("of")) & (F.shiftright("at", 33) == F.col("range"))
    return ranged.join(counts, same).select(*rows.columns, "tree", (F.col("at") + F.col("shift")).alias("place"), "size")


def _combined(digests: list[str]) -> str:
    return hashlib.sha256("".join(digests).encode()).hexdigest()


def _levels(size: int) -> int:
    """Levels that a sweep climbs in a tree that has ``size`` nodes left."""
    levels = 0
    while size > 1 and levels < SWEEP_LEVELS:
        size, levels = -(-size // FANOUT), levels + 1
    return levels


def sweep_up(places: list[int], digests: list[str], size: int) -> dict[tuple[int, int], list[str]]:
    """Visit the nodes above a block's leaves in the order of their labels.

    Returns the digests that each node took from the queue, by the node's label;
    the topmost label's digest is that of the block.
    """
    top = _levels(size)
    queue = [(1, place // FANOUT, place, digest) for place, digest in zip(places, digests, strict=True)] if top else []
    heapify(queue)
    taken: dict[tuple[int, int], list[str]] = {}
    while queue:
        level, place = label = queue[0][:2]
        children = taken[label] = []
        while queue and queue[0][:2] == label:
            children.append(heappop(queue)[3])
        if level < top:
            heappush(queue, (level + 1, place // FANOUT, place, _combined(children)))
    return taken


def sweep_down(taken: dict[tuple[int, int], list[str]], above: list[dict]) -> dict[int, list[dict]]:
    """Visit the nodes of a block in the reverse order and send every child its proof; returns those of the leaves by place.

    ``above`` is the proof of the block's own digest.
    """
    queue = [(-level, -place) for level, place in taken]
    heapify(queue)
    known: dict[tuple[int, int], list[dict]] = {}
    top = max(taken)[0]
    while queue:
        level, place = (-x for x in heappop(queue))
        proof, children = above if level == top else known.pop((level, place)), taken[level, place]
        for n in range(len(children)):
            step = {"before": "".join(children[:n]), "after": "".join(children[n + 1 :])}
            known[level - 1, place * FANOUT + n] = [step, *proof]
    return {place: proof for (_, place), proof in known.items()}


def _block() -> Column:
    return F.expr(f"place div {BLOCK}")


def _climb(nodes: DataFrame) -> list[DataFrame]:
    """Sweep upwards until every tree has one node left; returns the nodes before each sweep and the last ones."""
    schema = "tree BIGINT, place BIGINT, size BIGINT, digest STRING"

    def up(table: pa.Table) -> pa.Table:
        rows = table.sort_by("place").to_pydict()
        tree, size = rows["tree"][0], rows["size"][0]
        taken = sweep_up(rows["place"], rows["digest"], size)
        digest = _combined(taken[max(taken)]) if taken else rows["digest"][0]
        above = {"tree": [tree], "place": [rows["place"][0] // BLOCK], "size": [-(-size // FANOUT ** _levels(size))], "digest": [digest]}
        return pa.table(above, pa.schema([(n, pa.string() if n == "digest" else pa.int64()) for n in above]))

    sweeps = [nodes]
    largest = nodes.agg(F.coalesce(F.max("size"), F.lit(0))).first()[0]
    while largest > 1:
        sweeps.append(stored(sweeps[-1].select("tree", "place", "size", "digest").groupBy("tree", _block()).applyInArrow(up, schema), "tree-nodes"))
        largest = -(-largest // BLOCK)
    return sweeps


def build(rows: DataFrame, group: str, order: str, digest: str) -> Manifest:
    """Build the trees over ``rows``: one per value of ``group``, leaves in ascending ``order`` and then by ``digest``.

    A null group is a group and comes first, the others follow bytewise.  A null
    in ``order`` comes first.  Equal rows are leaves of their own.  A group with
    one row has that row's digest as its root, and without rows there is no root.
    """
    leaves = rows.select(F.struct(*rows.columns).alias("row"), F.col(group).alias("group"), F.col(order).alias("order"), F.col(digest).alias("digest"))
    sweeps = _climb(stored(_numbered(leaves, "group", ["order", "digest"]).drop("group", "order"), "leaves"))
    roots = sweeps[-1].select(F.lit(0).alias("all"), F.col("tree").alias("below"), "digest")
    return Manifest(sweeps, _climb(stored(_numbered(roots, "all", ["below"]).drop("all"), "group-roots")))


def _send_down(nodes: DataFrame, proofs: DataFrame, keep: list[str]) -> DataFrame:
    """Send the proofs of blocks (``tree``, ``place``, ``subroot``, ``root``, ``proof``) on to the nodes of each block."""
    carried = StructType.fromDDL(f"subroot STRING, root STRING, proof ARRAY<{STEP}>")
    result = StructType([nodes.schema[c] for c in keep] + list(carried))

    def down(nodes: pa.Table, above: pa.Table) -> pa.Table:
        from pyspark.sql.pandas.types import to_arrow_schema

        rows, sent = nodes.select(["place", "size", "digest"]).to_pydict(), above.to_pylist()[0]
        taken = sweep_up(rows["place"], rows["digest"], rows["size"][0])
        known = sweep_down(taken, sent["proof"]) if taken else {rows["place"][0]: sent["proof"]}
        out, types = nodes.select(keep), to_arrow_schema(carried)
        for name in ("subroot", "root"):
            out = out.append_column(name, pa.array([sent[name]] * len(out), types.field(name).type))
        return out.append_column("proof", pa.array([known[p] for p in rows["place"]], types.field("proof").type))

    blocks = proofs.select(F.col("tree").alias("of"), F.col("place").alias("block"), "subroot", "root", "proof")
    return nodes.groupBy("tree", _block()).cogroup(blocks.groupBy("of", "block")).applyInArrow(down, result)


def proofs(manifest: Manifest) -> DataFrame:
    """Every ``row`` of the dataset with its ``digest``, the ``subroot`` of its group, the ``root`` of all, and its ``proof``.

    A proof is an array of steps from the leaf to the root; see ``siblings`` and ``folded``.
    """
    known = F.lit(None).cast("string").alias("subroot"), F.col("digest").alias("root"), F.array().cast(f"array<{STEP}>").alias("proof")
    down = manifest.top[-1].select("tree", "place", *known)
    for nodes in reversed(manifest.top[:-1]):
        down = stored(_send_down(nodes, down, [c for c in nodes.columns if c != "size"]), "proofs")
    if len(manifest.top) == 1:
        down = manifest.top[0].select("below", "digest", *known)
    # The leaves of the last tree are the roots of the groups.
    down = down.select(F.col("below").alias("tree"), F.lit(0).cast("bigint").alias("place"), F.col("digest").alias("subroot"), "root", "proof")
    for nodes in reversed(manifest.sweeps[1:-1]):
        down = stored(_send_down(nodes, down, ["tree", "place"]), "proofs")
    return _send_down(manifest.sweeps[0], down, ["row", "digest"])


def siblings(proof: str | Column) -> Column:
    """The digests of a proof, joined level by level from the leaf to the root."""
    return F.array_join(F.transform(proof, lambda step: F.concat(step["before"], step["after"])), "")


def folded(digest: str | Column, proof: str | Column) -> Column:
    """The root that follows from a leaf's digest and its proof."""
    start = F.col(digest) if isinstance(digest, str) else digest
    return F.aggregate(proof, start, lambda below, step: F.sha2(F.concat(step["before"], below, step["after"]), 256))
