"""Near-duplicate documents by SimHash fingerprints and pigeonring filtering.

Two 64-bit fingerprints that differ in at most three bits are linked.  Lay the
fingerprint out as a ring of four 16-bit segments.  By the pigeonring principle
a linked pair has a segment from which every chain of consecutive segments
stays within its share of the three bits: no difference in the first segment,
at most one in the first two, two in the first three, three in all four.  The
second segment then has an equal half as well.  So a pair is only looked at
where a whole segment and half of the next are equal (24 bits, eight tables),
only chains within their budgets reach the full comparison, and no link is lost.

Many fingerprints may share such a key.  The other 40 bits are then cut into four
pieces, one of which three differences must leave equal, and the fingerprints
only meet where a piece is equal too.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paddock.llm.arrow_rows import map_values
from paddock.llm.components import connected_components
from paddock.llm.work import stored

BITS = 64
SEGMENTS = 4
SEGMENT_BITS = BITS // SEGMENTS
MAX_DISTANCE = 3
SHINGLE_WORDS = 3
SHINGLE_SEED = 42

#: Shingles whose bits are counted at a time.
COUNTED_SHINGLES = 1 << 16

#: Neighbours in a sorted bucket up to this distance are compared all at once; larger buckets are searched.
SMALL_BUCKET = 8

#: Buckets with more fingerprints are split by further bits; searching one takes time with the square of its size.
LARGE_BUCKET = 20_000

#: Bits of a ring key and its table, and of the piece's number and content that follow them.
KEY_BITS = SEGMENT_BITS + SEGMENT_BITS // 2
PIECE_BITS = (BITS - KEY_BITS) // SEGMENTS
SPLIT_BITS = PIECE_BITS + 3


def simhash(text: bytes | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The fingerprint of one text as an unsigned number; 0 for a text without words."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    if len(words) < shingle_words:
        shingles = iter([b" ".join(words)])
        count = 1
    else:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words)), strict=False))
        count = len(words) - shingle_words + 1
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SHINGLE_SEED)), np.uint64, count)
    ones = np.zeros(BITS, np.int64)
    for start in range(0, count, COUNTED_SHINGLES):
        part = hashes[start : start + COUNTED_SHINGLES].astype("<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > count, bitorder="little").view("<u8")[0])


def fingerprints(df: DataFrame, keep: list[str], text: str = "text", shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Columns ``keep`` and ``fingerprint BIGINT`` (the 64 bits as a signed number)."""

    def run(texts: list[bytes | None]) -> dict[str, list]:
        values = np.array([simhash(t, shingle_words) for t in texts], np.uint64)
        return {"fingerprint": values.view(np.int64)}

    return map_values(df, keep, text, "fingerprint BIGINT", run)


def _bits(fingerprint: str, start: int, size: int) -> Column:
    return F.shiftrightunsigned(fingerprint, start % BITS).bitwiseAND(F.lit((1 << size) - 1))


def ring_keys(fingerprint: str = "fingerprint"):
    """The eight keys of a fingerprint: a segment of the ring, and either half of the segment after it."""
    half = SEGMENT_BITS // 2
    keys = []
    for segment in range(SEGMENTS):
        start = segment * SEGMENT_BITS
        for part in (0, 1):
            table = F.lit((segment * 2 + part) << (SEGMENT_BITS + half))
            after = _bits(fingerprint, start + SEGMENT_BITS + part * half, half)
            keys.append(table + F.shiftleft(_bits(fingerprint, start, SEGMENT_BITS), half) + after)
    return F.array(*keys)


def _piece_keys(key: Column, fingerprint: str = "fingerprint") -> Column:
    """A fingerprint's four keys within a bucket: the bucket's key and a piece of the bits that it leaves open."""
    half = SEGMENT_BITS // 2
    open_bits = []
    for segment in range(SEGMENTS):
        after = (segment + 1) * SEGMENT_BITS
        far = F.shiftleft(_bits(fingerprint, after + SEGMENT_BITS, SEGMENT_BITS), SEGMENT_BITS) + _bits(
            fingerprint, after + 2 * SEGMENT_BITS, SEGMENT_BITS
        )
        open_bits += [F.shiftleft(far, half) + _bits(fingerprint, after + (1 - part) * half, half) for part in (0, 1)]
    left = F.get(F.array(*open_bits), F.shiftright(key, KEY_BITS).cast("int"))
    return F.array(*(
        F.shiftleft(key, SPLIT_BITS) + F.lit((i + 1) << PIECE_BITS)
        + F.shiftright(left, i * PIECE_BITS).bitwiseAND(F.lit((1 << PIECE_BITS) - 1))
        for i in range(SEGMENTS)
    ))


def bucketed(prints: DataFrame, large: int = LARGE_BUCKET) -> DataFrame:
    """``key``, ``fingerprint`` and ``node``: a row for each bucket that a fingerprint is in, with large buckets split."""
    keyed = prints.select(F.explode(ring_keys()).alias("key"), "fingerprint", "node")
    sizes = keyed.groupBy("key").agg(F.count("*").alias("size"))
    crowded = stored(sizes.where(F.col("size") > large).select("key", F.lit(True).alias("split")), "large-buckets")
    whole = F.array(F.shiftleft("key", SPLIT_BITS))
    keys = F.when(F.col("split"), _piece_keys(F.col("key"))).otherwise(whole)
    return keyed.join(crowded, "key", "left").select(F.explode(keys).alias("key"), "fingerprint", "node")


def _linked(a: np.ndarray, b: np.ndarray, segment: np.ndarray | int, max_distance: int) -> np.ndarray:
    """Which pairs are linked: the chain from the given segment keeps its budgets, then the full distance counts."""
    differ = a ^ b
    start = np.asarray(segment, np.uint64) * np.uint64(SEGMENT_BITS)
    mask = np.uint64((1 << SEGMENT_BITS) - 1)
    fits = np.ones(differ.shape, bool)
    total = np.zeros(differ.shape, np.uint8)
    for length in range(1, SEGMENTS):
        total = total + np.bitwise_count((differ >> start) & mask)
        fits &= total <= length * max_distance // SEGMENTS
        start = (start + np.uint64(SEGMENT_BITS)) % np.uint64(BITS)
    fits[fits] = np.bitwise_count(differ[fits]) <= max_distance
    return fits


def _search(prints: np.ndarray, nodes: np.ndarray, segment: int, max_distance: int) -> Iterator[tuple]:
    """Links that hold a large bucket's linked fingerprints together, at most one for each fingerprint.

    A breadth-first search that compares a fingerprint only with those not
    reached yet: a dense group of near copies is reached in a few steps.
    """
    rest = np.arange(len(prints))
    while len(rest):
        queue, rest = [rest[0]], rest[1:]
        while queue and len(rest):
            at = queue.pop()
            near = _linked(prints[rest], prints[at], segment, max_distance)
            if near.any():
                found, rest = rest[near], rest[~near]
                queue.extend(found)
                yield np.full(len(found), nodes[at]), nodes[found]


def _bucket_links(keys: np.ndarray, prints: np.ndarray, nodes: np.ndarray, max_distance: int) -> Iterator[tuple]:
    """Links within the buckets of rows sorted by key."""
    edges = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1], True])
    sizes = np.diff(edges)
    segments = keys >> (SPLIT_BITS + KEY_BITS + 1)
    small = np.repeat(sizes <= SMALL_BUCKET, sizes)
    for lag in range(1, SMALL_BUCKET):
        at = np.flatnonzero((keys[lag:] == keys[:-lag]) & small[lag:])
        if not len(at):
            break
        at = at[_linked(prints[at], prints[at + lag], segments[at], max_distance)]
        yield nodes[at], nodes[at + lag]
    for k in np.flatnonzero(sizes > SMALL_BUCKET):
        part = slice(edges[k], edges[k + 1])
        yield from _search(prints[part], nodes[part], int(segments[edges[k]]), max_distance)


def links(prints: DataFrame, max_distance: int = MAX_DISTANCE, large: int = LARGE_BUCKET) -> DataFrame:
    """Edges ``a``, ``b`` between ``node`` values that connect all fingerprints within ``max_distance`` bits.

    ``prints`` has one row per distinct ``fingerprint``.  The edges need not be
    all pairs: within a bucket they form a forest with the same components.
    """
    if not 0 <= max_distance < SEGMENTS:
        raise ValueError(f"a ring of {SEGMENTS} segments serves distances below {SEGMENTS}")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] | None = None

        def found(columns: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
            for a, b in _bucket_links(columns[0], columns[1].view(np.uint64), columns[2], max_distance):
                if len(a):
                    yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], names=["a", "b"])

        waiting: list[list[np.ndarray]] = []
        for batch in batches:
            columns = [c.to_numpy(zero_copy_only=False) for c in batch.columns]
            if not len(columns[0]):
                continue
            # The last bucket of a batch may go on in the next one.
            last = int(np.searchsorted(columns[0], columns[0][-1]))
            if last:
                waiting.append([c[:last] for c in columns])
                yield from found([np.concatenate(c) for c in zip(*waiting, strict=True)])
                waiting = []
            elif waiting and waiting[-1][0][-1] != columns[0][0]:
                yield from found([np.concatenate(c) for c in zip(*waiting, strict=True)])
                waiting = []
            waiting.append([c[last:] for c in columns])
        if waiting:
            yield from found([np.concatenate(c) for c in zip(*waiting, strict=True)])

    return bucketed(prints, large).repartition("key").sortWithinPartitions("key").mapInArrow(run, "a BIGINT, b BIGINT")


def near_duplicates(
    df: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """``doc_id``, ``fingerprint BIGINT`` and ``component_id``: the smallest id reachable over links.

    Equal fingerprints are one node of the graph, so copies cost one row each
    and are never paired.  A null text, and a text without words, has
    fingerprint zero and links like any other.  Repeated rows give repeated
    rows; an empty table gives an empty one.  Other columns are left out.
    """
    prints = stored(fingerprints(df.select(doc_id, text), [doc_id], text, shingle_words), "fingerprints")
    nodes = stored(prints.groupBy("fingerprint").agg(F.min(doc_id).alias("node")), "fingerprint-nodes")
    components = connected_components(links(nodes, max_distance), "a", "b")
    classes = nodes.join(components, "node", "left").select(
        "fingerprint", F.coalesce("component", "node").alias("component_id")
    )
    return prints.join(classes, "fingerprint").select(doc_id, "fingerprint", "component_id")
