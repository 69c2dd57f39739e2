"""Which tokens of one tokenizer stand where which tokens of another do, and how common each pair is.

Both tokenizers cut the same bytes.  Wherever tokens of both end at the same
byte, a group ends, and every two tokens of a group are linked.  How reliable a
link is shows in the number of documents that have its pair.

Those numbers come from an inverted index.  Documents are numbered within
segments, and for each pair a segment has a bitmap of the documents that hold
it, with further bitmaps (planes) for the binary digits of how often they do.
Spark joins the bitmaps of a pair over all segments and counts their bits, and
the scores then go back along the same bitmaps to the documents.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType
from sentencepiece import SentencePieceProcessor

from paddock.llm.arrow_rows import SLICE_ROWS, limit_batches
from paddock.llm.byte_bpe import SPLIT_PATTERN, parse_ranks, read_rank_file
from paddock.llm.work import stored

#: Documents of a segment, and the bytes of text after which a segment ends early.  A full bitmap takes an eighth of the first.
SEGMENT_DOCS = 4096
SEGMENT_BYTES = 32 << 20

#: Links of a group that are listed one by one; in a larger group equal tokens are counted first.
SMALL_GROUP = 64

ALIGNED = "n_a BIGINT, n_b BIGINT, n_groups BIGINT, n_links BIGINT, groups STRING"
_POSTINGS = "__segment BIGINT, __place INT, __pair BIGINT, __plane INT, __holders INT, __bits BINARY"

#: Rows of the index that are handled at a time.
ROWS = 50_000


class PairedTokenizers:
    """A byte-level BPE vocabulary (A) and a SentencePiece model (B) over the same text."""

    def __init__(self, ranks: dict[bytes, int], model: bytes):
        self.first = tiktoken.Encoding("first", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.second = SentencePieceProcessor(model_proto=model)
        pieces = [self.second.id_to_piece(i) for i in range(self.second.get_piece_size())]
        self.bytes_of = [
            bytes([int(p[3:5], 16)]) if self.second.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)
        ]
        self.sizes = np.zeros(max(ranks.values()) + 1, np.int64), np.array([len(p) for p in self.bytes_of])
        self.sizes[0][list(ranks.values())] = [len(t) for t in ranks]
        # Every id as text, followed by the sign that stands behind it within a group and at the end of its side.
        self.written = [np.array([f"{i}{sign}" for i in range(len(sizes)) for sign in signs], object) for sizes, signs in zip(self.sizes, (",|", ",;"), strict=True)]

    def align(self, text: str) -> tuple[tuple, np.ndarray, np.ndarray]:
        """The values of ``ALIGNED`` for a whole text, its pairs of linked tokens, and how often it has each."""
        tokens = self.second.encode(text)
        if not text or b"".join([self.bytes_of[i] for i in tokens]) != f" {text}".encode():
            return (0, 0, 0, 0, ""), np.zeros(0, np.int64), np.zeros(0, np.int64)
        a, b = np.array(self.first.encode_ordinary(f" {text}")), np.array(tokens)
        a_ends, b_ends = self.sizes[0][a].cumsum(), self.sizes[1][b].cumsum()
        cuts = np.intersect1d(a_ends, b_ends, assume_unique=True)
        # For every group the tokens up to its end, and how many it has itself.
        a_until, b_until = np.searchsorted(a_ends, cuts) + 1, np.searchsorted(b_ends, cuts) + 1
        a_own, b_own = np.diff(a_until, prepend=0), np.diff(b_until, prepend=0)
        written = np.empty(len(a) + len(b), object)
        for ids, until, own, before, texts in ((a, a_until, a_own, b_until - b_own, self.written[0]), (b, b_until, b_own, a_until, self.written[1])):
            last = np.zeros(len(ids), np.int64)
            last[until - 1] = 1
            written[np.arange(len(ids)) + np.repeat(before, own)] = texts[2 * ids + last]
        pairs, times = _linked(a, b, a_until, b_until, a_own, b_own)
        links = int((a_own * b_own).sum())
        return (len(a), len(b), len(cuts), links, "".join(written.tolist())[:-1]), pairs, times


def _linked(a: np.ndarray, b: np.ndarray, a_until: np.ndarray, b_until: np.ndarray, a_own: np.ndarray, b_own: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct pairs of tokens that share a group, and how often each does."""
    small = a_own * b_own <= SMALL_GROUP
    # Each token of A in a small group is repeated for every token of B there.
    partners = np.repeat(np.where(small, b_own, 0), a_own)
    starts = np.repeat(b_until - b_own, a_own)
    within = np.arange(partners.sum()) - np.repeat(partners.cumsum() - partners, partners)
    pairs = np.repeat(a, partners) << 32 | b[np.repeat(starts, partners) + within]
    pairs, times = np.unique(pairs, return_counts=True)
    if small.all():
        return pairs, times
    found = Counter(dict(zip(pairs.tolist(), times.tolist(), strict=True)))
    for g in np.flatnonzero(~small):
        right = Counter(b[b_until[g] - b_own[g] : b_until[g]].tolist()).items()
        for x, x_times in Counter(a[a_until[g] - a_own[g] : a_until[g]].tolist()).items():
            for y, y_times in right:
                found[x << 32 | y] += x_times * y_times
    return np.fromiter(found.keys(), np.int64, len(found)), np.fromiter(found.values(), np.int64, len(found))


def _packed(places: np.ndarray) -> bytes:
    """The documents of a segment as a bitmap, or as a list of 16-bit numbers where that is shorter."""
    if 2 * len(places) < SEGMENT_DOCS // 8:
        return places.astype("<u2").tobytes()
    bits = np.zeros(SEGMENT_DOCS, np.uint8)
    bits[places] = 1
    return np.packbits(bits).tobytes()


def _unpacked(bits: bytes) -> np.ndarray:
    if len(bits) < SEGMENT_DOCS // 8:
        return np.frombuffer(bits, "<u2")
    return np.flatnonzero(np.unpackbits(np.frombuffer(bits, np.uint8)))


class _Segment:
    """The inverted index of the documents numbered so far."""

    def __init__(self, number: int):
        self.number, self.docs, self.bytes = number, 0, 0
        self.pairs: list[np.ndarray] = []
        self.times: list[np.ndarray] = []

    def add(self, pairs: np.ndarray, times: np.ndarray, size: int) -> int:
        self.pairs.append(pairs)
        self.times.append(times)
        self.docs, self.bytes = self.docs + 1, self.bytes + size
        return self.docs - 1

    def full(self) -> bool:
        return self.docs == SEGMENT_DOCS or self.bytes >= SEGMENT_BYTES

    def postings(self) -> dict[str, list]:
        """A row per pair and plane: plane 0 has all documents with the pair, plane k the k-th binary digit of their further links."""
        place = np.repeat(np.arange(self.docs), [len(p) for p in self.pairs])
        pair, more = np.concatenate(self.pairs), np.concatenate(self.times) - 1
        order = np.argsort(pair, kind="stable")
        place, pair, more = place[order], pair[order], more[order]
        out: dict[str, list] = {"__pair": [], "__plane": [], "__holders": [], "__bits": []}
        for plane in range(int(more.max(initial=0)).bit_length() + 1):
            held = (more >> plane - 1 & 1).astype(bool) if plane else np.ones(len(pair), bool)
            pairs, places = pair[held], place[held]
            starts = np.flatnonzero(np.r_[True, pairs[1:] != pairs[:-1]]) if len(pairs) else np.zeros(0, int)
            ends = np.r_[starts[1:], len(pairs)] if len(pairs) else starts
            out["__pair"] += pairs[starts].tolist()
            out["__plane"] += [plane] * len(starts)
            out["__holders"] += (ends - starts).tolist()
            out["__bits"] += [_packed(places[s:e]) for s, e in zip(starts.tolist(), ends.tolist(), strict=True)]
        return out


#: The tokenizers that this Python worker used last, by the digest of their files.
_loaded: dict[str, PairedTokenizers] = {}


def _tokenizers(digest: str, files: Broadcast) -> PairedTokenizers:
    if digest not in _loaded:
        _loaded.clear()
        ranks, model = files.value
        _loaded[digest] = PairedTokenizers(parse_ranks(ranks), model)
    return _loaded[digest]


def align_texts(df: DataFrame, rank_file: str, model_file: str, keep: list[str], text: str = "text") -> DataFrame:
    """Align every whole text, and index its pairs of tokens; ``link_scores`` takes the result.

    Rows with a ``__place`` are documents: columns ``keep`` and ``n_a``, ``n_b``,
    ``n_groups``, ``n_links`` and ``groups``, such as ``5,7|9;2|4,4``: in order,
    the ids of both sides of every group.  The other rows are the inverted index.

    A space stands before each text.  Special tokens are never produced.  A text
    that is null, empty, or not given back byte by byte by both tokenizers has no
    tokens: zeros and no groups.  Each of several equal rows is a document, an
    empty table gives an empty one, and columns that ``keep`` does not name are
    left out, whatever their names.

    Both files are read on the driver and broadcast.  They hold vocabularies,
    which do not grow with the corpus.
    """
    limit_batches(df.sparkSession)
    files = (read_rank_file(rank_file), read_rank_file(model_file))
    digest = hashlib.sha256(b"".join(files)).hexdigest()
    shared = df.sparkSession.sparkContext.broadcast(files)
    source = df.select(*keep, F.col(text).cast("string").alias("__text"))
    result = StructType(
        [StructField(c, source.schema[c].dataType) for c in keep] + list(StructType.fromDDL(f"{ALIGNED}, {_POSTINGS}"))
    )

    measures = StructType.fromDDL(ALIGNED).fieldNames()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_schema

        arrow, tokenizers = to_arrow_schema(result), _tokenizers(digest, shared)

        def rows(columns: dict, n: int) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array(columns[f.name], f.type) if f.name in columns else pa.nulls(n, f.type) for f in arrow], schema=arrow
            )

        def index(segment: _Segment) -> Iterator[pa.RecordBatch]:
            found = segment.postings()
            for at in range(0, len(found["__pair"]), ROWS):
                part = {name: values[at : at + ROWS] for name, values in found.items()}
                n = len(part["__pair"])
                yield rows(part | {"__segment": [segment.number] * n}, n)

        segment = _Segment(TaskContext.get().partitionId() << 32)
        for batch in batches:
            for start in range(0, batch.num_rows, SLICE_ROWS):
                part = batch.slice(start, SLICE_ROWS)
                values, segments, places, ended = [], [], [], []
                for text in part.column(len(keep)).to_pylist():
                    aligned, pairs, times = tokenizers.align(text or "")
                    values.append(aligned)
                    segments.append(segment.number)
                    places.append(segment.add(pairs, times, len(text or "")))
                    if segment.full():
                        ended.append(segment)
                        segment = _Segment(segment.number + 1)
                own = {c: part.column(i) for i, c in enumerate(keep)}
                yield rows(own | dict(zip(measures, zip(*values), strict=True)) | {"__segment": segments, "__place": places}, len(values))
                for each in ended:
                    yield from index(each)
        if segment.docs:
            yield from index(segment)

    return source.mapInArrow(run, result)


def pair_counts(aligned: DataFrame) -> DataFrame:
    """For each pair of tokens ``a`` and ``b``: ``documents`` that have it linked, ``links``, and whether it is a ``best`` one of ``a``.

    Segments share no document, so the bits that a pair has in all of them add up.
    """
    bits = F.col("__holders").cast("bigint")
    worth = F.when(F.col("__plane") == 0, F.lit(1)).otherwise(F.expr("shiftleft(1L, __plane - 1)"))
    counted = (
        aligned.where("__pair IS NOT NULL")
        .groupBy("__pair")
        .agg(F.sum(F.when(F.col("__plane") == 0, bits)).alias("documents"), F.sum(bits * worth).alias("links"))
        .select("__pair", F.expr("shiftright(__pair, 32)").cast("int").alias("a"), F.expr("__pair & 4294967295").cast("int").alias("b"), "documents", "links")
    )
    highest = counted.groupBy("a").agg(F.max("documents").alias("__highest"))
    return counted.join(highest, "a").select("__pair", "a", "b", "documents", "links", (F.col("documents") == F.col("__highest")).alias("best"))


def link_scores(aligned: DataFrame) -> DataFrame:
    """The documents of ``align_texts`` with ``n_best`` and ``count_sum``.

    ``count_sum`` adds up, over all links of a document, how many documents have
    the link's pair; ``n_best`` counts the links for whose token of A no other
    pair is in more documents.  Columns added to ``aligned`` are kept.
    """
    aligned = stored(aligned, "aligned-texts")
    columns = [c for c in aligned.columns if not c.startswith("__")]
    documents = aligned.where("__place IS NOT NULL").select("__segment", "__place", *columns)
    scored = (
        aligned.where("__pair IS NOT NULL")
        .select("__segment", "__pair", "__plane", "__bits")
        .join(stored(pair_counts(aligned), "pair-counts").select("__pair", "documents", "best"), "__pair")
        .select(F.col("__segment").alias("__of"), "__plane", "__bits", "documents", "best")
    )
    result = StructType([documents.schema[c] for c in columns] + list(StructType.fromDDL("n_best BIGINT, count_sum BIGINT")))

    def run(rows: pa.Table, postings: pa.Table) -> pa.Table:
        best, total = np.zeros(SEGMENT_DOCS, np.int64), np.zeros(SEGMENT_DOCS, np.int64)
        for batch in postings.to_batches(ROWS):
            plane, bits, count, is_best = (batch.column(i).to_pylist() for i in range(1, 5))
            places = [_unpacked(b) for b in bits]
            links = np.repeat([1 << max(0, p - 1) for p in plane], [len(p) for p in places])
            at = np.concatenate(places)
            np.add.at(total, at, links * np.repeat(count, [len(p) for p in places]))
            np.add.at(best, at, links * np.repeat(is_best, [len(p) for p in places]))
        place = rows.column("__place").to_numpy()
        return rows.select(columns).append_column("n_best", pa.array(best[place])).append_column("count_sum", pa.array(total[place]))

    return documents.groupBy("__segment").cogroup(scored.groupBy("__of")).applyInArrow(run, result)
