"""Removal of runs of lines that already stood earlier in the corpus.

The corpus is read as sequences of line ids, and the suffixes of all sequences
are sorted by prefix doubling: the rank of the 2h lines from a place on is the
rank of the pair (first h lines, next h lines), found with one distributed sort
of the distinct pairs.  Places of equal rank form an interval of the suffix
array whose longest common prefix covers those lines.  Only ranks that occur
more than once are carried on, so what does not repeat leaves early.

A run is removed if it has at least a set number of words and an earlier copy.
Every such run is covered by its shortest stretches with enough words, from
each of its lines forwards and from each backwards.  So it is enough to look up
those stretches, of at most as many lines as the wanted number of words, which
also bounds the number of doublings whatever the size of the corpus.
"""

from __future__ import annotations

import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.llm.arrow_rows import FROM, map_values
from paddock.llm.work import stored

#: Shorter repeated runs stay: headings, greetings and licence lines repeat without being copies.
MIN_WORDS = 50

DOCUMENT = ["doc", "content"]
PLACE = [*DOCUMENT, "place"]


def shortest_stretches(words: list[int], enough: int) -> set[tuple[int, int]]:
    """(start, length) of the shortest stretches with ``enough`` words from each place forwards and backwards."""
    found = set()
    total, end = 0, 0
    for start, own in enumerate(words):
        while total < enough and end < len(words):
            total += words[end]
            end += 1
        if total < enough:
            break
        found.add((start, end - start))
        total -= own
    total, start = 0, len(words)
    for end in range(len(words), 0, -1):
        while total < enough and start > 0:
            start -= 1
            total += words[start]
        if total < enough:
            break
        found.add((start, end - start))
        total -= words[end - 1]
    return found


def _lines(df: DataFrame, min_words: int) -> DataFrame:
    """A row per line with words: its place among them, its number in the text, its id, and stretches that start there."""

    def run(texts: list[bytes | None]) -> dict[str, list]:
        out: dict[str, list] = {FROM: [], "place": [], "line": [], "id": [], "lengths": []}
        for i, text in enumerate(texts):
            lines = [(n, line.strip(), len(line.split())) for n, line in enumerate((text or b"").split(b"\n"))]
            lines = [line for line in lines if line[2]]
            lengths: list[list[int]] = [[] for _ in lines]
            for start, length in shortest_stretches([line[2] for line in lines], min_words):
                lengths[start].append(length)
            out[FROM] += [i] * len(lines)
            out["place"] += range(len(lines))
            out["line"] += [line[0] for line in lines]
            out["id"] += [xxhash.xxh128_digest(line[1]) for line in lines]
            out["lengths"] += lengths
        return out

    return map_values(df, DOCUMENT, "text", "place INT, line INT, id BINARY, lengths ARRAY<INT>", run)


def _ranked(repeated: DataFrame, columns: list[str]) -> DataFrame:
    """Rows in sorted order, each with a number that keeps this order."""
    ordered = repeated.repartitionByRange(*columns).sortWithinPartitions(*columns)
    return stored(ordered.withColumn("rank", F.monotonically_increasing_id()), "line-ranks")


def _repeated(df: DataFrame, columns: list[str]) -> DataFrame:
    return df.groupBy(*columns).agg(F.count("*").alias("times")).where("times > 1").select(*columns)


def _same(columns: list[str], left: str = "a", right: str = "b"):
    """Join condition on columns of which the document's id may be null."""
    condition = F.col(f"{left}.{columns[0]}").eqNullSafe(F.col(f"{right}.{columns[0]}"))
    for column in columns[1:]:
        condition &= F.col(f"{left}.{column}") == F.col(f"{right}.{column}")
    return condition


def _pairs(first: DataFrame, second: DataFrame, apart) -> DataFrame:
    """``first`` with ``next``: the rank of ``second`` so many places further on in the same text."""
    ahead = second.select(*DOCUMENT, F.col("place").alias("far"), F.col("rank").alias("next"))
    joined = first.withColumn("far", F.col("place") + apart).alias("a").join(ahead.alias("b"), _same([*DOCUMENT, "far"]))
    return joined.select("a.*", "next").drop("far")


def repeated_lines(df: DataFrame, doc_id: str = "doc_id", text: str = "text", min_words: int = MIN_WORDS) -> DataFrame:
    """``doc``, ``content`` (a hash of the text) and ``line``: the lines of all later copies of repeated runs.

    Of equal runs the one in the document with the smallest id stays, within a
    document the first.  A row that is repeated in full counts as one document.
    """
    documents = df.select(F.col(doc_id).alias("doc"), F.xxhash64(text).alias("content"), F.col(text).alias("text"))
    lines = stored(_lines(documents, min_words).dropDuplicates(PLACE), "lines")
    names = _ranked(_repeated(lines, ["id"]), ["id"])
    # Only lines that repeat can lie in a repeated run: the others take no further part.
    lines = stored(lines.join(names, "id").select(*PLACE, "line", "rank", "lengths"), "repeated-lines")
    ranks = lines.select(*PLACE, "rank")
    stretches = lines.select(*PLACE, "rank", F.explode("lengths").alias("length"))
    copies, size = [], 1
    while True:
        # A stretch of up to twice the size is named by the ranks of its first and its last lines of that size.
        fitting = stretches.where(F.col("length").between(size, 2 * size - 1))
        if size == 1:
            named = fitting.withColumn("next", F.col("rank"))
        else:
            fitting = fitting.drop("rank").alias("a").join(ranks.alias("b"), _same(PLACE)).select("a.*", "rank")
            named = stored(_pairs(fitting, ranks, F.col("length") - size), "stretches")
        first = named.groupBy("length", "rank", "next").agg(F.min(F.struct(*PLACE)).alias("first"), F.count("*").alias("times"))
        later = named.join(first.where("times > 1"), ["length", "rank", "next"]).where(~F.struct(*PLACE).eqNullSafe(F.col("first")))
        copies.append(later.select(*DOCUMENT, F.explode(F.sequence("place", F.col("place") + F.col("length") - 1)).alias("place")))
        if 2 * size > min_words:
            break
        pairs = _pairs(ranks, ranks, F.lit(size))
        names = _ranked(_repeated(pairs, ["rank", "next"]).toDF("before", "next"), ["before", "next"])
        if names.isEmpty():
            break
        pairs = pairs.withColumnRenamed("rank", "before")
        ranks = stored(pairs.join(names, ["before", "next"]).select(*PLACE, "rank"), "line-ranks")
        size *= 2
    found = copies[0]
    for more in copies[1:]:
        found = found.union(more)
    return lines.alias("a").join(found.distinct().alias("b"), _same(PLACE)).select("a.doc", "a.content", "a.line")


def _without_lines(marked: bytes) -> str:
    """A text without the lines whose numbers stand in front of it."""
    numbers, _, text = marked.decode("utf-8", "replace").partition("\n")
    if not numbers:
        return text
    gone = set(map(int, numbers.split(",")))
    return "\n".join(line for n, line in enumerate(text.split("\n")) if n not in gone)


def remove_repeated_lines(
    df: DataFrame, doc_id: str = "doc_id", text: str = "text", min_words: int = MIN_WORDS
) -> DataFrame:
    """``df`` with later copies of repeated runs of lines cut from ``text``, and ``lines_removed``.

    Lines are compared without white space at their ends; lines without words are
    passed over and stay.  A null text stays null, an empty table empty, and
    every row stays, even if nothing is left of its text.  Rows that are repeated
    in full are one document and all keep the same lines.  If ``df`` has a column
    ``lines_removed`` itself, the new one takes its place.
    """
    found = repeated_lines(df, doc_id, text, min_words).groupBy(*DOCUMENT).agg(F.collect_list(F.col("line").cast("string")).alias("lines"))
    # This table grows with the corpus, so it is joined the same way at every size: by a shuffle, not by sending it around.
    cut = stored(found, "removed-lines").hint("merge").alias("cut")
    condition = F.col(f"d.{doc_id}").eqNullSafe(F.col("cut.doc")) & (F.xxhash64(f"d.{text}") == F.col("cut.content"))
    columns = [c for c in df.columns if c != "lines_removed"]
    others = [c for c in columns if c != text]
    marked = F.concat(F.coalesce(F.array_join("cut.lines", ","), F.lit("")), F.lit("\n"), F.col(f"d.{text}"))
    joined = df.alias("d").join(cut, condition, "left").select(
        *(F.col(f"d.{c}").alias(c) for c in others),
        F.coalesce(F.size("cut.lines"), F.lit(0)).alias("lines_removed"),
        marked.alias("__marked"),
    )

    def run(values: list[bytes | None]) -> dict[str, list]:
        return {text: [None if v is None else _without_lines(v) for v in values]}

    result = map_values(joined, [*others, "lines_removed"], "__marked", f"`{text}` STRING", run)
    return result.select(*columns, "lines_removed")
