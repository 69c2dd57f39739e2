"""From raw documents to token ids: the corpus pipeline.

Each stage takes the documents that the stage before it kept and returns them
with its decisions applied, in the columns of the ``documents`` table; the last
one returns token ids.  Documents need an identifier: rows without one leave at
the stage that keeps one of each group of near copies.  Any other column may be
null, and an empty table passes through all stages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.llm import byte_bpe, corpus_queries, language_id, line_dedup, mixing, simhash
from paddock.llm.work import read_table, stored

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def identify_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Fill in the language of each text; documents without any language (no letters) go."""
    found = language_id.identify(docs, language_id.fit(docs), COLUMNS)
    named = found.where(F.col("lang_pred") != language_id.UNDETERMINED)
    return named.withColumn("lang", F.col("lang_pred")).select(COLUMNS)


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut runs of lines that an earlier document has; documents of which nothing is left go."""
    cut = line_dedup.remove_repeated_lines(docs.select(COLUMNS))
    changed = F.col("lines_removed") > 0
    return (
        cut.where(~changed | F.col("text").rlike(r"[^\x20\x09-\x0D]"))
        .withColumn("n_chars", F.when(changed, F.length("text").cast("bigint")).otherwise(F.col("n_chars")))
        .select(COLUMNS)
    )


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of each group of near copies keep the document with the smallest id."""
    groups = simhash.near_duplicates(docs)
    kept = groups.where(F.col("doc_id") == F.col("component_id")).select("doc_id").distinct()
    return docs.select(COLUMNS).join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id"]).select(COLUMNS)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or leave out documents so that each source has its share of the words."""
    measured = stored(mixing.measured(docs, ["doc_id", "source"]), "measured")
    mix = mixing.mix(measured, corpus_queries.SOURCE_SHARES, corpus_queries.MIX_RATIO)
    copies = mix.where("copies > 0").select("doc_id", "copies")
    return docs.join(copies, "doc_id").withColumn("copy", F.explode(F.sequence(F.lit(1), "copies"))).select(COLUMNS)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document, packed as little-endian 32-bit integers."""
    encoded = byte_bpe.encode_texts(docs, corpus_queries.rank_file(), ["doc_id", "lang", "source"])
    return encoded.withColumn("n_tokens", (F.octet_length("token_ids") / 4).cast("bigint"))


STAGES = [
    ("language identification", identify_language),
    ("repeated lines", remove_repeated_lines),
    ("near copies", keep_one_of_near_copies),
    ("source mix", mix_sources),
    ("token ids", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of a corpus folder; each stage's result is written and read again."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
