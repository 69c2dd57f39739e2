"""Reports over a corpus folder, one per operator.

Each function takes ``(spark, folder)``, where the folder holds the tables
``documents``, ``labels`` and ``pages`` as Parquet, applies one operator to a
whole table and reduces texts and token ids to counts and digests that can be
compared between runs.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.llm import (
    byte_bpe,
    language_id,
    line_dedup,
    main_text,
    merkle_manifest,
    mixing,
    quality_rules,
    secret_scan,
    simhash,
    stream_dedup,
    token_links,
)
from paddock.llm.work import read_table, stored
from paddock.session import fresh_dir

#: The vocabulary for many languages, in the folder that the environment variable TOKENIZER_DIR names.
RANK_FILE = "byte_bpe_multi_50k.tiktoken"

#: The two vocabularies whose tokens are linked, in the same folder.
LINKED_FILES = "byte_bpe_50k.tiktoken", "piece_bpe_32k.model"

#: One document in so many is altered on purpose, to see that the manifest's proofs notice it.
ALTERED = 5

#: Shares of the sources in code point order, in turn, and the size of the mix against all documents.
SOURCE_SHARES = [3.0, 1.0, 2.0]
MIX_RATIO = 1.5


def rank_file(name: str = RANK_FILE) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix with set source weights takes."""
    documents = stored(mixing.measured(read_table(spark, folder, "documents"), ["doc_id", "source"]), "measured")
    mix = mixing.mix(documents, SOURCE_SHARES, MIX_RATIO)
    return mix.select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "copies", "source"
    )


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents are equal but for white space, and which one of them stays."""
    found = stream_dedup.duplicates(spark, f"{folder}/documents.parquet", fresh_dir(spark, "dedup-state"))
    return found.withColumnRenamed("digest", "text_sha256")


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of all documents, with digests of the ids and of the text decoded from them."""
    encoded = byte_bpe.encode_texts(read_table(spark, folder, "documents"), rank_file(), ["doc_id"])
    counted = encoded.select(
        "doc_id",
        (F.octet_length("token_ids") / 4).cast("bigint").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        "token_ids",
    )
    decoded = byte_bpe.decode_ids(counted, rank_file(), ["doc_id", "n_tokens", "ids_sha256"])
    return decoded.select("doc_id", "n_tokens", "ids_sha256", F.sha2("decoded", 256).alias("decoded_sha256"))


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprints of all documents and the groups of near copies they form."""
    found = simhash.near_duplicates(read_table(spark, folder, "documents"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def predicted_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, from classifiers that never saw the held-out quarter of the documents."""
    documents = read_table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = language_id.fit(documents.where(~held_out))
    found = language_id.identify(documents, model, ["doc_id"])
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "second_lang", "ambiguous")


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics of every document and whether the quality rules keep it, with cutoffs set per language."""
    documents = read_table(spark, folder, "documents")
    measured = stored(quality_rules.with_statistics(documents, ["doc_id", "lang"]), "text-statistics")
    labels = read_table(spark, folder, "labels").select("doc_id", (F.col("quality") == 1).alias("good"))
    cutoffs = stored(quality_rules.choose_cutoffs(measured.join(labels, "doc_id"), "lang", "good"), "cutoffs")
    return quality_rules.judge(measured, cutoffs, "lang").select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "failed_rules"
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    found = main_text.extract(read_table(spark, folder, "pages"), ["page_id", "url"])
    return found.withColumn("n_chars", F.length("text").cast("bigint"))


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without the runs of lines that an earlier document already has."""
    found = line_dedup.remove_repeated_lines(read_table(spark, folder, "documents").select("doc_id", "text"))
    return found.select("doc_id", "lines_removed", "text")


def secrets_found(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document holds passwords, access keys, long hexadecimal numbers, private keys or signed tokens."""
    found = secret_scan.scan(read_table(spark, folder, "documents"), ["doc_id"])
    by_pattern = secret_scan.of_kinds("secrets", secret_scan.BY_PATTERN)
    return found.select(
        "doc_id",
        *(F.size(secret_scan.of_kinds("secrets", (kind,))).cast("bigint").alias(f"n_{kind}") for kind in secret_scan.BY_PATTERN),
        F.sha2(secret_scan.as_text(by_pattern), 256).alias("base_sha256"),
        secret_scan.as_text("secrets").alias("spans"),
    )


def manifest_proofs(spark: SparkSession, folder: str) -> DataFrame:
    """The dataset's Merkle manifest by source, and whether each document's proof accepts it; some are altered on purpose."""

    def digest(text: Column) -> Column:
        return merkle_manifest.row_digest("doc_id", "source", "lang", "n_chars", text)

    small = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    altered = F.crc32(F.col("doc_id").cast("string")) % ALTERED == 0
    leaf = digest(F.col("text"))
    rows = read_table(spark, folder, "documents").select(
        "doc_id", "source", leaf.alias("leaf"), F.when(altered, digest(small)).otherwise(leaf).alias("received")
    )
    proofs = merkle_manifest.proofs(merkle_manifest.build(stored(rows, "digests"), "source", "doc_id", "leaf"))
    return proofs.select(
        "row.doc_id", "row.leaf", "subroot", "root",
        F.sha2(merkle_manifest.siblings("proof"), 256).alias("proof_sha256"),
        merkle_manifest.folded("row.received", "proof").alias("folded_root"),
    ).withColumn("verified", F.col("folded_root") == F.col("root"))


def token_link_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two vocabularies line up in every document, and how common its links are in the corpus."""
    aligned = token_links.align_texts(read_table(spark, folder, "documents"), *map(rank_file, LINKED_FILES), ["doc_id"])
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    found = token_links.link_scores(aligned.withColumn("groups_sha256", digest).drop("groups"))
    return found.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
