"""Jobs that apply the corpus operators to whole tables.

Each is a function ``(spark, tables_folder) -> DataFrame`` over
``documents``, ``embeddings``, ``pages`` or ``labels``. It runs its operator
with production settings and reports the outcome per row: ids, sizes and
checksums rather than texts.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.llm import (
    benchmark_overlap, language, mixing, near_duplicates, neighbours, quality, scoring, sentence_pieces, sharding,
    vector_duplicates, warc,
)
from orderflow.session import run_folder
from orderflow.tables import read_table

PIECE_MODEL = "piece_bpe_32k.model"
SHARDS = 8
# Sources in code-point order weigh 5, 2 and 1 in turn; the mix has 1.5 times
# the words of the input and no source more than twice its own.
MIX_WEIGHTS = [5, 2, 1]
MIX_SHARE = 1.5
MIX_MOST = 2.0
GOOD_QUALITY = 0.7


def piece_model() -> str:
    """The vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL)


def fold(folds: int, id_col: str = "doc_id") -> Column:
    """A stable fold of a document from its id; a null id is in fold 0."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % folds, F.lit(0))


def shuffled_shards(spark: SparkSession, base: str) -> DataFrame:
    """All documents in random order over eight shards whose row counts differ by one at most."""
    docs = read_table(spark, base, "documents")
    return sharding.shuffle_into_shards(docs, SHARDS).select(
        "doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32("text").alias("text_crc32"), F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def languages(spark: SparkSession, base: str) -> DataFrame:
    """The language of every document, learned from three quarters of them."""
    docs = read_table(spark, base, "documents")
    held_out = fold(4) == 2
    model = language.learn_languages(docs.filter(~held_out), piece_model())
    return language.identify_language(docs, model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", F.col("lang_score").alias("score"))


def source_mix(spark: SparkSession, base: str) -> DataFrame:
    """How many words the weighted mix takes of every document, and at which positions it begins."""
    mix = mixing.mix_sources(read_table(spark, base, "documents"), MIX_WEIGHTS, MIX_SHARE, MIX_MOST)
    row = F.explode(F.sequence(F.lit(1).cast("long"), F.col("copies")))
    even = F.expr("taken div copies") + (F.col("row") <= F.col("taken") % F.col("copies")).cast("long")
    return mix.withColumn("row", row).select(
        F.col("id").alias("doc_id"), "size", "source_size", "target", even.alias("taken"), "source",
        "positions")


def document_pieces(spark: SparkSession, base: str) -> DataFrame:
    """The piece ids of every document, and whether decoding them gives its text back."""
    docs = read_table(spark, base, "documents").select("doc_id", "text")
    coded = sentence_pieces.encode_pieces(docs, piece_model(), exact_col="exact")
    return coded.select("doc_id", "piece_ids", F.size("piece_ids").cast("long").alias("n_pieces"), "exact")


def document_quality(spark: SparkSession, base: str) -> DataFrame:
    """A quality score for every document, learned from all texts and the labels of three quarters of them."""
    docs = read_table(spark, base, "documents")
    held_out = fold(4) == 2
    model = quality.fit_quality(docs, read_table(spark, base, "labels").filter(~held_out))
    return quality.score_quality(docs, model).select(
        "doc_id", held_out.alias("held_out"), F.col("quality_score").alias("score"),
        (F.col("quality_score") >= GOOD_QUALITY).cast("int").alias("predicted"))


def archived_pages(spark: SparkSession, base: str) -> DataFrame:
    """Archive all pages, store equal payloads once, and report the records of the new archives."""
    folder = run_folder(spark, "archives")
    warc.capture_pages(read_table(spark, base, "pages"), f"{folder}/captured")
    warc.deduplicate_archives(spark, f"{folder}/captured", f"{folder}/deduplicated")
    records = warc.resolve_revisits(warc.read_archives(spark, f"{folder}/deduplicated"))
    return records.select(F.col("key").cast("long").alias("page_id"), "payload_bytes",
                          F.col("digest").alias("payload_digest"), "record_type",
                          F.col("refers_to_key").cast("long").alias("refers_to"), "record_id")


def copy_classes(spark: SparkSession, base: str) -> DataFrame:
    """The class of near copies that every document belongs to: 85% of their four-word shingles in common."""
    docs = read_table(spark, base, "documents")
    return near_duplicates.near_duplicate_classes(docs, n=4, share=85).select(
        F.col("id").alias("doc_id"), "n_shingles", F.col("component").alias("component_id"))


def document_scores(spark: SparkSession, base: str) -> DataFrame:
    """Log probabilities of every document under a byte and a word model of four fifths of them."""
    docs = read_table(spark, base, "documents").select("doc_id", "text")
    held_out = fold(5) == 1
    model = scoring.learn_corpus(docs.filter(~held_out))
    return scoring.score_documents(docs, model).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score", "bits_per_byte")


def linked_vectors(spark: SparkSession, base: str) -> DataFrame:
    """Near copies among all embeddings: links from a cosine of 0.9 and the group each vector is in."""
    found = vector_duplicates.vector_links(read_table(spark, base, "embeddings"), 0.9)
    return found.select(F.col("id").alias("vec_id"), "n_links", F.col("component").alias("component_id"),
                        F.col("id").eqNullSafe(F.col("component")).alias("kept"))


def nearest_vectors(spark: SparkSession, base: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one, by inner product."""
    vectors = read_table(spark, base, "embeddings")
    return neighbours.nearest(vectors, vectors.filter("vec_id % 20 = 0"), 20).select(
        "query_id", "rank", F.col("id").alias("vec_id"), "score")


def benchmark_contamination(spark: SparkSession, base: str) -> DataFrame:
    """How many words of every document lie in passages of benchmark items, and of which items."""
    docs = read_table(spark, base, "documents").select("doc_id", "text")
    found = benchmark_overlap.find_benchmark_passages(docs, read_table(spark, base, "benchmark"), found_col="found")
    n_hit = F.aggregate("found.passages", F.lit(0).cast("long"), lambda total, p: total + p["words"])
    return found.select(
        "doc_id", F.col("found.n_words").alias("n_words"), n_hit.alias("n_hit"),
        F.size("found.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("found.items", ","), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"))
