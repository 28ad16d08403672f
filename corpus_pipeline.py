"""A training corpus from raw documents, stage by stage.

Each stage is a function ``(spark, docs, tables_folder) -> DataFrame`` that
works on all rows its predecessor kept. ``run`` writes the result of every
stage as Parquet in the shared checkpoint folder and reads it for the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.llm import language, mixing, near_duplicates, quality, sentence_pieces
from orderflow.llm.columns import spare_name
from orderflow.llm.queries import MIX_MOST, MIX_SHARE, MIX_WEIGHTS, piece_model
from orderflow.session import stage
from orderflow.tables import read_table

# Scores below which a document is turned away.
LEAST_LANGUAGE_SCORE = 0.5
LEAST_QUALITY_SCORE = 0.5
# The column that says where in the mix a document begins.
POSITION = "mix_position"


def known_language(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Drop documents without letters, and those that no language explains better than the others together."""
    model = language.learn_languages(docs, piece_model())
    lang, score = spare_name(docs, "_lang"), spare_name(docs, "_score")
    found = language.identify_language(docs, model, lang_col=lang, score_col=score)
    return found.filter((F.col(lang) != language.UNDETERMINED) & (F.col(score) >= LEAST_LANGUAGE_SCORE)
                        ).select(docs.columns)


def good_quality(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Drop documents that the quality classifier turns away."""
    model = quality.fit_quality(docs, read_table(spark, base, "labels"))
    score = spare_name(docs, "_score")
    return quality.score_quality(docs, model, score_col=score).filter(
        F.col(score) >= LEAST_QUALITY_SCORE).select(docs.columns)


def one_of_each(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Keep one document of each group of near copies (80% of five-word shingles in common)."""
    return near_duplicates.drop_near_duplicates(docs)


def weighted_mix(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Take documents as often as the target weights of their sources ask for, in the order of the mix."""
    mix = mixing.mix_sources(docs, MIX_WEIGHTS, MIX_SHARE, MIX_MOST)
    return mixing.mixed_documents(docs, mix, position_col=POSITION)


def piece_ids(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Add the piece ids of every text, and whether they decode to it; the position in the mix stays."""
    return sentence_pieces.encode_pieces(docs, piece_model(), exact_col="exact")


STAGES = [
    ("language", known_language),
    ("quality", good_quality),
    ("near_duplicates", one_of_each),
    ("mix", weighted_mix),
    ("piece_ids", piece_ids),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """All stages over the documents table."""
    docs = read_table(spark, base, "documents")
    for name, function in STAGES:
        docs = stage(function(spark, docs, base), f"corpus_{name}")
    return docs
