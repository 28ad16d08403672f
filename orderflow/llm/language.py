"""Language identification with segmentation-marginalised unigram models.

Every language is a unigram distribution over the pieces of a fixed public
vocabulary. The probability of a word is the sum over all ways to segment it
into pieces, so no single segmentation is trusted. A text's language is the
one under which its words are likeliest.

Learning counts pieces over all labelled texts. Rows without a text or a label
teach nothing. A null text, or one without any letter, is predicted ``und``
with score 0; so is every text if nothing was learned.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderflow.llm.columns import spare_name
from orderflow.llm.merges import MergeVocabulary
from orderflow.llm.pieces import PieceVocabulary
from orderflow.llm.words import index_words, segment_sums, slices

UNDETERMINED = "und"
# Count added to every piece of every language.
SMOOTHING = 0.1
# Words are scored in parts of this many characters at most.
WORD_PART = 200
# Text that is read into words at a time.
TEXT_BYTES = 1 << 20
# A text counts as evidence of at most this many words, so that scores of long
# texts stay informative.
EVIDENCE_WORDS = 12


@dataclass
class LanguageModel:
    """Piece probabilities by language: ``probabilities[piece, language]``."""

    vocabulary: PieceVocabulary
    languages: list[str]
    probabilities: np.ndarray


def language_words(text: str) -> list[str]:
    words = text.lower().split()
    if len(text) > WORD_PART and any(len(w) > WORD_PART for w in words):
        return [w[i:i + WORD_PART] for w in words for i in range(0, len(w), WORD_PART)]
    return words


def learn_languages(docs: DataFrame, model_path: str, text_col: str = "text", lang_col: str = "lang") -> LanguageModel:
    """Count the pieces of each language over all rows that have a text and a label.

    What reaches the driver is one row per language and piece seen in it:
    languages times the vocabulary's size at most.
    """
    vocabulary = PieceVocabulary.load(model_path)
    # Pieces are counted as the vocabulary itself cuts words, so a common word counts as the one piece it is.
    shared = docs.sparkSession.sparkContext.broadcast(MergeVocabulary.load(model_path))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for part in slices(batch, "text", TEXT_BYTES):
                words = index_words(part.column("text").to_pylist(), language_words)
                ids, starts = shared.value.encode([b" " + w.encode() for w in words.words])
                owner = np.repeat(np.arange(len(words.words)), np.diff(starts))
                langs = np.array(part.column("lang").to_pylist(), dtype=object)
                of_word = langs[words.texts()]
                for lang in set(langs.tolist()):
                    uses = np.bincount(words.codes[of_word == lang], minlength=len(words.words))
                    seen = np.bincount(ids, weights=uses[owner], minlength=int(ids.max(initial=0)) + 1)
                    old = totals.get(lang, np.zeros(0))
                    total = np.zeros(max(len(old), len(seen)))
                    total[:len(old)] += old
                    total[:len(seen)] += seen
                    totals[lang] = total
        for lang, total in totals.items():
            used = np.flatnonzero(total)
            yield pa.RecordBatch.from_pydict({
                "lang": pa.array([lang] * len(used), pa.string()), "piece": pa.array(used, pa.int32()),
                "uses": pa.array(total[used].astype(np.int64))})

    labelled = docs.select(F.col(f"`{text_col}`").alias("text"), F.col(f"`{lang_col}`").alias("lang")).dropna()
    counts = (labelled.mapInArrow(count, "lang string, piece int, uses long")
              .groupBy("lang", "piece").agg(F.sum("uses").alias("uses")).toArrow().to_pandas())
    languages = sorted(counts["lang"].unique())
    row_of_id = np.zeros(int(max(vocabulary.ids.max(), vocabulary.byte_ids.max())) + 1, dtype=np.int64)
    row_of_id[vocabulary.ids[1:]] = np.arange(1, len(vocabulary.ids))
    table = np.full((len(vocabulary.ids), len(languages)), SMOOTHING)
    np.add.at(table, (row_of_id[counts["piece"]], np.searchsorted(languages, counts["lang"])), counts["uses"])
    table[0] = 0  # bytes of uncovered characters
    return LanguageModel(vocabulary, languages, table / table.sum(axis=0) if languages else table)


def predict_batch(texts: list[str | None], model: LanguageModel) -> tuple[list[str], np.ndarray]:
    """The language of each text and its share of the likelihood, from 0 to 1."""
    if not model.languages:
        return [UNDETERMINED] * len(texts), np.zeros(len(texts))
    words = index_words(texts, language_words)
    lettered = np.array([any(map(str.isalpha, w)) for w in words.words], dtype=bool)
    logs = model.vocabulary.log_likelihoods([b" " + w.encode() for w in words.words], model.probabilities)
    logs[~lettered] = 0
    n = segment_sums(lettered[words.codes], words.starts)
    total = np.stack([segment_sums(column[words.codes], words.starts) for column in logs.T], axis=1)
    total *= (np.minimum(n, EVIDENCE_WORDS) / np.maximum(n, 1))[:, None]
    share = np.exp(total - total.max(axis=1, keepdims=True))
    share /= share.sum(axis=1, keepdims=True)
    best = share.argmax(axis=1)
    return ([model.languages[b] if k else UNDETERMINED for b, k in zip(best, n)],
            np.where(n > 0, share.max(axis=1), 0.0))


def identify_language(docs: DataFrame, model: LanguageModel, text_col: str = "text",
                      lang_col: str = "lang_pred", score_col: str = "lang_score") -> DataFrame:
    """Add the predicted language of every text and its score.

    Columns already named ``lang_col`` or ``score_col`` are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for part in slices(pa.RecordBatch.from_arrays([texts], ["text"]), "text", TEXT_BYTES):
                langs, scores = predict_batch(part.column("text").to_pylist(), shared.value)
                yield pa.StructArray.from_arrays([pa.array(langs, pa.string()), pa.array(scores)], ["lang", "score"])

    name = spare_name(docs, "_language")
    found = F.col(name)
    return (docs.withColumn(name, F.arrow_udf(predict, "struct<lang: string, score: double>")(F.col(f"`{text_col}`")))
            .withColumns({lang_col: found["lang"], score_col: found["score"]}).drop(name))
