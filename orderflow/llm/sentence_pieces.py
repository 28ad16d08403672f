"""Encoding texts into the ids of a SentencePiece vocabulary, and back.

The segmentation is the vocabulary's own, by the order of its merges, found by
:mod:`orderflow.llm.merges` once per distinct word of a run of texts. Only a
literal word-start mark differs: it is written as bytes, where the vocabulary
takes it for a space. Encoding loses nothing: ``decode_pieces`` returns every text exactly,
with its white space, unknown characters and literal word-start marks.

A null text has null ids; an empty text has none.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderflow.llm.merges import MergeVocabulary
from orderflow.llm.words import index_words, slices

# Text encoded at once; its arrays take about thirty times as much.
ENCODE_BYTES = 1 << 20


def encode_texts(texts: pa.Array, vocabulary: MergeVocabulary) -> pa.ListArray:
    """The ids of each text; a word is what follows a space or the start."""
    ids, sizes = [np.zeros(0, dtype=np.int32)], [np.zeros(0, dtype=np.int64)]
    for part in slices(pa.RecordBatch.from_arrays([texts], ["text"]), "text", ENCODE_BYTES):
        batch = index_words([" " + text if text else None for text in part.column("text").to_pylist()],
                            lambda text: text[1:].split(" "))
        found, starts = vocabulary.encode([b" " + word.encode() for word in batch.words])
        # Each occurrence of a word copies the word's run of ids.
        runs = np.diff(starts)[batch.codes]
        ends = np.concatenate([[0], np.cumsum(runs)])
        flat = found[np.arange(ends[-1]) + np.repeat(starts[batch.codes] - ends[:-1], runs)]
        flat, ends = vocabulary.join_runs(flat, ends[batch.starts])
        ids.append(flat)
        sizes.append(np.diff(ends))
    ends = np.concatenate([[0], np.cumsum(np.concatenate(sizes))])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(ids)), mask=texts.is_null())


def spellings(vocabulary: MergeVocabulary) -> pa.BinaryArray:
    """The bytes that each id stands for."""
    spelling = np.full(int(max(vocabulary.ids.max(), vocabulary.byte_ids.max())) + 1, b"", dtype=object)
    spelling[vocabulary.ids[1:]] = vocabulary.pieces
    for length, i in vocabulary.mark_runs.items():
        spelling[i] = b" " * length
    spelling[vocabulary.byte_ids] = [bytes([b]) for b in range(256)]
    return pa.array(spelling, pa.binary())


def decode_ids(ids: pa.ListArray, spelling: pa.BinaryArray) -> pa.StringArray:
    """The text that each list of ids spells, without the space before its first word."""
    flat = ids.flatten()
    ends = np.concatenate([[0], np.cumsum(pc.fill_null(pc.list_value_length(ids), 0).to_numpy(zero_copy_only=False))])
    sizes = pc.binary_length(spelling).to_numpy()[flat.to_numpy()]
    starts = np.concatenate([[0], np.cumsum(sizes)])[ends]
    spelt = np.frombuffer(pc.take(spelling, flat).buffers()[2] or b"", dtype=np.uint8)[:starts[-1]]
    filled = np.diff(starts) > 0
    kept = np.delete(spelt, starts[:-1][filled])
    offsets = (starts - np.concatenate([[0], np.cumsum(filled)])).astype(np.int32)
    texts = pa.Array.from_buffers(pa.string(), len(ids), [None, pa.py_buffer(offsets), pa.py_buffer(kept)])
    return pc.if_else(ids.is_valid(), texts, pa.scalar(None, pa.string()))


def encode_pieces(docs: DataFrame, model_path: str, text_col: str = "text", ids_col: str = "piece_ids",
                  exact_col: str | None = None) -> DataFrame:
    """Add the piece ids of every text; a column already named ``ids_col`` is replaced.

    With ``exact_col``, the ids are decoded again in the same task, and that
    column says whether they give the text back.
    """
    vocabulary = MergeVocabulary.load(model_path)
    shared = docs.sparkSession.sparkContext.broadcast((vocabulary, spellings(vocabulary)))

    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for part in slices(pa.RecordBatch.from_arrays([texts], ["text"]), "text", ENCODE_BYTES):
                yield encode_texts(part.column("text"), shared.value[0])

    def encode_and_check(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for part in slices(pa.RecordBatch.from_arrays([texts], ["text"]), "text", ENCODE_BYTES):
                ids = encode_texts(part.column("text"), shared.value[0])
                exact = pc.fill_null(pc.equal(decode_ids(ids, shared.value[1]), part.column("text")), True)
                yield pa.StructArray.from_arrays([ids, exact], ["ids", "exact"])

    text = F.col(f"`{text_col}`")
    if exact_col is None:
        return docs.withColumn(ids_col, F.arrow_udf(encode, "array<int>")(text))
    coded = F.arrow_udf(encode_and_check, "struct<ids: array<int>, exact: boolean>")(text)
    return docs.withColumns({ids_col: coded["ids"], exact_col: coded["exact"]})


def decode_pieces(docs: DataFrame, model_path: str, ids_col: str = "piece_ids", text_col: str = "decoded") -> DataFrame:
    """Add the text that the piece ids spell; null ids give a null text."""
    shared = docs.sparkSession.sparkContext.broadcast(spellings(MergeVocabulary.load(model_path)))

    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for ids in batches:
            yield decode_ids(ids, shared.value)

    return docs.withColumn(text_col, F.arrow_udf(decode, "string")(F.col(f"`{ids_col}`")))
