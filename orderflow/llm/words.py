"""Words of many texts, with costly work done once per distinct word.

Natural text repeats its words, so the Python side of the text operators first
numbers the distinct words of a batch and then works on those; what remains
per occurrence is array arithmetic on the numbers.
"""

from __future__ import annotations

from array import array
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Text handled at once in a task; one longer text is still handled whole.
CHUNK_BYTES = 8 << 20


class WordBatch(NamedTuple):
    """The distinct words of some texts, and each text's words as numbers of them."""

    words: list
    codes: np.ndarray
    starts: np.ndarray  # text i has codes[starts[i]:starts[i + 1]]

    def lengths(self) -> np.ndarray:
        return np.diff(self.starts)

    def texts(self) -> np.ndarray:
        """The number of the text that each code belongs to."""
        return np.repeat(np.arange(len(self.starts) - 1), self.lengths())


def ascii_words(text: str) -> list[bytes]:
    """Words between ASCII white space, A-Z lower-cased, as UTF-8."""
    return text.encode().lower().split()


def index_words(texts: Iterable[str | None], split: Callable[[str], list]) -> WordBatch:
    """Number the words of ``texts``; a null text has none."""
    numbers: defaultdict = defaultdict()
    numbers.default_factory = numbers.__len__
    codes, ends = array("q"), [0]
    for text in texts:
        if text:
            codes.extend(map(numbers.__getitem__, split(text)))
        ends.append(len(codes))
    return WordBatch(list(numbers), np.array(codes, dtype=np.int64), np.array(ends, dtype=np.int64))


def segment_sums(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Sums of ``values[starts[i]:starts[i + 1]]``; 0 where that is empty."""
    total = np.concatenate([np.zeros(1), np.cumsum(values, dtype=np.float64)])
    return total[starts[1:]] - total[starts[:-1]]


def slices(batch: pa.RecordBatch, column: str, limit: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows with about ``limit`` bytes of text each."""
    if not batch.num_rows:
        return
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    runs = np.cumsum(sizes, dtype=np.int64) // limit
    cuts = [0, *(np.flatnonzero(np.diff(runs)) + 1).tolist(), batch.num_rows]
    for start, stop in zip(cuts, cuts[1:]):
        yield batch.slice(start, stop - start)


SPACES = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
LOWER = np.arange(256, dtype=np.uint8) + 32 * ((np.arange(256) >= 65) & (np.arange(256) <= 90)).astype(np.uint8)
# A random value for each byte, and an odd base with its inverse modulo 2**64.
BYTE_VALUES = np.random.default_rng(1).integers(0, 2 ** 64, 256, dtype=np.uint64)
BASE = 0x5851F42D4C957F2D
INVERSE = pow(BASE, -1, 2 ** 64)


def hashed_words(texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of the words that ``ascii_words`` finds, and where each text's begin (one more entry).

    Works on the column's bytes: a word's hash is a difference of prefix sums,
    so no word is ever an object of its own.
    """
    texts = pa.array(texts.fill_null(""), pa.string()) if texts.null_count else texts
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int32)[texts.offset:texts.offset + len(texts) + 1]
    if not len(texts) or offsets[-1] == offsets[0]:
        return np.zeros(0, dtype=np.uint64), np.zeros(len(texts) + 1, dtype=np.int64)
    data = np.frombuffer(texts.buffers()[2], dtype=np.uint8)[offsets[0]:offsets[-1]]
    offsets = (offsets - offsets[0]).astype(np.int64)
    inside = np.concatenate([[False], ~SPACES[data], [False]])
    edge = np.zeros(len(data) + 1, dtype=bool)
    edge[offsets] = True
    begin = np.flatnonzero(inside[1:] & np.append(~inside[:-2] | edge[:-1], False))
    end = np.flatnonzero(inside[:-1] & np.append(True, ~inside[2:] | edge[1:])[:len(inside) - 1])
    power = np.full(len(data), BASE, dtype=np.uint64)
    power[0] = 1
    sums = np.concatenate([np.zeros(1, dtype=np.uint64), np.cumsum(BYTE_VALUES[LOWER[data]] * np.cumprod(power))])
    power[1:] = INVERSE
    return (sums[end] - sums[begin]) * np.cumprod(power)[begin], np.searchsorted(begin, offsets)
