"""Runs of repeated words in texts: maximal stretches that repeat with a period.

A run is a stretch of words in which words ``period`` apart are identical, at
least twice as long as its smallest period, that no neighbouring word extends.

The suffixes of a text are sorted, with the length that each shares with the
next (LCP). Bottom up through the tree of LCP intervals, the occurrences of
ever shorter repeated word sequences are brought together in order of place.
Two occurrences from different children of an interval have different next
words; if the words to their left differ too, the pair is maximal. A maximal
pair whose distance is at most the length it shares is exactly a run: it
begins at the first occurrence, its period is the distance, and nothing has to
be extended. The pair that gives a run its smallest period has no other
occurrence in between, so an occurrence that joins an interval is compared
with its two neighbours only, however many there are.

Texts without any repeated sequence of half the least length are left out
beforehand, and sorting works on many texts at once.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderflow.llm.words import slices

LEAST_WORDS = 12
# Text sorted at once in a task; one longer text is still handled whole.
SORT_BYTES = 2 << 20
RUNS = "array<struct<start: bigint, length: bigint, period: bigint>>"


def ranks(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The order of the keys, and each key's number among the different ones."""
    order = np.argsort(keys, kind="stable")
    ordered = keys[order]
    rank = np.empty(len(keys), dtype=np.int64)
    rank[order] = np.concatenate([[0], np.cumsum(ordered[1:] != ordered[:-1])])
    return order, rank


def sorted_suffixes(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places in order of the words that follow, and how many words neighbours in it share.

    ``words`` must hold each text's last number, an end mark, only once.
    """
    order, rank = ranks(words)
    levels = [rank.astype(np.int32)]
    reach = 1
    while levels[-1][order[-1]] < len(words) - 1:
        following = np.zeros(len(words), dtype=np.int64)
        following[:-reach] = levels[-1][reach:].astype(np.int64) + 1
        order, rank = ranks(levels[-1] * np.int64(len(words) + 1) + following)
        levels.append(rank.astype(np.int32))
        reach *= 2
    one, other = order[:-1], order[1:]
    shared = np.zeros(len(one), dtype=np.int64)
    for level in range(len(levels) - 1, -1, -1):
        shared += (levels[level][one + shared] == levels[level][other + shared]).astype(np.int64) << level
    return order, shared


def repeated_sequences(codes: np.ndarray, texts: np.ndarray, size: int) -> np.ndarray:
    """The numbers of the texts that may hold some sequence of ``size`` words twice."""
    if len(codes) < size:
        return np.zeros(0, dtype=np.int64)
    value = np.random.default_rng(7).integers(0, 2 ** 64, int(codes.max()) + 1, dtype=np.uint64)[codes]
    count = len(codes) - size + 1
    mix = texts[:count].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    for i in range(size):
        mix = mix * np.uint64(0x5851F42D4C957F2D) + value[i:i + count]
    mix = mix[texts[:count] == texts[size - 1:]]
    place = texts[:count][texts[:count] == texts[size - 1:]]
    ordered = np.sort(mix)
    twice = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    if not len(twice):
        return np.zeros(0, dtype=np.int64)
    found = np.minimum(np.searchsorted(twice, mix), len(twice) - 1)
    return np.unique(place[twice[found] == mix])


def maximal_pairs(places: list[int], shared: list[int], left: np.ndarray, least: int) -> Iterator[tuple[int, int, int]]:
    """``start, length, period`` from one LCP interval and all within it.

    ``places`` are suffixes in order, ``shared`` the words that each shares with the next.
    """
    # Groups of occurrences that still wait for their neighbour, with the length they will share with it.
    waiting: list[tuple[list[int], int]] = []
    for place, following in zip(places, [*shared, -1]):
        group = [place]
        while waiting and waiting[-1][1] >= following:
            other, depth = waiting.pop()
            few, many = (group, other) if len(group) < len(other) else (other, group)
            for i in few:
                at = bisect_left(many, i)
                for j in many[max(at - 1, 0):at + 1]:
                    period = abs(i - j)
                    if period <= depth and depth + period >= least and left[i] != left[j]:
                        yield min(i, j), depth + period, period
            if len(few) * 8 < len(many):
                for i in few:
                    insort(many, i)
            else:
                many = sorted(many + few)
            group = many
        waiting.append((group, following))


def runs_in(codes: np.ndarray, sizes: np.ndarray, least: int) -> dict[int, dict[tuple[int, int], int]]:
    """The runs of each text that has any, as ``{(start, length): period}``; text i has ``sizes[i]`` codes."""
    texts = np.repeat(np.arange(len(sizes)), sizes)
    half = (least + 1) // 2
    chosen = repeated_sequences(codes, texts, half)
    found: dict[int, dict[tuple[int, int], int]] = defaultdict(dict)
    if not len(chosen):
        return found
    kept = np.isin(texts, chosen)
    number = np.searchsorted(chosen, texts[kept])
    # An end mark follows each text. Words of different texts differ, so no sequence is shared between texts.
    ends = np.cumsum(sizes[chosen]) + np.arange(len(chosen))
    words = np.empty(int(ends[-1]) + 1, dtype=np.int64)
    is_end = np.zeros(len(words), dtype=bool)
    is_end[ends] = True
    span = int(codes.max()) + 2
    words[~is_end] = number * span + codes[kept] + 1
    words[is_end] = np.arange(len(chosen)) * span
    starts = np.concatenate([[0], ends[:-1] + 1])
    left = np.concatenate([[-1], words[:-1]])

    order, shared = sorted_suffixes(words)
    interval = np.concatenate([[0], np.cumsum(shared < half)])
    deepest = np.zeros(int(interval[-1]) + 1, dtype=np.int64)
    inside = shared >= half
    np.maximum.at(deepest, interval[1:][inside], shared[inside])
    # Only intervals in which some occurrences are as near as the words they share can hold runs.
    by_place = np.lexsort((order, interval))
    gap, same = np.diff(order[by_place]), np.diff(interval[by_place]) == 0
    within = interval[by_place][1:]
    for i in np.unique(within[same & (gap <= deepest[within])]).tolist():
        first, stop = np.searchsorted(interval, [i, i + 1])
        for start, length, period in maximal_pairs(
                order[first:stop].tolist(), shared[first:stop - 1].tolist(), left, least):
            text = int(np.searchsorted(starts, start, "right")) - 1
            runs, key = found[int(chosen[text])], (start - int(starts[text]), length)
            runs[key] = min(period, runs.get(key, period))
    return found


def without_repeats(words: list[bytes], runs: dict[tuple[int, int], int]) -> bytes:
    """The words but those that any run contains after its first period."""
    change = np.zeros(len(words) + 1, dtype=np.int64)
    for (start, length), period in runs.items():
        change[start + period] += 1
        change[start + length] -= 1
    return b" ".join([words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0)])


def find_runs(docs: DataFrame, least: int = LEAST_WORDS, text_col: str = "text", runs_col: str = "runs",
              collapsed_col: str = "collapsed") -> DataFrame:
    """Add the runs of at least ``least`` words of every text, and the text without its repeats.

    Words are what lies between ASCII white space, compared exactly. A run is
    given by the number of its first word (from 0), its length and its smallest
    period, ordered by start, then period. ``collapsed_col`` keeps one period of each run, with
    single spaces between words. Null and empty texts have no runs and an empty
    collapsed text. Columns already called ``runs_col`` or ``collapsed_col`` are replaced.
    """
    kind = pa.list_(pa.struct([(n, pa.int64()) for n in ("start", "length", "period")]))

    def search(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            parts = [pa.array([], pa.struct([("runs", kind), ("collapsed", pa.string())]))]
            for part in slices(pa.RecordBatch.from_arrays([texts.cast(pa.binary())], ["text"]), "text", SORT_BYTES):
                numbers: defaultdict = defaultdict()
                numbers.default_factory = numbers.__len__
                contents = part.column("text").to_pylist()
                codes, plain = [], []
                for text in contents:
                    words = (text or b"").split()
                    codes.append(np.fromiter(map(numbers.__getitem__, words), np.int64, len(words)))
                    plain.append(b" ".join(words))
                found = runs_in(np.concatenate(codes), np.array([len(c) for c in codes]), least)
                runs: list[list[dict]] = [[] for _ in contents]
                for text, of_text in found.items():
                    runs[text] = [{"start": s, "length": n, "period": p} for p, s, n in
                                  sorted(((p, s, n) for (s, n), p in of_text.items()), key=lambda r: (r[1], r[0]))]
                    plain[text] = without_repeats(plain[text].split(b" "), of_text)
                parts.append(pa.StructArray.from_arrays(
                    [pa.array(runs, kind), pa.array(plain, pa.binary()).cast(pa.string())], ["runs", "collapsed"]))
            yield pa.concat_arrays(parts)

    found = F.arrow_udf(search, f"struct<runs: {RUNS}, collapsed: string>")(F.col(f"`{text_col}`"))
    return docs.withColumns({runs_col: found["runs"], collapsed_col: found["collapsed"]})
