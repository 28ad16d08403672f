"""Finding passages of benchmark items in documents.

Words are what is left of a text between anything but letters, digits and
characters beyond ASCII, with A-Z lower-cased. An item's windows are its runs of ten
consecutive words; a shorter item is one window. All windows go into one
Aho-Corasick automaton, which reads every document once, from its first word
to its last, and reports each window where it ends. The words that the windows
cover are merged into passages, whose offsets are those of the original text.

The automaton reads words as numbers, each written with a few letters of small
alphabets, so its size depends on the number of words, not on their spelling.
Items are taken in blocks of bounded size: documents are read once per block,
and a usual set of benchmarks is one block.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderflow.session import stage

WINDOW = 10
# Text of the items that one automaton holds; it takes some 40 bytes for each letter of a number.
BLOCK_BYTES = 1 << 20
# Text whose words are split at once in a task.
PIECE_BYTES = 8 << 20

# ASCII letters in lower case, digits and bytes of other characters stay; the rest separates words.
WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32
                   for b in range(256))
# Numbers of words are written in base 32, each place with letters of its own, so no match begins within a number.
BASE = 32
UNKNOWN = " "

PASSAGE = "struct<first_word: bigint, words: bigint, begin: bigint, end: bigint>"
FOUND = f"struct<n_words: bigint, passages: array<{PASSAGE}>, items: array<string>>"


def benchmark_words(text: bytes) -> list[bytes]:
    return text.translate(WORD_BYTES).split()


class BenchmarkWindows:
    """The windows of some items, ``(name, text)`` each, as an automaton built where it is first used."""

    def __init__(self, items: list[tuple[str | None, str | None]], window: int):
        self.items, self.window, self.automaton = items, window, None

    def build(self) -> None:
        texts = [(name, benchmark_words((text or "").encode())) for name, text in self.items]
        numbers = {word: i for i, word in enumerate(dict.fromkeys(w for _, words in texts for w in words))}
        self.width = 1
        while BASE ** self.width < len(numbers):
            self.width += 1
        self.codes = {word: "".join(chr(33 + BASE * p + i // BASE ** p % BASE) for p in range(self.width))
                      for word, i in numbers.items()}
        self.unknown = UNKNOWN * self.width
        holders: dict[str, tuple[int, set]] = {}
        for name, words in texts:
            size = min(self.window, len(words))
            for i in range(len(words) - size + 1 if size else 0):
                key = "".join(map(self.codes.__getitem__, words[i:i + size]))
                holders.setdefault(key, (size, set()))[1].add(name)
        self.automaton = ahocorasick.Automaton()
        for key, found in holders.items():
            self.automaton.add_word(key, found)
        self.automaton.make_automaton()

    def __getstate__(self) -> dict:
        return {"items": self.items, "window": self.window, "automaton": None}

    def search(self, text: bytes) -> tuple[int, list[list[int]], set]:
        """The number of words, the stretches ``[first, end]`` of words within windows, and the items found."""
        if self.automaton is None:
            self.build()
        done, carried, start = 0, "", 0
        stretches: list[list[int]] = []
        found: set = set()
        text = text.translate(WORD_BYTES)
        while start < len(text):
            stop = text.find(b" ", start + PIECE_BYTES)
            stop = len(text) if stop < 0 else stop
            words = text[start:stop].split()
            # The last words of the piece before, in which a window may have begun.
            coded = carried + "".join(map(self.codes.get, words, repeat(self.unknown)))
            before = done - len(carried) // self.width
            if len(self.automaton):
                for last, (size, names) in self.automaton.iter(coded):
                    end = before + (last + 1) // self.width
                    if end <= done:  # found in the piece before
                        continue
                    first = end - size
                    found |= names
                    # Windows come by their end, so a long one may reach back over several shorter ones.
                    while stretches and stretches[-1][1] >= first:
                        first = min(first, stretches.pop()[0])
                    stretches.append([first, end])
            done += len(words)
            carried = coded[-self.width * (self.window - 1):] if self.window > 1 else ""
            start = stop
        return done, stretches, found


def passages_in(text: bytes, stretches: list[list[int]]) -> list[dict]:
    """Stretches of words with the offsets of their characters in the text; the end is exclusive."""
    plain, out = text.translate(WORD_BYTES), []
    place = word = characters = counted = 0
    for first, end in stretches:
        bounds = []
        for number in (first, end - 1):
            while True:
                while plain[place] == 32:
                    place += 1
                stop = plain.find(b" ", place)
                stop = len(plain) if stop < 0 else stop
                if word == number:
                    break
                place, word = stop, word + 1
            bounds.append((place, stop))
        offsets = []
        for byte in (bounds[0][0], bounds[1][1]):
            characters += len(text[counted:byte].decode())
            counted = byte
            offsets.append(characters)
        out.append({"first_word": first, "words": end - first, "begin": offsets[0], "end": offsets[1]})
    return out


def merged(passages: list[dict], more: list[dict]) -> list[dict]:
    """Passages of two searches of one text, those that overlap as one."""
    out: list[dict] = []
    for p in sorted(passages + more, key=lambda p: p["first_word"]):
        if out and p["first_word"] <= out[-1]["first_word"] + out[-1]["words"]:
            last = out[-1]
            last["words"] = max(last["first_word"] + last["words"], p["first_word"] + p["words"]) - last["first_word"]
            last["end"] = max(last["end"], p["end"])
        else:
            out.append(dict(p))
    return out


def _search_with(shared):
    def search(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        kind = pa.struct([
            ("n_words", pa.int64()),
            ("passages", pa.list_(pa.struct([(n, pa.int64()) for n in ("first_word", "words", "begin", "end")]))),
            ("items", pa.list_(pa.string()))])
        for texts, earlier in batches:
            rows = []
            for text, so_far in zip(texts.cast(pa.binary()), earlier):
                content = text.as_py() or b""
                count, stretches, names = shared.value.search(content)
                passages = passages_in(content, stretches) if stretches else []
                before = so_far.as_py()
                if before:
                    passages = merged(before["passages"], passages)
                    names |= set(before["items"])
                rows.append({"n_words": count, "passages": passages, "items": sorted(names - {None})})
            yield pa.array(rows, kind)
    return search


def find_benchmark_passages(docs: DataFrame, items: DataFrame, window: int = WINDOW, text_col: str = "text",
                            item_col: str = "item_id", item_text_col: str = "text",
                            found_col: str = "benchmark_passages") -> DataFrame:
    """Add what each text shares with the items, as a struct ``n_words, passages, items``.

    ``n_words`` counts the text's words. ``passages`` lists, in order, the
    stretches of words that lie within a window of any item: the number of the
    first word (from 0), the number of words, and where the stretch begins and
    ends in the text, in characters. ``items`` holds the different names of the items that have a window
    in the text, as strings in code-point order.

    Null and empty texts have no words. An item without words matches nothing.
    Items of equal text are all named, equal names once; what an item with a
    null name matches is a passage, but is not named. A column already called
    ``found_col`` is replaced.
    """
    named = items.select(F.col(f"`{item_col}`").cast("string").alias("name"), F.col(f"`{item_text_col}`").alias("text"))
    size = named.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = size // BLOCK_BYTES + 1
    context = docs.sparkSession.sparkContext
    for block in range(blocks):
        part = named.filter(F.pmod(F.xxhash64("name", "text"), F.lit(blocks)) == block)
        shared = context.broadcast(BenchmarkWindows([tuple(r) for r in part.collect()], window))
        earlier = F.col(f"`{found_col}`") if block else F.lit(None).cast(FOUND)
        found = F.arrow_udf(_search_with(shared), FOUND)(F.col(f"`{text_col}`"), earlier)
        docs = docs.withColumn(found_col, found)
        if block < blocks - 1:
            docs = stage(docs, "benchmark_passages")
    return docs
