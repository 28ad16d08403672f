"""Benchmark passages, periodic runs and spelling variants against brute force, on made-up rows."""

import random
import re
from collections import Counter

import pytest

from orderflow.llm import benchmark_overlap, periodic_runs, spelling

WORD = re.compile("[0-9a-z\u0080-\U0010ffff]+")
ODD = [None, "", " \n\t", "a", "--", "Übermaß, ÜBERMASS\r\n 漢字 🙂 x", "lone " * 40, "z" * 5000]


def lowered(text):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")


# Benchmark passages ------------------------------------------------------------

@pytest.fixture(scope="module")
def benchmark():
    """Made-up questions: equal texts, short ones, one without words, a null name and a null text."""
    draw = random.Random(3)
    words = ["".join(draw.choices("abcdé", k=draw.randint(1, 4))) for _ in range(80)]
    items = [(i, " ".join(draw.choices(words, k=draw.randint(1, 25)))) for i in range(30)]
    items += [(100, items[0][1]), (101, "?!"), (102, None), (None, items[1][1] + " only nameless"), (103, ""), (3, items[3][1])]
    texts = list(ODD)
    for k in range(60):
        parts = [" ".join(draw.choices(words, k=draw.randint(0, 15)))]
        for _ in range(draw.randint(0, 3)):
            passage = (draw.choice(items)[1] or "").split()
            cut = draw.randint(0, 5)
            parts += [", ".join(passage[cut:]).upper(), " ".join(draw.choices(words, k=draw.randint(0, 9)))]
        texts.append("; ".join(parts))
    return items, texts + texts[-3:]


def passages_by_brute_force(text, items, window):
    words = WORD.findall(lowered(text))
    hit, names = set(), set()
    for name, item in items:
        wanted = WORD.findall(lowered(item))
        size = min(window, len(wanted))
        windows = {tuple(wanted[i:i + size]) for i in range(len(wanted) - size + 1)} if size else ()
        for i in range(len(words) - size + 1 if size else 0):
            if tuple(words[i:i + size]) in windows:
                hit.update(range(i, i + size))
                names.add(name)
    return len(words), hit, sorted(str(n) for n in names if n is not None)


def test_long_texts_are_searched_piece_by_piece(benchmark, monkeypatch):
    items, texts = benchmark
    windows = benchmark_overlap.BenchmarkWindows([(str(name), text) for name, text in items], 10)
    whole = [windows.search((t or "").encode()) for t in texts]
    monkeypatch.setattr(benchmark_overlap, "PIECE_BYTES", 20)
    assert [windows.search((t or "").encode()) for t in texts] == whole


@pytest.mark.parametrize("window, block_bytes", [(10, 1 << 20), (4, 1 << 20), (10, 400)])
def test_benchmark_passages(spark, benchmark, monkeypatch, window, block_bytes):
    items, texts = benchmark
    monkeypatch.setattr(benchmark_overlap, "BLOCK_BYTES", block_bytes)
    docs = spark.createDataFrame([(t, i, "theirs") for i, t in enumerate(texts)], "text string, name int, item_id string")
    found = benchmark_overlap.find_benchmark_passages(
        docs, spark.createDataFrame(items, "item_id long, text string"), window).collect()
    assert len(found) == len(texts)
    for row in found:
        assert row.item_id == "theirs"
        count, hit, names = passages_by_brute_force(row.text, items, window)
        passages = row.benchmark_passages.passages
        assert (row.benchmark_passages.n_words, row.benchmark_passages["items"]) == (count, names)
        assert {i for p in passages for i in range(p.first_word, p.first_word + p.words)} == hit
        assert sum(p.words for p in passages) == len(hit)
        words = WORD.findall(lowered(row.text))
        for p in passages:
            assert WORD.findall(lowered(row.text[p.begin:p.end])) == words[p.first_word:p.first_word + p.words]


def test_no_items_or_documents(spark):
    docs = spark.createDataFrame([("some words",)], "text string")
    none = spark.createDataFrame([], "item_id long, text string")
    (row,) = benchmark_overlap.find_benchmark_passages(docs, none).collect()
    assert (row[1].n_words, row[1].passages, row[1]["items"]) == (2, [], [])
    assert benchmark_overlap.find_benchmark_passages(none, none).count() == 0


# Periodic runs -----------------------------------------------------------------

def runs_by_brute_force(words, least):
    found = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start + period < len(words):
            stop = start
            while stop + period < len(words) and words[stop] == words[stop + period]:
                stop += 1
            length = stop + period - start
            if stop > start and length >= max(least, 2 * period):
                found.setdefault((start, length), period)
            start = max(stop, start + 1)
    return sorted(((s, n, p) for (s, n), p in found.items()), key=lambda r: (r[0], r[2]))


def periodic_texts():
    draw = random.Random(4)
    texts = list(ODD) + ["x " * 3000, "a b c " * 500 + "a", "same line here\n" * 30 + "end " + "same line here\n" * 9]
    for _ in range(120):
        words = draw.choices("abcdefghij"[:draw.choice([1, 2, 3, 10])], k=draw.randint(0, 60))
        if words and draw.random() < 0.6:
            start, period = draw.randrange(len(words)), draw.randint(1, 9)
            unit = words[start:start + period]
            words[start:] = (unit * 60)[:len(words) - start]
        texts.append("  ".join(words))
    return texts


@pytest.mark.parametrize("least, sort_bytes", [(12, 2 << 20), (2, 2 << 20), (7, 100)])
def test_runs(spark, monkeypatch, least, sort_bytes):
    monkeypatch.setattr(periodic_runs, "SORT_BYTES", sort_bytes)
    texts = periodic_texts()
    docs = spark.createDataFrame([(t, i) for i, t in enumerate(texts)], "text string, runs int").repartition(2)
    rows = periodic_runs.find_runs(docs, least).collect()
    assert Counter(r.text for r in rows) == Counter(texts)
    for row in rows:
        words = (row.text or "").split()
        runs = runs_by_brute_force(words, least)
        repeats = {i for start, length, period in runs for i in range(start + period, start + length)}
        assert [tuple(r) for r in row.runs] == runs
        assert row.collapsed == " ".join(w for i, w in enumerate(words) if i not in repeats)
    assert periodic_runs.find_runs(docs.limit(0)).count() == 0


# Spelling variants -------------------------------------------------------------

def variants_by_brute_force(counts, share):
    def near(one, other):
        if len(one) > len(other):
            one, other = other, one
        if len(one) == len(other):
            return sum(a != b for a, b in zip(one, other)) == 1
        return len(one) + 1 == len(other) and any(other[:i] + other[i + 1:] == one for i in range(len(other)))

    found = {}
    for word, n in counts.items():
        around = sorted((w for w in counts if near(word, w)), key=lambda w: (-counts[w], w))
        form = around[0] if around and counts[around[0]] >= share * n else None
        found[word] = [n, len(around), form, counts.get(form)]
    for word, row in found.items():
        root = word
        while found[root][2]:
            root = found[root][2]
        row.append(root)
    return {word: tuple(row[:5]) for word, row in found.items()}


@pytest.mark.parametrize("share", [10, 2])
def test_spelling_variants(spark, share):
    draw = random.Random(5)
    counts = {"".join(draw.choices("aabé", k=draw.randint(1, 6))): draw.choice([1, 2, 2, 20, 20, 400, 8000, 10 ** 12])
              for _ in range(300)}
    rows = [(w, n, "theirs") for w, n in counts.items()] + [(None, 5, "theirs")]
    words = spark.createDataFrame(rows, "word string, n long, form string").repartition(3)
    got = {r.word: tuple(r[1:]) for r in spelling.spelling_variants(words, share).collect()}
    assert got == variants_by_brute_force(counts, share)
    assert spelling.spelling_variants(words.limit(0)).count() == 0


def test_counted_words(spark, monkeypatch):
    monkeypatch.setattr(spelling, "COUNTED_WORDS", 2)
    texts = ODD + ["Colours colours-COLOURS colour2colours", "ÉCOLIERS écoliers Écoliers", "thrones thrones", "thrones"]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "n int, text string").repartition(3)
    got = {r.word: r.n for r in spelling.count_words(docs, least_letters=7, least_count=2).collect()}
    # Only A-Z are lower-cased, so the words with different accented capitals occur once or twice each.
    assert got == {"colours": 4, "thrones": 3, "Écoliers": 2}
    assert spelling.count_words(docs.limit(0)).count() == 0
