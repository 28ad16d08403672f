"""Text operators against brute force, exact round trips and held-out labels, on made-up rows."""

import math
import random
import tracemalloc
from collections import Counter
from dataclasses import replace
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from orderflow.llm import language, mixing, near_duplicates, quality, scoring, sentence_pieces, sharding
from orderflow.llm.merges import MergeVocabulary
from orderflow.llm.pieces import BYTES_SCORE, PieceVocabulary
from orderflow.llm.queries import piece_model
from orderflow.llm.words import ascii_words, index_words

SCHEMA = "doc_id long, text string, lang string, source string, score double, slot string"
ODD = ["", " \n\t", None, "a", "▁ ▁▁", "naïve  café\r\n\x00   漢字 🙂", "x" * 3000, " lead and trail ", "123 456"]


def made_up_docs(seed=1, n=60):
    """Invented words, with copies, near copies, odd texts, nulls and repeated rows."""
    draw = random.Random(seed)
    words = ["".join(draw.choices("abcdefgh", k=draw.randint(2, 6))) for _ in range(300)]
    texts = [" ".join(draw.choices(words, k=draw.randint(5, 60))) for _ in range(n)]
    texts += [t.upper() for t in texts[:5]]
    for t in texts[:12]:
        w = t.split()
        w[draw.randrange(len(w))] = "changed"
        texts.append(" ".join(w))
    rows = [(i, t, "xx", f"s{i % 4}" if i % 7 else None, 1.5, "theirs") for i, t in enumerate(texts + ODD)]
    return rows + rows[:3] + [(None, texts[0], None, None, None, None), (None, None, None, None, None, None)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(made_up_docs(), SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def classes_by_brute_force(rows, n, share):
    sets, root = [], list(range(len(rows)))
    for _, text, *_ in rows:
        w = (text or "").encode().lower().split()
        sets.append({tuple(w[i:i + n]) for i in range(max(1, len(w) - n + 1))} if w else set())

    def find(x):
        return x if root[x] == x else find(root[x])

    for a in range(len(rows)):
        for b in range(a):
            common = len(sets[a] & sets[b])
            if common and 100 * common >= share * len(sets[a] | sets[b]):
                root[find(a)] = find(b)
    least = {}
    for a, row in enumerate(rows):
        if row[0] is not None:
            least[find(a)] = min(row[0], least.get(find(a), row[0]))
    return Counter((row[0], len(sets[a]), least.get(find(a))) for a, row in enumerate(rows))


@pytest.mark.parametrize("n, share", [(4, 85), (5, 80), (2, 50)])
def test_near_duplicate_classes(docs, n, share):
    got = Counter(tuple(r) for r in near_duplicates.near_duplicate_classes(docs, n=n, share=share).collect())
    assert got == classes_by_brute_force(made_up_docs(), n, share)


def test_one_document_of_each_class_stays(docs, none):
    kept = near_duplicates.drop_near_duplicates(docs)
    again = classes_by_brute_force([tuple(r) for r in kept.collect()], 5, 80)
    assert all(i == least for i, size, least in again if size)
    assert kept.columns == docs.columns
    assert near_duplicates.drop_near_duplicates(none).count() == 0


def test_pieces_decode_exactly(docs, none):
    coded = sentence_pieces.decode_pieces(sentence_pieces.encode_pieces(docs, piece_model()), piece_model())
    rows = coded.collect()
    assert all(r.text == r.decoded for r in rows)
    assert all((r.text is None) == (r.piece_ids is None) for r in rows)
    checked = sentence_pieces.encode_pieces(docs, piece_model(), exact_col="score").collect()
    assert all(r.score is True for r in checked)
    assert sorted(str(r.piece_ids) for r in checked) == sorted(str(r.piece_ids) for r in rows)
    assert sentence_pieces.encode_pieces(none, piece_model()).count() == 0


def test_segmentation_is_the_best_and_likelihood_the_sum():
    pieces = [b" a", b"a", b"b", b"ab", b"ba", b" ab", b"aba", b" "]
    scores = [-3.0, -2.5, -2.0, -4.0, -3.5, -6.0, -5.5, -1.0]
    vocabulary = PieceVocabulary(pieces, list(range(300, 308)), scores, list(range(256)))
    share = np.concatenate([[0], np.exp(scores)])[:, None]

    def segmentations(word):
        if not word:
            yield 0.0
        for piece, score in zip(pieces, scores):
            if word.startswith(piece):
                yield from (score + rest for rest in segmentations(word[len(piece):]))

    words = [b" " + bytes(random.Random(i).choices(b"ab", k=i % 9)) for i in range(60)]
    ids, starts = vocabulary.encode(words)
    value = dict(zip(range(300, 308), scores))
    logs = vocabulary.log_likelihoods(words, share)[:, 0]
    for i, word in enumerate(words):
        ways = list(segmentations(word))
        assert math.isclose(sum(value[t] for t in ids[starts[i]:starts[i + 1]].tolist()), max(ways))
        assert math.isclose(logs[i], math.log(sum(map(math.exp, ways))), rel_tol=1e-6)
        assert vocabulary._encode_long(word).tolist() == ids[starts[i]:starts[i + 1]].tolist()
    assert vocabulary.encode([b" c"])[0].tolist() == [307, ord("c")] and BYTES_SCORE < min(scores)


def test_the_automaton_of_a_large_vocabulary_is_small():
    move, longest, _ = PieceVocabulary.load(piece_model()).automaton
    assert move.shape == (len(longest), 256) and move.nbytes < 32 << 20
    assert int(move.max()) == len(longest) - 1


def test_languages_are_told_apart(spark, none):
    draw = random.Random(3)
    syllables = {"one": ["the", "ing", "er"], "two": ["sch", "ung", "zu"]}
    rows = [(i, " ".join("".join(draw.choices(syllables[lang], k=2)) for _ in range(8)), lang)
            for i in range(60) for lang in ("one", "two")]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.learn_languages(df.filter("doc_id < 30"), piece_model())
    found = language.identify_language(df.filter("doc_id >= 30"), model).collect()
    assert all(r.lang_pred == r.lang and 0.5 <= r.lang_score <= 1 for r in found)
    odd = spark.createDataFrame([(t,) for t in ODD], "text string")
    for r in language.identify_language(odd, model).collect():
        assert (r.lang_pred == "und") == (not any(map(str.isalpha, r.text or "")))
    unlearned = language.learn_languages(none, piece_model())
    assert {r.lang_pred for r in language.identify_language(odd, unlearned).collect()} == {"und"}


def test_quality_on_held_out_rows(spark, docs, none):
    draw = random.Random(4)
    rows = []
    for i in range(400):
        words = ["".join(draw.choices("aeiours", k=4)) for _ in range(30)]
        rows.append((i, " ".join(words) if i % 2 else " ".join(w.upper() + "!!" for w in words), i % 2))
    df = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    model = quality.fit_quality(df.filter("doc_id < 300").select("doc_id", "text"), df.select("doc_id", "quality"))
    held = quality.score_quality(df.filter("doc_id >= 300"), model).collect()
    assert sum((r.quality_score >= 0.5) == r.quality for r in held) >= 0.95 * len(held)
    assert all(0 <= r.quality_score <= 1 for r in quality.score_quality(docs, model).collect())
    empty = quality.fit_quality(none, spark.createDataFrame([], "doc_id long, quality int"))
    assert {r.quality_score for r in quality.score_quality(docs, empty).collect()} == {0.5}


def test_word_vectors_come_from_all_neighbours(spark, docs, none, monkeypatch):
    monkeypatch.setattr(quality, "PLACES", 7)
    index, want = quality.index_vectors(), np.zeros((quality.SLOTS, quality.DIMENSIONS))
    for _, text, *_ in made_up_docs():
        words = quality.word_slots(quality.cased_words(text or ""))
        for i, slots in enumerate(words):
            for j in {i - 2, i - 1, i + 1, i + 2} & set(range(len(words))):
                for slot in slots:
                    want[slot] += index[words[j]].sum(axis=0)
    want /= np.maximum(np.linalg.norm(want, axis=1, keepdims=True), 1e-12)
    assert np.allclose(quality.learn_vectors(docs), want, atol=1e-6)
    sums = np.zeros((quality.SLOTS, quality.DIMENSIONS))
    quality.add_neighbours(next(quality.word_batches(iter([pa.RecordBatch.from_pydict(
        {"text": [text for _, text, *_ in made_up_docs()]})]))), index, sums)
    assert np.allclose(sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-12), want)
    assert not quality.learn_vectors(none).any()


def test_words_without_labels_have_vectors_and_one_class_gives_its_share(spark):
    # Made-up texts; "zebra" stands in unlabelled ones only.
    rows = [(i, f"plain words number {i % 7}") for i in range(40)] + [(100 + i, "a zebra crossing") for i in range(20)]
    model = quality.fit_quality(spark.createDataFrame(rows, "doc_id long, text string"),
                                spark.createDataFrame([(i, 1) for i in range(40)], "doc_id long, quality int"))
    own, _ = quality.word_slots([b"zebra"])[0]
    assert math.isclose(np.linalg.norm(model.vectors[own]), 1, rel_tol=1e-5)
    scored = quality.score_quality(spark.createDataFrame(rows, "doc_id long, text string"), model).collect()
    assert all(r.quality_score > 0.9 for r in scored if r.doc_id < 100)


def test_scores_add_up_over_words(spark, docs, none):
    model = scoring.learn_corpus(docs)
    tokens = Counter()
    for _, text, *_ in made_up_docs():
        tokens.update([*(text or "").encode().lower().split(), "end"])
    total = sum(tokens.values())
    assert (model.tokens, model.distinct) == (total, len(tokens))
    rows = scoring.score_documents(docs, model).collect()
    assert len(rows) == len(made_up_docs())
    plain = Counter((r.doc_id, r.n_tokens, r.n_known, round(r.base_score, 6)) for r in rows)
    want = Counter()
    for i, text, *_ in made_up_docs():
        words = [*(text or "").encode().lower().split(), "end"]
        want[i, len(words), len(words), round(sum(
            math.log10((tokens[w] + 0.5) / (total + 0.5 * (len(tokens) + 1))) for w in words), 6)] += 1
    assert plain == want
    assert all(math.isfinite(r.score) and r.score < 0 for r in rows)
    unlearned = scoring.score_documents(docs, scoring.learn_corpus(none)).collect()
    assert all(math.isfinite(r.score) and r.n_known == 0 for r in unlearned)


def test_phrases_are_looked_up_alike_in_tasks_and_by_join(spark, docs, monkeypatch):
    model = scoring.learn_corpus(docs)
    assert model.phrases.count() > 10

    def scores():
        return sorted((r.doc_id or -1, r.n_known, round(r.base_score, 6), round(r.score, 6))
                      for r in scoring.score_documents(docs, model).collect())

    near = scores()
    monkeypatch.setattr(scoring, "FREQUENT", 30)
    assert model.phrases.filter(f"times * 30 < {model.phrase_count}").count() > 0
    assert scores() == near


def test_phrase_probabilities_against_plain_counts(spark, docs):
    """A text of one phrase has the phrase's own probability plus the share left for spelling it in words."""
    model = scoring.learn_corpus(docs)
    plain = replace(model, phrases=model.phrases.limit(0), repeats=0)
    words = scoring.score_documents(docs, plain).select("doc_id", F.col("score").alias("by_words"))
    texts = dict((r[0], r[1]) for r in made_up_docs())
    counts = Counter()
    for _, text, *_ in made_up_docs():
        counts.update(scoring.cut_phrases(index_words([text], ascii_words))[1].tolist())
    total, spare = sum(counts.values()), len(counts) / sum(counts.values())
    assert (model.phrase_count, model.repeats) == (total, total - len(counts))
    checked = 0
    for r in scoring.score_documents(docs, model).join(words, "doc_id").collect():
        phrases = scoring.cut_phrases(index_words([texts[r.doc_id]], ascii_words))[1].tolist()
        if len(phrases) == 1:
            end = math.log10((len(made_up_docs()) - 0.5) / model.tokens)
            want = math.log10((counts[phrases[0]] - 1) / total + spare * 10 ** (r.by_words - end)) + end
            assert math.isclose(r.score, want, abs_tol=1e-6)
            checked += 1
    assert checked > 3


def context_tree(texts):
    """Weigh a context tree by plain recursion; gives the log10 probability of a byte after the bytes before it."""
    counts, below = Counter(), {}
    for text in texts:
        data = b" " * scoring.DEPTH + b"".join(w + b" " for w in (text or "").encode().lower().split())
        for i in range(scoring.DEPTH, len(data)):
            for level in range(8):
                before = data[i] >> 8 - level | 1 << level
                for depth in range(scoring.DEPTH + 1):
                    counts[data[i - depth:i], before, data[i] >> 7 - level & 1] += 1
                    if depth:
                        below.setdefault((data[i - depth + 1:i], before), set()).add(data[i - depth:i])

    def own(context, before):
        zeros, ones = counts[context, before, 0], counts[context, before, 1]
        return (math.lgamma(zeros + 0.5) + math.lgamma(ones + 0.5) - math.lgamma(zeros + ones + 1) - math.log(math.pi),
                (ones + 0.5) / (zeros + ones + 1), zeros + ones)

    @cache
    def mixed(context, before):
        if len(context) == scoring.DEPTH:
            return own(context, before)[0]
        return np.logaddexp(own(context, before)[0], sum(mixed(c, before) for c in below.get((context, before), ()))) - math.log(2)

    def log(context, byte):
        total = 0.0
        for level in range(8):
            before, one, left = byte >> 8 - level | 1 << level, 0.0, 1.0
            for depth in range(scoring.DEPTH + 1):
                node = context[len(context) - depth:]
                block, next_one, _ = own(node, before)
                deeper = depth < scoring.DEPTH and own(context[len(context) - depth - 1:], before)[2] > 0
                share = math.exp(block - mixed(node, before)) / 2 if deeper else 1.0
                one, left = one + left * share * next_one, left * (1 - share)
            total += math.log10(one if byte >> 7 - level & 1 else 1 - one)
        return total

    return log


def test_every_byte_is_predicted_from_whole_texts(spark, docs):
    texts = {r[0]: r[1] for r in made_up_docs()[:70]}
    # Made up: the words of a learned text in another order, and words of other letters.
    texts |= {1000: " ".join(sorted(texts[1].split())), 1001: "quite other words"}
    model = replace(scoring.learn_corpus(docs), repeats=0)
    model = replace(model, phrases=model.phrases.limit(0))
    log = context_tree([r[1] for r in made_up_docs()])
    stop = (len(made_up_docs()) - 0.5) / model.tokens
    found = {r.doc_id: r.score for r in scoring.score_documents(
        spark.createDataFrame(list(texts.items()), "doc_id long, text string"), model).collect()}
    for i in (0, 1, 40, 69, 1000, 1001):
        words = texts[i].encode().lower().split()
        data = b" " * scoring.DEPTH + b"".join(w + b" " for w in words)
        want = sum(log(data[k - scoring.DEPTH:k], data[k]) for k in range(scoring.DEPTH, len(data)))
        assert math.isclose(found[i], want + len(words) * math.log10(1 - stop) + math.log10(stop), rel_tol=1e-5)
    assert found[1] > found[1000] + 1


def test_counting_holds_a_bounded_part_of_the_text():
    draw = random.Random(8)
    # Made-up texts of 2000 bytes.
    texts = ["".join(draw.choices("abcdefgh ", k=2000)) for _ in range(10_000)]
    batch, uses = pa.RecordBatch.from_pydict({"text": texts}), 0
    tracemalloc.start()
    try:
        for rows in scoring._count_texts(iter([batch])):
            for packed in rows.column("grams").drop_null():
                uses += int(scoring.unpack_grams(packed.as_buffer())[1].sum())
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert uses == sum(len(w) + 1 for text in texts for w in text.split())
    assert peak < 500 << 20


def test_block_log_is_exact_for_few_and_many():
    zeros = np.array([0.0, 0, 3, 70_000, 5, 65_535])
    ones = np.array([0.0, 1, 4, 2, 10_000_000, 1])
    want = [math.lgamma(a + 0.5) + math.lgamma(b + 0.5) - math.lgamma(a + b + 1) - math.log(math.pi) for a, b in zip(zeros, ones)]
    assert np.allclose(scoring.block_log(zeros, ones), want, atol=1e-6)


def test_byte_model_is_a_distribution(spark, docs):
    contexts = [b"      ", b"change", b"anged ", b"xxxxxx", b"zq\xc3\xa9 w", b"\xff\xfe\xfd\xfc\xfb\x7f"]
    grams = np.unique([sum(c << 8 * (k + 1) for k, c in enumerate(context)) + byte for context in contexts for byte in range(256)])
    asked = [(0, b, bytes(g)) for b, g in zip(*scoring.pack_grams(grams).values())]
    logs = scoring.context_logs(scoring.learn_corpus(docs).grams, spark.createDataFrame(asked, "slice long, bucket int, grams binary"))
    given = {r.bucket: scoring.unpack(r.logs).column("log").to_numpy() for r in logs.collect()}
    total = Counter()
    for _, bucket, packed in asked:
        for gram, log in zip(scoring.unpack_grams(packed)[0].tolist(), given[bucket].tolist()):
            total[gram >> 8] += 10 ** log
    assert len(total) == len(contexts) and np.allclose(list(total.values()), 1, atol=1e-4)


def test_shards_are_even_and_gapless(docs, none):
    rows = sharding.shuffle_into_shards(docs, 5, bucket_bytes=1000).collect()
    assert Counter((r.doc_id, r.text) for r in rows) == Counter((r[0], r[1]) for r in made_up_docs())
    slots = [sorted(r.slot for r in rows if r.shard == s) for s in range(5)]
    assert all(s == list(range(len(s))) for s in slots)
    assert max(map(len, slots)) - min(map(len, slots)) <= 1
    assert [r.doc_id for r in sorted(rows, key=lambda r: (r.shard, r.slot))] != sorted(
        (r.doc_id for r in rows), key=lambda i: -1 if i is None else i)
    assert sharding.shuffle_into_shards(none, 5).count() == 0


def test_mix_meets_its_targets(docs, none):
    rows = mixing.mix_sources(docs, [5, 2, 1], 1.5, 2.0).collect()
    taken, target = Counter(), {}
    for r in rows:
        assert 0 <= r.taken <= 2 * r.size * r.copies
        taken[r.source] += r.taken
        target[r.source] = r.target
    assert len(target) == 5
    assert all(abs(taken[s] - target[s]) <= 1 for s in target)
    words = sum(r.size * r.copies for r in rows)
    assert math.isclose(sum(target.values()), 1.5 * words)
    again = mixing.mix_sources(docs.repartition(2), [5, 2, 1], 1.5, 2.0).collect()
    assert Counter(map(tuple, rows)) == Counter(map(tuple, again))
    mixed = mixing.mixed_documents(docs, mixing.mix_sources(docs, [5, 2, 1], 1.5, 2.0))
    assert mixed.columns == docs.columns and max(Counter(r.doc_id for r in mixed.collect() if r.doc_id and r.doc_id > 3).values()) <= 2
    assert mixing.mix_sources(none, [5, 2, 1], 1.5, 2.0).count() == 0


def test_every_stretch_of_the_mix_holds_the_target_shares(spark):
    # Made-up texts of ten words from three sources.
    rows = [(i, " ".join(f"w{i}x{k}" for k in range(10)), "aabbbbbbcc"[i % 10]) for i in range(3000)]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(4)
    mix = mixing.mix_sources(df, [5, 2, 1], 1.0, 2.0)
    share = {r.source: r.target / 30_000 for r in mix.select("source", "target").distinct().collect()}
    mixed = mixing.mixed_documents(df, mix, position_col="at").collect()
    assert [r["at"] for r in mixed] == sorted(r["at"] for r in mixed)
    assert Counter(r.doc_id for r in mixed) == Counter(
        {r.id: round(r.taken / r.size) for r in mix.collect() if round(r.taken / r.size)})
    for start in range(0, len(mixed) - 200, 200):
        found = Counter(r.source for r in mixed[start:start + 200])
        assert all(abs(found[s] / 200 - share[s]) < 0.04 for s in share)
    plain = mixing.mixed_documents(df, mix).collect()
    assert [r.doc_id for r in plain] == [r.doc_id for r in mixed]


def test_piece_ids_are_those_of_the_vocabulary():
    from sentencepiece import SentencePieceProcessor

    draw = random.Random(6)
    # Made-up texts: ordinary words, joined and cut ones, runs of spaces and rare characters.
    words = ("published the results of their international understanding in London, however; ressources naïve "
             "aaaaaaaa 12345 don't Straße слово 漢字 🙂 \t \n x=[1,2] HTTPServer thethethe").split(" ")
    texts = [" ".join(draw.choices(words, k=12)) for _ in range(300)] + [t for t in ODD if t is not None and "▁" not in t]
    texts += ["".join(draw.choices(words, k=8)) for _ in range(300)] + ["a" + " " * n + "b" for n in range(70)]
    texts += [" " * n for n in range(70)] + ["".join(draw.choices("abcdeinorst", k=1500)) for _ in range(3)]
    model = SentencePieceProcessor(model_file=piece_model())
    found = sentence_pieces.encode_texts(pa.array(texts), MergeVocabulary.load(piece_model())).to_pylist()
    assert found == [model.encode(t) for t in texts]
