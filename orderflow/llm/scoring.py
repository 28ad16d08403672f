"""Scoring texts by the code length of a context-tree-weighting byte model.

A text is read as its lower-cased words, each closed by a space. Each byte is
eight binary decisions. Every decision has a context tree over the ``DEPTH``
bytes before it, whichever words they belong to, and each tree node a
Krichevsky-Trofimov estimate of the decision from its counts. Context-tree
weighting mixes the estimates of all depths, each by how well it (against its
subtree) predicted the training texts. Where a deeper context has not been
seen, the node above it decides.

All bytes of all training texts are counted and every context is kept, in a
Spark table that grows with the corpus. The contexts are dealt into ``BUCKETS``
by their last two bytes. The subtree below these is weighed within one task;
only the nodes above, whose number is bounded, are weighed in one place.

Words are joined to what is known of longer passages. Texts are cut into phrases
of ``PHRASE`` words on average, at places that the words themselves decide, so
copied passages fall into the same phrases. One seen ``c`` times among ``M``
training phrases has probability ``(c - 1) / M``; the counts taken from all
phrases are spent on spelling by the tree. The table of repeated phrases grows
with the corpus, too. Phrases are told apart by 64-bit hashes. A text ends after
a word with the share that end marks have among the training tokens.

``score`` is the log10 probability of a text under this model and
``bits_per_byte`` its code length.

Texts are scored in slices of up to ``SLICE`` bytes. What a slice needs to know is
looked up once per slice, not per text. Words and phrases that make up one in
``FREQUENT`` of their kind are known to all tasks (there are at most
``FREQUENT`` of them); all others are joined. Contexts are asked for and
answered in one row per slice and bucket. These rows and the slices' numbered
words travel as compressed Arrow tables.

Beside it stands a unigram word model with add-half smoothing.

Null texts are scored as empty: just the end mark.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pandas.util import hash_array
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderflow.llm.words import BASE, WordBatch, ascii_words, index_words, segment_sums, slices
from orderflow.session import stage

DEPTH = 6
# Bytes of context above the subtrees that tasks weigh by themselves.
TOP = 2
BUCKETS = 1 << 8
SLICE = 8 << 20
# Bytes of a slice worked on at a time; their arrays take about fifty times as much.
PART = 1 << 19
# Grams gathered before equal ones are added up.
MERGE = 1 << 20
# Distinct grams that a task holds, at most about; then it writes them down and starts anew.
HELD = 1 << 20
# Counts whose log gammas are looked up.
LOOKED_UP = 1 << 16
FREQUENT = 1 << 20
PHRASE = 16
# Words have no white space, so these name no word.
END_TOKEN = "\n"
PHRASE_MARK = "\t"
PHRASES_MARK = "\t\t"
CLOSE = b" "


@dataclass
class CorpusModel:
    grams: DataFrame  # bucket, grams: uses of each byte with the bytes before it, to be added up
    words: DataFrame  # word, uses
    tokens: int
    distinct: int
    phrases: DataFrame  # phrase, times: those seen more than once
    phrase_count: int
    repeats: int  # phrases that had been seen before


def cut_phrases(words: WordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Where the phrases of some texts begin (one more entry), and the hash of each."""
    if not len(words.codes):
        return np.zeros(1, dtype=np.int64), np.zeros(0, dtype=np.int64)
    value = hash_array(np.array(words.words, dtype=object), categorize=False)[words.codes]
    first = np.zeros(len(value) + 1, dtype=bool)
    first[words.starts] = True
    first[1:-1] |= (value[1:] * BASE + value[:-1] >> 40) % PHRASE == 0
    starts = np.flatnonzero(first)
    sizes = np.diff(starts)
    power = np.cumprod(np.full(sizes.max(), BASE, dtype=np.uint64))
    place = np.arange(len(value)) - np.repeat(starts[:-1], sizes)
    return starts, np.add.reduceat(value * power[place], starts[:-1]).view(np.int64)


def spell(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all words, each closed by a space, and each word's number of bytes."""
    return (np.frombuffer(CLOSE.join([*words, b""]), dtype=np.uint8),
            np.fromiter(map(len, words), dtype=np.int64, count=len(words)) + 1)


def byte_grams(words: WordBatch, letters: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every byte of some texts with the ``DEPTH`` bytes before it, and where each word's begin (one more entry).

    The byte is in the lowest place of its number, the one before it in the
    highest, so contexts with the same last bytes are neighbours. Spaces stand
    before a text. ``letters`` and ``sizes`` are what ``spell`` gives for the words.
    """
    offsets = np.cumsum(sizes) - sizes
    starts = np.concatenate([[0], np.cumsum(sizes[words.codes])])
    stream = letters[np.arange(starts[-1]) + np.repeat(offsets[words.codes] - starts[:-1], sizes[words.codes])]
    first = starts[words.starts[:-1]]
    grams = stream.astype(np.int64)
    for back in range(1, DEPTH + 1):
        before = np.concatenate([np.zeros(back, dtype=np.uint8), stream])[:len(stream)]
        for place in range(back):
            before[(first + place)[first + place < len(stream)]] = CLOSE[0]
        grams |= before.astype(np.int64) << 8 * (DEPTH + 1 - back)
    return grams, starts


def log_gamma(x: np.ndarray) -> np.ndarray:
    """Stirling's series, after moving arguments up by 8."""
    shifted = x + 8
    below = np.log(np.prod([x + k for k in range(8)], axis=0)) if x.max(initial=0) < 1e30 else 0
    inverse = 1 / shifted
    series = inverse / 12 - inverse ** 3 / 360 + inverse ** 5 / 1260
    return (shifted - 0.5) * np.log(shifted) - shifted + 0.5 * np.log(2 * np.pi) + series - below


# Log gammas of k + 0.5, and of k + 1 with the estimate's constant.
HALVES = log_gamma(np.arange(LOOKED_UP) + 0.5)
WHOLES = log_gamma(np.arange(LOOKED_UP) + 1.0) + np.log(np.pi)


def block_log(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """The log probability that the Krichevsky-Trofimov estimate gives to so many zeros and ones."""
    many = zeros + ones >= LOOKED_UP
    if not many.any():
        zeros, ones = zeros.astype(np.int64), ones.astype(np.int64)
        return HALVES[zeros] + HALVES[ones] - WHOLES[zeros + ones]
    log = np.empty(len(zeros))
    log[~many] = block_log(zeros[~many], ones[~many])
    zeros, ones = zeros[many], ones[many]
    log[many] = log_gamma(zeros + 0.5) + log_gamma(ones + 0.5) - log_gamma(zeros + ones + 1) - np.log(np.pi)
    return log


def group_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct keys, sorted, and each key's place among them; fast for keys in sorted runs."""
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    first = np.concatenate([[True], keys[1:] != keys[:-1]])[:len(keys)]
    place = np.empty(len(keys), dtype=np.int64)
    place[order] = np.cumsum(first) - 1
    return keys[first], place


def climb(key: np.ndarray, level: int, zeros: np.ndarray, ones: np.ndarray, mixed: np.ndarray, steps: int) -> tuple:
    """Weigh the nodes above some nodes, each step with one byte of context less.

    A key is a context followed by the ``level`` bits decided before. ``mixed`` is
    the weighted log probability of what was seen below a node. Returns these
    arrays for the highest nodes and, per step, every node's parent, the parent's
    share against its subtree and its probability of a one.
    """
    ups = []
    for _ in range(steps):
        unseen = zeros + ones == 0
        key, parent = group_keys(key >> 8 + level << level | key & (1 << level) - 1)
        zeros, ones, below = (np.bincount(parent, v, len(key)) for v in (zeros, ones, mixed))
        own = block_log(zeros, ones)
        mixed = np.logaddexp(own, below) - np.log(2)
        share = np.where(unseen, 1.0, np.exp(own - mixed)[parent] / 2)
        ups.append((parent, share, ((ones + 0.5) / (zeros + ones + 1))[parent]))
    return key, zeros, ones, mixed, ups


def descend(ups: list[tuple], sure: np.ndarray, left: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """What the nodes above give a one, and the weight they leave, from the highest nodes down."""
    for parent, share, one in reversed(ups):
        sure, left = sure[parent] + left[parent] * share * one, left[parent] * (1 - share)
    return sure, left


def deal(grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The order that puts sorted grams into buckets, and where each bucket begins (one more entry)."""
    bucket = ((grams >> 8 * (DEPTH + 1 - TOP)) * 0x9E3779B1 >> 16 & BUCKETS - 1).astype(np.uint8)
    order = np.argsort(bucket, kind="stable")
    return order, np.searchsorted(bucket[order], np.arange(BUCKETS + 1))


def pack(columns: dict | pa.RecordBatch) -> bytes:
    """A compressed Arrow table."""
    batch = pa.RecordBatch.from_pydict(columns) if isinstance(columns, dict) else columns
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, batch.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as writer:
        writer.write_batch(batch)
    return sink.getvalue().to_pybytes()


def unpack(packed: bytes) -> pa.Table:
    return pa.ipc.open_stream(packed).read_all()


def pack_grams(grams: np.ndarray, uses: np.ndarray | None = None) -> dict[str, list]:
    """Sorted grams as a row per bucket. Each gram is given by its distance from the one before."""
    order, starts = deal(grams)
    full = np.flatnonzero(np.diff(starts)).tolist()
    parts = [order[starts[b]:starts[b + 1]] for b in full]
    return {"bucket": full, "grams": [
        pack({"step": np.diff(grams[part], prepend=0)} | ({} if uses is None else {"uses": uses[part]})) for part in parts]}


def unpack_grams(packed: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Grams and their uses, 0 where none were given."""
    table = unpack(packed)
    grams = np.cumsum(table.column("step").to_numpy())
    return grams, table.column("uses").to_numpy() if "uses" in table.column_names else np.zeros(len(grams), dtype=np.int64)


def add_up(held: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct grams, sorted, and the sums of their uses."""
    gram, uses = (np.concatenate(c) for c in zip(*held))
    order = np.argsort(gram, kind="stable")
    gram, uses = gram[order], uses[order]
    first = np.flatnonzero(np.concatenate([[True], gram[1:] != gram[:-1]])[:len(gram)])
    return gram[first], np.add.reduceat(uses, first) if len(first) else uses


def gather(held: list[tuple], grams: np.ndarray, uses: np.ndarray) -> list[tuple]:
    """Hold some more grams, adding up equal ones whenever those held have doubled."""
    held = [*held, (grams, uses)]
    return [add_up(held)] if sum(len(g) for g, _ in held) > max(MERGE, 2 * len(held[0][0])) else held


def gram_parts(words: WordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """``byte_grams`` of a slice's texts, about ``PART`` bytes at a time."""
    letters, sizes = spell(words.words)
    run = np.concatenate([[0], np.cumsum(sizes[words.codes])])[words.starts[1:]] // PART
    cuts = np.concatenate([[0], np.flatnonzero(np.diff(run)) + 1, [len(run)]]).tolist()
    for first, last in zip(cuts, cuts[1:]):
        starts = words.starts[first:last + 1]
        yield byte_grams(WordBatch(words.words, words.codes[starts[0]:starts[-1]], starts - starts[0]), letters, sizes)


def gather_words(held: list[tuple], words: WordBatch) -> list[tuple]:
    """Hold the ``byte_grams`` of a slice's texts, too."""
    for found, _ in gram_parts(words):
        # With counts, distinct numbers are found by sorting, which is faster here.
        held = gather(held, *np.unique(found, return_counts=True))
    return held


def distinct_grams(words: WordBatch) -> tuple[np.ndarray, np.ndarray]:
    """The distinct ``byte_grams`` of a slice's texts, sorted, and their uses."""
    return add_up(gather_words([], words))


def _decisions(gram: np.ndarray, uses: np.ndarray) -> Iterator[tuple]:
    """For each of a byte's eight decisions: its level, each gram's bit and node, and the nodes weighed up to ``TOP``."""
    for level in range(8):
        bit = gram >> 7 - level & 1
        key, node = group_keys(gram >> 8 << level | (gram & 255) >> 8 - level)
        zeros, ones = np.bincount(node, uses * (1 - bit), len(key)), np.bincount(node, uses * bit, len(key))
        own = block_log(zeros, ones)
        top, *weighed, ups = climb(key, level, zeros, ones, own, DEPTH - TOP)
        # The bits decided before, after a one, so that the levels' nodes differ.
        yield bit, node, (ones + 0.5) / (zeros + ones + 1), top >> level << 8 | 1 << level | top & (1 << level) - 1, weighed, ups


def _weigh_subtrees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each bucket's grams added up, and the nodes on top of its subtrees."""
    def weighed(bucket: int, held: list) -> pa.RecordBatch:
        gram, uses = add_up(held)
        nodes = [(top, *counts) for _, _, _, top, counts, _ in _decisions(gram, uses)]
        return pa.RecordBatch.from_pydict({
            "bucket": pa.array([bucket], pa.int32()), "grams": [pack({"step": np.diff(gram, prepend=0), "uses": uses})],
            "nodes": [pack(dict(zip(("node", "zeros", "ones", "mixed"), map(np.concatenate, zip(*nodes)))))]})

    held, bucket = [], None
    for batch in batches:
        for at, packed in zip(batch.column("bucket").to_pylist(), batch.column("grams")):
            if held and at != bucket:
                yield weighed(bucket, held)
                held = []
            bucket = at
            held = gather(held, *unpack_grams(packed.as_buffer()))
    if held:
        yield weighed(bucket, held)


def context_logs(counted: DataFrame, asked: DataFrame) -> DataFrame:
    """Answer packed grams, ``slice, bucket, grams``, with ``slice, bucket, logs``.

    A log is the log10 probability of the gram's byte after its context, given all ``counted`` grams.
    """
    # Contexts that were never counted have their place in the tree, too.
    trees = stage(counted.select("bucket", "grams").union(asked.select("bucket", "grams")).repartition("bucket")
                  .sortWithinPartitions("bucket").mapInArrow(_weigh_subtrees, "bucket int, grams binary, nodes binary"), "contexts")
    # At most one node per pair of bytes and decision, however large the corpus is.
    tops = [unpack(r.nodes) for r in trees.select("nodes").collect()]
    nodes = pa.concat_tables(tops).sort_by("node") if tops else pa.table({c: np.zeros(0) for c in ("node", "zeros", "ones", "mixed")})
    node, *counts = (nodes.column(c).to_numpy() for c in nodes.column_names)
    node = node.astype(np.int64)
    sure, left = np.zeros(len(node)), np.ones(len(node))
    depth = np.frexp(node & 255)[1] - 1
    for level in range(8):
        at = np.flatnonzero(depth == level)
        key = node[at] >> 8 << level | node[at] & (1 << level) - 1
        root, *_, ups = climb(key, level, *(c[at] for c in counts), TOP)
        sure[at], left[at] = descend(ups, np.zeros(len(root)), np.ones(len(root)))
    shared = counted.sparkSession.sparkContext.broadcast((node, sure, left))

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, sure, left = shared.value
        for batch in batches:
            for number, bucket, packed in zip(*(batch.column(c) for c in ("slice", "bucket", "grams"))):
                gram, uses = unpack_grams(packed.as_buffer())
                if number.is_valid:
                    yield pa.RecordBatch.from_pydict({"slice": pa.array([number.as_py()], pa.int64()), "bucket": pa.array(
                        [bucket.as_py()], pa.int32()), "logs": [pack({"log": log[np.searchsorted(known, gram)]})]})
                    continue
                known, log = gram, np.zeros(len(gram), dtype=np.float32)
                for bit, leaf, own, top, _, ups in _decisions(gram, uses):
                    at = np.searchsorted(node, top)
                    given, rest = descend(ups, sure[at], left[at])
                    one = np.clip(given + rest * own, 1e-12, 1 - 1e-12)[leaf]
                    log += np.log10(np.where(bit == 1, one, 1 - one))

    # A bucket's tree comes before what slices ask of it.
    both = trees.select(F.lit(None).cast("long").alias("slice"), "bucket", "grams").union(asked.select("slice", "bucket", "grams"))
    return both.repartition("bucket").sortWithinPartitions("bucket", F.col("slice").asc_nulls_first()).mapInArrow(
        predict, "slice long, bucket int, logs binary")


def _rows(schema: pa.Schema, **columns) -> pa.RecordBatch:
    """A batch of ``schema`` with nulls in the columns that are not given."""
    size = len(next(iter(columns.values())))
    return pa.RecordBatch.from_arrays(
        [pa.nulls(size, f.type) if f.name not in columns else pa.array(columns[f.name], f.type)
         if not isinstance(columns[f.name], pa.Array) else columns[f.name] for f in schema], schema=schema)


def _as_text(words: list[bytes]) -> pa.Array:
    return pa.array(words, pa.binary()).cast(pa.string())


COUNTS = pa.schema([("word", pa.string()), ("code", pa.int64()), ("times", pa.int64()), ("bucket", pa.int32()), ("grams", pa.binary())])
ASKED = pa.schema([("slice", pa.int64()), ("word", pa.string()), ("code", pa.int64()), ("bucket", pa.int32()), ("grams", pa.binary()),
                   ("texts", pa.list_(pa.binary()))])


def _count_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held: list[tuple] = []
    for batch in batches:
        for part in slices(batch, "text", SLICE):
            words = index_words(part.column("text").to_pylist(), ascii_words)
            uses = np.bincount(words.codes, minlength=len(words.words))
            yield _rows(COUNTS, word=_as_text([*words.words, END_TOKEN.encode()]), times=np.append(uses, part.num_rows))
            phrases, times = np.unique(cut_phrases(words)[1], return_counts=True)
            yield _rows(COUNTS, word=pa.repeat(PHRASE_MARK, len(phrases)), code=phrases, times=times)
            yield _rows(COUNTS, word=[PHRASES_MARK], times=[times.sum()])
            held = gather_words(held, words)
            if sum(len(grams) for grams, _ in held) > HELD:
                yield _rows(COUNTS, **pack_grams(*add_up(held)))
                held = []
    if held:
        yield _rows(COUNTS, **pack_grams(*add_up(held)))


def learn_corpus(docs: DataFrame, text_col: str = "text") -> CorpusModel:
    """Count the words, phrases and byte contexts of all texts."""
    found = stage(docs.select(F.col(f"`{text_col}`").alias("text")).mapInArrow(
        _count_texts, "word string, code long, times long, bucket int, grams binary"), "corpus_counts")
    counts = stage(found.filter("word IS NOT NULL").groupBy("word", "code").agg(F.sum("times").alias("uses"))
                   .filter((F.col("word") != PHRASE_MARK) | (F.col("uses") > 1)), "corpus_counts")
    words = counts.filter(~F.col("word").isin(PHRASE_MARK, PHRASES_MARK)).select("word", "uses")
    phrases = counts.filter(F.col("word") == PHRASE_MARK).select(F.col("code").alias("phrase"), F.col("uses").alias("times"))
    phrase_count = counts.filter(F.col("word") == PHRASES_MARK).agg(F.sum("uses")).first()[0] or 0
    repeats = phrases.agg(F.sum(F.col("times") - 1)).first()[0] or 0
    tokens = words.agg(F.sum("uses"), F.count("*")).first()
    return CorpusModel(found.filter("word IS NULL").select("bucket", "grams"), words, tokens[0] or 0, tokens[1],
                       phrases, phrase_count, repeats)


def score_documents(docs: DataFrame, model: CorpusModel, text_col: str = "text") -> DataFrame:
    """Add ``n_tokens, n_known, base_score, score`` and ``bits_per_byte`` to every row.

    Columns of these names are replaced. Scores are log10 probabilities.
    """
    names = ["n_tokens", "n_known", "base_score", "score", "bits_per_byte"]
    docs = docs.drop(*names)
    others = [c for c in docs.columns if c != text_col]
    common = model.words.filter((F.col("uses") * FREQUENT >= model.tokens) | (F.col("word") == END_TOKEN)).toArrow()
    frequent = dict(zip([w.encode() for w in common.column("word").to_pylist()], common.column("uses").to_pylist()))
    often = model.phrases.filter(F.col("times") * FREQUENT >= model.phrase_count).toArrow()
    often = dict(zip(often.column("phrase").to_pylist(), often.column("times").to_pylist()))
    shared = docs.sparkSession.sparkContext.broadcast((frequent, often))

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The texts in slices, and the words, phrases and grams that each slice has to look up."""
        frequent, often = shared.value
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            for part in slices(batch, "text", SLICE):
                words = index_words(part.column("text").to_pylist(), ascii_words)
                rare = [w for w in words.words if w not in frequent]
                phrases = [p for p in np.unique(cut_phrases(words)[1]).tolist() if p not in often]
                grams, _ = distinct_grams(words)
                texts = [pack({"doc": part.column("doc"), "words": words.lengths()}), pack({"word": pa.array(words.words, pa.binary())}),
                         pack({"code": words.codes.astype(np.int32)}), pack({"step": np.diff(grams, prepend=0)})]
                for columns in ({"texts": [texts]}, {"word": _as_text(rare), "code": np.zeros(len(rare), dtype=np.int64)},
                                {"word": pa.repeat(PHRASE_MARK, len(phrases)), "code": phrases}, pack_grams(grams)):
                    yield _rows(ASKED, slice=np.full(len(next(iter(columns.values()))), number), **columns)
                number += 1

    source = docs.select(F.struct(*[F.col(f"`{c}`") for c in others]).alias("doc"), F.col(f"`{text_col}`").alias("text"))
    kind = source.schema["doc"].dataType.simpleString()
    parts = stage(source.mapInArrow(
        ask, "slice long, word string, code long, bucket int, grams binary, texts array<binary>"), "text_slices")
    logs = context_logs(model.grams, parts.filter("bucket IS NOT NULL").select("slice", "bucket", "grams"))
    known = model.words.select("word", F.lit(0).cast("long").alias("code"), "uses").union(
        model.phrases.select(F.lit(PHRASE_MARK), "phrase", "times"))
    answers = parts.filter("word IS NOT NULL").select("slice", "word", "code").join(known, ["word", "code"]).select(
        F.col("slice").alias("asker"), "word", "code", "uses", F.lit(None).cast("int").alias("bucket"),
        F.lit(None).cast("binary").alias("logs")).union(
        logs.select("slice", F.lit(None), F.lit(None), F.lit(None), "bucket", "logs"))

    end = frequent.get(END_TOKEN.encode(), 0)
    scale = float(np.log10(model.tokens + 0.5 * (model.distinct + 1)))
    stop = max(end - 0.5, 0.5) / max(model.tokens, 1)
    total = max(model.phrase_count, 1)
    spare = 1 - model.repeats / total

    def score(texts: pa.Table, answers: pa.Table) -> pa.Table:
        frequent, often = shared.value
        rows, distinct, codes, steps = (unpack(packed.as_buffer()) for packed in texts.column("texts")[0])
        lengths = rows.column("words").to_numpy()
        words = WordBatch(distinct.column("word").to_pylist(), codes.column("code").to_numpy(), np.concatenate([[0], np.cumsum(lengths)]))
        counts = answers.filter(pc.is_valid(answers.column("word")))
        is_phrase = pc.equal(counts.column("word"), PHRASE_MARK)
        rare, repeated = counts.filter(pc.invert(is_phrase)), counts.filter(is_phrase)
        rare = dict(zip([w.encode() for w in rare.column("word").to_pylist()], rare.column("uses").to_pylist()))
        repeated = dict(zip(repeated.column("code").to_pylist(), repeated.column("uses").to_pylist()))
        uses = np.array([frequent.get(w) or rare.get(w, 0) for w in words.words], dtype=np.float64)

        gram = np.cumsum(steps.column("step").to_numpy())
        log = np.zeros(len(gram), dtype=np.float32)
        if len(gram):
            # The answers are in the order in which the grams were asked for.
            logs = answers.filter(pc.is_valid(answers.column("bucket"))).sort_by("bucket").column("logs")
            log[deal(gram)[0]] = np.concatenate([unpack(answer.as_buffer()).column("log").to_numpy() for answer in logs])
        places = pd.Index(gram)
        # A word is spelt by the tree, and is not the end.
        spelt = np.concatenate([segment_sums(log[places.get_indexer(found)], starts) for found, starts in gram_parts(words)])
        begins, phrases = cut_phrases(words)
        plain = segment_sums(spelt + np.log10(1 - stop), begins) + np.log10(spare)
        seen = np.array([often.get(p) or repeated.get(p, 1) for p in phrases.tolist()], dtype=np.float64)
        passages = np.where(seen > 1, np.log10(np.maximum(seen - 1, 1) / total + 10 ** plain), plain)
        scores = segment_sums(passages, np.searchsorted(begins, words.starts)) + np.log10(stop)
        sizes = np.fromiter(map(len, words.words), dtype=np.int64, count=len(uses)) + 1
        return pa.table({
            "doc": rows.column("doc"), "n_tokens": lengths + 1,
            "n_known": segment_sums((uses > 0)[words.codes], words.starts).astype(np.int64) + int(end > 0),
            "base_score": segment_sums(np.log10(uses + 0.5)[words.codes], words.starts) + np.log10(end + 0.5) - (lengths + 1) * scale,
            "score": scores, "bits_per_byte": -scores * np.log2(10) / (segment_sums(sizes[words.codes], words.starts) + 1)})

    texts = parts.filter("texts IS NOT NULL").select("slice", "texts")
    scored = texts.groupBy("slice").cogroup(answers.groupBy("asker")).applyInArrow(
        score, f"doc {kind}, n_tokens long, n_known long, base_score double, score double, bits_per_byte double")
    return scored.select("doc.*", *names)
