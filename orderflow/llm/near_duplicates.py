"""Classes of documents whose word n-grams overlap, by a prefix-filtered Jaccard join.

A text is the set of its distinct n-grams of lower-cased words. Two texts link
if their sets' intersection is at least ``share`` percent of their union, and
classes are the components of those links.

1. Texts with the same words are one form, so copies are never compared.
2. N-grams are ordered rare first, by how often their hash bucket occurs in all
   texts. Two sets that link share an n-gram among the first
   ``size - ceil(share * size) + 1`` of each: only these prefixes are joined.
3. Forms that share a prefix n-gram are compared by length, by the position of
   that n-gram, and by a suffix bound: the parities of n-gram counts in hashed
   cells differ in no more cells than the sets differ in n-grams.
4. Each form is first linked to its closest match in a list; those links are
   verified on the whole sets and joined to components. Only pairs that are
   then still in different components are verified as well, each once. A group
   of n near copies thus costs about n comparisons of whole sets, not n * n,
   and no link between components is missed.

Null and empty texts, and texts without words, have no n-grams and link with
nothing. A text of fewer than n words has one n-gram, all its words. Repeated
rows are copies like any other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderflow.llm.columns import spare_name
from orderflow.llm.components import connected_components
from orderflow.llm.groups import sorted_groups
from orderflow.llm.words import hashed_words, slices
from orderflow.session import stage

# Hash buckets that n-grams are counted in, to order them.
BUCKETS = 1 << 18
# Forms of a list compared in one task.
LIST_ROWS = 1024
# Cells of the parity sketch per n-gram of a set, at least.
CELLS = 2
# Text hashed at once; its arrays take about forty times as much.
CHUNK = 1 << 20
# Row keys that are broadcast, at most; more are joined by a shuffle.
BROADCAST_KEYS = 1_000_000
MIX = np.uint64(0x9E3779B97F4A7C15)


class Sets:
    """The distinct n-grams of some texts, as sorted 64-bit hashes, and 128-bit hashes of their forms."""

    def __init__(self, texts: pa.StringArray, n: int):
        words, starts = hashed_words(texts)
        length = np.diff(starts)
        text = np.repeat(np.arange(len(length)), length)
        place = np.arange(len(text)) - starts[text]
        self.form = np.zeros((len(length), 2), dtype=np.int64)
        filled = np.flatnonzero(length)
        if filled.size:
            for k in range(2):
                mixed = mix(words ^ mix(place.astype(np.uint64) * MIX + np.uint64(k + 1)))
                self.form[filled, k] = np.add.reduceat(mixed, starts[filled]).view(np.int64)
        # A window per word that has n - 1 more behind it; of a short text only the first, over all its words.
        size = np.minimum(length[text], n)
        begin = np.flatnonzero((place + size <= length[text]) & ((place == 0) | (length[text] >= n)))
        gram = size[begin].astype(np.uint64)
        for k in range(n):
            word = words[np.minimum(begin + k, len(words) - 1)]
            gram = np.where(k < size[begin], mix(gram ^ word), gram)
        windows = np.searchsorted(begin, starts)
        self.sets = [distinct(gram[a:b]) for a, b in zip(windows.tolist(), windows[1:].tolist())]
        self.sizes = np.fromiter(map(len, self.sets), dtype=np.int64, count=len(self.sets))

    def fresh(self, seen: set[tuple[int, int]]) -> list[int]:
        """Texts with words whose form is not in ``seen`` yet; adds them."""
        new = []
        for i, form in enumerate(map(tuple, self.form.tolist())):
            if self.sizes[i] and form not in seen:
                seen.add(form)
                new.append(i)
        return new


def distinct(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return values[np.append(True, values[1:] != values[:-1])] if len(values) else values


def mix(values: np.ndarray) -> np.ndarray:
    values = values * MIX
    values = (values ^ (values >> np.uint64(29))) * MIX
    return values ^ (values >> np.uint64(32))


def bucket_of(grams: np.ndarray) -> np.ndarray:
    return (grams % np.uint64(BUCKETS)).astype(np.int64)


def parity_cells(size: int) -> int:
    """Cells of the sketch of a set: a power of two, so that larger ones fold onto smaller."""
    return max(64, 1 << int(CELLS * size - 1).bit_length())


def parity_sketch(grams: np.ndarray) -> bytes:
    cells = parity_cells(len(grams))
    odd = np.bincount((grams & np.uint64(cells - 1)).astype(np.int64), minlength=cells) & 1
    return np.packbits(odd.astype(np.uint8)).tobytes()


def fold(sketch: np.ndarray, words: int) -> np.ndarray:
    """Bring the last axis of sketches down to ``words`` words."""
    return np.bitwise_xor.reduce(sketch.reshape(*sketch.shape[:-1], -1, words), axis=-2)


def _profile(n: int):
    """A row per text with its form, size and sketch, then the bucket counts of all different texts."""

    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set = set()
        counts = np.zeros(BUCKETS, dtype=np.int64)
        for batch in batches:
            for part in slices(batch, "text", CHUNK):
                sets = Sets(part.column("text"), n)
                new = sets.fresh(seen)
                sketches: list[bytes | None] = [None] * part.num_rows
                for i in new:
                    sketches[i] = parity_sketch(sets.sets[i])
                if new:
                    counts += np.bincount(bucket_of(np.concatenate([sets.sets[i] for i in new])), minlength=BUCKETS)
                empty = pa.nulls(part.num_rows, pa.int64())
                yield pa.RecordBatch.from_pydict({
                    "row_key": part.column("row_key"), "high": sets.form[:, 0], "low": sets.form[:, 1],
                    "size": sets.sizes, "sketch": pa.array(sketches, pa.binary()), "bucket": empty, "uses": empty})
        used = np.flatnonzero(counts)
        empty = pa.nulls(len(used), pa.int64())
        yield pa.RecordBatch.from_pydict({
            "row_key": empty, "high": empty, "low": empty, "size": empty, "sketch": pa.nulls(len(used), pa.binary()),
            "bucket": used, "uses": counts[used]})
    return profile


def _prefixes(n: int, share: int, shared):
    """The rare-first prefix of every different text of a task, with the places of its n-grams."""

    def prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set = set()
        for batch in batches:
            for part in slices(batch, "text", CHUNK):
                sets = Sets(part.column("text"), n)
                new = sets.fresh(seen)
                if not new:
                    continue
                first = []
                for i in new:
                    grams = sets.sets[i]
                    order = np.argsort(shared.value[bucket_of(grams)], kind="stable")  # equal counts stay in hash order
                    first.append(grams[order[:len(grams) + (-share * len(grams)) // 100 + 1]])
                sizes = np.fromiter(map(len, first), dtype=np.int64, count=len(first))
                yield pa.RecordBatch.from_pydict({
                    "gram": np.concatenate(first).view(np.int64), "high": np.repeat(sets.form[new, 0], sizes),
                    "low": np.repeat(sets.form[new, 1], sizes), "place": np.concatenate([np.arange(k) for k in sizes])})
    return prefixes


def _whole_sets(n: int):
    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", CHUNK):
                sets = Sets(part.column("text"), n)
                yield pa.RecordBatch.from_pydict({
                    "high": sets.form[:, 0], "low": sets.form[:, 1],
                    "grams": pa.ListArray.from_arrays(
                        pa.array(np.concatenate([[0], np.cumsum(sets.sizes)]), pa.int32()),
                        pa.array(np.concatenate(sets.sets).view(np.int64)))})
    return whole


def _matches(share: int, closest: bool):
    """Pairs of a list that may link: each form's closest earlier one, or all between components."""

    def matches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in sorted_groups(batches, ["gram", "left", "right"]):
            size, place, component = (table.column(c).to_numpy() for c in ("size", "place", "component"))
            high, low, own = (table.column(c).to_numpy() for c in ("high", "low", "own"))
            sketches = [np.frombuffer(s, dtype=np.uint64) for s in table.column("sketch").to_pylist()]
            left, right = table.column("left")[0].as_py(), table.column("right")[0].as_py()
            folded = {words: {} for words in {len(s) for s in sketches}}
            pairs = []
            for i in range(1, len(size)):
                smaller, larger = np.minimum(size[:i], size[i]), np.maximum(size[:i], size[i])
                common = (np.minimum(place[:i], place[i]) + 1
                          + np.minimum(size[:i] - place[:i], size[i] - place[i]) - 1)
                fits = (100 * smaller >= share * larger) & (component[:i] != component[i])
                fits &= 100 * common >= share * (smaller + larger - common)
                if left != right:
                    fits &= own[:i] != own[i]
                js = np.flatnonzero(fits)
                if not js.size:
                    continue
                difference = np.zeros(len(js), dtype=np.int64)
                widths = np.array([min(len(sketches[j]), len(sketches[i])) for j in js.tolist()])
                for words in set(widths.tolist()):
                    same = np.flatnonzero(widths == words)
                    cache = folded[words]
                    for j in (*js[same].tolist(), i):
                        if j not in cache:
                            cache[j] = fold(sketches[j], words)
                    stack = np.stack([cache[j] for j in js[same].tolist()])
                    difference[same] = np.bitwise_count(stack ^ cache[i]).sum(axis=1)
                # |difference| <= (100 - share) / (100 + share) * (|a| + |b|) for sets that link.
                near = difference * (100 + share) <= (100 - share) * (size[js] + size[i])
                js, difference = js[near], difference[near]
                if closest and js.size:
                    js = js[[int(np.argmin(difference / (size[js] + size[i])))]]
                pairs += [(i, j) for j in js.tolist()]
            if pairs:
                a, b = np.array(pairs).T
                yield pa.RecordBatch.from_pydict({"high": high[a], "low": low[a], "high2": high[b], "low2": low[b]})
    return matches


def _members(docs: DataFrame, id_col: str, text_col: str, n: int, share: int) -> DataFrame:
    """Every row as ``id, row_key, n_shingles, class``; the class is null for rows without n-grams."""
    identity, text = F.col(f"`{id_col}`"), F.col(f"`{text_col}`")
    # A row is found again by the hash of its id and text; rows equal in both are alike.
    texts = docs.select(text.alias("text"), F.xxhash64(identity, text).alias("row_key"))
    profile = stage(texts.mapInArrow(
        _profile(n), "row_key long, high long, low long, size long, sketch binary, bucket long, uses long"), "near_duplicates")
    counts = profile.filter("bucket IS NOT NULL").groupBy("bucket").agg(F.sum("uses").alias("uses")).toArrow()
    order = np.zeros(BUCKETS, dtype=np.int64)  # of fixed size
    order[counts.column("bucket").to_numpy()] = counts.column("uses").to_numpy()
    prefixes = texts.select("text").mapInArrow(
        _prefixes(n, share, docs.sparkSession.sparkContext.broadcast(order)),
        "gram long, high long, low long, place long")
    over = Window.partitionBy("gram")
    lists = stage(prefixes.withColumns({"_a": F.min("high").over(over), "_b": F.max("high").over(over)})
                  .filter("_a <> _b").drop("_a", "_b").distinct(), "near_duplicates")
    # N-grams with the same forms tell the same pairs; one of them is enough.
    alike = (lists.groupBy("gram").agg(F.count("*").alias("_n"), F.bit_xor(F.xxhash64("high", "low")).alias("_x"),
                                       F.bit_xor(F.xxhash64("low", "high", F.lit(1))).alias("_y"))
             .groupBy("_n", "_x", "_y").agg(F.min("gram").alias("gram")).select("gram", "_n"))
    # One row of each form stands for it.
    forms = profile.filter("size > 0").groupBy("high", "low").agg(F.min("row_key").alias("row_key"))
    sketches = stage(
        profile.filter("sketch IS NOT NULL").select("high", "low", "size", "sketch")
        .join(lists.select("high", "low").distinct(), ["high", "low"], "left_semi").dropDuplicates(["high", "low"]),
        "near_duplicates")
    rows = stage(lists.join(alike, "gram"), "near_duplicates")

    def verified(rows: DataFrame, closest: bool) -> DataFrame:
        """Links among the forms of each list, which is compared in pairs of blocks if it is long."""
        blocks = F.expr(f"cast((_n - 1) div {LIST_ROWS} + 1 as int)")
        cells = (rows.join(sketches, ["high", "low"]).withColumn("_blocks", blocks).withColumn("own", F.expr("cast(pmod(low, _blocks) as int)"))
                 .withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1)))
                 .withColumns({"left": F.least("own", "_other"), "right": F.greatest("own", "_other")}))
        keys = ["gram", "left", "right"]
        pairs = (cells.select(*keys, "own", "high", "low", "size", "place", "component", "sketch")
                 .repartition(*keys).sortWithinPartitions(*keys, "high", "low")
                 .mapInArrow(_matches(share, closest), "high long, low long, high2 long, low2 long"))
        pairs = stage(pairs.distinct(), "near_duplicates")
        ends = pairs.select("high", "low").union(pairs.select("high2", "low2")).distinct()
        keys = stage(forms.join(ends, ["high", "low"], "left_semi").select("row_key"), "near_duplicates")
        keys = F.broadcast(keys) if keys.count() <= BROADCAST_KEYS else keys
        sets = stage(texts.join(keys, "row_key", "left_semi").select("text").mapInArrow(
            _whole_sets(n), "high long, low long, grams array<long>"), "near_duplicates")
        both = (pairs.join(sets.select("high", "low", F.col("grams").alias("_g")), ["high", "low"])
                .join(sets.select(F.col("high").alias("high2"), F.col("low").alias("low2"), F.col("grams").alias("_h")),
                      ["high2", "low2"]))
        common = F.size(F.array_intersect("_g", "_h"))
        return both.filter(100 * common >= share * (F.size("_g") + F.size("_h") - common)).select(
            F.struct("high", "low").alias("a"), F.struct(F.col("high2").alias("high"), F.col("low2").alias("low")).alias("b"))

    first = stage(verified(rows.withColumn("component", F.xxhash64("high", "low")), True), "near_duplicates")
    joined = connected_components(first).select("node.*", F.xxhash64("component").alias("component"))
    labelled = rows.join(joined, ["high", "low"], "left").withColumn(
        "component", F.coalesce("component", F.xxhash64("high", "low")))
    several = labelled.groupBy("gram").agg(F.min("component").alias("_a"), F.max("component").alias("_b")).filter("_a <> _b")
    rest = verified(labelled.join(several.select("gram"), "gram", "left_semi"), False)
    classes = connected_components(first.union(rest))

    ids = docs.select(identity.alias("id"), F.xxhash64(identity, text).alias("row_key"))
    found = profile.filter("bucket IS NULL").dropDuplicates(["row_key"]).select(
        "row_key", F.col("size").alias("n_shingles"), F.struct("high", "low").alias("node"))
    return ids.join(found, "row_key").join(classes, "node", "left").select(
        "id", "row_key", "n_shingles", F.when(F.col("n_shingles") > 0, F.coalesce("component", "node")).alias("class"))


def near_duplicate_classes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", n: int = 5,
                           share: int = 80) -> DataFrame:
    """The class of every row: ``id, n_shingles, component``, the smallest id of the class.

    ``share`` is the similarity of a link in percent. Null ids are never a
    class's smallest id unless all are null.
    """
    members = _members(docs, id_col, text_col, n, share)
    least = members.filter("class IS NOT NULL").groupBy("class").agg(F.min("id").alias("least"))
    return members.join(least, "class", "left").select("id", "n_shingles", F.coalesce("least", "id").alias("component"))


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", n: int = 5,
                         share: int = 80) -> DataFrame:
    """Keep one row of each class, that with the smallest id; rows without n-grams all differ in id or text."""
    name = spare_name(docs, "_row_key")
    first = F.struct(F.col("id").isNull(), "id", "row_key")
    # A hash may stand for several texts, so the rows to keep are told by id and hash.
    kept = (stage(_members(docs, id_col, text_col, n, share), "near_duplicates")
            .groupBy(F.coalesce("class", F.struct(F.col("row_key").alias("high"), F.lit(0).cast("long").alias("low"))))
            .agg(F.min(first).alias("first")).select(F.struct("first.id", "first.row_key").alias(name)))
    keyed = docs.withColumn(name, F.struct(F.col(f"`{id_col}`").alias("id"), F.xxhash64(
        F.col(f"`{id_col}`"), F.col(f"`{text_col}`")).alias("row_key")))
    both = F.col(f"docs.{name}").eqNullSafe(F.col(f"kept.{name}"))
    return (keyed.alias("docs").join(kept.alias("kept"), both, "left_semi").dropDuplicates([name]).select(docs.columns))
