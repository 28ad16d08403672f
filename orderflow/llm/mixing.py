"""Mixing sources to target weights with a low-discrepancy schedule.

The words of a source, its documents in a random order, form a stream that is
cut into blocks of equal size. Golden-ratio points, mapped through the
cumulative targets, say which source fills each slot of the mix; the k-th slot
of a source takes its k-th block, starting over when the stream ends. Every
stretch of the mix thus holds the sources in nearly their target shares.

The block size grows with the mix, so the schedule has about ``SLOTS`` rows for
any input. Sources whose points fall short of their target get the missing
slots spread evenly, and the last slot of a source is cut to its target.

A position in the mix counts words: slots follow each other at the distance of
a block, and a document begins where its first word stands in its slot.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderflow.llm.columns import spare_name
from orderflow.session import stage

WORD = r"[^\x20\x09-\x0D]+"
GOLDEN = 0.6180339887498949
SLOTS = 100_000
# Documents of a source that are put in order together, about.
STRETCH_ROWS = 50_000


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: list[float], share: float, most: float) -> DataFrame:
    """Add ``target`` to one row per source with ``source_key, source, source_size``.

    Sources in code-point order, null last, get the weights in turn. Together
    they want ``share`` of all words; a source stops at ``most`` times its size,
    and the rest is shared again by weight.
    """
    everything = Window.partitionBy(F.lit(0))
    by_name = everything.orderBy(F.col("source").asc_nulls_last())
    # Sources reach their limit in the order of limit to weight.
    before = everything.orderBy("_ratio", "source_key").rowsBetween(Window.unboundedPreceding, -1)
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                          (F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights))) + 1).cast("int"))
    row = (sizes.withColumn("_weight", weight).withColumn("_limit", F.col("source_size") * F.lit(float(most)))
           .withColumn("_ratio", F.col("_limit") / F.col("_weight"))
           .withColumn("_left", F.sum("source_size").over(everything) * F.lit(float(share))
                       - F.coalesce(F.sum("_limit").over(before), F.lit(0.0)))
           .withColumn("_heft", F.sum("_weight").over(everything)
                       - F.coalesce(F.sum("_weight").over(before), F.lit(0.0)))
           .withColumn("_full", F.col("_ratio") * F.col("_heft") <= F.col("_left")))
    # The first source below its limit states what a unit of weight gets.
    unit = F.min_by(F.when(~F.col("_full"), F.col("_left") / F.col("_heft")),
                    F.when(~F.col("_full"), F.struct("_ratio", "source_key"))).over(everything)
    return row.withColumn("target", F.when(F.col("_full"), F.col("_limit")).otherwise(unit * F.col("_weight"))).select(
        "source_key", "source", "source_size", "target")


def ordered_stream(documents: DataFrame) -> DataFrame:
    """Add ``start``, the words of the same source before a document in its random order."""
    rows = documents.count()
    stretches = rows // STRETCH_ROWS + 1
    # Equal stretches of the hash range, so that no task orders a whole source.
    placed = documents.withColumn("_stretch", F.floor((F.col("place") / F.lit(2.0 ** 64) + 0.5) * stretches))
    sums = placed.groupBy("source_key", "_stretch").agg(F.sum("words").alias("_words"))
    begins = sums.withColumn("_begin", F.sum("_words").over(
        Window.partitionBy("source_key").orderBy("_stretch")) - F.col("_words")).drop("_words")
    inside = F.sum("words").over(Window.partitionBy("source_key", "_stretch").orderBy("place", "id", "text_hash")
                                 .rowsBetween(Window.unboundedPreceding, 0))
    return (placed.join(begins, ["source_key", "_stretch"])
            .withColumn("start", F.col("_begin") + inside - F.col("words")).drop("_stretch", "_begin"))


def schedule(targets: DataFrame, slots: int = SLOTS) -> tuple[DataFrame, int]:
    """The slots of the mix, ``slot, source_key, block, take``, and the words in a block.

    A slot takes the first ``take`` words of its block.
    """
    spark = targets.sparkSession
    wanted = targets.agg(F.sum("target")).first()[0] or 0.0
    size = max(1, -int(-wanted // slots))
    count = -int(-wanted // size)
    by_name = Window.partitionBy(F.lit(0)).orderBy("source_key")
    edges = targets.filter("target > 0").select(
        ((F.sum("target").over(by_name) - F.col("target")) / F.lit(wanted or 1.0)).alias("point"),
        F.lit(-1).cast("long").alias("slot"), "source_key")
    points = spark.range(count).select(((F.col("id") + 1) * F.lit(GOLDEN) % 1.0).alias("point"),
                                       F.col("id").alias("slot"), F.lit(None).cast("string").alias("source_key"))
    # Of both in order of value, the last edge before a point names its source.
    drawn = edges.union(points).withColumn("source_key", F.last("source_key", ignorenulls=True).over(
        Window.partitionBy(F.lit(0)).orderBy("point", "slot"))).filter("slot >= 0")
    ranked = drawn.withColumn("turn", F.row_number().over(Window.partitionBy("source_key").orderBy("slot")) - 1)
    # How many slots each source needs, whether or not its points gave them.
    needs = (targets.filter("target >= 1").withColumns({
        "_words": F.floor("target"), "_blocks": F.ceil(F.col("source_size") / size)})
        .withColumn("_rest", F.col("_words") % F.col("source_size"))
        .withColumn("_turns", F.expr("_words div source_size") * F.col("_blocks") + F.ceil(F.col("_rest") / size)))
    turns = needs.select("source_key", "source_size", "_blocks", "_rest", "_turns",
                         F.explode(F.sequence(F.lit(0).cast("long"), F.col("_turns") - 1)).alias("turn"))
    block = F.col("turn") % F.col("_blocks")
    last = (F.col("turn") == F.col("_turns") - 1) & (F.col("_rest") > 0)
    # Where the turns of a source stand if they are spread evenly, each source at a phase of its own.
    spread = F.floor((F.col("turn") + F.pmod(F.xxhash64("source_key"), F.lit(1000)) / 1000) / F.col("_turns") * count)
    filled = turns.join(ranked, ["source_key", "turn"], "left").select(
        F.coalesce("slot", spread).alias("slot"), "source_key", block.alias("block"),
        F.when(last, F.col("_rest") - block * size).otherwise(F.lit(size)).cast("long").alias("take"))
    return filled, size


def mix_sources(docs: DataFrame, weights: list[float], share: float, most: float, id_col: str = "doc_id",
                text_col: str = "text", source_col: str = "source", seed: int = 5) -> DataFrame:
    """What the mix takes of each document, and where.

    Returns ``id, source, text_hash, copies, size, source_size, target, taken,
    positions``, one row per different document: rows equal in id, source and
    text are one document with ``copies`` rows, whose ``taken`` words count for
    all of them. ``positions`` names, in order and with a space between, each
    position in the mix at which the document begins; it is empty if nothing is taken.
    Null and empty texts have no words and nothing is taken of them. A null
    source is a source of its own. The result does not depend on row order.
    """
    text = F.col(f"`{text_col}`")
    documents = stage(
        docs.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{source_col}`").alias("source"),
                    F.xxhash64(text).alias("text_hash"), word_count(text).alias("size"))
        .groupBy("id", "source", "text_hash").agg(F.count("*").alias("copies"), F.max("size").alias("size"))
        .withColumns({"words": F.col("size") * F.col("copies"),
                      "source_key": F.coalesce(F.concat(F.lit("="), "source"), F.lit("")),
                      "place": F.xxhash64(F.lit(seed), "id", "text_hash", "source")}), "mix_documents")
    sizes = documents.groupBy("source_key").agg(F.max("source").alias("source"), F.sum("words").alias("source_size"))
    targets = stage(source_targets(sizes, weights, share, most), "mix_targets")
    slots, size = schedule(targets)
    stream = stage(ordered_stream(documents), "mix_stream")
    pieces = stream.filter("words > 0").select("source_key", "start", "words", F.explode(F.sequence(
        F.expr(f"start div {size}"), F.expr(f"(start + words - 1) div {size}"))).alias("block"))
    begin = F.col("block") * size
    part = (F.least(F.col("start") + F.col("words"), begin + F.col("take")) - F.greatest("start", begin))
    # The first word of a document is in one of its blocks, which each pass over the source takes once.
    first = (F.col("start") >= begin) & (part > 0)
    position = F.when(first, F.col("slot") * size + F.col("start") - begin)
    taken = (pieces.join(slots, ["source_key", "block"]).groupBy("source_key", "start")
             .agg(F.sum(F.greatest(part, F.lit(0))).alias("taken"),
                  F.array_sort(F.collect_list(position)).cast("array<string>").alias("_positions")))
    return (stream.join(taken, ["source_key", "start"], "left")
            .join(targets.select("source_key", "source_size", "target"), "source_key")
            .select("id", "source", "text_hash", "copies", "size", "source_size", "target",
                    F.when(F.col("size") > 0, F.coalesce("taken", F.lit(0))).otherwise(0).cast("long").alias("taken"),
                    F.when(F.col("size") > 0, F.concat_ws(" ", "_positions")).otherwise("").alias("positions")))


def in_order(docs: DataFrame, position_col: str) -> DataFrame:
    """Partition and sort rows by position, so that files in order of name hold them in order."""
    return docs.repartitionByRange(F.col(f"`{position_col}`")).sortWithinPartitions(F.col(f"`{position_col}`"))


def mixed_documents(docs: DataFrame, mix: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    source_col: str = "source", position_col: str | None = None) -> DataFrame:
    """The rows of ``docs`` in the order of the mix.

    Each is there as often as the mix takes its words, to the nearest whole
    number. With ``position_col``, that column says where in the mix a row
    begins; readers that do not keep the order of files can sort by it.
    """
    text = F.col(f"`{text_col}`")
    times = F.round(F.try_divide("taken", F.col("size") * F.col("copies"))).cast("int")
    key_name = spare_name(docs, "_key")
    places = mix.select(F.struct("id", "source", "text_hash").alias(key_name),
                        F.slice(F.split("positions", " "), F.lit(1), times).cast("array<long>").alias("_positions")
                        ).filter(F.size("_positions") > 0)
    key = F.struct(F.col(f"`{id_col}`").alias("id"), F.col(f"`{source_col}`").alias("source"),
                   F.xxhash64(text).alias("text_hash"))
    name = position_col or "_position"
    mixed = docs.withColumn(key_name, key).join(places, key_name).withColumn(name, F.explode("_positions"))
    columns = [c for c in docs.columns if c != name]
    ordered = in_order(mixed.select(*[F.col(f"`{c}`") for c in columns], name), name)
    return ordered if position_col else ordered.drop(name)
