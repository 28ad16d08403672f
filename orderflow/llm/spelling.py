"""Grouping spelling variants: words one inserted, deleted or replaced character apart.

Every word is closed by an end mark and written in all its rotations, once whole
and once without the last character. Words that differ by one character at some
place then agree in the rotation that ends there:

* replaced: both without their last character (``cat``, ``cut``: ``t|c``),
* inserted: the longer word without its last character and the shorter one
  whole (``cart``, ``cat``: ``t|ca``).

So one sort of the rotations brings all near words together. A group holds at
most one word per character of the alphabet, and one whole one, and is scanned
in order of frequency: each member learns how many near words it has there and
which is the most frequent, without writing out pairs.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderflow.session import stage

# Letters of Western European words.
LETTERS = "A-Za-zÀ-ÿ"
LEAST_LETTERS = 7
LEAST_COUNT = 2
# How often a form has to occur for each occurrence of its variant.
FORM_SHARE = 10
# Different words that a task counts before it passes its counts on.
COUNTED_WORDS = 1 << 17
END = "\x00"


def count_words(docs: DataFrame, text_col: str = "text", least_letters: int = LEAST_LETTERS,
                least_count: int = LEAST_COUNT) -> DataFrame:
    """Words of at least ``least_letters`` letters that occur ``least_count`` times, as ``word, n``.

    A word is a stretch of letters that no letter continues, with A-Z
    lower-cased. Null and empty texts have none.
    """
    pattern = re.compile(f"[{LETTERS}]{{{least_letters},}}")

    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter = Counter()
        for batch in batches:
            for text in pc.ascii_lower(batch.column(0)):
                seen.update(pattern.findall(text.as_py() or ""))
                if len(seen) >= COUNTED_WORDS:
                    yield pa.RecordBatch.from_pydict({"word": list(seen), "n": list(seen.values())})
                    seen.clear()
        yield pa.RecordBatch.from_arrays([pa.array(seen, pa.string()), pa.array(seen.values(), pa.int64())], ["word", "n"])

    return (docs.select(F.col(f"`{text_col}`")).mapInArrow(counts, "word string, n long")
            .groupBy("word").agg(F.sum("n").alias("n")).filter(F.col("n") >= least_count))


def rotations(words: DataFrame) -> DataFrame:
    """All rotations of each word as ``key``: ``whole``, and without the character they end with.

    Taking out any of several equal characters in a row gives the same word;
    ``opens`` marks the first of them, so that an insertion is met once.
    """
    size = F.char_length("word")
    turned = words.withColumn("at", F.explode(F.sequence(F.lit(0), size)))
    head = F.left("word", F.col("at"))
    whole = turned.select("word", "n", F.concat(F.substring("word", F.col("at") + 1, size), F.lit(END), head).alias("key"),
                          F.lit(True).alias("whole"), F.lit(True).alias("opens"))
    ended = turned.filter(F.col("at") < size).select(
        "word", "n", F.concat(F.substring("word", F.col("at") + 2, size), F.lit(END), head).alias("key"),
        F.lit(False).alias("whole"),
        ((F.col("at") == 0) | (F.substring("word", F.col("at"), F.lit(1)) != F.substring("word", F.col("at") + 1, F.lit(1)))
         ).alias("opens"))
    return whole.unionByName(ended)


def near_words(words: DataFrame) -> DataFrame:
    """For every word with near words in some rotation: ``word, n_near, best``.

    ``best`` is the most frequent near word, ties to the first in code-point
    order, as ``(-n, word)``.
    """
    group = Window.partitionBy("key").orderBy("whole", "rank")
    everyone = group.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    ended, rank = ~F.col("whole"), F.col("rank")
    scanned = rotations(words).withColumn("rank", F.struct((-F.col("n")).alias("less"), "word")).select(
        "word", "rank", "whole", "opens",
        F.row_number().over(group).alias("row"),
        F.lead(F.when(ended, rank)).over(group).alias("next"),
        F.first(rank).over(everyone).alias("first"),
        F.count_if(ended).over(everyone).alias("others"),
        F.count_if(ended & F.col("opens")).over(everyone).alias("longer"),
        F.min(F.when(ended & F.col("opens"), rank)).over(everyone).alias("first_longer"),
        F.max(F.when(F.col("whole"), rank)).over(everyone).alias("shorter"))
    shorter = F.when(F.col("opens"), F.col("shorter"))
    replaced = F.when(F.col("row") == 1, F.col("next")).otherwise(F.col("first"))
    return scanned.select(
        "word",
        F.when(F.col("whole"), F.col("longer")).otherwise(
            F.col("others") - 1 + shorter.isNotNull().cast("long")).alias("n_near"),
        F.when(F.col("whole"), F.col("first_longer")).otherwise(F.least(replaced, shorter)).alias("best")
    ).filter("n_near > 0")


def follow_forms(forms: DataFrame) -> DataFrame:
    """The last form that each word's forms lead to, as ``word, root``; ``forms`` has ``word, form``.

    Every round doubles the steps taken. Forms grow more frequent from step to
    step, so there are no circles and the steps are few.
    """
    reached = stage(forms.select("word", F.col("form").alias("root")), "spelling_forms")
    while True:
        onward = reached.select(F.col("word").alias("root"), F.col("root").alias("further"))
        joined = stage(reached.join(onward, "root", "left"), "spelling_forms")
        reached = joined.select("word", F.coalesce("further", "root").alias("root"))
        if joined.filter("further IS NOT NULL").isEmpty():
            return reached


def spelling_variants(words: DataFrame, share: int = FORM_SHARE) -> DataFrame:
    """Near words and forms of a table of different words ``word, n``.

    Returns ``word, n, n_near, form, form_n, root``. ``form`` is a word's most
    frequent near word if it occurs at least ``share`` times (2 or more) as often, ties
    to the first in code-point order, else null. ``root`` is the last word that
    following forms leads to, the word itself if it has none. Null words are
    left out; no word may hold the character U+0000.
    """
    words = stage(words.filter("word IS NOT NULL").select("word", "n"), "spelling_words")
    alone = words.select("word", F.lit(0).cast("long").alias("n_near"), F.lit(None).cast("struct<less: bigint, word: string>").alias("best"), "n")
    best = near_words(words).withColumn("n", F.lit(None).cast("long")).unionByName(alone).groupBy("word").agg(
        F.max("n").alias("n"), F.sum("n_near").alias("n_near"), F.min("best").alias("best"))
    has_form = -F.col("best.less") >= F.col("n") * share
    found = stage(best.select("word", "n", "n_near", F.when(has_form, F.col("best.word")).alias("form"),
                              F.when(has_form, -F.col("best.less")).alias("form_n")), "spelling_variants")
    roots = follow_forms(found.filter("form IS NOT NULL"))
    return found.join(roots, "word", "left").select(
        "word", "n", "n_near", "form", "form_n", F.coalesce("root", "word").alias("root"))
