"""Keyed metrics computed from a log of write calls.

The log has ``seq, ts, op, key, field, member, value, delta, amount,
ttl_seconds``. Calls are ordered by ``(ts, seq)``. Each family of calls keeps
one kind of keyed aggregate: latest values, counters, hash fields, sets,
distinct-count sketches and scores. Most are one aggregate with partial
aggregation, which keeps a hot key (a third of all calls) cheap; what depends
on the order of calls goes through :mod:`orderflow.operators.ordered`, which
cuts the calls of a hot key into ranges of equally many.
"""

from __future__ import annotations

from datetime import datetime, timezone

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderflow.functions.exprs import utc_day
from orderflow.operators.ordered import MAX, RANGE, ROWS_PER_RANGE, SUM, in_ranges, with_running, with_sessions

# Lifetime of an idle counter session, in seconds.
COUNTER_IDLE_SECONDS = 3600
# log2 of the buckets of the stored HLL sketches (about 0.8% error).
SKETCH_LG_K = 14


def call_order() -> Column:
    return F.struct(F.col("ts"), F.col("seq"))


def ops(writes: DataFrame, *names: str) -> DataFrame:
    return writes.filter(F.col("op").isin(*names))


# Latest values ---------------------------------------------------------------

def last_value_calls(writes: DataFrame) -> DataFrame:
    """Per key the last ``set`` or ``del`` call, as ``_last = (op, value, seq)``."""
    return ops(writes, "set", "del").groupBy("key").agg(
        F.max_by(F.struct("op", "value", "seq"), call_order()).alias("_last"))


def set_values(last: DataFrame) -> DataFrame:
    return last.filter(F.col("_last.op") == "set").select(
        "key", F.col("_last.value").alias("value"), F.col("_last.seq").alias("set_seq"))


def latest_values(writes: DataFrame) -> DataFrame:
    """Last ``set`` or ``del`` per key wins; a ``del`` removes the key."""
    return set_values(last_value_calls(writes))


def value_probe(probes: DataFrame, state: DataFrame) -> DataFrame:
    """Value and existence of each probe key in a latest-value state."""
    found = state.select("key", "value", F.lit(True).alias("_found"))
    return probes.select("key").join(found, "key", "left").select(
        "key", "value", F.coalesce(F.col("_found"), F.lit(False)).alias("present"))


REPLAY_SCHEMA = T.StructType([
    T.StructField("kind", T.StringType()),
    T.StructField("seq", T.LongType()),
    T.StructField("key", T.StringType()),
    T.StructField("segment", T.LongType()),
    T.StructField("op", T.StringType()),
    T.StructField("accepted", T.BooleanType()),
    T.StructField("live", T.BooleanType()),
    T.StructField("value", T.StringType()),
    T.StructField("expires_us", T.LongType()),
])


def _replay(as_of_us: int):
    """Fold calls sorted by (key, segment, ts, seq), carrying one segment's state at a time."""
    columns = [f.name for f in REPLAY_SCHEMA.fields]

    def fold(batches):
        current, present, value, expiry = None, False, None, None

        def end():
            if current is None:
                return []
            live = present and (expiry is None or expiry > as_of_us)
            return [("end", None, current[0], current[1], None, None, live, value, expiry)]

        for pdf in batches:
            out = []
            for row in pdf.itertuples(index=False):
                if (row.key, row.segment) != current:
                    out += end()
                    current, present, value, expiry = (row.key, row.segment), False, None, None
                if present and expiry is not None and expiry <= row.ts_us:
                    present, value, expiry = False, None, None
                ttl = None if pd.isna(row.ttl_seconds) else int(row.ttl_seconds) * 1_000_000
                store = False
                if row.op == "set":
                    store = True
                elif row.op in ("setnx", "setxx"):
                    store = (not present) if row.op == "setnx" else present
                    out.append(("call", row.seq, row.key, row.segment, row.op, store, None, None, None))
                elif row.op == "del":
                    present, value, expiry = False, None, None
                elif row.op == "expire" and present and ttl is not None:
                    expiry = row.ts_us + ttl
                if store:
                    present, value = True, row.value
                    expiry = None if ttl is None else row.ts_us + ttl
            yield pd.DataFrame(out, columns=columns)
        yield pd.DataFrame(end(), columns=columns)

    return fold


def replay_values(writes: DataFrame, as_of: datetime, rows: int = ROWS_PER_RANGE) -> DataFrame:
    """Replay ``set, setnx, setxx, del, expire`` per key with lifetimes.

    Before each call a key whose expiry is at or before the call's time
    becomes absent. Emits one ``call`` row per conditional write (accepted or
    refused) and one ``end`` row per segment saying whether the key is live at
    ``as_of`` after it.

    ``set`` and ``del`` leave a key in a state that does not depend on its
    past, so the calls of a key split into segments, each starting at such a
    reset, which fold independently. Segments are numbered by a
    running count of resets, hash-partitioned by (key, segment) and sorted;
    one pass over each partition folds them, holding one segment's state at
    a time, so a hot key spreads over many tasks.
    """
    as_of_us = int(as_of.replace(tzinfo=as_of.tzinfo or timezone.utc).timestamp() * 1_000_000)
    calls = ops(writes, "set", "setnx", "setxx", "del", "expire").select(
        "key", "seq", "ts", F.unix_micros("ts").alias("ts_us"), "op", "value", "ttl_seconds")
    resets = F.col("op").isin("set", "del").cast("long")
    numbered = with_running(in_ranges(calls, ["key"], ["ts", "seq"], rows), ["key"], F.col(RANGE), ["ts", "seq"],
                            {"segment": (resets, SUM)}).drop("ts", RANGE)
    ordered = numbered.repartition("key", "segment").sortWithinPartitions("key", "segment", "ts_us", "seq")
    return ordered.mapInPandas(_replay(as_of_us), REPLAY_SCHEMA)


def conditional_writes(replayed: DataFrame) -> DataFrame:
    return replayed.filter(F.col("kind") == "call").select("seq", "key", "op", "accepted")


def live_values(replayed: DataFrame) -> DataFrame:
    """Keys live at the end of the span: the state after each key's last segment."""
    last = replayed.filter(F.col("kind") == "end").groupBy("key").agg(
        F.max_by(F.struct("live", "value", "expires_us"), F.col("segment")).alias("_end"))
    return last.filter(F.col("_end.live")).select(
        "key", F.col("_end.value").alias("value"), F.timestamp_micros(F.col("_end.expires_us")).alias("expires_at"))


# Counters ----------------------------------------------------------------------

def increment() -> Column:
    return (F.when(F.col("op") == "incrby", F.coalesce(F.col("delta").cast("double"), F.lit(0.0)))
            .otherwise(F.coalesce(F.col("amount"), F.lit(0.0))))


def counter_totals(writes: DataFrame) -> DataFrame:
    """Integer and float increments per key, with the number of calls."""
    return ops(writes, "incrby", "incrbyfloat").groupBy("key").agg(
        F.sum(increment()).alias("total"), F.count(F.lit(1)).alias("calls"))


def running_counter(writes: DataFrame, rows: int = ROWS_PER_RANGE) -> DataFrame:
    """The total after each increment call, as the call returns it."""
    calls = ops(writes, "incrby", "incrbyfloat").select("seq", "key", "ts", increment().alias("_inc"))
    out = with_running(in_ranges(calls, ["key"], ["ts", "seq"], rows), ["key"], F.col(RANGE), ["ts", "seq"],
                       {"new_total": (F.col("_inc"), SUM)})
    return out.select("seq", "key", F.col("new_total").cast("double").alias("new_total"))


def both_increments() -> Column:
    return F.coalesce(F.col("delta").cast("double"), F.lit(0.0)) + F.coalesce(F.col("amount"), F.lit(0.0))


def field_totals(writes: DataFrame) -> DataFrame:
    """Increments per (key, field), with the number of calls."""
    return ops(writes, "hincrby", "hincrbyfloat").groupBy("key", "field").agg(
        F.sum(both_increments()).alias("total"), F.count(F.lit(1)).alias("calls"))


def counter_sessions(writes: DataFrame, idle_seconds: int = COUNTER_IDLE_SECONDS,
                     rows: int = ROWS_PER_RANGE) -> DataFrame:
    """Counter totals per idle-gap session of each key.

    Each call renews the key's lifetime; after more than ``idle_seconds``
    without a call the counter restarts empty.
    """
    calls = ops(writes, "incrby", "incrbyfloat").select("key", "ts", "seq", both_increments().alias("_inc"))
    s = with_sessions(calls, ["key"], "ts", ["ts", "seq"], idle_seconds, rows)
    return s.groupBy("key", "session_start").agg(
        F.max("ts").alias("session_end"), F.count(F.lit(1)).alias("calls"), F.sum("_inc").alias("total"))


# Hash records ------------------------------------------------------------------

def field_state(writes: DataFrame) -> DataFrame:
    """Per (key, field) the last ``hset`` or ``hdel``; only set fields remain."""
    last = ops(writes, "hset", "hdel").filter(F.col("field").isNotNull()).groupBy("key", "field").agg(
        F.max_by(F.struct("op", "value"), call_order()).alias("_last"))
    return last.filter(F.col("_last.op") == "hset").select("key", "field", F.col("_last.value").alias("value"))


def hash_records(fields: DataFrame) -> DataFrame:
    """Each key's remaining fields as a map, with their number."""
    return fields.groupBy("key").agg(
        F.map_from_entries(F.collect_list(F.struct("field", "value"))).alias("fields"),
        F.count(F.lit(1)).alias("field_count"))


def field_probe(probes: DataFrame, fields: DataFrame) -> DataFrame:
    """Value and existence of each (key, field) probe in the hash records."""
    found = fields.select(F.col("key").alias("_k"), F.col("field").alias("_f"), "value",
                          F.lit(True).alias("_found"))
    cond = (F.col("key") == F.col("_k")) & (F.col("field") == F.col("_f"))
    return probes.select("key", "field").join(found, cond, "left").select(
        "key", "field", "value", F.coalesce(F.col("_found"), F.lit(False)).alias("present"))


# Sets --------------------------------------------------------------------------

def member_state(writes: DataFrame) -> DataFrame:
    """Per (key, member) whether the last ``sadd``/``srem`` left it in the set."""
    return ops(writes, "sadd", "srem").groupBy("key", "member").agg(
        F.max_by(F.col("op"), call_order()).alias("last_op"))


def set_members(state: DataFrame) -> DataFrame:
    """Members of each non-empty set in code-point order, with the set size."""
    kept = state.filter((F.col("last_op") == "sadd") & F.col("member").isNotNull())
    return kept.groupBy("key").agg(
        F.sort_array(F.collect_list("member")).alias("members"), F.count(F.lit(1)).alias("size"))


def set_add_flags(writes: DataFrame, rows: int = ROWS_PER_RANGE) -> DataFrame:
    """For each ``sadd``: was the member absent just before the call.

    The call before it is the greatest earlier one of its member.
    """
    # A struct, as NULL is a member like any other.
    calls = ops(writes, "sadd", "srem").select(F.struct("key", "member").alias("of"), "ts", "seq", "op")
    found = with_running(in_ranges(calls, ["of"], ["ts", "seq"], rows), ["of"], F.col(RANGE), ["ts", "seq"],
                         {"before": (F.struct("ts", "seq", "op"), MAX)}, include_current=False)
    is_new = F.coalesce(F.col("before.op") == "srem", F.lit(True))
    return found.filter(F.col("op") == "sadd").select("seq", "of.key", "of.member", is_new.alias("is_new"))


# Distinct-count sketches -------------------------------------------------------

def distinct_members(writes: DataFrame, lg_k: int = SKETCH_LG_K) -> DataFrame:
    """HLL estimate (near exact for small sets) of distinct members added per sketch key."""
    return ops(writes, "pfadd").groupBy("key").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("member", lg_k)).cast("double").alias("approx_members"))


def daily_sketches(writes: DataFrame, lg_k: int = SKETCH_LG_K) -> DataFrame:
    """Per key and UTC day: a mergeable HLL sketch and its estimate."""
    days = ops(writes, "pfadd").groupBy("key", utc_day("ts").alias("day")).agg(
        F.hll_sketch_agg("member", lg_k).alias("sketch"))
    return days.select("key", "day", F.hll_sketch_estimate("sketch").cast("double").alias("approx_members"),
                       "sketch")


def merge_sketches(days: DataFrame) -> DataFrame:
    """Combine daily sketches into one estimate per key."""
    return days.groupBy("key").agg(
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).cast("double").alias("approx_members"))


# Scores ------------------------------------------------------------------------

def member_scores(writes: DataFrame) -> DataFrame:
    """Score per (key, member): ``zadd`` sets it, ``zincrby`` adds to it.

    The last ``zadd`` of each member is joined to its calls, so that a member
    with very many calls is split like any skewed join key.
    """
    calls = ops(writes, "zadd", "zincrby").select(
        F.struct("key", "member").alias("of"), call_order().alias("at"), "op", "amount")
    last_set = calls.filter(F.col("op") == "zadd").groupBy("of").agg(F.max("at").alias("set_at"))
    counted = calls.join(last_set, "of", "left").filter(F.col("set_at").isNull() | (F.col("at") >= F.col("set_at")))
    return counted.groupBy("of.key", "of.member").agg(
        F.sum(F.coalesce(F.col("amount"), F.lit(0.0))).alias("score"))


def score_range_counts(scores: DataFrame, low: float = 10.0, high: float = 50.0,
                       low_inclusive: bool = True, high_inclusive: bool = False) -> DataFrame:
    """Members per key with a score between the bounds, and all members."""
    above = (F.col("score") >= low) if low_inclusive else (F.col("score") > low)
    below = (F.col("score") <= high) if high_inclusive else (F.col("score") < high)
    return scores.groupBy("key").agg(F.count_if(above & below).alias("in_range"),
                                     F.count(F.lit(1)).alias("members"))
