"""Keyed-metric jobs over the metric write log, as batch jobs."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.operators import keyed_store, metrics
from orderflow.tables import METRIC_WRITES, read_table

# End of the span the live values are reported at.
SPAN_END = datetime(2026, 3, 9, tzinfo=timezone.utc)
# Prefix of the latest-value keys that are probed.
PROBE_PREFIX = "last:order:"


def writes(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, METRIC_WRITES)


def latest_value(spark: SparkSession, base: str) -> DataFrame:
    return metrics.latest_values(writes(spark, base))


def latest_value_as_of(spark: SparkSession, base: str) -> DataFrame:
    return metrics.live_values(metrics.replay_values(writes(spark, base), SPAN_END))


def conditional_value_writes(spark: SparkSession, base: str) -> DataFrame:
    return metrics.conditional_writes(metrics.replay_values(writes(spark, base), SPAN_END))


def keyed_counter(spark: SparkSession, base: str) -> DataFrame:
    return metrics.counter_totals(writes(spark, base))


def keyed_counter_running(spark: SparkSession, base: str) -> DataFrame:
    return metrics.running_counter(writes(spark, base))


def field_counter(spark: SparkSession, base: str) -> DataFrame:
    return metrics.field_totals(writes(spark, base))


def idle_expiry_counter(spark: SparkSession, base: str) -> DataFrame:
    return metrics.counter_sessions(writes(spark, base))


def latest_fields(spark: SparkSession, base: str) -> DataFrame:
    return metrics.hash_records(metrics.field_state(writes(spark, base)))


def keyed_probe(spark: SparkSession, base: str) -> DataFrame:
    w = writes(spark, base)
    probes = (metrics.ops(w, "set", "setnx", "setxx", "del", "expire")
              .filter(F.col("key").startswith(PROBE_PREFIX)).select("key").distinct())
    return metrics.value_probe(probes, metrics.latest_values(w))


def keyed_field_probe(spark: SparkSession, base: str) -> DataFrame:
    w = writes(spark, base)
    probes = metrics.ops(w, "hset", "hdel", "hincrby", "hincrbyfloat").select("key", "field").distinct()
    return metrics.field_probe(probes, metrics.field_state(w))


def set_membership(spark: SparkSession, base: str) -> DataFrame:
    return metrics.set_members(metrics.member_state(writes(spark, base)))


def set_add_is_new(spark: SparkSession, base: str) -> DataFrame:
    return metrics.set_add_flags(writes(spark, base))


def approx_distinct(spark: SparkSession, base: str) -> DataFrame:
    return metrics.distinct_members(writes(spark, base))


def approx_distinct_daily(spark: SparkSession, base: str) -> DataFrame:
    return metrics.daily_sketches(writes(spark, base))


def member_scores(spark: SparkSession, base: str) -> DataFrame:
    return metrics.member_scores(writes(spark, base))


def score_range_count(spark: SparkSession, base: str) -> DataFrame:
    return metrics.score_range_counts(metrics.member_scores(writes(spark, base)))


def keyed_store_rebuild(spark: SparkSession, base: str) -> DataFrame:
    """Every key of the store that is alive at the end of the span, with its kind, size and expiry."""
    return keyed_store.live_keys(writes(spark, base), SPAN_END)


# Reference SQL (DuckDB) over the same tables, stating what the jobs return. ----------

LATEST_VALUE_SQL = """
SELECT key, value, seq AS set_seq FROM (
  SELECT *, row_number() OVER (PARTITION BY key ORDER BY ts DESC, seq DESC) AS rn
  FROM metric_writes WHERE op IN ('set', 'del')
) WHERE rn = 1 AND op = 'set'
"""

_INCREMENT = "CASE WHEN op = 'incrby' THEN coalesce(delta::DOUBLE, 0) ELSE coalesce(amount, 0) END"
_BOTH = "coalesce(delta::DOUBLE, 0) + coalesce(amount, 0)"

KEYED_COUNTER_SQL = f"""
SELECT key, sum({_INCREMENT}) AS total, count(*) AS calls
FROM metric_writes WHERE op IN ('incrby', 'incrbyfloat') GROUP BY key
"""

KEYED_COUNTER_RUNNING_SQL = f"""
SELECT seq, key, sum({_INCREMENT}) OVER (PARTITION BY key ORDER BY ts, seq ROWS UNBOUNDED PRECEDING) AS new_total
FROM metric_writes WHERE op IN ('incrby', 'incrbyfloat')
"""

FIELD_COUNTER_SQL = f"""
SELECT key, field, sum({_BOTH}) AS total, count(*) AS calls
FROM metric_writes WHERE op IN ('hincrby', 'hincrbyfloat') GROUP BY key, field
"""

IDLE_EXPIRY_COUNTER_SQL = f"""
WITH c AS (
  SELECT *, lag(ts) OVER (PARTITION BY key ORDER BY ts, seq) AS prev
  FROM metric_writes WHERE op IN ('incrby', 'incrbyfloat')
), s AS (
  SELECT *, max(CASE WHEN prev IS NULL OR ts - prev > INTERVAL 3600 SECONDS THEN ts END)
              OVER (PARTITION BY key ORDER BY ts, seq ROWS UNBOUNDED PRECEDING) AS session_start
  FROM c
)
SELECT key, session_start, max(ts) AS session_end, count(*) AS calls, sum({_BOTH}) AS total
FROM s GROUP BY key, session_start
"""

_FIELD_STATE = """
SELECT key, field, value FROM (
  SELECT *, row_number() OVER (PARTITION BY key, field ORDER BY ts DESC, seq DESC) AS rn
  FROM metric_writes WHERE op IN ('hset', 'hdel') AND field IS NOT NULL
) WHERE rn = 1 AND op = 'hset'
"""

LATEST_FIELDS_SQL = f"""
SELECT key, map_from_entries(list(struct_pack(k := field, v := value))) AS fields, count(*) AS field_count
FROM ({_FIELD_STATE}) GROUP BY key
"""

KEYED_PROBE_SQL = f"""
SELECT p.key, v.value, v.key IS NOT NULL AS present
FROM (SELECT DISTINCT key FROM metric_writes
      WHERE op IN ('set', 'setnx', 'setxx', 'del', 'expire') AND starts_with(key, 'last:order:')) p
LEFT JOIN ({LATEST_VALUE_SQL}) v ON v.key = p.key
"""

KEYED_FIELD_PROBE_SQL = f"""
SELECT p.key, p.field, f.value, f.key IS NOT NULL AS present
FROM (SELECT DISTINCT key, field FROM metric_writes WHERE op IN ('hset', 'hdel', 'hincrby', 'hincrbyfloat')) p
LEFT JOIN ({_FIELD_STATE}) f ON f.key = p.key AND f.field = p.field
"""

SET_MEMBERSHIP_SQL = """
SELECT key, list_sort(list(member)) AS members, count(*) AS size FROM (
  SELECT *, row_number() OVER (PARTITION BY key, member ORDER BY ts DESC, seq DESC) AS rn
  FROM metric_writes WHERE op IN ('sadd', 'srem')
) WHERE rn = 1 AND op = 'sadd' AND member IS NOT NULL GROUP BY key
"""

SET_ADD_IS_NEW_SQL = """
SELECT seq, key, member, coalesce(prev_op, 'srem') = 'srem' AS is_new FROM (
  SELECT *, lag(op) OVER (PARTITION BY key, member ORDER BY ts, seq) AS prev_op
  FROM metric_writes WHERE op IN ('sadd', 'srem')
) WHERE op = 'sadd'
"""

MEMBER_SCORES_SQL = """
WITH z AS (
  SELECT *, max(CASE WHEN op = 'zadd' THEN ts END) OVER (PARTITION BY key, member) AS set_ts
  FROM metric_writes WHERE op IN ('zadd', 'zincrby')
), last_set AS (
  SELECT key, member, max(seq) FILTER (WHERE op = 'zadd' AND ts = set_ts) AS set_seq, any_value(set_ts) AS set_ts
  FROM z GROUP BY key, member
)
SELECT z.key, z.member, sum(coalesce(z.amount, 0)) AS score
FROM z JOIN last_set l ON l.key = z.key AND l.member IS NOT DISTINCT FROM z.member
WHERE l.set_ts IS NULL OR z.ts > l.set_ts OR (z.ts = l.set_ts AND z.seq >= l.set_seq)
GROUP BY z.key, z.member
"""

SCORE_RANGE_COUNT_SQL = f"""
SELECT key, count(*) FILTER (WHERE score >= 10 AND score < 50) AS in_range, count(*) AS members
FROM ({MEMBER_SCORES_SQL}) GROUP BY key
"""

_REPLAY = """
WITH RECURSIVE calls AS (
  SELECT key, seq, ts, op, value, ttl_seconds,
         row_number() OVER (PARTITION BY key ORDER BY ts, seq) AS rn
  FROM metric_writes WHERE op IN ('set', 'setnx', 'setxx', 'del', 'expire')
), steps AS (
  SELECT key, seq, ts, op, value, ttl_seconds, rn,
         op IN ('set', 'setnx') AS accepted,
         op IN ('set', 'setnx') AS present,
         CASE WHEN op IN ('set', 'setnx') THEN value END AS cur_value,
         CASE WHEN op IN ('set', 'setnx') AND ttl_seconds IS NOT NULL
              THEN ts + to_seconds(ttl_seconds) END AS expiry
  FROM calls WHERE rn = 1
  UNION ALL
  SELECT key, seq, ts, op, value, ttl_seconds, rn,
         store AS accepted,
         CASE WHEN store THEN true WHEN op = 'del' THEN false ELSE p END AS present,
         CASE WHEN store THEN value WHEN op = 'del' OR NOT p THEN NULL ELSE prev_value END AS cur_value,
         CASE WHEN store THEN CASE WHEN ttl_seconds IS NOT NULL THEN ts + to_seconds(ttl_seconds) END
              WHEN op = 'expire' AND p AND ttl_seconds IS NOT NULL THEN ts + to_seconds(ttl_seconds)
              WHEN op <> 'del' AND p THEN prev_expiry END AS expiry
  FROM (
    SELECT *, op = 'set' OR (op = 'setnx' AND NOT p) OR (op = 'setxx' AND p) AS store
    FROM (
      SELECT c.*, s.cur_value AS prev_value, s.expiry AS prev_expiry,
             s.present AND NOT coalesce(s.expiry <= c.ts, false) AS p
      FROM steps s JOIN calls c ON c.key = s.key AND c.rn = s.rn + 1
    )
  )
)
"""

CONDITIONAL_VALUE_WRITES_SQL = _REPLAY + """
SELECT seq, key, op, accepted FROM steps WHERE op IN ('setnx', 'setxx')
"""

LATEST_VALUE_AS_OF_SQL = _REPLAY + """
SELECT key, cur_value AS value, expiry AS expires_at FROM (
  SELECT *, row_number() OVER (PARTITION BY key ORDER BY rn DESC) AS last FROM steps
) WHERE last = 1 AND present AND (expiry IS NULL OR expiry > TIMESTAMPTZ '2026-03-09 00:00:00+00')
"""
