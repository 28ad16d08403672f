"""Column expressions shared by the operators.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation. Times are interpreted in UTC whatever the session zone is.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text form of every time in the messages.
TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
INTEGER_PATTERN = r"^[0-9]+\z"
DECIMAL_PATTERN = r"^-?[0-9]+(\.[0-9]+)?\z"
MONEY = "decimal(18,2)"
TOTAL_MONEY = "decimal(28,2)"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strict_utc_time(c: str | Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` naming a real instant, read as UTC; else NULL.

    Other separators, missing seconds, fractions and impossible dates such as
    30 February or ``0000-00-00 00:00:00`` all give NULL.
    """
    c = col(c)
    parsed = F.try_to_timestamp(F.concat(c, F.lit("Z")), F.lit("yyyy-MM-dd HH:mm:ssX"))
    return F.when(c.rlike(TIME_PATTERN), parsed)


def is_integer_text(c: str | Column) -> Column:
    """Digits only, fitting a BIGINT."""
    c = col(c)
    return F.coalesce(c.rlike(INTEGER_PATTERN) & c.try_cast("bigint").isNotNull(), F.lit(False))


def is_decimal_text(c: str | Column) -> Column:
    """A plain decimal number that fits DECIMAL(18,2)."""
    c = col(c)
    return F.coalesce(c.rlike(DECIMAL_PATTERN) & c.try_cast(MONEY).isNotNull(), F.lit(False))


# A bare JSON number with a fraction or an exponent, in a place where a value may end.
BARE_FRACTION = r"(?<![\w.+-])-?(?:0|[1-9][0-9]*)(?:\.[0-9]+(?:[eE][+-]?[0-9]+)?|[eE][+-]?[0-9]+)(?=\s*[,}\]])"
# What every such number ends with; searched much faster, as most characters cannot begin it.
FRACTION_END = r"[.eE][+-]?[0-9]+\s*[,}\]]"
# Characters that JSON text cannot hold as such; they stand for escapes while quotes are counted.
_ESCAPED = (("\\\\", "\x01"), ('\\"', "\x02"))


def quoted_fractions(json: str | Column) -> Column:
    """JSON text with every bare number that has a fraction or an exponent in quotes.

    Reading such a number as text would go through a double and change its
    spelling (``12345678.50`` into ``1.23456785E7``). Text between quotes is
    left alone: with escaped quotes hidden, every second part lies outside.
    """
    text = hidden = col(json)
    for escape, mark in _ESCAPED:
        hidden = F.replace(hidden, F.lit(escape), F.lit(mark))
    quoted = F.array_join(F.transform(F.split(hidden, '"', -1), lambda part, i: F.when(
        i % 2 == 0, F.regexp_replace(part, BARE_FRACTION, '"$0"')).otherwise(part)), '"')
    for escape, mark in reversed(_ESCAPED):
        quoted = F.replace(quoted, F.lit(mark), F.lit(escape))
    return F.when(text.rlike(FRACTION_END) & ~text.rlike(r"[\x01\x02]"), quoted).otherwise(text)


def money(c: str | Column) -> Column:
    return col(c).try_cast(MONEY)


def pay_hour(pay_time: str | Column) -> Column:
    """``yyyyMMddHH``: the first 13 characters with '-' and ' ' removed."""
    return F.translate(F.substring(col(pay_time), 1, 13), "- ", "")


def hour_start(hour_key: str | Column) -> Column:
    """The UTC instant at which a ``yyyyMMddHH`` hour starts."""
    return F.try_to_timestamp(F.concat(col(hour_key), F.lit("Z")), F.lit("yyyyMMddHHX"))


def epoch_seconds(ts: str | Column) -> Column:
    return F.unix_seconds(col(ts))


def utc_day(ts: str | Column) -> Column:
    """The UTC calendar day of a timestamp, independent of the session zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(col(ts)) / F.lit(86400)).cast("int"))


def _utc_parts(ts: str | Column) -> tuple[Column, ...]:
    secs = F.unix_seconds(col(ts))
    days = F.floor(secs / F.lit(86400))
    day = F.date_from_unix_date(days.cast("int"))
    in_day = secs - days * F.lit(86400)
    return (F.year(day), F.month(day), F.dayofmonth(day), F.floor(in_day / F.lit(3600)),
            F.floor((in_day % F.lit(3600)) / F.lit(60)), in_day % F.lit(60))


def utc_text(ts: str | Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` of an instant in UTC, whatever the session zone (and its DST) is."""
    return F.format_string("%04d-%02d-%02d %02d:%02d:%02d", *_utc_parts(ts))


def utc_hour_key(ts: str | Column) -> Column:
    """``yyyyMMddHH`` of an instant in UTC, whatever the session zone is."""
    return F.format_string("%04d%02d%02d%02d", *_utc_parts(ts)[:4])


def wall_clock_text() -> Column:
    """The run's wall-clock time as ``yyyy-MM-dd HH:mm:ss`` UTC, one value per query."""
    return utc_text(F.current_timestamp())


def default_if_blank(c: str | Column, default: str = "-1") -> Column:
    """A lookup result: a miss (NULL) or an empty value gives the default."""
    return F.coalesce(F.nullif(col(c), F.lit("")), F.lit(default))
