"""Scalar column functions.

All of them build native Spark expressions, so they stay inside whole-stage
code generation and work on streaming DataFrames too.  Time helpers compute
UTC calendar parts from epoch numbers, so results never depend on the
session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

MS_PER_DAY = 86_400_000
MS_PER_HOUR = 3_600_000
MS_PER_MINUTE = 60_000

# Characters removed by a JVM-style trim: every code point up to U+0020
# (spaces, tabs, carriage returns and the other control characters).
_CONTROL_EDGES = r"^[\x00-\x20]+|[\x00-\x20]+\z"

# Greeting put before each name by ``greet``.
GREETING = "HelloWorld"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_fields(col: Column | str, sep: str = "\t") -> Column:
    """Split text on a literal separator and drop trailing empty fields.

    This is the JVM ``String.split`` rule: ``"a\\tb\\t"`` gives ``[a, b]``,
    inner empty fields stay, a line of separators only gives no field and an
    empty input gives one empty field.  A null input gives null.
    """
    import re

    c = _col(col)
    parts = F.split(c, re.escape(sep), -1)
    # Number of fields up to the last non-empty one.
    keep = F.aggregate(
        F.transform(parts, lambda x, i: F.when(x != "", i + 1).otherwise(0)),
        F.lit(0),
        lambda acc, x: F.greatest(acc, x),
    )
    return F.when(c == "", F.array(F.lit(""))).otherwise(F.slice(parts, 1, keep))


def trim_control(col: Column | str) -> Column:
    """Strip leading and trailing characters with code point <= U+0020."""
    return F.regexp_replace(_col(col), _CONTROL_EDGES, "")


def join_fields(sep: str, *cols: Column | str, null_as: str = "") -> Column:
    """Join fields with a separator, writing nulls as ``null_as`` so that
    positions are kept."""
    return F.concat_ws(sep, *[F.coalesce(_col(c).cast("string"), F.lit(null_as)) for c in cols])


def to_number(col: Column | str, data_type: DataType | str, on_error: str = "null") -> Column:
    """Cast text to a number; ``on_error="null"`` turns bad values into null,
    ``on_error="fail"`` raises on them (ANSI cast)."""
    c = _col(col)
    if on_error == "fail":
        return c.cast(data_type)
    if on_error == "null":
        return c.try_cast(data_type)
    raise ValueError(f"on_error must be 'null' or 'fail', not {on_error!r}")


def epoch_day(ms: Column | str) -> Column:
    """UTC calendar date of an epoch-millisecond value."""
    return F.date_from_unix_date(F.floor(_col(ms) / MS_PER_DAY).cast("int"))


def time_parts(ms: Column | str) -> tuple[Column, Column, Column]:
    """UTC date, hour and minute of an epoch-millisecond value."""
    c = _col(ms)
    hour = F.pmod(F.floor(c / MS_PER_HOUR), F.lit(24)).cast("int")
    minute = F.pmod(F.floor(c / MS_PER_MINUTE), F.lit(60)).cast("int")
    return epoch_day(c), hour, minute


def format_event_time(ts: Column | str) -> tuple[Column, Column]:
    """An instant as UTC ``yyyy-MM-dd`` text and as epoch milliseconds."""
    ms = F.unix_millis(_col(ts))
    return F.date_format(epoch_day(ms), "yyyy-MM-dd"), ms


def arrival_batch(ts: Column | str, seconds: int = 10) -> Column:
    """Start of the epoch-aligned interval of ``seconds`` holding ``ts``.

    The stream's micro-batch interval: every record belongs to the logical
    batch named by this instant.
    """
    micros = F.unix_micros(_col(ts))
    width = seconds * 1_000_000
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(width)))


def parity_key(col: Column | str) -> Column:
    """1 for even values, 2 for odd ones (null stays null)."""
    c = _col(col)
    return F.when(c.isNull(), F.lit(None)).when(c % 2 == 0, F.lit(1)).otherwise(F.lit(2))


def field_at(col: Column | str, index: int) -> Column:
    """Zero-based array access that yields null past the end."""
    return F.get(_col(col), index)


def row_to_map(*cols: str) -> Column:
    """A map from column name to the column's value as text; nulls stay null."""
    pairs = []
    for name in cols:
        pairs += [F.lit(name), F.col(name).cast("string")]
    return F.create_map(*pairs)


INT_MIN, INT_MAX = -(2**31), 2**31 - 1


def add_ints(a: Column | str, b: Column | str) -> Column:
    """Integer addition: null if either side is null; a result outside the
    int range raises an error instead of wrapping, whatever the ANSI setting."""
    total = _col(a).cast("long") + _col(b).cast("long")
    return (
        F.when(total.isNull(), F.lit(None).cast("int"))
        .when(total.between(INT_MIN, INT_MAX), total.cast("int"))
        .otherwise(F.raise_error(F.lit("integer overflow in add_ints")).cast("int"))
    )


def greet(col: Column | str) -> Column:
    """Prefix text with the greeting and one space; null stays null."""
    return F.concat(F.lit(GREETING + " "), _col(col))
