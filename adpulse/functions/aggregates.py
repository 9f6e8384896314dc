"""Aggregate and session-function helpers exposed to SQL users."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_TO_LONG = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
_TO_DOUBLE = (T.FloatType, T.DoubleType, T.StringType)


def typed_sum_expr(df: DataFrame, col: str) -> Column:
    """The sum of one column whose result type follows the input type.

    byte, short, int and long sum to bigint; a timestamp sums its whole epoch
    seconds (rounded down) to bigint; float, double and text sum to double,
    with unparseable text skipped.  Any other type, including boolean,
    decimal, date and nested types, is rejected before the job runs.  Nulls
    are skipped and an empty or all-null input gives null.
    """
    field = df.schema[col]
    dt = field.dataType
    c = F.col(col)
    if isinstance(dt, _TO_LONG):
        return F.sum(c.cast("long"))
    if isinstance(dt, (T.TimestampType, T.TimestampNTZType)):
        return F.sum(F.floor(F.unix_micros(c.cast("timestamp")) / 1_000_000).cast("long"))
    if isinstance(dt, T.StringType):
        return F.sum(c.try_cast("double"))
    if isinstance(dt, _TO_DOUBLE):
        return F.sum(c.cast("double"))
    raise TypeError(f"typed_sum does not accept column {col!r} of type {dt.simpleString()}")


def typed_sum(df: DataFrame, col: str, keys: list[str] | None = None,
              alias: str | None = None) -> DataFrame:
    """Typed sum of ``col``, per ``keys`` or over the whole table."""
    expr = typed_sum_expr(df, col).alias(alias or f"{col}_sum")
    if keys:
        return df.groupBy(*keys).agg(expr)
    return df.agg(expr)


def temporary_function(spark: SparkSession, name: str, params: str, returns: str,
                       body: str) -> "TemporaryFunction":
    """A session SQL function, created on entry and dropped on exit.

    ``params`` is a SQL parameter list such as ``"a INT, b INT"`` and ``body``
    the SQL expression returned.  The function is evaluated natively by
    Catalyst, with no Python in the loop::

        with temporary_function(spark, "add_ints", "a INT, b INT", "INT", "a + b"):
            spark.sql("SELECT add_ints(i, j) FROM grid_cells")
    """
    return TemporaryFunction(spark, name, params, returns, body)


class TemporaryFunction:
    """Context manager behind :func:`temporary_function`."""

    def __init__(self, spark: SparkSession, name: str, params: str, returns: str, body: str):
        self.spark = spark
        self.name = name
        self.params = params
        self.returns = returns
        self.body = body

    def create(self) -> None:
        self.spark.sql(
            f"CREATE OR REPLACE TEMPORARY FUNCTION {self.name}({self.params}) "
            f"RETURNS {self.returns} RETURN {self.body}"
        )

    def drop(self) -> None:
        self.spark.sql(f"DROP TEMPORARY FUNCTION IF EXISTS {self.name}")

    def __enter__(self) -> "TemporaryFunction":
        self.create()
        return self

    def __exit__(self, *exc) -> None:
        self.drop()
