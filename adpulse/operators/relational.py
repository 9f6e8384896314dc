"""General relational operators: SQL over named tables, projections, filters,
joins, keyed aggregates and ordered positions."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.functions.scalar import split_fields, trim_control
from adpulse.session import checkpoint_dir


def run_sql(spark: SparkSession, query: str, **tables: DataFrame) -> DataFrame:
    """Register each keyword argument as a temporary view and run ``query``."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return spark.sql(query)


def project(df: DataFrame, *cols: str | int | Column) -> DataFrame:
    """Select columns by name, zero-based position or expression."""
    picked = [df.columns[c] if isinstance(c, int) else c for c in cols]
    return df.select(*picked)


def derive(df: DataFrame, **exprs: Column) -> DataFrame:
    """Add computed columns, such as ``square=F.col("x") * F.col("x")``."""
    return df.withColumns(exprs)


def filter_action(df: DataFrame, action: str = "view", col: str = "action") -> DataFrame:
    """Exact, case-sensitive equality filter."""
    return df.where(F.col(col) == action)


def filter_range(df: DataFrame, col: str, lo, hi) -> DataFrame:
    """Rows with ``lo <= col <= hi``."""
    return df.where(F.col(col).between(lo, hi))


def drop_denied(df: DataFrame, col: str, denied: Iterable[str], out: str | None = None) -> DataFrame:
    """Trim ``col`` of control characters and drop exact matches of ``denied``.

    The trimmed value is written to ``out`` (default: ``col``); empty lines
    pass.  The list is a literal IN set, so it travels inside the plan; for a
    list stored as a table use :func:`adpulse.operators.adclicks.exclude_listed`.
    """
    out = out or col
    trimmed = df.withColumn(out, trim_control(col))
    return trimmed.where(~F.col(out).isin(list(denied)))


def is_denied(col: str, denied: Iterable[str]) -> Column:
    """True when the trimmed value equals a denied word."""
    return F.coalesce(trim_control(col).isin(list(denied)), F.lit(False))


def explode_tokens(df: DataFrame, col: str, sep: str = ",", out: str = "token") -> DataFrame:
    """One row per field of ``col`` split on ``sep`` (trailing empty fields dropped)."""
    return df.withColumn(out, F.explode(split_fields(col, sep)))


def cartesian(left: DataFrame, right: DataFrame) -> DataFrame:
    """Every pair of rows, nulls and duplicates kept.

    The output is the product of the two sizes, whatever they are.
    """
    return left.crossJoin(right)


def count_by_key(df: DataFrame, keys: list[str], out: str = "count") -> DataFrame:
    """Rows per key (map-side combined before the shuffle)."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(out))


def sum_by_key(df: DataFrame, keys: list[str], value: str, out: str | None = None) -> DataFrame:
    """Sum of ``value`` per key."""
    return df.groupBy(*keys).agg(F.sum(value).alias(out or value))


def count_rows(df: DataFrame, out: str = "count") -> DataFrame:
    """Global row count as a one-row table."""
    return df.agg(F.count(F.lit(1)).alias(out))


def group_values(df: DataFrame, key: Column, value: str, key_name: str = "key",
                 out: str = "values") -> DataFrame:
    """Collect the values under a computed key, duplicates kept, sorted.

    Each group becomes one array, so group sizes must fit in one row; the
    keys here (such as a parity) bound the number of groups, not their size.
    """
    return df.groupBy(key.alias(key_name)).agg(F.sort_array(F.collect_list(value)).alias(out))


def concat_by_key(df: DataFrame, keys: list[str], value: str, sep: str = " ",
                  out: str | None = None) -> DataFrame:
    """Join each key's strings with ``sep``, duplicates kept, in value order."""
    return df.groupBy(*keys).agg(
        F.expr(f"listagg({value}, '{sep}') WITHIN GROUP (ORDER BY {value})").alias(out or value)
    )


def two_level_aggregate(df: DataFrame, keys: list[str], value: str, bucket: str,
                        zero: int = 4, out: str = "total") -> DataFrame:
    """Per (key, bucket): the larger of ``zero`` and the maximum value; then
    the sum of those partials per key.  The bucket is a column, so the result
    never depends on physical partitioning."""
    partial = df.groupBy(*keys, bucket).agg(
        F.greatest(F.max(value), F.lit(zero)).alias("_partial")
    )
    return partial.groupBy(*keys).agg(F.sum("_partial").cast("long").alias(out))


def sum_count_by_key(df: DataFrame, keys: list[str], value: str) -> DataFrame:
    """Sum of the non-null values and their number, per key."""
    return df.groupBy(*keys).agg(
        F.sum(value).cast("long").alias("total"), F.count(value).alias("n")
    )


def distinct_keys(df: DataFrame, cols: list[str]) -> DataFrame:
    """Distinct combinations of ``cols``."""
    return df.select(*cols).distinct()


def take_first(df: DataFrame, order_by: list[Column | str], n: int = 3) -> DataFrame:
    """The first ``n`` rows in the given order (a global top-k).

    Spark plans this as a per-task top-k followed by one small merge.
    """
    return df.orderBy(*order_by).limit(n)


_PART_BITS = 33


def with_positions(df: DataFrame, order_by: list[str], out: str = "position",
                   partitions: int | None = None) -> DataFrame:
    """Total sort of ``df`` with a gapless 1-based position per row.

    A global ``row_number`` would move every row into one task.  Instead the
    rows are range-partitioned on the (total) order, sorted inside each
    partition and numbered there.  The partition sizes, one small row per
    partition, become cumulative offsets added back in a narrow projection.
    The numbered data is checkpointed to the cluster's checkpoint folder so
    that a lost executor cannot change which partition a row falls in.
    """
    return _positions(df, order_by, out, partitions)[0]


def _positions(df: DataFrame, order_by: list[str], out: str, partitions: int | None = None) -> tuple[DataFrame, int]:
    """:func:`with_positions`, and the number of rows."""
    checkpoint_dir(df.sparkSession)
    # Without an explicit count the range shuffle uses the cluster's
    # spark.sql.shuffle.partitions and adaptive execution merges small
    # neighbouring ranges, which keeps their order.
    ranged = df.repartitionByRange(partitions, *order_by) if partitions else df.repartitionByRange(*order_by)
    numbered = (
        ranged
        .sortWithinPartitions(*order_by)
        .withColumn("_row_id", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    part = F.shiftright("_row_id", _PART_BITS)
    local = F.col("_row_id").bitwiseAND((1 << _PART_BITS) - 1)
    sizes = dict(
        numbered.groupBy(part.alias("p")).agg((F.max(local) + 1).alias("n")).collect()
    )
    offsets, running = [], 0
    for p in range(max(sizes) + 1 if sizes else 0):
        offsets.append(running)
        running += sizes.get(p, 0)
    if not offsets:
        return numbered.drop("_row_id").withColumn(out, F.lit(None).cast("long")), 0
    table = F.array(*[F.lit(o).cast("long") for o in offsets])
    position = F.element_at(table, (part + 1).cast("int")) + local + 1
    return numbered.withColumn(out, position.cast("long")).drop("_row_id"), running


def sort_rows(df: DataFrame, order_by: list[str], out: str = "position") -> DataFrame:
    """Distributed total sort with a position column."""
    return with_positions(df, order_by, out).orderBy(out)


def zip_rows(left: DataFrame, right: DataFrame, left_order: list[str], right_order: list[str],
             position: str = "position") -> DataFrame:
    """Pair rows of two tables by their position in the given orders.

    Both orders must be total.  Inputs of different length raise
    ``ValueError``; nothing is truncated.
    """
    lpos, n_left = _positions(left, left_order, position)
    rpos, n_right = _positions(right, right_order, position)
    if n_left != n_right:
        raise ValueError(f"cannot zip tables of different length: {n_left} and {n_right}")
    return lpos.join(rpos, on=position, how="inner")


def visit_stats(df: DataFrame, keys: list[str], item: str) -> DataFrame:
    """Views (rows) and distinct items per key."""
    return df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("views"), F.count_distinct(item).alias("pages")
    )


def visit_breakdown(df: DataFrame, keys: list[str], item: str) -> DataFrame:
    """Each key's total rows joined to its rows per item.

    The totals are sums of the counts per item, so the rows are read once and
    reduced before anything is joined.
    """
    per_item = df.groupBy(*keys, item).agg(F.count(F.lit(1)).alias("url_views"))
    totals = per_item.groupBy(*keys).agg(F.sum("url_views").alias("total"))
    return per_item.join(totals, on=keys, how="inner").select(*keys, item, "total", "url_views")
