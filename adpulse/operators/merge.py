"""Keyed merges of a fresh result into a stored table, as DataFrames.

Each returns the whole resulting table; writers (the table store or a JDBC
database) decide how it is persisted.  All are equi-joins or unions on the
key, so they partition by key and never need a nested-loop plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Spark 4 can plan a union of two children hash-partitioned on the same keys
# as a partition-wise zip; when adaptive execution then coalesces the two
# shuffles to different sizes the zip fails.  The merges below produce such
# unions, so they turn the partition-aware union off for their session.
_UNION_PARTITIONING = "spark.sql.unionOutputPartitioning"


def union_all(first: DataFrame, *more: DataFrame) -> DataFrame:
    """Union by column name, safe for co-partitioned inputs under AQE."""
    first.sparkSession.conf.set(_UNION_PARTITIONING, "false")
    out = first
    for df in more:
        out = out.unionByName(df)
    return out


def accumulate(stored: DataFrame, increments: DataFrame, keys: list[str],
               value: str = "clicks") -> DataFrame:
    """Existing keys get ``stored + increment``; new keys are inserted with
    their increment; other stored rows stay.

    Written as a union followed by a keyed sum, so both sides are combined
    map-side and a hot key never piles up on one side of a join.
    """
    cols = [*keys, value]
    both = union_all(stored.select(*cols), increments.select(*cols))
    return both.groupBy(*keys).agg(F.sum(value).cast("long").alias(value))


def upsert(stored: DataFrame, fresh: DataFrame, keys: list[str]) -> DataFrame:
    """Keys present in ``fresh`` take its row (replaced, not added); new keys
    are inserted; other stored rows stay."""
    cols = stored.columns
    kept = stored.join(fresh.select(*keys), on=keys, how="left_anti")
    return union_all(kept.select(*cols), fresh.select(*cols))


def replace_groups(stored: DataFrame, fresh: DataFrame, group_keys: list[str]) -> DataFrame:
    """Every group present in ``fresh`` is replaced whole by its fresh rows;
    other groups stay."""
    cols = stored.columns
    groups = fresh.select(*group_keys).distinct()
    kept = stored.join(groups, on=group_keys, how="left_anti")
    return union_all(kept.select(*cols), fresh.select(*cols))


def append_new(stored: DataFrame, candidates: DataFrame, key: str) -> DataFrame:
    """The candidate rows whose key is not stored yet, one per key.

    This is what an append-only sink adds; running it again after the append
    yields nothing.
    """
    return candidates.dropDuplicates([key]).join(stored.select(key), on=key, how="left_anti")
