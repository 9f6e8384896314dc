"""Helpers shared by the corpus operators."""

from __future__ import annotations

import string

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"
# Stands in for a null id while rows are keyed, so that joins keep the row.
NO_ID = -(2**63)


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z and leave every other character as it is."""
    return F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase))


def keyed(docs: DataFrame, text: str = "text") -> DataFrame:
    """``doc_id`` and ``text`` alone, with a null id replaced by ``NO_ID``."""
    return docs.select(F.coalesce("doc_id", F.lit(NO_ID)).cast("long").alias("doc_id"), F.col(text).alias("text"))


def given_id(name: str = "doc_id") -> Column:
    """The id as it was before ``keyed``."""
    return F.nullif(F.col(name), F.lit(NO_ID)).alias(name)


def raw_texts(batch: pa.RecordBatch, name: str = "text") -> list[bytes]:
    """The UTF-8 bytes of a text column; null counts as empty."""
    return [t or b"" for t in batch.column(name).cast(pa.binary()).to_pylist()]


def running_totals(rows: DataFrame, value: str, restart: bool) -> DataFrame:
    """Add ``before``: the sum of ``value`` over the rows in front of each row.

    Rows are ordered by ``cell`` (a non-null int with at most some thousand
    values), then by ``spread`` (a long spread evenly over its range).  With
    ``restart`` the sum starts again in each cell.  Cells are cut into blocks
    of about equal row counts, so a cell that holds most rows is summed by
    many tasks; the result does not depend on the number of blocks.
    """
    blocks = 4 * int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cells = rows.groupBy("cell").agg(F.count("*").alias("n"))
    cells = cells.select("cell", F.ceil(F.col("n") * blocks / F.sum("n").over(Window.partitionBy())).alias("cuts"))
    share = F.col("spread") / F.lit(2.0**64) + 0.5
    cut = rows.join(F.broadcast(cells), "cell").withColumn(
        "block", F.least(F.floor(share * F.col("cuts")), F.col("cuts") - 1)).drop("cuts")
    in_order = Window.orderBy("cell", "block") if not restart else Window.partitionBy("cell").orderBy("block")
    # At most one row for each cell and four for each shuffle partition.
    starts = cut.groupBy("cell", "block").agg(F.sum(value).alias("total")).select(
        "cell", "block", (F.sum("total").over(in_order) - F.col("total")).alias("start"))
    in_block = Window.partitionBy("cell", "block").orderBy("spread", "doc_id")
    return (
        cut.withColumn("upto", F.sum(value).over(in_block.rowsBetween(Window.unboundedPreceding, 0)))
        .join(F.broadcast(starts), ["cell", "block"])
        .withColumn("before", F.col("start") + F.col("upto") - F.col(value))
        .drop("block", "start", "upto")
    )
