"""Grid operators over sparse matrices stored as ``(i, j, value)`` cells."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Offsets (di, dj) of the eight neighbours of a cell.
NEIGHBOUR_OFFSETS = [(-1, -1), (-1, 0), (-1, 1), (0, -1), (0, 1), (1, -1), (1, 0), (1, 1)]


def grid_rows(cells: DataFrame) -> DataFrame:
    """One-row table with ``rows`` = 1 + the largest row index."""
    return cells.agg((F.max("i") + 1).alias("rows"))


def _inside(rows: Column, cols: Column | int) -> Column:
    cols = F.lit(cols) if isinstance(cols, int) else cols
    return (F.col("i") > 0) & (F.col("i") < rows - 1) & (F.col("j") > 0) & (F.col("j") < cols - 1)


def interior_cells(cells: DataFrame, rows: int | None = None, cols: int = 100) -> DataFrame:
    """Cells strictly inside the grid border, unchanged.

    Without ``rows`` the grid height is 1 + the largest ``i``, a scalar
    subquery: Spark computes it once with a map-side combined aggregate and
    applies it as a filter at the scan.
    """
    if rows is not None:
        return cells.where(_inside(F.lit(rows), cols))
    return cells.where(_inside(grid_rows(cells).scalar(), cols))


def spread_to_neighbours(cells: DataFrame, rows: int | None = None, cols: int = 100) -> DataFrame:
    """Each interior cell with a value sends ``value / 8`` to its eight
    neighbours; the result is the sum received per cell.

    Border cells receive but never send, a cell keeps none of its own value
    and cells that receive nothing are absent.  The fan-out is a literal
    array exploded inside the scan's stage; the sum is map-side combined.
    """
    senders = interior_cells(cells, rows, cols).where(F.col("value").isNotNull())
    offsets = F.array(*[F.struct(F.lit(di).alias("di"), F.lit(dj).alias("dj")) for di, dj in NEIGHBOUR_OFFSETS])
    sent = senders.select(
        "i", "j", (F.col("value") / 8).alias("share"), F.explode(offsets).alias("o")
    ).select(
        (F.col("i") + F.col("o.di")).alias("i"),
        (F.col("j") + F.col("o.dj")).alias("j"),
        "share",
    )
    return sent.groupBy("i", "j").agg(F.sum("share").alias("value"))
