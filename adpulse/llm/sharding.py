"""Cutting a corpus into shards along a Hilbert curve.

Several numeric metadata columns are quantised to a small grid.  A Hilbert
curve visits the grid so that neighbours on the curve are neighbours in every
dimension; documents sorted by it and cut into runs give shards with narrow
ranges in all dimensions at once, which readers skip by file statistics.
"""

from __future__ import annotations

from collections.abc import Mapping
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adpulse.llm.shared import running_totals


def hilbert_index(cell: tuple[int, ...], bits: int) -> int:
    """Place of a grid cell on the Hilbert curve through a grid of ``2**bits`` steps a side.

    Works from the coarsest bit down: the orthant of the cell gives the next
    digit (by its Gray code), then the curve inside that orthant is turned by
    exchanging or reflecting coordinates.
    """
    at, size = list(cell), len(cell)
    for bit in range(bits - 1, 0, -1):
        low = (1 << bit) - 1
        for i in range(size):
            if at[i] >> bit & 1:
                at[0] ^= low
            else:
                swap = (at[0] ^ at[i]) & low
                at[0] ^= swap
                at[i] ^= swap
    index = ones = 0
    for bit in range(bits - 1, -1, -1):
        for i in range(size):
            ones ^= at[i] >> bit & 1
            index = index << 1 | ones
    return index


def text_rank(text: Column) -> Column:
    """A number that orders strings by their first seven UTF-8 bytes; null for null."""
    start = F.substring(F.hex(F.encode(text, "UTF-8")), 1, 14)
    return F.conv(F.rpad(start, 14, "0"), 16, 10).cast("long")


def shard_slots(docs: DataFrame, shards: int, dimensions: Mapping[str, Column], bits: int = 4) -> DataFrame:
    """Add ``shard`` (from 0) and ``slot`` (gapless from 0 in each shard) to ``docs``.

    ``dimensions`` names up to three numeric columns.  Each is cut at its own
    quantiles into ``2**bits`` steps, null first.  Documents in one grid cell
    are ordered by a hash of their id.  Shards differ by one row at most, also
    when most documents share one cell or repeat an id.  With fewer documents
    than shards, some shards stay empty.  Columns named ``shard`` or ``slot``
    that ``docs`` already has are replaced.
    """
    steps, names = 1 << bits, list(dimensions)
    if len(names) * bits > 12:
        raise ValueError("the grid may have 4096 cells at most")
    cuts = docs.agg(F.count("*").alias("rows"), *[
        F.percentile_approx(dimensions[n], [i / steps for i in range(1, steps)], 10_000).alias(n) for n in names]).first()

    def step(name: str) -> Column:
        return sum((F.coalesce((dimensions[name] > cut).cast("int"), F.lit(0)) for cut in cuts[name] or []), F.lit(0))

    places = {cell: hilbert_index(cell, bits) for cell in product(range(steps), repeat=len(names))}
    place = F.element_at(F.lit([places[c] for c in sorted(places)]),
                         sum((step(n) * steps ** (len(names) - 1 - i) for i, n in enumerate(names)), F.lit(1)))
    whole = F.struct(*[c for c in docs.columns if c not in ("shard", "slot")])
    ranked = running_totals(docs.select(
        whole.alias("document"), "doc_id", place.alias("cell"), F.xxhash64(F.lit("shard"), "doc_id").alias("spread"),
        F.lit(1).cast("long").alias("one")), "one", restart=False)
    rows = max(1, cuts["rows"])
    return ranked.withColumn("shard", F.expr(f"int((before * {shards}L) div {rows}L)")).select(
        "document.*", "shard", F.expr(f"before - ((shard * {rows}L + {shards - 1}L) div {shards}L)").alias("slot"))


def document_dimensions(docs: DataFrame) -> dict[str, Column]:
    """Language, source and length: columns that readers of a corpus filter by."""
    return {"language": text_rank(docs["lang"]), "origin": text_rank(docs["source"]), "length": docs["n_chars"]}
