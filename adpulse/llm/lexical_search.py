"""Exact ranked search of a corpus by words, as blocked matrix products.

The searched items come in blocks of bounded size.  For each block, one pass
over the documents counts how often the block's terms occur.  The scores of a
tile of documents are then a product of two dense matrices: the weight of each
term in each document, times the number of times each item asks for the term.

All numbers are whole.  Terms are cut into tiles in which no sum can reach
2**53, so the floating-point product is exact in any order of addition; the
tiles are added as 64-bit integers.  Equal scores are ranked by document id.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adpulse.llm.shared import given_id, keyed, raw_texts
from adpulse.session import stored

# A term is a run of ASCII letters, digits and non-ASCII characters; A-Z count as a-z.
TERM_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()
BLOCK_BYTES, BLOCK_ITEMS = 1 << 18, 1 << 10
TILE_DOCS, TILE_TERMS = 1 << 10, 1 << 10
EXACT = 2**53
# A document weighs a term by less than this, times the term's own weight.
MOST_IMPACT = 10**6


def terms_of(text: bytes) -> list[bytes]:
    return text.translate(TERM_BYTES).split()


def term_counts(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """``doc_id``, ``length`` in terms, and the numbers and counts of the terms in ``vocabulary``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths, terms, counts = [], [], []
            for text in raw_texts(batch):
                words = terms_of(text)
                found = Counter(map(vocabulary.get, words))
                found.pop(None, None)
                lengths.append(len(words))
                terms.append([*found.keys()])
                counts.append([*found.values()])
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column("doc_id"), "length": pa.array(lengths, pa.int64()),
                "terms": pa.array(terms, pa.list_(pa.int32())), "counts": pa.array(counts, pa.list_(pa.int64()))})

    return keyed(docs).mapInArrow(run, "doc_id long, length long, terms array<int>, counts array<long>")


def term_tiles(wanted: list[Counter], weights: list[int]) -> list[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Cut the terms so that no score within a tile can reach ``EXACT``.

    ``wanted`` has each item's terms with their counts.  A tile is: its terms,
    then row, item and count of each entry of its matrix.  A term that one item
    repeats too often for one tile goes on in the next.
    """
    asking = [[] for _ in weights]
    for item, terms in enumerate(wanted):
        for term, times in terms.items():
            asking[term].append((item, times))
    tiles, rows, entries, sums = [], [], [], np.zeros(len(wanted))
    for term, left in enumerate(asking):
        bound = weights[term] * MOST_IMPACT
        while left and bound:
            items, times = map(np.array, zip(*left))
            now = np.minimum(times, (EXACT - 1 - sums[items]) // bound).astype(np.int64)
            if len(rows) == TILE_TERMS or not now.all():
                if rows:
                    tiles.append((rows, entries))
                    rows, entries, sums = [], [], np.zeros(len(wanted))
                    continue
            entries += [(len(rows), i, n) for i, n in zip(items, now) if n]
            rows.append(term)
            sums[items] += now * bound
            left = [(i, n) for i, n in zip(items, times - now) if n]
    tiles.append((rows, entries))
    return [(np.array(r), *np.array(e, np.int64).reshape(-1, 3).T) for r, e in tiles if r]


def best_rows(items: np.ndarray, ids: np.ndarray, scores: np.ndarray, top: int) -> np.ndarray:
    """Places of the ``top`` highest scores of each item; of equal scores, the smallest ids."""
    order = np.lexsort((ids, -scores, items))
    ordered = items[order]
    starts = np.flatnonzero(np.r_[True, ordered[1:] != ordered[:-1]]) if len(order) else order
    place = np.arange(len(order)) - np.repeat(starts, np.diff(np.r_[starts, len(order)]))
    return order[place < top]


def _search_block(docs: DataFrame, block: list, top: int) -> DataFrame:
    """The best documents of each task for each item of ``block``, a list of (item, text) rows."""
    vocabulary: dict[bytes, int] = {}
    wanted = [Counter(vocabulary.setdefault(t, len(vocabulary)) for t in terms_of((r["text"] or "").encode())) for r in block]
    counted = stored(term_counts(docs, vocabulary), "term-counts")
    known = counted.where("length > 0").agg(F.count("*").alias("docs"), F.sum("length").alias("total")).first()
    n, total = known["docs"], known["total"]
    # One row for each term of the block at most.
    holding = dict(counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect())
    weights = [math.floor(1000 * math.log((2 * n + 2) / (2 * holding.get(t, 0) + 1))) for t in range(len(vocabulary))]
    tiles, weights = term_tiles(wanted, weights), np.array(weights, np.int64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [np.zeros(0, np.int64)] * 3
        least = np.ones(len(block), np.int64)
        for batch in batches:
            for start in range(0, batch.num_rows, TILE_DOCS):
                ids, scores = _tile_scores(batch.slice(start, TILE_DOCS), tiles, weights, len(block), n, total)
                rows, items = np.nonzero(scores >= least)
                best = [np.concatenate(pair) for pair in zip(best, (items, ids[rows], scores[rows, items]))]
                best = [column[best_rows(*best, top)] for column in best]
                full = np.flatnonzero(np.bincount(best[0], minlength=len(block)) == top)
                lowest = np.full(len(block), np.iinfo(np.int64).max)
                np.minimum.at(lowest, best[0], best[2])
                least[full] = lowest[full]
        yield pa.RecordBatch.from_arrays([pa.array(c.astype(np.int64)) for c in best], ["item", "doc_id", "score"])

    found = counted.where("length > 0").mapInArrow(run, "item long, doc_id long, score long")
    return found.withColumn("task", F.spark_partition_id() % 64)


def _tile_scores(batch: pa.RecordBatch, tiles: list, weights: np.ndarray, items: int, n: int, total: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids of a tile of documents, and their scores for each item."""
    counts, terms = (batch.column(name).flatten().to_numpy() for name in ("counts", "terms"))
    rows = np.repeat(np.arange(batch.num_rows), np.diff(batch.column("terms").offsets.to_numpy()))
    # Python's own integers, as these products can pass 64 bits.
    spans = np.array([25 + 75 * length * n // total for length in batch.column("length").to_pylist()])
    impacts = weights[terms] * (10**9 * counts // (1000 * counts + 8 * spans[rows]))
    scores = np.zeros((batch.num_rows, items), np.int64)
    for tile, row, item, times in tiles:
        place = np.full(len(weights), -1)
        place[tile] = np.arange(len(tile))
        held = place[terms] >= 0
        weighed, asked = np.zeros((batch.num_rows, len(tile))), np.zeros((len(tile), items))
        weighed[rows[held], place[terms[held]]] = impacts[held]
        asked[row, item] = times
        scores += (weighed @ asked).astype(np.int64)
    return batch.column("doc_id").to_numpy(), scores


def search(docs: DataFrame, items: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` documents that score highest for each row of ``items``.

    ``items`` has ``item_id`` and ``text``.  Columns: ``item_id``, ``rank``
    from 1, ``doc_id`` and ``score``.  Only scores above 0 count, so an item
    whose text is null or has no terms in the corpus has no rows.  Rows of
    ``items`` that are the same count once, and rows that share an id but not
    a text are ranked together as one longer item.  Documents may repeat; a
    null document id comes before all others.
    """
    items = items.groupBy("item_id").agg(F.concat_ws("\n", F.sort_array(F.collect_set("text"))).alias("text"))
    items = stored(items, "items")
    size = items.agg(F.sum(F.octet_length("text")), F.count("*")).first()
    blocks = max(1, math.ceil((size[0] or 0) / BLOCK_BYTES), math.ceil(size[1] / BLOCK_ITEMS))
    found = []
    for number in range(blocks):
        # About BLOCK_BYTES and BLOCK_ITEMS at most: blocks are drawn by hash.
        block = items.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == number).collect()
        names = docs.sparkSession.createDataFrame([(i, r["item_id"]) for i, r in enumerate(block)], items.select(
            F.lit(0).cast("long").alias("item"), "item_id").schema)
        rank = lambda *by: F.row_number().over(Window.partitionBy("item", *by).orderBy(F.desc("score"), "doc_id"))
        best = _search_block(docs, block, top).withColumn("rank", rank("task")).where(F.col("rank") <= top)
        best = best.withColumn("rank", rank()).where(F.col("rank") <= top)
        found.append(best.join(F.broadcast(names), "item").select("item_id", "rank", given_id(), "score"))
    return reduce(DataFrame.union, found)
