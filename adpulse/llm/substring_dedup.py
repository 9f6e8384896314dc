"""Removing passages that earlier documents already contain.

A passage is a repeat if a run of words, 13 by default, also stands in a
document with a smaller id.  Runs are found level by level.  First come runs of
half the length: of all those inside a full run, the one with the smallest hash
stands for it, so that copies of a run are represented by copies of the same
half.  Only halves found in several documents are extended to full length, and
only full runs found in an earlier document are removed.  For longer runs, more
levels double the length each time.

Each task first settles what repeats among its own documents.  A passage that
many documents share thus sends one row for each batch of documents, not one
for each document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from adpulse.llm.shared import given_id, keyed, raw_texts

FIRST_LEVEL = 7
ODD = np.uint64(0x9E3779B97F4A7C15)


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(32))) * ODD
    return values ^ (values >> np.uint64(29))


def level_lengths(run: int) -> list[int]:
    """Window lengths from the first level up to ``run``, each at most twice the one before."""
    lengths = [run]
    while lengths[0] > FIRST_LEVEL:
        lengths.insert(0, (lengths[0] + 1) // 2)
    return lengths


def window_hashes(words: list[bytes], lengths: list[int]) -> list[np.ndarray]:
    """For each length, the hash of the window that starts at each word.

    A window is hashed as two overlapping windows of the length before.
    """
    hashes = np.fromiter(map(xxh64_intdigest, words), np.uint64, len(words))
    first = np.zeros(max(0, len(words) - lengths[0] + 1), np.uint64)
    for i in range(lengths[0] if len(first) else 0):
        first = first * ODD + hashes[i:i + len(first)]
    levels = [_mixed(first)]
    for half, length in zip(lengths, lengths[1:]):
        count = max(0, len(words) - length + 1)
        levels.append(_mixed(levels[-1][:count] * ODD + levels[-1][length - half:length - half + count]))
    return levels


def representatives(shorter: np.ndarray, span: int, count: int) -> np.ndarray:
    """For each of ``count`` windows, the place of the smallest of the ``span`` shorter ones inside it."""
    if not count:
        return np.zeros(0, np.int64)
    return np.lib.stride_tricks.sliding_window_view(shorter, span)[:count].argmin(axis=1) + np.arange(count)


def _in_id_order(batch: pa.RecordBatch) -> tuple[np.ndarray, list[list[bytes]], np.ndarray]:
    """Ids and words of a batch's documents sorted by id, and their places in the batch."""
    ids = batch.column("doc_id").to_numpy(zero_copy_only=False)
    order = np.argsort(ids, kind="stable")
    texts = raw_texts(batch)
    return ids[order], [texts[i].split() for i in order], order


def _columns(**columns) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict(columns)


def _first_of_each(hashes: np.ndarray, owners: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each row, the first owner of its hash, and whether the hash has several.

    ``owners`` is ascending.
    """
    order = np.argsort(hashes, kind="stable")
    ordered, owned = hashes[order], owners[order]
    starts = np.flatnonzero(np.r_[True, ordered[1:] != ordered[:-1]]) if len(order) else order
    sizes = np.diff(np.r_[starts, len(order)])
    first, several = np.empty_like(owners), np.empty(len(order), bool)
    first[order] = np.repeat(owned[starts], sizes)
    several[order] = np.repeat(owned[starts] != owned[starts + sizes - 1], sizes)
    return first, several


def _candidates(words: list[bytes], lengths: list[int], level: int, shared: np.ndarray | None) -> tuple[list[np.ndarray], np.ndarray]:
    """Window hashes up to ``level``, and the full runs that are still candidates.

    A run is one if its representative of the level before is in ``shared``.
    """
    run, hashes = lengths[-1], window_hashes(words, lengths[:level + 1])
    runs = np.arange(max(0, len(words) - run + 1))
    if level and len(runs):
        shorter = hashes[level - 1]
        runs = runs[np.isin(shorter[representatives(shorter, run - lengths[level - 1] + 1, len(runs))], shared)]
    return hashes, runs


def _shared_windows(texts: DataFrame, lengths: list[int], level: int) -> DataFrame:
    """For each document, the representative windows of this level that other documents have too."""
    run = lengths[-1]

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, texts, order = _in_id_order(batch)
            shared = batch.column("shared").to_pylist() if level else None
            found = []
            for i, words in enumerate(texts):
                hashes, runs = _candidates(words, lengths, level, np.array(shared[order[i]], np.int64).view(np.uint64) if level else None)
                count = max(0, len(words) - run + 1)
                found.append(np.unique(hashes[level][representatives(hashes[level], run - lengths[level] + 1, count)[runs]]))
            owners = np.repeat(np.arange(len(texts)), [len(f) for f in found])
            windows = np.concatenate([*found, np.zeros(0, np.uint64)])
            first, several = _first_of_each(windows, owners)
            # One document asks for each window; where a second has it, the answer is known.
            asks = owners == first
            yield _columns(meet=windows[asks].view(np.int64), doc_id=ids[owners[asks]], window=np.zeros(asks.sum(), np.int64))
            known, owners = windows[several], owners[several]
            yield _columns(meet=_mixed(known + owners.astype(np.uint64)).view(np.int64), doc_id=ids[owners], window=known.view(np.int64))

    met = texts.mapInArrow(send, "meet long, doc_id long, window long")
    window = F.when(F.col("window") != 0, F.col("window")).when(F.col("rows") > 1, F.col("meet"))
    return met.withColumn("rows", F.count("*").over(Window.partitionBy("meet"))).where("window != 0 OR rows > 1").groupBy("doc_id").agg(
        F.collect_list(window).alias("shared"))


def _repeated_runs(texts: DataFrame, lengths: list[int]) -> DataFrame:
    """For each document, what an earlier document has: stretches of words, and hashes of single runs."""
    run, last = lengths[-1], len(lengths) - 1

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, texts, order = _in_id_order(batch)
            shared = batch.column("shared").to_pylist() if last else None
            hashes, places = [], []
            for i, words in enumerate(texts):
                own, runs = _candidates(words, lengths, last, np.array(shared[order[i]], np.int64).view(np.uint64) if last else None)
                hashes.append(own[last][runs])
                places.append(runs)
            owners = np.repeat(np.arange(len(texts)), [len(p) for p in places])
            windows = np.concatenate([*hashes, np.zeros(0, np.uint64)])
            places = np.concatenate([*places, np.zeros(0, np.int64)])
            first, _ = _first_of_each(windows, owners)
            settled = ids[first] < ids[owners] if len(owners) else np.zeros(0, bool)
            asks, at = np.unique(windows[~settled], return_index=True)
            nowhere = np.zeros(len(asks), np.int64)
            yield _columns(meet=asks.view(np.int64), doc_id=ids[owners[~settled][at]], start=nowhere, stop=nowhere)
            # Neighbouring runs that are settled become one stretch.
            owners, places = owners[settled], places[settled]
            begins = np.flatnonzero(np.r_[True, (np.diff(places) != 1) | (np.diff(owners) != 0)]) if len(places) else places
            ends = np.r_[begins[1:], len(places)].astype(np.int64)[:len(begins)] - 1
            spread = _mixed(ids[owners[begins]].astype(np.uint64) * ODD + places[begins].astype(np.uint64))
            yield _columns(meet=spread.view(np.int64), doc_id=ids[owners[begins]], start=places[begins], stop=places[ends] + run)

    met = texts.mapInArrow(send, "meet long, doc_id long, start long, stop long")
    earliest, placed = F.min("doc_id").over(Window.partitionBy("meet")), F.col("stop") > 0
    return met.withColumn("earliest", earliest).where("stop > 0 OR earliest < doc_id").groupBy("doc_id").agg(
        F.collect_list(F.when(placed, F.col("start"))).alias("starts"), F.collect_list(F.when(placed, F.col("stop"))).alias("stops"),
        F.collect_list(F.when(~placed, F.col("meet"))).alias("runs"))


def remove_repeated_passages(docs: DataFrame, run: int = 13) -> DataFrame:
    """Drop every word in a run of ``run`` words that a document with a smaller id also has.

    Words are separated by ASCII white space.  Runs are judged on the texts as
    they come.  Columns: ``doc_id``, ``n_words``, ``n_removed`` and ``text``,
    the remaining words joined by single spaces.  A null text has no words.
    Rows that repeat an id must repeat its text, and are not each other's
    copies; a null id comes before all others.
    """
    texts, lengths = keyed(docs), level_lengths(run)
    candidates = texts
    for level in range(len(lengths) - 1):
        shared = _shared_windows(candidates, lengths, level)
        candidates = texts.join(shared.hint("shuffle_hash"), "doc_id")
    repeats = _repeated_runs(candidates, lengths)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, removed, kept = [], [], []
            marks = (batch.column(name).to_pylist() for name in ("starts", "stops", "runs"))
            for text, starts, stops, runs in zip(raw_texts(batch), *marks):
                words = text.split()
                counts.append(len(words))
                if runs:
                    found = np.isin(window_hashes(words, lengths)[-1], np.array(runs, np.int64).view(np.uint64))
                    starts, stops = [*starts, *np.flatnonzero(found)], [*stops, *np.flatnonzero(found) + run]
                if starts:
                    edges = np.zeros(len(words) + 1, np.int64)
                    np.add.at(edges, np.minimum(starts, len(words)), 1)
                    np.add.at(edges, np.minimum(stops, len(words)), -1)
                    words = [words[i] for i in np.flatnonzero(edges.cumsum()[:-1] == 0)]
                removed.append(counts[-1] - len(words))
                kept.append(b" ".join(words))
            yield _columns(doc_id=batch.column("doc_id"), n_words=pa.array(counts, pa.int64()), n_removed=pa.array(removed, pa.int64()),
                           text=pa.array(kept, pa.binary()).cast(pa.string()))

    cut_texts = texts.join(repeats.hint("shuffle_hash"), "doc_id", "left").mapInArrow(
        cut, "doc_id long, n_words long, n_removed long, text string")
    return cut_texts.select(given_id(), "n_words", "n_removed", "text")


def passage_digests(docs: DataFrame) -> DataFrame:
    """``remove_repeated_passages`` with the remaining text as a digest."""
    return remove_repeated_passages(docs).select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
