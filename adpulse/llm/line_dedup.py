"""Dropping lines that many documents repeat, with an index that can undo it.

The index is a folder with two parts.  An exact table holds every reference
from a line to a document, as additions and removals, so that reference counts
are right after any sequence of changes.  Cuckoo filters, one set for each
shard of the lines, hold the lines that enough documents share.  They tell
quickly which lines of a document are worth a look into the exact table, and
forget a line when removals take its count below the limit.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from adpulse.llm import cuckoo
from adpulse.llm.shared import given_id, keyed, raw_texts
from adpulse.session import scratch_folder, stored

SPACE = b" \t\n\v\f\r"
BROADCAST_BYTES = 64 << 20


def line_key(line: bytes, shortest: int) -> bytes | None:
    """Digest of the trimmed line with A-Z lower-cased; None if it has under ``shortest`` characters."""
    line = line.strip(SPACE).lower()
    if len(line) < shortest or len(line) < 4 * shortest and len(line.decode("utf-8", "replace")) < shortest:
        return None
    return xxh3_128_digest(line)


def _shards_and_keys(lines: list[bytes], shards: int) -> tuple[np.ndarray, np.ndarray]:
    halves = np.frombuffer(b"".join(lines), "<u8").reshape(-1, 2)
    return (halves[:, 0] % np.uint64(shards)).astype(np.int32), halves[:, 1].astype(np.uint64)


class LineIndex:
    """Which lines occur in how many documents, kept in the folder ``root``.

    Only lines of ``shortest`` or more characters count.  A line is repeated
    once ``least`` documents have it.  One writer at a time may change an index.
    """

    def __init__(self, spark: SparkSession, root: str, shards: int = 64, least: int = 3, shortest: int = 20):
        self.spark, self.root, self.shards, self.least, self.shortest = spark, root, shards, least, shortest
        self.changes = 0

    def _path(self, part: str, number: int) -> str:
        return f"{self.root}/{part}/{number:06d}"

    def references(self, docs: DataFrame, known: dict[int, list[np.ndarray]] | None = None) -> DataFrame:
        """``shard``, ``line`` and ``doc_id`` for each different line of each document.

        With ``known`` filters, lines that none of them holds are left out.
        """
        shards, shortest = self.shards, self.shortest
        filters = self.spark.sparkContext.broadcast(known)  # at most BROADCAST_BYTES

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                found = [{line_key(line, shortest) for line in text.split(b"\n")} - {None} for text in raw_texts(batch)]
                owners = np.repeat(np.arange(len(found)), [len(f) for f in found])
                lines = [line for f in found for line in f]
                shard, keys = _shards_and_keys(lines, shards)
                keep = np.ones(len(lines), bool)
                if filters.value is not None:
                    for s in np.unique(shard):
                        own = shard == s
                        keep[own] = np.any([np.zeros(own.sum(), bool), *(cuckoo.contains(t, keys[own]) for t in filters.value.get(int(s), []))], axis=0)
                rows = np.flatnonzero(keep)
                yield pa.RecordBatch.from_pydict({
                    "shard": pa.array(shard[rows]), "line": pa.array([lines[i] for i in rows], pa.binary()),
                    "doc_id": batch.column("doc_id").take(pa.array(owners[rows]))})

        return keyed(docs).mapInArrow(run, "shard int, line binary, doc_id long")

    def _log(self, upto: int) -> DataFrame:
        """All changes so far: ``change`` is how many references a row adds or takes."""
        logs = [self.spark.read.parquet(self._path("changes", n)).withColumn("number", F.lit(n)) for n in range(1, upto + 1)]
        log = logs[0]
        for more in logs[1:]:
            log = log.unionByName(more)
        return log

    def counts(self) -> DataFrame:
        """``line``, ``documents`` that have it and the ``last`` of them, for repeated lines."""
        held = self._log(self.changes).groupBy("line", "doc_id").agg(F.sum("change").alias("held")).where("held > 0")
        return held.groupBy("line").agg(F.count("*").alias("documents"), F.max("doc_id").alias("last")).where(F.col("documents") >= self.least)

    def add(self, docs: DataFrame) -> None:
        """Count the lines of new documents."""
        self._change(self.references(docs).withColumn("change", F.lit(1)))

    def remove(self, docs: DataFrame) -> None:
        """Forget documents by ``doc_id``, as if they had never been added."""
        gone = keyed(docs.withColumn("text", F.lit(None).cast("string"))).select("doc_id").distinct()
        if self.changes:
            held = self._log(self.changes).join(gone, "doc_id", "left_semi").groupBy("shard", "line", "doc_id").agg(F.sum("change").alias("held"))
            self._change(held.where("held > 0").select("shard", "line", "doc_id", (-F.col("held")).cast("int").alias("change")))

    def _change(self, rows: DataFrame) -> None:
        """Write changes, then bring the filters in line with the new counts."""
        now = self.changes + 1
        rows.write.parquet(self._path("changes", now))
        held = self._log(now).groupBy("shard", "line", "doc_id").agg(
            F.sum("change").alias("after"), F.sum(F.when(F.col("number") < now, F.col("change")).otherwise(0)).alias("before"))
        crossed = held.groupBy("shard", "line").agg(
            (F.count_if(F.col("after") > 0) >= self.least).alias("after"),
            (F.count_if(F.col("before") > 0) >= self.least).alias("before")).where("after != before").select("shard", "line", "after")
        shards = self.shards
        tables = self.spark.read.parquet(self._path("filters", self.changes)) if self.changes else \
            self.spark.createDataFrame([], "shard int, filter binary")

        def update(lines: pd.DataFrame, old: pd.DataFrame) -> pd.DataFrame:
            filters = [np.frombuffer(f, np.uint16).reshape(-1, cuckoo.SLOTS) for f in old["filter"]]
            shard = int((lines if len(lines) else old)["shard"].iloc[0])
            if len(lines):
                keys, new = _shards_and_keys(list(lines["line"]), shards)[1], lines["after"].to_numpy(bool)
                gone, new = keys[~new], keys[new]
                for i, table in enumerate(filters):
                    filters[i], held = cuckoo.remove(table, gone)
                    gone = gone[~held]
                if len(new):
                    # The last filter takes what fits; otherwise a larger one follows it.
                    room = filters and (np.count_nonzero(filters[-1]) + len(new)) <= cuckoo.LOAD * filters[-1].size
                    grown = cuckoo.insert(filters[-1], new) if room else None
                    if grown is not None:
                        filters[-1] = grown
                    else:
                        size = max(len(new), 2 * filters[-1].size if filters else 0)
                        while (table := cuckoo.insert(cuckoo.new_filter(size), new)) is None:
                            size *= 2
                        filters.append(table)
            return pd.DataFrame({"shard": shard, "filter": [f.tobytes() for f in filters]})

        crossed.groupBy("shard").cogroup(tables.groupBy("shard")).applyInPandas(update, "shard int, filter binary").write.parquet(
            self._path("filters", now))
        self.changes = now

    def _known(self) -> dict[int, list[np.ndarray]] | None:
        """The filters, or None if they are too large to send to every task."""
        filters = self.spark.read.parquet(self._path("filters", self.changes))
        if (filters.agg(F.sum(F.octet_length("filter"))).first()[0] or 0) > BROADCAST_BYTES:
            return None
        known: dict[int, list[np.ndarray]] = {}
        for row in filters.orderBy("shard").collect():
            known.setdefault(row["shard"], []).append(np.frombuffer(row["filter"], np.uint16).reshape(-1, cuckoo.SLOTS))
        return known

    def clean(self, docs: DataFrame) -> DataFrame:
        """Drop repeated lines from ``docs`` except in the last document that has them.

        Columns: ``doc_id``, ``n_lines``, ``n_dropped`` and ``text``, the other
        lines joined by line breaks.  A null or empty text is one empty line.
        Rows that repeat an id count as one document; a null id is the smallest.
        """
        shortest = self.shortest
        if not self.changes:
            self.add(docs.limit(0))
        # Counts are stored, so that Spark can split the tasks of a very frequent line in this join.
        counts = stored(self.counts(), "line-counts")
        repeated = self.references(docs, self._known()).join(counts, "line").where("doc_id != last")
        drops = repeated.groupBy("doc_id").agg(F.collect_set("line").alias("drops"))

        def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                counts, dropped, kept = [], [], []
                for text, drops in zip(raw_texts(batch), batch.column("drops").to_pylist()):
                    lines = text.split(b"\n")
                    gone = set(drops or ())
                    left = [line for line in lines if line_key(line, shortest) not in gone] if gone else lines
                    counts.append(len(lines))
                    dropped.append(len(lines) - len(left))
                    kept.append(b"\n".join(left))
                yield pa.RecordBatch.from_pydict({
                    "doc_id": batch.column("doc_id"), "n_lines": pa.array(counts, pa.int64()), "n_dropped": pa.array(dropped, pa.int64()),
                    "text": pa.array(kept, pa.binary()).cast(pa.string())})

        return keyed(docs).join(drops.hint("shuffle_hash"), "doc_id", "left").mapInArrow(
            cut, "doc_id long, n_lines long, n_dropped long, text string").select(given_id(), "n_lines", "n_dropped", "text")


def line_digests(docs: DataFrame) -> DataFrame:
    """Index all documents, clean them, and return the remaining texts as digests."""
    index = LineIndex(docs.sparkSession, scratch_folder(docs.sparkSession, "line-index"))
    index.add(docs)
    return index.clean(docs).select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
