"""Exact duplicates by an exchange of compressed fingerprints.

Documents are taken in chunks.  Each chunk sends the sorted fingerprints of its
texts to their owners, as Golomb-coded differences of one to two bytes each.
An owner answers with one bit for each fingerprint: whether another chunk has
it too.  Only documents so suspected, or repeated within their chunk, are
shuffled with their texts, which are then compared byte by byte.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adpulse.llm.shared import ascii_lower, given_id, keyed, raw_texts
from adpulse.session import stored

SPARE_BITS = 8  # a fingerprint meets a different text's with a chance of 1 in 256


def golomb_encode(values: np.ndarray) -> bytes:
    """Code ascending distinct numbers by their differences.

    The low bits of each difference are stored as they are, the rest in unary.
    """
    steps = np.diff(values, prepend=np.uint64(0))
    low = max(0, int(values[-1] // np.uint64(len(values))).bit_length() - 1) if len(values) else 0
    unary = np.zeros(int((steps >> np.uint64(low)).sum()) + len(steps), np.uint8)
    unary[np.cumsum((steps >> np.uint64(low)) + np.uint64(1)).astype(np.int64) - 1] = 1
    places = np.arange(low, dtype=np.uint64)
    rest = ((steps[:, None] >> places) & np.uint64(1)).astype(np.uint8)
    return np.array([len(values), low, len(unary)], np.int64).tobytes() + np.packbits(unary).tobytes() + np.packbits(rest).tobytes()


def golomb_decode(code: bytes) -> np.ndarray:
    count, low, length = np.frombuffer(code, np.int64, 3)
    body = np.frombuffer(code, np.uint8, offset=24)
    cut = (length + 7) // 8
    ends = np.flatnonzero(np.unpackbits(body[:cut], count=int(length)))
    high = np.diff(ends, prepend=-1) - 1
    rest = np.unpackbits(body[cut:], count=int(count * low)).reshape(count, low).astype(np.uint64)
    steps = (high.astype(np.uint64) << np.uint64(low)) + (rest << np.arange(low, dtype=np.uint64)).sum(axis=1, dtype=np.uint64)
    return np.cumsum(steps, dtype=np.uint64)


def _text_hashes(docs: DataFrame) -> DataFrame:
    """``chunk``, ``doc_id`` and SHA-256 of each lower-cased text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get().partitionId() << 32
        for number, batch in enumerate(batches):
            hashes = [hashlib.sha256(text.lower()).digest() for text in raw_texts(batch)]
            yield pa.RecordBatch.from_pydict({
                "chunk": pa.array(np.full(len(hashes), task + number)), "doc_id": batch.column("doc_id"), "sha": pa.array(hashes, pa.binary())})

    return docs.mapInArrow(run, "chunk long, doc_id long, sha binary")


def _suspects(hashes: DataFrame) -> DataFrame:
    """Ids of documents whose fingerprint is not the only one of its kind."""
    owners = int(hashes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bits = min(64, max(1, hashes.count()).bit_length() + SPARE_BITS)

    def prints(sha: pd.Series) -> np.ndarray:
        first = np.frombuffer(b"".join(s[:8] for s in sha), ">u8").astype(np.uint64)
        return first >> np.uint64(64 - bits)

    def owner(values: np.ndarray) -> np.ndarray:
        return (values.astype(np.float64) * (owners / 2.0**bits)).astype(np.int64)

    def send(rows: pd.DataFrame) -> pd.DataFrame:
        values = np.unique(prints(rows["sha"]))
        starts = np.flatnonzero(np.diff(owner(values), prepend=-1))
        parts = np.split(values, starts[1:])
        return pd.DataFrame({"owner": owner(values[starts]), "chunk": rows["chunk"].iloc[0], "code": [golomb_encode(p) for p in parts]})

    def answer(rows: pd.DataFrame) -> pd.DataFrame:
        parts = [golomb_decode(code) for code in rows["code"]]
        values, counts = np.unique(np.concatenate(parts), return_counts=True)
        shared = values[counts > 1]
        return pd.DataFrame({"chunk": rows["chunk"], "owner": rows["owner"], "bits": [np.packbits(np.isin(p, shared)).tobytes() for p in parts]})

    def mark(rows: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        own = prints(rows["sha"])
        values, place, counts = np.unique(own, return_inverse=True, return_counts=True)
        sizes = np.bincount(owner(values), minlength=owners)
        flags = [np.unpackbits(np.frombuffer(bits_, np.uint8), count=sizes[o])
                 for o, bits_ in sorted(zip(answers["owner"], answers["bits"]))]
        return rows.loc[((np.concatenate(flags) > 0) | (counts > 1))[place], ["doc_id"]]

    sent = hashes.groupBy("chunk").applyInPandas(send, "owner long, chunk long, code binary")
    answers = sent.groupBy("owner").applyInPandas(answer, "chunk long, owner long, bits binary")
    return hashes.groupBy("chunk").cogroup(answers.groupBy("chunk")).applyInPandas(mark, "doc_id long")


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """For each document, which of the documents with the same text stays.

    Texts are equal if they are identical after lower-casing A-Z; null counts
    as empty.  Columns: ``doc_id``, ``keep_id`` (the largest id of the group),
    ``group_size`` (rows), ``kept`` and ``text_sha256`` (of the lower-cased
    text).  Rows that repeat an id each count; a null id is the smallest.
    """
    texts = keyed(docs)
    hashes = stored(_text_hashes(texts), "text-hashes")
    suspects = _suspects(hashes).distinct()
    compared = texts.join(suspects.hint("shuffle_hash"), "doc_id", "left_semi").groupBy(
        ascii_lower(F.coalesce("text", F.lit(""))).alias("same")).agg(F.max("doc_id").alias("keep"), F.count("*").alias("rows"))
    groups = compared.where("rows > 1").select(F.unhex(F.sha2("same", 256)).alias("sha"), "keep", "rows")
    keep = F.coalesce("keep", "doc_id")
    return hashes.join(groups, "sha", "left").select(
        given_id(), F.nullif(keep, F.lit(-(2**63))).alias("keep_id"), F.coalesce("rows", F.lit(1)).cast("long").alias("group_size"),
        (keep == F.col("doc_id")).alias("kept"), F.lower(F.hex("sha")).alias("text_sha256"))
