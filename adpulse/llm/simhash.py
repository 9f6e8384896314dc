"""Near-duplicate documents by SimHash and multi-index hashing.

A fingerprint has 64 bits; similar texts get fingerprints that differ in few
bits.  Two fingerprints that differ in two bits or less are linked, and linked
documents form groups.

The index is split by segments of the fingerprint.  Within each segment, every
value at most one bit away is enumerated, and the fingerprint is entered under
that value together with the other segments.  Fingerprints within two bits of
each other meet in at least one entry, whichever segments the bits are in.  An
entry holds at most 65 different fingerprints, however many near copies there
are, so no group of copies is ever compared pair by pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from adpulse.llm.shared import given_id, keyed, raw_texts
from adpulse.session import stored

SEGMENT_BITS = 16
SEED = 42


def fingerprint(text: bytes, width: int) -> int:
    """SimHash of all ``width``-word groups of the text, as a signed 64-bit number.

    Words are separated by ASCII white space, A-Z count as a-z, and a repeated
    group counts each time.  A shorter text is one group; one without words has
    fingerprint 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    groups = map(b" ".join, zip(*(words[i:] for i in range(min(width, len(words))))))
    hashes = np.fromiter(map(xxh64_intdigest, groups, repeat(SEED)), np.uint64)
    ones = np.zeros(64, np.int64)
    for start in range(0, len(hashes), 1 << 14):
        part = hashes[start:start + (1 << 14)]
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.uint32)
    return int(np.packbits(ones * 2 > len(hashes)).view(np.int64)[0])


def fingerprints(docs: DataFrame, width: int) -> DataFrame:
    """``doc_id`` and ``fingerprint`` of every row of ``docs``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [fingerprint(text, width) for text in raw_texts(batch)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(prints, pa.int64())], ["doc_id", "fingerprint"])

    return keyed(docs).mapInArrow(run, "doc_id long, fingerprint long")


def near_links(prints: DataFrame) -> DataFrame:
    """Links between fingerprints that differ in one or two bits.

    ``prints`` has distinct values in ``fingerprint``.  In each index entry,
    all are linked to the smallest, which keeps every group connected.
    Columns: ``a`` and ``b``.
    """
    flips = [0] + [1 << (first + bit) for first in range(0, 64, SEGMENT_BITS) for bit in range(SEGMENT_BITS)]
    masks = [flip - (1 << 64) if flip >> 63 else flip for flip in flips]
    entries = prints.select("fingerprint", F.explode(F.lit(masks)).alias("flip")).select(
        F.col("fingerprint").bitwiseXOR(F.col("flip")).alias("entry"), F.col("fingerprint").alias("a"))
    met = entries.withColumn("b", F.min("a").over(Window.partitionBy("entry")))
    return met.where((F.col("a") != F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= 2)).select("a", "b").distinct()


def components(links: DataFrame) -> DataFrame:
    """The smallest member reachable from each end of a link.

    ``links`` has long columns ``a`` and ``b``.  Columns: ``node`` and
    ``root``.  In each round, a node takes the smallest root among its
    neighbours and then the root of that root, so chains shrink by half or
    more.  Tables stay as large as the links.
    """
    both = stored(links.union(links.select("b", "a")).distinct(), "links")
    roots = stored(both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("root")).select(
        "node", F.least("node", "root").alias("root")), "roots")
    while True:
        near = both.join(roots, both["b"] == roots["node"]).groupBy("a").agg(F.min("root").alias("near"))
        lower = stored(roots.join(near, roots["node"] == near["a"]).select(
            "node", F.least("root", "near").alias("root"), F.col("root").alias("was")), "roots")
        above = lower.select(F.col("node").alias("root"), F.col("root").alias("top"))
        roots = stored(lower.join(above, "root").select("node", F.least("root", "top").alias("root"), "was"), "roots")
        if roots.where("root != was").isEmpty():
            return roots.select("node", "root")


def near_duplicates(docs: DataFrame, width: int = 3) -> DataFrame:
    """The group of near copies that each document belongs to.

    Columns: ``doc_id``, ``fingerprint`` and ``component_id``, the smallest
    ``doc_id`` of the group.  Null and blank texts share fingerprint 0 and are
    linked like any other.  Rows may repeat.  A null id counts as the smallest.
    """
    prints = stored(fingerprints(docs, width), "fingerprints")
    firsts = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first")), "distinct-fingerprints")
    links = near_links(firsts)
    name = lambda side: firsts.select(F.col("fingerprint").alias(side), F.col("first").alias(f"first_{side}"))
    links = links.join(name("a"), "a").join(name("b"), "b").select(F.col("first_a").alias("a"), F.col("first_b").alias("b"))
    groups = firsts.join(components(links), F.col("first") == F.col("node"), "left").select(
        "fingerprint", F.coalesce("root", "first").alias("component"))
    return prints.join(groups, "fingerprint").select(given_id(), "fingerprint", given_id("component").alias("component_id"))


def near_duplicate_digests(docs: DataFrame) -> DataFrame:
    """``near_duplicates`` with the fingerprint as 16 hexadecimal digits."""
    return near_duplicates(docs).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def keep_one_each(docs: DataFrame) -> DataFrame:
    """The document with the smallest id of each group of near copies, columns unchanged.

    Rows that repeat a kept id all stay.
    """
    copies = near_duplicates(docs).where("NOT doc_id <=> component_id").select(F.col("doc_id").alias("copy_id")).distinct()
    return docs.join(copies.hint("shuffle_hash"), docs["doc_id"].eqNullSafe(copies["copy_id"]), "left_anti")
