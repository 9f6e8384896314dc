"""Finding benchmark passages in training documents by winnowing.

From every window of ten words, the word group with the smallest hash is kept
as a fingerprint.  A passage of ten shared words has the same smallest group on
both sides, so joining the fingerprints finds every such passage; each match is
then extended to the whole window and compared word by word.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adpulse.llm.shared import ascii_lower, given_id, keyed
from adpulse.session import stored

# Java looks up characters listed one by one in a table, but tests ranges one after another for each character.
WORD = "[^" + "".join(rf"\x{code:02X}" for code in range(128) if not chr(code).isalnum()) + "]+"
PLACE_BITS = 31  # a text has fewer words than bytes, and those fit into 31 bits
BROADCAST_WINDOWS = 500_000  # about 100 MB


def words_of(text: Column) -> Column:
    """Lower-cased words of letters and digits; none for a null text."""
    return F.coalesce(F.regexp_extract_all(ascii_lower(text), F.lit(WORD), 0), F.array().cast("array<string>"))


def _groups(words: Column, length: int) -> Column:
    """Hash of the ``length`` words from each place on, with the place in the low bits.

    The smallest of several is thus the one with the smallest hash, and the
    first of those that are equal.
    """
    return F.transform(words, lambda _, i: F.shiftleft(
        F.shiftrightunsigned(F.xxhash64(F.slice(words, i + 1, length)), PLACE_BITS + 1), PLACE_BITS).bitwiseOR(i.cast("long")))


def _smallest(groups: Column, count: int) -> Column:
    """The smallest group of each ``count`` neighbours."""
    return F.transform(groups, lambda _, i: F.array_min(F.slice(groups, i + 1, count))) if count > 1 else groups


def _group_hash(packed: Column) -> Column:
    return F.shiftright(packed, PLACE_BITS)


def _place(packed: Column) -> Column:
    return packed.bitwiseAND(F.lit((1 << PLACE_BITS) - 1)).cast("int")


def benchmark_windows(benchmark: DataFrame, window: int, group: int) -> DataFrame:
    """Every window of every item: ``item_id``, ``span`` (its words), ``length``, ``mark`` and ``ahead``.

    ``mark`` is the hash of the window's fingerprint, which begins ``ahead``
    words into the window.  An item of fewer words is one window, and its own
    fingerprint.
    """
    items = benchmark.select(F.col("item_id").cast("string"), words_of(F.col("text")).alias("words")).where(F.size("words") > 0)
    long = items.where(F.size("words") >= window).withColumn("groups", _groups(F.col("words"), group))
    long = long.select("item_id", "words", F.posexplode(F.slice(
        _smallest(F.col("groups"), window - group + 1), F.lit(1), F.size("words") - window + 1)).alias("at", "packed"))
    long = long.select("item_id", F.slice("words", F.col("at") + 1, window).alias("span"), F.lit(window).alias("length"),
                       _group_hash(F.col("packed")).alias("mark"), (_place(F.col("packed")) - F.col("at")).alias("ahead"))
    short = items.where(F.size("words") < window).select(
        "item_id", F.col("words").alias("span"), F.size("words").alias("length"),
        F.shiftrightunsigned(F.xxhash64("words"), PLACE_BITS + 1).alias("mark"), F.lit(0).alias("ahead"))
    return long.unionByName(short)


def contamination(docs: DataFrame, benchmark: DataFrame, window: int = 10, group: int = 5) -> DataFrame:
    """How many words of each document lie in passages of benchmark items.

    Columns: ``doc_id``, ``n_words``, ``n_hit`` (words inside an occurrence of a
    window) and ``item_ids`` (sorted strings).  A document without words, or an
    empty benchmark, gives zeros.  Rows that repeat a ``doc_id`` must repeat its
    text; items without an id count as hits but are not listed.
    """
    windows = stored(benchmark_windows(benchmark, window, group), "benchmark-windows")
    lengths = [r["length"] for r in windows.select("length").distinct().collect()]  # at most ``window`` numbers
    if windows.count() <= BROADCAST_WINDOWS:
        windows = F.broadcast(windows)
    texts = keyed(docs).select("doc_id", words_of(F.col("text")).alias("words"))
    hits = None
    for length in lengths:
        size, count = (group, window - group + 1) if length == window else (length, 1)
        marked = texts.withColumn("groups", _groups(F.col("words"), size)).select(
            "doc_id", "words", F.explode(F.array_distinct(_smallest(F.col("groups"), count))).alias("packed"))
        marked = marked.withColumns({"mark": _group_hash(F.col("packed")), "place": _place(F.col("packed"))})
        start = F.col("place") - F.col("ahead")
        found = marked.join(windows.where(F.col("length") == length), "mark").where(start >= 0).where(
            F.slice("words", start + 1, F.lit(length)) == F.col("span")).select(
            "doc_id", "item_id", F.struct(start.alias("start"), (start + length).alias("stop")).alias("span"))
        hits = found if hits is None else hits.unionByName(found)

    counts = keyed(docs).select("doc_id", F.coalesce(
        F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("n_words"))
    if hits is None:
        return counts.select(given_id(), "n_words", F.lit(0).cast("long").alias("n_hit"), F.array().cast("array<string>").alias("item_ids"))
    # Both sets are bounded by the length of the document and of the benchmark.
    hits = hits.groupBy("doc_id").agg(F.collect_set("span").alias("spans"), F.collect_set("item_id").alias("items"))
    nothing = F.struct(F.lit(0).alias("upto"), F.lit(0).cast("long").alias("hit"))
    covered = F.aggregate(F.sort_array("spans"), nothing, lambda done, s: F.struct(
        F.greatest(done["upto"], s["stop"]).alias("upto"),
        (done["hit"] + F.greatest(F.lit(0), s["stop"] - F.greatest(done["upto"], s["start"]))).alias("hit")), lambda done: done["hit"])
    return counts.join(hits.select("doc_id", covered.alias("n_hit"), F.sort_array("items").alias("item_ids")), "doc_id", "left").select(
        given_id(), "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"))


def contamination_digests(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``contamination`` with the items as a count and one digest, and a verdict."""
    return contamination(docs, benchmark).select(
        "doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` without any passage of the benchmark, columns unchanged."""
    found = contamination(docs, benchmark).where("n_hit > 0").select(F.col("doc_id").alias("found_id")).distinct()
    return docs.join(found.hint("shuffle_hash"), docs["doc_id"].eqNullSafe(found["found_id"]), "left_anti")
