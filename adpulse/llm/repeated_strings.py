"""Removing byte strings that stand earlier in the corpus.

Documents are dealt into chunks.  In every string of 100 bytes, the piece of 32
bytes with the smallest rolling hash is its anchor; neighbouring strings mostly
share one.  The text around an anchor, as far as the strings go that have this
anchor, is a passage.

1. Only anchors that occur twice somewhere can lie in repeated strings.
2. A passage that stands earlier as a whole is settled by its fingerprint.  This
   is the inside of all copied text, however often it was copied.
3. What is left are passages that share an anchor but differ: the edges of
   copies.  They are gathered by anchor and put in suffix order by prefix-free
   parsing, which brings equal strings together.  They are compared byte by
   byte, and all but the earliest are removed.

An anchor can have very many different passages, for instance in a line that
every page carries.  Their strings are then dealt out one by one.
"""

from __future__ import annotations

from collections import Counter
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from adpulse.llm.shared import given_id, keyed, raw_texts
from adpulse.llm.suffix_order import equal_runs

CHUNK_BYTES = 1 << 22
ANCHOR_BYTES = 32
# Different passages of one anchor that one task may gather.
MOST_PASSAGES = 1024
# Groups of anchors for each chunk of text.
GROUPS = 8
PASSAGE, ANCHOR, SETTLED = range(3)


class Hashes:
    """Hashes of any part of ``data``, from running sums of a rolling hash."""

    def __init__(self, data: np.ndarray, seed: int):
        table, step = _letters(seed)
        powers = np.full(len(data) + 1, step, np.uint64)
        powers[0] = 1
        powers = np.cumprod(powers)
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(table[data] * powers[:-1], out=self.sums[1:])
        back = np.full(len(data) + 1, pow(int(step), -1, 2**64), np.uint64)
        back[0] = 1
        self.back = np.cumprod(back)

    def parts(self, starts: np.ndarray | slice, stops: np.ndarray | slice) -> np.ndarray:
        start_sums = self.sums[starts]
        mixed = (self.sums[stops] - start_sums) * self.back[starts]
        mixed = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
        return mixed ^ (mixed >> np.uint64(29))


@cache
def _letters(seed: int) -> tuple[np.ndarray, np.uint64]:
    """A random odd number for each byte, and one to multiply with at each step."""
    drawn = np.random.default_rng(seed).integers(0, 2**64, 257, np.uint64)
    return drawn[:256] | np.uint64(1), drawn[256] >> np.uint64(3) << np.uint64(3) | np.uint64(5)


def passages(texts: list[bytes], run: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The stretches of starts of ``run`` bytes that share an anchor, and the place of the anchor.

    Columns: text, first start, end of the starts, anchor; the last three
    count the bytes of the joined texts.
    """
    data, sizes = np.frombuffer(b"".join(texts), np.uint8), np.array([len(t) for t in texts], np.int64)
    if not (sizes >= run).any():
        return tuple(np.zeros(0, np.int64) for _ in range(4))
    pieces = len(data) - ANCHOR_BYTES + 1
    places = np.arange(pieces, dtype=np.uint64)
    low = np.uint64(2**32 - 1)
    # The upper half of the hash decides, then the place, from the right.
    least = Hashes(data, 1).parts(slice(0, pieces), slice(ANCHOR_BYTES, None)) & ~low | low - places
    span, width = run - ANCHOR_BYTES + 1, 1
    while width < span:
        step = min(width, span - width)
        least, width = np.minimum(least[:len(least) - step], least[step:]), width + step
    anchors = (low - (least & low)).astype(np.int64)
    ends = np.cumsum(sizes)
    inside = np.repeat(ends, sizes)[:len(anchors)] - np.arange(len(anchors)) >= run
    starts = np.flatnonzero(inside)
    own = anchors[starts]
    first = np.flatnonzero(np.r_[True, (own[1:] != own[:-1]) | (starts[1:] != starts[:-1] + 1)])
    last = np.r_[first[1:], len(starts)] - 1
    return np.searchsorted(ends, starts[first], "right"), starts[first], starts[last] + 1, own[first]


def _documents(table: pa.Table) -> tuple[list[tuple[int, bytes]], list[int]]:
    """The different documents of a chunk in the order of their ids, and how often each occurs."""
    rows = sorted(Counter(zip(table.column("doc_id").to_pylist(), raw_texts(table))).items())
    return [row for row, _ in rows], [times for _, times in rows]


def _signed(values: np.ndarray) -> np.ndarray:
    return values.view(np.int64)


def _stretches(**columns: np.ndarray) -> dict[str, np.ndarray]:
    """Join neighbouring stretches of starts: ``at``, the text's number, ``start`` and ``stop``, and columns that belong to the text."""
    order = np.lexsort((columns["start"], columns["at"]))
    columns = {name: values[order] for name, values in columns.items()}
    at, start, stop = columns["at"], columns["start"], columns["stop"]
    heads = np.flatnonzero(np.r_[True, (at[1:] != at[:-1]) | (start[1:] != stop[:-1])][:len(at)])
    joined = {name: values[heads] for name, values in columns.items()}
    return joined | {"stop": stop[np.r_[heads[1:], len(at)][:len(heads)] - 1]}


def _found(table: pa.Table, run: int) -> tuple:
    """A chunk's documents, joined bytes, where each begins, its passages, and the anchors' hashes."""
    documents, _ = _documents(table)
    texts = [text for _, text in documents]
    data = np.frombuffer(b"".join(texts), np.uint8)
    of, starts, stops, anchors = passages(texts, run)
    hashes = Hashes(data, 2).parts(anchors, anchors + ANCHOR_BYTES)
    sizes = np.array([len(t) for t in texts], np.int64)
    return documents, data, np.cumsum(sizes) - sizes, of, starts, stops, hashes


def remove_repeated_strings(docs: DataFrame, run: int = 100) -> DataFrame:
    """Drop every byte that lies in a string of ``run`` bytes which also starts earlier.

    Earlier means in a document with a smaller id, or further ahead in the same
    one; the two places may overlap.  Strings lie within one document and are
    judged on the texts as they come.  ``run`` is 32 at least.  Columns:
    ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (removed stretches) and
    ``kept``, the bytes that stay, which can begin or end inside a character.  A
    null text counts as empty.  Rows that repeat an id must repeat its text,
    and are not each other's copies; a null id comes before all others.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    chunks = F.lit(size // CHUNK_BYTES + 1)
    texts = keyed(docs).select(F.pmod(F.xxhash64("doc_id", "text"), chunks).alias("chunk"), "doc_id", "text")
    by_chunk = texts.groupBy("chunk")

    def anchors_of(table: pa.Table) -> pa.Table:
        hashes, times = np.unique(_found(table, run)[-1], return_counts=True)
        # An anchor that the chunk holds twice is sent twice.
        hashes = np.repeat(hashes, np.minimum(times, 2))
        return pa.table({"anchor": _signed(hashes), "chunk": np.full(len(hashes), table.column("chunk")[0].as_py())})

    anchors = by_chunk.applyInArrow(anchors_of, "anchor long, chunk long")
    shared = anchors.withColumn("times", F.count("*").over(Window.partitionBy("anchor"))).where("times > 1").select("chunk", "anchor")

    def passages_of(table: pa.Table, shared: pa.Table) -> pa.Table:
        if not (table.num_rows and shared.num_rows):
            return _rows(SENT)
        documents, data, begins, of, starts, stops, hashes = _found(table, run)
        known = np.isin(hashes, shared.column("anchor").to_numpy().view(np.uint64))
        of, starts, stops, hashes = of[known], starts[known], stops[known], hashes[known]
        high, low = (Hashes(data, seed).parts(starts, stops + run - 1) for seed in (3, 4))
        ids = np.array([i for i, _ in documents])
        order = np.lexsort((starts, low, high))
        new = np.r_[True, (high[order][1:] != high[order][:-1]) | (low[order][1:] != low[order][:-1])][:len(order)]
        first = np.zeros(len(order), bool)
        first[order[new]] = True
        place = lambda rows: {"doc_id": ids[of[rows]], "at": of[rows], "start": starts[rows] - begins[of[rows]], "stop": stops[rows] - begins[of[rows]]}
        one, again = np.flatnonzero(first), np.flatnonzero(~first)
        # Copies within the chunk need no answer.
        settled = _stretches(**place(again))
        order = one[np.lexsort((_signed(high[one]), hashes[one]))]
        head = np.flatnonzero(np.r_[True, hashes[order][1:] != hashes[order][:-1]][:len(order)])
        tail = np.r_[head[1:], len(order)][:len(head)] - 1
        chunk = table.column("chunk")[0].as_py()
        # Anchors go by their number in the chunk, which takes less room than their hash.
        return pa.concat_tables([
            _rows(SENT, kind=PASSAGE, chunk=chunk, high=_signed(high[one]), low=_signed(low[one]),
                  anchor=np.searchsorted(hashes[order[head]], hashes[one]), **place(one)),
            _rows(SENT, kind=ANCHOR, chunk=chunk, high=_signed(hashes[order[head]]), anchor=np.arange(len(head)),
                  least=_signed(high[order[head]]), most=_signed(high[order[tail]]), held=tail - head + 1),
            _rows(SENT, kind=SETTLED, chunk=chunk, high=settled["doc_id"], low=settled["start"], **settled)])

    sent = by_chunk.cogroup(shared.groupBy("chunk")).applyInArrow(passages_of, _schema(SENT))
    same = Window.partitionBy("kind", "high", "low")
    earliest = F.min(F.struct("doc_id", "start")).over(same)
    answers = sent.select(
        "chunk", "at", "start", "stop", "anchor", F.when(F.col("kind") == ANCHOR, F.col("high")).alias("meet"),
        F.when((F.col("kind") == PASSAGE) & (earliest < F.struct("doc_id", "start")), SETTLED).otherwise(F.col("kind")).alias("kind"),
        (F.min("least").over(same) != F.max("most").over(same)).alias("differs"), F.sum("held").over(same).alias("held"),
    ).where(f"kind != {ANCHOR} OR differs")

    def edges_of(table: pa.Table, answers: pa.Table) -> pa.Table:
        if not answers.num_rows:
            return _rows(GATHERED)
        documents, _ = _documents(table)
        kind = answers.column("kind").to_numpy()
        done, open_anchors = answers.filter(pa.array(kind == SETTLED)), answers.filter(pa.array(kind == ANCHOR))
        held = dict(zip(*(open_anchors.column(c).to_pylist() for c in ("anchor", "held"))))
        meet = dict(zip(*(open_anchors.column(c).to_pylist() for c in ("anchor", "meet"))))
        left = answers.filter(pa.array((kind == PASSAGE) & np.isin(answers.column("anchor").to_numpy(), np.array([*held], np.int64))))
        rows = []
        for at, start, stop, anchor in zip(*(left.column(c).to_pylist() for c in ("at", "start", "stop", "anchor"))):
            i, text = documents[at]
            if held[anchor] <= MOST_PASSAGES:
                rows.append((meet[anchor], i, at, start, stop, text[start:stop + run - 1]))
            else:
                strings = [text[s:s + run] for s in range(start, stop)]
                rows += [(_signed(np.array([xxh64_intdigest(s)], np.uint64))[0], i, at, start + k, start + k + 1, s) for k, s in enumerate(strings)]
        chunk = table.column("chunk")[0].as_py()
        names = ("meet", "doc_id", "at", "start", "stop", "passage")
        done = _stretches(**{c: done.column(c).to_numpy() for c in ("at", "start", "stop")})
        return pa.concat_tables([
            _rows(GATHERED, chunk=chunk, **dict(zip(names, zip(*rows)))) if rows else _rows(GATHERED),
            _rows(GATHERED, chunk=chunk, meet=done["start"] * 31 + done["at"], **done)])

    edges = by_chunk.cogroup(answers.groupBy("chunk")).applyInArrow(edges_of, _schema(GATHERED))

    def repeats_of(table: pa.Table) -> pa.Table:
        settled = table.column("passage").is_null()
        done, left = table.filter(settled), table.filter(pa.compute.invert(settled))
        order, number = equal_runs(left.column("passage").to_pylist(), run)
        sizes = left.column("stop").to_numpy() - left.column("start").to_numpy()
        row = np.repeat(np.arange(len(sizes)), sizes + run - 1)[order]
        begins = np.cumsum(sizes + run - 1) - (sizes + run - 1)
        starts = left.column("start").to_numpy()[row] + order - begins[row]
        copied = (np.bincount(number) > 1)[number] if len(number) else number
        row, starts, number = row[copied], starts[copied], number[copied]
        by_place = np.lexsort((starts, left.column("doc_id").to_numpy()[row], number))
        again = by_place[np.r_[False, number[by_place][1:] == number[by_place][:-1]][:len(by_place)]]
        chunk, at = (left.column(c).to_numpy()[row[again]] for c in ("chunk", "at"))
        return pa.concat_tables([_rows(STRETCH, chunk=chunk, at=at, start=starts[again], stop=starts[again] + 1),
                                 done.select(["chunk", "at", "start", "stop"])])

    repeats = edges.groupBy(F.pmod("meet", chunks * GROUPS)).applyInArrow(repeats_of, _schema(STRETCH))

    def cut(table: pa.Table, repeats: pa.Table) -> pa.Table:
        documents, times = _documents(table)
        sizes = np.array([len(text) for _, text in documents], np.int64)
        begins = np.cumsum(sizes) - sizes
        edges = np.zeros(sizes.sum() + 1, np.int64)
        begin = begins[repeats.column("at").to_numpy()]
        np.add.at(edges, begin + repeats.column("start").to_numpy(), 1)
        np.add.at(edges, begin + repeats.column("stop").to_numpy() + run - 1, -1)
        gone = edges.cumsum()[:-1] > 0
        rows = []
        for (i, text), count, begin in zip(documents, times, begins):
            own = gone[begin:begin + len(text)]
            kept = np.frombuffer(text, np.uint8)[~own].tobytes()
            spans = int(np.count_nonzero(own[1:] & ~own[:-1]) + own[:1].sum())
            rows += [(i, len(text), len(text) - len(kept), spans, kept)] * count
        return _rows(RESULT, **dict(zip(RESULT, zip(*rows)))) if rows else _rows(RESULT)

    result = by_chunk.cogroup(repeats.groupBy("chunk")).applyInArrow(cut, _schema(RESULT))
    return result.select(given_id(), *[c for c in RESULT if c != "doc_id"])


PLACE = {"chunk": pa.int64(), "doc_id": pa.int64(), "at": pa.int64(), "start": pa.int64(), "stop": pa.int64()}
SENT = PLACE | {"kind": pa.int32()} | dict.fromkeys(("high", "low", "anchor", "least", "most", "held"), pa.int64())
GATHERED = PLACE | {"meet": pa.int64(), "passage": pa.binary()}
STRETCH = {name: pa.int64() for name in ("chunk", "at", "start", "stop")}
RESULT = dict.fromkeys(("doc_id", "n_bytes", "n_removed", "n_spans"), pa.int64()) | {"kept": pa.binary()}


def _schema(kinds: dict[str, pa.DataType]) -> str:
    return ", ".join(f"{name} {({pa.int64(): 'long', pa.int32(): 'int'}.get(kind, 'binary'))}" for name, kind in kinds.items())


def _rows(kinds: dict[str, pa.DataType], **columns: object) -> pa.Table:
    """A table of these columns; single values are repeated, and columns that are not given are null."""
    count = max((len(c) for c in columns.values() if hasattr(c, "__len__")), default=0)
    fill = lambda name, kind: pa.array(np.full(count, columns[name]), kind) if name in columns else pa.nulls(count, kind)
    return pa.table({name: pa.chunked_array(columns[name]) if isinstance(columns.get(name), pa.ChunkedArray)
                     else pa.array(columns[name], kind) if hasattr(columns.get(name), "__len__") else fill(name, kind) for name, kind in kinds.items()})


def string_digests(docs: DataFrame) -> DataFrame:
    """``remove_repeated_strings`` with the remaining bytes as a digest."""
    return remove_repeated_strings(docs).select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
