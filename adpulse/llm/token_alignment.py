"""Aligning two tokenizers over a corpus.

Both tokenizers cut the same bytes.  Where tokens of both end at the same byte,
a group ends: it holds the tokens that can only be exchanged together.  Each
token points to the token farthest to the right that shares bytes with it.
Following these pointers leads to the last token of the group; doubling them
(a pointer takes over the pointer of its target) gets there in a few steps for
all tokens at once.

Texts are cut where a space follows a word, but not before a single last space.  If no token of either vocabulary
spans such a place, both tokenizers treat the parts on their own, so each
different part of a chunk of documents is encoded and aligned once.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Callable, Iterator
from functools import cache
from itertools import chain, compress

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adpulse.llm.shared import given_id, keyed, raw_texts
from adpulse.session import stored

CHUNK_BYTES = 1 << 20
# Readers and writers hold all chunks of a file at once.
FILE_CHUNKS = 16
# The byte-level alphabet: printable Latin-1 characters stand for themselves, the others for 256 and up.
PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
BYTE_LETTERS = {chr(b): b for b in PRINTABLE} | {
    chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in PRINTABLE)}

# How byte-level tokenizers split a text before they merge bytes.
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

Encoder = Callable[[list[str]], list[list[int]]]


def byte_level_tokenizer(path: str) -> tuple[Encoder, list[bytes]]:
    """Encodes texts as they are, special tokens included; the bytes of each token.

    The file's merges must be numbered in the order in which they apply.
    """
    with open(path, encoding="utf-8") as file:
        model = json.load(file)["model"]
    merged = ["".join(pair if isinstance(pair, list) else pair.split(" ")) for pair in model["merges"]]
    entries = sorted((i, bytes(map(BYTE_LETTERS.get, entry))) for entry, i in model["vocab"].items() if i < 256 + len(merged))
    if [model["vocab"][entry] for entry in merged] != [*range(256, 256 + len(merged))]:
        raise ValueError(f"the merges of {path} are not numbered in order")
    tokenizer = tiktoken.Encoding(path, pat_str=WORDS, mergeable_ranks={entry: i for i, entry in entries}, special_tokens={})
    return (lambda texts: [*map(tokenizer.encode_ordinary, texts)]), [entry for _, entry in entries]


def piece_tokenizer(path: str) -> tuple[Encoder, list[bytes]]:
    """Encodes texts that start with a space, which the tokenizer adds itself; the bytes of each token."""
    tokenizer = sentencepiece.SentencePieceProcessor(model_file=path)
    pieces = [(i, tokenizer.id_to_piece(i)) for i in range(tokenizer.get_piece_size())]
    return (lambda texts: tokenizer.encode([text[1:] for text in texts], num_threads=1),
            [bytes([int(p[3:5], 16)]) if tokenizer.is_byte(i) else p.replace("▁", " ").encode() for i, p in pieces])


@cache
def _tokenizers(paths: tuple[str, str]) -> tuple:
    """Both tokenizers, the place where texts are cut, and the text of each id with each sign behind it."""
    (first, entries), (second, pieces) = byte_level_tokenizer(paths[0]), piece_tokenizer(paths[1])
    spans = any(re.search(r"\S ", token.decode(errors="replace")) for token in entries + pieces)
    cut = re.compile(r"\Z(?!)" if spans else r"(?<=\S)(?= .)", re.DOTALL)
    written = [f"{i}{sign}" for i in range(max(len(entries), len(pieces))) for sign in ",|;"]
    return (first, entries), (second, pieces), cut, written


def last_of_group(starts: tuple[np.ndarray, np.ndarray], ends: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """For the tokens of both sides, one side after the other, the first side's last token of their group.

    Both sides cover the same bytes.
    """
    count = len(starts[0])
    across = np.searchsorted(starts[1], ends[0]) - 1
    own = np.arange(count)
    jump = np.concatenate([np.where(ends[1][across] > ends[0], count + across, own), np.searchsorted(starts[0], ends[1]) - 1])
    while True:
        farther = jump[jump]
        if np.array_equal(farther, jump):
            return jump
        jump = farther


def _sums(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Sums over consecutive stretches of ``values``."""
    total = np.r_[0, np.cumsum(values, dtype=np.int64)]
    ends = np.cumsum(sizes)
    return total[ends] - total[ends - sizes]


def _distinct(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return values[np.r_[True, values[1:] != values[:-1]][:len(values)]]


def align(parts: list[str], paths: tuple[str, str]) -> dict[str, np.ndarray | list[str]]:
    """Tokens, groups and links of each part of a text.

    Parts that a tokenizer doesn't give back byte by byte have no tokens and
    are not ``exact``.  ``links`` has an id pair for each link, part by part.
    """
    *sides, _, written = _tokenizers(paths)
    ids, exact, whole = [], np.ones(len(parts), bool), "".join(parts).encode()
    for encode, tokens in sides:
        ids.append(encode(parts))
        if b"".join(map(tokens.__getitem__, chain.from_iterable(ids[-1]))) != whole:
            exact &= [b"".join(map(tokens.__getitem__, own)) == part.encode() for own, part in zip(ids[-1], parts)]
    counts = [np.fromiter(map(len, side), np.int64, len(parts)) * exact for side in ids]
    ids = [np.fromiter(chain.from_iterable(compress(side, exact)), np.int64, n.sum()) for side, n in zip(ids, counts)]
    ends = [np.cumsum(np.array([len(t) for t in tokens])[own]) for own, (_, tokens) in zip(ids, sides)]
    starts = [np.r_[0, end[:-1]][:len(end)] for end in ends]
    last = last_of_group(starts, ends)
    side = np.repeat([0, 1], [len(own) for own in ids])
    part = np.concatenate([np.repeat(np.arange(len(parts)), n) for n in counts])
    # Each token is written with the sign that leads to the next one.
    order = np.argsort(last * 2 + side, kind="stable")
    group, of = last[order], side[order]
    same = np.r_[group[1:] == group[:-1], False][:len(order)]
    sign = np.where(same, np.r_[of[1:] != of[:-1], False][:len(order)], 2)
    texts = [*map(written.__getitem__, (np.concatenate(ids)[order] * 3 + sign).tolist())]
    stops = np.cumsum(counts[0] + counts[1]).tolist()
    nearest = np.searchsorted(ends[1], starts[0], "right")
    links = np.searchsorted(starts[1], ends[0]) - nearest
    other = np.arange(links.sum()) - np.repeat(np.cumsum(links) - links, links) + np.repeat(nearest, links)
    return {
        "exact": exact, "a": counts[0], "b": counts[1],
        "groups": np.bincount(part[order][~same], minlength=len(parts)),
        "n_links": np.bincount(part[:len(ids[0])], links, len(parts)).astype(np.int64),
        "links": np.repeat(ids[0], links) << 32 | ids[1][other],
        "written": ["".join(texts[start:stop]) for start, stop in zip([0, *stops], stops)],
    }


CHUNK = """chunk long, doc_id array<long>, n_a array<long>, n_b array<long>, n_groups array<long>, n_links array<long>,
    groups array<string>, n_parts array<int>, parts binary, part_links binary, links binary, pairs array<long>, held array<long>"""


def _packed(values: np.ndarray) -> bytes:
    """Numbers below 2**32 as their width and all lowest bytes, then all next ones: small numbers compress well."""
    width = max(1, (int(values.max(initial=0)).bit_length() + 7) // 8)
    return bytes([width]) + values.astype("<u4").view(np.uint8).reshape(-1, 4).T[:width].tobytes()


def _unpacked(data: pa.Buffer) -> np.ndarray:
    width, *_ = memoryview(data)[:1]
    values = np.frombuffer(data, np.uint8, offset=1).reshape(width, -1)
    out = np.zeros((values.shape[1], 4), np.uint8)
    out[:, :width] = values.T
    return out.view("<u4").ravel()


def _chunk(ids: np.ndarray, texts: list[bytes], paths: tuple[str, str]) -> dict:
    """Aligned documents, with their different parts and id pairs listed once."""
    cut, known = _tokenizers(paths)[2], {}
    found = [[known.setdefault(p, len(known)) for p in cut.split(" " + text.decode())] if text else [] for text in texts]
    aligned = align([*known], paths)
    found = [own if aligned["exact"][own].all() else [] for own in found]
    sizes, parts = np.array([len(own) for own in found]), np.fromiter(chain.from_iterable(found), np.int64)
    pairs, links = np.unique(aligned["links"], return_inverse=True)
    # In how many documents each pair occurs.
    own = _distinct(np.repeat(np.arange(len(texts)), sizes) * len(known) + parts)
    times = aligned["n_links"][own % len(known)] if len(own) else own
    first = np.cumsum(aligned["n_links"]) - aligned["n_links"]
    at = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times) + np.repeat(first[own % max(1, len(known))], times)
    held = _distinct(np.repeat(own // max(1, len(known)), times) * len(pairs) + links[at]) % max(1, len(pairs))
    totals = {f"n_{name}": _sums(aligned[key][parts], sizes) for name, key in (("a", "a"), ("b", "b"), ("groups", "groups"), ("links", "n_links"))}
    written = ["".join(map(aligned["written"].__getitem__, own))[:-1] for own in found]
    return {"doc_id": ids, **totals, "groups": [hashlib.sha256(w.encode()).hexdigest() if w else "" for w in written],
            "n_parts": sizes, "parts": parts, "part_links": aligned["n_links"], "links": links, "pairs": pairs,
            "held": np.bincount(held, minlength=len(pairs))}


def align_tokenizers(docs: DataFrame, byte_level: str, pieces: str) -> DataFrame:
    """How the tokens of two tokenizers correspond in each document, and how usual its links are.

    ``byte_level`` and ``pieces`` are paths that every executor can read.  Each
    text gets a space in front.  Two tokens are linked if they share bytes; a
    pair of ids counts once for each document in which it is linked.  Columns:
    ``doc_id``, ``n_a`` and ``n_b`` (tokens), ``n_groups``, ``n_links``,
    ``n_best`` (links whose count is the highest of their first id, ties
    included), ``count_sum`` (over links) and ``groups_sha256``, the digest of
    the groups written as ``a1,a2|b1;a3|b2``.  Null and empty texts, and texts
    that a tokenizer doesn't give back unchanged, have zeros and an empty
    digest.  Rows may repeat and each counts as a document.
    """
    paths = byte_level, pieces
    schema = docs.sparkSession.createDataFrame([], CHUNK).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            chunks = np.cumsum(batch.column("size").to_numpy()) // CHUNK_BYTES
            for chunk in np.unique(chunks):
                start, stop = np.searchsorted(chunks, [chunk, chunk + 1])
                own = batch.slice(start, stop - start)
                row = _chunk(own.column("doc_id").to_numpy(), raw_texts(own), paths) | {"chunk": number}
                yield pa.RecordBatch.from_pydict({f.name: _column(row[f.name], f.dataType.simpleString()) for f in schema})
                number += 1

    sized = keyed(docs).withColumn("size", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long"))
    chunks = stored(sized.mapInArrow(run, CHUNK), "aligned-chunks", FILE_CHUNKS)
    asked = chunks.select("chunk", F.posexplode(F.arrays_zip("pairs", "held")).alias("at", "pair")).select("chunk", "at", "pair.*")
    # An id of the first tokenizer has as many pairs as the second has ids at most.
    usual = asked.groupBy("pairs").agg(F.sum("held").alias("docs")).withColumn(
        "best", F.col("docs") == F.max("docs").over(Window.partitionBy(F.shiftright("pairs", 32))))
    answers = asked.select("chunk", "at", "pairs").join(usual, "pairs").groupBy("chunk").agg(
        F.sort_array(F.collect_list(F.struct("at", "docs", "best"))).alias("answers")).select("chunk", "answers.docs", "answers.best")

    def total(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                packed = {name: _unpacked(batch.column(name)[i].as_buffer()) for name in ("parts", "part_links", "links")}
                row = {name: batch.column(name).slice(i, 1).flatten() for name in batch.schema.names if name not in ("chunk", *packed)}
                get = packed | {name: row[name].to_numpy(zero_copy_only=False) for name in ("n_parts", "docs", "best")}
                sums = {}
                for name, values in (("n_best", get["best"]), ("count_sum", get["docs"])):
                    by_part = _sums(values[get["links"]], get["part_links"]) if len(values) else np.zeros(len(get["part_links"]), np.int64)
                    sums[name] = pa.array(_sums(by_part[get["parts"]], get["n_parts"]), pa.int64())
                columns = [row[name] for name in ("doc_id", "n_a", "n_b", "n_groups", "n_links")]
                yield pa.RecordBatch.from_arrays([*columns, sums["n_best"], sums["count_sum"], row["groups"]], [
                    "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"])

    done = chunks.drop("pairs", "held").join(answers, "chunk", "left").mapInArrow(
        total, "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string")
    return done.select(given_id(), *done.columns[1:])


def _column(value: object, kind: str) -> pa.Array:
    """One row of a chunk table."""
    if kind == "bigint":
        return pa.array([value], pa.int64())
    if kind == "binary":
        return pa.array([_packed(value)], pa.binary())
    values = pa.array(value, {"array<int>": pa.int32(), "array<bigint>": pa.int64()}.get(kind, pa.string()))
    return pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)
