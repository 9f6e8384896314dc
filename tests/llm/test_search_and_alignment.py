"""Word search, tokenizer alignment and repeated strings against plain single-process versions."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
from collections import Counter

import pytest

from adpulse.llm import lexical_search, repeated_strings, suffix_order, token_alignment
from adpulse.session import stored

# Made-up texts: copies, a very common line, runs of one letter, and odd rows.
WORDS = ["ta", "Ré", "lo", "mi", "ünd", "KA", "no", "sel", "12", "a-b"]


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    draw = random.Random(3)
    text = lambda n: " ".join(draw.choice(WORDS) + draw.choice(WORDS) for _ in range(n))
    line, passage = text(12), text(60)
    docs = {i: f"{text(draw.randrange(1, 40))}\n{line}\n{text(draw.randrange(1, 30))}" for i in range(40)}
    docs |= {i: f"{text(9)} {passage} {text(9)}" for i in range(40, 50)}
    docs |= {50: docs[41], 51: None, 52: "", 53: " ", 54: "x" * 400, 55: "ab " * 150, 56: passage * 2, 57: "\n", 58: "a ▁ b", 59: text(4000)}
    return docs


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([*texts.items()], "doc_id long, text string").selectExpr(
        "*", "1 AS chunk", "'x' AS terms", "2 AS length", "3 AS size").repartition(3).persist()


def test_search_ranks_like_a_plain_version(spark, docs, texts, monkeypatch):
    terms = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (t or "").encode().lower().decode())
    items = {1: texts[41][:60], 2: None, 3: "unseen", 4: "TAta " * 50, 5: texts[3], 6: "12"}
    counts = {i: Counter(terms(t)) for i, t in texts.items() if terms(t)}
    n, total = len(counts), sum(sum(c.values()) for c in counts.values())
    weight = lambda t: math.floor(1000 * math.log((2 * n + 2) / (2 * sum(t in c for c in counts.values()) + 1)))
    want = []
    for item, text in items.items():
        scores = Counter()
        for term in terms(text):
            for i, c in counts.items():
                m = 25 + 75 * sum(c.values()) * n // total
                scores[i] += weight(term) * (10**9 * c[term] // (1000 * c[term] + 8 * m))
        best = sorted((-s, i) for i, s in scores.items() if s)[:10]
        want += [(item, k, i, -s) for k, (s, i) in enumerate(best, 1)]
    benchmark = spark.createDataFrame([*items.items()] * 2, "item_id long, text string")
    assert sorted(tuple(r) for r in lexical_search.search(docs, benchmark).collect()) == want
    assert lexical_search.search(docs.limit(0), benchmark).isEmpty() and lexical_search.search(docs, benchmark.limit(0)).isEmpty()


def test_scores_stay_exact_in_every_tile():
    wanted, weights = [Counter({0: 10**7, 1: 3}), Counter({1: 1})], [25_000, 9]
    tiles = lexical_search.term_tiles(wanted, weights)
    sums = Counter()
    for terms, rows, items, times in tiles:
        bound = Counter()
        for row, item, n in zip(rows, items, times):
            sums[item, terms[row]] += n
            bound[item] += n * weights[terms[row]] * lexical_search.MOST_IMPACT
        assert max(bound.values()) < lexical_search.EXACT
    assert sums == {(0, 0): 10**7, (0, 1): 3, (1, 1): 1} and len(tiles) > 1


def test_alignment_counts_like_a_plain_version(docs, texts):
    paths = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    sides = token_alignment.byte_level_tokenizer(paths[0]), token_alignment.piece_tokenizer(paths[1])
    plain, held = {}, Counter()
    for i, text in texts.items():
        if i == 59:  # too long to compare all pairs of tokens
            continue
        whole, spans = " " + (text or ""), []
        for encode, tokens in sides:
            ids, end = encode([whole])[0], 0
            spans.append([(end := end + len(tokens[t]), end - len(tokens[t]), t) for t in ids])
            if not text or b"".join(tokens[t] for t in ids) != whole.encode():
                break
        else:
            ends = sorted({e for e, _, _ in spans[0]} & {e for e, _, _ in spans[1]})
            groups = ["|".join(",".join(str(t) for e, s, t in side if start <= s and e <= end) for side in spans)
                      for start, end in zip([0, *ends], ends)]
            links = [(a[2], b[2]) for a in spans[0] for b in spans[1] if a[1] < b[0] and b[1] < a[0]]
            plain[i] = len(spans[0]), len(spans[1]), groups, links
            held.update(set(links))
    small = docs.where("doc_id != 59")
    best = {a: max(n for (x, _), n in held.items() if x == a) for a, _ in held}
    for r in token_alignment.align_tokenizers(small, *paths).collect():
        if r.doc_id not in plain:
            assert tuple(r)[1:] == (0, 0, 0, 0, 0, 0, "")
            continue
        a, b, groups, links = plain[r.doc_id]
        assert tuple(r)[1:] == (a, b, len(groups), len(links), sum(held[x] == best[x[0]] for x in links), sum(held[x] for x in links),
                                hashlib.sha256(";".join(groups).encode()).hexdigest())
    assert {51, 52, 58, 59} == texts.keys() - plain.keys()
    assert token_alignment.align_tokenizers(docs.limit(0), *paths).isEmpty()


def test_alignment_keeps_few_chunks_in_a_file(docs, monkeypatch):
    paths = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    whole, tables = sorted(token_alignment.align_tokenizers(docs, *paths).collect()), []
    monkeypatch.setattr(token_alignment, "CHUNK_BYTES", 200)
    monkeypatch.setattr(token_alignment, "stored", lambda *given: tables.append(stored(*given)) or tables[-1])
    assert sorted(token_alignment.align_tokenizers(docs.coalesce(1), *paths).collect()) == whole
    files = tables[0].groupBy("_metadata.file_path").count().collect()
    assert sum(f["count"] for f in files) > 32 and max(f["count"] for f in files) <= 16


@pytest.mark.parametrize("chunk, most", [(1 << 22, 1024), (5000, 2)])
def test_repeated_strings_are_removed(docs, texts, monkeypatch, chunk, most):
    monkeypatch.setattr(repeated_strings, "CHUNK_BYTES", chunk)
    monkeypatch.setattr(repeated_strings, "MOST_PASSAGES", most)
    seen, want = set(), {}
    for i in sorted(texts):
        text = (texts[i] or "").encode()
        gone = bytearray(len(text))
        for p in range(len(text) - 99):
            if text[p:p + 100] in seen:
                gone[p:p + 100] = b"\1" * 100
            seen.add(text[p:p + 100])
        want[i] = len(text), sum(gone), len(re.findall(b"\1+", gone)), bytes(b for b, g in zip(text, gone) if not g)
    found = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in repeated_strings.remove_repeated_strings(docs).collect()}
    assert found == want
    assert repeated_strings.remove_repeated_strings(docs.limit(0)).isEmpty()


@pytest.mark.parametrize("seed", range(12))
def test_suffix_order(seed):
    draw = random.Random(seed)
    letters = draw.choice([b"\0\1", b"a", b"abc", bytes(range(256))])
    parts = [bytes(draw.choice(letters) for _ in range(draw.randrange(300))) for _ in range(4)]
    texts, run = [draw.choice(parts)[draw.randrange(9):] + draw.choice(parts) for _ in range(draw.randrange(1, 9))], draw.choice([1, 30, 100])
    order, number = suffix_order.equal_runs(texts, run)
    suffixes = [t[p:p + run] for t in texts for p in range(len(t))]
    found = [suffixes[p] for p in order]
    assert found == sorted(s for s in suffixes if len(s) == run)
    assert len({*zip(found, number)}) == len({*found}) == len({*number})
