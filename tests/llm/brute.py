"""Plain single-process versions of the corpus operators, to compare with."""

from __future__ import annotations

import re
from collections import defaultdict

from xxhash import xxh64_intdigest

SPACES = b" \t\n\v\f\r"


def components(values: dict[int, int], most: int) -> dict[int, int]:
    """Smallest key reachable over values that differ in at most ``most`` bits."""
    groups = {key: key for key in values}
    changed = True
    while changed:
        changed = False
        for a in values:
            for b in values:
                if bin(values[a] ^ values[b]).count("1") <= most and groups[a] < groups[b]:
                    groups[b], changed = groups[a], True
    return groups


def simhash(text: str | None, width: int = 3) -> int:
    words = [w.decode() for w in (text or "").encode().lower().split()]
    if not words:
        return 0
    groups = [" ".join(words[i:i + width]) for i in range(max(1, len(words) - width + 1))]
    hashes = [xxh64_intdigest(g.encode(), 42) for g in groups]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def repeated_passages(docs: dict[int, str | None], run: int = 13) -> dict[int, tuple[int, int, str]]:
    first: dict[tuple, int] = {}
    words = {d: (t or "").encode().split() for d, t in docs.items()}
    for d in sorted(docs):
        for i in range(len(words[d]) - run + 1):
            first.setdefault(tuple(words[d][i:i + run]), d)
    result = {}
    for d, own in words.items():
        gone = set()
        for i in range(len(own) - run + 1):
            if first[tuple(own[i:i + run])] < d:
                gone.update(range(i, i + run))
        result[d] = len(own), len(gone), b" ".join(w for i, w in enumerate(own) if i not in gone).decode()
    return result


def repeated_lines(docs: dict[int, str | None], least: int = 3, shortest: int = 20) -> dict[int, tuple[int, int, str]]:
    def key(line: str) -> str:
        return line.encode().strip(SPACES).lower().decode()

    holders = defaultdict(set)
    for d, text in docs.items():
        for line in (text or "").split("\n"):
            if len(key(line)) >= shortest:
                holders[key(line)].add(d)
    result = {}
    for d, text in docs.items():
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(holders[key(x)]) < least or max(holders[key(x)]) == d]
        result[d] = len(lines), len(lines) - len(kept), "\n".join(kept)
    return result


def contamination(docs: dict[int, str | None], items: dict[int, str | None], window: int = 10) -> dict[int, tuple[int, int, list[str]]]:
    def words(text: str | None) -> list[str]:
        lower = (text or "").encode().lower().decode()
        return re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", lower)

    spans = defaultdict(set)
    for item, text in items.items():
        own = words(text)
        for i in range(max(1, len(own) - window + 1)) if own else []:
            spans[tuple(own[i:i + window])].add(str(item))
    lengths = {len(s) for s in spans}
    result = {}
    for d, text in docs.items():
        own, hit, found = words(text), set(), set()
        for length in lengths:
            for i in range(len(own) - length + 1):
                if (span := tuple(own[i:i + length])) in spans:
                    hit.update(range(i, i + length))
                    found |= spans[span]
        result[d] = len(own), len(hit), sorted(found)
    return result
