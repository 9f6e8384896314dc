"""Sorting all suffixes of highly repetitive texts by prefix-free parsing.

A rolling hash picks trigger places that depend on a few bytes only.  They cut
the texts into phrases, each with the next trigger's bytes at its end.  Repeated
text gives repeated phrases, so the dictionary of phrases is much smaller than
the texts.  No phrase tail is the beginning of another, so a suffix is ordered
by the rest of its phrase in the dictionary's suffix array, and then by the
phrases that follow in the parse's suffix array.
"""

from __future__ import annotations

import numpy as np

TRIGGER_BYTES, TRIGGER_EVERY = 6, 16


def _ranks(keys: np.ndarray) -> np.ndarray:
    """For each key, how many keys are smaller."""
    order = np.argsort(keys)
    return _places(order, keys[order])


def _places(order: np.ndarray, ordered: np.ndarray) -> np.ndarray:
    new = np.r_[True, ordered[1:] != ordered[:-1]][:len(order)]
    ranks = np.empty(len(order), np.int64)
    ranks[order] = np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))
    return ranks


def _doubled(ranks: np.ndarray, left: np.ndarray, width: int, depth: int) -> np.ndarray:
    """Ranks of suffixes by their first ``depth`` symbols, from ranks by the first ``width``.

    ``left`` says how many symbols each suffix has; the end comes before any
    symbol.  Only suffixes that are still tied are sorted again.
    """
    while width < depth:
        tied = np.bincount(ranks, minlength=len(ranks)) > 1
        tied &= np.bincount(ranks[left > width], minlength=len(ranks)) > 0
        tied = np.flatnonzero(tied[ranks]) if len(ranks) else ranks
        if not len(tied):
            break
        own, next_ranks = ranks[tied], np.append(ranks, np.zeros(width, np.int64))[tied + width]
        keys = own << 32 | np.where(left[tied] > width, next_ranks + 1, 0)
        order = np.argsort(keys)
        # Within each tie, ranks go on from the tie's own rank.
        ranks[tied] = own + _places(order, keys[order]) - _places(order, own[order])
        width *= 2
    return ranks


def suffix_keys(texts: list[bytes], depth: int) -> np.ndarray:
    """For each byte of the joined texts, a number that sorts the suffixes of the texts by ``depth`` bytes at least."""
    joined = b"".join(texts)
    data, sizes = np.frombuffer(joined, np.uint8), np.array([len(t) for t in texts], np.int64)
    ends = np.cumsum(sizes)
    rolled = np.zeros(max(0, len(data) - TRIGGER_BYTES + 1), np.uint64)
    for i in range(TRIGGER_BYTES):
        rolled = rolled * np.uint64(0x100000001B3) + data[i:i + len(rolled)] + np.uint64(1)
    rolled ^= rolled >> np.uint64(17)
    triggers = np.flatnonzero(rolled * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(32) & np.uint64(TRIGGER_EVERY - 1) == 0)
    text = np.searchsorted(ends, triggers, "right")
    begins = np.union1d(triggers[triggers + TRIGGER_BYTES <= ends[text]], (ends - sizes)[sizes > 0])
    text = np.searchsorted(ends, begins, "right")
    more = np.r_[text[1:] == text[:-1], False][:len(text)]
    stops = np.where(more, np.r_[begins[1:], 0][:len(begins)] + TRIGGER_BYTES, ends[text])

    dictionary: dict[bytes, int] = {}
    parse = np.array([dictionary.setdefault(joined[b:e], len(dictionary)) for b, e in zip(begins.tolist(), stops.tolist())], np.int64)
    lengths = np.array([len(p) for p in dictionary], np.int64)
    letters = np.frombuffer(b"".join(dictionary) + bytes(7), np.uint8).astype(np.uint64)
    places = np.cumsum(lengths) - lengths
    left = np.repeat(places + lengths, lengths) - np.arange(lengths.sum())
    # Seven bytes and how many of them there are.
    keys = np.minimum(left, 7).astype(np.uint64)
    for i in range(7):
        keys |= np.where(left > i, letters[i:i + len(left)], np.uint64(0)) << np.uint64(56 - 8 * i)
    tails = _doubled(_ranks(keys), left, 7, depth)

    last = np.searchsorted(text, text, "right")
    follow = _doubled(_ranks(tails[places[parse]]), last - np.arange(len(parse)), 1, depth)
    behind = np.where(more, np.r_[follow[1:], follow[:1]] + 1, 0)
    spans = np.r_[begins[1:], len(data)][:len(begins)] - begins
    tail = np.repeat(places[parse] - begins, spans) + np.arange(len(data))
    return tails[tail] << 32 | np.repeat(behind, spans)


def equal_runs(texts: list[bytes], run: int) -> tuple[np.ndarray, np.ndarray]:
    """All places with ``run`` bytes of their text ahead, in suffix order, and the number of each one's run of bytes.

    Places count the bytes of the joined texts.  Runs are compared byte by byte.
    """
    sizes = np.array([len(t) for t in texts], np.int64)
    if not (sizes >= run).any():
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    left = np.repeat(np.cumsum(sizes), sizes) - np.arange(sizes.sum())
    order = np.flatnonzero(left >= run)
    order = order[np.argsort(suffix_keys(texts, run)[order])]
    windows = np.lib.stride_tricks.sliding_window_view(np.frombuffer(b"".join(texts), np.uint8), run)
    new = np.ones(len(order), bool)
    for start in range(1, len(order), 1 << 16):
        here = order[start - 1:start + (1 << 16)]
        own = windows[here]
        new[start:start + (1 << 16)] = (own[1:] != own[:-1]).any(axis=1)
    return order, np.cumsum(new) - 1
