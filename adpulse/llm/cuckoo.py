"""Cuckoo filters as numpy arrays: approximate sets that can forget.

A filter has ``2**n`` buckets of four 16-bit marks; 0 is a free slot.  A key
lies in one of two buckets, and either follows from the other and the mark.
About one in 8,000 keys that are not in a filter seems to be.
"""

from __future__ import annotations

import numpy as np

SLOTS = 4
LOAD = 0.85


def new_filter(keys: int) -> np.ndarray:
    """An empty filter with room for so many keys."""
    buckets = 1 << max(0, int(np.ceil(np.log2(max(1, keys) / (SLOTS * LOAD)))))
    return np.zeros((buckets, SLOTS), np.uint16)


def _places(table: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    marks = ((keys >> np.uint64(40)) % np.uint64(65_535) + np.uint64(1)).astype(np.uint16)
    return marks, (keys & np.uint64(len(table) - 1)).astype(np.int64)


def _other(table: np.ndarray, marks: np.ndarray, buckets: np.ndarray) -> np.ndarray:
    return buckets ^ (marks.astype(np.int64) * 0x5BD1E995 & len(table) - 1)


def contains(table: np.ndarray, keys: np.ndarray) -> np.ndarray:
    marks, home = _places(table, keys)
    away = _other(table, marks, home)
    return (table[home] == marks[:, None]).any(axis=1) | (table[away] == marks[:, None]).any(axis=1)


def insert(table: np.ndarray, keys: np.ndarray, rounds: int = 500) -> np.ndarray | None:
    """A copy of the filter with distinct ``keys`` added, or None if they don't fit."""
    table, chance = table.copy(), np.random.default_rng(0)
    marks, at = _places(table, keys)
    for _ in range(rounds):
        if not len(marks):
            return table
        order = np.argsort(at, kind="stable")
        marks, at = marks[order], at[order]
        turn = np.arange(len(at)) - np.searchsorted(at, at)
        free = table[at] == 0
        fits = turn < free.sum(axis=1)
        slots = np.argsort(~free, axis=1, kind="stable")
        table[at[fits], slots[fits, turn[fits]]] = marks[fits]
        # One key for each full bucket drives out a mark; all then try their other bucket.
        marks, at = marks[~fits], at[~fits]
        heads = np.unique(at, return_index=True)[1]
        slot = chance.integers(SLOTS, size=len(heads))
        marks[heads], table[at[heads], slot] = table[at[heads], slot], marks[heads]
        at = _other(table, marks, at)
    return None


def remove(table: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A copy of the filter without ``keys``, and which of them it held."""
    table, held = table.copy(), np.zeros(len(keys), bool)
    marks, home = _places(table, keys)
    away, left = _other(table, marks, home), np.arange(len(keys))
    while len(left):
        at_home = (table[home[left]] == marks[left, None]).any(axis=1)
        bucket = np.where(at_home, home[left], away[left])
        match = table[bucket] == marks[left, None]
        found = match.any(axis=1)
        left, slot = left[found], (bucket * SLOTS + match.argmax(axis=1))[found]
        taken, first = np.unique(slot, return_index=True)
        table.reshape(-1)[taken] = 0
        held[left[first]] = True
        left = np.delete(left, first)
    return table, held
