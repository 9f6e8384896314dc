"""A rate limit on clicks: who clicks too often is banned for a while.

A click that makes more than ``limit`` accepted clicks of its user within
``period`` starts a ban, which refuses the user's clicks for the next
``period``.  Refused clicks do not count towards the limit.  When a ban ends, all
clicks accepted before it are too old to count, so a user's state is either
an open ban or at most ``limit`` arrival times.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

LIMIT = 50
PERIOD_SECONDS = 86_400
NO_TIMES = np.empty(0, dtype=np.int64)


class Record(NamedTuple):
    """What is remembered of a user: recent arrival times (microseconds), or the open ban and its refused clicks."""

    recent: np.ndarray = NO_TIMES
    banned_at: int | None = None
    refused: int = 0


def judge(times: np.ndarray, clicks: np.ndarray, record: Record, limit: int, period: int) -> tuple[list[tuple[int, int]], Record]:
    """Judge one user's next clicks: the bans that ended, as ``(banned_at, refused)``, and the new record.

    ``times`` are distinct and ascending, with the number of ``clicks`` at each.
    """
    bans = []
    if record.banned_at is not None:
        end = np.searchsorted(times, record.banned_at + period)
        refused = record.refused + int(clicks[:end].sum())
        if end == len(times):
            return bans, Record(banned_at=record.banned_at, refused=refused)
        bans.append((record.banned_at, refused))
        times, clicks = times[end:], clicks[end:]

    # Of clicks at one moment, those after the first limit + 1 are always refused: the last one shown stands for them.
    shown = np.minimum(clicks, limit + 2)
    each = np.concatenate([record.recent, np.repeat(times, shown)])
    stands_for = np.ones(len(each), dtype=np.int64)
    stands_for[len(record.recent) + np.cumsum(shown) - 1] += clicks - shown
    so_far = np.concatenate([[0], np.cumsum(stands_for)])

    too_fast = np.flatnonzero(each[limit:] - each[:max(len(each) - limit, 0)] < period) + limit
    start = 0
    while (k := np.searchsorted(too_fast, start + limit)) < len(too_fast):
        ban = too_fast[k]
        start = np.searchsorted(each, each[ban] + period)
        bans.append((int(each[ban]), int(so_far[start] - so_far[ban + 1])))
    if start == len(each):
        return bans[:-1], Record(NO_TIMES, *bans[-1])
    return bans, Record(each[start:][-limit:])


def temporary_bans(clicks: DataFrame, limit: int = LIMIT, period_seconds: int = PERIOD_SECONDS) -> DataFrame:
    """All bans of a table of clicks: ``(user_id, banned_at, refused)``.

    Clicks are counted per user and moment before they move.  Users who never
    had more than ``limit`` clicks drop out next.  The others are read in order, a
    bounded piece at a time, so a user with very many clicks needs no more memory.
    """
    period = period_seconds * 1_000_000

    def judge_all(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        user, record = None, Record()
        for frame in frames:
            users, times, counts = (frame[c].to_numpy() for c in ("user_id", "at", "clicks"))
            edges = [0, *(np.flatnonzero(np.diff(users)) + 1), len(users)] if len(users) else []
            found = []
            for lo, hi in zip(edges, edges[1:]):
                if users[lo] != user:
                    if record.banned_at is not None:
                        found.append((user, record.banned_at, record.refused))
                    user, record = users[lo], Record()
                ended, record = judge(times[lo:hi], counts[lo:hi], record, limit, period)
                found += [(user, *ban) for ban in ended]
            yield pd.DataFrame(found, columns=["user_id", "at", "refused"])
        if record.banned_at is not None:
            yield pd.DataFrame([(user, record.banned_at, record.refused)], columns=["user_id", "at", "refused"])

    moments = clicks.groupBy("user_id", F.unix_micros("arrival_ts").alias("at")).agg(F.count("*").alias("clicks"))
    total = F.sum("clicks").over(Window.partitionBy("user_id"))
    busy = moments.repartition("user_id").withColumn("total", total).where(F.col("total") > limit).drop("total")
    bans = busy.sortWithinPartitions("user_id", "at").mapInPandas(judge_all, "user_id long, at long, refused long")
    return bans.select("user_id", F.timestamp_micros("at").alias("banned_at"), "refused")


def live_bans(clicks: DataFrame, limit: int = LIMIT, period_seconds: int = PERIOD_SECONDS) -> DataFrame:
    """The same for a stream of clicks that comes in order of arrival (output mode ``update``).

    A row replaces the earlier one of the same ``user_id`` and ``banned_at``:
    ``refused`` grows while the ban lasts.  State is kept per user in the
    stream's checkpoint, so a stopped stream goes on where it was.
    """
    period = period_seconds * 1_000_000

    def update(key, frames, state):
        record = Record(NO_TIMES)
        if state.exists:
            recent, banned_at, refused = state.get
            record = Record(np.array(recent, dtype=np.int64), banned_at, refused)
        pieces = [frame["at"].value_counts() for frame in frames]
        counts = pd.concat(pieces).groupby(level=0).sum()
        bans, record = judge(counts.index.to_numpy(), counts.to_numpy(), record, limit, period)
        if record.banned_at is not None:
            bans.append((record.banned_at, record.refused))
        state.update((record.recent.tolist(), record.banned_at, record.refused))
        yield pd.DataFrame([(key[0], *ban) for ban in bans], columns=["user_id", "at", "refused"])

    moments = clicks.select("user_id", F.unix_micros("arrival_ts").alias("at"))
    bans = moments.groupBy("user_id").applyInPandasWithState(
        update, "user_id long, at long, refused long", "recent array<long>, banned_at long, refused long", "update", "NoTimeout")
    return bans.select("user_id", F.timestamp_micros("at").alias("banned_at"), "refused")
