"""Helpers that land a table as several files for stream replays."""

from __future__ import annotations

import os
import time

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq


def land_in_slices(src: str, out_dir: str, cuts: list, time_col: str = "arrival_ts",
                   only: list[int] | None = None) -> list[str]:
    """Write ``src`` as one file per slice of ``time_col`` between the
    ``cuts`` (datetimes), with increasing modification times.  ``only``
    lands just the slices with those indexes."""
    table = pq.read_table(src)
    os.makedirs(out_dir, exist_ok=True)
    bounds = [None, *cuts, None]
    paths = []
    now = time.time() - 1000
    for k in range(len(bounds) - 1):
        if only is not None and k not in only:
            continue
        mask = None
        lo, hi = bounds[k], bounds[k + 1]
        col = table[time_col]
        if lo is not None:
            mask = pc.greater_equal(col, lo)
        if hi is not None:
            m = pc.less(col, hi)
            mask = m if mask is None else pc.and_(mask, m)
        part = table.filter(mask) if mask is not None else table
        path = os.path.join(out_dir, f"part-{k:03d}.parquet")
        pq.write_table(part, path)
        os.utime(path, (now + k, now + k))
        paths.append(path)
    return paths


def land_split_batches(src: str, out_dir: str, only: list[int] | None = None) -> int:
    """Write the click feed as files that end inside 10-second batches.

    Some end between two copies of a message, some between two clicks of one
    key.  Returns the number of files; ``only`` lands just those.
    """
    feed = pq.read_table(src).to_pandas()
    key = ["ip", "user_id", "ad_id", "province", "city"]
    feed["batch"] = feed["arrival_ts"].astype("int64") // 10_000_000_000 if str(
        feed["arrival_ts"].dtype).startswith("datetime64[ns") else feed["arrival_ts"].astype("int64") // 10_000_000
    feed = feed.sort_values(["batch", *key, "msg_id"], kind="stable").reset_index(drop=True)
    before = feed.shift(1)
    copy = feed["msg_id"] == before["msg_id"]
    burst = (feed[["batch", *key]] == before[["batch", *key]]).all(axis=1) & ~copy
    cuts = []
    for splits in (copy, burst):
        places = splits[splits].index.tolist()
        cuts += [places[len(places) // 3], places[2 * len(places) // 3]]
    cuts = sorted(set(cuts))
    bounds = [0, *cuts, len(feed)]
    os.makedirs(out_dir, exist_ok=True)
    table = pq.read_table(src)
    for k in range(len(bounds) - 1):
        if only is None or k in only:
            part = pa.Table.from_pandas(feed.iloc[bounds[k]:bounds[k + 1]].drop(columns="batch"), table.schema, preserve_index=False)
            path = os.path.join(out_dir, f"part-{k:03d}.parquet")
            pq.write_table(part, path)
            os.utime(path, (1_000_000 + k, 1_000_000 + k))
    return len(bounds) - 1
