"""A plain-Python model of the ad-click stream, one logical batch at a time.

Used as an independent check of the set-based pipeline: it walks the
batches in order and keeps every table in dictionaries.
"""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict

import pyarrow.parquet as pq

FIELDS = ["click_ms", "ip", "user_id", "ad_id", "province", "city"]


def load_clicks(base_dir: str) -> list[dict]:
    rows = pq.read_table(f"{base_dir}/ad_click_feed.parquet").to_pylist()
    seen, out = set(), []
    for r in rows:
        if r["msg_id"] in seen or any(r[f] is None for f in FIELDS):
            seen.add(r["msg_id"])
            continue
        seen.add(r["msg_id"])
        ms = r["click_ms"]
        r["click_date"] = (dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=ms)).date()
        r["minute_key"] = (r["click_date"], (ms // 3_600_000) % 24, (ms // 60_000) % 60, r["ad_id"])
        us = int(r["arrival_ts"].timestamp() * 1_000_000)
        r["batch"] = us - us % 10_000_000
        out.append(r)
    return out


def simulate(base_dir: str, max_clicks: int = 1, threshold: int = 50, n: int = 5):
    clicks = load_clicks(base_dir)
    listed = {r["user_id"] for r in pq.read_table(f"{base_dir}/ad_blocklist.parquet").to_pylist()}
    ledger = Counter()
    for r in pq.read_table(f"{base_dir}/ad_click_ledger.parquet").to_pylist():
        ledger[(r["click_date"], r["ip"], r["user_id"], r["ad_id"], r["province"], r["city"])] += r["clicks"]
    daily = Counter()
    for k, v in ledger.items():
        daily[(k[2], k[0], k[3])] += v
    totals, trend, added = Counter(), Counter(), {}
    ranking = {}
    batches = defaultdict(list)
    for r in clicks:
        batches[r["batch"]].append(r)
    for b in sorted(batches):
        rows = [r for r in batches[b] if r["user_id"] not in listed]
        keys = Counter((r["click_date"], r["ip"], r["user_id"], r["ad_id"], r["province"], r["city"]) for r in rows)
        touched_days = set()
        for k, c in keys.items():
            if c <= max_clicks:
                ledger[k] += c
                daily[(k[2], k[0], k[3])] += c
                touched_days.add((k[2], k[0], k[3]))
        for (u, d, a) in touched_days:
            if daily[(u, d, a)] > threshold and u not in added:
                added[u] = b
        touched_groups = set()
        for r in rows:
            totals[(r["click_date"], r["ad_id"], r["province"], r["city"])] += 1
            trend[r["minute_key"]] += 1
            touched_groups.add((r["click_date"], r["province"]))
        for g in touched_groups:
            per_ad = Counter()
            for (d, a, p, c), v in totals.items():
                if (d, p) == g:
                    per_ad[a] += v
            top = sorted(per_ad.items(), key=lambda kv: (-kv[1], kv[0]))[:n]
            ranking[g] = [(a, v, i + 1) for i, (a, v) in enumerate(top)]
        listed |= set(added)
    return {
        "added": added, "ledger": ledger, "totals": totals, "trend": trend,
        "ranking": ranking,
    }
