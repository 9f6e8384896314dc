"""Ad-click analytics operators.

Inputs are typed clicks as produced by ``adpulse.sources.feeds.click_events``.
Every aggregate is keyed so that Spark combines map-side before the shuffle:
a hot ad, IP or bot user is collapsed to one partial row per task before any
data moves, so one key holding a third of the clicks does not make one task
hold a third of the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adpulse.functions.scalar import time_parts
from adpulse.sources.feeds import CLICK_KEY, TOTALS_KEY


def count_per(df: DataFrame, keys: list[str], out: str = "clicks") -> DataFrame:
    """Rows per key."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(out))


def click_counts(clicks: DataFrame, batch_col: str | None = "batch_start") -> DataFrame:
    """Clicks per (batch, date, ip, user, ad, province, city).

    ``batch_col`` names the logical batch (the arrival interval); with
    ``None`` the counts cover the whole input.
    """
    keys = ([batch_col] if batch_col else []) + CLICK_KEY
    return clicks.groupBy(*keys).agg(F.count(F.lit(1)).alias("clicks"))


def with_key_clicks(rows: DataFrame, clicks: Column) -> DataFrame:
    """Add ``key_clicks``, the ``clicks`` of each row's batch and click key.

    Needs no shuffle after :func:`adpulse.sources.feeds.click_events`, which
    deals out clicks by batch and user.
    """
    return rows.withColumn("key_clicks", F.sum(clicks).over(Window.partitionBy("batch_start", *CLICK_KEY)))


def drop_bursts(counts: DataFrame, max_clicks: int = 1, clicks: str = "clicks") -> DataFrame:
    """Remove every per-batch key with more than ``max_clicks`` clicks.

    The whole key goes; this is not de-duplication.
    """
    return counts.where(F.col(clicks) <= max_clicks)


def daily_ad_counts(clicks_or_counts: DataFrame, value: str | None = None) -> DataFrame:
    """Clicks per (click_date, user_id, ad_id), from clicks or from counts."""
    agg = F.count(F.lit(1)) if value is None else F.sum(value)
    return clicks_or_counts.groupBy("click_date", "user_id", "ad_id").agg(
        agg.cast("long").alias("clicks")
    )


def heavy_clickers(daily: DataFrame, threshold: int = 50) -> DataFrame:
    """Users with strictly more than ``threshold`` clicks on one ad in one day.

    ``daily`` holds (click_date, user_id, ad_id, clicks).  Returns one row per
    heavy user with ``max_daily_clicks``, the largest of those daily counts.
    """
    return (
        daily.groupBy("user_id")
        .agg(F.max("clicks").alias("max_daily_clicks"))
        .where(F.col("max_daily_clicks") > threshold)
    )


def exclude_listed(df: DataFrame, listed: DataFrame, key: str = "user_id") -> DataFrame:
    """Rows whose key is on the list, removed with an anti join.

    Repeated list rows change nothing.  Adaptive execution broadcasts the list
    when its measured size is small and shuffles both sides otherwise.  Works
    with a streaming ``df`` against a stored list.
    """
    return df.join(listed.select(key), on=key, how="left_anti")


def flag_listed(df: DataFrame, listed: DataFrame, key: str = "user_id",
                flag: str = "listed") -> DataFrame:
    """All rows, with ``flag`` true when the key is on the list (never null)."""
    marks = listed.select(key).distinct().withColumn(flag, F.lit(True))
    return df.join(marks, on=key, how="left").withColumn(
        flag, F.coalesce(F.col(flag), F.lit(False))
    )


def shared_ips(clicks: DataFrame, min_users: int = 2, period: str | None = None) -> DataFrame:
    """IPs used by at least ``min_users`` accounts within a period.

    The period is the click date by default; ``period`` may name a window
    length such as ``"1 hour"`` instead.
    """
    if period:
        grouped = clicks.groupBy(F.window("ts", period).alias("period"), "ip")
    else:
        grouped = clicks.groupBy("click_date", "ip")
    return grouped.agg(
        F.count_distinct("user_id").alias("users"), F.count(F.lit(1)).alias("clicks")
    ).where(F.col("users") >= min_users)


def top_n_per_group(df: DataFrame, group: list[str], value: str, item: str, n: int = 5,
                    rank_col: str = "rank") -> DataFrame:
    """Keep the ``n`` largest ``value`` rows per group, ties by smaller ``item``.

    Ranks run 1..n without gaps and ties never add rows.  Spark plans the
    rank filter as a group limit, so each task keeps at most ``n`` rows per
    group before the shuffle.
    """
    w = Window.partitionBy(*group).orderBy(F.col(value).desc(), F.col(item).asc())
    return (
        df.withColumn(rank_col, F.row_number().over(w))
        .where(F.col(rank_col) <= n)
    )


def province_totals(city_counts: DataFrame, value: str = "clicks") -> DataFrame:
    """Roll (date, ad, province, city) counts up to (date, province, ad)."""
    return city_counts.groupBy("click_date", "province", "ad_id").agg(
        F.sum(value).cast("long").alias("clicks")
    )


def top_ads_by_province(city_counts: DataFrame, n: int = 5, value: str = "clicks") -> DataFrame:
    """Top ``n`` ads per (click_date, province) by clicks summed over cities."""
    ranked = top_n_per_group(
        province_totals(city_counts, value), ["click_date", "province"], "clicks", "ad_id", n
    )
    return ranked.select("click_date", "province", "ad_id", "clicks", F.col("rank").cast("int"))


def city_totals(clicks: DataFrame) -> DataFrame:
    """Clicks per (click_date, ad_id, province, city)."""
    return clicks.groupBy(*TOTALS_KEY).agg(F.count(F.lit(1)).alias("clicks"))


def minute_trend(clicks: DataFrame, ms_col: str = "click_ms") -> DataFrame:
    """Clicks per (click_date, hour, minute, ad_id) in UTC; no zero rows."""
    day, hour, minute = time_parts(ms_col)
    return (
        clicks.select(day.alias("click_date"), hour.alias("hour"), minute.alias("minute"), "ad_id")
        .groupBy("click_date", "hour", "minute", "ad_id")
        .agg(F.count(F.lit(1)).alias("clicks"))
    )


def sliding_trend(clicks: DataFrame, length: str = "30 minutes", slide: str = "5 minutes",
                  ts_col: str = "ts") -> DataFrame:
    """Clicks per sliding event-time window and ad.

    Windows are aligned to the epoch; a click lies in every window with
    ``window_start <= ts < window_end``.  On a stream this is a stateful
    windowed aggregate; add a watermark upstream to bound its state.
    """
    return (
        clicks.groupBy(F.window(ts_col, length, slide).alias("w"), "ad_id")
        .agg(F.count(F.lit(1)).alias("clicks"))
        .select(
            F.col("w.start").alias("window_start"),
            F.col("w.end").alias("window_end"),
            "ad_id",
            "clicks",
        )
    )


def sliding_trend_from_minutes(minutes: DataFrame, length_minutes: int = 30,
                               slide_minutes: int = 5) -> DataFrame:
    """The sliding-window view derived from per-minute counts.

    Each (minute, ad) count is added to the windows that contain the minute.
    Counting minutes first means every click is touched once and only the
    small per-minute table fans out to the ``length/slide`` windows.
    ``minutes`` holds ``minute_start`` (timestamp), ``ad_id`` and ``clicks``.
    """
    steps = length_minutes // slide_minutes
    slide_us = slide_minutes * 60_000_000
    start_us = F.unix_micros("minute_start")
    last = start_us - F.pmod(start_us, F.lit(slide_us))
    offsets = F.array(*[F.lit(k) for k in range(steps)])
    return (
        minutes.select("ad_id", "clicks", last.alias("last_us"), F.explode(offsets).alias("k"))
        .select(
            F.timestamp_micros(F.col("last_us") - F.col("k") * slide_us).alias("window_start"),
            "ad_id",
            "clicks",
        )
        .groupBy("window_start", "ad_id")
        .agg(F.sum("clicks").cast("long").alias("clicks"))
        .select(
            "window_start",
            (F.col("window_start") + F.expr(f"INTERVAL {length_minutes} MINUTES")).alias("window_end"),
            "ad_id",
            "clicks",
        )
    )


def approx_distinct_users(clicks: DataFrame, keys: list[str] | None = None,
                          lg_config_k: int = 14) -> DataFrame:
    """Estimated distinct users per key (default date and ad) from
    HyperLogLog sketches.

    Each task keeps one mergeable sketch of at most ``2**lg_config_k``
    registers per key, whatever the click volume.  Small groups stay in the
    sketch's exact list mode, so they are counted exactly; with
    ``lg_config_k=14`` large groups have a relative standard error of about
    0.8%.  Works in streaming aggregations too.
    """
    keys = keys or ["click_date", "ad_id"]
    return clicks.groupBy(*keys).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("user_id", lg_config_k)).cast("long").alias("users")
    )


def per_batch_records(feed: DataFrame, batch: Column, id_col: str = "msg_id") -> DataFrame:
    """Distinct message ids received per logical batch."""
    return feed.groupBy(batch.alias("batch_start")).agg(
        F.count_distinct(id_col).alias("records")
    )
