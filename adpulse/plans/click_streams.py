"""Streaming click analytics evaluated over the landed feed.

The operators used here are the same ones the streaming jobs in
``adpulse.streaming.jobs`` run on live streams; on the landed table
they give the final state of those streams.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adpulse.functions.scalar import arrival_batch
from adpulse.operators import adclicks as ads
from adpulse.plans.ad_reports import CLICKS_CTE
from adpulse.sources.feeds import click_events
from adpulse.sources.tables import load_table

WATERMARK_MS = 10 * 60_000
MINUTE_US = 60_000_000


def _feed(spark: SparkSession, base_dir: str) -> DataFrame:
    return load_table(spark, base_dir, "ad_click_feed")


def running_click_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Final running totals per (date, ad, province, city)."""
    clicks = click_events(_feed(spark, base_dir), keep=["click_date", "ad_id", "province", "city"])
    return ads.city_totals(clicks)


def minute_counts(clicks: DataFrame) -> DataFrame:
    """Clicks per (minute_start, ad_id)."""
    start = F.timestamp_micros(F.unix_micros("ts") - F.pmod(F.unix_micros("ts"), F.lit(MINUTE_US)))
    return clicks.groupBy(start.alias("minute_start"), "ad_id").agg(F.count(F.lit(1)).alias("clicks"))


def click_trend_windows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clicks per 30-minute window sliding by 5 minutes, and ad.

    Clicks are counted per minute first; only that small table fans out to
    the six windows holding each minute.
    """
    clicks = click_events(_feed(spark, base_dir), keep=["ts", "ad_id"])
    return ads.sliding_trend_from_minutes(minute_counts(clicks), 30, 5)


def batch_watermarks(clicks: DataFrame, delay_ms: int = WATERMARK_MS,
                     prior_max_ms: int | None = None) -> DataFrame:
    """The event-time watermark in force while each logical batch runs.

    For batch ``b`` it is the largest click time seen in the batches before
    ``b`` (and ``prior_max_ms``, the largest seen before these batches),
    minus ``delay_ms``; null while nothing has been seen.  The window runs
    over one row per arrival interval (a week of 10-second batches is 60,480
    rows), not over clicks.
    """
    per_batch = clicks.groupBy("batch_start").agg(F.max("click_ms").alias("max_ms"))
    before = Window.orderBy("batch_start").rowsBetween(Window.unboundedPreceding, -1)
    seen = F.greatest(F.max("max_ms").over(before), F.lit(prior_max_ms).cast("long"))
    return per_batch.select("batch_start", (seen - delay_ms).alias("watermark_ms"))


def sane_clicks(clicks: DataFrame) -> DataFrame:
    """Clicks not stamped after their own arrival (clock errors are ignored)."""
    return clicks.where(F.col("ts") <= F.col("arrival_ts"))


def watermarked_minutes(clicks: DataFrame, delay_ms: int = WATERMARK_MS,
                        prior_max_ms: int | None = None) -> DataFrame:
    """Per-minute clicks per ad as a watermarked stream keeps them.

    A click whose minute closed at or before the watermark in force for its
    batch is late and dropped; clicks stamped after their own arrival are
    ignored.  ``prior_max_ms`` carries the watermark over from earlier
    batches, so a stream can apply this to each micro-batch in turn.
    """
    sane = sane_clicks(clicks)
    marks = batch_watermarks(sane, delay_ms, prior_max_ms)
    minute_ms = F.col("click_ms") - F.pmod(F.col("click_ms"), F.lit(60_000))
    kept = sane.join(marks, on="batch_start", how="inner").where(
        F.col("watermark_ms").isNull() | (minute_ms + 60_000 > F.col("watermark_ms"))
    )
    return (
        kept.groupBy(F.timestamp_millis(minute_ms).alias("window_start"), "ad_id")
        .agg(F.count(F.lit(1)).alias("clicks"))
        .select(
            "window_start",
            (F.col("window_start") + F.expr("INTERVAL 1 MINUTE")).alias("window_end"),
            "ad_id",
            "clicks",
        )
    )


def click_trend_watermarked(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-minute clicks per ad with a 10-minute watermark on click time."""
    clicks = click_events(_feed(spark, base_dir), keep=["click_ms", "ts", "ad_id", "batch_start", "arrival_ts"],
                          with_batch=True)
    return watermarked_minutes(clicks)


def ad_clicks_per_batch(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct messages received per 10-second arrival batch, valid or not."""
    feed = _feed(spark, base_dir).select("msg_id", "arrival_ts")
    return ads.per_batch_records(feed, arrival_batch("arrival_ts"))


# ---------------------------------------------------------------------------
# The same results stated as SQL, for DuckDB over the same tables.

RUNNING_CLICK_TOTALS_SQL = f"""WITH {CLICKS_CTE}
SELECT click_date, ad_id, province, city, CAST(count(*) AS BIGINT) AS clicks FROM clicks GROUP BY ALL"""

CLICK_TREND_WINDOWS_SQL = f"""WITH {CLICKS_CTE},
w AS (SELECT ad_id, ((click_ms // 300000) - k) * 300000 AS ws FROM clicks, range(6) t(k))
SELECT make_timestamp(ws * 1000) AS window_start, make_timestamp((ws + 1800000) * 1000) AS window_end,
       ad_id, CAST(count(*) AS BIGINT) AS clicks
FROM w GROUP BY ALL"""

CLICK_TREND_WATERMARKED_SQL = f"""WITH {CLICKS_CTE},
sane AS (SELECT * FROM clicks WHERE ts <= CAST(arrival_ts AS TIMESTAMP)),
b AS (SELECT batch_start, max(click_ms) AS m FROM sane GROUP BY batch_start),
wm AS (SELECT batch_start, max(m) OVER (ORDER BY batch_start ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 600000 AS w FROM b),
kept AS (SELECT s.* FROM sane s JOIN wm USING (batch_start)
         WHERE wm.w IS NULL OR (s.click_ms - s.click_ms % 60000) + 60000 > wm.w)
SELECT make_timestamp((click_ms - click_ms % 60000) * 1000) AS window_start,
       make_timestamp((click_ms - click_ms % 60000 + 60000) * 1000) AS window_end,
       ad_id, CAST(count(*) AS BIGINT) AS clicks
FROM kept GROUP BY ALL"""

AD_CLICKS_PER_BATCH_SQL = """SELECT make_timestamp((epoch_us(arrival_ts) // 10000000) * 10000000) AS batch_start,
       CAST(count(DISTINCT msg_id) AS BIGINT) AS records
FROM ad_click_feed GROUP BY 1"""
