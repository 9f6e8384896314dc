"""The ad-click pipeline replayed over the landed feed.

The stream's logical batches are the 10-second arrival intervals of the
landed rows, so applying all of them at once with
:func:`adpulse.streaming.ad_pipeline.apply_batches`, starting from the stored
blacklist and ledger, yields exactly the tables the live stream ends with.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adpulse.operators import adclicks as ads
from adpulse.operators import click_forecast as forecast
from adpulse.operators import click_limit
from adpulse.plans.ad_reports import CLICKS_CTE as _CLICKS_CTE
from adpulse.session import scratch_path, stored
from adpulse.sources.feeds import CLICK_KEY, click_events
from adpulse.sources.tables import load_table
from adpulse.streaming import ad_pipeline as pipe


def replay(spark: SparkSession, base_dir: str) -> pipe.PipelineState:
    """State of the five tables after the whole landed feed."""
    state = pipe.initial_state(
        spark, load_table(spark, base_dir, "ad_blocklist"), load_table(spark, base_dir, "ad_click_ledger")
    )
    clicks = click_events(load_table(spark, base_dir, "ad_click_feed"), with_batch=True)
    # Compressed columns take far less disk than checkpointed rows.
    return pipe.apply_batches(clicks, state, materialize=lambda df: stored(df, "replayed-clicks"))


def _valid_counts(clicks: DataFrame, listed: DataFrame) -> DataFrame:
    """Clicks per batch and key that are no burst, of users not on the stored list."""
    return ads.drop_bursts(ads.click_counts(ads.exclude_listed(clicks, listed, "user_id")), pipe.MAX_CLICKS)


def stream_rejected_clicks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clicks the stream keeps out of the ledger, with the reason.

    ``listed``: the user was blacklisted when the click's batch began (on
    the stored list, or added by the stream in an earlier batch).
    ``burst``: the click's per-batch key had more than the allowed clicks.
    """
    def keep(df: DataFrame) -> DataFrame:
        return stored(df, "judged-clicks")

    columns = ["msg_id", "batch_start", *CLICK_KEY]
    clicks = click_events(load_table(spark, base_dir, "ad_click_feed"), keep=columns, with_batch=True)
    # A user is listed for whole batches, so a key's clicks are counted once, whoever is listed.
    clicks = keep(ads.with_key_clicks(clicks, F.lit(1)).select(
        "msg_id", "batch_start", "user_id", "click_date", "ad_id", "key_clicks", F.lit(1).alias("clicks")))
    blocklist, ledger = load_table(spark, base_dir, "ad_blocklist"), load_table(spark, base_dir, "ad_click_ledger")
    valid = ads.drop_bursts(ads.exclude_listed(clicks, blocklist), pipe.MAX_CLICKS, "key_clicks")
    added = keep(pipe.first_offending_batch(pipe.exceeding(valid, ledger, pipe.THRESHOLD, keep), ledger))
    banned = F.col("listed") | F.coalesce(F.col("batch_start") > F.col("added_batch"), F.lit(False))
    reason = F.when(banned, "listed").when(F.col("key_clicks") > pipe.MAX_CLICKS, "burst")
    return ads.flag_listed(clicks, blocklist).join(added, on="user_id", how="left").select(
        "msg_id", "batch_start", "user_id", reason.alias("reason")).where("reason IS NOT NULL")


def _running_totals(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    """Per-batch valid counts of the feed, and the stored ledger they add to."""
    clicks = click_events(load_table(spark, base_dir, "ad_click_feed"), keep=["batch_start", *CLICK_KEY], with_batch=True)
    return _valid_counts(clicks, load_table(spark, base_dir, "ad_blocklist")), load_table(spark, base_dir, "ad_click_ledger")


def stream_offender_days(spark: SparkSession, base_dir: str) -> DataFrame:
    """For each user the stream blacklists, the (date, ad) whose ledger total
    exceeded the limit in the batch that added them, with that total."""
    over = pipe.running_daily_totals(*_running_totals(spark, base_dir)).where(F.col("total") > pipe.THRESHOLD)
    first = F.min("batch_start").over(Window.partitionBy("user_id"))
    return over.withColumn("added_batch", first).where(F.col("batch_start") == F.col("added_batch")).select(
        "user_id", "added_batch", "click_date", "ad_id", F.col("total").cast("long"))


def stream_blacklist(spark: SparkSession, base_dir: str) -> DataFrame:
    """Users the stream adds to the blacklist, with the batch that added them."""
    return pipe.first_offending_batch(*_running_totals(spark, base_dir))


def stream_ledger(spark: SparkSession, base_dir: str) -> DataFrame:
    """The stored ledger after every batch's valid counts are added."""
    return replay(spark, base_dir).ledger


def stream_city_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """The stored totals table after the stream's running totals are upserted."""
    stored = load_table(spark, base_dir, "ad_city_totals")
    return pipe.stored_totals_view(stored, replay(spark, base_dir).totals)


def stream_top_ads(spark: SparkSession, base_dir: str) -> DataFrame:
    """The stream's final top-5 ranking per (date, province)."""
    return replay(spark, base_dir).ranking


def stream_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-minute counts per ad of the clicks that passed the blacklist."""
    return replay(spark, base_dir).trend


def ad_billing(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clicks to bill per day and ad: the final ledger without users who were blacklisted at any time."""
    state = replay(spark, base_dir)
    accepted = F.sum("clicks")
    refunded = F.sum(F.when(F.col("listed"), F.col("clicks")).otherwise(0))
    return ads.flag_listed(state.ledger, state.listed).groupBy("click_date", "ad_id").agg(
        accepted.alias("accepted"), refunded.alias("refunded"), (accepted - refunded).alias("billable"))


def batch_latency(spark: SparkSession, base_dir: str) -> DataFrame:
    """How long after each 10-second batch closed its tables were committed."""
    return pipe.batch_latency(load_table(spark, base_dir, "ad_click_feed"), load_table(spark, base_dir, "ad_batch_commits"))


def temporary_click_bans(spark: SparkSession, base_dir: str) -> DataFrame:
    """Users banned for a day after more than 50 clicks within a day, and how many clicks each ban refused."""
    return click_limit.temporary_bans(click_events(load_table(spark, base_dir, "ad_click_feed"), keep=["user_id", "arrival_ts"], with_batch=True))


def predict_heavy_clickers(spark: SparkSession, base_dir: str, cutoff: str = "2026-03-07", threshold: int = 50,
                           model_path: str | None = None) -> DataFrame:
    """Score each user's day at noon: how likely will they exceed ``threshold`` clicks on one ad?

    Trained on the days before ``cutoff``; later days are scored.  The model is stored at
    ``model_path`` (default: a new folder in the shared checkpoint folder), from where
    :func:`adpulse.streaming.jobs.likely_heavy_clickers` can load it.
    """
    clicks = click_events(load_table(spark, base_dir, "ad_click_feed"), keep=["click_date", "click_ms", "user_id", "ad_id"])
    activity = forecast.daily_activity(clicks)
    past, later = F.col("click_date") < F.lit(cutoff).cast("date"), F.col("click_date") >= F.lit(cutoff).cast("date")
    path = model_path or scratch_path(spark, "click-forecast")
    forecast.fit_forecast(activity.where(past), threshold).save(path)
    scores = forecast.score_mornings(activity.where(later), PipelineModel.load(path))
    return scores.groupBy("user_id", "click_date").agg(F.max("score").alias("score"))


# ---------------------------------------------------------------------------
# The same tables stated as SQL over the landed feed, for DuckDB.

_STREAM_CTE = f"""WITH {_CLICKS_CTE},
open_clicks AS (SELECT * FROM clicks WHERE user_id NOT IN (SELECT user_id FROM ad_blocklist)),
counts AS (SELECT batch_start, click_date, ip, user_id, ad_id, province, city, count(*) AS clicks
           FROM open_clicks GROUP BY ALL),
valid AS (SELECT * FROM counts WHERE clicks <= 1),
per_batch AS (SELECT user_id, click_date, ad_id, batch_start, sum(clicks) AS n FROM valid GROUP BY ALL),
base AS (SELECT user_id, click_date, ad_id, sum(clicks) AS base FROM ad_click_ledger GROUP BY ALL),
run AS (SELECT p.user_id, p.batch_start,
               coalesce(b.base, 0) + sum(p.n) OVER (PARTITION BY p.user_id, p.click_date, p.ad_id
                 ORDER BY p.batch_start ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS total
        FROM per_batch p LEFT JOIN base b USING (user_id, click_date, ad_id)),
added AS (SELECT user_id, min(batch_start) AS added_batch FROM run WHERE total > 50 GROUP BY user_id),
passing AS (SELECT o.* FROM open_clicks o LEFT JOIN added a USING (user_id)
            WHERE a.added_batch IS NULL OR o.batch_start <= a.added_batch),
counted AS (SELECT v.* FROM valid v LEFT JOIN added a USING (user_id)
            WHERE a.added_batch IS NULL OR v.batch_start <= a.added_batch),
stream_totals AS (SELECT click_date, ad_id, province, city, count(*) AS clicks FROM passing GROUP BY ALL)"""

STREAM_REJECTED_CLICKS_SQL = f"""{_STREAM_CTE},
tagged AS (SELECT c.*, (c.user_id IN (SELECT user_id FROM ad_blocklist))
                       OR coalesce(c.batch_start > a.added_batch, false) AS is_listed
           FROM clicks c LEFT JOIN added a USING (user_id)),
open_keyed AS (SELECT t.*, count(*) OVER (PARTITION BY batch_start, click_date, ip, user_id, ad_id, province, city) AS n
               FROM tagged t WHERE NOT is_listed)
SELECT msg_id, batch_start, user_id, 'listed' AS reason FROM tagged WHERE is_listed
UNION ALL
SELECT msg_id, batch_start, user_id, 'burst' AS reason FROM open_keyed WHERE n > 1"""

STREAM_OFFENDER_DAYS_SQL = f"""{_STREAM_CTE},
daily AS (SELECT p.user_id, p.click_date, p.ad_id, p.batch_start,
                 coalesce(b.base, 0) + sum(p.n) OVER (PARTITION BY p.user_id, p.click_date, p.ad_id
                   ORDER BY p.batch_start ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS total
          FROM per_batch p LEFT JOIN base b USING (user_id, click_date, ad_id))
SELECT d.user_id, a.added_batch, d.click_date, d.ad_id, CAST(d.total AS BIGINT) AS total
FROM daily d JOIN added a ON d.user_id = a.user_id AND d.batch_start = a.added_batch
WHERE d.total > 50"""

STREAM_BLACKLIST_SQL = f"{_STREAM_CTE}\nSELECT user_id, added_batch FROM added"

STREAM_LEDGER_SQL = f"""{_STREAM_CTE}
SELECT click_date, ip, user_id, ad_id, province, city, CAST(sum(clicks) AS BIGINT) AS clicks FROM (
  SELECT click_date, ip, user_id, ad_id, province, city, clicks FROM ad_click_ledger
  UNION ALL SELECT click_date, ip, user_id, ad_id, province, city, clicks FROM counted
) GROUP BY ALL"""

STREAM_CITY_TOTALS_SQL = f"""{_STREAM_CTE}
SELECT click_date, ad_id, province, city, CAST(clicks AS BIGINT) AS clicks FROM stream_totals
UNION ALL
SELECT t.click_date, t.ad_id, t.province, t.city, t.clicks FROM ad_city_totals t
WHERE NOT EXISTS (SELECT 1 FROM stream_totals s WHERE s.click_date = t.click_date AND s.ad_id = t.ad_id
                  AND s.province = t.province AND s.city = t.city)"""

STREAM_TOP_ADS_SQL = f"""{_STREAM_CTE},
per_ad AS (SELECT click_date, province, ad_id, sum(clicks) AS clicks FROM stream_totals GROUP BY ALL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY click_date, province ORDER BY clicks DESC, ad_id) AS rank FROM per_ad)
SELECT click_date, province, ad_id, CAST(clicks AS BIGINT) AS clicks, CAST(rank AS INTEGER) AS rank
FROM ranked WHERE rank <= 5"""

STREAM_TREND_SQL = f"""{_STREAM_CTE}
SELECT click_date, CAST(hour(ts) AS INTEGER) AS hour, CAST(minute(ts) AS INTEGER) AS minute, ad_id,
       CAST(count(*) AS BIGINT) AS clicks
FROM passing GROUP BY ALL"""

AD_BILLING_SQL = f"""WITH ledger AS ({STREAM_LEDGER_SQL}),
caught AS (SELECT user_id FROM ad_blocklist UNION SELECT user_id FROM ({STREAM_BLACKLIST_SQL}))
SELECT click_date, ad_id, CAST(sum(clicks) AS BIGINT) AS accepted,
  CAST(coalesce(sum(clicks) FILTER (WHERE user_id IN (FROM caught)), 0) AS BIGINT) AS refunded,
  CAST(coalesce(sum(clicks) FILTER (WHERE user_id NOT IN (FROM caught)), 0) AS BIGINT) AS billable
FROM ledger GROUP BY click_date, ad_id"""

BATCH_LATENCY_SQL = """WITH batches AS (
  SELECT make_timestamp((epoch_us(arrival_ts) // 10000000) * 10000000) AS batch_start, count(DISTINCT msg_id) AS clicks
  FROM ad_click_feed GROUP BY ALL),
firsts AS (SELECT batch_start, table_name, min(committed_at) AS committed_at FROM ad_batch_commits
  WHERE table_name IN ('blacklist', 'ledger', 'city_totals', 'top_ads', 'minute_trend') AND committed_at IS NOT NULL GROUP BY ALL),
done AS (SELECT epoch_us(batch_start) AS started, epoch_us(max(committed_at)) AS finished FROM firsts GROUP BY batch_start HAVING count(*) = 5),
delays AS (SELECT b.batch_start, b.clicks, CAST(floor((finished - started - 10000000) / 1000) AS BIGINT) AS delay_ms
  FROM batches b LEFT JOIN done d ON d.started = epoch_us(b.batch_start))
SELECT *, coalesce(delay_ms <= 10000, false) AS on_time FROM delays"""
