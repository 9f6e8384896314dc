"""Batch reports over the landed ad-click feed and the stored ad tables.

Every job reads only the columns it needs, drops redelivered copies with one
shuffle on the message id and aggregates with map-side combining, so hot ads,
carrier IPs and bot users are collapsed before any data moves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adpulse.functions.scalar import format_event_time, parity_key
from adpulse.operators import adclicks as ads
from adpulse.operators import relational as rel
from adpulse.sources.feeds import CLICK_KEY, click_events
from adpulse.sources.tables import load_table

BURST_LIMIT = 1
HEAVY_THRESHOLD = 50
TOP_N = 5


def _feed(spark: SparkSession, base_dir: str) -> DataFrame:
    return load_table(spark, base_dir, "ad_click_feed")


def click_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clicks per arrival batch and (date, ip, user, ad, province, city)."""
    clicks = click_events(_feed(spark, base_dir), keep=["batch_start", *CLICK_KEY], with_batch=True)
    return ads.click_counts(clicks, "batch_start")


def drop_bursts(spark: SparkSession, base_dir: str, max_clicks: int = BURST_LIMIT) -> DataFrame:
    """Per-batch click keys within the burst limit; keys over it go whole."""
    return ads.drop_bursts(click_counts(spark, base_dir), max_clicks)


def _daily(spark: SparkSession, base_dir: str) -> DataFrame:
    clicks = click_events(_feed(spark, base_dir), keep=["click_date", "user_id", "ad_id"])
    return ads.daily_ad_counts(clicks)


def heavy_clickers(spark: SparkSession, base_dir: str, threshold: int = HEAVY_THRESHOLD) -> DataFrame:
    """Users with more than ``threshold`` clicks on one ad in one day."""
    return ads.heavy_clickers(_daily(spark, base_dir), threshold)


def exclude_listed_clicks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clicks of users absent from the stored blacklist."""
    clicks = click_events(_feed(spark, base_dir), keep=["ts", "user_id", "ad_id"])
    listed = load_table(spark, base_dir, "ad_blocklist")
    return ads.exclude_listed(clicks, listed, "user_id").select("msg_id", "ts", "user_id", "ad_id")


def flag_listed_clicks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every click, marked when its user is on the stored blacklist."""
    clicks = click_events(_feed(spark, base_dir), keep=["user_id"])
    listed = load_table(spark, base_dir, "ad_blocklist")
    return ads.flag_listed(clicks, listed, "user_id").select("msg_id", "user_id", "listed")


def shared_ips(spark: SparkSession, base_dir: str, min_users: int = 2) -> DataFrame:
    """IPs used by at least ``min_users`` accounts on one day."""
    clicks = click_events(_feed(spark, base_dir), keep=["click_date", "ip", "user_id"])
    return ads.shared_ips(clicks, min_users)


def shared_ips_hourly(spark: SparkSession, base_dir: str, min_users: int = 2) -> DataFrame:
    """IPs used by at least ``min_users`` accounts within one UTC clock hour,
    a finer period that catches farms rotating accounts within a day."""
    clicks = click_events(_feed(spark, base_dir), keep=["ts", "ip", "user_id"])
    hourly = ads.shared_ips(clicks, min_users, period="1 hour")
    return hourly.select(
        F.col("period.start").alias("hour_start"), "ip", "users", "clicks"
    )


def top_ads_by_province(spark: SparkSession, base_dir: str, n: int = TOP_N) -> DataFrame:
    """Top ``n`` ads per day and province over all clicks."""
    clicks = click_events(_feed(spark, base_dir), keep=["click_date", "ad_id", "province"])
    per_ad = clicks.groupBy("click_date", "province", "ad_id").agg(F.count(F.lit(1)).alias("clicks"))
    return ads.top_ads_by_province(per_ad, n)


def top_ads_excluding_heavy(spark: SparkSession, base_dir: str, n: int = TOP_N,
                            threshold: int = HEAVY_THRESHOLD) -> DataFrame:
    """Top ``n`` ads per day and province after removing every click of the
    users who clicked one ad more than ``threshold`` times on one day.

    The feed is scanned and de-duplicated once.  Clicks are counted per
    (user, date, ad, province), map-side combined, so a bot's clicks shrink
    to a handful of rows.  Those rows are hash-partitioned by user, and two
    windows on that one partitioning give each user's daily per-ad total and
    their worst day; no join back to the clicks is needed.
    """
    clicks = click_events(_feed(spark, base_dir), keep=["click_date", "user_id", "ad_id", "province"])
    per_user = clicks.groupBy("user_id", "click_date", "ad_id", "province").agg(
        F.count(F.lit(1)).alias("clicks")
    )
    daily = F.sum("clicks").over(Window.partitionBy("user_id", "click_date", "ad_id"))
    flagged = (
        per_user.repartition("user_id")
        .withColumn("daily", daily)
        .withColumn("worst_day", F.max("daily").over(Window.partitionBy("user_id")))
    )
    kept = flagged.where(F.col("worst_day") <= threshold)
    return ads.top_ads_by_province(kept, n)


def province_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored city totals summed per (date, province, ad)."""
    totals = load_table(spark, base_dir, "ad_city_totals")
    return ads.province_totals(totals)


def approx_distinct_users_per_ad(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated distinct users per (date, ad) from HyperLogLog sketches."""
    clicks = click_events(_feed(spark, base_dir), keep=["click_date", "ad_id", "user_id"], dedupe=False)
    # Distinct counting is insensitive to redelivered copies, so no
    # de-duplicating shuffle is needed here.
    return ads.approx_distinct_users(clicks)


def minute_ad_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clicks per UTC minute and ad."""
    clicks = click_events(_feed(spark, base_dir), keep=["click_ms", "ad_id"])
    return ads.minute_trend(clicks)


def format_click_time(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each click's time as ``yyyy-MM-dd`` text and epoch milliseconds."""
    clicks = click_events(_feed(spark, base_dir), keep=["ts"])
    date_text, ms = format_event_time("ts")
    return clicks.select("msg_id", date_text.alias("date_text"), ms.alias("epoch_ms"))


def top_clicked_ads(spark: SparkSession, base_dir: str, n: int = 3) -> DataFrame:
    """The ``n`` most clicked ads overall, ties by smaller ad id."""
    clicks = click_events(_feed(spark, base_dir), keep=["ad_id"])
    per_ad = rel.count_by_key(clicks, ["ad_id"], "clicks")
    top = rel.take_first(per_ad, [F.col("clicks").desc(), F.col("ad_id").asc()], n)
    # The window runs over the n rows left after the top-k, not over the feed.
    order = Window.orderBy(F.col("clicks").desc(), F.col("ad_id").asc())
    return top.select(F.row_number().over(order).cast("int").alias("rank"), "ad_id", "clicks")


def click_positions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every click numbered 1..N in (ts, msg_id) order."""
    clicks = click_events(_feed(spark, base_dir), keep=["ts"])
    return rel.with_positions(clicks, ["ts", "msg_id"], "position").select("msg_id", "position")


def blacklist_province_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every blacklist row paired with every stored province, repeats kept."""
    listed = load_table(spark, base_dir, "ad_blocklist").select("user_id", "added_at")
    provinces = load_table(spark, base_dir, "ad_city_totals").select("province").distinct()
    return rel.cartesian(listed, provinces)


def ledger_click_range(spark: SparkSession, base_dir: str, lo: int = 13, hi: int = 19) -> DataFrame:
    """Ledger rows with ``lo <= clicks <= hi``."""
    return rel.filter_range(load_table(spark, base_dir, "ad_click_ledger"), "clicks", lo, hi)


def two_level_aggregate(spark: SparkSession, base_dir: str, zero: int = 4) -> DataFrame:
    """Per ad: the sum over dates of max(zero, largest ledger count that day)."""
    ledger = load_table(spark, base_dir, "ad_click_ledger")
    return rel.two_level_aggregate(ledger, ["ad_id"], "clicks", "click_date", zero, "total")


def parity_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored totals' ad ids grouped under 1 (even) or 2 (odd), sorted."""
    totals = load_table(spark, base_dir, "ad_city_totals")
    grouped = rel.group_values(totals, parity_key("ad_id"), "ad_id", "parity_key", "ad_ids")
    return grouped.select(F.col("parity_key").cast("int"), "ad_ids")


# ---------------------------------------------------------------------------
# The same results stated as SQL, for DuckDB with the tables registered as views.

CLICKS_CTE = """
clicks AS (
  SELECT DISTINCT msg_id, arrival_ts, click_ms, ip, user_id, ad_id, province, city,
         make_timestamp(click_ms * 1000) AS ts,
         CAST(make_timestamp(click_ms * 1000) AS DATE) AS click_date,
         make_timestamp((epoch_us(arrival_ts) // 10000000) * 10000000) AS batch_start
  FROM ad_click_feed
  WHERE click_ms IS NOT NULL AND ip IS NOT NULL AND user_id IS NOT NULL
    AND ad_id IS NOT NULL AND province IS NOT NULL AND city IS NOT NULL
)"""

CLICK_COUNTS_SQL = f"""WITH {CLICKS_CTE}
SELECT batch_start, click_date, ip, user_id, ad_id, province, city, CAST(count(*) AS BIGINT) AS clicks
FROM clicks GROUP BY ALL"""

DROP_BURSTS_SQL = f"""WITH {CLICKS_CTE}
SELECT batch_start, click_date, ip, user_id, ad_id, province, city, CAST(count(*) AS BIGINT) AS clicks
FROM clicks GROUP BY ALL HAVING count(*) <= 1"""

HEAVY_CLICKERS_SQL = f"""WITH {CLICKS_CTE},
daily AS (SELECT user_id, click_date, ad_id, count(*) AS n FROM clicks GROUP BY ALL)
SELECT user_id, CAST(max(n) AS BIGINT) AS max_daily_clicks FROM daily
GROUP BY user_id HAVING max(n) > 50"""

EXCLUDE_LISTED_CLICKS_SQL = f"""WITH {CLICKS_CTE}
SELECT msg_id, ts, user_id, ad_id FROM clicks
WHERE user_id NOT IN (SELECT user_id FROM ad_blocklist)"""

FLAG_LISTED_CLICKS_SQL = f"""WITH {CLICKS_CTE}
SELECT msg_id, user_id, user_id IN (SELECT user_id FROM ad_blocklist) AS listed FROM clicks"""

SHARED_IPS_SQL = f"""WITH {CLICKS_CTE}
SELECT click_date, ip, CAST(count(DISTINCT user_id) AS BIGINT) AS users, CAST(count(*) AS BIGINT) AS clicks
FROM clicks GROUP BY click_date, ip HAVING count(DISTINCT user_id) >= 2"""

SHARED_IPS_HOURLY_SQL = f"""WITH {CLICKS_CTE}
SELECT make_timestamp((click_ms // 3600000) * 3600000000) AS hour_start, ip,
       CAST(count(DISTINCT user_id) AS BIGINT) AS users, CAST(count(*) AS BIGINT) AS clicks
FROM clicks GROUP BY 1, 2 HAVING count(DISTINCT user_id) >= 2"""

TOP_ADS_BY_PROVINCE_SQL = f"""WITH {CLICKS_CTE},
per_ad AS (SELECT click_date, province, ad_id, count(*) AS clicks FROM clicks GROUP BY ALL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY click_date, province ORDER BY clicks DESC, ad_id) AS rank FROM per_ad)
SELECT click_date, province, ad_id, CAST(clicks AS BIGINT) AS clicks, CAST(rank AS INTEGER) AS rank
FROM ranked WHERE rank <= 5"""

TOP_ADS_EXCLUDING_HEAVY_SQL = f"""WITH {CLICKS_CTE},
daily AS (SELECT user_id, click_date, ad_id, count(*) AS n FROM clicks GROUP BY ALL),
heavy AS (SELECT DISTINCT user_id FROM daily WHERE n > 50),
per_ad AS (SELECT click_date, province, ad_id, count(*) AS clicks FROM clicks
           WHERE user_id NOT IN (SELECT user_id FROM heavy) GROUP BY ALL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY click_date, province ORDER BY clicks DESC, ad_id) AS rank FROM per_ad)
SELECT click_date, province, ad_id, CAST(clicks AS BIGINT) AS clicks, CAST(rank AS INTEGER) AS rank
FROM ranked WHERE rank <= 5"""

PROVINCE_ROLLUP_SQL = """SELECT click_date, province, ad_id, CAST(sum(clicks) AS BIGINT) AS clicks
FROM ad_city_totals GROUP BY ALL"""

MINUTE_AD_TREND_SQL = f"""WITH {CLICKS_CTE}
SELECT click_date, CAST(hour(ts) AS INTEGER) AS hour, CAST(minute(ts) AS INTEGER) AS minute, ad_id,
       CAST(count(*) AS BIGINT) AS clicks
FROM clicks GROUP BY ALL"""

FORMAT_CLICK_TIME_SQL = f"""WITH {CLICKS_CTE}
SELECT msg_id, strftime(click_date, '%Y-%m-%d') AS date_text, click_ms AS epoch_ms FROM clicks"""

TOP_CLICKED_ADS_SQL = f"""WITH {CLICKS_CTE},
per_ad AS (SELECT ad_id, count(*) AS clicks FROM clicks GROUP BY ad_id),
ranked AS (SELECT *, row_number() OVER (ORDER BY clicks DESC, ad_id) AS rank FROM per_ad)
SELECT CAST(rank AS INTEGER) AS rank, ad_id, CAST(clicks AS BIGINT) AS clicks FROM ranked WHERE rank <= 3"""

CLICK_POSITIONS_SQL = f"""WITH {CLICKS_CTE}
SELECT msg_id, CAST(row_number() OVER (ORDER BY ts, msg_id) AS BIGINT) AS position FROM clicks"""

BLACKLIST_PROVINCE_PAIRS_SQL = """SELECT b.user_id, b.added_at, p.province
FROM ad_blocklist b CROSS JOIN (SELECT DISTINCT province FROM ad_city_totals) p"""

LEDGER_CLICK_RANGE_SQL = """SELECT * FROM ad_click_ledger WHERE clicks BETWEEN 13 AND 19"""

TWO_LEVEL_AGGREGATE_SQL = """SELECT ad_id, CAST(sum(p) AS BIGINT) AS total FROM (
  SELECT ad_id, click_date, greatest(max(clicks), 4) AS p FROM ad_click_ledger GROUP BY ad_id, click_date
) GROUP BY ad_id"""

PARITY_GROUPS_SQL = """SELECT CAST(CASE WHEN ad_id % 2 = 0 THEN 1 ELSE 2 END AS INTEGER) AS parity_key,
       list_sort(list(ad_id)) AS ad_ids
FROM ad_city_totals GROUP BY 1"""
