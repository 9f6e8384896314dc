"""Reports that join the click, log, friend and result tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adpulse.operators.relational import filter_action
from adpulse.plans import ad_reports, log_reports
from adpulse.sources.feeds import TOTALS_KEY, click_events
from adpulse.sources.tables import load_table


def channel_conversion(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per channel, the users who first viewed a page through it and how many of them registered later."""
    log = log_reports.parse_user_log(spark, base_dir)
    when = F.struct("ts", "log_offset")
    users = log.where(F.col("action").isin("view", "register")).groupBy("user_id").agg(
        F.min(F.when(F.col("action") == "view", F.struct("ts", "log_offset", "channel"))).alias("first"),
        F.max(F.when(F.col("action") == "register", when)).alias("registered"))
    later = F.col("registered") > F.struct("first.ts", "first.log_offset")
    counts = users.where("first IS NOT NULL").groupBy("first.channel").agg(
        F.count("*").alias("visitors"), F.count_if(later).alias("registered"))
    return counts.withColumn("rate", F.col("registered") / F.col("visitors"))


def ad_registrations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per ad, its clicks and the registrations of users whose latest click before was on it.

    Clicks and registrations meet by user and day, so a user with very many
    clicks is spread over as many tasks as there are days.  Only the last
    click of each day is carried on to later days, and registrations go on as
    counts per user, day and ad.
    """
    clicks = click_events(load_table(spark, base_dir, "ad_click_feed"), keep=["ts", "user_id", "ad_id"])
    signed = filter_action(log_reports.parse_user_log(spark, base_dir), "register")
    # Clicks always have an ad, so the events without one are registrations.  Spark renames the columns of
    # a union's first table; clicks come second, so that their count below reads the same shuffle.
    events = signed.select("user_id", "ts").unionByName(clicks, allowMissingColumns=True).withColumn("day", F.to_date("ts"))
    registration = F.col("ad_id").isNull()

    # A click at the instant of a registration counts as before it.
    in_day = Window.partitionBy("user_id", "day").orderBy("ts", registration, "msg_id", "ad_id")
    so_far = in_day.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    days = events.select(
        "user_id", "day", registration.alias("registration"), F.last("ad_id", ignorenulls=True).over(so_far).alias("clicked"),
        F.lead("ts").over(in_day).isNull().alias("ends_day")).where("registration OR ends_day").groupBy(
        "user_id", "day", "clicked").agg(F.count_if("registration").alias("registrations"), F.bool_or("ends_day").alias("ends_day"))

    # Registrations before the first click of their day come first in it, and see earlier days only.
    past = Window.partitionBy("user_id").orderBy("day", F.asc_nulls_first("clicked")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    earlier = F.last(F.when(F.col("ends_day"), F.col("clicked")), ignorenulls=True).over(past)
    credited = days.select("user_id", "registrations", F.coalesce("clicked", earlier).alias("ad_id")).where("registrations > 0")
    earned = credited.groupBy("ad_id").agg(F.sum("registrations").alias("registrations"), F.count_distinct("user_id").alias("users"))
    return clicks.groupBy("ad_id").agg(F.count("*").alias("clicks")).join(earned, "ad_id", "left").fillna(0, ["registrations", "users"])


def click_tables_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored city totals that hold fewer clicks than the ledger does."""
    ledger = load_table(spark, base_dir, "ad_click_ledger").groupBy(*TOTALS_KEY).agg(F.sum("clicks").alias("ledger_clicks"))
    totals = load_table(spark, base_dir, "ad_city_totals").select(*TOTALS_KEY, F.col("clicks").alias("total_clicks"))
    lost = F.col("ledger_clicks") - F.coalesce("total_clicks", F.lit(0))
    return ledger.join(totals, TOTALS_KEY, "left").withColumn("lost", lost).where("lost > 0")


def suggest_friends(spark: SparkSession, base_dir: str, n: int = 10) -> DataFrame:
    """For each person, the ``n`` people whom most of their friends list and they do not."""
    lists = load_table(spark, base_dir, "friend_lists")
    listed = lists.select("owner", F.explode("friends").alias("friend")).where("friend != owner").distinct()
    theirs = listed.select(F.col("owner").alias("friend"), F.col("friend").alias("candidate"))
    mutual = listed.join(theirs, "friend").where("candidate != owner").groupBy("owner", "candidate").agg(F.count("*").alias("mutual"))
    fresh = mutual.join(listed.withColumnRenamed("friend", "candidate"), ["owner", "candidate"], "left_anti")
    best = Window.partitionBy("owner").orderBy(F.desc("mutual"), "candidate")
    return fresh.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= n).select("owner", "rank", "candidate", "mutual")


# ---------------------------------------------------------------------------
# The same results stated as SQL, for DuckDB over the same tables.

CHANNEL_CONVERSION_SQL = f"""WITH log AS ({log_reports.PARSE_USER_LOG_SQL}),
firsts AS (SELECT user_id, ts, log_offset, channel FROM log WHERE action = 'view'
  QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY ts, log_offset) = 1),
marked AS (SELECT f.channel, EXISTS (SELECT 1 FROM log r WHERE r.action = 'register' AND r.user_id = f.user_id
  AND (r.ts > f.ts OR r.ts = f.ts AND r.log_offset > f.log_offset)) AS registered FROM firsts f)
SELECT channel, count(*) AS visitors, count(*) FILTER (WHERE registered) AS registered,
  count(*) FILTER (WHERE registered) / count(*) AS rate FROM marked GROUP BY channel"""

AD_REGISTRATIONS_SQL = f"""WITH {ad_reports.CLICKS_CTE},
log AS ({log_reports.PARSE_USER_LOG_SQL}),
credited AS (SELECT r.log_offset, r.user_id, c.ad_id FROM log r JOIN clicks c ON c.user_id = r.user_id AND c.ts <= r.ts
  WHERE r.action = 'register' QUALIFY row_number() OVER (PARTITION BY r.log_offset ORDER BY c.ts DESC, c.msg_id DESC) = 1)
SELECT a.ad_id, a.clicks, count(c.user_id) AS registrations, count(DISTINCT c.user_id) AS users
FROM (SELECT ad_id, count(*) AS clicks FROM clicks GROUP BY ad_id) a LEFT JOIN credited c ON c.ad_id = a.ad_id
GROUP BY a.ad_id, a.clicks"""

CLICK_TABLES_AUDIT_SQL = """SELECT l.*, t.clicks AS total_clicks, CAST(ledger_clicks - coalesce(t.clicks, 0) AS BIGINT) AS lost
FROM (SELECT click_date, ad_id, province, city, CAST(sum(clicks) AS BIGINT) AS ledger_clicks FROM ad_click_ledger GROUP BY ALL) l
LEFT JOIN ad_city_totals t USING (click_date, ad_id, province, city) WHERE ledger_clicks > coalesce(t.clicks, 0)"""

SUGGEST_FRIENDS_SQL = """WITH listed AS (
  SELECT DISTINCT owner, friend FROM (SELECT owner, unnest(friends) AS friend FROM friend_lists) WHERE friend != owner),
mutual AS (SELECT a.owner, b.friend AS candidate, count(*) AS mutual FROM listed a JOIN listed b ON b.owner = a.friend
  WHERE b.friend != a.owner GROUP BY ALL)
SELECT owner, CAST(row_number() OVER (PARTITION BY owner ORDER BY mutual DESC, candidate) AS INTEGER) AS rank, candidate, mutual
FROM mutual WHERE (owner, candidate) NOT IN (SELECT (owner, friend) FROM listed)
QUALIFY rank <= 10"""
