"""Reports on how people use the site: who comes back, and where they go next."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adpulse.operators.relational import filter_action
from adpulse.plans import log_reports

VISIT_GAP_MINUTES = 30


def user_retention(spark: SparkSession, base_dir: str) -> DataFrame:
    """Of the users first seen on a day, how many are seen again so many days later."""
    seen = log_reports.parse_user_log(spark, base_dir).select("user_id", "log_date").distinct()
    first = F.min("log_date").over(Window.partitionBy("user_id"))
    returned = seen.withColumn("first_day", first).groupBy(
        "first_day", F.date_diff("log_date", "first_day").alias("days_later")).agg(F.count("*").alias("returned"))
    # Everybody is there on the first day.
    users = F.max(F.when(F.col("days_later") == 0, F.col("returned"))).over(Window.partitionBy("first_day"))
    return returned.select("first_day", "days_later", users.alias("users"), "returned", (F.col("returned") / users).alias("rate"))


def page_flow(spark: SparkSession, base_dir: str, gap_minutes: int = VISIT_GAP_MINUTES) -> DataFrame:
    """From each page, how many views lead to each next page within a visit.

    A view is followed by the same user's next view, unless more than
    ``gap_minutes`` lie between them.  The views of a user are handled in spans
    of that length, each with the first view of the next span, so a user with
    very many views is spread over as many tasks as there are spans.
    """
    gap = gap_minutes * 60_000
    ms = F.unix_millis("ts")
    views = filter_action(log_reports.parse_user_log(spark, base_dir), "view").select(
        "user_id", ms.alias("ms"), "log_offset", "page_id", F.floor(ms / gap).alias("span"))
    order = ["ms", "log_offset", "page_id"]
    firsts = views.groupBy("user_id", "span").agg(F.min(F.struct(*order)).alias("view")).select(
        "user_id", "view.*", (F.col("span") - 1).alias("span"), F.lit(True).alias("ahead"))
    following = F.lead(F.struct("ms", "page_id")).over(Window.partitionBy("user_id", "span").orderBy("ms", "log_offset"))
    steps = views.withColumn("ahead", F.lit(False)).unionByName(firsts).withColumn("next", following).where("NOT ahead")
    next_page = F.when(F.col("next.ms") - F.col("ms") <= gap, F.col("next.page_id"))
    moves = steps.groupBy("page_id", next_page.alias("next_page")).agg(F.count("*").alias("moves"))
    share = F.col("moves") / F.sum("moves").over(Window.partitionBy("page_id"))
    return moves.withColumn("share", share).where("next_page IS NOT NULL")


# ---------------------------------------------------------------------------
# The same results stated as SQL, for DuckDB over the same tables.

USER_RETENTION_SQL = f"""WITH log AS ({log_reports.PARSE_USER_LOG_SQL}),
firsts AS (SELECT user_id, min(log_date) AS first_day FROM log GROUP BY user_id),
sizes AS (SELECT first_day, count(*) AS users FROM firsts GROUP BY first_day)
SELECT first_day, CAST(log_date - first_day AS INTEGER) AS days_later, users, count(DISTINCT user_id) AS returned,
  count(DISTINCT user_id) / users AS rate
FROM log JOIN firsts USING (user_id) JOIN sizes USING (first_day) GROUP BY first_day, log_date, users"""

PAGE_FLOW_SQL = f"""WITH log AS ({log_reports.PARSE_USER_LOG_SQL}),
steps AS (SELECT page_id, ts, lead(page_id) OVER w AS next_page, lead(ts) OVER w AS next_ts FROM log WHERE action = 'view'
  WINDOW w AS (PARTITION BY user_id ORDER BY ts, log_offset)),
views AS (SELECT page_id, count(*) AS views FROM steps GROUP BY page_id)
SELECT page_id, next_page, count(*) AS moves, count(*) / any_value(views) AS share
FROM steps JOIN views USING (page_id) WHERE next_ts <= ts + INTERVAL 30 MINUTE GROUP BY page_id, next_page"""
