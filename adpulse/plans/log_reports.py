"""Jobs over the landed user-log feed and the name stream.

Each logical batch is the 10-second arrival interval of a record, carried as
``batch_start``.  Per-batch results group by that column, so the same code
gives the same answer whether a Spark micro-batch holds one logical batch or
many, and when the landed table is processed in one go.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.functions.scalar import arrival_batch, greet, split_fields
from adpulse.operators import relational as rel
from adpulse.sources.feeds import distinct_log_lines, flag_user_log_lines, line_counts
from adpulse.sources.feeds import parse_user_log as parse_lines
from adpulse.sources.tables import load_table

# Names rejected by the name filter, compared after trimming, case-sensitive.
DENIED_NAMES = ["hadoop", "mahout"]

VIEW_QUERY = "SELECT * FROM user_log WHERE action = 'view'"


def _log(spark: SparkSession, base_dir: str) -> DataFrame:
    return load_table(spark, base_dir, "user_log_lines")


def parse_user_log(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed user-log rows, one per log offset; malformed lines are left out
    (see :func:`user_log_quarantine`)."""
    lines = distinct_log_lines(_log(spark, base_dir).select("log_offset", "value"))
    rows, _ = parse_lines(lines, "value", carry=["log_offset"])
    return rows


def user_log_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Malformed user-log lines with their offset and raw text."""
    lines = distinct_log_lines(_log(spark, base_dir).select("log_offset", "value"))
    _, bad = parse_lines(lines, "value", carry=["log_offset"])
    return bad


def user_log_line_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row: how many distinct log lines parse (``valid``) and how many go
    to the quarantine (``invalid``)."""
    lines = distinct_log_lines(_log(spark, base_dir).select("log_offset", "value"))
    return line_counts(flag_user_log_lines(lines, "value"))


def user_log_views(spark: SparkSession, base_dir: str, view_name: str = "user_log") -> DataFrame:
    """Parsed log rows registered as a table and filtered with SQL to exact
    'view' actions."""
    return rel.run_sql(spark, VIEW_QUERY.replace("user_log", view_name),
                       **{view_name: parse_user_log(spark, base_dir)})


def batch_token_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tab-separated tokens counted per 10-second arrival batch."""
    log = distinct_log_lines(_log(spark, base_dir).select("log_offset", "arrival_ts", "value"))
    tokens = log.where(F.col("value").isNotNull()).select(
        arrival_batch("arrival_ts").alias("batch_start"),
        F.explode(split_fields("value", "\t")).alias("token"),
    )
    return tokens.groupBy("batch_start", "token").agg(F.count(F.lit(1)).alias("count"))


def _names(spark: SparkSession, base_dir: str) -> DataFrame:
    return load_table(spark, base_dir, "name_feed")


def denylist_filter(spark: SparkSession, base_dir: str) -> DataFrame:
    """Trimmed names with the denied ones removed."""
    names = _names(spark, base_dir).select("line_no", "line")
    kept = rel.drop_denied(names, "line", DENIED_NAMES, out="name")
    return kept.select("line_no", "name")


def count_denied(spark: SparkSession, base_dir: str) -> DataFrame:
    """Number of name lines rejected by the denylist."""
    names = _names(spark, base_dir).select("line")
    return names.agg(F.count_if(rel.is_denied("line", DENIED_NAMES)).alias("denied"))


def batch_line_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Identical whole lines counted per 10-second arrival batch."""
    names = _names(spark, base_dir)
    return names.groupBy(arrival_batch("arrival_ts").alias("batch_start"), "line").agg(
        F.count(F.lit(1)).alias("count")
    )


def greet_names(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each name line behind the fixed greeting."""
    names = _names(spark, base_dir)
    return names.select("line_no", greet("line").alias("greeting"))


def zip_by_position(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines in line order paired by position with lines in text order."""
    names = _names(spark, base_dir).select("line_no", "line")
    left = names.select(F.col("line_no").alias("left_line_no"))
    right = names.select(F.col("line_no").alias("right_line_no"), "line")
    zipped = rel.zip_rows(left, right, ["left_line_no"], ["line", "right_line_no"])
    return zipped.select("position", "left_line_no", "right_line_no")


# ---------------------------------------------------------------------------
# The same results stated as SQL, for DuckDB over the same tables.

# Field list of a line under the JVM split rule: trailing empty fields
# dropped, an empty line is one empty field, a line of tabs has none.
_FIELDS = """CASE WHEN value = '' THEN ['']
     WHEN regexp_replace(value, '\\t+$', '') = '' THEN []::VARCHAR[]
     ELSE string_split(regexp_replace(value, '\\t+$', ''), chr(9)) END"""

PARSE_USER_LOG_SQL = f"""WITH lines AS (
  SELECT DISTINCT log_offset, value FROM user_log_lines WHERE value IS NOT NULL
), f AS (SELECT log_offset, {_FIELDS} AS f FROM lines),
p AS (
  SELECT log_offset, len(f) AS n,
    CASE WHEN regexp_full_match(f[1], '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN TRY_CAST(f[1] AS DATE) END AS log_date,
    CASE WHEN regexp_full_match(f[2], '[+-]?[0-9]+') THEN TRY_CAST(f[2] AS BIGINT) END AS ms,
    CASE WHEN regexp_full_match(f[3], '[+-]?[0-9]+') THEN TRY_CAST(f[3] AS BIGINT) END AS user_id,
    CASE WHEN regexp_full_match(f[4], '[+-]?[0-9]+') THEN TRY_CAST(f[4] AS INTEGER) END AS page_id,
    f[5] AS channel, f[6] AS action
  FROM f
)
SELECT log_offset, log_date, make_timestamp(ms * 1000) AS ts, user_id, page_id, channel, action
FROM p WHERE n = 6 AND log_date IS NOT NULL AND ms IS NOT NULL AND user_id IS NOT NULL AND page_id IS NOT NULL"""

USER_LOG_QUARANTINE_SQL = f"""SELECT log_offset, value AS raw FROM (SELECT DISTINCT log_offset, value FROM user_log_lines)
WHERE log_offset NOT IN (SELECT log_offset FROM ({PARSE_USER_LOG_SQL}))"""

USER_LOG_LINE_COUNTS_SQL = f"""SELECT
  (SELECT CAST(count(*) AS BIGINT) FROM ({PARSE_USER_LOG_SQL})) AS valid,
  (SELECT CAST(count(*) AS BIGINT) FROM ({USER_LOG_QUARANTINE_SQL})) AS invalid"""

USER_LOG_VIEWS_SQL = f"SELECT * FROM ({PARSE_USER_LOG_SQL}) WHERE action = 'view'"

BATCH_TOKEN_COUNTS_SQL = f"""WITH lines AS (
  SELECT DISTINCT log_offset, arrival_ts, value FROM user_log_lines WHERE value IS NOT NULL
)
SELECT make_timestamp((epoch_us(arrival_ts) // 10000000) * 10000000) AS batch_start, token,
       CAST(count(*) AS BIGINT) AS count
FROM (SELECT arrival_ts, unnest({_FIELDS}) AS token FROM lines)
GROUP BY ALL"""

# Trim of every character up to U+0020 at both ends.
_TRIMMED = "regexp_replace(line, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g')"

DENYLIST_FILTER_SQL = f"""SELECT line_no, {_TRIMMED} AS name FROM name_feed
WHERE {_TRIMMED} NOT IN ('hadoop', 'mahout')"""

COUNT_DENIED_SQL = f"""SELECT CAST(count(*) AS BIGINT) AS denied FROM name_feed
WHERE {_TRIMMED} IN ('hadoop', 'mahout')"""

BATCH_LINE_COUNTS_SQL = """SELECT make_timestamp((epoch_us(arrival_ts) // 10000000) * 10000000) AS batch_start,
       line, CAST(count(*) AS BIGINT) AS count
FROM name_feed GROUP BY ALL"""

GREET_NAMES_SQL = """SELECT line_no, 'HelloWorld ' || line AS greeting FROM name_feed"""

ZIP_BY_POSITION_SQL = """WITH l AS (SELECT line_no, row_number() OVER (ORDER BY line_no) AS pos FROM name_feed),
r AS (SELECT line_no, row_number() OVER (ORDER BY line COLLATE "C", line_no) AS pos FROM name_feed)
SELECT CAST(l.pos AS BIGINT) AS position, l.line_no AS left_line_no, r.line_no AS right_line_no
FROM l JOIN r USING (pos)"""
