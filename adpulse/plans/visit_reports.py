"""Jobs over page visits and the small typed helpers (integer addition,
typed sums, row maps, session functions).

Visit text arrives with stray spaces and tabs around ids, names and URLs;
those are trimmed with the JVM rule (every code point up to U+0020) before any
comparison, while case, trailing slashes and query strings still count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.functions.aggregates import temporary_function, typed_sum_expr
from adpulse.functions.scalar import add_ints as add_int_cols
from adpulse.functions.scalar import row_to_map, trim_control
from adpulse.operators import relational as rel
from adpulse.sources.tables import load_table

VISIT_COLUMNS = ["visitor_id", "user_name", "metric", "url"]


def clean_visits(visits: DataFrame) -> DataFrame:
    """Visits with trimmed id, name and URL."""
    return visits.select(
        trim_control("visitor_id").alias("visitor_id"),
        trim_control("user_name").alias("user_name"),
        "metric",
        trim_control("url").alias("url"),
    )


def _visits(spark: SparkSession, base_dir: str) -> DataFrame:
    return clean_visits(load_table(spark, base_dir, "page_visits"))


def _named_visits(spark: SparkSession, base_dir: str) -> DataFrame:
    return _visits(spark, base_dir).where(F.col("user_name").isNotNull() & F.col("url").isNotNull())


def visit_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Views and distinct pages per (visitor, name)."""
    return rel.visit_stats(_named_visits(spark, base_dir), ["visitor_id", "user_name"], "url")


def visit_breakdown(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per (visitor, name, url): the visitor's total views and that url's views."""
    return rel.visit_breakdown(_named_visits(spark, base_dir), ["visitor_id", "user_name"], "url")


def concat_by_key(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each visitor's URLs, sorted and joined by single spaces."""
    visits = _visits(spark, base_dir).where(F.col("url").isNotNull())
    return rel.concat_by_key(visits, ["visitor_id"], "url", " ", "urls")


def sum_count_by_key(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sum and count of the metric per url."""
    visits = _visits(spark, base_dir).where(F.col("url").isNotNull())
    return rel.sum_count_by_key(visits, ["url"], "metric")


def row_as_map(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each visit row as a map from column name to text."""
    visits = load_table(spark, base_dir, "page_visits")
    return visits.select(row_to_map(*VISIT_COLUMNS).alias("fields"))


def add_ints(spark: SparkSession, base_dir: str) -> DataFrame:
    """``i + j`` for every grid cell; null in, null out; overflow raises."""
    cells = load_table(spark, base_dir, "grid_cells")
    return cells.select("i", "j", add_int_cols("i", "j").alias("sum"))


# SQL body of the session function: null in, null out; the long sum is
# range-checked so an int overflow raises instead of wrapping.
ADD_INTS_BODY = (
    "CASE WHEN CAST(a AS BIGINT) + CAST(b AS BIGINT) BETWEEN -2147483648 AND 2147483647 "
    "THEN CAST(CAST(a AS BIGINT) + CAST(b AS BIGINT) AS INT) "
    "WHEN a IS NULL OR b IS NULL THEN CAST(NULL AS INT) "
    "ELSE CAST(raise_error('integer overflow in add_ints') AS INT) END"
)


def session_function(spark: SparkSession, base_dir: str, name: str = "add_ints") -> DataFrame:
    """Create a session SQL function ``add_ints``, call it from SQL, drop it.

    The result is checkpointed before the function is dropped, because a
    lazy plan would otherwise try to resolve the name after it is gone.
    """
    from adpulse.session import checkpoint_dir

    checkpoint_dir(spark)
    load_table(spark, base_dir, "grid_cells").createOrReplaceTempView("grid_cells")
    with temporary_function(spark, name, "a INT, b INT", "INT", ADD_INTS_BODY):
        result = spark.sql(f"SELECT i, j, {name}(i, j) AS sum FROM grid_cells").checkpoint(eager=True)
    return result


def typed_sum(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed sums of the visit metric, the cell values and the blacklist times."""
    visits = load_table(spark, base_dir, "page_visits")
    cells = load_table(spark, base_dir, "grid_cells")
    listed = load_table(spark, base_dir, "ad_blocklist")
    # Three global aggregates as scalar subqueries of one row.
    return spark.range(1).select(
        visits.agg(typed_sum_expr(visits, "metric")).scalar().alias("metric_sum"),
        cells.agg(typed_sum_expr(cells, "value")).scalar().alias("value_sum"),
        listed.agg(typed_sum_expr(listed, "added_at")).scalar().alias("added_at_sum"),
    )


# ---------------------------------------------------------------------------
# The same results stated as SQL, for DuckDB over the same tables.

_T = "regexp_replace({c}, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g')"
_CLEAN = (
    "SELECT " + _T.format(c="visitor_id") + " AS visitor_id, " + _T.format(c="user_name")
    + " AS user_name, metric, " + _T.format(c="url") + " AS url FROM page_visits"
)

VISIT_STATS_SQL = f"""SELECT visitor_id, user_name, CAST(count(*) AS BIGINT) AS views,
       CAST(count(DISTINCT url) AS BIGINT) AS pages
FROM ({_CLEAN}) WHERE user_name IS NOT NULL AND url IS NOT NULL GROUP BY ALL"""

VISIT_BREAKDOWN_SQL = f"""WITH v AS (SELECT * FROM ({_CLEAN}) WHERE user_name IS NOT NULL AND url IS NOT NULL)
SELECT visitor_id, user_name, url,
       CAST(sum(count(*)) OVER (PARTITION BY visitor_id, user_name) AS BIGINT) AS total,
       CAST(count(*) AS BIGINT) AS url_views
FROM v GROUP BY visitor_id, user_name, url"""

CONCAT_BY_KEY_SQL = f"""SELECT visitor_id, string_agg(url, ' ' ORDER BY url COLLATE "C") AS urls
FROM ({_CLEAN}) WHERE url IS NOT NULL GROUP BY visitor_id"""

SUM_COUNT_BY_KEY_SQL = f"""SELECT url, CAST(sum(metric) AS BIGINT) AS total, CAST(count(metric) AS BIGINT) AS n
FROM ({_CLEAN}) WHERE url IS NOT NULL GROUP BY url"""

ROW_AS_MAP_SQL = """SELECT MAP {'visitor_id': visitor_id, 'user_name': user_name,
  'metric': CAST(metric AS VARCHAR), 'url': url} AS fields FROM page_visits"""

ADD_INTS_SQL = """SELECT i, j, i + j AS sum FROM grid_cells"""

SESSION_FUNCTION_SQL = ADD_INTS_SQL

TYPED_SUM_SQL = """SELECT
  (SELECT CAST(sum(metric) AS BIGINT) FROM page_visits) AS metric_sum,
  (SELECT sum(value) FROM grid_cells) AS value_sum,
  (SELECT CAST(sum(floor(epoch_us(added_at) / 1000000)) AS BIGINT) FROM ad_blocklist) AS added_at_sum"""
