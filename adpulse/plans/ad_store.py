"""Batch maintenance of the stored ad tables from the landed feed.

Each job computes the new contents of one stored table as a DataFrame.  When
a :class:`adpulse.sinks.store.TableStore` and a batch id are given, the result
is also committed to the store under that batch id; repeating the same batch
id for the same table changes nothing.  Several jobs can share a store.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adpulse.operators import adclicks as ads
from adpulse.operators import merge
from adpulse.plans.ad_reports import CLICKS_CTE as _CLICKS_CTE
from adpulse.plans.ad_reports import HEAVY_THRESHOLD
from adpulse.sinks.store import TableStore
from adpulse.sources.feeds import CLICK_KEY, TOTALS_KEY, click_events
from adpulse.sources.tables import load_table


def _required(batch_id: int | None) -> int:
    if batch_id is None:
        raise ValueError("a store needs the id of the batch, so that it is applied once")
    return batch_id


def _commit(result: DataFrame, store: TableStore | None, batch_id: int | None, name: str) -> DataFrame:
    if store is None:
        return result
    store.commit(_required(batch_id), {name: result})
    return store.read(name)


def _stored(spark: SparkSession, base_dir: str, store: TableStore | None, name: str, table: str) -> DataFrame:
    current = store.read(name) if store is not None else None
    return current if current is not None else load_table(spark, base_dir, table)


def ledger_accumulate_merge(spark: SparkSession, base_dir: str, store: TableStore | None = None,
                            batch_id: int | None = None) -> DataFrame:
    """The stored ledger with the feed's per-key click counts added."""
    clicks = click_events(load_table(spark, base_dir, "ad_click_feed"), keep=CLICK_KEY)
    increments = ads.click_counts(clicks, None)
    stored = _stored(spark, base_dir, store, "ledger", "ad_click_ledger")
    return _commit(merge.accumulate(stored, increments, CLICK_KEY), store, batch_id, "ledger")


def city_totals_upsert(spark: SparkSession, base_dir: str, store: TableStore | None = None,
                       batch_id: int | None = None) -> DataFrame:
    """The stored totals with the feed's fresh totals upserted."""
    clicks = click_events(load_table(spark, base_dir, "ad_click_feed"), keep=TOTALS_KEY)
    fresh = ads.city_totals(clicks)
    stored = _stored(spark, base_dir, store, "city_totals", "ad_city_totals")
    return _commit(merge.upsert(stored.select(*TOTALS_KEY, "clicks"), fresh, TOTALS_KEY),
                   store, batch_id, "city_totals")


def province_top_replace(spark: SparkSession, base_dir: str, store: TableStore | None = None,
                         batch_id: int | None = None) -> DataFrame:
    """A stored top-5 ranking with every (date, province) group the feed
    touches replaced by its fresh ranking.

    The stored ranking starts as the ranking of the stored city totals.
    """
    current = store.read("ranking") if store is not None else None
    if current is None:
        current = ads.top_ads_by_province(load_table(spark, base_dir, "ad_city_totals"))
    clicks = click_events(load_table(spark, base_dir, "ad_click_feed"), keep=["click_date", "ad_id", "province"])
    per_ad = ads.count_per(clicks, ["click_date", "province", "ad_id"])
    fresh = ads.top_ads_by_province(per_ad)
    return _commit(merge.replace_groups(current, fresh, ["click_date", "province"]), store, batch_id, "ranking")


def blacklist_append(spark: SparkSession, base_dir: str, store: TableStore | None = None,
                     batch_id: int | None = None) -> DataFrame:
    """Heavy clickers not yet on the stored blacklist: the rows to append.

    With a store, the appended rows are committed as part of the blacklist,
    so running it again appends nothing.
    """
    clicks = click_events(load_table(spark, base_dir, "ad_click_feed"), keep=["click_date", "user_id", "ad_id"])
    offenders = ads.heavy_clickers(ads.daily_ad_counts(clicks), HEAVY_THRESHOLD).select("user_id")
    stored = _stored(spark, base_dir, store, "blacklist", "ad_blocklist")
    new_rows = merge.append_new(stored.select("user_id"), offenders, "user_id")
    if store is None:
        return new_rows
    new_rows = new_rows.checkpoint(eager=True)
    store.commit(_required(batch_id), {"blacklist": stored.unionByName(new_rows, allowMissingColumns=True)})
    return new_rows


# ---------------------------------------------------------------------------
# The same results stated as SQL, for DuckDB over the same tables.

LEDGER_ACCUMULATE_MERGE_SQL = f"""WITH {_CLICKS_CTE}
SELECT click_date, ip, user_id, ad_id, province, city, CAST(sum(clicks) AS BIGINT) AS clicks FROM (
  SELECT click_date, ip, user_id, ad_id, province, city, clicks FROM ad_click_ledger
  UNION ALL SELECT click_date, ip, user_id, ad_id, province, city, 1 FROM clicks
) GROUP BY ALL"""

CITY_TOTALS_UPSERT_SQL = f"""WITH {_CLICKS_CTE},
fresh AS (SELECT click_date, ad_id, province, city, count(*) AS clicks FROM clicks GROUP BY ALL)
SELECT click_date, ad_id, province, city, CAST(clicks AS BIGINT) AS clicks FROM fresh
UNION ALL
SELECT t.click_date, t.ad_id, t.province, t.city, t.clicks FROM ad_city_totals t
WHERE NOT EXISTS (SELECT 1 FROM fresh f WHERE f.click_date = t.click_date AND f.ad_id = t.ad_id
                  AND f.province = t.province AND f.city = t.city)"""

_RANK = """SELECT click_date, province, ad_id, CAST(clicks AS BIGINT) AS clicks, CAST(rank AS INTEGER) AS rank FROM (
  SELECT *, row_number() OVER (PARTITION BY click_date, province ORDER BY clicks DESC, ad_id) AS rank FROM ({src})
) WHERE rank <= 5"""

PROVINCE_TOP_REPLACE_SQL = f"""WITH {_CLICKS_CTE},
fresh AS ({_RANK.format(src="SELECT click_date, province, ad_id, count(*) AS clicks FROM clicks GROUP BY ALL")}),
target AS ({_RANK.format(src="SELECT click_date, province, ad_id, sum(clicks) AS clicks FROM ad_city_totals GROUP BY ALL")})
SELECT * FROM fresh
UNION ALL
SELECT * FROM target t WHERE NOT EXISTS (
  SELECT 1 FROM fresh f WHERE f.click_date = t.click_date AND f.province = t.province)"""

BLACKLIST_APPEND_SQL = f"""WITH {_CLICKS_CTE},
daily AS (SELECT user_id, click_date, ad_id, count(*) AS n FROM clicks GROUP BY ALL)
SELECT DISTINCT user_id FROM daily WHERE n > 50
  AND user_id NOT IN (SELECT user_id FROM ad_blocklist)"""
