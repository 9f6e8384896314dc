"""Plan shapes that keep the jobs scalable, read from ``explain`` output."""

import importlib
import re

import pytest

from adpulse.plans import ad_reports, ad_stream, audience_reports, click_streams, graph_grid_clusters, log_reports, visit_reports
from adpulse.sources.feeds import click_events, distinct_log_lines

JOBS = [
    (ad_reports, ["click_counts", "drop_bursts", "heavy_clickers", "exclude_listed_clicks", "flag_listed_clicks",
                  "shared_ips", "shared_ips_hourly", "top_ads_by_province", "top_ads_excluding_heavy",
                  "minute_ad_trend", "blacklist_province_pairs", "two_level_aggregate"]),
    (click_streams, ["running_click_totals", "click_trend_windows", "click_trend_watermarked", "ad_clicks_per_batch"]),
    (log_reports, ["parse_user_log", "batch_token_counts", "denylist_filter", "count_denied", "batch_line_counts"]),
    (visit_reports, ["visit_stats", "visit_breakdown", "concat_by_key", "sum_count_by_key", "typed_sum", "add_ints"]),
    (graph_grid_clusters, ["friend_pairs", "common_friends", "interior_cells", "spread_to_neighbours"]),
    (ad_stream, ["stream_ledger", "stream_top_ads"]),
]


def _plan(df, capsys) -> str:
    capsys.readouterr()
    df.explain(mode="formatted")
    return capsys.readouterr().out


@pytest.mark.parametrize("mod,name", [(m, n) for m, names in JOBS for n in names])
def test_no_nested_loop_or_cartesian_joins(spark, sf0001, capsys, mod, name):
    if name == "blacklist_province_pairs":
        pytest.skip("its result is a cross product")
    plan = _plan(getattr(mod, name)(spark, sf0001), capsys)
    assert "BroadcastNestedLoopJoin" not in plan
    assert "CartesianProduct" not in plan


def test_flagship_scans_the_feed_once_with_pruned_columns(spark, sf0001, capsys):
    df = ad_reports.top_ads_excluding_heavy(spark, sf0001)
    df.collect()
    plan = _plan(df, capsys)
    scans = [line for line in plan.splitlines() if line.strip().startswith("Location:") and "ad_click_feed" in line]
    assert len(scans) == 1
    schema = [line for line in plan.splitlines() if "ReadSchema:" in line][0]
    assert "arrival_ts" not in schema
    assert "WindowGroupLimit" in plan


def test_registrations_shuffle_each_click_once_to_drop_copies_and_once_by_user_and_day(spark, sf0001, capsys):
    df = audience_reports.ad_registrations(spark, sf0001)
    df.collect()
    capsys.readouterr()
    df.explain()
    final = capsys.readouterr().out.partition("Initial Plan")[0]
    shuffles = [line for line in final.splitlines() if "Exchange hashpartitioning" in line and "Reused" not in line]
    assert sum("(msg_id" in line for line in shuffles) == 1
    assert sum("(user_id" in line and "day" in line for line in shuffles) == 1


def test_ranking_is_a_partial_group_limit(spark, sf0001, capsys):
    plan = _plan(importlib.import_module("adpulse.plans.ad_reports").top_ads_by_province(spark, sf0001), capsys)
    assert "WindowGroupLimit" in plan and "Partial" in plan


@pytest.mark.parametrize("name", ["top_ads_excluding_heavy", "shared_ips"])
def test_copies_are_compared_after_the_shuffle(spark, sf0001, capsys, name):
    capsys.readouterr()
    getattr(ad_reports, name)(spark, sf0001).explain()
    before_shuffle = capsys.readouterr().out.rpartition("Exchange")[2]
    assert "FileScan" in before_shuffle and "Aggregate" not in before_shuffle


def test_large_feeds_are_compared_in_more_tasks(spark, capsys):
    rows = 5_000_000
    feed = spark.range(rows).selectExpr("id AS msg_id", "id AS click_ms", "'ip' AS ip", "id AS user_id", "1 AS ad_id",
                                        "'p' AS province", "'c' AS city")
    log = spark.range(rows).selectExpr("id AS log_offset", "'' AS value")
    for df in (click_events(feed, keep=["click_date", "ip", "user_id"]), distinct_log_lines(log)):
        capsys.readouterr()
        df.explain()
        tasks = int(re.search(r"hashpartitioning\(\w+#\d+L, (\d+)\), REPARTITION_BY_NUM", capsys.readouterr().out)[1])
        assert rows / tasks <= 500_000


@pytest.mark.parametrize("name, shuffles", [("stream_rejected_clicks", 0), ("stream_ledger", 1), ("ad_billing", 1)])
def test_replays_shuffle_whole_click_keys_once_after_storing_them(spark, sf0001, capsys, name, shuffles):
    df = getattr(ad_stream, name)(spark, sf0001)
    capsys.readouterr()
    df.explain()
    lines = [line for line in capsys.readouterr().out.splitlines() if "Exchange hashpartitioning" in line]
    assert sum("province" in line for line in lines) == shuffles
