"""Reports on small tables whose results are written out by hand."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from adpulse.operators import click_forecast
from adpulse.plans import ad_stream, audience_reports, site_reports
from adpulse.sinks.store import TableStore
from adpulse.streaming import ad_pipeline as pipe
from adpulse.streaming import jobs

FEED = "msg_id long, arrival_ts timestamp, click_ms long, ip string, user_id long, ad_id int, province string, city string"
DAY_MS = 86_400_000
FIRST_DAY = 1_772_409_600_000  # 2026-03-02 UTC


def _log(spark, folder, rows):
    """A made-up user log of (user, minute, page, action)."""
    lines = []
    for offset, (user, minute, page, action) in enumerate(rows):
        ms = FIRST_DAY + int(minute * 60_000)
        day = dt.date(2026, 3, 2) + dt.timedelta(days=int(minute // 1440))
        lines.append((offset, dt.datetime(2026, 3, 2), f"{day}\t{ms}\t{user}\t{page}\tads\t{action}\t"))
    spark.createDataFrame(lines, "log_offset long, arrival_ts timestamp, value string").write.parquet(f"{folder}/user_log_lines.parquet")


def _click(msg, ms, user, ad):
    return (msg, dt.datetime(2026, 3, 2, 12), ms, "10.0.0.1", user, ad, "P", "C")


def test_page_flow_ends_visits_after_thirty_minutes(spark, workdir):
    _log(spark, workdir, [
        (1, 0, 5, "view"), (1, 30, 6, "view"),         # exactly 30 minutes: the same visit
        (1, 60.01, 5, "view"), (1, 60.01, 5, "view"),  # too late for page 6; equal times go by offset
        (2, 29, 5, "view"), (2, 29.5, 1, "register"), (2, 31, 6, "view"), (2, 200, 5, "view")])
    rows = {(r.page_id, r.next_page): (r.moves, r.share) for r in site_reports.page_flow(spark, workdir).collect()}
    assert rows == {(5, 6): (2, 2 / 5), (5, 5): (1, 1 / 5)}


def test_user_retention_counts_each_user_once_a_day(spark, workdir):
    _log(spark, workdir, [(1, 0, 1, "view"), (1, 1, 1, "view"), (2, 5, 1, "register"), (1, 2881, 1, "view"), (1, 2882, 1, "view"),
                          (3, 2880, 1, "view")])
    rows = {(str(r.first_day), r.days_later): tuple(r)[2:] for r in site_reports.user_retention(spark, workdir).collect()}
    assert rows == {("2026-03-02", 0): (2, 2, 1.0), ("2026-03-02", 2): (2, 1, 0.5), ("2026-03-04", 0): (1, 1, 1.0)}


def test_registrations_go_to_the_last_click_before(spark, workdir):
    _log(spark, workdir, [
        (1, 10, 1, "register"), (1, 10, 1, "register"),  # at the instant of two clicks: the larger message id
        (1, 2890, 1, "register"),                        # two days later, before that day's first click
        (1, 2900, 1, "register"), (1, 5800, 1, "register"),
        (2, 5, 1, "register"),                           # before the user's only click
        (2, 1500, 1, "register"), (3, 5, 1, "register"), (2, 1501, 1, "Register")])
    minutes = [(1, 10, 1, 7), (2, 10, 1, 8), (2, 10, 1, 8), (3, 9, 1, 9), (4, 11, 1, 9), (5, 2895, 1, 7), (6, 6, 2, 7)]
    rows = [_click(msg, FIRST_DAY + minute * 60_000, user, ad) for msg, minute, user, ad in minutes]
    rows.append(_click(9, FIRST_DAY + 2889 * 60_000, 1, None))
    spark.createDataFrame(rows, FEED).write.parquet(f"{workdir}/ad_click_feed.parquet")
    found = {r.ad_id: tuple(r)[1:] for r in audience_reports.ad_registrations(spark, workdir).collect()}
    assert found == {7: (3, 3, 2), 8: (1, 2, 1), 9: (2, 1, 1)}


def test_forecast_uses_mornings_only_and_scores_streams_alike(spark, workdir):
    hour = DAY_MS // 24
    rows = []
    for day in (0, 1, 5):
        start = FIRST_DAY + day * DAY_MS
        rows += [(start + k * hour // 4, 1, 7) for k in range(80)]                     # heavy from the morning on
        rows += [(start + k * hour, user, 7) for user in (2, 3, 4) for k in range(3)]  # a few clicks
    evening = [(FIRST_DAY + 5 * DAY_MS + 13 * hour + k, 2, 7) for k in range(90)]
    scores = []
    for name, clicks in (("calm", rows), ("busy", rows + evening)):
        feed = spark.createDataFrame([_click(k, *c) for k, c in enumerate(clicks)], FEED)
        feed.write.parquet(f"{workdir}/{name}/ad_click_feed.parquet")
        found = ad_stream.predict_heavy_clickers(spark, f"{workdir}/{name}", model_path=f"{workdir}/{name}/model")
        scores.append({(r.user_id, str(r.click_date)): r.score for r in found.collect()})
    assert scores[0] == scores[1]
    assert set(scores[0]) == {(user, "2026-03-07") for user in (1, 2, 3, 4)}
    assert scores[0][1, "2026-03-07"] > 0.5 > scores[0][2, "2026-03-07"]

    model = ad_stream.PipelineModel.load(f"{workdir}/calm/model")
    stream = spark.readStream.schema(FEED).parquet(f"{workdir}/calm/ad_click_feed.parquet")
    warned = []
    query = jobs.likely_heavy_clickers(stream, model).writeStream.outputMode("update").option(
        "checkpointLocation", f"{workdir}/checkpoint").foreachBatch(
        lambda batch, _: warned.extend(r.user_id for r in batch.collect())).trigger(availableNow=True).start()
    query.awaitTermination()
    assert set(warned) == {1}


def test_forecast_without_any_clicks(spark):
    nothing = click_forecast.daily_activity(spark.createDataFrame([], "user_id long, click_date date, click_ms long, ad_id int"))
    assert click_forecast.score_mornings(nothing, click_forecast.fit_forecast(nothing)).count() == 0


def test_live_stream_logs_commits_even_after_a_stop(spark, workdir, monkeypatch):
    start = pipe.initial_state(spark, spark.createDataFrame([], "user_id long"), spark.createDataFrame([], pipe.LEDGER_SCHEMA))
    store = TableStore(spark, f"{workdir}/store", "log")
    # The second message is no valid click, but its batch was received all the same.
    feed = spark.createDataFrame([_click(1, FIRST_DAY, 1, 7), (2, dt.datetime(2026, 3, 2, 13), *[None] * 6)], FEED)

    def stopped(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(pipe, "log_commit", stopped)
        with pytest.raises(RuntimeError):
            pipe.process_micro_batch(feed, 0, store, start)
    assert not pipe.process_micro_batch(feed, 0, store, start)
    log = store.read("commits")
    assert log.count() == 2 * len(pipe.LOGGED_TABLES)
    late = pipe.batch_latency(feed, log).collect()
    assert [r.clicks for r in late] == [1, 1] and all(r.delay_ms is not None for r in late)

    some = log.where("table_name != 'ledger'")
    assert {(r.delay_ms, r.on_time) for r in pipe.batch_latency(feed, some).collect()} == {(None, False)}
    early = log.withColumn("committed_at", F.col("batch_start") + F.expr("INTERVAL 9.9995 SECONDS"))
    assert {(r.delay_ms, r.on_time) for r in pipe.batch_latency(feed, early).collect()} == {(-1, True)}
