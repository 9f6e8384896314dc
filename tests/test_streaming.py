"""Streaming jobs replayed from landed files, compared with the same
operators on the whole table."""

import datetime as dt
import os

from pyspark.sql import functions as F

from adpulse.plans import click_streams, log_reports
from adpulse.sources.tables import load_table
from adpulse.streaming import jobs
from tests.oracle import rows_of_spark
from tests.streams import land_in_slices

CUTS = [dt.datetime(2026, 3, 4, 12, tzinfo=dt.timezone.utc), dt.datetime(2026, 3, 6, 12, tzinfo=dt.timezone.utc)]


def _stream(spark, base, table, landing, only=None):
    land_in_slices(f"{base}/{table}.parquet", landing, CUTS, only=only)
    schema = load_table(spark, base, table).schema
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(landing)


def _run_to_parquet(df, workdir, name, mode="append"):
    out, ckpt = f"{workdir}/{name}-out", f"{workdir}/{name}-ckpt"
    if mode == "append":
        q = jobs.start_stream(df, ckpt, "parquet", out, "append", available_now=True)
        q.awaitTermination()
        return out
    raise ValueError(mode)


def _run_complete(spark, df, workdir, name):
    """Run an aggregate in complete mode and keep the last batch's table."""
    out = f"{workdir}/{name}-out"

    def sink(batch, batch_id):
        batch.write.mode("overwrite").parquet(out)

    q = (df.writeStream.outputMode("complete").foreachBatch(sink)
         .option("checkpointLocation", f"{workdir}/{name}-ckpt").trigger(availableNow=True).start())
    q.awaitTermination()
    return spark.read.parquet(out)


def test_running_totals_stream_equals_table(spark, sf0001, workdir):
    stream = _stream(spark, sf0001, "ad_click_feed", f"{workdir}/in")
    got = _run_complete(spark, jobs.running_click_totals(stream), workdir, "totals")
    assert rows_of_spark(got) == rows_of_spark(click_streams.running_click_totals(spark, sf0001))


def test_streams_count_clicks_that_land_out_of_order(spark, sf0001, workdir):
    stream = _stream(spark, sf0001, "ad_click_feed", f"{workdir}/in")
    names = sorted(os.listdir(f"{workdir}/in"))
    for age, name in enumerate(names):  # the latest slice is now the oldest file
        os.utime(f"{workdir}/in/{name}", (1_700_000_000 - age, 1_700_000_000 - age))
    totals = _run_complete(spark, jobs.running_click_totals(stream), workdir, "totals")
    assert rows_of_spark(totals) == rows_of_spark(click_streams.running_click_totals(spark, sf0001))
    trend = _run_complete(spark, jobs.click_trend(stream), workdir, "trend")
    assert rows_of_spark(trend) == rows_of_spark(click_streams.click_trend_windows(spark, sf0001))


def test_running_totals_continue_after_restart(spark, sf0001, workdir):
    landing = f"{workdir}/in"
    stream = _stream(spark, sf0001, "ad_click_feed", landing, only=[0])
    first = _run_complete(spark, jobs.running_click_totals(stream), workdir, "totals")
    first_sum = first.agg(F.sum("clicks")).first()[0]
    land_in_slices(f"{sf0001}/ad_click_feed.parquet", landing, CUTS, only=[1, 2])
    stream = spark.readStream.schema(load_table(spark, sf0001, "ad_click_feed").schema).parquet(landing)
    final = _run_complete(spark, jobs.running_click_totals(stream), workdir, "totals")
    assert first_sum < final.agg(F.sum("clicks")).first()[0]
    assert rows_of_spark(final) == rows_of_spark(click_streams.running_click_totals(spark, sf0001))


def test_sliding_trend_stream_drops_nothing(spark, sf0001, workdir):
    stream = _stream(spark, sf0001, "ad_click_feed", f"{workdir}/in")
    got = _run_complete(spark, jobs.click_trend(stream), workdir, "trend")
    assert rows_of_spark(got) == rows_of_spark(click_streams.click_trend_windows(spark, sf0001))


def _closed(df, spark, base, table):
    """Rows of batches closed by the final watermark: append mode holds back
    the batches still open when the replay ends."""
    last = load_table(spark, base, table).agg(F.max("arrival_ts")).first()[0]
    horizon = last - dt.timedelta(minutes=1, seconds=10)
    return df.where(F.col("batch_start") < F.lit(horizon))


def test_per_batch_counts_stream(spark, sf0001, workdir):
    cases = [
        ("user_log_lines", jobs.batch_token_counts, log_reports.batch_token_counts),
        ("name_feed", jobs.batch_line_counts, log_reports.batch_line_counts),
        ("ad_click_feed", jobs.clicks_per_batch, click_streams.ad_clicks_per_batch),
    ]
    for table, streaming_job, table_job in cases:
        stream = _stream(spark, sf0001, table, f"{workdir}/{table}")
        out = _run_to_parquet(streaming_job(stream), workdir, table)
        got = _closed(spark.read.parquet(out), spark, sf0001, table)
        want = _closed(table_job(spark, sf0001), spark, sf0001, table)
        assert rows_of_spark(got) == rows_of_spark(want), table
        assert got.count() > 0


def test_per_batch_counts_keep_late_lines(spark, sf0001, workdir):
    cases = [("user_log_lines", jobs.batch_token_counts, log_reports.batch_token_counts),
             ("name_feed", jobs.batch_line_counts, log_reports.batch_line_counts)]
    for table, streaming_job, table_job in cases:
        stream = _stream(spark, sf0001, table, f"{workdir}/{table}")
        for age, name in enumerate(sorted(os.listdir(f"{workdir}/{table}"))):  # the latest slice is read first
            os.utime(f"{workdir}/{table}/{name}", (1_700_000_000 - age, 1_700_000_000 - age))
        got = _run_complete(spark, streaming_job(stream, keep_late=True), workdir, table)
        assert rows_of_spark(got) == rows_of_spark(table_job(spark, sf0001)), table


def test_stream_state_is_kept_on_disk(spark):
    assert "RocksDB" in spark.conf.get("spark.sql.streaming.stateStore.providerClass")


def test_denylist_stream_appends_and_counts(spark, sf0001, workdir):
    names = _stream(spark, sf0001, "name_feed", f"{workdir}/names")
    q = jobs.start_stream(jobs.denylist_filter(names), f"{workdir}/ckpt", "parquet", f"{workdir}/kept",
                          available_now=True)
    q.awaitTermination()
    denied = sum(p.observedMetrics["denied"]["denied"] for p in q.recentProgress
                 if "denied" in p.observedMetrics)
    assert rows_of_spark(spark.read.parquet(f"{workdir}/kept")) == rows_of_spark(log_reports.denylist_filter(spark, sf0001))
    assert denied == log_reports.count_denied(spark, sf0001).first()[0]


def test_view_stream_sql_per_batch(spark, sf0001, workdir):
    logs = _stream(spark, sf0001, "user_log_lines", f"{workdir}/logs")
    q = jobs.user_log_views(spark, logs, f"{workdir}/views", f"{workdir}/ckpt", show_rows=0, available_now=True)
    q.awaitTermination()
    got = spark.read.parquet(f"{workdir}/views").drop("batch_id")
    assert rows_of_spark(got) == rows_of_spark(log_reports.user_log_views(spark, sf0001))


def test_watermarked_trend_stream_drops_late_minutes(spark, workdir):
    """Five logical batches, one file each: late clicks for closed minutes
    are dropped exactly as the landed-table replay states."""
    import os

    import pyarrow as pa
    import pyarrow.parquet as pq

    t0 = dt.datetime(2026, 3, 2, 12, 0, 0, tzinfo=dt.timezone.utc)
    def ms(d):
        return int(d.timestamp() * 1000)

    # Made-up clicks: (batch, click time); arrival is the batch start.
    plan = [
        (0, t0 + dt.timedelta(minutes=0, seconds=5)),
        (0, t0 + dt.timedelta(minutes=30)),          # moves the watermark to 12:20
        (1, t0 + dt.timedelta(minutes=5)),           # minute 12:05 closed: late
        (1, t0 + dt.timedelta(minutes=25)),          # still open
        (2, t0 + dt.timedelta(minutes=19, seconds=59)),  # window ends 12:20: late
        (2, t0 + dt.timedelta(minutes=20)),          # kept
        (3, t0 + dt.timedelta(hours=2)),             # clock ahead of arrival: ignored
        (4, t0 + dt.timedelta(minutes=21)),          # kept (watermark still 12:20)
    ]
    landing = f"{workdir}/landing"
    os.makedirs(landing)
    for b in range(5):
        rows = [r for r in enumerate(plan) if r[1][0] == b]
        arrival = t0 + dt.timedelta(minutes=40, seconds=10 * b)
        table = pa.table({
            "msg_id": pa.array([k for k, _ in rows], pa.int64()),
            "arrival_ts": pa.array([arrival] * len(rows), pa.timestamp("us", tz="UTC")),
            "click_ms": pa.array([ms(t) for _, (_, t) in rows], pa.int64()),
            "ip": pa.array(["10.0.0.1"] * len(rows)),
            "user_id": pa.array([1] * len(rows), pa.int64()),
            "ad_id": pa.array([7] * len(rows), pa.int32()),
            "province": pa.array(["P"] * len(rows)),
            "city": pa.array(["C"] * len(rows)),
        })
        path = f"{landing}/part-{b}.parquet"
        pq.write_table(table, path)
        os.utime(path, (1_000_000 + b, 1_000_000 + b))
    feed = spark.read.parquet(landing)
    from adpulse.sources.feeds import click_events

    expected = rows_of_spark(click_streams.watermarked_minutes(
        click_events(feed, keep=["click_ms", "ts", "ad_id", "batch_start", "arrival_ts"], with_batch=True)))
    minutes = sorted(r[0][11:16] for r in expected)
    assert minutes == ["12:00", "12:20", "12:21", "12:25", "12:30"]

    from adpulse.sinks.store import TableStore

    store = TableStore(spark, f"{workdir}/store", "trend")

    def run(max_files):
        stream = spark.readStream.schema(feed.schema).option("maxFilesPerTrigger", max_files).parquet(landing)
        jobs.start_watermarked_trend(stream, store, f"{workdir}/ckpt", available_now=True).awaitTermination()

    run(1)
    assert rows_of_spark(jobs.watermarked_trend(store)) == expected
    # The same files in two micro-batches give the same minutes.
    store2 = TableStore(spark, f"{workdir}/store2", "trend")
    stream = spark.readStream.schema(feed.schema).option("maxFilesPerTrigger", 3).parquet(landing)
    jobs.start_watermarked_trend(stream, store2, f"{workdir}/ckpt2", available_now=True).awaitTermination()
    assert rows_of_spark(jobs.watermarked_trend(store2)) == expected


def test_view_and_denylist_streams_resume_after_a_stop(spark, sf0001, workdir):
    logs_in, names_in = f"{workdir}/logs", f"{workdir}/names"
    logs = _stream(spark, sf0001, "user_log_lines", logs_in, only=[0])
    names = _stream(spark, sf0001, "name_feed", names_in, only=[0])

    def run(logs, names):
        jobs.user_log_views(spark, logs, f"{workdir}/views", f"{workdir}/v-ckpt", show_rows=0,
                            available_now=True).awaitTermination()
        jobs.start_stream(jobs.denylist_filter(names), f"{workdir}/n-ckpt", "parquet", f"{workdir}/kept",
                          available_now=True).awaitTermination()

    run(logs, names)
    first_views = spark.read.parquet(f"{workdir}/views").count()
    for table, landing in [("user_log_lines", logs_in), ("name_feed", names_in)]:
        land_in_slices(f"{sf0001}/{table}.parquet", landing, CUTS, only=[1, 2])
    logs = spark.readStream.schema(load_table(spark, sf0001, "user_log_lines").schema).parquet(logs_in)
    names = spark.readStream.schema(load_table(spark, sf0001, "name_feed").schema).parquet(names_in)
    run(logs, names)
    views = spark.read.parquet(f"{workdir}/views").drop("batch_id")
    assert 0 < first_views < views.count()
    assert rows_of_spark(views) == rows_of_spark(log_reports.user_log_views(spark, sf0001))
    kept = spark.read.parquet(f"{workdir}/kept")
    assert rows_of_spark(kept) == rows_of_spark(log_reports.denylist_filter(spark, sf0001))


def test_per_batch_hands_each_file_to_the_sink(spark, workdir):
    from adpulse.sources.connectors import from_rows

    # Made-up lines, one file each.
    for n, words in enumerate([["a", "b", "a"], ["b"]]):
        from_rows(spark, [(w,) for w in words], "word string", partitions=1).write.mode("append").parquet(f"{workdir}/in/{n}")
    stream = spark.readStream.schema("word string").option("maxFilesPerTrigger", 1).parquet(f"{workdir}/in/*")
    seen = {}
    jobs.per_batch(stream, lambda rows: rows.groupBy("word").count(),
                   lambda result, batch: seen.update({batch: {r["word"]: r["count"] for r in result.collect()}}),
                   f"{workdir}/ckpt", available_now=True).awaitTermination()
    assert sorted(seen.values(), key=len) == [{"b": 1}, {"a": 2, "b": 1}]


def test_view_stream_counts_a_line_once_and_shows_ten_rows(spark, workdir, capsys):
    # Made-up log lines; the second file repeats the first.
    arrival = dt.datetime(2026, 3, 2, 12)
    lines = [(n, arrival, None, f"2026-03-02\t1772452800000\t{n}\t1\tnews\tview\t") for n in range(15)]
    schema = "log_offset long, arrival_ts timestamp, msg_key string, value string"
    for n in range(2):
        spark.createDataFrame(lines, schema).coalesce(1).write.parquet(f"{workdir}/in/{n}")
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(f"{workdir}/in/*")
    jobs.user_log_views(spark, stream, f"{workdir}/views", f"{workdir}/ckpt", available_now=True).awaitTermination()
    assert sorted(r.user_id for r in spark.read.parquet(f"{workdir}/views").collect()) == list(range(15))
    assert capsys.readouterr().out.count("|news") == 10
