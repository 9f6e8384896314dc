"""Structured Streaming jobs over landed feeds.

Logical batches are 10-second arrival intervals.  Per-batch results group by
an event-time window on the arrival time, so they are correct however Spark
cuts micro-batches, and the watermark on arrival time lets Spark drop the
state of closed batches.  Every job runs with a checkpoint, so a restarted
query resumes where it stopped.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.functions.scalar import split_fields
from adpulse.operators import adclicks as ads
from adpulse.operators import relational as rel
from adpulse.operators.click_forecast import daily_activity, score_mornings
from adpulse.operators.click_limit import LIMIT, PERIOD_SECONDS, live_bans
from adpulse.plans.log_reports import DENIED_NAMES, VIEW_QUERY
from adpulse.sources.feeds import BATCH_DEDUPE_DELAY, TOTALS_KEY, click_events, distinct_log_lines, drop_copies, parse_user_log
from adpulse.sinks.writers import preview

BATCH = "10 seconds"
# How long a logical batch stays open for stragglers before its counts are
# final when nothing else set a watermark; landed feeds arrive in arrival
# order.
BATCH_GRACE = "10 seconds"


def start_stream(df: DataFrame, checkpoint: str, sink: str = "parquet", path: str | None = None,
                 output_mode: str = "append", every: str | None = "10 seconds",
                 available_now: bool = False, query_name: str | None = None, **options: str):
    """Run a checkpointed streaming query on a fixed interval.

    ``available_now`` processes everything that has landed and stops, which
    is how a backfill or a test replays files.
    """
    writer = df.writeStream.format(sink).outputMode(output_mode).option("checkpointLocation", checkpoint)
    if path:
        writer = writer.option("path", path)
    if query_name:
        writer = writer.queryName(query_name)
    for key, value in options.items():
        writer = writer.option(key, value)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif every:
        writer = writer.trigger(processingTime=every)
    return writer.start()


def per_batch(stream: DataFrame, transform: Callable[[DataFrame], DataFrame],
              sink: Callable[[DataFrame, int], None], checkpoint: str, available_now: bool = False,
              every: str = "10 seconds"):
    """Apply any table operator to each micro-batch alone and hand the result
    to ``sink(result, batch_id)``."""
    def on_batch(batch: DataFrame, batch_id: int) -> None:
        sink(transform(batch), batch_id)

    writer = stream.writeStream.foreachBatch(on_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=every)
    return writer.start()


def batch_window(ts: str = "arrival_ts") -> F.Column:
    return F.window(ts, BATCH)


def batch_token_counts(log_stream: DataFrame, keep_late: bool = False) -> DataFrame:
    """Tab-separated tokens per logical batch; append mode emits each batch
    once it is closed, and lines that land later are dropped.

    With ``keep_late`` every line counts, however late it lands: batches stay
    open, and output mode ``update`` emits each changed count again.
    """
    lines = distinct_log_lines(log_stream.select("log_offset", "arrival_ts", "value"), None if keep_late else BATCH_DEDUPE_DELAY)
    tokens = lines.where(F.col("value").isNotNull()).select(
        "arrival_ts", F.explode(split_fields("value", "\t")).alias("token")
    )
    # The de-duplication above already put a watermark on arrival_ts; the
    # batch windows close on that same watermark.
    return (
        tokens.groupBy(batch_window().alias("b"), "token")
        .agg(F.count(F.lit(1)).alias("count"))
        .select(F.col("b.start").alias("batch_start"), "token", "count")
    )


def batch_line_counts(name_stream: DataFrame, keep_late: bool = False) -> DataFrame:
    """Identical whole lines per logical batch; ``keep_late`` as in :func:`batch_token_counts`."""
    return (
        (name_stream if keep_late else name_stream.withWatermark("arrival_ts", BATCH_GRACE))
        .groupBy(batch_window().alias("b"), "line")
        .agg(F.count(F.lit(1)).alias("count"))
        .select(F.col("b.start").alias("batch_start"), "line", "count")
    )


def clicks_per_batch(feed_stream: DataFrame, keep_late: bool = False) -> DataFrame:
    """Distinct messages received per logical batch, valid or not; ``keep_late`` as in :func:`batch_token_counts`."""
    msgs = drop_copies(feed_stream.select("msg_id", "arrival_ts"), "msg_id", delay=None if keep_late else BATCH_DEDUPE_DELAY)
    return (
        msgs.groupBy(batch_window().alias("b"))
        .agg(F.count(F.lit(1)).alias("records"))
        .select(F.col("b.start").alias("batch_start"), "records")
    )


def running_click_totals(feed_stream: DataFrame) -> DataFrame:
    """Cumulative clicks per (date, ad, province, city), never expiring.

    Run with output mode ``update`` (changed keys per batch) or
    ``complete`` (all keys every batch).
    """
    return ads.city_totals(click_events(feed_stream, keep=TOTALS_KEY))


def likely_heavy_clickers(feed_stream: DataFrame, model, at_least: float = 0.5) -> DataFrame:
    """Users who will probably break the daily click limit, as soon as their morning shows it.

    ``model`` comes from :func:`adpulse.operators.click_forecast.fit_forecast` or was
    loaded from where it was stored.  Run with output mode ``update``; the
    sink gets a user again when their score changes.
    """
    clicks = click_events(feed_stream, keep=["click_date", "click_ms", "user_id", "ad_id"])
    return score_mornings(daily_activity(clicks), model).where(F.col("score") >= at_least)


def temporary_bans(feed_stream: DataFrame, limit: int = LIMIT, period_seconds: int = PERIOD_SECONDS) -> DataFrame:
    """Bans of users who click too often, with the clicks refused so far.  Run with output mode ``update``."""
    return live_bans(click_events(feed_stream, keep=["user_id", "arrival_ts"], with_batch=True), limit, period_seconds)


def click_trend(feed_stream: DataFrame, length: str = "30 minutes", slide: str = "5 minutes",
                watermark: str | None = None) -> DataFrame:
    """Clicks per sliding event-time window and ad.  Without ``watermark``
    no click is ever late; with one, state of old windows is dropped."""
    clicks = click_events(feed_stream, keep=["ts", "ad_id"])
    if watermark:
        clicks = clicks.withWatermark("ts", watermark)
    return ads.sliding_trend(clicks, length, slide)


def watermarked_minute_trend(feed_stream: DataFrame, delay: str = "10 minutes") -> DataFrame:
    """Per-minute clicks per ad with Spark's native watermark on click time.

    State of closed minutes is dropped.  Spark filters late rows against the
    watermark of the batch before the previous one, so a late click can
    still be counted one batch after its minute closed; use
    :func:`start_watermarked_trend` for the exact rule.  Clicks stamped after
    their own arrival are ignored.
    """
    clicks = click_events(feed_stream, keep=["ts", "ad_id", "arrival_ts"], dedupe=False)
    # Copies share their click time, so they are dropped within the same
    # click-time watermark that closes the minutes.
    sane = clicks.where(F.col("ts") <= F.col("arrival_ts")).withWatermark("ts", delay)
    if sane.isStreaming:
        sane = sane.dropDuplicatesWithinWatermark(["msg_id"])
    else:
        sane = sane.dropDuplicates(["msg_id"])
    return (
        sane.groupBy(F.window("ts", "1 minute").alias("w"), "ad_id")
        .agg(F.count(F.lit(1)).alias("clicks"))
        .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "ad_id", "clicks")
    )


WATERMARK_SCHEMA = "max_ms long"
MINUTE_KEY = ["window_start", "window_end", "ad_id"]


def _minutes(feed: DataFrame, delay_ms: int, prior_max_ms: int | None) -> DataFrame:
    from adpulse.plans.click_streams import watermarked_minutes

    clicks = click_events(feed, keep=["click_ms", "ts", "ad_id", "batch_start", "arrival_ts"],
                          with_batch=True, micro_batch=True)
    return watermarked_minutes(clicks, delay_ms, prior_max_ms)


def _minute_sums(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*MINUTE_KEY).agg(F.sum("clicks").alias("clicks"))


def apply_watermarked_batch(feed_batch: DataFrame, batch_id: int, store, delay_ms: int = 10 * 60_000) -> bool:
    """Add one micro-batch to the stored per-minute trend under the exact
    watermark rule, exactly once.

    The largest sane click time seen so far is stored with the counts, so
    the watermark survives restarts and advances per logical batch inside
    the micro-batch.  The newest logical batch waits until a later one begins.
    """
    from adpulse.plans.click_streams import sane_clicks
    from adpulse.streaming.ad_pipeline import FEED_COLUMNS, finished_batches

    if store.is_committed(batch_id):
        return False
    held: list[DataFrame] = []

    def persist(df: DataFrame) -> DataFrame:
        held.append(df.persist())
        return held[-1]

    try:
        finished, waiting = finished_batches(feed_batch, store.read("waiting"), persist)
        prior = _stored_mark(store)
        fresh = _minutes(finished.select(*FEED_COLUMNS), delay_ms, prior)
        seen = sane_clicks(finished).agg(F.max("click_ms")).first()[0]
        marks = [m for m in (prior, seen) if m is not None]
        mark = feed_batch.sparkSession.createDataFrame([(max(marks, default=None),)], WATERMARK_SCHEMA)
        done = store.commit(batch_id, {"trend": fresh, "watermark": mark, "waiting": waiting}, add=["trend"])
        store.merge_runs("trend", _minute_sums)
        return done
    finally:
        for df in held:
            df.unpersist()


def _stored_mark(store) -> int | None:
    mark = store.read("watermark")
    return None if mark is None else mark.first()["max_ms"]


def watermarked_trend(store, delay_ms: int = 10 * 60_000) -> DataFrame:
    """The stored per-minute trend, clicks of the unfinished batch included."""
    latest = _minutes(store.read("waiting"), delay_ms, _stored_mark(store))
    return _minute_sums(store.read("trend").unionByName(latest))


def start_watermarked_trend(feed_stream: DataFrame, store, checkpoint: str, delay_ms: int = 10 * 60_000,
                            available_now: bool = False):
    """Checkpointed per-minute trend with the exact watermark rule: a click of
    logical batch ``b`` counts unless its minute ended at or before the
    largest click time of the earlier batches minus ``delay_ms``.  Read it with
    :func:`watermarked_trend`."""
    def on_batch(batch: DataFrame, batch_id: int) -> None:
        apply_watermarked_batch(batch, batch_id, store, delay_ms)

    writer = drop_copies(feed_stream, "msg_id").writeStream.foreachBatch(on_batch)
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=BATCH)
    return writer.start()


def denylist_filter(name_stream: DataFrame, denied: list[str] | None = None) -> DataFrame:
    """Trimmed names without the denied ones.  The number of rejected lines
    of each batch is reported as the observed metric ``denied``."""
    denied = denied or DENIED_NAMES
    observed = name_stream.observe("denied", F.count_if(rel.is_denied("line", denied)).alias("denied"))
    return rel.drop_denied(observed.select("line_no", "line"), "line", denied, out="name").select("line_no", "name")


def user_log_views(spark: SparkSession, log_stream: DataFrame, out_path: str, checkpoint: str,
                   view_name: str = "user_log", show_rows: int = 10, available_now: bool = False):
    """Parse each micro-batch, register it as a table, keep 'view' actions
    with SQL, print up to ``show_rows`` rows and append them to ``out_path``.

    Each batch is written to its own folder, overwritten on a retry, so a
    replayed batch id leaves one copy.  The stream remembers every offset, so
    each line counts once.
    """
    def on_batch(batch: DataFrame, batch_id: int) -> None:
        rows, _ = parse_user_log(batch, "value", carry=["log_offset"])
        rows.createOrReplaceTempView(view_name)
        views = batch.sparkSession.sql(VIEW_QUERY.replace("user_log", view_name))
        if show_rows:
            preview(views, show_rows)
        views.write.mode("overwrite").parquet(f"{out_path}/batch_id={batch_id}")

    writer = distinct_log_lines(log_stream).writeStream.foreachBatch(on_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=BATCH)
    return writer.start()
