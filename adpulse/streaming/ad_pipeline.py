"""The ad-click pipeline: one click stream maintaining five tables.

Per logical batch (10-second arrival interval, in time order):

1. clicks of blacklisted users are dropped;
2. the rest are counted per (date, ip, user, ad, province, city); keys with
   more than ``max_clicks`` clicks in the batch are bursts and are dropped
   whole; the remaining counts are added to the **ledger**;
3. a user whose ledger total for one (date, ad) now exceeds ``threshold``
   joins the **blacklist** from the next batch on;
4. every click that passed step 1, bursts included, adds to the running
   **city totals** per (date, ad, province, city) and to the per-minute
   **trend** per ad;
5. the **top ads** per (date, province) are re-ranked from the totals for the
   groups the batch touched.

A streaming plan cannot contain the cycle of step 3, so the loop is closed in
``foreachBatch``.  It does not need recursion inside a batch either: a
user's status depends only on that user's own clicks.  Their first offending
batch is where the running sum of their valid per-batch counts, started from
the stored ledger, first exceeds the threshold; their clicks count up to and
including that batch.  :func:`apply_batches` therefore processes any run of
logical batches in one set of joins, aggregates and windows.  A Spark
micro-batch may hold a part of a logical batch, one or thousands, and replaying
a landed table gives the same tables as the live stream.

Scale notes: every window is partitioned by (user, date, ad) over per-batch
aggregates, so its size is bounded by the number of batches, never by how
many clicks a bot makes; joins are equi-joins on keys that adaptive
execution can broadcast or split when skewed.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adpulse.functions.scalar import arrival_batch, time_parts
from adpulse.operators import adclicks as ads
from adpulse.operators import merge
from adpulse.sinks.store import RUN
from adpulse.sources.feeds import BATCH_SECONDS, CLICK_KEY, TOTALS_KEY, click_events, drop_copies

MAX_CLICKS = 1
THRESHOLD = 50
TOP_N = 5

LEDGER_SCHEMA = "click_date date, ip string, user_id bigint, ad_id int, province string, city string, clicks bigint"
TOTALS_SCHEMA = "click_date date, ad_id int, province string, city string, clicks bigint"
RANKING_SCHEMA = "click_date date, province string, ad_id int, clicks bigint, rank int"
TREND_SCHEMA = "click_date date, hour int, minute int, ad_id int, clicks bigint"
BLACKLIST_SCHEMA = "user_id bigint, added_batch timestamp"
WAITING_SCHEMA = ("msg_id bigint, arrival_ts timestamp, click_ms bigint, ip string, user_id bigint, ad_id int, "
                  "province string, city string")


@dataclass
class PipelineState:
    """The five maintained tables.

    ``listed`` holds every blacklisted user id (stored list and stream
    additions); ``added`` only the users the stream added, with the batch.
    ``totals`` are the stream's own running totals, started from zero.
    """

    listed: DataFrame
    added: DataFrame
    ledger: DataFrame
    totals: DataFrame
    ranking: DataFrame
    trend: DataFrame
    # What the last applied batches added: increments per table.
    deltas: dict[str, DataFrame] | None = None

    def tables(self) -> dict[str, DataFrame]:
        return {
            "listed": self.listed, "added": self.added, "ledger": self.ledger,
            "totals": self.totals, "ranking": self.ranking, "trend": self.trend,
        }


def initial_state(spark: SparkSession, blocklist: DataFrame, ledger: DataFrame) -> PipelineState:
    """State before the first batch: the stored blacklist and ledger, empty
    totals, ranking and trend."""
    def empty(schema: str) -> DataFrame:
        return spark.createDataFrame([], schema)

    return PipelineState(
        listed=blocklist.select("user_id").distinct(),
        added=empty(BLACKLIST_SCHEMA),
        ledger=ledger.select(*CLICK_KEY, "clicks"),
        totals=empty(TOTALS_SCHEMA),
        ranking=empty(RANKING_SCHEMA),
        trend=empty(TREND_SCHEMA),
    )


def running_daily_totals(valid_counts: DataFrame, ledger: DataFrame) -> DataFrame:
    """Ledger total of each (user, date, ad) after every batch that touched it.

    ``valid_counts`` are burst-filtered per-batch key counts of users not yet
    listed.  They are summed per (user, date, ad, batch); the stored ledger
    total of the (user, date, ad) is the starting point of a running sum over
    the batches.  The window runs over per-batch aggregates of one
    (user, date, ad), so its size is bounded by the number of batches.
    """
    per_batch = valid_counts.groupBy("user_id", "click_date", "ad_id", "batch_start").agg(
        F.sum("clicks").alias("n")
    )
    base = ledger.groupBy("user_id", "click_date", "ad_id").agg(F.sum("clicks").alias("base"))
    running = F.sum("n").over(
        Window.partitionBy("user_id", "click_date", "ad_id")
        .orderBy("batch_start")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return per_batch.join(base, on=["user_id", "click_date", "ad_id"], how="left").select(
        "user_id", "click_date", "ad_id", "batch_start",
        (F.coalesce(F.col("base"), F.lit(0)) + running).alias("total"),
    )


def first_offending_batch(valid_counts: DataFrame, ledger: DataFrame,
                          threshold: int = THRESHOLD) -> DataFrame:
    """Per user, the first batch after which a (date, ad) ledger total
    exceeds ``threshold``: ``(user_id, added_batch)``."""
    totals = running_daily_totals(valid_counts, ledger)
    return (
        totals.where(F.col("total") > threshold)
        .groupBy("user_id")
        .agg(F.min("batch_start").alias("added_batch"))
    )


def exceeding(valid_counts: DataFrame, ledger: DataFrame, threshold: int, materialize) -> DataFrame:
    """The counts of each (user, date, ad) whose ledger total exceeds ``threshold`` in the end.

    Only these can do so after some batch.  They are few, so that
    :func:`first_offending_batch` needn't sort all clicks.  ``valid_counts``
    is read twice.
    """
    keys = ["user_id", "click_date", "ad_id"]
    both = merge.union_all(valid_counts.select(*keys, "clicks"), ledger.select(*keys, "clicks"))
    over = both.groupBy(*keys).agg(F.sum("clicks").alias("total")).where(F.col("total") > threshold)
    return valid_counts.join(materialize(over.select(*keys)), on=keys, how="left_semi")


def checkpointed(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the cluster's checkpoint folder (lineage cut)."""
    from adpulse.session import checkpoint_dir

    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def apply_batches(clicks: DataFrame, state: PipelineState, max_clicks: int = MAX_CLICKS,
                  threshold: int = THRESHOLD, n: int = TOP_N,
                  materialize=checkpointed, share=None) -> PipelineState:
    """Apply a run of logical batches of typed clicks to ``state``.

    ``clicks`` come from :func:`adpulse.sources.feeds.click_events` with
    ``batch_start``.  Returns the state after the last batch.

    The clicks that pass the stored blacklist are counted once per
    (batch, click key, minute), with the clicks of their batch and key beside
    them, and that table is materialized with ``materialize``; the burst rule, the offender search, the ledger, the
    totals and the trend are all derived from it, so the feed is scanned and
    de-duplicated once however many tables are built.  ``share`` (default:
    none) is applied to the small per-batch totals and ranking that several
    tables read; a live micro-batch persists them.
    """
    share = share or (lambda df: df)
    open_clicks = ads.exclude_listed(clicks, state.listed, "user_id")
    minute_ms = F.col("click_ms") - F.pmod(F.col("click_ms"), F.lit(60_000))
    grains = materialize(ads.with_key_clicks(
        open_clicks.groupBy("batch_start", *CLICK_KEY, minute_ms.alias("minute_ms"))
        .agg(F.count(F.lit(1)).alias("clicks")), F.col("clicks")))
    valid = ads.drop_bursts(grains, max_clicks, "key_clicks")
    offenders = materialize(first_offending_batch(exceeding(valid, state.ledger, threshold, materialize), state.ledger, threshold))

    # A row counts when its user was not listed at the start of its batch.
    def still_open(df: DataFrame) -> DataFrame:
        tagged = df.join(offenders, on="user_id", how="left")
        return tagged.where(
            F.col("added_batch").isNull() | (F.col("batch_start") <= F.col("added_batch"))
        ).drop("added_batch")

    counted = still_open(valid)
    passing = still_open(grains)

    ledger_increments = counted.groupBy(*CLICK_KEY).agg(F.sum("clicks").cast("long").alias("clicks"))
    ledger = merge.accumulate(state.ledger, counted, CLICK_KEY)
    # The batch's totals feed the totals, the touched groups and the ranking;
    # they are small (one row per key the batch touched) and computed once.
    fresh_totals = share(passing.groupBy(*TOTALS_KEY).agg(F.sum("clicks").alias("clicks")))
    totals = merge.accumulate(state.totals, fresh_totals, TOTALS_KEY)
    day, hour, minute = time_parts("minute_ms")
    fresh_trend = passing.groupBy(
        day.alias("click_date"), hour.alias("hour"), minute.alias("minute"), "ad_id"
    ).agg(F.sum("clicks").alias("clicks"))
    trend = merge.accumulate(state.trend, fresh_trend, TREND_KEY)

    touched = fresh_totals.select("click_date", "province").distinct()
    touched_totals = totals.join(touched, on=["click_date", "province"], how="left_semi")
    fresh_ranking = share(ads.top_ads_by_province(touched_totals, n))
    ranking = merge.replace_groups(state.ranking, fresh_ranking, ["click_date", "province"])

    added = merge.union_all(state.added, offenders.select("user_id", "added_batch"))
    listed = merge.union_all(state.listed, offenders.select("user_id"))
    deltas = {
        "ledger": ledger_increments,
        "totals": fresh_totals,
        "trend": fresh_trend,
        "ranking": fresh_ranking,
        "added": offenders.select("user_id", "added_batch"),
    }
    return PipelineState(listed, added, ledger, totals, ranking, trend, deltas)


def stored_totals_view(stored: DataFrame, stream_totals: DataFrame) -> DataFrame:
    """The stored totals table after the stream's totals are upserted into it."""
    return merge.upsert(stored.select(*TOTALS_KEY, "clicks"), stream_totals, TOTALS_KEY)


# ---------------------------------------------------------------------------
# Live stream.

# What the clicks of the newest 10-second batch are kept as: feed rows.
FEED_COLUMNS = ["msg_id", "arrival_ts", "click_ms", "ip", "user_id", "ad_id", "province", "city"]
TREND_KEY = ["click_date", "hour", "minute", "ad_id"]
DATED_TABLES = {"ledger": "click_date", "totals": "click_date", "ranking": "click_date", "trend": "click_date"}
# A micro-batch with clicks of more dates reads the stored tables whole.
LISTED_DATES = 1_000


def _sums(keys: list[str]):
    return lambda rows: rows.groupBy(*keys).agg(F.sum("clicks").cast("long").alias("clicks")).where("clicks != 0")


def _newest(keys: list[str]):
    """Of each key, the rows stored last."""
    def keep(rows: DataFrame) -> DataFrame:
        newest = F.max(RUN).over(Window.partitionBy(*keys))
        return rows.withColumn("newest", newest).where(F.col(RUN) == F.col("newest")).drop(RUN, "newest")

    return keep


# The maintained tables, as the log of commits names them.
LOGGED_TABLES = ["blacklist", "ledger", "city_totals", "top_ads", "minute_trend"]


def batch_latency(feed: DataFrame, commits: DataFrame, budget_ms: int = 10_000) -> DataFrame:
    """Per 10-second batch, its messages and the delay from its close to the last commit of its tables.

    ``commits`` has ``batch_start``, ``table_name`` and ``committed_at``, like the
    stored table ``commits`` of the live stream.  A table's first commit
    counts.  ``delay_ms`` is null while one of the tables is missing.
    """
    clicks = feed.select(arrival_batch("arrival_ts").alias("batch_start"), "msg_id").distinct().groupBy("batch_start").agg(
        F.count("*").alias("clicks"))
    first = commits.where(F.col("table_name").isin(LOGGED_TABLES) & F.col("committed_at").isNotNull()).groupBy(
        "batch_start", "table_name").agg(F.min("committed_at").alias("committed_at"))
    done = first.groupBy("batch_start").agg(F.max(F.unix_micros("committed_at")).alias("done"), F.count("*").alias("tables"))
    late = F.col("done") - F.unix_micros("batch_start") - BATCH_SECONDS * 1_000_000
    delay = F.when(F.col("tables") == len(LOGGED_TABLES), F.floor(late / 1000))
    return clicks.join(done, "batch_start", "left").select("batch_start", "clicks", delay.alias("delay_ms")).withColumn(
        "on_time", F.coalesce(F.col("delay_ms") <= budget_ms, F.lit(False)))


def log_commit(store, batch_id: int, received: DataFrame) -> None:
    """Note in the store when the tables of the 10-second batches in ``received`` were committed: now."""
    now = F.lit(datetime.now(timezone.utc))
    batches = received.select(arrival_batch("arrival_ts").alias("batch_start")).distinct()
    rows = batches.select("batch_start", F.explode(F.array(*map(F.lit, LOGGED_TABLES))).alias("table_name"), now.alias("committed_at"))
    store.commit(batch_id, {"commits": rows}, add=["commits"])


# How the increments of each table are merged.  A ranking group or a ban that a
# correction took back stays as a row with a null.
MERGES = {"ledger": _sums(CLICK_KEY), "totals": _sums(TOTALS_KEY), "trend": _sums(TREND_KEY),
          "ranking": _newest(["click_date", "province"]), "added": _newest(["user_id"]), "recent": lambda rows: rows.drop(RUN),
          "commits": lambda rows: rows.drop(RUN)}
# Micro-batches for which clicks are remembered: an hour at one every 10 seconds.
REMEMBERED = 360


def finished_batches(feed: DataFrame, waiting: DataFrame | None, persist) -> tuple[DataFrame, DataFrame]:
    """Split clicks into those of finished 10-second batches and those that wait.

    A micro-batch can end inside a 10-second batch, so the newest batch waits
    (as feed rows) until a click of a later one arrives.  ``waiting`` are the
    clicks that waited before.  A click that lands after its batch was finished
    is applied with the next micro-batch.
    """
    rows = feed.select(*FEED_COLUMNS)
    if waiting is not None:
        rows = merge.union_all(waiting.select(*FEED_COLUMNS), rows)
    clicks = persist(click_events(rows, with_batch=True, micro_batch=True))
    started = F.unix_micros("batch_start")
    newest = clicks.agg(F.max(started)).first()[0]
    return clicks.where(started < F.lit(newest)), clicks.where(started == F.lit(newest)).select(*FEED_COLUMNS)


def only_relevant(state: PipelineState, clicks: DataFrame) -> PipelineState:
    """The part of ``state`` that ``clicks`` can change: their dates, and in the ledger their users."""
    dates = [r[0] for r in clicks.select("click_date").distinct().limit(LISTED_DATES + 1).collect()]

    def on_dates(table: DataFrame) -> DataFrame:
        return table.where(F.col("click_date").isin(dates)) if len(dates) <= LISTED_DATES else table

    ledger = on_dates(state.ledger).join(clicks.select("user_id").distinct(), "user_id", "left_semi")
    return replace(state, ledger=ledger, totals=on_dates(state.totals), ranking=on_dates(state.ranking),
                   trend=on_dates(state.trend))


def stored_state(store) -> PipelineState:
    """The stored tables, with increments not yet summed; ``listed`` is the list from before the stream."""
    return PipelineState(
        listed=store.read("listed"), added=_newest(["user_id"])(store.read("added", with_run=True)).where("added_batch IS NOT NULL"),
        ledger=store.read("ledger"), totals=store.read("totals"),
        ranking=_newest(["click_date", "province"])(store.read("ranking", with_run=True)).where("ad_id IS NOT NULL"),
        trend=store.read("trend"))


def current_state(store) -> PipelineState:
    """The tables with every click received so far."""
    state = stored_state(store)
    return replace(state, listed=merge.union_all(state.listed, state.added.select("user_id")), ledger=_sums(CLICK_KEY)(state.ledger),
                   totals=_sums(TOTALS_KEY)(state.totals), trend=_sums(TREND_KEY)(state.trend))


def neighbours(recent: DataFrame, fresh: DataFrame, state: PipelineState, threshold: int, share) -> DataFrame:
    """The remembered clicks that can matter to ``fresh`` ones.

    These are all clicks of users who are banned or could be by now, and of
    the others those that share a key and batch with a new click.
    """
    counts = merge.union_all(state.ledger.select("user_id", "click_date", "ad_id", "clicks"), fresh.select("user_id", "click_date", "ad_id", "clicks"))
    near = counts.groupBy("user_id", "click_date", "ad_id").agg(F.sum("clicks").alias("clicks")).where(F.col("clicks") > threshold)
    users = share(merge.union_all(near.select("user_id"), state.added.select("user_id")).distinct().withColumn("close", F.lit(True)))
    marked = recent.join(users, "user_id", "left")
    others = marked.where("close IS NULL").join(fresh.select("batch_start", *CLICK_KEY).distinct(), ["batch_start", *CLICK_KEY], "left_semi")
    whole = marked.where("close").join(fresh.select("user_id").distinct(), "user_id", "left_semi")
    return merge.union_all(others.select(*recent.columns), whole.select(*recent.columns))


def corrections(grains: DataFrame, state: PipelineState, max_clicks: int = MAX_CLICKS, threshold: int = THRESHOLD,
                n: int = TOP_N, share=lambda df: df) -> dict[str, DataFrame]:
    """What new clicks change in the tables, whichever 10-second batches they belong to.

    ``grains`` has click counts of each batch, key and minute: new ones, which
    are ``fresh``, and the remembered ones that can matter to them.  A user's
    share of the tables depends on nobody else's clicks.  So it is worked out
    with and without the new clicks, and the difference is added, which can
    take back clicks: a late click can complete a burst, or move a ban.  A ban
    from a batch that is no longer remembered stays.
    """
    def none_after(ban: str, clicks: Column) -> Column:
        return F.when(F.col(ban).isNull() | (F.col("batch_start") <= F.col(ban)), clicks).otherwise(0)

    def no_burst(clicks: str) -> Column:
        return F.when(F.col(clicks) <= max_clicks, F.col(clicks)).otherwise(0)

    # ``known`` clicks came earlier, ``was`` is the ban that applied to them.
    grains = grains.withColumn("known", F.when(F.col("fresh"), 0).otherwise(F.col("clicks")))
    bans_before = state.added.select("user_id", F.col("added_batch").alias("was"))
    counts = share(grains.join(bans_before, "user_id", "left").groupBy("batch_start", *CLICK_KEY, "was").agg(
        F.sum("clicks").alias("clicks"), F.sum("known").alias("known")).withColumn("before", none_after("was", no_burst("known"))))

    # Daily totals start from the ledger as it was before the remembered clicks.
    ad_day = ["user_id", "click_date", "ad_id"]
    stored = state.ledger.groupBy(*ad_day).agg(F.sum("clicks").alias("stored"))
    per_batch = counts.groupBy(*ad_day, "batch_start", "was").agg(
        F.sum(no_burst("clicks")).alias("valid"), F.sum("known").alias("known"), F.sum("before").alias("before"))
    whole = Window.partitionBy(*ad_day)
    so_far = whole.orderBy("batch_start").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    total = F.coalesce("stored", F.lit(0)) - F.sum("before").over(whole) + F.sum("valid").over(so_far)
    offends = (F.col("valid") > 0) & (F.col("total") > threshold)
    bans = share(per_batch.join(stored, ad_day, "left").withColumn("total", total).groupBy("user_id", "was").agg(
        F.min(F.when(offends, F.col("batch_start"))).alias("found"),
        F.max((F.col("known") > 0) & F.col("batch_start").eqNullSafe(F.col("was"))).alias("remembered"),
    ).select("user_id", "was", F.least("found", F.when(~F.col("remembered"), F.col("was"))).alias("added_batch")))

    ledger = counts.join(bans.select("user_id", "added_batch"), "user_id").select(
        *CLICK_KEY, (none_after("added_batch", no_burst("clicks")) - F.col("before")).alias("clicks"))
    day, hour, minute = time_parts("minute_ms")
    passing = grains.join(bans, "user_id").withColumn(
        "clicks", none_after("added_batch", F.col("clicks")) - none_after("was", F.col("known"))).where("clicks != 0")
    totals = share(_sums(TOTALS_KEY)(passing))
    trend = _sums(TREND_KEY)(passing.select(day.alias("click_date"), hour.alias("hour"), minute.alias("minute"), "ad_id", "clicks"))
    groups = totals.select("click_date", "province").distinct()
    touched = _sums(TOTALS_KEY)(merge.union_all(state.totals.select(*TOTALS_KEY, "clicks"), totals)).join(
        groups, ["click_date", "province"], "left_semi")
    ranking = groups.join(ads.top_ads_by_province(touched, n), ["click_date", "province"], "left")
    return {"ledger": _sums(CLICK_KEY)(ledger.where("clicks != 0")), "totals": totals, "trend": trend,
            "ranking": ranking.select(*state.ranking.columns),
            "added": bans.where("NOT (was <=> added_batch)").select("user_id", "added_batch")}


def process_micro_batch(feed_batch: DataFrame, batch_id: int, store, fallback: PipelineState,
                        max_clicks: int = MAX_CLICKS, threshold: int = THRESHOLD,
                        n: int = TOP_N, remembered: int = REMEMBERED) -> bool:
    """Apply one micro-batch of landed feed rows exactly once.

    The tables are read afresh from the store, which starts from ``fallback``.
    They then hold what all clicks received so far give, in whatever order they
    came, as long as a late click's neighbours are among the last
    ``remembered`` micro-batches.  All changes are committed under ``batch_id``
    in one step; a batch delivered again after its commit changes nothing.
    The time of the commit is then logged in the table ``commits``; after a stop
    between the two, the repeated batch logs it.  Returns whether the batch was
    applied.
    """
    if store.is_committed(batch_id):
        if not store.is_committed(batch_id, "commits"):
            log_commit(store, batch_id, feed_batch)
        return False
    first = store.last_batch() is None
    held: list[DataFrame] = []

    def persist(df: DataFrame) -> DataFrame:
        # Lazy: the concurrent table writes share the cached blocks, and a
        # task that finds a block being computed waits for it.
        held.append(df.persist())
        return held[-1]

    try:
        received = persist(feed_batch.select(*FEED_COLUMNS))
        clicks = ads.exclude_listed(click_events(received, with_batch=True, micro_batch=True),
                                    fallback.listed if first else store.read("listed"), "user_id")
        minute_ms = F.col("click_ms") - F.pmod(F.col("click_ms"), F.lit(60_000))
        # Checkpoints keep the plans short.  Cached tables that build on each other
        # are replanned with all they build on, which takes longer than the work itself.
        fresh = checkpointed(clicks.groupBy("batch_start", *CLICK_KEY, minute_ms.alias("minute_ms")).agg(
            F.count(F.lit(1)).alias("clicks"), F.lit(batch_id).cast("long").alias("landed")))
        if first:
            store.commit(-1, {**fallback.tables(), "recent": fresh.limit(0)}, partition_by=DATED_TABLES)
        recent = store.read("recent").where(F.col("landed") > batch_id - remembered)
        tables = {"recent": fresh}
        if not fresh.isEmpty():
            known = neighbours(recent, fresh, only_relevant(stored_state(store), fresh), threshold, persist)
            grains = checkpointed(merge.union_all(known.withColumn("fresh", F.lit(False)), fresh.withColumn("fresh", F.lit(True))))
            tables |= corrections(grains, only_relevant(stored_state(store), grains), max_clicks, threshold, n, persist)
        adds = set(MERGES)
        if batch_id % remembered == remembered - 1:  # forget what is too old
            tables["recent"] = merge.union_all(recent, fresh)
            adds.remove("recent")
        done = store.commit(batch_id, tables, add=adds, partition_by=DATED_TABLES)
        log_commit(store, batch_id, received)
        for name, combine in MERGES.items():
            store.merge_runs(name, combine)
        return done
    finally:
        for df in held:
            df.unpersist()


def start_ad_pipeline(feed_stream: DataFrame, store, fallback: PipelineState, checkpoint: str,
                      trigger: dict | None = None, max_clicks: int = MAX_CLICKS,
                      threshold: int = THRESHOLD, n: int = TOP_N):
    """Start the checkpointed pipeline over a stream of landed feed rows.

    The stream remembers every message id, so a copy is dropped however late
    it lands.  ``trigger`` defaults to a 10-second processing-time trigger; pass
    ``{"availableNow": True}`` to replay what has landed and stop.
    """
    def on_batch(batch_df: DataFrame, batch_id: int) -> None:
        process_micro_batch(batch_df, batch_id, store, fallback, max_clicks, threshold, n)

    writer = drop_copies(feed_stream, "msg_id").writeStream.foreachBatch(on_batch)
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(**(trigger or {"processingTime": "10 seconds"}))
    return writer.start()


# ---------------------------------------------------------------------------
# Live stream into a JDBC database.

@dataclass
class JdbcTables:
    """Names of the maintained tables in the database."""

    blacklist: str = "BLACKLIST"
    ledger: str = "LEDGER"
    totals: str = "CITY_TOTALS"
    ranking: str = "TOP_ADS"
    trend: str = "MINUTE_TREND"
    waiting: str = "WAITING_CLICKS"
    batch_log: str = "BATCH_LOG"


# Text columns of the staged tables, declared as VARCHAR so the database can
# compare them as keys.  Derby compares joined text up to 4,000 characters.
JDBC_COLUMN_TYPES = {
    "ledger": "ip VARCHAR(3900), province VARCHAR(3900), city VARCHAR(3900)",
    "totals": "province VARCHAR(3900), city VARCHAR(3900)",
    "ranking": "province VARCHAR(3900)",
    "trend": None,
    "added": None,
    "waiting": "ip VARCHAR(3900), province VARCHAR(3900), city VARCHAR(3900)",
}


def load_jdbc_state(spark: SparkSession, url: str, names: JdbcTables,
                    properties: dict[str, str] | None = None) -> PipelineState:
    """The tables in the database after the last finished batch (read afresh)."""
    from adpulse.sources.connectors import read_jdbc

    def read(table: str) -> DataFrame:
        return read_jdbc(spark, url, table, properties)

    return PipelineState(
        listed=read(names.blacklist).select("user_id").distinct(),
        added=read(names.blacklist).select("user_id", "added_batch"),
        ledger=read(names.ledger),
        totals=read(names.totals),
        ranking=read(names.ranking),
        trend=read(names.trend),
    )


def current_jdbc_state(spark: SparkSession, url: str, names: JdbcTables | None = None,
                       properties: dict[str, str] | None = None, max_clicks: int = MAX_CLICKS,
                       threshold: int = THRESHOLD, n: int = TOP_N) -> PipelineState:
    """The tables with every click received so far, those of the unfinished batch included."""
    from adpulse.sources.connectors import read_jdbc

    names = names or JdbcTables()
    waiting = click_events(read_jdbc(spark, url, names.waiting, properties), with_batch=True, micro_batch=True)
    return apply_batches(waiting, load_jdbc_state(spark, url, names, properties), max_clicks, threshold, n)


def process_micro_batch_jdbc(feed_batch: DataFrame, batch_id: int, url: str,
                             names: JdbcTables | None = None, properties: dict[str, str] | None = None,
                             query: str = "ad_pipeline", max_clicks: int = MAX_CLICKS,
                             threshold: int = THRESHOLD, n: int = TOP_N) -> bool:
    """Apply one micro-batch to the database tables exactly once.

    The database returns only the dates that the batch touches.  The increments
    of the finished 10-second batches are written by the executors to staging
    tables; then one transaction adds the ledger, totals and trend
    increments, replaces the touched ranking groups, appends the new
    offenders, keeps the clicks that wait and logs the batch id.  A batch
    already logged is skipped.
    """
    from adpulse.sinks import jdbc
    from adpulse.sources.connectors import read_jdbc

    names = names or JdbcTables()
    spark = feed_batch.sparkSession
    if jdbc.is_logged(spark, url, names.batch_log, query, batch_id, properties):
        return False
    held: list[DataFrame] = []

    def persist(df: DataFrame) -> DataFrame:
        held.append(df.persist())
        held[-1].count()
        return held[-1]

    try:
        finished, waiting = finished_batches(feed_batch, read_jdbc(spark, url, names.waiting, properties), persist)
        deltas = {}
        if not finished.isEmpty():
            state = only_relevant(load_jdbc_state(spark, url, names, properties), finished)
            deltas = apply_batches(finished, state, max_clicks, threshold, n, materialize=persist, share=persist).deltas
        targets = {
            "ledger": (names.ledger, CLICK_KEY, "accumulate", "clicks"),
            "totals": (names.totals, TOTALS_KEY, "accumulate", "clicks"),
            "trend": (names.trend, TREND_KEY, "accumulate", "clicks"),
            "ranking": (names.ranking, ["click_date", "province"], "replace_groups", None),
            "added": (names.blacklist, ["user_id"], "insert", None),
            "waiting": (names.waiting, [], "replace", None),
        }
        statements = []
        for name, rows in {**deltas, "waiting": waiting}.items():
            table, keys, mode, value = targets[name]
            staging = f"{table}_STAGE"
            jdbc.stage(rows, url, staging, properties, JDBC_COLUMN_TYPES[name])
            statements += jdbc.merge_statements(table, staging, rows.columns, keys, mode, value,
                                                text_keys=jdbc.text_columns(rows), dialect=jdbc.dialect_of(url))
        return jdbc.execute(spark, url, statements, properties, names.batch_log, query, batch_id)
    finally:
        for df in held:
            df.unpersist()


def start_ad_pipeline_jdbc(feed_stream: DataFrame, url: str, checkpoint: str, names: JdbcTables | None = None,
                           properties: dict[str, str] | None = None, trigger: dict | None = None, **kw):
    """Start the checkpointed pipeline maintaining its tables in a database."""
    def on_batch(batch_df: DataFrame, batch_id: int) -> None:
        process_micro_batch_jdbc(batch_df, batch_id, url, names, properties, **kw)

    writer = drop_copies(feed_stream, "msg_id").writeStream.foreachBatch(on_batch)
    writer = writer.option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"processingTime": "10 seconds"})).start()


def create_jdbc_tables(spark: SparkSession, url: str, blocklist: DataFrame, ledger: DataFrame,
                       names: JdbcTables | None = None, properties: dict[str, str] | None = None) -> None:
    """Create the maintained tables from the stored blacklist and ledger.

    Stored blacklist rows get a null ``added_batch``; totals, ranking and
    trend start empty.  Text key columns are declared ``VARCHAR``.
    """
    from adpulse.sinks import jdbc

    names = names or JdbcTables()

    def write(df: DataFrame, table: str, types: str | None) -> None:
        writer = df.write
        if types:
            writer = writer.option("createTableColumnTypes", types)
        writer.jdbc(url, table, mode="overwrite", properties=properties or {})

    listed = blocklist.select("user_id", F.lit(None).cast("timestamp").alias("added_batch"))
    write(listed, names.blacklist, None)
    write(ledger.select(*CLICK_KEY, "clicks"), names.ledger, JDBC_COLUMN_TYPES["ledger"])
    write(spark.createDataFrame([], TOTALS_SCHEMA), names.totals, JDBC_COLUMN_TYPES["totals"])
    write(spark.createDataFrame([], RANKING_SCHEMA), names.ranking, JDBC_COLUMN_TYPES["ranking"])
    write(spark.createDataFrame([], TREND_SCHEMA), names.trend, None)
    write(spark.createDataFrame([], WAITING_SCHEMA), names.waiting, JDBC_COLUMN_TYPES["waiting"])
    jdbc.ensure_batch_log(spark, url, names.batch_log, properties)
