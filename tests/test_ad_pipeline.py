"""The ad-click pipeline: replay against a per-batch model, the live
foreachBatch stream with restarts and repeated batches, and the small
feedback scenario."""

import datetime as dt
import pytest
from pyspark.sql import functions as F

from adpulse.sinks.store import TableStore
from adpulse.sources.feeds import click_events
from adpulse.sources.tables import load_table
from adpulse.streaming import ad_pipeline as pipe
from tests.stream_model import simulate
from tests.streams import land_in_slices, land_split_batches


def _state_dicts(state):
    return {
        "added": {r.user_id: r.added_batch for r in state.added.collect()},
        "ledger": {tuple(r[:6]): r[6] for r in state.ledger.collect()},
        "totals": {tuple(r[:4]): r[4] for r in state.totals.collect()},
        "trend": {tuple(r[:4]): r[4] for r in state.trend.collect()},
        "ranking": sorted(tuple(r) for r in state.ranking.collect()),
    }


def _model_dicts(model):
    ranking = sorted((d, p, a, v, k) for (d, p), rows in model["ranking"].items() for a, v, k in rows)
    added = {u: dt.datetime.fromtimestamp(b / 1e6, dt.timezone.utc).replace(tzinfo=None)
             for u, b in model["added"].items()}
    return {"added": added, "ledger": dict(model["ledger"]), "totals": dict(model["totals"]),
            "trend": dict(model["trend"]), "ranking": ranking}


def _replay(spark, base, threshold):
    state = pipe.initial_state(spark, load_table(spark, base, "ad_blocklist"), load_table(spark, base, "ad_click_ledger"))
    clicks = click_events(load_table(spark, base, "ad_click_feed"), with_batch=True)
    return pipe.apply_batches(clicks, state, threshold=threshold)


@pytest.mark.parametrize("threshold", [50, 3])
@pytest.mark.parametrize("which", ["sf0.001", "odd"])
def test_replay_matches_batch_by_batch_model(spark, data_dir, which, threshold):
    base = f"{data_dir}/{which}"
    got = _state_dicts(_replay(spark, base, threshold))
    want = _model_dicts(simulate(base, threshold=threshold))
    for table in want:
        assert got[table] == want[table], table


def _micro(spark, rows):
    schema = "msg_id long, arrival_ts timestamp, click_ms long, ip string, user_id long, ad_id int, province string, city string"
    return spark.createDataFrame(rows, schema)


def test_feedback_scenario(spark, workdir):
    """Bursts reach the totals but not the ledger, the threshold is strict,
    a ban starts with the next batch and a repeated batch id changes nothing."""
    day = dt.datetime(2026, 3, 2, 12, 0, 0)
    ms = int(day.replace(tzinfo=dt.timezone.utc).timestamp() * 1000)
    batches = [["u1", "u2", "u2"], ["u1", "u2"], ["u1"], ["u1", "u2"]]
    ids = {"u1": 1, "u2": 2}
    store = TableStore(spark, f"{workdir}/store", "scenario")
    empty_list = spark.createDataFrame([], "user_id long")
    empty_ledger = spark.createDataFrame([], pipe.LEDGER_SCHEMA)
    fallback = pipe.initial_state(spark, empty_list, empty_ledger)
    msg = 0
    expected = [({1: 1}, set(), 3), ({1: 2, 2: 1}, set(), 5), ({1: 3, 2: 1}, {1}, 6), ({1: 3, 2: 2}, {1}, 7)]
    for b, users in enumerate(batches):
        arrival = day + dt.timedelta(seconds=10 * b)
        rows = []
        for u in users:
            msg += 1
            rows.append((msg, arrival, ms + b * 10_000, "10.0.0.1", ids[u], 7, "P", "C"))
        batch = _micro(spark, rows)
        assert pipe.process_micro_batch(batch, b, store, fallback, max_clicks=1, threshold=2)
        assert not pipe.process_micro_batch(batch, b, store, fallback, max_clicks=1, threshold=2)
        state = pipe.current_state(store)
        ledger = {r.user_id: r.clicks for r in state.ledger.collect()}
        listed = {r.user_id for r in state.added.collect()}
        total = state.totals.agg(F.sum("clicks")).first()[0]
        assert (ledger, listed, total) == expected[b]


def test_live_stream_with_restart_matches_replay(spark, data_dir, workdir):
    base = f"{data_dir}/sf0.001"
    feed_path = f"{base}/ad_click_feed.parquet"
    cuts = [dt.datetime(2026, 3, 4, 12, tzinfo=dt.timezone.utc), dt.datetime(2026, 3, 6, 12, tzinfo=dt.timezone.utc)]
    landing = f"{workdir}/landing"
    land_in_slices(feed_path, landing, cuts, only=[0, 1])
    schema = load_table(spark, base, "ad_click_feed").schema
    store = TableStore(spark, f"{workdir}/store", "ads")
    fallback = pipe.initial_state(spark, load_table(spark, base, "ad_blocklist"), load_table(spark, base, "ad_click_ledger"))
    checkpoint = f"{workdir}/checkpoint"

    def run(max_files):
        stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files).parquet(landing)
        q = pipe.start_ad_pipeline(stream, store, fallback, checkpoint, trigger={"availableNow": True}, threshold=3)
        q.awaitTermination()

    # Two slices have landed: run, stop, land the third, restart from the checkpoint.
    run(1)
    assert store.last_batch() == 1
    land_in_slices(feed_path, landing, cuts, only=[2])
    run(1)
    assert store.last_batch() == 2
    got = _state_dicts(pipe.current_state(store))
    want = _state_dicts(_replay(spark, base, 3))
    for table in want:
        assert got[table] == want[table], table
    assert len(want["added"]) > 0


def test_files_that_split_batches_give_the_same_tables(spark, data_dir, workdir):
    base = f"{data_dir}/sf0.001"
    feed_path, landing = f"{base}/ad_click_feed.parquet", f"{workdir}/landing"
    files = land_split_batches(feed_path, landing, only=[0, 1])
    schema = load_table(spark, base, "ad_click_feed").schema
    fallback = pipe.initial_state(spark, load_table(spark, base, "ad_blocklist"), load_table(spark, base, "ad_click_ledger"))

    def run():
        # A new store object each time: everything comes from the folder.
        store = TableStore(spark, f"{workdir}/store", "ads")
        stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(landing)
        pipe.start_ad_pipeline(stream, store, fallback, f"{workdir}/checkpoint", trigger={"availableNow": True},
                               threshold=3).awaitTermination()
        return store

    run()
    land_split_batches(feed_path, landing, only=list(range(2, files)))
    store = run()
    assert files >= 4 and store.last_batch() == files - 1
    got, want = _state_dicts(pipe.current_state(store)), _state_dicts(_replay(spark, base, 3))
    for table in want:
        assert got[table] == want[table], table


def _click(msg, second, user=1, minute=0):
    """A click that arrives so many seconds into the day's noon."""
    noon = dt.datetime(2026, 3, 2, 12)
    ms = int(noon.replace(tzinfo=dt.timezone.utc).timestamp() * 1000) + minute * 60_000
    return (msg, noon + dt.timedelta(seconds=second), ms, "10.0.0.1", user, 7, "P", "C")


LATE = {
    "the second click of a burst": [[_click(1, 0)], [_click(2, 15)], [_click(3, 5)]],
    "an arrival far ahead, then a burst in two parts": [[_click(1, 9_000_000)], [_click(2, 0)], [_click(3, 1), _click(4, 12)]],
    "a click from before the ban": [[_click(i, 10 * i) for i in range(1, 5)], [_click(5, 90)], [_click(6, 5), _click(7, 95, user=2)]],
    "a burst that lifts a ban": [[_click(i, 10 * i) for i in range(1, 4)], [_click(4, 31)], [_click(5, 50)]],
    "a ban that moves ahead and leaves a province": [
        [_click(i, 10 * i) for i in range(1, 4)], [(*_click(9, 30)[:6], "Q", "C")], [_click(5, 2), _click(6, 12, minute=1), _click(7, 3, user=3)],
        [_click(8, 0, minute=2, user=3), (*_click(10, 4)[:5], 8, "P", "C")]],
}


def test_late_clicks_give_the_same_tables_as_a_replay(spark, workdir):
    """All cases at once, each with its own users: nobody's clicks touch another's."""
    start = pipe.initial_state(spark, spark.createDataFrame([], "user_id long"), spark.createDataFrame([], pipe.LEDGER_SCHEMA))
    store, everything = TableStore(spark, f"{workdir}/store", "late"), []
    for b in range(max(map(len, LATE.values()))):
        rows = [(100 * c + r[0], *r[1:4], 10 * c + r[4], *r[5:]) for c, parts in enumerate(LATE.values()) for r in (parts[b] if b < len(parts) else [])]
        assert pipe.process_micro_batch(_micro(spark, rows), b, store, start, threshold=2)
        everything += rows
    want = pipe.apply_batches(click_events(_micro(spark, everything), with_batch=True), start, threshold=2)
    assert _state_dicts(pipe.current_state(store)) == _state_dicts(want)


def test_old_clicks_are_forgotten(spark, workdir):
    start = pipe.initial_state(spark, spark.createDataFrame([], "user_id long"), spark.createDataFrame([], pipe.LEDGER_SCHEMA))
    store = TableStore(spark, f"{workdir}/store", "short")
    for b in range(6):
        pipe.process_micro_batch(_micro(spark, [_click(b, 10 * b)]), b, store, start, threshold=3, remembered=2)
        assert store.read("recent").count() <= 3
    state = pipe.current_state(store)
    # The ban came with the fourth click and lasts, though its batch is forgotten.
    assert [r.clicks for r in state.ledger.collect()] == [4] and state.added.count() == 1


def test_small_batch_writes_only_its_increments(spark, data_dir, workdir):
    base = f"{data_dir}/sf0.001"
    feed = load_table(spark, base, "ad_click_feed")
    store = TableStore(spark, f"{workdir}/store", "ads")
    fallback = pipe.initial_state(spark, load_table(spark, base, "ad_blocklist"), load_table(spark, base, "ad_click_ledger"))
    half = feed.agg(F.percentile_approx("arrival_ts", 0.5)).first()[0]
    pipe.process_micro_batch(feed.where(F.col("arrival_ts") < half), 0, store, fallback)
    rows = store.read("ledger").count()
    few = feed.where(F.col("arrival_ts") >= half).orderBy("arrival_ts", "msg_id").limit(20)
    pipe.process_micro_batch(few, 1, store, fallback)
    assert rows <= store.read("ledger").count() <= rows + 40


def test_jdbc_pipeline_matches_replay(spark, data_dir, workdir):
    import uuid

    base = f"{data_dir}/sf0.001"
    url = f"jdbc:derby:memory:pipe{uuid.uuid4().hex[:8]};create=true"
    names = pipe.JdbcTables()
    blocklist = load_table(spark, base, "ad_blocklist")
    pipe.create_jdbc_tables(spark, url, blocklist, load_table(spark, base, "ad_click_ledger"), names)
    feed = load_table(spark, base, "ad_click_feed")
    files = land_split_batches(f"{base}/ad_click_feed.parquet", f"{workdir}/landing")
    slices = [spark.read.schema(feed.schema).parquet(f"{workdir}/landing/part-{k:03d}.parquet") for k in range(files)]
    for b, part in enumerate(slices):
        assert pipe.process_micro_batch_jdbc(part, b, url, names, threshold=3)
    assert not pipe.process_micro_batch_jdbc(slices[-1], files - 1, url, names, threshold=3)

    want = _state_dicts(_replay(spark, base, 3))
    got = pipe.current_jdbc_state(spark, url, names, threshold=3)
    got.added = got.added.where("added_batch IS NOT NULL")
    got = _state_dicts(got)
    for table in want:
        assert got[table] == want[table], table


def test_jdbc_pipeline_as_a_stream(spark, data_dir, workdir):
    import uuid

    base = f"{data_dir}/sf0.001"
    url = f"jdbc:derby:memory:stream{uuid.uuid4().hex[:8]};create=true"
    pipe.create_jdbc_tables(spark, url, load_table(spark, base, "ad_blocklist"),
                            load_table(spark, base, "ad_click_ledger"))
    cuts = [dt.datetime(2026, 3, 5, 12, tzinfo=dt.timezone.utc)]
    land_in_slices(f"{base}/ad_click_feed.parquet", f"{workdir}/landing", cuts)
    schema = load_table(spark, base, "ad_click_feed").schema
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(f"{workdir}/landing")
    q = pipe.start_ad_pipeline_jdbc(stream, url, f"{workdir}/ckpt", trigger={"availableNow": True}, threshold=3)
    q.awaitTermination()
    want = _state_dicts(_replay(spark, base, 3))
    got = pipe.current_jdbc_state(spark, url, threshold=3)
    assert {tuple(r[:6]): r[6] for r in got.ledger.collect()} == want["ledger"]
    assert {r.user_id: r.added_batch for r in got.added.where("added_batch IS NOT NULL").collect()} == want["added"]
