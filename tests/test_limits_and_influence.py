"""Temporary click bans and member influence against plain versions of their rules."""

import datetime as dt
import random
from collections import defaultdict

import numpy as np
import pytest

from adpulse.operators.click_limit import temporary_bans
from adpulse.operators.graph import influence
from adpulse.plans import ad_stream, graph_grid_clusters
from adpulse.sources.feeds import click_events
from adpulse.streaming import jobs
from tests.streams import land_in_slices

DAY = dt.timedelta(days=1)
START = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)


def bans_one_by_one(clicks, limit=50, period=DAY):
    """Judge (arrival, message, user) rows one after the other."""
    accepted, ban, refused = defaultdict(list), {}, {}
    for at, _, user in sorted(clicks):
        if user in ban and at < ban[user] + period:
            refused[user, ban[user]] += 1
            continue
        accepted[user] = [t for t in accepted[user] if t > at - period] + [at]
        if len(accepted[user]) > limit:
            ban[user] = at
            refused[user, at] = 0
    return refused


def found_bans(df):
    return {(r.user_id, r.banned_at.astimezone(dt.timezone.utc)): r.refused for r in df.collect()}


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_bans_match_the_rule_click_by_click(spark, data_dir, which):
    base = f"{data_dir}/{which}"
    clicks = click_events(spark.read.parquet(f"{base}/ad_click_feed.parquet"), keep=["user_id", "arrival_ts"], with_batch=True).collect()
    want = bans_one_by_one([(r.arrival_ts.astimezone(dt.timezone.utc), r.msg_id, r.user_id) for r in clicks])
    assert want and found_bans(ad_stream.temporary_click_bans(spark, base)) == want


@pytest.mark.parametrize("limit", [1, 3])
def test_bans_with_ties_gaps_and_exact_ends(spark, limit):
    draw = random.Random(limit)
    rows = [(START + dt.timedelta(seconds=draw.randrange(0, 60)), k, draw.randrange(4)) for k in range(300)]
    rows += [(START, 1000 + k, 9) for k in range(20)]                                        # all at once
    rows += [(START + dt.timedelta(seconds=5 * k), 2000 + k, 8) for k in range(40)]          # ends fall on clicks
    df = spark.createDataFrame(rows, "arrival_ts timestamp, msg_id long, user_id long")
    want = bans_one_by_one(rows, limit, dt.timedelta(seconds=10))
    assert found_bans(temporary_bans(df, limit, 10)) == want
    assert want[9, START] == 20 - limit - 1
    assert temporary_bans(df.limit(0), limit, 10).count() == 0


def test_long_histories_are_judged_in_pieces(spark):
    rows = [(START + dt.timedelta(seconds=k), k, 1 + (k % 40 == 0)) for k in range(3000)]
    df = spark.createDataFrame(rows, "arrival_ts timestamp, msg_id long, user_id long")
    size = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "70")
    try:
        assert found_bans(temporary_bans(df, 5, 300)) == bans_one_by_one(rows, 5, dt.timedelta(seconds=300))
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", size)


def test_live_bans_go_on_after_a_stop(spark, sf0001, workdir):
    source = f"{sf0001}/ad_click_feed.parquet"
    schema = spark.read.parquet(source).schema
    cuts = [START + DAY * k for k in (1.3, 2.5, 4.1)]
    seen = {}

    def keep(batch, _):
        seen.update(found_bans(batch))

    for files in ([0, 1], [2, 3]):
        land_in_slices(source, f"{workdir}/feed", cuts, only=files)
        feed = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(f"{workdir}/feed")
        query = jobs.temporary_bans(feed, limit=10).writeStream.outputMode("update").foreachBatch(keep).option(
            "checkpointLocation", f"{workdir}/checkpoint").trigger(availableNow=True).start()
        query.awaitTermination()
    clicks = click_events(spark.read.parquet(source), keep=["user_id", "arrival_ts"], with_batch=True)
    assert seen and seen == found_bans(temporary_bans(clicks, limit=10))


def solved(lists):
    """Scores from the equations themselves."""
    friends = defaultdict(set)
    for owner, names in lists:
        friends[owner] |= {n for n in names or [] if n is not None and n != owner}
    members = sorted(set(friends).union(*friends.values()))
    place = {m: i for i, m in enumerate(members)}
    passes, listed_by = np.zeros((len(members), len(members))), dict.fromkeys(members, 0)
    for owner, names in friends.items():
        for name in names:
            passes[place[name], place[owner]] = 0.85 / len(names)
            listed_by[name] += 1
    scores = np.linalg.solve(np.eye(len(members)) - passes, np.full(len(members), 0.15))
    return {m: (listed_by[m], scores[place[m]]) for m in members}


def assert_scores(df, lists):
    want, rows = solved(lists), df.collect()
    assert {r.member: r.listed_by for r in rows} == {m: n for m, (n, _) in want.items()} and len(rows) == len(want)
    for r in rows:
        assert r.score == pytest.approx(want[r.member][1], rel=1e-3)


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_influence_solves_its_equations(spark, data_dir, which):
    base = f"{data_dir}/{which}"
    lists = [(r.owner, r.friends) for r in spark.read.parquet(f"{base}/friend_lists.parquet").collect()]
    assert_scores(graph_grid_clusters.member_influence(spark, base), lists)


def test_influence_of_a_closed_circle_a_star_and_nobody(spark):
    lists = [("a", ["b", "b", None]), ("b", ["a", "b"]), ("c", None), ("d", []), ("d", ["d"])]
    lists += [(f"fan{k}", ["star"]) for k in range(500)] + [("star", ["a"])]
    df = spark.createDataFrame(lists, "owner string, friends array<string>")
    assert_scores(influence(df), lists)
    assert influence(df.limit(0)).count() == 0
    assert [tuple(r) for r in influence(df.where("owner = 'c'")).collect()] == [("c", 0, pytest.approx(0.15))]
