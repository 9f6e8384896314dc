"""Friend-graph operators over adjacency lists ``(owner, friends array)``."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adpulse.session import checkpoint_dir


def clean_adjacency(adjacency: DataFrame) -> DataFrame:
    """One row per owner with their sorted, distinct friend set.

    All rows of an owner are merged; null entries, null lists and the
    owner's own name are dropped.  Names compare exactly (code-point order).
    The merge is a per-owner aggregate, so an owner listed on many rows is
    combined map-side before the shuffle.
    """
    edges = adjacency.select("owner", F.explode("friends").alias("friend")).where(
        F.col("friend").isNotNull() & (F.col("friend") != F.col("owner"))
    )
    return edges.groupBy("owner").agg(F.array_sort(F.collect_set("friend")).alias("friends"))


def friend_pairs(adjacency: DataFrame, clean: bool = True) -> DataFrame:
    """Every unordered pair of each owner's friends, with the owner.

    Each friend at position ``p`` of the sorted set is paired with the
    friends after it, so an owner with ``d`` friends yields ``d(d-1)/2`` rows
    with ``friend_a < friend_b``.  The pairs are generated inside the task
    that holds the owner's row: no join and no shuffle.
    """
    sets = clean_adjacency(adjacency) if clean else adjacency
    firsts = sets.select("owner", "friends", F.posexplode("friends").alias("pos", "friend_a"))
    return firsts.select(
        "friend_a",
        F.explode(F.slice("friends", F.col("pos") + 2, F.size("friends"))).alias("friend_b"),
        "owner",
    )


def common_friends(adjacency: DataFrame) -> DataFrame:
    """For each pair listed together by some owner, those owners, sorted.

    Pairs are grouped with a regular shuffle aggregate; the owners of one
    pair form the output row, so its size is that of the answer itself.
    """
    pairs = friend_pairs(adjacency)
    return pairs.groupBy("friend_a", "friend_b").agg(
        F.array_sort(F.collect_list("owner")).alias("common"),
        F.count(F.lit(1)).alias("n"),
    )


def parse_adjacency_line(col: str = "value") -> list:
    """Columns of a space-separated adjacency line: owner, then friends."""
    tokens = F.split(F.col(col), " ", -1)
    return [
        F.get(tokens, 0).alias("owner"),
        F.slice(tokens, 2, F.greatest(F.size(tokens) - 1, F.lit(0))).alias("friends"),
    ]


def influence(adjacency: DataFrame, damping: float = 0.85, tolerance: float = 5e-4, rounds: int = 5) -> DataFrame:
    """Score everyone by who lists them: ``(member, listed_by, score)``.

    Each person hands ``damping`` of their score on, in equal parts, to those
    they list, and everyone gets ``1 - damping`` for free.  The scores are
    worked out in rounds, ``rounds`` of them per job, starting from the free
    part.  They stop when no score moved by more than ``tolerance`` of that part in the last
    round; by then each is within ``tolerance`` of its true value, because
    what is still to come is the same sum with the last moves in place of the free parts.
    """
    free = 1 - damping
    listed = adjacency.select("owner", F.explode("friends").alias("member")).where("member != owner").distinct()
    parts = listed.groupBy("owner").agg((damping / F.count("*")).alias("part"))
    checkpoint_dir(adjacency.sparkSession)
    listings = listed.join(parts, "owner").checkpoint()

    def next_round(scores: DataFrame, first: bool) -> DataFrame:
        givers = scores.select(F.col("member").alias("owner"), "score", "before")
        score = F.coalesce("score", F.lit(free))
        before = F.coalesce("before", F.lit(0.0 if first else free))
        return listings.join(givers, "owner", "left").groupBy("member").agg(
            F.count("*").alias("listed_by"),
            (F.sum(F.col("part") * score) + free).alias("score"),
            (F.sum(F.col("part") * before) + free).alias("before"))

    scores = adjacency.sparkSession.createDataFrame([], "member string, score double, before double")
    first, moved = True, tolerance
    while moved > tolerance * free:
        for _ in range(rounds):
            scores, first = next_round(scores, first), False
        scores = scores.checkpoint()
        moved = scores.agg(F.max(F.abs(F.col("score") - F.col("before")))).first()[0] or 0.0
    everyone = adjacency.select(F.col("owner").alias("member")).distinct().join(scores, "member", "full")
    return everyone.select("member", F.coalesce("listed_by", F.lit(0)).alias("listed_by"), F.coalesce("score", F.lit(free)).alias("score"))
