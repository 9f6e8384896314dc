"""Friend pairs, the grid stencil and k-means: fixtures and laws."""

import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from adpulse.operators import clustering as km
from adpulse.operators import graph, grid
from adpulse.plans import ad_reports, graph_grid_clusters as jobs

FRIENDS = {"A": "B C D E F", "B": "A C D E", "C": "A B E", "D": "A B E", "E": "A B C D", "F": "A"}


@pytest.fixture()
def adjacency(spark):
    rows = [(o, f.split(" ")) for o, f in FRIENDS.items()]
    return spark.createDataFrame(rows, "owner string, friends array<string>")


def test_friend_pairs_fixture(adjacency):
    rows = graph.friend_pairs(adjacency).collect()
    assert len(rows) == 28 and all(r.owner != "F" for r in rows)
    assert all(r.friend_a < r.friend_b for r in rows)


def test_common_friends_fixture(adjacency):
    got = {(r.friend_a + r.friend_b): "".join(r.common) for r in graph.common_friends(adjacency).collect()}
    want = {"AB": "CDE", "AC": "BE", "AD": "BE", "AE": "BCD", "BC": "AE", "BD": "AE", "BE": "ACD",
            "BF": "A", "CD": "ABE", "CE": "AB", "CF": "A", "DE": "AB", "DF": "A", "EF": "A"}
    assert got == want


def test_friend_lists_are_cleaned(spark):
    # Repeated owner rows, duplicates, nulls, the owner itself and case variants.
    rows = [("x", ["a", "b", None, "x"]), ("x", ["b", "B"]), ("y", None), ("z", [])]
    df = spark.createDataFrame(rows, "owner string, friends array<string>")
    got = sorted(tuple(r) for r in graph.friend_pairs(df).collect())
    assert got == [("B", "a", "x"), ("B", "b", "x"), ("a", "b", "x")]


def test_friend_pairs_count_law(spark, sf001):
    lists = spark.read.parquet(f"{sf001}/friend_lists.parquet")
    clean = graph.clean_adjacency(lists)
    expected = clean.select(F.sum(F.size("friends") * (F.size("friends") - 1) / 2)).first()[0]
    assert graph.friend_pairs(lists).count() == expected


def _grid(spark, border=0.0):
    cells = [(i, j, float(j) if 0 < i < 9 and 0 < j < 9 else border) for i in range(10) for j in range(10)]
    return spark.createDataFrame(cells, "i int, j int, value double")


def test_stencil_fixture(spark):
    out = {(r.i, r.j): r.value for r in grid.spread_to_neighbours(_grid(spark), rows=10, cols=10).collect()}
    assert len(out) == 100 and math.isclose(sum(out.values()), 288)
    for cell, value in {(0, 0): 0.125, (0, 4): 1.5, (1, 1): 0.625, (4, 4): 4.0, (9, 9): 1.0}.items():
        assert math.isclose(out[cell], value)
    other = {(r.i, r.j): r.value for r in grid.spread_to_neighbours(_grid(spark, 7.0), rows=10, cols=10).collect()}
    assert other == out


def test_stencil_conserves_interior_sum(spark, sf001):
    cells = spark.read.parquet(f"{sf001}/grid_cells.parquet")
    sent = grid.interior_cells(cells).agg(F.sum("value")).first()[0]
    received = grid.spread_to_neighbours(cells).agg(F.sum("value")).first()[0]
    assert math.isclose(sent, received, rel_tol=1e-9)


def test_kmeans_on_blobs(spark):
    rng = np.random.default_rng(1)
    rows = []
    for k, lo in enumerate([1, 11, 21]):
        for n in range(100):
            rows.append((k * 100 + n, [float(x) for x in rng.uniform(lo, lo + 9, 3)]))
    points = spark.createDataFrame(rows, "point_id long, features array<double>")
    model = km.kmeans_fit(points)
    centers = sorted(km.model_centers(model))
    for c, mid in zip(centers, [5.5, 15.5, 25.5]):
        assert all(abs(x - mid) < 1.0 for x in c)
    sizes = km.kmeans_label(points, centers).groupBy("cluster").count().collect()
    assert sorted(r["count"] for r in sizes) == [100, 100, 100]


def test_kmeans_fit_laws(spark, sf001):
    labelled = jobs.kmeans_fit(spark, sf001).collect()
    centers = {r.cluster: tuple(r.center) for r in labelled}
    assert len(set(centers.values())) == 3
    pts = {r.point_id: r for r in labelled}
    feats = {r.point_id: r.features for r in km.valid_points(spark.read.parquet(f"{sf001}/feature_points.parquet")).collect()}
    assert set(feats) == set(pts)
    members = {k: [] for k in centers}
    for pid, f in feats.items():
        d = [sum((a - b) ** 2 for a, b in zip(f, centers[k])) for k in range(3)]
        assert pts[pid].cluster == int(np.argmin(d))
        members[pts[pid].cluster].append(f)
    for k, fs in members.items():
        mean = np.mean(fs, axis=0)
        assert np.allclose(mean, centers[k], rtol=1e-3)


def test_kmeans_assign_and_cost_brute_force(spark, odd_dir):
    points = km.valid_points(spark.read.parquet(f"{odd_dir}/feature_points.parquet"))
    feats = sorted((r.point_id, r.features) for r in points.collect())
    centers = [f for _, f in feats[:3]]
    got = {r.point_id: (r.cluster, r.distance) for r in km.kmeans_assign(points, centers).collect()}
    cost = 0.0
    for pid, f in feats:
        d = [sum((a - b) ** 2 for a, b in zip(f, c)) for c in centers]
        best = min(range(3), key=lambda k: (d[k], k))
        assert got[pid][0] == best and math.isclose(got[pid][1], math.sqrt(d[best]), abs_tol=1e-9)
        cost += d[best]
    assert math.isclose(km.kmeans_cost(points, centers).first()[0], cost, rel_tol=1e-9)


@pytest.mark.parametrize("which", ["sf0.001", "odd", "sf0.01", "sf0.1"])
def test_approx_distinct_users_error_bounds(spark, data_dir, which):
    base = f"{data_dir}/{which}"
    approx = ad_reports.approx_distinct_users_per_ad(spark, base)
    from adpulse.sources.feeds import click_events
    from adpulse.sources.tables import load_table

    clicks = click_events(load_table(spark, base, "ad_click_feed"), keep=["click_date", "ad_id", "user_id"])
    exact = clicks.groupBy("click_date", "ad_id").agg(F.count_distinct("user_id").alias("exact"))
    both = approx.join(exact, ["click_date", "ad_id"], "full")
    rel_err = F.abs(F.col("users") - F.col("exact")) / F.col("exact")
    r = both.agg(F.count("*"), F.count("users"), F.count("exact"), F.max(rel_err),
                 F.avg(F.when(rel_err <= 0.05, 1).otherwise(0))).first()
    assert r[0] == r[1] == r[2]
    assert r[3] <= 0.10 and r[4] >= 0.95


def test_stencil_goes_from_text_to_one_text_file(spark, sf0001, workdir):
    cells = spark.read.parquet(f"{sf0001}/grid_cells.parquet")
    cells.selectExpr("concat_ws(',', i, j, coalesce(string(value), ''))").write.text(f"{workdir}/cells")
    wanted = jobs.spread_to_neighbours(spark, sf0001)
    for _ in range(2):  # a second run replaces the file
        found = jobs.stencil_text(spark, f"{workdir}/cells", f"{workdir}/sums")
        assert len([name for name in os.listdir(f"{workdir}/sums") if name.startswith("part-")]) == 1
        near = found.join(wanted.withColumnRenamed("value", "wanted"), ["i", "j"]).where("abs(value - wanted) < 1e-9")
        assert near.count() == found.count() == wanted.count()
    assert found.where("line != concat('((', i, ',', j, '),', string(value), ')')").isEmpty()


def test_centres_are_the_means_of_their_points(spark, sf0001):
    centres = {(r[0], r[1]): r[2] for r in jobs.kmeans_centers(spark, sf0001).collect()}
    labels = jobs.kmeans_fit(spark, sf0001)
    points = spark.read.parquet(f"{sf0001}/feature_points.parquet").distinct().join(labels.select("point_id", "cluster"), "point_id")
    means = points.selectExpr("cluster", "posexplode(features) AS (dim, x)").groupBy("cluster", "dim").avg("x").collect()
    assert len(centres) == 9
    assert sorted(r[2] for r in means) == pytest.approx(sorted(centres.values()), abs=0.01)
