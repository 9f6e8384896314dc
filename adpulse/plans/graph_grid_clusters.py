"""Jobs over the friend lists, the sparse grid and the feature points."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.operators import clustering as km
from adpulse.operators import graph, grid
from adpulse.sinks.writers import write_text
from adpulse.sources import text
from adpulse.sources.tables import load_table

GRID_COLUMNS = 100
K = 3
MAX_ITER = 20
SEED = 42


def friend_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every pair of each owner's friends, with the owner."""
    return graph.friend_pairs(load_table(spark, base_dir, "friend_lists"))


def common_friends(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every co-listed pair, the owners listing both, and their number."""
    return graph.common_friends(load_table(spark, base_dir, "friend_lists"))


def member_influence(spark: SparkSession, base_dir: str) -> DataFrame:
    """Everyone in the friend network with a score: a listing by an influential member counts for more."""
    return graph.influence(load_table(spark, base_dir, "friend_lists"))


def interior_cells(spark: SparkSession, base_dir: str) -> DataFrame:
    """Grid cells strictly inside the border."""
    return grid.interior_cells(load_table(spark, base_dir, "grid_cells"), cols=GRID_COLUMNS)


def spread_to_neighbours(spark: SparkSession, base_dir: str) -> DataFrame:
    """Eight-neighbour stencil sums over the grid."""
    return grid.spread_to_neighbours(load_table(spark, base_dir, "grid_cells"), cols=GRID_COLUMNS)


def stencil_text(spark: SparkSession, cells_path: str, out_path: str) -> DataFrame:
    """Read ``i,j,value`` lines, spread them to their neighbours and write the
    sums as one text file of ``((i,j),value)`` lines, replacing an earlier one.

    Returns the file read back: ``line`` and the three numbers in it.
    """
    sums = grid.spread_to_neighbours(text.read_cells(spark, cells_path), cols=GRID_COLUMNS)
    write_text(sums.select(F.format_string("((%d,%d),%s)", "i", "j", F.col("value").cast("string"))), out_path, files=1, mode="overwrite")
    line = r"^\(\((-?[0-9]+),(-?[0-9]+)\),(.*)\)\z"
    return text.read_lines(spark, out_path).toDF("line").select("line", *[
        F.regexp_extract("line", line, i).cast(kind).alias(name) for i, (name, kind) in enumerate(
            [("i", "int"), ("j", "int"), ("value", "double")], 1)])


def _points(spark: SparkSession, base_dir: str) -> DataFrame:
    return km.valid_points(load_table(spark, base_dir, "feature_points"), dims=3)


def _first_points_as_centers(points: DataFrame, k: int = K) -> list[list[float]]:
    """Features of the ``k`` valid points with the smallest ids (k rows)."""
    return [list(r["features"]) for r in points.orderBy("point_id").limit(k).collect()]


def _fitted_centers(spark: SparkSession, base_dir: str) -> tuple[DataFrame, list[list[float]]]:
    points = _points(spark, base_dir)
    cached = points.persist()
    try:
        model = km.kmeans_fit(cached, K, MAX_ITER, SEED)
    finally:
        cached.unpersist()
    return points, km.model_centers(model)


def kmeans_fit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each valid point with its k-means cluster and that cluster's centre."""
    points, centers = _fitted_centers(spark, base_dir)
    return km.kmeans_label(points, centers)


def kmeans_centers(spark: SparkSession, base_dir: str) -> DataFrame:
    """The fitted centres, one row per (cluster, dim)."""
    _, centers = _fitted_centers(spark, base_dir)
    return km.centers_table(spark, centers)


def kmeans_cost(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sum of squared distances to the nearest of the first three points."""
    points = _points(spark, base_dir)
    return km.kmeans_cost(points, _first_points_as_centers(points))


def kmeans_assign(spark: SparkSession, base_dir: str) -> DataFrame:
    """Nearest of the first three points, with the distance, for every point."""
    points = _points(spark, base_dir)
    return km.kmeans_assign(points, _first_points_as_centers(points))


# ---------------------------------------------------------------------------
# The same results stated as SQL, for DuckDB over the same tables.

_CLEAN_FRIENDS = """cleaned AS (
  SELECT DISTINCT owner, f AS friend FROM (SELECT owner, unnest(friends) AS f FROM friend_lists)
  WHERE f IS NOT NULL AND f <> owner
)"""

FRIEND_PAIRS_SQL = f"""WITH {_CLEAN_FRIENDS}
SELECT a.friend AS friend_a, b.friend AS friend_b, a.owner
FROM cleaned a JOIN cleaned b ON a.owner = b.owner AND a.friend COLLATE "C" < b.friend COLLATE "C" """

COMMON_FRIENDS_SQL = f"""WITH {_CLEAN_FRIENDS},
pairs AS (SELECT a.friend AS friend_a, b.friend AS friend_b, a.owner
          FROM cleaned a JOIN cleaned b ON a.owner = b.owner AND a.friend COLLATE "C" < b.friend COLLATE "C")
SELECT friend_a, friend_b, list_sort(list(owner)) AS common, CAST(count(*) AS BIGINT) AS n
FROM pairs GROUP BY friend_a, friend_b"""

INTERIOR_CELLS_SQL = """SELECT i, j, value FROM grid_cells
WHERE i > 0 AND i < (SELECT max(i) FROM grid_cells) AND j > 0 AND j < 99"""

SPREAD_TO_NEIGHBOURS_SQL = """WITH senders AS (
  SELECT i, j, value / 8 AS share FROM grid_cells
  WHERE value IS NOT NULL AND i > 0 AND i < (SELECT max(i) FROM grid_cells) AND j > 0 AND j < 99
), offsets AS (
  SELECT di, dj FROM (VALUES (-1), (0), (1)) a(di), (VALUES (-1), (0), (1)) b(dj) WHERE NOT (di = 0 AND dj = 0)
)
SELECT i + di AS i, j + dj AS j, sum(share) AS value FROM senders, offsets GROUP BY 1, 2"""

_VALID_POINTS = """valid AS (
  SELECT DISTINCT point_id, features FROM feature_points
  WHERE features IS NOT NULL AND len(features) = 3
    AND len(list_filter(features, lambda x: x IS NULL OR isnan(x))) = 0
), centers AS (
  SELECT features AS c, CAST(row_number() OVER (ORDER BY point_id) - 1 AS INTEGER) AS cluster
  FROM valid ORDER BY point_id LIMIT 3
), d AS (
  SELECT v.point_id, c.cluster,
         (v.features[1]-c.c[1])^2 + (v.features[2]-c.c[2])^2 + (v.features[3]-c.c[3])^2 AS d2
  FROM valid v, centers c
), best AS (
  SELECT point_id, arg_min(cluster, (d2, cluster)) AS cluster, min(d2) AS d2 FROM d GROUP BY point_id
)"""

KMEANS_COST_SQL = f"WITH {_VALID_POINTS} SELECT sum(d2) AS cost FROM best"

KMEANS_ASSIGN_SQL = f"WITH {_VALID_POINTS} SELECT point_id, cluster, sqrt(d2) AS distance FROM best"
