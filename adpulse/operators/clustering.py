"""K-means clustering on ``array<double>`` feature columns.

Fitting uses Spark MLlib's distributed k-means; the vector type appears only
at the MLlib call.  Assigning points to given centres and the cost are plain
array expressions, so they run inside code generation with the ``k``
centres embedded in the plan as literals.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def valid_points(points: DataFrame, dims: int = 3, id_col: str = "point_id",
                 features: str = "features") -> DataFrame:
    """One row per id whose features are present, of length ``dims`` and
    free of null and NaN elements."""
    ok = (
        F.col(features).isNotNull()
        & (F.size(features) == dims)
        & F.forall(features, lambda x: x.isNotNull() & ~F.isnan(x))
    )
    return points.where(ok).select(id_col, features).dropDuplicates([id_col])


def _literal_vectors(centers: Sequence[Sequence[float]]) -> Column:
    return F.array(*[F.array(*[F.lit(float(x)) for x in c]) for c in centers])


def _squared_distance(features: Column, center: Column) -> Column:
    diffs = F.zip_with(features, center, lambda x, y: (x - y) * (x - y))
    return F.aggregate(diffs, F.lit(0.0), lambda acc, x: acc + x)


def nearest_center(features: Column, centers: Sequence[Sequence[float]]) -> Column:
    """Struct ``(d2, cluster)`` of the nearest centre; ties go to the lower id."""
    cands = [
        F.struct(_squared_distance(features, F.array(*[F.lit(float(x)) for x in c])).alias("d2"),
                 F.lit(k).alias("cluster"))
        for k, c in enumerate(centers)
    ]
    return F.array_min(F.array(*cands))


def kmeans_assign(points: DataFrame, centers: Sequence[Sequence[float]],
                  id_col: str = "point_id", features: str = "features") -> DataFrame:
    """Nearest given centre and Euclidean distance for every point."""
    near = nearest_center(F.col(features), centers)
    return points.select(
        id_col, near["cluster"].cast("int").alias("cluster"), F.sqrt(near["d2"]).alias("distance")
    )


def kmeans_cost(points: DataFrame, centers: Sequence[Sequence[float]],
                features: str = "features") -> DataFrame:
    """Sum of squared distances to the nearest centre (one row)."""
    near = nearest_center(F.col(features), centers)
    return points.agg(F.sum(near["d2"]).alias("cost"))


def kmeans_fit(points: DataFrame, k: int = 3, max_iter: int = 20, seed: int = 42,
               features: str = "features", init_steps: int = 5):
    """Fit Euclidean k-means on unscaled features; returns the MLlib model.

    Seeding is k-means|| with ``init_steps`` rounds (5, as the method's
    authors suggest; MLlib's default of 2 can leave two seeds in one blob,
    from where Lloyd iterations do not recover within ``max_iter``).
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.functions import array_to_vector

    vectors = points.select(array_to_vector(features).alias("_vec"))
    model = KMeans(k=k, maxIter=max_iter, seed=seed, featuresCol="_vec", initSteps=init_steps,
                   distanceMeasure="euclidean").fit(vectors)
    return model


def model_centers(model) -> list[list[float]]:
    return [list(map(float, c)) for c in model.clusterCenters()]


def kmeans_label(points: DataFrame, centers: Sequence[Sequence[float]],
                 id_col: str = "point_id", features: str = "features") -> DataFrame:
    """Each point with its cluster and that cluster's centre coordinates."""
    near = nearest_center(F.col(features), centers)
    cluster = near["cluster"].cast("int")
    return points.select(
        id_col,
        cluster.alias("cluster"),
        F.element_at(_literal_vectors(centers), cluster + 1).alias("center"),
    )


def centers_table(spark, centers: Sequence[Sequence[float]]) -> DataFrame:
    """Centres as rows of ``(cluster, dim, value)``; ``k * dims`` rows."""
    rows = [(k, d, float(v)) for k, c in enumerate(centers) for d, v in enumerate(c)]
    return spark.createDataFrame(rows, "cluster int, dim int, value double")
