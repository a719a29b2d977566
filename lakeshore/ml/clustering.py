"""K-means clustering of trips and its exact silhouette."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CLUSTER_FEATURES = ["trip_distance", "duration", "fare"]


def cluster_trips(df: DataFrame, k: int = 3, seed: int = 1, features: list[str] = CLUSTER_FEATURES,
                  max_iter: int = 200, tol: float = 1e-6) -> tuple[KMeansModel, DataFrame]:
    """Fit k-means on unscaled features; give each row its cluster and the centre of that cluster.

    Iterations run until no centre moves by more than ``tol``, so each row's centre
    is the nearest one and each centre is the mean of its rows; if that takes more
    than ``max_iter`` of them, the fit is done again with twice as many. The reported centre is that mean,
    computed from the final assignment. A row without one of the features belongs
    to no cluster: its cluster and centre are NULL.
    """
    missing = reduce(or_, [F.col(c).isNull() | F.isnan(F.col(c).cast("double")) for c in features])
    assembled = VectorAssembler(inputCols=features, outputCol="features").transform(df.filter(~missing))
    # KMeans persists its own vector instances for the iterations when its input is not cached.
    means = KMeans(k=k, seed=seed, maxIter=max_iter, tol=tol, featuresCol="features", predictionCol="cluster")
    model = means.fit(assembled)
    while model.summary.numIter >= means.getMaxIter():
        means.setMaxIter(2 * means.getMaxIter())
        model = means.fit(assembled)
    assigned = model.transform(assembled).drop("features").withColumn("cluster", F.col("cluster").cast("int"))
    centres = assigned.groupBy("cluster").agg(*[F.avg(c).alias(f"center_{c}") for c in features])
    placed = assigned.join(F.broadcast(centres), "cluster")
    return model, placed.unionByName(df.filter(missing), allowMissingColumns=True)


def silhouette(assigned: DataFrame, features: list[str] = CLUSTER_FEATURES, cluster: str = "cluster") -> DataFrame:
    """Mean silhouette with squared Euclidean distance, exact.

    For a row x, the mean squared distance to the rows of cluster C is
    ``|x|² - 2 x·mean_C + mean_C(|y|²)``; it includes x itself for its own
    cluster. Only k rows of cluster sums reach the driver; the per-row work
    runs on the executors. A row alone in its cluster scores 0; rows without a cluster do not count.
    """
    assigned = assigned.filter(F.col(cluster).isNotNull())
    sq = sum((F.col(c).cast("double") * F.col(c).cast("double") for c in features), F.lit(0.0))
    stats = assigned.groupBy(cluster).agg(
        F.count(F.lit(1)).alias("n"), F.avg(sq).alias("q"),
        *[F.avg(F.col(c).cast("double")).alias(f"m_{i}") for i, c in enumerate(features)]).collect()
    dists = {}
    for s in stats:
        cross = sum((F.col(c).cast("double") * F.lit(s[f"m_{i}"]) for i, c in enumerate(features)), F.lit(0.0))
        dists[s[cluster]] = (sq - F.lit(2.0) * cross + F.lit(s["q"]), s["n"])
    own = None
    for cid, (d, _) in dists.items():
        own = F.when(F.col(cluster) == cid, d) if own is None else own.when(F.col(cluster) == cid, d)
    size = None
    for cid, (_, n) in dists.items():
        size = F.when(F.col(cluster) == cid, F.lit(n)) if size is None else size.when(F.col(cluster) == cid, F.lit(n))
    others = []
    for cid, (d, _) in dists.items():
        others.append(F.when(F.col(cluster) != cid, d))
    nearest_other = F.least(*others) if len(others) > 1 else F.lit(None).cast("double")
    a, b = own, nearest_other
    s = F.when(size <= 1, F.lit(0.0)).otherwise(F.try_divide(b - a, F.greatest(a, b)))
    return assigned.agg(F.lit(len(stats)).cast("int").alias("k"), F.avg(F.coalesce(s, F.lit(0.0))).alias("silhouette"))
