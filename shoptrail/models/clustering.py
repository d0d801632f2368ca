"""Behavioural customer segmentation with k-means."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, count_if, expr, log1p

from shoptrail.functions.events import CART, PAGE_VIEW, PURCHASE, VIEW, is_event_type
from shoptrail.operators.frames import run_concurrently
from shoptrail.sources.scratch import checkpoint

# Maps each user feature column to the event type it counts.
COUNT_FEATURES = {
    "page_views": PAGE_VIEW,
    "product_views": VIEW,
    "add_to_carts": CART,
    "purchases": PURCHASE,
}


def cluster_users(events: DataFrame, clusters: int = 5, starts: int = 3) -> DataFrame:
    """Return each user's COUNT_FEATURES and cluster_id, using k-means on ln(1 + count).

    Many users have identical counts, so the model trains on distinct points weighted by user count.
    It runs `starts` random initializations and keeps the one with the lowest training cost.
    """
    count_exprs = [
        count_if(is_event_type(event_type)).alias(name)
        for name, event_type in COUNT_FEATURES.items()
    ]
    users = checkpoint(events.groupBy("user_id").agg(*count_exprs))
    distinct_features = (
        users.groupBy(*COUNT_FEATURES).count().sortWithinPartitions(*COUNT_FEATURES)
    )
    points = checkpoint(
        distinct_features.select(
            array(*map(log1p, COUNT_FEATURES)).alias("point"), "count"
        )
    )
    distances = array(*map(_squared_distance, _fit_centroids(points, clusters, starts)))
    nearest_cluster = expr("int(array_position(distances, array_min(distances))) - 1")
    with_distances = users.withColumn("distances", distances.cast("array<double>"))
    return with_distances.select(*users.columns, nearest_cluster.alias("cluster_id"))


def _fit_centroids(points: DataFrame, clusters: int, starts: int) -> list[list[float]]:
    """Return sorted centroids. With at most `clusters` points, each point is its own centroid."""
    first_rows = points.take(clusters + 1)
    if len(first_rows) <= clusters:
        return sorted(row.point for row in first_rows)
    training = points.withColumn("features", array_to_vector(col("point")))

    def fit(seed: int) -> KMeansModel:
        params = {
            "initMode": "random",
            "maxIter": 100,
            "tol": 0.005,
            "weightCol": "count",
        }
        return KMeans(k=clusters, seed=seed, **params).fit(training)

    models = run_concurrently(points.sparkSession, fit, range(starts))
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return sorted(centre.tolist() for centre in best_model.clusterCenters())


def _squared_distance(centre: list[float]) -> Column:
    return sum(
        (log1p(name) - value) ** 2 for name, value in zip(COUNT_FEATURES, centre)
    )
