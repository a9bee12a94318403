"""Cluster reports into profiles by their finding counts."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, expr

from notespan.analytics.facts import SPAN_COUNTS
from notespan.functions.sql import array
from notespan.operators.current import current_facts
from notespan.sources.scratch import materialize

_FEATURE_COLUMNS = [fact.name for fact in SPAN_COUNTS]
_MAX_KMEANS_ATTEMPTS = 20


def cluster_profiles(
    reports: DataFrame, num_clusters: int = 8, seed: int = 0
) -> DataFrame:
    """Return each current lung report's k-means cluster and distance to the centroid.

    The features are ``ln(1 + matches)`` per category. Fewer than ``num_clusters`` clusters are
    returned only if there are fewer distinct feature vectors.
    """
    feature_exprs = (f"ln(1 + {column}) AS {column}" for column in _FEATURE_COLUMNS)
    features = materialize(
        current_facts(reports, *SPAN_COUNTS).selectExpr("report_sid", *feature_exprs)
    )
    num_clusters = (
        features.select(*_FEATURE_COLUMNS).distinct().limit(num_clusters).count()
    )
    if num_clusters < 2:
        return features.selectExpr("report_sid", "0 AS cluster_no", "0D AS distance")

    assignments = _assign_clusters(features, num_clusters, seed)
    centroid_expr = array(f"avg({column})" for column in _FEATURE_COLUMNS)
    centroids = assignments.groupBy("cluster_no").agg(expr(f"{centroid_expr} AS mean"))
    squared_diffs = (
        f"pow({column} - mean[{i}], 2)" for i, column in enumerate(_FEATURE_COLUMNS)
    )
    return assignments.join(broadcast(centroids), "cluster_no").selectExpr(
        "report_sid", "cluster_no", f"sqrt({' + '.join(squared_diffs)}) AS distance"
    )


def _assign_clusters(features: DataFrame, num_clusters: int, seed: int) -> DataFrame:
    """Run k-means, retrying with a new seed if any cluster is empty."""
    vectors = features.withColumn(
        "features", array_to_vector(F.array(*_FEATURE_COLUMNS))
    )
    kmeans = KMeans(k=num_clusters, predictionCol="cluster_no", maxIter=30, tol=0.02)
    for attempt_seed in range(seed, seed + _MAX_KMEANS_ATTEMPTS):
        summary = kmeans.setSeed(attempt_seed).fit(vectors).summary
        if sum(size > 0 for size in summary.clusterSizes) == num_clusters:
            return summary.predictions
    raise RuntimeError(
        f"No division into {num_clusters} clusters was found in {_MAX_KMEANS_ATTEMPTS} starts."
    )
