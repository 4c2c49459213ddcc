"""Customer segmentation by recency, frequency and monetary value (RFM)."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.sources.scratch import materialize

_RFM_FEATURES = {
    "recency": "days_inactive",
    "frequency": "total_txns",
    "monetary": "lifetime_value_usd",
}


def cluster_customers(
    customer_value_df: DataFrame, num_clusters: int = 5, seed: int = 1
) -> DataFrame:
    """Return the standardised RFM features and k-means cluster of each customer with a known recency.

    Features are log-transformed so that a few very large customers don't form their own clusters.
    """
    log_exprs = (
        f"ln(1 + greatest({column}, 0)) AS {name}"
        for name, column in _RFM_FEATURES.items()
    )
    features_df = materialize(
        customer_value_df.filter("days_inactive IS NOT NULL").selectExpr(
            "customer_id", *log_exprs
        )
    )
    stats_exprs = (
        f"struct(avg({name}), IF(min({name}) < max({name}), stddev_pop({name}), 0))"
        for name in _RFM_FEATURES
    )
    stats = dict(
        zip(_RFM_FEATURES, features_df.selectExpr(*stats_exprs).first(), strict=True)
    )
    scaled_df = features_df.withColumns(
        {
            name: (F.col(name) - mean) / stddev if stddev else F.lit(0.0)
            for name, (mean, stddev) in stats.items()
        }
    )
    if not any(stddev for _, stddev in stats.values()):
        return scaled_df.withColumn("cluster_id", F.lit(0))
    assembled_df = scaled_df.withColumn(
        "features", array_to_vector(F.array(*_RFM_FEATURES))
    )
    model = KMeans(
        k=num_clusters, seed=seed, maxIter=50, tol=5e-3, predictionCol="cluster_id"
    ).fit(assembled_df)
    return model.transform(assembled_df).drop("features")
