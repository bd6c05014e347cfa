"""Buyer segmentation."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count_if,
    greatest,
    lit,
    log1p,
    stddev_pop,
)

from tillhouse.functions.events import has, is_purchase, is_view, purchase_revenue
from tillhouse.sources.scratch import materialize


def segment_buyers(
    events: DataFrame, num_segments: int = 5, seed: int = 1
) -> DataFrame:
    """Assign each buyer a zero-based ``segment`` using k-means on views, purchases and total spend.

    Features are log-transformed and standardised so that neither outlier accounts nor the currency scale
    dominates the distances.
    """
    buyers_df = materialize(
        events.filter(has("user_id") & (is_view() | is_purchase()))
        .groupBy("user_id")
        .agg(
            count_if(is_view()).alias("views"),
            count_if(is_purchase()).alias("purchases"),
            purchase_revenue().alias("total_spend"),
        )
        .filter(col("purchases") > 0)
        .sortWithinPartitions("user_id")
    )
    log_features = [
        log1p(greatest(name, lit(0))) for name in ("views", "purchases", "total_spend")
    ]
    stats = buyers_df.agg(
        *(array(avg(feature), stddev_pop(feature)) for feature in log_features)
    ).first()
    scaled_features = [
        (feature - mean) / stddev
        for feature, (mean, stddev) in zip(log_features, stats)
        if stddev
    ]
    if not scaled_features:
        return buyers_df.withColumn("segment", lit(0))
    features_df = buyers_df.withColumn(
        "features", array_to_vector(array(*scaled_features))
    )
    model = KMeans(
        k=num_segments, seed=seed, tol=0.01, maxIter=30, predictionCol="segment"
    ).fit(features_df)
    return model.transform(features_df).drop("features")
