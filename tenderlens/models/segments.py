"""Vendor segmentation by bid count, win rate and rejection rate."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenderlens.analytics.vendors import scorecard
from tenderlens.workspace import materialize

_PROFILE_FEATURES = ("bids", "win_rate", "rejection_rate")


def segment_vendors(
    records: DataFrame, num_segments: int = 5, seed: int = 1
) -> DataFrame:
    """Return each vendor's profile and ``segment``, numbered from least to most active.

    Segments are k-means clusters of the standardised log bid count, win rate and rejection rate.
    Many vendors share a profile, so the model is fitted on distinct profiles weighted by count.
    """
    rejection_rate = (F.col("rejections") / F.col("bids")).alias("rejection_rate")
    vendors = scorecard(records).select(
        "vendor_name", "bids", "win_rate", rejection_rate
    )
    vendors = materialize(vendors)
    if vendors.isEmpty():
        return vendors.withColumn("segment", F.lit(0))

    feature_vector = array_to_vector(
        F.array(F.ln("bids"), "win_rate", "rejection_rate")
    )
    vendor_features = vendors.withColumn("point", feature_vector)
    scaler = StandardScaler(inputCol="point", outputCol="features", withMean=True).fit(
        vendor_features
    )
    profiles = (
        vendors.groupBy(*_PROFILE_FEATURES).count().withColumn("point", feature_vector)
    )
    # Only the row solver handles fewer profiles than segments.
    kmeans = KMeans(
        k=num_segments, seed=seed, maxIter=100, weightCol="count", solver="row"
    )
    model = kmeans.fit(
        materialize(scaler.transform(profiles).sortWithinPartitions(*_PROFILE_FEATURES))
    )

    centroids = [tuple(centroid) for centroid in model.clusterCenters()]
    segment_ids = F.lit([sorted(centroids).index(centroid) for centroid in centroids])
    clustered = model.transform(scaler.transform(vendor_features))
    return clustered.select(
        *vendors.columns, F.get(segment_ids, "prediction").alias("segment")
    )


def segment_profiles(segmented: DataFrame) -> DataFrame:
    """Return the vendor count and mean profile features for each segment."""
    means = [F.avg(name).alias(f"mean_{name}") for name in _PROFILE_FEATURES]
    return segmented.groupBy("segment").agg(F.count("*").alias("vendors"), *means)
