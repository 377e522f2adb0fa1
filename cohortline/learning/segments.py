"""Cluster hosts by listing count, lifetime value (LTV) and reservation count."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    col,
    greatest,
    lit,
    log1p,
    stddev_pop,
    struct,
)

from cohortline.analytics.bookings import aggregate_by_listing
from cohortline.analytics.hosts import get_known_hosts
from cohortline.model import cohorts
from cohortline.model.relations import Model

_FEATURE_COLUMNS = ("listing_count", "total_ltv", "reservation_count")


def build_host_features(model: Model) -> DataFrame:
    """Aggregate each known host's valued listings into a count, predicted LTV and reservations."""
    bookings_df = aggregate_by_listing(model.inputs.reservations)
    listings_df = model.listing_values().join(bookings_df, "listing_id", "left")
    hosts_df = cohorts.host_values(listings_df, ["total_ltv", "reservation_count"])
    features_df = get_known_hosts(model.dim_users, hosts_df).select(
        "user_id", *_FEATURE_COLUMNS
    )
    return features_df.fillna({"reservation_count": 0})


def with_segments(hosts_df: DataFrame, segments: int, seed: int) -> DataFrame:
    """Add a `segment` column using k-means on the log-transformed, standardised features.

    Segments are numbered from 1 in ascending order of predicted LTV.
    """
    if hosts_df.isEmpty():
        return hosts_df.withColumn("segment", lit(1))
    features_df = hosts_df.withColumn(
        "features", array_to_vector(array(*_standardize_features(hosts_df)))
    )
    # The block solver fails when there are fewer distinct points than segments.
    model = KMeans(k=segments, seed=seed, maxIter=100, tol=5e-3, solver="row").fit(
        features_df
    )
    centroid_ltvs = [
        centroid[_FEATURE_COLUMNS.index("total_ltv")]
        for centroid in model.clusterCenters()
    ]
    ranked_clusters = sorted(range(len(centroid_ltvs)), key=centroid_ltvs.__getitem__)
    segment = array_position(lit(ranked_clusters), col("prediction")).cast("int")
    return model.transform(features_df).select(
        *hosts_df.columns, segment.alias("segment")
    )


def _standardize_features(hosts_df: DataFrame) -> list[Column]:
    log_cols = [
        log1p(greatest(col(name).cast("double"), lit(0.0))) for name in _FEATURE_COLUMNS
    ]
    stats_df = hosts_df.agg(
        *(struct(avg(x), stddev_pop(x), F.min(x) < F.max(x)) for x in log_cols)
    )
    return [
        (x - mean) / stddev if has_variance else lit(0.0)
        for x, (mean, stddev, has_variance) in zip(
            log_cols, stats_df.first(), strict=True
        )
    ]
