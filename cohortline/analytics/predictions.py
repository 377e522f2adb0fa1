"""Deduplication and evaluation of LTV model predictions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    struct,
    year,
    zeroifnull,
)

from cohortline.functions.measures import correlation, money_total
from cohortline.operators.ordering import with_previous_value

_TIME_ORDER = ("predicted_at", "prediction_id")


def first_prediction(*columns: str) -> Column:
    """Aggregate to the group's earliest prediction as a struct, preferring non-null timestamps."""
    return F.min(struct(isnull("predicted_at").alias("rank"), *_TIME_ORDER, *columns))


def latest_prediction(*columns: str) -> Column:
    """Aggregate to the group's latest prediction as a struct, preferring non-null timestamps."""
    return F.max(
        struct(isnotnull("predicted_at").alias("rank"), *_TIME_ORDER, *columns)
    )


def get_first_and_latest(predictions: DataFrame) -> DataFrame:
    """Return each listing's first and latest prediction as two rows, labelled by `pick`."""
    value_cols = ("host_ltv", "model_version")
    by_listing = predictions.filter(isnotnull("listing_id")).groupBy("listing_id")
    first_and_latest = by_listing.agg(
        first_prediction(*value_cols).alias("first"),
        latest_prediction(*value_cols).alias("latest"),
    )
    unpivoted = first_and_latest.unpivot(
        "listing_id", ["first", "latest"], "pick", "chosen"
    )
    output_cols = [
        f"chosen.{name}" for name in ("prediction_id", *value_cols, "predicted_at")
    ]
    return unpivoted.select("listing_id", "pick", *output_cols)


def compare_with_bookings(
    predictions: DataFrame, listing_bookings: DataFrame
) -> DataFrame:
    """Compare listings' first predictions with their booked amounts, by model version and year."""
    first_predictions = (
        predictions.filter(isnotnull("listing_id"))
        .groupBy("listing_id")
        .agg(first_prediction("host_ltv", "model_version").alias("first"))
        .select("listing_id", "first.*")
        .filter(isnotnull("host_ltv"))
    )
    booked_amount = zeroifnull("booked_amount")
    return (
        first_predictions.join(listing_bookings, "listing_id", "left")
        .groupBy("model_version", year("predicted_at").alias("predicted_year"))
        .agg(
            count("*").alias("listing_count"),
            count_if(isnull("reservation_count")).alias("unbooked_listings"),
            count_if(booked_amount > col("host_ltv")).alias("exceeded_listings"),
            money_total("host_ltv").alias("predicted_ltv"),
            money_total(booked_amount).alias("booked_amount"),
            correlation("host_ltv", booked_amount).alias("correlation"),
        )
    )


def revisions(predictions: DataFrame) -> DataFrame:
    """Summarize LTV changes between a listing's consecutive predictions, by model version pair."""
    valid_predictions = predictions.dropna(
        subset=["listing_id", "host_ltv", "predicted_at"]
    ).select(
        "listing_id", *_TIME_ORDER, struct("host_ltv", "model_version").alias("current")
    )
    with_previous = with_previous_value(
        valid_predictions, "listing_id", _TIME_ORDER, "current"
    )
    change = col("current.host_ltv") - col("previous.host_ltv")
    return (
        with_previous.filter(isnotnull("previous"))
        .groupBy(
            col("previous.model_version").alias("from_version"),
            col("current.model_version").alias("to_version"),
        )
        .agg(
            count("*").alias("revisions"),
            count_if(change > 0).alias("raised"),
            count_if(change < 0).alias("lowered"),
            money_total(change).alias("net_change"),
            money_total(F.abs(change)).alias("absolute_change"),
        )
    )
