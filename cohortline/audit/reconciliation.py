"""Reconcile the spend, LTV and signups that are excluded from the cohort tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnotnull, isnull, lit, when

from cohortline.functions.measures import count_total, money_total
from cohortline.functions.periods import month_start
from cohortline.model.cohorts import get_paid_cells, roll_up
from cohortline.model.tables import is_signup_row
from cohortline.operators.rows import union_by_name, pad_with_labels

OUTCOMES = ("no_listing", "no_host", "unknown_host", "no_join_day_row", "reported")


def spend(users: DataFrame, daily_spend: DataFrame) -> DataFrame:
    """Sum spend per month and channel, split by whether it is attributed to a cohort."""
    joined = daily_spend.join(get_paid_cells(users), ["date", "channel"], "left")
    is_attributed = isnotnull("user_count")
    amount = col("total_spend")
    return joined.groupBy(month_start("date").alias("spend_month"), "channel").agg(
        money_total(when(is_attributed, amount)).alias("attributed_spend"),
        money_total(when(~is_attributed, amount)).alias("unattributed_spend"),
        money_total(amount).alias("total_spend"),
    )


def value(
    predictions: DataFrame, origins: DataFrame, user_snapshots: DataFrame
) -> DataFrame:
    """Sum predicted LTV by outcome: reported, or the first reason it is excluded."""
    per_listing = predictions.groupBy("listing_id").agg(
        count("*").alias("prediction_count"),
        isnotnull("listing_id").cast("bigint").alias("listing_count"),
        F.sum("host_ltv").alias("total_ltv"),
    )
    joined = per_listing.join(
        origins.withColumn("listed", lit(True)), "listing_id", "left"
    )
    per_host = roll_up(joined, col("host_user_id").alias("user_id"), "listed")
    known_users = user_snapshots.groupBy("user_id").agg(
        (count_if(is_signup_row()) > 0).alias("signed_up")
    )
    outcome = (
        when(isnull("listed"), "no_listing")
        .when(isnull("user_id"), "no_host")
        .when(isnull("signed_up"), "unknown_host")
        .when(~col("signed_up"), "no_join_day_row")
        .otherwise("reported")
    )
    classified = per_host.join(known_users, "user_id", "left").withColumn(
        "outcome", outcome
    )
    return roll_up(pad_with_labels(classified, "outcome", OUTCOMES), "outcome")


def signups(users: DataFrame, ad_spend: DataFrame) -> DataFrame:
    """Compare signups reported by ad platforms with actual signups, per day and channel."""
    reported = ad_spend.select("date", "channel", "attributed_signups")
    return (
        union_by_name(
            [reported.dropna(subset=["date", "channel"]), get_paid_cells(users)]
        )
        .groupBy("date", "channel")
        .agg(
            count_total("attributed_signups").alias("reported_signups"),
            count_total("user_count").alias("actual_signups"),
        )
        .withColumn("gap", col("reported_signups") - col("actual_signups"))
    )
