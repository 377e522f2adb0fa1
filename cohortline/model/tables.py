"""The user dimension and the two fact tables."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from cohortline.domain import UNPAID_CHANNELS
from cohortline.functions.measures import money_sum
from cohortline.model.staging import stage_source
from cohortline.operators.joins import lookup_join
from cohortline.operators.picks import (
    get_tiebreak_columns,
    first_per_key,
    ascending_nulls_last,
)
from cohortline.sources.schemas import USERS

# Columns taken from a user's signup snapshot and a listing's earliest snapshot, in tiebreak order.
SIGNUP_COLUMNS = ("join_date", "acquisition_channel", "state")
ORIGIN_COLUMNS = ("host_user_id", "listed_date", "city", "state")
ORIGIN_ORDER = ("snapshot_date", *ORIGIN_COLUMNS)


def is_signup_row() -> Column:
    """Return a predicate matching user snapshots taken on the user's signup date."""
    return col("snapshot_date") == col("join_date")


def select_signup_rows(
    user_snapshots_df: DataFrame, unpaid_channels: Sequence[str] = UNPAID_CHANNELS
) -> DataFrame:
    """The snapshots taken on their join day, with `acquisition_channel` null unless it is paid.

    `unpaid` is a case-sensitive deny-list: any other spelling counts as paid. `named_channel`
    keeps the staged value.
    """
    staged_df = stage_source(USERS, user_snapshots_df.filter(is_signup_row()))
    channel = col("acquisition_channel")
    return staged_df.select(
        "user_id",
        "join_date",
        when(~channel.isin(*unpaid_channels), channel).alias("acquisition_channel"),
        "state",
        channel.alias("named_channel"),
    )


def dim_users(
    user_snapshots_df: DataFrame, unpaid_channels: Sequence[str] = UNPAID_CHANNELS
) -> DataFrame:
    """Return one row per user as of the signup date, excluding users with no snapshot that day."""
    signups_df = select_signup_rows(user_snapshots_df, unpaid_channels).select(
        "user_id", *SIGNUP_COLUMNS
    )
    return first_per_key(signups_df, ["user_id"], ascending_nulls_last(SIGNUP_COLUMNS))


def listing_origins(listing_snapshots_df: DataFrame, *columns: str) -> DataFrame:
    """Return one row per listing with `columns` from its earliest snapshot, regardless of status.

    Snapshots with a null date sort last but remain eligible. These columns rarely change, so the
    history is first hash-aggregated to their few distinct combinations, and only those are sorted.
    """
    date_col, *attributes = sort_cols = get_tiebreak_columns(ORIGIN_ORDER, columns)
    versions_df = listing_snapshots_df.groupBy("listing_id", *attributes).agg(
        F.min(date_col).alias(date_col)
    )
    earliest_df = first_per_key(
        versions_df, ["listing_id"], ascending_nulls_last(sort_cols)
    )
    return earliest_df.select("listing_id", *columns)


def fct_listing_ltv(
    listing_snapshots_df: DataFrame, predictions_df: DataFrame
) -> DataFrame:
    """Return one row per prediction for a known listing, with its original host and location.

    Predictions are not deduplicated: a re-run adds a row.
    """
    ltv_df = predictions_df.select("listing_id", "host_ltv", "model_version")
    origins_df = listing_origins(listing_snapshots_df, *ORIGIN_COLUMNS)
    matched_df = lookup_join(ltv_df, origins_df, ["listing_id"])
    return matched_df.select("listing_id", *ORIGIN_COLUMNS, "host_ltv", "model_version")


def fct_ad_spend_daily(ad_spend_df: DataFrame) -> DataFrame:
    """Sum spend and impressions per day and channel across campaigns. Supports streaming input."""
    return ad_spend_df.groupBy("date", "channel").agg(
        money_sum("spend_amount").alias("total_spend"),
        F.sum("impressions").alias("total_impressions"),
    )
