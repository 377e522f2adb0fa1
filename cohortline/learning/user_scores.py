"""Predict host conversion and churn for users.

All features are computed as of the prediction date to prevent data leakage.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, datediff, exists, lead, when

from cohortline.learning.scoring import fit_scorecard
from cohortline.model.tables import SIGNUP_COLUMNS, listing_origins, select_signup_rows
from cohortline.operators.picks import first_per_key, ascending_nulls_last
from cohortline.operators.rows import union_by_name
from cohortline.operators.snapshots import snapshots_as_of_dates
from cohortline.sources.inputs import Inputs
from cohortline.storage.warehouse import materialize

_SIGNUP_FEATURES = ("named_channel", "state")
_MILESTONES = ("has_paused", "has_churned", "has_hosted", "has_rented")


def predict_host_conversion(
    inputs: Inputs, min_join_date: date, max_join_date: date, window_days: int
) -> DataFrame:
    """Predict the probability of listing within `window_days` for users in the join date range.

    The model is trained on users whose conversion window closed before `min_join_date`.
    """
    listing_dates_df = (
        listing_origins(inputs.listings, "host_user_id", "listed_date")
        .groupBy(col("host_user_id").alias("user_id"))
        .agg(collect_set("listed_date").alias("listing_days"))
    )
    listed_in_window = exists(
        "listing_days", lambda day: datediff(day, "join_date").between(0, window_days)
    )
    labelled_df = (
        _get_signups(inputs)
        .join(listing_dates_df, "user_id", "left")
        .select(
            "user_id",
            "join_date",
            *_SIGNUP_FEATURES,
            listed_in_window.eqNullSafe(True).alias("converted"),
        )
    )
    examples_df = materialize(labelled_df)
    join_date = col("join_date")
    train_df = examples_df.filter(join_date < min_join_date - timedelta(window_days))
    scorecard = fit_scorecard(train_df, _SIGNUP_FEATURES, "converted")
    cohort_df = examples_df.filter(join_date.between(min_join_date, max_join_date))
    return scorecard.scored(cohort_df).select("user_id", "converted", "probability")


def predict_churn_risk(
    inputs: Inputs, cutoff: date, horizon_days: int = 365, training_periods: int = 2
) -> DataFrame:
    """Predict the risk that users active or paused on `cutoff` are churned `horizon_days` later.

    The model is trained on earlier cutoffs whose outcomes are already known by `cutoff`.
    """
    as_of_dates = [
        cutoff + timedelta(horizon_days * step) for step in range(-training_periods, 2)
    ]
    as_of_date = col("as_of_date")
    next_status = lead("status").over(Window.partitionBy("user_id").orderBy(as_of_date))
    labelled_df = (
        snapshots_as_of_dates(inputs.users, "user_id", as_of_dates, ["status"])
        .withColumn("churned", next_status.eqNullSafe("churned"))
        .filter(col("status").isin("active", "paused") & (as_of_date <= cutoff))
        .join(_get_signups(inputs), "user_id")
        .filter(col("join_date") <= as_of_date)
        .join(_get_milestone_dates(inputs), "user_id", "left")
        .withColumns(
            {name: (col(name) <= as_of_date).eqNullSafe(True) for name in _MILESTONES}
        )
        .withColumn("is_new", datediff(as_of_date, "join_date") < 180)
    )
    feature_cols = ("status", "is_new", *_SIGNUP_FEATURES, *_MILESTONES)
    examples_df = materialize(
        labelled_df.select("user_id", as_of_date, *feature_cols, "churned")
    )
    scorecard = fit_scorecard(
        examples_df.filter(as_of_date < cutoff), feature_cols, "churned"
    )
    return scorecard.scored(examples_df.filter(as_of_date == cutoff)).select(
        "user_id", "churned", "probability"
    )


def _get_signups(inputs: Inputs) -> DataFrame:
    """Return one signup per dimension user; `named_channel` distinguishes referral from organic."""
    sort_order = ascending_nulls_last([*SIGNUP_COLUMNS, "named_channel"])
    return first_per_key(select_signup_rows(inputs.users), ["user_id"], sort_order)


def _get_milestone_dates(inputs: Inputs) -> DataFrame:
    """Return the dates on which each user first paused, churned, hosted and rented."""

    def get_status_date(status: str) -> Column:
        return when(col("status") == status, col("snapshot_date")).alias(
            f"has_{status}"
        )

    inactive_df = inputs.users.filter(col("status").isin("paused", "churned"))
    event_dfs = [
        inactive_df.select(
            "user_id", get_status_date("paused"), get_status_date("churned")
        ),
        inputs.listings.select("host_user_id", "snapshot_date").toDF(
            "user_id", "has_hosted"
        ),
        inputs.reservations.select(
            "user_id", col("reservation_date").alias("has_rented")
        ),
    ]
    return (
        union_by_name(event_dfs)
        .groupBy("user_id")
        .agg(*(F.min(name).alias(name) for name in _MILESTONES))
    )
