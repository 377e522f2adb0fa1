"""Entry points that run each analysis on an input directory."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from cohortline.analytics import (
    attribution,
    bookings,
    campaigns,
    channels,
    hosts,
    lifecycle,
    predictions,
    trends,
)
from cohortline.domain import FIRST_DAY, LAST_DAY
from cohortline.functions.periods import period_ends
from cohortline.model.relations import Model
from cohortline.sources.inputs import read_inputs

QUARTER_ENDS = tuple(period_ends(FIRST_DAY, LAST_DAY, months=3))


def ltv_cac_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute unblended monthly LTV/CAC for each acquisition channel."""
    return attribution.by_channel(Model.read(spark, data_dir).cells)


def ltv_cac_latest_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly LTV/CAC from each listing's latest prediction, and the re-run surplus."""
    model = Model.read(spark, data_dir)
    return attribution.ltv_cac_with_latest_predictions(
        model.dim_users,
        model.listing_origins(),
        model.inputs.predictions,
        model.fct_ad_spend_daily,
    )


def ltv_cac_carry_forward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly LTV/CAC, carrying unmatched spend to the channel's next signup day."""
    model = Model.read(spark, data_dir)
    return attribution.ltv_cac_with_spend_carried_forward(
        model.value_cells, model.fct_ad_spend_daily
    )


def ltv_cac_rolling(
    spark: SparkSession, data_dir: str, window_days: int = 28
) -> DataFrame:
    """Compute daily rolling LTV/CAC over the trailing `window_days`."""
    return trends.rolling(Model.read(spark, data_dir).cells, window_days)


def ltv_cac_point_in_time(
    spark: SparkSession, data_dir: str, closing_days: Sequence[date] = QUARTER_ENDS
) -> DataFrame:
    """Build the monthly cohort table as of each closing day."""
    return trends.ltv_cac_as_of(Model.read(spark, data_dir), closing_days)


def cohort_payback_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each monthly cohort's cumulative LTV by age and flag when it covers CAC."""
    model = Model.read(spark, data_dir)
    listings = model.listing_values("listed_date")
    return trends.build_payback_curve(model.dim_users, model.cost_cells, listings)


def cohort_ltv_projection(
    spark: SparkSession, data_dir: str, closing_day: date = LAST_DAY
) -> DataFrame:
    """Project each monthly cohort's final LTV and LTV/CAC from the growth of older cohorts."""
    model = Model.read(spark, data_dir)
    listings = model.listing_values("listed_date")
    curve = trends.build_payback_curve(
        model.dim_users, model.cost_cells, listings, closing_day
    )
    return trends.project_final_values(curve)


def ltv_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate listings, hosts and predicted LTV by city, by state and overall."""
    return hosts.aggregate_by_location(
        Model.read(spark, data_dir).listing_values("city", "state")
    )


def top_hosts_per_cohort(
    spark: SparkSession, data_dir: str, places: int = 10
) -> DataFrame:
    """Return the top `places` hosts by predicted LTV in each monthly cohort."""
    model = Model.read(spark, data_dir)
    return hosts.rank_top_per_cohort(
        hosts.get_known_hosts(model.dim_users, model.host_values), places
    )


def host_ltv_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the concentration of predicted LTV across exact host deciles."""
    model = Model.read(spark, data_dir)
    return hosts.compute_deciles(
        hosts.get_known_hosts(model.dim_users, model.host_values)
    )


def campaign_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each campaign's active dates, spend, impressions and reported signups."""
    model = Model.read(spark, data_dir)
    return campaigns.summarize_performance(model.inputs.ad_spend, model.dim_users)


def spend_anomalies(
    spark: SparkSession,
    data_dir: str,
    lookback_days: int = 14,
    min_days: int = 5,
    factor: float = 5,
) -> DataFrame:
    """Return campaign days whose spend exceeds `factor` times the campaign's trailing median."""
    ad_spend = read_inputs(spark, data_dir).ad_spend
    return campaigns.detect_anomalies(ad_spend, lookback_days, min_days, factor)


def spend_carryover(
    spark: SparkSession, data_dir: str, daily_rate: float = 0.7
) -> DataFrame:
    """Compute each campaign's daily adstock (decayed cumulative spend)."""
    return campaigns.compute_ad_stock(read_inputs(spark, data_dir).ad_spend, daily_rate)


def spend_signup_lag(
    spark: SparkSession, data_dir: str, max_lag: int = 14
) -> DataFrame:
    """Compute lagged correlations between spend and signups for each paid channel."""
    model = Model.read(spark, data_dir)
    daily = channels.channel_days(model.signups, model.inputs.ad_spend)
    return channels.compute_lag_correlations(daily, max_lag)


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each monthly cohort's active, paused and churned users by month."""
    model = Model.read(spark, data_dir)
    return lifecycle.retention(model.dim_users, model.inputs.users)


def activation_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the signup, listing and booking funnel, with the median days to each stage."""
    model = Model.read(spark, data_dir)
    origins = model.listing_origins("listed_date")
    return lifecycle.build_activation_funnel(
        model.dim_users, origins, model.inputs.reservations
    )


def churn_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute survival curves of time to first churn per channel."""
    model = Model.read(spark, data_dir)
    return lifecycle.survival(model.dim_users, model.inputs.users)


def pick_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first and latest prediction for each listing."""
    return predictions.get_first_and_latest(read_inputs(spark, data_dir).predictions)


def predicted_vs_booked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each LTV model version against actual booked amounts."""
    inputs = read_inputs(spark, data_dir)
    listing_bookings = bookings.aggregate_by_listing(inputs.reservations)
    return predictions.compare_with_bookings(inputs.predictions, listing_bookings)


def prediction_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize LTV changes between a listing's consecutive predictions, by model version pair."""
    return predictions.revisions(read_inputs(spark, data_dir).predictions)


def cohort_bookings_cac(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each monthly cohort's actual bookings with its predicted LTV and CAC."""
    return bookings.aggregate_by_cohort(Model.read(spark, data_dir))


def booked_revenue_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly revenue and backlog from reservations."""
    return bookings.build_revenue_schedule(read_inputs(spark, data_dir).reservations)


def listing_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute occupied days, overlap days and peak concurrent reservations per listing."""
    return bookings.compute_occupancy(read_inputs(spark, data_dir).reservations)


def marketplace_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group users into sub-markets, the connected components of the renter-host graph."""
    model = Model.read(spark, data_dir)
    return bookings.find_sub_markets(model.listing_origins(), model.inputs.reservations)
