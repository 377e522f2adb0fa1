"""Queries that train and apply models on an input directory."""

import logging
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from cohortline.analytics.channels import channel_days
from cohortline.domain import FIRST_DAY, LAST_DAY
from cohortline.functions.periods import period_ends
from cohortline.learning import forecast, media_mix, response, segments, user_scores
from cohortline.learning.budget import SPEND_SCALE_BOUNDS, reallocate
from cohortline.learning.projection import project_statuses
from cohortline.model.relations import Model
from cohortline.sources.inputs import read_inputs
from cohortline.storage.warehouse import materialize

log = logging.getLogger(__name__)

MONTH_ENDS = period_ends(FIRST_DAY, LAST_DAY, months=1)


def spend_response_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate signups per $1,000 by paid channel, on the spend date and the following week."""
    model = Model.read(spark, data_dir)
    return response.fit_lag_coefficients(
        channel_days(model.signups, model.inputs.ad_spend)
    )


def signup_forecast(
    spark: SparkSession, data_dir: str, days_ahead: int = 91
) -> DataFrame:
    """Forecast the last quarter's signups from its spend and log the error vs. a naive baseline."""
    model = Model.read(spark, data_dir)
    daily_metrics = materialize(channel_days(model.signups, model.inputs.ad_spend))
    first_day = LAST_DAY - timedelta(days_ahead - 1)
    forecasts = materialize(forecast.forecast_signups(daily_metrics, first_day))
    errors = forecast.squared_errors(forecasts).first()
    level = (
        logging.INFO if errors.forecast_error <= errors.naive_error else logging.WARNING
    )
    log.log(
        level,
        "summed squared error: forecast %.1f, mean of the last four weeks %.1f",
        *errors
    )
    return forecasts.drop("naive_signups")


def media_mix_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate incremental signups and LTV per paid channel, including untagged users."""
    return media_mix.compute_attribution(
        media_mix.fit_media_mix(read_inputs(spark, data_dir))
    )


def budget_reallocation(
    spark: SparkSession,
    data_dir: str,
    budget: float | None = None,
    limits: tuple[float, float] = SPEND_SCALE_BOUNDS,
) -> DataFrame:
    """Optimize the allocation of next year's budget, which defaults to the past year's spend."""
    return reallocate(
        media_mix.fit_media_mix(read_inputs(spark, data_dir)), budget, limits
    )


def host_conversion_model(
    spark: SparkSession,
    data_dir: str,
    first_join: date = date(2025, 1, 1),
    window_days: int = 90,
) -> DataFrame:
    """Return host conversion probabilities and actual outcomes for signups since `first_join`."""
    last_join = LAST_DAY - timedelta(window_days)
    inputs = read_inputs(spark, data_dir)
    return user_scores.predict_host_conversion(
        inputs, first_join, last_join, window_days
    )


def churn_model(
    spark: SparkSession, data_dir: str, cutoff: date = date(2025, 5, 25)
) -> DataFrame:
    """Return one-year churn risk scores and actual outcomes for users as of `cutoff`."""
    return user_scores.predict_churn_risk(read_inputs(spark, data_dir), cutoff)


def host_segments(
    spark: SparkSession, data_dir: str, count: int = 5, seed: int = 0
) -> DataFrame:
    """Cluster hosts into `count` segments by listings, predicted LTV and bookings."""
    host_features = materialize(
        segments.build_host_features(Model.read(spark, data_dir))
    )
    return segments.with_segments(host_features, count, seed)


def status_projection(
    spark: SparkSession, data_dir: str, months_ahead: int = 24
) -> DataFrame:
    """Project current users' statuses forward using the observed monthly transition rates."""
    users = read_inputs(spark, data_dir).users
    return project_statuses(users, MONTH_ENDS[0], MONTH_ENDS[-1], months_ahead)
