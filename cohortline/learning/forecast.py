"""Signup forecasting from planned spend, and backtesting against actuals."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, greatest, lit, when

from cohortline.learning.response import fit_responses, with_effects

_NAIVE_DAYS = 28


def forecast_signups(daily_metrics: DataFrame, first_day: date) -> DataFrame:
    """Forecast daily signups per channel from `first_day`, using those days' spend as the plan.

    The model is trained only on earlier signups. `naive_signups` is the benchmark forecast: the
    mean of the four weeks before `first_day`.
    """
    responses = fit_responses(daily_metrics, through=first_day - timedelta(1))
    in_lookback = col("date").between(
        first_day - timedelta(_NAIVE_DAYS), first_day - timedelta(1)
    )
    naive_forecast = avg(when(in_lookback, col("signups"))).over(
        Window.partitionBy("channel")
    )
    forecasts = with_effects(daily_metrics, responses).select(
        "channel",
        col("date").alias("forecast_date"),
        col("signups").alias("actual_signups"),
        greatest(col("baseline") + col("lift"), lit(0.0)).alias("forecast_signups"),
        naive_forecast.alias("naive_signups"),
    )
    return forecasts.filter(col("forecast_date") >= first_day)


def squared_errors(forecasts: DataFrame) -> DataFrame:
    """Return one row with the sum of squared errors of the model and naive forecasts."""
    actual = col("actual_signups")
    return forecasts.agg(
        F.sum((col("forecast_signups") - actual) ** 2).alias("forecast_error"),
        F.sum((col("naive_signups") - actual) ** 2).alias("naive_error"),
    )
