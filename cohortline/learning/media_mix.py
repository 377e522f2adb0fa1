"""Media mix model that estimates the incremental effect of each paid channel.

Tag-based attribution overcounts users who would have signed up anyway, and misses users who respond
to ads but arrive untagged. Both biases are estimated from how signups vary with spend over time.
The data is observational, so validate large budget changes with an experiment.
"""

from dataclasses import dataclass
from datetime import date, timedelta
from statistics import pvariance

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, greatest, lit, when, zeroifnull

from cohortline.analytics.channels import channel_days
from cohortline.domain import LAST_DAY, PAID_CHANNELS
from cohortline.functions.measures import MONEY, ratio
from cohortline.functions.text import normalize_name
from cohortline.learning.regression import compute_cross_products
from cohortline.learning.response import (
    CALENDAR_PENALTY,
    LAGS,
    ResponseModel,
    calendar_terms,
    fit_responses,
    with_effects,
)
from cohortline.model.cohorts import CELL_KEY
from cohortline.model.relations import Model
from cohortline.operators.rows import create_small_df, union_by_name
from cohortline.sources.inputs import Inputs
from cohortline.sources.schemas import AD_SPEND, USERS, Source
from cohortline.storage.warehouse import Warehouse, materialize

# Channel label for all users not attributed to a paid channel.
UNTAGGED = "untagged"


@dataclass(frozen=True)
class MediaMix:
    """A fitted media mix model.

    `days` has one row per paid channel and day with `spend`, tagged `signups` and incremental
    tagged signups (`caused`). `channels` has one row per channel with `halo` (untagged signups per
    incremental tagged signup) and `value_per_caused` (predicted LTV of that signup plus its halo).
    """

    days: DataFrame
    channels: DataFrame
    last_day: date


def fit_media_mix(inputs: Inputs) -> MediaMix:
    """Regress tagged signups on spend, then untagged signups on each channel's fitted lift.

    Training covers every day from the first to the last with a signup or paid spend. Channel names
    in both users and ad spend are normalized for case and whitespace.
    """
    model = Model(Inputs(lambda source: _normalize_channels(source, inputs[source])))
    paid_spend = model.fct_ad_spend_daily.filter(col("channel").isin(*PAID_CHANNELS))
    tables = {"cells": _aggregate_signups_by_channel(model), "spend": paid_spend}
    signups, spend = Warehouse(paid_spend.sparkSession).replace_all(tables).values()
    first_day, last_day = _get_date_range(
        signups.select("join_date").union(spend.select("date"))
    )
    spend = spend.withColumnRenamed("total_spend", "spend_amount")
    daily_metrics = materialize(
        channel_days(signups, spend, first_day, last_day, (*PAID_CHANNELS, UNTAGGED))
    )

    responses = fit_responses(
        daily_metrics.filter(col("channel") != UNTAGGED), last_day
    )
    effects = with_effects(daily_metrics, responses)
    halos = _fit_halo_effects(effects, daily_metrics.filter(col("channel") == UNTAGGED))
    ltv_per_signup = _estimate_values_per_signup(signups)

    def build_channel_row(channel: str, response: ResponseModel) -> tuple:
        ltv = ltv_per_signup.get(channel, 0.0) + halos[channel] * ltv_per_signup.get(
            UNTAGGED, 0.0
        )
        return channel, halos[channel], ltv, response.mean_lag, response.r_squared

    channels = create_small_df(
        daily_metrics.sparkSession,
        [
            build_channel_row(channel, response)
            for channel, response in responses.items()
        ],
        "channel string, halo double, value_per_caused double, mean_lag_days double, "
        "r_squared double",
    )
    return MediaMix(effects, channels, last_day)


def compute_attribution(mix: MediaMix) -> DataFrame:
    """Compute incremental signups and LTV per paid channel, alongside its tagged signups."""
    totals = mix.days.groupBy("channel", "exponent").agg(
        F.sum(col("spend").cast(MONEY)).alias("spend"),
        F.sum("signups").alias("tagged_signups"),
        F.sum("lift").alias("caused_tagged_signups"),
    )
    tagged_lift = col("caused_tagged_signups")
    signups = tagged_lift * (1 + col("halo"))
    ltv = tagged_lift * col("value_per_caused")
    return totals.join(broadcast(mix.channels), "channel").select(
        "channel",
        "spend",
        "tagged_signups",
        tagged_lift,
        (tagged_lift * col("halo")).alias("caused_untagged_signups"),
        signups.alias("incremental_signups"),
        ltv.alias("incremental_ltv"),
        ratio("spend", signups).alias("cost_per_incremental_signup"),
        ratio(ltv, "spend").alias("incremental_ltv_per_dollar"),
        col("exponent").alias("spend_elasticity"),
        "mean_lag_days",
        "r_squared",
    )


def _normalize_channels(source: Source, df: DataFrame) -> DataFrame:
    column = {USERS: "acquisition_channel", AD_SPEND: "channel"}.get(source)
    return df.withColumn(column, normalize_name(column)) if column else df


def _get_date_range(dates: DataFrame) -> tuple[date, date]:
    """Return the min and max date, moving the start back if needed to cover the longest lag."""
    (date_column,) = dates.columns
    first_day, last_day = dates.agg(F.min(date_column), F.max(date_column)).first()
    last_day = last_day or LAST_DAY
    return min(first_day or last_day, last_day - timedelta(max(LAGS))), last_day


def _aggregate_signups_by_channel(model: Model) -> DataFrame:
    """Count users and sum LTV and squared LTV per join date and paid channel or `UNTAGGED`."""
    channel = col("acquisition_channel")
    channel_label = when(channel.isin(*PAID_CHANNELS), channel).otherwise(UNTAGGED)
    ltv = zeroifnull("total_ltv").cast("double")
    return (
        model.dim_users.join(model.host_values, "user_id", "left")
        .withColumn("acquisition_channel", channel_label)
        .groupBy(CELL_KEY)
        .agg(
            count("*").alias("user_count"),
            F.sum(ltv).alias("value"),
            F.sum(ltv * ltv).alias("squared_value"),
        )
    )


def _fit_halo_effects(
    effects: DataFrame, untagged_metrics: DataFrame
) -> dict[str, float]:
    lifts = [
        F.sum(when(col("channel") == c, col("lift"))).alias(c) for c in PAID_CHANNELS
    ]
    training_data = (
        union_by_name([effects.select("channel", "date", "lift"), untagged_metrics])
        .groupBy("date")
        .agg(F.sum("signups").alias("signups"), *lifts)
    )
    calendar_features = calendar_terms()
    variables = calendar_features | {
        name: col(name) for name in (*PAID_CHANNELS, "signups")
    }
    penalties = dict.fromkeys(calendar_features, CALENDAR_PENALTY) | dict.fromkeys(
        PAID_CHANNELS, 1.0
    )
    (cross_products,) = compute_cross_products(training_data, [], variables).values()
    return cross_products.fit(
        "signups", penalties, non_negative=PAID_CHANNELS
    ).coefficients


def _estimate_values_per_signup(signups: DataFrame) -> dict[str, float]:
    """Estimate mean LTV per user by channel, shrinking noisier means more toward the global mean.

    Without shrinkage, a single outlier host could determine which channel ranks highest.
    """
    user_count = F.sum("user_count")
    mean = F.sum("value") / user_count
    sampling_variance = (
        greatest(F.sum("squared_value") / user_count - mean * mean, lit(0.0))
        / user_count
    )
    channel_stats = (
        signups.groupBy("acquisition_channel")
        .agg(user_count, mean, sampling_variance)
        .collect()
    )
    if not channel_stats:
        return {}
    _, sizes, means, _ = zip(*channel_stats, strict=True)
    global_mean = sum(
        size * channel_mean for size, channel_mean in zip(sizes, means, strict=True)
    ) / sum(sizes)
    between_var = pvariance(means)
    return {
        channel: (
            global_mean
            + (channel_mean - global_mean) * between_var / (between_var + error_var)
            if between_var
            else channel_mean
        )
        for channel, _, channel_mean, error_var in channel_stats
    }
