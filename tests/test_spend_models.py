"""Tests for the spend models against direct solutions, holdout data and synthetic ground truth."""

import itertools
import math
from datetime import date, datetime, timedelta
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, date_add, lit, unix_date, upper, when

from cohortline import Inputs, Model, read_inputs
from cohortline.analytics.channels import channel_days
from cohortline.audit.repairs import signup_outages
from cohortline.domain import FIRST_DAY, LAST_DAY, PAID_CHANNELS
from cohortline.learning import forecast, media_mix, queries
from cohortline.learning.budget import reallocate
from cohortline.learning.regression import CrossProducts
from cohortline.learning.response import fit_responses
from cohortline.sources.schemas import AD_SPEND, LISTINGS, PREDICTIONS, USERS
from tests import tangled_tables
from tests.support import assert_same_rows, data_dir, fetch_rows

# Ground truth for the synthetic market. Per channel: signups per unit of transformed spend, spend
# exponent, lag in days, untagged signups per incremental tagged signup, and LTV per tagged user.
TRUE_PARAMETERS = {
    "google_search": (4.0, 0.7, 0, 0.0, 900),
    "google_display": (0.0, 1.0, 0, 0.0, 500),
    "facebook": (3.0, 1.0, 2, 0.5, 500),
    "instagram": (4.0, 0.5, 1, 0.0, 300),
    "tiktok": (1.0, 1.0, 4, 0.0, 100),
}


@pytest.fixture(scope="module")
def known_market(
    spark, tmp_path_factory
) -> tuple[media_mix.MediaMix, dict[str, float]]:
    """Return a media mix fitted to synthetic data and the true incremental signups per channel."""
    rng = np.random.default_rng(0)
    days = [
        FIRST_DAY + timedelta(offset)
        for offset in range((LAST_DAY - FIRST_DAY).days + 1)
    ]
    tables = {USERS: [], LISTINGS: [], PREDICTIONS: [], AD_SPEND: []}
    true_lift, untagged = {}, np.full(len(days), 3.0)

    def generate_signups(channel: str, daily_rates: np.ndarray, ltv: int) -> None:
        for day in np.repeat(days, rng.poisson(daily_rates)):
            key = str(len(tables[USERS]))
            dates = {
                "join_date": day,
                "snapshot_date": day,
                "predicted_at": datetime(2026, 1, 1),
            }
            ids = dict.fromkeys(
                ["user_id", "host_user_id", "listing_id", "prediction_id"], key
            )
            row = (
                ids | dates | {"acquisition_channel": channel, "host_ltv": Decimal(ltv)}
            )
            for source in (USERS, LISTINGS, PREDICTIONS):
                tables[source].append(row)

    for channel, (
        coefficient,
        exponent,
        lag_days,
        halo,
        ltv,
    ) in TRUE_PARAMETERS.items():
        spend = np.repeat(rng.integers(0, 4000, len(days) // 5 + 1), 5)[: len(days)]
        lift = np.roll(coefficient * (spend / 1000) ** exponent, lag_days)
        true_lift[channel], untagged = lift.sum() * (1 + halo), untagged + halo * lift
        generate_signups(channel, 1 + lift, ltv)
        tables[AD_SPEND] += [
            {"date": day, "channel": channel, "spend_amount": Decimal(int(amount))}
            for day, amount in zip(days, spend, strict=True)
        ]
    generate_signups("organic", untagged, 400)
    input_dir = tangled_tables.write(tmp_path_factory.mktemp("market"), tables)
    return media_mix.fit_media_mix(read_inputs(spark, input_dir)), true_lift


@pytest.mark.parametrize("seed", range(20))
def test_non_negative_fit_matches_best_feasible_subset(seed):
    rng = np.random.default_rng(seed)
    data = rng.normal(size=(40, 5)) + rng.normal(size=(40, 1))
    products = CrossProducts(list("abcdy"), data.T @ data)
    constrained = products.fit("y", dict.fromkeys("abcd", 0.0), non_negative="bcd")
    subsets = (
        subset for size in range(4) for subset in itertools.combinations("bcd", size)
    )
    fits = [products.fit("y", dict.fromkeys(["a", *subset], 0.0)) for subset in subsets]
    feasible = [
        fit for fit in fits if all(fit.coefficients.get(name, 0) >= 0 for name in "bcd")
    ]
    assert all(constrained.coefficients[name] >= 0 for name in "bcd")
    assert constrained.squared_error == pytest.approx(
        min(fit.squared_error for fit in feasible)
    )


def test_lag_coefficients_match_ridge_regression_solution(spark, folder):
    series = fetch_rows(
        folder,
        """-- uses: channel_days
        SELECT channel, list(spend / 1000 ORDER BY calendar_date),
               list(signups ORDER BY calendar_date)
        FROM channel_days GROUP BY channel""",
    )
    fitted = {
        row[:2]: row[2] for row in queries.spend_response_model(spark, folder).collect()
    }
    assert len(fitted) == 45
    for channel, spend, signups in series:
        lags = [spend[7 - lag : len(spend) - lag] for lag in range(8)]
        design = np.vstack(
            [np.column_stack([np.ones(len(spend) - 7), *lags]), np.eye(9)[1:]]
        )
        expected = np.linalg.lstsq(design, np.array(signups[7:] + [0] * 8))[0]
        terms = ["intercept", *(f"lag_{lag}" for lag in range(8))]
        assert [fitted[channel, term] for term in terms] == pytest.approx(
            expected, abs=1e-9
        )


def test_forecast_is_finite_and_non_negative_for_every_channel_and_day(spark, folder):
    forecasts = queries.signup_forecast(spark, folder).collect()
    actuals_query = """-- uses: channel_days
        SELECT channel, calendar_date, signups FROM channel_days
        WHERE calendar_date > '2026-02-23'"""
    assert_same_rows([row[:3] for row in forecasts], fetch_rows(folder, actuals_query))
    assert all(0 <= row.forecast_signups < math.inf for row in forecasts)


def test_forecast_beats_recent_mean_baseline_without_data_leakage(spark, warehouse):
    model = Model.read(spark, data_dir("sf0.1"))
    cutoff = date(2026, 2, 24)
    df = warehouse.replace("days", channel_days(model.signups, model.inputs.ad_spend))
    forecasts = forecast.forecast_signups(df, cutoff)
    errors = forecast.squared_errors(forecasts).first()
    assert errors.forecast_error < 0.8 * errors.naive_error

    masked_df = df.withColumn(
        "signups", when(df.date < cutoff, df.signups).otherwise(0)
    )
    masked_forecasts = forecast.forecast_signups(masked_df, cutoff)
    assert_same_rows(
        masked_forecasts.drop("actual_signups"), forecasts.drop("actual_signups")
    )


def test_attribution_recovers_true_channel_effects(known_market):
    mix, true_lift = known_market
    actual = {row.channel: row for row in media_mix.compute_attribution(mix).collect()}
    for channel in PAID_CHANNELS:
        assert actual[channel].incremental_signups == pytest.approx(
            true_lift[channel], 0.2, abs=700
        )
    facebook = actual["facebook"]
    display = actual["google_display"]
    halo = facebook.caused_untagged_signups / facebook.caused_tagged_signups
    assert halo == pytest.approx(0.5, abs=0.08)
    assert facebook.mean_lag_days == pytest.approx(2, abs=0.3)
    assert display.caused_tagged_signups < 0.2 * display.tagged_signups
    assert actual["instagram"].spend_elasticity < facebook.spend_elasticity


def test_reallocation_preserves_budget_and_maximizes_ltv(known_market):
    plan = reallocate(known_market[0]).toPandas()
    assert len(plan) == 60
    assert (plan.month.min(), plan.month.max()) == (date(2026, 6, 1), date(2027, 5, 1))
    assert plan.recommended_spend.sum() == plan.current_spend.sum()
    assert plan.expected_gain.sum() > 0.2 * plan.current_ltv.sum()

    scale = (plan.recommended_spend / plan.current_spend).astype(float).round(4)
    assert scale.between(0.5, 2).all()
    assert set(scale[plan.channel == "google_display"]) == {0.5}
    assert set(scale[plan.channel == "facebook"]) == {2}
    assert list(plan.limit_reached) == [
        {0.5: "floor", 2: "ceiling"}.get(ratio) for ratio in scale
    ]
    # At the optimum, no shift of spend within the limits yields a higher marginal return.
    marginal_ltv = plan.marginal_ltv_per_dollar
    assert marginal_ltv[scale < 2].max() <= 1.03 * marginal_ltv[scale > 0.5].min()


def test_explicit_budget_is_allocated_exactly(known_market):
    plan = reallocate(known_market[0], budget=3_000_000.01)
    assert plan.agg(F.sum("recommended_spend")).first()[0] == Decimal("3000000.01")


@pytest.mark.parametrize("multiple", ["0", "0.1", "1", "5"])
def test_multiple_of_past_spend_is_allocated_exactly(known_market, multiple):
    past_spend = reallocate(known_market[0]).agg(F.sum("current_spend")).first()[0]
    plan = reallocate(
        known_market[0], budget=past_spend * Decimal(multiple), limits=(0.8, 1.5)
    )
    assert plan.agg(F.sum("recommended_spend")).first()[0] == past_spend * Decimal(
        multiple
    )


def test_infeasible_limits_are_rejected(known_market):
    with pytest.raises(ValueError, match="limits must be"):
        reallocate(known_market[0], limits=(1.1, 2))


def test_forecast_lift_from_spend_spike_matches_response_curve(known_market):
    df = known_market[0].days.select("channel", "date", "spend", "signups")
    df, cutoff = df.where("channel = 'facebook'"), date(2026, 2, 24)
    response = fit_responses(df, cutoff - timedelta(1))["facebook"]

    def forecast_total_signups(spend: float) -> float:
        planned_spend = when(col("date") == date(2026, 4, 1), spend).otherwise(
            col("spend")
        )
        forecasts = forecast.forecast_signups(
            df.withColumn("spend", planned_spend), cutoff
        )
        return forecasts.agg(F.sum("forecast_signups")).first()[0]

    lift = sum(response.lag_weights) * 50**response.exponent
    assert forecast_total_signups(50_000) - forecast_total_signups(0) == pytest.approx(
        lift
    )
    assert lift == pytest.approx(3.0 * 50, rel=0.1)


def test_response_curve_is_robust_to_spend_outliers(known_market):
    df = known_market[0].days.select("channel", "date", "spend", "signups")
    spend_with_outliers = when(unix_date("date") % 300 == 0, 60_000.0).otherwise(
        col("spend")
    )
    response = fit_responses(df.withColumn("spend", spend_with_outliers), LAST_DAY)[
        "facebook"
    ]
    assert (response.exponent, sum(response.lag_weights)) == pytest.approx(
        (1, 3.0), rel=0.1
    )


def test_shifted_dates_and_unnormalized_channels_do_not_drop_spend(spark):
    inputs = read_inputs(spark, data_dir("sf0.01"))

    def map_columns(func) -> Inputs:
        def load_source(source):
            columns = inputs[source].dtypes
            return inputs[source].select(
                *(func(*column).alias(column[0]) for column in columns)
            )

        return Inputs(load_source)

    def pad_and_uppercase_channel(name: str, _: str):
        return concat(lit(" "), upper(name)) if "channel" in name else col(name)

    def shift_date(name: str, dtype: str):
        return date_add(name, 364) if dtype == "date" else col(name)

    def get_outages(dataset: Inputs):
        return signup_outages(Model(dataset).signups, dataset.ad_spend)

    base_df, unnormalized_df, shifted_df = (
        media_mix.compute_attribution(media_mix.fit_media_mix(dataset))
        for dataset in (
            inputs,
            map_columns(pad_and_uppercase_channel),
            map_columns(shift_date),
        )
    )
    assert_same_rows(unnormalized_df, base_df)
    assert_same_rows(
        shifted_df.select(base_df.columns[:3]), base_df.select(base_df.columns[:3])
    )
    expected = get_outages(inputs).select(
        *(shift_date(*column) for column in get_outages(inputs).dtypes)
    )
    assert_same_rows(get_outages(map_columns(shift_date)), expected)


def test_attribution_and_reallocation_are_valid_for_each_dataset(spark, folder):
    channels = queries.media_mix_attribution(spark, folder).collect()
    assert sorted(row.channel for row in channels) == sorted(PAID_CHANNELS)
    assert all(0 <= row.incremental_signups < math.inf for row in channels)
    plan = queries.budget_reallocation(spark, folder).toPandas()
    assert plan.recommended_spend.sum() == plan.current_spend.sum()
    assert plan.expected_gain.sum() >= -1e-9 * abs(plan.current_ltv).sum()
