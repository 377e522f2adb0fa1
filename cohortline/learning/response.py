"""Model the response of signups to spend for each paid channel.

The `daily_df` input has one row per channel and calendar day, with `spend` and `signups` columns.
"""

import math
from collections import defaultdict
from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date
from operator import attrgetter

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    cos,
    datediff,
    explode,
    greatest,
    least,
    lit,
    median,
    percentile,
    sin,
    sqrt,
    weekday,
    when,
)

from cohortline.domain import FIRST_DAY
from cohortline.learning.regression import CrossProducts, compute_cross_products
from cohortline.operators.rows import create_small_df

LAGS = range(8)
_LAG_TERMS = [f"lag_{lag}" for lag in LAGS]

# Candidate spend exponents: 1 is linear, and smaller values model diminishing returns.
EXPONENTS = (1.0, 0.85, 0.7, 0.5)

# Minimal regularisation to stabilise calendar terms that are collinear over a short history.
CALENDAR_PENALTY = 1e-3

# Days with residuals above this many robust standard deviations are downweighted in the next fit.
_OUTLIER_SIGMAS = 4.0
_REFITS = 2
# Converts median absolute deviation to standard deviation for normally distributed errors.
_MAD_TO_STDDEV = 1.4826


@dataclass(frozen=True)
class ResponseModel:
    """Model of one channel's daily signups: a calendar baseline plus weighted lags of `push`.

    `push` is daily spend, in thousands, raised to `exponent`. It is zero on days with net refunds.
    """

    baseline: dict[str, float]
    exponent: float
    lag_weights: list[float]
    r_squared: float

    @property
    def mean_lag(self) -> float | None:
        """The average number of days between spend and the resulting signups."""
        total = sum(self.lag_weights)
        return (
            sum(lag * self.lag_weights[lag] for lag in LAGS) / total if total else None
        )


def fit_lag_coefficients(daily_df: DataFrame, penalty: float = 1.0) -> DataFrame:
    """Estimate signups per thousand dollars spent 0 to 7 days earlier, using ridge regression.

    The first week is only used to populate the lags, and the intercept is not penalised.
    """
    lag_cols = _lag_columns(col("spend") / 1000)
    variables = {"intercept": lit(1)} | {
        name: col(name) for name in [*lag_cols, "signups"]
    }
    penalties = {"intercept": 0.0} | dict.fromkeys(lag_cols, penalty)
    products_by_channel = compute_cross_products(
        daily_df.withColumns(lag_cols).dropna(), ["channel"], variables
    )
    terms = [
        (channel, term, coefficient)
        for (channel,), products in products_by_channel.items()
        for term, coefficient in products.fit("signups", penalties).coefficients.items()
    ]
    return create_small_df(
        daily_df.sparkSession, terms, "channel string, term string, coefficient double"
    )


def fit_responses(daily_df: DataFrame, through: date) -> dict[str, ResponseModel]:
    """Fit each channel on its signups up to `through`, choosing the best-fitting exponent.

    Controls for trend, seasonality and weekday so that underlying demand, which budgets follow,
    is not attributed to spend. Spend coefficients are non-negative. Spend spikes that produced no
    signups are not clipped; the model is refitted with large-residual days downweighted instead.
    """
    train_df = daily_df.filter(col("date") <= through)
    models = _fit_weighted(train_df.withColumn("weight", _initial_weight()))
    for _ in range(_REFITS):
        models = _fit_weighted(
            with_effects(train_df, models).withColumn("weight", _robust_weight())
        )
    return models


def with_effects(daily_df: DataFrame, models: Mapping[str, ResponseModel]) -> DataFrame:
    """Add three expected-signup columns, keeping only channels that have a fitted model.

    `baseline` counts signups expected without spend, `lift` counts that day's signups due to recent
    spend, and `caused` counts same-day and later signups due to that day's spend.
    """
    coefficients_df = create_small_df(
        daily_df.sparkSession,
        [
            (c, list(m.baseline.values()), m.exponent, m.lag_weights)
            for c, m in models.items()
        ],
        "channel string, calendar array<double>, exponent double, weights array<double>",
    )
    joined_df = daily_df.join(broadcast(coefficients_df), "channel")
    calendar = col("calendar")
    weights = col("weights")
    baseline = sum(
        calendar[i] * term for i, term in enumerate(calendar_terms().values())
    )
    lift = sum(
        weights[lag] * F.lag("push", lag, 0.0).over(_channel_window()) for lag in LAGS
    )
    attributed_signups = sum(weights[lag] for lag in LAGS) * col("push")
    return joined_df.withColumn(
        "push", F.pow(_spend_in_thousands(), "exponent")
    ).select(
        *daily_df.columns,
        "exponent",
        baseline.alias("baseline"),
        lift.alias("lift"),
        attributed_signups.alias("caused"),
    )


def calendar_terms() -> dict[str, Column]:
    """Build intercept, linear trend, annual seasonality and weekday features from `date`."""
    years = datediff("date", lit(FIRST_DAY)) / 365.25
    weekdays = {
        f"weekday_{day}": (weekday("date") == day).cast("int") for day in range(1, 7)
    }
    seasonality = {
        "season_sin": sin(years * math.tau),
        "season_cos": cos(years * math.tau),
    }
    return {"intercept": lit(1), "trend": years} | seasonality | weekdays


def _fit_response(
    products: CrossProducts, calendar_names: list[str], exponent: float
) -> ResponseModel:
    penalties = dict.fromkeys(calendar_names, CALENDAR_PENALTY) | dict.fromkeys(
        _LAG_TERMS, 1.0
    )
    fit = products.fit("signups", penalties, non_negative=_LAG_TERMS)
    total_sum_squares = products.fit("signups", {"intercept": 0.0}).squared_error
    return ResponseModel(
        baseline={name: fit.coefficients[name] for name in calendar_names},
        exponent=exponent,
        lag_weights=[fit.coefficients[name] for name in _LAG_TERMS],
        r_squared=(
            1 - fit.squared_error / total_sum_squares
            if total_sum_squares > 1e-6
            else 0.0
        ),
    )


def _fit_weighted(daily_df: DataFrame) -> dict[str, ResponseModel]:
    lagged_df = daily_df.withColumns(_lag_columns(_spend_in_thousands())).dropna()
    grid_df = lagged_df.withColumn("exponent", explode(lit(list(EXPONENTS))))
    calendar = calendar_terms()
    spend_terms = {name: F.pow(name, "exponent") for name in _LAG_TERMS}
    variables = calendar | spend_terms | {"signups": col("signups")}
    products_by_group = compute_cross_products(
        grid_df, ["channel", "exponent"], variables, col("weight")
    )
    candidates = defaultdict(list)
    for (channel, exponent), products in products_by_group.items():
        candidates[channel].append(_fit_response(products, list(calendar), exponent))
    ranking_key = attrgetter("r_squared", "exponent")
    return {
        channel: max(models, key=ranking_key) for channel, models in candidates.items()
    }


def _initial_weight() -> Column:
    """Return initial weights that limit a spike's influence to that of 90th-percentile spend."""
    peak_spend = F.max("spend").over(
        _channel_window().rowsBetween(-max(LAGS), Window.currentRow)
    )
    positive_spend = when(col("spend") > 0, col("spend"))
    p90_spend = percentile(positive_spend, 0.9).over(Window.partitionBy("channel"))
    return 1 / greatest(peak_spend / p90_spend, lit(1.0)) ** 2


def _robust_weight() -> Column:
    """Return weight 1 for residuals up to the outlier threshold, tapering to 0 at twice that."""
    expected = greatest(col("baseline") + col("lift"), lit(0.0))
    # The Anscombe transform gives counts of any magnitude a standard deviation of about 1.
    residual = 2 * F.abs(sqrt(col("signups") + 3 / 8) - sqrt(expected + 3 / 8))
    robust_stddev = (
        median(residual).over(Window.partitionBy("channel")) * _MAD_TO_STDDEV
    )
    scaled_residual = residual / (_OUTLIER_SIGMAS * greatest(robust_stddev, lit(1.0)))
    return least(greatest(2 - scaled_residual, lit(0.0)), lit(1.0)) ** 2


def _spend_in_thousands() -> Column:
    return greatest("spend", lit(0.0)) / 1000


def _lag_columns(value: Column) -> dict[str, Column]:
    return {_LAG_TERMS[lag]: F.lag(value, lag).over(_channel_window()) for lag in LAGS}


def _channel_window() -> WindowSpec:
    return Window.partitionBy("channel").orderBy("date")
