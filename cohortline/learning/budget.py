"""Ad budget allocation using the fitted response curves."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    broadcast,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    sequence,
    when,
    zeroifnull,
)

from cohortline.functions.measures import MONEY, ratio
from cohortline.functions.periods import month_start, calendar_months_between
from cohortline.learning.media_mix import MediaMix
from cohortline.storage.warehouse import materialize

# Bounds on each channel-month's multiple of pro rata spend; the curves are supported in this range.
SPEND_SCALE_BOUNDS = (0.5, 2.0)
# Number of equal increments that each channel-month's allowed spend range is divided into.
_STEPS = 60


def reallocate(
    mix: MediaMix,
    budget: float | None = None,
    limits: tuple[float, float] = SPEND_SCALE_BOUNDS,
) -> DataFrame:
    """Allocate `budget` across channels and the next twelve months to maximize expected LTV.

    The current plan repeats the spend of the last twelve complete months, and its total is the
    default budget. The budget is fully allocated, to the cent. Each channel-month stays within
    `limits` times its pro rata share (the current plan scaled to the budget), and `limit_reached`
    indicates which limit is binding, if any. The curves are concave, so greedily funding the steps
    with the highest marginal return is optimal.
    """
    if not (0 <= limits[0] <= 1 <= limits[1] and limits[0] < limits[1]):
        raise ValueError(
            "limits must be a floor from 0 to 1 and a greater ceiling of at least 1"
        )
    plan = materialize(_build_current_plan(mix))
    plan_total = plan.agg(zeroifnull(F.sum("spend"))).first()[0]
    budget = plan_total if budget is None else float(budget)
    if budget < 0 or (budget and not plan_total):
        raise ValueError(
            "a budget must not be negative, and needs a past year's spend to go by"
        )
    floor, ceiling = (
        limit * (budget / plan_total if plan_total else 1) for limit in limits
    )

    scale = coalesce(ratio("funded", "spend"), lit(1.0))
    expected_ltv = _value_at(scale)
    at_floor, at_ceiling = (
        F.abs(scale - limit) <= 1e-9 * limit for limit in (floor, ceiling)
    )
    return _allocate_greedily(plan, budget - plan_total * floor, floor, ceiling).select(
        "channel",
        "month",
        col("spend").cast(MONEY).alias("current_spend"),
        _round_preserving_total("funded").alias("recommended_spend"),
        when(at_floor, "floor").when(at_ceiling, "ceiling").alias("limit_reached"),
        col("value").alias("current_ltv"),
        expected_ltv.alias("expected_ltv"),
        (expected_ltv - col("value")).alias("expected_gain"),
        ratio(expected_ltv * col("exponent"), "funded").alias(
            "marginal_ltv_per_dollar"
        ),
    )


def _build_current_plan(mix: MediaMix) -> DataFrame:
    """Shift the last twelve full months' `spend` and incremental `value` to the next twelve."""
    months_ago = calendar_months_between("date", lit(mix.last_day))
    plan_month = add_months(
        month_start("date"), when(months_ago < 12, 12).otherwise(24)
    )
    return (
        mix.days.filter(months_ago.between(1, 12))
        .join(broadcast(mix.channels), "channel")
        .groupBy("channel", plan_month.alias("month"), "exponent")
        .agg(
            greatest(F.sum("spend"), lit(0.0)).alias("spend"),
            F.sum(col("caused") * col("value_per_caused")).alias("value"),
        )
    )


def _allocate_greedily(
    plan: DataFrame, remaining_budget: float, floor: float, ceiling: float
) -> DataFrame:
    """Add a `funded` column: the minimum spend plus an allocation from `remaining_budget`.

    All steps (channels * months * `_STEPS` rows) are ranked in a single task.
    """
    step_size = (ceiling - floor) / _STEPS
    cost = col("spend") * step_size
    scale = floor + col("step") * step_size
    steps = plan.withColumn("step", explode(sequence(lit(1), lit(_STEPS))))
    # Round so that equal returns tie and a linear curve's spend scales evenly across its months.
    marginal_return = F.round(
        ratio(_value_at(scale) - _value_at(greatest(scale - step_size, lit(0))), cost),
        9,
    )
    rank_window = Window.orderBy(marginal_return.desc(), "step", "channel", "month")
    preceding_window = rank_window.rowsBetween(Window.unboundedPreceding, -1)
    allocation = greatest(
        least(remaining_budget - zeroifnull(F.sum(cost).over(preceding_window)), cost),
        lit(0.0),
    )
    return (
        steps.withColumn("granted", allocation)
        .groupBy(plan.columns)
        .agg((col("spend") * floor + F.sum("granted")).alias("funded"))
    )


def _value_at(scale: Column) -> Column:
    return col("value") * F.pow(scale, "exponent")


def _round_preserving_total(column: str) -> Column:
    """Round `column` to cents, preserving its total by differencing rounded running totals."""
    window = Window.orderBy("channel", "month")
    running_total, previous_total = (
        zeroifnull(
            F.sum(column).over(window.rowsBetween(Window.unboundedPreceding, end))
        )
        for end in (Window.currentRow, -1)
    )
    return (running_total.cast(MONEY) - previous_total.cast(MONEY)).cast(MONEY)
