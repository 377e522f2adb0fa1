"""Operators on time series that have at most one row per key and day or month."""

import math
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    floor,
    lit,
    pmod,
    sequence,
    unix_date,
    zeroifnull,
)

from cohortline.functions.periods import calendar_months_between
from cohortline.operators.rows import create_single_row_df

# Weights within a `with_decayed_sum` block span at most this many orders of magnitude. Anything
# more than `_LOOKBACK_BLOCKS` full blocks old has decayed enough to underflow a double.
_BLOCK_DECADES = 200
_LOOKBACK_BLOCKS = 2


def calendar(
    spark: SparkSession, start_date: date, end_date: date, date_col: str
) -> DataFrame:
    """Build a date spine with one row per day from `start_date` to `end_date`, inclusive."""
    return create_single_row_df(spark).select(
        explode(sequence(lit(start_date), lit(end_date))).alias(date_col)
    )


def cumulative_window(sort_col: Column | str, *keys: str) -> WindowSpec:
    """Return a running-total window, from the start of the partition through the current row."""
    window = Window.partitionBy(*keys).orderBy(sort_col)
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def explode_cohort_ages(cohorts_df: DataFrame, end_date: date) -> DataFrame:
    """Explode each `cohort_month` into one row per `age_months` reached by `end_date`."""
    max_age = calendar_months_between("cohort_month", lit(end_date))
    return cohorts_df.filter(max_age >= 0).withColumn(
        "age_months", explode(sequence(lit(0), max_age))
    )


def with_decayed_sum(
    df: DataFrame,
    key: str,
    date_col: str,
    amount_col: str,
    rate: float,
    output_col: str,
) -> DataFrame:
    """Add `output_col`: a running sum of `amount_col` that decays by a factor of `rate` per day.

    The recurrence becomes a plain running sum once amounts are rescaled to a common date. The scale
    factor would overflow over several years, so the timeline is split into long blocks, each
    rescaled to its own first day, and the totals of preceding blocks are carried forward.
    """
    if not 1e-6 <= rate < 1:
        raise ValueError("rate must be at least 0.000001 and below 1")
    block_days = int(_BLOCK_DECADES / -math.log10(rate))
    days_since_block_start = pmod(unix_date(date_col), lit(block_days))
    decay = F.pow(lit(rate), days_since_block_start)
    value = col(amount_col).cast("double")
    rescaled_df = df.withColumns(
        {"block": floor(unix_date(date_col) / block_days), "rescaled": value / decay}
    )

    def sum_rescaled(window: WindowSpec) -> Column:
        return zeroifnull(F.sum("rescaled").over(window))

    cross_block_window = Window.partitionBy(key).orderBy("block")
    in_block_window = Window.partitionBy(key, "block").orderBy(date_col)
    carryover = lit(0.0)
    for offset in range(-_LOOKBACK_BLOCKS, 0):
        carryover = (
            carryover + sum_rescaled(cross_block_window.rangeBetween(offset, offset))
        ) * rate**block_days
    prior_sum = col("from_before") + sum_rescaled(
        in_block_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return rescaled_df.withColumn("from_before", carryover).select(
        *df.columns, (value + prior_sum * decay).alias(output_col)
    )
