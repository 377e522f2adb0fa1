"""Confidence intervals using the Poisson bootstrap.

Each user gets an independent Poisson(1) weight in every replicate, so all replicates are aggregated
in a single pass without collecting any cohort on one node (Chamandy et al., "Estimating
uncertainty for massive data streams", 2012).
"""

import math
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    explode,
    get,
    lit,
    sequence,
    sort_array,
    when,
    xxhash64,
    zeroifnull,
)

from cohortline.functions.measures import ratio
from cohortline.functions.periods import month_start


def bootstrap_ratio_intervals(
    monthly_cohorts: DataFrame,
    hosts: DataFrame,
    coverage: float,
    replicates: int,
    seed: int,
) -> DataFrame:
    """Compute an LTV/CAC confidence interval per month with positive CAC, holding CAC fixed.

    Users with no LTV contribute nothing at any weight, so only `hosts` are resampled. The result is
    deterministic across partitionings and task retries: weights come from a hash of the user ID
    and `seed`, and integer cents sum exactly in doubles.
    """
    host_values = hosts.select(
        month_start("join_date").alias("cohort_period"),
        xxhash64(lit(seed), "user_id").alias("user_hash"),
        (col("total_ltv") * 100).cast("double").alias("cents"),
    )
    replicated = host_values.withColumn(
        "replicate", explode(sequence(lit(1), lit(replicates)))
    )
    weight = _poisson_weight(col("draw"))
    replicate_totals = (
        replicated.withColumn("draw", xxhash64("user_hash", "replicate"))
        .groupBy("cohort_period", "replicate")
        .agg((F.sum(col("cents") * weight) / 100).alias("value"))
    )
    distributions = replicate_totals.groupBy("cohort_period").agg(
        sort_array(collect_list("value")).alias("values")
    )
    tail_size = int(replicates * (1 - coverage) / 2)
    lower, upper = (
        zeroifnull(get("values", i)) for i in (tail_size, replicates - 1 - tail_size)
    )
    cohorts_with_cac = monthly_cohorts.filter(col("total_cac") > 0)
    return cohorts_with_cac.join(distributions, "cohort_period", "left").select(
        "cohort_period",
        "ltv_cac_ratio",
        ratio(lower, "total_cac").alias("ratio_low"),
        ratio(upper, "total_cac").alias("ratio_high"),
    )


def _poisson_weight(draw: Column) -> Column:
    """Map a uniform 64-bit `draw` to a Poisson(1) variate by inverse transform sampling."""
    cases = [
        when(draw < threshold, weight)
        for weight, threshold in enumerate(poisson_thresholds())
    ]
    return coalesce(*cases, lit(len(cases)))


def poisson_thresholds() -> list[int]:
    """Return the exclusive upper bound on the draw for each weight, where it fits in an int64."""
    # Use exact fractions: doubles lack the precision to distinguish the last thresholds.
    terms = [Fraction(1, math.factorial(weight)) for weight in range(40)]
    thresholds = (
        round(cumsum / sum(terms) * 2**64) - 2**63 for cumsum in accumulate(terms)
    )
    return [threshold for threshold in thresholds if threshold < 2**63]
