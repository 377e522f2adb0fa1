"""LTV/CAC trends by calendar date, reporting date and cohort age."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_add,
    desc,
    explode,
    greatest,
    isnotnull,
    lead,
    lit,
    product,
    row_number,
    sequence,
    struct,
    when,
    zeroifnull,
)

from cohortline.domain import FIRST_DAY, LAST_DAY
from cohortline.functions.measures import MONEY, ratio
from cohortline.functions.periods import (
    month_start,
    calendar_months_between,
    next_closing_day,
)
from cohortline.model import cohorts
from cohortline.model.relations import Model
from cohortline.model.tables import listing_origins
from cohortline.operators.rows import union_by_name
from cohortline.operators.series import explode_cohort_ages, calendar, cumulative_window


def rolling(
    cells: DataFrame,
    window_days: int,
    first_day: date = FIRST_DAY,
    last_day: date = LAST_DAY,
) -> DataFrame:
    """Compute cohort totals and LTV/CAC over the trailing `window_days` for every calendar day."""
    if window_days < 1:
        raise ValueError("window_days must be at least 1")
    window_ends = sequence("join_date", date_add("join_date", window_days - 1))
    exploded = cells.withColumn("window_end", explode(window_ends))
    in_range = exploded.filter(col("window_end").between(first_day, last_day))
    date_spine = calendar(cells.sparkSession, first_day, last_day, "window_end")
    return cohorts.with_ltv_cac_ratio(
        cohorts.roll_up(union_by_name([in_range, date_spine]), "window_end")
    )


def ltv_cac_as_of(model: Model, closing_days: Sequence[date]) -> DataFrame:
    """Build the monthly cohort table as of each closing day, in one pass over the inputs.

    Users and listings are defined by their earliest rows, so later rows never revise them. Each
    count and amount therefore applies from one closing day onward. They are aggregated by that
    day, and only those small aggregates are exploded across the later closing days.
    """
    signup_closing_day = next_closing_day(col("join_date"), closing_days)
    hosts = _host_values_by_closing_day(model, closing_days)
    user_ltv = model.dim_users.filter(signup_closing_day.isNotNull()).join(
        hosts, "user_id", "left"
    )
    deltas = cohorts.roll_up(
        union_by_name([model.cost_cells, user_ltv]),
        greatest(signup_closing_day, "known_from").alias("known_from"),
        month_start("join_date").alias("cohort_period"),
    )
    as_of_date = explode(lit(sorted(set(closing_days))))
    effective_deltas = deltas.withColumn("as_of_date", as_of_date).filter(
        "as_of_date >= known_from"
    )
    totals = cohorts.roll_up(effective_deltas, "as_of_date", "cohort_period")
    return cohorts.with_ltv_cac_ratio(
        totals.select("as_of_date", "cohort_period", *cohorts.MEASURES)
    )


def build_payback_curve(
    users: DataFrame,
    cost_cells: DataFrame,
    listing_values: DataFrame,
    last_day: date = LAST_DAY,
) -> DataFrame:
    """Accumulate each monthly cohort's LTV by cohort age at listing time and compare it to CAC."""
    cohort_month = month_start("join_date").alias("cohort_month")
    monthly_host_ltv = listing_values.groupBy(
        col("host_user_id").alias("user_id"),
        month_start("listed_date").alias("listed_month"),
    ).agg(F.sum("total_ltv").alias("added_ltv"))
    age = greatest(calendar_months_between("join_date", "listed_month"), lit(0)).alias(
        "age_months"
    )
    ltv_by_age = cohorts.roll_up(
        users.join(monthly_host_ltv, "user_id", "left"), cohort_month, age
    )

    ages = explode_cohort_ages(cohorts.roll_up(cost_cells, cohort_month), last_day)
    added_ltv = zeroifnull("added_ltv")
    cumulative_ltv = F.sum(added_ltv).over(
        cumulative_window("age_months", "cohort_month")
    )
    curve = ages.join(ltv_by_age, ["cohort_month", "age_months"], "left").select(
        "cohort_month",
        "age_months",
        added_ltv.cast(MONEY).alias("added_ltv"),
        cumulative_ltv.cast(MONEY).alias("cumulative_ltv"),
        "total_cac",
    )
    return curve.withColumn("paid_back", col("cumulative_ltv") >= col("total_cac"))


def project_final_values(curve: DataFrame) -> DataFrame:
    """Project each cohort's final LTV from `build_payback_curve` with the chain-ladder method.

    The development factor from one age to the next is the combined growth of the cohorts observed
    at both ages. It defaults to 1 unless their total LTV is positive at both.
    """
    ltv = col("cumulative_ltv")
    next_ltv = col("next_value")
    age_window = Window.partitionBy("cohort_month").orderBy("age_months")
    with_next_ltv = curve.withColumn("next_value", lead(ltv).over(age_window))
    observation = struct("cohort_month", ltv.alias("observed_ltv"), "total_cac")
    before = F.sum(when(next_ltv.isNotNull(), ltv))
    after = F.sum(next_ltv)
    # Monthly cohorts differ in age, so at most one has its latest observation at any given age.
    factors = with_next_ltv.groupBy("age_months").agg(
        when((before > 0) & (after > 0), ratio(after, before))
        .otherwise(1.0)
        .alias("factor"),
        F.max(when(next_ltv.isNull(), observation)).alias("latest"),
    )
    cumulative_factor = product("factor").over(cumulative_window(desc("age_months")))
    projected_ltv = col("latest.observed_ltv").cast("double") * col("growth")
    return (
        factors.withColumn("growth", cumulative_factor)
        .filter(isnotnull("latest"))
        .select(
            "latest.cohort_month",
            "age_months",
            "latest.observed_ltv",
            "latest.total_cac",
            "growth",
            projected_ltv.alias("projected_ltv"),
            ratio(projected_ltv, "latest.total_cac").alias("projected_ratio"),
        )
    )


def _host_values_by_closing_day(
    model: Model, closing_days: Sequence[date]
) -> DataFrame:
    """Return incremental LTV and counts per host and closing day (`known_from`).

    Uses only listings and their predictions; the host's signup date is not considered.
    """
    last_closing_day = max(closing_days)
    snapshots = model.inputs.listings.filter(col("snapshot_date") <= last_closing_day)
    origins = listing_origins(snapshots, "host_user_id", "snapshot_date")
    predicted_date = col("predicted_at").cast("date")
    listing_ltv = (
        model.inputs.predictions.filter(predicted_date <= last_closing_day)
        .groupBy(
            "listing_id",
            next_closing_day(predicted_date, closing_days).alias("predicted_by"),
        )
        .agg(F.sum("host_ltv").alias("total_ltv"))
    )
    listing_closing_day = next_closing_day(col("snapshot_date"), closing_days)
    listings = listing_ltv.join(origins, "listing_id").select(
        col("host_user_id").alias("user_id"),
        greatest("predicted_by", listing_closing_day).alias("known_from"),
        _first_occurrence_flag("listing_id", "predicted_by").alias("listing_count"),
        "total_ltv",
    )
    hosts = cohorts.roll_up(listings, "user_id", "known_from")
    return hosts.withColumn(
        "host_count", _first_occurrence_flag("user_id", "known_from")
    )


def _first_occurrence_flag(key_col: str, order_col: str) -> Column:
    is_first = row_number().over(Window.partitionBy(key_col).orderBy(order_col)) == 1
    return is_first.cast("bigint")
