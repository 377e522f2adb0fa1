"""User lifecycle analyses: retention, activation and churn."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    datediff,
    desc,
    greatest,
    lag,
    lit,
    median,
    product,
    when,
    zeroifnull,
)

from cohortline.domain import LAST_DAY, USER_STATUSES
from cohortline.functions.measures import ratio
from cohortline.functions.periods import month_start, calendar_months_between
from cohortline.operators.series import explode_cohort_ages, cumulative_window
from cohortline.operators.snapshots import snapshot_window, get_month_end_states


def retention(
    users: DataFrame, user_snapshots: DataFrame, last_day: date = LAST_DAY
) -> DataFrame:
    """Count each monthly cohort's users by status at every month end.

    To avoid exploding users to one row per month, net status changes are aggregated by cohort and
    age, then accumulated with a running sum.
    """
    user_cohorts = users.select(
        "user_id", month_start("join_date").alias("cohort_month")
    )
    snapshots_in_range = user_snapshots.filter(col("snapshot_date") <= last_day)
    states = get_month_end_states(snapshots_in_range, "user_id", ["status"])
    transitions = states.withColumn(
        "before", lag("status").over(snapshot_window("user_id"))
    )

    def count_net_change(status: str) -> Column:
        return count_if(col("status") == status) - count_if(col("before") == status)

    delta_exprs = {
        f"{status}_users": count_net_change(status) for status in USER_STATUSES
    }
    age = greatest(calendar_months_between("cohort_month", "month"), lit(0)).alias(
        "age_months"
    )
    deltas = (
        user_cohorts.join(transitions, "user_id", "left")
        .groupBy("cohort_month", age)
        .agg(*(expr.alias(name) for name, expr in delta_exprs.items()))
    )
    sizes = user_cohorts.groupBy("cohort_month").agg(count("*").alias("user_count"))
    ages = explode_cohort_ages(sizes, last_day).join(
        deltas, ["cohort_month", "age_months"], "left"
    )
    window = cumulative_window("age_months", "cohort_month")
    totals = ages.withColumns(
        {name: zeroifnull(F.sum(name).over(window)) for name in delta_exprs}
    )
    return totals.withColumns(
        {
            "other_users": col("user_count") - sum(map(col, delta_exprs)),
            "retention": ratio("active_users", "user_count"),
        }
    )


def build_activation_funnel(
    users: DataFrame, origins: DataFrame, reservations: DataFrame
) -> DataFrame:
    """Build the signup, listing and booking funnel per cohort and channel, with median timings.

    Only listings created on or after signup count. Reservations and listings are reduced to one
    row per day before being joined to their listing or host. The median aggregates buffer a count
    per distinct number of days, not a value per user.
    """
    booking_days = reservations.select("listing_id", "reservation_date").distinct()
    valid_booking_date = when(
        col("reservation_date") >= col("listed_date"), col("reservation_date")
    )
    listing_days = (
        origins.join(booking_days, "listing_id", "left")
        .groupBy(col("host_user_id").alias("user_id"), "listed_date")
        .agg(F.min(valid_booking_date).alias("booked_date"))
    )

    def days_to(date_col: str) -> Column:
        listed_since_signup = col("listed_date") >= col("join_date")
        return F.min(when(listed_since_signup, datediff(date_col, "join_date")))

    per_user = (
        users.join(listing_days, "user_id", "left")
        .groupBy(
            "user_id",
            month_start("join_date").alias("cohort_month"),
            "acquisition_channel",
        )
        .agg(
            days_to("listed_date").alias("to_list"),
            days_to("booked_date").alias("to_booking"),
        )
    )
    return per_user.groupBy("cohort_month", "acquisition_channel").agg(
        count("*").alias("user_count"),
        count("to_list").alias("listed_users"),
        count("to_booking").alias("booked_users"),
        median("to_list").alias("median_days_to_list"),
        median("to_booking").alias("median_days_to_booking"),
    )


def survival(
    users: DataFrame, user_snapshots: DataFrame, last_day: date = LAST_DAY
) -> DataFrame:
    """Compute Kaplan-Meier curves of time to first churn per channel, censored at `last_day`."""
    snapshot_date = col("snapshot_date")
    churn_days = (
        user_snapshots.filter(
            (col("status") == "churned") & (snapshot_date <= last_day)
        )
        .groupBy("user_id")
        .agg(collect_set(snapshot_date).alias("churn_days"))
    )
    first_churn = array_min(F.filter("churn_days", lambda day: day >= col("join_date")))
    tenure = datediff(coalesce("first_churn", lit(last_day)), "join_date")
    exits = (
        users.filter(col("join_date") <= last_day)
        .join(churn_days, "user_id", "left")
        .withColumn("first_churn", first_churn)
        .groupBy("acquisition_channel", tenure.alias("tenure_days"))
        .agg(count("*").alias("leaving"), count("first_churn").alias("churned"))
    )
    at_risk = F.sum("leaving").over(
        cumulative_window(desc("tenure_days"), "acquisition_channel")
    )
    step_prob = 1 - ratio("churned", "at_risk")
    survival_prob = product(step_prob).over(
        cumulative_window("tenure_days", "acquisition_channel")
    )
    events = exits.withColumn("at_risk", at_risk).filter(col("churned") > 0)
    return events.select(
        "acquisition_channel",
        "tenure_days",
        "at_risk",
        "churned",
        survival_prob.alias("survival"),
    )
