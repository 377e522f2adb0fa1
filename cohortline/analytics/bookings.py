"""Reservation analyses: realised value, revenue schedule, occupancy and sub-markets."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    count,
    count_if,
    create_map,
    datediff,
    explode,
    isnotnull,
    lead,
    lit,
    min_by,
    sequence,
    struct,
    when,
)

from cohortline.functions.measures import MONEY, money_total, integer_divide, ratio
from cohortline.functions.periods import month_start
from cohortline.model import cohorts
from cohortline.model.relations import Model
from cohortline.operators.components import connected_components
from cohortline.operators.joins import lookup_join
from cohortline.operators.series import cumulative_window

MAX_DURATION_MONTHS = 120


def aggregate_by_listing(reservations: DataFrame) -> DataFrame:
    """Return the reservation count and total booked amount per listing."""
    return reservations.groupBy("listing_id").agg(
        count("*").alias("reservation_count"), F.sum("amount").alias("booked_amount")
    )


def aggregate_by_cohort(model: Model) -> DataFrame:
    """Aggregate renter and host bookings per monthly cohort, alongside LTV and CAC."""
    reservations = model.inputs.reservations
    renters = reservations.groupBy("user_id").agg(
        lit(1).cast("bigint").alias("renter_count"),
        F.sum("amount").alias("renter_amount"),
    )
    hosts = (
        model.listing_origins()
        .join(
            cohorts.sum_ltv_by_listing(model.inputs.predictions), "listing_id", "left"
        )
        .join(aggregate_by_listing(reservations), "listing_id", "left")
        .groupBy(col("host_user_id").alias("user_id"))
        .agg(
            F.sum("total_ltv").alias("total_ltv"),
            F.sum("booked_amount").alias("host_amount"),
        )
    )
    cells = cohorts.signup_cells(model.dim_users, renters, hosts)
    monthly = cohorts.build_cohort_table(
        cohorts.attribute_spend(cells, model.fct_ad_spend_daily), "monthly"
    )
    return monthly.select(
        "cohort_period",
        "total_ltv",
        "total_cac",
        "renter_count",
        "renter_amount",
        "host_amount",
        ratio("host_amount", "total_cac").alias("booked_cac_ratio"),
    )


def build_revenue_schedule(reservations: DataFrame) -> DataFrame:
    """Compute monthly revenue and backlog, spreading each amount evenly over its term.

    Instalments are truncated to cents and the last one includes the remainder. Reservations with
    the same start month and duration share a schedule, so they are aggregated before the explode.
    """
    duration = col("duration_months")
    instalment_cents = integer_divide((col("amount") * 100).cast("bigint"), duration)
    instalment = (instalment_cents.cast("decimal(14,0)") / 100).cast("decimal(14,2)")
    schedules = (
        _filter_valid_terms(reservations.filter(isnotnull("amount")))
        .groupBy(month_start("reservation_date").alias("first_month"), duration)
        .agg(
            count("*").alias("reservations"),
            F.sum("amount").alias("amount"),
            F.sum(instalment).alias("instalment"),
        )
    )
    instalment_number = col("number")
    opening_balance = col("amount") - col("instalment") * (instalment_number - 1)
    revenue = when(instalment_number < duration, col("instalment")).otherwise(
        opening_balance
    )
    return (
        schedules.withColumn("number", explode(sequence(lit(1), duration)))
        .groupBy(
            add_months("first_month", instalment_number - 1).alias("revenue_month")
        )
        .agg(
            F.sum("reservations").alias("running_reservations"),
            money_total(revenue).alias("revenue"),
            money_total(when(instalment_number == 1, col("amount"))).alias(
                "new_amount"
            ),
            money_total((opening_balance - revenue).cast(MONEY)).alias("backlog"),
        )
    )


def compute_occupancy(reservations: DataFrame) -> DataFrame:
    """Compute occupied days, overlap days and peak concurrent reservations per listing.

    Uses a sweep line over net daily starts and ends to avoid a self-join on reservations.
    """
    end_date = add_months("reservation_date", col("duration_months"))
    boundary_events = create_map(lit(1), "reservation_date", lit(-1), end_date)
    daily_deltas = (
        _filter_valid_terms(reservations.filter(isnotnull("listing_id")))
        .select("listing_id", explode(boundary_events).alias("step", "day"))
        .groupBy("listing_id", "day")
        .agg(F.sum("step").alias("net"), count_if(col("step") == 1).alias("starts"))
    )
    next_event_date = lead("day").over(Window.partitionBy("listing_id").orderBy("day"))
    intervals = daily_deltas.withColumns(
        {
            "depth": F.sum("net").over(cumulative_window("day", "listing_id")),
            "days": datediff(next_event_date, "day"),
        }
    )
    occupied_days, overlap_days = (
        F.sum(when(col("depth") >= depth, col("days")).otherwise(0)) for depth in (1, 2)
    )
    return intervals.groupBy("listing_id").agg(
        F.sum("starts").alias("reservation_count"),
        occupied_days.cast("int").alias("occupied_days"),
        overlap_days.cast("int").alias("overlap_days"),
        F.max("depth").alias("peak_concurrent"),
        min_by("day", struct(-col("depth"), "day")).alias("peak_date"),
    )


def find_sub_markets(origins: DataFrame, reservations: DataFrame) -> DataFrame:
    """Return each user's connected component and direct partner count in the renter-host graph."""
    rentals = reservations.select("listing_id", "user_id").dropna().distinct()
    edges = lookup_join(rentals, origins.dropna(), ["listing_id"]).select(
        "user_id", "host_user_id"
    )
    components = connected_components(edges.toDF("a", "b"))
    return components.toDF("user_id", "component_id", "component_size", "partner_count")


def _filter_valid_terms(reservations: DataFrame) -> DataFrame:
    has_valid_duration = col("duration_months").between(1, MAX_DURATION_MONTHS)
    return reservations.filter(isnotnull("reservation_date") & has_valid_duration)
