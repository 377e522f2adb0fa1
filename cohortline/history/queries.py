"""Point-in-time queries over an input directory."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from cohortline.domain import FIRST_DAY, LAST_DAY
from cohortline.functions.periods import period_ends
from cohortline.history import listings, reservations, users
from cohortline.model.relations import Model
from cohortline.operators import snapshots
from cohortline.sources.inputs import read_inputs
from cohortline.storage.warehouse import Warehouse

YEAR_ENDS = tuple(period_ends(FIRST_DAY, LAST_DAY, months=12))


def snapshot_as_of(
    spark: SparkSession, data_dir: str, day: date = date(2024, 12, 31)
) -> DataFrame:
    """Return the user table as of `day`."""
    return snapshots.snapshot_as_of(read_inputs(spark, data_dir).users, "user_id", day)


def listings_at_year_ends(
    spark: SparkSession, data_dir: str, closing_days: Sequence[date] = YEAR_ENDS
) -> DataFrame:
    """Return the full listing inventory as of each closing day."""
    return snapshots.snapshots_as_of_dates(
        read_inputs(spark, data_dir).listings, "listing_id", closing_days
    )


def as_of_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each reservation to its renter and listing as of the reservation date."""
    inputs = read_inputs(spark, data_dir)
    return reservations.enrich_reservations(
        inputs.reservations, inputs.users, inputs.listings
    )


def user_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each user as host, renter, both or neither."""
    model = Model.read(spark, data_dir)
    return users.assign_roles(
        model.dim_users, model.inputs.listings, model.inputs.reservations
    )


def user_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write an SCD Type 2 user dimension that tracks changes to state and status."""
    history = users.build_scd2_history(read_inputs(spark, data_dir).users)
    return Warehouse(spark, output_dir).replace("user_history", history)


def user_change_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count pauses, churn, reactivations and moves between states per month."""
    return users.count_transitions(read_inputs(spark, data_dir).users)


def listing_active_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listing's contiguous active periods and the gaps between them."""
    return listings.find_active_periods(read_inputs(spark, data_dir).listings)


def active_listings_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return marketplace supply metrics for every calendar day."""
    return listings.compute_daily_supply(read_inputs(spark, data_dir).listings)
