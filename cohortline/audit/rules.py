"""Business rule checks for the inputs. Each check returns the violating records."""

from collections.abc import Sequence
from datetime import date
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    explode,
    isnotnull,
    isnull,
    lit,
    when,
    zeroifnull,
)

from cohortline.domain import LAST_DAY
from cohortline.functions.measures import MONEY
from cohortline.model.tables import listing_origins
from cohortline.operators.joins import as_of_join
from cohortline.sources.inputs import Inputs


def snapshot_rules(inputs: Inputs, last_day: date = LAST_DAY) -> DataFrame:
    """Find histories that lack a first or last row, start early or change an immutable column."""
    users = _find_rule_violations(
        inputs.users, "user", "join_date", ["acquisition_channel"], last_day
    )
    listings = _find_rule_violations(
        inputs.listings, "listing", "listed_date", [], last_day
    )
    return users.unionByName(listings)


def predictions(inputs: Inputs) -> DataFrame:
    """Find listings without exactly one prediction, non-null and made on the listing date."""
    stats = inputs.predictions.groupBy("listing_id").agg(
        F.count("*").alias("predictions"),
        F.count("host_ltv").alias("valued"),
        F.max(col("predicted_at").cast("date")).alias("predicted_on"),
    )
    count = zeroifnull("predictions")
    on_listing_day = (col("predicted_on") == col("listed_date")).eqNullSafe(True)
    finding = (
        when(count == 0, "none")
        .when(count > 1, "several")
        .when(col("valued") == 0, "no_value")
        .when(~on_listing_day, "wrong_day")
    )
    listings = listing_origins(inputs.listings, "listed_date").join(
        stats, "listing_id", "left"
    )
    return listings.select(
        "listing_id",
        "listed_date",
        count.alias("prediction_count"),
        finding.alias("finding"),
    ).filter(isnotnull("finding"))


def reservation_amounts(inputs: Inputs) -> DataFrame:
    """Find reservations whose amount is not the as-of monthly price times their duration."""
    price_columns = {"monthly_price": "monthly_price"}
    with_price = as_of_join(
        inputs.reservations,
        inputs.listings,
        "listing_id",
        "reservation_date",
        price_columns,
    )
    expected = col("monthly_price") * col("duration_months")
    difference = col("amount") - expected
    required_columns = ("listing_id", "reservation_date", "duration_months", "amount")
    finding = (
        when(reduce(or_, map(isnull, required_columns)), "incomplete")
        .when(isnull("monthly_price"), "no_price")
        .when(difference != 0, "mismatch")
    )
    return with_price.select(
        "reservation_id",
        finding.alias("finding"),
        "amount",
        "monthly_price",
        expected.cast(MONEY).alias("expected_amount"),
        difference.cast(MONEY).alias("difference"),
    ).filter(isnotnull("finding"))


def double_submissions(reservations: DataFrame) -> DataFrame:
    """Find duplicate bookings recorded under different ids, and the overcounted amount."""
    booking_key = ["user_id", "listing_id", "reservation_date"]
    duplicate_count = F.count("*") - 1
    bookings = reservations.dropna(subset=booking_key).groupBy(
        *booking_key, "duration_months", "amount"
    )
    return bookings.agg(
        F.min("reservation_id").alias("first_reservation_id"),
        duplicate_count.alias("surplus_reservations"),
        (col("amount") * duplicate_count).cast(MONEY).alias("surplus_amount"),
    ).filter(col("surplus_reservations") > 0)


def _find_rule_violations(
    snapshots: DataFrame,
    entity: str,
    start_column: str,
    immutable_columns: Sequence[str],
    last_day: date,
) -> DataFrame:
    snapshot_date = col("snapshot_date")
    checks = {
        "no_opening_row": count_if(snapshot_date == col(start_column)) == 0,
        "no_closing_row": count_if(snapshot_date == last_day) == 0,
        "before_start": count_if(snapshot_date < col(start_column)) > 0,
        "immutable_changed": reduce(
            or_, map(_has_multiple_values, [start_column, *immutable_columns])
        ),
    }
    violations = array(
        *(when(is_violated, rule) for rule, is_violated in checks.items())
    )
    per_entity = snapshots.groupBy(col(f"{entity}_id").alias("entity_id")).agg(
        violations.alias("rules")
    )
    return per_entity.select(
        lit(entity).alias("entity"), "entity_id", explode("rules").alias("broken_rule")
    ).filter(isnotnull("broken_rule"))


def _has_multiple_values(column: str) -> Column:
    """Check whether a group has multiple values, including null, without a distinct count."""
    partly_null = F.count(column).between(1, F.count("*") - 1)
    return partly_null | (F.min(column) < F.max(column))
