"""Point-in-time enrichment of reservations."""

from pyspark.sql import DataFrame

from cohortline.operators.joins import lookup_join, lookup_states_as_of

_RENTER_COLUMNS = {
    "snapshot_date": "renter_snapshot_date",
    "state": "renter_state",
    "status": "renter_status",
}
_LISTING_COLUMNS = {
    "snapshot_date": "listing_snapshot_date",
    "host_user_id": "host_user_id",
    "status": "listing_status",
    "monthly_price": "monthly_price",
}


def enrich_reservations(
    reservations: DataFrame, user_snapshots: DataFrame, listing_snapshots: DataFrame
) -> DataFrame:
    """Enrich each reservation with renter and listing attributes as of the reservation date."""
    date_column = "reservation_date"
    renters = lookup_states_as_of(
        reservations, user_snapshots, "user_id", date_column, _RENTER_COLUMNS
    )
    listings = lookup_states_as_of(
        reservations, listing_snapshots, "listing_id", date_column, _LISTING_COLUMNS
    )
    enriched = lookup_join(reservations, renters, ["user_id", date_column], "left")
    enriched = lookup_join(enriched, listings, ["listing_id", date_column], "left")
    return enriched.select(
        "reservation_id",
        date_column,
        *_RENTER_COLUMNS.values(),
        *_LISTING_COLUMNS.values()
    )
