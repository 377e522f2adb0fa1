"""Explicit input schemas, which avoid an extra pass over the data for schema inference."""

from dataclasses import dataclass

from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


@dataclass(frozen=True, eq=False)
class Source:
    """An input table, with its expected unique `key` and its event-time column, `dated_by`."""

    name: str
    key: tuple[str, ...]
    dated_by: str
    schema: StructType

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()

    @property
    def file_name(self) -> str:
        return f"{self.name}.csv"


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


USERS = Source(
    "users_daily_snapshot",
    key=("user_id", "snapshot_date"),
    dated_by="snapshot_date",
    schema=_build_schema(
        user_id=StringType(),
        join_date=DateType(),
        state=StringType(),
        status=StringType(),
        acquisition_channel=StringType(),
        snapshot_date=DateType(),
    ),
)

LISTINGS = Source(
    "listings_daily_snapshot",
    key=("listing_id", "snapshot_date"),
    dated_by="snapshot_date",
    schema=_build_schema(
        listing_id=StringType(),
        host_user_id=StringType(),
        status=StringType(),
        city=StringType(),
        state=StringType(),
        monthly_price=DecimalType(12, 2),
        listed_date=DateType(),
        snapshot_date=DateType(),
    ),
)

PREDICTIONS = Source(
    "listing_predictions",
    key=("prediction_id",),
    dated_by="predicted_at",
    schema=_build_schema(
        prediction_id=StringType(),
        listing_id=StringType(),
        host_ltv=DecimalType(14, 2),
        model_version=StringType(),
        predicted_at=TimestampNTZType(),
    ),
)

AD_SPEND = Source(
    "ad_spend_daily",
    key=("date", "campaign_id"),
    dated_by="date",
    schema=_build_schema(
        date=DateType(),
        campaign_id=StringType(),
        campaign_name=StringType(),
        channel=StringType(),
        spend_amount=DecimalType(12, 2),
        impressions=IntegerType(),
        attributed_signups=IntegerType(),
    ),
)

RESERVATIONS = Source(
    "reservations",
    key=("reservation_id",),
    dated_by="reservation_date",
    schema=_build_schema(
        reservation_id=StringType(),
        user_id=StringType(),
        listing_id=StringType(),
        reservation_date=DateType(),
        duration_months=IntegerType(),
        amount=DecimalType(14, 2),
    ),
)

# Every delivery must include reservations, but LTV comes from listing predictions, not bookings.
MODEL_SOURCES = (USERS, LISTINGS, PREDICTIONS, AD_SPEND)
SOURCES = (*MODEL_SOURCES, RESERVATIONS)

# Landing table for daily deliveries of the five inputs, with one row per raw CSV line.
LANDING = Source(
    "csv_landing",
    key=("line_id",),
    dated_by="delivery_date",
    schema=_build_schema(
        line_id=LongType(),
        delivery_date=DateType(),
        file_name=StringType(),
        header_line=StringType(),
        raw_line=StringType(),
    ),
)
