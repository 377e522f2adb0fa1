"""Running totals of spend and bookings, keyed by calendar period so cardinality stays low."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, count, date_sub, explode, isnotnull
from pyspark.sql.streaming import StreamingQuery

from cohortline.functions.periods import period_start
from cohortline.model.cohorts import roll_up
from cohortline.model.tables import fct_ad_spend_daily, listing_origins
from cohortline.session import session_settings
from cohortline.sources.inputs import Inputs
from cohortline.sources.schemas import AD_SPEND, RESERVATIONS
from cohortline.storage.keyed_table import KeyedTable
from cohortline.storage.warehouse import Warehouse
from cohortline.streaming.base import StreamJob


class DailySpend(StreamJob):
    """Aggregates spend and impressions per day and channel, and upserts the changed totals.

    Streaming state is one row per day and channel regardless of input size. Spark opens one state
    store per shuffle partition and commits each in every batch, so `state_partitions` limits
    their number.
    """

    sources = (AD_SPEND,)

    def __init__(self, warehouse: Warehouse, state_partitions: int = 4) -> None:
        super().__init__(warehouse)
        self.state_partitions = state_partitions
        schema = "date date, channel string, total_spend decimal(38,2), total_impressions bigint"
        self.table = KeyedTable(
            warehouse, "fct_ad_spend_daily", schema, ["date", "channel"]
        )
        self.tables = (self.table,)

    def start(self, streams: Inputs, every: str | None = None) -> StreamingQuery:
        shuffle_conf = {"spark.sql.shuffle.partitions": str(self.state_partitions)}
        with session_settings(self.warehouse.spark, shuffle_conf):
            return super().start(streams, every)

    def transform(self, streams: Inputs) -> DataFrame:
        return fct_ad_spend_daily(streams.ad_spend)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.upsert(batch_df, batch_id)

    def result(self) -> DataFrame:
        return self.table.read()


class BookingWindows(StreamJob):
    """Aggregates bookings by listing state over sliding windows of `weeks`, starting each Monday.

    Listings are a static table, reduced once to each listing's original state. Each batch is
    pre-aggregated by listing and week before the join, so a hot listing cannot cause the skew
    that it would in a stream-static join followed by a streaming aggregation.
    """

    sources = (RESERVATIONS,)

    def __init__(
        self, warehouse: Warehouse, listing_snapshots: DataFrame, weeks: int = 4
    ) -> None:
        super().__init__(warehouse)
        self.weeks = weeks
        states = listing_origins(listing_snapshots, "state")
        self.states = warehouse.replace("listing_states", states)
        schema = "window_start date, state string, reservation_count bigint, booked_amount decimal(38,2)"
        self.table = KeyedTable(
            warehouse, "booking_windows", schema, ["window_start", "state"]
        )
        self.tables = (self.table,)

    def transform(self, streams: Inputs) -> DataFrame:
        reservations = streams.reservations.filter(isnotnull("reservation_date"))
        week = period_start("reservation_date", "weekly").alias("week")
        return reservations.select("listing_id", week, "amount")

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        listing_totals = batch_df.groupBy("listing_id", "week").agg(
            count("*").alias("reservation_count"),
            F.sum("amount").alias("booked_amount"),
        )
        state_totals = roll_up(
            listing_totals.join(self.states, "listing_id", "left"), "week", "state"
        )
        window_starts = array(
            *(date_sub("week", 7 * offset) for offset in range(self.weeks))
        )
        self.table.add(
            state_totals.withColumn("window_start", explode(window_starts)), batch_id
        )

    def result(self) -> DataFrame:
        return self.table.read()
