"""Streaming jobs that keep per-user or per-listing state in stored tables."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnotnull, lit

from cohortline.deliveries.merging import with_null_provenance
from cohortline.deliveries.upserts import ListingValues, UserDimension
from cohortline.model.cohorts import CELL_KEY
from cohortline.model.tables import is_signup_row
from cohortline.operators.snapshots import latest_first_order
from cohortline.plans.live_model import LiveModel, prune_input
from cohortline.sources.inputs import Inputs
from cohortline.sources.schemas import (
    LISTINGS,
    MODEL_SOURCES,
    PREDICTIONS,
    USERS,
    Source,
)
from cohortline.storage.keyed_table import KeyedTable, LookupKeys
from cohortline.storage.warehouse import Warehouse
from cohortline.streaming.base import MultiStreamJob, StreamJob


class Signups(StreamJob):
    """Counts signups per day and channel.

    Each user is counted once, and is reassigned if a late-arriving row supersedes the stored one.
    """

    sources = (USERS,)

    def __init__(self, warehouse: Warehouse) -> None:
        super().__init__(warehouse)
        self.users = UserDimension(warehouse)
        schema = "join_date date, acquisition_channel string, signups bigint"
        self.counts = KeyedTable(
            warehouse, "signups", schema, CELL_KEY, live_count="signups"
        )
        self.tables = (self.users, self.counts)

    def transform(self, streams: Inputs) -> DataFrame:
        return streams.users.filter(is_signup_row())

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        upserted = self.users.merge(batch_df, batch_id)
        superseded = self.users.lookup(
            LookupKeys(upserted.select("user_id")), batch_id - 1
        )
        increments = upserted.withColumn("signups", lit(1))
        self.counts.add(
            increments.union(superseded.withColumn("signups", lit(-1))), batch_id
        )

    def result(self) -> DataFrame:
        return self.counts.read()


class CurrentListings(StreamJob):
    """Maintains the latest snapshot of each listing, ignoring older snapshots that arrive late."""

    sources = (LISTINGS,)

    def __init__(self, warehouse: Warehouse) -> None:
        super().__init__(warehouse)
        key = ["listing_id"]
        self.table = KeyedTable(
            warehouse, "listings_current", LISTINGS.schema, key, cluster_by=key
        )
        self.tables = (self.table,)

    def transform(self, streams: Inputs) -> DataFrame:
        return streams.listings.filter(isnotnull("snapshot_date"))

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        attributes = [name for name in LISTINGS.columns if name not in LISTINGS.key]
        self.table.keep_first(batch_df, latest_first_order(attributes), batch_id)

    def result(self) -> DataFrame:
        return self.table.read()


class ListingLtv(MultiStreamJob):
    """Joins predictions to their listings, regardless of arrival order."""

    sources = (LISTINGS, PREDICTIONS)

    def __init__(self, warehouse: Warehouse) -> None:
        super().__init__(warehouse)
        self.values = ListingValues(warehouse)
        self.tables = self.values.tables

    def needed(self, streams: Inputs) -> dict[Source, DataFrame]:
        return {source: prune_input(source, streams[source]) for source in self.sources}

    def merge(self, source_dfs: dict[Source, DataFrame], batch_id: int) -> None:
        self.values.merge(
            source_dfs[LISTINGS],
            with_null_provenance(source_dfs[PREDICTIONS]),
            batch_id,
        )

    def result(self) -> DataFrame:
        return self.values.fact.read()


class DailyCohorts(MultiStreamJob):
    """Maintains the daily LTV-to-CAC table from the user, listing, prediction and spend streams."""

    sources = MODEL_SOURCES

    def __init__(self, warehouse: Warehouse) -> None:
        super().__init__(warehouse)
        self.model = LiveModel(warehouse, grains=["daily"])

    def needed(self, streams: Inputs) -> dict[Source, DataFrame]:
        return {source: prune_input(source, streams[source]) for source in self.sources}

    def merge(self, source_dfs: dict[Source, DataFrame], batch_id: int) -> None:
        self.model.apply(
            {s: with_null_provenance(df) for s, df in source_dfs.items()}, batch_id
        )

    def result(self) -> DataFrame:
        return self.model.cohorts("daily")

    def compact(self) -> None:
        """Compact the model, which tracks its own committed batches and skips replayed ones."""
        if self.model.last_batch() > 0:
            self.model.compact()
