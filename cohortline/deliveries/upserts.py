"""Upsert late-arriving rows into the user dimension, listing LTV and campaign spend tables."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, lit, struct, when

from cohortline.deliveries.merging import latest_delivered_first
from cohortline.model.tables import (
    ORIGIN_ORDER,
    SIGNUP_COLUMNS,
    dim_users,
    listing_origins,
    select_signup_rows,
)
from cohortline.operators.joins import lookup_join
from cohortline.operators.picks import ascending_nulls_last
from cohortline.operators.rows import union_by_name
from cohortline.session import run_concurrently
from cohortline.sources.schemas import AD_SPEND
from cohortline.storage.keyed_table import KeyedTable, LookupKeys
from cohortline.storage.warehouse import Warehouse


class UserDimension(KeyedTable):
    """The `dim_users` table, updated incrementally without rescanning the snapshot history.

    Each user's row is their first signup row in sort order, so incoming rows only need to be
    compared with the stored row.
    """

    def __init__(self, warehouse: Warehouse) -> None:
        schema = (
            "user_id string, join_date date, acquisition_channel string, state string"
        )
        super().__init__(
            warehouse, "dim_users", schema, ["user_id"], cluster_by=["user_id"]
        )

    def rebuild(self, user_snapshots: DataFrame) -> DataFrame:
        """Rebuild the table from `user_snapshots` and return its rows."""
        return self.replace(dim_users(user_snapshots))

    def merge(self, user_snapshots: DataFrame, batch_id: int) -> DataFrame:
        """Merge snapshots and return the inserted or updated users."""
        return self.keep_first(
            select_signup_rows(user_snapshots),
            ascending_nulls_last(SIGNUP_COLUMNS),
            batch_id,
        )

    def outcomes_since(self, batch_id: int) -> DataFrame:
        """Return all users, labeled as inserted, updated or unchanged since `batch_id`."""
        signup = struct(*SIGNUP_COLUMNS)
        previous = self.read(batch_id).select("user_id", signup.alias("earlier"))
        outcome = (
            when(isnull("earlier"), "inserted")
            .when(col("earlier") == signup, "unchanged")
            .otherwise("updated")
        )
        users = self.read().join(previous, "user_id", "left")
        return users.select(*self.columns, outcome.alias("outcome"))


class ListingValues:
    """The `fct_listing_ltv` table, updated as listings and predictions arrive in any order.

    In addition to `fact`, all predictions are stored twice: by id, to look up the version that a
    correction replaces, and by listing, to match a late-arriving listing to earlier predictions.
    """

    def __init__(self, warehouse: Warehouse) -> None:
        origin_ddl = "host_user_id string, listed_date date, city string, state string"
        value_ddl = "host_ltv decimal(14,2), model_version string"

        def make_table(name: str, schema: str, *key: str) -> KeyedTable:
            return KeyedTable(warehouse, name, schema, key, cluster_by=key[:1])

        id_ddl = "prediction_id string, listing_id string"
        composite_key = ("listing_id", "prediction_id")
        self.origins = make_table(
            "listing_origins",
            f"listing_id string, snapshot_date date, {origin_ddl}",
            "listing_id",
        )
        self.by_id = make_table(
            "predictions",
            f"{id_ddl}, {value_ddl}, line_id bigint, delivery_date date",
            "prediction_id",
        )
        self.by_listing = make_table(
            "predictions_by_listing", f"{id_ddl}, {value_ddl}", *composite_key
        )
        self.fact = make_table(
            "fct_listing_ltv", f"{id_ddl}, {origin_ddl}, {value_ddl}", *composite_key
        )
        self.tables = (self.origins, self.by_id, self.by_listing, self.fact)

    def rebuild(self, listings: DataFrame, predictions: DataFrame) -> DataFrame:
        """Rebuild all four tables and return the fact table."""
        origins = listing_origins(listings, *ORIGIN_ORDER)
        tasks = {
            "fact": lambda: self.fact.replace(
                _join_listing_origins(predictions, self.origins.replace(origins))
            ),
            "by_id": partial(self.by_id.replace, predictions),
            "by_listing": partial(self.by_listing.replace, predictions),
        }
        return run_concurrently(self.fact.spark, tasks)["fact"]

    def merge(
        self, listings: DataFrame, predictions: DataFrame, batch_id: int
    ) -> DataFrame:
        """Merge listing snapshots and predictions (with provenance); return changed fact rows."""
        self.fact.require_open(batch_id)
        if batch_id == 0:
            return self.rebuild(listings, predictions)
        earliest_first = ascending_nulls_last(ORIGIN_ORDER)
        tasks = {
            "moved": partial(
                self.origins.keep_first, listings, earliest_first, batch_id
            ),
            "accepted": partial(self._merge_predictions, predictions, batch_id),
        }
        results = run_concurrently(self.fact.spark, tasks)
        changed_ids, (accepted, tombstones) = (
            results["moved"].select("listing_id"),
            results["accepted"],
        )
        rematched = self.by_listing.lookup(LookupKeys(changed_ids), batch_id)
        affected_predictions = union_by_name(
            [rematched, lookup_join(accepted, changed_ids, ["listing_id"], "left_anti")]
        )
        listing_keys = LookupKeys(
            changed_ids.union(accepted.select("listing_id")).distinct()
        )
        updates = _join_listing_origins(
            affected_predictions, self.origins.lookup(listing_keys, batch_id)
        )
        return self.fact.upsert(union_by_name([updates, tombstones]), batch_id)

    def _merge_predictions(
        self, incoming: DataFrame, batch_id: int
    ) -> tuple[DataFrame, DataFrame]:
        """Upsert predictions; return those accepted and tombstones for any that changed listing."""
        accepted = self.by_id.keep_first(incoming, latest_delivered_first(), batch_id)
        replaced = self.by_id.lookup(
            LookupKeys(accepted.select("prediction_id")), batch_id - 1
        )
        stale_keys = replaced.select(self.fact.key).subtract(
            accepted.select(self.fact.key)
        )
        self.by_listing.upsert(
            union_by_name([accepted, stale_keys.withColumn("deleted", lit(True))]),
            batch_id,
        )
        return accepted, self.by_listing.deletions(batch_id)


class CampaignSpend(KeyedTable):
    """Spend per day and campaign, with the provenance of the line that last updated each key."""

    def __init__(self, warehouse: Warehouse) -> None:
        schema = (
            "date date, campaign_id string, channel string, spend_amount decimal(12,2), "
            "impressions int, attributed_signups int, line_id bigint, delivery_date date"
        )
        super().__init__(
            warehouse, "campaign_spend", schema, AD_SPEND.key, cluster_by=["date"]
        )

    def merge(self, incoming: DataFrame, batch_id: int) -> DataFrame:
        """Upsert spend rows with their provenance and return the rows written.

        Batch 0 is the initial load and is written as is, including duplicates and null keys.
        """
        if batch_id == 0:
            return self.upsert(incoming, batch_id)
        return self.keep_first(incoming, latest_delivered_first(), batch_id)


def _join_listing_origins(predictions: DataFrame, origins: DataFrame) -> DataFrame:
    return lookup_join(predictions, origins, ["listing_id"])
