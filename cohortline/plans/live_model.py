"""The persisted model, rebuilt in full or updated incrementally in the same directory.

Cohorts are never final: a new listing can add value to a cohort from years ago, and one
late-arriving signup can trigger spend attribution for a whole signup cell (join date and channel).
Each batch therefore propagates changes by key, from input rows to listings, hosts, signup cells
and cohort periods. Each step reads only the buckets of the affected keys and writes only the
changed rows.
"""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from cohortline.deliveries.upserts import ListingValues, UserDimension
from cohortline.errors import CohortlineError
from cohortline.functions.measures import count_total, money_sum
from cohortline.functions.periods import GRAINS
from cohortline.model import cohorts
from cohortline.model.cohorts import CELL_KEY, COHORT_SCHEMA, cohort_table_name
from cohortline.model.tables import is_signup_row
from cohortline.operators.rows import union_by_name
from cohortline.session import run_concurrently
from cohortline.sources.schemas import AD_SPEND, LISTINGS, PREDICTIONS, USERS, Source
from cohortline.storage import files
from cohortline.storage.keyed_table import KeyedTable, LookupKeys
from cohortline.storage.warehouse import Warehouse

# `value_count` counts non-null predictions, to distinguish a zero sum from a null sum.
_VALUE_TOTALS_SCHEMA = (
    "listing_count bigint, value_count bigint, total_ltv decimal(38,2)"
)
_CELL_SCHEMA = (
    "join_date date, acquisition_channel string, user_count bigint, host_count bigint"
)
_SPEND_SCHEMA = (
    "date date, channel string, total_spend decimal(38,2), total_impressions bigint, "
    "spend_rows bigint"
)
_INTERNAL_COLUMNS = ("prediction_id", "spend_rows")
_COMMIT_FILE = "_last_batch"
_UNUSED_COLUMNS = {
    USERS: ["status"],
    LISTINGS: ["status", "monthly_price"],
    PREDICTIONS: ["predicted_at"],
    AD_SPEND: ["campaign_name"],
}


class LiveModel:
    """Incrementally maintained dimension, fact and cohort tables that match a full rebuild.

    Cohorts are stored at the daily grain and at each of `grains`. Incoming spend rows are added
    to the existing totals. A batch commits only after all of its tables are written. Until then,
    readers see the previous batch, and a retry starts from that state.
    """

    def __init__(self, warehouse: Warehouse, grains: Sequence[str] = GRAINS) -> None:
        def create_agg_table(
            name: str, schema: str, key: list[str], count_col: str
        ) -> KeyedTable:
            return KeyedTable(
                warehouse, name, schema, key, count_col, cluster_by=key[:1]
            )

        self.spark = warehouse.spark
        self.warehouse = warehouse
        self.users = UserDimension(warehouse)
        self.listing_values = ListingValues(warehouse)
        self.daily_spend = create_agg_table(
            "fct_ad_spend_daily", _SPEND_SCHEMA, ["date", "channel"], "spend_rows"
        )
        self.hosts = create_agg_table(
            "hosts",
            f"user_id string, {_VALUE_TOTALS_SCHEMA}",
            ["user_id"],
            "listing_count",
        )
        self.cells = create_agg_table(
            "signup_cells",
            f"{_CELL_SCHEMA}, {_VALUE_TOTALS_SCHEMA}",
            CELL_KEY,
            "user_count",
        )
        self.cohort_tables = {
            grain: KeyedTable(
                warehouse,
                cohort_table_name(grain),
                COHORT_SCHEMA,
                ["cohort_period"],
                "user_count",
            )
            for grain in ("daily", *grains)
        }
        self.tables = [
            *(self.users, *self.listing_values.tables, self.daily_spend),
            *(self.hosts, self.cells, *self.cohort_tables.values()),
        ]

    def last_batch(self) -> int:
        """Return the ID of the last committed batch, or -1 if there is none."""
        return int(files.read_text(self.spark, self.warehouse.path(_COMMIT_FILE)) or -1)

    def cohorts(self, grain: str) -> DataFrame:
        """Read the cohort table for `grain`, which is empty before the first batch."""
        return self.cohort_tables[grain].read(self.last_batch())

    def table(self, name: str) -> DataFrame:
        """Read a table without its internal columns. Raise if it is missing or incomplete."""
        (table,) = (table for table in self.tables if table.name == name)
        # A standalone table has no commit file and contains only base data.
        batch_id = int(
            files.read_text(self.spark, self.warehouse.path(_COMMIT_FILE)) or 0
        )
        if batch_id < 0:
            raise CohortlineError(
                f"the last rebuild of {self.warehouse.root} has not finished"
            )
        return table.read(batch_id).drop(*_INTERNAL_COLUMNS)

    def totals(self) -> DataFrame:
        """Return one row of grand totals from the small aggregate tables. Empty sums are null."""
        batch_id = self.last_batch()
        return union_by_name(
            [self.cells.read(batch_id), self.daily_spend.read(batch_id)]
        ).agg(
            count_total("user_count").alias("total_users"),
            count_total("host_count").alias("total_hosts"),
            money_sum(when(col("value_count") > 0, col("total_ltv"))).alias(
                "total_ltv"
            ),
            money_sum("total_spend").alias("total_spend"),
        )

    def rebuild(self, inputs: Mapping[Source, DataFrame]) -> None:
        """Overwrite every table as batch 0. Predictions and spend must include their provenance."""

        def rebuild_hosts() -> DataFrame:
            fact_df = self.listing_values.rebuild(inputs[LISTINGS], inputs[PREDICTIONS])
            return self.hosts.replace(_aggregate_by_host(fact_df))

        self._commit(-1)
        jobs = {
            "users": partial(self.users.rebuild, inputs[USERS]),
            "hosts": rebuild_hosts,
            "spend": partial(self.rebuild_spend, inputs[AD_SPEND]),
        }
        rebuilt_dfs = run_concurrently(self.spark, jobs)
        cells_df = self.cells.replace(
            _build_signup_cells(rebuilt_dfs["users"], rebuilt_dfs["hosts"])
        )
        attributed_df = cohorts.attribute_spend(cells_df, rebuilt_dfs["spend"])
        self.replace_cohorts(cohorts.build_cohort_table(attributed_df, "daily"))
        self._commit(0)

    def replace_cohorts(self, daily_cohorts_df: DataFrame) -> None:
        """Overwrite the cohort tables, rolling up coarser grains from the stored daily table."""
        # There is only one row per calendar day, so use a single partition to avoid a shuffle.
        stored_daily_df = (
            self.cohort_tables["daily"].replace(daily_cohorts_df).coalesce(1)
        )
        write_jobs = {
            grain: partial(
                table.replace,
                cohorts.build_cohort_table(stored_daily_df, grain, "cohort_period"),
            )
            for grain, table in self.cohort_tables.items()
            if grain != "daily"
        }
        run_concurrently(self.spark, write_jobs)

    def apply(self, batch_inputs: Mapping[Source, DataFrame], batch_id: int) -> None:
        """Merge a batch unless it is already committed. Takes the same four inputs as `rebuild`."""
        last_batch_id = self.last_batch()
        if batch_id < last_batch_id:
            raise CohortlineError(
                f"the model is past batch {batch_id}; was its checkpoint lost?"
            )
        if batch_id == 0:
            self.rebuild(batch_inputs)
        elif batch_id > last_batch_id:
            self._merge(batch_inputs, batch_id)
            self._commit(batch_id)

    def compact(self) -> None:
        """Compact the committed batches into each table's base data."""
        if (batch_id := self.last_batch()) < 0:
            raise CohortlineError(f"{self.warehouse.root} holds no complete model")
        run_concurrently(
            self.spark,
            {table: partial(table.compact, batch_id) for table in self.tables},
        )

    def rebuild_spend(self, spend_df: DataFrame) -> DataFrame:
        """Overwrite and return the daily spend fact table."""
        return self.daily_spend.replace(
            aggregate_daily_spend(get_spend_contributions(spend_df))
        )

    def merge_spend(self, spend_df: DataFrame, batch_id: int) -> DataFrame:
        """Update the daily spend fact table and return the changed rows."""
        return self.daily_spend.add(get_spend_contributions(spend_df), batch_id)

    def _commit(self, batch_id: int) -> None:
        files.write_text(self.spark, self.warehouse.path(_COMMIT_FILE), str(batch_id))

    def _merge(self, batch_inputs: Mapping[Source, DataFrame], batch_id: int) -> None:
        with Warehouse(self.spark).drafts() as staging:
            jobs = {
                "users": partial(self.users.merge, batch_inputs[USERS], batch_id),
                "hosts": partial(self._merge_hosts, batch_inputs, batch_id, staging),
                "spend": partial(self.merge_spend, batch_inputs[AD_SPEND], batch_id),
            }
            changes = run_concurrently(self.spark, jobs)
            user_keys = _union_keys(
                changes["users"].select("user_id"), changes["hosts"].select("user_id")
            )
            before_df, after_df = (
                _build_signup_cells(
                    self.users.lookup(user_keys, as_of),
                    self.hosts.lookup(user_keys, as_of),
                )
                for as_of in (batch_id - 1, batch_id)
            )
            cells_df = self.cells.add(
                staging.replace("cells", _compute_delta(before_df, after_df, CELL_KEY)),
                batch_id,
            )
        date_keys = _union_keys(
            cells_df.select("join_date"), changes["spend"].select("date")
        )
        self._update_cohorts(date_keys, batch_id)

    def _merge_hosts(
        self,
        batch_inputs: Mapping[Source, DataFrame],
        batch_id: int,
        staging: Warehouse,
    ) -> DataFrame:
        """Merge listings and predictions, then apply the resulting deltas to the host totals."""
        changes_df = self.listing_values.merge(
            batch_inputs[LISTINGS], batch_inputs[PREDICTIONS], batch_id
        )
        listing_keys = _union_keys(changes_df.select("listing_id"))
        fact_table = self.listing_values.fact
        before_df, after_df = (
            _aggregate_by_host(fact_table.lookup(listing_keys, as_of))
            for as_of in (batch_id - 1, batch_id)
        )
        return self.hosts.add(
            staging.replace("hosts", _compute_delta(before_df, after_df, ["user_id"])),
            batch_id,
        )

    def _update_cohorts(self, date_keys: LookupKeys, batch_id: int) -> None:
        """Upsert the periods containing `date_keys`. Periods left with no users get a tombstone."""
        daily_table = self.cohort_tables["daily"]
        affected_dates_df = date_keys.values.dropna()
        cells_df = self.cells.lookup(date_keys, batch_id)
        attributed_df = cohorts.attribute_spend(
            cells_df, self.daily_spend.lookup(date_keys, batch_id)
        )
        changes_df = daily_table.upsert(
            cohorts.build_cohort_table(
                union_by_name([attributed_df, affected_dates_df]), "daily"
            ),
            batch_id,
        )
        change_flags_df = changes_df.select(
            "cohort_period", lit(1).cast("bigint").alias("touched")
        )

        def upsert_rollup(grain: str) -> None:
            all_days_df = union_by_name([daily_table.read(batch_id), change_flags_df])
            periods_df = cohorts.build_cohort_table(all_days_df, grain, "cohort_period")
            self.cohort_tables[grain].upsert(
                periods_df.filter(col("touched") > 0), batch_id
            )

        coarser_grains = (grain for grain in self.cohort_tables if grain != "daily")
        run_concurrently(
            self.spark,
            {grain: partial(upsert_rollup, grain) for grain in coarser_grains},
        )


def prune_input(source: Source, df: DataFrame) -> DataFrame:
    """Keep only the rows and columns the stored model uses. Supports streaming DataFrames."""
    return (df.filter(is_signup_row()) if source is USERS else df).drop(
        *_UNUSED_COLUMNS[source]
    )


def get_spend_contributions(spend_df: DataFrame) -> DataFrame:
    """Return each campaign row's contribution to the daily spend fact table."""
    return spend_df.select(
        "date",
        "channel",
        col("spend_amount").alias("total_spend"),
        col("impressions").alias("total_impressions"),
        lit(1).alias("spend_rows"),
    )


def aggregate_daily_spend(contributions_df: DataFrame) -> DataFrame:
    """Aggregate the output of `get_spend_contributions` by date and channel.

    A key that appears without any contributions gets a `spend_rows` of 0.
    """
    return contributions_df.groupBy("date", "channel").agg(
        F.sum("total_spend").alias("total_spend"),
        F.sum("total_impressions").alias("total_impressions"),
        count("spend_rows").alias("spend_rows"),
    )


def _union_keys(*key_dfs: DataFrame) -> LookupKeys:
    return LookupKeys(
        union_by_name(df.toDF(*key_dfs[0].columns) for df in key_dfs).distinct()
    )


def _aggregate_by_host(fact_df: DataFrame) -> DataFrame:
    with_host_df = fact_df.withColumnRenamed("host_user_id", "user_id").dropna(
        subset="user_id"
    )
    listing_totals_df = with_host_df.groupBy("user_id", "listing_id").agg(
        lit(1).cast("bigint").alias("listing_count"),
        count("host_ltv").alias("value_count"),
        F.sum("host_ltv").alias("total_ltv"),
    )
    return cohorts.roll_up(listing_totals_df, "user_id")


def _build_signup_cells(users_df: DataFrame, hosts_df: DataFrame) -> DataFrame:
    return cohorts.signup_cells(
        users_df, hosts_df.withColumn("host_count", lit(1).cast("bigint"))
    )


def _compute_delta(
    before_df: DataFrame, after_df: DataFrame, key: list[str]
) -> DataFrame:
    """Return additive delta rows: `after_df` unioned with the negated measures of `before_df`."""
    negated_measures = {
        name: -col(name) for name in before_df.columns if name not in key
    }
    return after_df.unionByName(before_df.withColumns(negated_measures))
