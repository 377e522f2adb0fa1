"""Incremental refresh that applies late-arriving and corrected deliveries to the stored model."""

from functools import partial

from pyspark.sql import DataFrame

from cohortline.deliveries.lines import DeliveredLines
from cohortline.deliveries.loading import quarantine
from cohortline.deliveries.merging import with_null_provenance, filter_usable_lines
from cohortline.deliveries.upserts import CampaignSpend
from cohortline.errors import MissingInputError
from cohortline.operators.rows import union_by_name
from cohortline.plans.live_model import (
    LiveModel,
    aggregate_daily_spend,
    get_spend_contributions,
)
from cohortline.session import run_concurrently
from cohortline.sources.inputs import Inputs
from cohortline.sources.schemas import MODEL_SOURCES
from cohortline.storage.keyed_table import LookupKeys
from cohortline.storage.warehouse import Warehouse


class IncrementalModel(LiveModel):
    """A live model updated from deliveries, with spend upserted by date and campaign.

    A full refresh writes this same model. To recover from an interruption, reapply the same
    deliveries: merging is idempotent.
    """

    def __init__(self, warehouse: Warehouse) -> None:
        super().__init__(warehouse)
        self.campaign_spend = CampaignSpend(warehouse)
        self.tables.append(self.campaign_spend)

    def rebuild_from(self, inputs: Inputs) -> None:
        """Rebuild the model from `inputs`, discarding all previously applied deliveries."""
        self.rebuild(
            {source: with_null_provenance(inputs[source]) for source in MODEL_SOURCES}
        )

    def start(self, inputs: Inputs) -> None:
        """Build the initial model from `inputs`, unless the warehouse already contains one."""
        if self.last_batch() < 0:
            self.rebuild_from(inputs)

    def apply_deliveries(self, lines: DeliveredLines) -> None:
        """Merge the well-formed lines as one batch and quarantine the rest."""
        batch_id = self.last_batch() + 1
        if batch_id == 0:
            raise MissingInputError(f"{self.warehouse.root} holds no starting model")
        with lines.parsed_once():
            updates = {
                source: filter_usable_lines(lines, source) for source in MODEL_SOURCES
            }
            steps = {
                "merge": partial(self.apply, updates, batch_id),
                "quarantine": partial(quarantine, lines, self.warehouse),
            }
            run_concurrently(self.spark, steps)

    def rebuild_spend(self, spend_df: DataFrame) -> DataFrame:
        """Rebuild spend, also storing the campaign-level rows for later upserts."""
        return super().rebuild_spend(self.campaign_spend.replace(spend_df))

    def merge_spend(self, spend_df: DataFrame, batch_id: int) -> DataFrame:
        """Upsert campaign rows and reaggregate their dates, including channels left empty."""
        affected_dates = LookupKeys(
            self.campaign_spend.merge(spend_df, batch_id).select("date").distinct()
        )
        current_df = get_spend_contributions(
            self.campaign_spend.lookup(affected_dates, batch_id)
        )
        previous_keys_df = self.daily_spend.lookup(affected_dates, batch_id - 1).select(
            "date", "channel"
        )
        return self.daily_spend.upsert(
            aggregate_daily_spend(union_by_name([current_df, previous_keys_df])),
            batch_id,
        )
