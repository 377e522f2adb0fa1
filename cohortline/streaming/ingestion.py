"""Streaming ingestion of delivered CSV lines."""

from pyspark.sql import DataFrame

from cohortline.deliveries import loading
from cohortline.deliveries.lines import DeliveredLines
from cohortline.sources.inputs import Inputs
from cohortline.sources.schemas import LANDING
from cohortline.streaming.base import StreamJob


class DeliveryIngestion(StreamJob):
    """Appends each line to its typed table or the quarantine table, one partition per batch."""

    sources = (LANDING,)

    def transform(self, streams: Inputs) -> DataFrame:
        return streams[LANDING]

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        def write_partition(table: str, lines: DataFrame) -> None:
            self.warehouse.replace(f"{table}/batch={batch_id}", lines)

        loading.route_lines(DeliveredLines(batch_df), write_partition)

    def result(self) -> DataFrame:
        """Return stored line counts by delivery date, file and outcome."""
        return loading.count_stored_lines(self.warehouse)
