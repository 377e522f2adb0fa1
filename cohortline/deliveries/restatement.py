"""Compute how deliveries restate the published cohorts."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from cohortline.deliveries.lines import DeliveredLines
from cohortline.deliveries.merging import merge_rows, filter_usable_lines
from cohortline.model.cohorts import diff_cohorts
from cohortline.model.relations import Model
from cohortline.sources.inputs import Inputs
from cohortline.sources.schemas import LISTINGS, MODEL_SOURCES, USERS
from cohortline.storage.warehouse import Warehouse


def compute_restatement(inputs: Inputs, lines: DeliveredLines, grain: str) -> DataFrame:
    """Return the periods at `grain` that `lines` change, with their deltas.

    Each snapshot history is scanned once and reduced to the row the model uses per user or listing.
    That row takes precedence over the rest, so late rows only need to be compared with it.
    """
    model = Model(inputs)
    tables = {
        USERS.name: model.dim_users.withColumn("snapshot_date", col("join_date")),
        LISTINGS.name: model.listing_origins("snapshot_date"),
        **{
            f"late_{source.name}": filter_usable_lines(lines, source)
            for source in MODEL_SOURCES
        },
    }
    stored = Warehouse(lines.landing.sparkSession).replace_all(tables)
    before = Inputs(
        lambda s: stored[s.name].to(s.schema) if s.name in stored else inputs[s]
    )
    after = Inputs(lambda s: merge_rows(s, before[s], stored[f"late_{s.name}"]))
    return diff_cohorts(Model(before).cohorts(grain), Model(after).cohorts(grain))
