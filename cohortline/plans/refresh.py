"""Full refresh: rebuild and store seven tables, export four reports and summarize the result.

Every output is fully overwritten and none depends on its previous contents. The refresh is
therefore idempotent, and an interrupted run is recovered by rerunning it.
"""

import logging
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, Row, SparkSession

from cohortline.errors import CohortlineError
from cohortline.model import reports
from cohortline.plans import outputs
from cohortline.plans.incremental import IncrementalModel
from cohortline.plans.live_model import prune_input
from cohortline.session import run_concurrently
from cohortline.sources.inputs import Inputs, read_csv_inputs
from cohortline.sources.schemas import MODEL_SOURCES, Source
from cohortline.storage import files
from cohortline.storage.warehouse import Warehouse

log = logging.getLogger(__name__)

_STATUS_FILE = "_refresh_status"


@dataclass(frozen=True)
class RefreshSummary:
    """Result of a refresh: row counts per table and export, plus three small summaries."""

    row_counts: dict[str, int]
    totals: Row
    years: list[Row]
    first_months: list[Row]


def refresh(spark: SparkSession, input_dir: str, output_dir: str) -> RefreshSummary:
    """Rebuild everything in `output_dir` from the five CSV inputs in `input_dir`.

    The model's inputs are fully parsed, pruned and staged in temporary storage before any output
    is written, so a missing file or malformed record leaves the existing outputs unchanged.
    """
    inputs = read_csv_inputs(spark, input_dir)
    with Warehouse(spark).drafts() as staging:

        def stage_input(source: Source) -> DataFrame:
            pruned_df = prune_input(source, inputs[source])
            return staging.replace(source.name, pruned_df).to(source.schema)

        staged_dfs = run_concurrently(
            spark, {source: partial(stage_input, source) for source in MODEL_SOURCES}
        )
        return rebuild(Inputs(staged_dfs.get), Warehouse(spark, output_dir))


def rebuild(inputs: Inputs, warehouse: Warehouse) -> RefreshSummary:
    """Run a full refresh from `inputs`, regardless of their source format."""
    model = IncrementalModel(warehouse)
    read_cohorts = partial(outputs.read_cohort_table, warehouse)
    post_build_jobs = {
        "tables": partial(_count_stored_rows, warehouse),
        "exports": partial(outputs.export_cohorts, warehouse),
        "totals": lambda: model.totals().collect()[0],
        "years": lambda: reports.build_yearly_overview(
            read_cohorts("yearly")
        ).collect(),
        "first_months": lambda: reports.preview_earliest_months(
            read_cohorts("monthly")
        ).collect(),
    }
    with _track_refresh_status(warehouse):
        model.rebuild_from(inputs)
        results = run_concurrently(warehouse.spark, post_build_jobs)
    summary = RefreshSummary(results.pop("tables") | results.pop("exports"), **results)
    log.info("refreshed %s: %s", warehouse.root, summary)
    return summary


def maintain(warehouse: Warehouse) -> None:
    """Compact the stored model to remove superseded rows, then regenerate the exports.

    Query results do not change. If interrupted, all outputs remain readable and the next run
    completes the work.
    """
    IncrementalModel(warehouse).compact()
    outputs.export_cohorts(warehouse)


def read_refresh_status(warehouse: Warehouse) -> str | None:
    """Return `running`, `failed` or `succeeded`, or None before the first refresh.

    Only `succeeded` guarantees that all outputs come from the same run.
    """
    return files.read_text(warehouse.spark, warehouse.path(_STATUS_FILE))


def read_report(warehouse: Warehouse, grain: str) -> DataFrame:
    """Build the `grain` report from its stored table. Raise if the last refresh is incomplete."""
    status = read_refresh_status(warehouse)
    if status not in (None, "succeeded"):
        raise CohortlineError(
            f"the last refresh of {warehouse.root} has the status {status}"
        )
    return reports.report(outputs.read_cohort_table(warehouse, grain), grain)


@contextmanager
def _track_refresh_status(warehouse: Warehouse) -> Iterator[None]:
    write_status = partial(
        files.write_text, warehouse.spark, warehouse.path(_STATUS_FILE)
    )
    write_status("running")
    try:
        yield
    except Exception as exc:
        log.error("refresh of %s failed and must be run again: %s", warehouse.root, exc)
        write_status("failed")
        raise
    write_status("succeeded")


def _count_stored_rows(warehouse: Warehouse) -> dict[str, int]:
    tables = {name: outputs.read_table(warehouse, name) for name in outputs.TABLES}
    counts = dict(outputs.row_counts(tables).collect())
    return {name: counts[name] for name in tables}
