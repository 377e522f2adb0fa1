"""Audit job that runs all data quality checks and stores their findings and pass/fail verdicts."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from cohortline.audit import rules, structure
from cohortline.functions.measures import count_total
from cohortline.operators.rows import union_by_name, pad_with_labels
from cohortline.session import run_concurrently
from cohortline.sources.inputs import Inputs
from cohortline.storage.warehouse import Warehouse

CHECKS = {
    "audit_keys": structure.keys,
    "audit_references": structure.foreign_keys,
    "audit_domains": structure.domains,
    "audit_snapshot_rules": rules.snapshot_rules,
    "audit_predictions": rules.predictions,
    "audit_reservation_amounts": rules.reservation_amounts,
}
VERDICTS_TABLE = "audit_verdicts"


def run_audit(inputs: Inputs, warehouse: Warehouse) -> DataFrame:
    """Run all checks, write their findings and verdicts, and return the verdicts.

    Checks run concurrently, and each runs to completion even if another fails.
    """

    def run_check(name: str) -> DataFrame:
        return warehouse.replace(name, CHECKS[name](inputs))

    findings = run_concurrently(
        warehouse.spark, {name: partial(run_check, name) for name in CHECKS}
    )
    return warehouse.replace(VERDICTS_TABLE, compute_verdicts(findings))


def compute_verdicts(findings: Mapping[str, DataFrame]) -> DataFrame:
    """Return the violation count and pass/fail status of each check."""
    violation_specs = {
        "presence": ("audit_keys", col("row_count") == 0),
        "keys": ("audit_keys", col("null_key_rows") + col("surplus_rows")),
        "references": ("audit_references", col("null_rows") + col("orphan_rows")),
        "domains": ("audit_domains", col("row_count")),
        "snapshot_rules": ("audit_snapshot_rules", lit(1)),
        "predictions": ("audit_predictions", lit(1)),
        "reservation_amounts": ("audit_reservation_amounts", lit(1)),
    }
    violation_counts = union_by_name(
        findings[table].select(
            lit(name).alias("check_name"), count.cast("bigint").alias("found")
        )
        for name, (table, count) in violation_specs.items()
    )
    return (
        pad_with_labels(violation_counts, "check_name", list(violation_specs))
        .groupBy("check_name")
        .agg(count_total("found").alias("violations"))
        .withColumn("passed", col("violations") == 0)
    )
