"""Audits and reconciliations over an input directory. Inputs and reports are never modified."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from cohortline.audit import reconciliation, repairs, rules
from cohortline.audit.job import run_audit
from cohortline.model.cohorts import diff_cohorts
from cohortline.model.relations import Model
from cohortline.model.staging import STAGING_VIEWS, register_staging_views
from cohortline.session import run_concurrently
from cohortline.sources.inputs import read_inputs
from cohortline.storage.warehouse import Warehouse


def source_audit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run all data quality checks, store the findings and return a verdict per check."""
    return run_audit(read_inputs(spark, data_dir), Warehouse(spark, output_dir))


def audit_snapshot_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return users and listings whose snapshot history violates a model assumption."""
    return rules.snapshot_rules(read_inputs(spark, data_dir))


def audit_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return listings without exactly one non-null prediction, made on the listing date."""
    return rules.predictions(read_inputs(spark, data_dir))


def audit_reservation_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return reservations whose amount differs from the monthly price times the duration."""
    return rules.reservation_amounts(read_inputs(spark, data_dir))


def spend_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split total ad spend into spend attributed to cohorts and spend excluded from reports."""
    model = Model.read(spark, data_dir)
    return reconciliation.spend(model.dim_users, model.fct_ad_spend_daily)


def ltv_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split total predicted LTV into reported and excluded amounts, with exclusion reasons."""
    model = Model.read(spark, data_dir)
    inputs = model.inputs
    return reconciliation.value(
        inputs.predictions, model.listing_origins(), inputs.users
    )


def signup_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare signups reported by ad platforms with actual signups, per day and channel."""
    model = Model.read(spark, data_dir)
    return reconciliation.signups(model.dim_users, model.inputs.ad_spend)


def double_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate bookings recorded under different IDs."""
    return rules.double_submissions(read_inputs(spark, data_dir).reservations)


def signup_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods of consecutive days with no signups, and their unattributed ad spend."""
    model = Model.read(spark, data_dir)
    return repairs.signup_outages(model.signups, model.inputs.ad_spend)


def input_repair_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare monthly cohorts before and after repairing obvious data quality issues."""
    inputs = read_inputs(spark, data_dir)
    repaired = Model(repairs.repair_inputs(inputs))
    return diff_cohorts(Model(inputs).cohorts("monthly"), repaired.cohorts("monthly"))
