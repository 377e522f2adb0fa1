"""Approximate queries over an input directory."""

from pyspark.sql import DataFrame, SparkSession

from cohortline.analytics.hosts import get_known_hosts
from cohortline.estimates import bootstrap, sketches
from cohortline.model.relations import Model
from cohortline.sources.inputs import read_inputs
from cohortline.storage.warehouse import Warehouse


def source_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row, null and approximate distinct counts for every column of the five inputs."""
    return sketches.profile_inputs(read_inputs(spark, data_dir))


def approx_distinct_renters(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write daily renter sketches and estimate distinct renters at all four grains."""
    daily_sketches = sketches.daily_renters(read_inputs(spark, data_dir).reservations)
    stored_sketches = Warehouse(spark, output_dir).replace(
        "daily_renters", daily_sketches
    )
    return sketches.estimate_renters_by_grain(stored_sketches)


def approx_ltv_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate predicted LTV quantiles per model version and quarter to detect drift."""
    return sketches.estimate_value_quantiles(read_inputs(spark, data_dir).predictions)


def dominant_accounts(
    spark: SparkSession, data_dir: str, share: float = 0.002
) -> DataFrame:
    """Find the hosts, renters and listings that dominate marketplace activity."""
    return sketches.find_dominant_accounts(read_inputs(spark, data_dir), share)


def ltv_cac_interval(
    spark: SparkSession,
    data_dir: str,
    coverage: float = 0.9,
    replicates: int = 400,
    seed: int = 0,
) -> DataFrame:
    """Bootstrap monthly LTV/CAC confidence intervals, which widen when a few hosts dominate LTV."""
    model = Model.read(spark, data_dir)
    hosts = get_known_hosts(model.dim_users, model.host_values)
    return bootstrap.bootstrap_ratio_intervals(
        model.cohorts("monthly"), hosts, coverage, replicates, seed
    )
