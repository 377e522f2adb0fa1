"""Tests for the query plan properties needed to scale to very large, heavily skewed inputs."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    md5,
    spark_partition_id,
    uuid,
    when,
)

from cohortline import Inputs, Model
from cohortline.catalog import get_package_queries
from cohortline.deliveries.lines import read_lines
from cohortline.deliveries.merging import with_null_provenance
from cohortline.history.reservations import enrich_reservations
from cohortline.operators.joins import lookup_join
from cohortline.plans.incremental import IncrementalModel
from cohortline.session import session_settings
from cohortline.sources.schemas import MODEL_SOURCES, USERS
from tests.support import get_physical_plan
from tests.task_metrics import measured_tasks

LAZY_QUERIES = (
    get_package_queries("analytics")
    | get_package_queries("history")
    | get_package_queries("audit")
)
NO_BROADCAST_SETTINGS = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
# Lower the size thresholds so Spark handles a few tiny partitions like thousands of large ones.
SCALED_DOWN_SETTINGS = NO_BROADCAST_SETTINGS | {
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.files.maxPartitionBytes": "128k",
    "spark.sql.files.openCostInBytes": "16k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
}


@pytest.mark.parametrize("name", LAZY_QUERIES)
def test_plans_avoid_python_udfs_and_use_equi_joins(spark, tangled_dir, name):
    with session_settings(spark, NO_BROADCAST_SETTINGS):
        plan = get_physical_plan(LAZY_QUERIES[name](spark, tangled_dir))
    assert not re.search("Python|Pandas|CartesianProduct|NestedLoop", plan)
    # Only the decile query forces a broadcast; its bucket totals have a bounded row count.
    assert ("BroadcastExchange" in plan) == (name == "host_ltv_deciles")


def test_cohort_plan_scans_each_input_once_with_column_pruning(spark, tangled_dir):
    plan = get_physical_plan(Model.read(spark, tangled_dir).cohorts("monthly"))
    scans = [
        re.findall(r"(\w+):", schema) for schema in re.findall(r"struct<(.*)>", plan)
    ]
    assert sorted(scans) == [
        ["date", "channel", "spend_amount"],
        ["listing_id", "host_ltv"],
        ["listing_id", "host_user_id", "snapshot_date"],
        ["user_id", "join_date", "state", "acquisition_channel", "snapshot_date"],
    ]
    assert "Expand" not in plan
    assert plan.count("row_number(), 1, Partial") == 2


def test_cohort_joins_reuse_aggregation_shuffles(spark, tangled_dir):
    with session_settings(spark, NO_BROADCAST_SETTINGS):
        plan = get_physical_plan(Model.read(spark, tangled_dir).cohorts("monthly"))
    shuffles = [
        re.findall(r"(\w+)#", keys)
        for keys in re.findall(r"hashpartitioning(.*)", plan)
    ]
    assert sorted(shuffles) == [
        ["_groupingexpression"],
        ["date", "channel"],
        ["host_user_id"],
        ["join_date", "acquisition_channel"],
        ["listing_id"],
        ["listing_id"],
        ["listing_id", "host_user_id"],
        ["user_id"],
    ]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_lookup_join_splits_skewed_key_across_partitions(spark, how):
    key = when(col("id") % 3 == 0, 0).otherwise(col("id"))
    facts = spark.range(120_000, numPartitions=24).select(
        key.alias("key"), uuid().alias("load")
    )
    dimension = spark.range(120_000).groupBy(col("id").alias("key")).count()
    skew_settings = NO_BROADCAST_SETTINGS | {
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "200k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "200k",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_settings(spark, skew_settings):
        joined = lookup_join(facts, dimension, ["key"], how)
        partition_ids = (
            joined.select("load", spark_partition_id().alias("task")).toPandas().task
        )
    assert len(partition_ids) == 120_000
    assert partition_ids.value_counts().max() < 10_000


def test_as_of_join_uses_at_most_four_shuffles_per_history_table(spark, tangled_dir):
    with session_settings(spark, NO_BROADCAST_SETTINGS):
        plan = get_physical_plan(LAZY_QUERIES["as_of_join"](spark, tangled_dir))
    assert plan.count("hashpartitioning") <= 8


def test_restatement_does_not_rescan_history_or_landing_tables(spark, tangled_dir):
    input_files = get_package_queries("deliveries")["cohort_restatement"](
        spark, tangled_dir
    ).inputFiles()
    assert not re.search(
        f"{tangled_dir}/(users|listings|csv_landing)", " ".join(input_files)
    )


@pytest.mark.parametrize("job", ["as_of_join", "live_model"])
def test_skewed_key_does_not_overload_any_task(spark, warehouse, job):
    row_count = 90_000
    key = when(col("id") % 3 == 0, 0).otherwise(col("id"))
    date_columns = (
        "join_date",
        "snapshot_date",
        "listed_date",
        "date",
        "reservation_date",
    )
    column_exprs = {
        **dict.fromkeys(
            ["user_id", "host_user_id", "listing_id", "campaign_id"], F.hex(key)
        ),
        **dict.fromkeys(["prediction_id", "reservation_id"], md5(F.hex("id"))),
        **dict.fromkeys(["spend_amount", "impressions", "host_ltv"], F.hash("id")),
        **dict.fromkeys(date_columns, date_from_unix_date((key % 1_500).cast("int"))),
    }
    skewed_df = spark.range(row_count, numPartitions=16).withColumns(column_exprs)
    inputs = Inputs(lambda source: skewed_df.to(source.schema))
    with session_settings(spark, SCALED_DOWN_SETTINGS), measured_tasks(spark) as tasks:
        if job == "as_of_join":
            joined = enrich_reservations(
                inputs.reservations, inputs.users, inputs.listings
            )
            joined.write.format("noop").mode("append").save()
        else:
            for batch_id in (0, 1):
                batch_df = skewed_df.where(col("id") % 2 == batch_id)
                updates = {
                    s: with_null_provenance(batch_df.to(s.schema))
                    for s in MODEL_SOURCES
                }
                IncrementalModel(warehouse).apply(updates, batch_id)
    assert max(task.rows_received for task in tasks) < row_count / 9


def test_delivered_lines_are_parsed_once_without_a_shuffle(spark, tangled_dir):
    signups = (
        read_lines(spark, tangled_dir)
        .accepted(USERS)
        .where("snapshot_date = join_date")
    )
    plan = get_physical_plan(signups)
    assert "EqualTo(file_name,users_daily_snapshot.csv)" in plan
    assert plan.count("regexp_extract_all") == 1
    assert "Exchange" not in plan
