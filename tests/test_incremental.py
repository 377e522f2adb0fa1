"""Tests that an incremental refresh matches a full rebuild over the merged inputs."""

from datetime import date
from pathlib import Path

import pytest

from cohortline import Inputs, Model, read_inputs
from cohortline.deliveries import loading
from cohortline.deliveries import queries as deliveries
from cohortline.deliveries.lines import DeliveredLines
from cohortline.deliveries.merging import merge_inputs
from cohortline.errors import MissingInputError
from cohortline.functions.periods import GRAINS
from cohortline.operators.rows import create_small_df
from cohortline.plans import outputs, refresh
from cohortline.plans.incremental import IncrementalModel
from cohortline.sources.schemas import (
    AD_SPEND,
    LANDING,
    LISTINGS,
    PREDICTIONS,
    USERS,
    Source,
)
from tests import samples
from tests.support import (
    assert_lines,
    assert_same_rows,
    data_dir,
    split_by_delivery_date,
    collect_sorted_rows,
)
from tests.task_metrics import measured_tasks


def assert_equals_rebuild(
    model: IncrementalModel, inputs: Inputs, lines: DeliveredLines
) -> None:
    rebuilt = Model(merge_inputs(inputs, lines))
    for name, expected in rebuilt.base_tables.items():
        assert model.table(name).dtypes == expected.dtypes
        assert_same_rows(model.table(name), expected)
    for grain in GRAINS:
        assert_same_rows(model.cohorts(grain), rebuilt.cohorts(grain))


def make_delivery(spark, *lines: tuple[Source, str]) -> DeliveredLines:
    rows = [
        (line_id, date(2026, 5, 26), source.file_name, ",".join(source.columns), line)
        for line_id, (source, line) in enumerate(lines)
    ]
    return DeliveredLines(create_small_df(spark, rows, LANDING.schema.toDDL()))


def test_out_of_order_replayed_and_interrupted_deliveries(
    tangled, warehouse, monkeypatch
):
    first, second, third = split_by_delivery_date(tangled[LANDING])
    model = IncrementalModel(warehouse)
    model.start(tangled)
    model.apply_deliveries(third)

    def read_published_rows() -> list[list[tuple]]:
        return [
            collect_sorted_rows(model.cohorts("daily")),
            collect_sorted_rows(model.table("dim_users")),
        ]

    def raise_disk_error(*_):
        raise OSError("disk lost")

    rows_before_failure = read_published_rows()
    monkeypatch.setattr(model.cohort_tables["yearly"], "upsert", raise_disk_error)
    with pytest.raises(OSError, match="disk lost"):
        model.apply_deliveries(second)
    assert read_published_rows() == rows_before_failure

    resumed = IncrementalModel(warehouse)
    resumed.start(tangled)
    for lines in (first, second, third):
        resumed.apply_deliveries(lines)
    all_lines = DeliveredLines(tangled[LANDING])
    assert_equals_rebuild(resumed, tangled, all_lines)
    assert_same_rows(loading.read_quarantine(warehouse), all_lines.rejected())


def test_apply_deliveries_requires_initialized_model(spark, warehouse):
    with pytest.raises(MissingInputError, match="no starting model"):
        IncrementalModel(warehouse).apply_deliveries(make_delivery(spark))


def test_corrections_rewrite_only_affected_periods(spark, sample, warehouse):
    lines = make_delivery(
        spark,
        (USERS, "U07,2023-01-02,WA,active,tiktok,2023-01-02"),
        (LISTINGS, "L9,U08,active,Ava,WA,10.00,2023-02-04,2023-02-04"),
        (PREDICTIONS, "P4,L404,1.00,v2,2023-03-01T00:00:00"),
        (AD_SPEND, "2023-02-01,C4,Stories,tiktok,11.00,100,0"),
    )
    model = IncrementalModel(warehouse)
    model.start(sample.inputs)
    model.apply_deliveries(lines)
    assert_equals_rebuild(model, sample.inputs, lines)

    # U07 empties its old cohort and picks up the spend of a new (date, channel) cell, P4 moves to
    # another listing, L9 joins to the previously unmatched P9, and the only campaign in U08's cell
    # moves to another channel.
    changes_df = warehouse.read("fct_ltv_cac_daily/_changes/0000000001")
    assert_lines(
        changes_df.select("cohort_period", "user_count", "total_ltv", "total_cac"),
        """
        2023-01-02,3,0.00,25.00
        2023-01-03,0,0.00,0.00
        2023-02-01,1,777.00,0.00
        """,
    )


def test_all_jobs_and_readers_work_on_full_refresh_output(
    spark, sample, tmp_path, warehouse
):
    def assert_yearly_ltv(expected: str) -> None:
        assert_lines(
            refresh.read_report(warehouse, "yearly").select("total_ltv"), expected
        )
        outputs.register_tables(warehouse)
        assert_lines(spark.sql("SELECT total_ltv FROM fct_ltv_cac_yearly"), expected)
        outputs.export_cohorts(warehouse)
        assert_lines(
            outputs.read_export(warehouse, "yearly").select("total_ltv"), expected
        )

    input_dir = samples.write_csv(tmp_path / "input")
    model = IncrementalModel(warehouse)
    refresh.refresh(spark, input_dir, warehouse.root)
    assert_yearly_ltv("1500.50\n500.00")

    lines = make_delivery(spark, (PREDICTIONS, "P4,L1,1.00,v2,2023-03-01T00:00:00"))
    model.apply_deliveries(lines)
    assert_yearly_ltv("1501.50\n300.00")

    refresh.maintain(warehouse)
    assert not list(Path(warehouse.root).rglob("_changes"))
    assert_equals_rebuild(model, sample.inputs, lines)

    model.apply_deliveries(lines)
    assert_yearly_ltv("1501.50\n300.00")

    refresh.refresh(spark, input_dir, warehouse.root)
    assert_yearly_ltv("1500.50\n500.00")


def test_merging_single_input_updates_stored_cohorts(
    spark, tangled, tangled_dir, warehouse
):
    refresh.rebuild(tangled, warehouse)
    merged_df = deliveries.dim_users_merge(spark, tangled_dir, warehouse.root)
    assert_same_rows(merged_df, deliveries.dim_users_merge(spark, tangled_dir))
    user_lines = DeliveredLines(tangled[LANDING]).of_file(USERS)
    assert_equals_rebuild(IncrementalModel(warehouse), tangled, user_lines)


@pytest.mark.parametrize("lost", ["_SUCCESS", "*.parquet"])
def test_read_report_raises_on_unreadable_table(sample, warehouse, lost):
    IncrementalModel(warehouse).replace_cohorts(sample.cohorts("daily"))
    for path in Path(warehouse.path("fct_ltv_cac_monthly")).glob(lost):
        path.unlink()
    with pytest.raises(MissingInputError, match="no table fct_ltv_cac_monthly"):
        refresh.read_report(warehouse, "monthly")


def test_small_delivery_avoids_full_scan(spark, warehouse):
    inputs = read_inputs(spark, data_dir("sf0.1"))
    model = IncrementalModel(warehouse)
    model.start(inputs)
    ltv_rows = (
        model.listing_values.fact.read().dropna().orderBy("prediction_id").take(3)
    )
    lines = make_delivery(
        spark,
        (USERS, f"{ltv_rows[0].host_user_id},2021-05-24,WA,active,tiktok,2021-05-24"),
        (
            LISTINGS,
            f"{ltv_rows[1].listing_id},{ltv_rows[0].host_user_id},,,,,,2021-05-24",
        ),
        (PREDICTIONS, f"{ltv_rows[2].prediction_id},{ltv_rows[2].listing_id},1.00,v9,"),
        (AD_SPEND, "2023-02-01,C4,Stories,tiktok,11.00,100,0"),
    )
    with measured_tasks(spark) as tasks:
        model.apply_deliveries(lines)
    assert 0 < sum(task.rows_scanned for task in tasks) < 60_000
    assert_same_rows(
        model.cohorts("daily"), Model(merge_inputs(inputs, lines)).cohorts("daily")
    )
