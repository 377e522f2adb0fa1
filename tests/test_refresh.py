"""Tests for the full refresh, from CSV to tables and exports. Malformed lines are synthetic."""

import csv
from decimal import Decimal
from pathlib import Path

import pytest

from cohortline import Warehouse, read_csv_inputs
from cohortline.errors import CohortlineError, MissingInputError
from cohortline.plans import outputs, queries, refresh
from cohortline.session import session_settings
from cohortline.sources.schemas import AD_SPEND, LISTINGS, PREDICTIONS, SOURCES, USERS
from tests import samples
from tests.support import assert_same_rows, collect_sorted_rows

EXPECTED_WEEKLY_EXPORT = """\
cohort_period,user_count,host_count,listing_count,total_ltv,total_cac,ltv_cac_ratio
2022-12-26,4,2,3,1800.50,190.00,9.476315789473684
2023-01-02,3,1,1,200.00,0.00,
2023-01-30,2,0,0,0.00,10.00,0.0
"""

VALID_LINE = "2023-01-01,C3,Clips,tiktok,40.00,1,1\n"
MALFORMED_CASES = {
    "a value in an unused column": (
        LISTINGS,
        "L7,U01,active,Ava,CA,cheap,2023-01-05,2023-01-05\n",
    ),
    "a date in an unused row": (
        USERS,
        "U01,2022-12-31,TX,paused,facebook,2023-02-30\n",
    ),
    "an amount in a row without a key": (
        PREDICTIONS,
        "P7,,1e3,v1,2023-01-05T08:00:00\n",
    ),
    "too few fields": (AD_SPEND, "2023-01-01,C3,Clips,tiktok,40.00\n"),
    "too many fields": (AD_SPEND, "2023-01-01,C3,Clips,tiktok,40.00,1,1,1\n"),
    "an unclosed first quote": (
        AD_SPEND,
        '"2023-01-01,C3,Clips,tiktok,40.00,1,1\n' + VALID_LINE,
    ),
    "an unclosed quote": (
        LISTINGS,
        'L7,U01,active,"Ava,CA,1.00,2023-01-05,2023-01-05\n',
    ),
    "an unclosed last quote": (
        AD_SPEND,
        '2023-01-01,C3,Clips,tiktok,40.00,1,"1\n' + VALID_LINE,
    ),
    "two unclosed quotes": (
        AD_SPEND,
        ('2023-01-01,C3,"open,tiktok,40.00,1,1\n' + VALID_LINE) * 2,
    ),
}


class FailingWarehouse(Warehouse):
    """A warehouse that raises OSError when replacing the specified table."""

    def __init__(self, warehouse: Warehouse, table: str) -> None:
        super().__init__(warehouse.spark, warehouse.root)
        self.table = table

    def replace(self, name, rows, **options):
        if name == self.table:
            raise OSError("disk lost")
        return super().replace(name, rows, **options)


def read_warehouse_contents(warehouse: Warehouse) -> dict[str, object]:
    exports = {
        path.name: path.read_text() for path in Path(warehouse.root).glob("*.csv")
    }
    tables = {name: outputs.read_table(warehouse, name) for name in outputs.TABLES}
    return exports | {
        name: collect_sorted_rows(table) for name, table in tables.items()
    }


def test_refresh_writes_outputs_returns_summary_and_is_idempotent(
    spark, tmp_path, warehouse
):
    input_dir = samples.write_csv(tmp_path / "input")
    summary = refresh.refresh(spark, input_dir, warehouse.root)
    assert list(summary.row_counts.values()) == [9, 5, 6, 6, 3, 3, 2, 6, 3, 3, 2]
    assert tuple(summary.totals) == (9, 3, Decimal("2000.50"), Decimal("300.00"))
    assert [year.ltv_cac_ratio for year in summary.years] == [10.0033, 10.0]
    assert summary.first_months[0].month_start == "2022-12-01"
    contents = read_warehouse_contents(warehouse)
    paths = sorted(Path(warehouse.root).iterdir())
    assert contents["ltv_cac_weekly.csv"] == EXPECTED_WEEKLY_EXPORT

    assert refresh.refresh(spark, input_dir, warehouse.root) == summary
    assert read_warehouse_contents(warehouse) == contents
    assert sorted(Path(warehouse.root).iterdir()) == paths


def test_columns_are_resolved_by_name(spark, tmp_path, sample):
    input_dir = samples.write_csv(tmp_path / "input")
    for path in Path(input_dir).iterdir():
        rows = list(csv.reader(path.read_text().splitlines()))
        with path.open("w", newline="") as file:
            csv.writer(file, quoting=csv.QUOTE_ALL).writerows(
                ["extra", *row[::-1]] for row in rows
            )
    inputs = read_csv_inputs(spark, input_dir)
    for source in SOURCES:
        assert_same_rows(inputs[source], sample.inputs[source])


def test_parses_multiline_fields_and_exported_timestamps(spark, tmp_path):
    extra_lines = {
        LISTINGS: 'L7,U01,active," two\nlines\\",CA,1.005,2023-01-05,2023-01-05\n',
        PREDICTIONS: "P7,L7,1,v1,2023-01-05 08:00:00.25\n",
    }
    inputs = read_csv_inputs(spark, samples.write_csv(tmp_path, extra_lines))
    row = (
        inputs.listings.join(inputs.predictions, "listing_id")
        .filter("listing_id = 'L7'")
        .first()
    )
    assert (row.city, row.monthly_price) == (" two\nlines\\", Decimal("1.01"))
    assert row.predicted_at.microsecond == 250_000


def test_all_missing_inputs_are_reported_before_any_write(spark, tmp_path, warehouse):
    for source in (USERS, LISTINGS, AD_SPEND):
        (tmp_path / source.file_name).touch()
    with pytest.raises(
        MissingInputError, match="listing_predictions.csv, reservations.csv"
    ):
        refresh.refresh(spark, str(tmp_path), warehouse.root)
    assert not Path(warehouse.root).exists()


def test_missing_columns_are_reported(spark, tmp_path):
    input_dir = samples.write_csv(tmp_path)
    (tmp_path / USERS.file_name).write_text("user_id,join_date,state,snapshot_date\n")
    with pytest.raises(MissingInputError, match="status, acquisition_channel"):
        read_csv_inputs(spark, input_dir).users.collect()


@pytest.mark.parametrize("flaw", MALFORMED_CASES)
def test_malformed_input_fails_before_any_write(spark, tmp_path, warehouse, flaw):
    source, line = MALFORMED_CASES[flaw]
    input_dir = samples.write_csv(tmp_path / "input", {source: line})
    with session_settings(spark, {"spark.sql.ansi.enabled": "false"}):
        with pytest.raises(Exception, match=f"malformed .*{source.file_name}"):
            refresh.refresh(spark, input_dir, warehouse.root)
    assert not Path(warehouse.root).exists()


def test_unclosed_quote_in_trailing_text_column_is_rejected(spark, tmp_path, warehouse):
    input_dir = samples.write_csv(tmp_path / "input")
    (tmp_path / "input" / AD_SPEND.file_name).write_text(
        "date,campaign_id,channel,spend_amount,impressions,attributed_signups,campaign_name\n"
        '2023-01-01,C1,tiktok,10.00,1,1,"open\n'
        "2023-01-01,C2,tiktok,20.00,1,1,second\n"
    )
    with pytest.raises(CohortlineError, match="a quote is never closed"):
        refresh.refresh(spark, input_dir, warehouse.root)
    assert not Path(warehouse.root).exists()


def test_signup_with_null_id_retains_cohort_period_and_cac(spark, tmp_path, warehouse):
    extra_lines = {
        USERS: ",2023-03-01,CA,active,tiktok,2023-03-01\n",
        AD_SPEND: "2023-03-01,C3,Clips,tiktok,9.00,1,1\n",
    }
    refresh.refresh(
        spark, samples.write_csv(tmp_path / "input", extra_lines), warehouse.root
    )
    march = refresh.read_report(warehouse, "monthly").collect()[-1]
    assert (march.user_count, march.total_cac) == (0, Decimal("9.00"))


def test_empty_inputs_produce_empty_outputs(spark, tmp_path, warehouse):
    for source in SOURCES:
        (tmp_path / source.file_name).write_text(",".join(source.columns) + "\n")
    summary = refresh.refresh(spark, str(tmp_path), warehouse.root)
    assert set(summary.row_counts.values()) == {0}
    assert tuple(summary.totals) == (0, 0, None, None)
    assert (
        read_warehouse_contents(warehouse)["ltv_cac_weekly.csv"]
        == EXPECTED_WEEKLY_EXPORT.splitlines(True)[0]
    )


@pytest.mark.parametrize("stop", ["fct_ad_spend_daily", "fct_ltv_cac_monthly"])
def test_failed_refresh_is_reported_and_recovers_on_rerun(
    sample, tangled, warehouse, stop
):
    refresh.rebuild(sample.inputs, warehouse)
    expected_contents = read_warehouse_contents(warehouse)

    refresh.rebuild(tangled, warehouse)
    with pytest.raises(OSError, match="disk lost"):
        refresh.rebuild(sample.inputs, FailingWarehouse(warehouse, stop))
    with pytest.raises(CohortlineError, match="has the status failed"):
        refresh.read_report(warehouse, "yearly")

    refresh.rebuild(sample.inputs, warehouse)
    assert refresh.read_refresh_status(warehouse) == "succeeded"
    assert read_warehouse_contents(warehouse) == expected_contents


def test_views_and_tables_can_be_queried_by_name(spark, tangled, tangled_dir):
    counts = dict(queries.table_row_counts(spark, tangled_dir).collect())
    assert spark.sql("SELECT count(*) FROM dim_users").first()[0] == counts["dim_users"]
    assert spark.table("stg_ad_spend").inputFiles() == tangled.ad_spend.inputFiles()
    assert "campaign_name" not in spark.table("stg_ad_spend").columns
