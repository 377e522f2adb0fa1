"""Tests for the CLI commands, run in the shared test Spark session."""

import pytest

from cohortline import catalog
from cohortline.cli import main
from cohortline.sources.schemas import RESERVATIONS
from tests import samples, tangled_tables

pytestmark = pytest.mark.usefixtures("spark")


def test_refresh_prints_summary_and_writes_queryable_reports(tmp_path, capsys):
    output_dir = str(tmp_path / "output")
    assert main(["refresh", samples.write_csv(tmp_path / "input"), output_dir]) == 0
    assert "2000.50" in capsys.readouterr().out
    assert main(["report", "weekly", output_dir]) == 0
    assert "2022-12-26 4 2 3 1800.50 190.00 9.4763" in " ".join(
        capsys.readouterr().out.split()
    )
    assert main(["sql", "SELECT sum(host_ltv) FROM fct_listing_ltv", output_dir]) == 0
    assert "2900.50" in capsys.readouterr().out
    assert main(["maintain", output_dir]) == 0
    unmatched_sql = "SELECT host_ltv FROM stg_predictions ANTI JOIN fct_listing_ltv USING (listing_id)"
    assert (
        main(["sql", unmatched_sql, output_dir, "--data-dir", str(tmp_path / "input")])
        == 0
    )
    assert "777.00" in capsys.readouterr().out


def test_missing_inputs_print_error_and_exit_nonzero(tmp_path, capsys):
    assert main(["refresh", str(tmp_path), str(tmp_path / "output")]) == 1
    assert "lacks users_daily_snapshot.csv" in capsys.readouterr().err


def test_run_prints_or_saves_query_result(spark, tangled_dir, tmp_path, capsys):
    assert main(["run", "ltv_reconciliation", tangled_dir]) == 0
    assert "no_join_day_row" in capsys.readouterr().out
    output_path = str(tmp_path / "saved")
    assert (
        main(["run", "ltv_reconciliation", tangled_dir, "--save-as", output_path]) == 0
    )
    assert spark.read.parquet(output_path).count() == 5
    assert (
        main(["run", "ltv_reconciliation", tangled_dir, "--output-dir", output_path])
        == 1
    )


def test_stream_processes_available_data_and_stops(tangled_dir, tmp_path, warehouse):
    rows = tangled_tables.generate_tables(seed=1)[RESERVATIONS]
    tangled_tables.write_rows(
        tmp_path / "reservations" / "all.parquet", RESERVATIONS, rows
    )
    command = ["stream", "booking_windows", str(tmp_path), warehouse.root]
    assert main(command) == 1
    assert main([*command, "--data-dir", tangled_dir, "--compact"]) == 0
    assert not warehouse.read("booking_windows").isEmpty()


def test_list_prints_every_query(capsys):
    assert main(["list"]) == 0
    query_names = [
        line.split()[0]
        for line in capsys.readouterr().out.splitlines()
        if line[0] == " "
    ]
    assert query_names == list(catalog.get_all_queries())
