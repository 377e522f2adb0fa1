"""Tests for reading CSV inputs. Edge-case and corrupt lines are synthetic."""

import csv
import random
from datetime import date
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql.functions import spark_partition_id

from cohortline.audit import queries
from cohortline.errors import MalformedInputError, MissingInputError
from cohortline.session import session_settings
from cohortline.sources.csv_files import read_csv
from cohortline.sources.schemas import AD_SPEND, SOURCES
from tests import samples
from tests.support import assert_same_rows, get_physical_plan
from tests.task_metrics import measured_tasks

TINY_SPLIT_SETTINGS = {
    "spark.sql.files.maxPartitionBytes": "1k",
    "spark.sql.files.openCostInBytes": "1",
}


def spend_rows(campaign_names: list[str]) -> list[tuple]:
    day = date(2023, 1, 1)
    return [
        (day, f"C{n}", name or None, None, Decimal(n), n, 0)
        for n, name in enumerate(campaign_names)
    ]


def write(
    path: Path, rows: list[tuple], columns: list[str] = AD_SPEND.columns, **dialect
) -> str:
    with path.open("w", newline="", encoding=dialect.pop("encoding", "utf-8")) as file:
        writer = csv.DictWriter(file, columns, restval="extra\nvalue", **dialect)
        writer.writeheader()
        writer.writerows(dict(zip(AD_SPEND.columns, row, strict=True)) for row in rows)
    return str(path)


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_quoted_line_breaks_are_read_across_splits(spark, tmp_path, line_end):
    rng = random.Random(0)
    campaign_names = [
        "".join(rng.choices('ab,"\n\n\ré ', k=rng.randrange(12))) for _ in range(400)
    ]
    campaign_names[200] = '\n"2023-01-01",C0,looks,like,1.00,1,1\n\n' * 150 + ",".join(
        AD_SPEND.columns
    )
    path = write(
        tmp_path / "spend.csv", spend_rows(campaign_names), lineterminator=line_end
    )
    with session_settings(spark, TINY_SPLIT_SETTINGS):
        assert_same_rows(read_csv(spark, path, AD_SPEND), spend_rows(campaign_names))


def test_large_file_is_read_in_parallel_without_shuffle(spark, tmp_path):
    path = write(tmp_path / "spend.csv", spend_rows(['a "b", c'] * 300))
    with session_settings(spark, TINY_SPLIT_SETTINGS):
        df = read_csv(spark, path, AD_SPEND)
        partition_ids = [row[0] for row in df.select(spark_partition_id()).collect()]
    assert len(partition_ids) == 300 and len(set(partition_ids)) > 5
    assert "Exchange" not in get_physical_plan(df)


def test_each_file_in_directory_is_parsed_with_its_own_header(spark, tmp_path):
    rows = spend_rows(list("abcdef"))
    columns = AD_SPEND.columns
    write(tmp_path / "plain.csv", rows[:2], encoding="utf-8-sig")
    write(tmp_path / "turned 100%.csv", rows[2:4], columns[::-1], quoting=csv.QUOTE_ALL)
    write(tmp_path / "wider.csv", rows[4:], ["a\nnote", *columns])
    write(tmp_path / "header only.csv", [])
    (tmp_path / "empty.csv").touch()
    assert_same_rows(read_csv(spark, str(tmp_path), AD_SPEND), rows)


def test_rejects_missing_or_invalid_header(spark, tmp_path):
    (tmp_path / "spend.csv").touch()
    with pytest.raises(MissingInputError, match="needs at least a header"):
        read_csv(spark, str(tmp_path), AD_SPEND)
    with pytest.raises(MalformedInputError, match="repeats the columns date"):
        read_csv(
            spark,
            write(tmp_path / "spend.csv", [], [*AD_SPEND.columns, "date"]),
            AD_SPEND,
        )


def test_rejects_non_utf8_encoding(spark, tmp_path):
    path = write(tmp_path / "spend.csv", spend_rows(["été"]), encoding="latin-1")
    with pytest.raises(Exception, match="malformed record"):
        read_csv(spark, path, AD_SPEND).count()


def test_query_results_match_between_csv_and_parquet(spark, sample, tmp_path):
    for source in SOURCES:
        sample.inputs[source].write.parquet(f"{tmp_path}/{source.name}.parquet")
    csv_audit_df = queries.source_audit(spark, samples.write_csv(tmp_path / "csv"))
    assert_same_rows(csv_audit_df, queries.source_audit(spark, str(tmp_path)))


def test_only_multiline_records_are_shuffled(spark, tmp_path):
    rows = spend_rows(["two\nlines" if n % 100 == 6 else "plain" for n in range(2_000)])
    path = write(tmp_path / "spend.csv", rows)
    tiny_batch_settings = {"spark.sql.execution.arrow.maxRecordsPerBatch": "8"}
    with session_settings(spark, tiny_batch_settings), measured_tasks(spark) as tasks:
        assert_same_rows(read_csv(spark, path, AD_SPEND), rows)
    assert sum(task.rows_received for task in tasks) < len(rows) / 10
