"""Tests for warehouse tables, upserts and temporary storage."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import asc, desc, lit, raise_error

from cohortline import Warehouse
from cohortline.errors import CohortlineError, MissingInputError
from cohortline.operators.rows import create_small_df
from cohortline.session import session_settings
from cohortline.storage.keyed_table import KeyedTable, LookupKeys
from tests.support import assert_lines
from tests.task_metrics import measured_tasks

SCHEMA = "key string, total bigint"


@pytest.fixture
def rows(spark):
    return lambda *records: create_small_df(spark, records, SCHEMA)


@pytest.fixture
def totals(warehouse) -> KeyedTable:
    return KeyedTable(
        warehouse, "totals", SCHEMA, ["key"], "total", ["key"], max_layers=2
    )


def test_replace_overwrites_and_persists_table(spark, warehouse, rows):
    warehouse.replace("table", rows(("a", 1), ("b", 2)))
    warehouse.replace("table", rows(("c", 3)))
    assert_lines(Warehouse(spark, warehouse.root).read("table"), "c,3")
    with pytest.raises(MissingInputError, match="holds no table other"):
        warehouse.read("other")


def test_temp_warehouses_use_unique_paths_in_checkpoint_dir(spark, tmp_path):
    settings = {
        "spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false",
        "spark.checkpoint.dir": str(tmp_path),
    }
    with session_settings(spark, settings):
        first, second = Warehouse(spark), Warehouse(spark)
    assert Path(first.root).parent == tmp_path
    assert first.root != second.root


def test_batch_writes_only_changed_keys(totals, rows):
    totals.add(rows(("a", 1), ("b", 2), (None, 3)), 0)
    assert_lines(totals.add(rows(("a", 5), (None, 1), (None, 1)), 1), "a,6\n,5")
    assert_lines(totals.read(), "a,6\nb,2\n,5")
    assert_lines(totals.read(as_of=0), "a,1\nb,2\n,3")


def test_batch_replay_is_idempotent(totals, rows):
    totals.add(rows(("a", 1)), 0)
    for _ in range(2):
        totals.add(rows(("a", 10)), 1)
    assert_lines(totals.read(), "a,11")


def test_rejects_rewrite_of_earlier_batch(totals, rows):
    for batch_id in range(2):
        totals.add(rows(("a", 1)), batch_id)
    with pytest.raises(CohortlineError, match="past batch 0"):
        totals.add(rows(("b", 1)), 0)
    assert_lines(totals.read(), "a,2")


def test_uncommitted_batch_is_not_visible(totals, rows):
    totals.add(rows(("a", 1)), 0)
    no_success_marker = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}
    uncommitted_path = totals.warehouse.path("totals/_changes/0000000001")
    rows(("a", 99)).write.options(**no_success_marker).parquet(uncommitted_path)
    assert totals.next_batch() == 1
    assert_lines(totals.read(), "a,1")
    with pytest.raises(MissingInputError, match="no longer complete"):
        totals.read(as_of=1)


def test_zero_count_key_is_deleted_and_can_be_reinserted(totals, rows):
    totals.add(rows(("a", 1), ("b", 1)), 0)
    totals.add(rows(("a", -1)), 1)
    assert_lines(totals.read(), "b,1")
    assert totals.lookup(LookupKeys(rows(("a", 0)).select("key")), as_of=1).isEmpty()
    totals.add(rows(("a", 4)), 2)
    assert_lines(totals.read(), "a,4\nb,1")


def test_merging_accumulated_batches_preserves_rows(totals, rows):
    for batch_id in [0, 1, 2, 3, 3, 4]:
        totals.add(rows(("every", 1), (f"only{batch_id}", 1)), batch_id)
    assert_lines(totals.read(), "every,5\nonly0,1\nonly1,1\nonly2,1\nonly3,1\nonly4,1")
    input_dirs = {Path(file).parent.name for file in totals.read().inputFiles()}
    assert input_dirs == {"totals", "0000000003-folded", "0000000004"}


def test_keep_first_upserts_only_new_or_higher_ranked_rows(warehouse, rows):
    table = KeyedTable(warehouse, "least", SCHEMA, ["key"])
    table.keep_first(rows(("a", 5), ("a", 4), ("b", 5), ("c", 5)), [asc("total")], 0)
    changed_df = table.keep_first(
        rows(("a", 3), ("b", 5), ("c", 6), ("d", 9)), [asc("total")], 1
    )
    assert_lines(changed_df, "a,3\nd,9")
    assert_lines(table.read(), "a,3\nb,5\nc,5\nd,9")


def test_plain_table_accepts_incremental_updates(warehouse, totals, rows):
    warehouse.replace("totals", rows(("a", 1), ("b", 1)))
    totals.add(rows(("a", 2)), totals.next_batch())
    assert_lines(totals.read(), "a,3\nb,1")


def test_compaction_writes_current_rows_as_plain_table(warehouse, totals, rows):
    for batch_id, df in enumerate(
        [rows(("a", 1), ("b", 1)), rows(("a", -1)), rows(("b", 5))]
    ):
        totals.add(df, batch_id)
    totals.compact(as_of=1)
    assert_lines(warehouse.read("totals").drop("bucket"), "b,1")
    assert [path.name for path in Path(warehouse.root).rglob("*") if path.is_dir()] == [
        "totals"
    ]


@pytest.mark.parametrize("then", ["compact", "add", "replace"])
def test_interrupted_compaction_loses_no_data(warehouse, totals, rows, then):
    class FailingWarehouse(Warehouse):
        def replace(self, name, df, **options):
            failing_df = df.filter(raise_error(lit("disk lost")).isNull())
            return super().replace(
                name, failing_df if name == "totals" else df, **options
            )

    totals.add(rows(("a", 1), ("b", 1)), 0)
    totals.add(rows(("a", 1)), 1)
    failing_warehouse = FailingWarehouse(warehouse.spark, warehouse.root)
    with pytest.raises(Exception, match="disk lost"):
        KeyedTable(failing_warehouse, "totals", SCHEMA, ["key"]).compact()
    assert_lines(totals.read(), "a,2\nb,1")

    if then == "add":
        totals.add(rows(("b", 1)), totals.next_batch())
    elif then == "replace":
        totals.replace(rows(("c", 1)))
    expected = {"compact": "a,2\nb,1", "add": "a,2\nb,2", "replace": "c,1"}[then]
    assert_lines(totals.read(), expected)
    totals.compact()
    assert_lines(totals.read(), expected)
    assert [path.name for path in Path(warehouse.root).rglob("*") if path.is_dir()] == [
        "totals"
    ]


def test_lookups_before_and_after_batch_shuffle_base_table_once(spark, totals, rows):
    totals.replace(
        spark.range(20_000).selectExpr("string(id) AS key", "id + 1 AS total")
    )
    keys = LookupKeys(
        totals.add(rows(*((str(n), 1) for n in range(2_000))), 1).select("key")
    )
    no_broadcast_settings = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    with session_settings(spark, no_broadcast_settings), measured_tasks(spark) as tasks:
        actual = totals.lookup(keys, 0).union(totals.lookup(keys, 1)).collect()
    assert sorted(actual) == sorted(
        (str(n), n + delta) for n in range(2_000) for delta in (1, 2)
    )
    assert sum(task.rows_sent for task in tasks) < 2 * 20_000


def test_large_batch_writes_only_changed_keys(totals, rows, monkeypatch):
    monkeypatch.setattr(LookupKeys, "few", False)
    totals.add(rows(("a", 1), ("b", 2), (None, 3)), 0)
    assert_lines(totals.add(rows(("a", 5), (None, 1)), 1), "a,6\n,4")
    assert_lines(totals.keep_first(rows(("a", 2), ("b", 9)), [desc("total")], 2), "b,9")
    assert_lines(totals.read(), "a,6\nb,9\n,4")


def test_compaction_writes_sorted_zstd_files(spark, totals, rows):
    totals.replace(
        spark.range(20_000).selectExpr("string(id) AS key", "id + 1 AS total")
    )
    totals.add(rows(("7", 1)), 1)
    totals.compact()
    parts = list(
        map(pq.ParquetFile, Path(totals.warehouse.path("totals")).glob("*.parquet"))
    )
    assert {part.metadata.row_group(0).column(0).compression for part in parts} == {
        "ZSTD"
    }
    for part in parts:
        sort_keys = [(row["bucket"], row["key"]) for row in part.read().to_pylist()]
        assert sort_keys == sorted(sort_keys)
