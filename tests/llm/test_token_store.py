"""Tests for the ORC token store: exact round trip of the tokenizer's ids, and file layout."""

import random
import struct
import zlib
from pathlib import Path

import pyarrow.orc
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id
from tokenizers import Tokenizer

from cohortline.llm import queries
from cohortline.llm.corpus import tokenizer_file
from cohortline.llm.token_store import ShardLayout, read_tokens, write_tokens
from cohortline.session import session_settings
from tests.llm.corpora import documents, make_edge_case_rows, read_sample_rows
from tests.support import assert_same_rows, data_dir

WORD_TOKENIZER_PATH = tokenizer_file(queries.WORD_TOKENIZER)


def reference_token_ids(
    rows: list[tuple], tokenizer_path: str = WORD_TOKENIZER_PATH
) -> list[tuple]:
    encode = Tokenizer.from_file(tokenizer_path).encode
    return [
        (n, [*encode(text or "", add_special_tokens=False).ids, 2]) for n, text in rows
    ]


@pytest.fixture(scope="module")
def striped(spark, tmp_path_factory) -> Path:
    """Write a token store of 100,000 documents with even ids, using very small ORC stripes."""
    folder = tmp_path_factory.mktemp("tokens")
    docs_df = (
        spark.range(0, 200_000, 2).select("id", F.hex("id")).toDF("doc_id", "text")
    )
    write_tokens(
        docs_df, str(folder), WORD_TOKENIZER_PATH, 2, ShardLayout(stripe_bytes=2**15)
    )
    return folder


@pytest.mark.parametrize("name", [queries.WORD_TOKENIZER, "byte_bpe_50k.json"])
def test_edge_case_rows_match_library_after_round_trip(spark, tmp_path, name):
    rng = random.Random(0)
    symbols = [*map(chr, range(0x180)), *"   ..,'st́ ", "<|endoftext|>"]
    random_texts = ["".join(rng.choices(symbols, k=n % 30)) for n in range(600)]
    plain_text = " ".join(
        f"{symbol}b{symbol}{suffix}" for symbol in symbols for suffix in ("", ".", ",!")
    )
    rows = [
        *make_edge_case_rows(),
        *enumerate(random_texts, 1_000),
        (2_000, plain_text),
    ]
    write_tokens(documents(spark, rows), str(tmp_path), tokenizer_file(name), 2)

    actual = read_tokens(spark, str(tmp_path)).orderBy("start").collect()
    expected = reference_token_ids(rows, tokenizer_file(name))
    assert_same_rows([(row.doc_id, row.ids) for row in actual], expected)
    non_null_ids = sorted(n for n, _ in rows if n is not None)
    assert [row.doc_id for row in actual] == [None] * 3 + non_null_ids
    assert [row.start for row in actual] == [0] + [
        r.start + len(r.ids) for r in actual[:-1]
    ]


def test_files_are_sorted_by_doc_id_and_have_multiple_stripes(striped):
    files = [pyarrow.orc.ORCFile(path) for path in sorted(striped.glob("shards/*.orc"))]
    ids = [n for file in files for n in file.read(["doc_id"])["doc_id"].to_pylist()]
    assert ids == list(range(0, 200_000, 2))
    assert sum(file.nstripes for file in files) > len(files)
    assert {(file.file_version, file.row_index_stride) for file in files} == {
        ("0.12", 1_000)
    }


def test_stripes_are_read_by_different_tasks(spark, striped):
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "32k"}):
        partition_counts = (
            read_tokens(spark, str(striped))
            .groupBy(spark_partition_id())
            .count()
            .collect()
        )
    assert len(partition_counts) > len(list(striped.glob("shards/*.orc")))
    assert sum(row["count"] for row in partition_counts) == 100_000


def test_lookup_scans_one_row_group_and_skips_row_groups_for_missing_ids(
    spark, striped
):
    def count_scanned_rows(doc_id: int) -> int:
        lookup_df = read_tokens(spark, str(striped), [doc_id])
        assert len(lookup_df.collect()) == (doc_id + 1) % 2
        scan = lookup_df._jdf.queryExecution().executedPlan().collectLeaves().head()
        return scan.metrics().apply("numOutputRows").value()

    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        assert 0 < count_scanned_rows(12_344) <= 1_000
        # These ids fall within a row group's min/max range, so only its Bloom filter can prune it.
        assert sum(map(count_scanned_rows, (1_001, 12_345, 20_003, 30_007))) <= 1_000


def test_empty_input_writes_empty_store_and_overwrite_raises(spark, tmp_path):
    write_tokens(documents(spark, []), str(tmp_path), WORD_TOKENIZER_PATH, 2)
    assert read_tokens(spark, str(tmp_path)).collect() == []
    with pytest.raises(AnalysisException, match="already exists"):
        write_tokens(
            documents(spark, [(1, "text")]), str(tmp_path), WORD_TOKENIZER_PATH, 2
        )


def test_sample_documents_match_library(spark):
    expected, start = [], 0
    for doc_id, ids in sorted(
        reference_token_ids(read_sample_rows("documents", "doc_id", "text"))
    ):
        expected.append(
            (doc_id, start, len(ids), zlib.crc32(struct.pack(f"<{len(ids)}I", *ids)))
        )
        start += len(ids)
    assert_same_rows(queries.stored_tokens(spark, data_dir("sf0.01")), expected)
