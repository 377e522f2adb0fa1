"""Tests for writing and reading WARC files. All pages and file corruption are synthetic."""

import base64
import gzip
import hashlib
import random
from itertools import accumulate
from pathlib import Path

import pytest
from pyspark.errors import PythonException
from pyspark.sql.functions import col, spark_partition_id

from cohortline.llm import queries, warc
from cohortline.operators.rows import create_small_df
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    generate_text,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, data_dir


def pages(spark, rows):
    return with_conflicting_columns(
        create_small_df(spark, rows, "page_id long, url string, html string")
    )


def expected_records(rows: list[tuple]) -> list[tuple]:
    """Return the records expected after archiving these pages and reading them back."""
    payloads = [(page_id, (html or "").encode()) for page_id, _, html in rows]
    max_id_by_payload = {
        data: n for n, data in sorted(row for row in payloads if row[0] is not None)
    }
    results = []
    for page_id, data in payloads:
        digest = base64.b32encode(hashlib.sha1(data).digest()).decode()
        original_id = max_id_by_payload.get(data, page_id)
        type_and_reference = (
            ("response", None) if original_id == page_id else ("revisit", original_id)
        )
        results.append((page_id, len(data), digest, *type_and_reference))
    return results


def make_gzip_member(record_id: int, payload: bytes, level: int = 6) -> bytes:
    """Build a gzipped record as another tool might, with WARC 1.0 and a folded header."""
    header = (
        f"WARC/1.0\r\nwarc-type: resource\r\nWARC-Record-ID: <urn:test:{record_id}>\r\n"
        f"WARC-Date:\r\n 2024-01-01T00:00:00Z\r\nContent-Length: {len(payload)}\r\n\r\n"
    )
    return gzip.compress(header.encode() + payload + b"\r\n\r\n", level)


def test_edge_case_pages_round_trip(spark, tmp_path):
    rows = [
        *(
            (n, f"http://example.com/{n}", text)
            for n, text in enumerate(EDGE_CASE_TEXTS)
        ),
        (50, None, "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n"),
        (51, "http://example.com/é x\r\nWARC-Type: revisit", generate_text(1, 200_000)),
        *[(n, "", "copy") for n in (60, 62, 62, 61, 60, None)],
        (None, None, "alone"),
    ]
    pages(spark, rows).write.parquet(f"{tmp_path}/pages.parquet")
    archive_dir = f"{tmp_path}/an archive 100%"
    assert_same_rows(
        queries.archived_pages(spark, str(tmp_path), archive_dir),
        expected_records(rows),
    )

    resolved_df = warc.resolve_revisits(warc.read_records(spark, archive_dir))
    texts_df = resolved_df.select(col("response.payload").cast("string"))
    assert_same_rows(texts_df, [(html or "",) for _, _, html in rows])
    urls = {row.url for row in resolved_df.select("url").collect()}
    assert {
        "about:blank",
        "http://example.com/%C3%A9%20x%0D%0AWARC-Type:%20revisit",
    } <= urls
    decompressed = b"".join(
        gzip.decompress(path.read_bytes()) for path in Path(archive_dir).iterdir()
    )
    assert decompressed.count(b"\r\nWARC-Type: revisit\r\n") == 5


def test_payloads_below_min_revisit_bytes_are_not_deduplicated(spark, tmp_path):
    rows = [(1, "u", "abc"), (2, "u", "abc"), (3, "u", "abcd"), (4, "u", "abcd")]
    manifest_df = warc.write_pages(
        pages(spark, rows), str(tmp_path), min_revisit_bytes=4
    )
    assert sum(row.records for row in manifest_df.collect()) == 4
    revisits = (
        warc.read_records(spark, str(tmp_path))
        .filter("record_type = 'revisit'")
        .collect()
    )
    assert [(row.headers["warc-page-id"], row.payload) for row in revisits] == [
        ("3", b"")
    ]
    with pytest.raises(FileExistsError):
        warc.write_pages(pages(spark, rows), str(tmp_path))


def test_splits_near_member_boundaries_read_each_record_once(spark, tmp_path):
    members = [make_gzip_member(n, b"\x1f\x8b\x08" * n, level=0) for n in range(3)]
    (tmp_path / "a.warc.gz").write_bytes(b"".join(members))
    offsets = [(offset,) for offset in accumulate(map(len, members[:-1]), initial=0)]
    for split_bytes in range(len(members[0]) - 1, len(members[0]) + 3):
        records_df = warc.read_records(spark, str(tmp_path), split_bytes)
        assert_same_rows(records_df.select("offset"), offsets)


@pytest.mark.parametrize("split_bytes", [9_000, 70_000, 2**25])
def test_archive_nested_in_payload_is_not_parsed_as_records(
    spark, tmp_path, split_bytes
):
    rng = random.Random(0)
    nested_archive = b"".join(
        make_gzip_member(-n, rng.randbytes(300)) for n in range(400)
    )
    payloads = [rng.randbytes(rng.randrange(3_000)) for _ in range(60)]
    payloads[20] = payloads[-1] = nested_archive
    members = [
        make_gzip_member(n, payload, level=0) for n, payload in enumerate(payloads)
    ]
    (tmp_path / "nested.warc.gz").write_bytes(b"".join(members))
    records_df = warc.read_records(spark, str(tmp_path), split_bytes)
    actual = records_df.select("record_id", "payload", spark_partition_id()).collect()
    expected = [(f"<urn:test:{n}>", payload) for n, payload in enumerate(payloads)]
    assert_same_rows([row[:2] for row in actual], expected)
    assert (len({row[2] for row in actual}) > 1) == (split_bytes < 2**25)


@pytest.mark.parametrize("damage", ["first", "after_a_split", "cut_off"])
def test_corrupt_archive_raises_instead_of_dropping_records(spark, tmp_path, damage):
    members = [
        make_gzip_member(n, random.Random(n).randbytes(1_000)) for n in range(200)
    ]
    corrupt_index = {"first": 0, "after_a_split": 101, "cut_off": 199}[damage]
    members[corrupt_index] = members[corrupt_index][:500]
    (tmp_path / "damaged.warc.gz").write_bytes(b"".join(members))
    with pytest.raises(PythonException, match="is damaged"):
        warc.read_records(
            spark, str(tmp_path), sum(map(len, members[:100])) - 5
        ).collect()


def test_empty_input_and_empty_files_return_no_records(spark, tmp_path):
    assert warc.write_pages(pages(spark, []), str(tmp_path)).collect() == []
    assert warc.read_records(spark, str(tmp_path)).collect() == []
    (tmp_path / "empty.warc.gz").touch()
    assert warc.read_records(spark, str(tmp_path)).collect() == []


def test_sample_pages_round_trip(spark):
    expected = expected_records(read_sample_rows("pages", "page_id", "url", "html"))
    assert_same_rows(queries.archived_pages(spark, data_dir("sf0.01")), expected)
