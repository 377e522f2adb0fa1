"""Tests for chunk-table encoding against the SentencePiece library run on whole texts."""

import hashlib
import random
from pathlib import Path

import pytest
from pyspark.sql.functions import lit
from sentencepiece import SentencePieceProcessor

from cohortline.llm import queries
from cohortline.llm.corpus import tokenizer_file
from cohortline.llm.pieces import SentencePieceCodec
from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    generate_text,
    read_sample_rows,
)
from tests.support import assert_same_rows, data_dir
from tests.task_metrics import measured_tasks

MODEL_PATH = tokenizer_file(queries.PIECE_MODEL)


def reference_round_trip(
    rows: list[tuple], model_path: str = MODEL_PATH
) -> list[tuple]:
    processor = SentencePieceProcessor(model_file=model_path)
    encoded = [(doc_id, processor.encode(text or "")) for doc_id, text in rows]
    return [(doc_id, ids, processor.decode(ids) or "") for doc_id, ids in encoded]


def round_trip(spark, rows: list[tuple], model_path: str = MODEL_PATH, **options):
    codec = SentencePieceCodec(spark, model_path)
    return codec.encode(documents(spark, rows), **options).withColumn(
        "text", codec.decode("ids")
    )


def write_modified_model(folder: Path, extra_fields: bytes) -> str:
    """Write a copy of the model with appended protobuf fields that extend or override it."""
    (folder / "altered.model").write_bytes(Path(MODEL_PATH).read_bytes() + extra_fields)
    return str(folder / "altered.model")


@pytest.mark.parametrize("broadcast_chunks", [0, 300, 2**19])
def test_edge_case_rows_match_library_at_any_broadcast_size(spark, broadcast_chunks):
    rng = random.Random(0)
    random_texts = [
        "".join(rng.choices("ab   ▁\n\té1.\U0001f3e0", k=n % 40)) for n in range(300)
    ]
    rows = [
        *make_edge_case_rows(),
        *enumerate(random_texts, 1_000),
        (2_000, "a" + " " * 70 + "b"),
    ]
    assert_same_rows(
        round_trip(spark, rows, broadcast_chunks=broadcast_chunks),
        reference_round_trip(rows),
    )


def test_whitespace_normalizing_model_matches_library(spark, tmp_path):
    model_path = write_modified_model(tmp_path, b"\x1a\x02\x20\x01")
    rows = [row for row in make_edge_case_rows() if row[0] != 100]
    assert reference_round_trip(rows, model_path) != reference_round_trip(rows)
    assert_same_rows(
        round_trip(spark, rows, model_path), reference_round_trip(rows, model_path)
    )


def test_rejects_model_with_pieces_crossing_word_boundaries(spark, tmp_path):
    model_path = write_modified_model(tmp_path, b"\x0a\x0a\x0a\x08" + "of▁the".encode())
    with pytest.raises(ValueError, match="can cross white-space markers"):
        SentencePieceCodec(spark, model_path)


def test_chunk_table_has_one_row_per_distinct_chunk(spark):
    docs_df = documents(spark, [(1, "to be or  not to be"), (2, "be "), (3, None)])
    chunks_df = (
        SentencePieceCodec(spark, MODEL_PATH)
        .chunk_table(docs_df)
        .select("chunk", "occurrences")
    )
    assert_same_rows(
        chunks_df, [("▁to", 2), ("▁be", 3), ("▁or", 1), ("▁▁not", 1), ("▁", 1)]
    )


def test_empty_input_returns_no_rows_and_null_ids_decode_to_null(spark):
    assert round_trip(spark, []).collect() == []
    decoded = SentencePieceCodec(spark, MODEL_PATH).decode(lit(None).cast("array<int>"))
    assert spark.range(1).select(decoded).first()[0] is None


def test_sample_documents_match_library(spark):
    def digest(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    results = reference_round_trip(read_sample_rows("documents", "doc_id", "text"))
    expected = [
        (n, len(ids), digest(",".join(map(str, ids))), digest(t))
        for n, ids, t in results
    ]
    assert_same_rows(queries.piece_round_trip(spark, data_dir("sf0.01")), expected)


def test_non_broadcast_chunks_are_not_shuffled_as_individual_rows(spark):
    rows = [(n, generate_text(n, 4_000)) for n in range(100)]
    with measured_tasks(spark) as tasks:
        assert_same_rows(
            round_trip(spark, rows, broadcast_chunks=100), reference_round_trip(rows)
        )
    assert sum(task.rows_received for task in tasks) < 1_000
