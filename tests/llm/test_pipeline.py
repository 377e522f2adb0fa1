"""Tests for the corpus pipeline on synthetic documents that exercise each stage."""

from pathlib import Path

from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from cohortline.llm.corpus import read_table, stored, tokenizer_file
from cohortline.llm.queries import PIECE_MODEL
from cohortline.operators.rows import create_small_df
from tests.llm.corpora import generate_text, with_conflicting_columns
from tests.support import assert_same_rows

ITEM = generate_text(90, 30)
PASSAGE = generate_text(91, 60)
CLEAN_TEXTS = {
    1: generate_text(1, 900),
    2: f"{generate_text(2, 300)}[{PASSAGE}]",
    3: "é",
    None: generate_text(4, 40_000),
}
DIRTY_TEXTS = {
    10: "12345 !!!",
    11: None,
    12: "",
    20: CLEAN_TEXTS[1],
    21: f"{CLEAN_TEXTS[1]} more",
    30: f"{generate_text(30, 300)}({PASSAGE})",
    40: f"{generate_text(40, 300)} {ITEM} {generate_text(41, 300)}",
}


def write_tables(spark, folder: Path, texts: list[tuple]) -> str:
    rows = [
        (n, text, None if n == 2 else "xx", None, len(text or "")) for n, text in texts
    ]
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    with_conflicting_columns(create_small_df(spark, rows, schema)).write.parquet(
        f"{folder}/documents.parquet"
    )
    benchmark_df = create_small_df(
        spark, [(0, ITEM), (None, None)], "item_id long, text string"
    )
    benchmark_df.write.parquet(f"{folder}/benchmark.parquet")
    return str(folder)


def test_each_stage_drops_or_modifies_only_its_target_rows(spark, tmp_path):
    folder = write_tables(
        spark, tmp_path, [*CLEAN_TEXTS.items(), *DIRTY_TEXTS.items(), (3, "é")]
    )
    docs_df = read_table(spark, folder, "documents")
    expected_dtypes, texts = docs_df.dtypes, CLEAN_TEXTS | DIRTY_TEXTS
    expected_changes = [
        ([10, 11, 12], {}),
        ([20, 21], {}),
        ([], {30: f"{generate_text(30, 300)}()"}),
        ([40], {}),
    ]
    for (_, stage), (dropped_ids, updated_texts) in zip(
        corpus_pipeline.STAGES[:-1], expected_changes, strict=True
    ):
        docs_df = stored(stage(spark, docs_df, folder))
        texts = {
            n: text
            for n, text in (texts | updated_texts).items()
            if n not in dropped_ids
        }
        assert docs_df.dtypes == expected_dtypes
        actual_df = docs_df.select("doc_id", "text", "n_chars").distinct()
        assert_same_rows(actual_df, [(n, text, len(text)) for n, text in texts.items()])

    encode = SentencePieceProcessor(model_file=tokenizer_file(PIECE_MODEL)).encode
    expected = [(n, encode(text), len(encode(text)), text) for n, text in texts.items()]
    assert_same_rows(corpus_pipeline.run(spark, folder), expected)


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_tables(spark, tmp_path, [])).collect() == []
