"""Tests for repeated-passage removal against a brute-force index of every byte window."""

import hashlib
import random
import re

import pytest

from cohortline.llm import queries
from cohortline.llm.repeats import drop_repeated_passages, remove_repeats
from cohortline.llm.repeats.doubling import find_tied_windows
from cohortline.llm.repeats.spans import find_repeated_spans
from cohortline.operators.rows import create_small_df
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    documents,
    make_edge_case_rows,
    generate_text,
    read_sample_rows,
)
from tests.support import assert_same_rows, data_dir, get_physical_plan
from tests.task_metrics import measured_tasks


def reference_remove_repeats(rows: list[tuple], length: int) -> list[tuple]:
    """Return each row's id, size in bytes, removed spans and remaining bytes."""
    texts = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    first_doc_by_window = {}
    for doc_id, data in sorted(row for row in texts if row[0] is not None):
        for start in range(len(data) - length + 1):
            first_doc_by_window.setdefault(data[start : start + length], doc_id)
    results = []
    for doc_id, data in texts:
        removal_mask = bytearray(len(data))
        for start in range(len(data) - length + 1 if doc_id is not None else 0):
            if first_doc_by_window[data[start : start + length]] < doc_id:
                removal_mask[start : start + length] = b"\1" * length
        spans = [run.span() for run in re.finditer(b"\1+", removal_mask)]
        remaining = bytes(
            byte
            for byte, is_removed in zip(data, removal_mask, strict=True)
            if not is_removed
        )
        results.append((doc_id, len(data), spans, remaining))
    return results


def generate_overlapping_texts(
    seed: int, alphabet: str, count: int = 60
) -> list[tuple]:
    """Generate texts by concatenating overlapping excerpts of one source, with unordered ids."""
    rng = random.Random(seed)
    source = "".join(rng.choices(alphabet, k=1_500))

    def sample_excerpt() -> str:
        start = rng.randrange(len(source))
        return source[start : start + rng.randrange(260)] + rng.choice(alphabet)

    ids = rng.sample(range(-50, 500), count)
    return [
        (doc_id, "".join(sample_excerpt() for _ in range(rng.randrange(4))))
        for doc_id in ids
    ]


@pytest.mark.parametrize(
    ("length", "alphabet"), [(50, "abcé "), (12, "ab"), (131, "xyz日")]
)
def test_overlapping_excerpts_match_brute_force(spark, length, alphabet):
    rows = generate_overlapping_texts(length, alphabet)
    assert_same_rows(
        remove_repeats(documents(spark, rows), length),
        reference_remove_repeats(rows, length),
    )


def test_edge_case_rows_periodic_texts_and_length_threshold(spark):
    shared = generate_text(1, 40)
    rows = [
        *make_edge_case_rows(),
        (200, "ab" * 400),
        (201, "c" + "ba" * 25 + "c" + "ab" * 24 + "ac"),
        (202, "x" * 49),
        (203, "x" * 50),
        (204, shared),
        (205, f"<{shared[:49]}|{shared[100:150]}>"),
        (206, generate_text(100, 150_000)[400_000:470_000].replace("q", "Q")),
        (207, generate_text(2, 30) * 2),
    ]
    expected = reference_remove_repeats(rows, 50)
    assert_same_rows(remove_repeats(documents(spark, rows)), expected)
    spans_by_doc = {doc_id: spans for doc_id, _, spans, _ in expected}
    assert [spans_by_doc[doc_id] for doc_id in (101, 202, 203, 205, 207)] == [
        [],
        [],
        [(0, 50)],
        [(51, 101)],
        [],
    ]


def test_matches_do_not_cross_document_boundaries(spark):
    text = generate_text(1, 40)[:120]
    deduplicated_df = remove_repeats(
        documents(spark, [(1, text[:60]), (2, text[60:]), (3, text[30:90])])
    )
    assert [row.spans for row in deduplicated_df.collect()] == [[], [], []]


def test_skew_handling_matches_brute_force_for_passage_in_every_document(spark):
    passage = generate_text(0, 20)
    rows = [
        (n, f"{generate_text(n, 3, 7)} {passage} {generate_text(-n, 4, 7)}")
        for n in range(1, 400)
    ]
    spans_df = find_repeated_spans(documents(spark, rows), 50, max_rivals=3).select(
        "key.doc_id", "spans"
    )
    assert_same_rows(
        spans_df,
        [(row[0], row[2]) for row in reference_remove_repeats(rows, 50) if row[2]],
    )


def test_handles_thousands_of_rows_with_duplicate_ids(spark):
    passage = generate_text(0, 40)
    rows = [
        *[(1, passage)] * 3_000,
        *((2, f"{generate_text(n, 12)} {passage}") for n in range(1, 3_000)),
        *[(3, passage)] * 3_000,
        (4, f"[{generate_text(7, 12)}]"),
    ]
    assert_same_rows(
        remove_repeats(documents(spark, rows)), reference_remove_repeats(rows, 50)
    )


def test_prefix_doubling_finds_first_document_per_window_in_one_shuffle(spark):
    rows = [
        (n, text.encode())
        for n, text in generate_overlapping_texts(3, "ab")
        if len(text) >= 70
    ]
    schema = "anchor long, phrase_id long, first_doc long, phrase binary"
    tied_df = find_tied_windows(
        create_small_df(spark, [(0, n, n, data) for n, data in rows], schema), 70
    )
    windows = [
        (n, offset, data[offset : offset + 70])
        for n, data in rows
        for offset in range(len(data) - 69)
    ]
    first_doc_by_window = {window: n for n, _, window in sorted(windows, reverse=True)}
    assert_same_rows(
        tied_df.filter("owner < first_doc").select("phrase_id", "position", "owner"),
        [
            (n, offset, first_doc_by_window[window])
            for n, offset, window in windows
            if first_doc_by_window[window] < n
        ],
    )
    assert get_physical_plan(tied_df).count("hashpartitioning") == 1


def test_removal_preserves_valid_utf8_and_other_columns(spark):
    shared = generate_text(1, 20)
    rows = [
        (1, f"{shared}é"),
        (2, f"ö{shared}è!"),
        (3, shared),
        (4, None),
        (5, ""),
        (None, shared),
    ]
    docs_df = documents(spark, rows)
    deduplicated_df = drop_repeated_passages(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    expected = [(1, f"{shared}é"), (2, "ö!"), (4, None), (5, ""), (None, shared)]
    assert_same_rows(
        deduplicated_df, [(*row, *CONFLICTING_COLUMNS) for row in expected]
    )


def test_empty_input_returns_no_rows_and_length_below_minimum_raises(spark):
    assert remove_repeats(documents(spark, [])).collect() == []
    with pytest.raises(ValueError, match="at least 12"):
        remove_repeats(documents(spark, []), 11)


def test_sample_documents_match_brute_force(spark):
    results = reference_remove_repeats(
        read_sample_rows("documents", "doc_id", "text"), 50
    )
    expected = [
        (
            doc_id,
            size,
            size - len(remaining),
            len(spans),
            hashlib.sha256(remaining).hexdigest(),
        )
        for doc_id, size, spans, remaining in results
    ]
    assert_same_rows(queries.repeated_passages(spark, data_dir("sf0.01")), expected)


def test_duplicate_passage_does_not_shuffle_one_row_per_window(spark):
    passage = generate_text(1, 20_000)
    rows = [(1, passage), (2, f"<{passage}"), (3, f"{passage}>")]
    with measured_tasks(spark) as tasks:
        assert_same_rows(
            remove_repeats(documents(spark, rows)), reference_remove_repeats(rows, 50)
        )
    assert sum(task.rows_received for task in tasks) < len(passage) / 3
