"""Tests for benchmark contamination search against a brute-force shingle intersection."""

import math
import os
import random
import re

import pytest

from cohortline.llm import decontamination, queries
from cohortline.llm.decontamination import (
    SearchConfig,
    _ItemIndex,
    drop_contaminated,
    find_contamination,
)
from cohortline.operators.rows import create_small_df
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    documents,
    make_edge_case_rows,
    generate_text,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, data_dir


def benchmark(spark, items):
    return with_conflicting_columns(
        create_small_df(spark, items, "item_id long, text string")
    )


def reference_matches(rows: list[tuple], items: list[tuple]) -> list[tuple]:
    def tokenize(text: str | None) -> list[str]:
        return re.findall(r"\w+", (text or "").casefold())

    def get_shingles(text: str | None, width: int) -> set[str]:
        words = tokenize(text)
        return {" ".join(words[i : i + width]) for i in range(len(words) - width + 1)}

    matches = []
    for width in range(1, 6):
        item_shingles = [
            (n, get_shingles(t, width))
            for n, t in set(items)
            if min(len(tokenize(t)), 5) == width
        ]
        for doc_id, text in rows if item_shingles else []:
            doc_shingles = get_shingles(text, width)
            overlaps = (
                (n, len(shingles & doc_shingles), len(shingles))
                for n, shingles in item_shingles
            )
            matches += [
                (doc_id, n, k, size, k / size)
                for n, k, size in overlaps
                if k / size >= 0.8
            ]
    return matches


@pytest.mark.parametrize("block_chars", [SearchConfig().block_chars, 15_000])
def test_finds_items_of_varying_size_in_long_documents(spark, block_chars):
    rng = random.Random(0)
    items = [
        (n, generate_text(n, size))
        for n, size in enumerate([*range(2, 40), 70, 133, 500, 2_000])
    ]
    rows = []
    for n, text in items * 4:
        words = text.split()
        excerpt = words[: round(len(words) * rng.uniform(0.7, 1.05))]
        padding = [
            generate_text(rng.getrandbits(30), rng.choice([0, 3, 2_000]))
            for _ in range(2)
        ]
        rows.append((len(rows), f"{padding[0]} {' '.join(excerpt)} {padding[1]}"))
    config = SearchConfig(block_chars=block_chars)
    expected = reference_matches(rows, items)
    assert 60 < len(expected) < len(rows)
    assert_same_rows(
        find_contamination(documents(spark, rows), benchmark(spark, items), config),
        expected,
    )


def test_threshold_is_exact_and_matching_ignores_formatting(spark):
    words = generate_text(1, 24).split()
    split_text = (
        f"{' '.join(words[:12])} {generate_text(2, 3_000)} {' '.join(words[12:])}"
    )
    rows = [
        (1, " ".join(words[:20])),
        (2, " ".join(words[:19])),
        (3, ",\n".join(words).upper()),
        (4, split_text),
        (5, " ".join(reversed(words))),
    ]
    matches_df = find_contamination(
        documents(spark, rows), benchmark(spark, [(7, " ".join(words))])
    )
    assert_same_rows(
        matches_df, [(1, 7, 16, 20, 0.8), (3, 7, 20, 20, 1.0), (4, 7, 16, 20, 0.8)]
    )


def test_finds_items_that_are_mostly_or_entirely_boilerplate(spark):
    boilerplate = generate_text(0, 24)
    items = [(n, f"{boilerplate} {generate_text(n, n % 30)}") for n in range(1, 90)]
    rows = [(0, boilerplate)]
    for _, text in items:
        words = text.split()
        threshold_size = 4 + math.ceil(0.8 * (len(words) - 4))
        for size in (threshold_size - 1, threshold_size):
            rows.append(
                (
                    len(rows),
                    f"{generate_text(1_000 + len(rows), 200)} {' '.join(words[:size])}",
                )
            )
    matches_df = find_contamination(documents(spark, rows), benchmark(spark, items))
    assert_same_rows(matches_df, reference_matches(rows, items))


def test_boilerplate_alone_produces_no_candidates():
    boilerplate = generate_text(0, 20)
    items = [(n, f"{boilerplate} {generate_text(n + 1, 20)}") for n in range(500)]
    texts = [
        f"{generate_text(1_000, 100)} {boilerplate} and so on",
        f"{generate_text(1_001, 100)} {items[7][1]}",
    ]
    assert _ItemIndex(items, SearchConfig()).candidates(
        [text.split() for text in texts]
    ) == {1: {7}}


def test_items_are_hashed_on_executors_not_on_driver(spark, monkeypatch):
    driver_pid = os.getpid()
    original_word_hashes = decontamination._word_hashes

    def hash_on_executor_only(words):
        if os.getpid() == driver_pid:
            raise AssertionError("words were hashed outside a task")
        return original_word_hashes(words)

    monkeypatch.setattr(decontamination, "_word_hashes", hash_on_executor_only)
    items = [(n, generate_text(n, 20)) for n in range(10)]
    config = SearchConfig(block_chars=2_000)
    matches_df = find_contamination(
        documents(spark, items), benchmark(spark, items), config
    )
    assert_same_rows(matches_df, reference_matches(items, items))


def test_edge_case_documents_and_items_match_brute_force(spark):
    rows = make_edge_case_rows()
    items = [(n, text[:200] if text else text) for n, text in rows]
    matches_df = find_contamination(documents(spark, rows), benchmark(spark, items))
    assert_same_rows(matches_df, reference_matches(rows, items))


def test_drops_only_contaminated_rows(spark):
    item = generate_text(1, 15)
    clean_rows = [
        (1, generate_text(2, 50)),
        (2, None),
        (3, ""),
        (None, generate_text(3, 9)),
        (4, "twice"),
        (4, "twice"),
    ]
    docs_df = documents(spark, [*clean_rows, (1, f"see {item}"), (None, item)])
    clean_df = drop_contaminated(docs_df, benchmark(spark, [(0, item), (1, item)]))
    assert clean_df.dtypes == docs_df.dtypes
    assert_same_rows(clean_df, [(*row, *CONFLICTING_COLUMNS) for row in clean_rows])


def test_empty_inputs_return_no_matches(spark):
    rows = [(1, generate_text(1, 20))]
    assert (
        find_contamination(documents(spark, rows), benchmark(spark, [])).collect() == []
    )
    assert (
        find_contamination(documents(spark, []), benchmark(spark, rows)).collect() == []
    )


def test_finds_all_leaks_in_sample_documents(spark):
    rows = read_sample_rows("documents", "doc_id", "text", scale="sf0.1")
    expected = reference_matches(
        rows, read_sample_rows("benchmark", "item_id", "text", scale="sf0.1")
    )
    assert len(expected) > 200
    assert_same_rows(queries.benchmark_leaks(spark, data_dir("sf0.1")), expected)
