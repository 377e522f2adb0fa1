"""Tests for I-Match lexicons and fingerprints."""

import math
import re
from collections import Counter
from statistics import mean

import pytest
from pyspark.sql.functions import lit

from cohortline.llm import imatch
from cohortline.operators.rows import create_small_df
from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    generate_text,
    read_sample_rows,
)
from tests.support import assert_same_rows, get_physical_plan


def make_lexicon(spark, words: str):
    return create_small_df(
        spark, [(word,) for word in set(words.split())], "term string"
    )


def compute_similarities(spark, pairs: list[tuple]) -> list[float]:
    pairs_df = create_small_df(spark, pairs, "a string, b string")
    return [
        row[0]
        for row in pairs_df.select(imatch.fingerprint_similarity("a", "b")).collect()
    ]


def test_lexicon_contains_exactly_the_terms_in_idf_range(spark):
    def get_terms_in_idf_range(texts: list[str]) -> dict[str, float]:
        doc_freqs = Counter(
            t for text in texts for t in set(re.findall(r"[^\W_]+", text.lower()))
        )
        weights = (
            (term, math.log(len(texts) / count)) for term, count in doc_freqs.items()
        )
        return {term: idf for term, idf in weights if 2 <= idf <= 5}

    rows = read_sample_rows("documents", "doc_id", "text")
    texts = [text for _, text in rows]
    lexicon_df = imatch.build_lexicon(documents(spark, rows), min_idf=2.0, max_idf=5.0)
    assert_same_rows(
        lexicon_df,
        list(
            (
                get_terms_in_idf_range(texts) | get_terms_in_idf_range(list(set(texts)))
            ).items()
        ),
    )


@pytest.mark.parametrize(("exact", "near"), [(100, 0), (270, 0), (0, 100), (110, 100)])
def test_one_word_edit_of_heavily_duplicated_text_stays_similar(spark, exact, near):
    exact_dup_text = generate_text(1, 200)
    near_dup_text = generate_text(2, 200)
    texts = [
        exact_dup_text,
        f"{exact_dup_text} novel",
        near_dup_text,
        f"{near_dup_text} novel",
    ]
    texts += [exact_dup_text] * exact + [
        f"{near_dup_text} edit{n}" for n in range(near)
    ]
    texts += [generate_text(n, 200) for n in range(len(texts), 300)]
    docs_df = documents(spark, enumerate(texts))
    fingerprints_df = imatch.compute_fingerprints(
        docs_df.where("doc_id < 4"), imatch.build_lexicon(docs_df)
    )
    fingerprints = dict(fingerprints_df.collect())
    pairs = [(fingerprints[a], fingerprints[b]) for a, b in [(0, 1), (2, 3), (0, 2)]]
    *edit_scores, unrelated_score = compute_similarities(spark, pairs)
    assert min(edit_scores) > 0.8 and unrelated_score < 0.1


def test_fingerprint_depends_only_on_set_of_lexicon_terms(spark):
    texts = [
        "red green blue",
        "Blue, the BLUE: green red xyzzy",
        "red green",
        "one",
        "two",
        "Two!",
    ]
    fingerprints_df = imatch.compute_fingerprints(
        documents(spark, enumerate(texts)), make_lexicon(spark, "red green blue")
    )
    fingerprints = [value for _, value in sorted(fingerprints_df.collect())]
    assert [fingerprints.index(value) for value in fingerprints] == [0, 0, 2, 3, 4, 4]
    assert all(
        re.fullmatch(r"[0-9a-f]{16}(:([0-9a-f]{16})?){48}", value)
        for value in fingerprints
    )
    assert not re.search("Python|Pandas|Arrow", get_physical_plan(fingerprints_df))


def test_changed_term_affects_exactly_the_subsets_containing_it(spark):
    words = sorted(set(generate_text(1, 2_000).split()))
    rows = [(0, " ".join(words)), (1, " ".join(words[1:])), (2, words[0])]
    fingerprints_df = imatch.compute_fingerprints(
        documents(spark, rows), make_lexicon(spark, " ".join(words))
    )
    original, edited, single_term = (
        value.split(":") for _, value in sorted(fingerprints_df.collect())
    )
    assert [a != b for a, b in zip(original, edited, strict=True)] == [
        bool(signature) for signature in single_term
    ]
    assert 1 <= sum(map(bool, single_term)) <= 1 + len(imatch.SAMPLE_FRACTIONS)


def test_similarity_decreases_with_replaced_terms_at_expected_rate(spark):
    def make_text(n: int, replaced: int) -> str:
        return " ".join(f"{n}x{term}" for term in range(replaced, 300 + replaced))

    def expected_similarity(replaced: int) -> float:
        matching = sum(
            (1 - p) ** (2 * replaced) - (1 - p) ** (300 + replaced)
            for p in imatch.SAMPLE_FRACTIONS
        )
        non_empty = sum(
            1 - (1 - p) ** (300 + replaced) for p in imatch.SAMPLE_FRACTIONS
        )
        return (
            matching / (non_empty + 1 / imatch.SUBSETS_PER_FRACTION) if replaced else 1
        )

    replacement_counts = (0, 3, 100, 300)
    rows = [
        (1_000 * replaced + n, make_text(n, replaced))
        for replaced in replacement_counts
        for n in range(100)
    ]
    docs_df = documents(spark, rows)
    fingerprints = dict(
        imatch.compute_fingerprints(docs_df, imatch.build_lexicon(docs_df)).collect()
    )
    for replaced in replacement_counts:
        similarities = compute_similarities(
            spark,
            [(fingerprints[n], fingerprints[1_000 * replaced + n]) for n in range(100)],
        )
        assert mean(similarities) == pytest.approx(
            expected_similarity(replaced), rel=0.15
        )
    assert compute_similarities(spark, [("a:b::c:", "x:b:::"), ("a::", "a::")]) == [
        1 / 3,
        1.0,
    ]


def test_edge_case_fingerprints_match_with_and_without_broadcast(spark):
    docs_df = documents(spark, make_edge_case_rows())
    lexicon_df = imatch.build_lexicon(docs_df)
    results = imatch.compute_fingerprints(docs_df, lexicon_df).collect()
    assert_same_rows(
        imatch.compute_fingerprints(docs_df, lexicon_df, max_broadcast_terms=0), results
    )
    assert Counter(row.doc_id for row in results) == Counter(
        n for n, _ in set(make_edge_case_rows())
    )
    fingerprints = dict(results)
    assert fingerprints[0] == fingerprints[1] == fingerprints[2] != fingerprints[4]
    assert fingerprints[-5] == fingerprints[2**62]


def test_supports_arbitrary_key_names_and_empty_input(spark):
    docs_df = documents(spark, [(1, "word")]).withColumn("term", lit(7))
    fingerprints_df = imatch.compute_fingerprints(
        docs_df, make_lexicon(spark, "word"), ["term", "key_0"]
    )
    assert fingerprints_df.first()[:2] == (7, "key_0")
    empty_df = documents(spark, [])
    assert (
        imatch.compute_fingerprints(empty_df, imatch.build_lexicon(empty_df)).collect()
        == []
    )
