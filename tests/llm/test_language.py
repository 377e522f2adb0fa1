"""Tests for language identification: held-out accuracy and parity with unhashed naive Bayes."""

import math
import re
import zlib
from collections import Counter

import pytest

from cohortline.llm import language, queries
from cohortline.operators.rows import create_small_df
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    documents,
    make_edge_case_rows,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, data_dir

# Synthetic training rows, including unusable ones (no letters, null text or null label).
EXAMPLES = [
    ("en", "The cat sat on the mat, with the other cats."),
    ("en", "The cat sat on the mat, with the other cats."),
    ("de", "Die Katze saß auf der Matte und schlief."),
    ("el", "Η γάτα κάθεται στο χαλί."),
    ("fr", "1234"),
    ("es", None),
    (None, "Le chat dort."),
]


def trained(spark, examples, **options) -> language.LanguageModel:
    training_df = with_conflicting_columns(
        create_small_df(spark, examples, "lang string, text string")
    )
    return language.train(training_df, **options)


def predictions(spark, model, rows) -> list[tuple]:
    prediction_col = language.prediction(spark, model).alias("p")
    return (
        documents(spark, rows)
        .select("text", prediction_col)
        .select("text", "p.*")
        .collect()
    )


def test_scores_match_naive_bayes_over_unhashed_ngrams(spark):
    hasher = language.NgramHasher(longest=2, bits=22)

    def extract_ngrams(text: str) -> list[str]:
        normalized = re.sub(r"[\0-`{-\x7f]+", " ", f" {text.lower()} ")
        return [
            *normalized,
            *(normalized[i : i + 2] for i in range(len(normalized) - 1)),
        ]

    def compute_posterior(text: str) -> tuple:
        joint = {}
        for lang, doc_count in Counter(lang for lang, _ in EXAMPLES[:4]).items():
            ngram_counts = Counter(
                gram
                for label, t in EXAMPLES
                if label == lang
                for gram in extract_ngrams(t)
            )
            total = ngram_counts.total() + 0.1 * hasher.buckets
            joint[lang] = doc_count * math.prod(
                (ngram_counts[gram] + 0.1) / total for gram in extract_ngrams(text)
            )
        return (
            text,
            max(joint, key=joint.get),
            max(joint.values()) / sum(joint.values()),
        )

    texts = ["at", "Matt", "und", "τα", "q", "d, 1 e"]
    results = predictions(
        spark, trained(spark, EXAMPLES, hasher=hasher), enumerate(texts)
    )
    for text, lang, score in results:
        assert (text, lang, pytest.approx(score, rel=1e-4)) == compute_posterior(text)


def test_edge_case_texts_get_known_language_or_und_regardless_of_row_order(spark):
    model = trained(spark, EXAMPLES)
    assert model.languages == ["de", "el", "en"]
    rows = [*make_edge_case_rows(), (200, "12 + 34 = ?")]
    results = predictions(spark, model, rows)
    assert len(results) == len(rows)
    for text, lang, score in results:
        if any(char.isalpha() for char in text or ""):
            assert lang in model.languages and 1 / 3 <= score <= 1
        else:
            assert (lang, score) == ("und", 0.0)
    assert_same_rows(predictions(spark, model, reversed(rows)), results)


def test_prediction_uses_full_text_and_breaks_ties_alphabetically(spark):
    mostly_german_text = "the cat sat " * 20_000 + "die Katze schlief " * 100_000
    assert (
        predictions(spark, trained(spark, EXAMPLES), [(1, mostly_german_text)])[0][1]
        == "de"
    )
    tied_model = trained(spark, [("b", "same"), ("a", "same")])
    assert predictions(spark, tied_model, [(1, "same")]) == [("same", "a", 0.5)]


def test_filter_drops_low_score_rows_and_preserves_the_rest(spark):
    high_score_rows = [(1, "the other cat"), (1, "the other cat"), (None, "die Katze")]
    docs_df = documents(
        spark, [*high_score_rows, (2, None), (3, ""), (4, "42!"), (5, "日")]
    )
    filtered_df = language.filter_by_language_score(
        docs_df, trained(spark, EXAMPLES), min_score=0.99
    )
    assert_same_rows(
        filtered_df, [(*row, *CONFLICTING_COLUMNS) for row in high_score_rows]
    )


def test_empty_model_predicts_und_and_drops_only_rows_without_letters(spark):
    model = trained(spark, [])
    assert predictions(spark, model, [(1, "words")]) == [("words", "und", 0.0)]
    filtered_df = language.filter_by_language_score(
        documents(spark, [(1, "words"), (2, "42")]), model
    )
    assert [row.doc_id for row in filtered_df.collect()] == [1]


def test_rejects_matrix_too_large_to_broadcast(spark):
    with pytest.raises(ValueError, match="more than 2 languages"):
        trained(spark, EXAMPLES, hasher=language.NgramHasher(bits=24))


def test_identifies_language_of_held_out_sample_documents(spark):
    labels = dict(read_sample_rows("documents", "doc_id", "lang"))
    results = queries.document_languages(spark, data_dir("sf0.01")).collect()
    held_out = [row for row in results if row.held_out]
    assert len(results) == len(labels)
    assert {row.doc_id for row in held_out} == {
        n for n in labels if zlib.crc32(b"%d" % n) % 5 == 0
    }
    assert sum(row.lang_pred == labels[row.doc_id] for row in held_out) >= 0.98 * len(
        held_out
    )
