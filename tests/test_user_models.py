"""Tests for scoring, segmentation and projections: labels, holdout accuracy and data leakage."""

from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col

from cohortline import Inputs, read_inputs
from cohortline.domain import USER_STATUSES
from cohortline.learning import queries, user_scores
from cohortline.learning.scoring import fit_scorecard
from cohortline.learning.segments import with_segments
from cohortline.operators.rows import create_small_df
from cohortline.sources.schemas import LISTINGS, RESERVATIONS
from tests.support import assert_same_rows, data_dir, fetch_rows

CONVERTED_SQL = """-- uses: dim_users, listing_origins
    SELECT user_id, EXISTS (
        FROM listing_origins
        WHERE host_user_id = user_id AND listed_date - join_date BETWEEN 0 AND 90
    )
    FROM dim_users WHERE join_date BETWEEN '2025-01-01' AND '2026-02-24'"""

CHURNED_SQL = """-- uses: dim_users, user_days
    SELECT user_id, arg_max_null(status, snapshot_date) IS NOT DISTINCT FROM 'churned'
    FROM dim_users JOIN user_days USING (user_id)
    WHERE dim_users.join_date <= '2025-05-25' AND snapshot_date <= '2026-05-25'
    GROUP BY user_id
    HAVING arg_max_null(status, snapshot_date) FILTER (snapshot_date <= '2025-05-25')
        IN ('active', 'paused')"""

SCORING_CASES = {
    "host conversion": (queries.host_conversion_model, CONVERTED_SQL, 0.62),
    "churn": (queries.churn_model, CHURNED_SQL, 0.64),
}


def roc_auc(labels: pd.Series, scores: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


@pytest.mark.parametrize("model", SCORING_CASES)
def test_scores_have_correct_labels_and_generalize_to_holdout(spark, folder, model):
    query, labels_sql, min_auc = SCORING_CASES[model]
    scores = query(spark, folder).collect()
    assert_same_rows([row[:2] for row in scores], fetch_rows(folder, labels_sql))
    assert all(0 <= row.probability <= 1 for row in scores)
    if len(scores) >= 1000:
        _, labels, probabilities = map(pd.Series, zip(*scores, strict=True))
        assert roc_auc(labels, probabilities) >= min_auc
        assert probabilities.mean() == pytest.approx(labels.mean(), abs=0.05)


def test_scoring_period_listings_do_not_leak_into_conversion_scores(spark):
    inputs = read_inputs(spark, data_dir("sf0.001"))
    prior_listings_df = inputs.listings.where(
        "(listed_date >= '2025-01-01') IS NOT TRUE"
    )
    masked = Inputs(
        lambda source: prior_listings_df if source is LISTINGS else inputs[source]
    )
    args = (date(2025, 1, 1), date(2026, 2, 24), 90)
    full_df, masked_df = (
        user_scores.predict_host_conversion(data, *args) for data in (inputs, masked)
    )
    assert_same_rows(masked_df.drop("converted"), full_df.drop("converted"))


def test_rows_after_cutoff_do_not_leak_into_churn_scores(spark):
    inputs = read_inputs(spark, data_dir("sf0.001"))
    cutoff = date(2025, 5, 25)

    def filter_to_cutoff(source):
        date_col = "reservation_date" if source is RESERVATIONS else "snapshot_date"
        return inputs[source].where(col(date_col) <= cutoff)

    masked = Inputs(filter_to_cutoff)
    full_df, masked_df = (
        user_scores.predict_churn_risk(data, cutoff) for data in (inputs, masked)
    )
    assert_same_rows(masked_df.drop("churned"), full_df.drop("churned"))


def test_null_and_unseen_categories_score_between_known_categories(spark):
    schema = "kind string, label boolean"
    examples = [("good", n < 80) for n in range(100)] + [
        ("bad", n < 20) for n in range(100)
    ]
    scorecard = fit_scorecard(
        create_small_df(spark, examples, schema), ["kind"], "label"
    )
    df = create_small_df(
        spark, [(kind, None) for kind in ("good", "bad", "new", None)], schema
    )
    scores = dict(scorecard.scored(df).select("kind", "probability").collect())
    assert scores == pytest.approx(
        {"good": 0.75, "bad": 0.25, "new": 0.5, None: 0.5}, abs=0.02
    )


def test_rare_category_of_high_cardinality_feature_affects_score(spark):
    common = [(f"common{n % 700}", n % 1400 < 700) for n in range(7_000)]
    train_df = create_small_df(
        spark, [*common, *[("rare", True)] * 8], "kind string, label boolean"
    )
    scored_df = fit_scorecard(train_df, ["kind"], "label").scored(train_df)
    scores = dict(scored_df.select("kind", "probability").collect())
    assert scores.pop("rare") > 0.6 > 0.51 > max(scores.values())


@pytest.mark.parametrize("label", [False, True])
def test_scorecard_handles_single_class_training_data(spark, label):
    train_df = create_small_df(
        spark, [("a", label), (None, label)], "kind string, label boolean"
    )
    scored_df = fit_scorecard(train_df, ["kind"], "label").scored(train_df)
    assert {row.probability for row in scored_df.collect()} == {float(label)}


def test_segments_are_compact_and_assign_hosts_to_nearest_centroid(spark, folder):
    hosts = queries.host_segments(spark, folder).collect()
    features_sql = """-- uses: user_values, fct_listing_ltv
        SELECT user_id, listings, coalesce(ltv, 0), (
            SELECT count(DISTINCT reservation_id)
            FROM fct_listing_ltv JOIN reservations USING (listing_id)
            WHERE host_user_id = user_values.user_id
        )
        FROM user_values WHERE listings > 0"""
    assert_same_rows([row[:4] for row in hosts], fetch_rows(folder, features_sql))
    if not hosts:
        return
    features = np.log1p(np.array([row[1:4] for row in hosts], dtype=float).clip(min=0))
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    assignments = np.array([row.segment for row in hosts]) - 1
    assert set(assignments) == set(range(5))
    centroids = np.array(
        [features[assignments == segment].mean(axis=0) for segment in range(5)]
    )
    distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == assignments).mean() >= 0.98
    assert (
        distances[np.arange(len(assignments)), assignments].sum()
        <= 0.45 * (features**2).sum()
    )


@pytest.mark.parametrize(
    ("values", "expected"),
    [([9.0], [1]), ([-5.0] * 3, [1, 1, 1]), ([900.0, 9.0, 900.0, 90.0], [3, 1, 3, 2])],
)
def test_small_input_uses_first_segments_in_ascending_ltv_order(
    spark, values, expected
):
    schema = "listing_count bigint, total_ltv double, reservation_count bigint"
    df = create_small_df(spark, [(1, value, 0) for value in values], schema)
    assert [
        row.segment for row in with_segments(df, segments=5, seed=0).collect()
    ] == expected


def test_status_projection_matches_month_end_markov_chain(spark, folder):
    transitions = fetch_rows(
        folder,
        """-- uses: user_days, calendar
        SELECT status, lead(status) OVER (PARTITION BY ends.user_id ORDER BY calendar_date),
               calendar_date = '2026-04-30'
        FROM (
            FROM calendar, (SELECT DISTINCT user_id FROM user_days)
            WHERE calendar_date = last_day(calendar_date)
        ) AS ends
        ASOF JOIN user_days
            ON ends.user_id = user_days.user_id AND calendar_date >= snapshot_date""",
    )
    transition_counts = pd.DataFrame(0.0, USER_STATUSES, USER_STATUSES)
    initial_counts = pd.Series(0.0, USER_STATUSES)
    for (from_status, to_status, is_last), count in (
        pd.Series(transitions).value_counts().items()
    ):
        if from_status in USER_STATUSES:
            initial_counts[from_status] += count * is_last
            if to_status in USER_STATUSES:
                transition_counts.loc[from_status, to_status] += count
    probs = transition_counts.div(transition_counts.sum(axis=1), axis=0).to_numpy()
    probs = np.where(np.isnan(probs), np.eye(3), probs)
    expected = [
        (month, status, float(count))
        for month in range(25)
        for status, count in zip(
            USER_STATUSES,
            initial_counts.to_numpy() @ np.linalg.matrix_power(probs, month),
            strict=True,
        )
    ]
    assert_same_rows(queries.status_projection(spark, folder), expected)
