"""Logistic regression on categorical features."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    broadcast,
    col,
    count,
    exp,
    explode,
    isnotnull,
    lit,
    pmod,
    when,
    xxhash64,
    zeroifnull,
)

from cohortline.operators.rows import create_small_df
from cohortline.storage.warehouse import materialize

# L2 penalty per coefficient, equivalent to a prior standard deviation of 0.5 on log-odds effects.
_PENALTY = 4.0

# Feature hashing bounds the model size without dropping any category.
_HASH_BUCKETS = 2**20
_COMBINATIONS_PER_TASK = 200_000


@dataclass(frozen=True)
class Scorecard:
    """Logistic model with an intercept and a coefficient (`points`) per hashed feature `level`."""

    inputs: Sequence[str]
    intercept: float
    points: dict[str, float]

    def scored(self, df: DataFrame) -> DataFrame:
        """Add a `probability` column. Null and unseen values add nothing to the log-odds."""
        points_df = create_small_df(
            df.sparkSession, self.points.items(), "level string, points double"
        )
        scored_df = df.withColumn("log_odds", lit(self.intercept))
        for name in self.inputs:
            joined_df = scored_df.join(
                broadcast(points_df), _hash_feature(name) == col("level"), "left"
            )
            log_odds = col("log_odds") + zeroifnull("points")
            scored_df = joined_df.select(*df.columns, log_odds.alias("log_odds"))
        probability = 1 / (1 + exp(-col("log_odds")))
        return scored_df.select(*df.columns, probability.alias("probability"))


def fit_scorecard(
    train_df: DataFrame, feature_cols: Sequence[str], label_col: str
) -> Scorecard:
    """Fit a logistic regression that predicts the boolean `label_col` from `feature_cols`.

    Identical examples are aggregated into one weighted row, so the optimiser iterates over
    distinct feature combinations rather than individual users.
    """
    combinations_df = (
        train_df.groupBy(*feature_cols, label_col)
        .agg(count("*").alias("weight"))
        .select(
            array_compact(array(*map(_hash_feature, feature_cols))).alias("levels"),
            col(label_col).cast("double").alias("label"),
            "weight",
        )
    )
    materialized_df = materialize(combinations_df)
    num_combinations, total_weight = materialized_df.agg(
        count("*"), F.sum("weight")
    ).first()
    if not num_combinations:
        return Scorecard(feature_cols, 0.0, {})
    levels = sorted(
        level
        for (level,) in materialized_df.select(explode("levels")).distinct().collect()
    )
    encoder = CountVectorizerModel.from_vocabulary(levels or [""], "levels", "features")
    # Fixed partitioning and row order make floating-point sums, and thus scores, reproducible.
    partitioned_df = materialized_df.repartition(
        num_combinations // _COMBINATIONS_PER_TASK + 1, "levels"
    )
    encoded_df = encoder.transform(
        partitioned_df.sortWithinPartitions("levels", "label")
    )
    model = LogisticRegression(
        weightCol="weight",
        regParam=_PENALTY / total_weight,
        standardization=False,
        tol=1e-5,
    ).fit(encoded_df)
    points = dict(zip(levels, model.coefficients.toArray().tolist(), strict=False))
    return Scorecard(feature_cols, model.intercept, points)


def _hash_feature(name: str) -> Column:
    bucket = pmod(xxhash64(lit(name), name), lit(_HASH_BUCKETS))
    return when(isnotnull(name), bucket.cast("string"))
