"""Impute a missing category from co-occurring feature values."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableferry.operators.joins import lookup


def predict_category(
    train_df: DataFrame,
    df: DataFrame,
    label_col: str,
    feature_weights: Mapping[str, float],
    prediction_col: str,
) -> DataFrame:
    """Learn ``label_col`` from the features of ``train_df`` and add ``prediction_col`` to ``df``.

    Each feature value votes for the labels it co-occurs with, by their smoothed relative frequency
    times the feature's weight, so rare values count for less. Rows with no known feature value get
    the most frequent label. The model is a table of counts, so features may have any cardinality.
    """
    votes = _fit_vote_weights(train_df, label_col, feature_weights)
    features_df = df.withColumn("_case", F.struct(*feature_weights))
    distinct_features = (
        features_df.select("_case").distinct().select("_case", "_case.*")
    )
    predictions = (
        distinct_features.unpivot("_case", list(feature_weights), "clue", "value")
        .transform(lookup, votes, ["clue", "value"])
        .groupBy("_case", label_col)
        .agg(F.sum("vote").alias("score"))
        .groupBy("_case")
        .agg(F.max(F.struct("score", label_col))[label_col].alias(prediction_col))
    )
    mode_row = (
        train_df.groupBy(label_col).count().orderBy(F.desc("count"), label_col).first()
    )
    fallback = F.lit(mode_row[label_col] if mode_row else None)
    predicted_df = lookup(features_df, predictions, ["_case"], "left")
    return predicted_df.withColumn(
        prediction_col, F.coalesce(prediction_col, fallback)
    ).drop("_case")


def _fit_vote_weights(
    train_df: DataFrame, label_col: str, feature_weights: Mapping[str, float]
) -> DataFrame:
    observations = train_df.unpivot(
        label_col, list(feature_weights), "clue", "value"
    ).dropna(subset="value")
    counts = observations.groupBy("clue", "value", label_col).agg(
        F.count("*").alias("together")
    )
    totals = counts.groupBy("clue", "value").agg(F.sum("together").alias("seen"))
    weight = F.coalesce(
        *(F.when(F.col("clue") == name, w) for name, w in feature_weights.items())
    )
    # Decimal sums don't depend on summation order, which keeps near-ties deterministic.
    vote = (weight * F.col("together") / (F.col("seen") + 1)).cast("decimal(8,6)")
    return lookup(counts, totals, ["clue", "value"]).select(
        "clue", "value", label_col, vote.alias("vote")
    )
