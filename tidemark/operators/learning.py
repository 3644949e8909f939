"""Small supervised models over categorical features, trained and applied on the cluster.

Features are an array of short strings such as ``size=4``. Duplicate training examples are counted
first, so the models train on weighted distinct examples.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    exp,
    explode,
    lit,
    log,
    log1p,
    size,
    struct,
)

from tidemark.operators.skew import salted_join
from tidemark.sources.scratch import materialize

HASHED_FEATURES = 1 << 14
# Additive smoothing: the pseudocount for feature-label pairs not seen in training.
SMOOTHING = 0.01


def predict_class(
    train_df: DataFrame, df: DataFrame, features: str, label: str
) -> DataFrame:
    """Add the naive Bayes ``predicted`` label and its ``confidence``; null without training data.

    The model is a table of counts, so it supports any number of labels. Each distinct input is
    scored against the labels it shares a feature with, falling back to the most frequent label.
    """
    examples = materialize(train_df.groupBy(features, label).count())
    counts = examples.select(explode(features).alias("feature"), label, "count")
    counts = materialize(
        counts.groupBy("feature", label).agg(F.sum("count").alias("count"))
    )
    total = F.sum(col("count") * size(features))
    label_stats = examples.groupBy(label).agg(
        log(F.sum("count")).alias("prior"),
        (-log(total / SMOOTHING + counts.select("feature").distinct().count())).alias(
            "unseen"
        ),
    )
    input_features = (
        df.select(features).distinct().withColumn("feature", explode(features))
    )
    score = col("prior") + size(features) * col("unseen") + col("evidence")
    input_window = Window.partitionBy(features)
    predictions = materialize(
        salted_join(materialize(input_features), counts, ["feature"])
        .groupBy(features, label)
        .agg(F.sum(log1p(col("count") / SMOOTHING)).alias("evidence"))
        .join(materialize(label_stats), label)
        .withColumn("count", exp(score - F.max(score).over(input_window)))
        .transform(_most_frequent_label, [features], label)
    )
    best = coalesce(
        "guess", _most_frequent_label(examples, [], label).select("guess").scalar()
    )
    scored_df = salted_join(df, predictions, [features], "left").withColumn(
        "guess", best
    )
    return scored_df.select(*df.columns, "guess.*")


def predict_risk(
    train_df: DataFrame, df: DataFrame, features: str, label: str
) -> DataFrame:
    """Add ``risk``, the logistic regression probability that a boolean label is true.

    Unless the training data contains both classes, every row gets the same smoothed base rate.
    """
    numeric_label = col(label).cast("double").alias("_label")
    examples = materialize(train_df.groupBy(features, numeric_label).count())
    totals = examples.agg(F.sum(col("_label") * col("count")), F.sum("count")).first()
    positive_count, total_count = (total or 0 for total in totals)
    if positive_count in (0, total_count):
        return df.withColumn("risk", lit((positive_count + 1) / (total_count + 2)))
    model = LogisticRegression(
        featuresCol="_vector",
        labelCol="_label",
        weightCol="count",
        regParam=1 / total_count,
        standardization=False,
        maxIter=15,
        tol=1e-2,
    ).fit(_hash_features(examples, features))
    return model.transform(_hash_features(df, features)).select(
        *df.columns, vector_to_array(col("probability"))[1].alias("risk")
    )


def predict_by_context(
    train_df: DataFrame,
    df: DataFrame,
    context: Sequence[str],
    label: str,
    min_support: int = 20,
) -> DataFrame:
    """Add the most frequent training label as ``predicted``, and its proportion as ``confidence``.

    ``context`` lists columns from most to least informative. Each row backs off to the longest
    prefix of those columns that matches at least ``min_support`` training examples.
    """
    counts = materialize(train_df.groupBy(*context, label).count())
    scored_df = df
    for length in range(len(context), 0, -1):
        modes = _most_frequent_label(counts, context[:length], label).filter(
            col("support") >= min_support
        )
        modes = modes.select(*context[:length], col("guess").alias(f"_guess{length}"))
        scored_df = scored_df.join(modes, list(context[:length]), "left")
    global_mode = _most_frequent_label(counts, [], label).select("guess").scalar()
    best = coalesce(
        *[f"_guess{length}" for length in range(len(context), 0, -1)], global_mode
    )
    return scored_df.select(*df.columns, best.alias("_best")).select(
        *df.columns, "_best.*"
    )


def _most_frequent_label(
    counts: DataFrame, context: Sequence[str], label: str
) -> DataFrame:
    label_counts = counts.groupBy(*context, label).agg(F.sum("count").alias("count"))
    mode = struct(
        F.max(struct("count", label))[label].alias("predicted"),
        (F.max("count") / F.sum("count")).alias("confidence"),
    )
    return label_counts.groupBy(*context).agg(
        mode.alias("guess"), F.sum("count").alias("support")
    )


def _hash_features(df: DataFrame, features: str) -> DataFrame:
    hashing_tf = HashingTF(
        inputCol=features, outputCol="_vector", numFeatures=HASHED_FEATURES
    )
    return hashing_tf.transform(df)
