"""Suggest expense categories based on previously categorized expenses.

The model consists of frequency tables, trained with aggregations and applied with joins, so it scales with the
number of merchants. A merchant's own history takes precedence when available. Naive Bayes over merchant name
tokens, payer, currency and amount bucket breaks ties and handles unseen merchants.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    coalesce,
    col,
    concat,
    count,
    exp,
    expr,
    floor,
    isnotnull,
    lit,
    log2,
    lower,
    regexp_extract_all,
    transform,
)

from tallyhouse.functions.rules import is_true
from tallyhouse.operators.joins import lookup
from tallyhouse.operators.ranking import first_by_key
from tallyhouse.session import stage

# Below 1 so that Naive Bayes never outweighs a single training expense from the same merchant.
BAYES_WEIGHT = 0.9
# Pseudo-count added to each feature, distributed according to the category priors.
SMOOTHING = 20.0


def suggest_categories(expenses: DataFrame, learn_before: date) -> DataFrame:
    """Train on the categorized expenses dated before ``learn_before`` and suggest a category for all others."""
    featurized = stage(
        expenses.select(
            "expense_id",
            "category",
            is_true(
                isnotnull("category") & (col("expense_date_utc") < learn_before)
            ).alias("is_training"),
            _extract_features().alias("clues"),
        )
    )
    training = featurized.filter("is_training")
    inference = featurized.filter("NOT is_training")
    priors = stage(
        training.groupBy("category").agg(
            (count("*") / training.select(count("*")).scalar()).alias("prior")
        )
    )
    predictions = _predict_categories(
        inference, _compute_feature_weights(training, priors)
    )
    majority_class = priors.selectExpr(
        "min_by(struct(category, prior), struct(-prior, category))"
    ).scalar()
    labels = inference.selectExpr("expense_id", "category AS known_category")
    return labels.join(predictions, "expense_id", "left").select(
        "expense_id",
        "known_category",
        coalesce("category", majority_class["category"]).alias("suggested_category"),
        coalesce("confidence", majority_class["prior"]).alias("confidence"),
    )


def compute_holdout_accuracy(suggestions: DataFrame) -> DataFrame:
    """Compute accuracy on the categorized expenses that were held out from training."""
    return suggestions.selectExpr(
        "count(known_category) AS held_out",
        "avg(int(suggested_category = known_category)) AS accuracy",
    )


def _extract_features() -> Column:
    """Build an array of expense features, encoded as strings prefixed by feature type."""

    def encode_feature(prefix: str, value: Column | str) -> Column:
        return concat(lit(f"{prefix}:"), value)

    merchant = lower("merchant")
    tokens = transform(
        regexp_extract_all(merchant, lit(r"[\p{L}\p{N}]+"), 0),
        lambda x: encode_feature("word", x),
    )
    amount_bucket = floor(log2(F.abs("amount"))).cast("string")
    values = {
        "merchant": merchant,
        "payer": "payer",
        "currency": "currency",
        "size": amount_bucket,
    }
    categorical_features = array(
        *(encode_feature(prefix, value) for prefix, value in values.items())
    )
    return array_distinct(
        array_compact(concat(categorical_features, coalesce(tokens, array())))
    )


def _compute_feature_weights(training: DataFrame, priors: DataFrame) -> DataFrame:
    """Weight each observed feature-category pair: ``votes`` for merchants, log ``evidence`` for other features.

    Evidence is relative to a category never observed with the feature, so unobserved pairs need no rows.
    """
    counts = (
        training.selectExpr("category", "explode(clues) AS clue")
        .groupBy("clue", "category")
        .count()
    )
    return lookup(counts, priors, "category").selectExpr(
        "clue",
        "category",
        "prior",
        "if(startswith(clue, 'merchant:'), count, 0) AS votes",
        f"if(startswith(clue, 'merchant:'), 0, log1p(count / ({SMOOTHING} * prior))) AS evidence",
    )


def _predict_categories(expenses: DataFrame, weights: DataFrame) -> DataFrame:
    """Predict the most likely category for each expense with at least one feature seen in training."""
    expense_window = Window.partitionBy("expense_id")
    scored = (
        lookup(
            expenses.selectExpr("expense_id", "explode(clues) AS clue"),
            weights,
            "clue",
            "inner",
        )
        .groupBy("expense_id", "category")
        .agg(
            F.sum("votes").alias("votes"),
            expr("ln(max(prior)) + sum(evidence) AS score"),
        )
        .withColumn("odds", exp(col("score") - F.max("score").over(expense_window)))
    )
    posterior = col("odds") / F.sum("odds").over(expense_window)
    confidence = (col("votes") + BAYES_WEIGHT * posterior) / (
        F.sum("votes").over(expense_window) + BAYES_WEIGHT
    )
    candidates = scored.select(
        "expense_id", "category", F.round(confidence, 9).alias("confidence")
    )
    return first_by_key(candidates, ["expense_id"], [-col("confidence"), "category"])
