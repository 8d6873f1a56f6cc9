"""A toxicity classifier: logistic regression on character n-grams scaled by naive Bayes log-count ratios.

The ratios upweight informative n-grams, which lets the regression learn from few labels (Wang and Manning,
"Baselines and Bigrams", 2012). A score depends only on the text.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, log, when

from tallyhouse.llm.corpus import select_key_and_text, deduplicate, text_or_empty
from tallyhouse.llm.runtime import Batches, flat_map, map_batches, materialize, text_udf
from tallyhouse.llm.words import SPACE, to_normalized_code_points
from tallyhouse.session import scratch_scope

THRESHOLD = 0.5

_MAX_NGRAM_LENGTH = 8
_HASH_BITS = 22
_HASH_STEP = np.uint32(0x01000193)
_HASH_MIX = np.uint32(0x9E3779B1)

# BM25-style saturation: a count c in a text of n characters becomes c / (c + 0.5 + n / 1000), so repeats have
# diminishing weight and an isolated word contributes little to a long text. Naive Bayes counts are scaled so that
# one occurrence in 2,000 characters counts as 1.
_SATURATION = 0.5
_SATURATION_CHARS = 1000
_TYPICAL_CHARS = 2000

# An n-gram is selected as a feature if its absolute smoothed log-count ratio and G-test statistic reach these minimums.
_SMOOTHING = 2.0
_MIN_RATIO = 1.5
_MIN_EVIDENCE = 13.0


@dataclass(frozen=True)
class ToxicityModel:
    """The selected n-gram hashes in ascending order, and the log-odds weight that each adds to ``bias``."""

    grams: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, spark: SparkSession, text: Column) -> Column:
        """Return the probability that a text is toxic. Empty text scores the same as text with no selected n-grams."""
        broadcast_model = spark.sparkContext.broadcast(self)

        def make_scorer():
            model = broadcast_model.value
            vectorizer = _NgramVectorizer(model.grams)

            def predict_probability(document: str) -> float:
                indices, values = vectorizer.of(document)
                return float(_logistic(model.weights[indices] @ values + model.bias))

            return predict_probability

        return text_udf(spark, make_scorer, "double")(text)


def train(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 50_000,
    max_features: int = 32_768,
    penalty: float = 0.4,
) -> ToxicityModel:
    """Train a model on the documents listed in ``labels`` (doc_id, toxic as 0 or 1).

    The model is fitted on at most ``max_examples`` distinct texts, sampled by hash and never truncated.
    Spark counts their n-grams and selects at most ``max_features``; only the sample's values for those features are
    collected to the driver, which fits the regression with an L2 ``penalty``.

    Duplicate texts become one example with the majority label, toxic on a tie. Labels with a null or no matching
    document are ignored. Unless both classes are present, every text gets the same score, which is below the
    threshold unless all examples are toxic.
    """
    with scratch_scope():
        examples = _sample_examples(docs, labels, max_examples)
        ngrams, ratios = _log_count_ratios(examples, max_features)
        vectorizer = _NgramVectorizer(ngrams)
        schema = "at array<int>, x array<double>"
        matrix = flat_map(
            examples, ["toxic"], lambda text: [vectorizer.of(text)], schema
        ).toArrow()

    toxic = matrix["toxic"].to_numpy()
    if toxic.all() or not toxic.any():
        return ToxicityModel(
            ngrams,
            np.zeros(len(ngrams)),
            float(np.log(len(toxic) + 2) * (1 if toxic.any() else -1)),
        )
    feature_indices = matrix["at"].combine_chunks()
    rows = feature_indices.value_parent_indices().to_numpy()
    columns = feature_indices.flatten().to_numpy()
    values = matrix["x"].combine_chunks().flatten().to_numpy() * ratios[columns]
    weights, bias = _fit_logistic(rows, columns, values, toxic, len(ngrams), penalty)
    return ToxicityModel(ngrams, weights * ratios, bias)


def score_documents(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id`` and ``score`` for every row, including duplicates and null ids. Null text counts as empty."""
    return docs.select(
        "doc_id", model.score(docs.sparkSession, text_or_empty()).alias("score")
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep the rows that score below ``threshold``, with all their columns. Requires no shuffle."""
    return docs.filter(model.score(docs.sparkSession, text_or_empty()) < threshold)


def _sample_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Sample at most ``max_examples`` rows of (toxic, text). Only keys are shuffled to select the sample."""
    texts = select_key_and_text(docs)
    valid_labels = labels.select("doc_id", col("toxic").cast("int")).dropna()
    sample = (
        texts.select("key")
        .join(valid_labels, col("key.id") == col("doc_id"))
        .groupBy(col("key.hash").alias("hash"))
        .agg(F.min("key").alias("key"), (avg("toxic") >= 0.5).alias("toxic"))
        .orderBy("hash")
        .limit(max_examples)
    )
    return materialize(
        deduplicate(texts.join(broadcast(materialize(sample)), "key"), "key").select(
            "toxic", "text"
        )
    )


def _log_count_ratios(
    examples: DataFrame, max_features: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the selected n-grams in ascending order, and the log ratio of their frequency in toxic vs. clean texts."""
    partials = map_batches(
        examples, _count_ngrams, "gram int, clean double, toxic double"
    )
    counts = materialize(
        partials.groupBy("gram").agg(
            F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")
        )
    )
    total_clean, total_toxic = counts.agg(F.sum("clean"), F.sum("toxic")).first()
    if not total_clean or not total_toxic:
        return np.zeros(0, np.int32), np.zeros(0)

    clean = col("clean")
    toxic = col("toxic")
    toxic_share = total_toxic / (total_clean + total_toxic)

    def g_test_term(count: Column, expected_share: float) -> Column:
        return when(
            count > 0, 2 * count * log(count / (expected_share * (clean + toxic)))
        ).otherwise(0)

    ratio = log(
        (toxic / toxic_share + _SMOOTHING) / (clean / (1 - toxic_share) + _SMOOTHING)
    )
    g_statistic = F.round(
        g_test_term(toxic, toxic_share) + g_test_term(clean, 1 - toxic_share), 6
    )
    candidates = counts.filter(
        (F.abs(ratio) >= _MIN_RATIO) & (g_statistic >= _MIN_EVIDENCE)
    )
    selected = (
        candidates.orderBy(g_statistic.desc(), "gram")
        .limit(max_features)
        .select("gram", ratio.alias("ratio"))
    )
    table = selected.toArrow().sort_by("gram")
    return table["gram"].to_numpy(), table["ratio"].to_numpy()


def _count_ngrams(batches: Batches) -> Batches:
    """Pre-aggregate n-gram counts by label, so each task emits only one row per n-gram."""
    totals = np.zeros((2, 1 << _HASH_BITS))
    for batch in batches:
        for toxic, text in zip(batch["toxic"].to_pylist(), batch["text"].to_pylist()):
            ngrams, counts = np.unique(_hash_ngrams(text), return_counts=True)
            totals[int(toxic)][ngrams] += _saturate_counts(
                counts, len(text)
            ) / _saturate_counts(1, _TYPICAL_CHARS)
    observed_ngrams = np.flatnonzero(totals.any(axis=0)).astype(np.int32)
    yield pa.record_batch(
        [observed_ngrams, *totals[:, observed_ngrams]], ["gram", "clean", "toxic"]
    )


class _NgramVectorizer:
    """Converts text to a sparse vector over the selected n-grams."""

    def __init__(self, ngrams: np.ndarray):
        self._grams = ngrams
        self._chosen = np.zeros(1 << _HASH_BITS, bool)
        self._chosen[ngrams] = True

    def __reduce__(self):
        return _NgramVectorizer, (self._grams,)

    def of(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        hashes = _hash_ngrams(text)
        ngrams, counts = np.unique(
            hashes[self._chosen.take(hashes)].astype(np.int32), return_counts=True
        )
        return np.searchsorted(self._grams, ngrams).astype(np.int32), _saturate_counts(
            counts, len(text)
        )


def _hash_ngrams(text: str) -> np.ndarray:
    """Hash each word's character n-grams of length 3 to 8, including the space on either side of the word."""
    code_points = to_normalized_code_points(text)
    is_word_char = code_points != SPACE
    hashes = code_points[:-1] * _HASH_STEP + code_points[1:]
    within_word = np.ones(len(hashes), bool)
    hashes_by_length = []
    for length in range(3, _MAX_NGRAM_LENGTH + 1):
        hashes = hashes[:-1] * _HASH_STEP + code_points[length - 1 :]
        within_word = within_word[:-1] & is_word_char[length - 2 : -1]
        hashes_by_length.append(hashes.compress(within_word))
    return np.concatenate(hashes_by_length) * _HASH_MIX >> np.uint32(32 - _HASH_BITS)


def _saturate_counts(counts: np.ndarray | int, text_length: int) -> np.ndarray | float:
    return counts / (counts + _SATURATION + text_length / _SATURATION_CHARS)


def _logistic(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def _fit_logistic(
    rows: np.ndarray,
    columns: np.ndarray,
    values: np.ndarray,
    labels: np.ndarray,
    num_features: int,
    penalty: float,
) -> tuple[np.ndarray, float]:
    """Fit the weights and bias on a sparse matrix using the Newton conjugate gradient (Newton-CG) method."""
    penalties = np.append(np.full(num_features, penalty), 0.01)

    def forward(weights: np.ndarray) -> np.ndarray:
        return np.bincount(rows, values * weights[columns], len(labels)) + weights[-1]

    def backward(errors: np.ndarray) -> np.ndarray:
        return np.append(
            np.bincount(columns, values * errors[rows], num_features), errors.sum()
        )

    def loss(weights: np.ndarray) -> float:
        return (
            np.logaddexp(0, np.where(labels, -1, 1) * forward(weights)).sum()
            + penalties @ weights**2 / 2
        )

    weights = np.zeros(num_features + 1)
    for _ in range(50):
        predicted = _logistic(forward(weights))
        gradient = backward(predicted - labels) + penalties * weights
        if np.abs(gradient).max() < 1e-4:
            break
        step = np.zeros(num_features + 1)
        residual = -gradient
        direction = -gradient
        while residual @ residual > 0.01 * (gradient @ gradient):
            hessian_product = (
                backward(predicted * (1 - predicted) * forward(direction))
                + penalties * direction
            )
            alpha = residual @ residual / (direction @ hessian_product)
            step = step + alpha * direction
            prev_residual = residual
            residual = residual - alpha * hessian_product
            direction = (
                residual
                + residual @ residual / (prev_residual @ prev_residual) * direction
            )
        while loss(weights + step) > loss(weights):
            step /= 2
        weights = weights + step
    return weights[:-1], float(weights[-1])
