"""Toxicity scores from a linear classifier on character n-grams with naive Bayes scaling.

Each feature is the presence of an n-gram of 4 to 8 characters within a word, scaled by its
log-count ratio between toxic and clean texts (Wang and Manning, "Baselines and Bigrams", 2012).
A logistic regression is fitted on these features. Weights are constrained to be non-negative, so
adding harmless text cannot mask toxic content.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col

from nearlake.errors import require_positive
from nearlake.functions.batches import (
    ColumnLike,
    list_parent_indices,
    map_batches,
    to_lists,
)
from nearlake.llm.ngrams import FEATURES, WINDOW, Presence, ngram_presence
from nearlake.llm.texts import bounded_slices, apply_sliced_udf, sanitize_text
from nearlake.llm.training import class_sizes, sample_per_class
from nearlake.runtime import (
    materialize,
    scratch_scope,
    broadcast_model,
    repartition_if_small,
)

ORDERS = (4, 5, 6, 7, 8)

# G-test critical value at p = 0.001.
_CHI_SQUARED_THRESHOLD = 10.83
_GRADIENT_STEPS = 400


@dataclass(frozen=True, eq=False)
class ToxicityModel:
    """Linear model weighting each hashed n-gram by its coefficient times its log-count ratio."""

    weights: np.ndarray
    bias: float

    def score(self, texts: pa.Array) -> np.ndarray:
        presence = _ngrams(texts)
        weight_sums = np.bincount(
            presence.rows, self.weights[presence.features], len(texts)
        )
        return _sigmoid(self.bias + weight_sums)


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(values / 2)) / 2


def _ngrams(texts: pa.Array) -> Presence:
    words = pc.replace_substring_regex(texts, r"[\p{P}\p{Zl}\p{Zp}\x{a0}]+", " ")
    return ngram_presence(words, ORDERS, within_words=True)


def _count_ngrams(sample_df: DataFrame) -> np.ndarray:
    """Compute each feature's document frequency in clean (row 0) and toxic (row 1) texts."""

    def count_partition(batches):
        counts = np.zeros((2, FEATURES), np.int64)
        for batch in batches:
            for is_toxic in (False, True):
                for texts in bounded_slices(
                    batch["text"].filter(pc.equal(batch["toxic"], is_toxic))
                ):
                    counts[int(is_toxic)] += np.bincount(
                        _ngrams(texts).features, minlength=FEATURES
                    )
        seen_features = np.flatnonzero(counts.any(axis=0))
        yield pa.record_batch(
            [seen_features, *counts[:, seen_features]], ["feature", "clean", "toxic"]
        )

    partial_counts = map_batches(
        sample_df, count_partition, "feature bigint, clean bigint, toxic bigint"
    )
    features, *class_counts = (
        partial_counts.groupBy("feature").sum("clean", "toxic").toArrow().columns
    )
    counts = np.zeros((2, FEATURES))
    counts[:, features.to_numpy()] = [column.to_numpy() for column in class_counts]
    return counts


def _select_features(
    counts: np.ndarray, max_features: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return features significantly more frequent in toxic texts, and their log-count ratios."""
    class_shares = (counts.sum(axis=1, keepdims=True) + 1) / (counts.sum() + 2)
    # Split one pseudo-count by class share so that an unseen feature has a log-count ratio of 0.
    log_clean, log_toxic = np.log1p(counts / class_shares)
    expected = class_shares * np.maximum(counts.sum(axis=0), 1)
    g_statistic = 2 * (counts * np.log(np.maximum(counts, 1) / expected)).sum(axis=0)
    selected = np.flatnonzero(
        (log_toxic > log_clean) & (g_statistic > _CHI_SQUARED_THRESHOLD)
    )
    selected = selected[
        np.argsort(-g_statistic[selected], kind="stable")[:max_features]
    ]
    return selected, (log_toxic - log_clean)[selected]


def _collect_examples(sample_df: DataFrame, features: np.ndarray) -> pa.Table:
    """Collect the row ``count`` per ``toxic`` label and ``columns`` (indices into `features`)."""

    def find_columns(texts):
        feature_to_column = np.full(FEATURES, -1, np.int32)
        feature_to_column[features] = np.arange(len(features))
        presence = _ngrams(texts)
        columns = feature_to_column[presence.features]
        counts = np.bincount(presence.rows[columns >= 0], minlength=len(texts))
        return to_lists(columns[columns >= 0], counts)

    columns = apply_sliced_udf(find_columns, "array<int>", "text", WINDOW).alias(
        "columns"
    )
    examples = sample_df.select("toxic", columns).groupBy("toxic", "columns").count()
    return examples.orderBy("toxic", "columns").toArrow()


def _fit_logistic_regression(
    examples: pa.Table, ratios: np.ndarray, l2_penalty: float
) -> tuple[np.ndarray, float]:
    """Fit non-negative weights and a bias by accelerated projected gradient descent."""
    is_toxic = examples["toxic"].to_numpy()
    column_lists = examples["columns"].combine_chunks()
    rows = list_parent_indices(column_lists)
    columns = column_lists.flatten().to_numpy().astype(np.intp)
    sample_weight = examples["count"].to_numpy().astype(float)
    # Toxic texts are rare. Partially rebalance the classes using the square root of their ratio.
    sample_weight[is_toxic] *= np.sqrt(
        (sample_weight[~is_toxic].sum() + 1) / (sample_weight[is_toxic].sum() + 1)
    )

    def forward(weights):
        return (
            np.bincount(rows, (ratios * weights[:-1])[columns], len(is_toxic))
            + weights[-1]
        )

    def backward(errors):
        return np.append(
            ratios * np.bincount(columns, errors[rows], len(ratios)), errors.sum()
        )

    curvature = backward(sample_weight * forward(np.ones(len(ratios) + 1))) / 4
    weights = lookahead = np.zeros(len(ratios) + 1)
    for step in range(_GRADIENT_STEPS):
        updated = (
            lookahead
            - backward(sample_weight * (_sigmoid(forward(lookahead)) - is_toxic))
            / curvature
        )
        updated[:-1] = np.maximum(updated * curvature / (curvature + l2_penalty), 0)[
            :-1
        ]
        weights, lookahead = updated, updated + step / (step + 3) * (updated - weights)
    return weights[:-1], float(weights[-1])


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    key: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
    *,
    texts_per_class: int = 10_000,
    max_features: int = 16_384,
    penalty: float = 5.0,
) -> ToxicityModel:
    """Fit a model on the full texts of at most `texts_per_class` rows for each of labels 0 and 1.

    Other labels, null keys and labels without a document are ignored, and (text, label) pairs are
    deduplicated. With no training data, the model gives every text a score of 0.
    """
    require_positive(
        texts_per_class=texts_per_class, max_features=max_features, penalty=penalty
    )
    valid_labels = labels.select(
        col(key).alias("key"), col(label_col).cast("int").alias("label")
    ).dropna()
    valid_labels = valid_labels.filter(col("label").isin(0, 1)).select(
        "key", col("label").cast("string")
    )
    sampled_labels = broadcast(
        sample_per_class(valid_labels, class_sizes(valid_labels), texts_per_class)
    )
    labeled_df = docs.select(
        col(key).alias("key"), sanitize_text(text_col).alias("text")
    ).join(sampled_labels, "key")
    weights = np.zeros(FEATURES, np.float32)
    with scratch_scope():
        sample_df = materialize(
            labeled_df.selectExpr("text", "label = '1' AS toxic").distinct()
        )
        if sample_df.isEmpty():
            return ToxicityModel(weights, -np.inf)
        features, ratios = _select_features(
            _count_ngrams(repartition_if_small(sample_df)), max_features
        )
        coefficients, bias = _fit_logistic_regression(
            _collect_examples(repartition_if_small(sample_df), features),
            ratios,
            penalty,
        )
    weights[features] = coefficients * ratios
    return ToxicityModel(weights, bias)


def toxicity_score(text: ColumnLike, model: ToxicityModel) -> Column:
    """Return the probability that a full text of any length is toxic. Null is treated as empty."""
    model_broadcast = broadcast_model(model)

    def score_toxicity(texts):
        return pa.array(model_broadcast.value.score(texts).round(9))

    return apply_sliced_udf(score_toxicity, "double", sanitize_text(text), WINDOW)
