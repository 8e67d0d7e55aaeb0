"""Language identification with a string kernel.

The kernel counts the character n-grams of length 1 to 4 that two texts share, normalized so that
self-similarity is 1. One ridge regression per language is fitted in the span of a small set of
landmark texts (the Nystroem method). The normal equations are accumulated on the executors, so the
driver only solves a landmarks-by-landmarks system.
"""

import zlib
from collections.abc import Collection, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, least, length, lit

from nearlake.errors import require_positive
from nearlake.functions.batches import (
    ColumnLike,
    list_parent_indices,
    map_batches,
    to_lists,
    to_struct,
)
from nearlake.functions.expressions import pushdown_barrier
from nearlake.llm.ngrams import FEATURES, WINDOW, Presence, ngram_presence
from nearlake.llm.texts import (
    bounded_slices,
    unused_column_names,
    apply_sliced_udf,
    sanitize_text,
)
from nearlake.llm.training import class_sizes, sample_per_class
from nearlake.runtime import materialize, scratch_scope, broadcast_model

UNDETERMINED = "und"
ORDERS = (1, 2, 3, 4)

_LETTER = r"\p{L}"
# Regression outputs are close to 0 or 1. Scale them so their softmax can serve as a confidence.
_SOFTMAX_SCALE = 10.0
# Fixed output for the "unknown language" class. A text that resembles no landmark scores below it.
_UNKNOWN_LANGUAGE_SCORE = 0.25
# Multiples of this step sum exactly in float32, which keeps scores independent of batching.
_WEIGHT_STEP = 2.0**-13
_EXCERPT_LENGTHS = (16, 32, 64, 128)
_MAX_LANDMARK_NGRAMS = 1 << 22
_FITTING_TASKS = 8


@dataclass(frozen=True, eq=False)
class LanguageModel:
    """Landmark n-gram features and their per-language weights, summed over the landmarks.

    Scores are ``text x landmarks x coefficients``. The product of the last two is precomputed, so
    each batch of texts needs only one matrix multiplication.
    """

    languages: tuple[str, ...]
    features: np.ndarray
    weights: np.ndarray

    def predict(self, texts: pa.Array) -> pa.Array:
        best_idx = np.zeros(len(texts), np.int64)
        score = np.zeros(len(texts))
        if self.languages:
            presence = ngram_presence(texts, ORDERS)
            outputs = (
                presence.times(self.features, self.weights) / _norms(presence)[:, None]
            )
            logits = np.pad(
                outputs, [(0, 0), (0, 1)], constant_values=_UNKNOWN_LANGUAGE_SCORE
            )
            odds = np.exp(
                _SOFTMAX_SCALE * (logits - outputs.max(axis=1, keepdims=True))
            )
            has_letter = pc.match_substring_regex(texts, _LETTER).to_numpy(
                zero_copy_only=False
            )
            best_idx = np.where(has_letter, outputs.argmax(axis=1), len(self.languages))
            score = np.where(has_letter, 1 / odds.sum(axis=1), 0).round(6)
        return to_struct(
            lang=pa.array([*self.languages, UNDETERMINED]).take(best_idx), score=score
        )


def _norms(presence: Presence) -> np.ndarray:
    return np.sqrt(presence.counts())


def _excerpt(text: str) -> str:
    """Return a short, deterministic excerpt whose offset and length come from the text's hash."""
    offset, length_idx = divmod(zlib.crc32(text.encode()), len(_EXCERPT_LENGTHS))
    start = offset % max(1, len(text) - _EXCERPT_LENGTHS[length_idx])
    return text[start : start + _EXCERPT_LENGTHS[length_idx]]


def _examples(batch: pa.RecordBatch) -> Iterator[Presence]:
    """Yield features for all full texts, then for an excerpt of each to train on short inputs."""
    excerpts = pa.array(map(_excerpt, batch["text"].to_pylist()), pa.string())
    for texts in (batch["text"], excerpts):
        for chunk in bounded_slices(texts):
            yield ngram_presence(chunk, ORDERS)


def _choose_landmarks(sample: DataFrame, count: int) -> Presence:
    """Build landmarks from the first sampled texts, round-robin by language, up to a size limit."""
    sort_keys = ["draw", "label"]
    max_ngrams = least(length("text").cast("bigint") * len(ORDERS), lit(FEATURES))
    candidates = sample.orderBy(*sort_keys).limit((count + 1) // 2)
    selected = candidates.withColumn(
        "ngrams", F.sum(max_ngrams).over(Window.orderBy(*sort_keys))
    ).filter((col("ngrams") <= _MAX_LANDMARK_NGRAMS) | (col("draw") == 1))

    def extract_ngrams(batches):
        for batch in batches:
            for presence in _examples(batch):
                ngrams = to_lists(presence.features.astype(np.int32), presence.counts())
                yield pa.record_batch([ngrams], ["ngrams"])

    ngrams = (
        map_batches(selected, extract_ngrams, "ngrams array<int>")
        .toArrow()[0]
        .combine_chunks()
    )
    return Presence(
        len(ngrams),
        list_parent_indices(ngrams).astype(np.uint32),
        ngrams.flatten().to_numpy(),
    )


def _kernel(texts: Presence, landmarks: Presence) -> np.ndarray:
    return texts.overlaps(landmarks) / np.outer(_norms(texts), _norms(landmarks))


def _normal_equations(
    sample: DataFrame, landmarks: Presence, languages: list[str]
) -> np.ndarray:
    """Compute ``K' [K Y]`` for the example-by-landmark kernel K and one-hot language labels Y."""
    bc_landmarks = sample.sparkSession.sparkContext.broadcast(landmarks)
    shape = (landmarks.height, landmarks.height + len(languages))

    def sum_partition(batches):
        total = np.zeros(shape)
        for batch in batches:
            kernel = np.vstack(
                [_kernel(presence, bc_landmarks.value) for presence in _examples(batch)]
            )
            labels = pc.index_in(batch["label"], pa.array(languages)).to_numpy()
            total += kernel.T @ np.hstack(
                [kernel, np.eye(len(languages))[np.tile(labels, 2)]]
            )
        yield pa.record_batch([pa.array([total.tobytes()])], ["sums"])

    partial_sums = map_batches(
        sample.repartition(_FITTING_TASKS), sum_partition, "sums binary"
    ).collect()
    bc_landmarks.unpersist()
    return sum(np.frombuffer(row["sums"]).reshape(shape) for row in partial_sums)


def fit_languages(
    labelled: DataFrame,
    text: str = "text",
    label: str = "lang",
    *,
    texts_per_language: int = 2000,
    landmarks: int = 512,
    ridge: float = 0.1,
) -> LanguageModel:
    """Fit a language classifier on up to `texts_per_language` distinct full texts per language.

    Rows with a null label or no letters are ignored, and duplicate rows count once. If no rows
    remain, the returned model has no languages.
    """
    require_positive(
        texts_per_language=texts_per_language, landmarks=landmarks, ridge=ridge
    )
    train_df = labelled.select(
        sanitize_text(text).alias("text"), col(label).alias("label")
    )
    train_df = train_df.dropna()
    with scratch_scope():
        valid_df = train_df.filter(col("text").rlike(_LETTER))
        sample = materialize(
            sample_per_class(valid_df, class_sizes(train_df), texts_per_language)
        )
        if not (sizes := class_sizes(sample)):
            return LanguageModel((), np.empty(0, np.int64), np.empty((0, 0)))
        basis = _choose_landmarks(sample, max(landmarks, 2 * len(sizes)))
        gram, moments = np.hsplit(
            _normal_equations(sample, basis, list(sizes)), [basis.height]
        )

    # The diagonal jitter keeps duplicate landmarks from making the system singular.
    system = gram + ridge * _kernel(basis, basis) + 1e-6 * np.eye(basis.height)
    coefficients = np.linalg.solve(system, moments) / _norms(basis)[:, None]
    features, feature_idx = np.unique(basis.features, return_inverse=True)
    weights = [
        np.bincount(feature_idx, lang_coefs[basis.rows])
        for lang_coefs in coefficients.T
    ]
    quantized = np.round(np.column_stack(weights) / _WEIGHT_STEP) * _WEIGHT_STEP
    return LanguageModel(tuple(sizes), features, quantized.astype(np.float32))


def identify_language(text: ColumnLike, model: LanguageModel) -> Column:
    """Return a struct with the full text's most likely ``lang`` and a ``score`` from 0 to 1.

    The result is ``und`` with score 0 if the text is null or has no letters, or if the model has no
    languages. Ties resolve to the language that sorts first. Text in an unknown script scores low,
    even with a single-language model, but an unknown language in a known script may be
    misclassified as a known language.
    """
    bc_model = broadcast_model(model)

    def predict_language(texts):
        return bc_model.value.predict(texts)

    return apply_sliced_udf(
        predict_language, "lang string, score double", sanitize_text(text), WINDOW
    )


def keep_languages(
    docs: DataFrame,
    model: LanguageModel,
    languages: Collection[str] | None = None,
    min_score: float = 0.5,
    text: str = "text",
) -> DataFrame:
    """Filter `docs` to rows in one of `languages`, which defaults to all of the model's languages.

    Rows are returned unchanged. If the model has no languages and `languages` is not given, only
    texts without letters are dropped.
    """
    if languages is None and not model.languages:
        return docs.filter(col(text).rlike(_LETTER))
    (pred_col,) = unused_column_names(docs, "language")
    allowed = list(model.languages if languages is None else languages)
    is_accepted = col(pred_col)["lang"].isin(allowed) & (
        col(pred_col)["score"] >= min_score
    )
    scored = docs.select(
        "*", pushdown_barrier(**{pred_col: identify_language(text, model)})
    )
    return scored.filter(is_accepted).drop(pred_col)
