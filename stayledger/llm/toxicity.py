"""Toxicity classification by compression distance.

One zstandard dictionary is trained on toxic texts and one on non-toxic texts. Each window of a text
is compressed with both, and is flagged if the toxic dictionary saves at least a calibrated number
of bytes. Logistic regression converts those savings and the text length into a probability.
"""

from collections.abc import Callable
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    broadcast,
    col,
    expr,
    inline,
    least,
    log,
    when,
    xxhash64,
)

from stayledger.llm.frames import map_values, sliced_udf, with_struct_fields
from stayledger.llm.sampling import label_counts, sample_per_label
from stayledger.llm.texts import null_to_empty, to_utf8_bytes
from stayledger.llm.word_compression import (
    CODE_BYTES,
    codes_in_context,
    make_compressed_length_fn,
    windows,
)
from stayledger.session import run_concurrently
from stayledger.sources.scratch import materialize

_PREDICTION_SCHEMA = "struct<score: double, predicted: int, n_windows: bigint, toxic_windows: array<int>>"
_THRESHOLDS = (1, 2, 4, 6, 8, 12, 16)
_CALIBRATION_FOLDS = 4
_COMMON_CODES = 256
_MIN_RATIO = 20
# G-test critical value at p = 0.0001.
_MIN_EVIDENCE = 15.1
_L2_PENALTY = 0.05


class CompressionDictionaries(NamedTuple):
    """The non-toxic and toxic dictionary contents, and the compression window size in words."""

    ordinary: bytes
    toxic: bytes
    window_words: int


class ToxicityModel(NamedTuple):
    """Dictionaries, the minimum bytes saved to flag a window, and logistic regression weights."""

    dictionaries: CompressionDictionaries
    threshold: int
    weights: np.ndarray


def _summarize_compression_savings(
    dictionaries: CompressionDictionaries,
    schema: str,
    summarize: Callable,
    text_column: str,
) -> Column:
    """Apply `summarize` to the bytes the toxic dictionary saves in each window of a text."""

    def make_batch_fn() -> Callable:
        nontoxic_lengths = make_compressed_length_fn(dictionaries.ordinary)
        toxic_lengths = make_compressed_length_fn(dictionaries.toxic)
        split_windows = partial(windows, window_words=dictionaries.window_words)
        return lambda texts: [
            summarize(nontoxic_lengths(chunks) - toxic_lengths(chunks))
            for chunks in map(split_windows, texts.to_pylist())
        ]

    return sliced_udf(schema, make_batch_fn)(to_utf8_bytes(text_column))


def _count_code_support(sample: DataFrame) -> DataFrame:
    """Count distinct contexts per `code` and label, over `all` rows and the training split (`fit`).

    Distinct counts prevent near-duplicates of one toxic text from biasing all of its words.
    """
    schema = "struct<code: array<bigint>, context: array<int>>"
    encoded = with_struct_fields(
        sample, map_values(schema, codes_in_context, to_utf8_bytes("text"))
    )
    occurrences = encoded.select(
        "label", "calibrates", inline(arrays_zip("code", "context"))
    )
    contexts = occurrences.groupBy("code", "context", "label").agg(
        expr("any(NOT calibrates) AS fits")
    )
    return contexts.groupBy("code").agg(
        expr("array(count_if(label = 0), count_if(label = 1)) AS all"),
        expr(
            "array(count_if(fits AND label = 0), count_if(fits AND label = 1)) AS fit"
        ),
    )


def _train_dictionaries(
    support: DataFrame, counts_col: str, max_bytes: int
) -> list[bytes]:
    """Build dictionaries for labels 0 and 1: discriminative codes, then the most common codes.

    The common codes have the same layout in both dictionaries, so they compress equally in either.
    """
    counts = [col(counts_col)[label] for label in (0, 1)]
    totals = [total or 1 for total in support.agg(*map(F.sum, counts)).first()]

    def collect_top_codes(score: Column, condition: Column, limit: int) -> bytes:
        top_codes = support.filter(condition).orderBy(score.desc(), "code").limit(limit)
        return np.array([row.code for row in top_codes.collect()], np.int64).tobytes()

    def collect_label_codes(label: int) -> bytes:
        label_count = counts[label]
        other_count = counts[1 - label]
        prior = totals[label] / sum(totals)
        g_statistic = 2 * sum(
            when(
                observed > 0,
                observed * log(observed / (label_count + other_count) / expected_rate),
            ).otherwise(0.0)
            for observed, expected_rate in (
                (label_count, prior),
                (other_count, 1 - prior),
            )
        )
        exceeds_ratio = label_count / prior > _MIN_RATIO * (other_count + 0.5) / (
            1 - prior
        )
        return collect_top_codes(
            g_statistic,
            exceeds_ratio & (g_statistic > _MIN_EVIDENCE),
            max_bytes // CODE_BYTES,
        )

    collect_common_codes = partial(
        collect_top_codes, counts[0] + counts[1], least(*counts) > 0, _COMMON_CODES
    )
    jobs = [
        collect_common_codes,
        partial(collect_label_codes, 0),
        partial(collect_label_codes, 1),
    ]
    common_codes, *label_codes = run_concurrently(support.sparkSession, jobs)
    return [codes + common_codes for codes in label_codes]


def _extract_features(savings: np.ndarray, threshold: int) -> list[float]:
    return [1.0, np.log1p(savings[savings >= threshold].sum()), np.log1p(len(savings))]


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2


def _fit_logistic_regression(
    features: np.ndarray, labels: np.ndarray, sample_weights: np.ndarray
):
    """Fit a logistic regression with Newton's method and return its log loss and weights.

    The last feature, text length, has a non-positive weight: it can lower a score, never raise it.
    """
    weights = np.zeros(features.shape[1])
    for _ in range(30):
        probs = _sigmoid(features @ weights)
        gradient = (
            features.T @ (sample_weights * (probs - labels)) + _L2_PENALTY * weights
        )
        hessian = (features.T * sample_weights * probs * (1 - probs)) @ features
        weights -= np.linalg.solve(
            hessian + _L2_PENALTY * np.eye(len(weights)), gradient
        )
    if weights[-1] > 0:
        return _fit_logistic_regression(features * [1, 1, 0], labels, sample_weights)
    return (
        sample_weights @ np.logaddexp(0, (1 - 2 * labels) * (features @ weights)),
        weights,
    )


def _calibrate(
    dictionaries: CompressionDictionaries, holdout: DataFrame, class_counts: dict
) -> tuple[int, np.ndarray]:
    """Fit the best threshold and weights on `holdout`, reweighted to match `class_counts`."""

    def extract_features_per_threshold(savings: np.ndarray) -> list[list[float]]:
        return [_extract_features(savings, threshold) for threshold in _THRESHOLDS]

    features_expr = _summarize_compression_savings(
        dictionaries, "array<array<double>>", extract_features_per_threshold, "text"
    )
    rows = sorted(holdout.select("label", features_expr).collect())
    labels = np.array([label for label, _ in rows])
    if len(set(labels)) < 2:
        return _THRESHOLDS[0], np.array([-np.inf, 0, 0])
    sample_weights = (
        np.array([class_counts[0], class_counts[1]]) / np.bincount(labels)
    )[labels]
    features = np.array([values for _, values in rows]).swapaxes(0, 1)
    fits = [
        _fit_logistic_regression(matrix, labels, sample_weights / sample_weights.mean())
        for matrix in features
    ]
    best_idx = np.argmin([loss for loss, _ in fits])
    return _THRESHOLDS[best_idx], fits[best_idx][1]


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    rows_per_label: int = 4000,
    dictionary_bytes: int = 1 << 17,
    window_words: int = 16,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "toxic",
) -> ToxicityModel:
    """Train a model on a sample of up to `rows_per_label` documents for each label, 0 and 1.

    Each dictionary holds up to `dictionary_bytes` of label-specific content. The threshold and
    weights are fitted on a 25% holdout using dictionaries trained on the rest; the dictionaries are
    then retrained on the full sample. Null ids and labels are ignored. Duplicate texts count once,
    as toxic if any copy is. If the holdout lacks either label, the model scores everything 0.
    """
    valid_labels = labels.select(
        col(id_column).alias("id"), col(label_column).cast("int").alias("label")
    ).filter("id IS NOT NULL AND label IN (0, 1)")
    class_counts = label_counts(valid_labels)
    sampled_labels = broadcast(
        sample_per_label(valid_labels, class_counts, rows_per_label)
    )
    texts = docs.select(
        col(id_column).alias("id"), null_to_empty(text_column).alias("text")
    )
    deduped = (
        texts.join(sampled_labels, "id")
        .groupBy("text")
        .agg(F.max("label").alias("label"))
    )
    is_holdout = xxhash64("text") % _CALIBRATION_FOLDS == 0
    sample = materialize(deduped.withColumn("calibrates", is_holdout))

    support = materialize(_count_code_support(sample))
    train_dicts, final_dicts = (
        CompressionDictionaries(
            *_train_dictionaries(support, counts_col, dictionary_bytes), window_words
        )
        for counts_col in ("fit", "all")
    )
    return ToxicityModel(
        final_dicts, *_calibrate(train_dicts, sample.filter("calibrates"), class_counts)
    )


def _predict_toxicity(model: ToxicityModel, text_column: str) -> Column:
    def predict(savings: np.ndarray) -> tuple:
        log_odds = model.weights @ _extract_features(savings, model.threshold)
        score = _sigmoid(log_odds) if len(savings) else 0.0
        toxic_windows = np.flatnonzero(savings >= model.threshold).tolist()
        return score, int(score >= 0.5), len(savings), toxic_windows

    return _summarize_compression_savings(
        model.dictionaries, _PREDICTION_SCHEMA, predict, text_column
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, text_column: str = "text"
) -> DataFrame:
    """Add `score` (0 to 1), `predicted` (1 if score >= 0.5), `n_windows` and `toxic_windows`.

    Windows cover the whole text and are indexed from 0. Text with no words scores 0.
    """
    return with_struct_fields(docs, _predict_toxicity(model, text_column))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, text_column: str = "text"
) -> DataFrame:
    """Drop rows that `score_toxicity` classifies as toxic. Null and empty texts are kept."""
    return docs.filter(_predict_toxicity(model, text_column)["predicted"] == 0)
