"""Score toxicity with a convolutional network and per-language thresholds.

Training data is imbalanced across languages, so a single threshold would not suit them all. Each
language's threshold is subtracted from the log-odds, which puts the decision boundary at a score
of 0.5 for every language. The language is detected, so a score depends only on the text.
"""

from collections.abc import Mapping

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    exp,
    floor,
    greatest,
    least,
    lit,
    when,
    xxhash64,
)

from cropclimate.llm.convolution import Network, table_rows, train_network
from cropclimate.llm.frames import (
    iter_texts,
    materialize,
    text_function,
    sample_training_texts,
)
from cropclimate.llm.language import LanguageModel

# Candidate thresholds form an evenly spaced grid centred on zero log-odds.
_THRESHOLD_STEP, _STEPS_EACH_WAY = 0.125, 48
# L1 penalty: moving a threshold by one unit of log-odds must remove more than this many errors.
_ERRORS_PER_UNIT = 2.0


def _resolve_labels(labels: DataFrame) -> DataFrame:
    """Deduplicate to one label per document, resolving conflicts as toxic."""
    valid_labels = labels.select("doc_id", "toxic").dropna()
    is_toxic = col("toxic").cast("boolean")
    return valid_labels.groupBy("doc_id").agg(
        F.max(is_toxic).cast("int").alias("label")
    )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_texts: int = 5_000,
    max_bytes: int = 12 << 20,
) -> Network:
    """Train the network on documents that have a ``(doc_id, toxic)`` row in ``labels``.

    Each class is limited to ``max_texts`` distinct, untruncated texts and ``max_bytes``. Null
    labels and texts are ignored. Without toxic examples, the network predicts nothing as toxic.
    """
    doc_labels = _resolve_labels(labels)
    sample_key = xxhash64("doc_id")
    clean, toxic = (
        doc_labels.filter(col("label") == label).orderBy(sample_key).limit(max_texts)
        for label in (0, 1)
    )
    labelled_docs = docs.select("doc_id", "text").join(
        broadcast(clean.union(toxic)), "doc_id"
    )
    sample = sample_training_texts(
        materialize(labelled_docs), max_texts, max_bytes
    ).toArrow()
    sample = sample.sort_by([("text", "ascending"), ("label", "ascending")])
    features = [
        table_rows(text) for text in iter_texts(sample["text"].combine_chunks())
    ]
    return train_network(features, sample["label"].to_numpy())


def toxicity_logits(
    docs: DataFrame, network: Network, language_model: LanguageModel
) -> DataFrame:
    """Return the uncalibrated ``(doc_id, language, logit)`` for every row, without a shuffle."""
    return docs.select(
        "doc_id",
        language_model.predict("text")["lang"].alias("language"),
        text_function(network.logit, "double")("text").alias("logit"),
    )


def _best_threshold(histogram: np.ndarray, default: float) -> float:
    """Return the threshold that minimizes errors plus a penalty on distance from ``default``."""
    cum_clean, cum_toxic = histogram.cumsum(axis=1)
    errors = (cum_toxic + cum_clean[-1] - cum_clean)[:-1]
    thresholds = np.arange(-_STEPS_EACH_WAY, _STEPS_EACH_WAY + 1) * _THRESHOLD_STEP
    return float(
        thresholds[np.argmin(errors + _ERRORS_PER_UNIT * np.abs(thresholds - default))]
    )


def calibrate_thresholds(
    logits: DataFrame, labels: DataFrame
) -> dict[str | None, float]:
    """Fit each language's threshold on all its labelled rows; ``None`` maps to the pooled one."""
    raw_bucket = floor(col("logit") / _THRESHOLD_STEP) + _STEPS_EACH_WAY + 1
    bucket = least(greatest(raw_bucket, lit(0)), lit(2 * _STEPS_EACH_WAY + 1))
    grouped = logits.join(materialize(_resolve_labels(labels)), "doc_id").groupBy(
        "language", "label", bucket
    )
    empty_histogram = np.zeros((2, 2 * _STEPS_EACH_WAY + 2))
    histograms: dict[str, np.ndarray] = {}
    for language, label, bucket_index, count in grouped.count().collect():
        histograms.setdefault(language, empty_histogram.copy())[
            label, bucket_index
        ] = count
    pooled = _best_threshold(sum(histograms.values(), empty_histogram), 0.0)
    by_language = {
        language: _best_threshold(hist, pooled) for language, hist in histograms.items()
    }
    return {None: pooled, **by_language}


def apply_thresholds(
    logits: DataFrame, thresholds: Mapping[str | None, float]
) -> DataFrame:
    """Return ``(doc_id, score, predicted, language)``; a score of exactly 0.5 counts as toxic."""
    threshold: Column = coalesce(
        *(
            when(col("language") == lit(name), value)
            for name, value in thresholds.items()
        ),
        lit(thresholds[None]),
    )
    score = 1 / (1 + exp(threshold - col("logit")))
    predicted = (score >= 0.5).cast("int")
    return logits.select(
        "doc_id", score.alias("score"), predicted.alias("predicted"), "language"
    )


def score_toxicity(
    docs: DataFrame, labels: DataFrame, language_model: LanguageModel
) -> DataFrame:
    """Train, calibrate and return ``(doc_id, score, predicted, language)`` for every row.

    Null and empty texts get the score of a text without words. Duplicate rows and null ids are
    scored normally. Inference runs once per text.
    """
    logits = materialize(
        toxicity_logits(docs, fit_toxicity(docs, labels), language_model)
    )
    return apply_thresholds(logits, calibrate_thresholds(logits, labels))
