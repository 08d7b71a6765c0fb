"""A weakly supervised text quality classifier that needs no manual labels.

Heuristic labellers vote on every document. Expectation-maximisation estimates each labeller's
accuracy from the counts of all vote patterns (Dawid and Skene, 1979; Ratner et al., "Data
Programming", 2016). The resulting posteriors are soft labels for a logistic regression over hashed
features, which also scores texts on which the labellers abstain or disagree.
"""

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from cropclimate.llm import heuristics
from cropclimate.llm.arrays import from_arrow_lists, splitmix64, sigmoid
from cropclimate.llm.frames import text_function, sample_training_texts
from cropclimate.llm.heuristics import LABELLERS, Labeller, AnalyzedText

MAX_VOTE_PATTERNS = 1_000_000

_NUM_BUCKETS = 1 << 16
_SHAPE_LENGTH = 4
# Prior pseudo-counts for each labeller's votes (bad, abstain, good) on bad and on good documents.
_PRIOR_VOTES = np.array([[1, 2, 0.1], [0.1, 2, 1]])
_EXAMPLE_SCHEMA = "struct<label: double, buckets: array<int>, values: array<float>>"


@dataclass(frozen=True)
class LabelModel:
    """The class prior and each labeller's vote probabilities for bad and good documents.

    In ``chances[class, labeller, vote + 1]``, class 0 is bad. Abstaining is modelled as a vote
    because it is informative when a labeller otherwise only votes ``BAD``.
    """

    good_share: float
    chances: np.ndarray

    @property
    def prior_log_odds(self) -> float:
        """The prior log-odds that a document is good."""
        return float(np.log(self.good_share / (1 - self.good_share)))

    @property
    def accuracies(self) -> np.ndarray:
        """The estimated accuracy of each labeller, excluding abstentions."""
        joint_bad = self.chances[0] * (1 - self.good_share)
        joint_good = self.chances[1] * self.good_share
        correct = joint_bad[:, 0] + joint_good[:, 2]
        incorrect = joint_bad[:, 2] + joint_good[:, 0]
        return correct / (correct + incorrect)

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability of the good class for one or more rows of votes.

        A text with at least one ``GOOD`` vote and no ``BAD`` vote gets probability 1. This anchors
        the classes, which on a clean corpus would otherwise model two kinds of good text.
        """
        log_ratios = np.log(self.chances[1] / self.chances[0])[
            np.arange(votes.shape[-1]), votes + 1
        ]
        has_good_vote, has_bad_vote = (
            (votes == v).any(axis=-1) for v in (heuristics.GOOD, heuristics.BAD)
        )
        return np.maximum(
            sigmoid(self.prior_log_odds + log_ratios.sum(axis=-1)),
            has_good_vote & ~has_bad_vote,
        )


def fit_label_model(
    patterns: np.ndarray, counts: np.ndarray, tolerance=1e-6
) -> LabelModel:
    """Run expectation-maximisation on distinct vote patterns until the posteriors converge.

    Posteriors are initialized from the majority vote. A weak prior assumes labellers beat chance.
    """
    one_hot_votes = patterns[..., None] == np.array(
        [heuristics.BAD, heuristics.ABSTAIN, heuristics.GOOD]
    )
    posteriors = sigmoid(2.0 * patterns.sum(axis=1))
    while True:
        class_counts = np.stack([counts * (1 - posteriors), counts * posteriors])
        vote_counts = (
            np.einsum("cp,plv->clv", class_counts, one_hot_votes)
            + _PRIOR_VOTES[:, None]
        )
        good_share = (class_counts[1].sum() + 1) / (counts.sum() + 2)
        model = LabelModel(
            good_share, vote_counts / vote_counts.sum(axis=2, keepdims=True)
        )
        previous = posteriors
        posteriors = model.posterior(patterns)
        if np.abs(posteriors - previous).max(initial=0) < tolerance:
            return model


def extract_hashed_features(analysis: AnalyzedText) -> tuple[np.ndarray, np.ndarray]:
    """Return hash buckets and values for a text's words, character shapes and binned profile."""
    char_classes = analysis.kinds.astype(np.int64)
    runs = char_classes[np.flatnonzero(np.diff(char_classes, prepend=-1))]
    shapes = runs
    for offset in range(1, _SHAPE_LENGTH):
        shapes = shapes[:-1] * heuristics.NUM_CHARACTER_CLASSES + runs[offset:]
    levels = (8 * np.log1p(analysis.profile)).astype(np.int64)
    bins = levels * len(levels) + np.arange(len(levels))
    buckets, values = [], []
    for feature_group, features in enumerate([analysis.words, shapes, bins]):
        unique_features, counts = np.unique(features, return_counts=True)
        buckets.append(splitmix64(unique_features * 3 + feature_group) % _NUM_BUCKETS)
        values.append(np.sqrt(counts / max(len(features), 1)))
    return np.concatenate(buckets).astype(np.int32), np.concatenate(values).astype(
        np.float32
    )


@dataclass(frozen=True)
class QualityModel:
    """A logistic regression scorer and the label model that produced its training labels."""

    label_model: LabelModel
    weights: np.ndarray
    bias: float

    def score_text(self, text: str) -> float:
        """Return the probability that the text is good, or 0 if it has no words."""
        analysis = heuristics.read_text(text)
        if not len(analysis.words):
            return 0.0
        buckets, values = extract_hashed_features(analysis)
        return float(sigmoid(self.weights[buckets] @ values + self.bias))

    def score(self, text: Column | str) -> Column:
        """Apply :meth:`score_text` to a text column."""
        return text_function(self.score_text, "double")(text)


def _count_vote_patterns(docs: DataFrame, labellers: Mapping[str, Labeller]):
    def compute_votes(text: str) -> list[int]:
        return heuristics.apply_labellers(heuristics.read_text(text).profile, labellers)

    votes = docs.select(
        text_function(compute_votes, "array<tinyint>")("text").alias("votes")
    )
    pattern_counts = (
        votes.groupBy("votes").count().limit(MAX_VOTE_PATTERNS + 1).toArrow()
    )
    if len(pattern_counts) > MAX_VOTE_PATTERNS:
        raise ValueError(
            f"the labellers vote in more than {MAX_VOTE_PATTERNS} patterns"
        )
    patterns = from_arrow_lists(pattern_counts["votes"].combine_chunks())[0].reshape(
        -1, len(labellers)
    )
    order = np.lexsort(patterns.T)
    return patterns[order], pattern_counts["count"].to_numpy()[order]


def _fit_scorer(
    labels, lengths, buckets, values, bias: float, n_steps=80, l2_penalty=1e-5
):
    """Fit logistic regression weights on soft labels using gradient descent with momentum."""
    rows = np.repeat(np.arange(len(labels)), lengths)
    weights = np.zeros(_NUM_BUCKETS)
    velocity = np.zeros(_NUM_BUCKETS)
    for _ in range(n_steps if len(labels) else 0):
        lookahead = weights + 0.95 * velocity
        errors = sigmoid(np.bincount(rows, lookahead[buckets] * values) + bias) - labels
        gradient = np.bincount(buckets, errors[rows] * values, _NUM_BUCKETS) / len(
            labels
        )
        velocity = 0.95 * velocity - 2 * (gradient + l2_penalty * lookahead)
        weights += velocity
    return weights.astype(np.float32)


def fit_quality(
    docs: DataFrame,
    labellers: Mapping[str, Labeller] = LABELLERS,
    max_texts: int = 8_000,
    max_bytes: int = 16 << 20,
) -> QualityModel:
    """Fit a quality model using only the ``text`` column.

    The label model uses vote counts from all rows. The scorer is fitted on a sample limited to
    ``max_texts`` distinct texts and ``max_bytes``. If ``docs`` is empty, texts with words score 0.5.
    """
    label_model = fit_label_model(*_count_vote_patterns(docs, labellers))

    def build_example(text: str) -> tuple:
        analysis = heuristics.read_text(text)
        votes = np.array(heuristics.apply_labellers(analysis.profile, labellers))
        return float(label_model.posterior(votes)), *extract_hashed_features(analysis)

    sample = sample_training_texts(
        docs.select(lit(0).alias("label"), "text"), max_texts, max_bytes
    )
    examples = sample.select(
        text_function(build_example, _EXAMPLE_SCHEMA)("text").alias("example")
    )
    table = examples.select("example.*").toArrow()
    buckets, lengths = from_arrow_lists(table["buckets"].combine_chunks())
    values, _ = from_arrow_lists(table["values"].combine_chunks())
    bias = label_model.prior_log_odds
    weights = _fit_scorer(
        table["label"].to_numpy(), lengths, buckets.astype(np.intp), values, bias
    )
    return QualityModel(label_model, weights, bias)


def score_quality(
    docs: DataFrame, model: QualityModel, threshold: float = 0.5
) -> DataFrame:
    """Return ``(doc_id, score, kept)`` for every row, where ``kept`` is ``score >= threshold``.

    Null, empty and blank texts score 0. Duplicate rows and null ids are preserved.
    """
    scores = docs.select("doc_id", model.score("text").alias("score"))
    return scores.withColumn("kept", col("score") >= threshold)


def filter_by_quality(
    docs: DataFrame, model: QualityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows that :func:`score_quality` keeps, unchanged and without a shuffle."""
    return docs.filter(model.score("text") >= threshold)
