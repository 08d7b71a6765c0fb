"""A convolutional text classifier (Kim, 2014) over hashed word embeddings, trained in NumPy.

A word's embedding is the sum of four embedding table rows: two indexed by hashes of the word and
two by hashes of its stem. As a result, no vocabulary is stored, inflections share features, and
words that collide in one row remain distinguishable. Filters of several widths are convolved over
the words, followed by global max pooling and a linear layer that outputs a logit.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from cropclimate.llm.arrays import splitmix64, sigmoid
from cropclimate.llm.words import Words

FILTER_WIDTHS = (1, 2, 3)

_FILTERS_PER_WIDTH = 8
_EMBEDDING_DIM = 8
_NUM_EMBEDDINGS = 1 << 19
_PADDING_ROW = 0
_STEM_LETTERS = 4
_WINDOW_SIZE = max(FILTER_WIDTHS)
_WORDS_PER_BATCH = 8_192
_TEXTS_PER_BATCH = 32
_MIN_TEXTS_PER_ROW = 3


def table_rows(text: str) -> np.ndarray:
    """Return four embedding indices per word, right-padded so every word starts a full window."""
    words = Words.alphanumeric(text)
    hashes = np.stack(
        [words.hashes(), splitmix64(words.hashes(_STEM_LETTERS))], axis=1
    ).view(np.uint32)
    indices = np.full(
        (max(len(hashes), 1) + _WINDOW_SIZE - 1, 4), _PADDING_ROW, np.int32
    )
    indices[: len(hashes)] = hashes % (_NUM_EMBEDDINGS - 1) + 1
    return indices


@dataclass
class Network:
    """Model parameters. Each filter is one row; narrow filters are right-padded with zeros."""

    table: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    def embed(self, indices: np.ndarray) -> np.ndarray:
        """Compute word embeddings by summing the table rows indexed along the last axis."""
        return sum(
            self.table.take(indices[..., i], axis=0) for i in range(indices.shape[-1])
        )

    def strongest_windows(self, indices: np.ndarray) -> np.ndarray:
        """Return the embedding indices of the window that max pooling selects for each filter."""
        max_activations, max_positions = [], []
        for start in range(0, len(indices) - _WINDOW_SIZE + 1, _WORDS_PER_BATCH):
            embeddings = self.embed(
                indices[start : start + _WORDS_PER_BATCH + _WINDOW_SIZE - 1]
            )
            n_windows = len(embeddings) - _WINDOW_SIZE + 1
            windows = np.hstack(
                [embeddings[shift : shift + n_windows] for shift in range(_WINDOW_SIZE)]
            )
            activations = self.filters @ windows.T
            max_activations.append(activations.max(axis=1))
            max_positions.append(activations.argmax(axis=1) + start)
        positions = np.array(max_positions)[
            np.argmax(max_activations, axis=0), np.arange(len(self.filters))
        ]
        return indices[positions[:, None] + np.arange(_WINDOW_SIZE)]

    def forward(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Compute filter inputs, pooled activations and logits from the max-pooled windows."""
        inputs = self.embed(windows).reshape(-1, *self.filters.shape)
        pooled = np.maximum((inputs * self.filters).sum(axis=2) + self.filter_bias, 0)
        return inputs, pooled, pooled @ self.output + self.output_bias

    def gradients(self, windows: np.ndarray, labels: np.ndarray):
        """Compute mean log loss gradients for the window embeddings and the four dense parameters."""
        inputs, pooled, logits = self.forward(windows)
        grad_logits = (sigmoid(logits) - labels) / len(labels)
        grad_conv = grad_logits[:, None] * self.output * (pooled > 0)
        grad_filters = (grad_conv[..., None] * inputs).sum(axis=0) * _filter_mask()
        grad_embeddings = (grad_conv[..., None] * self.filters).reshape(
            *windows.shape[:-1], -1
        )
        return grad_embeddings, [
            grad_filters,
            grad_conv.sum(axis=0),
            grad_logits @ pooled,
            grad_logits.sum(),
        ]

    def logit(self, text: str) -> float:
        """Return the positive-class logit for the whole text."""
        return float(self.forward(self.strongest_windows(table_rows(text)))[2][0])


def _filter_mask() -> np.ndarray:
    widths = np.repeat(FILTER_WIDTHS, _FILTERS_PER_WIDTH)
    return np.arange(_WINDOW_SIZE * _EMBEDDING_DIM) < widths[:, None] * _EMBEDDING_DIM


def _count_texts_per_row(
    encoded_texts: Sequence[np.ndarray], labels: np.ndarray
) -> np.ndarray:
    """Compute each embedding row's document frequency in the negative and positive classes."""
    doc_freqs = np.zeros((2, _NUM_EMBEDDINGS))
    for indices, label in zip(encoded_texts, labels):
        doc_freqs[label, indices.ravel()] += 1
    doc_freqs[:, _PADDING_ROW] = 0
    return doc_freqs


def _score_positive_evidence(
    neg_counts: np.ndarray, pos_counts: np.ndarray
) -> np.ndarray:
    """Score the confidence, from 0 to 1, that each embedding row occurs only in positive texts."""
    prior = (pos_counts.sum() + 1) / (pos_counts.sum() + neg_counts.sum() + 2)
    posterior = (pos_counts + prior) / (pos_counts + neg_counts + 1)
    log_likelihood_ratio = pos_counts * np.log(posterior / prior) + neg_counts * np.log(
        (1 - posterior) / (1 - prior)
    )
    return (
        np.clip((log_likelihood_ratio - 3) / 6, 0, 1)
        * np.maximum((posterior - prior) / (1 - prior), 0) ** 2
    )


def _initialize_network(
    positive_scores: np.ndarray, is_trainable: np.ndarray, rng
) -> Network:
    """Initialize small random weights, setting one embedding dimension to the positive-class scores.

    Max pooling passes gradients to one window per filter, so a purely random initialization would
    need many epochs to find the few discriminative words in a long text.
    """
    table = rng.standard_normal(
        (_NUM_EMBEDDINGS, _EMBEDDING_DIM), np.float32
    ) * np.float32(0.01)
    table[:, 0] = positive_scores
    table[~is_trainable] = 0
    filters = rng.normal(0, 0.05, _filter_mask().shape) * _filter_mask()
    filters[:, 0] += 0.5
    n_filters = len(filters)
    dense_params = (
        filters,
        np.zeros(n_filters),
        np.full(n_filters, 6 / n_filters),
        np.array([-4.0]),
    )
    return Network(table, *(param.astype(np.float32) for param in dense_params))


def train_network(
    encoded_texts: Sequence[np.ndarray], labels: np.ndarray, steps: int = 400
) -> Network:
    """Train all layers on texts encoded by :func:`table_rows` and their 0/1 labels.

    The dense layers use Adam and the embedding table uses plain SGD. Rows that occur in very few
    texts are frozen at zero to prevent overfitting to those texts. Training is deterministic.
    """
    rng = np.random.default_rng(0)
    doc_freqs = _count_texts_per_row(encoded_texts, labels)
    is_trainable = doc_freqs.sum(axis=0) >= _MIN_TEXTS_PER_ROW
    network = _initialize_network(
        _score_positive_evidence(*doc_freqs), is_trainable, rng
    )
    dense_params = [
        network.filters,
        network.filter_bias,
        network.output,
        network.output_bias,
    ]
    moments = [(np.zeros_like(param), np.zeros_like(param)) for param in dense_params]
    for step in range(1, steps + 1 if len(encoded_texts) else 0):
        batch = rng.integers(len(encoded_texts), size=_TEXTS_PER_BATCH)
        windows = np.stack(
            [network.strongest_windows(encoded_texts[index]) for index in batch]
        )
        grad_embeddings, grad_dense = network.gradients(windows, labels[batch])
        lr_scale = 1 - step / (steps + 1)
        grad_table = grad_embeddings[..., None, :] * is_trainable[windows][..., None]
        np.subtract.at(
            network.table, windows, (0.05 * lr_scale * grad_table).astype(np.float32)
        )
        for param, grad, (first_moment, second_moment) in zip(
            dense_params, grad_dense, moments
        ):
            first_moment += 0.1 * (grad - first_moment)
            second_moment += 0.01 * (grad**2 - second_moment)
            denom = np.sqrt(second_moment / (1 - 0.99**step)) + 1e-8
            param -= 0.01 * lr_scale * first_moment / (1 - 0.9**step) / denom
    return network
