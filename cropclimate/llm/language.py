"""Nearest-centroid language identification with several TF-IDF centroids per language.

Each text is represented as a unit vector of hashed letter n-grams. Spherical k-means fits several
centroids per language to cover different registers and spellings. A text is rejected if its
similarity to the nearest centroid is far below the median for its language and size.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, inline, percentile

from cropclimate.llm.frames import (
    iter_texts,
    materialize,
    summed,
    text_function,
    sample_training_texts,
)
from cropclimate.llm.words import code_points

UNDETERMINED = "und"
MAX_CENTROIDS = 2_048

_LONGEST_NGRAM = 4
_BUCKET_BITS = 15
_NUM_BUCKETS = 1 << _BUCKET_BITS
# A text's size band is the bit length of its distinct n-gram count.
_NUM_SIZE_BANDS = _BUCKET_BITS + 2
_MIN_TEXTS_PER_BAND = 5
_KMEANS_ITERATIONS = 10
_PREDICTION_SCHEMA = (
    "struct<lang: string, similarity: double, size_band: int, rejected: boolean>"
)


def count_ngrams(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Return letter n-gram hash buckets and their counts; both are empty if there are no letters."""
    characters = code_points(f" {text.lower()} ")
    is_letter = np.strings.isalpha(characters.view("<U1"))
    if not is_letter.any():
        return np.zeros(0, np.intp), np.zeros(0, np.intp)
    # Collapse each run of non-letters into a single word boundary marker.
    symbols = (characters * is_letter + 1)[is_letter | np.append(True, is_letter[:-1])]
    hashes = np.zeros(len(symbols) + 1, np.uint32)
    buckets = []
    for offset in range(_LONGEST_NGRAM):
        hashes = (hashes[:-1] + symbols[offset:]) * np.uint32(0x9E3779B1)
        buckets.append(hashes >> np.uint32(32 - _BUCKET_BITS))
    counts = np.bincount(np.concatenate(buckets))
    nonzero_buckets = np.flatnonzero(counts > 0)
    return nonzero_buckets, counts[nonzero_buckets]


def _unit_vector(text: str, idf: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    buckets, counts = count_ngrams(text)
    weights = (1 + np.log(counts, dtype=np.float32)) * idf[buckets]
    return buckets, weights / (np.linalg.norm(weights) or 1)


@dataclass(frozen=True)
class LanguageModel:
    """IDF weights, centroids (one per column), their languages and the rejection thresholds."""

    idf: np.ndarray
    centroids: np.ndarray
    languages: tuple[str, ...]
    least_similarity: dict[str, np.ndarray]

    def predict_text(self, text: str) -> tuple[str, float, int, bool]:
        """Return the language, nearest-centroid cosine similarity, size band and rejection flag."""
        buckets, weights = _unit_vector(text, self.idf)
        band = len(buckets).bit_length()
        if not band or not self.languages:
            return UNDETERMINED, 0.0, band, not band
        similarities = weights @ self.centroids.take(buckets, axis=0)
        language = self.languages[similarities.argmax()]
        similarity = min(float(similarities.max()), 1.0)
        thresholds = self.least_similarity.get(language)
        return (
            language,
            similarity,
            band,
            thresholds is not None and bool(similarity < thresholds[band]),
        )

    def predict(self, text: Column | str) -> Column:
        """Return a struct column of ``lang``, ``similarity``, ``size_band`` and ``rejected``."""
        return text_function(self.predict_text, _PREDICTION_SCHEMA)(text)


def _inverse_document_frequencies(labelled_docs: DataFrame) -> np.ndarray:
    def count_documents(batch: pa.RecordBatch) -> np.ndarray:
        counts = np.zeros(_NUM_BUCKETS)
        for text in iter_texts(batch["text"]):
            counts[count_ngrams(text)[0]] += 1
        return np.append(counts, len(batch))

    counts = summed(labelled_docs.select("text"), count_documents, _NUM_BUCKETS + 1)
    return (1 + np.log((1 + counts[-1]) / (1 + counts[:-1]))).astype(np.float32)


def _spherical_kmeans(
    vectors: Sequence[tuple[np.ndarray, np.ndarray]], n_clusters: int
) -> np.ndarray:
    """Cluster sparse unit vectors and return up to ``n_clusters`` unit centroids, one per row."""
    assignments = np.arange(len(vectors)) % n_clusters
    for _ in range(_KMEANS_ITERATIONS):
        sums = np.zeros((_NUM_BUCKETS, n_clusters), np.float32)
        for cluster, (buckets, weights) in zip(assignments, vectors):
            sums[buckets, cluster] += weights
        sums = sums[:, np.unique(assignments)]
        centroids = sums / np.linalg.norm(sums, axis=0)
        assignments = np.array(
            [(weights @ centroids[indices]).argmax() for indices, weights in vectors],
            int,
        )
    return centroids.T


def _select_labelled(docs: DataFrame) -> DataFrame:
    return docs.select(col("lang").alias("label"), "text").dropna()


def fit_centroids(
    docs: DataFrame,
    centroids_per_language: int = 4,
    max_texts: int = 1_500,
    max_bytes: int = 4 << 20,
) -> LanguageModel:
    """Fit centroids on rows with non-null ``text`` and ``lang``, without rejection thresholds.

    Document frequencies are computed over all those rows. Each language is clustered in its own
    task, on a sample limited to ``max_texts`` distinct texts and ``max_bytes``.
    """
    labelled_docs = _select_labelled(docs)
    idf = _inverse_document_frequencies(labelled_docs)

    def cluster_language(sample: pa.Table) -> pa.Table:
        texts = sorted(iter_texts(sample["text"].combine_chunks()))
        vectors = [
            vector for text in texts if len((vector := _unit_vector(text, idf))[0])
        ]
        centroid_bytes = [
            row.tobytes() for row in _spherical_kmeans(vectors, centroids_per_language)
        ]
        return pa.table(
            [
                sample["label"][: len(centroid_bytes)],
                pa.array(centroid_bytes, pa.binary()),
            ],
            columns,
        )

    columns = ["lang", "centroid"]
    sample = sample_training_texts(labelled_docs, max_texts, max_bytes)
    clusters = materialize(
        sample.groupBy("label").applyInArrow(
            cluster_language, "lang string, centroid binary"
        )
    )
    if clusters.count() > MAX_CENTROIDS:
        raise ValueError(
            f"lang has too many values for a model of {MAX_CENTROIDS} centroids"
        )
    rows = sorted(clusters.collect())
    centroids = np.frombuffer(b"".join(row.centroid for row in rows), np.float32)
    languages = tuple(row.lang for row in rows)
    return LanguageModel(
        idf, centroids.reshape(-1, _NUM_BUCKETS).T.copy(), languages, {}
    )


def _estimate_median_similarity(
    bands: np.ndarray, medians: np.ndarray, text_counts: np.ndarray
) -> np.ndarray:
    """Interpolate the median similarity for every size band from the bands with enough texts.

    Below the smallest such band, the estimate scales with the square root of the n-gram count.
    """
    is_reliable = text_counts >= min(_MIN_TEXTS_PER_BAND, text_counts.max())
    all_bands = np.arange(_NUM_SIZE_BANDS)
    bands_below_min = np.maximum(bands[is_reliable][0] - all_bands, 0)
    return np.interp(all_bands, bands[is_reliable], medians[is_reliable]) * 0.5 ** (
        bands_below_min / 2
    )


def calibrate_rejection(
    model: LanguageModel, docs: DataFrame, min_ratio: float = 0.5
) -> LanguageModel:
    """Return a copy of the model that rejects texts below ``min_ratio`` of the median similarity.

    Medians are computed per language and size band over all rows with non-null ``text`` and
    ``lang``. Size matters because short texts have low similarity to every centroid.
    """
    # Filtering on a plain column would re-evaluate the UDF in a second Python worker per task.
    medians = (
        _select_labelled(docs)
        .select(inline(array(model.predict("text"))))
        .filter("similarity > 0")
        .groupBy("lang", "size_band")
        .agg(percentile(F.round("similarity", 3), 0.5), count("*"))
    )
    stats_by_language: dict[str, list] = {}
    for language, *band_stats in sorted(medians.collect()):
        stats_by_language.setdefault(language, []).append(band_stats)
    thresholds = {
        language: min_ratio * _estimate_median_similarity(*np.transpose(band_stats))
        for language, band_stats in stats_by_language.items()
    }
    return replace(model, least_similarity=thresholds)


def fit_languages(docs: DataFrame) -> LanguageModel:
    """Fit centroids and rejection thresholds on rows with non-null ``text`` and ``lang``."""
    return calibrate_rejection(fit_centroids(docs), docs)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``(doc_id, lang_pred, score, rejected)`` per row; ``score`` is the cosine similarity.

    Null texts and texts without letters are labelled ``und``, score 0 and are rejected. Ties between
    languages are broken alphabetically. A model fitted on no rows always predicts ``und`` and never
    rejects a text that contains letters. Duplicate rows and null ids are preserved.
    """
    return docs.select("doc_id", model.predict("text").alias("found")).selectExpr(
        "doc_id",
        "found.lang AS lang_pred",
        "found.similarity AS score",
        "found.rejected",
    )


def filter_known_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return the rows that :func:`identify_languages` accepts, unchanged and without a shuffle."""
    return docs.filter(~model.predict("text")["rejected"])
