"""Benchmark decontamination: detect short benchmark items inside long documents.

An item has leaked into a document that contains enough of its distinct five-word shingles; case
and punctuation are ignored. MinHash estimates Jaccard similarity, not containment, and a short
item has low similarity to a long document. Items are therefore partitioned by size, as in LSH
Ensemble (Zhu et al., 2016), and for each partition a document is split into windows no longer
than that partition's items.

An item's minimum shingle under one permutation occurs in the document with probability equal to
the containment, and is then also its window's minimum at least half the time, regardless of
position. Any such match produces a candidate, which is verified on the full shingle sets. The
number of permutations keeps the false negative rate at the threshold below one in a million.

If the estimated index size is within the limit, the benchmark is broadcast. Otherwise its
signatures are computed on the executors and joined with the document windows, which yields the
same candidates.
"""

import math
from collections.abc import Collection, Iterator, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    ceil,
    col,
    count,
    explode,
    expr,
    inline,
    monotonically_increasing_id,
    octet_length,
    pmod,
    sha2,
    shiftright,
    size,
    struct,
    unhex,
)

from cropclimate.llm.arrays import count_shared, splitmix64, offsets, concat_ranges
from cropclimate.llm.frames import (
    iter_texts,
    broadcast_if_small,
    materialize,
    stored_compactly,
    text_function,
)
from cropclimate.llm.words import MinHashPermutations, Words, hash_shingles

_FALSE_NEGATIVE_RATE = 1e-6
_MAX_WINDOW_SIZE = 4_096
_BLOOM_FILTER_SIZE = 1 << 20
_INDEX_BYTES_PER_ITEM = 256
_TEXTS_PER_SALT = 1_024
_LEAKS_SCHEMA = "array<struct<item_id: long, shared_shingles: int, item_shingles: int>>"


def _text_shingles(text: str) -> np.ndarray:
    return hash_shingles(Words.alphanumeric(text).hashes())


def _build_permutations(threshold: float) -> MinHashPermutations:
    if not 0 < threshold <= 1:
        raise ValueError("the containment threshold must be above 0 and at most 1")
    return MinHashPermutations(
        math.ceil(math.log(_FALSE_NEGATIVE_RATE, 1 - threshold / 2))
    )


def _window_sizes(shingle_counts: np.ndarray) -> np.ndarray:
    """Map item shingle counts to window sizes, which also identify the size partitions."""
    return np.minimum(1 << np.frexp(shingle_counts)[1] >> 1, _MAX_WINDOW_SIZE)


def _iter_window_minhashes(
    shingles: np.ndarray,
    permutations: MinHashPermutations,
    window_sizes: Collection[int],
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield ``(window_size, minhashes)`` for each chunk of a text; sizes must be ascending."""
    # Pad the last window by repeating the last shingle, which leaves its MinHash values unchanged.
    padded = np.append(
        shingles, shingles[-1:].repeat(-len(shingles) % max(window_sizes, default=1))
    )
    for start in range(0, len(padded), _MAX_WINDOW_SIZE):
        minhashes = permutations.ranks(padded[start : start + _MAX_WINDOW_SIZE]).ravel()
        current_size = 1
        for window_size in window_sizes:
            while current_size < window_size:
                minhashes = np.minimum(minhashes[::2], minhashes[1::2])
                current_size = 2 * current_size
            yield window_size, minhashes


class _SizePartition:
    """Sorted MinHash values of similarly sized items, with a single-hash Bloom prefilter."""

    def __init__(self, item_indices: np.ndarray, signatures: np.ndarray):
        order = np.argsort(signatures, axis=None)
        self._values = signatures.ravel()[order]
        self._items = item_indices.astype(np.int32)[order // signatures.shape[1]]
        self._may_hold = np.zeros(_BLOOM_FILTER_SIZE, bool)
        self._may_hold[self._values % _BLOOM_FILTER_SIZE] = True

    def matches(self, minhashes: np.ndarray) -> np.ndarray:
        """Return the indices of items whose signature contains any of these MinHash values."""
        values = minhashes[self._may_hold.take(minhashes & (_BLOOM_FILTER_SIZE - 1))]
        starts = np.searchsorted(self._values, values)
        is_match = self._values.take(starts, mode="clip") == values
        if not is_match.any():
            return self._items[:0]
        starts = np.unique(starts[is_match])
        ends = np.searchsorted(self._values, self._values[starts], "right")
        return self._items[concat_ranges(starts, ends - starts)]


class ContainmentIndex:
    """An in-memory index for finding the benchmark items contained in a text."""

    def __init__(
        self, item_ids: Sequence[int | None], texts: Sequence[str], threshold: float
    ):
        self._orders = _build_permutations(threshold)
        shingle_sets = [np.unique(_text_shingles(text)) for text in texts]
        shingle_counts = np.array(
            [len(shingles) for shingles in shingle_sets], np.int64
        )
        self._item_ids = item_ids
        self._threshold = threshold
        self._shingles = np.concatenate([np.zeros(0, np.uint64), *shingle_sets])
        self._bounds = offsets(shingle_counts)
        window_sizes = _window_sizes(shingle_counts)
        self._partitions = {}
        for window_size in np.unique(window_sizes[shingle_counts > 0]).tolist():
            item_indices = np.flatnonzero(window_sizes == window_size)
            signatures = np.stack(
                [self._orders.minima(shingle_sets[item]) for item in item_indices]
            )
            self._partitions[window_size] = _SizePartition(item_indices, signatures)

    def candidates(self, shingles: np.ndarray) -> set[int]:
        """Return the indices of items that share a MinHash value with any window of the text."""
        item_indices: set[int] = set()
        for window_size, minhashes in _iter_window_minhashes(
            shingles, self._orders, self._partitions
        ):
            item_indices.update(
                self._partitions[window_size].matches(minhashes).tolist()
            )
        return item_indices

    def leaks(self, text: str) -> list[tuple[int | None, int, int]]:
        """Return the ID and the shared and total shingle counts of each item the text contains."""
        doc_shingles, matches = _text_shingles(text), []
        if candidates := self.candidates(doc_shingles):
            doc_shingles.sort()
        for item in sorted(candidates):
            item_shingles = self._shingles[self._bounds[item] : self._bounds[item + 1]]
            n_shared = count_shared(doc_shingles, item_shingles)
            if n_shared / len(item_shingles) >= self._threshold:
                matches.append((self._item_ids[item], n_shared, len(item_shingles)))
        return matches


def _get_items_and_index_size(benchmark: DataFrame) -> tuple[DataFrame, int]:
    """Return the deduplicated items and their estimated index size in bytes."""
    items = benchmark.select("item_id", "text").filter("text IS NOT NULL").distinct()
    index_bytes = F.sum(octet_length("text") + _INDEX_BYTES_PER_ITEM)
    return items, items.select(index_bytes).first()[0] or 0


def _leak_column(items: DataFrame, threshold: float) -> Column:
    """Build a column of the leaks in ``text``; the items must fit in one in-memory index."""
    table = items.toArrow()
    texts = list(iter_texts(table["text"].combine_chunks()))
    index = ContainmentIndex(table["item_id"].to_pylist(), texts, threshold)
    return text_function(index.leaks, _LEAKS_SCHEMA)("text")


def _text_key() -> Column:
    return unhex(sha2("text", 256)).alias("text_key")


def _shingle_set(text: str) -> np.ndarray:
    return np.unique(_text_shingles(text)).view(np.int64)


def _join_keys(window_size: int, minhashes: np.ndarray) -> np.ndarray:
    """Pack the window size and each MinHash value into a join key, mixed by a bijective hash."""
    return splitmix64(minhashes.astype(np.int64) | window_size << 32).view(np.int64)


def _compute_item_signatures(
    items: DataFrame, permutations: MinHashPermutations
) -> DataFrame:
    """Return ``(item_id, width, keys, wanted, item)`` for items with at least one shingle."""

    def compute_signature(text: str) -> tuple:
        shingles = _shingle_set(text)
        if not len(shingles):
            return 0, None, None
        window_size = int(_window_sizes(np.array(len(shingles))))
        return (
            window_size,
            _join_keys(window_size, np.unique(permutations.minima(shingles))),
            shingles,
        )

    signature_udf = text_function(
        compute_signature, "struct<width: int, keys: array<long>, wanted: array<long>>"
    )
    signatures = items.select(
        col("item_id").cast("long"), inline(array(signature_udf("text")))
    )
    return materialize(
        signatures.filter("width > 0").withColumn("item", monotonically_increasing_id())
    )


def _build_bloom_filter(signatures: DataFrame, max_bytes: int) -> np.ndarray:
    """Build a single-hash Bloom filter of item keys; the fuller it is, the more rows are joined."""
    bitset = np.zeros(max(max_bytes // 16, 1), np.int64)
    nonzero_words = (
        signatures.select(explode("keys").alias("key"))
        .groupBy(pmod(shiftright("key", 6), len(bitset)).alias("word"))
        .agg(expr("bit_or(shiftleft(1L, int(key & 63))) AS bits"))
        .toArrow()
    )
    bitset[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
    return bitset


def _find_candidates_by_join(
    docs: DataFrame,
    signatures: DataFrame,
    permutations: MinHashPermutations,
    max_bytes: int,
):
    """Return ``(text_key, item)`` where a window and an item share a join key, salting hot keys."""
    window_sizes = sorted(
        row.width for row in signatures.select("width").distinct().collect()
    )
    bloom_filter = _build_bloom_filter(signatures, max_bytes)

    def window_keys(text: str) -> np.ndarray:
        candidate_keys = [np.zeros(0, np.int64)]
        for window_size, minhashes in _iter_window_minhashes(
            _text_shingles(text), permutations, window_sizes
        ):
            keys = _join_keys(window_size, minhashes)
            candidate_keys.append(
                keys[
                    bloom_filter[(keys >> 6) % len(bloom_filter)] >> (keys & 63) & 1 > 0
                ]
            )
        return np.unique(np.concatenate(candidate_keys))

    key = explode(
        text_function(window_keys, "array<long>").asNondeterministic()("text")
    )
    doc_keys = materialize(
        docs.select(_text_key(), "text").select("text_key", key.alias("key"))
    )
    salt_counts = doc_keys.groupBy("key").agg(
        ceil(count("*") / _TEXTS_PER_SALT).alias("salts")
    )
    hot_keys = broadcast_if_small(stored_compactly(salt_counts.filter("salts > 1")))

    def add_salt(df: DataFrame, salt_expr: str) -> DataFrame:
        return (
            df.join(hot_keys, "key", "left")
            .fillna(1, ["salts"])
            .withColumn("salt", expr(salt_expr))
        )

    item_keys = signatures.select("item", explode("keys").alias("key"))
    matches = add_salt(doc_keys, "pmod(xxhash64(text_key), salts)").join(
        add_salt(item_keys, "explode(sequence(0, salts - 1))").hint("merge"),
        ["key", "salt"],
    )
    return materialize(matches.select("text_key", "item").distinct())


def _find_leaks_by_join(
    docs: DataFrame, items: DataFrame, threshold: float, max_bytes: int
) -> DataFrame:
    """Return ``(text_key, item_id, shared_shingles, item_shingles)`` for a benchmark of any size."""
    permutations = _build_permutations(threshold)
    signatures = _compute_item_signatures(items, permutations)
    candidates = _find_candidates_by_join(docs, signatures, permutations, max_bytes)
    doc_shingles = (
        docs.select(_text_key(), "text")
        .join(
            broadcast_if_small(materialize(candidates.select("text_key").distinct())),
            "text_key",
            "semi",
        )
        .distinct()
        .select(
            "text_key", text_function(_shingle_set, "array<long>")("text").alias("held")
        )
    )
    verified = (
        candidates.join(signatures.hint("merge"), "item")
        .join(doc_shingles.hint("merge"), "text_key")
        .withColumn("shared_shingles", size(array_intersect("held", "wanted")))
        .withColumn("item_shingles", size("wanted"))
        .filter(_containment() >= threshold)
    )
    return materialize(
        verified.select("text_key", "item_id", "shared_shingles", "item_shingles")
    )


def _containment() -> Column:
    return col("shared_shingles") / col("item_shingles")


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    threshold: float = 0.75,
    max_index_bytes: int = 32 << 20,
) -> DataFrame:
    """Return ``(doc_id, item_id, shared_shingles, item_shingles, containment)`` for every leak.

    ``benchmark`` must have ``item_id`` and ``text`` columns. If its estimated index size is at
    most ``max_index_bytes``, it is broadcast and the documents are not shuffled. Otherwise it stays
    on the executors and is joined, with the same result and a fixed number of scans.

    The threshold is inclusive. On either side, texts that are null or have fewer than five words
    never match. Benchmark rows are deduplicated, while duplicate documents are each reported.
    Null IDs are preserved.
    """
    items, index_bytes = _get_items_and_index_size(benchmark)
    if index_bytes <= max_index_bytes:
        doc_leaks = docs.select("doc_id", inline(_leak_column(items, threshold)))
    else:
        leaks = broadcast_if_small(
            _find_leaks_by_join(docs, items, threshold, max_index_bytes)
        )
        doc_leaks = materialize(
            docs.select("doc_id", _text_key()).join(leaks, "text_key").drop("text_key")
        )
    return doc_leaks.withColumn("containment", _containment())


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    threshold: float = 0.75,
    max_index_bytes: int = 32 << 20,
) -> DataFrame:
    """Drop documents flagged by :func:`find_leaks`, leaving the other rows unchanged."""
    items, index_bytes = _get_items_and_index_size(benchmark)
    if index_bytes <= max_index_bytes:
        return docs.filter(size(_leak_column(items, threshold)) == 0)
    leaks = broadcast_if_small(
        _find_leaks_by_join(docs, items, threshold, max_index_bytes)
    )
    keyed_docs = docs.select(_text_key(), struct("*").alias("row"))
    return keyed_docs.join(leaks, "text_key", "anti").select("row.*")
