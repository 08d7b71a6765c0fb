"""Exact top-k maximum inner product search, pruned with norms and partial sums.

The method follows LEMP (Teflioudi et al., 2015) and FEXIPRO (Li et al., 2017). Candidates are
scanned by descending norm, and a query stops once the product of the norms falls below its k-th
best score. Vectors are rotated onto their singular vectors, which moves most of an inner product
into the leading coordinates; by Cauchy-Schwarz, the remainder is at most the product of the two
residual norms. Only pairs whose upper bound reaches the k-th best are scored, in exact integers.

Spark range-partitions the candidates by norm into shards and cogroups them with query blocks. The
highest-norm shard is searched first, and its scores determine which other shards each query needs.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    create_map,
    desc,
    explode,
    floor,
    greatest,
    lit,
    map_filter,
    map_keys,
    monotonically_increasing_id,
    pmod,
    row_number,
    size,
    spark_partition_id,
    sqrt,
    transform,
    when,
    xxhash64,
)

from cropclimate.llm.arrays import from_arrow_lists, run_starts
from cropclimate.llm.frames import broadcast_if_small, materialize, summed

# Norms below this limit guarantee that inner products fit in 64 bits.
MAX_NORM = 2.0**31

_MIN_SCORE = -(2**63)
# Bounds are padded by this fraction of the product of the norms, well above any rounding error.
_BOUND_TOLERANCE = 1e-9
_HEAD_ENERGY = 0.9
_QUERIES_PER_BATCH = 256
_CANDIDATES_PER_BATCH = 1_024
_COMPONENTS_PER_BATCH = 1 << 20
_HIT_SCHEMA = "query_key long, query_id long, vec_id long, score long"


def quantize(vector: Column | str, scale: float = 64) -> Column:
    """Quantize each component to ``floor(scale * x)``, or null if non-finite or out of range."""

    def quantize_component(component: Column) -> Column:
        scaled = component.cast("double") * scale
        return when(F.abs(scaled) < MAX_NORM, floor(scaled))

    return transform(vector, quantize_component)


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    squared_norm = aggregate(
        "vector", lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    norm = sqrt(squared_norm).alias("length")
    with_norms = vectors.select(col("vec_id").cast("long"), "vector", norm)
    return with_norms.filter(col("vec_id").isNotNull() & (col("length") < MAX_NORM))


def _to_matrix(vectors: pa.Array, width: int) -> np.ndarray:
    values, lengths = from_arrow_lists(vectors)
    matrix = np.zeros((len(lengths), width), np.int64)
    matrix[np.arange(width) < lengths[:, None]] = values
    return matrix


def _compute_top_singular_vectors(candidates: DataFrame, width: int) -> np.ndarray:
    """Return, as columns, the right singular vectors capturing most of the candidates' energy."""

    def compute_gram_matrix(batch: pa.RecordBatch) -> np.ndarray:
        matrix = _to_matrix(batch["vector"], width).astype(float)
        return matrix.T @ matrix

    gram_matrix = summed(
        candidates.select("vector"), compute_gram_matrix, width * width
    ).reshape(width, width)
    basis, energies, _ = np.linalg.svd(gram_matrix)
    return basis[
        :, : np.searchsorted(energies.cumsum(), _HEAD_ENERGY * energies.sum()) + 1
    ]


class _VectorBatch:
    """Ids, exact components, norms and reduced vectors whose dot product upper-bounds the score."""

    def __init__(self, rows: pa.Table, basis: np.ndarray):
        self.ids = rows["vec_id"].to_numpy()
        self.lengths = rows["length"].to_numpy()
        self.exact = _to_matrix(rows["vector"].combine_chunks(), len(basis))
        projection = self.exact @ basis
        residual_norms = np.linalg.norm(self.exact - projection @ basis.T, axis=1)
        self.bounding = np.column_stack(
            [projection, residual_norms, math.sqrt(_BOUND_TOLERANCE) * self.lengths]
        )


def _exact_scores(
    queries: _VectorBatch, rows: np.ndarray, shard: _VectorBatch, columns: np.ndarray
):
    scores = np.zeros(len(rows), np.int64)
    batch_size = _COMPONENTS_PER_BATCH // shard.exact.shape[1] + 1
    for start in range(0, len(rows), batch_size):
        batch = slice(start, start + batch_size)
        scores[batch] = np.einsum(
            "ij,ij->i", queries.exact[rows[batch]], shard.exact[columns[batch]]
        )
    return scores


def _growing_slices(count: int, initial_size: int) -> Iterator[slice]:
    """Yield slices of increasing size, starting small while there are no scores to prune with."""
    start = 0
    while start < count:
        stop = start + min(max(initial_size, start), _CANDIDATES_PER_BATCH)
        yield slice(start, stop)
        start = stop


def _scan(
    queries: _VectorBatch, thresholds: np.ndarray, shard: _VectorBatch, k: int
) -> np.ndarray:
    """Return (query index, candidate id, score) for each query's top k at or above its threshold."""
    top_k = np.zeros((0, 3), np.int64)
    thresholds = thresholds.astype(float)
    for batch in _growing_slices(len(shard.ids), 2 * k):
        norm_bounds = (
            queries.lengths * shard.lengths[batch.start] * (1 + _BOUND_TOLERANCE)
        )
        active = np.flatnonzero(norm_bounds >= thresholds)
        if not len(active):
            break
        bounds = queries.bounding[active] @ shard.bounding[batch].T
        rows, columns = np.divmod(
            np.flatnonzero(bounds >= thresholds[active, None]), bounds.shape[1]
        )
        rows = active[rows]
        columns = columns + batch.start
        ids = shard.ids[columns]
        scores = _exact_scores(queries, rows, shard, columns)
        is_hit = (scores >= thresholds[rows]) & (ids != queries.ids[rows])
        top_k = np.concatenate([top_k, np.column_stack([rows, ids, scores])[is_hit]])
        top_k = top_k[np.lexsort([top_k[:, 1], -top_k[:, 2], top_k[:, 0]])]
        ranks = np.arange(len(top_k)) - run_starts(top_k[:, 0])
        thresholds[top_k[ranks == k - 1, 0]] = top_k[ranks == k - 1, 2]
        top_k = top_k[ranks < k]
    return top_k


def _search_tiles(probes: DataFrame, shards: DataFrame, basis: np.ndarray, k: int):
    """Return each query's top k hits in every shard it probes, one task per block and shard."""

    def search_tile(block: pa.Table, shard: pa.Table) -> pa.Table:
        candidates = _VectorBatch(shard.sort_by([("length", "descending")]), basis)
        hits = [np.zeros((0, 4), np.int64)]
        for start in range(0, len(block), _QUERIES_PER_BATCH):
            batch = block.slice(start, _QUERIES_PER_BATCH)
            queries = _VectorBatch(batch, basis)
            rows, ids, scores = _scan(
                queries, batch["floor"].to_numpy(), candidates, k
            ).T
            keys = batch["query_key"].to_numpy()[rows]
            hits.append(np.column_stack([keys, queries.ids[rows], ids, scores]))
        return pa.table(list(np.concatenate(hits).T), _HIT_SCHEMA.split()[::2])

    tiles = broadcast_if_small(materialize(probes.select("block", "shard").distinct()))
    candidates_by_tile = shards.join(tiles, "shard").groupBy("block", "shard")
    return (
        probes.groupBy("block", "shard")
        .cogroup(candidates_by_tile)
        .applyInArrow(search_tile, _HIT_SCHEMA)
    )


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 20,
    tile_components: int = 1 << 20,
) -> DataFrame:
    """Return ``(query_id, rank, vec_id, score)`` for up to ``k`` top candidates per query.

    Both inputs need ``vec_id`` and an integer ``vector``, such as :func:`quantize` produces. A task
    holds about ``tile_components`` components of each input. Ties go to the smaller ``vec_id``.

    Candidates with the query's own id are skipped. Rows are dropped if their id or vector is null,
    or the vector contains a null or has a norm of at least ``MAX_NORM``. Shorter vectors are
    zero-padded. Duplicate rows are processed separately, both as queries and as candidates.
    """
    candidates = materialize(_filter_valid_vectors(candidates))
    queries = materialize(
        _filter_valid_vectors(queries).withColumn(
            "query_key", monotonically_increasing_id()
        )
    )
    size_aggs = [F.count("*"), greatest(F.max(size("vector")), lit(1))]
    counts, widths = zip(
        *(df.select(*size_aggs).first() for df in (queries, candidates))
    )
    n_blocks, n_shards = (
        count * max(widths) // tile_components + 1 for count in counts
    )
    basis = _compute_top_singular_vectors(candidates, max(widths))

    candidates_by_norm = candidates.repartitionByRange(
        n_shards, desc("length"), "vec_id"
    )
    shards = materialize(candidates_by_norm.withColumn("shard", spark_partition_id()))
    queries = queries.withColumn("block", pmod(xxhash64("query_key"), n_blocks))
    initial_probes = queries.withColumns({"shard": lit(0), "floor": lit(_MIN_SCORE)})
    initial_hits = materialize(_search_tiles(initial_probes, shards, basis, k))

    remaining_shard_norms = (
        shards.filter("shard > 0").groupBy("shard").max("length").collect()
    )
    max_norm_by_shard = create_map(
        *(lit(value) for row in remaining_shard_norms for value in row)
    )
    shards_to_probe = map_filter(
        max_norm_by_shard.cast("map<int, double>"),
        lambda _, max_norm: max_norm * col("length") * (1 + _BOUND_TOLERANCE)
        >= col("floor"),
    )
    threshold = when(F.count("*") == k, F.min("score")).alias("floor")
    remaining_probes = (
        queries.join(
            initial_hits.groupBy("query_key").agg(threshold), "query_key", "left"
        )
        .withColumn("floor", coalesce("floor", lit(_MIN_SCORE)))
        .withColumn("shard", explode(map_keys(shards_to_probe)))
    )
    hits = initial_hits.union(_search_tiles(remaining_probes, shards, basis, k))
    rank = row_number().over(
        Window.partitionBy("query_key").orderBy(desc("score"), "vec_id")
    )
    ranked = hits.select("query_id", rank.alias("rank"), "vec_id", "score")
    return ranked.filter(col("rank") <= k)
