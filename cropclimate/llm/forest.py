"""An LSH forest over MinHash signatures (Bawa, Condie and Ganesan, 2005).

Each *tree* sorts the texts (nodes) by its own path of eight MinHash digits. Two nodes with
similarity s share the first d digits with probability s**d, so likely duplicates sort together.
A *region* is a bucket of nodes that share a prefix in one tree. The prefix length is adaptive: it
starts at four digits, the *root*, and grows by one wherever a region is oversized, for example
because many texts quote the same passage.

Candidates are generated in two passes. :func:`find_nearest_candidates` pairs each node with the
neighbors sharing its longest prefix, which has a constant cost per node and connects almost every
cluster. :func:`find_remaining_candidates` then checks all nodes in a root that a node is not yet
connected to, so no edge is lost to the neighbor limit or to region splitting. Both passes prefilter
on four bits of every digit. A candidate is a node and a *target*, either one node or a group of
connected nodes, so a cluster is never expanded into all its pairs.

At a similarity of 0.75, the probability that a pair shares none of its 48 roots is 1 in 80 million,
regardless of root size.
"""

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    ceil,
    col,
    count,
    desc,
    expr,
    inline,
    max_by,
    pmod,
    shiftright,
    struct,
    xxhash64,
)

from cropclimate.llm.arrays import (
    splitmix64,
    concat_ranges,
    run_starts,
    slices_by_weight,
)
from cropclimate.llm.frames import broadcast_if_small, materialize, stored_compactly
from cropclimate.llm.words import MinHashPermutations

NUM_TREES = 48
SIGNATURE_FIELDS = "roots: array<long>, branches: array<long>, sketch: binary"

_DIGIT_BITS = 16
_DIGITS_PER_LONG = 4
_NUM_DIGITS = 2 * _DIGITS_PER_LONG * NUM_TREES
_SKETCH_BITS = 4
_SCREEN_SIGMAS = 4.5
_NUM_NEIGHBORS = 8
_PAIRS_PER_BATCH = 1 << 14
_CANDIDATE_SCHEMA = "node long, target long, agreement long"

_PERMUTATIONS = MinHashPermutations(_NUM_DIGITS)
_TREE_KEYS = splitmix64(np.arange(NUM_TREES)).view(np.int64)
_BIT_MASKS = (1 << np.arange(_SKETCH_BITS, dtype=np.uint16))[:, None]


def signature(shingle_set: np.ndarray) -> tuple[np.ndarray, np.ndarray, bytes]:
    """Return each tree path's first and last four digits, and all digits' low bits as bit planes."""
    digits = splitmix64(_PERMUTATIONS.minima(shingle_set)).astype("<u2")
    roots, branches = digits.view("<i8").reshape(2, NUM_TREES)
    return roots ^ _TREE_KEYS, branches, np.packbits(digits & _BIT_MASKS > 0).tobytes()


def assign_regions(nodes: DataFrame, max_region: int) -> DataFrame:
    """Return ``(node, root, root_size, region, size, branch)`` for each node in a shared root.

    Only regions at maximum depth can exceed ``max_region`` nodes. A node isolated by a split is
    kept in a singleton region.
    """
    paths = inline(arrays_zip("roots", "branches"))
    entries = nodes.select("node", paths).toDF("node", "region", "branch")
    finalized = []
    for digits_left in range(_DIGITS_PER_LONG, -1, -1):
        region_counts = entries.groupBy("region").agg(count("*").alias("size"))
        sizes = stored_compactly(region_counts.filter("size > 1"))
        if digits_left == _DIGITS_PER_LONG:
            root_entries = entries.join(broadcast_if_small(sizes), "region")
            entries = materialize(
                root_entries.selectExpr("*", "region AS root", "size AS root_size")
            )
        else:
            entries = materialize(
                entries.join(broadcast_if_small(sizes), "region", "left").fillna(
                    1, ["size"]
                )
            )
        is_oversized = col("size") > max_region
        if not digits_left or sizes.filter(is_oversized).isEmpty():
            break
        finalized.append(entries.filter(~is_oversized))
        prefix = shiftright("branch", (digits_left - 1) * _DIGIT_BITS)
        child_region = xxhash64("region", prefix).alias("region")
        entries = entries.filter(is_oversized).select(
            "node", "root", "root_size", child_region, "branch"
        )
    return reduce(DataFrame.unionByName, finalized, entries)


def _min_agreement(threshold: float) -> int:
    """Return a high-confidence lower bound on matching sketch digits for a pair at the threshold."""
    match_prob = threshold + (1 - threshold) / 2**_SKETCH_BITS
    stddev = math.sqrt(_NUM_DIGITS * match_prob * (1 - match_prob))
    return math.floor(_NUM_DIGITS * match_prob - _SCREEN_SIGMAS * stddev)


def _screen_pairs(
    rows: pa.RecordBatch, start: int, lookback: int | None, min_agreement: int
) -> Iterator[np.ndarray]:
    """Yield candidate pairs whose sketches match on at least ``min_agreement`` digits.

    Each probe row (``seeks``) from index ``start`` onward is compared with up to ``lookback``
    preceding build rows (``resides``) in its cell.
    """
    nodes, labels, targets = (
        rows[name].to_numpy() for name in ("node", "label", "target")
    )
    is_probe, is_build = (
        rows[name].to_numpy(zero_copy_only=False) for name in ("seeks", "resides")
    )
    sketches = np.frombuffer(
        b"".join(rows["sketch"].to_numpy(zero_copy_only=False)), np.uint64
    )
    sketches = sketches.reshape(len(rows), _SKETCH_BITS, -1)
    cell_start = run_starts(rows["cell"].to_numpy())
    build_rows_before = is_build.cumsum() - is_build
    n_preceding = build_rows_before - build_rows_before[cell_start]
    pair_counts = np.minimum(n_preceding, lookback or len(rows)) * is_probe
    pair_counts[:start] = 0
    for chunk in slices_by_weight(pair_counts, _PAIRS_PER_BATCH):
        probe_idx = np.repeat(np.arange(chunk.start, chunk.stop), pair_counts[chunk])
        build_idx = concat_ranges(
            (cell_start + n_preceding - pair_counts)[chunk], pair_counts[chunk]
        )
        labels_differ = labels[probe_idx] != labels[build_idx]
        probe_idx = probe_idx[labels_differ]
        build_idx = build_idx[labels_differ]
        mismatch_bits = reduce(
            np.bitwise_or, (sketches[probe_idx] ^ sketches[build_idx]).swapaxes(0, 1)
        )
        agreement = _NUM_DIGITS - np.bitwise_count(mismatch_bits).sum(
            axis=1, dtype=np.int64
        )
        yield np.column_stack([nodes[probe_idx], targets[build_idx], agreement])[
            agreement >= min_agreement
        ]


def _select_best_candidates(candidates: np.ndarray, key_columns: int) -> np.ndarray:
    """Keep the candidate with the highest agreement per node, or per node and target."""
    candidates = candidates[
        np.lexsort([-candidates[:, 2], *candidates[:, :key_columns].T])
    ]
    is_first = np.ones(len(candidates), bool)
    is_first[1:] = (candidates[1:, :key_columns] != candidates[:-1, :key_columns]).any(
        axis=1
    )
    return candidates[is_first]


def _scan_cells(
    entries: DataFrame,
    nodes: DataFrame,
    sort_cols: list,
    threshold: float,
    lookback=None,
):
    """Find candidates in one pass over sorted cells; with ``lookback``, keep only a node's best.

    Each task buffers one batch plus one cell's build rows, or only the last ``lookback`` of them.
    """
    min_agreement = _min_agreement(threshold)

    def scan_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        carryover = []
        for batch in batches:
            rows = pa.concat_batches([*carryover, batch])
            for candidates in _screen_pairs(
                rows, len(rows) - len(batch), lookback, min_agreement
            ):
                best_candidates = _select_best_candidates(
                    candidates, key_columns=1 if lookback else 2
                )
                yield pa.record_batch(
                    list(best_candidates.T), _CANDIDATE_SCHEMA.split()[::2]
                )
            last_cell = rows[run_starts(rows["cell"].to_numpy())[-1] :]
            carryover = [last_cell.filter(last_cell["resides"])[-(lookback or 0) :]]

    return (
        entries.join(nodes.select("node", "sketch"), "node")
        .repartition("cell")
        .sortWithinPartitions("cell", *sort_cols, "node")
        .select("cell", "node", "label", "target", "seeks", "resides", "sketch")
        .mapInArrow(scan_cells, _CANDIDATE_SCHEMA)
    )


def _split_oversized_regions(
    assignments: DataFrame, max_region: int, salt_col: str
) -> DataFrame:
    """Split oversized regions into shards of about ``max_region`` rows, keeping equal salts together."""
    n_shards = ceil(col("size") / max_region)
    shard = pmod(xxhash64("region", salt_col), n_shards)
    return assignments.withColumns({"pieces": n_shards, "piece": shard})


def find_nearest_candidates(
    assignments: DataFrame, nodes: DataFrame, threshold: float, max_region: int
):
    """Return ``(node, target)`` for each node's best neighbor across all trees and for its hub.

    A region's hub is its node with the largest total region size across all trees. In a cluster of
    edited copies this is the original, which may be the only text that the others are similar to.
    """
    assignments = assignments.filter("size > 1")
    entries = _split_oversized_regions(assignments, max_region, "node").selectExpr(
        "xxhash64(region, piece) AS cell",
        "node",
        "branch",
        "node AS label",
        "node AS target",
        "true AS seeks",
        "true AS resides",
    )
    neighbors = (
        _scan_cells(entries, nodes, ["branch"], threshold, _NUM_NEIGHBORS)
        .groupBy("node")
        .agg(max_by("target", "agreement").alias("target"))
    )
    centrality = assignments.groupBy("node").agg(
        struct(F.sum("size"), "node").alias("hub")
    )
    region_hubs = (
        assignments.join(centrality, "node")
        .groupBy("region")
        .agg(F.max("hub").alias("hub"))
    )
    hubs_by_node = assignments.join(
        broadcast_if_small(stored_compactly(region_hubs)), "region"
    ).groupBy("node")
    return neighbors.union(hubs_by_node.agg(F.max("hub")["node"])).filter(
        "node != target"
    )


def find_remaining_candidates(
    labelled: DataFrame, nodes: DataFrame, threshold: float, max_region: int
):
    """Return ``(node, target)`` for likely matches that share a root but differ in ``label``.

    Roots are searched exhaustively, so ``max_region`` affects parallelism but never the result.
    Nodes in a root's largest cluster need not be compared with each other, so they stay in their
    target's shard and only the others are replicated to every shard. Single-cluster roots are
    skipped.
    """
    labelled = labelled.selectExpr(
        "node", "label", "target", "root AS region", "root_size AS size"
    )
    clusters = labelled.groupBy("region", "label").count().groupBy("region")
    root_stats = clusters.agg(
        max_by("label", "count").alias("largest"), count("*").alias("groups")
    )
    multi_cluster_roots = broadcast_if_small(
        stored_compactly(root_stats.filter("groups > 1"))
    )
    entries = (
        _split_oversized_regions(
            labelled.join(multi_cluster_roots, "region"), max_region, "target"
        )
        .withColumn("seeks", col("label") != col("largest"))
        .withColumn(
            "visit", expr("explode(if(seeks, sequence(0, pieces - 1), array(piece)))")
        )
        .withColumns(
            {"cell": xxhash64("region", "visit"), "resides": expr("visit = piece")}
        )
    )
    candidates = _scan_cells(entries, nodes, [desc("resides"), "seeks"], threshold)
    return candidates.select("node", "target").distinct()
