"""Near-duplicate detection using MinHash candidates verified against full shingle sets.

Each text is represented by its set of five-word shingles, after splitting on ASCII whitespace and
lowercasing A to Z; a shorter text yields one shingle. Two texts share an edge if their Jaccard
similarity is at least the threshold, and each connected component is a group of near-duplicates.

Texts with identical sets are collapsed into one node first, so exact duplicates add no search cost.
:mod:`cropclimate.llm.forest` generates candidate pairs, and only nodes with a neighbour in the
forest are read a second time for verification.
"""

from fractions import Fraction

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    ceil,
    coalesce,
    col,
    collect_list,
    exists,
    expr,
    first,
    inline,
    monotonically_increasing_id,
    pmod,
    size,
    struct,
    xxhash64,
)

from cropclimate.llm import forest
from cropclimate.llm.frames import (
    broadcast_if_small,
    materialize,
    stored_compactly,
    text_function,
)
from cropclimate.llm.words import SHINGLE_WORDS, Words, hash_shingles
from cropclimate.operators.components import connected_components

_SHINGLES_PER_CHUNK = 1 << 15
_SIGNATURE_SCHEMA = (
    f"struct<n_shingles: long, fingerprint: binary, {forest.SIGNATURE_FIELDS}>"
)


def shingle_set(text: str) -> np.ndarray:
    """Return the sorted 64-bit hashes of the text's distinct shingles."""
    words = Words.between_spaces(text).hashes()
    if not len(words):
        return words
    hashes = np.sort(hash_shingles(words, min(len(words), SHINGLE_WORDS)))
    return hashes[np.append(True, hashes[1:] != hashes[:-1])]


def _compute_signature(text: str) -> tuple:
    hashes = shingle_set(text)
    if not len(hashes):
        return 0, None, None, None, None
    return len(hashes), xxhash.xxh3_128_digest(hashes), *forest.signature(hashes)


def _compute_fingerprint_and_shingles(text: str) -> tuple[bytes, np.ndarray]:
    hashes = shingle_set(text)
    return xxhash.xxh3_128_digest(hashes), hashes.view(np.int64)


def _build_nodes(signatures: DataFrame) -> DataFrame:
    """Return one row per distinct shingle set, with a node id, minimum ``doc_id`` and signature."""
    signature_aggs = [
        first(name).alias(name)
        for name in ("n_shingles", "roots", "branches", "sketch")
    ]
    return (
        signatures.filter("n_shingles > 0")
        .groupBy("fingerprint")
        .agg(F.min("doc_id").alias("first_id"), *signature_aggs)
        .withColumn("node", monotonically_increasing_id())
    )


def _build_shingle_sets(docs: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return ``(node, shingles)`` for each materialized node, using its ``first_id`` document."""
    node_lookup = broadcast_if_small(nodes.select("node", "first_id", "fingerprint"))
    shingle_udf = text_function(
        _compute_fingerprint_and_shingles,
        "struct<fingerprint: binary, shingles: array<long>>",
    )
    return (
        docs.join(node_lookup, expr("doc_id <=> first_id"), "semi")
        .select(inline(array(shingle_udf("text"))))
        .join(node_lookup, "fingerprint")
        .select("node", "shingles")
        .dropDuplicates(["node"])
    )


def _chunk_groups(labels: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return ``(node, label, target)``, splitting groups into chunks of about ``_SHINGLES_PER_CHUNK``."""
    sizes_by_label = labels.join(nodes.select("node", "n_shingles"), "node").groupBy(
        "label"
    )
    n_chunks = ceil(F.sum("n_shingles") / _SHINGLES_PER_CHUNK).alias("bundles")
    chunk_counts = stored_compactly(sizes_by_label.agg(n_chunks))
    target = xxhash64("label", pmod(xxhash64("node"), "bundles")).alias("target")
    return materialize(
        labels.join(broadcast_if_small(chunk_counts), "label").select(
            "node", "label", target
        )
    )


def _verify_candidates(
    candidates: DataFrame, shingle_sets: DataFrame, targets: DataFrame, threshold: float
):
    """Return label edges ``(a, b)`` where a node meets the Jaccard threshold with any target set.

    ``shingle_sets`` has ``(node, label, shingles)`` and ``targets`` has ``(target, label, bundle)``.
    """
    numerator, denominator = (
        Fraction(threshold).limit_denominator(10**6).as_integer_ratio()
    )

    def meets_threshold(other: Column) -> Column:
        n_shared = size(array_intersect("shingles", other)).cast("long")
        return denominator * n_shared >= numerator * (
            size("shingles") - n_shared + size(other)
        )

    # ``bundle`` is far larger in memory than its row size suggests, so do not broadcast either side.
    return (
        candidates.join(
            shingle_sets.withColumnRenamed("label", "a").hint("merge"), "node"
        )
        .join(targets.withColumnRenamed("label", "b").hint("merge"), "target")
        .filter(exists("bundle", meets_threshold))
        .select("a", "b")
    )


def _merge_labels(labels: DataFrame, edges: DataFrame) -> DataFrame:
    """Merge the labels connected by ``edges`` and return the updated ``(node, label)`` rows."""
    label_mapping = connected_components(
        stored_compactly(edges), stored_compactly
    ).toDF("label", "merged")
    relabelled = labels.join(broadcast_if_small(label_mapping), "label", "left")
    return materialize(
        relabelled.select("node", coalesce("merged", "label").alias("label"))
    )


def _find_components(
    docs: DataFrame, nodes: DataFrame, threshold: float, max_region: int
) -> DataFrame:
    """Return ``(fingerprint, component_id)`` for every node."""
    node_regions = forest.assign_regions(nodes, max_region)
    candidate_ids = node_regions.select("node").distinct()
    candidate_nodes = stored_compactly(
        nodes.drop("roots", "branches").join(candidate_ids, "node")
    )
    shingle_sets = materialize(_build_shingle_sets(docs, candidate_nodes))

    nearest_pairs = forest.find_nearest_candidates(
        node_regions, candidate_nodes, threshold, max_region
    )
    singletons = shingle_sets.withColumn("label", col("node"))
    singleton_targets = singletons.selectExpr(
        "node AS target", "label", "array(shingles) AS bundle"
    )
    labels = _merge_labels(
        singletons.drop("shingles"),
        _verify_candidates(nearest_pairs, singletons, singleton_targets, threshold),
    )

    node_chunks = broadcast_if_small(_chunk_groups(labels, candidate_nodes))
    remaining_pairs = forest.find_remaining_candidates(
        node_regions.join(node_chunks, "node"), candidate_nodes, threshold, max_region
    )
    chunked_sets = shingle_sets.join(node_chunks, "node")
    chunk_targets = chunked_sets.groupBy("target", "label").agg(
        collect_list("shingles").alias("bundle")
    )
    labels = _merge_labels(
        labels,
        _verify_candidates(remaining_pairs, chunked_sets, chunk_targets, threshold),
    )

    members = candidate_nodes.join(labels, "node").select("node", "label", "first_id")
    min_ids = stored_compactly(
        members.groupBy("label").agg(F.min("first_id").alias("least_id"))
    )
    return nodes.join(
        labels.join(broadcast_if_small(min_ids), "label"), "node", "left"
    ).select("fingerprint", coalesce("least_id", "first_id").alias("component_id"))


def _assign_components(docs: DataFrame, threshold: float, max_region: int) -> DataFrame:
    if not 0 < threshold <= 1:
        raise ValueError("the similarity threshold must be above 0 and at most 1")
    docs = docs.select("doc_id", "text")
    signature = text_function(_compute_signature, _SIGNATURE_SCHEMA)("text")
    signatures = materialize(
        docs.select("doc_id", _row_key(), inline(array(signature)))
    )
    components = stored_compactly(
        _find_components(
            docs, materialize(_build_nodes(signatures)), threshold, max_region
        )
    )
    return (
        signatures.select("doc_id", "row_key", "n_shingles", "fingerprint")
        .join(components, "fingerprint", "left")
        .withColumn("component_id", coalesce("component_id", "doc_id"))
        .withColumn("kept", expr("doc_id <=> component_id"))
    )


def _row_key() -> Column:
    """Build a composite join key from the id and text hash; unlike ``doc_id``, it is never null."""
    return struct("doc_id", xxhash64("text").alias("text_hash")).alias("row_key")


def group_near_duplicates(
    docs: DataFrame, threshold: float = 0.75, max_region: int = 1_024
):
    """Group near-duplicates and return ``(doc_id, n_shingles, component_id, kept)`` for every row.

    ``component_id`` is the group's minimum id, and ``kept`` is true if it equals the row's id.
    The similarity threshold is inclusive. The forest is tuned for thresholds of about 0.7 and up.
    ``max_region`` is the size at which a dense region is split across tasks, without losing edges.

    Null, empty and blank texts have no shingles and form singleton groups. Rows with the same id
    are grouped independently by text. Rows with a null id are matched like any other, but are kept
    only if every id in their group is null.
    """
    assignments = _assign_components(docs, threshold, max_region)
    return assignments.select("doc_id", "n_shingles", "component_id", "kept")


def drop_near_duplicates(
    docs: DataFrame, threshold: float = 0.75, max_region: int = 1_024
):
    """Return the rows that :func:`group_near_duplicates` keeps, deduplicated by id and text."""
    key_counts = (
        _assign_components(docs, threshold, max_region)
        .groupBy("row_key", "kept")
        .count()
    )
    duplicate_keys = stored_compactly(key_counts.filter("NOT kept OR count > 1"))
    keyed_rows = docs.select(_row_key(), struct("*").alias("row"))
    deduplicated_rows = keyed_rows.join(
        broadcast_if_small(duplicate_keys), "row_key", "anti"
    )
    retained_keys = duplicate_keys.filter("kept")
    if not retained_keys.isEmpty():
        exact_duplicates = keyed_rows.join(
            broadcast_if_small(retained_keys), "row_key", "semi"
        )
        deduplicated_rows = deduplicated_rows.union(
            exact_duplicates.dropDuplicates(["row_key"])
        )
    return deduplicated_rows.select("row.*")
