import random
from collections import Counter
from itertools import combinations

import pytest

from cropclimate.llm import forest, near_duplicates, queries
from cropclimate.llm.statements import NEAR_DUPLICATE_GROUPS_SQL
from tests.llm.support import (
    make_documents_df,
    generate_random_words,
    make_edge_case_rows,
    run_sql,
)
from tests.support import assert_tables_equal


def build_shingle_set(text: str | None) -> set:
    words = (text or "").encode().lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}


def brute_force_near_duplicates(rows: list[tuple]) -> list[tuple]:
    shingle_sets, labels = [build_shingle_set(text) for _, text in rows], list(
        range(len(rows))
    )
    for a, b in combinations(range(len(rows)), 2):
        if labels[a] == labels[b]:
            continue
        overlap = len(shingle_sets[a] & shingle_sets[b])
        if overlap and 4 * overlap >= 3 * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        ):
            labels = [labels[a] if label == labels[b] else label for label in labels]
    result = []
    for (doc_id, _), shingles, label in zip(rows, shingle_sets, labels):
        ids = [
            row[0]
            for row, row_label in zip(rows, labels)
            if row_label == label and row[0] is not None
        ]
        min_id = min(ids, default=None)
        result.append((doc_id, len(shingles), min_id, min_id == doc_id))
    return result


def mutate_words(words: list[str], seed: int, num_edits: int) -> str:
    positions = random.Random(seed).sample(range(len(words)), num_edits)
    replacements = dict(zip(positions, generate_random_words(seed, num_edits)))
    return " ".join(replacements.get(i, word) for i, word in enumerate(words))


@pytest.fixture(scope="module")
def rows():
    base, chain, shared_prefix, boundary = (
        generate_random_words(seed, 150) for seed in range(1, 5)
    )
    texts = [
        *(mutate_words(base, 100 + n, n % 7) for n in range(150)),
        *(" ".join(chain[start : start + 40]) for start in range(0, 110, 4)),
        *(
            " ".join(shared_prefix[:60] + generate_random_words(500 + n, 3 + n))
            for n in range(40)
        ),
        *(
            " ".join(words)
            for words in (boundary[:8], boundary[:7], boundary[10:114], boundary[10:88])
        ),
        *["Copied  TEXT", "copied\ntext"] * 20,
        "Équal but for a capital",
        "équal but for a capital",
    ]
    ids = random.Random(0).sample(range(200, 2_000), len(texts))
    return [
        *make_edge_case_rows(),
        *zip(ids, texts),
        (None, "copied text"),
        (100, "copied text"),
    ]


@pytest.mark.parametrize("max_region", [1_024, 16])
def test_groups_match_brute_force(spark, rows, max_region):
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "37")
    groups_df = near_duplicates.group_near_duplicates(
        make_documents_df(session, rows), max_region=max_region
    )
    assert Counter(map(tuple, groups_df.collect())) == Counter(
        brute_force_near_duplicates(rows)
    )


def test_deduplication_keeps_one_full_row_per_group(spark, rows):
    expected = {
        row for row, result in zip(rows, brute_force_near_duplicates(rows)) if result[3]
    }
    deduplicated_df = near_duplicates.drop_near_duplicates(
        make_documents_df(spark, rows)
    )
    assert Counter(deduplicated_df.collect()) == Counter(
        make_documents_df(spark, expected).collect()
    )


def test_oversized_regions_split_and_average_at_most_two_candidates_per_node(spark):
    base = generate_random_words(1, 150)
    shingle_sets = [
        near_duplicates.shingle_set(mutate_words(base, n, 3 * bool(n)))
        for n in range(400)
    ]
    signatures = enumerate(map(forest.signature, shingle_sets))
    nodes_df = spark.createDataFrame(
        [
            (n, roots.tolist(), branches.tolist(), sketch)
            for n, (roots, branches, sketch) in signatures
        ],
        f"node: long, {forest.SIGNATURE_FIELDS}",
    )
    regions_df = forest.assign_regions(nodes_df, max_region=32)
    oversized_regions = (
        regions_df.where("size > 32").select("region", "branch").distinct().toPandas()
    )
    assert len(oversized_regions) and oversized_regions.region.is_unique
    pairs = forest.find_nearest_candidates(
        regions_df, nodes_df, 0.75, max_region=32
    ).collect()
    assert len(pairs) <= 2 * len(shingle_sets)
    assert {pair.node for pair in pairs if pair.target == 0} == set(
        range(1, len(shingle_sets))
    )


def test_documents_at_similarity_threshold_join_large_cluster(spark):
    base = generate_random_words(1, 154)
    cluster = [[*base, f"copy{n}"] for n in range(1_300)]
    # 44-49 extra words give 0.77-0.75 Jaccard similarity to the cluster; 50 misses the threshold.
    matching = [
        base + generate_random_words(1_000 + n, 44 + n % 6) for n in range(1_000)
    ]
    non_matching = [base + generate_random_words(3_000 + n, 50) for n in range(10)]
    rows = list(enumerate(map(" ".join, cluster + matching + non_matching)))
    expected = brute_force_near_duplicates(rows)
    assert sum(is_canonical for *_, is_canonical in expected) == 1 + len(non_matching)
    actual = near_duplicates.group_near_duplicates(
        make_documents_df(spark, rows)
    ).collect()
    assert sum(row.kept for row in actual) == 1 + len(non_matching)
    assert Counter(map(tuple, actual)) == Counter(expected)


@pytest.mark.parametrize("max_region", [1_024, 4])
def test_split_preserves_pairs_across_singleton_small_and_oversized_regions(
    spark, max_region
):
    branches = [0] * 6 + [1 << 48] * 6 + [2 << 48] * 2 + [3 << 48, 1 << 32, 1 << 16, 1]
    *_, sketch = forest.signature(near_duplicates.shingle_set("one sketch for all"))
    nodes_df = spark.createDataFrame(
        [(n, [7], [branch], sketch) for n, branch in enumerate(branches)],
        f"node: long, {forest.SIGNATURE_FIELDS}",
    )
    singletons_df = forest.assign_regions(nodes_df, max_region).selectExpr(
        "*", "node AS label", "node AS target"
    )
    pairs = forest.find_remaining_candidates(
        singletons_df, nodes_df, 0.75, max_region
    ).collect()
    assert {tuple(sorted(pair)) for pair in pairs} == set(
        combinations(range(len(branches)), 2)
    )


def test_handles_empty_input(spark):
    assert near_duplicates.group_near_duplicates(make_documents_df(spark, [])).isEmpty()


def test_sample_groups_match_reference_sql(spark, sample_dir):
    groups_df = queries.near_duplicate_groups(spark, sample_dir)
    assert_tables_equal(
        groups_df.toArrow(), run_sql(NEAR_DUPLICATE_GROUPS_SQL, sample_dir)
    )
