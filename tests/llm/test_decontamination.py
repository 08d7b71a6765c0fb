import re
from collections import Counter
from unittest import mock

import pytest

from cropclimate.llm import decontamination, queries
from tests.llm.support import (
    make_documents_df,
    generate_random_words,
    make_edge_case_rows,
)
from tests.support import get_physical_plan, collect_sorted

SIZES = [5, 6, 8, 12, 20, 37, 68, 300, 9_000]
ITEMS = [(size, " ".join(generate_random_words(size, size))) for size in SIZES]
EDGE_CASE_ITEMS = [
    (1, None),
    (2, ""),
    (3, "the same row"),
    ITEMS[2],
    (None, "a text without an id"),
]


def build_ngram_set(text: str | None) -> set:
    words = re.findall(r"[^\W_]+", (text or "").lower())
    return {tuple(words[i : i + 5]) for i in range(len(words) - 4)}


def brute_force_overlaps(docs: list[tuple], items: list[tuple]) -> list[tuple]:
    benchmark_ngrams = [
        (item_id, build_ngram_set(text)) for item_id, text in set(items)
    ]
    return [
        (
            doc_id,
            item_id,
            len(doc_ngrams & item_ngrams),
            len(item_ngrams),
            len(doc_ngrams & item_ngrams) / len(item_ngrams),
        )
        for doc_id, doc_ngrams in (
            (doc_id, build_ngram_set(text)) for doc_id, text in docs
        )
        for item_id, item_ngrams in benchmark_ngrams
        if item_ngrams and 4 * len(doc_ngrams & item_ngrams) >= 3 * len(item_ngrams)
    ]


@pytest.fixture(scope="module")
def rows():
    filler = " ".join(generate_random_words(0, 5_000))
    texts = []
    for size, text in ITEMS:
        words = text.split()
        min_match_words = 4 - (-3 * (size - 4) // 4)
        texts += [
            f"{filler} {text}",
            ", ".join(words).upper(),
            " ".join([*words[:min_match_words], filler]),
            " ".join([*words[: min_match_words - 1], filler]),
            " ".join([*words[size // 2 :], filler, *words[: size // 2]]),
        ]
    return [*make_edge_case_rows(), *enumerate(texts, 200)]


@pytest.mark.parametrize("max_index_bytes", [1 << 20, 30_000])
def test_leaks_match_brute_force_regardless_of_benchmark_sharding(
    spark, rows, max_index_bytes
):
    docs = make_documents_df(spark, rows)
    expected = brute_force_overlaps(rows, ITEMS + EDGE_CASE_ITEMS)
    benchmark_df = make_documents_df(spark, ITEMS + EDGE_CASE_ITEMS).withColumnRenamed(
        "doc_id", "item_id"
    )
    leaks_df = decontamination.find_leaks(
        docs, benchmark_df, max_index_bytes=max_index_bytes
    )
    assert Counter(map(tuple, leaks_df.collect())) == Counter(expected)
    assert 0.75 in {
        leak[-1] for leak in expected
    } and "Exchange" not in get_physical_plan(leaks_df)

    clean_rows = [
        row for row in rows if not brute_force_overlaps([row], ITEMS + EDGE_CASE_ITEMS)
    ]
    filtered_df = decontamination.drop_contaminated(
        docs, benchmark_df, max_index_bytes=max_index_bytes
    )
    assert collect_sorted(filtered_df) == collect_sorted(
        make_documents_df(spark, clean_rows)
    )


def test_large_benchmark_uses_distributed_join_with_skewed_keys(spark):
    items = ITEMS[:5]
    rows = [(n, f"{items[3][1]} page{n}") for n in range(2_500)]
    docs = make_documents_df(spark, rows)
    benchmark_df = spark.createDataFrame(items, ["item_id", "text"])
    collect_error = AssertionError("the benchmark was collected into an index")
    with mock.patch.object(
        decontamination, "ContainmentIndex", side_effect=collect_error
    ):
        leaks_df = decontamination.find_leaks(docs, benchmark_df, max_index_bytes=500)
    assert Counter(map(tuple, leaks_df.collect())) == Counter(
        brute_force_overlaps(rows, items)
    )


def test_handles_empty_input(spark):
    non_empty_df = make_documents_df(spark, ITEMS[:2])
    empty_df = make_documents_df(spark, [])
    for docs, items_df in ((non_empty_df, empty_df), (empty_df, non_empty_df)):
        benchmark_df = items_df.withColumnRenamed("doc_id", "item_id")
        assert decontamination.find_leaks(docs, benchmark_df).isEmpty()
        assert collect_sorted(
            decontamination.drop_contaminated(docs, benchmark_df)
        ) == collect_sorted(docs)


def test_sample_leaks_match_brute_force(spark, sample_dir, sample_docs):
    items = collect_sorted(spark.read.parquet(f"{sample_dir}/benchmark.parquet"))
    docs = collect_sorted(sample_docs, "doc_id", "text")
    leak_counts = Counter(leak[0] for leak in brute_force_overlaps(docs, items))
    actual = collect_sorted(
        queries.benchmark_leaks(spark, sample_dir), "doc_id", "contaminated", "n_items"
    )
    assert leak_counts and actual == [
        (doc_id, doc_id in leak_counts, leak_counts[doc_id]) for doc_id, _ in docs
    ]
