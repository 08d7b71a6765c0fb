import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from cropclimate.llm import queries, search
from cropclimate.llm.statements import TOP_INNER_PRODUCTS_SQL
from tests.llm.support import run_sql
from tests.support import assert_tables_equal, get_physical_plan, collect_sorted


def make_vectors_df(spark, rows):
    df = spark.createDataFrame(rows, "vec_id long, vector array<long>")
    return df.withColumns(
        {name: lit(name) for name in ("length", "shard", "score", "floor")}
    )


def brute_force_top_k(
    query_rows: list[tuple], rows: list[tuple], k: int
) -> list[tuple]:
    result = []
    for query_id, query in query_rows:
        scored = [
            (-sum(a * b for a, b in zip(query, v)), i) for i, v in rows if i != query_id
        ]
        result += [
            (query_id, n, i, -score)
            for n, (score, i) in enumerate(sorted(scored)[:k], 1)
        ]
    return sorted(result)


def generate_skewed_vectors(count: int) -> np.ndarray:
    rng = np.random.default_rng(0)
    vectors = (
        rng.normal(size=(count, 12)) * 0.6 ** np.arange(12) @ rng.normal(size=(12, 12))
    )
    return (20 * vectors * rng.lognormal(size=(count, 1))).astype(np.int64)


@pytest.mark.parametrize("tile_components", [1 << 20, 600])
def test_top_k_matches_brute_force(spark, tile_components):
    rows = list(enumerate(generate_skewed_vectors(500).tolist()))
    rows += [(1_000 + n, rows[0][1]) for n in range(200)]
    rows += [rows[7], (2_002, [0] * 12), (2_009, []), (2_016, [3, 4])]
    rows += [(3_003 + n, [2**30, n % 3]) for n in range(9)]
    query_rows = [row for row in rows if row[0] % 7 == 0]
    invalid = [(None, [1]), (-7, None), (-14, [1, None]), (-21, [2**31])]
    inputs = make_vectors_df(spark, query_rows + invalid), make_vectors_df(
        spark, rows + invalid
    )
    result_df = search.top_inner_products(*inputs, k=5, tile_components=tile_components)
    assert collect_sorted(result_df) == brute_force_top_k(query_rows, rows, 5)
    assert "Cartesian" not in get_physical_plan(
        result_df
    ) and "NestedLoop" not in get_physical_plan(result_df)


def test_handles_fewer_than_k_candidates(spark):
    rows = [(1, [1, 0]), (2, [-5, 1]), (3, [-1, 0])]
    vectors_df = make_vectors_df(spark, rows)
    empty_df = make_vectors_df(spark, [])
    result_df = search.top_inner_products(vectors_df, vectors_df, tile_components=2)
    assert collect_sorted(result_df) == brute_force_top_k(rows, rows, 20)
    assert search.top_inner_products(vectors_df, empty_df).isEmpty()
    assert search.top_inner_products(empty_df, empty_df).isEmpty()


def test_bounds_prune_most_exact_inner_products(monkeypatch):
    matrix = generate_skewed_vectors(5_000)
    norms = np.linalg.norm(matrix, axis=1)
    columns = {"vec_id": range(5_000), "vector": list(matrix), "length": norms}
    table = pa.table(columns)
    basis = np.linalg.svd(matrix.T @ matrix)[0][:, :4]
    query_batch = search._VectorBatch(table[:50], basis)
    shard = search._VectorBatch(table.sort_by([("length", "descending")]), basis)
    pair_counts = []
    exact_scores = search._exact_scores

    def exact_scores_spy(*args):
        pair_counts.append(len(args[1]))
        return exact_scores(*args)

    monkeypatch.setattr(search, "_exact_scores", exact_scores_spy)
    assert len(search._scan(query_batch, np.full(50, -np.inf), shard, 5)) == 250
    assert sum(pair_counts) < 0.02 * 50 * 5_000


def test_quantize_scales_values_and_nulls_invalid_components(spark):
    rows = [([0.5, -0.001, 1 / 64, math.nan, math.inf, None, 1e30],)]
    actual = (
        spark.createDataFrame(rows, "x array<float>")
        .select(search.quantize("x"))
        .first()[0]
    )
    assert actual == [32, -1, 1, None, None, None, None]


def test_sample_results_match_sql(spark, sample_dir):
    result_df = queries.top_inner_products(spark, sample_dir)
    assert_tables_equal(
        result_df.toArrow(), run_sql(TOP_INNER_PRODUCTS_SQL, sample_dir)
    )
