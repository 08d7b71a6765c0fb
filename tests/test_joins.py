"""Tests comparing the spatial, graph and edit-distance operators with brute-force results."""

import itertools
import random

import numpy as np
import pytest
from pyspark.sql.functions import levenshtein, spark_partition_id

from cropclimate.analytics.stations import cluster_station_sites
from cropclimate.operators import spatial
from cropclimate.operators.common import salted_join
from cropclimate.operators.components import connected_components
from cropclimate.operators.fuzzy import similar_texts
from tests.support import collect_sorted

DEGREES_PER_METRE = 1 / 111_195


def distances_km(a, b):
    (lat_a, lon_a), (lat_b, lon_b) = np.radians(a).T[:, :, None], np.radians(b).T
    lon_term = np.cos(lat_a) * np.cos(lat_b) * np.sin((lon_a - lon_b) / 2) ** 2
    return (
        2
        * 6371
        * np.arcsin(np.sqrt((np.sin((lat_a - lat_b) / 2) ** 2 + lon_term).clip(0, 1)))
    )


def make_points_df(spark, coords):
    rows = [
        (i, float(latitude), float(longitude))
        for i, (latitude, longitude) in enumerate(coords)
    ]
    return spark.createDataFrame(rows, "id long, latitude double, longitude double")


def component_labels(num_nodes, edges):
    labels = np.arange(num_nodes)
    for a, b in edges:
        low, high = sorted((labels[a], labels[b]))
        if low != high:
            labels[labels == high] = low
    return labels.tolist()


def generate_skewed_points():
    """Generate duplicates, clusters of varying spread, pole/date line cases and uniform points."""
    rng = np.random.default_rng(3)
    clusters = [
        (-15, -50) + rng.normal(size=(60, 2)) * m * DEGREES_PER_METRE
        for m in (0.1, 1, 400, 9e3)
    ]
    edge_cases = [
        (90, 0),
        (90, 77),
        (89.999, -120),
        (-90, 0),
        (5, 180),
        (5, -180),
        (5.001, -179.999),
    ]
    scattered = rng.uniform((-80, -180), (80, 180), (40, 2))
    return rng.permutation(
        np.vstack([[(-15, -50)] * 90, *clusters, edge_cases, scattered])
    )


@pytest.mark.parametrize(
    "places, max_km",
    [
        (generate_skewed_points(), np.inf),
        (generate_skewed_points(), 3),
        ([(0, 0), (0, 180), (1, 1)], np.inf),
        ([(1, 1)], np.inf),
    ],
)
def test_nearest_neighbors(spark, places, max_km):
    distances = distances_km(places, places)
    expected = []
    for point_id, row in enumerate(distances):
        neighbors = sorted(
            (round(d * 1000), i)
            for i, d in enumerate(row)
            if i != point_id and d <= max_km
        )
        expected += [
            (point_id, rank + 1, neighbor_id)
            for rank, (_, neighbor_id) in enumerate(neighbors[:5])
        ]
    actual = spatial.nearest_neighbors(make_points_df(spark, places), 5, max_km)
    assert collect_sorted(actual, "id", "neighbor_rank", "neighbor_id") == expected


def test_dense_cluster_avoids_quadratic_candidate_pairs(spark):
    def make_cluster(size):
        offsets = (
            np.random.default_rng(size).uniform(0, 0.14, (size, 2)) * DEGREES_PER_METRE
        )
        return make_points_df(spark, offsets + (-15, -50))

    small_count, large_count = (
        spatial.candidate_pairs(c, c, 6).count()
        for c in map(make_cluster, (5_000, 20_000))
    )
    assert large_count < 5 * small_count and large_count < 100 * 20_000


def test_salted_join_spreads_hot_key_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    skewed = session.range(30_000).selectExpr(
        "if(id < 20000, 'logger', string(id)) AS code", "id"
    )
    states = session.createDataFrame(
        [("logger", "MT"), ("20000", "GO")], ["code", "state"]
    )
    joined = salted_join(skewed, states, "code", "left").withColumn(
        "task", spark_partition_id()
    )
    actual = joined.toPandas()
    assert actual.state.fillna("").value_counts().to_dict() == {
        "MT": 20_000,
        "GO": 1,
        "": 9_999,
    }
    assert actual.task.value_counts().max() < 10_000


def test_grid_search_wraps_around_poles_and_date_line(spark):
    coords = [(89.8, 10), (-89.3, 0), (70, 179.9), (0.25, -180), (-15.3, -50.1)]
    grid = np.array(list(itertools.product(range(-180, 181), range(-360, 360))))
    expected = [
        (point_id, *grid[i])
        for point_id, i in np.argwhere(distances_km(coords, grid / 2) <= 75)
    ]
    actual = spatial.grid_points_within(make_points_df(spark, coords), 75)
    assert collect_sorted(actual, "id", "lat_index", "lon_index") == expected


def generate_parallel_station_lines(gap_m):
    """Generate two dense diagonal station lines whose bounding boxes are closer than the lines."""
    line = np.linspace(0, 150, 200)[:, None] * (0.6, 0.8)
    return np.vstack([line, line + np.multiply(gap_m, (0.8, -0.6))]) * DEGREES_PER_METRE


def test_cluster_station_sites(spark):
    chain = [(20 + i * 290 * DEGREES_PER_METRE, 20) for i in range(70)]
    coords = np.vstack(
        [
            generate_skewed_points(),
            chain,
            generate_parallel_station_lines(299.99) + (0, 30),
            generate_parallel_station_lines(301) + (0, 40),
        ]
    )
    directory = make_points_df(spark, coords).selectExpr(
        "id AS cd_estacao", "latitude", "longitude", "date(NULL) AS start_date"
    )
    labels = component_labels(
        len(coords), np.argwhere(distances_km(coords, coords) <= 0.3)
    )
    expected = [(i, label, labels.count(label)) for i, label in enumerate(labels)]
    assert (
        collect_sorted(
            cluster_station_sites(directory), "cd_estacao", "site_code", "site_stations"
        )
        == expected
    )


def test_connected_components(spark):
    rng = random.Random(5)
    path = rng.sample(range(200), 200)
    edges = [*itertools.pairwise(path), (7, 7), *((250, n) for n in range(200, 300))]
    edges += [(rng.randrange(300, 500), rng.randrange(300, 500)) for _ in range(120)]
    expected = [
        (node, label)
        for node, label in enumerate(component_labels(500, edges))
        if node != label
    ]
    assert (
        collect_sorted(
            connected_components(spark.createDataFrame(edges, "a long, b long"))
        )
        == expected
    )


def test_fuzzy_join_matches_brute_force(spark):
    rng = random.Random(2)

    def apply_random_edits(text):
        for _ in range(rng.randrange(4)):
            pos = rng.choice(
                [0, len(text), rng.randrange(len(text) + 1)] + [len(text) // 2]
            )
            inserted = rng.choice(["", "a", "ç", "🌽"])
            num_removed = rng.randrange(2)
            text = text[:pos] + inserted + text[pos + num_removed :]
        return text

    lengths = [1, 2, 3, 9, 20, 38, 39, 40, 41, 42, 43, 47, 64, 300]
    originals = ["".join(rng.choices("abç ", k=length)) for length in lengths]
    near_duplicates = [
        "variedade tradicional do vale do rio, lote " + f"{n:04d}" for n in range(400)
    ]
    left, right = (
        spark.createDataFrame(
            list(
                enumerate(map(apply_random_edits, originals * 15 + near_duplicates * 3))
            ),
            ["id", "text"],
        )
        for _ in range(2)
    )
    distance = levenshtein(left.text, right.text).alias("distance")
    all_pairs = left.crossJoin(right).select(
        left.id.alias("a"), right.id.alias("b"), distance
    )
    assert collect_sorted(similar_texts(left, right)) == collect_sorted(
        all_pairs.where("distance <= 2")
    )
