"""Analog years: for each station and year, the most similar years at other stations.

Comparing all pairs of twelve-month profiles would be quadratic. Instead, profiles are sorted
along several randomly rotated and shifted Z-order curves, which tend to preserve locality, and
each is compared only within its block of the sorted order. Range partitioning keeps block sizes
balanced even when the profiles are skewed. The method follows Zhang, Li and
Jestes, "Efficient Parallel kNN Joins for Large Data in MapReduce" (2012).
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr, year

from cropclimate.analytics.rainfall import aggregate_by_calendar_month
from cropclimate.sources.scratch import materialize

_MONTHS_PER_YEAR = 12
_STEPS_PER_MM = 16
_MAX_PARTITION_ROWS = 500_000


def build_annual_profiles(monthly_rain: DataFrame) -> DataFrame:
    """Return the monthly ``amounts`` of each station-year that has twelve complete months."""
    return (
        monthly_rain.groupBy(
            "cd_estacao", year("month_start").cast("bigint").alias("year")
        )
        .agg(
            aggregate_by_calendar_month("max(month_mm)").alias("amounts"),
            count("*").alias("months"),
        )
        .filter(col("months") == _MONTHS_PER_YEAR)
        .drop("months")
    )


def _to_matrix(batch: pa.RecordBatch) -> np.ndarray:
    return batch["amounts"].flatten().to_numpy().reshape(-1, _MONTHS_PER_YEAR)


def _compute_z_order_keys(amounts: np.ndarray, curve_id: int) -> pa.Array:
    """Compute each profile's Z-order key by interleaving the bits of its rotated coordinates."""
    rng = np.random.default_rng(curve_id)
    rotation, _ = np.linalg.qr(rng.normal(size=(_MONTHS_PER_YEAR, _MONTHS_PER_YEAR)))
    shifted = amounts @ rotation * _STEPS_PER_MM + rng.uniform(
        2**30, 2**31, _MONTHS_PER_YEAR
    )
    coordinates = shifted.clip(0, 2**32 - 1).astype(">u4")
    bits = np.unpackbits(
        coordinates.view(np.uint8).reshape(-1, _MONTHS_PER_YEAR, 4), axis=2
    )
    keys = np.packbits(bits.transpose(0, 2, 1).reshape(len(amounts), -1), axis=1)
    return pa.array([bytes([curve_id]) + key.tobytes() for key in keys], pa.binary())


def _rebatch(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """Yield blocks of ``size`` rows, merging the remainder into the last to avoid a short block."""
    buffer = None
    for batch in batches:
        buffer = batch if buffer is None else pa.concat_batches([buffer, batch])
        while len(buffer) >= 2 * size:
            yield buffer[:size]
            buffer = buffer[size:]
    if buffer is not None:
        yield buffer


def _find_nearest_in_block(block: pa.RecordBatch, k: int) -> Iterator[pa.RecordBatch]:
    """Yield each profile's k nearest in-block neighbors from other stations, one batch per rank."""
    station_ids = block["cd_estacao"].dictionary_encode().indices.to_numpy()
    # Deduplicate: a block that spans two curves may contain the same profile twice.
    _, unique_idx = np.unique(
        np.stack([station_ids, block["year"].to_numpy()]), axis=1, return_index=True
    )
    block = block.take(unique_idx)
    station_ids = station_ids[unique_idx]
    amounts = _to_matrix(block)
    centered = amounts - np.median(amounts, axis=0)
    distance_scores = (centered**2).sum(axis=1) - 2 * centered @ centered.T
    distance_scores[station_ids[:, None] == station_ids] = np.inf
    row_idx = np.arange(len(block))
    for _ in range(k):
        nearest_idx = distance_scores.argmin(axis=1)
        query_idx = row_idx[np.isfinite(distance_scores[row_idx, nearest_idx])]
        neighbor_idx = nearest_idx[query_idx]
        distance_scores[row_idx, nearest_idx] = np.inf
        yield pa.record_batch(
            {
                "cd_estacao": block["cd_estacao"].take(query_idx),
                "year": block["year"].take(query_idx),
                "analog_code": block["cd_estacao"].take(neighbor_idx),
                "analog_year": block["year"].take(neighbor_idx),
                "distance_mm": np.linalg.norm(
                    amounts[query_idx] - amounts[neighbor_idx], axis=1
                ),
            }
        )


def find_nearest_profiles(
    profiles: DataFrame, k: int = 3, num_curves: int = 10, block_rows: int = 1024
) -> DataFrame:
    """Find each profile's approximate k nearest neighbors at other stations, with exact distances.

    Increasing ``num_curves`` or ``block_rows`` improves recall at proportional cost.
    """
    profiles = materialize(profiles)
    total_rows = profiles.count() * num_curves
    parallelism = min(
        profiles.sparkSession.sparkContext.defaultParallelism,
        total_rows // (2 * block_rows),
    )
    num_partitions = max(1, parallelism, total_rows // _MAX_PARTITION_ROWS)

    def add_z_order_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for curve_id in range(num_curves):
                yield batch.append_column(
                    "key", _compute_z_order_keys(_to_matrix(batch), curve_id)
                )

    def search_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _rebatch(batches, block_rows):
            yield from _find_nearest_in_block(block, k)

    analog_schema = "analog_code string, analog_year bigint, distance_mm double"
    top_k_sql = f"slice(sort_array(collect_set((distance_mm, analog_code, analog_year))), 1, {k})"
    return (
        profiles.mapInArrow(add_z_order_keys, f"{profiles.schema.toDDL()}, key binary")
        .repartitionByRange(num_partitions, "key", "cd_estacao", "year")
        .sortWithinPartitions("key", "cd_estacao", "year")
        .drop("key")
        .mapInArrow(search_blocks, f"cd_estacao string, year bigint, {analog_schema}")
        .groupBy("cd_estacao", "year")
        .agg(expr(top_k_sql).alias("analogs"))
        .selectExpr("cd_estacao", "year", "posexplode(analogs) AS (place, analog)")
        .selectExpr(
            "cd_estacao",
            "year",
            "place + 1 AS analog_rank",
            "analog.analog_code",
            "analog.analog_year",
            "analog.distance_mm",
        )
    )
