"""Bulk row replacement in a partitioned table, with one salted shuffle for both join and write."""

import math
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    isnull,
    lit,
    map_from_arrays,
    pmod,
    try_element_at,
    xxhash64,
)

from cropclimate.sources.sizing import estimate_task_count

_SALT_COLUMN = "partition_slice"
_IS_REPLACED_COLUMN = "is_replaced"
_SALT_BUCKETS_PER_TASK = 3
_SAMPLE_FRACTION = 0.001
_REQUIRE_ALL_CLUSTER_KEYS_SETTING = "spark.sql.requireAllClusterKeysForCoPartition"


def _salt_bucket_count(keys: DataFrame, part: str, num_tasks: int) -> Column:
    """Return the salt bucket count for a row's partition, proportional to its share of keys."""
    key_counts = keys.groupBy(part).count().collect()
    total = sum(count for _, count in key_counts)
    bucket_counts = {
        value: math.ceil(_SALT_BUCKETS_PER_TASK * num_tasks * count / total)
        for value, count in key_counts
    }
    map_arrays = (
        lit(list(items)).cast("array<bigint>")
        for items in (bucket_counts, bucket_counts.values())
    )
    return coalesce(try_element_at(map_from_arrays(*map_arrays), col(part)), lit(1))


@contextmanager
def swapped_in_slices(
    stored: DataFrame, keys: DataFrame, rows: DataFrame, part: str, partition_by: Column
) -> Iterator[DataFrame]:
    """Yield the union of ``rows`` and the stored rows that match none of ``keys``.

    Write the result inside the ``with`` block. Column ``part`` holds each row's partition value.
    Partitions are salted by a hash of the key into buckets of roughly equal size. Each task gets
    only a few buckets, which limits the keys it holds in memory and the files it writes.
    """
    spark = stored.sparkSession
    key_columns = keys.columns
    all_keys = stored.select(*key_columns).union(keys)
    num_tasks = max(
        estimate_task_count(all_keys), spark.sparkContext.defaultParallelism
    )
    sampled_keys = all_keys.sample(_SAMPLE_FRACTION, seed=0).withColumn(
        part, partition_by
    )
    salt = xxhash64(
        part,
        pmod(F.hash(*key_columns), _salt_bucket_count(sampled_keys, part, num_tasks)),
    )

    def repartition_by_salt(df: DataFrame) -> DataFrame:
        partitioned = df.withColumn(part, partition_by)
        return partitioned.withColumn(_SALT_COLUMN, salt).repartition(
            num_tasks, _SALT_COLUMN
        )

    # Use a left join and filter: Spark would push an anti join below the shuffle and shuffle twice.
    flagged_keys = (
        repartition_by_salt(keys)
        .select(_SALT_COLUMN, *key_columns)
        .distinct()
        .withColumn(_IS_REPLACED_COLUMN, lit(True))
    )
    joined = repartition_by_salt(stored).join(
        flagged_keys.hint("shuffle_hash"), [_SALT_COLUMN, *key_columns], "left"
    )
    unmatched = joined.filter(isnull(_IS_REPLACED_COLUMN)).drop(_IS_REPLACED_COLUMN)
    original_setting = spark.conf.get(_REQUIRE_ALL_CLUSTER_KEYS_SETTING)
    spark.conf.set(_REQUIRE_ALL_CLUSTER_KEYS_SETTING, "false")
    try:
        yield repartition_by_salt(rows).unionByName(
            unmatched, allowMissingColumns=True
        ).drop(_SALT_COLUMN)
    finally:
        spark.conf.set(_REQUIRE_ALL_CLUSTER_KEYS_SETTING, original_setting)
