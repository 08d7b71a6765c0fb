"""Repartitioning that scales the number of shuffle tasks with the input size."""

import math
from urllib.parse import unquote, urlsplit

from pyspark.sql import Column, DataFrame

from cropclimate.sources.files import FileSystem

FILE_BYTES_PER_TASK = 4 << 20


def estimate_task_count(df: DataFrame) -> int:
    """Estimate the task count from the total input file size; return 0 if there are no files."""
    file_systems: dict[tuple[str, str], FileSystem] = {}
    total_bytes = 0
    for path in map(unquote, df.inputFiles()):
        if (fs_key := urlsplit(path)[:2]) not in file_systems:
            file_systems[fs_key] = FileSystem(df.sparkSession, path)
        total_bytes += file_systems[fs_key].size(path)
    return math.ceil(total_bytes / FILE_BYTES_PER_TASK)


def spread(df: DataFrame, *key: Column | str) -> DataFrame:
    """Repartition narrow rows by ``key``, keeping the partition size stable as the input grows.

    Spark sizes tasks by compressed bytes and caps their number at the session's shuffle partition
    count. A reading takes a few bytes on disk but over a hundred in a hash table or a sort, so
    such a task would need gigabytes of memory. Small inputs use Spark's default sizing.
    """
    num_tasks = estimate_task_count(df)
    if num_tasks <= df.sparkSession.sparkContext.defaultParallelism:
        return df.repartition(*key)
    return df.repartition(num_tasks, *key)
