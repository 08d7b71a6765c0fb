"""DataFrame building blocks of the corpus operators."""

import math
from collections.abc import Callable, Iterator
from functools import wraps

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    arrow_udf,
    avg,
    broadcast,
    col,
    least,
    lit,
    octet_length,
    pmod,
    row_number,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from cropclimate.llm.arrays import slices_by_weight
from cropclimate.sources.scratch import create_scratch_dir

BLOCK_BYTES = 1 << 20
MAX_BROADCAST_ROWS = 500_000
ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def limit_arrow_batches(spark: SparkSession, max_bytes: int = 4 * BLOCK_BYTES) -> None:
    """Have the session hand rows to Python in small batches, unless it sets a size of its own.

    Spark's default is tens of megabytes of text, of which every task holds several copies outside
    the heap. A row that is larger than the limit still goes through whole.
    """
    if spark.conf.get(ARROW_BATCH_SETTING, None) is None:
        spark.conf.set(ARROW_BATCH_SETTING, max_bytes)


def iter_text_blocks(
    texts: pa.Array, max_bytes: int = BLOCK_BYTES
) -> Iterator[tuple[slice, list[str]]]:
    """A batch of texts in blocks of bounded size, each with its rows; null is the empty text."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy()
    for rows in slices_by_weight(sizes, max_bytes):
        raw = texts[rows].cast(pa.large_binary()).to_pylist()
        yield rows, [(text or b"").decode(errors="replace") for text in raw]


def iter_texts(texts: pa.Array) -> Iterator[str]:
    """A batch's texts one by one; null is the empty text."""
    for _, block in iter_text_blocks(texts):
        yield from block


def text_function(
    function: Callable[[str], object], result_type: str
) -> Callable[..., Column]:
    """A column function that feeds Arrow batches of texts to ``function``; null is empty."""
    spark_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(spark_type)

    def apply(texts: pa.Array) -> pa.Array:
        parts = [
            pa.array(map(function, block), arrow_type)
            for _, block in iter_text_blocks(texts)
        ]
        return pa.chunked_array(parts, arrow_type).combine_chunks()

    apply.__name__ = getattr(function, "__name__", "text_function")
    return arrow_udf(apply, spark_type)


def releasing_memory(step: Callable[..., Iterator[pa.RecordBatch]]):
    """A function for ``mapInArrow`` that gives Arrow's freed memory back when its task ends.

    Python workers are reused, so they would otherwise carry that memory into all later jobs.
    """

    @wraps(step)
    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from step(batches)
        pa.default_memory_pool().release_unused()

    return apply


def materialize(rows: DataFrame, scratch: str | None = None) -> DataFrame:
    """The rows written under ``spark.checkpoint.dir``, or into ``scratch``, and read back.

    This cuts their lineage in a way that survives lost executors. The shuffles that led to them
    are then of no more use, so their files are released at once and not at some later garbage
    collection: a job of many steps needs the disk of its largest step only.
    """
    spark = rows.sparkSession
    path = f"{scratch or create_scratch_dir(spark, 'corpus')}/rows"
    before = spark.conf.get(_SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        rows.write.parquet(path, compression="zstd")
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, before)
    return spark.read.schema(rows.schema).parquet(path)


def stored_compactly(rows: DataFrame) -> DataFrame:
    """:func:`stored` for the narrow result of a shuffle, in one even file for each core.

    Shuffle partitions are sized for texts. Counts and links are far smaller, so a file for each
    partition would cost more to create, list and open than it costs to deal the rows out again.
    """
    return materialize(
        rows.repartition(rows.sparkSession.sparkContext.defaultParallelism)
    )


def broadcast_if_small(keys: DataFrame) -> DataFrame:
    """Stored rows of a few fixed-width columns as a join side: broadcast only if they are few.

    Otherwise the join is a plain shuffle join, whose hot keys adaptive execution splits.
    """
    return broadcast(keys) if keys.count() <= MAX_BROADCAST_ROWS else keys.hint("merge")


def summed(rows: DataFrame, measure: Callable[[pa.RecordBatch], np.ndarray], size: int):
    """The sum over all batches of ``measure``, which gives ``size`` numbers for a batch.

    Each task sends one vector, and these are added in two levels.
    """

    def total(vectors: Iterator[np.ndarray]) -> np.ndarray:
        return sum((vector.ravel() for vector in vectors), np.zeros(size))

    def measure_partition(batches):
        yield pa.record_batch({"total": [total(map(measure, batches)).tobytes()]})

    def add_totals(batches):
        vectors = (
            np.frombuffer(cell.as_py()) for batch in batches for cell in batch["total"]
        )
        yield pa.record_batch({"total": [total(vectors).tobytes()]})

    reducers = max(1, math.isqrt(rows.sparkSession.sparkContext.defaultParallelism))
    totals = (
        rows.mapInArrow(measure_partition, "total binary")
        .repartition(reducers)
        .mapInArrow(add_totals, "total binary")
    )
    return total(np.frombuffer(row.total) for row in totals.collect())


def sample_training_texts(
    labelled: DataFrame, max_texts: int, max_bytes: int
) -> DataFrame:
    """Distinct whole texts from ``(label, text)``, within both bounds for each label.

    The choice depends on hashes of the texts alone, so it is the same for any order and
    partitioning of the rows. Texts are thinned to about twice the bounds before any shuffle.
    """
    size = octet_length("text")
    draw = pmod(xxhash64("text"), lit(1 << 52)) / (1 << 52)
    usable = labelled.select("label", "text").dropna().where(size <= max_bytes)
    wanted = 2 * least(lit(max_texts), max_bytes / (avg(size) + 1))
    rates = usable.groupBy("label").agg(
        (wanted / approx_count_distinct("text")).alias("rate")
    )
    so_far = Window.partitionBy("label").orderBy(draw, "text")
    return (
        usable.join(broadcast_if_small(materialize(rates)), "label")
        .where(draw < col("rate"))
        .select("label", "text")
        .distinct()
        .withColumns(
            {"texts": row_number().over(so_far), "bytes": F.sum(size).over(so_far)}
        )
        .where((col("texts") <= max_texts) & (col("bytes") <= max_bytes))
        .select("label", "text")
    )
