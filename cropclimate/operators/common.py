"""DataFrame utilities shared by the operators."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    explode,
    expr,
    inline,
    lit,
    pmod,
    sequence,
    struct,
    when,
)

from cropclimate.functions.numbers import finite

_HOT_KEY_FRACTION = 0.001


def greatest_per_key(
    df: DataFrame,
    key_cols: Sequence[str],
    order_cols: Sequence[str],
    **aggregates: Column,
) -> DataFrame:
    """Deduplicate by key, keeping the greatest row by ``order_cols``.

    The remaining columns break ties, and nulls sort lowest. Using an aggregation instead of a
    ranking window means each task shuffles only one row per key, so hot keys do not cause skew.
    Additional named ``aggregates`` are computed over all rows of each key in the same pass.
    """
    other_cols = [name for name in df.columns if name not in (*key_cols, *order_cols)]
    max_row = F.max(struct(*order_cols, *other_cols)).alias("winner")
    extra_aggs = [value.alias(name) for name, value in aggregates.items()]
    columns = [name if name in key_cols else f"winner.{name}" for name in df.columns]
    return df.groupBy(*key_cols).agg(max_row, *extra_aggs).select(*columns, *aggregates)


def salted_join(
    df: DataFrame, lookup: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Run an inner or left join, salting hot keys to spread them across all partitions.

    A single pass finds every key with at least 0.1% of the rows, returning at most 1,000 keys.
    Only the ``lookup`` rows for those keys are replicated.
    """
    num_salts = 4 * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    (hot_hashes,) = (
        df.select(F.hash(key).alias("code"))
        .freqItems(["code"], _HOT_KEY_FRACTION)
        .first()
    )
    is_hot = expr(f"hash({key}) IN ({', '.join(map(str, hot_hashes or [0]))})")
    salts_per_key = when(is_hot, num_salts).otherwise(1)
    replicated = lookup.withColumn("salt", explode(sequence(lit(0), salts_per_key - 1)))
    salted = df.withColumn("salt", pmod(F.hash(*df.columns), salts_per_key))
    # Spark's size estimate ignores exploded rows. Rebalance so it measures the actual size
    # before deciding whether to broadcast.
    return salted.join(replicated.hint("rebalance"), [key, "salt"], how).drop("salt")


def any_null(*columns: str) -> Column:
    """Return a condition that is true if any of the columns is null."""
    return expr(" OR ".join(f"{name} IS NULL" for name in columns))


def nullify_non_finite(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace NaN and infinite values with null in the given columns."""
    return df.withColumns({name: finite(name) for name in columns})


def with_columns_no_inline(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns without letting Spark inline them into downstream filters.

    With a plain ``withColumns``, predicate pushdown copies the expression into every filter that
    uses it, so the same text would be parsed repeatedly. Generator output is never inlined.
    """
    values = struct(*(value.alias(name) for name, value in columns.items()))
    return df.select("*", inline(array(values)))


def union_by_name(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)
