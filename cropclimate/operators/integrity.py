"""Integrity checks for the stored staging and gold tables."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, zeroifnull

from cropclimate.operators import gold
from cropclimate.operators.common import any_null, union_by_name
from cropclimate.operators.staging import CLIMATE_KEY, PRODUCTION_KEY

TABLE_KEYS = {
    "stg_production": PRODUCTION_KEY,
    "stg_climate_by_state": CLIMATE_KEY,
    "dim_state": ("state_code",),
    "dim_crop": ("crop_name",),
    "dim_time": ("year",),
    "fct_annual_production": PRODUCTION_KEY,
    "fct_annual_climate": CLIMATE_KEY,
}
_DIMENSION_BY_KEY = {
    "state_code": "dim_state",
    "crop_name": "dim_crop",
    "year": "dim_time",
}


def _check_unique_key(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    return (
        df.groupBy(*key_cols)
        .count()
        .selectExpr("count AS checked", "count - 1 AS violations")
    )


def _check_foreign_key(fact: DataFrame, dimension: DataFrame, column: str) -> DataFrame:
    dimension_keys = (
        dimension.select(column).distinct().withColumn("is_member", lit(True))
    )
    key_counts = fact.groupBy(column).count().join(dimension_keys, column, "left")
    return key_counts.selectExpr(
        "count AS checked", "if(is_member, 0, count) AS violations"
    )


def _check_rows_match(fact: DataFrame, expected: DataFrame) -> DataFrame:
    """Count unmatched rows on either side with a single aggregation over their union."""
    sides = [
        fact.select(*expected.columns, lit(1).alias("side")),
        expected.withColumn("side", lit(-1)),
    ]
    return (
        union_by_name(sides)
        .groupBy(*expected.columns)
        .agg(
            expr("count_if(side = 1) AS checked"), expr("abs(sum(side)) AS violations")
        )
    )


def check_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the number of rows checked and ``violations`` found per table and check.

    Checks cover key uniqueness, referential integrity, and reconciliation of each fact table with
    staging. Reconciliation fails if a refresh was interrupted between the two layers.
    """
    checks = {
        (name, "unique_key"): _check_unique_key(tables[name], key)
        for name, key in TABLE_KEYS.items()
    }
    expected = {
        "fct_annual_production": tables["stg_production"].filter(
            ~any_null(*PRODUCTION_KEY)
        ),
        "fct_annual_climate": gold.fct_annual_climate(
            tables["stg_climate_by_state"], tables["dim_state"], tables["dim_time"]
        ),
    }
    for name, expected_df in expected.items():
        checks[name, "matches_staging"] = _check_rows_match(tables[name], expected_df)
        for column in TABLE_KEYS[name]:
            dimension = _DIMENSION_BY_KEY[column]
            checks[name, f"in_{dimension}"] = _check_foreign_key(
                tables[name], tables[dimension], column
            )
    totals = [zeroifnull(F.sum(name)).alias(name) for name in ("checked", "violations")]
    return union_by_name(
        [
            result.agg(
                lit(name).alias("table_name"), lit(check).alias("check_name"), *totals
            )
            for (name, check), result in checks.items()
        ]
    )
