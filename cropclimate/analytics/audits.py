"""Data-quality reports: what the cleaning rules make of the raw tables, and what gets lost."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, datediff, expr, lag, lit, when

from cropclimate import schemas
from cropclimate.analytics.rain_series import with_run_length
from cropclimate.analytics.rainfall import is_plausible_amount
from cropclimate.functions.crops import (
    is_main_crop,
    normalize_crop_name,
    unrounded_yield,
)
from cropclimate.functions.dates import leading_date, leading_year
from cropclimate.functions.numbers import finite
from cropclimate.functions.seasons import harvest_year, staged_year
from cropclimate.functions.states import (
    state_name_to_code,
    is_state,
    normalize_state_code,
)
from cropclimate.operators import gold, staging
from cropclimate.operators.common import any_null, union_by_name, nullify_non_finite


def _value_counts(name: str, **sources: DataFrame) -> DataFrame:
    """Rows per source and distinct value of one-column frames, so rules run once per value."""
    tagged = [
        rows.toDF(name).withColumn("source", lit(source))
        for source, rows in sources.items()
    ]
    return (
        union_by_name(tagged).groupBy("source", name).agg(count("*").alias("row_count"))
    )


def audit_state_codes(
    harvest: DataFrame, stations: DataFrame, survey: DataFrame, strict: bool = False
) -> DataFrame:
    """Every state spelling in the raw tables, its code, and how it got there.

    ``outcome`` is 'name', 'code', 'unknown' or, for null and blank text, 'rejected'. With
    ``strict`` such text fails the action instead.
    """
    outcome = (
        when(col("state_code").isNull(), "rejected")
        .when(state_name_to_code("raw_value").isNotNull(), "name")
        .when(is_state("state_code"), "code")
        .otherwise("unknown")
    )
    return (
        _value_counts(
            "raw_value",
            harvest=harvest.select("uf"),
            station=stations.select("sg_estado"),
            survey=survey.select("uf_nome"),
        )
        .withColumn("state_code", normalize_state_code("raw_value", strict))
        .select(
            "source", "raw_value", "state_code", outcome.alias("outcome"), "row_count"
        )
    )


def audit_harvest_years(harvest: DataFrame, strict: bool = False) -> DataFrame:
    """Every season label with its strictly read year and the year that staging gives it."""
    return (
        harvest.groupBy("safra")
        .agg(count("*").alias("row_count"))
        .withColumns(
            {
                "harvest_year": harvest_year("safra", strict),
                "staged_year": staged_year("safra"),
            }
        )
        .selectExpr(
            "safra",
            "harvest_year",
            "staged_year",
            "coalesce(harvest_year = staged_year, false) AS agrees",
            "row_count",
        )
    )


def audit_crop_names(
    harvest: DataFrame, survey: DataFrame, strict: bool = False
) -> DataFrame:
    """Every crop label of the harvest series and the farm survey with its common name."""
    return (
        _value_counts(
            "raw_label",
            harvest=harvest.select("produto"),
            survey=survey.select("produto_nome"),
        )
        .withColumn("crop_name", normalize_crop_name("raw_label", strict))
        .withColumn("is_main_crop", is_main_crop("crop_name"))
        .select("source", "raw_label", "crop_name", "is_main_crop", "row_count")
    )


def audit_reported_yields(harvest: DataFrame, tolerance: float = 0.05) -> DataFrame:
    """Each raw row's computed yield next to the productivity that its publisher reports."""
    computed = col("yield_ton_per_ha")
    reported = col("reported_ton_per_ha")
    is_close = F.abs(computed - reported) <= tolerance * F.abs(computed)
    return (
        nullify_non_finite(harvest, schemas.measure_columns("raw_crop_harvest"))
        .select(
            "produto",
            "safra",
            "uf",
            unrounded_yield("producao_mil_ton", "area_plantada_mil_ha").alias(
                "yield_ton_per_ha"
            ),
            expr("produtividade_kg_ha / 1000 AS reported_ton_per_ha"),
        )
        .withColumn(
            "verdict",
            when(is_close, "match").when(~is_close, "mismatch").otherwise("unknown"),
        )
    )


def audit_harvest_outcomes(harvest: DataFrame) -> DataFrame:
    """Per crop, the raw rows and tonnes that reach the production fact or are lost, and why.

    ``surplus_rows`` and ``single_count_ton`` show how much of that is one figure loaded again.
    """
    fate = (
        when(col("production_ton").isNull(), "no_production")
        .when(~staging.has_production(), "not_positive")
        .when(staging.has_bad_season(), "bad_season")
        .when(any_null("produto", "safra", "uf"), "null_key")
        .otherwise("in_fact")
    )
    return (
        staging.with_staging_columns(harvest)
        .groupBy("crop_name", fate.alias("fate"), "produto", "safra", "state_code")
        .agg(
            count("*").alias("loads"),
            F.sum("production_ton").alias("loaded_ton"),
            F.max("production_ton").alias("greatest_ton"),
        )
        .groupBy("crop_name", "fate")
        .agg(
            F.sum("loads").alias("row_count"),
            F.sum("loaded_ton").alias("production_ton"),
            expr("sum(loads - 1) AS surplus_rows"),
            F.sum("greatest_ton").alias("single_count_ton"),
        )
    )


def _flag_state_years_in_fact(production: DataFrame, stations: DataFrame) -> DataFrame:
    """The state-years of climate staging; ``in_fact`` is null for those that the fact loses."""
    key = list(staging.CLIMATE_KEY)
    staged = staging.station_start_counts(stations).select(*key)
    in_fact = (
        staged.join(gold.dim_state(production), "state_code", "semi")
        .join(gold.dim_time(production), "year", "semi")
        .withColumn("in_fact", lit(True))
    )
    return staged.withColumn("in_staging", lit(True)).join(in_fact, key, "left")


def audit_reading_outcomes(
    production: DataFrame, stations: DataFrame, readings: DataFrame
) -> DataFrame:
    """Per year, the readings that reach the climate fact, and the rule that loses each other one.

    Readings are counted per station and year before anything is joined to them.
    """
    listings = stations.select(
        "cd_estacao",
        staging.listing_state_code().alias("state_code"),
        lit(True).alias("is_listed"),
    )
    fate = """CASE WHEN NOT has_value THEN 'no_value' WHEN year IS NULL THEN 'no_year'
        WHEN count(is_listed) = 0 THEN 'unknown_station' WHEN count(state_code) = 0 THEN 'no_state'
        WHEN count(in_staging) = 0 THEN 'no_start_that_year'
        WHEN count(in_fact) = 0 THEN 'not_in_dimensions' ELSE 'in_fact' END"""
    return (
        readings.groupBy(
            "cd_estacao",
            leading_year("measurement_date").alias("year"),
            finite("precip_mm").isNotNull().alias("has_value"),
        )
        .agg(count("*").alias("readings"))
        .join(listings.distinct(), "cd_estacao", "left")
        .join(
            _flag_state_years_in_fact(production, stations),
            list(staging.CLIMATE_KEY),
            "left",
        )
        .groupBy("cd_estacao", "year", "has_value", "readings")
        .agg(expr(fate).alias("fate"))
        .groupBy("year", "fate")
        .agg(
            F.sum("readings").alias("reading_count"),
            count("cd_estacao").alias("station_codes"),
        )
    )


def audit_reading_quality(stations: DataFrame, readings: DataFrame) -> DataFrame:
    """Each gauge's copies, bad dates, missing and impossible values, gaps and stuck days.

    One pass reduces the readings to station-days; only those are put in order per station.
    """
    amount_ok = is_plausible_amount()
    is_missing = expr("precip_mm IS NULL OR isnan(precip_mm)")
    days = (
        readings.groupBy(*schemas.RAW_TABLES["raw_weather_measurement"])
        .agg(count("*").alias("rows"))
        .groupBy("cd_estacao", leading_date("measurement_date").alias("date"))
        .agg(
            F.sum("rows").alias("rows"),
            count("*").alias("distinct_rows"),
            F.sum(when(is_missing, col("rows")).otherwise(0)).alias("missing"),
            F.sum(when(is_missing | amount_ok, 0).otherwise(col("rows"))).alias(
                "impossible"
            ),
            F.round(F.sum(when(amount_ok, col("precip_mm"))), 3).alias("rain_mm"),
        )
        .withColumn("rain_date", when(~any_null("cd_estacao", "rain_mm"), col("date")))
    )
    day_before = lag("rain_date").over(
        Window.partitionBy("cd_estacao").orderBy("rain_date")
    )
    # The fifth equal day in a row brings in the four before it.
    stuck = "CASE WHEN rain_mm > 0 AND run_length >= 5 THEN if(run_length = 5, 5, 1) ELSE 0 END"
    listed = (
        stations.select("cd_estacao").distinct().withColumn("in_catalog", lit(True))
    )
    return (
        with_run_length(
            days.withColumn("gap", datediff("rain_date", day_before) - 1), "rain_mm"
        )
        .groupBy("cd_estacao")
        .agg(
            F.sum("rows").alias("row_count"),
            expr("sum(rows - distinct_rows) AS copies"),
            expr("sum(if(date IS NULL, rows, 0)) AS bad_dates"),
            F.sum("missing").alias("missing_values"),
            F.sum("impossible").alias("out_of_range"),
            count("rain_date").alias("days_observed"),
            F.min("rain_date").alias("first_date"),
            F.max("rain_date").alias("last_date"),
            expr("bigint(coalesce(max(gap), 0)) AS longest_gap_days"),
            F.sum(expr(stuck)).alias("stuck_days"),
        )
        .join(listed, "cd_estacao", "left")
        .fillna({"in_catalog": False})
    )
