"""Imputation of production values suppressed in the farm survey.

Yield is modelled as the series' level around that year times the shock observed in the state's
other products that year. Estimates are leave-one-out, so the error on observed rows is a fair
measure of the error on suppressed rows.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    collect_list,
    concat,
    count,
    expr,
    sort_array,
)

from cropclimate.analytics.survey import SURVEY_SERIES_KEY
from cropclimate.functions.numbers import clamp
from cropclimate.sources.scratch import materialize

_PRODUCT = ["tabela", "produto_cod"]
_STATE_YEAR = ["uf_cod", "year"]
_NEARBY_YEARS = 5
# Sum logs as fixed-point integers so that subtracting a row from a total is exact.
_FIXED_POINT_SCALE = 1_000_000


def _leave_one_out_mean_sql(
    sum_col: str, count_col: str, value_col: str, prior_rows: int = 0
) -> str:
    """Build SQL for a group mean excluding the current row, shrunk towards 0 by ``prior_rows``."""
    other_count_sql = f"{count_col} - int({value_col} IS NOT NULL)"
    return f"try_divide({sum_col} - zeroifnull({value_col}), {other_count_sql} + {prior_rows})"


def _with_series_level(annual: DataFrame) -> DataFrame:
    """Filter to rows with an area and add the log yield, leave-one-out series level and shock."""
    area_sql = """CASE WHEN harvested_area_ha > 0 THEN harvested_area_ha
        WHEN planted_area_ha > 0 THEN planted_area_ha END"""
    by_series = Window.partitionBy(*SURVEY_SERIES_KEY)
    preceding = collect_list("log_yield").over(
        by_series.orderBy("year").rangeBetween(-_NEARBY_YEARS, -1)
    )
    following = collect_list("log_yield").over(
        by_series.orderBy("year").rangeBetween(1, _NEARBY_YEARS)
    )
    median_sql = "(get(nearby, int((size(nearby) - 1) / 2)) + get(nearby, int(size(nearby) / 2))) / 2"
    series_mean_sql = _leave_one_out_mean_sql(
        "series_total", "series_rows", "log_yield"
    )
    return (
        annual.selectExpr(
            *SURVEY_SERIES_KEY, "year", f"{area_sql} AS area_ha", "production_ton"
        )
        .filter("area_ha IS NOT NULL")
        .withColumn(
            "log_yield",
            expr(
                f"bigint(rint((ln(production_ton) - ln(area_ha)) * {_FIXED_POINT_SCALE}))"
            ),
        )
        .withColumns(
            {
                "nearby": sort_array(concat(preceding, following)),
                "series_total": F.sum("log_yield").over(by_series),
                "series_rows": count("log_yield").over(by_series),
            }
        )
        .withColumn("level", expr(f"coalesce({median_sql}, {series_mean_sql})"))
        .withColumn(
            "shock",
            clamp(
                expr("log_yield - level"),
                -_FIXED_POINT_SCALE / 2,
                _FIXED_POINT_SCALE / 2,
            ).cast("bigint"),
        )
        .drop("nearby", "series_total", "series_rows")
    )


def impute_production(annual: DataFrame) -> DataFrame:
    """Estimate production for each staged survey row with an area and fill in missing values.

    A series with no other observations falls back to the product's mean yield, and a product
    with none falls back to one tonne per hectare.
    """
    yields = materialize(_with_series_level(annual))
    product_totals = yields.groupBy(*_PRODUCT).agg(
        F.sum("log_yield").alias("product_total"),
        count("log_yield").alias("product_rows"),
    )
    state_year_totals = yields.groupBy(*_STATE_YEAR).agg(
        F.sum("shock").alias("shock_total"), count("shock").alias("shock_rows")
    )
    level_sql = f"coalesce(level, {_leave_one_out_mean_sql('product_total', 'product_rows', 'log_yield')}, 0)"
    shock_sql = f"zeroifnull({_leave_one_out_mean_sql('shock_total', 'shock_rows', 'shock', prior_rows=1)})"
    return (
        yields.join(materialize(product_totals), _PRODUCT)
        .join(materialize(state_year_totals), _STATE_YEAR)
        .selectExpr(
            *SURVEY_SERIES_KEY,
            "year",
            "area_ha",
            "production_ton",
            f"area_ha * exp(({level_sql} + {shock_sql}) / {_FIXED_POINT_SCALE}) AS estimated_ton",
            "production_ton IS NULL AS is_imputed",
        )
        .withColumn("filled_ton", coalesce("production_ton", "estimated_ton"))
    )


def imputation_errors(imputed: DataFrame) -> DataFrame:
    """Compare median relative error on observed rows with a per-product median yield baseline."""
    observed = imputed.filter("production_ton > 0")
    median_yields = observed.groupBy(*_PRODUCT).agg(
        expr("percentile_approx(production_ton / area_ha, 0.5) AS typical_yield")
    )
    error_template = "percentile_approx(abs({} / production_ton - 1), 0.5)"
    return observed.join(materialize(median_yields), _PRODUCT).agg(
        count("*").alias("known_rows"),
        expr(error_template.format("estimated_ton")).alias("model_error"),
        expr(error_template.format("area_ha * typical_yield")).alias("baseline_error"),
    )
