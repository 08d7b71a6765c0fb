"""Change point detection for rain gauges that were moved, replaced or began to fail."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, expr, lead, rank

from cropclimate.analytics.stations import get_station_states
from cropclimate.sources.scratch import materialize


def _deviations_from_state_mean(months: DataFrame, stations: DataFrame) -> DataFrame:
    """Subtract the monthly mean of the state's other gauges to remove the shared weather signal."""
    join_key = ["state_code", "month_start"]
    months_with_state = materialize(
        months.join(get_station_states(stations), "cd_estacao")
    )
    # Small enough to broadcast: at most 27 states x 2,400 months.
    totals = months_with_state.groupBy(*join_key).agg(
        F.sum("month_mm").alias("state_mm"), count("*").alias("gauges")
    )
    deviation_sql = "round(month_mm - try_divide(state_mm - month_mm, gauges - 1), 6) AS departure_mm"
    joined = months_with_state.join(broadcast(totals.filter("gauges > 1")), join_key)
    return joined.selectExpr("cd_estacao", "month_start", deviation_sql)


def detect_break_points(
    months: DataFrame, stations: DataFrame, min_months: int = 24
) -> DataFrame:
    """Find each gauge's most likely break point relative to its state using Pettitt's test (1979).

    ``break_month`` is the first month after the shift and ``shift_mm`` is its size per month. A
    small ``p_value`` indicates that the series is not homogeneous.
    """
    by_station = Window.partitionBy("cd_estacao")
    by_value = by_station.orderBy("departure_mm")
    by_month = by_station.orderBy("month_start")
    month_count = count("*").over(by_station)
    rank_score = rank().over(by_value) - 1 + count("*").over(by_value) - month_count
    shift_sql = (
        "(all_mm - mm_so_far) / (months - months_so_far) - mm_so_far / months_so_far"
    )
    sort_key_sql = "(strength, -months_so_far)"
    p_value_sql = "least(2 * exp(-6 * pow(max(strength), 2) / (pow(months, 3) + pow(months, 2))), 1)"
    return (
        _deviations_from_state_mean(months, stations)
        .withColumns({"months": month_count, "score": rank_score})
        .withColumns(
            {
                "strength": F.abs(F.sum("score").over(by_month)),
                "months_so_far": count("*").over(by_month),
                "mm_so_far": F.sum("departure_mm").over(by_month),
                "all_mm": F.sum("departure_mm").over(by_station),
                "next_month": lead("month_start").over(by_month),
            }
        )
        .filter((col("months") >= min_months) & col("next_month").isNotNull())
        .groupBy("cd_estacao", "months")
        .agg(
            expr(f"max_by(next_month, {sort_key_sql}) AS break_month"),
            expr(f"max_by({shift_sql}, {sort_key_sql}) AS shift_mm"),
            expr(f"{p_value_sql} AS p_value"),
        )
    )
