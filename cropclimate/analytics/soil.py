"""Soil water bucket model. Amounts are integer thousandths of a millimetre to avoid float drift."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    call_function,
    col,
    collect_list,
    concat,
    count,
    element_at,
    expr,
    get,
    greatest,
    least,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
    trunc,
)

from cropclimate.analytics.stations import get_station_states
from cropclimate.functions.dates import dekad
from cropclimate.functions.numbers import to_thousandths


def _bigint_lit(value: int) -> Column:
    return lit(value).cast("bigint")


def _clip(value: Column, lower: Column, upper: Column) -> Column:
    return greatest(lower, least(upper, value))


def _summarize_months(daily: DataFrame, capacity: Column) -> DataFrame:
    """Build a sorted ``months`` array per station, with daily changes and their combined effect."""
    zero = _bigint_lit(0)

    def compute_end_storage(initial_storage: Column) -> Column:
        return aggregate(
            "changes",
            initial_storage,
            lambda storage, change: _clip(storage + change, zero, capacity),
        )

    month_summary = struct("month_start", "net", "from_empty", "from_full", "changes")
    return (
        daily.repartition("cd_estacao")
        .groupBy("cd_estacao", trunc("rain_date", "month").alias("month_start"))
        .agg(
            sort_array(collect_list(struct("rain_date", "change"))).change.alias(
                "changes"
            ),
            F.sum("change").alias("net"),
        )
        .withColumns(
            {
                "from_empty": compute_end_storage(zero),
                "from_full": compute_end_storage(capacity),
            }
        )
        .groupBy("cd_estacao")
        .agg(sort_array(collect_list(month_summary)).alias("months"))
    )


def _initial_storage_by_month(capacity: Column) -> Column:
    """Return an array of the storage at the start of each of a station's months."""

    def append_next_storage(acc: Column, month: Column) -> Column:
        unclipped = element_at(acc, -1) + month.net
        return concat(acc, array(_clip(unclipped, month.from_empty, month.from_full)))

    return aggregate("months", array(capacity), append_next_storage)


def _simulate_storage(
    changes: Column, initial_storage: Column, capacity: Column
) -> Column:
    """Apply ``changes`` and return the final ``storage``, total ``deficit`` and ``stress_days``."""

    def build_state(storage: Column, deficit: Column, stress_days: Column) -> Column:
        return struct(
            storage.alias("storage"),
            deficit.alias("deficit"),
            stress_days.alias("stress_days"),
        )

    def update_state(state: Column, change: Column) -> Column:
        unclipped = state.storage + change
        return build_state(
            _clip(unclipped, _bigint_lit(0), capacity),
            state.deficit + greatest(-unclipped, _bigint_lit(0)),
            state.stress_days + (unclipped < 0).cast("bigint"),
        )

    return aggregate(
        changes,
        build_state(initial_storage, _bigint_lit(0), _bigint_lit(0)),
        update_state,
    )


def soil_water_balance(
    daily: DataFrame, capacity_mm: float = 100, daily_use_mm: float = 4
) -> DataFrame:
    """Compute the monthly soil water deficit and surplus per station.

    The soil starts at capacity and loses ``daily_use_mm`` on each observed day.

    Each day depends on the previous one, but a month reduces to a single update: add its net
    change, then clip between the end storage of an initially empty and an initially full soil.
    Months are therefore summarized independently, scanned in order per station (2,400 at most),
    and then replayed from their actual initial storage.
    """
    capacity = _bigint_lit(round(capacity_mm * 1000))
    change = to_thousandths(col("rain_mm")) - round(daily_use_mm * 1000)
    initial_storage = get("starts", "position")
    return (
        _summarize_months(daily.withColumn("change", change), capacity)
        .withColumn("starts", _initial_storage_by_month(capacity))
        .select("cd_estacao", "starts", posexplode("months").alias("position", "month"))
        .withColumns(
            {
                "start": initial_storage,
                "soil": _simulate_storage(
                    col("month.changes"), initial_storage, capacity
                ),
            }
        )
        .selectExpr(
            "cd_estacao",
            "month.month_start",
            "bigint(size(month.changes)) AS days_observed",
            "soil.deficit / 1000 AS deficit_mm",
            "(start + month.net + soil.deficit - soil.storage) / 1000 AS surplus_mm",
            "soil.stress_days",
            "soil.storage / 1000 AS end_storage_mm",
        )
    )


def compute_sowing_risk(
    daily: DataFrame,
    directory: DataFrame,
    cycle_dekads: int = 12,
    capacity_mm: float = 50,
    dekad_use_mm: float = 40,
    min_supply_ratio: float = 0.65,
) -> DataFrame:
    """Compute the crop failure rate per state and sowing dekad.

    A dekad is a third of a month, numbered 1 to 36. Each station and year counts as a trial if
    every dekad of the crop cycle has at least eight observed days. A trial starts with the soil at
    half capacity and fails if less than ``min_supply_ratio`` of the crop's water demand is met.
    Missing days are imputed with the mean of the dekad's observed days.
    """
    capacity = round(capacity_mm * 1000)
    demand = round(dekad_use_mm * 1000)
    cycle_window = (
        Window.partitionBy("cd_estacao")
        .orderBy("dekad")
        .rangeBetween(0, cycle_dekads - 1)
    )
    deficit = _simulate_storage(
        col("changes"), _bigint_lit(capacity // 2), _bigint_lit(capacity)
    ).deficit
    dekad_days = F.max(
        expr("if(day(rain_date) > 20, day(last_day(rain_date)) - 20, 10)")
    )
    dekad_rain = call_function(
        "div", F.sum(to_thousandths(col("rain_mm"))) * dekad_days, count("*")
    )
    return (
        daily.repartition("cd_estacao")
        .groupBy("cd_estacao", dekad("rain_date").alias("dekad"))
        .agg(count("*").alias("days"), (dekad_rain - demand).alias("change"))
        .filter("days >= 8")
        .withColumn("changes", collect_list("change").over(cycle_window))
        .filter(size("changes") == cycle_dekads)
        .withColumn(
            "supplied", (demand * cycle_dekads - deficit) / (demand * cycle_dekads)
        )
        .join(get_station_states(directory), "cd_estacao")
        .groupBy("state_code", expr("int(dekad % 36 + 1) AS sowing_dekad"))
        .agg(
            count("*").alias("trials"),
            avg("supplied").alias("mean_supplied"),
            avg((col("supplied") < min_supply_ratio).cast("int")).alias("failure_risk"),
        )
    )
