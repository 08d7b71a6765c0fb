"""Time series analyses of each station's daily rainfall.

``daily`` is the output of :func:`cropclimate.analytics.rainfall.compute_daily_rainfall`. It has at
most one row per station and calendar day, so window partitions are bounded regardless of how many
readings a station sends. Each analysis shuffles it once, by station, and runs in linear time.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    datediff,
    dayofyear,
    desc,
    expr,
    lead,
    least,
    lit,
    month,
    rank,
    struct,
    unix_date,
    when,
    year,
    zeroifnull,
)

from cropclimate.analytics.rainfall import is_wet
from cropclimate.functions.dates import in_growing_season, utc_date
from cropclimate.functions.numbers import to_thousandths
from cropclimate.sources.sizing import spread

HEAVY_DAY_MM = 20

_ROUNDING_TOLERANCE_MM = 0.001


def _station_window() -> WindowSpec:
    return Window.partitionBy("cd_estacao").orderBy("rain_date")


def _days_to_next() -> Column:
    return datediff(lead("rain_date").over(_station_window()), "rain_date")


def _cumulative_window(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def with_run_length(daily: DataFrame, column: str) -> DataFrame:
    """Add ``run_length``, the running count of consecutive dates with the same ``column`` value."""
    window = _station_window()
    is_next_day = datediff("rain_date", F.lag("rain_date").over(window)) == 1
    continues_run = is_next_day & (F.lag(column).over(window) == col(column))
    run_start = F.max("starts_run_on").over(_cumulative_window(window))
    return (
        daily.withColumn(
            "starts_run_on", when(continues_run, None).otherwise(col("rain_date"))
        )
        .withColumn("run_length", datediff("rain_date", run_start) + 1)
        .drop("starts_run_on")
    )


def rolling_rainfall(
    daily: DataFrame, spans: tuple[int, ...] = (7, 30, 90)
) -> DataFrame:
    """Compute rolling rainfall totals, observed-day counts and days since the last wet day.

    ``spans`` are window lengths in calendar days. A sliding frame would re-sum the whole window
    for every row, so each total is instead the difference of two cumulative sums, with date gaps
    forward-filled up to the longest span.
    """
    window = _station_window()
    cumulative = daily.select(
        "cd_estacao",
        "rain_date",
        F.sum(to_thousandths(col("rain_mm")))
        .over(_cumulative_window(window))
        .alias("rain"),
        count("*").over(_cumulative_window(window)).alias("days"),
        F.max(when(is_wet(), col("rain_date")))
        .over(_cumulative_window(window))
        .alias("last_wet"),
        least(coalesce(_days_to_next(), lit(1)), lit(max(spans))).alias("stands_for"),
    )
    calendar_window = Window.partitionBy("cd_estacao").orderBy(
        "rain_date", "days_later"
    )

    def rolling_sum(cumulative_column: str, span: int) -> Column:
        return col(cumulative_column) - F.lag(cumulative_column, span, 0).over(
            calendar_window
        )

    return (
        cumulative.selectExpr("*", "explode(sequence(0, stands_for - 1)) AS days_later")
        .select(
            "cd_estacao",
            "rain_date",
            *(
                (rolling_sum("rain", span) / 1000).alias(f"rain_{span}d_mm")
                for span in spans
            ),
            *(rolling_sum("days", span).alias(f"days_{span}d") for span in spans),
            expr("bigint(datediff(rain_date, last_wet)) AS days_since_wet"),
            "days_later",
        )
        .filter("days_later = 0")
        .drop("days_later")
    )


def filter_near_heavy_days(readings: DataFrame, days: int, min_mm: float) -> DataFrame:
    """Prefilter valid readings to those that can affect :func:`find_heavy_periods`.

    A heavy period has at least one day with ``min_mm / days`` or more, so only dates near such
    days are needed. Duplicates are retained: they can only increase a daily total, so candidate
    days can be found without deduplicating.
    """
    min_daily_mm = min_mm / days - _ROUNDING_TOLERANCE_MM
    join_key = ["cd_estacao", "rain_date"]
    if min_daily_mm <= 0:
        return readings
    candidate_days = (
        readings.filter("precip_mm > 0")
        .groupBy(*join_key)
        .agg(F.sum("precip_mm").alias("at_most_mm"))
        .filter(col("at_most_mm") >= min_daily_mm)
        .selectExpr("*", f"explode(sequence({1 - days}, {days - 1})) AS shift")
        .selectExpr("cd_estacao", "rain_date + shift AS rain_date")
    )
    readings, candidate_days = (
        spread(df, *join_key) for df in (readings, candidate_days)
    )
    distinct_days = candidate_days.distinct().hint("shuffle_hash")
    return readings.join(distinct_days, join_key).select(*readings.columns)


def find_heavy_periods(daily: DataFrame, days: int, min_mm: float) -> DataFrame:
    """Find every period of ``days`` calendar days in which a station's rainfall reaches ``min_mm``.

    A period can end on an observed day or on a missing day shortly after one.
    """
    metrics = struct("rain_date", "rain_mm", "readings")
    lags = {
        f"earlier_{n}": F.lag(metrics, n).over(_station_window())
        for n in range(1, days)
    }

    def period_sum(column: str) -> Column:
        term_template = "if(datediff(end_date, {0}.rain_date) < {1}, {0}.{2}, 0)"
        return expr(
            " + ".join(
                [column, *(term_template.format(lag, days, column) for lag in lags)]
            )
        )

    return (
        daily.withColumns({**lags, "periods_ended": least(_days_to_next(), lit(days))})
        .selectExpr("*", "explode(sequence(0, periods_ended - 1)) AS days_later")
        .withColumn("end_date", expr("rain_date + days_later"))
        .select(
            "cd_estacao",
            "end_date",
            F.round(period_sum("rain_mm"), 3).alias("rain_mm"),
            period_sum("readings").alias("readings"),
        )
        .filter(col("rain_mm") >= min_mm)
    )


def dry_spells(daily: DataFrame, min_days: int = 10) -> DataFrame:
    """Find runs of at least ``min_days`` consecutive observed dry days for each station."""
    # Gaps and islands: the date minus the running dry-day count is constant only within a spell.
    spell_id = unix_date("rain_date") - count_if(~is_wet()).over(
        _cumulative_window(_station_window())
    )
    return (
        daily.withColumns(
            {"spell": spell_id, "is_followed": _days_to_next().eqNullSafe(1)}
        )
        .filter(~is_wet())
        .groupBy("cd_estacao", "spell")
        .agg(
            F.min("rain_date").alias("start_date"),
            F.max("rain_date").alias("end_date"),
            count("*").alias("spell_days"),
            count_if(in_growing_season("rain_date")).alias("growing_season_days"),
            bool_and("is_followed").alias("ended_by_rain"),
        )
        .filter(col("spell_days") >= min_days)
        .drop("spell")
    )


def compute_extreme_indices(daily: DataFrame) -> DataFrame:
    """Compute the standard annual extreme precipitation indices for each station.

    ``very_wet_mm`` is the total rainfall on days above the station's wet-day 95th percentile.
    """
    window = _station_window()
    five_day_start = F.lag("rain_date", 4).over(window)
    five_day_mm = when(
        (datediff("rain_date", five_day_start) == 4) & (dayofyear("rain_date") >= 5),
        F.sum("rain_mm").over(window.rowsBetween(-4, 0)),
    )
    # A day is above the k-th smallest wet day if at least k wet days are smaller.
    rank_window = Window.partitionBy("cd_estacao", "is_wet").orderBy("rain_mm")
    full_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    is_very_wet = 100 * (rank().over(rank_window) - 1) >= 95 * count("*").over(
        full_window
    )
    enriched = (
        spread(daily, "cd_estacao")
        .withColumns({"year": year("rain_date").cast("bigint"), "is_wet": is_wet()})
        .withColumn("wet_in_year", when(is_wet(), col("year")))
        .withColumn("five_day_mm", five_day_mm)
    )
    return (
        with_run_length(enriched, "wet_in_year")
        .withColumn("is_very_wet", is_wet() & is_very_wet)
        .groupBy("cd_estacao", "year")
        .agg(
            count("*").alias("days_observed"),
            count_if("is_wet").alias("wet_days"),
            count_if(col("rain_mm") >= HEAVY_DAY_MM).alias("heavy_days"),
            F.max("rain_mm").alias("max_1day_mm"),
            expr("min_by(rain_date, struct(-rain_mm, rain_date)) AS max_1day_date"),
            F.round(F.max("five_day_mm"), 3).alias("max_5day_mm"),
            expr("bigint(max(if(is_wet, run_length, 0))) AS longest_wet_run"),
            expr("round(sum(if(is_very_wet, rain_mm, 0)), 3) AS very_wet_mm"),
        )
    )


def rainy_season_onset(
    daily: DataFrame, trigger_mm: float = 20, watch_days: int = 30, dry_days: int = 10
) -> DataFrame:
    """Detect each station's rainy season onset (September to December) and count false starts.

    A trigger is a wet day that starts a three-day period totalling at least ``trigger_mm``. It is
    a false start if ``dry_days`` consecutive dry days occur within the next ``watch_days``. Missing
    days count as dry. Years with fewer than 100 observed days in these months are excluded.
    """
    # In descending date order, a running minimum gives the next matching date.
    desc_window = Window.partitionBy("cd_estacao").orderBy(desc("rain_date"))
    lookahead_window = desc_window.rowsBetween(Window.unboundedPreceding, -1)
    date = col("rain_date")
    rain = to_thousandths(col("rain_mm"))

    def rain_within_two_days(offset: int) -> Column:
        is_in_range = datediff(F.lag(date, offset).over(desc_window), date) <= 2
        return when(is_in_range, F.lag(rain, offset).over(desc_window)).otherwise(0)

    three_day_total = rain + rain_within_two_days(1) + rain_within_two_days(2)
    rain_resumes = (
        datediff(F.min(when(is_wet(), date)).over(lookahead_window), date) <= dry_days
    )
    last_wet_before_spell = F.min("last_before_dry_spell").over(
        _cumulative_window(desc_window)
    )
    in_onset_period = month(date) >= 9
    before_onset = "day -> onset_date IS NULL OR day < onset_date"
    return (
        spread(daily, "cd_estacao")
        .filter(in_onset_period | (dayofyear(date) <= max(watch_days, 2)))
        .withColumns(
            {
                "is_trigger": is_wet() & (three_day_total >= trigger_mm * 1000),
                "last_before_dry_spell": when(
                    is_wet() & ~rain_resumes.eqNullSafe(True), date
                ),
            }
        )
        .withColumn(
            "holds", datediff(last_wet_before_spell, date) > watch_days - dry_days
        )
        .filter(in_onset_period)
        .groupBy("cd_estacao", year(date).cast("bigint").alias("year"))
        .agg(
            count("*").alias("days_observed"),
            expr("min(rain_date) FILTER (WHERE is_trigger AND holds) AS onset_date"),
            expr("collect_list(rain_date) FILTER (WHERE is_trigger) AS triggers"),
        )
        .filter("days_observed >= 100")
        .withColumn(
            "false_starts", expr(f"bigint(size(filter(triggers, {before_onset})))")
        )
        .drop("triggers")
    )


def aggregate_rainfall_by_version(daily: DataFrame, history: DataFrame) -> DataFrame:
    """Aggregate rainfall by station and the catalog version valid at the start of each day.

    Days with no valid version get version 0. To avoid joining every day to every version, this
    as-of join unions at most one version per day into each station's series and forward-fills it.
    """
    first_full_day = date_add(utc_date(expr("valid_from - INTERVAL 1 MICROSECOND")), 1)
    versions = history.groupBy("cd_estacao", first_full_day.alias("rain_date")).agg(
        F.max(struct("version_no", "sg_estado", "cd_situacao")).alias("version")
    )
    observed_filter = "FILTER (WHERE version IS NULL)"
    return (
        daily.select("cd_estacao", "rain_date", "rain_mm")
        .unionByName(versions, allowMissingColumns=True)
        .withColumn(
            "version_no",
            zeroifnull(F.max("version.version_no").over(_station_window())),
        )
        .groupBy("cd_estacao", "version_no")
        .agg(
            F.max("version.sg_estado").alias("sg_estado"),
            F.max("version.cd_situacao").alias("cd_situacao"),
            count("rain_mm").alias("days_observed"),
            expr(f"min(rain_date) {observed_filter} AS first_date"),
            expr(f"max(rain_date) {observed_filter} AS last_date"),
            F.round(F.sum("rain_mm"), 3).alias("rain_mm"),
        )
        .filter("days_observed > 0")
    )
