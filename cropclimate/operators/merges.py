"""Deduplication and upsert rules for merging incoming rows into existing tables."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    expr,
    lit,
    rank,
    substring,
    unix_date,
    unix_seconds,
    zeroifnull,
)

from cropclimate import schemas
from cropclimate.functions.text import clean_code
from cropclimate.operators.common import greatest_per_key, any_null, nullify_non_finite

HARVEST_KEY = ("produto", "safra", "uf")
STATION_KEY = ("cd_estacao",)
STATION_DAY = ("cd_estacao", "measurement_date")
SURVEY_KEY = ("tabela", "uf_cod", "variavel_cod", "ano", "produto_cod")

_SECONDS_PER_DAY = 86_400
_HARVEST_TIE_BREAK = ("producao_mil_ton", "area_plantada_mil_ha", "produtividade_kg_ha")
_STATION_VALUES = tuple(schemas.source_columns("raw_weather_station")[1:])


def null_key_rows(df: DataFrame, key_cols: tuple[str, ...]) -> DataFrame:
    """Return the rows that cannot be merged because a key column is null."""
    return df.filter(any_null(*key_cols)).withColumn("reason", lit("null_key"))


def with_download_id(df: DataFrame, column: str) -> DataFrame:
    """Add the download ID column, filled with nulls, if it is missing."""
    return (
        df if column in df.columns else df.withColumn(column, lit(None).cast("bigint"))
    )


def _union_stored_and_incoming(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Union stored and incoming rows, adding an ``is_incoming`` flag."""
    return stored.withColumn("is_incoming", lit(False)).unionByName(
        incoming.withColumn("is_incoming", lit(True)), allowMissingColumns=True
    )


def _harvest_candidates(harvest: DataFrame) -> DataFrame:
    measures = schemas.measure_columns("raw_crop_harvest")
    return nullify_non_finite(harvest.filter(~any_null(*HARVEST_KEY)), measures).select(
        "produto",
        "safra",
        clean_code("uf").alias("uf"),
        *measures,
        expr("loaded_at AS as_of"),
    )


def current_harvest(harvest: DataFrame) -> DataFrame:
    """Return the latest row per crop label, season and state from an append-only harvest table."""
    latest = greatest_per_key(
        _harvest_candidates(harvest), HARVEST_KEY, ["as_of", *_HARVEST_TIE_BREAK]
    )
    return latest.withColumn("action", lit("kept"))


def merge_harvest(current: DataFrame, incoming: DataFrame) -> DataFrame:
    """Upsert raw harvest rows, keeping the latest per key and preferring incoming rows on ties.

    ``action`` records the outcome of the last merge that included the key: 'inserted', 'updated',
    or 'kept' if the incoming row was stale or no merge has included the key.
    """
    action = """CASE WHEN NOT was_stored THEN 'inserted' WHEN is_incoming THEN 'updated'
        WHEN was_offered THEN 'kept' ELSE action END"""
    merged = greatest_per_key(
        _union_stored_and_incoming(current, _harvest_candidates(incoming)),
        HARVEST_KEY,
        ["as_of", "is_incoming", *_HARVEST_TIE_BREAK],
        was_stored=expr("bool_or(NOT is_incoming)"),
        was_offered=expr("bool_or(is_incoming)"),
    )
    return merged.withColumn("action", expr(action)).select(*current.columns)


def newest_listings(stations: DataFrame) -> DataFrame:
    """Return each station's latest catalog row, with its row count as ``listings``.

    Ties within a load are broken by column values, so the result does not depend on row order.
    """
    cleaned = nullify_non_finite(
        stations.filter(~any_null(*STATION_KEY)),
        schemas.measure_columns("raw_weather_station"),
    )
    return greatest_per_key(cleaned, STATION_KEY, ["loaded_at"], listings=count("*"))


def merge_stations(current: DataFrame, catalog: DataFrame) -> DataFrame:
    """Upsert a full catalog snapshot, returning one row per station and deleting none.

    ``action`` is 'inserted', 'updated', 'unchanged', or 'unlisted' if missing from the catalog.
    """
    columns = [*STATION_KEY, *_STATION_VALUES]
    values = f"struct({', '.join(_STATION_VALUES)})"
    action = """CASE WHEN old IS NULL THEN 'inserted' WHEN new IS NULL THEN 'unlisted'
        WHEN new <=> old THEN 'unchanged' ELSE 'updated' END"""
    return (
        _union_stored_and_incoming(current.select(*columns), catalog.select(*columns))
        .filter(~any_null(*STATION_KEY))
        .groupBy(*STATION_KEY)
        .agg(
            expr(f"max({values}) FILTER (WHERE NOT is_incoming) AS old"),
            expr(f"max({values}) FILTER (WHERE is_incoming) AS new"),
        )
        .withColumns({"listing": coalesce("new", "old"), "action": expr(action)})
        .select(*STATION_KEY, "listing.*", "action")
    )


def _load_delay() -> Column:
    """Return seconds from measurement date to load time; invalid dates default to 1970-01-01."""
    day = zeroifnull(unix_date(substring("measurement_date", 1, 10).try_cast("date")))
    return unix_seconds("loaded_at") - day.cast("bigint") * _SECONDS_PER_DAY


def min_load_delays(incoming: DataFrame) -> DataFrame:
    """Return each station's minimum load delay as ``least_delay``; null delays rank lowest."""
    delay = coalesce(_load_delay(), lit(-(2**63) + 1))
    return incoming.groupBy("cd_estacao").agg(F.min(delay).alias("least_delay"))


def filter_conflict_candidates(stored: DataFrame, delays: DataFrame) -> DataFrame:
    """Return stored readings that may be as recent as an incoming one for the same station-day.

    Such a reading's load delay is at least that of the incoming one, and so at least the station's
    minimum from :func:`min_load_delays`. Other rows cannot affect :func:`superseding_readings`.
    """
    candidates = stored.join(delays, "cd_estacao").filter(
        _load_delay() >= col("least_delay")
    )
    return candidates.select(*stored.columns)


def superseding_readings(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return the incoming readings to upsert for each station-day.

    Readings come from the latest response containing that day, provided it was fetched after all
    stored rows for the day. Both DataFrames have the raw reading columns and ``response_id``.
    """
    latest_first = Window.partitionBy(*STATION_DAY).orderBy(
        desc("loaded_at"), desc("response_id")
    )
    latest_stored = stored.groupBy(*STATION_DAY).agg(
        F.max("loaded_at").alias("stored_at")
    )
    # Spark pushes the rank filter down to each task before the shuffle.
    return (
        incoming.filter(~any_null(*STATION_DAY))
        .withColumn("recency", rank().over(latest_first))
        .filter("recency = 1")
        .join(latest_stored.hint("merge"), list(STATION_DAY), "left")
        .filter("stored_at IS NULL OR loaded_at > stored_at")
        .select(*stored.columns)
    )


def _deduplicate_survey(survey: DataFrame, order_cols: list[str]) -> DataFrame:
    cleaned = nullify_non_finite(survey.filter(~any_null(*SURVEY_KEY)), ["valor"])
    columns = schemas.source_columns("raw_ibge_pam")
    return greatest_per_key(cleaned, SURVEY_KEY, order_cols).select(*columns)


def current_survey(survey: DataFrame) -> DataFrame:
    """Return the latest row per key from an append-only farm-survey table."""
    return _deduplicate_survey(survey, ["loaded_at", "valor"])


def merge_survey(current: DataFrame, release: DataFrame) -> DataFrame:
    """Upsert a farm-survey release; its values always overwrite stored ones, even when null.

    Adds ``old_valor`` and ``change_kind``: 'added', 'filled', 'withdrawn', 'revised',
    or null if the value is unchanged.
    """
    change_kind = """CASE WHEN NOT was_stored THEN 'added' WHEN valor <=> old_valor THEN NULL
        WHEN old_valor IS NULL THEN 'filled' WHEN valor IS NULL THEN 'withdrawn'
        ELSE 'revised' END"""
    merged = greatest_per_key(
        _union_stored_and_incoming(current, _deduplicate_survey(release, ["valor"])),
        SURVEY_KEY,
        ["is_incoming"],
        was_stored=expr("bool_or(NOT is_incoming)"),
        old_valor=expr("max(valor) FILTER (WHERE NOT is_incoming)"),
    )
    return merged.select(
        *current.columns, "old_valor", expr(change_kind).alias("change_kind")
    )


def survey_changes(merged: DataFrame) -> DataFrame:
    """Extract the change log from the result of :func:`merge_survey`."""
    return merged.filter("change_kind IS NOT NULL").selectExpr(
        *SURVEY_KEY, "old_valor", "valor AS new_valor", "change_kind"
    )
