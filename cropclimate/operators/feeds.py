"""Response validation and parsing for the three JSON feeds."""

import uuid
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    bool_or,
    col,
    concat,
    count,
    expr,
    from_json,
    lit,
    max_by,
    posexplode,
    struct,
    when,
)

from cropclimate import schemas
from cropclimate.functions.numbers import parse_comma_number
from cropclimate.operators import downloads
from cropclimate.operators.common import with_columns_no_inline
from cropclimate.sources.requests import SURVEY_TABLES


@dataclass(frozen=True)
class Feed:
    """Configuration for an API that returns a JSON array of flat records."""

    name: str
    landing_table: str
    raw_table: str
    request_key: tuple[str, ...]
    json_keys: Mapping[str, str]
    header_records: int = 0


STATIONS = Feed(
    name="station",
    landing_table="station_responses",
    raw_table="raw_weather_station",
    request_key=("station_type", "page_token"),
    json_keys={
        name: name.upper() for name in schemas.source_columns("raw_weather_station")
    },
)
READINGS = Feed(
    name="reading",
    landing_table="reading_responses",
    raw_table="raw_weather_measurement",
    request_key=("cd_estacao", "data_inicio", "data_fim"),
    # Maps raw columns to JSON keys in the weather API response.
    json_keys={
        "cd_estacao": "CD_ESTACAO",
        "measurement_date": "DT_MEDICAO",
        "precip_mm": "CHUVA",
    },
)
SURVEY = Feed(
    name="survey",
    landing_table="survey_responses",
    raw_table="raw_ibge_pam",
    request_key=("tabela", "page_token"),
    # Maps raw columns to JSON keys in the statistics API response.
    json_keys={
        "uf_cod": "D1C",
        "uf_nome": "D1N",
        "variavel_cod": "D2C",
        "variavel_nome": "D2N",
        "ano": "D3C",
        "produto_cod": "D4C",
        "produto_nome": "D4N",
        "valor": "V",
        "unidade": "MN",
    },
    header_records=1,
)
FEEDS = (STATIONS, READINGS, SURVEY)

# Record type for validation only: every value is checked, but no fields are retained.
EMPTY_STRUCT = "struct<>"

_STRICT_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "damaged",
}
# Random, to avoid colliding with a key in a response body.
_SENTINEL_KEY = uuid.uuid4().hex


def _parse_enveloped(record_type: str) -> Column:
    """Parse the body inside a JSON envelope that ends with a sentinel key.

    On its own, ``from_json`` ignores trailing content, accepts a single object as an array, and
    tolerates some malformed input. The envelope exposes all three cases, so the body is
    validated and parsed in one pass.
    """
    text = concat(
        lit('{"parts":{"body":'), "body", lit(f',"{_SENTINEL_KEY}":null' + "}}")
    )
    return from_json(
        text, f"parts map<string,array<{record_type}>>, damaged string", _STRICT_JSON
    )


def judge_responses(
    responses: DataFrame, feed: Feed, record_type: str | None = None
) -> DataFrame:
    """Validate responses, adding ``verdict`` and, if valid, ``records`` and ``item_count``.

    The verdict is the first match among 'http_error', 'unknown_table' (an unsupported farm-survey
    table), 'bad_json' (not a single complete array of objects) and 'ok'. Only rejected
    responses keep their ``body``, for quarantine. The feed's JSON keys are parsed as string
    fields unless ``record_type`` overrides the schema.
    """
    fields = ",".join(f"{key}:string" for key in feed.json_keys.values())
    envelope = _parse_enveloped(record_type or f"struct<{fields}>")
    is_well_formed = expr(
        f"envelope.damaged IS NULL AND map_keys(envelope.parts) = array('body', '{_SENTINEL_KEY}')"
        " AND forall(envelope.parts.body, record -> record IS NOT NULL)"
    )
    verdict = when(downloads.http_failed(), "http_error")
    if feed is SURVEY:
        verdict = verdict.when(~col("tabela").isin(*SURVEY_TABLES), "unknown_table")
    return (
        with_columns_no_inline(responses, envelope=envelope)
        .withColumn(
            "verdict", verdict.when(is_well_formed, downloads.OK).otherwise("bad_json")
        )
        .withColumns(
            {
                "records": when(downloads.is_ok(), col("envelope.parts.body")),
                "body": when(~downloads.is_ok(), col("body")),
            }
        )
        .withColumn("item_count", array_size("records").cast("bigint"))
        .drop("envelope")
    )


def rejected_responses(judged: DataFrame) -> DataFrame:
    """Return the responses that failed validation, with their landing columns and verdict."""
    return downloads.rejected(judged).drop("records", "item_count")


def response_verdicts(judged: DataFrame, feed: Feed) -> DataFrame:
    """Return one row per response with its verdict and, if valid, its record count."""
    labelled = judged.withColumns(
        {"feed": lit(feed.name), "download_id": col("response_id")}
    )
    return labelled.select("feed", "download_id", "verdict", "item_count")


def explode_records(judged: DataFrame, feed: Feed) -> DataFrame:
    """Explode valid responses into ``position`` and ``record``, skipping header records."""
    exploded = judged.select("*", posexplode("records").alias("position", "record"))
    return exploded.filter(col("position") >= feed.header_records)


def parse_feed_records(judged: DataFrame, feed: Feed) -> DataFrame:
    """Parse valid responses into one typed row per record, skipping header records.

    Rows have ``response_id``, ``element_no`` (1-based) and ``fetched_at``, then the columns of
    the feed's raw table. Strings are unchanged; unparseable numbers become null.
    """
    measures = schemas.measure_columns(feed.raw_table)

    def extract_column(column: str) -> Column:
        if column not in feed.json_keys:
            return col(column)
        raw_value = col(f"record.{feed.json_keys[column]}")
        return (
            parse_comma_number(raw_value) if column in measures else raw_value
        ).alias(column)

    return explode_records(judged, feed).select(
        "response_id",
        expr("position + 1 AS element_no"),
        "fetched_at",
        *map(extract_column, schemas.source_columns(feed.raw_table)),
    )


def to_raw_rows(judged: DataFrame, feed: Feed) -> DataFrame:
    """Convert records to raw rows plus ``response_id``, using fetch time as ``loaded_at``."""
    columns = schemas.source_columns(feed.raw_table)
    return parse_feed_records(judged, feed).selectExpr(
        *columns, "fetched_at AS loaded_at", "response_id"
    )


def current_rows(responses: DataFrame, verdicts: DataFrame, feed: Feed) -> DataFrame:
    """Build the feed's raw table from the latest valid response per request in ``verdicts``.

    Responses are selected by key, timestamp and ID alone, and only their bodies become records.
    """
    latest_ids = downloads.latest_download_ids(
        verdicts, feed.request_key, "response_id"
    )
    latest_responses = judge_responses(
        responses.join(latest_ids, "response_id", "semi"), feed
    )
    return to_raw_rows(latest_responses, feed).drop("response_id")


def filter_by_period(responses: DataFrame, start: str, end: str) -> DataFrame:
    """Return the reading responses whose requested date range is exactly ``start`` to ``end``."""
    return responses.filter((col("data_inicio") == start) & (col("data_fim") == end))


def request_progress(
    requests: DataFrame, responses: DataFrame, feed: Feed
) -> DataFrame:
    """Add each request's landed attempt count, latest fetch time and HTTP status, and progress.

    ``progress`` is 'done' if any attempt is valid, 'retry' if all failed, 'new' if there are none.
    """
    attempts = (
        judge_responses(responses, feed, EMPTY_STRUCT)
        .groupBy(*feed.request_key)
        .agg(
            count("*").alias("attempts"),
            F.max("fetched_at").alias("last_fetched_at"),
            max_by("http_status", struct("fetched_at", "response_id")).alias(
                "last_status"
            ),
            when(bool_or(downloads.is_ok()), "done")
            .otherwise("retry")
            .alias("progress"),
        )
    )
    joined = requests.join(attempts, list(feed.request_key), "left")
    return joined.fillna({"attempts": 0, "progress": "new"})
