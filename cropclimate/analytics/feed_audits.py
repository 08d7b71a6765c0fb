"""Audits of data skipped during ingestion: unknown keys, unparseable numbers, invalid headers.

``responses`` maps feed names to their landing tables.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    get,
    lit,
    map_keys,
    posexplode,
    regexp_replace,
    reverse,
)

from cropclimate import schemas
from cropclimate.functions.numbers import parse_comma_number
from cropclimate.functions.seasons import season_in_header, staged_year
from cropclimate.operators import feeds, sheets
from cropclimate.operators.common import union_by_name

_JSON_STRING_PATTERN = r'"((?:[^"\\]++|\\.)*+)"'


def _extract_keys_and_types(responses: DataFrame, feed: feeds.Feed) -> DataFrame:
    # Prefix every JSON string with "s" so a value's type can be inferred from its first character.
    prefixed = responses.withColumn(
        "body", regexp_replace("body", _JSON_STRING_PATTERN, '"s$1"')
    )
    json_type = expr(
        """CASE WHEN value IS NULL THEN 'null' WHEN value LIKE 's%' THEN 'string'
            WHEN value LIKE '[%' THEN 'array' WHEN value LIKE '{%' THEN 'object'
            WHEN value IN ('true', 'false') THEN 'boolean' ELSE 'number' END"""
    )
    is_last_occurrence = (
        "array_position(keys_from_end, key) = size(keys_from_end) - key_no"
    )
    return (
        feeds.explode_records(
            feeds.judge_responses(prefixed, feed, "map<string,string>"), feed
        )
        .withColumn("keys_from_end", reverse(map_keys("record")))
        .select("*", posexplode("record").alias("key_no", "key", "value"))
        .filter(is_last_occurrence)
        .groupBy("key", json_type.alias("json_type"), "response_id", "fetched_at")
        .count()
        .withColumns({"feed": lit(feed.name), "json_key": expr("substr(key, 2)")})
        .groupBy("feed", "json_key", "json_type")
        .agg(
            F.sum("count").alias("record_count"),
            count("*").alias("response_count"),
            F.min("fetched_at").alias("first_seen"),
            F.max("fetched_at").alias("last_seen"),
        )
        .withColumn("is_loaded", col("json_key").isin(*feed.json_keys.values()))
    )


def detect_schema_drift(responses: Mapping[str, DataFrame]) -> DataFrame:
    """Report each feed's keys and JSON types, how often and when seen, and whether they are loaded.

    A renamed or retyped field shows up here as a new row instead of silently becoming null in
    the raw table.
    """
    available_feeds = [feed for feed in feeds.FEEDS if feed.name in responses]
    return union_by_name(
        [
            _extract_keys_and_types(responses[feed.name], feed)
            for feed in available_feeds
        ]
    )


def unreadable_numbers(
    workbooks: DataFrame, responses: Mapping[str, DataFrame]
) -> DataFrame:
    """Count the values in numeric fields of valid downloads that fail to parse and load as null.

    Most are placeholders for suppressed values. Anything else, such as a new thousands separator,
    indicates data loss.
    """

    def find_in_feed(feed: feeds.Feed) -> DataFrame:
        measures = schemas.measure_columns(feed.raw_table)
        records = feeds.explode_records(
            feeds.judge_responses(responses[feed.name], feed), feed
        )
        raw_columns = [
            col(f"record.{feed.json_keys[name]}").alias(name) for name in measures
        ]
        raw_values = records.unpivot(
            [lit(feed.name).alias("feed")], raw_columns, "measure", "sent_text"
        )
        return raw_values.filter(parse_comma_number("sent_text").isNull())

    cells = sheets.sheet_cells(workbooks).filter("value IS NULL")
    unparseable = [
        cells.selectExpr("'workbook' AS feed", "measure", "cell_text AS sent_text")
    ]
    unparseable += [
        find_in_feed(feed) for feed in feeds.FEEDS if feed.name in responses
    ]
    return (
        union_by_name(unparseable)
        .filter("sent_text IS NOT NULL")
        .groupBy("feed", "measure", "sent_text")
        .agg(count("*").alias("occurrences"))
    )


def audit_season_headers(workbooks: DataFrame) -> DataFrame:
    """Report each column header in the measure sheets with its parsed season and year.

    A null ``safra`` means that the load drops those columns.
    """
    return (
        sheets.explode_measure_sheets(workbooks)
        .select(posexplode(get("grid", sheets.TITLE_ROWS)).alias("place", "header"))
        .filter("place > 0")
        .groupBy("header")
        .agg(count("*").alias("column_count"))
        .withColumn("safra", season_in_header("header"))
        .select(
            "header", "safra", staged_year("safra").alias("staged_year"), "column_count"
        )
    )
