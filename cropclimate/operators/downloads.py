"""Validation of landed downloads, to keep error pages and corrupt files out of the tables."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_size, col, expr, lit, startswith, when

from cropclimate.operators.common import greatest_per_key
from cropclimate.operators.sheets import SHEET_MEASURES, TITLE_ROWS

OK = "ok"

# Leading bytes of an HTML error page served in place of a workbook.
_HTML_START = b"<!DOC"


def http_failed() -> Column:
    """Return a condition matching downloads that timed out or have a non-2xx status."""
    return expr("http_status IS NULL OR http_status NOT BETWEEN 200 AND 299")


def is_ok() -> Column:
    """Return a condition matching downloads that passed validation."""
    return col("verdict") == OK


def judge_workbooks(workbooks: DataFrame) -> DataFrame:
    """Validate workbooks, adding a ``verdict`` of 'http_error', 'html', 'bad_layout' or 'ok'.

    The layout is valid only if all three measure sheets have enough rows to include the header.
    """
    has_html_prefix = startswith("leading_bytes", lit(_HTML_START))
    is_html = col("content_type").contains("html") | has_html_prefix
    has_headers = " AND ".join(
        f"array_size(get(sheets, {index}).grid) > {TITLE_ROWS}"
        for index in range(len(SHEET_MEASURES))
    )
    return workbooks.withColumn(
        "verdict",
        when(http_failed(), "http_error")
        .when(is_html, "html")
        .when(expr(has_headers), OK)
        .otherwise("bad_layout"),
    )


def filter_valid(df: DataFrame) -> DataFrame:
    """Return the downloads that passed validation."""
    return df.filter(is_ok())


def rejected(df: DataFrame) -> DataFrame:
    """Return the downloads that failed validation."""
    return df.filter(~is_ok())


def latest_download_ids(
    df: DataFrame, request_key: Sequence[str], id_column: str
) -> DataFrame:
    """Return the ID of the latest valid download per request, ignoring any later failures."""
    valid_df = filter_valid(df).select(*request_key, "fetched_at", id_column)
    return greatest_per_key(valid_df, request_key, ["fetched_at", id_column]).select(
        id_column
    )


def workbook_verdicts(df: DataFrame) -> DataFrame:
    """Return one row per workbook with its verdict and, if valid, its sheet count."""
    return df.select(
        lit("workbook").alias("feed"),
        col("workbook_id").alias("download_id"),
        "verdict",
        when(is_ok(), array_size("sheets")).cast("bigint").alias("item_count"),
    )
