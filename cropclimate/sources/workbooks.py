"""Decode spreadsheet files into rows of the ``crop_workbooks`` landing table."""

import io
from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    pandas_udf,
    regexp_replace,
    substring,
    substring_index,
    xxhash64,
)

from cropclimate import schemas

Grid = list[list[str | None]]
Decoder = Callable[[bytes], list[tuple[str, Grid]]]


def decode_spreadsheet(content: bytes) -> list[tuple[str, Grid]]:
    """Decode a workbook with pandas (the default decoder).

    Requires ``xlrd`` for .xls files and ``openpyxl`` for .xlsx files.
    """
    sheets = pd.read_excel(
        io.BytesIO(content), None, header=None, dtype=str, na_filter=False
    )
    return [
        (
            name,
            [
                [cell or None for cell in row]
                for row in sheet.fillna("").to_numpy().tolist()
            ],
        )
        for name, sheet in sheets.items()
    ]


def decode_workbooks(
    files: DataFrame, decoder: Decoder = decode_spreadsheet
) -> DataFrame:
    """Decode the binary ``content`` of downloaded files into landing table rows.

    A file that cannot be decoded keeps its row, with null ``sheets``, for the load to quarantine.
    A missing decoding library is a cluster misconfiguration and fails the job instead.
    """

    def try_decode_sheets(content: bytes | None) -> list[dict] | None:
        try:
            return [
                {"sheet_name": name, "grid": grid} for name, grid in decoder(content)
            ]
        except (ImportError, MemoryError):
            raise
        except Exception:
            return None

    @pandas_udf(schemas.SHEETS_TYPE)
    def decode(contents: pd.Series) -> pd.Series:
        return contents.map(try_decode_sheets)

    decoded_columns = {
        "leading_bytes": substring("content", 1, 16),
        "sheets": decode("content"),
    }
    return files.withColumns(decoded_columns).select(*schemas.TABLES["crop_workbooks"])


def scan_workbooks(
    spark: SparkSession,
    folder: str,
    manifest: DataFrame | None = None,
    decoder: Decoder = decode_spreadsheet,
) -> DataFrame:
    """Decode a folder's spreadsheet files on the executors.

    The crop is looked up in ``manifest`` (``file_name``, ``produto``) and defaults to the file
    name without its extension. ``fetched_at`` is the file's modification time. ``workbook_id`` is
    a hash of the name and time, so a rescan yields the same IDs and an append load skips them.
    """
    files = spark.read.load(
        folder, "binaryFile", pathGlobFilter="*.{xls,xlsx,XLS,XLSX}"
    ).select(
        substring_index("path", "/", -1).alias("file_name"),
        col("modificationTime").alias("fetched_at"),
        "content",
    )
    crop = regexp_replace("file_name", r"\.\w+$", "")
    if manifest is not None:
        files = files.join(manifest, "file_name", "left")
        crop = coalesce("produto", crop)
    landing_columns = {
        "workbook_id": xxhash64("file_name", "fetched_at"),
        "produto": crop,
        "http_status": lit(200),
        "content_type": lit(None).cast("string"),
    }
    return decode_workbooks(files.withColumns(landing_columns), decoder)
