"""Request tables: one row per call to the weather or the agricultural survey service.

Each table has the key columns of the matching landing table, plus ``request_path``.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    concat,
    explode,
    format_string,
    inline,
    lit,
    struct,
)

# Weather service catalogs: automatic and manual stations.
STATION_TYPES = ("T", "M")

# Inclusive date range of the rainfall history loaded for every station.
HISTORY_START = "2020-01-01"
HISTORY_END = "2024-12-31"

# Maps each survey table (temporary crops, permanent crops) to its variables (planted area,
# harvested area, quantity, mean yield) and its product classification.
SURVEY_TABLES = {
    "1612": ("109,216,214,112", "c81"),
    "1613": ("2313,216,214,112", "c82"),
}

# Page token for unpaginated requests.
ALL_CATEGORIES = "all"


def build_catalog_requests(
    spark: SparkSession, station_types: Sequence[str] = STATION_TYPES
) -> DataFrame:
    """Build one request per station catalog."""
    catalogs = spark.range(1).select(
        explode(lit(list(station_types))).alias("station_type")
    )
    path = format_string("/estacoes/%s", "station_type")
    return catalogs.withColumns(
        {"page_token": lit(ALL_CATEGORIES), "request_path": path}
    )


def build_history_requests(
    stations: DataFrame, start: str = HISTORY_START, end: str = HISTORY_END
) -> DataFrame:
    """Build one request per distinct station code for readings from ``start`` to ``end``."""
    return (
        stations.select("cd_estacao")
        .filter("cd_estacao IS NOT NULL")
        .distinct()
        .withColumns(
            {
                "data_inicio": lit(start),
                "data_fim": lit(end),
                "request_path": concat(
                    lit(f"/estacao/historico/{start}/{end}/"), "cd_estacao"
                ),
            }
        )
    )


def build_survey_requests(
    spark: SparkSession,
    tables: Sequence[str] = tuple(SURVEY_TABLES),
    category: str = "0",
) -> DataFrame:
    """Build one request per survey table, covering all states and years of a product ``category``.

    Raises ``KeyError`` for a table that is not in :data:`SURVEY_TABLES`.
    """
    requests = []
    for table in tables:
        variables, classification = SURVEY_TABLES[table]
        path = f"/t/{table}/n3/all/v/{variables}/p/all/{classification}/{category}"
        requests.append(struct(lit(table), lit(ALL_CATEGORIES), lit(path)))
    requests_df = spark.range(1).select(inline(array(*requests)))
    return requests_df.toDF("tabela", "page_token", "request_path")
