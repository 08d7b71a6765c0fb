"""Unpivot crop workbooks from wide state-by-season sheets to long format.

Each landed workbook is a single row whose ``sheets`` column contains grids of text. All
transformations work within that row, so none of these operators requires a shuffle.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrays_zip,
    coalesce,
    col,
    explode,
    expr,
    get,
    inline,
    inline_outer,
    lit,
    posexplode,
    struct,
    transform,
    upper,
    zeroifnull,
)

from cropclimate.functions.numbers import parse_number
from cropclimate.functions.seasons import season_in_header
from cropclimate.functions.states import STATES_BY_REGION, is_state, state_region
from cropclimate.functions.text import clean_code
from cropclimate.operators.common import with_columns_no_inline

# The measures in the first three sheets, and the number of title rows above each header.
SHEET_MEASURES = ("area_plantada_mil_ha", "produtividade_kg_ha", "producao_mil_ton")
TITLE_ROWS = 5

NATIONAL_LABEL = "TOTAL"

_SHEETS = range(len(SHEET_MEASURES))
# 1-based numbers of the sheets with additive measures: area and production.
_ADDITIVE_SHEETS = (1, 3)


def _season_columns(grid: Column) -> Column:
    """Return ``(place, safra)`` for each column with a season header; ``place`` is 0-based."""
    headers = transform(
        coalesce(get(grid, TITLE_ROWS), array()),
        lambda text, index: struct(
            index.alias("place"), season_in_header(text).alias("safra")
        ),
    )
    return F.filter(
        headers, lambda header: (header.place > 0) & header.safra.isNotNull()
    )


def _body_rows(grid: Column) -> Column:
    """Return ``(place, label, cells)`` for each row below the header; ``place`` is 0-based."""
    rows = transform(
        grid,
        lambda cells, index: struct(
            index.alias("place"),
            clean_code(get(cells, 0)).alias("label"),
            cells.alias("cells"),
        ),
    )
    return F.filter(rows, lambda row: row.place > TITLE_ROWS)


def _state_rows(grid: Column) -> Column:
    return F.filter(_body_rows(grid), lambda row: is_state(row.label))


def _index_by(key_field: str, prefix: str, value_field: str) -> Column:
    """Group the per-sheet arrays ``<prefix>0..2`` into one array keyed by ``key_field``.

    Each entry is ``(<key_field>, <value_field>0..2)``, where ``<value_field>n`` collects the
    values of all items in sheet n that match the key.
    """
    keys = ", ".join(f"{prefix}{n}.{key_field}" for n in _SHEETS)
    matches = ", ".join(
        f"filter({prefix}{n}, item -> item.{key_field} = key).{value_field} AS {value_field}{n}"
        for n in _SHEETS
    )
    entry = f"struct(key AS {key_field}, {matches})"
    return expr(f"transform(array_distinct(concat({keys})), key -> {entry})").alias(
        prefix
    )


def _explode_states_and_seasons(workbooks: DataFrame) -> DataFrame:
    """Explode to one row per workbook, state and season, with matching sheet rows and columns."""
    metadata_cols = ["produto", "fetched_at", "workbook_id"]
    grids = [get("sheets", n).grid for n in _SHEETS]
    states = _index_by("label", "states", "cells")
    seasons = _index_by("safra", "seasons", "place")
    return (
        workbooks.select(
            *metadata_cols,
            *(_state_rows(grids[n]).alias(f"states{n}") for n in _SHEETS),
            *(_season_columns(grids[n]).alias(f"seasons{n}") for n in _SHEETS),
        )
        .select(*metadata_cols, states, seasons)
        .select(*metadata_cols, "seasons", inline_outer("states"))
        .select("*", inline_outer("seasons"))
    )


def harvest_rows(workbooks: DataFrame) -> DataFrame:
    """Return one row per workbook, season and state, with a column for each sheet's measure.

    Equivalent to a full outer join of each workbook's sheets on state and season: a key missing
    from a sheet yields null, and duplicate states or seasons yield the Cartesian product of their
    cells. The output has the raw harvest table's columns, with ``fetched_at`` renamed to
    ``loaded_at``, plus ``workbook_id``.
    """
    presence_conditions = [
        f"size(cells{n}) > 0 AND size(place{n}) > 0" for n in _SHEETS
    ]
    df = _explode_states_and_seasons(workbooks).filter(" OR ".join(presence_conditions))
    measures = []
    for n, is_present in enumerate(presence_conditions):
        df = df.selectExpr(
            "*", f"explode_outer(if({is_present}, cells{n}, NULL)) AS row{n}"
        )
        df = df.selectExpr(
            "*", f"explode_outer(if({is_present}, place{n}, NULL)) AS column{n}"
        )
        measures.append(
            parse_number(get(f"row{n}", f"column{n}")).alias(SHEET_MEASURES[n])
        )
    return df.withColumnsRenamed({"label": "uf", "fetched_at": "loaded_at"}).select(
        "produto", "safra", "uf", *measures, "loaded_at", "workbook_id"
    )


def explode_measure_sheets(workbooks: DataFrame) -> DataFrame:
    """Return one row per workbook and measure sheet, with its ``grid`` and 1-based ``sheet_no``."""
    grids = posexplode(F.slice("sheets.grid", 1, len(_SHEETS))).alias("index", "grid")
    sheets_df = workbooks.select("workbook_id", "produto", grids)
    return sheets_df.withColumn("sheet_no", col("index") + 1)


def sheet_cells(workbooks: DataFrame) -> DataFrame:
    """Return each state-by-season cell's position, raw text and parsed value, for data lineage."""
    grid = col("grid")
    return (
        explode_measure_sheets(workbooks)
        .withColumn("seasons", _season_columns(grid))
        .withColumn("state", explode(_state_rows(grid)))
        .withColumn("season", explode("seasons"))
        .withColumn("cell_text", get("state.cells", "season.place"))
        .select(
            "workbook_id",
            "sheet_no",
            expr("state.place + 1 AS row_no"),
            expr("season.place + 1 AS column_no"),
            "produto",
            get(lit(list(SHEET_MEASURES)), "index").alias("measure"),
            "season.safra",
            col("state.label").alias("uf"),
            "cell_text",
            parse_number("cell_text").alias("value"),
        )
    )


def unpivot_sheet(wide_df: DataFrame, measure: str) -> DataFrame:
    """Unpivot a single wide sheet, such as a CSV export, to ``(uf, safra, <measure>)``.

    The first column is used as the row label, regardless of its name. Non-state rows and columns
    without a season in their name are dropped; empty cells are kept as nulls.
    """
    headers = lit(wide_df.columns[1:]).cast("array<string>")
    label_col, *value_cols = [f"cell{index}" for index in range(len(wide_df.columns))]
    cells = array(*(col(name).cast("string") for name in value_cols)).cast(
        "array<string>"
    )
    return (
        wide_df.toDF(label_col, *value_cols)
        .select(
            clean_code(label_col).alias("uf"),
            headers.alias("header"),
            cells.alias("cell"),
        )
        .filter(is_state("uf"))
        .select("uf", inline(arrays_zip("header", "cell")))
        .select(
            "uf",
            season_in_header("header").alias("safra"),
            parse_number("cell").alias(measure),
        )
        .filter("safra IS NOT NULL")
    )


def subtotal_mismatches(workbooks: DataFrame, tolerance: float = 0.5) -> DataFrame:
    """Return regional and national area and production subtotals that fail reconciliation.

    Subtotal rows are dropped on load. If one differs from the sum of its state rows by more than
    ``tolerance``, either it is stale or a state's value is missing, duplicated or unparseable.
    """
    grid = col("grid")
    subtotal_labels = [region.upper() for region in STATES_BY_REGION] + [NATIONAL_LABEL]
    label = col("subtotal.label")

    def belongs_to_subtotal(row: Column) -> Column:
        return label.isin(NATIONAL_LABEL, upper(state_region(row.label)))

    reported_total = parse_number(get("subtotal.cells", "season.place"))
    computed_total = aggregate(
        "members.cells",
        lit(0.0),
        lambda acc, cells: acc + zeroifnull(parse_number(get(cells, "season.place"))),
    )
    subtotals = (
        explode_measure_sheets(workbooks)
        .filter(col("sheet_no").isin(*_ADDITIVE_SHEETS))
        .withColumns({"seasons": _season_columns(grid), "states": _state_rows(grid)})
        .withColumn("subtotal", explode(_body_rows(grid)))
        .filter(label.isin(*subtotal_labels))
        .withColumn("members", F.filter("states", belongs_to_subtotal))
        .withColumn("season", explode("seasons"))
    )
    return (
        with_columns_no_inline(subtotals, stated=reported_total, summed=computed_total)
        .filter(expr("round(abs(stated - summed), 3)") > tolerance)
        .selectExpr(
            "workbook_id",
            "sheet_no",
            "subtotal.place + 1 AS row_no",
            "season.place + 1 AS column_no",
            "subtotal.label",
            "season.safra",
            "stated",
            "summed",
        )
    )
