"""Synthetic texts for the corpus tests and a helper to query a data directory with DuckDB."""

import random
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql.functions import lit

# Column names that the operators also use, for testing name collisions.
CONFLICTING_COLUMNS = (
    "score",
    "label",
    "found",
    "ids",
    "node",
    "count",
    "row",
    "row_key",
    "kept",
)

# Synthetic edge cases: blank, non-alphabetic, unusual whitespace, multi-script and very long texts.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n ",
    "12 345 ?!",
    "one",
    "It's  they'RE\n\n  spaced \x0b\x0c\x1c\x1f\x85\xa0\u2003\u2028\u200b oddly  ",
    "İstanbul ΟΔΟΣ straße e\u0301 \u0301 中文字符 😀👍🏽 \x00 ٣٤ ½ <|endoftext|>",
    "z" * 30_000,
    "a long text keeps going on. " * 10_000,
]


def generate_random_words(
    seed: int, count: int, alphabet: str = "abcdefghijklmnop"
) -> list[str]:
    """Generate random words that are unique within and across seeds with high probability."""
    rng = random.Random(seed)
    return ["".join(rng.choices(alphabet, k=rng.randint(5, 9))) for _ in range(count)]


def make_documents_df(spark, rows):
    """Build a DataFrame from ``(doc_id, text)`` rows, adding columns whose names could collide."""
    schema = pa.schema({"doc_id": pa.int64(), "text": pa.string()})
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    extra_columns = {name: lit(name) for name in CONFLICTING_COLUMNS}
    return spark.createDataFrame(table).withColumns(
        {"lang": lit("en"), **extra_columns}
    )


def make_edge_case_rows() -> list[tuple]:
    """Return edge-case texts with IDs from 0, then a duplicate row, a duplicate ID and null IDs."""
    duplicate_id_rows = [
        (100, "the same row"),
        (100, "the same row"),
        (100, "another text under that id"),
    ]
    return [
        *enumerate(EDGE_CASE_TEXTS),
        *duplicate_id_rows,
        (None, "a text without an id"),
        (None, None),
    ]


def run_sql(sql: str, data_dir) -> pa.Table:
    """Run a DuckDB query against the Parquet files in ``data_dir``."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{path}')"
            )
        return connection.sql(sql).to_arrow_table()
