"""String trimming, literal map lookups and strict parse validation."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    format_string,
    lit,
    raise_error,
    str_to_map,
    try_element_at,
    upper,
)

# The characters with Unicode's White_Space property. Spark's built-in trim removes only U+0020.
WHITE_SPACE = "".join(
    chr(code_point)
    for code_point in (
        *range(0x09, 0x0E),
        *(0x20, 0x85, 0xA0, 0x1680),
        *range(0x2000, 0x200B),
        *(0x2028, 0x2029, 0x202F, 0x205F, 0x3000),
    )
)


def strip(text: Column | str) -> Column:
    """Remove leading and trailing Unicode whitespace."""
    return btrim(text, lit(WHITE_SPACE))


def clean_code(text: Column | str) -> Column:
    """Trim and uppercase a code or row label for comparison."""
    return upper(strip(text))


def lookup(mapping: Mapping[str, str], key: Column | str) -> Column:
    """Look up a key in a small static mapping; null if the key is missing."""
    entries = ";".join(f"{name}={value}" for name, value in mapping.items())
    return try_element_at(str_to_map(lit(entries), lit(";"), lit("=")), key)


def require_parsed(parsed: Column, source: Column | str, field_name: str) -> Column:
    """Return the parsed value, failing the Spark action with the source text if it is null.

    The check is part of the expression, so it cannot be optimized away while the value is in use.
    """
    message = format_string(f"unreadable {field_name}: '%s'", source)
    return coalesce(parsed, raise_error(message))
