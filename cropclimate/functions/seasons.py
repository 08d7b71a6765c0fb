"""Crop seasons such as '2023/24' and the harvest years they end in."""

from pyspark.sql import Column
from pyspark.sql.functions import lit, pmod, regexp_like, regexp_substr, substring, when

from cropclimate.functions.text import require_parsed, strip


def season_in_header(header: Column | str) -> Column:
    """The season within a sheet's column header, without forecast notes; null if it has none."""
    return regexp_substr(header, lit("[0-9]{4}/[0-9]{2,4}"))


def _end_year(season: Column | str) -> Column:
    """The first year, from the leading four digits on, that ends in characters six and seven."""
    start = substring(season, 1, 4).try_cast("bigint")
    return start + pmod(substring(season, 6, 2).try_cast("bigint") - start, 100)


def staged_year(season: Column | str) -> Column:
    """The year under which staging files a season; null if the label cannot be read.

    Only the first seven characters are looked at: '1999/00' gives 2000 and '2023-24 (*)' gives
    2024, but '2023/2024' gives 2120. :func:`harvest_year` is the strict reading.
    """
    return when(regexp_like(season, lit("(?s)^[0-9]{4}.[0-9]{2}")), _end_year(season))


def harvest_year(season: Column | str, strict: bool = False) -> Column:
    """The year of a label that, once trimmed, is exactly 'YYYY' or 'YYYY/yy'.

    Anything else gives null, or fails the action if ``strict``.
    """
    label = strip(season)
    year = when(label.rlike(r"^[0-9]{4}\z"), label.try_cast("bigint")).when(
        label.rlike(r"^[0-9]{4}/[0-9]{2}\z"), _end_year(label)
    )
    return require_parsed(year, season, "season") if strict else year


def decade(year: Column) -> Column:
    """The year rounded down to a multiple of ten."""
    return year - pmod(year, 10)
