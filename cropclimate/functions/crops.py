"""Crop labels as common names, and yields."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    contains,
    lit,
    lower,
    regexp_extract,
    regexp_replace,
    regexp_substr,
    substring,
    try_divide,
    when,
)

from cropclimate.functions.text import lookup, require_parsed, strip

# The main crops: how their labels begin, their common name and their display label.
MAIN_CROPS = (
    ("milho", "milho", "Milho"),
    ("soja", "soja", "Soja"),
    ("trigo", "trigo", "Trigo"),
    ("algodão", "algodão", "Algodão"),
    ("arroz", "arroz", "Arroz"),
    ("feijão", "feijão", "Feijão"),
    ("sorgo", "sorgo", "Sorgo"),
    ("cana", "cana-de-açúcar", "Cana-de-Açúcar"),
)
UNKNOWN_CROP = "Desconhecido"

_NAME_BY_PREFIX = {prefix: name for prefix, name, _ in MAIN_CROPS}
_LABEL_BY_NAME = {name: label for _, name, label in MAIN_CROPS}
_PARENTHETICAL_PATTERN = r"\s*\([^)\n]*\)"


def _main_crop(label: Column | str) -> Column:
    start = lower(substring(label, 1, max(map(len, _NAME_BY_PREFIX))))
    return lookup(
        _NAME_BY_PREFIX, regexp_extract(start, f"^({'|'.join(_NAME_BY_PREFIX)})", 1)
    )


def _strip_parentheticals(label: Column | str, flags: str = "") -> Column:
    """The label without its remarks; the many labels that have none skip the search."""
    remarked = contains(label, lit("("))
    return coalesce(
        when(remarked, regexp_replace(label, flags + _PARENTHETICAL_PATTERN, "")), label
    )


def staged_crop_name(label: Column | str) -> Column:
    """The name under which staging files a label.

    A label that begins with a main crop gets that crop's name, so plantings and varieties merge.
    Any other is lower-cased and loses its remarks in parentheses. Nothing is trimmed.
    """
    return coalesce(_main_crop(label), lower(_strip_parentheticals(label)))


def normalize_crop_name(label: Column | str, strict: bool = False) -> Column:
    """Like :func:`staged_crop_name`, but finds the crop behind padding or a leading remark.

    A null label gives null, or fails the action if ``strict``.
    """
    bare = strip(_strip_parentheticals(label, "(?U)"))
    name = coalesce(_main_crop(bare), lower(bare))
    return require_parsed(name, label, "crop label") if strict else name


def is_main_crop(name: Column | str) -> Column:
    """Whether a common name is that of a main crop; false for null."""
    return lookup(_LABEL_BY_NAME, name).isNotNull()


def crop_label(name: Column | str) -> Column:
    """The display label of a main crop, or the label for all others."""
    return coalesce(lookup(_LABEL_BY_NAME, name), lit(UNKNOWN_CROP))


def planting_number(label: Column | str) -> Column:
    """Which planting of the year a label names ('Milho 2ª Safra' gives 2); 0 for none."""
    return coalesce(regexp_substr(label, lit("[123](?=ª)")).cast("int"), lit(0))


def unrounded_yield(production: Column | str, area: Column | str) -> Column:
    """Production per area; null if either is null or the area is zero."""
    return try_divide(production, area)


def published_yield(production: Column, area: Column) -> Column:
    """Production per area to two decimals, halves away from zero; null unless area is above 0."""
    return when(area > 0, F.round(unrounded_yield(production, area), 2))
