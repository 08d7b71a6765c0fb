"""Codes, names and regions of the Brazilian states."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, lower, nullif, upper

from cropclimate.functions.text import lookup, require_parsed, strip

# The 26 states and the Federal District, by region.
STATES_BY_REGION = {
    "Norte": {
        "AC": "Acre",
        "AM": "Amazonas",
        "AP": "Amapá",
        "PA": "Pará",
        "RO": "Rondônia",
        "RR": "Roraima",
        "TO": "Tocantins",
    },
    "Nordeste": {
        "AL": "Alagoas",
        "BA": "Bahia",
        "CE": "Ceará",
        "MA": "Maranhão",
        "PB": "Paraíba",
        "PE": "Pernambuco",
        "PI": "Piauí",
        "RN": "Rio Grande do Norte",
        "SE": "Sergipe",
    },
    "Centro-Oeste": {
        "DF": "Distrito Federal",
        "GO": "Goiás",
        "MS": "Mato Grosso do Sul",
        "MT": "Mato Grosso",
    },
    "Sudeste": {
        "ES": "Espírito Santo",
        "MG": "Minas Gerais",
        "RJ": "Rio de Janeiro",
        "SP": "São Paulo",
    },
    "Sul": {
        "PR": "Paraná",
        "RS": "Rio Grande do Sul",
        "SC": "Santa Catarina",
    },
}
STATE_NAMES = {
    code: name for states in STATES_BY_REGION.values() for code, name in states.items()
}
STATE_REGIONS = {
    code: region for region, states in STATES_BY_REGION.items() for code in states
}

# Labels for any other code. The region's lacks the 'h': existing reports filter on this spelling.
UNKNOWN_STATE = "Desconhecido"
UNKNOWN_REGION = "Desconecido"


def state_code_or_null(code: Column | str) -> Column:
    """The code if it is one of the 27, else null."""
    return lookup({known: known for known in STATE_NAMES}, code)


def is_state(code: Column | str) -> Column:
    """Whether the code is one of the 27; false for null."""
    return state_code_or_null(code).isNotNull()


def state_name(code: Column | str) -> Column:
    """The state's name, or the label for unknown codes."""
    return coalesce(lookup(STATE_NAMES, code), lit(UNKNOWN_STATE))


def state_region(code: Column | str) -> Column:
    """The state's region, or the label for unknown codes."""
    return coalesce(lookup(STATE_REGIONS, code), lit(UNKNOWN_REGION))


def state_name_to_code(text: Column | str) -> Column:
    """The code for a full state name, ignoring case and padding but not accents; else null."""
    codes = {name.lower(): code for code, name in STATE_NAMES.items()}
    return lookup(codes, lower(strip(text)))


def normalize_state_code(text: Column | str, strict: bool = False) -> Column:
    """A full state name as its code, and any other text trimmed and upper-cased, unchecked.

    Null and blank text gives null, or fails the action if ``strict``.
    """
    code = coalesce(state_name_to_code(text), upper(nullif(strip(text), lit(""))))
    return require_parsed(code, text, "state") if strict else code
