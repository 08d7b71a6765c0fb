import math
import statistics
import sys
from datetime import date

import pytest
from pyspark.sql.functions import col

from cropclimate.functions import (
    crops,
    dates,
    distributions,
    numbers,
    seasons,
    states,
    text,
)
from tests.support import at

TEXT_CASES = {
    text.clean_code: {" mt": "MT", "\xa0go\t\n": "GO", " ": "", None: None},
    states.normalize_state_code: {
        "sp": "SP",
        "  MT ": "MT",
        "Mato Grosso": "MT",
        "GO": "GO",
        " SÃO PAULO": "SP",
        "Sao Paulo": "SAO PAULO",
        "Unknownland": "UNKNOWNLAND",
        " ": None,
        None: None,
    },
    states.state_name: {"PA": "Pará", "pa": "Desconhecido", None: "Desconhecido"},
    states.state_region: {
        "DF": "Centro-Oeste",
        "ZZ": "Desconecido",
        None: "Desconecido",
    },
    seasons.harvest_year: {
        "2023/24": 2024,
        "1999/00": 2000,
        "2023/23": 2023,
        " 2023\n": 2023,
        "2023/2024": None,
        "safra-invalida": None,
        "٢٠٢٣": None,
        None: None,
    },
    seasons.staged_year: {
        "1999/00": 2000,
        "2023/2024": 2120,
        "2023-24 (*)": 2024,
        "2023\n24": 2024,
        "2023": None,
        " 2023/24": None,
    },
    seasons.season_in_header: {
        "2023/24 Previsão (¹)": "2023/24",
        "a 12024/20255": "2024/2025",
        "REGIÃO/UF": None,
    },
    crops.normalize_crop_name: {
        "Milho 1ª Safra": "milho",
        "Milho 2ª Safra": "milho",
        "Soja (em grão)": "soja",
        "Feijão": "feijão",
        " Milho": "milho",
        "(novo) Cana": "cana-de-açúcar",
        "Café\xa0(a) verde (b)": "café verde",
        "Algodao": "algodao",
        None: None,
    },
    crops.staged_crop_name: {
        "FEIJÃO preto": "feijão",
        " Milho": " milho",
        "(novo)Milho x": "milho x",
        "Café\xa0(a)": "café\xa0",
        "Uva (a (b) c)": "uva c)",
        "Uva (a\nb)": "uva (a\nb)",
    },
    crops.crop_label: {"cana-de-açúcar": "Cana-de-Açúcar", " milho": "Desconhecido"},
    crops.planting_number: {"Feijão 3ª Safra": 3, "Milho 4ª ou 2ª": 2, "Milho 1": 0},
    numbers.parse_comma_number: {
        "3.14": 3.14,
        "-15,789": -15.789,
        "100": 100.0,
        ",6": 0.6,
        "\xa0+1e2 ": 100.0,
        **dict.fromkeys(
            [None, "", "N/A", "-", "...", "X", "1.234,5", "1d", "0x1p3", "1_000"]
        ),
        **dict.fromkeys(["NaN", "inf", "1e999", "١٢"]),
    },
    numbers.parse_number: {" 5. ": 5.0, "1,5": None},
    dates.leading_year: {"2020-13-45": 2020, "+202": None, "20.5": None, "99": None},
    dates.leading_date: {
        "2024-02-29T10:00": date(2024, 2, 29),
        "1900-01-01": date(1900, 1, 1),
        **dict.fromkeys(
            ["2023-02-29", "2100-01-01", "2020-01-1 ", " 2020-01-01", "01/02/2020"]
        ),
    },
}


def evaluate(spark, function, rows, schema):
    df = spark.createDataFrame(rows, schema)
    return [row[0] for row in df.select(function(*map(col, df.columns))).collect()]


@pytest.mark.parametrize("function", TEXT_CASES, ids=lambda function: function.__name__)
def test_text_functions(spark, function):
    cases = TEXT_CASES[function]
    results = evaluate(spark, function, [(given,) for given in cases], "given string")
    assert dict(zip(cases, results)) == cases


@pytest.mark.parametrize(
    "function, given",
    [
        (states.normalize_state_code, None),
        (states.normalize_state_code, ""),
        (seasons.harvest_year, None),
        (seasons.harvest_year, "safra-invalida"),
        (crops.normalize_crop_name, None),
    ],
)
def test_strict_mode_raises_on_invalid_input(spark, function, given):
    with pytest.raises(Exception, match="unreadable"):
        evaluate(
            spark,
            lambda column: function(column, strict=True),
            [(given,)],
            "given string",
        )


def test_season_parsers_agree_on_all_well_formed_labels(spark):
    labels = spark.range(1_000_000).selectExpr(
        "id DIV 100 AS start",
        "id % 100 AS ending",
        "format_string('%04d/%02d', start, ending) AS label",
    )
    years = labels.withColumns(
        {
            "strict": seasons.harvest_year("label"),
            "staged": seasons.staged_year("label"),
        }
    )
    is_valid = (
        "strict = staged AND staged % 100 = ending AND staged - start BETWEEN 0 AND 99"
    )
    assert years.filter(is_valid).count() == 1_000_000


def test_whitespace_matches_unicode_definition():
    separators = set("\x1c\x1d\x1e\x1f")
    spaces = {
        chr(codepoint)
        for codepoint in range(sys.maxunicode)
        if chr(codepoint).isspace()
    }
    assert set(text.WHITE_SPACE) == spaces - separators


def test_unrounded_and_published_yields(spark):
    rows = [
        (3e3, 1e3),
        (1e3, 3e3),
        (1005.0, 1e3),
        (1.0, -2.0),
        (1e3, 0.0),
        (None, 1e3),
        (1e3, None),
    ]
    schema = "production double, area double"
    unrounded = evaluate(spark, crops.unrounded_yield, rows, schema)
    assert unrounded == [3.0, 1 / 3, 1.005, -0.5, None, None, None]
    assert (
        evaluate(spark, crops.published_yield, rows, schema)
        == [3.0, 0.33, 1.01] + [None] * 4
    )


def test_finite_replaces_nan_and_infinity_with_null(spark):
    values = [0.1, -1e308, 5e-324, math.nan, math.inf, -math.inf, None]
    results = evaluate(
        spark, numbers.finite, [(value,) for value in values], "value double"
    )
    assert results == values[:3] + [None] * 4


def test_utc_date_ignores_session_time_zone(spark):
    timestamps = [(at("2024-01-01T00:00:00"),), (at("1969-12-31T23:59:59"),)]
    results = evaluate(spark, dates.utc_date, timestamps, "instant timestamp")
    assert results == [date(2024, 1, 1), date(1969, 12, 31)]


def test_gamma_cdf_matches_closed_forms(spark):
    def erlang_cdf(x, shape):
        return 1 - sum(
            math.exp(k * math.log(x) - x - math.lgamma(k + 1)) for k in range(shape)
        )

    x_values = [0.001, 1.0, 7.0, 380.0, 420.0, 1e6]
    expected = {(x, 0.5): math.erf(math.sqrt(x)) for x in [0.0, *x_values]}
    expected |= {(x, float(a)): erlang_cdf(x, a) for x in x_values for a in (1, 6, 400)}
    rows = [(2 * x, shape, 2.0) for x, shape in expected]
    results = evaluate(
        spark, distributions.gamma_cdf, rows, "x double, shape double, scale double"
    )
    assert results == pytest.approx(list(expected.values()), abs=1e-9)


def test_normal_quantile(spark):
    probabilities = [1e-6, 0.01, 0.3, 0.5, 0.8, 0.999]
    results = evaluate(
        spark, distributions.normal_quantile, list(zip(probabilities)), "p double"
    )
    assert results == pytest.approx(
        list(map(statistics.NormalDist().inv_cdf, probabilities)), abs=5e-4
    )
