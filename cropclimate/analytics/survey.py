"""Stage the farm survey and reconcile it with the harvest series."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, struct, translate, when

from cropclimate.functions.crops import normalize_crop_name
from cropclimate.functions.numbers import finite
from cropclimate.functions.states import state_code_or_null, normalize_state_code
from cropclimate.operators.common import any_null
from cropclimate.operators.fuzzy import similar_texts
from cropclimate.operators.gold import FACT_KEY

SURVEY_SERIES_KEY = ("tabela", "produto_cod", "uf_cod")

# Maps each measure to its variable codes and required unit.
MEASURES = {
    "planted_area_ha": (("109", "2313"), "Hectares"),
    "harvested_area_ha": (("216",), "Hectares"),
    "production_ton": (("214",), "Toneladas"),
    "yield_kg_ha": (("112",), "Quilogramas por Hectare"),
}

# Characters that differ between the two sources, and their normalized forms for matching.
_ACCENTED_CHARS = "áàâãéêíóôõúüç-"
_UNACCENTED_CHARS = "aaaaeeiooouuc "


def _rejection_reason() -> Column:
    expected_unit = coalesce(
        *(
            when(col("variavel_cod").isin(*codes), unit)
            for codes, unit in MEASURES.values()
        )
    )
    return (
        when(any_null(*SURVEY_SERIES_KEY), "bad_key")
        .when(col("ano").isNull() | ~col("ano").rlike(r"^[0-9]{4}\z"), "bad_year")
        .when(expected_unit.isNull(), "bad_variable")
        .when(~expected_unit.eqNullSafe(col("unidade")), "bad_unit")
    )


def get_rejected_figures(survey: DataFrame) -> DataFrame:
    """Return the raw survey rows that fail staging validation, with a ``reason`` column."""
    return survey.withColumn("reason", _rejection_reason()).filter("reason IS NOT NULL")


def build_annual_production(survey: DataFrame) -> DataFrame:
    """Pivot to one typed row per product, state and year, with the latest value of each measure."""
    timestamped_value = struct("loaded_at", finite("valor").alias("valor"))
    latest_measures = [
        F.max(when(col("variavel_cod").isin(*codes), timestamped_value)).valor.alias(
            measure
        )
        for measure, (codes, _) in MEASURES.items()
    ]
    return (
        survey.filter(_rejection_reason().isNull())
        .withColumns(
            {
                "year": col("ano").try_cast("bigint"),
                "state_code": state_code_or_null(normalize_state_code("uf_nome")),
                "crop_name": normalize_crop_name("produto_nome"),
            }
        )
        .groupBy(*SURVEY_SERIES_KEY, "year")
        .agg(
            F.min("state_code").alias("state_code"),
            F.min("crop_name").alias("crop_name"),
            *latest_measures,
        )
    )


def compute_area_loss(annual: DataFrame) -> DataFrame:
    """Compute unharvested planted area per state and year, and the crop with the largest loss."""
    return (
        annual.filter(~any_null("state_code", "crop_name"))
        .filter("planted_area_ha > 0 AND harvested_area_ha >= 0")
        .groupBy("state_code", "year", "crop_name")
        .agg(
            count("*").alias("products"),
            F.sum("planted_area_ha").alias("planted"),
            expr("sum(greatest(planted_area_ha - harvested_area_ha, 0)) AS lost"),
        )
        .groupBy("state_code", "year")
        .agg(
            F.sum("products").alias("products"),
            F.sum("planted").alias("planted_area_ha"),
            F.sum("lost").alias("lost_area_ha"),
            expr("sum(lost) / sum(planted) AS lost_share"),
            expr(
                "min_by(crop_name, (-lost, crop_name)) FILTER (WHERE lost > 0) AS worst_crop"
            ),
            expr("max(lost) FILTER (WHERE lost > 0) AS worst_crop_lost_ha"),
        )
    )


def reconcile(fact: DataFrame, annual: DataFrame) -> DataFrame:
    """Reconcile harvest and survey production, preferring the harvest value for ``best_ton``.

    The status is 'agree' if the survey is within 10% of the harvest value. A single aggregation
    over the union of both sources sums the survey's products and replaces a full outer join.
    """
    status_sql = """CASE WHEN survey_ton IS NULL THEN 'harvest_only'
        WHEN harvest_ton IS NULL THEN 'survey_only'
        WHEN 10 * abs(survey_ton - harvest_ton) <= harvest_ton THEN 'agree' ELSE 'differ' END"""
    valid_survey = annual.filter(~any_null(*FACT_KEY)).filter("production_ton > 0")
    return (
        fact.selectExpr(
            *FACT_KEY, "production_ton AS harvest_ton", "NULL AS survey_ton"
        )
        .union(valid_survey.selectExpr(*FACT_KEY, "NULL", "production_ton"))
        .groupBy(*FACT_KEY)
        .agg(
            F.sum("harvest_ton").alias("harvest_ton"),
            F.sum("survey_ton").alias("survey_ton"),
        )
        .selectExpr(
            "*",
            "survey_ton / harvest_ton AS survey_ratio",
            f"{status_sql} AS status",
            "coalesce(harvest_ton, survey_ton) AS best_ton",
        )
    )


def match_crop_names(names: DataFrame) -> DataFrame:
    """Fuzzy-match each survey crop to the closest harvest crop within an edit distance of 2.

    Accents and hyphens are normalized before matching. ``names`` has one row per ``source``
    ('survey' or 'harvest') and ``crop_name``.
    """
    normalized_text = translate("crop_name", _ACCENTED_CHARS, _UNACCENTED_CHARS).alias(
        "text"
    )
    normalized_names = names.filter("crop_name != ''").select(
        "source", expr("crop_name AS id"), normalized_text
    )
    survey_crops = normalized_names.filter("source = 'survey'").drop("source")
    harvest_crops = normalized_names.filter("source = 'harvest'").drop("source")
    best_matches = (
        similar_texts(survey_crops, harvest_crops)
        .groupBy(col("left_id").alias("survey_name"))
        .agg(
            expr(
                "min_by(right_id, (distance, right_id != left_id, right_id)) AS harvest_name"
            ),
            F.min("distance").alias("distance"),
            count("*").alias("candidates"),
        )
    )
    all_survey_names = survey_crops.selectExpr("id AS survey_name")
    return all_survey_names.join(best_matches, "survey_name", "left").fillna(
        {"candidates": 0}
    )
