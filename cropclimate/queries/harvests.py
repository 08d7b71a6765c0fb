"""Queries on harvests and the farm survey."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cropclimate.analytics import audits, crop_weather, harvests, revisions, survey
from cropclimate.plans import marts
from cropclimate.plans.views import RawViews
from cropclimate.sources.scratch import materialize, create_scratch_dir


def production_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up totals and yield per decade by state, region and country, per crop and overall."""
    return harvests.build_production_rollup(RawViews(spark, data_dir).fact)


def top_producing_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five producing states per crop and year."""
    return harvests.top_producing_states(RawViews(spark, data_dir).fact)


def production_growth_decomposition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose year-over-year production changes into area and yield effects."""
    return harvests.decompose_growth(RawViews(spark, data_dir).fact)


def crop_failure_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each yield with the previous five years and flag crop failures and record highs."""
    return harvests.crop_failure_years(RawViews(spark, data_dir).fact)


def second_crop_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each harvest from the first, second and third planting."""
    return harvests.compute_planting_shares(RawViews(spark, data_dir).harvest)


def state_crop_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each state's dominant crop, crop diversity and annual shift in cropland."""
    return harvests.state_crop_mix(RawViews(spark, data_dir).fact)


def yield_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each state's potential production at the yield of the top-performing states."""
    return harvests.compute_yield_gap(RawViews(spark, data_dir).fact)


def harvest_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure revisions to production figures between their first and latest load."""
    return revisions.compute_harvest_revisions(RawViews(spark, data_dir).harvest)


def production_vintages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute national production per crop and year as of each quarter's loads."""
    return revisions.production_vintages(RawViews(spark, data_dir).harvest)


def survey_annual_production(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the farm survey as one typed row per product, state and year."""
    return marts.stage_survey(spark, data_dir, create_scratch_dir(spark, "staging"))


def survey_area_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the area planted but not harvested per state and year."""
    return survey.compute_area_loss(RawViews(spark, data_dir).survey_annual)


def survey_harvest_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile production from the harvest series and the farm survey into a best estimate."""
    raw = RawViews(spark, data_dir)
    return survey.reconcile(raw.fact, raw.survey_annual)


def crop_name_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuzzy-match each farm-survey crop name to the closest harvest crop name."""
    raw = RawViews(spark, data_dir)
    labels = audits.audit_crop_names(raw.harvest, raw.survey)
    name_counts = labels.groupBy("source", "crop_name").agg(
        F.sum("row_count").alias("row_count")
    )
    return survey.match_crop_names(materialize(name_counts))


def production_climate_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each harvest to its state's climate fact and growing-season rainfall."""
    return marts.build_climate_panel(spark, data_dir, create_scratch_dir(spark, "gold"))


def rainfall_yield_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the sensitivity of each crop's yield to growing-season rainfall."""
    raw = RawViews(spark, data_dir)
    return crop_weather.compute_yield_sensitivity(raw.fact, raw.seasons)


def drought_exposed_production(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each crop's production and tonnes lost in drought-affected states."""
    raw = RawViews(spark, data_dir)
    return crop_weather.compute_drought_exposure(raw.fact, raw.seasons)
