"""Training jobs: fit a model, save it to ``models/``, score with the saved copy, report metrics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from cropclimate.analytics.stations import station_directory
from cropclimate.models import (
    harvest_outlook,
    imputation,
    kriging,
    next_day_rain,
    regimes,
)
from cropclimate.models.linear import LinearModel
from cropclimate.plans.steps import publish_report, run_concurrently
from cropclimate.plans.views import RawViews
from cropclimate.sources.folders import TableCatalog
from cropclimate.sources.scratch import materialize


def _save_and_reload(
    target: TableCatalog, name: str, model: LinearModel
) -> LinearModel:
    """Save the model and return the copy reloaded from storage."""
    model_df = target.table(f"models/{name}").replace(model.to_rows(target.spark))
    return LinearModel.from_rows(model_df)


def forecast_yields(spark: SparkSession, raw_dir: str, target_dir: str) -> DataFrame:
    """Forecast yields for the test years and report the error against a naive baseline."""
    raw = RawViews(spark, raw_dir)
    target = TableCatalog(spark, target_dir)
    examples = materialize(
        harvest_outlook.build_forecast_examples(raw.fact, raw.seasons)
    )
    model = _save_and_reload(
        target, "yield_forecast", harvest_outlook.fit_forecast(examples)
    )
    forecasts = harvest_outlook.forecast_yields(examples, model)
    publish_report(target, "yield_forecast", harvest_outlook.forecast_errors(forecasts))
    return forecasts


def rate_failure_risk(spark: SparkSession, raw_dir: str, target_dir: str) -> DataFrame:
    """Predict harvest failure probabilities and report ROC AUC per split."""
    raw = RawViews(spark, raw_dir)
    target = TableCatalog(spark, target_dir)
    examples = materialize(harvest_outlook.build_risk_examples(raw.fact, raw.seasons))
    model = _save_and_reload(target, "failure_risk", harvest_outlook.fit_risk(examples))
    predictions = harvest_outlook.predict_failure_risk(examples, model)
    publish_report(target, "failure_risk", harvest_outlook.compute_roc_auc(predictions))
    return predictions


def complete_survey(spark: SparkSession, raw_dir: str, target_dir: str) -> DataFrame:
    """Write the farm survey with suppressed production imputed, and report the imputation error."""
    target = TableCatalog(spark, target_dir)
    imputed = imputation.impute_production(RawViews(spark, raw_dir).survey_annual)
    completed = target.table("survey_completed").replace(imputed)
    publish_report(target, "survey_completed", imputation.imputation_errors(completed))
    return completed


def forecast_wet_days(spark: SparkSession, raw_dir: str, target_dir: str) -> DataFrame:
    """Predict rain probability on test days and report Brier scores against a constant baseline."""
    raw = RawViews(spark, raw_dir)
    target = TableCatalog(spark, target_dir)
    examples = next_day_rain.build_rain_examples(raw.daily, raw.directory)
    model = target.table("models/next_day_rain").replace(
        next_day_rain.fit_rain_model(examples)
    )
    forecasts = target.table("next_day_rain").replace(
        next_day_rain.predict_rain_probability(examples, model)
    )
    publish_report(
        target, "next_day_rain", next_day_rain.brier_scores(forecasts, model)
    )
    return forecasts


def find_rainfall_regimes(
    spark: SparkSession, raw_dir: str, target_dir: str
) -> DataFrame:
    """Cluster stations into rainfall regimes and save each cluster's centroid and size."""
    profiles = materialize(regimes.seasonal_profiles(RawViews(spark, raw_dir).months))
    assignments = regimes.cluster_profiles(profiles)
    centroids = assignments.groupBy("regime", "centre").agg(
        count("*").alias("stations")
    )
    TableCatalog(spark, target_dir).table("models/rainfall_regimes").replace(centroids)
    return assignments.drop("centre")


def map_rainfall(
    spark: SparkSession,
    raw_dir: str,
    target_dir: str,
    extent: kriging.Extent | None = None,
) -> DataFrame:
    """Estimate monthly rainfall and its uncertainty by kriging, and report cross-validation errors.

    The grid covers ``extent``, which defaults to the bounding box of all listed stations.
    """
    raw = RawViews(spark, raw_dir)
    target = TableCatalog(spark, target_dir)
    directory = station_directory(raw.stations, with_altitude=True)
    observations = kriging.build_observations(raw.months, directory)

    def fit_and_save_variogram() -> tuple[DataFrame, kriging.Variogram]:
        support_neighbors = kriging.find_support_neighbors(observations)
        variogram = kriging.fit_variogram(observations, support_neighbors)
        model_df = target.table("models/variogram").replace(variogram.to_rows(spark))
        return support_neighbors, kriging.Variogram(**model_df.first().asDict())

    (support_neighbors, model), grid_neighbors = run_concurrently(
        spark,
        fit_and_save_variogram,
        lambda: kriging.find_grid_neighbors(observations, directory, extent),
    )
    surface = kriging.rainfall_surface(observations, grid_neighbors, model)
    errors = kriging.validation_errors(
        kriging.cross_validate(observations, support_neighbors, model)
    )
    saved_surface, _ = run_concurrently(
        spark,
        lambda: target.table("rainfall_surface").replace(surface),
        lambda: publish_report(target, "rainfall_surface", errors),
    )
    return saved_surface
