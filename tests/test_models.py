"""Tests for model accuracy on held-out data and for target leakage."""

import math
import statistics
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, expr

from cropclimate.errors import ConvergenceError
from cropclimate.models import (
    harvest_outlook,
    homogeneity,
    imputation,
    kriging,
    next_day_rain,
    rain_extremes,
    regimes,
)
from cropclimate.models.linear import fit_logistic
from cropclimate.plans import training
from cropclimate.plans.views import RawViews
from cropclimate.queries import models
from cropclimate.queries.duckdb_sql import load_statement
from cropclimate.sources.folders import TableCatalog
from cropclimate.sources.scratch import materialize
from tests.support import (
    assert_tables_equal,
    run_duckdb_query,
    write_all_tables,
    collect_sorted,
)

KEY = ["year", "state_code", "crop_name"]


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def sample(spark, sample_dir):
    return RawViews(spark, sample_dir)


def exact(name, data_dir) -> pd.DataFrame:
    return run_duckdb_query(load_statement(name), data_dir).to_pandas(
        date_as_object=False
    )


def report(spark, output_dir: Path, name: str) -> pd.DataFrame:
    return TableCatalog(spark, output_dir).report(name).read().toPandas()


def test_state_year_effects_match_dense_least_squares(spark, data):
    actual = models.yield_state_year_effects(spark, data).toPandas()
    assert len(actual) == len(exact("exact_yields", data).merge(exact("states", data)))
    for _, crop in actual.groupby("crop_name"):
        design = pd.get_dummies(
            crop[["state_code", "year"]].astype(str), dtype=float
        ).to_numpy()
        fitted = design @ np.linalg.lstsq(design, np.log(crop.yield_ton_per_ha))[0]
        assert np.allclose(crop.expected_yield, np.exp(fitted), rtol=1e-9)
        assert np.allclose(
            crop.local_ratio * crop.expected_yield, crop.yield_ton_per_ha
        )


def test_yield_forecast(spark, data, tmp_path):
    actual = (
        training.forecast_yields(spark, data, str(tmp_path)).toPandas().sort_values(KEY)
    )
    yields = exact("exact_yields", data).sort_values(KEY)
    history = (
        yields.query("year <= 2022")
        .groupby(KEY[1:])
        .yield_ton_per_ha.agg(["size", "last"])
    )
    expected = (
        yields.query("year in (2023, 2024)").join(history, KEY[1:]).query("size >= 5")
    )
    assert actual[KEY].values.tolist() == expected[KEY].values.tolist()
    assert np.allclose(actual.naive_yield, expected["last"])
    assert np.isfinite(np.log(actual.predicted_yield)).all()
    metrics = report(spark, tmp_path, "yield_forecast").iloc[0]
    assert metrics.model_error == pytest.approx(
        np.log(actual.predicted_yield / actual.actual_yield).abs().mean()
    )
    assert len(actual) < 200 or metrics.model_error < 0.8 * metrics.naive_error


def test_yield_forecast_does_not_leak_future_harvests(sample):
    seasons = materialize(sample.seasons)

    def run_forecast(fact):
        examples = materialize(harvest_outlook.build_forecast_examples(fact, seasons))
        predictions = harvest_outlook.forecast_yields(
            examples, harvest_outlook.fit_forecast(examples)
        )
        return predictions.where("year = 2024").drop("actual_yield").toArrow()

    tripled = expr("if(year > 2022, 3 * production_ton, production_ton)")
    perturbed = sample.fact.where("year != 2023").withColumn("production_ton", tripled)
    assert_tables_equal(run_forecast(perturbed), run_forecast(sample.fact))


def test_failure_risk(spark, data, tmp_path):
    actual = (
        training.rate_failure_risk(spark, data, str(tmp_path))
        .toPandas()
        .sort_values(KEY)
    )
    seasons = exact("state_season_rainfall", data).dropna(subset="rain_ratio")
    expected = exact("crop_failure_years", data).merge(seasons).sort_values(KEY)
    columns = [*KEY, "is_failure"]
    assert actual[columns].values.tolist() == expected[columns].values.tolist()
    assert actual.failure_probability.between(0, 1).all()
    for metrics in (
        report(spark, tmp_path, "failure_risk").query("failures >= 30").itertuples()
    ):
        by_outcome = (
            actual[actual.split == metrics.split]
            .groupby("is_failure")
            .failure_probability
        )
        pos_scores, neg_scores = (
            by_outcome.get_group(outcome).to_numpy() for outcome in (True, False)
        )
        assert metrics.auc == pytest.approx(
            (np.sign(pos_scores[:, None] - neg_scores).mean() + 1) / 2, abs=1e-3
        )
        assert metrics.auc > 0.7


def test_risk_features_have_no_target_leakage(sample):
    seasons = materialize(sample.seasons)

    def build_features(fact):
        examples = harvest_outlook.build_risk_examples(fact, seasons)
        return examples.where("year <= 2023").drop("is_failure").toArrow()

    halved = expr("if(year >= 2023, production_ton / 2, production_ton)")
    assert_tables_equal(
        build_features(sample.fact.withColumn("production_ton", halved)),
        build_features(sample.fact),
    )


@pytest.mark.parametrize(
    "outcomes, probability", [([], 0.5), ([True], 1.0), ([False, False], 0.0)]
)
def test_logistic_falls_back_to_base_rate_without_both_classes(
    spark, outcomes, probability
):
    examples = spark.createDataFrame(
        [(1.0, outcome) for outcome in outcomes], "x double, failed boolean"
    )
    model = fit_logistic(examples, ["x"], col("failed"))
    reloaded = model.from_rows(materialize(model.to_rows(spark)))
    assert collect_sorted(spark.range(1).select(reloaded.probability())) == [
        (probability,)
    ]


@pytest.mark.parametrize("first_year", [2018, 2017, 2000])
def test_forecasts_single_series_without_rainfall_data(spark, tmp_path, first_year):
    harvest = [
        ("Soja", f"{year}/{year % 100:02d}", "MT", 1.0, None, 3.0 + year % 3 / 10)
        for year in range(first_year, 2025)
    ]
    data_dir = write_all_tables(tmp_path / "raw", raw_crop_harvest=harvest)
    forecasts = training.forecast_yields(spark, data_dir, str(tmp_path))
    assert (
        collect_sorted(forecasts, "predicted_yield")
        == [(pytest.approx(3.1, abs=0.25),)] * 2
    )


def test_imputation(spark, data, tmp_path):
    actual = training.complete_survey(spark, data, str(tmp_path)).toPandas()
    staged = exact("survey_annual_production", data)
    assert len(actual) == len(
        staged.query("harvested_area_ha > 0 or planted_area_ha > 0")
    )
    assert np.isfinite(actual.estimated_ton).all() and (actual.estimated_ton >= 0).all()
    assert actual.filled_ton.equals(
        actual.production_ton.where(~actual.is_imputed, actual.estimated_ton)
    )
    observed = actual.query("production_ton > 0").eval(
        "rate = production_ton / area_ha"
    )
    median_yield = observed.groupby(["tabela", "produto_cod"]).rate.transform("median")
    model_error = (observed.estimated_ton / observed.production_ton - 1).abs().median()
    if len(observed) >= 1000:
        assert model_error < 0.8 * (median_yield / observed.rate - 1).abs().median()
        assert report(spark, tmp_path, "survey_completed").model_error[
            0
        ] == pytest.approx(model_error, rel=0.01)


def test_imputation_has_no_target_leakage(spark):
    schema = (
        "tabela string, produto_cod string, uf_cod string, year long,"
        " harvested_area_ha double, planted_area_ha double, production_ton double"
    )

    def estimate(target_ton):
        rows = [
            ("t", product, "51", year, 10.0, None, 20.0 + year)
            for product in "ab"
            for year in (1, 2, 4)
        ]
        rows += [
            ("t", "b", "51", 3, 10.0, None, 15.0),
            ("t", "a", "51", 3, 10.0, None, target_ton),
        ]
        imputed = imputation.impute_production(spark.createDataFrame(rows, schema))
        return imputed.where("produto_cod = 'a' AND year = 3").first().estimated_ton

    assert estimate(None) == estimate(1e6) < 21


def test_next_day_rain(spark, data, tmp_path):
    actual = training.forecast_wet_days(spark, data, str(tmp_path)).toPandas()
    daily = exact("station_daily_rainfall", data).eval("is_wet = rain_mm >= 1")
    lagged = daily.assign(rain_date=daily.rain_date + pd.Timedelta(days=1))
    expected = daily.query("rain_date >= '2024'").merge(
        lagged, on=["cd_estacao", "rain_date"]
    )
    assert (len(actual), actual.is_wet.sum(), actual.was_wet.sum()) == (
        len(expected),
        expected.is_wet_x.sum(),
        expected.is_wet_y.sum(),
    )
    assert actual.wet_probability.between(0, 1).all()
    base_rate = daily.query("rain_date < '2024'").is_wet.mean()
    metrics = report(spark, tmp_path, "next_day_rain").iloc[0]
    assert metrics.constant_error == pytest.approx(
        ((base_rate - actual.is_wet) ** 2).mean()
    )
    assert metrics.model_error == pytest.approx(
        ((actual.wet_probability - actual.is_wet) ** 2).mean()
    )
    assert metrics.model_error < 0.85 * metrics.constant_error


def test_rain_forecast_has_no_target_leakage(sample):
    def run_forecast(daily):
        examples = next_day_rain.build_rain_examples(daily, sample.directory)
        predictions = next_day_rain.predict_rain_probability(
            examples, materialize(next_day_rain.fit_rain_model(examples))
        )
        return predictions.where("rain_date <= '2024-03-01'").drop("is_wet").toArrow()

    perturbed = sample.daily.withColumn(
        "rain_mm", expr("if(rain_date >= '2024-03-01', 99, rain_mm)")
    )
    assert_tables_equal(run_forecast(perturbed), run_forecast(sample.daily))


def test_regime_clustering(spark, data, tmp_path):
    assignments = training.find_rainfall_regimes(spark, data, str(tmp_path))
    actual = assignments.toPandas().set_index("cd_estacao").sort_index()
    monthly = exact("station_monthly_rainfall", data)
    means = monthly.pivot_table(
        "month_mm", "cd_estacao", monthly.month_start.dt.month
    ).dropna()
    profiles = means.div(means.sum(axis=1), axis=0).dropna()
    assert list(actual.index) == list(profiles.index)
    assert set(actual.regime) == set(range(5))
    centroids = profiles.groupby(actual.regime).mean().to_numpy()
    distances = np.linalg.norm(profiles.to_numpy()[:, None] - centroids, axis=2)
    assert np.allclose(
        actual.centre_distance, distances[range(len(actual)), actual.regime]
    )
    assert (distances.argmin(axis=1) == actual.regime).mean() >= 0.98
    wettest_quarters = profiles.to_numpy().reshape(-1, 4, 3).sum(axis=2).argmax(axis=1)
    baseline_sse = (
        ((profiles - profiles.groupby(wettest_quarters).transform("mean")) ** 2)
        .to_numpy()
        .sum()
    )
    assert (actual.centre_distance**2).sum() <= baseline_sse
    saved_model = TableCatalog(spark, tmp_path).read("models/rainfall_regimes")
    assert (
        dict(collect_sorted(saved_model, "regime", "stations"))
        == actual.regime.value_counts().to_dict()
    )


@pytest.mark.parametrize("distinct", [1, 3, 5, 40])
def test_regimes_do_not_depend_on_partitioning(spark, distinct):
    shares = (
        np.random.default_rng(distinct).dirichlet([50] * 3 + [1] * 9, distinct).tolist()
    )
    rows = [(str(i), 1.0, shares[min(i, distinct - 1)]) for i in range(60)]
    profiles = spark.createDataFrame(
        rows, "cd_estacao string, annual_mm double, profile array<double>"
    )
    repartitioned = [materialize(profiles.repartition(n)) for n in (1, 7)]
    first, second = (
        collect_sorted(regimes.cluster_profiles(df), "cd_estacao", "regime")
        for df in repartitioned
    )
    assert first == second
    assert {regime for _, regime in first} == set(range(min(distinct, 5)))


def test_standardized_precipitation_index(spark, data):
    actual = models.standardized_precipitation_index(spark, data).toPandas()
    monthly = (
        exact("station_monthly_rainfall", data)
        .dropna(subset="month_mm")
        .merge(exact("station_directory", data))
    )
    expected_count = 0
    groups = monthly.groupby(["state_code", monthly.month_start.dt.month]).month_mm
    for (state, month), group in groups:
        positive = group[group > 0]
        log_mean_diff = (
            math.log(positive.mean()) - np.log(positive).mean()
            if len(positive) >= 5
            else 0
        )
        if log_mean_diff <= 0.001:
            continue
        expected_count += len(group)
        shape = (1 + math.sqrt(1 + 4 * log_mean_diff / 3)) / (4 * log_mean_diff)
        group_rows = actual[
            (actual.state_code == state)
            & (pd.to_datetime(actual.month_start).dt.month == month)
        ]
        row = group_rows.iloc[0]
        assert (row.gamma_shape, row.gamma_scale_mm) == pytest.approx(
            (shape, positive.mean() / shape)
        )
        x = row.month_mm / row.gamma_scale_mm + np.geomspace(1e-12, 2000, 100_000)
        density = np.exp((shape - 1) * np.log(x) - x - math.lgamma(shape))
        upper_tail = np.trapezoid(density, x) if row.month_mm else 1
        assert row.probability == pytest.approx(
            1 - upper_tail * len(positive) / len(group), abs=1e-6
        )
    assert len(actual) == expected_count
    quantiles = actual.probability.clip(1e-9, 1 - 1e-9).map(
        statistics.NormalDist().inv_cdf
    )
    assert np.allclose(actual.spi, quantiles.clip(-3, 3), atol=0.001)


def month_starts(count):
    return pd.date_range("2020-01-01", periods=count, freq="MS").date


def test_droughts_end_at_wet_or_missing_month(spark):
    values = [-0.5, -1.5, 0.0, -0.9, -0.9, None, -1.0, 0.5, 0.5, 0.5, 0.5, -2.0, -0.25]
    months = month_starts(len(values))
    rows = [
        ("A", "MT", month, spi) for month, spi in zip(months, values) if spi is not None
    ]
    monthly_spi = spark.createDataFrame(
        rows, ["cd_estacao", "state_code", "month_start", "spi"]
    )
    assert collect_sorted(
        rain_extremes.drought_events(monthly_spi).drop("cd_estacao", "state_code")
    ) == [
        (months[0], months[1], 2, -1.5, 2.0),
        (months[6], months[6], 1, -1.0, 1.0),
        (months[11], months[12], 2, -2.0, 2.25),
    ]


def test_detects_break_point_for_gauge_with_mean_shift(spark):
    rng = np.random.default_rng(8)
    months = month_starts(60)
    amounts = rng.uniform(60, 300, 60) + rng.normal(0, 8, (30, 60))
    amounts[0, 36:] -= 40
    rows = [
        (gauge, months[i], float(amount))
        for (gauge, i), amount in np.ndenumerate(amounts)
    ]
    directory = spark.range(30).selectExpr("id AS cd_estacao", "'MT' AS state_code")
    monthly = spark.createDataFrame(rows, ["cd_estacao", "month_start", "month_mm"])
    shifted, *stable = sorted(
        homogeneity.detect_break_points(monthly, directory).collect()
    )
    assert (shifted.break_month, shifted.shift_mm) == (
        months[36],
        pytest.approx(-40, abs=5),
    )
    assert shifted.p_value < 1e-6 < min(gauge.p_value for gauge in stable)


def test_kriging_recovers_synthetic_field(spark):
    rng = np.random.default_rng(6)

    def simulate_rainfall(latitude, longitude, altitude_m, month):
        return (
            150
            + 50 * np.sin(latitude / 2 + month) * np.cos(longitude / 2)
            + 0.04 * altitude_m
        )

    coords = rng.uniform((-20, -55, 0), (-12, -47, 1000), (300, 3))
    stations = pd.DataFrame(coords, columns=["latitude", "longitude", "altitude_m"])
    stations["cd_estacao"] = stations.index
    monthly = pd.concat(
        stations[["cd_estacao"]]
        .assign(
            month_start=pd.Timestamp(2024, month, 1).date(),
            month_mm=simulate_rainfall(*coords.T, month)
            + rng.normal(0, 3, len(coords)),
        )
        .sample(frac=0.9, random_state=month)
        for month in (1, 2, 3)
    )
    directory = spark.createDataFrame(stations)
    observed = kriging.build_observations(spark.createDataFrame(monthly), directory)
    neighbors = kriging.find_support_neighbors(observed)
    model = kriging.fit_variogram(observed, neighbors)
    assert model.effect_per_km_altitude * monthly.month_mm.std() == pytest.approx(
        40, rel=0.25
    )
    metrics = kriging.validation_errors(
        kriging.cross_validate(observed, neighbors, model)
    ).first()
    assert metrics.model_error < 0.25 * metrics.month_mean_error
    assert metrics.interval_coverage > 0.9
    grid = kriging.find_grid_neighbors(
        observed, directory, kriging.Extent(-23, -58, -9, -44)
    )
    surface = kriging.rainfall_surface(observed, grid, model).toPandas()
    assert surface.groupby(["lat_index", "lon_index"]).size().eq(3).all()
    near = surface.query("nearest_km < 20")
    far = surface.query("nearest_km > 200")
    ground_truth = simulate_rainfall(
        near.lat_index / 2,
        near.lon_index / 2,
        500,
        pd.to_datetime(near.month_start).dt.month,
    )
    assert near.rain_mm.corr(ground_truth) > 0.85
    assert far.rain_sd_mm.mean() > 2 * near.rain_sd_mm.mean()


def test_rainfall_map_is_complete(spark, data, tmp_path):
    surface = training.map_rainfall(spark, data, str(tmp_path)).toPandas()
    assert (
        len(surface)
        and not surface.duplicated(["lat_index", "lon_index", "month_start"]).any()
    )
    assert (surface[["rain_mm", "rain_sd_mm"]] >= 0).all(axis=None)
    metrics = report(spark, tmp_path, "rainfall_surface").iloc[0]
    assert (
        metrics.held_out_rows < 1000 or metrics.model_error < metrics.month_mean_error
    )


def test_rainfall_map_keeps_coverage_and_neighbor_count_when_stations_close(spark):
    # Two groups of 14 stations, 1,600 km apart; the western one closes after 2023.
    directory = spark.range(28).selectExpr(
        "id AS cd_estacao",
        "-15D + id % 2 AS latitude",
        "if(id < 14, -60, -48) + id DIV 2 * 0.5D AS longitude",
        "100D AS altitude_m",
    )
    monthly = directory.selectExpr(
        "cd_estacao", "explode(array(2023, 2024)) AS year"
    ).selectExpr(
        "cd_estacao",
        "make_date(year, 1, 1) AS month_start",
        "100D + cd_estacao AS month_mm",
    )
    observed = kriging.build_observations(
        monthly.where("cd_estacao >= 14 OR month_start < '2024'"), directory
    )
    grid = kriging.find_grid_neighbors(observed, directory)
    surface = kriging.rainfall_surface(observed, grid, kriging.Variogram()).toPandas()
    assert len(surface) == 2 * 3 * 38 and surface.nearest_km.max() > 1_500
    assert set(surface.supports_used) == {kriging.NEIGHBORS}


def test_regime_clustering_raises_on_non_convergence(spark, monkeypatch):
    monkeypatch.setattr(regimes, "_MAX_PASSES", 1)
    shares = np.random.default_rng(1).dirichlet(np.ones(12), 50).tolist()
    with pytest.raises(ConvergenceError):
        regimes.cluster_profiles(
            spark.createDataFrame(zip(shares), "profile array<double>")
        )
