"""Tests for physical plan properties that determine query scalability."""

import re

import pytest

from cropclimate.operators import downloads, feeds, sheets, staging
from cropclimate.plans import ingest
from cropclimate.plans.views import RawViews
from cropclimate.queries.catalog import QUERIES
from tests.support import get_physical_plan

SHUFFLES = {
    "unrounded_yield_check": 0,
    "production_yoy": 2,
    "top_producing_states": 2,
    "crop_failure_years": 2,
    "rolling_rainfall": 3,
    "dry_spells": 3,
    "rainfall_extreme_indices": 3,
    "rainy_season_onset": 3,
    "soil_water_balance": 3,
}


@pytest.fixture(scope="module")
def small_dir(data_root):
    return str(data_root / "sf0.001")


@pytest.mark.parametrize("name", SHUFFLES)
def test_number_of_shuffles(spark, small_dir, name):
    plan = get_physical_plan(QUERIES[name](spark, small_dir))
    assert len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE)) == SHUFFLES[name]


def test_workbooks_are_reshaped_without_a_shuffle(spark, small_dir):
    workbooks = RawViews(spark, small_dir).read("crop_workbooks")
    for reshape in (
        sheets.harvest_rows,
        sheets.sheet_cells,
        sheets.subtotal_mismatches,
    ):
        assert "Exchange" not in get_physical_plan(reshape(workbooks))


def test_predicate_pushdown_and_column_pruning(spark, small_dir):
    raw = RawViews(spark, small_dir)
    production_plan = get_physical_plan(raw.production)
    assert "GreaterThan(producao_mil_ton,0.0)" in production_plan
    assert not re.search("produtividade_kg_ha|loaded_at", production_plan)
    assert "LessThanOrEqual(precip_mm,500.0)" in get_physical_plan(raw.daily)
    climate_plan = get_physical_plan(
        staging.stg_climate_by_state(raw.stations, raw.readings)
    )
    assert not re.search("dc_nome|loaded_at", climate_plan)


def test_each_body_is_parsed_once(spark, small_dir):
    assert (
        get_physical_plan(QUERIES["feed_schema_drift"](spark, small_dir)).count(
            "from_json"
        )
        == 3
    )


def test_latest_downloads_are_selected_without_aggregating_payloads(spark, small_dir):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    landing = RawViews(session, small_dir)
    verdicts = ingest.judge_feed(landing, feeds.READINGS)
    for df in (
        ingest.current_feed_rows(landing, verdicts, feeds.READINGS),
        ingest.current_workbook_rows(
            downloads.judge_workbooks(landing.read("crop_workbooks"))
        ),
    ):
        payload_nodes = re.findall(
            r"\) (\w+)\nInput .*\b(?:body|records|sheets)#", get_physical_plan(df)
        )
        assert payload_nodes.count("Exchange") == 1 and not any(
            "Aggregate" in node for node in payload_nodes
        )
