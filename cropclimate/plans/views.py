"""Raw tables and derived DataFrames shared across jobs and analyses."""

from functools import cached_property

from pyspark.sql import DataFrame

from cropclimate.analytics import rainfall
from cropclimate.analytics.stations import station_directory
from cropclimate.analytics.survey import build_annual_production
from cropclimate.functions.dates import GROWING_MONTHS
from cropclimate.operators.gold import production_measures
from cropclimate.operators.staging import stg_production
from cropclimate.sources.folders import TableCatalog


class RawViews(TableCatalog):
    """Catalog of the raw tables. All DataFrames are lazy: nothing is computed or written here."""

    @cached_property
    def harvest(self) -> DataFrame:
        """Raw harvest records."""
        return self.read("raw_crop_harvest")

    @cached_property
    def stations(self) -> DataFrame:
        """Raw station catalog records."""
        return self.read("raw_weather_station")

    @cached_property
    def readings(self) -> DataFrame:
        """Raw rainfall readings."""
        return self.read("raw_weather_measurement")

    @cached_property
    def survey(self) -> DataFrame:
        """Raw farm survey records."""
        return self.read("raw_ibge_pam")

    @cached_property
    def production(self) -> DataFrame:
        """Staged production data."""
        return stg_production(self.harvest)

    @cached_property
    def fact(self) -> DataFrame:
        """Key columns and measures of the production fact table."""
        return production_measures(self.production)

    @cached_property
    def survey_annual(self) -> DataFrame:
        """Staged annual production from the farm survey."""
        return build_annual_production(self.survey)

    @cached_property
    def directory(self) -> DataFrame:
        """Station directory with one cleaned row per station."""
        return station_directory(self.stations)

    @cached_property
    def daily(self) -> DataFrame:
        """Daily rainfall per station."""
        return rainfall.compute_daily_rainfall(self.readings)

    @cached_property
    def months(self) -> DataFrame:
        """Monthly rainfall per station, for complete months only."""
        return rainfall.get_complete_months(self.daily)

    @cached_property
    def seasons(self) -> DataFrame:
        """Growing-season rainfall per state and harvest year."""
        growing_season_daily = rainfall.compute_daily_rainfall(
            self.readings, GROWING_MONTHS
        )
        return rainfall.state_season_rainfall(growing_season_daily, self.directory)
