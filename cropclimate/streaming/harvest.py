"""Streaming aggregation of incoming harvest figures."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from cropclimate.analytics import revisions
from cropclimate.sources.folders import TableCatalog
from cropclimate.streaming.runner import Batch, Pace, run_stream


def track_national_estimates(
    spark: SparkSession, raw_dir: str, target_dir: str, pace: Pace = Pace()
) -> DataFrame:
    """Maintain ``national_estimates``: production per year and crop, using the latest figures.

    Withdrawn figures remain in ``current_figures`` as tombstones, so a late-arriving older row
    cannot restore them. Only the year partitions present in a batch are read and rewritten.
    """
    target = TableCatalog(spark, target_dir, pace.keep_versions)
    figures = target.table("current_figures", col("year"))
    totals = target.table("national_estimates", col("year"))

    def process_batch(batch: Batch) -> None:
        updates = revisions.get_figure_history(batch.rows)
        batch.merge_once(figures, updates, revisions.newest_figures)
        affected_years = totals.partitions_of(updates)
        totals.replace_partitions(
            affected_years,
            revisions.compute_national_totals(figures.read(affected_years)),
        )

    return run_stream(
        totals, TableCatalog(spark, raw_dir), "raw_crop_harvest", process_batch, pace
    )
