"""Station history (SCD Type 2), rebuilt from catalog snapshots."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lag, lead, max_by, min_by, struct

from cropclimate.functions.dates import MICROS_PER_HOUR, time_bucket
from cropclimate.operators.common import greatest_per_key

TRACKED_COLUMNS = (
    "sg_estado",
    "tp_estacao",
    "cd_situacao",
    "vl_latitude",
    "vl_longitude",
)


def _hourly_runs(listings: DataFrame, tracked_cols: Sequence[str]) -> DataFrame:
    """Group consecutive equal observations per station and hour into runs, by ``run_no``."""
    key_cols = ["cd_estacao", "fetched_at"]
    order_cols = ["response_id", "element_no"]
    snapshots = listings.select(
        *key_cols, *order_cols, struct(*tracked_cols).alias("seen")
    )
    observations = greatest_per_key(
        snapshots.filter("cd_estacao IS NOT NULL"), key_cols, order_cols
    )
    window = Window.partitionBy("cd_estacao", "hour").orderBy("fetched_at")
    return (
        observations.withColumn("hour", time_bucket("fetched_at", MICROS_PER_HOUR))
        .withColumns(
            {
                "before": lag("seen").over(window),
                "next_at": lead("fetched_at").over(window),
            }
        )
        .withColumn("run_no", expr("count_if(NOT seen <=> before)").over(window))
        .groupBy("cd_estacao", "hour", "run_no", "seen")
        .agg(
            F.min("fetched_at").alias("valid_from"),
            max_by("next_at", "fetched_at").alias("valid_to"),
            min_by("before", "fetched_at").alias("before"),
            count("*").alias("observations"),
        )
    )


def _hour_boundaries(runs: DataFrame) -> DataFrame:
    """Return the previous values, next timestamp and version offset for each station and hour."""
    window = Window.partitionBy("cd_estacao").orderBy("hour")
    cumulative_versions = expr("sum(runs - int(opening <=> hour_before))").over(window)
    return (
        runs.groupBy("cd_estacao", "hour")
        .agg(
            count("*").alias("runs"),
            F.min("valid_from").alias("first_at"),
            min_by("seen", "run_no").alias("opening"),
            max_by("seen", "run_no").alias("closing"),
        )
        .withColumns(
            {
                "hour_before": lag("closing").over(window),
                "next_hour_at": lead("first_at").over(window),
            }
        )
        .withColumn("earlier_versions", cumulative_versions - col("runs"))
        .select("cd_estacao", "hour", "hour_before", "next_hour_at", "earlier_versions")
    )


def _build_versions(listings: DataFrame, tracked_cols: Sequence[str]) -> DataFrame:
    """Collapse consecutive observations with equal tracked values into versions.

    A station may appear in any number of responses. To avoid skew, runs are computed per hour,
    and the station-level window processes only one summary row per hour.
    """
    runs = _hourly_runs(listings, tracked_cols)
    # Every run has a matching hour, but an inner join would add a null filter to one side only
    # and prevent Spark from reusing the computed runs for both sides.
    return (
        runs.join(_hour_boundaries(runs), ["cd_estacao", "hour"], "left")
        .groupBy(
            "cd_estacao", expr("int(earlier_versions + run_no) AS version_no"), "seen"
        )
        .agg(
            F.min("valid_from").alias("valid_from"),
            expr("max_by(coalesce(valid_to, next_hour_at), hour) AS valid_to"),
            expr("min_by(coalesce(before, hour_before), hour) AS before"),
            F.sum("observations").alias("observations"),
        )
    )


def station_history(listings: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of each station's state, type, status and position.

    ``listings`` are the station feed's records; timestamp ties go to the last one landed.
    ``valid_to`` is exclusive and null for the current version. A station's version stays open
    if it is missing from a snapshot.
    """
    return _build_versions(listings, TRACKED_COLUMNS).select(
        "cd_estacao", "version_no", "seen.*", "valid_from", "valid_to", "observations"
    )


def status_events(listings: DataFrame) -> DataFrame:
    """Return one 'listed' event per station and a 'changed' event for each status change."""
    return _build_versions(listings, ["cd_situacao"]).selectExpr(
        "cd_estacao",
        "valid_from AS changed_at",
        "if(version_no = 1, 'listed', 'changed') AS event_kind",
        "before.cd_situacao AS old_status",
        "seen.cd_situacao AS new_status",
    )
