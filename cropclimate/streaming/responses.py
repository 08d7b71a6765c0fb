"""Streaming jobs over landed responses. Rejected ones are quarantined without failing the job."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import pmod, xxhash64

from cropclimate.operators import feeds, history
from cropclimate.operators.common import salted_join
from cropclimate.plans.steps import run_concurrently
from cropclimate.sources.folders import TableCatalog, repartition_downloads
from cropclimate.sources.scratch import cached
from cropclimate.streaming.runner import Batch, Pace, run_stream

_STATION_BUCKETS = 32


def ingest_readings(
    spark: SparkSession, landing_dir: str, target_dir: str, pace: Pace = Pace()
) -> DataFrame:
    """Append the readings from every valid response to ``streamed_readings`` exactly once."""
    target = TableCatalog(spark, target_dir, pace.keep_versions)
    feed = feeds.READINGS
    readings = target.table("streamed_readings")
    quarantine = target.quarantine("streamed_readings")

    def process_batch(batch: Batch) -> None:
        with cached(
            feeds.judge_responses(repartition_downloads(batch.rows), feed)
        ) as validated:
            run_concurrently(
                spark,
                lambda: batch.append_once(
                    readings, feeds.parse_feed_records(validated, feed)
                ),
                lambda: batch.append_once(
                    quarantine, feeds.rejected_responses(validated)
                ),
            )

    return run_stream(
        readings,
        TableCatalog(spark, landing_dir),
        feed.landing_table,
        process_batch,
        pace,
    )


def publish_station_changes(
    spark: SparkSession, landing_dir: str, target_dir: str, pace: Pace = Pace()
) -> DataFrame:
    """Maintain ``station_events``: one event per newly listed station or status change.

    A late response can add, move or cancel events, so the events of each station in a batch are
    recomputed from its stored observations. Both tables are bucketed by station, and only the
    buckets of the batch's stations are read and rewritten.
    """
    target = TableCatalog(spark, target_dir, pace.keep_versions)
    feed = feeds.STATIONS
    bucket = pmod(xxhash64("cd_estacao"), _STATION_BUCKETS)
    events = target.table("station_events", bucket)
    observations = target.table("state/station_sightings", bucket)
    quarantine = target.quarantine("station_events")

    def process_batch(batch: Batch) -> None:
        with cached(feeds.judge_responses(batch.rows, feed)) as validated:
            new_observations = (
                feeds.parse_feed_records(validated, feed)
                .filter("cd_estacao IS NOT NULL")
                .select(
                    "cd_estacao",
                    "fetched_at",
                    "response_id",
                    "element_no",
                    "cd_situacao",
                )
            )
            run_concurrently(
                spark,
                lambda: batch.append_once(observations, new_observations),
                lambda: batch.append_once(
                    quarantine, feeds.rejected_responses(validated)
                ),
            )
            station_keys = batch.materialize(
                new_observations.select("cd_estacao").distinct()
            )
        bucket_observations = observations.read(
            observations.partitions_of(station_keys)
        )
        station_history = batch.materialize(
            salted_join(bucket_observations, station_keys, "cd_estacao")
        )
        events.replace_keys(station_keys, history.status_events(station_history))

    return run_stream(
        events,
        TableCatalog(spark, landing_dir),
        feed.landing_table,
        process_batch,
        pace,
    )
