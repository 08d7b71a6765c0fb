"""Shared job helpers for concurrency, quarantining and reporting."""

import logging
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from cropclimate.errors import RejectedInputError
from cropclimate.sources.folders import TableCatalog

logger = logging.getLogger("cropclimate")

_PAYLOAD_COLUMNS = ("body", "sheets")
_LOGGED_REPORT_ROWS = 20


@contextmanager
def meanwhile(spark: SparkSession, *steps: Callable[[], Any]) -> Iterator[list[Future]]:
    """Run independent steps as background Spark jobs and wait for them when the block exits.

    On failure, all steps finish before the error is raised, so no write is left running.
    """
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
        yield futures
    for future in futures:
        future.result()


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps as concurrent Spark jobs and return their results in order."""
    with meanwhile(spark, *steps) as futures:
        return [future.result() for future in futures]


def fail_on_rejected(name: str, rejected: DataFrame) -> None:
    """Raise ``RejectedInputError`` if the named input has any rejected rows."""
    if sample_row := rejected.drop(*_PAYLOAD_COLUMNS).first():
        raise RejectedInputError(f"rejected in {name}: {sample_row.asDict()}")


@contextmanager
def quarantining(
    folder: TableCatalog, name: str, rejected: DataFrame, strict: bool = False
) -> Iterator[None]:
    """Overwrite the named quarantine table while the block performs the job's main write.

    With ``strict``, any rejected row fails the job instead, before anything is written.
    """
    if strict:
        fail_on_rejected(name, rejected)
    with meanwhile(folder.spark, lambda: folder.quarantine(name).replace(rejected)):
        yield


def publish_report(folder: TableCatalog, name: str, df: DataFrame) -> DataFrame:
    """Write a report alongside the tables it describes, log its first rows and return it."""
    table = folder.report(name)
    report = table.replace(df)
    if logger.isEnabledFor(logging.INFO):
        preview = "".join(
            f"\n  {row.asDict()}" for row in report.take(_LOGGED_REPORT_ROWS)
        )
        logger.info("report %s begins:%s", table.path, preview)
    return report
