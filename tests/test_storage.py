from pathlib import Path
from types import SimpleNamespace
from unittest import mock

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, expr, raise_error, when

from cropclimate import errors
from cropclimate.sources.folders import TableCatalog
from cropclimate.sources.scratch import (
    prevent_large_broadcast,
    materialize,
    create_scratch_dir,
)
from cropclimate.sources.tables import Table
from tests.support import write_rows, get_physical_plan, stopped_before, collect_sorted


def ids(df):
    return [row[0] for row in collect_sorted(df, "id")]


def make_failing_df(spark):
    return spark.range(100).select(
        when(col("id") < 99, col("id")).otherwise(raise_error("boom")).alias("id")
    )


def test_failed_write_preserves_existing_table(spark, tmp_path):
    table = Table(spark, f"{tmp_path}/numbers")
    table.replace(spark.range(3), marks={"step": 1})
    with pytest.raises(Exception, match="boom"):
        table.replace(make_failing_df(spark), marks={"step": 2})
    with stopped_before("numbers"):
        table.append(spark.range(5), {"step": 2})
    assert (ids(table.read()), table.mark("step")) == ([0, 1, 2], 1)
    assert len(table.unused_folders()) == 2


def test_failed_first_write_does_not_create_table(spark, tmp_path):
    catalog = TableCatalog(spark, tmp_path)
    with stopped_before("numbers"):
        catalog.table("numbers").replace(spark.range(5))
    assert not catalog.has("numbers")
    with pytest.raises(errors.MissingTableError):
        catalog.read("numbers")


def test_plain_parquet_stays_readable_until_replaced(spark, tmp_path):
    catalog = TableCatalog(spark, tmp_path)
    spark.range(2).write.parquet(f"{tmp_path}/numbers")
    with stopped_before("numbers"):
        catalog.table("numbers").replace(spark.range(5, 6))
    assert ids(catalog.read("numbers")) == [0, 1]
    catalog.table("numbers").replace(spark.range(5, 6))
    assert ids(catalog.read("numbers")) == [5]


def test_reads_have_snapshot_isolation(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    snapshots = []
    for n in range(9):
        table.append(spark.range(n, n + 1))
        snapshots.append(table.read())
    assert [df.count() for df in snapshots] == list(range(1, 10))


def test_append_preserves_existing_files_and_validates_schema(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    original_files = table.replace(
        spark.range(2).selectExpr("id", "'a' AS tag")
    ).inputFiles()
    table.append(spark.range(1).selectExpr("'b' AS tag", "id"))
    stored_df = table.read()
    assert set(original_files) < set(stored_df.inputFiles())
    assert collect_sorted(stored_df) == [(0, "a"), (0, "b"), (1, "a")]
    with pytest.raises(errors.SchemaMismatchError):
        table.append(spark.range(1).selectExpr("id", "1 AS tag"))


def test_merges_rewrite_only_affected_partitions(spark, tmp_path):
    table = Table(spark, str(tmp_path), expr("id DIV 10"))
    table.replace(spark.range(0, 30, 5))
    unaffected_files = table.read({"0"}).inputFiles()
    table.merge(spark.range(15, 17), lambda df: df.distinct())
    table.replace_keys(spark.range(20, 31), spark.range(30, 31))
    assert ids(table.read()) == [0, 5, 10, 15, 16, 30]
    assert table.read({"0"}).inputFiles() == unaffected_files
    assert ids(table.read({"2"})) == []
    Table(spark, str(tmp_path)).compact()
    assert ids(table.read({"1"})) == [10, 15, 16]


def test_marks_survive_compaction_but_not_replacement(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    for n in range(3):
        table.append(spark.range(n, n + 1), {"batch": n})
    table.compact()
    assert len(table.read().inputFiles()) == 1
    assert (ids(table.read()), table.mark("batch")) == ([0, 1, 2], 2)
    table.replace(spark.range(1))
    assert table.mark("batch") is None


def test_replace_unless_empty(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    assert table.replace_unless_empty(spark.range(2))
    assert not table.replace_unless_empty(spark.range(0))
    assert ids(table.read()) == [0, 1]


def test_conflicting_concurrent_write_raises(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    concurrent_writer = Table(spark, str(tmp_path))
    table.replace(spark.range(1))

    def combine_with_concurrent_append(df):
        concurrent_writer.append(spark.range(7, 8))
        return df

    with pytest.raises(errors.ConcurrentWriteError):
        table.merge(spark.range(3, 4), combine_with_concurrent_append)
    assert ids(table.read()) == [0, 7]


def test_declared_columns_may_be_absent_unless_required(spark, tmp_path):
    raw = TableCatalog(
        spark, write_rows(tmp_path, "raw_crop_harvest", pa.table({"produto": ["Soja"]}))
    )
    assert collect_sorted(raw.read("raw_crop_harvest"), "produto", "uf") == [
        ("Soja", None)
    ]
    with pytest.raises(errors.SchemaMismatchError, match="uf string"):
        raw.require("raw_crop_harvest", ["produto", "uf"])


def test_materialize_writes_to_checkpoint_dir(spark):
    df = materialize(spark.range(3))
    checkpoint_uri = Path(spark.conf.get("spark.checkpoint.dir")).as_uri()
    assert ids(df) == [0, 1, 2]
    assert all(file.startswith(checkpoint_uri) for file in df.inputFiles())


@pytest.mark.parametrize(
    "keys, strategy", [(10, "BroadcastHashJoin"), (2_000_000, "SortMergeJoin")]
)
def test_high_row_count_prevents_broadcast_despite_small_file(spark, keys, strategy):
    keys_df = materialize(spark.range(keys).selectExpr("id % 10 AS id"))
    assert strategy in get_physical_plan(
        spark.range(10**9).join(prevent_large_broadcast(keys_df), "id", "anti")
    )


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    cluster_session = SimpleNamespace(
        conf=mock.Mock(**{"get.return_value": None}), sparkContext=context
    )
    with pytest.raises(errors.CropClimateError, match="spark.checkpoint.dir"):
        create_scratch_dir(cluster_session, "test")
