import shutil
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructType

from lendmart.folders import Folder, ScratchFolder, materialize
from lendmart.sources.tables import DELETED, KeyedTable, Table
from lendmart.sources.versions import COMPACTED, PASSING, ConcurrentWriteError
from tests.support import collect_rows

SCHEMA = StructType().add("key", LongType()).add("value", StringType())


@pytest.fixture
def folder(spark, tmp_path):
    return Folder(spark, str(tmp_path / "a table, oddly named"))


@pytest.fixture
def rows(spark):
    return lambda *values: spark.createDataFrame(values, SCHEMA)


def test_new_table_is_empty_and_enforces_schema(folder):
    table = Table(folder, SCHEMA)
    table.create()
    assert table.read().schema == SCHEMA and table.read().isEmpty()
    with pytest.raises(ValueError, match="other columns"):
        Table(folder, SCHEMA[:1]).create()


def test_replace_overwrites_rows_with_snapshot_isolation(folder, rows):
    table = Table(folder, SCHEMA)
    table.replace(rows((1, "a")))
    table.append(rows((2, "b")))
    snapshot_df = table.read()
    table.replace(snapshot_df.filter("key = 2"))
    assert collect_rows(table.read()) == [(2, "b")]
    assert collect_rows(snapshot_df) == [(1, "a"), (2, "b")]
    obsolete_names = [Path(path).name for path in table.versions.obsolete_paths()]
    assert obsolete_names == ["version=1", "version=2"]


def test_failed_write_is_not_visible_and_can_be_retried(folder, rows):
    table = Table(folder, SCHEMA)
    table.replace(rows((1, "a")))
    with pytest.raises(PySparkException):
        table.replace(
            rows((2, "b"), (3, "c")).filter("assert_true(key = 2) IS NULL"), "load"
        )
    assert collect_rows(table.read()) == [(1, "a")]
    table.replace(rows((4, "d")), "load")
    assert collect_rows(table.read()) == [(4, "d")]


def test_tagged_writes_are_idempotent(folder, rows):
    table = Table(folder, SCHEMA)
    table.append(rows((1, "a")), "batch-1")
    assert collect_rows(table.append(rows((2, "b")), "batch-1")) == [(1, "a")]
    assert collect_rows(table.read()) == [(1, "a")]
    with pytest.raises(ValueError, match="letters"):
        table.append(rows(), "../elsewhere")


def test_defaults_fill_missing_columns_but_not_explicit_nulls(folder, rows):
    table = Table(folder, SCHEMA)
    defaults = {"value": F.lit("default")}
    table.append(rows((1, None)).select("value", "key"), defaults=defaults)
    table.append(rows((2, None)).select("key"), defaults=defaults)
    table.append(rows((3, "x")).select("value"))
    with pytest.raises(ValueError, match="valeu"):
        table.append(rows((4, "y")).toDF("key", "valeu"))
    assert collect_rows(table.read()) == [(None, "x"), (1, None), (2, "default")]


@pytest.mark.parametrize("max_versions", [2, 100])
def test_upserts_and_deletes_apply_with_or_without_compaction(
    folder, rows, max_versions
):
    table = KeyedTable(folder, SCHEMA, ["key"], max_versions)
    table.upsert(rows((1, "z"), (2, "z"), (3, "z"), (None, "z")), "a")
    table.upsert(
        rows((1, "b"), (2, "b"), (None, "b")).withColumn(DELETED, F.expr("key = 2")),
        "b",
    )
    table.upsert(rows((3, "c")).withColumn(DELETED, F.lit(True)), "c")
    table.upsert(rows((3, "back")), "d")
    assert collect_rows(table.read()) == [(None, "b"), (1, "b"), (3, "back")]
    lookup_keys_df = rows((None, ""), (2, ""), (3, ""), (3, "")).select("key")
    assert collect_rows(table.lookup(lookup_keys_df)) == [(None, "b"), (3, "back")]
    assert table.tags() == ["a", "b", "c", "d"]
    assert len(table.versions.live()) <= max_versions


def test_table_remains_usable_after_removing_obsolete_paths(
    spark, folder, rows, tmp_path
):
    table = KeyedTable(folder, SCHEMA, ["key"], max_versions=3)
    for batch_id in range(5):
        table.upsert(
            rows((batch_id % 3, str(batch_id))),
            f"{PASSING * (batch_id != 1)}batch-{batch_id}",
        )
    obsolete_names = [
        Path(path).name for path in table.versions.obsolete_paths(remembered=3)
    ]
    shutil.copytree(
        folder.path,
        tmp_path / "expired",
        ignore=shutil.ignore_patterns(*obsolete_names),
    )

    vacuumed_table = KeyedTable(Folder(spark, tmp_path / "expired"), SCHEMA, ["key"])
    assert vacuumed_table.tags() == ["batch-1", "~batch-3", "~batch-4"]
    vacuumed_table.upsert(rows((9, "new")))
    assert collect_rows(vacuumed_table.read()) == [
        (0, "3"),
        (1, "4"),
        (2, "2"),
        (9, "new"),
    ]


def test_compaction_avoids_rewriting_large_old_versions(spark, folder):
    table = Table(folder, SCHEMA, max_versions=5)
    num_batches = 30
    for _ in range(num_batches):
        table.append(spark.range(10, numPartitions=1).toDF("key"))
    compacted_versions = [
        v.number for v in table.versions.committed() if v.kind == COMPACTED
    ]
    rewritten_count = sum(
        spark.read.parquet(table.versions.path(n)).count() for n in compacted_versions
    )
    assert (
        table.read().count() == 10 * num_batches
        and rewritten_count < 2 * 10 * num_batches
    )


def test_full_compaction_drops_tombstones(spark, folder, rows):
    table = KeyedTable(
        folder, SCHEMA, ["key"], max_versions=2, partition=F.col("key") % 2
    )
    table.upsert(rows((1, "a")))
    table.upsert(rows((1, "a")).withColumn(DELETED, F.lit(True)))
    table.upsert(rows((2, "b")))
    (base_version,) = table.versions.live()
    assert collect_rows(
        spark.read.parquet(table.versions.path(base_version.number)), "key"
    ) == [(2,)]


def test_write_based_on_stale_read_is_rejected(folder, rows):
    table = KeyedTable(folder, SCHEMA, ["key"])
    read_version = table.head()
    snapshot_df = table.read()
    table.upsert(rows((1, "meanwhile")))
    with pytest.raises(ConcurrentWriteError):
        table.replace(snapshot_df.union(rows((2, "late"))), basis=read_version)
    assert collect_rows(table.read()) == [(1, "meanwhile")]


def test_scratch_folder_cleans_up_only_its_own_files(spark, rows):
    external_df = materialize(rows((1, "a")), "kept")
    with ScratchFolder(spark, "batch") as scratch:
        assert collect_rows(materialize(external_df, "copy", scratch)) == [(1, "a")]
    assert scratch.names() == [] and collect_rows(external_df) == [(1, "a")]


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        ScratchFolder(SimpleNamespace(conf={}, sparkContext=spark_context), "any")
