from contextlib import suppress
from itertools import count
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlsplit

import pyarrow.dataset as ds
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.samples import create_df, collect_sorted_rows
from tillslip.sources import scratch
from tillslip.sources.files import FileSystem
from tillslip.sources.keyed import KeyedTable, upsert
from tillslip.sources.silver import SourceTable
from tillslip.sources.table import Batch, Partitioning, Table

SCHEMA = "id bigint, text string"


def parity_partitioning():
    return Partitioning("parity bigint", [F.col("id") % 2])


def read_raw_parquet(table):
    """Return sorted rows read directly from the Parquet files, bypassing table metadata."""
    return sorted(
        (row["id"], row["text"])
        for row in ds.dataset(table.path).to_table().to_pylist()
    )


@pytest.fixture
def table(spark, tmp_path):
    return Table(spark, str(tmp_path / "my table"), SCHEMA, parity_partitioning())


@pytest.fixture
def rows(spark):
    return lambda *values: create_df(spark, values, SCHEMA)


def test_table_is_empty_until_rows_are_published(table, rows):
    assert table.append(rows()) == 0
    assert (table.version, table.read().count(), table.obsolete_folders()) == (0, 0, [])
    assert table.read().columns == ["id", "text"]


def test_batch_append_is_idempotent_per_writer(table, rows):
    assert [
        table.append(rows((1, "a")), Batch(writer, 0))
        for writer in ("one", "one", "other")
    ] == [1, 0, 1]
    assert table.read().count() == 2


def test_upsert_rewrites_only_affected_partitions(table, rows):
    table.append(rows((1, "a"), (2, "b"), (3, "c")))
    even_files = table.read([0]).inputFiles()
    upsert(table, rows((1, "new"), (5, "e")), ["id"])
    assert (
        collect_sorted_rows(table.read())
        == read_raw_parquet(table)
        == [(1, "new"), (2, "b"), (3, "c"), (5, "e")]
    )
    assert table.read([0]).inputFiles() == even_files


def test_replace_partitions_does_not_modify_external_files(spark, rows, tmp_path):
    table = SourceTable(spark, str(tmp_path / "table"), SCHEMA, parity_partitioning())
    history_path = str(tmp_path / "history")
    rows((1, "a"), (6, "b")).write.parquet(history_path)
    assert table.last_id is None
    table.adopt(history_path)
    table.replace_partitions(rows((4, "d")))
    assert collect_sorted_rows(table.read()) == [(1, "a", 1), (4, "d", 0)]
    assert collect_sorted_rows(table.read([1])) == [(1, "a", 1)]
    assert spark.read.parquet(history_path).count() == 2 and table.last_id == 6
    with pytest.raises(ValueError):
        table.adopt(history_path)


@pytest.mark.parametrize(
    "change, expected",
    [
        (Table.append, [(1, "a"), (2, "b"), (3, "c")]),
        (Table.replace, [(3, "c")]),
        (lambda table, df, batch: table.replace_partitions(df, [0], batch), [(3, "c")]),
    ],
    ids=["append", "replace", "replace partitions"],
)
def test_write_is_atomic_when_interrupted_at_any_file_move(
    spark, rows, tmp_path, monkeypatch, change, expected
):
    original_move = FileSystem.move
    initial_rows = [(1, "a"), (2, "b")]
    for fail_at in count():
        table, move_counter = (
            Table(spark, str(tmp_path / str(fail_at)), SCHEMA, parity_partitioning()),
            count(),
        )
        table.append(rows(*initial_rows))

        def move_or_fail(*args, fail_at=fail_at, move_counter=move_counter):
            if next(move_counter) == fail_at:
                raise InterruptedError
            original_move(*args)

        with monkeypatch.context() as patched, suppress(InterruptedError):
            patched.setattr(FileSystem, "move", move_or_fail)
            change(table, rows((3, "c")), Batch("job", 0))
        assert collect_sorted_rows(table.read()) == (
            expected if fail_at else initial_rows
        )
        change(table, rows((3, "c")), Batch("job", 0))
        assert (read_raw_parquet(table), table.version) == (expected, 2)
        if next(move_counter) <= fail_at:
            break
    assert fail_at >= 4


def test_keyed_table_returns_latest_rows_per_key_before_and_after_compaction(
    spark, rows, tmp_path
):
    table = KeyedTable(spark, str(tmp_path / "keyed"), SCHEMA, ["id"])
    assert table.compact() == 0
    table.append(rows((1, "a"), (1, "b"), (2, "c")))
    table.append(rows((1, "d"), (3, "e"), (3, "f")))
    expected = [(1, "d"), (2, "c"), (3, "e"), (3, "f")]
    assert collect_sorted_rows(table.read()) == expected
    assert collect_sorted_rows(table.read_keys(rows((1, ""), (1, ""), (9, "")))) == [
        (1, "d")
    ]
    assert table.compact() == 4
    assert collect_sorted_rows(table.read()) == read_raw_parquet(table) == expected
    table.append(rows((3, "g")))
    assert collect_sorted_rows(table.read()) == [*expected[:2], (3, "g")]


def test_failed_write_audit_or_publish_preserves_previous_version(
    table, rows, monkeypatch
):
    def raise_error(*_):
        raise RuntimeError("stopped")

    table.replace(rows((1, "good")))
    with pytest.raises(PySparkException):
        table.replace(
            rows((2, "bad")).withColumn("text", F.raise_error("stopped").cast("string"))
        )
    with pytest.raises(RuntimeError):
        table.replace(rows((2, "bad")), audit=raise_error)
    with monkeypatch.context() as patched, pytest.raises(RuntimeError):
        patched.setattr(FileSystem, "move", raise_error)
        table.replace(rows((2, "bad")))
    assert collect_sorted_rows(table.read()) == read_raw_parquet(table) == [(1, "good")]
    table.replace(rows((3, "next")))
    assert collect_sorted_rows(table.read()) == [(3, "next")]


def test_materialized_files_remain_in_checkpoint_dir_until_scope_exits(spark):
    def materialize_file():
        return Path(urlsplit(scratch.materialize(spark.range(1)).inputFiles()[0]).path)

    unscoped_path = materialize_file()
    with scratch.scratch_scope(spark):
        scoped_path = materialize_file()
    assert unscoped_path.exists() and not scoped_path.exists()
    assert all(
        path.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
        for path in (unscoped_path, scoped_path)
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_does_not_fall_back_to_local_checkpoint_dir(master):
    spark_context = SimpleNamespace(getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_checkpoint_dir(
            SimpleNamespace(conf={"spark.master": master}, sparkContext=spark_context)
        )
