from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from gridmetrics.sources import versioned
from gridmetrics.sources.files import HadoopPath
from gridmetrics.sources.ledger import AppendOnlyTable
from gridmetrics.sources.scratch import materialize, new_scratch_path
from gridmetrics.sources.versioned import VersionedTable
from tests.support.frames import create_df, collect_sorted_tuples

KEY_LABEL_SCHEMA = "key int, label string"


def test_failed_write_preserves_previous_version(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path)).replace(
        create_df(spark, KEY_LABEL_SCHEMA, [(1, "a")]), notes={"run": 1}
    )
    with pytest.raises(PySparkException):
        table.replace(
            create_df(spark, KEY_LABEL_SCHEMA, [(2, "b")]).withColumn(
                "label", F.raise_error("label").cast("string")
            )
        )
    assert (collect_sorted_tuples(table.read()), table.notes()) == (
        [(1, "a")],
        {"run": 1},
    )


def test_replace_retains_data_files_from_earlier_runs(spark, tmp_path):
    for run in range(3):
        table = VersionedTable(spark, str(tmp_path)).replace(
            create_df(spark, KEY_LABEL_SCHEMA, [(run, "a")]), partition_by=["key"]
        )
    assert collect_sorted_tuples(table.read()) == [(2, "a")]
    assert len(table.unused_folders()) == 2


@pytest.mark.parametrize(("base_rows", "base_survives"), [(1, False), (5000, True)])
def test_upsert_keeps_latest_row_after_compaction(
    spark, tmp_path, monkeypatch, base_rows, base_survives
):
    monkeypatch.setattr(versioned, "MAX_FOLDERS", 3)
    expected = dict.fromkeys(range(base_rows), "base")
    table = VersionedTable(spark, str(tmp_path)).upsert(
        create_df(spark, KEY_LABEL_SCHEMA, expected.items()), ["key"]
    )
    (base_dir,) = (tmp_path / "data").iterdir()
    for step in range(4):
        changes = {0: str(step), step + 1: "new"}
        expected |= changes
        assert collect_sorted_tuples(
            table.upsert(
                create_df(spark, KEY_LABEL_SCHEMA, changes.items()), ["key"]
            ).read()
        ) == sorted(expected.items())
    assert (base_dir.exists(), table.unused_folders()) == (base_survives, [])


def test_reading_unpublished_table_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        VersionedTable(spark, str(tmp_path)).read()


@pytest.mark.parametrize("partition_by", [None, "key", "label"])
def test_append_new_skips_existing_keys(spark, tmp_path, partition_by):
    table = AppendOnlyTable(
        spark, str(tmp_path / "ledger"), KEY_LABEL_SCHEMA, ("key",), partition_by
    )
    assert collect_sorted_tuples(table.read()) == []
    table.append_new(create_df(spark, KEY_LABEL_SCHEMA, [(1, "first")]))
    table.append_new(create_df(spark, KEY_LABEL_SCHEMA, [(1, "again"), (2, "second")]))
    assert collect_sorted_tuples(table.read()) == [(1, "first"), (2, "second")]


def test_append_new_does_not_commit_orphaned_task_output(spark, tmp_path):
    df = create_df(spark, KEY_LABEL_SCHEMA, [(1, "once")])
    df.write.parquet(
        str(tmp_path / "_temporary/0/task_202602020000000000_0001_m_000000")
    )
    table = AppendOnlyTable(spark, str(tmp_path), KEY_LABEL_SCHEMA, ("key",))
    table.append_new(df)
    assert collect_sorted_tuples(table.read()) == [(1, "once")]


def test_materialize_writes_to_session_checkpoint_dir(spark):
    checkpoint_uri = Path(spark.conf.get("spark.checkpoint.dir")).as_uri()
    assert {
        path.startswith(checkpoint_uri)
        for path in materialize(spark.range(3)).inputFiles()
    } == {True}


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    fake_spark = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(fake_spark, "anything")


def test_second_writer_cannot_overwrite_version_file(spark, tmp_path):
    HadoopPath(spark, str(tmp_path / "version")).create_text("first")
    with pytest.raises(FileExistsError):
        HadoopPath(spark, str(tmp_path / "version")).create_text("second")
    assert (tmp_path / "version").read_text() == "first"
