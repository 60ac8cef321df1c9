"""Tests for stored tables, the shared scratch directory and the JDBC sink."""

from pathlib import Path
from unittest.mock import Mock
from urllib.parse import urlparse

import pytest
from pyspark.sql import DataFrame

from feverline.storage import database, scratch
from feverline.storage.tables import (
    WEEKS_SETTING,
    FileTable,
    Journal,
    StoredTable,
    WeeklyTable,
    list_superseded,
    materialize,
)
from tests.support import assert_rows, data_files, session_settings, stopping_at


@pytest.fixture
def weekly(spark):
    return lambda *rows: spark.createDataFrame(list(rows), "epiweek int, value string")


def test_uncommitted_write_is_not_visible(spark, weekly, tmp_path):
    table = StoredTable(spark, str(tmp_path / "table"))
    with pytest.raises(FileNotFoundError):
        table.read()
    first_snapshot = table.store(weekly((201501, "first")))
    with stopping_at("table"):
        table.write(weekly((201501, "lost")))
    assert_rows(table.read(), [(201501, "first")])
    assert_rows(table.store(weekly((201502, "second"))), [(201502, "second")])
    assert_rows(first_snapshot, [(201501, "first")])


def test_write_preserves_existing_files(spark, weekly, tmp_path):
    (tmp_path / "notes.txt").write_text("keep")
    table = StoredTable(spark, str(tmp_path))
    table.write(weekly((201501, "a")))
    files_before = data_files(tmp_path)
    table.write(weekly())
    assert (tmp_path / "notes.txt").read_text() == "keep"
    assert files_before < data_files(tmp_path)


def test_only_specified_and_written_partitions_are_replaced(spark, weekly, tmp_path):
    table = WeeklyTable(spark, str(tmp_path), "value")
    table.write(weekly((201401, "a"), (201501, "b"), (201502, "c"), (201601, "d")))
    table.write(weekly((201503, "e")), replacing=[201601])
    assert_rows(table.read(), [(201401, "a"), (201503, "e")])
    assert_rows(table.read([201601]), [])
    assert_rows(table.read([199901]), [])
    stale = [
        Path(path).parts[-2:] for path, in list_superseded(spark, table.path).collect()
    ]
    assert stale == [
        ("version=00000001", f"first_of_4_weeks={week}") for week in (201501, 201601)
    ]


def test_labelled_merge_is_idempotent_and_rewrites_only_affected_partition(
    spark, weekly, tmp_path
):
    table = WeeklyTable(spark, str(tmp_path), "value")
    table.write(weekly((201505, "a"), (201501, "b")))
    files_before = data_files(tmp_path)
    for _ in range(2):
        table.merge(weekly((201502, "c")), DataFrame.union, label="batch-1")
    assert_rows(table.read(), [(201505, "a"), (201501, "b"), (201502, "c")])
    written_partitions = {
        file.parent.name for file in data_files(tmp_path) - files_before
    }
    assert written_partitions == {"first_of_4_weeks=201501"}


def test_journal_overwrites_replayed_batch(spark, weekly, tmp_path):
    journal = Journal(spark, str(tmp_path))
    for value, batch_id in (("a", "batch-0"), ("b", "batch-1"), ("c", "batch-1")):
        journal.record(weekly((1, value)), batch_id)
    assert_rows(journal.read(), [(1, "a", "batch-0"), (1, "c", "batch-1")])


def test_table_retains_initial_weeks_per_partition(spark, weekly, tmp_path):
    with session_settings(spark, {WEEKS_SETTING: "2"}):
        table = WeeklyTable(spark, str(tmp_path), "value")
    table.write(weekly((201504, "a"), (201505, "b"), (201453, "c"), (7, "no week")))
    assert table.partitions() == {"201503", "201505", "201453", "0"}
    reopened = WeeklyTable(spark, str(tmp_path), "value")
    assert reopened.merge(weekly((201508, "d")), DataFrame.union) == [201507]
    assert StoredTable(spark, str(tmp_path)).read().count() == 5


def test_writer_count_scales_with_partition_size(spark, tmp_path):
    df = spark.range(200_000, numPartitions=40).selectExpr(
        "int(id < 40) day", "hash(id) title"
    )
    with session_settings(
        spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k"}
    ):
        StoredTable(spark, str(tmp_path), "day", ["title"]).write(df)
    large, small = (
        data_files(tmp_path / "version=00000001" / f"day={day}") for day in (0, 1)
    )
    assert len(large) > 16 and len(small) == 1


def test_new_files_are_added_without_rewriting_existing_files(spark, tmp_path):
    def load_file(name: str, *values: int):
        df = spark.createDataFrame(
            [(name, value) for value in values], "file_name string, n int"
        )
        return table.replace_files(
            spark.createDataFrame([(name,)], ["file_name"]), df, parts=1
        )

    table = FileTable(spark, str(tmp_path))
    load_file("a", 1, 2)
    assert_rows(load_file("b", 3), [("a", 1), ("a", 2), ("b", 3)])
    assert table.superseded() == []
    assert_rows(load_file("a", 4), [("a", 4), ("b", 3)])
    assert_rows(load_file("b"), [("a", 4)])


def test_column_names_support_special_characters(spark, weekly, tmp_path):
    names = ["type_b.2", "`fièvre` (x)"]
    assert (
        StoredTable(spark, str(tmp_path)).store(weekly((1, "a")).toDF(*names)).columns
        == names
    )


def test_materialize_rebuilds_only_uncommitted_tables(spark, weekly, tmp_path):
    build = Mock(return_value=weekly((1, "a")))
    path = str(tmp_path / "table")
    with stopping_at("table"):
        materialize(spark, path, build)
    for _ in range(2):
        assert_rows(materialize(spark, path, build), [(1, "a")])
    assert build.call_count == 2


def test_scratch_paths_use_configured_checkpoint_dir(spark, tmp_path):
    session = Mock(
        wraps=spark, conf={scratch.CHECKPOINT_DIR_SETTING: "hdfs://cluster/shared"}
    )
    assert scratch.new_scratch_path(session, "x").startswith(
        "hdfs://cluster/shared/feverline/x-"
    )
    scratch.checkpoint(spark.range(3))
    assert any(
        Path(urlparse(spark.sparkContext.getCheckpointDir()).path).glob("rdd-*/part-*")
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_does_not_fall_back_to_local_storage(master):
    session = Mock()
    session.conf.get.return_value = (
        session.sparkContext.getCheckpointDir.return_value
    ) = None
    session.conf.getAll, session.sparkContext.master = {}, master
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_shared_folder(session)
    with pytest.raises(RuntimeError, match="jdbc.url"):
        database.configured_database(session)


def test_connection_uses_session_config_and_hides_password_in_repr(spark):
    # The URL and password are dummy values.
    settings = {"url": "jdbc:example://nowhere", "password": "made-up"}
    with session_settings(
        spark, {database.SETTINGS_PREFIX + k: v for k, v in settings.items()}
    ):
        db_config = database.configured_database(spark)
    assert (db_config.url, db_config.properties) == (
        settings["url"],
        {"password": "made-up"},
    )
    assert "made-up" not in repr(db_config)


def test_append_deduplicates_rows_from_retried_task(
    spark, weekly, tmp_path, monkeypatch
):
    target = database.embedded_database(spark, str(tmp_path))
    column_types = "value VARCHAR(9)"
    rows = [(1, "a"), (1, "a "), (1, "it's")]
    append = database.append_jdbc
    append(weekly(), target, "totals", column_types)
    monkeypatch.setattr(
        database, "append_jdbc", lambda df, *args: append(df.union(df), *args)
    )
    database.append_exactly_once(weekly(*rows), target, "totals", column_types)
    assert_rows(
        database.read_matching(spark, target, "totals", "value", ["a", "it's"]), rows
    )
