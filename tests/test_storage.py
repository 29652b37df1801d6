"""Tests for versioned tables and the shared workspace."""

from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedmetrics.sources import versioned
from feedmetrics.sources.tables import create_small_dataframe
from feedmetrics.sources.versioned import LayeredTable, VersionedTable
from feedmetrics.sources.workspace import (
    CHECKPOINT_DIR_KEY,
    new_scratch_path,
    ensure_checkpoint_dir,
    staging_folder,
)
from tests.support import Stop, sorted_rows, fail_at_version

SCHEMA = "number int"
APPEND = DataFrame.unionByName


@pytest.fixture
def open_table(spark, tmp_path):
    """Return a factory that opens the table as a new run would, partitioned by last digit."""
    return lambda: VersionedTable(spark, str(tmp_path), SCHEMA, F.col("number") % 10)


@pytest.fixture
def numbers(spark):
    return lambda *values: create_small_dataframe(
        spark, [(value,) for value in values], SCHEMA
    )


def read_stored_numbers(table, version=None):
    return sorted(row.number for row in table.read(version).collect())


def test_merge_rewrites_only_affected_partitions(open_table, numbers):
    table = open_table()
    table.initialize(numbers(1, 2, 3))
    files_before = set(table.read().inputFiles())
    table.merge(numbers(11), APPEND)
    table.merge(numbers(3), DataFrame.exceptAll)

    assert read_stored_numbers(open_table()) == [1, 2, 11]
    assert read_stored_numbers(table, version=0) == [1, 2, 3]
    reused_files = files_before & set(table.read().inputFiles())
    assert {Path(file).parent.name for file in reused_files} == {"section=2"}


def test_merge_with_explicit_version_is_idempotent(open_table, numbers):
    for _ in range(2):
        open_table().merge(numbers(1), APPEND, version=0)
        open_table().merge(numbers(2), APPEND, version=4)
        open_table().initialize(numbers(9))
    assert (open_table().version(), read_stored_numbers(open_table())) == (4, [1, 2])


def test_failed_merge_leaves_table_unchanged(open_table, numbers):
    def fail_during_merge(existing_df, changes_df):
        return existing_df.unionByName(changes_df).filter(
            F.assert_true(F.col("number") != 2).isNull()
        )

    open_table().initialize(numbers(1, 2))
    with pytest.raises(Exception, match="is not true"):
        open_table().merge(numbers(11, 12), fail_during_merge)
    assert read_stored_numbers(open_table()) == [1, 2]
    open_table().merge(numbers(11, 12), APPEND)
    assert read_stored_numbers(open_table()) == [1, 2, 11, 12]


def test_run_expires_only_its_own_unreferenced_versions(
    open_table, numbers, tmp_path, monkeypatch
):
    monkeypatch.setattr(versioned, "RETAINED_VERSIONS", 2)
    open_table().initialize(numbers(1))
    table = open_table()
    for number in (2, 11, 21, 31, 41):
        table.merge(numbers(number), APPEND)

    assert read_stored_numbers(table) == [1, 2, 11, 21, 31, 41]
    assert read_stored_numbers(table, version=0) == [1]
    assert sorted(version_dir.name[:2] for version_dir in tmp_path.glob("v*")) == [
        "v0",
        "v1",
        "v4",
        "v5",
    ]


def test_logs_are_committed_atomically_with_merge(open_table, numbers):
    open_table().merge(numbers(1), APPEND, logs={"seen": numbers(10)})
    with fail_at_version(1), pytest.raises(Stop):
        open_table().merge(numbers(2), APPEND, logs={"seen": numbers(20)})
    open_table().merge(
        numbers(), APPEND, logs={"seen": numbers(30), "other": numbers(40)}
    )
    open_table().replace(numbers(5))
    assert read_stored_numbers(open_table()) == [5]
    assert sorted_rows(open_table().read_log("seen", SCHEMA)) == [(10,), (30,)]


def test_layers_are_merged_on_read_and_compacted_by_generation(
    spark, numbers, tmp_path, monkeypatch
):
    monkeypatch.setattr(versioned, "LAYERS_PER_COMPACTION", 2)
    monkeypatch.setattr(versioned, "RETAINED_VERSIONS", 2)
    total = F.sum("number").cast("int").alias("number")
    table = LayeredTable(spark, str(tmp_path), SCHEMA, lambda df: df.agg(total))
    layer_counts = []
    for batch_id in range(7):
        for _ in range(2):
            table.add(numbers(10**batch_id), version=batch_id)
        assert sorted_rows(table.read()) == [(int("1" * (batch_id + 1)),)]
        layer_counts.append(table.read_unresolved().count())
    assert layer_counts == [1, 1, 2, 1, 2, 2, 3]


def test_scratch_paths_are_unique_and_under_shared_dir(spark, shared_dir):
    paths = {new_scratch_path(spark, "sorted") for _ in range(2)}
    assert len(paths) == 2
    assert all(path.startswith(f"file:{shared_dir}/") for path in paths)


def test_staging_cleanup_removes_only_its_own_dir(spark, shared_dir, numbers):
    new_scratch_path(spark, "kept")
    paths_before = set(Path(shared_dir).iterdir())
    with pytest.raises(Stop), staging_folder(spark, "sorted") as staging_dir:
        numbers(1).write.parquet(staging_dir)
        raise Stop
    assert set(Path(shared_dir).iterdir()) == paths_before


def session_without_checkpoint_dir(master):
    session = Mock()
    session.conf.get.return_value = (
        session.sparkContext.getCheckpointDir.return_value
    ) = None
    session.sparkContext.master = master
    return session


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_session_requires_configured_checkpoint_dir(master):
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_KEY):
        ensure_checkpoint_dir(session_without_checkpoint_dir(master))


def test_local_session_creates_default_checkpoint_dir():
    session = session_without_checkpoint_dir("local[2]")
    checkpoint_dir = ensure_checkpoint_dir(session)
    assert Path(checkpoint_dir).is_dir()
    session.sparkContext.setCheckpointDir.assert_called_once_with(checkpoint_dir)
