"""Tests for snapshot publishing and scratch storage."""

from types import SimpleNamespace

import pytest
from pyspark.sql.functions import raise_error

from tests.support import collect_sorted
from tillwright.errors import ConcurrentWriteError, MissingInputError
from tillwright.session import run_concurrently
from tillwright.sources import files, scratch, snapshots
from tillwright.sources.journal import VersionLog
from tillwright.sources.snapshots import Snapshot


@pytest.fixture
def published(spark, tmp_path) -> Snapshot:
    return (
        Snapshot.open(spark, str(tmp_path))
        .stage(replace={"a": spark.range(2), "b": spark.range(1)})
        .publish()
    )


def test_staged_changes_are_readable_but_isolated_until_published(spark, published):
    staged = published.stage(
        replace={"a": spark.range(5)}, append={"b": spark.range(7, 8)}
    ).mark(step=1)
    assert staged.row_counts(["a", "b"]) == {"a": 5, "b": 2}
    assert Snapshot.open(spark, published.location) == published

    staged.publish()
    current = Snapshot.open(spark, published.location)
    assert collect_sorted(current.read("b")) == [(0,), (7,)] and current.marks == {
        "step": 1
    }
    assert Snapshot.open(spark, published.location, version=1).row_counts(
        ["a", "b"]
    ) == {"a": 2, "b": 1}


def test_failed_write_leaves_all_tables_unchanged(spark, published):
    failing_df = spark.range(1).select(raise_error("no luck").cast("long").alias("id"))
    with pytest.raises(Exception, match="no luck"):
        published.stage(replace={"a": spark.range(9), "b": failing_df}).publish()
    assert Snapshot.open(spark, published.location) == published


def test_publishing_stale_snapshot_raises_concurrent_write_error(spark, published):
    published.mark(winner="first").publish()
    with pytest.raises(ConcurrentWriteError):
        published.mark(winner="second").publish()
    assert Snapshot.open(spark, published.location).marks == {"winner": "first"}


def test_empty_append_is_noop(spark, published):
    assert published.stage(append={"a": spark.range(0)}).publish() == published


def test_missing_table_error_includes_table_name(published):
    with pytest.raises(MissingInputError, match="fact_sales"):
        published.read("fact_sales")


def test_repeated_appends_compact_only_small_parts(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(snapshots, "MAX_PARTS", 4)
    snapshot = Snapshot.open(spark, str(tmp_path)).stage(
        replace={"a": spark.range(5000)}
    )
    (large_part,) = snapshot.parts("a")
    for row_id in range(5000, 5007):
        snapshot = snapshot.stage(
            append={"a": spark.range(row_id, row_id + 1, numPartitions=1)}
        )
    assert len(snapshot.parts("a")) <= 4 and large_part in snapshot.parts("a")
    assert collect_sorted(snapshot.read("a")) == [(row_id,) for row_id in range(5007)]


def test_append_to_attached_table_leaves_external_files_unchanged(spark, tmp_path):
    spark.range(3).write.parquet(str(tmp_path / "outside"))
    original_files = sorted((tmp_path / "outside").iterdir())
    snapshot = Snapshot.open(spark, str(tmp_path / "store"))
    attached = snapshot.attach("a", str(tmp_path / "outside"), spark.range(0).schema)
    assert attached.stage(append={"a": spark.range(2)}).publish().read("a").count() == 5
    assert sorted((tmp_path / "outside").iterdir()) == original_files


def test_version_log_tracks_latest_version(spark, tmp_path):
    version_log = VersionLog(spark, str(tmp_path / "journal"))
    for version in range(12):
        assert version_log.latest_version() == version
        version_log.write(version + 1, {"text": f"é{version}"})
    assert version_log.read(12) == {"text": "é11"}


def test_materialize_writes_to_session_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get(
        "spark.checkpoint.dir", None
    ) or scratch.get_checkpoint_dir(spark)
    df = scratch.materialize(spark.range(3))
    assert df.count() == 3 and all(
        checkpoint_dir.removeprefix("file:") in path for path in df.inputFiles()
    )


def test_temporary_materializations_cleans_up_only_tables_created_in_scope(spark):
    outer_df = scratch.materialize(spark.range(1))
    with scratch.temporary_materializations(spark):
        temp_paths = run_concurrently(
            spark,
            dict.fromkeys(
                "ab", lambda: scratch.materialize(spark.range(1)).inputFiles()[0]
            ),
        )
        assert all(files.exists(spark, path) for path in temp_paths.values())
    assert (
        not any(files.exists(spark, path) for path in temp_paths.values())
        and outer_df.count() == 1
    )


def test_cluster_without_checkpoint_dir_raises():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        scratch.get_checkpoint_dir(SimpleNamespace(sparkContext=spark_context, conf={}))
