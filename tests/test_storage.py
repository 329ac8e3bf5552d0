"""Tests for the table store and scratch space."""

from __future__ import annotations

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from lodgemart.session import run_concurrently
from lodgemart.sources import store
from lodgemart.sources.scratch import (
    SHARED_FOLDER_OPTION,
    materialize,
    scratch_scope,
    get_shared_folder,
)


def make_range_df(spark, start, end):
    return spark.range(start, end, numPartitions=1).withColumn("part", F.col("id") % 2)


def ids(spark, root, table, partitions=None):
    return sorted(
        row.id
        for row in store.TableStore(spark, root).read(table, partitions).collect()
    )


def test_append_replace_and_replace_partitions(spark, tmp_path):
    table_store = store.TableStore(spark, tmp_path)
    table_store.commit(store.append("t", make_range_df(spark, 0, 4), "part"))
    table_store.commit(store.append("t", make_range_df(spark, 4, 6), "part"))
    assert ids(spark, tmp_path, "t", [1]) == [1, 3, 5]

    table_store.commit(
        store.replace_partitions("t", make_range_df(spark, 7, 8), "part", [1])
    )
    assert ids(spark, tmp_path, "t") == [0, 2, 4, 7]
    assert table_store.unused_folders() == []

    table_store.commit(store.replace("t", table_store.read("t").filter("id > 3")))
    assert ids(spark, tmp_path, "t") == [4, 7]
    assert len(table_store.unused_folders()) == 3


def test_direct_parquet_read_cannot_mix_table_versions(spark, tmp_path):
    table_store = store.TableStore(spark, tmp_path)
    for start in (0, 2):
        table_store.commit(store.replace("t", make_range_df(spark, start, start + 2)))
    with pytest.raises(Exception, match="UNABLE_TO_INFER_SCHEMA"):
        spark.read.parquet(f"{tmp_path}/t")


def test_retire_removes_only_superseded_writes_from_current_run(spark, tmp_path):
    previous_store = store.TableStore(spark, tmp_path)
    previous_store.commit(store.replace("t", make_range_df(spark, 0, 1)))
    table_store = store.TableStore(spark, tmp_path)
    for start in (1, 2):
        table_store.commit(store.replace("t", make_range_df(spark, start, start + 1)))
    table_store.retire(spared=())
    assert set(table_store.unused_folders()) == previous_store.used_folders() and ids(
        spark, tmp_path, "t"
    ) == [2]


def test_compaction_preserves_rows_partitions_and_progress(spark, tmp_path):
    table_store = store.TableStore(spark, tmp_path)
    for step in range(3):
        table_store.commit(
            store.append("t", make_range_df(spark, 2 * step, 2 * step + 2), "part"),
            step=step,
        )
    table_store.compact("t")
    assert (len(table_store.read("t").inputFiles()), table_store.progress) == (
        2,
        {"step": 2},
    )
    assert ids(spark, tmp_path, "t", [1]) == [1, 3, 5]


def test_failed_commit_leaves_tables_and_progress_unchanged(spark, tmp_path):
    table_store = store.TableStore(spark, tmp_path)
    table_store.commit(store.replace("t", make_range_df(spark, 0, 2)), step=1)
    failing_df = make_range_df(spark, 0, 2).filter(F.raise_error("disk full").isNull())
    with pytest.raises(Exception, match="disk full"):
        table_store.commit(
            store.replace("t", make_range_df(spark, 5, 9)),
            store.replace("u", failing_df),
            step=2,
        )

    reopened_store = store.TableStore(spark, tmp_path)
    assert (
        ids(spark, tmp_path, "t"),
        "u" in reopened_store,
        reopened_store.progress,
    ) == ([0, 1], False, {"step": 1})


def test_rejects_commit_from_stale_writer(spark, tmp_path):
    first_writer = store.TableStore(spark, tmp_path)
    second_writer = store.TableStore(spark, tmp_path)
    first_writer.commit(store.replace("t", make_range_df(spark, 0, 1)))
    with pytest.raises(FileExistsError):
        second_writer.commit(store.replace("t", make_range_df(spark, 1, 2)))
    assert ids(spark, tmp_path, "t") == [0]


def test_append_rejects_schema_mismatch(spark, tmp_path):
    table_store = store.TableStore(spark, tmp_path)
    table_store.commit(store.append("t", make_range_df(spark, 0, 1)))
    with pytest.raises(ValueError, match="differ in columns"):
        table_store.commit(store.append("t", spark.range(1)))


def test_updating_linked_table_leaves_source_unchanged(spark, tmp_path):
    source_path = str(tmp_path / "source")
    make_range_df(spark, 0, 4).write.parquet(source_path)
    table_store = store.TableStore(spark, tmp_path / "store")
    table_store.link({"t": (source_path, {"id": "bigint", "part": "bigint"}, "part")})
    table_store.commit(
        store.replace_partitions("t", make_range_df(spark, 9, 10), "part", [1])
    )
    assert ids(spark, table_store.root, "t") == [0, 2, 9]
    assert spark.read.parquet(source_path).count() == 4


def test_scratch_scope_removes_only_its_own_tables(spark):
    shared_dir = Path(get_shared_folder(spark))
    (shared_dir / "someone_else").touch()
    retained_df = materialize(spark.range(3), "kept")
    with scratch_scope(spark):
        run_concurrently(spark, lambda: materialize(spark.range(3), "short_lived"))
        assert list(shared_dir.rglob("short_lived_*"))
    assert not list(shared_dir.rglob("short_lived_*"))
    assert retained_df.count() == 3 and (shared_dir / "someone_else").exists()
    assert all(
        Path(file.removeprefix("file:")).is_relative_to(shared_dir)
        for file in retained_df.inputFiles()
    )


def test_cluster_requires_shared_folder_config():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match=SHARED_FOLDER_OPTION):
        get_shared_folder(cluster_session)
