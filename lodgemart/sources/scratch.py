"""Materialization of intermediate DataFrames to shared storage, where they survive executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import partial
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from lodgemart.sources import filesystem

SHARED_FOLDER_OPTION = "spark.checkpoint.dir"

# Writes a DataFrame to storage and returns a DataFrame that reads it back.
Saver = Callable[[DataFrame], DataFrame]

_application_folders: dict[tuple[str, str], str] = {}
_scope_folder: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that ``spark.checkpoint.dir`` names. Only a single-machine session may do without."""
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_OPTION, None) or sc.getCheckpointDir()
    if folder:
        return folder
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {SHARED_FOLDER_OPTION} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="lodgemart-"))
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in shared storage, deleted when the application or enclosing ``scratch_scope`` exits."""
    return f"{_get_scratch_folder(spark)}/{label}_{filesystem.unique_name()}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete scratch data created in this context on exit. All results must be written elsewhere."""
    with filesystem.temporary_folder(
        spark, _get_scratch_folder(spark), "scope"
    ) as folder:
        token = _scope_folder.set(folder)
        try:
            yield
        finally:
            _scope_folder.reset(token)


def _get_scratch_folder(spark: SparkSession) -> str:
    if folder := _scope_folder.get():
        return folder
    parent = get_shared_folder(spark)
    cache_key = (spark.sparkContext.applicationId, parent)
    if cache_key not in _application_folders:
        _application_folders[cache_key] = filesystem.make_temp_folder(
            spark, parent, "lodgemart"
        )
    return _application_folders[cache_key]


def resolve_output_folder(
    spark: SparkSession, output_dir: str | None, label: str
) -> str:
    """Return ``output_dir`` if set, otherwise a scratch path for a trial run."""
    return str(output_dir).rstrip("/") if output_dir else scratch_path(spark, label)


def materialize(frame: DataFrame, label: str) -> DataFrame:
    """Write the DataFrame to scratch storage and read it back, truncating its lineage.

    The Parquet copy survives executor loss, supports column pruning, and gives the planner accurate
    size statistics, so that Spark broadcasts it only if it is small.
    """
    path = scratch_path(frame.sparkSession, label)
    # By default Parquet first checks the page size after 100 rows, which is too late for very large rows.
    frame.write.option("parquet.page.size.row.check.min", 4).parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def materialize_with_metric(
    frame: DataFrame, label: str, metric: Column
) -> tuple[DataFrame, Any]:
    """Materialize the DataFrame and return it with the value of a small aggregate metric."""
    return save_with_metric(frame, partial(materialize, label=label), metric)


def save_with_metric(
    frame: DataFrame, save: Saver, metric: Column
) -> tuple[DataFrame, Any]:
    """Save the DataFrame and observe a small aggregate metric during the write, avoiding an extra scan."""
    observation = Observation()
    saved_df = save(frame.observe(observation, metric.alias("measure")))
    return saved_df, observation.get["measure"]
