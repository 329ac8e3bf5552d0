"""Helpers for running this package's Python code over Arrow batches in Spark tasks."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

import lodgemart
from lodgemart.sources import filesystem
from lodgemart.sources.scratch import get_shared_folder

# Bytes of text a task processes per batch. Its working memory is a small multiple of this.
BATCH_BYTES = 4 << 20

_ARROW_BATCH_BYTES_OPTION = "spark.sql.execution.arrow.maxBytesPerBatch"

_prepared_app_ids: set[str] = set()


def prepare_workers(spark: SparkSession) -> None:
    """Configure a session to run this package's Python code in its tasks.

    By default Spark sends Python batches of up to 64 MB, and both sides hold several off-heap copies of each.
    Unless the user has configured a size, the Arrow batch limit is set to slightly less than ``BATCH_BYTES``.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES_OPTION, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_OPTION, str(BATCH_BYTES * 15 // 16))
    _ship_package(spark)


def _ship_package(spark: SparkSession) -> None:
    """Add this package to every Python worker's path, so it does not have to be installed on the executors."""
    sc = spark.sparkContext
    package_dir = Path(lodgemart.__file__).parent
    # If the package is not a directory, it was shipped as an archive via --py-files and the workers already have it.
    if sc.applicationId in _prepared_app_ids or not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(
        buffer, "w", zipfile.ZIP_DEFLATED, strict_timestamps=False
    ) as archive:
        for module in package_dir.rglob("*.py"):
            archive.write(module, module.relative_to(package_dir.parent))
    folder = filesystem.make_temp_folder(spark, get_shared_folder(spark), "code")
    archive_name = f"lodgemart_{filesystem.unique_name()}.zip"
    filesystem.write_bytes_atomic(spark, folder, archive_name, buffer.getvalue())
    sc.addPyFile(filesystem.qualify_path(spark, f"{folder}/{archive_name}"))
    _prepared_app_ids.add(sc.applicationId)


def make_arrow_udf(
    spark: SparkSession,
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    batch_bytes: int = BATCH_BYTES,
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that applies ``func`` to strings, binaries or id lists in batches of similar byte size."""
    prepare_workers(spark)

    def process_batches(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for array in arrays:
            yield from map(func, batches_by_bytes(array, batch_bytes))
            pa.default_memory_pool().release_unused()

    # The UDF is deterministic, but marking it nondeterministic stops Spark from re-evaluating it for a later filter.
    return F.arrow_udf(process_batches, return_type).asNondeterministic()


def batches_by_bytes(values: pa.Array, batch_bytes: int) -> Iterator[pa.Array]:
    """Yield consecutive slices of at most ``batch_bytes``. An oversized value gets its own slice."""
    is_list = pa.types.is_list(values.type)
    lengths = pc.list_value_length(values) if is_list else pc.binary_length(values)
    sizes = lengths.fill_null(0).to_numpy().astype(np.int64) * (4 if is_list else 1)
    for span in spans_by_size(sizes, batch_bytes):
        yield values[span]


def spans_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices whose item sizes sum to at most ``limit``. An oversized item gets its own slice."""
    cumulative_sizes, start = np.cumsum(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(
                np.searchsorted(
                    cumulative_sizes,
                    cumulative_sizes[start] - sizes[start] + limit,
                    "right",
                )
            ),
        )
        yield slice(start, stop)
        start = stop


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each start and length."""
    return np.arange(lengths.sum()) + np.repeat(
        starts - (np.cumsum(lengths) - lengths), lengths
    )
