"""Write streams to tables with exactly-once semantics.

A job's directory holds the Spark checkpoint and the job's tables. Spark replays an interrupted micro-batch
with the same rows and batch ID. The batch ID is committed atomically with the tables, so a replay of an
already applied batch is detected. Restarting a job on the same directory resumes it from the
checkpoint.

No job sets a watermark: exports resend years-old rows, and no row may be dropped as late.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter

from lodgemart.schemas import TABLES, to_ddl
from lodgemart.session import file_listing_options, session_options
from lodgemart.sources import filesystem
from lodgemart.sources.scratch import resolve_output_folder, scratch_scope
from lodgemart.sources.store import TableChange, TableStore, replace
from lodgemart.sources.tables import empty_table, table_path

BatchHandler = Callable[[DataFrame, TableStore], Sequence[TableChange]]

_CHECKPOINT_DIR = "_checkpoint"
# State never expires, so it must be stored on disk rather than on the executor heap.
_STATE_STORE_OPTIONS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class Pace:
    """Trigger and rate limit settings for a streaming job."""

    max_files: int = 10_000
    """Maximum number of files per micro-batch; the rest are deferred to later batches."""
    interval: str | None = None
    """Processing-time trigger interval, e.g. ``5 minutes``. By default, process the available files and stop."""

    def reader(self, spark: SparkSession, schema: str) -> DataStreamReader:
        """Return a rate-limited file stream reader that does not skip old files."""
        return spark.readStream.schema(schema).options(
            maxFilesPerTrigger=self.max_files, maxFileAge="36500d"
        )

    def run(self, writer: DataStreamWriter, job_dir: str) -> None:
        """Run a streaming query, checkpointed in ``job_dir``, until it finishes or is stopped."""
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        query = (
            writer.option("checkpointLocation", f"{job_dir}/{_CHECKPOINT_DIR}")
            .trigger(**trigger)
            .start()
        )
        try:
            query.awaitTermination()
        finally:
            query.stop()


def read_table_stream(
    spark: SparkSession, data_dir: str, table_name: str, pace: Pace
) -> DataFrame:
    """Read a staged table as a file stream."""
    path = table_path(data_dir, table_name)
    if filesystem.is_file(spark, path):
        # The file source requires a directory or a glob, so use a glob for a single-file table.
        path = table_path(data_dir, f"{{{table_name}}}")
    return pace.reader(spark, to_ddl(TABLES[table_name])).parquet(path)


def get_or_create_snapshot(job_dir: str, table_name: str, df: DataFrame) -> DataFrame:
    """Return the snapshot of ``df`` taken when the job in ``job_dir`` first started, so restarts join the same rows."""
    snapshot_store = TableStore(df.sparkSession, f"{job_dir}/frozen")
    if table_name not in snapshot_store:
        snapshot_store.commit(replace(table_name, df))
    return snapshot_store.read(table_name)


def run_stream_to_tables(
    stream_df: DataFrame,
    batch_handler: BatchHandler,
    output_dir: str | None,
    pace: Pace,
) -> TableStore:
    """Commit the changes from ``batch_handler`` for each micro-batch, and return the tables when the stream ends.

    If ``stream_df`` is an aggregation, each micro-batch contains only the updated groups.
    """
    spark = stream_df.sparkSession
    tables = TableStore(spark, resolve_output_folder(spark, output_dir, "stream"))
    if tables.version and not filesystem.exists(
        spark, f"{tables.root}/{_CHECKPOINT_DIR}"
    ):
        raise FileExistsError(
            f"{tables.root} holds tables, but no checkpoint that tells which rows are in them"
        )

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id <= tables.progress.get("last_batch", batch_id - 1):
            # This batch is already committed, but Spark only saves its state once the rows are consumed.
            batch_df.write.format("noop").mode("append").save()
            return
        dirs_in_use = tables.used_folders()
        with scratch_scope(spark):
            tables.commit(*batch_handler(batch_df, tables), last_batch=batch_id)
        tables.retire(spared=dirs_in_use)

    with session_options(
        spark, {**_STATE_STORE_OPTIONS, **file_listing_options(spark)}
    ):
        pace.run(
            stream_df.writeStream.outputMode("update").foreachBatch(commit_batch),
            tables.root,
        )
    if not tables.version:
        # No data has arrived yet. Commit an empty batch so that the tables exist for readers.
        commit_batch(empty_table(spark, dict(stream_df.dtypes)), -1)
    return tables
