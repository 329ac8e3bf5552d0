"""A hash-bucketed Parquet table whose upserts read and rewrite only the affected buckets."""

from __future__ import annotations

from collections.abc import Callable, Collection
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodgemart.sources import store
from lodgemart.sources.scratch import materialize_with_metric

DEFAULT_NUM_BUCKETS = 16


@dataclass(frozen=True)
class BucketedTable:
    """A table partitioned by a hash of its key. The number of buckets is fixed by the first write."""

    name: str
    key: str
    buckets: int = DEFAULT_NUM_BUCKETS

    def touched_buckets(self) -> Column:
        """Return an aggregate expression that collects the rows' distinct bucket IDs."""
        return F.collect_set(self._bucket())

    def read(
        self, tables: store.TableStore, bucket_ids: Collection[int] | None = None
    ) -> DataFrame:
        """Read the whole table, or only the given buckets."""
        df = tables.read(self.name, bucket_ids)
        if self._partition_column not in df.columns:
            raise ValueError(f"{self.name} was not written with {self.buckets} buckets")
        return df.drop(self._partition_column)

    def replace(self, df: DataFrame, bucket_ids: Collection[int]) -> store.TableChange:
        """Return a change that overwrites the given buckets with ``df``."""
        bucketed_df = df.withColumn(self._partition_column, self._bucket()).hint(
            "rebalance", self._partition_column
        )
        return store.replace_partitions(
            self.name, bucketed_df, self._partition_column, bucket_ids
        )

    def upsert(
        self,
        tables: store.TableStore,
        df: DataFrame,
        merge_fn: Callable[[DataFrame], DataFrame],
    ) -> store.TableChange:
        """Return a change that upserts ``df``. ``merge_fn`` is applied incrementally, so it must be associative."""
        df, bucket_ids = materialize_with_metric(
            merge_fn(df), "upsert", self.touched_buckets()
        )
        if self.name in tables:
            df = merge_fn(self.read(tables, bucket_ids).unionByName(df))
        return self.replace(df, bucket_ids)

    @property
    def _partition_column(self) -> str:
        return f"bucket_of_{self.buckets}"

    def _bucket(self) -> Column:
        return F.pmod(F.xxhash64(self.key), F.lit(self.buckets)).cast("int")
