"""Corpus table access and DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgemart.sources.scratch import materialize_with_metric
from lodgemart.sources.tables import table_path

# Session option: the maximum measured size, in bytes, at which a lookup table is broadcast rather than shuffled.
BROADCAST_BYTES_OPTION = "spark.lodgemart.llm.broadcastBytes"
_DEFAULT_BROADCAST_BYTES = 32 << 20


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read all columns of the ``documents``, ``labels``, ``benchmark``, ``embeddings`` or ``pages`` table."""
    return spark.read.parquet(table_path(data_dir, name))


def is_held_out(doc_id: str = "doc_id") -> Column:
    """Return whether a document is in the deterministic 25% holdout excluded from training. False for null ids."""
    return (F.crc32(F.col(doc_id).cast("string")) % 4).eqNullSafe(2)


def sanitize_text(column: str) -> Column:
    """Replace null text with an empty string, and invalid UTF-8 bytes with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col(column).cast("string"), F.lit("")))


def ascii_lower(text: Column) -> Column:
    """Lowercase A-Z only. ASCII text uses ``lower``, which is equivalent there and far faster than ``translate``."""
    translated = F.translate(
        text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    )
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        translated
    )


def row_key(doc_id: str, text: str) -> Column:
    """Build a string key for joining results back to their documents, even when ids are null or duplicated.

    The id is included unhashed: hashes collide across billions of rows, so one row's result could drop another row.
    """
    return F.concat_ws(":", F.hex(F.xxhash64(text)), F.col(doc_id).cast("string"))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any existing column."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Expand a struct's fields into top-level columns, replacing any columns with the same names."""
    temp_column = unique_column_name(df, "fields")
    struct_df = df.withColumn(temp_column, struct)
    fields = struct_df.schema[temp_column].dataType.names
    return struct_df.withColumns(
        {field: F.col(temp_column)[field] for field in fields}
    ).drop(temp_column)


def materialize_lookup_table(df: DataFrame, label: str) -> DataFrame:
    """Materialize a table of numeric and string columns. If it is small, add a broadcast hint to avoid a shuffle."""
    string_sizes = (
        F.octet_length(F.coalesce(name, F.lit("")))
        for name, dtype in df.dtypes
        if dtype == "string"
    )
    row_bytes = sum(string_sizes, F.lit(8 * (len(df.columns) + 1)))
    lookup_df, total_bytes = materialize_with_metric(df, label, F.sum(row_bytes))
    broadcast_threshold = int(
        df.sparkSession.conf.get(BROADCAST_BYTES_OPTION, str(_DEFAULT_BROADCAST_BYTES))
    )
    return (
        F.broadcast(lookup_df)
        if (total_bytes or 0) <= broadcast_threshold
        else lookup_df
    )
