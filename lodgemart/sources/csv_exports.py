"""CSV export reader that preserves file order, uses per-file headers and parallelizes within a file.

``spark.read.csv`` is not suitable here. It applies one header to all files, but the files of an export
have different columns, and in multiline mode (quoted titles may contain line breaks) it reads each file in a
single task. Instead, files are read as splittable text and the lines are numbered once. Single-line records
stay in their partition, and only the fragments of multiline records are shuffled. One aggregation per chunk of
lines then gives each record its row number and file header, and Spark's CSV parser splits the fields.

CSV dialect: optional UTF-8 byte order mark, header row, comma delimiter, LF or CRLF, optional double quotes
escaped by doubling, no backslash escapes. Empty lines are skipped.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lodgemart.functions.text import null_if_missing
from lodgemart.operators.joins import join_null_safe
from lodgemart.session import (
    file_listing_options,
    session_options,
    get_shuffle_partitions,
)
from lodgemart.sources import filesystem
from lodgemart.sources.encodings import UTF_8, decoded
from lodgemart.sources.scratch import materialize, materialize_with_metric

BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"

_UP_TO_CLOSING_QUOTE = r'"(?:[^"]++|"")*+'
_FIELD_PATTERN = rf"(?:{_UP_TO_CLOSING_QUOTE})?+[^,\n]*+"
_ENDS_INSIDE_QUOTES = rf"\A(?:{_FIELD_PATTERN},)*+{_UP_TO_CLOSING_QUOTE}\z"
# Matches one CSV record within a larger string; empty lines do not match.
RECORD_PATTERN = rf"(?!\r?(?:\n|\z)){_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+"

_FILE_KEYS = ["load_date", "file_id", "source_file"]
# A chunk is a range of consecutive lines within a file split read by a single task.
_CHUNK_KEYS = ["source_file", "block", "stretch"]
CHUNK_LINES = 2**13

# Spark's default open cost adds 4 MB to each file's size. Tasks then get equal numbers of small files, with the
# largest all in one task, and that skew slows every downstream stage.
_BALANCED_SPLIT_OPTIONS = {"spark.sql.files.openCostInBytes": "4k"}
# Spark's part file counter has three digits, so at this many files per folder the names sort in write order.
_FILES_PER_FOLDER = 64
# Stop Hadoop from writing a checksum file per export on a mounted disk. Other filesystems ignore these options.
_NO_CHECKSUM_OPTIONS = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}


class MissingExportError(FileNotFoundError):
    """Raised when no export exists at the expected path."""


@dataclass(frozen=True)
class ParsedExport:
    """Parsed headers and records of an export. Both have ``load_date``, ``file_id`` and ``source_file``."""

    headers: DataFrame
    """One row per non-empty file, with its column names in ``header``."""
    records: DataFrame
    """One row per record, with a 1-based ``row_num`` per load date and the requested columns as strings."""


def parse_header(header: Column) -> Column:
    """Split a header into column names. Uses a regex because the CSV parser needs the field count up front."""

    def unquote(field: Column) -> Column:
        inner = F.substring(field, 2, F.length(field) - 2)
        return F.when(
            field.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))
        ).otherwise(field)

    return F.transform(
        F.regexp_extract_all(
            F.concat(F.lit(","), _strip_trailing_cr(header)),
            F.lit(f",({_FIELD_PATTERN})"),
        ),
        unquote,
    )


def unpack_archive(files: DataFrame, folder: str) -> None:
    """Write archived exports (one row per file) to ``<folder>/load_date=<day>/file_id=<n>/<file>``.

    Files that already exist are skipped.
    """
    spark = files.sparkSession
    if filesystem.has_data(spark, folder):
        files = files.join(
            spark.read.format("binaryFile").load(folder).select("file_id"),
            "file_id",
            "left_anti",
        )
    # File creation overhead dominates the write, so spread even a small archive across all tasks.
    contents = files.select("load_date", "file_id", "content").repartition(
        get_shuffle_partitions(spark), "file_id"
    )
    contents.write.mode("append").partitionBy("load_date", "file_id").text(folder)


def unpack_in_order(files: DataFrame, folder: str) -> None:
    """Write archived exports to a new folder, one file each, preserving their order but not their ids.

    Creating a folder costs as much as writing a small export, so consecutive files of a load share a partition,
    ``<folder>/load_date=<day>/file_id=<first file id>``, in which the file names sort in id order.
    """
    file_keys = ["load_date", "own_id"]
    load_window = Window.partitionBy("load_date").orderBy("own_id")
    files = files.select("load_date", F.col("file_id").alias("own_id"), "content")
    partition_mapping = (
        files.select(
            *file_keys,
            F.ceil(F.rank().over(load_window) / _FILES_PER_FOLDER).alias("run"),
        )
        .select(
            *file_keys,
            F.min("own_id")
            .over(Window.partitionBy("load_date", "run"))
            .alias("file_id"),
        )
        .distinct()
    )
    contents = (
        join_null_safe(files, partition_mapping, file_keys)
        .repartition(get_shuffle_partitions(files.sparkSession), "load_date", "file_id")
        .sortWithinPartitions("load_date", "file_id", "own_id")
        .drop("own_id")
    )
    contents.write.options(maxRecordsPerFile=1, **_NO_CHECKSUM_OPTIONS).partitionBy(
        "load_date", "file_id"
    ).text(folder)


def list_landed_loads(spark: SparkSession, folder: str) -> dict[date, str]:
    """Return the ``load_date=<day>`` partition paths of a landing folder, keyed by load date."""
    names = [
        name
        for name in filesystem.list_names(spark, folder)
        if name.startswith("load_date=")
    ]
    return {
        date.fromisoformat(name.partition("=")[2]): f"{folder}/{name}" for name in names
    }


def read_lines(
    spark: SparkSession, path: str, load_date: date | None = None, encoding: str = UTF_8
) -> DataFrame:
    """Read the lines of an export from a single file or a folder of files.

    Without ``load_date``, the folder must have ``load_date=<day>`` partitions. Files are ordered by
    their ``file_id=<n>`` partition if present, and otherwise by name. Bytes that are invalid in the
    encoding are decoded as the Unicode replacement character.
    """
    if not filesystem.has_data(spark, path):
        raise MissingExportError(f"there is no export at {path}")
    with session_options(spark, file_listing_options(spark)):
        lines = spark.read.text(path, lineSep="\n")
    if load_date is None and "load_date" not in lines.columns:
        raise ValueError(
            f"{path} has no load_date=<day> subfolders, so a load date must be given"
        )
    return with_source_metadata(lines, load_date).withColumn(
        "text", decoded(F.col("text"), encoding)
    )


def with_source_metadata(lines: DataFrame, load_date: date | None = None) -> DataFrame:
    """Add the load date, file id, file path and block offset to a batch or streaming text source."""
    return lines.select(
        (F.lit(load_date) if load_date else F.col("load_date").cast("date")).alias(
            "load_date"
        ),
        (F.col("file_id") if "file_id" in lines.columns else F.lit(0))
        .cast("bigint")
        .alias("file_id"),
        F.col("_metadata.file_path").alias("source_file"),
        F.col("_metadata.file_block_start").alias("block"),
        F.col("value").alias("text"),
    )


def parse_export(
    lines: DataFrame, columns: Sequence[str], chunk_lines: int = CHUNK_LINES
) -> ParsedExport:
    """Parse lines with source metadata into records with the given columns, matched by exact header name.

    Missing columns, missing fields and missing-value markers become null. A file that ends inside a quoted field
    fails the job, since its record boundaries are ambiguous. ``chunk_lines`` does not affect the result.
    """
    text, line_id = F.col("text"), F.col("line")
    numbered_lines = lines.withColumn(
        "line", F.monotonically_increasing_id()
    ).withColumns(
        {
            "stretch": F.expr(f"line div {chunk_lines}"),
            "opens": F.when(text.contains('"'), text.rlike(_ENDS_INSIDE_QUOTES)),
        }
    )
    # Materialize to keep the line ids stable, since another read could split the files differently.
    with session_options(lines.sparkSession, _BALANCED_SPLIT_OPTIONS):
        lines, has_multiline_records = materialize_with_metric(
            numbered_lines, "export_lines", F.bool_or("opens")
        )
    if has_multiline_records:
        lines = _merge_multiline_records(lines, chunk_lines)

    chunk_metadata, max_fields = materialize_with_metric(
        _build_chunk_metadata(lines, columns), "export_outline", F.max("width")
    )
    records = (
        lines.filter(~_is_blank())
        .join(
            chunk_metadata.drop("load_date", "file_id", "header"), _CHUNK_KEYS, "left"
        )
        .withColumn(
            "index",
            line_id
            - F.col("first_line")
            - _count_below(F.col("blanks"), line_id, chunk_lines),
        )
        .filter(line_id != F.coalesce("header_line", F.lit(-1)))
        .transform(_with_fields, max_fields or 1)
    )
    value_columns = [
        null_if_missing(F.get("fields", F.col("positions")[i])).alias(name)
        for i, name in enumerate(columns)
    ]
    return ParsedExport(
        headers=chunk_metadata.filter(F.col("header_line").isNotNull()).select(
            *_FILE_KEYS, "header"
        ),
        records=records.select(
            *_FILE_KEYS,
            (F.col("first_row_num") + F.col("index")).alias("row_num"),
            *value_columns,
        ),
    )


def _merge_multiline_records(lines: DataFrame, chunk_lines: int) -> DataFrame:
    """Merge each multiline record into its first line and leave its continuation lines blank."""
    line_id = F.col("line")
    boundaries = F.col("flips")
    num_prior_boundaries = F.col("flips_before")
    is_continuation = (num_prior_boundaries % 2 == 1) != F.col("starts_open")
    opening_line = F.when(
        is_continuation,
        F.coalesce(F.get(boundaries, num_prior_boundaries - 1), "open_since"),
    ).when(F.get(boundaries, num_prior_boundaries) == line_id, line_id)
    tagged_lines = (
        lines.join(
            materialize(_find_multiline_boundaries(lines), "quote_flips"),
            _CHUNK_KEYS,
            "left",
        )
        .withColumn("flips_before", _count_below(boundaries, line_id, chunk_lines))
        .withColumn("opening_line", opening_line)
    )
    fragments = F.sort_array(
        F.collect_list(F.struct("block", "stretch", "line", "text"))
    )

    def merge_into_first_line(fragment: Column, index: Column) -> Column:
        return fragment.withField(
            "text", F.when(index == 0, F.array_join("pieces.text", "\n")).otherwise("")
        )

    is_single_line = F.col("opening_line").isNull()
    grouped_fragments = (
        tagged_lines.filter(~is_single_line)
        .groupBy(*_FILE_KEYS, "opening_line")
        .agg(fragments.alias("pieces"))
    )
    merged_lines = materialize(
        grouped_fragments.select(
            *_FILE_KEYS, F.inline(F.transform("pieces", merge_into_first_line))
        ),
        "broken_records",
    )
    return (
        tagged_lines.filter(is_single_line)
        .select(merged_lines.columns)
        .unionByName(merged_lines)
    )


def _find_multiline_boundaries(lines: DataFrame) -> DataFrame:
    """Find the lines that start or end a multiline record (``flips``) for each chunk that overlaps one.

    A task cannot know whether its chunk starts inside a quoted field (``starts_open``) of a record that began on an
    earlier line (``open_since``), so it evaluates both cases. Each chunk preserves, inverts or resets the quote state.
    The actual state at the start of a chunk is therefore the last reset value, inverted once per inverting chunk since.
    """
    stays_open = (
        F.concat(F.lit('"'), "text").rlike(_ENDS_INSIDE_QUOTES).alias("stays_open")
    )
    transitions = F.sort_array(
        F.collect_list(
            F.when(F.col("opens").isNotNull(), F.struct("line", "opens", stays_open))
        )
    )

    def find_boundaries(starts_open: bool) -> Column:
        def append_if_boundary(acc: Column, transition: Column) -> Column:
            is_boundary = F.when(
                (F.size(acc) % 2 == 1) != starts_open, ~transition.stays_open
            ).otherwise(transition.opens)
            return F.when(is_boundary, F.array_append(acc, transition.line)).otherwise(
                acc
            )

        return F.aggregate(
            "outcomes", F.array().cast("array<bigint>"), append_if_boundary
        )

    file_window = Window.partitionBy("source_file").orderBy("block", "stretch")
    preceding_window = file_window.rowsBetween(Window.unboundedPreceding, -1)
    opens_quote = F.size("if_closed") % 2 == 1
    keeps_quote_open = F.size("if_open") % 2 == 0
    is_inverted = F.col("inverted")
    starts_open = F.col("starts_open")
    reset_state = F.last(
        F.when(opens_quote == keeps_quote_open, opens_quote != is_inverted),
        ignorenulls=True,
    ).over(preceding_window)
    has_unclosed_quote = F.lead("block").over(file_window).isNull() & F.when(
        starts_open, keeps_quote_open
    ).otherwise(opens_quote)
    unclosed_quote_error = F.raise_error(
        F.concat(F.lit("a quoted field is never closed in "), "source_file")
    )
    boundaries = (
        F.when(has_unclosed_quote, unclosed_quote_error)
        .when(starts_open, F.col("if_open"))
        .otherwise(F.col("if_closed"))
    )
    return (
        lines.groupBy(*_CHUNK_KEYS)
        .agg(transitions.alias("outcomes"))
        .select(
            *_CHUNK_KEYS,
            find_boundaries(False).alias("if_closed"),
            find_boundaries(True).alias("if_open"),
        )
        .withColumn(
            "inverted",
            F.count_if(opens_quote & ~keeps_quote_open).over(preceding_window) % 2 == 1,
        )
        .withColumn("starts_open", F.coalesce(reset_state, F.lit(False)) != is_inverted)
        .withColumn("flips", boundaries)
        .withColumn(
            "open_since",
            F.last(F.array_max("flips"), ignorenulls=True).over(preceding_window),
        )
        .filter(starts_open | (F.size("flips") > 0))
        .select(*_CHUNK_KEYS, "starts_open", "open_since", "flips")
    )


def _build_chunk_metadata(lines: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute row number offsets and the requested columns' header positions for each chunk with records."""
    record_line = F.when(~_is_blank(), F.col("line"))
    chunks = lines.groupBy("load_date", "file_id", *_CHUNK_KEYS).agg(
        F.min("line").alias("first_line"),
        F.sort_array(F.collect_list(F.when(_is_blank(), F.col("line")))).alias(
            "blanks"
        ),
        F.count(record_line).alias("count"),
        F.min(record_line).alias("first_record_line"),
        F.min_by("text", record_line).alias("first_record"),
    )
    file_window = Window.partitionBy("load_date", "source_file").orderBy(
        "block", "stretch"
    )
    load_window = Window.partitionBy("load_date").orderBy("file_id", *_CHUNK_KEYS)
    record_count = F.col("count")
    has_header = F.col("has_header")
    positions = F.transform(
        F.lit(list(columns)),
        lambda name: F.array_position("header", name).cast("int") - 1,
    )
    return (
        chunks.filter(record_count > 0)
        .repartition("load_date")
        .withColumns(
            {
                "has_header": F.row_number().over(file_window) == 1,
                "header": F.first("first_record").over(file_window),
            }
        )
        .withColumn(
            "first_row_num",
            F.sum(record_count - has_header.cast("int")).over(load_window)
            - record_count
            + 1,
        )
        .withColumn("header", parse_header(F.col("header")))
        .select(
            "load_date",
            "file_id",
            *_CHUNK_KEYS,
            "first_line",
            "blanks",
            "first_row_num",
            "header",
            F.when(has_header, F.col("first_record_line")).alias("header_line"),
            F.size("header").alias("width"),
            positions.alias("positions"),
        )
    )


def _with_fields(records: DataFrame, widest: int) -> DataFrame:
    """Parse each record into a ``fields`` array, using a much cheaper comma split when it has no quotes."""
    text = _strip_trailing_cr(F.col("text"))
    field_names = [f"field_{i}" for i in range(widest)]
    # The parser is slow on records with fewer fields than its schema, so pad records from narrower files.
    padded = F.when(
        F.col("text").contains('"'),
        F.concat(text, F.repeat(F.lit(","), widest - F.col("width"))),
    )
    parsed = F.from_csv(
        padded, ", ".join(f"{name} string" for name in field_names), {"escape": '"'}
    )
    parsed_fields = F.array([F.col("parsed")[name] for name in field_names])
    fields = F.when(F.col("parsed").isNull(), F.split(text, ",")).otherwise(
        parsed_fields
    )
    return records.withColumn("parsed", parsed).withColumn("fields", fields)


def _count_below(sorted_array: Column, value: Column, max_length: int) -> Column:
    """Count the elements of an ascending array below ``value``, using binary search unless the array is short."""
    steps = F.lit([2**power for power in reversed(range(max_length.bit_length()))])

    def advance(count: Column, step: Column) -> Column:
        return F.when(
            F.get(sorted_array, count + step - 1) < value, count + step
        ).otherwise(count)

    return (
        F.when(
            F.size(sorted_array) > max_length.bit_length(),
            F.aggregate(steps, F.lit(0), advance),
        )
        .when(
            F.size(sorted_array) > 0,
            F.size(F.filter(sorted_array, lambda x: x < value)),
        )
        .otherwise(0)
    )


def _is_blank() -> Column:
    return F.col("text").isin("", "\r")


def _strip_trailing_cr(record: Column) -> Column:
    return F.when(
        record.endswith("\r"), F.left(record, F.length(record) - 1)
    ).otherwise(record)
