"""Write a corpus as one compressed stream of token ids in document order, and read it back.

The stream is split into parts, one per task, and each part into segments of whole documents. A segment is one
Parquet row that lists its documents and stores their ids as ``range_coder`` blocks: one block, or several if
a single document exceeds the block size. Parquet is only the container format. It provides Spark's commit
protocol, support for any storage Spark can access, and column pruning to read document lists without the blocks.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgemart.llm.corpus import read_corpus_table, sanitize_text
from lodgemart.llm.pieces import PiecewiseEncoder, pack_ids
from lodgemart.llm.range_coder import (
    MAX_ALPHABET,
    MAX_BLOCK_IDS,
    decode_block,
    encode_block,
)
from lodgemart.llm.tasks import BATCH_BYTES, batches_by_bytes, prepare_workers
from lodgemart.llm.vocabularies import (
    BYTE_BPE,
    broadcast_tokenizer,
    make_bulk_piece_encoder,
    safe_marks,
    safe_separators,
    tokenizer_path,
)
from lodgemart.sources.scratch import resolve_output_folder

# ``offset`` is the number of ids in the preceding segments of the same part.
_SEGMENT_SCHEMA = "part int, offset long, n_ids long, doc_ids array<long>, doc_lengths array<int>, blocks array<binary>"

# Blocks are large and already compressed. Small row groups keep writer and reader memory usage low.
_PARQUET_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(8 << 20),
    "parquet.page.size.row.check.min": "1",
}

_Document = tuple[int | None, np.ndarray]


def token_file_round_trip(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents as token files, then read back each document's start offset, token count and checksum."""
    path = resolve_output_folder(spark, output_dir, "tokens")
    docs = read_corpus_table(spark, data_dir, "documents")
    write_token_files(docs, path, tokenizer_path(BYTE_BPE, tokenizer_dir), end_id=2)
    stored_df = read_token_files(spark, path, packed=True)
    return stored_df.select(
        "doc_id", "start", "n_tokens", F.crc32("token_ids").alias("ids_crc32")
    )


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_file: str,
    *,
    end_id: int,
    block_ids: int = MAX_BLOCK_IDS,
    doc_id: str = "doc_id",
    text: str = "text",
) -> None:
    """Write each document's token ids followed by ``end_id``, in ascending order of integer document id.

    ``path`` must not already exist. A null or empty text produces only ``end_id``, and texts are never
    truncated. Null ids sort first. Rows with duplicate ids are all written, ordered by text hash. Empty input
    produces a folder that reads back as empty. Other columns are ignored.
    """
    if not 0 < block_ids <= MAX_BLOCK_IDS or not 0 <= end_id < MAX_ALPHABET:
        raise ValueError(
            f"block_ids must be 1 to {MAX_BLOCK_IDS}, and end_id 0 to {MAX_ALPHABET - 1}"
        )
    prepare_workers(docs.sparkSession)
    definition = broadcast_tokenizer(docs.sparkSession, tokenizer_file)

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        offset = 0
        for segment in _group_into_segments(
            _encode_documents(batches, _get_encoder(definition.value), end_id),
            block_ids,
        ):
            doc_ids, id_lists = zip(*segment)
            ids = np.concatenate(id_lists)
            blocks = [
                encode_block(ids[start : start + block_ids])
                for start in range(0, len(ids), block_ids)
            ]
            yield pa.record_batch(
                {
                    "part": pa.array([TaskContext.get().partitionId()], pa.int32()),
                    "offset": pa.array([offset], pa.int64()),
                    "n_ids": pa.array([len(ids)], pa.int64()),
                    "doc_ids": pa.array([doc_ids], pa.list_(pa.int64())),
                    "doc_lengths": pa.array(
                        [list(map(len, id_lists))], pa.list_(pa.int32())
                    ),
                    "blocks": pa.array([blocks], pa.list_(pa.binary())),
                }
            )
            offset += len(ids)

    sort_keys = "doc_id", F.xxhash64("text")
    texts_df = docs.select(
        F.col(doc_id).cast("long").alias("doc_id"),
        F.col(text).cast("string").alias("text"),
    )
    sorted_df = (
        texts_df.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .withColumn("text", sanitize_text("text"))
    )
    sorted_df.mapInArrow(encode_partition, _SEGMENT_SCHEMA).write.options(
        **_PARQUET_OPTIONS
    ).parquet(path)


def read_token_files(
    spark: SparkSession, path: str, *, packed: bool = False
) -> DataFrame:
    """Read each document's ``doc_id``, ``start`` offset in the full stream, ``n_tokens`` and ``token_ids``.

    ``token_ids`` includes the end id. It is an array, or a binary of little-endian 32-bit integers if ``packed``
    is set. A block checksum mismatch fails the read. One total per part is collected to compute the part offsets.
    """
    prepare_workers(spark)
    segments_df = spark.read.schema(_SEGMENT_SCHEMA).parquet(path)
    part_totals = dict(sorted(segments_df.groupBy("part").sum("n_ids").collect()))
    part_offsets = dict(zip(part_totals, accumulate(part_totals.values(), initial=0)))

    def decode_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for segment in (row for batch in batches for row in batch.to_struct_array()):
            ids = np.concatenate(
                [decode_block(block.as_py()) for block in segment["blocks"]]
            )
            doc_offsets = np.concatenate(
                [[0], np.cumsum(segment["doc_lengths"].values.to_numpy())]
            )
            id_lists = pa.ListArray.from_arrays(doc_offsets.astype(np.int32), ids)
            yield pa.record_batch(
                {
                    "doc_id": segment["doc_ids"].values,
                    "start": part_offsets[segment["part"].as_py()]
                    + segment["offset"].as_py()
                    + doc_offsets[:-1],
                    "n_tokens": np.diff(doc_offsets),
                    "token_ids": pack_ids(id_lists) if packed else id_lists,
                }
            )

    output_schema = f"doc_id long, start long, n_tokens long, token_ids {'binary' if packed else 'array<int>'}"
    return segments_df.mapInArrow(decode_segments, output_schema)


def _encode_documents(
    batches: Iterable[pa.RecordBatch], encoder: PiecewiseEncoder, end_id: int
) -> Iterator[_Document]:
    end_token = np.array([end_id], np.int32)
    for batch in batches:
        encoded = (
            encoder.encode(texts, BATCH_BYTES)
            for texts in batches_by_bytes(batch["text"], BATCH_BYTES)
        )
        id_lists = (
            np.concatenate([ids.values.to_numpy(), end_token])
            for encoded_batch in encoded
            for ids in encoded_batch
        )
        yield from zip(batch["doc_id"].to_pylist(), id_lists)


def _group_into_segments(
    documents: Iterable[_Document], block_ids: int
) -> Iterator[list[_Document]]:
    segment, num_ids = [], 0
    for doc_id, ids in documents:
        if segment and num_ids + len(ids) > block_ids:
            yield segment
            segment, num_ids = [], 0
        segment.append((doc_id, ids))
        num_ids += len(ids)
    if segment:
        yield segment


@lru_cache(maxsize=1)
def _get_encoder(definition: bytes) -> PiecewiseEncoder:
    """Return an encoder cached per Python worker, so that encoded pieces are reused across tasks."""
    config = json.loads(definition)
    return PiecewiseEncoder(
        make_bulk_piece_encoder(definition),
        safe_separators(config),
        marks=safe_marks(config),
    )
