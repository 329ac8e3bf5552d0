"""Assign rows to shards using Maglev consistent hashing.

Each shard has its own permutation of the slots in a prime-sized lookup table, and the shards claim their next
free slot in round-robin order (Eisenbud et al., "Maglev", NSDI 2016). Slot counts therefore differ by at most
one, and adding or removing a shard reassigns few other slots. A row goes to the shard that owns the slot its
key hashes to. The table depends only on the shard names, never on the data, and is broadcast.
"""

from __future__ import annotations

import hashlib
import json
import math
from collections.abc import Iterator, Sequence
from itertools import count, cycle, islice

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgemart.llm.corpus import read_corpus_table, sanitize_text
from lodgemart.sources.scratch import resolve_output_folder

TABLE_SIZE = 65_537

# Size limit for the broadcast table. Large enough to balance 10,000 shards to within one percent.
MAX_TABLE_SIZE = 1_000_003


def document_shards(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    shards: int = 64,
) -> DataFrame:
    """Write the documents sharded by id, then read back each document's shard, slot and size in bytes."""
    docs = read_corpus_table(spark, data_dir, "documents")
    stored_df = write_shards(
        docs,
        resolve_output_folder(spark, output_dir, "shards"),
        numbered_shards(shards),
    )
    return stored_df.select(
        "doc_id",
        "shard",
        "slot",
        F.octet_length(sanitize_text("text")).cast("long").alias("n_bytes"),
    )


def numbered_shards(shards: int) -> list[str]:
    """Return sequential shard names that remain stable when more shards are added."""
    return [f"shard-{index:05d}" for index in range(shards)]


def assign_shards(
    df: DataFrame,
    shards: Sequence[str],
    *,
    keys: Sequence[str] = ("doc_id",),
    table_size: int = TABLE_SIZE,
) -> DataFrame:
    """Add or replace the ``slot`` and ``shard`` columns without a shuffle.

    Only the keys are hashed, so other columns may have any content or size. Rows with equal keys, including null
    keys, go to the same shard; add a key column to spread a hot key. Empty input produces empty output.
    """
    owners = F.from_json(
        F.lit(json.dumps(fill_table(shards, table_size))), "array<string>"
    )
    lookup_df = df.sparkSession.range(1, numPartitions=1).select(
        F.posexplode(owners).alias("slot", "shard")
    )
    hashed_df = df.withColumn(
        "slot", F.pmod(F.xxhash64(*keys), F.lit(table_size)).cast("int")
    ).drop("shard")
    return hashed_df.join(
        F.broadcast(lookup_df), hashed_df["slot"] == lookup_df["slot"]
    ).drop(lookup_df["slot"])


def write_shards(
    df: DataFrame,
    path: str,
    shards: Sequence[str],
    *,
    keys: Sequence[str] = ("doc_id",),
    table_size: int = TABLE_SIZE,
) -> DataFrame:
    """Write Parquet partitioned by shard and return the stored rows. ``path`` must not already exist.

    A large shard is written by multiple tasks, as multiple files.
    """
    sharded_df = assign_shards(df, shards, keys=keys, table_size=table_size)
    sharded_df.hint("rebalance", "shard").write.partitionBy("shard").parquet(path)
    return df.sparkSession.read.schema(sharded_df.schema).parquet(path)


def fill_table(shards: Sequence[str], table_size: int = TABLE_SIZE) -> list[str]:
    """Build the slot-to-shard lookup table. The result does not depend on the order of ``shards``."""
    if not 2 <= table_size <= MAX_TABLE_SIZE or not _is_prime(table_size):
        raise ValueError(f"table_size must be a prime up to {MAX_TABLE_SIZE}")
    if not 0 < len(set(shards)) == len(shards) <= table_size:
        raise ValueError(
            "there must be between one and table_size shards, all named differently"
        )
    owners: dict[int, str] = {}
    round_robin = cycle(
        [(shard, _slot_permutation(shard, table_size)) for shard in sorted(shards)]
    )
    for shard, permutation in islice(round_robin, table_size):
        owners[next(slot for slot in permutation if slot not in owners)] = shard
    return [owners[slot] for slot in range(table_size)]


def _slot_permutation(shard: str, table_size: int) -> Iterator[int]:
    """Return a shard's probe sequence. The table size is prime, so a fixed stride from any start visits every slot."""
    digest = hashlib.sha256(shard.encode()).digest()
    start = int.from_bytes(digest[:8]) % table_size
    stride = 1 + int.from_bytes(digest[8:16]) % (table_size - 1)
    return (position % table_size for position in count(start, stride))


def _is_prime(number: int) -> bool:
    return all(number % divisor for divisor in range(2, math.isqrt(number) + 1))
