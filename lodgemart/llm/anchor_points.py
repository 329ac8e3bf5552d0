"""Link all 64-bit fingerprints within a given Hamming distance using the anchor-points algorithm.

The anchors are the codewords of a covering code, so every fingerprint has a home anchor within the covering
radius. Any match within the threshold of that fingerprint lies within radius plus threshold of its home anchor.
Each fingerprint is therefore replicated to all anchors within that distance, and each anchor compares its home
fingerprints (residents) with all fingerprints routed to it (probes). See Afrati et al., "Fuzzy joins using
MapReduce", ICDE 2012.

A single code over all 64 bits would need thousands of replicas per fingerprint. The bits and the threshold are
therefore split into parts, such that any matching pair is within the per-part threshold on at least one part.
Each part is covered with radius 1 by a lengthened Hamming code. There are no false negatives.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import combinations, pairwise
from operator import xor

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodgemart.llm.corpus import materialize_lookup_table
from lodgemart.llm.forests import UnionFind
from lodgemart.llm.tasks import prepare_workers, ranges, spans_by_size

COVERING_RADIUS = 1

# Maximum number of rows in the broadcast table that routes fingerprints to anchors.
_MAX_ROUTES = 200_000
_PAIRS_PER_BATCH = 1 << 18
_CELL_KEYS = ["anchor", "tile"]


@dataclass(frozen=True)
class CoveringCode:
    """A lengthened Hamming code over a range of bits, with the distance threshold for that range.

    Each bit has a non-zero label, every label is used, and a word's syndrome is the XOR of the labels of its
    set bits. The anchors are the words with syndrome zero, and every other word is one bit flip from an anchor.
    """

    bits: range
    threshold: int

    @property
    def labels(self) -> dict[int, int]:
        """The label of each bit."""
        max_label = 2 ** ((len(self.bits) + 1).bit_length() - 1) - 1
        return {bit: index % max_label + 1 for index, bit in enumerate(self.bits)}

    def routes(self) -> Iterator[tuple[int, int, bool]]:
        """Yield the syndrome, bit-flip mask and home-anchor flag of every route to an anchor in range."""
        labels, seen_syndromes = self.labels, set()
        for distance in range(COVERING_RADIUS + self.threshold + 1):
            for flipped_bits in combinations(self.bits, distance):
                syndrome = reduce(xor, map(labels.get, flipped_bits), 0)
                yield syndrome, _bitmask(flipped_bits), syndrome not in seen_syndromes
                seen_syndromes.add(syndrome)

    def syndrome(self, fingerprint: Column) -> Column:
        """Compute the fingerprint's syndrome over this code's bits."""
        labels, syndrome = self.labels, F.lit(0)
        for check_bit in range(max(labels.values()).bit_length()):
            parity_mask = _bitmask(
                bit for bit, label in labels.items() if label >> check_bit & 1
            )
            syndrome += (
                F.bit_count(fingerprint.bitwiseAND(F.lit(parity_mask).cast("long")))
                % 2
                * (1 << check_bit)
            )
        return syndrome


def build_covering_codes(max_distance: int, parts: int) -> list[CoveringCode]:
    """Build codes over disjoint bit ranges so that any pair within ``max_distance`` meets at least one threshold."""
    if not 0 <= max_distance < 64 or parts < 1:
        raise ValueError("max_distance must be 0 to 63, and parts at least 1")
    parts = min(parts, max_distance + 1)
    bit_ranges = pairwise(64 * part // parts for part in range(parts + 1))
    return [
        CoveringCode(range(*bounds), (max_distance + 1 + part) // parts - 1)
        for part, bounds in enumerate(bit_ranges)
    ]


def link_fingerprints(
    fingerprints_df: DataFrame,
    max_distance: int,
    *,
    parts: int = 3,
    tile_rows: int = 4096,
) -> DataFrame:
    """Return edges ``a``, ``b`` over distinct ``fingerprint`` values, with the same connectivity as all matching pairs.

    At distance 4, three parts produce 32 replicas per fingerprint and compare one random pair in 5,000. Two parts
    produce 188 replicas and compare one in 700,000, which pays off above a few billion fingerprints. An anchor with
    more than ``tile_rows`` probes is split into tiles of about that many probes and residents.
    """
    prepare_workers(fingerprints_df.sparkSession)
    cells_df = _split_skewed_anchors(
        _route_to_anchors(fingerprints_df, build_covering_codes(max_distance, parts)),
        tile_rows,
    )

    def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _find_spanning_edges(rows, max_distance)
            for rows in _rebatch_by_cell(batches)
        )

    return (
        cells_df.repartition(*_CELL_KEYS)
        .sortWithinPartitions(*_CELL_KEYS, "is_resident")
        .mapInArrow(find_edges, "a long, b long")
    )


def _bitmask(bits: Iterable[int]) -> int:
    """Return a signed 64-bit mask with only the given bits set."""
    return sum(-(1 << bit) if bit == 63 else 1 << bit for bit in bits)


def _route_to_anchors(
    fingerprints_df: DataFrame, codes: list[CoveringCode]
) -> DataFrame:
    routes = []
    for part, code in enumerate(codes):
        for syndrome, flip_mask, is_home in code.routes():
            routes.append(
                {
                    "route_key": syndrome * len(codes) + part,
                    "flips": flip_mask,
                    "is_home": is_home,
                }
            )
            if len(routes) > _MAX_ROUTES:
                raise ValueError("this distance needs more parts")
    routes_array = F.from_json(
        F.lit(json.dumps(routes)),
        "array<struct<route_key: int, flips: long, is_home: boolean>>",
    )
    routes_df = fingerprints_df.sparkSession.range(1, numPartitions=1).select(
        F.inline(routes_array)
    )

    fingerprint = F.col("fingerprint")
    part_structs = [
        F.struct(
            F.lit(part).alias("part"),
            (code.syndrome(fingerprint) * len(codes) + part).alias("route_key"),
            fingerprint.bitwiseAND(F.lit(_bitmask(code.bits)).cast("long")).alias(
                "word"
            ),
        )
        for part, code in enumerate(codes)
    ]
    routed_df = fingerprints_df.select(
        "fingerprint", F.inline(F.array(*part_structs))
    ).join(F.broadcast(routes_df), "route_key")
    # A hash collision between anchors is harmless: it only adds candidate pairs.
    anchor = F.xxhash64("part", F.col("word").bitwiseXOR(F.col("flips")))
    return routed_df.select(anchor.alias("anchor"), "fingerprint", "is_home")


def _split_skewed_anchors(routed_df: DataFrame, tile_rows: int) -> DataFrame:
    """Split each anchor into a grid of tiles, replicating each resident across a row and each probe across a column."""
    grid_sizes_df = routed_df.groupBy("anchor").agg(
        F.ceil(F.count_if("is_home") / tile_rows).alias("rows"),
        F.ceil(F.count("*") / tile_rows).alias("columns"),
    )
    skewed_df = materialize_lookup_table(
        grid_sizes_df.filter(F.col("columns") > 1), "crowded_anchors"
    )
    num_rows = F.greatest("rows", F.lit(1))
    num_columns = F.greatest("columns", F.lit(1))
    resident_flags = F.when(F.col("is_home"), F.lit([False, True])).otherwise(
        F.lit([False])
    )
    flagged_df = routed_df.join(skewed_df, "anchor", "left").withColumn(
        "is_resident", F.explode(resident_flags)
    )

    is_resident = F.col("is_resident")
    salt = F.xxhash64("fingerprint")
    last_replica = F.when(is_resident, num_columns).otherwise(num_rows) - 1
    replicated_df = flagged_df.withColumn(
        "copy", F.explode(F.sequence(F.lit(0), last_replica))
    )
    row = F.when(is_resident, F.pmod(salt, num_rows)).otherwise(F.col("copy"))
    column = F.when(is_resident, F.col("copy")).otherwise(F.pmod(salt, num_columns))
    return replicated_df.select(
        "anchor",
        (row * num_columns + column).alias("tile"),
        is_resident.cast("long"),
        "fingerprint",
    )


def _rebatch_by_cell(batches: Iterable[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Rebatch sorted rows into columnar arrays so that no (anchor, tile) cell spans two batches."""
    buffer = np.empty((4, 0), np.int64)
    for batch in batches:
        rows = np.concatenate(
            [buffer, [column.to_numpy() for column in batch.columns]], axis=1
        )
        if last_cell_start := _find_cell_starts(rows)[-1]:
            yield rows[:, :last_cell_start]
        buffer = rows[:, last_cell_start:]
    if buffer.size:
        yield buffer


def _find_cell_starts(rows: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.append(True, (rows[:2, 1:] != rows[:2, :-1]).any(axis=0)))


def _find_spanning_edges(rows: np.ndarray, max_distance: int) -> pa.RecordBatch:
    """Return a spanning forest of the matching resident-probe pairs. Probes must sort first within each cell."""
    _, _, is_resident, fingerprints = rows
    cell_starts = _find_cell_starts(rows)
    resident_indices = np.flatnonzero(is_resident)
    cell_indices = np.searchsorted(cell_starts, resident_indices, "right") - 1
    probe_starts = cell_starts[cell_indices]
    probe_counts = np.add.reduceat(1 - is_resident, cell_starts)[cell_indices]

    nodes, node_ids = np.unique(fingerprints, return_inverse=True)
    forest = UnionFind(len(nodes))
    bits = fingerprints.astype(np.uint64)
    for span in spans_by_size(probe_counts, _PAIRS_PER_BATCH):
        left = np.repeat(resident_indices[span], probe_counts[span])
        right = ranges(probe_starts[span], probe_counts[span])
        is_match = np.bitwise_count(bits[left] ^ bits[right]) <= max_distance
        forest.link(node_ids[left[is_match]], node_ids[right[is_match]])
    is_non_root = forest.root != np.arange(len(nodes))
    return pa.record_batch(
        {"a": nodes[is_non_root], "b": nodes[forest.root[is_non_root]]}
    )
