"""A hierarchical navigable small-world (HNSW) index over one shard of unit vectors.

This is a vectorized version of Malkov and Yashunin (2018): inserts and queries are batched, and all searches
in a batch advance in lockstep. The input vectors must be in random order, because the first ones form the
upper layers.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property

import numpy as np

from lodgemart.llm.tasks import ranges, spans_by_size

_BATCH_SIZE = 256
_LINKS_PER_BATCH = 1 << 16
_ELEMENTS_PER_BATCH = 1 << 20

# A beam entry is packed into one sortable integer. From high to low bits: distance, node id, expanded flag.
_EXPANDED_FLAG = 1
_INFINITE_DISTANCE = int(np.float32(np.inf).view(np.int32)) << 32


class SmallWorldGraph:
    """HNSW graph where each layer has ``1 / degree`` of the nodes below it. Id ``size`` is the sentinel for no node."""

    def __init__(self, vectors: np.ndarray, layers: list[np.ndarray]):
        self.size, self.layers = len(vectors), layers
        self._vectors = np.vstack(
            [vectors, np.zeros_like(vectors[:1])], dtype=np.float32
        )

    @classmethod
    def build(
        cls, vectors: np.ndarray, degree: int = 16, beam: int = 48
    ) -> SmallWorldGraph:
        """Link each vector to ``degree`` earlier ones on each of its layers, with at most ``2 * degree`` links per node."""
        sizes = [len(vectors)]
        while sizes[-1] >= 2 * degree:
            sizes.append(sizes[-1] // degree)
        graph = cls(
            vectors,
            [np.full((size, 2 * degree), len(vectors), np.int32) for size in sizes],
        )
        for level, size in reversed(list(enumerate(sizes))):
            for start in range(0, size, _BATCH_SIZE):
                graph._insert(
                    np.arange(start, min(start + _BATCH_SIZE, size)),
                    level,
                    degree,
                    beam,
                )
        return graph

    def within(
        self,
        queries: np.ndarray,
        min_similarity: float,
        beam: int,
        query_nodes: np.ndarray | None = None,
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield distinct (query index, node) pairs that meet ``min_similarity``, in arrays of bounded size.

        A beam search finds a query's initial matches, and following links from every match finds the rest,
        even if they outnumber the beam width. A query that is in the graph also starts from its own node.
        A beam as wide as the graph includes every node, making the search exhaustive.
        """
        for start in range(0, len(queries), _BATCH_SIZE):
            batch = queries[start : start + _BATCH_SIZE].astype(np.float32)
            if beam >= self.size:
                seed_nodes = np.tile(np.arange(self.size), (len(batch), 1))
            else:
                seed_nodes = _unpack_node_ids(
                    self._search(
                        batch, self._descend(batch, 0, self.size), 0, beam, self.size
                    )
                )
            if query_nodes is not None:
                seed_nodes = np.column_stack(
                    [seed_nodes, query_nodes[start : start + _BATCH_SIZE]]
                )
            for query_indices, nodes in self._flood(batch, seed_nodes, min_similarity):
                yield query_indices + start, nodes

    def _insert(self, nodes: np.ndarray, level: int, degree: int, beam: int) -> None:
        batch, num_linked = self._vectors[nodes], nodes[0]
        # Nodes in the same batch are not yet reachable through the graph, so compare them directly.
        peers = np.where(nodes == nodes[:, None], self.size, nodes)
        entries = self._entries(peers, batch @ batch.T)
        if num_linked:
            search_results = self._search(
                batch, self._descend(batch, level, num_linked), level, beam, num_linked
            )
            entries = np.hstack([entries, search_results])
        neighbours = self._diverse(
            nodes, _unpack_node_ids(np.sort(entries)[:, :beam]), degree
        )
        self.layers[level][nodes, : neighbours.shape[1]] = neighbours
        self._link_back(
            np.repeat(nodes, neighbours.shape[1]),
            neighbours.ravel(),
            self.layers[level],
        )

    def _link_back(
        self, sources: np.ndarray, targets: np.ndarray, links: np.ndarray
    ) -> None:
        sources = sources[targets < self.size]
        targets = targets[targets < self.size]
        missing = np.flatnonzero((links[targets] != sources[:, None]).all(axis=1))
        missing = missing[np.argsort(targets[missing], kind="stable")]
        affected_nodes, counts = np.unique(targets[missing], return_counts=True)
        reverse_links = np.full((len(affected_nodes), counts.max(initial=1)), self.size)
        reverse_links[np.arange(reverse_links.shape[1]) < counts[:, None]] = sources[
            missing
        ]

        merged = np.sort(np.hstack([links[affected_nodes], reverse_links]))
        max_degree = links.shape[1]
        links[affected_nodes] = merged[:, :max_degree]
        degrees = (merged < self.size).sum(axis=1)
        for degree in np.unique(degrees[degrees > max_degree]):
            prune_mask = degrees == degree
            links[affected_nodes[prune_mask]] = self._diverse(
                affected_nodes[prune_mask], merged[prune_mask, :degree], max_degree
            )

    def _diverse(
        self, nodes: np.ndarray, candidates: np.ndarray, count: int
    ) -> np.ndarray:
        """Select each node's nearest candidates, preferring those closer to it than to any already selected."""
        similarities = np.where(
            candidates < self.size,
            self._similarities(self._vectors[nodes], candidates),
            -np.inf,
        )
        order = np.argsort(-similarities, axis=1, kind="stable")
        candidates = np.take_along_axis(candidates, order, 1)
        similarities = np.take_along_axis(similarities, order, 1)
        vectors = self._vectors.take(candidates, axis=0)
        is_diverse = vectors @ vectors.transpose(0, 2, 1) <= similarities[:, None, :]
        is_selected = candidates < self.size
        for rank in range(candidates.shape[1]):
            is_selected[:, rank + 1 :] &= (
                is_diverse[:, rank, rank + 1 :] | ~is_selected[:, rank, None]
            )
        return np.take_along_axis(
            candidates, np.argsort(~is_selected, axis=1, kind="stable")[:, :count], 1
        )

    def _descend(self, queries: np.ndarray, level: int, num_linked: int) -> np.ndarray:
        """Find each query's entry point at ``level`` by greedy search through the layers above it."""
        entry_points = np.zeros((len(queries), 1), np.int64)
        for upper_level in range(len(self.layers) - 1, level, -1):
            entry_points = _unpack_node_ids(
                self._search(queries, entry_points, upper_level, 1, num_linked)
            )
        return entry_points

    def _search(
        self,
        queries: np.ndarray,
        entry_points: np.ndarray,
        level: int,
        beam: int,
        num_linked: int,
    ) -> np.ndarray:
        """Run a beam search over a layer's first ``num_linked`` nodes and return each query's fully expanded beam."""
        links = self.layers[level]
        active = np.arange(len(queries))
        visited = np.zeros((len(queries), self.size + 1), bool)
        visited[:, num_linked:] = visited[active[:, None], entry_points] = True
        beams = np.full(
            (len(queries), beam), _INFINITE_DISTANCE | self.size << 1 | _EXPANDED_FLAG
        )
        beams[:, :1] = self._entries(
            entry_points, self._similarities(queries, entry_points)
        )
        while len(active):
            active_beams = beams[active]
            rows = np.arange(len(active))
            nearest_unexpanded = (active_beams & _EXPANDED_FLAG).argmin(axis=1)
            active_beams[rows, nearest_unexpanded] |= _EXPANDED_FLAG
            neighbours = links.take(
                _unpack_node_ids(active_beams[rows, nearest_unexpanded]), axis=0
            )
            flat_indices = active[:, None] * visited.shape[1] + neighbours
            neighbours[visited.take(flat_indices)] = self.size
            visited.put(flat_indices, True)
            new_entries = self._entries(
                neighbours, self._similarities(queries[active], neighbours)
            )
            beams[active] = active_beams = np.sort(
                np.hstack([active_beams, new_entries])
            )[:, :beam]
            active = active[~(active_beams & _EXPANDED_FLAG).all(axis=1)]
        return beams

    def _flood(
        self, queries: np.ndarray, seed_nodes: np.ndarray, min_similarity: float
    ) -> Iterator[tuple[np.ndarray, ...]]:
        offsets, neighbours = self._undirected_links
        visited = np.zeros((len(queries), self.size + 1), bool)
        visited[:, self.size] = True

        def find_new_matches(
            query_indices: np.ndarray, nodes: np.ndarray
        ) -> tuple[np.ndarray, np.ndarray]:
            flat_indices = query_indices * visited.shape[1] + nodes
            flat_indices = np.sort(flat_indices[~visited.take(flat_indices)])
            visited.put(flat_indices, True)
            query_indices, nodes = np.divmod(
                flat_indices[np.diff(flat_indices, prepend=-1) > 0], visited.shape[1]
            )
            is_similar = (
                paired_dot_products(queries, query_indices, self._vectors, nodes)
                >= min_similarity
            )
            return query_indices[is_similar], nodes[is_similar]

        stack = [
            find_new_matches(
                np.repeat(np.arange(len(queries)), seed_nodes.shape[1]),
                seed_nodes.ravel(),
            )
        ]
        while stack:
            query_indices, nodes = stack.pop()
            yield query_indices, nodes
            degrees = offsets[nodes + 1] - offsets[nodes]
            for span in spans_by_size(degrees, _LINKS_PER_BATCH):
                candidates = neighbours.take(
                    ranges(offsets[nodes[span]], degrees[span])
                )
                if (
                    matches := find_new_matches(
                        np.repeat(query_indices[span], degrees[span]), candidates
                    )
                )[0].size:
                    stack.append(matches)

    @cached_property
    def _undirected_links(self) -> tuple[np.ndarray, np.ndarray]:
        """The bottom layer as an undirected graph in CSR format: per-node offsets and neighbour ids."""
        sources, columns = np.nonzero(self.layers[0] < self.size)
        targets = self.layers[0][sources, columns].astype(np.int64)
        edge_keys = np.unique(
            np.concatenate(
                [sources * self.size + targets, targets * self.size + sources]
            )
        )
        return (
            np.searchsorted(edge_keys, np.arange(self.size + 1) * self.size),
            edge_keys % self.size,
        )

    def _similarities(self, queries: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        return (self._vectors.take(nodes, axis=0) @ queries[:, :, None])[:, :, 0]

    def _entries(self, nodes: np.ndarray, similarities: np.ndarray) -> np.ndarray:
        # Non-negative floats sort in the same order as their bit patterns.
        distances = (
            np.maximum(1 - similarities, 0).view(np.int32).astype(np.int64) << 32
        )
        return (
            np.where(nodes < self.size, distances, _INFINITE_DISTANCE | _EXPANDED_FLAG)
            | nodes << 1
        )


def paired_dot_products(
    left: np.ndarray, left_rows: np.ndarray, right: np.ndarray, right_rows: np.ndarray
) -> np.ndarray:
    """Compute the dot product of each pair of rows, in batches to bound memory use."""
    products = np.empty(len(left_rows), left.dtype)
    batch_size = max(1, _ELEMENTS_PER_BATCH // left.shape[1])
    for start in range(0, len(products), batch_size):
        span = slice(start, start + batch_size)
        products[span] = np.einsum(
            "ij,ij->i",
            left.take(left_rows[span], axis=0),
            right.take(right_rows[span], axis=0),
        )
    return products


def _unpack_node_ids(entries: np.ndarray) -> np.ndarray:
    return (entries & 0xFFFFFFFF) >> 1
