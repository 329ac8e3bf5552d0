"""Union-find for reducing a task's links to one edge per node, so it never emits every pair in a clique."""

from __future__ import annotations

import numpy as np


class UnionFind:
    """Union-find over ``range(size)``. ``root`` maps each node to the smallest node in its component."""

    def __init__(self, size: int):
        self.root = np.arange(size)

    def link(self, left: np.ndarray, right: np.ndarray) -> None:
        """Merge each pair's components by attaching the higher root to the lower one, then compress all paths."""
        while (roots_differ := self.root[left] != self.root[right]).any():
            left = self.root[left[roots_differ]]
            right = self.root[right[roots_differ]]
            np.minimum.at(self.root, np.maximum(left, right), np.minimum(left, right))
            while ((grandparents := self.root[self.root]) != self.root).any():
                self.root = grandparents
