"""A Hierarchical Navigable Small World (HNSW) index over one shard of vectors. Runs on executors.

See Malkov and Yashunin, "Efficient and robust approximate nearest neighbor search using hierarchical
navigable small world graphs", 2018. Searches and insertions are batched so that they can be vectorised
with NumPy.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from matinee.operators.arrays import positions_in_runs, run_bounds

NO_NODE = -1
_INSERT_BATCH_SIZE = 256


def layer_shapes(num_nodes: int, degree: int) -> list[tuple[int, int]]:
    """Return the node count and maximum neighbours per node for each layer, bottom layer first.

    Nodes are numbered in random order, so the first ``1 / degree`` of a layer's nodes are a uniform
    sample for the layer above. Node 0 is the entry point and belongs to every layer.
    """
    shapes = [(num_nodes, 2 * degree)]
    while (num_nodes := num_nodes // degree) > 1:
        shapes.append((num_nodes, degree))
    return shapes


@dataclass(frozen=True)
class HnswGraph:
    """An HNSW graph of unit vectors. ``neighbours`` concatenates all adjacency lists, padded with -1."""

    points: np.ndarray
    neighbours: np.ndarray
    degree: int

    @classmethod
    def build(cls, points: np.ndarray, degree: int, beam_width: int) -> HnswGraph:
        size = sum(
            num_nodes * width for num_nodes, width in layer_shapes(len(points), degree)
        )
        graph = cls(points, np.full(size, NO_NODE, np.int32), degree)
        inserted = 1
        while inserted < len(points):
            batch = np.arange(
                inserted, min(len(points), inserted + min(inserted, _INSERT_BATCH_SIZE))
            )
            graph._insert(batch, beam_width)
            inserted += len(batch)
        return graph

    @property
    def layers(self) -> list[np.ndarray]:
        """Per-layer views of ``neighbours``, with one adjacency list per node, top layer first."""
        layers, start = [], 0
        for num_nodes, width in layer_shapes(len(self.points), self.degree):
            layers.append(
                self.neighbours[start : start + num_nodes * width].reshape(
                    num_nodes, width
                )
            )
            start += num_nodes * width
        return layers[::-1]

    def search(self, queries: np.ndarray, beam_width: int) -> np.ndarray:
        """Return ``beam_width`` approximate nearest neighbours per unit query vector, nearest first."""
        results = []
        for start in range(0, len(queries), _INSERT_BATCH_SIZE):
            batch = queries[start : start + _INSERT_BATCH_SIZE]
            *upper_layers, base_layer = self.layers
            entry_nodes = np.zeros(len(batch), np.int32)
            for layer in upper_layers:
                entry_nodes = self._explore(layer, batch, entry_nodes, 1)[:, 0]
            results.append(self._explore(base_layer, batch, entry_nodes, beam_width))
        return np.concatenate(results)

    def _explore(
        self,
        layer: np.ndarray,
        queries: np.ndarray,
        entry_nodes: np.ndarray,
        beam_width: int,
    ) -> np.ndarray:
        """Run beam search on one layer, expanding each query's nearest unexpanded node until none remain."""
        active = np.arange(len(queries))
        nodes = np.full((len(queries), beam_width), NO_NODE, np.int32)
        cosines = np.full(nodes.shape, -np.inf, np.float32)
        nodes[:, 0], cosines[:, 0] = entry_nodes, np.einsum(
            "qd,qd->q", queries, self.points[entry_nodes]
        )
        # NO_NODE padding indexes the last column, a sentinel that starts out visited and expanded.
        visited, expanded = np.zeros((2, len(queries), len(layer) + 1), bool)
        visited[active, entry_nodes] = visited[:, NO_NODE] = expanded[:, NO_NODE] = True
        while True:
            priorities = np.where(
                expanded[active[:, None], nodes[active]], -np.inf, cosines[active]
            )
            has_unexpanded = priorities.max(axis=1) > -np.inf
            if not has_unexpanded.any():
                return np.take_along_axis(nodes, np.argsort(-cosines, axis=1), axis=1)
            active = active[has_unexpanded]
            current = nodes[active, priorities.argmax(axis=1)[has_unexpanded]]
            expanded[active, current] = True
            neighbours = layer[current]
            rows, columns = np.nonzero(~visited[active[:, None], neighbours])
            query_indices = active[rows]
            new_nodes = neighbours[rows, columns]
            visited[query_indices, new_nodes] = True
            candidates = np.full(neighbours.shape, NO_NODE, np.int32)
            scores = np.full(neighbours.shape, -np.inf, np.float32)
            candidates[rows, columns] = new_nodes
            scores[rows, columns] = np.einsum(
                "qd,qd->q", queries[query_indices], self.points[new_nodes]
            )
            candidates = np.hstack([nodes[active], candidates])
            scores = np.hstack([cosines[active], scores])
            top_k = (
                np.arange(len(active))[:, None],
                np.argpartition(scores, -beam_width, axis=1)[:, -beam_width:],
            )
            nodes[active], cosines[active] = candidates[top_k], scores[top_k]

    def _insert(self, batch: np.ndarray, beam_width: int) -> None:
        entry_nodes = np.zeros(len(batch), np.int32)
        for layer in self.layers:
            new_nodes = batch[batch < len(layer)]
            nearest = self._explore(
                layer,
                self.points[batch],
                entry_nodes,
                beam_width if len(new_nodes) else 1,
            )
            entry_nodes = nearest[:, 0]
            if len(new_nodes):
                # Nodes in the same batch are not reachable through the graph yet, so compare them directly.
                cosines = self.points[new_nodes] @ self.points[new_nodes].T
                np.fill_diagonal(cosines, np.inf)
                batch_neighbours = new_nodes[
                    np.argsort(-cosines, axis=1)[:, 1 : self.degree + 1]
                ]
                self._choose_links(
                    layer,
                    new_nodes,
                    np.hstack([nearest[: len(new_nodes)], batch_neighbours]),
                )
                self._link_back(layer, new_nodes)

    def _link_back(self, layer: np.ndarray, new_nodes: np.ndarray) -> None:
        """Add reverse edges by reselecting neighbours from existing edges and the nearest new incoming ones."""
        width = layer.shape[1]
        sources = np.repeat(new_nodes, width)
        targets = layer[new_nodes].ravel()
        is_new = (targets != NO_NODE) & (layer[targets] != sources[:, None]).all(axis=1)
        sources = sources[is_new]
        targets = targets[is_new]
        order = np.lexsort(
            [
                -np.einsum("qd,qd->q", self.points[sources], self.points[targets]),
                targets,
            ]
        )
        bounds = run_bounds(targets[order])
        ranks = positions_in_runs(bounds)
        rows = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
        incoming = np.full((len(bounds) - 1, width), NO_NODE, np.int32)
        incoming[rows[ranks < width], ranks[ranks < width]] = sources[order][
            ranks < width
        ]
        unique_targets = targets[order][bounds[:-1]]
        # Batch nodes with a similar number of incoming edges to minimise padding.
        by_in_degree = np.argsort(np.diff(bounds))
        for start in range(0, len(unique_targets), _INSERT_BATCH_SIZE):
            batch = by_in_degree[start : start + _INSERT_BATCH_SIZE]
            candidates = np.hstack(
                [
                    layer[unique_targets[batch]],
                    incoming[batch, : np.diff(bounds)[batch[-1]]],
                ]
            )
            self._choose_links(layer, unique_targets[batch], candidates)

    def _choose_links(
        self, layer: np.ndarray, nodes: np.ndarray, candidates: np.ndarray
    ) -> None:
        """Select the nearest candidates, deprioritising any closer to a selected neighbour than to the node."""
        cosines = np.einsum("qd,qcd->qc", self.points[nodes], self.points[candidates])
        cosines[candidates == NO_NODE] = -np.inf
        order = np.arange(len(nodes))[:, None], np.argsort(-cosines, axis=1)
        candidates = candidates[order]
        cosines = cosines[order]
        vectors = self.points[candidates]
        dominates = vectors @ vectors.transpose(0, 2, 1) > cosines[:, None, :]
        pruned = candidates == NO_NODE
        for rank in range(candidates.shape[1]):
            pruned[:, rank + 1 :] |= (
                dominates[:, rank, rank + 1 :] & ~pruned[:, rank, None]
            )
        selected = np.argsort(pruned, axis=1, kind="stable")[:, : layer.shape[1]]
        layer[nodes, : selected.shape[1]] = np.take_along_axis(
            candidates, selected, axis=1
        )
