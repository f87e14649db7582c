"""A hierarchical navigable small-world (HNSW) graph (Malkov and Yashunin, 2018) over one shard of unit vectors.

Nodes arrive in random order and every layer holds a prefix of them, so a node's id determines its level. Inserts
and searches are batched so that NumPy can vectorise the inner loops.
"""

from typing import NamedTuple

import numpy as np

from txnscore.llm.kernels.text import lengths_to_offsets

_SEARCH_BATCH_SIZE = 512

# A beam entry packs the distance bits, node id and an "expanded" flag into one integer that sorts by distance.
_EMPTY_ENTRY = np.iinfo(np.int64).max


class Graph(NamedTuple):
    """Float32 vectors and a flat array of all layers' adjacency lists, bottom layer first and padded with -1."""

    vectors: np.ndarray
    links: np.ndarray
    degree: int

    def layers(self) -> list[np.ndarray]:
        """Return a view of `links` for each layer, with one row per node."""
        shapes = _layer_shapes(len(self.vectors), self.degree)
        offsets = lengths_to_offsets(shapes.prod(axis=1))
        return [
            self.links[start:end].reshape(shape)
            for start, end, shape in zip(offsets, offsets[1:], shapes)
        ]


def _layer_shapes(n_nodes: int, degree: int) -> np.ndarray:
    shapes = [(n_nodes, 2 * degree)]
    while shapes[-1][0] >= 2 * degree:
        shapes.append((shapes[-1][0] // degree, degree))
    return np.array(shapes)


def build(vectors: np.ndarray, degree: int, beam_width: int) -> Graph:
    """Build the graph by inserting vectors in order, linking each to `degree` approximate nearest neighbours."""
    graph = Graph(
        vectors,
        np.full(_layer_shapes(len(vectors), degree).prod(axis=1).sum(), -1, np.int32),
        degree,
    )
    layers = graph.layers()
    n_inserted = 1
    while n_inserted < len(vectors):
        level_end = min(len(layer) for layer in layers if len(layer) > n_inserted)
        batch = np.arange(
            n_inserted, min(level_end, 2 * n_inserted, n_inserted + _SEARCH_BATCH_SIZE)
        )
        # Nodes in the same batch can't reach each other through the graph yet, so compare them directly.
        batch_similarities = vectors[batch] @ vectors[batch].T - 4 * np.eye(
            len(batch), dtype=np.float32
        )
        batch_neighbours = batch[
            np.argsort(-batch_similarities, axis=1)[:, : min(degree, len(batch) - 1)]
        ]
        nearest = np.zeros((len(batch), 1), np.int64)
        for layer in reversed(layers):
            in_layer = n_inserted < len(layer)
            nearest = _search_layer(
                vectors, layer, vectors[batch], nearest, beam_width if in_layer else 1
            )
            if in_layer:
                _link_neighbours(
                    vectors,
                    layer,
                    batch,
                    _select_neighbours(
                        vectors, batch, np.hstack([nearest, batch_neighbours]), degree
                    ),
                )
        n_inserted += len(batch)
    return graph


def search(graph: Graph, queries: np.ndarray, beam_width: int) -> np.ndarray:
    """Return `beam_width` approximate nearest neighbours per query, nearest first and padded with -1."""
    base_layer, *upper_layers = graph.layers()
    results = []
    for start in range(0, len(queries), _SEARCH_BATCH_SIZE):
        batch = queries[start : start + _SEARCH_BATCH_SIZE]
        entry_points = np.zeros((len(batch), 1), np.int64)
        for layer in reversed(upper_layers):
            entry_points = _search_layer(graph.vectors, layer, batch, entry_points, 1)
        results.append(
            _search_layer(graph.vectors, base_layer, batch, entry_points, beam_width)
        )
    return np.vstack(results)


def _search_layer(
    vectors: np.ndarray,
    layer: np.ndarray,
    queries: np.ndarray,
    entry_points: np.ndarray,
    beam_width: int,
) -> np.ndarray:
    """Run a best-first search, expanding each query's nearest unexpanded node until none remain in its beam."""
    beams = np.full((len(queries), beam_width), _EMPTY_ENTRY)
    visited = np.zeros((len(queries), len(layer) + 1), bool)
    visited[:, -1] = True
    active = np.arange(len(queries))
    frontier = entry_points
    while len(active):
        rows, cols = np.nonzero(~visited[active[:, None], frontier])
        query_ids = active[rows]
        nodes = frontier[rows, cols].astype(np.int64)
        visited[query_ids, nodes] = True
        distances = np.abs(
            1
            - np.einsum("ij,ij->i", vectors.take(nodes, 0), queries.take(query_ids, 0))
        )
        new_entries = np.full(frontier.shape, _EMPTY_ENTRY)
        new_entries[rows, cols] = (
            distances.view(np.int32).astype(np.int64) << 32 | nodes << 1
        )
        merged = np.sort(np.hstack([beams[active], new_entries]), axis=1)[
            :, :beam_width
        ]

        nearest_unexpanded = np.arange(len(active)), (merged & 1).argmin(axis=1)
        selected = merged[nearest_unexpanded]
        merged[nearest_unexpanded] |= 1
        beams[active] = merged
        still_active = selected & 1 == 0
        active = active[still_active]
        frontier = layer[_decode_node_ids(selected[still_active])]
    return np.where(beams == _EMPTY_ENTRY, -1, _decode_node_ids(beams))


def _decode_node_ids(entries: np.ndarray) -> np.ndarray:
    return (entries & 0xFFFFFFFF) >> 1


def _select_neighbours(
    vectors: np.ndarray, nodes: np.ndarray, candidates: np.ndarray, n_neighbours: int
) -> np.ndarray:
    """Select `n_neighbours` per node with the HNSW diversity heuristic.

    Prefer candidates closer to the node than to any selected neighbour, then fill with the nearest pruned ones.
    """
    similarities = np.einsum("ijk,ik->ij", vectors[candidates], vectors[nodes])
    order = np.argsort(
        np.where(candidates < 0, np.inf, -similarities), axis=1, kind="stable"
    )
    candidates = np.take_along_axis(candidates, order, 1)
    similarities = np.take_along_axis(similarities, order, 1)
    candidate_vectors = vectors[candidates]
    dominates = (
        candidate_vectors @ candidate_vectors.transpose(0, 2, 1)
        > similarities[:, None, :]
    )
    pruned = candidates < 0
    for rank in range(candidates.shape[1] - 1):
        pruned[:, rank + 1 :] |= dominates[:, rank, rank + 1 :] & ~pruned[:, rank, None]
    return np.take_along_axis(
        candidates, np.argsort(pruned, axis=1, kind="stable")[:, :n_neighbours], 1
    )


def _link_neighbours(
    vectors: np.ndarray,
    layer: np.ndarray,
    new_nodes: np.ndarray,
    neighbours: np.ndarray,
) -> None:
    """Add bidirectional links between new nodes and their neighbours, pruning adjacency lists that overflow."""
    max_degree = layer.shape[1]
    layer[new_nodes, : neighbours.shape[1]] = neighbours
    sources = np.repeat(new_nodes, neighbours.shape[1])
    targets = neighbours.ravel()
    needs_backlink = (targets >= 0) & ~(layer[targets] == sources[:, None]).any(axis=1)
    order = np.argsort(targets[needs_backlink], kind="stable")
    sources = sources[needs_backlink][order]
    targets = targets[needs_backlink][order]
    batch_ids, slots = np.divmod(
        np.arange(len(targets)) - np.searchsorted(targets, targets),
        max(1, max_degree // 4),
    )
    for batch_id in np.unique(batch_ids):
        in_batch = batch_ids == batch_id
        nodes, rows = np.unique(targets[in_batch], return_inverse=True)
        incoming = np.full((len(nodes), slots.max() + 1), -1)
        incoming[rows, slots[in_batch]] = sources[in_batch]
        links = -np.sort(-np.hstack([layer[nodes], incoming]), axis=1)
        overflows = links[:, max_degree] >= 0
        links[overflows, :max_degree] = _select_neighbours(
            vectors, nodes[overflows], links[overflows], max_degree
        )
        layer[nodes] = links[:, :max_degree]
