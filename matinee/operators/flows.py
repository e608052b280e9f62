"""Per-task Arrow functions for ``graph.page_rank``. Nodes are identified by their index within a block."""

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

from matinee.operators.arrays import as_lists

cloudpickle.register_pickle_by_value(sys.modules[__name__])

BLOCK_SCHEMA = "block int, nodes array<bigint>, outflows array<double>"
TILE_SCHEMA = "tile int, sources array<int>, targets array<int>, shares array<double>"
FLOW_SCHEMA = "block int, flows array<double>, previous array<double>"
SCORE_SCHEMA = (
    "block int, scores array<double>, total double, jumping double, moved double"
)

EDGES_PER_ROW = 2**16


def _to_single_row_list(values: np.ndarray) -> pa.ListArray:
    return as_lists(values, np.array([0, len(values)]))


def _to_numpy_arrays(list_column: pa.ChunkedArray) -> list[np.ndarray]:
    return [row.values.to_numpy() for row in list_column]


def pack_block(nodes: pa.Table) -> pa.Table:
    """Pack a block's sorted node ids and each node's total outgoing weight into one row."""
    nodes = nodes.sort_by("source")
    list_columns = (
        _to_single_row_list(nodes[name].to_numpy()) for name in ("source", "outflow")
    )
    return pa.table([nodes["block"][:1], *list_columns], ["block", "nodes", "outflows"])


def pack_tile(edges: pa.Table, blocks: pa.Table, num_blocks: int) -> pa.Table:
    """Pack a tile's edges into arrays of source indices, target indices and transition probabilities."""
    tile = blocks["tile"][0]
    source_row, target_row = map(
        blocks["block"].to_pylist().index, divmod(tile.as_py(), num_blocks)
    )
    nodes = _to_numpy_arrays(blocks["nodes"])
    out_weights = _to_numpy_arrays(blocks["outflows"])
    sources = np.searchsorted(nodes[source_row], edges["source"].to_numpy()).astype(
        np.int32
    )
    targets = np.searchsorted(nodes[target_row], edges["target"].to_numpy()).astype(
        np.int32
    )
    probabilities = edges["weight"].to_numpy() / out_weights[source_row][sources]
    offsets = np.r_[np.arange(0, len(edges), EDGES_PER_ROW), len(edges)]
    list_columns = (
        as_lists(values, offsets) for values in (sources, targets, probabilities)
    )
    return pa.table(
        [pa.repeat(tile, len(offsets) - 1), *list_columns],
        ["tile", "sources", "targets", "shares"],
    )


def propagate_scores(
    edges: pa.Table, source_scores: pa.Table, num_blocks: int
) -> pa.Table:
    """Sum a tile's score contributions per target. Diagonal tiles also forward the previous scores."""
    (scores,) = _to_numpy_arrays(source_scores["scores"])
    sources, targets, probabilities = (
        _to_numpy_arrays(edges[name]) for name in ("sources", "targets", "shares")
    )
    flows = np.zeros(max((indices.max() + 1 for indices in targets), default=0))
    for source, target, probability in zip(sources, targets, probabilities):
        np.add.at(flows, target, scores[source] * probability)
    source_block, target_block = divmod(source_scores["tile"][0].as_py(), num_blocks)
    list_columns = _to_single_row_list(flows), _to_single_row_list(
        scores if source_block == target_block else scores[:0]
    )
    return pa.table(
        [pa.array([target_block], pa.int32()), *list_columns],
        ["block", "flows", "previous"],
    )


def aggregate_flows(
    contributions: pa.Table, damping: float, teleport_score: float
) -> pa.Table:
    """Compute a block's new scores. Summed over all blocks, ``jumping`` is the score not propagated along edges."""
    previous = np.concatenate(_to_numpy_arrays(contributions["previous"]))
    inflow = np.zeros(len(previous))
    for flows in _to_numpy_arrays(contributions["flows"]):
        inflow[: len(flows)] += damping * flows
    scores = teleport_score + inflow
    sums = (
        [scores.sum()],
        [previous.sum() - inflow.sum()],
        [np.abs(scores - previous).sum()],
    )
    names = ["block", "scores", "total", "jumping", "moved"]
    return pa.table(
        [contributions["block"][:1], _to_single_row_list(scores), *sums], names
    )
