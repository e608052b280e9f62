"""The work of single tasks in ``overlap``."""

import math
import sys
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

from matinee.operators.arrays import (
    as_lists,
    counts_to_bounds,
    flatten_lists,
    positions_in_runs,
    concat_ranges,
    run_bounds,
    iter_bounded_slices,
    spanning_edges,
    rebatch_by_group,
)

cloudpickle.register_pickle_by_value(sys.modules[__name__])

PAIRS_PER_PART = 1_000_000
PAIRS_PER_STEP = 6_000_000
BYTES_PER_STEP = 2**26

LIST_KEY = ("item", "low", "high")
SKETCH_COLUMNS = tuple(f"sketch_{word}" for word in range(4))

_PAIR_COLUMNS = ("owner", "other", "sizes", "heavy")


def _iter_candidate_pairs(
    entries: pa.RecordBatch, ends: np.ndarray, min_shared: int, min_similarity: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The places of each two owners of a list that may qualify, in steps of bounded size.

    Shared items set the same bits in both sketches. They can outnumber those bits only by the items
    that are hidden behind another one's bit, in whichever set has fewer of them.
    """
    sizes = entries["size"].to_numpy()
    sides = entries["side"].to_numpy()
    # Of a signed word, NumPy would count the bits of the absolute value.
    words = [entries[name].to_numpy().view(np.uint64) for name in SKETCH_COLUMNS]
    hidden = sizes - np.bitwise_count(words).sum(axis=0, dtype=np.int64)
    places = np.arange(len(entries))
    later = ends - places - 1
    for step in iter_bounded_slices(later, PAIRS_PER_PART):
        one = np.repeat(places[step], later[step])
        two = concat_ranges(places[step] + 1, later[step])
        most = np.minimum(hidden[one], hidden[two])
        for word in words:
            most += np.bitwise_count(word[one] & word[two])
        possible = (most >= min_shared) & (
            most / (sizes[one] + sizes[two] - most) >= min_similarity
        )
        kept = np.flatnonzero(possible & (sides[one] + sides[two] == 0))
        yield one[kept], two[kept]


def build_candidate_lists(
    batches: Iterator[pa.RecordBatch],
    blocks: int,
    min_shared: int,
    min_similarity: float,
) -> Iterator[pa.RecordBatch]:
    """Turn entries sorted by list and owner into the part of each list that each block needs.

    A pair that qualifies stays in all of its lists. Any other may be counted too low, which is harmless.
    """
    for entries in rebatch_by_group(batches, *LIST_KEY):
        bounds = run_bounds(*(entries[name].to_numpy() for name in LIST_KEY))
        ends = np.repeat(bounds[1:], np.diff(bounds))
        owners = entries["owner"].to_numpy()
        home = owners.astype(np.int64) % blocks * len(entries)
        needed = []
        for one, two in _iter_candidate_pairs(
            entries, ends, min_shared, min_similarity
        ):
            needed.append(_sorted_unique(np.r_[home[one] + one, home[one] + two]))
        block, place = np.divmod(_sorted_unique(np.concatenate(needed)), len(entries))
        if len(place):
            cuts = run_bounds(block, ends[place])
            masks, mask_bounds = flatten_lists(entries["mask"].take(place))
            lists = {
                "block": block[cuts[:-1]].astype(np.int32),
                "owner": as_lists(owners[place], cuts),
                "mask": as_lists(masks, mask_bounds[cuts]),
                "side": as_lists(entries["side"].to_numpy()[place], cuts),
            }
            yield pa.record_batch(lists)


def _sorted_unique(values: np.ndarray) -> np.ndarray:
    ordered = np.sort(values)
    return ordered[run_bounds(ordered)[:-1]]


def _count_cooccurrences(lists: pa.RecordBatch) -> Iterator[pa.Table]:
    """How often the block's owners stand before others in some lists, in steps of bounded size."""
    owners, bounds = flatten_lists(lists["owner"])
    sizes, sides, blocks, masks = (
        flatten_lists(lists[name])[0] for name in ("size", "side", "home", "mask")
    )
    masks = masks.reshape(len(owners), -1)
    _, example, number = np.unique(owners, return_index=True, return_inverse=True)
    own = np.flatnonzero(blocks == lists["block"][0].as_py())
    later = np.repeat(bounds[1:], np.diff(bounds))[own] - own - 1
    for step in iter_bounded_slices(later, PAIRS_PER_STEP):
        one = np.repeat(own[step], later[step])
        two = concat_ranges(own[step] + 1, later[step])
        hits = (number[one] * len(example) + number[two])[sides[one] + sides[two] == 0]
        cells, shared = np.unique(hits, return_counts=True)
        one = example[cells // len(example)]
        two = example[cells % len(example)]
        heavy = np.bitwise_count(masks[one] & masks[two]).sum(axis=1, dtype=np.int64)
        yield pa.table(
            [owners[one], owners[two], sizes[one] + sizes[two], heavy, shared],
            [*_PAIR_COLUMNS, "shared"],
        )


def _count_cooccurrences_incrementally(batches: Iterator[pa.RecordBatch]) -> pa.Table:
    """``_count_shared`` with memory for the different pairs only, however many lists there are."""
    total, batches = None, iter(batches)
    for first in batches:
        step, size = [first], first.nbytes
        while size < BYTES_PER_STEP and (batch := next(batches, None)) is not None:
            step.append(batch)
            size += batch.nbytes
        for counts in _count_cooccurrences(pa.concat_batches(step)):
            if total is not None:
                grouped = pa.concat_tables([total, counts]).group_by(
                    list(_PAIR_COLUMNS), use_threads=False
                )
                counts = grouped.aggregate([("shared", "sum")]).rename_columns(
                    {"shared_sum": "shared"}
                )
            total = counts
    return total


def find_similar_pairs_in_block(
    batches: Iterator[pa.RecordBatch],
    min_shared: int,
    min_similarity: float,
    best: int | None,
) -> pa.RecordBatch:
    """A block's qualifying pairs, or only those among the ``best`` of either of their owners."""
    counts = _count_cooccurrences_incrementally(batches)
    owner, other, sizes, heavy, shared = (
        column.to_numpy() for column in counts.columns
    )
    shared = shared + heavy
    similarity = shared / (sizes - shared)
    kept = np.flatnonzero((shared >= min_shared) & (similarity >= min_similarity))
    pairs = {"owner": owner, "other": other, "shared": shared, "similarity": similarity}
    return _prune_to_top_k(
        pa.record_batch({name: column[kept] for name, column in pairs.items()}), best
    )


def _prune_to_top_k(pairs: pa.RecordBatch, best: int | None) -> pa.RecordBatch:
    """The pairs that may be among the ``best`` of either owner.

    Numbers follow ids only among sets of one size, so a tie is broken only where ``shared`` is equal too.
    """
    if best is None:
        return pairs
    owner, other, shared, similarity = (column.to_numpy() for column in pairs.columns)
    twice = np.tile(np.arange(len(pairs)), 2)
    ends = np.r_[owner, other]
    order = np.lexsort((np.r_[other, owner], -similarity[twice], ends))
    twice, ends = twice[order], ends[order]
    keys = ends, similarity[twice], shared[twice]
    place, in_tie, in_size = (
        positions_in_runs(run_bounds(*keys[:depth])) for depth in (1, 2, 3)
    )
    kept = np.zeros(len(pairs), bool)
    kept[twice[place - in_tie + in_size < best]] = True
    return pairs.filter(kept)


class OwnerNumbering(NamedTuple):
    """Owners numbered by size and dealt into ``blocks``. Each of the ``sizes`` begins at a first number."""

    blocks: int
    sizes: np.ndarray
    firsts: np.ndarray

    def size_of(self, numbers: np.ndarray) -> np.ndarray:
        return self.sizes[np.searchsorted(self.firsts, numbers, "right") - 1]


def _parts(
    lists: pa.RecordBatch, numbering: OwnerNumbering
) -> Iterator[Iterator[pa.RecordBatch]]:
    """A block as smaller ones that each take some of its owners, with their lists spelled out."""
    numbers, bounds = flatten_lists(lists["owner"])
    sides = flatten_lists(lists["side"])[0]
    masks = flatten_lists(lists["mask"])[0].reshape(len(numbers), -1)
    block = lists["block"][0].as_py()
    blocks = numbering.blocks
    own = np.flatnonzero(numbers % blocks == block)
    ends = bounds[np.searchsorted(bounds, own, "right")]
    parts = blocks * math.ceil((ends - own).sum() / PAIRS_PER_PART)
    homes = numbers[own] % parts

    def spelled_out(part: int) -> Iterator[pa.RecordBatch]:
        chosen = np.flatnonzero(homes == part)
        chosen = chosen[run_bounds(ends[chosen])[:-1]]
        starts = own[chosen]
        lengths = ends[chosen] - own[chosen]
        for step in iter_bounded_slices(lengths, PAIRS_PER_PART):
            entries, cuts = concat_ranges(
                starts[step], lengths[step]
            ), counts_to_bounds(lengths[step])
            owners = numbers[entries].astype(np.int64)
            fields = (
                owners,
                numbering.size_of(owners),
                sides[entries],
                numbers[entries] % parts,
            )
            listed = [as_lists(values, cuts) for values in fields]
            listed.append(as_lists(masks[entries].ravel(), cuts * masks.shape[1]))
            names = ["block", "owner", "size", "side", "home", "mask"]
            yield pa.record_batch([np.full(len(cuts) - 1, part), *listed], names)

    return map(spelled_out, np.unique(homes[ends - own > 1]))


def iter_similar_pairs_in_block(
    batches: Iterator[pa.RecordBatch],
    numbering: OwnerNumbering,
    min_shared: int,
    min_similarity: float,
    best: int | None,
) -> Iterator[pa.RecordBatch]:
    """``similar_in_block`` for one block of numbered owners, whose pairs are never held all at once."""
    lists, found = list(batches), []
    if not lists:
        return
    lists = pa.concat_batches(lists)
    for part in _parts(lists, numbering):
        if sum(map(len, found)) > PAIRS_PER_PART:
            yield _prune_to_top_k(pa.concat_batches(found), best)
            found = []
        found.append(
            find_similar_pairs_in_block(part, min_shared, min_similarity, best)
        )
    if found:
        yield _prune_to_top_k(pa.concat_batches(found), best)


def _count_shared_bits(left: pa.Table, right: pa.Table) -> np.ndarray:
    """The number of heavy items that each left mask has in common with each right one."""
    shared = np.zeros((len(left), len(right)), np.int32)
    if shared.size:
        rows, columns = (
            flatten_lists(side["mask"].combine_chunks())[0].reshape(len(side), -1)
            for side in (left, right)
        )
        for one, two in zip(rows.T, columns.T):
            shared += np.bitwise_count(one[:, None] & two)
    return shared


def candidates_in_tile(
    masks: pa.Table, owners: pa.Table, min_shared: int, count: int
) -> pa.Table:
    """For each mask, at least the owners that fewer than ``count`` smaller ones match in shared bits."""
    owners = owners.sort_by([("size", "ascending"), ("owner", "ascending")])
    shared = _count_shared_bits(masks, owners)
    left = np.where(shared >= min_shared, shared, 0)
    for _ in range(count):
        left[np.diff(np.maximum.accumulate(left, axis=1), prepend=0) > 0] = 0
    rows, columns = np.nonzero((shared >= min_shared) & (left == 0))
    found = (
        masks["mask"].take(rows),
        owners["owner"].take(columns),
        owners["size"].take(columns),
    )
    return pa.table(
        [*found, shared[rows, columns].astype(np.int64)],
        ["mask", "other", "other_size", "shared"],
    )


def links_in_tile(
    left: pa.Table, right: pa.Table, min_shared: int, min_similarity: float
) -> pa.Table:
    """Edges that connect the left and right owners as the pairs that qualify by heavy items do."""
    shared = _count_shared_bits(left, right)
    similarity = shared / (
        np.add.outer(left["size"].to_numpy(), right["size"].to_numpy()) - shared
    )
    rows, columns = np.nonzero((shared >= min_shared) & (similarity >= min_similarity))
    return pa.table(
        spanning_edges(
            left["owner"].to_numpy()[rows], right["owner"].to_numpy()[columns]
        )
    )
