"""Build and merge suffix arrays over shards of text. Runs on executors."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from matinee.operators.arrays import counts_to_bounds, concat_ranges

# Two ranks and a position must fit into one 64-bit sort key.
_POSITION_BITS = 20
MAX_SHARD_BYTES = 2**_POSITION_BITS - 1
_INITIAL_PREFIX_LENGTH = 5
_LANE_LENGTH = 32


def sliding_uint64_view(text: np.ndarray) -> np.ndarray:
    """Read a zero-padded, little-endian uint64 at every byte offset, including ``len(text)``."""
    padded = np.concatenate([text, np.zeros(8, np.uint8)])
    return np.ndarray(len(text) + 1, "<u8", padded, strides=1).copy()


def build_suffix_array(text: np.ndarray) -> np.ndarray:
    """Return the start positions of all suffixes in lexicographic order, using prefix doubling.

    Suffixes with the same prefix share a rank. Each pass breaks ties by the rank of the suffix
    ``prefix_len`` bytes ahead, which doubles the sorted prefix length. Suffixes with a unique rank are
    skipped in later passes (Larsson and Sadakane, "Faster suffix sorting", 2007).
    """
    size = len(text)
    if size > MAX_SHARD_BYTES:
        raise ValueError(f"A shard holds at most {MAX_SHARD_BYTES} bytes, not {size}.")
    suffix_array = np.empty(size, np.int64)
    suffix_ranks = np.zeros(size + 1, np.int32)
    slots = suffixes = np.arange(size)
    prefix_len = _INITIAL_PREFIX_LENGTH
    prefixes = (
        sliding_uint64_view(text)[:size].byteswap() >> 8 * (8 - prefix_len)
    ).view(np.int64)
    # Include the length to distinguish short, zero-padded suffixes from those with real zero bytes.
    keys = prefixes << 3 | np.minimum(size - suffixes, prefix_len)
    while len(slots):
        packed = keys << _POSITION_BITS | suffixes
        packed.sort()
        suffixes = packed & MAX_SHARD_BYTES
        keys = packed >> _POSITION_BITS
        is_boundary = np.concatenate([[True], keys[1:] != keys[:-1], [True]])
        ranks = np.maximum.accumulate(slots * is_boundary[:-1]) + 1
        suffix_array[slots], suffix_ranks[suffixes] = suffixes, ranks
        tied = np.flatnonzero(~(is_boundary[:-1] & is_boundary[1:]))
        slots, suffixes = slots[tied], suffixes[tied]
        keys = ranks[tied] << _POSITION_BITS | suffix_ranks[suffixes + prefix_len]
        prefix_len *= 2
    return suffix_array


def build_lcp_array(
    text: np.ndarray, suffix_array: np.ndarray, limit: int
) -> np.ndarray:
    """Return each suffix's longest common prefix (LCP) length with its predecessor, capped at ``limit``.

    The LCP drops by at most one from one text position to the next, so comparison resumes from that
    bound (Kasai et al., "Linear-time longest-common-prefix computation", 2001). The text is split into
    lanes that are vectorised together, comparing eight bytes at a time.
    """
    size, words = len(text), sliding_uint64_view(text)
    predecessors = np.empty(size, np.int32)
    lcp = np.empty(size, np.int32)
    predecessors[suffix_array[:1]], predecessors[suffix_array[1:]] = (
        size,
        suffix_array[:-1],
    )
    lane_lcp = np.zeros(-(-size // _LANE_LENGTH), np.int64)
    for step in range(min(_LANE_LENGTH, size)):
        starts = np.arange(step, size, _LANE_LENGTH)
        prev_starts = predecessors[step::_LANE_LENGTH]
        max_lcp = np.minimum(size - np.maximum(starts, prev_starts), limit)
        lane_lcp = np.maximum(lane_lcp[: len(starts)] - 1, 0)
        lanes = np.flatnonzero(lane_lcp < max_lcp)
        while len(lanes):
            offsets = lane_lcp[lanes]
            diff_bits = (
                words[starts[lanes] + offsets] ^ words[prev_starts[lanes] + offsets]
            )
            lane_lcp[lanes] = offsets + (
                np.bitwise_count(diff_bits - 1 & ~diff_bits) >> 3
            )
            lanes = lanes[diff_bits == 0]
            lanes = lanes[lane_lcp[lanes] < max_lcp[lanes]]
        lcp[step::_LANE_LENGTH] = lane_lcp = np.minimum(lane_lcp, max_lcp)
    return lcp[suffix_array]


def extract_covered_bytes(
    text: np.ndarray, starts: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes covered by the windows and each window's new offset. ``starts`` must be ascending."""
    byte_counts = np.minimum(np.diff(starts, append=len(text) + length), length)
    return text[concat_ranges(starts, byte_counts)], counts_to_bounds(byte_counts)[:-1]


def rank_windows(text: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """Return a lexicographic rank below ``len(text)`` for each window. Equal windows share a rank."""
    suffix_array = build_suffix_array(text)
    ranks = np.empty(len(text), np.int32)
    ranks[suffix_array] = (
        np.cumsum(build_lcp_array(text, suffix_array, length) < length, dtype=np.int32)
        - 1
    )
    return ranks[starts]


def min_owner_per_window(ranks: np.ndarray, owners: np.ndarray) -> np.ndarray:
    """For each window, return the minimum owner across all windows with the same rank."""
    min_owners = np.full(ranks.max(initial=0) + 1, np.iinfo(np.int64).max)
    np.minimum.at(min_owners, ranks, owners)
    return min_owners[ranks]


@dataclass(frozen=True)
class SortedWindows:
    """A suffix array deduplicated to one entry per distinct window, with its minimum owner in ``holders``."""

    text: np.ndarray
    starts: np.ndarray
    holders: np.ndarray
    length: int

    def _windows(self, indices: np.ndarray | slice) -> np.ndarray:
        count = len(self.text) - self.length + 1
        return np.ndarray(count, f"S{self.length}", self.text, strides=1)[
            self.starts[indices]
        ]

    def _search(self, queries: np.ndarray) -> np.ndarray:
        """Return the leftmost insertion index of each query window, using binary search."""
        lower_bounds = np.zeros(len(queries), np.int64)
        for bit in reversed(range(len(self.starts).bit_length())):
            probes = np.minimum(lower_bounds + (1 << bit), len(self.starts))
            lower_bounds = np.where(
                self._windows(probes - 1) < queries, probes, lower_bounds
            )
        return lower_bounds

    def merge(self, other: SortedWindows) -> tuple[SortedWindows, np.ndarray]:
        """Merge two non-empty arrays. Return the result and its minimum owner for each entry of ``other``."""
        queries = other._windows(slice(None))
        indices = self._search(queries)
        found = self._windows(np.minimum(indices, len(self.starts) - 1)) == queries
        owners = self.holders.copy()
        owners[indices[found]] = np.minimum(
            owners[indices[found]], other.holders[found]
        )
        min_owners = other.holders.copy()
        min_owners[found] = owners[indices[found]]

        sorted_starts, inverse = np.unique(other.starts[~found], return_inverse=True)
        text, starts = extract_covered_bytes(other.text, sorted_starts, self.length)
        merged = SortedWindows(
            np.concatenate([self.text, text]),
            np.insert(self.starts, indices[~found], starts[inverse] + len(self.text)),
            np.insert(owners, indices[~found], other.holders[~found]),
            self.length,
        )
        return merged, min_owners
