"""Suffix array construction by two-stage sorting (Itoh and Tanaka, 1999; Ko and Aluru, 2003).

Only S-type suffixes (those smaller than their successor) are sorted by comparison. The order of the remaining L-type
suffixes is induced from them in one scan over the first-byte buckets. Suffixes are compared only up to a given depth,
which is enough to find repeats of that length. The text is treated as zero-padded past its end.
"""

import numpy as np

from siftline.llm.texts import concat_ranges


def uint64_windows(data: np.ndarray, padding: int, byte_order: str) -> np.ndarray:
    """Return the 8-byte window at each position as a uint64, including ``padding`` positions past the end."""
    padded = np.concatenate([data, np.zeros(padding + 8, np.uint8)])
    return np.ndarray(
        len(data) + padding, f"{byte_order}u8", padded, strides=(1,)
    ).astype(np.uint64)


def _smaller_than_successor(data: np.ndarray) -> np.ndarray:
    """Return a mask of the S-type suffixes.

    The first byte after a suffix's leading run determines its type. The last run is L-type because it is followed by
    the smallest suffix.
    """
    run_ends = np.flatnonzero(data[:-1] != data[1:])
    is_s_type_run = np.append(data[run_ends] < data[run_ends + 1], False)
    return np.repeat(is_s_type_run, np.diff(run_ends, prepend=-1, append=len(data) - 1))


def _sort_directly(data: np.ndarray, suffixes: np.ndarray, depth: int) -> np.ndarray:
    """Sort suffixes eight bytes at a time. After the first pass, only tie groups that are out of order are sorted."""
    words = uint64_windows(data, depth, ">")
    suffixes = suffixes[np.argsort(words[suffixes])]
    keys = words[suffixes]
    is_tied = keys[1:] == keys[:-1]
    for offset in range(8, depth, 8):
        keys = words[offset:][suffixes]
        descents = np.flatnonzero(is_tied & (keys[1:] < keys[:-1]))
        if len(descents):
            group_ids = np.concatenate([[0], np.cumsum(~is_tied)])
            positions = np.flatnonzero(
                np.isin(group_ids, group_ids[descents], kind="table")
            )
            by_key = positions[np.argsort(keys[positions])]
            by_group = by_key[
                np.sort(group_ids[by_key] << 32 | np.arange(len(by_key))) & 0xFFFFFFFF
            ]
            suffixes[positions], keys[positions] = suffixes[by_group], keys[by_group]
        is_tied &= keys[1:] == keys[:-1]
    return suffixes


def _induced_sort(
    data: np.ndarray, is_s_type: np.ndarray, sorted_s_type: np.ndarray
) -> np.ndarray:
    """Place the sorted S-type suffixes at the bucket tails, then induce the L-type suffixes from the bucket heads."""
    sizes = np.bincount(data, minlength=256)
    s_type_sizes = np.bincount(data[sorted_s_type], minlength=256)
    ends = np.cumsum(sizes)
    heads = ends - sizes
    order = np.empty(len(data), np.int64)
    order[concat_ranges(ends - s_type_sizes, s_type_sizes)] = sorted_s_type
    follows_l_type = np.concatenate([[False], ~is_s_type])

    def induce_predecessors(suffixes: np.ndarray) -> None:
        predecessors = suffixes[follows_l_type[suffixes]] - 1
        first_bytes = data[predecessors]
        counts = np.bincount(first_bytes, minlength=256)
        order[concat_ranges(heads, counts)] = predecessors[
            np.argsort(first_bytes, kind="stable")
        ]
        heads[:] += counts

    induce_predecessors(np.array([len(data)]))
    for byte in np.flatnonzero(sizes):
        position = ends[byte] - sizes[byte]
        # Runs of the same byte keep appending to the bucket being scanned.
        while position < (head := heads[byte]):
            induce_predecessors(order[position:head])
            position = head
        induce_predecessors(order[position : ends[byte]])
    return order


def suffix_array(data: np.ndarray, depth: int) -> np.ndarray:
    """Return the suffix start positions of a byte array, sorted by at least the first ``depth`` bytes of each."""
    is_s_type = _smaller_than_successor(data)
    return _induced_sort(
        data, is_s_type, _sort_directly(data, np.flatnonzero(is_s_type), depth)
    )


def common_prefix_lengths(
    data: np.ndarray, order: np.ndarray, depth: int
) -> np.ndarray:
    """Return each suffix's LCP length with its predecessor in ``order``, capped at ``depth``; 0 for the first."""
    words = uint64_windows(data, depth, "<")
    lcp = np.zeros(len(order), np.int32)
    for offset in range(0, depth, 8):
        keys = words[offset:][order]
        diff_bits = keys[1:] ^ keys[:-1]
        equal_bytes = np.bitwise_count((diff_bits - 1) & ~diff_bits) >> 3
        lcp[1:] += equal_bytes * (lcp[1:] == offset)
    return np.minimum(lcp, depth)
