"""Compute an anchor for every word window: a high-level symbol that depends only on the words in that window.

Recompression (Jeż, 2015) rewrites a text level by level. First, each run of equal symbols collapses to one symbol.
Then the alphabet is partitioned into left and right symbols, and each adjacent left-right pair is merged. A new symbol
is identified by a hash of its parts, and the partition is also determined by a hash bit, so all tasks agree on both
without a shared dictionary.

Identical spans of text are rewritten identically, except near their boundaries. A window's *core* is what remains after
each step drops the outermost symbols that could merge with a symbol outside the window. Identical windows have
identical cores at every level, regardless of context, so the longest symbol of the final core is the same in both.
"""

from itertools import count

import numpy as np

from phrasemill.llm.arrays import mix64, run_start_mask
from phrasemill.llm.words import HASH_MULTIPLIERS

# Stop compressing a core once it has at most this many symbols. The longest of a few symbols is rarely a common
# phrase.
MAX_FINAL_CORE_SYMBOLS = 8


def compute_anchors(
    word_hashes: np.ndarray, starts: np.ndarray, width: int
) -> np.ndarray:
    """Return the anchor of each window of ``width`` word hashes. ``starts`` holds the ascending window offsets."""
    anchors = np.zeros(len(starts), np.uint64)
    has_anchor = np.zeros(len(starts), bool)
    symbols = word_hashes
    offsets = np.arange(len(word_hashes) + 1)
    # Once neighbouring windows converge on the same core, only the first is tracked as their representative. A window
    # that already has an anchor ends the group, so the windows on either side of it are tracked separately.
    windows, low, high, group_ids = (
        np.arange(len(starts)),
        starts,
        starts + width,
        np.zeros(len(starts), np.int32),
    )
    for level in count():
        if len(windows) == 0:
            return anchors[has_anchor][np.cumsum(has_anchor) - 1]
        merged, heads, core_starts, core_ends = (
            merge_pairs(symbols, level) if level % 2 else merge_runs(symbols)
        )
        next_low, next_high = core_starts[low], core_ends[high - 1]
        is_final = (high - low <= MAX_FINAL_CORE_SYMBOLS) | (next_high <= next_low)
        if is_final.any():
            anchors[windows[is_final]] = symbols[
                _find_longest_symbols(np.diff(offsets), low[is_final], high[is_final])
            ]
            has_anchor[windows[is_final]] = True
            group_ids += np.cumsum(is_final)
        active = np.flatnonzero(
            run_start_mask(next_low, next_high, is_final, group_ids) & ~is_final
        )
        windows, low, high, group_ids = (
            values[active] for values in (windows, next_low, next_high, group_ids)
        )
        symbols = merged
        offsets = np.append(offsets[heads], len(word_hashes))


def merge_runs(
    symbols: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Collapse runs of equal symbols, returning the next level's symbols and their start indices in this level.

    Two additional arrays map each input symbol to the next-level start or end of a core that starts or ends with it.
    """
    is_head = run_start_mask(symbols)
    heads = np.flatnonzero(is_head)
    merged = symbols[heads]
    lengths = np.diff(heads, append=len(symbols))
    runs = np.flatnonzero(lengths > 1)
    merged[runs] = mix64(
        merged[runs] + lengths[runs].view(np.uint64) * HASH_MULTIPLIERS[1]
    )
    next_run_idx = np.cumsum(is_head)
    return merged, heads, next_run_idx, next_run_idx - 1


def merge_pairs(
    symbols: np.ndarray, level: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Like :func:`merge_runs`, but merge adjacent left-right pairs under this level's alphabet partition."""
    is_left = (symbols * pow(HASH_MULTIPLIERS[0], level, 2**64)).view(np.int64) < 0
    is_head = np.ones(len(symbols), bool)
    is_head[1:] = is_left[1:] | ~is_left[:-1]
    heads = np.flatnonzero(is_head)
    right_idx = np.flatnonzero(~is_head)
    merged_idx = np.cumsum(is_head) - 1
    merged = symbols[heads]
    merged[merged_idx[right_idx]] = mix64(
        symbols[right_idx - 1] * HASH_MULTIPLIERS[0] + symbols[right_idx]
    )
    return merged, heads, merged_idx + ~is_left, merged_idx + ~is_left


def _find_longest_symbols(
    lengths: np.ndarray, low: np.ndarray, high: np.ndarray
) -> np.ndarray:
    """Return the index of the longest of each core's leading symbols, breaking ties by earliest position."""
    indices = np.minimum(
        low[:, None] + np.arange(MAX_FINAL_CORE_SYMBOLS), high[:, None] - 1
    )
    return low + lengths[indices].argmax(axis=1)
