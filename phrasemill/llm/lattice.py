"""Lattices of all segmentations of a text into vocabulary pieces, with best-path and N-best search.

Nodes are byte positions and edges are pieces. A forward Viterbi pass computes the score of the best path to each
node. A* then searches backward from the end, using those scores as its heuristic. Because the heuristic is exact,
complete paths are popped from the priority queue in score order (Soong and Huang, 1991; Nagata, 1994).

Pieces never cross word boundaries, so a text's lattice is the concatenation of its word lattices, and the forward
pass processes each distinct word in a batch only once.
"""

import heapq
from collections.abc import Iterator
from functools import cached_property
from itertools import count, islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from phrasemill.llm.arrays import (
    binary_parts,
    lengths_to_offsets,
    concat_ranges,
    run_start_mask,
    run_lengths,
)
from phrasemill.llm.tasks import iter_chunk_ranges

# Words are processed in blocks of this many bytes so that their lattices fit in the CPU cache.
_BLOCK_BYTES = 2**15

# UTF-8 sequence length, indexed by leading byte; 0 for continuation bytes.
_CHARACTER_BYTES = np.repeat([1, 0, 2, 3, 4], [0x80, 0x40, 0x20, 0x10, 0x10])


class PieceTrie:
    """Trie mapping piece bytes to ids, with a score for each id.

    ``fallback`` encodes out-of-vocabulary characters. It is either an array with one id per byte value, or a single id
    that replaces the whole character.
    """

    def __init__(
        self, ids: dict[bytes, int], scores: np.ndarray, fallback: np.ndarray | int
    ):
        self.scores, self.fallback = scores, fallback
        nodes = {b"": 1}
        for piece in ids:
            for end in range(1, len(piece) + 1):
                nodes.setdefault(piece[:end], len(nodes) + 1)
        # Only internal nodes get their own row in the transition table; row 0 has no transitions.
        parents = np.array(
            [nodes[prefix[:-1]] for prefix in islice(nodes, 1, None)], np.int64
        )
        internal_nodes, rows = np.unique(parents, return_inverse=True)
        self._row = np.zeros(len(nodes) + 1, np.int32)
        self._row[internal_nodes] = 256 * np.arange(1, len(internal_nodes) + 1)
        self._child = np.zeros(
            256 * (len(internal_nodes) + 1), np.min_scalar_type(len(nodes))
        )
        self._child[
            256 * (rows + 1) + [prefix[-1] for prefix in islice(nodes, 1, None)]
        ] = np.arange(2, len(nodes) + 1)
        self._piece = np.array(
            [-1, *(ids.get(prefix, -1) for prefix in nodes)], np.int32
        )

    def edges(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start, end and id of every piece that occurs within one of the words delimited by ``offsets``."""
        word_ends = np.repeat(offsets[1:], np.diff(offsets))
        char_lengths = _CHARACTER_BYTES[data]
        has_piece = np.zeros(len(data), bool)
        starts = np.arange(len(data))
        nodes = np.ones(len(data), np.int32)
        edge_batches = []
        for length in count(1):
            nodes = self._child[self._row[nodes] + data[starts + (length - 1)]]
            piece_ids = self._piece[nodes]
            matches = np.flatnonzero(piece_ids >= 0)
            positions = starts[matches]
            edge_batches.append((positions, positions + length, piece_ids[matches]))
            has_piece[positions[char_lengths[positions] == length]] = True
            active = np.flatnonzero((nodes > 0) & (starts + length < word_ends[starts]))
            starts, nodes = starts[active], nodes[active]
            if len(active) == 0:
                break
        if isinstance(self.fallback, int):
            positions = np.flatnonzero(~has_piece & (char_lengths > 0))
            edge_batches.append(
                (
                    positions,
                    positions + char_lengths[positions],
                    np.full(len(positions), self.fallback, np.int32),
                )
            )
        else:
            char_starts = np.maximum.accumulate(
                np.where(char_lengths > 0, np.arange(len(data)), 0)
            )
            positions = np.flatnonzero(~has_piece[char_starts])
            edge_batches.append(
                (positions, positions + 1, self.fallback[data[positions]])
            )
        return tuple(map(np.concatenate, zip(*edge_batches)))


class BestPaths(NamedTuple):
    """Score, length and flattened piece ids of each word's best path, plus the score gap to its second-best path."""

    scores: np.ndarray
    lengths: np.ndarray
    ids: np.ndarray
    least_losses: np.ndarray


class Path(NamedTuple):
    """A path that scores ``loss`` below the best path, with its piece ids for each searched word."""

    loss: float
    ids: list[list[int]]


def best_paths(trie: PieceTrie, words: pa.BinaryArray) -> BestPaths:
    blocks = [
        words.slice(start, size)
        for start, size in iter_chunk_ranges(words, _BLOCK_BYTES)
    ] or [words]
    return BestPaths(
        *map(
            np.concatenate,
            zip(*(WordLattices(trie, block).best_paths() for block in blocks)),
        )
    )


class WordLattices:
    """Word lattices with forward Viterbi scores. All start at node 0; other nodes are indexed by byte offset."""

    def __init__(self, trie: PieceTrie, words: pa.BinaryArray):
        data, self._bounds = binary_parts(words)
        self._starts, self._ends, self._ids = trie.edges(data, self._bounds)
        depth = np.append(0, concat_ranges(1, np.diff(self._bounds)))
        self._starts[depth[self._starts + 1] == 1] = 0
        scores = trie.scores[self._ids]
        self._forward = self._forward_scores(scores, depth)
        # An edge's loss is its score gap to the best path to its end node. A partial path's losses sum to its A* priority.
        self._losses = self._forward[self._ends] - (
            self._forward[self._starts] + scores
        )

    def best_paths(self) -> BestPaths:
        zero_loss_edges = np.flatnonzero(self._losses == 0)
        backpointers = np.zeros(len(self._forward), np.int64)
        np.maximum.at(backpointers, self._ends[zero_loss_edges], zero_loss_edges)
        on_path = np.zeros(len(self._forward), bool)
        nodes = self._bounds[1:]
        while len(nodes):
            on_path[nodes] = True
            nodes = self._starts[backpointers[nodes]]
            nodes = nodes[nodes > 0]

        path_edges = backpointers[on_path]
        lengths = np.diff(np.cumsum(on_path)[self._bounds])
        alternative_losses = self._losses.copy()
        min_node_losses = np.full(len(self._forward), np.inf)
        alternative_losses[path_edges] = np.inf
        np.minimum.at(min_node_losses, self._ends, alternative_losses)
        min_word_losses = np.minimum.reduceat(
            min_node_losses[on_path], lengths_to_offsets(lengths)[:-1]
        )
        return BestPaths(
            self._forward[self._bounds[1:]],
            lengths,
            self._ids[path_edges],
            min_word_losses,
        )

    def paths(self, start_word: int, end_word: int) -> Iterator[Path]:
        """Yield the paths through the words in ``[start_word, end_word)``, best first, using backward A* search."""
        offsets, incoming = self._incoming
        # Break ties in LIFO order so that equal-loss paths are explored depth-first rather than breadth-first.
        tie_breaker = count(0, -1)
        heap = [(0.0, next(tie_breaker), end_word, 0, None)]
        while heap:
            loss, _, word_index, node, partial_path = heapq.heappop(heap)
            if node == 0 and word_index == start_word:
                ids = [[] for _ in range(start_word, end_word)]
                while partial_path:
                    word_index, piece_id, partial_path = partial_path
                    ids[word_index - start_word].append(piece_id)
                yield Path(loss, ids)
                continue
            if node == 0:
                word_index, node = word_index - 1, self._bounds.item(word_index)
            for edge_loss, start_node, piece_id in incoming[
                offsets[node] : offsets[node + 1]
            ]:
                heapq.heappush(
                    heap,
                    (
                        loss + edge_loss,
                        next(tie_breaker),
                        word_index,
                        start_node,
                        (word_index, piece_id, partial_path),
                    ),
                )

    @cached_property
    def _incoming(self) -> tuple[list[int], list[tuple[float, int, int]]]:
        """Offsets of each node's incoming edges, and the ``(loss, start, id)`` of all edges sorted by end node."""
        order = np.argsort(self._ends, kind="stable")
        edges = zip(
            *(
                values[order].tolist()
                for values in (self._losses, self._starts, self._ids)
            )
        )
        return lengths_to_offsets(np.bincount(self._ends)).tolist(), list(edges)

    def _forward_scores(self, scores: np.ndarray, depth: np.ndarray) -> np.ndarray:
        """Run the forward Viterbi pass, vectorized across words, visiting nodes by byte offset within each word."""
        edge_depth = depth.astype(np.min_scalar_type(depth.max()))[self._ends]
        order = np.argsort(edge_depth, kind="stable")
        starts = self._starts[order]
        ends = self._ends[order]
        scores = scores[order]
        forward = np.full(len(depth), -np.inf)
        forward[0] = 0
        level_offsets = lengths_to_offsets(
            run_lengths(run_start_mask(edge_depth[order]))
        ).tolist()
        for level in map(slice, level_offsets, level_offsets[1:]):
            np.maximum.at(forward, ends[level], forward[starts[level]] + scores[level])
        return forward
