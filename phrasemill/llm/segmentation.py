"""Encode texts as their N-best SentencePiece segmentations, and decode piece ids back to text.

A segmentation's score is the sum of its pieces' log-probabilities. A unigram model stores these directly. A BPE model
stores only its merge order, so probabilities are derived from piece ranks using Zipf's law, and the best path may
differ from the standard BPE encoding.
"""

from dataclasses import dataclass
from functools import cached_property, partial
from itertools import islice, pairwise
from pathlib import Path
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode_outer, make_valid_utf8
from sentencepiece import SentencePieceProcessor

from phrasemill.llm.arrays import (
    binary_column,
    binary_parts,
    list_column,
    lengths_to_offsets,
    list_parent_indices,
    concat_ranges,
)
from phrasemill.llm.frames import with_struct_fields
from phrasemill.llm.lattice import PieceTrie, WordLattices, best_paths
from phrasemill.llm.tasks import make_arrow_udf, iter_chunk_ranges
from phrasemill.operators.partitioning import repartition_if_small

N_BEST = 4

SPACE = "▁"

# Score penalty, relative to the rarest piece, for an unknown character (or for each of its bytes with byte fallback).
UNKNOWN_PENALTY = 10.0

# Limit on the text size of one chunk, summed over all of its segmentations.
_SEGMENT_CHUNK_BYTES = 12 * 2**20
_OUTPUT_CHUNK_IDS = 2**17


@dataclass(frozen=True)
class PieceModel:
    """A SentencePiece model in which spaces occur only at the start of a piece.

    With byte fallback, unknown characters are encoded as bytes. Otherwise, each run of them maps to one unknown id.
    """

    serialized: bytes

    @classmethod
    def load(cls, model_file: str) -> Self:
        """Load a model from a local file on the driver."""
        serialized = Path(model_file).read_bytes()
        processor = SentencePieceProcessor(model_proto=serialized)
        if any(
            SPACE in piece.lstrip(SPACE)
            for piece in processor.id_to_piece(list(range(len(processor))))
        ):
            raise ValueError(f"{model_file} has pieces that span words")
        return cls(serialized)

    def encode(
        self,
        documents: DataFrame,
        n_best: int = N_BEST,
        verify: bool = False,
        text_column: str = "text",
    ) -> DataFrame:
        """Return one row per segmentation of each full text, with ``rank`` (1-based), ``score`` and ``ids``.

        ``verify`` decodes the ids in the same pass and adds ``round_trip``, which is true if they reproduce the text.

        A text with fewer than ``n_best`` segmentations yields all of them: an empty text yields one with no ids, and
        a null text yields one with null score and ids. Tie-breaking depends only on the text, so duplicate rows get
        identical results. Other columns are preserved, unless an output column of the same name overwrites them.
        Empty input produces empty output.
        """
        if n_best < 1:
            raise ValueError("at least one segmentation must be asked for")
        broadcast_model = documents.sparkSession.sparkContext.broadcast(self)
        segment_udf = make_arrow_udf(
            documents.sparkSession,
            lambda: partial(
                broadcast_model.value._segment, n_best=n_best, verify=verify
            ),
            f"array<struct<rank int, score double, ids array<int>{', round_trip boolean' if verify else ''}>>",
            size=_SEGMENT_CHUNK_BYTES // max(n_best, N_BEST),
        )
        text = make_valid_utf8(col(text_column).cast("string"))
        return with_struct_fields(
            repartition_if_small(documents), explode_outer(segment_udf(text))
        )

    def decode(
        self, df: DataFrame, ids_column: str = "ids", text_column: str = "decoded"
    ) -> DataFrame:
        """Decode each row's ids into ``text_column``, overwriting any existing column of that name.

        The result is the original text after model normalization, with "▁" as a space. Null ids decode to null.
        Control pieces are dropped. Null elements, unknown or out-of-vocabulary ids and invalid bytes become U+FFFD.
        """
        broadcast_model = df.sparkSession.sparkContext.broadcast(self)
        decode_udf = make_arrow_udf(
            df.sparkSession,
            lambda: broadcast_model.value._spell,
            "binary",
            _OUTPUT_CHUNK_IDS,
        )
        decoded = decode_udf(col(ids_column).cast("array<int>"))
        return df.withColumn(text_column, make_valid_utf8(decoded.cast("string")))

    def piece_scores(self) -> np.ndarray:
        """Return the scores indexed by piece id."""
        ids = np.array(list(self._ids.values()))
        log_probs = np.array(self._processor.get_score(ids.tolist()))
        if not self._is_unigram:
            weights = 1 / np.arange(1, len(ids) + 1)
            log_probs = np.log(weights / weights.sum())
        scores = np.full(len(self._processor), log_probs.min() - UNKNOWN_PENALTY)
        scores[ids] = log_probs
        return scores

    def __reduce__(self) -> tuple:
        return type(self), (self.serialized,)

    @cached_property
    def _processor(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self.serialized)

    @cached_property
    def _is_unigram(self) -> bool:
        """The processor doesn't expose the model type, so try N-best encoding, which only unigram models support."""
        try:
            return bool(self._processor.nbest_encode("a", nbest_size=2))
        except RuntimeError:
            return False

    @cached_property
    def _ids(self) -> dict[bytes, int]:
        """Mapping from regular pieces to ids, with the space marker replaced by a plain space."""
        model = self._processor
        special_checks = (
            model.is_byte,
            model.is_control,
            model.is_unknown,
            model.is_unused,
        )
        ids = (
            piece_id
            for piece_id in range(len(model))
            if not any(check(piece_id) for check in special_checks)
        )
        return {
            model.id_to_piece(piece_id).replace(SPACE, " ").encode(): piece_id
            for piece_id in ids
        }

    @cached_property
    def _byte_ids(self) -> np.ndarray:
        """The piece id of each byte value; empty if the model has no byte fallback."""
        ids = (self._processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256))
        return np.fromiter(filter(self._processor.is_byte, ids), np.int32)

    @cached_property
    def _trie(self) -> PieceTrie:
        fallback = self._byte_ids if len(self._byte_ids) else self._processor.unk_id()
        return PieceTrie(self._ids, self.piece_scores(), fallback)

    @cached_property
    def _spellings(self) -> pa.BinaryArray:
        """Lookup table from piece id to decoded bytes, with a final entry for invalid ids."""
        model = self._processor
        replacement = "�".encode()
        piece_bytes = [
            b"" if model.is_control(piece_id) else replacement
            for piece_id in range(len(model))
        ]
        for piece, piece_id in (
            *self._ids.items(),
            *((bytes([byte]), id_) for byte, id_ in enumerate(self._byte_ids)),
        ):
            piece_bytes[piece_id] = piece
        return pa.array([*piece_bytes, replacement])

    def _segment(self, texts: pa.Array, n_best: int, verify: bool) -> pa.ListArray:
        words, word_offsets = self._words(texts)
        word_ids = words.indices.to_numpy()
        best = best_paths(self._trie, words.dictionary)
        lengths = best.lengths[word_ids]
        word_scores = best.scores[word_ids]
        losses = best.least_losses[word_ids]
        best_ids = best.ids[
            concat_ranges(lengths_to_offsets(best.lengths)[word_ids], lengths)
        ]
        id_offsets = lengths_to_offsets(lengths)

        # The N best paths deviate from the best path only in the N - 1 words with the smallest score loss.
        candidates = [
            first + _smallest_k_indices(losses[first:end], n_best - 1)
            for first, end in pairwise(word_offsets)
        ]
        lattices = WordLattices(
            self._trie, words.dictionary.take(word_ids[np.concatenate(candidates)])
        )
        lattice_ranges = pairwise(
            lengths_to_offsets(list(map(len, candidates))).tolist()
        )

        counts, scores, id_sequences = [], [], []
        for (first, end), positions, lattice_range in zip(
            pairwise(word_offsets), candidates, lattice_ranges
        ):
            splits = id_offsets[
                [
                    first,
                    *(pos + side for pos in positions.tolist() for side in (0, 1)),
                    end,
                ]
            ].tolist()
            fixed_spans = [
                best_ids[start:stop] for start, stop in zip(splits[::2], splits[1::2])
            ]
            paths = list(islice(lattices.paths(*lattice_range), n_best))
            best_score = word_scores[first:end].sum()
            counts.append(len(paths))
            for path in paths:
                scores.append(best_score - path.loss)
                parts = [part for pair in zip(fixed_spans, path.ids) for part in pair]
                id_sequences.append(
                    self._merge_unknown(
                        np.concatenate([*parts, fixed_spans[-1]], dtype=np.int32)
                    )
                )

        counts = np.array(counts)
        is_null = np.repeat(texts.is_null().to_numpy(zero_copy_only=False), counts)
        offsets = pa.array(lengths_to_offsets(list(map(len, id_sequences))), pa.int32())
        ids = pa.ListArray.from_arrays(
            offsets, np.concatenate(id_sequences), mask=pa.array(is_null)
        )
        fields = {
            "rank": concat_ranges(1, counts).astype(np.int32),
            "score": pa.array(scores, mask=is_null),
            "ids": ids,
        }
        if verify:
            decoded = pa.concat_arrays(
                [
                    self._spell(ids.slice(*chunk))
                    for chunk in iter_chunk_ranges(ids, _OUTPUT_CHUNK_IDS)
                ]
            )
            fields["round_trip"] = pc.equal(
                decoded, texts.cast(pa.binary()).take(list_parent_indices(counts))
            ).fill_null(True)
        return list_column(
            pa.StructArray.from_arrays(list(fields.values()), list(fields)), counts
        )

    def _merge_unknown(self, ids: np.ndarray) -> np.ndarray:
        if len(self._byte_ids):
            return ids
        is_unknown = ids == self._processor.unk_id()
        return np.delete(ids, np.flatnonzero(is_unknown[:-1] & is_unknown[1:]))

    def _words(self, texts: pa.Array) -> tuple[pa.DictionaryArray, list[int]]:
        """Return the words of the normalized texts, including leading spaces, and each text's word offset."""
        normalized = [
            self._processor.normalize(text or "").replace(SPACE, " ")
            for text in texts.to_pylist()
        ]
        data, offsets = binary_parts(pa.array(normalized, pa.string()))
        is_word_start = np.zeros(len(data) + 1, bool)
        is_word_start[1:-1] = (data[1:] == 0x20) & (data[:-1] != 0x20)
        is_word_start[offsets] = True
        starts = np.flatnonzero(is_word_start)
        return (
            binary_column(data, starts).dictionary_encode(),
            np.searchsorted(starts, offsets).tolist(),
        )

    def _spell(self, id_lists: pa.ListArray) -> pa.BinaryArray:
        invalid_id = len(self._spellings) - 1
        ids = np.minimum(
            id_lists.flatten().fill_null(invalid_id).to_numpy().view(np.uint32),
            invalid_id,
        )
        data, offsets = binary_parts(self._spellings.take(ids))
        texts = binary_column(
            data,
            offsets[
                lengths_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
            ],
        )
        if self._processor.normalize("a").startswith(SPACE):
            texts = pc.if_else(
                pc.starts_with(texts, " "),
                pc.binary_replace_slice(texts, 0, 1, b""),
                texts,
            )
        return pc.if_else(id_lists.is_valid(), texts, None)


def _smallest_k_indices(values: np.ndarray, k: int) -> np.ndarray:
    """Return the sorted indices of the ``k`` smallest values, breaking ties by lowest index."""
    if len(values) <= k:
        return np.arange(len(values))
    candidates = np.flatnonzero(values <= np.partition(values, k)[k])
    return np.sort(candidates[np.argsort(values[candidates], kind="stable")[:k]])
