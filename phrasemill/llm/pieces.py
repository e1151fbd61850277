"""Tokenize documents and cut them into pieces that fit a training sequence."""

import os
import uuid
from collections.abc import Iterator
from functools import partial
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import make_valid_utf8
from tokenizers import Tokenizer

from phrasemill.llm.arrays import (
    binary_column,
    factorize,
    lengths_to_offsets,
    list_parent_indices,
    concat_ranges,
)
from phrasemill.llm.frames import select_id_and_text
from phrasemill.llm.tasks import map_batches, iter_chunk_ranges, rebatch_by_text_size
from phrasemill.llm.words import Words
from phrasemill.operators.partitioning import repartition_if_small

SEQUENCE_TOKENS = 2048

# A worker remembers the ids of the words that it has seen, and starts afresh beyond this many ids (about 100 MB).
MAX_REMEMBERED_IDS = 10_000_000

_ENCODED_BYTES = 2**12

# The encoder of the job that this worker last served, so that its next task needn't learn the same words again.
_encoder_cache: dict[str, "_Encoder"] = {}


def tokenize_into_pieces(
    documents: DataFrame,
    tokenizer_file: str,
    end_id: int,
    max_tokens: int = SEQUENCE_TOKENS,
    word_by_word: bool = False,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """A row per piece: ``doc_id``, ``piece`` (from 0), ``start``, ``length`` and ``ids`` (32-bit, little-endian).

    A document is its token ids and then ``end_id``. Only one of over ``max_tokens`` is cut, into full pieces and a
    rest. ``tokenizer_file`` is a ``tokenizers`` file on the submitting machine. If that tokenizer drops white space and
    never merges across it, ``word_by_word`` gives the same ids many times faster, by encoding each word only once.

    A null or empty text is one piece that holds ``end_id``. Every row is cut by itself, also one whose id is null or
    repeats. Other columns are ignored, and no rows give none.
    """
    if max_tokens < 1:
        raise ValueError("a piece needs room for a token")
    definition = documents.sparkSession.sparkContext.broadcast(
        Path(tokenizer_file).read_text(encoding="utf-8")
    )
    job = uuid.uuid4().hex

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches):
            encoder = _get_encoder(job, definition.value)
            ids, counts = (
                encoder.by_word(batch["text"])
                if word_by_word
                else encoder.whole(batch["text"])
            )
            ids = np.insert(ids, np.cumsum(counts), end_id)
            counts = counts + 1
            pieces = -(-counts // max_tokens)
            row = list_parent_indices(pieces)
            piece = concat_ranges(0, pieces)
            lengths = np.minimum(counts[row] - piece * max_tokens, max_tokens)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(row),
                    "piece": piece.astype(np.int32),
                    "start": piece * max_tokens,
                    "length": lengths,
                    "ids": binary_column(
                        ids, lengths_to_offsets(lengths) * ids.itemsize
                    ),
                }
            )

    texts = select_id_and_text(documents, id_column, text_column).withColumn(
        "text", make_valid_utf8("text")
    )
    schema = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
    return map_batches(repartition_if_small(texts, source=documents), cut, schema)


def _get_encoder(job: str, definition: str) -> "_Encoder":
    if job not in _encoder_cache:
        _encoder_cache.clear()
        _encoder_cache[job] = _Encoder(definition)
    return _encoder_cache[job]


class _Encoder:
    """Turns texts into their flat ids and the number of ids of each."""

    def __init__(self, definition: str):
        # A task has one core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._forget()

    def whole(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        blocks = (
            texts.slice(*rows).fill_null("").to_pylist()
            for rows in iter_chunk_ranges(texts, _ENCODED_BYTES)
        )
        encode = partial(self._tokenizer.encode_batch_fast, add_special_tokens=False)
        encoded = [encoding.ids for block in blocks for encoding in encode(block)]
        return np.fromiter(chain.from_iterable(encoded), "<u4"), np.fromiter(
            map(len, encoded), np.int64
        )

    def by_word(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if len(self._ids) + len(self._hashes) > MAX_REMEMBERED_IDS:
            self._forget()
        words = Words.of(texts)
        hashes = words.hashes()
        numbers, firsts = factorize(hashes)
        order = np.argsort(hashes[firsts])
        self._learn(words, firsts[order], hashes[firsts[order]])
        entry = np.empty(len(firsts), np.int64)
        entry[order] = np.searchsorted(self._hashes, hashes[firsts[order]])
        starts = self._starts[entry][numbers]
        counts = self._counts[entry][numbers]
        return self._ids[concat_ranges(starts, counts)], np.diff(
            lengths_to_offsets(counts)[words.offsets]
        )

    def _learn(self, words: Words, chosen: np.ndarray, hashes: np.ndarray) -> None:
        """Encode those of the chosen words, with their ascending ``hashes``, that aren't known yet."""
        places = np.searchsorted(self._hashes, hashes)
        new = places == np.searchsorted(self._hashes, hashes, side="right")
        ids, counts = self.whole(words.take(chosen[new]))
        self._hashes = np.insert(self._hashes, places[new], hashes[new])
        self._starts = np.insert(
            self._starts, places[new], len(self._ids) + lengths_to_offsets(counts)[:-1]
        )
        self._counts = np.insert(self._counts, places[new], counts)
        self._ids = np.concatenate([self._ids, ids])

    def _forget(self) -> None:
        self._hashes, self._ids = np.zeros(0, np.uint64), np.zeros(0, "<u4")
        self._starts, self._counts = np.zeros(0, np.int32), np.zeros(0, np.int32)
