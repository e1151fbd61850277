"""Find the keys of each document that occur more than once in the corpus.

Keys are hashes of shingles, symbols or windows, so there is roughly one per word, and most are unique. They are packed
into a few bytes each and pass through two shuffles:

1. Each batch of documents (identified by the ``portion`` column) sends its distinct keys to their buckets. Keys that
   repeat within the batch are pre-aggregated map-side and their occurrences are retained with the batch, so even a key
   that appears in every document sends only one record per batch.
2. Each bucket aggregates values by key and responds only for keys that occur more than once.
3. The responses are joined back to the retained occurrences, batch by batch.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame

from phrasemill.llm.arrays import (
    binary_parts,
    find_duplicate_hashes,
    lengths_to_offsets,
    run_start_mask,
)
from phrasemill.llm.tasks import (
    CACHE_BLOCK_BYTES,
    bucket_count,
    map_batches,
    map_groups,
    iter_chunk_ranges,
    rebatch_by_text_size,
)

KEYS_PER_BUCKET = 750_000

_SHUFFLE_BLOCK_SCHEMA = "bucket bigint, portion bigint, kind tinyint, content binary"
_SENT, _HELD, _DOCUMENTS = range(3)

# Sentinel row index for a pre-aggregated record that represents several retained occurrences.
_DELEGATE = -1


class KeyOccurrences(NamedTuple):
    """The keys extracted from one batch of documents.

    ``documents`` has one record per document. ``keys`` has one per occurrence, with at least the fields ``key``,
    ``value`` and ``row`` (the document's index in the batch). ``routes`` holds the hashes used for bucketing; if they
    are independent of the keys, two occurrences must match on both to be treated as equal.
    """

    documents: np.ndarray
    keys: np.ndarray
    routes: np.ndarray


@dataclass(frozen=True)
class KeyExchange:
    """The record dtypes of an exchange and the function that aggregates values by key."""

    document_type: np.dtype
    key_type: np.dtype
    combine: np.ufunc

    def run(
        self,
        texts: DataFrame,
        extract: Callable[[pa.RecordBatch], KeyOccurrences],
        finalize: Callable[[np.ndarray, np.ndarray], pa.Table],
        schema: str,
        expected_keys: int,
    ) -> DataFrame:
        """Run the exchange on ``texts`` (with ``doc_id`` and ``text`` columns) and apply ``finalize`` to each batch.

        ``finalize`` builds the output rows from the batch's document records and the unordered occurrences of its
        shared keys. Each occurrence's ``value`` is the aggregate for its key over the whole corpus.
        """
        buckets = bucket_count(texts.sparkSession, expected_keys, KEYS_PER_BUCKET)

        def emit_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch_id, batch in enumerate(
                rebatch_by_text_size(batches), TaskContext.get().partitionId() << 32
            ):
                yield from self._send(
                    _extract_in_blocks(batch, extract), batch_id, buckets
                )

        # Sort so that a retried task builds the same batches, even if its rows arrive in a different order.
        requests = map_batches(
            texts.sortWithinPartitions("doc_id", "text"),
            emit_blocks,
            _SHUFFLE_BLOCK_SCHEMA,
        )
        responses = map_groups(requests, "bucket", self._answer, _SHUFFLE_BLOCK_SCHEMA)
        return map_groups(
            responses,
            "portion",
            lambda blocks: finalize(*self._receive(blocks)),
            schema,
        )

    def _send(
        self, extracted: KeyOccurrences, batch_id: int, buckets: int
    ) -> Iterator[pa.RecordBatch]:
        duplicate_idx, first_idx = self._combine_into_firsts(extracted.keys)
        retained = extracted.keys.compress(
            _indices_to_mask(len(extracted.keys), duplicate_idx, first_idx)
        )
        extracted.keys["row"][first_idx] = _DELEGATE
        bucket = ((extracted.routes >> 32) * buckets >> 32).astype(
            np.min_scalar_type(buckets)
        )
        bucket[duplicate_idx] = buckets
        order = np.argsort(bucket, kind="stable")[: len(bucket) - len(duplicate_idx)]
        starts = np.flatnonzero(run_start_mask(bucket[order]))
        yield _serialize_blocks(
            bucket[order[starts]],
            batch_id,
            _SENT,
            extracted.keys.take(order),
            [*starts, len(order)],
        )
        # These records pass through the first shuffle unchanged, in a dedicated bucket.
        for kind, records in ((_HELD, retained), (_DOCUMENTS, extracted.documents)):
            yield _serialize_blocks(
                ~batch_id, batch_id, kind, records, [0, len(records)]
            )

    def _answer(self, blocks: pa.Table) -> pa.Table:
        bucket = blocks["bucket"][0].as_py()
        if bucket < 0:
            return blocks
        keys, offsets = _deserialize_blocks(blocks["content"], self.key_type)
        duplicate_idx, first_idx = self._combine_into_firsts(keys)
        keys["value"][duplicate_idx] = keys["value"][first_idx]
        shared_idx = np.flatnonzero(
            _indices_to_mask(len(keys), duplicate_idx, first_idx)
            | (keys["row"] == _DELEGATE)
        )
        counts = np.diff(np.searchsorted(shared_idx, offsets))
        batch_ids = blocks["portion"].to_numpy()[counts > 0]
        out_offsets = lengths_to_offsets(counts[counts > 0])
        return pa.Table.from_batches(
            [
                _serialize_blocks(
                    bucket, batch_ids, _SENT, keys.take(shared_idx), out_offsets
                )
            ]
        )

    def _receive(self, blocks: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        def read_records(kind: int, record_type: np.dtype) -> np.ndarray:
            return _deserialize_blocks(
                blocks["content"].filter(pc.equal(blocks["kind"], kind)), record_type
            )[0]

        responses = read_records(_SENT, self.key_type)
        retained = read_records(_HELD, self.key_type)
        totals = responses.compress(responses["row"] == _DELEGATE)
        retained["value"] = totals["value"][
            pc.index_in(pa.array(retained["key"]), pa.array(totals["key"])).to_numpy()
        ]
        occurrences = np.concatenate(
            [responses.compress(responses["row"] != _DELEGATE), retained]
        )
        return read_records(_DOCUMENTS, self.document_type), occurrences

    def _combine_into_firsts(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Aggregate values into each key's first record; return indices of duplicates and their first occurrences."""
        duplicate_idx, first_idx = find_duplicate_hashes(keys["key"])
        totals = keys["value"].copy()
        self.combine.at(totals, first_idx, totals[duplicate_idx])
        keys["value"] = totals
        return duplicate_idx, first_idx


def build_record_array(record_type: np.dtype, **fields: np.ndarray | int) -> np.ndarray:
    """Build a record array from field values. The first field determines its length."""
    records = np.empty(len(next(iter(fields.values()))), record_type)
    for name, values in fields.items():
        records[name] = values
    return records


def _extract_in_blocks(
    batch: pa.RecordBatch, extract: Callable[[pa.RecordBatch], KeyOccurrences]
) -> KeyOccurrences:
    blocks = []
    for start, count in iter_chunk_ranges(batch["text"], CACHE_BLOCK_BYTES):
        blocks.append(extract(batch.slice(start, count)))
        blocks[-1].keys["row"] += start
    arrays = (
        np.concatenate([part.view(np.uint8) for part in parts]).view(parts[0].dtype)
        for parts in zip(*blocks)
    )
    return KeyOccurrences(*arrays)


def _indices_to_mask(size: int, *indices: np.ndarray) -> np.ndarray:
    mask = np.zeros(size, bool)
    mask[np.concatenate(indices)] = True
    return mask


def _serialize_blocks(
    bucket: np.ndarray | int,
    batch_id: np.ndarray | int,
    kind: int,
    records: np.ndarray,
    offsets: Sequence[int],
) -> pa.RecordBatch:
    """Serialize records as byte-transposed blocks (all first bytes, then all second bytes, ...) to aid compression."""
    transposed = records.view(np.uint8).reshape(-1, records.dtype.itemsize).T
    payloads = pa.array(
        [transposed[:, start:end].copy().tobytes() for start, end in pairwise(offsets)],
        pa.binary(),
    )
    return pa.record_batch(
        {
            "bucket": np.full(len(payloads), bucket, np.int64),
            "portion": np.full(len(payloads), batch_id, np.int64),
            "kind": np.full(len(payloads), kind, np.int8),
            "content": payloads,
        }
    )


def _deserialize_blocks(
    payloads: pa.ChunkedArray, record_type: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Deserialize shuffle blocks, returning their records and the record offset of each block."""
    data, byte_offsets = binary_parts(payloads)
    record_size = record_type.itemsize
    records = np.empty_like(data)
    for start, end in pairwise(byte_offsets.tolist()):
        records[start:end].reshape(-1, record_size)[:] = (
            data[start:end].reshape(record_size, -1).T
        )
    return records.view(record_type), byte_offsets // record_size
