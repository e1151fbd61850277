"""Remove long substrings that duplicate text in an earlier document.

A window is a fixed number of consecutive words in one document; words are split on ASCII whitespace and compared
without normalization. A word is removed if it falls in a window that also occurs in a document with a smaller id.
Windows are matched against the original input, and duplicates within a single document are retained.

Identical windows have the same anchor (see ``recompression``), and one anchor covers about ten windows, so the first
pass shuffles only anchors. The second pass verifies just the windows with shared anchors, comparing 64-bit hashes of
all their words within buckets assigned by a second hash. There are no false negatives.

Edge cases: a null text has no words and stays null. Rows with a null id are excluded from matching and keep their text.
Rows with the same id are processed independently and never compared with each other. Other columns pass through. Text
length is limited only by task memory, which must be a few dozen times the text size. Empty input gives empty output.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct, xxhash64

from phrasemill.llm import recompression
from phrasemill.llm.arrays import (
    binary_column,
    list_column,
    list_parts,
    lengths_to_offsets,
    list_parent_indices,
    concat_ranges,
    run_start_mask,
    run_lengths,
)
from phrasemill.llm.frames import (
    select_id_and_text,
    total_text_bytes,
    unique_column_name,
    with_struct_fields,
)
from phrasemill.llm.shared_keys import KeyExchange, KeyOccurrences, build_record_array
from phrasemill.llm.steps import stored_steps
from phrasemill.llm.tasks import make_arrow_udf
from phrasemill.llm.words import HASH_MULTIPLIERS, Words, span_hashes
from phrasemill.operators.partitioning import repartition_if_small
from phrasemill.storage.scratch import materialize

WINDOW_WORDS = 50

# Approximate bytes of text covered by one anchor, per word of window width.
_BYTES_PER_ANCHOR_AND_WORD = 1

# Each key covers the windows whose first word index is in [start, end). Its value is the minimum id of the documents
# that contain the key.
_EXCHANGE = KeyExchange(
    document_type=np.dtype([("doc_id", "i8"), ("text_hash", "i8")]),
    key_type=np.dtype(
        [("key", "u8"), ("value", "i8"), ("row", "i4"), ("start", "i4"), ("end", "i4")]
    ),
    combine=np.minimum,
)
_SPAN_SCHEMA = "doc_id bigint, text_hash bigint, starts array<int>, ends array<int>"


def remove_duplicate_substrings(
    documents: DataFrame,
    window_words: int = WINDOW_WORDS,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove duplicate spans from each row's text, and add or replace ``n_words`` and ``n_removed``.

    Each span is removed with its trailing whitespace. All other bytes are preserved, so a text without duplicates is
    unchanged.
    """
    spans_df = repeated_spans(documents, window_words, id_column, text_column)
    spans_column = unique_column_name(documents, "spans")
    deduped_column = unique_column_name(documents, "kept")
    text = col(text_column).cast("string")
    spans = col(spans_column)
    join_condition = (col(id_column).cast("bigint") == spans["doc_id"]) & (
        xxhash64(text) == spans["text_hash"]
    )
    joined_df = documents.join(
        spans_df.select(struct("*").alias(spans_column)), join_condition, "left"
    )
    remove_spans_udf = make_arrow_udf(
        documents.sparkSession,
        lambda: partial(_remove_spans, name=deduped_column),
        f"{deduped_column} string, n_words bigint, n_removed bigint",
    )
    deduped_df = with_struct_fields(
        joined_df, remove_spans_udf(text, spans["starts"], spans["ends"])
    )
    return deduped_df.withColumn(text_column, col(deduped_column)).drop(
        spans_column, deduped_column
    )


def repeated_spans(
    documents: DataFrame,
    window_words: int = WINDOW_WORDS,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return any duplicate word ranges ``[starts, ends)`` by ``doc_id`` and ``text_hash`` (the text's ``xxhash64``)."""
    if window_words < 1:
        raise ValueError("a window needs at least one word")
    texts_df = (
        select_id_and_text(documents, id_column, text_column)
        .dropna()
        .withColumn("text_hash", xxhash64("text"))
    )
    key_columns = ["doc_id", "text_hash"]
    with stored_steps(documents.sparkSession, "substrings") as scratch:
        estimated_anchors = total_text_bytes(texts_df) // (
            _BYTES_PER_ANCHOR_AND_WORD * window_words
        )
        candidates_df = _EXCHANGE.run(
            repartition_if_small(texts_df),
            partial(_extract_anchors, width=window_words),
            _merge_spans,
            _SPAN_SCHEMA,
            estimated_anchors,
        )
        candidates_df = scratch.materialize(candidates_df.dropDuplicates(key_columns))
        num_windows = (
            candidates_df.selectExpr("inline(arrays_zip(starts, ends))")
            .selectExpr("sum(ends - starts)")
            .first()[0]
        )
        duplicates_df = _EXCHANGE.run(
            texts_df.join(candidates_df, key_columns),
            partial(_extract_windows, width=window_words),
            partial(_windows_to_spans, width=window_words),
            _SPAN_SCHEMA,
            num_windows or 0,
        )
        return materialize(duplicates_df.dropDuplicates(key_columns), "repeated-spans")


def _extract_anchors(batch: pa.RecordBatch, width: int) -> KeyOccurrences:
    words = Words.of(batch["text"])
    window_counts = np.maximum(words.counts() - width + 1, 0)
    starts = concat_ranges(words.offsets[:-1], window_counts)
    row_indices = list_parent_indices(window_counts)
    anchors = recompression.compute_anchors(words.hashes(), starts, width)
    is_run_start = run_start_mask(anchors, row_indices)
    local_starts = starts[is_run_start] - words.offsets[row_indices[is_run_start]]
    return _build_occurrences(
        batch,
        anchors[is_run_start],
        anchors[is_run_start],
        row_indices[is_run_start],
        local_starts,
        local_starts + run_lengths(is_run_start),
    )


def _extract_windows(batch: pa.RecordBatch, width: int) -> KeyOccurrences:
    words = Words.of(batch["text"])
    (span_starts, span_counts), (span_ends, _) = list_parts(
        batch["starts"]
    ), list_parts(batch["ends"])
    local_starts = concat_ranges(span_starts, span_ends - span_starts)
    row_indices = np.repeat(list_parent_indices(span_counts), span_ends - span_starts)
    starts = words.offsets[row_indices] + local_starts
    hashes = words.hashes()
    keys, bucket_hashes = (
        span_hashes(hashes, starts, starts + width, multiplier)
        for multiplier in HASH_MULTIPLIERS
    )
    return _build_occurrences(
        batch, keys, bucket_hashes, row_indices, local_starts, local_starts + 1
    )


def _build_occurrences(
    batch: pa.RecordBatch,
    keys: np.ndarray,
    bucket_hashes: np.ndarray,
    row_indices: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
) -> KeyOccurrences:
    doc_ids = batch["doc_id"].to_numpy()
    documents = build_record_array(
        _EXCHANGE.document_type, doc_id=doc_ids, text_hash=batch["text_hash"].to_numpy()
    )
    occurrences = build_record_array(
        _EXCHANGE.key_type,
        key=keys,
        value=doc_ids[row_indices],
        row=row_indices,
        start=starts,
        end=ends,
    )
    return KeyOccurrences(documents, occurrences, bucket_hashes)


def _windows_to_spans(
    documents: np.ndarray, windows: np.ndarray, width: int
) -> pa.Table:
    duplicates = windows.compress(
        windows["value"] < documents["doc_id"][windows["row"]]
    )
    duplicates["end"] += width - 1
    return _merge_spans(documents, duplicates)


def _merge_spans(documents: np.ndarray, found: np.ndarray) -> pa.Table:
    """Merge adjacent or overlapping ranges in ``found`` and return one row per document that has any."""
    row_prefixes = found["row"].astype(np.int64) << 32
    starts = np.sort(row_prefixes + found["start"])
    ends = np.sort(row_prefixes + found["end"])
    is_span_start = np.ones(len(starts), bool)
    is_span_start[1:] = starts[1:] > ends[:-1]
    starts = starts[is_span_start]
    ends = ends[np.roll(is_span_start, -1)]
    row_indices, span_counts = np.unique(starts >> 32, return_counts=True)
    return pa.table(
        {
            "doc_id": documents["doc_id"][row_indices],
            "text_hash": documents["text_hash"][row_indices],
            "starts": list_column(starts.astype(np.int32), span_counts),
            "ends": list_column(ends.astype(np.int32), span_counts),
        }
    )


def _remove_spans(
    texts: pa.Array, span_starts: pa.Array, span_ends: pa.Array, name: str
) -> pa.StructArray:
    words = Words.of(texts)
    (starts, span_counts), (ends, _) = list_parts(span_starts), list_parts(span_ends)
    row_indices = list_parent_indices(span_counts)
    word_starts = np.append(words.starts, len(words.data))
    byte_starts = word_starts[words.offsets[row_indices] + starts]
    byte_ends = np.minimum(
        word_starts[words.offsets[row_indices] + ends],
        words.text_bounds[row_indices + 1],
    )
    text_offsets = (
        words.text_bounds
        - lengths_to_offsets(byte_ends - byte_starts)[lengths_to_offsets(span_counts)]
    )
    deduped_texts = binary_column(
        np.delete(words.data, concat_ranges(byte_starts, byte_ends - byte_starts)),
        text_offsets,
    ).view(pa.string())
    removed_counts = np.diff(
        lengths_to_offsets(ends - starts)[lengths_to_offsets(span_counts)]
    )
    return pa.StructArray.from_arrays(
        [
            pc.if_else(texts.is_valid(), deduped_texts, None),
            words.counts(),
            removed_counts,
        ],
        [name, "n_words", "n_removed"],
    )
