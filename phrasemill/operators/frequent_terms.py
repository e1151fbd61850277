"""Compute exact counts of vocabulary candidates without shuffling the long tail of rare terms.

The first pass counts occurrences per hash bucket (Park, Chen and Yu, SIGMOD 1995). A bucket's count is an upper bound
for every term in it, so the second pass only has to build and count the terms in the most frequent buckets.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pandas.util import hash_array
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc

from phrasemill.functions.ngrams import NGRAM_SIZES
from phrasemill.functions.text import SENTENCE_DELIMITERS
from phrasemill.operators.counting import count_parsed_terms
from phrasemill.operators.partitioning import (
    estimated_bytes,
    limit_partitions_for_training,
)
from phrasemill.operators.vocabulary import MAX_SIZE, MIN_DOCUMENTS
from phrasemill.shipping import ship_package
from phrasemill.storage.scratch import materialize

# Up to this stored input size, shuffling all terms is cheaper than an extra pass.
MAX_DIRECT_COUNTING_BYTES = 16 * 2**20

# Use about one bucket per stored byte, or roughly one per occurrence, up to this many hash bits.
MAX_BUCKET_BITS = 24

# Number of top buckets selected as candidates per vocabulary entry.
BUCKETS_PER_PLACE = 3

# Bucket counts saturate at this value, so it also represents any higher count.
_FULL = np.iinfo(np.uint16).max

_BUCKET_RANGES = 64
_TEXT_BYTES_AT_ONCE = 2**21
_HASH_BASE = np.uint64(0x9E3779B97F4A7C15)


def count_frequent_terms(
    df: DataFrame, min_documents: int = MIN_DOCUMENTS, max_size: int = MAX_SIZE
) -> DataFrame:
    """Return a subset of ``count_parsed_terms`` with every term that a vocabulary with these limits would select."""
    size = estimated_bytes(df)
    if size <= MAX_DIRECT_COUNTING_BYTES:
        return count_parsed_terms(df)
    spark = df.sparkSession
    texts = df.select("parsed")
    bits = min(size.bit_length(), MAX_BUCKET_BITS)
    ship_package(spark)
    bucket_counts = _count_bucket_occurrences(texts, bits)

    def count_candidates(min_count: int) -> DataFrame:
        candidate_bitmap = spark.sparkContext.broadcast(
            np.packbits(bucket_counts >= min(min_count, _FULL))
        )
        count = partial(_count_candidate_terms, opened=candidate_bitmap, bits=bits)
        sums = (F.sum(name).alias(name) for name in ("occurrences", "documents"))
        counts = (
            texts.mapInArrow(count, "term string, occurrences bigint, documents bigint")
            .groupBy("term")
            .agg(*sums)
        )
        return materialize(
            counts.where(col("documents") >= min_documents), "frequent-terms"
        )

    top_k = min(BUCKETS_PER_PLACE * max_size, len(bucket_counts))
    threshold = max(int(np.partition(bucket_counts, -top_k)[-top_k]), min_documents)
    counts = count_candidates(threshold)
    if (
        threshold == min_documents
        or counts.where(col("occurrences") >= threshold).count() >= max_size
    ):
        return counts
    # A pruned bucket may still hold a qualifying term. If the vocabulary is full, its lowest count is a lower bound.
    top_terms = counts.orderBy(desc("occurrences")).limit(max_size)
    num_terms, min_occurrences = top_terms.select(
        F.count("*"), F.min("occurrences")
    ).first()
    return count_candidates(min_occurrences if num_terms == max_size else min_documents)


def _count_bucket_occurrences(texts: DataFrame, bits: int) -> np.ndarray:
    """Count occurrences per hash bucket. Partial counts are merged on the executors by bucket range."""

    def serialize_counts(bucket_counts: np.ndarray) -> bytes:
        return np.minimum(bucket_counts, _FULL).astype(np.uint16).tobytes()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bucket_counts = np.zeros(2**bits, np.int64)
        for words, _ in _words(batches):
            for _, _, buckets in _hash_ngrams(words, bits):
                np.add.at(bucket_counts, buckets, 1)
        for range_id, range_counts in enumerate(
            np.array_split(bucket_counts, _BUCKET_RANGES)
        ):
            yield pa.record_batch(
                {"range": [range_id], "hits": [serialize_counts(range_counts)]}
            )

    def merge(counts: pa.Table) -> pa.Table:
        total = sum(
            np.frombuffer(serialized.as_py(), np.uint16).astype(np.int64)
            for serialized in counts["hits"]
        )
        return pa.table(
            {"range": counts["range"][:1], "hits": [serialize_counts(total)]}
        )

    schema = "range bigint, hits binary"
    ranges = (
        limit_partitions_for_training(texts)
        .mapInArrow(count, schema)
        .groupBy("range")
        .applyInArrow(merge, schema)
        .toArrow()
    )
    return np.frombuffer(
        b"".join(ranges.sort_by("range")["hits"].to_pylist()), np.uint16
    )


def _count_candidate_terms(
    batches: Iterator[pa.RecordBatch], opened: Broadcast, bits: int
) -> Iterator[pa.RecordBatch]:
    is_candidate = np.unpackbits(opened.value).view(bool)
    for words, doc_ids in _words(batches):
        ngrams, ngram_doc_ids = [], []
        for n, starts, buckets in _hash_ngrams(words, bits):
            starts = starts[is_candidate[buckets]]
            ngrams.append(
                pc.binary_join_element_wise(
                    *(words.take(starts + offset) for offset in range(n)), "_"
                )
            )
            ngram_doc_ids.append(doc_ids[starts])
        encoded = pa.concat_arrays(ngrams).dictionary_encode()
        terms = encoded.dictionary
        codes = encoded.indices.to_numpy()
        if len(terms):
            doc_term_keys = np.sort(np.concatenate(ngram_doc_ids) * len(terms) + codes)
            doc_counts = np.bincount(
                doc_term_keys[np.diff(doc_term_keys, prepend=-1) > 0] % len(terms)
            )
            yield pa.record_batch(
                {
                    "term": terms,
                    "occurrences": np.bincount(codes),
                    "documents": doc_counts,
                }
            )


def _words(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """Yield words and their document indices per chunk of texts. An empty word ends each sentence and text."""
    for batch in batches:
        texts = batch["parsed"].drop_null().cast(pa.string())
        chunk_size = _TEXT_BYTES_AT_ONCE * len(texts) // (texts.nbytes + 1) + 1
        for start in range(0, len(texts), chunk_size):
            separated = pc.replace_substring_regex(
                texts.slice(start, chunk_size), f"[{SENTENCE_DELIMITERS}]", "  "
            )
            words = pc.split_pattern(
                pc.binary_join_element_wise(separated, "", " "), " "
            )
            yield words.flatten(), words.value_parent_indices().to_numpy()


def _hash_ngrams(
    words: pa.Array, bits: int
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield each n-gram size with the start offsets and hash buckets of its n-grams.

    Words may contain ``_``, so different word sequences can produce the same term. A polynomial hash over the term's
    underscore-separated parts ensures that they map to the same bucket.
    """
    encoded = words.dictionary_encode()
    parts = pc.split_pattern(encoded.dictionary, "_")
    codes = encoded.indices.to_numpy()
    offsets = parts.offsets.to_numpy()
    lengths = parts.value_lengths().to_numpy()
    exponents = np.repeat(offsets[1:], lengths) - np.arange(1, offsets[-1] + 1)
    part_hashes = hash_array(
        parts.flatten().to_numpy(zero_copy_only=False), categorize=False
    )
    word_hashes = np.add.reduceat(
        part_hashes * _HASH_BASE ** exponents.astype(np.uint64), offsets[:-1]
    )
    multipliers = _HASH_BASE ** lengths.astype(np.uint64)
    is_word = pc.binary_length(words).to_numpy() > 0
    starts = np.arange(len(words))
    hashes = np.zeros(len(words), np.uint64)
    for n in NGRAM_SIZES:
        can_extend = is_word[starts + n - 1]
        starts = starts[can_extend]
        last_codes = codes[starts + n - 1]
        hashes = hashes[can_extend] * multipliers[last_codes] + word_hashes[last_codes]
        yield n, starts, (hashes >> np.uint64(64 - bits)).astype(np.intp)
