"""Exact Jaccard similarity self-join on word shingles, using adaptive prefix filtering (Wang, Li and Feng, 2012).

Shingles are sorted by ascending document frequency across the corpus. Two sets with sufficient overlap must share a
shingle within short prefixes of that order, and ``m`` shingles if both prefixes are extended by ``m - 1``. Each
document uses the ``m`` with the lowest estimated cost: longer prefixes mean more postings to join, but fewer
candidates to verify.

The data can be heavily skewed: a third of the corpus may be duplicates of one text, or contain the same shingle. Every
aggregation therefore runs partially before its shuffle, long posting lists are joined in tiles, and each lookup table
is materialized first so that adaptive query execution can split the partition of a hot key.

Text is split on ASCII whitespace, with A-Z lowercased. A text shorter than one shingle uses its entire word sequence
as its only shingle. Shingles are counted using 64-bit hashes and matched using 48-bit hashes.

Edge cases: a null or blank text has no shingles and matches nothing, and the same goes for rows with a null id. Rows
with the same id are treated as one document, which can match through any of its texts. Other columns are ignored. Text
length is limited only by task memory, which must be a few dozen times the text size. Empty input gives empty output.
"""

from dataclasses import dataclass
from fractions import Fraction
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    first,
    greatest,
    least,
    lit,
    max_by,
    mode,
    pmod,
    posexplode,
    sequence,
    struct,
    xxhash64,
)

from phrasemill.llm.arrays import (
    find_duplicate_hashes,
    list_column,
    mix64,
    lengths_to_offsets,
    list_parent_indices,
    concat_ranges,
)
from phrasemill.llm.components import connected_components
from phrasemill.llm.frames import (
    select_id_and_text,
    total_text_bytes,
    unique_column_name,
)
from phrasemill.llm.shared_keys import KeyExchange, KeyOccurrences, build_record_array
from phrasemill.llm.steps import stored_steps
from phrasemill.llm.words import Words, span_hashes
from phrasemill.operators.partitioning import repartition_if_small
from phrasemill.storage.scratch import ScratchTables, materialize

SHINGLE_WORDS = 5
THRESHOLD = 0.8

# Maximum number of prefix matches that a document can require.
MAX_MATCHES = 8

# Documents with a prefix shingle above this document frequency are first compared with a single cluster leader.
CROWD = 16

# Long posting lists are joined in tiles of roughly this many postings per side.
TILE = 512

_BYTES_PER_WORD = 6

# A token packs a shingle's log document frequency (high bits) and hash (low bits), so tokens sort from rare to common.
_HASH_BITS = 48
_STEPS_PER_DOUBLING = 512

_EXCHANGE = KeyExchange(
    document_type=np.dtype(
        [("doc_id", "i8"), ("no_id", "?"), ("size", "i8"), ("digest", "u8")]
    ),
    key_type=np.dtype([("key", "u8"), ("value", "f4"), ("row", "i4")]),
    combine=np.add,
)
_SETS = (
    "doc_id bigint, size bigint, digest bigint, matches bigint, tokens array<bigint>"
)

Count = TypeVar("Count", Column, np.ndarray)


def near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    threshold: float = THRESHOLD,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id in its connected component.

    Two documents are connected when their Jaccard similarity is at least ``threshold``. The groups are exact. Only
    pairs already known to be connected are skipped, so the cost of a near-duplicate cluster is about linear in size.
    """
    join = _JaccardJoin(shingle_words, Fraction(threshold).limit_denominator(10**6))
    with stored_steps(documents.sparkSession, "jaccard") as scratch:
        sets = scratch.materialize(
            join.shingle_sets(select_id_and_text(documents, id_column, text_column))
        )
        distinct_sets = scratch.materialize(_deduplicate_sets(sets))
        leader_edges = scratch.materialize(
            join.verified(join.likely_leaders(distinct_sets, scratch), distinct_sets)
        )
        clusters = leader_edges.groupBy("doc_id").agg(F.min("other_id").alias("crowd"))
        clustered_sets = distinct_sets.join(clusters, "doc_id", "left").withColumn(
            "crowd", coalesce("crowd", "doc_id")
        )
        edges = join.verified(
            join.candidates(clustered_sets, scratch), distinct_sets
        ).union(leader_edges)
        edges = scratch.materialize(
            edges.union(_exact_duplicate_edges(sets, distinct_sets)).select(
                "doc_id", "other_id"
            )
        )
        components = connected_components(edges, scratch).withColumnRenamed(
            "node", "doc_id"
        )
        groups = sets.join(components, "doc_id", "left").select(
            "doc_id",
            col("size").alias("n_shingles"),
            coalesce("component", "doc_id").alias("component_id"),
        )
        return materialize(groups, "near-duplicates")


def deduplicate_by_jaccard(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    threshold: float = THRESHOLD,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep the rows whose id is null or the smallest in its near-duplicate group, preserving all columns.

    Rows with the same id and text are deduplicated to a single row.
    """
    groups = near_duplicate_groups(
        documents, shingle_words, threshold, id_column, text_column
    )
    join_key = unique_column_name(documents, "dropped_id")
    duplicate_ids = groups.filter("doc_id != component_id").select(
        col("doc_id").alias(join_key)
    )
    if not groups.groupBy("doc_id").count().filter("count > 1").isEmpty():
        documents = documents.dropDuplicates([id_column, text_column])
    keyed_documents = documents.withColumn(join_key, col(id_column).cast("bigint"))
    return keyed_documents.join(duplicate_ids, join_key, "left_anti").drop(join_key)


def similar_pairs(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    threshold: float = THRESHOLD,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return similar pairs as ``doc_id``, a smaller ``other_id``, and the set sizes ``n_common`` and ``n_union``.

    Documents with identical sets are paired only with the smallest id among them, which represents them in all other
    pairs. Unlike :func:`near_duplicate_groups`, the output is still quadratic in the size of a near-duplicate cluster.
    """
    join = _JaccardJoin(shingle_words, Fraction(threshold).limit_denominator(10**6))
    with stored_steps(documents.sparkSession, "jaccard") as scratch:
        sets = scratch.materialize(
            join.shingle_sets(select_id_and_text(documents, id_column, text_column))
        )
        distinct_sets = scratch.materialize(_deduplicate_sets(sets))
        edges = join.verified(
            join.candidates(distinct_sets.withColumn("crowd", col("doc_id")), scratch),
            distinct_sets,
        )
        return materialize(
            edges.union(_exact_duplicate_edges(sets, distinct_sets)), "similar-pairs"
        )


@dataclass(frozen=True)
class _JaccardJoin:
    shingle_words: int
    threshold: Fraction

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "a shingle needs a word, and the threshold must be above 0 and at most 1"
            )

    def shingle_sets(self, texts: DataFrame) -> DataFrame:
        """Return each set's ``size`` and ``digest``, plus shared ``tokens`` and required ``matches`` if it can match.

        Shingles unique to one document sort first. They are omitted, but still count toward the prefix length.
        """
        estimated_shingles = total_text_bytes(texts) // _BYTES_PER_WORD
        return _EXCHANGE.run(
            repartition_if_small(texts),
            self._shingles,
            self._ordered_sets,
            _SETS,
            estimated_shingles,
        )

    def likely_leaders(self, sets: DataFrame, scratch: ScratchTables) -> DataFrame:
        """Pair each document that has hot prefix tokens with ``other_id``, the most common leader of those tokens."""
        hot_postings = self._postings(sets).filter(
            col("token") > int(_encode_tokens(np.uint64(0), np.float32(CROWD)))
        )
        leader_id = F.min(struct(-col("shared") / col("size"), "doc_id"))["doc_id"]
        leaders = scratch.materialize(
            hot_postings.groupBy("token").agg(leader_id.alias("other_id"))
        )
        leaders_by_doc = hot_postings.join(leaders, "token").groupBy("doc_id")
        return leaders_by_doc.agg(
            mode("other_id", deterministic=True).alias("other_id")
        ).filter("doc_id != other_id")

    def candidates(self, sets: DataFrame, scratch: ScratchTables) -> DataFrame:
        """Return candidate pairs from different clusters (``crowd``) that pass the prefix filter.

        The prefixes must share at least as many tokens as the smaller of the two sets' ``matches``.
        """
        postings = scratch.materialize(self._postings(sets, "crowd"))
        token_stats = (
            postings.groupBy("token", "crowd")
            .agg(count("*").alias("count"), F.min("size").alias("size"))
            .groupBy("token")
            .agg(
                max_by("crowd", "count").alias("main_crowd"),
                F.min("size").alias("least_size"),
                ceil(F.sum("count") / TILE).alias("rows"),
                ceil((F.sum("count") - F.max("count")) / TILE).alias("columns"),
            )
        )
        # Every pair has a document outside its posting list's largest cluster, so single-cluster lists can be skipped.
        eligible = postings.join(
            scratch.materialize(token_stats.filter("columns > 0")), "token"
        )
        can_match = self._similar(
            col("remaining") + col("matches") - 1, col("size"), col("least_size")
        )
        eligible = scratch.materialize(eligible.filter(can_match))
        left = _replicate_to_tiles(eligible, own="row", every="column").alias("one")
        right = _replicate_to_tiles(
            eligible.filter("crowd != main_crowd"), own="column", every="row"
        ).alias("other")

        def column_pair(name: str) -> tuple[Column, Column]:
            return col(f"one.{name}"), col(f"other.{name}")

        required_matches = least(*column_pair("matches"))
        sizes = column_pair("size")
        prefix_matches = left.join(right, ["token", "row", "column"]).filter(
            expr(
                "one.crowd != other.crowd AND (one.crowd = one.main_crowd OR one.doc_id > other.doc_id)"
            )
            & self._similar(least(*column_pair("shared")), *sizes)
            & self._similar(
                least(*column_pair("remaining")) + required_matches - 1, *sizes
            )
        )
        return (
            prefix_matches.groupBy(
                greatest(*column_pair("doc_id")).alias("doc_id"),
                least(*column_pair("doc_id")).alias("other_id"),
            )
            .agg((count("*") >= F.min(required_matches)).alias("enough"))
            .filter("enough")
            .drop("enough")
        )

    def verified(self, pairs: DataFrame, sets: DataFrame) -> DataFrame:
        """Return the ``pairs`` whose full shingle sets meet the similarity threshold."""
        token_sets = sets.select("doc_id", "size", "tokens")
        overlaps = (
            pairs.join(token_sets, "doc_id")
            .join(token_sets.toDF("other_id", "other_size", "other_tokens"), "other_id")
            .withColumn(
                "n_common",
                F.size(array_intersect("tokens", "other_tokens")).cast("bigint"),
            )
        )
        return overlaps.filter(
            self._similar(col("n_common"), col("size"), col("other_size"))
        ).selectExpr(
            "doc_id", "other_id", "n_common", "size + other_size - n_common AS n_union"
        )

    def _similar(self, overlap: Count, size: Count, other_size: Count) -> Count:
        return (
            overlap * self.threshold.denominator
            >= (size + other_size - overlap) * self.threshold.numerator
        )

    def _postings(self, sets: DataFrame, *extra_columns: str) -> DataFrame:
        """Explode each prefix into one row per token. ``remaining`` counts the set's tokens from that position on."""
        shared_count = F.size("tokens").cast("bigint")
        numerator, denominator = self.threshold.as_integer_ratio()
        min_overlap = expr(
            f"(size * {numerator} + {denominator - 1}) div {denominator}"
        )
        prefix = F.slice(
            "tokens", 1, (shared_count - min_overlap + col("matches")).cast("int")
        )
        postings = sets.select(
            "doc_id",
            "size",
            "matches",
            *extra_columns,
            shared_count.alias("shared"),
            posexplode(prefix).alias("place", "token"),
        )
        return postings.withColumn("remaining", col("shared") - col("place")).drop(
            "place"
        )

    def _shingles(self, batch: pa.RecordBatch) -> KeyOccurrences:
        words = Words.of(pc.ascii_lower(batch["text"]))
        widths = np.minimum(words.counts(), self.shingle_words)
        counts = words.counts() - widths + (widths > 0)
        starts = concat_ranges(words.offsets[:-1], counts)
        row_indices = list_parent_indices(counts)
        hashes = span_hashes(words.hashes(), starts, starts + widths[row_indices])
        duplicate_indices, _ = find_duplicate_hashes(
            hashes + row_indices.view(np.uint64)
        )
        sizes = counts - np.bincount(
            row_indices[duplicate_indices], minlength=len(batch)
        )
        hashes = np.delete(hashes, duplicate_indices)
        row_indices = list_parent_indices(sizes)

        digests = np.zeros(len(batch), np.uint64)
        digests[sizes > 0] = np.add.reduceat(
            hashes, lengths_to_offsets(sizes)[:-1][sizes > 0]
        )
        documents = build_record_array(
            _EXCHANGE.document_type,
            doc_id=batch["doc_id"].fill_null(0).to_numpy(),
            no_id=batch["doc_id"].is_null().to_numpy(zero_copy_only=False),
            size=sizes,
            digest=digests,
        )
        keys = hashes >> (64 - _HASH_BITS)
        return KeyOccurrences(
            documents,
            build_record_array(_EXCHANGE.key_type, key=keys, value=1, row=row_indices),
            mix64(keys),
        )

    def _ordered_sets(self, documents: np.ndarray, shingles: np.ndarray) -> pa.Table:
        sizes = documents["size"]
        shared_counts = np.bincount(shingles["row"], minlength=len(documents))
        # Upper bound on similarity: a set's best possible match consists of exactly its shared shingles.
        can_match = (
            self._similar(shared_counts, sizes, shared_counts)
            & (shared_counts > 0)
            & ~documents["no_id"]
        )
        shingles = shingles.compress(can_match[shingles["row"]])
        tokens = _encode_tokens(shingles["key"], shingles["value"])
        order = np.argsort(tokens)
        order = order[
            np.argsort(
                shingles["row"].astype(np.min_scalar_type(len(documents)))[order],
                kind="stable",
            )
        ]
        match_counts = np.zeros(len(documents), np.int64)
        frequencies = shingles["value"][order]
        match_counts[can_match] = choose_prefix_match_counts(
            frequencies, shared_counts[can_match], sizes[can_match], self.threshold
        )
        return pa.table(
            {
                "doc_id": pa.array(
                    documents["doc_id"].copy(), mask=documents["no_id"].copy()
                ),
                "size": sizes.copy(),
                "digest": documents["digest"].astype(np.int64),
                "matches": match_counts,
                "tokens": list_column(tokens[order], shared_counts * can_match),
            }
        )


def choose_prefix_match_counts(
    frequencies: np.ndarray,
    shared_counts: np.ndarray,
    sizes: np.ndarray,
    threshold: Fraction,
) -> np.ndarray:
    """Return the number of required prefix matches that minimizes the estimated cost for each set.

    ``frequencies`` holds the ascending document frequencies of each set's shared shingles, ``shared_counts`` per set.
    Filtering costs one unit per prefix posting. Each candidate consumes one posting per required match and costs one
    unit per shingle to verify. Long posting lists come from near duplicates, so the prefix length is estimated
    assuming that the other set has the same size.
    """
    numerator, denominator = threshold.as_integer_ratio()
    sizes = sizes[:, None]
    starts = lengths_to_offsets(shared_counts)[:-1, None]
    match_counts = np.minimum(
        np.arange(1, MAX_MATCHES + 1), -(-sizes * numerator // denominator)
    )
    min_overlap = -(-2 * sizes * numerator // (numerator + denominator))
    prefix_lengths = np.maximum(shared_counts[:, None] - min_overlap + match_counts, 0)
    cumulative_postings = np.concatenate(
        [[0], np.cumsum(frequencies - 1, dtype=np.float64)]
    )
    posting_counts = (
        cumulative_postings[starts + prefix_lengths] - cumulative_postings[starts]
    )
    costs = (
        posting_counts
        + np.minimum.accumulate(posting_counts / match_counts, axis=1) * sizes
    )
    return np.where(costs == costs.min(axis=1, keepdims=True), match_counts, 0).max(
        axis=1
    )


def _encode_tokens(keys: np.ndarray, frequencies: np.ndarray) -> np.ndarray:
    # Use exact arithmetic so that a frequency maps to the same bucket on every machine.
    mantissas, exponents = np.frexp(frequencies.astype(np.float64))
    buckets = ((exponents + 2 * mantissas) * _STEPS_PER_DOUBLING).astype(np.int64)
    return buckets << _HASH_BITS | keys.astype(np.int64)


def _deduplicate_sets(sets: DataFrame) -> DataFrame:
    """Return one row per distinct set that can match, keeping the smallest document id."""
    grouped = sets.filter("matches > 0").groupBy("digest", "size")
    return grouped.agg(
        F.min("doc_id").alias("doc_id"),
        *(first(name).alias(name) for name in ("matches", "tokens")),
    )


def _exact_duplicate_edges(sets: DataFrame, distinct_sets: DataFrame) -> DataFrame:
    """Return an edge from each duplicate document to the smallest id with an identical set."""
    representatives = distinct_sets.select(
        "digest", "size", col("doc_id").alias("other_id")
    )
    duplicates = (
        sets.filter("matches > 0")
        .join(representatives, ["digest", "size"])
        .filter("doc_id != other_id")
    )
    return duplicates.selectExpr(
        "doc_id", "other_id", "size AS n_common", "size AS n_union"
    )


def _replicate_to_tiles(postings: DataFrame, own: str, every: str) -> DataFrame:
    """Hash each posting along the ``own`` axis of its token's tile grid and replicate it along the ``every`` axis."""
    return postings.select(
        "*",
        pmod(xxhash64("doc_id"), col(f"{own}s")).alias(own),
        explode(sequence(lit(0), col(f"{every}s") - 1)).alias(every),
    )
