"""SimHash fingerprints (Charikar, 2002) and near-duplicate search (Manku, Jain and Das Sarma, 2007).

With 64 bits, a Hamming radius of 3 matches little more than exact duplicates, while a radius large enough for edited
copies also matches unrelated texts. :func:`with_near_duplicates` therefore uses wide fingerprints.

Every step uses native Spark expressions and joins. Near duplicates are counted by ``near_counts``.
"""

import math
import random
from collections.abc import Callable, Iterable, Iterator
from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_min,
    array_position,
    array_repeat,
    bit_count,
    call_function,
    coalesce,
    col,
    concat,
    exists,
    expr,
    get,
    greatest,
    inline,
    lit,
    lower,
    pmod,
    posexplode,
    regexp_extract_all,
    sequence,
    shiftright,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from phrasemill.llm.near_counts import count_near_matches
from phrasemill.llm.steps import stored_steps
from phrasemill.operators.skew import join_lookup, join_pairs
from phrasemill.storage.scratch import ScratchTables, materialize

BITS = 64
SHINGLE_WORDS = 5
RADIUS = 3

# Six blocks give 20 hash tables with keys of about 32 bits. Use more blocks beyond a few billion fingerprints.
BLOCKS = 6

# Texts whose terms have this Jaccard similarity differ in 39 +/- 6 of 256 bits; unrelated texts differ in 128 +/- 8.
COPY_SIMILARITY = 0.8
COPY_RADIUS = 58
WIDE_BITS = 256

# Maximum LSH false-negative rate for pairs at COPY_SIMILARITY. Determines the number of tables for wide fingerprints.
MISSED_SHARE = 0.001

# Maximum mean bucket size, which determines the key length. Comparisons are far cheaper than shuffling more tables.
BUCKET_SIZE = 128

# Number of LSH tables shuffled per pass, which bounds disk usage per fingerprint.
TABLES_PER_PASS = 24

# Buckets with more fingerprints than this are compared in tiles.
TILE = 2_000

# Each of a long's eight bytes is a separate bit counter. Terms are counted in chunks so the top byte cannot overflow.
_LOWEST_BIT_OF_EACH_BYTE = 0x0101010101010101
_TERMS_PER_COUNT = 127

_PARTS = range(WIDE_BITS // BITS)


def simhash(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the 64-bit SimHash fingerprint of a full text as a per-row expression.

    Terms are shingles of the lower-cased words; a text shorter than one shingle is a single term. Each term's hash
    contributes +1 or -1 to every bit, weighted by term frequency. A bit is set if its sum is positive, so a tie leaves
    it clear. A null text is treated as empty, and a text with no words has fingerprint 0.
    """
    return fingerprint_of(term_hashes(text, shingle_words))


def term_hashes(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Return one hash per term occurrence in the text, or null if it has no words."""

    def hash_shingles(words: Column) -> Column:
        starts = sequence(lit(0), greatest(size(words) - shingle_words, lit(0)))
        hashes = transform(
            starts,
            lambda start: xxhash64(
                *(get(words, start + i) for i in range(shingle_words))
            ),
        )
        return when(size(words) > 0, hashes)

    return _eval_once(regexp_extract_all(lower(text), lit(r"\S+"), 0), hash_shingles)


def compute_wide_fingerprint(terms: Column) -> Column:
    """Compute a ``WIDE_BITS``-bit fingerprint, as an array of longs, from the output of :func:`term_hashes`.

    Each distinct term counts once, as in Jaccard similarity. Ties are broken by rehashing the smallest term hash,
    because leaving tied bits clear would make all short texts look similar.
    """

    def add_tie_breaker(distinct: Column) -> Column:
        tie_breaker = xxhash64(array_min(distinct))
        return when(
            size(distinct) % 2 == 0, concat(distinct, array(tie_breaker))
        ).otherwise(distinct)

    def compute_parts(hashes: Column) -> Column:
        rehashed = transform(
            lit(list(_PARTS)),
            lambda i: transform(hashes, lambda term: xxhash64(i, term)),
        )
        return transform(rehashed, fingerprint_of)

    return _eval_once(_eval_once(array_distinct(terms), add_tie_breaker), compute_parts)


def fingerprint_of(terms: Column) -> Column:
    """Compute a 64-bit fingerprint as the bitwise majority of the output of :func:`term_hashes`."""

    def count_set_bits(hashes: Column) -> Column:
        """Return eight longs, where byte ``b`` of long ``s`` counts the hashes with bit ``8 * b + s`` set."""

        def count_at_shift(shift: int) -> Column:
            return aggregate(
                hashes,
                _long_literal(0),
                lambda acc, term: acc
                + shiftright(term, shift).bitwiseAND(_LOWEST_BIT_OF_EACH_BYTE),
            )

        return array(*map(count_at_shift, range(8)))

    def add_counts(totals: Column, counts: Column) -> Column:
        return transform(
            totals,
            lambda total, bit: total
            + _shift("right", get(counts, bit % 8), bit - bit % 8).bitwiseAND(255),
        )

    def majority_vote(hashes: Column) -> Column:
        starts = sequence(lit(1), size(hashes), lit(_TERMS_PER_COUNT))
        counts = transform(
            transform(starts, lambda pos: F.slice(hashes, pos, _TERMS_PER_COUNT)),
            count_set_bits,
        )
        totals = aggregate(counts, array_repeat(_long_literal(0), BITS), add_counts)
        bits = transform(
            totals,
            lambda count, bit: _shift(
                "left", (2 * count > size(hashes)).cast("bigint"), bit
            ),
        )
        return aggregate(bits, _long_literal(0), lambda acc, bit: acc.bitwiseOR(bit))

    return _eval_once(
        terms,
        lambda hashes: when(size(hashes) > 0, majority_vote(hashes)).otherwise(
            _long_literal(0)
        ),
    )


def distance(left: Column, right: Column) -> Column:
    """Return the Hamming distance between two fingerprints."""
    return bit_count(left.bitwiseXOR(right))


def hamming_similarity(left: Column, right: Column) -> Column:
    """Return the fraction of matching bits: 1 for identical texts and about 0.5 for unrelated ones."""
    return 1 - distance(left, right) / BITS


def near_fingerprints(
    fingerprints: DataFrame, radius: int = RADIUS, blocks: int = BLOCKS
) -> DataFrame:
    """Return each pair ``fingerprint`` < ``other`` within ``radius`` bits once, with its Hamming ``distance``.

    ``fingerprints`` must be materialized and unique on ``fingerprint``. The bits are split into blocks. Fingerprints
    within the radius match on at least ``blocks - radius`` of them, so with one hash table keyed on each combination
    of that many blocks, they collide at least once. A pair is emitted only by the first table in which it collides.
    """
    if not 0 <= radius < blocks <= BITS:
        raise ValueError(
            f"there must be more blocks than the radius, and at most {BITS}"
        )
    block_masks = [
        sum(1 << bit for bit in range(block, BITS, blocks)) for block in range(blocks)
    ]
    masks = array(
        *(
            _long_literal(sum(key_blocks))
            for key_blocks in combinations(block_masks, blocks - radius)
        )
    )
    left, right = col("fingerprint"), col("other")
    tables = fingerprints.select(left, posexplode(masks).alias("table", "mask")).filter(
        left.isNotNull()
    )
    tables = tables.select(
        struct("table", left.bitwiseAND(col("mask")).alias("bits")).alias("bucket"),
        left,
    )
    pairs = join_pairs(
        tables, tables.toDF("bucket", "other"), "bucket", rows_per_slice=TILE
    )
    first_table = (
        array_position(
            transform(masks, lambda mask: left.bitwiseXOR(right).bitwiseAND(mask)), 0
        )
        - 1
    )
    matches = pairs.filter(
        (left < right)
        & (distance(left, right) <= radius)
        & (col("bucket.table") == first_table)
    )
    return matches.select(left, right, distance(left, right).alias("distance"))


def find_near_wide_pairs(fingerprints: DataFrame) -> Iterator[DataFrame]:
    """Yield batches of unique pairs ``fingerprint`` < ``other`` within ``COPY_RADIUS`` that share an LSH bucket.

    ``fingerprints`` must be materialized and unique on ``fingerprint``.
    """
    masks = lsh_table_masks(fingerprints.count())
    for first_table in range(0, len(masks), TABLES_PER_PASS):
        yield _find_first_collision_pairs(
            fingerprints, masks[: first_table + TABLES_PER_PASS], first_table
        )


def lsh_table_masks(n_fingerprints: int) -> list[int]:
    """Return a deterministic key bitmask for each LSH table, sized for ``n_fingerprints`` wide fingerprints.

    One table per block combination is infeasible at this radius, so keys use random bit sampling. Key length and
    table count grow with the number of fingerprints, so that ``MISSED_SHARE`` holds at any scale.
    """
    key_bits = (n_fingerprints // BUCKET_SIZE).bit_length()
    p_flip = math.acos(2 * COPY_SIMILARITY / (1 + COPY_SIMILARITY)) / math.pi
    distances = range(COPY_RADIUS + 1)
    p_missed = [
        math.comb(WIDE_BITS, bits) * p_flip**bits * (1 - p_flip) ** (WIDE_BITS - bits)
        for bits in distances
    ]
    p_no_collision = [
        1 - math.comb(WIDE_BITS - bits, key_bits) / math.comb(WIDE_BITS, key_bits)
        for bits in distances
    ]
    rng, masks = random.Random(0), []
    while sum(p_missed) > MISSED_SHARE:
        masks.append(sum(1 << bit for bit in rng.sample(range(WIDE_BITS), key_bits)))
        p_missed = [prob * factor for prob, factor in zip(p_missed, p_no_collision)]
    return masks


def _find_first_collision_pairs(
    fingerprints: DataFrame, masks: list[int], first_table: int
) -> DataFrame:
    """Return near-duplicate pairs of wide fingerprints whose first collision is in ``first_table`` or later."""
    mask_literals = (
        ", ".join(f"{part}L" for part in _to_signed_parts(mask)) for mask in masks
    )
    all_masks = expr(f"array({', '.join(f'array({mask})' for mask in mask_literals)})")
    left, right = ([f"{side}_{i}" for i in _PARTS] for side in ("own", "other"))
    tables = fingerprints.filter("fingerprint IS NOT NULL").select(
        *(col("fingerprint")[i].alias(left[i]) for i in _PARTS),
        posexplode(F.slice(all_masks, first_table + 1, len(masks))).alias(
            "table", "mask"
        ),
    )
    key = xxhash64(*(col(left[i]).bitwiseAND(col("mask")[i]) for i in _PARTS))
    # The bucket id modulo the number of tables gives the table index.
    bucket = pmod(key, 2**62 // len(masks)) * len(masks) + first_table + col("table")
    tables = tables.select(bucket.alias("bucket"), *left)
    pairs = join_pairs(
        tables, tables.toDF("bucket", *right), "bucket", rows_per_slice=TILE
    )

    diff_bits = [col(left[i]).bitwiseXOR(col(right[i])) for i in _PARTS]
    matches = pairs.filter(
        (sum(map(bit_count, diff_bits)) <= COPY_RADIUS) & (array(*left) < array(*right))
    )
    collided_earlier = exists(
        F.slice(all_masks, 1, (col("bucket") % len(masks)).cast("int")),
        lambda mask: reduce(
            lambda acc, cond: acc & cond,
            (diff_bits[i].bitwiseAND(mask[i]) == 0 for i in _PARTS),
        ),
    )
    # As a filter, this predicate would be pushed into the join and disable codegen for the loop over all candidates.
    pair = struct(array(*left).alias("fingerprint"), array(*right).alias("other"))
    return matches.select(inline(when(~collided_earlier, array(pair))))


def with_near_duplicates(
    documents: DataFrame,
    id_column: str = "doc_id",
    fingerprint_column: str = "wide_fingerprint",
) -> DataFrame:
    """Like :func:`with_near_documents`, but using :func:`compute_wide_fingerprint` fingerprints and ``COPY_RADIUS``.

    Expected recall is about 99.8% for pairs at exactly ``COPY_SIMILARITY``, and higher for more similar pairs.
    Fingerprints only estimate similarity: many pairs at 0.6 or above also match, but hardly any below 0.4.
    """

    def neighbours(groups: DataFrame, scratch: ScratchTables) -> Iterator[DataFrame]:
        masks = [_to_signed_parts(mask) for mask in lsh_table_masks(groups.count())]
        for first_table in range(0, len(masks), TABLES_PER_PASS):
            counts = count_near_matches(
                groups,
                masks[: first_table + TABLES_PER_PASS],
                first_table,
                COPY_RADIUS,
                TILE,
            )
            yield scratch.materialize(counts)

    return _with_near_rows(documents, neighbours, id_column, fingerprint_column)


def with_near_documents(
    documents: DataFrame,
    radius: int = RADIUS,
    blocks: int = BLOCKS,
    id_column: str = "doc_id",
    fingerprint_column: str = "fingerprint",
) -> DataFrame:
    """Add ``n_near``, the number of other rows within ``radius`` bits, and ``first_near_id`` to every row.

    ``first_near_id`` is the smallest id among those rows and the row itself. Fingerprints are deduplicated before the
    search. Duplicate rows and rows with a null id count as matches, but a null id is never chosen as the smallest. A
    row with a null fingerprint matches nothing. Other columns are preserved, unless an output column of the same name
    overwrites them. Empty input produces empty output.
    """

    def neighbours(groups: DataFrame, scratch: ScratchTables) -> Iterator[DataFrame]:
        pairs = scratch.materialize(near_fingerprints(groups, radius, blocks))
        symmetric_pairs = pairs.selectExpr(
            "stack(2, fingerprint, other, other, fingerprint) AS (near, fingerprint)"
        )
        yield symmetric_pairs.join(groups, "fingerprint").select(
            "near", "rows", "first_id"
        )

    return _with_near_rows(documents, neighbours, id_column, fingerprint_column)


def _with_near_rows(
    documents: DataFrame,
    neighbours: Callable[[DataFrame, ScratchTables], Iterable[DataFrame]],
    id_column: str,
    fingerprint_column: str,
) -> DataFrame:
    """Add the match columns. ``neighbours`` yields partial ``rows`` and ``first_id`` of each fingerprint's matches."""
    keyed = documents.select(
        struct("*").alias("row"),
        col(id_column).alias("id"),
        col(fingerprint_column).alias("fingerprint"),
    )
    with stored_steps(documents.sparkSession, "simhash") as scratch:
        keyed = scratch.materialize(keyed)
        agg_exprs = F.sum("rows").alias("rows"), F.min("first_id").alias("first_id")
        unit_counts = keyed.select(
            "fingerprint", lit(1).alias("rows"), col("id").alias("first_id")
        )
        groups = scratch.materialize(unit_counts.groupBy("fingerprint").agg(*agg_exprs))
        partial_counts = reduce(DataFrame.union, neighbours(groups, scratch), groups)
        totals = scratch.materialize(
            partial_counts.groupBy("fingerprint").agg(*agg_exprs)
        )
        row = (
            col("row")
            .withField("n_near", coalesce(col("rows") - 1, _long_literal(0)))
            .withField("first_near_id", coalesce("first_id", "id"))
        )
        joined = join_lookup(keyed, totals, "fingerprint", "left").select(
            row.alias("row")
        )
        return materialize(joined.select("row.*"), "near-fingerprints")


def _eval_once(value: Column, function: Callable[[Column], Column]) -> Column:
    """Wrap ``value`` in a one-element array so it is evaluated once, however often ``function`` references it."""
    return transform(array(value), function)[0]


def _to_signed(bits: int) -> int:
    return bits - 2**BITS if bits >= 2 ** (BITS - 1) else bits


def _to_signed_parts(wide_value: int) -> list[int]:
    return [_to_signed((wide_value >> BITS * i) % 2**BITS) for i in _PARTS]


def _long_literal(bits: int) -> Column:
    return lit(_to_signed(bits)).cast("bigint")


def _shift(direction: str, value: Column, by: Column) -> Column:
    return call_function(f"shift{direction}", value, by)
