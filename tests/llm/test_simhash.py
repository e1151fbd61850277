"""Test SimHash against a pure-Python reference, and the LSH tables against a brute-force all-pairs comparison."""

import random
import re
from collections import Counter

import pytest
from pyspark.sql.functions import col
from xxhash import xxh64_intdigest

from phrasemill.llm import simhash as module
from phrasemill.llm.near_counts import count_near_matches
from phrasemill.llm.simhash import (
    hamming_similarity,
    find_near_wide_pairs,
    simhash,
    lsh_table_masks,
    term_hashes,
    compute_wide_fingerprint,
    with_near_duplicates,
    with_near_documents,
)
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    generate_text,
    split_on_whitespace,
)
from tests.support import assert_same_rows, physical_plan, collect_sorted, create_df

FINGERPRINTS_SCHEMA = "doc_id bigint, fingerprint bigint"


def signed(bits):
    return bits - 2**64 * (bits >> 63)


def plain_simhash(text):
    words, votes = split_on_whitespace((text or "").lower()), [0] * 64
    for term, weight in Counter(
        tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))
    ).items():
        term_hash = 42
        for word in term:
            term_hash = xxh64_intdigest(word.encode(), term_hash)
        votes = [
            vote + (weight if term_hash >> bit & 1 else -weight)
            for bit, vote in enumerate(votes)
        ]
    return signed(sum(1 << bit for bit, vote in enumerate(votes) if vote > 0))


def test_fingerprints_match_reference_simhash(spark):
    rng = random.Random(6)
    texts = EDGE_CASE_TEXTS + [
        " ".join(generate_text(rng, size, 4))
        for size in (4, 5, 6, 130, 131, 132, 258, 70_000)
    ]
    fingerprints = (
        create_df(spark, enumerate(texts), DOCUMENTS_SCHEMA)
        .repartition(2)
        .select("doc_id", simhash(col("text")))
    )
    assert_same_rows(fingerprints, enumerate(map(plain_simhash, texts)))
    assert not re.search("Python|Pandas|InArrow", physical_plan(fingerprints))


def test_similarity_decreases_as_more_words_change(spark):
    rng = random.Random(7)
    words = generate_text(rng, 1_000)
    pairs = [
        (
            num_edits,
            " ".join(words),
            " ".join(generate_text(rng, num_edits) + words[num_edits:]),
        )
        for num_edits in (0, 10, 300, 1_000)
    ]
    score = hamming_similarity(simhash(col("a")), simhash(col("b")))
    scored = create_df(spark, pairs, "cut int, a string, b string").select("cut", score)
    identical, near_duplicate, related, unrelated = (
        score for _, score in sorted(collect_sorted(scored))
    )
    assert 1 == identical >= near_duplicate > 0.9 > related > 0.65 > unrelated


@pytest.mark.parametrize(("radius", "blocks"), [(3, 6), (6, 7)])
def test_finds_all_fingerprints_within_hamming_radius(
    spark, monkeypatch, radius, blocks
):
    monkeypatch.setattr(module, "TILE", 30)
    rng = random.Random(8)
    centres = [rng.getrandbits(64) for _ in range(40)] + [2**64 - 1] * 20
    flip_masks = (
        sum(1 << bit for bit in rng.sample(range(64), rng.randrange(5)))
        for _ in range(500)
    )
    values = [rng.choice(centres) ^ flip_mask for flip_mask in flip_masks]
    neighbour_ids = [
        [i for i, other in enumerate(values) if (value ^ other).bit_count() <= radius]
        for value in values
    ]
    actual = with_near_documents(
        create_df(spark, enumerate(map(signed, values)), FINGERPRINTS_SCHEMA),
        radius,
        blocks,
    )
    assert_same_rows(
        actual.drop("fingerprint"),
        [(i, len(ids) - 1, ids[0]) for i, ids in enumerate(neighbour_ids)],
    )


@pytest.mark.parametrize("fingerprints", [0, 10**4, 10**6, 10**8])
def test_near_duplicates_share_an_lsh_bucket_at_every_corpus_size(fingerprints):
    rng = random.Random(9)
    masks = lsh_table_masks(fingerprints)
    # At a similarity of 0.8, each bit differs with probability 0.1515.
    flip_masks = [
        sum(1 << bit for bit in range(256) if rng.random() < 0.1515)
        for _ in range(3_000)
    ]
    assert sum(
        all(flip_mask & mask for mask in masks) for flip_mask in flip_masks
    ) <= 0.004 * len(flip_masks)


def test_near_duplicates_in_large_cluster_are_counted_once_across_tables_passes_and_tiles(
    spark, monkeypatch
):
    for name, value in {"TILE": 30, "BUCKET_SIZE": 4, "TABLES_PER_PASS": 8}.items():
        monkeypatch.setattr(module, name, value)
    rng = random.Random(10)
    words = generate_text(rng, 200)
    near_duplicates = [" ".join(words + generate_text(rng, 10)) for _ in range(60)]
    texts = (
        near_duplicates
        + [None, " "]
        + [" ".join(generate_text(rng, size)) for size in range(1, 21)]
    )
    wide_fingerprint = compute_wide_fingerprint(term_hashes(col("text")))
    actual = with_near_duplicates(
        create_df(spark, enumerate(texts), DOCUMENTS_SCHEMA).withColumn(
            "wide_fingerprint", wide_fingerprint
        )
    )
    assert_same_rows(
        actual.select("doc_id", "n_near", "first_near_id"),
        [(i, 59, 0) for i in range(60)]
        + [(60, 1, 60), (61, 1, 60)]
        + [(i, 0, i) for i in range(62, 82)],
    )


def test_near_duplicate_counts_match_pairwise_counts_without_materializing_pairs(
    spark, monkeypatch
):
    for name, value in {"TILE": 20, "BUCKET_SIZE": 16}.items():
        monkeypatch.setattr(module, name, value)
    rng = random.Random(12)
    centres = [rng.getrandbits(256) for _ in range(3)]
    flip_masks = (
        sum(1 << bit for bit in rng.sample(range(256), rng.randrange(45)))
        for _ in range(200)
    )
    values = [rng.choice(centres) ^ flip_mask for flip_mask in flip_masks]
    fingerprints = [
        tuple(signed((value >> 64 * i) % 2**64) for i in range(4))
        for value in values + values[:30]
    ]
    rows = [(f"d{i}" if i % 50 else None, fp) for i, fp in enumerate(fingerprints)]
    neighbours = {fp: {fp} for fp in fingerprints}
    for pairs in find_near_wide_pairs(
        create_df(spark, zip(neighbours), "fingerprint array<bigint>")
    ):
        for left, right in collect_sorted(pairs):
            neighbours[tuple(left)].add(tuple(right))
            neighbours[tuple(right)].add(tuple(left))
    neighbour_ids = [
        (
            doc_id,
            [other_id for other_id, other_fp in rows if other_fp in neighbours[fp]],
        )
        for doc_id, fp in rows
    ]
    expected = [
        (doc_id, len(ids) - 1, min(filter(None, ids), default=None))
        for doc_id, ids in neighbour_ids
    ]

    monkeypatch.setattr(
        module, "join_pairs", lambda *_, **__: pytest.fail("all pairs are listed")
    )
    documents = create_df(
        spark, [*rows, ("blank", None)], "doc_id string, wide_fingerprint array<bigint>"
    )
    assert_same_rows(
        with_near_duplicates(documents).drop("wide_fingerprint"),
        [*expected, ("blank", 0, "blank")],
    )


def test_counts_near_duplicates_without_python_udfs(spark):
    # Rows 1 and 2 share a bucket in both tables. Row 3 collides with them only in the second; row 4 has no neighbours.
    rows = [([0, 0], 1, 7), ([4, 0], 2, 5), ([1, 0], 4, None), ([0, -2], 8, 1)]
    fingerprint_groups = create_df(
        spark, rows, "fingerprint array<bigint>, rows bigint, first_id bigint"
    )
    partial_counts = count_near_matches(
        fingerprint_groups, [[1, 0], [0, 1]], first_table=0, radius=2, tile=100
    )
    assert not re.search("Python|Pandas|InArrow", physical_plan(partial_counts))
    assert_same_rows(
        partial_counts,
        [
            ([0, 0], 2, 5),
            ([4, 0], 1, 7),
            ([0, 0], 4, None),
            ([4, 0], 4, None),
            ([1, 0], 3, 5),
        ],
    )


def test_handles_nulls_duplicates_and_column_name_collisions(spark):
    rows = [
        (None, 1, "a", 0),
        (5, 3, "b", None),
        (5, 3, "b", None),
        (6, None, "c", 0),
        (7, None, "d", 0),
    ]
    documents = create_df(
        spark, rows, f"{FINGERPRINTS_SCHEMA}, n_near string, rows int"
    )
    assert_same_rows(
        with_near_documents(documents),
        [
            (None, 1, 2, 0, 5),
            (5, 3, 2, None, 5),
            (5, 3, 2, None, 5),
            (6, None, 0, 0, 6),
            (7, None, 0, 0, 7),
        ],
    )
    assert collect_sorted(with_near_documents(documents.limit(0))) == []
