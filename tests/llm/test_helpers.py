"""Test word splitting, chunking and connected components against pure-Python references."""

import random

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from phrasemill.llm.arrays import find_duplicate_hashes
from phrasemill.llm.components import connected_components
from phrasemill.llm.tasks import iter_chunk_ranges
from phrasemill.llm.words import Words, span_hashes
from phrasemill.storage.scratch import ScratchTables
from tests.llm.corpora import reference_connected_components, split_on_whitespace
from tests.support import collect_sorted, create_df


@settings(deadline=None, database=None)
@given(st.lists(st.none() | st.text("aaaab\0é\x1c\x85 \n\x0b", max_size=40)))
def test_words_match_reference_and_hash_without_collisions(texts):
    words = Words.of(pa.array(["skipped", *texts], pa.string()).slice(1))
    expected = [word for text in texts for word in split_on_whitespace(text)]
    assert words.take(np.arange(len(expected))).to_pylist() == expected
    assert words.counts().tolist() == [len(split_on_whitespace(text)) for text in texts]
    assert (
        len(set(zip(expected, words.hashes())))
        == len(set(expected))
        == len(set(words.hashes()))
    )


def test_span_hash_depends_on_words_and_order():
    hashes = Words.of(pa.array(["a b a b b a"])).hashes()
    ab, ba, ab_again, bb, ba_again = span_hashes(hashes, np.arange(5), np.arange(5) + 2)
    assert (ab, ba) == (ab_again, ba_again)
    assert len({ab, ba, bb}) == 3


@settings(deadline=None, database=None)
@given(st.lists(st.sampled_from([0, 1, 7, 2**63, 2**63 + 1, 2**64 - 1])))
def test_finds_duplicates_among_hashes_differing_only_in_high_bits(hashes):
    duplicates = zip(*find_duplicate_hashes(np.array(hashes, np.uint64)))
    assert dict(duplicates) == {
        i: hashes.index(value)
        for i, value in enumerate(hashes)
        if hashes.index(value) < i
    }


def test_chunk_ranges_cover_all_rows_without_splitting_any():
    assert list(
        iter_chunk_ranges(pa.array(["ab", None, "cd", "x" * 50, "e", ""]), 4)
    ) == [(0, 3), (3, 1), (4, 2)]
    assert list(iter_chunk_ranges(pa.array([], pa.string()))) == []


def test_connected_components_of_chains_stars_and_random_edges(spark):
    rng = random.Random(3)
    shuffled = rng.sample(range(1_000, 1_400), 400)
    edges = [
        *zip(range(300), range(1, 301)),
        *zip(shuffled, shuffled[1:]),
        (5_000, 5_000),
        (-(2**63), 2**63 - 1),
    ]
    edges += [(leaf, 2_250) for leaf in range(2_000, 2_500)] * 2
    edges += [
        (rng.randrange(3_000, 4_000), rng.randrange(3_000, 4_000)) for _ in range(550)
    ]
    expected = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    with ScratchTables(spark, "test") as scratch:
        actual = collect_sorted(
            connected_components(create_df(spark, edges, "a bigint, b bigint"), scratch)
        )
    assert sorted(actual) == sorted(
        (node, root) for node, root in expected.items() if node != root
    )


def test_destination_only_node_connects_its_neighbours(spark):
    with ScratchTables(spark, "test") as scratch:
        actual = collect_sorted(
            connected_components(
                create_df(spark, [(1, 3), (2, 3)], "a bigint, b bigint"), scratch
            )
        )
    assert actual == [(2, 1), (3, 1)]
