"""Tests for the two iterative graph jobs against pure-Python reference implementations."""

import random
from statistics import fmean

import pytest

from phrasemill.operators.polarity import propagate_polarity
from phrasemill.operators.reply_chains import trace_roots
from tests.support import assert_same_rows, create_df

# Word -> probability that a comment contains it.
WORDS = {f"word{rank}": 1 / rank for rank in range(2, 25)}


def test_trace_roots_handles_deep_chains_wide_trees_and_cycles(spark):
    parents = {f"deep{i}": f"t1_deep{i - 1}" for i in range(1, 300)} | {
        "deep0": "t3_thread"
    }
    parents |= {f"wide{i}": "t1_deep150" for i in range(200)}
    parents |= {f"loop{i}": f"t1_loop{(i + 1) % 5}" for i in range(5)} | {
        "below": "t1_loop0",
        "own": "t1_own",
    }
    parents |= {
        "orphan": "t1_gone",
        "heir": "t1_orphan",
        "unknown": None,
        "bare": "deep0",
        "": "t3_a",
        "b": "t1_",
    }

    def find_root(comment_id):
        node, depth = comment_id, 0
        while (parents[node] or "").startswith("t1_") and parents[node][3:] in parents:
            node, depth = parents[node][3:], depth + 1
            if depth > len(parents):
                return comment_id, None, None, True
        return (
            comment_id,
            node,
            depth,
            parents[node] is None or parents[node].startswith("t1_"),
        )

    comments_df = create_df(spark, parents.items(), "id string, parent_id string")
    assert_same_rows(trace_roots(comments_df), map(find_root, parents))


@pytest.mark.parametrize(
    "max_broadcast_words", [1, 9, 1_000], ids=["all rare", "some rare", "none rare"]
)
def test_polarity_propagates_through_unrated_comments(
    shuffling_spark, max_broadcast_words
):
    rng = random.Random(8)
    comments = [
        (
            f"c{i}",
            rng.choice([None, None, 1.0, -1.0, 0.5]),
            [w for w in WORDS if rng.random() < WORDS[w]],
        )
        for i in range(80)
    ]
    inverted_index = {
        word: [i for i, (*_, words) in enumerate(comments) if word in words]
        for word in WORDS
    }
    frequent = {
        word: indices for word, indices in inverted_index.items() if len(indices) >= 5
    }
    assert (
        len(frequent) > 9
        and max(map(len, frequent.values())) > sum(map(len, frequent.values())) // 9
    )
    comment_scores = [anchor or 0.0 for _, anchor, _ in comments]
    for _ in range(3):
        word_scores = {
            word: fmean(comment_scores[i] for i in indices)
            for word, indices in frequent.items()
        }
        comment_scores = [
            anchor or fmean([word_scores[w] for w in words if w in frequent] or [0])
            for _, anchor, words in comments
        ]
    expected = [
        (
            word,
            len(indices),
            sum(comments[i][1] is not None for i in indices),
            (1 + word_scores[word]) / 2,
        )
        for word, indices in frequent.items()
    ]
    comments_df = create_df(
        shuffling_spark, comments, "id string, anchor double, words array<string>"
    )
    assert_same_rows(
        propagate_polarity(
            comments_df, iterations=3, max_broadcast_words=max_broadcast_words
        ),
        expected,
    )
