"""Tests that partition-local counting preserves each group's top n-grams while keeping most counts out of the shuffle."""

import random
import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import length, spark_partition_id

from phrasemill.operators import leading_ngrams
from phrasemill.operators.counting import count_terms
from phrasemill.operators.leading_ngrams import count_top_ngrams
from phrasemill.operators.tokenize import explode_ngram_sizes
from phrasemill.plans.phrases import top_terms_by_community
from phrasemill.plans.phrases_sql import TOP_TERMS_BY_COMMUNITY
from phrasemill.storage.scratch import ScratchTables, materialize
from tests.support import assert_matches_sql, physical_plan, collect_sorted, create_df

PLACES = 3


@pytest.fixture(autouse=True)
def no_input_is_small(monkeypatch):
    monkeypatch.setattr(leading_ngrams, "MAX_DIRECT_COUNTING_BYTES", -1)
    monkeypatch.setattr(leading_ngrams, "TEXT_BYTES_PER_SLICE", 4_000)


@pytest.fixture(scope="module")
def bodies(spark):
    """Return synthetic comments with spam, a heavily duplicated notice, a community of unique terms, and edge cases."""
    rng = random.Random(7)
    words = ["a", "b", "a_b", ".", *(f"w{i}" for i in range(60))]
    weights = [1 / (rank + 1) for rank in range(len(words))]
    sizes = {"huge": 500, None: 250, "whole": 40, "small": 3, "": 1}
    rows = [
        (name, " ".join(rng.choices(words, weights, k=12)))
        for name in sizes
        for _ in range(sizes[name])
    ]
    rows += [
        ("huge", "buy this now " * 300),
        (None, "buy this now " * 300),
        *[("bot", "please read our rules")] * 600,
    ]
    rows += [("flat", f"x{i} y{i} z{i}") for i in range(600)] + [
        ("terse", "agreed")
    ] * 1_000
    rows += [("huge", None), ("huge", ""), ("silent", None), ("signs", "?!")]
    return materialize(
        create_df(spark, rows, "community string, body string"), "bodies"
    )


def top_ngrams_by_ranking(counts):
    rows_by_group = {}
    for row in sorted(counts, key=lambda row: (-row[3], row[2])):
        rows_by_group.setdefault(row[:2], []).append(row)
    return {group_key: rows[:PLACES] for group_key, rows in rows_by_group.items()}


@pytest.mark.parametrize("listed_per_place", [1, 3, 25])
def test_top_ngrams_are_exact_regardless_of_candidate_list_size(
    monkeypatch, bodies, listed_per_place
):
    monkeypatch.setattr(leading_ngrams, "LISTED_PER_PLACE", listed_per_place)
    full_counts = collect_sorted(
        count_terms(explode_ngram_sizes(bodies), "ngrams", by=["community", "n"])
    )
    pruned_counts = collect_sorted(count_top_ngrams(bodies, "community", PLACES))
    assert top_ngrams_by_ranking(pruned_counts) == top_ngrams_by_ranking(full_counts)
    assert set(pruned_counts) < set(full_counts)


def test_skips_rescan_when_candidate_lists_determine_top_k(bodies):
    counts_df = count_top_ngrams(
        bodies.where("community IN ('whole', 'small', 'bot')"), "community", 2
    )
    assert "body" not in physical_plan(counts_df)


def test_recount_filters_to_candidate_terms_before_shuffle(bodies):
    plan = physical_plan(
        count_top_ngrams(bodies.where("community = 'huge'"), "community", PLACES)
    )
    pre_aggregation_plan, _ = plan.split("partial_count(1)")
    assert re.search(r"BroadcastHashJoin\nLeft keys .*term", pre_aggregation_plan)


def test_partition_size_is_bounded_with_duplicate_and_long_texts(spark):
    rows = (
        [("copies", "a b c")] * 8_000
        + [("wordy", "word " * 40)] * 200
        + [(f"c{i}", "a b") for i in range(8_000)]
    )
    texts_df = create_df(
        spark,
        [(*row, i) for i, row in enumerate(rows)],
        "community string, body string, row_no bigint",
    )
    with ScratchTables(spark, "layout") as scratch:
        _, partitioned_df = leading_ngrams._partition_by_group(
            texts_df, "community", scratch
        )
        partition_sizes = dict(
            collect_sorted(
                partitioned_df.groupBy(spark_partition_id()).agg(F.sum(length("body")))
            )
        )
    assert max(partition_sizes.values()) < 2 * leading_ngrams.TEXT_BYTES_PER_SLICE


@pytest.mark.parametrize("data", ["small_tables", "odd_tables", "empty_tables"])
def test_counts_and_prunes_per_community_without_shuffling_terms(
    request, shuffling_spark, monkeypatch, data
):
    plans = []
    original_materialize = ScratchTables.materialize
    tables_dir = request.getfixturevalue(data)

    def capture_plan_and_materialize(scratch, df):
        plans.append(physical_plan(df))
        return original_materialize(scratch, df)

    monkeypatch.setattr(ScratchTables, "materialize", capture_plan_and_materialize)
    assert_matches_sql(
        top_terms_by_community(shuffling_spark, tables_dir),
        TOP_TERMS_BY_COMMUNITY,
        tables_dir,
    )
    (count_plan,) = (plan for plan in plans if "partial_count(1)" in plan)
    (exchange_input,) = re.findall(r"\) Exchange\nInput .*", count_plan)
    assert "term" not in exchange_input
    assert not re.search("Python|Pandas|Cartesian|NestedLoop", count_plan)
    assert ("SinglePartition" in count_plan) == (data == "empty_tables")
