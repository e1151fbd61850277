"""Check that physical plans have the structure needed to scale on a large cluster."""

import re

import pytest

from phrasemill.functions.text import BRACKETS_AND_QUOTES
from phrasemill.operators import key_filter, partitioning
from phrasemill.plans.catalog import all_queries
from tests.support import physical_plan

QUERIES = all_queries()

# Query name -> (texts cleaned per row, shuffles required when no table is small).
EXPECTED_PLAN_COUNTS = {
    "sanitize_records": (1, 0),
    "sanitize_unicode_documents": (1, 0),
    "text_separate_punctuation": (1, 0),
    "text_remove_punctuation": (1, 0),
    "text_sentences": (1, 0),
    "contraction_restore": (1, 0),
    "token_arrays": (1, 0),
    "ngram_occurrences": (1, 0),
    "sql_token_projection": (1, 0),
    "cleaning_loss_report": (1, 1),
    "term_frequencies": (1, 1),
    "token_quirk_impact": (1, 1),
    "approx_length_quantiles": (1, 2),
    "approx_distinct_ngrams": (1, 2),
    "approx_frequent_ngrams": (1, 2),
    "top_terms_by_community": (1, 2),
    "title_context_features": (2, 2),
    "community_term_arrays": (1, 2),
    "top_phrases_by_submission": (1, 4),
    "naive_bayes_sentiment": (1, 1),
    "label_flags": (0, 0),
    "label_conflicts": (0, 1),
    "labeled_comments": (0, 2),
    "comments_with_titles": (0, 2),
}


@pytest.fixture
def plan_at_scale(shuffling_spark, small_tables, monkeypatch):
    """Return a function that builds a query's physical plan with small-table optimizations disabled."""
    monkeypatch.setattr(partitioning, "SMALL_BYTES_PER_CORE", 0)
    monkeypatch.setattr(key_filter, "MAX_KEY_BYTES", 0)
    return lambda name: physical_plan(QUERIES[name](shuffling_spark, small_tables))


@pytest.mark.parametrize("name", EXPECTED_PLAN_COUNTS)
def test_text_is_cleaned_once_in_jvm_with_expected_shuffle_count(plan_at_scale, name):
    plan = plan_at_scale(name)
    assert (
        plan.count(BRACKETS_AND_QUOTES),
        plan.count("Exchange ("),
    ) == EXPECTED_PLAN_COUNTS[name]
    assert not re.search(
        "Python|Pandas|Cartesian|NestedLoop|SinglePartition|Broadcast", plan
    )


def test_scans_prune_unused_columns(plan_at_scale):
    assert "ReadSchema: struct<body:string>" in plan_at_scale("term_frequencies")
    assert "body" not in plan_at_scale("rated_sentiment_by_submission") + plan_at_scale(
        "join_key_audit"
    )


@pytest.mark.parametrize(
    "name",
    ["top_terms_by_community", "top_phrases_by_submission", "rising_terms_by_month"],
)
def test_window_group_limit_is_applied_before_shuffle(plan_at_scale, name):
    assert re.search(r"row_number\(\), \d+, Partial", plan_at_scale(name))


@pytest.mark.parametrize("name", ["naive_bayes_sentiment", "sentiment_explanations"])
def test_comments_are_scored_before_deduplication(plan_at_scale, name):
    (shuffle_input,) = re.findall(r"\) Exchange\nInput .*", plan_at_scale(name))
    assert not re.search("body|terms|vector", shuffle_input)


def test_explanations_are_selected_without_sorting_and_expanded_after_shuffle(
    plan_at_scale,
):
    before_shuffle, _, after_shuffle = plan_at_scale(
        "sentiment_explanations"
    ).partition(") Exchange\n")
    assert before_shuffle.count(BRACKETS_AND_QUOTES) == 1
    assert not re.search("sort_array|against", before_shuffle)
    assert "against" in after_shuffle


def test_monthly_counts_are_computed_once_and_reuse_exchange(
    shuffling_spark, small_tables
):
    rising_terms = QUERIES["rising_terms_by_month"](shuffling_spark, small_tables)
    rising_terms.collect()
    executed_plan = (
        rising_terms._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("Initial Plan")[0]
    )
    assert (
        executed_plan.count("Generate stack"),
        executed_plan.count("ReusedExchange"),
    ) == (1, 1)


def test_vocabulary_lookup_uses_subquery_without_per_row_copies(plan_at_scale):
    plan = plan_at_scale("binary_training_set")
    assert "Subquery" in plan
    assert not re.search("rank_at|term_at", plan)


@pytest.mark.parametrize("name", ["naive_bayes_sentiment", "sentiment_explanations"])
def test_likelihood_lookup_uses_subquery_without_per_row_copies(plan_at_scale, name):
    plan = plan_at_scale(name)
    assert "Subquery" in plan
    assert "_ratios" not in plan


@pytest.mark.parametrize(
    "name", ["top_terms_by_community", "term_frequencies", "token_quirk_impact"]
)
def test_partition_count_scales_with_input_size(plan_at_scale, monkeypatch, name):
    for num_partitions in (1_000, 6_000):
        size = num_partitions * partitioning.TEXT_BYTES_PER_TASK
        monkeypatch.setattr(partitioning, "estimated_bytes", lambda _, size=size: size)
        assert f"RoundRobinPartitioning({num_partitions})" in plan_at_scale(name)
