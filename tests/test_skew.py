"""Check that skew joins match regular joins while spreading hot keys across partitions."""

import pytest
from pyspark.sql.functions import spark_partition_id

from phrasemill.operators import key_filter
from phrasemill.operators.key_filter import prefilter_by_keys, anti_join_with_prefilter
from phrasemill.operators.skew import join_lookup, join_pairs
from tests.support import physical_plan, collect_sorted, settings


def make_keyed_df(spark, num_rows, key_expr, name):
    return spark.range(num_rows).selectExpr(f"{key_expr} AS key", f"id AS {name}")


def max_partition_fraction(joined):
    """Return the fraction of rows in the largest of 32 shuffle partitions."""
    shuffle_conf = {
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.enabled": "false",
    }
    with settings(joined.sparkSession, shuffle_conf):
        partition_ids = joined.select(spark_partition_id().alias("task"))
        sizes = [
            size for _, size in collect_sorted(partition_ids.groupBy("task").count())
        ]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("how", ["inner", "left"])
def test_join_lookup_reduces_skew_from_hot_and_null_keys(shuffling_spark, how):
    df = make_keyed_df(
        shuffling_spark,
        9_000,
        "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN NULL ELSE id END",
        "row_no",
    )
    lookup = make_keyed_df(shuffling_spark, 8_000, "id", "value")
    joined = join_lookup(df, lookup, "key", how, rows_per_slice=200)
    baseline = df.join(lookup, "key", how)
    assert joined.columns == baseline.columns
    assert collect_sorted(joined) == collect_sorted(baseline)
    assert max_partition_fraction(joined) < max_partition_fraction(baseline) / 2


def test_join_pairs_reduces_skew_on_either_or_both_sides(shuffling_spark):
    left = make_keyed_df(
        shuffling_spark,
        900,
        "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN 2 ELSE id END",
        "left_no",
    )
    right = make_keyed_df(
        shuffling_spark,
        300,
        "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN 5 ELSE id END",
        "right_no",
    )
    joined = join_pairs(left, right, "key", rows_per_slice=20)
    baseline = left.join(right, "key")
    assert collect_sorted(joined) == collect_sorted(baseline)
    assert max_partition_fraction(joined) < max_partition_fraction(baseline) / 4


def test_duplicate_rows_are_spread_across_partitions(shuffling_spark):
    duplicates = shuffling_spark.range(8_000, numPartitions=32).selectExpr(
        "id div 10000 AS key"
    )
    joined = join_lookup(
        duplicates,
        make_keyed_df(shuffling_spark, 5, "id", "value"),
        "key",
        rows_per_slice=200,
    )
    assert joined.count() == 8_000
    assert max_partition_fraction(joined) < 0.5


@pytest.mark.parametrize("filter_words", [16, key_filter.FILTER_WORDS])
def test_key_filter_keeps_all_matches_with_few_false_positives(
    shuffling_spark, monkeypatch, filter_words
):
    monkeypatch.setattr(key_filter, "FILTER_WORDS", filter_words)
    df = make_keyed_df(shuffling_spark, 20_000, "nullif(string(id), '5')", "row_no")
    keys_df = make_keyed_df(
        shuffling_spark, 200, "nullif(string(id * 7), '14')", "value"
    )
    retained_ids = {
        row_no for _, row_no in collect_sorted(prefilter_by_keys(df, keys_df, "key"))
    }
    assert set(range(0, 1_400, 7)) - {14} <= retained_ids
    assert len(retained_ids) < 20_000 / 4
    assert collect_sorted(join_pairs(df, keys_df, "key")) == collect_sorted(
        df.join(keys_df, "key")
    )
    assert collect_sorted(
        anti_join_with_prefilter(df, keys_df, "key")
    ) == collect_sorted(df.join(keys_df, "key", "left_anti"))


def test_skips_salting_for_broadcast_and_unskewed_joins(spark, shuffling_spark):
    broadcast_join = join_pairs(
        make_keyed_df(spark, 900, "id % 2", "a"),
        make_keyed_df(spark, 9, "id", "b"),
        "key",
        rows_per_slice=20,
    )
    unskewed_join = join_pairs(
        make_keyed_df(shuffling_spark, 900, "id", "a"),
        make_keyed_df(shuffling_spark, 9, "id", "b"),
        "key",
    )
    assert "slice" not in physical_plan(broadcast_join) + physical_plan(unskewed_join)
