"""Test per-group counting and ranking with minimal shuffle volume and bounded task size."""

import random
from collections import Counter

from pyspark.sql.functions import spark_partition_id

from phrasemill.operators.ranking import count_top_items, partition_groups
from tests.support import assert_same_rows, create_df


def test_unsalted_groups_emit_only_top_items_and_salted_counts_are_merged(spark):
    rng = random.Random(2)
    group_sizes = {"huge": 200, None: 50, "small": 15, "single": 1}
    threads = [thread for thread, size in group_sizes.items() for _ in range(size)]
    rows = [
        (i, thread, [f"w{rng.randrange(40)}" for _ in range(9)])
        for i, thread in enumerate(threads)
    ]
    partitioned_df = partition_groups(
        create_df(spark, rows, "id int, thread string, words array<string>"),
        "thread",
        4,
        20,
    )
    expected = []
    for thread, size in group_sizes.items():
        counts = Counter(
            word
            for _, row_thread, words in rows
            if row_thread == thread
            for word in set(words)
        )
        ranked = sorted(counts, key=lambda word: (-counts[word], word))
        expected += [
            (thread, word, counts[word])
            for word in (ranked if size > 20 else ranked[:3])
        ]
    assert_same_rows(count_top_items(partitioned_df, "thread", "words", 3), expected)
    assert (
        partitioned_df.filter("thread = 'huge'")
        .select(spark_partition_id())
        .distinct()
        .count()
        > 1
    )
