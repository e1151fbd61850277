"""Compute exact counts of the top n-grams per group without shuffling the counts of the long tail.

Texts are much smaller than their n-gram counts, so they are partitioned by group and counted locally. A group that
fits in one partition is fully ranked there. A larger group is split into slices, each of which emits a shortlist of
its top n-grams. The last count on a shortlist bounds any n-gram omitted from it, which gives bounds on every total.
Anything these bounds leave unresolved is recounted, so the result never depends on the partitioning.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    when,
    xxhash64,
)

from phrasemill.functions.ngrams import NGRAM_SIZES
from phrasemill.operators.counting import count_terms
from phrasemill.operators.partitioning import scanned_bytes
from phrasemill.operators.ranking import top_per_group
from phrasemill.operators.skew import MAX_HOT_KEYS
from phrasemill.operators.tokenize import explode_ngram_sizes
from phrasemill.storage.scratch import ScratchTables, materialize

# Up to this stored input size, there are too few slices to justify the extra jobs, so all counts are shuffled.
MAX_DIRECT_COUNTING_BYTES = 16 * 2**20

# Measured on uncompressed text. A task holds both the partial and the final counts of its n-grams.
TEXT_BYTES_PER_SLICE = 2 * 2**20

# Shortlist entries per requested rank, for each slice and n-gram size. Fewer mean more recounts but the same result.
LISTED_PER_PLACE = 25


def count_top_ngrams(df: DataFrame, group_col: str, top_k: int) -> DataFrame:
    """Return counts by ``group_col``, ``n`` and ``term`` for at least the ``top_k`` n-grams of each group and size.

    ``df`` must have the group column and ``body``. Null is a separate group, and ties break by ascending term.
    """
    if scanned_bytes(df) <= MAX_DIRECT_COUNTING_BYTES:
        return _count_ngrams(df, group_col)
    with ScratchTables(df.sparkSession, "shortlists") as scratch:
        # Materialized row IDs distribute duplicate texts evenly and are stable across task retries.
        texts = scratch.materialize(
            df.withColumn("row_no", monotonically_increasing_id())
        )
        layout, partitioned = _partition_by_group(texts, group_col, scratch)
        shortlists = scratch.materialize(
            _local_top_ngrams(partitioned, group_col, top_k)
        )
        split_groups = layout.filter("slices > 1").withColumn(
            "n", explode(lit(list(NGRAM_SIZES)))
        )
        candidates = materialize(
            _select_candidates(shortlists, split_groups, group_col, top_k), "contenders"
        )

    counts = candidates.filter("exact").drop("exact")
    # Materialize separately so Spark knows whether these terms can be broadcast. If so, it counts no other n-grams.
    recount_terms = materialize(
        candidates.filter("NOT exact AND term IS NOT NULL").select(
            group_col, "n", "term"
        ),
        "terms",
    )
    recount_sizes = broadcast(candidates.filter("term IS NULL").select(group_col, "n"))
    for recount_keys in (recount_terms, recount_sizes):
        if not recount_keys.isEmpty():
            group_texts = _null_safe_semi_join(
                df, broadcast(recount_keys.select(group_col).distinct())
            )
            counts = counts.unionByName(
                _null_safe_semi_join(
                    _count_ngrams(group_texts, group_col), recount_keys
                )
            )
    return counts


def _count_ngrams(df: DataFrame, *by: str) -> DataFrame:
    return count_terms(explode_ngram_sizes(df), "ngrams", by=[*by, "n"])


def _partition_by_group(
    texts: DataFrame, group_col: str, scratch: ScratchTables
) -> tuple[DataFrame, DataFrame]:
    """Return the layout of the large groups (``first_task``, ``slices``) and the texts partitioned by ``task``.

    Large groups get one dedicated task per slice, and small groups share the remaining tasks. ``slice_of`` is the
    first task of a multi-slice group, and null for all other groups.
    """
    sizes = scratch.materialize(
        texts.groupBy(group_col).agg(F.sum(octet_length("body")).alias("bytes"))
    )
    # Groups that share tasks are hash partitioned, which is only balanced if each is a small fraction of a task.
    large_groups = (
        sizes.filter(col("bytes") > TEXT_BYTES_PER_SLICE / 8)
        .orderBy(desc("bytes"))
        .limit(MAX_HOT_KEYS)
    )
    num_slices = ceil(col("bytes") / TEXT_BYTES_PER_SLICE)
    first_task = (
        F.sum(num_slices).over(Window.orderBy(desc("bytes"), group_col)) - num_slices
    )
    layout = scratch.materialize(
        large_groups.withColumns({"slices": num_slices, "first_task": first_task})
    )

    task_ranges = layout.withColumnRenamed(group_col, "large_group").drop("bytes")
    same_group = col(group_col).eqNullSafe(col("large_group"))
    totals = (
        "coalesce(sum(slices), 0)",
        "coalesce(sum(bytes) FILTER (WHERE slices IS NULL), 0)",
    )
    dedicated_tasks, shared_bytes = (
        sizes.join(broadcast(task_ranges), same_group, "left")
        .selectExpr(*totals)
        .first()
    )
    shared_tasks = shared_bytes // TEXT_BYTES_PER_SLICE + 1

    dedicated_task_id = col("first_task") + pmod(xxhash64("row_no"), "slices")
    shared_task_id = dedicated_tasks + pmod(xxhash64(group_col), shared_tasks)
    assigned = (
        texts.filter("body != ''")
        .join(broadcast(task_ranges), same_group, "left")
        .select(
            coalesce(dedicated_task_id, shared_task_id).cast("int").alias("task"),
            when(col("slices") > 1, col("first_task")).alias("slice_of"),
            group_col,
            "body",
        )
    )
    return layout, assigned.repartitionById(dedicated_tasks + shared_tasks, "task")


def _local_top_ngrams(partitioned: DataFrame, group_col: str, top_k: int) -> DataFrame:
    """Return the top n-grams per unsplit group or slice without a shuffle. Omitted counts are at most ``cutoff``."""
    is_unsplit = col("slice_of").isNull()
    limit = LISTED_PER_PLACE * top_k
    keys = ["n", "task", group_col]
    # Most n-grams occur only once in a slice, so drop them before sorting.
    counts = _count_ngrams(partitioned, "task", "slice_of", group_col).filter(
        is_unsplit | (col("occurrences") > 1)
    )
    ranked = top_per_group(counts, keys, "occurrences", "term", limit).filter(
        ~is_unsplit | (col("place") <= top_k)
    )
    last_count = when(col("place") == limit, col("occurrences")).otherwise(1)
    return ranked.withColumn(
        "cutoff", F.max(last_count).over(Window.partitionBy(*keys))
    )


def _select_candidates(
    shortlists: DataFrame, split_groups: DataFrame, group_col: str, top_k: int
) -> DataFrame:
    """Return each ``term`` that may rank in the ``top_k``, and whether its counts are ``exact``. Null means all terms.

    ``split_groups`` has one row per multi-slice group and n-gram size.
    """
    keys = ["first_task", "n"]
    columns = [group_col, "n", "term", "occurrences", "documents"]
    slice_counts = shortlists.filter("slice_of IS NOT NULL").withColumnRenamed(
        "slice_of", "first_task"
    )
    sums = (F.sum(name).alias(name) for name in ("occurrences", "documents", "cutoff"))
    partial_totals = slice_counts.groupBy(*keys, "term").agg(*sums)

    # A top-k term has at least ``needed`` occurrences, and a term on no shortlist has at most ``unlisted``.
    kth_terms = top_per_group(
        partial_totals, keys, "occurrences", "term", top_k
    ).filter(col("place") == top_k)
    cutoff_excess = (
        slice_counts.filter("place = 1")
        .groupBy(*keys)
        .agg(F.sum(col("cutoff") - 1).alias("raised"))
    )
    bounds = (
        split_groups.join(
            kth_terms.select(*keys, col("occurrences").alias("needed")), keys, "left"
        )
        .join(cutoff_excess, keys, "left")
        .fillna({"needed": 0, "raised": 0})
        .withColumn("unlisted", col("slices") + col("raised"))
    )
    max_undercount = col("unlisted") - col("cutoff")
    candidates = (
        partial_totals.join(broadcast(bounds.filter("unlisted < needed")), keys)
        .filter(col("occurrences") + max_undercount >= col("needed"))
        .select(*columns, (max_undercount == 0).alias("exact"))
    )
    unresolved = bounds.filter("unlisted >= needed").select(
        group_col, "n", lit(False).alias("exact")
    )
    unsplit_counts = shortlists.filter("slice_of IS NULL").select(
        *columns, lit(True).alias("exact")
    )
    return unsplit_counts.unionByName(candidates).unionByName(
        unresolved, allowMissingColumns=True
    )


def _null_safe_semi_join(rows: DataFrame, other: DataFrame) -> DataFrame:
    """Semi join ``rows`` to ``other`` on all columns of ``other``, using null-safe equality."""
    return rows.join(
        other,
        [rows[name].eqNullSafe(other[name]) for name in other.columns],
        "left_semi",
    )
