"""Evaluate classifiers on examples held out from both model training and vocabulary fitting."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    avg,
    col,
    count,
    count_if,
    desc,
    explode,
    floor,
    least,
    lit,
    pmod,
    posexplode,
    try_divide,
    xxhash64,
)

from phrasemill.concurrency import MAX_CONCURRENT_JOBS, map_concurrently
from phrasemill.models.logistic import Recipe, TextModels, is_wide
from phrasemill.operators.counting import explode_term_occurrences
from phrasemill.operators.partitioning import coalesce_if_tiny
from phrasemill.operators.vocabulary import MIN_DOCUMENTS, Vocabulary
from phrasemill.storage.scratch import materialize, new_folder

FOLDS = 5

PROBABILITY_BINS = 10_000


class CrossValidation:
    """K-fold cross-validation over materialized examples with ``id``, ``terms`` and labels.

    Folds are assigned by hashing the id, so duplicates of a comment share a fold and reruns are deterministic. A single
    shuffle computes the term counts of every fold's training set, which is all the per-fold vocabularies need.
    """

    def __init__(self, examples: DataFrame, folds: int = FOLDS):
        self._spark = examples.sparkSession
        self._folds = folds
        with_fold = examples.withColumn("fold", pmod(xxhash64("id"), folds).cast("int"))
        self._examples = coalesce_if_tiny(with_fold)
        # The extra fold at the end is empty, so its training counts are the overall totals.
        train_filters = [col("fold") != fold for fold in range(folds + 1)]
        counts = (
            explode_term_occurrences(with_fold, keep=["fold"])
            .groupBy("term")
            .agg(
                array(*map(count_if, train_filters)).alias("occurrences"),
                array(
                    *(
                        count_if(cond & col("once_per_document"))
                        for cond in train_filters
                    )
                ).alias("documents"),
            )
        )
        frequent_terms = counts.filter(col("documents")[folds] >= MIN_DOCUMENTS)
        self._counts = coalesce_if_tiny(materialize(frequent_terms, "fold-counts"))

    def held_out_probabilities(
        self, specs: Sequence[Recipe], save_final_in: str | None = None
    ) -> DataFrame:
        """Score each example with models trained only on the other folds.

        Returns ``id``, ``fold``, ``recipe_no``, ``label`` and the class ``probabilities`` for every spec under which
        the example has a label. If ``save_final_in`` is set, also fits the :meth:`final_models` and saves them there.
        """
        labels = array(*(spec.label for spec in specs)).alias("label")

        def score_fold(fold: int) -> DataFrame | None:
            models = self._fit_without(fold, specs)
            if fold == self._folds:
                return models.save(save_final_in)
            scored = models.with_probabilities(
                self._examples.filter(col("fold") == fold)
            )
            return materialize(
                scored.select("id", "fold", labels, "probabilities"), "held-out"
            )

        # With a narrow vocabulary, each spec in a fold caches its own training vectors, so limit the number of
        # concurrent folds to leave room for those caches.
        caches_per_fold = 1 if is_wide(self._counts.count()) else len(specs)
        folds = range(self._folds + bool(save_final_in))
        concurrency = max(MAX_CONCURRENT_JOBS // caches_per_fold, 1)
        scored = reduce(
            DataFrame.unionByName,
            map_concurrently(self._spark, score_fold, folds, concurrency)[
                : self._folds
            ],
        )
        outcomes = posexplode(arrays_zip("label", "probabilities")).alias(
            "recipe_no", "outcome"
        )
        scores_by_spec = scored.select("id", "fold", outcomes).select(
            "id", "fold", "recipe_no", "outcome.*"
        )
        return scores_by_spec.dropna(subset="label")

    def final_models(self, specs: Sequence[Recipe]) -> TextModels:
        """Fit the vocabulary and models on all examples."""
        return self._fit_without(self._folds, specs)

    def _fit_without(self, fold: int, specs: Sequence[Recipe]) -> TextModels:
        counts = self._counts.withColumns(
            {name: col(name)[fold] for name in ("occurrences", "documents")}
        )
        vocabulary = Vocabulary.fit(counts, new_folder(self._spark, "vocabulary"))
        return TextModels.fit(
            self._examples.filter(col("fold") != fold), vocabulary, specs
        )


def area_under_roc(scores: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute the exact ``auc`` per group from a 0/1 ``label`` and a ``probability``; null for single-class groups.

    AUC is the fraction of positive-negative pairs in which the positive scores higher, with ties counting half. Pairs
    are counted within narrow probability bins and then across bins, so no task has to sort a whole group.
    """
    counts = (
        scores.groupBy(*by, "probability")
        .agg(
            count_if(col("label") == 1).alias("trues"),
            count_if(col("label") == 0).alias("falses"),
        )
        .withColumn("band", floor(col("probability") * PROBABILITY_BINS))
        .withColumn("wins", col("trues") / 2 * col("falses"))
    )
    totals = _merge_levels(
        _merge_levels(counts, [*by, "band"], "probability"), by, "band"
    )
    return totals.select(
        *by,
        try_divide("wins", col("trues").cast("double") * col("falses")).alias("auc"),
    )


def _merge_levels(counts: DataFrame, by: Sequence[str], level_col: str) -> DataFrame:
    """Aggregate score levels per group, adding a win for each pair of a positive and a lower-level negative."""
    negatives_below = F.sum("falses").over(
        Window.partitionBy(*by).orderBy(level_col)
    ) - col("falses")
    return (
        counts.withColumn(
            "wins", col("wins") + col("trues").cast("double") * negatives_below
        )
        .groupBy(*by)
        .agg(*(F.sum(name).alias(name) for name in ("trues", "falses", "wins")))
    )


def calibration_table(scores: DataFrame) -> DataFrame:
    """Return the mean ``probability`` and observed positive rate per ``task`` and probability bin of width 0.1."""
    bin_start = (
        (least(floor(col("probability") * 10), lit(9)) * 10)
        .cast("int")
        .alias("from_percent")
    )
    return scores.groupBy("task", bin_start).agg(
        count("*").alias("examples"),
        avg("probability").alias("mean_probability"),
        avg("label").alias("actual_share"),
    )


def threshold_curve(scores: DataFrame, tasks: Sequence[str]) -> DataFrame:
    """Count positives and negatives with a ``probability`` at or above each whole-percent threshold, per ``task``."""
    nearest_percent = F.round(col("probability") * 100).cast("int")
    max_threshold_met = nearest_percent - (
        col("probability") < nearest_percent / 100
    ).cast("int")
    threshold_grid = scores.sparkSession.range(0, 101, numPartitions=1).select(
        explode(lit(list(tasks))).alias("task"),
        col("id").cast("int").alias("threshold_percent"),
    )
    histogram = (
        scores.select("task", max_threshold_met.alias("threshold_percent"), "label")
        .unionByName(threshold_grid, allowMissingColumns=True)
        .groupBy("task", "threshold_percent")
        .agg(
            count_if(col("label") == 1).alias("trues"),
            count_if(col("label") == 0).alias("falses"),
        )
    )
    task_window = Window.partitionBy("task")
    cumulative_window = task_window.orderBy(desc("threshold_percent"))
    return histogram.select(
        "task",
        "threshold_percent",
        F.sum("trues").over(task_window).alias("actual_true"),
        F.sum("falses").over(task_window).alias("actual_false"),
        F.sum("trues").over(cumulative_window).alias("true_flags"),
        F.sum("falses").over(cumulative_window).alias("false_flags"),
    )
