"""Train sentiment classifiers on the rated comments and evaluate them with five-fold cross-validation."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array_max,
    array_position,
    avg,
    col,
    desc_nulls_last,
    get,
    lit,
    row_number,
    when,
)

from phrasemill.functions.labels import NEGATIVE, POSITIVE, TARGETS, TASKS
from phrasemill.models.logistic import Recipe, TextModels
from phrasemill.models.validation import (
    CrossValidation,
    area_under_roc,
    calibration_table,
    threshold_curve,
)
from phrasemill.operators.frequent_terms import count_frequent_terms
from phrasemill.plans.documents import fit_vocabulary, rated_examples
from phrasemill.sources.archive import Archive
from phrasemill.storage.scratch import materialize, output_folder

INVERSE_PENALTIES = (10, 100, 1000)
INTERCEPT = "(intercept)"


def fit_sentiment_models(archive: Archive) -> TextModels:
    """Fit the positive and negative classifiers for the main target on all rated comments."""
    with rated_examples(archive) as examples:
        vocabulary = fit_vocabulary(count_frequent_terms(examples))
        return TextModels.fit(examples, vocabulary, [Recipe(task) for task in TASKS])


def tune_hyperparameters(
    examples: DataFrame, specs: Sequence[Recipe], output: str
) -> DataFrame:
    """Rank specs by mean held-out AUC, then refit the best per label on all examples and save it to ``output``.

    Ties are broken in favor of stronger regularization, then binary vectors.
    """
    validation = CrossValidation(examples)
    scores = validation.held_out_probabilities(specs).withColumn(
        "probability", _positive_class_probability()
    )
    mean_auc = (
        area_under_roc(scores, ["recipe_no", "fold"])
        .groupBy("recipe_no")
        .agg(avg("auc").alias("mean_auc"))
    )
    param_grid = pa.table(
        {
            "recipe_no": range(len(specs)),
            "task": [spec.label for spec in specs],
            "vector_kind": [spec.vector_kind for spec in specs],
            "inverse_penalty": pa.array(
                [spec.inverse_penalty for spec in specs], pa.int32()
            ),
            "examples": [examples.count()] * len(specs),
        }
    )
    rank_window = Window.partitionBy("task").orderBy(
        desc_nulls_last("mean_auc"), "inverse_penalty", "vector_kind"
    )
    cv_results = examples.sparkSession.createDataFrame(param_grid).join(
        mean_auc, "recipe_no", "left"
    )
    report = materialize(
        cv_results.withColumn("chosen", row_number().over(rank_window) == 1), "tuning"
    )
    best_specs = [
        specs[row.recipe_no] for row in sorted(report.filter("chosen").collect())
    ]
    validation.final_models(best_specs).save(output)
    return report.drop("recipe_no")


def positive_classifier(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Return each rated example's held-out probability of being positive toward the main target."""
    return _evaluate_task(Archive(spark, tables), "positive", output)


def negative_classifier(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Return each rated example's held-out probability of being negative toward the main target."""
    return _evaluate_task(Archive(spark, tables), "negative", output)


def three_target_classifiers(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Return every valid label for each target with its held-out prediction: negative, neutral or positive."""
    class_indices = {
        target: when(col(target).between(NEGATIVE, POSITIVE), col(target) - NEGATIVE)
        for target in TARGETS
    }
    specs = [Recipe(target, classes=3) for target in TARGETS]
    with rated_examples(Archive(spark, tables)) as examples:
        validation = CrossValidation(examples.withColumns(class_indices))
        scores = validation.held_out_probabilities(
            specs, save_final_in=output_folder(spark, output, "models")
        )
    predicted_class = (
        array_position("probabilities", array_max("probabilities")).cast("int") - 1
    )
    return scores.select(
        "id",
        _label_name(specs).alias("label_name"),
        (col("label") + NEGATIVE).alias("label_value"),
        "fold",
        (predicted_class + NEGATIVE).alias("predicted"),
    )


def classifier_tuning(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Grid-search count and binary vectors at three regularization strengths, and flag the best setting per label."""
    specs = [
        Recipe(task, binary=binary, inverse_penalty=inverse_penalty)
        for task in TASKS
        for binary in (False, True)
        for inverse_penalty in INVERSE_PENALTIES
    ]
    with rated_examples(Archive(spark, tables)) as examples:
        return tune_hyperparameters(
            examples, specs, output_folder(spark, output, "models")
        )


def classifier_threshold_curve(spark: SparkSession, tables: str) -> DataFrame:
    """Return both classifiers' held-out true and false positives at each threshold from 0 to 100 percent."""
    return threshold_curve(_held_out_predictions(Archive(spark, tables)), TASKS)


def classifier_calibration(spark: SparkSession, tables: str) -> DataFrame:
    """Compare held-out probabilities with observed positive rates in bins of ten percentage points."""
    return calibration_table(_held_out_predictions(Archive(spark, tables)))


def logistic_term_weights(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Build a sentiment lexicon from the term weights and intercepts of the converged positive and negative models."""
    models = fit_sentiment_models(Archive(spark, tables))
    models.save(output_folder(spark, output, "models"))
    entries = models.vocabulary.entries.toArrow().sort_by("term_index")
    lexicon = {"task": [], "term": [], "documents": [], "weight": []}
    for classifier in models.classifiers:
        if all(classifier.class_sizes):
            (intercept,), (weights,) = classifier.intercepts, classifier.weights
            lexicon["task"] += [classifier.recipe.label] * (1 + len(weights))
            lexicon["term"] += [INTERCEPT, *entries["term"].to_pylist()]
            lexicon["documents"] += [
                sum(classifier.class_sizes),
                *entries["documents"].to_pylist(),
            ]
            lexicon["weight"] += [intercept, *weights]
    return spark.createDataFrame(
        pa.table(lexicon), "task string, term string, documents bigint, weight double"
    )


def _evaluate_task(archive: Archive, task: str, output: str | None) -> DataFrame:
    models_folder = output_folder(archive.spark, output, "models")
    with rated_examples(archive) as examples:
        scores = CrossValidation(examples).held_out_probabilities(
            [Recipe(task)], save_final_in=models_folder
        )
    return scores.select(
        "id", (col("label") == 1).alias(task), "fold", _positive_class_probability()
    )


def _held_out_predictions(archive: Archive) -> DataFrame:
    specs = [Recipe(task) for task in TASKS]
    with rated_examples(archive) as examples:
        scores = CrossValidation(examples).held_out_probabilities(specs)
    return scores.select(
        _label_name(specs).alias("task"), "label", _positive_class_probability()
    )


def _positive_class_probability() -> Column:
    return col("probabilities")[1].alias("probability")


def _label_name(specs: Sequence[Recipe]) -> Column:
    return get(lit([spec.label for spec in specs]), "recipe_no")
