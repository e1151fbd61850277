"""Retrain the sentiment models on a rated delivery, and publish whichever performs better on its last week of data.

The *current* models are trained on the archive's rated comments. The *candidate* models are also trained on the
delivery's, excluding the holdout set. In the model folder, ``current`` and ``candidate`` store both with their
vocabularies. ``published`` stores the best model for each task and the comparison, and is updated atomically.
"""

from collections.abc import Mapping
from math import inf

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit, ln

from phrasemill.concurrency import map_concurrently
from phrasemill.functions.labels import MAIN_TARGET, TASKS
from phrasemill.models.logistic import Recipe, TextModels
from phrasemill.operators.frequent_terms import count_frequent_terms
from phrasemill.operators.joins import join_by_link
from phrasemill.operators.partitioning import repartition_if_small
from phrasemill.operators.skew import join_lookup
from phrasemill.plans.documents import (
    to_training_examples,
    fit_vocabulary,
    rated_examples,
)
from phrasemill.plans.ingest import delivery_line_source, load_delivery
from phrasemill.sources.archive import Archive
from phrasemill.sources.delivery import COMMENTS, LineSource, LoadResult
from phrasemill.sources.line_tables import ArchivedDelivery
from phrasemill.storage.scratch import ScratchTables, output_folder
from phrasemill.storage.stages import Stages
from phrasemill.storage.versions import VersionedFolder

HELD_OUT_SECONDS = 7 * 86_400

CURRENT, CANDIDATE = "current", "candidate"

_COMPARISON = pa.schema(
    {
        "task": pa.string(),
        "model_name": pa.string(),
        "training_examples": pa.int64(),
        "vocabulary_size": pa.int32(),
        "test_examples": pa.int64(),
        "log_loss": pa.float64(),
        "published": pa.bool_(),
    }
)


def run_refresh(
    spark: SparkSession, source: str, output: str, archive: str
) -> DataFrame:
    """Retrain with the delivered ``ratings``, ``comments`` and ``submissions``, and publish the better models.

    ``output`` is the model folder. The delivery's typed rows and rejected lines are written to ``output/delivery``.
    """
    return refresh_models(
        Archive(spark, archive), delivery_line_source(spark, source), output
    )


def run_dump_scoring(
    spark: SparkSession, source: str, output: str, models: str
) -> DataFrame:
    """Score the JSON-lines comment files under ``source`` with the models published in the folder ``models``."""
    scored = COMMENTS.check(repartition_if_small(COMMENTS.read(spark, source)))
    for model in load_published(spark, models).values():
        scored = model.with_scores(scored)
    result = scored.select(
        "line_id", "file_name", "line", "status", "id", *(f"p_{task}" for task in TASKS)
    )
    return LoadResult.write(result, output).accepted()


def model_refresh(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Compare the current and retrained models on the delivery's last week, and publish the better one per label."""
    archive = Archive(spark, tables)
    return refresh_models(
        archive, ArchivedDelivery(archive).lines, output_folder(spark, output)
    )


def load_published(spark: SparkSession, folder: str) -> dict[str, TextModels]:
    """Load the published model for each task, all from the same version."""
    path = VersionedFolder(spark, f"{folder}/published").current().path
    return {task: TextModels.load(spark, f"{path}/{task}") for task in TASKS}


def refresh_models(archive: Archive, line_source: LineSource, folder: str) -> DataFrame:
    """Fit, save, compare and publish the models, and return the comparison.

    A candidate is published only if its log loss is strictly lower.
    """
    spark = archive.spark
    columns = ["id", "parsed", "terms", *TASKS]
    ratings, comments, submissions = load_delivery(
        line_source, Stages(spark, f"{folder}/delivery")
    )
    delivered = join_by_link(ratings, comments, submissions).select(
        "id", "created_utc", "body", MAIN_TARGET
    )
    with rated_examples(archive) as existing, ScratchTables(
        spark, "refresh"
    ) as scratch:
        # Clean last so that the terms, six times the size of the raw text, are written once and never shuffled.
        incoming = scratch.materialize(delivered)
        holdout_ids = scratch.materialize(
            _evaluate_models(existing, incoming).withColumn("held_out", lit(True))
        )
        incoming = scratch.materialize(
            to_training_examples(
                repartition_if_small(
                    join_lookup(incoming, holdout_ids, "id", "left"), source=incoming
                )
            )
        )
        training_sets = {
            CURRENT: existing,
            CANDIDATE: existing.select(columns).union(
                incoming.filter("held_out IS NULL").select(columns)
            ),
        }

        def fit_and_save(name: str) -> TextModels:
            vocabulary = fit_vocabulary(count_frequent_terms(training_sets[name]))
            TextModels.fit(
                training_sets[name], vocabulary, [Recipe(task) for task in TASKS]
            ).save(f"{folder}/{name}")
            return TextModels.load(spark, f"{folder}/{name}")

        models = dict(
            zip(training_sets, map_concurrently(spark, fit_and_save, training_sets))
        )
        return _publish(
            spark, folder, models, _compare(models, incoming.filter("held_out"))
        )


def _evaluate_models(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return the holdout ids: comments posted in the last week of ``incoming`` that are not in ``existing``."""
    created_utc = col("created_utc").cast("decimal(20)")
    recent = incoming.filter(
        incoming.select(F.max(created_utc)).scalar() - created_utc < HELD_OUT_SECONDS
    )
    return (
        recent.select("id")
        .distinct()
        .join(existing.select("id").distinct(), "id", "left_anti")
    )


def _compare(models: Mapping[str, TextModels], test_set: DataFrame) -> list[dict]:
    """Return one comparison row per model and task, flagging the best model for each task as published.

    Log loss is None if the test set is empty or a class was missing from the training data.
    """
    rows = []
    for name, model in models.items():
        loss_exprs = (
            avg(-ln(col("probabilities")[task_index][col(task)]))
            for task_index, task in enumerate(TASKS)
        )
        test_count, *log_losses = (
            model.with_probabilities(test_set).select(count("*"), *loss_exprs).first()
        )
        for task, classifier, log_loss in zip(TASKS, model.classifiers, log_losses):
            class_sizes = classifier.class_sizes
            values = (
                task,
                name,
                sum(class_sizes),
                len(model.vocabulary.terms),
                test_count,
                log_loss if all(class_sizes) else None,
                False,
            )
            rows.append(dict(zip(_COMPARISON.names, values)))
    for task in TASKS:
        task_rows = (row for row in rows if row["task"] == task)
        min(
            task_rows,
            key=lambda row: inf if row["log_loss"] is None else row["log_loss"],
        )["published"] = True
    return rows


def _publish(
    spark: SparkSession,
    folder: str,
    models: Mapping[str, TextModels],
    comparison: list[dict],
) -> DataFrame:
    with VersionedFolder(spark, f"{folder}/published").new_version() as path:

        def save_model(best_row: dict) -> None:
            task = best_row["task"]
            model = models[best_row["model_name"]]
            TextModels(model.vocabulary, [model.classifiers[TASKS.index(task)]]).save(
                f"{path}/{task}"
            )

        map_concurrently(
            spark, save_model, [row for row in comparison if row["published"]]
        )
        spark.createDataFrame(
            pa.Table.from_pylist(comparison, _COMPARISON)
        ).write.parquet(f"{path}/comparison")
    return spark.read.parquet(f"{path}/comparison")
