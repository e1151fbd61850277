"""Tests that wide-vocabulary models converge to the same solution as Spark ML without its driver-side optimizer."""

import random

import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.sql.functions import col, lit

from phrasemill.models import logistic, wide_logistic
from phrasemill.models.logistic import Recipe, TextModels
from phrasemill.models.validation import (
    CrossValidation,
    calibration_table,
    threshold_curve,
)
from phrasemill.operators.counting import count_terms
from phrasemill.plans.documents import fit_vocabulary
from tests.support import assert_same_rows, collect_sorted, create_df


@pytest.fixture(scope="module")
def training(spark):
    rng, rows = random.Random(3), [(0, 0, None)]
    for _ in range(300):
        label = rng.choice([0, 1, 1, 2, None])
        terms = [
            f"w{rng.randrange(12) + 3 * (label or 0)}" for _ in range(rng.randrange(12))
        ]
        rows.append((int(label == 2), label, terms))
    training_df = create_df(
        spark, rows, "glad int, mood int, terms array<string>"
    ).coalesce(2)
    return training_df, fit_vocabulary(count_terms(training_df))


def force_wide_fit(monkeypatch):
    monkeypatch.setattr(logistic, "MAX_NARROW_TERMS", 0)
    monkeypatch.setattr(
        LogisticRegression,
        "fit",
        lambda *_: pytest.fail("gradients are sent to the driver"),
    )


def fit_as_wide(monkeypatch, training, specs):
    force_wide_fit(monkeypatch)
    return TextModels.fit(*training, specs).classifiers


def assert_same_as_spark_ml(monkeypatch, training, specs):
    spark_ml_models = TextModels.fit(*training, specs).classifiers
    for actual, expected in zip(
        fit_as_wide(monkeypatch, training, specs), spark_ml_models, strict=True
    ):
        assert (actual.recipe, actual.class_sizes) == (
            expected.recipe,
            expected.class_sizes,
        )
        assert actual.intercepts == pytest.approx(expected.intercepts, abs=1e-3)
        assert actual.weights == pytest.approx(expected.weights, abs=1e-3)


def test_wide_fit_matches_spark_ml_for_mixed_vector_types_and_penalties(
    monkeypatch, training
):
    monkeypatch.setattr(wide_logistic, "WEIGHTS_PER_TASK", 30)
    monkeypatch.setattr(wide_logistic, "PASSES_PER_LINEAGE", 3)
    specs = [
        Recipe("glad"),
        Recipe("glad", binary=False),
        Recipe("glad", binary=False, inverse_penalty=10),
    ]
    assert_same_as_spark_ml(monkeypatch, training, specs)


def test_wide_fit_raises_when_not_converged(monkeypatch, training):
    monkeypatch.setattr(logistic, "MAX_ITERATIONS", 1)
    with pytest.raises(RuntimeError, match="not converged"):
        fit_as_wide(monkeypatch, training, [Recipe("glad")])


def test_one_vs_one_fit_excludes_other_classes_and_null_labels(monkeypatch, training):
    assert_same_as_spark_ml(
        monkeypatch, training, [Recipe("mood", classes=3), Recipe("glad", classes=3)]
    )


@pytest.fixture(scope="module")
def held_out(spark):
    """Return the out-of-fold scores of the wide models and of the Spark ML models."""
    rows = [(f"c{i}", int(i % 7 < 2 + 3 * (i % 2)), [f"w{i % 2}"]) for i in range(140)]
    validation = CrossValidation(
        create_df(spark, rows, "id string, glad int, terms array<string>"), folds=2
    )
    columns = (
        "id",
        lit("glad").alias("task"),
        "label",
        col("probabilities")[1].alias("probability"),
    )
    spark_ml_df = validation.held_out_probabilities([Recipe("glad")]).select(*columns)
    with pytest.MonkeyPatch.context() as monkeypatch:
        force_wide_fit(monkeypatch)
        return (
            validation.held_out_probabilities([Recipe("glad")]).select(*columns),
            spark_ml_df,
        )


def test_wide_calibration_table_matches_spark_ml(held_out):
    wide_df, spark_ml_df = map(calibration_table, held_out)
    assert_same_rows(wide_df, collect_sorted(spark_ml_df), tolerance=1e-4)


def test_wide_threshold_curve_matches_spark_ml(held_out):
    wide_df, spark_ml_df = (
        threshold_curve(scores_df, ["glad"]) for scores_df in held_out
    )
    assert_same_rows(wide_df, collect_sorted(spark_ml_df))


def test_wide_held_out_scores_match_spark_ml(held_out):
    wide_df, spark_ml_df = held_out
    assert_same_rows(wide_df, collect_sorted(spark_ml_df), tolerance=1e-4)
