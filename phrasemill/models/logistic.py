"""Logistic regression models over term vectors, bundled with the vocabulary they were trained with."""

from collections.abc import Iterator, Sequence
from dataclasses import asdict, dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import ElementwiseProduct
from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, array_repeat, col, count_if, expr, lit, when

from phrasemill.concurrency import map_concurrently, run_concurrently
from phrasemill.functions.vectors import entry_sum
from phrasemill.models.wide_logistic import LEFT_OUT, RegressionSpec, fit_regressions
from phrasemill.operators.partitioning import limit_partitions_for_training
from phrasemill.operators.tokenize import with_terms
from phrasemill.operators.vocabulary import Vocabulary
from phrasemill.storage.scratch import ScratchTables
from phrasemill.storage.versions import VersionedFolder

MAX_ITERATIONS = 1_000

# Up to this many terms, gradients are small enough to be sent to Spark ML's optimizer on the driver.
MAX_NARROW_TERMS = 2**14

# The value of every feature in the synthetic row (see ``_fit_binary_regression``). That row changes each partial
# derivative by at most the reciprocal of this value.
BALLAST_VALUE = 1e8


@dataclass(frozen=True)
class Recipe:
    """The label column and hyperparameters of a classifier.

    ``label`` is a column of zero-based class indices; examples with a null label are excluded. Training minimizes the
    mean log loss plus an L2 penalty, the sum of squared weights divided by ``2 * inverse_penalty``. Features aren't
    standardized and the intercept isn't regularized. ``binary`` selects term presence vectors instead of counts.
    Training stops when the gradient norm falls below ``tolerance`` times the objective.
    """

    label: str
    classes: int = 2
    binary: bool = True
    inverse_penalty: int = 100
    tolerance: float = 1e-5

    @property
    def vector_kind(self) -> str:
        return "binary" if self.binary else "count"

    @property
    def vector(self) -> str:
        return f"{self.vector_kind}_vector"


@dataclass(frozen=True)
class Classifier:
    """A fitted classifier, with an intercept and a row of term weights for each class after the first.

    Together they give the log odds of that class relative to the first.
    """

    recipe: Recipe
    class_sizes: list[int]
    intercepts: list[float]
    weights: np.ndarray

    def with_probabilities(self, vectors_df: DataFrame, name: str) -> DataFrame:
        """Add an array column with the probability of each class."""
        scored_df = vectors_df
        log_odds = [lit(0.0), *map(lit, self.intercepts)]
        for class_idx, weights in enumerate(self.weights, 1):
            if weights.any():
                weighted_column = f"weighted_{class_idx}"
                product = ElementwiseProduct(
                    inputCol=self.recipe.vector, outputCol=weighted_column
                )
                scored_df = product.setScalingVec(Vectors.dense(weights)).transform(
                    scored_df
                )
                log_odds[class_idx] += entry_sum(weighted_column)
        softmax = "transform(log_odds, own -> 1 / aggregate(log_odds, 0D, (total, each) -> total + exp(each - own)))"
        return scored_df.withColumn("log_odds", array(*log_odds)).select(
            *vectors_df.columns, expr(softmax).alias(name)
        )


@dataclass(frozen=True)
class TextModels:
    """Classifiers that share one vocabulary."""

    vocabulary: Vocabulary
    classifiers: Sequence[Classifier]

    @classmethod
    def fit(
        cls, examples: DataFrame, vocabulary: Vocabulary, recipes: Sequence[Recipe]
    ) -> Self:
        """Train one classifier per spec in ``recipes`` on the ``terms`` and labels of the examples."""
        fit_fn = _fit_wide if is_wide(len(vocabulary.terms)) else _fit_narrow
        return cls(vocabulary, fit_fn(examples, vocabulary, recipes))

    def with_probabilities(self, documents: DataFrame) -> DataFrame:
        """Add each classifier's class ``probabilities``. Rows are scored independently, so streaming is supported."""
        scored_df = _with_vectors(
            documents,
            self.vocabulary,
            [classifier.recipe for classifier in self.classifiers],
        )
        names = [f"probabilities_{i}" for i in range(len(self.classifiers))]
        for classifier, name in zip(self.classifiers, names):
            scored_df = classifier.with_probabilities(scored_df, name)
        return scored_df.select(
            *documents.columns, array(*names).alias("probabilities")
        )

    def with_scores(self, comments: DataFrame) -> DataFrame:
        """Score the raw ``body`` and add ``p_<label>``, the probability of class 1, for each two-class classifier."""
        scores = (
            col("probabilities")[i][1].alias(f"p_{classifier.recipe.label}")
            for i, classifier in enumerate(self.classifiers)
            if classifier.recipe.classes == 2
        )
        return self.with_probabilities(with_terms(comments)).select(
            *comments.columns, *scores
        )

    def save(self, folder: str) -> None:
        """Save the ``vocabulary`` and a table of all ``classifiers`` as one new version of ``folder``."""
        spark = self.vocabulary.entries.sparkSession
        rows = [
            {**asdict(classifier), "weights": list(classifier.weights), "place": i}
            for i, classifier in enumerate(self.classifiers)
        ]
        classifiers_df = spark.createDataFrame(pa.Table.from_pylist(rows))
        with VersionedFolder(spark, folder).new_version() as path:
            run_concurrently(
                spark,
                lambda: self.vocabulary.save(f"{path}/vocabulary"),
                lambda: classifiers_df.write.parquet(f"{path}/classifiers"),
            )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Self:
        path = VersionedFolder(spark, folder).current().path
        classifiers = [
            Classifier(
                Recipe(**row["recipe"]),
                row["class_sizes"],
                row["intercepts"],
                np.array(row["weights"]),
            )
            for row in spark.read.parquet(f"{path}/classifiers")
            .toArrow()
            .sort_by("place")
            .to_pylist()
        ]
        return cls(Vocabulary.load(spark, f"{path}/vocabulary"), classifiers)


def is_wide(terms: int) -> bool:
    """Return whether models with this many terms are optimized on the executors, sharing one vector cache."""
    return terms > MAX_NARROW_TERMS


def _with_vectors(
    documents: DataFrame, vocabulary: Vocabulary, recipes: Sequence[Recipe]
) -> DataFrame:
    for name, binary in {spec.vector: spec.binary for spec in recipes}.items():
        documents = vocabulary.vectorize(documents, name=name, binary=binary)
    return documents


def _fit_narrow(
    examples: DataFrame, vocabulary: Vocabulary, recipes: Sequence[Recipe]
) -> list[Classifier]:
    spark = examples.sparkSession
    vocab_size = len(vocabulary.terms)
    required_columns = dict.fromkeys(
        name for spec in recipes for name in (spec.label, spec.vector)
    )
    with ScratchTables(spark, "training") as scratch:
        vectors_df = limit_partitions_for_training(
            scratch.materialize(
                _with_vectors(examples, vocabulary, recipes).select(*required_columns)
            )
        )

        def fit_class_pairs(
            spec: Recipe, class_sizes: list[int]
        ) -> Iterator[np.ndarray]:
            label = col(spec.label)
            for class_idx, baseline_idx in _pairs(class_sizes):
                pair_df = vectors_df.filter(label.isin(class_idx, baseline_idx)).select(
                    (label == class_idx).cast("int"), spec.vector
                )
                model = _fit_binary_regression(
                    pair_df.toDF("label", "features"),
                    class_sizes[class_idx] + class_sizes[baseline_idx],
                    vocab_size,
                    spec,
                )
                yield np.append(model.coefficients.toArray(), model.intercept)

        tasks = _with_class_sizes(vectors_df, recipes)
        return map_concurrently(
            spark,
            lambda task: _build_classifier(*task, vocab_size, fit_class_pairs(*task)),
            tasks,
        )


def _fit_wide(
    examples: DataFrame, vocabulary: Vocabulary, recipes: Sequence[Recipe]
) -> list[Classifier]:
    vocab_size = len(vocabulary.terms)
    tasks = _with_class_sizes(examples, recipes)
    regressions = []
    labels = []
    for spec, class_sizes in tasks:
        label = col(spec.label)
        hyperparams = (spec.binary, 1 / spec.inverse_penalty, spec.tolerance)
        for class_idx, baseline_idx in _pairs(class_sizes):
            regressions.append(
                RegressionSpec(
                    class_sizes[class_idx],
                    class_sizes[class_idx] + class_sizes[baseline_idx],
                    *hyperparams,
                )
            )
            labels.append(
                when(label == class_idx, 1)
                .when(label == baseline_idx, 0)
                .otherwise(LEFT_OUT)
            )
    vectors_df = vocabulary.vectorize(
        examples.select("terms", array(*labels).alias("labels"))
    )
    solutions = iter(
        fit_regressions(vectors_df, vocab_size, regressions, MAX_ITERATIONS)
        if regressions
        else ()
    )
    return [_build_classifier(*task, vocab_size, solutions) for task in tasks]


def _with_class_sizes(
    examples: DataFrame, recipes: Sequence[Recipe]
) -> list[tuple[Recipe, list[int]]]:
    class_sizes = (
        array(
            *(
                count_if(col(spec.label) == class_idx)
                for class_idx in range(spec.classes)
            )
        )
        for spec in recipes
    )
    return list(zip(recipes, examples.select(*class_sizes).first()))


def _pairs(class_sizes: list[int]) -> list[tuple[int, int]]:
    """Pair each non-empty class with the most frequent class as its baseline (Begg and Gray, Biometrika 1984)."""
    baseline_idx = int(np.argmax(class_sizes))
    return [
        (class_idx, baseline_idx)
        for class_idx, count in enumerate(class_sizes)
        if count and class_idx != baseline_idx
    ]


def _build_classifier(
    spec: Recipe, class_sizes: list[int], size: int, solutions: Iterator[np.ndarray]
) -> Classifier:
    """Build a classifier, consuming one solution (term weights, then intercept) per class pair from :func:`_pairs`.

    If the vocabulary is empty or a class has no examples, only the ratio of the class sizes can be learned.
    """
    baseline_count = max(class_sizes)
    intercepts = np.log(
        [
            count / baseline_count if count else 1 / (baseline_count + 1)
            for count in class_sizes
        ]
    )
    weights = np.zeros((spec.classes, size))
    for (class_idx, _), solution in zip(_pairs(class_sizes) if size else (), solutions):
        weights[class_idx], intercepts[class_idx] = solution[:-1], solution[-1]
    return Classifier(
        spec,
        class_sizes,
        (intercepts[1:] - intercepts[0]).tolist(),
        weights[1:] - weights[0],
    )


def _fit_binary_regression(
    examples: DataFrame, count: int, size: int, spec: Recipe
) -> LogisticRegressionModel:
    """Fit a binary model on ``count`` examples, plus a synthetic row that adds 1 to the variance of every feature.

    Spark ML divides features by their standard deviation during optimization, even if the penalty applies to unscaled
    weights. As the corpus grows, rare terms make the objective ill-conditioned, and fitting takes hundreds of passes.
    With the variances equalized it takes about twenty, and the row's weight is too small to affect the result. Its
    very large margin would overflow Spark's multinomial loss, which is why classes are fitted in pairs.
    """
    synthetic_df = examples.sparkSession.range(1, numPartitions=1).select(
        lit(1).alias("label"),
        array_to_vector(array_repeat(col("id") + BALLAST_VALUE, size)).alias(
            "features"
        ),
        lit(count / BALLAST_VALUE**2).alias("weight"),
    )
    estimator = LogisticRegression(
        family="binomial",
        weightCol="weight",
        regParam=1 / spec.inverse_penalty,
        standardization=False,
        tol=spec.tolerance,
        maxIter=MAX_ITERATIONS,
    )
    model = estimator.fit(
        examples.withColumn("weight", lit(1.0)).unionByName(synthetic_df)
    )
    if model.summary.totalIterations >= MAX_ITERATIONS:
        raise RuntimeError(f"{spec} has not converged in {MAX_ITERATIONS} iterations")
    return model
