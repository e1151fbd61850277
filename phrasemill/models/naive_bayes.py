"""Multinomial naive Bayes with add-one smoothing, stored as a table. Training takes one aggregation, scoring none."""

from collections.abc import Iterator, Sequence
from itertools import islice, product
from math import prod

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrow_udf,
    broadcast,
    col,
    concat,
    count_if,
    element_at,
    explode,
    get,
    lit,
    posexplode,
    shiftright,
    when,
    zip_with,
)

from phrasemill.functions import vectors
from phrasemill.operators.vocabulary import COUNT_BITS, Vocabulary, constant_array
from phrasemill.shipping import ship_package

# The priors are stored as a model row under a sentinel term added once to every document. Real terms never contain
# parentheses, so it can't collide with one.
PRIOR = "(prior)"

# Maps each explanation direction to the sign of its contribution.
DIRECTIONS = {"for": 1, "against": -1}


def fit_naive_bayes(
    examples: DataFrame, vocabulary: Vocabulary, labels: Sequence[str]
) -> DataFrame:
    """Return one row per vocabulary term with its likelihoods ``<label>_1`` and ``<label>_0``, plus a row of priors."""
    classes = [(label, value) for label in labels for value in (1, 0)]
    terms_df = vocabulary.entries.select("term").union(
        examples.sparkSession.range(1).select(lit(PRIOR))
    )
    smoothed_counts_df = (
        examples.select(_explode_terms_with_prior(), *labels)
        .join(broadcast(terms_df), "term")
        .unionByName(terms_df, allowMissingColumns=True)
        .groupBy("term")
        .agg(
            *(
                (count_if(col(label) == value) + 1).alias(f"{label}_{value}")
                for label, value in classes
            )
        )
    )

    def normalize_counts(label: str, value: int) -> Column:
        name = f"{label}_{value}"
        is_prior = col("term") == PRIOR
        prior_total = col(f"{label}_1") + col(f"{label}_0")
        term_total = F.sum(name).over(Window.partitionBy(is_prior))
        return (col(name) / when(is_prior, prior_total).otherwise(term_total)).alias(
            name
        )

    return smoothed_counts_df.select(
        "term", *(normalize_counts(label, value) for label, value in classes)
    )


def score_naive_bayes(
    vectors_df: DataFrame,
    model: DataFrame,
    vocabulary: Vocabulary,
    labels: Sequence[str],
) -> DataFrame:
    """Add ``<label>_log_odds``, computed row by row from the count ``vector``."""

    def compute_log_odds(log_ratios: Column) -> Column:
        return aggregate(
            _contributions(log_ratios),
            element_at(log_ratios, -1),
            lambda acc, x: acc + x,
        )

    # Pass the ratios as the initial value of an aggregate over an empty array, so the column is referenced only once.
    scores = (
        aggregate(array(), f"{label}_ratios", lambda acc, _: acc, compute_log_odds)
        for label in labels
    )
    score_columns = (
        score.alias(f"{label}_log_odds") for label, score in zip(labels, scores)
    )
    return _with_log_ratios(vectors_df, model, vocabulary, labels).select(
        *vectors_df.columns, *score_columns
    )


def explain_naive_bayes(
    vectors_df: DataFrame,
    model: DataFrame,
    vocabulary: Vocabulary,
    labels: Sequence[str],
    top_k: int,
) -> DataFrame:
    """Add ``reasons``: the ``top_k`` terms of the count ``vector`` that most raise and lower each label's log odds.

    To keep sorts and shuffles cheap, there is one integer per label, direction and rank, packing the term index and
    its count, or 0 for an unfilled rank. Use :func:`explode_reasons` to decode them.
    """
    ship_package(vectors_df.sparkSession)
    log_ratios = [
        values.to_numpy() for values in _log_ratios(model, vocabulary, labels)
    ]

    @arrow_udf("array<bigint>")
    def select_top_terms(indices: pa.Array, counts: pa.Array) -> pa.Array:
        row_indices = indices.value_parent_indices().to_numpy()
        term_indices, occurrences = (
            column.flatten().to_numpy().astype(np.int64) for column in (indices, counts)
        )
        reasons = np.zeros(
            (len(indices), len(log_ratios), len(DIRECTIONS), top_k), np.int64
        )
        for label_idx, label_ratios in enumerate(log_ratios):
            contributions = label_ratios[term_indices] * occurrences
            for direction_idx, sign in enumerate(DIRECTIONS.values()):
                for rank, positions in enumerate(
                    islice(_leaders(row_indices, contributions, sign), top_k)
                ):
                    reasons[row_indices[positions], label_idx, direction_idx, rank] = (
                        term_indices[positions] << COUNT_BITS
                    ) + occurrences[positions]
        return pa.ListArray.from_arrays(
            np.arange(len(indices) + 1) * prod(reasons.shape[1:]), reasons.ravel()
        )

    entries = vectors.indices("vector"), vectors.counts("vector")
    return _with_projection_barrier(vectors_df).withColumn(
        "reasons", select_top_terms(*entries)
    )


def explode_reasons(
    explained_df: DataFrame,
    model: DataFrame,
    vocabulary: Vocabulary,
    labels: Sequence[str],
    top_k: int,
) -> DataFrame:
    """Explode ``reasons`` to ``task``, ``direction``, ``place``, ``term_index``, ``occurrences``, ``contribution``."""
    slots = product(range(len(labels)), DIRECTIONS, range(1, top_k + 1))
    label_idx, direction, rank = (
        get(lit(list(values)), "slot") for values in zip(*slots)
    )
    log_ratios = constant_array(
        explained_df.sparkSession,
        pa.concat_arrays(_log_ratios(model, vocabulary, labels)),
    )
    term_index = shiftright("reason", COUNT_BITS).cast("int")
    occurrences = col("reason") % 2**COUNT_BITS
    passthrough_columns = explained_df.drop("reasons").columns
    exploded_df = explained_df.select(
        *passthrough_columns, posexplode("reasons").alias("slot", "reason")
    ).filter(col("reason") != 0)
    return exploded_df.select(
        *passthrough_columns,
        get(lit(list(labels)), label_idx).alias("task"),
        direction.alias("direction"),
        rank.alias("place"),
        term_index.alias("term_index"),
        occurrences.alias("occurrences"),
        (
            get(log_ratios, label_idx * (len(vocabulary.terms) + 1) + term_index)
            * occurrences
        ).alias("contribution"),
    )


def _leaders(
    row_indices: np.ndarray, contributions: np.ndarray, sign: int
) -> Iterator[np.ndarray]:
    """Yield, rank by rank, the position of each row's largest-magnitude remaining contribution with the given sign.

    ``row_indices`` must be sorted ascending. Ties go to the last position if positive and to the first if negative.
    """
    remaining = np.flatnonzero(sign * contributions > 0)[::-sign]
    while len(remaining):
        magnitudes = np.abs(contributions[remaining])
        row_starts = np.flatnonzero(np.diff(row_indices[remaining], prepend=-1))
        row_maxima = np.repeat(
            np.maximum.reduceat(magnitudes, row_starts),
            np.diff(row_starts, append=len(remaining)),
        )
        max_positions = np.flatnonzero(magnitudes == row_maxima)
        top_positions = max_positions[np.searchsorted(max_positions, row_starts)]
        yield remaining[top_positions]
        remaining = np.delete(remaining, top_positions)


def _log_ratios(
    model: DataFrame, vocabulary: Vocabulary, labels: Sequence[str]
) -> list[pa.Array]:
    """Return each label's log ratios of class 1 to class 0, one per term in index order, followed by the prior."""
    table = model.toArrow()
    table = table.take(
        pc.index_in(
            pa.array([*vocabulary.terms, PRIOR]), table["term"].combine_chunks()
        )
    )
    return [
        pc.ln(pc.divide(table[f"{label}_1"], table[f"{label}_0"])).combine_chunks()
        for label in labels
    ]


def _with_log_ratios(
    df: DataFrame, model: DataFrame, vocabulary: Vocabulary, labels: Sequence[str]
) -> DataFrame:
    """Add the :func:`_log_ratios` as ``<label>_ratios`` columns.

    The next projection must reference each only once, so Spark reads the array in place instead of copying it per row.
    """
    log_ratios = (
        constant_array(df.sparkSession, values)
        for values in _log_ratios(model, vocabulary, labels)
    )
    return _with_projection_barrier(df).withColumns(
        {
            f"{label}_ratios": label_ratios
            for label, label_ratios in zip(labels, log_ratios)
        }
    )


def _with_projection_barrier(df: DataFrame) -> DataFrame:
    """Add a no-op explode so that later expressions aren't collapsed into the projection that computes ``vector``."""
    return df.withColumn("vector", explode(array("vector")))


def _contributions(log_ratios: Column) -> Column:
    return zip_with(
        vectors.indices("vector"),
        vectors.counts("vector"),
        lambda idx, count: log_ratios[idx] * count,
    )


def _explode_terms_with_prior() -> Column:
    return explode(concat("terms", array(lit(PRIOR)))).alias("term")
