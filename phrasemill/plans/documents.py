"""The two input datasets shared by most queries: the full corpus and the rated examples."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame

from phrasemill.functions import ngrams
from phrasemill.functions.labels import flags
from phrasemill.operators.counting import count_parsed_terms
from phrasemill.operators.joins import join_ratings
from phrasemill.operators.partitioning import repartition_if_small
from phrasemill.operators.tokenize import coalesce_to_empty_array, with_parsed
from phrasemill.operators.vocabulary import Vocabulary
from phrasemill.sources.archive import Archive
from phrasemill.storage.scratch import ScratchTables, output_folder


@contextmanager
def stored_corpus(archive: Archive, *columns: str) -> Iterator[DataFrame]:
    """Yield ``columns``, ``parsed`` and ``terms`` for every comment fetch, for fitting and applying a vocabulary.

    Terms are recomputed from the materialized parsed text, because storing them would take six times the space.
    """
    with ScratchTables(archive.spark, "parsed") as scratch:
        parsed = scratch.materialize(with_parsed(archive.bodies(*columns)).drop("body"))
        yield parsed.withColumn("terms", ngrams.terms("parsed"))


@contextmanager
def rated_examples(archive: Archive) -> Iterator[DataFrame]:
    """Yield ``id``, the three labels and the :func:`to_training_examples` columns per rating and comment fetch.

    The join runs first, so only rated comments are cleaned. The result stays materialized until the context exits.
    """
    with ScratchTables(archive.spark, "examples") as scratch:
        yield scratch.materialize(to_training_examples(_rated_bodies(archive)))


def to_training_examples(rated: DataFrame) -> DataFrame:
    """Replace ``body`` with its ``parsed`` text and ``terms``, and add the positive and negative labels as 0 or 1."""
    examples = (
        with_parsed(rated)
        .drop("body")
        .withColumn("terms", coalesce_to_empty_array(ngrams.terms("parsed")))
    )
    return examples.withColumns(
        {task: flag.cast("int") for task, flag in flags().items()}
    )


def rated_vocabulary(archive: Archive) -> Vocabulary:
    """Fit the vocabulary of :func:`rated_examples`, for callers that don't need the examples themselves."""
    return fit_vocabulary(count_parsed_terms(with_parsed(_rated_bodies(archive))))


def fit_vocabulary(counts: DataFrame, output: str | None = None) -> Vocabulary:
    """Fit a vocabulary with the default parameters and save it to ``output/vocabulary`` or scratch space."""
    return Vocabulary.fit(
        counts, output_folder(counts.sparkSession, output, "vocabulary")
    )


def _rated_bodies(archive: Archive) -> DataFrame:
    bodies = archive.comments().select("id", "body")
    return repartition_if_small(join_ratings(bodies, archive.ratings()), source=bodies)
