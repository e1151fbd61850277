"""Fit, save and apply a vocabulary of the most frequent terms that meet a minimum document frequency."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cached_property
from typing import Self

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    asc,
    col,
    concat,
    desc,
    lit,
    row_number,
    shiftleft,
    shiftright,
    sort_array,
    transform,
    zip_with,
)

from phrasemill.functions import vectors
from phrasemill.operators.partitioning import cached, estimated_bytes
from phrasemill.operators.tokenize import coalesce_to_empty_array
from phrasemill.storage.tables import Table

# Default minimum document frequency and maximum vocabulary size.
MIN_DOCUMENTS = 5
MAX_SIZE = 262_144

# Upper bound on max_size, because every executor holds a copy of the vocabulary.
LARGEST_MAX_SIZE = 2**22

# Count tables up to this size are ranked directly; larger ones are prefiltered to roughly max_size rows.
MAX_DIRECT_RANKING_BYTES = 2**30

# A per-document term count fits in this many bits, because it is bounded by the maximum array length.
COUNT_BITS = 32


@dataclass(frozen=True)
class Vocabulary:
    """A saved vocabulary. ``entries`` has columns ``term``, ``term_index``, ``occurrences`` and ``documents``.

    It has at most ``max_size`` rows regardless of corpus size, so it is safe to collect and broadcast.
    """

    entries: DataFrame
    min_documents: int
    max_size: int

    @classmethod
    def fit(
        cls,
        counts: DataFrame,
        folder: str,
        min_documents: int = MIN_DOCUMENTS,
        max_size: int = MAX_SIZE,
    ) -> Self:
        """Fit a vocabulary on the output of ``count_terms``, save it to ``folder`` and return the saved copy.

        Terms are indexed by descending frequency, with ties broken in code point order. ``CountVectorizer.fit``
        breaks ties nondeterministically and can't use precomputed or merged counts.
        """
        if not 0 < max_size <= LARGEST_MAX_SIZE:
            raise ValueError(f"max_size must be between 1 and {LARGEST_MAX_SIZE}")
        order = [desc("occurrences"), asc("term")]
        term_index = (row_number().over(Window.orderBy(*order)) - 1).alias("term_index")
        with _top_term_candidates(
            counts.filter(col("documents") >= min_documents), max_size
        ) as candidates:
            entries = (
                candidates.orderBy(*order)
                .limit(max_size)
                .select("term", term_index, "occurrences", "documents")
            )
            return cls(entries, min_documents, max_size).save(folder)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Self:
        """Load the vocabulary from ``folder``, or from its ``vocabulary`` subfolder if it is a job's output."""
        table = Table(spark, folder)
        if "max_size" not in table.properties():
            table = Table(spark, f"{folder}/vocabulary")
        version = table.current()
        return cls(
            table.read(version),
            version.properties["min_documents"],
            version.properties["max_size"],
        )

    def save(self, folder: str) -> Self:
        """Write the entries and fit parameters as a new table version in ``folder``, and return the saved copy."""
        settings = {"min_documents": self.min_documents, "max_size": self.max_size}
        return type(self)(
            Table(self.entries.sparkSession, folder).write(self.entries, **settings),
            **settings,
        )

    @cached_property
    def terms(self) -> list[str]:
        """The terms in index order."""
        return (
            self.entries.select("term_index", "term")
            .toArrow()
            .sort_by("term_index")["term"]
            .to_pylist()
        )

    @cached_property
    def _vectorizer(self) -> CountVectorizerModel:
        """The vocabulary as a Spark ML transformer. Requires at least one term."""
        # Pass all terms at once: ``from_vocabulary`` makes one JVM call per term, about 30s at the default max_size.
        jvm = self.entries.sparkSession._jvm
        separator = uuid.uuid4().hex
        terms = jvm.java.util.regex.Pattern.compile(separator).split(
            separator.join(self.terms), -1
        )
        return CountVectorizerModel(
            jvm.org.apache.spark.ml.feature.CountVectorizerModel(terms)
        )

    def vectorize(
        self,
        documents: DataFrame,
        input_col: str = "terms",
        name: str = "vector",
        binary: bool = False,
    ) -> DataFrame:
        """Add a sparse vector of term counts, or of 0/1 values if ``binary``. Stateless, so it supports streaming.

        Null term arrays are replaced with empty arrays.
        """
        if not self.terms:
            return documents.withColumn(name, vectors.empty_vector())
        model = (
            self._vectorizer.copy()
            .setInputCol(input_col)
            .setOutputCol(name)
            .setBinary(binary)
        )
        vectorized = model.transform(
            documents.withColumn(input_col, coalesce_to_empty_array(input_col))
        )
        # Drop the model's per-feature column metadata, which would add megabytes to every task and file.
        return vectorized.withMetadata(
            name, {"ml_attr": {"num_attrs": len(self.terms)}}
        )

    def term_at(self, index: str) -> Column:
        """Look up the term for the index in column ``index``. Uses :attr:`terms` to avoid rereading the table."""
        return constant_array(
            self.entries.sparkSession, pa.array(self.terms, pa.string())
        )[col(index)]

    def spell_out(
        self, df: DataFrame, vector_col: str = "vector", counts: bool = True
    ) -> DataFrame:
        """Add ``features``, a stored vector formatted as ``a:2 b:1`` or ``a b``, with terms in code point order.

        Each entry's term rank and count are packed into one integer for sorting, which is much cheaper than
        comparing strings.
        """
        terms = pa.array(self.terms, pa.string())
        order = pc.sort_indices(terms)
        lookups = {
            "rank_at": pc.sort_indices(order).cast(pa.int64()),
            "term_at": terms.take(order),
        }

        def pack_entry(term_index: Column, count: Column) -> Column:
            return shiftleft(col("rank_at")[term_index], COUNT_BITS) + count

        def format_entry(entry: Column) -> Column:
            term = col("term_at")[shiftright(entry, COUNT_BITS)]
            return concat(term, lit(":"), entry % 2**COUNT_BITS) if counts else term

        sorted_entries = sort_array(
            zip_with(
                vectors.indices(vector_col), vectors.counts(vector_col), pack_entry
            )
        )
        return (
            df.withColumns(
                {
                    name: constant_array(df.sparkSession, values)
                    for name, values in lookups.items()
                }
            )
            .withColumn(
                "features", array_join(transform(sorted_entries, format_entry), " ")
            )
            .drop(*lookups)
        )


def constant_array(spark: SparkSession, values: pa.Array) -> Column:
    """Return an array as a scalar subquery, which, unlike a literal, is not printed in full in query plans."""
    return spark.createDataFrame(
        pa.table({"items": pa.ListArray.from_arrays([0, len(values)], values)})
    ).scalar()


@contextmanager
def _top_term_candidates(qualifying: DataFrame, max_size: int) -> Iterator[DataFrame]:
    """Yield candidates for the ``max_size`` most frequent terms, few enough to rank in a single task.

    On a large table, every partition would send its own top ``max_size`` terms to that task. To avoid this, terms
    are prefiltered by the frequency cutoff, computed from a histogram of occurrence counts.
    """
    if estimated_bytes(qualifying) <= MAX_DIRECT_RANKING_BYTES:
        yield qualifying
        return
    with cached(qualifying):
        histogram = (
            qualifying.groupBy("occurrences")
            .count()
            .orderBy(desc("occurrences"))
            .limit(max_size)
        )
        preceding_count = F.sum("count").over(
            Window.orderBy(desc("occurrences"))
        ) - col("count")
        top_bins = histogram.withColumn("ahead", preceding_count).filter(
            col("ahead") < max_size
        )
        yield qualifying.filter(
            col("occurrences") >= top_bins.select(F.min("occurrences")).scalar()
        )
