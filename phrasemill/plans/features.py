"""Feature extraction: convert rated comments to count vectors with positive and negative labels.

These jobs use legacy tokens (see ``functions.ngrams``) to keep their vectors compatible with existing models. Text is
cleaned once, at load time. Only the parsed text is persisted between stages, as tokens would take six times the space.
"""

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, size

from phrasemill.functions import ngrams, vectors
from phrasemill.functions.labels import MAIN_TARGET, TASKS, flags
from phrasemill.functions.sql import register_functions
from phrasemill.operators.counting import count_terms
from phrasemill.operators.joins import join_by_link
from phrasemill.operators.partitioning import repartition_if_small
from phrasemill.operators.tokenize import (
    coalesce_to_empty_array,
    with_parsed,
    with_tokens,
)
from phrasemill.operators.vocabulary import MAX_SIZE, MIN_DOCUMENTS, Vocabulary
from phrasemill.plans.deliveries import load_accepted_rows
from phrasemill.plans.ingest import delivery_line_source, load_delivery
from phrasemill.sources.archive import Archive
from phrasemill.sources.csv_files import export_csv
from phrasemill.sources.delivery import COMMENTS, JOINED, LineSource, LoadResult
from phrasemill.sources.line_tables import ArchivedDelivery
from phrasemill.storage.scratch import output_folder
from phrasemill.storage.stages import Stages

PREVIEW_ROWS = 20


class FeatureJob:
    """Three-stage pipeline from joined CSV records to features. Each stage is saved by name and runs only if needed."""

    def __init__(
        self,
        stages: Stages,
        min_documents: int = MIN_DOCUMENTS,
        max_size: int = MAX_SIZE,
    ):
        self._stages = stages
        self._min_documents = min_documents
        self._max_size = max_size

    def records(self, line_source: LineSource) -> DataFrame:
        """Return the accepted records with their ``parsed`` body. Rejected records go to the stage's quarantine."""
        stage_path = self._stages.path("records")
        if self._stages.due("records"):
            LoadResult.write(with_parsed(JOINED.check(line_source(JOINED))), stage_path)
        return LoadResult.read(self._stages.spark, stage_path).accepted()

    def vocabulary(self, records: DataFrame) -> Vocabulary:
        """Return the vocabulary fitted on the records' tokens."""
        stage_path = self._stages.path("vocabulary")
        if self._stages.due("vocabulary"):
            Vocabulary.fit(
                count_terms(_tokenize_records(records), "tokens"),
                stage_path,
                self._min_documents,
                self._max_size,
            )
        return Vocabulary.load(self._stages.spark, stage_path)

    def features(self, records: DataFrame, vocabulary: Vocabulary) -> DataFrame:
        """Return ``id``, ``labeldjt``, ``tokens``, the sparse count ``vector``, ``positive`` and ``negative``."""
        table = self._stages.table("features")
        if self._stages.due("features"):
            table.write(
                vocabulary.vectorize(_tokenize_records(records), "tokens").withColumns(
                    flags()
                )
            )
        return table.read()


def run_features(
    spark: SparkSession,
    source: str,
    output: str,
    min_documents: int = MIN_DOCUMENTS,
    max_size: int = MAX_SIZE,
    preview: bool = False,
) -> DataFrame:
    """Build the ``output/features`` table and ``output/vocabulary`` from the joined CSV files under ``source``.

    If ``preview`` is set, print the first rows of the input and the result.
    """
    job = FeatureJob(Stages(spark, output), min_documents, max_size)
    records = job.records(
        lambda file_kind: repartition_if_small(file_kind.read(spark, source))
    )
    features = job.features(records, job.vocabulary(records))
    if preview:
        records.select(JOINED.schema.names).show(PREVIEW_ROWS)
        features.show(PREVIEW_ROWS)
    return features


def run_dumps_to_features(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Ingest the delivery under ``source`` and build its features in a single resumable run.

    Rerunning an interrupted job with the same paths skips completed stages. If the input files have changed since the
    previous run, all stages are recomputed.
    """
    features, _ = _ingest_and_featurize(
        delivery_line_source(spark, source), Stages.resuming(spark, output, source)
    )
    return features


def run_featurize(
    spark: SparkSession, source: str, output: str, vocabulary: str
) -> DataFrame:
    """Vectorize the JSON Lines comment files under ``source`` with a saved vocabulary, without refitting it."""
    return featurize_comment_lines(
        repartition_if_small(COMMENTS.read(spark, source)),
        Vocabulary.load(spark, vocabulary),
        output,
    )


def featurize_comment_lines(
    lines: DataFrame, vocabulary: Vocabulary, output: str
) -> DataFrame:
    """Write each accepted line's ``id``, ``token_count`` and ``vector`` to ``output``, alongside quarantined lines."""
    vectorized = vocabulary.vectorize(with_tokens(COMMENTS.check(lines)), "tokens")
    return LoadResult.write(
        vectorized.select(*lines.columns, "status", "id", _token_count(), "vector"),
        output,
    ).accepted()


def sentiment_features(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Run the feature job on the delivered joined CSV and format each vector as ``token:count`` pairs."""
    job = FeatureJob(Stages(spark, output_folder(spark, output)))
    records = job.records(ArchivedDelivery(Archive(spark, tables)).lines)
    vocabulary = job.vocabulary(records)
    return _format_features(job.features(records, vocabulary), vocabulary)


def dumps_to_features(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Ingest the delivered dumps and ratings and build their features in a single resumable run."""
    stages = Stages.resuming(spark, output_folder(spark, output), tables)
    return _format_features(
        *_ingest_and_featurize(ArchivedDelivery(Archive(spark, tables)).lines, stages)
    )


def sentiment_vocabulary(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Return the feature job's vocabulary, read back from storage."""
    entries = _joined_vocabulary(Archive(spark, tables), output).entries
    return entries.withColumnsRenamed({"term": "token", "term_index": "token_index"})


def featurize_new_dump(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Vectorize the unrated comment dump with the feature job's saved vocabulary and count out-of-vocabulary tokens."""
    archive = Archive(spark, tables)
    vocabulary = _joined_vocabulary(archive, output)
    lines = ArchivedDelivery(archive, compressed=False).lines(COMMENTS)
    formatted = vocabulary.spell_out(
        featurize_comment_lines(
            lines, vocabulary, output_folder(spark, output, "vectors")
        )
    )
    unknown_count = (col("token_count") - vectors.total_count("vector")).alias(
        "unknown_count"
    )
    return formatted.select("line_id", "id", "token_count", unknown_count, "features")


def sql_token_projection(spark: SparkSession, tables: str) -> DataFrame:
    """Return each joined record's n-grams as a single string, using Spark SQL on a temporary view."""
    records = load_accepted_rows(Archive(spark, tables), JOINED)
    register_functions(spark, "sanitize", "join_ngrams")
    view_name = f"joined_{uuid.uuid4().hex}"
    records.createTempView(view_name)
    try:
        return spark.sql(
            f"SELECT id, labeldjt, join_ngrams(sanitize(body)) AS body FROM {view_name}"
        )
    finally:
        spark.catalog.dropTempView(view_name)


def _ingest_and_featurize(
    line_source: LineSource, stages: Stages
) -> tuple[DataFrame, Vocabulary]:
    if stages.due("rated_csv"):
        ratings, comments, submissions = load_delivery(line_source, stages)
        export_csv(
            repartition_if_small(
                join_by_link(ratings, comments, submissions), source=comments
            ),
            stages.path("rated_csv"),
        )
    job = FeatureJob(stages)
    records = job.records(
        lambda file_kind: file_kind.read(stages.spark, stages.path("rated_csv"))
    )
    vocabulary = job.vocabulary(records)
    return job.features(records, vocabulary), vocabulary


def _joined_vocabulary(archive: Archive, output: str | None) -> Vocabulary:
    job = FeatureJob(Stages(archive.spark, output_folder(archive.spark, output)))
    return job.vocabulary(job.records(ArchivedDelivery(archive).lines))


def _tokenize_records(records: DataFrame) -> DataFrame:
    return records.select(
        "id",
        MAIN_TARGET,
        coalesce_to_empty_array(ngrams.tokens("parsed")).alias("tokens"),
    )


def _format_features(features: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    return vocabulary.spell_out(features).select(
        "id", MAIN_TARGET, _token_count(), "features", *TASKS
    )


def _token_count() -> Column:
    return size("tokens").cast("bigint").alias("token_count")
