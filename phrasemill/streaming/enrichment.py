"""Stateless streaming jobs that process each incoming comment independently.

A job's reference data (titles, a vocabulary, models) is snapshotted into its folder on first start. A restart needs
only the folder, and reuses that snapshot even if different reference data is passed in.
"""

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat, lit, size
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from phrasemill.functions.posts import submission_id
from phrasemill.models.logistic import TextModels
from phrasemill.operators.joins import join_titles
from phrasemill.operators.partitioning import cached, fits_broadcast
from phrasemill.operators.tokenize import with_record, with_terms
from phrasemill.operators.vocabulary import Vocabulary
from phrasemill.sources.delivery import COMMENTS, LoadResult, with_storage_area
from phrasemill.sources.lines import with_line_numbers
from phrasemill.storage.tables import PartitionedTable, Table
from phrasemill.storage.versions import VersionedFolder
from phrasemill.streaming.job import AppendingJob, StreamJob


class SanitizeDumps(StreamJob):
    """Clean incoming comment dump lines, quarantining rejected lines in the same commit.

    Lines without a ``line_id`` are assigned their line number within the file. Each batch writes its own partitions,
    so a replayed batch overwrites its previous output.
    """

    _SCHEMA = """
        line_id bigint, file_name string, status string, line string, area string,
        id string, parsed string, unigrams string, bigrams string, trigrams string"""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._rows = PartitionedTable(spark, f"{folder}/rows", "batch_area")

    def writer(self, lines: DataFrame) -> DataStreamWriter:
        return lines.writeStream.foreachBatch(self._write_batch)

    def result(self) -> DataFrame:
        return LoadResult(self._rows.read(self._SCHEMA)).accepted()

    def quarantine(self) -> DataFrame:
        return LoadResult(
            self._rows.read(self._SCHEMA, lambda name: name.endswith("quarantine"))
        ).quarantine()

    def _write_batch(self, batch: DataFrame, batch_no: int) -> None:
        lines = batch if "line_id" in batch.columns else with_line_numbers(batch)
        validated = COMMENTS.check(lines).select(
            "line_id", "file_name", "status", "line", "id", "body"
        )
        cleaned = with_storage_area(with_record(validated).drop("body"))
        self._rows.write(
            cleaned.withColumn("batch_area", concat(lit(f"{batch_no}-"), "area"))
        )


class AttachTitles(StreamJob):
    """Join incoming comments to their submission titles, writing matches to ``matched`` and the rest to ``unmatched``.

    ``titles`` has one row per ``submission_id``. Both tables are partitioned by batch, so a replayed batch overwrites
    its previous output.
    """

    def __init__(
        self, spark: SparkSession, folder: str, titles: DataFrame | None = None
    ):
        super().__init__(spark, folder)
        snapshot = Table(spark, f"{folder}/titles")
        self._titles = (
            snapshot.read()
            if titles is None or snapshot.exists()
            else snapshot.write(titles)
        )
        self._matched = PartitionedTable(spark, f"{folder}/matched", "batch_no")
        self._unmatched = PartitionedTable(spark, f"{folder}/unmatched", "batch_no")

    def writer(self, comments: DataFrame) -> DataStreamWriter:
        return comments.select(
            "id", "retrieved_on", "link_id"
        ).writeStream.foreachBatch(self._write_batch)

    def result(self) -> DataFrame:
        return self._matched.read(
            "id string, retrieved_on bigint, submission_id string, title string"
        )

    def unmatched(self) -> DataFrame:
        return self._unmatched.read(
            "id string, retrieved_on bigint, submission_id string"
        )

    def _write_batch(self, batch: DataFrame, batch_no: int) -> None:
        titles = self._titles.withColumn("found", lit(True))
        if not fits_broadcast(titles):
            # A batch references few submissions, so prefilter with a semi join to avoid shuffling all titles.
            titles = titles.join(
                batch.select(submission_id()).distinct(), "submission_id", "left_semi"
            )
        joined = (
            join_titles(batch, titles, "left")
            .drop("link_id")
            .withColumn("batch_no", lit(batch_no))
        )
        with cached(joined):
            self._matched.write(joined.filter("found").drop("found"))
            self._unmatched.write(joined.filter("found IS NULL").drop("found", "title"))


class Featurize(AppendingJob):
    """Append a term count vector for each incoming comment, using a fixed vocabulary."""

    SCHEMA = (
        StructType()
        .add("id", "string")
        .add("retrieved_on", "long")
        .add("term_count", "integer")
        .add("vector", VectorUDT())
    )

    def __init__(
        self, spark: SparkSession, folder: str, vocabulary: Vocabulary | None = None
    ):
        super().__init__(spark, folder)
        snapshot_path = f"{folder}/vocabulary"
        if vocabulary and not VersionedFolder(spark, snapshot_path).exists():
            vocabulary.save(snapshot_path)
        self.vocabulary = Vocabulary.load(spark, snapshot_path)

    def rows(self, comments: DataFrame) -> DataFrame:
        vectorized = self.vocabulary.vectorize(with_terms(comments))
        return vectorized.select(
            "id", "retrieved_on", size("terms").alias("term_count"), "vector"
        )


class ScoreComments(AppendingJob):
    """Score each incoming comment with the positive and negative models and append the probabilities."""

    SCHEMA = "id string, retrieved_on bigint, p_positive double, p_negative double"

    def __init__(
        self, spark: SparkSession, folder: str, models: TextModels | None = None
    ):
        super().__init__(spark, folder)
        snapshot_path = f"{folder}/models"
        if models and not VersionedFolder(spark, snapshot_path).exists():
            models.save(snapshot_path)
        self.models = TextModels.load(spark, snapshot_path)

    def rows(self, comments: DataFrame) -> DataFrame:
        return self.models.with_scores(
            comments.select("id", "retrieved_on", "body")
        ).drop("body")
