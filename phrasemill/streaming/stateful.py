"""Streaming jobs that maintain state across micro-batches."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, max_by, struct
from pyspark.sql.streaming import DataStreamWriter

from phrasemill.concurrency import run_concurrently
from phrasemill.functions.labels import MAIN_TARGET, flags
from phrasemill.functions.posts import utc_day
from phrasemill.functions.text import parsed_text
from phrasemill.operators.ranking import top_per_group
from phrasemill.operators.skew import join_pairs
from phrasemill.operators.term_count_store import TermCountStore
from phrasemill.operators.tokenize import explode_ngrams
from phrasemill.operators.vocabulary import Vocabulary
from phrasemill.storage.tables import (
    KeyedTable,
    LayeredTable,
    PartitionedTable,
    stacked,
)
from phrasemill.streaming.job import StreamJob


class JoinRatings(StreamJob):
    """Join each rating to every fetch of its comment and append the pairs, regardless of arrival order or delay.

    Rows can never be evicted, so both sides are stored in tables rather than in the state store. Each batch is joined
    to the stored rows of the other side, using a skew join that splits the current hot keys. All tables are partitioned
    by batch, so a replayed batch overwrites its previous output.
    """

    _FETCHES = "id string, retrieved_on bigint, body string"
    _RATINGS = f"id string, {MAIN_TARGET} int"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._fetches, self._ratings, self._pairs = (
            PartitionedTable(spark, f"{folder}/{name}", "batch_no")
            for name in ("fetches", "ratings", "rows")
        )

    def writer(self, ratings: DataFrame, comments: DataFrame) -> DataStreamWriter:
        fetches = comments.select(
            "id", "retrieved_on", "body", lit(False).alias("is_rating")
        )
        labels = ratings.select(
            col("input_id").alias("id"), MAIN_TARGET, lit(True).alias("is_rating")
        )
        return fetches.unionByName(
            labels, allowMissingColumns=True
        ).writeStream.foreachBatch(self._write_batch)

    def result(self) -> DataFrame:
        return self._pairs.read(
            f"{self._FETCHES}, {MAIN_TARGET} int, positive boolean, negative boolean"
        )

    def _write_batch(self, batch: DataFrame, batch_no: int) -> None:
        new_rows = batch.withColumn("batch_no", lit(batch_no))
        current_partition = str(batch_no)
        run_concurrently(
            self.spark,
            lambda: self._fetches.write(
                new_rows.filter("NOT is_rating").drop("is_rating", MAIN_TARGET)
            ),
            lambda: self._ratings.write(
                new_rows.filter("is_rating").select("id", MAIN_TARGET, "batch_no")
            ),
        )
        new_fetches = self._fetches.read(
            self._FETCHES, lambda name: name == current_partition
        )
        old_fetches = self._fetches.read(
            self._FETCHES, lambda name: name != current_partition
        )
        new_ratings = self._ratings.read(
            self._RATINGS, lambda name: name == current_partition
        )
        pairs = join_pairs(old_fetches, new_ratings, "id")
        pairs = pairs.unionByName(
            join_pairs(self._ratings.read(self._RATINGS), new_fetches, "id")
        )
        self._pairs.write(pairs.withColumns({**flags(), "batch_no": lit(batch_no)}))


class LatestComments(StreamJob):
    """Deduplicate comments, keeping a cleaned row from the latest fetch and counting the rows seen per comment.

    No state store is used. Each batch is appended exactly once as a table layer, and the layers are merged on read.
    """

    SCHEMA = (
        "id string, retrieved_on bigint, score bigint, parsed string, rows_seen bigint"
    )

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.table = LayeredTable(
            spark, f"{folder}/rows", lambda layers: _get_latest_fetches(stacked(layers))
        )

    def writer(self, comments: DataFrame) -> DataStreamWriter:
        parsed = parsed_text("body").alias("parsed")
        rows_seen = lit(1).alias("rows_seen")
        return comments.select(
            "id", "retrieved_on", "score", parsed, rows_seen
        ).writeStream.foreachBatch(self._upsert)

    def result(self) -> DataFrame:
        return (
            self.table.read()
            if self.table.exists()
            else self.spark.read.schema(self.SCHEMA).parquet()
        )

    def _upsert(self, batch: DataFrame, batch_no: int) -> None:
        self.table.retire()
        if batch_no > self.table.last_batch():
            self.table.add(_get_latest_fetches(batch), batch_no)


def _get_latest_fetches(fetches: DataFrame) -> DataFrame:
    latest_fetch = max_by(
        struct("retrieved_on", "score", "parsed"), "retrieved_on"
    ).alias("newest")
    per_comment = fetches.groupBy("id").agg(
        latest_fetch, F.sum("rows_seen").alias("rows_seen")
    )
    return per_comment.select("id", "newest.*", "rows_seen")


class RunningVocabulary(StreamJob):
    """Maintain running counts of all terms, so that an up-to-date vocabulary can be fitted at any time.

    Most terms occur only once. Looking each up in the state store would cost more than the rest of the job combined,
    so batches are merged into a :class:`TermCountStore` instead, using the batch number to count each exactly once.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._store = TermCountStore(spark, f"{folder}/counts")

    def writer(self, comments: DataFrame) -> DataStreamWriter:
        return comments.select("body").writeStream.foreachBatch(self._merge_batch)

    def result(self) -> DataFrame:
        return self._store.counts()

    def vocabulary(self) -> Vocabulary:
        """Fit and save a vocabulary from the current term counts."""
        return Vocabulary.fit(self.result(), f"{self.folder}/vocabulary")

    def _merge_batch(self, batch: DataFrame, batch_no: int) -> None:
        self._store.retire()
        self._store.merge_batch(batch, batch_no)


class DailyTopBigrams(StreamJob):
    """Maintain the most frequent bigrams per day. A late comment updates the results for the day it was posted.

    A running count in Spark's state store emits the totals changed by each batch. Upserting totals makes batch replays
    idempotent.
    """

    SCHEMA = "utc_day date, place int, bigram string, occurrences bigint"
    PLACES = 10

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.table = KeyedTable(spark, f"{folder}/rows", ["utc_day", "place"])

    def writer(self, comments: DataFrame) -> DataStreamWriter:
        bigrams = explode_ngrams(
            comments.select(utc_day(), "body"), sizes=[2]
        ).withColumnRenamed("ngram", "bigram")
        totals = bigrams.groupBy("utc_day", "bigram").agg(
            count("*").alias("occurrences")
        )
        return totals.writeStream.outputMode("update").foreachBatch(
            lambda batch, _: self._upsert(batch)
        )

    def result(self) -> DataFrame:
        return (
            self.table.read()
            if self.table.exists()
            else self.spark.read.schema(self.SCHEMA).parquet()
        )

    def _upsert(self, updated_counts: DataFrame) -> None:
        self.table.retire()
        # Counts only increase, so a day's new top N must come from its previous top N or the top N updated counts.
        top_updates = self._leaders(updated_counts).withColumn("touched", lit(True))
        candidates = (
            top_updates.unionByName(self.result(), allowMissingColumns=True)
            .withColumn("touched", F.max("touched").over(Window.partitionBy("utc_day")))
            .filter("touched")
            .groupBy("utc_day", "bigram")
            .agg(F.max("occurrences").alias("occurrences"))
        )
        self.table.upsert(self._leaders(candidates))

    def _leaders(self, counts: DataFrame) -> DataFrame:
        top_bigrams = top_per_group(
            counts, ["utc_day"], "occurrences", "bigram", self.PLACES
        )
        return top_bigrams.select("utc_day", "place", "bigram", "occurrences")
