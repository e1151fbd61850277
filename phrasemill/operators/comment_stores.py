"""Incrementally updated stores of raw and cleaned comments."""

from abc import ABC, abstractmethod
from collections.abc import Collection, Iterator

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    length,
    lit,
    struct,
    when,
    zeroifnull,
)

from phrasemill.functions.ngrams import RECORD_FIELDS, item_count
from phrasemill.functions.posts import utc_month
from phrasemill.operators.joins import COMMENT_COLUMNS
from phrasemill.operators.partitioning import cores, repartition_if_small
from phrasemill.operators.ranking import latest_rows
from phrasemill.operators.tokenize import with_record
from phrasemill.storage.tables import KeyedTable, PartitionedTable

# About a minute of cleaning, which caps the work lost to an interruption unless a single month is larger.
BACKFILL_ROWS_PER_CORE = 250_000


class LatestFetchStore(ABC):
    """A store of the latest fetch of each comment. Merges are atomic and write only changed rows."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = KeyedTable(spark, path, ["id"])

    @abstractmethod
    def start(self, fetches: DataFrame) -> None:
        """Run the initial load from the archived comments."""

    @abstractmethod
    def merge(self, incoming: DataFrame) -> None:
        """Upsert the accepted records of a comment dump that are new, or newer than the stored fetch."""

    def exists(self) -> bool:
        return self._table.exists()

    def read(self) -> DataFrame:
        return self._table.read()

    def _newer_than_stored(
        self, incoming: DataFrame, *stored_columns: str
    ) -> DataFrame:
        """Return the latest incoming record per id if it is new or newer than the stored row.

        The stored row is attached as the struct ``stored``. Incoming records are deduplicated by fetch time, with ties
        going to the last one received; a null fetch time counts as oldest.
        """
        latest = latest_rows(incoming, by=struct("retrieved_on", "line_id")).drop(
            "line_id"
        )
        stored = self._table.lookup(incoming)
        stored_structs = stored.select(
            "id", struct("retrieved_on", *stored_columns).alias("stored")
        )
        is_newer = col("stored").isNull() | (
            col("retrieved_on") > col("stored.retrieved_on")
        )
        return latest.join(stored_structs, "id", "left").filter(is_newer)


class CommentStore(LatestFetchStore):
    """Raw comments. ``outcome`` is ``inserted`` or ``updated`` if a merge wrote the row, and ``kept`` otherwise."""

    def start(self, fetches: DataFrame) -> None:
        latest = latest_rows(fetches.select(*COMMENT_COLUMNS, "retrieved_on"))
        self._table.replace(latest.withColumn("outcome", lit("kept")))

    def merge(self, incoming: DataFrame) -> None:
        changes = self._newer_than_stored(
            incoming.select("line_id", *COMMENT_COLUMNS, "retrieved_on")
        )
        outcome = when(col("stored").isNull(), "inserted").otherwise("updated")
        self._table.upsert(changes.withColumn("outcome", outcome).drop("stored"))


class CleanedStore(LatestFetchStore):
    """Comment bodies and their cleaned text. Merges clean only new or changed bodies and flag them ``recleaned``."""

    def start(self, fetches: DataFrame) -> None:
        latest = latest_rows(fetches.select("id", "retrieved_on", "body"))
        self._table.replace(with_record(latest).withColumn("recleaned", lit(False)))

    def merge(self, incoming: DataFrame) -> None:
        bodies = incoming.select("line_id", "id", "retrieved_on", "body")
        changes = self._newer_than_stored(bodies, "body", *RECORD_FIELDS)
        needs_cleaning = col("stored").isNull() | ~col("body").eqNullSafe(
            col("stored.body")
        )
        cleaned = with_record(
            changes.withColumn("new_body", when(needs_cleaning, col("body"))),
            "new_body",
        )
        text_cols = (
            when(needs_cleaning, col(name)).otherwise(col("stored")[name]).alias(name)
            for name in RECORD_FIELDS
        )
        self._table.upsert(
            cleaned.select(
                "id",
                "retrieved_on",
                "body",
                *text_cols,
                needs_cleaning.alias("recleaned"),
            )
        )


class MonthlyStore:
    """Cleaned text for every fetch, partitioned by the month in which the comment was posted."""

    def __init__(
        self, spark: SparkSession, path: str, rows_per_pass: int | None = None
    ):
        self._table = PartitionedTable(spark, path, "utc_month")
        self._rows_per_pass = rows_per_pass or cores(spark) * BACKFILL_ROWS_PER_CORE

    def backfill(self, fetches: DataFrame, redo: Collection[str] = ()) -> list[str]:
        """Clean the months that are incomplete or listed in ``redo``, and return their partition values.

        Small months are batched together, and each batch is committed independently. Its ``created_utc`` range filter
        is pushed down to the scan, which skips most of an archive stored in fetch order.
        """
        completed = set(self._table.parts()) - set(redo)
        month_stats = fetches.groupBy(utc_month()).agg(
            count("*").alias("rows"),
            F.min("created_utc").alias("first"),
            F.max("created_utc").alias("last"),
        )
        pending = sorted(
            month for month in month_stats.collect() if month.utc_month not in completed
        )
        for batch in self._passes(pending):
            in_range = fetches.filter(
                col("created_utc").between(batch[0].first, batch[-1].last)
            )
            with_month = in_range.select(utc_month(), "id", "retrieved_on", "body")
            bodies = repartition_if_small(
                with_month.filter(
                    col("utc_month").isin([month.utc_month for month in batch])
                )
            )
            # The writer needs rows sorted by month; sorting before cleaning moves only a sixth of the bytes.
            self._table.write(
                with_record(bodies.sortWithinPartitions("utc_month")).drop("body")
            )
        return [month.utc_month for month in pending]

    def read(self) -> DataFrame:
        record_schema = ", ".join(f"{name} string" for name in RECORD_FIELDS)
        return self._table.read(
            f"utc_month string, id string, retrieved_on bigint, {record_schema}"
        )

    def summary(self) -> DataFrame:
        """Return row, character and n-gram counts for each stored month."""
        size_metrics = {
            "parsed_chars": length("parsed"),
            "unigram_count": item_count("unigrams"),
            "bigram_count": item_count("bigrams"),
            "trigram_count": item_count("trigrams"),
        }
        by_month = self.read().groupBy("utc_month")
        return by_month.agg(
            count("*").alias("row_count"),
            count_if(col("parsed").isNull()).alias("null_bodies"),
            count_if(col("parsed") == "").alias("empty_texts"),
            *(
                zeroifnull(F.sum(size)).alias(name)
                for name, size in size_metrics.items()
            ),
        )

    def _passes(self, months: list[Row]) -> Iterator[list[Row]]:
        batch, row_count = [], 0
        for month in months:
            if batch and row_count + month.rows > self._rows_per_pass:
                yield batch
                batch, row_count = [], 0
            batch.append(month)
            row_count += month.rows
        if batch:
            yield batch
