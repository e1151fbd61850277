"""Base classes and shared configuration for streaming jobs."""

from abc import ABC, abstractmethod
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from phrasemill.operators.partitioning import cores
from phrasemill.storage import files

# State is never evicted, so use RocksDB to keep it off the heap. Session settings override these defaults.
ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


class StreamJob(ABC):
    """A streaming job that stores its output and checkpoint in one folder.

    A job recreated with the same folder resumes from its checkpoint without losing or double-counting rows. No job
    uses a watermark, so late data is always processed.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    @abstractmethod
    def writer(self, *streams: DataFrame) -> DataStreamWriter:
        """Build the stream writer that defines the job's transformation and sink."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output written so far."""

    def start(self, *streams: DataFrame, **trigger: str | bool) -> StreamingQuery:
        """Start the job; ``trigger`` takes the arguments of ``DataStreamWriter.trigger``."""
        writer = self.writer(*streams).option(
            "checkpointLocation", f"{self.folder}/checkpoint"
        )
        # Each shuffle partition has its own state store, and small ones are not coalesced.
        with _temporary_conf_defaults(
            self.spark,
            {
                **ROCKSDB_STATE_SETTINGS,
                "spark.sql.shuffle.partitions": str(cores(self.spark)),
            },
        ):
            return (writer.trigger(**trigger) if trigger else writer).start()

    def run(self, *streams: DataFrame, follow: bool = False) -> DataFrame:
        """Process all available data in micro-batches and return the result. With ``follow``, run until stopped."""
        query = (
            self.start(*streams) if follow else self.start(*streams, availableNow=True)
        )
        query.awaitTermination()
        return self.result()


class AppendingJob(StreamJob):
    """A job that appends rows of ``SCHEMA`` to ``folder/rows`` through Spark's exactly-once file sink."""

    SCHEMA: StructType | str

    @abstractmethod
    def rows(self, *streams: DataFrame) -> DataFrame:
        """Return the stream of rows to append."""

    def writer(self, *streams: DataFrame) -> DataStreamWriter:
        return (
            self.rows(*streams)
            .writeStream.format("parquet")
            .option("path", f"{self.folder}/rows")
        )

    def result(self) -> DataFrame:
        existing_paths = [
            path for path in [f"{self.folder}/rows"] if files.exists(self.spark, path)
        ]
        return self.spark.read.schema(self.SCHEMA).parquet(*existing_paths)


@contextmanager
def _temporary_conf_defaults(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply defaults for unset config keys within a block. A streaming query keeps the config it started with."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    try:
        for key in unset_keys:
            spark.conf.set(key, settings[key])
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
