"""Persist the counts of all terms, including rare ones, so a vocabulary can be refitted without rereading old texts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from phrasemill.operators.counting import count_parsed_terms
from phrasemill.operators.partitioning import repartition_if_large
from phrasemill.operators.skew import join_lookup
from phrasemill.operators.tokenize import with_parsed
from phrasemill.storage.scratch import ScratchTables
from phrasemill.storage.tables import LayeredTable, stacked

# A row holds either a term's counts or the name of a merged file, so that both are committed atomically.
_COUNT_SCHEMA = "term string, occurrences bigint, documents bigint, file_name string"


class TermCountStore(LayeredTable):
    """Layered table of term counts. Each merge appends its counts and source file names without rereading old texts."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, _sum_layers)
        self._spark = spark

    def counts(self) -> DataFrame:
        """Return each ``term`` with its total ``occurrences`` and ``documents`` across all merged files."""
        return self._rows().filter("term IS NOT NULL").drop("file_name")

    def merged_files(self) -> DataFrame:
        return self._rows().filter("file_name IS NOT NULL").select("file_name")

    def merge(self, comments: DataFrame) -> None:
        """Add the term counts of each ``body``, skipping rows whose ``file_name`` has already been merged."""
        new_comments = comments.select("file_name", "body")
        with ScratchTables(self._spark, "merged-files") as scratch:
            if self.exists():
                merged_files = scratch.materialize(
                    self.merged_files().withColumn("merged", lit(True))
                )
                new_comments = join_lookup(
                    new_comments, merged_files, "file_name", "left"
                ).filter("merged IS NULL")
            file_names = new_comments.select("file_name").distinct()
            counts = count_parsed_terms(
                with_parsed(repartition_if_large(new_comments.select("body")))
            )
            self.add(counts.unionByName(file_names, allowMissingColumns=True))

    def merge_batch(self, comments: DataFrame, batch_id: int) -> None:
        """Add the term counts of a streaming micro-batch, unless it has already been merged."""
        if batch_id > self.last_batch():
            counts = count_parsed_terms(with_parsed(comments))
            self.add(counts.withColumn("file_name", lit(None).cast("string")), batch_id)

    def _rows(self) -> DataFrame:
        return (
            self.read()
            if self.exists()
            else self._spark.read.schema(_COUNT_SCHEMA).parquet()
        )


def _sum_layers(layers: list[DataFrame]) -> DataFrame:
    sums = (F.sum(name).alias(name) for name in ("occurrences", "documents"))
    # Terms are unique within a layer, so map-side aggregation would buffer a whole file split without reducing it.
    return (
        repartition_if_large(stacked(layers), "term", "file_name")
        .groupBy("term", "file_name")
        .agg(*sums)
    )
