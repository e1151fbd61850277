"""Versioned Parquet tables, written by full overwrite, partition overwrite or incremental layers."""

from collections.abc import Callable, Sequence
from functools import reduce
from posixpath import basename
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from phrasemill.operators.key_filter import prefilter_by_keys, anti_join_with_prefilter
from phrasemill.operators.ranking import latest_rows
from phrasemill.storage import files
from phrasemill.storage.versions import Version, VersionedFolder

# A layer is compacted with all newer layers once their total size exceeds this multiple of its own.
COMPACTION_RATIO = 2.5


class Table(VersionedFolder):
    """A table that is fully overwritten on each write."""

    def write(
        self, rows: DataFrame, partition_by: Sequence[str] = (), **properties: Any
    ) -> DataFrame:
        """Overwrite the table and read it back. ``properties`` are stored in the version's commit marker."""
        with self.new_version(schema=rows.schema.jsonValue(), **properties) as path:
            rows.write.partitionBy(*partition_by).parquet(path)
        return self.spark.read.schema(rows.schema).parquet(path)

    def read(self, version: Version | None = None) -> DataFrame:
        """Read the current version, or a given version from :meth:`history`."""
        version = version or self.current()
        return self.spark.read.schema(
            StructType.fromJson(version.properties["schema"])
        ).parquet(version.path)


class PartitionedTable:
    """A table partitioned by a column, such as month or batch number. Writes overwrite only the affected partitions."""

    def __init__(self, spark: SparkSession, folder: str, by: str):
        self._versions = VersionedFolder(spark, folder)
        self._by = by

    def write(self, rows: DataFrame) -> None:
        # Each commit marker lists all partitions, so readers only need the latest marker.
        partition_versions = self._versions.properties().get("holders", {})
        with self._versions.new_version(holders=partition_versions) as path:
            # Partition by a copy of the column so the original stays in the data files. This lets partitions from
            # different versions be read as one table.
            rows.withColumn("part", col(self._by)).write.partitionBy("part").parquet(
                path
            )
            for name in files.list_names(self._versions.spark, path, "part=*"):
                partition_versions[name.removeprefix("part=")] = basename(path)

    def parts(self) -> dict[str, str]:
        """Map each committed partition's name to the path of its latest data."""
        partition_versions = self._versions.properties().get("holders", {})
        return {
            name: f"{self._versions.folder}/{version}/part={name}"
            for name, version in partition_versions.items()
        }

    def read(
        self,
        schema: str,
        partition_filter: Callable[[str], bool] = lambda partition: True,
    ) -> DataFrame:
        """Read the ``schema`` columns from committed partitions matching ``partition_filter``; empty if none match."""
        paths = [
            path
            for partition, path in self.parts().items()
            if partition_filter(partition)
        ]
        return self._versions.spark.read.schema(schema).parquet(*paths)


class LayeredTable:
    """A table stored as incremental layers, which are passed to ``combine`` oldest first to produce its contents.

    Compaction is size-based: a layer is rewritten only when the newer layers together are much larger. Both the layer
    count and write amplification therefore grow logarithmically with the number of appends.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        combine: Callable[[list[DataFrame]], DataFrame],
    ):
        self._versions = VersionedFolder(spark, folder)
        self._combine = combine

    def exists(self) -> bool:
        return self._versions.exists()

    def last_batch(self) -> int:
        """Return the batch number of the last append, or -1 if there is none."""
        return self._versions.properties().get("batch_no", -1)

    def replace(self, rows: DataFrame) -> None:
        self._write(rows, {}, -1)

    def add(self, rows: DataFrame, batch_no: int = -1) -> None:
        """Append a layer atomically, then compact if needed."""
        layer_sizes = self._write(rows, self._sizes(), batch_no)
        newer_bytes = sum(layer_sizes.values())
        retained_sizes = {}
        for name, size in layer_sizes.items():
            newer_bytes -= size
            if newer_bytes > COMPACTION_RATIO * size:
                self._write(
                    self._combine(self.layers()[len(retained_sizes) :]),
                    retained_sizes,
                    batch_no,
                )
                return
            retained_sizes[name] = size

    def layers(self) -> list[DataFrame]:
        properties = self._versions.current().properties
        reader = self._versions.spark.read.schema(
            StructType.fromJson(properties["schema"])
        )
        return [
            reader.parquet(f"{self._versions.folder}/{name}")
            for name in properties["sizes"]
        ]

    def read(self) -> DataFrame:
        layers = self.layers()
        return self._combine(layers) if len(layers) > 1 else layers[0]

    def superseded(self) -> list[str]:
        """Return the version folders that are no longer referenced and can be deleted by a retention job."""
        return self._versions.superseded(self._sizes())

    def retire(self) -> None:
        """Delete the :meth:`superseded` folders written by this instance."""
        self._versions.retire(self._sizes())

    def _sizes(self) -> dict[str, int]:
        return self._versions.properties().get("sizes", {})

    def _write(
        self, rows: DataFrame, layer_sizes: dict[str, int], batch_no: int
    ) -> dict[str, int]:
        """Write a layer on top of those in ``layer_sizes``, updating it in place. Each marker lists all layers."""
        with self._versions.new_version(
            schema=rows.schema.jsonValue(), sizes=layer_sizes, batch_no=batch_no
        ) as path:
            rows.write.parquet(path)
            layer_sizes[basename(path)] = files.size(self._versions.spark, path)
        return layer_sizes


class KeyedTable(LayeredTable):
    """A merge-on-read table with one row per key. Upserts write only the changed rows. Keys must not be null."""

    def __init__(self, spark: SparkSession, folder: str, keys: Sequence[str]):
        super().__init__(spark, folder, self._overlay)
        self._keys = list(keys)

    def upsert(self, changes: DataFrame) -> None:
        """Insert or overwrite one row per key in ``changes``. The operation is atomic and idempotent."""
        self.add(changes)

    def lookup(self, lookup_keys: DataFrame) -> DataFrame:
        """Return the stored rows whose keys appear in ``lookup_keys``."""
        keys = lookup_keys.select(self._keys).distinct()
        candidates = self._overlay(
            [prefilter_by_keys(layer, keys, *self._keys) for layer in self.layers()]
        )
        return candidates.join(keys, self._keys, "left_semi")

    def _overlay(self, layers: list[DataFrame]) -> DataFrame:
        """Return the latest row for each key. Base-layer rows that cannot match any change are not shuffled."""
        base, *deltas = layers
        if not deltas:
            return base
        changes = stacked(
            [delta.withColumn("change_no", lit(i)) for i, delta in enumerate(deltas)]
        )
        unchanged = anti_join_with_prefilter(base, changes, *self._keys)
        if len(deltas) > 1:
            changes = latest_rows(changes, self._keys, by="change_no")
        return unchanged.unionByName(changes.drop("change_no")).select(base.columns)


def stacked(layers: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, layers)
