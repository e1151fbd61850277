"""Audit replicas of a WARC collection with Merkle trees.

Each file has its own tree, whose leaves are the SHA-256 digests of the stored record bytes. Each node directly above
the leaves hashes the offsets and digests of the records that start in one byte range. Each higher node hashes a fixed
number of adjacent ranges, in order, up to the file's root. Replicas are hashed independently at their own storage
locations. An audit then compares the roots and descends only into subtrees whose digests differ.
"""

from dataclasses import dataclass
from itertools import count
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_sort,
    coalesce,
    col,
    collect_set,
    concat_ws,
    length,
    lit,
    lower,
    sha2,
    struct,
    transform,
    unhex,
    when,
)

from phrasemill.storage import files
from phrasemill.storage.scratch import ScratchTables, materialize
from phrasemill.storage.versions import VersionedFolder

RANGE_BYTES = 2**18
FAN_OUT = 64

_NODE_SCHEMA = "file string, offset bigint, digest binary"
_LEAF_SCHEMA = f"{_NODE_SCHEMA}, length bigint, record_id string, target_uri string"


@dataclass(frozen=True)
class MerkleForest:
    """The persisted Merkle trees of one replica. Level 0 holds the leaves; level ``height`` holds one root per file."""

    spark: SparkSession
    path: str
    height: int
    range_bytes: int
    fan_out: int

    @classmethod
    def build(
        cls,
        records: DataFrame,
        base_dir: str,
        range_bytes: int = RANGE_BYTES,
        fan_out: int = FAN_OUT,
    ) -> Self:
        """Hash the rows from :func:`phrasemill.llm.warc.read_records` and write the trees to ``base_dir``.

        Null bytes are treated as empty, and rows with a null file or offset are dropped. Duplicate rows count once.
        Extra columns are ignored, and empty input produces no trees.
        """
        if range_bytes < 1 or fan_out < 2:
            raise ValueError("a range needs a byte, and a node two children")
        spark = records.sparkSession
        stored_bytes = coalesce("stored", lit(b""))
        leaves = records.dropna(subset=["file", "offset"]).select(
            "file",
            col("offset").cast("bigint"),
            unhex(sha2(stored_bytes, 256)).alias("digest"),
            length(stored_bytes).cast("bigint").alias("length"),
            "record_id",
            "target_uri",
        )
        with VersionedFolder(spark, base_dir).new_version(
            range_bytes=range_bytes, fan_out=fan_out
        ) as path:
            leaves.write.parquet(f"{path}/level-0")
            max_offset = (
                _read_level(spark, path, 0).agg(F.max("offset")).first()[0] or 0
            )
            for level in count(1):
                span = range_bytes * fan_out ** (level - 1)
                _build_parent_level(
                    _read_level(spark, path, level - 1), span
                ).write.parquet(f"{path}/level-{level}")
                if span > max_offset:
                    return cls(spark, path, level, range_bytes, fan_out)

    @classmethod
    def load(cls, spark: SparkSession, base_dir: str) -> Self:
        version = VersionedFolder(spark, base_dir).current()
        return cls(
            spark,
            version.path,
            len(files.list_names(spark, version.path, "level-*")) - 1,
            **version.properties,
        )

    def roots(self) -> DataFrame:
        return self.level(self.height).select(
            "file", lower(F.hex("digest")).alias("root")
        )

    def level(self, level: int) -> DataFrame:
        """Return ``file``, start ``offset`` and ``digest`` for a level's nodes. Above the roots, each has one child."""
        if level > self.height:
            return _build_parent_level(self.level(level - 1), self.span(level))
        return _read_level(self.spark, self.path, level)

    def span(self, level: int) -> int:
        return self.range_bytes * self.fan_out ** (level - 1)


def audit_replica(original: MerkleForest, replica: MerkleForest) -> DataFrame:
    """Return one row per ``file`` and ``offset`` where the records differ. Identical replicas produce no rows.

    ``finding`` is ``changed``, ``missing`` (from the replica) or ``extra``. Records shifted by inserted or deleted
    bytes are reported as missing at the old offset and extra at the new one. The other columns are ``record_id``,
    ``target_uri`` and each side's ``length`` and ``digest``.
    """
    if (original.range_bytes, original.fan_out) != (
        replica.range_bytes,
        replica.fan_out,
    ):
        raise ValueError("the trees were built with different ranges")
    key_cols = ["file", "offset"]
    trees = {"original": original, "replica": replica}
    with ScratchTables(original.spark, "fixity") as scratch:
        mismatches = None
        for level in range(max(original.height, replica.height), -1, -1):
            side_dfs = (
                tree.level(level).withColumn("side", lit(side))
                for side, tree in trees.items()
            )
            nodes = DataFrame.unionByName(*side_dfs)
            if mismatches is not None:
                nodes = nodes.withColumn(
                    "parent", col("offset") - col("offset") % original.span(level + 1)
                )
                parents = scratch.materialize(
                    mismatches.select("file", col("offset").alias("parent"))
                )
                nodes = nodes.join(parents, ["file", "parent"], "left_semi")
            details = struct(
                *(
                    name
                    for name in original.level(level).columns
                    if name not in key_cols
                )
            )
            side_aggs = (
                F.min(when(col("side") == side, details)).alias(side) for side in trees
            )
            mismatches = (
                nodes.groupBy(key_cols)
                .agg(*side_aggs)
                .filter("NOT original.digest <=> replica.digest")
            )
        findings = mismatches.selectExpr(
            *key_cols,
            "CASE WHEN replica IS NULL THEN 'missing' WHEN original IS NULL THEN 'extra' ELSE 'changed' END AS finding",
            *(
                f"coalesce(original.{name}, replica.{name}) AS {name}"
                for name in ("record_id", "target_uri")
            ),
            *(f"{side}.length AS {side}_length" for side in trees),
            *(f"lower(hex({side}.digest)) AS {side}_digest" for side in trees),
        )
        return materialize(findings, "fixity-findings")


def _build_parent_level(nodes: DataFrame, span: int) -> DataFrame:
    # collect_set deduplicates rows before the shuffle, so a node's child count is bounded by its byte range.
    children = array_sort(
        collect_set(struct("offset", F.hex("digest").alias("digest")))
    )
    hash_input = array_join(
        transform(children, lambda node: concat_ws(":", node.offset, node.digest)), " "
    )
    ranges = nodes.groupBy(
        "file", (col("offset") - col("offset") % span).alias("start")
    )
    return ranges.agg(unhex(sha2(hash_input, 256)).alias("digest")).withColumnRenamed(
        "start", "offset"
    )


def _read_level(spark: SparkSession, path: str, level: int) -> DataFrame:
    return spark.read.schema(_NODE_SCHEMA if level else _LEAF_SCHEMA).parquet(
        f"{path}/level-{level}"
    )
