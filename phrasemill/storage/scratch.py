"""Scratch space in the shared folder named by ``spark.checkpoint.dir``, which outlives any executor."""

import os
import uuid
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from phrasemill.storage import files

LOCAL_SCRATCH_VARIABLE = "PHRASEMILL_LOCAL_SCRATCH"


def shared_root(spark: SparkSession) -> str:
    """Return the cluster's checkpoint folder.

    If none is configured, a local session falls back to ``PHRASEMILL_LOCAL_SCRATCH``, then to a warehouse subfolder.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return (
        os.environ.get(LOCAL_SCRATCH_VARIABLE)
        or f"{spark.conf.get('spark.sql.warehouse.dir')}/phrasemill-scratch"
    )


def new_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique, unused path in the scratch space."""
    return f"{shared_root(spark)}/{prefix}-{uuid.uuid4().hex}"


def output_folder(spark: SparkSession, output: str | None, *subfolders: str) -> str:
    """Build a job's output path under ``output``, or under a new scratch folder if none is given."""
    return "/".join([output or new_folder(spark, "output"), *subfolders])


def materialize(df: DataFrame, prefix: str) -> DataFrame:
    """Write ``df`` to a scratch table and read it back, computing it once and truncating its lineage."""
    return _write_and_read(df, new_folder(df.sparkSession, prefix))


class ScratchTables:
    """Temporary tables scoped to a ``with`` block. Their folder is deleted on exit."""

    def __init__(self, spark: SparkSession, prefix: str):
        self._spark = spark
        self._folder = new_folder(spark, prefix)
        self._paths: dict[DataFrame, str] = {}

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._remove(self._folder)

    def new_path(self) -> str:
        return f"{self._folder}/{uuid.uuid4().hex}"

    def materialize(self, df: DataFrame) -> DataFrame:
        path = self.new_path()
        materialized = _write_and_read(df, path)
        self._paths[materialized] = path
        return materialized

    def discard(self, df: DataFrame) -> None:
        """Delete a table returned by :meth:`materialize` before the block exits. Other DataFrames are ignored."""
        if df in self._paths:
            self._remove(self._paths.pop(df))

    def _remove(self, path: str) -> None:
        fs, hadoop_path = files.locate(self._spark, path)
        fs.delete(hadoop_path, True)


def _write_and_read(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
