"""Helpers for directory listings and small marker files on any file system available to the Spark session."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def locate(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its file system scheme."""
    fs, hadoop_path = locate(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = locate(spark, path)
    return fs.exists(hadoop_path)


def make_folder(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = locate(spark, path)
    fs.mkdirs(hadoop_path)


def list_names(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the sorted names in a folder that match a glob pattern, or an empty list if the folder doesn't exist."""
    fs, hadoop_path = locate(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    glob_filter = getattr(spark._jvm, "org.apache.hadoop.fs.GlobFilter")(pattern)
    return sorted(
        status.getPath().getName() for status in fs.listStatus(hadoop_path, glob_filter)
    )


def size(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a folder."""
    fs, hadoop_path = locate(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def fingerprint(spark: SparkSession, path: str) -> str:
    """Return a string that changes when a file under ``path`` is added, removed or modified. Reads only metadata."""
    if not exists(spark, path):
        return ""
    listing = spark.read.format("binaryFile").load(path, recursiveFileLookup=True)
    return listing.selectExpr(
        "concat_ws(' ', count(*), bit_xor(xxhash64(path, length, modificationTime)))"
    ).first()[0]


def read_text(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = locate(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_text(spark: SparkSession, path: str, content: str) -> None:
    with created(spark, path) as stream:
        stream.write(content.encode())


@contextmanager
def created(spark: SparkSession, path: str) -> Iterator[JavaObject]:
    """Yield an output stream to a temporary file, which is renamed to ``path`` only if the block succeeds."""
    fs, hadoop_path = locate(spark, path)
    temp_path = hadoop_path.suffix(".draft")
    stream = fs.create(temp_path, False)
    try:
        yield stream
    finally:
        stream.close()
    if not fs.rename(temp_path, hadoop_path):
        raise OSError(f"could not create {path}")


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    fs, hadoop_path = locate(spark, path)
    if not fs.rename(hadoop_path, locate(spark, new_path)[1]):
        raise OSError(f"could not create {new_path}")


def can_chain(spark: SparkSession, path: str) -> bool:
    """Return whether the file system of ``path`` supports native file concatenation, as HDFS does."""
    fs, hadoop_path = locate(spark, path)
    return fs.hasPathCapability(hadoop_path, "fs.capability.paths.concat")


def join_parts(spark: SparkSession, path: str, parts: Sequence[str]) -> None:
    """Concatenate ``parts``, just written to the same folder by this run, into ``path`` and remove them.

    The file system must support native concatenation; see :func:`can_chain`.
    """
    fs, hadoop_path = locate(spark, path)
    sources = [locate(spark, part)[1] for part in parts]
    non_empty = [source for source in sources if fs.getFileStatus(source).getLen()]
    create_text(spark, path, "")
    if non_empty:
        jpaths = spark.sparkContext._gateway.new_array(
            getattr(spark._jvm, "org.apache.hadoop.fs.Path"), len(non_empty)
        )
        jpaths[:] = non_empty
        fs.concat(hadoop_path, jpaths)
    for source in sources:
        fs.delete(source, False)
