"""Write pages to WARC files (ISO 28500) and read WARC records in parallel, tolerating corrupt data.

Executors open the files through PyArrow, so the folder must be on a file system it supports, such as a shared mount,
HDFS or S3.
"""

import gzip
import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    explode,
    format_string,
    greatest,
    lit,
    md5,
    regexp_replace,
    sequence,
    substring,
    translate,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from phrasemill.llm.tasks import CHUNK_BYTES, map_batches
from phrasemill.operators.partitioning import shuffle_partitions
from phrasemill.storage import files
from phrasemill.storage.scratch import materialize

# The conventional WARC file size, and the size of the input split that a task reads.
FILE_BYTES = 2**30
SPLIT_BYTES = 64 * 2**20

RECORD_SCHEMA = (
    "file string, offset bigint, stored binary, record_id string, target_uri string"
)

_GZIP_MAGIC = b"\x1f\x8b\x08"
_VERSION_PATTERN = re.compile(rb"WARC/1\.\d\r\n")
_END_OF_BLOCK = b"\r\n\r\n"

# Enough compressed bytes to decode the first line of a gzip member.
_PROBE_BYTES = 1024


def write_warc(
    pages: DataFrame,
    folder: str,
    fetched_at: datetime,
    file_bytes: int = FILE_BYTES,
    id_column: str = "page_id",
    url_column: str = "url",
    content_column: str = "html",
) -> DataFrame:
    """Write one ``resource`` record per row to a new ``folder``; return each ``file``, its ``records`` and ``bytes``.

    Each record is a separate gzip member. A null URL is written as ``about:blank`` and null content as empty.
    The record id is derived from the id, URL and content columns, so duplicate rows produce identical records. Other
    columns are ignored, and empty input produces an empty folder.
    """
    spark = pages.sparkSession
    if files.exists(spark, folder):
        raise FileExistsError(folder)
    files.make_folder(spark, folder)
    folder_uri = files.qualify_path(spark, folder)

    input_df = pages.select(id_column, url_column, content_column).toDF(
        "id", "url", "body"
    )
    body = coalesce(col("body").cast("binary"), lit(b""))
    record_hash = md5(concat_ws(" ", "id", "url", xxhash64(body)))
    header = format_string(
        "WARC/1.1\r\nWARC-Type: resource\r\nWARC-Record-ID: <urn:uuid:%s>\r\nWARC-Date: %s\r\nWARC-Target-URI: %s\r\n"
        "Content-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n",
        regexp_replace(
            record_hash, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "$1-$2-3$3-8$4-$5"
        ),
        lit(fetched_at.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")),
        translate(coalesce("url", lit("about:blank")), "\r\n", ""),
        F.length(body),
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = resolve_filesystem(folder_uri)
        members = (
            gzip.compress(record.as_py(), 1, mtime=0)
            for batch in batches
            for record in batch["record"]
        )
        for file_idx, first_member in enumerate(members):
            # Each task attempt writes its own temp file and renames it to the same target, so retries are idempotent.
            file_name = (
                f"part-{TaskContext.get().partitionId():05d}-{file_idx:03d}.warc.gz"
            )
            temp_name = f"_{uuid.uuid4().hex}"
            with fs.open_output_stream(
                f"{root}/{temp_name}", buffer_size=CHUNK_BYTES
            ) as stream:
                num_records = bytes_written = 0
                for member in chain([first_member], members):
                    num_records, bytes_written = (
                        num_records + 1,
                        bytes_written + stream.write(member),
                    )
                    if bytes_written >= file_bytes:
                        break
            fs.move(f"{root}/{temp_name}", f"{root}/{file_name}")
            yield pa.record_batch(
                {
                    "file": [file_name],
                    "records": [num_records],
                    "bytes": [bytes_written],
                }
            )

    record = concat(header.cast("binary"), body, lit(_END_OF_BLOCK)).alias("record")
    sorted_df = (
        input_df.select("id", record)
        .sortWithinPartitions("id", "record")
        .select("record")
    )
    return materialize(
        map_batches(
            sorted_df, write_partition, "file string, records bigint, bytes bigint"
        ),
        "warc-files",
    )


def read_records(
    spark: SparkSession, folder: str, split_bytes: int = SPLIT_BYTES
) -> DataFrame:
    """Read the ``.warc`` and ``.warc.gz`` files under ``folder`` into one row per record.

    The columns are ``file`` (relative to the folder), ``offset``, ``stored`` (the raw bytes), ``record_id`` and
    ``target_uri``. A record extends from its version line, or the gzip member that starts with one, to the next record.
    Declared lengths are ignored, so corruption affects only one record, and every byte of a file belongs to exactly
    one. Unreadable headers are null. An empty file has no records. A WARC file embedded in an uncompressed file is read
    as additional records.
    """
    folder_uri = files.qualify_path(spark, folder)
    reader = spark.read.format("binaryFile").options(
        recursiveFileLookup=True, pathGlobFilter="*.{warc,warc.gz}"
    )
    splits_df = reader.load(folder).select(
        substring("path", len(folder_uri) + 2, 2**16).alias("file"),
        explode(
            sequence(lit(0), greatest(col("length") - 1, lit(0)), lit(split_bytes))
        ).alias("start"),
    )
    record_type = pa.struct(to_arrow_schema(StructType.fromDDL(RECORD_SCHEMA)))

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = resolve_filesystem(folder_uri)
        for split in chain.from_iterable(batch.to_pylist() for batch in batches):
            file, start = split["file"], split["start"]
            with fs.open_input_file(f"{root}/{file}") as source:
                for records in _read_split_records(
                    source, start, start + split_bytes, file.endswith(".gz")
                ):
                    rows = [
                        (file, offset, raw_record, *_parse_headers(raw_record))
                        for offset, raw_record in records
                    ]
                    yield pa.RecordBatch.from_struct_array(pa.array(rows, record_type))

    return map_batches(
        splits_df.repartition(shuffle_partitions(spark)), read_partition, RECORD_SCHEMA
    )


def resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop URI to a PyArrow file system and path."""
    return FileSystem.from_uri(quote(uri.replace("s3a://", "s3://", 1), safe=":/@"))


def _read_split_records(
    source: pa.NativeFile, start: int, end: int, compressed: bool
) -> Iterator[list[tuple[int, bytes]]]:
    """Yield the offsets and raw bytes of the records that start in ``[start, end)``, one list per chunk."""
    file_size = source.size()
    record_start = 0 if start == 0 else None
    for chunk_start in range(start, file_size + 1, CHUNK_BYTES):
        records = []
        offsets = _find_record_offsets(
            source,
            max(chunk_start, 1),
            min(chunk_start + CHUNK_BYTES, file_size),
            compressed,
        )
        for offset in chain(
            offsets, [file_size] * (file_size < chunk_start + CHUNK_BYTES)
        ):
            if record_start is not None:
                records.append(
                    (record_start, source.read_at(offset - record_start, record_start))
                )
            record_start = offset if offset < end else None
        yield records
        if record_start is None and chunk_start + CHUNK_BYTES >= end:
            return


def _find_record_offsets(
    source: pa.NativeFile, start: int, end: int, compressed: bool
) -> Iterator[int]:
    read_offset = max(start - len(_END_OF_BLOCK), 0)
    data = source.read_at(end - read_offset + _PROBE_BYTES, read_offset)
    marker = _GZIP_MAGIC if compressed else b"WARC/"
    pos = data.find(marker, start - read_offset)
    while 0 <= pos < end - read_offset:
        is_candidate = compressed or data.endswith(_END_OF_BLOCK, 0, pos)
        if is_candidate and _VERSION_PATTERN.match(
            _read_record_prefix(data[pos : pos + _PROBE_BYTES], 16)
        ):
            yield read_offset + pos
        pos = data.find(marker, pos + 1)


def _read_record_prefix(raw_record: bytes, length: int) -> bytes:
    """Return up to ``length`` uncompressed bytes from the start of a record, or empty bytes if decompression fails."""
    if not raw_record.startswith(_GZIP_MAGIC):
        return raw_record[:length]
    try:
        return zlib.decompressobj(wbits=31).decompress(raw_record, length)
    except zlib.error:
        return b""


def _parse_headers(raw_record: bytes) -> list[str | None]:
    # Stop decompressing soon after the headers, so they stay readable if the rest of the record is corrupt.
    header, length = b"", 256
    while _END_OF_BLOCK not in header and len(
        prefix := _read_record_prefix(raw_record, length)
    ) > len(header):
        header, length = prefix, 2 * length
    header = header.partition(_END_OF_BLOCK)[0]
    matches = (
        re.search(rb"(?im)^WARC-%b:[ \t]*([^\r\n]*)" % name, header)
        for name in (b"Record-ID", b"Target-URI")
    )
    return [match and match[1].decode(errors="replace") for match in matches]
