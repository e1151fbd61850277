"""Split CSV files into records, allowing multi-line quoted fields. The output schema matches ``sources.lines``.

A record spans multiple lines only if its quoting is valid and it has the expected number of fields. Otherwise its first
line is emitted alone, to be rejected by validation, and parsing resumes at the next line. An unclosed quote therefore
invalidates only one line.

Spark's multi-line CSV reader uses a single task per file and doesn't preserve the raw text of malformed records. This
module instead applies one regex to *blocks*: moderately sized strings that start and end on record boundaries. A small
file is a single block. A large file is read in parallel as chunks, and the middle of each chunk is a block. Only the
few lines at chunk boundaries need to be processed together.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_repeat,
    col,
    collect_list,
    concat,
    expr,
    flatten,
    inline,
    lead,
    left,
    length,
    lit,
    posexplode,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    row_number,
    sort_array,
    struct,
    substr,
    transform,
    when,
)

from phrasemill.sources.lines import (
    drop_carriage_return,
    count_line_feeds,
    with_file_split,
    with_line_numbers,
    scan_lines,
)
from phrasemill.storage.scratch import materialize

MAX_WHOLE_FILE_BYTES = 32 * 2**20
LINES_PER_CHUNK = 50_000

BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"
QUOTED_FIELD = r'"(?:[^"]++|"")*+"'

_VALID_FIELD = rf'(?:{QUOTED_FIELD}|[^",\n]*+)'

# Patterns for the start, continuation and end lines of a multi-line record. A start line has an odd number of quotes
# and a continuation line has an even number, so no line matches both.
_IN_QUOTES = r'(?:[^"\n]++|"")*+'
_FIELD_IN_LINE = rf'(?:"{_IN_QUOTES}"|[^",\n]*+)'
_RECORD_START = rf'(?:{_FIELD_IN_LINE},)*+"{_IN_QUOTES}'
_RECORD_CONTINUATION = rf'{_IN_QUOTES}(?:",{_RECORD_START})?'
_RECORD_END = rf'{_IN_QUOTES}"(?:,{_FIELD_IN_LINE})*+\r?'

# A record cannot extend past a line that is neither a start line nor a continuation line.
_AMBIGUOUS_LINES = rf"(?:(?:{_RECORD_START}|{_RECORD_CONTINUATION})\n)*+"
_HEAD = rf"\A{_AMBIGUOUS_LINES}(?:[^\n]*+\n)?"
_TAIL = rf"(?md)^{_RECORD_START}\n{_AMBIGUOUS_LINES}\z"

_COMPRESSED_SUFFIX = r"\.(?:bz2|deflate|gz|gzip|lz4|snappy|zst|zstd)\z"


def read_csv_records(
    spark: SparkSession,
    folder: str,
    num_fields: int,
    max_whole_file_bytes: int = MAX_WHOLE_FILE_BYTES,
    lines_per_chunk: int = LINES_PER_CHUNK,
) -> DataFrame:
    """Read the records of all CSV files under a path, identifying each by its starting line number.

    Records from small, uncompressed files need no shuffle; all others need one.
    """
    is_small_file = (col("_metadata.file_size") <= max_whole_file_bytes) & ~col(
        "_metadata.file_name"
    ).rlike(_COMPRESSED_SUFFIX)
    whole_files = spark.read.text(
        folder, wholetext=True, recursiveFileLookup=True
    ).filter(is_small_file)
    blocks = whole_files.select(
        col("_metadata.file_path").alias("file_name"),
        lit(1).cast("bigint").alias("first_id"),
        substr("value", col("value").startswith(BYTE_ORDER_MARK).cast("int") + 1).alias(
            "text"
        ),
    )
    records = _split_blocks_into_records(blocks, num_fields)
    large_files = scan_lines(spark, folder).filter(~is_small_file)
    if not large_files.isEmpty():
        chunks = _group_into_chunks(
            with_line_numbers(with_file_split(large_files)), lines_per_chunk
        )
        records = records.union(
            _split_blocks_into_records(
                chunks.select("file_name", "middle.*"), num_fields
            )
        )
        records = records.union(_reassemble_boundary_records(chunks, num_fields))
    return drop_carriage_return(records)


def _split_blocks_into_records(blocks: DataFrame, num_fields: int) -> DataFrame:
    record_pattern = rf"(?!\z)({_VALID_FIELD}(?:,{_VALID_FIELD}){{{num_fields - 1}}}\r?(?=\n|\z)|[^\n]*+)\n?"
    # Pad each record with one null per additional line, so that array positions match line offsets.
    padded_records = transform(
        regexp_extract_all("text", lit(record_pattern), 1),
        lambda record: concat(
            array(record),
            array_repeat(lit(None).cast("string"), count_line_feeds(record)),
        ),
    )
    lines = blocks.select(
        "first_id",
        "file_name",
        posexplode(flatten(padded_records)).alias("place", "line"),
    )
    return lines.filter("line IS NOT NULL").selectExpr(
        "first_id + place AS line_id", "file_name", "line"
    )


def _group_into_chunks(lines: DataFrame, lines_per_chunk: int) -> DataFrame:
    """Group lines into chunks, and split each chunk into three structs of ``first_id`` and ``text``.

    The ``head`` may belong to a record from an earlier chunk, and the ``tail`` may start a record that ends in a later
    chunk. The ``middle`` is a block that can be parsed independently of other chunks.
    """

    def build_segment(name: str, first_id: Column) -> Column:
        return struct(first_id.alias("first_id"), col(name).alias("text")).alias(name)

    sorted_lines = sort_array(collect_list(struct("line_id", "line")))["line"]
    chunks = lines.groupBy(
        "file_name", expr(f"line_id div {lines_per_chunk}").alias("chunk")
    ).agg(
        F.min("line_id").alias("first_id"),
        F.max("line_id").alias("last_id"),
        concat(array_join(sorted_lines, "\n"), lit("\n")).alias("text"),
    )
    segments = (
        chunks.withColumn("head", regexp_extract("text", _HEAD, 0))
        .withColumn("rest", substr("text", length("head") + 1))
        .withColumn("tail", regexp_extract("rest", _TAIL, 0))
        .withColumn("middle", left("rest", length("rest") - length("tail")))
        .select(
            "file_name",
            "chunk",
            build_segment("head", col("first_id")),
            build_segment("middle", col("first_id") + count_line_feeds(col("head"))),
            build_segment("tail", col("last_id") + 1 - count_line_feeds(col("tail"))),
        )
    )
    return materialize(segments, "csv-chunks")


def _reassemble_boundary_records(chunks: DataFrame, num_fields: int) -> DataFrame:
    exploded_lines = posexplode(
        regexp_extract_all("text", lit(r"([^\n]*+)\n"), 1)
    ).alias("place", "line")
    lines = (
        chunks.select("file_name", "chunk", inline(array("head", "tail")))
        .select("file_name", "chunk", "first_id", exploded_lines)
        .selectExpr("first_id + place AS line_id", "file_name", "chunk", "line")
    )
    spans = materialize(_find_record_spans(lines, num_fields), "csv-spans")
    join_condition = "file_name = span_file AND chunk = span_chunk AND line_id BETWEEN first_id AND last_id"
    sorted_lines = sort_array(collect_list(struct("line_id", "line")))["line"]
    reassembled = (
        lines.join(spans, expr(join_condition))
        .groupBy("first_id", "file_name")
        .agg(array_join(sorted_lines, "\n"))
    )
    return (
        lines.join(spans, expr(join_condition), "left_anti")
        .drop("chunk")
        .union(reassembled)
    )


def _find_record_spans(boundary_lines: DataFrame, num_fields: int) -> DataFrame:
    """Return ``first_id`` and ``last_id`` of each multi-line record in the boundary lines, once per chunk it overlaps.

    A record can only end at the first non-continuation line after its start line. The window functions process just a
    few narrow rows per chunk, without the line text.
    """

    def line_matches(pattern: str) -> Column:
        return col("line").rlike(rf"\A{pattern}\z")

    def count_delimiters(text: Column) -> Column:
        return regexp_count(regexp_replace(text, f'"{_IN_QUOTES}"?', ""), lit(","))

    file_window = Window.partitionBy("file_name").orderBy("line_id")

    def next_value(name: str) -> Column:
        return lead(name).over(file_window)

    classified_lines = boundary_lines.select(
        "file_name",
        "chunk",
        "line_id",
        when(line_matches(_RECORD_START), count_delimiters(col("line")) + 1).alias(
            "fields_begun"
        ),
        count_delimiters(concat(lit('"'), "line")).alias("fields_added"),
        line_matches(_RECORD_CONTINUATION).alias("continues"),
        line_matches(_RECORD_END).alias("closes"),
    )
    is_candidate = next_value("closes") & (
        col("fields_begun") + next_value("added_so_far") - col("added_so_far")
        == num_fields
    )
    # A line that ends one record can't start another, so in a run of candidate start lines only every other one counts.
    last_non_candidate_row = F.max(when(~col("fits"), col("row")).otherwise(0)).over(
        file_window
    )
    return (
        classified_lines.filter("NOT continues OR fields_added > 0")
        .withColumn("added_so_far", F.sum("fields_added").over(file_window))
        .filter("NOT continues")
        .withColumns(
            {
                "fits": is_candidate.eqNullSafe(True),
                "row": row_number().over(file_window),
            }
        )
        .withColumns(
            {"last_id": next_value("line_id"), "last_chunk": next_value("chunk")}
        )
        .withColumn("fits_in_a_row", col("row") - last_non_candidate_row)
        .filter("fits_in_a_row % 2 = 1")
        .selectExpr(
            "file_name", "explode(sequence(chunk, last_chunk))", "line_id", "last_id"
        )
        .toDF("span_file", "span_chunk", "first_id", "last_id")
    )
