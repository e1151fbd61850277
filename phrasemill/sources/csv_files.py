"""Strict validation of delivered CSV records, and CSV exports that round-trip losslessly.

Both use the same dialect: fields may be enclosed in double quotes, embedded quotes are doubled, backslashes are literal
and whitespace is preserved.
"""

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    concat,
    exists,
    get,
    length,
    lit,
    monotonically_increasing_id,
    regexp_extract_all,
    replace,
    transform,
    when,
)
from pyspark.sql.types import IntegerType, StructType

from phrasemill.sources.csv_records import QUOTED_FIELD
from phrasemill.storage import files
from phrasemill.storage.scratch import ScratchTables
from phrasemill.storage.versions import VersionedFolder

# CSV header name of the first column, ``input_id``.
ID_HEADER = "Input_id"

SINGLE_FILE = "export.csv"

_FIELD = rf'(?:{QUOTED_FIELD}|[^",]*+)'

_CSV_OPTIONS = {
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def check_csv_records(lines: DataFrame, schema: StructType) -> DataFrame:
    """Add a validation ``status`` and parse accepted records into ``schema`` by position. Empty fields become null.

    The status is the first match among ``blank``, ``malformed`` (a stray or unclosed quote, or the wrong number of
    fields), ``header``, ``no_id``, ``bad_label`` (an invalid value in an int field) and ``accepted``.
    ``from_csv`` can't distinguish these cases because it silently repairs quotes.
    """
    well_formed = col("line").rlike(rf"\A{_FIELD}(?:,{_FIELD}){{{len(schema) - 1}}}\z")
    raw_fields = regexp_extract_all(concat("line", lit(",")), lit(f"({_FIELD}),"), 1)
    parsed = lines.withColumn(
        "fields", when(well_formed, transform(raw_fields, _unquote))
    )

    values = [get("fields", index) for index in range(len(schema))]
    labels = array(
        *(
            value
            for value, field in zip(values, schema)
            if field.dataType == IntegerType()
        )
    )
    status = (
        when(col("line") == "", "blank")
        .when(col("fields").isNull(), "malformed")
        .when(values[0] == ID_HEADER, "header")
        .when(values[0].isNull(), "no_id")
        .when(
            exists(labels, lambda label: label.isNotNull() & ~_is_int(label)),
            "bad_label",
        )
        .otherwise("accepted")
    )
    is_accepted = col("status") == "accepted"
    fields = {
        field.name: when(is_accepted, value.try_cast(field.dataType))
        for value, field in zip(values, schema)
    }
    return parsed.withColumn("status", status).withColumns(fields).drop("fields")


def _unquote(field: Column) -> Column:
    unquoted = replace(field.substr(lit(2), length(field) - 2), lit('""'), lit('"'))
    return (
        when(field.isin("", '""'), None)
        .when(field.startswith('"'), unquoted)
        .otherwise(field)
    )


def _is_int(text: Column) -> Column:
    return text.rlike(r"\A[+-]?[0-9]++\z") & text.try_cast("int").isNotNull()


def export_csv(df: DataFrame, folder: str, single_file: bool = False) -> str:
    """Replace the export in ``folder`` with UTF-8 CSV files that include headers, and return the output path.

    Nulls are written as empty fields and empty strings as ``""``. Rows are always formatted in parallel. With
    ``single_file``, the part files are then concatenated under one header, regardless of their size.
    """
    spark = df.sparkSession
    with VersionedFolder(spark, folder).new_version() as path:
        if not single_file:
            df.withColumnRenamed("input_id", ID_HEADER).write.options(
                **_CSV_OPTIONS
            ).csv(path, header=True)
        elif files.can_chain(spark, path):
            df.write.options(**_CSV_OPTIONS).csv(path)
            part_files = [
                f"{path}/{name}" for name in files.list_names(spark, path, "part-*")
            ]
            files.create_text(spark, f"{path}/header", header_line(df.schema) + "\n")
            files.join_parts(
                spark, f"{path}/{SINGLE_FILE}", [f"{path}/header", *part_files]
            )
        else:
            _write_single_file(df, path)
    return path


def _write_single_file(df: DataFrame, path: str) -> None:
    """Write part files in parallel, then stream their lines into ``SINGLE_FILE`` in one retryable Spark task."""
    spark = df.sparkSession
    # Each part file starts with a sentinel header that can't occur in the data. The first one read is replaced with the
    # real header, and the rest are dropped.
    sentinel_columns = [uuid.uuid4().hex for _ in df.columns]
    with ScratchTables(spark, "csv-parts") as scratch:
        staging_path = scratch.new_path()
        # Snappy files are not splittable, so multi-line records stay intact regardless of the order files are read in.
        df.toDF(*sentinel_columns).write.options(**_CSV_OPTIONS).csv(
            staging_path, header=True, compression="snappy"
        )
        lines = spark.read.text(staging_path, lineSep="\n").coalesce(1)
        line = when(
            monotonically_increasing_id() == 0, header_line(df.schema)
        ).otherwise(col("value"))
        merged = lines.select(line.alias("line")).filter(
            col("line") != ",".join(sentinel_columns)
        )
        merged.write.option("maxRecordsPerFile", 0).text(
            path, compression="none", lineSep="\n"
        )
    (name,) = files.list_names(spark, path, "part-*")
    files.rename(spark, f"{path}/{name}", f"{path}/{SINGLE_FILE}")


def header_line(schema: StructType) -> str:
    return ",".join(ID_HEADER if name == "input_id" else name for name in schema.names)


def read_csv_export(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """Read the current export in ``folder``, preserving the distinction between nulls and empty strings."""
    reader = spark.read.options(
        **_CSV_OPTIONS,
        header=True,
        multiLine=True,
        mode="FAILFAST",
        # The reader maps unquoted empty fields to this sentinel and then to null, so it must not match any real value.
        nullValue=uuid.uuid4().hex,
        # The default is the NUL character, which would be stripped from fields that contain quotes.
        charToEscapeQuoteEscaping='"',
    )
    return reader.schema(schema).csv(VersionedFolder(spark, folder).current().path)
