"""Helpers for input DataFrames that may have arbitrary extra columns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, octet_length


def select_id_and_text(
    documents: DataFrame, id_column: str, text_column: str
) -> DataFrame:
    """Select the id and text columns as ``doc_id`` (bigint) and ``text`` (string)."""
    return documents.select(
        col(id_column).cast("bigint").alias("doc_id"),
        col(text_column).cast("string").alias("text"),
    )


def total_text_bytes(df: DataFrame) -> int:
    return df.agg(F.sum(octet_length("text"))).first()[0] or 0


def unique_column_name(df: DataFrame, name: str) -> str:
    existing_names = {column.lower() for column in df.columns}
    while name.lower() in existing_names:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Flatten a struct into top-level columns, replacing any with the same name. The struct is evaluated once."""
    name = unique_column_name(df, "record")
    struct_df = df.withColumn(name, struct_col)
    fields = struct_df.schema[name].dataType.fieldNames()
    return struct_df.withColumns({field: col(name)[field] for field in fields}).drop(
        name
    )
