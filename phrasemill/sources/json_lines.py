"""Validate and parse JSON Lines records."""

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    from_json,
    get,
    lit,
    regexp_replace,
    when,
)
from pyspark.sql.types import LongType, StructType

STRING_TOKEN = r'"(?:[^"\\]++|\\.)*+"'

_NO_LIMIT = str(2**31 - 1)

# Spark's default options accept some invalid JSON and reject some valid JSON.
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "maxNestingDepth": _NO_LIMIT,
    "maxNumLen": _NO_LIMIT,
    "maxStringLen": _NO_LIMIT,
    "columnNameOfCorruptRecord": "corrupt",
}

# Random sentinel that won't occur in the input.
_NUMBER_MARKER = f"mark_{uuid.uuid4().hex}"

# Captures the text since the previous number (group 1) and the next numeric literal (group 2).
_NEXT_NUMBER = rf'\G((?:{STRING_TOKEN}|[^"\d-]++)*+)([-\d][-+.\deE]*+)'

# Matches the parser's output when a string field contains a number, or an array or object with numbers.
_MAYBE_REFORMATTED_NUMBER = (
    r'\A(?:-?\d[-.\dE]*+\z|"-?Infinity"\z|[\[{](?=.*(?:\d|Infinity)).*[\]}]\z)'
)


def check_json_lines(lines: DataFrame, schema: StructType) -> DataFrame:
    """Add a validation ``status`` and parse accepted lines into the string and bigint fields of ``schema``.

    The schema must include ``id``. The status is ``blank``, ``malformed`` (not exactly one JSON object), ``no_id`` or
    ``accepted``. Non-string values in string fields are returned as JSON text, with numeric literals preserved.
    Bigint values may be quoted; invalid ones become null.
    """
    post = col("post")
    string_fields = [field.name for field in schema if field.dataType != LongType()]
    status = (
        when(col("line").rlike(r"\A[ \t]*+\z"), "blank")
        .when(post.isNull(), "malformed")
        .when(coalesce(post["id"], lit("")) == "", "no_id")
        .otherwise("accepted")
    )
    values = {
        name: (
            _restore_number_literals(post[name], name)
            if name in string_fields
            else as_bigint(post[name])
        )
        for name in schema.names
    }
    fields = {
        name: when(col("status") == "accepted", value) for name, value in values.items()
    }
    return (
        with_post(lines, schema.names)
        .withColumn("status", status)
        .withColumns(fields)
        .drop("post")
    )


def with_post(lines: DataFrame, keys: list[str]) -> DataFrame:
    """Add a ``post`` struct with a string field for each of ``keys``, which must include ``id``.

    The struct is null unless the line is exactly one JSON object.
    """
    # from_json ignores trailing content after the first value. To verify that the line is exactly one value, wrap it in
    # an array and check that the second element is the random sentinel appended here.
    wrapped_line = concat(
        lit(f'{{"{_NUMBER_MARKER}":['), "line", lit(f',{{"id":"{_NUMBER_MARKER}"}}]}}')
    )
    wrapper_schema = f"{_NUMBER_MARKER} array<struct<{', '.join(f'{key}: string' for key in keys)}>>, corrupt string"
    post, sentinel = (get(col("decoded")[_NUMBER_MARKER], index) for index in (0, 1))
    well_formed = col("decoded.corrupt").isNull() & sentinel["id"].eqNullSafe(
        _NUMBER_MARKER
    )
    decoded = lines.withColumn(
        "decoded", parse_strict_json(wrapped_line, wrapper_schema)
    )
    return decoded.withColumn("post", when(well_formed, post)).drop("decoded")


def parse_strict_json(text: Column, schema: str) -> Column:
    return from_json(text, schema, _STRICT_JSON_OPTIONS)


def as_bigint(text: Column) -> Column:
    """Cast an optionally signed string of digits to bigint. Return null for any other text or on overflow."""
    return when(text.rlike(r"\A[+-]?[0-9]++\z"), text.try_cast("bigint"))


def _restore_number_literals(value: Column, key: str) -> Column:
    """Restore numeric literals that the parser may have reformatted by converting them to doubles.

    Potentially affected lines are parsed again with each number quoted and wrapped in markers.
    """
    marked_line = regexp_replace(
        "line", _NEXT_NUMBER, f'$1"{_NUMBER_MARKER}$2{_NUMBER_MARKER}"'
    )
    original_value = regexp_replace(
        parse_strict_json(marked_line, f"{key} string")[key],
        f'"?{_NUMBER_MARKER}"?',
        "",
    )
    return when(value.rlike(_MAYBE_REFORMATTED_NUMBER), original_value).otherwise(value)
