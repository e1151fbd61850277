"""Profile the fields in JSON Lines data. Only lines that contain exactly one JSON object are considered.

For duplicate keys within an object, the last value is used. An unpaired surrogate in a key is shown as ``?``.
"""

import json
import re
from typing import Any

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_position,
    col,
    count,
    count_if,
    explode,
    expr,
    inline,
    inline_outer,
    lit,
    make_valid_utf8,
    map_entries,
    regexp_replace,
    reverse,
    size,
    substr,
    transform,
    try_parse_json,
    udf,
    when,
)
from pyspark.sql.types import LongType, StructType

from phrasemill.shipping import ship_package
from phrasemill.sources.json_lines import (
    STRING_TOKEN,
    as_bigint,
    parse_strict_json,
    with_post,
)
from phrasemill.storage.scratch import materialize

_FIELDS_SCHEMA = "array<struct<field_path: string, json_type: string>>"

# For numbers this long, a variant doesn't preserve whether the literal was an integer.
_LONG_NUMBER = r"[:,\[]\s*+-?\d{19}"

_JSON_TYPE_EXPR = """CASE left(schema_of_variant(value), 2)
    WHEN 'ST' THEN 'string' WHEN 'BI' THEN 'integer' WHEN 'BO' THEN 'boolean' WHEN 'VO' THEN 'null'
    WHEN 'OB' THEN 'object' WHEN 'AR' THEN 'array' ELSE 'float' END"""

_NEXT_LEVEL_EXPR = f"""flatten(transform(filter(walk.level, node -> node.json_type IN ('object', 'array')), node -> if(
    node.json_type = 'object',
    map_values(transform_values(CAST(node.value AS map<string, variant>), (key, value) -> named_struct(
        'field_path', concat_ws('.', node.field_path, key), 'json_type', {_JSON_TYPE_EXPR}, 'value', value))),
    transform(CAST(node.value AS array<variant>), value -> named_struct(
        'field_path', node.field_path || '[]', 'json_type', {_JSON_TYPE_EXPR}, 'value', value)))))"""

# Breadth-first traversal of the variant ``root``. The number of opening brackets bounds the nesting depth.
_TRAVERSAL_EXPR = f"""aggregate(
    sequence(0, regexp_count(line, r'[\\[{{]')),
    named_struct(
        'found', CAST(array() AS {_FIELDS_SCHEMA}),
        'level', array(named_struct('field_path', string(NULL), 'json_type', 'object', 'value', root))),
    (walk, depth) -> if(size(walk.level) = 0, walk, named_struct(
        'found', walk.found || transform(walk.level, node -> struct(node.field_path, node.json_type)),
        'level', {_NEXT_LEVEL_EXPR})),
    walk -> array_distinct(walk.found))"""

_TOKEN = re.compile(rf'{STRING_TOKEN}|[\[\]{{}}]|[^\[\]{{}}",:\s]+')
_TYPE_BY_FIRST_CHARACTER = {'"': "string", "t": "boolean", "f": "boolean", "n": "null"}


def count_field_types(lines: DataFrame) -> DataFrame:
    """Return the ``line_count`` for each combination of ``field_path`` and ``json_type``, at any nesting depth.

    The root object is included with a null path. Spark's schema inference merges mixed types and drops empty objects,
    so each line is instead traversed as a variant within its row. A Python UDF handles only the rare lines that can't
    be parsed or accurately typed as a variant: those with duplicate keys, very deep nesting or very long numbers.
    """
    is_object = col("post").isNotNull()
    root = when(is_object & ~col("line").rlike(_LONG_NUMBER), try_parse_json("line"))
    field_types = (
        with_post(lines, ["id"])
        .withColumn("root", root)
        .select(
            inline_outer(when(col("root").isNotNull(), expr(_TRAVERSAL_EXPR))),
            when(is_object & col("root").isNull(), col("line")).alias("refused_line"),
        )
    )
    counts = materialize(
        field_types.groupBy(field_types.columns).agg(count("*").alias("line_count")),
        "field-types",
    )
    variant_counts = counts.filter("json_type IS NOT NULL").drop("refused_line")
    fallback_lines = counts.dropna(subset="refused_line")
    if fallback_lines.isEmpty():
        return variant_counts
    ship_package(lines.sparkSession)
    field_types_udf = udf(_extract_field_types, _FIELDS_SCHEMA, useArrow=True)
    fallback_counts = fallback_lines.select(
        inline(field_types_udf(make_valid_utf8("refused_line"))), "line_count"
    )
    return (
        variant_counts.union(fallback_counts)
        .groupBy("field_path", "json_type")
        .agg(F.sum("line_count").alias("line_count"))
    )


def check_fields(lines: DataFrame, schema: StructType) -> DataFrame:
    """Compare top-level fields with the expected ``schema``.

    Returns four line counts and a ``finding`` per ``file_name`` and expected or observed ``field_name``. The finding is
    the first match among ``extra``, ``missing``, ``all_null``, ``mistyped`` and ``ok``. String fields must contain
    strings, and bigint fields must contain 64-bit integers, optionally quoted.
    """
    # The parser returns every value as a string, so prefix each JSON string with "s" to distinguish it from other
    # types.
    prefixed_line = regexp_replace("line", r'"((?:[^"\\]++|\\.)*+)"', '"s$1"')
    name = substr("key", lit(2))
    value = col("value")
    bigint_fields = [field.name for field in schema if field.dataType == LongType()]
    has_valid_type = when(
        name.isin(bigint_fields), as_bigint(regexp_replace(value, "^s", "")).isNotNull()
    ).otherwise(~name.isin(schema.names) | value.startswith("s"))
    # Append a null entry to every line to count total lines and ensure that every file appears in the result.
    entries = array_append(
        _deduplicate_keys(
            map_entries(parse_strict_json(prefixed_line, "map<string, string>"))
        ),
        None,
    )
    counts = (
        with_post(lines, ["id"])
        .select("file_name", "line", col("post").isNotNull().alias("is_object"))
        .select("file_name", "is_object", inline_outer(when(col("is_object"), entries)))
        .groupBy("file_name", name.alias("field_name"))
        .agg(
            count_if("is_object").alias("present_lines"),
            count_if(value.isNull()).alias("null_lines"),
            count_if(value.isNotNull() & ~has_valid_type).alias("mistyped_lines"),
        )
    )
    is_total = col("field_name").isNull()
    totals = F.max(when(is_total, col("present_lines"))).over(
        Window.partitionBy("file_name")
    )
    reported_field = explode(
        when(is_total, lit(schema.names)).otherwise(array("field_name"))
    )
    finding = (
        when(~col("field_name").isin(schema.names), "extra")
        .when(col("present_lines") == 0, "missing")
        .when(col("null_lines") == col("present_lines"), "all_null")
        .when(col("mistyped_lines") > 0, "mistyped")
        .otherwise("ok")
    )
    return (
        counts.withColumn("object_lines", totals)
        .withColumn("listed", reported_field)
        .groupBy("file_name", "listed", "object_lines")
        .agg(
            *(
                F.sum(when(is_total, 0).otherwise(col(column))).alias(column)
                for column in counts.columns[2:]
            )
        )
        .withColumnRenamed("listed", "field_name")
        .withColumn("finding", finding)
    )


def _deduplicate_keys(entries: Column) -> Column:
    def keep_first_per_key(items: Column) -> Column:
        return F.filter(
            items,
            lambda entry, index: array_position(items["key"], entry["key"])
            == index + 1,
        )

    def keep_last_per_key(items: Column) -> Column:
        return when(size(array_distinct(items["key"])) == size(items), items).otherwise(
            keep_first_per_key(reverse(items))
        )

    return transform(array(entries), keep_last_per_key)[0]


def _extract_field_types(line: str) -> list[tuple[str | None, str]]:
    field_types = set()
    stack = [(None, _parse_type_tree(line))]
    while stack:
        path, value = stack.pop()
        if isinstance(value, dict):
            stack += (
                (key if path is None else f"{path}.{key}", child)
                for key, child in value.items()
            )
        elif isinstance(value, list):
            stack += ((f"{path}[]", child) for child in value)
        field_types.add((path, {dict: "object", list: "array"}.get(type(value), value)))
    return list(field_types)


def _parse_type_tree(line: str) -> dict[str, Any]:
    """Parse a valid JSON object, replacing each scalar with its type name. Nesting depth is unlimited."""
    root_container, key = [], None
    stack: list[dict | list] = [root_container]
    for token in _TOKEN.findall(line):
        parent = stack[-1]
        if token in ("]", "}"):
            stack.pop()
        elif isinstance(parent, dict) and key is None:
            key = json.loads(token).encode(errors="replace").decode()
        else:
            if token in ("[", "{"):
                stack.append(value := [] if token == "[" else {})
            else:
                number_type = "integer" if token.lstrip("-").isdigit() else "float"
                value = _TYPE_BY_FIRST_CHARACTER.get(token[0], number_type)
            if key is None:
                parent.append(value)
            else:
                parent[key], key = value, None
    return root_container[0]
