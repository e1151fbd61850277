"""Helpers shared by the tests."""

import bz2
import math
from contextlib import contextmanager, redirect_stdout
from io import StringIO
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from phrasemill.storage import files


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed."""


def create_df(spark, rows, schema):
    """Create a small JVM-backed DataFrame that can be evaluated without starting Python workers."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
        )
    )


def collect_sorted(df):
    """Collect the rows as tuples, sorted deterministically by value."""
    return _sort_rows(_to_tuples(df.toArrow()))


def connect_duckdb(tables_dir):
    connection = duckdb.connect()
    for path in Path(tables_dir).glob("*.parquet"):
        connection.read_parquet(str(path)).create_view(path.stem)
    return connection


def sql_rows(sql, tables_dir):
    with connect_duckdb(tables_dir) as connection:
        return connection.sql(sql).fetchall()


def assert_same_rows(df, expected, tolerance=1e-9):
    actual = collect_sorted(df)
    expected = _sort_rows(map(tuple, expected))
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        if actual_row != expected_row and not all(
            _is_close(a, b, tolerance)
            for a, b in zip(actual_row, expected_row, strict=True)
        ):
            assert actual_row == expected_row


def assert_matches_sql(df, sql, tables_dir, tolerance=1e-9):
    spark_types = {"VARCHAR": "string", "INTEGER": "int"}
    with connect_duckdb(tables_dir) as connection:
        expected = connection.sql(sql)
        expected_types = [
            spark_types.get(str(dtype), str(dtype).lower()) for dtype in expected.types
        ]
        assert df.dtypes == list(zip(expected.columns, expected_types))
        assert_same_rows(df, expected.fetchall(), tolerance)


def write_lines(path, lines, line_end="\n"):
    """Write a UTF-8 file, compressed if its name ends in ``.bz2``."""
    content = "".join(line + line_end for line in lines).encode()
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(bz2.compress(content, 1) if path.suffix == ".bz2" else content)


def physical_plan(df):
    with redirect_stdout(StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()


@contextmanager
def settings(spark, changes):
    original_conf = {name: spark.conf.get(name) for name in changes}
    try:
        for name, value in changes.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)


@contextmanager
def stopped_before_completing(folder):
    """Inject and expect a crash after the block writes data under ``folder`` but before it commits the write."""
    create_text = files.create_text

    def create_text_or_crash(spark, path, content):
        if path.startswith(f"{folder}/"):
            raise SimulatedCrash(path)
        create_text(spark, path, content)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(files, "create_text", create_text_or_crash)
        yield


def list_versions(folder):
    """Return the names of all versions in a directory, including uncommitted ones."""
    return sorted(path.name for path in Path(folder).glob("v*"))


def _to_tuples(table):
    return zip(*(column.to_pylist() for column in table.columns))


def _sort_rows(rows):
    return sorted(
        rows,
        key=lambda row: (repr([v for v in row if not isinstance(v, float)]), repr(row)),
    )


def _is_close(a, b, tolerance):
    both_floats = isinstance(a, float) and isinstance(b, float)
    return (
        math.isclose(a, b, rel_tol=tolerance, abs_tol=tolerance)
        if both_floats
        else a == b
    )
