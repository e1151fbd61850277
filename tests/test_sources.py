"""Test reading, validating and exporting files. All malformed lines and records are synthetic."""

import csv
import json
import logging
import random
import re
from pathlib import Path

import pytest

from phrasemill.sources import line_tables
from phrasemill.sources.archive import Archive
from phrasemill.sources.csv_files import export_csv, read_csv_export
from phrasemill.sources.csv_records import BYTE_ORDER_MARK, read_csv_records
from phrasemill.sources.delivery import COMMENTS, JOINED, RATINGS, LoadResult
from phrasemill.sources.json_fields import check_fields, count_field_types
from phrasemill.sources.line_tables import ArchivedDelivery
from phrasemill.sources.lines import read_lines
from phrasemill.storage import files
from tests.support import collect_sorted, settings, create_df, write_lines

LINES_SCHEMA = "line_id bigint, file_name string, line string"

# Input line -> expected (status, id, body, created_utc).
JSON_LINE_CASES = {
    "": ("blank",),
    " \t ": ("blank",),
    "\r": ("malformed",),
    "null": ("malformed",),
    "7": ("malformed",),
    '""': ("malformed",),
    '[{"id":"a"}]': ("malformed",),
    '{"id":"a"': ("malformed",),
    '{"id":"a",}': ("malformed",),
    "{'id':'a'}": ("malformed",),
    '{"id":"a"} x': ("malformed",),
    '{"id":"a"},{"id":"b"}': ("malformed",),
    '{"id":"a"}]}': ("malformed",),
    '{"id":"a","score":NaN}': ("malformed",),
    '{"id":"a","score":01}': ("malformed",),
    '{"id":"a","other":"\\x"}': ("malformed",),
    '{"id":"a","other":"raw\ttab"}': ("malformed",),
    "{}": ("no_id",),
    '{"id":null}': ("no_id",),
    '{"id":""}': ("no_id",),
    '{"ID":"a","inner":{"id":"a"}}': ("no_id",),
    '{"id":"a","id":null}': ("no_id",),
    ' { "body" : "" , "id" : "a" , "corrupt" : "x" } ': ("accepted", "a", ""),
    '{"id":"a","id":"b","body":"caf\\u00e9\\n\\ud83d\\ude02"}': (
        "accepted",
        "b",
        "café\n😂",
    ),
    '{"id":12,"body":{"a":[true,null]}}': ("accepted", "12", '{"a":[true,null]}'),
    '{"id":1.10,"other":"1e3 \\" 2","body":1e400}': ("accepted", "1.10", "1e400"),
    '{"id":-0,"body":[12345678901234567890.5,"1.50",{"a":1E+3}]}': (
        "accepted",
        "-0",
        '[12345678901234567890.5,"1.50",{"a":1E+3}]',
    ),
    '{"id":"1.10","body":"[\\"2.50\\"]"}': ("accepted", "1.10", '["2.50"]'),
    '{"id":"a","created_utc":"-17"}': ("accepted", "a", None, -17),
    '{"id":"a","created_utc":9223372036854775807}': ("accepted", "a", None, 2**63 - 1),
    '{"id":"a","created_utc":9223372036854775808}': ("accepted", "a"),
    '{"id":"a","created_utc":17.0}': ("accepted", "a"),
    '{"id":"a","created_utc":" 17"}': ("accepted", "a"),
    '{"id":"a","created_utc":[17]}': ("accepted", "a"),
    '{"deep":'
    + "[" * 2_000
    + "9" * 2_000
    + "]" * 2_000
    + ',"id":"a"}': ("accepted", "a"),
}

# Input line -> expected (status, input_id, three labels, in_domain).
RATING_LINE_CASES = {
    "": ("blank",),
    " ": ("malformed",),
    "a,1,1": ("malformed",),
    "a,1,1,1,": ("malformed",),
    '"a,1,1,1': ("malformed",),
    'a"b,1,1,1': ("malformed",),
    '"a"b,1,1,1': ("malformed",),
    '"Input_id","labeldem","labelgop","labeldjt"': ("header",),
    ",x,1,1": ("no_id",),
    '"",1,1,1': ("no_id",),
    "a,1, 1,1": ("bad_label",),
    "a,1.0,1,1": ("bad_label",),
    "a,1,1,2147483648": ("bad_label",),
    '"a",1,0,-99': ("accepted", "a", 1, 0, -99, True),
    '"a,""b""\\","+1",-1,007': ("accepted", 'a,"b"\\', 1, -1, 7, False),
    ' null,,"",1': ("accepted", " null", None, None, 1, False),
}


def make_lines_df(spark, lines):
    return create_df(
        spark,
        [(line_id, "file", line) for line_id, line in enumerate(lines)],
        LINES_SCHEMA,
    )


def pad_outcomes(outcomes, width):
    return {
        line: (*outcome, *[None] * (width - len(outcome)))
        for line, outcome in outcomes.items()
    }


def group_lines_by_file(lines_df):
    lines_by_file = {}
    for line_id, file_name, line in collect_sorted(lines_df):
        assert line_id not in lines_by_file.setdefault(Path(file_name).name, {})
        lines_by_file[Path(file_name).name][line_id] = line
    return lines_by_file


def test_validates_and_parses_json_lines(spark):
    validated_df = COMMENTS.check(make_lines_df(spark, JSON_LINE_CASES)).select(
        "line", "status", "id", "body", "created_utc"
    )
    assert {
        line: tuple(outcome) for line, *outcome in collect_sorted(validated_df)
    } == pad_outcomes(JSON_LINE_CASES, 4)


def test_validates_and_parses_csv_lines(spark):
    validated_df = RATINGS.check(make_lines_df(spark, RATING_LINE_CASES)).drop(
        "line_id", "file_name"
    )
    assert {
        line: tuple(outcome) for line, *outcome in collect_sorted(validated_df)
    } == pad_outcomes(RATING_LINE_CASES, 6)


def test_load_quarantines_rejected_lines_unchanged(spark, tmp_path):
    LoadResult.write(
        RATINGS.check(make_lines_df(spark, RATING_LINE_CASES)), str(tmp_path)
    )
    load_result = LoadResult.read(spark, str(tmp_path))
    rejected = {
        line: status
        for line, (status, *_) in RATING_LINE_CASES.items()
        if status != "accepted"
    }
    assert (
        dict(collect_sorted(load_result.quarantine().select("line", "status")))
        == rejected
    )
    assert load_result.accepted().count() == len(RATING_LINE_CASES) - len(rejected)


def test_counts_field_types_at_every_nesting_level(spark):
    lines = [
        '{"a":[{"b":1},{"b":2},{"b":1e0}],"c":{}}',
        '{"a":null,"A":[[' + "9" * 5_000 + "]]}",
        "[1]",
        '{"a":NaN}',
    ]
    assert set(
        collect_sorted(count_field_types(make_lines_df(spark, lines).coalesce(1)))
    ) == {
        (None, "object", 2),
        ("a", "array", 1),
        ("a", "null", 1),
        ("a[]", "object", 1),
        ("a[].b", "integer", 1),
        ("a[].b", "float", 1),
        ("c", "object", 1),
        ("A", "array", 1),
        ("A[]", "array", 1),
        ("A[][]", "integer", 1),
    }


def test_field_types_are_consistent_when_variant_parsing_fails(spark):
    fields = '"s":"","i":-7,"f":1.0,"e":1e400,"t":true,"n":null,"":{"":[[],{"x.y":0.5}]},"k\\ud83d":1'
    baseline = set(
        collect_sorted(
            count_field_types(
                make_lines_df(spark, [f"{{{fields}}}", f"{{{fields}}} x"])
            )
        )
    )
    assert {
        ("f", "float", 1),
        ("e", "float", 1),
        (".[].x.y", "float", 1),
        ("k?", "integer", 1),
    } < baseline
    assert (
        set(
            collect_sorted(
                count_field_types(make_lines_df(spark, [f'{{"s":[1],{fields}}}']))
            )
        )
        == baseline
    )
    assert (
        count_field_types(
            make_lines_df(spark, ['{"a":' + "[" * 3_000 + "]" * 3_000 + "}"])
        ).count()
        == 3_001
    )


def test_validates_fields_against_expected_schema(spark):
    lines = [
        '{"id":7,"id":"a","Body":"x","body":null,"created_utc":"17","retrieved_on":1.0,"link_id":"s"}',
        '{"\\u0069d":"b","created_utc":-3,"retrieved_on":9223372036854775808,"link_id":["s"],"":null}',
        '{"id":"cut',
    ]
    lines_df = make_lines_df(spark, lines).union(
        create_df(spark, [(9, "unused", "[]")], LINES_SCHEMA)
    )
    assert set(collect_sorted(check_fields(lines_df, COMMENTS.schema))) == {
        ("file", "id", 2, 2, 0, 0, "ok"),
        ("file", "body", 2, 1, 1, 0, "all_null"),
        ("file", "Body", 2, 1, 0, 0, "extra"),
        ("file", "", 2, 1, 1, 0, "extra"),
        ("file", "created_utc", 2, 2, 0, 0, "ok"),
        ("file", "retrieved_on", 2, 2, 0, 2, "mistyped"),
        ("file", "link_id", 2, 2, 0, 1, "mistyped"),
        ("file", "author_flair_text", 2, 0, 0, 0, "missing"),
        *(("unused", name, 0, 0, 0, 0, "missing") for name in COMMENTS.schema.names),
    }


@pytest.mark.parametrize("name", ["dump.json", "dump.json.bz2"])
def test_read_lines_numbers_lines_across_file_splits(spark, tmp_path, name):
    rng = random.Random(5)
    lines = [
        json.dumps({"id": rng.randbytes(30).hex()}) + rng.choice(["", "\rx"])
        for _ in range(6_000)
    ]
    write_lines(tmp_path / "nested" / name, lines, "\r\n")
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "50000"}):
        lines_df = read_lines(spark, str(tmp_path))
        assert lines_df.selectExpr("spark_partition_id()").distinct().count() > 2
        assert group_lines_by_file(lines_df) == {name: dict(enumerate(lines, 1))}


def parse_records_reference(lines, num_fields):
    """Parse each record as the shortest run of lines that is valid CSV, falling back to a single line."""
    field_pattern, records, start = r'(?:"(?:[^"]|"")*+"|[^",\n]*)', {}, 0
    while start < len(lines):
        candidates = (
            "\n".join(lines[start:end]) for end in range(start + 1, len(lines) + 1)
        )
        record = next(
            (
                text
                for text in candidates
                if re.fullmatch(",".join([field_pattern] * num_fields) + "\r?", text)
            ),
            lines[start],
        )
        records[start + 1] = record.removesuffix("\r")
        start += record.count("\n") + 1
    return records


@pytest.mark.parametrize(
    ("max_whole_file_bytes", "lines_per_chunk"), [(2**20, 100), (0, 1), (0, 7)]
)
def test_parses_csv_records_across_split_boundaries(
    spark, tmp_path, max_whole_file_bytes, lines_per_chunk
):
    rng = random.Random(9)

    def generate_field():
        quoted = (
            '"'
            + "".join(
                rng.choices(
                    ["a", ",", '""', "\n", "\n", "\r\n", "é😂"], k=rng.randrange(9)
                )
            )
            + '"'
        )
        return rng.choice(
            [*[quoted] * 6, quoted + "x", "", "plain", 'stray"quote', '"unclosed']
        )

    def generate_lines(num_records, line_end="\n"):
        records = (
            ",".join(generate_field() for _ in range(rng.choice([0, 1, 2, 2, 2, 3])))
            for _ in range(num_records)
        )
        return line_end.join(records).split("\n")

    input_files = {
        "lf.csv": generate_lines(300),
        "crlf.csv": generate_lines(100, "\r\n"),
        "packed.csv.bz2": generate_lines(100),
    }
    input_files |= {
        "chain.csv": ['x,"'] * 23,
        "noise.csv": "".join(rng.choices('",\n\na', k=1_500)).split("\n"),
    }
    for name, content in input_files.items():
        write_lines(tmp_path / name, content)
    write_lines(tmp_path / "unclosed.csv", ['a,"b', *["good,record"] * 100])
    (tmp_path / "marked.csv").write_bytes(
        f'{BYTE_ORDER_MARK}"a\nb",c\nno line end'.encode()
    )
    (tmp_path / "empty.csv").write_bytes(b"")
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "700"}):
        actual = group_lines_by_file(
            read_csv_records(
                spark, str(tmp_path), 2, max_whole_file_bytes, lines_per_chunk
            )
        )
    assert actual.pop("marked.csv") == {1: '"a\nb",c', 3: "no line end"}
    assert actual.pop("unclosed.csv") == dict(
        enumerate(['a,"b', *["good,record"] * 100], 1)
    )
    assert actual == {
        name: parse_records_reference(content, 2)
        for name, content in input_files.items()
    }


@pytest.mark.parametrize("kind", [COMMENTS, JOINED], ids=lambda kind: kind.name)
def test_archived_lines_round_trip_through_files(
    spark, tmp_path, monkeypatch, caplog, kind
):
    edge_cases = [
        "",
        "a\nb",
        '"a\nb",c',
        '"open',
        "ends\r",
        f"{BYTE_ORDER_MARK}marked",
        "same",
        "same",
    ]
    archived_rows = [
        (i**3 - 500, f"file-{i % 3}", edge_cases[i % 10] if i % 10 < 8 else str(i))
        for i in range(300)
    ]
    archive = Archive(spark, str(tmp_path))
    columns = (
        ("record_id", "file_name", "record_text")
        if kind is JOINED
        else ("line_id", "file_name", "line")
    )
    create_df(spark, archived_rows, LINES_SCHEMA).toDF(*columns).write.parquet(
        archive.path(kind.archive_table)
    )
    monkeypatch.setattr(line_tables, "MIN_BYTES_PER_FILE", 1_000)
    with caplog.at_level(logging.INFO, "phrasemill"):
        assert (
            sorted(collect_sorted(ArchivedDelivery(archive).lines(kind)))
            == archived_rows
        )
    # Two edge cases split at embedded newlines and one loses its trailing CR; a BOM is lost only at the start of a file.
    assert 90 <= int(re.search(r"(\d+) lines of", caplog.text)[1]) < 100


def test_csv_export_round_trips_and_overwrites_previous_export(spark, tmp_path):
    rng = random.Random(2)
    fragments = [*' ",\\\n\r\t#\0aé😂', "\r\n", "null", BYTE_ORDER_MARK]
    texts = [
        None,
        "",
        *fragments,
        *("".join(rng.choices(fragments, k=rng.randrange(2, 6))) for _ in range(2_000)),
    ]
    df = create_df(
        spark,
        [(text, None, text) for text in texts],
        "input_id string, label int, title string",
    )
    export_csv(df.limit(3), str(tmp_path))
    export_csv(df, str(tmp_path))
    assert collect_sorted(
        read_csv_export(spark, str(tmp_path), df.schema)
    ) == collect_sorted(df)


@pytest.mark.parametrize("count", [0, 600])
def test_part_files_are_merged_losslessly_on_executor_when_concat_is_unsupported(
    spark, tmp_path, monkeypatch, count
):
    monkeypatch.setattr(
        files,
        "join_parts",
        lambda *_: pytest.fail("the parts were joined outside a task"),
    )
    # Generate text from characters that a line-based reader might alter.
    rng = random.Random(3)
    fragments = [*' ",\\\n\r\0aé😂', "\r\n", "\n\n", "\nInput_id,body\n"]
    records = [
        (f"{BYTE_ORDER_MARK}{i}", "".join(rng.choices(fragments, k=9)))
        for i in range(count)
    ]
    df = create_df(spark, records, "input_id string, body string").repartition(4)
    with settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "512",
            "spark.sql.files.maxRecordsPerFile": "100",
        },
    ):
        (export_path,) = Path(export_csv(df, str(tmp_path), single_file=True)).glob(
            "[!._]*"
        )
    with export_path.open(newline="", encoding="utf-8") as file:
        header, *exported_records = csv.reader(file)
    assert (export_path.name, header) == ("export.csv", ["Input_id", "body"])
    assert sorted(map(tuple, exported_records)) == sorted(records)


@pytest.mark.parametrize(("count", "can_chain"), [(0, True), (20, True), (20, False)])
def test_single_file_export_merges_part_files_with_one_header(
    spark, tmp_path, monkeypatch, count, can_chain
):
    if can_chain:
        # The raw local file system (no checksums) supports concat, as HDFS does.
        original_locate = files.locate
        raw_fs = files.locate(spark, str(tmp_path))[0].getRawFileSystem()
        monkeypatch.setattr(
            files,
            "locate",
            lambda spark, path: (raw_fs, original_locate(spark, path)[1]),
        )
    df = create_df(
        spark,
        [(str(i), 'a,"b"\nc') for i in range(count)],
        "input_id string, body string",
    )
    (export_path,) = Path(
        export_csv(df.repartition(4), str(tmp_path), single_file=True)
    ).glob("[!._]*")
    with export_path.open(newline="") as file:
        header, *records = csv.reader(file)
    assert header == ["Input_id", "body"]
    assert sorted(map(tuple, records)) == sorted(collect_sorted(df))
