"""Tests for WARC round trips and replica fixity audits. Pages and corruption are synthetic."""

import gzip
import hashlib
import random
import shutil
from datetime import UTC, datetime

import pytest

from phrasemill.llm.fixity import MerkleForest, audit_replica
from phrasemill.llm.warc import RECORD_SCHEMA, read_records, write_warc
from tests.support import assert_same_rows, collect_sorted, create_df

PAGES_SCHEMA = "page_id bigint, url string, html string, record int"
FETCHED_AT = datetime(2024, 5, 1, tzinfo=UTC)


@pytest.fixture(scope="module")
def pages():
    rng = random.Random(12)
    rows = [
        (i, f"https://example.org/{i}", f"<p>é{rng.randbytes(300).hex()}", 0)
        for i in range(200)
    ]
    large_html = rng.randbytes(2_500_000).hex()
    edge_case_rows = [
        (None, None, None, None),
        (200, "x://a\r\nb", "", 0),
        (201, "x://long", large_html, 0),
    ]
    return rows + rows[:1] + edge_case_rows


@pytest.fixture(scope="module")
def original(spark, pages, tmp_path_factory):
    warc_dir = tmp_path_factory.mktemp("warc") / "original files"
    write_warc(
        create_df(spark, pages, PAGES_SCHEMA).coalesce(1),
        str(warc_dir),
        FETCHED_AT,
        file_bytes=40_000,
    )
    return warc_dir


def build_merkle_forest(spark, warc_dir, forest_dir):
    return MerkleForest.build(
        read_records(spark, str(warc_dir)),
        str(forest_dir),
        range_bytes=4_096,
        fan_out=32,
    )


def test_pages_round_trip_through_warc(spark, pages, original):
    records = read_records(spark, str(original), split_bytes=15_000).collect()
    actual = []
    for record in records:
        header, _, block = gzip.decompress(record.stored).partition(b"\r\n\r\n")
        assert header.startswith(b"WARC/1.1\r\n") and header.endswith(
            b"Content-Length: %d" % (len(block) - 4)
        )
        assert (
            (original / record.file)
            .read_bytes()[record.offset :]
            .startswith(record.stored)
        )
        actual.append((record.target_uri, block[:-4].decode()))
    expected = (
        ((url or "about:blank").replace("\r\n", ""), html or "")
        for _, url, html, _ in pages
    )
    assert sorted(actual) == sorted(expected)
    assert len({record.record_id for record in records}) == len(set(pages))
    with pytest.raises(FileExistsError):
        write_warc(create_df(spark, [], PAGES_SCHEMA), str(original), FETCHED_AT)


def test_records_cover_each_byte_of_uncompressed_and_corrupt_files_once(
    spark, tmp_path
):
    first = b"WARC/1.0\r\nwarc-record-id: <a>\r\n\r\nsee WARC/1.0\r\n\r\n"
    second = b"WARC/1.1\r\nWARC-Record-ID: <b>"
    contents = {
        "plain.warc": first + second,
        "empty.warc": b"",
        "noise.warc.gz": b"\x1f\x8b\x08" * 9,
    }
    for name, content in contents.items():
        (tmp_path / name).write_bytes(content)
    assert_same_rows(
        read_records(spark, str(tmp_path), split_bytes=7).drop("target_uri"),
        [
            ("plain.warc", 0, first, "<a>"),
            ("plain.warc", len(first), second, "<b>"),
            ("noise.warc.gz", 0, b"\x1f\x8b\x08" * 9, None),
        ],
    )


def test_audit_matches_full_record_comparison(spark, original, tmp_path):
    replica, (corrupted, truncated, intact, *_) = tmp_path / "replica", sorted(
        original.iterdir()
    )
    replica.mkdir()
    content = bytearray(corrupted.read_bytes())
    content[20_000] ^= 1
    (replica / corrupted.name).write_bytes(content)
    (replica / truncated.name).write_bytes(truncated.read_bytes()[:-2_000])
    shutil.copy(intact, replica)
    (replica / "stray.warc.gz").write_bytes(intact.read_bytes() * 4)

    record_sets = (
        read_records(spark, str(warc_dir)).collect() for warc_dir in (original, replica)
    )
    source, target = (
        {row[:2]: row.stored for row in records} for records in record_sets
    )
    expected = [
        (*key, "missing" if key in source else "extra")
        for key in source.keys() ^ target
    ]
    changed = [
        (*key, "changed")
        for key in source.keys() & target
        if source[key] != target[key]
    ]
    assert len(changed) == 2

    forests = build_merkle_forest(
        spark, original, tmp_path / "ours"
    ), build_merkle_forest(spark, replica, tmp_path / "theirs")
    assert forests[1].height > forests[0].height > 1
    assert_same_rows(
        audit_replica(*forests).select("file", "offset", "finding"), expected + changed
    )
    assert (
        collect_sorted(
            audit_replica(forests[1], MerkleForest.load(spark, f"{tmp_path}/theirs"))
        )
        == []
    )


def test_root_hashes_records_in_offset_order_and_ignores_duplicates_and_null_keys(
    spark, tmp_path
):
    rows = [("f", 9, None, None, None, 1), ("f", 0, b"a", None, None, 1)]
    edge_case_rows = [
        *rows,
        *[rows[0]] * 5_000,
        (None, 1, b"", None, None, 1),
        ("f", None, b"", None, None, 1),
    ]
    baseline_forest, edge_case_forest = (
        MerkleForest.build(
            create_df(spark, records, f"{RECORD_SCHEMA}, digest int"),
            str(tmp_path / name),
        )
        for name, records in (("plain", rows), ("odd", edge_case_rows))
    )
    hash_input = (
        f"0:{hashlib.sha256(b'a').hexdigest()} 9:{hashlib.sha256().hexdigest()}".upper()
    )
    assert collect_sorted(baseline_forest.roots()) == [
        ("f", hashlib.sha256(hash_input.encode()).hexdigest())
    ]
    assert collect_sorted(edge_case_forest.roots()) == collect_sorted(
        baseline_forest.roots()
    )
    assert collect_sorted(audit_replica(baseline_forest, edge_case_forest)) == []


def test_empty_input_produces_no_files_or_findings(spark, tmp_path):
    assert (
        collect_sorted(
            write_warc(
                create_df(spark, [], PAGES_SCHEMA), f"{tmp_path}/files", FETCHED_AT
            )
        )
        == []
    )
    forest = build_merkle_forest(spark, tmp_path / "files", tmp_path / "trees")
    assert collect_sorted(audit_replica(forest, forest)) == []
