"""Tests for atomic table writes and scratch storage under the shared directory."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from phrasemill.storage.scratch import ScratchTables, materialize, shared_root
from phrasemill.storage.stages import Stages
from phrasemill.storage.tables import (
    KeyedTable,
    LayeredTable,
    PartitionedTable,
    Table,
    stacked,
)
from tests.support import (
    collect_sorted,
    stopped_before_completing,
    create_df,
    list_versions,
)

KEY_VALUE_SCHEMA = "key string, value int"


def test_read_ignores_incomplete_versions(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    with stopped_before_completing(tmp_path):
        table.write(spark.range(1))
    with pytest.raises(FileNotFoundError):
        table.read()

    table.write(spark.range(2))
    with stopped_before_completing(tmp_path):
        table.write(spark.range(3))
    assert table.read().count() == 2

    table.write(spark.range(4))
    assert [table.read(version).count() for version in table.history()] == [4, 2]


def test_write_overwrites_only_affected_partitions(spark, tmp_path):
    table = PartitionedTable(spark, str(tmp_path), "key")
    assert collect_sorted(table.read(KEY_VALUE_SCHEMA)) == []
    table.write(create_df(spark, [("a", 1), ("b", 2), ("b", 3)], KEY_VALUE_SCHEMA))
    table.write(create_df(spark, [("b", 4), ("c", 5)], KEY_VALUE_SCHEMA))
    with stopped_before_completing(tmp_path):
        table.write(create_df(spark, [("a", 6), ("d", 7)], KEY_VALUE_SCHEMA))
    (tmp_path / "v000001" / "_COMPLETE.json").write_text("older markers aren't read")
    assert collect_sorted(table.read(KEY_VALUE_SCHEMA)) == [
        ("a", 1),
        ("b", 4),
        ("c", 5),
    ]


def test_upsert_keeps_latest_value_per_key_across_compactions(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["key"])
    expected = {}
    for changes in (
        {"a": 1, "b": 1},
        {"b": 2, "c": 2},
        {"b": None},
        {},
        {"a": 5, "d": 5},
    ):
        table.upsert(create_df(spark, changes.items(), KEY_VALUE_SCHEMA))
        expected |= changes
        assert collect_sorted(table.read()) == sorted(expected.items())


def test_small_appends_have_bounded_write_amplification(spark, tmp_path):
    LayeredTable(spark, str(tmp_path), stacked).replace(spark.range(0))
    rewritten_row_counts = []

    def combine(layers):
        rewritten_row_counts.append(stacked(layers).count())
        return stacked(layers).coalesce(1)

    table = LayeredTable(spark, str(tmp_path), combine)
    for batch_id in range(64):
        table.add(
            spark.range(batch_id * 1_000, (batch_id + 1) * 1_000, numPartitions=1),
            batch_id,
        )
    assert sum(rewritten_row_counts) <= 4 * 64_000
    assert len(table.layers()) <= 8 and table.last_batch() == 63

    table.retire()
    assert table.superseded() == [
        f"{tmp_path}/v000001"
    ], "an earlier run's version stays"
    assert len(list_versions(tmp_path)) == len(table.layers()) + 1
    assert table.read().distinct().count() == table.read().count() == 64_000


def test_lookup_in_large_table_returns_latest_rows(shuffling_spark, tmp_path):
    table = KeyedTable(shuffling_spark, str(tmp_path), ["key"])
    table.replace(
        shuffling_spark.range(5_000).selectExpr("string(id) AS key", "0 AS value")
    )
    table.upsert(
        shuffling_spark.range(0, 6_000, 2).selectExpr("string(id) AS key", "1 AS value")
    )
    keys_df = create_df(
        shuffling_spark,
        [(key, None) for key in ("1", "2", "2", "5001", "5002")],
        KEY_VALUE_SCHEMA,
    )
    assert collect_sorted(table.lookup(keys_df)) == [("1", 0), ("2", 1), ("5002", 1)]


def test_resume_requires_same_input(spark, tmp_path):
    Stages.resuming(spark, str(tmp_path), "may").table("stage").write(spark.range(1))
    assert not Stages.resuming(spark, str(tmp_path), "may").due("stage")
    assert Stages(spark, str(tmp_path)).due("stage")
    with pytest.raises(ValueError, match="holds a run over may"):
        Stages.resuming(spark, str(tmp_path), "june")


def test_scratch_cleanup_deletes_only_its_own_directory(spark):
    root = Path(spark.conf.get("spark.checkpoint.dir"))
    retained_df = materialize(spark.range(3), "kept")
    paths_before = set(root.iterdir())
    with ScratchTables(spark, "kept") as scratch:
        assert scratch.materialize(retained_df).count() == 3
        assert set(root.iterdir()) > paths_before
    assert set(root.iterdir()) == paths_before
    assert all(str(root) in path for path in retained_df.inputFiles())


def test_shared_root_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    assert (
        shared_root(
            SimpleNamespace(
                sparkContext=context, conf={"spark.checkpoint.dir": "/shared/"}
            )
        )
        == "/shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_root(SimpleNamespace(sparkContext=context, conf={}))
