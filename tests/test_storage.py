"""Tests for storage layers, mutable tables and the shared scratch directory."""

import random
import threading
from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import assert_true, col, lit, sha2, when

from carestrata.filesystem import FileSystem
from carestrata.operators.compaction import compact, get_partition_file_stats
from carestrata.plans.maintenance.claim_partitions import claims_compaction
from carestrata.session import preferred_settings, side_by_side
from carestrata.sinks.keyed import KeyedTable
from carestrata.sinks.tables import Layer
from carestrata.sinks.versioned import VersionedTable
from carestrata.workspace import materialize, scratch_scope, get_shared_dir
from tests.support import (
    SimulatedCrash,
    assert_same_rows,
    list_data_files,
    run_sql_spec,
    frame,
    settings,
    stop_before_publishing,
    to_sorted_tuples,
)

SCHEMA = "value string, year int"


@pytest.mark.parametrize("table_format", ["parquet", "orc"])
def test_overwrite_replaces_all_rows_and_round_trips_null_partitions(
    spark, tmp_path, table_format
):
    layer = Layer(spark, str(tmp_path), table_format)
    with settings(spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}):
        layer.overwrite("table", frame(spark, [("old", 2020)], SCHEMA), ["year"])
        stored_df = layer.publish(
            "table", frame(spark, [("new", None)], SCHEMA), ["year"]
        )
    assert to_sorted_tuples(stored_df) == [("new", None)]
    assert stored_df.dtypes == [("value", "string"), ("year", "int")]


def test_overwrite_partitions_leaves_other_partitions_untouched(spark, layer):
    layer.overwrite(
        "table", frame(spark, [("a", 2020), ("b", 2021), ("c", None)], SCHEMA), ["year"]
    )
    files_before = list_data_files(layer.location)
    layer.overwrite_partitions("table", frame(spark, [("B", 2021)], SCHEMA), ["year"])
    assert to_sorted_tuples(layer.read("table")) == [
        ("B", 2021),
        ("a", 2020),
        ("c", None),
    ]
    assert {
        path.parent.name for path in files_before ^ list_data_files(layer.location)
    } == {"year=2021"}


def test_failed_or_interrupted_overwrite_keeps_existing_rows_readable(
    spark, layer, monkeypatch
):
    failing_df = spark.range(3).filter(assert_true(col("id") < 2, "disk full").isNull())
    layer.overwrite("table", spark.range(1))
    for name in ("table", "new"):
        with pytest.raises(Exception, match="disk full"):
            layer.overwrite(name, failing_df)
    assert to_sorted_tuples(layer.read("table")) == [(0,)] and not layer.exists("new")
    with pytest.raises(FileNotFoundError):
        layer.read("new")

    def crash_before_second_rename(
        fs, path, new_path, original_rename=FileSystem.rename
    ):
        if "_drafts" in path:
            raise SimulatedCrash(path)
        original_rename(fs, path, new_path)

    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(FileSystem, "rename", crash_before_second_rename)
        layer.overwrite("table", spark.range(5, 6))
    assert to_sorted_tuples(layer.read("table")) == [(0,)]
    assert to_sorted_tuples(layer.publish("table", spark.range(7, 8))) == [(7,)]


@pytest.mark.parametrize("layout", [[], ["value"], ["year", "value"]])
def test_overwrite_partitions_rejects_mismatched_partition_columns(
    spark, layer, layout
):
    df = frame(spark, [("a", 2020)], SCHEMA).withColumn("note", lit(1))
    layer.overwrite("table", df, layout)
    with pytest.raises(ValueError, match="isn't partitioned by year"):
        layer.overwrite_partitions("table", df, ["year"])
    assert layer.read("table").count() == 1


def test_lookup_prunes_buckets_and_compacted_batches_are_deleted(spark, tmp_path):
    table = KeyedTable(
        spark,
        str(tmp_path),
        "key string, version int",
        ["key"],
        ["version"],
        lookup="key",
    )
    for batch_id in range(3):
        table.upsert(
            spark.range(200).selectExpr("string(id) AS key", f"{batch_id} AS version"),
            batch_id,
        )
    assert len({path.parents[1] for path in list_data_files(tmp_path)}) == 2
    other_files = [
        path
        for path in list_data_files(tmp_path)
        if "7" not in pq.ParquetFile(path).read()["key"].to_pylist()
    ]
    assert len(other_files) == 30
    for path in other_files:
        path.write_text("Made unreadable on purpose.")
    assert to_sorted_tuples(table.read(frame(spark, [("7",)], "key string"))) == [
        ("7", 2)
    ]


@pytest.mark.parametrize("name", ["", "..", "a/b"])
def test_layer_path_rejects_unsafe_table_names(layer, name):
    with pytest.raises(ValueError):
        layer.path(name)


def test_interrupted_commit_keeps_previous_version_readable(
    spark, tmp_path, monkeypatch
):
    path = str(tmp_path / "a table")
    VersionedTable(spark, path, ["year"]).append(frame(spark, [("a", 2020)], SCHEMA))
    with stop_before_publishing(monkeypatch, "_versions"), pytest.raises(
        SimulatedCrash
    ):
        VersionedTable(spark, path).overwrite(frame(spark, [("lost", 2020)], SCHEMA))
    table = VersionedTable(spark, path)
    assert to_sorted_tuples(table.read()) == [("a", 2020)]
    table.append(frame(spark, [("b", None)], SCHEMA))
    assert to_sorted_tuples(table.read()) == [("a", 2020), ("b", None)]
    assert len(table.unused_folders()) == 1


def test_append_rejects_schema_mismatch_and_concurrent_writer(spark, tmp_path):
    first_writer, second_writer = (
        VersionedTable(spark, str(tmp_path)) for _ in range(2)
    )
    first_writer.append(frame(spark, [("a", 2020)], SCHEMA))
    with pytest.raises(ValueError, match="year"):
        first_writer.append(frame(spark, [("a", "2020")], "value string, year string"))
    with pytest.raises(FileExistsError):
        second_writer.append(frame(spark, [("b", 2020)], SCHEMA))
    assert to_sorted_tuples(VersionedTable(spark, str(tmp_path)).read()) == [
        ("a", 2020)
    ]


def test_upsert_keeps_highest_version_per_key_and_compacts_batches(spark, tmp_path):
    rng, expected = random.Random(1), {}
    for batch_id in range(6):
        table = KeyedTable(
            spark, str(tmp_path), "key string, version int", ["key"], ["version"]
        )
        rows = [(rng.choice([*"abcdefgh", None]), rng.randrange(100)) for _ in range(6)]
        for key, version in rows:
            expected[key] = max(version, expected.get(key, 0))
        table.upsert(frame(spark, rows, "key string, version int"), batch_id)
        table.upsert(
            frame(spark, [("repeated batch", 1)], "key string, version int"), batch_id
        )
    assert sorted(to_sorted_tuples(table.read()), key=str) == sorted(
        expected.items(), key=str
    )
    assert to_sorted_tuples(
        table.read(frame(spark, [("a",), ("a",), ("z",)], "key string"))
    ) == [("a", expected["a"])]
    assert len(VersionedTable(spark, str(tmp_path)).version.folders) == 2
    with pytest.raises(ValueError, match="another checkpoint"):
        table.upsert(table.read(), 0)


def test_compaction_sizes_files_per_partition_and_recovers_from_crash(
    spark, tmp_path, monkeypatch
):
    table = VersionedTable(spark, str(tmp_path), ["year"])
    id_col = col("id")
    df = spark.range(6000).select(
        sha2(id_col.cast("string"), 256).alias("value"), (id_col % 8).alias("day")
    )
    table.append(
        df.withColumn("year", when(col("value") > "01", 2020)), apart_by=col("day")
    )
    expected = to_sorted_tuples(table.read())
    partition_bytes = dict(
        to_sorted_tuples(get_partition_file_stats(table), "year", "bytes")
    )[2020]
    with stop_before_publishing(monkeypatch, "_versions"), pytest.raises(
        SimulatedCrash
    ):
        compact(table, partition_bytes // 3)

    table = VersionedTable(spark, str(tmp_path))
    assert to_sorted_tuples(table.read()) == expected
    assert to_sorted_tuples(compact(table, partition_bytes // 3), "year", "files") == [
        (2020, 8),
        (None, 8),
    ]
    assert to_sorted_tuples(get_partition_file_stats(table), "year", "files") == [
        (2020, 3),
        (None, 1),
    ]
    assert to_sorted_tuples(table.read()) == expected
    compact(table, partition_bytes // 3)
    assert table.version.number == 2


def test_compacts_unpartitioned_table(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path))
    for _ in range(2):
        table.append(spark.range(3, numPartitions=3))
    assert to_sorted_tuples(compact(table), "files") == [(6,)]
    assert to_sorted_tuples(get_partition_file_stats(table), "files") == [(1,)]
    assert to_sorted_tuples(table.read()) == sorted([(0,), (1,), (2,)] * 2)


def test_compacts_daily_appends_into_one_file_per_month_without_data_loss(
    spark, awkward_dir
):
    monthly_stats = claims_compaction(spark, awkward_dir).toArrow()
    assert_same_rows(
        monthly_stats.drop_columns(["files_before", "files_after"]),
        run_sql_spec(awkward_dir, "monthly_feed_totals"),
    )
    assert set(monthly_stats["files_after"].to_pylist()) == {1}
    deliveries = to_sorted_tuples(
        run_sql_spec(awkward_dir, "typed_claims"),
        "origin",
        "year",
        "month",
        "drop_date",
    )
    drop_date_counts = Counter(
        (year, month) for origin, year, month, _ in set(deliveries) if origin == "feed"
    )
    assert {
        (year, month): files
        for year, month, files in to_sorted_tuples(
            monthly_stats, "year", "month", "files_before"
        )
    } == drop_date_counts


def test_scratch_scope_deletes_only_its_own_directories(spark):
    shared_dir = Path(get_shared_dir(spark))
    outer_df = materialize(spark.range(2), "kept")
    dirs_before = set(shared_dir.iterdir())
    with scratch_scope(spark):
        side_by_side(spark, [lambda: materialize(outer_df, "passing")])
        assert [
            path.name.split("-")[0] for path in set(shared_dir.iterdir()) - dirs_before
        ] == ["passing"]
    assert set(shared_dir.iterdir()) == dirs_before
    assert outer_df.count() == 2


def test_preferred_settings_apply_until_last_scope_exits_and_do_not_override_session(
    spark,
):
    config_key = "carestrata.test.setting"
    entry_barrier = threading.Barrier(2)
    first_exited = threading.Event()

    def exit_scope_first():
        with preferred_settings(spark, {config_key: "preferred"}):
            entry_barrier.wait(30)
        first_exited.set()

    def read_after_first_exit():
        with preferred_settings(spark, {config_key: "preferred"}):
            entry_barrier.wait(30)
            first_exited.wait(30)
            return spark.conf.get(config_key, None)

    assert side_by_side(spark, [exit_scope_first, read_after_first_exit]) == [
        None,
        "preferred",
    ]
    assert spark.conf.get(config_key, None) is None
    with settings(spark, {config_key: "own"}), preferred_settings(
        spark, {config_key: "preferred"}
    ):
        assert spark.conf.get(config_key) == "own"
