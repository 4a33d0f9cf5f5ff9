"""Test that resumed or rerun batch jobs produce the same tables as a single uninterrupted run."""

from datetime import datetime

import pytest
from pyspark.sql.functions import col

from carestrata.operators import joins
from carestrata.plans.bronze.audit import (
    EXAMPLE_RUN_TIME,
    append_statistics,
    read_audit_log,
)
from carestrata.plans.maintenance.claim_merge import (
    claims_incremental_merge,
    merge_batch,
    merge_feed,
    weekly_batches,
)
from carestrata.plans.maintenance.enforced_append import append_extracts
from carestrata.plans.maintenance.patients import upsert_patients
from carestrata.plans.quality.gate import check_tables
from carestrata.plans.refresh import Lakehouse, full_refresh
from carestrata.plans.silver.backfill import backfill
from carestrata.sinks.tables import YEAR_MONTH
from carestrata.sinks.versioned import VersionedTable
from carestrata.sources.bronze import Bronze, landed_files
from carestrata.sources.registry import registry_from_table
from tests.support import (
    SimulatedCrash,
    assert_same_rows,
    at,
    make_bundle,
    list_data_files,
    day,
    run_sql_spec,
    make_feed_row,
    frame,
    make_landed_file,
    patient,
    rows_shuffled_to_write,
    settings,
    stop_before_publishing,
    to_sorted_tuples,
    write_dated_folders,
)

SECOND_VERSION = "_versions/0000000002"


def test_full_refresh_resumes_after_last_completed_step(
    spark, awkward_dir, tmp_path, monkeypatch
):
    bronze = Bronze(spark, awkward_dir)
    sources = registry_from_table(spark, awkward_dir)

    def run_refresh():
        return full_refresh(
            bronze, sources, Lakehouse(spark, str(tmp_path)), "night", EXAMPLE_RUN_TIME
        )

    with stop_before_publishing(monkeypatch, "night/audit_log"), pytest.raises(
        SimulatedCrash
    ):
        run_refresh()
    silver_files = list_data_files(tmp_path / "silver")
    assert silver_files and not (tmp_path / "gold").exists()
    assert_same_rows(run_refresh(), run_sql_spec(awkward_dir, "medallion_full_refresh"))
    assert list_data_files(tmp_path / "silver") == silver_files


def test_backfill_reprocesses_only_incomplete_dates_and_dates_with_late_files(
    spark, tmp_path, layer, monkeypatch
):
    files = [
        make_landed_file(1, "Facility ID\nA\nA"),
        make_landed_file(2, "Facility ID\nA", on=2),
    ]
    bronze = Bronze(
        spark,
        write_dated_folders(
            tmp_path,
            [*files, make_landed_file(3, make_bundle(patient("p")), "patients")],
        ),
    )

    def backfill_and_get_changed_partitions() -> set[str]:
        files_before = list_data_files(layer.path("hospital_claims_by_date"))
        backfill(bronze, layer, dates_per_job=1)
        return {
            path.parent.name
            for path in files_before
            ^ list_data_files(layer.path("hospital_claims_by_date"))
        }

    with stop_before_publishing(monkeypatch, SECOND_VERSION), pytest.raises(
        SimulatedCrash
    ):
        backfill(bronze, layer, dates_per_job=1)
    assert backfill_and_get_changed_partitions() == {f"run_date={day(2)}"}
    write_dated_folders(tmp_path, [make_landed_file(4, "Facility ID\nB", hours=99)])
    assert backfill_and_get_changed_partitions() == {f"run_date={day(1)}"}
    assert backfill_and_get_changed_partitions() == set()
    assert to_sorted_tuples(backfill(bronze, layer).drop("undated_rows")) == [
        (day(1), "hospital_claims", 2, 3, 2, "done"),
        (day(1), "patients", 1, 1, 1, "done"),
        (day(2), "hospital_claims", 1, 1, 1, "done"),
        (day(2), "patients", 0, 0, 0, "missing"),
    ]


def test_audit_log_records_each_source_once_per_run(spark, tmp_path):
    def append_results(*results) -> int:
        schema = "source_name string, run_date date, row_count bigint, null_count bigint, status string"
        return append_statistics(
            VersionedTable(spark, str(tmp_path)),
            frame(spark, results, schema),
            run_time,
        )

    run_time, missing_source_result = datetime(2026, 3, 2, 6), (
        "silent",
        day(1),
        None,
        None,
        "missing",
    )
    assert append_results(missing_source_result) == 0
    assert not list(tmp_path.iterdir())
    validation_results = [
        ("claims", day(1), 5, 1, "passed"),
        ("trials", day(1), 0, 0, "empty"),
        missing_source_result,
    ]
    assert (
        append_results(*validation_results),
        append_results(*validation_results),
    ) == (2, 0)
    assert to_sorted_tuples(read_audit_log(VersionedTable(spark, str(tmp_path)))) == [
        ("claims", day(1), 5, 1, "2026-03-02T06:00:00"),
        ("trials", day(1), 0, 0, None),
    ]
    updated_result = ("claims", day(1), 9, 1, "passed")
    assert append_results(updated_result, ("trials", day(1), 4, 0, "passed")) == 0
    run_time = datetime(2026, 3, 3, 6)
    assert append_results(updated_result) == 1
    run_time = datetime(2026, 3, 4, 6)
    assert append_results(*validation_results) == 2


def test_merge_resumes_moves_restated_claims_across_partitions_and_is_idempotent(
    spark, tmp_path, monkeypatch
):
    rows = [
        make_feed_row(1, on=2),
        make_feed_row(2, on=2, hours=500),
        make_feed_row(3, on=2, period="x - 6/30/2023"),
        *[make_feed_row(4, on=9, claim_id=1, period="unreadable")] * 2,
        make_feed_row(5, on=9, claim_id=2),
        make_feed_row(6, on=9, claim_id=None),
    ]
    feed_df = frame(spark, rows, "claim_feed")
    with stop_before_publishing(monkeypatch, SECOND_VERSION), pytest.raises(
        SimulatedCrash
    ):
        merge_feed(feed_df, VersionedTable(spark, str(tmp_path), YEAR_MONTH))

    table = VersionedTable(spark, str(tmp_path))
    unaffected_dirs = table.folders_of([(2023, 6)])
    assert (merge_feed(feed_df, table), merge_feed(feed_df, table)) == ([day(9)], [])
    assert table.folders_of([(2023, 6)]) == unaffected_dirs
    merge_batch(table, weekly_batches(feed_df, [day(2)]))
    merged_rows = to_sorted_tuples(
        table.read(), "claim_id", "record_id", "year", "version_count"
    )
    assert merged_rows == [(1, 4, None, 2), (2, 2, 2025, 2), (3, 3, 2023, 1)]


def test_restating_latest_batch_does_not_rewrite_older_files_in_partition(
    spark, tmp_path
):
    table = VersionedTable(spark, str(tmp_path), YEAR_MONTH)
    rows = [
        make_feed_row(1, on=2),
        make_feed_row(2, on=2),
        make_feed_row(3, on=9),
        make_feed_row(4, on=9, claim_id=2),
    ]
    merge_feed(frame(spark, rows, "claim_feed"), table)
    [(oldest_dir,)] = to_sorted_tuples(
        table.read().filter("claim_id = 1").select(table.folder_of_row())
    )
    merge_feed(
        frame(spark, [*rows, make_feed_row(5, on=16, claim_id=3)], "claim_feed"), table
    )
    assert (
        to_sorted_tuples(table.read([oldest_dir]), "claim_id") == [(1,)]
        and oldest_dir in table.version.folders
    )
    assert to_sorted_tuples(table.read(), "claim_id", "record_id", "version_count") == [
        (1, 1, 1),
        (2, 4, 2),
        (3, 5, 2),
    ]


def test_merging_restatement_does_not_shuffle_unchanged_claims(
    spark, tmp_path, monkeypatch
):
    table = VersionedTable(spark, str(tmp_path), YEAR_MONTH)
    rows = [make_feed_row(i, on=2) for i in range(100)]
    merge_feed(frame(spark, rows, "claim_feed"), table)
    feed_df = frame(
        spark,
        [*rows, make_feed_row(100, on=9, claim_id=0), make_feed_row(101, on=9)],
        "claim_feed",
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1"}):
        with rows_shuffled_to_write(monkeypatch, table.path) as shuffled_row_counts:
            merge_feed(feed_df, table)
    assert len(shuffled_row_counts) == 1 and shuffled_row_counts[0] <= 4
    merged_rows = to_sorted_tuples(
        table.read(), "claim_id", "record_id", "version_count"
    )
    assert merged_rows == [(0, 100, 2), *((i, i, 1) for i in (*range(1, 100), 101))]


def test_merge_matches_sql_spec_when_restatements_exceed_broadcast_limit(
    spark, awkward_dir, monkeypatch
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    assert_same_rows(
        claims_incremental_merge(spark, awkward_dir),
        run_sql_spec(awkward_dir, "claims_incremental_merge"),
    )


def test_append_extracts_is_idempotent(spark, awkward_dir, tmp_path, monkeypatch):
    files_df = landed_files(spark, awkward_dir, "claim_files")
    append_extracts(
        files_df.filter(col("drop_date") == day(1)),
        VersionedTable(spark, str(tmp_path)),
    )
    with stop_before_publishing(monkeypatch, SECOND_VERSION), pytest.raises(
        SimulatedCrash
    ):
        append_extracts(files_df, VersionedTable(spark, str(tmp_path)))
    for _ in range(2):
        report_df = append_extracts(files_df, VersionedTable(spark, str(tmp_path)))
        assert_same_rows(
            report_df, run_sql_spec(awkward_dir, "claim_files_enforced_append")
        )


def test_upsert_patients_is_atomic_and_idempotent(spark, tmp_path, monkeypatch):
    def upsert(*versions):
        rows = [
            dict(zip(("patient_id", "last_name", "ingestion_timestamp"), version))
            for version in versions
        ]
        upsert_patients(
            VersionedTable(spark, str(tmp_path)), frame(spark, rows, "stored_patients")
        )

    def read_last_names() -> dict:
        return dict(
            to_sorted_tuples(
                VersionedTable(spark, str(tmp_path)).read(), "patient_id", "last_name"
            )
        )

    upsert(("a", "Stored", at(2)), ("b", "Stored", at(2)))
    updates = [("a", "Stale", at(1)), ("b", None, at(2)), ("c", "New", at(1))]
    with stop_before_publishing(monkeypatch, SECOND_VERSION), pytest.raises(
        SimulatedCrash
    ):
        upsert(*updates)
    assert read_last_names() == {"a": "Stored", "b": "Stored"}
    for _ in range(2):
        upsert(*updates)
        assert read_last_names() == {"a": "Stored", "b": None, "c": "New"}


def test_quality_gate_skips_missing_tables(spark, layer):
    layer.overwrite("patients", frame(spark, [("a",), (None,)], "patient_id string"))
    assert to_sorted_tuples(check_tables(layer)) == [
        ("patients", "patient_id", 2, 1, False)
    ]
