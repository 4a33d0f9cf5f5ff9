"""Tests that streaming jobs produce exact results despite out-of-order input and crashes around commits."""

import random
from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from carestrata.functions.cohorts import REPORT_DATE
from carestrata.sources.bronze import Bronze
from carestrata.streaming.claims import (
    EXTRACT_RECORDS_TABLE,
    get_feed_audit_table,
    read_feed_records,
)
from carestrata.streaming.inputs import replay
from carestrata.streaming.jobs import STREAMING_JOBS, start_job
from carestrata.streaming.patient_claims import read_live_view
from carestrata.streaming.patients import read_cohort_counts, read_current_patients
from carestrata.streaming.trials import read_status_changes
from tests.awkward_tables import generate_edge_case_tables
from tests.support import (
    assert_same_rows,
    make_bundle,
    run_sql_spec,
    make_feed_row,
    make_landed_file,
    patient,
    settings,
    stop_before_publishing,
    to_sorted_tuples,
    write_dated_folders,
    write_rows,
    write_tables,
)

# Job name -> (SQL spec for the expected output, output reader, last table committed in each micro-batch).
JOBS = {
    "claim-files": (
        "stream_claim_files_to_silver",
        lambda layer: layer.read(EXTRACT_RECORDS_TABLE),
        None,
    ),
    "feed-records": ("stream_claims_dedup", read_feed_records, "feed_records"),
    "feed-audit": (
        "stream_feed_audit",
        lambda layer: get_feed_audit_table(layer).read(),
        "feed_audit",
    ),
    "patients": ("stream_patients_upsert", read_current_patients, "current_patients"),
    "cohort-counts": (
        "stream_cohort_summary",
        read_cohort_counts,
        "cohort_counts_members",
    ),
    "patient-claims": (
        "stream_patient_claims_view",
        read_live_view,
        "live_patient_claims",
    ),
    "trial-statuses": (
        "stream_trial_status_changes",
        read_status_changes,
        "trial_status_changes",
    ),
}


@pytest.fixture(autouse=True)
def few_partitions(spark):
    with settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield


def delete_last_commit(layer) -> None:
    """Delete the latest checkpoint commit to simulate a crash right after a micro-batch is written to the sink."""
    commit = max(Path(layer.location).glob("*_checkpoint/commits/[0-9]"))
    commit.unlink()
    commit.with_name(f".{commit.name}.crc").unlink(missing_ok=True)


@pytest.mark.parametrize("job", STREAMING_JOBS)
def test_output_is_independent_of_input_order_batching_and_crashes(
    spark, tmp_path, layer, monkeypatch, job
):
    spec_name, read_output, last_committed_table = JOBS[job]
    tables = generate_edge_case_tables(seed=11)
    bronze = Bronze(spark, str(tmp_path / "landing"))
    for rows in tables.values():
        random.Random(1).shuffle(rows)

    def write_input_batch(batch_index: int) -> None:
        for table in STREAMING_JOBS[job][1]:
            write_rows(
                Path(bronze.location, f"{table}.parquet", f"{batch_index}.parquet"),
                table,
                tables[table][batch_index::3],
            )

    def run_job() -> None:
        job_kwargs = {"as_of": REPORT_DATE} if job == "cohort-counts" else {}
        start_job(job, bronze, layer, **job_kwargs).awaitTermination()

    write_input_batch(0)
    run_job()
    write_input_batch(1)
    if last_committed_table:
        with stop_before_publishing(
            monkeypatch, f"/{last_committed_table}/"
        ), pytest.raises(StreamingQueryException):
            run_job()
    run_job()
    delete_last_commit(layer)
    run_job()
    write_input_batch(2)
    run_job()

    expected = run_sql_spec(write_tables(tmp_path / "whole", **tables), spec_name)
    assert_same_rows(read_output(layer).select(*expected.column_names), expected)


def test_live_view_updates_after_each_batch(spark, tmp_path, layer):
    steps = [
        ([make_feed_row(1), make_feed_row(2)], [], []),
        (
            [],
            [make_landed_file(1, make_bundle(patient("p1", "Voss")), on=2)],
            [(1, "Voss"), (2, "Voss")],
        ),
        (
            [],
            [make_landed_file(2, make_bundle(patient("p1", "Lund")), on=3)],
            [(1, "Lund"), (2, "Lund")],
        ),
        (
            [make_feed_row(3, on=2, claim_id=1, facility_id=None)],
            [make_landed_file(3, make_bundle(patient("p1", "Old")))],
            [(2, "Lund")],
        ),
    ]
    for step, (feed_rows, bundles, expected) in enumerate(steps):
        for table, rows in {
            "claim_feed": feed_rows,
            "patient_bundles": bundles,
        }.items():
            write_rows(tmp_path / f"{table}.parquet" / f"{step}.parquet", table, rows)
        start_job(
            "patient-claims", Bronze(spark, str(tmp_path)), layer
        ).awaitTermination()
        assert (
            to_sorted_tuples(read_live_view(layer), "claim_id", "last_name") == expected
        )


def test_cohort_counts_update_on_corrections_and_year_rollover(spark, tmp_path, layer):
    steps = [
        (
            2026,
            [patient("a", birthDate="2009-1-1"), patient("b")],
            {"Pediatric (0-17)": 1, "Adult (35-65)": 1},
        ),
        (2026, [patient("b", birthDate="2020-1-1")], {"Pediatric (0-17)": 2}),
        (
            2027,
            [patient("b", birthDate=None)],
            {"Young Adult (18-35)": 1, "Senior (65+)": 1},
        ),
    ]
    for step, (year, patients, expected) in enumerate(steps, 1):
        location = write_dated_folders(
            tmp_path,
            [make_landed_file(step, make_bundle(*patients), "patients", on=step)],
        )
        start_job(
            "cohort-counts", Bronze(spark, location), layer, as_of=date(year, 1, 1)
        ).awaitTermination()
        assert (
            dict(
                to_sorted_tuples(
                    read_cohort_counts(layer), "age_group", "patient_count"
                )
            )
            == expected
        )


def test_discovers_files_in_dated_folders_regardless_of_age(spark, tmp_path, layer):
    for file in [
        make_landed_file(1, "Facility ID\nnew", on=29),
        make_landed_file(2, "a,A\n1,2", on=29),
        make_landed_file(3, "Facility ID\nold"),
    ]:
        start_job(
            "claim-files", Bronze(spark, write_dated_folders(tmp_path, [file])), layer
        ).awaitTermination()
    assert to_sorted_tuples(layer.read(EXTRACT_RECORDS_TABLE), "facility_id") == [
        ("new",),
        ("old",),
    ]


def test_age_groups_are_recomputed_for_current_date_without_new_input(
    spark, tmp_path, layer
):
    bundle_file = make_landed_file(
        1,
        make_bundle(patient("a", birthDate=f"{date.today().year - 25}-1-1")),
        "patients",
    )
    bronze = Bronze(spark, write_dated_folders(tmp_path, [bundle_file]))
    for as_of, expected_group in (
        (date(date.today().year - 20, 1, 1), "Pediatric (0-17)"),
        (None, "Young Adult (18-35)"),
    ):
        start_job("cohort-counts", bronze, layer, as_of=as_of).awaitTermination()
        assert to_sorted_tuples(
            read_cohort_counts(layer), "age_group", "patient_count"
        ) == [(expected_group, 1)]


def test_replay_limits_micro_batch_size_by_bytes(spark, tmp_path):
    for record_id in range(6):
        write_rows(
            tmp_path / "claim_feed.parquet" / f"{record_id}.parquet",
            "claim_feed",
            [make_feed_row(record_id)],
        )
    row_counts = []
    stream_df = replay(spark, str(tmp_path), "claim_feed", batch_bytes=100)
    writer = stream_df.writeStream.foreachBatch(
        lambda batch_df, _: row_counts.append(batch_df.count())
    )
    writer.trigger(availableNow=True).start(
        checkpointLocation=str(tmp_path / "checkpoint")
    ).awaitTermination()
    assert row_counts == [1] * 6
