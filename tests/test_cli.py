"""End-to-end CLI tests, from date-partitioned source files to the gold layer."""

import json
import shlex
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from carestrata.cli import CHECK_FAILED, ERROR, main
from tests.support import (
    make_bundle,
    make_feed_row,
    make_landed_file,
    patient,
    make_study_document,
    write_dated_folders,
    write_rows,
)

TRIAL = {
    "identificationModule": {"nctId": "T1"},
    "statusModule": {"startDateStruct": {"date": "May 2020"}},
}
FILES = [
    make_landed_file(
        1,
        "Facility ID,Period,Avg Spndg Per EP (Hospital)\n007,1/1/2025 - 3/31/2025,12.5",
    ),
    make_landed_file(
        2,
        make_bundle(patient("p1", gender="female"), patient("p2", gender="F")),
        "patients",
    ),
    make_landed_file(3, make_study_document(TRIAL), "trials"),
    make_landed_file(4, "", "trials", on=2),
]


@pytest.fixture
def run(spark, tmp_path, capsys):
    """Provide a CLI runner that expands ``~`` to ``tmp_path``, checks the exit code and returns stdout without spaces."""
    bronze = Path(write_dated_folders(tmp_path, FILES))
    write_rows(
        bronze / "claim_feed.parquet" / "0.parquet",
        "claim_feed",
        [make_feed_row(1), make_feed_row(2, on=2, period="x")],
    )
    formats = {"claims": "csv", "patients": "fhir_json", "trials": "json"}
    sources = [
        {"name": name, "format": fmt, "path": f"bronze/{name}/{{{{ ds }}}}/"}
        for name, fmt in formats.items()
    ]
    (tmp_path / "sources.json").write_text(json.dumps({"sources": sources}))

    def run_command(command: str, expected_exit_code: int = 0) -> str:
        assert (
            main([arg.replace("~", str(tmp_path)) for arg in shlex.split(command)])
            == expected_exit_code
        )
        return capsys.readouterr().out.replace(" ", "")

    return run_command


def test_daily_steps_run_individually(run):
    validate = "validate --bronze ~/bronze --registry ~/sources.json --audit-log ~/audit --dates"
    assert "|patients|2026-03-01|1|2|0|passed|" in run(f"{validate} 2026-03-01")
    assert "|trials|2026-03-02|1|0|0|empty|" in run(
        f"{validate} 2026-03-02", CHECK_FAILED
    )
    run("silver --bronze ~/bronze --silver ~/silver")
    run("backfill --bronze ~/bronze --silver ~/silver")
    assert "|hospital_claims|facility_id|1|0|true|" in run("gate --silver ~/silver")
    layer_args = "--silver ~/silver --gold ~/gold"
    assert "|trial_completion_rates|view|1|" in run(f"models {layer_args}")
    cohorts = run(
        f"models {layer_args} --as-of 1990-01-01 --sql 'TABLE patient_cohort_summary'"
    )
    assert "|Pediatric(0-17)|female|1|" in cohorts
    assert "|stg_patients|gender|accepted_values|1|false|" in run(
        f"test-models {layer_args}", CHECK_FAILED
    )
    run(f"test-models {layer_args} --select stg_claims")
    assert "|patient_id|" in run(f"unified-view {layer_args}")


def test_exports_are_validated_profiled_and_loaded(run):
    validate = "validate-exports --bronze ~/bronze --registry ~/sources.json --audit-log ~/audit"
    assert "|claims|2026-03-01|1|1|0|passed|" in run(
        f"{validate} --run-date 2026-03-01"
    )
    assert "|nct_id|1|1|0.0|" in run(
        "profile-export --input ~/bronze/trials/2026-03-01 --format json"
    )
    run("load-export --input ~/bronze/claims/2026-03-01 --format csv --silver ~/silver")
    assert "|hospital_claims|facility_id|1|0|true|" in run("gate --silver ~/silver")


def test_refresh_runs_all_steps(run):
    output = run(
        "refresh --bronze ~/bronze --registry ~/sources.json --lakehouse ~/lakehouse --run-id first"
    )
    assert (
        "|audit_log|bronze|4|" in output and "|patient_cohort_summary|gold|2|" in output
    )


def test_profile_skips_source_types_without_files(run, caplog):
    assert "|Patient|2|2|" in run("profile --bronze ~/bronze")
    assert "resource_type" not in run("profile --bronze ~/bronze --dates 2026-03-02")
    assert "no patient_bundles to profile" in caplog.text


def test_incremental_load_and_maintenance_commands_update_tables(run, tmp_path):
    run("load-feed --bronze ~/bronze --silver ~/silver")
    run("load-feed --bronze ~/bronze --silver ~/silver --months 2025-01-01 2025-01-31")
    run("merge-claims --bronze ~/bronze --table ~/claims")
    assert "|2025|1|1|" in run("compact --table ~/claims")
    run("merge-patients --bronze ~/bronze --table ~/patients")
    assert "|appended|1|" in run("append-extracts --bronze ~/bronze --table ~/extracts")
    run("stream --job feed-records --bronze ~/bronze --target ~/live")
    run("quarantine --bronze ~/bronze --target ~/quarantine")
    assert pq.read_table(tmp_path / "quarantine" / "quarantined_files")[
        "reason"
    ].to_pylist() == ["empty_file"]
    assert pq.read_table(tmp_path / "quarantine" / "quarantined_claims")[
        "reasons"
    ].to_pylist() == ["bad_period"]


def test_mask_requires_salt_and_does_not_leak_salt_or_pii(run, tmp_path):
    (tmp_path / "salt").write_text("\n")
    run("mask --bronze ~/bronze --gold ~/gold --salt-file ~/salt", ERROR)
    # Dummy salt for this test only.
    (tmp_path / "salt").write_text("pepper\n")
    run("mask --bronze ~/bronze --gold ~/gold --salt-file ~/salt")
    rows = pq.read_table(tmp_path / "gold" / "patient_claims_masked").to_pylist()
    assert len(rows) == 2
    assert not any(secret in str(rows) for secret in ("pepper", "Voss", "p1"))


def test_query_results_and_trained_models_are_persisted(run, tmp_path):
    assert "claims_current:" in run("queries")
    run("query --name trials_bronze_to_silver --bronze ~/bronze --output ~/result")
    assert pq.read_table(tmp_path / "result")["nct_id"].to_pylist() == ["T1"]
    run("train --learner trial-completion --bronze ~/bronze --target ~/learned")
    assert pq.read_table(tmp_path / "learned" / "scores")["role"].to_pylist() == [
        "score"
    ]
    assert (tmp_path / "learned" / "model" / "holdout_quality.json").exists()


def test_query_accepts_parameters(run, caplog):
    query = "query --name claims_time_range_read --bronze ~/bronze --parameters"
    assert "|2025-01-31|" in run(f"{query} first=2025-01-31 last=2025-01-31")
    assert "|2025-01-31|" not in run(f"{query} last=2025-01-30")
    run(f"{query} until=2025-01-30", ERROR)
    assert "It has: first, last" in caplog.text


def test_date_without_files_does_not_truncate_table(run):
    silver = "silver --bronze ~/bronze --silver ~/silver --tables clinical_trials"
    run(silver)
    run(f"{silver} --dates 2026-03-09", ERROR)
    assert "|clinical_trials|nct_id|1|0|true|" in run("gate --silver ~/silver")


def test_failed_command_returns_error_exit_code(run):
    run("backfill --bronze ~/nowhere --silver ~/silver", ERROR)


def test_merged_silver_layer_is_readable_and_rejects_other_load_modes(run):
    layer_args = "--silver ~/silver --gold ~/gold"
    daily = f"daily --bronze ~/bronze --registry ~/sources.json --audit-log ~/audit {layer_args} --run-date"
    assert "|2026-03-02|patients|2|2|0|" in run(
        f"{daily} 2026-03-02 --catch-up", CHECK_FAILED
    )
    run("silver --bronze ~/bronze --silver ~/silver --tables patients", ERROR)
    run(f"load-erasable --bronze ~/bronze {layer_args}", ERROR)
    assert "|2026-03-01|patients|2|0|0|" in run(f"{daily} 2026-03-01")
    assert "|hospital_claims|facility_id|1|0|true|" in run("gate --silver ~/silver")
    assert "|stg_patients|view|2|" in run(f"models {layer_args} --select stg_patients")


def test_erase_fails_while_stale_partitions_contain_patient(run, tmp_path):
    write_rows(tmp_path / "requests.parquet", "stored_patients", [{"patient_id": "p2"}])
    layer_args = "--bronze ~/bronze --silver ~/silver --gold ~/gold"
    run(f"load-erasable {layer_args}")
    output = run(f"erase {layer_args} --requests ~/requests.parquet", CHECK_FAILED)
    assert "|patients|1980|5|2|1|1|" in output and output.endswith(
        "/year=1980/month=5\n"
    )
