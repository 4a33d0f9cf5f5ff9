"""Tests for the layout and contents of the tables that jobs persist, beyond their query results."""

import json
from datetime import date
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from carestrata.plans.bronze.registry_load import load_sources
from carestrata.plans.maintenance.claim_partitions import (
    RECORDS_TABLE,
    refresh_months,
    write_claim_records,
)
from carestrata.plans.models.project import run_models
from carestrata.plans.quality.quarantine import (
    ACCEPTED_CLAIMS_TABLE,
    QUARANTINED_CLAIMS_TABLE,
    quarantine_claims,
)
from carestrata.plans.silver.build import build_silver
from carestrata.plans.silver.claims import claims_latest_per_facility
from carestrata.plans.silver.patients import write_silver_patients
from carestrata.sources.bronze import Bronze
from carestrata.sources.registry import Source
from carestrata.sources.tables import load_table
from tests.support import (
    make_bundle,
    list_data_files,
    make_feed_row,
    frame,
    make_landed_file,
    patient,
    make_study_document,
    to_sorted_tuples,
    write_tables,
)


def folders(table_path: str) -> set[str]:
    return {
        str(path.parent.relative_to(Path(table_path)))
        for path in list_data_files(table_path)
    }


def test_claims_and_patients_are_partitioned_by_month_and_trials_are_unpartitioned(
    spark, tmp_path, layer
):
    data_dir = write_tables(
        tmp_path,
        claim_files=[make_landed_file(1, "Facility ID,Period\n1,x - 3/31/2025")],
        patient_bundles=[make_landed_file(1, make_bundle(patient("p1")))],
        trial_documents=[make_landed_file(1, make_study_document({}))],
    )
    build_silver(Bronze(spark, data_dir), layer)
    assert folders(layer.path("hospital_claims")) == {"year=2025/month=3"}
    assert folders(layer.path("patients")) == {"year=1980/month=5"}
    assert folders(layer.path("clinical_trials")) == {"."}


def test_models_reflect_only_latest_load_and_cohorts_are_sorted(spark, layer):
    birth_dates = {"a": "2020-1-1", "b": "1930-1-1", "c": "1980-1-1"}
    latest_load = [
        patient(patient_id, birthDate=birth_date, gender="male")
        for patient_id, birth_date in birth_dates.items()
    ]
    for patients in (
        [patient("replaced", birthDate="2000-1-1")],
        [*latest_load, patient("d", gender="female")],
    ):
        write_silver_patients(
            frame(
                spark, [make_landed_file(1, make_bundle(*patients))], "patient_bundles"
            ),
            layer,
        )
        run_models(layer, layer, ["patient_cohort_summary"])
    assert spark.sql("SELECT * FROM patient_cohort_summary").collect() == [
        ("Adult (35-65)", "female", 1),
        ("Adult (35-65)", "male", 1),
        ("Pediatric (0-17)", "male", 1),
        ("Senior (65+)", "male", 1),
    ]


def test_each_record_is_either_accepted_or_quarantined(spark, awkward_dir, layer):
    feed_df = load_table(spark, awkward_dir, "claim_feed")
    quarantine_claims(feed_df, layer)
    accepted_df = layer.read(ACCEPTED_CLAIMS_TABLE)
    quarantined_df = layer.read(QUARANTINED_CLAIMS_TABLE)
    combined_df = accepted_df.select("record_id").union(
        quarantined_df.select("record_id")
    )
    assert to_sorted_tuples(combined_df) == sorted(
        set(to_sorted_tuples(feed_df, "record_id"))
    )
    accepted_rows = to_sorted_tuples(
        accepted_df, "facility_id", "standardized_date", "avg_spending_hospital"
    )
    assert accepted_rows and all(
        None not in row and row[-1] > 0 for row in accepted_rows
    )


def test_load_sources_accepts_arbitrary_partition_values_and_skips_unknown_formats(
    spark, tmp_path, layer, caplog
):
    wards = ["007", "7", "../a b", "é" * 300, "__HIVE_DEFAULT_PARTITION__"]
    data_dir = write_tables(
        tmp_path, claim_files=[make_landed_file(1, "\n".join(["Ward Name", *wards]))]
    )
    sources = [
        Source("mirror", "xml", "bronze/"),
        Source("wards", "csv", "bronze/", partition_by="Ward-Name"),
    ]
    assert load_sources(Bronze(spark, data_dir), sources, layer) == sources[1:]
    assert "Unknown format: xml" in caplog.text
    assert len(folders(layer.path("wards_records"))) == len(wards)
    assert to_sorted_tuples(layer.read("wards_records"), "partition_value") == sorted(
        (ward,) for ward in wards
    )


def test_load_sources_preserves_full_records_and_logs_missing_fields(
    spark, tmp_path, layer, caplog
):
    resources = [
        patient("a", address=[{"state": "OR"}]),
        {"resourceType": "Observation", "valueString": "trace"},
    ]
    data_dir = write_tables(
        tmp_path,
        claim_files=[make_landed_file(1, "State,Partition\nOR,mine")],
        patient_bundles=[make_landed_file(1, make_bundle(*resources), "wards")],
    )
    sources = [
        Source("c", "csv", "bronze/claims", partition_by="State"),
        Source("w", "fhir_json", "bronze/w", True),
    ]
    load_sources(Bronze(spark, data_dir), sources, layer)
    assert to_sorted_tuples(layer.read("c_records"), "partition", "other_columns") == [
        ("OR", [("partition", "mine")])
    ]
    stored_rows = to_sorted_tuples(layer.read("w_records"), "position", "record_json")
    assert [
        json.loads(record_json)["resource"] for _, record_json in stored_rows
    ] == resources
    assert "absent or mistyped fields: id in 1" in caplog.text


def test_feed_schema_drift_is_logged_without_failing_load(spark, tmp_path, caplog):
    path = f"{write_tables(tmp_path, claim_feed=[make_feed_row(1)])}/claim_feed.parquet"
    drifted_table = pq.read_table(path).drop_columns(["period", "facility_name"])
    pq.write_table(drifted_table.append_column("facility_name", pa.array([7])), path)
    assert to_sorted_tuples(
        claims_latest_per_facility(spark, str(tmp_path)), "facility_name", "period"
    ) == [("7", None)]
    assert (
        "Missing column: period" in caplog.text
        and "facility_name is bigint, not string" in caplog.text
    )


def test_logs_bundles_with_type_mismatches_or_excessive_nesting(spark, layer, caplog):
    deeply_nested_json = (
        '{"x": ' + "[" * 1100 + "]" * 1100 + ", " + make_bundle(patient("deep"))[1:]
    )
    bodies = [
        deeply_nested_json,
        '{"x": "' + "[" * 1100,
        make_bundle(patient("a", name=7)).replace("[{", "[5, {", 1),
    ]
    write_silver_patients(
        frame(
            spark,
            [make_landed_file(*file) for file in enumerate(bodies)],
            "patient_bundles",
        ),
        layer,
    )
    assert to_sorted_tuples(layer.read("patients"), "patient_id") == [("a",)]
    assert "2 bodies are unreadable, 1 of them for being nested" in caplog.text
    assert (
        "1 bodies hold a field of an unexpected type" in caplog.text
        and "last_name in 1" in caplog.text
    )


def test_refresh_months_clears_partitions_with_no_source_rows(spark, layer):
    rows = [
        make_feed_row(month, period=f"x - {month}/1/2025") for month in (1, 2, 3, 13)
    ]
    write_claim_records(frame(spark, rows, "claim_feed"), layer)
    for source_rows, expected_ids in ((rows[:1], [1, 3, 13]), ([], [3, 13])):
        refresh_months(
            frame(spark, source_rows, "claim_feed"),
            layer,
            date(2025, 1, 1),
            date(2025, 2, 1),
        )
        assert [
            record_id
            for (record_id,) in to_sorted_tuples(layer.read(RECORDS_TABLE), "record_id")
        ] == expected_ids
