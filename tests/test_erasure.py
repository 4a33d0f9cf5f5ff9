"""Tests that erasure removes a patient's linked IDs from every table, blocks re-ingestion and retains other patients."""

from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest

from carestrata.operators import joins
from carestrata.plans.maintenance.erasure import RESOURCE_FIELDS, ErasableTables
from carestrata.plans.silver.claims import claims_current, claims_standardize
from carestrata.plans.silver.clinical import materialize_resources
from carestrata.sinks.versioned import MergedLayer
from tests.support import (
    SimulatedCrash,
    make_bundle,
    list_data_files,
    make_feed_row,
    frame,
    make_landed_file,
    patient,
    rows_shuffled_to_write,
    settings,
    stop_before_publishing,
    to_sorted_tuples,
    write_tables,
)

ERASED_IDS = {"asks", "alias", "no bundle"}
RETAINED_IDS = {
    "patients": ["ASKS", "stays", None],
    "encounters": ["stays"],
    "claims": ["asks ", "stays", "stays", None],
    "patient_claims": ["stays"],
}


@pytest.fixture
def open_tables(spark, tmp_path):
    return lambda: ErasableTables(
        *(
            MergedLayer(spark, str(tmp_path / "kept" / name))
            for name in ("silver", "gold")
        )
    )


@pytest.fixture
def deliveries(spark, tmp_path):
    patients = [
        patient(patient_id) for patient_id in ("asks", "alias", "ASKS", None)
    ] + [patient("stays", birthDate="1950-01-01")]
    encounters = [
        {
            "resourceType": "Encounter",
            "id": patient_id,
            "subject": {"reference": patient_id},
        }
        for patient_id in ("alias", "stays")
    ]
    claim_patient_ids = ["asks", "asks ", "no bundle", "stays", None, "stays"]
    feed = [
        make_feed_row(i, patient_id=patient_id)
        for i, patient_id in enumerate(claim_patient_ids)
    ]
    feed.append(make_feed_row(9, on=2, claim_id=5, patient_id="alias"))
    data_dir = write_tables(
        tmp_path / "in",
        claim_feed=feed,
        patient_bundles=[make_landed_file(1, make_bundle(*patients, *encounters))],
    )
    resources = materialize_resources(spark, data_dir, **RESOURCE_FIELDS)
    return (
        resources,
        claims_standardize(spark, data_dir),
        claims_current(spark, data_dir),
    )


def erase(
    spark,
    tables: ErasableTables,
    ids=("asks", "asks", "no bundle", None),
    linked=("asks", "alias"),
):
    clusters_df = frame(
        spark,
        [(patient_id, min(linked)) for patient_id in linked],
        "patient_id string, master_id string",
    )
    return tables.erase(
        frame(spark, [(patient_id,) for patient_id in ids], "patient_id string"),
        clusters_df,
    )


def get_visible_ids(tables: ErasableTables) -> dict[str, list]:
    return {
        name: [row[0] for row in to_sorted_tuples(table.read(), "patient_id")]
        for name, table in tables.tables.items()
    }


def find_folders_with_erased_rows(tmp_path) -> set[Path]:
    files = [
        path
        for path in list_data_files(tmp_path / "kept")
        if "erased_ids" not in path.parts
    ]
    return {
        path.parent
        for path in files
        if ERASED_IDS & set(pq.ParquetFile(path).read()["patient_id"].to_pylist())
    }


def test_erased_patients_are_purged_from_files_and_not_reingested(
    spark, tmp_path, open_tables, deliveries
):
    tables = open_tables()
    tables.load(*deliveries)
    unaffected_files = {
        path for path in list_data_files(tmp_path / "kept") if "year=1950" in path.parts
    }
    assert to_sorted_tuples(erase(spark, tables)) == [
        ("claims", 2025, 1, 7, 3, 4),
        ("encounters", None, None, 2, 1, 1),
        ("patient_claims", None, None, 3, 2, 1),
        ("patients", 1950, 1, 1, 0, 1),
        ("patients", 1980, 5, 4, 2, 2),
    ]
    files = list_data_files(tmp_path / "kept")
    assert unaffected_files and unaffected_files <= files
    assert get_visible_ids(tables) == RETAINED_IDS
    assert not find_folders_with_erased_rows(tmp_path) and not tables.leftovers()

    assert set(to_sorted_tuples(erase(spark, open_tables()), "rows_erased")) == {(0,)}
    assert list_data_files(tmp_path / "kept") == files
    open_tables().load(*deliveries)
    assert get_visible_ids(open_tables()) == RETAINED_IDS
    assert not find_folders_with_erased_rows(tmp_path)

    erase(spark, open_tables(), ids=(), linked=("alias", "ASKS"))
    assert get_visible_ids(open_tables())["patients"] == ["stays", None]


def test_erasure_does_not_shuffle_retained_rows(
    spark, open_tables, deliveries, monkeypatch
):
    tables = open_tables()
    tables.load(*deliveries)
    schemas = [table.schema.simpleString() for table in tables.tables.values()]
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1"}):
        with rows_shuffled_to_write(monkeypatch, "/kept/") as shuffled_row_counts:
            erase(spark, tables)
    assert set(shuffled_row_counts) == {0}
    assert get_visible_ids(tables) == RETAINED_IDS
    assert [table.schema.simpleString() for table in tables.tables.values()] == schemas


def test_erasure_succeeds_when_ids_exceed_broadcast_limit(
    spark, tmp_path, open_tables, deliveries, monkeypatch
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    tables = open_tables()
    tables.load(*deliveries)
    erase(spark, tables)
    assert get_visible_ids(tables) == RETAINED_IDS
    assert not find_folders_with_erased_rows(tmp_path)


def test_retry_completes_erasure_and_reports_stale_folders(
    spark, tmp_path, open_tables, deliveries, monkeypatch
):
    open_tables().load(*deliveries)
    original_files = list_data_files(tmp_path / "kept")
    with stop_before_publishing(monkeypatch, "silver/claims/_versions"), pytest.raises(
        SimulatedCrash
    ):
        erase(spark, open_tables())
    assert len(get_visible_ids(open_tables())["claims"]) == 7

    tables = open_tables()
    erase(spark, tables, ids=())
    assert get_visible_ids(tables) == RETAINED_IDS
    assert original_files <= list_data_files(tmp_path / "kept")
    assert {
        Path(urlparse(folder).path) for folder in tables.leftovers()
    } == find_folders_with_erased_rows(tmp_path)
