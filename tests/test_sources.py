"""Test the source readers. All malformed documents and files here are synthetic."""

import json
from datetime import date
from pathlib import Path

import pytest

from carestrata.operators.columns import union_by_name
from carestrata.plans.bronze.packing import pack_files
from carestrata.plans.bronze.validation import validate_sources
from carestrata.plans.bulk_exports import load_export, profile_export, validate_export
from carestrata.plans.silver.claims import (
    CLAIMS_TABLE,
    HEADERS_TABLE,
    write_silver_claims,
)
from carestrata.plans.silver.patients import PATIENTS_TABLE, read_patient_versions
from carestrata.sources.bronze import Bronze
from carestrata.sources.csv_files import csv_records
from carestrata.sources.fhir import read_resources
from carestrata.sources.registry import Source, registry_from_file
from tests.support import (
    at,
    make_bundle,
    day,
    frame,
    make_landed_file,
    patient,
    to_sorted_tuples,
    write_dated_folders,
    write_rows,
)


def make_claim_files_df(spark, *bodies):
    return frame(
        spark,
        [make_landed_file(file_id, body) for file_id, body in enumerate(bodies)],
        "claim_files",
    )


def test_bundle_must_be_single_valid_json_object(spark):
    valid = make_bundle(patient("p1"))
    malformed = [
        valid[:-1],
        valid + valid,
        f"{valid},{valid}",
        valid + "]",
        f"[{valid}]",
        valid.replace('"', "'"),
    ]
    malformed += [
        valid[:-1] + ', "x": NaN}',
        valid[:-1] + ",}",
        "<html></html>",
        "",
        None,
    ]
    assert to_sorted_tuples(
        read_patient_versions(
            make_claim_files_df(spark, f"\n {valid}\r\n", *malformed)
        ),
        "file_id",
    ) == [(0,)]


def test_type_mismatch_does_not_affect_other_fields_or_entries(spark):
    entries = [
        7,
        None,
        {"resource": []},
        {"resource": patient("a", name="Plain Text")},
        {"resource": patient("b")},
    ]
    patients_df = read_patient_versions(
        make_claim_files_df(spark, json.dumps({"entry": entries}))
    )
    assert to_sorted_tuples(patients_df, "patient_id", "last_name", "birth_date") == [
        ("a", None, date(1980, 5, 6)),
        ("b", "Voss", date(1980, 5, 6)),
    ]


def test_parses_unicode_escapes_and_duplicate_json_keys(spark):
    escaped_body = (
        make_bundle(patient("a"))
        .replace("Patient", "\\u0050atient")
        .replace("entry", "\\u0065ntry")
    )
    duplicate_key_body = '{"type": 1, "type": 2, ' + make_bundle(patient("b"))[1:]
    assert to_sorted_tuples(
        read_patient_versions(
            make_claim_files_df(spark, escaped_body, duplicate_key_body)
        ),
        "patient_id",
    ) == [("a",), ("b",)]


def test_parses_bundle_with_both_duplicate_key_and_type_mismatch(spark):
    body = (
        '{"type": 1, "type": 2, '
        + make_bundle(patient("a"), {"resourceType": "Encounter", "subject": 5})[1:]
    )
    resources_df = read_resources(make_claim_files_df(spark, body), "subject")
    assert to_sorted_tuples(resources_df, "resourceType") == [
        ("Encounter",),
        ("Patient",),
    ]


def test_resource_name_is_read_as_array_or_string(spark):
    body = make_bundle(patient("a"), {"id": "b", "name": "A Clinic"})
    assert to_sorted_tuples(
        read_resources(make_claim_files_df(spark, body), "name"),
        "id",
        "name",
        "name_text",
    ) == [
        ("a", [{"family": "Voss", "given": ["Ilka"]}], None),
        ("b", None, "A Clinic"),
    ]


def test_each_csv_file_is_parsed_with_its_own_header(spark):
    files_df = make_claim_files_df(
        spark, "A,B,Extra\n1,2,3\n\n4", "(b),a\r\n5,,7", "a,A\n8,9", "a,b", None
    )
    records_df = csv_records(files_df, ["a", "b"], rest="rest")
    assert to_sorted_tuples(records_df, "file_id", "record_no", "a", "b", "rest") == [
        (0, 1, "1", "2", [("extra", "3")]),
        (0, 2, "4", None, []),
        (1, 1, None, "5", []),
    ]


def test_silver_claims_preserve_extra_columns_and_report_rejected_files(
    spark, layer, caplog
):
    extra_cols = [f"extra{i}" for i in range(205)]
    wide_csv = (
        ",".join(["Facility ID,Ward No.,Year", *extra_cols])
        + "\n"
        + ",".join(["007,3,1999", *extra_cols])
    )
    write_silver_claims(
        make_claim_files_df(spark, wide_csv, "Facility ID,Facility-ID\n1,2"), layer
    )
    assert to_sorted_tuples(
        layer.read(CLAIMS_TABLE), "facility_id", "year", "other_columns"
    ) == [
        (
            "007",
            None,
            [("ward_no.", "3"), ("year", "1999"), *zip(extra_cols, extra_cols)],
        )
    ]
    assert to_sorted_tuples(layer.read(HEADERS_TABLE), "file_id", "rejected") == [
        (0, False),
        (1, True),
    ]
    assert "Rejected 1 files" in caplog.text
    assert "2 files lack an expected column" in caplog.text


def test_bronze_reads_date_directories_as_landing_table(spark, tmp_path):
    files = [
        make_landed_file(1, "a,b\r\n1,é\n", hours=2),
        make_landed_file(2, "", on=2),
        make_landed_file(3, "{}", "trials", on=2),
    ]
    bronze = Bronze(spark, write_dated_folders(tmp_path, files))
    (tmp_path / files[0]["file_path"]).with_name("_SUCCESS").touch()
    columns = ("file_path", "drop_date", "received_at", "body")
    expected = [tuple(file[name] for name in columns) for file in files]
    assert to_sorted_tuples(bronze.all_files(), *columns) == expected
    assert (
        to_sorted_tuples(bronze.files("claim_files", [day(1), day(5)]), *columns)
        == expected[:1]
    )
    assert (
        to_sorted_tuples(bronze.files_under("bronze/trials/"), *columns) == expected[2:]
    )
    assert bronze.files("patient_bundles").isEmpty()
    with pytest.raises(FileNotFoundError):
        Bronze(spark, str(tmp_path / "nowhere")).files("claim_files")


def test_pack_files_ingests_each_file_once_including_late_arrivals(spark, tmp_path):
    landing = Bronze(spark, str(tmp_path / "landing"))
    for files in (
        [make_landed_file(1, "a\n1"), make_landed_file(2, "", "trials")],
        [make_landed_file(3, "a\n1", hours=99), make_landed_file(4, "b", on=2)],
    ):
        source = Bronze(spark, write_dated_folders(tmp_path, files))
        pack_files(source, landing)
    assert len(to_sorted_tuples(source.all_files())) == 4
    assert to_sorted_tuples(
        landing.all_files(), *source.all_files().columns
    ) == to_sorted_tuples(source.all_files())


def test_pack_files_ignores_uncommitted_output_from_killed_run(spark, tmp_path):
    files = [make_landed_file(1, "a\n1")]
    landing = Bronze(spark, str(tmp_path / "landing"))
    uncommitted_path = f"claim_files.parquet/_temporary/0/task_1_0001_m_000000/drop_date={day(1)}/part-0.parquet"
    write_rows(Path(landing.location, uncommitted_path), "claim_files", files)
    pack_files(Bronze(spark, write_dated_folders(tmp_path, files)), landing)
    assert landing.files("claim_files").count() == 1


@pytest.mark.parametrize("as_exports", [False, True])
def test_each_source_is_validated_independently(spark, tmp_path, as_exports):
    files = [
        make_landed_file(1, "a,b\nNA,1\n2"),
        make_landed_file(2, "", "blank"),
        make_landed_file(3, "<a/>", "mirror"),
        make_landed_file(4, "", "void"),
    ]
    files.append(make_landed_file(5, make_bundle(patient("a"), patient("a")), "wards"))
    formats = {
        "claims": "csv",
        "blank": "json",
        "mirror": "xml",
        "silent": "csv",
        "void": "csv",
        "wards": "fhir_json",
    }
    sources = [
        Source(name, file_format, f"bronze/{name}/{{{{ ds }}}}/")
        for name, file_format in formats.items()
    ]
    bronze = Bronze(spark, write_dated_folders(tmp_path, files))
    if as_exports:
        validation_df = union_by_name(
            validate_export(bronze, source, day(1)) for source in sources
        )
    else:
        validation_df = validate_sources(bronze, sources, [day(1)])
    assert to_sorted_tuples(
        validation_df, "source_name", "row_count", "null_count", "status"
    ) == [
        ("blank", 0, 0, "empty"),
        ("claims", 2, 2, "passed"),
        ("mirror", None, None, "unknown_format"),
        ("silent", None, None, "missing"),
        ("void", 0, 0, "empty"),
        ("wards", 2, 0, "passed"),
    ]


def test_registry_loads_from_json(spark, tmp_path):
    (tmp_path / "sources.json").write_text(
        json.dumps({"sources": [{"name": "a", "format": "csv", "path": "x/"}]})
    )
    assert registry_from_file(spark, str(tmp_path / "sources.json")) == [
        Source("a", "csv", "x/")
    ]


def test_example_registry_loads_from_yaml(spark):
    pytest.importorskip("yaml")
    sources = registry_from_file(
        spark, str(Path(__file__).parents[1] / "config" / "sources.yaml")
    )
    assert [source.format for source in sources if source.is_dated] == [
        "csv",
        "fhir_json",
        "json",
    ]


def test_csv_export_is_loaded_and_profiled(spark, tmp_path, layer, caplog):
    csv_path = tmp_path / "export.csv"
    csv_path.write_text(
        "Facility ID,Period,Avg Spndg Per EP Hospital\n"
        + "01,x - 1/2/2024,5\n" * 2
        + '"2,F",x,NA\n'
    )
    load_export(str(csv_path), "csv", layer, received_at=at(1))
    assert to_sorted_tuples(
        layer.read(CLAIMS_TABLE),
        "facility_id",
        "standardized_date",
        "avg_spending_hospital",
    ) == [
        ("01", date(2024, 1, 2), 5.0),
        ("2,F", None, -1.0),
    ]
    assert "Missing column: facility_name" in caplog.text
    profile_df = profile_export(spark, str(csv_path), "csv").filter("column_no = 3")
    assert dict(to_sorted_tuples(profile_df, "measure", "value")) == {
        "null_pct": "33.33",
        "inferred_type": "bigint",
        "distinct_count": "1",
    }


def test_ndjson_bundles_are_loaded(tmp_path, layer):
    (tmp_path / "export.ndjson").write_text(
        "\n".join([make_bundle(patient("a")), "{cut", make_bundle(patient("b"))])
    )
    load_export(str(tmp_path / "export.ndjson"), "fhir_json", layer, one_per_line=True)
    assert to_sorted_tuples(layer.read(PATIENTS_TABLE), "patient_id", "year") == [
        ("a", 1980),
        ("b", 1980),
    ]


def test_load_export_raises_on_missing_file_or_unknown_format(tmp_path, layer):
    with pytest.raises(FileNotFoundError):
        load_export(str(tmp_path / "absent.csv"), "csv", layer)
    with pytest.raises(ValueError, match="Unknown format: xml"):
        load_export(str(tmp_path), "xml", layer)


def test_multiline_csv_preserves_newlines_in_quoted_fields(tmp_path, layer):
    (tmp_path / "export.csv").write_text(
        'Facility ID,Facility Name\n01,"North\n\n ""Wing"""\n'
    )
    load_export(str(tmp_path / "export.csv"), "csv", layer, multi_line=True)
    assert to_sorted_tuples(
        layer.read(CLAIMS_TABLE), "facility_id", "facility_name"
    ) == [("01", 'North\n\n "Wing"')]
