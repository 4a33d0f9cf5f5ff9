"""Tests that daily runs merge only new, valid records and produce the same tables as a full refresh."""

import pytest

from carestrata.plans.bronze.audit import EXAMPLE_RUN_TIME, read_audit_log
from carestrata.plans.daily import daily_run
from carestrata.plans.refresh import GOLD_MODELS, Lakehouse, full_refresh
from carestrata.plans.silver.build import SILVER_TABLES, build_silver
from carestrata.sinks.versioned import MergedLayer
from carestrata.sources.bronze import Bronze
from carestrata.sources.registry import Source
from tests.support import (
    SimulatedCrash,
    make_bundle,
    list_data_files,
    day,
    make_landed_file,
    patient,
    stop_before_publishing,
    make_study_document,
    to_sorted_tuples,
    write_dated_folders,
)

FORMATS = {
    "claims": "csv",
    "patients": "fhir_json",
    "trials": "json",
    "mirror": "xml",
    "labs": "csv",
}
SOURCES = [
    Source(name, source_format, f"bronze/{name}/{{{{ ds }}}}/")
    for name, source_format in FORMATS.items()
]


def trial(nct_id: str | None, start_date: str = "May 2020") -> dict:
    return {
        "identificationModule": {"nctId": nct_id},
        "statusModule": {"startDateStruct": {"date": start_date}},
    }


FILES = [
    make_landed_file(
        1, "Facility ID,Period\nA,x - 1/31/2025\nB,x - 2/28/2025\n,x - 2/28/2025"
    ),
    make_landed_file(
        2,
        make_bundle(
            patient("moved"), patient(None), patient("apart", birthDate="1950-01-01")
        ),
        "patients",
    ),
    make_landed_file(
        3, make_bundle(patient("late", gender="female")), "patients", hours=72
    ),
    make_landed_file(4, make_study_document(trial("T1")), "trials"),
    make_landed_file(
        5, "Facility ID,Period\nA,x - 3/31/2025\nC,x - 3/31/2025\n,never", on=2
    ),
    make_landed_file(
        6,
        make_bundle(
            patient("moved", birthDate="2020-02-02"), patient("late"), patient("new")
        ),
        "patients",
        on=2,
    ),
    make_landed_file(
        7, make_study_document(trial("T1"), trial(None, "2011-04")), "trials", on=2
    ),
    make_landed_file(8, make_study_document(trial("unknown format")), "mirror", on=2),
    make_landed_file(9, "Facility ID\nunregistered", "inbox", on=2),
]
EXPECTED_SECOND_DAY = [
    ("clinical_trials", 2, 1, 1),
    ("hospital_claims", 4, 1, 2),
    ("patients", 5, 1, 1),
]


@pytest.fixture
def bronze(spark, tmp_path) -> Bronze:
    return Bronze(spark, write_dated_folders(tmp_path, FILES))


@pytest.fixture
def live(spark, tmp_path) -> Lakehouse:
    return Lakehouse(spark, str(tmp_path / "live"))


@pytest.fixture
def silver(spark, live) -> MergedLayer:
    return MergedLayer(spark, live.silver.location)


@pytest.fixture
def run(bronze, silver, live):
    """Provide a function that runs one day and returns row, insert and update counts per silver table."""

    def run_day(day_number: int) -> list[tuple]:
        report = daily_run(
            day(day_number),
            bronze,
            SOURCES,
            silver,
            live.gold,
            live.audit_log,
            EXAMPLE_RUN_TIME,
        )
        return to_sorted_tuples(report.tables.dropna().drop("run_date"))

    return run_day


def collect_sorted_rows(df) -> list[str]:
    return sorted(map(str, df.toArrow().to_pylist()))


def test_daily_runs_are_idempotent_and_match_full_refresh(
    spark, tmp_path, bronze, silver, live, run
):
    assert run(1) == [
        ("clinical_trials", 1, 1, 0),
        ("hospital_claims", 3, 3, 0),
        ("patients", 4, 4, 0),
    ]
    unaffected_files = {
        path for path in list_data_files(silver.location) if "year=1950" in path.parts
    }
    # Add a file to day 1, which the second run would ingest if it reread that date.
    late_file = tmp_path / make_landed_file(10, None)["file_path"]
    late_file.write_text("Facility ID\nD")
    assert run(2) == EXPECTED_SECOND_DAY
    late_file.write_text("")
    files = list_data_files(silver.location)
    assert unaffected_files and unaffected_files <= files
    assert run(2) == EXPECTED_SECOND_DAY
    assert list_data_files(silver.location) == files
    assert read_audit_log(live.audit_log).count() == 6

    rebuilt = Lakehouse(spark, str(tmp_path / "rebuilt"))
    full_refresh(bronze, SOURCES, rebuilt, "whole", EXAMPLE_RUN_TIME)
    for table in SILVER_TABLES:
        assert collect_sorted_rows(silver.read(table)) == collect_sorted_rows(
            rebuilt.silver.read(table)
        )
    for table in (*GOLD_MODELS, "patient_claims_view"):
        assert collect_sorted_rows(live.gold.read(table)) == collect_sorted_rows(
            rebuilt.gold.read(table)
        )


def test_interrupted_run_leaves_tables_readable_and_completes_on_retry(
    silver, live, run, monkeypatch
):
    run(1)
    with stop_before_publishing(monkeypatch, "patients/_versions"), pytest.raises(
        SimulatedCrash
    ):
        run(2)
    assert [silver.read(table).count() for table in SILVER_TABLES] == [4, 4, 2]
    assert to_sorted_tuples(live.gold.read("trial_completion_rates"), "trial_year") == [
        (2020,)
    ]
    assert run(2) == EXPECTED_SECOND_DAY
    assert to_sorted_tuples(live.gold.read("trial_completion_rates"), "trial_year") == [
        (2011,),
        (2020,),
    ]


def test_rebuilt_silver_layer_is_rejected_and_stays_readable(bronze, silver, run):
    build_silver(bronze, silver, ["patients"])
    with pytest.raises(ValueError, match="rebuilt whole"):
        run(1)
    assert silver.read("patients").count() == 5
