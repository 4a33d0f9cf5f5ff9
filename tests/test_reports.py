"""Test reports against hand-computed results, and test the job that writes them in one batch."""

from datetime import datetime, timedelta

import pytest

from carestrata.functions.cohorts import REPORT_DATE
from carestrata.plans.bronze.volumes import volume_anomalies
from carestrata.plans.gold.patient_claims import (
    preview_unified_view,
    write_unified_view,
)
from carestrata.plans.gold.readmissions import (
    facility_readmission_rates,
    flag_readmissions,
)
from carestrata.plans.gold.reports import write_claim_reports
from carestrata.plans.gold.spending import monthly_trend
from carestrata.plans.identity.facilities import most_frequent_facility_attributes
from carestrata.plans.models.project import trial_completion_rates
from carestrata.plans.profiling.date_layouts import date_layout_census
from carestrata.plans.quality.deliveries import delivery_gaps
from carestrata.plans.quality.exposure import reidentification_risk
from carestrata.plans.quality.plausibility import fhir_implausible_dates
from carestrata.plans.quality.restatements import restatement_impact
from carestrata.plans.silver.build import build_temp_silver
from carestrata.plans.silver.claims import CLAIMS_TABLE, current_claims
from carestrata.plans.silver.patients import PATIENTS_TABLE
from carestrata.sources.tables import load_table
from carestrata.sql_specs import SPEC_FILES
from tests.support import (
    assert_same_rows,
    make_bundle,
    day,
    run_sql_spec,
    make_feed_row,
    frame,
    make_landed_file,
    patient,
    make_study_document,
    to_sorted_tuples,
    write_tables,
)


def stay(
    encounter_id: str, patient_id: str, facility_id: str, start_date: str, end_date: str
) -> dict:
    return {
        "resourceType": "Encounter",
        "id": encounter_id,
        "class": {"code": "IMP"},
        "subject": {"reference": patient_id},
        "serviceProvider": {"reference": facility_id},
        "period": {"start": f"{start_date}T00:00:00Z", "end": f"{end_date}T00:00:00Z"},
    }


def trial(nct_id: str, start_date: str) -> dict:
    return {
        "identificationModule": {"nctId": nct_id},
        "statusModule": {"startDateStruct": {"date": start_date}},
    }


def test_write_claim_reports_matches_individual_sql_specs(spark, awkward_dir, layer):
    silver = build_temp_silver(spark, awkward_dir, PATIENTS_TABLE)
    written_tables = write_claim_reports(
        load_table(spark, awkward_dir, "claim_feed"), silver, layer, REPORT_DATE
    )
    assert len(SPEC_FILES.keys() & written_tables) == 5
    for name in SPEC_FILES.keys() & written_tables:
        assert_same_rows(layer.read(name), run_sql_spec(awkward_dir, name))


@pytest.mark.parametrize("key", ["patient_id", "note"])
def test_unified_view_warns_and_uses_synthetic_join_key_only_without_patient_id(
    spark, layer, caplog, key
):
    layer.overwrite(
        PATIENTS_TABLE,
        frame(spark, [(f"p{i}",) for i in range(9)], "patient_id string"),
    )
    claims = [(f"F{i}", "p3") for i in range(20)]
    layer.overwrite(
        CLAIMS_TABLE, frame(spark, claims, f"facility_id string, {key} string")
    )
    write_unified_view(layer, layer)
    preview_ids = [
        patient_id
        for (patient_id,) in to_sorted_tuples(preview_unified_view(layer), "patient_id")
    ]
    assert [patient_id.isdigit() for patient_id in preview_ids] == [key == "note"] * 5
    assert ("made-up key" in caplog.text) == (key == "note")


def test_monthly_trend_uses_calendar_months_when_data_has_gaps(spark):
    end_dates = ["12/31/2023", "1/1/2024", "11/30/2024", "12/1/2024", "undated"]
    df = frame(
        spark,
        [make_feed_row(i, period=f"x - {end}") for i, end in enumerate(end_dates)],
        "claim_feed",
    )
    assert to_sorted_tuples(
        monthly_trend(current_claims(df)).drop(
            "claim_type", "claim_count", "total_spending"
        )
    ) == [
        (2023, 12, None, 100),
        (2024, 1, 100, 200),
        (2024, 11, None, 300),
        (2024, 12, 100, 300),
    ]


def test_readmission_starts_after_discharge_and_within_720_hours(spark):
    discharged_at = datetime(2025, 3, 1)
    gap_seconds = {
        "transfer": 0,
        "at once": 1,
        "just in time": 720 * 3600,
        "too late": 720 * 3600 + 1,
    }
    stays = [
        (name, discharged_at - timedelta(days=1), discharged_at) for name in gap_seconds
    ]
    stays += [
        (name, discharged_at + timedelta(seconds=gap), datetime(2026, 1, 1))
        for name, gap in gap_seconds.items()
    ]
    flagged_df = flag_readmissions(
        frame(
            spark, stays, "patient_id string, started_at timestamp, ended_at timestamp"
        )
    )
    assert to_sorted_tuples(flagged_df.filter("readmitted"), "patient_id") == [
        ("at once",),
        ("just in time",),
    ]


def test_open_delivery_gap_extends_to_latest_date_in_feed(spark):
    rows = [make_feed_row(i, on=i) for i in (1, 4, 8)] + [
        make_feed_row(9, on=11, facility_id=None)
    ]
    gaps_df = delivery_gaps(frame(spark, rows, "claim_feed"), min_days=3)
    assert to_sorted_tuples(gaps_df) == [
        ("F1", day(5), day(7), 3, False),
        ("F1", day(9), day(11), 3, True),
    ]


def test_volume_outlier_does_not_flag_next_day(spark):
    validations = [
        ("claims", day(i), count, "passed")
        for i, count in enumerate([90, 100, 110, 900, 95, 49], 1)
    ]
    df = volume_anomalies(
        frame(
            spark,
            validations,
            "source_name string, run_date date, row_count long, status string",
        )
    )
    assert [finding for *_, finding in to_sorted_tuples(df)] == ["no_history"] * 3 + [
        "high",
        "usual",
        "low",
    ]


def test_restatement_impact_compares_first_and_latest_versions_and_ignores_duplicates(
    spark,
):
    rows = [make_feed_row(1), make_feed_row(2), make_feed_row(3), make_feed_row(3)]
    rows += [make_feed_row(4, claim_id=1, avg_spndg_per_ep_hospital="999")]
    rows += [
        make_feed_row(
            5, claim_id=1, avg_spndg_per_ep_hospital="130.10", period="x - 2/1/2025"
        )
    ]
    rows += [make_feed_row(6, claim_id=2, avg_spndg_per_ep_hospital="N/A")]
    assert to_sorted_tuples(restatement_impact(frame(spark, rows, "claim_feed"))) == [
        ("F1", 3, 2, 1, 1, -69.9, 130.1)
    ]


def test_reidentification_risk_counts_distinct_patients(spark):
    claims = [("a", "female", 1931)] * 3 + [
        ("b", "female", None),
        ("c", "female", None),
    ]
    masked_df = frame(
        spark, claims, "patient_token string, gender string, birth_year int"
    )
    risk_df = reidentification_risk(masked_df, ["gender", "birth_year"], min_patients=2)
    assert to_sorted_tuples(risk_df) == [
        ("gender", 1, 0, 3, 0, 0.0),
        ("gender,birth_year", 2, 1, 1, 3, 0.6),
    ]


def test_future_dated_stay_does_not_close_open_readmission_windows(spark, tmp_path):
    stays = [
        stay("1", "a", "F1", "2026-01-01", "2026-01-20"),
        stay("2", "a", "F1", "2026-02-10", "2026-02-20"),
    ]
    stays.append(stay("3", "b", "F2", "2062-01-01", "2062-01-02"))
    rates_df = facility_readmission_rates(
        spark,
        write_tables(
            tmp_path, patient_bundles=[make_landed_file(1, make_bundle(*stays))]
        ),
    )
    assert to_sorted_tuples(rates_df) == [
        ("F1", 1, 1, 1.0, pytest.approx(0.2), 1.0, False)
    ]


def test_facility_attributes_use_most_frequent_value_and_break_ties_by_sort_order(
    spark,
):
    claims = [
        ("F1", " North", "OR"),
        ("F1", "North ", "ID"),
        ("F1", "NORTH", "N/A"),
        ("F2", "NULL", None),
    ]
    df = most_frequent_facility_attributes(
        frame(spark, claims, "facility_id string, facility_name string, state string")
    )
    assert to_sorted_tuples(df) == [
        ("F1", "North", 2, "ID", 2, 3),
        ("F2", None, 0, None, 0, 1),
    ]


def test_date_format_profile_counts_total_and_unparseable_values(spark, tmp_path):
    patients = [
        patient("a"),
        patient("b", birthDate="1980-02-30"),
        patient("c", birthDate="1980"),
    ]
    data_dir = write_tables(
        tmp_path,
        claim_feed=[make_feed_row(1), make_feed_row(2, period=None)],
        patient_bundles=[make_landed_file(1, make_bundle(*patients))],
        trial_documents=[
            make_landed_file(
                1,
                make_study_document(
                    trial("T1", "April 2019"), trial("T2", "Never 2019")
                ),
            )
        ],
    )
    assert to_sorted_tuples(date_layout_census(spark, data_dir)) == [
        ("Patient.birthDate", "9999", 1, 1),
        ("Patient.birthDate", "9999-99-99", 2, 1),
        ("claim.period", "99/99/9999 - 99/99/9999", 1, 0),
        ("trial.start_date", "word 9999", 2, 1),
    ]


def test_only_out_of_range_dates_are_flagged_as_implausible(spark, tmp_path):
    birth_dates = {
        "today": "2026-03-01",
        "tomorrow": "2026-03-02",
        "120": "1906-01-01",
        "121": "1905-12-31",
    }
    resources = [
        patient(name, birthDate=birth_date) for name, birth_date in birth_dates.items()
    ]
    resources.append(stay("early", "today", "F", "2026-02-28", "2026-03-01"))
    resources.append(stay("back", "120", "F", "2020-01-02", "2020-01-01"))
    findings_df = fhir_implausible_dates(
        spark,
        write_tables(
            tmp_path, patient_bundles=[make_landed_file(1, make_bundle(*resources))]
        ),
    )
    assert dict(to_sorted_tuples(findings_df, "resource_id", "finding")) == {
        "121": "impossibly_old",
        "back": "ends_before_start",
        "early": "starts_before_birth",
        "tomorrow": "born_after_delivery",
    }


def test_completion_rates_are_sorted_by_count_descending(spark, tmp_path):
    years = [2018, 2019, 2019, 2019, 2020, 2020]
    document = make_study_document(
        *(trial(f"T{i}", f"{year}-01") for i, year in enumerate(years))
    )
    rates_df = trial_completion_rates(
        spark, write_tables(tmp_path, trial_documents=[make_landed_file(1, document)])
    )
    assert [row.trial_year for row in rates_df.collect()] == [2019, 2020, 2018]
