"""Holdout tests for the ML models, using data with an injected signal and edge cases, and the largest sample.

All trials, patients and names in these tests are synthetic.
"""

import math
import os
import random
import statistics
from collections import defaultdict
from datetime import date, datetime, timedelta
from pathlib import Path

import numpy as np
import pytest

from carestrata.plans.learning.classifier import read_metrics
from carestrata.plans.learning.peer_groups import (
    CARE_TYPES,
    facility_peer_groups,
    assign_peer_groups,
)
from carestrata.plans.learning.readmission_risk import readmission_risk_model
from carestrata.plans.learning.record_linkage import (
    candidate_pairs,
    patient_record_linkage_model,
)
from carestrata.plans.learning.spending_imputation import spending_imputation_model
from carestrata.plans.learning.trial_completion import trial_completion_model
from tests.support import (
    at,
    make_bundle,
    run_sql_spec,
    make_feed_row,
    frame,
    make_landed_file,
    patient,
    make_study_document,
    to_sorted_tuples,
    write_tables,
)


@pytest.fixture(scope="module")
def largest_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.1")


def compute_holdout_auc(predictions: list[tuple]) -> float:
    """Compute ROC AUC on the holdout set by comparing the scores of every positive-negative pair."""
    assert all(0 <= probability <= 1 for *_, probability in predictions)
    negative_scores, positive_scores = (
        np.array([row[3] for row in predictions if row[1:3] == ("holdout", label)])
        for label in (0, 1)
    )
    assert min(len(negative_scores), len(positive_scores)) >= 50
    return (np.sign(positive_scores[:, None] - negative_scores).mean() + 1) / 2


def make_study(
    nct_id: str, status: str | None, start_date: str | None, **modules
) -> dict:
    status_module = {"overallStatus": status, "startDateStruct": {"date": start_date}}
    return {
        "identificationModule": {"nctId": nct_id},
        "statusModule": status_module,
        **modules,
    }


def stay(encounter_id: str, patient_id: str, start: datetime, days: float) -> dict:
    period = {
        "start": f"{start.isoformat()}Z",
        "end": f"{(start + timedelta(days=days)).isoformat()}Z",
    }
    subject = {"reference": f"Patient/{patient_id}"}
    inpatient_fields = {"resourceType": "Encounter", "class": {"code": "IMP"}}
    return {
        **inpatient_fields,
        "id": encounter_id,
        "subject": subject,
        "period": period,
    }


def test_trial_model_learns_that_low_enrollment_predicts_termination(spark, tmp_path):
    rng, studies = random.Random(1), []
    for i in range(600):
        enrollment = rng.choice([10, 20, 500, 900])
        status = (
            "COMPLETED"
            if rng.random() < (0.9 if enrollment > 100 else 0.2)
            else "TERMINATED"
        )
        design = {"enrollmentInfo": {"count": enrollment}}
        studies.append(
            make_study(
                f"T{i}",
                status,
                rng.choice(["2017-12-31", "2018-1"]),
                designModule=design,
            )
        )
    studies += [
        make_study(
            "open",
            "RECRUITING",
            "2010-1",
            designModule={"phases": ["NEW"], "enrollmentInfo": {"count": -9}},
        ),
        make_study("undated", "WITHDRAWN", "2010"),
        make_study("bare", None, None),
    ]
    data_dir = write_tables(
        tmp_path,
        trial_documents=[
            make_landed_file(1, make_study_document(*studies)),
            make_landed_file(2, "{"),
        ],
    )
    predictions = to_sorted_tuples(
        trial_completion_model(spark, data_dir, str(tmp_path / "model"))
    )
    assert {row[0]: row[2] for row in predictions if row[1] == "score"} == {
        "bare": None,
        "open": None,
        "undated": 0,
    }
    assert compute_holdout_auc(predictions) > 0.8
    assert read_metrics(spark, str(tmp_path / "model"))[
        "area_under_roc"
    ] == pytest.approx(compute_holdout_auc(predictions), 0.01)


def test_readmission_model_learns_long_stay_risk_without_data_leakage(spark, tmp_path):
    rng, resources = random.Random(2), []
    for i in range(500):
        start = datetime(rng.choice([2024, 2025]), 3, 1)
        days = rng.choice([1, 12])
        resources += [patient(f"p{i}"), stay(f"e{i}", f"p{i}", start, days)]
        if rng.random() < (0.8 if days > 1 else 0.1):
            resources.append(stay(f"e{i}+", f"p{i}", start + timedelta(days=20), 1))
    # Two patients with no Patient resource whose records differ only after their first stay.
    resources += [
        stay(patient_id, patient_id, datetime(2025, 6, 1), 3)
        for patient_id in ("returns", "stays away")
    ]
    resources += [
        stay("again", "returns", datetime(2025, 6, 9), 1),
        stay("recent", "x", datetime(2026, 1, 29), 0),
    ]
    data_dir = write_tables(
        tmp_path,
        patient_bundles=[
            make_landed_file(1, make_bundle(*resources)),
            make_landed_file(2, None),
        ],
    )
    predictions = to_sorted_tuples(readmission_risk_model(spark, data_dir))
    predictions_by_id = {row[0]: row[1:] for row in predictions}
    assert compute_holdout_auc(predictions) > 0.8
    assert predictions_by_id["returns"] == (
        "holdout",
        1,
        predictions_by_id["stays away"][2],
    )
    assert predictions_by_id["recent"][:2] == ("score", None)


@pytest.mark.parametrize(
    ("model", "least_area"),
    [(trial_completion_model, 0.65), (readmission_risk_model, 0.62)],
)
def test_classifiers_meet_minimum_auc_on_largest_sample(
    spark, largest_dir, model, least_area
):
    assert (
        compute_holdout_auc(to_sorted_tuples(model(spark, largest_dir))) >= least_area
    )


def test_spending_model_fits_on_training_rows_only(spark, tmp_path):
    def predict_spending(folder: str, holdout_amount: str) -> dict:
        amounts = {"cheap": "100", "dear": "900"}
        feed = [
            make_feed_row(i, facility_id=facility, avg_spndg_per_ep_hospital=amount)
            for i, (facility, amount) in enumerate(list(amounts.items()) * 100)
        ]
        feed += [
            make_feed_row(
                900, facility_id="dear", avg_spndg_per_ep_hospital="Not Available"
            ),
            make_feed_row(
                901,
                facility_id="unseen",
                patient_id=None,
                claim_type="New",
                avg_spndg_per_ep_hospital=None,
            ),
            make_feed_row(
                902, on=1, facility_id="cheap", avg_spndg_per_ep_hospital=holdout_amount
            ),
            make_feed_row(
                903,
                on=23,
                claim_id=902,
                facility_id="cheap",
                avg_spndg_per_ep_hospital=holdout_amount,
            ),
            make_feed_row(904, avg_spndg_per_ep_hospital="0"),
        ]
        predictions_df = spending_imputation_model(
            spark, write_tables(tmp_path / folder, claim_feed=feed)
        )
        return dict(
            to_sorted_tuples(
                predictions_df.where("role <> 'train'"),
                "claim_id",
                "predicted_spending",
            )
        )

    predictions = predict_spending("usual", "100")
    assert predictions == pytest.approx({900: 900, 901: 300, 902: 100}, rel=0.05)
    assert predict_spending("absurd", "1e300") == pytest.approx(predictions)


def test_spending_model_beats_claim_type_mean_baseline_on_largest_sample(
    spark, largest_dir
):
    claim_types = dict(
        to_sorted_tuples(
            run_sql_spec(largest_dir, "claims_current"), "claim_id", "claim_type"
        )
    )
    predictions = spending_imputation_model(spark, largest_dir).toArrow().to_pandas()
    assert (
        np.isfinite(predictions.predicted_spending).all()
        and (predictions.predicted_spending > 0).all()
    )
    labeled = predictions[predictions.role != "impute"]
    labeled = labeled.assign(
        kind=labeled.claim_id.map(claim_types).map(repr),
        actual=np.log(labeled.avg_spending_hospital),
    )
    train = labeled[labeled.role == "train"]
    holdout = labeled[labeled.role == "holdout"]
    baseline = holdout.kind.map(train.groupby("kind").actual.mean()).fillna(
        train.actual.mean()
    )
    log_mae = (np.log(holdout.predicted_spending) - holdout.actual).abs().mean()
    assert log_mae <= 0.9 * (baseline - holdout.actual).abs().mean()


def test_five_profiles_form_five_peer_groups_regardless_of_row_order(spark):
    care_mixes = {
        f"{care_type} {count}": [care_type] * count
        for care_type in CARE_TYPES[:4]
        for count in range(1, 9)
    }
    care_mixes |= {
        "": ["Inpatient"] * 9 + ["Hospice", "HOSPICE", None],
        "untyped": ["n/a"],
    }
    claims = [
        (facility, care_type)
        for facility, care_mix in care_mixes.items()
        for care_type in care_mix
    ]
    schema = "facility_id string, claim_type string"
    assignments = to_sorted_tuples(
        assign_peer_groups(frame(spark, claims, schema), groups=5, seed=1)
    )
    assert (len(assignments), assignments[0][:2]) == (33, ("", 10))
    assert {row[2] for row in assignments} == set(range(5))
    assert all(distance == 0 for *_, distance in assignments)
    assert (
        to_sorted_tuples(
            assign_peer_groups(
                frame(spark, claims[::-1], schema, partitions=7), groups=5, seed=1
            )
        )
        == assignments
    )


def test_peer_groups_have_low_within_cluster_variance_on_largest_sample(
    spark, largest_dir
):
    counts = defaultdict(lambda: np.zeros(len(CARE_TYPES)))
    for facility, care_type in to_sorted_tuples(
        run_sql_spec(largest_dir, "claims_current"), "facility_id", "claim_type"
    ):
        if care_type in CARE_TYPES:
            counts[facility][CARE_TYPES.index(care_type)] += 1
    facilities, _, groups, distances = map(
        np.array, zip(*to_sorted_tuples(facility_peer_groups(spark, largest_dir)))
    )
    assert sorted(counts) == list(facilities)
    profiles = np.array(
        [counts[facility] / counts[facility].sum() for facility in facilities]
    )
    centroids = np.array([profiles[groups == group].mean(axis=0) for group in range(5)])
    assert distances == pytest.approx(
        np.linalg.norm(profiles - centroids[groups], axis=1)
    )
    assert (
        math.fsum(distances**2) <= 0.4 * ((profiles - profiles.mean(axis=0)) ** 2).sum()
    )


def test_record_linkage_merges_unlinked_duplicates_but_not_relatives(spark, tmp_path):
    rng = random.Random(3)
    resources = []
    stored_patients = []

    def generate_name() -> str:
        return "".join(rng.choices("abdeiklmnorstu", k=7)).title()

    for i in range(300):
        family = generate_name()
        given = generate_name()
        birth_date = date(1950, 1, 1) + timedelta(days=rng.randrange(20_000))
        original_id = f"{i:03}"
        demographics = {"birthDate": str(birth_date), "gender": "female"}
        link = [{"other": {"reference": f"Patient/{original_id}"}}]
        resources.append(patient(original_id, family, given, **demographics))
        if i < 200:
            # Every second duplicate is misspelt, and two in five have no link.
            duplicate_family = family[:-1] + "x" if i % 2 else family
            resources.append(
                patient(
                    f"{original_id} again",
                    duplicate_family,
                    given,
                    link=link * (i >= 80),
                    **demographics,
                )
            )
        if i % 3 == 0:
            resources.append(
                patient(
                    f"twin of {original_id}", family, generate_name(), **demographics
                )
            )
            resources.append(
                patient(
                    f"namesake of {original_id}", family, given, birthDate="1931-12-31"
                )
            )
        stored_id = f"{original_id} stored" if i >= 295 else original_id
        values = {
            "birth_date": birth_date,
            "gender": "F",
            "last_name": family.upper(),
            "first_name": given,
        }
        stored_patients.append(
            {"patient_id": stored_id, "ingestion_timestamp": at(1), **values}
        )
    resources += [
        {"resourceType": "Patient", "id": patient_id}
        for patient_id in ("nameless", "also nameless", None)
    ]
    data_dir = write_tables(
        tmp_path,
        patient_bundles=[make_landed_file(1, make_bundle(*resources))],
        stored_patients=stored_patients * 2,
    )

    person_ids = dict(
        to_sorted_tuples(
            patient_record_linkage_model(spark, data_dir), "patient_id", "person_id"
        )
    )
    expected = {
        patient_id: patient_id.removesuffix(" again").removesuffix(" stored")
        for patient_id in person_ids
    }
    assert len(person_ids) == 300 + 200 + 200 + 5 + 2
    assert all(
        person_id in (patient_id, expected[patient_id])
        for patient_id, person_id in person_ids.items()
    )
    unlinked_ids = [
        patient_id
        for patient_id in person_ids
        if patient_id.endswith("stored")
        or patient_id.endswith("again")
        and patient_id < "080"
    ]
    assert (
        statistics.mean(
            person_ids[patient_id] == expected[patient_id]
            for patient_id in unlinked_ids
        )
        >= 0.9
    )


def test_candidate_pairs_include_duplicates_with_common_name_and_wrong_birth_date(
    spark,
):
    birth_dates = [date(1950 + 2 * i, 1 + i % 12, 11 + i % 7) for i in range(20)]
    records = [
        (f"{i}", "john", "smith", str(birth_date), "m")
        for i, birth_date in enumerate(birth_dates)
    ]
    records += [
        (f"{i}+", "john", "smith", str(birth_date + timedelta(1)), "m")
        for i, birth_date in enumerate(birth_dates)
    ]
    records += [
        ("20", "john", "smith", "1929-03-03", "m"),
        ("20+", "john", "smith", "1930-03-03", "m"),
    ]
    schema = "patient_id string, given string, family string, born string, sex string"
    pairs_df = candidate_pairs(frame(spark, records, schema)).selectExpr(
        "a.patient_id AS a", "b.patient_id AS b"
    )
    actual = {tuple(sorted(pair)) for pair in to_sorted_tuples(pairs_df)}
    assert {(f"{i}", f"{i}+") for i in range(21)} <= actual and len(actual) < 3 * len(
        records
    )


def test_duplicates_are_merged_regardless_of_block_representative(spark, tmp_path):
    rng, resources = random.Random(4), []

    def generate_name() -> str:
        return "".join(rng.choices("abdeiklmnorstu", k=8)).title()

    for i in range(300):
        family, given, birth_date = (
            generate_name(),
            generate_name(),
            date(1930 + i % 60, 1 + i % 12, 1 + i // 12),
        )
        # Each duplicate has a new surname, an initial and a wrong birth year, or no birth date.
        # Non-matching patients are added to the only block it shares with the original record.
        duplicate, non_matches = [
            ((generate_name(), given, birth_date), [(None, given, birth_date)] * 4),
            (
                (family, given[0], birth_date.replace(year=birth_date.year + 1)),
                [
                    (
                        family,
                        given[0] + generate_name(),
                        birth_date.replace(year=birth_date.year - 11 * step),
                    )
                    for step in range(1, 5)
                ],
            ),
            (
                (family, given, None),
                [
                    (family, given, birth_date - timedelta(1000 * step))
                    for step in range(1, 5)
                ],
            ),
        ][i % 3]
        link = [{"other": {"reference": f"Patient/{i:03}"}}] * (i >= 15)
        records = [
            (f"{i:03}", (family, given, birth_date), "female", []),
            (f"{i:03} again", duplicate, "female", link),
        ]
        # When the duplicate has no birth date, only gender distinguishes it from other patients with the same name.
        non_match_gender = "female" if duplicate[2] else "male"
        records += [
            (f"other {i} {j}", non_match, non_match_gender, [])
            for j, non_match in enumerate(non_matches)
        ]
        for patient_id, (last_name, first_name, dob), gender, links in records:
            resources.append(
                patient(
                    patient_id,
                    last_name,
                    first_name,
                    birthDate=dob and str(dob),
                    gender=gender,
                    link=links,
                )
            )
    data_dir = write_tables(
        tmp_path, patient_bundles=[make_landed_file(1, make_bundle(*resources))]
    )

    person_ids = dict(
        to_sorted_tuples(
            patient_record_linkage_model(spark, data_dir), "patient_id", "person_id"
        )
    )
    assert len(person_ids) == 300 * 6
    assert {
        patient_id: person_id
        for patient_id, person_id in person_ids.items()
        if person_id != patient_id.removesuffix(" again")
    } == {}
