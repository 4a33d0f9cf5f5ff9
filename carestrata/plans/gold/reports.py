"""Write all claims feed reports together, so claims are deduplicated once rather than once per report."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame

from carestrata.plans.gold.cohorts import cohort_spending
from carestrata.plans.gold.patient_claims import DETAIL_TABLE, claim_details
from carestrata.plans.gold.patients_served import SKETCH_TABLE, patient_sketches
from carestrata.plans.gold.spending import (
    benchmark_facilities,
    monthly_trend,
    spending_quantiles,
    top_facilities,
)
from carestrata.plans.silver.claims import current_claims
from carestrata.plans.silver.patients import PATIENTS_TABLE
from carestrata.session import side_by_side
from carestrata.sinks.tables import YEAR_MONTH, Layer

CURRENT_CLAIMS_TABLE = "current_claims"


def write_claim_reports(
    feed: DataFrame, silver: Layer, gold: Layer, as_of: date, top_n: int = 5
) -> list[str]:
    """Overwrite silver ``current_claims``, rebuild gold reports from it and silver patients, and return their names."""
    patients = silver.read(PATIENTS_TABLE).dropna(subset="patient_id")
    claims = silver.publish(CURRENT_CLAIMS_TABLE, current_claims(feed), YEAR_MONTH)
    reports = {
        DETAIL_TABLE: claim_details(claims, patients),
        SKETCH_TABLE: patient_sketches(claims),
        "cohort_spending_summary": cohort_spending(claims, patients, as_of),
        "facility_spending_benchmark": benchmark_facilities(claims),
        "monthly_spending_trend": monthly_trend(claims),
        "spending_quantiles": spending_quantiles(claims),
        "top_facilities_per_state": top_facilities(claims, top_n),
    }
    side_by_side(
        gold.spark, [partial(gold.overwrite, name, df) for name, df in reports.items()]
    )
    return list(reports)
