"""Registry of streaming jobs and their bronze inputs."""

from pyspark.sql.streaming import StreamingQuery

from carestrata.sinks.tables import Layer
from carestrata.sources.bronze import Bronze
from carestrata.streaming.claims import audit_feed, deduplicate_feed, ingest_claim_files
from carestrata.streaming.inputs import read_bronze_stream
from carestrata.streaming.patient_claims import maintain_live_view
from carestrata.streaming.patients import count_cohort_stream, upsert_patient_stream
from carestrata.streaming.trials import track_trial_statuses

STREAMING_JOBS = {
    "claim-files": (ingest_claim_files, ["claim_files"]),
    "feed-records": (deduplicate_feed, ["claim_feed"]),
    "feed-audit": (audit_feed, ["claim_feed"]),
    "patients": (upsert_patient_stream, ["patient_bundles"]),
    "cohort-counts": (count_cohort_stream, ["patient_bundles"]),
    "patient-claims": (maintain_live_view, ["claim_feed", "patient_bundles"]),
    "trial-statuses": (track_trial_statuses, ["trial_documents"]),
}


def start_job(
    name: str,
    bronze: Bronze,
    target: Layer,
    interval: str | None = None,
    files_per_batch: int | None = None,
    **parameters: object,
) -> StreamingQuery:
    """Start or resume a job that reads from ``bronze``. Its tables and checkpoint are stored in ``target``."""
    job, input_tables = STREAMING_JOBS[name]
    streams = [
        read_bronze_stream(bronze, table, files_per_batch) for table in input_tables
    ]
    return job(*streams, target, interval, **parameters)
