"""Bronze layer: raw data ingestion, per-source validation and the audit log."""
