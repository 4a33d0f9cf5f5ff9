"""Bronze, silver and gold tables for hospital claims, FHIR patient records and clinical trials."""

__version__ = "0.1.0"
