"""Parse clinical trial documents and flatten them to one row per delivered study."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from carestrata.sources.json_files import explode_list, parse_documents

# Maps each output column to its path under a study's protocolSection and its data type.
STUDY_FIELDS = {
    "nct_id": ("identificationModule.nctId", "string"),
    "title": ("identificationModule.briefTitle", "string"),
    "status": ("statusModule.overallStatus", "string"),
    "start_date": ("statusModule.startDateStruct.date", "string"),
    "conditions": ("conditionsModule.conditions", "array<string>"),
    "phases": ("designModule.phases", "array<string>"),
    "enrollment": ("designModule.enrollmentInfo.count", "bigint"),
    "sponsor_name": ("sponsorCollaboratorsModule.leadSponsor.name", "string"),
    "sponsor_class": ("sponsorCollaboratorsModule.leadSponsor.class", "string"),
    "sex": ("eligibilityModule.sex", "string"),
    "minimum_age": ("eligibilityModule.minimumAge", "string"),
    "maximum_age": ("eligibilityModule.maximumAge", "string"),
    "locations": (
        "contactsLocationsModule.locations",
        "array<struct<facility: string, state: string>>",
    ),
}
CORE_COLUMNS = ("nct_id", "title", "status", "start_date")


def _build_struct_type(field_tree: dict) -> str:
    fields = (
        f"`{name}`: {child if isinstance(child, str) else _build_struct_type(child)}"
        for name, child in field_tree.items()
    )
    return f"struct<{', '.join(fields)}>"


def build_document_schema(columns: Sequence[str] = CORE_COLUMNS) -> str:
    """Build the trial document schema, pruned to the fields needed for the given output columns."""
    field_tree: dict = {}
    for column in columns:
        path, field_type = STUDY_FIELDS[column]
        *parents, leaf = path.split(".")
        node = field_tree
        for parent in parents:
            node = node.setdefault(parent, {})
        node[leaf] = field_type
    return f"studies: array<struct<protocolSection: {_build_struct_type(field_tree)}>>"


def flatten_studies(
    documents: DataFrame, columns: Sequence[str] = CORE_COLUMNS
) -> DataFrame:
    """Flatten parsed documents to one row per study. Fields nested under a missing struct are null."""
    study_columns = {
        name: col(f"item.protocolSection.{STUDY_FIELDS[name][0]}") for name in columns
    }
    return explode_list(documents, "studies").withColumns(study_columns).drop("item")


def read_studies(
    documents: DataFrame, columns: Sequence[str] = CORE_COLUMNS
) -> DataFrame:
    """Return one row per study in each parseable document, including duplicates."""
    return flatten_studies(
        parse_documents(documents, build_document_schema(columns)), columns
    )
