"""Parse FHIR bundles and flatten them to one row per delivered resource version."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import array_join, col, explode, get, try_variant_get, when

from carestrata.functions.dates import BIRTH_DATE_FORMATS, parse_date, parse_instant
from carestrata.functions.text import folded, target_id
from carestrata.sources.json_files import explode_list, parse_documents

# Ordering columns for versions of a resource or study. The version that sorts highest is the latest.
DELIVERY_ORDER = ("received_at", "file_id", "position")

_REFERENCE_TYPE = "struct<reference: string>"
_HUMAN_NAMES_TYPE = "array<struct<family: string, given: array<string>>>"
FIELD_TYPES = {
    "resourceType": "string",
    "id": "string",
    # An array for a person and a string for an organization; a single bundle often contains both.
    "name": "variant",
    "gender": "string",
    "birthDate": "string",
    "link": f"array<struct<other: {_REFERENCE_TYPE}>>",
    "partOf": _REFERENCE_TYPE,
    "subject": _REFERENCE_TYPE,
    "encounter": _REFERENCE_TYPE,
    "serviceProvider": _REFERENCE_TYPE,
    "status": "string",
    "class": "struct<code: string>",
    "period": "struct<start: string, end: string>",
    "code": "struct<text: string>",
    "effectiveDateTime": "string",
    "onsetDateTime": "string",
    "valueQuantity": "struct<value: double, unit: string>",
}

PATIENT_FIELDS = ("name", "gender", "birthDate")
ENCOUNTER_FIELDS = ("subject", "serviceProvider", "status", "class", "period")
OBSERVATION_FIELDS = ("subject", "code", "effectiveDateTime", "valueQuantity")
CONDITION_FIELDS = ("subject", "code", "onsetDateTime")


def bundle_schema(fields: Iterable[str] = ()) -> str:
    """Build the DDL schema for a bundle whose resources have ``resourceType``, ``id`` and the given fields."""
    field_names = dict.fromkeys(("resourceType", "id", *fields))
    resource_ddl = ", ".join(f"`{name}`: {FIELD_TYPES[name]}" for name in field_names)
    return f"entry: array<struct<resource: struct<{resource_ddl}>>>"


def explode_resources(documents: DataFrame) -> DataFrame:
    """Explode parsed bundles to one row per entry, with the resource fields as columns.

    Array-valued names go in ``name`` and string-valued names go in ``name_text``.
    """
    resources = (
        explode_list(documents, "entry").select("*", "item.resource.*").drop("item")
    )
    if "name" not in resources.columns:
        return resources
    name_array, name_text = (
        try_variant_get("name", "$", data_type)
        for data_type in (_HUMAN_NAMES_TYPE, "string")
    )
    return resources.withColumns(
        {"name": name_array, "name_text": when(name_array.isNull(), name_text)}
    )


def read_resources(
    bundles: DataFrame, *fields: str, faults: Observation | None = None
) -> DataFrame:
    """Return one row per entry of each parseable bundle. ``fields`` must cover every resource type needed."""
    return explode_resources(parse_documents(bundles, bundle_schema(fields), faults))


def _versions(resources: DataFrame, resource_type: str, **columns: Column) -> DataFrame:
    aliased_columns = [column.alias(name) for name, column in columns.items()]
    filtered_df = resources.filter(col("resourceType") == resource_type)
    return filtered_df.select(*aliased_columns, "drop_date", *DELIVERY_ORDER)


def patient_versions(resources: DataFrame) -> DataFrame:
    """Return all Patient versions. Only the first ``name`` entry is used; a non-array ``name`` yields nulls."""
    name = get("name", 0)
    return _versions(
        resources,
        "Patient",
        patient_id=col("id"),
        birth_date_raw=col("birthDate"),
        gender=col("gender"),
        last_name=name["family"],
        first_name=array_join(name["given"], " "),
        birth_date=parse_date("birthDate", BIRTH_DATE_FORMATS),
    )


def patient_links(resources: DataFrame) -> DataFrame:
    """Return ``patient_id`` and ``other_id`` for each link in every Patient version."""
    links = _versions(resources, "Patient", patient_id=col("id"), link=explode("link"))
    return links.select(
        "patient_id", target_id("link.other.reference").alias("other_id")
    )


def organization_versions(resources: DataFrame) -> DataFrame:
    """Return all Organization versions with the id of their parent organization."""
    return _versions(
        resources,
        "Organization",
        facility_id=col("id"),
        owner_id=target_id("partOf.reference"),
    )


def encounter_versions(resources: DataFrame) -> DataFrame:
    """Return all Encounter versions. Timestamps that aren't full instants become null."""
    return _versions(
        resources,
        "Encounter",
        encounter_id=col("id"),
        patient_id=target_id("subject.reference"),
        facility_id=target_id("serviceProvider.reference"),
        status=col("status"),
        class_code=col("class.code"),
        started_at=parse_instant(col("period.start")),
        ended_at=parse_instant(col("period.end")),
    )


def observation_versions(resources: DataFrame) -> DataFrame:
    """Return all Observation versions. ``value`` is null for text results."""
    return _versions(
        resources,
        "Observation",
        observation_id=col("id"),
        patient_id=target_id("subject.reference"),
        code=col("code.text"),
        observed_at=parse_instant(col("effectiveDateTime")),
        value=col("valueQuantity.value"),
        unit=col("valueQuantity.unit"),
    )


def condition_versions(resources: DataFrame) -> DataFrame:
    """Return all Condition versions, with the condition name trimmed and lowercased."""
    return _versions(
        resources,
        "Condition",
        condition_id=col("id"),
        patient_id=target_id("subject.reference"),
        condition_name=folded(col("code.text")),
        onset_at=parse_instant(col("onsetDateTime")),
    )
