"""Referential integrity of FHIR resources across all bundles."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, when

from carestrata.functions.text import target_id
from carestrata.operators.dedup import latest_per_key
from carestrata.operators.joins import skew_safe_join
from carestrata.sources.bronze import landed_files
from carestrata.sources.fhir import DELIVERY_ORDER, read_resources
from carestrata.workspace import materialize

# Reference fields to validate, mapped to the resource type each must point to.
TARGET_TYPES = {
    "subject": "Patient",
    "encounter": "Encounter",
    "serviceProvider": "Organization",
    "partOf": "Organization",
}


def dangling_references(bundles: DataFrame) -> DataFrame:
    """Return references whose target is not in any bundle, checking the latest version of each resource."""
    key_columns = ["resource_type", "resource_id"]
    versions = read_resources(bundles, *TARGET_TYPES).select(
        col("resourceType").alias("resource_type"),
        col("id").alias("resource_id"),
        *(target_id(f"{field}.reference").alias(field) for field in TARGET_TYPES),
        *DELIVERY_ORDER,
    )
    latest = latest_per_key(
        versions.dropna(subset=key_columns), key_columns, DELIVERY_ORDER
    )
    resources = materialize(latest.drop(*DELIVERY_ORDER), "resources")

    target_type = coalesce(
        *(
            when(col("field_name") == field, type_name)
            for field, type_name in TARGET_TYPES.items()
        )
    )
    references = resources.unpivot(
        key_columns, list(TARGET_TYPES), "field_name", "target_id"
    ).dropna(subset="target_id")
    targets = resources.select(*key_columns).toDF("target_type", "target_id")
    dangling = skew_safe_join(
        references.withColumn("target_type", target_type),
        targets,
        targets.columns,
        "left_anti",
    )
    return dangling.drop("target_type")


def fhir_dangling_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return references to patients, encounters and organizations that don't exist."""
    return dangling_references(landed_files(spark, data_dir, "patient_bundles"))
