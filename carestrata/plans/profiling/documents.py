"""Profile the raw trial documents and FHIR bundles, including duplicates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from carestrata.functions.measures import percent
from carestrata.operators.columns import union_by_name
from carestrata.operators.json_census import profile_json_fields
from carestrata.sources.bronze import landed_files
from carestrata.sources.fhir import read_resources
from carestrata.sources.trials import CORE_COLUMNS, read_studies


def profile_studies(studies: DataFrame) -> DataFrame:
    """Return the study count, non-null count and null percentage for each core field."""
    total = col("study_count")
    non_null_count = col("non_null_count")
    return (
        studies.agg(
            count("*").alias("study_count"),
            *(count(name).alias(name) for name in CORE_COLUMNS)
        )
        .unpivot("study_count", list(CORE_COLUMNS), "field_name", "non_null_count")
        .select(
            "field_name",
            total,
            non_null_count,
            percent(total - non_null_count, total).alias("null_pct"),
        )
    )


def count_resource_types(resources: DataFrame) -> DataFrame:
    """Count entries per resource type and in total. Entries without a type are grouped under null."""
    counts = resources.groupBy(col("resourceType").alias("resource_type")).agg(
        count("*").alias("resource_count")
    )
    return counts.withColumn(
        "total_resources", counts.agg(F.sum("resource_count")).scalar()
    )


def profile_trials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the number of delivered studies and the null percentages of id, title, status and start date."""
    return profile_studies(
        read_studies(landed_files(spark, data_dir, "trial_documents"))
    )


def profile_fhir_resource_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the entries of all bundles by resource type."""
    return count_resource_types(
        read_resources(landed_files(spark, data_dir, "patient_bundles"))
    )


def json_field_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every field path in the raw JSON with its observed types, to reveal schema drift and mixed types."""
    return union_by_name(
        profile_json_fields(landed_files(spark, data_dir, table), "body").select(
            lit(table).alias("table_name"), "*"
        )
        for table in ("patient_bundles", "trial_documents")
    )
