"""Resolve each facility's canonical name and the health system at the root of its ownership hierarchy."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, struct, trim, when

from carestrata.functions.measures import sum_where
from carestrata.functions.text import null_if_missing
from carestrata.operators.graphs import find_roots
from carestrata.operators.joins import skew_safe_join
from carestrata.plans.silver.claims import claims_current
from carestrata.plans.silver.clinical import latest_by_id
from carestrata.sources.bronze import landed_files
from carestrata.sources.fhir import organization_versions, read_resources
from carestrata.workspace import materialize


def most_frequent_facility_attributes(claims: DataFrame) -> DataFrame:
    """Return each facility's most frequent name and state across its claims, with a distinct count of each.

    Values are trimmed and missing-value markers are ignored. Ties resolve to the lexicographically smallest value.
    """
    fields = ["facility_name", "state"]
    agg_exprs = []
    for field in fields:
        has_value = (col("field") == field) & col("value").isNotNull()
        most_frequent = F.min(when(has_value, struct(-col("count"), "value")))
        agg_exprs += [
            most_frequent["value"].alias(field),
            count_if(has_value).alias(f"{field}_variants"),
        ]
    return (
        claims.unpivot("facility_id", fields, "field", "value")
        .groupBy("facility_id", "field", null_if_missing(trim("value")).alias("value"))
        .count()
        .groupBy("facility_id")
        .agg(
            *agg_exprs,
            sum_where(col("field") == fields[0], "count").alias("claim_count"),
        )
    )


def current_owners(bundles: DataFrame) -> DataFrame:
    """Return ``facility_id`` and ``owner_id`` from the latest version of each Organization."""
    organizations = latest_by_id(
        organization_versions(read_resources(bundles, "partOf")), "facility_id"
    )
    return organizations.select("facility_id", "owner_id")


def system_spending(claims: DataFrame, owners: DataFrame) -> DataFrame:
    """Return each billing facility with its root owner and the totals for all facilities under that owner.

    A facility without an owner is its own system. A facility whose ownership chain contains a cycle has no system.
    """
    facilities = claims.groupBy("facility_id").agg(
        F.sum("avg_spending_hospital").alias("facility_spending")
    )
    has_owner = col("node").isNotNull()
    with_roots = facilities.join(
        find_roots(owners), col("facility_id") == col("node"), "left"
    ).select(
        "facility_id",
        "facility_spending",
        when(has_owner, col("root")).otherwise(col("facility_id")).alias("root_id"),
        when(has_owner, col("depth")).otherwise(0).alias("depth"),
    )
    with_roots = materialize(with_roots, "facilities")
    systems = with_roots.groupBy("root_id").agg(
        count("*").alias("system_facilities"),
        F.sum("facility_spending").alias("system_spending"),
    )
    return skew_safe_join(with_roots, systems, ["root_id"], "left")


def facility_ownership_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up claims spending by facility and health system."""
    owners = current_owners(landed_files(spark, data_dir, "patient_bundles"))
    return system_spending(claims_current(spark, data_dir), owners)


def facility_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve spelling variants in the claims to one canonical name and state per facility for report labels."""
    return most_frequent_facility_attributes(claims_current(spark, data_dir))
