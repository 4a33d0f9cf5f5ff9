"""Identify patient ids that belong to the same person, using explicit record links or fuzzy matching."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    concat,
    count,
    explode,
    greatest,
    least,
    lit,
    nullif,
    pmod,
    xxhash64,
)

from carestrata.functions.text import folded
from carestrata.operators.graphs import connected_components
from carestrata.operators.joins import skew_safe_join
from carestrata.operators.similarity import find_similar_text_pairs
from carestrata.plans.silver.clinical import materialize_resources
from carestrata.plans.silver.patients import load_patients
from carestrata.sources.fhir import patient_links
from carestrata.workspace import materialize

PATIENTS_PER_TILE = 256


def assign_master_ids(ids: DataFrame, links: DataFrame) -> DataFrame:
    """Add each patient's ``master_id`` (the smallest id in its connected component) and ``cluster_size``."""
    members = connected_components(ids, links).withColumnRenamed(
        "component", "master_id"
    )
    non_masters = members.filter(col("patient_id") != col("master_id"))
    cluster_sizes = non_masters.groupBy("master_id").agg(
        (count("*") + 1).alias("cluster_size")
    )
    return skew_safe_join(members, cluster_sizes, ["master_id"], "left").fillna(
        {"cluster_size": 1}
    )


def link_clusters(resources: DataFrame) -> DataFrame:
    """Cluster patient ids using links from all Patient versions. Links to ids not in any bundle are ignored."""
    patients = resources.filter(col("resourceType") == "Patient")
    ids = patients.select(col("id").alias("patient_id")).dropna().distinct()
    links = skew_safe_join(
        patient_links(resources), ids.toDF("other_id"), ["other_id"], "left_semi"
    )
    return assign_master_ids(ids, links)


def duplicate_candidates(patients: DataFrame, max_distance: int) -> DataFrame:
    """Return all patient pairs with the same birth date and full names within ``max_distance`` edits.

    Distinct names are matched first, using blocking keys that stay selective on skewed dates such as a placeholder
    birth date. Only matching names are then expanded into patient pairs. Patients with the same name and birth date
    are hashed into tiles of about ``PATIENTS_PER_TILE``, and the tile pairs are distributed across all tasks.
    """
    first, last = (
        nullif(folded(name), lit("")) for name in ("first_name", "last_name")
    )
    normalized = patients.select(
        "patient_id", "birth_date", concat(first, lit(" "), last).alias("name")
    )
    records = materialize(normalized.dropna(), "people")
    keys = ["birth_date", "name"]

    group_sizes = records.groupBy(*keys).count()
    tile_id = pmod(xxhash64("patient_id"), ceil(col("count") / PATIENTS_PER_TILE))
    tiles = (
        skew_safe_join(records, group_sizes, keys)
        .groupBy(*keys, tile_id)
        .agg(collect_list("patient_id"))
    )
    pairs = find_similar_text_pairs(records, "birth_date", "name", max_distance).union(
        group_sizes.filter(col("count") > 1).select(
            *keys, col("name").alias("same_name"), lit(0)
        )
    )
    tiles = materialize(tiles.toDF(*keys, "tile", "ids"), "tiles")
    for side in "ab":
        side_tiles = tiles.toDF(
            "birth_date", f"text_{side}", f"tile_{side}", f"ids_{side}"
        )
        pairs = skew_safe_join(pairs, side_tiles, ["birth_date", f"text_{side}"])
    # Set the partition count explicitly, or AQE would coalesce partitions based on their small pre-explode size.
    num_partitions = int(patients.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    pairs = pairs.repartition(
        num_partitions, "birth_date", "text_a", "text_b", "tile_a", "tile_b"
    )
    pairs = pairs.withColumn("a", explode("ids_a")).withColumn("b", explode("ids_b"))
    return pairs.filter((col("distance") > 0) | (col("a") < col("b"))).select(
        least("a", "b").alias("patient_id_a"),
        greatest("a", "b").alias("patient_id_b"),
        "birth_date",
        col("distance").alias("name_distance"),
    )


def patient_link_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each patient id to a master id by following record links transitively."""
    return link_clusters(materialize_resources(spark, data_dir, Patient=("link",)))


def patient_duplicate_candidates(
    spark: SparkSession, data_dir: str, max_distance: int = 2
) -> DataFrame:
    """Find likely duplicate patients: pairs of ids with the same birth date and similar names."""
    return duplicate_candidates(load_patients(spark, data_dir), max_distance)
