"""Quality gate: the minimum checks a silver table must pass before it is used downstream."""

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, lit

from carestrata.operators.columns import union_by_name
from carestrata.plans.silver.build import build_temp_silver
from carestrata.plans.silver.claims import CLAIMS_TABLE
from carestrata.plans.silver.patients import PATIENTS_TABLE
from carestrata.plans.silver.trials import TRIALS_TABLE
from carestrata.sinks.tables import Layer
from carestrata.sources.literals import create_empty_df

log = logging.getLogger(__name__)

TABLE_KEYS = {
    CLAIMS_TABLE: "facility_id",
    PATIENTS_TABLE: "patient_id",
    TRIALS_TABLE: "nct_id",
}


def check_tables(layer: Layer, table_keys: Mapping[str, str] = TABLE_KEYS) -> DataFrame:
    """Check that each stored table is non-empty and has no null keys. Tables that don't exist are skipped."""
    counts = [
        create_empty_df(
            layer.spark,
            "table_name string, key_column string, row_count bigint, null_keys bigint",
        )
    ]
    for table, key_column in table_keys.items():
        if not layer.exists(table):
            log.warning(
                "Table %s isn't checked: nothing is stored at %s",
                table,
                layer.path(table),
            )
            continue
        counts.append(
            layer.read(table).agg(
                lit(table).alias("table_name"),
                lit(key_column).alias("key_column"),
                count("*").alias("row_count"),
                count_if(col(key_column).isNull()).alias("null_keys"),
            )
        )
    return union_by_name(counts).withColumn(
        "passed", (col("row_count") > 0) & (col("null_keys") == 0)
    )


def silver_quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the three silver tables and run the quality checks on the written data."""
    return check_tables(build_temp_silver(spark, data_dir, *TABLE_KEYS))
