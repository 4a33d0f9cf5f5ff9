"""Measure the impact of claim restatements on published figures."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    greatest,
    lit,
    struct,
    trunc,
    when,
)

from carestrata.functions.dates import CLAIM_DATE_FORMATS, parse_date, period_end_text
from carestrata.functions.measures import coalesce_zero
from carestrata.functions.text import parse_number
from carestrata.plans.silver.claims import FEED_ORDER
from carestrata.sources.tables import load_table

# Use decimals: positive and negative changes cancel out, so a floating-point sum would depend on aggregation order.
_MONEY_TYPE = "decimal(28, 4)"


def restatement_impact(feed: DataFrame) -> DataFrame:
    """Compare the first and latest version of each claim, grouped by the latest version's facility.

    ``moved_claims`` counts claims whose period end month changed. ``withdrawn_claims`` counts claims whose
    amount is no longer positive. ``net_change`` sums the signed amount changes and ``gross_change`` the
    absolute changes. Missing, invalid and negative amounts are treated as 0.
    """

    def parse_amount(version_column: str) -> Column:
        return greatest(
            parse_number(col(version_column)["avg_spndg_per_ep_hospital"]).try_cast(
                _MONEY_TYPE
            ),
            lit(0),
        )

    def parse_end_month(version_column: str) -> Column:
        return trunc(
            parse_date(
                period_end_text(col(version_column)["period"]), CLAIM_DATE_FORMATS
            ),
            "month",
        )

    claim_version = struct(
        *FEED_ORDER, "facility_id", "period", "avg_spndg_per_ep_hospital"
    )
    difference = struct(
        parse_amount("first").alias("before"),
        parse_amount("latest").alias("after"),
        (~parse_end_month("first").eqNullSafe(parse_end_month("latest"))).alias(
            "moved"
        ),
    )
    before = col("restated.before")
    after = col("restated.after")
    return (
        feed.filter(col("claim_id").isNotNull())
        .groupBy("claim_id")
        .agg(F.min(claim_version).alias("first"), F.max(claim_version).alias("latest"))
        .withColumn(
            "restated",
            when(col("first.record_id") != col("latest.record_id"), difference),
        )
        .groupBy("latest.facility_id")
        .agg(
            count("*").alias("claim_count"),
            count("restated").alias("restated_claims"),
            count_if("restated.moved").alias("moved_claims"),
            count_if((before > 0) & (after == 0)).alias("withdrawn_claims"),
            coalesce_zero(F.sum(after - before)).cast("double").alias("net_change"),
            coalesce_zero(F.sum(F.abs(after - before)))
            .cast("double")
            .alias("gross_change"),
        )
    )


def claims_restatement_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report restated, moved and withdrawn claim counts and the change in spending, per facility."""
    return restatement_impact(load_table(spark, data_dir, "claim_feed"))
