"""Spending reports over the current claims."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    desc,
    get,
    percentile_approx,
    try_divide,
)

from carestrata.functions.dates import month_index
from carestrata.functions.measures import sum_positive, sum_where
from carestrata.functions.text import coalesce_unknown
from carestrata.operators.dedup import top_n_per_key
from carestrata.plans.silver.claims import claims_current

_SPENDING_COLUMN = "avg_spending_hospital"

# Accuracy for percentile_approx: the relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000


def benchmark_facilities(claims: DataFrame) -> DataFrame:
    """Compute mean spending and its ratio to the state and national benchmarks per facility and year.

    Each ratio's numerator and denominator include only claims with a positive value for that benchmark.
    """

    def ratio_to(benchmark: str) -> Column:
        return try_divide(
            sum_where(col(benchmark) > 0, _SPENDING_COLUMN), sum_positive(benchmark)
        )

    return claims.groupBy("facility_id", "year").agg(
        count("*").alias("claim_count"),
        avg(_SPENDING_COLUMN).alias("mean_spending"),
        ratio_to("avg_spending_state").alias("state_ratio"),
        ratio_to("avg_spending_national").alias("national_ratio"),
    )


def monthly_trend(claims: DataFrame) -> DataFrame:
    """Aggregate spending by claim type and calendar month, with prior-month and trailing 12-month totals."""
    month_window = Window.partitionBy("claim_type").orderBy(
        month_index(col("year"), col("month"))
    )
    total = F.sum("total_spending")
    # Filter out undated claims after aggregating: a row-level filter would parse each date twice.
    return (
        claims.groupBy(
            coalesce_unknown("claim_type").alias("claim_type"), "year", "month"
        )
        .agg(
            count("service_date").alias("claim_count"),
            F.sum(_SPENDING_COLUMN).alias("total_spending"),
        )
        .filter(col("claim_count") > 0)
        .withColumns(
            {
                "prior_month_spending": total.over(month_window.rangeBetween(-1, -1)),
                "trailing_12m_spending": total.over(month_window.rangeBetween(-11, 0)),
            }
        )
    )


def top_facilities(claims: DataFrame, limit: int) -> DataFrame:
    """Return the top ``limit`` facilities by spending in each state, with their share of the state total."""
    facilities = (
        claims.groupBy(coalesce_unknown("state").alias("state"), "facility_id")
        .agg(count("*").alias("claim_count"), F.sum(_SPENDING_COLUMN).alias("spending"))
        .withColumn("total_spending", F.round("spending", 2))
    )
    # Reference both aggregates so Spark reuses one shuffle for both branches and scans the claims only once.
    states = facilities.groupBy("state").agg(
        sum_where(col("claim_count") > 0, "spending").alias("state_spending")
    )
    top_n = top_n_per_key(
        facilities,
        ["state"],
        [desc("total_spending"), "facility_id"],
        limit,
        "spending_rank",
    )
    return top_n.join(states, "state").select(
        "state",
        "spending_rank",
        "facility_id",
        "claim_count",
        "total_spending",
        (col("spending") / col("state_spending")).alias("state_share"),
    )


def spending_quantiles(claims: DataFrame) -> DataFrame:
    """Compute exact min and max and approximate p50, p90 and p99 spending per claim type and year."""
    quantiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    return (
        claims.groupBy("claim_type", "year")
        .agg(
            count("*").alias("claim_count"),
            F.min(_SPENDING_COLUMN).alias("min_spending"),
            F.max(_SPENDING_COLUMN).alias("max_spending"),
            percentile_approx(
                _SPENDING_COLUMN, list(quantiles.values()), QUANTILE_ACCURACY
            ).alias("estimates"),
        )
        .withColumns(
            {name: get("estimates", index) for index, name in enumerate(quantiles)}
        )
        .drop("estimates")
    )


def facility_spending_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each facility's yearly spending with the state and national benchmarks."""
    return benchmark_facilities(claims_current(spark, data_dir))


def monthly_spending_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly spending by claim type, with prior-month and trailing 12-month totals."""
    return monthly_trend(claims_current(spark, data_dir))


def top_facilities_per_state(
    spark: SparkSession, data_dir: str, limit: int = 5
) -> DataFrame:
    """Report the highest-spending facilities in each state (five by default)."""
    return top_facilities(claims_current(spark, data_dir), limit)


def spending_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report approximate spending quantiles by claim type and year, using bounded-size sketches."""
    return spending_quantiles(claims_current(spark, data_dir))
