"""Detect row count anomalies, such as truncated exports, in deliveries that pass validation."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    col,
    collect_list,
    floor,
    get,
    size,
    sort_array,
    unix_date,
    when,
)

from carestrata.plans.bronze.validation import ingestion_validation_run


def volume_anomalies(
    results: DataFrame, lookback_days: int = 7, min_runs: int = 3, factor: float = 2
) -> DataFrame:
    """Compare each passed run's row count with ``usual_rows``, the median of the source's recent passed runs.

    ``finding`` is ``low`` or ``high`` if they differ by more than ``factor`` times, ``no_history`` if the lookback
    has fewer than ``min_runs`` runs, and otherwise ``usual``. The median stops one outlier from skewing the baseline.
    """
    lookback = (
        Window.partitionBy("source_name")
        .orderBy(unix_date("run_date"))
        .rangeBetween(-lookback_days, -1)
    )
    row_count = col("row_count")
    baseline = col("usual_rows")
    run_count = size("earlier")
    lower, upper = (
        get("earlier", floor(position / 2).cast("int"))
        for position in (run_count - 1, run_count)
    )
    finding = (
        when(baseline.isNull(), "no_history")
        .when(row_count * factor < baseline, "low")
        .when(row_count > baseline * factor, "high")
        .otherwise("usual")
    )
    return (
        results.filter(col("status") == "passed")
        .withColumn("earlier", sort_array(collect_list(row_count).over(lookback)))
        .withColumn("usual_rows", when(run_count >= min_runs, (lower + upper) / 2))
        .select(
            "source_name", "run_date", row_count, baseline, finding.alias("finding")
        )
    )


def source_volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, per source and day, whether the row count is under half or over twice the source's baseline."""
    return volume_anomalies(ingestion_validation_run(spark, data_dir))
