"""Deterministic stratified sampling."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, least, lit, xxhash64

from carestrata.operators.dedup import top_n_per_key


def sample_per_stratum(
    df: DataFrame, stratum_col: str, id_col: str, sample_size: int, seed: int
) -> DataFrame:
    """Sample ``sample_size`` rows per non-null stratum without replacement. Smaller strata are kept in full.

    Rows with the smallest seeded hash of their unique ID are selected, so the sample is uniform and
    independent of row order. ``stratum_size`` is the stratum's row count, and ``weight`` is the number
    of rows that each sampled row represents. ``df`` is scanned twice.
    """
    hash_order = [xxhash64(lit(seed), id_col), id_col]
    sampled = top_n_per_key(df, [stratum_col], hash_order, sample_size, "draw_no").drop(
        "draw_no"
    )
    stratum_sizes = df.groupBy(stratum_col).agg(count("*").alias("stratum_size"))
    weight = col("stratum_size") / least("stratum_size", lit(sample_size))
    return sampled.join(stratum_sizes, stratum_col).withColumn("weight", weight)
