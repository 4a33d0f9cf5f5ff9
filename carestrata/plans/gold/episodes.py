"""Episodes of care: closely spaced inpatient stays, with spending before, during and after the index (first) stay."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_add,
    date_sub,
    lit,
    struct,
    timestamp_seconds,
    unix_date,
    when,
)

from carestrata.functions.dates import utc_date
from carestrata.functions.measures import coalesce_zero
from carestrata.operators.columns import union_by_name
from carestrata.operators.joins import skew_safe_join
from carestrata.operators.timelines import aggregate_as_of
from carestrata.plans.gold.readmissions import inpatient_stays
from carestrata.plans.silver.claims import claims_current
from carestrata.plans.silver.clinical import current_encounters
from carestrata.sources.bronze import landed_files
from carestrata.sources.fhir import ENCOUNTER_FIELDS, read_resources
from carestrata.workspace import materialize


def _to_utc_midnight(day: Column | str) -> Column:
    return timestamp_seconds(unix_date(day).cast("bigint") * 86_400)


def episode_spending(
    stays: DataFrame, claims: DataFrame, days_before: int, days_after: int
) -> DataFrame:
    """Return one row per episode with its claim count and spending before, during and after the index stay.

    A stay's window runs from ``days_before`` admission to ``days_after`` discharge; windows that share a day merge
    into one episode. Stays and claims are assigned to episodes in one sorted pass, avoiding a stay-to-claim join.
    """
    day = col("day")
    admitted = utc_date("started_at")
    discharged = utc_date("ended_at")
    stay = struct(
        "started_at",
        "encounter_id",
        "facility_id",
        admitted.alias("admitted"),
        discharged.alias("left"),
    )
    windows = stays.select(
        "patient_id",
        stay,
        date_sub(admitted, days_before),
        date_add(discharged, days_after),
    )
    windows = materialize(
        windows.toDF("patient_id", "stay", "day", "last_day"), "windows"
    )

    ends = windows.select(
        "patient_id", _to_utc_midnight(day).alias("at"), col("last_day").alias("reach")
    )
    with_prev_end = aggregate_as_of(
        windows,
        ends,
        "patient_id",
        _to_utc_midnight(date_sub(day, 1)),
        {"reach": "max"},
    )
    episode_starts = with_prev_end.filter(coalesce(col("reach") < day, lit(True)))
    episode_starts = episode_starts.select(
        "patient_id", _to_utc_midnight(day).alias("at"), day.alias("episode_start")
    )
    daily = claims.dropna(subset=["patient_id", "service_date"]).groupBy(
        "patient_id", "service_date"
    )
    daily = daily.agg(count("*"), F.sum("avg_spending_hospital")).toDF(
        "patient_id", "day", "claims", "spending"
    )
    events = union_by_name([windows, materialize(daily, "daily-claims")])
    assigned = aggregate_as_of(
        events,
        episode_starts,
        "patient_id",
        _to_utc_midnight(day),
        {"episode_start": "max"},
    )

    episode_keys = ["patient_id", "episode_start"]
    is_stay = col("stay").isNotNull()
    stay_aggs = (
        F.min("stay").alias("first"),
        F.max("last_day").alias("episode_end"),
        count("*").alias("stay_count"),
    )
    episodes = assigned.filter(is_stay).groupBy(episode_keys).agg(*stay_aggs)

    def sum_if(column: str, condition: Column) -> Column:
        return coalesce_zero(
            F.sum(when(condition & (day <= col("episode_end")), col(column)))
        )

    id_columns = (
        col("first.encounter_id").alias("episode_id"),
        "patient_id",
        "first.facility_id",
    )
    return (
        skew_safe_join(episodes, assigned.filter(~is_stay), episode_keys, "left")
        .groupBy(*id_columns, "episode_start", "episode_end", "stay_count")
        .agg(
            sum_if("claims", lit(True)).alias("claim_count"),
            sum_if("spending", day < col("first.admitted")).alias("spending_before"),
            sum_if(
                "spending", day.between(col("first.admitted"), col("first.left"))
            ).alias("spending_during"),
            sum_if("spending", day > col("first.left")).alias("spending_after"),
        )
    )


def inpatient_episode_spending(
    spark: SparkSession, data_dir: str, days_before: int = 3, days_after: int = 30
) -> DataFrame:
    """Return every inpatient episode of care with its spending before, during and after the index stay."""
    resources = read_resources(
        landed_files(spark, data_dir, "patient_bundles"), *ENCOUNTER_FIELDS
    )
    stays = inpatient_stays(current_encounters(resources))
    return episode_spending(
        stays, claims_current(spark, data_dir), days_before, days_after
    )
