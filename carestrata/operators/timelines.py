"""Skew-safe ordered computations over each key's events.

A window partitioned by key sorts all of that key's events in one task. These operators instead
range-partition the table by key and time into roughly equal partitions (slots), so a hot key is split
regardless of its distribution over time. They process each slot independently, then carry over one summary
row per slot for the few keys that span a partition boundary.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    asc_nulls_first,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    desc,
    desc_nulls_first,
    greatest,
    lag,
    lead,
    least,
    lit,
    max_by,
    min_by,
    row_number,
    spark_partition_id,
    struct,
    when,
)

from carestrata.functions.measures import coalesce_zero
from carestrata.workspace import materialize_with_metric

# Maps each aggregation type to its aggregate function and a function that merges two partial results.
_AGGREGATIONS = {
    "sum": (F.sum, lambda left, right: coalesce_zero(left) + coalesce_zero(right)),
    "min": (F.min, least),
    "max": (F.max, greatest),
}


def _assign_range_slots(
    events: DataFrame, key: str, order_by: Sequence[Column | str]
) -> DataFrame:
    """Add the range partition ID as ``slot``. Boundaries are sampled, so materialize the result before reusing it."""
    return events.repartitionByRange(key, *order_by).withColumn(
        "slot", spark_partition_id()
    )


def _materialize_with_boundary_rows(
    partitioned_df: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Materialize the input and return (all rows, rows of keys at slot boundaries). A single slot has no boundaries.

    There are at most two boundary keys per shuffle partition, so their summary rows can be broadcast.
    """
    df, has_boundaries = materialize_with_metric(
        partitioned_df, "timelines", count_if(col("slot") > 0) > 0
    )
    bounds = (
        df.filter(lit(has_boundaries))
        .groupBy("slot")
        .agg(array(F.min(key), F.max(key)).alias("outer_keys"))
    )
    return df, df.join(broadcast(bounds), "slot").filter(
        array_contains("outer_keys", col(key))
    )


def _compute_slot_carryover(runs: DataFrame, key: str, time_col: str) -> DataFrame:
    """Compute the inherited state, run number offset and first change in later slots, per boundary key and slot."""
    key_window = Window.partitionBy(key).orderBy("slot")
    later_slots = (
        Window.partitionBy(key)
        .orderBy(desc("slot"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    continues_run = col("continues")
    first_change_at = when(continues_run, col("second_run_at")).otherwise(
        col("first_run_at")
    )
    return (
        runs.groupBy(key, "slot")
        .agg(
            count("*").alias("runs"),
            min_by("state", "run_no").alias("opening"),
            max_by("state", "run_no").alias("closing"),
            F.min(time_col).alias("first_run_at"),
            F.min("next_run_at").alias("second_run_at"),
        )
        .withColumn("inherited", lag("closing").over(key_window))
        .withColumn("continues", col("opening").eqNullSafe(col("inherited")))
        .select(
            key,
            "slot",
            "inherited",
            continues_run,
            (
                F.sum(col("runs") - continues_run.cast("int")).over(key_window)
                - col("runs")
            ).alias("offset"),
            F.min(first_change_at).over(later_slots).alias("later_change_at"),
        )
    )


def find_change_points(
    events: DataFrame, key: str, order_by: Sequence[str], value_cols: Sequence[str]
) -> DataFrame:
    """Return each non-null key's first event and every event whose values differ from the previous event's.

    ``order_by`` must be unique within a key and start with a timestamp. Comparisons are null-safe. The result
    has the key, the value columns, a 1-based ``change_no``, ``previous`` (a struct of the prior values),
    ``changed_at`` and ``next_change_at``. ``events`` is scanned twice.
    """
    time_col = order_by[0]
    states = events.dropna(subset=key).select(
        key, *order_by, struct(*value_cols).alias("state")
    )
    slot_window = Window.partitionBy(key, "slot").orderBy(*order_by)
    runs, boundary_rows = _materialize_with_boundary_rows(
        _assign_range_slots(states, key, order_by)
        .withColumn("before", lag("state").over(slot_window))
        .filter(~col("state").eqNullSafe(col("before")))
        .withColumns(
            {
                "run_no": row_number().over(slot_window),
                "next_run_at": lead(time_col).over(slot_window),
            }
        ),
        key,
    )
    return (
        runs.join(
            broadcast(_compute_slot_carryover(boundary_rows, key, time_col)),
            [key, "slot"],
            "left",
        )
        .fillna({"continues": False, "offset": 0})
        .filter((col("run_no") > 1) | ~col("continues"))
        .select(
            key,
            (col("offset") + col("run_no")).cast("int").alias("change_no"),
            "state.*",
            coalesce("before", "inherited").alias("previous"),
            col(time_col).alias("changed_at"),
            coalesce("next_run_at", "later_change_at").alias("next_change_at"),
        )
    )


def aggregate_as_of(
    df: DataFrame,
    events: DataFrame,
    key: str,
    as_of: Column,
    measures: Mapping[str, str],
    look_ahead: bool = False,
) -> DataFrame:
    """Add point-in-time aggregates of each row's events by key: up to ``as_of``, or from it onward with ``look_ahead``.

    ``events`` has the key, a timestamp ``at`` and one column per measure; ``measures`` maps each of those
    to ``sum``, ``min`` or ``max``. The ``as_of`` bound is inclusive. With no matching events, sums are 0
    and the other aggregates are null. Rows are unioned and sorted with the events instead of joined to them,
    so the work stays linear. Both inputs are scanned twice.
    """
    agg_exprs = [
        _AGGREGATIONS[agg_type][0](name).alias(name)
        for name, agg_type in measures.items()
    ]
    event_aggs = events.dropna(subset=[key, "at"]).groupBy(key, "at").agg(*agg_exprs)
    query_rows = df.select(key, as_of.alias("at"), struct("*").alias("row"))
    # Events have a null ``row``, so they sort before query rows with the same timestamp.
    order_by = [
        desc_nulls_first("at") if look_ahead else asc_nulls_first("at"),
        asc_nulls_first("row"),
    ]
    timeline = _assign_range_slots(
        event_aggs.unionByName(query_rows, allowMissingColumns=True), key, order_by
    )

    slot_window = (
        Window.partitionBy(key, "slot")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    earlier_slots = (
        Window.partitionBy(key)
        .orderBy("slot")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    slot_exprs = []
    carryover_exprs = []
    combined_exprs = []
    for name, agg_type in measures.items():
        aggregate, combine = _AGGREGATIONS[agg_type]
        slot_exprs.append(aggregate(name).over(slot_window).alias(f"own_{name}"))
        carryover_exprs.append(
            aggregate(name).over(earlier_slots).alias(f"earlier_{name}")
        )
        combined_exprs.append(combine(f"own_{name}", f"earlier_{name}").alias(name))
    running_aggs, boundary_rows = _materialize_with_boundary_rows(
        timeline.select("*", *slot_exprs), key
    )
    carryover = (
        boundary_rows.groupBy(key, "slot")
        .agg(*agg_exprs)
        .select(key, "slot", *carryover_exprs)
    )
    joined = running_aggs.filter(col("row").isNotNull()).join(
        broadcast(carryover), [key, "slot"], "left"
    )
    return joined.select("row.*", *combined_exprs)
