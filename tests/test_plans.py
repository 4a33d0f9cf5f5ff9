"""Test the query plan properties that jobs need in order to scale."""

from datetime import date

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import col, spark_partition_id, when, xxhash64

from carestrata.operators.joins import skew_safe_join
from carestrata.plans.gold.spending import (
    monthly_spending_trend,
    top_facilities_per_state,
)
from carestrata.plans.identity.patients import duplicate_candidates
from carestrata.plans.maintenance.claim_partitions import (
    read_date_range,
    write_claim_records,
)
from carestrata.plans.profiling.claim_files import profile_csv_files
from carestrata.plans.quality.quarantine import quarantine_claims
from carestrata.plans.silver.claims import (
    deduplicate_records,
    latest_statements,
    write_silver_claims,
)
from carestrata.plans.silver.patients import load_patients
from carestrata.sources.bronze import landed_files
from carestrata.sources.csv_files import csv_records
from carestrata.sources.tables import load_table
from tests.support import (
    list_data_files,
    make_feed_row,
    frame,
    make_landed_file,
    get_physical_plan,
    settings,
    to_sorted_tuples,
    write_rows,
)

# Lower the thresholds so Spark treats a few hundred thousand rows as a large table.
LOW_THRESHOLD_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
    "spark.sql.shuffle.partitions": "32",
}


def get_executed_plan(df) -> str:
    df.toArrow()
    return get_physical_plan(df)


def make_skewed_df(spark, num_other_keys: int):
    row_id = col("id")
    key = when(row_id % 3 == 0, -1).otherwise(row_id % num_other_keys)
    return spark.range(300_000, numPartitions=8).select(
        key.alias("key"), xxhash64(row_id).alias("payload")
    )


def test_duplicates_and_old_versions_are_dropped_before_single_shuffle(
    spark, awkward_dir
):
    feed_df = load_table(spark, awkward_dir, "claim_feed")
    for df in (deduplicate_records(feed_df), latest_statements(feed_df)):
        _, pre_shuffle_plan = get_physical_plan(df).split("Exchange")
        assert "WindowGroupLimit" in pre_shuffle_plan


def test_skew_safe_join_splits_hot_key_when_joining_to_aggregate(spark):
    df = make_skewed_df(spark, 1000)
    with settings(spark, LOW_THRESHOLD_SETTINGS):
        assert "skew=true" in get_executed_plan(
            skew_safe_join(df, df.groupBy("key").count(), ["key"], "left")
        )


def test_overwrite_splits_only_skewed_partitions_across_tasks(spark, layer):
    with settings(spark, LOW_THRESHOLD_SETTINGS):
        layer.overwrite("table", make_skewed_df(spark, 1000).filter("key < 3"), ["key"])
    partition_dirs = [path.parent.name for path in list_data_files(layer.location)]
    assert partition_dirs.count("key=-1") >= 4
    assert partition_dirs.count("key=1") == 1


def test_reports_scan_feed_once_with_column_pruning(spark, awkward_dir):
    for report in (monthly_spending_trend, top_facilities_per_state):
        (scan,) = [
            line
            for line in get_executed_plan(report(spark, awkward_dir)).splitlines()
            if "FileScan" in line
        ]
        assert "IsNotNull(claim_id)" in scan
        assert "footnote" not in scan and "patient_id" not in scan


def test_read_date_range_prunes_other_month_partitions(spark, layer):
    periods = [
        "x - 12/31/2024",
        "x - 1/1/2025",
        "x - 1/2/2025",
        "x - 12/31/2025",
        "x - 1/1/2024",
        None,
    ]
    rows = [make_feed_row(i, period=period) for i, period in enumerate(periods)]
    write_claim_records(frame(spark, rows, "claim_feed"), layer)
    for path in list_data_files(layer.location):
        if not path.match("year=2024/month=12/*") and not path.match(
            "year=2025/month=1/*"
        ):
            path.write_text("Made unreadable on purpose.")
    assert to_sorted_tuples(
        read_date_range(layer, date(2024, 12, 31), date(2025, 1, 1)), "record_id"
    ) == [(0,), (1,)]


def test_each_bundle_is_parsed_once(spark, awkward_dir):
    assert get_physical_plan(load_patients(spark, awkward_dir)).count("from_json(") == 1


def test_file_bodies_are_not_shuffled_even_for_small_tables(spark, tmp_path):
    write_rows(
        tmp_path / "claim_files.parquet", "claim_files", [make_landed_file(1, "a\n1")]
    )
    df = landed_files(spark, str(tmp_path), "claim_files")
    assert "Exchange" not in get_physical_plan(
        csv_records(df, ["a"])
    ) + get_physical_plan(profile_csv_files(df))


@pytest.mark.parametrize(
    ("job", "table"),
    [(write_silver_claims, "claim_files"), (quarantine_claims, "claim_feed")],
)
def test_job_scans_input_once_across_all_writes(
    spark, awkward_dir, layer, monkeypatch, job, table
):
    plans = []

    def capture_plan(writer, df, original_init=DataFrameWriter.__init__):
        plans.append(get_physical_plan(df))
        original_init(writer, df)

    monkeypatch.setattr(DataFrameWriter, "__init__", capture_plan)
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        job(load_table(spark, awkward_dir, table), layer)
    assert len(plans) == 3 and "".join(plans).count(f"{table}.parquet") == 1


def test_candidate_pairs_for_identical_patients_are_spread_across_partitions(spark):
    constant_exprs = (
        "date'1900-01-01' AS birth_date",
        "'John' AS first_name",
        "'Doe' AS last_name",
    )
    pairs_df = duplicate_candidates(
        spark.range(3000).selectExpr("string(id) AS patient_id", *constant_exprs), 2
    )
    partition_sizes = [
        count
        for (count,) in to_sorted_tuples(
            pairs_df.groupBy(spark_partition_id()).count(), "count"
        )
    ]
    assert (
        sum(partition_sizes) == 4_498_500
        and max(partition_sizes) < sum(partition_sizes) / 4
    )
