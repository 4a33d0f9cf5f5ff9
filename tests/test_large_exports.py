"""Tests for multiline CSV exports that are too large for a single task. The malformed records are synthetic."""

import gzip
import math
import random

import pytest
from pyspark.sql.functions import spark_partition_id

from carestrata.plans import bulk_exports
from carestrata.plans.silver.claims import CLAIMS_TABLE
from carestrata.sources.plain_files import read_csv_text
from tests.support import assert_same_rows, day, settings, to_sorted_tuples

NAME = 'North,\n\n"Wing"\n'
HEADER = "Facility ID,Facility Name\n"
RECORD = '{:03},"North,\n\n""Wing""\n"\n'
RECORDS_PER_BLOCK = math.ceil(1000 / len(RECORD.format(0)))


def export_text(num_records: int) -> str:
    return HEADER + "".join(map(RECORD.format, range(num_records)))


def read_multiline_csv(spark, path):
    return spark.read.csv(
        str(path), header=True, escape='"', enforceSchema=False, multiLine=True
    )


@pytest.fixture
def records_by_task(spark, monkeypatch):
    """Capture the number of records each task parses with maxPartitionBytes set to 1,000."""
    counts = []

    def read_and_count(*args, **options):
        df = read_csv_text(*args, **options)
        counts.extend(
            count
            for (count,) in to_sorted_tuples(
                df.groupBy(spark_partition_id()).count(), "count"
            )
        )
        return df

    monkeypatch.setattr(bulk_exports, "read_csv_text", read_and_count)
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        yield counts


def test_load_export_splits_large_file_across_tasks(tmp_path, layer, records_by_task):
    (tmp_path / "export.csv").write_text(export_text(300))
    bulk_exports.load_export(
        str(tmp_path / "export.csv"), "csv", layer, multi_line=True
    )
    loaded_rows = to_sorted_tuples(
        layer.read(CLAIMS_TABLE), "facility_id", "facility_name"
    )
    assert loaded_rows == [(f"{i:03}", NAME) for i in range(300)]
    assert sum(records_by_task) == 300 and max(records_by_task) <= RECORDS_PER_BLOCK


def test_profile_export_splits_large_file_across_tasks(
    spark, tmp_path, records_by_task
):
    (tmp_path / "export.csv").write_text(export_text(300))
    report = bulk_exports.profile_export(
        spark, str(tmp_path / "export.csv"), "csv", multi_line=True
    )
    assert to_sorted_tuples(report, "header", "row_count", "measure", "value") == [
        ("Facility ID", 300, "distinct_count", "300"),
        ("Facility ID", 300, "inferred_type", "bigint"),
        ("Facility ID", 300, "null_pct", "0.00"),
        ("Facility Name", 300, "distinct_count", "1"),
        ("Facility Name", 300, "inferred_type", "string"),
        ("Facility Name", 300, "null_pct", "0.00"),
    ]
    assert sum(records_by_task) == 300 and max(records_by_task) <= RECORDS_PER_BLOCK


def max_shuffled_rows_per_task(spark, job_group: str) -> float:
    """Return the highest per-stage average of shuffle records read per task in a job group."""
    tracker = spark.sparkContext.statusTracker()
    context = spark.sparkContext._jsc.sc()
    context.listenerBus().waitUntilEmpty()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    stages = [
        context.statusStore().lastStageAttempt(stage_id)
        for stage_id in stage_ids
        if tracker.getStageInfo(stage_id)
    ]
    return max(stage.shuffleReadRecords() / stage.numTasks() for stage in stages)


@pytest.mark.parametrize("parts", [4, 16])
def test_shuffled_rows_per_task_do_not_grow_with_export_size(spark, tmp_path, parts):
    for part in range(parts):
        (tmp_path / f"{part}.csv").write_text(
            "Record ID\n" + "".join(f"{100 * part + row}\n" for row in range(100))
        )
    small_partition_conf = {
        "spark.sql.files.maxPartitionBytes": "1000",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1",
        "spark.sql.shuffle.partitions": "2",
    }
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", str(tmp_path))
    try:
        with settings(spark, small_partition_conf):
            report = bulk_exports.profile_export(
                spark, str(tmp_path), "csv", multi_line=True
            ).toArrow()
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert to_sorted_tuples(report, "row_count", "measure", "value") == [
        (100 * parts, "distinct_count", str(100 * parts)),
        (100 * parts, "inferred_type", "bigint"),
        (100 * parts, "null_pct", "0.00"),
    ]
    assert max_shuffled_rows_per_task(spark, str(tmp_path)) == pytest.approx(
        100, rel=0.25
    )


def test_drop_date_comes_from_folder_for_large_and_small_files(
    spark, tmp_path, records_by_task
):
    record_counts = {day(1): 200, day(2): 3, day(3): 90}
    for drop_date, num_records in record_counts.items():
        (tmp_path / str(drop_date)).mkdir()
        (tmp_path / str(drop_date) / "export é 5%+.csv").write_text(
            export_text(num_records)
        )
    summary_df = bulk_exports.summarize_dated_exports(
        spark, f"{tmp_path}/*", ["Facility Name"]
    )
    assert to_sorted_tuples(summary_df) == [
        (drop_date, count, 0, count, count * len(NAME))
        for drop_date, count in record_counts.items()
    ]
    assert max(records_by_task) <= RECORDS_PER_BLOCK


def test_split_read_matches_native_reader_across_quoting_and_line_endings(
    spark, tmp_path
):
    rng = random.Random(5)
    cells = [
        "",
        "é",
        " ",
        '""',
        '5" pipe',
        ' "x',
        '"a"b"',
        '"a" "b',
        '"\n"',
        '",\r\n,"',
        '"""\n"""',
        '"a\rb"',
        "#",
    ]
    for i, line_ending in enumerate(["\n", "\r\n", "\r"]):
        records = [
            ",".join(rng.choices(cells, k=rng.randint(0, 4))) for _ in range(150)
        ]
        records.insert(70, '1,"' + 'longer than,""two"" blocks\n' * 30 + '",3')
        records[20:20] = ["x,a bare\nline feed,y"] * 30
        content = (
            line_ending.join(
                ['\ufeffa,"b ""2""",c.d', *records, 'x,"never\nclosed']
            ).encode()
            + b"\xff"
        )
        (tmp_path / f"sender={i}").mkdir()
        (tmp_path / f"sender={i}" / "export.csv").write_bytes(content)
        (tmp_path / f"sender={i}" / "export.csv.gz").write_bytes(gzip.compress(content))
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "200"}):
        assert_same_rows(
            read_csv_text(spark, str(tmp_path), multi_line=True),
            read_multiline_csv(spark, tmp_path),
        )


def test_large_file_with_mismatched_header_raises(spark, tmp_path):
    (tmp_path / "first.csv").write_text(export_text(100))
    (tmp_path / "second.csv").write_text(
        export_text(100).replace(HEADER, "Facility Name,Facility ID\n")
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        with pytest.raises(Exception, match="CSV header does not conform"):
            read_csv_text(spark, str(tmp_path), multi_line=True).collect()
