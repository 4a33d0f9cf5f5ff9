"""Test helpers for building small landing zones and comparing results."""

import json
import math
import os
from contextlib import contextmanager
from datetime import date, datetime, timedelta, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrameWriter
from pyspark.sql.types import StructType

from carestrata.filesystem import FileSystem
from carestrata.sources.literals import create_literal_df
from carestrata.sources.tables import SCHEMAS
from carestrata.sql_specs import build_spec_sql

ARROW_TYPES = {
    "bigint": pa.int64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ltz": pa.timestamp("us", "UTC"),
}


class SimulatedCrash(Exception):
    """Raised to simulate the process being killed."""


def day(day_number: int) -> date:
    return date(2026, 3, 1) + timedelta(days=day_number - 1)


def at(day_number: int, hours: float = 0) -> datetime:
    return datetime(2026, 3, 1, tzinfo=timezone.utc) + timedelta(
        days=day_number - 1, hours=hours
    )


def make_landed_file(
    file_id: int,
    body: str | None,
    folder: str = "claims",
    on: int = 1,
    hours: float = 0,
) -> dict:
    return {
        "file_id": file_id,
        "file_path": f"bronze/{folder}/{day(on)}/file {file_id}+.txt",
        "drop_date": day(on),
        "received_at": at(on, hours),
        "body": body,
    }


def make_feed_row(record_id: int, on: int = 1, hours: float = 0, **overrides) -> dict:
    valid_defaults = {
        "claim_id": record_id,
        "facility_id": "F1",
        "patient_id": "p1",
        "period": "01/01/2025 - 01/31/2025",
        "avg_spndg_per_ep_hospital": "100",
    }
    return {
        "record_id": record_id,
        "drop_date": day(on),
        "received_at": at(on, hours),
        **valid_defaults,
        **overrides,
    }


def make_bundle(*resources: dict) -> str:
    return json.dumps({"entry": [{"resource": resource} for resource in resources]})


def patient(
    patient_id: str | None, family: str = "Voss", given: str = "Ilka", **fields
) -> dict:
    # All personal data in the tests is synthetic.
    name = [{"family": family, "given": [given]}]
    return {
        "resourceType": "Patient",
        "id": patient_id,
        "name": name,
        "birthDate": "1980-05-06",
        **fields,
    }


def make_study_document(*protocols: dict) -> str:
    return json.dumps(
        {"studies": [{"protocolSection": protocol} for protocol in protocols]}
    )


def write_rows(path: Path, table: str, rows: list[dict]) -> None:
    columns = (column.split() for column in SCHEMAS[table].split(", "))
    schema = pa.schema([(name, ARROW_TYPES[data_type]) for name, data_type in columns])
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, schema), path)


def write_tables(folder: Path, **tables: list[dict]) -> str:
    """Write the given rows to a landing zone and return its path. Omitted tables are written empty."""
    for table in SCHEMAS:
        write_rows(folder / f"{table}.parquet", table, tables.get(table, []))
    return str(folder)


def write_dated_folders(root: Path, files: list[dict]) -> str:
    """Write landed files under ``root/bronze``, setting each modification time to ``received_at``."""
    for file in files:
        path = root / file["file_path"]
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes((file["body"] or "").encode())
        os.utime(path, (file["received_at"].timestamp(),) * 2)
    return str(root / "bronze")


def frame(spark, rows: list, schema: str, partitions: int = 3):
    """Create a repartitioned DataFrame from tuples or dicts. ``schema`` is a DDL string or a landing table name."""
    schema = SCHEMAS.get(schema, schema)
    column_names = StructType.fromDDL(schema).names
    values = [
        [row.get(name) for name in column_names] if isinstance(row, dict) else row
        for row in rows
    ]
    return create_literal_df(spark, values, schema).repartition(partitions)


def evaluate(spark, column_fn, texts: list[str | None]) -> list:
    """Apply a column function to each text and return the results."""
    df = create_literal_df(spark, [(text,) for text in texts], "text string")
    return df.select(column_fn(df["text"])).toArrow().column(0).to_pylist()


def list_data_files(folder) -> set[Path]:
    return set(Path(folder).rglob("part-*.parquet"))


def run_sql(data_dir: str, statement: str) -> pa.Table:
    with duckdb.connect() as conn:
        conn.execute("SET TimeZone = 'UTC'")
        for table in SCHEMAS:
            conn.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        return conn.sql(statement).to_arrow_table()


def run_sql_spec(data_dir: str, spec: str) -> pa.Table:
    """Run one of the library's SQL specs against a landing zone in DuckDB."""
    return run_sql(data_dir, build_spec_sql(spec))


def to_sorted_tuples(result, *columns: str) -> list[tuple]:
    """Convert a DataFrame or Arrow table to sorted tuples, ignoring floating-point error when sorting."""
    table = result if isinstance(result, pa.Table) else result.toArrow()
    values = zip(*(table[name].to_pylist() for name in columns or table.column_names))
    return sorted(
        values,
        key=lambda row: [(value is None, _round_if_float(value)) for value in row],
    )


def _round_if_float(value):
    return float(f"{value:.6g}") if isinstance(value, float) else value


def assert_same_rows(actual, expected) -> None:
    """Assert equal column names, types and rows, ignoring row order and floating-point summation error."""
    actual, expected = (
        table if isinstance(table, pa.Table) else table.toArrow()
        for table in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    for actual_field, expected_field in zip(actual.schema, expected.schema):
        assert actual_field.type.id == expected_field.type.id, actual_field.name
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(
        to_sorted_tuples(actual), to_sorted_tuples(expected)
    ):
        if actual_row != expected_row:
            assert all(
                (
                    math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
                    if type(a) is type(b) is float
                    else a == b
                )
                for a, b in zip(actual_row, expected_row)
            ), f"{actual_row} != {expected_row}"


def get_physical_plan(df) -> str:
    """Return a DataFrame's physical plan, or its final adaptive (AQE) plan once it has been collected."""
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def _count_shuffled_rows(plan) -> int:
    if plan.nodeName() == "AdaptiveSparkPlan":
        return _count_shuffled_rows(plan.executedPlan())
    if plan.nodeName().endswith("QueryStage"):
        return _count_shuffled_rows(plan.plan())
    rows_written = (
        plan.metrics().apply("shuffleRecordsWritten").value()
        if plan.nodeName() == "Exchange"
        else 0
    )
    return rows_written + sum(
        _count_shuffled_rows(plan.children().apply(i))
        for i in range(plan.children().size())
    )


@contextmanager
def rows_shuffled_to_write(monkeypatch, path_part: str):
    """Yield a list that records the shuffled row count of each Parquet write whose path contains ``path_part``."""
    original_write = DataFrameWriter.parquet
    counts = []

    def count_and_write(writer, path, *args, **options):
        if path_part in path:
            writer._df.collect()
            counts.append(
                _count_shuffled_rows(writer._df._jdf.queryExecution().executedPlan())
            )
        original_write(writer, path, *args, **options)

    with monkeypatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", count_and_write)
        yield counts


@contextmanager
def settings(spark, values: dict[str, str]):
    original_conf = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


@contextmanager
def stop_before_publishing(monkeypatch, path_part: str):
    """Simulate a crash after writing data but before publishing a file whose path contains ``path_part``."""
    original_publish = FileSystem.publish_json

    def publish_or_crash(fs, path, content):
        if path_part in path:
            raise SimulatedCrash(path)
        original_publish(fs, path, content)

    with monkeypatch.context() as patch:
        patch.setattr(FileSystem, "publish_json", publish_or_crash)
        yield
