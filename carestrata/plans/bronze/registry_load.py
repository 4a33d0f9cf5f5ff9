"""Load each registered source into a table with one row per record, partitioned as configured in the registry."""

import logging
from collections.abc import Sequence
from functools import partial
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    count,
    lit,
    nullif,
    sha2,
    try_element_at,
    when,
)

from carestrata.functions.text import as_column, sanitize_name
from carestrata.operators.columns import union_by_name
from carestrata.operators.schema_check import checking_fields
from carestrata.plans.bronze.claim_files import (
    EXPECTED_NAMES,
    OTHER_COLUMNS,
    write_header_audit,
)
from carestrata.plans.bronze.validation import RECORD_ARRAY_FIELDS
from carestrata.session import side_by_side
from carestrata.sinks.tables import Layer
from carestrata.sources.bronze import Bronze
from carestrata.sources.csv_files import csv_records
from carestrata.sources.fhir import FIELD_TYPES, bundle_schema, explode_resources
from carestrata.sources.json_files import (
    log_parse_errors,
    parse_documents,
    with_record_json,
)
from carestrata.sources.literals import create_empty_df
from carestrata.sources.registry import KNOWN_FORMATS, Source, registry_from_table
from carestrata.sources.tables import EXTRACT_COLUMNS
from carestrata.sources.trials import (
    CORE_COLUMNS,
    STUDY_FIELDS,
    build_document_schema,
    flatten_studies,
)

log = logging.getLogger(__name__)

# Expected record fields and the supported partition field for each JSON format.
EXPECTED_FIELDS = {"json": CORE_COLUMNS, "fhir_json": ("resourceType", "id")}
JSON_PARTITION_FIELDS = {"json": "status", "fhir_json": "resourceType"}


def get_records_table_name(source: Source) -> str:
    return f"{quote(source.name, safe='')}_records"


def _parse_json_records(
    files: DataFrame, source_format: str, parse_errors: Observation
) -> DataFrame:
    is_fhir = source_format == "fhir_json"
    columns = list(STUDY_FIELDS)
    documents = parse_documents(
        files,
        bundle_schema(FIELD_TYPES) if is_fhir else build_document_schema(columns),
        parse_errors,
    )
    documents = with_record_json(documents, RECORD_ARRAY_FIELDS[source_format])
    return (
        explode_resources(documents) if is_fhir else flatten_studies(documents, columns)
    )


def _partition_value(source: Source) -> Column:
    if source.format == "csv" and source.partition_by is not None:
        name = sanitize_name(source.partition_by)
        return (
            as_column(name)
            if name in EXTRACT_COLUMNS
            else try_element_at(OTHER_COLUMNS, lit(name))
        )
    if (
        source.format != "csv"
        and source.partition_by == JSON_PARTITION_FIELDS[source.format]
    ):
        return nullif(source.partition_by, lit(""))
    return lit(None).cast("string")


def _safe_partition_name(value: Column) -> Column:
    """Return the value if it is safe in a partition path on any file system, otherwise its SHA-256 digest."""
    is_path_safe = value.rlike(r"\A(?!__HIVE_)[ -~]{1,64}\z")
    return when(is_path_safe, value).otherwise(concat(lit("sha256-"), sha2(value, 256)))


def load_source(bronze: Bronze, source: Source, layer: Layer) -> None:
    """Overwrite the source's table with one partition per ``partition_value``. Rows retain the original value.

    Records are stored in full. In addition to the declared columns, CSV records keep their extra fields in
    the ``other_columns`` map, and JSON records keep their JSON text in ``record_json``.
    """

    def write_records(records: DataFrame) -> None:
        output_df = records.withColumn("partition_value", _partition_value(source))
        output_df = output_df.withColumn(
            "partition", _safe_partition_name(col("partition_value"))
        )
        layer.overwrite(get_records_table_name(source), output_df, ["partition"])

    files = bronze.files_under(source.fixed_prefix).filter(
        source.owns(col("file_path"), col("drop_date"))
    )
    if source.format == "csv":
        lines = csv_records(
            files, EXTRACT_COLUMNS, rest=OTHER_COLUMNS, with_headers=True
        )
        expected = EXPECTED_NAMES if source.schema_check else ()
        write_records(
            write_header_audit(
                lines, layer, f"{get_records_table_name(source)}_headers", expected
            )
        )
        return
    parse_errors = Observation()
    records = _parse_json_records(files, source.format, parse_errors)
    if source.schema_check:
        with checking_fields(
            records, EXPECTED_FIELDS[source.format], source.name
        ) as observed_df:
            write_records(observed_df)
    else:
        write_records(records)
    log_parse_errors(parse_errors, source.name)


def load_sources(
    bronze: Bronze, sources: Sequence[Source], layer: Layer
) -> list[Source]:
    """Load and return the sources with a supported format, logging a warning for the others."""
    supported = [source for source in sources if source.format in KNOWN_FORMATS]
    for source in sources:
        if source not in supported:
            log.warning(
                "Source %s isn't loaded. Unknown format: %s", source.name, source.format
            )
    side_by_side(
        bronze.spark,
        [partial(load_source, bronze, source, layer) for source in supported],
    )
    return supported


def registry_partitioned_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all registered sources, and count the stored records by source and partition value."""
    layer = Layer.scratch(spark, "records")
    loaded_sources = load_sources(
        Bronze(spark, data_dir), registry_from_table(spark, data_dir), layer
    )
    empty_df = create_empty_df(spark, "source_name string, partition_value string")
    source_dfs = [
        layer.read(get_records_table_name(source)).select(
            lit(source.name).alias("source_name"), "partition_value"
        )
        for source in loaded_sources
    ]
    records = union_by_name([empty_df, *source_dfs])
    return records.groupBy("source_name", "partition_value").agg(
        count("*").alias("record_count")
    )
