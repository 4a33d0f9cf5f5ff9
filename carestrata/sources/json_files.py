"""Parse JSON documents, one per landed file, using a declared schema."""

import logging

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    concat,
    count_if,
    from_json,
    get,
    json_array_length,
    lit,
    posexplode_outer,
    regexp_replace,
    split,
    struct,
    transform,
    try_parse_json,
    try_variant_get,
    when,
)

from carestrata.workspace import get_observed_metrics

log = logging.getLogger(__name__)

# Spark's parser rejects more than 1,000 nesting levels, and wrapping a body for parsing adds two.
MAX_DEPTH = 998

# The type to declare for an array whose elements are only counted.
COUNT_ONLY_ARRAY_TYPE = "array<struct<>>"

_END_SENTINEL = "end_of_landed_body"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "misfit",
}


def parse_documents(
    files: DataFrame, fields_ddl: str, faults: Observation | None = None
) -> DataFrame:
    """Parse the declared fields of ``body`` into ``document``, or null if it isn't one complete JSON object.

    ``from_json`` skips undeclared fields and handles nearly every body. It can misparse the fields that follow
    a type mismatch, so a body that doesn't match the schema is reparsed as a variant. This costs more than
    twice as much but nulls only the mismatched value. Variants reject duplicate keys, so a body with both
    problems keeps its ``from_json`` result.

    Both parsers stop after the first value and ignore trailing content. To detect it, the body is wrapped
    in an array with a sentinel appended, and is accepted only if the sentinel is the second element.

    ``faults`` collects error counts during the first action, for :func:`log_parse_errors` to report.
    """
    wrapped = concat(lit("["), col("body"), lit(f',{{"{_END_SENTINEL}":true}}]'))
    array_type = f"array<struct<{fields_ddl}, {_END_SENTINEL}: boolean>>"
    primary = from_json(
        concat(lit('{"elements":'), wrapped, lit("}")),
        f"elements {array_type}, misfit string",
        _STRICT_JSON_OPTIONS,
    )
    fallback = coalesce(
        try_variant_get(try_parse_json(wrapped), "$", array_type),
        when(json_array_length(wrapped) == 2, col("first_try.elements")),
    )
    elements = when(
        col("first_try.misfit").isNull(), col("first_try.elements")
    ).otherwise(fallback)
    parsed_df = (
        files.withColumn("first_try", primary)
        .withColumn("elements", elements)
        .withColumn(
            "document", when(get("elements", 1)[_END_SENTINEL], get("elements", 0))
        )
    )
    if faults is not None:
        is_parsed = col("document").isNotNull()
        has_mismatch = col("first_try.misfit").isNotNull()
        counts = count_if(is_parsed & has_mismatch).alias("misfit"), count_if(
            ~is_parsed
        ).alias("unreadable")
        parsed_df = parsed_df.observe(
            faults,
            *counts,
            count_if(~is_parsed & is_too_deep(col("body"))).alias("too_deep"),
        )
    return parsed_df.drop("first_try", "elements")


def is_too_deep(body: Column) -> Column:
    """Check whether bracket nesting outside string literals exceeds the depth limit of Spark's parser."""
    brackets = split(
        regexp_replace(body, r'"(?:[^"\\]++|\\.)*+"?|[^"\[\]{}]++', ""), ""
    )

    def update_depth(depth: Column, bracket: Column) -> Column:
        return (
            when(depth > MAX_DEPTH, depth)
            .when(bracket.isin("[", "{"), depth + 1)
            .otherwise(depth - 1)
        )

    return aggregate(brackets, lit(0), update_depth) > MAX_DEPTH


def log_parse_errors(faults: Observation, name: str) -> None:
    """Log warnings for the type mismatches and unparseable bodies counted by :func:`parse_documents`."""
    counts = get_observed_metrics(faults)
    if counts.get("misfit"):
        log.warning(
            "%s: %d bodies hold a field of an unexpected type, which is read as null",
            name,
            counts["misfit"],
        )
    if counts.get("unreadable"):
        message = "%s: %d bodies are unreadable, %d of them for being nested over %d levels deep"
        log.warning(message, name, counts["unreadable"], counts["too_deep"], MAX_DEPTH)


def with_record_json(documents: DataFrame, array_field: str) -> DataFrame:
    """Add ``record_json``: the full JSON text of each element of an array in ``body``."""
    return documents.withColumn(
        "record_json", from_json("body", f"{array_field} array<string>")[array_field]
    )


def explode_list(documents: DataFrame, array_field: str) -> DataFrame:
    """Explode an array in ``document`` to one row per element, with the file columns, ``position`` and ``item``.

    If :func:`with_record_json` was applied first, each row also has its element's JSON text in ``record_json``.
    """
    file_columns = [
        name
        for name in documents.columns
        if name not in ("body", "document", "record_json")
    ]
    elements = col("document")[array_field]
    has_json = "record_json" in documents.columns
    if has_json:
        elements = transform(
            elements,
            lambda item, index: struct(
                item.alias("item"), get("record_json", index).alias("text")
            ),
        )
    # With an inner explode, the optimizer infers a filter on the array that parses every body four more times.
    df = documents.select(
        *file_columns, posexplode_outer(elements).alias("position", "item")
    )
    df = df.filter(col("position").isNotNull())
    return (
        df.withColumns({"record_json": col("item.text"), "item": col("item.item")})
        if has_json
        else df
    )
