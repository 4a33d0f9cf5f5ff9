"""Helpers that operators use to build document keys and join their results back to the documents.

A document table has an integer ``doc_id`` column and a ``text`` column. Every operator follows these rules:

* Null text is treated as empty, and an empty input gives an empty result with the usual schema.
* A document is identified by both its id and its text. Rows that share only the id are different documents, and
  rows that share both get the same result. Documents are ordered by id, nulls last.
* Other columns pass through regardless of name, except that a result column replaces one with the same name.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8, nullif, xxhash64

# The composite key that identifies a document in intermediate tables. Neither column is ever null.
DOCUMENT_KEY_COLUMNS = ("doc", "variant")

_NULL_ID = 2**63 - 1


def document_key() -> list[Column]:
    """Build the ``DOCUMENT_KEY_COLUMNS``: the id, and a 32-bit hash that distinguishes texts with the same id."""
    doc = coalesce(col("doc_id").cast("bigint"), lit(_NULL_ID))
    return [doc.alias("doc"), F.hash("doc_id", "text").cast("bigint").alias("variant")]


def restore_doc_id(doc: Column | str) -> Column:
    """Convert the ``doc`` key column back to the nullable ``doc_id``."""
    return nullif(doc, lit(_NULL_ID))


def _raw_text() -> Column:
    return coalesce(col("text").cast("string"), lit(""))


def valid_utf8_text() -> Column:
    """Return ``text`` with nulls converted to empty strings and invalid UTF-8 to replacement characters."""
    return make_valid_utf8(_raw_text())


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    return docs.select(*document_key(), valid_utf8_text().alias("text"))


def select_keyed_bytes(docs: DataFrame) -> DataFrame:
    """Like :func:`select_keyed_texts`, but as raw bytes, for tasks that validate batches with ``to_string_array``."""
    return docs.select(*document_key(), _raw_text().cast("binary").alias("text"))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that doesn't collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def join_results_as_struct(docs: DataFrame, results: DataFrame, name: str) -> DataFrame:
    """Left join ``results``, which must have at most one row per document key, as the struct column ``name``."""
    doc, variant = (
        unique_column_name(docs, f"own_{column}") for column in DOCUMENT_KEY_COLUMNS
    )
    keyed_df = docs.withColumns(dict(zip((doc, variant), document_key())))
    struct_df = results.select(F.struct("*").alias(name))
    join_condition = (col(doc) == col(name)["doc"]) & (
        col(variant) == col(name)["variant"]
    )
    return keyed_df.join(struct_df, join_condition, "left").drop(doc, variant)


def join_results(docs: DataFrame, results: DataFrame) -> DataFrame:
    """Left join the non-key columns of ``results``, which must have at most one row per document key."""
    temp_column = unique_column_name(docs, "findings")
    columns = {
        column: col(temp_column)[column]
        for column in results.columns
        if column not in DOCUMENT_KEY_COLUMNS
    }
    return (
        join_results_as_struct(docs, results, temp_column)
        .withColumns(columns)
        .drop(temp_column)
    )


def expand_struct(df: DataFrame, struct: Column) -> DataFrame:
    """Add each field of a struct as a top-level column."""
    name = unique_column_name(df, "fields")
    df = df.withColumn(name, struct)
    return df.withColumns(
        {field: col(name)[field] for field in df.schema[name].dataType.names}
    ).drop(name)


def sample_labels(labels: DataFrame, label_column: str, max_examples: int) -> DataFrame:
    """Return ``doc`` and ``label`` for up to ``max_examples`` labelled documents, sampled by a hash of their ids.

    Labels other than 0 and 1 are ignored, and a document with both is labelled 1.
    """
    typed_df = labels.select(
        col("doc_id").cast("bigint").alias("doc"),
        col(label_column).cast("int").alias("label"),
    )
    deduped_df = (
        typed_df.dropna()
        .filter(col("label").isin(0, 1))
        .groupBy("doc")
        .agg(F.max("label").alias("label"))
    )
    return deduped_df.orderBy(xxhash64("doc")).limit(max_examples)
