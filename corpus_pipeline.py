"""Convert raw documents to token ids: filter by quality, deduplicate lines and documents, decontaminate, and encode.

Each stage takes the session, the previous stage's output, and the directory of the input tables. Every stage except
the last preserves its input columns. See ``carestrata.llm.documents`` for the handling of null ids, duplicate rows
and extra columns. Every stage accepts an empty table.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, length, lit, size

from carestrata.llm.bpe import encode_and_decode
from carestrata.llm.decontamination import find_benchmark_items, add_line_items
from carestrata.llm.line_dedup import deduplicate_lines
from carestrata.llm.near_dedup import drop_near_duplicates
from carestrata.llm.quality import classify_quality
from carestrata.llm.queries import get_default_tokenizer_path, read_table
from carestrata.workspace import materialize_with_cleanup

_DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier, including those with null text or no words."""
    return _filter_documents(
        docs,
        partial(classify_quality, labels=read_table(spark, sf_dir, "labels")),
        col("keep"),
    )


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first occurrence of each line and recompute ``n_chars``. Documents are retained even if left empty."""
    return _filter_documents(docs, deduplicate_lines, lit(True)).withColumn(
        "n_chars", length("text").cast("bigint")
    )


def keep_one_of_each_class(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each cluster of near or exact duplicates. Texts without words form one cluster."""
    return drop_near_duplicates(docs)


def drop_contaminated_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item or a recognizable line of one. Null and empty texts are kept."""
    benchmark = add_line_items(read_table(spark, sf_dir, "benchmark"))
    return _filter_documents(
        docs, partial(find_benchmark_items, benchmark=benchmark), ~col("contaminated")
    )


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add token ``ids`` and ``n_tokens``, and replace ``text`` with the decoded tokens. Null text yields no tokens."""
    encoded = encode_and_decode(docs, get_default_tokenizer_path(), readable=True)
    return encoded.withColumn("n_tokens", size("ids").cast("bigint"))


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("line_dedup", remove_repeated_lines),
    ("minhash_near_dedup", keep_one_of_each_class),
    ("benchmark_decontamination", drop_contaminated_documents),
    ("bpe_encoding", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet in the shared directory."""

    def run_stages() -> DataFrame:
        docs = read_table(spark, sf_dir, "documents")
        for name, stage in STAGES[:-1]:
            docs = materialize_with_cleanup(
                spark, name, partial(stage, spark, docs, sf_dir)
            )
        return STAGES[-1][1](spark, docs, sf_dir)

    return materialize_with_cleanup(spark, STAGES[-1][0], run_stages)


def _filter_documents(
    docs: DataFrame, operator: Callable[[DataFrame], DataFrame], predicate: Column
) -> DataFrame:
    """Apply ``operator`` and filter by ``predicate``, temporarily aliasing extra columns so none is overwritten."""
    aliases = [
        name if name in _DOCUMENT_COLUMNS else f"further_{index}"
        for index, name in enumerate(docs.columns)
    ]
    return (
        operator(docs.toDF(*aliases))
        .filter(predicate)
        .select(*aliases)
        .toDF(*docs.columns)
    )
