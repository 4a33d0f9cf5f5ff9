"""Queries that run each operator with production parameters on a full table from a Parquet data directory."""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, crc32, length, lit, sha2, size

from carestrata.llm.bpe import encode_and_decode
from carestrata.llm.decontamination import find_benchmark_items
from carestrata.llm.language_model import score_documents, train_language_model
from carestrata.llm.line_dedup import deduplicate_lines
from carestrata.llm.near_dedup import assign_near_duplicate_classes
from carestrata.llm.neighbours import build_lsh_forest, search
from carestrata.llm.quality import classify_quality
from carestrata.llm.suffix_dedup import remove_repeated_substrings
from carestrata.llm.toxicity import fit_toxicity, score_toxicity
from carestrata.llm.url_filter import ALLOW, BLOCK, apply_url_rules, create_rule_table
from carestrata.sources.tables import get_table_path

TOKENIZER_NAME = "word_bpe_49k.json"
TOXICITY_THRESHOLD = 0.3

# URL filter rules for crawled pages, as (verdict, host, path) tuples.
URL_RULES = (
    (ALLOW, "com", "/"),
    (BLOCK, "example.com", "/en/"),
    (ALLOW, "www.example.com", "/en/"),
    (BLOCK, "net", "/es/"),
    (BLOCK, "net", "/fr/"),
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(get_table_path(data_dir, name))


def get_default_tokenizer_path() -> str:
    """Return the URI of the vocabulary file in the local directory set by the ``TOKENIZER_DIR`` environment variable."""
    return f"file://{Path(os.environ['TOKENIZER_DIR'], TOKENIZER_NAME).absolute()}"


def _is_held_out(folds: int, fold: int) -> Column:
    """Return whether a document is in the held-out fold. Documents with a null id are never held out."""
    return (crc32(col("doc_id").cast("string")) % folds).eqNullSafe(fold)


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that match an earlier line, returning each document's remaining text and the matches."""
    return deduplicate_lines(_read_texts(spark, data_dir))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated 400-byte substrings and return per-document removal counts and a digest of the remaining bytes."""
    return remove_repeated_substrings(_read_texts(spark, data_dir), length=400).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept_bytes")).alias("n_removed"),
        size("removed_spans").cast("bigint").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a grammar-based model trained on the labels of 75% of the documents."""
    docs = _read_texts(spark, data_dir)
    held_out = _is_held_out(folds=4, fold=2)
    model = fit_toxicity(docs, read_table(spark, data_dir, "labels").filter(~held_out))
    predicted = (col("score") >= TOXICITY_THRESHOLD).cast("int")
    return score_toxicity(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        predicted.alias("predicted"),
        "n_clauses",
        "worst_clause",
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the allow/block decision and the matching rule for each page."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    return apply_url_rules(pages, create_rule_table(spark, URL_RULES)).drop("url")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a model trained on 80% of the corpus and its unigram baseline."""
    docs = _read_texts(spark, data_dir)
    held_out = _is_held_out(folds=5, fold=1)
    model = train_language_model(docs.filter(~held_out))
    train_tokens = lit(model.tokens).cast("bigint").alias("train_tokens")
    return score_documents(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return quality scores and a ``keep`` flag for each document, based on its text, source and language."""
    scored_docs = classify_quality(
        read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    )
    return scored_docs.select(
        "doc_id", "keep", "quality", "text_quality", "host_quality", "path_quality"
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate top 20 neighbours by inner product for each vector whose id is a multiple of 20."""
    vectors = read_table(spark, data_dir, "embeddings")
    return search(
        build_lsh_forest(vectors),
        vectors.filter(col("vec_id") % 20 == 0),
        neighbours=20,
    )


def token_digests(
    spark: SparkSession, data_dir: str, tokenizer_file: str | None = None
) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded text."""
    return encode_and_decode(
        _read_texts(spark, data_dir), tokenizer_file or get_default_tokenizer_path()
    ).select(
        "doc_id",
        size("ids").cast("bigint").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("text", 256).alias("decoded_sha256"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the benchmark items in each document, matching exactly or with up to 20% of their words edited."""
    contamination = find_benchmark_items(
        _read_texts(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )
    return contamination.select("doc_id", "contaminated", "matches")


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a near-duplicate class, using five-word shingles and a similarity threshold of 0.8."""
    return assign_near_duplicate_classes(_read_texts(spark, data_dir)).drop("text")
