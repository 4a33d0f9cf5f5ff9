import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, length, make_valid_utf8

from carestrata.llm import line_dedup
from carestrata.llm.line_dedup import deduplicate_lines
from carestrata.llm.tasks import sum_partitions
from carestrata.llm.words import hash_words
from carestrata.operators import joins
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    generate_text,
    records,
    add_conflicting_columns,
)
from tests.support import settings, to_sorted_tuples


def tokenize_line(line: str) -> set[bytes]:
    return set(line.lower().encode().split())


def jaccard(line: str, other: str) -> float:
    return len(tokenize_line(line) & tokenize_line(other)) / len(
        tokenize_line(line) | tokenize_line(other)
    )


def brute_force_line_dedup(texts: list, threshold: float) -> list[str]:
    seen, results = [], []
    for text in texts:
        kept_lines = []
        for line in (text or "").split("\n"):
            words = tokenize_line(line)
            if not words or not any(
                len(words & other) / len(words | other) >= threshold for other in seen
            ):
                kept_lines.append(line)
            seen.append(words)
        results.append("\n".join(kept_lines))
    return results


@pytest.mark.parametrize("threshold", [0.8, 0.5])
@pytest.mark.parametrize("shard_postings", [7, 10_000])
def test_line_dedup_matches_brute_force(spark, monkeypatch, threshold, shard_postings):
    monkeypatch.setattr(line_dedup, "GLANCE_POSTINGS", 3)
    monkeypatch.setattr(line_dedup, "SHARD_POSTINGS", shard_postings)
    rng = random.Random(1)
    originals = [
        generate_text(
            rng, rng.choice([1, 2, 4, 5, 9, 10, 30, 400]), rng.choice([12, 5000])
        )
        for _ in range(60)
    ]
    texts = [
        "\n".join(
            apply_random_edits(
                rng, rng.choice(originals[: rng.choice([3, 60])]), rng.randint(0, 6)
            )
            for _ in range(6)
        )
        for _ in range(150)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        texts[0].upper().replace("\n", "\r\n\n"),
        *EDGE_CASE_TEXTS,
    ]
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "50"}):
        rows = records(
            deduplicate_lines(
                add_conflicting_columns(documents(spark, enumerate(texts))), threshold
            )
        )
    assert {row["doc_id"]: row["text"] for row in rows} == dict(
        enumerate(brute_force_line_dedup(texts, threshold))
    )

    matches = [(row["doc_id"], match) for row in rows for match in row["near_matches"]]
    assert len(matches) > 100
    for doc_id, match in matches:
        assert (match["match_doc_id"], match["match_line"]) < (doc_id, match["line"])
        matched_line = texts[match["match_doc_id"]].split("\n")[match["match_line"]]
        assert (
            match["jaccard"]
            == jaccard(texts[doc_id].split("\n")[match["line"]], matched_line)
            >= threshold
        )


def test_orders_null_ids_last_and_handles_duplicate_rows_and_long_texts(spark):
    long_text = "\n".join(f"line{i} of{i}" for i in range(60_000))
    rows = [
        (None, "a b\nown"),
        (-5, "a b\nA  b"),
        (-5, "a b\nA  b"),
        (7, f"{long_text}\nb a"),
        (7, "other"),
    ]
    result = deduplicate_lines(documents(spark, rows))
    assert to_sorted_tuples(
        result.select("doc_id", length("text"), "n_lines", "n_removed")
    ) == [
        (-5, 3, 2, 1),
        (-5, 3, 2, 1),
        (7, 5, 1, 0),
        (7, len(long_text), 60_001, 1),
        (None, 3, 2, 1),
    ]


@pytest.mark.parametrize("texts", [[], [None, " \n"], ["a b c d", "a b c d e", "e d"]])
def test_handles_corpus_without_rare_words(spark, monkeypatch, texts):
    monkeypatch.setattr(line_dedup, "SHARD_POSTINGS", 1)
    result = deduplicate_lines(documents(spark, enumerate(texts)))
    assert to_sorted_tuples(result, "doc_id", "text") == list(
        enumerate(brute_force_line_dedup(texts, 0.8))
    )


@pytest.mark.parametrize(
    ("broadcast_bytes", "joined_texts"), [(joins.MAX_BROADCAST_BYTES, 2), (0, 52)]
)
def test_joins_only_candidate_texts_when_ids_fit_broadcast_limit(
    spark, monkeypatch, broadcast_bytes, joined_texts
):
    counts = []

    def join_and_count(left, *args):
        if "text" in left.columns:
            counts.append(left.count())
        return joins.skew_safe_join(left, *args)

    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", broadcast_bytes)
    monkeypatch.setattr(line_dedup, "skew_safe_join", join_and_count)
    texts = [*(f"only{i} here{i}" for i in range(50)), "a b c d", "a b c d e"]
    result = deduplicate_lines(documents(spark, enumerate(texts)))
    assert to_sorted_tuples(result, "doc_id", "text") == list(
        enumerate([*texts[:-1], ""])
    )
    assert counts == [joined_texts]


def test_invalid_utf8_is_compared_as_replacement_characters(spark):
    # The corrupted text is synthetic test data.
    rng = random.Random(2)
    alphabet = b"aB  \n\x80\x90\xa0\xbf\xc0\xc3\xe0\xe2\xed\xf0\xf4\xff"
    rows = [(doc_id, bytes(rng.choices(alphabet, k=30))) for doc_id in range(200)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text binary").withColumn(
        "text", col("text").cast("string")
    )
    repaired = [
        text
        for _, text in to_sorted_tuples(
            docs.withColumn("text", make_valid_utf8("text"))
        )
    ]
    assert to_sorted_tuples(deduplicate_lines(docs), "doc_id", "text") == list(
        enumerate(brute_force_line_dedup(repaired, 0.8))
    )


def test_word_hash_is_independent_of_position():
    texts = [
        "skipped",
        "ab",
        "cd\tab",
        "",
        " \r\n",
        "abcd\x0bé\x00\x1f\x0cseventeen_letters ",
        "seventeen_letterz",
    ]
    hashes, offsets = hash_words(pa.array(texts)[1:])
    words = [word.decode() for text in texts[1:] for word in text.encode().split()]
    assert hashes.tolist() == [hash_words(pa.array([word]))[0].item() for word in words]
    assert len(set(hashes)) == len(set(words)) and offsets.tolist() == [
        0,
        1,
        3,
        3,
        3,
        6,
        7,
    ]


def test_sum_partitions_does_not_overflow_per_task_dtype(spark):
    counts = np.repeat(np.array([0, 255, 65_535, 2**40], np.uint64), 2048)
    assert sum_partitions(
        spark.range(3, numPartitions=3), len(counts), lambda _: counts
    ).tolist() == list(3 * counts)
