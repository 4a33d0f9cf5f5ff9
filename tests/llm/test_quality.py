import random

import pytest
from pyspark.sql.functions import avg, col

from carestrata.llm.quality import _estimate_variance_components, classify_quality
from carestrata.llm.queries import read_table
from carestrata.llm.url_filter import parse_host_and_path
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    generate_text,
    records,
    add_conflicting_columns,
)
from tests.support import frame, to_sorted_tuples

LABELS_SCHEMA = "doc_id bigint, quality int"


def test_held_out_sample_documents_are_classified_correctly(spark, sample_dir):
    labels = read_table(spark, sample_dir, "labels")
    is_held_out = col("doc_id") % 3 == 0
    predictions = classify_quality(
        read_table(spark, sample_dir, "documents"), labels.filter(~is_held_out)
    )
    holdout_df = predictions.select("doc_id", "keep").join(
        labels.filter(is_held_out), "doc_id"
    )
    assert (
        holdout_df.agg(avg((col("keep") == (col("quality") == 1)).cast("int"))).first()[
            0
        ]
        >= 0.97
    )


def test_ambiguous_text_uses_site_prior_and_sparse_site_shrinks_to_parent_level(spark):
    rng, rows = random.Random(9), []

    def add_site_rows(url: str | None, n_good: int, n_bad: int) -> None:
        rows.extend((url, generate_text(rng, 80), 1) for _ in range(n_good))
        rows.extend((url, "BUY!! " * rng.randint(40, 90), 0) for _ in range(n_bad))
        rows.extend((url, "so so", label) for label in (0, 1))

    for host in range(6):
        for path in range(4):
            n_good = rng.randint(14, 20) if host % 2 else rng.randint(0, 6)
            add_site_rows(f"x://host{host}/{path}", n_good, 20 - n_good)
    add_site_rows("x://host1/spam", 0, 40)
    for url in ("x://host0/new", "x://host3/new", "x://unknown/new", None):
        add_site_rows(url, 0, 0)
    labels = frame(
        spark,
        [*enumerate(label for *_, label in rows), (None, 1), (1, None)],
        LABELS_SCHEMA,
    )
    doc_rows = [(doc_id, url, text) for doc_id, (url, text, _) in enumerate(rows)]
    doc_rows += [
        (None, "x://odd/", text)
        for text in [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, generate_text(rng, 100_000)]
    ]
    docs = add_conflicting_columns(
        frame(spark, doc_rows, "doc_id bigint, url string, text string")
    )

    result = records(classify_quality(docs, labels, *parse_host_and_path("url")))
    assert len(result) == len(doc_rows) and all(
        0 <= row["quality"] <= 1 for row in result
    )
    assert all(
        row["quality"] == 0 and not row["keep"]
        for row in result
        if not (row["text"] or "").split()
    )
    assert all(
        row["keep"] == row["text"].startswith("w")
        for row in result
        if row["doc_id"] and row["text"] != "so so"
    )
    ambiguous_scores = {
        row["url"]: row["quality"] for row in result if row["text"] == "so so"
    }
    assert (
        ambiguous_scores["x://host1/spam"] < 0.2
        and ambiguous_scores["x://host1/0"] > 0.65
    )
    assert (
        ambiguous_scores["x://host0/new"]
        < ambiguous_scores["x://unknown/new"]
        < ambiguous_scores["x://host3/new"]
    )
    assert (
        ambiguous_scores[None]
        == ambiguous_scores["x://unknown/new"]
        == pytest.approx(0.5, abs=0.06)
    )


def test_recovers_variance_component_of_each_level(spark):
    rng, path_stats = random.Random(10), []
    for host in range(400):
        host_mean = rng.gauss(0.6, 0.2)
        for path in range(rng.randint(1, 8)):
            path_mean = rng.gauss(host_mean, 0.1)
            scores = [rng.gauss(path_mean, 0.3) for _ in range(rng.randint(1, 40))]
            path_stats.append(
                (
                    str(host),
                    str(path),
                    len(scores),
                    sum(scores),
                    sum(score**2 for score in scores),
                )
            )
    schema = "host string, path string, count double, total double, squares double"
    estimate = _estimate_variance_components(frame(spark, path_stats, schema))
    assert (
        estimate.mean,
        estimate.hosts,
        estimate.paths,
        estimate.documents,
    ) == pytest.approx((0.6, 0.04, 0.01, 0.09), 0.15)


def test_keeps_all_non_blank_texts_when_labels_are_empty(spark):
    schema = "doc_id int, text string, source string, lang string"
    docs = frame(spark, [(1, "a b", "s", None), (2, "", None, "en")], schema)
    assert to_sorted_tuples(
        classify_quality(docs, frame(spark, [], LABELS_SCHEMA)), "quality", "keep"
    ) == [(0.0, False), (0.5, True)]
