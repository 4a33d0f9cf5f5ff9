"""Tests for toxicity scoring. All abusive sentences are synthetic test data."""

import random
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from carestrata.llm import toxicity_grammar as grammar
from carestrata.llm.queries import read_table, toxicity_scores
from carestrata.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    records,
    add_conflicting_columns,
)
from tests.support import frame, get_physical_plan, to_sorted_tuples


@pytest.mark.parametrize(
    ("clause", "weight"),
    [
        ("WORD TARGET NEGATION", 0),
        ("WORD INSULT", 1),
        ("INSULT WORD INSULT", 2),
        ("TARGET WORD WORD INSULT", grammar.TARGETED_WEIGHT),
        ("TARGET WORD WORD WORD WORD INSULT", 1),
        (
            "TARGET NEGATION WORD INSULT",
            grammar.TARGETED_WEIGHT * grammar.NEGATION_WEIGHT,
        ),
        ("INSULT NEGATION REPORT", 1),
        ("REPORT WORD WORD WORD WORD WORD INSULT", grammar.REPORTED_SPEECH_WEIGHT),
        ("INTENT VIOLENCE TARGET", grammar.TARGETED_WEIGHT),
        ("VIOLENCE WORD TARGET", grammar.NO_INTENT_WEIGHT * grammar.TARGETED_WEIGHT),
        (
            "INTENT VIOLENCE WORD WORD TARGET",
            grammar.UNTARGETED_WEIGHTS[grammar.Symbol.MENACE],
        ),
        ("INTENT VIOLENCE TARGET INSULT", 2 * grammar.TARGETED_WEIGHT),
    ],
)
def test_composed_grammar_multiplies_component_weights(clause, weight):
    symbols = [grammar.Symbol[name] for name in clause.split()]
    assert grammar.build_abuse_grammar().weigh(
        symbols, [1.0] * len(symbols)
    ) == pytest.approx(weight)


def test_score_depends_on_clause_context(spark):
    toxic = [
        "You are an IDIOT!",
        "I'll kill you.",
        "Not now. You moron",
        "filler " * 200_000 + "you're a loser",
    ]
    non_toxic = [
        "You aren't an idiot.",
        "He called her an idiot.",
        "I will kill the stuck process.",
        *EDGE_CASE_TEXTS,
    ]
    rows = [(None, text) for text in toxic + non_toxic] * 2
    result = score_toxicity(add_conflicting_columns(documents(spark, rows)))
    scored_rows = records(result)
    assert sorted(row["text"] for row in scored_rows if row["score"] >= 0.3) == sorted(
        toxic * 2
    )
    assert all(0 < row["score"] < 1 for row in scored_rows)
    assert {row["text"]: row["worst_clause"] for row in scored_rows}[
        "Not now. You moron"
    ] == "you moron"
    assert get_physical_plan(result).count("ArrowEvalPython") == 1


def test_learns_new_insults_without_overfitting_to_duplicated_toxic_text(spark):
    rng = random.Random(3)
    duplicated_text = (
        "lighthouse keeper orchard "
        + " ".join(f"rare{i}x" for i in range(40))
        + " grubnik"
    )
    texts = [
        f"{generate_text(rng, 60)} grubnik{rng.choice('aeiou')}" for _ in range(40)
    ] + [duplicated_text] * 60
    texts += [generate_text(rng, 60) for _ in range(400)] + [None]
    labels = [(doc_id, int(doc_id < 100)) for doc_id in range(len(texts))] + [
        (None, 1),
        (200, None),
        (201, 7),
        (0, 1),
    ]
    model = fit_toxicity(
        documents(spark, enumerate(texts)),
        frame(spark, labels, "doc_id bigint, toxic int"),
    )
    unseen = [
        "w1 w2 grubniks w3",
        "w1 lighthouse keeper orchard w3",
        "w1 never grubnika w3",
    ]
    scores = dict(
        to_sorted_tuples(
            score_toxicity(documents(spark, enumerate(unseen)), model),
            "doc_id",
            "score",
        )
    )
    assert scores[0] > 0.5 and scores[1] < 0.3 and scores[2] < scores[0]


def fit_toxicity_on_texts(
    spark, toxic: list[str], non_toxic: list[str]
) -> ToxicityModel:
    labels = [
        (doc_id, int(doc_id < len(toxic))) for doc_id in range(len(toxic + non_toxic))
    ]
    return fit_toxicity(
        documents(spark, enumerate(toxic + non_toxic)),
        frame(spark, labels, "doc_id bigint, toxic int"),
    )


def test_long_near_duplicates_do_not_displace_insults_and_exact_duplicates_count_once(
    spark,
):
    rng = random.Random(5)
    words = ["".join(rng.choices("bcdfhjklmpqvxz", k=9)) for _ in range(20_000)]
    near_duplicates = [
        " ".join([*words[:i], "idiot", *words[i + 1 :]]) for i in range(50)
    ]
    toxic = [f"{generate_text(rng, 60)} grubnik" for _ in range(20)] + near_duplicates
    non_toxic = [generate_text(rng, 60) for _ in range(400)]
    model = fit_toxicity_on_texts(spark, toxic + [near_duplicates[0]] * 50, non_toxic)
    unseen = ["w1 w2 grubnik w3", " ".join(words[100:200])]
    scores = dict(
        to_sorted_tuples(
            score_toxicity(documents(spark, enumerate(unseen)), model),
            "doc_id",
            "score",
        )
    )
    assert scores[0] > 0.5 and scores[1] < 0.3
    assert model.insults == pytest.approx(
        fit_toxicity_on_texts(spark, toxic, non_toxic).insults
    )


def test_empty_training_set_returns_default_model(spark):
    docs = documents(spark, [])
    assert (
        fit_toxicity(docs, frame(spark, [], "doc_id bigint, toxic int"))
        == ToxicityModel()
    )
    assert score_toxicity(docs).toArrow().num_rows == 0


def test_held_out_precision_and_recall_meet_thresholds(spark, sample_dir):
    # Only the largest sample has enough toxic examples to train on every language.
    data_dir = str(Path(sample_dir).with_name("sf0.1"))
    holdout_df = (
        toxicity_scores(spark, data_dir)
        .filter("held_out")
        .join(read_table(spark, data_dir, "labels"), "doc_id")
    )
    true_positives, n_flagged, n_toxic = holdout_df.agg(
        F.sum(expr("predicted * toxic")), F.sum("predicted"), F.sum("toxic")
    ).first()
    assert true_positives >= 0.9 * n_flagged and true_positives >= 0.85 * n_toxic
