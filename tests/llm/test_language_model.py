import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from carestrata.llm import language_model, recurrent
from carestrata.llm.arrays import from_list_array, lengths_to_offsets
from carestrata.llm.language_model import score_documents, train_language_model
from carestrata.llm.recurrent import EOS_ID, Network, Shape
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    records,
    add_conflicting_columns,
)
from tests.support import to_sorted_tuples

SMALL_SHAPE = Shape(hidden=3, class_edges=(0, 1, 3, 6))


def random_network() -> Network:
    return Network(
        SMALL_SHAPE, np.random.default_rng(5).normal(0, 0.7, SMALL_SHAPE.size)
    )


def test_gradient_matches_finite_differences():
    network = random_network()
    rng = np.random.default_rng(6)
    window = rng.integers(0, SMALL_SHAPE.units, (7, 4))
    state = rng.normal(size=(SMALL_SHAPE.hidden, 4))

    def loss(delta: np.ndarray) -> float:
        return Network(SMALL_SHAPE, network.weights + delta).backpropagate(
            window, state
        )[0]

    numerical_gradient = [
        (loss(delta) - loss(-delta)) / 2e-6 for delta in 1e-6 * np.eye(SMALL_SHAPE.size)
    ]
    assert network.backpropagate(window, state)[1] == pytest.approx(
        numerical_gradient, abs=1e-7
    )


def test_fixed_length_sequence_probabilities_sum_to_one():
    sequences = np.indices([SMALL_SHAPE.units] * 3).reshape(3, -1).T
    log_likelihoods = random_network().log_likelihoods(
        sequences.ravel(), 3 * np.arange(len(sequences) + 1)
    )
    assert np.exp(log_likelihoods).sum() == pytest.approx(1)


def test_large_output_weights_do_not_overflow_float32():
    network = Network(SMALL_SHAPE, random_network().weights.astype(np.float32))
    units = np.array([3, 1, 5, 2, EOS_ID])
    expected = network.log_likelihoods(units, lengths_to_offsets([5]))
    network.to_class[:, -1] += 200
    network.to_member[:, -1] -= 200
    assert network.log_likelihoods(units, lengths_to_offsets([5])) == pytest.approx(
        expected, abs=1e-3
    )


@pytest.mark.parametrize("side_by_side", [3, 512])
def test_hidden_state_persists_through_document_regardless_of_batching(
    monkeypatch, side_by_side
):
    monkeypatch.setattr(recurrent, "_DOCUMENTS_AT_ONCE", side_by_side)
    network = random_network()
    rng = np.random.default_rng(7)
    sequences = [
        rng.integers(1, SMALL_SHAPE.units, length) for length in (5, 9000, 1, 300)
    ]
    expected = [
        -len(seq)
        * network.backpropagate(
            np.append(EOS_ID, seq)[:, None], network.empty_state(1)
        )[0]
        for seq in sequences
    ]
    batched = network.log_likelihoods(
        np.concatenate(sequences), lengths_to_offsets([len(seq) for seq in sequences])
    )
    assert batched == pytest.approx(expected)


def test_model_counts_tokens_exactly_and_learns_word_order(spark, monkeypatch):
    monkeypatch.setattr(language_model, "COMMON_WORDS", 40)
    rng = random.Random(8)

    def generate_phrases(count: int) -> str:
        return " ".join(
            rng.choice(["Red fox runs", "old owl sleeps", generate_text(rng, 1)])
            for _ in range(count)
        )

    def tokenize(text: str | None) -> list[bytes]:
        return [*(text or "").encode().lower().split(), b""]

    train_rows = [
        *enumerate([generate_phrases(150) for _ in range(200)] + EDGE_CASE_TEXTS),
        (None, "É é"),
        (None, "É é"),
        (3, "y" * 99),
    ]
    ordered_text = generate_phrases(12_000)
    shuffled_text = " ".join(
        rng.sample(ordered_text.split(), len(ordered_text.split()))
    )
    eval_rows = [
        *train_rows[190:],
        (900, ordered_text),
        (901, shuffled_text),
        (902, "never seen"),
    ]

    model = train_language_model(documents(spark, train_rows, partitions=2))
    rows = records(
        score_documents(add_conflicting_columns(documents(spark, eval_rows)), model)
    )
    counts = Counter(token for _, text in train_rows for token in tokenize(text))
    assert (model.tokens, model.distinct_tokens, len(rows)) == (
        counts.total(),
        len(counts),
        len(eval_rows),
    )
    for row in rows:
        token_counts = [counts[token] for token in tokenize(row["text"])]
        assert (row["n_tokens"], row["n_known"]) == (
            len(token_counts),
            sum(map(bool, token_counts)),
        )
        log_counts = sum(math.log10(count + 0.5) for count in token_counts)
        smoothed_total = counts.total() + 0.5 * (len(counts) + 1)
        assert row["base_score"] == pytest.approx(
            log_counts - len(token_counts) * math.log10(smoothed_total)
        )
        units, offsets = from_list_array(
            model.lexicon.read(pa.array([row["text"] or ""]))[1]
        )
        unit_log_prob = Network(model.shape, model.weights).log_likelihoods(
            units, offsets
        )[0] / math.log(10)
        assert row["score"] == pytest.approx(
            unit_log_prob + log_counts - np.log10(model.lexicon.masses[units]).sum(),
            1e-4,
        )
    by_id = {row["doc_id"]: row for row in rows}
    assert by_id[900]["score"] > 0.6 * by_id[900]["base_score"] > by_id[901]["score"]


def test_model_trained_on_empty_corpus_has_no_known_tokens(spark):
    model = train_language_model(documents(spark, []))
    [(n_tokens, n_known, base_score, score)] = to_sorted_tuples(
        score_documents(documents(spark, [(1, "a b")]), model).drop("doc_id", "text")
    )
    assert (n_tokens, n_known, base_score) == (
        3,
        0,
        pytest.approx(0),
    ) and -2 < score < 0
    assert score_documents(documents(spark, []), model).isEmpty()
