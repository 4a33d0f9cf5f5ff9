import random
from collections import Counter

import numpy as np
import pytest

from carestrata.llm import near_dedup
from carestrata.llm.arrays import splitmix64, lengths_to_offsets
from carestrata.llm.bag_minhash import bag_minhash
from carestrata.llm.near_dedup import (
    drop_near_duplicates,
    assign_near_duplicate_classes,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    generate_text,
    records,
    add_conflicting_columns,
)


def signatures(bags: list[Counter], size: int) -> np.ndarray:
    elements, weights = np.array([item for bag in bags for item in bag.items()]).T
    return bag_minhash(
        splitmix64(elements.astype(np.uint64)),
        weights,
        lengths_to_offsets([len(bag) for bag in bags]),
        size,
    )


def jaccard_similarity(bag: Counter, other: Counter) -> float:
    intersection = sum(min(bag[key], other[key]) for key in bag.keys() & other.keys())
    return intersection / (bag.total() + other.total() - intersection)


def brute_force_near_dedup(texts: list) -> list[int]:
    """For each text, return the index of the first text in its near-duplicate class."""
    tokenized = [(text or "").lower().encode().split() for text in texts]
    bags = [
        Counter(
            hash(tuple(words[start : start + 5]))
            for start in range(max(len(words) - 4, 1))
        )
        for words in tokenized
    ]
    class_ids = list(range(len(texts)))
    for i, bag in enumerate(bags):
        matched_ids = {
            class_ids[j]
            for j in range(i + 1)
            if jaccard_similarity(bag, bags[j]) >= 0.8
        }
        class_ids = [
            min(matched_ids) if class_id in matched_ids else class_id
            for class_id in class_ids
        ]
    return class_ids


@pytest.mark.parametrize(
    ("bag", "other"),
    [
        ({1: 1}, {1: 3}),
        ({1: 5, 2: 1}, {1: 6, 3: 2}),
        ({1: 700_000, 2: 3}, {1: 900_001}),
        (
            {key: 1 + key % 7 for key in range(900)},
            {key: 1 + key % 4 for key in range(100, 1000)},
        ),
    ],
)
def test_signature_match_rate_approximates_weighted_jaccard(bag, other):
    bags = [Counter(bag), Counter(other)]
    signature, other_signature = signatures(bags, 4096)
    assert np.mean(signature == other_signature) == pytest.approx(
        jaccard_similarity(*bags), abs=0.025
    )


def test_union_signature_is_elementwise_minimum_despite_early_termination():
    rng = random.Random(14)
    bags = [
        Counter(
            {
                rng.randrange(60): rng.choice([1, 2, 50])
                for _ in range(rng.randint(1, 30))
            }
        )
        for _ in range(40)
    ]
    unions = [bag | other for bag, other in zip(bags, bags[1:])]
    bag_sigs = signatures(bags, 32)
    assert (
        np.isfinite(bag_sigs).all()
        and (signatures(unions, 32) == np.minimum(bag_sigs[:-1], bag_sigs[1:])).all()
    )


def test_classes_match_connected_components_across_blocks(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "BLOCK_NODES", 6)
    rng = random.Random(15)
    originals = [generate_text(rng, 120) for _ in range(25)]
    texts = [
        apply_random_edits(
            rng, rng.choice(originals[: rng.choice([1, 25])]), rng.randint(0, 6)
        )
        for _ in range(220)
    ]
    for _ in range(40):
        texts.append(apply_random_edits(rng, texts[-1], 2))
    texts += [
        "ha " * 104,
        "HA\n" * 84,
        "ha " * 50,
        "two words",
        "Two  words",
        "words two",
        *EDGE_CASE_TEXTS,
    ]
    rng.shuffle(texts)

    rows = records(
        assign_near_duplicate_classes(
            add_conflicting_columns(documents(spark, enumerate(texts)))
        )
    )
    class_ids = brute_force_near_dedup(texts)
    assert {
        row["doc_id"]: (row["class_id"], row["class_size"], row["is_duplicate"])
        for row in rows
    } == {
        doc_id: (class_id, class_ids.count(class_id), class_id != doc_id)
        for doc_id, class_id in enumerate(class_ids)
    }


def test_keeps_one_row_per_class_with_null_ids_duplicate_rows_and_long_texts(spark):
    rng = random.Random(16)
    prefix = generate_text(rng, 150_000)
    suffix = generate_text(rng, 150_000)
    expected = [
        (2, "a b c"),
        (3, f"{prefix} {suffix}"),
        (3, f"{prefix} {generate_text(rng, 150_000)}"),
        (None, "alone"),
    ]
    rows = [
        *expected,
        (2, "a b c"),
        (None, "A B C"),
        (None, "alone"),
        (4, f"{prefix} more {suffix}"),
    ]
    result = records(
        drop_near_duplicates(add_conflicting_columns(documents(spark, rows)))
    )
    assert Counter((row["doc_id"], row["text"]) for row in result) == Counter(expected)
