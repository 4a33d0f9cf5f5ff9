import random
from collections import Counter
from itertools import groupby

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col

from carestrata.llm import suffix_dedup
from carestrata.llm.suffix_array import build_suffix_array
from carestrata.llm.suffix_dedup import remove_repeated_substrings
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    generate_text,
    records,
    add_conflicting_columns,
)


def naive_suffix_array(data: bytes) -> list[int]:
    return sorted(range(len(data)), key=lambda start: data[start:])


def brute_force_substring_dedup(texts: list, length: int) -> dict:
    """Map each text to its original byte length, retained bytes and removed spans."""
    encoded_texts = [(text or "").encode() for text in texts]
    counts = Counter(
        data[start : start + length]
        for data in encoded_texts
        for start in range(len(data) - length + 1)
    )
    results = {}
    for text, data in zip(texts, encoded_texts):
        removed = np.zeros(len(data), bool)
        for start in range(len(data) - length + 1):
            removed[start : start + length] |= counts[data[start : start + length]] > 1
        runs = [
            list(run)
            for is_removed, run in groupby(range(len(data)), removed.__getitem__)
            if is_removed
        ]
        spans = [{"start": run[0], "end": run[-1] + 1} for run in runs]
        results[text] = (
            len(data),
            np.frombuffer(data, np.uint8)[~removed].tobytes(),
            spans,
        )
    return results


@given(
    st.lists(
        st.sampled_from([b"\0", b"\0\0\0\0\0\0", b"a", b"ab" * 9, b"\xff"]), max_size=40
    ).map(b"".join)
)
def test_suffixes_are_in_lexicographic_order(data):
    assert build_suffix_array(
        np.frombuffer(data, np.uint8)
    ).tolist() == naive_suffix_array(data)


def test_suffix_order_is_correct_with_pointers_refined_by_earlier_sort():
    rng = random.Random(2)
    passage = generate_text(rng, 300, 20)
    data = "".join(apply_random_edits(rng, passage, 2) for _ in range(18)).encode()
    assert build_suffix_array(
        np.frombuffer(data, np.uint8)
    ).tolist() == naive_suffix_array(data)


@pytest.mark.parametrize(
    ("length", "bucket_bytes"), [(400, 1 << 16), (70, 300), (3, 50)]
)
def test_substring_dedup_matches_brute_force(spark, monkeypatch, length, bucket_bytes):
    monkeypatch.setattr(suffix_dedup, "BUCKET_BYTES", bucket_bytes)
    rng = random.Random(length)

    def random_string(size: int) -> str:
        return "".join(rng.choices("abcdefghijklmnop", k=size))

    passage = generate_text(rng, 150)
    at_threshold = random_string(length)
    too_short = random_string(length - 1)
    split_text = random_string(length + 9)
    texts = [
        f"{generate_text(rng, 30)} {apply_random_edits(rng, passage, rng.randint(0, 2))} {generate_text(rng, 30)}"
        for _ in range(60)
    ]
    texts += [
        f"<{at_threshold}>",
        f"[{at_threshold}]",
        f"<{too_short}>",
        f"[{too_short}]",
        too_short,
        too_short,
    ]
    texts += [
        split_text,
        split_text[:40],
        split_text[40:],
        "z" * length,
        "y" * (length + 1),
        "äö€" * length,
        random_string(500) * 2,
    ]
    texts += [
        f"é{passage}é",
        f"©{passage}è",
        random_string(65_400) + passage + random_string(90_000) + at_threshold,
        *EDGE_CASE_TEXTS,
    ]
    rows = [
        *enumerate(texts),
        (None, passage),
        (0, random_string(900)),
        *[(999, random_string(900))] * 2,
    ]

    docs = add_conflicting_columns(documents(spark, rows)).withColumn(
        "original", col("text")
    )
    result = records(remove_repeated_substrings(docs, length))
    expected = brute_force_substring_dedup([text for _, text in rows], length)
    assert len(result) == len(rows)
    for row in result:
        assert (row["n_bytes"], row["kept_bytes"], row["removed_spans"]) == expected[
            row["original"]
        ]
        assert row["text"].replace("\ufffd", "") == row["kept_bytes"].decode(
            errors="ignore"
        )


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_substrings(documents(spark, [])).toArrow().num_rows == 0
