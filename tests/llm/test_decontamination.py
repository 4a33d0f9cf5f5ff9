import random
import re

import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from carestrata.llm import decontamination
from carestrata.llm.decontamination import (
    SegmentIndex,
    find_benchmark_items,
    least_distance,
)
from carestrata.llm.words import hash_words
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    generate_text,
    records,
    add_conflicting_columns,
)
from tests.support import frame, to_sorted_tuples

ITEMS_SCHEMA = "item_id bigint, text string"


def substring_edit_distance(pattern: list, text: list) -> int:
    row = [0] * (len(text) + 1)
    for i, pattern_symbol in enumerate(pattern, 1):
        prev_row, row = row, [i]
        for j, text_symbol in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (text_symbol != pattern_symbol),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return min(row)


@given(
    st.lists(st.integers(0, 3), min_size=1, max_size=150),
    st.lists(st.integers(0, 4), max_size=150),
)
def test_bit_parallel_distance_matches_dynamic_programming(pattern, text):
    assert least_distance(pattern, text) == substring_edit_distance(pattern, text)


def test_blockwise_search_finds_exactly_the_matches_within_max_edit_distance(
    spark, monkeypatch
):
    monkeypatch.setattr(decontamination, "BLOCK_WORDS", 100)
    rng = random.Random(13)
    items = [
        generate_text(rng, length, 40) for length in (5, 6, 9, 10, 14, 15, 24, 30, 80)
    ]
    texts = [
        f"{generate_text(rng, rng.choice([0, 15]), 40)} {apply_random_edits(rng, rng.choice(items), rng.randint(0, 9))} {generate_text(rng, 3, 40)}"
        for _ in range(150)
    ]
    texts += [
        items[6].upper().replace(" ", "!!\n| "),
        items[7][:40],
        items[7][40:],
        *EDGE_CASE_TEXTS,
    ]
    benchmark = frame(
        spark,
        [*enumerate(items), (3, items[3]), (20, None), (21, ""), (22, "w1 w1")],
        ITEMS_SCHEMA,
    )
    rows = records(
        find_benchmark_items(
            add_conflicting_columns(documents(spark, enumerate(texts))), benchmark
        )
    )

    assert (
        len(rows) == len(texts) and 40 < sum(row["contaminated"] for row in rows) < 140
    )
    for row in rows:
        words = re.findall(r"\w+", (row["text"] or "").lower())
        distances = [
            (substring_edit_distance(item.split(), words), len(item.split()) // 5)
            for item in items
        ]
        expected = [
            {"item_id": i, "distance": dist}
            for i, (dist, max_dist) in enumerate(distances)
            if dist <= max_dist
        ]
        assert (row["matches"], row["contaminated"]) == (expected, bool(expected))


def test_overlapping_hits_are_verified_once_without_crossing_document_boundaries(
    monkeypatch,
):
    verified_lengths = []

    def least_distance_spy(pattern: list, text: list) -> int:
        verified_lengths.append(len(text))
        return least_distance(pattern, text)

    monkeypatch.setattr(decontamination, "least_distance", least_distance_spy)
    item_hashes = hash_words(pa.array(["0 0 0 0 0 0 is the sum here"]))[0].view("int64")
    index = SegmentIndex(
        pa.table({"item_id": [1], "words": [item_hashes]}), error_rate=0.2
    )
    texts = pa.array(["0 " * 5000, "is the sum here", "0 " * 5000 + "is a sum here"])
    assert index.matches(*hash_words(texts)) == [(2, 0, 1)]
    assert verified_lengths == [5000, 4, 5004]


def test_handles_unspaced_scripts_null_ids_duplicate_rows_and_match_at_end_of_long_text(
    spark,
):
    docs = documents(
        spark,
        [
            (None, "前文。春の海は静かに光る"),
            *[(1, "pad " * 300_000 + "one two three four five")] * 2,
        ],
    )
    benchmark = frame(
        spark,
        [(7, "春の海は静かに眠る"), (None, "One, two, three, four, five.")],
        ITEMS_SCHEMA,
    )
    matches = to_sorted_tuples(
        find_benchmark_items(docs, benchmark).selectExpr("doc_id", "inline(matches)")
    )
    assert matches == [(1, None, 0), (1, None, 0), (None, 7, 1)]
    assert (
        to_sorted_tuples(
            find_benchmark_items(docs, frame(spark, [], ITEMS_SCHEMA)), "contaminated"
        )
        == [(False,)] * 3
    )
