import os
import random
from itertools import count, islice
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit
from tokenizers import Tokenizer

from carestrata.llm import bpe
from carestrata.llm.bpe import Codec, decode, encode, encode_and_decode
from carestrata.llm.bpe_transducer import (
    BYTE_TO_CHAR,
    IncrementalDecoder,
    MergeTransducer,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    records,
    add_conflicting_columns,
)
from tests.support import frame, to_sorted_tuples

FRAGMENTS = [
    *" \n\x1c\x85\xa0\u2003\u3000\u0301Σ'",
    "  ",
    "'s",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
    "e\u0301",
    "word",
]


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def vocabulary(request) -> tuple[str, Codec, Tokenizer]:
    path = Path(os.environ["TOKENIZER_DIR"], request.param)
    return (
        str(path),
        Codec(path.read_text(encoding="utf-8")),
        Tokenizer.from_file(str(path)),
    )


def build_transducer(
    merges: list[tuple[str, str]],
) -> tuple[MergeTransducer, list[str]]:
    tokens = [*BYTE_TO_CHAR, *(first + second for first, second in merges)]
    return (
        MergeTransducer(
            {token: token_id for token_id, token in enumerate(tokens)}, merges
        ),
        tokens,
    )


@settings(max_examples=400, deadline=None)
@given(
    text=st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=6), max_size=12).map(
        "".join
    )
)
def test_encode_and_decode_match_reference_tokenizer(vocabulary, text):
    _, codec, reference = vocabulary
    ids = codec.encode(pa.array(["before ", text]))[1].values.to_numpy()
    assert ids.tolist() == reference.encode(text, add_special_tokens=False).ids
    assert codec.decode(ids) == reference.decode(
        ids.tolist(), skip_special_tokens=False
    )
    assert codec.decode(ids[1::2]) == reference.decode(
        ids[1::2].tolist(), skip_special_tokens=False
    )


def test_normalization_and_pretokenization_match_reference_for_low_code_points(
    vocabulary,
):
    _, codec, reference = vocabulary
    texts = [
        f"aB{character}{character}  {character}\u0308'S 1{character} "
        for character in map(chr, range(0x2100))
    ]
    expected = [
        encoding.ids
        for encoding in reference.encode_batch(texts, add_special_tokens=False)
    ]
    assert codec.encode(pa.array(texts)).to_pylist() == expected


@pytest.mark.parametrize(
    "alphabet",
    ["a", "ab", "etaoinshr", "!.-", "äé漢", ["inter", "nation", "al", "ing", "the"]],
)
def test_word_spanning_many_windows_matches_reference(vocabulary, alphabet):
    _, codec, reference = vocabulary
    word = "".join(random.Random(12).choices(alphabet, k=5001))
    assert codec.encode(pa.array([word])).to_pylist() == [
        reference.encode(word, add_special_tokens=False).ids
    ]


def test_batch_and_streaming_merges_produce_same_tokens(vocabulary):
    transducer = vocabulary[1].transducer
    rng = random.Random(14)
    lengths = [*range(1, 30), *range(transducer.window - 1, transducer.window + 3)] * 8
    words = [
        bytes(rng.choices(rng.choice([b"a", b"-=", b"etaoin", range(256)]), k=length))
        for length in lengths
    ]
    streamed = [list(transducer.transduce([word])) for word in words]
    assert transducer.transduce_all(pa.array(words)).to_pylist() == streamed


def test_cache_eviction_does_not_change_tokens(vocabulary, monkeypatch):
    monkeypatch.setattr(bpe, "REMEMBERED_STRETCHES", 5)
    _, codec, reference = vocabulary
    rng = random.Random(15)
    for size in (20, 0, 1, 1, 20, 3, 20):
        texts = [
            "",
            " ".join(
                rng.choices(
                    [*FRAGMENTS, "long" * 20, *"some other words".split()], k=size
                )
            ),
        ]
        expected = [
            encoding.ids
            for encoding in reference.encode_batch(texts, add_special_tokens=False)
        ]
        assert codec.encode(pa.array(texts)).to_pylist() == expected


def test_lookahead_covers_merge_chain_where_last_byte_determines_first_token():
    letters = "abcdefgh"
    transducer, tokens = build_transducer(
        [(letters[i], letters[i + 1]) for i in reversed(range(7))]
    )
    assert transducer.lookahead == 7
    for padding in range(40):
        for chain, expected in (
            (letters, ["ab", "cd", "ef", "gh"]),
            (letters[:-1], ["a", "bc", "de", "fg"]),
        ):
            byte_stream = (
                letter.encode() for letter in "x" * padding + chain + "x" * 20
            )
            assert [tokens[token_id] for token_id in transducer.transduce(byte_stream)][
                padding:-20
            ] == expected


def test_emits_tokens_incrementally_for_unbounded_word(vocabulary):
    transducer = vocabulary[1].transducer
    consumed = count()
    assert len(list(islice(transducer.transduce(b"q" for _ in consumed), 10))) == 10
    assert next(consumed) == transducer.window + 1


def test_rejects_merge_of_tokens_not_yet_defined():
    with pytest.raises(ValueError, match="earlier ones"):
        build_transducer([("ab", "c"), ("a", "b")])


def test_decoder_buffers_incomplete_utf8_sequence():
    decoder = IncrementalDecoder([bytes([byte]) for byte in range(256)])
    assert [decoder.feed([byte]) for byte in "a€€".encode()[:-1]] == [
        "a",
        "",
        "",
        "€",
        "",
        "",
    ]
    assert (decoder.finish(), decoder.feed([98])) == ("\ufffd", "b")


def test_encodes_and_decodes_each_dataframe_row(spark, vocabulary):
    path, _, reference = vocabulary
    rows = [
        (None, text) for text in [*EDGE_CASE_TEXTS, "It's 12 o'clock. " * 30_000]
    ] * 2
    docs = add_conflicting_columns(documents(spark, rows, 1)).withColumns(
        {"original": col("text"), "ids": lit("mine")}
    )
    result = records(encode_and_decode(docs, path))
    assert len(result) == len(rows)
    for row in result:
        assert (
            row["ids"]
            == reference.encode(row["original"] or "", add_special_tokens=False).ids
        )
        assert row["text"] == reference.decode(row["ids"], skip_special_tokens=False)
    [(decoded,)] = to_sorted_tuples(
        decode(encode(documents(spark, [(1, "crème brûlée 😀")], 1), path), path, True),
        "text",
    )
    assert decoded.rstrip() == "crème brûlée 😀"
    invalid_ids = frame(spark, [(None,), ([None, -7, 10**6],)], "ids array<int>", 1)
    assert to_sorted_tuples(decode(invalid_ids, path)) == [("",), ("",)]
    assert to_sorted_tuples(encode(documents(spark, [], 1), path)) == []
