"""Helpers for building small test corpora. All text is synthetic."""

import random

import pyarrow as pa
from pyspark.sql.functions import lit

# Column names that the operators use internally, plus some that need quoting.
CONFLICTING_COLUMN_NAMES = (
    "doc variant own_doc findings fields found verdict lines kept site own host_key copy key cell page converted "
    "_recency label a.b"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n \r\n",
    "\n",
    "x",
    "İstanbul ΟΔΟΣ ẞ 😀😀 漢字かな",
    "a\0b\0\0",
    "nb\xa0sp\u2028line",
    "." * 900,
]


def generate_text(rng: random.Random, num_words: int, vocab_size: int = 5000) -> str:
    """Generate random text with a heavily skewed word frequency distribution."""
    return " ".join(f"w{int(vocab_size ** rng.random())}" for _ in range(num_words))


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    words = text.split(" ")
    for _ in range(num_edits):
        index = rng.randrange(len(words))
        words[index : index + rng.randint(0, 1)] = [
            generate_text(rng, 1)
        ] * rng.randint(len(words) < 2, 1)
    return " ".join(words)


def documents(spark, rows, partitions: int = 3):
    """Create a DataFrame from ``(doc_id, text)`` pairs."""
    ids, texts = zip(*rows) if (rows := list(rows)) else ((), ())
    table = pa.table(
        {"doc_id": pa.array(ids, pa.int64()), "text": pa.array(texts, pa.string())}
    )
    return spark.createDataFrame(table).repartition(partitions)


def add_conflicting_columns(df):
    return df.withColumns(
        {name: lit(f"my {name}") for name in CONFLICTING_COLUMN_NAMES}
    )


def records(df, replaced=()) -> list[dict]:
    """Collect rows as dicts, asserting that conflicting columns not listed in ``replaced`` are unchanged."""
    assert len(set(df.columns)) == len(df.columns)
    rows = df.toArrow().to_pylist()
    assert all(
        row[name] == f"my {name}"
        for row in rows
        for name in CONFLICTING_COLUMN_NAMES
        if name not in replaced
    )
    return rows
