import random

import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline
from carestrata.llm.queries import read_table
from carestrata.workspace import materialize
from tests.llm.corpora import generate_text, records, add_conflicting_columns

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)


def write_corpus(
    data_dir, texts: list[tuple], labels: list[tuple], benchmark_items: list[tuple]
) -> str:
    tables = {
        "documents": (texts, DOCUMENTS_SCHEMA),
        "labels": (labels, pa.schema({"doc_id": pa.int64(), "quality": pa.int32()})),
        "benchmark": (
            benchmark_items,
            pa.schema({"item_id": pa.int64(), "text": pa.string()}),
        ),
    }
    for name, (rows, schema) in tables.items():
        table = pa.Table.from_pylist(
            [dict(zip(schema.names, row)) for row in rows], schema
        )
        pq.write_table(table, data_dir / f"{name}.parquet")
    return str(data_dir)


def test_each_stage_drops_only_its_target_documents(spark, tmp_path):
    rng = random.Random(17)
    clean = ["\n".join(generate_text(rng, 30) for _ in range(4)) for _ in range(60)]
    # Synthetic spam for the quality classifier to reject.
    spam = ["BUY!! " * rng.randint(40, 90) for _ in range(20)]
    benchmark_item = f"{generate_text(rng, 20)}\n{generate_text(rng, 20)}"
    edge_cases = {
        100: None,
        101: clean[0],
        102: f"{clean[1].splitlines()[0]}\n{generate_text(rng, 90)}",
        103: clean[2].replace("\n", " "),
        104: f"{generate_text(rng, 80)} {benchmark_item}",
        105: f"{generate_text(rng, 80)} {benchmark_item}",
        106: clean[3],
        None: generate_text(rng, 120),
    }
    texts = [*enumerate(clean + spam), *edge_cases.items(), (5, clean[5])]
    data_dir = write_corpus(
        tmp_path,
        texts,
        [(doc_id, int(doc_id < 60)) for doc_id in range(80)],
        [(1, benchmark_item)],
    )

    docs = add_conflicting_columns(read_table(spark, data_dir, "documents")).selectExpr(
        "*", "'mine' AS keep", "0 AS n_removed"
    )
    input_dtypes = docs.dtypes
    remaining_ids = {doc_id for doc_id, _ in texts}
    removed_by_stage = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, data_dir), "stage")
        rows = records(docs)
        assert docs.dtypes == input_dtypes
        removed_by_stage.append(remaining_ids - {row["doc_id"] for row in rows})
        remaining_ids -= removed_by_stage[-1]
    assert removed_by_stage == [{*range(60, 80), 100}, set(), {103, 106}, {104, 105}]
    assert {row["doc_id"]: row["text"] for row in rows} == {
        **dict(enumerate(clean)),
        101: "",
        102: edge_cases[102].splitlines()[1],
        None: edge_cases[None],
    }
    assert all(
        row["n_chars"] == len(row["text"]) and row["keep"] == "mine" for row in rows
    )

    encoded = records(corpus_pipeline.STAGES[-1][1](spark, docs, data_dir))
    decoded, original = (
        sorted("".join(row["text"].split()) for row in table)
        for table in (encoded, rows)
    )
    assert decoded == original
    assert len(encoded) == len(remaining_ids) and all(
        row["n_tokens"] == len(row["ids"]) for row in encoded
    )


def test_short_benchmark_line_left_by_line_dedup_is_detected_unless_edited(
    spark, tmp_path
):
    rng = random.Random(19)
    texts = []
    benchmark_items = []
    for length in range(5, 10):
        repeated_line, short_line_words = generate_text(rng, 25), [
            f"item{length}word{i}" for i in range(length)
        ]
        benchmark_items.append(
            (length, f"{repeated_line}\n{' '.join(short_line_words)}\nYes.")
        )
        texts += [
            (
                offset + length,
                f"{repeated_line}\n{' '.join(short_line_words)} {generate_text(rng, 40)}",
            )
            for offset in (0, 10)
        ]
        texts.append(
            (
                20 + length,
                f"{' '.join(short_line_words[:-1])} {generate_text(rng, 40)} yes",
            )
        )
    data_dir = write_corpus(tmp_path, texts, [], benchmark_items)
    docs = corpus_pipeline.remove_repeated_lines(
        spark, read_table(spark, data_dir, "documents"), data_dir
    )
    docs = materialize(docs, "stage")
    assert {row["doc_id"] for row in docs.collect() if "\n" in row["text"]} == set(
        range(5, 10)
    )
    clean_docs = corpus_pipeline.drop_contaminated_documents(spark, docs, data_dir)
    assert {row["doc_id"] for row in clean_docs.collect()} == set(range(25, 30))


def test_empty_tables_pass_through_every_stage(spark, tmp_path):
    result = corpus_pipeline.run(spark, write_corpus(tmp_path, [], [], []))
    assert result.isEmpty() and {"doc_id", "ids", "n_tokens"} <= set(result.columns)
