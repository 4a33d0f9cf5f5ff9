import random
import re

import duckdb
from pyspark.sql.functions import col, lit, spark_partition_id

from carestrata.llm import url_filter
from carestrata.llm.queries import URL_RULES, url_verdicts
from carestrata.llm.url_filter import apply_url_rules, create_rule_table
from carestrata.sql_specs import build_spec_sql
from tests.llm.corpora import records, add_conflicting_columns
from tests.support import assert_same_rows, frame, to_sorted_tuples

PAGES_SCHEMA = "page_id bigint, url string"
EDGE_CASE_URLS = [
    None,
    "",
    "a.b/x",
    "://",
    "x://A.B",
    "x://a.b?y://b/",
    "x://É.a/x#/",
    "x://a.b./x",
    "x://u@a.b:80/x\ny",
]


def brute_force_url_filter(url: str | None, rules: list[tuple]) -> tuple:
    host_and_path = re.split("[?#]", (url or "").partition("://")[2])[0]
    host, slash, path = host_and_path.partition("/")
    host, path = host.encode().lower().decode(), slash + path
    matching_rules = [
        (len(rule_host + rule_path), len(rule_host), verdict, rule_host + rule_path)
        for verdict, rule_host, rule_path in rules
        if f".{host}".endswith(f".{rule_host}") and path.startswith(rule_path)
    ]
    *_, verdict, rule = max(matching_rules, default=("block", None))
    return host, path, rule, verdict


def test_applies_longest_matching_rule_across_ranges_and_bands(spark, monkeypatch):
    monkeypatch.setattr(url_filter, "PATHS_PER_BAND", 4)
    rng = random.Random(4)

    def random_host() -> str:
        return ".".join(
            rng.choices(["a", "b", "ab", "a-b", "é", "😀"], k=rng.randint(1, 4))
        )

    def random_path() -> str:
        return "".join(rng.choices(["/", "/x", "/xy", "/é"], k=rng.randint(0, 3)))

    rules = [
        (rng.choice(["allow", "block"]), random_host(), random_path())
        for _ in range(300)
    ]
    urls = [
        f"https://{random_host()}{random_path()}{rng.choice(['', '?q=/x', '#/x'])}"
        for _ in range(1500)
    ]
    urls += [
        *EDGE_CASE_URLS,
        *EDGE_CASE_URLS,
        "http://" + "a." * 50_000 + "b" + "/x" * 50_000,
    ]
    pages = add_conflicting_columns(
        frame(spark, [(i % 7 or None, url) for i, url in enumerate(urls)], PAGES_SCHEMA)
    )
    invalid_rules = [
        ("block", None, "/"),
        ("allow", "", ""),
        (None, "a", "/x/x/x/x"),
        ("maybe", "b", ""),
    ]
    rows = records(
        apply_url_rules(
            pages, create_rule_table(spark, rules + invalid_rules), default="block"
        ),
        replaced=["verdict"],
    )
    assert len(rows) == len(urls)
    for row in rows:
        assert (
            row["host"],
            row["path"],
            row["rule"],
            row["verdict"],
        ) == brute_force_url_filter(row["url"], rules)


def test_skewed_url_is_distributed_across_partitions(spark):
    pages = spark.range(8000).select(
        col("id").alias("page_id"), lit("http://m.example.com/en/1").alias("url")
    )
    result = apply_url_rules(pages, create_rule_table(spark, URL_RULES))
    partition_counts = to_sorted_tuples(
        result.groupBy(spark_partition_id(), "verdict").count(), "verdict", "count"
    )
    assert {verdict for verdict, _ in partition_counts} == {"block"}
    assert max(count for _, count in partition_counts) < 2000


def test_handles_empty_pages_or_rules(spark):
    assert (
        to_sorted_tuples(
            apply_url_rules(
                frame(spark, [], PAGES_SCHEMA), create_rule_table(spark, URL_RULES)
            )
        )
        == []
    )
    result = apply_url_rules(
        frame(spark, [(1, "x://a/b")], PAGES_SCHEMA), create_rule_table(spark, [])
    )
    assert to_sorted_tuples(result) == [(1, "x://a/b", "a", "/b", None, "allow")]


def test_url_verdicts_match_sql_spec(spark, sample_dir):
    with duckdb.connect() as conn:
        conn.read_parquet(f"{sample_dir}/pages.parquet").create_view("pages")
        assert_same_rows(
            url_verdicts(spark, sample_dir),
            conn.sql(build_spec_sql("url_verdicts")).to_arrow_table(),
        )
