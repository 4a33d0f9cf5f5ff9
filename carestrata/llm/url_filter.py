"""Apply URL allowlists and blocklists with a sort-merge range join.

The join key is the host with its labels reversed, so ``www.example.com`` becomes ``com.example.www.``. A domain and
its subdomains then form one key interval, and any two intervals are either nested or disjoint. Rules and pages are
sorted together by key, and a single sweep tracks the active rule intervals on a stack.

Neither side is broadcast or fully loaded into memory. Keys are range-partitioned by row count, so a hot host spans
several ranges. Large rule sets are also split into path bands. Each rule is replicated to every cell it overlaps.
"""

import math
import string
from bisect import bisect_right
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bool_or,
    coalesce,
    col,
    concat,
    explode,
    left,
    lit,
    regexp_extract,
    reverse,
    split,
    struct,
    translate,
    when,
)
from pyspark.sql.types import StructType

from carestrata.functions.text import as_column
from carestrata.llm.tasks import Batches, make_batch_udf, map_partitions
from carestrata.sources.literals import create_literal_df

ALLOW, BLOCK = "allow", "block"

# Approximate limit on the number of rule paths held per host on the stack.
PATHS_PER_BAND = 100_000

# Range boundaries only affect load balancing. They are truncated quantiles of a sample of this many keys per range.
_SAMPLES_PER_RANGE = 20
_MAX_BOUNDARY_LENGTH = 200

_RESULT_COLUMNS = ("host", "path", "rule", "verdict")


def parse_host_and_path(url: Column | str) -> tuple[Column, Column]:
    """Extract a URL's ASCII-lowercased host and its path. Both are empty if the URL is null or has no ``://``.

    The host starts after the first ``://`` and ends at ``/``, ``?`` or ``#``. The path continues up to ``?`` or ``#``.
    """
    host, path = (
        coalesce(regexp_extract(url, r"://([^/?#]*+)([^?#]*+)", group), lit(""))
        for group in (1, 2)
    )
    return _lower_ascii(host), path


def create_rule_table(
    spark: SparkSession, rules: Iterable[tuple[str, str, str]]
) -> DataFrame:
    """Create a DataFrame of rules from (verdict, host, path) tuples."""
    return create_literal_df(spark, rules, "verdict string, host string, path string")


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW, id_column: str = "page_id"
) -> DataFrame:
    """Add the ``host`` and ``path`` of each page's ``url``, its best matching ``rule`` and the ``verdict``.

    A rule (``host``, ``path``, ``verdict``) matches its host and all subdomains if its path is a prefix of the page's.
    The longest ``rule`` (host plus path) takes precedence, then the longer host, then block over allow. Unmatched
    pages, including those with a null or malformed URL, get a null rule and the ``default`` verdict. A null rule path
    is treated as empty; rules with no host or an unknown verdict are ignored. Duplicate pages are preserved, and other
    columns pass through unless they collide with a result column. ``id_column`` only salts hot URLs and may be null.
    """
    spark = pages.sparkSession
    host, path = parse_host_and_path("url")
    keyed_pages = pages.select(
        concat(
            _reversed_host_key(host),
            lit("/"),
            F.hex(F.hash("url", as_column(id_column))),
        ).alias("key"),
        host.alias("host"),
        path.alias("path"),
        struct("*").alias("page"),
    )
    keyed_rules = (
        rules.filter(
            (col("host") != "")
            & ~col("host").contains("/")
            & col("verdict").isin(ALLOW, BLOCK)
        )
        .groupBy(
            _lower_ascii("host").alias("host"), coalesce("path", lit("")).alias("path")
        )
        .agg(
            when(bool_or(col("verdict") == BLOCK), BLOCK)
            .otherwise(ALLOW)
            .alias("verdict")
        )
        .withColumn("key", _reversed_host_key("host"))
    )

    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    key_cuts = _compute_range_boundaries(
        keyed_pages.select("key").union(keyed_rules.select("key")), num_partitions
    )
    rule_paths = keyed_rules.select("path").distinct()
    path_cuts = _compute_range_boundaries(
        rule_paths, math.ceil(rule_paths.count() / PATHS_PER_BAND)
    )
    find_cells_udf = make_batch_udf(
        spark, "array<int>", _find_cells, key_cuts, path_cuts
    )
    merged = (
        keyed_pages.unionByName(keyed_rules, allowMissingColumns=True)
        .withColumn("cells", find_cells_udf("key", "path", col("verdict").isNotNull()))
        .select(
            explode("cells").alias("cell"), "key", "host", "path", "verdict", "page"
        )
        .repartitionById(num_partitions, "cell")
        .sortWithinPartitions("cell", "key")
    )

    schema = StructType(
        [
            merged.schema["page"],
            *StructType.fromDDL(
                ", ".join(f"{name} string" for name in _RESULT_COLUMNS)
            ),
        ]
    )
    passthrough_columns = [
        col("page")[name].alias(name)
        for name in pages.columns
        if name.lower() not in _RESULT_COLUMNS
    ]
    return map_partitions(merged, schema, _sweep_rules, default).select(
        *passthrough_columns, *_RESULT_COLUMNS
    )


def _lower_ascii(text: Column | str) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _reversed_host_key(host: Column | str) -> Column:
    return concat(array_join(reverse(split(host, r"\.")), "."), lit("."))


def _compute_range_boundaries(keys: DataFrame, num_ranges: int) -> list[str]:
    """Sample a key column to find boundaries that split it into ranges with roughly equal row counts."""
    if num_ranges <= 1:
        return []
    fraction = min(num_ranges * _SAMPLES_PER_RANGE / max(keys.count(), 1), 1.0)
    sample_df = keys.sample(fraction, seed=0).select(
        left(keys.columns[0], lit(_MAX_BOUNDARY_LENGTH))
    )
    sampled_keys = sorted(sample_df.toArrow().column(0).to_pylist())
    return [
        sampled_keys[len(sampled_keys) * i // num_ranges]
        for i in range(1, num_ranges)
        if sampled_keys
    ]


def _find_key_ranges(boundaries: Sequence[str], key: str, is_prefix: bool) -> range:
    """Return the index of the range containing ``key`` or, if ``is_prefix``, of every range overlapping that prefix."""
    first = bisect_right(boundaries, key)
    return range(
        first,
        1
        + (
            bisect_right(boundaries, key, key=lambda boundary: boundary[: len(key)])
            if is_prefix
            else first
        ),
    )


def _find_cells(
    keys: pa.Array,
    paths: pa.Array,
    are_rules: pa.Array,
    key_cuts: Sequence[str],
    path_cuts: Sequence[str],
) -> pa.Array:
    cells = [
        [
            band * (len(key_cuts) + 1) + key_range
            for band in _find_key_ranges(path_cuts, path, is_rule)
            for key_range in _find_key_ranges(key_cuts, key, is_rule)
        ]
        for key, path, is_rule in zip(
            keys.to_pylist(), paths.to_pylist(), are_rules.to_pylist()
        )
    ]
    return pa.array(cells, pa.list_(pa.int32()))


class _HostInterval:
    """An interval on the sweep stack, holding the rules for one host within one cell."""

    def __init__(self, cell: int, key: str, host: str):
        self.cell, self.key, self.host = cell, key, host
        self.verdicts: dict[str, str] = {}
        self.path_lengths: set[int] = set()

    def encloses(self, cell: int, key: str) -> bool:
        return cell == self.cell and key.startswith(self.key)

    def add(self, path: str, verdict: str) -> None:
        self.verdicts[path] = verdict
        self.path_lengths.add(len(path))

    def fitting(self, path: str) -> list[tuple[str, str]]:
        prefixes = (path[:length] for length in self.path_lengths)
        return [
            (self.host + prefix, self.verdicts[prefix])
            for prefix in prefixes
            if prefix in self.verdicts
        ]


def _sweep_rules(batches: Batches, default: str) -> Batches:
    stack: list[_HostInterval] = []
    for batch in batches:
        decisions = []
        for cell, key, host, path, verdict in zip(
            *batch.drop_columns("page").to_pydict().values()
        ):
            while stack and not stack[-1].encloses(cell, key):
                stack.pop()
            if verdict is None:
                matching_rules = (
                    rule
                    for interval in reversed(stack)
                    for rule in interval.fitting(path)
                )
                decisions.append(
                    max(
                        matching_rules,
                        key=lambda rule: len(rule[0]),
                        default=(None, default),
                    )
                )
                continue
            if not stack or stack[-1].key != key:
                stack.append(_HostInterval(cell, key, host))
            stack[-1].add(path, verdict)
        if decisions:
            pages = batch.filter(batch["verdict"].is_null()).select(
                ["page", "host", "path"]
            )
            decision_columns = (
                pa.array(values, pa.string()) for values in zip(*decisions)
            )
            yield pa.record_batch(
                [*pages.columns, *decision_columns], ["page", *_RESULT_COLUMNS]
            )
