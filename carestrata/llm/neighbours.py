"""Approximate maximum inner product search (MIPS) with an LSH Forest.

Implements the LSH Forest of Bawa et al. (2005). Each tree maps a vector to a 64-bit random-hyperplane hash and is
stored as a sorted array of hashes, so a prefix corresponds to a contiguous range. A query starts at its longest
matching prefix, which is then shortened one bit at a time across all trees until the ranges contain enough candidates.
Candidates are ranked by exact inner product. An extra coordinate gives all indexed vectors the same norm, which
reduces MIPS to angular nearest-neighbour search (Neyshabur and Srebro, 2015).

The forest is hash-partitioned by id into bounded-size shards, so heavily duplicated vectors do not cause task skew.
Each block of queries is run against every shard, and Spark merges the per-shard top-k results.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    count,
    desc,
    exists,
    forall,
    lit,
    pmod,
    sqrt,
    xxhash64,
)

from carestrata.llm.arrays import (
    from_list_array,
    lengths_to_offsets,
    concat_ranges,
    to_list_array,
)
from carestrata.llm.tasks import make_batch_udf, prepare_session, explode_range
from carestrata.operators.dedup import top_n_per_key
from carestrata.workspace import materialize_with_metric, materialize_with_cleanup

HASH_BITS = 64
SHARD_VECTORS = 4096
BLOCK_QUERIES = 4096

# Number of queries answered by brute force to calibrate the candidate count.
CALIBRATION_QUERIES = 128

_NEIGHBOUR_SCHEMA = "query_id bigint, vec_id bigint, score double"


@dataclass(frozen=True)
class LSHForest:
    """A materialized index with columns ``vec_id``, ``vector`` and ``hashes`` (one hash per tree)."""

    entries: DataFrame
    size: int
    trees: int
    seed: int


def build_lsh_forest(vectors: DataFrame, trees: int = 48, seed: int = 0) -> LSHForest:
    """Build an index from the ``vec_id`` and ``embedding`` columns; other columns are ignored.

    Rows are dropped if the id is null, or if the vector is null, empty, all zeros or has a null or non-finite
    component. Rows are deduplicated by id, keeping the lexicographically smallest vector.
    """

    def build_index() -> DataFrame:
        norm = sqrt(
            aggregate("vector", lit(0.0), lambda acc, value: acc + value * value)
        )
        valid_vectors, max_norm = materialize_with_metric(
            _filter_valid_vectors(vectors), "vectors", F.max(norm)
        )
        hash_udf = make_batch_udf(
            vectors.sparkSession, "array<bigint>", _hash_vectors, trees, seed, max_norm
        )
        return valid_vectors.withColumn("hashes", hash_udf("vector"))

    entries = materialize_with_cleanup(vectors.sparkSession, "forest", build_index)
    return LSHForest(entries, entries.count(), trees, seed)


def search(
    forest: LSHForest, queries: DataFrame, neighbours: int = 20, recall: float = 0.97
) -> DataFrame:
    """Return the approximate top ``neighbours`` indexed vectors by inner product for each query.

    The result has ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score`` (the double-precision inner product).
    Ties are broken by ascending id. Rows with the query's own id or a different dimension are excluded; if fewer than
    ``neighbours`` rows remain, all are returned. Queries are validated and deduplicated like indexed rows.

    The number of candidates needed depends on the data, so it is calibrated to reach the target ``recall`` on a
    sample of ``CALIBRATION_QUERIES`` queries.
    """
    hash_udf = make_batch_udf(
        queries.sparkSession,
        "array<bigint>",
        _hash_vectors,
        forest.trees,
        forest.seed,
        None,
    )
    hashed_queries = _filter_valid_vectors(queries).withColumn(
        "hashes", hash_udf("vector")
    )
    hashed_queries, num_queries = materialize_with_metric(
        hashed_queries, "queries", count("*")
    )

    calibration_sample = hashed_queries.orderBy(xxhash64("vec_id")).limit(
        CALIBRATION_QUERIES
    )
    exact_matches = _search_shards(
        forest,
        calibration_sample,
        1,
        f"{_NEIGHBOUR_SCHEMA}, effort bigint",
        _Shard.search_exactly,
        neighbours,
    )
    required_counts = exact_matches.toArrow()["effort"].to_numpy()
    # The lower bound ensures that at least one tree yields enough distinct rows, excluding the query itself.
    min_candidates = max(
        (neighbours + 1) * forest.trees,
        (
            np.quantile(required_counts, recall, method="higher")
            if len(required_counts)
            else 0
        ),
    )

    num_blocks = max(math.ceil(num_queries / BLOCK_QUERIES), 1)
    matches = _search_shards(
        forest,
        hashed_queries,
        num_blocks,
        _NEIGHBOUR_SCHEMA,
        _Shard.search,
        neighbours,
        int(min_candidates),
    )
    return matches.select("query_id", "rank", "vec_id", "score")


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    df = vectors.select(
        col("vec_id").cast("bigint"),
        col("embedding").cast("array<double>").alias("vector"),
    )
    is_finite = forall("vector", lambda value: F.abs(value) < math.inf)
    df = df.filter(
        col("vec_id").isNotNull()
        & is_finite
        & exists("vector", lambda value: value != 0)
    )
    return top_n_per_key(df, ["vec_id"], ["vector"], 1, "rank").drop("rank")


def _search_shards(
    forest: LSHForest,
    queries: DataFrame,
    num_blocks: int,
    schema: str,
    method: Callable,
    neighbours: int,
    *args,
) -> DataFrame:
    """Run a :class:`_Shard` search method on every (shard, query block) pair and keep each query's top matches."""
    num_shards = max(math.ceil(forest.size / SHARD_VECTORS), 1)
    id_hash = xxhash64("vec_id")
    index_df = forest.entries.withColumns(
        {
            "is_query": lit(False),
            "shard": pmod(id_hash, num_shards),
            "block": explode_range(num_blocks),
        }
    )
    query_df = queries.withColumns(
        {
            "is_query": lit(True),
            "shard": explode_range(num_shards),
            "block": pmod(id_hash, num_blocks),
        }
    )

    def search_tile(tile: pa.Table) -> pa.Table:
        is_query = tile["is_query"].to_numpy()
        ids = tile["vec_id"].to_numpy()
        vectors = from_list_array(tile["vector"].combine_chunks())[0].reshape(
            len(ids), -1
        )
        hashes = (
            from_list_array(tile["hashes"].combine_chunks())[0]
            .reshape(len(ids), -1)
            .view(np.uint64)
        )
        shard = _Shard(ids[~is_query], vectors[~is_query], hashes[~is_query])
        return method(
            shard, ids[is_query], vectors[is_query], hashes[is_query], neighbours, *args
        )

    prepare_session(queries.sparkSession)
    tiles = (
        index_df.unionByName(query_df)
        .withColumn("dimension", F.size("vector"))
        .groupBy("shard", "block", "dimension")
    )
    return top_n_per_key(
        tiles.applyInArrow(search_tile, schema),
        ["query_id"],
        [desc("score"), "vec_id"],
        neighbours,
        "rank",
    )


def _hash_vectors(
    vectors: pa.Array, trees: int, seed: int, longest: float | None
) -> pa.Array:
    """Hash each vector once per tree. Indexed vectors are augmented to norm ``longest``; pass None for queries."""
    values, offsets = from_list_array(vectors)
    hashes = np.zeros((len(vectors), trees), np.uint64)
    for dimension in np.unique(np.diff(offsets)).tolist():
        rows = np.flatnonzero(np.diff(offsets) == dimension)
        points = values[offsets[rows, None] + np.arange(dimension)]
        squared_norm_gap = np.square(longest or 0.0) - np.square(points).sum(axis=1)
        points = np.column_stack([points, np.sqrt(squared_norm_gap.clip(0))])
        for tree in range(trees):
            planes = np.random.default_rng([seed, dimension, tree]).standard_normal(
                (dimension + 1, HASH_BITS)
            )
            hashes[rows, tree] = np.packbits(points @ planes > 0, axis=1).view(">u8")[
                :, 0
            ]
    return to_list_array(
        hashes.ravel().view(np.int64), lengths_to_offsets(np.full(len(vectors), trees))
    )


class _Shard:
    """In-memory index for one shard, storing the sorted hashes and their row indices for each tree."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, hashes: np.ndarray):
        self.ids = ids
        self.vectors = vectors
        self.hashes = hashes
        self.rows = np.argsort(hashes.T, axis=1)
        self.strings = np.take_along_axis(hashes.T, self.rows, axis=1).copy()

    def search(
        self,
        ids: np.ndarray,
        vectors: np.ndarray,
        hashes: np.ndarray,
        k: int,
        min_candidates: int,
    ) -> pa.Table:
        """Return each query's top ``k`` under the longest prefix matching ``min_candidates`` entries across trees."""
        depths = self._descend(hashes)
        active = np.arange(len(ids))
        starts, sizes = np.zeros((2, *hashes.shape), np.int64)
        while len(active):
            starts[active], sizes[active] = self._under_prefix(
                hashes[active], depths[active]
            )
            active = active[
                (sizes[active].sum(axis=1) < min_candidates) & (depths[active] > 0)
            ]
            depths[active] -= 1

        entries = self.rows.ravel()
        tree_starts = len(self.ids) * np.arange(len(self.rows))
        results = []
        for query in range(len(ids)):
            is_candidate = np.zeros(len(self.ids), bool)
            is_candidate[
                entries[concat_ranges(tree_starts + starts[query], sizes[query])]
            ] = True
            results.append(
                self._best(np.flatnonzero(is_candidate), ids[query], vectors[query], k)
            )
        return self._matches(ids, results)[0]

    def search_exactly(
        self, ids: np.ndarray, vectors: np.ndarray, hashes: np.ndarray, k: int
    ) -> pa.Table:
        """Return each query's exact neighbours with ``effort``, the smallest ``min_candidates`` that retrieves each."""
        results = [
            self._best(np.arange(len(self.ids)), *query, k)
            for query in zip(ids, vectors)
        ]
        matches, query_indices, rows = self._matches(ids, results)
        prefix_lengths = _common_prefix_length(
            hashes[query_indices], self.hashes[rows]
        ).max(axis=1)
        longer_prefix_counts = self._under_prefix(
            hashes[query_indices], np.minimum(prefix_lengths + 1, HASH_BITS)
        )[1].sum(axis=1)
        return matches.append_column(
            "effort",
            pa.array(np.where(prefix_lengths < HASH_BITS, longer_prefix_counts + 1, 0)),
        )

    def _descend(self, hashes: np.ndarray) -> np.ndarray:
        """Return the length of each query's longest prefix match in any tree."""
        depths = np.zeros(len(hashes), np.int64)
        for tree_hashes, query_hashes in (
            zip(self.strings, hashes.T) if len(self.ids) else ()
        ):
            insert_pos = np.searchsorted(tree_hashes, query_hashes)
            for adjacent_pos in (insert_pos - 1, insert_pos):
                depths = np.maximum(
                    depths,
                    _common_prefix_length(
                        tree_hashes.take(adjacent_pos, mode="clip"), query_hashes
                    ),
                )
        return depths

    def _under_prefix(
        self, hashes: np.ndarray, depths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and size of the range matching each query's first ``depths`` bits in each tree."""
        suffix_mask = ~np.uint64(0) >> depths.astype(np.uint64)
        starts, stops = np.zeros((2, *hashes.shape), np.int64)
        for tree, (tree_hashes, query_hashes) in enumerate(zip(self.strings, hashes.T)):
            starts[:, tree] = np.searchsorted(tree_hashes, query_hashes & ~suffix_mask)
            stops[:, tree] = np.searchsorted(
                tree_hashes, query_hashes | suffix_mask, "right"
            )
        return starts, stops - starts

    def _best(
        self, rows: np.ndarray, query_id: int, vector: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        rows = rows[self.ids[rows] != query_id]
        # Unlike matmul, einsum sums every row in the same order, so identical vectors get identical scores.
        scores = np.einsum("ij,j->i", self.vectors.take(rows, axis=0), vector)
        if len(rows) > k:
            meets_cutoff = ~(scores < np.partition(scores, -k)[-k])
            rows = rows[meets_cutoff]
            scores = scores[meets_cutoff]
        top_k = np.lexsort((self.ids[rows], -scores))[:k]
        return rows[top_k], scores[top_k]

    def _matches(
        self, ids: np.ndarray, results: list[tuple]
    ) -> tuple[pa.Table, np.ndarray, np.ndarray]:
        """Flatten per-query results into a table and return it with the query and row index of each match."""
        query_indices = np.repeat(
            np.arange(len(ids)), [len(rows) for rows, _ in results]
        )
        rows, scores = map(
            np.concatenate, zip((np.zeros(0, np.int64), np.zeros(0)), *results)
        )
        return (
            pa.table(
                {
                    "query_id": ids[query_indices],
                    "vec_id": self.ids[rows],
                    "score": scores,
                }
            ),
            query_indices,
            rows,
        )


def _common_prefix_length(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the number of leading bits shared by each pair of hashes."""
    diff_bits = left ^ right
    for shift in (1, 2, 4, 8, 16, 32):
        diff_bits |= diff_bits >> shift
    return HASH_BITS - np.bitwise_count(diff_bits).astype(np.int64)
