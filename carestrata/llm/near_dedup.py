"""Near-duplicate document clustering with BagMinHash signatures, LSH banding and exact verification.

Each document is represented as a bag (multiset) of word shingles. Documents with identical bags collapse into one
*node*. Nodes whose signatures match in a band share an LSH *bucket*, and are connected by an edge if their exact
similarity meets the threshold. A near-duplicate class is a connected component of that graph.

Candidate pairs are never materialized. Candidates are partitioned into bounded-size blocks, and each task verifies a
*tile* (a pair of blocks), emitting at most one edge per node. The first pass compares each candidate family with its
own first block, which merges a large group of near duplicates in linear time. The second pass compares all blocks that
still share a bucket across different components, so no edge that could change a class is skipped.
"""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from carestrata.llm.arrays import (
    list_sums,
    splitmix64,
    lengths_to_offsets,
    concat_ranges,
    find_run_offsets,
    to_list_array,
)
from carestrata.llm.bag_minhash import bag_minhash
from carestrata.llm.documents import (
    DOCUMENT_KEY_COLUMNS,
    document_key,
    select_keyed_texts,
    restore_doc_id,
    unique_column_name,
    join_results,
)
from carestrata.llm.tasks import (
    Batches,
    make_batch_udf,
    map_groups,
    map_partitions,
    explode_range,
)
from carestrata.llm.words import hash_ngrams, hash_words
from carestrata.operators.dedup import deduplicate_by_key, top_n_per_key
from carestrata.operators.graphs import connected_components
from carestrata.operators.joins import skew_safe_join
from carestrata.workspace import materialize, materialize_with_cleanup

# Approximate upper bounds on the number of shingles and nodes per block.
BLOCK_SHINGLES = 1 << 18
BLOCK_NODES = 256


@dataclass(frozen=True)
class Similarity:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    The metric is weighted Jaccard similarity: the sum of per-shingle minimum counts divided by the sum of maximum
    counts. A pair with similarity ``s`` matches in no band with probability ``(1 - s ** rows) ** bands``. With the
    defaults, this false negative rate is 1 in 20,000 at the threshold and 1 in 2 million at 0.85.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 25
    rows: int = 5

    def __post_init__(self):
        if (
            not 0 < self.threshold <= 1
            or min(self.shingle_words, self.bands, self.rows) < 1
        ):
            raise ValueError(
                "The threshold must be above 0 and at most 1, and the other numbers positive"
            )


def assign_near_duplicate_classes(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Add ``class_id`` (the minimum id in the document's class), ``class_size`` and ``is_duplicate``.

    Every document except the first in its class is marked as a duplicate. Words are lowercased before comparison. A
    text shorter than the shingle size forms a single shingle, and all texts without words, including nulls, form one
    class. Duplicate rows count as one document and get the same result.
    """
    return join_results(docs, _compute_duplicate_classes(docs, similarity))


def drop_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Return exactly one row per class from :func:`assign_near_duplicate_classes`: its first document, unchanged."""
    key_cols = [unique_column_name(docs, name) for name in DOCUMENT_KEY_COLUMNS]
    rank_col = unique_column_name(docs, "copy")
    canonical_keys = (
        _compute_duplicate_classes(docs, similarity)
        .filter(~col("is_duplicate"))
        .select(*DOCUMENT_KEY_COLUMNS)
        .toDF(*key_cols)
    )
    keyed_docs = docs.withColumns(dict(zip(key_cols, document_key())))
    return (
        top_n_per_key(keyed_docs, key_cols, key_cols, 1, rank_col)
        .join(canonical_keys, key_cols, "left_semi")
        .drop(*key_cols, rank_col)
    )


def _compute_duplicate_classes(docs: DataFrame, similarity: Similarity) -> DataFrame:
    def build_classes() -> DataFrame:
        texts = select_keyed_texts(docs)
        schema = "doc bigint, variant bigint, node binary, shingles bigint, buckets array<bigint>"
        signatures = materialize(
            deduplicate_by_key(
                map_partitions(texts, schema, _compute_signatures, similarity),
                DOCUMENT_KEY_COLUMNS,
            ),
            "signatures",
        )
        components = _find_components(signatures, texts, similarity)
        members = skew_safe_join(
            signatures.select(*DOCUMENT_KEY_COLUMNS, "node"),
            components,
            ["node"],
            "left",
        )
        members = members.select(
            struct(*DOCUMENT_KEY_COLUMNS).alias("key"),
            coalesce("component", "node").alias("component"),
        )
        classes = members.groupBy("component").agg(
            F.min("key").alias("first"), count("*").alias("class_size")
        )
        return skew_safe_join(members, classes, ["component"]).select(
            "key.*",
            restore_doc_id("first.doc").alias("class_id"),
            "class_size",
            (col("key") != col("first")).alias("is_duplicate"),
        )

    return materialize_with_cleanup(docs.sparkSession, "near-duplicates", build_classes)


def _find_components(
    signed: DataFrame, texts: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return the connected ``component`` of each ``node`` that has candidate matches."""
    candidates = materialize(_find_candidates(signed, texts, similarity), "candidates")
    family_shards = _assign_shards(
        candidates.select("node", "load", col("family").alias("group"))
    )
    shards_to_compare = when(
        col("shard") == 0, sequence(lit(0), col("shards") - 1)
    ).otherwise(array("shard"))
    initial_tiles = family_shards.withColumn(
        "other_shard", explode(shards_to_compare)
    ).select(
        "node",
        col("node").alias("component"),
        xxhash64("group", "other_shard").alias("tile"),
    )
    linked = connected_components(
        candidates.drop("bag"),
        _verify_candidates(initial_tiles, candidates, similarity),
    )
    linked = materialize(linked, "first-components")

    remaining_edges = _verify_candidates(
        _assign_remaining_tiles(linked), candidates, similarity
    )
    merged = connected_components(
        linked.select(col("component").alias("part")).distinct(), remaining_edges
    )
    return skew_safe_join(
        linked.select("node", col("component").alias("part")), merged, ["part"]
    ).drop("part")


def _find_candidates(
    signed: DataFrame, texts: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return nodes with shared ``buckets``, along with their ``bag`` and ``load`` (fraction of block capacity).

    A node's ``family`` is the minimum node hash within two hops, so nodes in the same bucket almost always get the
    same family.
    """
    nodes = top_n_per_key(signed, ["node"], DOCUMENT_KEY_COLUMNS, 1, "copy")
    colliding_nodes = _propagate_min_labels(
        materialize(
            _propagate_min_labels(nodes.withColumn("family", xxhash64("node"))),
            "neighbourhoods",
        )
    )
    load = least(
        greatest(col("shingles") / BLOCK_SHINGLES, lit(1 / BLOCK_NODES)), lit(1.0)
    )
    candidate_nodes = materialize(
        colliding_nodes.join(
            nodes.select("node", *DOCUMENT_KEY_COLUMNS, load.alias("load")), "node"
        ),
        "sharing-nodes",
    )
    bag_udf = make_batch_udf(
        texts.sparkSession, "array<bigint>", _bags_as_sets, similarity.shingle_words
    )
    candidate_texts = deduplicate_by_key(
        skew_safe_join(texts, candidate_nodes, DOCUMENT_KEY_COLUMNS), ["node"]
    )
    return candidate_texts.select(
        "node", "family", "load", "buckets", bag_udf("text").alias("bag")
    )


def _propagate_min_labels(nodes: DataFrame) -> DataFrame:
    """Return each node's shared ``buckets`` and the minimum ``family`` label across them."""
    entries = nodes.select("node", "family", explode("buckets").alias("bucket"))
    bucket_stats = entries.groupBy("bucket").agg(
        count("*").alias("nodes"), F.min("family").alias("least")
    )
    return (
        skew_safe_join(entries, bucket_stats.filter(col("nodes") > 1), ["bucket"])
        .groupBy("node")
        .agg(F.min("least").alias("family"), collect_list("bucket").alias("buckets"))
    )


def _assign_shards(nodes: DataFrame) -> DataFrame:
    """Hash-partition each ``group``, adding its shard count (``shards``) and each node's ``shard``."""
    shard_counts = nodes.groupBy("group").agg(ceil(F.sum("load")).alias("shards"))
    return skew_safe_join(nodes, shard_counts, ["group"]).withColumn(
        "shard", pmod(F.hash("node"), "shards")
    )


def _assign_remaining_tiles(linked: DataFrame) -> DataFrame:
    """Assign nodes to tiles covering every pair that shares a bucket but belongs to different components.

    A component larger than one block gets its own group, since its blocks need not be compared with each other.
    """
    size_flags = linked.groupBy("component").agg((F.sum("load") > 1).alias("is_large"))
    group = when(col("is_large"), xxhash64("component", "is_large")).otherwise(
        col("family")
    )
    nodes = materialize(
        _assign_shards(
            skew_safe_join(linked, size_flags, ["component"]).withColumn("group", group)
        ),
        "blocks",
    )
    entries = nodes.withColumn("bucket", explode("buckets"))
    bucket_groups = entries.groupBy("bucket", col("group").alias("other_group")).agg(
        F.max("shards").alias("other_shards"),
        F.min("component").alias("least"),
        F.max("component").alias("greatest"),
    )
    has_other_component = (col("least") != col("component")) | (
        col("greatest") != col("component")
    )
    comparisons = skew_safe_join(entries, bucket_groups, ["bucket"]).filter(
        has_other_component
    )
    comparisons = comparisons.select(
        "node", "component", "group", "shard", "other_group", "other_shards"
    ).distinct()
    block_pair = array(
        xxhash64("group", "shard"), xxhash64("other_group", "other_shard")
    )
    tile_assignments = comparisons.withColumn(
        "other_shard", explode_range(col("other_shards"))
    )
    return tile_assignments.select(
        "node", "component", xxhash64(sort_array(block_pair)).alias("tile")
    )


def _verify_candidates(
    tile_assignments: DataFrame, candidates: DataFrame, similarity: Similarity
) -> DataFrame:
    """Check exact similarity within each tile and return edges between the components to merge."""
    tiles = skew_safe_join(
        tile_assignments, candidates.select("node", "buckets", "bag"), ["node"]
    ).drop("node")
    return map_groups(
        tiles,
        "tile",
        "component binary, joined_to binary",
        _link_tiles,
        similarity.threshold,
    )


def _compute_sorted_shingles(
    texts: pa.Array, words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return shingle hashes, sorted within each text and including duplicates, and the per-text offsets."""
    hashes, offsets = hash_words(pc.utf8_lower(texts))
    lengths = np.diff(offsets)
    shingle_counts = np.where(lengths > 0, np.maximum(lengths - words + 1, 1), 0)
    padded = np.insert(hashes, np.repeat(offsets[1:], words - 1), 0)
    shingles = splitmix64(
        hash_ngrams(padded, words)[
            concat_ranges(lengths_to_offsets(lengths + words - 1)[:-1], shingle_counts)
        ]
    )
    offsets = lengths_to_offsets(shingle_counts)
    for start, stop in pairwise(offsets.tolist()):
        shingles[start:stop].sort()
    return shingles, offsets


def _compute_signatures(batches: Batches, similarity: Similarity) -> Batches:
    for batch in batches:
        shingles, offsets = _compute_sorted_shingles(
            batch["text"], similarity.shingle_words
        )
        run_offsets = find_run_offsets(shingles, offsets)
        signature_size = similarity.bands * similarity.rows
        signatures = bag_minhash(
            shingles[run_offsets[:-1]],
            np.diff(run_offsets),
            np.searchsorted(run_offsets, offsets),
            signature_size,
        )
        # Round to float32 because the low-order bits of a logarithm can differ between CPU architectures.
        components = (
            signatures.astype(np.float32).view(np.uint32)
            | np.arange(signature_size, dtype=np.uint64) << 32
        )
        buckets = (
            splitmix64(components)
            .reshape(-1, similarity.rows)
            .sum(axis=1)
            .view(np.int64)
        )
        nodes = [
            xxhash.xxh3_128_digest(shingles[start:stop])
            for start, stop in pairwise(offsets.tolist())
        ]
        yield pa.record_batch(
            {
                **{name: batch[name] for name in DOCUMENT_KEY_COLUMNS},
                "node": pa.array(nodes, pa.binary()),
                "shingles": np.diff(offsets),
                "buckets": to_list_array(
                    buckets, similarity.bands * np.arange(len(offsets))
                ),
            }
        )


def _bags_as_sets(texts: pa.Array, words: int) -> pa.Array:
    """Encode each shingle occurrence as a distinct element, so set intersection equals multiset intersection."""
    shingles, offsets = _compute_sorted_shingles(texts, words)
    occurrences = concat_ranges(0, np.diff(find_run_offsets(shingles, offsets)))
    return to_list_array(shingles.view(np.int64) + occurrences, offsets)


class _TileSets:
    """Dictionary-encoded sets for computing intersection sizes within a tile."""

    def __init__(self, lists: pa.ListArray):
        encoded = lists.flatten().dictionary_encode()
        self.sizes = lists.value_lengths().to_numpy()
        self._codes, self._offsets = encoded.indices.to_numpy().astype(
            np.intp
        ), lengths_to_offsets(self.sizes)
        self._is_marked = np.zeros(len(encoded.dictionary), bool)

    def overlaps(self, index: int, other_indices: np.ndarray) -> np.ndarray:
        codes = self._codes[self._offsets[index] : self._offsets[index + 1]]
        sizes = self.sizes[other_indices]
        self._is_marked[codes] = True
        intersection_sizes = list_sums(
            self._is_marked[
                self._codes[concat_ranges(self._offsets[other_indices], sizes)]
            ],
            lengths_to_offsets(sizes),
        )
        self._is_marked[codes] = False
        return intersection_sizes


def _link_tiles(batches: Batches, threshold: float) -> Batches:
    for batch in batches:
        components = batch["component"].unique().sort()
        old_labels = pc.index_in(batch["component"], components).to_numpy()
        new_labels = old_labels.copy()
        tile_offsets = find_run_offsets(batch["tile"].to_numpy()).tolist()
        for tile in map(slice, tile_offsets, tile_offsets[1:]):
            _merge_similar(
                new_labels[tile],
                _TileSets(batch["buckets"][tile]),
                _TileSets(batch["bag"][tile]),
                threshold,
            )
        changed = old_labels != new_labels
        yield pa.record_batch(
            {
                "component": components.take(old_labels[changed]),
                "joined_to": components.take(new_labels[changed]),
            }
        )


def _merge_similar(
    labels: np.ndarray, buckets: _TileSets, bags: _TileSets, threshold: float
) -> None:
    """Relabel connected nodes in place with their minimum label, skipping pairs that already share a label."""
    for node in range(len(labels) - 1):
        candidates = node + 1 + np.flatnonzero(labels[node + 1 :] != labels[node])
        if len(candidates):
            candidates = candidates[buckets.overlaps(node, candidates) > 0]
        if len(candidates):
            intersection_sizes = bags.overlaps(node, candidates)
            matches = candidates[
                intersection_sizes
                / (bags.sizes[node] + bags.sizes[candidates] - intersection_sizes)
                >= threshold
            ]
            if len(matches):
                labels_to_merge = labels[np.append(matches, node)]
                labels[np.isin(labels, labels_to_merge)] = labels_to_merge.min()
