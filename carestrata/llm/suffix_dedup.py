"""Exact substring deduplication: remove long passages that repeat in a corpus, using suffix arrays.

A suffix array of the whole corpus would take eight times its size. However, only suffixes that share their first
``length`` bytes must be sorted together, so Spark partitions them into independent buckets:

1. Each suffix is bucketed by its minimizer, the q-gram with the smallest fingerprint within those bytes.
   Consecutive suffixes usually share a minimizer and are shuffled together as one *segment* of text.
2. A non-periodic segment that is alone in its bucket needs no further work, which rules out most text. Identical
   segments are deduplicated and processed once.
3. Tasks sort the suffixes of whole buckets by bucket-pointer refinement and compare adjacent entries.
4. An oversized bucket, such as one for a passage that many documents quote, is repartitioned by longer q-grams.
   At the last level the q-gram is the whole substring, so no bucket remains oversized.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    lit,
    make_valid_utf8,
    sort_array,
    struct,
)

from carestrata.llm.arrays import (
    from_list_array,
    lengths_to_offsets,
    get_parent_indices,
    slice_by_weight,
    concat_ranges,
    find_run_offsets,
    get_string_buffers,
)
from carestrata.llm.documents import (
    DOCUMENT_KEY_COLUMNS,
    join_results_as_struct,
    document_key,
    unique_column_name,
    expand_struct,
)
from carestrata.llm.suffix_array import find_repeated_starts
from carestrata.llm.tasks import Batches, make_batch_udf, map_groups, map_partitions
from carestrata.operators.dedup import deduplicate_by_key
from carestrata.operators.joins import skew_safe_join
from carestrata.workspace import (
    materialize,
    materialize_with_metric,
    materialize_with_cleanup,
)

# A bucket is oversized (``is_crowded``) if its distinct segments total more than this many bytes.
BUCKET_BYTES = 1 << 16
MAX_LENGTH = 100_000

_BLOCK_BYTES = 1 << 16
_STARTS_PER_SCAN = 1 << 16
_RADIX = 0x9E3779B97F4A7C15

# A segment's 128-bit digest. It serves as the document key when an oversized bucket's segments are reprocessed.
_DIGEST_COLUMNS = ("digest_high", "digest_low")
# A run is a range of consecutive positions in a text: ``start`` is the first position and ``starts`` is the count.
_RUN_SCHEMA = "doc bigint, variant bigint, start int, starts int"
_RESULT_TYPE = "struct<kept_bytes: binary, removed_spans: array<struct<start: bigint, end: bigint>>>"


def remove_repeated_substrings(docs: DataFrame, length: int = 400) -> DataFrame:
    """Remove every byte covered by a ``length``-byte substring that occurs more than once.

    Texts are compared as UTF-8. Occurrences may overlap and may be in the same or different documents, but never
    span a document boundary. All occurrences are removed, including the first, so a duplicate row loses its whole
    text. Null texts are treated as empty, and texts shorter than ``length`` are unchanged.

    Adds ``n_bytes`` (the input size), ``removed_spans`` (the ``start`` and exclusive ``end`` of each maximal removed
    span) and ``kept_bytes``. ``text`` becomes the decoded kept bytes, with U+FFFD for a partially removed character.
    """
    if not 1 <= length <= MAX_LENGTH:
        raise ValueError(f"The length must be from 1 to {MAX_LENGTH}")
    spark = docs.sparkSession
    content = coalesce(col("text").cast("string"), lit("")).cast("binary")
    gram_lengths = sorted({length - length // 2, length - length // 32, length})

    def find_runs_by_document() -> DataFrame:
        runs = _find_repeated_runs(
            docs.select(*document_key(), content.alias("content")), length, gram_lengths
        )
        return runs.groupBy(*DOCUMENT_KEY_COLUMNS).agg(
            sort_array(collect_set(struct("start", "starts"))).alias("runs")
        )

    repeats_column = unique_column_name(docs, "found")
    docs_with_runs = join_results_as_struct(
        docs,
        materialize_with_cleanup(spark, "repeats", find_runs_by_document),
        repeats_column,
    )
    runs = col(repeats_column)["runs"]
    result_struct = make_batch_udf(spark, _RESULT_TYPE, _remove_runs, length)(
        content, runs["start"], runs["starts"]
    )
    result = expand_struct(
        docs_with_runs.withColumn("n_bytes", F.length(content).cast("bigint")),
        result_struct,
    ).drop(repeats_column)
    return result.withColumn("text", make_valid_utf8(col("kept_bytes").cast("string")))


def _find_repeated_runs(
    texts: DataFrame, length: int, gram_lengths: Sequence[int]
) -> DataFrame:
    """Find runs of positions where a repeated substring starts. ``texts`` has a document key and ``content``."""
    gram_length, *remaining_gram_lengths = gram_lengths
    segments = materialize_with_cleanup(
        texts.sparkSession,
        "segments",
        lambda: _find_candidate_segments(texts, length, gram_length),
    )
    distinct_segments = segments.groupBy("bucket", *_DIGEST_COLUMNS).agg(
        count("*").alias("copies"),
        F.min(struct(*DOCUMENT_KEY_COLUMNS, "start", "starts")).alias("first"),
    )
    distinct_segments = materialize(
        distinct_segments.select("bucket", *_DIGEST_COLUMNS, "copies", "first.*"),
        "distinct-segments",
    )
    is_oversized = (F.sum(col("starts") + length) > BUCKET_BYTES) & lit(
        bool(remaining_gram_lengths)
    )
    oversized_buckets = (
        distinct_segments.groupBy("bucket")
        .agg(is_oversized.alias("is_crowded"))
        .filter("is_crowded")
    )
    segments_by_document = (
        skew_safe_join(distinct_segments, oversized_buckets, ["bucket"], "left")
        .groupBy(*DOCUMENT_KEY_COLUMNS)
        .agg(
            collect_list(
                struct(
                    "bucket",
                    *_DIGEST_COLUMNS,
                    "copies",
                    "is_crowded",
                    "starts",
                    "start",
                )
            ).alias("wanted")
        )
    )
    schema = "bucket bigint, doc bigint, variant bigint, copies bigint, is_crowded boolean, starts int, content binary"
    source_texts = deduplicate_by_key(
        skew_safe_join(texts, segments_by_document, DOCUMENT_KEY_COLUMNS),
        DOCUMENT_KEY_COLUMNS,
    )
    contents = map_partitions(source_texts, schema, _extract_segments, length)
    contents, rebucket_count = materialize_with_metric(
        contents, "segment-contents", count("is_crowded")
    )

    segments_to_sort = contents.filter(col("is_crowded").isNull()).drop("is_crowded")
    runs = map_groups(segments_to_sort, "bucket", _RUN_SCHEMA, _sort_buckets, length)
    if rebucket_count:
        segments_to_rebucket = contents.filter("is_crowded")
        duplicate_runs = segments_to_rebucket.filter(col("copies") > 1).select(
            *DOCUMENT_KEY_COLUMNS, lit(0), "starts"
        )
        runs = runs.union(
            _merge_adjacent_runs(
                _find_repeated_runs(
                    segments_to_rebucket.select(*DOCUMENT_KEY_COLUMNS, "content"),
                    length,
                    remaining_gram_lengths,
                ).union(duplicate_runs)
            )
        )
    segment_runs = materialize(
        runs.toDF(*_DIGEST_COLUMNS, "offset", "starts"), "repeated-runs"
    )
    text_runs = skew_safe_join(segments.drop("starts"), segment_runs, _DIGEST_COLUMNS)
    return text_runs.select(
        *DOCUMENT_KEY_COLUMNS, (col("start") + col("offset")).alias("start"), "starts"
    )


def _merge_adjacent_runs(runs: DataFrame) -> DataFrame:
    """Merge each segment's adjacent or overlapping runs before they are joined to all its occurrences."""
    window = Window.partitionBy(*DOCUMENT_KEY_COLUMNS).orderBy("start")
    end = col("start") + col("starts")
    has_gap = col("start") > F.max(end).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    numbered_runs = runs.withColumn("is_apart", has_gap).withColumn(
        "number", count_if("is_apart").over(window)
    )
    aggregations = F.min("start").alias("start"), (F.max(end) - F.min("start")).alias(
        "starts"
    )
    return (
        numbered_runs.groupBy(*DOCUMENT_KEY_COLUMNS, "number")
        .agg(*aggregations)
        .drop("number")
    )


def _find_candidate_segments(
    texts: DataFrame, length: int, gram_length: int
) -> DataFrame:
    """Return the segments whose bucket may contain a repeated substring."""
    schema = f"{_RUN_SCHEMA}, bucket bigint, digest_high bigint, digest_low bigint, is_periodic boolean"
    segments = materialize(
        map_partitions(texts, schema, _split_into_segments, length, gram_length),
        "all-segments",
    )
    occurrences = count("*") + count_if("is_periodic")
    candidate_buckets = (
        segments.groupBy("bucket")
        .agg(occurrences.alias("occurrences"))
        .filter(col("occurrences") > 1)
    )
    return skew_safe_join(
        segments.drop("is_periodic"), candidate_buckets, ["bucket"], "left_semi"
    )


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values


def _bucket_runs(
    data: np.ndarray, offsets: np.ndarray, length: int, gram_length: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Yield the text indices, start positions, lengths and buckets of runs of suffixes that share a bucket."""
    chunk_size = _STARTS_PER_SCAN + length - 1
    powers, inverses = (
        np.cumprod(np.full(chunk_size, radix, np.uint64))
        for radix in (_RADIX, pow(_RADIX, -1, 2**64))
    )
    text_edges = np.concatenate([offsets, offsets - length + 1])
    for base in range(0, len(data) - length + 1, _STARTS_PER_SCAN):
        chunk = data[base : base + chunk_size]
        prefix_sums = np.cumulative_sum(
            chunk * powers[: len(chunk)], include_initial=True
        )
        fingerprints = (
            prefix_sums[gram_length:] - prefix_sums[:-gram_length]
        ) * inverses[: len(prefix_sums) - gram_length]
        buckets = _sliding_minimum(fingerprints, length - gram_length + 1)
        run_offsets = find_run_offsets(
            buckets, (text_edges - base).clip(0, len(buckets))
        )
        # Split long runs, because the bucket never changes in periodic text.
        split_counts = -(-np.diff(run_offsets) // length)
        starts = np.repeat(run_offsets[:-1], split_counts) + length * concat_ranges(
            0, split_counts
        )
        text_indices = np.searchsorted(offsets, base + starts, "right") - 1
        in_bounds = base + starts + length <= offsets[text_indices + 1]
        yield text_indices[in_bounds], base + starts[in_bounds], np.diff(
            starts, append=len(buckets)
        )[in_bounds], buckets[starts[in_bounds]]


def _split_into_segments(batches: Batches, length: int, gram_length: int) -> Batches:
    for batch in batches:
        data, offsets = get_string_buffers(batch["content"])
        content = data.tobytes()
        for text_indices, run_starts, run_lengths, buckets in _bucket_runs(
            data, offsets, length, gram_length
        ):
            digests, is_periodic = [], []
            for start, run_length in zip(run_starts.tolist(), run_lengths.tolist()):
                segment = content[start : start + run_length + length - 1]
                digests.append(xxhash.xxh3_128_digest(segment))
                # If two of a segment's substrings are equal, the overlap of all its substrings occurs in it twice.
                overlap = segment[run_length - 1 : length]
                is_periodic.append(segment.find(overlap, run_length) >= 0)
            digests = np.frombuffer(b"".join(digests), "<i8")
            yield pa.record_batch(
                {
                    **{
                        name: batch[name].take(text_indices)
                        for name in DOCUMENT_KEY_COLUMNS
                    },
                    "start": (run_starts - offsets[text_indices]).astype(np.int32),
                    "starts": run_lengths.astype(np.int32),
                    "bucket": buckets.view(np.int64),
                    "digest_high": digests[0::2],
                    "digest_low": digests[1::2],
                    "is_periodic": pa.array(is_periodic, pa.bool_()),
                }
            )


def _extract_segments(batches: Batches, length: int) -> Batches:
    """Yield the segments listed in each text's ``wanted`` column with their bytes, keyed by digest."""
    for batch in batches:
        data, offsets = get_string_buffers(batch["content"])
        content, segments = data.tobytes(), pa.RecordBatch.from_struct_array(
            batch["wanted"].flatten()
        )
        starts = (
            offsets[batch["wanted"].value_parent_indices().to_numpy()]
            + segments["start"].to_numpy()
        )
        sizes = segments["starts"].to_numpy() + length - 1
        metadata = segments.drop_columns("start").rename_columns(
            dict(zip(_DIGEST_COLUMNS, DOCUMENT_KEY_COLUMNS))
        )
        for chunk in slice_by_weight(sizes, 1 << 21):
            segment_bytes = [
                content[start : start + size]
                for start, size in zip(starts[chunk], sizes[chunk])
            ]
            yield metadata[chunk].append_column(
                "content", pa.array(segment_bytes, pa.binary())
            )


def _sort_buckets(batches: Batches, length: int) -> Batches:
    for batch in batches:
        data, offsets = get_string_buffers(batch["content"])
        run_lengths = batch["starts"].to_numpy()
        is_duplicate = batch["copies"].to_numpy() > 1
        is_start, is_repeated = np.zeros((2, len(data)), bool)
        is_start[concat_ranges(offsets[:-1], run_lengths)] = True
        is_repeated[
            concat_ranges(offsets[:-1][is_duplicate], run_lengths[is_duplicate])
        ] = True
        bucket_offsets = offsets[find_run_offsets(batch["bucket"].to_numpy())]
        for buckets in slice_by_weight(np.diff(bucket_offsets), _BLOCK_BYTES):
            block = slice(bucket_offsets[buckets.start], bucket_offsets[buckets.stop])
            is_repeated[block] |= find_repeated_starts(
                data[block], is_start[block], length
            )

        run_offsets = find_run_offsets(is_repeated, offsets)
        repeated_runs = np.flatnonzero(is_repeated[run_offsets[:-1]])
        segment_indices = (
            np.searchsorted(offsets, run_offsets[repeated_runs], "right") - 1
        )
        yield pa.record_batch(
            {
                **{
                    name: batch[name].take(segment_indices)
                    for name in DOCUMENT_KEY_COLUMNS
                },
                "start": (run_offsets[repeated_runs] - offsets[segment_indices]).astype(
                    np.int32
                ),
                "starts": np.diff(run_offsets)[repeated_runs].astype(np.int32),
            }
        )


def _remove_runs(
    contents: pa.Array, run_starts: pa.Array, run_lengths: pa.Array, length: int
) -> pa.Array:
    """Remove the substrings that start in each text's sorted runs, and return the kept bytes and removed spans."""
    data, offsets = get_string_buffers(contents)
    starts, run_offsets = from_list_array(run_starts)
    text_indices = get_parent_indices(run_offsets)
    starts = offsets[text_indices] + starts
    ends = np.maximum.accumulate(starts + from_list_array(run_lengths)[0] + length - 1)
    group_offsets = find_run_offsets(
        text_indices, 1 + np.flatnonzero(starts[1:] > ends[:-1])
    )
    spans = np.column_stack([starts[group_offsets[:-1]], ends[group_offsets[1:] - 1]])
    text_indices = text_indices[group_offsets[:-1]]

    interval_lengths = np.diff(spans.ravel(), prepend=0, append=len(data))
    kept_bytes = data[
        np.repeat(np.arange(len(interval_lengths)) % 2 == 0, interval_lengths)
    ]
    starts, ends = spans.T - offsets[text_indices]
    span_offsets = np.searchsorted(text_indices, np.arange(len(offsets))).astype(
        np.int32
    )
    kept_offsets = (offsets - lengths_to_offsets(ends - starts)[span_offsets]).astype(
        np.int32
    )
    fields = [
        pa.Array.from_buffers(
            pa.binary(),
            len(contents),
            [None, pa.py_buffer(kept_offsets), pa.py_buffer(kept_bytes)],
        ),
        pa.ListArray.from_arrays(
            span_offsets, pa.StructArray.from_arrays([starts, ends], ["start", "end"])
        ),
    ]
    return pa.StructArray.from_arrays(fields, ["kept_bytes", "removed_spans"])
