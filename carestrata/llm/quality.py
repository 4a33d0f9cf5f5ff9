"""Document quality scoring that combines a text classifier with site-level priors.

A logistic regression model scores each document from its text features, and the scores are aggregated by path and host
over the whole corpus. Paths are modelled as nested within hosts, with the variance at each level estimated from those
aggregates (empirical Bayes, using nested ANOVA moment estimates). Each site's posterior is shrunk towards its parent
level, more strongly for sites with fewer documents, and replaces the corpus-wide prior in each document's odds.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    greatest,
    least,
    lit,
    struct,
    tanh,
    zeroifnull,
)

from carestrata.functions.text import as_column
from carestrata.llm.arrays import (
    list_sums,
    splitmix64,
    get_parent_indices,
    find_run_offsets,
)
from carestrata.llm.documents import (
    DOCUMENT_KEY_COLUMNS,
    join_results_as_struct,
    select_keyed_texts,
    sample_labels,
    unique_column_name,
)
from carestrata.llm.logistic import fit_logistic
from carestrata.llm.tasks import Batches, map_partitions
from carestrata.llm.words import Words, hash_ngrams
from carestrata.operators.dedup import deduplicate_by_key
from carestrata.operators.joins import skew_safe_join
from carestrata.workspace import materialize, materialize_with_cleanup

MAX_EXAMPLES = 50_000

# Clip site priors to [MIN_PRIOR, 1 - MIN_PRIOR] so strong document-level evidence can always outweigh them.
MIN_PRIOR = 0.02

# Feature name -> regex. Each feature is the fraction of words that match its pattern.
_WORD_SHAPE_PATTERNS = {
    "shouted": r"\p{Lu}{2}",
    "capitalized": r"^\p{Lu}",
    "without_letters": r"^\PL+$",
    "with_digits": r"\pN",
    "with_symbols": r"[^\pL\pM\pN.,;:'’\-]|[^\pL\pM\pN]{2}",
    "sentence_ends": r"[.?!]$",
    "short": r"^.{1,3}$",
}
_FEATURE_NAMES = (
    *_WORD_SHAPE_PATTERNS,
    "word_length",
    "stutters",
    "distinct_words",
    "distinct_triples",
    "log_words",
    "log_lines",
)
_KNOT_QUANTILES = (0.05, 0.5, 0.95)


@dataclass(frozen=True)
class SiteVariance:
    """Mean classifier score and its variance components: between hosts, between a host's paths, and within a path."""

    mean: float
    hosts: float
    paths: float
    documents: float

    def precision(self, count: Column) -> Column:
        """Return the precision (inverse variance) of a path's mean score as an estimate of its host's mean."""
        return count / (count * self.paths + self.documents)

    def pull(self, count: Column, total: Column) -> Column:
        """Return the precision-weighted deviation of a path's mean from the corpus mean."""
        return (total - count * self.mean) / (count * self.paths + self.documents)

    def host_posterior(self, precision: Column, weighted_deviation: Column) -> Column:
        return self.mean + self.hosts * weighted_deviation / (
            1 + self.hosts * precision
        )

    def path_posterior(self, count: Column, total: Column, host: Column) -> Column:
        return (self.paths * total + self.documents * host) / (
            self.paths * count + self.documents
        )


def classify_quality(
    docs: DataFrame,
    labels: DataFrame,
    host: Column | str = "source",
    path: Column | str = "lang",
    threshold: float = 0.5,
    max_examples: int = MAX_EXAMPLES,
) -> DataFrame:
    """Add ``quality`` (the probability that a document is high quality) and ``keep`` (``quality >= threshold``).

    The classifier is trained on up to ``max_examples`` documents labelled in ``labels`` (``doc_id``, ``quality``).
    ``host`` and ``path`` identify a document's site and default to its source and its language within that source.
    For crawled pages, see ``url_filter.parse_host_and_path``. Null is treated as a regular host or path value.

    Also adds ``text_quality``, the raw classifier score, and ``host_quality`` and ``path_quality``, the site's
    leave-one-out posteriors. Texts without words get quality 0 and are excluded from site statistics. If there are no
    labels, all other texts get 0.5. Duplicate rows each count towards their site's statistics.
    """
    text_scores = materialize_with_cleanup(
        docs.sparkSession,
        "text-quality",
        lambda: _score_texts(docs, labels, max_examples),
    )
    score_col, site_col, host_key, path_key = (
        unique_column_name(docs, name)
        for name in ("own", "site", "host_key", "path_key")
    )
    keyed_docs = docs.withColumns(
        {
            host_key: as_column(host).cast("string"),
            path_key: as_column(path).cast("string"),
        }
    )
    scored_docs = join_results_as_struct(keyed_docs, text_scores, score_col)
    score = col(score_col)["verdict"]

    site_stats, site_variance = _aggregate_site_scores(
        scored_docs.select(host_key, path_key, score).toDF("host", "path", "verdict")
    )
    site_stats = site_stats.select(
        col("host").alias(host_key),
        col("path").alias(path_key),
        struct("*").alias(site_col),
    )
    count, total, precision, weighted_deviation = (
        zeroifnull(f"{site_col}.{name}")
        for name in ("count", "total", "precision", "pull")
    )
    loo_count = count - score.isNotNull().cast("int")
    loo_total = total - zeroifnull(score)
    host_quality = site_variance.host_posterior(
        precision - site_variance.precision(count) + site_variance.precision(loo_count),
        weighted_deviation
        - site_variance.pull(count, total)
        + site_variance.pull(loo_count, loo_total),
    )
    path_quality = site_variance.path_posterior(loo_count, loo_total, host_quality)

    odds_ratio = _clipped_odds(path_quality) / _clipped_odds(lit(site_variance.mean))
    quality = zeroifnull(
        F.round(score * odds_ratio / (score * odds_ratio + 1 - score), 12)
    )
    output_columns = {
        "text_quality": zeroifnull(score),
        "host_quality": host_quality,
        "path_quality": path_quality,
        "quality": quality,
        "keep": quality >= threshold,
    }
    enriched_docs = skew_safe_join(
        scored_docs, site_stats, [host_key, path_key], "left", nulls_match=True
    )
    return enriched_docs.withColumns(output_columns).drop(
        score_col, site_col, host_key, path_key
    )


def _clipped_odds(prior: Column) -> Column:
    clipped = least(greatest(prior, lit(MIN_PRIOR)), lit(1 - MIN_PRIOR))
    return clipped / (1 - clipped)


def _score_texts(docs: DataFrame, labels: DataFrame, max_examples: int) -> DataFrame:
    """Train the classifier and return its score (``verdict``) for each document with at least one word."""
    schema = ", ".join(
        ["doc bigint", "variant bigint", *(f"{name} double" for name in _FEATURE_NAMES)]
    )
    features = materialize(
        deduplicate_by_key(
            map_partitions(select_keyed_texts(docs), schema, _extract_features),
            DOCUMENT_KEY_COLUMNS,
        ),
        "text-statistics",
    )
    labelled = features.join(
        broadcast(sample_labels(labels, "quality", max_examples)), "doc"
    )
    log_odds = _fit_classifier(
        labelled.orderBy(*DOCUMENT_KEY_COLUMNS).limit(max_examples).toArrow()
    )
    return features.select(
        *DOCUMENT_KEY_COLUMNS, (0.5 + 0.5 * tanh(log_odds / 2)).alias("verdict")
    )


def _fit_classifier(examples: pa.Table) -> Column:
    """Fit the classifier and return the log odds of high quality as a sum of per-feature piecewise linear functions."""
    if not len(examples):
        return lit(0.0)
    terms = [lit(1.0)]
    features = [np.ones(len(examples))]
    for name in _FEATURE_NAMES:
        values = examples[name].to_numpy()
        low, median, high = np.quantile(values, _KNOT_QUANTILES).tolist()
        for knot, direction in ((low, -1), (median, -1), (median, 1), (high, 1)):
            slope = direction / max(float(values.std()), 0.01)
            terms.append(greatest((col(name) - knot) * slope, lit(0.0)))
            features.append(np.maximum((values - knot) * slope, 0.0))
    weights = fit_logistic(
        np.column_stack(features),
        examples["label"].to_numpy(),
        np.zeros(len(terms)),
        penalty=1.0,
    )
    return sum(weight * term for weight, term in zip(weights.tolist(), terms))


def _aggregate_site_scores(scores: DataFrame) -> tuple[DataFrame, SiteVariance]:
    """Return score statistics per (host, path) and the estimated variance components.

    Each row has the path's score ``count`` and ``total``, and its host's ``precision`` and ``pull``
    (precision-weighted deviation).
    """
    sums = (
        scores.dropna(subset="verdict")
        .groupBy("host", "path")
        .agg(F.count("*").cast("double"), F.sum("verdict"), F.sum(col("verdict") ** 2))
    )
    path_stats = materialize(
        sums.toDF("host", "path", "count", "total", "squares"), "path-verdicts"
    )
    site_variance = _estimate_variance_components(path_stats)
    count, total = col("count"), col("total")
    host_stats = path_stats.groupBy("host").agg(
        F.sum(site_variance.precision(count)).alias("precision"),
        F.sum(site_variance.pull(count, total)).alias("pull"),
    )
    return (
        materialize(
            skew_safe_join(path_stats, host_stats, ["host"], nulls_match=True), "sites"
        ),
        site_variance,
    )


def _estimate_variance_components(path_stats: DataFrame) -> SiteVariance:
    """Compute Henderson's moment estimates for an unbalanced two-level nested design, clipped to be non-negative."""
    count, total = col("count"), col("total")
    host_stats = path_stats.groupBy("host").agg(
        F.sum(count).alias("count"),
        F.sum(total).alias("total"),
        F.sum("squares").alias("squares"),
        F.count("*").alias("paths"),
        F.sum(total**2 / count).alias("path_squares"),
        F.sum(count**2).alias("path_sizes"),
    )
    sums = host_stats.agg(
        F.count("*").alias("hosts"),
        F.sum(count).alias("documents"),
        *(
            F.sum(name).alias(name)
            for name in ("total", "squares", "paths", "path_squares", "path_sizes")
        ),
        F.sum(total**2 / count).alias("host_squares"),
        F.sum(count**2).alias("host_sizes"),
        F.sum(col("path_sizes") / count).alias("nested_sizes"),
    ).first()
    if not sums.hosts:
        return SiteVariance(0.5, 0.0, 0.0, 1.0)

    def estimate_variance(sum_of_squares: float, weight: float) -> float:
        return max(sum_of_squares / weight, 0.0) if weight > 0.5 else 0.0

    num_docs = sums.documents
    within_path = max(
        estimate_variance(sums.squares - sums.path_squares, num_docs - sums.paths), 1e-4
    )
    expected_noise = (sums.paths - sums.hosts) * within_path
    between_paths = estimate_variance(
        sums.path_squares - sums.host_squares - expected_noise,
        num_docs - sums.nested_sizes,
    )
    expected_noise = (sums.hosts - 1) * within_path + (
        sums.nested_sizes - sums.path_sizes / num_docs
    ) * between_paths
    between_hosts = estimate_variance(
        sums.host_squares - sums.total**2 / num_docs - expected_noise,
        num_docs - sums.host_sizes / num_docs,
    )
    return SiteVariance(
        sums.total / num_docs, between_hosts, between_paths, within_path
    )


def _count_distinct_ngrams(words: Words, n: int) -> np.ndarray:
    """Count the distinct word n-grams in each text, padding the end so that every word starts an n-gram."""
    pad_positions = np.repeat(words.offsets[1:], n - 1)
    hashes = hash_ngrams(
        np.insert(splitmix64(words.codes.astype(np.uint64)), pad_positions, 0), n
    )
    text_indices = get_parent_indices(words.offsets)
    index_bits = math.ceil(math.log2(len(words.offsets)))
    hashes = hashes[np.arange(len(text_indices)) + text_indices * (n - 1)]
    keys = np.sort(
        text_indices.view(np.uint64) << (64 - index_bits) | hashes >> index_bits
    )
    return np.diff(np.searchsorted(find_run_offsets(keys), words.offsets))


def _extract_features(batches: Batches) -> Batches:
    for batch in batches:
        words = Words.of(batch["text"])
        vocab_features = {
            name: pc.match_substring_regex(words.vocabulary, pattern)
            for name, pattern in _WORD_SHAPE_PATTERNS.items()
        }
        vocab_features["word_length"] = pc.min_element_wise(
            pc.utf8_length(words.vocabulary), 30
        )
        counts = {
            name: list_sums(
                values.to_numpy(zero_copy_only=False)[words.codes], words.offsets
            )
            for name, values in vocab_features.items()
        }
        run_counts = np.diff(
            np.searchsorted(find_run_offsets(words.codes, words.offsets), words.offsets)
        )
        counts["stutters"] = words.lengths - run_counts
        counts["distinct_words"], counts["distinct_triples"] = (
            _count_distinct_ngrams(words, n) for n in (1, 3)
        )
        features = {
            **{name: batch[name] for name in DOCUMENT_KEY_COLUMNS},
            **{
                name: count / np.maximum(words.lengths, 1)
                for name, count in counts.items()
            },
            "log_words": np.log1p(words.lengths),
            "log_lines": np.log1p(pc.count_substring(batch["text"], "\n").to_numpy()),
        }
        yield pa.record_batch(features).filter(pa.array(words.lengths > 0))
