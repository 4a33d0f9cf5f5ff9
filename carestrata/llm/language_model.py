"""Train a language model on a corpus and score whole documents by log probability.

Texts are ASCII-lowercased and tokenized into words, followed by one end-of-sequence (EOS) token. A gated recurrent
network predicts each token's *unit* (output ID) from all preceding tokens. The most frequent words have dedicated
units. All other words are bucketed by prefix and split their unit's probability in proportion to their corpus counts,
so the vocabulary is open and grows with the data while the network size stays fixed.

Spark counts the tokens and joins the rare ones with their counts. The network is trained on every training document
using federated averaging: each task trains a replica on its partition, and Spark averages the weights.
"""

import math
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    floor,
    left,
    lit,
    log10,
    log2,
    octet_length,
    pmod,
    when,
    zeroifnull,
)

from carestrata.llm.arrays import (
    from_list_array,
    list_sums,
    lengths_to_offsets,
    to_list_array,
)
from carestrata.llm.documents import (
    DOCUMENT_KEY_COLUMNS,
    select_keyed_texts,
    valid_utf8_text,
    join_results,
)
from carestrata.llm.recurrent import EOS_ID, Network, Shape, Trainer
from carestrata.llm.tasks import (
    Batches,
    coalesce_batches,
    map_partitions,
    sum_partitions,
)
from carestrata.llm.words import Words, lookup_indices, hash_words
from carestrata.operators.dedup import deduplicate_by_key
from carestrata.operators.joins import skew_safe_join
from carestrata.workspace import materialize, materialize_with_cleanup

# Additive smoothing constant, which is also the pseudocount of an unseen token.
SMOOTHING = 0.5

# Limits on the number and byte length of frequent words whose counts are broadcast. All other counts are joined.
COMMON_WORDS = 1 << 19
MAX_COMMON_WORD_BYTES = 64

# One learning rate per fold of documents. After each fold, the replicas are averaged and the rate decays.
LEARNING_RATES = (0.02, 0.015, 0.01, 0.005)

_END_TOKEN = ""
_RARE_PREFIX_UNIT = EOS_ID + 1
_PREFIX_LENGTH = 2
_UNITS_LEARNED_AT_ONCE = 1 << 21
_BYTES_SCORED_AT_ONCE = 48 << 20


@dataclass(frozen=True)
class Lexicon:
    """Word-to-unit mapping. Unit order: EOS, rare prefixes, the top ``own_units`` words, the prefixes in ``openings``.

    ``masses`` holds the total smoothed word count of each unit. Prefix units include one unseen word.
    """

    common_words: pa.Array
    common_counts: np.ndarray
    own_units: int
    openings: pa.Array
    masses: np.ndarray

    def read(self, texts: pa.Array) -> tuple[Words, pa.ListArray]:
        """Tokenize the texts and return their words and EOS-terminated unit IDs."""
        words = Words.of(pc.ascii_lower(texts))
        ranks = lookup_indices(self.common_words[: self.own_units], words.vocabulary)
        prefix_indices = lookup_indices(
            self.openings, pc.utf8_slice_codeunits(words.vocabulary, 0, _PREFIX_LENGTH)
        )
        prefix_units = np.where(
            prefix_indices >= 0, self.own_units + prefix_indices, -1
        )
        units = _RARE_PREFIX_UNIT + 1 + np.where(ranks >= 0, ranks, prefix_units)
        units_with_eos = np.insert(
            units.astype(np.int16)[words.codes], words.offsets[1:], EOS_ID
        )
        return words, to_list_array(
            units_with_eos, lengths_to_offsets(words.lengths + 1)
        )

    def ranks(self, words: pa.Array) -> np.ndarray:
        """Return each word's frequency rank, or -1 if it is rare or its hash slot collides with a more frequent word."""
        ranks = self._slots[hash_words(words)[0] % len(self._slots)]
        is_match = pc.equal(
            self.common_words.take(pa.array(ranks, mask=ranks < 0)), words
        ).fill_null(False)
        return np.where(is_match.to_numpy(zero_copy_only=False), ranks, -1)

    @cached_property
    def _slots(self) -> np.ndarray:
        slots = np.full(16 * len(self.common_words) + 1, -1, np.int32)
        slots[hash_words(self.common_words)[0][::-1] % len(slots)] = np.arange(
            len(self.common_words)
        )[::-1]
        return slots


@dataclass(frozen=True)
class LanguageModel:
    """A trained model. ``counts`` materializes each training ``token`` and its ``count``; EOS is the empty token."""

    counts: DataFrame
    tokens: int
    distinct_tokens: int
    documents: int
    lexicon: Lexicon
    shape: Shape
    weights: np.ndarray


def train_language_model(
    docs: DataFrame, hidden: int = 16, units: int = 1024, classes: int = 32
) -> LanguageModel:
    """Train for one epoch on all documents, including duplicate rows. A null text contributes only an EOS token."""
    if not 4 <= units < 2**15:
        raise ValueError("A network must have from 4 to 32,767 units")
    texts = docs.select(
        valid_utf8_text().alias("text"),
        pmod(F.hash("doc_id", "text"), len(LEARNING_RATES)).alias("fold"),
    )
    partial_counts = map_partitions(
        texts.select("text"), "token string, count bigint", _count_tokens
    )
    counts = materialize(
        partial_counts.groupBy("token").agg(F.sum("count").alias("count")),
        "token-counts",
    )
    is_eos = col("token") == _END_TOKEN
    totals = counts.agg(
        F.sum("count"), count("*"), F.sum(when(is_eos, col("count")))
    ).first()
    n_tokens, n_distinct_tokens, n_documents = (total or 0 for total in totals)
    word_mass = (
        n_tokens - n_documents + SMOOTHING * (n_distinct_tokens - bool(n_documents))
    )
    lexicon = _build_lexicon(counts.filter(~is_eos), word_mass, n_documents, units)
    shape = Shape.binned(hidden, lexicon.masses, classes)

    broadcast_lexicon = docs.sparkSession.sparkContext.broadcast(lexicon)
    weights = Network.untrained(shape, lexicon.masses).weights
    for fold, rate in enumerate(LEARNING_RATES):
        fold_texts = texts.filter(col("fold") == fold).select("text")
        sums = sum_partitions(
            fold_texts,
            shape.size + 1,
            _train_partition,
            broadcast_lexicon,
            shape,
            weights,
            rate,
        )
        if sums[-1]:
            weights = (sums[:-1] / sums[-1]).astype(np.float32)
    return LanguageModel(
        counts, n_tokens, n_distinct_tokens, n_documents, lexicon, shape, weights
    )


def score_documents(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``score``, the log10 probability of each full text. The hidden state is never reset within a document.

    Also adds ``n_tokens``, ``n_known`` (tokens seen in training) and ``base_score``, the log10 probability under the
    smoothed unigram model. An empty or null text has a single token, EOS. For a model trained on no documents,
    every token is unknown.
    """
    spark = docs.sparkSession

    def compute_scores() -> DataFrame:
        schema = (
            "doc bigint, variant bigint, n_tokens bigint, n_known bigint, log_counts double, "
            "rare_words array<string>, log_unit_shares double"
        )
        broadcast_lexicon = spark.sparkContext.broadcast(model.lexicon)
        scored = map_partitions(
            select_keyed_texts(docs),
            schema,
            _score_units,
            broadcast_lexicon,
            model.shape,
            model.weights,
        )
        scored = materialize(
            deduplicate_by_key(scored, DOCUMENT_KEY_COLUMNS), "unit-scores"
        )
        rare_word_stats = (
            skew_safe_join(
                scored.select(
                    *DOCUMENT_KEY_COLUMNS, explode("rare_words").alias("token")
                ),
                model.counts,
                ["token"],
                "left",
            )
            .groupBy(*DOCUMENT_KEY_COLUMNS)
            .agg(
                count("count").alias("rare_known"),
                F.sum(log10(zeroifnull("count") + SMOOTHING)).alias("rare_log_counts"),
            )
        )
        log_counts = (
            col("log_counts")
            + zeroifnull("rare_log_counts")
            + math.log10(model.documents + SMOOTHING)
        )
        log_total = math.log10(model.tokens + SMOOTHING * (model.distinct_tokens + 1))
        return scored.join(rare_word_stats, list(DOCUMENT_KEY_COLUMNS), "left").select(
            *DOCUMENT_KEY_COLUMNS,
            "n_tokens",
            (
                col("n_known") + zeroifnull("rare_known") + int(model.documents > 0)
            ).alias("n_known"),
            (log_counts - col("n_tokens") * log_total).alias("base_score"),
            (log_counts + col("log_unit_shares")).alias("score"),
        )

    return join_results(
        docs, materialize_with_cleanup(spark, "document-scores", compute_scores)
    )


def _build_lexicon(
    counts: DataFrame, word_mass: float, documents: int, units: int
) -> Lexicon:
    frequent_tokens = _get_most_frequent_tokens(
        counts.filter(octet_length("token") <= MAX_COMMON_WORD_BYTES)
    )
    words = frequent_tokens["token"].combine_chunks()
    word_counts = frequent_tokens["count"].to_numpy()
    n_word_units = min(len(words), units * 3 // 4 - 2)
    prefixes = (
        counts.filter(~col("token").isin(words[:n_word_units].to_pylist()))
        .groupBy(left("token", lit(_PREFIX_LENGTH)).alias("opening"))
        .agg(F.sum(col("count") + SMOOTHING).alias("mass"))
        .orderBy(desc("mass"), "opening")
        .limit(units - 2 - n_word_units)
        .toArrow()
    )
    word_unit_masses = word_counts[:n_word_units] + SMOOTHING
    prefix_masses = prefixes["mass"].to_numpy()
    remaining_mass = word_mass - word_unit_masses.sum() - prefix_masses.sum()
    masses = np.concatenate(
        [
            [documents + SMOOTHING, remaining_mass + SMOOTHING],
            word_unit_masses,
            prefix_masses + SMOOTHING,
        ]
    )
    masses = np.pad(masses, (0, units - len(masses)), constant_values=1e-9)
    return Lexicon(
        words, word_counts, n_word_units, prefixes["opening"].combine_chunks(), masses
    )


def _get_most_frequent_tokens(counts: DataFrame) -> pa.Table:
    """Return up to ``COMMON_WORDS`` tokens, most frequent first. A histogram sets the cutoff to avoid a Spark sort."""
    count_bin = floor(16 * log2("count"))
    histogram = sorted(counts.groupBy(count_bin).count().collect(), reverse=True)
    cumulative_counts = np.cumsum([n_tokens for _, n_tokens in histogram])
    top_bins = [
        bin_id
        for (bin_id, _), total in zip(histogram, cumulative_counts)
        if total <= COMMON_WORDS
    ]
    return (
        counts.filter(count_bin.isin(top_bins))
        .toArrow()
        .sort_by([("count", "descending"), ("token", "ascending")])
    )


def _count_units(batch: pa.RecordBatch) -> int:
    return len(batch["units"].values)


def _count_tokens(batches: Batches) -> Batches:
    def count_per_batch() -> Batches:
        for batch in batches:
            words = Words.of(pc.ascii_lower(batch["text"]))
            yield pa.record_batch(
                {"token": words.vocabulary, "count": np.bincount(words.codes)}
            )
            yield pa.record_batch(
                {
                    "token": pa.array([_END_TOKEN], words.vocabulary.type),
                    "count": [len(batch)],
                }
            )

    for counts in coalesce_batches(count_per_batch(), len, 1 << 20):
        tokens = counts["token"].dictionary_encode()
        totals = np.bincount(
            tokens.indices.to_numpy(), counts["count"].to_numpy()
        ).astype(np.int64)
        yield pa.record_batch({"token": tokens.dictionary, "count": totals})


def _train_partition(
    batches: Batches, lexicon: Broadcast, shape: Shape, weights: np.ndarray, rate: float
) -> np.ndarray:
    """Train on one partition and return the weights scaled by its token count, with that count appended."""
    trainer = Trainer(Network(shape, weights.copy()), rate)
    n_tokens = 0
    encoded_batches = (
        pa.record_batch({"units": lexicon.value.read(batch["text"])[1]})
        for batch in batches
    )
    for batch in coalesce_batches(
        encoded_batches, _count_units, _UNITS_LEARNED_AT_ONCE
    ):
        trainer.learn(batch["units"].values.to_numpy())
        n_tokens += _count_units(batch)
    return n_tokens * np.append(trainer.network.weights.astype(np.float64), 1)


def _score_units(
    batches: Batches, shared: Broadcast, shape: Shape, weights: np.ndarray
) -> Batches:
    """Yield each document's partial scores and the rare words whose counts still need to be joined."""
    lexicon = shared.value
    network = Network(shape, weights)
    log_counts = np.append(np.log10(lexicon.common_counts + SMOOTHING), 0.0)

    def encode_documents() -> Batches:
        for batch in batches:
            words, units = lexicon.read(batch["text"])
            ranks = lexicon.ranks(words.vocabulary)[words.codes]
            rare_indices = np.flatnonzero(ranks < 0)
            rare_offsets = np.searchsorted(rare_indices, words.offsets)
            unit_values, unit_offsets = from_list_array(units)
            yield pa.record_batch(
                {
                    # Copy the keys, since a view would keep the batch's texts in memory.
                    **{
                        name: batch[name].to_numpy().copy()
                        for name in DOCUMENT_KEY_COLUMNS
                    },
                    "n_tokens": words.lengths + 1,
                    "n_known": words.lengths - np.diff(rare_offsets),
                    "log_counts": list_sums(log_counts[ranks], words.offsets),
                    "rare_words": to_list_array(
                        words.vocabulary.take(words.codes[rare_indices]), rare_offsets
                    ),
                    "log_masses": list_sums(
                        np.log10(lexicon.masses)[unit_values], unit_offsets
                    ),
                    "units": units,
                }
            )

    for batch in coalesce_batches(
        encode_documents(), lambda batch: batch.nbytes, _BYTES_SCORED_AT_ONCE
    ):
        log_unit_shares = (
            network.log_likelihoods(*from_list_array(batch["units"])) / math.log(10)
            - batch["log_masses"].to_numpy()
        )
        yield batch.drop_columns(["log_masses", "units"]).append_column(
            "log_unit_shares", pa.array(log_unit_shares)
        )
