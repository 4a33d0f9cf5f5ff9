"""Score document toxicity by matching clauses against a weighted finite-state grammar.

The grammar (``toxicity_grammar``) includes a seed lexicon of common abusive terms. Training on labelled documents
learns corpus-specific insults in any language and calibrates a document's total clause weight to a probability.
"""

import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    flatten,
    log,
    log1p,
    sort_array,
    when,
    xxhash64,
)

from carestrata.llm.arrays import (
    from_list_array,
    list_sums,
    lengths_to_offsets,
    get_parent_indices,
    find_run_offsets,
    to_list_array,
)
from carestrata.llm.documents import sample_labels, valid_utf8_text, expand_struct
from carestrata.llm.logistic import fit_logistic, sigmoid
from carestrata.llm.tasks import Batches, make_batch_udf, map_partitions, sum_partitions
from carestrata.llm.toxicity_grammar import (
    CLASS_WORDS,
    Symbol,
    Transducer,
    build_abuse_grammar,
)
from carestrata.llm.words import Words, lookup_indices
from carestrata.workspace import materialize, scratch_scope

MAX_EXAMPLES = 50_000
# Lexicon patterns are whole words or stems of these lengths.
STEM_LENGTHS = (3, 4, 5, 6, 7)

# A weight is -log(1 - p), where p is the probability that the word alone makes a text toxic. Seed words start at p = 1/2.
_KNOWN_INSULT_WEIGHT = math.log(2)
_KNOWN_INSULTS = CLASS_WORDS[Symbol.INSULT].split()
_NON_INSULT_CLASSES = {
    word: symbol
    for symbol, words in CLASS_WORDS.items()
    if symbol != Symbol.INSULT
    for word in words.split()
}
_CLAUSE_END = "."

_MIN_LOG_LIKELIHOOD_RATIO = 6.0
_MIN_PROBABILITY = 0.02
_PRIOR_EXAMPLES = 2
_EM_ITERATIONS = 20
_WEIGHT_FLOOR, _USUAL_WORDS = 0.02, 200

_RESULT_TYPE = "struct<score: double, clause_weight: double, n_clauses: bigint, worst_clause: string, n_words: bigint>"


@dataclass(frozen=True)
class ToxicityModel:
    """Weights per insult (a word or ``stem*``) and calibration coefficients. The defaults work without training."""

    insults: Mapping[str, float] = field(
        default_factory=lambda: dict.fromkeys(_KNOWN_INSULTS, _KNOWN_INSULT_WEIGHT)
    )
    calibration: Sequence[float] = (0.5, 1.3, 0.0)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel = ToxicityModel()
) -> DataFrame:
    """Add ``score``, the probability that a document is toxic, based only on its full text. Requires no shuffle.

    Also adds ``n_clauses`` (the number of matched clauses), ``clause_weight`` (their total weight), ``worst_clause``
    (the words of the highest-weighted one, the first on ties) and ``n_words``. Clauses end at a line break or at
    ``. ! ? ;``. Texts with no match, including empty and null ones, get the model's base score and a null clause.
    """
    score_udf = make_batch_udf(
        docs.sparkSession, _RESULT_TYPE, _score_texts, model, build_abuse_grammar()
    )
    return expand_struct(docs, score_udf(valid_utf8_text()))


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES
) -> ToxicityModel:
    """Fit a model on at most ``max_examples`` documents labelled in ``labels`` (``doc_id``, ``toxic``).

    Examples are deduplicated by text and label. Spark counts the toxic and non-toxic examples containing each word
    and stem. The discriminative patterns are then fitted jointly, so a word does not gain weight merely by
    appearing in a toxic text with many near-duplicates.
    Returns the untrained model unless both classes are present.
    """
    sampled_labels = broadcast(sample_labels(labels, "toxic", max_examples))
    labelled = docs.select(
        col("doc_id").cast("bigint").alias("doc"), valid_utf8_text().alias("text")
    ).join(sampled_labels, "doc")
    deduplicated = (
        labelled.select("text", "label")
        .distinct()
        .withColumn("digest", xxhash64("text", "label"))
    )
    with scratch_scope(docs.sparkSession):
        materialized = materialize(deduplicated, "toxicity-examples")
        digests, label_values = _collect_examples(
            materialized.select("digest", "label"), max_examples
        )
        if label_values.all() or not label_values.any():
            return ToxicityModel()
        examples = materialized.filter(col("digest") <= int(digests[-1]))
        uncalibrated_model = ToxicityModel(
            _learn_insults(
                examples, digests[label_values == 1], float(label_values.mean())
            )
        )
        scored = score_toxicity(examples, uncalibrated_model).select(
            "digest", "label", "clause_weight", "n_words"
        )
        _, label_values, clause_weight, n_words = _collect_examples(
            scored, max_examples
        )
    calibration = fit_logistic(
        _build_calibration_features(clause_weight, n_words),
        label_values,
        np.array(uncalibrated_model.calibration),
        penalty=1.0,
    )
    return ToxicityModel(uncalibrated_model.insults, tuple(calibration.tolist()))


def _collect_examples(examples: DataFrame, max_examples: int) -> list[np.ndarray]:
    """Collect sorted rows as one array per column. The limit applies even if many rows share a labelled id."""
    return [
        column.to_numpy()
        for column in examples.orderBy(*examples.columns)
        .limit(max_examples)
        .toArrow()
        .columns
    ]


def _learn_insults(
    examples: DataFrame, toxic_digests: np.ndarray, toxic_rate: float
) -> dict[str, float]:
    counts = (
        map_partitions(
            examples, "pattern string, examples bigint, toxic bigint", _count_patterns
        )
        .groupBy("pattern")
        .agg(F.sum("examples").alias("examples"), F.sum("toxic").alias("toxic"))
    )

    def log_likelihood_term(count: Column, expected_rate: float) -> Column:
        return when(
            count > 0, count * log(count / col("examples") / expected_rate)
        ).otherwise(0.0)

    log_likelihood_ratio = log_likelihood_term(
        col("toxic"), toxic_rate
    ) + log_likelihood_term(col("examples") - col("toxic"), 1 - toxic_rate)
    is_known = col("pattern").isin(_KNOWN_INSULTS)
    is_discriminative = (col("toxic") / col("examples") > (1 + toxic_rate) / 2) & (
        log_likelihood_ratio >= _MIN_LOG_LIKELIHOOD_RATIO
    )
    selected_patterns = counts.filter(
        is_known
        | (is_discriminative & ~col("pattern").isin(*_NON_INSULT_CLASSES, _CLAUSE_END))
    )
    postings = map_partitions(
        examples.filter("label = 1"),
        "pattern string, holders array<int>",
        _holders,
        toxic_digests,
    )
    candidates = (
        selected_patterns.join(postings, "pattern", "left")
        .groupBy("pattern", "examples")
        .agg(sort_array(flatten(collect_list("holders"))).alias("holders"))
        .withColumn("is_known", is_known)
    )
    fitted = _fit_noisy_or(
        materialize(candidates, "toxicity-candidates"), len(toxic_digests), toxic_rate
    )
    weight = when(col("chance") >= _MIN_PROBABILITY, -log1p(-col("chance"))).otherwise(
        0.0
    )
    learned_weights = (
        fitted.filter(is_known | (weight > 0)).select("pattern", weight).collect()
    )
    lexicon = {**ToxicityModel().insults, **dict(sorted(learned_weights))}
    return {pattern: weight for pattern, weight in lexicon.items() if weight}


def _fit_noisy_or(
    candidates: DataFrame, toxic_count: int, toxic_rate: float
) -> DataFrame:
    """Fit a noisy-OR model by expectation-maximization. ``chance`` is the probability that a pattern makes a text toxic.

    ``holders`` lists the toxic examples containing a candidate; non-toxic ones only add to its ``examples`` count.
    Candidates stay distributed, however many there are: each iteration collects one value per toxic example.
    """
    steps, leak_probability = [], toxic_rate / 2
    for _ in range(_EM_ITERATIONS):
        non_toxic_log_probabilities = sum_partitions(
            candidates,
            toxic_count,
            _sum_non_toxic_log_probabilities,
            tuple(steps),
            toxic_count,
        )
        steps.append(
            -1 / np.expm1(non_toxic_log_probabilities + np.log1p(-leak_probability))
        )
        leak_probability *= toxic_rate * np.mean(steps[-1])
    return map_partitions(
        candidates,
        "pattern string, chance double",
        _compute_fitted_probabilities,
        steps,
    )


def _replay_em_steps(
    candidates: pa.RecordBatch, steps: Sequence[np.ndarray]
) -> np.ndarray:
    """Return candidate probabilities after the given EM steps. Each step holds 1 / P(toxic) per toxic example."""
    example_indices, offsets = from_list_array(candidates["holders"])
    prior = candidates["is_known"].to_numpy(zero_copy_only=False) * _PRIOR_EXAMPLES / 2
    probabilities = np.full(len(candidates), 0.01)
    example_counts = candidates["examples"].to_numpy()
    for step in steps:
        probabilities = (
            probabilities * list_sums(step[example_indices], offsets) + prior
        ) / (example_counts + _PRIOR_EXAMPLES)
    return probabilities


def _sum_non_toxic_log_probabilities(
    batches: Batches, steps: Sequence[np.ndarray], toxic_count: int
) -> np.ndarray:
    sums = np.zeros(toxic_count)
    for batch in batches:
        example_indices, offsets = from_list_array(batch["holders"])
        sums += np.bincount(
            example_indices,
            np.log1p(-_replay_em_steps(batch, steps))[get_parent_indices(offsets)],
            toxic_count,
        )
    return sums


def _compute_fitted_probabilities(
    batches: Batches, steps: Sequence[np.ndarray]
) -> Batches:
    for batch in batches:
        yield pa.record_batch(
            {"pattern": batch["pattern"], "chance": _replay_em_steps(batch, steps)}
        )


def _build_calibration_features(
    clause_weight: np.ndarray, n_words: np.ndarray
) -> np.ndarray:
    """Build the calibration feature matrix: intercept, log clause weight and log clause weight density."""
    density = clause_weight * _USUAL_WORDS / (n_words + _USUAL_WORDS / 10)
    return np.column_stack(
        [
            np.ones(len(density)),
            *(np.log(x + _WEIGHT_FLOOR) for x in (clause_weight, density)),
        ]
    )


def _tokenize_clauses(texts: pa.Array) -> Words:
    """Tokenize into lowercase words without punctuation, marking clause boundaries with a separate token."""
    clause_delimiter = f" {_CLAUSE_END} "
    words = Words.of(pc.replace_substring(pc.utf8_lower(texts), "\n", clause_delimiter))
    return words.rewritten(
        (r"n['’]t\b", " not"),
        (r"[.!?;。！？]+", clause_delimiter),
        (r"[^\pL\pM\pN. ]+", " "),
    )


def _generate_word_patterns(vocabulary: pa.Array) -> Iterator[pa.Array]:
    """Yield the words themselves, then their stems for each stem length (null where a word is too short)."""
    yield vocabulary
    lengths = pc.utf8_length(vocabulary)
    for length in STEM_LENGTHS:
        stems = pc.utf8_replace_slice(vocabulary, length, np.iinfo(np.int32).max, "*")
        yield pc.if_else(pc.greater_equal(lengths, length), stems, None)


def _count_patterns(batches: Batches) -> Batches:
    for batch in batches:
        words = _tokenize_clauses(batch["text"])
        labels = batch["label"].to_numpy()
        for patterns in _generate_word_patterns(words.vocabulary):
            encoded = patterns.dictionary_encode("encode")
            packed_pairs = np.sort(
                get_parent_indices(words.offsets) << 32
                | encoded.indices.to_numpy()[words.codes]
            )
            example_indices, pattern_indices = np.divmod(
                packed_pairs[find_run_offsets(packed_pairs)[:-1]], 2**32
            )
            counts = {
                "pattern": encoded.dictionary,
                "examples": np.bincount(
                    pattern_indices, minlength=len(encoded.dictionary)
                ),
                "toxic": np.bincount(
                    pattern_indices[labels[example_indices] == 1],
                    minlength=len(encoded.dictionary),
                ),
            }
            yield pa.record_batch(counts).drop_null()


def _holders(batches: Batches, digests: np.ndarray) -> Batches:
    """Build an inverted index per batch, mapping each pattern to its examples' indices in the sorted ``digests``."""
    for batch in batches:
        words = _tokenize_clauses(batch["text"])
        digest_indices = np.searchsorted(digests, batch["digest"].to_numpy())[
            get_parent_indices(words.offsets)
        ]
        for patterns in _generate_word_patterns(words.vocabulary):
            encoded = patterns.dictionary_encode("encode")
            packed_pairs = np.sort(
                encoded.indices.to_numpy().astype(np.int64)[words.codes] << 32
                | digest_indices
            )
            pattern_indices, example_indices = np.divmod(
                packed_pairs[find_run_offsets(packed_pairs)[:-1]], 2**32
            )
            offsets = lengths_to_offsets(
                np.bincount(pattern_indices, minlength=len(encoded.dictionary))
            )
            postings = to_list_array(example_indices.astype(np.int32), offsets)
            yield pa.record_batch(
                {"pattern": encoded.dictionary, "holders": postings}
            ).drop_null()


def _classify_words(
    vocabulary: pa.Array, insults: Mapping[str, float]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the word class and lexical weight of each word."""
    patterns = pa.array(list(insults), pa.string())
    pattern_weights = np.array([*insults.values(), 0.0])
    weights = sum(
        pattern_weights[lookup_indices(patterns, word_patterns)]
        for word_patterns in _generate_word_patterns(vocabulary)
    )
    symbols = np.array([*_NON_INSULT_CLASSES.values(), Symbol.WORD])[
        lookup_indices(pa.array(list(_NON_INSULT_CLASSES)), vocabulary)
    ]
    symbols[(symbols == Symbol.WORD) & (weights > 0)] = Symbol.INSULT
    return symbols, np.select(
        [symbols == Symbol.INSULT, symbols == Symbol.VIOLENCE],
        [weights, _KNOWN_INSULT_WEIGHT],
    )


def _score_texts(
    texts: pa.Array, model: ToxicityModel, grammar: Transducer
) -> pa.Array:
    words = _tokenize_clauses(texts)
    symbols, weights = (
        values[words.codes]
        for values in _classify_words(words.vocabulary, model.insults)
    )
    clause_ends = np.flatnonzero(
        words.codes == pc.index(words.vocabulary, _CLAUSE_END).as_py()
    )
    boundaries = np.union1d(
        words.offsets, np.concatenate([clause_ends, clause_ends + 1])
    )
    # Skip clauses without a weighted word, since they have no accepting path through the grammar.
    clause_indices = np.unique(
        np.searchsorted(boundaries, np.flatnonzero(weights), "right") - 1
    )
    doc_indices = (
        np.searchsorted(words.offsets, boundaries[clause_indices], "right") - 1
    )

    total_weights = np.zeros(len(texts))
    max_weights = np.zeros(len(texts))
    worst_clauses = [None] * len(texts)
    for doc_index, clause in zip(
        doc_indices,
        map(slice, boundaries[clause_indices], boundaries[clause_indices + 1]),
    ):
        weight = grammar.weigh(symbols[clause].tolist(), weights[clause].tolist())
        total_weights[doc_index] += weight
        if weight > max_weights[doc_index]:
            max_weights[doc_index], worst_clauses[doc_index] = weight, " ".join(
                words.vocabulary.take(words.codes[clause]).to_pylist()
            )
    n_words = words.lengths - np.diff(np.searchsorted(clause_ends, words.offsets))
    result = {
        "score": sigmoid(
            _build_calibration_features(total_weights, n_words) @ model.calibration
        ),
        "clause_weight": total_weights,
        "n_clauses": np.bincount(doc_indices, minlength=len(texts)),
        "worst_clause": pa.array(worst_clauses, pa.string()),
        "n_words": n_words,
    }
    return pa.record_batch(result).to_struct_array()
