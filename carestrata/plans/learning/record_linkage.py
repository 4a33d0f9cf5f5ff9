"""Identify patient ids that belong to the same person but have no declared link.

A record holds the attributes of one id from one source (the bundles or a stored load). Records that share an id,
or whose ids are linked, show how one person's details can vary: an initial, a typo, a new surname or a wrong
birth year. A classifier learns these variations from candidate pairs, and its high-confidence matches are
combined with the declared links to cluster ids into persons.

The number of training pairs is near linear in the number of records. Records that agree on a set of fields form
a block, and each is compared with one block representative. Records with equal names are also paired if their birth
dates differ by one digit or exactly one year. Names with typos are found by an exact similarity join.

The trained model is then used to prune blocks that cannot contain a match: the more namesakes, the weaker the
evidence from equal fields. All distinct records in the remaining blocks are compared, so no match depends on the
choice of representative.
"""

import math
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    array_compact,
    broadcast,
    coalesce,
    col,
    concat,
    count,
    count_if,
    exp,
    explode,
    greatest,
    inline,
    least,
    left,
    levenshtein,
    lit,
    log1p,
    months_between,
    nullif,
    overlay,
    pmod,
    regexp_replace,
    right,
    struct,
    substring_index,
    to_json,
    trim,
    try_divide,
    when,
    xxhash64,
)

from carestrata.functions.dates import utc_date
from carestrata.functions.measures import coalesce_zero
from carestrata.functions.text import folded
from carestrata.operators.columns import union_by_name
from carestrata.operators.graphs import connected_components
from carestrata.operators.joins import skew_safe_join
from carestrata.operators.similarity import find_similar_text_pairs
from carestrata.plans.identity.patients import link_clusters
from carestrata.plans.learning.classifier import report_metrics, score, train
from carestrata.plans.silver.clinical import materialize_resources
from carestrata.plans.silver.patients import latest_patients_with_id
from carestrata.sources.fhir import PATIENT_FIELDS, patient_links, patient_versions
from carestrata.sources.literals import create_literal_df
from carestrata.sources.tables import load_table
from carestrata.workspace import materialize, materialize_with_metric, make_unique_path

MATCH_THRESHOLD = 0.8

# Sets of fields on which two records must agree to be compared. Each rule is applied with and without gender.
BLOCKING_RULES = (
    ("given", "family", "born"),
    ("given", "family", "birthday"),
    ("given", "family"),
    ("given", "born"),
    ("initial", "family", "born"),
    ("initial", "family", "birthday"),
    ("family", "born"),
    ("initial", "born"),
)
COMPARISONS = ("given_names", "family_names", "birth_dates", "genders")
FEATURES = (*COMPARISONS, "log_namesakes")

_IDENTIFYING_FIELDS = ("given", "family", "born")
# Possible levels for each entry in COMPARISONS.
_COMPARISON_LEVELS = (
    ("equal", "shortened", "typo", "different", "unknown"),
    ("equal", "typo", "different", "unknown"),
    ("equal", "typo", "different", "unknown"),
    ("equal", "different", "unknown"),
)
_ROUNDING_MARGIN = 1e-6
_MAX_EDIT_DISTANCE = 2
_HOLDOUT_FOLDS = 5

# Records with equal names and birth dates are a certain match if the expected number of chance matches is below this.
_CERTAIN_MATCH_NAMESAKE_THRESHOLD = 0.01

# Same-id pairs far outnumber duplicates. At full weight, their rare gross errors would make namesakes match.
_SAME_ID_WEIGHT = 0.2


def patient_records(
    patients: DataFrame, stored_patients: DataFrame, clusters: DataFrame
) -> DataFrame:
    """Build records for comparison, with normalized lowercase names and the ``master_id`` from declared links."""

    def normalize_text(name: str) -> Column:
        return nullif(
            trim(regexp_replace(folded(name), r"[^\p{L}\p{M}\p{N}]+", " ")), lit("")
        )

    sources = union_by_name(
        [
            patients.withColumn("source", lit("bundles")),
            stored_patients.withColumn(
                "source", utc_date("ingestion_timestamp").cast("string")
            ),
        ]
    )
    records = sources.filter(col("patient_id").isNotNull()).select(
        "patient_id",
        "source",
        substring_index(normalize_text("first_name"), " ", 1).alias("given"),
        normalize_text("last_name").alias("family"),
        col("birth_date").cast("string").alias("born"),
        nullif(left(normalize_text("gender"), lit(1)), lit("u")).alias("sex"),
    )
    with_master_id = records.distinct().join(
        clusters.select("patient_id", "master_id"), "patient_id", "left"
    )
    return with_master_id.withColumn("master_id", coalesce("master_id", "patient_id"))


def _with_frequencies(records: DataFrame, record_count: int) -> DataFrame:
    """Add the relative frequency of each name and birth date, since agreement on a common value is weak evidence."""
    enriched = records
    for field in _IDENTIFYING_FIELDS:
        frequencies = records.groupBy(field).agg(
            (count("*") / max(record_count, 1)).alias(f"{field}_share")
        )
        enriched = skew_safe_join(enriched, frequencies, [field], "left")
    return enriched


def _blocking_key(rule_index: int, rule: tuple[str, ...]) -> Column:
    """Hash the rule's fields into a blocking key, or return null if any of them is null."""
    fields = {name: col(name) for name in (*_IDENTIFYING_FIELDS, "sex")}
    fields |= {
        "initial": left("given", lit(1)),
        "birthday": right("born", lit(len("MM-dd"))),
    }
    values = [fields[name] for name in rule]
    return when(concat(*values).isNotNull(), xxhash64(lit(rule_index), *values))


def _blocking_keys() -> Column:
    """Return one key for each blocking rule whose fields are all non-null."""
    rules = (*BLOCKING_RULES, *((*rule, "sex") for rule in BLOCKING_RULES))
    return array_compact(
        array(*(_blocking_key(*indexed_rule) for indexed_rule in enumerate(rules)))
    )


def _fuzzy_birth_date_keys() -> Column:
    """Return keys such that two birth dates share one if they differ by one digit or exactly one year."""
    masked = [
        overlay("born", lit("?"), pos)
        for pos, char in enumerate("yyyy-MM-dd", 1)
        if char != "-"
    ]
    return array(
        *masked,
        col("born"),
        add_months(col("born").try_cast("date"), 12).cast("string"),
    )


def candidate_pairs(records: DataFrame) -> DataFrame:
    """Return distinct pairs of records that are similar enough to score, as structs ``a`` and ``b``.

    Blocks hold only record digests; the full records are joined back once the pairs are known.
    """
    packed = records.withColumn("record", struct("*")).withColumns(
        {"digest": xxhash64("record"), "name": concat("given", lit(" "), "family")}
    )
    keyed = packed.select("digest", explode(_blocking_keys()).alias("key"))
    representatives = keyed.groupBy("key").agg(
        F.min("digest").alias("other"), count("*").alias("size")
    )
    block_pairs = skew_safe_join(
        keyed, representatives.filter(col("size") > 1), ["key"]
    )

    spellings = packed.groupBy("born", "name").agg(F.min("digest"))
    name_typos = find_similar_text_pairs(packed, "born", "name", _MAX_EDIT_DISTANCE)
    for text_col, side in (("text_a", "digest"), ("text_b", "other")):
        name_typos = skew_safe_join(
            name_typos, spellings.toDF("born", text_col, side), ["born", text_col]
        )

    date_keys = (
        spellings.toDF("born", "name", "digest")
        .dropna()
        .withColumn("near", explode(_fuzzy_birth_date_keys()))
    )
    date_keys = date_keys.select("digest", xxhash64("name", "near").alias("key"))
    date_typos = date_keys.join(
        date_keys.withColumnRenamed("digest", "other"), "key"
    ).filter(col("digest") < col("other"))

    pairs = union_by_name(
        df.select("digest", "other") for df in (block_pairs, name_typos, date_typos)
    )
    ordered_digests = least("digest", "other").alias("digest_a"), greatest(
        "digest", "other"
    ).alias("digest_b")
    pairs = (
        pairs.filter(col("digest") != col("other")).select(*ordered_digests).distinct()
    )
    for side in "ab":
        digest_col = f"digest_{side}"
        pairs = skew_safe_join(
            pairs,
            packed.select("digest", "record").toDF(digest_col, side),
            [digest_col],
        )
    return pairs.select("a", "b")


def _is_holdout(master_id: Column) -> Column:
    return pmod(xxhash64(master_id), lit(_HOLDOUT_FOLDS)) == 0


def pair_examples(pairs: DataFrame, record_count: int) -> DataFrame:
    """Compute each pair's label and features. All pairs of one person are on the same side of the holdout split."""
    a, b = col("a"), col("b")

    def compare(field: str, **partial_matches: Column) -> Column:
        level = when(a[field].isNull() | b[field].isNull(), "unknown").when(
            a[field] == b[field], "equal"
        )
        for name, condition in partial_matches.items():
            level = level.when(condition, name)
        return level.otherwise("different")

    def is_typo(field: str, max_edits: int) -> Column:
        return levenshtein(a[field], b[field], max_edits) > 0

    is_shortened = a["given"].startswith(b["given"]) | b["given"].startswith(a["given"])
    is_one_year_apart = (
        F.abs(months_between(a["born"].cast("date"), b["born"].cast("date"))) == 12
    )
    is_identical = (
        (a["given"] == b["given"])
        & (a["family"] == b["family"])
        & (a["born"] == b["born"])
    )
    # Expected number of records that agree on the same fields by chance, assuming the fields are independent.
    namesakes = lit(float(record_count))
    for field in _IDENTIFYING_FIELDS:
        namesakes *= when(a[field] == b[field], a[f"{field}_share"]).otherwise(1.0)
    is_holdout = _is_holdout(least(a["master_id"], b["master_id"]))
    return pairs.select(
        *(
            col(side)[name].alias(f"{name}_{side}")
            for name in ("patient_id", "master_id")
            for side in "ab"
        ),
        when(is_holdout, "holdout").otherwise("train").alias("role"),
        (a["master_id"] == b["master_id"]).cast("int").alias("label"),
        compare("given", shortened=is_shortened, typo=is_typo("given", 1)).alias(
            "given_names"
        ),
        compare("family", typo=is_typo("family", _MAX_EDIT_DISTANCE)).alias(
            "family_names"
        ),
        compare("born", typo=is_typo("born", 1) | is_one_year_apart).alias(
            "birth_dates"
        ),
        compare("sex").alias("genders"),
        log1p(namesakes).alias("log_namesakes"),
        (is_identical & (namesakes < _CERTAIN_MATCH_NAMESAKE_THRESHOLD)).alias(
            "certain"
        ),
    )


def _downweight_unlabeled_pairs(examples: DataFrame) -> DataFrame:
    """Add a ``weight`` that scales each unlinked pair by its probability of being a true non-match.

    Many true duplicates have no link. Treating them as negatives would teach the model that a typo implies a
    different person. The ratio of unlinked to linked duplicates is estimated from the certain matches and
    assumed to hold for every comparison pattern, as in Elkan and Noto, "Learning Classifiers from Only
    Positive and Unlabeled Data" (2008). There are a few hundred patterns at most.
    """
    is_linked = col("label") == 1
    is_certain = col("certain")
    is_same_id = col("patient_id_a") == col("patient_id_b")
    cross_id_pairs = examples.filter(~is_same_id)
    unlinked_ratio = cross_id_pairs.agg(
        (count_if(is_certain & ~is_linked) + 1) / (count_if(is_certain & is_linked) + 1)
    ).scalar()
    links_per_unlinked = try_divide(count_if(is_linked), count_if(~is_linked)).alias(
        "links_per_unlinked"
    )
    patterns = cross_id_pairs.groupBy(*COMPARISONS).agg(links_per_unlinked)
    non_match_prob = greatest(
        1 - unlinked_ratio * coalesce_zero("links_per_unlinked"), lit(0.0)
    )
    weight = (
        when(is_same_id, _SAME_ID_WEIGHT).when(is_linked, 1.0).otherwise(non_match_prob)
    )
    return examples.join(broadcast(patterns), list(COMPARISONS), "left").withColumn(
        "weight", weight
    )


def _pruned_blocking_keys(
    spark: SparkSession, record_count: int, model_dir: str, threshold: float
) -> Column:
    """Return a record's blocking keys for which the best possible match would reach the threshold.

    Each block only needs to cover pairs that agree on no additional identifying field, since the others share a
    narrower block. These pairs all have the same namesake count, and the model's log odds are linear in its
    logarithm. A pair with a missing field is found through the keys of the record that lacks it.
    """
    schema = (
        ", ".join(f"{name} string" for name in COMPARISONS) + ", log_namesakes double"
    )
    scored_grid = score(
        create_literal_df(
            spark, list(product(*_COMPARISON_LEVELS, (0.0, 1.0))), schema
        ),
        FEATURES,
        model_dir,
    )
    log_odds = {
        tuple(features): math.log(prob / (1 - prob))
        for *features, prob in scored_grid.collect()
    }
    least_confident = min(
        product(*_COMPARISON_LEVELS), key=lambda levels: abs(log_odds[*levels, 0.0])
    )
    slope = log_odds[*least_confident, 1.0] - log_odds[*least_confident, 0.0]

    keys = []
    is_complete = concat(*_IDENTIFYING_FIELDS).isNotNull()
    for rule_index, rule in enumerate(BLOCKING_RULES):
        rule_log_odds = {
            levels: log_odds[*levels, 0.0]
            for levels in product(*_COMPARISON_LEVELS)
            if all(
                (level == "equal") == (field in rule)
                for field, level in zip(_IDENTIFYING_FIELDS, levels)
            )
        }
        max_if_complete = max(
            odds
            for levels, odds in rule_log_odds.items()
            if "unknown" not in levels[: len(_IDENTIFYING_FIELDS)]
        )
        frequencies = (
            col(f"{field}_share") for field in _IDENTIFYING_FIELDS if field in rule
        )
        namesakes = math.prod(frequencies, start=lit(float(record_count)))
        max_log_odds = when(is_complete, max_if_complete).otherwise(
            max(rule_log_odds.values())
        ) + slope * log1p(namesakes)
        keys.append(
            when(
                1 / (1 + exp(-max_log_odds)) >= threshold - _ROUNDING_MARGIN,
                _blocking_key(rule_index, rule),
            )
        )
    return array_compact(array(*keys))


def match_within_blocks(
    records: DataFrame, record_count: int, model_dir: str, threshold: float
) -> DataFrame:
    """Return the ids and ``probability`` of matches that yield the same clusters as scoring all pairs in every block.

    Records with the same profile (names, birth date and gender) score identically, so each distinct profile is
    compared once. When two profiles match, every record of either is paired with the first record of the other.
    """
    with_profile = records.withColumn(
        "description", to_json(struct(*_IDENTIFYING_FIELDS, "sex"))
    )
    comparison_cols = (
        *_IDENTIFYING_FIELDS,
        "sex",
        *(f"{field}_share" for field in _IDENTIFYING_FIELDS),
    )
    profiles = with_profile.groupBy("description", *comparison_cols).agg(
        F.min(struct("patient_id", "master_id")).alias("first")
    )
    # Use the serialized profile as patient_id and the ids of its first record as master_id.
    record = struct(
        col("description").alias("patient_id"),
        col("first").alias("master_id"),
        *comparison_cols,
    )
    pruned_keys = _pruned_blocking_keys(
        records.sparkSession, record_count, model_dir, threshold
    )
    keys = array_compact(
        array(
            *(
                _blocking_key(*indexed_rule)
                for indexed_rule in enumerate(BLOCKING_RULES)
            )
        )
    )
    keyed = materialize(
        profiles.select(record, pruned_keys, keys).toDF("record", "sought", "keys"),
        "descriptions",
    )
    probes = keyed.select("record", explode("sought")).toDF("a", "key")
    pairs = skew_safe_join(
        probes, keyed.select("record", explode("keys")).toDF("b", "key"), ["key"]
    )
    matches = score(pair_examples(pairs, record_count), FEATURES, model_dir).filter(
        col("probability") >= threshold
    )

    directed_edges = (
        struct(
            col(f"patient_id_{src}").alias("description"),
            col(f"master_id_{dst}").alias("partner"),
        )
        for src, dst in ("ab", "ba")
    )
    partners = matches.select(inline(array(*directed_edges)), "probability").distinct()
    return skew_safe_join(with_profile, partners, ["description"]).select(
        *(col(name).alias(f"{name}_a") for name in ("patient_id", "master_id")),
        *(
            col("partner")[name].alias(f"{name}_b")
            for name in ("patient_id", "master_id")
        ),
        "probability",
    )


def _link_recall(
    records: DataFrame, links: DataFrame, scored: DataFrame, threshold: float
) -> dict[str, float | None]:
    """Compute candidate recall and match recall over the held-out declared links between known ids."""

    def canonicalize_pair(first: str, second: str) -> list[Column]:
        return [
            least(first, second).alias("low"),
            greatest(first, second).alias("high"),
        ]

    holdout_ids = records.filter(_is_holdout(col("master_id"))).select("patient_id")
    declared_links = links.filter(col("patient_id") != col("other_id")).select(
        canonicalize_pair("patient_id", "other_id")
    )
    for side in declared_links.columns:
        declared_links = skew_safe_join(
            declared_links, holdout_ids.toDF(side), [side], "left_semi"
        )
    best_scores = scored.groupBy(canonicalize_pair("patient_id_a", "patient_id_b")).agg(
        F.max("probability").alias("best")
    )
    metrics = (
        declared_links.distinct()
        .join(best_scores, ["low", "high"], "left")
        .agg(
            count("*").alias("linked_pairs"),
            try_divide(count("best"), count("*")).alias("candidate_recall"),
            try_divide(count_if(col("best") >= threshold), count("*")).alias(
                "link_recall"
            ),
        )
    )
    return metrics.first().asDict()


def _merge(records: DataFrame, scored: DataFrame, threshold: float) -> DataFrame:
    ids = records.select("patient_id", "master_id").distinct()
    matches = scored.filter(col("probability") >= threshold).select(
        "master_id_a", "master_id_b"
    )
    persons = connected_components(ids.select("master_id").distinct(), matches).toDF(
        "master_id", "person_id"
    )
    members = materialize(skew_safe_join(ids, persons, ["master_id"]), "persons")
    cluster_stats = members.groupBy("person_id").agg(
        count("*").alias("person_ids"),
        (F.max("master_id") != col("person_id")).alias("merged_by_model"),
    )
    best_scores = (
        scored.filter(col("patient_id_a") != col("patient_id_b"))
        .select(
            explode(array("patient_id_a", "patient_id_b")).alias("patient_id"),
            "probability",
        )
        .groupBy("patient_id")
        .agg(F.max("probability").alias("match_probability"))
    )
    return skew_safe_join(members.drop("master_id"), cluster_stats, ["person_id"]).join(
        best_scores, "patient_id", "left"
    )


def link_records(
    resources: DataFrame,
    stored_patients: DataFrame,
    model_dir: str,
    threshold: float = MATCH_THRESHOLD,
) -> DataFrame:
    """Run record linkage and return one row per patient id in the bundles or the stored loads.

    ``person_id`` is the person's smallest id and ``person_ids`` counts their ids. ``merged_by_model`` is true
    if declared links alone wouldn't have joined them all. ``match_probability`` is the id's best score
    against any other id that was a candidate or a match, or null if there is none. The model and its metrics are
    saved to ``model_dir``.
    """
    patients = latest_patients_with_id(patient_versions(resources))
    records = patient_records(patients, stored_patients, link_clusters(resources))
    records, record_count = materialize_with_metric(records, "records", count("*"))
    enriched = materialize(_with_frequencies(records, record_count), "records")
    pairs = candidate_pairs(enriched)
    is_train = col("role") == "train"
    examples, train_count = materialize_with_metric(
        pair_examples(pairs, record_count), "examples", count_if(is_train)
    )
    train(
        _downweight_unlabeled_pairs(examples.filter(is_train)),
        train_count,
        FEATURES,
        model_dir,
    )
    matches = match_within_blocks(enriched, record_count, model_dir, threshold)
    scored = materialize(
        score(examples, FEATURES, model_dir).select(matches.columns).union(matches),
        "pairs",
    )
    recall = _link_recall(records, patient_links(resources), scored, threshold)
    report_metrics(stored_patients.sparkSession, model_dir, recall)
    return _merge(records, scored, threshold)


def patient_record_linkage_model(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    threshold: float = MATCH_THRESHOLD,
) -> DataFrame:
    """Resolve every patient id to a person using declared links and predicted matches."""
    resources = materialize_resources(
        spark, data_dir, Patient=(*PATIENT_FIELDS, "link")
    )
    stored_patients = load_table(spark, data_dir, "stored_patients")
    return link_records(
        resources,
        stored_patients,
        model_dir or make_unique_path(spark, "record-linkage"),
        threshold,
    )
