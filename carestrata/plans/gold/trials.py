"""Clinical trial reports: status distribution, patient eligibility and site feasibility."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_distinct,
    array_intersect,
    array_min,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    inline,
    lit,
    regexp_extract,
    sort_array,
    struct,
    transform,
    upper,
    when,
    year,
)

from carestrata.functions.cohorts import REPORT_DATE, calendar_age
from carestrata.functions.measures import coalesce_zero
from carestrata.functions.text import folded
from carestrata.operators.joins import skew_safe_join
from carestrata.plans.gold.cohorts import join_conditions
from carestrata.plans.models.definitions import stage_trials
from carestrata.plans.silver.claims import claims_current
from carestrata.plans.silver.clinical import current_conditions, materialize_resources
from carestrata.plans.silver.patients import latest_patients_with_id
from carestrata.plans.silver.trials import load_trials
from carestrata.sources.fhir import CONDITION_FIELDS, PATIENT_FIELDS, patient_versions
from carestrata.workspace import materialize

ELIGIBILITY_COLUMNS = (
    "nct_id",
    "status",
    "conditions",
    "sex",
    "minimum_age",
    "maximum_age",
)
_CRITERIA = ("required_sex", "youngest", "oldest")


def status_shares(trials: DataFrame) -> DataFrame:
    """Compute each source status's share of trials per start year."""
    return (
        stage_trials(trials, delivered_status=True)
        .filter(col("start_date").isNotNull())
        .groupBy(year("start_date").cast("bigint").alias("trial_year"), "status")
        .agg(count("*").alias("trial_count"))
        .withColumn(
            "year_total", F.sum("trial_count").over(Window.partitionBy("trial_year"))
        )
        .withColumn("share", col("trial_count") / col("year_total"))
    )


def parse_age_limit_years(column: str) -> Column:
    """Parse an age limit such as ``18 Years`` or ``30 Months`` into years. Other text yields null (no limit)."""
    amount = regexp_extract(column, r"\A(\d++) (?:Year|Month)s?\z", 1).try_cast(
        "double"
    )
    return amount / when(col(column).contains("Month"), 12).otherwise(1)


def _recruiting_trials(trials: DataFrame) -> DataFrame:
    """Return recruiting trials with their criteria: ``required_sex``, ``youngest``, ``oldest`` and ``conditions``."""
    return trials.filter(col("status") == "RECRUITING").withColumns(
        {
            "required_sex": when(col("sex").isin("MALE", "FEMALE"), col("sex")),
            "youngest": parse_age_limit_years("minimum_age"),
            "oldest": parse_age_limit_years("maximum_age"),
            "conditions": array_distinct(
                transform(array_compact("conditions"), folded)
            ),
        }
    )


def _is_eligible(sex: Column, age: Column) -> Column:
    required_sex = col("required_sex")
    min_age = col("youngest")
    max_age = col("oldest")
    return (
        (required_sex.isNull() | (sex == required_sex))
        & (min_age.isNull() | (age >= min_age))
        & (max_age.isNull() | (age <= max_age))
    )


def _patient_demographics(patients: DataFrame, as_of: date) -> DataFrame:
    sex = when(col("gender").isin("male", "female"), upper("gender"))
    return patients.select(
        "patient_id", sex.alias("sex"), calendar_age("birth_date", as_of).alias("age")
    )


def eligible_patient_counts(
    trials: DataFrame,
    patients: DataFrame,
    conditions: DataFrame,
    as_of: date = REPORT_DATE,
) -> DataFrame:
    """For each recruiting trial and condition, count patients with the condition who meet the sex and age criteria.

    To avoid a trial-to-patient join, each condition's patients are pre-aggregated into a histogram by sex and age,
    with at most three buckets per year of age. Each trial then sums the buckets that meet its criteria.
    """
    histograms = (
        join_conditions(_patient_demographics(patients, as_of), conditions)
        .groupBy("condition_name", "sex", "age")
        .count()
        .groupBy("condition_name")
        .agg(collect_list(struct("sex", "age", "count")).alias("census"))
    )
    criteria = _recruiting_trials(trials).select(
        "nct_id", *_CRITERIA, explode("conditions").alias("condition_name")
    )

    def add_if_eligible(acc: Column, bucket: Column) -> Column:
        return when(
            _is_eligible(bucket["sex"], bucket["age"]), acc + bucket["count"]
        ).otherwise(acc)

    eligible_count = coalesce_zero(
        aggregate("census", lit(0).cast("bigint"), add_if_eligible)
    )
    joined = skew_safe_join(criteria, histograms, ["condition_name"], "left")
    return joined.select(
        "nct_id", "condition_name", eligible_count.alias("eligible_patients")
    )


def site_feasibility(
    trials: DataFrame,
    claims: DataFrame,
    patients: DataFrame,
    conditions: DataFrame,
    as_of: date = REPORT_DATE,
) -> DataFrame:
    """Match each recruiting trial site to a facility, and count that facility's total and eligible patients.

    A site matches the facility with the most claims under its name and state. To avoid a site-to-patient join,
    patients are pre-aggregated into buckets by facility, sex, age and condition set. To avoid double counting,
    each eligible bucket is counted only under the first condition it shares with the trial.
    """
    match_keys = ["site_name", "state"]
    site_keys = ["nct_id", "site_name", "state"]
    counts = claims.groupBy(
        folded("facility_name").alias("site_name"), "state", "facility_id", "patient_id"
    ).count()
    counts = materialize(counts, "billed")
    top_facility = F.min(struct(-col("claims"), "facility_id"))["facility_id"].alias(
        "facility_id"
    )
    candidates = counts.groupBy(*match_keys, "facility_id").agg(
        F.sum("count").alias("claims")
    )
    matches = candidates.groupBy(match_keys).agg(
        top_facility, count("*").alias("candidate_count")
    )
    locs = array_distinct(
        transform(
            "locations", lambda loc: struct(folded(loc["facility"]), loc["state"])
        )
    )
    sites = _recruiting_trials(trials).select(
        "nct_id", *_CRITERIA, "conditions", inline(locs).alias(*match_keys)
    )
    sites = materialize(
        skew_safe_join(sites.dropna(subset=match_keys), matches, match_keys, "left"),
        "sites",
    )

    facility_patients = counts.select("facility_id", "patient_id").distinct()
    cohort = materialize(
        skew_safe_join(
            facility_patients, _patient_demographics(patients, as_of), ["patient_id"]
        ),
        "served",
    )
    diagnoses = conditions.groupBy("patient_id").agg(
        sort_array(collect_set("condition_name")).alias("diagnoses")
    )
    buckets = (
        skew_safe_join(cohort, diagnoses, ["patient_id"])
        .groupBy("facility_id", "sex", "age", "diagnoses")
        .count()
    )
    site_buckets = skew_safe_join(
        sites.withColumn("condition", explode("conditions")),
        buckets.withColumn("condition", explode("diagnoses")),
        ["facility_id", "condition"],
    )
    is_first_shared_condition = col("condition") == array_min(
        array_intersect("conditions", "diagnoses")
    )
    eligible = site_buckets.filter(
        _is_eligible(col("sex"), col("age")) & is_first_shared_condition
    )
    patient_counts = cohort.groupBy("facility_id").agg(
        count("*").alias("site_patients")
    )
    return (
        skew_safe_join(sites, patient_counts, ["facility_id"], "left")
        .join(
            eligible.groupBy(site_keys).agg(F.sum("count").alias("eligible_patients")),
            site_keys,
            "left",
        )
        .select(
            *site_keys,
            "facility_id",
            "candidate_count",
            "site_patients",
            "eligible_patients"
        )
        .fillna(0)
    )


def trial_status_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report trial completion rates by start year, using the source status values."""
    return status_shares(
        load_trials(spark, data_dir, ("nct_id", "status", "start_date"))
    )


def trial_eligible_patients(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Report the number of eligible patients per recruiting trial and condition."""
    resources = materialize_resources(
        spark, data_dir, Patient=PATIENT_FIELDS, Condition=CONDITION_FIELDS
    )
    return eligible_patient_counts(
        load_trials(spark, data_dir, ELIGIBILITY_COLUMNS),
        latest_patients_with_id(patient_versions(resources)),
        current_conditions(resources),
        as_of,
    )


def trial_site_feasibility(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Report the matching claims facility and its eligible patient count for each recruiting trial site."""
    resources = materialize_resources(
        spark, data_dir, Patient=PATIENT_FIELDS, Condition=CONDITION_FIELDS
    )
    return site_feasibility(
        load_trials(spark, data_dir, (*ELIGIBILITY_COLUMNS, "locations")),
        claims_current(spark, data_dir),
        latest_patients_with_id(patient_versions(resources)),
        current_conditions(resources),
        as_of,
    )
