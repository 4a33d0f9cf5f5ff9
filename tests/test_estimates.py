"""Tests that compare sketch-based estimates and samples with exact results."""

import bisect
import math
import random
import statistics
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from carestrata.functions.text import MISSING_MARKERS
from carestrata.operators.profiles import estimate_distinct
from carestrata.plans.gold.patients_served import patients_served_approx
from carestrata.plans.gold.spending import spending_quantiles_approx
from carestrata.plans.profiling.claim_feed import (
    profile_distinct_approx,
    profile_frequent_values_approx,
)
from carestrata.plans.quality.claim_review import claims_review_sample, review_sample
from carestrata.plans.silver.claims import claims_current
from carestrata.sources.tables import FEED_TEXT_COLUMNS, load_table
from tests.support import run_sql_spec, make_feed_row, to_sorted_tuples, write_tables


@pytest.fixture(scope="module")
def varied_dir(tmp_path_factory) -> str:
    """Write a skewed claim feed whose cardinality is too high for any of the sketches to be exact."""
    rng = random.Random(1)
    feed = [
        make_feed_row(
            i,
            patient_id=rng.choice(["", None, *[f"p{rng.randrange(200_000)}"] * 6]),
            facility_id=f"F{int(rng.paretovariate(0.3))}",
            state=rng.choice(["AA", "AA", "BB", None]),
            period=rng.choice(["x - 1/1/2024", "x - 1/1/2025", "x"]),
            avg_spndg_per_ep_hospital=f"{rng.lognormvariate(7, 1):.2f}",
        )
        for i in range(60_000)
    ]
    return write_tables(tmp_path_factory.mktemp("varied"), claim_feed=feed + feed[:500])


@pytest.fixture(scope="module", params=["varied_dir", "awkward_dir", "empty_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def feed(data_dir) -> dict[str, list]:
    return (
        pq.read_table(f"{data_dir}/claim_feed.parquet")
        .drop_columns(["drop_date", "received_at"])
        .to_pydict()
    )


@pytest.fixture(scope="module")
def claims(data_dir) -> list[dict]:
    return (
        run_sql_spec(data_dir, "claims_current")
        .drop_columns("processed_at")
        .to_pylist()
    )


def is_close_count(estimate: int, exact: int) -> bool:
    return abs(estimate - exact) <= max(0.05 * exact, 2) and (estimate == 0) == (
        exact == 0
    )


def test_approx_distinct_counts_are_within_five_percent(spark, data_dir, feed):
    actual = to_sorted_tuples(profile_distinct_approx(spark, data_dir))
    assert [column for column, *_ in actual] == sorted(feed)
    for column, value_count, estimate in actual:
        values = [
            value
            for value in feed[column]
            if value is not None and value not in MISSING_MARKERS
        ]
        assert value_count == len(values)
        assert is_close_count(estimate, len(set(values))), column


def test_duplicate_rows_do_not_change_approx_distinct_counts(spark, varied_dir):
    feed_df = load_table(spark, varied_dir, "claim_feed")
    columns = ["record_id", "patient_id", "state"]
    expected_df = estimate_distinct(feed_df, columns)
    actual_df = estimate_distinct(feed_df.union(feed_df).repartition(7), columns)
    assert to_sorted_tuples(
        expected_df, "column_name", "approx_distinct"
    ) == to_sorted_tuples(actual_df, "column_name", "approx_distinct")


def test_profile_reports_all_frequent_values_and_excludes_rare_values(
    spark, data_dir, feed
):
    total_rows = len(feed["record_id"])
    exact_counts = Counter(
        (column, value)
        for column in FEED_TEXT_COLUMNS
        for value in feed[column]
        if value is not None
    )
    actual = {
        (column, value): counts
        for column, value, *counts in to_sorted_tuples(
            profile_frequent_values_approx(spark, data_dir)
        )
    }
    assert {
        key for key, count in exact_counts.items() if count >= 0.005 * total_rows
    } <= set(actual)
    for key, (estimate, row_count) in actual.items():
        assert row_count == total_rows
        assert (
            abs(estimate - exact_counts[key])
            <= 0.0025 * total_rows
            <= exact_counts[key]
        )


def test_patients_are_counted_once_at_each_rollup_level(spark, data_dir, claims):
    groups = defaultdict(list)
    for claim in claims:
        if claim["patient_id"] is not None and claim["year"] is not None:
            state = "Unknown" if claim["state"] is None else claim["state"]
            for group in [
                ("state_year", state, claim["year"]),
                ("state", state, None),
                ("all", None, None),
            ]:
                groups[group].append(claim["patient_id"])
    actual = {
        row[:3]: row[3:]
        for row in to_sorted_tuples(patients_served_approx(spark, data_dir))
    }
    assert actual.keys() == groups.keys()
    for group, (claim_count, estimate) in actual.items():
        assert claim_count == len(groups[group])
        assert is_close_count(estimate, len(set(groups[group])))


def test_approx_quantiles_are_observed_values_within_rank_tolerance(
    spark, data_dir, claims
):
    groups = defaultdict(list)
    for claim in claims:
        groups[claim["claim_type"], claim["year"]].append(
            claim["avg_spending_hospital"]
        )
    actual = {
        row[:2]: row[2:]
        for row in to_sorted_tuples(spending_quantiles_approx(spark, data_dir))
    }
    assert actual.keys() == groups.keys()
    for group, (count, min_value, max_value, *estimates) in actual.items():
        values = sorted(groups[group])
        assert (count, min_value, max_value) == (len(values), values[0], values[-1])
        assert estimates == sorted(estimates)
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            ranks = range(
                bisect.bisect_left(values, estimate) + 1,
                bisect.bisect_right(values, estimate) + 1,
            )
            assert any(
                abs(rank - quantile * count) <= 0.005 * count + 1 for rank in ranks
            )


def test_review_sample_has_expected_size_per_facility_and_is_unbiased(
    spark, data_dir, claims
):
    ids_by_facility = defaultdict(list)
    for claim in sorted(claims, key=lambda claim: claim["claim_id"]):
        ids_by_facility[claim["facility_id"]].append(claim["claim_id"])
    sample = to_sorted_tuples(
        claims_review_sample(spark, data_dir),
        "facility_id",
        "claim_id",
        "facility_claims",
        "weight",
    )
    assert len(set(sample)) == len(sample)
    assert Counter(row[0] for row in sample) == {
        facility: min(len(ids), 20) for facility, ids in ids_by_facility.items()
    }
    assert all(
        size == len(ids_by_facility[facility]) and weight == size / min(size, 20)
        for facility, _, size, weight in sample
    )
    relative_ranks = [
        (ids_by_facility[facility].index(claim_id) + 0.5) / size
        for facility, claim_id, size, _ in sample
        if size > 20
    ]
    assert not relative_ranks or abs(
        statistics.mean(relative_ranks) - 0.5
    ) <= 1.5 / math.sqrt(len(relative_ranks))


def test_review_sample_depends_on_seed_not_partitioning(spark, awkward_dir):
    claims_df = claims_current(spark, awkward_dir)
    baseline = to_sorted_tuples(review_sample(claims_df, 2, seed=5))
    assert (
        to_sorted_tuples(review_sample(claims_df.repartition(5, "period"), 2, seed=5))
        == baseline
    )
    assert to_sorted_tuples(review_sample(claims_df, 2, seed=6)) != baseline
