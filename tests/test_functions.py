"""Tests that check column expressions against the standard library and hand-picked cases."""

import csv
import hashlib
import io
import itertools
import random
from datetime import date, datetime, timezone

import pytest
from pyspark.sql.functions import transform

from carestrata.functions.cohorts import age_group, calendar_age
from carestrata.functions.csv_text import csv_cells, csv_header_line, split_csv_lines
from carestrata.functions.dates import (
    CLAIM_DATE_FORMATS,
    TRIAL_DATE_FORMATS,
    parse_date,
    parse_instant,
    period_end_text,
)
from carestrata.functions.text import (
    is_missing,
    coalesce_sentinel,
    parse_integer,
    parse_number,
    salted_hash,
    sanitize_name,
    sanitized,
    target_id,
)
from tests.support import evaluate, settings


def assert_expression_results(spark, expression, cases: dict) -> None:
    assert dict(zip(cases, evaluate(spark, expression, list(cases)))) == cases


def test_name_sanitization_matches_between_python_and_spark(spark):
    cases = {"Bed Days (ICU)": "bed_days_icu", "Payer-Code": "payer_code"}
    cases |= {"A - B ": "a___b_", "RÉV. %": "rév._%", "": ""}
    assert_expression_results(spark, sanitized, cases)
    assert {name: sanitize_name(name) for name in cases} == cases
    assert all(
        sanitize_name(sanitized_name) == sanitized_name
        for sanitized_name in cases.values()
    )


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_parse_number_accepts_only_finite_decimals(spark, ansi):
    valid_inputs = [
        "0",
        "007",
        "12.50",
        " -3 ",
        "+.5",
        "5.",
        "1e3",
        "1E-400",
        "9" * 40,
        "0." + "1" * 40,
    ]
    invalid_inputs = [
        "",
        " ",
        ".",
        "1.2.3",
        "1e",
        "1e999",
        "9" * 400,
        "NaN",
        "Infinity",
        "1d",
        "0x1p3",
        "5\n",
        "$5",
        "٣",
        None,
    ]
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        assert_expression_results(
            spark,
            parse_number,
            {text: float(text) for text in valid_inputs}
            | dict.fromkeys(invalid_inputs),
        )


def test_unparseable_amounts_default_to_sentinel(spark):
    assert_expression_results(
        spark,
        lambda text: coalesce_sentinel(parse_number(text)),
        {"42.25": 42.25, "0": 0.0, "n/a": -1.0, None: -1.0},
    )


def test_parse_integer_accepts_only_64_bit_integers(spark):
    assert_expression_results(
        spark,
        parse_integer,
        {" +7 ": 7, str(-(2**63)): -(2**63), str(2**63): None, "7.0": None, "": None},
    )


def test_missing_markers_match_exactly(spark):
    assert_expression_results(
        spark,
        is_missing,
        {
            None: True,
            "": True,
            "N/A": True,
            " NA": False,
            "Null": False,
            "Not Available": False,
        },
    )


def test_period_end_text_returns_second_delimited_field(spark):
    texts = [
        "".join(chars)
        for length in range(8)
        for chars in itertools.product(" -é", repeat=length)
    ]
    assert_expression_results(
        spark,
        period_end_text,
        {text: [*text.split(" - "), None][1] for text in texts} | {None: None},
    )


def test_claim_date_parsing_matches_python_date(spark):
    cases = {
        "24-1-1": None,
        "1/1/24": None,
        "2024-01": None,
        "2024-01-01 x": None,
        "2024-001-1": None,
        None: None,
    }
    for year, month, day in itertools.product(
        [1500, 1900, 2000, 2023, 2024], range(14), [0, 1, 9, 28, 29, 30, 31, 32]
    ):
        try:
            expected = date(year, month, day)
        except ValueError:
            expected = None
        date_strings = [
            f"{month}/{day}/{year}",
            f" {month:02}/{day:02}/{year} ",
            f"{year}-{month}-{day}",
        ]
        cases |= dict.fromkeys(date_strings, expected)
    assert_expression_results(
        spark, lambda text: parse_date(text, CLAIM_DATE_FORMATS), cases
    )


def test_trial_dates_without_day_default_to_first_of_month(spark):
    valid_cases = dict.fromkeys(
        ["2019-4", "2019-04-01", "April 2019", " APRIL 2019 "], date(2019, 4, 1)
    )
    invalid_cases = dict.fromkeys(
        ["Apr 2019", "2019", "April  2019", "2019-13", "Smarch 2019", ""]
    )
    assert_expression_results(
        spark,
        lambda text: parse_date(text, TRIAL_DATE_FORMATS),
        valid_cases | invalid_cases,
    )


def test_parse_instant_requires_seconds_and_timezone(spark):
    midnight = datetime(2025, 1, 1, tzinfo=timezone.utc)
    cases = dict.fromkeys(
        ["2025-01-01T00:00:00Z", "2024-12-31T18:30:00-05:30"], midnight
    )
    cases |= dict.fromkeys(
        [
            "2025-01-01",
            "2025-01-01T00:00:00",
            "2025-01-01T00:00Z",
            "2025-02-30T00:00:00Z",
        ]
    )
    assert_expression_results(spark, parse_instant, cases)


def test_age_uses_calendar_years_and_first_matching_age_group(spark):
    assert_expression_results(
        spark,
        lambda birth_date: calendar_age(birth_date.cast("date"), date(2024, 1, 1)),
        {"2023-12-31": 1, "2025-01-01": -1},
    )
    groups = dict.fromkeys(["-1", "17"], "Pediatric (0-17)") | dict.fromkeys(
        ["18", "35"], "Young Adult (18-35)"
    )
    groups |= dict.fromkeys(["36", "65"], "Adult (35-65)") | dict.fromkeys(
        ["66", None], "Senior (65+)"
    )
    assert_expression_results(spark, lambda age: age_group(age.cast("int")), groups)
    assert_expression_results(
        spark,
        lambda age: age_group(age.cast("int"), "Unknown"),
        {None: "Unknown", "66": "Senior (65+)"},
    )


def test_reference_id_extraction_and_salted_hash(spark):
    assert_expression_results(
        spark,
        target_id,
        {
            "Patient/a": "a",
            "urn:uuid:b": "b",
            "x:y/z:c": "c",
            "d": "d",
            "Patient/": "",
            None: None,
        },
    )
    # Dummy salt, used only in this test.
    expected_hash = hashlib.sha256("pepper:é".encode()).hexdigest()
    assert_expression_results(
        spark,
        lambda text: salted_hash(text, "pepper"),
        {"é": expected_hash, None: None},
    )


@pytest.mark.parametrize("quoting", [csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
def test_csv_cells_round_trip_through_csv_writer(spark, quoting):
    rng, cases = random.Random(1), {}
    for _ in range(300):
        records = [
            ["".join(rng.choices('a," \\é𝒜', k=rng.randrange(5))) for _ in range(3)]
            for _ in range(3)
        ]
        buffer = io.StringIO()
        csv.writer(
            buffer, quoting=quoting, lineterminator=rng.choice(["\n", "\r\n"])
        ).writerows(records)
        cases[buffer.getvalue()] = records
    assert_expression_results(
        spark, lambda text: transform(split_csv_lines(text), csv_cells), cases
    )


def test_long_quoted_cell_is_not_truncated(spark):
    assert_expression_results(
        spark, csv_cells, {'a,"' + 'x,""' * 50_000 + '",b': ["a", 'x,"' * 50_000, "b"]}
    )


def test_csv_header_is_first_non_blank_line(spark):
    headers = dict.fromkeys(
        ["a,b", "a,b\r\n1,2", "\ufeffa,b\n", "\ufeff\r\n  \na,b\n1,2"], "a,b"
    )
    assert_expression_results(
        spark, csv_header_line, headers | dict.fromkeys([None, "", "\ufeff", " \n"])
    )
