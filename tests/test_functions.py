"""Edge-case tests for the column expressions."""

import hashlib
import math
from collections import Counter
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql.functions import col

from matinee.functions import draws, labels, numbers, parsing, times
from tests.building import make_df_from_tuples
from tests.comparing import collect_rows


@pytest.fixture
def maps(spark):
    """Return a helper asserting that an expression maps each dict key, of the given type, to its value."""

    def assert_mapping(expression, data_type, expected):
        input_df = make_df_from_tuples(spark, zip(expected), value=data_type)
        results = [
            value
            for (value,) in collect_rows(input_df.select(expression(col("value"))))
        ]
        assert dict(zip(expected, results)) == expected

    return assert_mapping


def test_rating_category(maps):
    maps(
        lambda rating: labels.rating_category(numbers.nan_to_null(rating)),
        "double",
        {
            8.0: "Excellent",
            7.996: "Good",
            6.5: "Good",
            5.0: "Average",
            None: "Poor",
            math.nan: "Poor",
        },
    )


def test_time_of_day(maps):
    label_by_hour = {
        6: "Morning",
        11: "Morning",
        12: "Afternoon",
        17: "Afternoon",
        18: "Evening",
        22: "Evening",
    }
    maps(
        labels.time_of_day,
        "int",
        label_by_hour | dict.fromkeys([-1, 5, 23, 24, None], "Night"),
    )


def test_feed_genre(maps):
    maps(
        labels.feed_genre,
        "string",
        {"popular": "Action", "Popular": "Other", None: "Other"},
    )


def test_user_label(maps):
    maps(
        labels.user_label, "bigint", {7: "user_007", 1000: "user_1000", -7: "user_-07"}
    )


def test_completion_score(maps):
    maps(labels.completion_score, "double", {5.0: 0.7, 9.0: 0.9, None: 0.9})


def test_rounded_ratio_rounds_once_half_away_from_zero(spark):
    cases = [
        (Decimal("140107.00"), 20_001),
        (Decimal("0.25"), 2),
        (Decimal("-0.25"), 2),
        (Decimal(1), 0),
    ]
    input_df = make_df_from_tuples(spark, cases, total="decimal(10,4)", size="bigint")
    ratios_df = input_df.select(numbers.rounded_ratio(col("total"), col("size"), 2))
    assert collect_rows(ratios_df) == [(7.0,), (0.13,), (-0.13,), (None,)]


def test_timestamps_in_dst_gap_are_not_shifted(maps):
    gap_timestamp = datetime(2024, 3, 10, 2, 30, 59, 999_999)
    maps(
        times.timestamp_text,
        "timestamp_ntz",
        {gap_timestamp: "2024-03-10 02:30:59", None: None},
    )
    maps(
        times.hour_start,
        "timestamp_ntz",
        {gap_timestamp: datetime(2024, 3, 10, 2), None: None},
    )
    maps(times.week_start, "timestamp_ntz", {gap_timestamp: date(2024, 3, 4)})
    maps(times.weekday_name, "timestamp_ntz", {gap_timestamp: "Sunday", None: None})
    maps(times.month_name, "timestamp_ntz", {gap_timestamp: "March", None: None})


def test_parse_date(maps):
    invalid = [
        "2023-02-29",
        "0000-01-01",
        "2024-2-9",
        "2024",
        "2024-02-09\n",
        "2024-02-09 10:00",
        "",
        None,
    ]
    maps(
        parsing.parse_date,
        "string",
        {"2024-02-29": date(2024, 2, 29)} | dict.fromkeys(invalid),
    )


def test_integer_lists_are_parsed_without_eval(maps):
    # Synthetic inputs, including a code injection attempt that must not be executed.
    invalid = [
        "[28,]",
        "[28.0]",
        "[null]",
        "28, 12",
        "[28] x",
        "__import__('os').getcwd()",
        "",
        None,
    ]
    long_list = f"[{', '.join(['5'] * 20_000)}]"
    valid = {
        " [28,-1] ": [28, -1],
        "[]": [],
        "[1, 99999999999]": [1, None],
        long_list: [5] * 20_000,
    }
    maps(parsing.parse_integer_list, "string", valid | dict.fromkeys(invalid))
    maps(
        parsing.first_list_item,
        "string",
        {"[28, 12]": 28, "[]": None} | dict.fromkeys(invalid),
    )


def test_split_csv_line(maps):
    long_field = "x" * 99_999
    lines = {
        ",": ["", ""],
        '"",': ["", ""],
        '"a,""b""", c': ['a,"b"', " c"],
        f'"{long_field}",': [long_field, ""],
    }
    maps(
        parsing.split_csv_line,
        "string",
        lines | dict.fromkeys(['"a,b', '"a"b,c', 'a"b,c']),
    )


def test_parse_json_object_requires_single_complete_object(maps):
    # Synthetic inputs, deliberately malformed in ways that a lenient parser would accept.
    invalid = [
        '{"a": 1',
        '{"a": 1}}',
        '{"a": 1} x',
        '{"a": 1},{}',
        '{"a": 1},"b": 2',
        "{'a': 1}",
        '[{"a": 1}]',
    ]
    maps(
        lambda text: parsing.parse_json_object(text, "a int"),
        "string",
        {' {"a": 1, "b": {"a": 2}}\n': {"a": 1}, "{}": {"a": None}, "null": None}
        | dict.fromkeys(invalid),
    )


@pytest.mark.parametrize("choices", [1, 91, 2**31 - 1, 2**40 + 3])
def test_uniform_index_matches_md5_reference(maps, choices):
    def compute_expected_index(key):
        digest = hashlib.md5(
            f"7:salt:{'' if key is None else key}".encode()
        ).hexdigest()
        return int(digest[:8], 16) * choices >> 32

    maps(
        lambda key: draws.uniform_index(
            draws.seeded_hash(key, "salt", seed=7), choices
        ),
        "bigint",
        {key: compute_expected_index(key) for key in [None, -(2**63), *range(40)]},
    )


def test_weighted_index_distribution_matches_weights(spark):
    samples_df = spark.range(20_000).select(
        draws.weighted_index(draws.seeded_hash(col("id"), "x"), [1, 0, 3])
    )
    assert Counter(collect_rows(samples_df)) == pytest.approx(
        {(0,): 5_000, (2,): 15_000}, rel=0.04
    )
