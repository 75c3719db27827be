"""Test column expressions against Python's string, datetime and hash functions."""

import random
import sys
from datetime import UTC, datetime, timedelta, timezone

import pytest
from pyspark.sql.functions import col, lit

from haulcast.functions import codes, times
from haulcast.functions.geo import distance_km
from haulcast.functions.json_text import parse_json_object
from haulcast.functions.keys import natural_key, format_double
from haulcast.functions.responses import delivery_status
from haulcast.functions.text import (
    WHITE_SPACE,
    first_item,
    null_if_empty,
    strip,
    truncate,
)
from tests.builders import create_df, hash_key

TIMES = [
    datetime(2026, 4, 2, 12),
    datetime(2026, 4, 2, 12, 0, 10, 100000),
    datetime(2026, 4, 2, 23, 59, 59, 999999),
    datetime(2026, 4, 2, 0, 0, 0, 1),
    datetime(2026, 3, 8, 2, 30),
    datetime(2026, 11, 1, 1, 30),
    datetime(1969, 12, 31, 23, 59, 59, 500000),
    datetime(1, 1, 1),
    datetime(9999, 12, 31, 23, 59, 59),
]


@pytest.fixture
def evaluate(spark):
    def run(function, values, data_type="string"):
        df = create_df(spark, f"value {data_type}", [(value,) for value in values])
        return [row[0] for row in df.select(function(col("value"))).collect()]

    return run


def test_natural_key_hashes_parts_in_order(evaluate):
    keys = evaluate(lambda part: natural_key(lit("a"), part, lit("z")), ["é", "", None])
    assert keys == [
        hash_key("a", "é", "z"),
        hash_key("a", "", "z"),
        hash_key("a", "", "z"),
    ]


def test_format_double_matches_python_repr(evaluate):
    rng = random.Random(1)
    numbers = [
        0.0,
        -0.0,
        1e-5,
        -2.5e-5,
        4e-4,
        1e-4,
        0.001,
        10.0,
        1e7,
        418440430.0,
        1e16,
        1.5e100,
    ]
    numbers += [1.25e-11, 1e-100, float("nan"), float("inf"), float("-inf")]
    numbers += [round(rng.uniform(-180, 180), rng.randrange(17)) for _ in range(3000)]
    numbers += [
        round(rng.uniform(-1, 1) / 10 ** rng.randrange(8), 9) for _ in range(1000)
    ]
    assert evaluate(format_double, numbers, "double") == [
        repr(number) for number in numbers
    ]


def test_timestamp_formatting_matches_isoformat(evaluate):
    assert evaluate(times.format_iso, TIMES, "timestamp_ntz") == [
        t.isoformat() for t in TIMES
    ]
    expected_utc = [f"{time.isoformat(timespec='seconds')}Z" for time in TIMES]
    assert evaluate(times.format_utc, [*TIMES, None], "timestamp_ntz") == [
        *expected_utc,
        None,
    ]


def test_timestamp_arithmetic_ignores_session_timezone(evaluate):
    def seconds_since_first(time):
        return times.seconds_between(times.timestamp_ntz_literal(TIMES[0]), time)

    expected = [(time - TIMES[0]).total_seconds() for time in TIMES]
    assert evaluate(seconds_since_first, TIMES, "timestamp_ntz") == expected
    assert (
        evaluate(lambda t: times.to_utc(times.to_zoned(t)), TIMES, "timestamp_ntz")
        == TIMES
    )


def test_as_utc_converts_aware_datetimes_and_treats_naive_as_utc():
    eastern = datetime(2026, 4, 2, 8, tzinfo=timezone(timedelta(hours=-4)))
    assert (
        times.as_utc(eastern) == times.as_utc(TIMES[0].replace(tzinfo=UTC)) == TIMES[0]
    )
    assert times.as_utc(TIMES[0]) == TIMES[0]


def test_parse_iso_requires_utc_offset(evaluate):
    cases = {
        "2026-03-08T02:30:00Z": datetime(2026, 3, 8, 2, 30),
        "2026-03-08T08:00:00.25+05:30": datetime(2026, 3, 8, 2, 30, 0, 250000),
        "2026-03-07T21:30:00-0500": datetime(2026, 3, 8, 2, 30),
        "2026-03-08T02:30:00": None,
        "2026-02-30T02:30:00Z": None,
        "2026": None,
    }
    assert evaluate(times.parse_iso, cases) == list(cases.values())


def test_strip_handles_all_unicode_whitespace(evaluate):
    assert set(WHITE_SPACE) == {
        c for c in map(chr, range(sys.maxunicode)) if c.isspace()
    }
    assert evaluate(strip, [f"{WHITE_SPACE}à b{WHITE_SPACE}", WHITE_SPACE]) == [
        "à b",
        "",
    ]


def test_string_helpers(evaluate):
    assert evaluate(null_if_empty, ["", " ", None]) == [None, " ", None]
    assert evaluate(first_item, ["a ,b", ",b", "a", "", None]) == [
        "a ",
        "",
        "a",
        "",
        None,
    ]
    truncated = evaluate(lambda text: truncate(text, 2, "…"), ["🚚🚚", "🚚🚚🚚", None])
    assert truncated == ["🚚🚚", "🚚🚚…", None]


def test_event_and_reason_codes_fall_back_to_defaults(evaluate):
    types = [
        "Driver Arrival",
        "Bobtail Out",
        "Notification",
        "driver arrival",
        "",
        None,
    ]
    assert evaluate(codes.event_code, types) == ["X3", "X1", "A9", "A9", "A9", "A9"]
    assert evaluate(codes.is_mapped, types) == [True, True, True, False, False, False]
    assert evaluate(codes.reason_code, ["WX", " ", "", None]) == ["WX", " ", "NS", "NS"]
    assert evaluate(codes.stop_number, [5, 1, 0, -1, None], "int") == [
        5,
        1,
        None,
        None,
        None,
    ]


@pytest.mark.parametrize(
    ("status", "response_codes"),
    [
        ("sent", [200, 204, 299]),
        ("failed_transient", [None, 300, 399, 408, 425, 429, 500, 599]),
        ("failed_permanently", [-1, 102, 199, 400, 401, 407, 409, 499, 600]),
    ],
)
def test_response_codes_map_to_delivery_status(evaluate, status, response_codes):
    assert set(evaluate(delivery_status, response_codes, "int")) == {status}


def test_parse_json_object_requires_single_complete_object(evaluate):
    # Synthetic malformed input.
    malformed = [
        None,
        "",
        "text",
        "null",
        "1",
        "[]",
        '[{"a":"1"}]',
        '{"a":"1"',
        "{'a':'1'}",
    ]
    malformed += [
        '{"a":"1"} tail',
        '{"a":"1"}]',
        '{"a":"1"},{}',
        '{"a":"1"}{}',
        '{"a":NaN}',
    ]
    valid = [' {"a":"1","b":[{}]}\n', "{}"]
    parsed = evaluate(
        lambda text: parse_json_object(text, "a STRING"), valid + malformed
    )
    assert [value.a for value in parsed[:2]] == ["1", None]
    assert parsed[2:] == [None] * len(malformed)


def test_distances_along_the_equator(evaluate):
    zero = lit(0.0)
    actual = evaluate(
        lambda lon: distance_km(zero, zero, zero, lon), [1.0, 180.0, None], "double"
    )
    assert actual == [pytest.approx(111.19493), pytest.approx(20015.087), None]
