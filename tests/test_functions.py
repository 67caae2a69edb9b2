"""Edge-case tests for column expressions."""

import datetime as dt
import json
import math

import pytest
from pyspark.sql import functions as F

from gatelens.alerts.attribution import decode_factors
from gatelens.alerts.cold_start import REQUIRED_KEYS, score_cold_start_requests
from gatelens.desk.verdicts import validate_submissions
from gatelens.functions import clock
from gatelens.functions.geo import great_circle_km
from gatelens.functions.labels import score_to_level, argmax_class
from gatelens.functions.numbers import mean_of_tenths
from gatelens.functions.search import array_literal, count_below
from gatelens.functions.text import bearing_degrees, command_tokens, entropy_bits
from tests.support import START, make_df, rows_of


def apply(spark, expression, values, data_type):
    """Evaluate the expression with each value as column ``x`` and return the results."""
    df = make_df(spark, [{"x": value} for value in values], f"x {data_type}")
    return [row["y"] for row in rows_of(df.select(expression.alias("y")))]


def test_timestamps_in_dst_gap_are_not_shifted(spark):
    timestamps = [
        dt.datetime(2025, 3, 9, 2, 30, 0, 999_999),
        dt.datetime(1969, 12, 31, 23, 59, 59, 1_500),
    ]
    hour_start = clock.from_micros(clock.floor_to(clock.to_micros("x"), clock.HOUR))

    assert (
        apply(
            spark, clock.from_micros(clock.to_micros("x")), timestamps, "timestamp_ntz"
        )
        == timestamps
    )
    assert apply(spark, hour_start, timestamps, "timestamp_ntz") == [
        dt.datetime(2025, 3, 9, 2),
        dt.datetime(1969, 12, 31, 23),
    ]
    assert apply(spark, clock.iso_millis("x"), timestamps, "timestamp_ntz") == [
        "2025-03-09T02:30:00.999",
        "1969-12-31T23:59:59.001",
    ]


def test_command_entropy(spark):
    long_sequence = "|".join(map(str, range(4096)))
    cases = {
        None: 0,
        "": 0,
        "|": 0,
        "a|a|a": 0,
        "a|A": 1,
        "a|": 1,
        "a||b|a": 1.5,
        long_sequence: 12,
    }
    results = apply(spark, entropy_bits(command_tokens(F.col("x"))), cases, "string")

    assert results == list(cases.values())
    assert all(math.copysign(1, value) == 1 for value in results)


def test_antipodal_distance_is_half_earth_circumference(spark):
    latitudes = [i / 7 for i in range(630)]
    distance = great_circle_km(F.col("x"), F.lit(10.0), -F.col("x"), F.lit(-170.0))

    assert apply(spark, distance, latitudes, "double") == pytest.approx(
        [math.pi * 6371] * 630
    )
    assert apply(spark, distance, [None], "double") == [None]


@pytest.mark.parametrize(
    "values, decimals, mean",
    [
        ([0.1, 0.2], 1, 0.2),
        ([0.2, 0.3], 1, 0.2),
        ([-0.2, -0.3], 1, -0.2),
        ([0.1, 0, 0, 0], 2, 0.02),
        ([], 1, None),
    ],
)
def test_means_are_rounded_half_to_even(spark, values, decimals, mean):
    assert apply(spark, mean_of_tenths("x", decimals), values, "double") == [mean]


def test_bearing_uses_utf16_code_units_and_wraps(spark):
    long_name_hash = sum(ord("z") * 31**power for power in range(300)) % 2**32
    expected = [97, (31 * 0xD83D + 0xDE00) % 360, long_name_hash % 360]
    assert (
        apply(spark, bearing_degrees(F.col("x")), ["a", "😀", "z" * 300], "string")
        == expected
    )


def test_risk_level_lower_bounds_are_inclusive(spark):
    cases = {
        0.0: "Low",
        39.99: "Low",
        40.0: "Medium",
        65.0: "High",
        84.96: "High",
        85.0: "Critical",
    }
    assert apply(spark, score_to_level(F.col("x")), cases, "double") == list(
        cases.values()
    )


def test_argmax_returns_first_class_on_tie(spark):
    predicted_class = argmax_class(F.col("x"), ["a", "b", "c"])
    assert apply(
        spark, predicted_class, [[0.2, 0.4, 0.4], [0.1, 0.2, 0.7]], "array<double>"
    ) == ["b", "c"]


@pytest.mark.parametrize("ascending", [[], [4], [1, 3, 3, 3, 5, 6, 6, 8]])
def test_binary_search(spark, ascending):
    counts = [
        count_below(
            array_literal(ascending, "int"),
            len(ascending),
            F.col("x"),
            or_equal=inclusive,
        )
        for inclusive in (0, 1)
    ]
    expected = [
        [sum(item < x for item in ascending), sum(item <= x for item in ascending)]
        for x in range(10)
    ]
    assert apply(spark, F.array(*counts), range(10), "int") == expected


# Synthetic suffixes that try to break out of the JSON array the input is interpolated into.
JSON_INJECTION_PAYLOADS = [
    '],"x":[1',
    '],"closed":true} junk',
    ',{}],"values":[{},{}',
    ',[]],"values":[[],[]',
    ",{}]}",
    ",",
    "}",
]


def test_decode_factors_requires_well_formed_json_array(spark):
    entry = '{"feature": "off_hours", "contribution_pct": 12.5, "direction": "increases risk"}'
    # Synthetic inputs that are deliberately empty or malformed.
    bad_inputs = [
        None,
        "",
        "[]",
        "null",
        entry,
        f"[{entry}",
        f'[{entry}, {{"feat',
        f"[{entry}] x",
        f"[{entry}],[]",
    ]
    bad_inputs += [f"[{entry}]{payload}" for payload in JSON_INJECTION_PAYLOADS]
    *empty_results, valid_result = apply(
        spark, decode_factors(F.col("x")), [*bad_inputs, f" [{entry}]\n"], "string"
    )

    assert empty_results == [[]] * len(bad_inputs)
    assert valid_result == [
        {
            "feature": "off_hours",
            "contribution_pct": 12.5,
            "direction": "increases risk",
        }
    ]


def make_requests_df(spark, bodies):
    rows = [
        {"request_id": i, "received_at": START, "body": body}
        for i, body in enumerate(bodies)
    ]
    return make_df(
        spark, rows, "request_id long, received_at timestamp_ntz, body string"
    )


def test_verdict_validation_accepts_well_formed_and_rejects_malformed_bodies(spark):
    prefix = '{"event_id":"e","verdict":"ignore"'
    note_cases = {
        '{"a":1,"a":2}': None,
        "1e999999": None,
        "null": None,
        '["s"]': None,
        '"5"': "5",
        '""': "",
    }
    note_cases |= {
        r'"s \" \\"': 's " \\',
        '"first","n\\u006fte":"last"': "last",
        json.dumps('"' * 50_000): '"' * 50_000,
    }
    malformed = [prefix + "}" + payload for payload in JSON_INJECTION_PAYLOADS] + [
        None,
        "",
        "null",
        "[]",
        '"text"',
        prefix,
    ]
    malformed += [
        f'{prefix},"note":{note}}}'
        for note in ("'a'", "NaN", "01", '"\n"', r'"\x"', '{"a":}', r'["\x"]')
    ]
    bodies = [f'{prefix},"note":{note}}}' for note in note_cases] + malformed
    results = (
        validate_submissions(make_requests_df(spark, bodies))
        .orderBy("request_id")
        .collect()
    )

    assert [row.reason for row in results] == [None] * len(note_cases) + [
        "malformed_body"
    ] * len(malformed)
    assert [row.note for row in results[: len(note_cases)]] == list(note_cases.values())


def test_scoring_request_checks_required_keys_regardless_of_values(spark, catalog):
    body = '{"entity_id":7,"resource_accessed":null,"authentication_method":[],"session_duration":{"a":1,"a":2}}'
    bodies = [body, *[body + payload for payload in JSON_INJECTION_PAYLOADS]]
    valid_row, *malformed_rows = (
        score_cold_start_requests(make_requests_df(spark, bodies), catalog)
        .orderBy("request_id")
        .collect()
    )

    assert (valid_row.missing_fields, valid_row.entity_id, valid_row.anomaly_score) == (
        [],
        None,
        0.5,
    )
    assert all(
        row.missing_fields == list(REQUIRED_KEYS) and row.risk_score is None
        for row in malformed_rows
    )
