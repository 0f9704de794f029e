from datetime import date, datetime, timedelta

import pytest
from pyspark.sql.functions import col, parse_json

from lakeworks.functions import numbers, payloads, text, times
from lakeworks.operators.nested import with_json_object
from tests.support import rows, table

NAN, INFINITY = float("nan"), float("inf")


@pytest.fixture
def check(spark):
    """Assert that a column function maps each key of ``cases`` to its value."""

    def assert_cases(column_fn, cases, input_type="string"):
        df = table(spark, f"value {input_type}", [(value,) for value in cases])
        results = [result for (result,) in df.select(column_fn(col("value"))).collect()]
        assert dict(zip(cases, results)) == cases

    return assert_cases


def test_normalize_status_maps_variants(check):
    cases = {
        "O.P.": "operational",
        "Operational\n": "operational",
        "Degraded (off)": "degraded",
        "shut-off": "offline",
        "non-operational": "unknown",
        "oper": "unknown",
        None: "unknown",
    }
    check(text.normalize_status, cases)


def test_parse_number_strips_non_numeric_characters(check):
    cases = {
        "$1,204.50": 1204.5,
        "3.5 hrs": 3.5,
        "-$7": -7.0,
        "1e3": 13.0,
        "(12)": 12.0,
    }
    check(
        numbers.parse_number,
        cases | dict.fromkeys(["tbd", "2.5 hrs.", "1-2", "", None]),
    )


def test_spelled_number_rejects_java_specific_literals(check):
    cases = {"1e3": 1000.0, "-.5": -0.5, "+2.": 2.0}
    check(
        numbers.spelled_number,
        cases | dict.fromkeys(["1d", "NaN", "0x1p3", "1,5", "7\n", ""]),
    )


def test_parse_timestamp_handles_mixed_formats(check):
    expected = datetime(2025, 3, 4, 7, 5)
    valid = ["2025-03-04 07:05:00", "2025-03-04T07:05:00", "03/04/2025 07:05"]
    valid += ["04-mAR-2025 07:05"]
    invalid = [
        "27/12/2025 14:00",
        "2025-02-30 00:00:00",
        "2025-03-04 24:00:00",
        "2025-03-04",
    ]
    check(
        times.parse_timestamp, dict.fromkeys(valid, expected) | dict.fromkeys(invalid)
    )


def test_parse_timestamp_accepts_custom_formats(check):
    formats = ["d MMMM yyyy, h:mm a", "yyyyMMdd[ HH:mm]"]
    cases = {
        "4 March 2025, 7:05 PM": datetime(2025, 3, 4, 19, 5),
        "20250304": datetime(2025, 3, 4),
    }
    check(lambda value: times.parse_timestamp(value, formats), cases)


def test_timestamps_ignore_session_timezone_dst(check):
    dst_gap_ts = datetime(2025, 3, 9, 2, 30)
    check(times.parse_timestamp, {"2025-03-09 02:30:00": dst_gap_ts})
    midnight = times.timestamp_ntz_literal(datetime(2025, 3, 9))
    cases = {dst_gap_ts: 2.5, datetime(2025, 3, 9, 12): 12.0}
    check(lambda end: times.elapsed_hours(midnight, end), cases, "timestamp_ntz")


def test_time_buckets_align_to_midnight_before_and_after_epoch(check):
    cases = {
        datetime(2026, 1, 1, 2, 59, 59, 999_999): datetime(2026, 1, 1),
        datetime(2026, 1, 1, 3): datetime(2026, 1, 1, 3),
        datetime(1969, 12, 31, 23, 59, 59, 500_000): datetime(1969, 12, 31, 21),
    }
    check(
        lambda ts: times.time_bucket_start(ts, timedelta(hours=3)),
        cases,
        "timestamp_ntz",
    )


def test_leading_date_parses_iso_date_prefix(check):
    cases = {"2025-11-03T14:20": date(2025, 11, 3), "2025-11-03xyz": date(2025, 11, 3)}
    invalid = ["2025-02-30", "0000-01-01", "2025-1-3", "2025", "", None]
    check(times.leading_date, cases | dict.fromkeys(invalid))


def test_normalize_email_trim_modes(check):
    padded = " \tA@B.example\xa0 "
    check(text.normalize_email, {padded: "\ta@b.example\xa0"})
    check(
        lambda value: text.normalize_email(value, "white_space"),
        {padded: "a@b.example"},
    )


def test_split_words_splits_on_ascii_whitespace(check):
    check(
        text.split_words,
        {" a\r\nb\v c\xa0d ": ["a", "b", "c\xa0d"], " \t": None, None: None},
    )


def test_tier_thresholds_are_exclusive(check):
    thresholds = {"silver": 100, "gold": 1000}
    cases = {1000.01: "gold", 1000.0: "silver", 100.0: "bronze", None: "bronze"}
    check(
        lambda value: numbers.assign_tier(value, thresholds, "bronze"), cases, "double"
    )


def test_round_measure_half_up_and_half_even(check):
    check(lambda v: numbers.round_measure(v, 2), {1.005: 1.01, -0.125: -0.13}, "double")
    check(
        lambda v: numbers.round_measure(v, 2, half_even=True), {0.125: 0.12}, "double"
    )


@pytest.mark.parametrize(
    ("values", "total", "mean"),
    [
        ([0.1, 0.2, -0.3], 0.0, 0.0),
        ([0.1, 0.2, None], 0.3, 0.15),
        ([1e30, 1e30], 2e30, 1e30),
        ([1e-12, 1e-12], 2e-12, 1e-12),
        ([1e302, 1e302], 2e302, 1e302),
        ([1e305, 1e305], 2e305, 1e305),
        ([3 * 0.075], 3 * 0.075, 3 * 0.075),
        ([1.23456789e-9], 1.23456789e-9, 1.23456789e-9),
        ([4e-13, 4e-13], 8e-13, 4e-13),
        ([-3e-25, 1e-25], -3e-25 + 1e-25, (-3e-25 + 1e-25) / 2),
        ([1e-18, 0.0], 1e-18, 5e-19),
        ([1e17, 0.1, -1e17, 0.2], 0.3, 0.075),
        ([9e18, 9e18, 9e18], 2.7e19, 9e18),
        ([-1.0000000000001, -2.0], -3.0000000000001, -1.50000000000005),
        ([6.5388036, 19.9779384], 26.516742, 13.258371),
        ([20000000000.01, -2e10], 0.01, 0.005),
        ([2153541862774.0, 5736776576850.0], 7890318439624.0, 3945159219812.0),
        ([4e9 + 0.01, -4e9, 0.02, 0.01], 0.04, 0.01),
        ([INFINITY, 1.0], INFINITY, INFINITY),
        ([None], None, None),
    ],
)
def test_exact_sums_and_means(spark, values, total, mean):
    df = table(spark, "x double", [(value,) for value in values])
    result_df = df.agg(numbers.exact_sum(col("x")), numbers.exact_mean(col("x")))
    assert rows(result_df) == [(total, mean)]


def test_array_length_and_sum_item_costs(spark):
    arrays = [
        [(3, 0.335)],
        [(2, None), (None, 1.0), None, (1, 2.5)],
        [(2, 1e12)],
        [],
        None,
    ]
    arrays += [[(50_000, 0.0000021)], [(1, 0.004999999)], [(10_000_000, 0.123456789)]]
    df = table(
        spark, "parts array<struct<qty: bigint, price: double>>", [(a,) for a in arrays]
    )
    parts = col("parts")
    result_df = df.select(
        numbers.array_length(parts), numbers.sum_item_costs(parts, "qty", "price")
    )
    high_precision_rows = [(1, 0.11), (1, 0.0), (1, 1234567.89)]
    assert rows(result_df) == [
        (1, 1.01),
        (4, 2.5),
        (1, 2e12),
        (0, 0.0),
        (0, 0.0),
        *high_precision_rows,
    ]


@pytest.mark.parametrize("fields", [None, "a: int", "a: string", "other: int"])
def test_parse_json_object_requires_single_valid_object(check, fields):
    # The malformed documents are synthetic test data.
    malformed = [
        '{"a":1} x',
        '{"a":1}{}',
        '{"a":1}]',
        '{"a":1},{}',
        "{'a':1}",
        '{"a":NaN}',
    ]
    malformed += [
        '{"a":1,}',
        '{"a":tru}',
        '{"a":"\n"}',
        '{"a":"\\x"}',
        '{"a":01}',
        '{"a":[1}',
    ]
    malformed += [
        f'{{"a":1}},{{"end_of_payload":{sentinel}}}] junk'
        for sentinel in ("true", '"0"')
    ]
    cases = dict.fromkeys([*malformed, "[]", "1", "null", "", None], False)
    cases |= dict.fromkeys(["{}", ' \n{"a": [1]}\n'], True)
    check(lambda value: payloads.parse_json_object(value, fields).isNotNull(), cases)


def test_json_parsing_nulls_only_mistyped_values_and_keeps_last_duplicate_key(spark):
    json_strings = ['{"a":1,"A":5,"a":2}', '{"a":1,"a":2,"b":[3,{},4]}']
    df = table(spark, "payload string", [(payload,) for payload in json_strings])
    parsed_df = with_json_object(df, "a: int, b: array<int>")
    assert rows(parsed_df.select("document.*")) == [(2, None), (2, [3, None, 4])]


def test_coerce_to_number_accepts_json_numbers_and_decimal_strings(check):
    cases = {"41.5": 41.5, "1e2": 100.0, '"-3"': -3.0}
    cases |= dict.fromkeys(['"1e2"', '"12,5"', '"NaN"', "true", "[1]", "null"])
    check(lambda value: payloads.coerce_to_number(parse_json(value)), cases)
