"""Tests for column expressions and their helpers. The malformed strings are synthetic."""

import json
import math
from decimal import Decimal

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from payoutlake.functions import rates
from payoutlake.functions.dates import skip_weekend, utc_date, weekday_number
from payoutlake.functions.frequency import frequency_days
from payoutlake.functions.growth import cagr_pct, growth_pct
from payoutlake.functions.numbers import lower_median
from payoutlake.functions.parsing import (
    normalise_frequency,
    normalise_symbol,
    parse_amount,
    parse_date,
    ratio_to_pct,
)
from payoutlake.functions.payloads import (
    is_flat_json_object,
    parse_json_fields,
    with_json_fields,
)
from payoutlake.functions.ranges import alphabetical_bucket
from payoutlake.functions.rates import solve_factors
from payoutlake.session import session_settings
from tests.rows import at, day, collect_dicts, make_dataframe


def evaluate_column_function(spark, function, input_types, inputs):
    column_names = [f"argument{i}" for i in range(len(input_types))]
    df = make_dataframe(
        spark,
        ", ".join(map(" ".join, zip(column_names, input_types, strict=True))),
        inputs,
    )
    return df.select(function(*map(F.col, column_names))).toArrow()[0].to_pylist()


def assert_maps(spark, function, cases, input_type="string"):
    outputs = evaluate_column_function(
        spark, function, [input_type], [(value,) for value in cases]
    )
    assert dict(zip(cases, outputs, strict=True)) == cases


@pytest.fixture(params=["true", "false"])
def either_ansi_mode(spark, request):
    with session_settings(spark, {"spark.sql.ansi.enabled": request.param}):
        yield


def test_normalise_symbol_uppercases_and_trims_only_spaces(spark):
    cases = {
        " aaa ": "AAA",
        "é": "É",
        "a\t": "A\t",
        "a\xa0": "A\xa0",
        " ": "",
        None: None,
    }
    assert_maps(spark, normalise_symbol, cases)


def test_frequencies_are_capitalised_after_spaces_only(spark):
    cases = {
        "SEMI-ANNUAL": "Semi-annual",
        " semi annual": "Semi Annual",
        "échéance": "Échéance",
        "": "",
        None: None,
    }
    assert_maps(spark, normalise_frequency, cases)


def test_only_regular_frequencies_have_an_interval(spark):
    regular_intervals = {
        "Monthly": 30,
        "Quarterly": 91,
        "Semi-annual": 182,
        "Annual": 365,
    }
    assert_maps(
        spark,
        frequency_days,
        regular_intervals | dict.fromkeys(["Semi Annual", "Weekly", "", None]),
    )


@pytest.mark.usefixtures("either_ansi_mode")
def test_parse_date_accepts_only_valid_iso_dates(spark):
    invalid = [
        "",
        "2024-1-5",
        "2024/01/05",
        "2024-01-05 00:00:00",
        "2024-01-05\n",
        " 2024-01-05",
        "2023-02-29",
    ]
    valid = {
        text: day(text)
        for text in ("2024-02-29", "1970-01-01", "0001-01-01", "9999-12-31")
    }
    assert_maps(
        spark, parse_date, valid | dict.fromkeys([*invalid, "0000-01-01", "N/A", None])
    )


@pytest.mark.usefixtures("either_ansi_mode")
def test_parse_amount_rounds_half_up_and_returns_null_for_invalid_input(spark):
    valid = {
        " 0.24 ": "0.24",
        "+.5": "0.5",
        "4.2E-3": "0.0042",
        "-0.0000005": "-0.000001",
        "1e-999999999": "0",
    }
    invalid = [
        "",
        "1,000",
        "$1",
        "NaN",
        "Infinity",
        "-",
        "12345678.5",
        "999999.9999995",
        "1e999999999",
        None,
    ]
    assert_maps(
        spark,
        parse_amount,
        {text: Decimal(valid[text]) for text in valid} | dict.fromkeys(invalid),
    )


EXPONENTS = st.sampled_from(
    [999, 10**4, 10**9, 2**31 - 1, 2**31, 10**30, "٢١٤٧٤٨٣٦٤٧"]
) | st.integers(0, 2**33)
MANTISSAS = st.from_regex(
    r" ?[+-]?[0-9]{0,3}\.?[0-9]{0,3}[eE][+-]?0{0,3}", fullmatch=True
)


@settings(deadline=None, max_examples=15)
@given(st.lists(st.builds("{}{}".format, MANTISSAS, EXPONENTS), min_size=30))
def test_numeric_parsers_do_not_raise_on_any_exponent(spark, raw_values):
    for parse in (parse_amount, ratio_to_pct):
        boundary_values = ["1e2147483647", "1E+2147483647", "1e-2147483647"]
        assert evaluate_column_function(
            spark, parse, ["string"], [(text,) for text in boundary_values + raw_values]
        )[:3] == [None, None, 0]


def test_alphabetical_bucket_preserves_sort_order(spark):
    cases = {
        None: 0,
        "": 0,
        "1": 0,
        "GM": 0,
        "GNA": 1,
        "MZZZ": 1,
        "NAA": 2,
        "ZZZ": 3,
        "É": 3,
    }
    assert_maps(spark, lambda _: alphabetical_bucket("argument0", 4), cases)


def test_ratio_to_pct_rounds_to_ten_decimal_places_before_scaling(spark):
    cases = {
        "0.0042955326": "0.429553",
        "0.00000000495": "0.000001",
        "99999999.9999999999": "10000000000",
    }
    assert_maps(
        spark,
        ratio_to_pct,
        {text: Decimal(cases[text]) for text in cases} | {"100000000": None},
    )


@pytest.mark.usefixtures("far_from_utc")
def test_utc_date_ignores_session_time_zone(spark):
    cases = {
        at(): day("2025-06-01"),
        at(microseconds=-1): day("2025-05-31"),
        None: None,
    }
    assert_maps(spark, utc_date, cases, "timestamp")


def test_weekends_are_skipped(spark):
    friday, saturday, sunday, monday = (
        day(f"2025-06-0{day_of_month}") for day_of_month in (6, 7, 8, 9)
    )
    assert_maps(
        spark,
        skip_weekend,
        {friday: friday, saturday: monday, sunday: monday, monday: monday},
        "date",
    )
    weekday_numbers = evaluate_column_function(
        spark, weekday_number, ["date"], [(friday,), (monday,)]
    )
    assert weekday_numbers[1] == weekday_numbers[0] + 1


def test_growth_pct_rounds_half_away_from_zero_and_requires_positive_base(spark):
    pairs = [
        ("0.25", "0.24"),
        ("2.000001", "2"),
        ("1.999999", "2"),
        ("999999", "0.000001"),
        ("1", "0"),
        ("1", "-1"),
    ]
    growth_rates = evaluate_column_function(
        spark,
        growth_pct,
        ["decimal(12,6)"] * 2,
        [tuple(map(Decimal, pair)) for pair in pairs],
    )
    assert growth_rates == [
        *map(Decimal, ["4.1667", "0.0001", "-0.0001", "99999899999900"]),
        None,
        None,
    ]


def test_cagr_pct_uses_elapsed_days_and_can_overflow_to_infinity(spark):
    inputs = [
        (Decimal("0.25"), Decimal("0.2"), 1824),
        (Decimal(999999), Decimal("0.000001"), 5),
        (1, 1, 0),
        (1, 0, 9),
    ]
    growth_rates = evaluate_column_function(
        spark, cagr_pct, ["decimal(12,6)", "decimal(12,6)", "int"], inputs
    )
    assert growth_rates == [4.5697, math.inf, None, None]


def test_lower_median(spark):
    assert evaluate_column_function(
        spark, lower_median, ["array<int>"], [([3, 1, 2],), ([4, 1, 3, 2],), ([],)]
    ) == [2, 2, None]


@pytest.mark.parametrize(
    ("text", "field"),
    [
        ('{"a": 0.2400}', "0.2400"),
        ('{"a": -1E-05}', "-1E-05"),
        ('{"a": " caf\\u00e9 "}', " café "),
        ('{"a": "\\ud800"}', "?"),
        (' {"b": "}", "a" : [1.50, {"a": null} ] } ', '[1.50, {"a": null} ]'),
        ('{"a": 1, "a": true}', "true"),
        ('{"a": 1, "a": null}', None),
        ('{"A": 1, "b": {"a": 1}}', None),
    ],
)
def test_parse_json_fields_preserves_original_formatting(text, field):
    assert parse_json_fields(text, ["a"]) == [field and field.encode()]


@pytest.mark.parametrize(
    "text",
    [
        None,
        "",
        "null",
        '"a"',
        '[{"a": 1}]',
        '{"a": 1',
        '{"a": 1} x',
        '{"a": 1,}',
        "{'a': 1}",
        '{"a": NaN}',
    ],
)
def test_parse_json_fields_returns_none_unless_input_is_one_valid_object(text):
    assert parse_json_fields(text, ["a"]) is None


JSON_VALUES = st.recursive(
    st.none()
    | st.booleans()
    | st.integers()
    | st.floats(allow_nan=False, allow_infinity=False)
    | st.text(),
    lambda children: st.lists(children) | st.dictionaries(st.text(), children),
    max_leaves=6,
)


@given(st.dictionaries(st.text(), JSON_VALUES))
def test_json_fields_round_trip(json_object):
    expected = [
        value if isinstance(value, str | None) else json.dumps(value)
        for value in json_object.values()
    ]
    fields = parse_json_fields(json.dumps(json_object), list(json_object))
    assert [None if field is None else field.decode() for field in fields] == expected


def test_regex_json_extraction_matches_python_parser(spark):
    values = [
        "0.2400",
        "-1E+5",
        "01",
        "1.",
        "+1",
        "NaN",
        "true",
        "null",
        '"null"',
        '""',
        '" é "',
        '"a"',
        '":"',
        '"\t"',
    ]
    values += [
        r'"\"a\": 1"',
        r'"\u00e9"',
        '{"a": 2}',
        "[1,  2]",
        "'x'",
        '"' + "x" * 100_000 + '"',
    ]
    templates = [
        '{"a":%s}',
        ' {\n"b" : %s ,"a"\t: 7}\r\n',
        '{"a": 1, "a": %s}',
        '{"A": %s}',
        '{"a": %s',
        '{"a": %s} x',
    ]
    templates += [
        '{"a": %s,}',
        '[{"a": %s}]',
        '\f{"a": %s}',
        "{" + '"b": 1, ' * 5000 + '"a": %s}',
    ]
    payloads = [
        None,
        "",
        "{}",
        "null",
        *(template % value for template in templates for value in values),
    ]
    df = make_dataframe(spark, "payload string", [(payload,) for payload in payloads])
    parsed_rows = collect_dicts(
        with_json_fields(df, "payload", ["a", "b"]).withColumn(
            "in_jvm", is_flat_json_object(F.col("payload"))
        )
    )
    assert (
        len(parsed_rows) == len(payloads)
        and sum(row["in_jvm"] for row in parsed_rows) == 4 * 10
    )
    for row in parsed_rows:
        fields = row["fields"] and [
            None if field is None else field.encode() for field in row["fields"]
        ]
        assert fields == parse_json_fields(row["payload"], ["a", "b"])


def test_solver_raises_if_it_does_not_converge(monkeypatch):
    monkeypatch.setattr(rates, "_MAX_STEPS", 2)
    with pytest.raises(ArithmeticError):
        solve_factors(np.array([0.1, 30]), np.array([0.9, 50]), np.array([2]))


RECEIPTS = st.lists(
    st.tuples(st.floats(0.01, 40), st.floats(1e-6, 1e6)), min_size=1, max_size=20
)


@given(st.lists(st.tuples(st.floats(0.05, 20), RECEIPTS), min_size=1, max_size=5))
def test_solver_recovers_factor_used_to_discount_cash_flows(purchases):
    years, multiples = [], []
    for factor, cash_flows in purchases:
        price = sum(
            amount / factor**elapsed_years for elapsed_years, amount in cash_flows
        )
        years += [elapsed_years for elapsed_years, _ in cash_flows]
        multiples += [amount / price for _, amount in cash_flows]
    counts = np.array([len(cash_flows) for _, cash_flows in purchases])
    solved_factors = solve_factors(np.array(years), np.array(multiples), counts)
    assert solved_factors == pytest.approx(
        [factor for factor, _ in purchases], rel=1e-9
    )
