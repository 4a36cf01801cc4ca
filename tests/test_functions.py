"""Test column functions against hand-computed results and the standard library."""

import json
import random
from datetime import date, datetime
from decimal import Decimal
from urllib.parse import quote

import pytest
from pyspark.sql.functions import lit, parse_json, struct

from slabledger.functions import dates, grades, json_values, searches
from slabledger.session import overridden
from tests.support import apply_to_json, apply_to_texts, parse_search_query


@pytest.fixture(autouse=True, params=["true", "false"], ids=["ansi", "lenient"])
def ansi_mode(spark, request):
    with overridden(spark, {"spark.sql.ansi.enabled": request.param}):
        yield


def json_encode_keys(cases: dict) -> dict:
    return {json.dumps(text): value for text, value in cases.items()}


def apply_with_raw_json(spark, column_fn, texts) -> dict:
    """Apply a column function that takes both the parsed JSON value and its raw text."""

    def parse_and_apply(text):
        return column_fn(parse_json(text), json_values.get_raw_json(text, "$"))

    return apply_to_texts(spark, parse_and_apply, texts)


def test_text_distinguishes_missing_from_null_and_serializes_other_types(spark):
    cases = {
        None: "",
        "null": None,
        '" a "': " a ",
        '"null"': "null",
        "57": "57",
        "40.0": "40.0",
    }
    cases |= {
        "true": "true",
        "[1, 2]": "[1,2]",
        "12345678901234567890": "12345678901234567890",
    }
    unchanged_texts = [
        '{"b":1,"a":40.0}',
        '[40.0,"\\"1.50",null]',
        "1.50",
        "-1E+2",
        "9" * 25 + ".0",
    ]
    cases |= {text: text for text in unchanged_texts}
    assert apply_with_raw_json(spark, json_values.as_text_or_empty, cases) == cases


def test_identifier_requires_non_empty_string_or_non_zero_integer(spark):
    cases = {
        '"a"': "a",
        '" "': " ",
        '"0"': "0",
        "12": "12",
        "-3": "-3",
        "9" * 25: "9" * 25,
    }
    cases |= dict.fromkeys(
        [None, "null", '""', "0", "12.0", "1e2", "true", "[1]", '{"a":1}']
    )
    cases |= {"7" * 39: "7" * 39, "1234567890123456789.0": None, "9" * 25 + ".0": None}
    assert apply_with_raw_json(spark, json_values.as_identifier, cases) == cases


def test_numbers_round_half_away_from_zero(spark):
    cases = {
        "12.345": "12.35",
        "-0.005": "-0.01",
        '"1e3"': "1000",
        '" +.5 "': "0.5",
        "true": "1",
    }
    cases = {text: Decimal(value) for text, value in cases.items()}
    cases |= dict.fromkeys([None, "null", "99999999.995", "1e400", "[3]"])
    cases |= json_encode_keys(
        dict.fromkeys(["", "$12.5", "1,200", "8d", "NaN", "true", "1e999999999"])
    )
    cases |= json_encode_keys(
        dict.fromkeys(["0e50", "1e-10000", "1e-999999999", "1e-" + "9" * 30], 0)
    )
    cases |= json_encode_keys(
        {"1" + "0" * 20_000 + "e-20000": 1, "0." + "0" * 20_000 + "25e20001": 2.5}
    )
    assert apply_to_json(spark, json_values.as_number, cases) == cases


def test_integer_truncates_numbers_and_rejects_non_integer_strings(spark):
    cases = {
        "12.9": 12,
        "-1.5": -1,
        '" +12 "': 12,
        "false": 0,
        "2147483647.9": 2147483647,
    }
    cases |= dict.fromkeys(
        [None, "null", '"12.5"', '"1e3"', '""', "2147483648", '"2147483648"']
    )
    assert apply_to_json(spark, json_values.as_integer, cases) == cases


def test_truthiness_matches_python(spark):
    texts = [
        "null",
        "false",
        "0",
        "0.00",
        "-0e3",
        '""',
        "[]",
        "{ }",
        '"false"',
        '"0"',
        "[0]",
        "2",
    ]
    expected = {text: bool(json.loads(text)) for text in texts} | {None: True}
    assert (
        apply_to_json(spark, lambda v: json_values.is_truthy(v, True), expected)
        == expected
    )


def test_day_parses_valid_date_before_time_separator(spark):
    cases = {"2025-1-5": date(2025, 1, 5), "2024-02-29T25:61": date(2024, 2, 29)}
    cases |= dict.fromkeys(
        ["2025", "2023-02-29", "2025-01-05 10:00:00", "0000-01-01", ""]
    )
    assert apply_to_json(
        spark, dates.as_day, json_encode_keys(cases)
    ) == json_encode_keys(cases)


def test_sale_time_preserves_wall_clock_regardless_of_session_time_zone(spark):
    cases = {
        "2024-03-10T02:30Z": datetime(2024, 3, 10, 2, 30),
        "2024-02-15T16:28:46.4534179-08:00": datetime(2024, 2, 15, 16, 28, 46, 453417),
        "2024-09-19 07:30:49": datetime(2024, 9, 19, 7, 30, 49),
    }
    cases |= dict.fromkeys(
        ["2024-1-5", "1/5/2024", "Jan 5, 2024"], datetime(2024, 1, 5)
    )
    cases |= dict.fromkeys(
        ["2024", "13/5/2024", "Foo 5, 2024", "2024-01-05T24:00", "2024-01-05T"]
    )
    with overridden(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        assert apply_to_json(
            spark, dates.as_sale_time, json_encode_keys(cases)
        ) == json_encode_keys(cases)


def test_condition_codes_parse_to_grades(spark):
    cases = dict.fromkeys(["g8_5", "g8_05", "g8.5", "8_5", "8.5", "\xa0G8_5\t"], "8.5")
    cases |= {
        "g10": "10",
        "_5": "0.5",
        "8_": "8",
        "9.": "9",
        "8_05": "8.1",
        "g8_00": "8",
    }
    cases = {code: Decimal(grade) for code, grade in cases.items()}
    cases |= dict.fromkeys(
        ["g10b", "gA", "auth", "g8_5_1", "1.2.3", "g", "_", "", "8d", "g100"]
    )
    expected = json_encode_keys(cases) | {"9": None, None: None}
    assert apply_to_json(spark, grades.condition_grade, expected) == expected


@pytest.mark.parametrize(("company", "plain_ten"), [("PSA", "10"), ("SGC", "9.5")])
def test_grade_keys_parse_to_type_and_value(spark, company, plain_ten):
    cases = {
        "g10": ("gem_mint", Decimal(plain_ten)),
        "g10b": ("gem_mint", Decimal("9.5")),
        "g10p": ("pristine", Decimal(10)),
        "perfect": ("perfect", Decimal(10)),
        "g10_0": ("numeric", Decimal(10)),
        "g8_05": ("numeric", Decimal("8.1")),
        "g100": ("numeric", None),
        "gA": ("auth", None),
    }
    cases |= dict.fromkeys(
        ["ga", "G10", "g8.5", "g8_5_1", "g9\n", ""], ("unknown", None)
    )

    def parse_grade_key(key):
        return struct(grades.grade_type(key), grades.grade_value(key, lit(company)))

    assert apply_to_texts(spark, parse_grade_key, cases) == cases


def test_search_key_splits_on_unicode_whitespace(spark):
    cases = {
        " a  b\tc ": "a_b_c",
        "a\xa0b c\n": "a_b_c",
        "A_b": "A_b",
        " \xa0": "",
        None: "",
    }
    assert apply_to_texts(spark, searches.search_key, cases) == cases


def test_percent_encoding_matches_standard_library(spark):
    texts = ["".join(map(chr, range(1, 300))), "%2F %7E + 🔥", ""]
    assert apply_to_texts(spark, searches.percent_encode, texts) == {
        t: quote(t) for t in texts
    }


def test_search_in_url_matches_standard_library(spark):
    tokens = "&query= &query= & = ? # + a é 2B % %25 %2B %20 %C3 %A9 %E2 %82 %ED %a0 %F0 %9F %-1"
    rng = random.Random(0)
    urls = [
        "/find?x" + "".join(rng.choices(tokens.split(), k=9)) for _ in range(3000)
    ] + [None]
    assert apply_to_texts(spark, searches.search_in_url, urls) == {
        u: parse_search_query(u) for u in urls
    }
