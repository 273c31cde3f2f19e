"""Test boundary cases of the scalar SQL expressions."""

import math

import pytest

from lendprint.functions import clock, geo, json_text, labels, values
from lendprint.functions.sql import literal
from lendprint.vocabulary import BRANDS, HOME_TOKENS
from tests.support import at, make_df, collect_rows, settings


@pytest.fixture(params=["true", "false"], ids=["ansi", "lenient"])
def check(spark, request):
    def assert_expression(expression, expected, sql_type="string"):
        input_df = make_df(spark, [(value,) for value in expected], {"x": sql_type})
        with settings(spark, {"spark.sql.ansi.enabled": request.param}):
            results = [
                row["y"]
                for row in collect_rows(input_df.selectExpr(f"{expression} AS y"))
            ]
        assert dict(zip(expected, results)) == expected

    return assert_expression


def test_day_periods_start_on_the_hour(check):
    periods = {
        "06:59:59.999999": "Night",
        "07:00:00": "Morning",
        "11:59:59": "Morning",
        "12:00:00": "Afternoon",
        "17:00:00": "Evening",
        "22:00:00": "Night",
    }
    check(
        clock.day_period("x"),
        {at(time): period for time, period in periods.items()},
        "timestamp_ntz",
    )


def test_time_functions_ignore_session_timezone_dst_gap(check):
    dst_gap_time = at("02:30:07.9", "2024-03-10")
    check(clock.second_of_day("x"), {dst_gap_time: 9007}, "timestamp_ntz")
    check(
        clock.hour_start("x"),
        {dst_gap_time: at("02:00:00", "2024-03-10")},
        "timestamp_ntz",
    )
    check(
        clock.seconds_between("TIMESTAMP_NTZ '2024-03-10 00:00:00'", "x"),
        {dst_gap_time: 9007.9},
        "timestamp_ntz",
    )


def test_parses_only_valid_timestamps_in_supported_formats(check):
    valid = [
        "2024-01-01T09:30:00",
        "2024-01-01 09:30:00Z",
        "2024-01-01T09:30:00.0+05:30",
        "01/01/2024 09:30:00",
    ]
    invalid = [
        "2024-02-30 09:30:00",
        "2024-01-01 24:00:00",
        "2024-01-01 09:30:60",
        "2024-01-01",
        "2024-1-1 09:30:00",
        " 2024-01-01 09:30:00",
        "2024-01-01 09:30:00\n",
        "2024-01-01 09:30:00.1234567",
        "25/03/2024 09:30:00",
        "",
    ]
    expected = {**dict.fromkeys(valid, at("09:30:00")), **dict.fromkeys(invalid)}
    check(
        clock.parse_timestamp("x"),
        {**expected, "2024-01-01T09:30:00.12345-08:00": at("09:30:00.123450")},
    )


def test_parses_only_plain_finite_numeric_literals(check):
    invalid = [
        "",
        "nan",
        "Infinity",
        "1e999",
        "1d",
        "1,5",
        "0x10",
        "\t1",
        "1\n",
        ".",
        "١",
    ]
    check(
        values.parse_number("x"),
        {
            " 1.5 ": 1.5,
            "-.5": -0.5,
            "+2.": 2.0,
            "1E3": 1000.0,
            **dict.fromkeys(invalid),
        },
    )
    check(
        values.parse_integer("x"),
        {
            " -7 ": -7,
            str(2**63 - 1): 2**63 - 1,
            str(2**63): None,
            "7.0": None,
            "x": None,
        },
    )


def test_coordinates_round_half_to_even_twice(check):
    expected = {
        25.00149: 25002,
        25.0625: 25062,
        -0.00004: 0,
        1e300: None,
        math.inf: None,
        math.nan: None,
        None: None,
    }
    check(geo.to_e3("x"), {**expected, 1e15: 10**18}, "double")
    check(
        geo.overflows_e4("x"),
        {9.2e14: False, -1e15: True, math.inf: False, math.nan: False},
        "double",
    )


def test_lat_long_text_is_normalized(check):
    expected = {
        " 25.1 , -85 ": "25.1000,-85.0000",
        "-0.00004,-0.0005": "0.0000,-0.0005",
    }
    malformed = dict.fromkeys(["1,2,3", "1", "nan,nan", "1e1,2", ""])
    check(geo.format_lat_long(*geo.parse_lat_long("x")), {**expected, **malformed})


def test_extracts_page_from_url(check):
    home_pages = dict.fromkeys(
        ["/v1", "/v1/", "/v1/wp", "/v1/users", "/v1/user?x=1", "", None], "home"
    )
    other_pages = {
        "/v1/qr?x=/1": "qr",
        "https://h.example/a": "h.example",
        "/v1//x": "",
        "/v1/?a=1": "",
        "/v1/WP": "WP",
    }
    check(
        labels.normalize_page(labels.extract_url_token("x")),
        {**home_pages, **other_pages, "/a\n/\nb": "\nb"},
    )


def test_only_home_tokens_normalize_to_home_page(check):
    tokens = """user users _metrics shop document sito cms site wp wp1 wp2 media test news 2018 2019 website wordpress
        web blog xmlrpc.php wp-includes aws.yml phpunit phpinfo credentials default main.installer.php docum= config
        sync = favicon.ico HEAD nan""".split()
    assert len(set(HOME_TOKENS)) == len(tokens) == 35
    check(
        labels.normalize_page("x"),
        {**dict.fromkeys(tokens, "home"), "head": "head", "documents": "documents"},
    )


def test_brands_match_exactly(check):
    check(
        labels.bucket_category("x", BRANDS),
        {"oppo": "oppo", "OPPO": "Other", "vivo ": "Other", None: "Other"},
    )


def test_carrier_bucket_uses_first_matching_rule(check):
    expected = {
        **dict.fromkeys(["Jio 4G", "airtel-jio"], "JIO"),
        **dict.fromkeys(
            ["Vi India", "IDEA", "Movistar", "BSNL via roam", "Vodafone service"],
            "VODAFONE",
        ),
        **dict.fromkeys(
            ["No service", "Vi  service\t2", "MTNL", "!dea", "B.S.N.L", "404", None],
            "Other",
        ),
        "IND-AIRTEL": "AIRTEL",
        "bsnl 3g": "BSNL",
    }
    check(labels.carrier_bucket("x"), expected)
    check(labels.clean_label("x"), {" Straße – 4G ": "STRASSE G", "999": ""})


def test_parses_versions(check):
    expected = {
        "8.1.0": 8.1,
        "13.10": 13.1,
        "9": 9.0,
        "Android 12": 12.0,
        "7.": 7.0,
        "Preview": None,
        "..1": None,
    }
    check(labels.parse_version("x"), expected)


def test_extracts_language_from_locale(check):
    check(
        labels.extract_locale_language("x"),
        {"hi-IN": "hi", "und": "en", "EN": "EN", "e": "e", None: None},
    )


def test_json_parsing_requires_single_complete_object(check):
    # The malformed inputs are synthetic.
    invalid = [
        "",
        "null",
        "[{}]",
        '{"a":1',
        '{"a":1}x',
        '{"a":1}{"b":2}',
        '{"a":1},{"b":2}',
        '{"a":1}]',
        "{'a':1}",
        '{"a":NaN}',
        '{"a":1,}',
        '{"a":01}',
        '{"a":"\t"}',
        '{"a":1},{"__end":"0"}]',
    ]
    keys = {' {"b":1,"a":{}} ': ["b", "a"], "{}": []}
    check(
        f"map_keys({json_text.parse_object('x')})", {**keys, **dict.fromkeys(invalid)}
    )
    fields = {
        '{"a":1,"A":true,"a":[2, "x"]}': ['[2,"x"]', "true"],
        '{"a":1,"a":null}': [None, None],
    }
    check(json_text.parse_fields("x", ["a", "A"]), {**fields, **dict.fromkeys(invalid)})
    check(json_text.parse_fields("x", ["unrelated"]), dict.fromkeys(invalid))


def test_json_numbers_preserve_source_text(check):
    raw_values = [
        "13.10",
        "1e2",
        "-0",
        "12345678.50",
        "1E-07",
        "7" * 1200,
        '[1.10,{"b":2.50,"c":"3.0"},4]',
    ]
    fields = {
        f'{{"x": "a\\"1.0", "n": -12, "a" : {text} , "z": 0.{"3" * 1200}}}': [text]
        for text in raw_values
    }
    # The malformed inputs are synthetic.
    invalid = [
        "{1.5:2}",
        '{"a":1.}',
        '{"a":01.5}',
        '{"a":-}',
        '{"a":1.5.5}',
        '{"a":1e}',
        '{"a":1.5 2.5}',
        '{"a":+1.5}',
    ]
    check(json_text.parse_fields("x", ["a"]), {**fields, **dict.fromkeys(invalid)})
    check(
        f"{json_text.parse_object('x')}.a",
        {text: value for text, (value,) in fields.items()},
    )


def test_unwraps_only_single_key_extended_json(check):
    unchanged = {
        text: text for text in ['{"$oid":"a","b":1}', '{"$other":"a"}', "plain"]
    }
    check(
        json_text.unwrap_extended_json("x"),
        {'{"$oid":"a"}': "a", '{"$date":17}': "17", '{"$oid":null}': None, **unchanged},
    )


def test_literals_preserve_quotes_backslashes_and_variables(check):
    text = "it's \\n ${spark.app.name}"
    check(f"x = {literal(text)}", {text: True})


@pytest.mark.parametrize("count", [3, 3_100_000_001, 2**62])
def test_weighted_sum_is_exact_beyond_64_bits(spark, count):
    assert (
        spark.range(2)
        .selectExpr(values.weighted_sum(f"{count}L", f"{count}L"))
        .first()[0]
        == 2 * count * count
    )
