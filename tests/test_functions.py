from datetime import date, datetime
from decimal import Decimal

import pytest

from tests.archives import at
from tests.comparing import assert_rows
from tierflow.functions.csv_fields import (
    fitting_types,
    lossless_types,
    narrowest_type,
    split_fields,
    typed_value,
)
from tierflow.functions.geo import haversine_km
from tierflow.functions.money import round_to_cents
from tierflow.functions.sql import literal, quoted
from tierflow.functions.text import ascii_lower, digits_only, full_name, is_blank
from tierflow.functions.times import minutes_between, week_start


@pytest.fixture
def assert_maps(frame):
    """Return a function asserting that a SQL expression over column `x` maps each input to its expected output."""

    def assert_mapping(
        expression: str, expected: dict, data_type: str = "string"
    ) -> None:
        assert_rows(
            frame([(x,) for x in expected], f"x {data_type}").selectExpr(
                "x", expression
            ),
            expected.items(),
        )

    return assert_mapping


@pytest.mark.parametrize(
    "text", ["it's", "back\\slash\\", "a`b", "line\nbreak", "'; SELECT 1 --"]
)
def test_escapes_special_characters_in_literals_and_identifiers(spark, text):
    assert spark.sql(f"SELECT {literal(text)} AS {quoted(text)}").first().asDict() == {
        text: text
    }


def test_literal_prevents_variable_substitution(spark):
    assert spark.range(1).selectExpr(literal("${env:PATH}")).first()[0] == "${env:PATH}"


def test_full_name_is_null_if_either_part_is_null(frame):
    names_df = frame(
        [("Ada", " Moor"), ("Ada", None), (None, "Moor"), ("", "")],
        "first string, last string",
    )
    assert_rows(
        names_df.selectExpr(full_name("first", "last")),
        [("Ada  Moor",), (None,), (None,), (" ",)],
    )


def test_digits_only_strips_all_but_ascii_digits(assert_maps):
    # The phone numbers are dummy values.
    assert_maps(
        digits_only("x"),
        {"+1-555-010-0199x12": "1555010019912", "５５5": "5", "n/a": "", None: None},
    )


def test_ascii_lower_lowercases_only_ascii_letters(assert_maps):
    assert_maps(ascii_lower("x"), {"AÉz": "aÉz"})


def test_is_blank_matches_null_empty_and_ascii_whitespace(assert_maps):
    assert_maps(
        is_blank("x"), {None: True, "": True, " \t\r\n": True, " x": False, " ": False}
    )


def test_minutes_between_ignores_dst_transition(frame):
    timestamps_df = frame(
        [(at(90), at(210.5)), (at(5), at(0)), (None, at(0))],
        "a timestamp_ntz, b timestamp_ntz",
    )
    assert_rows(
        timestamps_df.selectExpr(minutes_between("a", "b")),
        [(120.5,), (-5.0,), (None,)],
    )


def test_weeks_start_on_monday(assert_maps):
    assert_maps(
        week_start("x"),
        {at(1439): date(2025, 3, 3), at(1440): date(2025, 3, 10)},
        "timestamp_ntz",
    )


def test_half_cents_round_away_from_zero(assert_maps):
    assert_maps(
        round_to_cents("x"),
        {2.675: Decimal("2.68"), -0.005: Decimal("-0.01"), 1e40: None},
        "double",
    )


def test_great_circle_distances(frame):
    coordinates = [
        (12.3, 45.6, 12.3, 45.6),
        (0.0, 0.0, 0.0, 180.0),
        (None, 0.0, 1.0, 1.0),
    ]
    distances_df = frame(
        coordinates, "a double, b double, c double, d double"
    ).selectExpr(haversine_km(*"abcd"))
    assert [km for (km,) in distances_df.collect()] == [
        0.0,
        pytest.approx(20015.087),
        None,
    ]


def test_split_fields_handles_quoted_fields(frame):
    df = frame([('1,"a, ""b""",, c ,""',)], "line string")
    assert df.selectExpr(split_fields("line")).first()[0] == [
        "1",
        'a, "b"',
        "",
        " c ",
        "",
    ]


@pytest.mark.parametrize(
    ("data_type", "expected"),
    [
        ("int", {"+7": 7, "2147483648": None, "2019.0": None, " 7": None, "": None}),
        (
            "double",
            {
                "-.5": -0.5,
                "3": 3.0,
                "1e3": None,
                "NaN": None,
                "12d": None,
                "$12.5": None,
            },
        ),
        ("date", {"2024-02-29": date(2024, 2, 29), "2025-02-29": None, "2025": None}),
        (
            "timestamp_ntz",
            {
                "2025-03-09 02:30:00": datetime(2025, 3, 9, 2, 30),
                "2025-03-09 25:00:00": None,
            },
        ),
    ],
)
def test_typed_value_parses_strictly(assert_maps, data_type, expected):
    assert_maps(typed_value("x", data_type), expected)


@pytest.mark.parametrize(
    ("types", "expected"),
    [
        (
            fitting_types,
            {
                "007": "int",
                "2147483648": "bigint",
                "9" * 20: "double",
                "TRUE": "boolean",
                "N/A": "string",
            },
        ),
        (
            lossless_types,
            {
                "007": "string",
                "+49": "string",
                "0.5": "double",
                "9" * 20: "string",
                "9" * 18: "bigint",
            },
        ),
    ],
)
def test_infers_narrowest_field_type(frame, types, expected):
    rows = (
        frame([(text,) for text in expected], "x string")
        .selectExpr("x", types("x"))
        .collect()
    )
    assert {
        text: narrowest_type(compatible_types) for text, compatible_types in rows
    } == expected
