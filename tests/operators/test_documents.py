"""Tests for JSON document parsing. All documents are synthetic, and many are intentionally malformed."""

import json
import random
from datetime import datetime

import pytest

from tests.comparing import assert_rows, get_physical_plan
from tierflow.operators.documents import Document, prefilter_by_keyword

RECEIPT = Document(
    {
        "id": "string",
        "lines": "array<struct<count: int, price: double>>",
        "place": "struct<x: double, open: boolean>",
        "count": "int",
    },
    id_field="id",
)
RECEIPT_SHAPE = {
    "id": str,
    "lines": [{"count": int, "price": float}],
    "place": {"x": float, "open": bool},
    "count": int,
}
MISTYPED_VALUES = [
    None,
    7,
    -2.5,
    2**31,
    "7",
    "",
    "NaN",
    True,
    [],
    [1, {"count": 2}],
    {},
    {"count": {"x": 1}},
]


def random_value(shape, rng):
    if rng.random() < 0.2:
        return rng.choice(MISTYPED_VALUES)
    if isinstance(shape, list):
        return [random_value(shape[0], rng) for _ in range(rng.randrange(4))]
    if isinstance(shape, dict):
        field_names = rng.sample([*shape, "ID", "other"], len(shape) + 1)
        return {name: random_value(shape.get(name, int), rng) for name in field_names}
    return {str: 'é"\\\n', int: 3, float: 1.5, bool: False}[shape]


def conform_value(value, shape, type_mismatches):
    """Coerce a decoded JSON value to `shape`. Mistyped values become None and are appended to `type_mismatches`."""
    if value is None:
        return None
    if shape is str:
        return (
            value
            if isinstance(value, str)
            else json.dumps(value, separators=(",", ":"))
        )
    if isinstance(shape, list) and isinstance(value, list):
        return [conform_value(element, shape[0], type_mismatches) for element in value]
    if isinstance(shape, dict) and isinstance(value, dict):
        return {
            name: conform_value(value.get(name), field_shape, type_mismatches)
            for name, field_shape in shape.items()
        }
    if (
        shape is float
        and type(value) in (int, float)
        or type(value) is shape
        and abs(value) < 2**31
    ):
        return value
    type_mismatches.append(value)
    return None


def expected_row(text):
    try:
        decoded, _ = json.JSONDecoder().raw_decode(text.lstrip())
    except ValueError:
        decoded = None
    if not isinstance(decoded, dict):
        return {
            "value": text,
            **dict.fromkeys(RECEIPT_SHAPE),
            "malformed": True,
            "wrong_type": False,
        }
    type_mismatches = []
    return {
        "value": text,
        **conform_value(decoded, RECEIPT_SHAPE, type_mismatches),
        "malformed": False,
        "wrong_type": bool(type_mismatches),
    }


def test_random_documents_match_reference_parser(frame):
    rng, texts = random.Random(5), []
    for _ in range(3000):
        text = json.dumps(
            random_value(RECEIPT_SHAPE, rng), indent=rng.choice([None, 1])
        )
        texts.append(
            rng.choice(
                [
                    text,
                    text,
                    text,
                    f" \n{text} and more",
                    text[: rng.randint(1, len(text))],
                ]
            )
        )
    inspected_df = RECEIPT.inspect(
        frame([(text,) for text in texts], "value string"), keep=["value"]
    )
    for row in inspected_df.toArrow().to_pylist():
        assert row == expected_row(row["value"])


def test_malformed_or_non_object_json_parses_to_nulls(frame):
    texts = [
        None,
        "",
        " ",
        "no",
        "[]",
        '[{"id": "a"}]',
        "{'id': 'a'}",
        '{"id": "a",}',
        '{"id": "a", "place": {"x": 1',
    ]
    parsed_df = RECEIPT.parse(
        frame([(text,) for text in texts], "value string"), ["id", "count"]
    )
    assert_rows(parsed_df, [(None, None)] * len(texts))


def test_event_time_requires_local_iso_timestamp(frame):
    cases = {
        "2025-03-09T02:30:00": datetime(2025, 3, 9, 2, 30),
        "2025-03-09T02:30:00.000123": datetime(2025, 3, 9, 2, 30, 0, 123),
        "2025-03-09T02:30:00Z": None,
        "2025-02-30T00:00:00": None,
        "2025-03-09": None,
        2025: None,
    }
    raw_df = frame(
        [(str(value), json.dumps({"timestamp": value})) for value in cases],
        "given string, value string",
    )
    parsed_df = Document({"timestamp": "string"}, "timestamp").parse(
        raw_df, keep=["given"]
    )
    assert_rows(
        parsed_df, [(str(value), expected) for value, expected in cases.items()]
    )


def test_filter_does_not_reparse_json(spark):
    raw_df = spark.range(10).selectExpr("string(id) AS value")
    plan = get_physical_plan(
        RECEIPT.parse(raw_df, ["id", "count"]).where("id IS NOT NULL AND count > 1")
    )
    assert plan.count("from_json(StructField(id") == 1


def test_keyword_prefilter_keeps_unicode_escaped_matches(frame):
    texts = ['{"id": "DONE"}', '{"id": "D\\u004fNE"}', '{"id": "OPEN"}', None]
    filtered_df = prefilter_by_keyword(
        frame([(text,) for text in texts], "value string"), "DONE"
    )
    assert_rows(RECEIPT.parse(filtered_df, ["id"]), [("DONE",), ("DONE",)])
    with pytest.raises(ValueError, match="letters and digits"):
        prefilter_by_keyword(filtered_df, "a/b")
