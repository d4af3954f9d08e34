import pytest

from tests.comparing import assert_rows
from tierflow.operators.checks import (
    ForeignKeyCheck,
    Unique,
    count_nulls,
    count_orphans,
    find_duplicate_values,
    find_unaccepted_values,
)


@pytest.fixture
def tables(frame):
    visits = [
        (1, "a"),
        (2, "a"),
        (3, "A"),
        (4, "A"),
        (5, ""),
        (None, None),
        (None, None),
    ]
    return {
        "visits": frame(visits, "id int, shop string"),
        "shops": frame([("a",), ("a",), ("z",), (None,)], "shop string"),
        "nothing": frame([], "shop string"),
    }


def test_uniqueness_check_ignores_nulls(tables):
    failures_df, passed = find_duplicate_values(
        tables, [Unique("visits", "id"), Unique("visits", "shop")]
    )
    assert_rows(failures_df, [("visits.shop", "a", 2), ("visits.shop", "A", 2)])
    assert passed == {"visits.id": True, "visits.shop": False}


def test_nulls_are_counted_in_every_column(tables):
    expected_failures = [
        ("visits", "id", 7, 2, False),
        ("visits", "shop", 7, 2, False),
        ("shops", "shop", 4, 1, False),
    ]
    assert_rows(
        count_nulls(tables), [*expected_failures, ("nothing", "shop", 0, 0, True)]
    )


def test_accepted_values_require_exact_match(tables):
    invalid_df = find_unaccepted_values(tables["visits"], {"shop": ["a"]}, keep=["id"])
    assert_rows(invalid_df, [(3, "shop", "A"), (4, "shop", "A"), (5, "shop", "")])


def test_orphans_are_counted_by_row_and_by_value(tables):
    checks = [
        ForeignKeyCheck("visits", "shop", "shops"),
        ForeignKeyCheck("nothing", "shop", "shops"),
    ]
    assert_rows(
        count_orphans(tables, checks),
        [("visits.shop", 5, 2, 3, 2), ("nothing.shop", 0, 0, 0, 0)],
    )
