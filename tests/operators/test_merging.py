from datetime import datetime, timedelta

import pytest

from tests.archives import at
from tests.comparing import assert_rows, steps_of
from tierflow.operators.dedup import earliest_per_key, latest_per_key
from tierflow.operators.history import (
    flag_history_errors,
    compute_scd2_changes,
    with_version_metadata,
)
from tierflow.operators.merge import (
    filter_above_high_water_mark,
    parse_key_columns,
    apply_upsert,
)
from tierflow.sources.tables import IS_FINAL, IS_NEW

OPEN_END = datetime(9999, 12, 31)
RECORD_SCHEMA = "id int, name string, changed timestamp_ntz"


def test_composite_keys_do_not_collide(frame):
    rows = [("1", "23", 1), ("12", "3", 1), (None, "3", 1), (None, "4", 1)]
    older_rows = [(a, b, 0) for a, b, _ in rows]
    assert_rows(
        latest_per_key(
            frame(rows + older_rows, "a string, b string, n int"), ["a", "b"], ["n"]
        ),
        rows,
    )


def test_dedup_treats_null_as_oldest_and_breaks_ties_on_remaining_columns(frame):
    df = frame(
        [(1, "z", None), (1, "a", at(5)), (1, "b", at(5)), (1, None, at(5))],
        RECORD_SCHEMA,
    )
    assert_rows(latest_per_key(df, ["id"], ["changed"]), [(1, "b", at(5))])
    assert_rows(earliest_per_key(df, ["id"], ["changed"]), [(1, "z", None)])
    assert_rows(latest_per_key(df.select("id"), ["id"], []), [(1,)])


def test_key_columns_are_normalized_and_validated(frame):
    df = frame([], RECORD_SCHEMA)
    assert parse_key_columns([" id, ", "name,,"], df) == ["id", "name"]
    for invalid_keys in ([], ["missing"]):
        with pytest.raises(ValueError, match="keys"):
            parse_key_columns(invalid_keys, df)


@pytest.mark.parametrize(
    ("replace_undated", "undated"), [(False, (2, None, "old")), (True, (2, 9, "new"))]
)
def test_upsert_ignores_updates_with_stale_or_null_versions(
    frame, replace_undated, undated
):
    target_df = frame(
        [(1, 5), (2, None), (None, 1), (3, 9), (4, 1), (5, 1), (6, None)],
        "id int, version int",
    )
    source_df = frame(
        [(1, 5), (2, 9), (None, 2), (3, 8), (5, None), (7, 1), (8, None)],
        "id int, version int",
    )
    tagged_dfs = source_df.selectExpr("*", "'new' AS side"), target_df.selectExpr(
        "*", "'old' AS side"
    )
    merged_df = apply_upsert(*tagged_dfs, ["id"], "version", replace_undated)
    expected_existing = [
        (1, 5, "new"),
        undated,
        (None, 1, "old"),
        (3, 9, "old"),
        (4, 1, "old"),
        (5, 1, "old"),
        (6, None, "old"),
    ]
    assert_rows(merged_df.where(f"NOT {IS_NEW}").drop(IS_NEW), expected_existing)
    assert_rows(
        merged_df.where(IS_NEW).drop(IS_NEW),
        [(None, 2, "new"), (7, 1, "new"), (8, None, "new")],
    )


def test_upsert_and_scd2_shuffle_each_side_once(spark):
    df = spark.range(9).selectExpr(
        "id % 5 AS id", "TIMESTAMP_NTZ '2025-01-01' AS changed"
    )
    merged_df = apply_upsert(
        latest_per_key(df, ["id"], ["changed"]), df, ["id"], "changed"
    )
    history_df = compute_scd2_changes(df, None, ["id"], "changed").drop(
        IS_NEW, IS_FINAL
    )
    for plan_nodes in map(
        steps_of, (merged_df, compute_scd2_changes(df, history_df, ["id"], "changed"))
    ):
        assert (
            plan_nodes["Exchange"],
            [node for node in plan_nodes if "Join" in node],
        ) == (2, ["SortMergeJoin"])


@pytest.mark.parametrize(
    ("mark", "minutes", "admitted"),
    [(str(at(60)), 0, [4]), (str(at(60)), 60, [2, 3, 4]), (None, 0, [1, 2, 3, 4])],
)
def test_high_water_mark_is_exclusive(frame, mark, minutes, admitted):
    timestamps = [None, at(0), at(1), at(60), at(61), datetime(1900, 1, 1)]
    df = frame(list(enumerate(timestamps)), "id int, changed timestamp_ntz")
    filtered_df = filter_above_high_water_mark(
        df, "changed", mark, timedelta(minutes=minutes)
    )
    assert_rows(filtered_df.select("id"), [(row_id,) for row_id in admitted])


def test_scd2_update_requires_later_timestamp(frame):
    initial_df = frame(
        [
            (1, "a", at(0)),
            (2, "a", at(5)),
            (3, "a", None),
            (4, "a", at(0)),
            (5, "a", at(5)),
        ],
        RECORD_SCHEMA,
    )
    history_df = compute_scd2_changes(initial_df, None, ["id"], "changed").drop(
        IS_NEW, IS_FINAL
    )
    updates = [
        (1, "b", at(9)),
        (2, "b", at(5)),
        (3, "b", at(9)),
        (5, "b", at(1)),
        (6, "b", None),
        (None, "b", at(9)),
    ]
    versions_df = compute_scd2_changes(
        frame(updates, RECORD_SCHEMA), history_df, ["id"], "changed"
    )
    is_changed = f"{IS_NEW} OR {IS_FINAL}"
    assert_rows(
        versions_df.where(is_changed).select(
            "id", "name", "valid_from", "valid_to", IS_NEW
        ),
        [
            (1, "a", at(0), at(9), False),
            (1, "b", at(9), OPEN_END, True),
            (6, "b", None, OPEN_END, True),
        ],
    )
    assert versions_df.select("scd_id").distinct().count() == versions_df.count() == 7
    assert (
        compute_scd2_changes(initial_df, history_df, ["id"], "changed")
        .where(is_changed)
        .isEmpty()
    )


@pytest.mark.parametrize("hot", [None, "id = 1"])
def test_versions_have_sequential_numbers_and_contiguous_intervals(frame, hot):
    versions_df = frame(
        [(1, at(7)), (2, at(1)), (1, at(3))], "id int, valid_from timestamp_ntz"
    )
    expected = [
        (1, 1, at(3), at(7), False),
        (1, 2, at(7), OPEN_END, True),
        (2, 1, at(1), OPEN_END, True),
    ]
    assert_rows(with_version_metadata(versions_df, ["id"], hot), expected)


def test_flags_invalid_history_intervals(frame):
    expected = [
        (1, at(0), at(5), None),
        (1, at(5), at(6), "gap"),
        (1, at(7), OPEN_END, "overlap"),
        (1, at(8), at(9), "never_reopened"),
        (2, None, OPEN_END, None),
        (3, None, OPEN_END, "overlap"),
        (3, None, OPEN_END, None),
        (4, at(0), None, "no_end"),
        (4, at(1), OPEN_END, None),
        (5, None, at(1), "overlap"),
        (5, None, OPEN_END, None),
    ]
    history_df = frame(
        [row[:3] for row in expected],
        "id int, valid_from timestamp_ntz, valid_to timestamp_ntz",
    )
    assert_rows(flag_history_errors(history_df, ["id"], None), expected)
