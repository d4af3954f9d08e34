"""Test order-dependent operators against brute-force results, with plain windows and with hot-key splitting."""

import random
from itertools import combinations
from statistics import median

import pytest
from pyspark.sql import functions as F

from tests.archives import at
from tests.comparing import assert_rows
from tierflow.operators import asof
from tierflow.operators.intervals import (
    group_by_session,
    preaggregate_intervals,
    find_overlapping_pairs,
    with_incremental_duration,
)
from tierflow.operators.ranking import exact_median, get_top_k_per_key, with_rows_below
from tierflow.operators.running import (
    ALL_KEYS_HOT,
    RunningAggregate,
    with_running_aggregates,
)

KEYS = [1, 1, 1, 2, 3, None]
SPAN_SCHEMA = "key int, id int, starts timestamp_ntz, ends timestamp_ntz"

parametrize_hot_keys = pytest.mark.parametrize(
    "hot", [None, "key <=> 1 OR key IS NULL", ALL_KEYS_HOT]
)


@pytest.fixture
def chance():
    return random.Random(3)


@pytest.fixture
def spans(chance):
    """Return whole-minute intervals from one minute to many hours long, including adjacent and identical ones."""
    starts = [chance.randrange(0, 9000, 5) for _ in range(200)]
    durations = [700, *chance.choices([1, 5, 10, 30, 45], k=199)]
    rows = [
        (chance.choice(KEYS[:-1]), span_id, start, start + durations[span_id])
        for span_id, start in enumerate(starts)
    ]
    return [
        *rows,
        (1, 200, 0, 5),
        (1, 201, 0, 5),
        (4, 202, 0, 5),
        (4, 203, 65, 70),
        (4, 204, 131, 135),
    ]


def to_timestamp_spans(spans):
    return [(key, span_id, at(start), at(end)) for key, span_id, start, end in spans]


@parametrize_hot_keys
def test_running_aggregates(frame, chance, hot):
    rows = [
        (chance.choice(KEYS), position, chance.choice([None, *range(50)]))
        for position in range(300)
    ]
    aggregates = {
        "earlier": RunningAggregate("sum", "value"),
        "later": RunningAggregate("min", "value", following=True),
    }
    expected = []
    for key, position, value in rows:
        preceding = [
            v for k, p, v in rows if k == key and p < position and v is not None
        ]
        following = [
            v for k, p, v in rows if k == key and p > position and v is not None
        ]
        expected.append(
            (
                key,
                position,
                value,
                sum(preceding) if preceding else None,
                min(following, default=None),
            )
        )
    assert_rows(
        with_running_aggregates(
            frame(rows, "key int, place int, value int"),
            ["key"],
            ["place"],
            aggregates,
            hot,
        ),
        expected,
    )


def test_running_aggregates_count_tied_rows_individually(spark):
    df = spark.range(500).selectExpr("1 AS key", "0 AS place", "id")
    counts_df = with_running_aggregates(
        df, ["key"], ["place"], {"earlier": RunningAggregate("sum", "1")}, ALL_KEYS_HOT
    )
    assert_rows(counts_df.select("earlier"), [(count or None,) for count in range(500)])


@pytest.mark.parametrize("forward", [False, True])
@pytest.mark.parametrize(
    ("hot", "copied"),
    [(None, 0), ("key <=> 1 OR key IS NULL", 0), ("key <=> 1", 10**6)],
)
def test_asof_join_matches_nearest_version(
    frame, chance, monkeypatch, hot, copied, forward
):
    monkeypatch.setattr(asof, "MAX_COPIED_VERSIONS", copied)
    timestamps = [None, *map(at, range(40))]
    rows = [
        (chance.choice([*KEYS, 4]), chance.choice(timestamps), row_id)
        for row_id in range(200)
    ]
    versions = [
        (chance.choice(KEYS), chance.choice(timestamps), chance.randrange(3))
        for _ in range(60)
    ] * 2

    def find_nearest_version(key, time):
        candidates = [
            (t, value)
            for k, t, value in versions
            if None not in (key, time, t) and k == key
        ]
        if forward:
            return min(
                (version for version in candidates if version[0] >= time),
                default=(None, None),
            )
        return max(
            (version for version in candidates if version[0] <= time),
            default=(None, None),
        )

    events_df = frame(rows, "key int, time timestamp_ntz, id int")
    versions_df = frame(versions, "key int, since timestamp_ntz, value int")
    joined_df = asof.asof_join(
        events_df, versions_df, "key", "time", "since", hot, forward
    )
    assert_rows(
        joined_df.select("id", "nearest.*"),
        [(row_id, *find_nearest_version(key, time)) for key, time, row_id in rows],
    )


@parametrize_hot_keys
def test_overlapping_pairs(frame, spans, split_hot_keys, hot):
    expected = [
        (key, span_id, other_id, 60.0 * (min(end, other_end) - max(start, other_start)))
        for (key, span_id, start, end), (
            other_key,
            other_id,
            other_start,
            other_end,
        ) in combinations(spans, 2)
        if key == other_key and start < other_end and other_start < end
    ]
    assert_rows(
        find_overlapping_pairs(
            frame(to_timestamp_spans(spans), SPAN_SCHEMA), "key", hot
        ),
        expected,
    )


@parametrize_hot_keys
def test_sessionization_and_active_duration(frame, spans, hot):
    sessions = []
    for key, _, start, end in sorted(spans, key=lambda span: (span[0], span[2])):
        if (
            not sessions
            or sessions[-1][0] != key
            or start > max(sessions[-1][1]) + 1 + 60
        ):
            sessions.append((key, set()))
        sessions[-1][1].update(range(start, end))

    durations_df = with_incremental_duration(
        frame(to_timestamp_spans(spans), SPAN_SCHEMA), "key", hot
    ).drop("id")
    sessions_df = group_by_session(
        preaggregate_intervals(durations_df, "key", 60), "key", 60
    ).agg(F.min("starts"), F.sum("added_microseconds"))
    expected = [
        (key, at(min(minutes)), len(minutes) * 60_000_000) for key, minutes in sessions
    ]
    assert_rows(sessions_df.drop("session_window"), expected)


def test_tied_values_have_same_rows_below_count(frame, chance, split_hot_keys):
    rows = [
        (chance.choice(KEYS), chance.choice([0, 0, 0, -4, 9, 1000]), row_id)
        for row_id in range(200)
    ]
    expected = [
        (key, value, row_id, sum(k == key and v < value for k, v, _ in rows))
        for key, value, row_id in rows
    ]
    assert_rows(
        with_rows_below(frame(rows, "key int, value int, id int"), ["key"], "value"),
        expected,
    )


@parametrize_hot_keys
def test_exact_medians(frame, hot):
    values = {
        1: [1, 2, 2, 7, 8, 9],
        2: [5],
        3: [1, 1, 4],
        4: [3, 3, 3, 9],
        None: [0, 10],
    }
    counts = [
        (key, value, group.count(value), len(group))
        for key, group in values.items()
        for value in set(group)
    ]
    medians_df = exact_median(
        frame(counts, "key int, value int, count int, total int"), ["key"], "value", hot
    )
    assert_rows(medians_df, [(key, median(group)) for key, group in values.items()])


def test_top_k_per_key(frame):
    df = frame(
        [(1, 5, "b"), (1, 5, "a"), (1, 2, "c"), (2, 1, "d")],
        "key int, score int, name string",
    )
    top_k_df = get_top_k_per_key(df, ["key"], "score DESC, name", 2, "place")
    assert_rows(top_k_df.select("name", "place"), [("a", 1), ("b", 2), ("d", 1)])
