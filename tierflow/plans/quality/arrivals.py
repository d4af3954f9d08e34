"""Message arrival metrics: lateness, retries and gaps. The functions take raw topics keyed by name."""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierflow.frames import small_frame, union_by_name
from tierflow.functions.sql import first_matching_label, literal, timestamp_ntz_literal
from tierflow.functions.text import is_blank
from tierflow.functions.times import minutes_between, seconds_between, time_bucket
from tierflow.operators.documents import Document
from tierflow.operators.intervals import preaggregate_intervals
from tierflow.operators.running import RunningAggregate, with_running_aggregates
from tierflow.operators.skew import find_hot_keys
from tierflow.sources.scratch import materialize

# Buckets for `lag`, the seconds from event time to publish time. Unmatched messages fall into `longer`.
LAG_BUCKETS = {
    "unknown": "lag IS NULL",
    "early": "lag < 0",
    "minute": "lag < 60",
    "hour": "lag < 3600",
    "day": "lag < 86400",
}

GAP_THRESHOLD_MINUTES = 60

_EVENT_TIME_SCHEMA = Document({"timestamp": "string"}, id_field="timestamp")


def summarize_lateness(topics: Mapping[str, DataFrame]) -> DataFrame:
    """Count each topic's messages, bucketed by the lag from event time to publish time.

    A message is out of order (`overtaken`) if a later event was published strictly before it. The running maximum
    event time is computed over a small per-minute aggregate, so messages only need sorting within each minute.
    """
    partition_cols = ["table_name", "minute"]
    event_times = _EVENT_TIME_SCHEMA.parse(
        _union_topics(topics), keep=["table_name", "message_id", "published_at"]
    )
    event_times = materialize(
        event_times.selectExpr(
            "*", f"{time_bucket('published_at', 60_000_000)} AS minute"
        ),
        "timed",
    )
    preceding_window = "OVER (PARTITION BY table_name ORDER BY minute ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    # Seed each minute with the maximum over all earlier minutes. Its `published_at` is null, so the seed sorts first.
    seed_rows = event_times.groupBy(*partition_cols).agg(
        F.expr(f"max(max(timestamp)) {preceding_window} AS timestamp")
    )
    # Break publish time ties by event time, so messages published together are not out of order among themselves.
    order_by = ["published_at", "timestamp"]
    aggregates = {"latest_event": RunningAggregate("max", "timestamp")}
    return (
        with_running_aggregates(
            union_by_name([event_times, seed_rows]),
            partition_cols,
            order_by,
            aggregates,
            find_hot_keys(event_times, partition_cols),
        )
        .where("published_at IS NOT NULL")
        .selectExpr("*", f"{seconds_between('timestamp', 'published_at')} AS lag")
        .groupBy(
            "table_name",
            F.expr(f"{first_matching_label(LAG_BUCKETS, otherwise='longer')} AS band"),
        )
        .agg(
            F.expr("count(*) AS messages"),
            F.expr("count_if(latest_event > timestamp) AS overtaken"),
            F.expr("max(lag) AS max_lag_seconds"),
        )
    )


def summarize_retries(topics: Mapping[str, DataFrame]) -> DataFrame:
    """Report duplicate payload counts and the maximum retry delay per topic and first publish date.

    The maximum delay indicates how long a deduplicating consumer must retain state. Blank and malformed
    payloads are excluded, since faulty producers repeat the same error text for unrelated events.
    """
    return (
        _EVENT_TIME_SCHEMA.inspect(
            _union_topics(topics), keep=["table_name", "published_at", "value"]
        )
        .where(f"NOT malformed AND NOT {is_blank('value')}")
        # Group by a hash rather than the payload, which is ten times as large.
        .groupBy("table_name", F.expr("unhex(sha2(value, 256))"))
        .agg(
            F.expr("count(*) - 1 AS retries"),
            F.expr("min(published_at) AS first_sent"),
            F.expr("max(published_at) AS last_sent"),
        )
        .groupBy("table_name", F.expr("date(first_sent) AS publish_date"))
        .agg(
            F.expr("count(*) AS events"),
            F.expr("count_if(retries > 0) AS retried_events"),
            F.expr("sum(retries) AS retries"),
            F.expr(
                f"max({seconds_between('first_sent', 'last_sent')}) AS max_delay_seconds"
            ),
        )
    )


def find_message_gaps(
    topics: Mapping[str, DataFrame],
    threshold_minutes: int = GAP_THRESHOLD_MINUTES,
    as_of: datetime | None = None,
) -> DataFrame:
    """Find gaps longer than `threshold_minutes` in which a topic received no messages, leaving its tables stale.

    A gap has `is_open` set if it extends to `as_of`, which defaults to the latest publish time across all topics.
    A topic with no messages by then has a single open gap with a null start.
    """
    intervals = _union_topics(topics).selectExpr(
        "table_name", "published_at AS starts", "published_at AS ends"
    )
    if as_of is not None:
        intervals = intervals.where(f"starts <= {timestamp_ntz_literal(as_of)}")
    # A trailing sentinel row per topic represents the as-of time.
    sentinels = small_frame(
        intervals.sparkSession, [(name,) for name in topics], "table_name string"
    )
    as_of_expr = "max(ends) OVER ()" if as_of is None else timestamp_ntz_literal(as_of)
    return (
        union_by_name(
            [
                preaggregate_intervals(intervals, "table_name", threshold_minutes),
                sentinels,
            ]
        )
        .selectExpr(
            "table_name",
            "lag(ends) OVER (PARTITION BY table_name ORDER BY starts NULLS LAST) AS silent_from",
            f"coalesce(starts, {as_of_expr}) AS silent_until",
            "starts IS NULL AS is_open",
        )
        .selectExpr(
            "*", f"{minutes_between('silent_from', 'silent_until')} AS silent_minutes"
        )
        .where(
            f"silent_minutes > {threshold_minutes} OR is_open AND silent_from IS NULL"
        )
    )


def _union_topics(topics: Mapping[str, DataFrame]) -> DataFrame:
    return union_by_name(
        messages.selectExpr("*", f"{literal(name)} AS table_name")
        for name, messages in topics.items()
    )
