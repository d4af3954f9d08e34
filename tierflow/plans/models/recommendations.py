"""Recommend restaurants that a customer has not ordered from yet."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierflow.functions.sql import timestamp_ntz_literal
from tierflow.operators.ranking import get_top_k_per_key
from tierflow.operators.running import RunningAggregate, with_running_aggregates
from tierflow.operators.skew import find_hot_keys, salted_join
from tierflow.plans.food.events import get_placed_orders
from tierflow.sources.scratch import materialize

# Every restaurant belongs to three segments: city and cuisine, city, and global. The weight sets how much
# an order from one restaurant contributes to the scores of the others in that segment.
_SEGMENTS = """stack(3,
    to_json(array(city, cuisine_type)), 1D,
    to_json(array(city)), 0.5D,
    '[]', 0.001D) AS (segment, weight)"""


def recommend(orders: DataFrame, cutoff: date, top_k: int = 5) -> DataFrame:
    """Recommend up to `top_k` unseen restaurants to every customer who ordered before `cutoff`.

    A restaurant's score is the maximum across its segments of: segment weight * the customer's order count
    in the segment * the restaurant's share of the segment's customers. The ranking within a segment is the
    same for all customers, so if a customer has ordered from n of its restaurants, the best unseen ones
    are among its top n + `top_k`. The result is therefore exact, with a candidate count proportional to
    the customer-restaurant interactions rather than to the cross join of customers and restaurants.
    """
    history = materialize(
        get_placed_orders(
            orders, "customer_id", "restaurant_id", "city", "cuisine_type", "timestamp"
        )
        .where(
            f"customer_id IS NOT NULL AND restaurant_id IS NOT NULL AND timestamp < {timestamp_ntz_literal(cutoff)}"
        )
        .groupBy("customer_id", "restaurant_id")
        .agg(
            F.expr("count(*) AS orders"),
            F.expr("max(struct(timestamp, city, cuisine_type)) AS latest"),
        )
        .select(
            "customer_id",
            "restaurant_id",
            "orders",
            "latest.city",
            "latest.cuisine_type",
        ),
        "visits",
    )
    restaurant_segments = materialize(
        _build_restaurant_segments(history), "restaurants"
    )
    rankings = materialize(_rank_by_popularity(restaurant_segments), "charts")

    interactions = history.select("customer_id", "restaurant_id", "orders")
    candidate_ranks = materialize(
        salted_join(
            interactions,
            restaurant_segments,
            ["restaurant_id"],
            find_hot_keys(interactions, ["restaurant_id"]),
        )
        .groupBy("customer_id", "segment")
        .agg(F.expr("sum(weight * orders) AS taste"), F.expr("count(*) AS tried"))
        .selectExpr(
            "customer_id",
            "segment",
            "taste",
            f"explode(sequence(1, tried + {top_k})) AS place",
        ),
        "wanted",
    )
    join_keys = ["segment", "place"]
    candidates = (
        salted_join(
            candidate_ranks,
            rankings,
            join_keys,
            find_hot_keys(candidate_ranks, join_keys),
        )
        .groupBy("customer_id", "restaurant_id")
        .agg(F.expr("max(taste * share) AS score"))
        .join(interactions, ["customer_id", "restaurant_id"], "left_anti")
    )
    recommendations = get_top_k_per_key(
        candidates, ["customer_id"], "score DESC, restaurant_id", top_k, "rec_rank"
    )
    return recommendations.select("customer_id", "rec_rank", "restaurant_id", "score")


def _build_restaurant_segments(history: DataFrame) -> DataFrame:
    """Return each restaurant's segments and customer count, using its most frequent city and cuisine across customers."""
    customer_counts = history.groupBy("restaurant_id", "city", "cuisine_type").count()
    return (
        customer_counts.groupBy("restaurant_id")
        .agg(
            F.expr("sum(count) AS customers"),
            F.expr("max(struct(count, city, cuisine_type)) AS usual"),
        )
        .select("restaurant_id", "customers", "usual.city", "usual.cuisine_type")
        .selectExpr("restaurant_id", "customers", _SEGMENTS)
    )


def _rank_by_popularity(restaurant_segments: DataFrame) -> DataFrame:
    """Return each restaurant's popularity rank (`place`) and `share` of customers within each segment."""
    hot_keys = find_hot_keys(restaurant_segments, ["segment"])
    totals = restaurant_segments.groupBy("segment").agg(
        F.expr("sum(customers) AS total")
    )
    with_totals = salted_join(
        restaurant_segments, totals, ["segment"], hot_keys
    ).selectExpr("*", "-customers AS standing")
    ranked = with_running_aggregates(
        with_totals,
        ["segment"],
        ["standing", "restaurant_id"],
        {"ahead": RunningAggregate("sum", "1L")},
        hot_keys,
    )
    return ranked.selectExpr(
        "segment",
        "coalesce(ahead, 0) + 1 AS place",
        "restaurant_id",
        "customers / total AS share",
    )
