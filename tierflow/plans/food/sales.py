"""Sales analytics by dish, location and customer. The functions take raw topics and deduplicate orders."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierflow.functions.money import round_to_cents
from tierflow.functions.sql import array_of, literal, struct_of
from tierflow.functions.times import week_start
from tierflow.operators.baskets import find_frequent_pairs
from tierflow.operators.ranking import get_top_k_per_key, with_rows_below
from tierflow.plans.food.events import (
    ACTION_SCHEMA,
    ACTION_FIELD_CONDITIONS,
    RATING_RANGE,
    get_placed_orders,
)
from tierflow.sources.scratch import StagingTable


def cube(orders: DataFrame) -> DataFrame:
    """Aggregate orders, customers and sales for every combination of city, cuisine and payment method.

    `omitted` is the grouping ID: a bitmask of the rolled-up dimensions (4, 2 and 1 respectively).
    """
    dimensions = ["city", "cuisine_type", "payment_method"]
    totals = (
        get_placed_orders(orders, *dimensions, "customer_id", "total_amount")
        # Pre-aggregate by customer, because the cube expands each row into eight grouping sets.
        .groupBy(*dimensions, "customer_id")
        .agg(
            F.expr("count(*) AS placed"),
            F.expr("sum(total_amount) AS spent"),
            F.expr("count(total_amount) AS priced"),
        )
        .cube(*dimensions)
        .agg(
            F.expr("int(grouping_id()) AS omitted"),
            F.expr("sum(placed) AS orders"),
            F.expr("count(DISTINCT customer_id) AS customers"),
            F.expr("coalesce(sum(spent), 0) AS gross_sales"),
            F.expr("try_divide(sum(spent), sum(priced)) AS avg_order_value"),
        )
    )
    return totals.select(
        "omitted", *dimensions, "orders", "customers", "gross_sales", "avg_order_value"
    )


def build_restaurant_scorecard(orders: DataFrame, actions: DataFrame) -> DataFrame:
    """Aggregate sales, complaints, cancellations and ratings (the latest valid one per order) by restaurant."""
    is_valid_rating = (
        f"{ACTION_FIELD_CONDITIONS['food_rating']} AND food_rating {RATING_RANGE}"
    )
    feedback = (
        ACTION_SCHEMA.parse(
            actions,
            ["order_id", "timestamp", "action_type", "food_rating"],
            keep=["message_id"],
        )
        .groupBy("order_id")
        .agg(
            F.expr("bool_or(action_type = 'COMPLAINT') AS has_complaint"),
            F.expr("bool_or(action_type = 'CANCELLATION') AS is_cancelled"),
            F.expr(
                f"max(if({is_valid_rating}, struct(timestamp, message_id, food_rating), NULL)).food_rating AS stars"
            ),
        )
    )
    return (
        get_placed_orders(orders, "restaurant_id", "customer_id", "total_amount")
        .where("restaurant_id IS NOT NULL")
        .join(feedback, "order_id", "left")
        .groupBy("restaurant_id")
        .agg(
            F.expr("count(*) AS orders"),
            F.expr("count(DISTINCT customer_id) AS customers"),
            F.expr("count_if(has_complaint) AS complained"),
            F.expr("count_if(is_cancelled) AS cancelled"),
            F.expr(
                "coalesce(sum(total_amount) FILTER (WHERE is_cancelled IS NOT TRUE), 0) AS net_sales"
            ),
            F.expr("count(stars) AS rated"),
            F.expr("avg(stars) AS avg_food_rating"),
        )
    )


def compute_rolling_sales(orders: DataFrame) -> DataFrame:
    """Compute daily and rolling 7-day orders and sales per restaurant, from its first order date to its last."""
    window_spec = "PARTITION BY restaurant_id ORDER BY order_date"
    rolling_window = f"OVER ({window_spec} ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)"
    return (
        get_placed_orders(orders, "restaurant_id", "timestamp", "total_amount")
        .where("restaurant_id IS NOT NULL AND timestamp IS NOT NULL")
        .groupBy("restaurant_id", F.expr("date(timestamp) AS order_date"))
        .agg(
            F.expr("count(*) AS orders"),
            F.expr("coalesce(sum(total_amount), 0) AS gross_sales"),
        )
        # Fill date gaps by exploding each order date up to the next one, which avoids a calendar table join.
        .selectExpr(
            "*",
            f"coalesce(datediff(lead(order_date) OVER ({window_spec}), order_date), 1) AS days_to_next",
        )
        .selectExpr("*", "explode(sequence(0, days_to_next - 1)) AS days_after")
        .selectExpr(
            "restaurant_id",
            "date_add(order_date, days_after) AS order_date",
            "if(days_after = 0, orders, 0) AS orders",
            "if(days_after = 0, gross_sales, 0) AS gross_sales",
        )
        .selectExpr(
            "*",
            f"sum(orders) {rolling_window} AS orders_7d",
            f"sum(gross_sales) {rolling_window} AS gross_sales_7d",
        )
    )


def find_top_dishes(orders: DataFrame, top_k: int = 5) -> DataFrame:
    """Return the `top_k` dishes by units sold for each city and week."""
    dish_sales = (
        get_placed_orders(orders, "city", "timestamp", "items")
        .where("city IS NOT NULL AND timestamp IS NOT NULL")
        .selectExpr(
            "order_id",
            "city",
            f"{week_start('timestamp')} AS week_start",
            "inline(items)",
        )
        .where("name IS NOT NULL AND quantity > 0")
        # Orders are already partitioned by ID, so this needs no shuffle and avoids the shuffle of a distinct count.
        .groupBy("order_id", "city", "week_start", "name")
        .agg(F.expr("sum(quantity) AS quantity"), F.expr("sum(total) AS total"))
        .groupBy("city", "week_start", F.expr("name AS item_name"))
        .agg(
            F.expr("sum(quantity) AS units"),
            F.expr("count(*) AS orders"),
            F.expr("coalesce(sum(total), 0) AS item_sales"),
        )
    )
    top_dishes = get_top_k_per_key(
        dish_sales, ["city", "week_start"], "units DESC, item_name", top_k, "dish_rank"
    )
    return top_dishes.select(
        "city", "week_start", "dish_rank", "item_name", "units", "orders", "item_sales"
    )


def find_dish_pairs(orders: DataFrame) -> DataFrame:
    """Return dish pairs that co-occur in at least two orders, with support, confidence and lift."""
    pairs = find_frequent_pairs(
        get_placed_orders(orders, "dish_names").select("dish_names")
    )
    return pairs.withColumnsRenamed({"item_a": "dish_a", "item_b": "dish_b"})


def compute_rfm_scores(orders: DataFrame) -> DataFrame:
    """Score customers from 1 to 5 on recency, frequency and spend by the fraction of customers ranked below them."""
    spend_expr = round_to_cents(
        f"coalesce(sum({round_to_cents('total_amount')}), 0)", digits=18
    )
    customers, stats = StagingTable("customers").save(
        get_placed_orders(orders, "customer_id", "timestamp", "total_amount")
        .where("customer_id IS NOT NULL AND timestamp IS NOT NULL")
        .groupBy("customer_id")
        .agg(
            F.expr("unix_date(date(max(timestamp))) AS last_day"),
            F.expr("count(*) AS orders"),
            F.expr(f"{spend_expr} AS spend"),
        ),
        customers="greatest(count(*), 1)",
        today="coalesce(max(last_day), 0)",
    )
    # Unpivot the three measures to rank them in one pass. Higher is better for each, and spend is in cents.
    measures = {
        "recency": "last_day",
        "frequency": "orders",
        "spend": "coalesce(spend, 0) * 100",
    }
    measure_structs = [
        struct_of(measure=literal(name), value=f"bigint({expr})")
        for name, expr in measures.items()
    ]
    unpivoted = customers.selectExpr("*", f"inline({array_of(measure_structs)})")
    score_expr = f"int(1 + 5 * rows_below DIV {stats['customers']})"
    return (
        with_rows_below(unpivoted, ["measure"], "value")
        .groupBy(
            "customer_id",
            F.expr(f"{stats['today']} - last_day AS recency_days"),
            "orders",
            "spend",
        )
        .agg(
            *[
                F.expr(
                    f"max({score_expr}) FILTER (WHERE measure = '{name}') AS {name}_score"
                )
                for name in measures
            ]
        )
    )
