"""Trip and location reports, computed from the latest record per id in the bronze tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierflow.functions.times import week_start
from tierflow.operators.graph import page_rank
from tierflow.operators.ranking import exact_median, get_top_k_per_key
from tierflow.operators.skew import find_hot_keys, salted_join
from tierflow.plans.ride.entities import get_latest_records
from tierflow.sources.scratch import materialize

IS_COMPLETED = "trip_status = 'Completed'"


def get_completed_trips(trips: DataFrame, *columns: str) -> DataFrame:
    """Return `trip_id` and `columns` for trips whose latest record has a completed status."""
    return (
        get_latest_records(trips, *columns, "trip_status")
        .where(IS_COMPLETED)
        .drop("trip_status")
    )


def compute_revenue_rollup(trips: DataFrame, locations: DataFrame) -> DataFrame:
    """Roll up completed trips, riders and fares by start city, state and country, with a grand total.

    A city name shared by several locations resolves to the one with the lowest id.
    """
    city_lookup = (
        get_latest_records(locations, "city", "state", "country")
        .groupBy(F.expr("city AS start_location"))
        .agg(F.expr("min_by(struct(country, state, city), location_id) AS place"))
        .select("start_location", "place.*")
    )
    customer_city_totals = (
        get_completed_trips(trips, "customer_id", "start_location", "fare_amount")
        # The rollup expands each row into four, so pre-aggregate by start location and customer.
        .groupBy("start_location", "customer_id")
        .agg(F.expr("count(*) AS rides"), F.expr("sum(fare_amount) AS fares"))
        .join(materialize(city_lookup, "places"), "start_location", "left")
    )
    # A zero-count placeholder row ensures the grand total appears even if there are no trips.
    placeholder_df = trips.sparkSession.sql("SELECT 0L AS rides")
    level_expr = "CASE grouping_id() WHEN 0 THEN 'city' WHEN 1 THEN 'state' WHEN 3 THEN 'country' ELSE 'total' END"
    return (
        customer_city_totals.unionByName(placeholder_df, allowMissingColumns=True)
        .rollup("country", "state", "city")
        .agg(
            F.expr(f"{level_expr} AS level"),
            F.expr("sum(rides) AS trips"),
            F.expr("count(DISTINCT customer_id) AS riders"),
            F.expr("coalesce(sum(fares), 0) AS revenue"),
        )
        .where("trips > 0 OR level = 'total'")
        .select("level", "country", "state", "city", "trips", "riders", "revenue")
    )


def find_top_routes(trips: DataFrame, routes_per_origin: int = 3) -> DataFrame:
    """Find the most frequent destinations per origin, with their share of its trips and their median fare."""
    route_keys = ["start_location", "end_location"]
    fare_counts = materialize(
        _get_trips_with_route(trips, "fare_amount")
        .groupBy(*route_keys, "fare_amount")
        .count(),
        "fares",
    )
    route_counts = fare_counts.groupBy(*route_keys).agg(
        F.expr("sum(count) AS trips"),
        F.expr("sum(count) FILTER (WHERE fare_amount IS NOT NULL) AS total"),
    )
    departures = fare_counts.groupBy("start_location").agg(
        F.expr("sum(count) AS departures")
    )
    top_routes = get_top_k_per_key(
        route_counts,
        ["start_location"],
        "trips DESC, end_location",
        routes_per_origin,
        "route_rank",
    )
    top_routes = materialize(top_routes.join(departures, "start_location"), "routes")

    hot_keys = find_hot_keys(fare_counts, route_keys)
    top_route_fares = salted_join(
        fare_counts.where("fare_amount IS NOT NULL"),
        top_routes.select(*route_keys, "total"),
        route_keys,
        hot_keys,
    )
    return top_routes.join(
        exact_median(top_route_fares, route_keys, "fare_amount", hot_keys),
        route_keys,
        "left",
    ).selectExpr(
        "start_location",
        "route_rank",
        "end_location",
        "trips",
        "trips / departures AS share",
        "median AS median_fare",
    )


def compute_cohort_retention(trips: DataFrame) -> DataFrame:
    """Compute weekly retention for rider cohorts, defined by the week of their first completed trip."""
    return (
        get_completed_trips(trips, "customer_id", "trip_start_time")
        .where("customer_id IS NOT NULL AND trip_start_time IS NOT NULL")
        .groupBy("customer_id", F.expr(f"{week_start('trip_start_time')} AS ride_week"))
        .count()
        .selectExpr(
            "*", "min(ride_week) OVER (PARTITION BY customer_id) AS cohort_week"
        )
        .groupBy(
            "cohort_week",
            F.expr("int(datediff(ride_week, cohort_week) DIV 7) AS week_no"),
        )
        .agg(F.expr("count(*) AS riders"), F.expr("sum(count) AS trips"))
        .selectExpr(
            "*",
            "riders / first(riders) OVER (PARTITION BY cohort_week ORDER BY week_no) AS retention",
        )
    )


def compute_location_page_rank(trips: DataFrame) -> DataFrame:
    """Compute each location's PageRank on the route graph, with edges weighted by completed trip count."""
    edges = (
        _get_trips_with_route(trips)
        .groupBy("start_location", "end_location")
        .count()
        .toDF("source", "target", "weight")
    )
    return page_rank(edges).toDF("location", "departures", "arrivals", "score")


def _get_trips_with_route(trips: DataFrame, *columns: str) -> DataFrame:
    completed_trips = get_completed_trips(
        trips, "start_location", "end_location", *columns
    )
    return completed_trips.where(
        "start_location IS NOT NULL AND end_location IS NOT NULL"
    )
