"""Test approximate queries against exact results."""

import math

import numpy as np
import pytest

from tests.comparing import run_sql
from tierflow.plans.food import queries as food
from tierflow.plans.ride import queries as ride
from tierflow.plans.ride import sketches
from tierflow.plans.statements import load_statement


def test_active_riders(spark, large_archive):
    rides_sql = "SELECT DISTINCT trip_start_time::DATE AS ride_date, customer_id FROM ride_trips"
    riders_by_day = (
        run_sql(rides_sql, large_archive)
        .to_pandas()
        .dropna()
        .groupby("ride_date")
        .customer_id.agg(set)
    )
    estimates = ride.active_riders(spark, large_archive).collect()
    assert sorted(row.ride_date for row in estimates) == list(riders_by_day.index)
    for day, riders, riders_7d in estimates:
        weekly_riders = set().union(
            *(
                customers
                for ride_date, customers in riders_by_day.items()
                if 0 <= (day - ride_date).days < 7
            )
        )
        assert (riders, riders_7d) == pytest.approx(
            (len(riders_by_day[day]), len(weekly_riders)), rel=0.05, abs=2
        )


def test_sketch_size_is_bounded_at_high_cardinality(spark):
    trips_df = spark.range(500_000).selectExpr(
        "id AS customer_id", "TIMESTAMP_NTZ '2025-03-03' AS trip_start_time"
    )
    daily_sketches_df = sketches.build_daily_rider_sketches(trips_df)
    assert len(daily_sketches_df.first().sketch) < 40_000
    assert sketches.estimate_active_riders(
        daily_sketches_df
    ).first().riders == pytest.approx(500_000, rel=0.05)


def test_heavy_hitter_keys(spark, large_archive):
    heavy_hitters_pdf = ride.dominant_trip_keys(spark, large_archive).toPandas()
    for column in ride.TRIP_JOIN_KEYS:
        keys_pdf = run_sql(
            f"SELECT {column}::VARCHAR AS key FROM ride_trips", large_archive
        ).to_pandas()
        counts = keys_pdf.key.value_counts()
        total = counts.sum()
        estimates_pdf = heavy_hitters_pdf[
            heavy_hitters_pdf.column_name == column
        ].set_index("key_value")
        assert set(counts[counts >= 0.01 * total].index) <= set(estimates_pdf.index)
        assert (counts[estimates_pdf.index] >= 0.005 * total).all()
        assert (
            abs(counts[estimates_pdf.index] - estimates_pdf.estimated_rows)
            <= 0.005 * total
        ).all()
        assert (estimates_pdf.total_rows == total).all()


def test_delivery_percentiles(spark, large_archive):
    durations_sql = f"""
        SELECT city, list_sort(list((epoch_us(delivered_at) - epoch_us(event_time)) / 6e7)) AS minutes
        FROM ({load_statement("food/placed_orders")}) JOIN ({load_statement("food/delivery_times")}) USING (order_id)
        WHERE delivered_at > event_time GROUP BY city
    """
    durations_by_city = {
        row["city"]: row["minutes"]
        for row in run_sql(durations_sql, large_archive).to_pylist()
    }
    estimates = food.delivery_percentiles(spark, large_archive).collect()
    assert {row.city: row.deliveries for row in estimates} == {
        city: len(minutes) for city, minutes in durations_by_city.items()
    }
    for city, count, *quantiles in estimates:
        for probability, estimate in zip((0.5, 0.9, 0.99), quantiles):
            min_rank = max(math.floor((probability - 0.005) * count), 1)
            max_rank = min(math.ceil((probability + 0.005) * count), count)
            assert (
                durations_by_city[city][min_rank - 1]
                <= estimate
                <= durations_by_city[city][max_rank - 1]
            )


def test_location_page_rank(spark, small_archive):
    completed_trips_sql = (
        f"FROM ({load_statement('ride/newest_trips')}) WHERE trip_status = 'Completed'"
    )
    routes_pdf = (
        run_sql(completed_trips_sql, small_archive)
        .to_pandas()[["start_location", "end_location"]]
        .dropna()
    )
    ranks_pdf = (
        ride.location_flow_rank(spark, small_archive).toPandas().set_index("location")
    )
    assert set(ranks_pdf.index) == {
        *routes_pdf.start_location,
        *routes_pdf.end_location,
    }

    trip_counts = np.zeros((len(ranks_pdf), len(ranks_pdf)))
    np.add.at(
        trip_counts,
        (
            ranks_pdf.index.get_indexer(routes_pdf.start_location),
            ranks_pdf.index.get_indexer(routes_pdf.end_location),
        ),
        1,
    )
    teleport_probs = np.full(len(ranks_pdf), 1 / len(ranks_pdf))
    transition_matrix = np.array(
        [
            (
                0.85 * row / row.sum() + 0.15 * teleport_probs
                if row.any()
                else teleport_probs
            )
            for row in trip_counts
        ]
    )
    assert ranks_pdf.score.tolist() == pytest.approx(
        np.linalg.matrix_power(transition_matrix, 512)[0], rel=1e-3
    )
    assert (ranks_pdf.departures.tolist(), ranks_pdf.arrivals.tolist()) == (
        trip_counts.sum(1).tolist(),
        trip_counts.sum(0).tolist(),
    )


@pytest.mark.parametrize(
    "query",
    [
        ride.active_riders,
        ride.dominant_trip_keys,
        ride.location_flow_rank,
        food.delivery_percentiles,
    ],
)
def test_empty_input_returns_no_estimates(spark, empty_archive, query):
    assert query(spark, empty_archive).collect() == []
