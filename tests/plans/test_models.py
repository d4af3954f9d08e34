"""Tests that evaluate the models against simple baselines on holdout data."""

from collections import Counter
from datetime import date

import numpy as np
import pandas as pd
import pytest

from tests.archives import at, make_event_json
from tests.comparing import assert_rows, assert_same_rows, run_sql
from tierflow.plans.models import deliveries, queries
from tierflow.plans.models.fares import predict_fares
from tierflow.plans.models.recommendations import recommend
from tierflow.plans.models.training import LinearModel
from tierflow.plans.ride.entities import TRIPS, VEHICLES
from tierflow.plans.statements import load_statement

CUTOFF = pd.Timestamp(queries.TRAINING_CUTOFF)
NEXT_DAY = date(2025, 3, 10)

DELIVERIES_SQL = f"""
    SELECT order_id, event_time, (epoch_us(delivered_at) - epoch_us(event_time)) / 6e7 AS minutes
    FROM ({load_statement("food/placed_orders")}) JOIN ({load_statement("food/delivery_times")}) USING (order_id)
    WHERE minutes > 0
"""


@pytest.fixture(params=["medium_archive", "large_archive"])
def archive(request):
    return request.getfixturevalue(request.param)


def split_at_cutoff(sql, archive, time_col):
    pdf = run_sql(sql, archive).to_pandas()
    return pdf[pdf[time_col] < CUTOFF], pdf[pdf[time_col] >= CUTOFF]


def test_fare_model_halves_median_baseline_error(spark, archive):
    priced_trips_sql = f"""
        FROM ({load_statement("ride/newest_trips")})
        WHERE trip_status = 'Completed' AND distance_km > 0 AND fare_amount > 0 AND trip_end_time > trip_start_time
    """
    train, holdout = split_at_cutoff(priced_trips_sql, archive, "trip_start_time")
    predictions = queries.predicted_fares(spark, archive).toPandas()
    assert sorted(predictions.trip_id) == sorted(holdout.trip_id)
    assert predictions.predicted_fare.between(0, np.inf, inclusive="left").all()
    baseline_error = (
        (predictions.fare_amount - train.fare_amount.median()).abs().median()
    )
    assert (
        predictions.fare_amount - predictions.predicted_fare
    ).abs().median() <= 0.5 * baseline_error


def test_delivery_time_model_beats_mean_baseline(spark, archive):
    train, holdout = split_at_cutoff(
        f"{DELIVERIES_SQL} AND minutes <= 240", archive, "event_time"
    )
    predictions = queries.predicted_delivery_times(spark, archive).toPandas()
    assert sorted(predictions.order_id) == sorted(holdout.order_id)
    assert predictions.predicted_minutes.between(0, 240).all()
    baseline_error = (predictions.delivery_minutes - train.minutes.mean()).abs().mean()
    assert (
        predictions.delivery_minutes - predictions.predicted_minutes
    ).abs().mean() <= 0.85 * baseline_error


def test_complaint_risk_model_meets_auc_threshold(spark, archive):
    complaints_sql = f"SELECT order_id FROM ({load_statement('food/parsed_actions')}) WHERE action_type = 'COMPLAINT'"
    _, holdout = split_at_cutoff(DELIVERIES_SQL, archive, "event_time")
    predictions = queries.complaint_risks(spark, archive).toPandas()
    assert sorted(predictions.order_id) == sorted(holdout.order_id)
    assert (
        predictions.complained
        == predictions.order_id.isin(
            run_sql(complaints_sql, archive).to_pandas().order_id
        )
    ).all()
    assert predictions.risk.between(0, 1).all()
    margins = np.subtract.outer(
        predictions.risk[predictions.complained].to_numpy(),
        predictions.risk[~predictions.complained].to_numpy(),
    )
    assert (np.sign(margins).mean() + 1) / 2 >= 0.65


def test_delivery_zone_clusters_are_compact_and_converged(spark, archive):
    delivery_locations_sql = f"""
        SELECT DISTINCT city, latitude, longitude
        FROM ({load_statement("food/placed_orders")}) JOIN ({load_statement("food/parsed_statuses")}) USING (order_id)
        WHERE status = 'DELIVERED' AND city IS NOT NULL AND abs(latitude) <= 90 AND abs(longitude) <= 180
    """
    zones = queries.delivery_zones(spark, archive).toArrow()
    assert_same_rows(
        zones.select(["city", "latitude", "longitude"]),
        run_sql(delivery_locations_sql, archive),
    )
    for _, city in zones.to_pandas().groupby("city"):
        points = city[["latitude", "longitude"]].to_numpy()
        assigned_centroids = city[["centre_latitude", "centre_longitude"]].to_numpy()
        centroids = np.unique(assigned_centroids, axis=0)
        squared_distances = ((points - assigned_centroids) ** 2).sum(axis=1)
        assert city.zone_no.between(1, 5).all() and city.zone_no.nunique() == len(
            centroids
        )
        assert squared_distances == pytest.approx(
            ((points[:, None] - centroids) ** 2).sum(axis=2).min(axis=1)
        )
        zone_means = (
            city.groupby("zone_no")[["latitude", "longitude"]]
            .transform("mean")
            .to_numpy()
        )
        assert np.linalg.norm(zone_means - assigned_centroids, axis=1).max() <= 0.001
        assert (
            len(city) < 50
            or squared_distances.sum()
            <= 0.3 * ((points - points.mean(axis=0)) ** 2).sum()
        )


def test_recommendations_double_popularity_baseline_hit_rate(spark, archive):
    interactions_sql = f"""
        SELECT customer_id, restaurant_id, event_time FROM ({load_statement("food/placed_orders")})
        WHERE customer_id IS NOT NULL AND restaurant_id IS NOT NULL
    """
    train, holdout = split_at_cutoff(interactions_sql, archive, "event_time")
    popularity_ranking = [
        restaurant
        for restaurant, _ in Counter(sorted(train.restaurant_id)).most_common()
    ]
    train_restaurants, holdout_restaurants = (
        pdf.groupby("customer_id").restaurant_id.agg(set) for pdf in (train, holdout)
    )
    recommendations = (
        queries.recommended_restaurants(spark, archive)
        .toPandas()
        .sort_values("rec_rank")
    )
    assert set(recommendations.customer_id) == set(train_restaurants.index)

    hits = baseline_hits = 0
    for customer, customer_recs in recommendations.groupby("customer_id"):
        candidates = [
            restaurant
            for restaurant in popularity_ranking
            if restaurant not in train_restaurants[customer]
        ]
        assert customer_recs.rec_rank.tolist() == list(
            range(1, len(candidates[:5]) + 1)
        )
        assert customer_recs.restaurant_id.is_unique and set(
            customer_recs.restaurant_id
        ) <= set(candidates)
        assert customer_recs.score.is_monotonic_decreasing
        hits += bool(
            holdout_restaurants.get(customer, set()) & set(customer_recs.restaurant_id)
        )
        baseline_hits += bool(
            holdout_restaurants.get(customer, set()) & set(candidates[:5])
        )
    assert hits >= 2 * baseline_hits


def test_fare_model_exposes_overcharges_and_handles_distance_outliers(bronze):
    def make_trip(start_minute, distance_km, fare, vehicle_id=0):
        return (
            "Completed",
            at(start_minute),
            at(start_minute + 30),
            distance_km,
            fare,
            vehicle_id,
        )

    train = [make_trip(0, float(km), 2.0 * km) for km in range(2, 40)]
    holdout = [
        make_trip(1440, 10.0, 90.0),
        make_trip(1440, 10_000.0, 20.0),
        make_trip(1440, 1e300, 1.0, None),
        make_trip(1440, None, 1.0),
    ]
    trips_df = bronze(
        TRIPS,
        "trip_status trip_start_time trip_end_time distance_km fare_amount vehicle_id",
        train + holdout,
    )
    predictions_df = predict_fares(
        trips_df, bronze(VEHICLES, "vehicle_type", [("Van",)]), NEXT_DAY
    ).orderBy("trip_id")
    overcharged_pred, metres_pred, extreme_pred = (
        predictions_df.toPandas().predicted_fare
    )
    assert (overcharged_pred, metres_pred) == pytest.approx((20, 20), rel=0.1)
    assert 0 <= extreme_pred < np.inf


@pytest.fixture
def slow_and_fast(topic):
    """Return two days of orders and deliveries for a slow and a fast city, plus a final order with no city."""
    order_specs = [
        (order_id, 0 if order_id < 200 else 1440, ["slow", "fast"][order_id % 2])
        for order_id in range(202)
    ]
    order_specs.append((202, 1440, None))
    orders = [
        make_event_json(minute, order_id=order_id, city=city)
        for order_id, minute, city in order_specs
    ]
    statuses = [
        make_event_json(
            minute + (70 if city == "slow" else 20),
            order_id=order_id,
            status="DELIVERED",
        )
        for order_id, minute, city in order_specs
    ]
    return topic(orders), topic(statuses)


def test_delivery_time_model_learns_city_effect(topic, slow_and_fast):
    predictions_df = deliveries.predict_durations(
        *slow_and_fast, topic([]), NEXT_DAY
    ).orderBy("order_id")
    slow_pred, fast_pred, unknown_pred = predictions_df.toPandas().predicted_minutes
    assert (slow_pred, fast_pred) == pytest.approx((70, 20), rel=0.1)
    assert fast_pred < unknown_pred < slow_pred


def test_slow_deliveries_have_higher_predicted_complaint_risk(topic, slow_and_fast):
    complaints_df = topic(
        [
            make_event_json(order_id=order_id, action_type="COMPLAINT")
            for order_id in [*range(0, 200, 4), 201, 201]
        ]
    )
    slow_order, fast_order, _ = (
        deliveries.predict_complaint_risk(*slow_and_fast, complaints_df, NEXT_DAY)
        .orderBy("order_id")
        .collect()
    )
    assert (slow_order.complained, fast_order.complained) == (False, True)
    assert slow_order.risk > 2 * fast_order.risk


def test_delivery_zones_exclude_invalid_coordinates_and_null_cities(topic):
    def make_delivery(order_id, latitude):
        return make_event_json(
            order_id=order_id,
            status="DELIVERED",
            location={"latitude": latitude, "longitude": 2},
        )

    orders_df = topic(
        [make_event_json(order_id="A", city="X"), make_event_json(order_id="B")]
    )
    statuses_df = topic(
        [
            make_delivery("A", 1),
            make_delivery("A", 1),
            make_delivery("A", 999),
            make_delivery("A", None),
            make_delivery("B", 5),
        ]
    )
    assert_rows(
        deliveries.cluster_delivery_zones(orders_df, statuses_df),
        [("X", 1, 2, 1, 1, 2)],
    )


def test_recommends_all_unseen_restaurants_when_few_candidates_exist(
    topic, split_hot_keys
):
    interactions = [
        ("all", "A", "X"),
        ("all", "B", "X"),
        ("all", "C", None),
        ("one", "A", "X"),
    ]
    orders = [
        make_event_json(
            0,
            order_id=str(i),
            customer_id=customer,
            restaurant_id=restaurant,
            city=city,
        )
        for i, (customer, restaurant, city) in enumerate(interactions)
    ]
    recommendations_df = recommend(topic(orders), NEXT_DAY)
    assert_rows(recommendations_df.drop("score"), [("one", 1, "B"), ("one", 2, "C")])


@pytest.mark.parametrize("family", ["gaussian", "binomial"])
@pytest.mark.parametrize("labels", [[0], [1, 1, 1], [0, 0, 1, 1]])
def test_holdout_labels_do_not_leak_into_predictions(frame, family, labels):
    model = LinearModel(
        "outcome", family, numbers=["size"], categories=["kind"], buckets=8, shrinkage=1
    )

    def predict(holdout_label):
        rows = [(i, at(0), i, "known", label) for i, label in enumerate(labels)]
        rows += [
            (8, at(1440), None, None, holdout_label),
            (9, at(2000), 2, "unseen", holdout_label),
        ]
        examples_df = frame(
            rows, "id int, time timestamp_ntz, size int, kind string, outcome int"
        )
        return dict(
            model.predict_later(examples_df, "time", NEXT_DAY, ["id"]).collect()
        )

    predictions = predict(0)
    assert (
        predictions.keys() == {8, 9} and np.isfinite(list(predictions.values())).all()
    )
    assert predict(1) == pytest.approx(predictions)


@pytest.mark.parametrize(
    "query",
    [
        queries.predicted_fares,
        queries.predicted_delivery_times,
        queries.complaint_risks,
        queries.delivery_zones,
        queries.recommended_restaurants,
    ],
)
def test_empty_input_returns_no_predictions(spark, empty_archive, query):
    assert query(spark, empty_archive).collect() == []
