"""Predict the expected fare of a trip as a baseline for detecting anomalous fares."""

from datetime import date

from pyspark.sql import DataFrame

from tierflow.functions.times import minutes_between
from tierflow.operators.skew import find_hot_keys, salted_join
from tierflow.plans.models.training import LinearModel
from tierflow.plans.ride.entities import get_latest_records
from tierflow.plans.ride.trips import get_completed_trips

# If a trip's implied speed exceeds this, its distance is assumed to be in metres.
_MAX_KM_PER_MINUTE = 5
_LOG_KM = f"log1p(if(distance_km > {_MAX_KM_PER_MINUTE} * minutes, distance_km / 1000, distance_km))"
_LOG_MINUTES = "log1p(minutes)"

# Keeps the prediction finite for extreme distances or durations.
_MAX_LOG_FARE = 20

# Vehicle type and rush hour have a multiplicative effect on the fare, so the model is log-linear.
FARE_MODEL = LinearModel(
    label="ln(fare_amount)",
    family="gaussian",
    numbers=[
        _LOG_KM,
        _LOG_MINUTES,
        f"pow({_LOG_KM}, 2)",
        f"pow({_LOG_MINUTES}, 2)",
        f"{_LOG_KM} * {_LOG_MINUTES}",
    ],
    categories=[
        "lower(trim(vehicle_type))",
        "lower(trim(start_location))",
        "lower(trim(end_location))",
        "hour(trip_start_time)",
        "weekday(date(trip_start_time)) >= 5",
    ],
    buckets=1024,
    shrinkage=0.05,
)


def predict_fares(trips: DataFrame, vehicles: DataFrame, cutoff: date) -> DataFrame:
    """Train on completed trips that started before `cutoff` and predict the fares of later ones."""
    join_keys = ["vehicle_id"]
    route_cols = [
        "trip_start_time",
        "trip_end_time",
        "start_location",
        "end_location",
        "distance_km",
    ]
    completed_trips = get_completed_trips(trips, *join_keys, *route_cols, "fare_amount")
    valid_trips = completed_trips.where(
        "distance_km > 0 AND fare_amount > 0 AND trip_end_time > trip_start_time"
    )
    examples = salted_join(
        valid_trips,
        get_latest_records(vehicles, "vehicle_type"),
        join_keys,
        find_hot_keys(trips, join_keys),
        "left",
    ).selectExpr(
        "*", f"{minutes_between('trip_start_time', 'trip_end_time')} AS minutes"
    )
    predictions = FARE_MODEL.predict_later(
        examples, "trip_start_time", cutoff, keep=["trip_id", "fare_amount"]
    )
    return predictions.selectExpr(
        "trip_id",
        "fare_amount",
        f"exp(least(prediction, {_MAX_LOG_FARE})) AS predicted_fare",
    )
