"""Payment reports, built from the bronze tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierflow.functions.sql import first_matching_label
from tierflow.functions.times import seconds_between
from tierflow.operators.running import previous_row, with_running_aggregates
from tierflow.operators.skew import repartition_unless_skewed, find_hot_keys
from tierflow.plans.ride.entities import (
    classify_payment,
    get_latest_records,
    get_record_versions,
)

# A fare is settled if the amount paid is within half a cent of it.
SETTLEMENT_TOLERANCE = 0.005


def summarize_daily_outcomes(payments_df: DataFrame) -> DataFrame:
    """Return the count, total amount and share of each day's payments by `online_payment_status`."""
    return (
        classify_payment(
            get_latest_records(
                payments_df,
                "payment_method",
                "payment_status",
                "amount",
                "transaction_time",
            )
        )
        .groupBy(
            F.expr("date(transaction_time) AS payment_date"), "online_payment_status"
        )
        .agg(
            F.expr("count(*) AS payments"), F.expr("coalesce(sum(amount), 0) AS amount")
        )
        .selectExpr(
            "*", "payments / sum(payments) OVER (PARTITION BY payment_date) AS share"
        )
    )


def summarize_status_transitions(payments_df: DataFrame) -> DataFrame:
    """Count each payment status transition, with the average and maximum time spent in the previous status."""
    keys = ["payment_id"]
    hot_keys = find_hot_keys(payments_df, keys)

    def with_previous_status(df: DataFrame) -> DataFrame:
        return with_running_aggregates(
            df,
            keys,
            ["valid_from"],
            {"before": previous_row("valid_from", "payment_status")},
            hot_keys,
        )

    versions_df = get_record_versions(
        repartition_unless_skewed(payments_df, keys, hot_keys), "payment_status"
    ).where("payment_status IS NOT NULL")
    status_changes_df = (
        with_previous_status(versions_df)
        .where("before.payment_status IS DISTINCT FROM payment_status")
        .drop("before")
    )
    duration_expr = seconds_between("before.valid_from", "valid_from")
    return (
        with_previous_status(status_changes_df)
        .where("before IS NOT NULL")
        .groupBy(
            F.expr("before.payment_status AS from_status"),
            F.expr("payment_status AS to_status"),
        )
        .agg(
            F.expr("count(*) AS transitions"),
            F.expr(f"avg({duration_expr}) AS avg_seconds"),
            F.expr(f"max({duration_expr}) AS max_seconds"),
        )
    )


def reconcile_payments(trips_df: DataFrame, payments_df: DataFrame) -> DataFrame:
    """Reconcile each trip's fare with its successful payments, including trip ids found only in payments."""
    payment_totals_df = (
        get_latest_records(payments_df, "trip_id", "payment_status", "amount")
        .where("trip_id IS NOT NULL")
        .groupBy("trip_id")
        .agg(
            F.expr("count(*) AS payments"),
            F.expr("count_if(payment_status = 'Success') AS successes"),
            F.expr("sum(amount) FILTER (WHERE payment_status = 'Success') AS paid"),
        )
    )
    outcome_conditions = {
        "no_trip": "known IS NULL",
        "no_fare": "fare_amount IS NULL",
        "settled": f"abs(paid - fare_amount) <= {SETTLEMENT_TOLERANCE}",
        "overpaid": "paid > fare_amount",
        "unpaid": "successes = 0",
    }
    return (
        get_latest_records(trips_df, "fare_amount")
        .selectExpr("*", "true AS known")
        .join(payment_totals_df, "trip_id", "full")
        .fillna(0, ["payments", "successes", "paid"])
        .selectExpr(
            "trip_id",
            "fare_amount",
            "payments",
            "paid",
            f"{first_matching_label(outcome_conditions, 'underpaid')} AS outcome",
        )
    )
