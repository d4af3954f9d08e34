"""Maintain daily earnings per driver, accounting for corrections and refunds.

An update retracts the contribution of its payment's or trip's previous state. Two side tables store these states.
Each row also retains its state from before the last batch, so a batch that fails between two table writes can
recover its changes on retry.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tierflow.frames import union_by_name
from tierflow.functions.money import round_to_cents
from tierflow.functions.sql import identifier_list
from tierflow.plans.ride.entities import PAYMENTS, RECENCY_COLUMNS, TRIPS, Entity
from tierflow.sources.partitioning import id_partition_expr, time_partition_expr
from tierflow.sources.tables import Table
from tierflow.streaming.sinks import Sink, cached_batch, make_partition_merge_writer


def stream_driver_earnings(
    trips: DataFrame, payments: DataFrame, sink: Sink
) -> StreamingQuery:
    """Maintain totals of completed `trips`, their `fares` and the amount `paid` per `driver_id` and `trip_date`.

    The streams contain bronze records, and the latest per id is used. A payment may arrive before its trip.
    """
    payment_states = sink.side_table("payments")
    trip_states = sink.side_table("trips")
    add_to_totals = make_partition_merge_writer(
        sink.table,
        time_partition_expr(sink.table.spark, "trip_date"),
        _aggregate_totals,
    )

    @cached_batch
    def write_batch(batch_df: DataFrame, batch_no: int) -> None:
        new_payments = batch_df.selectExpr("id", "payment AS state").dropna()
        payment_changes = _update_state(
            payment_states, new_payments, "max(state)", batch_no
        ).where("state.payment_status = 'Success'")
        trip_updates = union_by_name(
            [
                batch_df.select("id", "trip").dropna(),
                payment_changes.selectExpr(
                    "state.trip_id AS id",
                    f"{round_to_cents('sign * state.amount')} AS paid",
                ).dropna(),
            ]
        )
        merge_expr = f"struct(max(state.trip) AS trip, {round_to_cents('sum(state.paid)')} AS paid)"
        trip_changes = _update_state(
            trip_states,
            trip_updates.selectExpr("id", "struct(trip, paid) AS state"),
            merge_expr,
            batch_no,
        )
        increments = trip_changes.where(
            "state.trip.trip_status = 'Completed'"
        ).selectExpr(
            "state.trip.driver_id",
            "date(state.trip.trip_start_time) AS trip_date",
            "bigint(sign) AS trips",
            f"{round_to_cents('sign * state.trip.fare_amount')} AS fares",
            "sign * state.paid AS paid",
        )
        add_to_totals(increments, batch_no)

    return sink.start(
        union_by_name(
            [
                _pack_records(trips, TRIPS, "trip"),
                _pack_records(payments, PAYMENTS, "payment"),
            ]
        ),
        write_batch,
    )


def _pack_records(records: DataFrame, entity: Entity, output_column: str) -> DataFrame:
    """Return the `id` and the record packed into a struct that sorts by recency."""
    fields = dict.fromkeys([*RECENCY_COLUMNS, *entity.columns])
    return records.selectExpr(
        f"{entity.key} AS id", f"struct({identifier_list(fields)}) AS {output_column}"
    )


def _update_state(
    table: Table, updates_df: DataFrame, merge_expr: str, batch_no: int
) -> DataFrame:
    """Merge the incoming and stored `state` of each id using the aggregate expression `merge_expr`.

    Return the new states with a `sign` of 1 and retractions of the states they replace with -1.
    """

    def merge_states(df: DataFrame) -> DataFrame:
        return df.groupBy("id").agg(
            F.expr(f"{merge_expr} AS state"),
            F.expr(
                f"if(max(batch_no) = {batch_no}, max(state) FILTER (WHERE batch_no < {batch_no}), NULL) AS before"
            ),
            F.expr("max(batch_no) AS batch_no"),
        )

    if not table.has_reached(batch_no):
        batch_df = updates_df.selectExpr("*", f"{batch_no}L AS batch_no")
        make_partition_merge_writer(
            table, id_partition_expr(table.spark, "id"), merge_states
        )(batch_df, batch_no)
    changed_df = (
        table.changed_since(table.version - 1).read().where(f"batch_no = {batch_no}")
    )
    return changed_df.selectExpr("stack(2, 1, state, -1, before) AS (sign, state)")


def _aggregate_totals(amounts: DataFrame) -> DataFrame:
    sum_exprs = [
        F.expr(f"{round_to_cents(f'coalesce(sum({name}), 0)', 18)} AS {name}")
        for name in ("fares", "paid")
    ]
    return (
        amounts.groupBy("driver_id", "trip_date")
        .agg(F.expr("sum(trips) AS trips"), *sum_exprs)
        .where("trips > 0")
    )
