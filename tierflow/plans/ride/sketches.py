"""Approximate aggregations using sketches whose size does not grow with the number of trips."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# 2^15 registers: at most 32 KB per day and a standard error of about 0.6%.
_HLL_LG_CONFIG_K = 15


def build_daily_rider_sketches(trips: DataFrame) -> DataFrame:
    """Build one HyperLogLog `sketch` of customer ids per `ride_date`."""
    return (
        trips.where("customer_id IS NOT NULL AND trip_start_time IS NOT NULL")
        .groupBy(F.expr("date(trip_start_time) AS ride_date"))
        .agg(F.expr(f"hll_sketch_agg(customer_id, {_HLL_LG_CONFIG_K}) AS sketch"))
    )


def estimate_active_riders(sketches: DataFrame) -> DataFrame:
    """Estimate daily and trailing seven-day distinct riders using only the daily sketches."""
    return (
        sketches.selectExpr("*", "explode(sequence(0, 6)) AS age")
        .groupBy(F.expr("date_add(ride_date, age) AS ride_date"))
        .agg(
            F.expr("max(if(age = 0, hll_sketch_estimate(sketch), NULL)) AS riders"),
            F.expr("hll_sketch_estimate(hll_union_agg(sketch)) AS merged"),
        )
        .where("riders IS NOT NULL")
        .selectExpr("ride_date", "riders", "greatest(riders, merged) AS riders_7d")
    )


def find_frequent_values(
    df: DataFrame, columns: Sequence[str], min_share: float = 0.01
) -> DataFrame:
    """Find values that occur in at least `min_share` of a column's non-null rows, and none below half that share.

    A single scan builds a frequent-items sketch per column. A sketch of m items has an error of at most 3.5 / m
    of the rows, which is kept below a quarter of `min_share`. The threshold is midway between the two bounds.
    """
    max_items_tracked = int(16 / min_share) + 1
    stack_args = ", ".join(f"'{name}', string({name})" for name in columns)
    return (
        df.selectExpr(
            f"stack({len(columns)}, {stack_args}) AS (column_name, key_value)"
        )
        .where("key_value IS NOT NULL")
        .groupBy("column_name")
        .agg(
            F.expr("count(*) AS total_rows"),
            F.expr(
                f"approx_top_k(key_value, {int(2 / min_share)}, {max_items_tracked}) AS top"
            ),
        )
        .selectExpr(
            "column_name", "total_rows", "inline(top) AS (key_value, estimated_rows)"
        )
        .where(f"estimated_rows >= {0.75 * min_share}D * total_rows")
        .select("column_name", "key_value", "total_rows", "estimated_rows")
    )
