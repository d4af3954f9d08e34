"""Partition expressions that limit how many partitions a batch of changes affects.

Partitions are rewritten as a whole. The settings are fixed for a table when it is created.
"""

from pyspark.sql import SparkSession

from tierflow.functions.sql import quoted
from tierflow.functions.times import time_bucket

IDS_PER_PARTITION_SETTING = "spark.tierflow.idsPerPartition"
ID_PARTITIONS_SETTING = "spark.tierflow.idPartitions"
HOURS_PER_PARTITION_SETTING = "spark.tierflow.hoursPerPartition"

_HASH_BUCKETS = 64


def id_partition_expr(spark: SparkSession, key_column: str) -> str:
    """Build an expression that range-partitions IDs such as `17` or `ORD17` and hash-partitions other keys.

    IDs tend to increase, so older ranges eventually stop changing. Ranges are assigned round-robin to a fixed number
    of partitions, so that sparse IDs do not each get their own directory.
    """
    num_partitions = int(spark.conf.get(ID_PARTITIONS_SETTING, "1024"))
    key_string = f"string({quoted(key_column)})"
    range_size = int(spark.conf.get(IDS_PER_PARTITION_SETTING, "1000000"))
    numeric_id = (
        f"bigint(nullif(regexp_extract({key_string}, '^[^0-9]*([0-9]{{1,18}})$'), ''))"
    )
    return f"coalesce({numeric_id} div {range_size} % {num_partitions}, -1 - pmod(xxhash64({key_string}), {_HASH_BUCKETS}))"


def time_partition_expr(spark: SparkSession, time_column: str) -> str:
    """Build an expression that buckets a date or local timestamp, weekly by default. Nulls go to partition -1."""
    bucket_micros = (
        int(spark.conf.get(HOURS_PER_PARTITION_SETTING, "168")) * 3_600_000_000
    )
    return f"coalesce({time_bucket(f'CAST({quoted(time_column)} AS timestamp_ntz)', bucket_micros)}, -1)"
