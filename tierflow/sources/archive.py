"""Read the archive, a directory with one `<name>.parquet` per raw table, used for reports and job replays."""

from pyspark.sql import DataFrame, SparkSession


def read_archived(
    spark: SparkSession, data_dir: str, table_name: str, schema: str
) -> DataFrame:
    """Read an archived table. The explicit schema avoids a schema inference job."""
    return spark.read.schema(schema).parquet(f"{data_dir}/{table_name}.parquet")
