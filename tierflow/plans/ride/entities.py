"""Ride service entities: schemas, cleaning rules and deduplication helpers."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tierflow.functions.sql import schema_ddl, first_matching_label, literal
from tierflow.functions.text import digits_only, full_name
from tierflow.operators.dedup import latest_per_key
from tierflow.sources.archive import read_archived
from tierflow.sources.streamed import DROP_NO, DropTable
from tierflow.streaming.widening import WidenedTypes

# When the record was last updated in the source system.
UPDATED_AT = "last_updated_timestamp"

# Records are ordered by update timestamp, with the drop number as the tiebreaker.
RECENCY_COLUMNS = (UPDATED_AT, DROP_NO)

# Card payment labels by status. Downstream reports depend on the exact spelling "online-sucess".
ONLINE_STATUSES = {
    "Success": "online-sucess",
    "Failed": "online-failed",
    "Pending": "online-pending",
}


def clean_person(records: DataFrame) -> DataFrame:
    """Replace the first and last name with `full_name` and the phone number with `cleaned_phone_number`."""
    return records.selectExpr(
        "* EXCEPT (first_name, last_name, phone_number)",
        f"{full_name('first_name', 'last_name')} AS full_name",
        f"{digits_only('phone_number')} AS cleaned_phone_number",
    )


def classify_payment(records: DataFrame) -> DataFrame:
    """Add `online_payment_status`. Anything but a card payment with a known status is `offline`."""
    online_conditions = {
        label: f"payment_method = 'Card' AND payment_status = {literal(status)}"
        for status, label in ONLINE_STATUSES.items()
    }
    return records.selectExpr(
        "*",
        f"{first_matching_label(online_conditions, otherwise='offline')} AS online_payment_status",
    )


def _identity(records: DataFrame) -> DataFrame:
    return records


@dataclass(frozen=True)
class Entity:
    """A source entity definition. `columns` maps its CSV fields to types; the first is the primary key.

    An `incremental` entity loads only the records above its silver table's high-water mark.
    """

    name: str
    history_table: str
    columns: Mapping[str, str]
    clean: Callable[[DataFrame], DataFrame] = _identity
    incremental: bool = False

    @property
    def key(self) -> str:
        return next(iter(self.columns))

    @property
    def archived_as(self) -> str:
        return f"ride_{self.name}"

    @property
    def bronze_schema(self) -> str:
        return schema_ddl({**self.columns, DROP_NO: "int"})

    def table_name(self, layer: str) -> str:
        return self.history_table if layer == "gold" else self.name

    def archived(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read all raw records with their `drop_no` from an archive or a warehouse's bronze directory."""
        if (bronze := DropTable(spark, f"{data_dir}/{self.name}")).exists:
            return (
                WidenedTypes(bronze)
                .applied_to(bronze.read())
                .select(*self.columns, DROP_NO)
            )
        return read_archived(spark, data_dir, self.archived_as, self.bronze_schema)


CUSTOMERS = Entity(
    "customers",
    "dim_customers",
    {
        "customer_id": "bigint",
        "first_name": "string",
        "last_name": "string",
        "email": "string",
        "phone_number": "string",
        "city": "string",
        "signup_date": "date",
        UPDATED_AT: "timestamp_ntz",
    },
    clean_person,
)
DRIVERS = Entity(
    "drivers",
    "dim_drivers",
    {
        "driver_id": "bigint",
        "first_name": "string",
        "last_name": "string",
        "phone_number": "string",
        "vehicle_id": "bigint",
        "driver_rating": "double",
        "city": "string",
        UPDATED_AT: "timestamp_ntz",
    },
    clean_person,
)
LOCATIONS = Entity(
    "locations",
    "dim_locations",
    {
        "location_id": "bigint",
        "city": "string",
        "state": "string",
        "country": "string",
        "latitude": "double",
        "longitude": "double",
        UPDATED_AT: "timestamp_ntz",
    },
)
PAYMENTS = Entity(
    "payments",
    "dim_payments",
    {
        "payment_id": "bigint",
        "trip_id": "bigint",
        "customer_id": "bigint",
        "payment_method": "string",
        "payment_status": "string",
        "amount": "double",
        "transaction_time": "timestamp_ntz",
        UPDATED_AT: "timestamp_ntz",
    },
    classify_payment,
)
TRIPS = Entity(
    "trips",
    "fact_trips",
    {
        "trip_id": "bigint",
        "driver_id": "bigint",
        "customer_id": "bigint",
        "vehicle_id": "bigint",
        "trip_start_time": "timestamp_ntz",
        "trip_end_time": "timestamp_ntz",
        "start_location": "string",
        "end_location": "string",
        "distance_km": "double",
        "fare_amount": "double",
        "payment_method": "string",
        "trip_status": "string",
        UPDATED_AT: "timestamp_ntz",
    },
    incremental=True,
)
VEHICLES = Entity(
    "vehicles",
    "dim_vehicles",
    {
        "vehicle_id": "bigint",
        "license_plate": "string",
        "model": "string",
        "make": "string",
        "year": "int",
        "vehicle_type": "string",
        UPDATED_AT: "timestamp_ntz",
    },
)

ENTITIES = (CUSTOMERS, DRIVERS, LOCATIONS, PAYMENTS, TRIPS, VEHICLES)


def get_latest_records(records: DataFrame, *columns: str) -> DataFrame:
    """Return the id (the first column of a bronze table) and `columns` of the latest record per id."""
    key = records.columns[0]
    return latest_per_key(
        _prune_columns(records, columns), [key], RECENCY_COLUMNS
    ).selectExpr(key, *columns)


def get_record_versions(records: DataFrame, *columns: str) -> DataFrame:
    """Return the id, `valid_from` and `columns` of the latest record per id and non-null update timestamp."""
    key = records.columns[0]
    timestamped_df = _prune_columns(records, columns).where(f"{UPDATED_AT} IS NOT NULL")
    return latest_per_key(timestamped_df, [key, UPDATED_AT], [DROP_NO]).selectExpr(
        key, f"{UPDATED_AT} AS valid_from", *columns
    )


def select_in_recency_order(records: DataFrame, *columns: str) -> DataFrame:
    """Select the id and the columns needed to find the latest values of `columns`, in comparison order."""
    required_columns = _prune_columns(records, columns).columns
    return records.selectExpr(
        *dict.fromkeys([required_columns[0], *RECENCY_COLUMNS, *required_columns])
    )


def _prune_columns(records: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop non-recency columns after the last requested one. This is safe because ties break left to right."""
    all_columns = records.columns
    last_index = max(map(all_columns.index, columns), default=0)
    return records.selectExpr(
        *dict.fromkeys([*all_columns[: last_index + 1], *RECENCY_COLUMNS])
    )
