"""Identity resolution for customer accounts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierflow.functions.text import ascii_lower, digits_only
from tierflow.operators.graph import connected_components
from tierflow.operators.skew import find_hot_keys, salted_join
from tierflow.plans.ride.entities import get_latest_records
from tierflow.sources.scratch import materialize


def resolve_identities(customers_df: DataFrame) -> DataFrame:
    """Link accounts by shared email or phone, and return each one's `group_id` (lowest member id) and `group_size`.

    Matching ignores email case and padding and phone punctuation. Blank emails and all-zero phones never match.
    """
    contacts_df = get_latest_records(customers_df, "email", "phone_number").selectExpr(
        "customer_id",
        f"{ascii_lower('trim(email)')} AS email",
        f"{digits_only('phone_number')} AS phone",
    )
    accounts_df = materialize(contacts_df, "accounts")

    members_df = connected_components(_build_account_edges(accounts_df)).toDF(
        "customer_id", "group_id"
    )
    group_sizes_df = members_df.groupBy("group_id").agg(
        F.expr("count(*) + 1 AS group_size")
    )
    grouped_df = salted_join(
        members_df,
        group_sizes_df,
        ["group_id"],
        find_hot_keys(members_df, ["group_id"]),
    )
    grouped_df = grouped_df.unionByName(
        group_sizes_df.selectExpr("*", "group_id AS customer_id")
    )
    return accounts_df.join(grouped_df, "customer_id", "left").selectExpr(
        "customer_id",
        "coalesce(group_id, customer_id) AS group_id",
        "coalesce(group_size, 1) AS group_size",
    )


def _build_account_edges(accounts_df: DataFrame) -> DataFrame:
    """Link accounts only to the lowest id sharing each contact, so n accounts yield n edges rather than n squared."""
    contacts_df = accounts_df.selectExpr(
        "customer_id",
        "posexplode(array(nullif(email, ''), if(phone RLIKE '[1-9]', phone, NULL))) AS (kind, contact)",
    ).where("contact IS NOT NULL")
    join_keys = ["kind", "contact"]
    contact_stats_df = contacts_df.groupBy(*join_keys).agg(
        F.expr("min(customer_id) AS first_holder"), F.expr("count(*) AS holders")
    )
    shared_contacts_df = salted_join(
        contacts_df,
        contact_stats_df.where("holders > 1"),
        join_keys,
        find_hot_keys(contacts_df, join_keys),
    )
    return shared_contacts_df.select("customer_id", "first_holder")
