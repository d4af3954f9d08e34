import pytest

from tests.comparing import assert_rows, assert_same_rows
from tierflow.operators.skew import (
    SALT,
    find_hot_keys,
    find_hot_keys_by_column,
    salted_join,
    repartition_if_small,
    with_salts,
)


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where a third of the keys are 7, a third are null, and the rest are unique."""
    return spark.range(3000).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN NULL ELSE id END AS key"
    )


def test_detects_high_frequency_keys_as_hot(skewed, split_hot_keys):
    assert_rows(
        skewed.where(find_hot_keys(skewed, ["key"])).select("key").distinct(),
        [(7,), (None,)],
    )
    assert find_hot_keys(skewed, ["id"]) is None


def test_detects_hot_keys_per_column_across_tables_with_that_column(
    spark, skewed, split_hot_keys
):
    hot_key_filters = find_hot_keys_by_column(
        [skewed, spark.range(9000)], ["id", "key"]
    )
    assert hot_key_filters["id"] is None
    assert_rows(
        skewed.where(hot_key_filters["key"]).select("key").distinct(), [(7,), (None,)]
    )


def test_small_input_has_no_hot_keys(skewed):
    assert find_hot_keys(skewed, ["key"]) is None


def test_sampling_detects_hot_key_in_large_input(spark):
    df = spark.range(3_000_000).selectExpr("if(id % 3 = 0, -1, id) AS key")
    assert_rows(df.where(find_hot_keys(df, ["key"])).distinct(), [(-1,)])


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_unsalted_join(frame, skewed, how):
    lookup_df = frame(
        [(7, "a"), (7, "b"), (5, "c"), (None, "d")], "key bigint, label string"
    )
    joined_df = salted_join(skewed, lookup_df, ["key"], "key <=> 7 OR key IS NULL", how)
    assert_same_rows(joined_df, skewed.join(lookup_df, "key", how))


def test_salting_splits_hot_keys_into_small_groups(skewed):
    salted_df, _ = with_salts(skewed, skewed, "key <=> 7 OR key IS NULL")
    assert salted_df.groupBy("key", SALT).count().where("count > 100").isEmpty()


def test_salted_join_rejects_full_outer_join(skewed):
    with pytest.raises(ValueError, match="inner"):
        salted_join(skewed, skewed, ["key"], None, "full")


@pytest.mark.parametrize("size", [10, 10**12])
def test_tiny_and_large_inputs_are_not_repartitioned(spark, size):
    df = spark.range(size)
    assert repartition_if_small(df) is df
