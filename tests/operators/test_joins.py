import pytest
from pyspark.sql.functions import spark_partition_id

from siftframe.operators.joins import (
    join_lookups,
    broadcast_or_salted_join,
    join_many_to_one,
    salted_join,
)
from tests.comparing import assert_same_rows, make_df, get_executed_plan


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_regular_join(spark, how):
    left_df = spark.range(3000).selectExpr(
        "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN NULL ELSE id END AS key", "id % 2 AS x"
    )
    right_df = spark.range(1500).selectExpr("CAST(id AS INT) AS key", "-id AS y")
    assert_same_rows(
        salted_join(left_df, right_df, ["key"], how), left_df.join(right_df, "key", how)
    )


@pytest.mark.parametrize(
    "payload", ["id", "0"], ids=["different rows", "identical rows"]
)
def test_skewed_join_key_is_spread_across_partitions(tight_spark, payload):
    tight_spark.conf.set("spark.sql.adaptive.enabled", "false")
    skewed_df = tight_spark.range(90_000, numPartitions=64).selectExpr(
        "IF(id % 3 = 0, 0, id) AS key", f"{payload} AS x"
    )
    joined_df = join_many_to_one(
        skewed_df, tight_spark.range(90_000).selectExpr("id AS key"), ["key"]
    )
    partition_sizes = [
        row["count"]
        for row in joined_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 90_000 and max(partition_sizes) < 0.25 * 90_000


def test_right_side_is_broadcast_only_within_size_limit(tight_spark):
    left_df = make_df(tight_spark, key=[1, 1, 2])
    right_df = make_df(tight_spark, key=[1], y=[5])
    assert "BroadcastHashJoin" in get_executed_plan(
        broadcast_or_salted_join(left_df, right_df, ["key"], n_bytes=0)
    )
    assert "BroadcastHashJoin" not in get_executed_plan(
        broadcast_or_salted_join(left_df, right_df, ["key"], n_bytes=1)
    )


def test_join_lookups_keeps_unmatched_rows_and_avoids_shuffle(spark):
    df = make_df(spark, x=[1, 2, 3], a=[1, 9, None], b=[1, 1, 1])
    joined_df = join_lookups(
        df,
        {
            "a": make_df(spark, a=[1], name=["one"]),
            "b": make_df(spark, b=[1], kind=["k"]),
        },
    )
    assert_same_rows(
        joined_df,
        [(1, 1, 1, "one", "k"), (2, 9, 1, None, "k"), (3, None, 1, None, "k")],
    )
    assert "hashpartitioning" not in get_executed_plan(joined_df)


def test_salted_join_rejects_full_outer_join(spark):
    with pytest.raises(ValueError, match="'full'"):
        salted_join(spark.range(1), spark.range(1), ["id"], "full")
