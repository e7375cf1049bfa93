"""Tests for encoding, scaling, splitting and sampling."""

import math
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count_distinct

from siftframe.operators import splitting
from siftframe.operators.encoding import DummyEncoding, binary_indicator
from siftframe.operators.sampling import sample, sample_per_group
from siftframe.operators.scaling import Scaling
from siftframe.operators.splitting import holdout_sizes, train_share_sizes, with_split
from siftframe.runtime.limits import MAX_LEVELS
from tests.comparing import assert_same_rows, make_df, get_executed_plan, to_tuples
from tests.conftest import create_session_with_settings


def count_split_sizes(df) -> tuple[int, int, int]:
    counts = Counter(dict(df.groupBy("split").count().collect()))
    return counts["train"], counts["validate"], counts["test"]


def test_dummy_encoding_drops_first_level_and_is_case_sensitive(spark):
    df = make_df(spark, id=[1, 2, 3, 4, 5], g=["b", "B", None, "A", "b"])
    encoding = DummyEncoding.fit(df, "g")
    assert encoding.transform(df).columns == ["id", "g_B", "g_b_"]
    assert_same_rows(
        encoding.transform(df), [(1, 0, 1), (2, 1, 0), (3, 0, 0), (4, 0, 0), (5, 0, 1)]
    )
    assert_same_rows(encoding.transform(make_df(spark, g=["new"])), [(0, 0)])
    assert_same_rows(
        binary_indicator(df, "g", "b", "is_b").select("is_b"),
        [(1,), (0,), (0,), (0,), (1,)],
    )


def test_numeric_levels_are_sorted_numerically(spark):
    assert DummyEncoding.fit(
        make_df(spark, x=[10, 9, 100]), "x", drop_first=False
    ).levels == ("9", "10", "100")


def test_dummy_encoding_rejects_too_many_levels(spark):
    with pytest.raises(ValueError, match="over 3 levels"):
        DummyEncoding.fit(
            create_session_with_settings(spark, {MAX_LEVELS.key: "3"}).range(4), "id"
        )


def test_min_max_scaling_is_fitted_on_training_rows_and_does_not_clip(spark):
    scaling = Scaling.min_max(
        make_df(
            spark, x=[1, 2, 3, 10], same=[4.0] * 4, none=[None] * 4, text=list("abcd")
        )
    )
    unseen_df = make_df(
        spark, x=[19, 2], same=[4.0, 6.0], none=[1.0, None], text=["e", "f"]
    )
    assert_same_rows(
        scaling.transform(unseen_df), [(2.0, 0.0, None, "e"), (1 / 9, 2.0, None, "f")]
    )


def test_standard_scaling_uses_population_stddev_and_is_serializable_and_invertible(
    spark,
):
    df = make_df(spark, x=[1.0, 2.0, 3.0, 10.0, None], same=[0.1] * 3 + [None] * 2)
    scaling = Scaling.from_table(Scaling.standard(df).to_table(spark))
    assert (scaling.columns["x"].offset, scaling.columns["x"].scale) == pytest.approx(
        (4, 3.5355339059)
    )
    assert {row.same for row in scaling.transform(df).collect()} == {0, None}
    assert_same_rows(scaling.inverse(scaling.transform(df)), df)


def test_known_split_sizes():
    assert holdout_sizes(101) == (56, 24, 21)
    assert train_share_sizes(101) == (60, 20, 21)


@settings(database=None)
@given(st.integers(0, 10**13))
def test_split_sizes_sum_to_total_and_are_within_two_rows_of_target(n):
    for sizes, fractions in (
        (holdout_sizes(n), (0.56, 0.24, 0.2)),
        (train_share_sizes(n), (0.6, 0.2, 0.2)),
    ):
        assert sum(sizes) == n
        assert all(
            size >= 0 and abs(size - fraction * n) < 2
            for size, fraction in zip(sizes, fractions)
        )


@pytest.mark.parametrize("n", [0, 1, 2, 3, 101])
def test_split_sizes_are_exact_for_tiny_tables(spark, n):
    assert count_split_sizes(with_split(spark.range(n), ["id"])) == holdout_sizes(n)


def test_multi_pass_split_is_exact_unbiased_and_avoids_shuffle(spark, monkeypatch):
    monkeypatch.setattr(splitting, "MAX_LISTED_DRAWS", 3)
    split_df = with_split(spark.range(200_003), ["id"])
    assert count_split_sizes(split_df) == holdout_sizes(200_003)
    assert "Exchange" not in get_executed_plan(split_df)
    for predicate in ("id < 20000", "id % 10 = 0"):
        assert count_split_sizes(split_df.filter(predicate))[2] == pytest.approx(
            4000, abs=5 * math.sqrt(20_000 * 0.16)
        )


def test_different_seeds_select_different_rows(spark):
    assert to_tuples(with_split(spark.range(50), ["id"], seed=1)) != to_tuples(
        with_split(spark.range(50), ["id"], seed=2)
    )
    assert to_tuples(sample(spark.range(50), ["id"], 5, seed=1)) != to_tuples(
        sample(spark.range(50), ["id"], 5, seed=2)
    )


def test_split_distinguishes_composite_keys_by_null_position(spark):
    df = make_df(
        spark, a=[None] * 20 + list(range(20)), b=list(range(20)) + [None] * 20
    )
    assert count_split_sizes(with_split(df, ["a", "b"], lambda n: (21, 10, 9))) == (
        21,
        10,
        9,
    )


def test_skewed_duplicate_rows_are_split_independently_across_partitions(spark):
    split_df = with_split(
        spark.range(150_000).selectExpr("IF(id % 3 = 0, id, -1) AS x"), key=None
    )
    assert count_split_sizes(split_df) == holdout_sizes(150_000)
    duplicates_df = split_df.selectExpr("*", "spark_partition_id() AS task").filter(
        "x = -1"
    )
    assert count_split_sizes(duplicates_df) == pytest.approx(
        (56_000, 24_000, 20_000), abs=600
    )
    assert duplicates_df.groupBy("task").count().agg(F.max("count")).first()[0] < 50_000


@pytest.mark.parametrize("n_keys", [1, 5000])
def test_split_rejects_duplicate_keys(spark, n_keys):
    with pytest.raises(ValueError, match="key=None"):
        with_split(spark.range(10_000).selectExpr(f"id % {n_keys} AS key"), ["key"])


def test_group_samples_have_exact_size_and_are_uniform(spark):
    df = spark.range(100_000).selectExpr(
        "id", "CASE WHEN id < 3 THEN 'tiny' WHEN id > 9 THEN 'huge' END AS g"
    )
    sample_stats_df = (
        sample_per_group(df, ["id"], ["g"], 300)
        .groupBy("g", "n_group")
        .agg(count_distinct("id"), avg("id"))
    )
    assert sorted(to_tuples(sample_stats_df)) == [
        ("huge", 99_990, 300, pytest.approx(50_000, abs=8000)),
        ("tiny", 3, 3, 1),
    ]
