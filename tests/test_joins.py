import pytest
from pyspark.sql import functions as F

from tests.support import assert_same_rows
from wardcast.operators.joins import (
    SkewedKeys,
    join_with_duplicates,
    salted_join,
    splittable_join,
)
from wardcast.session import settings


@pytest.mark.parametrize("how", ["inner", "left", "semi"])
def test_salted_join_matches_plain_join_and_balances_partitions(
    spark, as_at_scale, how
):
    key_expr = (
        "case id % 6 when 0 then null when 1 then -1 when 2 then id else 1 end as key"
    )
    df = spark.range(6_000).selectExpr(key_expr, "id")
    lookup_df = spark.range(5_000).selectExpr("id as key", "id * 2 as value")
    with settings(
        spark, {"spark.sql.adaptive.enabled": False, "spark.sql.shuffle.partitions": 24}
    ):
        joined_df = salted_join(df, lookup_df, "key", how, spread_by=["id"])
        assert_same_rows(joined_df, df.join(lookup_df, "key", how))
        sizes = [
            size
            for _, size in joined_df.groupBy(F.spark_partition_id()).count().collect()
        ]
    assert max(sizes) < sum(sizes) / 7


@pytest.mark.parametrize("how", ["inner", "left", "anti"])
def test_duplicate_rows_do_not_cause_partition_skew(spark, as_at_scale, how):
    # A third of the rows are duplicates with a lookup match, and a third are unmatched duplicates.
    df = spark.range(6_000, numPartitions=12).selectExpr(
        "case id % 3 when 0 then 1 when 1 then null else if(id % 2 = 0, 1, id) end as one",
        "case id % 3 when 0 then 1 when 1 then -1 else id end as other",
    )
    lookups = {
        key: spark.range(3_000).selectExpr(f"id as {key}", f"id * 2 as {key}_value")
        for key in df.columns
    }
    expected_df = df.join(lookups["one"], "one", how).join(
        lookups["other"], "other", how
    )
    with settings(spark, {"spark.sql.adaptive.enabled": False}):
        joined_df = join_with_duplicates(df, lookups, how)
        assert_same_rows(joined_df, expected_df)
        sizes = [
            size
            for _, size in joined_df.groupBy(F.spark_partition_id()).count().collect()
        ]
    assert max(sizes) < sum(sizes) / 7


def test_uses_plain_join_when_no_keys_are_skewed(spark, as_at_scale, capsys):
    df = spark.range(300).toDF("key")
    join_with_duplicates(df, {"key": spark.range(100).toDF("key")}, "left").explain()
    plan = capsys.readouterr().out
    assert plan.count("Join") == 1 and "xxhash64" not in plan


def test_uniform_keys_are_not_salted(spark, as_at_scale):
    df = spark.range(3_000).selectExpr("id % 500 as key")
    assert not SkewedKeys.find(df, "key").hashes


def test_aqe_splits_skewed_join_between_aggregations_on_join_key(
    spark, as_at_scale, capsys
):
    df = spark.range(60_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, id, 1) as key", "id"
    )
    low_threshold_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
    }

    def uses_skew_join(join_fn) -> bool:
        joined_df = join_fn(df, df.groupBy("key").count(), "key", "inner")
        aggregated_df = joined_df.groupBy("key").agg(
            F.sum("count").alias("square"), F.max("id")
        )
        with settings(spark, low_threshold_conf):
            hot_key_df = aggregated_df.filter("square > 1")
            assert hot_key_df.collect() == [(1, 40_000**2, 59_999)]
        hot_key_df.explain()
        return "skew=true" in capsys.readouterr().out

    assert uses_skew_join(splittable_join)
    assert not uses_skew_join(lambda left, *args: left.join(*args))
