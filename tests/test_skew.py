"""Skew-safe joins and the size-checked broadcast, against plain joins."""

from collections import Counter

from pyspark.sql import functions as F

from fleetbook.operators.lookups import requests
from fleetbook.operators.relations import distinct_links
from fleetbook.operators.skew import hot_keys, split_hot_join
from fleetbook.operators.variables import invalid_variables


def _big(spark):
    # one hot key with half the rows, a few cold keys, nulls and keys without a match
    rows = [(i, "hot") for i in range(60)] + [(100 + i, f"k{i % 7}") for i in range(50)]
    rows += [(200, None), (201, None), (202, "absent")]
    return spark.createDataFrame(rows, "rid BIGINT, target STRING")


def _keyed(spark):
    rows = [("hot", "H")] + [(f"k{i}", f"v{i}") for i in range(5)] + [("unused", "u")]
    return spark.createDataFrame(rows, "target STRING, val STRING")


def _rows(df):
    return Counter(tuple(r) for r in df.select("rid", "target", "val").collect())


def test_hot_keys_are_the_heavy_ones(spark):
    assert hot_keys(_big(spark), "target", hot_share=0.3) == ["hot"]


def test_split_join_matches_plain_left_join(spark):
    big, keyed = _big(spark), _keyed(spark)
    expected = _rows(big.join(keyed, "target", "left"))
    assert _rows(split_hot_join(big, keyed, "target", "left", hot_share=0.3)) == expected


def test_split_join_matches_plain_inner_join(spark):
    big, keyed = _big(spark), _keyed(spark)
    expected = _rows(big.join(keyed, "target"))
    assert _rows(split_hot_join(big, keyed, "target", "inner", hot_share=0.3)) == expected


def test_split_join_without_hot_keys(spark):
    big, keyed = _big(spark), _keyed(spark)
    expected = _rows(big.join(keyed, "target", "left"))
    assert _rows(split_hot_join(big, keyed, "target", "left", hot_share=0.9)) == expected


def _parts(df):
    return df.select(F.spark_partition_id()).distinct().count()


def test_rows_with_many_different_ids_stay_in_even_parts(spark):
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ids = spark.range(2000).select("id", F.col("id").alias("host_id"), F.lit(1).alias("group_id"))
    assert _parts(distinct_links(ids)) == parts


def test_listed_rows_are_not_searched_for_when_their_mark_is_not_used(spark):
    rows = spark.createDataFrame([(1, "{"), (2, "[]"), (3, "{}")], "id BIGINT, variables STRING")
    listed = spark.createDataFrame([(1,), (3,)], "id BIGINT")
    invalid = invalid_variables(rows, rows, listed, listed.withColumnRenamed("id", "group_id"))
    assert {tuple(r) for r in invalid.select("table_name", "id", "emitted").collect()} == {
        ("inv_host", 1, True), ("inv_host", 2, False), ("inv_group", 1, True)}
    assert "Join" not in invalid.select("table_name", "id", "rule", "raw")._jdf.queryExecution().optimizedPlan().toString()


def test_copies_of_requests_are_not_searched_within_input_splits(spark):
    asked = spark.range(10).select(F.col("id").alias("request_id"), F.lit("host").alias("kind"), F.col("id").cast("string").alias("target"))
    plan = requests(asked)._jdf.queryExecution().executedPlan().toString()
    assert "Aggregate" not in plan[plan.rindex("Exchange"):]
