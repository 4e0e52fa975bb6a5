"""Estimates with stated error bounds, computed in one pass with mergeable sketches.

Distinct counts use HyperLogLog++ (``approx_count_distinct``) at a relative
standard deviation far below the allowed error; quantiles use Spark's
Greenwald-Khanna summaries; heavy hitters use an exact count per target after
map-side combining, which is as cheap as a sketch here because counts
combine before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetbook.functions.jsonvars import canonical_value
from fleetbook.operators.lookups import hour_start

# Relative standard deviation of the HyperLogLog++ estimates: 0.5% keeps the
# 5% bound more than nine deviations away.
HLL_RSD = 0.005
# Base-2 logarithm of the size of a mergeable sketch, for about the same deviation.
HLL_LOG_SIZE = 15


def distinct_hosts_per_group(memberships: DataFrame, closure: DataFrame) -> DataFrame:
    """Estimated distinct hosts of each group and the groups below it.

    Each group's own hosts are sketched once; sketches, not hosts, are then merged along
    ``closure`` (``scope_closure``).
    """
    own = memberships.groupBy("group_id").agg(F.hll_sketch_agg("host_id", HLL_LOG_SIZE).alias("hosts"))
    below = (closure.where(F.col("depth") > 0).select(F.col("group_id").alias("above"), F.col("member_group_id").alias("group_id"))
             .join(own, "group_id").select(F.col("above").alias("group_id"), "hosts"))
    return (own.unionByName(below).groupBy("group_id")
            .agg(F.hll_sketch_estimate(F.hll_union_agg("hosts")).cast("double").alias("n_hosts_est")))


def group_size_quantiles(sizes: DataFrame, probabilities=(0.5, 0.9, 0.99), rel_error: float = 0.001) -> DataFrame:
    """Quantiles of n_hosts; values are taken from the data (rank error <= rel_error * n)."""
    spark = sizes.sparkSession
    values = sizes.approxQuantile("n_hosts", list(probabilities), rel_error) if not sizes.isEmpty() else []
    rows = [(float(q), int(v)) for q, v in zip(probabilities, values)]
    return spark.createDataFrame(rows, "q DOUBLE, value BIGINT")


def distinct_targets_hourly(lookups: DataFrame) -> DataFrame:
    return (lookups.withColumn("hour_start", hour_start(F.col("requested_at")))
            .groupBy("hour_start")
            .agg(F.approx_count_distinct("target", HLL_RSD).cast("double").alias("n_targets_est")))


def heavy_lookup_targets(lookups: DataFrame, share: float = 0.01) -> DataFrame:
    """Targets with at least ``share`` of all rows (repeats included), with counts."""
    counts = lookups.groupBy("target").agg(F.count(F.lit(1)).alias("n_est"))
    total = lookups.count()
    return counts.where(F.col("n_est") >= F.lit(share * total))


def distinct_values_per_key(pairs: DataFrame) -> DataFrame:
    """Distinct parsed values per key; numbers compare by value."""
    return (pairs.withColumn("_canon", canonical_value(F.col("_val")))
            .groupBy("var_key")
            .agg(F.approx_count_distinct("_canon", HLL_RSD).cast("double").alias("n_values_est")))
