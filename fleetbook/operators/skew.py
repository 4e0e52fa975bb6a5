"""Joins and running values that stay balanced when a few keys hold a large share of the rows.

A key of the large side that holds at least ``hot_share`` of its rows is hot.
There are at most ``1 / hot_share`` hot keys, so their rows of the keyed side
(one per key) form a table of proven size that is broadcast; the remaining
rows use an ordinary shuffle join, in which no key is large any more.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def hot_keys(big: DataFrame, key: str, hot_share: float = 0.01) -> list:
    """Keys holding at least ``hot_share`` of the rows of ``big`` (at most 1/hot_share)."""
    counts = big.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    total = counts.agg(F.sum("_n")).first()[0] or 0
    if total == 0:
        return []
    threshold = max(1, int(total * hot_share))
    return [r[key] for r in counts.where(F.col("_n") >= threshold).select(key).collect()]


def spread(rows: DataFrame, *keys: str) -> DataFrame:
    """Rows in as many parts as a shuffle is set to have, equal keys together.

    Spark joins small parts by their compressed size. Ids compress to a few bytes, so that grouping
    them would then take many times that size in memory.
    """
    return rows.repartition(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)


def split_hot_join(big: DataFrame, keyed: DataFrame, key: str, how: str = "left",
                   hot_share: float = 0.01, counted: DataFrame | None = None) -> DataFrame:
    """``big`` joined to ``keyed`` (at most one row per key) on ``key``.

    Hot keys are answered by broadcasting their few rows of ``keyed``; the
    rest is a shuffle join. ``counted`` is the table whose key counts decide
    which keys are hot (default ``big``): passing a cheaper source of the same
    keys, such as the rows before an expensive de-duplication, avoids running
    that step twice. Which keys are hot only routes rows; the result is the
    same join either way.
    """
    hot = [k for k in hot_keys(big if counted is None else counted, key, hot_share) if k is not None]
    if not hot:
        return big.join(keyed, key, how)
    is_hot = F.col(key).isin(hot)
    hot_part = big.where(is_hot).join(F.broadcast(keyed.where(is_hot)), key, how)
    cold_part = big.where(~is_hot | F.col(key).isNull()).join(keyed.where(~is_hot), key, how)
    return hot_part.unionByName(cold_part)


def running_max(rows: DataFrame, key: str, time: str, value: Column, strictly: bool = False) -> DataFrame:
    """Add ``latest``: the greatest value among the rows of the same key up to each row's time.

    With ``strictly``, rows of the same instant don't count. The greatest value of earlier hours
    comes from one row for each hour, so a key with a large share of the rows is split by hour.
    """
    timed = rows.withColumn("_value", value).withColumn("_hour", F.floor(F.unix_seconds(time) / 3600))
    earlier = Window.partitionBy(key).orderBy("_hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = (timed.groupBy(key, "_hour").agg(F.max("_value").alias("_top"))
             .select(key, "_hour", F.max("_top").over(earlier).alias("_before")))
    within = (Window.partitionBy(key, "_hour").orderBy(F.unix_micros(time))
              .rangeBetween(Window.unboundedPreceding, -1 if strictly else 0))
    return (timed.withColumn("_within", F.max("_value").over(within)).join(hours, [key, "_hour"])
            .withColumn("latest", F.greatest("_before", "_within")).drop("_value", "_hour", "_before", "_within"))
