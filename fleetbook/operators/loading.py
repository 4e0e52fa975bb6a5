"""Loading raw tables under declared keys and references, as a database would on insert."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetbook.operators.quality import broken_rules
from fleetbook.session import checkpoint_dir


def first_come(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Ids accepted when rows are inserted by ascending ``id`` and no two may share a key value.

    In each round a row that comes first for all its keys is accepted, and rows sharing a
    key with it are refused; a refused row blocks nothing. With one key that takes one
    round, with more as many as the longest chain of rows that wait for each other.
    """
    checkpoint_dir(rows.sparkSession)
    waiting = rows.select("id", *keys).checkpoint(eager=True)
    accepted = [waiting.select("id").limit(0)]
    while not waiting.isEmpty():
        first = waiting
        for key in keys:
            lowest = waiting.groupBy(key).agg(F.min("id").alias("id"))
            first = first.join(lowest, ["id", key], "left_semi")
        first = first.select("id", *keys).checkpoint(eager=True)
        accepted.append(first.select("id"))
        for key in keys:
            waiting = waiting.join(first.select(key), key, "left_anti")
        waiting = waiting.select("id", *keys).checkpoint(eager=True)
    return reduce(DataFrame.unionByName, accepted)


def judged(table: str, df: DataFrame, keys: dict[str, Column], parents: dict[str, DataFrame]) -> DataFrame:
    """The rows of a table, copies once, with the ``reason`` for which each is refused, or null.

    ``keys`` are its unique values; ``parents`` holds, per referring column, the accepted
    rows of the table it refers to.
    """
    rows = df.dropDuplicates(["id"]).withColumn("reason", F.when(F.size(broken_rules(table)) > 0, "column"))
    for column, parent in parents.items():
        known = parent.select(F.col("id").alias(column), F.lit(True).alias("_known"))
        rows = (rows.join(known, column, "left")
                .withColumn("reason", F.coalesce("reason", F.when(F.col("_known").isNull(), "orphan"))).drop("_known"))
    sound = rows.where(F.col("reason").isNull()).select("id", *[c.alias(k) for k, c in keys.items()])
    accepted = first_come(sound, list(keys)).withColumn("_accepted", F.lit(True))
    return (rows.join(accepted, "id", "left")
            .withColumn("reason", F.coalesce("reason", F.when(F.col("_accepted").isNull(), "duplicate")))
            .select(*df.columns, "reason"))
