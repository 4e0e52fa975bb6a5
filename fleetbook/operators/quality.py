"""Integrity audits of the four source tables.

A database enforces keys, references and column rules when rows are inserted;
files enforce nothing, so these checks run as batch jobs and report one
violation row per offending row and rule.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetbook.functions.text import name_key, safe_name
from fleetbook.operators.skew import spread
from fleetbook.sources.tables import InventoryTables

MAX_NAME = 255


def _clashes(df: DataFrame, table: str, rule: str, key: Column) -> DataFrame:
    """Rows whose key value is also held by a row with another id.

    Nearly all values differ, so rows are spread by value before they are grouped: grouping
    them within each input split first would keep that whole split in memory.
    """
    keyed = spread(df.select("id", key.alias("key_value")).where(F.col("key_value").isNotNull()), "key_value")
    shared = (keyed.groupBy("key_value").agg(F.min("id").alias("lo"), F.max("id").alias("hi"))
              .where(F.col("lo") != F.col("hi")).select("key_value"))
    return (keyed.join(shared, "key_value", "left_semi").where(F.col("id").isNotNull())
            .select(F.lit(table).alias("table_name"), F.lit(rule).alias("rule"), "id",
                    F.col("key_value").cast("string").alias("key_value")).distinct())


def _primary(df: DataFrame, table: str) -> DataFrame:
    return (spread(df.select("id").where(F.col("id").isNotNull()), "id").groupBy("id").agg(F.count(F.lit(1)).alias("n"))
            .where(F.col("n") > 1)
            .select(F.lit(table).alias("table_name"), F.lit("primary").alias("rule"), "id",
                    F.col("id").cast("string").alias("key_value")))


def _pair(a: str, b: str) -> Column:
    return F.when(F.col(a).isNotNull() & F.col(b).isNotNull(),
                  F.concat_ws(",", F.col(a).cast("string"), F.col(b).cast("string")))


def duplicate_keys(t: InventoryTables) -> DataFrame:
    parts = [
        _primary(t.group, "inv_group"), _primary(t.host, "inv_host"),
        _primary(t.hostgroups, "inv_hostgroups"), _primary(t.childgroups, "inv_childgroups"),
        _clashes(t.group, "inv_group", "group_name", name_key(F.col("name"))),
        _clashes(t.host, "inv_host", "host", name_key(F.col("host"))),
        _clashes(t.host, "inv_host", "hostname", name_key(F.col("hostname"))),
        _clashes(t.hostgroups, "inv_hostgroups", "membership", _pair("host_id", "group_id")),
        _clashes(t.childgroups, "inv_childgroups", "nesting", _pair("child_id", "parent_id")),
    ]
    return reduce(DataFrame.unionByName, parts)


def orphan_links(t: InventoryTables) -> DataFrame:
    host_ids = t.host.select(F.col("id").alias("_ref")).distinct()
    group_ids = t.group.select(F.col("id").alias("_ref")).distinct()
    checks = [(t.hostgroups, "inv_hostgroups", "host_id", host_ids),
              (t.hostgroups, "inv_hostgroups", "group_id", group_ids),
              (t.childgroups, "inv_childgroups", "child_id", group_ids),
              (t.childgroups, "inv_childgroups", "parent_id", group_ids)]
    parts = [(df.select("id", F.col(column).alias("_ref")).where(F.col("_ref").isNotNull())
              .join(ref, "_ref", "left_anti")
              .select(F.lit(table).alias("table_name"), "id", F.lit(column).alias("column"),
                      F.col("_ref").alias("missing_id")).distinct())
             for df, table, column, ref in checks]
    return reduce(DataFrame.unionByName, parts)


_REQUIRED = {
    "inv_group": ["id", "name", "enabled"],
    "inv_host": ["id", "host", "hostname", "enabled"],
    "inv_hostgroups": ["id", "host_id", "group_id"],
    "inv_childgroups": ["id", "child_id", "parent_id"],
}
_LIMITED = {"inv_group": ["name"], "inv_host": ["host", "hostname"]}


def broken_rules(table: str) -> Column:
    """The column rules that a row of a table breaks, as an array."""
    rules = [F.when(F.col(c).isNull(), F.lit(f"null:{c}")) for c in _REQUIRED[table]]
    rules += [F.when(F.length(F.col(c)) > MAX_NAME, F.lit(f"too_long:{c}")) for c in _LIMITED.get(table, [])]
    return F.filter(F.array(*rules), lambda x: x.isNotNull())


def invalid_columns(t: InventoryTables) -> DataFrame:
    frames = {"inv_group": t.group, "inv_host": t.host,
              "inv_hostgroups": t.hostgroups, "inv_childgroups": t.childgroups}
    parts = []
    for table, df in frames.items():
        parts.append(df.select("id", F.explode(broken_rules(table)).alias("rule"))
                     .select(F.lit(table).alias("table_name"), "id", "rule").distinct())
    return reduce(DataFrame.unionByName, parts)


def audit(t: InventoryTables, invalid_vars: DataFrame) -> DataFrame:
    """All key, reference, column and JSON violations in one table."""
    dup = duplicate_keys(t).select("table_name", "id", "rule", F.col("key_value").alias("detail"))
    orphans = orphan_links(t).select("table_name", "id", F.concat(F.lit("orphan:"), F.col("column")).alias("rule"),
                                     F.col("missing_id").cast("string").alias("detail"))
    cols = invalid_columns(t).select("table_name", "id", "rule", F.lit(None).cast("string").alias("detail"))
    js = invalid_vars.select("table_name", "id", "rule", F.col("raw").alias("detail"))
    return (dup.unionByName(orphans).unionByName(cols).unionByName(js)
            .groupBy("table_name", "id", "rule").agg(F.min("detail").alias("detail")))


def sanitized_group_names(group: DataFrame) -> DataFrame:
    """Each group's safe name and how many groups share it."""
    named = group.select("id", "name", safe_name(F.col("name")).alias("safe_name"))
    counts = named.groupBy("safe_name").agg(F.count(F.lit(1)).alias("n_sharing"))
    return named.join(counts, "safe_name", "left").select(
        "id", "name", "safe_name", F.coalesce("n_sharing", F.lit(1)).cast("bigint").alias("n_sharing"))
