"""What the inventory would lose if one of its groups were disabled."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetbook.operators.lookups import requests
from fleetbook.operators.variables import host_variable_maps, listed_first


def _lost_addresses(active: DataFrame, only_group: DataFrame) -> DataFrame:
    """(group_id, target): addresses answered now, but not without that group.

    An address is at risk when the host that answers for it is in one group only. Another
    host with the same address may answer instead, if it stays listed and its variables are valid.
    """
    hosts = active.join(only_group.withColumnRenamed("host_id", "id"), "id", "left")
    chosen = hosts.groupBy("host").agg(listed_first("only_group").alias("p")).select(
        "host", F.col("p.only_group").alias("group_id"))
    ok = host_variable_maps(active).where(F.col("status") == "ok").select("host")
    at_risk = chosen.where(F.col("group_id").isNotNull()).join(ok, "host", "left_semi")
    staying = (hosts.join(at_risk, "host")
               .where(F.col("only_group").isNull() | (F.col("only_group") != F.col("group_id"))))
    instead = host_variable_maps(staying).where(F.col("status") == "ok").select("host")
    return at_risk.join(instead, "host", "left_anti").select("group_id", F.col("host").alias("target"))


def group_disable_impact(emitted: DataFrame, memberships: DataFrame, surviving: DataFrame, active: DataFrame,
                         lookups: DataFrame) -> DataFrame:
    """Per listed group, the hosts, groups (itself included) and answered lookups lost without it.

    A host is lost when it is in no other enabled group, a parent when it has no hosts and no
    other surviving child.
    """
    only_group = (memberships.groupBy("host_id").agg(F.min("group_id").alias("only_group"), F.max("group_id").alias("top"))
                  .where(F.col("only_group") == F.col("top")).drop("top"))
    hosts = only_group.groupBy(F.col("only_group").alias("group_id")).agg(F.count(F.lit(1)).alias("n_hosts_lost"))
    parents = (surviving.join(emitted.where(~F.col("has_hosts")).select(F.col("group_id").alias("parent_id")), "parent_id")
               .groupBy("parent_id").agg(F.min("child_id").alias("group_id"), F.max("child_id").alias("top"))
               .where(F.col("group_id") == F.col("top"))
               .groupBy("group_id").agg(F.count(F.lit(1)).alias("n_parents")))
    asked = requests(lookups, "host").groupBy("target").agg(F.count(F.lit(1)).alias("n"))
    answers = (_lost_addresses(active, only_group)
               .join(asked, "target").groupBy("group_id").agg(F.sum("n").alias("n_lookups_lost")))
    zero = F.lit(0).cast("bigint")
    return (emitted.select("group_id", "group_name").join(hosts, "group_id", "left").join(parents, "group_id", "left")
            .join(answers, "group_id", "left")
            .select("group_id", "group_name", F.coalesce("n_hosts_lost", zero).alias("n_hosts_lost"),
                    (F.coalesce("n_parents", zero) + 1).alias("n_groups_lost"),
                    F.coalesce("n_lookups_lost", zero).alias("n_lookups_lost")))
