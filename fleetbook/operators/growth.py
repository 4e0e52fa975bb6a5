"""How the groups' numbers of active hosts changed from day to day."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetbook.operators.intake import valid_changes
from fleetbook.operators.lookups import utc_day
from fleetbook.operators.relations import distinct_links, enabled_groups


def host_switches(changes: DataFrame, host: DataFrame) -> DataFrame:
    """(host_id, day, step): days at whose end a known host is newly on (1) or no longer on (-1).

    The latest change of a day decides; before the first one, the host table does.
    """
    last = F.max(F.struct("changed_at", "change_id", "op", "enabled"))
    ends = (changes.groupBy("host", utc_day(F.col("changed_at")).alias("day")).agg(last.alias("c"))
            .select("host", "day", ((F.col("c.op") == "upsert") & F.coalesce(F.col("c.enabled") == 1, F.lit(False))).alias("on")))
    before = F.lag("on").over(Window.partitionBy("host").orderBy("day"))
    known = host.select(F.col("id").alias("host_id"), "host", F.coalesce(F.col("enabled") == 1, F.lit(False)).alias("at_first"))
    return (ends.withColumn("before", before).join(known, "host")
            .select("host_id", "day", (F.col("on").cast("int") - F.coalesce("before", "at_first").cast("int")).alias("step"))
            .where(F.col("step") != 0))


def group_sizes_daily(intake: DataFrame, group: DataFrame, host: DataFrame, hostgroups: DataFrame) -> DataFrame:
    """Active hosts of each enabled group at the end of each UTC day of the change feed, and how many joined or left.

    Groups and memberships count as they are now. Only hosts that were switched on or off are
    joined to the days, so the work follows the changes and the result, not hosts times days.
    """
    first, last = intake.agg(F.min(utc_day(F.col("changed_at"))), F.max(utc_day(F.col("changed_at")))).first()
    links = distinct_links(hostgroups)
    at_first = (links.join(host.where(F.col("enabled") == 1).select(F.col("id").alias("host_id")), "host_id", "left_semi")
                .groupBy("group_id").agg(F.count(F.lit(1)).alias("n_first")))
    steps = (links.join(host_switches(valid_changes(intake), host), "host_id").groupBy("group_id", "day")
             .agg(F.count_if(F.col("step") == 1).alias("n_joined"), F.count_if(F.col("step") == -1).alias("n_left")))
    day = lambda d: F.lit(d).cast("date")
    days = enabled_groups(group).select(F.col("id").alias("group_id"), F.explode(F.sequence(day(first), day(last))).alias("day"))
    zero = lambda c: F.coalesce(F.col(c), F.lit(0)).alias(c)
    rows = (days.join(steps, ["group_id", "day"], "left").join(at_first, "group_id", "left")
            .select("group_id", "day", zero("n_first"), zero("n_joined"), zero("n_left")))
    so_far = F.sum(F.col("n_joined") - F.col("n_left")).over(Window.partitionBy("group_id").orderBy("day"))
    return rows.select("group_id", "day", (F.col("n_first") + so_far).alias("n_hosts"), "n_joined", "n_left")
