"""The relational core: enabled rows, memberships, nesting edges, emitted groups.

A host is listed only when it is enabled (flag exactly 1) and linked to an
enabled group. A nesting edge is shown only when both groups are enabled and
the child has active hosts of its own (not through its descendants). A group
is shown when it has active hosts or surviving children.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetbook.functions.text import listing_key, listing_order
from fleetbook.operators.positions import with_position
from fleetbook.operators.skew import spread


def enabled_only(df: DataFrame) -> DataFrame:
    """Rows whose enabled flag is exactly 1; 0, 2, other values and null are off."""
    return df.where(F.col("enabled") == 1)


def enabled_hosts(host: DataFrame) -> DataFrame:
    return enabled_only(host).select("id", "host", "hostname", "variables")


def enabled_groups(group: DataFrame) -> DataFrame:
    return enabled_only(group).select("id", "name", "variables")


def distinct_links(hostgroups: DataFrame) -> DataFrame:
    """One row per (host_id, group_id); repeated rows and re-keyed pairs collapse.

    Nearly all links differ, so collapsing them before the shuffle would only keep a whole
    input split in memory. They are spread by host first, which the join to the hosts needs too.
    """
    return spread(hostgroups.select("host_id", "group_id"), "host_id").distinct()


def active_memberships(group: DataFrame, host: DataFrame, hostgroups: DataFrame) -> DataFrame:
    """Each enabled host in each enabled group it is linked to.

    Links are joined to hosts first (evenly spread host ids), then to groups.
    The group join is skewed when one group holds many hosts; adaptive
    execution splits that partition, and the group side is one row per id.
    """
    hosts = enabled_only(host).select(
        F.col("id").alias("host_id"), "host", "hostname", F.col("variables").alias("host_vars"))
    groups = enabled_only(group).select(F.col("id").alias("group_id"), F.col("name").alias("group_name"))
    return (distinct_links(hostgroups)
            .join(hosts, "host_id")
            .join(groups, "group_id")
            .select("group_id", "group_name", "host_id", "host", "hostname", "host_vars"))


def ordered_memberships(memberships: DataFrame) -> DataFrame:
    """Memberships numbered 1..n in listing order (hostname, group name, ids)."""
    order = listing_order(F.col("hostname"), F.col("group_name")) + [
        F.col("host_id").asc(), F.col("group_id").asc()]
    cols = ["group_id", "host_id", "group_name", "host", "hostname"]
    return with_position(memberships.select(*cols), order).select("pos", *cols)


def distinct_child_edges(childgroups: DataFrame) -> DataFrame:
    """One row per (child_id, parent_id) with the number of copies and smallest id."""
    return (childgroups.groupBy("child_id", "parent_id")
            .agg(F.count(F.lit(1)).alias("n_rows"), F.min("id").alias("min_id")))


def named_child_edges(group: DataFrame, childgroups: DataFrame) -> DataFrame:
    """Distinct nesting edges whose two ends are enabled groups, with names."""
    groups = enabled_only(group).select("id", "name")
    edges = childgroups.select("parent_id", "child_id").distinct()
    parents = groups.select(F.col("id").alias("parent_id"), F.col("name").alias("parent"))
    children = groups.select(F.col("id").alias("child_id"), F.col("name").alias("child"))
    return (edges.join(parents, "parent_id").join(children, "child_id")
            .select("parent_id", "child_id", "parent", "child"))


def groups_with_hosts(memberships: DataFrame) -> DataFrame:
    """Distinct group ids that have at least one active member.

    Also accepts a table already reduced to one row per such group.
    """
    return memberships.select("group_id").distinct()


def surviving_child_edges(named_edges: DataFrame, memberships: DataFrame) -> DataFrame:
    """Named edges whose child has direct active members (not recursive).

    ``memberships`` may be the memberships or the groups that have members.
    """
    with_hosts = groups_with_hosts(memberships).withColumnRenamed("group_id", "child_id")
    return named_edges.join(with_hosts, "child_id", "left_semi")


def ordered_child_edges(edges: DataFrame) -> DataFrame:
    """Surviving edges numbered 1..n by parent name, child name, then ids."""
    order = listing_order(F.col("parent"), F.col("child")) + [
        F.col("parent_id").asc(), F.col("child_id").asc()]
    cols = ["parent_id", "child_id", "parent", "child"]
    return with_position(edges.select(*cols), order).select("pos", *cols)


def active_hosts(memberships: DataFrame, host: DataFrame) -> DataFrame:
    """One row per listed host with the number of enabled groups it is in.

    Counting runs on the membership rows (one per distinct group and host);
    the host's own columns come from a join on the unique host id.
    """
    counts = memberships.groupBy("host_id").agg(F.count(F.lit(1)).alias("n_groups"))
    return (host.select("id", "host", "hostname", "variables")
            .join(counts.withColumnRenamed("host_id", "id"), "id"))


def emitted_groups(group: DataFrame, memberships: DataFrame, surviving: DataFrame) -> DataFrame:
    """Enabled groups with active hosts, surviving children, or both.

    ``memberships`` may be the memberships or the groups that have members.
    """
    with_hosts = groups_with_hosts(memberships).withColumn("has_hosts", F.lit(True))
    with_children = (surviving.select(F.col("parent_id").alias("group_id")).distinct()
                     .withColumn("has_children", F.lit(True)))
    flags = with_hosts.join(with_children, "group_id", "full")
    return (enabled_only(group).select(F.col("id").alias("group_id"), F.col("name").alias("group_name"))
            .join(flags, "group_id")
            .select("group_id", "group_name",
                    F.coalesce("has_hosts", F.lit(False)).alias("has_hosts"),
                    F.coalesce("has_children", F.lit(False)).alias("has_children")))


def group_host_lists(memberships: DataFrame) -> DataFrame:
    """Per group, its member addresses ordered by hostname then host id.

    The array is sorted inside the aggregate, so no global order is needed
    and the partial aggregation still combines map-side.
    """
    item = F.struct(listing_key(F.col("hostname")).alias("k"), F.col("host_id"), F.col("host"))
    return (memberships.groupBy("group_id")
            .agg(F.any_value("group_name").alias("group_name"),
                 F.array_sort(F.collect_list(item)).alias("items"))
            .select("group_id", "group_name", F.transform("items", lambda x: x["host"]).alias("hosts")))


def group_child_lists(surviving: DataFrame) -> DataFrame:
    """Per parent group, the names of its surviving children, sorted by name then id."""
    item = F.struct(listing_key(F.col("child")).alias("k"), F.col("child_id"), F.col("child"))
    return (surviving.groupBy("parent_id")
            .agg(F.any_value("parent").alias("parent"),
                 F.array_sort(F.collect_list(item)).alias("items"))
            .select("parent_id", "parent", F.transform("items", lambda x: x["child"]).alias("children")))


def dropped_groups(group: DataFrame, emitted: DataFrame) -> DataFrame:
    """Groups absent from the listing, with why: disabled or empty."""
    return (group.join(emitted.select(F.col("group_id").alias("id")), "id", "left_anti")
            .select(F.col("id").alias("group_id"), F.col("name").alias("group_name"),
                    F.when(F.col("enabled") == 1, "empty").otherwise("disabled").alias("reason")))


def dropped_child_edges(group: DataFrame, childgroups: DataFrame, surviving: DataFrame) -> DataFrame:
    """Distinct nesting edges absent from the listing, with the first reason."""
    edges = (childgroups.select("parent_id", "child_id").distinct()
             .join(surviving.select("parent_id", "child_id"), ["parent_id", "child_id"], "left_anti"))
    flags = group.select("id", F.col("enabled") == 1)
    p = flags.toDF("parent_id", "parent_on")
    c = flags.toDF("child_id", "child_on")
    joined = edges.join(p, "parent_id", "left").join(c, "child_id", "left")
    reason = (F.when(F.col("parent_on").isNull() | F.col("child_on").isNull(), "missing_group")
              .when(~F.col("parent_on") | ~F.col("child_on"), "disabled_group")
              .otherwise("child_without_hosts"))
    return joined.select("parent_id", "child_id", reason.alias("reason"))


def multi_parent_groups(named_edges: DataFrame) -> DataFrame:
    """Enabled groups nested under two or more enabled parents (self-loops aside)."""
    return (named_edges.where(F.col("parent_id") != F.col("child_id"))
            .groupBy(F.col("child_id").alias("group_id"))
            .agg(F.count(F.lit(1)).alias("n_parents"),
                 F.array_sort(F.collect_list("parent_id")).alias("parents"))
            .where(F.col("n_parents") >= 2))


def host_group_counts(active: DataFrame) -> DataFrame:
    """How many active hosts belong to exactly k enabled groups."""
    return active.groupBy("n_groups").agg(F.count(F.lit(1)).alias("n_hosts"))


def ungrouped_hosts(host: DataFrame, hostgroups: DataFrame, active: DataFrame) -> DataFrame:
    """Enabled hosts missing from the listing, with why and their link count."""
    links = (hostgroups.groupBy(F.col("host_id").alias("id"))
             .agg(F.count_distinct("group_id").alias("n_links")))
    missing = enabled_only(host).join(active.select("id"), "id", "left_anti")
    return (missing.join(links, "id", "left")
            .select(F.col("id").alias("host_id"), "host",
                    F.when(F.col("n_links").isNull(), "no_links").otherwise("no_enabled_group").alias("reason"),
                    F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links")))
