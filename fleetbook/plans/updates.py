"""Bringing a snapshot up to date from the host change feed without rebuilding it.

Only entries that a change can reach are made again: those of the changed addresses, of
groups that a host joined, left or was renamed in, and of the parents of groups that gained
their first or lost their last active host. All other entries are copied from the version
before. Each version keeps the latest change of every address it includes, so the feed can
come in several runs, and changes that are already included do nothing.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetbook.operators import assemble, intake as I, relations as R, variables as V
from fleetbook.plans.inventory import Inventory
from fleetbook.plans.snapshot import Manifest, latest_manifest, publish, read_version, utc
from fleetbook.session import checkpoint_dir
from fleetbook.sources.store import exists
from fleetbook.sources.tables import InventoryTables

CHANGES_SCHEMA = ("host STRING, changed_at TIMESTAMP, change_id BIGINT, op STRING, hostname STRING, "
                  "variables STRING, enabled INT")


def included_changes(spark: SparkSession, root: str, version: str) -> DataFrame:
    """The latest change of each address that a version includes; none if it was built from the tables."""
    path = f"{root.rstrip('/')}/{version}/changes"
    return (spark.read.schema(CHANGES_SCHEMA).parquet(path) if exists(spark, path)
            else spark.createDataFrame([], CHANGES_SCHEMA))


def _hosts_after(host: DataFrame, changes: DataFrame) -> DataFrame:
    """The known hosts after the changes. New addresses have no memberships, so no entry shows them."""
    return I.apply_changes(host, changes, host.sparkSession.createDataFrame([], "host STRING, id BIGINT"))


def moved_hosts(before: DataFrame, after: DataFrame) -> DataFrame:
    """Hosts whose place in their groups' lists changes: switched on or off, or renamed while on.

    Returns ``host_id`` and whether the host was on before (``was_on``) and is on after (``is_on``).
    """
    state = lambda hosts, on, name: R.enabled_only(hosts).select("id", F.lit(True).alias(on), F.col("hostname").alias(name))
    both = state(before, "was_on", "old_name").join(state(after, "is_on", "new_name"), "id", "full")
    renamed = ~F.col("old_name").eqNullSafe(F.col("new_name"))
    off = F.lit(False)
    return (both.where(F.col("was_on").isNull() | F.col("is_on").isNull() | renamed)
            .select(F.col("id").alias("host_id"), F.coalesce("was_on", off).alias("was_on"), F.coalesce("is_on", off).alias("is_on")))


def affected_groups(tables: InventoryTables, moved: DataFrame) -> DataFrame:
    """Names of the enabled groups whose entries the moved hosts can change.

    Whether a group had and has active hosts is found only for groups that a host joined or left.
    """
    links = R.distinct_links(tables.hostgroups)
    groups = R.enabled_groups(tables.group).select(F.col("id").alias("group_id"), F.col("name").alias("group_name"))
    touched = (links.join(moved, "host_id").join(groups, "group_id").groupBy("group_id")
               .agg(F.max(F.col("was_on") != F.col("is_on")).alias("resized")).checkpoint(eager=True))
    now = R.enabled_only(tables.host).select(F.col("id").alias("host_id"), F.lit(True).alias("on"))
    members = (links.join(touched.where("resized"), "group_id", "left_semi")
               .join(now, "host_id", "left").join(moved, "host_id", "left"))
    on = F.coalesce("on", F.lit(False))
    flipped = (members.groupBy("group_id")
               .agg(F.max(F.coalesce("was_on", on)).alias("had"), F.max(F.coalesce("is_on", on)).alias("has"))
               .where(F.col("had") != F.col("has")))
    parents = (tables.childgroups.join(flipped.select(F.col("group_id").alias("child_id")), "child_id", "left_semi")
               .select(F.col("parent_id").alias("group_id")))
    return groups.join(touched.select("group_id").union(parents), "group_id", "left_semi").select("group_name").distinct()


def _around(tables: InventoryTables, names: DataFrame) -> InventoryTables:
    """The part of the tables that the entries of the named groups are made of: these groups and their children."""
    named = tables.group.join(names.withColumnRenamed("group_name", "name"), "name", "left_semi").select("id")
    edges = tables.childgroups.join(named.withColumnRenamed("id", "parent_id"), "parent_id", "left_semi")
    ids = named.union(edges.select("child_id")).distinct().checkpoint(eager=True)
    return tables.replace(
        group=tables.group.join(ids, "id", "left_semi"), childgroups=edges,
        hostgroups=tables.hostgroups.join(ids.withColumnRenamed("id", "group_id"), "group_id", "left_semi"))


def update_snapshot(spark: SparkSession, root: str, tables: InventoryTables, intake: DataFrame, now: datetime) -> Manifest:
    """Publish a version that adds the changes of ``intake`` to the latest complete one.

    ``tables`` are those that the first version was built from. Returns the manifest of the new
    version, or of the latest one if no listed entry can change by what is new in the feed.
    """
    checkpoint_dir(spark)
    latest = latest_manifest(spark, root)
    if latest is None:
        raise FileNotFoundError(f"no complete snapshot version under {root}")
    old = included_changes(spark, root, latest.version)
    batch = I.winning_changes(I.valid_changes(intake)).select(old.columns)
    changes = I.winning_changes(old.unionByName(batch)).select(old.columns).checkpoint(eager=True)
    addresses = (changes.join(old.select("host", "change_id"), ["host", "change_id"], "left_anti")
                 .join(tables.host.select("host"), "host", "left_semi").select("host").checkpoint(eager=True))
    if addresses.isEmpty():
        return latest

    known = tables.host.join(addresses, "host", "left_semi").checkpoint(eager=True)
    changed = _hosts_after(known, changes).checkpoint(eager=True)
    moved = moved_hosts(_hosts_after(known, old), changed).checkpoint(eager=True)
    current = tables.replace(host=_hosts_after(tables.host, changes))
    # The flags of moved hosts come from ``moved``; those of all others are the same before and after.
    names = affected_groups(current, moved).checkpoint(eager=True)

    part = Inventory(_around(current, names), latest.fact_key)
    active = R.active_hosts(R.active_memberships(tables.group, changed, tables.hostgroups), changed).checkpoint(eager=True)
    made = assemble.snapshot_rows(part.entries.join(names, "group_name", "left_semi"),
                                  V.host_variable_maps(active, latest.fact_key))
    remade = (names.select(F.lit("group").alias("kind"), F.col("group_name").alias("name"))
              .union(addresses.select(F.lit("host"), "host")))
    entries = read_version(spark, root, latest.version).join(remade, ["kind", "name"], "left_anti").unionByName(made)

    groups = tables.group.join(names.withColumnRenamed("group_name", "name"), "name", "left_semi")
    judged = groups.select(F.lit("inv_group").alias("table_name"), "id").union(known.select(F.lit("inv_host"), "id"))
    invalid = (spark.read.parquet(f"{root.rstrip('/')}/{latest.version}/invalid").join(judged, ["table_name", "id"], "left_anti")
               .unionByName(V.invalid_variables(groups, changed, active, part.emitted).where("emitted")))
    # The new version is the latest one even if the clock has not moved on.
    now = max(utc(now), latest.created_at + timedelta(microseconds=1))
    return publish(root, now, latest.fact_key, latest.source_id, {"entries": entries, "invalid": invalid, "changes": changes})
