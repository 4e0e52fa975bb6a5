"""Searches over the group nesting graph.

The graph is a table of (parent_id, child_id) edges of any size. Searches run
breadth-first as repeated joins of a frontier with the edge table; an anti-join
against the pairs already found ends the search on cycles. Each new level is
checkpointed to the shared checkpoint folder, which keeps the plan small and
lets a lost executor recompute from the last level instead of from the start;
the result so far is the union of those written levels, never rewritten.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetbook.session import checkpoint_dir

# Steps that a search for descendants takes between two written levels.
STEPS = 4
# Links between hosts and groups whose expansion to nested groups one task holds, at most about.
TASK_LINKS = 250_000


def _union(levels: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, levels)


def _edges(named_edges: DataFrame) -> DataFrame:
    return named_edges.select(F.col("parent_id").alias("src"), F.col("child_id").alias("dst")).distinct()


def descendants(named_edges: DataFrame, starts: DataFrame | None = None) -> DataFrame:
    """(ancestor_id, descendant_id, min_depth) for every pair joined by a path.

    A group is its own descendant only when it lies on a cycle or a self-loop. With ``starts``
    (column group_id) the search begins at those groups only, so its size follows what they reach.
    """
    checkpoint_dir(named_edges.sparkSession)
    edges = _edges(named_edges).checkpoint(eager=True)
    frontier = edges.select(F.col("src").alias("ancestor_id")).distinct() if starts is None else (
        starts.select(F.col("group_id").alias("ancestor_id")).distinct())
    frontier, levels = frontier.withColumn("n0", F.col("ancestor_id")), []
    while True:
        # Several steps run in one job, which for small graphs costs as much as one step.
        ways = frontier.select("ancestor_id", "n0")
        for i in range(STEPS):
            ways = ways.join(edges.toDF(f"n{i}", f"n{i + 1}"), f"n{i}", "left")
        nodes = F.posexplode(F.array(*[f"n{i + 1}" for i in range(STEPS)])).alias("i", "descendant_id")
        found = (ways.select("ancestor_id", nodes).where(F.col("descendant_id").isNotNull())
                 .groupBy("ancestor_id", "descendant_id")
                 .agg((F.min("i") + 1 + len(levels) * STEPS).cast("bigint").alias("min_depth")))
        if levels:
            found = found.join(_union(levels), ["ancestor_id", "descendant_id"], "left_anti")
        levels.append(found.checkpoint(eager=True))
        frontier = (levels[-1].where(F.col("min_depth") == len(levels) * STEPS)
                    .withColumnRenamed("descendant_id", "n0"))
        if frontier.isEmpty():
            return _union(levels)


def scope_closure(surviving_edges: DataFrame) -> DataFrame:
    """(group_id, member_group_id, depth): each group with itself (depth 0) and all
    groups below it through the given edges."""
    below = descendants(surviving_edges).select(
        F.col("ancestor_id").alias("group_id"), F.col("descendant_id").alias("member_group_id"),
        F.col("min_depth").alias("depth"))
    ends = (surviving_edges.select(F.col("parent_id").alias("g"))
            .union(surviving_edges.select(F.col("child_id").alias("g"))).distinct())
    selves = ends.select(F.col("g").alias("group_id"), F.col("g").alias("member_group_id"),
                         F.lit(0).cast("bigint").alias("depth"))
    return (below.unionByName(selves).groupBy("group_id", "member_group_id")
            .agg(F.min("depth").alias("depth")))


def effective_host_groups(memberships: DataFrame, surviving_edges: DataFrame, n_links: int) -> DataFrame:
    """(host_id, group_id, direct) for each group a host reaches, directly or through
    nested groups.

    Groups without nesting keep only their direct members; groups in the
    nesting graph get the members of every group below them. The join key of
    the expansion is the member group, so a group with many hosts is split by
    adaptive execution while its few ancestors are repeated. The pairs are dealt by
    host and group before they are merged, into tasks whose number follows ``n_links``, the rows
    that the memberships come from; so no task holds more pairs when there are more hosts.
    Dealt by host alone they could stay in the few tasks that joined the hosts.
    """
    closure = scope_closure(surviving_edges)
    direct = memberships.select("host_id", "group_id").withColumn("direct", F.lit(True))
    nested = (memberships.select("host_id", F.col("group_id").alias("member_group_id"))
              .join(closure.where(F.col("depth") > 0).select("group_id", "member_group_id"),
                    "member_group_id")
              .select("host_id", "group_id", F.lit(False).alias("direct")))
    least = int(memberships.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (direct.unionByName(nested).repartition(max(least, -(-n_links // TASK_LINKS)), "host_id", "group_id")
            .groupBy("host_id", "group_id").agg(F.max("direct").alias("direct")))


def group_scope_sizes(effective: DataFrame) -> DataFrame:
    return (effective.groupBy("group_id")
            .agg(F.count(F.lit(1)).alias("n_hosts"),
                 F.count(F.when(F.col("direct"), 1)).alias("n_direct")))


def group_depths(enabled_groups: DataFrame, named_edges: DataFrame) -> DataFrame:
    """Shortest distance of each enabled group below a root; null when unreachable."""
    checkpoint_dir(named_edges.sparkSession)
    edges = _edges(named_edges).checkpoint(eager=True)
    nodes = enabled_groups.select(F.col("id").alias("group_id"))
    children = edges.where(F.col("src") != F.col("dst")).select(F.col("dst").alias("group_id")).distinct()
    roots = nodes.join(children, "group_id", "left_anti")
    levels = [roots.withColumn("depth", F.lit(0).cast("bigint")).checkpoint(eager=True)]
    frontier = levels[0]
    level = 0
    while True:
        step = (frontier.join(edges, frontier["group_id"] == edges["src"])
                .select(F.col("dst").alias("group_id")).distinct()
                .join(_union(levels).select("group_id"), "group_id", "left_anti")
                .withColumn("depth", F.lit(level + 1).cast("bigint"))
                .checkpoint(eager=True))
        if step.isEmpty():
            break
        levels.append(step)
        frontier = step
        level += 1
    return nodes.join(_union(levels), "group_id", "left")


def _least_reaching(labels: DataFrame, edges: DataFrame) -> DataFrame:
    """(group_id, label) with the smallest label of any group that leads to each group.

    Labels spread along (src, dst) edges until none changes; each round is checkpointed.
    """
    while True:
        spread = (labels.join(edges, labels["group_id"] == edges["src"])
                  .select(F.col("dst").alias("group_id"), "label"))
        updated = (labels.unionByName(spread).groupBy("group_id")
                   .agg(F.min("label").alias("label")).checkpoint(eager=True))
        changed = (updated.alias("n").join(labels.alias("o"), "group_id")
                   .where(F.col("n.label") < F.col("o.label")))
        labels = updated
        if changed.isEmpty():
            return labels


def _without_ends(edges: DataFrame) -> DataFrame:
    """The edges left once groups that nothing leads to, or that lead nowhere, are gone."""
    edges = edges.checkpoint(eager=True)
    size = edges.count()
    while size:
        edges = (edges.join(edges.select(F.col("dst").alias("src")).distinct(), "src", "left_semi")
                 .join(edges.select(F.col("src").alias("dst")).distinct(), "dst", "left_semi")
                 .select("src", "dst").checkpoint(eager=True))
        left = edges.count()
        if left == size:
            break
        size = left
    return edges


def _leading_back(labels: DataFrame, edges: DataFrame) -> DataFrame:
    """Groups with a path to the group that their label names, through groups with that label."""
    ends = labels.select(F.col("group_id").alias("src"), "label").join(edges, "src")
    inner = (ends.join(labels.select(F.col("group_id").alias("dst"), "label"), ["dst", "label"])
             .select("src", "dst", "label").checkpoint(eager=True))
    step = inner.where(F.col("dst") == F.col("label")).select(F.col("src").alias("group_id"), "label").distinct()
    levels = [step.checkpoint(eager=True)]
    while not levels[-1].isEmpty():
        step = (inner.join(levels[-1].select(F.col("group_id").alias("dst")), "dst")
                .select(F.col("src").alias("group_id"), "label").distinct()
                .join(_union(levels).select("group_id"), "group_id", "left_anti"))
        levels.append(step.checkpoint(eager=True))
    return _union(levels)


def group_cycles(named_edges: DataFrame) -> DataFrame:
    """Groups on a directed cycle, with the smallest id and size of their
    strongly connected component (the groups mutually reachable with them).

    Groups outside all cycles are mostly peeled off first. In the rest each group takes the
    smallest id that leads to it; those that also lead back to that id form its
    component. Components found are removed and the rest is searched again, so the
    work follows the number of edges, not of reachable pairs.
    """
    checkpoint_dir(named_edges.sparkSession)
    edges = _edges(named_edges).checkpoint(eager=True)
    found = [edges.where(F.col("src") == F.col("dst")).select(F.col("src").alias("group_id"), F.col("src").alias("label"))]
    rest = _without_ends(edges.where(F.col("src") != F.col("dst")))
    while not rest.isEmpty():
        nodes = rest.select(F.col("src").alias("group_id")).union(rest.select("dst")).distinct()
        labels = _least_reaching(nodes.withColumn("label", F.col("group_id")), rest)
        members = _leading_back(labels, rest)
        found.append(members)
        done = members.select("group_id").union(
            labels.where(F.col("group_id") == F.col("label")).select("group_id")).distinct()
        rest = _without_ends(rest.join(done.withColumnRenamed("group_id", "src"), "src", "left_anti")
                             .join(done.withColumnRenamed("group_id", "dst"), "dst", "left_anti").select("src", "dst"))
    cycles = _union(found).groupBy("group_id").agg(F.min("label").alias("cycle_id"))
    sizes = cycles.groupBy("cycle_id").agg(F.count(F.lit(1)).alias("cycle_size"))
    return cycles.join(sizes, "cycle_id").select("group_id", "cycle_id", "cycle_size")


def group_levels(named_edges: DataFrame) -> DataFrame:
    """(group_id, level): the most edges on any path down to each group of the nesting graph.

    Groups on a common cycle count as one. The search keeps the groups that some path of
    exactly n edges ends in; the last such n is a group's level.
    """
    cycles = group_cycles(named_edges).select("group_id", "cycle_id").checkpoint(eager=True)
    edges = _edges(named_edges)
    nodes = edges.select(F.col("src").alias("group_id")).union(edges.select("dst")).distinct()
    merged = (nodes.join(cycles, "group_id", "left")
              .select("group_id", F.coalesce("cycle_id", "group_id").alias("node")).checkpoint(eager=True))
    between = (edges.join(merged.toDF("src", "u"), "src").join(merged.toDF("dst", "v"), "dst")
               .where(F.col("u") != F.col("v")).select("u", "v").distinct().checkpoint(eager=True))
    levels = [merged.select("node", F.lit(0).cast("bigint").alias("level")).distinct().checkpoint(eager=True)]
    while not levels[-1].isEmpty():
        step = (levels[-1].join(between, F.col("node") == F.col("u"))
                .select(F.col("v").alias("node"), (F.col("level") + 1).alias("level")).distinct())
        levels.append(step.checkpoint(eager=True))
    longest = _union(levels).groupBy("node").agg(F.max("level").alias("level"))
    return merged.join(longest, "node").select("group_id", "level")


def connected_components(enabled_groups: DataFrame, named_edges: DataFrame) -> DataFrame:
    """Connected families ignoring direction, labelled by their smallest group id.

    Labels spread as a minimum along edges in both directions.
    """
    checkpoint_dir(named_edges.sparkSession)
    e = named_edges.where(F.col("parent_id") != F.col("child_id")).select("parent_id", "child_id")
    both_ways = e.union(e.select("child_id", "parent_id")).toDF("src", "dst").distinct().checkpoint(eager=True)
    labels = _least_reaching(enabled_groups.select(F.col("id").alias("group_id"), F.col("id").alias("label")), both_ways)
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("component_size"))
    return (labels.join(sizes, "label")
            .select("group_id", F.col("label").alias("component_id"), "component_size"))


def host_group_paths(memberships: DataFrame, surviving_edges: DataFrame) -> DataFrame:
    """Every simple nesting path by which a host reaches a group.

    Paths are built over groups first (group-level, independent of hosts):
    (top_group, member_group, path) where path lists group ids from the top
    group down to the member group; a path never repeats a group, so cycles
    end. Hosts then join on their member group.
    """
    checkpoint_dir(surviving_edges.sparkSession)
    edges = _edges(surviving_edges).where(F.col("src") != F.col("dst")).checkpoint(eager=True)
    nodes = (edges.select(F.col("src").alias("g")).union(edges.select(F.col("dst").alias("g")))
             .distinct())
    levels = [nodes.select(F.col("g").alias("top_group_id"), F.col("g").alias("member_group_id"),
                           F.array(F.col("g")).alias("path")).checkpoint(eager=True)]
    frontier = levels[0]
    while True:
        # extend upward: a parent of the current top becomes the new top
        step = (frontier.join(edges, frontier["top_group_id"] == edges["dst"])
                .where(~F.array_contains(F.col("path"), F.col("src")))
                .select(F.col("src").alias("top_group_id"), "member_group_id",
                        F.concat(F.array(F.col("src")), F.col("path")).alias("path"))
                .checkpoint(eager=True))
        if step.isEmpty():
            break
        levels.append(step)
        frontier = step
    group_paths = _union(levels).where(F.size("path") > 1)
    direct = memberships.select("host_id", "group_id",
                                F.array(F.col("group_id")).alias("path"))
    nested = (memberships.select("host_id", F.col("group_id").alias("member_group_id"))
              .join(group_paths, "member_group_id")
              .select("host_id", F.col("top_group_id").alias("group_id"), "path"))
    return direct.unionByName(nested).withColumn("depth", F.size("path") - 1)
