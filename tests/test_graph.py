"""Nesting-graph searches against plain-Python searches over the collected edges."""

from collections import defaultdict, deque

import pytest
from pyspark.sql import functions as F

from fleetbook.operators import graph
from fleetbook.plans import jobs
from tests.conftest import data_dir


def bfs_all(edges):
    """(a, d) -> shortest number of edges, for every pair joined by a path."""
    out = defaultdict(set)
    for p, c in edges:
        out[p].add(c)
    dist = {}
    for a in list(out):
        seen = {}
        q = deque((c, 1) for c in out[a])
        while q:
            n, d = q.popleft()
            if n in seen:
                continue
            seen[n] = d
            for c in out.get(n, ()):
                if c not in seen:
                    q.append((c, d + 1))
        for n, d in seen.items():
            dist[(a, n)] = d
    return dist


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    return data_dir(request.param)


def _named(spark, folder):
    return [(r["parent_id"], r["child_id"]) for r in jobs.named_child_edges(spark, folder).collect()]


def test_descendants(spark, folder):
    expected = bfs_all(_named(spark, folder))
    got = {(r["ancestor_id"], r["descendant_id"]): r["min_depth"]
           for r in jobs.group_descendants(spark, folder).collect()}
    assert got == expected


def test_cycles(spark, folder):
    dist = bfs_all(_named(spark, folder))
    nodes = {a for a, _ in dist} | {d for _, d in dist}
    expected = {}
    for n in nodes:
        if (n, n) in dist:
            comp = {m for m in nodes if (n, m) in dist and (m, n) in dist} | {n}
            expected[n] = (min(comp), len(comp))
    got = {r["group_id"]: (r["cycle_id"], r["cycle_size"]) for r in jobs.group_cycles(spark, folder).collect()}
    assert got == expected


def test_components(spark, folder):
    enabled = [r["id"] for r in jobs.enabled_groups(spark, folder).collect()]
    parent = {n: n for n in enabled}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for p, c in _named(spark, folder):
        a, b = find(p), find(c)
        if a != b:
            parent[max(a, b)] = min(a, b)
    members = defaultdict(list)
    for n in enabled:
        members[find(n)].append(n)
    expected = {n: (min(ms), len(ms)) for ms in members.values() for n in ms}
    got = {r["group_id"]: (r["component_id"], r["component_size"])
           for r in jobs.group_graph_components(spark, folder).collect()}
    assert got == expected


def test_depths(spark, folder):
    enabled = {r["id"] for r in jobs.enabled_groups(spark, folder).collect()}
    edges = _named(spark, folder)
    children = {c for p, c in edges if p != c}
    roots = enabled - children
    out = defaultdict(set)
    for p, c in edges:
        out[p].add(c)
    depth = {r: 0 for r in roots}
    q = deque(roots)
    while q:
        n = q.popleft()
        for c in out.get(n, ()):
            if c not in depth:
                depth[c] = depth[n] + 1
                q.append(c)
    got = {r["group_id"]: r["depth"] for r in jobs.group_depths(spark, folder).collect()}
    assert got == {n: depth.get(n) for n in enabled}


def test_multi_parent(spark, folder):
    parents = defaultdict(set)
    for p, c in _named(spark, folder):
        if p != c:
            parents[c].add(p)
    expected = {c: (len(ps), sorted(ps)) for c, ps in parents.items() if len(ps) >= 2}
    got = {r["group_id"]: (r["n_parents"], list(r["parents"])) for r in jobs.multi_parent_groups(spark, folder).collect()}
    assert got == expected


def _effective_brute(spark, folder):
    members = defaultdict(set)
    for r in jobs.active_memberships(spark, folder).collect():
        members[r["group_id"]].add(r["host_id"])
    surv = [(r["parent_id"], r["child_id"]) for r in jobs.surviving_child_edges(spark, folder).collect()]
    dist = bfs_all(surv)
    out = {}
    for g, hs in members.items():
        for h in hs:
            out[(h, g)] = True
    for (a, d) in dist:
        for h in members.get(d, ()):
            out.setdefault((h, a), (h in members.get(a, set())))
    return out


def test_effective_host_groups_and_scope_sizes(spark, folder):
    expected = _effective_brute(spark, folder)
    got = {(r["host_id"], r["group_id"]): r["direct"] for r in jobs.effective_host_groups(spark, folder).collect()}
    assert got == expected
    sizes = defaultdict(lambda: [0, 0])
    for (h, g), direct in expected.items():
        sizes[g][0] += 1
        sizes[g][1] += int(direct)
    got_sizes = {r["group_id"]: [r["n_hosts"], r["n_direct"]] for r in jobs.group_scope_sizes(spark, folder).collect()}
    assert got_sizes == dict(sizes)
    est = {r["group_id"]: r["n_hosts_est"] for r in jobs.approx_distinct_hosts_per_group(spark, folder).collect()}
    assert set(est) == set(sizes)
    for g, (n, _) in sizes.items():
        assert abs(est[g] - n) <= 0.05 * n


def test_host_group_paths(spark):
    folder = data_dir("odd")
    paths = jobs.group_host_paths(spark, folder).collect()
    expected = _effective_brute(spark, folder)
    assert {(r["host_id"], r["group_id"]) for r in paths} == set(expected)
    surv = {(r["parent_id"], r["child_id"]) for r in jobs.surviving_child_edges(spark, folder).collect()}
    members = {(r["host_id"], r["group_id"]) for r in jobs.active_memberships(spark, folder).collect()}
    seen = set()
    for r in paths:
        p = list(r["path"])
        assert p[0] == r["group_id"] and (r["host_id"], p[-1]) in members
        assert len(set(p)) == len(p)
        assert all((a, b) in surv for a, b in zip(p, p[1:]))
        assert (r["host_id"], tuple(p)) not in seen
        seen.add((r["host_id"], tuple(p)))


def _pairs(spark, monkeypatch):
    """Effective groups of 40 made-up hosts in one group below another, two links to a task."""
    monkeypatch.setattr(graph, "TASK_LINKS", 2)
    members = spark.createDataFrame([(h, 2) for h in range(40)] + [(0, 1)], "host_id BIGINT, group_id BIGINT")
    edges = spark.createDataFrame([(1, 2)], "parent_id BIGINT, child_id BIGINT")
    return graph.effective_host_groups(members, edges, 41)


def test_host_groups_are_merged_in_tasks_of_bounded_size(spark, monkeypatch):
    pairs = _pairs(spark, monkeypatch)
    assert pairs.rdd.getNumPartitions() == 21
    assert {tuple(r) for r in pairs.collect()} == {(h, 2, True) for h in range(40)} | {(h, 1, h == 0) for h in range(40)}


def test_scope_sizes_count_each_host_once_over_all_tasks(spark, monkeypatch):
    sizes = graph.group_scope_sizes(_pairs(spark, monkeypatch))
    assert {tuple(r) for r in sizes.collect()} == {(1, 40, 1), (2, 40, 40)}


def test_host_groups_leave_the_tasks_that_joined_the_hosts(spark):
    """Members that a join has already dealt by host are dealt anew, into as many tasks as asked for."""
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    hosts = spark.range(40).toDF("host_id")
    members = hosts.join(hosts.hint("merge"), "host_id").withColumn("group_id", F.lit(2).cast("bigint"))
    # A table of known small size, so that it is broadcast and the members stay where they are.
    edges = spark.range(1).select((F.col("id") + 1).alias("parent_id"), (F.col("id") + 2).alias("child_id"))
    pairs = graph.effective_host_groups(members, edges, 40)
    assert pairs.rdd.getNumPartitions() == tasks
    assert {tuple(r) for r in pairs.collect()} == {(h, g, g == 2) for h in range(40) for g in (1, 2)}
