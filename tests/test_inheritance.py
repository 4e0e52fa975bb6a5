"""Inherited host variables against a plain-Python merge over the same tables."""

import json
import os

from fleetbook.plans import jobs
from tests.fixtures import golden, write_tables

FACT = "inventory_hostname"


def _obj(text):
    if text is None or not text.strip():
        return {}
    try:
        v = json.loads(text)
    except ValueError:
        return None
    return v if isinstance(v, dict) else None


def brute_force(t):
    """host -> (vars, n_inherited), following the documented precedence."""
    groups = {g[0]: g for g in t["inv_group"] if g[3] == 1}
    hosts = {h[0]: h for h in t["inv_host"] if h[4] == 1}
    member = {(h, g) for _, h, g in t["inv_hostgroups"] if h in hosts and g in groups}
    with_hosts = {g for _, g in member}
    edges = {(p, c) for _, c, p in t["inv_childgroups"]
             if p in groups and c in groups and c in with_hosts}
    parents = {}
    for p, c in edges:
        parents.setdefault(c, set()).add(p)
    # the longest way down to each group; the tables here have no cycles
    def level(g):
        return max((1 + level(p) for p in parents.get(g, ()) if p != g), default=0)
    depth = {g: level(g) for g in groups}
    out = {}
    for hid, h in hosts.items():
        direct = {g for hh, g in member if hh == hid}
        if not direct:
            continue
        own = _obj(h[3])
        if own is None:
            continue
        reach, todo = set(direct), list(direct)
        while todo:
            for p in parents.get(todo.pop(), ()):
                if p not in reach:
                    reach.add(p)
                    todo.append(p)
        merged, source = {}, {}
        for g in sorted(reach, key=lambda g: (depth.get(g, 0), groups[g][1])):
            gv = _obj(groups[g][2]) if groups[g][2] is not None else None
            for k, v in (gv or {}).items():
                merged[k], source[k] = v, "group"
        own = dict(own, **{FACT: h[2]})
        for k, v in own.items():
            merged[k], source[k] = v, "own"
        out[h[1]] = (merged, sum(1 for s in source.values() if s == "group"))
    return out


def _run(spark, tables, workdir):
    folder = write_tables(spark, tables, os.path.join(workdir, "tables"))
    rows = jobs.effective_host_variables(spark, folder).collect()
    return {r["host"]: (json.loads(r["vars_json"]), r["n_inherited"]) for r in rows}


def test_golden_inheritance(spark, workdir):
    tables = golden()
    got = _run(spark, tables, workdir)
    assert got == brute_force(tables)
    assert got["10.0.0.1"] == ({"cpu": 4, "tags": ["a", "b"], FACT: "zulu", "port": 80, "t": True}, 2)


def test_precedence_by_depth_name_and_own(spark, workdir):
    # made-up variables that collide on purpose: tools (depth 0) and edge and
    # web (both depth 1) all set port; web also sets cpu, which host 1 owns
    groups = [list(g) for g in golden()["inv_group"]]
    by_name = {g[1]: g for g in groups}
    by_name["tools"][2] = '{"t":true,"port":1}'
    by_name["edge"][2] = '{"port":2,"e":[1]}'
    by_name["web"][2] = '{"port":80,"cpu":1}'
    tables = golden(inv_group=[tuple(g) for g in groups])
    got = _run(spark, tables, workdir)
    assert got == brute_force(tables)
    assert got["10.0.0.2"][0]["port"] == 80          # web sorts after edge at the same depth
    assert got["10.0.0.7"][0]["port"] == 2           # edge is deeper than tools
    assert got["10.0.0.1"][0]["cpu"] == 4            # the host's own value wins


def test_a_child_beats_its_parent_on_every_way_down(spark, workdir):
    # top > mid > leaf and top > leaf: the shortest way puts mid and leaf side by side
    tables = golden(inv_group=[(1, "top", '{"v":"top","t":1}', 1), (2, "mid", '{"v":"mid","m":1}', 1), (3, "leaf", '{"v":"leaf"}', 1)],
                    inv_host=[(1, "a", "a", None, 1), (2, "b", "b", None, 1)], inv_hostgroups=[(1, 1, 3), (2, 2, 2)],
                    inv_childgroups=[(1, 2, 1), (2, 3, 2), (3, 3, 1)])
    assert _run(spark, tables, workdir) == {
        "a": ({"v": "leaf", "m": 1, "t": 1, FACT: "a"}, 3), "b": ({"v": "mid", "m": 1, "t": 1, FACT: "b"}, 3)}
