"""Disabling groups, loading under keys, precedence, history and staleness against plain-Python versions."""

import datetime as dt
import json
import random
from collections import defaultdict

import pytest

from fleetbook.operators.graph import group_cycles, group_levels
from fleetbook.operators.loading import first_come
from fleetbook.operators import refresh
from fleetbook.operators.refresh import simulate_refresh_windows
from fleetbook.plans import jobs
from fleetbook.sources.tables import CORE_TABLES, read_table

from .conftest import data_dir
from .test_profiles import value_of


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request):
    return data_dir(request.param)


def rows_of(spark, folder, name):
    return set(read_table(spark, folder, name).collect())


def listing(groups, hosts, links, edges, off=None):
    """Active host ids, emitted group ids and answered addresses, with one group disabled."""
    on = {g.id for g in groups if g.enabled == 1 and g.id != off}
    enabled = {h.id: h for h in hosts if h.enabled == 1}
    members = {(h, g) for h, g in links if h in enabled and g in on}
    active, filled = {h for h, _ in members}, {g for _, g in members}
    emitted = filled | {p for c, p in edges if c in filled and p in on}
    chosen = {}
    for h in (enabled[i] for i in active):
        key = (h.hostname is not None, (h.hostname or "").upper(), h.hostname or "", h.id)
        chosen[h.host] = max(chosen.get(h.host, (key, h)), (key, h), key=lambda x: x[0])
    found = {a for a, (_, h) in chosen.items() if value_of(h.variables)[1].startswith("{") and value_of(h.variables)[0] == "json"}
    return active, emitted, found


def test_disabling_each_group(spark, folder):
    groups, hosts = rows_of(spark, folder, "inv_group"), rows_of(spark, folder, "inv_host")
    links = {(r.host_id, r.group_id) for r in rows_of(spark, folder, "inv_hostgroups")}
    edges = {(r.child_id, r.parent_id) for r in rows_of(spark, folder, "inv_childgroups")}
    asked = defaultdict(set)
    for r in rows_of(spark, folder, "inv_lookups"):
        if r.kind == "host":
            asked[r.target].add(r.request_id)
    active, emitted, found = listing(groups, hosts, links, edges)
    got = {r.group_id: (r.n_hosts_lost, r.n_groups_lost, r.n_lookups_lost)
           for r in jobs.group_disable_impact(spark, folder).collect()}
    assert set(got) == emitted
    for g, counts in got.items():
        a, e, f = listing(groups, hosts, links, edges, off=g)
        assert counts == (len(active - a), len(emitted - e), sum(len(asked[t]) for t in found - f)), g


def test_rows_that_come_first_are_accepted(spark):
    rows = [(1, "a", "x"), (2, "a", "y"), (3, "b", "y"), (4, "c", "y"), (5, "b", "z"), (6, "d", "w")]
    got = {r.id for r in first_come(spark.createDataFrame(rows, "id BIGINT, p STRING, q STRING"), ["p", "q"]).collect()}
    assert got == {1, 3, 6}  # 2 clashes with 1 and so does not block 3


def test_loading_under_keys(spark, folder, workdir):
    name = lambda text: text.rstrip(" ").upper()
    keys = {"inv_group": lambda r: [name(r.name)], "inv_host": lambda r: [name(r.host), name(r.hostname)],
            "inv_hostgroups": lambda r: [(r.host_id, r.group_id)], "inv_childgroups": lambda r: [(r.child_id, r.parent_id)]}
    parents = {"host_id": "inv_host", "group_id": "inv_group", "child_id": "inv_group", "parent_id": "inv_group"}
    expected, accepted = {}, defaultdict(set)
    for table in CORE_TABLES:
        taken = defaultdict(set)
        for r in sorted(rows_of(spark, folder, table), key=lambda r: r.id):
            values = {c: v for c, v in r.asDict().items() if c != "variables"}
            if None in values.values() or any(isinstance(v, str) and len(v) > 255 for v in values.values()):
                reason = "column"
            elif any(c in parents and v not in accepted[parents[c]] for c, v in values.items()):
                reason = "orphan"
            elif any(k in taken[i] for i, k in enumerate(keys[table](r))):
                reason = "duplicate"
            else:
                reason = None
                accepted[table].add(r.id)
                for i, k in enumerate(keys[table](r)):
                    taken[i].add(k)
            expected[table, r.id] = (reason is None, reason)
    out = f"{workdir}/load"
    got = jobs.load_constrained_tables(spark, folder, out)
    assert {(r.table_name, r.id): (r.accepted, r.reason) for r in got.collect()} == expected
    clean = f"{out}/accepted"
    assert jobs.duplicate_keys(spark, clean).isEmpty() and jobs.orphan_links(spark, clean).isEmpty()
    assert jobs.invalid_columns(spark, clean).isEmpty()
    assert jobs.load_constrained_tables(spark, clean).where("NOT accepted").isEmpty()


def edges_of(spark, pairs):
    return spark.createDataFrame(pairs, "parent_id BIGINT, child_id BIGINT")


def test_cycles_and_levels(spark):
    # Two cycles joined by a bridge (5), a tail below them, a self-loop and a shortcut past the tail.
    edges = edges_of(spark, [(2, 3), (3, 4), (4, 2), (4, 5), (5, 6), (6, 7), (7, 6), (7, 8), (8, 9), (2, 9), (10, 10), (1, 2)])
    assert {tuple(r) for r in group_cycles(edges).collect()} == {
        (2, 2, 3), (3, 2, 3), (4, 2, 3), (6, 6, 2), (7, 6, 2), (10, 10, 1)}
    assert dict(map(tuple, group_levels(edges).collect())) == {
        1: 0, 2: 1, 3: 1, 4: 1, 5: 2, 6: 3, 7: 3, 8: 4, 9: 5, 10: 0}
    assert group_cycles(edges_of(spark, [])).isEmpty() and group_levels(edges_of(spark, [])).isEmpty()


def test_precedence(spark, folder):
    edges = {(r.parent_id, r.child_id) for r in jobs.surviving_child_edges(spark, folder).collect()}
    nodes = {g for e in edges for g in e}
    below = {g: {c for p, c in edges if p == g} for g in nodes}
    for _ in nodes:
        below = {g: s | {d for c in s for d in below[c]} for g, s in below.items()}
    together = lambda a, b: a == b or (b in below[a] and a in below[b])
    level = dict.fromkeys(nodes, 0)
    for _ in nodes:
        for p, c in edges:
            if not together(p, c):
                level.update({g: max(level[g], level[p] + 1) for g in nodes if together(g, c)})
    address = {r.id: r.host for r in jobs.active_hosts(spark, folder).collect()}
    of_group, settings = defaultdict(list), defaultdict(set)
    for r in jobs.group_variable_pairs(spark, folder).collect():
        of_group[r.group_id].append(r)
    for r in jobs.effective_host_groups(spark, folder).collect():
        for v in of_group[r.group_id]:
            settings[address[r.host_id], v.var_key].add(
                (0, level.get(r.group_id, 0), v.group_name, r.group_id, value_of(v.value_json)))
    for r in jobs.host_variable_pairs(spark, folder).collect():
        settings[r.host, r.var_key].add((1, 0, "", 0, value_of(r.value_json)))
    expected = {}
    for key, held in settings.items():
        n = len({s[-1] for s in held})
        if n > 1:
            own, _, _, group, value = max(held)
            expected[key] = ("host" if own else "group", None if own else group, value, n)
    assert {(r.host, r.var_key): (r.winner, r.group_id, value_of(r.value_json), r.n_values)
            for r in jobs.group_variable_precedence_conflicts(spark, folder).collect()} == expected


def test_history(spark, folder):
    saved = defaultdict(dict)
    for r in sorted(rows_of(spark, folder, "inv_host_revisions"), key=lambda r: r.revision_id):
        saved[r.host_id][r.revised_at] = r.variables
    expected = set()
    for host, texts in saved.items():
        held = {}
        for at, text in sorted(texts.items()):
            kind, value = value_of(text)
            if kind != "json" or not value.startswith("{"):
                continue
            now = {k: json.dumps(v, sort_keys=True) for k, v in json.loads(value).items()}
            for k in [k for k in held if now.get(k) != held[k][1]]:
                expected.add((host, k, held[k][0], at, held.pop(k)[1]))
            for k, v in now.items():
                held.setdefault(k, (at, v))
        expected |= {(host, k, since, None, v) for k, (since, v) in held.items()}
    assert {(r.host_id, r.var_key, r.valid_from, r.valid_to, value_of(r.value_json)[1])
            for r in jobs.host_variable_history(spark, folder).collect()} == expected


def test_staleness(spark, folder):
    snapshots = {r.snapshot_id: r for r in rows_of(spark, folder, "inv_snapshots")}
    first = {}
    for r in sorted(rows_of(spark, folder, "inv_answers"), key=lambda r: -r.answer_id):
        first[r.request_id] = r
    got = {r.request_id: tuple(r)[1:] for r in jobs.snapshot_staleness_report(spark, folder).collect()}
    requests = {r.request_id: r for r in rows_of(spark, folder, "inv_lookups")}
    assert got.keys() == requests.keys()
    for i, r in requests.items():
        answer = first.get(i)
        built = answer and snapshots.get(answer.snapshot_id)
        age = built and (r.requested_at - built.created_at).total_seconds() + answer.took_ms / 1000
        assert got[i] == (answer is not None, answer and answer.snapshot_id, built and built.reason,
                          None if age is None else pytest.approx(age), built and built.created_at > r.requested_at), i


def replayed(log, lifetime):
    """Expired, missed, mean and top age over (time in seconds, missed) in order."""
    created, expired, ages = None, 0, []
    for at, missed in log:
        if created is None or created + lifetime <= at:
            created, expired = at, expired + 1
        if missed:
            created = at
        ages.append(at - created)
    return expired, sum(m for _, m in log), *([sum(ages) / len(ages), max(ages)] if log else [None, None])


def test_refresh_windows(spark, folder):
    found = {r.host for r in jobs.host_variable_maps(spark, folder).collect() if r.status == "ok"}
    log = [(r.requested_at.timestamp(), r.kind == "host" and r.target not in found)
           for r in sorted(rows_of(spark, folder, "inv_lookups"), key=lambda r: (r.requested_at, r.request_id))]
    for r in jobs.simulate_refresh_windows(spark, folder).collect():
        assert tuple(r)[1:] == pytest.approx(replayed(log, r.max_age), abs=1e-5), r.max_age


def test_refresh_windows_without_misses(spark):
    rng = random.Random(3)
    seconds = sorted(rng.randrange(20000) for _ in range(900))
    rows = [(i, dt.datetime(2026, 3, 1) + dt.timedelta(seconds=s), "host", "a" if i % 400 else "gone") for i, s in enumerate(seconds)]
    columns = "request_id BIGINT, requested_at TIMESTAMP, kind STRING, target STRING"
    maps = spark.createDataFrame([("a", "ok", "{}")], "host STRING, status STRING, vars_json STRING")
    got = simulate_refresh_windows(spark.createDataFrame(rows, columns), maps, [0, 7, 100, 5000]).collect()
    log = [(s, i % 400 == 0) for i, s in enumerate(seconds)]
    assert {r.max_age: tuple(r)[1:] for r in got} == {a: pytest.approx(replayed(log, a)) for a in (0, 7, 100, 5000)}
    empty = simulate_refresh_windows(spark.createDataFrame([], columns), maps, [0, 60]).collect()
    assert sorted(map(tuple, empty)) == [(0, 0, 0, None, None), (60, 0, 0, None, None)]


def test_only_spans_without_a_miss_are_searched_for_expiries(spark):
    """Around a miss every minute no snapshot of two minutes expires, so few instants go into the search."""
    start = dt.datetime(2026, 3, 1)
    rows = [(s, start + dt.timedelta(seconds=s), "host", "gone" if s % 60 == 0 and not 4000 < s < 4400 else "a") for s in range(0, 8000, 10)]
    maps = spark.createDataFrame([("a", "ok", "{}")], "host STRING, status STRING, vars_json STRING")
    lookups = spark.createDataFrame(rows, "request_id BIGINT, requested_at TIMESTAMP, kind STRING, target STRING")
    misses = [r[0] for r in rows if r[3] == "gone"]
    seconds = lambda t: None if t is None else (t - start).total_seconds()
    for r in refresh._instants(lookups, maps).collect():
        at = seconds(r["at"])
        assert seconds(r.last_miss) == max((m for m in misses if m < at), default=None)
        assert seconds(r.next_miss) == min((m for m in misses if m > at), default=None)
    [got] = simulate_refresh_windows(lookups, maps, [120]).collect()
    assert tuple(got)[1:] == pytest.approx(replayed([(r[0], r[3] == "gone") for r in rows], 120))
