"""Lookup reports against plain-Python computations over the collected log."""

import datetime as dt
import json
from collections import Counter, defaultdict

import pytest

from fleetbook.plans import jobs
from fleetbook.sources.tables import read_table
from tests.conftest import data_dir
from tests.test_graph import _effective_brute


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def ctx(request, spark):
    folder = data_dir(request.param)
    maps = {r["host"]: r for r in jobs.host_variable_maps(spark, folder).collect()}
    ok = {h: r["vars_json"] for h, r in maps.items() if r["status"] == "ok"}
    reqs = {}
    for r in read_table(spark, folder, "inv_lookups").collect():
        reqs[r["request_id"]] = r
    return folder, ok, list(reqs.values())


def utc(ts):
    return ts.replace(tzinfo=dt.timezone.utc) if ts.tzinfo is None else ts.astimezone(dt.timezone.utc)


def test_lookup_host_exact(spark, ctx):
    folder, ok, reqs = ctx
    targets = {r["target"] for r in reqs if r["kind"] == "host"}
    got = {r["target"]: (r["found"], r["vars_json"]) for r in jobs.lookup_host_exact(spark, folder).collect()}
    assert set(got) == targets
    for t in targets:
        assert got[t][0] == (t in ok)
        assert json.loads(got[t][1]) == (json.loads(ok[t]) if t in ok else {})


def test_lookup_host_variables(spark, ctx):
    folder, ok, reqs = ctx
    got = {r["request_id"]: (r["target"], r["found"], json.loads(r["vars_json"]))
           for r in jobs.lookup_host_variables(spark, folder).collect()}
    expected = {r["request_id"]: (r["target"], r["target"] in ok, json.loads(ok.get(r["target"], "{}")))
                for r in reqs if r["kind"] == "host"}
    assert got == expected


def test_counts_hourly_and_daily(spark, ctx):
    folder, ok, reqs = ctx
    hourly = Counter()
    found = Counter()
    for r in reqs:
        ts = utc(r["requested_at"])
        h = ts.replace(minute=0, second=0, microsecond=0, tzinfo=None)
        hourly[(h, r["kind"])] += 1
        if r["kind"] == "host" and r["target"] in ok:
            found[(h, r["kind"])] += 1
    got = {(r["hour_start"], r["kind"]): (r["n_requests"], r["n_found"])
           for r in jobs.lookup_counts_hourly(spark, folder).collect()}
    assert got == {k: (n, found.get(k, 0)) for k, n in hourly.items()}
    daily, dfound = Counter(), Counter()
    for r in reqs:
        if r["kind"] == "host":
            d = utc(r["requested_at"]).date()
            daily[d] += 1
            dfound[d] += r["target"] in ok
    got = {r["day"]: (r["n_requests"], r["n_found"], r["hit_rate"])
           for r in jobs.lookup_hit_rate_daily(spark, folder).collect()}
    assert got.keys() == daily.keys()
    for d, n in daily.items():
        assert got[d][:2] == (n, dfound[d]) and abs(got[d][2] - dfound[d] / n) < 1e-12


def test_top_missed_and_alerts(spark, ctx):
    folder, ok, reqs = ctx
    missed = [r for r in reqs if r["kind"] == "host" and r["target"] not in ok]
    c = Counter(r["target"] for r in missed)
    expected = sorted(c.items(), key=lambda kv: (-kv[1], kv[0].encode("utf-8")))[:20]
    got = [(r["rank"], r["target"], r["n_requests"])
           for r in jobs.top_missed_addresses(spark, folder).orderBy("rank").collect()]
    assert got == [(i + 1, t, n) for i, (t, n) in enumerate(expected)]
    alerts = defaultdict(list)
    for r in missed:
        alerts[(r["target"], utc(r["requested_at"]).date())].append(r)
    got = {(r["target"], r["day"]): (utc(r["first_at"]), r["n_requests"], r["n_clients"])
           for r in jobs.missed_lookup_alerts(spark, folder).collect()}
    assert got == {k: (min(utc(x["requested_at"]) for x in v), len(v), len({x["client"] for x in v}))
                   for k, v in alerts.items()}


def test_near_misses(spark, ctx):
    folder, ok, reqs = ctx
    maps = [r["host"] for r in jobs.host_variable_maps(spark, folder).collect()]
    counts = Counter(r["target"] for r in reqs if r["kind"] == "host" and r["target"] not in ok)
    by_norm = defaultdict(list)
    for h in maps:
        by_norm[h.strip().lower()].append(h)
    expected = {(t, h): n for t, n in counts.items() for h in by_norm.get(t.strip().lower(), [])}
    got = {(r["target"], r["host"]): r["n_requests"] for r in jobs.lookup_near_misses(spark, folder).collect()}
    assert got == expected


def test_limit_scope_and_client_summary(spark, ctx):
    folder, ok, reqs = ctx
    eff = _effective_brute(spark, folder)
    active = {r["id"]: r["host"] for r in jobs.active_hosts(spark, folder).collect()}
    by_name = defaultdict(set)
    for r in jobs.enabled_groups(spark, folder).collect():
        by_name[r["name"]].add(r["id"])
    members = defaultdict(set)
    for (h, g) in eff:
        members[g].add(h)
    expected = set()
    for r in reqs:
        if r["kind"] != "limit":
            continue
        sel = {h for h, a in active.items() if a == r["target"]}
        for g in by_name.get(r["target"], ()):
            sel |= members.get(g, set())
        expected |= {(r["request_id"], h, active[h]) for h in sel}
    got = {(r["request_id"], r["host_id"], r["host"]) for r in jobs.limit_scope_hosts(spark, folder).collect()}
    assert got == expected
    hit = {rid for rid, _, _ in expected}
    summary = defaultdict(lambda: [0, 0, 0, 0])
    for r in reqs:
        s = summary[r["client"]]
        if r["kind"] == "host":
            s[0] += 1
            s[1] += r["target"] not in ok
        elif r["kind"] == "limit":
            s[2] += 1
            s[3] += r["request_id"] not in hit
    got = {r["client"]: [r["n_host"], r["n_host_missed"], r["n_limit"], r["n_limit_empty"]]
           for r in jobs.client_lookup_summary(spark, folder).collect()}
    assert got == dict(summary)


def test_estimates(spark, ctx):
    folder, ok, reqs = ctx
    raw = read_table(spark, folder, "inv_lookups").select("target", "requested_at").collect()
    n = len(raw)
    c = Counter(r["target"] for r in raw)
    got = {r["target"]: r["n_est"] for r in jobs.approx_heavy_lookup_targets(spark, folder).collect()}
    for t, k in c.items():
        if k >= 0.01 * n:
            assert t in got
        if k < 0.005 * n:
            assert t not in got
    for t, est in got.items():
        assert abs(est - c[t]) <= 0.001 * n
    hourly = defaultdict(set)
    for r in raw:
        hourly[utc(r["requested_at"]).replace(minute=0, second=0, microsecond=0, tzinfo=None)].add(r["target"])
    got = {r["hour_start"]: r["n_targets_est"] for r in jobs.approx_distinct_targets_hourly(spark, folder).collect()}
    assert got.keys() == hourly.keys()
    for h, s in hourly.items():
        assert abs(got[h] - len(s)) <= 0.05 * len(s)
