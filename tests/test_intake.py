"""Change-feed jobs against a plain-Python merge of the feed."""

import datetime as dt
import json
import os
import random
import shutil

import pytest
from pyspark.sql import functions as F

from fleetbook.operators import intake as I
from fleetbook.plans import jobs
from fleetbook.sources.tables import read_table
from fleetbook.streaming import jobs as ST
from tests.conftest import data_dir


def _reject(name):
    raise ValueError(name)


def blank(t):
    return t is None or t.strip() == ""


def valid_json(t):
    try:
        json.loads(t, parse_constant=_reject)
        return True
    except ValueError:
        return False


def reason(r):
    if r["host"] is None:
        return "null_host"
    if blank(r["host"]):
        return "blank_host"
    if r["op"] not in ("upsert", "delete"):
        return "bad_op"
    if r["op"] == "upsert":
        if r["enabled"] not in (0, 1, 2):
            return "bad_enabled"
        if blank(r["hostname"]) or len(r["hostname"]) > 255:
            return "bad_hostname"
        if not blank(r["variables"]) and not valid_json(r["variables"]):
            return "bad_variables"
    return None


def brute_merge(hosts, feed):
    changes = {r["change_id"]: r for r in feed}
    valid = [r for r in changes.values() if reason(r) is None]
    win = {}
    for r in valid:
        k = (r["changed_at"], r["change_id"])
        if r["host"] not in win or k > (win[r["host"]]["changed_at"], win[r["host"]]["change_id"]):
            win[r["host"]] = r
    existing = {h["host"] for h in hosts}
    top = max((h["id"] for h in hosts), default=0)
    new = sorted({r["host"] for r in valid if r["op"] == "upsert"} - existing, key=lambda s: s.encode("utf-8"))
    ids = {h: top + i + 1 for i, h in enumerate(new)}
    out = {}
    for h in hosts:
        w = win.get(h["host"])
        if w is None:
            out[h["id"]] = (h["host"], h["hostname"], h["variables"], h["enabled"])
        elif w["op"] == "upsert":
            out[h["id"]] = (h["host"], w["hostname"], w["variables"], w["enabled"])
    for addr, w in win.items():
        if addr not in existing and w["op"] == "upsert":
            out[ids[addr]] = (addr, w["hostname"], w["variables"], w["enabled"])
    return out, ids, changes, win


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def ctx(request, spark):
    folder = data_dir(request.param)
    hosts = read_table(spark, folder, "inv_host").collect()
    feed = read_table(spark, folder, "inv_host_intake").collect()
    return (folder,) + brute_merge(hosts, feed)


def test_quarantine(spark, ctx):
    folder, _, _, changes, _ = ctx
    expected = {cid: (r["host"], reason(r)) for cid, r in changes.items() if reason(r)}
    got = {r["change_id"]: (r["host"], r["reason"]) for r in jobs.intake_quarantine(spark, folder).collect()}
    assert got == expected
    got = {r["change_id"]: (r["host"], r["reason"]) for r in jobs.stream_intake_quarantine(spark, folder).collect()}
    assert got == expected


def test_latest_per_address(spark, ctx):
    folder, _, _, changes, win = ctx
    n = {}
    for r in changes.values():
        if reason(r) is None:
            n[r["host"]] = n.get(r["host"], 0) + 1
    got = {r["host"]: (r["change_id"], r["op"], r["n_changes"])
           for r in jobs.latest_intake_per_address(spark, folder).collect()}
    assert got == {h: (w["change_id"], w["op"], n[h]) for h, w in win.items()}


def test_assign_ids_and_upsert(spark, ctx):
    folder, merged, ids, _, _ = ctx
    got = {r["host"]: r["id"] for r in jobs.assign_host_ids(spark, folder).collect()}
    assert got == ids
    got = {r["id"]: (r["host"], r["hostname"], r["variables"], r["enabled"])
           for r in jobs.upsert_host_intake(spark, folder).collect()}
    assert got == merged


def _key(v):
    return tuple("" if x is None else str(x) for x in v)


def test_stream_upsert_matches_batch(spark, ctx):
    folder, merged, _, _, _ = ctx
    got = jobs.stream_host_intake_upsert(spark, folder).collect()
    assert sorted(((r["host"], r["hostname"], r["variables"], r["enabled"]) for r in got), key=_key) == \
        sorted(merged.values(), key=_key)


def _split_feed(spark, folder, out, parts):
    """Write the feed as several files in arrival order, copies of rows included."""
    feed = read_table(spark, folder, "inv_host_intake").orderBy("received_at", "change_id").collect()
    schema = read_table(spark, folder, "inv_host_intake").schema
    size = len(feed) // parts + 1
    for i in range(parts):
        chunk = feed[i * size:(i + 1) * size]
        spark.createDataFrame(chunk, schema).coalesce(1).write.parquet(os.path.join(out, f"part{i:03d}"))
    return [os.path.join(out, f"part{i:03d}") for i in range(parts)]


def test_stream_upsert_in_batches_with_restart(spark, workdir):
    folder = data_dir("odd")
    hosts = read_table(spark, folder, "inv_host").collect()
    feed = read_table(spark, folder, "inv_host_intake").collect()
    merged, _, _, _ = brute_merge(hosts, feed)
    staged = os.path.join(workdir, "staged")
    parts = _split_feed(spark, folder, staged, 6)
    src = os.path.join(workdir, "src")
    os.makedirs(src)
    up = ST.HostTableUpserter(spark, os.path.join(workdir, "hosts"), read_table(spark, folder, "inv_host"))
    ckpt = os.path.join(workdir, "ckpt")
    # first run sees half of the files, the second (a restart) sees the rest
    for i, p in enumerate(parts):
        for f in os.listdir(p):
            if f.endswith(".parquet"):
                shutil.copy(os.path.join(p, f), os.path.join(src, f"{i:03d}-{f}"))
        if i in (2, 5):
            ST.run_intake_upsert(spark, src, up, ckpt, files_per_batch=1).awaitTermination()
    got = up.hosts().collect()
    key = lambda v: tuple("" if x is None else str(x) for x in v)
    assert sorted(((r["host"], r["hostname"], r["variables"], r["enabled"]) for r in got), key=key) == \
        sorted(merged.values(), key=key)
    ids = [r["id"] for r in got]
    assert len(ids) == len(set(ids))
    # applying a batch again changes nothing
    before = sorted(map(tuple, up.hosts().collect()), key=key)
    up.apply(read_table(spark, folder, "inv_host_intake"), 0)
    assert sorted(map(tuple, up.hosts().collect()), key=key) == before


def test_change_report(spark):
    from fleetbook.plans.inventory import Inventory
    from fleetbook.sources.tables import read_inventory
    folder = data_dir("odd")
    tables = read_inventory(spark, folder)
    after_hosts = jobs.upsert_host_intake(spark, folder)
    before = {r["host"]: r for r in Inventory(tables).host_maps.collect()}
    after = {r["host"]: r for r in Inventory(tables.replace(host=after_hosts)).host_maps.collect()}
    expected = {}
    for h in set(before) | set(after):
        b, a = before.get(h), after.get(h)
        if b is None:
            expected[h] = ("added", None, a["vars_json"])
        elif a is None:
            expected[h] = ("removed", b["vars_json"], None)
        elif b["status"] != a["status"] or (b["vars_json"] and json.loads(b["vars_json"])) != \
                (a["vars_json"] and json.loads(a["vars_json"])):
            expected[h] = ("changed", b["vars_json"], a["vars_json"])
    got = {r["host"]: (r["change"], r["before_json"], r["after_json"])
           for r in jobs.inventory_change_report(spark, folder).collect()}
    assert got.keys() == expected.keys() and got
    for h, (c, b, a) in got.items():
        assert c == expected[h][0]
        assert (b and json.loads(b)) == (expected[h][1] and json.loads(expected[h][1]))
        assert (a and json.loads(a)) == (expected[h][2] and json.loads(expected[h][2]))


def test_late_rows_of_a_busy_address(spark):
    """One address with most rows, ties in both times, and changes hours apart."""
    rng = random.Random(5)
    start = dt.datetime(2026, 3, 1)
    rows = []
    for i in range(600):
        changed = start + dt.timedelta(minutes=rng.randrange(600))
        late = dt.timedelta(minutes=rng.choice([0, 0, 1, 30, 200]))
        rows.append((i, changed, changed + late, "busy" if i % 3 else f"h{i % 7}"))
    feed = spark.createDataFrame(rows + rows[:50], "change_id BIGINT, changed_at TIMESTAMP, received_at TIMESTAMP, host STRING")
    expected = {}
    for i, changed, received, host in rows:
        newer = [j for j, c, r, h in rows if h == host and c > changed and r < received]
        if newer:
            expected[i] = (host, min(newer), int((received - changed).total_seconds()))
    assert {r[0]: tuple(r)[1:] for r in I.late_intake_rows(feed).collect()} == expected


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_lookups_as_of_their_time(spark, scale):
    folder = data_dir(scale)
    rows = lambda name: set(read_table(spark, folder, name).collect())
    groups = {g.id for g in rows("inv_group") if g.enabled == 1}
    linked = {r.host_id for r in rows("inv_hostgroups") if r.group_id in groups}
    addresses = {h.host for h in rows("inv_host") if h.id in linked}
    now = {r.host: r.vars_json for r in jobs.host_variable_maps(spark, folder).collect() if r.status == "ok"}
    changes = {}
    for r in rows("inv_host_intake"):
        if reason(r) is None:
            changes.setdefault(r.host, []).append(r)
    expected = {}
    for r in rows("inv_lookups"):
        if r.kind != "host":
            continue
        past = [c for c in changes.get(r.target, []) if c.changed_at <= r.requested_at]
        last = max(past, key=lambda c: (c.changed_at, c.change_id), default=None)
        value = json.loads(now[r.target]) if last is None and r.target in now else None
        if last is not None and last.op == "upsert" and last.enabled == 1 and r.target in addresses:
            value = {} if blank(last.variables) else json.loads(last.variables)
            value = value | {"inventory_hostname": last.hostname} if isinstance(value, dict) else None
        expected[r.request_id] = (r.target, value is not None, last and last.change_id, value or {})
    got = {r.request_id: (r.target, r.found, r.change_id, json.loads(r.vars_json))
           for r in jobs.replay_lookups_as_of(spark, folder).collect()}
    assert got == expected and any(c for _, _, c, _ in got.values())
