"""Profiles against plain-Python counts over whole small tables."""

import json
from collections import Counter, defaultdict

import pytest

from fleetbook.plans import jobs
from fleetbook.sources.tables import read_table

from .conftest import data_dir


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request):
    return data_dir(request.param)


def test_retries(spark, folder):
    rows = read_table(spark, folder, "inv_lookups").collect()
    hour = lambda r: r.requested_at and r.requested_at.replace(minute=0, second=0, microsecond=0)
    n, ids = Counter((r.client, hour(r)) for r in rows), defaultdict(set)
    for r in rows:
        ids[r.client, hour(r)].add(r.request_id)
    got = {(r.client, r.hour_start): (r.n_rows, r.n_requests, r.n_retries)
           for r in jobs.lookup_retry_profile(spark, folder).collect()}
    assert got == {k: (n[k], len(ids[k]), n[k] - len(ids[k])) for k in n}


def test_source_quality(spark, folder):
    rows = read_table(spark, folder, "inv_host_intake").collect()
    bad = {r.change_id for r in jobs.intake_quarantine(spark, folder).collect()}
    late = {r.change_id for r in jobs.late_intake_rows(spark, folder).collect()}
    for r in jobs.intake_source_quality(spark, folder).collect():
        own = [x.change_id for x in rows if x.source == r.source]
        shares = (sum(i in bad for i in own), sum(i in late for i in own), len(own) - len(set(own)),
                  len(own) - len(set(own) - bad - late))
        assert (r.n_rows, r.quarantined_share, r.late_share, r.resent_share, r.bad_share) == \
            (len(own), *(pytest.approx(s / len(own)) for s in shares))


def value_of(text):
    """Parsed JSON with numbers as they compare, or the text itself when it is no JSON."""
    def refuse(word):
        raise ValueError(word)
    if text is None or not text.strip():
        return "json", "{}"
    try:
        return "json", json.dumps(json.loads(text, parse_int=float, parse_constant=refuse), sort_keys=True)
    except ValueError:
        return "text", text


def test_variable_ages(spark, folder):
    history = defaultdict(set)
    for r in read_table(spark, folder, "inv_host_revisions").collect():
        history[r.host_id].add((r.revised_at, r.revision_id, r.variables))
    rows = jobs.host_variable_ages(spark, folder).collect()
    assert len(rows) == jobs.active_hosts(spark, folder).count()
    for r in rows:
        since, changes, last = None, -1, None
        for at, _, text in sorted(history[r.host_id], key=lambda x: x[:2]):
            if value_of(text) != last:
                since, changes, last = at, changes + 1, value_of(text)
        assert (r.unchanged_since, r.n_changes) == (since, max(changes, 0)), r.host_id


def test_overlaps_and_drift(spark, folder):
    members, addresses = defaultdict(set), defaultdict(set)
    for r in jobs.active_memberships(spark, folder).collect():
        members[r.group_id].add(r.host_id)
        addresses[r.group_id].add(r.host)
    got = {(r.group_a, r.group_b): (r.n_a, r.n_b, r.n_common, round(r.similarity, 9))
           for r in jobs.group_overlaps(spark, folder).collect()}
    assert got == {(a, b): (len(x), len(y), len(x & y), round(len(x & y) / len(x | y), 9))
                   for a, x in members.items() for b, y in members.items() if a < b and x & y}
    values = defaultdict(dict)
    for r in jobs.host_variable_pairs(spark, folder).collect():
        values[r.var_key][r.host] = value_of(r.value_json)
    expected = set()
    for group, hosts in addresses.items():
        for key, held in values.items():
            own = {h: held[h] for h in hosts if h in held}
            top, n = Counter(own.values()).most_common(1)[0] if own else (None, 0)
            if n * 2 > len(own):
                expected |= {(group, h, key, v, top, n, len(own)) for h, v in own.items() if v != top}
    assert {(r.group_id, r.host, r.var_key, value_of(r.value_json), value_of(r.common_json), r.n_agree, r.n_set)
            for r in jobs.group_variable_drift(spark, folder).collect()} == expected
