"""Reports that compare values leave out early what cannot differ."""

import datetime as dt

from fleetbook.functions.jsonvars import FACT_KEY
from fleetbook.operators import lookups as L
from fleetbook.session import prepare


def test_only_changed_addresses_are_followed_through_time(spark, monkeypatch):
    at = lambda s: dt.datetime(2026, 3, 1, 0, 0, s)
    answered = spark.createDataFrame(
        [(i, "host", target, 7, at(20), at(25)) for i, target in enumerate(["a", "b", "b", "c"])],
        "request_id BIGINT, kind STRING, target STRING, snapshot_id BIGINT, created_at TIMESTAMP, answered_at TIMESTAMP")
    changes = spark.createDataFrame(
        [(1, "a", "upsert", at(10), at(30), "host-a", '{"x":2}', 1), (2, "c", "upsert", at(5), at(6), "host-c", "{}", 1)],
        "change_id BIGINT, host STRING, op STRING, changed_at TIMESTAMP, received_at TIMESTAMP, hostname STRING, variables STRING, enabled INT")
    maps = spark.createDataFrame([(h, "ok", '{"x":1}') for h in "abc"], "host STRING, status STRING, vars_json STRING")
    followed, in_force = [], L._in_force

    def watched(asked, *rest):
        followed.append({r.target for r in asked.collect()})
        return in_force(asked, *rest)

    monkeypatch.setattr(L, "_in_force", watched)
    got = L.outdated_answers(answered, changes, maps, maps.select("host"), FACT_KEY).collect()
    assert followed == [{"a", "c"}, {"a", "c"}]
    assert [(r.request_id, r.change_id, r.served_json) for r in got] == [(0, 1, '{"x":1}')]
