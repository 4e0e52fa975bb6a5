"""The listing on a hand-built inventory, its edge cases, and snapshots."""

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from fleetbook.plans import jobs
from fleetbook.sources.tables import read_inventory
from tests.fixtures import EXPECTED_DOCUMENT, golden, write_tables

NOW = dt.datetime(2026, 3, 15, 12, 0, tzinfo=dt.timezone.utc)


def document(spark, folder, workdir):
    rows = jobs.list_inventory_document(spark, folder, out_dir=os.path.join(workdir, "doc"))
    text = "".join(r["fragment"] for r in rows.orderBy("seq").collect())
    return json.loads(text)


@pytest.fixture()
def gold(spark, workdir):
    return write_tables(spark, golden(), os.path.join(workdir, "golden"))


def test_golden_document(spark, gold, workdir):
    assert document(spark, gold, workdir) == EXPECTED_DOCUMENT


def test_golden_document_file_is_valid_json(spark, gold, workdir):
    out = os.path.join(workdir, "doc-text")
    from fleetbook.operators import assemble
    from fleetbook.plans.inventory import Inventory
    inv = Inventory(read_inventory(spark, gold))
    assemble.write_document(assemble.document_fragments(inv.heads, inv.memberships, inv.host_maps), out)
    text = "\n".join(l.rstrip("\n") for f in sorted(os.listdir(out)) if f.startswith("part-")
                     for l in open(os.path.join(out, f), encoding="utf-8"))
    assert json.loads(text) == EXPECTED_DOCUMENT


def test_golden_lookups(spark, gold):
    maps = {r["host"]: r for r in jobs.host_variable_maps(spark, gold).collect()}
    assert "zulu" not in maps and "10.0.0.4" not in maps and "DB.example.test" not in maps
    assert json.loads(maps["db.example.test"]["vars_json"]) == {"inventory_hostname": "mike", "opt": None}


def test_empty_tables(spark, workdir):
    empty = {k: [] for k in golden()}
    folder = write_tables(spark, empty, os.path.join(workdir, "empty"))
    assert document(spark, folder, workdir) == {"_meta": {"hostvars": {}}}


@pytest.mark.parametrize("change,check", [
    # a group without variables or children keeps its hosts
    ({"inv_group": [(2, "db", None, 1)]}, lambda d: d["db"] == {"hosts": ["db.example.test", "10.0.0.1"]}),
    # a host addressed 'hosts' is an ordinary host
    ({"inv_host": [(8, "hosts", "hotel", None, 1)], "inv_hostgroups": [(10, 8, 7)]},
     lambda d: d["edge"]["hosts"] == ["10.0.0.7", "hosts"] and d["_meta"]["hostvars"]["hosts"] == {"inventory_hostname": "hotel"}),
    # group variables that are not objects are kept as they are
    ({"inv_group": [(1, "web", "[1]", 1)]}, lambda d: d["web"]["vars"] == [1]),
    ({"inv_group": [(1, "web", "null", 1)]}, lambda d: "vars" in d["web"] and d["web"]["vars"] is None),
    # repeated keys: the last one wins; 1.0 is the number 1
    ({"inv_host": [(1, "10.0.0.1", "zulu", '{"a":1,"a":2,"b":1.0}', 1)]},
     lambda d: d["_meta"]["hostvars"]["10.0.0.1"] == {"a": 2, "b": 1, "inventory_hostname": "zulu"}),
    # a cycle keeps both edges
    ({"inv_childgroups": [(9, 7, 1)]}, lambda d: d["web"]["children"] == ["edge"] and d["edge"]["children"] == ["web"]),
])
def test_edge_cases(spark, workdir, change, check):
    tables = golden()
    for name, rows in change.items():
        keep = {r[0] for r in rows}
        tables[name] = [r for r in tables[name] if r[0] not in keep] + rows
    folder = write_tables(spark, tables, os.path.join(workdir, "case"))
    assert check(document(spark, folder, workdir))


def test_fact_key_alias(spark, gold):
    maps = {r["host"]: json.loads(r["vars_json"]) for r in jobs.host_variable_maps(spark, gold, fact_key="alias").collect()}
    assert maps["db.example.test"] == {"inventory_hostname": "stale", "opt": None, "alias": "mike"}


def test_group_named_meta_fails(spark, workdir):
    tables = golden()
    tables["inv_group"] = [(2, "_meta", "{}", 1) if r[0] == 2 else r for r in tables["inv_group"]]
    folder = write_tables(spark, tables, os.path.join(workdir, "meta"))
    assert {r["group_name"] for r in jobs.group_entries(spark, folder).collect()} >= {"_meta"}
    with pytest.raises(ValueError):
        jobs.list_inventory_document(spark, folder, out_dir=os.path.join(workdir, "doc"))


def test_export_json_lines(spark, gold, workdir):
    out = os.path.join(workdir, "export")
    rows = jobs.export_inventory_json(spark, gold, out_dir=out).collect()
    records = {(r["kind"], r["name"]): r["record"] for r in rows}
    for name, entry in EXPECTED_DOCUMENT.items():
        if name == "_meta":
            continue
        rec = json.loads(records[("group", name)])
        assert rec == dict(entry, group=name)
    for host, vars_ in EXPECTED_DOCUMENT["_meta"]["hostvars"].items():
        assert json.loads(records[("host", host)]) == {"host": host, "vars": vars_}

    def sorted_everywhere(v):
        if isinstance(v, dict):
            return list(v) == sorted(v) and all(sorted_everywhere(x) for x in v.values())
        if isinstance(v, list):
            return all(sorted_everywhere(x) for x in v)
        return True

    assert all(sorted_everywhere(json.loads(r)) for r in records.values())
    with pytest.raises(Exception):
        jobs.export_inventory_json(spark, gold, out_dir=out)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_document_equals_entries_and_hostvars(spark, workdir, scale):
    """The fragment-built document equals one assembled from the entry tables."""
    from tests.conftest import data_dir
    folder = data_dir(scale)
    got = document(spark, folder, workdir)
    expected = {}
    for r in jobs.group_entries(spark, folder).collect():
        # a key is left out only when its column is null; JSON null variables stay
        entry = {}
        if r["hosts"] is not None:
            entry["hosts"] = r["hosts"]
        if r["children"] is not None:
            entry["children"] = r["children"]
        if r["vars_json"] is not None:
            entry["vars"] = json.loads(r["vars_json"])
        expected[r["group_name"]] = entry
    hostvars = {r["host"]: json.loads(r["vars_json"])
                for r in jobs.host_variable_maps(spark, folder).collect() if r["status"] == "ok"}
    expected["_meta"] = {"hostvars": hostvars}
    assert got == expected
