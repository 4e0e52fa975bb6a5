"""Import of a listing document against Python's own JSON parser."""

import json
import os

import pytest
from fleetbook.plans import jobs
from tests.fixtures import EXPECTED_DOCUMENT, golden, write_tables
from tests.test_listing import document

FACT = "inventory_hostname"

# A made-up document with marks and brackets inside names, escapes, nested values and an address without variables.
ODD_DOCUMENT = {
    'a "quoted" {group}': {"hosts": ["h1", "h\\2", "h1"], "vars": {"hosts": ["x"], "deep": [{"vars": {"children": 1}}, "a\\\"b"], "n": 1.5}},
    "plain": {"children": ['a "quoted" {group}', "empty"], "vars": [1, {"k": None}, "]"]},
    "empty": {}, "word": {"vars": "text: {\"}"}, "number": {"vars": -2.5}, "tab\tü": {"hosts": [], "vars": {}},
    "_meta": {"other": {"h9": {"x": 1}}, "hostvars": {"h1": {FACT: "one", "hostvars": {"h7": 1}, "list": ["\\", "\""]}, "h\\2": {FACT: None},
                                                      "h3": {"a": {FACT: "inner"}}}},
}


def expected(doc):
    rows = set()
    canon = lambda v: json.dumps(v, sort_keys=True)
    for name, entry in doc.items():
        if name == "_meta":
            continue
        rows.add(("inv_group", name, "", None, canon(entry["vars"]) if "vars" in entry else None))
        rows |= {("inv_hostgroups", h, name, None, None) for h in entry.get("hosts", [])}
        rows |= {("inv_childgroups", c, name, None, None) for c in entry.get("children", [])}
    hostvars = doc["_meta"]["hostvars"]
    for host in {r[1] for r in rows if r[0] == "inv_hostgroups"} | hostvars.keys():
        own = hostvars.get(host)
        rows.add(("inv_host", host, "", own and own.get(FACT), own and canon({k: v for k, v in own.items() if k != FACT})))
    return rows


def imported(rows):
    got = [(r.table_name, r["name"], r.group_name, r.hostname, r.variables and json.dumps(json.loads(r.variables), sort_keys=True))
           for r in rows.collect()]
    assert len(got) == len(set(got))
    return set(got)


def test_listing_of_the_imported_tables_is_the_document(spark, workdir):
    folder = write_tables(spark, golden(), os.path.join(workdir, "tables"))
    out = os.path.join(workdir, "import")
    assert imported(jobs.import_inventory_document(spark, folder, out_dir=out)) == expected(EXPECTED_DOCUMENT)
    again = document(spark, os.path.join(out, "tables"), os.path.join(workdir, "again"))
    for entry in (*again.values(), *EXPECTED_DOCUMENT.values()):
        for key in ("hosts", "children"):
            if isinstance(entry.get(key), list):
                entry[key] = sorted(entry[key])
    assert again == EXPECTED_DOCUMENT
