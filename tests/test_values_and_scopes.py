"""Comparison of JSON values and names, and limit scopes, on hand-made rows."""

import json
import os

import pytest
from pyspark.sql import functions as F

from fleetbook.functions.jsonvars import canonical_value
from fleetbook.functions.text import name_key
from fleetbook.operators import graph, lookups
from fleetbook.plans import jobs
from tests.fixtures import golden, write_tables

# Each group holds spellings of one value; no two groups hold the same value.
VALUES = [
    ["1", "1.0", "1e0", "10E-1", "0.1e1"], ["0", "-0.0", "0e5", "-0e0"], ["100", "1e2", "100.00"], ["1e7", "10000000"],
    ["0.0000000015", "1.5e-9"], ["-2.5", "-25e-1"], ["9007199254740993"], ["9007199254740992", "9007199254740992.0"],
    ["12345678901234567890"], ["12345678901234567891"], ["1e300"], ["1.25e12", "1250000000000"], ["1234567.5e1", "12345675"],
    ['"1.0"'], ['"1"'], ['"1e0"'], ["true"], ["null"], ["{}"], ["[]"], ['[1,{"b":1,"a":[1,"1.0"]}]', '[1e0, {"a": [1.0, "1.0"], "b": 1.0}]'],
    ['{"b":"x\\\\\\" 1.0","c":1}', '{"c":1e0,"b":"x\\\\\\" 1.0"}'], ['{"b":"x\\\\\\" 1","c":1}'], ['"\\\\"'], ['{"k1.0":2}', '{"k1.0":2e0}'],
    ['[1,2]', '[1.0,2.0]'], ['[2,1]'], ['"' + "a\\n1.0E5\\\\" * 3000 + '"'],
]


def test_equal_values_share_one_form_and_others_do_not(spark):
    rows = [(i, text) for i, group in enumerate(VALUES) for text in group]
    forms = spark.createDataFrame(rows, "n int, t string").select("n", canonical_value(F.parse_json("t")).alias("form")).distinct()
    got = sorted((r.n, r.form) for r in forms.collect())
    assert [n for n, _ in got] == list(range(len(VALUES)))
    assert len({form for _, form in got}) == len(VALUES)
    # What comes out is still JSON with the value it came from.
    assert all(json.loads(form, parse_int=float) == json.loads(VALUES[n][0], parse_int=float) for n, form in got)


@pytest.mark.parametrize("a, b, same", [("web", "Web  ", True), ("web \n", "web\n", False), ("web\t", "web", False), (" web", "web", False),
                                        ("straße", "STRASSE", True), ("", "  ", True)])
def test_names_compare_without_case_and_trailing_spaces_only(spark, a, b, same):
    row = spark.range(1).select((name_key(F.lit(a)) == name_key(F.lit(b))).alias("same")).first()
    assert row.same is same


def test_a_scope_search_visits_only_what_its_groups_reach(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(60)], "parent_id long, child_id long")
    start = spark.createDataFrame([(55,)], "group_id long")
    assert sorted(tuple(r) for r in graph.descendants(edges, start).collect()) == [(55, 55 + i, i) for i in range(1, 6)]
    groups = spark.createDataFrame([(i, f"g{i}", None) for i in range(61)], "id long, name string, variables string")
    asked = spark.createDataFrame([("g0",), ("g59",), ("G1",)], "target string")
    got = {}
    for r in lookups.scope_groups(asked, groups, edges).collect():
        got.setdefault(r.target, set()).add(r.group_id)
    assert got == {"g0": set(range(61)), "g59": {59, 60}}


def test_limit_requests_over_cycles_shared_names_and_addresses(spark, workdir):
    tables = golden(
        inv_group=[(1, "a", None, 1), (2, "b", None, 1), (3, "c", None, 1), (4, "b", None, 1), (5, "off", None, 0)],
        inv_host=[(1, "h1", "x", None, 1), (2, "h2", "y", None, 1), (3, "a", "z", None, 1), (4, "h4", "w", None, 0)],
        inv_hostgroups=[(1, 1, 1), (2, 2, 2), (3, 3, 3), (4, 3, 4), (5, 4, 1), (6, 1, 5)],
        inv_childgroups=[(1, 2, 1), (2, 3, 2), (3, 1, 3), (4, 5, 1)],
        inv_lookups=[(n, None, kind, target, "tool") for n, kind, target in [
            (1, "limit", "a"), (2, "limit", "b"), (3, "limit", "h2"), (4, "limit", "off"), (5, "limit", "A"), (6, "host", "a"), (1, "limit", "a")]])
    folder = write_tables(spark, tables, os.path.join(workdir, "tables"))
    got = sorted(tuple(r) for r in jobs.limit_scope_hosts(spark, folder).collect())
    everyone = [(1, "h1"), (2, "h2"), (3, "a")]
    assert got == [(request, *host) for request in (1, 2) for host in everyone] + [(3, 2, "h2")]
