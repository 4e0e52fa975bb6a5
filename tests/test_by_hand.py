"""Relational and audit jobs on one small, dirty inventory, with the expected rows written out by hand."""

import pytest

from fleetbook.plans import jobs
from tests.fixtures import golden, write_tables

LONG = "x" * 256
# Made-up rows: names that clash, a null name, repeated rows, pairs under two ids, links to nothing.
TABLES = golden(
    inv_group=[(1, "web", None, 1), (2, "Web ", None, 1), (3, "db.primary", None, 1), (4, "db_primary", None, 1),
               (5, "old", None, 0), (6, "empty", None, 1), (7, None, None, None), (8, "web\n", None, 2)],
    inv_host=[(1, "10.0.0.1", "beta", None, 1), (2, "10.0.0.2", "Alpha", None, 1), (3, "10.0.0.3", None, None, 1),
              (4, "10.0.0.1 ", "gamma", None, 1), (5, "h5", "BETA", None, 0), (6, "h6", LONG, None, 1), (7, "h7", "delta", None, 1)],
    inv_hostgroups=[(1, 1, 1), (1, 1, 1), (2, 1, 1), (3, 2, 1), (4, 3, 1), (5, 3, 3), (6, 99, 1), (7, 1, 98), (8, 7, 5)],
    inv_childgroups=[(1, 3, 1), (2, 3, 1), (3, 6, 1), (4, 5, 1), (5, 1, 97), (6, 1, 3)],
    inv_lookups=[(n, None, kind, target, "tool") for n, kind, target in [
        (1, "host", "b"), (2, "host", "a"), (2, "host", "a"), (3, "host", "a"), (4, "host", "c"), (5, "limit", "c"), (6, "host", "A")]])

EXPECTED = {
    "enabled_hosts": ("id host", {(1, "10.0.0.1"), (2, "10.0.0.2"), (3, "10.0.0.3"), (4, "10.0.0.1 "), (6, "h6"), (7, "h7")}),
    "ordered_memberships": ("pos host_id group_id", {(1, 3, 3), (2, 3, 1), (3, 2, 1), (4, 1, 1)}),
    "ordered_child_edges": ("pos parent_id child_id", {(1, 3, 1), (2, 1, 3)}),
    "distinct_child_edges": ("child_id parent_id n_rows min_id", {(3, 1, 2, 1), (6, 1, 1, 3), (5, 1, 1, 4), (1, 97, 1, 5), (1, 3, 1, 6)}),
    "dropped_groups": ("group_id reason", {(2, "empty"), (4, "empty"), (5, "disabled"), (6, "empty"), (7, "disabled"), (8, "disabled")}),
    "dropped_child_edges": ("parent_id child_id reason", {(1, 6, "child_without_hosts"), (1, 5, "disabled_group"), (97, 1, "missing_group")}),
    "host_group_counts": ("n_groups n_hosts", {(1, 2), (2, 1)}),
    "ungrouped_hosts": ("host_id reason n_links", {(4, "no_links", 0), (6, "no_links", 0), (7, "no_enabled_group", 1)}),
    "sanitized_group_names": ("id safe_name n_sharing", {(1, "web", 1), (2, "Web_", 1), (3, "db_primary", 2), (4, "db_primary", 2),
                                                         (5, "old", 1), (6, "empty", 1), (7, None, 1), (8, "web_", 1)}),
    "top_looked_up_addresses": ("rank target n_requests share", {(1, "a", 2, 0.4), (2, "A", 1, 0.2), (3, "b", 1, 0.2), (4, "c", 1, 0.2)}),
    "duplicate_keys": ("table_name rule id key_value", {
        ("inv_group", "group_name", 1, "WEB"), ("inv_group", "group_name", 2, "WEB"),
        ("inv_host", "host", 1, "10.0.0.1"), ("inv_host", "host", 4, "10.0.0.1"),
        ("inv_host", "hostname", 1, "BETA"), ("inv_host", "hostname", 5, "BETA"),
        ("inv_hostgroups", "primary", 1, "1"), ("inv_hostgroups", "membership", 1, "1,1"), ("inv_hostgroups", "membership", 2, "1,1"),
        ("inv_childgroups", "nesting", 1, "3,1"), ("inv_childgroups", "nesting", 2, "3,1")}),
    "orphan_links": ("table_name id column missing_id", {("inv_hostgroups", 6, "host_id", 99), ("inv_hostgroups", 7, "group_id", 98),
                                                         ("inv_childgroups", 5, "parent_id", 97)}),
    "invalid_columns": ("table_name id rule", {("inv_group", 7, "null:name"), ("inv_group", 7, "null:enabled"),
                                               ("inv_host", 3, "null:hostname"), ("inv_host", 6, "too_long:hostname")}),
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    return write_tables(spark, TABLES, str(tmp_path_factory.mktemp("dirty") / "tables"))


@pytest.mark.parametrize("name", EXPECTED)
def test_rows(spark, folder, name):
    columns, rows = EXPECTED[name]
    got = [tuple(r) for r in getattr(jobs, name)(spark, folder).select(*columns.split()).collect()]
    assert sorted(got, key=str) == sorted(rows, key=str)


def test_loading_refuses_only_names_that_clash(spark, folder):
    got = jobs.load_constrained_tables(spark, folder).where("table_name = 'inv_group'").collect()
    assert {r.id for r in got if r.accepted} >= {1, 3, 4, 5, 6, 8}
    assert not {r.id for r in got if r.accepted} & {2, 7}
