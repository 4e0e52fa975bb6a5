"""Summaries and audits against counts over the tables and reports that they sum up."""

import math
from collections import Counter

import pytest

from fleetbook.plans import jobs
from fleetbook.sources.tables import CORE_TABLES, read_table

from .conftest import data_dir
from .test_profiles import value_of


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request):
    return data_dir(request.param)


def test_counts_and_staged_copies(spark, folder):
    counts = jobs.inventory_counts(spark, folder).first()
    invalid = jobs.invalid_variables(spark, folder).where("emitted").count()
    assert tuple(counts) == (*(f(spark, folder).count() for f in (
        jobs.emitted_groups, jobs.active_hosts, jobs.active_memberships, jobs.surviving_child_edges)), invalid)
    tables = {t: read_table(spark, folder, t).collect() for t in CORE_TABLES}
    assert {tuple(r) for r in jobs.stage_source_tables(spark, folder).collect()} == {
        (t, len(rows), len({r.id for r in rows})) for t, rows in tables.items()}


def test_audit_holds_every_violation(spark, folder):
    rules = Counter((r.table_name, r.id, r.rule) for r in jobs.audit_inventory_integrity(spark, folder).collect())
    expected = {(r.table_name, r.id, r.rule) for report in (jobs.duplicate_keys, jobs.invalid_columns, jobs.invalid_variables)
                for r in report(spark, folder).collect()}
    expected |= {(r.table_name, r.id, f"orphan:{r.column}") for r in jobs.orphan_links(spark, folder).collect()}
    assert rules == Counter(expected)


def test_estimates(spark, folder):
    values = {}
    for r in jobs.host_variable_pairs(spark, folder).collect():
        values.setdefault(r.var_key, set()).add(value_of(r.value_json))
    got = {r.var_key: r.n_values_est for r in jobs.approx_distinct_values_per_key(spark, folder).collect()}
    assert got == {k: pytest.approx(len(v), rel=0.05) for k, v in values.items()}
    sizes = sorted(r.n_hosts for r in jobs.group_size_report(spark, folder).collect())
    for r in jobs.approx_group_size_quantiles(spark, folder).collect():
        rank = math.ceil(r.q * len(sizes)) - 1
        assert sizes[max(rank - 1, 0)] <= r.value <= sizes[min(rank + 1, len(sizes) - 1)]
