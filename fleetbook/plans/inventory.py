"""The inventory pipeline as lazily built DataFrames over one table state.

Each property is a DataFrame defined from the ones before it; nothing runs
until an action, with one exception: three group-level tables (the groups
with active members, the surviving nesting edges and the emitted groups) are
written once to the checkpoint folder. They hold one row per group or edge,
not per host, and nearly every report reuses them several times; reading the
written copy keeps the membership join and the group table from being
re-derived at each use, which Catalyst prunes differently each time and so
could not share, and a lost executor recomputes from them, not from the start.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame

from fleetbook.functions.jsonvars import FACT_KEY
from fleetbook.operators import assemble, graph, relations as R, variables as V
from fleetbook.session import checkpoint_dir
from fleetbook.sources.tables import InventoryTables


class Inventory:
    """Derived relations of one inventory state (four source tables)."""

    def __init__(self, tables: InventoryTables, fact_key: str = FACT_KEY):
        self.tables = tables
        self.fact_key = fact_key

    @property
    def spark(self):
        return self.tables.group.sparkSession

    @cached_property
    def memberships(self) -> DataFrame:
        """The active memberships without the hosts' variables, which are read once per host instead."""
        t = self.tables
        return R.active_memberships(t.group, t.host, t.hostgroups).drop("host_vars")

    @cached_property
    def groups_present(self) -> DataFrame:
        """Ids of the groups with active members (one row per group), materialized once."""
        checkpoint_dir(self.spark)
        return R.groups_with_hosts(self.memberships).checkpoint(eager=True)

    @cached_property
    def named_edges(self) -> DataFrame:
        return R.named_child_edges(self.tables.group, self.tables.childgroups)

    @cached_property
    def surviving_edges(self) -> DataFrame:
        return R.surviving_child_edges(self.named_edges, self.groups_present).checkpoint(eager=True)

    @cached_property
    def active_hosts(self) -> DataFrame:
        return R.active_hosts(self.memberships, self.tables.host)

    @cached_property
    def emitted(self) -> DataFrame:
        return R.emitted_groups(self.tables.group, self.groups_present, self.surviving_edges).checkpoint(eager=True)

    @cached_property
    def host_lists(self) -> DataFrame:
        return R.group_host_lists(self.memberships)

    @cached_property
    def child_lists(self) -> DataFrame:
        return R.group_child_lists(self.surviving_edges)

    @cached_property
    def group_vars(self) -> DataFrame:
        return V.group_variables(self.emitted, self.tables.group)

    @cached_property
    def entries(self) -> DataFrame:
        return assemble.group_entries(self.heads, self.memberships)

    @cached_property
    def heads(self) -> DataFrame:
        return assemble.entry_heads(self.emitted, self.groups_present, self.child_lists, self.group_vars)

    @cached_property
    def host_maps(self) -> DataFrame:
        return V.host_variable_maps(self.active_hosts, self.fact_key)

    @cached_property
    def invalid(self) -> DataFrame:
        t = self.tables
        return V.invalid_variables(t.group, t.host, self.active_hosts, self.emitted)

    @cached_property
    def snapshot_rows(self) -> DataFrame:
        return assemble.snapshot_rows(self.entries, self.host_maps)

    @cached_property
    def effective(self) -> DataFrame:
        return graph.effective_host_groups(self.memberships, self.surviving_edges, self.tables.hostgroups.count())

    def host_maps_public(self) -> DataFrame:
        return self.host_maps.select("host", "host_id", "status", "vars_json")
