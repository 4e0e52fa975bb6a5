"""Whole jobs over a folder of inventory tables: one function per report.

Each job takes a session and the folder holding the tables as Parquet files
(``inv_group.parquet`` and so on) and returns a DataFrame. Jobs that write
(snapshots, exports, staged copies) write into a new folder under the
session's checkpoint folder and return what they wrote, read back.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetbook import session as S
from fleetbook.functions.jsonvars import FACT_KEY, canonical_json
from fleetbook.functions.text import name_key
from fleetbook.operators import approx as A, assemble, graph, intake as I, lookups as L, quality as Q
from fleetbook.operators import growth, impact, importing, inheritance, learn, loading, profiles, refresh, relations as R, variables as V
from fleetbook.plans import snapshot as snap, updates
from fleetbook.plans.inventory import Inventory
from fleetbook.streaming import jobs as ST
from fleetbook.sources.tables import CORE_TABLES, read_inventory, read_table, stage_tables


def _inv(spark: SparkSession, sf_dir: str, fact_key: str = FACT_KEY) -> Inventory:
    S.prepare(spark)
    return Inventory(read_inventory(spark, sf_dir), fact_key)


def _now() -> datetime:
    return datetime.now(timezone.utc)


# --- relational core -------------------------------------------------------

def enabled_hosts(spark, sf_dir):
    return R.enabled_hosts(read_table(spark, sf_dir, "inv_host"))


def enabled_groups(spark, sf_dir):
    return R.enabled_groups(read_table(spark, sf_dir, "inv_group"))


def active_memberships(spark, sf_dir):
    t = read_inventory(spark, sf_dir)
    return R.active_memberships(t.group, t.host, t.hostgroups)


def ordered_memberships(spark, sf_dir):
    return R.ordered_memberships(_inv(spark, sf_dir).memberships)


def named_child_edges(spark, sf_dir):
    return _inv(spark, sf_dir).named_edges


def surviving_child_edges(spark, sf_dir):
    return _inv(spark, sf_dir).surviving_edges


def distinct_child_edges(spark, sf_dir):
    return R.distinct_child_edges(read_table(spark, sf_dir, "inv_childgroups"))


def ordered_child_edges(spark, sf_dir):
    return R.ordered_child_edges(_inv(spark, sf_dir).surviving_edges)


def active_hosts(spark, sf_dir):
    return _inv(spark, sf_dir).active_hosts


def emitted_groups(spark, sf_dir):
    return _inv(spark, sf_dir).emitted


def group_host_lists(spark, sf_dir):
    return _inv(spark, sf_dir).host_lists


def group_child_lists(spark, sf_dir):
    return _inv(spark, sf_dir).child_lists


def dropped_groups(spark, sf_dir):
    inv = _inv(spark, sf_dir)
    return R.dropped_groups(inv.tables.group, inv.emitted)


def dropped_child_edges(spark, sf_dir):
    inv = _inv(spark, sf_dir)
    return R.dropped_child_edges(inv.tables.group, inv.tables.childgroups, inv.surviving_edges)


def multi_parent_groups(spark, sf_dir):
    return R.multi_parent_groups(_inv(spark, sf_dir).named_edges)


def host_group_counts(spark, sf_dir):
    return R.host_group_counts(_inv(spark, sf_dir).active_hosts)


def ungrouped_hosts(spark, sf_dir):
    inv = _inv(spark, sf_dir)
    return R.ungrouped_hosts(inv.tables.host, inv.tables.hostgroups, inv.active_hosts)


def group_size_report(spark, sf_dir):
    inv = _inv(spark, sf_dir)
    n_hosts = inv.memberships.groupBy("group_id").agg(F.count(F.lit(1)).alias("n_hosts"))
    n_children = (inv.surviving_edges.groupBy(F.col("parent_id").alias("group_id"))
                  .agg(F.count(F.lit(1)).alias("n_children")))
    n_parents = (inv.surviving_edges.groupBy(F.col("child_id").alias("group_id"))
                 .agg(F.count(F.lit(1)).alias("n_parents")))
    states = V.parse_group_variables(inv.tables.group).select(
        F.col("id").alias("group_id"), F.col("state").alias("vars_state"))
    zero = lambda c: F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
    return (inv.emitted.select("group_id", "group_name")
            .join(n_hosts, "group_id", "left").join(n_children, "group_id", "left")
            .join(n_parents, "group_id", "left").join(states, "group_id", "left")
            .select("group_id", "group_name", zero("n_hosts"), zero("n_children"), zero("n_parents"),
                    "vars_state"))


def inventory_counts(spark, sf_dir):
    """One summary row; each figure is a distributed count returned as a scalar."""
    inv = _inv(spark, sf_dir)
    row = (inv.emitted.count(), inv.active_hosts.count(), inv.memberships.count(),
           inv.surviving_edges.count(), inv.invalid.where(F.col("emitted")).count())
    return spark.createDataFrame([row], "n_groups BIGINT, n_hosts BIGINT, n_memberships BIGINT, "
                                        "n_edges BIGINT, n_invalid_emitted BIGINT")


# --- variables -------------------------------------------------------------

def parse_group_variables(spark, sf_dir):
    S.prepare(spark)
    return V.parse_group_variables(read_table(spark, sf_dir, "inv_group"))


def parse_host_variables(spark, sf_dir):
    S.prepare(spark)
    return V.parse_host_variables(read_table(spark, sf_dir, "inv_host"))


def group_variables(spark, sf_dir):
    return _inv(spark, sf_dir).group_vars


def group_entries(spark, sf_dir):
    return _inv(spark, sf_dir).entries


def host_variable_maps(spark, sf_dir, fact_key=FACT_KEY):
    return _inv(spark, sf_dir, fact_key).host_maps_public()


def host_variable_pairs(spark, sf_dir):
    return V.host_variable_pairs(_inv(spark, sf_dir).host_maps).drop("_val")


def group_variable_pairs(spark, sf_dir):
    return V.group_variable_pairs(_inv(spark, sf_dir).group_vars).drop("_val")


def invalid_variables(spark, sf_dir, strict: bool = False):
    """Rows whose variables are no object; in strict mode one that the listing shows fails the job."""
    invalid = _inv(spark, sf_dir).invalid
    if strict and not invalid.where("emitted").isEmpty():
        raise snap.InvalidVariablesError("rows that the listing shows have invalid variables")
    return invalid


def json_validity_profile(spark, sf_dir):
    S.prepare(spark)
    return V.json_validity_profile({n: read_table(spark, sf_dir, n)
                                    for n in ("inv_group", "inv_host", "inv_host_intake")})


def hostname_fact_overrides(spark, sf_dir, fact_key=FACT_KEY):
    return V.hostname_fact_overrides(_inv(spark, sf_dir).active_hosts, fact_key)


def variable_key_usage(spark, sf_dir):
    return V.variable_key_usage(V.host_variable_pairs(_inv(spark, sf_dir).host_maps))


def variable_type_conflicts(spark, sf_dir):
    return V.variable_type_conflicts(V.host_variable_pairs(_inv(spark, sf_dir).host_maps))


# --- nesting graph ---------------------------------------------------------

def group_descendants(spark, sf_dir):
    return graph.descendants(_inv(spark, sf_dir).named_edges)


def effective_host_groups(spark, sf_dir):
    return _inv(spark, sf_dir).effective


def group_scope_sizes(spark, sf_dir):
    return graph.group_scope_sizes(_inv(spark, sf_dir).effective)


def group_depths(spark, sf_dir):
    inv = _inv(spark, sf_dir)
    return graph.group_depths(R.enabled_groups(inv.tables.group), inv.named_edges)


def group_cycles(spark, sf_dir):
    return graph.group_cycles(_inv(spark, sf_dir).named_edges)


def group_graph_components(spark, sf_dir):
    inv = _inv(spark, sf_dir)
    return graph.connected_components(R.enabled_groups(inv.tables.group), inv.named_edges)


def group_host_paths(spark, sf_dir):
    inv = _inv(spark, sf_dir)
    paths = graph.host_group_paths(inv.memberships, inv.surviving_edges)
    names = R.enabled_groups(inv.tables.group).select(F.col("id").alias("group_id"), F.col("name").alias("group_name"))
    return paths.join(names, "group_id").select("host_id", "group_id", "group_name", "path", "depth")


# --- lookups ---------------------------------------------------------------

def _lookups(spark, sf_dir):
    return read_table(spark, sf_dir, "inv_lookups")


def lookup_host_exact(spark, sf_dir):
    inv = _inv(spark, sf_dir)
    return L.lookup_host_exact(_lookups(spark, sf_dir), inv.host_maps).select("target", "found", "vars_json")


def lookup_counts_hourly(spark, sf_dir):
    return L.lookup_counts_hourly(_lookups(spark, sf_dir), _inv(spark, sf_dir).host_maps)


def lookup_hit_rate_daily(spark, sf_dir):
    return L.lookup_hit_rate_daily(_lookups(spark, sf_dir), _inv(spark, sf_dir).host_maps)


def top_looked_up_addresses(spark, sf_dir):
    return L.top_looked_up_addresses(_lookups(spark, sf_dir))


def top_missed_addresses(spark, sf_dir):
    return L.top_missed_addresses(_lookups(spark, sf_dir), _inv(spark, sf_dir).host_maps)


def missed_lookup_alerts(spark, sf_dir, work_dir: str | None = None):
    """Stream the lookup log into alerts per missed address and day; the log is taken as complete."""
    work = work_dir or S.new_work_dir(spark, "alert-stream")
    answers = L.host_answers(_inv(spark, sf_dir).host_maps).select("target")
    answers.write.mode("overwrite").parquet(f"{work}/known")
    alerts = ST.MissedLookupAlerts(spark, work, spark.read.parquet(f"{work}/known"))
    ST.run_missed_alerts(spark, sf_dir, alerts, f"{work}/checkpoint").awaitTermination()
    alerts.close()
    return alerts.alerts()


def limit_scope_hosts(spark, sf_dir):
    inv = _inv(spark, sf_dir)
    lk = _lookups(spark, sf_dir)
    targets = L.limit_targets(lk)
    groups = L.scope_groups(targets, R.enabled_groups(inv.tables.group), inv.surviving_edges)
    return L.limit_scope_hosts(lk, L.resolve_limit_targets(targets, inv.active_hosts, inv.memberships, groups))


def client_lookup_summary(spark, sf_dir):
    inv = _inv(spark, sf_dir)
    lk = _lookups(spark, sf_dir)
    # A scope selects a host exactly when it names an active address or a listed group.
    selecting = inv.active_hosts.select(F.col("host").alias("target")).union(inv.emitted.select("group_name"))
    return L.client_lookup_summary(lk, inv.host_maps, selecting)


def lookup_near_misses(spark, sf_dir):
    return L.lookup_near_misses(_lookups(spark, sf_dir), _inv(spark, sf_dir).host_maps)


# --- integrity -------------------------------------------------------------

def duplicate_keys(spark, sf_dir):
    return Q.duplicate_keys(read_inventory(spark, sf_dir))


def orphan_links(spark, sf_dir):
    return Q.orphan_links(read_inventory(spark, sf_dir))


def invalid_columns(spark, sf_dir):
    return Q.invalid_columns(read_inventory(spark, sf_dir))


def sanitized_group_names(spark, sf_dir):
    return Q.sanitized_group_names(read_table(spark, sf_dir, "inv_group"))


def audit_inventory_integrity(spark, sf_dir, strict: bool = False, out_dir: str | None = None):
    """All violations; written as a table, and in strict mode any violation fails."""
    inv = _inv(spark, sf_dir)
    violations = Q.audit(inv.tables, inv.invalid)
    path = out_dir or S.new_work_dir(spark, "audit")
    violations.write.mode("errorifexists").parquet(path)
    written = spark.read.parquet(path)
    if strict and not written.isEmpty():
        raise ValueError(f"inventory tables have integrity violations; see {path}")
    return written


def load_constrained_tables(spark, sf_dir, out_dir: str | None = None):
    """Keep the rows that a database with the declared keys and references would accept.

    The four accepted tables are written as a folder that every job here can read, the refused
    rows of each with their reason beside it.
    """
    t = read_inventory(spark, sf_dir)
    path = out_dir or S.new_work_dir(spark, "load")
    verdicts = []

    def load(name: str, df: DataFrame, keys: dict, parents: dict) -> DataFrame:
        loading.judged(name, df, keys, parents).write.mode("errorifexists").parquet(f"{path}/judged/{name}")
        rows = spark.read.parquet(f"{path}/judged/{name}")
        accepted = F.col("reason").isNull()
        rows.where(accepted).drop("reason").write.mode("errorifexists").parquet(f"{path}/accepted/{name}.parquet")
        rows.where(~accepted).write.mode("errorifexists").parquet(f"{path}/refused/{name}.parquet")
        verdicts.append(rows.select(F.lit(name).alias("table_name"), "id", accepted.alias("accepted"), "reason"))
        return read_table(spark, f"{path}/accepted", name)

    groups = load("inv_group", t.group, {"_name": name_key(F.col("name"))}, {})
    hosts = load("inv_host", t.host, {"_host": name_key(F.col("host")), "_hostname": name_key(F.col("hostname"))}, {})
    load("inv_hostgroups", t.hostgroups, {"_pair": F.struct("host_id", "group_id")}, {"host_id": hosts, "group_id": groups})
    load("inv_childgroups", t.childgroups, {"_pair": F.struct("child_id", "parent_id")},
         {"child_id": groups, "parent_id": groups})
    return reduce(DataFrame.unionByName, verdicts)


# --- change feed -----------------------------------------------------------

def _intake(spark, sf_dir):
    S.prepare(spark)
    return read_table(spark, sf_dir, "inv_host_intake")


def intake_quarantine(spark, sf_dir, out_dir: str | None = None):
    """Quarantined change rows, written beside the accepted ones."""
    changes = I.changes(_intake(spark, sf_dir))
    path = out_dir or S.new_work_dir(spark, "intake")
    changes.where(F.col("reason").isNotNull()).select("change_id", "host", "reason") \
        .write.mode("errorifexists").parquet(f"{path}/quarantine")
    changes.where(F.col("reason").isNull()).drop("reason").write.mode("errorifexists").parquet(f"{path}/accepted")
    return spark.read.parquet(f"{path}/quarantine")


def latest_intake_per_address(spark, sf_dir):
    return I.latest_intake_per_address(_intake(spark, sf_dir))


def late_intake_rows(spark, sf_dir):
    return I.late_intake_rows(_intake(spark, sf_dir))


def assign_host_ids(spark, sf_dir):
    return I.assign_host_ids(I.valid_changes(_intake(spark, sf_dir)), read_table(spark, sf_dir, "inv_host"))


def upsert_host_intake(spark, sf_dir, out_dir: str | None = None):
    """Merge the feed into the host table as a new version; invalid changes go to a quarantine beside it."""
    intake = _intake(spark, sf_dir)
    merged = I.upsert_host_intake(intake, read_table(spark, sf_dir, "inv_host"))
    path = out_dir or S.new_work_dir(spark, "hosts")
    I.intake_quarantine(intake).write.mode("errorifexists").parquet(f"{path}/quarantine")
    merged.write.mode("errorifexists").parquet(f"{path}/hosts")
    return spark.read.parquet(f"{path}/hosts")


def restore_host_variables(spark, sf_dir, out_dir: str | None = None):
    """Put the last good text in place of unusable host variables, which would stop a strict rebuild.

    Writes the repaired host table beside the list of what was restored, which is returned.
    """
    S.prepare(spark)
    host = read_table(spark, sf_dir, "inv_host")
    path = out_dir or S.new_work_dir(spark, "restore")
    V.last_good_variables(host, read_table(spark, sf_dir, "inv_host_revisions")) \
        .write.mode("errorifexists").parquet(f"{path}/restored")
    restored = spark.read.parquet(f"{path}/restored")
    V.restore_variables(host, restored).write.mode("errorifexists").parquet(f"{path}/hosts")
    return restored


def _merged_tables(spark, sf_dir):
    base = read_inventory(spark, sf_dir)
    merged = upsert_host_intake(spark, sf_dir)
    return base, base.replace(host=merged)


def inventory_change_report(spark, sf_dir):
    S.prepare(spark)
    base, after = _merged_tables(spark, sf_dir)
    b = Inventory(base).host_maps.select("host", F.col("status").alias("b_status"),
                                         F.col("vars_json").alias("before_json"))
    a = Inventory(after).host_maps.select("host", F.col("status").alias("a_status"),
                                          F.col("vars_json").alias("after_json"))
    both = b.join(a, "host", "full")
    change = (F.when(F.col("b_status").isNull(), "added")
              .when(F.col("a_status").isNull(), "removed")
              .when((F.col("b_status") != F.col("a_status"))
                    | ~canonical_json(F.col("before_json")).eqNullSafe(canonical_json(F.col("after_json"))), "changed"))
    return both.select("host", change.alias("change"), "before_json", "after_json") \
        .where(F.col("change").isNotNull())


# --- snapshots and outputs -------------------------------------------------

def stage_source_tables(spark, sf_dir, out_dir: str | None = None):
    path = out_dir or S.new_work_dir(spark, "stage")
    tables = {n: read_table(spark, sf_dir, n) for n in CORE_TABLES}
    paths = stage_tables(tables, path)
    parts = []
    for name, p in paths.items():
        first = tables[name].columns[0]
        parts.append(spark.read.parquet(p).agg(
            F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("n_rows"),
            F.count_distinct(first).alias("n_distinct_ids")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def build_inventory_snapshot(spark, sf_dir, fact_key=FACT_KEY, strict=False, now=None, root=None):
    S.prepare(spark)
    root = root or S.new_work_dir(spark, "snapshot")
    m = snap.build_snapshot(read_inventory(spark, sf_dir), root, now or _now(), fact_key, strict,
                            source_id=sf_dir)
    return snap.read_version(spark, root, m.version)


def read_inventory_snapshot(spark, sf_dir, root=None):
    S.prepare(spark)
    if root is None:
        root = S.new_work_dir(spark, "snapshot")
        snap.build_snapshot(read_inventory(spark, sf_dir), root, _now(), source_id=sf_dir)
    return snap.read_snapshot(spark, root)


def refresh_inventory_snapshot(spark, sf_dir, root=None, max_age_s: float = 0, force=False,
                               now=None, fact_key=FACT_KEY):
    S.prepare(spark)
    root = root or S.new_work_dir(spark, "snapshot")
    m, rebuilt = snap.refresh_snapshot(spark, lambda: read_inventory(spark, sf_dir), root, now or _now(),
                                       max_age_s, force, fact_key, source_id=sf_dir)
    return spark.createDataFrame(
        [(m.version, m.created_at, rebuilt, m.n_groups, m.n_hosts)],
        "version STRING, created_at TIMESTAMP, rebuilt BOOLEAN, n_groups BIGINT, n_hosts BIGINT")


def update_snapshot_from_intake(spark, sf_dir, root=None, now=None):
    """Add the change feed to the latest snapshot by remaking only the entries it affects.

    The folder gets a first snapshot, built from the tables, if it has none.
    """
    S.prepare(spark)
    root = root or S.new_work_dir(spark, "snapshot")
    tables = read_inventory(spark, sf_dir)
    if snap.latest_manifest(spark, root) is None:
        snap.build_snapshot(tables, root, now or _now(), source_id=sf_dir)
    m = updates.update_snapshot(spark, root, tables, _intake(spark, sf_dir), now or _now())
    return snap.read_version(spark, root, m.version)


def expire_inventory_snapshots(spark, sf_dir, root=None, now=None, refresh_s: float = 3600, keep_s: float = 1800):
    """Refresh a snapshot three times, ``refresh_s`` apart, then expire the versions older than ``keep_s``.

    The first version has a reader during that time, so it stays. One row per version with what became of it.
    """
    S.prepare(spark)
    root, now = root or S.new_work_dir(spark, "snapshot"), now or _now()
    load = lambda: read_inventory(spark, sf_dir)
    first = snap.build_snapshot(load(), root, now - timedelta(seconds=2 * refresh_s), source_id=sf_dir)
    with snap.reading(spark, root, first.version):
        for age in (refresh_s, 0):
            snap.refresh_snapshot(spark, load, root, now - timedelta(seconds=age), source_id=sf_dir)
        return snap.expire_versions(spark, root, now, keep_s)


def list_inventory_document(spark, sf_dir, out_dir: str | None = None):
    """The whole listing as one JSON document: numbered fragments, and text parts in their order."""
    inv = _inv(spark, sf_dir)
    assemble.check_reserved_names(inv.emitted)
    fragments = assemble.document_fragments(inv.heads, inv.memberships, inv.host_maps)
    path = out_dir or S.new_work_dir(spark, "document")
    fragments.write.mode("errorifexists").parquet(f"{path}/fragments")
    written = spark.read.parquet(f"{path}/fragments")
    assemble.write_document(written, f"{path}/text")
    return written


def import_inventory_document(spark, sf_dir, document: str | None = None, out_dir: str | None = None, fact_key=FACT_KEY):
    """Rows for the four source tables from a listing document, by default the one made from the tables.

    The rows are also written as four tables in a folder that every job here can read.
    """
    S.prepare(spark)
    path = out_dir or S.new_work_dir(spark, "import")
    if document is None:
        list_inventory_document(spark, sf_dir, f"{path}/document")
        document = f"{path}/document/text"
    importing.imported_rows(spark, document, fact_key).write.mode("errorifexists").parquet(f"{path}/rows")
    rows = spark.read.parquet(f"{path}/rows")
    for name, table in importing.source_tables(rows).items():
        table.write.mode("errorifexists").parquet(f"{path}/tables/{name}.parquet")
    return rows


def export_inventory_json(spark, sf_dir, out_dir: str | None = None):
    inv = _inv(spark, sf_dir)
    path = out_dir or S.new_work_dir(spark, "export")
    assemble.write_json_lines(assemble.export_records(inv.entries, inv.host_maps), path)
    return assemble.read_json_lines(spark, path)


def lookup_host_variables(spark, sf_dir, root=None, now=None):
    """Answer host requests from the latest snapshot, rebuilding once on a miss.

    A snapshot built in this run is already current, so it is never rebuilt
    again; an older one is rebuilt once when any requested address is missing.
    """
    S.prepare(spark)
    root = root or S.new_work_dir(spark, "snapshot")
    load = lambda: read_inventory(spark, sf_dir)
    m, rebuilt = snap.refresh_snapshot(spark, load, root, now or _now(), max_age_s=float("inf"),
                                       source_id=sf_dir)
    host_rows = _lookups(spark, sf_dir).where(F.col("kind") == "host")
    reqs = L.requests(host_rows).select("request_id", "target")

    def answers_of(version):
        return (snap.read_version(spark, root, version).where(F.col("kind") == "host")
                .select(F.col("name").alias("target"), F.lit(True).alias("found"),
                        F.col("entry_json").alias("vars_json")))

    answers = answers_of(m.version)
    if not rebuilt:
        missing = reqs.select("target").distinct().join(answers.select("target"), "target", "left_anti")
        if not missing.isEmpty():
            m = snap.build_snapshot(load(), root, now or _now(), source_id=sf_dir)
            answers = answers_of(m.version)
    # hot targets are counted on the raw rows: copies barely change a share,
    # and the request de-duplication (a shuffle of the whole log) runs once
    return (L.answer(reqs, answers, skew_safe=True, counted=host_rows.select("target"))
            .select("request_id", "target", "found", "vars_json"))


def snapshot_version_diff(spark, sf_dir):
    S.prepare(spark)
    base, after = _merged_tables(spark, sf_dir)
    root = S.new_work_dir(spark, "snapshot")
    old = snap.build_snapshot(base, root, _now(), source_id=sf_dir)
    new = snap.build_snapshot(after, root, _now(), source_id=f"{sf_dir} + intake")
    return snap.snapshot_diff(snap.read_version(spark, root, old.version),
                              snap.read_version(spark, root, new.version))


# --- estimates -------------------------------------------------------------

def approx_distinct_hosts_per_group(spark, sf_dir):
    inv = _inv(spark, sf_dir)
    return A.distinct_hosts_per_group(inv.memberships, graph.scope_closure(inv.surviving_edges))


def approx_group_size_quantiles(spark, sf_dir):
    return A.group_size_quantiles(group_size_report(spark, sf_dir))


def approx_distinct_targets_hourly(spark, sf_dir):
    return A.distinct_targets_hourly(_lookups(spark, sf_dir))


def approx_heavy_lookup_targets(spark, sf_dir):
    return A.heavy_lookup_targets(_lookups(spark, sf_dir))


def approx_distinct_values_per_key(spark, sf_dir):
    return A.distinct_values_per_key(V.host_variable_pairs(_inv(spark, sf_dir).host_maps))


# --- streams ---------------------------------------------------------------

def stream_host_lookups(spark, sf_dir, work_dir: str | None = None):
    """Answer the lookup stream from a snapshot built from the four tables."""
    S.prepare(spark)
    work = work_dir or S.new_work_dir(spark, "lookup-stream")
    m = snap.build_snapshot(read_inventory(spark, sf_dir), f"{work}/snapshot", _now(), source_id=sf_dir)
    answers = (snap.read_version(spark, f"{work}/snapshot", m.version).where(F.col("kind") == "host")
               .select(F.col("name").alias("target"), F.lit(True).alias("found"),
                       F.col("entry_json").alias("vars_json")))
    ST.run_host_lookups(spark, sf_dir, answers, f"{work}/answers", f"{work}/checkpoint").awaitTermination()
    return ST.read_output(spark, f"{work}/answers")


def stream_intake_quarantine(spark, sf_dir, work_dir: str | None = None):
    """Write invalid rows of the change feed to a table of their own as they arrive."""
    S.prepare(spark)
    work = work_dir or S.new_work_dir(spark, "quarantine-stream")
    ST.run_quarantine(spark, sf_dir, f"{work}/quarantine", f"{work}/checkpoint").awaitTermination()
    return ST.read_output(spark, f"{work}/quarantine")


def stream_host_intake_upsert(spark, sf_dir, work_dir: str | None = None):
    """Merge the change feed into the host table as it arrives."""
    S.prepare(spark)
    work = work_dir or S.new_work_dir(spark, "intake-stream")
    upserter = ST.HostTableUpserter(spark, f"{work}/hosts", read_table(spark, sf_dir, "inv_host"))
    ST.run_intake_upsert(spark, sf_dir, upserter, f"{work}/checkpoint").awaitTermination()
    return upserter.hosts()


# --- profiles --------------------------------------------------------------

def lookup_retry_profile(spark, sf_dir):
    """Per client and hour, how many lookup rows repeat an earlier request."""
    return profiles.lookup_retry_profile(_lookups(spark, sf_dir))


def intake_source_quality(spark, sf_dir):
    """Per sending system, the shares of its rows that are bad, late or sent again."""
    S.prepare(spark)
    intake = _intake(spark, sf_dir)
    return profiles.intake_source_quality(intake, I.intake_quarantine(intake), I.late_intake_rows(intake))


def host_variable_ages(spark, sf_dir):
    """Since when each active host's variables have kept their value."""
    return profiles.host_variable_ages(_inv(spark, sf_dir).active_hosts, read_table(spark, sf_dir, "inv_host_revisions"))


def group_overlaps(spark, sf_dir):
    """How far each two groups share their hosts, to find groups to merge or nest."""
    return profiles.group_overlaps(_inv(spark, sf_dir).memberships)


def group_variable_drift(spark, sf_dir):
    """Hosts whose variables differ from what most of their group has."""
    inv = _inv(spark, sf_dir)
    return profiles.group_variable_drift(inv.memberships, V.host_variable_pairs(inv.host_maps))


def host_variable_history(spark, sf_dir):
    """Which value each host variable had from when to when, to trace past settings."""
    S.prepare(spark)
    return V.host_variable_history(read_table(spark, sf_dir, "inv_host_revisions"))


def snapshot_staleness_report(spark, sf_dir):
    """Which snapshot answered each lookup and how old it was, to tune the refresh window."""
    return L.snapshot_staleness(_lookups(spark, sf_dir), read_table(spark, sf_dir, "inv_answers"),
                                read_table(spark, sf_dir, "inv_snapshots"))


def _linked_addresses(inv: Inventory) -> DataFrame:
    """Addresses of hosts with an enabled group, whether they are enabled or not."""
    groups = R.enabled_groups(inv.tables.group).select(F.col("id").alias("group_id"))
    in_groups = R.distinct_links(inv.tables.hostgroups).join(groups, "group_id", "left_semi").select(F.col("host_id").alias("id"))
    return inv.tables.host.join(in_groups, "id", "left_semi").select("host")


def replay_lookups_as_of(spark, sf_dir, fact_key=FACT_KEY):
    """Answer every host lookup with the variables in force when it was made."""
    inv = _inv(spark, sf_dir, fact_key)
    return L.replay_as_of(_lookups(spark, sf_dir), I.valid_changes(_intake(spark, sf_dir)), inv.host_maps,
                          _linked_addresses(inv), fact_key)


def outdated_answers(spark, sf_dir, fact_key=FACT_KEY):
    """Host lookups answered with variables that had already changed, because of an old snapshot or a late change."""
    inv = _inv(spark, sf_dir, fact_key)
    S.checkpoint_dir(spark)
    answered = L.answered_requests(_lookups(spark, sf_dir), read_table(spark, sf_dir, "inv_answers"),
                                   read_table(spark, sf_dir, "inv_snapshots"))
    return L.outdated_answers(answered, I.valid_changes(_intake(spark, sf_dir)), inv.host_maps, _linked_addresses(inv), fact_key)


def alert_backlog_report(spark, sf_dir, delays=(0, 3600, 21600, 86400, 172800)):
    """Missed requests that came after their day's alerts, to choose how long to wait before publishing them."""
    return L.alert_backlog(_lookups(spark, sf_dir), read_table(spark, sf_dir, "inv_arrivals"),
                           _inv(spark, sf_dir).host_maps, list(delays))


def group_sizes_daily(spark, sf_dir):
    """Active hosts per group and day, with how many joined or left, to follow the fleet's growth."""
    t = read_inventory(spark, sf_dir)
    return growth.group_sizes_daily(_intake(spark, sf_dir), t.group, t.host, t.hostgroups)


def simulate_refresh_windows(spark, sf_dir, lifetimes=(0, 60, 300, 3600, 86400)):
    """Rebuilds and snapshot ages under several lifetimes in seconds, to choose the refresh window."""
    return refresh.simulate_refresh_windows(_lookups(spark, sf_dir), _inv(spark, sf_dir).host_maps, list(lifetimes))


def group_disable_impact(spark, sf_dir):
    """The hosts, groups and answered lookups that the inventory would lose without each group."""
    inv = _inv(spark, sf_dir)
    return impact.group_disable_impact(inv.emitted, inv.memberships, inv.surviving_edges, inv.active_hosts,
                                       _lookups(spark, sf_dir))


# --- inheritance and learned suggestions -----------------------------------

def effective_host_variables(spark, sf_dir):
    """Each listed host's variables merged with those of all its groups."""
    inv = _inv(spark, sf_dir)
    return inheritance.effective_host_variables(inv.effective, inv.group_vars, graph.group_levels(inv.surviving_edges),
                                                inv.host_maps)


def group_variable_precedence_conflicts(spark, sf_dir):
    """Where a host and the groups it inherits from disagree on a variable, and which setting wins."""
    inv = _inv(spark, sf_dir)
    return inheritance.precedence_conflicts(inv.active_hosts, inv.effective, inv.group_vars,
                                            graph.group_levels(inv.surviving_edges), inv.host_maps)


def _parsed_hosts(host: DataFrame) -> DataFrame:
    """Hosts with their variables as a map, null when invalid: those keep the tokens of their address."""
    return V._host_parse(host.select(F.col("id").alias("host_id"), "host", "variables"))


def predict_groups_for_ungrouped_hosts(spark, sf_dir, top_k: int = 3):
    """Up to three suggested groups for each enabled host without an active group.

    A host that shares nothing with any group has one row without a suggestion.
    """
    inv = _inv(spark, sf_dir)
    hosts = _parsed_hosts(R.enabled_hosts(inv.tables.host))
    tokens = learn.host_tokens(hosts)
    labels = inv.memberships.select("host_id", "group_id")
    ungrouped = R.enabled_hosts(inv.tables.host).select(F.col("id").alias("host_id"), "host") \
        .join(inv.active_hosts.select(F.col("id").alias("host_id")), "host_id", "left_anti")
    query = tokens.join(ungrouped.select("host_id"), "host_id", "left_semi")
    train = tokens.join(labels.select("host_id").distinct(), "host_id", "left_semi")
    names = R.enabled_groups(inv.tables.group).select(F.col("id").alias("group_id"), F.col("name").alias("group_name"))
    out = learn.suggest_groups(train, labels, query, names, top_k)
    return ungrouped.join(out, "host_id", "left").select("host_id", "host", "rank", "group_id", "group_name", "score")


def cluster_hosts_by_variables(spark, sf_dir, k: int = 8):
    """Active hosts clustered by their variables, with each cluster's signature."""
    inv = _inv(spark, sf_dir)
    hosts = _parsed_hosts(inv.active_hosts.select("id", "host", "variables"))
    tokens = learn.host_tokens(hosts).checkpoint(eager=True)
    assigned = learn.cluster_hosts(hosts.select("host_id"), tokens, k)
    summary = learn.describe_clusters(assigned, tokens)
    return (assigned.join(hosts.select("host_id", "host"), "host_id").join(summary, "cluster")
            .select("host_id", "host", "cluster", "cluster_size", "top_tokens"))
