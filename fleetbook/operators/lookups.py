"""Answering and analysing lookup requests against the built inventory.

Requests are deduplicated by request id (re-sent rows are copies). Whether a
host request is answered depends only on its target, so most reports first
reduce requests to counts per target and time bucket and join those small
counts to the per-target answers; the hot address then costs one row per
bucket instead of a tenth of the log.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetbook.functions.jsonvars import canonical_json
from fleetbook.functions.text import strip_blanks
from fleetbook.operators.graph import descendants
from fleetbook.operators.skew import running_max, split_hot_join
from fleetbook.operators.variables import variable_objects


def requests(lookups: DataFrame, kind: str | None = None) -> DataFrame:
    """One row per request id, optionally of one kind.

    Few requests are sent again, so they are spread by id first: looking for copies within
    each input split would sort that whole split in memory and find hardly any.
    """
    df = lookups.where(F.col("kind") == kind) if kind else lookups
    return df.repartition("request_id").dropDuplicates(["request_id"])


def hour_start(ts: Column) -> Column:
    """Start of the UTC hour of a timestamp, independent of the session time zone."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(ts) / 3600) * 3600)


def utc_day(ts: Column) -> Column:
    """UTC calendar date of a timestamp, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86400).cast("int"))


def host_answers(maps: DataFrame) -> DataFrame:
    """target -> (found, vars_json) for addresses whose variables are valid."""
    return (maps.where(F.col("status") == "ok")
            .select(F.col("host").alias("target"), F.lit(True).alias("found"), "vars_json"))


def lookup_host_exact(lookups: DataFrame, maps: DataFrame) -> DataFrame:
    """Each distinct requested address with its variables, or {} on a miss."""
    targets = lookups.where(F.col("kind") == "host").select("target").distinct()
    return answer(targets, host_answers(maps))


def answer(df: DataFrame, answers: DataFrame, skew_safe: bool = False,
           counted: DataFrame | None = None) -> DataFrame:
    """Adds found and vars_json to rows with a target column; misses give {}.

    With ``skew_safe``, targets holding a large share of the rows of
    ``counted`` (default ``df``) are answered from a broadcast.
    """
    joined = (split_hot_join(df, answers, "target", "left", counted=counted) if skew_safe
              else df.join(answers, "target", "left"))
    return (joined.withColumn("found", F.coalesce("found", F.lit(False)))
            .withColumn("vars_json", F.coalesce("vars_json", F.lit("{}"))))


def found_targets(lookups: DataFrame, maps: DataFrame) -> DataFrame:
    """Distinct host-request targets with a found flag (small: one row per target)."""
    return (lookup_host_exact(lookups, maps).select("target", "found"))


def lookup_counts_hourly(lookups: DataFrame, maps: DataFrame) -> DataFrame:
    reqs = requests(lookups).withColumn("hour_start", hour_start(F.col("requested_at")))
    per_target = reqs.groupBy("hour_start", "kind", "target").agg(F.count(F.lit(1)).alias("n"))
    found = found_targets(lookups, maps)
    flagged = (per_target.join(found, "target", "left")
               .withColumn("found", (F.col("kind") == "host") & F.coalesce("found", F.lit(False))))
    return (flagged.groupBy("hour_start", "kind")
            .agg(F.sum("n").alias("n_requests"),
                 F.sum(F.when(F.col("found"), F.col("n")).otherwise(0)).alias("n_found")))


def lookup_hit_rate_daily(lookups: DataFrame, maps: DataFrame) -> DataFrame:
    reqs = requests(lookups, "host").withColumn("day", utc_day(F.col("requested_at")))
    per_target = reqs.groupBy("day", "target").agg(F.count(F.lit(1)).alias("n"))
    flagged = per_target.join(found_targets(lookups, maps), "target", "left")
    return (flagged.groupBy("day")
            .agg(F.sum("n").alias("n_requests"),
                 F.sum(F.when(F.col("found"), F.col("n")).otherwise(0)).alias("n_found"))
            .withColumn("hit_rate", F.col("n_found") / F.col("n_requests")))


def _top(counts: DataFrame, k: int) -> DataFrame:
    """Top k by n_requests descending, ties by target; a per-partition top-k then a merge."""
    ranked = counts.orderBy(F.col("n_requests").desc(), F.col("target").asc()).limit(k)
    return ranked


def top_looked_up_addresses(lookups: DataFrame, k: int = 20) -> DataFrame:
    reqs = requests(lookups, "host")
    counts = reqs.groupBy("target").agg(F.count(F.lit(1)).alias("n_requests"))
    total = reqs.count()
    return _numbered(_top(counts, k)).select(
        "rank", "target", "n_requests",
        (F.col("n_requests") / F.lit(float(total) if total else None)).cast("double").alias("share"))


def _numbered(top: DataFrame) -> DataFrame:
    """Number an already-limited top-k table 1..k (k rows, so one task is fine)."""
    from pyspark.sql import Window
    w = Window.orderBy(F.col("n_requests").desc(), F.col("target").asc())
    return top.withColumn("rank", F.row_number().over(w).cast("int"))


def top_missed_addresses(lookups: DataFrame, maps: DataFrame, k: int = 20) -> DataFrame:
    reqs = requests(lookups, "host")
    counts = reqs.groupBy("target").agg(F.count(F.lit(1)).alias("n_requests"))
    missed = counts.join(host_answers(maps).select("target"), "target", "left_anti")
    return _numbered(_top(missed, k)).select("rank", "target", "n_requests")


def missed_requests(lookups: DataFrame, maps: DataFrame) -> DataFrame:
    reqs = requests(lookups, "host")
    return reqs.join(host_answers(maps).select("target"), "target", "left_anti")


def missed_lookup_alerts(missed: DataFrame) -> DataFrame:
    """Per missed address and UTC day: first request time, requests and clients."""
    return (missed.withColumn("day", utc_day(F.col("requested_at")))
            .groupBy("target", "day")
            .agg(F.min("requested_at").alias("first_at"), F.count(F.lit(1)).alias("n_requests"),
                 F.count_distinct("client").alias("n_clients")))


def client_lookup_summary(lookups: DataFrame, maps: DataFrame, selecting: DataFrame) -> DataFrame:
    """Per client: host requests and misses, limit requests and empty ones.

    ``selecting`` holds every ``target`` that selects at least one host. Whether a limit request selects anything depends
    only on its target, so requests are counted per client and target and
    joined to the set of selecting targets; the request-by-host scope is never
    built.
    """
    per = requests(lookups).groupBy("client", "kind", "target").agg(F.count(F.lit(1)).alias("n"))
    known = (host_answers(maps).select(F.lit("host").alias("kind"), "target")
             .union(selecting.select(F.lit("limit").alias("kind"), "target")).distinct().withColumn("hit", F.lit(True)))

    def total(condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, F.col("n"))), F.lit(0)).cast("bigint")

    host, limit, missed = F.col("kind") == "host", F.col("kind") == "limit", F.col("hit").isNull()
    return (per.join(known, ["kind", "target"], "left").groupBy("client")
            .agg(total(host).alias("n_host"), total(host & missed).alias("n_host_missed"),
                 total(limit).alias("n_limit"), total(limit & missed).alias("n_limit_empty")))


def lookup_near_misses(lookups: DataFrame, maps: DataFrame) -> DataFrame:
    """Missed targets equal to a listed address once trimmed and lower-cased."""
    reqs = requests(lookups, "host")
    counts = reqs.groupBy("target").agg(F.count(F.lit(1)).alias("n_requests"))
    missed = counts.join(host_answers(maps).select("target"), "target", "left_anti")
    norm = lambda c: F.lower(strip_blanks(c))
    addrs = maps.select("host", norm(F.col("host")).alias("_k"))
    return (missed.withColumn("_k", norm(F.col("target")))
            .join(addrs, "_k")
            .select("target", "host", "n_requests"))


def limit_targets(lookups: DataFrame) -> DataFrame:
    """Distinct targets of limit requests."""
    return lookups.where(F.col("kind") == "limit").select("target").distinct()


def scope_groups(targets: DataFrame, enabled_group: DataFrame, surviving_edges: DataFrame) -> DataFrame:
    """(target, group_id): the enabled groups with exactly the name of a target, and all groups below them.

    Only the nesting below the named groups is searched.
    """
    named = (targets.join(enabled_group.select(F.col("id").alias("group_id"), F.col("name").alias("target")), "target")
             .select("target", "group_id"))
    below = descendants(surviving_edges, named).select(F.col("ancestor_id").alias("group_id"), "descendant_id")
    return named.union(named.join(below, "group_id").select("target", "descendant_id")).distinct()


def resolve_limit_targets(targets: DataFrame, active: DataFrame, memberships: DataFrame, groups: DataFrame) -> DataFrame:
    """(target, host_id, host) for every host each distinct target selects.

    A target selects the active host with that exact address, and all active
    members of its ``groups`` (``scope_groups``).
    """
    by_address = targets.join(
        active.select(F.col("host").alias("target"), F.col("id").alias("host_id"), "host"), "target")
    by_group = groups.join(memberships.select("group_id", "host_id", "host"), "group_id").select(
        "target", "host_id", "host")
    return by_address.unionByName(by_group).distinct()


def limit_scope_hosts(lookups: DataFrame, resolved: DataFrame) -> DataFrame:
    """Each limit request joined to the hosts its target selects.

    Targets are resolved once each (``resolve_limit_targets``), then joined
    back to the requests; a request that selects nothing gives no row.
    """
    reqs = requests(lookups, "limit").select("request_id", "target")
    return reqs.join(resolved, "target").select("request_id", "host_id", "host")


def answered_requests(lookups: DataFrame, answers: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Each request with its first answer (``answered_at``) and the snapshot that this came from, null if there is none."""
    first = (answers.groupBy("request_id").agg(F.min(F.struct("answer_id", "snapshot_id", "took_ms")).alias("a"))
             .select("request_id", "a.snapshot_id", "a.took_ms", F.lit(True).alias("answered")))
    answered_at = F.timestamp_micros(F.unix_micros("requested_at") + F.col("took_ms") * 1000)
    return (requests(lookups).select("request_id", "requested_at", "kind", "target").join(first, "request_id", "left")
            .withColumn("answered_at", answered_at)
            .join(snapshots.dropDuplicates(["snapshot_id"]), "snapshot_id", "left"))


def snapshot_staleness(lookups: DataFrame, answers: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Each request with the snapshot that its first answer came from, why that was built and its age then."""
    age = (F.unix_micros("answered_at") - F.unix_micros("created_at")) / 1_000_000
    return answered_requests(lookups, answers, snapshots).select(
        "request_id", F.coalesce("answered", F.lit(False)).alias("answered"), "snapshot_id", "reason",
        age.alias("age_s"), (F.col("created_at") > F.col("requested_at")).alias("waited"))


def alert_backlog(lookups: DataFrame, arrivals: DataFrame, maps: DataFrame, delays: list[int]) -> DataFrame:
    """Missed host requests per UTC day, and how many arrived only after the day's alerts were published.

    Alerts are published each of ``delays`` seconds after the day ends. An alert is lost if all
    requests for its target came too late. Requests without an arrival time are left out.
    """
    arrived = arrivals.where(F.col("arrived_at").isNotNull()).dropDuplicates(["request_id"])
    day = utc_day(F.col("requested_at"))
    day_end = (F.unix_date(day).cast("bigint") + 1) * 86_400_000_000
    late = lambda delay: F.col("behind") > delay * 1_000_000
    per_target = (requests(lookups, "host").join(arrived, "request_id")
                  .select("target", day.alias("day"), (F.unix_micros("arrived_at") - day_end).alias("behind"))
                  .groupBy("target", "day")
                  .agg(F.count(F.lit(1)).alias("n"), F.min("behind").alias("behind"),
                       F.array(*[F.count_if(late(d)) for d in delays]).alias("late")))
    missed = per_target.join(host_answers(maps).select("target"), "target", "left_anti")
    counts = [F.struct(F.lit(d).cast("bigint").alias("delay_s"), F.sum(F.col("late")[i]).alias("n_late"),
                       F.count_if(late(d)).alias("n_alerts_lost")) for i, d in enumerate(delays)]
    return (missed.groupBy("day").agg(F.sum("n").alias("n_missed"), F.array(*counts).alias("counts"))
            .select("day", "n_missed", F.inline("counts")).select("day", "delay_s", "n_missed", "n_late", "n_alerts_lost"))


def changed_variables(changes: DataFrame, linked: DataFrame, fact_key: str) -> DataFrame:
    """The variables (``then_json``) that an address has under each change; no row if that leaves it unlisted."""
    listed = changes.where((F.col("op") == "upsert") & (F.col("enabled") == 1)).join(linked, "host", "left_semi")
    return (variable_objects(listed.select("host", F.col("change_id").alias("host_id"), "hostname", "variables"), fact_key)
            .where(F.col("status") == "ok").select(F.col("host_id").alias("change_id"), F.col("vars_json").alias("then_json")))


def replay_as_of(lookups: DataFrame, changes: DataFrame, maps: DataFrame, linked: DataFrame, fact_key: str) -> DataFrame:
    """Each host request with the variables that its address had when it was made.

    ``changes`` are the valid changes of hosts; the latest one made by then is in force.
    Before the first, the address has its present variables (``maps``). ``linked`` holds
    the ``host`` addresses with an enabled group: no change lists another one.
    """
    asked = requests(lookups, "host").select("request_id", "target", F.col("requested_at").alias("at"))
    made = changes.select(F.col("host").alias("target"), F.col("changed_at").alias("at"), "change_id")
    timeline = running_max(asked.unionByName(made, allowMissingColumns=True), "target", "at",
                           F.when(F.col("change_id").isNotNull(), F.struct("at", "change_id")))
    timed = timeline.where(F.col("request_id").isNotNull()).select("request_id", "target", "latest.change_id")
    changed = changed_variables(changes, linked, fact_key)
    both = (answer(timed, host_answers(maps), skew_safe=True, counted=lookups.where(F.col("kind") == "host"))
            .join(changed, "change_id", "left"))
    unchanged = F.col("change_id").isNull()
    return both.select("request_id", "target",
                       F.when(unchanged, F.col("found")).otherwise(F.col("then_json").isNotNull()).alias("found"),
                       "change_id",
                       F.when(unchanged, F.col("vars_json")).otherwise(F.coalesce("then_json", F.lit("{}"))).alias("vars_json"))


def _in_force(asked: DataFrame, changes: DataFrame, known_at: str) -> DataFrame:
    """Adds ``change_id``: the latest change of the ``target`` among those whose ``known_at`` is no later than ``at``."""
    made = changes.select(F.col("host").alias("target"), F.col(known_at).alias("at"), F.struct("changed_at", "change_id").alias("change"))
    timeline = running_max(asked.withColumn("asked", F.lit(True)).unionByName(made, allowMissingColumns=True), "target", "at", F.col("change"))
    return timeline.where("asked").select(*asked.columns, "latest.change_id")


def outdated_answers(answered: DataFrame, changes: DataFrame, maps: DataFrame, linked: DataFrame, fact_key: str) -> DataFrame:
    """Host requests whose answer (``answered_requests``) differs from what was true at that moment.

    A snapshot knows the changes received until it was built; true are all changes made until the
    answer. Only requests for which these end in different changes are compared, and each such
    pair of changes once. ``maps`` and ``linked`` are as in ``replay_as_of``.

    An answer about an address that never changed is not outdated, so such requests are left out
    first. The others are written once, as both points in time are looked up for them.
    """
    changed = changes.select(F.col("host").alias("target")).distinct()
    asked = (answered.where((F.col("kind") == "host") & F.col("answered_at").isNotNull() & F.col("created_at").isNotNull())
             .select("request_id", "target", "snapshot_id", "created_at", "answered_at")
             .join(changed, "target", "left_semi").checkpoint(eager=True))
    # A frequent target has one row for each snapshot here, not one for each request.
    known = (_in_force(asked.select("target", "snapshot_id", F.col("created_at").alias("at")).distinct(), changes, "received_at")
             .select("target", "snapshot_id", F.col("change_id").alias("known_id")))
    true = _in_force(asked.select("request_id", "target", "snapshot_id", F.col("answered_at").alias("at")), changes, "changed_at")
    behind = (true.join(known, ["target", "snapshot_id"]).where(~F.col("known_id").eqNullSafe(F.col("change_id")))
              .select("request_id", "target", "snapshot_id", "known_id", "change_id").checkpoint(eager=True))

    values = changed_variables(changes, linked, fact_key)
    unchanged = host_answers(maps).select("target", F.col("vars_json").alias("first_json"))

    def value(change: str, then: str) -> Column:
        return F.coalesce(F.when(F.col(change).isNull(), F.col("first_json")).otherwise(F.col(then)), F.lit("{}"))

    differing = (behind.select("target", "known_id", "change_id").distinct()
                 .join(unchanged, "target", "left")
                 .join(values.toDF("known_id", "known_json"), "known_id", "left")
                 .join(values.toDF("change_id", "true_json"), "change_id", "left")
                 .select(F.col("target").alias("_target"), F.col("known_id").alias("_known"), F.col("change_id").alias("_change"),
                         value("known_id", "known_json").alias("served_json"), value("change_id", "true_json").alias("actual_json"))
                 .where(canonical_json(F.col("served_json")) != canonical_json(F.col("actual_json"))))
    same = ((F.col("target") == F.col("_target")) & F.col("known_id").eqNullSafe(F.col("_known"))
            & F.col("change_id").eqNullSafe(F.col("_change")))
    return behind.join(differing, same).select("request_id", "target", "snapshot_id", "change_id", "served_json", "actual_json")
