"""The host change feed: validation, compaction and merging into the host table.

A change is valid when its address is present and not blank, its op is
``upsert`` or ``delete``, and an upsert carries a flag of 0, 1 or 2, a
non-blank hostname of at most 255 characters and blank or valid JSON
variables. Per address the valid change with the latest ``changed_at`` wins
(ties to the larger change id); arrival order plays no part, so a late change
still wins when it is newer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetbook.functions.jsonvars import json_value
from fleetbook.functions.text import is_blank
from fleetbook.operators.positions import with_position
from fleetbook.operators.skew import running_max

HOST_COLUMNS = ["id", "host", "hostname", "variables", "enabled"]


def quarantine_reason(c=F.col) -> Column:
    """The first failing check of a change row, or null when it is valid."""
    upsert = c("op") == "upsert"
    bad_vars = ~is_blank(c("variables")) & json_value(c("variables")).isNull()
    return (F.when(c("host").isNull(), "null_host")
            .when(is_blank(c("host")), "blank_host")
            .when(~c("op").isin("upsert", "delete") | c("op").isNull(), "bad_op")
            .when(upsert & (c("enabled").isNull() | ~c("enabled").isin(0, 1, 2)), "bad_enabled")
            .when(upsert & (is_blank(c("hostname")) | (F.length(c("hostname")) > 255)), "bad_hostname")
            .when(upsert & bad_vars, "bad_variables"))


def changes(intake: DataFrame) -> DataFrame:
    """One row per change id (re-sent rows are copies) with its quarantine reason."""
    return intake.dropDuplicates(["change_id"]).withColumn("reason", quarantine_reason())


def intake_quarantine(intake: DataFrame) -> DataFrame:
    return changes(intake).where(F.col("reason").isNotNull()).select("change_id", "host", "reason")


def valid_changes(intake: DataFrame) -> DataFrame:
    return changes(intake).where(F.col("reason").isNull()).drop("reason")


def winning_changes(valid: DataFrame) -> DataFrame:
    """Per address the latest valid change (changed_at, then change_id), plus the
    number of distinct changes. A max() over a struct combines map-side, so a
    frequently changed address does not land in one task whole."""
    latest = F.max(F.struct("changed_at", "change_id", "op", "hostname", "variables", "enabled"))
    return (valid.groupBy("host")
            .agg(latest.alias("w"), F.count(F.lit(1)).alias("n_changes"))
            .select("host", "w.*", "n_changes"))


def latest_intake_per_address(intake: DataFrame) -> DataFrame:
    return winning_changes(valid_changes(intake)).select("host", "change_id", "changed_at", "op", "n_changes")


def late_intake_rows(intake: DataFrame) -> DataFrame:
    """Changes that arrived after a newer change to the same address had arrived.

    Each has the smallest id of such a change. Changes of later hours that arrived in
    earlier hours are compared as one row for each pair of hours; single rows are compared only
    within the same hour of change or of arrival.
    """
    hour = lambda c: F.floor(F.unix_seconds(c) / 3600)
    rows = (intake.where(F.col("host").isNotNull()).dropDuplicates(["change_id"])
            .select("change_id", "host", "changed_at", "received_at", hour(F.col("changed_at")).alias("changed_hour"),
                    hour(F.col("received_at")).alias("received_hour")))
    late = (running_max(rows, "host", "received_at", F.col("changed_at"), strictly=True)
            .where(F.col("latest") > F.col("changed_at")).drop("latest"))
    hours = ["host", "changed_hour", "received_hour"]
    newer = rows.select("host", *[F.col(c).alias(f"_{c}") for c in rows.columns if c != "host"])
    least = F.min("_change_id").alias("superseded_by")
    summary = newer.groupBy("host", "_changed_hour", "_received_hour").agg(F.min("_change_id").alias("_change_id"))
    apart = (late.select(*hours).distinct().join(summary, "host")
             .where((F.col("_changed_hour") > F.col("changed_hour")) & (F.col("_received_hour") < F.col("received_hour")))
             .groupBy(*hours).agg(least))
    supersedes = (F.col("_changed_at") > F.col("changed_at")) & (F.col("_received_at") < F.col("received_at"))

    def same(column: str) -> DataFrame:
        pairs = late.join(newer.withColumnRenamed(f"_{column}", column), ["host", column])
        return pairs.where(supersedes).groupBy("change_id").agg(least)

    found = (late.join(apart, hours).select("change_id", "superseded_by")
             .unionByName(same("changed_hour")).unionByName(same("received_hour"))
             .groupBy("change_id").agg(F.min("superseded_by").alias("superseded_by")))
    delay = F.floor((F.unix_micros("received_at") - F.unix_micros("changed_at")) / 1_000_000)
    return late.join(found, "change_id").select("change_id", "host", "superseded_by", delay.cast("bigint").alias("delay_s"))


def new_addresses(valid: DataFrame, host: DataFrame) -> DataFrame:
    """Distinct addresses of valid upserts that match no existing address exactly.

    Hosts are first reduced to those named, so a few changes don't shuffle the host table.
    """
    named = valid.where(F.col("op") == "upsert").select("host").distinct()
    return named.join(host.select("host").join(named, "host", "left_semi"), "host", "left_anti")


def assign_host_ids(valid: DataFrame, host: DataFrame) -> DataFrame:
    """New addresses with ids m+1, m+2, ... in code-point order of the address."""
    top = host.agg(F.max("id")).first()[0] or 0
    fresh = new_addresses(valid, host)
    ranked = with_position(fresh, [F.col("host").asc()])
    return ranked.select("host", (F.col("pos") + F.lit(top)).cast("bigint").alias("id"))


def apply_changes(host: DataFrame, winners: DataFrame, new_ids: DataFrame) -> DataFrame:
    """The host table after applying the winning change per address.

    Existing rows with a winning upsert take its hostname, variables and flag;
    rows with a winning delete go; other rows are unchanged. New addresses
    with a winning upsert are added under their assigned ids.
    """
    w = winners.select("host", F.col("op").alias("_op"), F.col("hostname").alias("_hostname"),
                       F.col("variables").alias("_variables"), F.col("enabled").alias("_enabled"))
    existing = host.select(*HOST_COLUMNS).join(w, "host", "left")
    upd = F.col("_op") == "upsert"
    kept = (existing.where(F.col("_op").isNull() | upd)
            .select("id", "host",
                    F.when(upd, F.col("_hostname")).otherwise(F.col("hostname")).alias("hostname"),
                    F.when(upd, F.col("_variables")).otherwise(F.col("variables")).alias("variables"),
                    F.when(upd, F.col("_enabled")).otherwise(F.col("enabled")).cast("int").alias("enabled")))
    added = (w.where(F.col("_op") == "upsert").join(new_ids, "host")
             .select("id", "host", F.col("_hostname").alias("hostname"),
                     F.col("_variables").alias("variables"), F.col("_enabled").cast("int").alias("enabled")))
    return kept.unionByName(added)


def upsert_host_intake(intake: DataFrame, host: DataFrame) -> DataFrame:
    valid = valid_changes(intake)
    return apply_changes(host, winning_changes(valid), assign_host_ids(valid, host))
