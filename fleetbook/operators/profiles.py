"""Profiles of groups, hosts, feeds and requests: what overlaps, drifts, ages or repeats."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetbook.functions.jsonvars import canonical_value, json_value
from fleetbook.functions.text import is_blank
from fleetbook.operators.lookups import hour_start


def lookup_retry_profile(lookups: DataFrame) -> DataFrame:
    """Rows, requests and retries of each client and UTC hour.

    Copies of a request repeat all its columns, so they are counted per request
    first; a client with a large share of the log combines before the shuffle.
    """
    requests = (lookups.groupBy("client", hour_start(F.col("requested_at")).alias("hour_start"), "request_id")
                .agg(F.count(F.lit(1)).alias("n")))
    return (requests.groupBy("client", "hour_start")
            .agg(F.sum("n").alias("n_rows"), F.count(F.lit(1)).alias("n_requests"))
            .withColumn("n_retries", F.col("n_rows") - F.col("n_requests")))


def intake_source_quality(intake: DataFrame, quarantined: DataFrame, late: DataFrame) -> DataFrame:
    """Shares of each source's rows that are quarantined, late or sent again, and of any of these.

    ``quarantined`` and ``late`` hold the ``change_id`` of such rows.
    """
    messages = intake.groupBy("source", "change_id").agg(F.count(F.lit(1)).alias("n"))
    flagged = (messages.join(quarantined.select("change_id", F.lit(True).alias("bad")), "change_id", "left")
               .join(late.select("change_id", F.lit(True).alias("late")), "change_id", "left"))
    total = F.sum("n")
    return flagged.groupBy("source").agg(
        total.alias("n_rows"),
        (F.sum(F.when(F.col("bad"), F.col("n")).otherwise(0)) / total).alias("quarantined_share"),
        (F.sum(F.when(F.col("late"), F.col("n")).otherwise(0)) / total).alias("late_share"),
        ((total - F.count(F.lit(1))) / total).alias("resent_share"),
        ((total - F.count(F.when(F.col("bad").isNull() & F.col("late").isNull(), 1))) / total).alias("bad_share"))


def host_variable_ages(active: DataFrame, revisions: DataFrame) -> DataFrame:
    """Since when each active host has had its last saved value, and how often it changed.

    Values are compared as parsed JSON; malformed ones as text, and blank text is ``{}``.
    """
    text, parsed = F.col("variables"), json_value(F.col("variables"))
    value = (F.when(is_blank(text), "json {}").when(parsed.isNotNull(), F.concat(F.lit("json "), canonical_value(parsed)))
             .otherwise(F.concat(F.lit("text "), text)))
    order = Window.partitionBy("host_id").orderBy("revised_at", "revision_id")
    steps = (revisions.distinct().select("host_id", "revised_at", "revision_id", value.alias("value"))
             .withColumn("before", F.lag("value").over(order))
             .where(F.col("before").isNull() | (F.col("before") != F.col("value"))))
    ages = steps.groupBy("host_id").agg(F.max("revised_at").alias("unchanged_since"),
                                        F.count("before").alias("n_changes"))
    return (active.select(F.col("id").alias("host_id"), "host").join(ages, "host_id", "left")
            .select("host_id", "host", "unchanged_since", F.coalesce("n_changes", F.lit(0)).alias("n_changes")))


def group_overlaps(memberships: DataFrame) -> DataFrame:
    """How many hosts each two groups share, and their share of all hosts of both."""
    members = memberships.select("host_id", "group_id").distinct()
    sizes = members.groupBy("group_id").agg(F.count(F.lit(1)).alias("n"))
    # A host is in few groups, so pairs are built per host, never per group.
    groups = members.groupBy("host_id").agg(F.sort_array(F.collect_list("group_id")).alias("g"))
    pairs = (groups.select(F.posexplode("g").alias("i", "group_a"), "g")
             .select("group_a", F.explode(F.expr("slice(g, i + 2, size(g))")).alias("group_b"))
             .groupBy("group_a", "group_b").agg(F.count(F.lit(1)).alias("n_common")))
    return (pairs.join(sizes.toDF("group_a", "n_a"), "group_a").join(sizes.toDF("group_b", "n_b"), "group_b")
            .select("group_a", "group_b", "n_a", "n_b", "n_common",
                    (F.col("n_common") / (F.col("n_a") + F.col("n_b") - F.col("n_common"))).alias("similarity")))


def group_variable_drift(memberships: DataFrame, host_pairs: DataFrame) -> DataFrame:
    """Members whose value of a key differs from the one that most members with the key have."""
    settings = (memberships.select("group_id", "host").distinct()
                .join(host_pairs.select("host", "var_key", "value_json", canonical_value(F.col("_val")).alias("value")),
                      "host"))
    held = (settings.groupBy("group_id", "var_key", "value")
            .agg(F.count(F.lit(1)).alias("n"), F.min("value_json").alias("json")))
    common = (held.groupBy("group_id", "var_key")
              .agg(F.max(F.struct("n", "value", "json")).alias("top"), F.sum("n").alias("n_set"))
              .where(F.col("top.n") * 2 > F.col("n_set")).where(F.col("top.n") < F.col("n_set")))
    return (settings.join(common, ["group_id", "var_key"]).where(F.col("value") != F.col("top.value"))
            .select("group_id", "host", "var_key", "value_json", F.col("top.json").alias("common_json"),
                    F.col("top.n").alias("n_agree"), "n_set"))
