"""Parsing group and host variables and building each host's variables object.

Only rows that reach the listing are parsed for the listing; whole-table
parses (for audits and profiles) are separate operators. Parsing happens once
per host, after memberships are reduced to one row per host.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetbook.functions import jsonvars as J
from fleetbook.functions.text import listing_key


def _with_parsed(df: DataFrame, text_col: str) -> DataFrame:
    """Adds ``_v``, the parsed value of a variables column.

    It comes out of an array of one value, so each text is parsed once. Otherwise every filter
    on what is derived from the value would parse the text again, many times for one row.
    """
    return df.select("*", F.explode_outer(F.array(J.json_value(F.col(text_col)))).alias("_v"))


def parse_group_variables(group: DataFrame) -> DataFrame:
    """id, state (absent / value / malformed) and the parsed value as JSON text."""
    parsed = J.json_value(F.col("variables"))
    return (group.select("id", "variables", parsed.alias("v"))
            .select("id", J.group_state(F.col("variables"), F.col("v")).alias("state"), "v")
            .select("id", "state",
                    F.when(F.col("state") == J.VALUE, F.to_json("v")).alias("vars_json")))


def _host_parse(df: DataFrame, text_col: str = "variables") -> DataFrame:
    """Adds state and obj (map<string,variant>, blank gives an empty map).

    Like the parsed value, the map comes out of an array of one, so that it is made once for each row.
    """
    staged = _with_parsed(df, text_col).withColumn("state", J.host_state(F.col(text_col), F.col("_v")))
    obj = (F.when(F.col("state") == J.BLANK, F.create_map().cast("map<string,variant>"))
           .when(F.col("state") == J.OBJECT, J.as_object_map(F.col("_v"))))
    return staged.select(*df.columns, "state", F.explode_outer(F.array(obj)).alias("obj"))


def parse_host_variables(host: DataFrame) -> DataFrame:
    """id, state (blank / object / not_object / malformed) and the object as JSON."""
    return (_host_parse(host.select("id", "variables"))
            .select("id", "state", J.object_json(F.col("obj")).alias("vars_json")))


def variables_state(df: DataFrame, text_col: str = "variables") -> DataFrame:
    """Adds the host-style parse state of a variables column."""
    return _with_parsed(df, text_col).withColumn("state", J.host_state(F.col(text_col), F.col("_v"))).drop("_v")


def group_variables(emitted: DataFrame, group: DataFrame) -> DataFrame:
    """Parsed variables of the emitted groups only; other groups are never parsed."""
    raw = group.select(F.col("id").alias("group_id"), "variables")
    joined = emitted.select("group_id", "group_name").join(raw, "group_id")
    parsed = parse_group_variables(joined.withColumnRenamed("group_id", "id"))
    return (joined.select("group_id", "group_name")
            .join(parsed.withColumnRenamed("id", "group_id"), "group_id"))


def listed_first(*extra: str) -> Column:
    """The host that gives a shared address its entry: the last hostname in listing order, then the greatest id."""
    return F.max(F.struct(listing_key(F.col("hostname")).alias("k"), "id", "hostname", "variables", *extra))


def host_variable_maps(active: DataFrame, fact_key: str = J.FACT_KEY) -> DataFrame:
    """Each listed address with its variables object and the fact key injected.

    When several active hosts share an address exactly, the one whose hostname
    sorts last in listing order, then the greatest id, provides the entry. The
    choice is a max() aggregate, so it combines map-side.
    """
    chosen = (active.groupBy("host").agg(listed_first().alias("p"))
              .select("host", F.col("p.id").alias("host_id"), F.col("p.hostname").alias("hostname"),
                      F.col("p.variables").alias("variables")))
    return variable_objects(chosen, fact_key)


def variable_objects(hosts: DataFrame, fact_key: str = J.FACT_KEY) -> DataFrame:
    """The variables object of each row (host, host_id, hostname, variables), with the fact key injected."""
    parsed = _host_parse(hosts)
    ok = F.col("obj").isNotNull()
    full = J.with_fact(F.col("obj"), fact_key, F.col("hostname"))
    return parsed.select(
        "host", "host_id",
        F.when(ok, "ok").otherwise("invalid").alias("status"),
        F.when(ok, J.object_json(full)).alias("vars_json"),
        F.when(ok, full).alias("vars_map"),
        "hostname")


def variable_pairs(owners: DataFrame, map_col: str, keys: list[str]) -> DataFrame:
    """One row per top-level key of a map<string,variant> column, with its JSON and type."""
    exploded = owners.select(*keys, F.explode(map_col).alias("var_key", "_val"))
    return exploded.select(*keys, "var_key",
                           F.to_json("_val").alias("value_json"),
                           J.variant_kind(F.col("_val")).alias("value_type"),
                           F.col("_val"))


def host_variable_pairs(maps: DataFrame) -> DataFrame:
    ok = maps.where(F.col("status") == "ok")
    return variable_pairs(ok, "vars_map", ["host"])


def group_variable_pairs(gvars: DataFrame) -> DataFrame:
    """Top-level keys of emitted groups whose variables are a JSON object."""
    v = F.parse_json(F.col("vars_json"))
    objects = (gvars.where(F.col("state") == J.VALUE)
               .withColumn("_v", v)
               .where(J.variant_kind(F.col("_v")) == "object")
               .withColumn("_m", J.as_object_map(F.col("_v"))))
    return variable_pairs(objects, "_m", ["group_id", "group_name"])


def hostname_fact_overrides(active: DataFrame, fact_key: str = J.FACT_KEY) -> DataFrame:
    """Active hosts whose stored fact-key value differs from the injected hostname."""
    parsed = _host_parse(active.select("id", "host", "hostname", "variables"))
    stored = F.element_at(F.col("obj"), F.lit(fact_key))
    label = F.coalesce(F.col("hostname").cast("variant"), F.parse_json(F.lit("null")))
    return (parsed.where((F.col("state") == J.OBJECT) & F.map_contains_key("obj", F.lit(fact_key)))
            .withColumn("_s", stored)
            .where(F.to_json("_s") != F.to_json(label))
            .select(F.col("id").alias("host_id"), "host", "hostname", F.to_json("_s").alias("stored_json")))


def variable_key_usage(pairs: DataFrame) -> DataFrame:
    return (pairs.groupBy("var_key")
            .agg(F.count(F.lit(1)).alias("n_hosts"),
                 F.array_sort(F.collect_set("value_type")).alias("types")))


def variable_type_conflicts(pairs: DataFrame) -> DataFrame:
    by_type = pairs.groupBy("var_key", "value_type").agg(F.count(F.lit(1)).alias("n_hosts"))
    conflicted = (by_type.groupBy("var_key").agg(F.count(F.lit(1)).alias("n_types"))
                  .where(F.col("n_types") >= 2).select("var_key"))
    return by_type.join(conflicted, "var_key", "left_semi")


def invalid_variables(group: DataFrame, host: DataFrame, active: DataFrame,
                      emitted: DataFrame) -> DataFrame:
    """Malformed (and, for hosts, non-object) variables over the whole tables.

    ``emitted`` marks rows whose owner reaches the listing: those are the ones
    that stop a strict build. The listed ids are distinct, so a reader that doesn't use
    the mark doesn't have to find them.
    """
    hosts = (variables_state(host.select("id", "variables"))
             .where(F.col("state").isin(J.MALFORMED, J.NOT_OBJECT))
             .join(active.select("id").distinct().withColumn("emitted", F.lit(True)), "id", "left")
             .select(F.lit("inv_host").alias("table_name"), "id", F.col("state").alias("rule"),
                     F.col("variables").alias("raw"), F.coalesce("emitted", F.lit(False)).alias("emitted")))
    groups = (variables_state(group.select("id", "variables"))
              .where(F.col("state") == J.MALFORMED)
              .join(emitted.select(F.col("group_id").alias("id")).distinct().withColumn("emitted", F.lit(True)), "id", "left")
              .select(F.lit("inv_group").alias("table_name"), "id", F.col("state").alias("rule"),
                      F.col("variables").alias("raw"), F.coalesce("emitted", F.lit(False)).alias("emitted")))
    return hosts.unionByName(groups)


def host_variable_history(revisions: DataFrame) -> DataFrame:
    """Which value each variable of a host had from when to when.

    Of revisions saved at one instant the greatest id counts; invalid texts change nothing.
    A value saved again in the next revision goes on; ``valid_to`` is null while it holds.
    """
    saved = (revisions.groupBy("host_id", "revised_at").agg(F.max(F.struct("revision_id", "variables")).alias("r"))
             .select("host_id", "revised_at", "r.variables"))
    valid = _host_parse(saved).where(F.col("obj").isNotNull())
    until = F.lead("revised_at").over(Window.partitionBy("host_id").orderBy("revised_at"))
    pairs = variable_pairs(valid.select("host_id", "revised_at", "obj", until.alias("until")), "obj",
                           ["host_id", "revised_at", "until"]).withColumn("value", J.canonical_value(F.col("_val")))
    order = Window.partitionBy("host_id", "var_key").orderBy("revised_at")
    goes_on = (F.lag("until").over(order) == F.col("revised_at")) & (F.lag("value").over(order) == F.col("value"))
    spans = (pairs.withColumn("starts", F.when(goes_on, 0).otherwise(1))
             .withColumn("span", F.sum("starts").over(order)))
    return (spans.groupBy("host_id", "var_key", "span")
            .agg(F.min("revised_at").alias("valid_from"), F.max_by("until", "revised_at").alias("valid_to"),
                 F.min_by("value_json", "revised_at").alias("value_json"))
            .drop("span"))


def unusable(df: DataFrame) -> DataFrame:
    """Rows whose variables are malformed or no object, so that a strict rebuild stops at them."""
    return variables_state(df).where(F.col("state").isin(J.MALFORMED, J.NOT_OBJECT)).drop("state")


def last_good_variables(host: DataFrame, revisions: DataFrame) -> DataFrame:
    """For each host with unusable variables, its latest revision that is blank or an object; nulls if there is none.

    Only revisions of such hosts are parsed. Equal times go to the greatest revision id.
    """
    bad = unusable(host.select("id", "variables")).select(F.col("id").alias("host_id"))
    good = (variables_state(revisions.join(bad, "host_id", "left_semi")).where(F.col("state").isin(J.BLANK, J.OBJECT))
            .groupBy("host_id").agg(F.max(F.struct("revised_at", "revision_id", "variables")).alias("r")))
    return (bad.distinct().join(good, "host_id", "left")
            .select("host_id", "r.revision_id", "r.revised_at", "r.variables"))


def restore_variables(host: DataFrame, restored: DataFrame) -> DataFrame:
    """The host table with the restored texts (``last_good_variables``) in place of unusable ones."""
    found = restored.where(F.col("revision_id").isNotNull()).select(F.col("host_id").alias("id"), F.col("variables").alias("_good"),
                                                                     F.lit(True).alias("_found"))
    text = F.when(F.col("_found") & F.col("state").isin(J.MALFORMED, J.NOT_OBJECT), F.col("_good")).otherwise(F.col("variables"))
    return variables_state(host).join(found, "id", "left").withColumn("variables", text).select(*host.columns)


def json_validity_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Counts of variables texts per table and parse state (repeats included)."""
    parts = [variables_state(df.select("variables"))
             .groupBy("state").agg(F.count(F.lit(1)).alias("n_rows"))
             .select(F.lit(name).alias("table_name"), "state", "n_rows")
             for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
