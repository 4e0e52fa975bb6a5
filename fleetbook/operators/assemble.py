"""Assembling the listing: group entries, entry JSON, the document and JSON lines.

A group entry holds its host addresses, child names and variables, each left
out when empty. The full listing is one JSON object of all entries plus
``_meta.hostvars``; it is produced as ordered text fragments written by the
executors, never as one row in memory.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetbook.functions.text import listing_key
from fleetbook.operators.positions import with_position


def _merge_by_name(parts: DataFrame, fields: list[str], *extra: Column) -> DataFrame:
    """Per group name, the parts of its groups as an array sorted by group id."""
    return parts.groupBy("group_name").agg(
        F.array_sort(F.collect_list(F.struct("group_id", *fields))).alias("p"), *extra)


def _joined(field: str) -> Column:
    """The lists of one field of the merged parts, concatenated; null when empty."""
    lists = F.transform(F.filter("p", lambda x: x[field].isNotNull()), lambda x: x[field])
    flat = F.flatten(lists)
    return F.when(F.size(flat) > 0, flat)


def _first_vars() -> Column:
    first = F.element_at("p", 1)
    return F.when(first["state"] == "value", first["vars_json"])


def _group_parts(emitted: DataFrame, child_lists: DataFrame, gvars: DataFrame) -> DataFrame:
    return (emitted.select("group_id", "group_name")
            .join(child_lists.select(F.col("parent_id").alias("group_id"), "children"), "group_id", "left")
            .join(gvars.select("group_id", "state", "vars_json"), "group_id", "left"))


def group_entries(heads: DataFrame, memberships: DataFrame) -> DataFrame:
    """One entry per distinct emitted group name: its head (``entry_heads``) and its host addresses.

    Groups sharing a name exactly have their hosts concatenated in id order. The addresses are
    collected once, by the name that the heads are joined on, so the lists are not shuffled again.
    ``array_sort`` would call a comparing function for each two addresses, which is slow for large groups.
    """
    item = F.struct("group_id", listing_key(F.col("hostname")).alias("k"), "host_id", "host")
    hosts = memberships.groupBy("group_name").agg(F.sort_array(F.collect_list(item)).alias("items"))
    return (heads.join(hosts, "group_name", "left")
            .select("group_name", F.transform("items", lambda x: x["host"]).alias("hosts"), "children", "vars_json"))


def entry_heads(emitted: DataFrame, groups_present: DataFrame, child_lists: DataFrame,
                gvars: DataFrame) -> DataFrame:
    """The group-level part of each entry: whether it has hosts, its children and variables.

    Groups sharing a name exactly have their children concatenated in id order; variables come
    from the smallest id when it parsed to a value. One row per name, whatever the number of hosts.
    """
    flags = groups_present.select("group_id").withColumn("has_hosts", F.lit(True))
    parts = _group_parts(emitted, child_lists, gvars).join(flags, "group_id", "left")
    merged = _merge_by_name(parts, ["children", "state", "vars_json"],
                            F.max(F.coalesce("has_hosts", F.lit(False))).alias("has_hosts"))
    return merged.select("group_name", "has_hosts", _joined("children").alias("children"),
                         _first_vars().alias("vars_json"))


def entry_json(entries: DataFrame) -> Column:
    """The listing entry of a group as JSON: children, hosts and vars when present.

    Fields are named in order and parsed variables print in order too, so the text has
    its keys sorted at every level without parsing the whole entry, which may be large.
    """
    return F.to_json(F.struct(F.col("children"), F.col("hosts"), F.parse_json(F.col("vars_json")).alias("vars")))


def snapshot_rows(entries: DataFrame, maps: DataFrame) -> DataFrame:
    """kind, name, entry_json for every group entry and every valid host."""
    groups = entries.select(F.lit("group").alias("kind"), F.col("group_name").alias("name"),
                            entry_json(entries).alias("entry_json"))
    hosts = (maps.where(F.col("status") == "ok")
             .select(F.lit("host").alias("kind"), F.col("host").alias("name"),
                     F.col("vars_json").alias("entry_json")))
    return groups.unionByName(hosts)


def _json_string(c: Column) -> Column:
    """A text value written as a JSON string literal."""
    arr = F.to_json(F.array(c))
    return F.substring(arr, 2, F.length(arr) - 2)


def check_reserved_names(groups: DataFrame) -> None:
    """Fail when a listed group is named _meta (takes any table with group_name)."""
    if not groups.where(F.col("group_name") == "_meta").isEmpty():
        raise ValueError("a group named _meta cannot be listed: it would replace the host variables")


def document_fragments(heads: DataFrame, members: DataFrame, maps: DataFrame) -> DataFrame:
    """The listing document as (seq, fragment) rows whose concatenation is the JSON.

    Every group name gives an opening fragment (name, children, variables and
    the start of its host list) and a closing one; every membership gives one
    fragment holding one address, so no fragment grows with the size of a
    group. Groups come first in name order, each with its addresses in
    listing order, then ``_meta.hostvars`` with one fragment per host in
    address order. One distributed sort numbers all fragments; a list
    element takes a leading comma unless the fragment before it opens its
    list, found by joining on the position, a key without hot values.
    """
    spark = heads.sparkSession
    no_key = listing_key(F.lit(None).cast("string"))

    def frag(df: DataFrame, sec: int, name: Column, part: int, gid: Column, key: Column, hid: Column,
             text: Column, opener: Column, item: bool) -> DataFrame:
        return df.select(F.lit(sec).alias("sec"), name.alias("name"), F.lit(part).alias("part"),
                         gid.cast("bigint").alias("gid"), key.alias("k"), hid.cast("bigint").alias("hid"),
                         text.alias("text"), opener.alias("opener"), F.lit(item).alias("item"))

    none = F.lit(None)
    one = spark.range(1)
    children = F.when(F.col("children").isNotNull(), F.concat(F.lit('"children":'), F.to_json("children")))
    variables = F.when(F.col("vars_json").isNotNull(), F.concat(F.lit('"vars":'), F.col("vars_json")))
    host_list = F.when(F.col("has_hosts"), F.lit('"hosts":['))
    head = F.concat(_json_string(F.col("group_name")), F.lit(":{"), F.concat_ws(",", children, variables, host_list))
    tail = F.concat(F.when(F.col("has_hosts"), F.lit("]")).otherwise(F.lit("")), F.lit("},"))
    ok = maps.where(F.col("status") == "ok")
    rows = [
        frag(one, 0, none, 0, none, no_key, none, F.lit("{"), F.lit(False), False),
        frag(heads, 1, F.col("group_name"), 0, none, no_key, none, head, F.col("has_hosts"), False),
        frag(members, 1, F.col("group_name"), 1, F.col("group_id"), listing_key(F.col("hostname")),
             F.col("host_id"), _json_string(F.col("host")), F.lit(False), True),
        frag(heads, 1, F.col("group_name"), 2, none, no_key, none, tail, F.lit(False), False),
        frag(one, 2, none, 0, none, no_key, none, F.lit('"_meta":{"hostvars":{'), F.lit(True), False),
        frag(ok, 3, F.col("host"), 0, none, no_key, F.col("host_id"),
             F.concat(_json_string(F.col("host")), F.lit(":"), F.col("vars_json")), F.lit(False), True),
        frag(one, 4, none, 0, none, no_key, none, F.lit("}}}"), F.lit(False), False),
    ]
    order = [F.col(c).asc_nulls_first() for c in ("sec", "name", "part", "gid", "k", "hid")]
    placed = with_position(reduce(DataFrame.unionByName, rows), order)
    after_opener = placed.where(F.col("opener")).select((F.col("pos") + 1).alias("pos"),
                                                         F.lit(True).alias("after_opener"))
    comma = F.col("item") & F.col("after_opener").isNull()
    return (placed.join(after_opener, "pos", "left")
            .select(F.col("pos").alias("seq"),
                    F.when(comma, F.concat(F.lit(","), F.col("text"))).otherwise(F.col("text")).alias("fragment")))


def write_document(fragments: DataFrame, path: str) -> None:
    """Write the fragments in order as text parts (lines) into a new folder."""
    fragments.orderBy("seq").select("fragment").write.mode("errorifexists").text(path)


def export_records(entries: DataFrame, maps: DataFrame) -> DataFrame:
    """JSON-lines records: one per group entry and per valid host, keys sorted."""
    groups = entries.select(
        F.lit("group").alias("kind"), F.col("group_name").alias("name"),
        F.to_json(F.struct("children", F.col("group_name").alias("group"), "hosts",
                           F.parse_json(F.col("vars_json")).alias("vars"))).alias("record"))
    hosts = (maps.where(F.col("status") == "ok")
             .select(F.lit("host").alias("kind"), F.col("host").alias("name"),
                     F.to_json(F.struct(F.col("host"), F.parse_json(F.col("vars_json")).alias("vars")))
                     .alias("record")))
    return groups.unionByName(hosts)


def write_json_lines(records: DataFrame, path: str) -> None:
    """Write the records, one JSON object per line, into a folder that must not exist."""
    records.select("record").write.mode("errorifexists").text(path)


def read_json_lines(spark, path: str) -> DataFrame:
    """Read exported records back with their kind and name."""
    lines = spark.read.text(path).select(F.col("value").alias("record"))
    group = F.get_json_object("record", "$.group")
    return lines.select(
        F.when(group.isNotNull(), "group").otherwise("host").alias("kind"),
        F.coalesce(group, F.get_json_object("record", "$.host")).alias("name"),
        "record")
