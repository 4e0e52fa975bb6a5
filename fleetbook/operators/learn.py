"""Suggestions learned from the inventory: groups for ungrouped hosts, and
clusters of similar hosts that could become new groups.

Hosts are described by tokens: each top-level scalar variable as ``key=value``
(the injected hostname fact excluded), each non-scalar key as ``key:type``,
and two address tokens, the leading letters of the first label (``web`` in
``web00054.ams-00.example.test``) and the second label (``ams-00``).
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetbook.functions.jsonvars import FACT_KEY, variant_kind
from fleetbook.session import checkpoint_dir

# Parts that groups and sets of tokens are dealt into; each two parts are scored by one task.
PARTS = 8


def address_tokens(host: Column) -> Column:
    first = F.regexp_extract(host, r"^([A-Za-z]+)[0-9]", 1)
    second = F.regexp_extract(host, r"^(?![0-9.]+$)[^.]+\.([^.]+)\.", 1)
    return F.filter(F.array(F.when(first != "", F.concat(F.lit("addr="), first)),
                            F.when(second != "", F.concat(F.lit("site="), second))),
                    lambda x: x.isNotNull())


def host_tokens(hosts: DataFrame, map_col: str = "obj", fact_key: str = FACT_KEY) -> DataFrame:
    """(host_id, token) for hosts with an object map of their variables (distinct)."""
    # An inner explode would first test the size of the map, and parse the variables again for that.
    kv = (hosts.select("host_id", F.explode_outer(map_col).alias("k", "v"))
          .where(F.col("k") != fact_key)
          .select("host_id",
                  F.when(variant_kind(F.col("v")).isin("object", "array"),
                         F.concat(F.col("k"), F.lit(":"), variant_kind(F.col("v"))))
                  .otherwise(F.concat(F.col("k"), F.lit("="), F.to_json("v"))).alias("token")))
    addr = hosts.select("host_id", F.explode(address_tokens(F.col("host"))).alias("token"))
    return kv.unionByName(addr).distinct()


def _best_groups(top_k: int, alpha: float):
    """The best groups of one part for each set of tokens of another; see ``suggest_groups``."""
    def run(sets: pa.Table, counts: pa.Table) -> pa.Table:
        names, empty = ["set_id", "group_id", "score"], [pa.array([], pa.string()), pa.array([], pa.int64()), pa.array([], pa.float64())]
        if not len(sets) or not len(counts):
            return pa.table(empty, names)
        groups, first, group = np.unique(counts["group_id"].to_numpy(), return_index=True, return_inverse=True)
        prior, unseen = counts["prior"].to_numpy()[first], np.log(alpha) - counts["denom"].to_numpy()[first]
        tokens = counts["token"].combine_chunks().unique()
        token = pc.index_in(counts["token"], value_set=tokens).to_numpy()
        order = np.argsort(token, kind="stable")
        group, gain = group[order], (np.log(counts["n_tg"].to_numpy() + alpha) - np.log(alpha))[order]
        starts = np.searchsorted(token[order], np.arange(len(tokens) + 1))
        listed = sets["tokens"].combine_chunks()
        asked = pc.index_in(listed.flatten(), value_set=tokens).fill_null(-1).to_numpy()
        ends, found = np.cumsum(listed.value_lengths().to_numpy()), []
        for i, own in enumerate(np.split(asked, ends[:-1])):
            score, shared = prior + len(own) * unseen, np.zeros(len(groups), bool)
            for t in own[own >= 0]:
                having = slice(starts[t], starts[t + 1])
                score[group[having]] += gain[having]
                shared[group[having]] = True
            own = np.flatnonzero(shared)
            # Groups stand in order of their ids, which decide between equal scores.
            best = own[np.argsort(-score[own], kind="stable")[:top_k]]
            found.append((np.full(len(best), i), groups[best], score[best]))
        rows, ids, scores = map(np.concatenate, zip(*found))
        return pa.table([sets["set_id"].take(pa.array(rows)), pa.array(ids), pa.array(scores)], names)
    return run


def suggest_groups(train_tokens: DataFrame, labels: DataFrame, query_tokens: DataFrame,
                   groups: DataFrame, top_k: int = 3, alpha: float = 1.0) -> DataFrame:
    """Multinomial naive Bayes over tokens, scored only on shared tokens.

    ``labels`` is (host_id, group_id) for training hosts; ``groups`` maps
    group_id to group_name. For a query host h and group g,
    score = log P(g) + sum over tokens t of h of log P(t | g), with Laplace
    smoothing. Tokens of h unseen with g contribute the smoothing term, so
    only (h, g) pairs sharing a token are materialised and the rest of the
    score is a per-group constant. A group is suggested for a host only when
    they share at least one token: a group with no evidence in common is never
    a suggestion, however large its prior. The best ``top_k`` eligible groups
    per host are kept (ties by group id); a host sharing no token with any
    group gets no suggestion. Hosts with the same tokens get the same groups, so
    each distinct set of tokens is scored once. Common tokens join nearly all sets
    with nearly all groups, so the pairs are scored inside tasks and only the best
    of each part leave them.
    """
    checkpoint_dir(labels.sparkSession)
    vocab = train_tokens.select("token").distinct().count() or 1
    n_train = labels.select("host_id").distinct().count() or 1
    counts = (train_tokens.join(labels, "host_id")
              .groupBy("group_id", "token").agg(F.count(F.lit(1)).alias("n_tg")).checkpoint(eager=True))
    per_group = (labels.groupBy("group_id").agg(F.count(F.lit(1)).alias("n_g"))
                 .join(counts.groupBy("group_id").agg(F.sum("n_tg").alias("tokens_g")), "group_id", "left")
                 .withColumn("tokens_g", F.coalesce("tokens_g", F.lit(0)))
                 .withColumn("prior", F.log(F.col("n_g") / F.lit(float(n_train))))
                 .withColumn("denom", F.log(F.col("tokens_g") + F.lit(alpha * vocab))))
    described = (query_tokens.groupBy("host_id").agg(F.sort_array(F.collect_list("token")).alias("tokens"))
                 .withColumn("set_id", F.sha2(F.to_json("tokens"), 256)))
    sets = described.select("set_id", "tokens").dropDuplicates(["set_id"])
    every = F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1)))
    asked = (sets.withColumn("i", F.pmod(F.xxhash64("set_id"), F.lit(PARTS)).cast("int")).withColumn("j", every)
             .repartition(PARTS * PARTS, "i", "j"))
    known = (counts.join(per_group.select("group_id", "prior", "denom"), "group_id")
             .withColumn("j", F.pmod(F.xxhash64("group_id"), F.lit(PARTS)).cast("int")).withColumn("i", every)
             .repartition(PARTS * PARTS, "i", "j"))
    scored = asked.groupBy("i", "j").cogroup(known.groupBy("i", "j")).applyInArrow(
        _best_groups(top_k, alpha), "set_id string, group_id long, score double")
    w = Window.partitionBy("set_id").orderBy(F.col("score").desc(), F.col("group_id").asc())
    best = scored.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= top_k).join(groups, "group_id")
    return (described.select("host_id", "set_id").join(best, "set_id")
            .select("host_id", "group_id", "group_name", "score", "rank"))


def cluster_hosts(hosts: DataFrame, tokens: DataFrame, k: int = 8, num_features: int = 1 << 12, seed: int = 7,
                  max_iter: int = 20) -> DataFrame:
    """(host_id, cluster) by k-means over hashed, L2-normalised token vectors.

    A host without tokens has an empty vector. k-means runs as distributed iterations over the host vectors, which are
    written once, so no iteration repeats the joins behind them; only the k centres travel to the driver.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import HashingTF, Normalizer

    checkpoint_dir(hosts.sparkSession)
    listed = tokens.groupBy("host_id").agg(F.collect_set("token").alias("tokens"))
    docs = hosts.join(listed, "host_id", "left").withColumn(
        "tokens", F.coalesce("tokens", F.array().cast("array<string>")))
    tf = HashingTF(inputCol="tokens", outputCol="tf", numFeatures=num_features, binary=True).transform(docs)
    vec = (Normalizer(inputCol="tf", outputCol="features", p=2.0).transform(tf)
           .select("host_id", "features").checkpoint(eager=True))
    model = KMeans(k=k, seed=seed, maxIter=max_iter, featuresCol="features", predictionCol="cluster").fit(vec)
    return model.transform(vec).select("host_id", F.col("cluster").cast("bigint").alias("cluster"))


def describe_clusters(assigned: DataFrame, tokens: DataFrame, top_n: int = 5) -> DataFrame:
    """Per cluster: size and its most common tokens (a candidate group's signature)."""
    sizes = assigned.groupBy("cluster").agg(F.count(F.lit(1)).alias("cluster_size"))
    tok = (assigned.join(tokens, "host_id").groupBy("cluster", "token").agg(F.count(F.lit(1)).alias("n")))
    w = Window.partitionBy("cluster").orderBy(F.col("n").desc(), F.col("token").asc())
    top = (tok.withColumn("r", F.row_number().over(w)).where(F.col("r") <= top_n)
           .groupBy("cluster").agg(F.array_sort(F.collect_list(F.struct("r", "token"))).alias("t"))
           .select("cluster", F.transform("t", lambda x: x["token"]).alias("top_tokens")))
    return sizes.join(top, "cluster", "left")
