"""Group suggestions against a plain-Python naive Bayes with the same rules."""

import math
from collections import Counter, defaultdict

import pytest

from fleetbook.operators.learn import cluster_hosts, suggest_groups

# made-up hosts, tokens and groups for the test
TRAIN = {1: ["os=linux", "addr=web", "site=ams"], 2: ["os=linux", "addr=web", "site=lon"],
         3: ["os=bsd", "addr=db", "site=ams"], 4: ["os=linux", "addr=db", "site=ams"],
         5: ["addr=cache"], 6: ["os=linux", "tags:array"]}
LABELS = [(1, 10), (2, 10), (3, 20), (4, 20), (4, 30), (5, 40), (6, 30)]
QUERY = {100: ["os=linux", "addr=web"], 101: ["addr=db", "site=ams", "os=bsd"],
         102: ["never=seen"], 103: ["os=linux"], 104: ["addr=cache", "tags:array", "site=lon"]}
NAMES = {10: "web", 20: "db", 30: "mixed", 40: "cache"}


def brute_force(top_k, alpha=1.0):
    vocab = {t for ts in TRAIN.values() for t in ts}
    n_train = len({h for h, _ in LABELS})
    n_g = Counter(g for _, g in LABELS)
    n_tg = defaultdict(Counter)
    for h, g in LABELS:
        for t in TRAIN[h]:
            n_tg[g][t] += 1
    tokens_g = {g: sum(n_tg[g].values()) for g in n_g}
    out = {}
    for h, ts in QUERY.items():
        scores = []
        for g in n_g:
            if not any(n_tg[g][t] for t in ts):
                continue
            s = math.log(n_g[g] / n_train) + sum(
                math.log((n_tg[g][t] + alpha) / (tokens_g[g] + alpha * len(vocab))) for t in ts)
            scores.append((-s, g))
        out[h] = [(g, -negs) for negs, g in sorted(scores)[:top_k]]
    return out


def _df(spark, mapping):
    return spark.createDataFrame([(h, t) for h, ts in mapping.items() for t in ts], "host_id BIGINT, token STRING")


@pytest.mark.parametrize("top_k", [1, 3])
def test_suggestions_match_plain_naive_bayes(spark, top_k):
    labels = spark.createDataFrame(LABELS, "host_id BIGINT, group_id BIGINT")
    names = spark.createDataFrame(list(NAMES.items()), "group_id BIGINT, group_name STRING")
    got = suggest_groups(_df(spark, TRAIN), labels, _df(spark, QUERY), names, top_k).collect()
    by_host = defaultdict(list)
    for r in sorted(got, key=lambda r: (r["host_id"], r["rank"])):
        assert r["group_name"] == NAMES[r["group_id"]]
        by_host[r["host_id"]].append((r["group_id"], r["score"]))
    expected = brute_force(top_k)
    assert set(by_host) == {h for h, v in expected.items() if v}
    for h, want in expected.items():
        have = by_host.get(h, [])
        assert [g for g, _ in have] == [g for g, _ in want]
        assert all(math.isclose(a, b, rel_tol=1e-9) for (_, a), (_, b) in zip(have, want))


def test_only_the_best_groups_leave_a_task(spark):
    """A token that all hosts and groups share must not give a row for each host and group."""
    # made-up hosts: each has its own value and one that all of them share
    train = {h: ["os=linux", f"rack={h}"] for h in range(400)}
    labels = spark.createDataFrame([(h, 1000 + h) for h in train], "host_id BIGINT, group_id BIGINT")
    names = spark.createDataFrame([(1000 + h, f"g{h}") for h in train], "group_id BIGINT, group_name STRING")
    query = {5000 + h: ["os=linux", f"rack={h}"] for h in range(0, 400, 2)}
    got = suggest_groups(_df(spark, train), labels, _df(spark, query), names, 1)
    assert {(r["host_id"], r["group_id"]) for r in got.collect()} == {(h, h - 4000) for h in query}
    assert "FlatMapCoGroupsInArrow" in got._jdf.queryExecution().toString()


def test_clusters_are_learned_from_written_vectors(spark):
    """k-means reads its input many times, so the joins behind the vectors must not be repeated."""
    hosts = spark.createDataFrame([(h,) for h in (*TRAIN, 7)], "host_id BIGINT")
    found = cluster_hosts(hosts, _df(spark, TRAIN), 2)
    assert {r["host_id"] for r in found.collect()} == {*TRAIN, 7}
    assert "Join" not in found._jdf.queryExecution().optimizedPlan().toString()
