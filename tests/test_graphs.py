"""Reply-thread resolution and PageRank against direct computations."""

from __future__ import annotations

import datetime as dt

import numpy as np

from lexiscan.operators import graphs as gr


def test_resolve_roots_chain_cycle_and_missing_parent(spark):
    chain = [(i, i - 1 if i > 0 else None) for i in range(40)]
    extra = [(100, 999), (101, 100), (200, 201), (201, 200), (202, 200)]
    nodes = spark.createDataFrame(chain + extra, "id bigint, parent bigint")
    got = {r["id"]: (r["root"], r["depth"]) for r in gr.resolve_roots(nodes).collect()}
    for i in range(40):
        assert got[i] == (0, i)
    assert got[100] == (100, 0) and got[101] == (100, 1)
    assert got[200] == (None, None) and got[201] == (None, None) and got[202] == (None, None)


def test_pagerank_matches_power_iteration(spark):
    # Handles and mentions made up for the test.
    edges = [("a", "b", 2), ("a", "c", 1), ("b", "c", 1), ("c", "a", 1), ("d", "c", 3)]
    names = ["a", "b", "c", "d", "e"]
    nodes_df = spark.createDataFrame([(n,) for n in names], "handle string")
    edges_df = spark.createDataFrame(edges, "src string, dst string, w bigint")
    got = {r["handle"]: r["rank"] for r in gr.pagerank(spark, nodes_df, edges_df).collect()}

    n = len(names)
    idx = {h: i for i, h in enumerate(names)}
    out = {}
    for s, d, w in edges:
        out[s] = out.get(s, 0) + w
    r = np.full(n, 1.0 / n)
    for _ in range(500):
        new = np.full(n, 0.15 / n)
        dangling = sum(r[idx[h]] for h in names if h not in out)
        new += 0.85 * dangling / n
        for s, d, w in edges:
            new[idx[d]] += 0.85 * r[idx[s]] * w / out[s]
        r = new
    assert abs(sum(got.values()) - 1.0) < 1e-9
    for h in names:
        assert abs(got[h] - r[idx[h]]) / r[idx[h]] < 1e-3


def test_mentions_are_cut_lower_cased_and_counted_per_post(spark):
    t0 = dt.datetime(2026, 3, 1)
    # Posts made up for the test.
    rows = [
        (1, t0, "Alice", "hi @Bob and @bob again @averyveryverylonghandle_x"),
        (2, t0, "alice", "@BOB"),
        (3, t0, "bob", "@bob talking to myself"),
    ]
    tweets = spark.createDataFrame(rows, "tweet_id bigint, created_at timestamp, screen_name string, text string")
    nodes, edges = gr.mention_edges(tweets)
    e = {(r["src"], r["dst"]): r["w"] for r in edges.collect()}
    assert e == {("alice", "bob"): 2, ("alice", "averyveryverylo"): 1}
    assert {r["handle"] for r in nodes.collect()} == {"alice", "bob", "averyveryverylo"}
