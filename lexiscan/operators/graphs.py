"""Graph jobs over posts: reply threads, repost cascades and mention PageRank.

Following parent links to the root uses pointer jumping: every unresolved
post replaces its pointer with its pointer's pointer, so a chain of length L
resolves in about log2(L) rounds, each one an ordinary join.  Each round's
newly jumped rows are checkpointed to the session's checkpoint folder, which
cuts the lineage and keeps a lost executor from replaying earlier rounds;
rows already resolved are never rewritten.

PageRank is the power iteration written as a join of ranks with the
normalised edge table and an aggregation by destination.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexiscan.operators.posts import distinct_posts
from lexiscan.sources.sinks import checkpoint


def _checkpoint(df: DataFrame) -> DataFrame:
    return checkpoint(df)


def resolve_roots(nodes: DataFrame, max_rounds: int | None = None, greatest: str | None = None) -> DataFrame:
    """Root and depth of every node of a forest given as ``id, parent``.

    ``nodes`` has one row per ``id``; a ``parent`` that is null or not an ``id``
    makes the node a root (depth 0).  Nodes on a cycle, or leading into one,
    get null ``root`` and ``depth``.  Returns ``id, root, depth`` and, if ``greatest``
    names a column of ``nodes``, its largest value from the node up to the root.

    Resolved rows are written once and never again; each round checkpoints
    only the rows that are still jumping, which after the first rounds are a
    small share of all posts.
    """
    carried = [greatest] if greatest else []
    larger = [F.greatest(c, f"_{c}").alias(c) for c in carried]
    ids = nodes.select(F.col("id").alias("_pid"), *(F.col(c).alias(f"_{c}") for c in carried))
    linked = nodes.join(ids, F.col("parent") == F.col("_pid"), "left").select(
        "id", F.col("_pid").alias("parent"), *larger
    )
    state = _checkpoint(
        linked.select(
            "id",
            F.coalesce("parent", "id").alias("hop"),
            F.when(F.col("parent").isNull(), 0).otherwise(1).cast("bigint").alias("dist"),
            F.col("parent").isNull().alias("done"),
            *carried,
        )
    )
    n = state.count()
    rounds = max_rounds if max_rounds is not None else int(math.ceil(math.log2(max(n, 2)))) + 2
    resolved = [state.where(F.col("done"))]
    active = state.where(~F.col("done"))
    for _ in range(rounds):
        if active.isEmpty():
            break
        current = resolved[0]
        for part in resolved[1:] + [active]:
            current = current.unionByName(part)
        lookup = current.select(
            F.col("id").alias("_h"),
            F.col("hop").alias("_hop"),
            F.col("dist").alias("_dist"),
            F.col("done").alias("_done"),
            *(F.col(c).alias(f"_{c}") for c in carried),
        )
        jumped = _checkpoint(
            active.join(lookup, F.col("hop") == F.col("_h"), "inner").select(
                "id",
                F.col("_hop").alias("hop"),
                (F.col("dist") + F.col("_dist")).alias("dist"),
                F.col("_done").alias("done"),
                *larger,
            )
        )
        resolved.append(jumped.where(F.col("done")))
        active = jumped.where(~F.col("done"))
    result = active
    for part in resolved:
        result = result.unionByName(part)
    return result.select(
        "id",
        F.when(F.col("done"), F.col("hop")).alias("root"),
        F.when(F.col("done"), F.col("dist")).alias("depth"),
        *carried,
    )


def thread_roots(tweets: DataFrame) -> DataFrame:
    """For every distinct post: the first post of its reply thread and its depth."""
    posts = distinct_posts(tweets, ["tweet_id", "reply_to"])
    r = resolve_roots(posts.select(F.col("tweet_id").alias("id"), F.col("reply_to").alias("parent")))
    return r.select(F.col("id").alias("tweet_id"), F.col("root").alias("root_id"), "depth")


def thread_sizes(tweets: DataFrame) -> DataFrame:
    """Per reply thread with at least one reply: posts, max depth, participants, time span."""
    posts = distinct_posts(tweets, ["tweet_id", "reply_to", "user_id", "created_at"])
    roots = thread_roots(tweets)
    joined = posts.join(roots, "tweet_id").where(F.col("root_id").isNotNull())
    return (
        joined.groupBy("root_id")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("posts"),
            F.max("depth").cast("bigint").alias("max_depth"),
            F.count_distinct("user_id").cast("bigint").alias("participants"),
            F.min("created_at").alias("first_at"),
            F.max("created_at").alias("last_at"),
        )
        .where(F.col("posts") > 1)
    )


def repost_cascades(tweets: DataFrame) -> DataFrame:
    """Per original post with reposts: reposts, distinct reposters, deepest hop, first repost time."""
    posts = distinct_posts(tweets, ["tweet_id", "retweet_of", "user_id", "created_at"])
    r = resolve_roots(posts.select(F.col("tweet_id").alias("id"), F.col("retweet_of").alias("parent")))
    reposts = (
        posts.join(r.withColumnRenamed("id", "tweet_id"), "tweet_id")
        .where(F.col("root").isNotNull() & (F.col("depth") > 0))
    )
    return reposts.groupBy(F.col("root").alias("origin_id")).agg(
        F.count(F.lit(1)).cast("bigint").alias("reposts"),
        F.count_distinct("user_id").cast("bigint").alias("reposters"),
        F.max("depth").cast("bigint").alias("max_hops"),
        F.min("created_at").alias("first_repost_at"),
    )


# ---------------------------------------------------------------------------
# Mention graph
# ---------------------------------------------------------------------------

# '@' followed by a maximal run of ASCII letters, digits and underscores.
MENTION = r"@([A-Za-z0-9_]+)"
HANDLE_LENGTH = 15


def mention_edges(tweets: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(nodes, edges)`` of the mention graph.

    Nodes are lower-cased author handles and mentioned handles; an edge
    ``src -> dst`` weighs the number of the author's posts mentioning ``dst``
    (self-mentions excluded).
    """
    posts = distinct_posts(tweets, ["tweet_id", "screen_name", "text"])
    mentioned = F.array_distinct(
        F.transform(
            F.regexp_extract_all(F.coalesce("text", F.lit("")), F.lit(MENTION), F.lit(1)),
            lambda m: F.lower(F.substring(m, 1, HANDLE_LENGTH)),
        )
    )
    pairs = posts.select(F.lower("screen_name").alias("src"), F.explode(mentioned).alias("dst"))
    edges = (
        pairs.where(F.col("src") != F.col("dst"))
        .groupBy("src", "dst")
        .agg(F.count(F.lit(1)).cast("bigint").alias("w"))
    )
    nodes = (
        posts.select(F.lower("screen_name").alias("handle"))
        .unionByName(pairs.select(F.col("dst").alias("handle")))
        .distinct()
    )
    return nodes, edges


def pagerank(
    spark: SparkSession,
    nodes: DataFrame,
    edges: DataFrame,
    damping: float = 0.85,
    tol: float = 1e-5,
    max_iter: int = 300,
    rounds_per_checkpoint: int = 5,
) -> DataFrame:
    """Weighted PageRank with dangling mass spread evenly; ranks sum to 1.

    ``nodes``: ``handle``; ``edges``: ``src, dst, w``.  When dangling mass
    and teleport are both uniform, the ranks are the normalised solution of
    ``x = (1 - d) / n + d * P^T x``, so a round needs only the flow along the
    edges: the rank table is read once per round and several rounds chain in
    one plan before a reliable checkpoint cuts the lineage.  Iteration stops
    when no node's value changes by more than ``tol`` relative to it over a
    round; the remaining error is then at most ``tol * d / (1 - d)``.
    Returns ``handle, rank``.
    """
    nodes = _checkpoint(nodes.select("handle").distinct())
    n = nodes.count()
    if n == 0:
        return nodes.withColumn("rank", F.lit(None).cast("double"))
    out_w = edges.groupBy("src").agg(F.sum("w").alias("_out"))
    links = _checkpoint(
        edges.join(out_w, "src").select("src", "dst", (F.col("w") / F.col("_out")).alias("p"))
    )
    base = F.lit((1.0 - damping) / n)

    def step(x: DataFrame) -> DataFrame:
        flow = (
            links.join(x.select(F.col("handle").alias("src"), "x"), "src")
            .groupBy(F.col("dst").alias("handle"))
            .agg(F.sum(F.col("x") * F.col("p")).alias("_in"))
        )
        return nodes.join(flow, "handle", "left").select(
            "handle", (base + F.lit(damping) * F.coalesce("_in", F.lit(0.0))).alias("x")
        )

    x = _checkpoint(nodes.select("handle", F.lit(1.0 / n).alias("x")))
    done = 0
    while done < max_iter:
        for _ in range(rounds_per_checkpoint - 1):
            x = step(x)
        last = step(x).withColumnRenamed("x", "_new").join(x, "handle")
        checked = _checkpoint(last)
        done += rounds_per_checkpoint
        change = checked.agg(F.max(F.abs(F.col("_new") - F.col("x")) / F.col("_new"))).first()[0]
        x = checked.select("handle", F.col("_new").alias("x"))
        if change is not None and change < tol:
            break
    total = x.agg(F.sum("x").alias("_total"))
    return x.crossJoin(total).select("handle", (F.col("x") / F.col("_total")).alias("rank"))


def mention_graph_rank(spark: SparkSession, tweets: DataFrame) -> DataFrame:
    """PageRank of every handle in the mention graph, with its total incoming weight."""
    nodes, edges = mention_edges(tweets)
    edges = _checkpoint(edges)
    ranks = pagerank(spark, nodes, edges)
    in_w = edges.groupBy(F.col("dst").alias("handle")).agg(F.sum("w").cast("bigint").alias("in_weight"))
    return ranks.join(in_w, "handle", "left").select(
        "handle", "rank", F.coalesce("in_weight", F.lit(0)).cast("bigint").alias("in_weight")
    )
