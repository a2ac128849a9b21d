"""Mention and repost graphs: edges, weighted PageRank, components, communities.

Graph algorithms run as iterated DataFrame joins and aggregations: each round
joins the edge table with the current vertex values and aggregates per
destination with map-side partial sums, so a handle mentioned by a third of
all posts is summed in parallel rather than collected. Only one or two numbers
per round reach the driver (the convergence measure and the dangling mass).
Vertex values are persisted per round and checkpointed to the shared
checkpoint folder every few rounds to keep plans short and to survive lost
executors.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import mentioned_handles
from ..session import work_root as use_checkpoints
from .accounts import retweet_edges

CHECKPOINT_EVERY = 2


def mention_graph_edges(enriched: DataFrame) -> DataFrame:
    """Directed edges src -> dst: posts in which handle src mentions dst.

    src is the lower-cased author handle; a handle never links to itself.
    """
    rows = enriched.where(F.col("username").isNotNull()).select(
        F.lower("username").alias("src"), F.explode(mentioned_handles("text")).alias("dst"))
    return rows.where(F.col("src") != F.col("dst")).groupBy("src", "dst").agg(F.count(F.lit(1)).alias("mentions"))


def _persist(df: DataFrame, round_no: int) -> DataFrame:
    if round_no % CHECKPOINT_EVERY == 0:
        return df.checkpoint(eager=True)
    return df.persist(StorageLevel.MEMORY_AND_DISK)


def pagerank(edges: DataFrame, src: str = "src", dst: str = "dst", weight: str = "mentions",
             damping: float = 0.85, tol: float = 1e-6, max_rounds: int = 200) -> DataFrame:
    """Weighted PageRank with dangling mass spread evenly; scores sum to 1.

    Iterates PR(v) = (1-d)/N + d * (sum_u PR(u) w(u,v)/W(u) + dangling/N) until
    the largest relative change of any score is below ``tol``.
    """
    e = edges.select(F.col(src).alias("u"), F.col(dst).alias("v"), F.col(weight).cast("double").alias("w"))
    out_w = e.groupBy("u").agg(F.sum("w").alias("out_weight"))
    links = e.join(out_w, "u").select("u", "v", (F.col("w") / F.col("out_weight")).alias("p"))
    links = links.persist(StorageLevel.MEMORY_AND_DISK)
    nodes = e.select(F.col("u").alias("node")).union(e.select(F.col("v").alias("node"))).distinct()
    nodes = nodes.join(out_w.select(F.col("u").alias("node"), F.lit(False).alias("dangling")), "node", "left")
    nodes = nodes.na.fill(True, ["dangling"]).persist(StorageLevel.MEMORY_AND_DISK)
    n = nodes.count()
    if n == 0:
        return nodes.select(F.col("node").alias("handle"), F.lit(0.0).alias("score"))
    ranks = nodes.select("node", "dangling", F.lit(1.0 / n).alias("rank"))
    dangling_mass = ranks.where("dangling").agg(F.sum("rank")).collect()[0][0] or 0.0
    for round_no in range(1, max_rounds + 1):
        contrib = links.join(ranks.select(F.col("node").alias("u"), "rank"), "u").groupBy("v").agg(
            F.sum(F.col("rank") * F.col("p")).alias("c"))
        base = (1.0 - damping) / n + damping * dangling_mass / n
        new = ranks.join(contrib.withColumnRenamed("v", "node"), "node", "left").select(
            "node", "dangling", (F.lit(base) + damping * F.coalesce(F.col("c"), F.lit(0.0))).alias("rank"),
            F.col("rank").alias("_old"))
        new = _persist(new, round_no)
        stats = new.agg(F.max(F.abs(F.col("rank") - F.col("_old")) / F.col("rank")).alias("delta"),
                        F.sum(F.when(F.col("dangling"), F.col("rank")).otherwise(0.0)).alias("dm")).collect()[0]
        ranks.unpersist()
        ranks = new.drop("_old")
        dangling_mass = stats.dm or 0.0
        if stats.delta is None or stats.delta < tol:
            break
    links.unpersist()
    return ranks.select(F.col("node").alias("handle"), F.col("rank").alias("score"))


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """Connected components of an undirected graph by alternating star rounds.

    A large-star round links every vertex's greater neighbours to the smallest
    vertex it knows, a small-star round does so with the lesser ones. Distances
    shrink by a constant factor each time, so a chain of n vertices takes about
    log(n) rounds; it ends when every vertex is linked to its component's smallest
    one. Links with a null end are ignored. Returns (node, component).
    """
    use_checkpoints(links.sparkSession)
    given = links.select(F.col(a).alias("x"), F.col(b).alias("y")).dropna()
    nodes = given.select(F.col("x").alias("node")).union(given.select("y")).distinct()
    # each link is held as (greater, lesser)
    stars = given.where("x != y").select(F.greatest("x", "y").alias("x"), F.least("x", "y").alias("y")) \
        .distinct().checkpoint()
    before = None
    while True:
        both = stars.union(stars.select("y", "x"))
        least = both.groupBy("x").agg(F.least(F.min("y"), F.col("x")).alias("least"))
        large = both.join(least, "x").where("y > x").select(F.col("y").alias("x"), F.col("least").alias("y")).distinct()
        least = large.groupBy("x").agg(F.min("y").alias("least"))
        small = large.join(least, "x").select(F.explode(F.array(
            F.struct("x", F.col("least").alias("y")), F.struct(F.col("y").alias("x"), F.col("least").alias("y")))).alias("l"))
        stars = small.select("l.*").where("x != y").distinct().checkpoint()
        now = stars.agg(F.count("*"), F.sum(F.xxhash64("x", "y").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    return nodes.join(stars.select(F.col("x").alias("node"), F.col("y").alias("component")), "node", "left") \
        .select("node", F.coalesce("component", "node").alias("component"))


def repost_handle_links(enriched: DataFrame) -> DataFrame:
    """Undirected links between a repost's source handle and every lower-cased
    handle the reposting account posts under."""
    edges = retweet_edges(enriched).select("source", "userid")
    handles = (enriched.where(F.col("userid").isNotNull() & F.col("username").isNotNull())
               .select("userid", F.lower("username").alias("handle")).distinct())
    return edges.join(handles, "userid").select(F.col("source").alias("a"), F.col("handle").alias("b")).distinct()


def retweet_components(enriched: DataFrame) -> DataFrame:
    """Handles of the repost graph grouped into connected components, each
    named by its smallest handle, with the component's size."""
    comp = connected_components(repost_handle_links(enriched))
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return comp.join(sizes, "component").select(F.col("node").alias("handle"), "component", "size")


def label_propagation(weighted: DataFrame, rounds: int = 10) -> DataFrame:
    """Community detection by synchronous weighted label propagation.

    ``weighted`` holds undirected (a, b, w) links. Each round every vertex
    adopts the label carrying the most link weight among its neighbours
    (its own label wins a tie, then the smallest label); it stops when no label changes or
    after ``rounds``. Returns (node, community).
    """
    e = weighted.select(F.col("a").alias("x"), F.col("b").alias("y"), F.col("w").cast("double").alias("w"))
    both = e.union(e.select(F.col("y").alias("x"), F.col("x").alias("y"), "w")).where(F.col("x") != F.col("y"))
    both = both.groupBy("x", "y").agg(F.sum("w").alias("w")).persist(StorageLevel.MEMORY_AND_DISK)
    labels = both.select(F.col("x").alias("node")).distinct().withColumn("label", F.col("node"))
    labels = labels.persist(StorageLevel.MEMORY_AND_DISK)
    for round_no in range(1, rounds + 1):
        votes = both.join(labels.withColumnRenamed("node", "x"), "x")
        # a vertex's own label gets a tiny vote, so it keeps it on a tie
        own = labels.select(F.col("node").alias("y"), "label", F.lit(1e-9).alias("w"))
        tally = votes.select("y", "label", "w").unionByName(own).groupBy("y", "label").agg(F.sum("w").alias("s"))
        best = tally.groupBy("y").agg(F.min(F.struct((-F.col("s")).alias("_s"), "label")).alias("_b"))
        new = labels.join(best.select(F.col("y").alias("node"), F.col("_b.label").alias("_new")), "node", "left") \
            .select("node", F.coalesce("_new", "label").alias("label"),
                    (F.coalesce(F.col("_new") != F.col("label"), F.lit(False))).alias("_changed"))
        new = _persist(new, round_no)
        changed = new.where("_changed").count()
        labels.unpersist()
        labels = new.drop("_changed")
        if changed == 0:
            break
    both.unpersist()
    return labels.select("node", F.col("label").alias("community"))


def account_communities(enriched: DataFrame) -> DataFrame:
    """Communities of handles that mention and repost each other.

    Mention and repost links are merged into one undirected weighted graph
    (weight = number of posts linking the two handles) and partitioned with
    label propagation. Returns handle, community (a member handle naming it)
    and the community's size.
    """
    mentions = mention_graph_edges(enriched).select(F.col("src").alias("a"), F.col("dst").alias("b"),
                                                    F.col("mentions").alias("w"))
    reposts = retweet_edges(enriched).join(
        enriched.where(F.col("username").isNotNull()).select("userid", F.lower("username").alias("b")).distinct(),
        "userid").select(F.col("source").alias("a"), "b", F.col("retweets").alias("w"))
    graph = mentions.unionByName(reposts).where(F.col("a") != F.col("b"))
    comm = label_propagation(graph)
    sizes = comm.groupBy("community").agg(F.count(F.lit(1)).alias("size"))
    return comm.join(sizes, "community").select(F.col("node").alias("handle"), "community", "size")
