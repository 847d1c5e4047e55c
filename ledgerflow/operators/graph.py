"""Iterative graph algorithms over ledger edge tables.

Every loop is a sequence of DataFrame joins and aggregations with one action
per round.  State is persisted between rounds and checkpointed into the shared
work folder every few rounds, so lineage stays short and a lost executor costs
a few rounds, not the whole history.  Loops stop on a
fixpoint test (a count), never on a fixed round budget that could cut results.
Hub nodes (an address on a tenth of all rows) only ever appear as join or
group keys, where partial aggregation and adaptive skew-join splitting apply;
no group is collected into one task.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.hashing import is_coinbase_ref
from ledgerflow.operators.ledger import not_coinbase
from ledgerflow.session import cut_lineage, new_folder, stored

DAMPING = 0.85


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Smallest node id of each node's component: ``node, label``.

    Alternating star contraction.  Edges point from a node to a smaller one.
    The large-star step moves every larger neighbour of a node over to the
    node's smallest neighbour; the small-star step does so with the smaller
    ones.  Paths halve in each round, so long chains take few rounds, and in
    the end every node points straight at the smallest of its component.
    Nodes without edges label themselves; NULL nodes and ends are left out.
    """
    apart = edges.filter(F.col("src") != F.col("dst"))  # leaves out NULL ends too
    links = cut_lineage(apart.select(
        F.greatest("src", "dst").alias("node"), F.least("src", "dst").alias("label")).distinct())
    before = None
    while True:
        now = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "label").cast("decimal(38,0)"))).first()
        if now == before or now[0] == 0:
            break
        before = now
        links = cut_lineage(_small_star(_large_star(links)))
    known = nodes.select("node").filter(F.col("node").isNotNull()).distinct()
    return known.join(links, "node", "left").select("node", F.coalesce("label", "node").alias("label"))


def _large_star(links: DataFrame) -> DataFrame:
    ends = links.select(F.inline(F.array(
        F.struct(F.col("node").alias("end"), F.col("label").alias("other")),
        F.struct(F.col("label").alias("end"), F.col("node").alias("other")))))
    low = ends.groupBy("end").agg(F.min("other").alias("other")).select("end", F.least("end", "other").alias("low"))
    return links.join(low, F.col("label") == F.col("end")).select(
        F.col("node").alias("from"), F.col("low").alias("to")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    low = links.groupBy(F.col("from").alias("start")).agg(F.min("to").alias("low"))
    # Each link gives its end the smallest end beside it, and its start that same one.
    return links.join(low, F.col("from") == F.col("start")).select(F.inline(F.array(
        F.struct(F.col("start").alias("node"), F.col("low").alias("label")),
        F.struct(F.col("to").alias("node"), F.col("low").alias("label"))))).filter("node != label").distinct()


def address_clusters(resolved: DataFrame) -> DataFrame:
    """Common-owner clusters: input addresses of one transaction are linked.

    Each transaction links its input addresses to its smallest input address
    (a star, not all pairs), which gives the same components.
    """
    a = resolved.filter(F.col("input_address").isNotNull()).select(
        "tx_hash", F.col("input_address").alias("node")).distinct()
    hub = a.groupBy("tx_hash").agg(F.min("node").alias("hub"))
    edges = a.join(hub, "tx_hash").select(F.col("node").alias("src"), F.col("hub").alias("dst"))
    labels = connected_components(a.select("node").distinct(), edges)
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("cluster_size"))
    return labels.join(sizes, "label").select(
        F.col("node").alias("address"), F.col("label").alias("cluster_id"), "cluster_size")


def cluster_flows(flows: DataFrame, clusters: DataFrame) -> DataFrame:
    """Value flows between common-owner clusters.

    ``clusters(address, cluster_id)`` maps input addresses to their cluster;
    an address outside it (one that never spent) is a cluster of its own.
    Flows are first totalled per address pair (partial aggregation absorbs hot
    addresses), then both ends are mapped to clusters and totalled again per
    cluster pair.  ``internal`` marks flows that stay inside one cluster, such
    as change.  Flows with a NULL address or a NULL value are left out.
    """
    pairs = flows.filter(F.col("payer_address").isNotNull() & F.col("payee_address").isNotNull()
                         & F.col("value").isNotNull()).groupBy("payer_address", "payee_address").agg(
        F.count(F.lit(1)).alias("flows"), F.sum("value").alias("value"))
    c = clusters.select("address", "cluster_id")
    payer = c.select(F.col("address").alias("payer_address"), F.col("cluster_id").alias("payer_cluster"))
    payee = c.select(F.col("address").alias("payee_address"), F.col("cluster_id").alias("payee_cluster"))
    mapped = pairs.join(payer, "payer_address", "left").join(payee, "payee_address", "left").select(
        F.coalesce("payer_cluster", "payer_address").alias("payer_cluster"),
        F.coalesce("payee_cluster", "payee_address").alias("payee_cluster"), "flows", "value")
    return mapped.groupBy("payer_cluster", "payee_cluster").agg(
        F.sum("flows").alias("flows"), F.sum("value").alias("total_value")).withColumn(
        "internal", F.col("payer_cluster") == F.col("payee_cluster"))


def _numbered(edges: DataFrame, root: str, nodes: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Number the ends of ``edges(src, dst)`` and ``nodes(node)``: ``node, id``, and the distinct edges by number.

    A loop moves its nodes in every round, and numbers are several times
    shorter than hashes and addresses.  They are stored, so a task that runs
    again finds the same ones.
    """
    edges = stored(edges.select("src", "dst").distinct(), f"{root}/named-edges")
    names = edges.select(F.explode(F.array("src", "dst")).alias("node"))
    if nodes is not None:
        names = names.unionByName(nodes.select("node"))
    names = stored(names.distinct().select("node", F.monotonically_increasing_id().alias("id")), f"{root}/names")
    for end in ("src", "dst"):
        number = names.select(F.col("node").alias(end), F.col("id").alias(f"{end}_id"))
        edges = edges.join(number, end).drop(end).withColumnRenamed(f"{end}_id", end)
    return names, stored(edges.select("src", "dst"), f"{root}/edges")


# Edges by number are short: so many make one task of a round worth starting.
EDGES_A_TASK = 250_000


def _dealt(edges: DataFrame, count: int) -> DataFrame:
    """Hold ``edges`` dealt and sorted by ``src``: a round that joins nodes to it moves the nodes only."""
    parts = count // EDGES_A_TASK + 2  # a single one would not count as dealt by a key
    held = edges.repartition(parts, "src").sortWithinPartitions("src").persist(StorageLevel.MEMORY_AND_DISK)
    held.count()  # the planner knows how they are dealt once they are held
    return held


class _Rounds:
    """Keeps the frames of an iterative job: persisted between rounds, written
    to the reliable checkpoint folder every ``every`` rounds so that lineage
    stays short and an executor loss replays at most that many rounds."""

    def __init__(self, every: int = 8):
        self.every = every
        self.k = 0
        self.held: list[DataFrame] = []

    def keep(self, df: DataFrame) -> DataFrame:
        self.k += 1
        if self.k % self.every == 0:
            df = cut_lineage(df)
            self.release()  # nothing is worked out from earlier rounds any more
        else:
            df = df.persist(StorageLevel.MEMORY_AND_DISK)
            self.held.append(df)
        return df

    def release(self) -> None:
        for df in self.held:
            df.unpersist()
        self.held = []


def reachable(seeds: DataFrame, edges: DataFrame) -> DataFrame:
    """Breadth-first search forward from ``seeds(node)`` along ``edges(src, dst)``.

    Returns ``node, hops`` with hops the fewest edges from any seed.  The state
    is one table of visited nodes; each round expands only the newest frontier
    (rows with the latest hop count), drops already-visited nodes, and one
    action tests whether anything was added.
    """
    e = cut_lineage(edges.select("src", "dst").distinct())
    rounds = _Rounds(every=4)
    state = rounds.keep(seeds.select("node").distinct().withColumn("hops", F.lit(0).cast("long")))
    k = 0
    while True:
        frontier = state.filter(F.col("hops") == k)
        nxt = frontier.join(e, frontier["node"] == e["src"]).select(F.col("dst").alias("node")).distinct()
        nxt = nxt.join(state.select("node"), "node", "left_anti").withColumn("hops", F.lit(k + 1).cast("long"))
        state = rounds.keep(state.unionByName(nxt))
        k += 1
        if state.filter(F.col("hops") == k).isEmpty():
            break
    out = cut_lineage(state)
    rounds.release()
    return out


def longest_path_depth(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """``node, depth``: 0 without in-edges, else 1 plus the largest depth of the nodes before it.

    The graph is peeled from its sources.  A node is done as soon as all nodes
    before it are, so its depth is the number of the round in which that
    happens, and each edge is followed once.  Between rounds only those nodes
    are held that some, but not all, edges have reached.

    Nodes on a circle never get done, nor does anything after them: their depth
    is NULL.  Edges from a node to itself are left out.
    """
    spark, root = edges.sparkSession, new_folder(edges.sparkSession, "depths")
    names, links = _numbered(edges.filter(F.col("src") != F.col("dst")), root, nodes)
    links = _dealt(links.join(links.groupBy("dst").agg(F.count(F.lit(1)).alias("need")), "dst"), links.count())
    state = names.select(F.col("id").alias("node")).join(links.select(F.col("dst").alias("node")), "node", "left_anti").select(
        "node", F.lit(0).cast("long").alias("met"), F.lit(0).cast("long").alias("need"))
    depth = 0
    while True:
        state = stored(state, f"{root}/rounds/depth={depth}")
        ready = state.filter("met = need").select("node")
        if ready.isEmpty():
            break
        reached = ready.join(links, F.col("node") == F.col("src")).groupBy(F.col("dst").alias("node")).agg(
            F.count(F.lit(1)).alias("met"), F.max("need").alias("need"))
        state = state.filter("met < need").unionByName(reached).groupBy("node").agg(
            F.sum("met").alias("met"), F.max("need").alias("need"))
        depth += 1
    links.unpersist()
    done = spark.read.schema("node long, met long, need long, depth long").parquet(f"{root}/rounds").filter("met = need")
    return names.join(done.select(F.col("node").alias("id"), "depth"), "id", "left").select("node", "depth")


# Shares below this are no longer passed on: far under what a double can add to a share.
LEAST_SHARE = 1e-17


def carried_shares(given: DataFrame, edges: DataFrame) -> DataFrame:
    """``node, share``: each node's own ``share`` plus ``weight`` times the share of every node before it.

    Shares travel along ``edges(src, dst, weight)`` one edge a round, and only
    what is new moves on.  Without circles this ends with the longest path.
    On a circle ever smaller parts go round, so the sum nears the smallest
    solution from below, until what is left is too small to count.
    """
    spark, root = edges.sparkSession, new_folder(edges.sparkSession, "shares")
    edges = stored(edges.select("src", "dst", "weight"), f"{root}/edges")
    new, number = given.filter(F.col("share") > 0).select("node", "share"), 0
    while True:
        new = stored(new, f"{root}/rounds/round={number}")
        if new.isEmpty():
            break
        new = new.join(edges, F.col("node") == F.col("src")).groupBy(F.col("dst").alias("node")).agg(
            F.sum(F.col("share") * F.col("weight")).alias("share")).filter(F.col("share") > LEAST_SHARE)
        number += 1
    return spark.read.schema("node string, share double, round long").parquet(f"{root}/rounds").groupBy("node").agg(
        F.sum("share").alias("share"))


def pagerank(edges: DataFrame, damping: float = DAMPING, rel_tol: float = 1e-5) -> DataFrame:
    """Damped PageRank over distinct directed edges ``src, dst``; scores sum to 1.

    Power iteration; dangling nodes spread their score evenly.  One action per
    round yields both the largest relative change and the dangling mass for
    the next round.  Convergence is geometric with ratio at most d, so after
    stopping each score is within about ``rel_tol * d / (1 - d)`` (relative).
    """
    names, links = _numbered(edges, new_folder(edges.sparkSession, "ranks"))
    n = names.count()
    if n == 0:
        return names.select("node", F.lit(0.0).alias("score"))
    e = _dealt(links, links.count())
    outdeg = links.groupBy(F.col("src").alias("node")).agg(F.count(F.lit(1)).alias("out"))
    rank = cut_lineage(names.select(F.col("id").alias("node")).join(outdeg, "node", "left").select(
        "node", F.coalesce("out", F.lit(0)).alias("out"), F.lit(1.0 / n).alias("score")))
    rounds = _Rounds(every=4)
    dangling = rank.filter(F.col("out") == 0).count() / n
    while True:
        contrib = rank.filter(F.col("out") > 0).join(e, rank["node"] == e["src"]).groupBy(
            F.col("dst").alias("node")).agg(F.sum(F.col("score") / F.col("out")).alias("c"))
        base = (1.0 - damping) / n + damping * dangling / n
        score = F.lit(base) + F.lit(damping) * F.coalesce("c", F.lit(0.0))
        new = rounds.keep(rank.join(contrib, "node", "left").select(
            "node", "out", score.alias("score"),
            (F.abs(score - F.col("score")) / score).alias("rel")))
        stats = new.agg(F.max("rel"), F.sum(F.when(F.col("out") == 0, F.col("score")).otherwise(0.0))).first()
        rank = new.drop("rel")
        dangling = stats[1] or 0.0
        if stats[0] < rel_tol:
            break
    out = cut_lineage(names.join(rank.select(F.col("node").alias("id"), "score"), "id").select("node", "score"))
    rounds.release()
    e.unpersist()
    return out


def peel_chains(outputs: DataFrame, refs: DataFrame) -> DataFrame:
    """Chains of payments from one coin, each passing its larger output on to the next.

    A step spends a single output and has two of its own: the payment and the
    larger rest.  The next step is the only transaction that spends the rest.
    Each round doubles how far back a step has looked, so a chain takes about
    log2 of its length in rounds.  Steps in a circle never find a beginning; the
    loop ends once a round finds none, and they are left out.
    """
    pair = outputs.distinct().groupBy("tx_hash").agg(
        F.count("*").alias("n"), F.max(F.struct("output_value", (-F.col("output_index")).alias("nearer"))).alias("larger"),
        F.sum("output_value").alias("value")).filter("n = 2")
    spent = F.struct("prev_tx_hash", "output_index")
    single = refs.groupBy("tx_hash").agg(F.min(spent).alias("spent"), F.max(spent).alias("other")).filter("spent = other")
    single = single.filter(~is_coinbase_ref(F.col("spent.prev_tx_hash"), F.col("spent.output_index"))).select("tx_hash", "spent")
    steps = cut_lineage(pair.join(single, "tx_hash").select(
        "tx_hash", "spent", F.col("larger.output_value").alias("rest"), (-F.col("larger.nearer")).alias("rest_index"),
        (F.col("value") - F.col("larger.output_value")).cast("decimal(38,0)").alias("paid")))
    spenders = not_coinbase(refs).groupBy("prev_tx_hash", "output_index").agg(
        F.min("tx_hash").alias("tx_hash"), F.max("tx_hash").alias("other")).filter("tx_hash = other")
    rests = steps.select(F.col("tx_hash").alias("prev_tx_hash"), F.col("rest_index").alias("output_index"))
    links = cut_lineage(spenders.join(rests, ["prev_tx_hash", "output_index"]).join(
        steps.select("tx_hash"), "tx_hash", "left_semi").select("tx_hash", F.col("prev_tx_hash").alias("before")))

    # "first" is the earliest step seen so far, "before" the one ahead of it.
    state = cut_lineage(steps.join(links, "tx_hash", "left").select(
        "tx_hash", "before", F.col("tx_hash").alias("first"), F.lit(1).cast("long").alias("steps"), "paid"))
    unfinished = -1
    while (left := state.filter("before IS NOT NULL").count()) not in (0, unfinished):
        unfinished = left
        ahead = state.select(F.col("tx_hash").alias("before"), F.col("before").alias("before2"), F.col("first").alias("first2"),
                             F.col("steps").alias("steps2"), F.col("paid").alias("paid2"))
        further = state.filter("before IS NOT NULL").join(ahead, "before").select(
            "tx_hash", F.col("before2").alias("before"), F.col("first2").alias("first"),
            (F.col("steps") + F.col("steps2")).alias("steps"), (F.col("paid") + F.col("paid2")).cast("decimal(38,0)").alias("paid"))
        state = cut_lineage(state.filter("before IS NULL").unionByName(further))
    ends = state.filter("before IS NULL AND steps > 1").join(links.select(F.col("before").alias("tx_hash")), "tx_hash", "left_anti")
    return ends.join(steps.select("tx_hash", "rest"), "tx_hash").select(
        F.col("first").alias("first_tx_hash"), F.col("tx_hash").alias("last_tx_hash"), "steps",
        F.col("paid").cast("long").alias("paid"), "rest")
