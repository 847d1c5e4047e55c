"""Block-chain structure from stored headers: heights, tips, work, main chain.

Following previous-block links one step per round would take as many rounds
as the chain is long.  Pointer jumping halves the remaining distance each
round instead, so a chain of length L needs about log2(L) self-joins of the
block table (one row per block, far smaller than the ledger).
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from ledgerflow.functions.hashing import is_coinbase_ref
from ledgerflow.session import cut_lineage


@F.arrow_udf(DecimalType(38, 0))
def _block_work(bits: pa.Array) -> pa.Array:
    """floor(2^256 / (target + 1)) with target from the compact ``bits`` field."""
    from decimal import Decimal

    out = []
    for b in bits.to_pylist():
        if b is None:
            out.append(None)
            continue
        mantissa, exponent = b % (1 << 24), b >> 24
        target = mantissa * 256 ** (exponent - 3) if exponent >= 3 else mantissa // 256 ** (3 - exponent)
        out.append(Decimal((1 << 256) // (target + 1)))
    return pa.array(out, type=pa.decimal128(38, 0))


def distinct_blocks(headers: DataFrame) -> DataFrame:
    """One row per block hash with its parent link (NULL when the parent is not loaded)."""
    b = headers.select("block_hash", "prev_block_hash", "timestamp", "bits").dropDuplicates(["block_hash"])
    parents = b.select(F.col("block_hash").alias("parent"))
    return b.join(parents, b["prev_block_hash"] == parents["parent"], "left").select(
        "block_hash", "prev_block_hash", "timestamp", "bits", "parent")


def chain_stats(blocks: DataFrame) -> DataFrame:
    """``block_hash, height, chain_work`` by pointer jumping to each chain's root.

    State per block: the farthest ancestor reached so far (``anc``), edges to it
    (``dist``) and the work of the blocks from itself up to, not including, it.
    Each round a block adopts its ancestor's state, doubling the reach.
    """
    s = blocks.select(
        "block_hash", F.col("parent").alias("anc"),
        F.when(F.col("parent").isNotNull(), 1).otherwise(0).cast("long").alias("dist"),
        _block_work(F.col("bits")).alias("work"),
    )
    s = cut_lineage(s)
    while s.filter(F.col("anc").isNotNull()).limit(1).count() > 0:
        a = s.select(F.col("block_hash").alias("anc"), F.col("anc").alias("anc2"),
                     F.col("dist").alias("dist2"), F.col("work").alias("work2"))
        s = cut_lineage(s.join(a, "anc", "left").select(
            "block_hash",
            F.when(F.col("anc").isNull(), F.lit(None).cast("string")).otherwise(F.col("anc2")).alias("anc"),
            (F.col("dist") + F.coalesce("dist2", F.lit(0))).alias("dist"),
            (F.col("work") + F.coalesce("work2", F.lit(0).cast("decimal(38,0)"))).alias("work"),
        ))
    return s.select("block_hash", F.col("dist").alias("height"), F.col("work").alias("chain_work"))


def block_heights(blocks: DataFrame) -> DataFrame:
    return chain_stats(blocks).select("block_hash", "height")


def chain_tips(blocks: DataFrame) -> DataFrame:
    """Blocks that no loaded block names as its parent, with their heights."""
    children = blocks.filter(F.col("parent").isNotNull()).select(F.col("parent").alias("block_hash"))
    tips = blocks.select("block_hash").join(children, "block_hash", "left_anti")
    return tips.join(block_heights(blocks), "block_hash")


def block_intervals(blocks: DataFrame) -> DataFrame:
    """Seconds from the loaded parent's time to each block's time."""
    p = blocks.select(F.col("block_hash").alias("parent"), F.col("timestamp").alias("parent_ts"))
    return blocks.join(p, "parent").select(
        "block_hash", (F.unix_seconds("timestamp") - F.unix_seconds("parent_ts")).alias("seconds"))


def main_chain(blocks: DataFrame) -> DataFrame:
    """Block hashes of the best tip (most chain work, then smallest hash) and its ancestors.

    Binary lifting: J0 maps a block to its parent and J(k+1) = Jk o Jk.  If M
    holds the tip's ancestors at distances below 2^k, then M plus Jk(M) holds
    those below 2^(k+1); log2(height) rounds cover the whole chain.
    """
    stats = chain_stats(blocks)
    best = stats.orderBy(F.desc("chain_work"), F.asc("block_hash")).limit(1)
    height = best.first()["height"]
    member = cut_lineage(best.select("block_hash"))
    jump = cut_lineage(blocks.filter(F.col("parent").isNotNull()).select(
        F.col("block_hash").alias("from"), F.col("parent").alias("to")))
    reach = 1
    while reach <= height:
        up = member.join(jump, member["block_hash"] == jump["from"]).select(F.col("to").alias("block_hash"))
        member = cut_lineage(member.unionByName(up).distinct())
        reach *= 2
        if reach <= height:
            j2 = jump.select(F.col("from").alias("mid"), F.col("to").alias("to2"))
            jump = cut_lineage(jump.join(j2, jump["to"] == j2["mid"]).select("from", F.col("to2").alias("to")))
    return member


def unspent_set_by_height(decoded: DataFrame, heights: DataFrame) -> DataFrame:
    """Number and value of the outputs left unspent after each block of ``heights`` (``block_hash, height``).

    ``decoded`` holds the transactions of these blocks.  Outputs and the inputs
    that spend them meet in one aggregation by output; what a height adds and
    removes is summed before the running totals, which see one row per block.
    """
    none = F.lit(None).cast("long")
    height = F.col("height")
    made = F.transform("outputs", lambda o, k: F.struct(
        F.col("tx_hash").alias("source"), k.cast("long").alias("place"), o["value"].alias("value"),
        height.alias("made"), none.alias("spent")))
    used = F.transform("inputs", lambda i: F.struct(
        i["prev_tx_hash"].alias("source"), i["output_index"].alias("place"), none.alias("value"),
        none.alias("made"), height.alias("spent")))
    events = decoded.join(heights, "block_hash").select(F.inline(F.concat(made, used)))
    coins = events.filter(~is_coinbase_ref(F.col("source"), F.col("place"))).groupBy("source", "place").agg(
        F.max("value").alias("value"), F.min("made").alias("made"), F.min("spent").alias("spent")).filter("made IS NOT NULL")
    gone = F.when(F.col("spent").isNotNull(), F.greatest("made", "spent"))
    changes = coins.select(F.inline(F.array(
        F.struct(F.col("made").alias("height"), F.lit(1).alias("n"), F.col("value").alias("value")),
        F.struct(gone.alias("height"), F.lit(-1).alias("n"), (-F.col("value")).alias("value"))))).filter("height IS NOT NULL")
    changes = changes.groupBy("height").agg(F.sum("n").alias("n"), F.sum("value").alias("value"))
    so_far = Window.orderBy("height").rowsBetween(Window.unboundedPreceding, 0)
    return heights.join(changes, "height", "left").select(
        "height", "block_hash", F.coalesce(F.sum("n").over(so_far), F.lit(0)).cast("long").alias("unspent_outputs"),
        F.coalesce(F.sum("value").over(so_far), F.lit(0)).cast("long").alias("unspent_value"))
