"""Mixing sources to target weights with a proportionate-fair schedule.

The text of every source is cut into blocks of equal size, and time into slots
of one block.  Block ``k`` of a source with weight ``w`` is released at slot
``floor(k / w)`` and due by slot ``ceil((k + 1) / w)``.  Serving the released
block with the earliest deadline first meets every deadline when the weights
sum to one, so at any moment every source is less than one block away from its
exact share.

Weights are whole numbers over a common total, and the schedule repeats after
that many slots.  One period is therefore worked out once, as a table of
bounded size, and gives every block of any input its slot by arithmetic.

Every row stays, once.  A row longer than a block takes up several slots.  When
a source runs out its slots stay empty, and the others go on in proportion.

* A NULL source is a source like any other.  Sources without a weight share
  ``other`` evenly: their blocks take turns in one lane of the schedule, which
  keeps each of them within a block of its part as well.
* A NULL or negative size counts as zero; such rows follow the row before them.
* Rows in a source are ordered by a hash of their id and text; copies stay together.
"""

from __future__ import annotations

import heapq
from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLOCK_CHARS = 20_000
PERIOD = 1000
SHARDS = 1024


def whole_weights(weights: Mapping[str, float], period: int = PERIOD) -> dict[str, int]:
    """Whole weights that sum to ``period``, by largest remainder.

    A weight of a whole number of slots keeps it exactly.  One of less than a
    slot gets one all the same, which the largest weight gives up.
    """
    if not weights or min(weights.values()) <= 0 or len(weights) > period:
        raise ValueError("weights must be positive, and no more than the slots of a period")
    total = sum(weights.values())
    # Rounded off well below a slot, so that 49.999999 slots are 50.
    exact = {k: round(w / total * period, 6) for k, w in weights.items()}
    shares = {k: int(x) for k, x in exact.items()}
    for k in sorted(exact, key=lambda k: (int(exact[k]) - exact[k], k))[:period - sum(shares.values())]:
        shares[k] += 1
    for k in [k for k, share in shares.items() if not share]:
        shares[k] = 1
        shares[max(shares, key=lambda k: (shares[k], k))] -= 1
    return shares


def period_slots(shares: Mapping[str, int]) -> list[tuple[str, int, int]]:
    """(source, block, slot) for one period: earliest deadline first among released blocks."""
    period = sum(shares.values())
    released: dict[int, list[tuple[int, str, int]]] = {}
    for source, share in shares.items():
        for k in range(share):
            due = -(-(k + 1) * period // share)
            released.setdefault(k * period // share, []).append((due, source, k))
    waiting: list[tuple[int, str, int]] = []
    slots = []
    for slot in range(period):
        for block in released.get(slot, []):
            heapq.heappush(waiting, block)
        due, source, k = heapq.heappop(waiting)
        slots.append((source, k, slot))
    return slots


def mix_sources(docs: DataFrame, weights: Mapping[str, float], other: float | None = None,
                block_chars: int = BLOCK_CHARS, id_col: str = "doc_id", source_col: str = "source",
                size_col: str = "n_chars", text_col: str = "text") -> DataFrame:
    """Add ``mix_slot`` (long) and ``mix_offset`` (long), whose order is the mixed order.

    ``other`` is the weight of all sources not named in ``weights`` together;
    by default they get the mean weight of the named ones, or all of it when
    none is named.  It is split evenly over those found in ``docs``.  Running sizes are summed per source and hash shard, so a
    source with most of the rows is spread over as many tasks as the rest.
    Input columns named ``mix_slot`` or ``mix_offset`` are replaced.
    """
    docs = docs.drop("mix_slot", "mix_offset")
    named = dict(weights)
    rest = "\0other"
    shares = whole_weights(named | {rest: other or (sum(named.values()) / len(named) if named else 1.0)})
    slots = docs.sparkSession.createDataFrame(
        [(s, k, slot, shares[s]) for s, k, slot in period_slots(shares)],
        "mix_lane string, mix_block long, mix_in_period long, mix_share long")
    lane = F.when(F.col(source_col).isin(*named), F.col(source_col)).otherwise(F.lit(rest)) if named else F.lit(rest)
    # NULL becomes a value that no other source has, so that joins find it.
    source = F.coalesce(F.concat(F.lit("="), F.col(source_col)), F.lit(""))
    size = F.greatest(F.coalesce(F.col(size_col).cast("long"), F.lit(0)), F.lit(0))
    rows = docs.withColumns({
        "mix_lane": lane, "mix_source": source, "mix_size": size, "mix_key": F.xxhash64(F.col(id_col), F.col(text_col))})
    rows = rows.withColumn("mix_shard", F.pmod("mix_key", F.lit(SHARDS)))
    before = Window.partitionBy("mix_source", "mix_shard").orderBy("mix_key").rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("mix_before", F.coalesce(F.sum("mix_size").over(before), F.lit(0)))
    # At most SHARDS rows per source: where each shard of a source begins.
    shards = docs.select(lane.alias("mix_lane"), source.alias("mix_source"), size.alias("mix_size"), F.pmod(F.xxhash64(
        F.col(id_col), F.col(text_col)), F.lit(SHARDS)).alias("mix_shard")).groupBy("mix_lane", "mix_source", "mix_shard").agg(
        F.sum("mix_size").alias("mix_size"))
    earlier = Window.partitionBy("mix_source").orderBy("mix_shard").rowsBetween(Window.unboundedPreceding, -1)
    starts = shards.select("mix_source", "mix_shard", F.coalesce(F.sum("mix_size").over(earlier), F.lit(0)).alias("mix_from"))
    # The turn of each source in its lane; a named source has its lane to itself.
    in_lane = Window.partitionBy("mix_lane")
    turns = shards.select("mix_lane", "mix_source").distinct().select(
        "mix_source", (F.row_number().over(in_lane.orderBy("mix_source")) - 1).alias("mix_turn"),
        F.count(F.lit(1)).over(in_lane).alias("mix_turns"))
    rows = rows.join(starts.join(turns, "mix_source"), ["mix_source", "mix_shard"])
    share = F.create_map(*[F.lit(x) for pair in shares.items() for x in pair])
    at = F.col("mix_from") + F.col("mix_before")
    block = F.floor(at / F.lit(block_chars)) * F.col("mix_turns") + F.col("mix_turn")
    rows = rows.withColumns({"mix_offset": at % F.lit(block_chars), "mix_number": block, "mix_of": share[F.col("mix_lane")]})
    rows = rows.withColumn("mix_block", F.col("mix_number") % F.col("mix_of")).join(
        F.broadcast(slots.drop("mix_share")), ["mix_lane", "mix_block"])
    slot = F.floor(F.col("mix_number") / F.col("mix_of")) * F.lit(PERIOD) + F.col("mix_in_period")
    return rows.select(*docs.columns, slot.alias("mix_slot"), F.col("mix_offset").cast("long").alias("mix_offset"))
