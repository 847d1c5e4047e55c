"""Document fingerprints that tell which paragraphs two versions do not share.

A text's paragraphs (lines, long lines cut at sentence ends, and sentences that
go on after about 200 characters) become 52-bit digests.  The first ``OPENING``
characters are cut into pieces of a word or two, so that short texts also share
some digests with a version of which half is kept.  An invertible Bloom lookup sketch adds every digest to one cell of
each of three small tables; a cell keeps the count, the XOR and the sum of its
digests.  Subtracting two sketches cell by cell cancels all shared digests.  A
cell left with a single digest shows it, since XOR and sum then agree; taking
that digest out of its other cells uncovers more, until nothing is left.  Where
cells remain that hold several digests each, the sketch was too small for the
difference, and that pair of texts is compared again with one twice as large.

Cells are rows here.  All rows of a pair of texts lie in one partition, so after
a first shuffle of the digests every step is an aggregation inside tasks.

* NULL text counts as the empty text, which has no paragraphs.
* A paragraph that occurs several times counts once.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.llm.expressions import let
from ledgerflow.llm.groups import stored

DIGEST_BITS = 52
PARAGRAPH = r"[^\n]{1,100}[^\n.!?。！？]{0,100}[.!?。！？]*"
OPENING = 120
OPENING_PIECE = r"[^\n]{1,8}[^\s.!?。！？]{0,8}[.!?。！？]*"
TABLES = 3
PEELINGS = 4  # most sketches are empty by then; the others are repeated at twice the size
FINGERPRINT_SLOTS = 4
ROWS_PER_BUCKET = 256
CELL, SINGLE, FOUND = 0, 1, 2  # what a row of a sketch stands for


def paragraph_digests(text: Column) -> Column:
    """Distinct digests of a text's paragraphs."""
    text = F.coalesce(text, F.lit(""))
    found = F.concat(F.regexp_extract_all(F.substring(text, 1, OPENING), F.lit(OPENING_PIECE), F.lit(0)),
                     F.regexp_extract_all(F.substring(text, OPENING + 1, 2**31 - 1), F.lit(PARAGRAPH), F.lit(0)))
    return F.array_distinct(F.transform(found, lambda p: F.xxhash64(p).bitwiseAND(F.lit(2**DIGEST_BITS - 1))))


def fingerprint(text: Column, digests: Column) -> Column:
    """A text's fingerprint: a hash of the whole text and, per cell of one sketch of fixed size, the XOR."""
    mask = FINGERPRINT_SLOTS - 1
    cells = let(digests, lambda all_: F.array(*[
        F.aggregate(F.filter(all_, lambda d: F.shiftright(d, 8 * t).bitwiseAND(F.lit(mask)) == slot),
                    F.lit(0).cast("long"), lambda x, d: x.bitwiseXOR(d))
        for t in range(TABLES) for slot in range(FINGERPRINT_SLOTS)]))
    return F.concat_ws(":", F.lower(F.hex(F.xxhash64(F.coalesce(text, F.lit(""))))), F.base64(F.unhex(F.array_join(
        F.transform(cells, lambda x: F.lpad(F.hex(x), 14, "0")), ""))))


def _row(kind: int | Column, at: Column, n: Column, x: Column, s: Column) -> Column:
    kind = F.lit(kind) if isinstance(kind, int) else kind
    return F.struct(kind.alias("kind"), at.cast("long").alias("at"), n.cast("long").alias("n"), x.alias("x"), s.alias("s"))


def _in_tables(growth: int, x: Column, n: Column) -> list[Column]:
    """Rows that add ``n`` times the digest ``x`` to its cell in each table."""
    return [_row(CELL, F.pmod(F.xxhash64(x, F.lit(TABLES * growth + t)), F.col("slots")) + t * F.col("slots"), n, x, n * x)
            for t in range(TABLES)]


def _added_up(rows: DataFrame) -> DataFrame:
    """One row per cell, with empty cells left out; rows of found digests stay as they are."""
    held = rows.groupBy("pair", "slots", "kind", "at").agg(
        F.sum("n").alias("n"), F.expr("bit_xor(x)").alias("x"), F.sum("s").alias("s"))
    return held.filter((F.col("kind") != CELL) | (F.col("n") != 0) | (F.col("x") != 0))


def _spread(rows: DataFrame, made: Column) -> DataFrame:
    return rows.select("pair", "slots", F.inline(made))


def subtracted(pairs: DataFrame, growth: int) -> DataFrame:
    """Cells of the difference of two sketches for every pair of digest arrays ``a`` and ``b``."""
    slots = F.ceil((F.size("a") + F.size("b")) * 1.3 + 3) * 2**growth
    signed = pairs.select("pair", slots.cast("long").alias("slots"), F.explode(F.concat(
        F.transform("a", lambda d: F.struct(d.alias("x"), F.lit(1).cast("long").alias("n"))),
        F.transform("b", lambda d: F.struct(d.alias("x"), F.lit(-1).cast("long").alias("n"))))).alias("d"))
    return _added_up(_spread(signed, F.array(*_in_tables(growth, F.col("d.x"), F.col("d.n")))))


def peeled(cells: DataFrame, growth: int) -> DataFrame:
    """Take out digests that lie alone in a cell, again and again.

    Rows of kind ``FOUND`` hold the digests of the difference, with ``n`` 1 for
    one of the first text and -1 for one of the second.  Rows of kind ``CELL``
    are left only where the sketch was too small.
    """
    same = _row(F.col("kind"), F.col("at"), F.col("n"), F.col("x"), F.col("s"))
    alone = (F.col("kind") == CELL) & (F.abs("n") == 1) & (F.col("s") == F.col("n") * F.col("x"))
    for _ in range(PEELINGS):
        shown = _spread(cells, F.when(alone, F.array(same, _row(SINGLE, F.col("x"), F.col("n"), F.col("x"), F.col("s")))).otherwise(F.array(same)))
        # A digest may lie alone in several cells, and is taken out once.
        once = shown.groupBy("pair", "slots", "kind", "at").agg(F.max("n").alias("n"), F.max("x").alias("x"), F.max("s").alias("s"))
        found = _row(FOUND, F.col("x"), F.col("n"), F.col("x"), F.col("s"))
        cells = _added_up(_spread(once, F.when(F.col("kind") == SINGLE, F.array(
            *_in_tables(growth, F.col("x"), -F.col("n")), found)).otherwise(F.array(same))))
    return cells


def _for_all(pairs: DataFrame, summary: Column) -> DataFrame:
    """``pair`` and a summary of its ``FOUND`` rows, with ever larger sketches for pairs that fail."""
    done, growth, open_ = None, 0, pairs
    while True:
        rows = peeled(subtracted(open_.repartition("pair"), growth), growth)
        result = stored(rows.groupBy("pair").agg(
            F.max(F.col("kind") == CELL).alias("failed"), summary.alias("found")), "peeled")
        good = result.filter("not failed").select("pair", "found")
        done = good if done is None else done.unionByName(good)
        failed = result.filter("failed").select("pair")
        if failed.isEmpty():
            return done
        open_, growth = pairs.join(failed, "pair", "left_semi"), growth + 1


def differing_digests(pairs: DataFrame) -> DataFrame:
    """For ``pair, a, b``: ``pair, found array<struct<x, n>>``, every digest that only one of two arrays holds.

    ``n`` is 1 for a digest of ``a`` and -1 for one of ``b``.  Pairs without any are left out.
    """
    return _for_all(pairs, F.collect_list(F.when(F.col("kind") == FOUND, F.struct("x", "n"))))


def count_differing(pairs: DataFrame) -> DataFrame:
    """For ``pair, a, b``: ``pair, found``, the number of digests that only one of two arrays holds, if any."""
    return _for_all(pairs, F.count(F.when(F.col("kind") == FOUND, F.lit(1))))


def likeness(held: Column, apart: Column) -> Column:
    """Shared paragraphs as a part of all, given the paragraphs of both texts and those that only one holds."""
    return F.when(F.coalesce(apart, F.lit(0)) == 0, F.lit(1.0)).otherwise((held - apart) / (held + apart))


def with_next_text(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id, text, next_text``: each text with that of the next higher id; the last has the first's.

    Ids are cut into ranges of about ``ROWS_PER_BUCKET`` rows, which tasks order
    on their own; only the first row of each range travels to the range before.
    Rows that share an id follow each other.  A row without an id has no next text.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    low, high, n = rows.agg(F.min("id"), F.max("id"), F.count("id")).first()
    width = max(1, ((high or 0) - (low or 0) + 1) * ROWS_PER_BUCKET // max(1, n))
    bucket = F.floor((F.col("id") - F.lit(low or 0)) / F.lit(width)).cast("long")
    # Rows without an id are spread over buckets of their own.
    rows = rows.withColumn("bucket", F.coalesce(bucket, -1 - F.pmod(F.xxhash64("text"), F.lit(1024))))
    order = Window.partitionBy("bucket").orderBy("id", "text")
    # Each bucket's lowest id is found without the texts. Stored, the list has a known size, so that the
    # planner can take it to the scan, and only the texts of those ids move to the bucket before.
    firsts = rows.filter(F.col("id").isNotNull()).groupBy("bucket").agg(F.min("id").alias("id"))
    firsts = stored(_with_previous(firsts), "first-ids").select("id", "previous")
    heads = rows.select("id", "text").join(firsts, "id").groupBy(F.col("previous").alias("bucket")).agg(
        F.min("text").alias("head"))
    rows = rows.withColumn("following", F.lead(F.struct("text")).over(order)).join(heads, "bucket", "left")
    return rows.select("id", "text", F.when(F.col("id").isNotNull(), F.coalesce(
        F.when(F.col("following").isNotNull(), F.col("following.text")), "head")).alias("next_text"))


def _with_previous(buckets: DataFrame, together: int = 4096) -> DataFrame:
    """``bucket, id, previous``: add the bucket before each one, in a ring; buckets are ordered in groups, then the groups."""
    grouped = buckets.withColumn("group", F.floor(F.col("bucket") / together))
    ends = grouped.groupBy("group").agg(F.max("bucket").alias("end"))
    ring = Window.orderBy("group")
    ends = ends.select("group", F.coalesce(F.lag("end").over(ring), F.max("end").over(
        ring.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))).alias("end"))
    inside = F.lag("bucket").over(Window.partitionBy("group").orderBy("bucket"))
    return grouped.withColumn("inside", inside).join(ends, "group").select(
        "bucket", "id", F.coalesce("inside", "end").alias("previous"))
