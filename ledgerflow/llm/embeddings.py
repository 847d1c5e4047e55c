"""Near-duplicate embeddings by cosine, with products cut short in PCA order.

Vectors are scaled to length one and turned into the basis of their principal
components, which leaves cosines as they are but gathers most of each product
in the leading dimensions.  A tile of vectors first multiplies those.  What the
other dimensions can still add is at most the product of the two remaining
norms, so most pairs are out after a few dimensions, and only the rest goes on.

Unit vectors of cosine ``c`` differ by at most ``sqrt(2 - 2c)`` in any
coordinate.  Vectors of one label are therefore cut into strips of that width
along the first component, and only neighbouring strips meet.  Strips are dealt
into blocks of about ``BLOCK`` vectors; each pair of blocks is one task's work.
Tasks return link counts and a spanning set of links, never all pairs.

* Equal vectors of a label are compared once and counted by their number.
* A vector that is NULL, empty or all zeros, or holds a NULL or a number that is
  not finite, is linked with nothing; so is every vector with a NULL label.
* Vectors of different lengths are never linked.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import PCA
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.groups import lowest_linked, stored
from ledgerflow.operators.graph import connected_components

THRESHOLD = 0.98
BLOCK = 512
STEPS = (8, 24)  # dimensions after which pairs are dropped
SLACK = 1e-9  # for rounding in the rotated basis; the final test uses the vectors as given


def _usable(vector: Column) -> Column:
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce((F.size(vector) > 0) & finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def linked_pairs(a: np.ndarray, b: np.ndarray, basis: np.ndarray, threshold: float, same: bool) -> tuple[np.ndarray, np.ndarray]:
    """Positions in ``a`` and ``b`` of all pairs whose cosine reaches the threshold; with ``same``, each pair once."""
    unit_a, unit_b = (x / np.linalg.norm(x, axis=1, keepdims=True) for x in (a, b))
    turned_a, turned_b = unit_a @ basis, unit_b @ basis

    def rest(x: np.ndarray, k: int) -> np.ndarray:
        return np.sqrt(np.maximum(0.0, (x[:, k:] ** 2).sum(1)))

    width = basis.shape[1]
    k = min(STEPS[0], width)
    part = turned_a[:, :k] @ turned_b[:, :k].T
    open_ = part + np.outer(rest(turned_a, k), rest(turned_b, k)) >= threshold - SLACK
    if same:
        open_ = np.triu(open_, 1)
    i, j = np.nonzero(open_)
    part = part[i, j]
    for upto in STEPS[1:]:
        part = part + np.einsum("ij,ij->i", turned_a[i, k:upto], turned_b[j, k:upto])
        k = max(k, min(upto, width))
        keep = part + rest(turned_a, k)[i] * rest(turned_b, k)[j] >= threshold - SLACK
        i, j, part = i[keep], j[keep], part[keep]
    hit = np.einsum("ij,ij->i", unit_a[i], unit_b[j]) >= threshold
    return i[hit], j[hit]


def embedding_links(vectors: DataFrame, threshold: float) -> DataFrame:
    """For distinct vectors ``id, label, vector array<double>, copies``: ``id, links, low`` per tile.

    ``links`` counts vectors linked with ``id`` in the tile, ``low`` is the smallest id reached there.
    """
    spark = vectors.sparkSession
    width = vectors.agg(F.max(F.size("vector"))).first()[0] or 0
    if width == 0 or vectors.limit(2).count() < 2:
        return spark.createDataFrame([], "id long, links long, low long")
    norm = lambda v: F.sqrt(F.aggregate(v, F.lit(0.0), lambda s, x: s + x * x))
    scaled = vectors.withColumn("norm", norm(F.col("vector")))
    padded = F.concat(F.transform("vector", lambda x: x / F.col("norm")), F.array_repeat(F.lit(0.0), F.lit(width) - F.size("vector")))
    basis = PCA(k=width, inputCol="v", outputCol="pca").fit(scaled.select(array_to_vector(padded).alias("v"))).pc.toArray()
    step = math.sqrt(2 - 2 * threshold) + 1e-6
    lead = F.array(*[F.lit(float(x)) for x in basis[:, 0]])
    first = F.aggregate(F.zip_with("vector", F.slice(lead, F.lit(1), F.size("vector")), lambda x, p: x * p), F.lit(0.0), lambda s, x: s + x)
    placed = scaled.select("id", "label", "vector", "copies", F.size("vector").alias("length"),
                           F.floor(first / F.col("norm") / step).alias("strip"))
    keys = ["label", "length", "strip"]
    blocks = placed.groupBy(*keys).agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("blocks"))
    shifted = lambda by, name: blocks.select("label", "length", (F.col("strip") - by).alias("strip"), F.col("blocks").alias(name))
    around = blocks.join(shifted(1, "after"), keys, "left").join(shifted(-1, "before"), keys, "left").fillna(0, ["after", "before"])
    own = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")

    def tile(left_strip, left, right_strip, right, side) -> Column:
        return F.struct(F.xxhash64("label", "length", left_strip, left, right_strip, right).alias("tile"), F.lit(side).alias("side"))

    def over(count: Column, make) -> Column:
        return F.when(count > 0, F.transform(F.sequence(F.lit(0), count - 1), make)).otherwise(F.array().cast("array<struct<tile:bigint,side:int>>"))

    s, b = F.col("strip"), F.col("block")
    rows = placed.join(around, keys).withColumn("block", own).withColumn("t", F.explode(F.concat(
        over(F.col("blocks"), lambda o: F.when(o == b, tile(s, b, s, b, 0)).when(o > b, tile(s, b, s, o, 1)).otherwise(tile(s, o, s, b, 2))),
        over(F.col("after"), lambda o: tile(s, b, s + 1, o, 1)),
        over(F.col("before"), lambda o: tile(s - 1, o, s, b, 2)))))
    shipped = spark.sparkContext.broadcast(basis)

    def compare(rows: pa.Table) -> pa.Table:
        ids, side, copies = (rows[c].to_numpy() for c in ("id", "side", "copies"))
        matrix = rows["vector"].combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(len(ids), -1)
        turn = shipped.value[:matrix.shape[1]]
        left, right = np.flatnonzero(side <= 1), np.flatnonzero(side != 1)
        if not len(left) or not len(right):
            i = j = np.zeros(0, np.int64)
        else:
            i, j = linked_pairs(matrix[left], matrix[right], turn, threshold, bool(side[0] == 0))
            i, j = left[i], right[j]
        links = np.bincount(i, copies[j], len(ids)) + np.bincount(j, copies[i], len(ids))
        low = lowest_linked(ids, i, j)
        hit = links > 0
        return pa.table({"id": ids[hit], "links": links[hit].astype(np.int64), "low": low[hit]})

    return rows.select("t.tile", "t.side", "id", "copies", "vector").groupBy("tile").applyInArrow(
        compare, "id bigint, links bigint, low bigint")


def near_duplicate_embeddings(embeddings: DataFrame, threshold: float = THRESHOLD, id_col: str = "vec_id",
                              vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """One row per input row: id, ``n_links``, ``component_id``, ``kept``.

    Rows of one label are linked when their cosine is at least ``threshold``.
    ``n_links`` counts the other rows linked directly; the component is named by
    the smallest id reachable over links, itself included, and only that is kept.
    """
    rows = embeddings.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).alias("label"),
                             F.col(vector_col).cast("array<double>").alias("vector"))
    able = F.col("id").isNotNull() & F.col("label").isNotNull() & _usable(F.col("vector"))
    distinct = stored(rows.filter(able).groupBy("label", "vector").agg(
        F.min("id").alias("first"), F.count(F.lit(1)).alias("copies")), "distinct-vectors")
    found = stored(embedding_links(distinct.withColumnRenamed("first", "id"), threshold), "vector-links")
    links = found.groupBy(F.col("id").alias("first")).agg(F.sum("links").alias("links"))
    edges = found.filter("low < id").select(F.col("id").alias("src"), F.col("low").alias("dst"))
    component = connected_components(distinct.select(F.col("first").alias("node")), edges).select(
        F.col("node").alias("first"), F.col("label").alias("component"))
    known = distinct.join(links, "first", "left").join(component, "first").withColumn("able", F.lit(True))
    n_links = F.coalesce(F.coalesce("links", F.lit(0)) + F.col("copies") - 1, F.lit(0)).cast("long")
    return rows.withColumn("able", able).join(known, ["able", "label", "vector"], "left").select(
        F.col("id").alias(id_col), n_links.alias("n_links"), F.coalesce("component", "id").alias("component_id"),
        F.coalesce("component", "id").eqNullSafe(F.col("id")).alias("kept"))
