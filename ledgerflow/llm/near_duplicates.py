"""Near-duplicate texts by circulant MinHash, banding and exact Jaccard similarity.

A text is the set of its runs of ``words`` successive words, hashed.  Two fixed
permutations make its signature: the first scatters the hashes, the second is
shifted by one place for each further coordinate, and the smallest value per
coordinate counts.  Coordinates lie in square grids, whose rows and columns are
the bands of ``ROWS`` coordinates.  Texts whose signatures agree in any band are
candidates: at a Jaccard similarity of 0.8 all but about two in a million pairs
are.  Long bands keep chance matches rare, and each coordinate serves two bands.

Candidates form coarse clusters, inside which links are decided on the full
sets.  Clusters are dealt into tiles of about ``TILE`` texts.  A tile of a large
cluster also gets a few texts that all its tiles share, which joins what belongs
together across tiles.  Only texts that this leaves outside the cluster's main
group still have to meet all its tiles.  So a cluster of very many near copies
costs work in proportion to its size, no pair is written out, and no link
between groups is missed.

* Texts with equal sets are linked by a digest of the set and go on as one.
* NULL text and text without words have an empty set and are linked with nothing.
* A text with fewer than ``words`` words has its whole sequence as its only member.
* Rows with one id count as one document, whose links are those of all its rows.
* A row without an id is a document of its own: no component, and kept.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.llm.groups import lowest_linked, stored
from ledgerflow.llm.words import hashes, mixed, text_runs
from ledgerflow.operators.graph import connected_components
from ledgerflow.session import cut_lineage

WORDS, PERCENT = 5, 80
GRIDS, ROWS = 6, 9
BANDS, COORDINATES = 2 * GRIDS * ROWS, GRIDS * ROWS * ROWS
TILE, ANCHORS = 128, 8
CACHED = 32_768  # shingles hashed at a time, so that they stay in the processor's cache
COLUMNS = 8192


def shingle_sets(texts: list[str], words: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashed shingles of all texts end to end, sorted and distinct per text, and their number per text.

    Only A to Z are lower-cased, and only ASCII white space parts words: both are
    what ``bytes`` methods do.
    """
    split = [(t or "").encode("utf-8", "surrogatepass").lower().split() for t in texts]
    every = [w for ws in split for w in ws]
    h = hashes(np.frombuffer(b"".join(every), np.uint8), np.fromiter(map(len, every), np.int64, len(every)))
    sets, at = [np.zeros(0, np.uint64)], 0
    counts = np.zeros(len(texts), np.int64)
    for i, ws in enumerate(split):
        own, at = h[at:at + len(ws)], at + len(ws)
        if not len(own):
            continue
        k = min(words, len(own))
        with np.errstate(over="ignore"):
            run = np.full(len(own) - k + 1, np.uint64(k))
            for j in range(k):
                run = mixed(run * np.uint64(3) + own[j:j + len(run)])
        run.sort()
        run = run[np.concatenate([[True], run[1:] != run[:-1]])]
        sets.append(run)
        counts[i] = len(run)
    return np.concatenate(sets), counts


def signatures(sets: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """``COORDINATES`` MinHash coordinates (uint32) of every set; empty sets keep the largest value."""
    out = np.full((COORDINATES, len(counts)), 0xFFFFFFFF, np.uint32)
    filled = np.flatnonzero(counts)
    starts = np.cumsum(counts[filled]) - counts[filled]
    scattered = (mixed(sets) >> np.uint64(32)).astype(np.uint32)
    cuts = np.unique(np.append(np.arange(0, len(sets), CACHED), len(sets)))
    for low, high in zip(cuts[:-1], cuts[1:]):
        first = np.searchsorted(starts, low, "right") - 1
        last = np.searchsorted(starts, high, "left")
        own = filled[first:last]
        begins = np.maximum(starts[first:last] - low, 0)
        base, v, t = scattered[low:high], np.empty(high - low, np.uint32), np.empty(high - low, np.uint32)
        for k in range(COORDINATES):
            np.add(base, np.uint32(k), out=v)  # the circular shift
            for shift, factor in ((16, 0x7FEB352D), (15, 0x846CA68B)):
                np.right_shift(v, np.uint32(shift), out=t)
                np.bitwise_xor(v, t, out=v)
                np.multiply(v, np.uint32(factor), out=v)
            out[k, own] = np.minimum(out[k, own], np.minimum.reduceat(v, begins))
    return out.T


def band_keys(signature: np.ndarray) -> np.ndarray:
    """One 64-bit key per band and set."""
    grids = signature.reshape(-1, GRIDS, ROWS, ROWS)
    parts = np.concatenate([grids, grids.swapaxes(2, 3)], axis=1).reshape(-1, BANDS, ROWS).astype(np.uint64)
    key = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), parts.shape[:2])
    with np.errstate(over="ignore"):
        for r in range(ROWS):
            key = mixed(key * np.uint64(0x9E3779B97F4A7C15) + parts[:, :, r])
    return key.view(np.int64)


def _sketch(words: int):
    @F.arrow_udf("struct<n: bigint, digest: array<bigint>, bands: array<bigint>>")
    def sketch(texts: pa.Array) -> pa.Array:
        n, digests, bands = [np.zeros(0, np.int64)], [np.zeros((0, 2), np.int64)], [np.zeros((0, BANDS), np.int64)]
        for run in text_runs(texts):
            sets, counts = shingle_sets(run, words)
            ends = np.concatenate([[0], np.cumsum(counts)])
            with np.errstate(over="ignore"):
                sums = [np.concatenate([[np.uint64(0)], np.cumsum(mixed(sets ^ np.uint64(salt)), dtype=np.uint64)])
                        for salt in (1, 2)]
                digests.append(np.column_stack([(s[ends[1:]] - s[ends[:-1]]).view(np.int64) for s in sums]))
            n.append(counts)
            bands.append(band_keys(signatures(sets, counts)))
        return pa.StructArray.from_arrays(
            [pa.array(np.concatenate(n)), _rows(np.concatenate(digests)), _rows(np.concatenate(bands))],
            ["n", "digest", "bands"])
    return sketch


def _rows(table: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.arange(len(table) + 1) * table.shape[1], pa.int32()), pa.array(table.ravel()))


def _set_of(words: int):
    @F.arrow_udf("array<bigint>")
    def shingles(texts: pa.Array) -> pa.Array:
        parts = [shingle_sets(run, words) for run in text_runs(texts)]
        counts = np.concatenate([c for _, c in parts]) if parts else np.zeros(0, np.int64)
        flat = np.concatenate([s for s, _ in parts]) if parts else np.zeros(0, np.uint64)
        return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(counts)]), pa.int32()), pa.array(flat.view(np.int64)))
    return shingles


def shared_members(sets: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Size of the intersection of every two sets, as products of slices of their membership matrix."""
    owner = np.repeat(np.arange(len(counts)), counts)
    _, column, held = np.unique(sets, return_inverse=True, return_counts=True)
    several = held > 1
    place = np.cumsum(several) - 1
    use = several[column]
    owner, column = owner[use], place[column[use]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    shared = np.zeros((len(counts), len(counts)), np.int64)
    total = int(several.sum())
    for low in range(0, total, COLUMNS):
        a, b = np.searchsorted(column, [low, low + COLUMNS])
        matrix = np.zeros((len(counts), min(COLUMNS, total - low)), np.float32)
        matrix[owner[a:b], column[a:b] - low] = 1
        shared += (matrix @ matrix.T).astype(np.int64)
    return shared


def _links(tiles: DataFrame, percent: int) -> DataFrame:
    """``src, dst``: every text of a tile with the smallest id it is linked to there, over any number of links."""

    def decide(tile: pa.Table) -> pa.Table:
        ids = tile["id"].to_numpy()
        lists = tile["shingles"].combine_chunks()
        counts = lists.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
        shared = shared_members(lists.flatten().to_numpy(zero_copy_only=False), counts)
        union = counts[:, None] + counts[None, :] - shared
        a, b = np.nonzero(np.triu((100 * shared >= percent * union) & (union > 0), 1))
        low = lowest_linked(ids, a, b)
        linked = low != ids
        return pa.table({"src": ids[linked], "dst": low[linked]})

    return tiles.select("tile", "id", "shingles").groupBy("tile").applyInArrow(decide, "src bigint, dst bigint")


def _candidates(sketches: DataFrame) -> DataFrame:
    """``node, label``: texts that share a band, directly or over others, by coarse cluster.

    Every text of a bucket is linked to its lowest id, so all of them end up in one cluster.
    """
    placed = sketches.select("id", F.explode("bands").alias("band"))
    lows = placed.groupBy("band").agg(F.min("id").alias("low"), F.max("id").alias("high")).filter("low < high")
    pairs = cut_lineage(placed.join(lows.select("band", "low"), "band").filter("id > low").select(
        F.col("id").alias("src"), F.col("low").alias("dst")).distinct())
    ends = pairs.select(F.col("src").alias("node")).unionByName(pairs.select(F.col("dst").alias("node")))
    return connected_components(ends, pairs)


def _tile(*parts: Column) -> Column:
    return F.xxhash64(*parts).alias("tile")


def _part(id_: Column, salt: int, parts: Column) -> Column:
    return F.pmod(F.xxhash64(id_, F.lit(salt)), parts)


def text_links(docs: DataFrame, clusters: DataFrame, words: int, percent: int) -> DataFrame:
    """Links inside coarse clusters, decided on full sets; see the module text."""
    sizes = clusters.groupBy("label").agg(F.count(F.lit(1)).alias("size")).withColumn(
        "parts", F.ceil(F.col("size") / TILE).cast("long"))
    members = cut_lineage(clusters.join(sizes, "label").select(F.col("node").alias("id"), "label", "parts"))
    texts = docs.join(members, "id").select("id", "label", "parts", _set_of(words)("text").alias("shingles"))
    texts = stored(texts, "candidate-sets")
    packs = max(1, -(-members.filter("parts = 1").count() // TILE))
    small = texts.filter("parts = 1").select(_tile(F.lit("small"), F.pmod(F.xxhash64("label"), F.lit(packs))), "id", "shingles")
    large = texts.filter("parts > 1")
    first = Window.partitionBy("label").orderBy(F.xxhash64("id"), "id")
    anchors = members.filter("parts > 1").withColumn("place", F.row_number().over(first)).filter(
        F.col("place") <= ANCHORS).select("id")
    everywhere = large.join(anchors, "id", "left_semi").withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    own = large.withColumn("part", _part(F.col("id"), 0, F.col("parts")))
    tiles = small.unionByName(own.select(_tile(F.lit("own"), "label", "part"), "id", "shingles")).unionByName(
        everywhere.filter(F.col("part") != _part(F.col("id"), 0, F.col("parts"))).select(
            _tile(F.lit("own"), "label", "part"), "id", "shingles"))
    links = cut_lineage(_links(tiles, percent))
    in_large = members.filter("parts > 1")
    if in_large.isEmpty():
        return links
    found = connected_components(in_large.select(F.col("id").alias("node")), links.join(
        in_large.select(F.col("id").alias("src")), "src", "left_semi")).select(F.col("node").alias("id"), F.col("label").alias("group"))
    placed = cut_lineage(in_large.join(found, "id"))
    main = placed.groupBy("label", "group").agg(F.count(F.lit(1)).alias("n")).groupBy("label").agg(
        F.max(F.struct("n", "group"))["group"].alias("main"))
    outside = placed.join(main, "label").filter("group != main").select("id", "label")
    rounds = outside.groupBy("label").agg(F.ceil(F.count(F.lit(1)) / TILE).cast("long").alias("rounds"))
    # Every text outside the main group meets every tile of its cluster.
    around = large.join(rounds, "label")
    guests = around.join(outside.select("id"), "id", "left_semi").withColumn("round", _part(F.col("id"), 1, F.col("rounds")))
    guests = guests.withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    hosts = around.withColumn("part", _part(F.col("id"), 0, F.col("parts"))).withColumn(
        "round", F.explode(F.sequence(F.lit(0), F.col("rounds") - 1)))
    # A guest that is also a host of the tile is in it once.
    met = guests.unionByName(hosts).select(_tile(F.lit("met"), "label", "part", "round"), "id", "shingles").dropDuplicates(["tile", "id"])
    return links.unionByName(cut_lineage(_links(met, percent)))


def near_duplicates(docs: DataFrame, words: int = WORDS, percent: int = PERCENT, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """One row per input row: id, ``n_shingles``, ``component_id``, ``kept``.

    Documents with ``100 * |A & B| >= percent * |A | B|`` are linked.  The
    component is named by the smallest id reachable over links, itself included,
    and only that document is kept.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    sketches = stored(texts.select("id", _sketch(words)("text").alias("s")).select("id", "s.*"), "text-sketches")
    filled = sketches.filter(F.col("id").isNotNull() & (F.col("n") > 0))
    copies = filled.groupBy("n", "digest").agg(F.min("id").alias("first"))
    copy_of = filled.select("id", "n", "digest").join(copies, ["n", "digest"]).filter("id > first").select(
        F.col("id").alias("src"), F.col("first").alias("dst"))
    copy_of = cut_lineage(copy_of)
    singles = filled.join(copies.select(F.col("first").alias("id"), "n", "digest"), ["id", "n", "digest"], "left_semi")
    links = text_links(texts, _candidates(singles), words, percent)
    every = copy_of.unionByName(links)
    ends = every.select(F.col("src").alias("node")).unionByName(every.select(F.col("dst").alias("node")))
    component = connected_components(ends, every).withColumnRenamed("node", "id")
    return sketches.select("id", "n").join(component, "id", "left").select(
        F.col("id").alias(id_col), F.col("n").alias("n_shingles"), F.coalesce("label", "id").alias("component_id"),
        (F.coalesce("label", F.col("id")).eqNullSafe(F.col("id"))).alias("kept"))
