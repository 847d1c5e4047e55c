"""Which sources of a language use words unlike the others, and which words set a source apart.

A term is a run of ASCII letters and non-ASCII characters, with A-Z in lower
case.  Each language keeps the terms that enough of its documents hold.  A
source's share of a term is its smoothed frequency in parts per ``SCALE``, at
least 1, and the excess of share ``p`` over share ``q`` is ``(p - q)^2 / q``
rounded down, so that all results are whole numbers, equal on every run.

The divergence of two sources adds up the excess over all kept terms, those
that neither uses included.  Rows are multiplied as in Gustavson's method for
sparse matrices: for each source, its terms lead through the term-major index
to the sources that hold them too, and the differences go straight into one
dense row of sums per source, so that no pairs of postings are ever written.
All other terms have the share of a count of zero on one side or both; their
sums need only each source's number of terms by share.

NULL texts, languages and sources count as empty strings.  A source without
kept terms still takes part; without any kept term in its language, its
divergences are 0.  Repeated rows count as documents of their own.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.llm.groups import stored

SCALE = 1_000_000_000
MIN_DOCUMENTS = 3
TOP_TERMS = 200

#: Terms and cells that a task holds before it passes its sums on.
HELD_TERMS, HELD_CELLS = 300_000, 4_000_000

#: In UTF-8: A-Z to lower case, all other ASCII but letters to spaces, the rest as it is.
TERM_BYTES = bytes(b if b >= 128 or 97 <= b <= 122 else b + 32 if 65 <= b <= 90 else 32 for b in range(256))

COUNTED = "lang string, source string, term string, n long, docs long"
PRODUCTS = "lang string, source string, item string, value long"


def _term_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences and documents of each term by language and source, summed over as many texts as fit.

    A row without a term stands for the source itself.
    """
    held: dict[tuple[str, str], tuple[Counter, Counter]] = {}
    terms = 0
    for batch in batches:
        for text, lang, source in zip(*(column.to_pylist() for column in batch.columns)):
            counts, docs = held.setdefault((lang, source), (Counter(), Counter()))
            words = text.encode().translate(TERM_BYTES).split()
            terms -= len(counts)
            counts.update(words)
            docs.update(set(words))
            terms += len(counts)
            if terms > HELD_TERMS:
                yield from _count_rows(held)
                held, terms = {}, 0
    yield from _count_rows(held)


def _count_rows(held: dict[tuple[str, str], tuple[Counter, Counter]]) -> Iterator[pa.RecordBatch]:
    for (lang, source), (counts, docs) in held.items():
        terms = [None, *counts]
        yield pa.record_batch({
            "lang": pa.repeat(lang, len(terms)), "source": pa.repeat(source, len(terms)),
            "term": pa.array(terms, pa.binary()).cast(pa.string()),
            "n": pa.array([0, *counts.values()], pa.int64()),
            "docs": pa.array([0, *map(docs.__getitem__, counts)], pa.int64())})


def _excess(p: Column, q: Column) -> Column:
    return F.call_function("div", (p - q) * (p - q), q)


def _share(count: Column, size: Column, terms: Column) -> Column:
    """``1 + floor(SCALE * (count + 1) / (size + terms))``, exact through decimals."""
    whole = ((count + 1).cast("decimal(20,0)") * F.lit(SCALE).cast("decimal(10,0)"))
    return 1 + F.call_function("div", whole, (size + terms).cast("decimal(20,0)"))


class _Rows:
    """One dense row of sums for each source of a language met so far."""

    def __init__(self):
        self.place: dict[str, int] = {}
        self.sums: dict[int, np.ndarray] = {}

    def add(self, index: pa.ListArray) -> None:
        """Add what the terms in ``index`` change in every pair of the sources that share them."""
        lengths = pc.list_value_length(index).to_numpy(zero_copy_only=False).astype(np.int64)
        starts = np.cumsum(lengths) - lengths
        source, share, zero = index.flatten().flatten()
        names = source.dictionary_encode()
        places = [self.place.setdefault(s, len(self.place)) for s in names.dictionary.to_pylist()]
        peer = np.array(places, np.int64)[names.indices.to_numpy()]
        p, base = share.to_numpy(), zero.to_numpy()
        term = np.repeat(np.arange(len(lengths)), lengths)
        order = np.argsort(peer, kind="stable")
        for own in np.split(order, np.flatnonzero(np.diff(peer[order])) + 1):
            row = self.sums.get(peer[own[0]], np.zeros(0, np.int64))
            row = np.pad(row, (0, len(self.place) - len(row)))
            reach = lengths[term[own]]
            found = np.repeat(starts[term[own]] - np.cumsum(reach) + reach, reach) + np.arange(reach.sum())
            mine, none, theirs, absent = np.repeat(p[own], reach), base[own[0]], p[found], base[found]
            np.add.at(row, peer[found], _excesses(mine, theirs) - _excesses(mine, absent)
                      - _excesses(none, theirs) + _excesses(none, absent))
            self.sums[peer[own[0]]] = row


def _excesses(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) * (p - q) // q


def _multiplied(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held: dict[str, _Rows] = {}
    for batch in batches:
        langs, index = batch.columns
        for lang in langs.unique().to_pylist():
            held.setdefault(lang, _Rows()).add(index.filter(pc.equal(langs, lang)))
        if sum(len(row) for rows in held.values() for row in rows.sums.values()) > HELD_CELLS:
            yield from _product_rows(held)
            held = {}
    yield from _product_rows(held)


def _product_rows(held: dict[str, _Rows]) -> Iterator[pa.RecordBatch]:
    for lang, rows in held.items():
        names = pa.array(rows.place, pa.string())
        for place, row in rows.sums.items():
            others = np.flatnonzero(row)
            yield pa.record_batch({
                "lang": pa.repeat(lang, len(others)), "source": pa.repeat(names[int(place)], len(others)),
                "item": names.take(pa.array(others)), "value": pa.array(row[others])})


def source_divergence(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", source_col: str = "source",
                      min_documents: int = MIN_DOCUMENTS, top_terms: int = TOP_TERMS) -> DataFrame:
    """``lang, source, part, item, value, rank`` for every source of every language.

    In part ``pair``, ``item`` is each other source of the language and
    ``value`` the divergence from it.  In part ``term``, ``item`` is a term that
    the source uses more than its language does and ``value`` its excess, for
    the ``top_terms`` highest.  Ranks run from the highest value, ties by item.
    """
    given = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(name)
                          for name, c in (("text", text_col), ("lang", lang_col), ("source", source_col))])
    # One shuffle by term serves the sums by source and those of the whole language.
    counted = given.mapInArrow(_term_counts, COUNTED).repartition("lang", "term").groupBy("lang", "source", "term").agg(
        F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    same_term = Window.partitionBy("lang", "term")
    kept = stored(counted.select(
        "lang", "source", "term", "n", F.sum("n").over(same_term).alias("lang_n"), F.sum("docs").over(same_term).alias("docs"),
        (F.col("source") == F.min("source").over(same_term)).alias("first")).filter(
        F.col("term").isNull() | (F.col("docs") >= min_documents)), "kept-terms")

    new_term = F.col("first") & F.col("term").isNotNull()
    langs = kept.groupBy("lang").agg(F.count_if(new_term).alias("terms"),
                                     F.coalesce(F.sum(F.when(new_term, F.col("lang_n"))), F.lit(0)).alias("lang_size"))
    sources = kept.groupBy("lang", "source").agg(F.sum("n").alias("size")).join(langs, "lang")
    size, terms = F.col("size"), F.col("terms")
    sources = sources.withColumn("zero", F.when(terms > 0, _share(F.lit(0), size, F.greatest(terms, F.lit(1)))))
    used = kept.filter(F.col("term").isNotNull()).join(sources, ["lang", "source"]).select(
        "lang", "source", "term", "zero", _share(F.col("n"), size, terms).alias("share"),
        _share(F.col("lang_n"), F.col("lang_size"), terms).alias("lang_share"))

    ranked = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    above = used.filter(F.col("share") > F.col("lang_share")).select(
        "lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"),
        _excess(F.col("share"), F.col("lang_share")).alias("value")).withColumn("rank", F.row_number().over(ranked)).filter(
        F.col("rank") <= top_terms)
    pairs = _divergences(sources, used).select("lang", "source", F.lit("pair").alias("part"), "item", "value").withColumn(
        "rank", F.row_number().over(ranked))
    return pairs.unionByName(above)


def _divergences(sources: DataFrame, used: DataFrame) -> DataFrame:
    """Sum of the excess over all kept terms for each ordered pair of sources of a language."""
    peers = sources.select("lang", F.col("source").alias("item"), F.col("zero").alias("item_zero"))
    other = F.col("source") != F.col("item")
    zero, item_zero, share, n = F.col("zero"), F.col("item_zero"), F.col("share"), F.col("n").cast("decimal(19,0)")
    # As if no source used any term.
    unused = sources.join(peers, "lang").filter(other).select(
        "lang", "source", "item", (F.coalesce(_excess(zero, item_zero), F.lit(0)) * F.col("terms")).cast(
            "decimal(38,0)").alias("value"))
    # What each source's terms change against a peer that lacks them, in both directions.
    by_share = used.groupBy("lang", "source", "zero", "share").agg(F.count(F.lit(1)).alias("n"))
    alone = by_share.join(peers, "lang").filter(other).select("lang", F.inline(F.array(
        F.struct("source", "item", (n * (_excess(share, item_zero) - _excess(zero, item_zero))).cast("decimal(38,0)").alias("value")),
        F.struct(F.col("item").alias("source"), F.col("source").alias("item"),
                 (n * (_excess(item_zero, share) - _excess(item_zero, zero))).cast("decimal(38,0)").alias("value")))))
    # What changes again where both hold a term.
    index = used.groupBy("lang", "term").agg(F.collect_list(F.struct("source", "share", "zero")).alias("sources"))
    shared = index.select("lang", "sources").mapInArrow(_multiplied, PRODUCTS).filter(other).withColumn(
        "value", F.col("value").cast("decimal(38,0)"))
    return unused.unionByName(alone).unionByName(shared).groupBy("lang", "source", "item").agg(
        F.sum("value").cast("long").alias("value"))
