"""How likely each text is to a language model learnt from the corpus, by context-tree weighting.

The model predicts a text byte by byte, and each byte as eight yes-or-no
decisions.  For every decision, a tree of contexts holds the counts of both
answers after the last 0 to ``DEPTH`` bytes.  The Krichevsky-Trofimov estimates
of all depths are mixed, each weighted by how well it, against the longer
contexts, would have coded the training texts.  A context never met leaves both
answers even.

A text is its words in lower case (A-Z only) with one space between them and an
end mark.  It is coded from a fixed start, so that a score depends on nothing
but the text and the model.  Beside it stands the score of a simple model of
single words, where each word's count, one added, is set against all words.

Nothing is capped, and no model is passed to every task.  Texts are grouped into
portions of about ``PORTION`` bytes; each portion asks for just the words and
byte sequences that it holds.  The trees are worked out in groups of contexts
with equal last two bytes; only the two top levels meet in one task, which holds
at most 255 rows for each pair of bytes.

NULL texts count as empty, and an empty text still has its end mark.  Repeated
rows are scored, and learnt from, like any others.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.groups import stored
from ledgerflow.llm.words import Words, text_runs

DEPTH = 5
PORTION = 24_000_000
RUN_ROWS, RUN_CHARS, PIECE = 250, 500_000, 500_000
SENT_ROWS = 100_000  # rows that a task sends back at once

LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
END, START = b"\n", b"\0" * (DEPTH - 1) + b" "

HELD = "portion long, word binary, sequence long, n long"
ANSWERS = "portion long, word binary, sequence long, count long, chance double"
SCORES = "id {}, n_tokens long, n_known long, base_score double, score double, bits_per_byte double"


def _tokens(text: str) -> list[bytes]:
    return [*text.encode().translate(LOWER).split(), END]


def _sequences(texts: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Every byte of the texts with the bytes before it, the nearest one highest and the byte itself lowest, and its text's number.

    They come in pieces of ``PIECE`` bytes, so that a very long text needs no more memory than many short ones.
    """
    coded = [START + b" ".join(_tokens(text)) for text in texts]
    ends = np.cumsum(np.fromiter(map(len, coded), np.int64, len(coded)))
    starts = np.concatenate([[0], ends[:-1]])
    coded = np.frombuffer(b"".join(coded), np.uint8)
    for low in range(DEPTH, len(coded), PIECE):
        high = min(low + PIECE, len(coded))
        units = coded[low - DEPTH:high].astype(np.int64)
        found = units[DEPTH:].copy()
        for back in range(1, DEPTH + 1):
            found |= units[DEPTH - back:-back] << 8 * (DEPTH + 1 - back)
        place = np.arange(low, high)
        of = np.searchsorted(ends, place, "right")
        own = place - starts[of] >= DEPTH
        yield found[own], of[own]


def _held_by(key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The words and byte sequences of a portion, with their counts in the texts to learn from (0 if only in others).

    Sequences are kept apart by the byte before the last, so that adding a run
    sorts a small part of them at a time and not all in one large piece.
    """
    words, sequences, none = [], {}, (np.zeros(0, np.int64), np.zeros(0, np.int64))
    for batch in batches:
        learn, done = batch["learn"].to_numpy(zero_copy_only=False).astype(np.int64), 0
        for run in text_runs(batch["text"], RUN_ROWS, RUN_CHARS):
            use = learn[done:done + len(run)]
            done += len(run)
            found = Words(run, _tokens)
            of_word = np.bincount(found.codes, np.repeat(use, found.counts), len(found.distinct)).astype(np.int64)
            words.append(pa.table({"word": pa.array(found.distinct, pa.binary()), "n": of_word}))
            for held, of in _sequences(run):
                marked, n = np.unique(held * 2 + use[of], return_counts=True)
                distinct, n = marked >> 1, n * (marked & 1)
                endings, starts = np.unique(distinct >> 8 * DEPTH, return_index=True)
                for ending, start, end in zip(endings.tolist(), starts.tolist(), [*starts[1:].tolist(), len(distinct)]):
                    known, counts = sequences.get(ending, none)
                    sequences[ending] = _summed(np.concatenate([known, distinct[start:end]]), np.concatenate([counts, n[start:end]]))
    words = pa.concat_tables(words).group_by("word", use_threads=False).aggregate([("n", "sum")])
    for part in words.to_batches(max_chunksize=SENT_ROWS):
        yield _held(key[0], part["word"], pa.nulls(len(part), pa.int64()), part["n_sum"])
    del words
    for known, counts in sequences.values():
        for start in range(0, len(known), SENT_ROWS):
            distinct, n = pa.array(known[start:start + SENT_ROWS]), pa.array(counts[start:start + SENT_ROWS])
            yield _held(key[0], pa.nulls(len(distinct), pa.binary()), distinct, n)


def _held(portion: pa.Scalar, word: pa.Array, sequence: pa.Array, n: pa.Array) -> pa.RecordBatch:
    return pa.record_batch({"portion": pa.repeat(portion, len(n)), "word": word, "sequence": sequence, "n": n})


def _summed(keys: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    first = np.flatnonzero(np.diff(keys, prepend=-1))
    return keys[first], np.add.reduceat(n[order], first)


def _log_gamma(x: np.ndarray) -> np.ndarray:
    """Stirling's series, after moving ``x`` up to where it is exact to double precision."""
    moved = sum(np.log(x + step) for step in range(8))
    x = x + 8
    return (x - 0.5) * np.log(x) - x + 0.5 * math.log(2 * math.pi) + 1 / (12 * x) - 1 / (360 * x**3) + 1 / (1260 * x**5) - moved


def _estimate(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Log of the Krichevsky-Trofimov probability of a run of answers with these counts."""
    return _log_gamma(zeros + 0.5) + _log_gamma(ones + 0.5) - _log_gamma(zeros + ones + 1.0) - math.log(math.pi)


class _Tree:
    """Levels of context trees, from the deepest upwards; contexts are cut by a byte at each level.

    ``nodes`` hold a context in the high bytes and the decision within the byte
    in the lowest one, so that the trees of all decisions stand side by side.
    """

    def __init__(self, nodes: np.ndarray, zeros: np.ndarray, ones: np.ndarray, depths: range, weight: np.ndarray | None = None):
        self.levels = []
        for depth in depths:
            cut = 8 * (DEPTH - depth + 1)
            nodes, place = np.unique((nodes >> cut << cut) | (nodes & 255), return_inverse=True)
            zeros, ones = np.bincount(place, zeros, len(nodes)), np.bincount(place, ones, len(nodes))
            own = _estimate(zeros, ones)
            if weight is None:
                share, weight = np.ones(len(nodes)), own
            else:
                below = np.bincount(place, weight, len(nodes))
                share = 1 / (1 + np.exp(np.minimum(below - own, 700)))
                weight = np.logaddexp(own, below) - math.log(2)
            self.levels.append((place, share, (ones + 0.5) / (zeros + ones + 1)))
        self.nodes, self.zeros, self.ones, self.weight = nodes, zeros, ones, weight

    def mixed(self, chance: np.ndarray | float = 0.0, left: np.ndarray | float = 1.0) -> tuple[np.ndarray, np.ndarray]:
        """Chance of a one, mixed down to the nodes given at first, and the share left to still longer contexts."""
        for place, share, own in reversed(self.levels):
            chance, left = (chance + left * share * own)[place], (left * (1 - share))[place]
        return chance, left


def _decisions(sequences: np.ndarray, bit: int) -> tuple[np.ndarray, np.ndarray]:
    """Tree node and answer of one of the eight decisions of each sequence's last byte."""
    byte = sequences & 255
    return sequences >> 8 << 8 | 1 << bit | byte >> 8 - bit, byte >> 7 - bit & 1


LOWER_LEVELS, UPPER_LEVELS = range(DEPTH, 1, -1), range(1, -1, -1)
NODES = "ending long, node long, zeros double, ones double, weight double"
MIXED = "ending long, node long, chance double, rest double"


def _trees(sequences: np.ndarray, n: np.ndarray) -> Iterator[tuple[np.ndarray, _Tree]]:
    for bit in range(8):
        nodes, answer = _decisions(sequences, bit)
        yield answer, _Tree(nodes, n * (1 - answer), n * answer, LOWER_LEVELS)


def _lower_trees(key: tuple, table: pa.Table) -> pa.Table:
    tops = pa.concat_tables(pa.table({"node": tree.nodes, "zeros": tree.zeros, "ones": tree.ones, "weight": tree.weight})
                            for _, tree in _trees(table["sequence"].to_numpy(), table["n"].to_numpy()))
    return tops.add_column(0, "ending", pa.repeat(key[0], len(tops)))


def _upper_trees(table: pa.Table) -> pa.Table:
    nodes, zeros, ones, weight = (table[name].to_numpy() for name in ("node", "zeros", "ones", "weight"))
    chance, left = _Tree(nodes, zeros, ones, UPPER_LEVELS, weight).mixed()
    return pa.table({"ending": table["ending"], "node": nodes, "chance": chance, "rest": left})


def _chances(table: pa.Table, upper: pa.Table) -> pa.Table:
    """Log10 of the chance of each sequence's last byte after the bytes before it."""
    sequences, order = table["sequence"].to_numpy(), np.argsort(upper["node"].to_numpy())
    known, chance, left = (upper[name].to_numpy()[order] for name in ("node", "chance", "rest"))
    total = np.zeros(len(sequences))
    for answer, tree in _trees(sequences, table["n"].to_numpy()):
        place = np.searchsorted(known, tree.nodes)
        one, _ = tree.mixed(chance[place], left[place])
        total += np.log10(np.where(answer == 1, one, 1 - one))
    return pa.table({"sequence": sequences, "chance": total})


def byte_chances(sequences: DataFrame) -> DataFrame:
    """``sequence, chance`` by the model learnt from the counts ``n`` of distinct ``sequence`` values."""
    ending = F.shiftright("sequence", 8 * (DEPTH - 1)).alias("ending")
    by_ending = sequences.select("sequence", "n", ending).groupBy("ending")
    lower = by_ending.applyInArrow(_lower_trees, NODES)
    upper = lower.groupBy().applyInArrow(_upper_trees, MIXED)
    return by_ending.cogroup(upper.groupBy("ending")).applyInArrow(_chances, "sequence long, chance double")


def _scores(texts: pa.Table, answers: pa.Table, all_words: float) -> pa.Table:
    """Scores of a portion's texts from the counts and chances of what it holds."""
    asked = answers.select(["word", "count"]).filter(answers["word"].is_valid())
    count_of = dict(zip(asked["word"].to_pylist(), asked["count"].to_pylist()))
    asked = answers.select(["sequence", "chance"]).filter(answers["sequence"].is_valid())
    known = asked["sequence"].to_numpy()
    order = np.argsort(known)
    known, chances = known[order], asked["chance"].to_numpy()[order]
    del asked, order
    found = []
    for run in (run for part in texts["text"].chunks for run in text_runs(part, RUN_ROWS, RUN_CHARS)):
        words = Words(run, _tokens)
        counts = np.fromiter(map(count_of.__getitem__, words.distinct), np.int64, len(words.distinct))
        score, lengths = np.zeros(len(run)), np.zeros(len(run), np.int64)
        for sequences, of in _sequences(run):
            distinct, place = np.unique(sequences, return_inverse=True)
            score += np.bincount(of, chances[np.searchsorted(known, distinct)][place], len(run))
            lengths += np.bincount(of, minlength=len(run))
        found.append(pa.table({
            "n_tokens": words.counts, "n_known": words.sums(counts > 0).astype(np.int64),
            "base_score": words.sums(np.log10(counts + 1.0)) - words.counts * all_words,
            "score": score, "bits_per_byte": -score * math.log2(10) / lengths}))
    return pa.concat_tables(found).add_column(0, "id", texts["id"])


def text_scores(docs: DataFrame, learn: Column, id_col: str = "doc_id", text_col: str = "text",
                portion: int = PORTION) -> DataFrame:
    """``id_col``, ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score``, ``score`` and ``bits_per_byte`` of every text.

    The model learns from the rows that ``learn`` admits.  Scores are log10
    probabilities of the whole text; ``n_known`` counts the tokens met in training.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    given = docs.select(F.col(id_col).alias("id"), text.alias("text"), F.coalesce(learn, F.lit(False)).alias("learn"))
    size = given.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    given = given.withColumn("portion", F.pmod(F.xxhash64("id", "text"), F.lit(max(1, math.ceil(size / portion)))))
    held = stored(given.groupBy("portion").applyInArrow(_held_by, HELD), "held")

    words = stored(held.filter("word is not null").groupBy("word").agg(F.sum("n").alias("count")), "words")
    tokens, distinct = words.agg(F.coalesce(F.sum("count"), F.lit(0)), F.count_if(F.col("count") > 0)).first()
    sequences = stored(held.filter("sequence is not null").groupBy("sequence").agg(F.sum("n").alias("n")), "sequences")
    answers = held.join(words, "word").select("portion", "word", F.lit(None).cast("long").alias("sequence"), "count",
                                              F.lit(None).cast("double").alias("chance"))
    answers = answers.unionByName(held.join(byte_chances(sequences), "sequence").select(
        "portion", F.lit(None).cast("binary").alias("word"), "sequence", F.lit(None).cast("long").alias("count"), "chance"))
    all_words = math.log10(tokens + distinct + 1)

    def scores(texts: pa.Table, answers: pa.Table) -> pa.Table:
        return _scores(texts, answers, all_words)

    scored = given.groupBy("portion").cogroup(answers.groupBy("portion")).applyInArrow(
        scores, SCORES.format(given.schema["id"].dataType.simpleString()))
    return scored.select(F.col("id").alias(id_col), "n_tokens", "n_known", F.lit(tokens).cast("long").alias("train_tokens"),
                         "base_score", "score", "bits_per_byte")
