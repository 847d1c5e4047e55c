"""Language identification by cross-parsing.

A text is cut greedily into the longest phrases that occur in a sample of a
known language.  Text of the same language needs few phrases, other text many.
The suffix automaton of a sample recognises exactly its substrings, so one walk
over a text finds all longest matches.  The language whose sample needs the
fewest phrases per character wins.

Tasks walk many texts at once: texts are cut into lanes of ``LANE`` characters
and each numpy step moves every lane one character on.  A cut costs at most one
phrase more, for all languages alike.

Only letters count: they are lower-cased, and any run of other characters is
one space.  A text without a letter, NULL included, is ``und`` with score 0.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerflow.llm.words import code_points, text_runs

UNDETERMINED = "und"
LANE = 512
SAMPLE_ROWS, SAMPLE_CHARS, TRAINING_CHARS = 400, 400, 40_000
SPACE, OTHER, PAD = 0, 1, 2  # codes of a gap, of a letter no sample has, and of a lane's empty end
RESTART = np.int32(1 << 30)  # added to a move that begins a new phrase


def letters_only(points: np.ndarray, letter: np.ndarray) -> np.ndarray:
    """Keep letters, and the first of each run of other characters."""
    is_letter = letter[points] != SPACE
    keep = is_letter.copy()
    keep[1:] |= is_letter[:-1]
    return keep


def suffix_automaton(text: list[int]) -> tuple[list[dict[int, int]], int]:
    """Moves of each state of the automaton that accepts every substring of ``text``."""
    moves: list[dict[int, int]] = [{}]
    link, length, last = [-1], [0], 0
    for c in text:
        state = len(moves)
        moves.append({})
        length.append(length[last] + 1)
        link.append(0)
        p = last
        while p != -1 and c not in moves[p]:
            moves[p][c] = state
            p = link[p]
        if p != -1:
            q = moves[p][c]
            if length[p] + 1 == length[q]:
                link[state] = q
            else:
                clone = len(moves)
                moves.append(dict(moves[q]))
                length.append(length[p] + 1)
                link.append(link[q])
                while p != -1 and moves[p].get(c) == q:
                    moves[p][c] = clone
                    p = link[p]
                link[q] = link[state] = clone
        last = state
    return moves, last


class LanguageModel:
    """One automaton per language, as move tables over a shared alphabet."""

    def __init__(self, samples: dict[str, str]):
        self.languages = sorted(samples)
        texts = {k: " ".join(t.lower().split()) for k, t in samples.items()}
        alphabet = sorted({c for t in texts.values() for c in t if c.isalpha()})
        self.width = len(alphabet) + 3
        # Code of every code point of lower-cased text; letters outside the samples share one.
        self.letter = np.zeros(0x110000, np.uint16)
        every = np.arange(0x110000)
        plain = every[(every < 0xD800) | (every > 0xDFFF)]
        self.letter[plain] = np.fromiter((chr(p).isalpha() for p in plain.tolist()), np.uint16, len(plain)) * OTHER
        for i, c in enumerate(alphabet):
            self.letter[ord(c)] = i + 3
        self.tables = [self._table(texts[k]) for k in self.languages]

    def _table(self, text: str) -> np.ndarray:
        points, _ = code_points([text])
        codes = self.letter[points[letters_only(points, self.letter)]].tolist()
        moves, _ = suffix_automaton(codes)
        table = np.zeros((len(moves), self.width), np.int32)
        start = np.zeros(self.width, np.int32)
        for c, to in moves[0].items():
            start[c] = to
        table[:] = start + RESTART
        for state, out in enumerate(moves):
            for c, to in out.items():
                table[state, c] = to
        table[0, SPACE + 1:PAD] = RESTART
        table[:, PAD] = np.arange(len(moves))
        restarts = table & RESTART
        table ^= restarts
        table *= self.width
        table |= restarts
        return table.ravel()

    def phrases(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Number of phrases each text needs per language, and its number of letters and gaps."""
        points, sizes = code_points([t.lower() for t in texts])
        codes = self.letter[points]
        keep = letters_only(points, self.letter)
        run = np.concatenate([[0], np.cumsum(keep)])
        ends = np.cumsum(sizes)
        # The character before a text's first belongs to another text: a gap there stays, at no cost to the winner.
        lengths = run[ends] - run[ends - sizes]
        any_letter = np.concatenate([[0], np.cumsum(codes != SPACE)])
        letters = any_letter[ends] - any_letter[ends - sizes]
        kept = codes[keep]
        lanes = -(-lengths // LANE)
        first = np.cumsum(lanes) - lanes
        grid = np.full(int(lanes.sum()) * LANE, PAD, np.uint16)
        at = np.repeat(first * LANE - (np.cumsum(lengths) - lengths), lengths) + np.arange(len(kept))
        grid[at] = kept
        steps = np.ascontiguousarray(grid.reshape(-1, LANE).T)
        text_of_lane = np.repeat(np.arange(len(texts)), lanes)
        needed = np.zeros((len(texts), len(self.languages)))
        for k, table in enumerate(self.tables):
            state = np.zeros(steps.shape[1], np.int32)
            count = np.zeros(steps.shape[1], np.int32)
            for codes_now in steps:
                move = table[state + codes_now]
                count += move >> 30
                state = move & (RESTART - 1)
            needed[:, k] = np.bincount(text_of_lane, count + 1, len(texts))
        return needed, np.where(letters > 0, lengths, 0)

    def identify(self, texts: list[str]) -> tuple[list[str], np.ndarray]:
        """Language of each text, and the winner's share when each weighs (1 / phrases) ** 4."""
        needed, lengths = self.phrases(texts)
        weight = (needed.min(1, keepdims=True) / np.maximum(needed, 1)) ** 4 if self.languages else needed
        known = (lengths > 0) & bool(self.languages)
        best = weight.argmax(1) if self.languages else np.zeros(len(texts), int)
        score = np.where(known, weight.max(1, initial=0) / np.maximum(weight.sum(1), 1e-12), 0.0)
        return [self.languages[b] if k else UNDETERMINED for b, k in zip(best.tolist(), known.tolist())], score


def language_samples(docs: DataFrame, use: Column, text_col: str = "text", lang_col: str = "lang") -> dict[str, str]:
    """Text of each language from up to ``SAMPLE_ROWS`` labelled rows, a passage of ``SAMPLE_CHARS`` characters of each.

    Rows are drawn by a hash of their text, copies once, and so is the place of
    the passage in the whole text.  A language without any letter in its sample
    is left out.
    """
    key, text = F.xxhash64(text_col), F.col(text_col)
    places = F.greatest(F.char_length(text) - SAMPLE_CHARS + 1, F.lit(1))
    known = docs.filter(use & F.col(lang_col).isNotNull() & text.isNotNull()).select(
        F.col(lang_col).alias("lang"), key.alias("key"),
        F.substr(text, (F.pmod(F.xxhash64(key), places) + 1).cast("int"), F.lit(SAMPLE_CHARS)).alias("text"))
    # Only about twice the rows needed are ranked, so a language's ranking does not grow with the corpus.
    size = known.groupBy("lang").agg(F.approx_count_distinct("key").alias("size"))
    few = known.join(F.broadcast(size), "lang").filter(
        F.pmod(F.xxhash64(F.lit(1), "key"), F.lit(1 << 30)) / (1 << 30) * F.col("size") <= 2 * SAMPLE_ROWS).select(
        "lang", "key", "text").distinct()
    drawn = few.withColumn("place", F.row_number().over(Window.partitionBy("lang").orderBy("key", "text")))
    samples: dict[str, dict[str, None]] = {}
    for r in drawn.filter(F.col("place") <= SAMPLE_ROWS).orderBy("lang", "place").collect():
        samples.setdefault(r["lang"], {})[r["text"]] = None
    joined = {k: " ".join(t)[:TRAINING_CHARS] for k, t in samples.items()}
    return {k: t for k, t in joined.items() if any(c.isalpha() for c in t)}


def language_of(spark: SparkSession, samples: dict[str, str]):
    """Column function from text to ``struct<lang, score>``, for the languages in ``samples``."""
    shipped = spark.sparkContext.broadcast(samples)
    built: list[LanguageModel] = []

    @F.arrow_udf("struct<lang: string, score: double>")
    def identify(texts: pa.Array) -> pa.Array:
        if not built:  # once per task; the samples are far smaller than the tables made from them
            built.append(LanguageModel(shipped.value))
        langs, scores = [], [np.zeros(0)]
        for run in text_runs(texts):
            lang, score = built[0].identify(run)
            langs += lang
            scores.append(score)
        return pa.StructArray.from_arrays(
            [pa.array(langs, pa.string()), pa.array(np.concatenate(scores), pa.float64())], ["lang", "score"])

    return identify
