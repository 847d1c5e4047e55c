"""Quality scores from supervised subword embeddings.

Every word, and every three- and four-letter run in it, has a learned vector in
a hashed table.  A word that repeats the one before it counts as one special
word, whatever it is, so that stuttering text looks alike.  A word is the mean
of its vectors, a text the mean of its words, and a softmax layer turns that
into two class probabilities.  All
vectors are trained by numpy stochastic gradient descent on a bounded sample
of labelled texts.  Each step needs a few random words of some texts, so tasks
draw those from the whole of every text, and only they reach the fit.

With two classes only the difference of the two outputs counts, and it is
linear in the vectors.  So after training the table shrinks to one number per
hashed feature, which is what tasks receive to score whole texts of any
length.  A text without words, NULL included, gets the score of the bias alone.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from ledgerflow.llm.pieces import take_runs
from ledgerflow.llm.words import Words, code_points, hashes, text_runs

BUCKETS = 2**18
DIMENSIONS = 8
RUNS = (3, 4)
WORDS_AT_ONCE = 16_384  # hashing needs room for every letter of this many words
REPEAT = "\n"  # no word, as words hold no white space
TRAINING_ROWS = 4000
EPOCHS, DRAWN = 5, 64  # passes over the examples, and words drawn from a text in each


def with_repeats(texts: list[str]) -> Words:
    """Words of the texts, with ``REPEAT`` in place of each word that equals the one before it."""
    words = Words(texts)
    again = np.zeros(len(words.codes), bool)
    again[1:] = words.codes[1:] == words.codes[:-1]
    again[words.starts[:-1][words.counts > 0]] = False
    words.codes[again] = len(words.distinct)
    words.distinct.append(REPEAT)
    return words


def word_features(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashed features of all words end to end, and their number per word."""
    parts = [_hashed(words[i:i + WORDS_AT_ONCE]) for i in range(0, max(1, len(words)), WORDS_AT_ONCE)]
    return np.concatenate([f for f, _ in parts]), np.concatenate([n for _, n in parts])


def _hashed(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    points, lengths = code_points([f"<{w}>" for w in words])
    points = points.astype(np.uint64)
    word = np.repeat(np.arange(len(words)), lengths)
    mix = np.uint64(0x9E3779B97F4A7C15)
    with np.errstate(over="ignore"):
        found, owners = [hashes(points, lengths)], [np.arange(len(words))]
        for n in RUNS:
            run = np.full(max(0, len(points) - n + 1), np.uint64(n))
            for k in range(n):
                run = (run ^ points[k:k + len(run)]) * mix
                run ^= run >> np.uint64(29)
            inside = word[:len(run)] == word[n - 1:n - 1 + len(run)]
            found.append(run[inside])
            owners.append(word[:len(run)][inside])
        ids = (np.concatenate(found) * mix >> np.uint64(40)).astype(np.int32) % BUCKETS
    owner = np.concatenate(owners)
    return ids[np.argsort(owner, kind="stable")], np.bincount(owner, minlength=len(words))


def draw_words(texts: list[str]) -> list[str]:
    """``EPOCHS * DRAWN`` words of each text, parted by spaces: equal texts give equal draws, texts without words none."""
    words = with_repeats(texts)
    found = []
    for text, start, count in zip(texts, words.starts.tolist(), words.counts.tolist()):
        places = np.random.default_rng(zlib.crc32(text.encode())).integers(0, count, EPOCHS * DRAWN) if count else np.zeros(0, int)
        found.append(" ".join(map(words.distinct.__getitem__, words.codes[start + places].tolist())))
    return found


@F.arrow_udf(StringType())
def drawn_words(texts: pa.Array) -> pa.Array:
    return pa.array([drawn for run in text_runs(texts) for drawn in draw_words(run)], pa.string())


def fit(examples: list[tuple[int, str]], batch: int = 32, rate: float = 2.0, seed: int = 7) -> tuple[np.ndarray, float]:
    """Weight of every hashed feature, and the bias, for the log odds of class 1.

    ``examples`` are labels with the words of ``draw_words``; each step takes
    ``batch`` texts and the next ``DRAWN`` words of each.  With examples of one
    class only, or none, all weights are zero and the bias says how often class
    1 was seen.
    """
    rng = np.random.default_rng(seed)
    examples = sorted((y, t) for y, t in examples if t)
    label = np.array([y for y, _ in examples], np.int64)
    share = (label.sum() + 1.0) / (len(label) + 2.0)
    prior = float(np.log(share / (1 - share)))
    if len(set(label.tolist())) < 2:
        return np.zeros(BUCKETS, np.float32), prior
    words = Words([t for _, t in examples], lambda t: t.split(" "))
    codes = words.codes.reshape(len(examples), EPOCHS, DRAWN)
    features, sizes = word_features(words.distinct)
    begins = np.cumsum(sizes) - sizes
    vectors = rng.uniform(-1 / DIMENSIONS, 1 / DIMENSIONS, (BUCKETS, DIMENSIONS))
    output, bias = rng.normal(0, 0.5, (DIMENSIONS, 2)), np.array([0.0, prior])
    steps = EPOCHS * (len(examples) // batch + 1)
    done = 0
    for epoch in range(EPOCHS):
        order = rng.permutation(len(examples))
        for at in np.array_split(order, len(examples) // batch + 1):
            if not len(at):
                continue
            step = rate * (1 - done / steps)
            done += 1
            drawn = codes[at, epoch].ravel()
            f = take_runs(features, begins[drawn], sizes[drawn])
            weight = np.repeat(1.0 / (sizes[drawn] * DRAWN), sizes[drawn])
            text_sizes = sizes[drawn].reshape(len(at), DRAWN).sum(1)
            text = np.repeat(np.arange(len(at)), text_sizes)
            mean = np.add.reduceat(vectors[f] * weight[:, None], np.cumsum(text_sizes) - text_sizes)
            z = mean @ output + bias
            p = np.exp(z - z.max(1, keepdims=True))
            p /= p.sum(1, keepdims=True)
            p[np.arange(len(at)), label[at]] -= 1
            back = p @ output.T
            output -= step / len(at) * mean.T @ p
            bias -= 0.1 * step / len(at) * p.sum(0)
            np.add.at(vectors, f, -step * weight[:, None] * back[text] * DRAWN / 10)
    return (vectors @ (output[:, 1] - output[:, 0])).astype(np.float32), float(bias[1] - bias[0])


def score_texts(texts: list[str], weights: np.ndarray, bias: float) -> np.ndarray:
    """Probability of class 1 of every text."""
    words = with_repeats(texts)
    features, sizes = word_features(words.distinct)
    of_word = np.add.reduceat(weights[features], np.cumsum(sizes) - sizes) / sizes if len(sizes) else np.zeros(0)
    return 1 / (1 + np.exp(-(words.sums(of_word) / np.maximum(1, words.counts) + bias)))


def quality_score(spark: SparkSession, examples: DataFrame):
    """Train on ``examples`` (label, text); returns a column function from text to a score in 0 to 1."""
    weights, bias = fit([tuple(r) for r in examples.select("label", drawn_words("text")).collect()])
    shipped = spark.sparkContext.broadcast(weights)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        parts = [score_texts(run, shipped.value, bias) for run in text_runs(texts)]
        return pa.array(np.concatenate(parts) if parts else np.zeros(0), pa.float64())

    def of(text: Column) -> Column:
        return score(text)

    return of
