"""Toxicity scores from gradient-boosted trees over dense text features.

The features of a text are rates over its whole length: words of a lexicon of
insults, such words close to a second person, second-person words, capitals,
exclamation and other marks, and words disguised with digits or symbols inside
(``id1ot``).  The lexicon is a short fixed list plus the words that the
labelled sample shows to be toxic.  Those words and the trees are learnt from one
part of the sample.  An isotonic regression on the other part, which neither of
them has seen, turns tree output into frequencies.

A text without words, NULL included, has zero features and gets their score.
With examples of one class only the score is that class's frequency.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

from ledgerflow.llm.words import Words, text_runs

TRAINING_ROWS = 6000
NEAR = 5  # words between an insult and a second-person word that still count as close
CONFIDENCE = 2.58  # standard errors by which a learned word's toxic share must exceed one half
TREES, DEPTH = 20, 3
CALIBRATION = 5  # one in so many examples is kept for the calibration

# Common insults in English, French, German and Spanish.
INSULTS = frozenset("""
    idiot idiots moron morons stupid dumb loser losers trash scum clown pathetic disgusting worthless bastard
    imbécile idiote crétin connard salaud ordure dégueulasse
    dummkopf trottel arschloch abschaum widerlich erbärmlich
    estúpido estúpida imbécil basura escoria patético asqueroso
""".split())
SECOND_PERSON = frozenset("""
    you your yours yourself u ur tu toi te ton ta tes vous votre vos du dich dir dein deine ihr euch
    tú ti tus usted ustedes vosotros
""".split())
# Digits and symbols that stand for letters in disguised words.
DISGUISES = str.maketrans("013457@$!|", "oieastasil")

FEATURES = ("insults", "any_insult", "near_second_person", "second_person", "capitals", "shouted_words",
            "exclamations", "marks", "disguised")


def plain(word: str) -> str:
    """A word in lower case without marks around it."""
    return word.lower().strip(".,;:!?\"'()[]{}«»¿¡…*-_")


def revealed(word: str) -> str:
    """A word with stand-in symbols turned back into letters and all other marks removed."""
    return re.sub(r"[\W_]+", "", plain(word).translate(DISGUISES))


@F.arrow_udf(ArrayType(StringType()))
def plain_words(texts: pa.Array) -> pa.Array:
    """The distinct plain words of each text."""
    return pa.array([list({plain(w) for w in (t or "").split()}) for t in texts.to_pylist()], pa.list_(pa.string()))


def learned_lexicon(examples: DataFrame) -> frozenset[str]:
    """Words of which clearly more than half of the texts holding them are toxic (Wilson lower bound)."""
    words = examples.select("label", F.explode(plain_words("text")).alias("word")).filter("word != ''")
    counts = words.groupBy("word").agg(F.count("*").alias("seen"), F.avg("label").alias("share"))
    seen, share, z2 = F.col("seen"), F.col("share"), CONFIDENCE**2
    spread = CONFIDENCE * F.sqrt(share * (1 - share) / seen + z2 / (4 * seen * seen))
    low = (share + z2 / (2 * seen) - spread) / (1 + z2 / seen)
    return frozenset(r["word"] for r in counts.filter(low > 0.5).select("word").collect())


def features(texts: list[str], lexicon: frozenset[str]) -> np.ndarray:
    """One row of ``FEATURES`` per text."""
    words = Words(texts)
    n = len(words.distinct)
    lower = [plain(w) for w in words.distinct]
    mixed = [any(not c.isalpha() for c in p) and any(c.isalpha() for c in p) for p in lower]
    disguised = np.fromiter((m and revealed(w) in lexicon and p not in lexicon
                             for m, p, w in zip(mixed, lower, words.distinct)), bool, n)
    insult = np.fromiter((p in lexicon for p in lower), bool, n) | disguised
    second = np.fromiter((p in SECOND_PERSON for p in lower), bool, n)
    letters = np.fromiter((sum(map(str.isalpha, w)) for w in words.distinct), float, n)
    capitals = np.fromiter((sum(map(str.isupper, w)) for w in words.distinct), float, n)
    sizes = np.fromiter(map(len, words.distinct), float, n)
    shouts = np.fromiter((w.count("!") for w in words.distinct), float, n)
    # Positions of insults with a second-person word of the same text at most NEAR words away.
    at = np.arange(len(words.codes))
    text = np.repeat(np.arange(len(texts)), words.counts)
    seen = np.concatenate([[0], np.cumsum(second[words.codes])]) if n else np.zeros(1)
    first, last = np.maximum(at - NEAR, words.starts[text]), np.minimum(at + NEAR + 1, words.starts[text + 1])
    near = insult[words.codes] & (seen[last] > seen[first]) if n else np.zeros(0, bool)
    total, chars = np.maximum(words.counts, 1), np.maximum(words.sums(sizes), 1)
    insults = words.sums(insult.astype(float))
    return np.column_stack([
        100 * insults / total, insults > 0, 100 * words.totals(near) / total, 100 * words.sums(second.astype(float)) / total,
        words.sums(capitals) / np.maximum(words.sums(letters), 1), words.sums(((capitals > 1) & (capitals == letters)).astype(float)) / total,
        words.sums(shouts) / chars, (chars - words.sums(letters)) / chars, 100 * words.sums(disguised.astype(float)) / total,
    ]).astype(float)


class ToxicityModel:
    """Trees and calibration fitted on ``examples`` (label, text)."""

    def __init__(self, spark: SparkSession, examples: DataFrame):
        self.spark = spark
        # By the text, so that copies of a text are all on one side.
        examples = examples.select(F.col("label").cast("double").alias("label"), "text",
                                   (F.pmod(F.xxhash64("text"), F.lit(CALIBRATION)) == 0).alias("calibrate"))
        counts = {(r["calibrate"], r["label"]): r["count"] for r in examples.groupBy("calibrate", "label").count().collect()}
        toxic, rows = sum(n for (_, y), n in counts.items() if y), sum(counts.values())
        self.constant = (toxic + 1.0) / (rows + 2.0) if toxic in (0, rows) else None
        if self.constant is not None:
            return
        # A sample too small to have both classes on both sides is used whole for both.
        fitting, calibrating = (~F.col("calibrate"), F.col("calibrate")) if len(counts) == 4 else (F.lit(True), F.lit(True))
        self.lexicon = INSULTS | learned_lexicon(examples.filter(fitting))
        known = self._measured(examples, "text").select("label", "calibrate", "toxicity_features").coalesce(1).persist()
        self.trees = GBTClassifier(featuresCol="toxicity_features", predictionCol="toxicity_class",
                                   maxIter=TREES, maxDepth=DEPTH, seed=7).fit(known.filter(fitting))
        self.trees.setRawPredictionCol("toxicity_margin").setProbabilityCol("toxicity_odds")
        self.isotonic = IsotonicRegression(featuresCol="toxicity_raw", predictionCol="toxicity_score").fit(
            self._raw(known.filter(calibrating)).select("toxicity_raw", "label"))
        known.unpersist()

    def _measured(self, docs: DataFrame, text_col: str) -> DataFrame:
        shipped = self.spark.sparkContext.broadcast(self.lexicon)

        @F.arrow_udf("array<double>")
        def measure(texts: pa.Array) -> pa.Array:
            parts = [features(run, shipped.value) for run in text_runs(texts)]
            flat = np.concatenate(parts).ravel() if parts else np.zeros(0)
            return pa.ListArray.from_arrays(pa.array(np.arange(len(texts) + 1) * len(FEATURES), pa.int32()), pa.array(flat))

        return docs.withColumn("toxicity_features", array_to_vector(measure(F.col(text_col))))

    def _raw(self, df: DataFrame) -> DataFrame:
        return self.trees.transform(df).withColumn("toxicity_raw", vector_to_array("toxicity_odds")[1])

    def score(self, docs: DataFrame, text_col: str = "text") -> DataFrame:
        """Add ``toxicity_score``, 0 to 1; an input column of that name is replaced."""
        docs = docs.drop("toxicity_score")
        if self.constant is not None:
            return docs.withColumn("toxicity_score", F.lit(self.constant))
        kept = docs.columns
        scored = self.isotonic.transform(self._raw(self._measured(docs, text_col)))
        return scored.select(*kept, F.greatest(F.lit(0.0), F.least(F.lit(1.0), "toxicity_score")).alias("toxicity_score"))
