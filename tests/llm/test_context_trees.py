"""Context-tree weighting against its definition, on texts made up for the test."""

from __future__ import annotations

import math
from collections import Counter

import pytest
import pyarrow as pa
from pyspark.sql import functions as F

from ledgerflow.llm import context_trees

TEXTS = ["The cat sat", "the cat\tsat  on the mat", "", None, "Ünder the mat", "a cat sat", "the cat sat on a cat", "zzz", "zzz"]
DOCS = "doc_id long, text string, word string, n long, portion long"


def coded(text):
    words = [w.decode() for w in (text or "").encode().lower().split()]
    return " ".join([*words, "\n"]).encode(), [*words, "\n"]


def decisions(text):
    """Contexts, nearest byte first, and the eight answers of each byte, each with the answers before it."""
    data = context_trees.START + coded(text)[0]
    for place in range(context_trees.DEPTH, len(data)):
        answers = f"{data[place]:08b}"
        for bit in range(8):
            yield answers[:bit], tuple(data[place - 1:place - 1 - context_trees.DEPTH:-1] if place > context_trees.DEPTH
                                       else data[place - 1::-1]), int(answers[bit])


def weighted(counts, before=()):
    """Probability of all answers after contexts that begin with ``before``: half by this depth, half by deeper ones."""
    here = {context: n for context, n in counts.items() if context[:len(before)] == before}
    zeros, ones = (sum(n[k] for n in here.values()) for k in (0, 1))
    own = math.exp(math.lgamma(zeros + 0.5) + math.lgamma(ones + 0.5) - math.lgamma(zeros + ones + 1) - math.log(math.pi))
    if len(before) == context_trees.DEPTH:
        return own
    return own / 2 + math.prod(weighted(here, (*before, b)) for b in {context[len(before)] for context in here}) / 2


@pytest.mark.parametrize("portion", [10**6, 20])
def test_scores_match_the_definition(spark, portion):
    docs = spark.createDataFrame([(i, t, "clash", 1, 2) for i, t in enumerate(TEXTS)], DOCS)
    got = {r.doc_id: r for r in context_trees.text_scores(docs, F.col("doc_id") < 5, portion=portion).collect()}
    learnt = {}
    for text in TEXTS[:5]:
        for node, context, answer in decisions(text):
            learnt.setdefault(node, {}).setdefault(context, [0, 0])[answer] += 1
    words = Counter(w for text in TEXTS[:5] for w in coded(text)[1])
    size, distinct = sum(words.values()), len(words)
    for i, text in enumerate(TEXTS):
        score = 0.0
        for node, context, answer in decisions(text):
            counts = learnt.get(node, {})
            more = {c: list(n) for c, n in counts.items()}
            more.setdefault(context, [0, 0])[answer] += 1
            score += math.log10(weighted(more) / weighted(counts))
        tokens = coded(text)[1]
        base = sum(math.log10((words[w] + 1) / (size + distinct + 1)) for w in tokens)
        row = got[i]
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(tokens), sum(w in words for w in tokens), size)
        assert row.score == pytest.approx(score, rel=1e-9) and row.base_score == pytest.approx(base, rel=1e-9)
        assert row.bits_per_byte == pytest.approx(-score * math.log2(10) / len(coded(text)[0]))


def test_scores_of_nothing_and_without_training(spark):
    assert context_trees.text_scores(spark.createDataFrame([], DOCS), F.lit(True)).collect() == []
    docs = spark.createDataFrame([(1, "ab", "", 0, 0)], DOCS)
    row = context_trees.text_scores(docs, F.lit(False)).first()
    assert row.n_known == 0 and row.score == pytest.approx(4 * 8 * math.log10(0.5))


def test_a_portion_is_read_and_sent_in_pieces(monkeypatch):
    monkeypatch.setattr(context_trees, "SENT_ROWS", 5)
    texts = pa.record_batch({"text": ["one two one", "two three", None, "one"], "learn": [True, False, True, True]})
    found = {}
    for size in (4, 1):
        batches = (texts.slice(k, size) for k in range(0, 4, size))
        sent = list(context_trees._held_by((pa.scalar(7, pa.int64()),), batches))
        assert max(map(len, sent)) <= 5
        found[size] = sorted(map(repr, pa.Table.from_batches(sent).to_pylist()))
    assert found[4] == found[1]
    assert repr({"portion": 7, "word": b"one", "sequence": None, "n": 3}) in found[4]
    assert repr({"portion": 7, "word": b"three", "sequence": None, "n": 0}) in found[4]
