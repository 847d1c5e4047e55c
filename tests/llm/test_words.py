"""Runs of texts that one task works on at a time."""

import pyarrow as pa

from ledgerflow.llm import words


def test_runs_hold_few_texts_each_and_lose_none():
    texts = [None, "", *("word " * k for k in range(1, 1200))]
    runs = list(words.text_runs(pa.array(texts), rows=100, budget=50_000))
    assert [t for run in runs for t in run] == [t or "" for t in texts]
    assert max(map(len, runs)) <= 100
    assert all(len(run) == 1 or sum(map(len, run)) <= 50_000 for run in runs)


def test_no_texts_no_runs():
    assert list(words.text_runs(pa.array([], pa.string()))) == []
