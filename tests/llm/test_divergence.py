"""Source divergence against sums over all terms in plain Python, on rows made up for the test."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from ledgerflow.llm import divergence

DOCS = "text string, lang string, source string, term string, n long, value int"


def excess(p, q):
    return (p - q) ** 2 // q


def expected(docs, min_documents, top):
    """Every source against every other, term by term."""
    docs = [(re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")), lang or "", source or "")
            for text, lang, source in docs]
    rows = []
    for lang in {d[1] for d in docs}:
        held = Counter(t for words, of, _ in docs if of == lang for t in set(words))
        kept = [t for t, n in held.items() if n >= min_documents]

        def shares(words):
            counts = Counter(words)
            size = sum(counts[t] for t in kept)
            return {t: 1 + 10**9 * (counts[t] + 1) // (size + len(kept)) for t in kept}

        whole = shares(t for words, of, _ in docs if of == lang for t in words)
        words_of = {source: [t for words, of, s in docs if (of, s) == (lang, source) for t in words]
                    for source in {d[2] for d in docs if d[1] == lang}}
        share_of = {source: shares(words) for source, words in words_of.items()}
        for source, own in share_of.items():
            pairs = [(sum(excess(own[t], p[t]) for t in kept), other) for other, p in share_of.items() if other != source]
            terms = [(excess(own[t], whole[t]), t) for t in kept if t in words_of[source] and own[t] > whole[t]]
            for part, found in (("pair", pairs), ("term", terms)):
                found.sort(key=lambda f: (-f[0], f[1].encode()))
                rows += [(lang, source, part, item, value, rank) for rank, (value, item) in enumerate(found, 1)
                         if part == "pair" or rank <= top]
    return sorted(rows)


def made_up_docs():
    rng = random.Random(4)
    words = [f"w{chr(97 + k % 26)}{'xyz'[k % 3]}" for k in range(60)] + ["Él", "über", "ß", "日本"]
    docs = [(" 7, ".join(rng.choices(words, range(len(words), 0, -1), k=rng.randrange(30))), rng.choice(["en", "de"]),
             rng.choice(["hot"] * 6 + [f"s{k}" for k in range(6)])) for _ in range(150)]
    docs += [(None, None, None), ("", "en", "silent"), ("rare words", "fr", "a"), ("others", "fr", "b"), docs[0], docs[0]]
    return docs


@pytest.mark.parametrize("held", [10**6, 5])
def test_divergence_matches_sums_over_all_terms(spark, monkeypatch, held):
    monkeypatch.setattr(divergence, "HELD_TERMS", held)
    monkeypatch.setattr(divergence, "HELD_CELLS", held)
    docs = made_up_docs()
    rows = spark.createDataFrame([(*d, "clash", 1, 2) for d in docs], DOCS).repartition(5)
    got = divergence.source_divergence(rows, top_terms=9).collect()
    assert sorted(tuple(r) for r in got) == expected(docs, 3, 9)


def test_divergence_of_nothing(spark):
    assert divergence.source_divergence(spark.createDataFrame([], DOCS)).collect() == []
