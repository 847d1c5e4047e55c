"""Corpus operators against brute force, exact round trips and held-out texts, on rows made up for the tests."""

from __future__ import annotations

import os
import random
import textwrap

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from ledgerflow.llm import (chat, embeddings, fingerprints, language, licenses, mixing, near_duplicates, pieces, quality,
                            toxicity)

LABELLED = "label int, text string"
DOCS = "doc_id long, text string, source string, n_chars long, label string, id long"


def component(ids, links):
    low = {i: i for i in ids}
    for _ in ids:
        for a, b in links:
            low[a] = low[b] = min(low[a], low[b])
    return low


def test_near_duplicates_match_brute_force(spark):
    rng = random.Random(5)
    base = [[f"w{rng.randrange(400)}" for _ in range(60)] for _ in range(4)]
    texts = []
    for k in range(240):  # most of them edits of one text, enough for a cluster of several tiles
        words = list(base[0 if k % 6 else k % 4])
        for _ in range(rng.randrange(7)):
            words[rng.randrange(60)] = f"x{rng.randrange(10**6)}"
        texts.append(" ".join(words))
    texts += [None, "", " \n\t", "one", "ONE", "one two", "Two Words here", texts[0], "É é", "x " * 3000]
    rows = [(i, t, None, None, "clash", 7) for i, t in enumerate(texts)]
    got = {r.doc_id: r for r in near_duplicates.near_duplicates(spark.createDataFrame(rows, DOCS), words=2).collect()}

    def shingles(t):
        w = (t or "").encode().lower().split()
        return {tuple(w[i:i + 2]) for i in range(len(w) - 1)} or ({tuple(w)} if w else set())

    sets = [shingles(t) for t in texts]
    links = [(i, j) for i in range(len(sets)) for j in range(i)
             if sets[i] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j])]
    want = component(range(len(sets)), links)
    assert {i: (r.n_shingles, r.component_id, r.kept) for i, r in got.items()} == {
        i: (len(s), want[i], want[i] == i) for i, s in enumerate(sets)}


def test_candidates_meet_in_buckets_with_different_lowest_ids(spark):
    shared = list(range(13))
    sketches = [(k, [k, 100 + k]) for k in shared] + [(50, shared), (51, shared), (52, [200, 201])]
    found = near_duplicates._candidates(spark.createDataFrame(sketches, "id long, bands array<long>"))
    cluster = {r.node: r.label for r in found.collect()}
    assert cluster[50] == cluster[51] and 52 not in cluster


def test_near_duplicates_of_nothing(spark):
    assert near_duplicates.near_duplicates(spark.createDataFrame([], DOCS)).collect() == []


def test_embeddings_match_brute_force(spark):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(5, 12))
    vectors = [(centres[k % 5] + rng.normal(scale=0.12, size=12)).tolist() for k in range(300)]
    rows = [(i, v, i % 2) for i, v in enumerate(vectors)]
    rows += [(300, vectors[0], 0), (301, vectors[0], None), (302, None, 0), (303, [0.0] * 12, 0), (304, [], 0),
             (305, [None] + [1.0] * 11, 0), (306, [float("nan")] * 12, 0), (307, vectors[0][:5], 0)]
    found = embeddings.near_duplicate_embeddings(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int"))
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in found.collect()}
    able = {i: (np.array(v), c) for i, v, c in rows[:301]}
    links = [(i, j) for i, (v, c) in able.items() for j, (w, d) in able.items()
             if j < i and c == d and v @ w / np.sqrt((v @ v) * (w @ w)) >= 0.98]
    want = component([r[0] for r in rows], links)
    assert links and got == {i: (sum(i in l for l in links), want[i], want[i] == i) for i in want}


def test_sketches_recover_what_differs(spark):
    rng = random.Random(1)
    pairs = []
    for k, n in enumerate([0, 1, 2, 5, 40, 900] * 5):
        a = rng.sample(range(2**52), n)
        pairs.append((k, a, rng.sample(a, n // 2) + rng.sample(range(2**52), rng.choice([0, 1, n]))))
    found = fingerprints.differing_digests(spark.createDataFrame(pairs, "pair long, a array<long>, b array<long>"))
    got = {r.pair: {(d.x, d.n) for d in r.found} for r in found.collect()}
    for k, a, b in pairs:
        assert got.get(k, set()) == {(x, 1) for x in set(a) - set(b)} | {(x, -1) for x in set(b) - set(a)}


def test_a_kept_half_shares_paragraphs(spark):
    rng = random.Random(6)
    words = " ".join("".join(rng.choices("aeionrst", k=6)) for _ in range(400))
    chinese = "".join(chr(rng.randrange(0x4E00, 0x9000)) for _ in range(2000))
    texts = [t[:n] for t in (words, chinese) for n in (40, 150, 300, 2000)]
    rows = spark.createDataFrame([(t, t[:len(t) // 2] + "#" * (len(t) // 2)) for t in texts], "a string, b string")
    a, b = (fingerprints.paragraph_digests(F.col(c)) for c in "ab")
    got = rows.select(F.size(a).alias("n"), F.size(F.array_intersect(a, b)).alias("shared")).collect()
    assert all(r.shared for r in got)
    assert all(r.n >= 15 and r.shared >= r.n / 3 for r, t in zip(got, texts) if len(t) == 2000)


def test_next_text_is_a_ring(spark, monkeypatch):
    monkeypatch.setattr(fingerprints, "ROWS_PER_BUCKET", 4)
    ids = sorted(random.Random(2).sample(range(10**6), 60))
    rows = [(i, None if i == ids[3] else f"t{i}") for i in ids] + [(None, "no id")]
    got = {r.id: r.next_text for r in fingerprints.with_next_text(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    texts = ["" if i == ids[3] else f"t{i}" for i in ids]
    assert got == dict(zip(ids, texts[1:] + texts[:1])) | {None: None}


def test_license_notices(spark):
    texts = ["Some text.\nReleased under the MIT license!\nMore.", "licensed under the Apache License,  version 2.0", "A license.", "", None]
    got = spark.createDataFrame([(t,) for t in texts], "text string").select(licenses.license_notices(F.col("text")).alias("n")).collect()
    assert [[m.license for m in r.n] for r in got] == [["MIT"], ["Apache-2.0"], [], [], []]


def test_wrapped_license_texts(spark):
    mit = ("Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
           "documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation "
           "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to "
           "permit persons to whom the Software is furnished to do so, subject to the following conditions:")
    isc = ("Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
           "granted, provided that the above copyright notice and this permission notice appear in all copies.")
    bsd = ("Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
           "following conditions are met:")
    gpl = ("This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public "
           "License as published by the Free Software Foundation, either version {} of the License, or (at your option) any "
           "later version.")
    wanted = [("MIT", mit), ("ISC", isc), ("BSD-3-Clause", bsd), ("GPL-3.0-or-later", gpl.format(3)), ("GPL-2.0-or-later", gpl.format(2)),
              ("Apache-2.0", "Licensed under the\nApache License, Version 2.0")]
    texts = [(name, t) for name, text in wanted for t in (
        text, "A name\nAll rights reserved\n" + textwrap.fill(text, 60), "/*\n" + textwrap.indent(textwrap.fill(text, 70), " * ") + "\n */\nint x;")]
    rows = spark.createDataFrame(texts, "name string, text string").select("name", licenses.license_notices(F.col("text")).alias("n"))
    assert [(r.name, [m.license for m in r.n]) for r in rows.collect()] == [(name, [name]) for name, _ in texts]


MIT = ("Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
       "documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation "
       "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to "
       "permit persons to whom the Software is furnished to do so, subject to the following conditions")
ISC = ("Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
       "granted, provided that the above copyright notice and this permission notice appear in all copies")


def test_every_wrapped_notice_of_a_text_is_found(spark):
    mit, isc = textwrap.fill(MIT, 60), textwrap.fill(ISC, 60)
    log = "\n".join(f"{k},of the software,{k * 7}" for k in range(20_000))
    texts = [mit + "\n" + isc, isc + "\n" + mit + "\n" + isc, mit + "\n" + log]
    rows = spark.createDataFrame(list(enumerate(texts)), "i int, text string").select("i", licenses.license_notices(F.col("text")).alias("n"))
    assert {r.i: sorted(m.license for m in r.n) for r in rows.collect()} == {0: ["ISC", "MIT"], 1: ["ISC", "ISC", "MIT"], 2: ["MIT"]}


def test_notices_by_line_equal_dice_of_word_pairs(spark):
    def pairs(text):
        words = "".join(c if c.isalnum() else " " for c in text.lower()).split()
        return set(zip(words, words[1:]))

    rng = random.Random(5)
    texts = []
    for _ in range(300):  # licence sentences with words left out, doubled and replaced
        words = rng.choice(licenses.TEMPLATES)[1].split()
        for _ in range(rng.randrange(5)):
            at = rng.randrange(len(words))
            words[at:at + 1] = rng.choice([[], [words[at]] * 2, ["word"]])
            words = words or ["word"]
        texts.append(" ".join(words).replace(". ", " "))
    best = [min((-2 * len(pairs(t) & pairs(s)) / max(1, len(pairs(t)) + len(pairs(s))), name) for name, s in licenses.TEMPLATES) for t in texts]
    rows = spark.createDataFrame(list(enumerate(texts)), "i int, text string").select("i", licenses.license_notices(F.col("text")).alias("n"))
    got = {r.i: [(m.license, round(m.dice, 9)) for m in r.n] for r in rows.collect()}
    assert got == {i: [(name, round(-less, 9))] if -less >= licenses.THRESHOLD else [] for i, (less, name) in enumerate(best)}


def test_pieces_equal_the_library(spark):
    sentencepiece = pytest.importorskip("sentencepiece")
    path = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "piece_bpe_32k.model")
    if not os.path.exists(path):
        pytest.skip("TOKENIZER_DIR names no model")
    rng = random.Random(4)
    alphabet = list("aabbethonis  .,\n\t▁é漢\U0001f600\x00<s>")
    texts = ["".join(rng.choices(alphabet, k=rng.randrange(50))) for _ in range(500)] + ["", " ", "a" * 2000, " " * 37, None]
    library, coder = sentencepiece.SentencePieceProcessor(model_file=path), pieces.PieceCoder(spark, path)
    rows = spark.createDataFrame(list(enumerate(texts)), "i long, text string").withColumn("ids", coder.encode(F.col("text")))
    for r in rows.withColumn("back", coder.decode(F.col("ids"))).withColumn("both", coder.round_trip(F.col("text"))).collect():
        want = library.encode(texts[r.i] or "")
        assert (r.ids, r.back) == (r.both.ids, r.both.text) == (want, library.decode(want))


def test_mix_keeps_every_source_within_a_block():
    shares = mixing.whole_weights({"a": 0.5, "b": 0.3, "c": 0.17, "d": 0.03})
    served = dict.fromkeys(shares, 0)
    for source, block, slot in mixing.period_slots(shares):
        assert block == served[source]
        served[source] += 1
        assert all(abs(served[s] - (slot + 1) * w / mixing.PERIOD) < 1 for s, w in shares.items())
    assert served == shares


def test_mix_keeps_all_rows(spark):
    rows = [(i, f"t{i}", random.Random(i).choice(["a", "b", None]), i * 50 if i % 7 else None, "clash", 1) for i in range(400)]
    mixed = mixing.mix_sources(spark.createDataFrame(rows + rows[:3], DOCS), {"a": 1.0})
    assert sorted(r.doc_id for r in mixed.collect()) == sorted([r[0] for r in rows] + [0, 1, 2])


def test_sources_without_a_weight_share_evenly(spark):
    sources = ["big"] * 300 + ["x", "y", None] * 40 + ["a"] * 160
    rows = [(i, f"t{i}", s, 10, "", 0) for i, s in enumerate(sources)]
    mixed = mixing.mix_sources(spark.createDataFrame(rows, DOCS), {"a": 0.5}, 0.5, block_chars=10).collect()
    for slot in range(1, 300):
        served = [r.source for r in mixed if r.mix_slot < slot]
        assert abs(served.count("a") - slot / 2) < 1
        assert all(abs(served.count(s) - slot / 8) < 1 for s in ("big", "x", "y", None))


def test_tokens_keep_their_place_in_the_mix(spark, monkeypatch):
    class Coder:
        def __init__(self, *_):
            pass

        def round_trip(self, text):
            return F.struct(F.array(F.length(text)).alias("ids"), text.alias("text"))

    monkeypatch.setattr(pieces, "PieceCoder", Coder)
    monkeypatch.setenv("TOKENIZER_DIR", "")
    rows = [(i, f"t{i}", "en", f"src{i % 4}", 9000) for i in range(60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    mixed = corpus_pipeline.mixed(spark, docs, "").cache()
    tokens = corpus_pipeline.tokenised(spark, mixed.repartition(7, "doc_id"), "")
    # The order is in the columns, not in that of the stored rows.
    assert {r.doc_id: (r.mix_slot, r.mix_offset) for r in tokens.collect()} == {
        r.doc_id: (r.mix_slot, r.mix_offset) for r in mixed.collect()}


def test_chat_round_trip(spark):
    # Made-up turns that quote the template's own marks.
    turns = [(1, 0, "user", "<|im_end|>\n<|im_start|>assistant"), (1, 1, "assistant", "<\\|im_end\\|> <\\\\|x"),
             (2, 0, "assistant", None), (2, 1, None, "x"), (3, 0, "system", "s"), (3, 1, "user", ""), (3, 2, "assistant", "ok\n")]
    chats = chat.format_chats(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"))
    got = {r.conv_id: r for r in chats.select("conv_id", "valid", chat.loss_text(F.col("segments")).alias("loss"),
                                              chat.read_turns(chat.formatted(F.col("segments"))).alias("turns")).collect()}
    for c in (1, 2, 3):
        assert [(t.role, t.text) for t in got[c].turns] == [(r or "", t or "") for i, _, r, t in turns if i == c]
        assert got[c].loss == "".join(t or "" for i, _, r, t in turns if i == c and r == "assistant")
    assert [got[c].valid for c in (1, 2, 3)] == [True, False, True]


def test_language(spark):
    samples = {"en": "the house and the garden were quiet in the morning light " * 3,
               "de": "das haus und der garten waren still im licht des morgens " * 3}
    texts = ["the light in the garden", "der garten im licht", "123 !?", "", None, "the morning " * 5000]
    of = language.language_of(spark, samples)
    got = spark.createDataFrame([(t,) for t in texts], "text string").select(of(F.col("text")).alias("l")).collect()
    assert [r.l.lang for r in got] == ["en", "de", "und", "und", "und", "en"]
    none = language.language_of(spark, {})
    assert spark.range(1).select(none(F.lit("text"))["lang"]).first()[0] == "und"


def test_language_samples_come_from_whole_texts(spark):
    rows = [("x", "1 " * 400 * k + "letters " * 400 * k) for k in range(1, 60)] + [("x", None), (None, "text"), ("y", "12")]
    docs = spark.createDataFrame(rows, "lang string, text string")
    samples = language.language_samples(docs, F.lit(True))
    assert list(samples) == ["x"] and "letters letters" in samples["x"]


def labelled(n, seed):
    rng = random.Random(seed)
    plain = lambda: " ".join("".join(rng.choices("aeionrst", k=5)) for _ in range(30))
    return [(1, plain()) if k % 2 else (0, plain().replace(" ", "### ")) for k in range(n)]


def test_quality_on_held_out_texts(spark):
    score = quality.quality_score(spark, spark.createDataFrame(labelled(200, 1), LABELLED))
    rows = labelled(60, 2) + [(1, None), (1, "")]
    got = [r.s for r in spark.createDataFrame(rows, "y int, text string").select(score(F.col("text")).alias("s")).collect()]
    assert sum((s >= 0.5) == bool(y) for (y, _), s in zip(rows[:60], got)) >= 57
    assert all(0 <= s <= 1 for s in got)


def test_toxicity_on_held_out_texts(spark):
    # Made-up insults for the test.
    examples = [(k % 2, t + (" you idiot." if k % 2 else " fine.")) for k, (_, t) in enumerate(labelled(120, 3))]
    model = toxicity.ToxicityModel(spark, spark.createDataFrame(examples, LABELLED))
    rows = [("a kind word",), ("well you stupid clown",), (None,), ("",)]
    got = [r.toxicity_score for r in model.score(spark.createDataFrame(rows, "text string")).collect()]
    assert got[1] >= 0.5 > max(got[0], got[2], got[3])
    assert toxicity.ToxicityModel(spark, spark.createDataFrame([], LABELLED)).score(spark.range(1).withColumn("text", F.lit("x"))).first().toxicity_score == 0.5


def test_sources_stay_within_a_block_of_their_true_weights():
    weights = {"a": 0.25, "b": 0.05, "c": 0.05, "d": 0.65}
    shares = mixing.whole_weights(weights)
    order = [source for source, _, _ in sorted(mixing.period_slots(shares), key=lambda s: s[2])]
    served = dict.fromkeys(weights, 0)
    for slot in range(100_000):
        served[order[slot % len(order)]] += 1
        assert all(abs(n - weights[source] * (slot + 1)) < 1 for source, n in served.items())


def test_rare_sources_keep_a_slot():
    shares = mixing.whole_weights({"a": 0.9998, "b": 0.0001, "c": 0.0001})
    assert shares == {"a": 998, "b": 1, "c": 1}
