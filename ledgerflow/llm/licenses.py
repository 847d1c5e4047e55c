"""Licence notices in texts, found by Dice similarity to templates.

A text is cut into passages at line and sentence ends.  Each passage is
normalised to lower-case words and compared with licence templates by the Dice
coefficient of their sets of adjacent word pairs, 2 |A & B| / (|A| + |B|).  A
threshold t bounds how far the two set sizes can differ, so most passages are
out by length alone and the others meet only the templates of fitting size.

Notices are often wrapped, so runs of successive lines of one sentence are
passages too, where the sentence holds enough of a template's word pairs.  A run
starts at a line with such a pair and has no more words than fit a template, so
the work for a line is bounded.  Of runs that overlap the best fitting counts,
unless one of its lines states the same licence.

All of it is a projection: rows are neither shuffled nor grouped, and texts of
any length are scanned whole.  NULL and empty texts have no notices.  A passage
of one word has no word pair and matches nothing.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerflow.llm.expressions import let

THRESHOLD = 0.75

# Sentences by which works state their licence, with SPDX identifiers.
TEMPLATES = [
    *[(name, f"This {work} is free software: you can redistribute it and/or modify it under the terms of the GNU {kind} "
             f"Public License as published by the Free Software Foundation, either version {version} of the License, or "
             "(at your option) any later version")
      for name, work, kind, version in [
          ("GPL-2.0-or-later", "program", "General", "2"), ("GPL-3.0-or-later", "program", "General", "3"),
          ("LGPL-2.1-or-later", "library", "Lesser General", "2.1"), ("LGPL-3.0-or-later", "library", "Lesser General", "3"),
          ("AGPL-3.0-or-later", "program", "Affero General", "3")]],
    ("GPL-2.0-only", "This program is free software; you can redistribute it and/or modify it under the terms of the GNU "
                     "General Public License version 2 as published by the Free Software Foundation"),
    ("MIT", "Released under the MIT License"),
    ("MIT", "Licensed under the MIT License"),
    ("MIT", "This project is licensed under the terms of the MIT license"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files (the \"Software\"), to deal in the Software without restriction"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files (the \"Software\"), to deal in the Software without restriction, including "
            "without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell "
            "copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the "
            "following conditions"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("Apache-2.0", "This project is licensed under the Apache License 2.0"),
    ("Apache-2.0", "You may not use this file except in compliance with the License"),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3"),
    ("GPL-3.0", "Licensed under the GNU General Public License v3.0"),
    ("LGPL-3.0", "This work is licensed under the GNU Lesser General Public License, version 3"),
    ("AGPL-3.0", "This work is licensed under the GNU Affero General Public License, version 3"),
    ("BSD-2-Clause", "Licensed under the BSD 2-Clause License"),
    ("BSD-3-Clause", "Licensed under the BSD 3-Clause License"),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted "
                     "provided that the following conditions are met"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
            "hereby granted"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
            "hereby granted, provided that the above copyright notice and this permission notice appear in all copies"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("Unlicense", "This is free and unencumbered software released into the public domain"),
    ("CC0-1.0", "Licensed under CC0 1.0"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0"),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License"),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0"),
    ("CC-BY-NC-SA-4.0", "Licensed under CC BY-NC-SA 4.0"),
    ("CC-BY-ND-4.0", "Licensed under CC BY-ND 4.0"),
]


def word_pairs(passage: Column) -> Column:
    """Distinct adjacent word pairs of a passage."""
    words = F.split(F.trim(F.regexp_replace(F.lower(passage), r"[^\p{L}\p{N}]+", " ")), " ")
    return let(words, lambda w: F.array_distinct(F.zip_with(
        F.slice(w, 1, F.size(w) - 1), F.slice(w, 2, F.size(w)), lambda a, b: F.concat(a, F.lit(" "), b))))


def _pairs_of(sentence: str) -> list[str]:
    words = "".join(c if c.isalnum() else " " for c in sentence.lower()).split()
    return list(dict.fromkeys(f"{a} {b}" for a, b in zip(words, words[1:])))


def license_notices(text: Column, threshold: float = THRESHOLD, templates=tuple(TEMPLATES)) -> Column:
    """``array<struct<license, dice, passage>>``: the best template of every passage at or over ``threshold``.

    Of templates that fit a passage equally well the first by name counts.
    """
    known = [(name, _pairs_of(sentence)) for name, sentence in templates]
    sizes = [len(pairs) for _, pairs in known]
    # 2 min(a, b) / (a + b) >= t  <=>  t / (2 - t) <= a / b <= (2 - t) / t
    slack = threshold / (2 - threshold)
    least, most = slack * min(sizes), max(sizes) / slack
    by_size = F.array(*[F.struct(F.lit(name).alias("license"), F.array(*map(F.lit, pairs)).alias("pairs"))
                        for name, pairs in known])
    every_pair = F.array(*[F.lit(p) for p in sorted({p for _, pairs in known for p in pairs})])
    passages = F.filter(F.split(F.coalesce(text, F.lit("")), r"\n+|(?<=[.!?])\s+"),
                        # A pair needs at least three characters.
                        lambda p: F.length(p) >= F.lit(int(2 * least)))

    def compared(p: Column) -> Column:
        size = F.size(p["pairs"])
        fitting = F.filter(by_size, lambda t: (F.size(t["pairs"]) >= size * slack) & (F.size(t["pairs"]) <= size / slack))
        scored = F.transform(fitting, lambda t: F.struct(
            (-2.0 * F.size(F.array_intersect(t["pairs"], p["pairs"])) / (F.size(t["pairs"]) + size)).alias("less"),
            t["license"].alias("license")))
        return let(F.array_min(scored), lambda best: F.struct(
            best["license"].alias("license"), (-best["less"]).alias("dice"), p["passage"].alias("passage")))

    paired = F.transform(passages, lambda p: F.struct(p.alias("passage"), word_pairs(p).alias("pairs")))
    candidates = F.filter(paired, lambda p: F.size(p["pairs"]).between(least, most) & F.arrays_overlap(p["pairs"], every_pair))
    found = F.filter(F.transform(candidates, compared), lambda m: m["dice"] >= threshold)

    def holds_template(sentence: Column) -> Column:
        # Dice >= t in any part of the sentence takes t / (2 - t) of the template's pairs.
        return let(F.array_intersect(word_pairs(sentence), every_pair), lambda held: F.exists(
            by_size, lambda t: F.size(F.array_intersect(t["pairs"], held)) >= F.size(t["pairs"]) * slack))

    longest = int(most) + 1  # words of a run without repeated word pairs

    def runs_from(lines: Column, sizes: Column, i: Column) -> Column:
        """Matches among the runs of two or more lines that start at line ``i``."""
        start = F.struct(F.lit(0).alias("words"), F.lit(0).alias("lines"))
        held = F.aggregate(F.slice(sizes, i, F.lit(longest)), start, lambda sofar, n: F.struct(
            (sofar["words"] + n).alias("words"), (sofar["lines"] + (sofar["words"] + n <= longest).cast("int")).alias("lines")))["lines"]
        # Nothing to try where even the longest run lacks a template's pairs.
        more = let(held, lambda n: F.when(holds_template(F.array_join(F.slice(lines, i, n), " ")), n - 1).otherwise(0))
        ends = F.slice(F.sequence(F.lit(2), F.lit(longest)), F.lit(1), F.greatest(more, F.lit(0)))
        runs = F.transform(ends, lambda n: let(F.array_join(F.slice(lines, i, n), "\n"), lambda p: F.struct(
            p.alias("passage"), word_pairs(p).alias("pairs"), (i + n).alias("end"))))
        matches = F.transform(F.filter(runs, lambda p: F.size(p["pairs"]).between(least, most)), lambda p: let(
            compared(p), lambda m: F.struct((-m["dice"]).alias("less"), F.length(p["passage"]).alias("length"),
                                            i.alias("start"), p["end"].alias("end"), m.alias("match"))))
        return F.filter(matches, lambda m: m["less"] <= -threshold)

    def apart(matches: Column) -> Column:
        """The best match, the best of those that don't overlap it, and so on."""
        none = F.filter(matches, lambda m: F.lit(False))
        return F.aggregate(F.array_sort(matches), none, lambda kept, m: F.when(
            F.exists(kept, lambda k: (k["start"] < m["end"]) & (m["start"] < k["end"])), kept).otherwise(F.concat(kept, F.array(m))))

    def wrapped_notices(sentence: Column) -> Column:
        def over(lines: Column) -> Column:
            starts = F.filter(F.sequence(F.lit(1), F.size(lines) - 1), lambda i: F.arrays_overlap(
                word_pairs(F.concat_ws(" ", F.get(lines, i - 1), F.get(lines, i))), every_pair))
            sizes = F.transform(lines, lambda line: F.size(F.split(F.trim(F.regexp_replace(line, r"[^\p{L}\p{N}]+", " ")), " ")))
            return let(sizes, lambda n: F.transform(apart(F.flatten(F.transform(starts, lambda i: runs_from(lines, n, i)))),
                                                    lambda m: m["match"]))
        return let(F.split(sentence, r"\n"), over)

    # Lines without letters or digits part paragraphs.
    sentences = F.split(F.coalesce(text, F.lit("")), r"(?<=[.!?])\s+|\n[^\p{L}\p{N}\n]*(?:\n|$)|^[^\p{L}\p{N}]+")
    wrapped = F.filter(sentences, lambda s: F.contains(s, F.lit("\n")) & (F.length(s) >= F.lit(int(2 * least))))
    over_lines = F.flatten(F.transform(F.filter(wrapped, holds_template), wrapped_notices))
    return let(found, lambda by_line: F.concat(by_line, F.filter(over_lines, lambda m: ~F.exists(
        by_line, lambda l: (l["license"] == m["license"]) & F.contains(m["passage"], l["passage"])))))
