"""Benchmark passages, personal data, licences, quality and language on small made-up texts."""

from __future__ import annotations

import os
import random
import re
import tracemalloc
from collections import Counter

import numpy as np
import pytest

from feedlake.llm import decontamination, language, licenses, personal_data, quality
from feedlake.llm.fm_index import FMIndex


def test_index_finds_every_occurrence():
    chance = np.random.default_rng(3)
    for _ in range(60):
        text = np.append(chance.integers(0, 4, chance.integers(1, 80)), 0)
        phrases = np.unique(chance.integers(1, 5, (6, chance.integers(1, 5))), axis=0)
        found = sorted(zip(*(part.tolist() for part in FMIndex(text).locate(phrases))))
        width = phrases.shape[1]
        assert found == [(i, at) for i, p in enumerate(phrases) for at in range(len(text) - width + 1) if (text[at : at + width] == p).all()]


def test_benchmark_spans_and_cleaning(spark, monkeypatch):
    item = "Alpha beta, gamma delta epsilon zeta eta theta iota kappa lambda mu."
    items = spark.createDataFrame([("a", item), ("b", "über-Uns 7"), (None, "only words without an id"), ("d", None), ("e", "...")], "item_id string, text string")
    docs = [
        (1, f"before {item.upper()} after"),
        (2, "alpha beta gamma delta epsilon zeta eta theta iota"),
        (3, "see über uns 7 times; only words without an id"),
        (4, None),
        (5, ""),
    ]
    table = spark.createDataFrame([(i, t, 0, "x") for i, t in docs], "doc_id long, text string, n_chars long, items string")
    for most in (20_000, 1):  # one block of items, and one for each item
        monkeypatch.setattr(decontamination, "BLOCK_ITEMS", most)
        rows = {r.doc_id: r for r in decontamination.benchmark_spans(table, items).collect()}
        assert {i: ([tuple(s) for s in r.spans], r.items) for i, r in rows.items()} == {
            1: ([(1, 13)], ["a"]), 2: ([], []), 3: ([(1, 4), (5, 10)], ["b"]), 4: ([], []), 5: ([], [])
        }
        clean = {r.doc_id: r for r in decontamination.decontaminate(table, items).collect()}
        assert clean[1].text == "before . after" and clean[2].text == docs[1][1] and clean[4].text is None
        assert clean[1].n_chars == len(clean[1].text) and clean[1].items == "x"
    assert decontamination.benchmark_spans(table, items.limit(0)).where("size(spans) > 0").count() == 0


def test_blocks_of_items_make_no_difference(spark, monkeypatch):
    words = [f"w{i}" for i in range(30)]
    items = [("a", " ".join(words[:16])), ("b", " ".join(words[8:24])), ("c", "w7 w26"), ("d", "w25 w26 w27")]
    benchmark = spark.createDataFrame(items, "item_id string, text string").coalesce(1)
    docs = [(1, " ".join(words)), (1, "other text"), (None, " ".join(words[:16])), (None, "w7 w26")]  # ids repeat and are missing
    table = spark.createDataFrame([(i, t, "x") for i, t in docs], "doc_id long, text string, found string")
    for most in (20_000, 1):
        monkeypatch.setattr(decontamination, "BLOCK_ITEMS", most)
        spans = [(r.doc_id, [tuple(s) for s in r.spans], r["items"]) for r in decontamination.benchmark_spans(table, benchmark).collect()]
        assert sorted(spans, key=str) == sorted([(1, [(0, 24), (25, 28)], ["a", "b", "d"]), (1, [], []), (None, [(0, 16)], ["a"]), (None, [(0, 2)], ["c"])], key=str)
        clean = decontamination.decontaminate(table, benchmark).collect()
        assert sorted((r.text.split(), r.found) for r in clean) == [([], "x"), ([], "x"), (["other", "text"], "x"), (["w24", "w28", "w29"], "x")]


# Invented addresses and numbers.
PRIVATE = "Ask jo.doe@mail.example.org or +1 (212) 555-0188, host 10.0.0.7; card 4111 1111 1111 1111. v1.2.3.999"


def test_personal_data(spark):
    base = personal_data.pattern_spans(PRIVATE)
    assert [(k, PRIVATE[a:b]) for k, a, b in base] == [
        ("email", "jo.doe@mail.example.org"), ("ip", "10.0.0.7"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (212) 555-0188")
    ]
    secret = 'key = "9f86d081884c7d659a2feaa0c55ad015a3bf4f1b" and 1234567890123456 in 2024'
    table = spark.createDataFrame([(1, PRIVATE, 0), (2, secret, 0), (3, None, 0), (4, "", 0), (5, "plain 12 text", 0)], "doc_id long, text string, n_chars int")
    text = {r.doc_id: r.text for r in personal_data.mask_personal_data(table).collect()}
    assert text == {
        1: "Ask <email> or <phone>, host <ip>; card <card>. v1.2.3.999", 2: 'key = "<secret>" and <account> in 2024', 3: None, 4: "", 5: "plain 12 text"
    }


# Invented numbers and keys, none made by the generator that the weights are fitted to.
MARKED = [
    ("call 555-123-4567 today", [("phone", "555-123-4567")]),
    ("Her number is 078-05-1120.", [("account", "078-05-1120")]),
    ("token=a1b2c3d4e5f6a7b8c9d0", [("secret", "a1b2c3d4e5f6a7b8c9d0")]),
    ("account 4000 1234 5678 9010 ok", [("account", "4000 1234 5678 9010")]),
    ("ISBN 978-3-16-148410-0 or 9783161484100", []),
    ("pi is 3.14159265358979 and e 2.718281828459045", []),
    ("commit 9f86d081884c7d659a2feaa0c55ad015a3bf4f1b fixed part XK220-4410-a1b2", []),
    ("in 2024-05-17 at 10:45, 3 of 15 took 12.5 km", []),
]


@pytest.mark.parametrize("text, spans", MARKED)
def test_learned_spans(text, spans):
    found = personal_data.personal_spans(text, personal_data.fitted_weights())[1]
    assert [(kind, text[start:end]) for kind, start, end in found] == spans


def _every_cut(spans, n, start=0):
    """Scores and entities of every way to cut the tokens from ``start`` on."""
    if start == n:
        yield 0.0, []
        return
    for score, found in _every_cut(spans, n, start + 1):
        yield score, found
    for (i, j), kinds in spans.items():
        if i == start:
            for score, found in _every_cut(spans, n, j):
                yield score + max(kinds), [(i, j, kinds.index(max(kinds))), *found]


def test_best_cut_beats_every_other(monkeypatch):
    chance = random.Random(2)
    for block in (1, 3, 2048):
        monkeypatch.setattr(personal_data, "BLOCK", block)
        for _ in range(15):
            text = "".join(chance.choices("1a .+", k=9))
            weights = np.array([[chance.gauss(0, 1) for _ in personal_data.KINDS] for _ in range(personal_data.FEATURES)])
            borders = personal_data.token_borders(text, 0, len(text))
            spans, features = personal_data.candidates(text, borders, 0, len(borders) - 1)
            scores = dict(zip(spans, (features @ weights).tolist()))
            best = max(_every_cut(scores, len(borders) - 1), key=lambda cut: cut[0])[1]
            assert personal_data.best_cut(text, borders, weights) == best


def test_a_table_of_numbers_needs_little_memory():
    text = " ".join(f"{n} {n * 7 % 1000}.5" for n in range(8000))
    weights = personal_data.fitted_weights()
    tracemalloc.start()
    personal_data.personal_spans(text, weights)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 30_000_000


def test_patterns_equal_plain_expressions():
    chance = random.Random(4)
    email, phone = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"), re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
    for _ in range(2000):
        text = "".join(chance.choices("ab1.@+- (9é", k=40))
        found = personal_data.pattern_spans(text)
        assert [s[1:] for s in found if s[0] == "email"] == [m.span() for m in email.finditer(text)]
        assert [s[1:] for s in found if s[0] == "phone"] == [m.span() for m in phone.finditer(text) if 9 <= sum(map(str.isdigit, m[0])) <= 15]


def test_licences(spark):
    basis = (
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in\ncompliance with the License. "
        "You may obtain a copy of the License at\n\n http://www.apache.org/licenses/LICENSE-2.0\n\nUnless required by applicable law or agreed to in "
        "writing, software\ndistributed under the License is distributed on an \"AS IS\" BASIS, WITHOUT\nWARRANTIES OR CONDITIONS OF ANY KIND, either express or implied."
    )
    docs = [(1, "Some text\nReleased under the MIT License.\nMore."), (2, basis), (3, "No licence. All rights reserved."), (4, None), (5, ""), (6, "the mit license is fine")]
    table = spark.createDataFrame([(i, t, "x") for i, t in docs], "doc_id long, text string, licenses string")
    found = {r.doc_id: r.licenses for r in licenses.scan_licenses(table).collect()}
    assert found == {1: ["MIT"], 2: ["Apache-2.0"], 3: ["All rights reserved"], 4: [], 5: [], 6: []}


#: Usual headers of licences, below a made-up copyright line.
HEADERS = {
    "MIT": """Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR
IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY,
FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT""",
    "Apache-2.0": """Licensed under the Apache License, Version 2.0 (the "License");
you may not use this file except in compliance with the License.
You may obtain a copy of the License at

    http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software
distributed under the License is distributed on an "AS IS" BASIS,
WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.
See the License""",
    "GPL-3.0": """This program is free software: you can redistribute it and/or modify
it under the terms of the GNU General Public License as published by
the Free Software Foundation, either version 3 of the License, or
(at your option) any later version.

This program is distributed in the hope that it will be useful,
but WITHOUT ANY WARRANTY; without even the implied warranty of
MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.  See the""",
    "BSD": """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:
1. Redistributions of source code must retain the above copyright notice, this
   list of conditions and the following disclaimer.""",
    "ISC": """Permission to use, copy, modify, and/or distribute this software for any
purpose with or without fee is hereby granted, provided that the above
copyright notice and this permission notice appear in all copies.

THE SOFTWARE IS PROVIDED""",
    "MPL-2.0": """This Source Code Form is subject to the terms of the Mozilla Public
License, v. 2.0. If a copy of the MPL was not distributed with this
file, You can obtain one at https://mozilla.org/MPL/2.0/.""",
}
HEADERS["GPL-2.0"] = HEADERS["GPL-3.0"].replace("version 3", "version 2").replace("software:", "software;")


def test_licence_headers_below_a_copyright_line(spark):
    docs = []
    for name, header in HEADERS.items():
        for above in ("Copyright (c) 2020 Jane Doe\n\n", "A title\n\nCopyright 2020 J. Doe\n", ""):
            text = above + header
            docs += [(name, text), (name, "/*\n" + "".join(f" * {line}".rstrip() + "\n" for line in text.split("\n")) + " */")]
    table = spark.createDataFrame([(i, t) for i, (_, t) in enumerate(docs)], "doc_id long, text string")
    found = {r.doc_id: r.licenses for r in licenses.scan_licenses(table).collect()}
    assert found == {i: [name] for i, (name, _) in enumerate(docs)}


def test_quality_learns_what_the_labels_mark(spark):
    chance = random.Random(8)
    words = lambda k: chance.choices(["river", "stone", "light", "under", "morning", "walked", "slowly"], k=k)
    docs = [(i, " ".join(words(60)) if i % 3 else "!! ".join(words(60)).upper()) for i in range(300)] + [(900, None), (901, "")]
    table = spark.createDataFrame([(i, t, 0.0) for i, t in docs], "doc_id long, text string, words double")
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(200)], "doc_id long, label int")
    scores = {r.doc_id: r for r in quality.quality_scores(table, quality.learn(table, labels)).collect()}
    assert len(scores) == 302 and all(0 <= r.score <= 1 for r in scores.values())
    assert sum(scores[i].predicted == int(i % 3 > 0) for i in range(200, 300)) >= 97
    assert quality.learn(table, labels.limit(0)).weights == {}


@pytest.fixture(scope="module")
def pieces():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_language(spark, pieces):
    chance = random.Random(9)
    parts = {"xa": ["ren", "tol", "mik", "sha"], "xb": ["ouv", "eli", "gna", "ré"]}
    text = lambda lang, k: " ".join("".join(chance.choices(parts[lang], k=3)) for _ in range(k))
    docs = [(i, text("xa" if i % 2 else "xb", 30), "xa" if i % 2 else "xb") for i in range(80)]
    odd = [(100, None, "xa"), (101, "", None), (102, "12 -- 7 ½ ² Ⅷ", None), (103, "Привет", None), (104, text("xa", 5).upper() + "!!", None)]
    table = spark.createDataFrame(docs + odd, "doc_id long, text string, lang string")
    found = {r.doc_id: r for r in language.identify(table, language.learn(table.where("doc_id < 60 or doc_id >= 100"), pieces)).collect()}
    assert all(found[i].lang_pred == lang for i, _, lang in docs) and found[104].lang_pred == "xa"
    assert [found[i].lang_pred for i in (100, 101, 102)] == ["und"] * 3 and found[103].lang_pred != "und"
    unlabelled = language.identify(table, language.learn(table.limit(0), pieces)).collect()
    assert {r.lang_pred for r in unlabelled} == {"und"}


def test_unlike_texts_go_and_others_keep_their_columns(spark, pieces):
    chance = random.Random(9)
    text = lambda: " ".join("".join(chance.choices(["ren", "tol", "mik", "sha"], k=3)) for _ in range(40))
    taught = [(i, text(), "xa", "mine") for i in range(40)]
    odd = [(50, None, "xa", None), (51, "12 - 7 ½", None, "x"), (52, "", None, "x"), (53, "Привет, как у вас дела сегодня?", None, None), (54, "qvz wyb pgg juqh wyyd cvf kpqx", None, "x")]
    table = spark.createDataFrame(taught + odd + taught[:1], "doc_id long, text string, lang string, lang_pred string")
    kept = language.keep_familiar(table, language.learn(table.where("doc_id < 50"), pieces))
    assert sorted(map(tuple, kept.collect())) == sorted(taught + taught[:1])
    assert language.keep_familiar(table, language.learn(table.limit(0), pieces)).count() == table.count()


def test_forward_pass_sums_all_segmentations():
    model = language.fit({"x": Counter({"abab": 3, "aba": 1})}, frozenset(["▁", "a", "b", "ab", "▁a", "ba"]))
    chance = dict(zip(sorted(["▁", "a", "b", "ab", "▁a", "ba"]), model.table[2:, 0]))

    def total(rest):
        return 1.0 if not rest else sum(p * total(rest[len(piece) :]) for piece, p in chance.items() if rest.startswith(piece))

    assert np.isclose(np.exp(model.score(["abba"])[0])[0, 0], total("▁abba"))
    # A run of 200 letters: sums by prefix, since its segmentations are too many to list.
    word = "▁" + "abbabaab" * 25
    sums = [1.0]
    for end in range(1, len(word) + 1):
        sums.append(sum(sums[end - len(piece)] * p for piece, p in chance.items() if end >= len(piece) and word[:end].endswith(piece)))
    scores, letters = model.score([word[1:]])
    assert np.isclose(scores[0, 0], np.log(sums[-1])) and letters[0] == 200
