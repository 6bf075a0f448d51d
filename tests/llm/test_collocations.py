"""Phrases against counts of every phrase held in memory."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

from feedlake.llm import collocations
from feedlake.session import BATCH_BYTES, BATCH_CONF


def _expected(rows, least, most):
    counts, total = defaultdict(Counter), Counter()
    lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    for lang, text in rows:
        lang = lang or "und"
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(lower)):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            counts[lang].update(tuple(words[i : i + k]) for k in range(1, 6) for i in range(len(words) - k + 1))
    result = []
    for lang, count in counts.items():
        phrases = {p: a for p, a in count.items() if a >= least and len(p) > 1}
        parts = lambda q: (q[i:j] for i in range(len(q)) for j in range(i + 2, len(q) + 1) if j - i < len(q))
        held = {part for q, b in phrases.items() for part in parts(q) if b >= phrases[part]}
        scored = []
        for phrase in phrases.keys() - held:
            cuts = [(1000 * count[phrase] * total[lang] // (count[phrase[:k]] * count[phrase[k:]]), k) for k in range(1, len(phrase))]
            score, k = min(cuts)
            scored.append((-score, -count[phrase], " ".join(phrase).encode(), count[phrase[:k]], count[phrase[k:]]))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(scored)[:most], 1):
            result.append((lang, rank, phrase.decode(), -a, l, r, total[lang], -score))
    return sorted(result)


def _rows():
    """Made-up texts: frequent and rare words, repeated words and passages, odd characters."""
    chance = random.Random(3)
    words = [f"w{i}" for i in range(40)]
    weights = [1 / (i + 1) for i in range(40)]
    passages = [" ".join(chance.choices(words, k=7)) for _ in range(4)]
    rows = []
    for _ in range(160):
        text = [chance.choices(words, weights)[0] + chance.choice(["", "", "", ".", ",", "\n", "\t", "\r"]) for _ in range(40)]
        rows.append((chance.choice(["en", "de", None]), " ".join([*text, chance.choice(passages), "Ha ha ha HA", "é\x00é É"])))
    return rows + [("en", None), ("fr", ""), ("fr", " .\n"), ("en", "one " * 3000), ("fr", "only one text")]


def test_phrases_equal_full_counts(spark, monkeypatch):
    rows = _rows()
    docs = spark.createDataFrame([(lang, text, "x") for lang, text in rows], "lang string, text string, phrase string")
    for slice_factor, bits, least, most in ((256, 1 << 18, 5, 50), (3, 64, 4, 9)):  # many slices, and sets full of false members
        monkeypatch.setattr(collocations, "SLICE", slice_factor)
        monkeypatch.setattr(collocations, "LEAST_BITS", bits)
        monkeypatch.setattr(collocations, "MOST_BITS", bits)
        got = collocations.collocations(docs, least, most).collect()
        assert sorted(map(tuple, got)) == _expected(rows, least, most)


def test_settled_languages_stop_early(spark, monkeypatch):
    """Frequent first words are not expanded once they can't reach the list."""
    monkeypatch.setattr(collocations, "SLICE", 2)
    passes = []
    count = collocations._count
    monkeypatch.setattr(collocations, "_count", lambda corpus, lengths, **sets: passes.append(lengths) or count(corpus, lengths, **sets))
    rows = [("en", "rare pair. " + "often seen much often. " * 40)] * 5
    docs = spark.createDataFrame(rows, "lang string, text string")
    assert [r.phrase for r in collocations.collocations(docs, 5, 1).collect()] == ["rare pair"]
    assert len(passes) <= 3


def test_rare_phrases_are_not_counted_word_by_word(spark):
    corpus = spark.createDataFrame([("en", [1, 2, 0] * 3 + [3, 4, 0]), ("de", [1, 2, 0] * 2)], "lang string, words array<long>")
    words = collocations._keys(spark.createDataFrame([(n, 0, 0, 0, 0) for n in range(1, 5)], "w1 long, w2 long, w3 long, w4 long, w5 long"))
    known = collocations.WordSet(words)
    frequent = collocations._frequent(corpus, 2, 5, heads=known, lasts=known)
    counted = collocations._count(corpus, range(2, 3), frequent).collect()
    assert {(row.lang, row.w1, row.w2, row.n) for row in counted} == {("en", 1, 2, 3), ("de", 1, 2, 2)}


def test_no_phrases(spark):
    empty = spark.createDataFrame([], "lang string, text string")
    assert collocations.collocations(empty).collect() == []
    assert collocations.collocations(spark.createDataFrame([("en", "a b c")], empty.schema)).collect() == []


def test_workers_get_texts_in_small_batches(spark, monkeypatch):
    encode, most = collocations._encode, 2 * BATCH_BYTES

    def measured(batches):
        def each():
            for batch in batches:
                assert batch.nbytes <= most
                yield batch

        return encode(each())

    monkeypatch.setattr(collocations, "_encode", measured)
    before = spark.conf.get(BATCH_CONF)
    docs = spark.range(0, 10_000, 1, 1).selectExpr("'en' as lang", "repeat('x', 1200) as text")
    assert collocations.collocations(docs).count() == 0
    assert spark.conf.get(BATCH_CONF) == before
