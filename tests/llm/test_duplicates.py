"""Near duplicates, repeated passages and fingerprints against brute force."""

from __future__ import annotations

import random

import corpus_pipeline
from feedlake.llm import fingerprints, near_dedup, substring_dedup
from feedlake.llm.near_dedup import components

WORDS = [f"w{i}" for i in range(3000)]


def _shingles(text):
    words = (text or "").encode().lower().split()
    width = min(5, len(words))
    return {tuple(words[i : i + width]) for i in range(len(words) - width + 1)} if words else set()


def _groups(docs, percent):
    sets, group = {i: _shingles(t) for i, t in docs}, {i: i for i, _ in docs}
    ids = list(sets)
    for a in ids:
        for b in ids:
            both = len(sets[a] & sets[b])
            if a < b and both and 100 * both >= percent * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    return group


def _corpus():
    chance = random.Random(5)
    docs = []
    for base in range(6):  # made-up texts and copies with a few changed words
        words = chance.choices(WORDS, k=150)
        for _ in range(12):
            copy = list(words)
            for _ in range(chance.randint(0, 4)):
                copy[chance.randrange(len(copy))] = chance.choice(WORDS)
            docs.append((len(docs), " ".join(copy)))
    docs += [(100, None), (101, ""), (102, "Two words"), (103, "two\nWORDS"), (104, "two  words more"), (105, " \t")]
    return docs


def test_rows_stand_for_their_text_not_their_id(spark):
    """Made-up rows whose ids repeat or are null: no text of its own is lost, and one copy of each stays."""
    a, b, c = (" ".join(f"{name}{i}" for i in range(60)) for name in "abc")
    rows = [(1, a), (5, a), (5, b), (7, b), (7, b), (None, c), (None, c), (None, f"{c} end"), (None, None), (9, "")]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    kept = sorted((str(r.doc_id), str(r.text)) for r in near_dedup.drop_near_duplicates(table).collect())
    assert len(kept) == 5 and kept[:3] == [("1", a), ("5", b), ("9", "")]
    assert kept[3] == ("None", "None") and kept[4][1].startswith(c)
    groups = near_dedup.near_duplicates(table).collect()
    assert sorted((str(r.doc_id), str(r.component_id), r.kept) for r in groups if r.n_shingles)[:5] == [
        ("1", "1", True), ("5", "1", False), ("5", "5", True), ("7", "5", False), ("7", "5", False)
    ]


def test_groups_equal_brute_force(spark, monkeypatch):
    docs = _corpus()
    expected = _groups(docs, 85)
    table = spark.createDataFrame([(i, t, 1, "x") for i, t in docs], "doc_id long, text string, n_shingles int, component_id string")
    for block in (1000, 4):  # small blocks: every bucket is cut up
        monkeypatch.setattr(near_dedup, "BLOCK", block)
        rows = near_dedup.near_duplicates(table).collect()
        assert {r.doc_id: r.component_id for r in rows} == expected
        assert {r.doc_id: r.n_shingles for r in rows} == {i: len(_shingles(t)) for i, t in docs}
        assert all(r.kept == (r.doc_id == r.component_id) for r in rows)
    kept = near_dedup.drop_near_duplicates(table)
    assert kept.columns == table.columns and {r.doc_id for r in kept.collect()} == set(expected.values())
    assert near_dedup.near_duplicates(table.limit(0)).count() == 0


def test_corpus_loses_near_copies_from_80_percent(spark):
    chance = random.Random(12)
    docs = []
    for _ in range(20):
        words = chance.choices(WORDS, k=204)  # 200 shingles; each changed word far from others spoils five
        copy = [f"x{w}" if i in (20, 60, 100, 140) else w for i, w in enumerate(words)]
        docs += [(len(docs), " ".join(words)), (len(docs) + 1, " ".join(copy))]
    assert all(0.8 <= len(_shingles(a) & _shingles(b)) / len(_shingles(a) | _shingles(b)) < 0.85 for (_, a), (_, b) in zip(docs[::2], docs[1::2]))
    kept = corpus_pipeline.one_of_each_group(spark, spark.createDataFrame(docs, "doc_id long, text string"), "")
    assert {r.doc_id for r in kept.collect()} == set(range(0, 40, 2))
    for percent in (80, 85):
        assert (1 - (percent / 100) ** near_dedup.ROWS) ** near_dedup.bands_for(percent) <= 2e-6


def test_components_of_a_long_chain(spark):
    links = [(i, i + 1) for i in range(40)] + [(50, 60), (55, 60), (50, 60)]
    found = {r.id: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(1, 41)} | {55: 50, 60: 50}


def test_passages_across_documents(spark):
    chance = random.Random(6)
    text = lambda k: " ".join(chance.choices(WORDS, k=k))
    shared = text(80)
    docs = [(i, f"{text(60)} {shared} {text(60)}") for i in range(5)] + [(i, text(150)) for i in range(5, 12)]
    line = text(90)
    docs += [(20, f"{line}\n{line}\n{line}"), (21, None), (22, "")]  # repeats within one document are its own affair
    table = spark.createDataFrame([(i, t, 1) for i, t in docs], "doc_id long, text string, digest int")
    found = {r.doc_id: r for r in substring_dedup.repeated_passages(table).collect()}
    assert set(found) == set(range(5))
    assert found[0].n_removable == 0 and all(found[i].n_removable > len(shared) / 2 for i in range(1, 5))
    texts = dict(docs)
    assert all(texts[i][p.start : p.end] in f" {shared} " for i, r in found.items() for p in r.passages)


def test_every_passage_of_51_words(spark):
    chance = random.Random(11)
    word = lambda: "".join(chance.choices("abcdefghijklmnop", k=chance.randint(2, 8)))
    text = lambda k: " ".join(word() for _ in range(k))
    docs, shared = [], []
    for pair in range(400):
        shared.append(text(51))
        docs += [(2 * pair + side, f"{text(40)} {shared[-1]} {text(40)}") for side in (0, 1)]
    rows = substring_dedup.repeated_passages(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    assert len(rows) == 800
    assert sum(r.n_repeated for r in rows) > 0.75 * 2 * sum(map(len, shared))
    assert all(r.n_removable == r.n_repeated * (r.doc_id % 2) for r in rows)
    texts = dict(docs)
    assert all(texts[r.doc_id][p.start : p.end] in f" {shared[r.doc_id // 2]} " for r in rows for p in r.passages)


def test_fingerprints_survive_edits(spark):
    chance = random.Random(7)
    docs = [(3 * i, " ".join(chance.choices(WORDS, k=chance.randint(100, 900)))) for i in range(30)] + [(100, None), (101, ""), (103, "ab")]
    rows = fingerprints.edit_resistance(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    assert sorted(r.doc_id for r in rows) == [i for i, _ in docs]
    prose = [r for r in rows if r.doc_id < 87]
    assert min(r.near_edited for r in prose) > 0.5 and max(r.near_next for r in prose) < 0.1
    assert {r.doc_id: r.near_next for r in rows}[100] == 1.0
    assert fingerprints.read(prose[0].fingerprint) == fingerprints.chunk_set(dict(docs)[prose[0].doc_id])


def test_likeness_does_not_jump_with_length():
    chance = random.Random(13)
    for short in (90, 150, 590):
        likeness = []
        for around in (4, 20, 1000):
            found = []
            for _ in range(100):
                text = " ".join(chance.choices(WORDS, k=160))[:short]
                found.append(fingerprints.containment(*map(fingerprints.chunk_set, (text, f"{text} {' '.join(chance.choices(WORDS, k=around))}"))))
            likeness.append(sum(found) / 100)
        assert min(likeness) > (0.7 if short == 90 else 0.8) and max(likeness) - min(likeness) < 0.1, (short, likeness)
    for text in ("", "ab", "a short text " * 9, "a longer text " * 99):
        assert fingerprints.read(fingerprints.written(fingerprints.chunk_set(text))) == fingerprints.chunk_set(text)
