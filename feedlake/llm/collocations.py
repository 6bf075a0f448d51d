"""Phrases whose words occur together far more often than apart, per language.

Texts are cut into pieces at punctuation and line ends; phrases lie within pieces.  The
score of a phrase is how many times more often it occurs than its two parts would meet by
chance, in thousandths, at the cut where that is least.

Phrases grow word by word from their first words, best bound first.  A part occurs at
least as often as the phrase, so no phrase scores above ``1000 * words / count`` of its
first word: rare first words promise most and are expanded first, in slices of counts.
Once a language has its full number of surviving phrases and no first word left could
give one that scores as well as the last of these, ties included, it is settled.

A slice costs two passes over the corpus for each phrase length and one for the counts of
the phrases' later parts.  Most phrases are rare: the first pass counts one number for each,
so that only the frequent ones are then counted word by word.  Passes read a written table
of word hashes.  Each tests phrases against sets of fixed size (``WordSet``) before it counts
them: a false member costs counting and changes no result, so nothing that grows with the
corpus is broadcast.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlake.llm.batches import in_slices
from feedlake.llm.shingles import WordHashes
from feedlake.session import freeze, small_batches

LONGEST = 5
WORDS = [f"w{i}" for i in range(1, LONGEST + 1)]
KEY = ["lang", *WORDS]
#: First words of a slice occur up to so many times more often than its rarest.
SLICE = 256
#: Bits of a word set: so many for each member, between these bounds (32 MB at most).
BITS_EACH, LEAST_BITS, MOST_BITS = 32, 1 << 18, 1 << 28
#: Word hashes in a row of the encoded corpus, if its pieces allow, and those counted at once.
ROW, CHUNK = 100_000, 500_000

_BREAKS = bytes.maketrans(b"\t,;:!?\n\x0b\x0c\r", b" .........")
_COUNTS = "lang string, w1 long, w2 long, w3 long, w4 long, w5 long, n long, before long, after long"


class _Spelled(WordHashes):
    """Hashes of words that also note each word when they compute its hash."""

    def __init__(self):
        super().__init__()
        self.fresh: list[dict[str, int | str]] = []

    def __missing__(self, word: bytes) -> int:
        value = super().__missing__(word)
        self.fresh.append({"word": value - (value >> 63 << 64), "text": word.decode()})
        return value


def _encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hashes of the words of each text, 0 after each piece, and the words not met lately by this task."""
    hashes = _Spelled()
    stop = np.uint64(hashes[b"."]).view(np.int64)
    for batch in in_slices(batches):
        langs, encoded, fresh = [], [], []
        for lang, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            words = (text.as_py() or "").encode().lower().translate(_BREAKS).replace(b".", b" . ").split() + [b"."]
            hashes.fresh = []
            values = hashes.of(words).view(np.int64)
            ends = values == stop
            values[ends] = 0
            cuts, start = np.flatnonzero(ends) + 1, 0
            while start < len(values):
                end = int(cuts[min(np.searchsorted(cuts, start + ROW), len(cuts) - 1)])
                langs.append(lang)
                encoded.append(values[start:end])
                fresh.append(hashes.fresh if not start else [])
                start = end
        yield pa.RecordBatch.from_arrays(
            [pa.array(langs, pa.string()), pa.array(encoded, pa.list_(pa.int64())), pa.array(fresh, pa.list_(pa.struct([("word", pa.int64()), ("text", pa.string())])))],
            ["lang", "words", "fresh"],
        )


def _turned(value: Column, at: int) -> Column:
    return value if not at else F.shiftleft(value, 13 * at).bitwiseOR(F.shiftrightunsigned(value, 64 - 13 * at))


def _keys(phrases: DataFrame) -> DataFrame:
    """One number for each phrase, made of all its words."""
    return phrases.select(reduce(lambda a, b: a.bitwiseXOR(b), (_turned(F.col(word), i) for i, word in enumerate(WORDS))).alias("key"))


class WordSet:
    """A set of phrases, given by their ``key``, of fixed size in memory; it may also accept a few that are not in it."""

    def __init__(self, keys: DataFrame):
        wanted = BITS_EACH * keys.count()
        self.size = min(MOST_BITS, max(LEAST_BITS, 1 << (wanted - 1).bit_length() if wanted else 0))
        rows = (
            keys.select(F.col("key").bitwiseAND(F.lit(self.size - 1)).alias("bit"))
            .groupBy(F.shiftright("bit", 6).alias("at"))
            .agg(F.expr("bit_or(shiftleft(1L, cast(bit & 63 as int)))").alias("bits"))
            .toArrow()
        )
        self.bits = np.zeros(self.size // 64, np.int64)
        self.bits[rows.column("at").to_numpy()] = rows.column("bits").to_numpy()

    def holds(self, keys: np.ndarray) -> np.ndarray:
        bit = keys & (self.size - 1)
        return (self.bits[bit >> 6] >> (bit & 63) & 1).astype(bool)


def _places(
    words: np.ndarray, lengths: range, heads: WordSet | None = None, lasts: WordSet | None = None, wanted: WordSet | None = None
) -> Iterator[tuple[np.ndarray, int, np.ndarray]]:
    """Places, length and keys of the phrases of some lengths: those grown from ``heads`` by one of ``lasts``, or those in ``wanted``."""
    unsigned = words.view(np.uint64)
    keys, inside = words.copy(), words != 0
    common = lasts.holds(words) if lasts else None
    for length in range(2, lengths.stop):
        shift, size = np.uint64(13 * (length - 1)), len(words) - length + 1
        if size <= 0:
            return
        grown = keys[:size] ^ (unsigned[length - 1 :] << shift | unsigned[length - 1 :] >> (np.uint64(64) - shift)).view(np.int64)
        inside = inside[:size] & (words[length - 1 :] != 0)
        if length in lengths:
            chosen = inside & (wanted.holds(grown) if wanted else common[length - 1 :])
            at = np.flatnonzero(chosen)
            if heads:
                at = at[heads.holds(keys[at])]
            if len(at):
                yield at, length, grown[at]
        keys = grown


def _grouped(words: np.ndarray, at: np.ndarray, length: int, keys: np.ndarray) -> list[np.ndarray]:
    """Columns of ``_COUNTS`` but the language: each phrase once, with the neighbour that all its occurrences share, or 0."""
    at = at[np.argsort(keys)]
    columns = [words[at + i] for i in range(length)]
    before = np.where(at > 0, words[at - 1], 0)
    after = np.where(at + length < len(words), words[np.minimum(at + length, len(words) - 1)], 0)
    first = np.ones(len(at), bool)
    first[1:] = np.any([c[1:] != c[:-1] for c in columns], axis=0)
    starts = np.flatnonzero(first)
    shared = lambda side: np.where(np.minimum.reduceat(side, starts) == np.maximum.reduceat(side, starts), side[starts], 0)
    none = [np.zeros(len(starts), np.int64)] * (LONGEST - length)
    return [*(c[starts] for c in columns), *none, np.diff(np.append(starts, len(at))), shared(before), shared(after)]


def _frequent(corpus: DataFrame, length: int, least: int, **sets: WordSet) -> WordSet:
    """All phrases that ``_places`` chooses and that occur ``least`` times in all languages together."""
    held = corpus.sparkSession.sparkContext.broadcast(sets)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[np.ndarray] = []

        def counted() -> Iterator[pa.RecordBatch]:
            for _, _, keys in _places(np.concatenate(waiting), range(length, length + 1), **held.value):
                yield pa.RecordBatch.from_arrays([*map(pa.array, np.unique(keys, return_counts=True))], ["key", "n"])
            waiting.clear()

        for batch in batches:
            for words in batch.column(0):
                waiting.append(words.values.to_numpy())
                if sum(map(len, waiting)) >= CHUNK:
                    yield from counted()
        if waiting:
            yield from counted()

    counts = corpus.select("words").mapInArrow(count, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))
    return WordSet(freeze(counts.where(F.col("n") >= least).select("key"), "frequent"))


def _count(corpus: DataFrame, lengths: range, wanted: WordSet) -> DataFrame:
    """Exact counts of the phrases in ``wanted``, with the neighbours that all their occurrences share."""
    held = corpus.sparkSession.sparkContext.broadcast(wanted)
    names = ["lang", *WORDS, "n", "before", "after"]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: dict[str, list[np.ndarray]] = {}

        def counted(lang: str) -> Iterator[pa.RecordBatch]:
            words = np.concatenate(waiting.pop(lang))
            for found in _places(words, lengths, wanted=held.value):
                columns = _grouped(words, *found)
                yield pa.RecordBatch.from_arrays([pa.array([lang] * len(columns[0]), pa.string()), *map(pa.array, columns)], names)

        for batch in batches:
            for lang, words in zip(batch.column(0).to_pylist(), batch.column(1)):
                waiting.setdefault(lang, []).append(words.values.to_numpy())
                if sum(map(len, waiting[lang])) >= CHUNK:
                    yield from counted(lang)
        for lang in list(waiting):
            yield from counted(lang)

    shared = lambda side: F.when(F.min(side) == F.max(side), F.min(side)).otherwise(0).alias(side)
    return corpus.select("lang", "words").mapInArrow(count, _COUNTS).groupBy(KEY).agg(F.sum("n").alias("n"), shared("before"), shared("after"))


def _exact(*factors: Column) -> Column:
    """A product of counts beyond 64 bits."""
    return reduce(lambda a, b: a * b, (F.col(f).cast("decimal(19)") for f in factors))


def _cuts(phrases: DataFrame) -> DataFrame:
    """Every way to cut a phrase in two: ``cut`` words in ``first``, the others in ``rest``, both as structs of words."""
    cut = phrases.withColumn("cut", F.explode(F.sequence(F.lit(1), F.col("length") - 1)))
    words = F.array(*WORDS)
    first = [F.when(F.col("cut") > i, F.col(word)).otherwise(0).alias(word) for i, word in enumerate(WORDS)]
    rest = [F.coalesce(F.get(words, F.col("cut") + i), F.lit(0)).alias(word) for i, word in enumerate(WORDS)]
    return cut.withColumns({"first": F.struct(*first), "rest": F.struct(*rest)})


def _scored(phrases: DataFrame, counts: DataFrame, totals: DataFrame) -> DataFrame:
    """Score of each phrase with the counts of both parts at its lowest cut, the first of equals."""
    counted = lambda side, name: counts.select("lang", F.struct(*WORDS).alias(side), F.col("n").alias(name))
    parts = _cuts(phrases).join(counted("first", "l"), ["lang", "first"]).join(counted("rest", "r"), ["lang", "rest"]).join(totals, "lang")
    parts = parts.withColumn("met", _exact("n", "total") * 1000).withColumn("score", F.expr("met div (cast(l as decimal(19)) * cast(r as decimal(19)))"))
    lowest = parts.groupBy(*KEY, "length", "n", "total").agg(F.min(F.struct("score", "cut", "l", "r")).alias("at"))
    return lowest.select(*KEY, "length", F.col("n").alias("a"), "at.l", "at.r", F.col("total").alias("n"), "at.score")


def collocations(docs: DataFrame, least: int = 100, most: int = 2000) -> DataFrame:
    """The ``most`` best phrases of two to five words of each language in ``docs`` (``lang``, ``text``).

    A phrase must occur ``least`` times.  It is left out if a longer one that occurs as
    often, up to five words long, holds it.  Returns ``lang``, ``rank``, ``phrase``, its
    count ``a``, the counts ``l`` and ``r`` of its parts, the language's word count ``n`` and ``score``;
    ties go to the larger ``a``, then to the first phrase in byte order.

    A null text is empty, a null language is ``und``.  Repeated rows count as often as they
    stand there.  Languages without such a phrase have no rows.
    """
    with small_batches(docs.sparkSession):
        return _collocations(docs, least, most)


def _collocations(docs: DataFrame, least: int, most: int) -> DataFrame:
    given = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    fresh = "array<struct<word: long, text: string>>"
    corpus = freeze(given.mapInArrow(_encode, f"lang string, words array<long>, fresh {fresh}"), "encoded")
    none = {word: F.lit(0).cast("long") for word in WORDS[1:]}
    words = corpus.select("lang", F.explode("words").alias("w1")).where("w1 != 0").groupBy("lang", "w1").agg(F.count("*").alias("n"))
    words = freeze(words.withColumns(none), "words")
    totals = freeze(words.groupBy("lang").agg(F.sum("n").alias("total")), "totals")
    words = words.where(F.col("n") >= least)
    lasts = WordSet(_keys(words))
    ahead, found, reached = words.join(totals, "lang").withColumn("bound", F.expr("cast(total as decimal(19)) * 1000 div n")), [], 0
    while True:
        if found:  # the score that a phrase must reach in each language that has its full number
            last = _first(reduce(DataFrame.unionAll, found), most).groupBy("lang").agg(F.count("*").alias("count"), F.min("score").alias("settled"))
            needed = freeze(last.where(F.col("count") >= most).select("lang", "settled"), "settled")
            open_words = ahead.join(needed, "lang", "left").where((F.col("n") > reached) & (F.col("bound") >= F.coalesce("settled", F.lit(0))))
        else:
            open_words = ahead.where(F.col("n") > reached)
        rarest = open_words.agg(F.min("n")).first()[0]
        if rarest is None:
            break
        reached = rarest * SLICE
        level, grown = freeze(open_words.where(F.col("n") <= reached).select(*KEY, "n"), "phrases"), []
        firsts = level.select("lang", "w1")
        for length in range(2, LONGEST + 1):
            frequent = _frequent(corpus, length, least, heads=WordSet(_keys(level)), lasts=lasts)
            longer = _count(corpus, range(length, length + 1), wanted=frequent).where(F.col("n") >= least)
            level = freeze(longer.join(firsts, ["lang", "w1"], "left_semi").select(longer.columns), "phrases")  # without false members
            if level.isEmpty():
                break
            grown.append(level.withColumn("length", F.lit(length)))
        if not grown:
            continue
        phrases = reduce(DataFrame.unionAll, grown)
        held = (F.col("length") < LONGEST) & ((F.col("before") != 0) | (F.col("after") != 0))
        free = phrases.where(~held).drop("before", "after")
        rests = _cuts(free).where(F.col("length") - F.col("cut") > 1).select("lang", "rest.*").distinct()
        later = freeze(_count(corpus, range(2, LONGEST), wanted=WordSet(_keys(freeze(rests, "rests")))).select(*KEY, "n"), "rests")
        counts = reduce(DataFrame.unionAll, [words.select(*KEY, "n"), phrases.select(*KEY, "n"), later]).distinct()
        found.append(freeze(_scored(free, counts, totals), "scored"))
    if not found:
        return docs.sparkSession.createDataFrame([], RESULT)
    best = _spelled(_first(reduce(DataFrame.unionAll, found), most, ties=True), corpus)
    order = F.expr("row_number() over (partition by lang order by score desc, a desc, phrase)")
    return best.withColumn("rank", order).where(F.col("rank") <= most).select("lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score")


RESULT = "lang string, rank long, phrase string, a long, l long, r long, n long, score long"


def _first(scored: DataFrame, most: int, ties: bool = False) -> DataFrame:
    """The first phrases of each language by score and count, with all that tie with the last or without."""
    place = F.expr(f"{'rank' if ties else 'row_number'}() over (partition by lang order by score desc, a desc)")
    return scored.withColumn("place", place).where(F.col("place") <= most).drop("place")


def _spelled(phrases: DataFrame, corpus: DataFrame) -> DataFrame:
    """``phrase``, the words of each phrase joined by spaces."""
    phrases = freeze(phrases, "best")
    parts = phrases.select(*KEY, F.posexplode(F.array(*WORDS)).alias("place", "word")).where("word != 0")
    texts = corpus.select(F.explode("fresh").alias("fresh")).select("fresh.word", "fresh.text")
    texts = texts.join(parts.select("word").distinct(), "word", "left_semi").distinct()
    spelled = parts.join(texts, "word").groupBy(KEY).agg(F.array_sort(F.collect_list(F.struct("place", "text"))).alias("parts"))
    return phrases.join(spelled, KEY).withColumn("phrase", F.array_join("parts.text", " "))
