"""Language identification by unigram pieces, summed over all segmentations.

Each language gives every piece of a fixed public vocabulary a probability.  A
forward pass over a word sums the probability of all ways to cut it into pieces,
and a text's score is the product over its words.  The probabilities are fitted by
expectation-maximisation on a bounded sample of labelled documents: about
``docs_per_language`` texts of each language, chosen by a hash of their ids.  Learning
reads runs of more than 32 letters in parts; texts are scored over whole runs of any length.

Null texts and texts without a letter are ``und`` with score 0, and so is all else if
nothing could be learned.  Ties go to the first language in alphabetical order.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from feedlake.llm.sampling import in_sample

UNDETERMINED = "und"
DOCS_PER_LANGUAGE = 200
ROUNDS = 3
#: Words whose scores a worker keeps; the table starts anew beyond this.
CACHED_WORDS = 400_000
#: Words up to this length are scored many at once, longer ones alone; the sums are the same.
SHORT_WORD = 32

#: How much less likely, in logarithms, a letter may be than is usual for a language, and the slack for short texts over the
#: root of their letters.  Of generated texts in four languages, all of taught ones stay and 94 % or more of any other go.
STRANGE, STRANGE_SHORT = 1.5, 6.0

_LETTERS = regex.compile(r"\p{L}+")


def vocabulary(model_file: str) -> frozenset[str]:
    """Lower-case pieces of a sentencepiece model; a word's first piece starts with the mark for a space."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=model_file)
    pieces = (model.id_to_piece(i).lower() for i in range(model.get_piece_size()) if not model.is_byte(i) and not model.is_control(i))
    return frozenset(p for p in pieces if p)


#: ASCII signs and digits part words; bytes of other characters stay.
_WORD_BYTES = bytes(b if b > 127 or chr(b).isalpha() else 32 for b in range(256))


def letters_of(text: str) -> list[str]:
    """Runs of letters in a lower-case text."""
    return _LETTERS.findall(text)


_BASE = np.uint64(0x9E3779B97F4A7C15)


def prefix_hashes(words: list[str]) -> np.ndarray:
    """Polynomial hash of every prefix of words of one length: by prefix length and word."""
    codes = np.frombuffer("".join(words).encode("utf-32-le", "replace"), np.uint32).reshape(len(words), -1).astype(np.uint64)
    sums = np.zeros((codes.shape[1] + 1, len(words)), np.uint64)
    for at in range(codes.shape[1]):
        sums[at + 1] = sums[at] * _BASE + codes[:, at] + np.uint64(1)
    return sums


class Pieces:
    """The vocabulary, looked up for many words at once by hashes.

    Pieces are numbered from 2; 0 is what is no piece, and 1 a single character that is none.
    """

    def __init__(self, pieces: Iterable[str]):
        listed = sorted(pieces)
        hashes = np.array([prefix_hashes([piece])[-1, 0] for piece in listed], np.uint64)
        self.count, self.longest = len(listed) + 2, max(map(len, listed), default=1)
        order = np.argsort(hashes)
        self.hashes, self.numbers = np.append(hashes[order], np.uint64(0)), np.append(order + 2, 0)

    def numbers_of(self, hashes: np.ndarray, length: int) -> np.ndarray:
        """Piece numbers of strings of one length."""
        at = np.searchsorted(self.hashes[:-1], hashes)
        return np.where(self.hashes[at] == hashes, self.numbers[at], int(length == 1))

    def lattice(self, words: list[str]) -> dict[tuple[int, int], np.ndarray]:
        """Piece numbers at all places (start, end) of words of one length, where any of them has a piece."""
        sums, found = prefix_hashes(words), {}
        powers = [np.uint64(pow(int(_BASE), k, 1 << 64)) for k in range(len(sums))]
        for end in range(1, len(sums)):
            for start in range(max(0, end - self.longest), end):
                numbers = self.numbers_of(sums[end] - sums[start] * powers[end - start], end - start)
                if numbers.any():
                    found[start, end] = numbers
        return found


class PieceModel:
    """Piece probabilities of each language: a row of ``table`` for each piece number."""

    def __init__(self, languages: list[str], pieces: Pieces, table: np.ndarray, usual: np.ndarray | None = None):
        self.languages, self.pieces, self.table = languages, pieces, table
        #: Log probability of a letter in the texts that taught each language.
        self.usual = np.zeros(len(languages)) if usual is None else usual
        self.rows: dict[str, int] = {}
        #: Log probability of each word, by language, and its letters.
        self.scores = np.zeros((CACHED_WORDS, len(languages) + 1))

    def __reduce__(self):
        return PieceModel, (self.languages, self.pieces, self.table, self.usual)

    def forward(self, lattice: dict[tuple[int, int], np.ndarray], n: int) -> np.ndarray:
        """Summed probability of all segmentations of each prefix: by prefix length, word and language."""
        count = len(next(iter(lattice.values())))
        sums = np.zeros((n + 1, count, len(self.languages)))
        sums[0] = 1
        for (start, end), found in lattice.items():
            sums[end] += sums[start] * self.table[found]
        return sums

    def long_word(self, marked: str) -> np.ndarray:
        """Log probability of a word of any length, by language: ``forward`` with sums kept relative to the last one."""
        pieces, sums = self.pieces, prefix_hashes([marked])[:, 0]
        numbers = np.zeros((len(marked), pieces.longest), np.int64)
        for length in range(1, min(pieces.longest, len(marked)) + 1):
            there = sums[length:] - sums[:-length] * np.uint64(pow(int(_BASE), length, 1 << 64))
            numbers[length - 1 :, length - 1] = pieces.numbers_of(there, length)
        before, total = np.zeros((pieces.longest, len(self.languages))), np.zeros(len(self.languages))
        before[0] = 1
        for found in numbers:
            here = (before * self.table[found]).sum(0)
            total += np.log(here)
            before[1:] = before[:-1] / here
            before[0] = 1
        return total

    def remember(self, words: set[bytes]) -> None:
        """Score words that were not met before; one without letters has 0 throughout."""
        if len(self.rows) + len(words) > len(self.scores):
            self.rows.clear()
            self.scores = np.zeros((max(CACHED_WORDS, len(words)), len(self.languages) + 1))
        letters = {word: letters_of(word.decode("utf-8", "replace")) for word in words}
        parts: dict[str, np.ndarray] = {}
        for same in by_length(set().union(*letters.values())):
            marked = ["▁" + part for part in same]
            if len(same[0]) > SHORT_WORD:
                parts.update(zip(same, map(self.long_word, marked)))
                continue
            parts.update(zip(same, np.log(self.forward(self.pieces.lattice(marked), len(marked[0]))[-1])))
        for row, (word, found) in enumerate(letters.items(), len(self.rows)):
            self.rows[word] = row
            self.scores[row, :-1] = parts[found[0]] if len(found) == 1 else sum(map(parts.__getitem__, found))
            self.scores[row, -1] = sum(map(len, found))

    def score(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Log probability of each text, by language, and its letters."""
        split = [(text or "").lower().encode("utf-8", "replace").translate(_WORD_BYTES).split() for text in texts]
        words = list(chain.from_iterable(split))
        rows = np.fromiter(map(self.rows.get, words, repeat(-1)), np.int64, len(words))
        if (rows < 0).any():
            new = {words[at] for at in np.flatnonzero(rows < 0)}
            if len(self.rows) + len(new) > len(self.scores):
                new = set(words)  # the table starts anew
            self.remember(new)
            rows = np.fromiter(map(self.rows.__getitem__, words), np.int64, len(words))
        sums = np.zeros((len(words) + 1, len(self.languages) + 1))
        np.cumsum(self.scores[rows], axis=0, out=sums[1:])
        ends = np.cumsum([0, *map(len, split)])
        found = sums[ends[1:]] - sums[ends[:-1]]
        return found[:, :-1], found[:, -1].round()

    def predict(self, texts: list[str | None]) -> Iterator[tuple[str, float]]:
        """Language and its posterior probability for each text."""
        if not self.languages:
            yield from ((UNDETERMINED, 0.0) for _ in texts)
            return
        for at in range(0, len(texts), 100):
            for score, letters in zip(*self.score(texts[at : at + 100])):
                best = int(score.argmax())
                yield (self.languages[best], float(1 / np.exp(np.maximum(score - score[best], -700)).sum())) if letters else (UNDETERMINED, 0.0)

    def familiar(self, texts: list[str | None]) -> Iterator[bool]:
        """Whether each text is in one of the languages: its letters are about as likely as in the texts that taught it."""
        for at in range(0, len(texts), 100):
            scores, letters = self.score(texts[at : at + 100])
            strangeness = (self.usual - scores / np.maximum(letters, 1)[:, None]).min(axis=1)
            yield from ((letters > 0) & (strangeness < STRANGE + STRANGE_SHORT / np.sqrt(np.maximum(letters, 1)))).tolist()


def by_length(words: Iterable[str]) -> Iterator[list[str]]:
    groups: dict[int, list[str]] = {}
    for word in words:
        groups.setdefault(len(word), []).append(word)
    yield from groups.values()


def fit(words: dict[str, Counter], pieces: frozenset[str]) -> PieceModel:
    """Piece probabilities of each language from its word counts, by expectation-maximisation."""
    languages = sorted(words)
    known = Pieces(pieces)
    table = np.zeros((known.count, len(languages)))
    for column, language in enumerate(languages):
        chances = np.full((len(table), 1), 1 / len(table))
        chances[:2, 0] = 0, 1e-9
        for _ in range(ROUNDS):
            model, counts = PieceModel([language], known, chances), np.zeros(len(table))
            for same in by_length(words[language]):
                times = np.array([words[language][word] for word in same], float)
                marked = ["▁" + word for word in same]
                lattice, n = known.lattice(marked), len(marked[0])
                before, after = model.forward(lattice, n)[:, :, 0], np.zeros((n + 1, len(same)))
                after[n] = times / before[n]
                for (start, end), found in reversed(lattice.items()):
                    expected = chances[found, 0] * after[end]
                    after[start] += expected
                    counts += np.bincount(found, before[start] * expected, len(table))
            counts[:2] = 0
            chances = (counts / max(counts.sum(), 1e-9))[:, None]
            chances[1] = 1e-9
        # Half a count for every piece of the vocabulary, and less for characters outside it.
        total = counts.sum() + 0.5 * known.count
        table[:, column] = (counts + 0.5) / total
        table[:2, column] = 0, 0.05 / total
    usual = np.zeros(len(languages))
    for column, language in enumerate(languages):
        model = PieceModel([language], known, table[:, [column]])
        total = sum(
            np.log(model.forward(known.lattice(["▁" + word for word in same]), len(same[0]) + 1)[-1, :, 0]) @ [words[language][word] for word in same]
            for same in by_length(words[language])
        )
        usual[column] = total / sum(len(word) * times for word, times in words[language].items())
    return PieceModel(languages, known, table, usual)


def learn(docs: DataFrame, model_file: str, docs_per_language: int = DOCS_PER_LANGUAGE) -> PieceModel:
    """Fit on the labelled rows of ``docs`` (``doc_id``, ``text``, ``lang``)."""
    labelled = docs.where("lang is not null and text is not null")
    sizes = labelled.groupBy("lang").agg(F.count("*").alias("total"))
    # One row for each language.
    texts = labelled.select("doc_id", "lang", "text").join(F.broadcast(sizes), "lang").where(in_sample(docs_per_language, F.col("total")))
    words: dict[str, Counter] = {}
    for row in texts.select("lang", "text").toLocalIterator():
        found = letters_of(row["text"].lower())
        words.setdefault(row["lang"], Counter()).update(word[at : at + SHORT_WORD] for word in found for at in range(0, len(word), SHORT_WORD))
    return fit({language: count for language, count in words.items() if count}, vocabulary(model_file))


def identify(docs: DataFrame, model: PieceModel) -> DataFrame:
    """Add ``lang_pred`` and ``score`` to every row of ``docs``, replacing columns of those names."""
    docs = docs.drop("lang_pred", "score")
    shared = docs.sparkSession.sparkContext.broadcast(model)
    at = docs.columns.index("text")

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = list(shared.value.predict(batch.column(at).to_pylist()))
            columns = [*batch.columns, pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())]
            yield pa.RecordBatch.from_arrays(columns, [*batch.schema.names, "lang_pred", "score"])

    schema = StructType([*docs.schema, StructField("lang_pred", StringType()), StructField("score", DoubleType())])
    return docs.mapInArrow(predict, schema)


def keep_familiar(docs: DataFrame, model: PieceModel) -> DataFrame:
    """Rows of ``docs`` in a language of the model, with their columns as they are; all rows if nothing could be learned.

    Null texts, texts without a letter and texts unlike all of these languages go.
    """
    if not model.languages:
        return docs
    shared = docs.sparkSession.sparkContext.broadcast(model)
    at = docs.columns.index("text")

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(shared.value.familiar(batch.column(at).to_pylist()), pa.bool_()))

    return docs.mapInArrow(keep, docs.schema)
