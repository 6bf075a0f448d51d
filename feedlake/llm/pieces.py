"""SentencePiece ids of whole texts for merge-type (BPE) vocabularies, and texts of ids.

Characters are merged by an agenda: the adjacent pair whose union has the best score
goes first, the leftmost of equals before the others, until no union is a piece.
A text is cut where no piece of the vocabulary could ever span, so parts are encoded
on their own and those seen before are looked up; this changes no id.  Characters
without a piece become their UTF-8 bytes if the vocabulary has byte pieces, else the
unknown id.

Every Arrow batch is checked against the ``sentencepiece`` library: ``agrees`` says
whether both gave the same ids, and whether decoding gave the text back or, where a
vocabulary cannot do that, the library's decoded text.

The vocabulary must take texts as they are (no Unicode normalisation), with a space
put before the text, as is common for byte-fallback vocabularies.  A null text is
empty: no ids, an empty decoded text.  Rows are independent of each other, so repeated
rows, ids or any other columns play no part.  Memory grows with the longest text.
"""

from __future__ import annotations

import codecs
import re
from collections.abc import Callable, Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush
from itertools import chain

import pyarrow as pa
from pyspark.sql import DataFrame

from feedlake.llm.batches import in_slices

SPACE = "▁"
#: Parts up to this length are remembered, and so many of them or twice that; neither changes a result.
REMEMBERED_LENGTH, REMEMBERED = 40, 800_000


def _runs(others: str) -> re.Pattern[str]:
    """Runs of letters and runs of other characters, ``others`` among these, each with the spaces before it."""
    others = re.escape(others)
    return re.compile(rf"{SPACE}*(?:[^\W\d_{others}]+|(?:[\d_{others}]|[^\w{SPACE}])+)|{SPACE}+")


codecs.register_error("feedlake.each_byte", lambda e: ("�" * (e.end - e.start), e.end))


class _Known(dict):
    """Ids of the parts met lately: two generations, of which the older is dropped when the younger is full."""

    def __init__(self, encode: Callable[[str], tuple[int, ...]]):
        self.encode, self.older = encode, {}

    def __missing__(self, part: str) -> tuple[int, ...]:
        found = self.older.get(part)
        if found is None:
            found = self.encode(part)
        if len(part) <= REMEMBERED_LENGTH:
            if len(self) >= REMEMBERED:
                self.older = dict(self)
                self.clear()
            self[part] = found
        return found


class PieceVocabulary:
    """Pieces and scores of one merge-type vocabulary."""

    def __init__(self, model_file: str):
        import sentencepiece

        self.library = sentencepiece.SentencePieceProcessor(model_file=model_file)
        names = [(i, self.library.id_to_piece(i)) for i in range(self.library.get_piece_size())]
        special = lambda i: self.library.is_control(i) or self.library.is_unknown(i)
        self.ids = {name: i for i, name in names if not special(i) and not self.library.is_byte(i)}
        self.costs = {name: -self.library.get_score(i) for name, i in self.ids.items()}
        self.unknown = self.library.unk_id()
        self.bytes = {int(name[3:5], 16): i for i, name in names if self.library.is_byte(i)}
        self.written = [b"" if special(i) else name.replace(SPACE, " ").encode() for i, name in names]
        self.written[self.unknown] = " ⁇ ".encode()
        for value, i in self.bytes.items():
            self.written[i] = bytes([value])
        self.spaced = [name.startswith(SPACE) for _, name in names]
        #: Adjacent characters that some piece holds; a text may be cut between any others.
        self.adjacent = {name[i : i + 2] for name in self.ids for i in range(len(name) - 1)}
        # Word characters such as a raised 2 that pieces join to signs count as signs.
        cut = lambda runs: [pair for pair in self.adjacent if len(runs.findall(pair)) > 1]
        runs = _runs("".join({c for pair in cut(_runs("")) for c in pair if c.isalnum()}))
        self.parts = re.compile(r"(?s).+") if cut(runs) else runs
        self.known = _Known(self.encode_part)

    def encode(self, text: str) -> list[int]:
        """Ids of one text, without begin or end ids."""
        parts = self.parts.findall(SPACE + text.replace(" ", SPACE)) if text else []
        return list(chain.from_iterable(map(self.known.__getitem__, parts)))

    def encode_part(self, part: str) -> tuple[int, ...]:
        """Ids of a part of a text that no piece reaches out of."""
        if len(part) <= REMEMBERED_LENGTH:
            return tuple(self._ids(self._merge_short(part)))
        ids, start = [], 0
        for end in range(1, len(part) + 1):
            if end == len(part) or part[end - 1 : end + 1] not in self.adjacent:
                ids += self._ids(self._merge(part[start:end]))
                start = end
        return tuple(ids)

    def _merge_short(self, symbols: str) -> list[str]:
        """Symbols left when no pair merges; the agenda is a list with the cost of each pair, read through at every step."""
        cost, never = self.costs.get, float("inf")
        held = list(symbols)
        agenda = [cost(symbols[i : i + 2], never) for i in range(len(held) - 1)]
        agenda.append(never)
        while (least := min(agenda)) < never:
            at = agenda.index(least)
            held[at] = union = held[at] + held.pop(at + 1)
            del agenda[at]
            if at + 1 < len(held):
                agenda[at] = cost(union + held[at + 1], never)
            if at:
                agenda[at - 1] = cost(held[at - 1] + union, never)
        return held

    def _merge(self, symbols: str) -> list[str]:
        """The same for runs of any length, with the agenda in a heap."""
        costs = self.costs
        held: list[str] = list(symbols)  # a merged symbol stands at its first character, the rest are empty
        before, after = list(range(-1, len(held) - 1)), list(range(1, len(held) + 1))
        agenda = [(costs[pair], i, i + 1, 2) for i in range(len(held) - 1) if (pair := symbols[i : i + 2]) in costs]
        heapify(agenda)
        while agenda:
            _, left, right, length = heappop(agenda)
            if not held[left] or not held[right] or len(held[left]) + len(held[right]) != length:
                continue  # one side has been merged with another symbol since
            held[left] += held[right]
            held[right] = ""
            after[left] = following = after[right]
            if following < len(held):
                before[following] = left
                if (union := held[left] + held[following]) in costs:
                    heappush(agenda, (costs[union], left, following, len(union)))
            if (previous := before[left]) >= 0 and (union := held[previous] + held[left]) in costs:
                heappush(agenda, (costs[union], previous, left, len(union)))
        return held

    def _ids(self, symbols: list[str]) -> Iterator[int]:
        known = self.ids.get
        for symbol in filter(None, symbols):
            if (found := known(symbol)) is not None:
                yield found
            elif self.bytes:
                yield from map(self.bytes.__getitem__, symbol.encode())
            else:
                yield self.unknown

    def decode(self, ids: list[int]) -> str:
        """Text of ids; bytes that form no character become U+FFFD each."""
        text = b"".join(map(self.written.__getitem__, ids)).decode("utf-8", "feedlake.each_byte")
        first = next((i for i in ids if self.written[i]), self.unknown)
        return text[1:] if self.spaced[first] else text


@lru_cache(maxsize=2)
def vocabulary(model_file: str) -> PieceVocabulary:
    """The vocabulary of a file, read once in each worker."""
    return PieceVocabulary(model_file)


def _encode(batches: Iterator[pa.RecordBatch], model_file: str) -> Iterator[pa.RecordBatch]:
    vocab = vocabulary(model_file)
    for batch in in_slices(batches):
        texts = [text or "" for text in batch.column(1).to_pylist()]
        ids = list(map(vocab.encode, texts))
        decoded = list(map(vocab.decode, ids))
        theirs = vocab.library.encode(texts, num_threads=1)
        agrees = [a == b and (c == text or c == vocab.library.decode(b)) for a, b, c, text in zip(ids, theirs, decoded, texts)]
        added = [pa.array(ids, pa.list_(pa.int32())), pa.array(decoded, pa.string()), pa.array(agrees, pa.bool_())]
        yield pa.RecordBatch.from_arrays([batch.column(0), *added], ["doc_id", "ids", "decoded", "agrees"])


def encode_pieces(docs: DataFrame, model_file: str) -> DataFrame:
    """``doc_id`` of every row with the ``ids`` of its ``text``, the ``decoded`` text and ``agrees``.

    ``model_file`` must be readable on every executor.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        lambda rows: _encode(rows, model_file), f"doc_id {kind}, ids array<int>, decoded string, agrees boolean"
    )
