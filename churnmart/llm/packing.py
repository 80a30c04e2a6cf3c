"""Packing token sequences by a configuration linear program.

A configuration is a choice of lengths that fit one sequence. Which ones to use,
and how often, is a linear program over the histogram of lengths: multiplicative
weights price the lengths still uncovered, and a knapsack by dynamic programming
finds the configuration worth most at these prices, until every length is covered.
The solution is rounded, and what is left is packed best fit first. All of this sees lengths and counts only, so its cost does not grow
with the corpus; the plan is then applied to the pieces by their numbers within
each length.
"""

from __future__ import annotations

import math
import os
import re
import zlib
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from churnmart.llm.common import number_rows, read, stored, text_slices

CAPACITY = 4096
END = 1  # the id that ends a document
GROUPS = 32  # groups of near lengths, each with one length in a round's knapsack
CACHED_WORDS = 1_000_000  # words and parts of words that a worker remembers the ids of

# Words in which the tokenizer cuts exactly between letters, digits and the rest, whatever stands beside them.
_PLAIN = re.compile("[!-&(-~À-ÖØ-öø-ÿ]+").fullmatch
_PARTS = re.compile("[a-zß-öø-ÿ]+|[0-9]|[^a-zß-öø-ÿ0-9]+").findall
_STOPS = re.compile(rb"(?<=[a-z])([,.]) ").sub
_RUN = re.compile(rb"[\x00-\x08\x0e-\x1f!-/:-@[-`{-\xff][,.] ").search  # a comma or full stop that may go on a run of other signs


def _spaced(text: bytes) -> bytes:
    """A text with the same ids, but fewer distinct words: A-Z in lower case, and commas and full stops by themselves."""
    if b"<|" not in text:  # special tokens are told by their case
        text = text.lower()
    text = text.replace(b"\n", b" ")
    return _STOPS(rb" \1 ", text) if _RUN(text) else text.replace(b", ", b" , ").replace(b". ", b" . ")


class Encoder:
    """Ids of whole texts, with each distinct word encoded once.

    The tokenizer drops white space and never joins what it separates, so a
    text's ids are those of its words in a row.
    """

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        ends = [0] * self.tokenizer.get_vocab_size()
        for token, i in self.tokenizer.get_vocab().items():
            ends[i] = token.endswith("</w>")
        self.ends = np.array(ends, bool)
        self.words: dict[str, bytes] = {"": b""}

    def _encode(self, texts: list[str]) -> list[bytes]:
        return [np.array(e.ids, "<u4").tobytes() for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, new: list[str]) -> None:
        """Encode many parts as one text, cut at the ids that end a part."""
        for i in range(0, len(new), 2000):
            some = new[i : i + 2000]
            ids = np.frombuffer(self._encode([" ".join(some)])[0], "<u4")
            cuts = np.flatnonzero(self.ends[ids]) + 1
            if len(cuts) == len(some):
                line, at = ids.tobytes(), [0, *(4 * cuts).tolist()]
                self.words.update(zip(some, (line[a:b] for a, b in zip(at, at[1:])), strict=True))
            else:
                self.words.update(zip(some, self._encode(some), strict=True))

    def encode(self, texts: list[bytes]) -> list[bytes]:
        """The ids of each UTF-8 text as little-endian 32-bit integers, with END after them."""
        if len(self.words) > CACHED_WORDS:
            self.words = {"": b""}
        split = [_spaced(t).decode().split(" ") for t in texts]
        new = set().union(*split) - self.words.keys()
        letters = {w for w in new if w.isascii() and w.isalpha() and w.islower()}
        other = new - letters
        plain = {w: _PARTS(w.lower()) for w in other if _PLAIN(w) and "<|" not in w}
        self._learn(list(letters.union(*plain.values()) - self.words.keys()))
        word, end = self.words.__getitem__, np.array([END], "<u4").tobytes()
        self.words.update([(w, b"".join(map(word, p))) for w, p in plain.items()])
        other = [w for w in other if w not in plain]
        self.words.update(zip(other, self._encode(other), strict=True))
        return [b"".join(map(word, w)) + end for w in split]


@lru_cache(maxsize=1)
def encoder_of(definition: str) -> Encoder:
    """The worker's encoder, which keeps what it has learned from one task to the next."""
    return Encoder(definition)


def token_pieces(docs: DataFrame, tokenizer_file: str, capacity: int = CAPACITY, with_ids: bool = False) -> DataFrame:
    """The documents' token sequences, cut only where longer than ``capacity``.

    One row per piece: ``doc_id``, ``piece`` from 0, ``start`` (ids before it),
    ``length``, ``ids_crc32``, and on request the ``ids``. A null text is empty and
    has the end id only. Rows that repeat an id are documents of their own.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = docs.sparkSession.sparkContext.broadcast(f.read())  # one vocabulary

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoder_of(definition.value)
        for part, texts in text_slices(batches):
            rows, of = [], []
            for i, ids in enumerate(encoder.encode([t or b"" for t in texts])):
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    own = ids[at : at + 4 * capacity]
                    of.append(i)
                    rows.append((piece, at // 4, len(own) // 4, zlib.crc32(own), np.frombuffer(own, "<u4") if with_ids else None))
            piece, start, length, crc, ids = zip(*rows, strict=True)
            columns = [part.column("doc_id").take(pa.array(of)), pa.array(piece, pa.int32()), *(pa.array(c, pa.int64()) for c in (start, length, crc))]
            names = ["doc_id", "piece", "start", "length", "ids_crc32"]
            if with_ids:
                columns, names = [*columns, pa.array(ids, pa.list_(pa.int64()))], [*names, "ids"]
            yield pa.RecordBatch.from_arrays(columns, names)

    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, piece int, start long, length long, ids_crc32 long" + ", ids array<long>" * with_ids
    return docs.select("doc_id", "text").mapInArrow(cut, schema)


def best_configuration(lengths: np.ndarray, prices: np.ndarray, counts: np.ndarray, capacity: int) -> Counter[int]:
    """The lengths, as indices with their numbers, that fit ``capacity`` and are worth most: a knapsack with ``counts`` of each."""
    worth = np.zeros(capacity + 1)
    steps = []
    for i, (length, price, most) in enumerate(zip(lengths.tolist(), prices.tolist(), np.minimum(counts, capacity // lengths).tolist(), strict=True)):
        number = 1
        while most:  # 1, 2, 4, ... and the rest add up to every number
            number = min(number, most)
            with_them = worth[: -number * length] + number * price
            better = with_them > worth[number * length :]
            worth[number * length :][better] = with_them[better]
            steps.append((i, number, number * length, better))
            most, number = most - number, 2 * number
    taken: Counter[int] = Counter()
    room = capacity
    for i, number, size, better in reversed(steps):
        if room >= size and better[room - size]:
            taken[i] += number
            room -= size
    return taken


Pattern = tuple[int, tuple[tuple[int, int], ...]]  # how many sequences hold these (length, number) pairs


def _fractional(lengths: np.ndarray, counts: np.ndarray, capacity: int) -> list[tuple[float, Counter[int]]]:
    """Configurations and their amounts, which together hold all there is of every length.

    Each round uses up a length, so there are at most as many rounds as lengths.
    """
    covered = np.zeros(len(lengths))  # share of each length's pieces
    used, left = [], np.arange(len(lengths))
    while len(left):
        some = np.array([near[covered[near].argmin()] for near in np.array_split(left, min(GROUPS, len(left)))])
        # A length is worth its tokens, and less the more of it is covered; short ones are kept to fill later sequences.
        prices = lengths[some] * np.exp(-covered[some]) * (1 + 0.03 * lengths[some] / capacity)
        taken = Counter({int(some[i]): n for i, n in best_configuration(lengths[some], prices, counts[some], capacity).items()})
        index, number = np.array(list(taken)), np.array(list(taken.values()))
        amounts = counts[index] * (1 - covered[index]) / number
        used.append((float(amounts.min()), taken))
        covered[index] += amounts.min() * number / counts[index]
        covered[index[amounts.argmin()]] = 1
        left = left[covered[left] < 1 - 1e-9]
    return used


def _best_fit(lengths: np.ndarray, counts: np.ndarray, capacity: int) -> list[Pattern]:
    """Longest first, each length into the fullest sequences that can take it; like sequences are handled together."""
    spaces: dict[int, list[Pattern]] = {0: []}
    for length, count in sorted(zip(lengths.tolist(), counts.tolist(), strict=True), reverse=True):
        for room in [*sorted(r for r in spaces if r >= length), capacity]:
            each = room // length
            groups = spaces.pop(room, []) if room < capacity else []
            while count and (groups or room == capacity):
                many, held = groups.pop() if groups else (-(-count // each), ())
                full = min(many, count // each)
                rest = count - full * each if full < many else 0
                for number, taken in ((full, each), (1, rest)):
                    if number and taken:
                        spaces.setdefault(room - taken * length, []).append((number, (*held, (length, taken))))
                if left := many - full - (rest > 0):
                    groups.append((left, held))
                count -= full * each + rest
            if groups:
                spaces.setdefault(room, []).extend(groups)
            if not count:
                break
    return [p for patterns in spaces.values() for p in patterns]


def _rounded(used: list[tuple[float, Counter[int]]], lengths: np.ndarray, counts: np.ndarray, capacity: int, room: int, share: float) -> list[Pattern]:
    """Whole sequences for ``share`` of the configurations that leave at most ``room`` tokens free, and best fit for what is left."""
    left, patterns = counts.copy(), []
    for amount, taken in used:
        index, number = np.array(list(taken)), np.array(list(taken.values()))
        many = min(math.ceil(share * amount - 1e-6), int((left[index] // number).min()))
        if many and capacity - lengths[index] @ number <= room:
            left[index] -= many * number
            patterns.append((many, tuple(zip(lengths[index].tolist(), number.tolist(), strict=True))))
    return patterns + _best_fit(lengths[left > 0], left[left > 0], capacity)


def plan(histogram: dict[int, int], capacity: int = CAPACITY) -> list[Pattern]:
    """Patterns that together hold every piece of the histogram exactly once.

    As much of the program's solution is used as needs no more sequences than best fit alone.
    """
    lengths = np.array(sorted(histogram), np.int64)
    counts = np.array([histogram[n] for n in lengths.tolist()], np.int64)
    used = _fractional(lengths, counts, capacity)
    direct = _best_fit(lengths, counts, capacity)
    for room, share in [(capacity, 1), (capacity // 1000, 1), *((0, tenths / 10) for tenths in range(10, 0, -1))]:
        rounded = _rounded(used, lengths, counts, capacity, room, share)
        if sum(n for n, _ in rounded) <= sum(n for n, _ in direct):
            return rounded
    return direct


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """The pieces with ``sequence_id`` and ``offset``, in few sequences of at most ``capacity`` tokens.

    ``pieces`` needs ``doc_id``, ``piece`` and ``length`` and keeps its other columns.
    """
    histogram = {r.length: r["count"] for r in pieces.groupBy("length").count().collect()}  # a row per length
    starts, rows, used, sequence = [], [], Counter(), 0
    for many, held in plan(histogram, capacity):
        offset = 0
        for length, number in held:
            starts.append((length, used[length]))
            rows.append((used[length], number, sequence, offset))
            used[length] += many * number
            offset += length * number
        sequence += many
    order = sorted(range(len(starts)), key=starts.__getitem__)
    lengths, firsts = np.array([starts[i] for i in order], np.int64).reshape(-1, 2).T
    table = np.array([rows[i] for i in order], np.int64).reshape(-1, 4)

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        size, number = length.to_numpy(), rank.to_numpy()
        at = np.empty(len(size), np.int64)
        for n in np.unique(size):
            own, low, high = size == n, *np.searchsorted(lengths, [n, n + 1])
            at[own] = low + np.searchsorted(firsts[low:high], number[own], side="right") - 1
        first, each, sequence, offset = table[at].T
        return pd.DataFrame({"sequence_id": sequence + (number - first) // each, "offset": offset + (number - first) % each * size})

    ranked = number_rows(pieces, "length", ["doc_id", "piece", "ids_crc32"], "_rank")
    return ranked.withColumn("_place", place("length", "_rank")).select(*pieces.columns, "_place.sequence_id", "_place.offset")


def pack_documents(docs: DataFrame, tokenizer_file: str, capacity: int = CAPACITY) -> DataFrame:
    return pack(stored(token_pieces(docs, tokenizer_file, capacity), "pieces"), capacity)


def packing_query(spark: SparkSession, folder: str) -> DataFrame:
    return pack_documents(read(spark, folder, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
