"""Packing of token sequences into fixed windows, planned by non-negative least squares."""

from __future__ import annotations

import os
import re
import zlib
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window
from tokenizers import Tokenizer

from shopsignals.llm.storage import materialize

#: White space as the tokenizer's normalizer sees it (Python's own also has \x1c to \x1f).
_WORD = re.compile(r"[^\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+")
#: Characters whose white space or lower case Python may see otherwise than the tokenizer.
_ODD = re.compile("[\x1c-\x1f\u0100-\U0010ffff]")
_WIDE = re.compile("[\u0100-\U0010ffff]")
_MARKS = ".,;:!?%$#&*"
#: Byte-level vocabularies write a byte as its Latin-1 character if that prints, else as the next one from U+0100 on.
_BYTES = {b: 256 + n for n, b in enumerate([*range(33), *range(127, 161), 173])}


#: From a histogram of lengths and a window to the places of all pieces; see ``plan_windows``.
Plan = Callable[[np.ndarray, int], list[tuple[int, int, int, int, int, int]]]


class WordEncoder:
    """Ids of whole texts for a byte-level tokenizer that drops white space and case.

    Such a tokenizer encodes every run between white space by itself, and
    letters apart from marks, so ids of runs seen before are looked up.
    ``most`` bounds the runs remembered: when so many are new, those not used
    since the last time are forgotten.
    """

    def __init__(self, tokenizer_json: str, most: int = 400_000):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.model = self.tokenizer.model
        self.most = most
        self.known: dict[str, bytes] = {}
        self.before: dict[str, bytes] = {}

    def __call__(self, text: str) -> bytes:
        """The ids, as little-endian unsigned 32-bit numbers."""
        words = _WORD.findall(text) if _ODD.search(text) else text.lower().split()
        try:
            return b"".join([self.known[w] for w in words])
        except KeyError:
            if len(self.known) > self.most:
                self.known, self.before = {}, self.known
            for w in set(words).difference(self.known):
                self._ids(w)
            return b"".join([self.known[w] for w in words])

    def _ids(self, word: str) -> bytes:
        ids = self.known.get(word)
        if ids is None:
            ids = self.known[word] = self.before.get(word) or self._encode(word)
        return ids

    def _encode(self, word: str) -> bytes:
        """The ids of one word; marks after a letter or digit are encoded apart from it."""
        core = word.rstrip(_MARKS)
        if core != word and core[-1:].isalnum():
            return self._ids(core) + self._ids(word[len(core):])
        if word.isalpha() and word.islower() and not _WIDE.search(word):
            # lower-case letters need none of the tokenizer's steps before its model
            letters = word if word.isascii() else word.encode().decode("latin-1").translate(_BYTES)
            ids = [t.id for t in self.model.tokenize(letters)]
        else:
            ids = self.tokenizer.encode(word, add_special_tokens=False).ids
        return array("I", ids).tobytes()


@lru_cache(maxsize=2)
def _encoder(tokenizer_json: str) -> WordEncoder:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return WordEncoder(tokenizer_json)


def token_pieces(docs: DataFrame, tokenizer_path: str, end_id: int, window: int, keep_ids: bool = False) -> DataFrame:
    """Encode each text, add ``end_id`` and cut the ids every ``window`` ids.

    Returns a row per piece: ``doc_id``, ``doc_tokens``, ``start``, ``length``,
    ``ids_crc32`` and, with ``keep_ids``, ``ids`` (little-endian unsigned
    32-bit numbers). A null text is an empty one: one piece with ``end_id``.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())
    end = np.array([end_id], "<u4").tobytes()

    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        ids_of = _encoder(shared.value)
        for texts in batches:
            out = []
            for text in texts:
                ids = ids_of(text or "") + end
                cuts = [(k, ids[k:k + 4 * window]) for k in range(0, len(ids), 4 * window)]
                out.append([{"doc_tokens": len(ids) // 4, "start": k // 4, "length": len(x) // 4,
                             "ids_crc32": zlib.crc32(x)} | ({"ids": x} if keep_ids else {}) for k, x in cuts])
            yield pd.Series(out)

    kind = "doc_tokens: long, start: long, length: long, ids_crc32: long" + ", ids: binary" * keep_ids
    return docs.select("doc_id", F.explode(F.pandas_udf(encode, f"array<struct<{kind}>>")("text")).alias("p")).select(
        "doc_id", "p.*")


def combinations(lengths: np.ndarray, window: int, partners: int = 8) -> np.ndarray:
    """Up to three of the lengths that fill a window exactly, as rows padded with 0.

    All pairs are listed; triples join each length with ``partners`` others
    spread over the lengths, so the list stays within a few times the window.
    """
    have = np.zeros(window + 1, bool)
    have[lengths] = True
    rest = window - lengths
    pairs = np.stack([lengths, rest, np.zeros_like(rest)], 1)[have[rest] & (lengths >= rest) & (rest > 0)]
    second = np.unique(np.quantile(lengths, np.linspace(0.02, 0.98, partners)).astype(int)) if len(lengths) else lengths
    second = np.array([lengths[np.searchsorted(lengths, s)] for s in second], lengths.dtype)
    a, b = (x.ravel() for x in np.meshgrid(lengths, second, indexing="ij"))
    c = window - a - b
    fits = c > 0
    fits[fits] = have[c[fits]]
    triples = np.stack([a, b, c], 1)[fits]
    whole = np.array([[window, 0, 0]])[:int(have[window])]
    return np.unique(np.sort(np.concatenate([whole, pairs, triples]), axis=1)[:, ::-1], axis=0)


def repeat_counts(combos: np.ndarray, histogram: np.ndarray, steps: int = 400) -> np.ndarray:
    """How often to use each combination: least squares against the histogram, none below 0.

    Accelerated projected gradient; a combination touches three lengths at
    most, so a step costs a few passes over the list.
    """
    n = len(histogram)
    use = np.bincount(combos.ravel(), minlength=n)
    use[0] = 0
    x = y = np.zeros(len(combos))
    rate, t = 1 / max(1, 3 * 3 * use.max()), 1.0
    for _ in range(steps):
        made = sum(np.bincount(combos[:, k], y, n) for k in range(3))
        off = made - histogram
        off[0] = 0
        new = np.maximum(0, y - rate * off[combos].sum(1))
        s = (1 + (1 + 4 * t * t) ** 0.5) / 2
        x, y, t = new, new + (t - 1) / s * (new - x), s
    return x


def plan_windows(histogram: np.ndarray, window: int) -> list[tuple[int, int, int, int, int, int]]:
    """Where the pieces of each length go: (length, first, last, sequence, offset, each).

    ``histogram[n]`` is the number of pieces of length n. Pieces of a length
    are numbered; those from ``first`` to before ``last`` go ``each`` to a
    sequence, from ``sequence`` on, side by side from ``offset``. Repeat counts of the
    combinations are rounded down. What is left is packed greedily: the
    longest piece, then whatever still fits, as often as all its lengths last.
    Either part takes steps by the number of lengths, not of pieces.
    """
    left, taken = histogram.astype(np.int64), np.zeros(len(histogram), np.int64)
    left[0] = 0
    slots, sequence = [], 0

    def place(lengths: dict[int, int], times: int) -> None:
        nonlocal sequence
        offset = 0
        for n, each in lengths.items():
            slots.append((n, int(taken[n]), int(taken[n]) + each * times, sequence, offset, each))
            taken[n] += each * times
            left[n] -= each * times
            offset += n * each
        sequence += times

    combos = combinations(np.nonzero(left)[0], window)
    for combo, count in zip(combos.tolist(), repeat_counts(combos, left)):
        lengths = {n: combo.count(n) for n in combo if n}
        times = min([int(count + 1e-6), *(int(left[n]) // k for n, k in lengths.items())])
        if times:
            place(lengths, times)
    while left.any():
        room, lengths = window, {}
        while room > 0 and len(fits := np.nonzero(left[:room + 1])[0]):
            n = int(fits[-1])
            if n in lengths:
                fits = [m for m in fits if m not in lengths]
                if not fits:
                    break
                n = int(fits[-1])
            lengths[n] = int(min(room // n, left[n]))
            room -= n * lengths[n]
        place(lengths, min(int(left[n]) // k for n, k in lengths.items()))
    return slots


def pack(pieces: DataFrame, window: int, plan: Plan = plan_windows) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces of at most ``window`` ids.

    Only the histogram of lengths (``window`` numbers) reaches the driver, and
    only the plan goes back. Pieces of one length are numbered in
    hashed groups, so a length that most pieces share is no single task's work.
    Repeated rows are pieces of their own; an empty table stays empty.
    """
    spark = pieces.sparkSession
    histogram = np.zeros(window + 1, np.int64)
    for length, n in pieces.groupBy("length").count().collect():
        histogram[length] = n
    slots = spark.createDataFrame(
        plan(histogram, window),
        "of_length long, first long, last long, first_sequence long, first_offset long, each long")
    groups = max(1, int(histogram.sum() ** 0.5))
    dealt = pieces.withColumn("_group", F.pmod(F.xxhash64("doc_id", "start"), F.lit(groups)))
    before = Window.partitionBy("length").orderBy("_group").rowsBetween(Window.unboundedPreceding, -1)
    sizes = dealt.groupBy("length", "_group").count().select(
        "length", "_group", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_before"))
    within = Window.partitionBy("length", "_group").orderBy("doc_id", "start")
    numbered = (dealt.withColumn("_row", F.row_number().over(within) - 1).join(sizes, ["length", "_group"])
                .withColumn("_n", F.col("_row") + F.col("_before")))
    k = F.col("_n") - F.col("first")
    return (numbered.join(F.broadcast(slots), (F.col("length") == F.col("of_length"))
                          & (F.col("_n") >= F.col("first")) & (F.col("_n") < F.col("last")))
            .select(*pieces.columns,
                    (F.col("first_sequence") + F.floor(k / F.col("each"))).alias("sequence_id"),
                    (F.col("first_offset") + k % F.col("each") * F.col("length")).alias("offset")))


def pack_documents(docs: DataFrame, tokenizer_path: str, end_id: int = 2, window: int = 4096,
                   keep_ids: bool = False) -> DataFrame:
    """Encode documents and pack their ids into sequences of ``window`` ids.

    A document longer than the window is cut every ``window`` ids; nothing
    else is cut. See ``token_pieces`` and ``pack`` for the columns and for
    null texts, repeated rows and empty tables.
    """
    return pack(materialize(token_pieces(docs, tokenizer_path, end_id, window, keep_ids), "pieces"), window)
