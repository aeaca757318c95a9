"""Spelling variants: words one edit apart, found by products of letter-count matrices.

One edit changes the letter counts of a word by one letter (inserted or
deleted) or two (replaced), so near words have count vectors at a squared
distance of at most two and lengths that differ by at most one. Words are put
into blocks by how many letters of each of six classes they have; an edit moves
a word to one of 22 blocks at most, and only such blocks are multiplied.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopsignals.llm.storage import materialize

_RUN = re.compile("[A-Za-zÀ-ÿ]+")
_LETTERS = "abcdefghijklmnopqrstuvwxyz" + "".join(map(chr, range(0xC0, 0x100)))
_CLASSES = 6
#: Letters in a block of words: bounds a task's memory and what one row carries.
_BLOCK_LETTERS = 40_000


def lower_ascii(text: str) -> str:
    """The text with only A-Z in lower case."""
    return text.encode("utf-8", "surrogatepass").lower().decode("utf-8", "surrogatepass")


def word_counts(texts: DataFrame, min_length: int = 7, min_count: int = 2) -> DataFrame:
    """``word`` and ``n``, how often it stands in the column ``text`` of all rows.

    Words are maximal runs of Latin letters up to U+00FF, with A-Z in lower
    case. Shorter and rarer ones are left out; null texts have no words and
    repeated rows count. Each batch is counted before anything is shuffled.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            words: Counter[str] = Counter()
            for text in rows["text"]:
                if text:
                    words.update(_RUN.findall(lower_ascii(text)))
            long = [(w, n) for w, n in words.items() if len(w) >= min_length]
            yield pd.DataFrame(long, columns=["word", "n"])

    counted = texts.select("text").mapInPandas(count, "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n")).filter(F.col("n") >= min_count)


def _class_counts(word: Column) -> Column:
    """How many letters of each class the word has; letters are dealt to the classes by code point."""
    members = ["".join(c for c in _LETTERS if ord(c) % _CLASSES == k) for k in range(_CLASSES)]
    return F.array(*[F.length(word) - F.length(F.translate(word, m, "")) for m in members])


def _moves() -> list[list[int]]:
    """How an edit changes the class counts: not at all, one letter for another, or one letter more."""
    unit = np.eye(_CLASSES, dtype=int)
    replaced = [unit[i] - unit[j] for i in range(_CLASSES) for j in range(i)]
    return [m.tolist() for m in [unit[0] * 0, *replaced, *unit]]


def _blocks(words: DataFrame) -> DataFrame:
    """Words of equal class counts side by side, in blocks of a bounded size."""
    placed = words.withColumn("classes", _class_counts(F.col("word")))
    letters = F.sum(F.length("word").cast("long"))
    crowded = placed.groupBy("classes").agg(F.ceil(letters / _BLOCK_LETTERS).alias("parts")).filter("parts > 1")
    part = F.pmod(F.xxhash64("word"), F.coalesce("parts", F.lit(1)))
    return (placed.join(crowded, "classes", "left").groupBy("classes", part.alias("part"))
            .agg(F.collect_list(F.struct("word", "n")).alias("rows"))
            .select("classes", "part", F.element_at("rows.word", 1).alias("first"),
                    F.array_join("rows.word", "").alias("letters"), F.col("rows.n").alias("n")))


def _codes(letters: str, width: int) -> np.ndarray:
    return np.frombuffer(letters.encode("latin-1"), np.uint8).reshape(-1, width)


def _letter_counts(codes: np.ndarray) -> np.ndarray:
    """Counts of letters by their low five bits: letters that share them count as one."""
    cells = (codes & 31) + 32 * np.arange(len(codes))[:, None]
    return np.bincount(cells.ravel(), minlength=32 * len(codes)).reshape(-1, 32).astype(np.float32)


def _one_edit(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Which rows of ``a`` become those of ``b`` by one replaced or one inserted letter."""
    if a.shape[1] == b.shape[1]:
        return (a != b).sum(1) == 1
    width = a.shape[1]
    ahead = np.ones((len(a), width + 1), bool)
    behind = ahead.copy()
    ahead[:, 1:] = np.logical_and.accumulate(a == b[:, :-1], axis=1)
    behind[:, :-1] = np.logical_and.accumulate((a == b[:, 1:])[:, ::-1], axis=1)[:, ::-1]
    return (ahead & behind).any(1)


def near_rows(a: np.ndarray, b: np.ndarray | None = None, step: int = 512) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row numbers of words in ``a`` and ``b`` that are one edit apart.

    Both hold one word a row as Latin-1 codes, those of ``b`` as long or one
    longer; without ``b``, the words of ``a`` are compared with each other.
    """
    counts = _letter_counts(a)
    others, other = (counts, a) if b is None else (_letter_counts(b), b)
    squares = (others * others).sum(1)
    for k in range(0, len(a), step):
        part = counts[k:k + step]
        distance = squares - 2 * (part @ others.T) + (part * part).sum(1)[:, None]
        i, j = np.divmod(np.flatnonzero(distance <= 2), len(other))
        i += k
        if b is None:
            i, j = i[i < j], j[i < j]
        for c in range(0, len(i), 100_000):
            x, y = i[c:c + 100_000], j[c:c + 100_000]
            near = _one_edit(a[x], other[y])
            yield x[near], y[near]


def near_words(words: DataFrame) -> DataFrame:
    """Every pair of words one edit apart, in both orders: ``word``, ``near``, ``near_n``.

    ``words`` has distinct ``word`` values of Latin letters up to U+00FF and ``n``.
    """
    # few bytes, much work: without many files, few tasks would share the products
    tasks = int(words.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    blocks = materialize(_blocks(words).repartition(tasks), "letter-blocks")
    moves = F.array(*[F.array(*map(F.lit, m)) for m in _moves()])
    left = blocks.withColumn("move", F.explode(moves)).select(
        F.zip_with("classes", "move", lambda c, m: c + m).alias("classes"), F.col("classes").alias("from_classes"),
        F.col("part").alias("a_part"), F.length("first").alias("a_width"),
        F.col("letters").alias("a"), F.col("n").alias("a_n"))
    same = F.col("classes") == F.col("from_classes")
    pairs = left.join(blocks, "classes").filter(~same | (F.col("a_part") <= F.col("part"))).select(
        "a", "a_n", "a_width", F.when(~same | (F.col("a_part") < F.col("part")), F.col("letters")).alias("b"),
        F.col("n").alias("b_n"), F.length("first").alias("b_width"))

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words, near, near_n = [], [], []
        for rows in batches:
            for a, a_n, a_width, b, b_n, b_width in rows.itertuples(index=False):
                first = _codes(a, a_width)
                second = None if b is None else _codes(b, b_width)
                b = b or a
                for i, j in near_rows(first, second):
                    x = [a[k:k + a_width] for k in (i * a_width).tolist()]
                    y = [b[k:k + b_width] for k in (j * b_width).tolist()]
                    words += x + y
                    near += y + x
                    near_n += [*b_n[j].tolist(), *a_n[i].tolist()]
                    if len(words) > 50_000:
                        yield pd.DataFrame({"word": words, "near": near, "near_n": near_n})
                        words, near, near_n = [], [], []
        yield pd.DataFrame({"word": words, "near": near, "near_n": near_n})

    return pairs.mapInPandas(compare, "word string, near string, near_n long")


def group_variants(words: DataFrame, times: int = 10) -> DataFrame:
    """Every word with the frequent word that it seems to be a variant of.

    ``words`` has distinct ``word`` values and ``n``. A word's ``form`` is the
    most frequent word one edit away (ties: the first in code-point order), if it is at
    least ``times`` as frequent, else null; ``form_n`` is its count. ``root``
    is the last word reached from form to form, the word itself without one.
    ``n_near`` counts the words one edit away. An empty table stays empty.
    """
    words = materialize(words.select("word", "n"), "words")
    best = near_words(words).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("n"), "near")).alias("best"))
    has_form = -F.col("best.n") >= times * F.col("n")
    found = materialize(words.join(best, "word", "left").select(
        "word", F.when(has_form, F.col("best.near")).alias("form"), "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(has_form, -F.col("best.n")).alias("form_n")), "forms")
    forms = found.filter("form is not null").select(F.col("word").alias("root"), F.col("form").alias("next"))
    rooted = found.withColumn("root", F.coalesce("form", "word"))
    # each form is ``times`` as frequent as the word before it, which bounds the way to the root
    top, least = words.agg(F.max("n"), F.min("n")).first()
    while top and least * times * times <= top:
        rooted = rooted.join(forms, "root", "left").withColumn("root", F.coalesce("next", "root")).drop("next")
        least *= times
    return rooted.select("word", "form", "root", "n", "n_near", "form_n")
