"""Removal of passages that repeat across documents, by hashing units of lines."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopsignals.llm.storage import free_name, materialize

#: Marks that end a sentence or clause before white space, and those that end it anywhere.
_MARKS, _WIDE_MARKS = ".!?,;:", "。！？，；：、．؟،؛۔।॥"
#: A unit is a line, or a sentence or clause of a line, with the white space after it.
_UNIT = re.compile(rf"[^\n{_MARKS}{_WIDE_MARKS}]*(?:[{_MARKS}](?!\s)[^\n{_MARKS}{_WIDE_MARKS}]*)*"
                   rf"(?:[{_MARKS}{_WIDE_MARKS}]|\n|$)\s*")
#: A letter of a script without spaces (Thai to Khmer, kana, Chinese characters) counts as a word.
_UNSPACED = "\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff"
_WORD = re.compile(rf"[{_UNSPACED}]|[^\s{_UNSPACED}]+")
_WHOLE = 3


def units(text: str) -> list[str]:
    """Cut a text into lines and their sentences; joined, they are the text."""
    return [u for u in _UNIT.findall(text) if u]


def _words(unit: str) -> list[str]:
    return unit.lower().split() if unit.isascii() else _WORD.findall(unit.lower())


def unit_digests(text: str | None) -> np.ndarray:
    """A 64-bit digest per unit, equal for units that differ in case or space.

    A unit of fewer than three words says nothing alone: it only equals another after the same unit.
    """
    digests, before = [], b""
    for unit in units(text or ""):
        words = _words(unit)
        said = " ".join(words).encode("utf-8", "surrogatepass")
        digest = xxhash.xxh64(said if len(words) >= _WHOLE else before + said)
        before = digest.digest()
        digests.append(digest.intdigest())
    return np.array(digests, np.uint64).view(np.int64)


def repeated_spans(text: str, repeated: set[int], min_words: int) -> list[tuple[int, int]]:
    """Runs of repeated units, as code point offsets (start, end).

    Short units never start a run. One that is not repeated stays in the text, but
    the run goes on after it. A run counts when its repeated units have ``min_words`` words together.
    """
    spans, run, words, at = [], [], 0, 0
    for k, unit in enumerate([*units(text), None]):
        n = 0 if unit is None else len(_words(unit))
        if k in repeated and (run or n >= _WHOLE):
            if run and run[-1][1] == at:
                run[-1] = (run[-1][0], at + len(unit))
            else:
                run.append((at, at + len(unit)))
            words += n
        elif unit is None or n >= _WHOLE:
            if words >= min_words:
                spans += run
            run, words = [], 0
        at += len(unit or "")
    return spans


def drop_repeated_passages(docs: DataFrame, min_words: int = 25) -> DataFrame:
    """Cut out passages that an earlier document has already.

    Every line is cut into sentences and clauses; units that differ only in case or white
    space are equal. Of equal units the one in the smallest doc_id (and there
    the first) is kept. Others go when they stand in a run of such units of at
    least ``min_words`` words. Returns the columns of ``docs``, with ``text``
    without the removed passages, and ``removed``: their start and end in the
    original text (code points, end exclusive).

    A null or empty text stays as it is, and so does a row with a null doc_id.
    Rows that repeat a doc_id count as one document and get the same cuts.
    """
    columns = [c for c in docs.columns if c != "removed"]

    def digest(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([unit_digests(t) for t in texts])

    seen = materialize(
        docs.filter("doc_id is not null and text <> ''").select(
            "doc_id", F.pandas_udf(digest, "array<long>")("text").alias("units")), "units")
    each = seen.select("doc_id", F.posexplode("units").alias("unit", "digest"))
    shared = (each.groupBy("digest").agg(F.min("doc_id").alias("first"), F.count("*").alias("n"))
              .filter("n > 1").drop("n"))
    later = (each.join(shared, "digest")
             .groupBy("doc_id").agg(
                 F.collect_list(F.when(F.col("doc_id") != F.col("first"), F.col("unit"))).alias("copies"),
                 F.collect_list(F.when(F.col("doc_id") == F.col("first"), F.struct("digest", "unit"))).alias("own")))
    # within the first document, every occurrence but the first is a copy
    id_, again, cut_ = (free_name(docs, name) for name in ("_id", "_again", "_cut"))
    later = later.select(F.col("doc_id").alias(id_), F.struct(
        "copies", F.transform("own", lambda x: x["digest"]).alias("own_digests"),
        F.transform("own", lambda x: x["unit"]).alias("own_units")).alias(again))

    def cut(batches: Iterator[tuple[pd.Series, ...]]) -> Iterator[pd.DataFrame]:
        for texts, copies, digests, places in batches:
            out = []
            for text, far, ds, us in zip(texts, copies, digests, places):
                if text is None or far is None:
                    out.append((text, []))
                    continue
                repeated, first = set(map(int, far)), {}
                for u, d in sorted(zip(us, ds)):
                    if first.setdefault(d, u) != u:
                        repeated.add(int(u))
                spans = repeated_spans(text, repeated, min_words)
                at, kept = 0, []
                for start, end in spans:
                    kept.append(text[at:start])
                    at = end
                out.append(("".join(kept) + text[at:], [{"start": s, "end": e} for s, e in spans]))
            yield pd.DataFrame(out, columns=["text", "removed"])

    done = F.pandas_udf(cut, "text string, removed array<struct<start: long, end: long>>")
    found = (docs.select(*columns).join(later, F.col("doc_id") == F.col(id_), "left")
             .withColumn(cut_, done("text", f"{again}.copies", f"{again}.own_digests", f"{again}.own_units")))
    return found.select(*(F.col(f"{cut_}.text").alias("text") if c == "text" else F.col(c) for c in columns),
                        F.col(f"{cut_}.removed").alias("removed"))
