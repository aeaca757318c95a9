"""Byte-level BPE over a table of distinct words."""

from __future__ import annotations

import hashlib
import json
import os
import re
import struct
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer, pre_tokenizers

#: A single space between two words; a byte-level tokenizer never merges across it.
_GAP = re.compile(r"(?<=\S) (?=\S)")
#: How byte-level tokenizers split a text before merging.
_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Texts handled together.
_AT_ONCE = 100


def load_tokenizer(tokenizer_json: str) -> Tokenizer:
    """The tokenizer without truncation and padding, on one thread."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


class WordEncoder:
    """Ids of single words, each with a space before it.

    Where ids follow the order of the merges, as they do in most byte-level
    vocabularies, a leaner library gives the same ids. Words that hold a
    special token always take the tokenizer itself.
    """

    def __init__(self, tokenizer_json: str):
        self.tokenizer = load_tokenizer(tokenizer_json)
        self.known: dict[str, bytes] = {}
        data = json.loads(tokenizer_json)
        self.special = [t["content"] for t in data["added_tokens"]]
        vocab = data["model"]["vocab"]
        merged = [vocab["".join(m if isinstance(m, list) else m.split(" "))] for m in data["model"]["merges"]]
        self.fast = None
        if merged == sorted(merged) and not data["normalizer"]:
            pieces = piece_table(tokenizer_json)
            special = {t["id"] for t in data["added_tokens"]}
            ranks = {pieces[n]: n for n in vocab.values() if n not in special}
            self.fast = tiktoken.Encoding("words", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens={})

    def encode(self, text: str) -> bytes:
        """Ids of a text, as little-endian unsigned 32-bit numbers."""
        if self.fast and not any(t in text for t in self.special):
            ids = self.fast.encode_ordinary(text)
        else:
            ids = self.tokenizer.encode(text, add_special_tokens=False).ids
        return struct.pack(f"<{len(ids)}I", *ids)

    def learn(self, words: set[str], most: int = 500_000) -> None:
        """Encode the words not known yet; forget the others when they are too many."""
        if len(self.known) > most:
            self.known = {w: self.known[w] for w in words & self.known.keys()}
        self.known.update((w, self.encode(f" {w}")) for w in words - self.known.keys())


@lru_cache(maxsize=2)
def _worker_encoder(tokenizer_json: str) -> WordEncoder:
    return WordEncoder(tokenizer_json)


def word_table(docs: DataFrame, tokenizer_json: str, most: int = 100_000) -> DataFrame:
    """The ``most`` frequent words of all texts, each encoded once: ``word``, ``ids``.

    A word is what stands between single spaces; its ids are those after a
    space. Words are counted per batch before they are shuffled; a word met
    only once in a batch of thousands of texts is not frequent.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            words: Counter[str] = Counter()
            for text in rows.text:
                words.update((text or "").split(" "))
            often = [(w, n) for w, n in words.items() if n > 1]
            yield pd.DataFrame(often, columns=["word", "n"])

    counted = docs.select("text").mapInPandas(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    top = counted.orderBy(F.desc("n"), "word").limit(most).select("word")
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = _worker_encoder(shared.value)
        for rows in batches:
            yield pd.DataFrame({"word": rows.word, "ids": [encoder.encode(f" {w}") for w in rows.word]})

    return top.mapInPandas(encode, "word string, ids binary")


def piece_table(tokenizer_json: str) -> list[bytes]:
    """The bytes that each id stands for.

    Byte-level vocabularies write a byte as a printable character: itself where
    it has one, else the next free character from U+0100 on.
    """
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    signs = {chr(b): b for b in plain} | {
        chr(0x100 + n): b for n, b in enumerate(b for b in range(256) if b not in plain)}
    assert set(signs) == set(pre_tokenizers.ByteLevel.alphabet())
    data = json.loads(tokenizer_json)
    pieces = {n: bytes(signs[c] for c in piece) for piece, n in data["model"]["vocab"].items()
              if all(c in signs for c in piece)}
    pieces |= {t["id"]: t["content"].encode() for t in data["added_tokens"]}
    return [pieces.get(n, b"") for n in range(max(pieces) + 1)]


def encode_and_decode(docs: DataFrame, tokenizer_path: str, table_words: int = 100_000,
                      keep_ids: bool = False) -> DataFrame:
    """Encode whole texts and decode the ids again.

    Returns ``doc_id``, ``n_tokens``, ``ids_sha256`` (of the ids as
    little-endian unsigned 32-bit numbers), ``decoded_sha256`` (of the decoded
    text in UTF-8) and, with ``keep_ids``, ``ids`` and ``decoded``. A null text
    is an empty one, with no ids. Repeated rows give repeated results.

    The most frequent words are encoded once, and that table (bounded by
    ``table_words``) goes to every task, which puts the ids in each word's
    place. Rare words are encoded where they stand, once per worker while a
    bounded memory lasts. So texts never move between machines. Decoding looks
    each id up in the table of pieces, which is as large as the vocabulary.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        tokenizer_json = file.read()
    table = {r.word: bytes(r.ids) for r in word_table(docs, tokenizer_json, table_words).toLocalIterator()}
    context = docs.sparkSession.sparkContext
    shared = context.broadcast((tokenizer_json, table, piece_table(tokenizer_json)))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        text_json, frequent, pieces = shared.value
        encoder = _worker_encoder(text_json)
        encoder.known.update(frequent)
        for rows in batches:
            out = []
            for k in range(0, len(rows), _AT_ONCE):
                texts = [_GAP.split(t or "") for t in rows.text.iloc[k:k + _AT_ONCE]]
                encoder.learn(set().union(*texts))
                known = encoder.known
                for doc_id, (first, *words) in zip(rows.doc_id.iloc[k:k + _AT_ONCE], texts):
                    ids = encoder.encode(first) + b"".join([known[w] for w in words])
                    numbers = np.frombuffer(ids, "<u4").tolist()
                    decoded = b"".join([pieces[n] for n in numbers]).decode("utf-8", "replace")
                    row = (doc_id, len(numbers), hashlib.sha256(ids).hexdigest(),
                           hashlib.sha256(decoded.encode()).hexdigest())
                    out.append((*row, numbers, decoded) if keep_ids else row)
            frame = pd.DataFrame(out, columns=names)
            yield frame.astype({"doc_id": "Int64"})

    kind = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string" + (
        ", ids array<long>, decoded string" * keep_ids)
    names = [c.split()[0] for c in kind.split(", ")]
    return docs.select("doc_id", "text").mapInPandas(run, kind)
