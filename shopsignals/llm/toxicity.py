"""Toxicity scores by weak supervision: many voters, a label model, a linear classifier."""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Terms are hashed to this many bits.
_BITS = 22
#: Least log-likelihood ratio of a term that marks toxic rows.
_SURE = 13
_WORDS = re.compile(r"\w+")
#: Words that insult a person in everyday English.
INSULTS = frozenset("""
    ass asshole bastard bitch clown cretin crap creep damn disgusting dumb dumbass filth freak garbage idiot
    imbecile jerk loser moron pathetic pig psycho retard scum shit slut stupid trash ugly vermin whore worthless
""".split())
#: Patterns of abusive writing: threats, insults to "you", shouting.
PATTERNS = (
    re.compile(r"\b(?:kill|hurt|shoot|hang) (?:you|yourself|them)\b", re.I),
    re.compile(r"\byou(?:'re| are)? (?:an? |so |such an? )?(?:\w+ )?(?:idiot|moron|loser|stupid|trash|scum)\b", re.I),
    re.compile(r"\b(?:shut up|drop dead|get lost|go to hell)\b", re.I),
    re.compile(r"(?:\b[A-Z]{4,}\b\W*){6,}"),
)


def word_terms(word: str) -> set[int]:
    """Hashed terms of a lower-case word: itself and its first 3 to 6 letters.

    Beginnings stand for stems, so compounds and endings not seen before count.
    """
    parts = {f"{word} ", *(word[:n] for n in range(3, 7) if len(word) >= n)}
    return {zlib.crc32(p.encode("utf-8", "replace")) >> (32 - _BITS) for p in parts}


def text_terms(text: str | None) -> np.ndarray:
    """The distinct terms of a whole text."""
    words = set(_WORDS.findall((text or "").lower()))
    return np.fromiter(set().union(*map(word_terms, words)), np.int32)


def pattern_votes(text: str | None) -> list[bool]:
    """Votes of the fixed lexicon and patterns: true for toxic, else no vote."""
    text = text or ""
    return [not INSULTS.isdisjoint(_WORDS.findall(text.lower())), *(p.search(text) is not None for p in PATTERNS)]


def label_posteriors(votes: np.ndarray, start: np.ndarray, rounds: int = 50) -> np.ndarray:
    """Probability that each row is toxic, from a generative model of its voters.

    ``votes`` is rows x voters, true for a vote, be it for toxic or for clean. The model has, for each class,
    how often each voter votes; expectation maximisation fits them from the
    probabilities in ``start``. A voter that abstains says nothing: most
    lexicons are silent on most languages. Voters that fire together beyond what the class
    explains share one voice: each is weighted by 1 / (1 + the sum of its
    correlations within the classes), estimated anew in every round.
    """
    v, p = votes.astype(float), np.clip(start.astype(float), 0.02, 0.98)
    for _ in range(rounds):
        rates, shared = [], np.zeros((v.shape[1],) * 2)
        for q in (p, 1 - p):
            rate = (q @ v + 0.05) / (q.sum() + 1)
            off = v - rate
            spread = np.sqrt(rate * (1 - rate))
            shared += (off * q[:, None]).T @ off / (q.sum() + 1) / np.outer(spread, spread) * q.mean()
            rates.append(rate)
        np.fill_diagonal(shared, 0)
        weight = 1 / (1 + np.clip(shared, 0, 1).sum(1))
        prior = np.clip(p.mean(), 0.001, 0.999)
        odds = np.log(prior / (1 - prior)) + v @ (weight * np.log(rates[0] / rates[1]))
        new = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
        done, p = np.abs(new - p).max() < 1e-4, new
        if done:
            break
    return p


def linear_classifier(rows: list[np.ndarray], n: int, target: np.ndarray, ridge: float = 1e-3,
                      steps: int = 500) -> tuple[np.ndarray, float]:
    """Logistic regression of soft labels on the terms present: weights, bias."""
    lengths = np.array([len(r) for r in rows])
    flat, row = np.concatenate(rows).astype(np.int64), np.repeat(np.arange(len(rows)), lengths)
    w, bias = np.zeros(n), float(np.log((target.mean() + 1e-3) / (1 - target.mean() + 1e-3)))
    seen = np.zeros(n + 1)
    balance = np.where(target > 0.5, 0.5 / max(target.mean(), 1e-3), 0.5 / max(1 - target.mean(), 1e-3))
    for _ in range(steps):
        score = 1 / (1 + np.exp(-np.clip(np.bincount(row, w[flat], len(rows)) + bias, -30, 30)))
        off = balance * (score - target) / len(rows)
        slope = np.append(np.bincount(flat, off[row], n) + ridge * w / n, off.sum())
        seen += slope ** 2
        step = 0.5 * slope / (np.sqrt(seen) + 1e-9)
        w, bias = w - step[:-1], bias - step[-1]
    return w, bias


@dataclass(frozen=True)
class ToxicityModel:
    """Weights by hashed term, and a bias."""

    weights: dict[int, float]
    bias: float

    def scorer(self, most: int = 500_000):
        """A function that scores whole texts; it remembers up to ``most`` words."""
        known: dict[str, tuple[int, ...]] = {}

        def score(text: str | None) -> float:
            if len(known) > most:
                known.clear()
            found: set[int] = set()
            for word in set(_WORDS.findall((text or "").lower())):
                terms = known.get(word)
                if terms is None:
                    terms = known[word] = tuple(t for t in word_terms(word) if t in self.weights)
                if terms:
                    found.update(terms)
            z = self.bias + sum(self.weights[t] for t in found)
            return float(1 / (1 + np.exp(-min(30.0, max(-30.0, z)))))

        return score


def fit(texts: DataFrame, voters: int = 400) -> ToxicityModel:
    """Learn from labelled texts: columns ``text`` and ``toxic`` (0, 1 or null).

    The rows' terms come to the driver, so bound their number first (see
    ``labelled_sample``). Equal texts count once.

    Terms that mark toxic rows become lexicon voters beside the fixed lexicon and patterns and the
    given label, itself a voter that may err; rows without any such term get a vote for clean. The label model turns votes into
    posterior labels, and the classifier learns those from the terms.
    Without toxic rows, only the fixed lexicon counts.
    """

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            yield pd.DataFrame({"key": [zlib.crc32((t or "").encode("utf-8", "replace")) for t in rows.text],
                                "toxic": rows.toxic, "terms": [text_terms(t).tobytes() for t in rows.text],
                                "votes": [pattern_votes(t) for t in rows.text]})

    found = texts.filter("toxic is not null").select("text", "toxic").mapInPandas(
        read, "key long, toxic int, terms binary, votes array<boolean>").toPandas()
    found = found.sort_values(["key", "toxic"]).drop_duplicates("key")
    given = found.toxic.to_numpy(int)
    if not given.any():
        words = {zlib.crc32(f"{w} ".encode()) >> (32 - _BITS): 5.0 for w in INSULTS}
        return ToxicityModel(words, -4.0)
    terms = [np.frombuffer(t, np.int32) for t in found.terms]
    toxic, clean = np.zeros((2, 1 << _BITS), np.int32)
    for row, y in zip(terms, given):
        (toxic if y else clean)[row] += 1
    # a term marks toxic rows if chance would hardly put it there so often (log-likelihood ratio)
    seen = np.nonzero(toxic > 1)[0]
    n, m, base = toxic[seen], clean[seen], np.clip(given.mean(), 0.01, 0.99)
    share = n / (n + m)
    sure = 2 * (n * np.log(share / base) + m * np.log((1 - share + 1e-9) / (1 - base)))
    sure[(share <= (1 + base) / 2) | (sure < _SURE)] = 0
    marks = np.argsort(-sure, kind="stable")[:20 * voters]
    marks = seen[marks[sure[marks] > 0]]
    place = np.full(1 << _BITS, -1, np.int32)
    place[marks] = np.arange(len(marks))
    rows = [p[p >= 0] for p in (place[t] for t in terms)]
    votes = np.zeros((len(rows), min(voters, len(marks))), bool)
    for k, r in enumerate(rows):
        votes[k, r[r < votes.shape[1]]] = True
    every = np.column_stack([given == 1, given == 0, np.stack(found.votes), votes, [len(r) == 0 for r in rows]])
    target = label_posteriors(every, given)
    weights, bias = linear_classifier(rows, len(marks), target)
    return ToxicityModel({int(t): float(w) for t, w in zip(marks, weights) if abs(w) > 1e-6}, bias)


def labelled_sample(docs: DataFrame, labels: DataFrame, learnable: Column, max_rows: int = 8_000) -> DataFrame:
    """At most ``max_rows`` labelled texts to learn from, half of them toxic if there are as many.

    ``labels`` has ``doc_id`` and ``toxic``; ``learnable`` tells which rows may
    be used. Rows are taken by the hash of their id.
    """
    usable = labels.filter(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull() & learnable)
    some = [usable.filter(F.col("toxic") == k).orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows // 2)
            for k in (0, 1)]
    chosen = some[0].unionByName(some[1]).select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "toxic")


def toxicity_column(text: Column, model: ToxicityModel) -> Column:
    """The model's score of a text column, 0 to 1. Null and empty texts get the bias alone."""

    def of(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        score = model.scorer()
        for texts in batches:
            yield pd.Series([score(t) for t in texts], dtype=float)

    return F.pandas_udf(of, "double")(text)
