"""Language identification by a convolutional network over bytes, trained in numpy."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopsignals.llm.storage import free_name

WINDOW = 256
_WIDTHS, _FILTERS, _DIM = (2, 3, 4), 16, 8
_WIDEST = max(_WIDTHS)


def text_windows(text: str) -> np.ndarray:
    """All bytes of a text in windows of fixed length, the last filled with zeros.

    Neighbouring windows share as many bytes as a filter needs to see every place.
    """
    data = np.frombuffer(text.encode("utf-8", "replace"), np.uint8)
    step = WINDOW - _WIDEST + 1
    n = max(1, -(-(len(data) - _WIDEST + 1) // step))
    filled = np.zeros((n - 1) * step + WINDOW, np.uint8)
    filled[:len(data)] = data
    return np.lib.stride_tricks.sliding_window_view(filled, WINDOW)[::step]


@dataclass
class ByteNetwork:
    """Byte vectors, filters of several widths, max pooling and a softmax."""

    languages: list[str]
    bytes_: np.ndarray  # 256 x dim
    filters: np.ndarray  # widest * dim x filters; shorter filters end in zeros
    filter_bias: np.ndarray
    out: np.ndarray  # filters x languages
    out_bias: np.ndarray
    _pairs: list[np.ndarray] | None = None

    @classmethod
    def new(cls, languages: list[str], seed: int = 0) -> ByteNetwork:
        rng = np.random.default_rng(seed)
        n = _FILTERS * len(_WIDTHS)
        draw = lambda *shape: rng.normal(0, 0.3, shape).astype(np.float32)
        return cls(languages, draw(256, _DIM), draw(_WIDEST * _DIM, n) * cls.shape(), np.zeros(n, np.float32),
                   draw(n, len(languages)), np.zeros(len(languages), np.float32))

    @staticmethod
    def shape() -> np.ndarray:
        """1 where a filter has weights."""
        reach = np.repeat(_WIDTHS, _FILTERS) * _DIM
        return (np.arange(_WIDEST * _DIM)[:, None] < reach).astype(np.float32)

    def _columns(self, windows: np.ndarray) -> np.ndarray:
        vectors = self.bytes_[windows]
        places = WINDOW - _WIDEST + 1
        return np.concatenate([vectors[:, k:k + places] for k in range(_WIDEST)], axis=2)

    def _softmax(self, pooled: np.ndarray) -> np.ndarray:
        z = pooled @ self.out + self.out_bias
        e = np.exp(z - z.max(1, keepdims=True))
        return e / e.sum(1, keepdims=True)

    def predict(self, windows: np.ndarray) -> np.ndarray:
        """Probabilities, windows x languages.

        What two neighbouring bytes add to the filters is the same everywhere,
        so it is looked up instead of multiplied out.
        """
        if self._pairs is None:
            one = [self.bytes_ @ self.filters[k * _DIM:(k + 1) * _DIM] for k in range(_WIDEST)]
            self._pairs = [(one[k][:, None] + one[k + 1]).reshape(1 << 16, -1) for k in (0, 2)]
        places, done = WINDOW - _WIDEST + 1, [np.zeros((0, len(self.languages)), np.float32)]
        for k in range(0, len(windows), 16):
            w = windows[k:k + 16].astype(np.int32)
            pair = w[:, :-1] * 256 + w[:, 1:]
            seen = self._pairs[0].take(pair[:, :places], 0)
            seen += self._pairs[1].take(pair[:, 2:], 0)
            done.append(self._softmax(np.maximum(seen.max(1) + self.filter_bias, 0)))
        return np.concatenate(done)

    def train(self, windows: np.ndarray, target: np.ndarray, epochs: int = 8, rate: float = 0.01,
              seed: int = 0) -> ByteNetwork:
        """Adam on the cross entropy; pooling passes a slope to one place per filter."""
        rng = np.random.default_rng(seed)
        names = ("bytes_", "filters", "filter_bias", "out", "out_bias")
        first, second = ({n: np.zeros_like(getattr(self, n)) for n in names} for _ in range(2))
        t = 0
        shape, every = self.shape(), np.arange(self.filters.shape[1])
        for _ in range(epochs):
            order = rng.permutation(len(windows))
            for k in range(0, len(order), 64):
                w, y = windows[order[k:k + 64]], target[order[k:k + 64]]
                columns = self._columns(w)
                seen = columns @ self.filters
                at = seen.argmax(1)
                pooled = np.maximum(np.take_along_axis(seen, at[:, None], 1)[:, 0] + self.filter_bias, 0)
                off = self._softmax(pooled)
                off[np.arange(len(y)), y] -= 1
                off /= len(y)
                down = off @ self.out.T * (pooled > 0)
                rows = np.arange(len(y))[:, None]
                picked = columns[rows, at]  # rows x filters x widest * dim
                slopes = {"out": pooled.T @ off, "out_bias": off.sum(0), "filter_bias": down.sum(0),
                          "filters": np.einsum("nf,nfd->df", down, picked) * shape, "bytes_": np.zeros_like(self.bytes_)}
                back = (down[:, :, None] * self.filters.T[every]).reshape(len(y), len(every), _WIDEST, _DIM)
                for j in range(_WIDEST):
                    np.add.at(slopes["bytes_"], w[rows, at + j], back[:, :, j])
                t += 1
                for n in names:
                    first[n] = 0.9 * first[n] + 0.1 * slopes[n]
                    second[n] = 0.999 * second[n] + 0.001 * slopes[n] ** 2
                    step = rate * first[n] / (1 - 0.9 ** t) / (np.sqrt(second[n] / (1 - 0.999 ** t)) + 1e-8)
                    setattr(self, n, (getattr(self, n) - step).astype(np.float32))
        return self


def fit(docs: DataFrame, learnable: Column, max_docs: int = 500, max_windows: int = 8, seed: int = 0) -> ByteNetwork:
    """Learn from the ``text`` and non-null ``lang`` of the rows that ``learnable`` admits.

    About ``max_docs`` texts a language are taken, by the hash of their id,
    and up to ``max_windows`` windows from anywhere in each. Without any row
    the network knows no language.
    """
    usable = docs.filter(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}") & learnable)
    counts = {r.lang: r["count"] for r in usable.groupBy("lang").count().collect()}
    if not counts:
        return ByteNetwork.new([])
    share = F.create_map(*(F.lit(x) for k, n in counts.items() for x in (k, min(1.0, max_docs / n))))

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            out = []
            for doc_id, text, lang in zip(rows.doc_id, rows.text, rows.lang):
                w = text_windows(text)
                some = np.random.default_rng(int(doc_id)).permutation(len(w))[:max_windows]
                out += [(int(doc_id), int(k), lang, w[k].tobytes()) for k in some]
            yield pd.DataFrame(out, columns=["doc_id", "k", "lang", "window"])

    chance = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) / 1_000_000
    taken = (usable.filter("doc_id is not null").filter(chance < share[F.col("lang")])
             .select(F.abs("doc_id").alias("doc_id"), "text", "lang")
             .mapInPandas(cut, "doc_id long, k long, lang string, window binary").toPandas()
             .sort_values(["doc_id", "k"]))
    languages = sorted(set(taken.lang))
    windows = np.stack([np.frombuffer(w, np.uint8) for w in taken.window]) if len(taken) else np.zeros((0, WINDOW), np.uint8)
    target = np.searchsorted(languages, taken.lang) if len(taken) else np.zeros(0, int)
    return ByteNetwork.new(languages, seed).train(windows, target, seed=seed)


def identify(docs: DataFrame, network: ByteNetwork) -> DataFrame:
    """Add ``lang_pred`` and ``score`` to the rows of ``docs``.

    The probabilities of all windows of a whole text are averaged. ``und`` with
    score 0 stands for a null text and one without letters.
    """

    def of(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            out = []
            for text in texts:
                if not text or not network.languages or not any(map(str.isalpha, text)):
                    out.append(("und", 0.0))
                    continue
                mean = network.predict(text_windows(text)).mean(0)
                best = int(mean.argmax())
                out.append((network.languages[best], min(1.0, float(mean[best]))))
            yield pd.DataFrame(out, columns=["lang_pred", "score"])

    name = free_name(docs, "_found")
    found = docs.withColumn(name, F.pandas_udf(of, "lang_pred string, score double")("text"))
    return found.select(*(c for c in docs.columns if c not in ("lang_pred", "score")), f"{name}.*")
