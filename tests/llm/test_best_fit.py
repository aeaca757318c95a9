"""Best-fit packing: combinations against enumeration, and whole texts put back together."""

import os
import random
import zlib
from collections import defaultdict
from itertools import product

import numpy as np
from tokenizers import Tokenizer

from shopsignals.llm import best_fit


def test_combination_is_the_fullest_of_all():
    rng = random.Random(2)
    for _ in range(200):
        window = rng.randrange(5, 40)
        lengths = sorted(rng.sample(range(1, window + 1), min(4, window)))
        counts = [rng.randrange(1, 5) for _ in lengths]
        fills = {sum(n * k for n, k in zip(lengths, ks)) for ks in product(*[range(c + 1) for c in counts])}
        found = best_fit.fullest_combination(lengths, counts, window)
        assert sum(n * k for n, k in found.items()) == max(f for f in fills if f <= window)
        assert all(0 < k <= counts[lengths.index(n)] for n, k in found.items())


def test_plan_places_every_piece_once_in_nearly_the_fewest_sequences():
    histogram = np.zeros(2049, int)
    for n in np.random.default_rng(3).lognormal(5.5, 1, 5000).astype(int).clip(1, 2048):
        histogram[n] += 1
    rows, placed = defaultdict(int), np.zeros(2049, int)
    for n, first, last, sequence, _, each in best_fit.plan_fullest(histogram, 2048):
        assert first == placed[n]
        placed[n] = last
        for k in range((last - first) // each):
            rows[sequence + k] += n * each
    assert (placed == histogram).all() and max(rows.values()) <= 2048
    assert len(rows) <= 1.002 * (histogram @ np.arange(2049)) / 2048 + 1


def test_packed_documents_are_whole(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    # texts made up for the test: null, empty, repeated, much longer than a window
    texts = [None, "", "one two three", "one two three", "word " * 700, "many words of a long text " * 90]
    docs = spark.createDataFrame([(k, t, 1, "x") for k, t in enumerate(texts)],
                                 "doc_id long, text string, piece long, offset string")
    rows = best_fit.pack_best_fit(docs, path, window=256, keep_ids=True).collect()
    tokenizer, pieces, places = Tokenizer.from_file(path), defaultdict(list), defaultdict(list)
    for r in sorted(rows, key=lambda r: (r.doc_id, r.piece)):
        ids = np.frombuffer(r.ids, "<u4").tolist()
        assert (r.length, r.start, r.ids_crc32) == (len(ids), 256 * r.piece, zlib.crc32(r.ids))
        pieces[r.doc_id] += ids
        places[r.sequence_id].append((r.offset, r.length))
    assert dict(pieces) == {k: tokenizer.encode(t or "", add_special_tokens=False).ids + [0]
                            for k, t in enumerate(texts)}
    for spans in places.values():
        end = 0
        for offset, length in sorted(spans):
            assert offset == end
            end += length
        assert end <= 256
    assert best_fit.pack_best_fit(docs.limit(0), path).count() == 0
