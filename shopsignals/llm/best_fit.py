"""Best-fit packing: each sequence takes the fullest combination of the pieces left (minimum bin slack)."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopsignals.llm.packing import pack, token_pieces
from shopsignals.llm.storage import materialize


def fullest_combination(lengths: list[int], counts: list[int], window: int) -> dict[int, int]:
    """How many pieces of each length fill a window best; of equally full ones, that with the longest pieces.

    ``lengths`` ascend. Bit s of ``sums[k]`` says whether pieces of the first k
    lengths can add up to s.
    """
    whole = (1 << window + 1) - 1
    sums = [1]
    for length, count in zip(lengths, counts):
        fits, bits, step = min(count, window // length), sums[-1], 1
        while fits > 0:
            step = min(step, fits)
            bits |= bits << step * length & whole
            fits -= step
            step *= 2
        sums.append(bits)
    room, taken = sums[-1].bit_length() - 1, {}
    for k in range(len(lengths) - 1, -1, -1):
        length = lengths[k]
        for times in range(min(counts[k], room // length), -1, -1):
            if sums[k] >> room - times * length & 1:
                break
        if times:
            taken[length] = times
            room -= times * length
    return taken


def plan_fullest(histogram: np.ndarray, window: int) -> list[tuple[int, int, int, int, int, int]]:
    """Places of all pieces: (length, first, last, sequence, offset, each), as ``packing.plan_windows`` gives them.

    A combination is used again as long as its pieces last: removing it leaves
    nothing fuller. So the number of steps depends on how many lengths there
    are, not on how many pieces.
    """
    left = {n: int(c) for n, c in enumerate(histogram) if n and c}
    taken = dict.fromkeys(left, 0)
    slots, sequence = [], 0
    while left:
        lengths = sorted(left)
        combination = fullest_combination(lengths, [left[n] for n in lengths], window)
        times = min(left[n] // each for n, each in combination.items())
        offset = 0
        for n, each in combination.items():
            slots.append((n, taken[n], taken[n] + each * times, sequence, offset, each))
            taken[n] += each * times
            left[n] -= each * times
            offset += n * each
            if not left[n]:
                del left[n]
        sequence += times
    return slots


def pack_best_fit(docs: DataFrame, tokenizer_path: str, end_id: int = 0, window: int = 2048,
                  keep_ids: bool = False) -> DataFrame:
    """Encode documents and pack them into as few sequences of ``window`` ids as the method finds.

    Each document ends with ``end_id``; only one longer than the window is
    cut, every ``window`` ids. Returns a row per piece: ``doc_id``, ``piece``
    (from 0), ``start``, ``length``, ``ids_crc32``, ``sequence_id``, ``offset``
    and, with ``keep_ids``, ``ids``. A null text is an empty one, repeated rows
    are documents of their own, other columns are ignored, and an empty table stays empty.
    """
    pieces = materialize(token_pieces(docs, tokenizer_path, end_id, window, keep_ids), "pieces")
    packed = pack(pieces, window, plan_fullest)
    return packed.select("doc_id", (F.col("start") / window).cast("int").alias("piece"), "start", "length",
                         "ids_crc32", *["ids"] * keep_ids, "sequence_id", "offset")
