"""Weights of hashed byte sequences, summed over whole texts with numpy."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

#: Bytes between two texts in a buffer; sequences that hold them are not counted.
GAP = 8
#: Bytes that are looked up at a time.
CHUNK = 1 << 20


def hashed(texts: list[bytes], width: int, bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Text number and hash below 2**``bits`` of every sequence of ``width`` bytes (4 at most), in chunks."""
    block: list[bytes] = []
    first = held = 0
    for i, text in enumerate(texts):
        block.append(text)
        held += len(text)
        if held >= CHUNK or i == len(texts) - 1:
            data = np.frombuffer(bytes(GAP).join(block) + bytes(GAP), dtype=np.uint8)
            codes = np.zeros(len(data) - GAP, dtype=np.uint32)
            for j in range(width):
                codes |= data[j : j + len(codes)].astype(np.uint32) << np.uint32(8 * j)
            sizes = np.array([len(t) for t in block])
            owner = np.repeat(np.arange(first, i + 1), np.maximum(sizes - width + 1, 0))
            starts = np.cumsum(sizes + GAP) - sizes - GAP
            counts = np.maximum(sizes - width + 1, 0)
            places = np.arange(counts.sum()) + np.repeat(starts - (np.cumsum(counts) - counts), counts)
            yield owner, (codes[places] * np.uint32(2654435761)) >> np.uint32(32 - bits)
            block, held, first = [], 0, i + 1


def mean_weights(texts: list[bytes], weights: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Mean over each text's byte sequences of their rows in ``weights``, and the number of sequences.

    ``weights`` has 2**bits rows.  A text shorter than ``width`` has mean zero.
    """
    bits = int(len(weights)).bit_length() - 1
    total = np.zeros((len(texts), weights.shape[1]))
    counts = np.zeros(len(texts), dtype=np.int64)
    for owner, codes in hashed(texts, width, bits):
        if len(owner):
            starts = np.flatnonzero(np.diff(owner, prepend=-1))
            own = owner[starts]
            counts[own] += np.diff(np.append(starts, len(owner)))
            for k in range(weights.shape[1]):
                total[own, k] += np.add.reduceat(weights[codes, k], starts, dtype=np.float64)
    return total / np.maximum(counts, 1)[:, None], counts
