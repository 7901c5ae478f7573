"""Canonical Huffman codes of limited length for token ids, packed and decoded with numpy."""

from __future__ import annotations

import numpy as np

#: Longest code in bits.  Decoding tables have two to this power entries.
MAX_BITS = 20
#: Ids between two checkpoints; decoding can start at each of them.
STRIDE = 256


def code_lengths(counts: np.ndarray, max_bits: int = MAX_BITS) -> np.ndarray:
    """Code length in bits of every id (0: the id never occurs), by package-merge.

    The lengths give the shortest encoding of ids that occur ``counts`` times
    among all codes of at most ``max_bits`` bits.
    """
    used = np.flatnonzero(counts)
    lengths = np.zeros(len(counts), dtype=np.uint8)
    if len(used) > 1 << max_bits:
        raise ValueError(f"{len(used)} ids need codes of more than {max_bits} bits")
    if len(used) < 2:
        lengths[used] = 1
        return lengths
    used = used[np.argsort(counts[used], kind="stable")]
    weights = counts[used].astype(np.int64)
    packages = np.zeros(0, dtype=np.int64)
    leaves_before = []
    for _ in range(max_bits):
        items = np.concatenate([weights, packages])
        order = np.argsort(items, kind="stable")
        leaves_before.append(np.concatenate([[0], np.cumsum(order < len(weights))]))
        items = items[order]
        packages = items[: len(items) // 2 * 2].reshape(-1, 2).sum(axis=1)
    taken = 2 * len(used) - 2
    for leaves in reversed(leaves_before):
        lengths[used[: leaves[taken]]] += 1
        taken = 2 * (taken - leaves[taken])
    return lengths


class HuffmanCode:
    """The canonical code of given lengths: shorter codes first, then smaller ids."""

    def __init__(self, lengths: np.ndarray) -> None:
        self.lengths = lengths.astype(np.int64)
        order = np.lexsort((np.arange(len(lengths)), lengths))
        order = order[lengths[order] > 0]
        widths = self.lengths[order]
        self.bits = int(widths.max(initial=1))
        room = 1 << (self.bits - widths)
        starts = np.cumsum(room) - room
        self.codes = np.zeros(len(lengths), dtype=np.uint64)
        self.codes[order] = (starts >> (self.bits - widths)).astype(np.uint64)
        # One entry for each value of the next bits: the id, and the length of its code.
        table = np.zeros(1 << self.bits, dtype=np.uint32)
        table[: room.sum()] = np.repeat((order << 5 | widths).astype(np.uint32), room)
        self.table = table

    def encode(self, ids: np.ndarray) -> tuple[bytes, np.ndarray]:
        """The packed codes, and the bit offset of every ``STRIDE``-th id."""
        if not len(ids):
            return b"", np.zeros(0, dtype=np.uint64)
        widths = self.lengths[ids]
        ends = np.cumsum(widths)
        offsets = ends - widths
        word, shift = offsets >> 6, 64 - (offsets & 63) - widths
        codes = self.codes[ids]
        here = np.where(shift >= 0, codes << np.maximum(shift, 0).astype(np.uint64), codes >> np.maximum(-shift, 0).astype(np.uint64))
        out = np.zeros(int(ends[-1] >> 6) + 2, dtype=np.uint64)
        first = np.flatnonzero(np.diff(word, prepend=-1))
        out[word[first]] = np.bitwise_or.reduceat(here, first)
        over = np.flatnonzero(shift < 0)  # codes that end in the next word
        out[word[over] + 1] |= codes[over] << (64 + shift[over]).astype(np.uint64)
        return out.astype(">u8").tobytes()[: int(ends[-1] + 7) // 8], offsets[::STRIDE].astype(np.uint64)

    def decode(self, data: bytes, checkpoints: np.ndarray, count: int) -> np.ndarray:
        """``count`` ids, read from all checkpoints side by side."""
        out = np.zeros((STRIDE, len(checkpoints)), dtype=np.uint32)
        padded = np.frombuffer(data + bytes(8), dtype=np.uint8)
        words = np.ndarray(len(padded) - 3, dtype=">u4", buffer=padded, strides=(1,))
        at = checkpoints.astype(np.int64)
        last = len(data)
        for step in range(min(STRIDE, count)):
            window = words[np.minimum(at >> 3, last)].astype(np.uint32)
            entry = self.table[(window << (at & 7).astype(np.uint32)) >> np.uint32(32 - self.bits)]
            out[step] = entry >> 5
            at += entry & 31
        return out.T.reshape(-1)[:count]
