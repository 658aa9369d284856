"""Canonical length-limited Huffman codes over token ids, vectorised with NumPy."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np

# Tokens between two bit offsets that a block stores, where decoding can begin.
CHECKPOINT_TOKENS = 128


def limited_lengths(counts: np.ndarray, longest: int) -> np.ndarray:
    """Code lengths of minimal total size that do not exceed ``longest`` (package-merge).

    ``counts`` are positive. A single symbol gets one bit.
    """
    n = len(counts)
    if n <= 1:
        return np.ones(n, dtype=np.uint8)
    if n > 1 << longest:
        raise ValueError(f"{n} symbols do not fit codes of {longest} bits")
    order = np.argsort(counts, kind="stable")
    weights = counts[order].astype(np.int64)
    is_leaf, packages = [], np.empty(0, dtype=np.int64)
    for _ in range(longest):
        items = np.concatenate([weights, packages])
        merged = np.argsort(items, kind="stable")
        is_leaf.append(merged < n)
        pairs = items[merged][:len(items) // 2 * 2]
        packages = pairs[0::2] + pairs[1::2]
    lengths, taken = np.zeros(n, dtype=np.uint8), 2 * n - 2
    for leaves in reversed(is_leaf):
        chosen = int(leaves[:taken].sum())
        lengths[:chosen] += 1
        taken = 2 * (taken - chosen)
    result = np.empty(n, dtype=np.uint8)
    result[order] = lengths
    return result


@dataclass(frozen=True)
class Code:
    """A canonical code: symbols and lengths determine the codewords."""

    symbols: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of_counts(cls, symbols: list[int], counts: list[int], longest: int) -> Code:
        return cls.of_lengths(np.array(symbols, dtype=np.uint32), limited_lengths(np.array(counts), longest))

    @classmethod
    def of_lengths(cls, symbols: np.ndarray, lengths: np.ndarray) -> Code:
        order = np.lexsort((symbols, lengths))
        return cls(symbols[order].astype(np.uint32), lengths[order].astype(np.uint8))

    @cached_property
    def bits(self) -> int:
        return int(self.lengths[-1]) if len(self.lengths) else 1

    @cached_property
    def _spans(self) -> np.ndarray:
        """Entries of the decoding table that each symbol takes."""
        return np.left_shift(1, self.bits - self.lengths.astype(np.int64))

    @cached_property
    def _encoder(self) -> tuple[np.ndarray, np.ndarray]:
        size = int(self.symbols.max()) + 1 if len(self.symbols) else 1
        words, lengths = np.zeros(size, dtype=np.uint64), np.zeros(size, dtype=np.int64)
        starts = np.cumsum(self._spans) - self._spans
        words[self.symbols] = starts >> (self.bits - self.lengths.astype(np.int64))
        lengths[self.symbols] = self.lengths
        return words, lengths

    @cached_property
    def _decoder(self) -> tuple[np.ndarray, np.ndarray]:
        symbols, lengths = np.repeat(self.symbols, self._spans), np.repeat(self.lengths, self._spans)
        spare = (1 << self.bits) - len(symbols)  # a lone symbol leaves half of the table unused
        return np.pad(symbols, (0, spare)), np.pad(lengths, (0, spare), constant_values=1).astype(np.int64)

    def encode(self, ids: np.ndarray) -> tuple[bytes, bytes]:
        """The bits of the ids, and the bit offsets of every CHECKPOINT_TOKENS-th of them."""
        words, lengths = self._encoder
        length = lengths[ids]
        ends = np.cumsum(length)
        starts = ends - length
        total = int(ends[-1]) if len(ids) else 0
        # Each codeword lies in one or two 32-bit words; codewords do not overlap, so sums set their bits.
        placed = words[ids] << (64 - length - (starts & 31)).astype(np.uint64)
        at = starts >> 5
        size = (total >> 5) + 2
        packed = np.bincount(at, (placed >> np.uint64(32)).astype(np.float64), size) \
            + np.bincount(at + 1, (placed & np.uint64(0xFFFFFFFF)).astype(np.float64), size)
        return packed[:(total + 31) // 32].astype(">u4").tobytes(), starts[::CHECKPOINT_TOKENS].astype("<u4").tobytes()

    def decode(self, data: bytes, checkpoints: bytes, n: int) -> np.ndarray:
        """The ``n`` ids of a block. All stretches between checkpoints are decoded side by side."""
        symbols, lengths = self._decoder
        words = np.concatenate([np.frombuffer(data, ">u4"), np.zeros(2, ">u4")]).astype(np.uint64)
        pairs = (words[:-1] << np.uint64(32)) | words[1:]
        at = np.frombuffer(checkpoints, "<u4").astype(np.int64)
        out = np.empty((CHECKPOINT_TOKENS, len(at)), dtype=np.uint32)
        mask, last = (1 << self.bits) - 1, len(pairs) - 1
        for step in range(CHECKPOINT_TOKENS):
            shift = (64 - self.bits - (at & 31)).astype(np.uint64)
            entry = (pairs[np.minimum(at >> 5, last)] >> shift).astype(np.int64) & mask
            out[step] = symbols[entry]
            at = at + lengths[entry]
        return out.T.reshape(-1)[:n]
