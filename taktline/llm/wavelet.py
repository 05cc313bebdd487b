"""Wavelet matrix (Claude, Navarro and Ordóñez, 2015): a self-indexing token sequence.

Tokens are assigned codes by descending frequency. Plane 0 stores the most significant bit of each code; the sequence is
then stably partitioned, zeros first, and the next plane stores the next bit. Equal tokens end up contiguous, and rank
and select map positions between planes. Frequent tokens make the upper planes sparse, so they compress well.
"""

from __future__ import annotations

from functools import cached_property

import numpy as np

from taktline.llm.arrays import lengths_to_offsets

_WORDS_PER_BLOCK = 8
BLOCK_BITS = 64 * _WORDS_PER_BLOCK
_QUERIES_PER_BATCH = 2**16


class BitPlane:
    """Packed bit vector with rank and select. The rank index has one entry per 512 bits, a 12.5% space overhead."""

    def __init__(self, packed: np.ndarray, length: int):
        self.packed, self.length = packed, length
        self._blocks = packed.view("<u8").reshape(-1, _WORDS_PER_BLOCK)

    @classmethod
    def of(cls, bits: np.ndarray) -> BitPlane:
        packed = np.zeros((len(bits) // BLOCK_BITS + 1) * BLOCK_BITS // 8, np.uint8)
        packed[: (len(bits) + 7) // 8] = np.packbits(bits, bitorder="little")
        return cls(packed, len(bits))

    @cached_property
    def _ones_before(self) -> np.ndarray:
        return lengths_to_offsets(
            np.bitwise_count(self._blocks).sum(axis=1, dtype=np.int64)
        )

    @property
    def zeros(self) -> int:
        return self.length - int(self._ones_before[-1])

    def bits(self) -> np.ndarray:
        return np.unpackbits(self.packed, count=self.length, bitorder="little").view(
            bool
        )

    def get(self, positions: np.ndarray) -> np.ndarray:
        return (self.packed[positions >> 3] >> (positions & 7)) & 1

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Return the number of set bits before each position."""
        block_idx, bit_offsets = np.divmod(positions, BLOCK_BITS)
        mask_widths = np.clip(
            bit_offsets[:, None] - np.arange(0, BLOCK_BITS, 64), 0, 64
        ).astype(np.uint64)
        popcounts = np.bitwise_count(
            self._blocks[block_idx] & ((np.uint64(1) << mask_widths) - np.uint64(1))
        )
        return self._ones_before[block_idx] + popcounts.sum(axis=1, dtype=np.int64)

    def select(self, bit: int, ranks: np.ndarray) -> np.ndarray:
        """Return the position of the n-th occurrence of ``bit`` for each zero-based n in ``ranks``."""
        block_ranks = (
            self._ones_before
            if bit
            else np.arange(len(self._ones_before)) * BLOCK_BITS - self._ones_before
        )
        block_idx = np.searchsorted(block_ranks, ranks, "right") - 1
        words = self._blocks[block_idx] if bit else ~self._blocks[block_idx]
        query_idx = np.arange(len(ranks))
        counts = np.bitwise_count(words).astype(np.int64)
        remaining = (ranks - block_ranks[block_idx])[:, None] - counts.cumsum(axis=1)
        word_idx = (remaining >= 0).sum(axis=1)
        bits = np.unpackbits(
            words[query_idx, word_idx].view(np.uint8).reshape(-1, 8),
            axis=1,
            bitorder="little",
        )
        bit_idx = (
            bits.cumsum(axis=1, dtype=np.uint8)
            <= (remaining + counts)[query_idx, word_idx][:, None]
        ).sum(axis=1)
        return block_idx * BLOCK_BITS + word_idx * 64 + bit_idx

    def follow(self, positions: np.ndarray, bits: np.ndarray | int) -> np.ndarray:
        """Map ``positions`` to the next plane, given their bit values in this one."""
        ranks = self.rank(positions)
        return np.where(bits, self.zeros + ranks, positions - ranks)


class WaveletMatrix:
    def __init__(self, alphabet: np.ndarray, planes: list[BitPlane]):
        self.alphabet, self.planes = alphabet, planes

    @classmethod
    def of(cls, tokens: np.ndarray) -> WaveletMatrix:
        counts = np.bincount(tokens)
        alphabet = np.argsort(-counts, kind="stable")[
            : np.count_nonzero(counts)
        ].astype(np.int32)
        token_to_code = np.zeros(len(counts), np.min_scalar_type(len(alphabet)))
        token_to_code[alphabet] = np.arange(len(alphabet))
        codes, planes = token_to_code[tokens], []
        for level in reversed(range(max(len(alphabet) - 1, 1).bit_length())):
            bits = (codes & (1 << level)) != 0
            planes.append(BitPlane.of(bits))
            codes = np.concatenate((codes.compress(~bits), codes.compress(bits)))
        return cls(alphabet, planes)

    def __len__(self) -> int:
        return self.planes[0].length

    def tokens(self) -> np.ndarray:
        """Decode the full sequence by inverting each plane's permutation, starting from the last plane."""
        dtype = np.min_scalar_type(len(self.alphabet))
        codes = self.planes[-1].bits().astype(dtype)
        for level, plane in enumerate(reversed(self.planes[:-1]), 1):
            bits = plane.bits()
            lower_codes = codes
            codes = np.empty_like(codes)
            codes[np.flatnonzero(~bits)] = lower_codes[: plane.zeros]
            codes[np.flatnonzero(bits)] = lower_codes[plane.zeros :] | (1 << level)
        return self.alphabet[codes]

    def access(self, positions: np.ndarray) -> np.ndarray:
        """Return the tokens at ``positions`` without decoding the full sequence."""
        codes = np.zeros(len(positions), np.int64)
        for batch_start in range(0, len(positions), _QUERIES_PER_BATCH):
            batch = slice(batch_start, batch_start + _QUERIES_PER_BATCH)
            plane_positions = positions[batch]
            for plane in self.planes:
                bits = plane.get(plane_positions)
                codes[batch], plane_positions = codes[batch] * 2 + bits, plane.follow(
                    plane_positions, bits
                )
        return self.alphabet[codes]

    def count(self, token: int, start: int = 0, stop: int | None = None) -> int:
        """Count the occurrences of ``token`` in ``start:stop``."""
        return len(self._run(token, start, len(self) if stop is None else stop))

    def locate(self, token: int) -> np.ndarray:
        """Return all positions of ``token`` in ascending order."""
        run = self._run(token, 0, len(self))
        positions = np.arange(run.start, run.stop)
        for batch_start in range(0, len(run), _QUERIES_PER_BATCH):
            batch = slice(batch_start, batch_start + _QUERIES_PER_BATCH)
            for plane, bit in zip(
                reversed(self.planes), reversed(self._bits_of(token))
            ):
                positions[batch] = plane.select(
                    bit, positions[batch] - bit * plane.zeros
                )
        return positions

    def _bits_of(self, token: int) -> list[int]:
        code = int(np.argmax(self.alphabet == token))
        return [(code >> level) & 1 for level in reversed(range(len(self.planes)))]

    def _run(self, token: int, start: int, stop: int) -> range:
        """Return the range that the token's occurrences in ``start:stop`` map to after the final permutation."""
        if token not in self.alphabet:
            return range(0)
        bounds = np.clip([start, stop], 0, len(self))
        for plane, bit in zip(self.planes, self._bits_of(token)):
            bounds = plane.follow(bounds, bit)
        return range(*bounds.tolist())
