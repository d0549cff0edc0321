"""Canonical, length-limited Huffman coding of token ids in independently decodable blocks."""

from functools import cached_property

import numpy as np

from playledger.llm.ragged import lengths_to_offsets
from playledger.llm.tokenizing import ID_TYPE

# Bounds the size of the decoding table, which has 2 ** (longest code length) entries.
MAX_CODE_LENGTH = 24


def limited_code_lengths(counts: np.ndarray, max_length: int) -> np.ndarray:
    """Compute optimal code lengths of at most ``max_length`` bits from symbol counts.

    Uses the package-merge algorithm of Larmore and Hirschberg (1990). When counts are tied,
    earlier symbols get the longer codes. A single-symbol alphabet gets a one-bit code.
    """
    if not 1 <= max_length <= MAX_CODE_LENGTH or len(counts) > 1 << max_length:
        raise ValueError(
            f"cannot code {len(counts)} symbols with a limit of {max_length} bits"
        )
    if len(counts) < 2:
        return np.ones(len(counts), np.int64)
    order = np.argsort(counts, kind="stable")
    sorted_counts = merged = np.asarray(counts, np.int64)[order]
    levels = [np.ones(len(sorted_counts), bool)]
    for _ in range(max_length - 1):
        packages = merged[: len(merged) // 2 * 2].reshape(-1, 2).sum(axis=1)
        weights = np.concatenate([sorted_counts, packages])
        merge_order = np.argsort(weights, kind="stable")
        merged = weights[merge_order]
        levels.append(merge_order < len(sorted_counts))
    lengths = np.zeros(len(sorted_counts), np.int64)
    num_items = 2 * len(sorted_counts) - 2
    for is_symbol in reversed(levels):
        num_symbols = np.count_nonzero(is_symbol[:num_items])
        lengths[order[:num_symbols]] += 1
        num_items = 2 * (num_items - num_symbols)
    return lengths


class CanonicalCode:
    """A canonical Huffman code, with codewords assigned in order of length, then token id."""

    def __init__(self, ids: np.ndarray, lengths: np.ndarray):
        order = np.lexsort((ids, lengths))
        self.ids = np.asarray(ids, np.int64)[order]
        self.lengths = np.asarray(lengths, np.int64)[order]
        self._longest = int(self.lengths.max(initial=1))
        # Number of maximum-length bit patterns that have each code as a prefix.
        self._shares = 1 << (self._longest - self.lengths)

    def encode(self, ids: np.ndarray, block_size: int) -> tuple[bytes, np.ndarray]:
        """Encode token ids, returning the MSB-first bitstream and the bit offset of each block."""
        codes, lengths = (table[ids] for table in self._encoding_table)
        if not lengths.all():
            raise ValueError(f"id {ids[lengths.argmin()]} has no code")
        bit_offsets = lengths_to_offsets(lengths)
        word_index = bit_offsets[:-1] >> 6
        shift = (bit_offsets[:-1] & 63).view(np.uint64)
        first = np.flatnonzero(np.diff(word_index, prepend=-1))
        last = np.append(first[1:], len(ids)) - 1
        words = np.append(np.bitwise_or.reduceat(codes >> shift, first), np.uint64(0))
        # Only the last code that starts in a 64-bit word can overflow into the next word.
        words[1:] |= codes[last] << (63 - shift[last]) << 1
        stream = words.astype(">u8").tobytes()[: (bit_offsets[-1] + 7) // 8]
        return stream, bit_offsets[:-1:block_size].copy()

    def decode(
        self, stream: bytes, block_offsets: np.ndarray, block_size: int
    ) -> np.ndarray:
        """Decode ``block_size`` token ids starting at each bit offset.

        Decoding is vectorised across blocks, with one table lookup per step. Ids decoded past the
        end of the stream are arbitrary.
        """
        symbols, lengths = self._decoding_table
        padded = stream + bytes(block_size * self._longest // 8 + 8)
        windows = np.ndarray(len(padded) - 3, ">u4", padded, strides=1).astype(
            np.uint32
        )
        bit_offsets = np.array(block_offsets, np.int64)
        ids = np.empty((block_size, len(bit_offsets)), ID_TYPE)
        for step in range(block_size):
            lookahead = windows[bit_offsets >> 3] >> (
                32 - self._longest - (bit_offsets & 7)
            )
            lookahead &= (1 << self._longest) - 1
            ids[step] = symbols[lookahead]
            bit_offsets += lengths[lookahead]
        return ids.T.ravel()

    @cached_property
    def _encoding_table(self) -> tuple[np.ndarray, np.ndarray]:
        """Lookup tables from token id to code (left-aligned in a 64-bit word) and code length."""
        size = self.ids.max(initial=0) + 1
        codes = np.zeros(size, np.uint64)
        lengths = np.zeros(size, np.uint8)
        codes[self.ids] = lengths_to_offsets(self._shares)[:-1].view(np.uint64) << (
            64 - self._longest
        )
        lengths[self.ids] = self.lengths
        return codes, lengths

    @cached_property
    def _decoding_table(self) -> tuple[np.ndarray, np.ndarray]:
        """Lookup tables from lookahead bits to the next token id and its code length."""
        entries = np.resize(
            np.repeat(np.arange(len(self.ids)), self._shares), 1 << self._longest
        )
        return self.ids.astype(ID_TYPE)[entries], self.lengths.astype(np.uint8)[entries]
