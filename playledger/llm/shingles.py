"""64-bit hashing of words and word shingles for a batch of texts."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from playledger.llm.ragged import Ragged, lengths_to_offsets, spans

# SplitMix64 constants.
_STEP, _FIRST_FACTOR, _SECOND_FACTOR = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to 64-bit values."""
    values = values.view(np.uint64) + _STEP
    values ^= values >> 30
    values *= _FIRST_FACTOR
    values ^= values >> 27
    values *= _SECOND_FACTOR
    values ^= values >> 31
    return values


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts on ASCII whitespace, returning the flattened words and per-text offsets."""
    parts = pc.ascii_split_whitespace(texts)
    words = parts.flatten()
    nonempty = pc.binary_length(words).to_numpy() > 0
    return (
        words.filter(nonempty),
        lengths_to_offsets(nonempty)[
            lengths_to_offsets(parts.value_lengths().to_numpy())
        ],
    )


def hash_words(words: pa.Array) -> np.ndarray:
    """Return the 64-bit hash of each word."""
    encoded = words.cast(pa.large_binary()).dictionary_encode()
    distinct = encoded.dictionary.to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxh3_64_intdigest, distinct), np.uint64)[
        encoded.indices.to_numpy()
    ]


def hash_shingles(words: Ragged, width: int) -> Ragged:
    """Hash each shingle of ``width`` words. A shorter, non-empty list yields one shingle."""
    counts = np.maximum(words.lengths - width + 1, words.lengths > 0)
    starts = words.offsets[:-1] + width * np.arange(len(words))
    padded = np.zeros(len(words.values) + width * (len(words) + 1), np.uint64)
    padded[spans(starts, words.lengths)] = words.values
    hashes = padded[:-width].copy()
    for offset in range(1, width):
        hashes *= _STEP
        hashes += padded[offset : offset - width]
    return Ragged(mix64(hashes[spans(starts, counts)]), lengths_to_offsets(counts))


def shingle_sets(texts: pa.Array, width: int) -> Ragged:
    """Return the sorted, distinct shingle hashes of each text after ASCII lowercasing."""
    words, offsets = split_words(pc.ascii_lower(texts))
    shingles = hash_shingles(Ragged(hash_words(words), offsets), width)
    for index in range(len(shingles)):
        shingles[index].sort()
    is_first = np.ones(len(shingles.values) + 1, bool)
    is_first[1:-1] = shingles.values[1:] != shingles.values[:-1]
    is_first[shingles.offsets] = True
    return shingles.where(is_first[:-1])
