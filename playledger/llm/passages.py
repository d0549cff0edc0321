"""Split texts into passages and extract a fixed-length feature vector for each."""

import string

import numpy as np
import pyarrow as pa

from playledger.llm.ragged import Ragged, lengths_to_offsets, spans
from playledger.llm.shingles import hash_words, mix64, split_words

PASSAGE_WORDS = 32

# Byte classes: one per punctuation mark, then lowercase, uppercase, digits, and UTF-8 lead and
# continuation bytes. All remaining bytes share one additional class.
_BYTE_GROUPS = (
    *(char.encode() for char in string.punctuation),
    string.ascii_lowercase.encode(),
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    range(0xC0, 0x100),
    range(0x80, 0xC0),
)
_NUM_BYTE_CLASSES = len(_BYTE_GROUPS) + 1
_GROUP_OF_BYTE = {
    byte: class_id for class_id, group in enumerate(_BYTE_GROUPS, 1) for byte in group
}
_BYTE_CLASS_LOOKUP = np.array([_GROUP_OF_BYTE.get(byte, 0) for byte in range(256)])
_NUM_WORD_LENGTH_BINS = 14
_NUM_WORD_BUCKETS = 64
_NUM_REPETITION_FEATURES = 3

NUM_FEATURES = (
    _NUM_BYTE_CLASSES
    + _NUM_WORD_LENGTH_BINS
    + _NUM_WORD_BUCKETS
    + _NUM_REPETITION_FEATURES
    + 2
)


def extract_passage_features(texts: pa.Array) -> Ragged:
    """Return one row of ``NUM_FEATURES`` features per passage, grouped by text.

    Each text is split evenly into the fewest passages of at most ``PASSAGE_WORDS`` words. A text
    without words has one empty passage. The features are the square roots of the relative
    frequencies of byte classes, word lengths, word hash buckets and repetitions in the passage,
    followed by the scaled lengths of the passage and its text.
    """
    words, offsets = split_words(texts)
    n_words = np.diff(offsets)
    n_passages = np.maximum(-(-n_words // PASSAGE_WORDS), 1)
    passage_offsets = lengths_to_offsets(n_passages)
    text_idx = np.repeat(np.arange(len(texts)), n_words)
    passage_idx = (
        passage_offsets[text_idx]
        + spans(np.zeros_like(n_words), n_words)
        * n_passages[text_idx]
        // n_words[text_idx]
    )

    def sqrt_frequencies(
        row_idx: np.ndarray, bin_idx: np.ndarray, n_bins: int
    ) -> np.ndarray:
        histogram = np.bincount(
            row_idx * n_bins + bin_idx, minlength=passage_offsets[-1] * n_bins
        ).reshape(-1, n_bins)
        return np.sqrt(histogram / np.maximum(histogram.sum(axis=1, keepdims=True), 1))

    word_bytes = Ragged.from_bytes(words)
    hashes = hash_words(words)
    prev_hashes = _previous_hashes(hashes, text_idx)
    trigrams = (
        mix64(mix64(_previous_hashes(prev_hashes, text_idx)) + prev_hashes) + hashes
    )
    repeat_masks = (
        hashes == prev_hashes,
        _seen_before(hashes, passage_idx),
        _seen_before(trigrams, text_idx),
    )
    features = [
        sqrt_frequencies(
            np.repeat(passage_idx, word_bytes.lengths),
            _BYTE_CLASS_LOOKUP[word_bytes.values],
            _NUM_BYTE_CLASSES,
        ),
        sqrt_frequencies(
            passage_idx,
            np.minimum(word_bytes.lengths, _NUM_WORD_LENGTH_BINS) - 1,
            _NUM_WORD_LENGTH_BINS,
        ),
        sqrt_frequencies(
            passage_idx,
            (hashes % _NUM_WORD_BUCKETS).astype(np.int64),
            _NUM_WORD_BUCKETS,
        ),
        *(
            sqrt_frequencies(passage_idx, is_repeat, 2)[:, 1]
            for is_repeat in repeat_masks
        ),
        np.bincount(passage_idx, minlength=passage_offsets[-1]) / PASSAGE_WORDS,
        np.repeat(np.log1p(n_words) / 10, n_passages),
    ]
    return Ragged(np.column_stack(features).astype(np.float32), passage_offsets)


def _previous_hashes(hashes: np.ndarray, text_idx: np.ndarray) -> np.ndarray:
    """Return the preceding hash at each position, or 0 at the start of a text."""
    lagged = np.zeros_like(hashes)
    lagged[1:] = np.where(text_idx[1:] == text_idx[:-1], hashes[:-1], 0)
    return lagged


def _seen_before(hashes: np.ndarray, group_ids: np.ndarray) -> np.ndarray:
    """Return a mask of the hashes that occurred earlier in the same group."""
    is_duplicate = np.ones(len(hashes), bool)
    is_duplicate[np.unique(hashes + mix64(group_ids), return_index=True)[1]] = False
    return is_duplicate
