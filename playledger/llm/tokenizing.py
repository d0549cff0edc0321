"""Tokenize whole texts, using a per-worker cache to avoid re-encoding repeated words.

Token ids are passed between operators as *packed ids*: a binary value of little-endian unsigned
32-bit integers, which Spark transfers and checksums as a unit and ``numpy.frombuffer`` reads
directly.
"""

import os
from collections.abc import Callable
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from playledger.llm.ragged import Ragged

ID_TYPE = "<u4"

# Above this many cached token ids, a worker evicts the newer half of its cache (the rarer words).
_REMEMBERED_IDS = 8_000_000

# The tokenizers library allocates a large object per text, so limit the batch size.
_TEXTS_PER_CALL = 100

# Whitespace, contractions, digits and accents in places where tokenizers cross word boundaries.
_PROBE_TEXT = "It's  a\ttest: 12 345,\n\n don't - É\u0301 x \r\nend. (a) \u00a0 b\n"

# Byte lookup table for punctuation that ends a word when it follows a letter.
_IS_CLOSING_MARK = np.isin(np.arange(256), list(b".,;:!?*#$%&"))


def vocabulary_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory`` (default: ``$TOKENIZER_DIR``)."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


class CachedWordEncoder:
    """Encodes texts word by word, keeping each word's token ids in a bounded cache."""

    def __init__(self, encode_words: Callable[[list[str]], Ragged]):
        self._encode_words = encode_words
        self._words = pa.array([], pa.binary())
        self._ids = Ragged.from_lists([], ID_TYPE)

    def encode(self, texts: Ragged, word_starts: np.ndarray) -> Ragged:
        """Encode UTF-8 texts, splitting at text starts and at bytes flagged in ``word_starts``."""
        is_boundary = np.append(word_starts, True)
        is_boundary[texts.offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = Ragged(texts.values, word_offsets).to_binary().dictionary_encode()
        cache_indices = self._entries(words.dictionary)
        ids = self._ids.take(cache_indices[words.indices.to_numpy()])
        return ids.joined(np.searchsorted(word_offsets, texts.offsets))

    def _entries(self, words: pa.Array) -> np.ndarray:
        """Return the cache index of each of the distinct ``words``, encoding any cache misses."""
        if len(self._ids.values) > _REMEMBERED_IDS:
            num_retained = self._ids.offsets.searchsorted(_REMEMBERED_IDS // 2) - 1
            self._words, self._ids = self._words[:num_retained], self._ids.head(
                num_retained
            )
        matches = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        cache_hits = np.flatnonzero(matches >= 0)
        cache_indices = np.full(len(words), -1)
        cache_indices[matches[cache_hits]] = cache_hits
        new_words = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._ids) + np.arange(len(new_words))
        texts = [
            word.decode(errors="replace")
            for word in new_words.to_numpy(zero_copy_only=False)
        ]
        self._ids = self._ids.followed_by(self._encode_words(texts))
        self._words = pa.concat_arrays([self._words, new_words])
        return cache_indices


class TextEncoder:
    """A serializable wrapper around a ``tokenizers`` tokenizer, for use on executors.

    The tokenizer file is read on the driver. The output exactly matches the library's
    ``encode(text, add_special_tokens=False)`` with no truncation or padding, followed by ``end_id``.
    """

    def __init__(self, spark: SparkSession, path: str, end_id: int):
        tokenizer_json = Path(path).read_text(encoding="utf-8")
        self._definition = spark.sparkContext.broadcast(tokenizer_json)
        self.end_id = end_id

    def encode(self, texts: pa.Array) -> Ragged:
        """Return the token ids of each text. ``texts`` must not contain nulls."""
        return _load(self._definition.value)(texts).append(self.end_id)


@lru_cache(maxsize=1)
def _load(tokenizer_json: str) -> Callable[[pa.Array], Ragged]:
    """Build an encode function that caches by word, unless that changes the probe text's ids."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode_uncached(texts: list[str]) -> Ragged:
        ids, offsets = [], [0]
        for start in range(0, len(texts), _TEXTS_PER_CALL):
            batch = texts[start : start + _TEXTS_PER_CALL]
            for encoded in tokenizer.encode_batch_fast(batch, add_special_tokens=False):
                ids += encoded.ids
                offsets.append(len(ids))
        return Ragged(np.array(ids, ID_TYPE), np.array(offsets))

    word_encoder = CachedWordEncoder(encode_uncached)

    def encode_by_word(texts: pa.Array) -> Ragged:
        content = Ragged.from_bytes(texts)
        return word_encoder.encode(content, _word_starts(content.values))

    if np.array_equal(
        encode_by_word(pa.array([_PROBE_TEXT])).values,
        encode_uncached([_PROBE_TEXT]).values,
    ):
        return encode_by_word
    return lambda texts: encode_uncached(texts.to_pylist())


def _word_starts(content: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that byte-level tokenizers never merge with the preceding byte.

    These are closing punctuation after an ASCII letter, and ASCII whitespace after a character that
    is definitely not whitespace. In UTF-8, all non-ASCII whitespace is either two bytes starting
    with C2 or three bytes starting with E1 to E3.
    """
    is_word_start = (content == 0x20) | (content - np.uint8(0x09) <= 4)
    is_word_start[1:] &= content[:-1] > 0x20
    is_word_start[2:] &= content[:-2] != 0xC2
    is_word_start[3:] &= content[:-3] - np.uint8(0xE1) > 2
    is_letter = (content | 0x20) - np.uint8(ord("a")) < 26
    is_word_start[1:] |= is_letter[:-1] & _IS_CLOSING_MARK.take(content[1:])
    return is_word_start
