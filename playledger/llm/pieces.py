"""Vectorized SentencePiece BPE encoding and decoding.

The distinct words of a batch are stored in one flat symbol array. Each round finds the best-ranked
pair per word with a segmented minimum, merges the leftmost such pair in all words at once, and
compacts the array. Token ids and decoded texts match those of the SentencePiece library.

A word needs one round per merge, so the cost is quadratic in its length. Long words are therefore
split into bounded chunks, and the text around each chunk boundary is re-merged afterwards.
"""

import re
import sys
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playledger.batches import Batches, Columns, map_batches
from playledger.llm.documents import doc_id, select_id_and_text
from playledger.llm.piece_model import SPACE_MARKER, PieceKind, PieceModel
from playledger.llm.ragged import Ragged, lengths_to_offsets, spans
from playledger.llm.slicing import bounded_slices
from playledger.llm.tokenizing import ID_TYPE, CachedWordEncoder

# Maximum characters per chunk, and the initial number of characters re-merged on each side of a
# chunk boundary. Neither affects the output.
STRETCH = 128
_SEAM_REACH = 8

# Encoding and decoding allocate several numbers per input byte, and often run in the same task.
_SLICE_BYTES = 1 << 20

# Decoded form of the unknown piece.
_UNKNOWN_TEXT = " ⁇ "

_NO_MERGE = (1 << 31) - 1
_INVALID_BYTE_PATTERN = re.compile("[\udc80-\udcff]")


def encode_pieces(
    documents: DataFrame, model_path: str, add_bos: bool = True, add_eos: bool = True
) -> DataFrame:
    """Tokenize each row, returning its ``doc_id`` and packed ``ids`` without a shuffle.

    A null or empty text yields only the BOS and EOS ids. The model file is read on the driver.
    """
    model = _broadcast_model(documents.sparkSession, model_path)

    def encode(batches: Batches) -> Iterator[Columns]:
        codec = _load_codec(model.value)
        for batch in bounded_slices(batches, "text", _SLICE_BYTES):
            ids = codec.encode(batch["text"])
            ids = ids.prepend(codec.model.begin_id) if add_bos else ids
            ids = ids.append(codec.model.end_id) if add_eos else ids
            yield {"doc_id": batch["doc_id"], "ids": ids.to_binary()}

    return map_batches(select_id_and_text(documents), encode, "doc_id long, ids binary")


def decode_pieces(encoded: DataFrame, model_path: str) -> DataFrame:
    """Return each row's ``doc_id``, packed ``ids`` and decoded ``text``, without a shuffle.

    Null ids are treated as an empty list. Each invalid UTF-8 byte is replaced with U+FFFD.
    """
    model = _broadcast_model(encoded.sparkSession, model_path)

    def decode(batches: Batches) -> Iterator[Columns]:
        codec = _load_codec(model.value)
        for batch in bounded_slices(batches, "ids", _SLICE_BYTES):
            texts = codec.decode(Ragged.from_bytes(batch["ids"], ID_TYPE))
            yield {"doc_id": batch["doc_id"], "ids": batch["ids"], "text": texts}

    inputs = encoded.select(
        doc_id().alias("doc_id"), F.coalesce("ids", F.lit(b"")).alias("ids")
    )
    return map_batches(inputs, decode, "doc_id long, ids binary, text string")


class PieceCodec:
    """Batch encoder and decoder backed by the lookup tables of one model.

    A *symbol* is a piece id or, for an out-of-vocabulary character, its code point plus the
    vocabulary size.
    """

    def __init__(self, model: PieceModel):
        self.model = model
        self._size = len(model.texts)
        pieces = model.ids_of(PieceKind.NORMAL)
        self._character_symbols = np.arange(sys.maxunicode + 1) + self._size
        symbols = dict(pieces)
        for character in set("".join(pieces)):
            symbol = symbols.setdefault(character, ord(character) + self._size)
            self._character_symbols[ord(character)] = symbol

        # Any two symbols whose concatenation is a piece merge into it. Equal scores share a rank.
        ranks = np.unique(-np.array(model.scores), return_inverse=True)[1].tolist()
        merges = sorted(
            (
                symbols[text[:split]] << 32 | symbols[text[split:]],
                ranks[piece_id],
                piece_id,
            )
            for text, piece_id in pieces.items()
            for split in range(1, len(text))
            if text[:split] in symbols and text[split:] in symbols
        )
        sentinel = (np.iinfo(np.int64).max, _NO_MERGE, 0)
        self._pairs, self._ranks, self._merged = np.array([*merges, sentinel]).T.copy()

        if any(re.search("[^ ] |\n.|.\n", text, re.DOTALL) for text in pieces):
            raise ValueError("unsupported SentencePiece model: its pieces span words")
        byte_pieces = model.ids_of(PieceKind.BYTE)
        self._byte_ids = np.array(
            [byte_pieces[f"<0x{byte:02X}>"] for byte in range(256)], ID_TYPE
        )
        # Surface forms of all pieces in mid-text, followed by their forms at the start of a text.
        initial_texts = [
            text.removeprefix(" " * model.dummy_prefix) for text in model.texts
        ]
        surfaces = map(_surface_form, [*model.texts, *initial_texts], model.kinds * 2)
        self._surfaces = Ragged.from_lists(list(surfaces), "u1")
        self._memo = CachedWordEncoder(self._encode_words)

    def encode(self, texts: pa.Array) -> Ragged:
        """Encode each text of a non-null column as token ids."""
        texts = pc.replace_substring(texts, SPACE_MARKER, " ")
        if self.model.dummy_prefix:
            prefixed = pc.binary_replace_slice(texts, 0, 0, " ")
            texts = pc.if_else(pc.equal(pc.binary_length(texts), 0), texts, prefixed)
        content = Ragged.from_bytes(texts)
        is_space = content.values == ord(" ")
        word_starts = content.values == ord("\n")
        word_starts[1:] |= is_space[1:] & ~is_space[:-1]
        return self._memo.encode(content, word_starts)

    def decode(self, ids: Ragged) -> pa.Array:
        """Decode each list of token ids to text."""
        indices = ids.values.astype(np.int64)
        if indices.max(initial=0) >= self._size:
            raise ValueError(f"id {indices.max()} is not in the vocabulary")
        is_visible = self._surfaces.lengths[indices] > 0
        visible = Ragged(np.arange(len(indices)), ids.offsets).where(is_visible)
        indices[visible.values[visible.offsets[:-1][visible.lengths > 0]]] += self._size
        # Bytes separated by a control piece must not combine into one character.
        splits = np.union1d(ids.offsets, np.flatnonzero(~is_visible))
        segments = _decode_utf8_lossy(
            self._surfaces.take(indices).joined(splits).to_binary()
        )
        texts = Ragged.from_bytes(segments).joined(np.searchsorted(splits, ids.offsets))
        return texts.to_binary().view(pa.string())

    def _encode_words(self, words: list[str]) -> Ragged:
        code_points = np.frombuffer("".join(words).encode("utf-32-le"), "<u4")
        lengths = np.fromiter(map(len, words), np.int64)
        characters = Ragged(
            self._character_symbols[code_points], lengths_to_offsets(lengths)
        )
        splits = np.flatnonzero(spans(np.zeros_like(lengths), lengths) % STRETCH == 0)
        merged = self._merge_in_rounds(
            characters.values, np.diff(splits, append=len(code_points))
        )
        symbols = Ragged(merged, characters.offsets)
        for word_index in np.flatnonzero(lengths > STRETCH):
            self._mend_seams(characters[word_index], symbols[word_index])
        return self._fall_back_to_bytes(symbols.where(symbols.values >= 0))

    def _look_up(
        self, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each pair's merge rank and merged symbol (valid only if the pair can merge)."""
        pairs = left << 32 | right
        idx = self._pairs.searchsorted(pairs)
        return (
            np.where(self._pairs[idx] == pairs, self._ranks[idx], _NO_MERGE),
            self._merged[idx],
        )

    def _merge_in_rounds(
        self, characters: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Run BPE on each chunk. Symbols are stored at their first character, with -1 elsewhere."""
        symbols = characters.copy()
        positions = np.arange(len(characters))
        while len(lengths):
            offsets = lengths_to_offsets(lengths)
            current = symbols[positions]
            ranks, merged = self._look_up(current, np.roll(current, -1))
            ranks[offsets[1:] - 1] = _NO_MERGE
            best = np.minimum.reduceat(
                ranks << 32 | np.arange(len(ranks)), offsets[:-1]
            )
            has_merge = best >> 32 != _NO_MERGE
            left = best[has_merge] & 0xFFFFFFFF
            symbols[positions[left]], symbols[positions[left + 1]] = merged[left], -1
            is_active = np.repeat(has_merge, lengths)
            is_active[left + 1] = False
            positions = positions[is_active]
            lengths = lengths[has_merge] - 1
        return symbols

    def _mend_seams(self, characters: np.ndarray, symbols: np.ndarray) -> None:
        """Re-merge a word's chunk boundaries in place so the result matches whole-word BPE.

        The symbols match whole-word BPE if and only if every adjacent pair is unchanged when
        re-merged in isolation, which holds within any span merged in a single pass. A window over
        a boundary is therefore consistent on the left if its first symbol is unchanged, and is
        widened until it is. If its last symbol changed, the boundary advances to the window's end.
        """

        # In a run such as "=====" the boundary advances to the end, repeating the same few windows.
        @lru_cache(maxsize=256)
        def merge_window(window: bytes) -> np.ndarray:
            content = np.frombuffer(window, characters.dtype)
            return self._merge_in_rounds(content, np.array([len(content)]))

        def align(position: int, step: int) -> int:
            position = min(max(position, 0), len(symbols))
            while position < len(symbols) and symbols[position] < 0:
                position += step
            return position

        boundary = STRETCH
        while boundary < len(symbols):
            start = align(boundary - _SEAM_REACH, -1)
            end = align(boundary + _SEAM_REACH, 1)
            window = merge_window(characters[start:end].tobytes())
            while start > 0 and window[0] != symbols[start]:
                start = align(2 * start - boundary, -1)
                window = merge_window(characters[start:end].tobytes())
            last = align(end - 1, -1)
            last_unchanged = window[last - start] == symbols[last]
            symbols[start:end] = window
            boundary = -(-end // STRETCH) * STRETCH if last_unchanged else end

    def _fall_back_to_bytes(self, words: Ragged) -> Ragged:
        """Replace each out-of-vocabulary character with the pieces for its UTF-8 bytes."""
        is_unknown = words.values >= self._size
        code_points, inverse = np.unique(
            words.values[is_unknown] - self._size, return_inverse=True
        )
        utf8 = Ragged.from_lists(
            [chr(code_point).encode() for code_point in code_points], "u1"
        )
        pieces = Ragged(np.arange(self._size, dtype=ID_TYPE), np.arange(self._size + 1))
        id_lookup = pieces.followed_by(
            Ragged(self._byte_ids[utf8.values], utf8.offsets)
        )
        indices = words.values.copy()
        indices[is_unknown] = self._size + inverse
        return id_lookup.take(indices).joined(words.offsets)


def _surface_form(text: str, kind: PieceKind) -> bytes:
    """Return the bytes that a piece decodes to."""
    if kind == PieceKind.BYTE:
        return bytes([int(text[1:-1], 16)])
    return (
        {PieceKind.CONTROL: "", PieceKind.UNKNOWN: _UNKNOWN_TEXT}
        .get(kind, text)
        .encode()
    )


def _decode_utf8_lossy(content: pa.Array) -> pa.Array:
    """Decode binary values as UTF-8, replacing each invalid byte with U+FFFD."""
    try:
        return content.cast(pa.string())
    except pa.ArrowInvalid:
        escaped = (
            value.decode(errors="surrogateescape") for value in content.to_pylist()
        )
        return pa.array([_INVALID_BYTE_PATTERN.sub("\ufffd", text) for text in escaped])


def _broadcast_model(spark: SparkSession, path: str) -> Broadcast:
    content = Path(path).read_bytes()
    # Fail fast on an unsupported model, before any task starts.
    _load_codec(content)
    return spark.sparkContext.broadcast(content)


@lru_cache(maxsize=1)
def _load_codec(content: bytes) -> PieceCodec:
    return PieceCodec(PieceModel.parse(content))
