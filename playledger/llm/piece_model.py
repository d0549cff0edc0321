"""Parse the vocabulary of a SentencePiece BPE model file."""

import struct
from collections import defaultdict
from dataclasses import dataclass
from enum import IntEnum


class PieceKind(IntEnum):
    """SentencePiece piece types, numbered as in the protobuf schema."""

    NORMAL = 1
    UNKNOWN = 2
    CONTROL = 3
    USER_DEFINED = 4
    UNUSED = 5
    BYTE = 6


# Protobuf field numbers for the model, piece, trainer spec and normalizer spec messages.
_PIECES, _TRAINER, _NORMALIZER = 1, 2, 3
_TEXT, _SCORE, _KIND = 1, 2, 3
_MODEL_TYPE = 3
_BLANK_AS_SUFFIX = 24
_BYTE_FALLBACK = 35
_BEGIN_ID = 41
_END_ID = 42
_CHARACTER_MAP = 2
_DUMMY_PREFIX = 3
_SQUEEZE_BLANKS = 4
_ESCAPE_BLANKS = 5
_BPE_MODEL_TYPE = 2

# The character that represents a space in the pieces of a model file.
SPACE_MARKER = "▁"


@dataclass(frozen=True)
class PieceModel:
    """Tokenizer settings and pieces indexed by id, with space markers replaced by spaces."""

    texts: tuple[str, ...]
    scores: tuple[float, ...]
    kinds: tuple[PieceKind, ...]
    begin_id: int
    end_id: int
    dummy_prefix: bool

    @classmethod
    def parse(cls, content: bytes) -> "PieceModel":
        """Parse a BPE model with byte fallback and no normalization; otherwise raise ValueError."""
        model = _parse_fields(content)
        trainer = _parse_settings(model[_TRAINER])
        normalizer = _parse_settings(model[_NORMALIZER])
        pieces = [_parse_settings([piece]) for piece in model[_PIECES]]
        kinds = tuple(PieceKind(piece.get(_KIND, PieceKind.NORMAL)) for piece in pieces)
        unsupported_conditions = {
            "is not BPE": trainer.get(_MODEL_TYPE) != _BPE_MODEL_TYPE,
            "has no byte fallback": not trainer.get(_BYTE_FALLBACK),
            "puts blanks after words": trainer.get(_BLANK_AS_SUFFIX),
            "maps characters": normalizer.get(_CHARACTER_MAP),
            "removes blanks": normalizer.get(_SQUEEZE_BLANKS, True),
            "does not mark blanks": not normalizer.get(_ESCAPE_BLANKS, True),
            "has reserved pieces": {PieceKind.USER_DEFINED, PieceKind.UNUSED}
            & set(kinds),
        }
        for reason, is_unsupported in unsupported_conditions.items():
            if is_unsupported:
                raise ValueError(f"unsupported SentencePiece model: it {reason}")
        return cls(
            tuple(piece[_TEXT].decode().replace(SPACE_MARKER, " ") for piece in pieces),
            tuple(
                struct.unpack("<f", piece.get(_SCORE, bytes(4)))[0] for piece in pieces
            ),
            kinds,
            trainer.get(_BEGIN_ID, 1),
            trainer.get(_END_ID, 2),
            bool(normalizer.get(_DUMMY_PREFIX, True)),
        )

    def ids_of(self, kind: PieceKind) -> dict[str, int]:
        """Return a mapping from text to id for pieces of the given kind."""
        pieces = enumerate(zip(self.texts, self.kinds))
        return {
            text: piece_id
            for piece_id, (text, piece_kind) in pieces
            if piece_kind == kind
        }


def _parse_settings(messages: list[bytes]) -> dict[int, int | bytes]:
    return {
        field_number: values[-1]
        for field_number, values in _parse_fields(b"".join(messages)).items()
    }


def _parse_fields(message: bytes) -> dict[int, list]:
    """Decode a protobuf message into lists of integers or raw bytes, keyed by field number."""
    fields, pos = defaultdict(list), 0
    while pos < len(message):
        tag, pos = _read_varint(message, pos)
        if tag & 7 == 0:
            value, pos = _read_varint(message, pos)
        else:
            size, pos = (
                _read_varint(message, pos)
                if tag & 7 == 2
                else ({1: 8, 5: 4}[tag & 7], pos)
            )
            value, pos = message[pos : pos + size], pos + size
        fields[tag >> 3].append(value)
    return fields


def _read_varint(message: bytes, pos: int) -> tuple[int, int]:
    value = shift = 0
    while True:
        value |= (message[pos] & 0x7F) << shift
        pos, shift = pos + 1, shift + 7
        if message[pos - 1] < 0x80:
            return value, pos
