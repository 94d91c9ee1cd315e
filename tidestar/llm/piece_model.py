"""Serialise a SentencePiece BPE model directly from a byte-level vocabulary.

SentencePiece operates on characters and always merges the adjacent pair that forms the
highest-scoring piece. Mapping each byte to one character and using the negated rank as the score
makes this equivalent to byte-level BPE.
"""

import struct
from collections.abc import Sequence

# Byte b maps to the character U+0100 + b. None of these has a special meaning in SentencePiece.
_BYTE_TO_CHARACTER = {byte: 0x100 + byte for byte in range(256)}
_CHARACTER_TO_BYTE = {character: byte for byte, character in _BYTE_TO_CHARACTER.items()}

# Field numbers and enum values of SentencePiece's ModelProto and its nested messages.
_PIECES, _TRAINER_SPEC, _NORMALIZER_SPEC = 1, 2, 3
_PIECE, _SCORE, _TYPE = 1, 2, 3
_MODEL_TYPE = 3
_UNK_ID = 40
_BOS_ID = 41
_EOS_ID = 42
_NAME = 1
_ADD_DUMMY_PREFIX = 3
_REMOVE_EXTRA_WHITESPACES = 4
_ESCAPE_WHITESPACES = 5
_TYPE_UNKNOWN, _MODEL_TYPE_BPE = 2, 2


def to_piece(token: bytes) -> str:
    return token.decode("latin-1").translate(_BYTE_TO_CHARACTER)


def from_piece(piece: str) -> bytes:
    return piece.translate(_CHARACTER_TO_BYTE).encode("latin-1")


def serialise_model(tokens: Sequence[bytes]) -> bytes:
    """Serialise a model with token ranks as piece ids, appending the required unknown piece."""
    pieces = [
        {_PIECE: to_piece(token), _SCORE: -float(rank)}
        for rank, token in enumerate(tokens)
    ]
    pieces.append({_PIECE: "<unk>", _TYPE: _TYPE_UNKNOWN})
    trainer = {
        _MODEL_TYPE: _MODEL_TYPE_BPE,
        _UNK_ID: len(tokens),
        _BOS_ID: -1,
        _EOS_ID: -1,
    }
    normalizer = {
        _NAME: "identity",
        _ADD_DUMMY_PREFIX: False,
        _REMOVE_EXTRA_WHITESPACES: False,
        _ESCAPE_WHITESPACES: False,
    }
    encoded_pieces = b"".join(_encode_field(_PIECES, piece) for piece in pieces)
    return (
        encoded_pieces
        + _encode_field(_TRAINER_SPEC, trainer)
        + _encode_field(_NORMALIZER_SPEC, normalizer)
    )


def _encode_field(field_number: int, value: int | float | str | dict) -> bytes:
    """Encode one field in the protobuf wire format. A dict is encoded as a nested message."""
    if isinstance(value, int):
        return _encode_varint(field_number << 3) + _encode_varint(value % (1 << 64))
    if isinstance(value, float):
        return _encode_varint(field_number << 3 | 5) + struct.pack("<f", value)
    if isinstance(value, str):
        payload = value.encode()
    else:
        payload = b"".join(_encode_field(*item) for item in value.items())
    return (
        _encode_varint(field_number << 3 | 2) + _encode_varint(len(payload)) + payload
    )


def _encode_varint(value: int) -> bytes:
    return (
        bytes([value])
        if value < 0x80
        else bytes([value & 0x7F | 0x80]) + _encode_varint(value >> 7)
    )
