"""Read the normalisation settings from a SentencePiece model file, which is a serialised protobuf."""

from __future__ import annotations

import os
from collections import defaultdict
from dataclasses import dataclass
from io import BytesIO
from pathlib import Path

DEFAULT_MODEL = "piece_bpe_32k.model"

# Protobuf field numbers for the model, piece, trainer spec and normaliser spec messages.
_PIECES, _TRAINER, _NORMALISER = 1, 2, 3
_PIECE_TEXT, _PIECE_TYPE = 1, 3
_SPACE_AS_SUFFIX_FIELD = 24
_CHARACTER_MAP = 2
_ADD_DUMMY_SPACE = 3
_REMOVE_EXTRA_SPACES = 4
_ESCAPE_SPACES = 5

_USER_DEFINED_TYPE = 4
_VARINT, _SIZED = 0, 2
_FIXED_WIRE_TYPE_SIZES = {1: 8, 5: 4}


def read_model(path: str | None = None) -> bytes:
    """Read a model file on the driver. Defaults to ``DEFAULT_MODEL`` in the ``TOKENIZER_DIR`` directory."""
    return (
        Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    ).read_bytes()


@dataclass(frozen=True)
class NormaliserSettings:
    character_map: bytes
    protected: tuple[bytes, ...]
    add_dummy_space: bool
    space_as_suffix: bool
    remove_extra_spaces: bool
    escape_spaces: bool

    @classmethod
    def of(cls, model: bytes) -> NormaliserSettings:
        fields = _parse_protobuf_fields(model)
        trainer, normaliser = (
            _parse_protobuf_fields(b"".join(fields[number]))
            for number in (_TRAINER, _NORMALISER)
        )
        pieces = map(_parse_protobuf_fields, fields[_PIECES])
        return cls(
            character_map=normaliser.get(_CHARACTER_MAP, [b""])[-1],
            protected=tuple(
                piece[_PIECE_TEXT][-1]
                for piece in pieces
                if piece[_PIECE_TYPE] == [_USER_DEFINED_TYPE]
            ),
            add_dummy_space=bool(normaliser.get(_ADD_DUMMY_SPACE, [True])[-1]),
            space_as_suffix=bool(trainer.get(_SPACE_AS_SUFFIX_FIELD, [False])[-1]),
            remove_extra_spaces=bool(normaliser.get(_REMOVE_EXTRA_SPACES, [True])[-1]),
            escape_spaces=bool(normaliser.get(_ESCAPE_SPACES, [True])[-1]),
        )


def disable_normaliser(model: bytes) -> bytes:
    """Return the model with normalisation disabled, for text that is already normalised.

    Relies on fields appended to a protobuf message overriding earlier values.
    """
    overrides = bytes(
        [
            _CHARACTER_MAP << 3 | _SIZED,
            0,
            _ADD_DUMMY_SPACE << 3,
            0,
            _REMOVE_EXTRA_SPACES << 3,
            0,
        ]
    )
    return model + bytes([_NORMALISER << 3 | _SIZED, len(overrides)]) + overrides


def _parse_protobuf_fields(message: bytes) -> defaultdict[int, list]:
    """Parse a protobuf message into lists of values keyed by field number."""
    stream = BytesIO(message)
    fields = defaultdict(list)
    while stream.tell() < len(message):
        field_number, wire_type = divmod(_read_varint(stream), 8)
        value = (
            _read_varint(stream)
            if wire_type == _VARINT
            else stream.read(
                _FIXED_WIRE_TYPE_SIZES.get(wire_type) or _read_varint(stream)
            )
        )
        fields[field_number].append(value)
    return fields


def _read_varint(stream: BytesIO) -> int:
    (byte,) = stream.read(1)
    return byte if byte < 0x80 else byte & 0x7F | _read_varint(stream) << 7
