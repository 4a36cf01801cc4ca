"""Parse the vocabulary, options and normalisation rules of a SentencePiece model file."""

import struct
from collections import defaultdict
from dataclasses import dataclass, field
from enum import IntEnum
from pathlib import Path
from typing import NamedTuple

import numpy as np


class PieceType(IntEnum):
    """Piece types, numbered as in the model file format."""

    NORMAL = 1
    UNKNOWN = 2
    CONTROL = 3
    USER_DEFINED = 4
    UNUSED = 5
    BYTE = 6


class Piece(NamedTuple):
    """A vocabulary entry. Its id is its index in the vocabulary."""

    text: str
    score: float
    kind: PieceType


@dataclass(frozen=True)
class PieceModel:
    """A SentencePiece model. Scores are merge ranks if `is_bpe`, otherwise log probabilities."""

    pieces: tuple[Piece, ...]
    is_bpe: bool
    rewrites: dict[bytes, bytes] = field(default_factory=dict)
    add_dummy_prefix: bool = True
    remove_extra_spaces: bool = True
    unknown_surface: str = " ⁇ "


def read_model(path: str | Path) -> PieceModel:
    """Read a unigram or BPE model, rejecting unsupported options that would affect encoding."""
    model_proto = _parse_proto_fields(Path(path).read_bytes())
    trainer_spec, normaliser_spec = (
        _parse_singular_fields(b"".join(model_proto[field_number]))
        for field_number in (2, 3)
    )
    pieces = tuple(
        Piece(
            p[1].decode(),
            struct.unpack("<f", p.get(2, bytes(4)))[0],
            PieceType(p.get(3, 1)),
        )
        for p in map(_parse_singular_fields, model_proto[1])
    )
    kinds = {piece.kind for piece in pieces}
    unsupported = {
        "a word or character vocabulary": trainer_spec.get(3, 1) > 2,
        "white space at the end of pieces": trainer_spec.get(24),
        "unescaped white space": not normaliser_spec.get(5, 1),
        "user-defined or unused pieces": kinds
        & {PieceType.USER_DEFINED, PieceType.UNUSED},
        "no piece for unknown characters": PieceType.UNKNOWN not in kinds,
    }
    for feature, present in unsupported.items():
        if present:
            raise ValueError(f"{path} has {feature}, which is not supported")
    return PieceModel(
        pieces,
        is_bpe=trainer_spec.get(3, 1) == 2,
        rewrites=_parse_normalization_rules(normaliser_spec.get(2, b"")),
        add_dummy_prefix=bool(normaliser_spec.get(3, 1)),
        remove_extra_spaces=bool(normaliser_spec.get(4, 1)),
        unknown_surface=trainer_spec.get(
            44, PieceModel.unknown_surface.encode()
        ).decode(),
    )


def _parse_proto_fields(message: bytes) -> dict[int, list]:
    """Parse a protobuf message into values by field number: ints for varints, otherwise bytes."""
    fields, pos = defaultdict(list), 0
    while pos < len(message):
        tag, pos = _read_varint(message, pos)
        value = fixed_size = {1: 8, 5: 4}.get(tag & 7)
        if fixed_size is None:
            value, pos = _read_varint(message, pos)
        if tag & 7:
            value, pos = message[pos : pos + value], pos + value
        fields[tag >> 3].append(value)
    return fields


def _parse_singular_fields(message: bytes) -> dict:
    return {
        field_number: values[-1]
        for field_number, values in _parse_proto_fields(message).items()
    }


def _read_varint(message: bytes, pos: int) -> tuple[int, int]:
    value = shift = 0
    while message[pos] & 0x80:
        value |= (message[pos] & 0x7F) << shift
        pos, shift = pos + 1, shift + 7
    return value | message[pos] << shift, pos + 1


def _parse_normalization_rules(charsmap: bytes) -> dict[bytes, bytes]:
    """Parse the precompiled character map: a double-array trie followed by replacement strings."""
    if not charsmap:
        return {}
    (trie_size,) = struct.unpack_from("<I", charsmap)
    units = np.frombuffer(charsmap, "<u4", trie_size // 4, 4).astype(np.int64)
    replacements = charsmap[4 + trie_size :]
    nodes = np.arange(len(units))
    bases = (nodes ^ (units >> 10 << ((units & 0x200) >> 6))).tolist()
    # A node's index is its parent's base XOR its label. Leaves have the top bit set instead.
    children = defaultdict(list)
    for node, unit in enumerate(units.tolist()):
        if unit & 0xFF and not unit >> 31:
            children[node ^ (unit & 0xFF)].append(
                (node, bytes([unit & 0xFF]), unit & 0x100)
            )
    rules, stack = {}, [(0, b"")]
    while stack:
        parent, prefix = stack.pop()
        for node, label, has_leaf in children[bases[parent]]:
            stack.append((node, prefix + label))
            if has_leaf:
                start = int(units[bases[node]]) & 0x7FFFFFFF
                rules[prefix + label] = replacements[
                    start : replacements.index(0, start)
                ]
    return rules
