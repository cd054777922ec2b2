"""Normalise text according to a SentencePiece model's settings, tracking the source offset of each output byte."""

from __future__ import annotations

import re
from typing import NamedTuple

import numpy as np

from instep.llm.pieces.model import NormaliserSettings

_SPACE = ord(" ")
_SPACE_SYMBOL = "\N{LOWER ONE EIGHTH BLOCK}".encode()

# Maps a source offset to the rule that matches there: (number of bytes consumed, replacement).
Rules = dict[int, tuple[int, bytes]]


class AlignedBytes(NamedTuple):
    """Bytes, each paired with the source offset where its character or rule match starts.

    ``origins`` has one extra entry for the end offset.
    """

    data: np.ndarray
    origins: np.ndarray


class CharacterMap:
    """A model's compiled rules: a double-array trie over source bytes, whose leaves point to their replacements."""

    def __init__(self, compiled: bytes):
        trie_end = 4 + int.from_bytes(compiled[:4], "little")
        units = np.frombuffer(compiled[4:trie_end], "<u4").astype(np.int64)
        self._labels = units & 0x800000FF
        self._offsets = (units >> 10) << ((units & 0x200) >> 6)
        self._has_leaf = units & 0x100 > 0
        self._values = units & 0x7FFFFFFF
        self._replacements = compiled[trie_end:]

    def longest_rules(self, data: np.ndarray) -> Rules:
        """Find the longest matching rule, if any, at each character, using a vectorised trie traversal."""
        if not len(self._labels):
            return {}
        starts = np.flatnonzero(_is_utf8_start_byte(data))
        rules = {}
        nodes = np.full(len(starts), self._offsets[0])
        length = 0
        while len(starts):
            labels = data[starts + length]
            children, length = nodes ^ labels, length + 1
            has_child = self._labels[children] == labels
            starts = starts[has_child]
            children = children[has_child]
            nodes = children ^ self._offsets[children]
            is_rule = self._has_leaf[children]
            for start, offset in zip(
                starts[is_rule].tolist(),
                self._values[nodes[is_rule]].tolist(),
                strict=True,
            ):
                rules[start] = (
                    length,
                    self._replacements[offset : self._replacements.index(0, offset)],
                )
            has_more = starts + length < len(data)
            starts, nodes = starts[has_more], nodes[has_more]
        return rules


class Normaliser:
    def __init__(self, settings: NormaliserSettings):
        self._settings = settings
        self._map = CharacterMap(settings.character_map)
        symbols = b"|".join(
            map(re.escape, sorted(settings.protected, key=len, reverse=True))
        )
        self._protected = re.compile(b"(?=(%s))" % symbols) if symbols else None

    def __call__(self, source: bytes) -> AlignedBytes:
        settings = self._settings
        rules = self._rules(source)
        text = _apply_rules(source, rules)
        content_start = 0
        if settings.remove_extra_spaces:
            text = _collapse_spaces(text)
            content_start = _count_leading_space_bytes(source, rules)
        needs_dummy_space = settings.add_dummy_space and content_start < len(source)
        if needs_dummy_space and not settings.space_as_suffix:
            text = _insert_space(text, 0, content_start)
        if settings.escape_spaces:
            text = _escape_spaces(text)
        if settings.remove_extra_spaces:
            text = _strip_trailing_spaces(
                text, _SPACE_SYMBOL if settings.escape_spaces else b" "
            )
        if needs_dummy_space and settings.space_as_suffix:
            text = _insert_space(text, len(text.data), text.origins[-1])
            return _escape_spaces(text) if settings.escape_spaces else text
        return text

    def _rules(self, source: bytes) -> Rules:
        """Find the matching rules. User-defined symbols override the character map and are left unchanged."""
        rules = self._map.longest_rules(np.frombuffer(source, np.uint8))
        if self._protected:
            rules |= {
                match.start(): (len(match[1]), match[1])
                for match in self._protected.finditer(source)
            }
        return rules


def _is_utf8_start_byte(data: np.ndarray) -> np.ndarray:
    return data & 0xC0 != 0x80


def _apply_rules(source: bytes, rules: Rules) -> AlignedBytes:
    """Apply non-overlapping rules from left to right, copying unmatched characters unchanged."""
    is_start = np.append(_is_utf8_start_byte(np.frombuffer(source, np.uint8)), True)
    origins = np.maximum.accumulate(np.arange(len(is_start), dtype=np.int32) * is_start)
    parts, part_origins, cursor = [], [], 0
    for start, (length, replacement) in sorted(rules.items()):
        if start >= cursor:
            parts += source[cursor:start], replacement
            part_origins += origins[cursor:start], np.full(
                len(replacement), start, np.int32
            )
            cursor = start + length
    data = np.frombuffer(b"".join([*parts, source[cursor:]]), np.uint8)
    return AlignedBytes(data, np.concatenate([*part_origins, origins[cursor:]]))


def _count_leading_space_bytes(source: bytes, rules: Rules) -> int:
    """Count the leading source bytes that normalise to single spaces."""
    offset = 0
    while (rule := rules.get(offset, (1, source[offset : offset + 1])))[1] == b" ":
        offset += rule[0]
    return offset


def _collapse_spaces(text: AlignedBytes) -> AlignedBytes:
    """Remove leading spaces and collapse consecutive spaces into one."""
    is_space = text.data == _SPACE
    keep_mask = ~(np.append(is_space, False) & np.append(True, is_space))
    return AlignedBytes(text.data[keep_mask[:-1]], text.origins[keep_mask])


def _strip_trailing_spaces(text: AlignedBytes, space: bytes) -> AlignedBytes:
    raw, end = text.data.tobytes(), len(text.data)
    while raw.endswith(space, 0, end):
        end -= len(space)
    return AlignedBytes(text.data[:end], text.origins[: end + 1])


def _insert_space(text: AlignedBytes, index: int, origin: int) -> AlignedBytes:
    return AlignedBytes(
        np.insert(text.data, index, _SPACE), np.insert(text.origins, index, origin)
    )


def _escape_spaces(text: AlignedBytes) -> AlignedBytes:
    byte_lengths = np.where(
        np.append(text.data == _SPACE, False), len(_SPACE_SYMBOL), 1
    )
    escaped = text.data.tobytes().replace(b" ", _SPACE_SYMBOL)
    return AlignedBytes(
        np.frombuffer(escaped, np.uint8), np.repeat(text.origins, byte_lengths)
    )
