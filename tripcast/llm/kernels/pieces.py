"""Pre-tokenize texts into the pieces that byte-level BPE encodes separately."""

import sys
from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
import regex

from tripcast.llm.kernels.arrays import as_bytes, change_mask

# The default vocabulary's pre-tokenization pattern and the contraction suffixes it matches.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")

_SIGN, _LETTER, _NUMBER, _SPACE = range(4)


def make_splitter(pattern: str) -> Callable[[pa.Array], pa.ListArray]:
    """Return a function that splits each text into the matches of ``pattern``, as bytes.

    Null texts produce an empty list.
    """
    if pattern == SPLIT_PATTERN:
        return partial(_split_into_runs, _character_kinds())
    return partial(_split_by_regex, pattern)


def _split_by_regex(pattern: str, texts: pa.Array) -> pa.ListArray:
    find_matches = regex.compile(pattern).finditer
    matches = [
        [match[0] for match in find_matches(text or "")] for text in texts.to_pylist()
    ]
    return pa.array(matches, pa.list_(pa.large_binary()))


def _split_into_runs(kinds: np.ndarray, texts: pa.Array) -> pa.ListArray:
    """Split texts with a vectorized equivalent of ``SPLIT_PATTERN``.

    Matches are runs of one character class, with special cases for whitespace and contractions.
    """
    data, bounds = as_bytes(texts)
    byte_offsets = np.append(np.flatnonzero(data >> 6 != 0b10), len(data))
    char_bounds = byte_offsets.searchsorted(bounds)
    chars = np.frombuffer((data.tobytes().decode() + "\0").encode("utf-32-le"), "<u4")
    char_classes = kinds[chars]
    is_text_start = np.zeros(len(chars), bool)
    is_text_start[char_bounds] = True
    is_piece_start = change_mask(char_classes) | is_text_start

    # Split off the last character of a whitespace run; a plain space joins the next piece.
    last_spaces = np.flatnonzero(
        (char_classes[:-1] == _SPACE)
        & (char_classes[1:] != _SPACE)
        & ~is_text_start[1:]
    )
    is_piece_start[last_spaces], is_piece_start[last_spaces + 1] = True, chars[
        last_spaces
    ] != ord(" ")

    # Merge an apostrophe that starts a piece with its contraction suffix, then split after it.
    apostrophes = np.flatnonzero(is_piece_start & (chars == ord("'")))
    for suffix in _CONTRACTIONS:
        matches = apostrophes
        for offset, letter in enumerate(suffix, 1):
            matches = matches[
                (chars[matches + offset] == ord(letter))
                & ~is_text_start[matches + offset]
            ]
        is_piece_start[matches + 1], is_piece_start[matches + 1 + len(suffix)] = (
            False,
            True,
        )

    piece_bounds = np.flatnonzero(is_piece_start)
    buffers = [None, pa.py_buffer(byte_offsets[piece_bounds]), pa.py_buffer(data)]
    pieces = pa.Array.from_buffers(pa.large_binary(), len(piece_bounds) - 1, buffers)
    return pa.ListArray.from_arrays(piece_bounds.searchsorted(char_bounds), pieces)


def _character_kinds() -> np.ndarray:
    """Build a lookup table from Unicode code point to character class."""
    kinds = np.full(sys.maxunicode + 1, _SIGN, np.uint8)
    all_chars = (
        np.arange(len(kinds), dtype="<u4")
        .tobytes()
        .decode("utf-32-le", "surrogatepass")
    )
    for kind, pattern in ((_LETTER, r"\p{L}+"), (_NUMBER, r"\p{N}+"), (_SPACE, r"\s+")):
        for match in regex.finditer(pattern, all_chars):
            kinds[match.start() : match.end()] = kind
    return kinds
