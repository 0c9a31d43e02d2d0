"""Vectorised 64-bit hashing of byte spans and words over a batch of texts."""

from string import ascii_letters, digits
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash

from tripcast.llm.kernels.arrays import as_bytes

GOLDEN_RATIO_64 = 0x9E3779B97F4A7C15

WHITE_SPACE = b" \t\n\v\f\r"
NOT_ALPHANUMERIC = bytes(
    code for code in range(128) if chr(code) not in ascii_letters + digits
)

# Longer words use xxHash: long patterned strings can be crafted to collide under any polynomial
# hash modulo 2**64.
_LONG_WORD_BYTES = 64


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective 64-bit mixing function in which every input bit affects all output bits."""
    values = values ^ (values >> np.uint64(32))
    values *= np.uint64(GOLDEN_RATIO_64)
    values ^= values >> np.uint64(29)
    values *= np.uint64(GOLDEN_RATIO_64)
    return values


class SpanHasher:
    """Position-independent polynomial hashing of arbitrary spans of ``data``."""

    def __init__(self, data: np.ndarray, seed: int = 0):
        base = GOLDEN_RATIO_64 + 8 * seed
        powers = np.cumprod(np.broadcast_to(np.uint64(base), len(data) + 1))
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(powers[:-1] * (data + np.uint16(1)), out=self._sums[1:])
        self._to_end = powers[::-1]
        self._from_end = np.uint64(pow(base, -len(data), 2**64))

    def spans(self, starts: np.ndarray | slice, ends: np.ndarray | slice) -> np.ndarray:
        """Return the hash of ``data[start:end]`` for each start and end."""
        sums = self._sums[ends] - self._sums[starts]
        sums *= self._to_end[starts]
        sums *= self._from_end
        return mix64(sums)


class TokenizedTexts(NamedTuple):
    """A tokenised batch of texts: word spans in ``data``, word hashes and per-text bounds."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    bounds: np.ndarray


def split_words(texts: pa.Array, separators: bytes = WHITE_SPACE) -> TokenizedTexts:
    """Split texts on runs of separators. Hashes ignore ASCII case; null texts have no words."""
    data, bounds = as_bytes(texts)
    lowered = data.tobytes().lower()
    is_word_byte = np.ones(256, bool)
    is_word_byte[list(separators)] = False
    in_word = np.frombuffer(lowered.translate(is_word_byte.tobytes()), bool)

    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[bounds] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1

    hashes = SpanHasher(np.frombuffer(lowered, np.uint8)).spans(starts, ends)
    for word_idx in np.flatnonzero(ends - starts > _LONG_WORD_BYTES):
        hashes[word_idx] = xxhash.xxh3_64_intdigest(
            lowered[starts[word_idx] : ends[word_idx]]
        )
    return TokenizedTexts(data, starts, ends, hashes, np.searchsorted(starts, bounds))
