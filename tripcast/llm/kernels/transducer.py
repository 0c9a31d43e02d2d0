"""Byte-pair encoding (BPE) as a finite-state transducer from bytes to token IDs.

A token sequence is a valid BPE encoding if and only if every adjacent token pair is one (Berglund,
Martens and van der Merwe, 2024). A nondeterministic transducer can therefore traverse a trie of the
vocabulary and guess the token boundaries. It is determinised lazily by subset construction, with
each transition built on first use.

The candidate tokenisations depend only on the pending (not yet emitted) bytes, so those bytes
identify a state. Each of their suffixes that is a token prefix has one candidate, which stores the
encoding of the bytes before that suffix.
"""

from array import array
from collections.abc import Callable, Hashable, Mapping
from itertools import repeat
from math import inf
from operator import add

import numpy as np
import pyarrow as pa

from tripcast.llm.kernels.arrays import as_bytes, sizes_to_bounds, concat_ranges
from tripcast.llm.kernels.hashing import GOLDEN_RATIO_64

MAX_TRANSITIONS = 900_000
_ID_BYTES = 4
_SINGLE_BYTES = [bytes([value]) for value in range(256)]
# A symbol is a byte or the end-of-piece marker. State IDs reserve their low bits for a symbol, so
# ``state | symbol`` forms a single transition key.
_END, _SYMBOL_BITS = 256, 9


class BoundedCache(dict):
    """Memoisation cache for a function, cleared entirely when it would exceed ``limit`` entries."""

    def __init__(self, function: Callable, limit: float = inf):
        self._function, self._limit = function, limit

    def __missing__(self, key: Hashable):
        if len(self) >= self._limit:
            self.clear()
        value = self[key] = self._function(key)
        return value


def pack_token_id(token_id: int) -> bytes:
    """Serialise a token ID as a 32-bit integer."""
    return array("i", [token_id]).tobytes()


class MergeTransducer:
    """Single-pass BPE encoder that emits a token as soon as all remaining candidates agree on it.

    Lookahead is bounded by the vocabulary, not by the input (Berglund and van der Merwe, 2023).
    Once ``max_transitions`` is reached, the cached states are evicted and rebuilt on demand.
    """

    def __init__(
        self, ranks: Mapping[bytes, int], max_transitions: int = MAX_TRANSITIONS
    ):
        self._ranks = ranks
        self._max_transitions = max_transitions
        self._slot_bits = (2 * max_transitions).bit_length()
        self._ids = {token: pack_token_id(rank) for token, rank in ranks.items()}
        self._spelling = {packed: token for token, packed in self._ids.items()}
        self._trie = {token[: end + 1] for token in ranks for end in range(len(token))}
        self._is_encoding = BoundedCache(self._survives_merging, max_transitions // 3)
        self._transitions = BoundedCache(self._add_transition)
        self._forget_states()

    def encode(self, piece: bytes) -> bytes:
        """Encode ``piece`` as packed token IDs."""
        state, output = self.feed(piece)
        return output + self.flush(state)

    def encode_together(self, pieces: pa.Array) -> pa.ListArray:
        """Encode a bounded batch of short pieces, advancing all by one symbol per iteration."""
        if len(self._transitions) >= self._max_transitions:
            self._forget_states()
        if self._recent is None:
            self._recent = np.full((1 << self._slot_bits, 2), -1)
        data, bounds = as_bytes(pieces)
        symbols = np.insert(data.astype(np.int16), bounds[1:], _END)
        bounds = bounds + np.arange(len(bounds))

        transition_ids = np.empty(len(symbols), np.int64)
        positions = bounds[:-1]
        states = np.zeros(len(pieces), np.int64)
        while len(positions):
            transition_ids[positions] = self._look_up(states | symbols[positions])
            positions = positions[symbols[positions] != _END]
            positions, states = (
                positions + 1,
                np.asarray(self._targets)[transition_ids[positions]],
            )

        starts, ends = np.asarray(self._output_bounds)[
            [transition_ids, transition_ids + 1]
        ]
        token_ids = np.asarray(self._outputs)[concat_ranges(starts, ends - starts)]
        return pa.ListArray.from_arrays(
            sizes_to_bounds(ends - starts)[bounds], token_ids
        )

    def feed(self, data: bytes, state: int = 0) -> tuple[int, bytes]:
        """Consume ``data`` from the latest state; return the new state and emitted packed IDs."""
        output = array("i")
        for byte in data:
            if len(self._transitions) >= self._max_transitions:
                state = self._forget_all_but(state)
            index = self._transitions[state | byte]
            output += self._outputs[
                self._output_bounds[index] : self._output_bounds[index + 1]
            ]
            state = self._targets[index]
        return state, output.tobytes()

    def flush(self, state: int) -> bytes:
        """Return the remaining packed token IDs for input that ends in ``state``."""
        return self._encodings[self._pending[state >> _SYMBOL_BITS]]

    def _look_up(self, keys: np.ndarray) -> np.ndarray:
        """Look up transition indices in bulk. Most are served from a direct-mapped cache."""
        slots = (
            keys.view(np.uint64) * np.uint64(GOLDEN_RATIO_64) >> (64 - self._slot_bits)
        ).view(np.int64)
        cached_keys, indices = self._recent.take(slots, axis=0).T
        misses = np.flatnonzero(cached_keys != keys)
        indices[misses] = [self._transitions[key] for key in keys[misses].tolist()]
        self._recent[slots[misses]] = np.column_stack([keys[misses], indices[misses]])
        return indices

    def _add_transition(self, key: int) -> int:
        """Build the transition for a packed (state, symbol) key and return its index."""
        state, symbol = divmod(key, 1 << _SYMBOL_BITS)
        if symbol == _END:
            target = 0
            emitted = self._encodings[self._pending[state]]
        else:
            target, emitted = self._determinise(
                self._pending[state] + _SINGLE_BYTES[symbol]
            )
        self._targets.append(target)
        self._outputs.frombytes(emitted)
        self._output_bounds.append(len(self._outputs))
        return len(self._targets) - 1

    def _determinise(self, buffer: bytes) -> tuple[int, bytes]:
        starts = [start for start in range(len(buffer)) if buffer[start:] in self._trie]
        candidates = {start: self._encodings[buffer[:start]] for start in starts}
        # Exactly one candidate can complete a token here, which creates a new candidate.
        for start in starts:
            token_id = self._ids.get(buffer[start:])
            if (
                token_id
                and self._is_encoding[candidates[start][-_ID_BYTES:] + token_id]
            ):
                candidates[len(buffer)] = candidates[start] + token_id
                break

        min_encoding = min(candidates.values())
        max_encoding = max(candidates.values())
        emitted, n_consumed = b"", 0
        while token_id := min_encoding[len(emitted) : len(emitted) + _ID_BYTES]:
            if not max_encoding.startswith(token_id, len(emitted)):
                break
            emitted = emitted + token_id
            n_consumed = n_consumed + len(self._spelling[token_id])

        for start, encoding in candidates.items():
            self._encodings.setdefault(
                buffer[n_consumed:start], encoding[len(emitted) :]
            )
        return self._state_of(buffer[n_consumed:]), emitted

    def _state_of(self, pending: bytes) -> int:
        if pending not in self._states:
            self._states[pending] = len(self._pending) << _SYMBOL_BITS
            self._pending.append(pending)
        return self._states[pending]

    def _forget_states(self) -> None:
        self._transitions.clear()
        self._recent = None
        self._targets, self._outputs, self._output_bounds = (
            array("q"),
            array("i"),
            array("q", [0]),
        )
        self._pending, self._states, self._encodings = [b""], {b"": 0}, {b"": b""}

    def _forget_all_but(self, state: int) -> int:
        """Reset the cache, keeping only ``state`` and its candidates, and return its new ID."""
        pending = self._pending[state >> _SYMBOL_BITS]
        old_encodings = self._encodings
        self._forget_states()
        prefixes = (pending[:end] for end in range(len(pending) + 1))
        self._encodings |= {
            key: old_encodings[key] for key in prefixes if key in old_encodings
        }
        return self._state_of(pending)

    def _survives_merging(self, ids: bytes) -> bool:
        """Check whether BPE, merging lowest rank first, reproduces the given one or two tokens."""
        expected = [
            self._spelling[key] for key in (ids[:_ID_BYTES], ids[_ID_BYTES:]) if key
        ]
        parts = [_SINGLE_BYTES[byte] for byte in b"".join(expected)]
        while len(parts) > 1:
            ranks = list(map(self._ranks.get, map(add, parts, parts[1:]), repeat(inf)))
            if (min_rank := min(ranks)) == inf:
                break
            merge_idx = ranks.index(min_rank)
            parts[merge_idx] += parts.pop(merge_idx + 1)
        return parts == expected
