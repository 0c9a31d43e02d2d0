"""Byte-level BPE encoding and decoding without a shuffle.

The vocabulary is broadcast. Each worker compiles it into a transducer whose states are built
lazily and cached across tasks.
"""

import base64
import os
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property
from pathlib import Path
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tripcast.llm.batches import (
    broadcast,
    convert_columns,
    sanitize_utf8,
    with_text_metrics,
)
from tripcast.llm.kernels.arrays import as_bytes, sizes_to_bounds
from tripcast.llm.kernels.pieces import SPLIT_PATTERN, make_splitter
from tripcast.llm.kernels.transducer import MAX_TRANSITIONS, MergeTransducer
from tripcast.llm.kernels.utf8 import Utf8StreamDecoder

RANKS_FILE = "byte_bpe_50k.tiktoken"

# Maximum piece length in bytes for vectorized encoding, and the number of pieces per batch.
_SHORT_PIECE, _PIECES_AT_ONCE = 32, 1 << 15


@dataclass(frozen=True)
class Tokenizer:
    """A BPE vocabulary and split pattern. Ranks serve as both token ids and merge priorities.

    Special tokens are not supported and are encoded as ordinary text. The pattern's letter and
    number classes follow the Unicode version of the installed ``regex`` package.

    Each worker caches about ``max_transitions`` transitions. A lower limit saves memory at the
    cost of speed and does not change the output.
    """

    ranks: Mapping[bytes, int]
    pattern: str = SPLIT_PATTERN
    max_transitions: int = MAX_TRANSITIONS

    def __post_init__(self):
        if any(bytes([byte]) not in self.ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )

    def __reduce__(self):
        """Pickle only the vocabulary and settings, excluding cached compiled state."""
        return type(self), (self.ranks, self.pattern, self.max_transitions)

    @classmethod
    def load(cls, path: str | None = None, pattern: str = SPLIT_PATTERN) -> Self:
        """Load base64 tokens and ranks, by default from ``RANKS_FILE`` in ``$TOKENIZER_DIR``."""
        fields = (
            Path(path or Path(os.environ["TOKENIZER_DIR"], RANKS_FILE))
            .read_bytes()
            .split()
        )
        return cls(
            dict(zip(map(base64.b64decode, fields[::2]), map(int, fields[1::2]))),
            pattern,
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as token ids. Null texts produce empty lists."""
        pieces = self._split(texts)
        dict_encoded = pieces.flatten().dictionary_encode()
        ids = self._encode_pieces(dict_encoded.dictionary).take(dict_encoded.indices)
        return pa.ListArray.from_arrays(ids.offsets.take(pieces.offsets), ids.values)

    def decode_stream(
        self, chunks: Iterable[Sequence[int] | pa.Array]
    ) -> Iterator[str]:
        """Decode incrementally, yielding text for each chunk of ids and then flushing the buffer.

        Null ids, unknown ids and invalid UTF-8 decode to U+FFFD.
        """
        decoder = Utf8StreamDecoder()
        for ids in chunks:
            yield decoder.feed(self._spell(pa.array(ids, pa.int64()))[0].tobytes())
        yield decoder.finish()

    def decode(self, id_lists: pa.ListArray) -> list[str]:
        """Decode each id list as ``decode_stream`` would. Null lists produce empty strings."""
        data, bounds = self._spell(id_lists.flatten())
        ends = bounds[sizes_to_bounds(id_lists.value_lengths().fill_null(0).to_numpy())]
        decoder = Utf8StreamDecoder()
        return [
            decoder.feed(row.tobytes()) + decoder.finish()
            for row in np.split(data, ends)[1:-1]
        ]

    def _encode_pieces(self, pieces: pa.Array) -> pa.ListArray:
        """Encode pieces by direct vocabulary lookup, falling back to the transducer."""
        tokens, token_ids = self._whole_tokens
        vocab_idx = pc.index_in(pieces, tokens)
        in_vocab = np.asarray(vocab_idx.is_valid())
        is_long = pc.binary_length(pieces).to_numpy() > _SHORT_PIECE
        masks = in_vocab, ~in_vocab & is_long, ~in_vocab & ~is_long
        matched_idx, long_idx, short_idx = map(np.flatnonzero, masks)

        packed_ids = map(self._transducer.encode, pieces.take(long_idx).to_pylist())
        parts = [
            token_ids.take(vocab_idx.take(matched_idx)),
            pa.array(
                [np.frombuffer(ids, np.int32) for ids in packed_ids], token_ids.type
            ),
        ]
        for batch_idx in np.array_split(
            short_idx, 1 + len(short_idx) // _PIECES_AT_ONCE
        ):
            parts.append(self._transducer.encode_together(pieces.take(batch_idx)))
        return pa.concat_arrays(parts).take(
            np.concatenate([matched_idx, long_idx, short_idx]).argsort()
        )

    def _spell(self, ids: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        unk_id = len(self._spellings) - 1
        ids = ids.fill_null(unk_id).to_numpy()
        return as_bytes(
            self._spellings.take(np.where((ids < 0) | (ids > unk_id), unk_id, ids))
        )

    @cached_property
    def _spellings(self) -> pa.Array:
        token_bytes = ["\N{REPLACEMENT CHARACTER}".encode()] * (
            max(self.ranks.values()) + 2
        )
        for token, rank in self.ranks.items():
            token_bytes[rank] = token
        return pa.array(token_bytes, pa.large_binary())

    @cached_property
    def _split(self) -> Callable[[pa.Array], pa.ListArray]:
        return make_splitter(self.pattern)

    @cached_property
    def _whole_tokens(self) -> tuple[pa.Array, pa.ListArray]:
        ids = pa.array([[rank] for rank in self.ranks.values()], pa.list_(pa.int32()))
        return pa.array(list(self.ranks), pa.large_binary()), ids

    @cached_property
    def _transducer(self) -> MergeTransducer:
        return MergeTransducer(self.ranks, self.max_transitions)


def encode_texts(
    docs: DataFrame,
    tokenizer: Tokenizer,
    column: str = "text",
    round_trip: bool = False,
) -> DataFrame:
    """Replace a text column with ``token_ids``, adding ``decoded`` if ``round_trip`` is set.

    Null and empty texts produce empty id lists, and long texts are never truncated. Returns one
    row per input row, including duplicates, so empty input gives empty output. Other columns pass
    through unchanged, including nulls, unless they share a name with an output column.
    """
    tokenizer_bc = broadcast(docs.sparkSession, tokenizer)

    def encode(texts: pa.Array) -> list:
        ids = tokenizer_bc.value.encode(texts)
        return [ids, tokenizer_bc.value.decode(ids)] if round_trip else [ids]

    output_ddl = "token_ids array<int>" + (", decoded string" if round_trip else "")
    return convert_columns(
        docs.withColumn(column, sanitize_utf8(column)), [column], encode, output_ddl
    )


def decode_ids(
    df: DataFrame, tokenizer: Tokenizer, column: str = "token_ids"
) -> DataFrame:
    """Replace a column of id lists with decoded ``text``, handling rows as in ``encode_texts``.

    Null and empty lists produce empty text. Null ids, unknown ids and invalid UTF-8 become U+FFFD.
    """
    tokenizer_bc = broadcast(df.sparkSession, tokenizer)
    ids_df = df.withColumn(column, col(column).cast("array<bigint>"))
    return convert_columns(
        ids_df, [column], lambda ids: [tokenizer_bc.value.decode(ids)], "text string"
    )


def with_token_counts(
    docs: DataFrame, tokenizer: Tokenizer, column: str = "text"
) -> DataFrame:
    """Add ``n_tokens``, the number of ids ``encode_texts`` produces, without returning the ids."""
    tokenizer_bc = broadcast(docs.sparkSession, tokenizer)

    def count_tokens(texts: pa.Array) -> list:
        return [pc.list_value_length(tokenizer_bc.value.encode(texts))]

    return with_text_metrics(docs, column, count_tokens, "n_tokens long")
