"""Byte-level BPE encoding and decoding for DataFrames, without a shuffle.

The vocabulary is converted to a SentencePiece model (see ``piece_model``) and broadcast. Tasks
split each text into pre-tokens, apply BPE merges to the uncached ones, and concatenate the ids.
"""

import base64
import sys
import unicodedata
from collections.abc import Iterator, Mapping
from functools import cache
from itertools import chain, filterfalse
from pathlib import Path
from struct import pack

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, StructType
from sentencepiece import SentencePieceProcessor

from tidestar.llm.batches import slice_by_size, rebatch_by_text_size
from tidestar.llm.columns import map_batches, text_or_empty
from tidestar.llm.piece_model import from_piece, serialise_model, to_piece

# The pre-tokenization pattern used with the public byte-level rank files.
PRE_TOKEN_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

MAX_VOCAB_SIZE = 1 << 21
"""Limits the broadcast model's size and keeps every rank exact as a 32-bit float score."""

_MAX_CACHED_CHARACTERS = 3_000_000
_NON_LETTER_PLACEHOLDER = chr(0xFFFF)


class ByteBpe:
    """A byte-level BPE tokenizer built from token ranks. Special tokens are not supported."""

    def __init__(
        self,
        spark: SparkSession,
        ranks: Mapping[bytes, int],
        pattern: str = PRE_TOKEN_PATTERN,
    ):
        if (
            sorted(ranks.values()) != list(range(len(ranks)))
            or len(ranks) > MAX_VOCAB_SIZE
        ):
            raise ValueError(
                f"ranks must count up from 0 without gaps, to {MAX_VOCAB_SIZE} at most"
            )
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError("every single byte must have a rank")
        self._model = spark.sparkContext.broadcast(
            serialise_model(sorted(ranks, key=ranks.get))
        )
        self._pattern = pattern

    @classmethod
    def from_file(
        cls, spark: SparkSession, path: str | Path, pattern: str = PRE_TOKEN_PATTERN
    ) -> "ByteBpe":
        """Load a ``.tiktoken`` file with one base64-encoded token and its rank per line."""
        entries = map(bytes.split, filter(None, Path(path).read_bytes().splitlines()))
        return cls(
            spark,
            {base64.b64decode(token): int(rank) for token, rank in entries},
            pattern,
        )

    def encode(
        self, docs: DataFrame, *, packed: bool = False, decoded: bool = False
    ) -> DataFrame:
        """Replace ``text`` with ``token_ids`` and ``n_tokens``, matching tiktoken's encoding.

        Each row is encoded independently and in full, including duplicates. Null text has no tokens.
        Ids are returned as an array or, if ``packed``, as little-endian 32-bit integers (the token
        file format). ``decoded`` adds a column of that name with the output of ``decode``, computed
        in the same pass. Empty input yields empty output, and added columns overwrite existing
        columns of the same name.
        """
        model = self._model
        pattern = self._pattern
        unsupported_chars = _characters_unknown_to_tiktoken()
        added_schema = StructType().add(
            "token_ids", BinaryType() if packed else ArrayType(IntegerType())
        )
        added_schema.add("n_tokens", "long")
        if decoded:
            added_schema.add("decoded", BinaryType())

        def encode_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            processor = SentencePieceProcessor(model_proto=model.value)
            encoder = _Encoder(processor, pattern, unsupported_chars)
            decoder = _Decoder(processor)
            for batch in rebatch_by_text_size(batches):
                texts = [
                    text.decode(errors="replace") for text in batch["text"].to_pylist()
                ]
                packed_ids = encoder.encode(texts)
                ids = _unpack_token_ids(packed_ids)
                passthrough = batch.drop_columns("text")
                columns = [
                    *passthrough.columns,
                    pa.array(packed_ids, pa.binary()) if packed else ids,
                ]
                columns.append(ids.value_lengths().cast(pa.int64()))
                if decoded:
                    columns.append(decoder.decode(ids))
                yield pa.record_batch(
                    columns, names=passthrough.schema.names + added_schema.names
                )

        input_df = docs.drop(*added_schema.names).withColumn(
            "text", text_or_empty().cast("binary")
        )
        return map_batches(
            input_df,
            encode_batches,
            StructType([*input_df.drop("text").schema, *added_schema]),
        )

    def decode(self, token_ids: Column | str) -> Column:
        """Decode packed or array token ids to bytes. Nulls stay null; unknown ids raise an error."""
        model = self._model

        @F.arrow_udf("binary")
        def decode_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            decoder = _Decoder(SentencePieceProcessor(model_proto=model.value))
            for batch in batches:
                ids = (
                    batch
                    if pa.types.is_nested(batch.type)
                    else _unpack_token_ids(batch.to_pylist())
                )
                row_slices = slice_by_size(ids.value_lengths())
                yield pa.concat_arrays(
                    [decoder.decode(ids[row_slice]) for row_slice in row_slices]
                )

        return decode_ids(token_ids)


class _Encoder:
    """Encodes texts as packed token ids, caching the ids of recent pre-tokens."""

    def __init__(
        self,
        model: SentencePieceProcessor,
        pattern: str,
        unsupported_chars: frozenset[str],
    ):
        self._model = model
        self._pattern = regex.compile(pattern)
        self._too_new = unsupported_chars
        self._packed: dict[str, bytes] = {}
        self._cached_characters = 0

    def encode(self, texts: list[str]) -> list[bytes]:
        pre_tokenized = [self._pre_tokens(text) for text in texts]
        if self._cached_characters > _MAX_CACHED_CHARACTERS:
            self._packed, self._cached_characters = {}, 0
        self._merge(
            list(
                set(
                    filterfalse(
                        self._packed.__contains__, chain.from_iterable(pre_tokenized)
                    )
                )
            )
        )
        return [
            b"".join(map(self._packed.__getitem__, pre_tokens))
            for pre_tokens in pre_tokenized
        ]

    def _pre_tokens(self, text: str) -> list[str]:
        if text.isascii() or self._too_new.isdisjoint(text):
            return self._pattern.findall(text, concurrent=False)
        masked = "".join(
            _NON_LETTER_PLACEHOLDER if char in self._too_new else char for char in text
        )
        return [
            text[match.start() : match.end()]
            for match in self._pattern.finditer(masked)
        ]

    def _merge(self, pre_tokens: list[str]) -> None:
        """Encode and cache pre-tokens. Exact vocabulary matches stay whole, even if unreachable by merges."""
        if not pre_tokens:
            return
        pieces = [to_piece(pre_token.encode()) for pre_token in pre_tokens]
        unk_id = self._model.unk_id()
        merged_ids = self._model.encode(pieces, num_threads=1)
        for pre_token, piece_id, ids in zip(
            pre_tokens, self._model.piece_to_id(pieces), merged_ids
        ):
            ids = ids if piece_id == unk_id else [piece_id]
            self._packed[pre_token] = pack(f"<{len(ids)}i", *ids)
        self._cached_characters += sum(map(len, pre_tokens))


class _Decoder:
    """Decodes token ids by mapping the characters of each piece back to bytes."""

    def __init__(self, model: SentencePieceProcessor):
        pieces = model.id_to_piece(list(range(model.unk_id())))
        self._tokens = pa.array(map(from_piece, pieces), pa.binary())

    def decode(self, ids: pa.ListArray) -> pa.Array:
        offsets = pc.subtract(ids.offsets, ids.offsets[0])
        tokens = self._tokens.take(ids.flatten())
        return pc.binary_join(
            pa.ListArray.from_arrays(offsets, tokens, mask=ids.is_null()), b""
        )


def _unpack_token_ids(packed: list[bytes | None]) -> pa.ListArray:
    offsets = np.cumsum([0, *(len(row_bytes or b"") for row_bytes in packed)]) // 4
    ids = np.frombuffer(b"".join(filter(None, packed)), "<i4")
    return pa.ListArray.from_arrays(
        offsets, ids, mask=pa.array(row_bytes is None for row_bytes in packed)
    )


@cache
def _characters_unknown_to_tiktoken() -> frozenset[str]:
    """Return letters and digits newer than tiktoken's Unicode version, which it treats as symbols."""
    all_chars = (
        np.arange(sys.maxunicode, dtype="<u4").tobytes().decode("utf-32-le", "ignore")
    )
    alphanumerics = "".join(regex.findall(r"[\p{L}\p{N}]+", all_chars))
    new_chars = "".join(
        char for char in alphanumerics if unicodedata.category(char) == "Cn"
    )
    byte_ranks = {bytes([byte]): byte for byte in range(256)}
    matcher = tiktoken.Encoding(
        "letters",
        pat_str=r"[\p{L}\p{N}]",
        mergeable_ranks=byte_ranks,
        special_tokens={},
    )
    return frozenset(new_chars) - frozenset(
        bytes(matcher.encode_ordinary(new_chars)).decode()
    )
