"""Byte-level BPE through a SentencePiece model that is written straight from a rank file.

Every byte stands for one character, every token becomes a piece scored by its negative rank, and
normalisation is off. SentencePiece then merges the adjacent pair of the lowest rank first, which
is what a rank file means. Nothing is trained, and there are no special tokens.

A null text is encoded like an empty one, and null ids decode to no bytes. Each row is handled on
its own, so repeated rows stay repeated. Result columns replace columns of the same names.
"""

import base64
import struct
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tillroll.llm.batches import (
    counts_to_offsets,
    build_struct_array,
    to_utf8_bytes,
    with_struct_fields,
)

# The pre-tokens of the GPT-2 family: contractions, words, numbers, symbols and white space.
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
MAX_MODEL_BYTES = 64 * 1024**2

# Bytes stand for the letters from U+0100 on, none of which means anything to SentencePiece.
_BYTE_TO_CHAR = {byte: 0x100 + byte for byte in range(256)}
_CHAR_TO_BYTE = {letter: byte for byte, letter in _BYTE_TO_CHAR.items()}
# Values of the enumerations in SentencePiece's model format.
_NORMAL_PIECE = 1
_UNKNOWN_PIECE = 2
_BPE_MODEL = 2
_CACHED_PRETOKENS, _LONGEST_CACHED = 400_000, 64


@dataclass(frozen=True)
class Vocabulary:
    """A serialised SentencePiece ``model``, the rank of each of its pieces, and a split pattern."""

    model: bytes
    ranks: list[int]
    pattern: str

    @classmethod
    def from_ranks(
        cls, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN
    ) -> "Vocabulary":
        """Tokens by rank, which is also their id. Ranks may have gaps."""
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "A byte-level vocabulary needs a token for each of the 256 bytes"
            )
        # Scores are 32-bit floats, which hold whole numbers exactly up to 2 ** 24.
        if len({rank for rank in ranks.values() if 0 <= rank < 2**24}) < len(ranks):
            raise ValueError("Ranks must be distinct and between 0 and 2 ** 24")
        tokens = sorted(filter(None, ranks), key=ranks.get)
        model = _serialise_model({token: ranks[token] for token in tokens})
        if len(model) > MAX_MODEL_BYTES:
            raise ValueError(f"A model of {len(model)} bytes is too large to broadcast")
        return cls(model, [ranks[token] for token in tokens], pattern)

    @classmethod
    def from_file(cls, path: str, pattern: str = SPLIT_PATTERN) -> "Vocabulary":
        """Read lines of a Base64 token and its rank. Executors need no copy of the file."""
        with open(path, "rb") as file:
            lines = [line.split() for line in file if line.strip()]
        return cls.from_ranks(
            {base64.b64decode(line[0]): int(line[1]) for line in lines}, pattern
        )

    def tokens(self) -> pa.Array:
        """The bytes of each id, mapped back from the model's pieces; null for an unused id."""
        processor = SentencePieceProcessor(model_proto=self.model)
        by_id = [None] * (max(self.ranks) + 1)
        for piece, rank in enumerate(self.ranks):
            by_id[rank] = (
                processor.id_to_piece(piece).translate(_CHAR_TO_BYTE).encode("latin-1")
            )
        return pa.array(by_id, pa.binary())


def encode(
    documents: DataFrame,
    vocabulary: Vocabulary,
    packed: bool = False,
    decode_again: bool = False,
) -> DataFrame:
    """Add the ``token_ids`` of each whole ``text``.

    They are a list, or if ``packed`` the little-endian 32-bit numbers that trainers map into
    memory. ``decode_again`` also adds what ``decode`` would, without a second worker per task.
    """
    tokens = vocabulary.tokens() if decode_again else None
    context = documents.sparkSession.sparkContext
    pattern = vocabulary.pattern
    shared = context.broadcast((vocabulary.model, vocabulary.ranks, tokens))
    ids_type = "binary" if packed else "array<int>"

    @F.arrow_udf(
        f"struct<token_ids: {ids_type}{', decoded: binary' if decode_again else ''}>"
    )
    def encode_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model, ranks, tokens = shared.value
        split = regex.compile(pattern).findall
        ids_of = _PretokenIdCache(model, ranks).__getitem__
        for batch in batches:
            texts = (text.decode(errors="replace") for text in to_utf8_bytes(batch))
            rows = [
                b"".join(map(ids_of, split(text, concurrent=False))) for text in texts
            ]
            offsets = pa.array(
                counts_to_offsets([len(ids) // 4 for ids in rows]), pa.int32()
            )
            lists = pa.ListArray.from_arrays(
                offsets, np.frombuffer(b"".join(rows), "<i4")
            )
            again = {"decoded": _decode_ids(lists, tokens)} if decode_again else {}
            yield build_struct_array(
                token_ids=pa.array(rows, pa.binary()) if packed else lists, **again
            )

    return with_struct_fields(documents, encode_texts("text"))


def decode(rows: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add ``decoded``, the bytes of a list of ``token_ids``; null if an id is null or unknown.

    They are bytes rather than text because a run of ids may end within a character.
    """
    tokens = rows.sparkSession.sparkContext.broadcast(vocabulary.tokens())

    @F.arrow_udf("binary")
    def decode_ids(id_lists: pa.Array) -> pa.Array:
        return _decode_ids(id_lists, tokens.value)

    return with_struct_fields(rows, F.struct(decode_ids("token_ids").alias("decoded")))


def _decode_ids(id_lists: pa.Array, tokens: pa.Array) -> pa.Array:
    ids = id_lists.flatten()
    known = pc.and_(pc.greater_equal(ids, 0), pc.less(ids, len(tokens)))
    offsets = counts_to_offsets(pc.list_value_length(id_lists).fill_null(0).to_numpy())
    parts = tokens.take(pc.if_else(known, ids, None))
    return pc.binary_join(pa.LargeListArray.from_arrays(offsets, parts), b"")


class _PretokenIdCache(dict):
    """The ids of pre-tokens as little-endian 32-bit numbers, remembered up to a bound."""

    def __init__(self, model: bytes, ranks: list[int]):
        self._processor = SentencePieceProcessor(model_proto=model)
        self._id_of_piece = [struct.pack("<i", rank) for rank in ranks]

    def __missing__(self, pretoken: str) -> bytes:
        letters = _token_to_chars(pretoken.encode())
        # A pre-token that is a token itself is taken whole, even if no merges lead to it.
        whole = self._processor.piece_to_id(letters)
        if whole < len(self._id_of_piece):
            ids = self._id_of_piece[whole]
        else:
            ids = b"".join(
                [self._id_of_piece[piece] for piece in self._processor.encode(letters)]
            )
        if len(self) >= _CACHED_PRETOKENS:
            self.clear()
        if len(pretoken) <= _LONGEST_CACHED:
            self[pretoken] = ids
        return ids


def _token_to_chars(token: bytes) -> str:
    return token.decode("latin-1").translate(_BYTE_TO_CHAR)


def _serialise_model(ranks: dict[bytes, int]) -> bytes:
    """A ``ModelProto``: pieces (field 1), trainer settings (2) and normaliser settings (3)."""

    def piece(text: str, score: float, kind: int) -> bytes:
        return _encode_field(
            1,
            _encode_field(1, text.encode())
            + _encode_field(2, score)
            + _encode_field(3, kind),
        )

    known = [
        piece(_token_to_chars(token), -float(ranks[token]), _NORMAL_PIECE)
        for token in ranks
    ]
    unknown = piece("<unk>", 0.0, _UNKNOWN_PIECE)
    trainer = _encode_field(3, _BPE_MODEL) + _encode_field(4, len(ranks) + 1)
    # No dummy prefix (3), no squeezing (4) and no escaping (5) of white space.
    normaliser = (
        _encode_field(1, b"identity")
        + _encode_field(3, 0)
        + _encode_field(4, 0)
        + _encode_field(5, 0)
    )
    return b"".join(
        [*known, unknown, _encode_field(2, trainer), _encode_field(3, normaliser)]
    )


def _encode_field(number: int, value: bytes | float | int) -> bytes:
    """One field in the wire format of Protocol Buffers."""
    if isinstance(value, bytes):
        return _encode_varint(number << 3 | 2) + _encode_varint(len(value)) + value
    if isinstance(value, float):
        return _encode_varint(number << 3 | 5) + struct.pack("<f", value)
    return _encode_varint(number << 3) + _encode_varint(value)


def _encode_varint(value: int) -> bytes:
    return (
        bytes([value])
        if value < 128
        else bytes([value & 127 | 128]) + _encode_varint(value >> 7)
    )
