"""Byte-level BPE by rank files, run by a sentencepiece model made from the vocabulary.

A rank file lists byte strings; merging always joins the pair whose result has
the lowest rank.  Sentencepiece merges the pair whose result has the highest
score, so a model whose scores are the negative ranks merges alike.  Bytes are
written as printable characters, one each, because its pieces are text.
"""

from __future__ import annotations

import base64
import os
import struct
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from towerflow.llm.batches import ragged, text_slices
from towerflow.llm.tokens import PieceEncoder

RANKS = "byte_bpe_multi_50k.tiktoken"
# How the vocabulary's texts are split before merging.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# Bytes become the characters from here on: letters, none of which is white space or a byte itself.
FIRST_CHARACTER = 0x4E00
TO_CHARACTERS = {byte: chr(FIRST_CHARACTER + byte) for byte in range(256)}


def read_ranks(content: bytes) -> list[bytes]:
    """Byte strings by rank, from the content of a rank file."""
    ranks = {int(rank): base64.b64decode(token) for token, rank in map(bytes.split, content.splitlines())}
    return [ranks[i] for i in range(len(ranks))]


def as_characters(data: bytes) -> str:
    return data.decode("latin-1").translate(TO_CHARACTERS)


def _field(number: int, value: bytes | int | float) -> bytes:
    """One protocol-buffer field: bytes, integer or 32-bit float."""

    def varint(n: int) -> bytes:
        out = bytearray()
        while n > 127:
            out.append(n & 127 | 128)
            n >>= 7
        return bytes([*out, n])

    if isinstance(value, bytes):
        return varint(number << 3 | 2) + varint(len(value)) + value
    if isinstance(value, float):
        return varint(number << 3 | 5) + struct.pack("<f", value)
    return varint(number << 3) + varint(value)


def sentencepiece_model(vocabulary: list[bytes]) -> bytes:
    """A serialised BPE model: an unknown piece, then the vocabulary scored by negative rank.

    The normaliser is the identity and adds or removes no spaces.
    """
    unknown = _field(1, _field(1, b"<unk>") + _field(2, 0.0) + _field(3, 2))
    pieces = [_field(1, _field(1, as_characters(t).encode()) + _field(2, float(-rank))) for rank, t in enumerate(vocabulary)]
    trainer = _field(2, _field(3, 2) + _field(40, 0) + b"".join(_field(n, (1 << 64) - 1) for n in (41, 42, 43)))
    normaliser = _field(3, _field(1, b"identity") + _field(3, 0) + _field(4, 0) + _field(5, 0))
    return unknown + b"".join(pieces) + trainer + normaliser


class ByteBpe:
    """Encodes texts to ranks, and ranks back to bytes."""

    def __init__(self, content: bytes):
        self.vocabulary = read_ranks(content)
        self.whole = {token: rank for rank, token in enumerate(self.vocabulary)}
        self.processor = sentencepiece.SentencePieceProcessor(model_proto=sentencepiece_model(self.vocabulary))
        self.split = regex.compile(SPLIT)
        self.texts = PieceEncoder(self._encode_pieces)
        lengths = np.fromiter(map(len, self.vocabulary), np.int64, len(self.vocabulary))
        self.lengths, self.starts = lengths, np.cumsum(lengths) - lengths
        self.bytes = np.frombuffer(b"".join(self.vocabulary), np.uint8)

    def _encode_pieces(self, pieces: list[str]) -> list[list[int]]:
        """Ids of each piece, whose pre-tokens are merged separately."""
        split = [[m.encode() for m in self.split.findall(piece)] for piece in pieces]
        # A pre-token that is in the vocabulary is that id, reachable by merges or not.
        new = list({word for words in split for word in words if word not in self.whole})
        merged = self.processor.encode([as_characters(word) for word in new], num_threads=1)
        ids = {word: [i - 1 for i in one] for word, one in zip(new, merged)}
        return [[i for w in words for i in (ids[w] if w in ids else (self.whole[w],))] for words in split]

    def encode(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """All ids in order, and the offsets at which each text's ids start."""
        return self.texts.encode(texts)

    def decode(self, ids: np.ndarray) -> bytes:
        return self.bytes[ragged(self.starts[ids], self.lengths[ids])].tobytes()


@lru_cache(maxsize=1)
def byte_bpe(content: bytes) -> ByteBpe:
    return ByteBpe(content)


def encode_and_decode(documents: DataFrame, ranks: bytes) -> DataFrame:
    """``doc_id, ids, decoded`` of every whole text; ``decoded`` holds the bytes that the ids stand for.

    ``ranks`` is the content of a rank file.  A null or empty text has no ids.
    """

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = byte_bpe(ranks)
        for batch in batches:
            for part in text_slices(batch):
                ids, offsets = coder.encode(part.column("text").to_pylist())
                decoded = [coder.decode(ids[a:b]) for a, b in zip(offsets, offsets[1:])]
                lists = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(ids.view(np.int32)))
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), lists, pa.array(decoded, pa.binary())], ["doc_id", "ids", "decoded"])

    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        code, "doc_id long, ids array<int>, decoded binary"
    )


def byte_bpe_digests(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Encode and decode the ``documents`` table under ``root``; digests of the ids and of the decoded bytes.

    ``folder`` holds the rank file and defaults to the environment variable ``TOKENIZER_DIR``.
    """
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], RANKS), "rb") as file:
        ranks = file.read()
    coded = encode_and_decode(spark.read.parquet(f"{root}/documents.parquet"), ranks)
    return coded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
