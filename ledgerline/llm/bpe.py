"""Byte-level BPE encoding and decoding through a SentencePiece model.

The model is serialised straight from a rank file: every token becomes a piece
whose characters stand for its bytes, scored by its negative rank, so the merge
with the best score is the merge with the lowest rank. Normalisation is the
identity. A text is cut by the split pattern of the vocabulary; each cut is
encoded on its own and decoding maps ids back to bytes.
"""

from __future__ import annotations

import base64
import struct
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.text import RUN_BYTES

SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
                 r"|\s+(?!\S)|\s+")
#: Distinct cuts remembered per Python worker, and the longest one remembered.
MEMORY_CUTS, MEMORY_CHARS = 200_000, 32
#: Characters U+0100 to U+01FF stand for the bytes 0 to 255: none is white space.
BYTE_CHARS = {byte: 0x100 + byte for byte in range(256)}


def read_ranks(rank_file: str) -> list[bytes]:
    """Token bytes by id from a file of ``base64-token rank`` lines."""
    with open(rank_file, "rb") as lines:
        ranked = {int(rank): base64.b64decode(token) for token, rank in map(bytes.split, lines)}
    if sorted(ranked) != list(range(len(ranked))):
        raise ValueError("ranks must run from 0 without gaps")
    return [ranked[i] for i in range(len(ranked))]


def _varint(value: int) -> bytes:
    out = bytearray()
    while value > 127:
        out.append(value & 127 | 128)
        value >>= 7
    return bytes(out + bytes([value]))


def _field(number: int, payload: bytes | int) -> bytes:
    if isinstance(payload, int):
        return _varint(number << 3) + _varint(payload)
    return _varint(number << 3 | 2) + _varint(len(payload)) + payload


def piece_of(token: bytes) -> str:
    return token.decode("latin-1").translate(BYTE_CHARS)


def sentencepiece_model(tokens: list[bytes]) -> bytes:
    """A serialised SentencePiece BPE model whose piece ids are the token ids.

    The unknown piece that the format asks for follows the last token; it never
    occurs in a result because all 256 single bytes are tokens.
    """
    def piece(text: str, score: float, kind: int) -> bytes:
        return _field(1, _field(1, text.encode()) + b"\x15" + struct.pack("<f", score) + _field(3, kind))

    normal, unknown, bpe = 1, 2, 2
    body = b"".join(piece(piece_of(t), -float(rank), normal) for rank, t in enumerate(tokens))
    body += piece("<unk>", 0.0, unknown)
    trainer = _field(3, bpe) + _field(4, len(tokens) + 1) + _field(40, len(tokens))
    for number in (41, 42, 43):  # no begin, end or padding piece
        trainer += _varint(number << 3) + _varint(2**64 - 1)
    normaliser = _field(1, b"identity") + _field(3, 0) + _field(4, 0) + _field(5, 0)
    return body + _field(2, trainer) + _field(3, normaliser)


class Encoder:
    """Encoder over one vocabulary, built once per Python worker."""

    def __init__(self, tokens: list[bytes]):
        import regex
        from sentencepiece import SentencePieceProcessor

        self.processor = SentencePieceProcessor(model_proto=sentencepiece_model(tokens))
        self.cut = regex.compile(SPLIT_PATTERN).findall
        self.known: dict[str, bytes] = {}
        # Some tokens can't be reached by merges; as a whole cut they still are one id.
        pieces = self.processor.encode([piece_of(t) for t in tokens], num_threads=1)
        self.whole = {t: i for i, (t, ids) in enumerate(zip(tokens, pieces)) if ids != [i]}

    def _encode_cuts(self, cuts: list[str]) -> dict[str, bytes]:
        raw = [cut.encode() for cut in cuts]
        found = self.processor.encode([piece_of(token) for token in raw], num_threads=1)
        for i, token in enumerate(raw if self.whole else ()):
            if token in self.whole:
                found[i] = [self.whole[token]]
        return {cut: struct.pack(f"<{len(ids)}I", *ids) for cut, ids in zip(cuts, found)}

    def encode(self, texts: list[str]) -> list[bytes]:
        """Token ids of whole texts, each as little-endian unsigned 32-bit integers.

        Cuts that were not met before are encoded together, once each.
        """
        cuts = [self.cut(text) for text in texts]
        fresh = self._encode_cuts([c for c in set().union(*cuts) if c not in self.known])
        if len(self.known) + len(fresh) > MEMORY_CUTS:
            fresh = {c: self.known.get(c) or fresh[c] for c in set().union(*cuts)}
            self.known = {}
        known = self.known
        known.update(fresh)
        out = [b"".join([known[c] for c in text]) for text in cuts]
        for cut in [c for c in fresh if len(c) > MEMORY_CHARS]:
            del known[cut]
        return out

    def encode_array(self, texts: pa.Array) -> pa.Array:
        """The same for an Arrow array, in runs of bounded size; null counts as empty."""
        out, run, size = [], [], 0
        for text in texts:
            run.append(text.as_py() or "")
            size += len(run[-1])
            if size >= RUN_BYTES:
                out += self.encode(run)
                run, size = [], 0
        return pa.array(out + self.encode(run) if run else out, pa.binary())


class Decoder:
    """Inverse of the encoding: the bytes of each id, put together."""

    def __init__(self, tokens: list[bytes]):
        self.tokens = np.array(tokens + [b""], dtype=object)

    def decode(self, ids: bytes | None) -> bytes:
        return b"".join(self.tokens[np.frombuffer(ids or b"", "<u4")].tolist())


@lru_cache(maxsize=2)
def _shared(kind: type, file_name: str) -> Encoder | Decoder:
    return kind(read_ranks(SparkFiles.get(file_name)))


def share_vocabulary(spark: SparkSession, rank_file: str) -> str:
    """Send the rank file to every executor; returns the name it has there."""
    spark.sparkContext.addFile(rank_file)
    return rank_file.rstrip("/").rpartition("/")[2]


def encode(spark: SparkSession, text: Column, rank_file: str) -> Column:
    """Token ids of each text as binary: little-endian unsigned 32-bit integers.

    Null and empty texts give no ids. Strings that look like special tokens are
    ordinary text. Texts of any length are encoded whole.
    """
    name = share_vocabulary(spark, rank_file)

    @F.arrow_udf("binary")
    def encode_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = _shared(Encoder, name)
        for texts in batches:
            yield encoder.encode_array(texts)

    return encode_texts(text)


def decode(spark: SparkSession, ids: Column, rank_file: str) -> Column:
    """The text bytes of each binary id sequence; null gives empty bytes."""
    name = share_vocabulary(spark, rank_file)

    @F.arrow_udf("binary")
    def decode_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        decoder = _shared(Decoder, name)
        for rows in batches:
            yield pa.array([decoder.decode(r.as_py()) for r in rows], pa.binary())

    return decode_ids(ids)


def round_trip(spark: SparkSession, text: Column, rank_file: str) -> Column:
    """Each text's token ids and the bytes they decode to, as a struct ``ids, decoded``.

    The same as :func:`encode` followed by :func:`decode`, in one Python worker instead of two.
    """
    name = share_vocabulary(spark, rank_file)

    @F.arrow_udf("ids binary, decoded binary")
    def encode_and_decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder, decoder = _shared(Encoder, name), _shared(Decoder, name)
        for texts in batches:
            ids = encoder.encode_array(texts)
            decoded = pa.array([decoder.decode(row.as_py()) for row in ids], pa.binary())
            yield pa.StructArray.from_arrays([ids, decoded], ["ids", "decoded"])

    return encode_and_decode(text)
