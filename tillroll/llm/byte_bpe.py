"""Byte-level BPE encoding and decoding through a sentencepiece model built from a rank file.

A rank file lists the byte strings of a vocabulary with their merge ranks. The same merges
are run by sentencepiece: every byte becomes one printable character, every vocabulary
entry a piece scored by its negative rank (so the lowest rank merges first), and text is
passed through unnormalised. Each match of the split pattern is encoded on its own;
decoding maps ids back to their byte strings.

Ids travel as packed little-endian unsigned 32-bit integers, four bytes a token.
"""

from __future__ import annotations

import base64
import os
import re
import struct
from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np
import pandas as pd
import regex
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2 as sp_model

from tillroll.llm.batches import text_runs
from tillroll.sources.tables import read_table

RANK_FILE = "byte_bpe_50k.tiktoken"
# Splits text into contractions, words, numbers, symbol runs and white space before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Byte b is written as the character U+0100 + b: 256 letters that no normalisation touches.
_BYTE_TO_CHARACTER = {byte: chr(0x100 + byte) for byte in range(256)}
# Encoded pre-tokens remembered by one task, and the longest that is worth remembering.
_REMEMBERED = 100_000
_REMEMBERED_LENGTH = 64
# Texts encoded together have about this many characters.
_CHARACTERS = 1 << 20


def read_ranks(path: str) -> list[bytes]:
    """The vocabulary of a rank file, each byte string at the index of its rank."""
    with open(path, "rb") as lines:
        ranks = {int(rank): base64.b64decode(token) for token, rank in (line.split() for line in lines if line.strip())}
    if sorted(ranks) != list(range(len(ranks))):
        raise ValueError(f"{path}: ranks must run from 0 without gaps")
    return [ranks[i] for i in range(len(ranks))]


def default_ranks() -> list[bytes]:
    """The vocabulary in the folder that the environment variable TOKENIZER_DIR names."""
    return read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE))


def _as_characters(data: bytes) -> str:
    return data.decode("latin-1").translate(_BYTE_TO_CHARACTER)


def sentencepiece_model(vocabulary: list[bytes]) -> bytes:
    """A serialised sentencepiece BPE model whose piece ids are the ranks of ``vocabulary``."""
    model = sp_model.ModelProto()
    for rank, token in enumerate(vocabulary):
        model.pieces.add(piece=_as_characters(token), score=-float(rank))
    model.pieces.add(piece="<unk>", score=0.0, type=sp_model.ModelProto.SentencePiece.UNKNOWN)
    model.trainer_spec.model_type = sp_model.TrainerSpec.BPE
    model.trainer_spec.vocab_size = len(model.pieces)
    model.normalizer_spec.name = "identity"
    model.normalizer_spec.add_dummy_prefix = False
    model.normalizer_spec.remove_extra_whitespaces = False
    model.normalizer_spec.escape_whitespaces = False
    return model.SerializeToString()


@lru_cache
def _basic_plane_pattern() -> re.Pattern:
    """``SPLIT_PATTERN`` for texts within U+FFFF, in the standard library: several times faster.

    The standard library knows no properties, so each becomes a class that lists its ranges.
    Words come first, which changes nothing: no other alternative can start where a word does.
    """
    characters = "".join(chr(c) for c in range(0x10000) if not 0xD800 <= c < 0xE000)

    def ranges(prop: str) -> str:
        return "".join(f"\\u{ord(run[0]):04x}-\\u{ord(run[-1]):04x}" for run in regex.findall(f"{prop}+", characters))

    letters, numbers, spaces = ranges(r"\p{L}"), ranges(r"\p{N}"), ranges(r"\s")
    return re.compile(
        f" ?[{letters}]+|'(?:s|t|re|ve|m|ll|d)| ?[{numbers}]+| ?[^{spaces}{letters}{numbers}]+"
        f"|[{spaces}]+(?![^{spaces}])|[{spaces}]+"
    )


def split(text: str) -> list[str]:
    """The pre-tokens of a text: the matches of ``SPLIT_PATTERN``, which together are the whole text."""
    basic = len(text.encode("utf-16-le")) == 2 * len(text)
    return _basic_plane_pattern().findall(text) if basic else regex.findall(SPLIT_PATTERN, text)


class Encoder:
    """Encodes texts, remembering the packed ids of pre-tokens within a bound."""

    def __init__(self, model: bytes):
        self._pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
        self._known: dict[str, bytes] = {}

    def _learn(self, pre_tokens: list[str]) -> None:
        characters = [_as_characters(token.encode("utf-8")) for token in pre_tokens]
        unknown = self._pieces.unk_id()
        whole = self._pieces.piece_to_id(characters)
        merged = self._pieces.encode(characters, num_threads=1)
        for token, piece, ids in zip(pre_tokens, whole, merged, strict=True):
            # A pre-token that is itself in the vocabulary is one token, whatever its merges give.
            ids = ids if piece == unknown else (piece,)
            self._known[token] = struct.pack(f"<{len(ids)}I", *ids)

    def encode(self, texts: Sequence[str | None]) -> list[bytes]:
        """Packed ids of each text; null and empty texts have none."""
        pre_tokens = [split(text) if text else [] for text in texts]
        if len(self._known) > _REMEMBERED:
            self._known.clear()
        new = set().union(*pre_tokens).difference(self._known)
        if new:
            self._learn(list(new))
        packed = [b"".join(map(self._known.__getitem__, tokens)) for tokens in pre_tokens]
        for token in new:
            if len(token) > _REMEMBERED_LENGTH:
                del self._known[token]
        return packed


def encode(spark: SparkSession, text: Column | str, vocabulary: list[bytes]) -> Column:
    """Packed token ids of a text column; null and empty texts have no tokens."""
    model = spark.sparkContext.broadcast(sentencepiece_model(vocabulary))  # as large as the vocabulary

    @F.pandas_udf("binary")
    def packed_ids(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoder = Encoder(model.value)
        for texts in text_runs(batches, _CHARACTERS):
            yield pd.Series(encoder.encode(texts), dtype=object)

    return packed_ids(text)


def encode_and_decode(spark: SparkSession, text: Column | str, vocabulary: list[bytes]) -> Column:
    """``token_ids``, packed, and the ``decoded`` bytes they stand for, as a struct; both empty for null and empty texts."""
    model, tokens = spark.sparkContext.broadcast(sentencepiece_model(vocabulary)), spark.sparkContext.broadcast(vocabulary)

    @F.pandas_udf("token_ids binary, decoded binary")
    def both(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        encoder, token_of = Encoder(model.value), tokens.value.__getitem__
        for texts in text_runs(batches, _CHARACTERS):
            packed = encoder.encode(texts)
            decoded = [b"".join(map(token_of, np.frombuffer(ids, "<u4").tolist())) for ids in packed]
            yield pd.DataFrame({"token_ids": packed, "decoded": decoded}, dtype=object)

    return both(text)


def encode_documents(docs: DataFrame, vocabulary: list[bytes]) -> DataFrame:
    """One row per document row: ``doc_id``, ``n_tokens``, the packed ``token_ids`` and the ``decoded`` bytes.

    Null and empty texts have zero tokens; repeated rows stay; other columns are left out.
    """
    encoded = docs.select("doc_id", encode_and_decode(docs.sparkSession, "text", vocabulary).alias("_t"))
    return encoded.select("doc_id", (F.length("_t.token_ids") / 4).cast("bigint").alias("n_tokens"), "_t.token_ids", "_t.decoded")


def document_token_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count of every document with digests of its token ids and of the decoded bytes."""
    tokens = encode_documents(read_table(spark, tables_dir, "documents"), default_ranks())
    return tokens.select(
        "doc_id",
        "n_tokens",
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
