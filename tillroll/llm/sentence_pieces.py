"""SentencePiece encoding that keeps each piece's place in the original text, and decoding.

A model's normaliser comes with a compiled character map: rules that replace a string by
another. Here the map is applied to the text's longest matching prefix, again and again,
while every byte of the normalised text notes the original byte it stems from. The pieces of
the normalised text, which tile it, are then cut back to byte spans of the original.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2 as sp_model

from tillroll.llm.batches import text_runs
from tillroll.sources.tables import read_table

MODEL_FILE = "piece_bpe_32k.model"
_SPACE_MARK = "▁"


def read_model(path: str) -> bytes:
    """A serialised sentencepiece model."""
    with open(path, "rb") as file:
        return file.read()


def default_model() -> bytes:
    """The model in the folder that the environment variable TOKENIZER_DIR names."""
    return read_model(os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE))


def _characters(of: set[str]) -> str:
    """A regular expression class of single characters."""
    return "[" + "".join(f"\\U{ord(c):08x}" for c in sorted(of)) + "]"


class CharacterMap:
    """The replacements of a model's normaliser, and the symbols that it must leave as they are."""

    def __init__(self, spec: sp_model.NormalizerSpec, symbols: Sequence[str] = ()):
        rules = sentencepiece.SentencePieceNormalizer(normalizer_spec=spec).Decompile() if spec.precompiled_charsmap else []
        # Symbols go first, whatever longer rule starts at the same place.
        self._tables = [{s: s for s in symbols}, dict(rules)]
        self._longest = max(map(len, [s for table in self._tables for s in table]), default=0)
        whole = {s for table in self._tables for s in table if len(s) == 1}
        longer = [s for table in self._tables for s in table if len(s) > 1]
        parts = [_characters(whole)] if whole else []
        if longer:
            parts.append(f"{_characters({s[0] for s in longer})}(?={_characters({s[1] for s in longer})})")
        self._starts = re.compile("|".join(parts)) if parts else None

    def _rule(self, text: str, at: int) -> tuple[int, str] | None:
        for table in self._tables:
            for end in range(min(len(text), at + self._longest), at, -1):
                found = table.get(text[at:end])
                if found is not None:
                    return end, found
        return None

    def __call__(self, text: str) -> tuple[bytes, np.ndarray]:
        """The replaced text in UTF-8, and for each of its bytes the place of the original byte."""
        parts, origins, at, place = [], [], 0, 0
        for start in (m.start() for m in self._starts.finditer(text)) if self._starts else ():
            rule = self._rule(text, start) if start >= at else None
            if rule:
                same, new = text[at:start].encode("utf-8"), rule[1].encode("utf-8")
                parts += [same, new]
                origins += [np.arange(place, place + len(same)), np.full(len(new), place + len(same))]
                place += len(same) + len(text[start : rule[0]].encode("utf-8"))
                at = rule[0]
        rest = text[at:].encode("utf-8")
        return b"".join([*parts, rest]), np.concatenate([*origins, np.arange(place, place + len(rest))])


class Encoded(NamedTuple):
    ids: np.ndarray
    #: Piece i covers the original bytes from offsets[i] up to offsets[i + 1]; empty without pieces.
    offsets: np.ndarray


class Encoder:
    """Encodes and decodes texts with a sentencepiece model."""

    def __init__(self, model: bytes):
        proto = sp_model.ModelProto.FromString(model)
        kinds = sp_model.ModelProto.SentencePiece
        self._spec = sp_model.NormalizerSpec.FromString(proto.normalizer_spec.SerializeToString())
        self._as_suffix = proto.trainer_spec.treat_whitespace_as_suffix
        self._map = CharacterMap(self._spec, [p.piece for p in proto.pieces if p.type == kinds.USER_DEFINED])
        self._decoder = sentencepiece.SentencePieceProcessor(model_proto=model)
        # Text arrives normalised, so the model that cuts it into pieces must not do it again.
        proto.normalizer_spec.Clear()
        proto.normalizer_spec.name = "identity"
        proto.normalizer_spec.add_dummy_prefix = False
        proto.normalizer_spec.remove_extra_whitespaces = False
        proto.normalizer_spec.escape_whitespaces = False
        self._pieces = sentencepiece.SentencePieceProcessor(model_proto=proto.SerializeToString())
        self._lengths = np.array([1 if p.type == kinds.BYTE else len(p.piece.encode("utf-8")) for p in proto.pieces])

    def normalize(self, text: str) -> tuple[str, np.ndarray]:
        """The normalised text, and the original place of each of its bytes and of its end."""
        replaced, origins = self._map(text)
        end = len(text.encode("utf-8"))
        spaces = np.frombuffer(replaced, np.uint8) == 32
        if self._spec.remove_extra_whitespaces and len(spaces):
            kept = ~(spaces & np.concatenate([[True], spaces[:-1]]))
            replaced, origins, spaces = np.frombuffer(replaced, np.uint8)[kept].tobytes(), origins[kept], spaces[kept]
            # A mark that the text itself holds counts as a space here, as it does in the model.
            left = len(replaced.decode("utf-8").rstrip(" " + _SPACE_MARK if self._spec.escape_whitespaces else " ").encode("utf-8"))
            end = int(origins[left]) if left < len(replaced) else end
            replaced, origins, spaces = replaced[:left], origins[:left], spaces[:left]
            if not left:
                return "", np.array([end])
        if not text:
            return "", np.array([0])
        normal = replaced.decode("utf-8")
        if self._spec.add_dummy_prefix:
            normal = normal + " " if self._as_suffix else " " + normal
            first = origins[:1] if self._spec.remove_extra_whitespaces else np.zeros(1, np.int64)
            origins = np.concatenate([origins, [end]] if self._as_suffix else [first, origins])
            spaces = np.concatenate([spaces, [True]] if self._as_suffix else [[True], spaces])
        if self._spec.escape_whitespaces:
            normal = normal.replace(" ", _SPACE_MARK)
            origins = np.repeat(origins, np.where(spaces, len(_SPACE_MARK.encode("utf-8")), 1))
        return normal, np.append(origins, end)

    def encode(self, texts: Sequence[str | None]) -> list[Encoded]:
        """Pieces of each text; null and empty texts have none."""
        normal = [self.normalize(text or "") for text in texts]
        found = []
        for (text, origins), ids in zip(normal, self._pieces.encode([text for text, _ in normal], num_threads=1), strict=True):
            ids = np.array(ids, np.int32)
            lengths = self._lengths[ids]
            if self._pieces.unk_id() in ids:  # stands for any characters
                lengths = [1 if self._pieces.is_byte(int(i)) else len(p.encode("utf-8")) for i, p in zip(ids, self._pieces.encode(text, out_type=str))]
            ends = np.cumsum(lengths, dtype=np.int64)
            found.append(Encoded(ids, origins[np.concatenate([[0], ends])].astype(np.int32) if len(ids) else ids))
        return found

    def decode(self, ids: Sequence[np.ndarray]) -> list[str]:
        return self._decoder.decode([row.tolist() for row in ids], num_threads=1)


def encode_and_decode(spark: SparkSession, text: Column | str, model: bytes) -> Column:
    """``token_ids``, ``offsets`` and the ``decoded`` text of a text column, as a struct.

    Piece i covers the original UTF-8 bytes from ``offsets[i]`` up to ``offsets[i + 1]``; what
    the normaliser drops belongs to the piece before it. Null and empty texts have no pieces
    and decode to an empty text.
    """
    shared = spark.sparkContext.broadcast(model)  # as large as the vocabulary

    @F.pandas_udf("token_ids array<int>, offsets array<int>, decoded string")
    def pieces(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        encoder = Encoder(shared.value)
        for texts in text_runs(batches):
            encoded = encoder.encode(texts)
            ids = [e.ids for e in encoded]
            yield pd.DataFrame({"token_ids": ids, "offsets": [e.offsets for e in encoded], "decoded": encoder.decode(ids)})

    return pieces(text)


def encode_documents(docs: DataFrame, model: bytes) -> DataFrame:
    """``doc_id``, ``token_ids``, ``offsets`` and ``decoded`` for every document row; other columns are left out."""
    return docs.select("doc_id", encode_and_decode(docs.sparkSession, "text", model).alias("_p")).select("doc_id", "_p.*")


def document_piece_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of pieces of every document, digests of their ids and of the decoded text, and the bytes they cover."""
    pieces = encode_documents(read_table(spark, tables_dir, "documents"), default_model())
    return pieces.select(
        "doc_id",
        F.size("token_ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        F.coalesce(F.get("offsets", F.size("offsets") - 1), F.lit(0)).cast("bigint").alias("n_bytes"),
    )
