"""Pieces, their places and decoded texts against the sentencepiece library itself."""

from __future__ import annotations

import hashlib

import pytest
import sentencepiece
from sentencepiece import sentencepiece_model_pb2 as sp_model

from tillroll.llm.sentence_pieces import Encoder, default_model, document_piece_digests, encode_documents

# Made-up texts: spaces at every place, marks that stand for spaces, characters outside the vocabulary,
# compatibility forms, combining marks, control characters, and one long text.
TEXTS = [
    None, "", " ", "   ", "a", " a  b ", "Hello  world\n\tagain ", "▁x ▁", "ﬁne ½ ㌀ Ⅻ", "été Å Å", "한글 한",
    "😀😀 x 𠀀", "​zero﻿  width", "a\x00b\x01", "<s> </s> <unk> <0x41>", "Straße, naïve café. 日本語テキスト",
    "word " * 20000, "ガギ ｶﾞ",
]


def _model_with(rule_name: str, remove_extra: bool, suffix: bool = False) -> bytes:
    """A small model of single letters under a given normaliser, without bytes for other characters."""
    model = sp_model.ModelProto()
    model.pieces.add(piece="<unk>", score=0.0, type=sp_model.ModelProto.SentencePiece.UNKNOWN)
    for i, piece in enumerate(["▁", "▁a", "he", "th", "fi", *"abcdefghijklmnopqrstuvwxyz", "é", "カ", "가", "1", "2"]):
        model.pieces.add(piece=piece, score=-float(i))
    model.pieces.add(piece="ﬁ½", score=0.0, type=sp_model.ModelProto.SentencePiece.USER_DEFINED)
    model.trainer_spec.model_type = sp_model.TrainerSpec.BPE
    model.trainer_spec.vocab_size = len(model.pieces)
    model.trainer_spec.treat_whitespace_as_suffix = suffix
    spec = sentencepiece.SentencePieceNormalizer(rule_name=rule_name).serialized_normalizer_spec()
    model.normalizer_spec.ParseFromString(spec)
    model.normalizer_spec.remove_extra_whitespaces = remove_extra
    return model.SerializeToString()


@pytest.mark.parametrize(
    "model",
    [default_model(), _model_with("nmt_nfkc", True), _model_with("nmt_nfkc_cf", False), _model_with("nfkc", True, suffix=True)],
    ids=["installed", "nmt_nfkc", "folded", "suffix"],
)
def test_pieces_and_offsets_match_the_library(model):
    library, encoder = sentencepiece.SentencePieceProcessor(model_proto=model), Encoder(model)
    texts = [*(t or "" for t in TEXTS), "ﬁ½ﬁ ½", "the  ﬁ½ "]
    for text, encoded in zip(texts, encoder.encode(texts), strict=True):
        assert encoded.ids.tolist() == library.encode(text)
        normal, origins = encoder.normalize(text)
        assert normal == library.normalize(text)
        expected = [text.encode("utf-8")[: int(i)].decode("utf-8", "ignore") for i in origins]
        assert len(expected) == len(normal.encode("utf-8")) + 1
        assert encoded.offsets.tolist() == sorted(encoded.offsets.tolist())
        pieces = library.encode_as_proto(text).pieces
        for piece, start, stop in zip(pieces, encoded.offsets, encoded.offsets[1:]):
            surface = text.encode("utf-8")[start:stop]
            if not library.is_byte(piece.id):  # the library gives all bytes of a character to its last piece
                assert surface.decode("utf-8") == piece.surface
    assert encoder.decode([e.ids for e in encoder.encode(texts)]) == library.decode(library.encode(texts))


def test_documents_with_digests(spark, tmp_path):
    rows = [(i, t, "x") for i, t in enumerate(TEXTS)] + [(3, "   ", "x"), (None, "no id", "x")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, token_ids string")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    library = sentencepiece.SentencePieceProcessor(model_proto=default_model())

    def sha(text: str) -> str:
        return hashlib.sha256(text.encode("utf-8")).hexdigest()

    expected = []
    for doc_id, text, _ in rows:
        ids = library.encode(text or "")
        expected.append((doc_id, len(ids), sha(",".join(map(str, ids))), sha(library.decode(ids)), len((text or "").encode("utf-8"))))
    got = document_piece_digests(spark, str(tmp_path))
    assert got.columns == ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256", "n_bytes"]
    assert sorted(map(tuple, got.collect()), key=str) == sorted(expected, key=str)
    assert encode_documents(docs.limit(0), default_model()).collect() == []
