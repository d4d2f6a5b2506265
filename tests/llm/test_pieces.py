"""Pieces and their source spans against the sentencepiece library."""

from __future__ import annotations

import os
import tempfile

import pytest
import sentencepiece

from cadence.llm.pieces import PieceEncoder, decode_pieces, default_piece_model, encode_pieces

TEXTS = ["", " ", "a", " a  b ", "héllo\t\n 漢 ", "▁x ▁ y", "<s> </s><unk><0x41>", "\0a\0", "ﬁ ①  Ａ　x ", "é  　 ½", "🎉🎉 ok", "ﷺ x", "　"]


def with_rules(name: str) -> str:
    """The model with the text rules called ``name``, a repeated field that overrides its own."""
    with open(default_piece_model(), "rb") as file:
        model = file.read()
    rules = sentencepiece.SentencePieceNormalizer(rule_name=name, remove_extra_whitespaces=True).serialized_normalizer_spec()
    size = bytes([len(rules) & 127 | 128, len(rules) >> 7 & 127 | 128, len(rules) >> 14])
    path = os.path.join(tempfile.mkdtemp(prefix="cadence-model-"), "pieces.model")
    with open(path, "wb") as file:
        file.write(model + b"\x1a" + size + rules)
    return path


@pytest.mark.parametrize("rules", [None, "nmt_nfkc", "nmt_nfkc_cf"])
def test_ids_and_source_spans(rules):
    path = with_rules(rules) if rules else default_piece_model()
    encoder, library = PieceEncoder(path), sentencepiece.SentencePieceProcessor(model_file=path)
    for text in TEXTS:
        ids, starts, ends = encoder.encode(text)
        assert ids.tolist() == library.encode(text), text
        found = library.encode(text, return_type="proto").pieces if text else []
        assert [text.encode()[a:b].decode() for a, b in zip(starts, ends)] == [piece.surface for piece in found], text


def test_every_row_is_encoded_and_decoded(docs, no_docs):
    library = sentencepiece.SentencePieceProcessor(model_file=default_piece_model())
    want = []
    for r in docs.collect():
        ids = library.encode(r.text or "") + [library.eos_id()]
        want.append((r.doc_id, ids, library.decode(ids), len((r.text or "").encode())))
    encoded = encode_pieces(docs, default_piece_model())
    got = [(r.doc_id, r.ids, r.decoded, r.ends[-1]) for r in decode_pieces(encoded, default_piece_model()).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)
    assert decode_pieces(encode_pieces(no_docs, default_piece_model()), default_piece_model()).count() == 0
