import struct

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers.models import Unigram

from tests.llm.corpus import EDGE_CASE_TEXTS, documents
from tests.support import collect_by_key
from wardcast.llm.token_ids import resolve_tokenizer_file
from wardcast.llm.unigram_counts import (
    UnigramCounter,
    ViterbiSegmenter,
    count_unigram_tokens,
)

# A small alphabet and few distinct scores produce many tied segmentations.
VOCABULARIES = st.dictionaries(
    st.text("abé", min_size=1, max_size=4),
    st.sampled_from([-1.0, -2.0, -3.0]),
    min_size=1,
)


@pytest.mark.parametrize("byte_fallback", [False, True])
@given(
    scores=VOCABULARIES, texts=st.lists(st.text("aabbé😀", max_size=12), max_size=20)
)
@settings(deadline=None, database=None, max_examples=200)
def test_counts_match_unigram_tokenizer_on_ties_and_unknown_characters(
    byte_fallback, scores, texts
):
    byte_pieces = [(f"<0x{byte:02X}>", 0.0) for byte in range(256)]
    tokenizer = Unigram(
        [("<unk>", 0.0), *byte_pieces, *scores.items()], 0, byte_fallback
    )
    counts = map(ViterbiSegmenter(scores, byte_fallback).count, texts)
    assert list(counts) == [len(tokenizer.tokenize(text)) for text in texts]


def test_tie_break_prefers_longer_last_piece_over_fewer_pieces():
    scores = {"abc": -2.0, "d": -1.0, "a": -1.0, "b": -1.0, "cd": -1.0}
    assert ViterbiSegmenter(scores, byte_fallback=False).count("abcd") == 3


def test_text_is_not_split_when_vocabulary_has_multiword_piece():
    spans, _ = ViterbiSegmenter({"of the": -1.0}, byte_fallback=True).split(
        pa.array(["one of the two"])
    )
    assert spans.to_pylist() == ["one of the two"]


def test_counts_match_sentencepiece_unigram_model(tmp_path):
    # Set the model type to unigram and replace the filler score with one that is safe to sum in float32.
    filler_score, safe_score = (
        b"\x15" + struct.pack("<f", score) for score in (-1e9, -40_000)
    )
    model_proto = (
        resolve_tokenizer_file("piece_bpe_32k.model")
        .read_bytes()
        .replace(filler_score, safe_score)
    )
    (tmp_path / "unigram.model").write_bytes(model_proto + b"\x12\x02\x18\x01")

    texts = [text or "" for text in EDGE_CASE_TEXTS]
    model_file = str(tmp_path / "unigram.model")
    expected = SentencePieceProcessor(model_file=model_file).encode(
        texts, num_threads=1
    )
    assert UnigramCounter(model_file).count(pa.array(texts)).to_pylist() == list(
        map(len, expected)
    )


@pytest.mark.parametrize("texts", [EDGE_CASE_TEXTS, []], ids=["odd", "none"])
def test_document_token_counts_match_unigram_tokenizer(spark, texts):
    model_file = resolve_tokenizer_file("piece_bpe_32k.model")
    model = SentencePieceProcessor(model_file=str(model_file))
    non_control_ids = [
        piece_id
        for piece_id in range(model.get_piece_size())
        if not model.is_control(piece_id)
    ]
    tokenizer = Unigram(
        [(model.id_to_piece(i), model.get_score(i)) for i in non_control_ids], 0, True
    )

    counts_df = documents(spark, texts).withColumn(
        "count", count_unigram_tokens("text", model_file)
    )
    expected = [len(tokenizer.tokenize(model.normalize(text or ""))) for text in texts]
    assert collect_by_key(counts_df, "doc_id", "count") == dict(enumerate(expected))
