from hashlib import sha256
from random import Random

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException

from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text
from tests.support import table, collect_tuples
from wardcast.llm.byte_bpe import SPLIT_PATTERN, ByteBpe, bpe_decode, read_ranks
from wardcast.llm.queries import bpe_round_trip
from wardcast.llm.token_ids import resolve_tokenizer_file

RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
SINGLE_BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}


def make_tiktoken_encoding(
    ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN
) -> tiktoken.Encoding:
    return tiktoken.Encoding(
        "test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.mark.parametrize("pattern", [SPLIT_PATTERN, r"\S+\s*|\s+"])
def test_encode_matches_tiktoken_across_piece_lengths(pattern):
    ranks = read_ranks(resolve_tokenizer_file(RANKS_FILE))
    rng = Random(0)
    alphabets = ["a", "ab", "theringé", " \n", "!=-", "語のテ", "  \u0085 \x1f's.,1a\n"]
    lengths = [*range(40), 63, 64, 65, 500, 1_023, 1_024, 1_025, 5_000]
    texts = [
        "".join(rng.choices(alphabet, k=n)) for alphabet in alphabets for n in lengths
    ]
    texts += [
        generate_text(seed, 500, lang)
        for seed, lang in enumerate(["en", "de", "fr", "ru"])
    ]
    encoded = ByteBpe(ranks, pattern).encode(pa.array(texts)).to_pylist()
    assert encoded == list(
        map(make_tiktoken_encoding(ranks, pattern).encode_ordinary, texts)
    )


@given(
    tokens=st.lists(st.text("ab", min_size=2, max_size=5), unique=True),
    texts=st.lists(st.text("ab", max_size=20), min_size=1, max_size=10),
)
@settings(deadline=None, database=None, max_examples=60)
def test_encode_matches_tiktoken_for_arbitrary_merge_ranks(tokens, texts):
    ranks = SINGLE_BYTE_RANKS | {
        token.encode(): rank for rank, token in enumerate(tokens, start=256)
    }
    texts = [*texts, texts[0] * 150]
    encoded = ByteBpe(ranks).encode(pa.array(texts)).to_pylist()
    assert encoded == list(map(make_tiktoken_encoding(ranks).encode_ordinary, texts))


@pytest.mark.parametrize("texts", [EDGE_CASE_TEXTS, []], ids=["odd", "none"])
def test_round_trip_job_matches_tiktoken_and_restores_text(spark, tmp_path, texts):
    documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    encoding = make_tiktoken_encoding(read_ranks(resolve_tokenizer_file(RANKS_FILE)))
    expected = []
    for doc_id, text in enumerate(text or "" for text in texts):
        ids = encoding.encode_ordinary(text)
        digests = (
            sha256(value.encode()).hexdigest()
            for value in (",".join(map(str, ids)), text)
        )
        expected.append((doc_id, len(ids), *digests))
    assert sorted(collect_tuples(bpe_round_trip(spark, str(tmp_path)))) == expected


def test_decode_returns_empty_bytes_for_null_and_rejects_unknown_ids(spark):
    decoded = bpe_decode("ids", resolve_tokenizer_file(RANKS_FILE))
    assert collect_tuples(
        table(spark, "ids array<int>", [None], [[0, 1]]).select(decoded)
    ) == [
        (b"",),
        (b'!"',),
    ]
    with pytest.raises(PythonException):
        table(spark, "ids array<int>", [[50_256]]).select(decoded).collect()
