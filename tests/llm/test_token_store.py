import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, pre_tokenizers

from tests.llm.corpus import EDGE_CASE_TEXTS, documents, unpacked
from tests.support import collect_tuples
from wardcast.llm.plane_files import BitPlaneLayout, BitPlaneReader, BitPlaneWriter
from wardcast.llm.queries import stored_token_ids
from wardcast.llm.spans import SpanCache
from wardcast.llm.token_ids import TextEncoder, resolve_tokenizer_file
from wardcast.llm.token_store import read_token_store, write_token_store

SPLIT_BOUNDARY_TEXTS = st.text(" \n\t \u0085 　́\x01\x02'sa.,!1éΣ", max_size=14)


def reference_token_ids(
    tokenizer_name: str, texts: list[str | None]
) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(str(resolve_tokenizer_file(tokenizer_name)))
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def serialize_plane_file(ids: np.ndarray, layout: BitPlaneLayout) -> bytes:
    stream = pa.BufferOutputStream()
    writer = BitPlaneWriter(stream, layout)
    for batch in np.array_split(ids, 7):
        writer.add(batch)
    writer.finish(pa.table({"doc_id": [1], "n_tokens": [len(ids)]}))
    return stream.getvalue().to_pybytes()


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_span_encoding_matches_full_text_encoding(name):
    encoder = TextEncoder(resolve_tokenizer_file(name), end_id=7)
    tokenizer = Tokenizer.from_file(str(resolve_tokenizer_file(name)))

    @given(st.lists(SPLIT_BOUNDARY_TEXTS, min_size=1, max_size=20))
    @settings(deadline=None, database=None, max_examples=200)
    def check(texts):
        expected = [
            [*tokenizer.encode(text, add_special_tokens=False).ids, 7] for text in texts
        ]
        assert (
            list(map(unpacked, encoder.encode(pa.array(texts)).to_pylist())) == expected
        )

    check()


def test_context_dependent_tokenizer_falls_back_to_full_text_encoding(tmp_path):
    tokenizer = Tokenizer.from_file(str(resolve_tokenizer_file("byte_bpe_50k.json")))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    tokenizer.save(str(tmp_path / "spaced.json"))
    [ids] = (
        TextEncoder(tmp_path / "spaced.json", 0)
        .encode(pa.array(["one, two."]))
        .to_pylist()
    )
    assert unpacked(ids) == [*tokenizer.encode("one, two.").ids, 0]


def test_full_span_cache_evicts_latest_spans_and_returns_correct_values():
    cache = SpanCache(pa.int64(), capacity=4)
    computed_spans = []

    def compute_lengths(spans):
        computed_spans.extend(spans)
        return list(map(len, spans))

    spans = ["a" * length for length in (1, 2, 1, 3, 4, 5)]
    for _ in range(2):
        assert cache.values(pa.array(spans), compute_lengths).to_pylist() == [
            1,
            2,
            1,
            3,
            4,
            5,
        ]
    assert list(map(len, computed_spans)) == [1, 2, 3, 4, 5, 4, 5]


@pytest.mark.parametrize("plane_bits", [1, 8])
@pytest.mark.parametrize("id_bits", [1, 13, 16, 32])
def test_range_reads_return_written_ids(id_bits, plane_bits):
    ids = np.random.default_rng(0).integers(0, 1 << id_bits, 1_003).astype(np.uint32)
    reader = BitPlaneReader(
        pa.BufferReader(
            serialize_plane_file(ids, BitPlaneLayout(id_bits, plane_bits, 100))
        )
    )
    for start, end in [
        (0, 1_003),
        (0, 0),
        (99, 101),
        (100, 200),
        (1_002, 1_003),
        (1_003, 1_003),
    ]:
        assert np.array_equal(reader.ids(start, end), ids[start:end])


def test_bit_planes_compress_better_than_raw_ids():
    ids = np.random.default_rng(0).integers(0, 1_000, 200_000).astype(np.uint32)
    planes = serialize_plane_file(ids, BitPlaneLayout(16, 8, 1 << 17))
    assert len(planes) < 0.9 * len(zstandard.compress(ids.astype("<u2").tobytes()))


def test_corruption_is_detected_and_other_chunks_remain_readable():
    ids = np.arange(400, dtype=np.uint32)
    content = bytearray(serialize_plane_file(ids, BitPlaneLayout(16, 8, 100)))
    content[40] ^= 1
    reader = BitPlaneReader(pa.BufferReader(content))
    assert np.array_equal(reader.ids(100, 400), ids[100:])
    with pytest.raises(zstandard.ZstdError):
        reader.ids(0, 1)
    with pytest.raises(ValueError, match="not a whole file"):
        BitPlaneReader(pa.BufferReader(content[:-1]))
    with pytest.raises(ValueError, match="does not fit"):
        serialize_plane_file(ids, BitPlaneLayout(8, 8, 100))


@pytest.mark.parametrize("plane_bits", [1, 8])
def test_edge_case_documents_round_trip_in_doc_id_order(
    spark, as_at_scale, tmp_path, plane_bits
):
    doc_ids = [3 * index for index in reversed(range(len(EDGE_CASE_TEXTS)))]
    doc_ids[0], doc_ids[6] = None, doc_ids[5]
    store_dir = str(tmp_path / "ids of 2 Añascos")
    tokenizer_file = resolve_tokenizer_file("byte_bpe_50k.json")
    write_token_store(
        documents(spark, EDGE_CASE_TEXTS, doc_ids),
        store_dir,
        tokenizer_file,
        9,
        plane_bits,
        500,
    )

    encoded = [
        [*row, 9] for row in reference_token_ids(tokenizer_file.name, EDGE_CASE_TEXTS)
    ]
    sorted_docs = sorted(
        zip(doc_ids, encoded), key=lambda pair: -1 if pair[0] is None else pair[0]
    )
    offsets = accumulate((len(row) for _, row in sorted_docs), initial=0)
    stored_rows = sorted(
        collect_tuples(read_token_store(spark, store_dir)), key=lambda row: row[1]
    )
    assert [(*row[:3], unpacked(row[3])) for row in stored_rows] == [
        (doc_id, offset, len(row), row)
        for (doc_id, row), offset in zip(sorted_docs, offsets)
    ]
    assert len(list(tmp_path.glob("*/*.planes"))) > 3
    with pytest.raises(FileExistsError):
        write_token_store(documents(spark, ["again"]), store_dir, tokenizer_file, 9)


@pytest.mark.parametrize("texts", [[], ["Hello world", None]])
def test_stored_token_ids_job_returns_checksums(spark, tmp_path, texts):
    documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    checksums = [
        zlib.crc32(np.array(ids, "<u4").tobytes()) for ids in ([15496, 995, 0], [0])
    ]
    expected = [(0, 0, 3, checksums[0]), (1, 3, 1, checksums[1])][: len(texts)]
    assert sorted(collect_tuples(stored_token_ids(spark, str(tmp_path)))) == expected
