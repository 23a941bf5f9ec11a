"""Encode text with the ``tokenizers`` library and pack the token ids as little-endian uint32."""

import os
from functools import cached_property
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from tokenizers import AddedToken, Tokenizer

from wardcast.llm.arrays import to_binary_array
from wardcast.llm.spans import SpanCache, cut_spans, has_split_points, concat_rows
from wardcast.llm.workers import apply_text_kernel

ID_TYPE = np.dtype("<u4")

# Delimits spans within one tokenizer call. It has a split point, so no span can contain it.
_SEPARATOR = "\x01 \x02"
_SPANS_PER_CALL = 128
_MAX_CACHED_SPANS = 750_000
_PROBE_TEXT = "It's one of the  U.S. sites, e.g. www.example.com: 12,5% more!\n\nWhy?\t«Été» (in a). "


def resolve_tokenizer_file(name: str, folder: str | None = None) -> Path:
    """Return the path to a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return Path(folder or os.environ["TOKENIZER_DIR"]) / name


class TextEncoder:
    """Encodes full texts to token ids without adding special tokens, then appends ``end_id``.

    Broadcast the encoder so that executors need no copy of the tokenizer file and workers cache
    the ids of frequent words across tasks. The cache is used only if the tokenizer has a
    pre-tokenizer and a probe text confirms that it encodes each word independently.
    """

    def __init__(self, tokenizer_file: Path | str, end_id: int):
        self._definition = Path(tokenizer_file).read_text(encoding="utf-8")
        self._end = np.array([end_id], ID_TYPE).tobytes()
        self._memo = SpanCache[bytes](pa.large_binary(), _MAX_CACHED_SPANS)
        self.largest_id = max(end_id, *self._load().get_vocab().values())

    def encode(self, texts: pa.Array) -> pa.Array:
        ids = (
            self._by_spans(texts) if self._words_are_independent else self._whole(texts)
        )
        end_token, empty_separator = (
            pa.scalar(value, pa.large_binary()) for value in (self._end, b"")
        )
        return pc.binary_join_element_wise(ids, end_token, empty_separator)

    def _load(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _plain(self) -> Tokenizer:
        return self._load()

    @cached_property
    def _separating(self) -> Tokenizer:
        tokenizer = self._load()
        tokenizer.add_tokens([AddedToken(_SEPARATOR, normalized=False)])
        return tokenizer

    @cached_property
    def _words_are_independent(self) -> bool:
        tokenizer = self._load()
        added_tokens = tokenizer.get_added_tokens_decoder().values()
        if tokenizer.pre_tokenizer is None or any(
            token.rstrip for token in added_tokens
        ):
            return False
        if has_split_points([token.content for token in added_tokens]):
            return False
        expected_ids = np.array(
            tokenizer.encode(_PROBE_TEXT, add_special_tokens=False).ids, ID_TYPE
        )
        return (
            self._by_spans(pa.array([_PROBE_TEXT]))[0].as_py() == expected_ids.tobytes()
        )

    def _whole(self, texts: pa.Array) -> pa.Array:
        ids_per_text = (
            self._plain.encode(text, add_special_tokens=False).ids
            for text in texts.tolist()
        )
        return pa.array(
            [np.array(ids, ID_TYPE).tobytes() for ids in ids_per_text],
            pa.large_binary(),
        )

    def _by_spans(self, texts: pa.Array) -> pa.Array:
        spans, bounds = cut_spans(texts)
        return concat_rows(self._memo.values(spans, self._encode_spans), bounds)

    def _encode_spans(self, spans: list[str]) -> np.ndarray:
        chunks = (
            _SEPARATOR.join(spans[start : start + _SPANS_PER_CALL]) + _SEPARATOR
            for start in range(0, len(spans), _SPANS_PER_CALL)
        )
        # Pass one text per call; otherwise the library starts a thread per CPU core.
        encode = self._separating.encode_batch_fast
        encoded_chunks = (
            encode([chunk], add_special_tokens=False)[0].ids for chunk in chunks
        )
        ids = np.fromiter(chain.from_iterable(encoded_chunks), ID_TYPE)
        is_separator = ids == self._separating.token_to_id(_SEPARATOR)
        span_ends = np.flatnonzero(is_separator) - np.arange(len(spans))
        return to_binary_array(ids[~is_separator], np.append(0, span_ends)).to_numpy(
            zero_copy_only=False
        )


def encode_token_ids(
    text: Column | str, tokenizer_file: Path | str, end_id: int
) -> Column:
    """Return the full text's packed ids plus ``end_id``; null or empty text gives just ``end_id``."""
    encoder = SparkSession.active().sparkContext.broadcast(
        TextEncoder(tokenizer_file, end_id)
    )
    return apply_text_kernel(text, lambda texts: encoder.value.encode(texts), "binary")
