"""Count the tokens a unigram tokenizer would produce, without materializing them."""

import math
from functools import cached_property
from itertools import chain
from operator import itemgetter
from pathlib import Path

import ahocorasick
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from sentencepiece import SentencePieceProcessor

from wardcast.llm.arrays import row_sums
from wardcast.llm.spans import SpanCache, cut_spans, has_split_points, uncut
from wardcast.llm.workers import apply_text_kernel

# SentencePiece's space marker, and its penalty for unknown pieces relative to the lowest score.
_SPACE_MARKER = "▁"
_UNKNOWN_PENALTY = 10.0
_MAX_CACHED_SPANS = 1_000_000


def count_unigram_tokens(text: Column | str, model_file: Path | str) -> Column:
    """Return the number of pieces in the highest-scoring segmentation of the full text.

    ``model_file`` is a SentencePiece model. Its normalizer is applied, and its pieces and scores
    are treated as a unigram vocabulary regardless of model type. Null or empty text returns 0.
    """
    counter = SparkSession.active().sparkContext.broadcast(UnigramCounter(model_file))
    return apply_text_kernel(text, lambda texts: counter.value.count(texts), "long")


class ViterbiSegmenter:
    """Viterbi search for the best segmentation, following unigram tokenizer rules.

    Scores are summed as doubles. Ties at a position go to the path with the longer last piece.
    A character with no single-character piece can be matched as unknown. It then counts as one
    token per UTF-8 byte or, without byte fallback, as one token per run of unknown characters.
    """

    def __init__(self, scores: dict[str, float], byte_fallback: bool):
        self._pieces = ahocorasick.Automaton()
        for piece, score in scores.items():
            self._pieces.add_word(piece, (len(piece), score, 1))
        self._pieces.make_automaton()
        self._characters = frozenset(piece for piece in scores if len(piece) == 1)
        self._unknown_score = min(scores.values()) - _UNKNOWN_PENALTY
        self._byte_fallback = byte_fallback
        self.split = uncut if has_split_points(list(scores)) else cut_spans

    def count(self, span: str) -> int:
        # The automaton yields matches ordered by end index, longest first.
        matches = self._pieces.iter(span)
        if not self._characters.issuperset(span):
            matches = sorted(
                chain(matches, self._unknown_matches(span)), key=itemgetter(0)
            )
        # Both lists are indexed by end position; the extra entry at -1 is for the empty prefix.
        best_scores = [-math.inf] * len(span) + [0.0]
        token_counts = [0] * len(best_scores)
        unknown_positions = set()
        for end, (length, score, n_tokens) in matches:
            score += best_scores[end - length]
            if score > best_scores[end]:
                if not n_tokens:
                    unknown_positions.add(end)
                    n_tokens = end - 1 not in unknown_positions
                best_scores[end] = score
                token_counts[end] = token_counts[end - length] + n_tokens
        return token_counts[len(span) - 1]

    def _unknown_matches(self, span: str) -> list[tuple[int, tuple[int, float, int]]]:
        return [
            (
                position,
                (1, self._unknown_score, len(character.encode()) * self._byte_fallback),
            )
            for position, character in enumerate(span)
            if character not in self._characters
        ]


class UnigramCounter:
    """Counts tokens per text, summing over its spans when no piece crosses a split point."""

    def __init__(self, model_file: Path | str):
        self._definition = Path(model_file).read_bytes()
        self._memo = SpanCache[int](pa.int64(), _MAX_CACHED_SPANS)

    def count(self, texts: pa.Array) -> pa.Array:
        normalized = pa.array(
            map(self._model.normalize, texts.tolist()), pa.large_string()
        )
        spans, bounds = self._viterbi.split(
            pc.replace_substring(normalized, _SPACE_MARKER, " ")
        )
        counts = self._memo.values(
            spans, lambda uncached_spans: list(map(self._viterbi.count, uncached_spans))
        )
        return pa.array(row_sums(counts.to_numpy(), bounds))

    @cached_property
    def _model(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self._definition)

    @cached_property
    def _viterbi(self) -> ViterbiSegmenter:
        model = self._model
        piece_ids = range(self._model.get_piece_size())
        reserved_checks = (
            model.is_unknown,
            model.is_control,
            model.is_unused,
            model.is_byte,
        )
        scores = {
            model.id_to_piece(piece_id).replace(_SPACE_MARKER, " "): model.get_score(
                piece_id
            )
            for piece_id in piece_ids
            if not any(check(piece_id) for check in reserved_checks)
        }
        return ViterbiSegmenter(
            scores, byte_fallback=any(map(model.is_byte, piece_ids))
        )
