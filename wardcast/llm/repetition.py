"""Within-document repetition metrics and the quality filters based on them."""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial, reduce
from operator import and_

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from wardcast.llm.arrays import (
    ODD_MULTIPLIER,
    get_bytes_and_offsets,
    hash_ranges,
    hash_rows,
    mix64,
    parent_indices,
    row_sums,
    run_offsets,
    to_struct_array,
)
from wardcast.llm.words import Words, split_words
from wardcast.llm.workers import apply_text_kernel

SYMBOLS = b"#*$%&|<>"
_IS_SYMBOL = np.isin(np.arange(256), list(SYMBOLS))
_METRIC_NAMES = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_lines",
    "n_dup_lines",
    "dup_line_chars",
)


@dataclass(frozen=True)
class RepetitionRules:
    """Thresholds for the repetition filter. A text exactly at a threshold passes.

    The base rule requires at least ``min_words`` words, with at most ``max_repeat_percent`` of them
    in repeated windows of ``window`` words. The other thresholds cap the percentage of word
    characters in duplicate lines and, per length, in duplicate n-grams, excluding first
    occurrences. Short n-grams recur in any long text, so their thresholds are higher.
    """

    min_words: int = 20
    window: int = 8
    max_repeat_percent: int = 30
    max_line_percent: int = 20
    max_gram_percent: Mapping[int, int] = field(
        default_factory=lambda: {2: 60, 3: 40, 4: 30, 5: 25, 6: 24, 8: 22, 10: 20}
    )

    def measure(self, text: Column | str) -> Column:
        return compute_repetition_metrics(
            text, sorted({self.window, *self.max_gram_percent})
        )

    def fails_base(self, metrics: Column) -> Column:
        n_words = metrics["n_words"]
        n_repeated = metrics[f"repeat_words_{self.window}"]
        return (n_words < self.min_words) | (
            100 * n_repeated > self.max_repeat_percent * n_words
        )

    def keeps(self, metrics: Column) -> Column:
        limits = {
            f"dup_chars_{length}": limit
            for length, limit in self.max_gram_percent.items()
        }
        limits["dup_line_chars"] = self.max_line_percent
        word_chars = metrics["word_chars"]
        conditions = (
            100 * metrics[name] <= limit * word_chars for name, limit in limits.items()
        )
        return reduce(and_, conditions, ~self.fails_base(metrics))


def drop_repetitive(
    docs: DataFrame, rules: RepetitionRules = RepetitionRules()
) -> DataFrame:
    """Filter to rows whose ``text`` passes the rules. Null and empty texts fail as too short."""
    return docs.filter(rules.keeps(rules.measure("text")))


def compute_repetition_metrics(text: Column | str, lengths: Sequence[int]) -> Column:
    """Return a struct of counts over the full text, all 0 for null or empty text.

    - ``n_words``, ``word_chars``, ``n_symbols``: words, their code points, and ``SYMBOLS`` matches.
    - ``n_lines``, ``n_dup_lines``, ``dup_line_chars``: lines containing a word, those that
      duplicate an earlier line, and the word characters in those duplicates.
    - For each length n, ``repeat_words_n``: the words inside n-grams that occur twice or more; and
      ``dup_chars_n``: the word characters inside all but the first occurrence of those n-grams.

    Words, lines and n-grams are compared by 64-bit hash, without normalization.
    """
    ngram_fields = [
        f"{name}_{n}" for n in sorted(lengths) for name in ("repeat_words", "dup_chars")
    ]
    fields = ", ".join(f"{name}: long" for name in (*_METRIC_NAMES, *ngram_fields))
    return apply_text_kernel(
        text, partial(_compute_batch_metrics, lengths=lengths), f"struct<{fields}>"
    )


def _compute_batch_metrics(texts: pa.Array, lengths: Sequence[int]) -> pa.StructArray:
    data, bounds = get_bytes_and_offsets(texts)
    words = split_words(texts)
    continuation_idx = np.flatnonzero(data & 0xC0 == 0x80)
    word_idx = np.searchsorted(words.ends, continuation_idx, "right")
    word_chars = (
        words.ends - words.starts - np.bincount(word_idx, minlength=len(words.starts))
    )
    metrics = {
        "n_words": np.diff(words.bounds),
        "word_chars": row_sums(word_chars, words.bounds),
        "n_symbols": np.diff(np.searchsorted(np.flatnonzero(_IS_SYMBOL[data]), bounds)),
        **_compute_line_metrics(data, bounds, words, word_chars),
    }
    word_prefix_sums = np.arange(len(word_chars) + 1)
    char_prefix_sums = np.append(0, np.cumsum(word_chars))
    for length, starts, seen_before in _find_repeated_ngrams(words, max(lengths)):
        if length in lengths:
            sum_covered = partial(
                _sum_covered_weights, length=length, bounds=words.bounds
            )
            metrics[f"repeat_words_{length}"] = sum_covered(starts, word_prefix_sums)
            metrics[f"dup_chars_{length}"] = sum_covered(
                starts[seen_before], char_prefix_sums
            )
    return to_struct_array(**metrics)


def _compute_line_metrics(
    data: np.ndarray, bounds: np.ndarray, words: Words, word_chars: np.ndarray
) -> dict[str, np.ndarray]:
    newlines = np.flatnonzero(data == 0x0A)
    split_offsets = np.sort(np.concatenate([bounds, newlines, newlines + 1]))
    line_chars = row_sums(word_chars, np.searchsorted(words.starts, split_offsets))
    lines = np.flatnonzero(line_chars)
    line_bounds = np.searchsorted(split_offsets[lines], bounds)
    hashes = hash_ranges(data, split_offsets[lines], split_offsets[lines + 1])
    _, seen_before = _flag_duplicates(hash_rows([parent_indices(line_bounds), hashes]))
    return {
        "n_lines": np.diff(line_bounds),
        "n_dup_lines": row_sums(seen_before, line_bounds),
        "dup_line_chars": row_sums(line_chars[lines] * seen_before, line_bounds),
    }


def _find_repeated_ngrams(
    words: Words, max_length: int
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield each length, its repeated n-grams' start positions, and a mask of those seen before.

    Each n-gram's rolling hash extends the hash of its first n - 1 words. An n-gram can only repeat
    if that prefix does, so few candidates remain after the first few lengths.
    """
    text_idx = parent_indices(words.bounds)
    starts = np.arange(len(text_idx))
    hashes = mix64(text_idx)
    text_ends = words.bounds[text_idx + 1]
    for length in range(1, max_length + 1):
        hashes = hashes * ODD_MULTIPLIER + words.hashes[starts + length - 1]
        is_repeated, seen_before = _flag_duplicates(hashes)
        yield length, starts[is_repeated], seen_before[is_repeated]
        candidates = np.flatnonzero(is_repeated & (starts + length < text_ends))
        starts = starts[candidates]
        hashes = hashes[candidates]
        text_ends = text_ends[candidates]


def _flag_duplicates(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return two masks: whether each key occurs more than once, and whether it was seen before."""
    order = np.argsort(keys)
    runs = run_offsets(keys[order])
    first_idx = np.minimum.reduceat(order, runs[:-1])
    seen_before = np.ones(len(keys), bool)
    seen_before[first_idx] = False
    is_repeated = seen_before.copy()
    is_repeated[first_idx[np.diff(runs) > 1]] = True
    return is_repeated, seen_before


def _sum_covered_weights(
    starts: np.ndarray, before: np.ndarray, length: int, bounds: np.ndarray
) -> np.ndarray:
    """Sum the weights of words covered by the windows per text, using prefix sums ``before``."""
    ends = np.minimum(starts + length, np.append(starts[1:], bounds[-1]))
    return row_sums(before[ends] - before[starts], np.searchsorted(starts, bounds))
