from collections import defaultdict
from random import Random

import pytest

from tests.llm.corpus import EDGE_CASE_TEXTS, WORD_PATTERN, documents, generate_text
from tests.support import collect_by_key, collect_tuples
from wardcast.llm.queries import repetition_verdicts
from wardcast.llm.repetition import drop_repetitive, compute_repetition_metrics

LENGTHS = (1, 2, 5, 8)


def by_definition(text: str | None) -> tuple[int, ...]:
    text = text or ""
    words = WORD_PATTERN.findall(text)
    lines = list(filter(WORD_PATTERN.search, text.split("\n")))
    duplicate_lines = [
        line for index, line in enumerate(lines) if line in lines[:index]
    ]
    metrics = [len(words), len("".join(words)), sum(map(text.count, "#*$%&|<>"))]
    metrics += [
        len(lines),
        len(duplicate_lines),
        len("".join(WORD_PATTERN.findall(" ".join(duplicate_lines)))),
    ]
    for length in LENGTHS:
        spans_by_ngram = defaultdict(list)
        for start in range(len(words) - length + 1):
            spans_by_ngram[tuple(words[start : start + length])].append(
                range(start, start + length)
            )
        repeated_spans = [spans for spans in spans_by_ngram.values() if len(spans) > 1]
        covered_indices = {
            index for spans in repeated_spans for span in spans for index in span
        }
        duplicate_indices = {
            index for spans in repeated_spans for span in spans[1:] for index in span
        }
        metrics += [
            len(covered_indices),
            sum(len(words[index]) for index in duplicate_indices),
        ]
    return tuple(metrics)


def make_numbered_words(start: int, count: int) -> str:
    return " ".join(f"w{number:03d}" for number in range(start, start + count))


@pytest.mark.parametrize(
    "texts", [EDGE_CASE_TEXTS, [None, ""], []], ids=["odd", "blank", "none"]
)
def test_metrics_match_reference_implementation(spark, texts):
    rng = Random(0)
    fragments = ["a ", "a ", "é ", "long-enough-word ", "b\n", "\n", "\r\n", "c"]
    random_texts = [
        "".join(rng.choices(fragments, k=length)) for length in range(300 * any(texts))
    ]
    texts = [*texts, *random_texts]
    metrics_df = documents(spark, texts).select(
        "doc_id", compute_repetition_metrics("text", LENGTHS).alias("found")
    )
    actual = [
        row[1:]
        for row in sorted(collect_tuples(metrics_df.select("doc_id", "found.*")))
    ]
    assert actual == list(map(by_definition, texts))


def test_quality_rules_at_threshold_boundaries(spark, tmp_path):
    def make_repeated_passage_text(num_words: int) -> str:
        return f"{make_numbered_words(0, 100 - num_words)} {make_numbered_words(0, num_words)}"

    def make_repeated_line_text(num_repeats: int) -> str:
        return "\n".join(
            [make_numbered_words(1, 99 - num_repeats), *["w000"] * (1 + num_repeats)]
        )

    interleaved_lines = "\nmenu\n".join(
        make_numbered_words(3 * line, 3) for line in range(30)
    )
    interleaved_phrases = " call us now for free ".join(
        make_numbered_words(3 * part, 3) for part in range(9)
    )
    cases = {
        None: (True, False),
        make_numbered_words(0, 19): (True, False),
        make_numbered_words(0, 20): (False, True),
        make_repeated_passage_text(15): (False, True),
        make_repeated_passage_text(16): (True, False),
        make_repeated_line_text(20): (False, True),
        make_repeated_line_text(21): (False, False),
        interleaved_lines: (False, False),
        interleaved_phrases: (False, False),
        generate_text(seed=3, words=20_000): (False, True),
    }
    docs = documents(spark, list(cases))
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    actual = collect_by_key(
        repetition_verdicts(spark, str(tmp_path)), "doc_id", "base_failed", "kept"
    )
    assert actual == dict(enumerate(cases.values()))

    filtered = drop_repetitive(docs)
    assert filtered.schema == docs.schema
    assert collect_by_key(filtered, "doc_id", "text").keys() == {2, 3, 5, 9}
