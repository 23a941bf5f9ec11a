"""Small test corpora. All texts, including the malformed ones, are synthetic."""

import re
from collections.abc import Sequence
from random import Random

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import table

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")

# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMN_NAMES = (
    "score kept lang_pred measures ids piece start length size rank range row row_key node paths"
    " class_id n_tokens draw place"
).split()

SYLLABLES = {
    "en": "th er an ing tion he wh ed ly ou st ea",
    "de": "sch en ein ung keit ge ver ü ä tz ich ß",
    "fr": "eau ou é è ment que aux oi ç elle ier le",
    "ru": "ст но ен ов ра ко ть ый щи жа пр ие",
}


def generate_text(
    seed: int, words: int, lang: str = "en", longest_word: int = 3
) -> str:
    """Generate random text from a language's syllables, with punctuation and line breaks."""
    rng = Random(seed)
    syllables = SYLLABLES[lang].split()
    return "".join(
        "".join(rng.choices(syllables, k=rng.randint(1, longest_word)))
        + rng.choices([" ", ", ", ". ", ".\n"], [30, 3, 3, 1])[0]
        for _ in range(words)
    ).strip()


EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\t \r\n",
    "a",
    "It's the  same text,twice.",
    "It's the  same text,twice.",
    "  Leading and trailing     blanks \u0085 \x1f here  \n",
    "İSTANBUL ΟΔΟΣ é ́ ﬁ 12345.67 we'll I'M",
    "日本語のテキスト、そして😀 emoji 👩‍👩‍👧 \U0010ffff",
    "a NUL \x00 and \x01 \x02 <|endoftext|> <s> ▁ ▁▁ ###",
    "spam " * 400,
    "x" * 3_000,
    generate_text(seed=1, words=300, lang="fr"),
    generate_text(seed=2, words=40_000),
]


def documents(
    spark: SparkSession,
    texts: Sequence[str | None],
    ids: Sequence[int | None] | None = None,
) -> DataFrame:
    """Build a multi-partition documents DataFrame with extra columns to expose name collisions."""
    df = table(spark, "doc_id long, text string", *zip(ids or range(len(texts)), texts))
    extra_columns = dict.fromkeys(
        CONFLICTING_COLUMN_NAMES, F.create_map(F.lit("not"), F.lit("ours"))
    )
    return df.repartition(3).withColumns(extra_columns)


def unpacked(ids: bytes) -> list[int]:
    return np.frombuffer(ids, "<u4").tolist()
