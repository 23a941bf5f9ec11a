"""Four-stage pipeline that converts raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. The
first three only filter rows and preserve all input columns. Null and empty texts are dropped in
the first stage and duplicate rows in the third. All four stages accept an empty DataFrame.
"""

from pyspark.sql import DataFrame, SparkSession

from wardcast.llm.jaccard_join import JaccardJoin
from wardcast.llm.language import filter_by_language_score, train_language_model
from wardcast.llm.queries import build_packing_plan, read_corpus
from wardcast.llm.repetition import drop_repetitive
from wardcast.llm.workers import materialize_and_clean_shuffles


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a language classifier on the labelled rows and keep confidently classified documents.

    Unlabelled rows are classified like any other. If no row is labelled, the result is empty.
    """
    return filter_by_language_score(docs, train_language_model(docs))


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are very short or highly repetitive."""
    return drop_repetitive(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest ID in each cluster of exact and near duplicates."""
    return JaccardJoin(docs).survivors()


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and assign each piece an offset in a 4,096-token sequence."""
    return build_packing_plan(docs)


STAGES = [
    ("language", identify_language),
    ("quality", apply_quality_rules),
    ("near_duplicates", drop_near_duplicates),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each one's output."""
    docs = read_corpus(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialize_and_clean_shuffles(stage(spark, docs, sf_dir), name)
    return docs
