"""Score documents with a Kneser-Ney model of any size.

If the model fits on one machine, every worker memory-maps all of it and scoring needs no shuffle.
Larger models use a distributed lookup: keys are sorted by hash so that each task maps only the few
shards in its range, and the results are grouped by document. Both paths return the same scores.
"""

from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardcast.llm.arrays import to_list_array, run_offsets
from wardcast.llm.hash_arrays import ShardedHashTable, MappedHashTable
from wardcast.llm.kneser_ney import SCORE_SCHEMA, START_ID, KneserNeyModel, hash_tokens
from wardcast.llm.workers import apply_text_kernel, materialize_and_clean_shuffles

MAX_MAPPED_BYTES = 32 << 30
# About half of the Linux per-process limit on memory mappings.
_MAX_MAPPED_FILES = 1 << 15


def score_documents(
    docs_df: DataFrame, model: KneserNeyModel, max_mapped_bytes: int = MAX_MAPPED_BYTES
) -> DataFrame:
    """Return ``doc_id`` and the :meth:`KneserNeyModel.scores` fields for each row's ``text``."""
    num_files = (1 + len(model.levels)) << model.vocabulary.shard_bits
    if model.stored_bytes <= max_mapped_bytes and num_files <= _MAX_MAPPED_FILES:
        scored_df = docs_df.select("doc_id", model.scores("text").alias("scores"))
    else:
        scored_df = _score_with_joins(docs_df, model)
    return scored_df.select("doc_id", "scores.*")


def _score_with_joins(docs_df: DataFrame, model: KneserNeyModel) -> DataFrame:
    tables = [level.table for level in model.levels]

    @F.arrow_udf("array<array<long>>")
    def build_ngram_keys(words: pa.Array) -> pa.Array:
        keys = (
            list(model.gram_keys(_build_token_array(doc_words)[0]).view(np.int64))
            for doc_words in words
        )
        return pa.array(keys, pa.list_(pa.list_(pa.int64())))

    @F.arrow_udf(SCORE_SCHEMA)
    def score_batch(words: pa.Array, ngrams: pa.Array) -> pa.Array:
        def score_document(
            doc_words: pa.ListScalar, doc_ngrams: pa.ListScalar
        ) -> pa.StructArray:
            ids, counts = _build_token_array(doc_words)
            level_ends = len(ids) * np.cumsum(
                [table.columns for table in tables[:-1]], dtype=int
            )
            level_values = np.split(doc_ngrams.values.to_numpy(), level_ends)
            return model.combine(
                ids, counts, [values.reshape(len(ids), -1).T for values in level_values]
            )

        return pa.concat_arrays(list(map(score_document, words, ngrams)))

    word_hashes = F.array(apply_text_kernel("text", _hash_words, "array<long>")).alias(
        "keys"
    )
    row_id = F.monotonically_increasing_id().alias("row")
    hashed_df = materialize_and_clean_shuffles(
        docs_df.select("doc_id", row_id, word_hashes), "words"
    )
    words_df = materialize_and_clean_shuffles(
        _lookup_keys(hashed_df, [model.vocabulary]).toDF("row", "words"), "word-ids"
    )
    ngrams_df = _lookup_keys(
        words_df.select("row", build_ngram_keys("words").alias("keys")), tables
    )
    joined_df = (
        hashed_df.drop("keys")
        .join(words_df, "row")
        .join(ngrams_df.toDF("row", "grams"), "row")
    )
    return joined_df.select("doc_id", score_batch("words", "grams").alias("scores"))


def _hash_words(texts: pa.Array) -> pa.ListArray:
    hashes, starts = hash_tokens(texts)
    return to_list_array(hashes.view(np.int64), np.append(starts, len(hashes)))


def _build_token_array(words: pa.ListScalar) -> np.ndarray:
    """Return the token ids and counts for one text, with the start token prepended."""
    return np.append([START_ID, 0], words.values.to_numpy()).reshape(-1, 2).T.copy()


def _lookup_keys(df: DataFrame, tables: Sequence[ShardedHashTable]) -> DataFrame:
    """Look up ``keys`` (one array per table) and return the values for each ``row``, in order.

    Including ``row`` in the sort key spreads lookups of frequent n-grams over tasks to avoid skew.
    """

    def lookup_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_file_id, mapped_table = None, None
        for batch in batches:
            keys = batch["key"].to_numpy().view(np.uint64)
            file_ids = (
                tables[0].shard_of(keys) * len(tables) + batch["table"].to_numpy()
            )
            for start, end in pairwise(run_offsets(file_ids).tolist()):
                if current_file_id != file_ids[start]:
                    shard, table_idx = divmod(
                        current_file_id := int(file_ids[start]), len(tables)
                    )
                    mapped_table = MappedHashTable(tables[table_idx], shard)
                values = np.column_stack(mapped_table.find(keys[start:end]))
                value_lists = to_list_array(
                    values.ravel(), values.shape[1] * np.arange(len(values) + 1)
                )
                yield batch[start:end].drop_columns("key").append_column(
                    "values", value_lists
                )

    sorted_results = F.sort_array(F.collect_list(F.struct("table", "place", "values")))
    return (
        df.select("row", F.posexplode("keys").alias("table", "keys"))
        .select("row", "table", F.posexplode("keys").alias("place", "key"))
        .orderBy("table", "key", "row")
        .mapInArrow(
            lookup_partition, "row long, table int, place int, values array<long>"
        )
        .groupBy("row")
        .agg(F.flatten(sorted_results["values"]))
    )
