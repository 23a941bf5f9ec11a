import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.corpus import documents, generate_text
from tests.support import collect_by_key, collect_tuples
from wardcast.llm.__main__ import main

CLEAN_DOCS = [
    (generate_text(seed, 150, lang), lang)
    for seed, lang in enumerate(["en", "de", "fr"] * 6)
]
UNLABELLED_DOCS = [(generate_text(50, 6_000), None)]
# The rows that each of the first three stages must drop.
DROPPED_DOCS_BY_STAGE = [
    [(None, "en"), ("", None), ("0 1 2 3 4 5 6 7 8 9 " * 3, "en")],
    [(generate_text(60, 10), "en"), (f"{generate_text(61, 12)}\n" * 20, "en")],
    [CLEAN_DOCS[0], CLEAN_DOCS[0], (CLEAN_DOCS[1][0] + " ein Zusatz", "de")],
]


def test_stages_drop_expected_rows_and_pack_remaining_docs(spark, tmp_path):
    texts, labels = zip(
        *CLEAN_DOCS,
        *UNLABELLED_DOCS,
        *DROPPED_DOCS_BY_STAGE[2],
        *DROPPED_DOCS_BY_STAGE[1],
        *DROPPED_DOCS_BY_STAGE[0],
    )
    docs = documents(spark, texts).withColumn(
        "lang", F.get(F.lit(list(labels)), "doc_id")
    )
    input_dtypes = docs.dtypes
    num_remaining = len(texts)
    for (name, stage), dropped in zip(corpus_pipeline.STAGES, DROPPED_DOCS_BY_STAGE):
        stage(spark, docs, str(tmp_path)).write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        num_remaining = num_remaining - len(dropped)
        assert docs.dtypes == input_dtypes
        assert collect_by_key(docs, "doc_id", "text") == dict(
            enumerate(texts[:num_remaining])
        )

    pieces = collect_tuples(
        corpus_pipeline.STAGES[-1][1](spark, docs, "").select("doc_id", "piece")
    )
    assert {doc_id for doc_id, piece in pieces if piece == 0} == set(
        range(num_remaining)
    )
    assert {doc_id for doc_id, piece in pieces if piece > 0} == {len(CLEAN_DOCS)}


@pytest.mark.parametrize("copies", [0, 3])
def test_pipeline_deduplicates_identical_rows(spark, tmp_path, copies):
    docs = documents(spark, [CLEAN_DOCS[0][0]] * copies, [7] * copies).withColumn(
        "lang", F.lit("en")
    )
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert (
        collect_tuples(packed.select("doc_id", "piece", "offset"))
        == [(7, 0, 0)][:copies]
    )


def test_cli_writes_job_result_and_manifest(spark, tmp_path):
    documents(spark, ["Hello world"]).write.parquet(str(tmp_path / "documents.parquet"))
    main(["stored_token_ids", "--input", str(tmp_path), "--output", str(tmp_path)])
    result = spark.read.parquet(str(tmp_path / "stored_token_ids.parquet"))
    assert collect_by_key(result, "doc_id", "n_tokens") == {0: 3}
    assert (tmp_path / "stored_token_ids" / "manifest.json").exists()
