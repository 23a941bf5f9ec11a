"""Corpus jobs that apply each operator to a full table in a data directory with standard settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardcast.llm.byte_bpe import bpe_decode, bpe_encode
from wardcast.llm.jaccard_join import JaccardJoin
from wardcast.llm.language import train_language_model
from wardcast.llm.main_text import extract_main_text
from wardcast.llm.ngram_counts import train_kneser_ney
from wardcast.llm.packing import tokenize_and_split, pack_pieces
from wardcast.llm.phrase_fingerprints import fingerprint
from wardcast.llm.repetition import RepetitionRules
from wardcast.llm.routed_scores import score_documents
from wardcast.llm.token_ids import resolve_tokenizer_file
from wardcast.llm.token_store import read_token_store, write_token_store
from wardcast.llm.unigram_counts import count_unigram_tokens
from wardcast.sources.scratch import new_scratch_folder
from wardcast.sources.warehouse import Warehouse

SEQUENCE_TOKENS = 4096


def read_corpus(
    spark: SparkSession, data_dir: str, table: str = "documents"
) -> DataFrame:
    return spark.read.parquet(Warehouse(spark, data_dir).delivered(table).path)


def stored_token_ids(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the documents' token ids as byte planes and return a summary of the stored data."""
    store_dir = output_dir or new_scratch_folder(spark, "tokens").path
    tokenizer_file = resolve_tokenizer_file("byte_bpe_50k.json", tokenizer_dir)
    write_token_store(read_corpus(spark, data_dir), store_dir, tokenizer_file, end_id=0)
    stored = read_token_store(spark, store_dir)
    return stored.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def language_model_scores(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score every document with a trigram model trained on 90% of the corpus."""
    docs = read_corpus(spark, data_dir)
    held_out = _is_held_out(folds=10, fold=0)
    model = train_kneser_ney(
        docs.filter(~held_out), output_dir or new_scratch_folder(spark, "lm").path
    )
    return score_documents(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.train_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )


def unigram_token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count the tokens in each document's best unigram segmentation."""
    n_tokens = count_unigram_tokens(
        "text", resolve_tokenizer_file("piece_bpe_32k.model", tokenizer_dir)
    )
    return read_corpus(spark, data_dir).select("doc_id", n_tokens.alias("n_tokens"))


def repetition_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's repetition metrics and whether it passes the quality rules."""
    rules = RepetitionRules()
    metrics = F.col("measures")
    ngram_fields = [f"dup_chars_{length}" for length in rules.max_gram_percent]
    return (
        read_corpus(spark, data_dir)
        .select("doc_id", rules.measure("text").alias("measures"))
        .select(
            "doc_id",
            *_extract_struct_fields(
                metrics, "n_words", "word_chars", "n_symbols", "n_dup_lines"
            ),
            metrics[f"repeat_words_{rules.window}"].alias("n_repeat_words"),
            rules.fails_base(metrics).alias("base_failed"),
            rules.keeps(metrics).alias("kept"),
            *_extract_struct_fields(metrics, "dup_line_chars", *ngram_fields),
        )
    )


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's Lempel-Ziv fingerprint for storage and later comparison."""
    return read_corpus(spark, data_dir).select(
        "doc_id", fingerprint("text").alias("fingerprint")
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning digests of its token ids and decoded bytes."""
    ranks_file = resolve_tokenizer_file("byte_bpe_multi_50k.tiktoken", tokenizer_dir)
    return (
        read_corpus(spark, data_dir)
        .select("doc_id", bpe_encode("text", ranks_file).alias("ids"))
        .select(
            "doc_id",
            F.size("ids").cast("long").alias("n_tokens"),
            F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias(
                "ids_sha256"
            ),
            F.sha2(bpe_decode("ids", ranks_file), 256).alias("decoded_sha256"),
        )
    )


def packed_documents(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the placement of each document piece in 4,096-token sequences."""
    return build_packing_plan(read_corpus(spark, data_dir), tokenizer_dir)


def build_packing_plan(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack the documents, replacing each piece's token ids with their checksum."""
    tokenizer_file = resolve_tokenizer_file("word_bpe_49k.json", tokenizer_dir)
    pieces = tokenize_and_split(
        docs, tokenizer_file, end_id=1, capacity=SEQUENCE_TOKENS
    )
    return pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    pages = read_corpus(spark, data_dir, "pages")
    articles = pages.select("page_id", "url", extract_main_text("html").alias("text"))
    return articles.withColumn("n_chars", F.length("text").cast("long"))


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's cluster of exact and near duplicates and its linked document count."""
    return JaccardJoin(read_corpus(spark, data_dir)).classes()


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a third of the corpus from training."""
    docs = read_corpus(spark, data_dir)
    held_out = _is_held_out(folds=3, fold=1)
    prediction = train_language_model(docs.filter(~held_out)).predict("text")
    return docs.select(
        "doc_id",
        held_out.alias("held_out"),
        *_extract_struct_fields(prediction, "lang_pred", "score"),
    )


JOBS = (
    page_articles,
    predicted_languages,
    repetition_verdicts,
    language_model_scores,
    document_fingerprints,
    near_duplicate_classes,
    unigram_token_counts,
    bpe_round_trip,
    stored_token_ids,
    packed_documents,
)


def _is_held_out(folds: int, fold: int) -> Column:
    """Return whether ``doc_id`` hashes to this fold. Documents with a null id are held out."""
    return F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % folds == fold, F.lit(True)
    )


def _extract_struct_fields(struct: Column, *names: str) -> list[Column]:
    return [struct[name].alias(name) for name in names]
