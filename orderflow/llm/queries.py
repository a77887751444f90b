"""Each operator applied to a folder of landed tables, with production settings."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.llm import (decontamination, html_text, language_id, language_model, line_dedup, mixing, secret_scan,
                           simhash, token_counts, token_records, whitening)
from orderflow.session import fresh_dir
from orderflow.sources.tables import read_table

TOKENIZER = "word_bpe_49k.json"
CONTEXT_TOKENS = 2048
END_ID = 2
FREQUENT_LINE_DOCS = 10


def tokenizer_path(name: str = TOKENIZER) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def secrets_found(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of each document: counts by kind, a digest of the basic spans, and all spans."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = secret_scan.scan_secrets(docs)
    kind = lambda name: F.size(F.filter("secrets", lambda s: s["kind"] == name)).cast("long")
    basic = F.filter("secrets", lambda s: s["kind"].isin("assign", "access", "hex"))
    return found.select("doc_id", kind("assign").alias("n_assign"), kind("access").alias("n_access"),
                        kind("hex").alias("n_hex"), F.sha2(secret_scan.spans_text(basic), 256).alias("base_sha256"),
                        secret_scan.spans_text(F.col("secrets")).alias("spans"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that the mix of all sources takes from each document."""
    docs = read_table(spark, data_dir, "documents")
    sizes = docs.select("doc_id", "source", mixing.word_count("text").alias("size")).checkpoint()
    return (mixing.mix_sources(sizes).groupBy("doc_id", "size", "source_size", "target")
                  .agg(F.sum("taken").alias("taken"), F.count("shard").alias("copies")))


def benchmark_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of each document that also stand in benchmark items, and which items."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    matched = decontamination.match_benchmark(docs, read_table(spark, data_dir, "benchmark"))
    return matched.select("doc_id", "n_words", "n_hit", F.size("hit_items").cast("long").alias("n_items"),
                          F.sha2(F.array_join("hit_items", ","), 256).alias("items_sha256"),
                          decontamination.is_contaminated().alias("contaminated"))


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of each document, and whether it exceeds the context."""
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", "text", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"))
    return (token_counts.count_tokens(docs, tokenizer_path())
                        .withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS))


def token_records_written(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token records, read the files back and digest each record."""
    folder = fresh_dir(spark, "token-records")
    token_records.write_token_records(read_table(spark, data_dir, "documents"), folder, tokenizer_path(), END_ID)
    return token_records.read_token_records(spark, folder).select(
        F.col("key").alias("doc_id"), "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language predicted for each document by a model trained on three quarters of them."""
    docs = read_table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = language_id.train_language_model(docs.where(~held_out).select("text", "lang"))
    return (language_id.identify_languages(docs.select("doc_id", held_out.alias("held_out"), "text"), model)
                       .select("doc_id", "held_out", "lang_pred", "score", "rejected"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of each web page."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    return html_text.extract_main_text(pages).withColumn("n_chars", F.length("text").cast("long"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fingerprint and near-duplicate group of each document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    grouped = simhash.group_near_duplicates(simhash.add_simhash(docs).checkpoint())
    return grouped.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How probable each document is to a model trained on four fifths of them."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 1
    docs = read_table(spark, data_dir, "documents").select("doc_id", held_out.alias("held_out"), "text")
    return language_model.train_and_score(docs, ~F.col("held_out")).select(
        "doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each embedding's leading whitened components, with the quality of the fit."""
    embeddings = read_table(spark, data_dir, "embeddings").select("vec_id", "embedding")
    model = whitening.fit_whitening(embeddings)
    white = whitening.whiten(embeddings, model)
    explained = F.array(*[F.lit(float(share)) for share in model.values / model.total_variance]).cast("array<double>")
    return white.select("vec_id", "component", F.lit(model.n).cast("long").alias("n"), "deviation", "whitened",
                        F.get(explained, F.col("component") - 1).alias("explained"),
                        F.lit(model.identity_error).alias("identity_error"))


def documents_without_frequent_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of each document, how many recur in many documents, and a digest of the text without them."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    kept = line_dedup.drop_frequent_lines(docs, min_docs=FREQUENT_LINE_DOCS)
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
