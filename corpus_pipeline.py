"""From raw documents to token records for training a language model.

``STAGES`` lists the steps in order.  Each takes the documents that the step before
kept, and all but the last return documents again.  ``run`` writes every step's
result as Parquet before the next one reads it, so a lost executor or a stopped run
costs one step at most.

Every step takes null texts and labels, empty tables, repeated rows and additional
columns, which it carries along.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.llm import decontamination, language_id, mixing, simhash, token_records
from orderflow.llm.queries import END_ID, tokenizer_path
from orderflow.session import fresh_dir
from orderflow.sources.tables import read_table


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents whose language the model rejects: those without letters or without any likely language."""
    model = language_id.train_language_model(docs)
    identified = language_id.identify_languages(docs, model, keep_text=True)
    return identified.where(~F.col("rejected")).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group.

    A document without an id takes part under a number made from its text, above
    all real ids.  Rows with the same id and text are one document.
    """
    text = F.xxhash64("text")
    number = F.coalesce("doc_id", F.lit(1 << 62) + F.pmod(text, F.lit(1 << 61)))
    keyed = docs.withColumn("_key", F.struct(number.alias("number"), text.alias("text")))
    grouped = simhash.group_near_duplicates(simhash.add_simhash(keyed.select("_key", "text")).checkpoint(), "_key")
    first = grouped.select(F.col("component_id").alias("_key")).distinct()
    return keyed.join(first, "_key", "left_semi").dropDuplicates(["_key"]).select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents of which a twentieth or more repeats benchmark passages; cut the passages out of others."""
    matched = decontamination.match_benchmark(docs, read_table(spark, data_dir, "benchmark"), keep_text=True)
    kept = decontamination.remove_passages(matched.where(~decontamination.is_contaminated()))
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        kept = kept.withColumn("n_chars", F.when(F.col("n_hit") > 0, length).otherwise(F.col("n_chars")))
    return kept.select(docs.columns)


def mix_to_targets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Draw documents until every source has its share, in shuffled shards.

    A document drawn twice appears twice.  Every copy keeps its whole text, so a
    source exceeds its target by less than one document.
    """
    mixed = mixing.mix_sources(docs.withColumn("_size", mixing.word_count("text")), size_col="_size")
    return mixing.shuffle_shards(mixed).select(docs.columns)


def write_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Write token records in the mixed order; give the place, length and checksum of each as read back."""
    folder = fresh_dir(spark, "corpus-tokens")
    token_records.write_token_records(docs, folder, tokenizer_path(), END_ID, sort=False)
    return token_records.read_token_records(spark, folder).select(
        F.col("key").alias("doc_id"), "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


STAGES = [
    ("language identification", keep_known_languages),
    ("near-duplicate removal", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("source mixing", mix_to_targets),
    ("token records", write_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir``."""
    folder = fresh_dir(spark, "corpus")
    docs = read_table(spark, data_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/stage-{number}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
