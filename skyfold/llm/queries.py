"""Ready-to-run corpus queries over a folder of ``<table>.parquet`` tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyfold.llm import bpe, collocations, decontaminate, exact, language, lines, packing, passages, pii, secrets, simhash, toxicity
from skyfold.sources.tables import table_path


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def held_out() -> Column:
    """Whether a document is kept from learning: one in three, by the checksum of its id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, its language as learned from the labelled documents that are not held out."""
    docs = read(spark, data_dir, "documents")
    found = language.identify_languages(docs, language.fit(docs.where(~held_out())), "found")
    return found.select("doc_id", held_out().alias("held_out"), F.col("found.lang").alias("lang_pred"), "found.score", "found.spans")


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, the text left after dropping lines that three or more documents share."""
    found = lines.without_repeated_lines(read(spark, data_dir, "documents"))
    return found.select("doc_id", "n_lines", "n_dropped", F.sha2("kept_text", 256).alias("kept_sha256"))


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, which copy of its text stays."""
    return exact.exact_duplicates(read(spark, data_dir, "documents"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, its fingerprint over three-word shingles and its group within two bits."""
    return simhash.near_duplicates(read(spark, data_dir, "documents"), words=3)


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, how many words lie in passages of ten or more words of a benchmark item."""
    found = decontaminate.contamination(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"), words=10)
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"), "n_near")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's tokens, placed in as few sequences of 2048 tokens as possible."""
    return packing.pack(read(spark, data_dir, "documents"), os.environ["TOKENIZER_DIR"], max_tokens=2048, end_id=0)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, the words left after removing passages of 20 or more words that stand earlier."""
    found = passages.repeated_passages(read(spark, data_dir, "documents"), window=20)
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"), "factors")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, how many e-mail and IP addresses, card and phone numbers it holds, and where."""
    docs = read(spark, data_dir, "documents")
    return with_digest(pii.personal_data(docs, pii.fit(docs)))


def credentials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, how many passwords, access keys and long hexadecimal keys it holds, and where."""
    docs = read(spark, data_dir, "documents")
    return with_digest(secrets.secrets(docs, secrets.fit(docs)))


def with_digest(found: DataFrame) -> DataFrame:
    """``found`` with its column ``base`` replaced by its SHA-256."""
    return found.withColumn("base", F.sha2("base", 256)).withColumnRenamed("base", "base_sha256")


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, the probability that it is toxic, learned from the labels that are not held out."""
    docs, labels = read(spark, data_dir, "documents"), read(spark, data_dir, "labels")
    found = toxicity.toxicity(docs, toxicity.fit(docs, labels.where(~held_out())))
    return found.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"), "evidence")


def encoded_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, digests of its token ids under the lower-casing word vocabulary and of the text decoded from them."""
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    found = bpe.encode_and_decode(read(spark, data_dir, "documents"), file)
    return found.select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per language, the 2000 phrases whose words belong together most."""
    return collocations.collocations(read(spark, data_dir, "documents"))
