"""Prepares a document table for language-model training, from raw documents to packed sequences.

Each stage takes the documents that the stage before it kept. ``run`` writes every stage's result to
the shared folder before the next one reads it, so a lost executor repeats part of one stage only.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyfold.llm import decontaminate, exact, language, packing, simhash
from skyfold.llm.queries import held_out, read
from skyfold.llm.text import stored


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents in one of the learned languages; texts without any letter go."""
    model = language.fit(read(spark, sf_dir, "documents").where(~held_out()))
    found = language.identify_languages(docs, model, "found language")
    return found.where(F.col("found language.lang") != "und").select(*[F.col(f"`{c}`") for c in docs.columns])


def one_of_each_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the copy with the smallest id of every text."""
    return without(docs, exact.exact_duplicates(docs).where("not kept"))


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of every group of near duplicates."""
    return without(docs, simhash.near_duplicates(docs, words=3).where("doc_id <> component_id"))


def no_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that hold no passage of ten words of a benchmark item."""
    return without(docs, decontaminate.contamination(docs, read(spark, sf_dir, "benchmark"), words=10).where("n_hit > 0"))


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place the tokens of all documents in sequences of 2048."""
    return packing.pack(docs, os.environ["TOKENIZER_DIR"], max_tokens=2048, end_id=0)


def without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose ``doc_id`` is not in ``dropped``."""
    return docs.join(dropped.select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)


STAGES = [
    ("language", known_language),
    ("exact duplicates", one_of_each_text),
    ("near duplicates", one_of_each_group),
    ("benchmark passages", no_benchmark_text),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``; returns the packed pieces."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
