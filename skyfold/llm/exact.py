"""Exact duplicates by tree-merging runs of text digests, in DataFrame operations only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyfold.llm.text import stored

#: A white-space run that isn't already a single space.
_UNEVEN_SPACE = r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+"


def text_digests(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the SHA-256 of each text after turning every white-space run into one space."""
    even = F.regexp_replace(F.coalesce("text", F.lit("")), _UNEVEN_SPACE, " ")
    return docs.select("doc_id", F.unhex(F.sha2(even, 256)).alias("digest"))


def merge_runs(digests: DataFrame, fan_in: int = 32, rounds: int = 2) -> DataFrame:
    """One row per distinct digest: ``digest``, ``keep_id`` (smallest id), ``group_size``.

    Documents start in ``fan_in ** rounds`` runs. Each run holds a digest once, with its smallest
    id and its count. In every round, ``fan_in`` neighbouring runs merge into one, digest by
    digest, keeping the smaller id; after the last round one run is left, spread over the cluster
    by digest. A text that a third of all documents share so shrinks to one row per run before
    any task sees all of its runs.
    """
    runs = (
        digests.withColumn("run", F.pmod(F.xxhash64("doc_id"), F.lit(fan_in**rounds)))
        .groupBy("run", "digest")
        .agg(F.min("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    )
    for _ in range(rounds):
        runs = (
            runs.withColumn("run", F.floor(F.col("run") / fan_in))
            .groupBy("run", "digest")
            .agg(F.min("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size"))
        )
    return runs.drop("run")


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """For every document, which copy of its text stays.

    Returns ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256``. Texts are equal if
    they differ in white space only; the smallest ``doc_id`` stays. A null text counts as empty. A
    row without ``doc_id`` counts in ``group_size`` and is never the one that stays; where rows
    repeat the smallest id, each of them has ``kept`` true. Other columns of ``docs`` are ignored.
    """
    digests = stored(text_digests(docs), "text-digests")
    # Stored, so that the join reads two plain tables and Spark can split the rows of a very common text.
    kept = stored(merge_runs(digests), "kept-digests")
    return digests.join(kept, "digest").select(
        "doc_id",
        "keep_id",
        "group_size",
        F.coalesce(F.col("doc_id") == F.col("keep_id"), F.lit(False)).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )
