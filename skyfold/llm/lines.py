"""Repeated lines (licences, menus, footers), in DataFrame operations only."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyfold.llm.text import stored

_SPACE = " \t\n\r\x0b\f"
_SHARDS = 64


def split_lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def line_hashes(docs: DataFrame, min_chars: int = 20) -> DataFrame:
    """``doc_id``, ``line`` number and the 128-bit hash (``h1``, ``h2``) of each line's key.

    A key is the line without white space at its ends, A-Z in lower case. Keys of fewer than
    ``min_chars`` code points are left out.
    """
    key = F.translate(F.btrim("line_text", F.lit(_SPACE)), string.ascii_uppercase, string.ascii_lowercase)
    return (
        docs.where("doc_id is not null")
        .select("doc_id", F.posexplode(split_lines(F.col("text"))).alias("line", "line_text"))
        .select("doc_id", "line", key.alias("key"))
        .where(F.length("key") >= min_chars)
        .select("doc_id", "line", F.xxhash64("key").alias("h1"), F.xxhash64(F.lit(1), "key").alias("h2"))
    )


def repeated_keys(hashes: DataFrame, min_docs: int = 3) -> DataFrame:
    """Keys found in at least ``min_docs`` documents: ``h1``, ``h2`` and ``keeper``, the largest id.

    The hashes are range-partitioned and streamed in order of key, document and line. A key's rows
    are divided into shards by document, so that a very common line spreads over many tasks; each
    shard passes on its first ``min_docs`` documents only, and those few rows decide.
    """
    sharded = hashes.withColumn("shard", F.pmod(F.xxhash64("doc_id"), F.lit(_SHARDS)))
    stream = Window.partitionBy("h1", "h2", "shard").orderBy(F.desc("doc_id"), "line")
    firsts = (
        sharded.repartitionByRange("h1", "shard")
        .withColumn("new_doc", F.coalesce(F.lag("doc_id").over(stream) != F.col("doc_id"), F.lit(True)))
        .withColumn("nth_doc", F.sum(F.col("new_doc").cast("int")).over(stream))
        .where(F.col("new_doc") & (F.col("nth_doc") <= min_docs))
    )
    docs = firsts.groupBy("h1", "h2").agg(F.count(F.lit(1)).alias("docs"), F.max("doc_id").alias("keeper"))
    return docs.where(F.col("docs") >= min_docs).drop("docs")


def drop_bitmaps(docs: DataFrame, min_chars: int = 20, min_docs: int = 3) -> DataFrame:
    """``doc_id`` and ``dropped`` for each document that loses lines.

    ``dropped`` is a compressed bitmap: a map from word number to 64 bits, one bit a line, words
    without a set bit left out. Lines whose key is in ``min_docs`` documents or more are dropped
    everywhere except in the largest ``doc_id`` that holds the key.
    """
    hashes = stored(line_hashes(docs, min_chars), "line-hashes")
    # Stored, so that the join reads two plain tables and Spark can split the rows of a very common line.
    repeated = stored(repeated_keys(hashes, min_docs), "repeated-lines")
    bit = F.expr("shiftleft(1L, cast(line % 64 as int))")
    return (
        hashes.join(repeated, ["h1", "h2"])
        .where("doc_id <> keeper")
        .groupBy("doc_id", F.expr("cast(line div 64 as int)").alias("word"))
        .agg(F.bit_or(bit).alias("bits"))
        .groupBy("doc_id")
        .agg(F.map_from_entries(F.collect_list(F.struct("word", "bits"))).alias("dropped"))
    )


def is_kept(dropped: Column, line: Column) -> Column:
    """Whether the bitmap ``dropped`` (null: nothing is dropped) leaves this line in."""
    word = F.element_at(dropped, F.floor(line / 64).cast("int"))
    return F.coalesce(F.getbit(word, (line % 64).cast("int")) == 0, F.lit(True))


def without_repeated_lines(docs: DataFrame, min_chars: int = 20, min_docs: int = 3) -> DataFrame:
    """``doc_id``, ``n_lines``, ``n_dropped`` and ``kept_text`` of each document.

    A null or empty text is one empty line. A row without ``doc_id`` keeps all its lines and counts
    in no key's documents; rows that repeat an id are one document. Other columns are ignored.
    """
    bitmaps = drop_bitmaps(docs, min_chars, min_docs)
    lines = docs.select("doc_id", split_lines(F.col("text")).alias("lines"))
    kept = F.filter("lines", lambda text, i: is_kept(F.col("dropped"), i))
    return (
        lines.join(bitmaps, "doc_id", "left")
        .withColumn("kept", F.when(F.col("dropped").isNull(), F.col("lines")).otherwise(kept))
        .select(
            "doc_id",
            F.size("lines").cast("long").alias("n_lines"),
            (F.size("lines") - F.size("kept")).cast("long").alias("n_dropped"),
            F.array_join("kept", "\n").alias("kept_text"),
        )
    )
