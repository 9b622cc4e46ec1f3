"""Near-duplicate documents by SimHash fingerprints and multi-index hashing."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyfold.llm.text import bounded_batches, stored
from skyfold.operators.components import connected_components

_STEP = 1 << 16


def fingerprint(text: str | None, words: int = 3) -> int:
    """The 64-bit SimHash of a text's word shingles; 0 if it has no words.

    Words are split at ASCII white space, A-Z in lower case. A text of fewer than ``words`` words
    is one shingle. A bit is set if more than half of the shingle hashes have it set.
    """
    tokens = (text or "").encode().lower().split()
    if not tokens:
        return 0
    joined = memoryview(b" ".join(tokens))
    sizes = np.fromiter(map(len, tokens), np.int64, len(tokens))
    ends = np.cumsum(sizes + 1) - 1
    starts = (ends - sizes)[: max(1, len(tokens) - words + 1)]
    ends = ends[-len(starts) :]
    ones, digest = np.zeros(64, np.int64), xxhash.xxh64_intdigest
    for i in range(0, len(starts), _STEP):
        s, e = starts[i : i + _STEP].tolist(), ends[i : i + _STEP].tolist()
        hashes = np.array([digest(joined[x:y], 42) for x, y in zip(s, e, strict=True)], np.uint64)
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return sum(1 << int(i) for i in np.flatnonzero(2 * ones > len(starts)))


def fingerprints(docs: DataFrame, words: int = 3) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (the 64 bits as a signed long) of every document."""
    bounded_batches(docs.sparkSession)

    def prints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(t.as_py(), words) for t in batch.column("text")], np.uint64)
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "fingerprint": found.view(np.int64)})

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(prints, f"doc_id {kind}, fingerprint long")


def _balls(bits: int, segments: int) -> list[tuple[int, int, int]]:
    """First bit, width and search radius of each segment that has to be searched.

    Of two fingerprints that differ in ``bits`` = ``segments`` * q + a bits or fewer, one of the first
    a + 1 segments differs in q bits at most, or one of the others in q - 1 at most.
    """
    q, a = divmod(bits, segments)
    edges = [64 * i // segments for i in range(segments + 1)]
    radii = [q if i <= a else q - 1 for i in range(segments)]
    return [(low, high - low, r) for low, high, r in zip(edges, edges[1:], radii, strict=False) if r >= 0]


def links(prints: DataFrame, segments: int = 2, crowd: int = 64) -> DataFrame:
    """Links ``a``, ``b`` that connect all of the distinct fingerprints that differ in at most two bits.

    Each segment has a table from its value to the fingerprints that hold it. A fingerprint looks up the
    values in the small Hamming ball around its own segment, and its complete distance to each match is
    verified. Of two values one bit apart only the one without the bit looks up the other.

    A value held by more than ``crowd`` fingerprints, as in large groups of near copies, would give a
    match for nearly every pair. All who look up such a value are linked by :func:`_crowded_links` instead.
    So a fingerprint meets at most ``crowd`` others in each lookup, and no link is lost.
    """
    tables, lookups = [], []
    for i, (low, width, radius) in enumerate(_balls(2, segments)):
        if radius > 1:
            raise ValueError("two bits need two segments or more")
        value = F.expr(f"shiftrightunsigned(fingerprint, {low}) & {(1 << width) - 1}L")
        near = f"transform(filter(sequence(0, {width - 1}), bit -> getbit(value, bit) = 0), bit -> value | shiftleft(1L, bit))"
        held = prints.select("fingerprint", F.lit(i).alias("segment"), value.alias("value"))
        tables.append(held)
        lookups.append(held.withColumn("value", F.explode(F.expr(f"concat(array(value), {near})"))) if radius else held)
    table, lookup = reduce(DataFrame.union, tables), reduce(DataFrame.union, lookups)
    key = ["segment", "value"]
    crowded = stored(table.groupBy(*key).count().where(F.col("count") > crowd).select(*key), "crowded-segments")
    few = table.join(crowded, key, "left_anti").groupBy(*key).agg(F.collect_list("fingerprint").alias("held"))
    # Stored, so that Spark can split a value that very many fingerprints look up.
    matches = lookup.join(stored(few, "segment-tables"), key).select(F.col("fingerprint").alias("a"), F.explode("held").alias("b"))
    found = matches.where("a <> b and bit_count(a ^ b) <= 2").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
    rest = lookup.join(crowded, key, "left_semi").select("fingerprint").distinct()
    return found.union(_crowded_links(rest)).distinct()


def _crowded_links(prints: DataFrame) -> DataFrame:
    """Links that connect all fingerprints within two bits, in linear work however close they lie.

    Each is filed under itself and under every value one bit away, so two of them meet at a value
    halfway. At most 65 meet at one value, all within two bits, and each is linked to the smallest.
    """
    flipped = F.explode(F.expr("concat(array(0L), transform(sequence(0, 63), bit -> shiftleft(1L, bit)))"))
    filed = prints.select("fingerprint", flipped.alias("flipped")).select(F.expr("fingerprint ^ flipped").alias("entry"), "flipped")
    entries = filed.groupBy("entry").agg(F.bit_or("flipped").alias("flipped"), F.bool_or(F.col("flipped") == 0).alias("own"))
    members = F.expr("""concat(if(own, array(entry), array()),
        transform(filter(sequence(0, 63), bit -> getbit(flipped, bit) = 1), bit -> entry ^ shiftleft(1L, bit)))""")
    met = entries.where(F.bit_count("flipped") + F.col("own").cast("int") > 1).select(members.alias("found"))
    return met.select(F.array_min("found").alias("a"), F.explode("found").alias("b")).where("a <> b")


def near_duplicates(docs: DataFrame, words: int = 3) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id`` of every document.

    Documents whose fingerprints differ in two bits or fewer are linked; ``component_id`` is the
    smallest ``doc_id`` reachable over links. Copies share a fingerprint and are searched once.
    Null and empty texts have fingerprint zero, linked like any other. A row without ``doc_id`` is
    linked too but can't name a component. Other columns of ``docs`` are ignored.
    """
    prints = stored(fingerprints(docs, words), "fingerprints")
    nodes = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    groups = connected_components(links(nodes))
    rooted = nodes.join(groups, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component"))
    named = rooted.groupBy("component").agg(F.min("first_id").alias("component_id"))
    # Stored, so that the join below reads two plain tables and Spark can split a common fingerprint.
    named = stored(rooted.join(named, "component").select("fingerprint", "component_id"), "fingerprint-groups")
    return prints.join(named, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
