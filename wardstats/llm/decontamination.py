"""Passages of benchmark items in documents.

Item-sized windows of the documents are compared with the items by SimHash.
Fingerprints are cut into blocks: two that differ in at most RADIUS bits must
have a block in which they differ by one bit at most, so a join on blocks,
with the items' one-bit neighbours, meets every such pair. What it finds is
verified by the exact weighted similarity of five-word shingles. Windows
without any shingle of an item cannot be similar and are never fingerprinted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardstats.llm.corpus import keep_table, read_documents
from wardstats.sources.tables import read_table

SHINGLE_WORDS = 5
SIMILARITY = 0.8
#: Bits in which fingerprints may differ: blocks * 2 - 1. Windows at the least similarity differ in 10 bits on average, and hardly ever in over 20.
BLOCKS = 11
#: First bit of each block, and the end of the last.
BLOCK_CUTS = [64 * i // BLOCKS for i in range(BLOCKS + 1)]
RADIUS = 2 * BLOCKS - 1
#: Shingles of the benchmark that are broadcast at most (about 30 bytes each); more are joined by a shuffle.
BROADCAST_SHINGLES = 2_000_000
#: Documents with such a shingle that are broadcast at most, with their places (about 100 bytes each).
BROADCAST_DOCUMENTS = 200_000


def shingles(text: Column) -> Column:
    """Hashes of all runs of five words, in order; none for a shorter or NULL text."""
    words = F.array_remove(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), "")
    runs = lambda w: F.transform(F.sequence(F.lit(0), F.size(w) - SHINGLE_WORDS), lambda i: F.xxhash64(*(F.get(w, i + k) for k in range(SHINGLE_WORDS))))
    # The one-element array keeps the words from being split anew for each run.
    return F.flatten(F.transform(F.array(words), lambda w: F.when(F.size(w) >= SHINGLE_WORDS, runs(w)).otherwise(F.array().cast("array<bigint>"))))


def simhash(hashes: str) -> Column:
    """64 bits, each as in most of the hashes in a column."""
    ones = f"aggregate({hashes}, 0, (n, h) -> n + int(shiftright(h, b) & 1L))"
    return F.expr(f"aggregate(sequence(0, 63), 0L, (s, b) -> if(2 * {ones} > size({hashes}), s | shiftleft(1L, b), s))")


def weighted_similarity(a: str, b: str) -> Column:
    """Shared over total weight of two shingle lists; a shingle weighs as often as it occurs."""
    count = lambda of: f"size(filter({of}, y -> y = g))"
    total = lambda f: f"aggregate(array_union({a}, {b}), 0, (n, g) -> n + {f}({count(a)}, {count(b)}))"
    return F.expr(f"{total('least')} / {total('greatest')}")


def block_keys(fingerprint: str, neighbours: bool) -> Column:
    """The fingerprint's blocks, each with its number; with one-bit neighbours if asked for."""
    keys = []
    for i, (low, high) in enumerate(zip(BLOCK_CUTS, BLOCK_CUTS[1:])):
        block = f"(shiftrightunsigned({fingerprint}, {low}) & {(1 << high - low) - 1}L)"
        flips = [0, *(1 << b for b in range(high - low))] if neighbours else [0]
        keys += [f"({block} ^ {f}L) * {BLOCKS} + {i}" for f in flips]
    return F.expr(f"array({', '.join(keys)})")


def find_leaks(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id") -> DataFrame:
    """Documents that hold a passage like a benchmark item: key, item_id, similarity, first_word.

    A row per document and item with a window of at least SIMILARITY; documents
    without one do not appear. Items of fewer than five words and NULL or short
    texts match nothing. ``key`` names the column that tells documents apart.
    """
    items = benchmark.select("item_id", shingles(F.col("text")).alias("hashes")).where(F.size("hashes") > 0)
    items = items.select("item_id", F.size("hashes").alias("size"), F.col("hashes").alias("item"), simhash("hashes").alias("item_bits"))
    known = items.select("size", F.posexplode("item").alias("item_at", "hash")).distinct()
    if known.count() <= BROADCAST_SHINGLES:
        known = F.broadcast(known)

    rows = docs.select(key, "text")
    met = rows.select(key, F.posexplode(shingles(F.col("text"))).alias("at", "hash")).join(known, "hash")
    places = met.select(key, "size", F.greatest(F.lit(0), F.col("at") - F.col("item_at")).alias("start")).distinct()
    places = keep_table(places.groupBy(key).agg(F.collect_list(F.struct("size", "start")).alias("places")), "benchmark-places")
    if places.count() <= BROADCAST_DOCUMENTS:
        places = F.broadcast(places)
    hashed = rows.join(places, key).select(key, "places", shingles(F.col("text")).alias("hashes"))
    # A window that would go over the end is moved back to it.
    cut = "transform(places, p -> named_struct('size', p.size, 'first_word', greatest(0, least(p.start, size(hashes) - p.size))))"
    windows = hashed.select(key, "hashes", F.expr(f"inline(array_distinct({cut}))")).select(key, "size", "first_word", F.slice("hashes", F.col("first_word") + 1, F.col("size")).alias("hashes"))
    printed = windows.withColumn("bits", simhash("hashes"))

    probes = printed.withColumn("block", F.explode(block_keys("bits", neighbours=False)))
    index = items.withColumn("block", F.explode(block_keys("item_bits", neighbours=True)))
    close = probes.join(index, ["size", "block"]).where(F.bit_count(F.col("bits").bitwiseXOR(F.col("item_bits"))) <= RADIUS)
    pairs = close.groupBy(key, "item_id", "first_word").agg(F.first("hashes").alias("hashes"), F.first("item").alias("item"))
    scored = pairs.withColumn("similarity", weighted_similarity("hashes", "item")).where(F.col("similarity") >= SIMILARITY)
    best = F.max(F.struct("similarity", (-F.col("first_word")).alias("place"))).alias("best")
    return scored.groupBy(key, "item_id").agg(best).select(key, "item_id", "best.similarity", (-F.col("best.place")).alias("first_word"))


def drop_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents without a benchmark passage, as they are. Equal texts are judged alike."""
    leaked = find_leaks(docs.select(F.md5("text").alias("_text"), "text"), benchmark, "_text").select("_text").distinct()
    return docs.withColumn("_text", F.md5("text")).join(leaked, "_text", "left_anti").select(docs.columns)


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark passages in the documents table."""
    return find_leaks(read_documents(spark, root), read_table(spark, root, "benchmark"))
