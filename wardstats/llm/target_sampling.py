"""Documents drawn so that their words resemble those of a target text collection.

Runs of words are counted in hash buckets, over all documents and over the
target. A bucket's gain says how much likelier the target is to use it; a
document's weight is the mean gain of its runs. Noise drawn from the document's id
turns the highest scores into a random draw in proportion to the weights.

The hash is the CRC-32 of a run's bytes. A text is scanned once and keeps the
running CRC at each word's end; since CRCs are linear over GF(2), that of any run
follows from those at its two ends, the first one shifted by the run's length.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardstats.llm.corpus import keep_table, read_documents, slices, text_or_empty
from wardstats.sources.tables import read_table

#: Longest run of words, hash buckets, and gain per unit of log likelihood.
RUN_WORDS, BUCKETS, SCALE = 2, 10_000, 1000
#: Share of the documents to draw in percent, words they need at least, and the noise's seed.
PERCENT, LEAST_WORDS, SEED = 25, 20, 7

#: Bytes as words see them: A-Z in lower case, other ASCII than letters and digits as a space.
NORMAL = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))
POLYNOMIAL = 0xEDB88320
#: Lengths whose shifts have tables of their own; longer ones are put together from powers of two.
SHORT = 64


def _tables(columns: np.ndarray) -> np.ndarray:
    """A linear map of 32-bit values as a table for each of their four bytes."""
    byte = np.arange(256)
    found = np.zeros((4, 256), np.uint32)
    for bit in range(32):
        found[bit // 8] ^= np.where(byte >> bit % 8 & 1, columns[bit], 0).astype(np.uint32)
    return found


def _apply(tables: np.ndarray, values: np.ndarray) -> np.ndarray:
    return tables[0][values & 255] ^ tables[1][values >> 8 & 255] ^ tables[2][values >> 16 & 255] ^ tables[3][values >> 24]


@lru_cache(maxsize=1)
def _shifts() -> tuple[np.ndarray, list[np.ndarray]]:
    """What so many zero bytes do to a CRC: for each length below SHORT, and for each power of two."""
    byte = np.uint32(1) << np.arange(32, dtype=np.uint32)
    for _ in range(8):
        byte = byte >> np.uint32(1) ^ np.where(byte & 1, np.uint32(POLYNOMIAL), np.uint32(0))
    one = _tables(byte)
    columns, short = np.uint32(1) << np.arange(32, dtype=np.uint32), []
    for _ in range(SHORT):
        short.append(_tables(columns))
        columns = _apply(one, columns)
    powers = [one]
    for _ in range(40):
        powers.append(_tables(_apply(powers[-1], _apply(powers[-1], np.uint32(1) << np.arange(32, dtype=np.uint32)))))
    return np.array(short), powers


def shift_crc(crc: np.ndarray, length: np.ndarray) -> np.ndarray:
    """The share of a beginning's CRC in that of a text that goes on for ``length`` bytes."""
    short, powers = _shifts()
    n = np.minimum(length, SHORT - 1)
    found = short[n, 0, crc & 255] ^ short[n, 1, crc >> 8 & 255] ^ short[n, 2, crc >> 16 & 255] ^ short[n, 3, crc >> 24]
    for i in np.flatnonzero(length >= SHORT).tolist():
        value = crc[i : i + 1]
        for k in range(int(length[i]).bit_length()):
            if int(length[i]) >> k & 1:
                value = _apply(powers[k], value)
        found[i] = value[0]
    return found


def run_hashes(texts: list[bytes], longest: int = RUN_WORDS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """CRC-32 of all runs of 1 to ``longest`` words, the text each belongs to, and each text's words.

    Words are runs of ASCII letters and digits and of all other characters
    beyond ASCII; a run's words are joined by one space and A-Z count as a-z.
    """
    words = [t.translate(NORMAL).split() for t in texts]
    counts = np.fromiter(map(len, words), np.int64, len(words))
    flat = [w for ws in words for w in ws]
    if not flat:
        return np.empty(0, np.uint32), np.empty(0, np.int64), counts
    lengths = np.fromiter(map(len, flat), np.int64, len(flat))
    # The scan goes on over all texts, as runs only need differences.
    ends = np.fromiter(accumulate(flat, lambda crc, word: zlib.crc32(word, zlib.crc32(b" ", crc)), initial=0), np.uint32, len(flat) + 1)
    space = shift_crc(ends[:-1], np.ones(len(flat), np.int64)) ^ np.uint32(zlib.crc32(b" "))
    owner = np.repeat(np.arange(len(texts)), counts)
    hashes, owners = [], []
    span = lengths.copy()
    for more in range(min(longest, len(flat))):
        n = len(flat) - more
        if more:
            span = span[:n] + lengths[more:] + 1
        inside = owner[:n] == owner[more:]
        hashes.append((ends[1 + more :] ^ shift_crc(space[:n], span))[inside])
        owners.append(owner[:n][inside])
    return np.concatenate(hashes), np.concatenate(owners), counts


def count_runs(texts: DataFrame, longest: int = RUN_WORDS, buckets: int = BUCKETS) -> dict[int, int]:
    """Runs of words in each hash bucket over the ``text`` of all rows."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in slices(batches):
            hashes, _, _ = run_hashes(batch.column("text").cast(pa.binary()).to_pylist(), longest)
            total += np.bincount(hashes % buckets, minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int64()), pa.array(total[used], pa.int64())], ["bucket", "n"])

    found = texts.select(text_or_empty().alias("text")).mapInArrow(count, "bucket long, n long")
    return {r.bucket: r.n for r in found.groupBy("bucket").agg(F.sum("n").alias("n")).collect()}


def bucket_gains(corpus: dict[int, int], target: dict[int, int], buckets: int = BUCKETS) -> np.ndarray:
    """By bucket, the scaled log of how much likelier the target uses it; unseen buckets count once."""
    all_corpus, all_target = (float(sum(c.values()) + buckets) for c in (corpus, target))
    ratio = lambda b: float(target.get(b, 0) + 1) * all_corpus / (float(corpus.get(b, 0) + 1) * all_target)
    return np.array([math.floor(SCALE * math.log(ratio(b))) for b in range(buckets)], np.int64)


def score_documents(docs: DataFrame, gains: np.ndarray, longest: int = RUN_WORDS, seed: int = SEED) -> DataFrame:
    """doc_id, n_words, n_features, weight and score of every row."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            hashes, owner, words = run_hashes(batch.column("text").cast(pa.binary()).to_pylist(), longest)
            features = np.bincount(owner, minlength=batch.num_rows)
            order = np.argsort(owner, kind="stable")
            sums = np.append(0, np.cumsum(gains[hashes[order] % len(gains)]))[np.append(0, np.cumsum(features))]
            weight = np.diff(sums) // np.maximum(features, 1)
            noise = [math.floor(-SCALE * math.log(-math.log((h + 0.5) / 4294967296))) for h in batch.column("draw").to_pylist()]
            columns = [batch.column("doc_id"), *(pa.array(c, pa.int64()) for c in (words, features, weight, weight + np.array(noise, np.int64)))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_words", "n_features", "weight", "score"])

    name = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    draw = F.conv(F.substring(F.sha2(name, 256), 1, 8), 16, 10).cast("long")
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_or_empty().alias("text"), draw.alias("draw"))
    return texts.mapInArrow(score, "doc_id long, n_words long, n_features long, weight long, score long")


def draw_like(docs: DataFrame, target: DataFrame, percent: int = PERCENT, least_words: int = LEAST_WORDS, seed: int = SEED) -> DataFrame:
    """Draw ``percent`` of the documents with ``least_words`` or more, in likeness to the texts of ``target``.

    Returns doc_id, n_words, n_features, weight, score and rank for every row;
    rank is 1 for the highest score and NULL if the row is not drawn. Ties go to
    the smaller doc_id, a NULL one last; rows that are equal in both are ranked in
    any order. NULL texts have no words. Other columns are not read.
    """
    gains = bucket_gains(count_runs(docs), count_runs(target))
    scored = keep_table(score_documents(docs, gains, seed=seed), "target-scores")
    # Scores are logs in whole steps, so they take few values however many documents there are.
    able = scored.where(F.col("n_words") >= least_words)
    counts = {r.score: r.n for r in able.groupBy("score").agg(F.count("*").alias("n")).collect()}
    wanted, before, above = percent * sum(counts.values()) // 100, [], 0
    for value in sorted(counts, reverse=True):
        if above >= wanted:
            break
        before.append((value, above))
        above += counts[value]
    least = before[-1][0] if before else None
    reached = (F.col("n_words") >= least_words) & (F.col("score") >= F.lit(least).cast("long"))
    place = F.row_number().over(Window.partitionBy("score").orderBy(F.col("doc_id").asc_nulls_last()))
    ahead = F.broadcast(scored.sparkSession.createDataFrame(before, "score long, above long"))
    rank = F.when(F.col("above") + F.col("place") <= wanted, F.col("above") + F.col("place"))
    columns = scored.columns
    drawn = scored.where(reached).withColumn("place", place).join(ahead, "score").select(*columns, rank.cast("long").alias("rank"))
    rest = scored.where(~F.coalesce(reached, F.lit(False))).select(*columns, F.lit(None).cast("long").alias("rank"))
    return drawn.unionByName(rest)


def documents_like_benchmark(spark: SparkSession, root: str) -> DataFrame:
    """A draw from the documents table in likeness to the benchmark's items."""
    return draw_like(read_documents(spark, root), read_table(spark, root, "benchmark")).drop("n_words")
