"""Packing token streams into training windows with a controlled mixture.

Every source is a queue of tokens. In each round every queue earns credit by
its share of the mixture and serves as many whole quanta as its credit covers;
the rest is a deficit that it carries on. A round serves one window's worth of
tokens, so every window holds the target proportions to within a quantum for
each queue. When a queue runs dry, the others take over its share.

What a queue has served after a number of rounds is a formula, so each task
places its own documents: the carry from window to window and from partition
to partition needs no pass over the data.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardstats.llm.corpus import keep_table, read_documents, slices, text_or_empty, tokenizer_path
from wardstats.llm.encoding import ENCODED_ROWS, append_id, text_encoder

WINDOW_TOKENS = 4096
#: Tokens that a queue serves at once: a document's pieces are about this long.
QUANTUM = 256
#: Sources without a given weight that have a queue of their own, by size; all others share one more queue.
OWN_QUEUES = 255
SHARED = -1
#: Tokens of the shared queue that are put in order together, about.
ORDERED_TOKENS = 4_000_000


class RoundRobin:
    """Deficit round-robin over queues of known sizes and weights.

    The served amounts follow from the credit per round, which changes only
    when a queue runs dry.
    """

    def __init__(self, sizes: list[int], weights: list[float], window: int = WINDOW_TOKENS, quantum: int = QUANTUM):
        self.sizes, self.window, self.quantum = np.array(sizes, np.int64), window, quantum
        left, weight, at = self.sizes.astype(float), np.array(weights, float), 0.0
        starts, credits, rates = [0.0], [np.zeros(len(left))], []
        while (left > 0).any():
            rate = np.where(left > 0, weight, 0)
            rate *= window / rate.sum()
            last = np.divide(left, rate, out=np.full(len(left), np.inf), where=rate > 0)
            took = last.min()
            left = np.where(last <= took * (1 + 1e-12), 0, left - rate * took)
            at += took
            rates.append(rate)
            starts.append(at)
            credits.append(self.sizes - left)
        self.starts, self.credits, self.rates = np.array(starts), np.array(credits), np.array([*rates, np.zeros(len(left))])
        self.rounds = int(np.ceil(at)) + 1

    def served(self, rounds: np.ndarray) -> np.ndarray:
        """Tokens that each queue (column) has served before each round (row)."""
        phase = np.searchsorted(self.starts, rounds, "right") - 1
        credit = self.credits[phase] + self.rates[phase] * (rounds - self.starts[phase])[:, None]
        whole = np.floor(credit / self.quantum + 1e-9).astype(np.int64) * self.quantum
        return np.where((credit >= self.sizes - 1e-3) | (rounds >= self.rounds)[:, None], self.sizes, np.minimum(whole, self.sizes))

    def place(self, queue: int, positions: np.ndarray) -> np.ndarray:
        """Where tokens at ``positions`` of a queue stand in the packed stream."""
        low, high = np.zeros(len(positions), np.int64), np.full(len(positions), self.rounds)
        while (high - low > 1).any():  # the last round before which the token is not yet served
            middle = (low + high) // 2
            later = self.served(middle)[:, queue] <= positions
            low, high = np.where(later, middle, low), np.where(later, high, middle)
        now, then = self.served(low), self.served(low + 1)
        return now.sum(1) + (then - now)[:, :queue].sum(1) + positions - now[:, queue]


def encode_queues(docs: DataFrame, tokenizer_file: str, end_id: int) -> DataFrame:
    """Ids of every document, with its position among its source's in this part."""

    def encode(batches):
        part, filled = TaskContext.get().partitionId(), {}
        for batch in slices(batches, ENCODED_ROWS):
            ids, counts = append_id(*text_encoder(tokenizer_file, keeps_space=False).encode(batch.column("text")), end_id)
            ends, starts = np.cumsum(counts), []
            for source, n in zip(batch.column("source").to_pylist(), counts.tolist()):
                starts.append(filled.get(source, 0))
                filled[source] = starts[-1] + n
            texts = [ids[e - n : e].astype("<u4").tobytes() for e, n in zip(ends, counts)]
            yield pa.RecordBatch.from_arrays(
                [pa.array([part] * len(starts), pa.int64()), batch.column("source"), pa.array(starts, pa.int64()), batch.column("doc_id"), pa.array(counts), pa.array(texts, pa.binary())],
                ["part", "source", "part_start", "doc_id", "doc_tokens", "ids"],
            )

    texts = docs.select("doc_id", F.coalesce("source", F.lit("")).alias("source"), text_or_empty().alias("text"))
    return texts.mapInArrow(encode, "part long, source string, part_start long, doc_id long, doc_tokens long, ids binary")


def mix_sources(docs: DataFrame, tokens: int) -> DataFrame:
    """Positions in the shared queue, with every source spread evenly over it.

    Documents stand in order of their relative position in their source, so any
    stretch of the queue has each source at its share. A source's hash moves
    its documents by a part of their length: else all sources of one document
    would fall on one place.
    """
    moved = F.pmod(F.xxhash64("source"), F.lit(1 << 20)) / (1 << 20)
    placed = docs.withColumn("at", (F.col("position") + moved * F.col("doc_tokens")) / F.col("source_size"))
    placed = placed.withColumn("stretch", F.floor(F.col("at") * (1 + tokens // ORDERED_TOKENS)))
    sizes = placed.groupBy("stretch").agg(F.sum("doc_tokens").alias("size"))
    starts = sizes.select("stretch", (F.sum("size").over(Window.orderBy("stretch")) - F.col("size")).alias("stretch_start"))
    before = F.sum("doc_tokens").over(Window.partitionBy("stretch").orderBy("at", "source", "position").rowsBetween(Window.unboundedPreceding, 0)) - F.col("doc_tokens")
    return placed.withColumn("before", before).join(F.broadcast(starts), "stretch").withColumn("position", F.col("stretch_start") + F.col("before")).select(docs.columns)


def pack_documents(docs: DataFrame, tokenizer_file: str, end_id: int, weights: dict[str, float] | None = None, window: int = WINDOW_TOKENS, quantum: int = QUANTUM) -> DataFrame:
    """Pack every document's ids, ``end_id`` after each, into windows.

    ``weights`` has the target token share of sources; without it each source
    gets its share of the corpus, so all run dry together. Sources that it
    does not name get their share of the corpus too; the smaller ones of them
    share a queue in which they are mixed evenly. Returns a row per piece:
    doc_id, start (in the document), length, ids (little-endian unsigned 32-bit
    integers), doc_tokens, sequence_id and offset (in the window). Every window
    but the last is full. A NULL text has the end id alone; a NULL source is a
    source; rows with a NULL or repeated doc_id are packed like any other.
    """
    spark = docs.sparkSession
    encoded = keep_table(encode_queues(docs, tokenizer_file, end_id), "queues")
    sizes = encoded.groupBy("part", "source").agg(F.sum("doc_tokens").alias("size"))
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    given = spark.createDataFrame([(s,) for s in weights or {}], "source string")
    largest = sources.join(F.broadcast(given), "source", "left_anti").orderBy(F.desc("source_size"), "source").limit(OWN_QUEUES)
    names = dict(enumerate(r.source for r in largest.union(sources.join(F.broadcast(given), "source", "left_semi")).collect()))
    own = spark.createDataFrame([(s, i) for i, s in names.items()], "source string, queue int")
    queued = sources.join(F.broadcast(own), "source", "left").fillna(SHARED, "queue")
    before = F.sum("size").over(Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    offsets = sizes.withColumn("source_start", F.coalesce(before, F.lit(0))).join(queued, "source").drop("size")

    totals = {r.queue: r.size for r in queued.groupBy("queue").agg(F.sum("source_size").alias("size")).collect()}
    queues = sorted(totals)
    corpus = sum(totals.values())
    shares = [(weights or {}).get(names.get(q), totals[q] / corpus) for q in queues]
    turns = RoundRobin([totals[q] for q in queues], shares, window, quantum)
    index = {q: i for i, q in enumerate(queues)}

    def cut(batches):
        for batch in slices(batches):
            rows = {c: batch.column(c).to_numpy(zero_copy_only=False) for c in ("queue", "position", "doc_tokens")}
            of, starts, ends, places = [], [], [], []
            for queue in np.unique(rows["queue"]):
                own = np.flatnonzero(rows["queue"] == queue)
                first, last = rows["position"][own], rows["position"][own] + rows["doc_tokens"][own]
                quanta = (last - 1) // quantum - first // quantum + 1
                doc = np.repeat(np.arange(len(own)), quanta)
                nth = np.arange(len(doc)) - np.repeat(np.cumsum(quanta) - quanta, quanta)
                start = np.maximum(first[doc], (first[doc] // quantum + nth) * quantum)
                end = np.minimum(last[doc], (first[doc] // quantum + nth + 1) * quantum)
                place = turns.place(index[queue], start)
                over = place % window + end - start > window  # goes on in the next window
                middle = start + window - place % window
                for pick, a, b, at in ((slice(None), start, np.where(over, middle, end), place), (over, middle, end, place + middle - start)):
                    of.append(own[doc[pick]])
                    starts.append((a - first[doc])[pick])
                    ends.append((b - first[doc])[pick])
                    places.append(at[pick])
            of, starts, ends, places = map(np.concatenate, (of, starts, ends, places))
            order = np.lexsort((starts, of))
            of, starts, ends, places = of[order], starts[order], ends[order], places[order]
            # Pieces that follow each other in one document and window are one piece.
            joined = np.zeros(len(of), bool)
            joined[1:] = (of[1:] == of[:-1]) & (places[1:] == places[:-1] + ends[:-1] - starts[:-1]) & (places[1:] // window == places[:-1] // window)
            begin = np.flatnonzero(~joined)
            of, starts, places, ends = of[begin], starts[begin], places[begin], ends[np.append(begin[1:], len(of)) - 1]
            texts = batch.column("ids").to_pylist()
            pieces = [texts[d][4 * a : 4 * b] for d, a, b in zip(of.tolist(), starts.tolist(), ends.tolist())]
            docs_of = pa.array(of)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(docs_of), pa.array(starts), pa.array(ends - starts), pa.array(pieces, pa.binary()), batch.column("doc_tokens").take(docs_of), pa.array(places // window), pa.array(places % window)],
                ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"],
            )

    placed = encoded.join(offsets, ["part", "source"]).withColumn("position", F.col("source_start") + F.col("part_start"))
    if SHARED in totals:
        placed = placed.where(F.col("queue") != SHARED).union(mix_sources(placed.where(F.col("queue") == SHARED), totals[SHARED]))
    return placed.select("queue", "position", "doc_id", "doc_tokens", "ids").mapInArrow(cut, "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long")


def build_windows(pieces: DataFrame) -> DataFrame:
    """The packed windows: sequence_id and its ids, in the pieces' form."""
    ordered = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    joined = F.expr("aggregate(pieces, X'', (ids, piece) -> concat(ids, piece.ids))")
    return pieces.groupBy("sequence_id").agg(ordered.alias("pieces")).select("sequence_id", joined.alias("ids"))


def document_windows(spark: SparkSession, root: str) -> DataFrame:
    """Pack the documents table; every piece with a checksum of its ids."""
    pieces = pack_documents(read_documents(spark, root), tokenizer_path("word_bpe_49k.json"), end_id=2)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
