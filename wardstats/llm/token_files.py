"""Token ids in compact files.

Ids are replaced by their frequency rank, so frequent tokens take one byte.
A document's ranks are stored in two parts: control bytes, each with the byte
lengths of four ranks, and the bytes themselves without gaps. Parquet holds the
rows, in ascending order of doc_id, so Spark splits, prunes and commits them.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardstats.llm.corpus import ensure_checkpoint_dir, keep_table, read_documents, slices, text_or_empty, tokenizer_path
from wardstats.llm.encoding import ENCODED_ROWS, append_id, text_encoder
from wardstats.session import scratch_path

#: Byte lengths of the four ranks that a control byte describes.
LENGTHS = (np.arange(256)[:, None] >> np.array([0, 2, 4, 6]) & 3).astype(np.uint8) + 1
#: What to keep of four bytes read at a rank of each length.
MASKS = np.array([0, 0xFF, 0xFFFF, 0xFFFFFF, 0xFFFFFFFF], np.uint32)


def byte_lengths(ranks: np.ndarray) -> np.ndarray:
    """The bytes that each rank takes."""
    return 1 + (ranks > 0xFF).astype(np.uint8) + (ranks > 0xFFFF) + (ranks > 0xFFFFFF)


def _code_places(counts: np.ndarray) -> np.ndarray:
    """Where the codes of all ranks stand if each text's begin with a control byte of their own."""
    unused = -counts % 4
    return np.arange(counts.sum()) + np.repeat(np.cumsum(unused) - unused, counts)


def pack_ranks(ranks: np.ndarray, counts: np.ndarray | None = None) -> tuple[bytes, bytes]:
    """Control bytes and data bytes of unsigned 32-bit ranks: one text's, or those of texts with ``counts`` ranks."""
    ranks, counts = ranks.astype("<u4"), np.array([len(ranks)]) if counts is None else counts
    lengths = byte_lengths(ranks)
    codes = np.zeros(int((counts + -counts % 4).sum()), np.uint8)
    codes[_code_places(counts)] = lengths - 1
    control = codes[0::4] | codes[1::4] << 2 | codes[2::4] << 4 | codes[3::4] << 6
    data = ranks.view(np.uint8).reshape(-1, 4)[np.arange(4) < lengths[:, None]]
    return control.tobytes(), data.tobytes()


def unpack_ranks(control: bytes, data: bytes, counts: int | np.ndarray) -> np.ndarray:
    """The ranks that pack_ranks stored, of one text or of several."""
    lengths = LENGTHS[np.frombuffer(control, np.uint8)].reshape(-1)[_code_places(np.atleast_1d(counts))]
    at = np.cumsum(lengths, dtype=np.int64) - lengths
    words = np.ndarray((len(data),), "<u4", data + bytes(4), strides=(1,))
    return words[at] & MASKS[lengths]


def _joined(column: pa.Array) -> bytes:
    return b"".join(column.to_pylist())


def _cut(data: bytes, sizes: np.ndarray) -> pa.Array:
    """A binary column with the data's pieces of the given sizes."""
    ends = np.append(0, np.cumsum(sizes)).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(sizes), [None, pa.py_buffer(ends), pa.py_buffer(data)])


def encode_documents(docs: DataFrame, tokenizer_file: str, end_id: int) -> DataFrame:
    """doc_id and the text's ids as little-endian unsigned 32-bit integers."""

    def encode(batches):
        for batch in slices(batches, ENCODED_ROWS):
            ids, counts = append_id(*text_encoder(tokenizer_file, keeps_space=True).encode(batch.column("text")), end_id)
            ends = np.cumsum(counts)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([ids[e - n : e].astype("<u4").tobytes() for e, n in zip(ends, counts)], pa.binary())], ["doc_id", "ids"]
            )

    return docs.select("doc_id", text_or_empty().alias("text")).mapInArrow(encode, "doc_id long, ids binary")


def tokens_by_frequency(encoded: DataFrame) -> np.ndarray:
    """All ids that occur, most frequent first: as many as the vocabulary has at most."""

    def count(batches):
        total = np.zeros(0, np.int64)
        for batch in slices(batches):
            new = np.bincount(np.frombuffer(b"".join(batch.column("ids").to_pylist()), "<u4"))
            total = np.pad(total, (0, max(0, len(new) - len(total))))
            total[: len(new)] += new
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(found, pa.int64()), pa.array(total[found], pa.int64())], ["id", "n"])

    counts = encoded.select("ids").mapInArrow(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n"))
    rows = counts.toArrow().sort_by([("n", "descending"), ("id", "ascending")])
    return rows.column("id").to_numpy().astype(np.uint32)


def _bounds(encoded: DataFrame, parts: int) -> np.ndarray:
    """doc_ids that cut the documents into parts of about the same number of rows.

    They are found from this one column. To let Spark find them for rows that
    are still to be packed would pack all documents twice.
    """
    found = encoded.approxQuantile("doc_id", [i / parts for i in range(1, parts)], 0.1 / parts) if parts > 1 else []
    return np.unique(np.array([min(int(x), 2**63 - 1) for x in found], np.int64))


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str, end_id: int = 0) -> None:
    """Encode every text, append ``end_id``, and write the ids under ``path``.

    Writes two tables: ``tokens`` has a row per document, with its part of the
    order, its first position there, its number of ids, and their ranks;
    ``ranks`` has the id of each rank. A NULL text is empty, so it has the end
    id alone. Rows with a NULL doc_id come first; rows with one doc_id stand
    together, in the order of their ids. Nothing may exist at ``path`` before.
    """
    spark = docs.sparkSession
    encoded = keep_table(encode_documents(docs, tokenizer_file, end_id), "encoded")
    by_rank = tokens_by_frequency(encoded)
    spark.createDataFrame(pa.table({"rank": np.arange(len(by_rank)), "id": by_rank.astype(np.int64)})).coalesce(1).write.parquet(f"{path}/ranks")
    rank_of = np.zeros(int(by_rank.max(initial=0)) + 1, np.uint32)
    rank_of[by_rank] = np.arange(len(by_rank))
    ranks = spark.sparkContext.broadcast(rank_of)

    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    bounds = _bounds(encoded, parts)

    def pack(batches):
        for batch in slices(batches):
            counts = pc.binary_length(batch.column("ids")).to_numpy().astype(np.int64) // 4
            found = ranks.value[np.frombuffer(_joined(batch.column("ids")), "<u4")]
            control, data = pack_ranks(found, counts)
            sizes = np.diff(np.append(0, np.cumsum(byte_lengths(found), dtype=np.int64))[np.append(0, np.cumsum(counts))])
            # Rows without an id come first.
            ids = pc.fill_null(batch.column("doc_id"), -(2**63)).to_numpy()
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.searchsorted(bounds, ids), pa.int32()), batch.column("doc_id"), pa.array(counts), _cut(control, -(-counts // 4)), _cut(data, sizes)],
                ["target", "doc_id", "n_tokens", "control", "data"],
            )

    def place(batches):
        part, start = TaskContext.get().partitionId(), 0
        for batch in batches:
            counts = batch.column("n_tokens").to_numpy()
            ends = start + np.cumsum(counts)
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(counts), part)), pa.array(ends - counts), *batch.columns], ["part", "part_start", *batch.schema.names])
            start = int(ends[-1]) if len(ends) else start

    row = "doc_id long, n_tokens long, control binary, data binary"
    dealt = encoded.mapInArrow(pack, f"target int, {row}").repartitionById(parts, "target").drop("target")
    ordered = dealt.sortWithinPartitions("doc_id", "n_tokens", "data")
    ordered.mapInArrow(place, f"part long, part_start long, {row}").write.parquet(f"{path}/tokens")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """doc_id, start, n_tokens and ids of every document under ``path``.

    start counts the ids of all documents before it. ids are little-endian
    unsigned 32-bit integers.
    """
    by_rank = spark.read.parquet(f"{path}/ranks").toArrow().sort_by("rank").column("id").to_numpy().astype("<u4")
    ids_of = spark.sparkContext.broadcast(by_rank)
    tokens = spark.read.parquet(f"{path}/tokens")
    sizes = tokens.groupBy("part").agg(F.sum("n_tokens").alias("size"))
    # One row per file part, so the running sum in one task stays small.
    before = F.sum("size").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    offsets = sizes.select("part", F.coalesce(before, F.lit(0)).alias("offset"))

    def unpack(batches):
        for batch in slices(batches):
            counts = batch.column("n_tokens").to_numpy()
            ids = ids_of.value[unpack_ranks(_joined(batch.column("control")), _joined(batch.column("data")), counts)]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("doc_id", "start", "n_tokens")), _cut(ids.tobytes(), 4 * counts)], ["doc_id", "start", "n_tokens", "ids"])

    placed = tokens.join(offsets, "part").select("doc_id", (F.col("part_start") + F.col("offset")).alias("start"), "n_tokens", "control", "data")
    return placed.mapInArrow(unpack, "doc_id long, start long, n_tokens long, ids binary")


def document_token_files(spark: SparkSession, root: str) -> DataFrame:
    """Write the documents table as token files; report what they read back as."""
    ensure_checkpoint_dir(spark)
    path = scratch_path(spark, "token-files")
    write_token_files(read_documents(spark, root), path, tokenizer_path("byte_bpe_50k.json"))
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
