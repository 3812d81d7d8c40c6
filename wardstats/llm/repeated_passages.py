"""Removal of passages that an earlier document holds too, by sorting suffixes.

A byte goes if it lies in a string of ``length`` bytes that also starts in a
document with a smaller doc_id. Such strings are equal beginnings of suffixes,
so they meet when suffixes are sorted, and ``length`` bytes are deep enough.

The suffix array is built one bucket at a time. A cover of sample places is
chosen by content: of the short strings that begin in a suffix's first
``length`` bytes, the one with the least hash is its sample. Equal beginnings
have their sample at the same distance, which a difference cover by position
only grants for some places, and neighbouring suffixes mostly share a sample, so
that they travel to its bucket as one piece of text. A bucket ranks its samples
first: once by the bytes that follow them and once by the bytes before. Two
suffixes, however long their tie, are then compared by the ranks of their
samples alone, and a bucket needs no text but its own pieces.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardstats.llm.corpus import read_documents, slices, text_or_empty

LENGTH = 50
#: Bytes of the strings that samples are chosen by.
SAMPLE = 12
#: Text that a task cuts into pieces at once, and text whose suffixes share a bucket.
SLICE_BYTES, BUCKET_BYTES = 3 << 20, 8 << 20

#: Odd 64-bit constants of the hashes.
BASE, MIX = 0x9E3779B97F4A7C15, np.uint64(0xFF51AFD7ED558CCD)
PIECE = np.dtype([("doc", "<u4"), ("start", "<u8"), ("suffixes", "u1"), ("sample", "u1")])
#: A span's start and length in one number.
LENGTH_BITS = 16


@lru_cache(maxsize=2)
def _powers(base: int, n: int) -> np.ndarray:
    return np.cumprod(np.append(np.uint64(1), np.full(n, base, np.uint64)), dtype=np.uint64)


def _running_sums(data: np.ndarray) -> np.ndarray:
    """Sums up to each place from which the hash of any string follows."""
    sums = data.astype(np.uint64)
    sums += np.uint64(1)
    sums *= _powers(BASE, 1 << max(16, len(data).bit_length()))[: len(data)]
    return np.cumsum(sums, out=sums)


def _string_hashes(sums: np.ndarray, length: int, starts: np.ndarray | slice = slice(None)) -> np.ndarray:
    """A hash of the ``length`` bytes from each place on, or from some."""
    found = sums[length - 1 :][starts].copy()
    found -= np.append(np.uint64(0), sums[:-length])[starts]
    found *= _powers(pow(BASE, -1, 1 << 64), 1 << max(16, len(sums).bit_length()))[: len(sums) - length + 1][starts]
    found ^= found >> np.uint64(32)
    found *= MIX
    return found


def _ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All places of the given ranges, one range after the other."""
    ends = np.cumsum(lengths)
    return np.repeat(starts - ends + lengths, lengths) + np.arange(ends[-1] if len(ends) else 0)


def cut_pieces(texts: list[bytes], length: int = LENGTH) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of suffixes with the same sample: their text, start, number of suffixes, and the sample's hash.

    Returns the joined texts, one array of PIECE (starts within the joined
    texts), the hash of each piece's sample and that of its whole text.
    """
    data = np.frombuffer(b"".join(texts), np.uint8)
    ends = np.cumsum(np.fromiter(map(len, texts), np.int64, len(texts)))
    if len(data) < length:
        return data, np.empty(0, PIECE), np.empty(0, np.uint64), np.empty(0, np.uint64)
    sums = _running_sums(data)
    hashes = _string_hashes(sums, SAMPLE)
    # The least hash of each window, the first one if there are several.
    least = hashes & ~np.uint64(0xFFFFFFFF) | np.arange(len(hashes), dtype=np.uint64)
    window, width = length - SAMPLE + 1, 1
    while width < window:
        step = min(width, window - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    sample = (least & np.uint64(0xFFFFFFFF)).astype(np.int32)
    del least
    doc = np.repeat(np.arange(len(texts), dtype=np.int32), np.diff(ends, prepend=0))
    inside = doc[: len(sample)] == doc[length - 1 :]
    new = np.append(True, (sample[1:] != sample[:-1]) | (doc[1 : len(sample)] != doc[: len(sample) - 1])) | ~inside
    first = np.flatnonzero(new)
    suffixes = np.diff(np.append(first, len(sample)))
    first, suffixes = first[inside[first]], suffixes[inside[first]]
    pieces = np.empty(len(first), PIECE)
    pieces["doc"], pieces["start"], pieces["suffixes"], pieces["sample"] = doc[first], first, suffixes, sample[first] - first
    # A piece is told by its first and its last string and its number of suffixes.
    text_hash = _string_hashes(sums, length, first) * np.uint64(BASE) + _string_hashes(sums, length, first + suffixes - 1) * MIX + suffixes.astype(np.uint64)
    return data, pieces, hashes[sample[first]], text_hash


def _pack(ids: list, keys: list, pieces: np.ndarray, text: np.ndarray, settled: np.ndarray) -> bytes:
    """One task's share of a bucket: its documents, pieces and their text, and spans that are already known."""
    docs = np.unique(np.concatenate([pieces["doc"], settled["doc"]]))
    renumbered = [np.searchsorted(docs, p["doc"]) for p in (pieces, settled)]
    columns = [np.array([ids[d] for d in docs.tolist()], "<i8"), np.array([keys[d] for d in docs.tolist()], "<u4")]
    for part, doc in zip((pieces, settled), renumbered):
        # Differences of rising numbers are small and compress well.
        steps = [np.diff(x, prepend=x.dtype.type(0)) for x in (doc.astype("<u4"), part["start"])]
        columns += [*steps, part["suffixes"], part["sample"]]
    sizes = np.array([len(docs), len(pieces), len(settled)], "<u4")
    return zstandard.ZstdCompressor(level=6).compress(b"".join([sizes.tobytes(), *(c.tobytes() for c in columns), text.tobytes()]))


def _unpack(blob: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    raw = zstandard.ZstdDecompressor().decompress(blob)
    docs, *counts = np.frombuffer(raw, "<u4", 3).tolist()
    at = 12
    found = []
    for kind, n in [("<i8", docs), ("<u4", docs)] + [(k, n) for n in counts for k in ("<u4", "<u8", "u1", "u1")]:
        found.append(np.frombuffer(raw, kind, n, at))
        at += found[-1].nbytes
    parts = []
    for columns, n in ((found[2:6], counts[0]), (found[6:], counts[1])):
        part = np.empty(n, PIECE)
        for name, column in zip(PIECE.names, columns):
            part[name] = np.cumsum(column, dtype=column.dtype) if name in ("doc", "start") else column
        parts.append(part)
    return found[0], found[1], *parts, np.frombuffer(raw, np.uint8, offset=at)


def _slices(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[tuple[list, list, list, list]]:
    """Texts of about SLICE_BYTES together; longer ones in chunks that share ``length`` - 1 bytes."""
    ids, keys, offsets, texts, size = [], [], [], [], 0
    for batch in batches:
        for doc_id, key, text in zip(batch.column("doc_id").to_pylist(), batch.column("key").to_pylist(), batch.column("text").cast(pa.binary())):
            text = text.as_py()
            for at in range(0, max(1, len(text) - length + 1), SLICE_BYTES):
                chunk = text[at : at + SLICE_BYTES + length - 1]
                if len(chunk) < length:
                    continue
                ids.append(doc_id)
                keys.append(key)
                offsets.append(at)
                texts.append(chunk)
                size += len(chunk)
                if size >= SLICE_BYTES:
                    yield ids, keys, offsets, texts
                    ids, keys, offsets, texts, size = [], [], [], [], 0
    if texts:
        yield ids, keys, offsets, texts


def deal_suffixes(docs: DataFrame, buckets: int, length: int = LENGTH) -> DataFrame:
    """bucket and share: the pieces of text that each bucket needs, from documents with doc_id, key and text.

    Of equal pieces that a task holds, only that of the smallest doc_id
    travels; the others are already known to repeat it. A passage that very many
    documents share so reaches its bucket once for each slice of text.
    """

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, keys, offsets, texts in _slices(batches, length):
            data, pieces, sample_hash, text_hash = cut_pieces(texts, length)
            rank = np.unique(np.array(ids, np.int64), return_inverse=True)[1]
            order = np.lexsort((rank[pieces["doc"]], text_hash))
            same = np.append(False, text_hash[order][1:] == text_hash[order][:-1])
            leader = order[np.maximum.accumulate(np.where(same, 0, np.arange(len(order))))]
            settled = np.zeros(len(order), bool)
            settled[order] = rank[pieces["doc"][order]] > rank[pieces["doc"][leader]]
            # Samples have small hashes, so they are mixed anew.
            bucket = (sample_hash * np.uint64(BASE) >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)
            # Known repeats only pass through; any bucket may carry them on.
            bucket[settled] = pieces["doc"][settled] % buckets
            order = np.argsort(bucket, kind="stable")
            cuts = np.flatnonzero(np.diff(bucket[order].astype(np.int64), prepend=-1))
            shift = np.array(offsets, np.int64) - np.cumsum([0, *map(len, texts[:-1])])
            for part in np.split(order, cuts[1:]) if len(order) else ():
                own, known = part[~settled[part]], part[settled[part]]
                text = data[_ranges(pieces["start"][own].astype(np.int64), pieces["suffixes"][own].astype(np.int64) + length - 1)]
                placed = [pieces[own], pieces[known]]
                for p in placed:
                    p["start"] += shift[p["doc"]].astype(np.uint64)
                share = _pack(ids, keys, placed[0], text, placed[1])
                yield pa.RecordBatch.from_pylist([{"bucket": int(bucket[part[0]]), "share": share}], pa.schema([("bucket", pa.int64()), ("share", pa.binary())]))

    return docs.mapInArrow(deal, "bucket long, share binary")


def _sorted_ties(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rank of each row of bytes in sorted order, and by rank the bytes it has in common with the one before."""
    order = np.argsort(np.ascontiguousarray(rows).view(f"S{rows.shape[1]}").ravel(), kind="stable")
    ranked = rows[order]
    differs = ranked[1:] != ranked[:-1]
    common = np.where(differs.any(axis=1), differs.argmax(axis=1), rows.shape[1])
    rank = np.empty(len(order), np.int64)
    rank[order] = np.arange(len(order))
    return rank, np.append(0, common)[: len(order)]


def _longest_ties(rows: np.ndarray) -> np.ndarray:
    """How many first bytes each row has in common with any other."""
    rank, common = _sorted_ties(rows)
    return np.maximum(common, np.append(common[1:], 0))[rank]


def repeated_suffixes(pieces: np.ndarray, text: np.ndarray, doc_rank: np.ndarray, length: int = LENGTH) -> np.ndarray:
    """For each suffix of each piece, whether its first ``length`` bytes start in a smaller document too.

    Returns a row for each piece and a column for each of its suffixes.
    ``doc_rank`` orders the pieces' documents.
    """
    found = np.zeros((len(pieces), length - SAMPLE + 1), bool)
    sizes = pieces["suffixes"].astype(np.int64) + length - 1
    starts = np.cumsum(sizes) - sizes
    before, padded = pieces["sample"].astype(np.int64), np.append(text, np.zeros(length, np.uint8))
    at = starts + before
    # A sample that occurs once has nothing to be compared with.
    words = np.zeros(len(pieces), np.uint64)
    for k in range(SAMPLE):
        words = (words ^ padded[at + k]) * MIX
        words ^= words >> np.uint64(29)
    _, which, counts = np.unique(words, return_inverse=True, return_counts=True)
    kept = np.flatnonzero(counts[which] > 1)
    kept = kept[np.argsort(doc_rank[kept], kind="stable")]
    if not len(kept):
        return found
    places = np.arange(length)
    after = np.where(places < (starts[kept] + sizes[kept] - at[kept])[:, None], padded[at[kept][:, None] + places], 0).astype(np.uint8)
    # The longest ties on both sides of a sample have to add up to a whole string.
    longest_after = _longest_ties(after)
    far = longest_after + before[kept] >= length
    kept, after, longest_after = kept[far], after[far], longest_after[far]
    places = np.arange(1, length - SAMPLE + 1)
    ahead = np.where(places <= before[kept][:, None], padded[np.maximum(at[kept][:, None] - places, 0)], 0).astype(np.uint8)
    far = longest_after + _longest_ties(ahead) >= length
    kept, after, ahead = kept[far], after[far], ahead[far]
    if not len(kept):
        return found
    before, suffixes, doc_rank = before[kept], pieces["suffixes"][kept].astype(np.int64), doc_rank[kept]
    (rank_after, tie_after), (rank_ahead, tie_ahead) = _sorted_ties(after), _sorted_ties(ahead)
    for distance in range(length - SAMPLE + 1):
        # Suffixes that begin so many bytes before their sample.
        own = np.flatnonzero((before >= distance) & (before - distance < suffixes))
        if len(own) < 2:
            continue
        classes_after = np.cumsum(tie_after < length - distance)[rank_after[own]]
        classes_ahead = np.cumsum(tie_ahead < distance)[rank_ahead[own]]
        _, first, which = np.unique(classes_ahead * (len(kept) + 1) + classes_after, return_index=True, return_inverse=True)
        repeats = own[doc_rank[own[first[which]]] < doc_rank[own]]
        found[kept[repeats], before[repeats] - distance] = True
    return found


def _spans(found: np.ndarray, pieces: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Piece and packed span of each run of repeated suffixes."""
    edges = np.diff(np.pad(found, ((0, 0), (1, 1))).astype(np.int8), axis=1)
    (piece, first), (_, last) = np.nonzero(edges == 1), np.nonzero(edges == -1)
    return piece, (pieces["start"][piece].astype(np.int64) + first << LENGTH_BITS) + last - first + length - 1


def find_repeats(shares: DataFrame, length: int = LENGTH) -> DataFrame:
    """doc_id, key and packed span of each run of repeated strings, from each bucket's shares."""

    def search(table: pa.Table) -> pa.Table:
        shares = [_unpack(b) for b in table.column("share").to_pylist()]
        first = np.cumsum([0, *(len(s[0]) for s in shares)])
        ids, keys = (np.concatenate([s[i] for s in shares]).astype(np.int64) for i in (0, 1))
        pieces, settled = (np.concatenate([s[i] for s in shares]) for i in (2, 3))
        for part, i in ((pieces, 2), (settled, 3)):
            part["doc"] += np.repeat(first[:-1], [len(s[i]) for s in shares]).astype(np.uint32)
        text = np.concatenate([s[4] for s in shares])
        del shares
        piece, spans = _spans(repeated_suffixes(pieces, text, ids[pieces["doc"]], length), pieces, length)
        known = (settled["start"].astype(np.int64) << LENGTH_BITS) + settled["suffixes"] + length - 1
        docs = np.concatenate([pieces["doc"][piece], settled["doc"]])
        return pa.table({"doc_id": ids[docs], "key": keys[docs], "span": np.concatenate([spans, known])})

    return shares.groupBy("bucket").applyInArrow(search, "doc_id long, key long, span long")


def merge_spans(packed: list[int]) -> list[tuple[int, int]]:
    """Maximal runs covered by packed spans; spans that touch become one."""
    spans = np.sort(np.array(packed, np.int64))
    if not len(spans):
        return []
    starts = spans >> LENGTH_BITS
    reach = np.maximum.accumulate(starts + (spans & (1 << LENGTH_BITS) - 1))
    new = np.append(True, starts[1:] > reach[:-1])
    return list(zip(starts[new].tolist(), reach[np.append(np.flatnonzero(new)[1:] - 1, len(spans) - 1)].tolist()))


def remove_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Each document's text without passages that documents with a smaller doc_id hold too.

    Returns doc_id, n_bytes, the removed ``spans`` (start and end in UTF-8
    bytes) and ``kept``, the remaining bytes, for every row. A NULL text counts
    as empty and texts under ``length`` bytes stay whole. Rows with a NULL doc_id
    stay whole and remove nothing; rows with one doc_id do not remove each other's.
    Other columns are not read.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_or_empty().alias("text"))
    size = texts.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0
    keyed = texts.withColumn("key", F.crc32("text"))
    shares = deal_suffixes(keyed.where("doc_id is not null"), max(1, -(-size // BUCKET_BYTES)), length)
    spans = find_repeats(shares, length).groupBy("doc_id", "key").agg(F.collect_list("span").alias("packed"))

    def compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = zstandard.ZstdCompressor(level=6)
        for batch in batches:
            texts = [packer.compress(t.as_py()) for t in batch.column("text").cast(pa.binary())]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("key"), pa.array(texts, pa.binary())], ["doc_id", "key", "text"])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpacker = zstandard.ZstdDecompressor()
        for batch in slices(batches, 64):
            rows = []
            for row in batch.to_pylist():
                text, found = unpacker.decompress(row["text"]), merge_spans(row["packed"] or [])
                edges = [0, *(x for span in found for x in span), len(text)]
                kept = b"".join(text[a:b] for a, b in zip(edges[0::2], edges[1::2]))
                rows.append({"doc_id": row["doc_id"], "n_bytes": len(text), "spans": [{"start": a, "end": b} for a, b in found], "kept": kept})
            yield pa.RecordBatch.from_pylist(rows, pa.schema([("doc_id", pa.int64()), ("n_bytes", pa.int64()), ("spans", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))), ("kept", pa.binary())]))

    # Texts cross the shuffle compressed, which halves what it writes.
    compressed = keyed.mapInArrow(compress, "doc_id long, key long, text binary")
    joined = compressed.join(spans, ["doc_id", "key"], "left").select("doc_id", "text", "packed")
    return joined.mapInArrow(cut, "doc_id long, n_bytes long, spans array<struct<start:long,end:long>>, kept binary")


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """What is left of each document in the documents table, as a digest, and how much went."""
    cut = remove_repeats(read_documents(spark, root))
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return cut.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
