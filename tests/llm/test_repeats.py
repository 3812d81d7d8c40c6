"""Removal of passages that earlier documents hold too, against a comparison of all strings."""

import hashlib
import random

import pytest
from pyspark.sql.types import LongType, StringType, StructField, StructType

from tests.llm.conftest import documents
from wardstats.llm import repeated_passages
from wardstats.llm.repeated_passages import remove_repeats


def brute_force(rows, length):
    """doc_id, bytes, removed spans and kept bytes of each row, from all strings of all rows."""
    texts = [(i, (t or "").encode()) for i, t in rows]
    first = {}
    for i, t in texts:
        for at in range(len(t) - length + 1) if i is not None else ():
            first[t[at : at + length]] = min(i, first.get(t[at : at + length], i))
    found = []
    for i, t in texts:
        gone = [False] * len(t)
        for at in range(len(t) - length + 1) if i is not None else ():
            if first[t[at : at + length]] < i:
                gone[at : at + length] = [True] * length
        edges = [k for k in range(len(t) + 1) if (gone[k - 1] if k else False) != (gone[k] if k < len(t) else False)]
        found.append((i, len(t), tuple(zip(edges[0::2], edges[1::2])), bytes(b for b, g in zip(t, gone) if not g)))
    return found


def result(df):
    return [(r.doc_id, r.n_bytes, tuple((s.start, s.end) for s in r.spans), bytes(r.kept)) for r in df.collect()]


def ordered(rows):
    return sorted(rows, key=lambda r: (r[0] is None, r[0] or 0, r[1:]))


def frame(spark, rows):
    return spark.createDataFrame(rows, StructType([StructField("doc_id", LongType()), StructField("text", StringType())]))


def passages(seed, n):
    """Made-up texts that share passages of all lengths, whole texts and runs of one letter."""
    draw = random.Random(seed)
    words = ["".join(draw.choices("abcdeé\n ", k=draw.randint(1, 9))) for _ in range(300)]
    shared = [" ".join(draw.choices(words, k=draw.randint(5, 40))) for _ in range(12)] + ["x" * 130, "ab" * 60, "\0" * 70]
    rows = []
    for i in range(n):
        parts = [draw.choice(shared)[draw.randint(0, 20) :][: draw.randint(30, 400)] if draw.random() < 0.5 else " ".join(draw.choices(words, k=draw.randint(1, 30))) for _ in range(draw.randint(0, 6))]
        rows.append((i * 7 % n - 3, "".join(parts)))
    return rows + [(n + 1, rows[3][1]), (n + 2, rows[3][1]), (n + 2, rows[4][1]), (None, rows[5][1]), (None, None), (n + 3, None)]


@pytest.mark.parametrize("slice_bytes, bucket_bytes", [(8 << 20, 8 << 20), (300, 700)])
def test_removed_spans_equal_a_comparison_of_all_strings(spark, monkeypatch, slice_bytes, bucket_bytes):
    monkeypatch.setattr(repeated_passages, "SLICE_BYTES", slice_bytes)
    monkeypatch.setattr(repeated_passages, "BUCKET_BYTES", bucket_bytes)
    rows = passages(5, 120)
    assert ordered(result(remove_repeats(frame(spark, rows).repartition(3)))) == ordered(brute_force(rows, 50))


def test_a_passage_goes_only_at_full_length(spark):
    passage = "".join(chr(97 + i * i % 23) for i in range(50))
    rows = [(1, f"A{passage}B"), (2, f"C{passage}D"), (3, f"E{passage[1:]}F"), (4, passage)]
    kept = {r[0]: r[3] for r in result(remove_repeats(frame(spark, rows)))}
    assert kept == {1: f"A{passage}B".encode(), 2: b"CD", 3: f"E{passage[1:]}F".encode(), 4: b""}


def test_odd_and_missing_rows(spark, odd_documents, no_documents):
    rows = [(r.doc_id, r.text) for r in odd_documents.collect()]
    assert ordered(result(remove_repeats(odd_documents))) == ordered(brute_force(rows, 50))
    assert result(remove_repeats(no_documents)) == []


def test_digest_of_the_remaining_text(spark, tmp_path):
    documents(spark, ["first", "s" * 60, "s" * 60 + "rest"]).write.parquet(str(tmp_path / "documents.parquet"))
    found = {r.n_bytes: r for r in repeated_passages.documents_without_repeats(spark, str(tmp_path)).collect()}
    assert (found[64].n_removed, found[64].n_spans) == (0, 0)  # both texts have the same doc_id
    assert found[5].kept_sha256 == hashlib.sha256(b"first").hexdigest()
