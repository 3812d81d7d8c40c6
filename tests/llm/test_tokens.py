"""Token operators against the tokenizer libraries, on whole texts."""

import os
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tests.llm.conftest import TEXTS
from wardstats.llm import packing
from wardstats.llm.corpus import tokenizer_path
from wardstats.llm.encoding import TextEncoder
from wardstats.llm.packing import RoundRobin, build_windows, pack_documents
from wardstats.llm.token_counts import count_tokens
from wardstats.llm.token_files import pack_ranks, read_token_files, unpack_ranks, write_token_files


def _ids(name, end_id):
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    return [(*tokenizer.encode(t or "", add_special_tokens=False).ids, end_id) for t in TEXTS]


def _read(ids):
    return tuple(np.frombuffer(ids, "<u4").tolist())


def test_counts_equal_the_library(spark, odd_documents, no_documents):
    path = tokenizer_path("piece_bpe_32k.model")
    model = SentencePieceProcessor(model_file=path)
    got = Counter((r.n_bytes, r.n_tokens, r.over_limit) for r in count_tokens(odd_documents, path, limit=100).collect())
    assert got == Counter((len((t or "").encode()), n := len(model.encode(t or "")), n > 100) for t in TEXTS)
    assert count_tokens(no_documents, path).count() == 0


@pytest.mark.parametrize("ranks", [[], [0], [255, 256, 65535, 65536, 2**24, 2**32 - 1, 7]])
def test_ranks_round_trip(ranks):
    ranks = np.array(ranks, np.uint32)
    assert unpack_ranks(*pack_ranks(ranks), len(ranks)).tolist() == ranks.tolist()


@pytest.mark.parametrize("name, keeps_space", [("byte_bpe_50k.json", True), ("word_bpe_49k.json", False)])
def test_letters_are_encoded_once_whatever_marks_follow(name, keeps_space):
    encoder, asked = TextEncoder(tokenizer_path(name), keeps_space), []
    encode = encoder._ids
    encoder._ids = lambda tokenizer, texts: encode(tokenizer, (asked.append(t) or t for t in texts))
    texts = ["A blorptz, blorptz!! (blorptz) Éßblorptz;", "A blorptz?! blorptz&&& don't\nblorptz: Σας ΣΑΣ, 한글.", "blorptz' <|endoftext|>, o\u0308l, \u1112\u1161\u11ab!"]
    ids, counts = encoder.encode(pa.array(texts))
    wanted = [e.ids for e in encoder.tokenizer.encode_batch(texts, add_special_tokens=False)]
    assert counts.tolist() == list(map(len, wanted)) and ids.tolist() == sum(wanted, [])
    # With a space before it, and where space counts also without; the two others hold more than it.
    assert sum("blorptz" in t for t in asked) == 3 + keeps_space


def test_token_files_round_trip(spark, odd_documents, no_documents, tmp_path):
    write_token_files(odd_documents, str(tmp_path / "odd"), tokenizer_path("byte_bpe_50k.json"))
    rows = sorted(read_token_files(spark, str(tmp_path / "odd")).collect(), key=lambda r: r.start)
    assert Counter(_read(r.ids) for r in rows) == Counter(_ids("byte_bpe_50k.json", 0))
    assert [r.start for r in rows] == np.cumsum([0, *(r.n_tokens for r in rows)])[:-1].tolist()
    assert [r.doc_id or 0 for r in rows] == sorted(r.doc_id or 0 for r in rows)
    write_token_files(no_documents, str(tmp_path / "none"), tokenizer_path("byte_bpe_50k.json"))
    assert read_token_files(spark, str(tmp_path / "none")).count() == 0


def test_ranks_of_several_texts_are_packed_as_each_alone():
    texts = [np.array(x, np.uint32) for x in ([5], [], [255, 256, 65536, 2**24, 7], [1, 2, 3, 4])]
    counts = np.array(list(map(len, texts)))
    packed = pack_ranks(np.concatenate(texts), counts)
    assert packed == tuple(map(b"".join, zip(*map(pack_ranks, texts))))
    assert unpack_ranks(*packed, counts).tolist() == np.concatenate(texts).tolist()


def test_packing_keeps_every_id_in_full_windows(spark, odd_documents, no_documents):
    path = tokenizer_path("word_bpe_49k.json")
    pieces = pack_documents(odd_documents, path, 2, window=64, quantum=8)
    rows, at = sorted(pieces.collect(), key=lambda r: (r.sequence_id, r.offset)), 0
    for r in rows:
        assert r.sequence_id * 64 + r.offset == at and r.offset + r.length <= 64 and len(r.ids) == 4 * r.length
        at += r.length
    by_doc = defaultdict(list)
    for r in rows:
        by_doc[r.doc_id].append((r.start, r.ids))
    wanted = _ids("word_bpe_49k.json", 2)
    assert at == sum(map(len, wanted))
    assert _read(b"".join(ids for _, ids in sorted(by_doc[3]))) == wanted[3]
    assert sorted(len(r.ids) // 4 for r in build_windows(pieces).collect())[1:] == [64] * (-(-at // 64) - 1)
    assert pack_documents(no_documents, path, 2).count() == 0


def test_small_sources_are_mixed_and_keep_their_weights(spark, monkeypatch):
    monkeypatch.setattr(packing, "OWN_QUEUES", 1)
    monkeypatch.setattr(packing, "ORDERED_TOKENS", 500)
    rows = [(i, "one two three four", s) for i, s in enumerate(["large"] * 400 + ["a", "b", "c", "named"] * 100)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    pieces = pack_documents(docs, tokenizer_path("word_bpe_49k.json"), 2, weights={"named": 0.5}, window=100, quantum=10).collect()
    places, total = defaultdict(list), sum(r.length for r in pieces)
    for r in pieces:
        places[rows[r.doc_id][2]].append((r.sequence_id * 100 + r.offset) / total)
    assert sorted(r.sequence_id * 100 + r.offset for r in pieces) == [0, *np.cumsum([r.length for r in sorted(pieces, key=lambda r: (r.sequence_id, r.offset))])[:-1]]
    # Shares of 0.5, 0.5, and 0.125 for each of the others: the named source is used up first, the others last to the end.
    assert max(places["named"]) < 0.35
    for source in "abc":
        assert min(places[source]) < 0.05 and max(places[source]) > 0.9


def test_windows_hold_the_target_mixture():
    turns = RoundRobin([60_000, 30_000, 10_000], [0.6, 0.3, 0.1], window=1000, quantum=50)
    served = np.diff(turns.served(np.arange(90)), axis=0)
    assert (abs(served - [600, 300, 100]) <= 50).all()
    places = np.concatenate([turns.place(q, np.arange(n)) for q, n in enumerate(turns.sizes)])
    assert (np.sort(places) == np.arange(100_000)).all()


def test_a_dry_queue_leaves_its_share_to_the_others():
    turns = RoundRobin([100, 9_900], [0.5, 0.5], window=100, quantum=10)
    places = np.concatenate([turns.place(q, np.arange(n)) for q, n in enumerate(turns.sizes)])
    assert (np.sort(places) == np.arange(10_000)).all()
