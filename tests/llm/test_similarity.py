"""N-gram join, fingerprints and decontamination against brute force."""

import hashlib
import random
import re

import numpy as np

from tests.llm.conftest import TEXTS, documents
from wardstats.llm.decontamination import drop_leaks, find_leaks
from wardstats.llm.fingerprints import differing_sections, fingerprint, fingerprint_edits, likeness


def _near_copies(seed=1):
    """Made-up texts: groups of copies with a few words changed, and texts with a common passage."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choices("abcdefgh", k=5))
    common, texts = [word() for _ in range(30)], []
    for _ in range(8):
        base = [word() for _ in range(120)]
        for edits in (0, 0, 1, 2, 3, 5, 8):
            copy = list(base)
            for i in rng.sample(range(120), edits):
                copy[i] = word()
            texts.append(" ".join(copy))
        texts.append(" ".join([*common, *base[:20], *(word() for _ in range(60))]))
    return texts


def _components(texts, n=4, percent=85):
    sets = []
    for t in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower())
        sets.append({tuple(words[i : i + n]) for i in range(len(words) - n + 1)} or ({tuple(words)} if words else set()))
    label = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                old, new = label[a], label[b]
                label = [new if x == old else x for x in label]
    return [len(s) for s in sets], [label.index(x) for x in label]


def test_fingerprints_of_edits(spark, no_documents):
    texts = ["", "ab", " ".join(map(str, range(150))) + "\n" + " ".join(map(str, range(900, 980))), "é\n\nü" * 40, "ab", None]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = {r.doc_id: r for r in fingerprint_edits(frame).collect()}
    for i, t in enumerate(texts):
        text, following = t or "", texts[(i + 1) % len(texts)] or ""
        half = len(text) // 2
        edited = text[: len(text) - half] + following[:half]
        assert rows[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest() and rows[i].n_chars == len(text)
        assert (rows[i].fingerprint == rows[i].edited_fingerprint) == (text == edited)
    assert rows[1].fingerprint == rows[4].fingerprint and rows[5].fingerprint == rows[0].fingerprint
    assert rows[2].near_edited > 0.4 and rows[2].near_next == 0
    assert fingerprint_edits(no_documents).count() == 0


def test_likeness_counts_pieces_and_not_line_breaks(spark):
    """Against a plain version, over texts made up for the test."""
    texts = ["", "\n", "\n\n", "apple\n", "zebra\n", "\n\nzebra", "zebra\n\napple\n" + "x" * 50, "x" * 48 + "yz"]
    frame = spark.createDataFrame([(a, b) for a in texts for b in texts], "a string, b string")
    for r in frame.withColumn("alike", likeness(fingerprint(frame.a), fingerprint(frame.b))).collect():
        x, y = ({p[i : i + 48] for p in t.split("\n") for i in range(0, len(p), 48)} for t in (r.a, r.b))
        assert r.alike == (1 if r.a == r.b else 2 * len(x & y) / max(1, len(x) + len(y)))


def test_odd_rows_have_fingerprints(odd_documents):
    assert fingerprint_edits(odd_documents).count() == len(TEXTS)


def test_differing_branches_show_the_edit(spark):
    frame = spark.createDataFrame([("a\nb\n\nc\n\nd", "a\nb\n\nX\n\nd")], "x string, y string")
    x, y = (fingerprint(frame[c]) for c in "xy")
    assert frame.select(differing_sections(x, y).alias("d")).first().d == [1]


def test_edited_leaks_are_found(spark):
    rng = random.Random(8)
    items = [[f"{rng.choice('abcdefgh')}{rng.randrange(10**6)}" for _ in range(50)] for _ in range(1000)]
    # One word changed: 41 of 51 different runs of five words are in both.
    docs = spark.createDataFrame([(i, " ".join([*x[:25], "other", *x[26:]])) for i, x in enumerate(items)], "doc_id long, text string")
    benchmark = spark.createDataFrame([(i, " ".join(x)) for i, x in enumerate(items)], "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in find_leaks(docs, benchmark).collect()} == {(i, i) for i in range(len(items))}


def test_leaks_are_found_and_clean_documents_kept(spark, no_documents):
    rng = random.Random(2)
    words = lambda n: [f"{rng.choice('abcdefgh')}{rng.randrange(10_000)}" for _ in range(n)]
    items = [words(40), words(15), words(25), words(3)]
    changed = [*items[0][:39], "other"]
    docs = [words(200) + items[0] + words(50), changed + words(9), words(90) + items[1], words(300), words(30) + items[2][:12], items[3], []]
    frame = documents(spark, [None, *(" ".join(d) for d in docs)])
    benchmark = spark.createDataFrame([(i, " ".join(x).upper()) for i, x in enumerate(items)] + [(None, None)], "item_id long, text string")
    found = {(r.doc_id, r.item_id, r.first_word) for r in find_leaks(frame, benchmark).collect()}
    assert found == {(1, 0, 200), (2, 0, 0), (3, 1, 90)}
    assert drop_leaks(frame, benchmark).count() == len(docs) + 1 - 3
    assert find_leaks(no_documents, benchmark).count() == 0
