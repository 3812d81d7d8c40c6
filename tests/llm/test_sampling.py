"""Target sampling and centroid clusters against plain versions."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
from pyspark.sql.types import ArrayType, FloatType, LongType, StructField, StructType

from tests.llm.conftest import TEXTS, documents
from wardstats.llm.centroid_clusters import cluster_vectors, embedding_clusters, nearest
from wardstats.llm.target_sampling import draw_like, run_hashes

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def runs(text):
    """Single words and pairs of a text, in plain Python."""
    words = WORD.findall("".join(c.lower() if c.isascii() else c for c in text or ""))
    return words, [" ".join(words[i : i + n]) for n in (1, 2) for i in range(len(words) - n + 1)]


def test_run_hashes_equal_those_of_the_runs_themselves():
    texts = [t or "" for t in TEXTS] + ["Long " + "é" * 5000 + " w" * 30, "x" * 70 + " " + "y" * 64 + " z"]
    hashes, owner, words = run_hashes([t.encode() for t in texts])
    for i, text in enumerate(texts):
        expected = runs(text)
        assert words[i] == len(expected[0])
        assert Counter(hashes[owner == i].tolist()) == Counter(zlib.crc32(r.encode()) for r in expected[1])


def plain_draw(rows, target, percent=25):
    counts = [Counter(zlib.crc32(f.encode()) % 10000 for t in texts for f in runs(t)[1]) for texts in ([t for _, t in rows], target)]
    (s, t), (all_s, all_t) = counts, [sum(c.values()) for c in counts]
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * (all_s + 10000) / ((s[b] + 1) * (all_t + 10000))))
    found = []
    for i, text in rows:
        words, features = runs(text)
        weight = sum(gain(zlib.crc32(f.encode()) % 10000) for f in features) // max(1, len(features))
        h = int(hashlib.sha256(f"7:{i}".encode()).hexdigest()[:8], 16)
        found.append((i, len(words), len(features), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))))
    able = sorted((r for r in found if r[1] >= 20), key=lambda r: (-r[4], r[0]))
    rank = {r[0]: k for k, r in enumerate(able[: percent * len(able) // 100], 1)}
    return {(*r, rank.get(r[0])) for r in found}


def test_draw_equals_a_plain_version(spark):
    draw = random.Random(3)
    words = [f"w{i}" for i in range(200)] + ["Été", "x-y", "A1"]
    rows = [(i, " ".join(draw.choices(words[: 40 + i], k=draw.randint(0, 60)))) for i in range(150)] + [(200, None), (201, "")]
    target = [" ".join(draw.choices(words[:50], k=80)) for _ in range(5)] + [None]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = draw_like(docs.repartition(5), spark.createDataFrame([(t,) for t in target], "text string"))
    assert {tuple(r) for r in found.collect()} == plain_draw(rows, target)


def test_draw_keeps_odd_rows_and_takes_empty_tables(spark, odd_documents, no_documents):
    found = draw_like(odd_documents, no_documents).collect()
    assert len(found) == len(TEXTS)
    assert sum(r.rank is not None for r in found) == 0  # one long text alone gives no whole document to draw
    assert draw_like(no_documents, odd_documents).count() == 0


def embeddings(spark, rows):
    return spark.createDataFrame(rows, StructType([StructField("vec_id", LongType()), StructField("embedding", ArrayType(FloatType()))]))


def plain_clusters(rows, k=16):
    whole = {i: [math.floor(64 * float(np.float32(x))) for x in v] for i, v in rows}
    order = sorted(whole, key=lambda i: hashlib.sha256(f"1:{i}".encode()).hexdigest())
    centroids = [whole[i] for i in order[:k]]
    apart = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    for turn in range(4):
        near = {i: min((apart(v, c), n) for n, c in enumerate(centroids)) for i, v in whole.items()}
        if turn < 3:
            members = {n: [whole[i] for i in near if near[i][1] == n] for n in range(len(centroids))}
            centroids = [[sum(x) // len(own) for x in zip(*own)] if own else centroids[n] for n, own in members.items()]
    return {i: (n, d) for i, (d, n) in near.items()}, centroids


def test_clusters_equal_a_plain_version(spark, tmp_path):
    draw = random.Random(8)
    centres = [[draw.gauss(0, 1) for _ in range(64)] for _ in range(9)]
    rows = [(i, [draw.gauss(x, 0.3) for x in draw.choice(centres)]) for i in range(300)]
    rows += [(900 + i, rows[0][1]) for i in range(20)]
    odd = [(1000, None), (1001, [0.5] * 63), (1002, [float("nan")] * 64), (1003, [None] * 64), (1004, [math.inf] * 64), (1005, [3e38] * 64)]
    embeddings(spark, rows + odd).write.parquet(str(tmp_path / "embeddings.parquet"))
    expected, centroids = plain_clusters(rows)
    found = {r.vec_id: r for r in embedding_clusters(spark, str(tmp_path)).collect()}
    assert {i: (r.cluster, r.distance) for i, r in found.items()} == expected
    for i, (n, _) in expected.items():
        assert found[i].centroid_sha256 == hashlib.sha256(",".join(map(str, centroids[n])).encode()).hexdigest()
        assert found[i].cluster_inertia == sum(d for m, d in expected.values() if m == n)
        assert found[i].inertia == sum(d for _, d in expected.values())


def test_clusters_of_few_or_no_vectors(spark):
    few = cluster_vectors(embeddings(spark, [(1, [0.0] * 64), (1, [0.0] * 64), (None, [1.0] * 64)])).collect()
    # Two equal centroids: all start at the first one, which then moves on to the vector of ones.
    assert sorted((r.cluster, r.distance) for r in few) == [(0, 0), (1, 0), (1, 0)]
    assert cluster_vectors(embeddings(spark, [])).count() == 0


def test_pivots_rule_out_most_centroids():
    draw = np.random.default_rng(2)
    centroids = draw.integers(-400, 400, (16, 64))
    rows = centroids[draw.integers(0, 16, 2000)] + draw.integers(-10, 10, (2000, 64))
    pivots = rows[:6]
    to_pivots = np.sqrt(((rows[:, None] - pivots) ** 2).sum(axis=2))
    cluster, distance, measured = nearest(rows, to_pivots, centroids, pivots)
    every = ((rows[:, None] - centroids) ** 2).sum(axis=2)
    assert (cluster == every.argmin(axis=1)).all() and (distance == every.min(axis=1)).all()
    assert measured < 0.3 * every.size
