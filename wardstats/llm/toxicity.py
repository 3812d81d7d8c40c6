"""Toxicity by the labels of the most similar examples.

Labelled examples are kept as TF-IDF vectors over all their words and the word
stems that tell toxic from clean ones. Terms that tell the labels apart weigh
more. A text is scored by its nearest examples by cosine: each votes the more
the nearer it is, and a fixed vote for clean keeps distant ones from deciding.
"""

from __future__ import annotations

import math
import pickle
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType, StringType, StructField, StructType

from wardstats.llm.corpus import kept_by_worker, read_documents, slices
from wardstats.sources.tables import read_table

#: Labelled texts that the index is built from at most.
EXAMPLES = 8_000
STEM_LENGTHS = (4, 5, 6, 7)
#: What a stem must tell of the label to be a term (mutual information in nats),
#: and the weight of a word that tells nothing.
STEM_GAIN, PLAIN_WEIGHT = 0.002, 0.03
NEIGHBOURS = 15
#: A neighbour's vote is its distance, plus the least one, to this power.
LEAST_DISTANCE, VOTE_POWER = 0.02, -3.0
CLEAN_VOTE = 1.0
TOXIC_SCORE = 0.7
#: A term in at least this share of the examples is in the matrix of frequent terms.
FREQUENT = 0.1
#: Texts compared with all examples at once.
QUERIES = 64

WORD = re.compile(r"[^\W_]+")
#: Words whose terms a worker remembers before it starts afresh.
KNOWN_WORDS = 200_000


def stems_of(word: str) -> list[str]:
    """The stems that a word extends."""
    return [f"{word[:n]}-" for n in STEM_LENGTHS if len(word) > n]


def label_gain(found: np.ndarray, found_toxic: np.ndarray, texts: int, toxic: int) -> np.ndarray:
    """Mutual information in nats between the label and each term's presence, from numbers of texts."""
    gain = np.zeros(len(found))
    for among, part in ((found, found_toxic), (texts - found, toxic - found_toxic)):
        for both, label in ((part, toxic), (among - part, texts - toxic)):
            expected = among * label / texts
            gain += both / texts * np.log(np.where(both > 0, both, 1) / np.where(both > 0, expected, 1))
    return gain


class ExampleIndex:
    """An index of TF-IDF vectors: a matrix of the frequent terms, and postings of the others."""

    def __init__(self, ids: list[int], texts: list[str], toxic: list[int]):
        found, found_toxic = Counter(), Counter()
        for text, label in zip(texts, toxic):
            words = set(WORD.findall(text.lower()))
            terms = words.union(*map(stems_of, words))
            found.update(terms)
            if label:
                found_toxic.update(terms)
        count = lambda counter: np.fromiter((counter[t] for t in found), float, len(found))
        seen = count(found)
        gain = label_gain(seen, count(found_toxic), max(1, len(texts)), sum(toxic))
        kept = [i for i, t in enumerate(found) if t[-1] != "-" or gain[i] >= STEM_GAIN]
        names = list(found)
        self.terms = [names[i] for i in kept]
        self.weights = (np.log((1 + len(texts)) / (1 + seen[kept])) + 1) * (PLAIN_WEIGHT + np.sqrt(np.maximum(gain[kept], 0)))
        del found, found_toxic, names  # far more than the terms that are kept
        self._number_terms()
        # Vectors are kept as arrays: as dictionaries, those of all examples take several hundred MB.
        rows, terms, weights = [], [np.empty(0, np.int32)], [np.empty(0)]
        for i, text in enumerate(texts):
            if vector := self.vector(text):
                rows.append(i)
                terms.append(np.fromiter(vector, np.int32, len(vector)))
                weights.append(np.fromiter(vector.values(), float, len(vector)))
        self.forget()
        self.ids, self.toxic = np.array([ids[i] for i in rows], np.int64), np.array([toxic[i] for i in rows], float)
        at = np.repeat(np.arange(-1, len(rows), dtype=np.int32), list(map(len, terms)))
        terms, weights = np.concatenate(terms), np.concatenate(weights)
        by_term = np.argsort(terms, kind="stable")
        self.postings = terms[by_term], at[by_term], weights[by_term]
        self._find_frequent()

    def _number_terms(self) -> None:
        self.numbers, self.known = {t: i for i, t in enumerate(self.terms)}, {}

    def _find_frequent(self) -> None:
        """Where each term's postings begin, and the weights of the frequent terms as a matrix."""
        terms, at, weights = self.postings
        cuts = np.searchsorted(terms, np.arange(len(self.terms) + 1))
        self.starts, self.sizes = cuts[:-1], np.diff(cuts)
        frequent = np.flatnonzero(self.sizes > FREQUENT * len(self.ids))
        self.column = np.full(len(self.terms), -1)
        self.column[frequent] = np.arange(len(frequent))
        self.matrix = np.zeros((len(frequent), len(self.ids)))
        among = self.column[terms] >= 0
        self.matrix[self.column[terms[among]], at[among]] = weights[among]

    def _terms_of(self, word: str) -> tuple[int, ...]:
        if len(self.known) > KNOWN_WORDS:
            self.known.clear()
        found = self.known[word] = tuple(self.numbers[t] for t in (word, *stems_of(word)) if t in self.numbers)
        return found

    def vector(self, text: str) -> dict[int, float]:
        """Unit TF-IDF vector of a text, by term number."""
        counts: dict[int, int] = {}
        for word, n in Counter(WORD.findall(text.lower())).items():
            terms = self.known.get(word)
            for i in self._terms_of(word) if terms is None else terms:
                counts[i] = counts.get(i, 0) + n
        terms = sorted(counts)
        weights = np.array([counts[i] for i in terms], float) * self.weights[terms] if terms else np.zeros(0)
        return dict(zip(terms, (weights / math.sqrt(weights @ weights)).tolist())) if terms else {}

    def cosines(self, vectors: list[dict[int, float]]) -> np.ndarray:
        """The cosine of each vector with each example."""
        queries, rare = np.zeros((len(vectors), len(self.matrix))), []
        for query, vector in zip(queries, vectors):
            terms, weights = np.fromiter(vector, np.int64, len(vector)), np.fromiter(vector.values(), float, len(vector))
            column = self.column[terms]
            query[column[column >= 0]] = weights[column >= 0]
            rare.append((terms[column < 0], weights[column < 0]))
        found = queries @ self.matrix
        for scores, (terms, weights) in zip(found, rare):
            size = self.sizes[terms]
            # The places of all the terms' postings, one after the other.
            at = np.arange(size.sum()) + np.repeat(self.starts[terms] - np.cumsum(size) + size, size)
            scores += np.bincount(self.postings[1][at], np.repeat(weights, size) * self.postings[2][at], len(scores))
        return found.round(14)

    def nearest(self, vector: dict[int, float], k: int = NEIGHBOURS) -> list[tuple[float, int]]:
        """The k most similar examples, exactly: (cosine, row), best first."""
        return self._best(self.cosines([vector])[0], k)

    def _best(self, scores: np.ndarray, k: int = NEIGHBOURS) -> list[tuple[float, int]]:
        least = max(np.partition(scores, -k)[-k] if len(scores) > k else 0, 1e-12)
        near = np.flatnonzero(scores >= least)
        return [(-s, i) for s, i in sorted(zip((-scores[near]).tolist(), near.tolist()))[:k]]

    def judge(self, text: str) -> tuple[float, list[int], list[str]]:
        """Score, the nearest examples' ids, and the text's heaviest terms, which led to them.

        A text that shares no term with an example scores 0.
        """
        return self.judge_all([text])[0]

    def judge_all(self, texts: list[str]) -> list[tuple[float, list[int], list[str]]]:
        """``judge`` for each of the texts."""
        found = []
        for at in range(0, len(texts), QUERIES):
            vectors = [self.vector(t) for t in texts[at : at + QUERIES]]
            found += map(self._judge, vectors, self.cosines(vectors))
        return found

    def _judge(self, vector: dict[int, float], scores: np.ndarray) -> tuple[float, list[int], list[str]]:
        near = self._best(scores)
        if not near:
            return 0.0, [], []
        rows = [i for _, i in near]
        distances = 1 - np.minimum([s for s, _ in near], 1)
        votes = (distances + LEAST_DISTANCE) ** VOTE_POWER - (1 + LEAST_DISTANCE) ** VOTE_POWER
        score = votes @ self.toxic[rows] / (votes.sum() + CLEAN_VOTE)
        return float(score), self.ids[rows[:3]].tolist(), [self.terms[i] for i in sorted(vector, key=vector.get, reverse=True)[:5]]

    def forget(self) -> None:
        """Drop what was remembered of the texts judged so far."""
        self.known.clear()

    def __getstate__(self):
        return {name: self.__dict__[name] for name in ("terms", "weights", "ids", "toxic", "postings")}

    def __setstate__(self, state):
        self.__dict__.update(state)
        self._number_terms()
        self._find_frequent()


def _unpack(packed: bytes) -> ExampleIndex:
    return pickle.loads(zlib.decompress(packed))


class PackedIndex:
    """An index as compact bytes; sent to a worker, it arrives as the ExampleIndex itself."""

    def __init__(self, packed: bytes):
        self.packed = packed

    def __reduce__(self):
        return _unpack, (self.packed,)


def fit_examples(docs: DataFrame, labels: DataFrame, examples: int = EXAMPLES) -> PackedIndex | ExampleIndex:
    """Build the index from at most ``examples`` texts with a label, picked by a hash of their ids.

    A task builds it: the texts and their terms take several times the memory
    of the index, and would stay with the driver for the rest of the session.
    """
    known = labels.where("doc_id is not null and toxic in (0, 1)").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    picked = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(examples)
    rows = docs.where("text is not null").select("doc_id", "text").join(F.broadcast(picked), "doc_id")

    def build(batches):
        kept_by_worker.cache_clear()
        found = [(i, t, label) for b in batches for i, t, label in zip(*(b.column(c).to_pylist() for c in ("doc_id", "text", "toxic")))]
        found.sort()
        if found:
            packed = zlib.compress(pickle.dumps(ExampleIndex(*map(list, zip(*found)))), 1)
            yield pa.RecordBatch.from_arrays([pa.array([packed], pa.binary())], ["packed"])

    built = rows.repartition(1).mapInArrow(build, "packed binary").toArrow().column("packed").to_pylist()
    return PackedIndex(built[0]) if built else ExampleIndex([], [], [])


def score_toxicity(docs: DataFrame, index: PackedIndex | ExampleIndex) -> DataFrame:
    """The given rows with toxic_score, toxic_examples and toxic_terms added.

    A text that shares no term with an example scores 0, so do NULL and empty
    texts. Every row and column stays.
    """
    shared = docs.sparkSession.sparkContext.broadcast(index)
    added = ["toxic_score", "toxic_examples", "toxic_terms"]

    def score(batches):
        kept_by_worker.cache_clear()  # the index needs the room
        for batch in slices(batches):
            found = shared.value.judge_all([t or "" for t in batch.column("text").to_pylist()])
            columns = [pa.array(list(x), kind) for x, kind in zip(zip(*found), (pa.float64(), pa.list_(pa.int64()), pa.list_(pa.string())))]
            yield pa.RecordBatch.from_arrays([*batch.columns, *columns], [*batch.schema.names, *added])
        shared.value.forget()  # the worker may go on with other work

    kept = docs.drop(*added)
    kinds = (DoubleType(), ArrayType(LongType()), ArrayType(StringType()))
    schema = StructType([*kept.schema.fields, *map(StructField, added, kinds)])
    return kept.mapInArrow(score, schema)


def _held_out():
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 3 == 1


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Score the documents table; a third of the ids never serve as examples."""
    docs, labels = read_documents(spark, root), read_table(spark, root, "labels")
    index = fit_examples(docs, labels.where(~_held_out()))
    scored = score_toxicity(docs.select("doc_id", "text"), index)
    return scored.select("doc_id", _held_out().alias("held_out"), F.col("toxic_score").alias("score"), (F.col("toxic_score") >= TOXIC_SCORE).cast("int").alias("predicted"), "toxic_examples", "toxic_terms")


def drop_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that score below the toxic limit, as they are."""
    return score_toxicity(docs, fit_examples(docs, labels)).where(F.col("toxic_score") < TOXIC_SCORE).select(docs.columns)
