"""Secrets in texts: by fixed patterns, and by a tagger trained on them.

A linear-chain conditional random field tags every token of a text as begin
(B), inside (I) or outside (O) of a secret, from its shape, the words beside it
and features of the whole text. It learns from places that the patterns find
and so also finds secrets that are written otherwise.
"""

from __future__ import annotations

import re
import zlib
from bisect import bisect_left, bisect_right
from itertools import accumulate
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardstats.llm.corpus import keep_table, read_documents, slices, text_or_empty

#: Patterns by kind, in report order: pattern, group with the secret, its least length.
PATTERNS = {
    "assign": (re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII), 2, 6),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 20),
    "hex": (re.compile(r"[0-9a-f]{24,}"), 0, 24),
}
TAGGED = "tagged"
KINDS = [*PATTERNS, TAGGED]

TOKEN = re.compile(r"[A-Za-z0-9]+|[^\sA-Za-z0-9]")
CHARACTER_KINDS = {i: "0" if chr(i).isdigit() else "A" if chr(i).isupper() else "a" for i in range(128) if chr(i).isalnum()}
RUN = re.compile(r"(.)\1+")
#: Where a word may stand to tell of a secret; each has its own features.
WORD_PLACES = [zlib.crc32(p) for p in (b"own", b"before", b"second before", b"after", b"near")]
#: Tokens around a secret in a training example, and in an example without one.
BEFORE, AFTER, PLAIN = 20, 10, 40
#: Texts that training examples are gathered from; examples used with a secret and without one, at most.
SAMPLE_TEXTS, EXAMPLES = 5_000, 600
FEATURES, EPOCHS, RATE = 1 << 14, 6, 0.3
OUT, BEGIN, INSIDE = range(3)
BARRED = -1e4
MASK = "[secret]"
#: Different tokens that a worker remembers before it starts afresh.
KNOWN_TOKENS = 1 << 18


def pattern_spans(text: str) -> list[tuple[int, int, str]]:
    """start, end and kind of every place that a pattern finds."""
    return [(m.start(), m.end(), kind) for kind, (pattern, group, least) in PATTERNS.items() for m in pattern.finditer(text) if len(m[group]) >= least]


def _shape(token: str) -> str:
    """The kinds of a token's characters, with runs of one kind cut short."""
    return RUN.sub(r"\1+", token[:40].translate(CHARACTER_KINDS))[:8]


def _number(name: str, kind: int = 0) -> int:
    return zlib.crc32(name.encode("utf-8", "replace"), kind) % FEATURES


class _Tokens(dict):
    """The number of each token met, and what the features need to know of it."""

    def __init__(self):
        self.start()

    def start(self) -> None:
        self.clear()
        self.table = np.zeros((1 << 12, 8), np.int32)
        for edge in ("<start>", "<end>"):
            self._add(edge, edge, "", False)

    def _add(self, token: str, word: str, shape: str, mixed: bool) -> int:
        at = len(self)
        if at == len(self.table):
            self.table = np.concatenate([self.table, np.zeros_like(self.table)])
        self.table[at] = (_number(f"shape {shape}"), _number(f"size {min(len(token), 40) // 4} {mixed}"), *(_number(word, p) for p in WORD_PLACES), 2 * token.isalnum() + mixed)
        self[token] = at
        return at

    def __missing__(self, token: str) -> int:
        shape, mixed = _shape(token), token.isalnum() and not token.isalpha() and not token.isdigit()
        return self._add(token, f"<{shape}>" if mixed or len(token) >= 12 else token.lower(), shape, mixed)


_tokens = _Tokens()


def features(text: str) -> np.ndarray:
    """Numbers of the features that hold at each token (row)."""
    if len(_tokens) > KNOWN_TOKENS:
        _tokens.start()
    found = TOKEN.findall(text)
    at = np.array([0, 0, *map(_tokens.__getitem__, found), 1])
    table = _tokens.table
    kinds = table[at, 7]
    # The last two words before each token, whatever signs are between.
    words = np.append([0, 0], np.flatnonzero(kinds >= 2))
    nth = np.cumsum(kinds >= 2)[1:-2]
    near = [at[words[nth + k]] for k in (1, 0)]
    digits = sum(map(text.count, "0123456789")) * 4 // max(1, len(text))
    whole = np.array([_number(f"text {digits} {min(3, len(text) // 2000)} {mixed}") for mixed in (False, True)], np.int32)
    own, before, second, after = at[2:-1], at[1:-2], at[:-3], at[3:]
    return np.stack([table[own, 0], table[own, 1], table[own, 2], table[before, 3], table[second, 4], table[after, 5], table[near[0], 6], table[near[1], 6], whole[kinds[2:-1] % 2]], axis=1)


class SecretTagger:
    """A linear-chain conditional random field over the tags O, B and I."""

    def __init__(self):
        self.weights = np.zeros((FEATURES, 3))
        self.steps = np.zeros((3, 3))
        self.steps[OUT, INSIDE] = BARRED  # a secret begins with B

    def _scores(self, rows: np.ndarray) -> np.ndarray:
        scores = sum(self.weights[column] for column in rows.T)
        scores[0, INSIDE] = BARRED
        return scores

    def fit(self, examples: list[tuple[np.ndarray, np.ndarray]]) -> SecretTagger:
        """Gradient ascent on the likelihood of the examples' tags, one example at a time."""
        order = np.random.default_rng(0)
        for epoch in range(EPOCHS):
            for i in order.permutation(len(examples)):
                rows, tags = examples[i]
                scores, n = self._scores(rows), len(tags)
                forward, backward = scores.copy(), np.zeros((n, 3))
                for t in range(1, n):
                    forward[t] += np.logaddexp.reduce(forward[t - 1][:, None] + self.steps, axis=0)
                for t in range(n - 2, -1, -1):
                    backward[t] = np.logaddexp.reduce(self.steps + scores[t + 1] + backward[t + 1], axis=1)
                total, rate = np.logaddexp.reduce(forward[-1]), RATE / (1 + epoch)
                wrong = np.eye(3)[tags] - np.exp(forward + backward - total)
                np.add.at(self.weights, rows, rate / rows.shape[1] * wrong[:, None, :])
                pairs = np.exp(forward[:-1, :, None] + self.steps + (scores + backward)[1:, None, :] - total).sum(0)
                seen = np.zeros((3, 3))
                np.add.at(seen, (tags[:-1], tags[1:]), 1)
                self.steps += 0.1 * rate * np.where(self.steps > BARRED / 10, seen - pairs, 0)
        return self

    def _surely_out(self, scores: np.ndarray) -> np.ndarray:
        """Tokens that the likeliest tags leave out, whatever their neighbours' tags.

        Any tags with B or I at such a token get likelier with O there, and
        with B in place of an I that follows.
        """
        steps, sure = self.steps, np.ones(len(scores), bool)
        follows = np.append(scores[1:, BEGIN] - scores[1:, INSIDE], 0)
        for tag, befores in ((BEGIN, [OUT, BEGIN, INSIDE]), (INSIDE, [BEGIN, INSIDE])):
            before = min(0, (steps[befores, OUT] - steps[befores, tag]).min())
            other = min(0, (steps[OUT, :INSIDE] - steps[tag, :INSIDE]).min())
            inside = steps[OUT, BEGIN] - steps[tag, INSIDE] + min(0, (steps[BEGIN] - steps[INSIDE]).min())
            sure &= scores[:, OUT] - scores[:, tag] + before + np.minimum(other, inside + follows) > 0
        return sure

    def tags(self, rows: np.ndarray) -> np.ndarray:
        """The likeliest tags, by Viterbi's algorithm on the runs between tokens that are surely out."""
        found = np.zeros(len(rows), np.int64)
        if not len(rows):
            return found
        scores = self._scores(rows)
        edges = np.flatnonzero(np.diff(np.concatenate([[True], self._surely_out(scores), [True]]).astype(np.int8)))
        (oo, ob, _), (bo, bb, bi), (io, ib, ii) = self.steps.tolist()
        for low, high in edges.reshape(-1, 2).tolist():
            own = scores[low:high].tolist()
            o, b, i = own[0]
            if low:
                o, b, i = o + oo, b + ob, i + BARRED
            came = []
            for so, sb, si in own[1:]:
                to_o, to_b, to_i = max((o + oo, 0), (b + bo, -1), (i + io, -2)), max((o + ob, 0), (b + bb, -1), (i + ib, -2)), max((o + BARRED, 0), (b + bi, -1), (i + ii, -2))
                came.append((-to_o[1], -to_b[1], -to_i[1]))
                o, b, i = to_o[0] + so, to_b[0] + sb, to_i[0] + si
            if high < len(rows):
                o, b, i = o + oo, b + bo, i + io
            path = [-max((o, 0), (b, -1), (i, -2))[1]]
            for step in reversed(came):
                path.append(step[path[-1]])
            found[low:high] = path[::-1]
        return found

    def spans(self, text: str) -> list[tuple[int, int, str]]:
        tags = self.tags(features(text))
        if not tags.any():
            return []
        found = []
        for tag, token in zip(tags.tolist(), TOKEN.finditer(text)):
            if tag == BEGIN:
                found.append([token.start(), token.end()])
            elif tag == INSIDE:
                found[-1][1] = token.end()
        return [(a, b, TAGGED) for a, b in found]


def examples_of(text: str) -> list[tuple[np.ndarray, list[int]]]:
    """Training examples: the tokens around each secret that a pattern finds, and a part of the text without any."""
    # A pattern's secrets don't overlap, so only the last one that begins before a token can hold it.
    values = [[m.span(group) for m in pattern.finditer(text) if len(m[group]) >= least] for pattern, group, least in PATTERNS.values()]
    values = [v for v in values if v]
    rows, of = features(text), None
    tags = [] if values else [OUT] * len(rows)
    for token in TOKEN.finditer(text) if values else ():
        last = (v[max(0, bisect_right(v, token.start(), key=itemgetter(0)) - 1)] for v in values)
        inside = next((v for v in last if v[0] <= token.start() and token.end() <= v[1]), None)
        tags.append(OUT if inside is None else INSIDE if inside == of else BEGIN)
        of = inside
    cuts: list[list[int]] = []
    for i in np.flatnonzero(tags).tolist():
        if cuts and i - BEFORE <= cuts[-1][1]:
            cuts[-1][1] = i + 1 + AFTER
        else:
            cuts.append([max(0, i - BEFORE), i + 1 + AFTER])
    plain = zlib.crc32(text.encode()) % max(1, len(tags) - PLAIN)
    if tags and not any(tags[plain : plain + PLAIN]):
        cuts.append([plain, plain + PLAIN])
    # A cut must not begin inside a secret.
    return [(rows[a:b], tags[a:b]) for a, b in cuts if tags[a] != INSIDE]


def train_tagger(docs: DataFrame, texts: int = SAMPLE_TEXTS, examples: int = EXAMPLES) -> SecretTagger:
    """Train on parts of about ``texts`` documents, picked by a hash of their text."""

    def gather(batches):
        for batch in slices(batches):
            found = [x for t in batch.column("text").to_pylist() for x in examples_of(t)]
            yield pa.RecordBatch.from_arrays([pa.array([r.tolist() for r, _ in found], pa.list_(pa.list_(pa.int64()))), pa.array([t for _, t in found], pa.list_(pa.int64()))], ["rows", "tags"])

    share = max(1, docs.count() // texts)
    picked = docs.where("text is not null").where(F.pmod(F.xxhash64("text"), F.lit(share)) == 0).select("text")
    found = picked.mapInArrow(gather, "rows array<array<long>>, tags array<long>").distinct()
    found = keep_table(found.withColumn("plain", F.array_max("tags") == OUT), "secret-examples")
    first = lambda plain: found.where(F.col("plain") == plain).orderBy(F.xxhash64("rows"), "tags").limit(examples)
    return SecretTagger().fit([(np.array(r.rows), np.array(r.tags)) for r in first(False).union(first(True)).collect()])


def secret_spans(text: str, tagger: SecretTagger) -> list[tuple[int, int, str]]:
    """All secrets of a text by start and kind; tagged ones only where no pattern found any."""
    sure = pattern_spans(text)
    by_start = sorted(sure)
    ends = list(accumulate((b for _, b, _ in by_start), max, initial=0))
    # Of the secrets that begin before a tagged one ends, none may end after its start.
    more = [s for s in tagger.spans(text) if ends[bisect_left(by_start, s[1], key=itemgetter(0))] <= s[0]]
    return sorted([*sure, *more], key=lambda s: (s[0], KINDS.index(s[2]), s[1]))


def find_secrets(docs: DataFrame, tagger: SecretTagger) -> DataFrame:
    """doc_id and the secrets of every text: an array of kind, start and end in code points, end exclusive.

    A NULL or empty text has none; rows with a NULL or repeated doc_id stay.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tagger)
    span = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])

    def find(batches):
        for batch in slices(batches):
            found = [[{"kind": k, "start": a, "end": b} for a, b, k in secret_spans(t, shared.value)] for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found, pa.list_(span))], ["doc_id", "secrets"])
        _tokens.start()  # the worker may go on with other work

    return docs.select("doc_id", text_or_empty().alias("text")).mapInArrow(find, "doc_id long, secrets array<struct<kind string, start long, end long>>")


def mask_secrets(docs: DataFrame, tagger: SecretTagger) -> DataFrame:
    """The same rows and columns, with every secret in ``text`` replaced by a mask."""
    shared = docs.sparkSession.sparkContext.broadcast(tagger)

    def masked(text: str | None) -> str | None:
        end, parts = 0, []
        for a, b, _ in secret_spans(text or "", shared.value):
            if a >= end:
                parts += [text[end:a], MASK]
            end = max(end, b)
        return "".join([*parts, text[end:]]) if parts else text

    def mask(batches):
        for batch in slices(batches):
            at = batch.schema.get_field_index("text")
            yield batch.set_column(at, "text", pa.array([masked(t) for t in batch.column(at).to_pylist()], pa.string()))
        _tokens.start()  # the worker may go on with other work

    return docs.mapInArrow(mask, docs.schema)


def _listed(kinds: list[str]):
    """The spans of some kinds as kind:start:end, joined by commas."""
    names = ", ".join(f"'{k}'" for k in kinds)
    return F.expr(f"array_join(transform(filter(secrets, s -> s.kind in ({names})), s -> concat_ws(':', s.kind, s.start, s.end)), ',')")


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Secrets of the documents table: counts by pattern, and all spans."""
    docs = read_documents(spark, root)
    found = find_secrets(docs, train_tagger(docs))
    counts = [F.expr(f"cast(size(filter(secrets, s -> s.kind = '{k}')) as long)").alias(f"n_{k}") for k in PATTERNS]
    return found.select("doc_id", *counts, F.sha2(_listed(list(PATTERNS)), 256).alias("base_sha256"), _listed(KINDS).alias("spans"))
