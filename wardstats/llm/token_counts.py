"""Token counts of whole texts without a shuffle of words.

A piece-level BPE with "▁" for the space never merges across a space or a line
break, so a text's count is the sum over its words. Lengths of frequent words
are broadcast once in a small table; a worker encodes the others with the
library and remembers them for its later texts.
"""

from __future__ import annotations

import re
from collections import Counter
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from wardstats.llm.corpus import read_documents, slices, text_or_empty, tokenizer_path

#: Spaces or a line break, with the word after them.
WORDS = re.compile(r" +[^ \n]*|\n[^ \n]*")
#: Words in the broadcast table, and texts that they are gathered from. They
#: set how often a worker has to encode, never what is counted.
FREQUENT_WORDS = 50_000
SAMPLE_TEXTS = 2_000
#: Words that a worker remembers besides, before it starts afresh.
CACHE_WORDS = 500_000


class WordLengths:
    """Token counts of words, encoded on demand."""

    def __init__(self, model_file: str):
        self.model = SentencePieceProcessor(model_file=model_file)
        pieces = [self.model.id_to_piece(i) for i in range(self.model.get_piece_size())]
        if any("▁" in p.lstrip("▁") or "\n" in p for p in pieces):
            raise ValueError(f"{model_file} has pieces that span words; counts cannot be added up by word")
        self.known: dict[str, int] = {}

    def encode(self, words: list[str]) -> list[int]:
        # The library puts a space before each text. A word brings its own
        # space; before a line break the one put there counts as a token.
        found = self.model.encode([w[1:] if w[0] == " " else w for w in words], num_threads=1)
        return [1 if w == " " else len(ids) - (w[0] == "\n") for w, ids in zip(words, found)]

    def count(self, texts: list[str], frequent: dict[str, int]) -> list[int]:
        if len(self.known) > CACHE_WORDS:
            self.known.clear()
        known = self.known
        by_text = [split_words(t) for t in texts]
        missing = list({w for words in by_text for w in words if w not in frequent and w not in known})
        known.update(zip(missing, self.encode(missing)))
        return [sum(frequent[w] if w in frequent else known[w] for w in words) for words in by_text]


def split_words(text: str) -> list[str]:
    return WORDS.findall(" " + text.replace("▁", " ")) if text else []


@lru_cache(maxsize=2)
def word_lengths(model_file: str) -> WordLengths:
    return WordLengths(model_file)


def frequent_word_lengths(texts: DataFrame, model_file: str) -> dict[str, int]:
    """Token counts of the most frequent words among a few texts."""

    def count(batches):
        words: Counter[str] = Counter()
        for batch in slices(batches):
            for text in batch.column("text").to_pylist():
                words.update(split_words(text))
        top = [w for w, _ in words.most_common(FREQUENT_WORDS)]
        yield pa.RecordBatch.from_pydict({"word": pa.array(top, pa.string()), "n": pa.array(word_lengths(model_file).encode(top), pa.int64())})

    sample = texts.limit(SAMPLE_TEXTS).coalesce(1)
    return {r.word: r.n for r in sample.mapInArrow(count, "word string, n long").collect()}


def count_tokens(docs: DataFrame, model_file: str, limit: int = 4096) -> DataFrame:
    """Bytes and tokens of every text, and whether it has over ``limit`` tokens.

    Takes doc_id and text, returns doc_id, n_bytes, n_tokens, over_limit. A
    NULL text counts as empty, with no tokens; rows with a NULL or repeated
    doc_id stay as they are; other columns are ignored.
    """
    texts = docs.select("doc_id", text_or_empty().alias("text"))
    frequent = docs.sparkSession.sparkContext.broadcast(frequent_word_lengths(texts.select("text"), model_file))

    def count(batches):
        for batch in slices(batches):
            counts = word_lengths(model_file).count(batch.column("text").to_pylist(), frequent.value)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("n_bytes"), pa.array(counts, pa.int64())], ["doc_id", "n_bytes", "n_tokens"])

    sized = texts.withColumn("n_bytes", F.octet_length("text").cast("long"))
    counted = sized.mapInArrow(count, "doc_id long, n_bytes long, n_tokens long")
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def document_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Token counts of the documents table."""
    return count_tokens(read_documents(spark, root), tokenizer_path("piece_bpe_32k.model"))
