"""From raw documents to packed training windows.

Each stage takes the documents that the one before kept; ``run`` writes every
stage's result to the shared checkpoint folder and reads it for the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardstats.llm.corpus import keep_table, read_documents, tokenizer_path
from wardstats.llm.decontamination import drop_leaks
from wardstats.llm.ngram_join import drop_similar
from wardstats.llm.packing import pack_documents
from wardstats.llm.secrets import mask_secrets, train_tagger
from wardstats.llm.toxicity import drop_toxic
from wardstats.sources.tables import read_table


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the labelled examples do not mark as toxic."""
    return drop_toxic(docs, read_table(spark, sf_dir, "labels"))


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of similar ones: five-word shingles, similarity 0.8 or more."""
    return drop_similar(docs, words=5, percent=80)


def without_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no passage of a benchmark item."""
    return drop_leaks(docs, read_table(spark, sf_dir, "benchmark"))


def with_masked_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with secrets in their texts masked."""
    return mask_secrets(docs, train_tagger(docs)).withColumn("n_chars", F.char_length("text").cast("long")).select(docs.columns)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents' token ids in training windows, a row per piece."""
    return pack_documents(docs, tokenizer_path("word_bpe_49k.json"), end_id=2)


STAGES = [
    ("toxicity", without_toxic),
    ("near duplicates", without_near_duplicates),
    ("decontamination", without_benchmark_passages),
    ("secrets", with_masked_secrets),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = keep_table(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
