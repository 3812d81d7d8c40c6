"""Reading corpus tables and small helpers that the text operators share."""

from __future__ import annotations

import os
import tempfile
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardstats.session import scratch_path
from wardstats.sources.tables import read_table

#: Rows and bytes that a task handles at once, so that memory does not grow with the partition.
SLICE_ROWS, SLICE_BYTES = 256, 16 << 20


def read_documents(spark: SparkSession, root: str) -> DataFrame:
    """The documents table: doc_id, text, lang, source, n_chars."""
    return read_table(spark, root, "documents")


def text_or_empty(column: str = "text") -> Column:
    """A text column with NULL read as the empty text."""
    return F.coalesce(F.col(column), F.lit(""))


def tokenizer_path(name: str) -> str:
    """A tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Give a local session without a checkpoint folder one of its own.

    On a cluster the folder must be shared, so there it has to be set.
    """
    context = spark.sparkContext
    if not context.getCheckpointDir() and context.master.startswith("local["):
        context.setCheckpointDir(tempfile.mkdtemp(prefix="corpus-checkpoint-"))


def keep_table(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and read it back.

    The result no longer depends on what computed it: a lost executor costs
    neither the rows nor the order they were written in.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    path = scratch_path(spark, name)
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@lru_cache(maxsize=1)
def kept_by_worker(make: Callable, *args):
    """``make(*args)``, kept between a worker's tasks until it needs another such large object."""
    return make(*args)


def slices(batches: Iterable[pa.RecordBatch], rows: int = SLICE_ROWS) -> Iterator[pa.RecordBatch]:
    """Arrow batches cut into pieces of at most ``rows`` rows, and fewer if they are long."""
    for batch in batches:
        at = 0
        while at < batch.num_rows:
            part = batch.slice(at, rows)
            while part.num_rows > 1 and part.nbytes > SLICE_BYTES:
                part = part.slice(0, part.num_rows // 2)
            yield part
            at += part.num_rows
