import pytest
from pyspark.sql.types import LongType, StringType, StructField, StructType

#: Texts made up for the tests: odd ones, repeated ones and a long one.
TEXTS = [
    None, "", " ", "a", "  a  b\n\n c \n", "Don't stop, it's 5.30 p.m.\n\nNext section.", "x　y\x85z\x1c! !", "▁a a▁b", "<|endoftext|> and <s>",
    "été ½ 中文", "\ta\r\nb", "one two three", "one two three", "word " * 3000,
]


def documents(spark, texts):
    """Documents with a NULL id first, a repeated id last, and columns that clash with results."""
    ids = [None, *range(1, len(texts) - 1), len(texts) - 2][: len(texts)]
    schema = StructType([StructField("doc_id", LongType()), *(StructField(c, StringType()) for c in ("text", "source", "n_tokens", "score", "start"))])
    return spark.createDataFrame([(i, t, "s" if i else None, "x", "x", "x") for i, t in zip(ids, texts)], schema)


@pytest.fixture
def odd_documents(spark):
    return documents(spark, TEXTS)


@pytest.fixture
def no_documents(spark):
    return documents(spark, TEXTS).where("false")
