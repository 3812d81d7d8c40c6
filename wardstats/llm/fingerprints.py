"""Merkle fingerprints of documents.

A text is a tree of sections (parted by blank lines), paragraphs (lines) and
short pieces. Each node's digest covers what is below it, so equal roots mean
equal texts. The fingerprint string lists the pieces under the root with marks
between paragraphs and sections: branches that differ show where an edit is,
and the share of equal pieces tells how alike two texts are.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardstats.llm.corpus import read_documents, text_or_empty

#: Characters in a piece. Pieces start anew in each paragraph, so an edit changes only the rest of its own.
PIECE_CHARS = 48

LOWEST = -(2**63)


def fingerprint(text: Column) -> Column:
    """root:pieces, with "." between paragraphs and "/" between sections."""

    def paragraph(p: Column) -> Column:
        pieces = F.regexp_extract_all(p, F.lit(f"(?s).{{1,{PIECE_CHARS}}}"), F.lit(0))
        return F.concat_ws(" ", F.transform(pieces, lambda x: F.substring(F.md5(x), 1, 7)))

    sections = F.split(text, "\n\n")
    digests = F.transform(sections, lambda s: F.md5(F.concat_ws(".", F.transform(F.split(s, "\n"), lambda p: F.md5(p)))))
    branches = F.transform(sections, lambda s: F.concat_ws(".", F.transform(F.split(s, "\n"), paragraph)))
    return F.concat(F.md5(F.concat_ws("/", digests)), F.lit(":"), F.concat_ws("/", branches))


def likeness(a: Column, b: Column) -> Column:
    """Share of pieces that two fingerprints have in common: 1 for equal roots, 0 for no piece."""
    # Marks with nothing between them, as of empty lines, are no pieces.
    pieces = lambda f: F.array_remove(F.array_distinct(F.split(F.translate(F.substring_index(f, ":", -1), "./", "  "), " +")), "")
    x, y = pieces(a), pieces(b)
    shared = 2 * F.size(F.array_intersect(x, y)) / F.greatest(F.size(x) + F.size(y), F.lit(1))
    return F.when(F.substring_index(a, ":", 1) == F.substring_index(b, ":", 1), 1.0).otherwise(shared)


def differing_sections(a: Column, b: Column) -> Column:
    """Numbers, from 0, of the sections in which two fingerprints differ."""
    x, y = (F.split(F.substring_index(f, ":", -1), "/") for f in (a, b))
    numbers = F.sequence(F.lit(0), F.greatest(F.size(x), F.size(y)) - 1)
    return F.filter(numbers, lambda i: ~F.get(x, i).eqNullSafe(F.get(y, i)))


def with_next(rows: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """Adds next_<column> from the row with the next higher key; the last row gets the first one's.

    Rows are dealt out by ranges of the key. The first row of a range is also
    sent to the range before it, so one shuffle is enough and no task sees
    more than its range. Rows with a NULL key come first; rows with equal keys
    follow each other by their columns.
    """
    spark = rows.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions")) * 2
    keyed = rows.withColumn("_key", F.coalesce(F.col(key), F.lit(LOWEST)))
    found = keyed.agg(F.min("_key"), F.percentile_approx("_key", [i / parts for i in range(1, parts)], 50 * parts)).first()
    bounds = sorted({found[0], *(found[1] or [])} - {None}) or [LOWEST]
    # Ranges are looked up in two steps, which takes the root of their number.
    step = math.isqrt(len(bounds)) + 1
    up_to = lambda values: F.size(F.filter(values, lambda b: b <= F.col("_key")))
    coarse = (up_to(F.array(*map(F.lit, bounds[::step]))) - 1) * step
    part = coarse + up_to(F.slice(F.array(*map(F.lit, bounds)), coarse + 1, F.lit(step))) - 1
    placed = keyed.withColumn("_part", part)
    own = F.struct(F.col("_part").alias("part"), F.lit(False).alias("ghost"))
    before = F.struct(F.pmod(F.col("_part") - 1, F.lit(len(bounds))).alias("part"), F.lit(True).alias("ghost"))
    is_first = F.array_contains(F.array(*map(F.lit, bounds)), F.col("_key"))
    sent = placed.withColumn("_to", F.explode(F.when(is_first, F.array(own, before)).otherwise(F.array(own))))
    order = Window.partitionBy("_to.part").orderBy("_to.ghost", "_key", *columns)
    following = sent.withColumns({f"next_{c}": F.lead(c).over(order) for c in columns})
    return following.where(~F.col("_to.ghost")).drop("_key", "_part", "_to")


def fingerprint_edits(docs: DataFrame) -> DataFrame:
    """Fingerprints of every text and of an edited copy, and how alike they are.

    In the copy, the last half of the text gives way to as much of the start of
    the next document by doc_id. A NULL text is empty. Returns doc_id, n_chars,
    edited_sha256, fingerprint, edited_fingerprint, near_edited and near_next.
    """
    texts = docs.select("doc_id", text_or_empty().alias("text")).withColumn("fingerprint", fingerprint(F.col("text")))
    pairs = with_next(texts, "doc_id", ["text", "fingerprint"]).withColumn("n_chars", F.char_length("text").cast("long"))
    edited = F.expr("concat(substring(text, 1, int(n_chars - n_chars div 2)), substring(next_text, 1, int(n_chars div 2)))")
    made = pairs.select("doc_id", "n_chars", "fingerprint", "next_fingerprint", edited.alias("edited"))
    marked = made.select("*", F.sha2("edited", 256).alias("edited_sha256"), fingerprint(F.col("edited")).alias("edited_fingerprint"))
    return marked.select(
        "doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint",
        likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
        likeness(F.col("fingerprint"), F.col("next_fingerprint")).alias("near_next"),
    )


def document_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint the documents table and its edited copies."""
    return fingerprint_edits(read_documents(spark, root))
