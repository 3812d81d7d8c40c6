"""Delivered CSV files as text, and their records in the feed table layout.

A *landed file* is one row: ``file_id``, ``file_name``, ``feed_kind``,
``snapshot_date``, ``arrived_at`` and ``content``, the file's whole text. A text is
first cut into blocks of whole records, which only takes a count of its quotes: a
line feed ends a record if the quotes before it are even in number. The blocks are
then spread over the cluster and parsed, so that a large file keeps many tasks busy.
"""

from __future__ import annotations

import csv
import io
import re
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardstats.schemas import RATING_HEADERS
from wardstats.sources.csv import CAPACITY_HEADERS, RATING_NEEDED_HEADERS

#: Per feed kind: column name by CSV header, and the headers a file must have.
LAYOUTS = {
    "capacity": ({h: h for h in CAPACITY_HEADERS}, frozenset(CAPACITY_HEADERS)),
    "ratings": (dict(RATING_HEADERS), RATING_NEEDED_HEADERS),
}
MAX_FIELD = 2**31 - 1
BATCH_RECORDS = 10_000
#: Characters that are parsed together, about.
BLOCK_CHARACTERS = 1 << 20
LONE_RETURN = re.compile("\r(?!\n)")


def read_landed_files(spark: SparkSession, paths: Sequence[str], kind: str, snapshot_date: str | None = None) -> DataFrame:
    """CSV files or folders of them as landed files; ratings files need their date.

    A file's id follows from its path, so that a path loaded before is known
    again. Files arrive in order of their modification time.
    """
    if kind == "ratings" and not snapshot_date:
        raise ValueError("ratings files need the date of their snapshot")
    name = F.col("_metadata.file_path")
    return spark.read.text(list(paths), wholetext=True).select(
        F.xxhash64(name).alias("file_id"),
        F.col("_metadata.file_name").alias("file_name"),
        F.lit(kind).alias("feed_kind"),
        F.lit(snapshot_date).cast("string").alias("snapshot_date"),
        F.col("_metadata.file_modification_time").alias("arrived_at"),
        F.col("value").alias("content"),
    )


def _record_end(text: str, start: int, size: int) -> int:
    """The first end of a record that is ``size`` characters or more after another one's end at ``start``."""
    at = start + size
    quoted = text.count('"', start, at) % 2
    while at < len(text):
        if quoted:
            at = text.find('"', at) + 1 or len(text)
            quoted = False
            continue
        feed = text.find("\n", at)
        quote = text.find('"', at, feed if feed >= 0 else len(text))
        if quote < 0:
            return feed + 1 or len(text)
        at, quoted = quote + 1, True
    return len(text)


def record_blocks(content: str | None, size: int = BLOCK_CHARACTERS) -> Iterator[tuple[int, str]]:
    """Parts of a CSV text, each the header and whole records, with the number of the first one."""
    text = (content or "").removeprefix("\ufeff")
    at = end = _record_end(text, 0, 0)
    header, line = text[:end], 1
    while at < len(text) or at == end and line == 1:
        end = _record_end(text, at, size)
        block = text[at:end]
        yield line, header + block
        # Parts between quotes are outside and inside of quoted fields in turn.
        line += sum(part.count("\n") for part in block.split('"')[::2])
        if end == len(text):
            return
        at = end


def parse_records(content: str | None, needed: frozenset[str], first_line: int = 1) -> tuple[list[str], list[list[str]], str | None]:
    """Header, records and, for a file that cannot be used, the reason."""
    csv.field_size_limit(MAX_FIELD)
    text = (content or "").removeprefix("\ufeff")
    # A carriage return without a line feed is a character like any other; the parser takes it as a line's end.
    stand_in = None
    if LONE_RETURN.search(text):
        stand_in = next(c for c in map(chr, range(0xE000, 0xF900)) if c not in text)
        text = LONE_RETURN.sub(stand_in, text)
    try:
        # Lines are cut at line feeds only; the parser takes CR LF as one end.
        records = list(csv.reader(io.StringIO(text, newline="\n")))
    except csv.Error as error:
        return [], [], f"unreadable record: {error}"
    if stand_in:
        records = [[field.replace(stand_in, "\r") for field in record] for record in records]
    header, rows = (records[0], records[1:]) if records else ([], [])
    missing = sorted(needed - set(header))
    if missing:
        return header, [], f"missing columns: {', '.join(missing)}"
    long = next((i for i, r in enumerate(rows, first_line) if len(r) > len(header)), None)
    return header, rows, f"line {long} is longer than the header" if long else None


def feed_rows(files: DataFrame, kind: str, block: int = BLOCK_CHARACTERS) -> DataFrame:
    """Records of landed files of one kind: file_id, line_no, the feed's columns as text, and problem.

    A file that cannot be used gives rows with only ``problem`` set, one for each
    block that has one, and may give records too.
    Columns are found by header name; fields missing at a record's end are NULL.
    """
    columns, needed = LAYOUTS[kind]
    fields = [("file_id", pa.int64()), ("line_no", pa.int64()), *((c, pa.string()) for c in columns.values()), ("problem", pa.string())]
    schema = pa.schema(fields)

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file_id, first, text in zip(batch.column("file_id").to_pylist(), batch.column("line_no").to_pylist(), batch.column("text")):
                header, rows, problem = parse_records(text.as_py(), needed, first)
                if problem:
                    yield pa.RecordBatch.from_pylist([{"file_id": file_id, "line_no": first, "problem": problem}], schema)
                    continue
                places = {column: header.index(name) for name, column in columns.items() if name in header}
                for at in range(0, len(rows), BATCH_RECORDS):
                    part = rows[at : at + BATCH_RECORDS]
                    found = {c: [r[i] if i < len(r) else None for r in part] for c, i in places.items()}
                    found |= {"file_id": [file_id] * len(part), "line_no": range(first + at, first + at + len(part))}
                    yield pa.RecordBatch.from_arrays([pa.array(found.get(n, [None] * len(part)), t) for n, t in fields], schema=schema)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file_id, content in zip(batch.column("file_id").to_pylist(), batch.column("content")):
                for line, text in record_blocks(content.as_py(), block):
                    yield pa.RecordBatch.from_pylist([{"file_id": file_id, "line_no": line, "text": text}])

    ddl = ", ".join(f"`{n}` {'bigint' if t == pa.int64() else 'string'}" for n, t in fields)
    landed = files.where(F.col("feed_kind") == kind).select("file_id", "content")
    blocks = landed.mapInArrow(cut, "file_id bigint, line_no bigint, text string")
    return blocks.repartition("file_id", "line_no").mapInArrow(parse, ddl)
