"""Loading delivered CSV files from their text."""

import csv
import io
import random

from pyspark.sql import functions as F
from wardstats.sources.csv import CAPACITY_HEADERS
from wardstats.sources.landed import feed_rows, parse_records, record_blocks


def _text(header, rows, **form):
    out = io.StringIO()
    csv.writer(out, **form).writerows([header, *([r.get(h, "") for h in header] for r in rows)])
    return out.getvalue()


def _capacity(hospital, week, beds, name="North, \"Old\"\nWing"):
    """A made-up capacity row."""
    return {"hospital_pk": hospital, "collection_week": week, "all_adult_hospital_beds_7_day_avg": beds, "hospital_name": name, "state": "CA"}


def test_records_keep_their_text():
    text = '\ufeffa,b\r\n"1,""x""\n2", y\r\n3\r\n'
    assert parse_records(text, frozenset("ab")) == (["a", "b"], [['1,"x"\n2', " y"], ["3"]], None)
    assert parse_records("a\n1\n", frozenset("ab"))[2] == "missing columns: b"
    assert parse_records("a,b\n1,2\n1,2,3\n", frozenset("ab"))[2] == "line 2 is longer than the header"
    assert parse_records(None, frozenset("a"))[2] == "missing columns: a"


def test_a_lone_carriage_return_is_part_of_its_field():
    assert parse_records("a,b\n1\r2,3\r\r\n4,\"5\r6\r\n7\"\n", frozenset("ab")) == (["a", "b"], [["1\r2", "3\r"], ["4", "5\r6\r\n7"]], None)


def test_blocks_give_the_records_of_the_whole_text():
    draw = random.Random(4)
    pieces = ["a", "é", '""', ",", "\n", "\r\n", "\r", " "]
    for _ in range(300):
        fields = lambda: [f'"{"".join(draw.choices(pieces, k=draw.randint(0, 6)))}"' if draw.random() < 0.5 else draw.choice(["", "x", "y z"]) for _ in range(3)]
        end = draw.choice(["\n", "\r\n"])
        text = draw.choice(["", "\ufeff"]) + end.join(["a,b,c", *(",".join(fields()) for _ in range(draw.randint(0, 9)))]) + draw.choice(["", end])
        header, rows, _ = parse_records(text, frozenset())
        blocks = [(line, parse_records(block, frozenset(), line)) for line, block in record_blocks(text, draw.choice([1, 7, 30]))]
        assert [r for _, (_, part, _) in blocks for r in part] == rows
        assert all(h == header for _, (h, _, _) in blocks)
        assert [line for line, _ in blocks] == [1 + sum(len(part) for _, (_, part, _) in blocks[:k]) for k in range(len(blocks))]
    assert list(record_blocks(None)) == [(1, "")]


def test_one_large_file_is_parsed_by_many_tasks(spark):
    rows = [_capacity(f"{i:06d}", "2022-08-26", str(i)) for i in range(3000)]
    text = _text(CAPACITY_HEADERS, rows)
    files = spark.createDataFrame([(1, "capacity", text), (2, "capacity", text + ",".join("x" * 40) + "\n")], "file_id long, feed_kind string, content string")
    found = feed_rows(files, "capacity", block=20_000)
    one = found.where("file_id = 1").orderBy("line_no").select("line_no", "hospital_pk", "hospital_name").collect()
    assert [tuple(r) for r in one] == [(i + 1, f"{i:06d}", 'North, "Old"\nWing') for i in range(3000)]
    assert found.where("problem is not null").select("problem").first()[0] == "line 3001 is longer than the header"
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # else small tasks are put together
    assert found.where("file_id = 1").select(F.spark_partition_id()).distinct().count() > 2
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
