"""CSV files cut into many byte ranges, against Python's own reader, and cells that must come back unchanged."""

import csv
import random

import pytest
from pyspark.sql import types as T

from quire.sources.csv import csv_records, read_csv_records, read_csv_text, write_csv

TEXTS = T.StructType([T.StructField(name, T.StringType()) for name in ("a", "b", "c")])
# Made up for the test: cells that a careless reader or writer would change.
CELLS = ["plain", "", "a,b", "line\nbreak", "carriage\r\nreturn", "\n\n\n", ' said "so" ', '"', '""', '",\n"', "  both ends  ", "\ttab\t", "é漢🙂",
         "back\\slash", "#no comment", "long " * 30, "\nstarts", "ends\n", "'"]


@pytest.fixture
def tiny_ranges(spark):
    """Files are read in ranges of 50 bytes."""
    before = {name: spark.conf.get(name) for name in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    for name, value in zip(before, ("50", "0"), strict=True):
        spark.conf.set(name, value)
    yield
    for name, value in before.items():
        spark.conf.set(name, value)


def write_file(spark, path, text):
    out = spark._jvm.org.apache.hadoop.fs.Path(path)
    stream = out.getFileSystem(spark._jsc.hadoopConfiguration()).create(out, True)
    stream.write(bytearray(text.encode()))
    stream.close()


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_every_range_gives_its_records(spark, scratch, tiny_ranges, line_end):
    pick, want = random.Random(3), []
    for i in range(3):
        rows = [[pick.choice(CELLS) for _ in range(3)] for _ in range(120)]
        lines = [",".join('"' + x.replace('"', '""') + '"' if set(x) & set(',"\r\n') or not x else x for x in row) for row in rows]
        write_file(spark, f"{scratch}/{i}.csv", line_end.join(["a,b,c", *lines[:60], "", *lines[60:]]) + pick.choice(["", line_end]))
        assert [row for row in csv.reader(line_end.join(lines).splitlines(keepends=True))] == rows
        want += map(tuple, rows)
    assert csv_records(spark, scratch).rdd.getNumPartitions() > 100
    got = [tuple(row) for row in read_csv_text(spark, scratch, TEXTS).collect()]
    assert sorted(got) == sorted(want)


def test_cells_come_back_unchanged(spark, scratch):
    rows = [(cell, None, cell * 2) for cell in CELLS]
    write_csv(spark.createDataFrame(rows, TEXTS), scratch)
    assert sorted(map(tuple, read_csv_text(spark, scratch, TEXTS).collect())) == sorted(rows)


def test_stray_and_open_quotes_spoil_their_own_record_only(spark, scratch, tiny_ranges):
    schema = T.StructType([T.StructField("n", T.IntegerType()), T.StructField("text", T.StringType())])
    write_file(spark, f"{scratch}/odd.csv", 'n,text\n1,6 ft 2"x4" board\n2,"fine"\nthree,"no\nnumber"\n4,fine\n5,"never closed\n6,lost\n')
    good, bad = read_csv_records(spark, scratch, schema)
    assert sorted(map(tuple, good.collect()))[:3] == [(1, '6 ft 2"x4" board'), (2, "fine"), (4, "fine")]
    assert 'three,"no\nnumber"' in [row["raw_line"] for row in bad.collect()]


def test_empty_files_have_no_records(spark, scratch):
    write_file(spark, f"{scratch}/header.csv", "a,b,c\r\n")
    write_file(spark, f"{scratch}/empty.csv", "")
    assert read_csv_text(spark, scratch, TEXTS).collect() == []
