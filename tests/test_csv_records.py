"""Files cut into many blocks give the records and line numbers that a plain reader gives."""

import csv
import random

import pytest

from rxlake.sources.csv_records import read_records
from rxlake.sources.patient_files import read_lines_by_position

FIELDS = ["a", "b", "c"]
# made up for the test: commas, quotes, line breaks and blank lines within and between records
VALUES = ["plain", "", " spaced ", "with, comma", 'a "quoted" word', "two\nlines", "blank\n\nwithin", "é日本", '"', "x" * 300]


@pytest.fixture
def small_blocks(spark):
    names = ["spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes"]
    before = {name: spark.conf.get(name) for name in names}
    spark.conf.set(names[0], "700")
    spark.conf.set(names[1], "1")
    yield
    for name, value in before.items():
        spark.conf.set(name, value)


@pytest.mark.parametrize("end", ["\n", "\r\n"])
def test_records_of_split_files(spark, tmp_path, small_blocks, end):
    picks, expected = random.Random(2), {}
    for name, count in (("one.csv", 400), ("two.csv", 3), ("head.csv", 0)):
        with open(tmp_path / name, "w", newline="", encoding="utf-8") as file:
            writer = csv.writer(file, lineterminator=end)
            writer.writerow(FIELDS)
            for line in range(2, count + 2):
                row = picks.choices(VALUES, k=3)
                writer.writerow(row)
                expected[name, line] = tuple(value or None for value in row)
                if line % 50 == 0:
                    file.write(end)
    lines = read_lines_by_position(spark, str(tmp_path), FIELDS)
    got = {(r.source_file, r.line_no): (r.a, r.b, r.c) for r in lines.collect()}
    assert got == expected
    assert spark.read.text(str(tmp_path)).rdd.getNumPartitions() > 20
    assert read_records(spark, str(tmp_path)).count() == len(expected) + 3


def test_short_and_long_lines(spark, tmp_path):
    (tmp_path / "f.csv").write_text("a,b,c\n1\n1,2,3,4\n,,\n", encoding="utf-8")
    got = read_lines_by_position(spark, str(tmp_path), FIELDS).orderBy("line_no").collect()
    assert [tuple(r)[1:] for r in got] == [(2, "1", None, None), (3, "1", "2", "3"), (4, None, None, None)]
