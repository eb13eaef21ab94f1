"""CSV export parsing: malformed lines, quoting, repeated headers, zero-fill."""

from __future__ import annotations

import pytest
from cohortlab.sources.files import read_export_lines

# Every export line in these tests is made up for the test; several are
# deliberately malformed (short, long, or with text in number fields).
HEADER = ",".join(["C%d" % i for i in range(28)])


def _raw(spark, folder, lines):
    rows = [(f"{folder}part-0.csv", i + 1, line) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "file_name string, line_no long, line string")


def _box_line(**over):
    fields = ["1", "2", "AAA", "City", "7", "Name", "G", "", "12:00"] + ["1"] * 19
    for k, v in over.items():
        fields[int(k[1:])] = v
    return ",".join(fields)


def _write_files(base, files):
    for name, text in files.items():
        (base / name).parent.mkdir(parents=True, exist_ok=True)
        (base / name).write_bytes(text.encode())


@pytest.mark.parametrize("split", ["300b", "1m"])
def test_lines_of_split_files_are_numbered(spark, tmp_path, split):
    texts = {
        "all_seasons/part-0.csv": 'h,name,t,a,height\r\n0,"Ann, B",X,1,190.5\r\n\r\n1,Cy,Y,2,201\n',
        "all_seasons/a b+c%20é.csv": "".join(f"{i},{'x' * (i * 7 % 90)}\n" for i in range(500)) + "no line ending",
        "player_data/all_seasons/deep.csv": "\n\n",
        "player_data/empty.csv": "",
        "other/ignored.csv": "1\n",
        "ignored.csv": "1\n",
    }
    _write_files(tmp_path / "in", texts)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", split)
    try:
        lines = read_export_lines(spark, str(tmp_path / "in"), ["all_seasons", "player_data"])
        got = sorted((r.file_name, r.line_no, r.line) for r in lines.collect())
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    expected = []
    for name in list(texts)[:3]:
        rows = texts[name].replace("\r\n", "\n").removesuffix("\n").split("\n")
        expected += [(name, i, line) for i, line in enumerate(rows, 1)]
    assert got == sorted(expected)
