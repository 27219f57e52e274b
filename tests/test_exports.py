"""Loading exported files: repeats, rejected lines and files that come again."""

from __future__ import annotations

import math
import os

from loadprism.plans.exports import UsageTable

DAY = 86_400_000_000
# Made-up export lines: start, end, job, task, machine, then metrics.
FIRST = [
    "0,300,7,1,2,0.5,0.25",
    "0,300,007,1,2,5e-1,.25",  # the same record, written otherwise
    f"{DAY},{DAY + 300},,,,NaN,0.25,,,,,,,,0.125",
    "0,300,seven,1,2,0.5",
    "0,300,7,1,99999999999999999999,0.5",
    "start,end,job",
    "",
]
SECOND = [f"{DAY},{DAY + 300},,,,NaN,0.25,,,,,,,,0.125", "-1,300,8,1,2,1", "-1,300,8,1,2,-0", "-1,300,8,1,2,0.0"]


def _lines(spark, files):
    rows = [(name, line, "x") for name, lines in files.items() for line in lines]
    return spark.createDataFrame(rows, "file_name string, value string, reason string")


def _rows(df):
    keep = ("job_id", "task_index", "machine_id", "start_time", "cpu_mean", "mem_mean", "io_max", "trace_day", "n_lines")
    plain = [tuple("NaN" if isinstance(v, float) and math.isnan(v) else v for v in r) for r in df.select(*keep).collect()]
    return sorted(plain, key=str)


EXPECTED = sorted(
    [
        (7, 1, 2, 0, 0.5, 0.25, None, 0, 2),
        (None, None, None, DAY, "NaN", 0.25, 0.125, 1, 2),
        (8, 1, 2, -1, 1.0, None, None, -1, 1),
        (8, 1, 2, -1, 0.0, None, None, -1, 2),
    ],
    key=str,
)


def test_loads_each_file_once(spark, scratch):
    table = UsageTable(spark, scratch)
    table.load(_lines(spark, {"a.csv": FIRST}))
    assert sorted(r.reason for r in table.rejected().collect()) == ["bad_id", "bad_id", "bad_start_time", "blank"]
    before = dict(table.state.manifest.parts)
    both = _lines(spark, {"a.csv": FIRST, "b.csv": SECOND})
    assert _rows(UsageTable(spark, scratch).load(both)) == EXPECTED
    table = UsageTable(spark, scratch)
    after = dict(table.state.manifest.parts)
    assert before["state/0"] == after["state/0"] and before["state/1"] != after["state/1"]
    assert _rows(table.load(both)) == EXPECTED and table.state.manifest.parts == after
    assert table.rejected().count() + sum(r[-1] for r in EXPECTED) == len(FIRST) + len(SECOND)


def test_load_files_opens_only_new_ones(spark, scratch):
    folder = f"{scratch}/export files"
    os.makedirs(folder)

    def export(name, lines):
        with open(f"{folder}/{name}", "w") as file:
            file.write("\n".join(lines) + "\n")

    table = UsageTable(spark, f"{scratch}/table")
    export("a.csv", FIRST)
    export("a.csv.tmp", FIRST)
    table.load_files(f"{folder}/*.csv")
    export("b.csv", SECOND)
    assert _rows(table.load_files(f"{folder}/*.csv")) == EXPECTED
    assert _rows(table.load_files(f"{folder}/*.csv")) == EXPECTED
    assert table.files().count() == 2


def test_empty_export(spark, scratch):
    table = UsageTable(spark, scratch)
    assert table.load(_lines(spark, {"a.csv": FIRST}).filter("false")).count() == 0
    assert _rows(table.load(_lines(spark, {"a.csv": FIRST, "b.csv": SECOND}))) == EXPECTED
