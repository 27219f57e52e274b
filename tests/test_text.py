"""Java-layout double text, the text outputs and the saved-centroid reader."""

from __future__ import annotations

import decimal
import math
import random
import struct

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from loadprism.functions.text import java_double_text
from loadprism.operators import render
from loadprism.plans.profiling import profile
from loadprism.sinks import write_text_lines
from loadprism.sources.centroid_text import parse_saved_centroids
from loadprism.sources.lines import parse_usage_lines

# A saved centroid line made up for the test in the saved layout.
SAVED_LINE = "(11,[[4.5E8,0.0125,0.25,0.03,0.0625,0.0075,1.5E-4,2.25E-5,3.5E-7,4.0E-6,5.125E-4,2.0]])"


def java_text(x: float) -> str:
    """Brute-force reference: Python's shortest repr laid out as Java does."""
    if math.isnan(x):
        return "NaN"
    if math.isinf(x):
        return "Infinity" if x > 0 else "-Infinity"
    if x == 0:
        return "-0.0" if math.copysign(1, x) < 0 else "0.0"
    sign, digits, exp = decimal.Decimal(repr(x)).as_tuple()
    ds = "".join(map(str, digits)).rstrip("0") or "0"
    e = len(digits) - 1 + exp
    s = "-" if sign else ""
    if 1e-3 <= abs(x) < 1e7:
        if e >= 0:
            return f"{s}{ds[: e + 1].ljust(e + 1, '0')}.{ds[e + 1:] or '0'}"
        return f"{s}0.{'0' * (-e - 1)}{ds}"
    return f"{s}{ds[0]}.{ds[1:] or '0'}E{e}"


def test_java_double_text_matches_shortest_layout(spark):
    rng = random.Random(7)
    values = [6.0e8, 2.38425e-7, 0.00193675, 2.0, 1e7, 9999999.5, 1e-3, 9.99e-4, 0.1 + 0.2, 1 / 3, -0.0, 0.0,
              float("nan"), float("inf"), 2.82879384806159e17, 1e23, 123456789012.0, -1234.5]
    for _ in range(3000):
        values.append(rng.random() * 10 ** rng.randint(-9, 14))
        values.append(struct.unpack("d", struct.pack("Q", rng.getrandbits(62)))[0])
    df = spark.createDataFrame([(v,) for v in values], "x double")
    bad = [(r.x, r.s) for r in df.select("x", java_double_text(F.col("x")).alias("s")).collect() if r.s != java_text(r.x)]
    assert bad == []


def test_saved_line_reads_back_and_renders_the_same(spark):
    lines = spark.createDataFrame([("/r/run-2026-10-03/part-00000", 1, SAVED_LINE)], "file_name string, line_no bigint, value string")
    (v,) = parse_saved_centroids(lines).collect()
    assert (v.cluster_id, v.duration, v.job_class, v.run, v.vector_index) == (11, 4.5e8, 2, "run-2026-10-03", 0)
    cents = parse_saved_centroids(lines).withColumn("n_jobs", F.lit(1))
    (line,) = render.class_centroids_text(cents).collect()
    assert line.value == SAVED_LINE


@pytest.mark.parametrize(
    "bad",
    [
        "(1,[[1,2,3]])",
        "(x,[[1,2,3,4,5,6,7,8,9,10,11,12]])",
        "(1,[[1,2,3,4,5,6,7,8,9,10,11,12],[1,2,3,4,5,6,7,8,9,10,11,12]])",
        "(1,[[1,2,3,4,5,6,7,8,9,10,11,abc]])",
        "(1,[[1,2,3,4,5,6,7,8,9,10,11,Infinity]])",
        "",
    ],
)
def test_malformed_saved_line_fails(spark, bad):
    good = "(1,[[1,2,3,4,5,6,7,8,9,10,11,1.0], [1,2,3,4,5,6,7,8,9,10,11,NaN]])"
    lines = spark.createDataFrame([("/r/run-1/p", 1, good), ("/r/run-1/p", 2, bad)], "file_name string, line_no bigint, value string")
    with pytest.raises(PySparkException):
        parse_saved_centroids(lines).collect()


def test_two_vectors_per_line_and_nan_class(spark):
    good = "(1,[[1,2,3,4,5,6,7,8,9,10,11,1.0], [1,2,3,4,5,6,7,8,9,10,NaN,NaN]])"
    lines = spark.createDataFrame([("/r/run-1/p", 1, good)], "file_name string, line_no bigint, value string")
    rows = parse_saved_centroids(lines).orderBy("vector_index").collect()
    assert [r.vector_index for r in rows] == [0, 1] and rows[0].job_class == 1 and rows[1].job_class is None
    assert math.isnan(rows[1].io_max)


def test_layouts(spark):
    windows = spark.createDataFrame(
        [(7, 0, 300, 300, *([0.5] * 10), 2, 2)],
        "job_id bigint, start_time bigint, end_time bigint, duration bigint, "
        + ", ".join(f"{m} double" for m in ("cpu_mean", "cpu_max", "mem_mean", "mem_max", "mem_assigned", "cache_total", "cache_unmapped", "disk_space_mean", "io_mean", "io_max"))
        + ", n_records bigint, window_class int",
    )
    (w,) = render.job_windows_text(windows).collect()
    assert w.value == "(7,0,300,[7.0,0.0,300.0,300.0," + ",".join(["0.5"] * 10) + ",2.0])"
    counts = spark.createDataFrame([(3, 4410)], "job_class int, n_jobs bigint")
    assert render.class_counts_text(counts).collect()[0].value == "(3.0,4410)"


def test_text_writer_refuses_existing_folder(spark, scratch):
    lines = spark.createDataFrame([("a",), ("b",)], "value string")
    out = f"{scratch}/out"
    write_text_lines(lines, out)
    assert sorted(r.value for r in spark.read.text(out).collect()) == ["a", "b"]
    with pytest.raises(Exception):
        write_text_lines(lines, out)


def _vec(values):
    return "[" + ",".join(java_text(float(v)) for v in values) + "]"


def test_saved_centroids_match_python_parse(spark, data_root):
    import re

    from loadprism.plans import entrypoints as q
    from tests.compare import duckdb_rows

    sf = f"{data_root}/sf0.01"
    _, lines = duckdb_rows(sf, "SELECT file_name, line_no, value FROM saved_centroid_lines")
    expected = []
    for file_name, line_no, value in lines:
        m = re.fullmatch(r"\((-?\d+),\[\[(.*)\]\]\)", value)
        assert m
        run = re.search(r"(run-[^/]*)", file_name).group(1)
        for i, vec in enumerate(m.group(2).split("], [")):
            nums = [float(x) for x in vec.split(",")]
            cls = None if math.isnan(nums[11]) else int(nums[11])
            expected.append((file_name, line_no, i, run, int(m.group(1)), *nums[:11], cls))
    got = [tuple(r) for r in q.saved_centroids(spark, sf).collect()]
    from tests.compare import assert_rows_match

    assert_rows_match(got, expected, rel=0)


def test_empty_job_id_is_zero_inside_the_brackets(spark):
    values = ("0,300,,0,0,1", "0,300,07,0,0,1", "0,300,x,0,0,1")  # made-up export lines
    lines = spark.createDataFrame([("/x/a.csv", v) for v in values], "file_name string, value string")
    windows = profile(parse_usage_lines(lines).drop("file_name")).windows
    heads = {r.value.rpartition("[")[0] + "[" + r.value.rpartition("[")[2].split(",")[0] for r in render.job_windows_text(windows).collect()}
    assert heads == {"(,0,300,[0.0", "(07,0,300,[7.0", "(x,0,300,[NaN"}
