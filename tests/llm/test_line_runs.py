"""Repeated lines against a plain count over all documents."""

from __future__ import annotations

import random
from collections import defaultdict

from loadprism.llm.line_runs import LineRuns, drop_repeated_lines

WHITE = " \t\n\x0b\x0c\r"


def _key(line: str) -> str:
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in line.strip(WHITE))


def _expected(rows):
    holders = defaultdict(list)
    for doc_id, text in rows:
        for key in {_key(line) for line in (text or "").split("\n")}:
            if len(key) >= 20:
                holders[key].append(doc_id)
    keeper = {k: max((d for d in ids if d is not None), default=None) for k, ids in holders.items() if len(ids) >= 3}
    out = []
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        kept = [line for line in lines if _key(line) not in keeper or keeper[_key(line)] == doc_id]
        out.append((doc_id, "\n".join(kept), len(lines), len(lines) - len(kept)))
    return sorted(out, key=str)


def _rows():
    draw = random.Random(2)
    common = [f"{n} A line that SEVERAL documents hold, É {'x' * n}" for n in range(12)]
    odd = ["", " ", "short", "exactly twenty chars", "\x0b\texactly TWENTY chars\r", " exactly twenty chars"]
    rows = []
    for doc_id in range(60):
        lines = [draw.choice([*common, *odd, f"only document {doc_id} holds this line"]) for _ in range(draw.randrange(12))]
        rows.append((doc_id, "\n".join(lines)))
    rows += [(60, None), (61, ""), (None, "\n".join(common)), rows[7], rows[8], (62, "\n".join(common * 300))]
    return rows


def test_drop_repeated_lines(spark, scratch):
    rows = _rows()
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, line long").repartition(4)
    for batches in (1, 6):  # six batches fill a level, whose runs are merged
        found = drop_repeated_lines(docs, f"{scratch}/{batches}", batches)
        assert sorted([tuple(r) for r in found.collect()], key=str) == _expected(rows)
    assert drop_repeated_lines(docs.filter("false"), f"{scratch}/none").count() == 0


def test_runs_stay_for_later_batches(spark, scratch):
    docs = spark.createDataFrame([(n, "The same line stands in every one") for n in range(9)], "doc_id long, text string")
    for number in range(9):
        runs = LineRuns(spark, scratch)  # as a later session would find them
        runs.add(docs.filter(f"doc_id = {number}"), f"day-{number}")
        runs.add(docs, f"day-{number}")  # added before: changes nothing
    assert [(r.documents, r.keeper) for r in runs.repeated().collect()] == [(9, 8)]
    assert sorted(name.split("/")[0] for name in runs.manifest.parts) == ["0", "1", "1"]
