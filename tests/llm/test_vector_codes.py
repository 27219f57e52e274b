"""Vector codes against k-means that compares every part with every entry."""

from __future__ import annotations

import math
import random

from loadprism.llm.vector_codes import encode_vectors


def _plain(rows):
    kept = [(i, [math.floor(1024 * x) for x in v]) for i, _, v in rows if v and all(x is not None and math.isfinite(x) for x in v)]
    kept.sort()
    size = len(kept[0][1]) // 4

    def parts(vector):
        return [vector[k * size : (k + 1) * size] for k in range(4)]

    books = [[parts(v)[k] for _, v in kept[:256]] for k in range(4)]

    def assign():
        out = []
        for _, v in kept:
            scores = [[(sum((a - b) ** 2 for a, b in zip(p, e)), n) for n, e in enumerate(book)] for p, book in zip(parts(v), books)]
            out.append([min(s) for s in scores])
        return out

    for _ in range(4):
        found = assign()
        for k in range(4):
            for entry in range(len(books[k])):
                members = [parts(v)[k] for (_, v), f in zip(kept, found) if f[k][1] == entry]
                if members:
                    books[k][entry] = [sum(c) // len(members) for c in zip(*members)]
    codes = [(i, bytes(n for _, n in f), sum(d for d, _ in f)) for (i, _), f in zip(kept, assign())]
    return codes, books


def test_encode_vectors(spark):
    draw = random.Random(6)
    centres = [[draw.uniform(-1, 1) for _ in range(8)] for _ in range(20)]
    rows = [(n, draw.choice([1, 2, None]), [c + draw.gauss(0, 0.1) for c in draw.choice(centres)]) for n in range(400)]
    rows += [(400 + n, 1, draw.choice([rows[3][2], [0.0] * 8, [0.25] * 8])) for n in range(60)]  # ties and repeats
    odd = [None, [None, *[1.0] * 7], [math.nan, *[1.0] * 7], [math.inf, *[1.0] * 7], []]
    rows += [(-n, 1, v) for n, v in enumerate(odd)] + [rows[9]]
    table = spark.createDataFrame([(*r, 5) for r in rows], "vec_id long, label int, embedding array<double>, code int").repartition(3)
    for part in (rows, rows[:90]):  # more and fewer vectors than entries
        found, books = encode_vectors(table.join(spark.createDataFrame([(r[0],) for r in part], "vec_id long").distinct(), "vec_id"))
        kept = [r for r in rows if r[0] in {p[0] for p in part}]
        codes, expected = _plain(kept)
        assert sorted((r.vec_id, bytes(r.code), r.error) for r in found.collect()) == codes
        assert books.tolist() == expected
    assert encode_vectors(table.filter("false"))[0].count() == 0
