"""Near-duplicate groups against a comparison of all pairs."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np

from loadprism.llm import weighted_minhash as near


def _texts():
    draw = random.Random(21)
    words = [f"word{n}" for n in range(3000)]

    def text(n):
        return draw.choices(words, k=n)

    def edited(base, edits):
        out = list(base)
        for _ in range(edits):
            out[draw.randrange(len(out))] = draw.choice(words)
        return out

    base, passage = text(150), text(60)
    texts = [edited(base, draw.randrange(6)) for _ in range(90)]  # copies of one text, less like each other
    texts += [text(40) + passage + text(40) for _ in range(30)]  # a shared passage makes no copy
    chain = [text(300)]
    for _ in range(12):
        chain.append(edited(chain[-1], 4))
    texts += chain + [text(200) for _ in range(30)] + [["few", "words"], ["few", "words"], ["other", "few"]]
    twice = text(120)
    texts += [twice, twice + twice, text(9000)]
    texts.append(edited(texts[-1], 100))
    return [" ".join(t) for t in texts]


def _plain_groups(texts, linked):
    label = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if linked(texts[a], texts[b]):
            old, new = max(label[a], label[b]), min(label[a], label[b])
            label = [new if x == old else x for x in label]
    return label


def test_groups_equal_a_comparison_of_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(near, "SHARD", 20)  # the large bucket is dealt out
    texts = _texts()
    docs = spark.createDataFrame([(n, t, 1.0) for n, t in enumerate(texts)], "doc_id long, text string, weight double").repartition(4)
    sets = {t: near.shingles(t) for t in texts}
    idf = near.damped_idf(near.document_shares(docs))
    expected = _plain_groups(texts, lambda a, b: near.similarity(sets[a], sets[b], idf) >= near.THRESHOLD)
    found = {r.doc_id: r.group_id for r in near.near_duplicate_groups(docs).collect()}
    assert [found[n] for n in range(len(texts))] == expected
    assert len(set(expected[:90])) < 60 and expected[90:120] == list(range(90, 120))


def test_odd_rows(spark):
    text = " ".join(f"word{n}" for n in range(50))
    rows = [(3, text), (3, text), (5, text), (None, text), (7, None), (8, ""), (9, " \n"), (10, "x"), (10, f"{text} y")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = sorted((r.doc_id, r.group_id) for r in near.near_duplicate_groups(docs).collect())
    assert {pair for pair in found if pair[0] < 10} == {(3, 3), (5, 3), (7, 7), (8, 8), (9, 9)} and len(found) == 8
    assert near.near_duplicate_groups(docs.filter("false")).count() == 0


def test_samples_agree_as_often_as_texts_are_similar():
    sampler = near.Sampler(np.ones(1 << near.BUCKET_BITS, np.float32))
    draw, agreeing = random.Random(5), []
    for _ in range(60):
        words = [str(draw.random()) for _ in range(204)]
        a, b = near.shingles(" ".join(words[:184])), near.shingles(" ".join(words[20:]))
        x, y = (np.frombuffer(sampler.bands(f)[1], np.uint8) for f in (a, b))
        agreeing.append((x == y).mean())
    assert abs(np.mean(agreeing) - 0.8) < 0.03


def test_bucket_counts_the_samples_that_each_document_shares():
    n = 300
    samples = np.random.default_rng(3).integers(0, 2, (near.BANDS * near.ROWS, n)).astype(np.uint8)
    samples[:, 7] = samples[:, 0]
    bucket = near.Bucket(samples, np.arange(n), np.ones(n), np.ones(n))
    plain = [sum(a == b for a, b in zip(samples[:, 0], samples[:, x], strict=True)) for x in range(n)]
    assert bucket.agreeing(0).tolist() == [k if k >= near.LEAST_AGREEING else 0 for k in plain]
    assert plain[7] == near.BANDS * near.ROWS and (0, 7) in near.joining_pairs(bucket, closest=1)
