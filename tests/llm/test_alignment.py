"""Aligned tokens against both tokenizers run on whole texts."""

from __future__ import annotations

import os
import random
from collections import Counter, defaultdict
from hashlib import sha256

import pytest

from loadprism.llm import token_alignment
from loadprism.llm.text_encoder import tokenizer_file

pytestmark = pytest.mark.skipif(not os.environ.get("TOKENIZER_DIR"), reason="TOKENIZER_DIR is not set")
CHARACTERS = "  　\n\t .,'sabcéÉ中🎉ﬁ▁<>|0​\x1c\x00"


def _files() -> tuple[str, str]:
    return tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model")


def _groups(both: token_alignment.Aligner, text: str | None) -> list[tuple[list[int], list[int]]]:
    """Groups of a text by walking over both token lists."""
    if not text:
        return []
    a = both.encoder.tokenizer.encode(f" {text}", add_special_tokens=False).ids
    b = both.model.encode(text)
    if b"".join(both.b.bytes[i] for i in b) != f" {text}".encode():
        return []
    groups, at, i, j = [], [0, 0], 0, 0
    left: tuple[list[int], list[int]] = ([], [])
    while i < len(a) or j < len(b):
        if at[0] <= at[1]:
            left[0].append(a[i])
            at[0] += len(both.a.bytes[a[i]])
            i += 1
        else:
            left[1].append(b[j])
            at[1] += len(both.b.bytes[b[j]])
            j += 1
        if at[0] == at[1]:
            groups.append(left)
            left = ([], [])
    return groups


def _written(groups) -> str:
    return ";".join("|".join(",".join(map(str, ids)) for ids in group) for group in groups)


def test_fragments_join_in_any_order():
    both = token_alignment.aligner(*_files())
    draw = random.Random(3)
    for _ in range(1500):
        text = "".join(draw.choice(CHARACTERS) for _ in range(draw.randrange(1, 60)))
        size, data = draw.choice([1, 3, 10, 1000]), text.encode()
        parts = [both.fragment(data[k : k + size]) for k in range(0, len(data), size)]
        while len(parts) > 1:
            k = draw.randrange(len(parts) - 1)
            parts[k : k + 2] = [both.compose(*parts[k : k + 2])]
        found = both.finish(parts[0])
        assert (found.groups if found.exact else "") == _written(_groups(both, text)), repr(text)


def test_counts_over_the_corpus(spark, monkeypatch):
    monkeypatch.setattr(token_alignment, "CHUNK_BYTES", 700)
    monkeypatch.setattr(token_alignment, "FAN_IN", 2)
    monkeypatch.setattr(token_alignment, "BLOCK_BITS", 2)
    draw = random.Random(4)
    words = ["Token", "alignment", "naïve", "中文。", "<|endoftext|>", "</s>", "running", "🎉"]
    texts = [" ".join(draw.choice(words) for _ in range(draw.randrange(1, 30))) for _ in range(40)]
    texts += [None, "", " ", "a ▁ b", texts[0], texts[0], " ".join(draw.choice(words) for _ in range(2000)), "中" * 1500]
    rows = [(n if n != 3 else None, t, "x") for n, t in enumerate(texts)]
    docs = spark.createDataFrame([*rows, rows[5]], "doc_id long, text string, groups string").repartition(3)

    both = token_alignment.aligner(*_files())
    links, holders = [], Counter()
    for _, text, _ in [*rows, rows[5]]:
        found = Counter((i, j) for a, b in _groups(both, text) for i in a for j in b)
        links.append(found)
        holders.update(found.keys())
    highest = defaultdict(int)
    for (a, _), n in holders.items():
        highest[a] = max(highest[a], n)
    expected = []
    for (doc_id, text, _), found in zip([*rows, rows[5]], links, strict=True):
        groups = _groups(both, text)
        best = sum(n for pair, n in found.items() if holders[pair] == highest[pair[0]])
        total = sum(n * holders[pair] for pair, n in found.items())
        sizes = (sum(len(g[k]) for g in groups) for k in (0, 1))
        expected.append((doc_id, *sizes, len(groups), found.total(), best, total, _written(groups)))
    got = [tuple(r) for r in token_alignment.align_tokens(docs, *_files()).collect()]
    assert sorted(got, key=str) == sorted(expected, key=str)
    digests = token_alignment.align_tokens(docs, *_files(), digest=True).select("groups").collect()
    assert Counter(r.groups for r in digests) == Counter(sha256(e[-1].encode()).hexdigest() if e[-1] else "" for e in expected)
    assert token_alignment.align_tokens(docs.filter("false"), *_files()).count() == 0
