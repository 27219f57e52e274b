"""Quality rules, personal data, licences, languages and quality scores on small made-up documents."""

from __future__ import annotations

import re
import textwrap
import tracemalloc
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from loadprism.llm.language_id import LanguageModel, fit_languages, predict_languages
from loadprism.llm.license_scan import scan_licenses
from loadprism.llm.personal_data import find_personal_data, redact_documents
from loadprism.llm.quality_classifier import fit_quality, score_quality
from loadprism.llm.quality_rules import clean_documents

PROSE = "The river was low that summer and the old mill stood still in the heat. "
# Made up for the test: none of these belongs to anyone.
PERSONAL = "Mail to ann.b@mail.example.com or +1 (017) 555-7713, card 4111 1111 1111 1111 from 10.0.0.256 or 10.0.0.1"


def documents(spark, texts):
    rows = [(i, t, "x") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, kept string")


def repeated_words(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    counts = Counter(windows)
    return len({i + k for i, w in enumerate(windows) if counts[w] > 1 for k in range(3)})


def test_quality_rules(spark):
    varied = " ".join(f"Word{i} follows word{i + 1} here." for i in range(30))
    menu = " | ".join(f"Page{i}" for i in range(30))
    texts = [varied, f"{varied}\n{menu}", f"Hello there.\n{menu} | {menu}", PROSE * 9, "", None, "a a a a", varied, "\n\t \n"]
    rows = {r.doc_id: r for r in clean_documents(documents(spark, texts)).collect()}
    assert [rows[i].kept for i in range(9)] == [True, True, False, False, False, False, False, True, False]
    assert rows[1].text == varied and rows[1].n_lines_removed == 1
    assert [rows[i].n_repeat_words for i in range(9)] == [repeated_words(t) for t in texts]
    assert rows[5].n_words == rows[5].word_chars == rows[5].n_dup_lines == 0 and rows[5].base_failed
    assert clean_documents(documents(spark, [])).count() == 0


def test_lines_of_all_scripts_and_wrapped_lines(spark):
    def lines(sentence):
        return "\n".join(sentence.format(i) for i in range(30))

    marked = [
        lines("यह{0} वाक्य{0} संख्या{0} है।"),
        lines("یہ{0} جملہ{0} نمبر{0} ہے۔"),
        lines("هل{0} هذه{0} الجملة{0} هنا؟"),
        lines("Սա{0} նախադասություն{0} է։"),
        lines("ይህ{0} ዓረፍተ{0} ነገር{0} ነው።"),
        lines("这是{0} 句{0} 话。他走了"),
        lines("นี่คือประโยค{0} ของข้อความ{0}"),
    ]
    prose = " ".join(f"In year{i} the old{i} mill by{i} the river{i} stood still{i} and nobody{i} knew why." for i in range(12))
    wrapped = textwrap.fill(prose, 40)
    cookies = textwrap.fill("The baker told us at length why a shop has to use cookies when it sells bread, " + prose, 60)
    texts = [*marked, wrapped, f"Home\nAbout us\n{wrapped}\n\nContact\n", cookies]
    rows = {r.doc_id: r for r in clean_documents(documents(spark, texts)).collect()}
    assert [rows[i].kept for i in range(len(texts))] == [True] * len(texts)
    assert [rows[i].n_lines_removed for i in range(len(texts))] == [0] * 8 + [3, 0]
    assert rows[7].text == wrapped and rows[8].text.strip() == wrapped


def test_personal_data(spark):
    docs = documents(spark, [PERSONAL, "", None, "plain words", 'token = "abcdef0123456789"'])
    found = {r.doc_id: r for r in find_personal_data(docs).collect()}
    assert [(s.kind, PERSONAL[s.start : s.end]) for s in found[0].spans] == [
        ("email", "ann.b@mail.example.com"),
        ("phone", "+1 (017) 555-7713"),
        ("card", "4111 1111 1111 1111"),
        ("ip", "10.0.0.1"),
    ]
    assert [found[i].spans for i in (1, 2, 3)] == [[], [], []]
    redacted = {r.doc_id: r.text for r in redact_documents(docs).collect()}
    assert redacted[0] == "Mail to [email] or [phone], card [card] from 10.0.0.256 or [ip]"
    assert redacted[2] is None and redacted[4] == 'token = "[secret]"'


def test_account_numbers(spark):
    # Made up for the test, or the usual printed examples: none of these belongs to anyone.
    accounts = {
        "IBAN: DE89 3704 0044 0532 0130 00 at the bank": ["DE89 3704 0044 0532 0130 00"],
        "iban GB29-NWBK-6016-1331-9268-19.": ["GB29-NWBK-6016-1331-9268-19"],
        "IBAN NO93 8601 1117 947 was used": ["NO93 8601 1117 947"],
        "IBAN: DE89370400440532013000": ["DE89370400440532013000"],
        "IBAN: DE88 3704 0044 0532 0130 00": [],
        "IBAN: DE89 3704 0044 0532 0130": [],
        "my account number is 12345678 since 2020": ["12345678"],
        "Account no. 1234 5678 90 was closed": ["1234 5678 90"],
        "ssn: 123-45-6789, passport AB1234567": ["123-45-6789", "AB1234567"],
        "the account is old, 12 of 30 remain": [],
    }
    found = {r.doc_id: r.spans for r in find_personal_data(documents(spark, list(accounts))).collect()}
    for i, (text, expected) in enumerate(accounts.items()):
        assert [text[s.start : s.end] for s in found[i] if s.kind == "account"] == expected


def test_licenses(spark):
    texts = ["Some words.\nReleased under the MIT License.", "released  under the mit LICENSE", "No licence here.", None, ""]
    found = {r.doc_id: [m.name for m in r.licenses] for r in scan_licenses(documents(spark, texts)).collect()}
    assert found == {0: ["MIT"], 1: ["MIT"], 2: [], 3: [], 4: []}


def test_licenses_named_in_sentences(spark):
    expected = {
        "This project is licensed under the MIT License.": ["MIT"],
        "# SPDX-License-Identifier: MIT\nimport os": ["MIT"],
        "/* SPDX-License-Identifier: GPL-2.0-or-later */": ["GPL-2.0"],
        "Licensed under the Apache License 2.0.": ["Apache-2.0"],
        "It is released under the 3-clause BSD license.": ["BSD-3-Clause"],
        "She studied at MIT. It was cold.": [],
        "MIT": [],
    }
    found = {r.doc_id: [m.name for m in r.licenses] for r in scan_licenses(documents(spark, list(expected))).collect()}
    assert [found[i] for i in range(len(expected))] == list(expected.values())


def test_wrapped_and_further_licenses(spark):
    bsd = """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this
   list of conditions and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice,
   this list of conditions and the following disclaimer in the documentation
   and/or other materials provided with the distribution."""
    gnu = """# This program is free software{} you can redistribute it and/or modify
# it under the terms of the GNU {} Public License as published by
# the Free Software Foundation{} either version {} of the License, or
# (at your option) any later version."""
    mpl = """This Source Code Form is subject to the terms of the Mozilla Public
License, v. 2.0. If a copy of the MPL was not distributed with this file, ask."""
    isc = """Permission to use, copy, modify, and/or distribute this software for any
purpose with or without fee is hereby granted, provided that the above
copyright notice and this permission notice appear in all copies."""
    expected = {
        bsd: ["BSD-2-Clause"],
        gnu.format(":", "General", ",", "3"): ["GPL-3.0"],
        gnu.format(";", "General", ";", "2"): ["GPL-2.0"],
        gnu.format(";", "Lesser General", ";", "2.1"): ["LGPL-2.1"],
        gnu.format(":", "Affero General", ",", "3"): ["AGPL-3.0"],
        mpl: ["MPL-2.0"],
        isc: ["ISC"],
        "Some words\nMIT License\nmore words": ["MIT"],
        "Licensed under the\n\nwords": [],
    }
    found = {r.doc_id: r.licenses for r in scan_licenses(documents(spark, list(expected))).collect()}
    assert [[m.name for m in found[i]] for i in range(len(expected))] == list(expected.values())
    assert (found[0][0].start, found[0][0].end) == (0, len(bsd))


LANGUAGES = {
    "en": "the weather was with the other thing and that which they would have said",
    "de": "der hund und die katze sind nicht mit dem kind durch den wald gegangen",
    "es": "el perro y la casa que no son para los hombres de una ciudad",
    "fr": "le chien et la maison qui ne sont pas pour les hommes dans une ville",
}


def sentences(words, n):
    words = words.split()
    return [" ".join(words[(i * k + k) % len(words)] for k in range(1, 12)) for i in range(n)]


def test_languages(spark):
    rows = [(t, lang) for lang, words in LANGUAGES.items() for t in sentences(words, 40)]
    data = [(i, t, lang) for i, (t, lang) in enumerate(rows)] + [(900, None, "en"), (901, "12 !?", "en"), (902, "the thing", None)]
    docs = spark.createDataFrame(data, "doc_id long, text string, lang string")
    model = fit_languages(docs.filter("doc_id % 3 != 1"))
    found = {r.doc_id: r for r in predict_languages(docs, model).collect()}
    held_out = [(found[i].lang_pred, lang) for i, (_, lang) in enumerate(rows) if i % 3 == 1]
    assert sum(a == b for a, b in held_out) >= 0.95 * len(held_out)
    assert (found[900].lang_pred, found[901].lang_pred, found[902].lang_pred) == ("und", "und", "en")
    assert all(0 <= r.score <= 1 for r in found.values())
    assert fit_languages(docs.filter("false")) is None
    assert {r.lang_pred for r in predict_languages(docs, None).collect()} == {"und"}


def test_fitting_languages_does_not_copy_the_rows():
    draw = np.random.default_rng(3)
    rows = np.hstack([draw.random((600, 1 << 12), np.float32), np.ones((600, 1), np.float32)])
    languages = np.array(["en", "de", "fr"] * 200, object)
    tracemalloc.start()
    try:
        LanguageModel(rows, languages)
        assert tracemalloc.get_traced_memory()[1] < rows.nbytes / 4
    finally:
        tracemalloc.stop()


def test_texts_without_letters(spark):
    texts = ["½ ² ① 123", "12 + 30", "", None, "a"]
    model = fit_languages(documents(spark, ["the dog and the cat"] * 9 + ["der hund und die katze"] * 9).withColumn(
        "lang", F.when(F.col("doc_id") < 9, "en").otherwise("de")
    ))
    found = {r.doc_id: r.lang_pred for r in predict_languages(documents(spark, texts), model).collect()}
    assert [found[i] == "und" for i in range(5)] == [True, True, True, True, False]


def test_quality_scores(spark):
    good = sentences(LANGUAGES["en"], 60)
    poor = [" | ".join(t.split()) for t in good]
    data = [(i, t, int(i < 60)) for i, t in enumerate(good + poor)] + [(900, None, 1), (901, "", 0)]
    docs = spark.createDataFrame(data, "doc_id long, text string, quality int")
    model = fit_quality(docs, docs.filter("doc_id % 4 != 2"))
    found = {r.doc_id: r.score for r in score_quality(docs, model).collect()}
    assert all(found[i] >= 0.7 for i in range(2, 60, 4)) and all(found[i] < 0.3 for i in range(62, 120, 4))
    assert found[900] == found[901] == 0
    assert fit_quality(docs, docs.filter(F.col("quality") == 1)) is None
    assert {r.score for r in score_quality(docs.filter("doc_id < 5"), None).collect()} == {0.5}
