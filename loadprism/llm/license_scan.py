"""Licences recognised sentence by sentence.

Each sentence is normalised and looked up among the sentences of known licences,
line by line and joined across single line breaks, as licence texts are wrapped;
the identifiers found, in order, are matched against rules.  Rules are tried in
the order given, and a match uses up its sentences.  Sentences of no licence may
stand between those of a rule, up to ``MAX_GAP`` of them.

Null and empty texts hold no licence.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from loadprism.llm.text_encoder import slices

SENTENCE = re.compile(r"(?:[^.!?;:\n]|[.!?;:](?!\s))+")
NOT_WORD = re.compile(r"[\W_]+")
MAX_GAP = 3

#: Sentences of public licences and notices, by identifier.
SENTENCES = {
    "mit-name": ["Released under the MIT License", "Licensed under the MIT License", "MIT License", "The MIT License (MIT)"],
    "mit-grant": [
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation "
        "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and "
        "to permit persons to whom the Software is furnished to do so, subject to the following conditions"
    ],
    "mit-notice": [
        "The above copyright notice and this permission notice shall be included in all copies or substantial portions of "
        "the Software"
    ],
    "apache-2-name": [
        "Licensed under the Apache License, Version 2.0",
        "Licensed under the Apache License, Version 2.0 (the \"License\")",
        "Released under the Apache License, Version 2.0",
        "Apache License, Version 2.0",
    ],
    "apache-2-comply": ["you may not use this file except in compliance with the License"],
    "bsd-grant": [
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
        "following conditions are met"
    ],
    "bsd-source": [
        "Redistributions of source code must retain the above copyright notice, this list of conditions and the following "
        "disclaimer"
    ],
    "bsd-binary": [
        "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the "
        "following disclaimer in the documentation and/or other materials provided with the distribution"
    ],
    "bsd-endorse": [
        f"Neither the name of {owner} nor the names of its contributors may be used to endorse or promote "
        "products derived from this software without specific prior written permission"
        for owner in ("the copyright holder", "the copyright holders", "the University", "the organization", "the author")
    ],
    "bsd-3-name": ["BSD 3-Clause License"],
    "bsd-2-name": ["BSD 2-Clause License"],
    "spdx": ["SPDX-License-Identifier"],
    "mpl-2-name": [
        "Mozilla Public License Version 2.0",
        "Licensed under the Mozilla Public License, version 2.0",
        "Released under the Mozilla Public License, version 2.0",
        # The notice says "v. 2.0", where a sentence seems to end.
        "This Source Code Form is subject to the terms of the Mozilla Public License, v",
    ],
    "isc-name": ["ISC License", "The ISC License", "Licensed under the ISC License", "Released under the ISC License"],
    "isc-grant": [
        f"Permission to use, copy, modify, {link} distribute this software for any purpose with or without fee is hereby "
        "granted, provided that the above copyright notice and this permission notice appear in all copies"
        for link in ("and/or", "and")
    ],
    "cc-by-nc-4-name": ["Licensed under CC BY-NC 4.0", "This work is licensed under CC BY-NC 4.0"],
    "cc-by-sa-4-name": ["Licensed under CC BY-SA 4.0", "This work is licensed under CC BY-SA 4.0"],
    "cc-by-4-name": ["Licensed under CC BY 4.0", "This work is licensed under CC BY 4.0"],
    "cc0-name": ["Released under CC0 1.0", "This work is dedicated to the public domain under CC0 1.0"],
}

#: GNU licences: identifier, title, version, and the date below the title of the full text.
GNU = [
    ("GPL-3.0", "General", "3", "29 June 2007"),
    ("GPL-2.0", "General", "2", "June 1991"),
    ("LGPL-3.0", "Lesser General", "3", "29 June 2007"),
    ("LGPL-2.1", "Lesser General", "2.1", "February 1999"),
    ("LGPL-2.0", "Library General", "2", "June 1991"),
    ("AGPL-3.0", "Affero General", "3", "19 November 2007"),
]


def _gnu_sentences(title: str, version: str, date: str) -> list[str]:
    """Names and notices that tell the version within the sentence."""
    name = f"GNU {title} Public License"
    leads = ("", "Licensed under the ", "Released under the ", "This work is licensed under the ")
    terms = "you can redistribute it and/or modify it under the terms of"
    by = "as published by the Free Software Foundation"
    return [
        *(f"{lead}{name}{v}" for lead in leads for v in (f", version {version}", f" v{version}")),
        f"{name} Version {version}, {date}",
        f"{terms} the {name} {by}, either version {version} of the License, or (at your option) any later version",
        f"{terms} the {name} {by}, version {version}",
        f"{terms} the {name} version {version} {by}",
        f"{terms} version {version} of the {name} {by}",
    ]


for _licence, _title, _version, _date in GNU:
    SENTENCES[_licence] = _gnu_sentences(_title, _version, _date)
    # Older notices put a semicolon before the version.
    SENTENCES[f"{_title}-notice"] = [
        f"you can redistribute it and/or modify it under the terms of the GNU {_title} Public License as published by the "
        "Free Software Foundation"
    ]
    SENTENCES[f"version-{_version}"] = [
        f"either version {_version} of the License, or (at your option) any later version",
        f"version {_version} of the License",
        f"either version {_version}, or (at your option) any later version",
    ]

#: What people call a licence in a sentence of their own.
NAMES = {
    "mit-name": ["MIT License", "MIT Licence"],
    "apache-2-name": ["Apache License 2.0", "Apache License, Version 2.0", "Apache 2.0 License"],
    "bsd-3-name": ["BSD 3-Clause License", "3-Clause BSD License"],
    "bsd-2-name": ["BSD 2-Clause License", "2-Clause BSD License"],
    "isc-name": ["ISC License"],
    "mpl-2-name": ["Mozilla Public License 2.0", "Mozilla Public License, version 2.0"],
}
for _name, _called in NAMES.items():
    SENTENCES[_name] = SENTENCES[_name] + [
        f"{subject}{verb} under the {called}"
        for subject in ("", *(f"{this} is " for this in ("It", "This project", "This software", "This program", "This code", "This work")))
        for verb in ("licensed", "released", "distributed", "available")
        for called in _called
    ]
#: Identifiers that stand after "SPDX-License-Identifier:".
SPDX = ("MIT", "Apache-2.0", "BSD-3-Clause", "BSD-2-Clause", "ISC", "MPL-2.0", "CC0-1.0", "CC-BY-4.0", "CC-BY-SA-4.0", "CC-BY-NC-4.0")
SENTENCES |= {f"spdx-{licence}": [licence] for licence in SPDX}
SENTENCES |= {f"spdx-{licence}": [licence, f"{licence}-only", f"{licence}-or-later"] for licence, *_ in GNU}

#: Licence and the sentence identifiers that make it, the most specific first.
RULES = [
    ("MIT", ("mit-name", "mit-grant", "mit-notice")),
    ("MIT", ("mit-grant", "mit-notice")),
    ("BSD-3-Clause", ("bsd-3-name", "bsd-grant", "bsd-source", "bsd-binary", "bsd-endorse")),
    ("BSD-3-Clause", ("bsd-grant", "bsd-source", "bsd-binary", "bsd-endorse")),
    ("BSD-2-Clause", ("bsd-2-name", "bsd-grant", "bsd-source", "bsd-binary")),
    ("BSD-2-Clause", ("bsd-grant", "bsd-source", "bsd-binary")),
    ("BSD-3-Clause", ("bsd-3-name",)),
    ("BSD-2-Clause", ("bsd-2-name",)),
    ("Apache-2.0", ("apache-2-name", "apache-2-comply")),
    ("Apache-2.0", ("apache-2-name",)),
    ("MIT", ("mit-name",)),
    *((licence, (f"{title}-notice", f"version-{version}")) for licence, title, version, _ in GNU),
    *((licence, (licence,)) for licence, *_ in GNU),
    ("MPL-2.0", ("mpl-2-name",)),
    ("ISC", ("isc-name", "isc-grant")),
    ("ISC", ("isc-grant",)),
    ("ISC", ("isc-name",)),
    ("CC-BY-NC-4.0", ("cc-by-nc-4-name",)),
    ("CC-BY-SA-4.0", ("cc-by-sa-4-name",)),
    ("CC-BY-4.0", ("cc-by-4-name",)),
    ("CC0-1.0", ("cc0-name",)),
    *((licence, ("spdx", f"spdx-{licence}")) for licence in (*SPDX, *(g[0] for g in GNU))),
]


def normalise(sentence: str) -> str:
    """Lower-case words with single blanks between."""
    return NOT_WORD.sub(" ", sentence.lower()).strip()


IDENTIFIERS = {normalise(s): name for name, sentences in SENTENCES.items() for s in sentences}
LONGEST = 2 * max(map(len, IDENTIFIERS))
#: Whole known sentences and all that they begin with, word by word.
BEGINNINGS = {" ".join(words[: n + 1]) for words in map(str.split, IDENTIFIERS) for n in range(len(words))}


def known_sentences(text: str) -> list[tuple[str, int, int, int]]:
    """(identifier, number of the sentence, start, end) of each known sentence.

    Lines that follow each other without a sentence end count as one sentence.
    """
    found: list[tuple[str, int, int, int]] = []
    number, last = 0, 0
    begun: list[tuple[str, int]] = []  # (words, start) of what may go on as a known sentence
    for match in SENTENCE.finditer(text):
        start, end = match.span()
        words = normalise(match[0]) if end - start <= LONGEST else None
        if text[last:start] != "\n" or words == "":
            begun = []
            number += 1
        last = end
        if words == "":
            continue
        joined = [(f"{before} {words}", at) for before, at in begun] + [(words, start)] if words else []
        begun = [(w, at) for w, at in joined if w in BEGINNINGS]
        for sentence, at in begun:  # the longest first
            if name := IDENTIFIERS.get(sentence):
                while found and found[-1][2] >= at:  # part of this one
                    found.pop()
                if not found or found[-1][3] <= at:
                    found.append((name, number, at, end))
                break
    return found


def match_rules(sentences: list[tuple[str, int, int, int]]) -> list[tuple[str, int, int]]:
    """(licence, start, end) of each rule that the known sentences satisfy, from the left."""
    found, at = [], 0
    while at < len(sentences):
        for licence, names in RULES:
            part = sentences[at : at + len(names)]
            near = all(b[1] - a[1] <= MAX_GAP + 1 for a, b in zip(part, part[1:], strict=False))
            if near and tuple(s[0] for s in part) == names:
                found.append((licence, part[0][2], part[-1][3]))
                at += len(names)
                break
        else:
            at += 1
    return found


def scan_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``doc_id`` and its ``licenses`` (name, start, end), in order."""
    source = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    key = source.schema["doc_id"].dataType
    kind = to_arrow_type(key)
    match = pa.list_(pa.struct([("name", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, texts in slices(batches):
            found = [match_rules(known_sentences(t)) for t in texts]
            rows = [[dict(zip(("name", "start", "end"), m, strict=True)) for m in matches] for matches in found]
            yield pa.RecordBatch.from_arrays([pa.array(keys, kind), pa.array(rows, match)], ["doc_id", "licenses"])

    return source.mapInArrow(
        run, f"doc_id {key.simpleString()}, licenses array<struct<name: string, start: long, end: long>>"
    )
