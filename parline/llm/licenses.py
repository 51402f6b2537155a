"""Licence recognition by sentence rules.

Sentences of a text are normalised and looked up among known licence
sentences; the sequence of identifiers found is then matched against ordered
rules, the longest rule first.  Sentences that say nothing about licences may
stand in between.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

# Licences by name, as they are spelled after "licensed under" and the like (normalised).
NAMES = {
    "MIT": ["mit", "mit license", "mit licence", "expat license"],
    "Apache-2.0": ["apache license version 2 0", "apache license 2 0", "apache 2 0", "apache 2 0 license"],
    "GPL-2.0": ["gnu general public license version 2", "gnu gpl version 2", "gplv2", "gpl 2 0"],
    "GPL-3.0": ["gnu general public license version 3", "gnu gpl version 3", "gplv3", "gpl 3 0"],
    "LGPL-2.1": ["gnu lesser general public license version 2 1", "lgplv2 1", "lgpl 2 1"],
    "LGPL-3.0": ["gnu lesser general public license version 3", "lgplv3", "lgpl 3 0"],
    "AGPL-3.0": ["gnu affero general public license version 3", "agplv3", "agpl 3 0"],
    "MPL-2.0": ["mozilla public license version 2 0", "mozilla public license 2 0", "mpl 2 0"],
    "BSD-2-Clause": ["bsd 2 clause license", "2 clause bsd license", "simplified bsd license"],
    "BSD-3-Clause": ["bsd 3 clause license", "3 clause bsd license", "new bsd license", "modified bsd license"],
    "ISC": ["isc license"],
    "Unlicense": ["unlicense"],
    "CC0-1.0": ["cc0 1 0", "cc0", "cc0 1 0 universal"],
    **{
        f"CC-{kind}-{version}": [
            f"cc {kind.lower().replace('-', ' ')} {version.replace('.', ' ')}",
            f"cc {kind.lower().replace('-', ' ')} {version.replace('.', ' ')} license",
            f"creative commons {words} {version.replace('.', ' ')} {'international' if version == '4.0' else 'unported'} license",
            f"creative commons {words} {version.replace('.', ' ')} international license",
        ]
        for version in ("3.0", "4.0")
        for kind, words in {
            "BY": "attribution", "BY-SA": "attribution sharealike", "BY-ND": "attribution noderivatives", "BY-NC": "attribution noncommercial",
            "BY-NC-SA": "attribution noncommercial sharealike", "BY-NC-ND": "attribution noncommercial noderivatives",
        }.items()
    },
}
# A sentence that grants a licence by name begins like this (normalised).
GRANT = re.compile(
    r"(?:(?:this|the) (?:work|software|project|program|code|file|document|content|text|package|library|source code) is )?"
    r"(?:licensed|released|distributed|available|made available|published|provided) under (?:the |an? )?(?:terms of the )?(?P<name>.+)"
    r"|spdx license identifier (?P<spdx>.+)|(?:the )?(?P<title>[a-z0-9 ]*licen[cs]e[a-z0-9 ]*)"
)
# What may stand between two licences of one grant, and what may follow the bare word "MIT" (not "MIT Press").
ANOTHER = re.compile(r" (?:or later |license |licence )*(?:or|and) (?:the )?(?:terms of the )?")
AFTER_MIT = re.compile(r" (?:or|and|see|by|for|with|unless|except|in|as)\b")
# The licence texts print their date, and sometimes an address, below their title.
DATED = re.compile(r"(?P<day> \d{1,2})? (?:january|february|june|november) \d{4}\b.*")
# "All rights reserved" so close to a licence, in characters, belongs to its copyright notice.
BESIDE = 200
# Sentences of the licence texts themselves, by identifier.  Braces stand for a name of any kind.
SENTENCES = {
    "mit-grant": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions",
    "mit-notice": "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software",
    "mit-warranty": "The Software is provided \"as is\", without warranty of any kind, express or implied, including but not limited to the warranties of merchantability, fitness for a particular purpose and noninfringement",
    "isc-grant": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies",
    "bsd-grant": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
    "bsd-source": "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer",
    "bsd-binary": "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution",
    "bsd-names": "Neither the name of {the copyright holder} nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission",
    "apache-grant": "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License",
    "gpl-grant": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version",
    "gpl2-grant": "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version",
    "lgpl-grant": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version",
    "lgpl21-grant": "This program is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation; either version 2.1 of the License, or (at your option) any later version",
    "agpl-grant": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version",
    "unlicense-grant": "This is free and unencumbered software released into the public domain",
    "cc0-grant": "To the extent possible under law, the person who associated CC0 with this work has waived all copyright and related or neighboring rights to this work",
    "mpl-grant": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    "rights-reserved": "All rights reserved",
}
RESERVED = "proprietary"
# Ordered rules: these sentences, in this order, with no other licence sentence between them.
RULES = {
    ("mit-grant", "mit-notice", "mit-warranty"): "MIT",
    ("mit-grant", "mit-notice"): "MIT",
    ("mit-grant",): "MIT",
    ("isc-grant",): "ISC",
    ("bsd-grant", "bsd-source", "bsd-binary", "bsd-names"): "BSD-3-Clause",
    ("bsd-grant", "bsd-source", "bsd-binary"): "BSD-2-Clause",
    ("apache-grant",): "Apache-2.0",
    ("gpl-grant",): "GPL-3.0",
    ("gpl2-grant",): "GPL-2.0",
    ("lgpl-grant",): "LGPL-3.0",
    ("lgpl21-grant",): "LGPL-2.1",
    ("agpl-grant",): "AGPL-3.0",
    ("unlicense-grant",): "Unlicense",
    ("cc0-grant",): "CC0-1.0",
    ("mpl-grant",): "MPL-2.0",
    ("rights-reserved",): RESERVED,
}
# Every known sentence holds one of these, so other texts need no closer look.
MARKS = ("licen", "permi", "redistrib", "warrant", "rights reserved", "under ", "unencumbered")

_BREAK = re.compile(r"(?<=[.!?:;])\s+|\n\s*\n")


def normalise(sentence: str) -> str:
    """Lower-case letters and digits, one blank between words."""
    return " ".join(re.findall(r"[^\W_]+", sentence.lower()))


_names = {name: spdx for spdx, names in NAMES.items() for name in [*names, normalise(spdx), normalise(spdx + "-only"), normalise(spdx + "-or-later")]}
_name_lengths = sorted({name.count(" ") + 1 for name in _names}, reverse=True)
# The headers of the GNU licences call what they cover a program, library or file.
_sentences = {normalise(text.replace("This program", f"This {it}")): key for key, text in SENTENCES.items() for it in ("program", "library", "file")}
_open_sentences = {
    re.compile(".{1,200}".join(normalise(part) + " " * (i == 0) if i == 0 else " " + normalise(part) for i, part in enumerate(re.split(r"\{.*?\}", text)))): key
    for key, text in SENTENCES.items() if "{" in text
}
_longest = max(map(len, SENTENCES.values())) * 2
_rules = sorted(RULES, key=len, reverse=True)


def named_licences(granted: str) -> list[str]:
    """The licences that a normalised text begins with, each by its longest known name; remarks may follow."""
    found: list[str] = []
    while True:
        words = granted.split(" ", _name_lengths[0])
        name = next((n for k in _name_lengths if k <= len(words) and (n := " ".join(words[:k])) in _names), None)
        rest = granted[len(name) :] if name else ""
        if not name or (name == "mit" and rest and not AFTER_MIT.match(rest)):
            return found
        found.append(_names[name])
        more = ANOTHER.match(rest)
        if not more:
            return found
        granted = rest[more.end() :]


def identify(sentence: str) -> str | None:
    """The identifier of a licence sentence; ``name:`` and the licences, parted by bars, for one that grants them by name."""
    words = normalise(sentence)
    if key := _sentences.get(words) or next((key for pattern, key in _open_sentences.items() if pattern.fullmatch(words)), None):
        return key
    if found := GRANT.fullmatch(words):
        if title := found["title"]:
            dated = DATED.search(title)
            # The number before a month may be its day or the end of the version.
            titles = [title[: dated.start()], title[: dated.start()] + (dated["day"] or "")] if dated else [title.removesuffix(" or later")]
            spdx = next((_names[t] for title in titles for t in (title, title.removesuffix(" license")) if t in _names), None)
            licences = [spdx] if spdx else []
        else:
            licences = named_licences(found["name"] or found["spdx"])
        return f"name:{'|'.join(licences)}" if licences else None
    return None


def licence_sentences(text: str) -> Iterator[tuple[int, int, str]]:
    """Start, end and identifier of every known sentence.

    A sentence may run over several lines, and may follow a line that has no
    full stop, so it is looked for from the beginning of every line.  The
    clauses of a sentence, cut at colons and semicolons, are tried joined, too.
    A sentence of a licence text goes before a grant by name, which ends with
    its line if the name does."""
    edges = [0, *(m.end() for m in _BREAK.finditer(text)), len(text)]
    spans = [(a, b) for a, b in zip(edges, edges[1:], strict=False) if b > a]
    done = 0
    for i, (start, end) in enumerate(spans):
        begins = [start, *(start + m.end() for m in re.finditer(r"\n", text[start:end]))]
        for begin in begins:
            if begin < done:
                continue
            line_end = text.find("\n", begin, begin + _longest)
            ends = [end, *(b for _, b in spans[i + 1 : i + 3]), *([line_end] if line_end > 0 else [])]
            keys = [(stop, key) for stop in ends if stop - begin <= _longest and (key := identify(text[begin:stop]))]
            if keys:
                done, key = next((k for k in keys if not k[1].startswith("name:")), min(keys))
                yield begin, done, key


def find_licences(text: str | None) -> list[tuple[str, int, int]]:
    """Licence, start and end of every rule that matches; empty for a text without one."""
    low = (text or "").lower()
    if not any(mark in low for mark in MARKS):
        return []
    found, i, matches = list(licence_sentences(text)), 0, []
    keys = [key for _, _, key in found]
    while i < len(found):
        n, licences = 1, []
        if keys[i].startswith("name:"):
            licences = keys[i][5:].split("|")
        else:
            for rule in _rules:
                if tuple(keys[i : i + len(rule)]) == rule:
                    n, licences = len(rule), [RULES[rule]]
                    break
        matches += [(licence, found[i][0], found[i + n - 1][1]) for licence in licences]
        i += n
    granted = [(start, end) for licence, start, end in matches if licence != RESERVED]
    return [m for m in matches if m[0] != RESERVED or not any(start - BESIDE < m[2] and m[1] < end + BESIDE for start, end in granted)]


def scan_licences(docs: DataFrame) -> DataFrame:
    """``doc_id, licenses, n_matches, matches`` of every document.

    ``licenses`` are the distinct SPDX names in order ("proprietary" for
    reserved rights); ``matches`` gives each with its start and end in the
    text.  Null and empty texts have none.  Repeated rows each get a row."""
    match = pa.struct([("license", pa.string()), ("start", pa.int64()), ("end", pa.int64())])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [find_licences(text.as_py()) for text in batch.column("text")]
            rows = [[{"license": name, "start": start, "end": end} for name, start, end in matches] for matches in found]
            columns = [
                batch.column("doc_id"),
                pa.array([sorted({name for name, _, _ in matches}) for matches in found], pa.list_(pa.string())),
                pa.array(map(len, found), pa.int64()),
                pa.array(rows, pa.list_(match)),
            ]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "licenses", "n_matches", "matches"])

    schema = "doc_id long, licenses array<string>, n_matches long, matches array<struct<license: string, start: long, end: long>>"
    return docs.select("doc_id", "text").mapInArrow(scan, schema)
