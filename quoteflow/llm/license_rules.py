"""Licence recognition by sentences and ordered rules.

Texts are reduced to lower-case words, so line breaks and punctuation do not
matter.  Known licence sentences found in them become identifiers, and the
identifiers of a text, in the order of the text, are matched against ordered
rules: the first rule takes its identifiers, later rules see what is left.  The
last rules name at least the family of licences that a single sentence belongs to.
Licences in ``SPDX-License-Identifier`` lines are taken as they are written.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from quoteflow.llm.arrays import shingle_hashes, text_blocks, word_hashes
from quoteflow.llm.decontaminate import WORD_CODES
from quoteflow.workspace import ship_library

#: Sentences of public licences and of notices that name them, by identifier.
SENTENCES = {
    "apache-2-notice": "Licensed under the Apache License, Version 2.0",
    "apache-2-compliance": "you may not use this file except in compliance with the License",
    "apache-2-basis": 'distributed under the License is distributed on an "AS IS" BASIS',
    "mit-notice": "Released under the MIT License",
    "mit-licensed": "Licensed under the MIT License",
    "mit-grant": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software",
    "mit-condition": "The above copyright notice and this permission notice shall be included in all copies",
    "as-is": 'THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND',
    "gpl-3-notice": "licensed under the GNU General Public License, version 3",
    "gpl-2-notice": "licensed under the GNU General Public License, version 2",
    "gpl-grant": "you can redistribute it and/or modify it under the terms of the GNU General Public License",
    "lgpl-grant": "you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License",
    "gnu-version-2": "either version 2 of the License",
    "gnu-version-2.1": "either version 2.1 of the License",
    "gnu-version-3": "either version 3 of the License",
    "cc-by-nc-4-notice": "Licensed under CC BY-NC 4.0",
    "cc-by-sa-4-notice": "Licensed under CC BY-SA 4.0",
    "cc-by-4-notice": "Licensed under CC BY 4.0",
    "bsd-grant": "Redistribution and use in source and binary forms, with or without modification, are permitted",
    "bsd-source": "Redistributions of source code must retain the above copyright notice",
    "bsd-binary": "Redistributions in binary form must reproduce the above copyright notice",
    "bsd-name": "may be used to endorse or promote products derived from this software",
    "isc-grant": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee",
    "mpl-2-notice": "subject to the terms of the Mozilla Public License, v. 2.0",
    "gpl-2-grant": "you can redistribute it and/or modify it under the terms of the GNU General Public License version 2",
    "gpl-3-grant": "you can redistribute it and/or modify it under the terms of the GNU General Public License version 3",
    "gnu-only-2": "as published by the Free Software Foundation; version 2 of the License",
    "gnu-only-3": "as published by the Free Software Foundation; version 3 of the License",
    "agpl-grant": "you can redistribute it and/or modify it under the terms of the GNU Affero General Public License",
    "agpl-3-notice": "licensed under the GNU Affero General Public License, version 3",
    "cc0-waiver": "has waived all copyright and related or neighboring rights",
    "cc0-title": "CC0 1.0 Universal",
    "unlicense-grant": "This is free and unencumbered software released into the public domain",
    "epl-2-notice": "made available under the terms of the Eclipse Public License 2.0",
    "epl-2-version-notice": "made available under the terms of the Eclipse Public License v. 2.0",
    "epl-1-notice": "made available under the terms of the Eclipse Public License v1.0",
}

#: Licences and the sentences that show them, in order; more specific rules first.
RULES = [
    ("Apache-2.0", ["apache-2-notice", "apache-2-compliance", "apache-2-basis"]),
    ("Apache-2.0", ["apache-2-notice", "apache-2-compliance"]),
    ("Apache-2.0", ["apache-2-notice"]),
    ("MIT", ["mit-grant", "mit-condition", "as-is"]),
    ("MIT", ["mit-grant", "mit-condition"]),
    ("MIT", ["mit-notice"]),
    ("MIT", ["mit-licensed"]),
    ("BSD-3-Clause", ["bsd-grant", "bsd-source", "bsd-binary", "bsd-name"]),
    ("BSD-2-Clause", ["bsd-grant", "bsd-source", "bsd-binary"]),
    ("LGPL-2.1-or-later", ["lgpl-grant", "gnu-version-2.1"]),
    ("LGPL-3.0-or-later", ["lgpl-grant", "gnu-version-3"]),
    ("GPL-2.0-or-later", ["gpl-grant", "gnu-version-2"]),
    ("GPL-3.0-or-later", ["gpl-grant", "gnu-version-3"]),
    ("GPL-3.0", ["gpl-3-notice"]),
    ("GPL-2.0", ["gpl-2-notice"]),
    ("CC-BY-NC-4.0", ["cc-by-nc-4-notice"]),
    ("CC-BY-SA-4.0", ["cc-by-sa-4-notice"]),
    ("CC-BY-4.0", ["cc-by-4-notice"]),
    ("ISC", ["isc-grant"]),
    ("MPL-2.0", ["mpl-2-notice"]),
    ("AGPL-3.0-or-later", ["agpl-grant", "gnu-version-3"]),
    ("AGPL-3.0-only", ["agpl-grant", "gnu-only-3"]),
    ("AGPL-3.0", ["agpl-3-notice"]),
    ("GPL-2.0-only", ["gpl-grant", "gnu-only-2"]),
    ("GPL-3.0-only", ["gpl-grant", "gnu-only-3"]),
    ("GPL-2.0", ["gpl-2-grant"]),
    ("GPL-3.0", ["gpl-3-grant"]),
    ("CC0-1.0", ["cc0-title"]),
    ("CC0-1.0", ["cc0-waiver"]),
    ("Unlicense", ["unlicense-grant", "as-is"]),
    ("Unlicense", ["unlicense-grant"]),
    ("EPL-2.0", ["epl-2-notice"]),
    ("EPL-2.0", ["epl-2-version-notice"]),
    ("EPL-1.0", ["epl-1-notice"]),
    # What is left: the family only.
    ("LGPL", ["lgpl-grant", "gnu-version-2"]),
    ("LGPL", ["lgpl-grant"]),
    ("AGPL", ["agpl-grant"]),
    ("GPL", ["gpl-grant"]),
    ("MIT", ["mit-grant", "as-is"]),
    ("MIT", ["mit-grant"]),
    ("MIT", ["mit-condition", "as-is"]),
    ("MIT", ["mit-condition"]),
    ("BSD", ["bsd-grant", "bsd-source"]),
    ("BSD", ["bsd-grant", "bsd-binary"]),
    *(("BSD", [name]) for name in ("bsd-grant", "bsd-source", "bsd-binary", "bsd-name")),
    ("Apache", ["apache-2-compliance", "apache-2-basis"]),
    *(("Apache", [name]) for name in ("apache-2-compliance", "apache-2-basis")),
    *(("GNU", [name]) for name in ("gnu-version-2", "gnu-version-2.1", "gnu-version-3", "gnu-only-2", "gnu-only-3")),
    ("permissive", ["as-is"]),
]

_ID = rb"\(*[A-Za-z0-9][A-Za-z0-9.+:\-]*\)*"
SPDX_LINE = re.compile(rb"SPDX-License-Identifier:[ \t]*(" + _ID + rb"(?:[ \t]+(?:AND|OR|WITH)[ \t]+" + _ID + rb")*)")
#: Operators of an expression, and exceptions, which are no licences.
SPDX_OTHER = re.compile(rb"\s(?:AND|OR|WITH\s+\S+)(?=\s|$)")

OPENING = 4


def _sentence_words(sentences: dict[str, str]) -> dict[str, np.ndarray]:
    column = pa.array(list(sentences.values()), pa.string())
    ((_, data, offsets),) = text_blocks([pa.RecordBatch.from_arrays([column], ["text"])], max_bytes=1 << 30)
    words, ends = word_hashes(data, offsets, WORD_CODES)
    return {name: words[a:b] for name, a, b in zip(sentences, ends[:-1], ends[1:], strict=True)}


def apply_rules(found: list[tuple[int, str]], rules: list[tuple[str, list[str]]]) -> list[tuple[int, str, list[str]]]:
    """``(position, licence, identifiers)`` for every match of a rule in ``(position, identifier)`` pairs."""
    left, matches = list(found), []
    for licence, wanted in rules:
        i = 0
        while i + len(wanted) <= len(left):
            if [name for _, name in left[i : i + len(wanted)]] == wanted:
                matches.append((left[i][0], licence, wanted))
                del left[i : i + len(wanted)]
            else:
                i += 1
    return sorted(matches)


def spdx_licences(data: np.ndarray, offsets: np.ndarray) -> list[tuple[int, int, str, list[str]]]:
    """``(text, position, licence, ["spdx"])`` for every licence in the texts' SPDX lines."""
    found, text = [], data.tobytes()
    for match in SPDX_LINE.finditer(text):
        row = int(np.searchsorted(offsets, match.start(), "right")) - 1
        line = text[match.start(1) : min(match.end(), int(offsets[row + 1]))]
        before = data[offsets[row] : match.start()]
        place = len(word_hashes(before, np.array([0, len(before)]), WORD_CODES)[0])
        found += [(row, place, name.strip(b"().").decode(), ["spdx"]) for name in SPDX_OTHER.sub(b" ", line).split()]
    return found


def find_licences(
    documents: DataFrame, sentences: dict[str, str] | None = None, rules: list[tuple[str, list[str]]] | None = None
) -> DataFrame:
    """Every licence stated in a text: ``doc_id``, ``licence``, ``first_word`` (its place in the text) and ``sentences``.

    A text may state several licences, or one more than once.  Null texts and
    texts without a known sentence give no row.  ``sentences`` and ``rules``
    replace the built-in tables; sentences need four words or more.  SPDX lines
    count unless ``sentences`` are given; their ``sentences`` are ``spdx``.
    """
    ship_library(documents.sparkSession)
    rules = RULES if rules is None else rules
    known = _sentence_words(SENTENCES if sentences is None else sentences)
    if short := [name for name, words in known.items() if len(words) < OPENING]:
        raise ValueError(f"licence sentences need {OPENING} words or more: {short}")
    opening: dict[int, list[str]] = {}
    for name, words in known.items():
        key = int(shingle_hashes(words[:OPENING], np.array([0, OPENING]), OPENING)[0][0])
        opening.setdefault(key, []).append(name)
    keys = np.sort(np.array(list(opening), np.uint64))

    def find(batches):
        for batch, data, offsets in text_blocks(batches, max_bytes=2 << 20):
            words, ends = word_hashes(data, offsets, WORD_CODES)
            runs, _ = shingle_hashes(words, np.array([0, len(words)]), OPENING)
            at = np.minimum(np.searchsorted(keys, runs), len(keys) - 1)
            found: dict[int, list[tuple[int, str]]] = {}
            for start in np.flatnonzero(keys[at] == runs).tolist() if len(keys) else []:
                row = int(np.searchsorted(ends, start, "right")) - 1
                # The longest sentence that begins here and ends within the text.
                fits = [n for n in opening[int(runs[start])] if np.array_equal(words[start : min(start + len(known[n]), ends[row + 1])], known[n])]
                if fits:
                    found.setdefault(row, []).append((start - int(ends[row]), max(fits, key=lambda n: len(known[n]))))
            rows = [(row, *match) for row, ids in found.items() for match in apply_rules(ids, rules)]
            rows += spdx_licences(data, offsets) if sentences is None else []
            rows, first, licences, used = zip(*rows, strict=True) if rows else ([], [], [], [])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(rows, pa.int64())), pa.array(licences, pa.string()), pa.array(first, pa.int64()), pa.array(used, pa.list_(pa.string()))],
                ["doc_id", "licence", "first_word", "sentences"],
            )

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(find, f"doc_id {kind}, licence string, first_word long, sentences array<string>")
