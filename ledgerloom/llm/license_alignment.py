"""Licence notices in texts, found by patience alignment with licence templates.

Words that occur exactly once in both the text and the template anchor the alignment: the longest
run of anchors that keeps both orders is fixed, and the gaps between them are aligned the same way.
The share of a template's words that find their partner is its coverage, which tolerates changed
names, years and line breaks. Where templates of several licences fit one place, the one that explains
most of its words holds, and another version number is another licence.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.sources.tables import read_table

RESERVED = "All-Rights-Reserved"


def _gnu(kind: str, version: str, what: str = "program", stop: str = ":") -> list[str]:
    """The notices of a GNU licence."""
    return [
        f"This work is licensed under the GNU {kind}General Public License, version {version}.",
        f"This {what} is free software{stop} you can redistribute it and/or modify it under the terms of the GNU {kind}General "
        f"Public License as published by the Free Software Foundation, either version {version} of the License, or (at your "
        "option) any later version.",
    ]


def _creative_commons(code: str, kind: str, version: str) -> list[str]:
    """The notices of a Creative Commons licence."""
    area = {"3.0": "Unported", "4.0": "International"}[version]
    return [
        f"Licensed under CC {code} {version}.",
        f"This work is licensed under a Creative Commons {kind} {version} {area} License.",
    ]


_BSD = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
    "that the following conditions are met"
)
_BSD_2 = (
    f"{_BSD}: 1. Redistributions of source code must retain the above copyright notice, this list of conditions and the "
    "following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, this list of "
    "conditions and the following disclaimer in the documentation and/or other materials provided with the distribution."
)
# Notices and licence texts, by licence. Standard wording, without names and years.
TEMPLATES = {
    "MIT": [
        "Released under the MIT License.",
        "Licensed under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        "associated documentation files, to deal in the Software without restriction, including without "
        "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies "
        "of the Software, and to permit persons to whom the Software is furnished to do so",
    ],
    "ISC": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ],
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0",
        "you may not use this file except in compliance with the License. You may obtain a copy of the License at "
        "http://www.apache.org/licenses/LICENSE-2.0",
    ],
    "MPL-2.0": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "If a copy of the MPL was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/.",
    ],
    "GPL-2.0": _gnu("", "2", stop=";"),
    "GPL-3.0": _gnu("", "3"),
    "LGPL-2.1": _gnu("Lesser ", "2.1", "library", ";"),
    "LGPL-3.0": _gnu("Lesser ", "3"),
    "AGPL-3.0": _gnu("Affero ", "3"),
    "BSD-2-Clause": [_BSD_2],
    "BSD-3-Clause": [
        _BSD,  # where the conditions aren't given
        f"{_BSD_2} 3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or "
        "promote products derived from this software without specific prior written permission.",
    ],
    **{
        f"CC-{code}-{version}": _creative_commons(code, kind, version)
        for version in ("3.0", "4.0")
        for code, kind in {
            "BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-ND": "Attribution-NoDerivatives",
            "BY-NC": "Attribution-NonCommercial", "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
            "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives"}.items()
    },
    RESERVED: ["All rights reserved."],
}
LEAST_COVERAGE = 0.85

_WORDS = re.compile(r"\w+").findall
FOUND = "array<struct<license:string,coverage:double,first_word:int,last_word:int>>"


def _anchors(text: list, template: list) -> list[tuple[int, int]]:
    """Positions of the words unique to both sides, as the longest run that rises in both."""
    once = {w for w, n in Counter(template).items() if n == 1} & {w for w, n in Counter(text).items() if n == 1}
    at = {w: i for i, w in enumerate(text) if w in once}
    pairs = [(at[w], j) for j, w in enumerate(template) if w in once]
    tails: list[int] = []
    ends: list[int] = []
    before: list[int] = []
    for k, (i, _) in enumerate(pairs):
        n = bisect_left(tails, i)
        tails[n:n + 1], ends[n:n + 1] = [i], [k]
        before.append(ends[n - 1] if n else -1)
    run, k = [], ends[-1] if ends else -1
    while k >= 0:
        run.append(pairs[k])
        k = before[k]
    return run[::-1]


def align(text: list, template: list) -> list[tuple[int, int]]:
    """Partners (position in the text, position in the template), in rising order."""
    found: list[tuple[int, int]] = []
    todo = [(0, len(text), 0, len(template))]
    while todo:
        a, b, c, d = todo.pop()
        while a < b and c < d and text[a] == template[c]:
            found.append((a, c))
            a, c = a + 1, c + 1
        while a < b and c < d and text[b - 1] == template[d - 1]:
            b, d = b - 1, d - 1
            found.append((b, d))
        run = _anchors(text[a:b], template[c:d]) if a < b and c < d else []
        if run:
            edges = [(-1, -1), *run, (b - a, d - c)]
            found += [(a + i, c + j) for i, j in run]
            todo += [(a + i + 1, a + k, c + j + 1, c + m) for (i, j), (k, m) in zip(edges, edges[1:])]
    return sorted(found)


def _other_number(text: list[str], template: list[str], pairs: list[tuple[int, int]]) -> bool:
    """Whether the text has another number where the template has one."""
    found = {j for _, j in pairs}
    for j, word in enumerate(template):
        if word.isdigit() and j not in found:
            before = max((i for i, k in pairs if k < j), default=-1)
            after = min((i for i, k in pairs if k > j), default=before + 2)
            if any(w.isdigit() for w in text[before + 1:after]):
                return True
    return False


class LicenseScanner:
    """Finds the given templates in texts."""

    def __init__(self, templates: dict[str, list[str]], least: float):
        parts = [(name, _WORDS(t.lower())) for name, ts in templates.items() for t in ts]
        self.vocabulary = {w: i for i, w in enumerate(dict.fromkeys(w for _, t in parts for w in t))}
        self.parts = [(name, [self.vocabulary[w] for w in t]) for name, t in parts]
        self.names = [t for _, t in parts]
        self.need = np.array([int(np.ceil(least * len(t))) for _, t in parts], dtype=np.int64)
        size = len(self.vocabulary)
        # The last place stands for all words that no template has.
        self.counts = np.array([np.bincount(t, minlength=size + 1) for _, t in self.parts]).reshape(len(parts), size + 1)
        self.long = np.array([len(w) > 4 for w in self.vocabulary] + [False])

    def scan(self, text: str | None) -> list[tuple[str, float, int, int]]:
        """The best place of each licence that is covered well enough, best first; reserved rights
        come last, as licence texts often follow them."""
        words = _WORDS((text or "").lower())
        size = len(self.vocabulary)
        ids = np.array([self.vocabulary.get(w, size) for w in words], dtype=np.int64)
        present = np.bincount(ids, minlength=size + 1) > 0
        present[size] = False
        hits = []
        for k in np.flatnonzero(self.counts @ present >= self.need) if len(ids) else []:
            (name, template), need = self.parts[k], int(self.need[k])
            mine = np.flatnonzero(self.counts[k][ids])
            # Only where enough of the template's words lie close together can it be covered.
            reach = 2 * len(template)
            dense = mine[: len(mine) - need + 1][mine[need - 1:] - mine[: len(mine) - need + 1] < reach] if len(mine) >= need else mine[:0]
            if len(dense):  # the same for its long words, which are rarer
                long = np.where(self.long, self.counts[k], 0)
                total = np.concatenate([[0], np.cumsum(long[ids] > 0)])
                dense = dense[total[np.minimum(dense + reach, len(ids))] - total[dense] >= long.sum() - (len(template) - need)]
            upto = -1
            for start in dense.tolist():
                if start < upto:
                    continue
                pairs = align(ids[start:start + reach].tolist(), template)
                if len(pairs) >= need:
                    # The stretch may end too early if it began with words before the notice.
                    again = start + pairs[0][0]
                    start, pairs = max((start, pairs), (again, align(ids[again:again + reach].tolist(), template)), key=lambda p: len(p[1]))
                    upto = start + pairs[-1][0] + 1
                    if not _other_number(words[start:start + reach], self.names[k], pairs):
                        explained = 2 * len(pairs) - len(template)
                        hits.append((explained, len(pairs) / len(template), name, start + pairs[0][0], upto - 1))
        best: dict[str, tuple[float, int, int]] = {}
        taken: list[tuple[int, int, str]] = []
        for _, coverage, name, first, last in sorted(hits, key=lambda h: (-h[0], -h[1], h[3], h[2])):
            if any(first <= b and a <= last and name != other for a, b, other in taken):
                continue
            taken.append((first, last, name))
            hit = (coverage, first, last)
            best[name] = max(best.get(name, hit), hit, key=lambda h: (h[0], -h[1]))
        return sorted(((n, *h) for n, h in best.items()), key=lambda x: (x[0] == RESERVED, -x[1], x[0]))


def scan_licenses(docs: DataFrame, templates: dict[str, list[str]] = TEMPLATES, least: float = LEAST_COVERAGE,
                  text: str = "text") -> DataFrame:
    """Add `licenses` to every row of `docs`: the licences whose notice or text it holds, with
    coverage and place (first and last word, from 0), best first.

    A null or blank text has none. Each text is judged whole and by itself, so repeated rows get
    equal results; of equally covered places the first counts. A column `licenses` is replaced.
    """
    @F.pandas_udf(FOUND)
    def found(texts: pd.Series) -> pd.Series:
        scanner = LicenseScanner(templates, least)
        keys = ("license", "coverage", "first_word", "last_word")
        return pd.Series([[dict(zip(keys, hit)) for hit in scanner.scan(t)] for t in texts])

    return docs.withColumn("licenses", found(F.col(text)))


def document_licenses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The best covered licence of every document, or null, and all that were found."""
    docs = scan_licenses(read_table(spark, sf_dir, "documents").select("doc_id", "text"))
    best = F.get("licenses", F.lit(0))
    return docs.select("doc_id", best["license"].alias("license"), best["coverage"].alias("coverage"), "licenses")
