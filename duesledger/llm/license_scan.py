"""License notices in texts, found by patience alignment with templates.

A template and a passage are aligned on the words that occur exactly once in
both: of these anchors, the longest run in the same order in both is kept, and
the gaps between its members are aligned in the same way. The aligned part of
the template's words is its coverage, so a notice with changed, missing or added
words is still found.
"""

from __future__ import annotations

import bisect
import re
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame

#: Notices by which texts and source files name their license. The words in brackets tell it from others:
#: they must stand in the text one after the other.
NOTICES = {
    "Apache-2.0": ["Licensed under the [Apache License, Version 2.0].", "Released under the [Apache License 2.0]."],
    "BSD": [
        "Released under the [BSD License].",
        "[Redistribution and use in source and binary forms], with or without modification, are permitted provided that "
        "the following conditions are met",
    ],
    "ISC": [
        "Released under the [ISC License].",
        "[Permission to use, copy, modify], and/or distribute this software for any purpose with or without fee is hereby "
        "granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ],
    "MIT": [
        "Released under the [MIT License].",
        "[Permission is hereby granted], free of charge, to any person obtaining a copy of this software "
        "and associated documentation files (the \"Software\"), to deal in the Software without restriction, including "
        "without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies "
        "of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following "
        "conditions: The above copyright notice and this permission notice shall be included in all copies or "
        "substantial portions of the Software.",
    ],
    "MPL-2.0": [
        "Released under the [Mozilla Public License 2.0].",
        "This Source Code Form is subject to the terms of the [Mozilla Public License, v. 2.0].",
    ],
}
GNU_LICENSES = {
    "GPL": ("GNU General Public License", ["2", "3"]),
    "LGPL": ("GNU Lesser General Public License", ["2.1", "3"]),
    "AGPL": ("GNU Affero General Public License", ["3"]),
}
#: The terms of Creative Commons licenses, short and in full.
CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}


def license_notices() -> dict[str, list[str]]:
    """The notices of all known licenses, by name."""
    notices = dict(NOTICES)
    for short, (title, versions) in GNU_LICENSES.items():
        for version in versions:
            notices[f"{short}-{version if '.' in version else version + '.0'}"] = [
                f"This work is licensed under the [{title}], [version {version}].",
                f"licensed under the [{title} v{version}]",
                f"you can redistribute it and/or modify it under the terms of the [{title}] as published by the Free "
                f"Software Foundation, either [version {version}] of the License, or (at your option) any later version.",
            ]
    for short, title in CREATIVE_COMMONS.items():
        for version in ("3.0", "4.0"):
            notices[f"CC-{short}-{version}"] = [
                f"Licensed under [CC {short} {version}].",
                f"This work is licensed under a [Creative Commons {title} {version}] International License.",
            ]
    return notices


_WORDS = re.compile(r"\w+")


def patience_alignment(a: list[str], b: list[str]) -> list[tuple[int, int]]:
    """Aligned positions of equal words in ``a`` and ``b``, rising in both."""
    aligned: list[tuple[int, int]] = []
    gaps = [(0, len(a), 0, len(b))]
    while gaps:
        a_from, a_to, b_from, b_to = gaps.pop()
        # Equal words at both ends of a gap belong together.
        while a_from < a_to and b_from < b_to and a[a_from] == b[b_from]:
            aligned.append((a_from, b_from))
            a_from, b_from = a_from + 1, b_from + 1
        while a_from < a_to and b_from < b_to and a[a_to - 1] == b[b_to - 1]:
            a_to, b_to = a_to - 1, b_to - 1
            aligned.append((a_to, b_to))
        in_a, in_b = Counter(a[a_from:a_to]), Counter(b[b_from:b_to])
        place = {w: i for i, w in enumerate(b[b_from:b_to], b_from) if in_b[w] == 1}
        anchors = [(i, place[w]) for i, w in enumerate(a[a_from:a_to], a_from) if in_a[w] == 1 and w in place]
        if not anchors:
            continue
        # Longest run of anchors that rises in b, by piles as in the card game.
        tops: list[int] = []
        ends: list[int] = []
        previous: list[int] = []
        for k, (_, j) in enumerate(anchors):
            pile = bisect.bisect_left(tops, j)
            previous.append(ends[pile - 1] if pile else -1)
            tops[pile : pile + 1] = [j]
            ends[pile : pile + 1] = [k]
        run, k = [], ends[-1]
        while k >= 0:
            run.append(anchors[k])
            k = previous[k]
        last_a, last_b = a_from, b_from
        for i, j in [*reversed(run), (a_to, b_to)]:
            gaps.append((last_a, i, last_b, j))
            last_a, last_b = i + 1, j + 1
        aligned += run
    return sorted(aligned)


def _passages(words: list[str], template: list[str]) -> Iterator[tuple[int, int]]:
    """Stretches of ``words`` that may hold one copy of the template: from where a pair of its words stands."""
    pairs = {pair: i for i, pair in reversed(list(enumerate(zip(template, template[1:]))))}
    start = end = last = -1
    for at, pair in enumerate(zip(words, words[1:])):
        i = pairs.get(pair)
        if i is None:
            continue
        if start >= 0 and (at > end or i < last - len(template) // 2 or i == 0):
            yield max(0, start), min(end, at)
            start = -1
        if start < 0:
            start = at - i
        end, last = at + 2 * len(template) - i, i
    if start >= 0:
        yield max(0, start), end


class Notice:
    """The words of a notice, and the phrases among them that no other license has."""

    def __init__(self, text: str):
        self.words = _WORDS.findall(text.lower())
        self.phrases = [_WORDS.findall(phrase) for phrase in re.findall(r"\[(.*?)\]", text.lower())]
        self.needed = {word for phrase in self.phrases for word in phrase}

    def coverage(self, words: list[str]) -> float:
        """The aligned part of the notice in ``words``; 0 if a phrase isn't inside the aligned stretch."""
        aligned = patience_alignment(words, self.words)
        if not aligned:
            return 0.0
        stretch = f" {' '.join(words[aligned[0][0] : aligned[-1][0] + 1])} "
        return len(aligned) / len(self.words) if all(f" {' '.join(p)} " in stretch for p in self.phrases) else 0.0


def find_notices(text: str | None, notices: dict[str, list[Notice]], coverage: float) -> dict[str, float]:
    """The licenses whose notices ``text`` contains, with the highest coverage of each."""
    words = _WORDS.findall(text.lower()) if text else []
    known, found = set(words), {}
    for name, texts in notices.items():
        for notice in texts:
            if not notice.needed <= known or sum(w in known for w in notice.words) < coverage * len(notice.words):
                continue
            for start, end in _passages(words, notice.words):
                covered = notice.coverage(words[start:end])
                if covered >= max(coverage, found.get(name, 0)):
                    found[name] = covered
    return found


def scan_licenses(documents: DataFrame, notices: dict[str, list[str]] | None = None, coverage: float = 0.8) -> DataFrame:
    """``doc_id``, ``licenses`` (sorted names) and ``coverage`` (of the best, else 0) of every document.

    A notice counts from ``coverage`` of its words on, case aside, if the words in
    brackets are there in full. NULL and empty texts have none. ``notices`` replaces the known ones.
    """
    split = {name: [Notice(text) for text in texts] for name, texts in (notices or license_notices()).items()}

    def scan(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            found = [find_notices(text, split, coverage) for text in part["text"]]
            yield pd.DataFrame(
                {
                    "doc_id": part["doc_id"],
                    "licenses": [sorted(f) for f in found],
                    "coverage": [max(f.values(), default=0.0) for f in found],
                }
            )

    doc_id = dict(documents.dtypes)["doc_id"]
    return documents.select("doc_id", "text").mapInPandas(scan, f"doc_id {doc_id}, licenses array<string>, coverage double")
