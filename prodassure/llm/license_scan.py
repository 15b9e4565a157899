"""License scan by patience alignment against template notices.

A region of a text is aligned with a template: words unique to both are
anchors, the longest increasing run of them is kept, and the gaps between
anchors are aligned again in the same way. A license is found where the
aligned words cover most of the template and the words that tell licenses
apart, such as versions, are the same.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from prodassure.llm.license_texts import TEXTS
from prodassure.llm.texts import add_columns, carried, read_documents

_CC_TERMS = {"BY": "Attribution", "SA": "ShareAlike", "NC": "NonCommercial", "ND": "NoDerivatives"}
_GNU_HEADINGS = {
    ("GPL", "1.0"): "February 1989", ("GPL", "2.0"): "June 1991", ("GPL", "3.0"): "29 June 2007", ("LGPL", "2.0"): "June 1991",
    ("LGPL", "2.1"): "February 1999", ("LGPL", "3.0"): "29 June 2007", ("AGPL", "3.0"): "19 November 2007",
}


def _gnu_notices() -> dict[str, tuple[str, ...]]:
    """Notices of the GNU licenses, and the headings of their full texts."""
    notices = {}
    for (short, version), date in _GNU_HEADINGS.items():
        kind = {"GPL": "", "AGPL": "Affero ", "LGPL": "Library " if version == "2.0" else "Lesser "}[short]
        name = f"GNU {kind}General Public License"
        notices[f"{short}-{version}"] = (
            f"This work is licensed under the {name}, version {version}",
            f"is licensed under the {name}, version {version}",
            f"you can redistribute it and/or modify it under the terms of the {name} as published by the Free Software "
            f"Foundation, either version {version} of the License, or (at your option) any later version",
            f"{name} Version {version}, {date}",
            f"licensed under the {short} version {version}",
        )
    return notices


def _cc_notices() -> dict[str, tuple[str, ...]]:
    """Notices of the Creative Commons licenses, and the headings of their full texts."""
    notices = {}
    for code in ("BY", "BY-SA", "BY-NC", "BY-ND", "BY-NC-SA", "BY-NC-ND"):
        name = "-".join(_CC_TERMS[term] for term in code.split("-"))
        for version in ("1.0", "2.0", "2.5", "3.0", "4.0"):
            place = {"4.0": "International", "3.0": "Unported"}.get(version, "Generic")
            notices[f"CC-{code}-{version}"] = (
                f"Licensed under CC {code} {version}",
                f"licensed under a Creative Commons {name} {version} {place} License",
                f"Creative Commons {name} {version} {place} Public License",
            )
    return notices


# Usual notices of public licenses and short licenses' full texts, by name.
TEMPLATES: Mapping[str, Sequence[str]] = {
    "Apache-2.0": ("Licensed under the Apache License, Version 2.0", "Apache License Version 2.0, January 2004"),
    "MIT": (
        "Released under the MIT License",
        "Licensed under the MIT License",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files (the \"Software\"), to deal in the Software without restriction",
        TEXTS["MIT"],
    ),
    "BSD": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met",
    ),
    "ISC": ("Released under the ISC License", "Licensed under the ISC License", TEXTS["ISC"]),
    "MPL-1.1": ("subject to the Mozilla Public License Version 1.1", "Mozilla Public License Version 1.1"),
    "MPL-2.0": ("subject to the terms of the Mozilla Public License, v. 2.0", "Mozilla Public License Version 2.0"),
    "CC0-1.0": ("CC0 1.0 Universal", "Licensed under CC0 1.0"),
    **{name: (TEXTS[name],) for name in ("BSD-2-Clause", "BSD-3-Clause", "0BSD", "Zlib", "Unlicense", "BSL-1.0")},
    **_gnu_notices(),
    **_cc_notices(),
}
# Words that tell licenses apart, besides version numbers: where a template has any, they must match exactly.
DISTINCT = frozenset(
    "apache mit isc mozilla boost cc0 gpl lgpl agpl lesser library affero sa nc nd share sharealike non noncommercial no "
    "noderivatives noderivs".split())
# Share of a template's words that must be aligned, and share of aligned words in the region they span.
COVERAGE = 0.8
# A version number is one word.
_WORD = re.compile(r"\bv?\d+(?:\.\d+)*(?!\w)|\w+")


def _plain(word: str) -> str:
    """A word in lower case; a version number without its v and final zeros, so that v2.0 equals 2."""
    word = word.lower()
    return re.sub(r"(\.0+)+$", "", word.removeprefix("v")) if word[-1].isdecimal() and word.removeprefix("v")[0].isdecimal() else word


def _distinct(words: Sequence[str]) -> list[str]:
    return [word for word in words if word in DISTINCT or word[0].isdecimal()]


def align(template: Sequence[str], text: Sequence[str]) -> list[tuple[int, int]]:
    """Positions of aligned words (template, text), rising in both."""
    pairs, gaps = [], [(0, len(template), 0, len(text))]
    while gaps:
        t0, t1, x0, x1 = gaps.pop()
        while t0 < t1 and x0 < x1 and template[t0] == text[x0]:
            pairs.append((t0, x0))
            t0, x0 = t0 + 1, x0 + 1
        while t0 < t1 and x0 < x1 and template[t1 - 1] == text[x1 - 1]:
            t1, x1 = t1 - 1, x1 - 1
            pairs.append((t1, x1))
        uses, seen = Counter(template[t0:t1]), Counter(text[x0:x1])
        at = {word: i for i, word in enumerate(text[x0:x1], x0) if seen[word] == 1}
        anchors = _rising([(i, at[word]) for i, word in enumerate(template[t0:t1], t0) if uses[word] == 1 and word in at])
        pairs += anchors
        if anchors:
            edges = [(t0 - 1, x0 - 1), *anchors, (t1, x1)]
            gaps += [(a + 1, c, b + 1, d) for (a, b), (c, d) in zip(edges, edges[1:]) if c > a + 1 and d > b + 1]
    return sorted(pairs)


def _rising(pairs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The longest run of pairs, in order of their first item, whose second items rise."""
    tops: list[int] = []
    ends: list[int] = []
    before: list[int] = []
    for i, (_, at) in enumerate(pairs):
        pile = bisect_left(tops, at)
        before.append(ends[pile - 1] if pile else -1)
        tops[pile : pile + 1], ends[pile : pile + 1] = [at], [i]
    run, i = [], ends[-1] if ends else -1
    while i >= 0:
        run.append(pairs[i])
        i = before[i]
    return run[::-1]


@dataclass(frozen=True)
class Template:
    """A template's words, and where its telling words stand.

    The telling words are its longest; together they are too many to be
    missing from a region that covers the template, so only their places in a
    text need to be looked at.
    """

    license: str
    words: tuple[str, ...]
    telling: Mapping[str, tuple[int, ...]]
    distinct: tuple[str, ...]


def prepare(templates: Mapping[str, Sequence[str]], coverage: float = COVERAGE) -> list[Template]:
    prepared = []
    for name, notices in templates.items():
        for notice in notices:
            words = tuple(map(_plain, _WORD.findall(notice)))
            telling: dict[str, tuple[int, ...]] = {}
            for word in sorted(set(words), key=lambda word: (-len(word), word)):
                if sum(map(len, telling.values())) > (1 - coverage) * len(words):
                    break
                telling[word] = tuple(i for i, own in enumerate(words) if own == word)
            prepared.append(Template(name, words, telling, tuple(_distinct(words))))
    return prepared


def scan(text: str, templates: Sequence[Template], coverage: float = COVERAGE) -> list[dict]:
    """Licenses found in a text: license, start and end in code points, and coverage, in order of place.

    Where regions overlap, the one with the most aligned words, less the words left out on either side, counts.
    """
    lower = text.lower()
    likely = [t for t in templates if all(word in lower for word in t.distinct if word in DISTINCT) and any(word in lower for word in t.telling)]
    if not likely:
        return []
    matches = list(_WORD.finditer(text))
    words = [_plain(m[0]) for m in matches]
    present = set(words)
    likely = [t for t in likely if present.issuperset(t.distinct)]
    places: dict[str, list[int]] = {word: [] for t in likely for word in t.telling}
    for i, word in enumerate(words):
        if word in places:
            places[word].append(i)
    found = []
    for template in likely:
        size, done = len(template.words), -1
        slack = int((1 / coverage - 1) * size) + 1
        for first in sorted({at - i for word, own in template.telling.items() for at in places[word] for i in own}):
            start = max(first - slack, done + 1, 0)
            pairs = align(template.words, words[start : max(start, first + size + slack)])
            if coverage * size <= len(pairs) < size:
                # The window may have ended before the notice does: look again from where the notice begins.
                begin = max(start + pairs[0][1] - pairs[0][0], done + 1, 0)
                again = align(template.words, words[begin : begin + size + slack])
                if len(again) > len(pairs):
                    start, pairs = begin, again
            if len(pairs) >= coverage * size and len(pairs) >= coverage * (pairs[-1][1] - pairs[0][1] + 1):
                region = words[start + pairs[0][1] : start + pairs[-1][1] + 1]
                if template.distinct and tuple(_distinct(region)) != template.distinct:
                    continue
                done = start + pairs[-1][1]
                found.append((len(pairs), start + pairs[0][1], done, template))
    kept: list[tuple[int, int, int, Template]] = []
    for match in sorted(found, key=lambda m: (len(m[3].words) + m[2] - m[1] - 3 * m[0], -m[0] / len(m[3].words), m[1])):
        if all(match[2] < start or end < match[1] for _, start, end, _ in kept):
            kept.append(match)
    return [{"license": t.license, "start": matches[start].start(), "end": matches[end].end(), "coverage": n / len(t.words)}
            for n, start, end, t in sorted(kept, key=lambda m: m[1])]


def _scan_all(texts: list[str | None], templates: Sequence[Template]) -> list[list]:
    hints = {word for template in templates for word in template.telling}
    found = []
    for text in texts:
        lower = (text or "").lower()
        found.append(scan(text, templates) if any(word in lower for word in hints) else [])
    return [[sorted({match["license"] for match in own}) for own in found], found]


def scan_licenses(docs: DataFrame, keep: Sequence[str], templates: Mapping[str, Sequence[str]] = TEMPLATES) -> DataFrame:
    """Columns ``keep`` of every row of ``docs`` with its licenses and where they stand.

    ``licenses`` has each name once, ``license_spans`` every place. Both are
    empty where a text has none, is empty or is null.
    """
    added = "licenses array<string>, license_spans array<struct<license: string, start: int, end: int, coverage: double>>"
    start: Callable = partial(partial, _scan_all, templates=prepare(templates))
    return add_columns(docs, keep, added, start).select(*carried(keep), "licenses", "license_spans")


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licenses named in every document."""
    return scan_licenses(read_documents(spark, data_dir), ["doc_id"])
