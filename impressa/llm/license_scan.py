"""Finds license notices in documents by patience alignment with templates.

Words that occur exactly once in a text and once in a template are anchors;
the longest run of anchors in the same order in both (an increasing
subsequence) is fixed, and the gaps between fixed anchors are aligned the same
way. The share of a template's words that end up aligned is its coverage.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

#: Notices as they stand in texts and file headers, and the terms of short licenses.
#: Words in braces tell a license from others: they must stand in a text as they are.
NOTICES = {
    "MIT": [
        "Released under the {MIT} License.",
        "Licensed under the {MIT} License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        'software and {associated} documentation files (the "Software"), to {deal} in the Software '
        "without restriction"],
    "BSL-1.0": [
        "Distributed under the {Boost} Software License, Version 1.0.",
        "Permission is hereby granted, free of charge, to any person or {organization} obtaining a "
        "copy of the software and {accompanying} documentation covered by this license"],
    "ISC": [
        "Licensed under the {ISC} License.",
        "Permission to use, copy, modify, and/or distribute this software for any purpose {with or "
        "without fee} is hereby granted, {provided} that the above copyright notice and this "
        "permission notice appear in all copies."],
    "0BSD": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose {with or "
        "without fee} is hereby granted."],
    "BSD": ["Licensed under the {BSD License}."],
    "BSD-2-Clause": [
        "Licensed under the {BSD 2-Clause} License.",
        "{Redistribution} and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met: Redistributions of source code "
        "must retain the above copyright notice, this list of conditions and the following "
        "disclaimer. Redistributions in binary form must {reproduce} the above copyright notice, "
        "this list of conditions and the following disclaimer in the documentation and/or other "
        "materials provided with the distribution."],
    "BSD-3-Clause": [
        "Licensed under the {BSD 3-Clause} License.",
        "{Redistribution} and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met: Redistributions of source code "
        "must retain the above copyright notice, this list of conditions and the following "
        "disclaimer. Redistributions in binary form must {reproduce} the above copyright notice, "
        "this list of conditions and the following disclaimer in the documentation and/or other "
        "materials provided with the distribution. Neither the name of the copyright holder nor the "
        "names of its contributors may be used to {endorse} or promote products derived from this "
        "software without specific prior written permission."],
    "Apache-2.0": [
        "Licensed under the {Apache} License, Version {2.0}.",
        'Licensed under the {Apache} License, Version {2.0} (the "License"); you may not use this file '
        "except in compliance with the License."],
    "MPL-2.0": [
        "This Source Code Form is subject to the terms of the {Mozilla} Public License, v. {2.0}."],
    "GPL-2.0": [
        "This work is licensed under the {GNU General Public License}, {version 2}.",
        "This program is free software; you can redistribute it and/or modify it under the terms "
        "of the {GNU General Public License} as published by the Free Software Foundation; either "
        "{version 2} of the License, or (at your option) any later version."],
    "GPL-3.0": [
        "This work is licensed under the {GNU General Public License}, {version 3}.",
        "This program is free software: you can redistribute it and/or modify it under the terms "
        "of the {GNU General Public License} as published by the Free Software Foundation, either "
        "{version 3} of the License, or (at your option) any later version."],
    "LGPL-2.1": [
        "This library is free software; you can redistribute it and/or modify it under the terms "
        "of the {GNU Lesser General Public License} as published by the Free Software Foundation; "
        "either {version 2.1} of the License, or (at your option) any later version."],
    "LGPL-3.0": [
        "This work is licensed under the {GNU Lesser General Public License}, {version 3}."],
    "AGPL-3.0": [
        "This work is licensed under the {GNU Affero General Public License}, {version 3}.",
        "This program is free software: you can redistribute it and/or modify it under the terms "
        "of the {GNU Affero General Public License} as published by the Free Software Foundation, "
        "either {version 3} of the License, or (at your option) any later version."],
    "Unlicense": [
        "This is free and {unencumbered} software released into the public domain."],
    "CC0-1.0": ["Licensed under {CC0 1.0}."],
    "CC-BY-4.0": [
        "Licensed under {CC BY 4.0}.",
        "This work is licensed under a Creative Commons {Attribution 4.0} International License."],
    "CC-BY-SA-4.0": [
        "Licensed under {CC BY-SA 4.0}.",
        "This work is licensed under a Creative Commons {Attribution-ShareAlike 4.0} International "
        "License."],
    "CC-BY-NC-4.0": [
        "Licensed under {CC BY-NC 4.0}.",
        "This work is licensed under a Creative Commons {Attribution-NonCommercial 4.0} "
        "International License."],
    "CC-BY-ND-4.0": ["Licensed under {CC BY-ND 4.0}."],
    "CC-BY-NC-SA-4.0": ["Licensed under {CC BY-NC-SA 4.0}."],
    "CC-BY-NC-ND-4.0": ["Licensed under {CC BY-NC-ND 4.0}."],
    "all-rights-reserved": ["{All rights reserved}."],
}

_WORD = re.compile(r"[^\W_]+(?:[.-][^\W_]+)*")


def _increasing(pairs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The longest subsequence of pairs, ordered by the first, whose second numbers increase."""
    tops: list[int] = []
    piles: list[int] = []
    back = []
    for k, (_, b) in enumerate(pairs):
        pile = bisect_left(tops, b)
        tops[pile:pile + 1] = [b]
        piles[pile:pile + 1] = [k]
        back.append(piles[pile - 1] if pile else -1)
    out, k = [], piles[-1] if piles else -1
    while k >= 0:
        out.append(pairs[k])
        k = back[k]
    return out[::-1]


def patience_align(text: list[str], template: list[str]) -> list[tuple[int, int]]:
    """Aligned positions (in text, in template), increasing in both."""
    aligned: list[tuple[int, int]] = []
    gaps = [(0, len(text), 0, len(template))]
    while gaps:
        a, a_end, b, b_end = gaps.pop()
        while a < a_end and b < b_end and text[a] == template[b]:
            aligned.append((a, b))
            a, b = a + 1, b + 1
        while a < a_end and b < b_end and text[a_end - 1] == template[b_end - 1]:
            a_end, b_end = a_end - 1, b_end - 1
            aligned.append((a_end, b_end))
        if a == a_end or b == b_end:
            continue
        in_text, in_template = Counter(text[a:a_end]), Counter(template[b:b_end])
        at = {w: i for i, w in enumerate(template[b:b_end], b) if in_template[w] == 1}
        fixed = _increasing([(i, at[w]) for i, w in enumerate(text[a:a_end], a)
                             if in_text[w] == 1 and w in at])
        aligned += fixed
        if fixed:
            stops = [(a - 1, b - 1), *fixed, (a_end, b_end)]
            gaps += [(x + 1, x2, y + 1, y2) for (x, y), (x2, y2) in zip(stops, stops[1:])]
    return sorted(aligned)


class Template(NamedTuple):
    """The words of a notice, and those that tell it from others."""

    license: str
    words: list[str]
    telling: list[range]  # positions of words that must follow each other in a text too
    lead: int  # position of the telling word around which texts are searched
    reach: int  # characters around it that hold the notice and a few inserted words

    @classmethod
    def of(cls, license: str, notice: str) -> Template:
        words: list[str] = []
        telling = []
        for i, part in enumerate(re.split("[{}]", notice)):
            found = [w.lower() for w in _WORD.findall(part)]
            if i % 2:
                telling.append(range(len(words), len(words) + len(found)))
            words += found
        # The longest words are the rarest.
        lead = max((i for t in telling or [range(len(words))] for i in t),
                   key=lambda i: (words.count(words[i]) == 1, len(words[i]), -i))
        return cls(license, words, telling, lead, sum(map(len, words)) * 2 + 40)


class NoticeFinder:
    """Finds every place of a text that covers enough of a template."""

    def __init__(self, notices: Mapping[str, list[str]], coverage: float):
        self.coverage = coverage
        self.leads: dict[str, list[Template]] = {}
        for template in (Template.of(name, t) for name, texts in notices.items() for t in texts):
            self.leads.setdefault(template.words[template.lead], []).append(template)
        lead = "|".join(sorted(map(re.escape, self.leads), key=lambda w: (-len(w), w)))
        self.any_lead = re.compile(rf"(?<![^\W_])(?<![^\W_][.-])(?:{lead})(?![.-]?[^\W_])", re.I)

    def _align(self, text: str, template: Template, begin: int, lead: tuple[int, int],
               end: int) -> tuple[float, int, int, int] | None:
        """(coverage, words aligned, first character, end) of the notice around a lead, if any."""
        left = list(_WORD.finditer(text, max(begin, lead[0] - template.reach), lead[0]))
        right = list(_WORD.finditer(text, lead[1], min(end, lead[1] + template.reach)))
        at, middle = template.lead, len(left)
        place = {b: a for a, b in patience_align([m[0].lower() for m in left], template.words[:at])}
        place[at] = middle
        place |= {at + 1 + b: middle + 1 + a for a, b in
                  patience_align([m[0].lower() for m in right], template.words[at + 1:])}
        if len(place) < self.coverage * len(template.words) or any(
                place.get(i) != place.get(t[0], -len(t)) + i - t[0] for t in template.telling for i in t):
            return None
        spans = [*(m.span() for m in left), lead, *(m.span() for m in right)]
        return (len(place) / len(template.words), len(place),
                spans[min(place.values())][0], spans[max(place.values())][1])

    def find(self, text: str) -> list[tuple[str, float, int, int]]:
        """(license, coverage, first character, end) of each notice, best template per place."""
        leads: dict[str, list[tuple[int, int]]] = {}
        for lead in self.any_lead.finditer(text):
            leads.setdefault(lead[0].lower(), []).append(lead.span())
        found = []
        for word, spans in leads.items():
            # A notice ends before the same word comes again, so repeated ones stay apart.
            begins = [0, *(end for _, end in spans)]
            ends = [*(start for start, _ in spans[1:]), len(text)]
            for template in self.leads.get(word, []):
                for begin, lead, end in zip(begins, spans, ends):
                    notice = self._align(text, template, begin, lead, end)
                    if notice:
                        found.append((template.license, *notice))
        kept: list[tuple[str, float, int, int]] = []
        taken: list[tuple[int, int]] = []  # in order, without overlaps
        for name, share, _, start, end in sorted(found, key=lambda x: (-x[2], -x[1], x[0], x[3])):
            i = bisect_left(taken, (start, end))
            if (i == 0 or taken[i - 1][1] <= start) and (i == len(taken) or end <= taken[i][0]):
                taken.insert(i, (start, end))
                kept.append((name, share, start, end))
        return sorted(kept, key=lambda x: x[2])


def scan_licenses(docs: DataFrame, notices: Mapping[str, list[str]] | None = None,
                  coverage: float = 0.8) -> DataFrame:
    """One row per document: doc_id and licenses, an array in the order of the text.

    Each entry has license, coverage (share of the template's words aligned),
    start and length in characters. Of overlapping matches the one with more
    aligned words stays, then the better covered. Documents without a notice, NULL
    and empty texts have an empty array, an empty table gives an empty one;
    texts of any length are searched to their end, other columns are ignored and
    repeated rows stay. Case, punctuation and line breaks don't matter.

    `notices` maps a license to its notices, written as in `NOTICES`. A notice
    without words in braces must keep its longest word.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()
    finder = NoticeFinder(NOTICES if notices is None else notices, coverage)
    kind = pa.list_(pa.struct([("license", pa.string()), ("coverage", pa.float64()),
                               ("start", pa.int64()), ("length", pa.int64())]))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [[{"license": n, "coverage": c, "start": s, "length": e - s}
                      for n, c, s, e in finder.find(t or "")]
                     for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(found, kind)], ["doc_id", "licenses"])

    return docs.select("doc_id", "text").mapInArrow(
        scan, f"doc_id {id_type}, "
              "licenses array<struct<license:string,coverage:double,start:bigint,length:bigint>>")
