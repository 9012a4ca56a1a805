"""Finds license notices in texts by patience alignment with the notices' wording.

Words that stand once in the notice and once in a stretch of text are anchors.
The longest run of anchors in the same order is kept, and the gaps between them
are aligned in the same way. The share of the notice's words that end up aligned
is its coverage.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamtally.llm.text_hashes import map_texts

MIN_COVERAGE = 0.8

_GNU_TERMS = ("you can redistribute it and/or modify it under the terms of the {{{name}}} License as published by the Free "
              "Software Foundation, either version {{{version}}} of the License, or (at your option) any later version.")
_BSD_TERMS = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
    "following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list "
    "of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright "
    "notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided "
    "with the distribution.")
_MIT_TERMS = (
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
    "documentation files (the \"Software\"), to deal in the Software without restriction, including without "
    "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of "
    "the Software, and to permit persons to whom the Software is furnished to do so, subject to the following "
    "conditions: The above copyright notice and this permission notice shall be included in all copies or "
    "substantial portions of the Software.")


def _gnu(name: str, short: str, version: str) -> list[str]:
    """Notices of a GNU license: by its name, by its short name, and the one for file headers."""
    return [f"{{{name} License {version}}}", f"This work is licensed under the {{{name}}} License, version {{{version}}}.",
            f"Licensed under {{{short} {version}}}", f"{{GNU {short} {version}}}", f"Released under the {{{short} {version}}} License.",
            "This program is free software: " + _GNU_TERMS.format(name=name, version=version)]


def _creative_commons(part: str, name: str, version: str) -> list[str]:
    """Notices of a Creative Commons license: by its short name and by its full one."""
    return [f"Licensed under {{CC {part} {version}}}.",
            f"This work is licensed under a Creative Commons {{{name} {version}}} International License."]


# Wording of common notices, by license. Words in braces name the license or its version.
# "v" and "version" are not read as words, and 3.0 is the same version as 3.
NOTICES = {
    "AGPL-3.0": _gnu("GNU Affero General Public", "AGPL", "3"),
    "Apache-2.0": [
        "{Apache License 2.0}",
        "Licensed under the {Apache} License, Version {2.0}.",
        "Released under the {Apache 2.0} License.",
        "Licensed under the {Apache} License, Version {2.0} (the \"License\"); you may not use this file except in "
        "compliance with the License. You may obtain a copy of the License at "
        "http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in writing, "
        "software distributed under the License is distributed on an \"AS IS\" BASIS, WITHOUT WARRANTIES OR "
        "CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language governing "
        "permissions and limitations under the License.",
    ],
    "BSL-1.0": [
        "{Boost Software License 1.0}",
        "Distributed under the {Boost} Software License, Version {1.0}. (See accompanying file LICENSE_1_0.txt or copy at "
        "https://www.boost.org/LICENSE_1_0.txt)",
    ],
    "BSD": ["Released under the {BSD} License."],
    "BSD-2-Clause": [
        "{BSD 2-Clause License}",
        "Released under the {BSD 2-Clause} License.",
        "Released under the {2-Clause BSD} License.",
        _BSD_TERMS,
    ],
    "BSD-3-Clause": [
        "{BSD 3-Clause License}",
        "Released under the {BSD 3-Clause} License.",
        "Released under the {3-Clause BSD} License.",
        _BSD_TERMS + " 3. Neither the name of the copyright holder nor the names of its contributors may be used to "
        "{endorse or promote} products derived from this software without specific prior written permission.",
    ],
    **{f"CC-{part}-{version}": _creative_commons(part, name, version) for version in ("3.0", "4.0") for part, name in {
        "BY": "Attribution",
        "BY-SA": "Attribution-ShareAlike",
        "BY-ND": "Attribution-NoDerivatives",
        "BY-NC": "Attribution-NonCommercial",
        "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
        "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
    }.items()},
    "CC0-1.0": [
        "Released under {CC0}.",
        "Released under {CC0 1.0}.",
        "To the extent possible under law, the author has waived all copyright and related or neighboring rights to "
        "this work.",
    ],
    "EPL-2.0": [
        "{Eclipse Public License 2.0}",
        "This program and the accompanying materials are made available under the terms of the {Eclipse} Public License "
        "{2.0} which is available at https://www.eclipse.org/legal/epl-2.0/",
    ],
    "GPL-2.0": _gnu("GNU General Public", "GPL", "2"),
    "GPL-3.0": _gnu("GNU General Public", "GPL", "3"),
    "ISC": [
        "{ISC License}",
        "Released under the {ISC} License.",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ],
    "LGPL-2.1": _gnu("GNU Lesser General Public", "LGPL", "2.1"),
    "LGPL-3.0": _gnu("GNU Lesser General Public", "LGPL", "3"),
    "MIT": [
        "{MIT License}",
        "Released under the {MIT} License.",
        _MIT_TERMS,
        _MIT_TERMS + " THE SOFTWARE IS PROVIDED \"AS IS\", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT "
        "NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO "
        "EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN "
        "ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR "
        "OTHER DEALINGS IN THE SOFTWARE.",
    ],
    "MPL-2.0": [
        "{Mozilla Public License 2.0}",
        "Licensed under the {Mozilla} Public License, Version {2.0}.",
        "Released under the {MPL 2.0} License.",
        "This Source Code Form is subject to the terms of the {Mozilla} Public License, v. {2.0}. If a copy of the MPL "
        "was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/.",
    ],
    "Unlicense": [
        "Released under the {Unlicense}.",
        "This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, "
        "publish, use, compile, sell, or distribute this software, either in source code form or as a compiled "
        "binary, for any purpose, commercial or non-commercial, and by any means.",
    ],
    "Zlib": [
        "{zlib License}",
        "Released under the {zlib} License.",
        "This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held "
        "liable for any damages arising from the use of this software. Permission is granted to anyone to use this "
        "software for any purpose, including commercial applications, and to alter it and redistribute it freely, "
        "subject to the following restrictions: 1. The origin of this software must not be misrepresented; you must not "
        "claim that you wrote the original software. If you use this software in a product, an acknowledgment in the "
        "product documentation would be appreciated but is not required. 2. Altered source versions must be plainly "
        "marked as such, and must not be misrepresented as being the original software. 3. This notice may not be removed "
        "or altered from any source distribution.",
    ],
}
for _license, _notices in NOTICES.items():
    _notices.append(f"{{SPDX-License-Identifier: {_license}}}")

# A number with its parts, or letters; those before a version, such as "GPLv3", end where it begins.
WORD = re.compile(r"[0-9]+(?:\.[0-9]+)*|[^\W\d_]+?(?=v?[0-9])|[^\W\d_]+")
UNREAD = frozenset(("v", "version"))


def words_of(text: str) -> list[tuple[str, int, int]]:
    """The words of a text with their start and end; version numbers go without zeros at their end."""
    found = [(m[0].lower(), *m.span()) for m in WORD.finditer(text)]
    return [(re.sub(r"(\.0)+$", "", word) if "." in word else word, a, b) for word, a, b in found if word not in UNREAD]


def rising(places: Sequence[int]) -> list[int]:
    """The indexes of a longest strictly rising subsequence."""
    tops: list[int] = []
    last: list[int] = []
    before = [-1] * len(places)
    for i, place in enumerate(places):
        pile = bisect_left(tops, place)
        if pile == len(tops):
            tops.append(place)
            last.append(i)
        else:
            tops[pile], last[pile] = place, i
        before[i] = last[pile - 1] if pile else -1
    found, at = [], last[-1] if last else -1
    while at >= 0:
        found.append(at)
        at = before[at]
    return found[::-1]


def align(text: Sequence[str], notice: Sequence[str]) -> list[tuple[int, int]]:
    """Pairs of places of equal words, rising on both sides."""
    pairs: list[tuple[int, int]] = []
    open_parts = [(0, len(text), 0, len(notice))]
    while open_parts:
        a, b, c, d = open_parts.pop()
        while a < b and c < d and text[a] == notice[c]:
            pairs.append((a, c))
            a, c = a + 1, c + 1
        while a < b and c < d and text[b - 1] == notice[d - 1]:
            b, d = b - 1, d - 1
            pairs.append((b, d))
        if a == b or c == d:
            continue
        mine, theirs = Counter(text[a:b]), Counter(notice[c:d])
        at = {word: i for i, word in enumerate(notice[c:d], c) if theirs[word] == 1}
        anchors = [(i, at[word]) for i, word in enumerate(text[a:b], a) if mine[word] == 1 and word in at]
        anchors = [anchors[i] for i in rising([place for _, place in anchors])]
        pairs.extend(anchors)
        if anchors:
            edges = [(a - 1, c - 1), *anchors, (b, d)]
            open_parts.extend((i + 1, k, j + 1, m) for (i, j), (k, m) in zip(edges[:-1], edges[1:]))
    return sorted(pairs)


class Notice:
    """One wording, with words of which a text that covers it must hold at least one.

    Words in braces are a name: a text must have all of them, next to each other.
    """

    def __init__(self, license_id: str, text: str, min_coverage: float):
        self.license = license_id
        self.words: list[str] = []
        self.names: list[range] = []
        for i, part in enumerate(re.split(r"[{}]", text)):
            first = len(self.words)
            self.words.extend(word for word, _, _ in words_of(part))
            if i % 2:
                self.names.append(range(first, len(self.words)))
        self.needed = -(-len(self.words) * min_coverage // 1)
        # As many words may be missing as leave the coverage, so one of the next longest set is there.
        missing = len(self.words) - int(self.needed)
        order = sorted(range(len(self.words)), key=lambda i: (-len(self.words[i]), i))
        self.marks: dict[str, list[int]] = {}
        for i in order[:missing + 1]:
            self.marks.setdefault(self.words[i], []).append(i)

    def named(self, pairs: Sequence[tuple[int, int]]) -> bool:
        """Whether the aligned words hold every name of the notice in one piece."""
        at = {place: i for i, place in pairs}
        return all(at.get(place, -1) == at.get(name[0], -2) + place - name[0] for name in self.names for place in name)

    def find(self, words: Sequence[str]) -> Iterator[tuple[int, int, float]]:
        """First word, last word and coverage of each stretch of text that carries the notice."""
        length, slack = len(self.words), len(self.words) // 4 + 1
        done = 0
        for at, word in enumerate(words):
            for place in self.marks.get(word, ()) if at >= done else ():
                low, high = max(done, at - place - slack), at - place + length + slack
                pairs = align(words[low:high], self.words)
                if len(pairs) >= self.needed and self.named(pairs):
                    done = low + pairs[-1][0] + 1
                    yield low + pairs[0][0], done - 1, len(pairs) / length
                    break


class LicenseScanner:
    """Finds all notices in a text."""

    def __init__(self, notices: Mapping[str, Sequence[str]], min_coverage: float):
        self.notices = [Notice(name, text, min_coverage) for name, texts in notices.items() for text in texts]
        self.marks = ahocorasick.Automaton()
        for mark in {mark for notice in self.notices for mark in notice.marks}:
            self.marks.add_word(mark, mark)
        self.marks.make_automaton()

    def scan(self, text: str) -> list[dict]:
        """License, coverage and code points of each notice, in order; of overlapping ones the longest."""
        lower = text.lower()
        seen = {mark for _, mark in self.marks.iter(lower)}
        notices = [notice for notice in self.notices if not seen.isdisjoint(notice.marks)]
        if not notices:
            return []
        read = words_of(text)
        words, places = [word for word, _, _ in read], [place for _, *place in read]
        found = [(first, last, coverage, notice) for notice in notices for first, last, coverage in notice.find(words)]
        found.sort(key=lambda x: (-len(x[3].words) * x[2], x[0], x[3].license))
        kept: list[tuple] = []
        for match in found:
            if all(match[1] < other[0] or other[1] < match[0] for other in kept):
                kept.append(match)
        return [{"license": notice.license, "coverage": coverage, "start": places[first][0], "end": places[last][1]}
                for first, last, coverage, notice in sorted(kept, key=lambda x: x[0])]


def scan_licenses(df: DataFrame, key: str, text: str, notices: Mapping[str, Sequence[str]] = NOTICES,
                  min_coverage: float = MIN_COVERAGE) -> DataFrame:
    """One row per document: ``key`` and ``licenses``, the notices found in its whole text.

    Each notice has ``license``, ``coverage`` (the share of the notice's words
    that the text has in order), and ``start`` and ``end`` in code points, the end
    exclusive. Notices with less than ``min_coverage`` are left out, and so are
    those whose words in braces, the license's name and version, the text lacks. A null or
    empty text has none. Repeated rows stay; other columns are ignored.
    """
    def scanned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = LicenseScanner(notices, min_coverage)
        kind = pa.list_(pa.struct([("license", pa.string()), ("coverage", pa.float64()),
                                   ("start", pa.int64()), ("end", pa.int64())]))
        for batch in batches:
            found = [scanner.scan(value.as_py() or "") for value in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, kind)], names=["key", "licenses"])

    kind = df.schema[key].dataType.simpleString()
    rows = df.select(F.col(key).alias("key"), F.col(text).alias("text"))
    return map_texts(
        rows, scanned, f"key {kind}, licenses array<struct<license:string,coverage:double,start:bigint,end:bigint>>"
    ).withColumnRenamed("key", key)
