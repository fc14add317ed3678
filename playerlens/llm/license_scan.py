"""License notices in texts: full license texts, standard file headers and one-line notices.

Every template is cut into word n-grams, and winnowing keeps the smallest hash
of each few neighbours: so few fingerprints do, yet any longer run of words that
a text shares with a template has one in common. An inverted index leads from a
fingerprint to its places in templates. Where a text holds several of a template's
fingerprints along one diagonal, the two are aligned word by word within a
band around it. The alignment gives the matched share of the template and the span.

Changed, missing and added words lower the coverage but don't hide a notice. A
one-line notice must hold every word of the license's name, since "released
under the X license" fits every license. Licenses share many passages, so of
templates that fit the same words the closest is reported.

Words are runs of letters and digits; case and punctuation don't count. The
templates fit in one task's memory, so texts are never shuffled. A null or
empty text gives no rows; a text repeated in several rows gives rows for each.
A notice that occurs twice is reported twice. Extra columns are ignored.
"""

from __future__ import annotations

import re
from bisect import bisect
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from playerlens.llm.ngrams import ngram_hashes

# What one-line notices call each license, by SPDX identifier.
NAMES = {
    "AGPL-3.0-only": ["GNU Affero General Public License version 3", "GNU AGPL v3", "AGPLv3", "AGPL 3.0"],
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0", "Apache 2.0 License"],
    "Artistic-1.0-Perl": ["Artistic License 1.0"],
    "BSD-2-Clause": ["BSD 2-Clause License", "2-Clause BSD License", "Simplified BSD License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "3-Clause BSD License", "New BSD License"],
    "CC-BY-NC-4.0": ["CC BY-NC 4.0", "Creative Commons Attribution-NonCommercial 4.0"],
    "CC0-1.0": ["CC0 1.0"],
    "GPL-2.0-only": ["GNU General Public License, version 2", "GNU GPL version 2", "GNU GPL v2", "GPLv2", "GPL 2.0"],
    "GPL-3.0-only": ["GNU General Public License, version 3", "GNU GPL version 3", "GNU GPL v3", "GPLv3", "GPL 3.0"],
    "ISC": ["ISC License"],
    "LGPL-2.0-only": ["GNU Library General Public License, version 2"],
    "LGPL-2.1-only": ["GNU Lesser General Public License, version 2.1", "GNU LGPL v2.1", "LGPLv2.1", "LGPL 2.1"],
    "LGPL-3.0-only": ["GNU Lesser General Public License, version 3", "GNU LGPL v3", "LGPLv3", "LGPL 3.0"],
    "MIT": ["MIT License"],
    "MPL-1.1": ["Mozilla Public License 1.1", "Mozilla Public License, version 1.1", "MPL 1.1"],
    "MPL-2.0": ["Mozilla Public License 2.0", "Mozilla Public License, version 2.0", "MPL 2.0"],
}
# Words before "under" that belong to a one-line notice.
VERBS = {b"licensed", b"released", b"distributed", b"published", b"available"}

_GNU = (
    "{0} is free software; you can redistribute it and/or modify it under the terms of the GNU {1} as published by the "
    "Free Software Foundation; {2}. {0} is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without "
    "even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {1} for more details."
)
_GNU_NAMES = {
    "GPL": ("This program", "General Public License", ("2.0", "3.0")),
    "LGPL": ("This library", "Lesser General Public License", ("2.1", "3.0")),
    "AGPL": ("This program", "Affero General Public License", ("3.0",)),
}
# Standard headers of source files.
HEADERS = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance "
    "with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless required by "
    "applicable law or agreed to in writing, software distributed under the License is distributed on an \"AS IS\" BASIS, "
    "WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language "
    "governing permissions and limitations under the License.",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not "
    "distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/.",
}
for _short, (_work, _name, _versions) in _GNU_NAMES.items():
    for _version in _versions:
        _number = _version.removesuffix(".0")
        HEADERS[f"{_short}-{_version}-only"] = _GNU.format(_work, _name, f"version {_number} of the License")
        _later = f"either version {_number} of the License, or (at your option) any later version"
        HEADERS[f"{_short}-{_version}-or-later"] = _GNU.format(_work, _name, _later)

LEAST_COVERAGE = 0.8
ROWS_AT_ONCE = 1000

_WORD = re.compile(r"[^\x00-/:-@\[-`{-\x7f]+")
_TO_WORDS = bytes(c if c > 127 or chr(c).isalnum() else 32 for c in range(256))


def license_texts() -> dict[str, str]:
    """The full license texts by SPDX identifier."""
    return {f.stem: f.read_text(encoding="utf-8") for f in sorted((Path(__file__).parent / "licenses").glob("*.txt"))}


def _words(text: bytes) -> list[bytes]:
    return text.lower().translate(_TO_WORDS).split()


@dataclass(frozen=True)
class Template:
    license: str
    words: list[bytes]
    name: frozenset  # places of the words that a notice can't do without

    @property
    def band(self) -> int:
        """How far an alignment may stray from its diagonal: by words added, or missing."""
        return 3 + len(self.words) // 20


def one_line_templates() -> list[Template]:
    """Per license: "under" each of its names, and its identifier as file headers give it."""
    found = []
    for license, names in NAMES.items():
        ids = [license, license.replace("-only", "-or-later"), license.removesuffix("-only")]
        # A name of one word is found together with the word before it.
        single = [name for name in names if len(_words(name.encode())) == 1]
        for start, ends in ((["under"], names), (["under the"], single), (["under the terms of"], names), (["under the terms of the"], single), (["SPDX", "License", "Identifier"], sorted(set(ids)))):
            for end in ends:
                words, name = _words(" ".join([*start, end]).encode()), len(_words(end.encode()))
                found.append(Template(license if end not in ids else end, words, frozenset(range(len(words) - name, len(words)))))
    return found


def long_templates() -> list[Template]:
    """Standard headers and full texts."""
    return [Template(name, _words(text.encode()), frozenset()) for name, text in [*HEADERS.items(), *license_texts().items()]]


def winnowed(hashes: np.ndarray, window: int) -> np.ndarray:
    """Places of the smallest hash of each ``window`` neighbours; of all together, if fewer."""
    if len(hashes) <= window:
        return np.array([hashes.argmin()]) if len(hashes) else np.zeros(0, dtype=np.int64)
    neighbours = np.lib.stride_tricks.sliding_window_view(hashes, window)
    return np.unique(neighbours.argmin(axis=1) + np.arange(len(neighbours)))


def align(template: np.ndarray, words: np.ndarray, diagonal: int, band: int) -> tuple[np.ndarray, np.ndarray]:
    """Best local alignment near a diagonal: the places matched in ``template`` and in ``words``.

    A match counts 2, a changed, missing or added word -1. Word numbers are compared; -1 matches nothing."""
    width, low = 2 * band + 1, diagonal - band
    near = np.full(len(template) + width, -1)
    a, b = max(0, low), max(0, min(len(words), low + len(near)))
    near[a - low : b - low] = words[a:b]
    column = np.arange(width)
    score = np.zeros((len(template) + 1, width + 1), dtype=np.int32)  # the last column stays 0
    for i, wanted in enumerate(template):
        same = near[i : i + width] == wanted
        row = np.maximum(score[i, :-1] + np.where(same, 2, -1), np.maximum(score[i, 1:] - 1, 0))
        score[i + 1, :-1] = np.maximum.accumulate(row + column) - column
    i, b = np.unravel_index(score.argmax(), score.shape)
    matched = []
    while i and score[i, b] > 0:
        if near[i - 1 + b] == template[i - 1] and score[i, b] == score[i - 1, b] + 2:
            matched.append((i - 1, i - 1 + b + low))
            i -= 1
        elif score[i, b] == score[i - 1, b] - 1:
            i -= 1
        elif score[i, b] == score[i - 1, b + 1] - 1:
            i, b = i - 1, b + 1
        else:
            b -= 1
    places = np.array(matched[::-1], dtype=np.int64).reshape(-1, 2)
    return places[:, 0], places[:, 1]


class Scanner:
    """Templates that share an n-gram size and a winnowing window, with their index."""

    def __init__(self, templates: list[Template], gram: int, window: int, least: float):
        self.templates, self.gram, self.window, self.least = templates, gram, window, least
        self.number = {w: i for i, w in enumerate(sorted({w for t in templates for w in t.words}))}
        self.coded = [self.numbers(t.words) for t in templates]
        self.kept, index = [], defaultdict(list)
        for t, hashes in enumerate(ngram_hashes([x.words for x in templates], gram)):
            # Of a one-line notice only n-grams within the name tell anything.
            first = min(templates[t].name, default=0)
            first = min(first, max(0, len(hashes) - 1))
            places = winnowed(hashes[first:], window) + first
            self.kept.append(len(places))
            for place in places.tolist():
                index[int(hashes[place])].append((t, place))
        self.index = dict(index)
        self.prints = np.array(sorted(index), dtype=np.uint64)

    def numbers(self, words: list[bytes]) -> np.ndarray:
        return np.array([self.number.get(w, -1) for w in words], dtype=np.int64)

    def notices(self, words: list[bytes], hashes: np.ndarray) -> list[tuple]:
        """License, template size, matched words and span of every notice, overlaps included."""
        nearest = np.minimum(np.searchsorted(self.prints, hashes), len(self.prints) - 1)
        hits = np.flatnonzero(self.prints[nearest] == hashes)
        if not len(hits):
            return []
        diagonals, found, coded = defaultdict(list), [], self.numbers(words)
        for at in hits.tolist():
            for t, place in self.index[int(hashes[at])]:
                diagonals[t].append(at - place)
        for t, held in diagonals.items():
            template, held = self.templates[t], np.sort(held)
            for near in np.split(held, np.flatnonzero(np.diff(held) > template.band) + 1):
                while len(near) > self.kept[t] // 10:
                    spread = np.searchsorted(near, near + template.band, side="right") - np.arange(len(near))
                    first = int(spread.argmax())
                    if spread[first] <= self.kept[t] // 10:
                        break
                    inside = near[first : first + spread[first]]
                    place, at = align(self.coded[t], coded, int(np.median(inside)), template.band)
                    if len(place) >= self.least * len(template.words) and template.name <= set(place.tolist()):
                        start = int(at[0])
                        if template.name and start and words[start] == b"under" and words[start - 1] in VERBS:
                            start -= 1
                        found.append((template.license, len(template.words), len(place), start, int(at[-1]) + 1))
                    near = np.delete(near, slice(first, first + spread[first]))
        return found


def closest(found: list[tuple]) -> list[tuple]:
    """Of notices that overlap, the one with the most words in common and the fewest others stays."""
    fit = lambda one: (2 * one[2] ** 2 / (one[1] + max(one[4] - one[3], one[1])), one[2])
    chosen = []  # by start; they don't overlap
    for one in sorted(found, key=fit, reverse=True):
        at = bisect(chosen, one[3], key=lambda other: other[3])
        if (not at or chosen[at - 1][4] <= one[3]) and (at == len(chosen) or chosen[at][3] >= one[4]):
            chosen.insert(at, one)
    return chosen


def scanners(least: float = LEAST_COVERAGE) -> list[Scanner]:
    """One-line notices are too short to leave any n-gram out."""
    return [Scanner(one_line_templates(), 2, 1, least), Scanner(long_templates(), 3, 4, least)]


def find_notices(
    docs: DataFrame, least_coverage: float = LEAST_COVERAGE, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per notice: the id, ``license``, ``coverage`` of the template, and the span ``start`` to ``end``.

    Spans count characters; ``end`` is exclusive."""
    kind = pa.list_(pa.struct([("license", pa.string()), ("coverage", pa.float64()), ("start", pa.int32()), ("end", pa.int32())]))

    @F.arrow_udf("array<struct<license:string,coverage:double,start:int,end:int>>")
    def scan(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        held = scanners(least_coverage)
        for batch in batches:
            for at in range(0, len(batch), ROWS_AT_ONCE):
                texts = batch.slice(at, ROWS_AT_ONCE)
                words = [_words(t or b"") for t in texts.cast(pa.binary()).to_pylist()]
                found = [[] for _ in words]
                for scanner in held:
                    for i, hashes in enumerate(ngram_hashes(words, scanner.gram)):
                        picked = winnowed(hashes, scanner.window) if scanner.window > 1 else slice(None)
                        marked = np.zeros_like(hashes)  # 0 is nobody's fingerprint
                        marked[picked] = hashes[picked]
                        found[i] += scanner.notices(words[i], marked)
                rows = []
                for i, notices in enumerate(map(closest, found)):
                    spans = [m.span() for m in _WORD.finditer(texts[i].as_py())] if notices else []
                    rows.append([{"license": name, "coverage": matches / size, "start": spans[first][0], "end": spans[end - 1][1]}
                                 for name, size, matches, first, end in notices])
                yield pa.array(rows, kind)

    return docs.select(id_col, F.explode(scan(text_col)).alias("notice")).select(id_col, "notice.*")
