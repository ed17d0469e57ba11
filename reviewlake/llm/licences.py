"""Licence notices in texts, found by the Dice coefficient over word bigrams.

Runs of words anywhere in a text are compared with the templates. Only runs that hold enough of a
template's bigrams to reach the wanted coefficient are looked at, which leaves none out.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from importlib import resources

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlake.sources.tables import read_table

GNU = """This program is free software: you can redistribute it and/or modify it under the terms of the
GNU {0} as published by the Free Software Foundation, either version {1} of the License, or (at your
option) any later version. This program is distributed in the hope that it will be useful, but WITHOUT ANY
WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the
GNU {0} for more details. You should have received a copy of the GNU {0} along with this program. If not,
see <https://www.gnu.org/licenses/>."""
GNU_NAMES = {"AGPL": "Affero General Public License", "GPL": "General Public License",
             "LGPL-2.0": "Library General Public License", "LGPL": "Lesser General Public License",
             "GFDL": "Free Documentation License"}
CC_NAMES = {"BY": "Attribution", "NC": "NonCommercial", "SA": "ShareAlike", "ND": "NoDerivatives"}
#: Headers of source files and short notices by which works name their licence.
NOTICES = {
    "Apache-2.0": ("Licensed under the Apache License, Version 2.0.", """Licensed under the Apache License,
        Version 2.0 (the "License"); you may not use this file except in compliance with the License. You may
        obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless required by
        applicable law or agreed to in writing, software distributed under the License is distributed on an
        "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the
        License for the specific language governing permissions and limitations under the License."""),
    "BSD-3-Clause": ("Use of this source code is governed by a BSD-style license.",
                     "Use of this source code is governed by a BSD-style license that can be found in the "
                     "LICENSE file."),
    "BSL-1.0": ("Distributed under the Boost Software License, Version 1.0.",),
    "CC-BY-4.0": ("This work is licensed under a Creative Commons Attribution 4.0 License.",),
    "EPL-1.0": ("This program and the accompanying materials are made available under the terms of the "
                "Eclipse Public License v1.0 which accompanies this distribution.",),
    "MIT": ("Released under the MIT License.", "Licensed under the MIT License.", "The MIT License (MIT)",
            "Use of this source code is governed by an MIT-style license that can be found in the LICENSE "
            "file."),
    "MPL-2.0": ("This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
                "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a "
                "copy of the MPL was not distributed with this file, You can obtain one at "
                "http://mozilla.org/MPL/2.0/."),
    "OFL-1.1": ("This Font Software is licensed under the SIL Open Font License, Version 1.1.",),
    "all-rights-reserved": ("All rights reserved.",),
}
TOKEN = re.compile(r"[^\W_]+(?:\.\d+)*")


def standard_templates() -> dict[str, list[str]]:
    """Full texts, file headers and short notices of licences, by SPDX identifier where there is one."""
    known = defaultdict(list, {name: list(texts) for name, texts in NOTICES.items()})
    for file in resources.files("reviewlake.llm").joinpath("licence_texts").iterdir():
        name = file.name.removesuffix(".txt")
        known[name] += [file.read_text("utf-8"), f"SPDX-License-Identifier: {name}"]
        family, *parts = name.split("-")
        version = parts.pop() if parts else ""
        if family in GNU_NAMES:
            title = GNU_NAMES.get(name, GNU_NAMES[family])
            known[name] += [GNU.format(title, version.removesuffix(".0")),
                            f"This work is licensed under the GNU {title}, version "
                            f"{version.removesuffix('.0')}."]
        elif family == "CC":
            words = "-".join(CC_NAMES[part] for part in parts)
            known[name] += [f"Licensed under CC {'-'.join(parts)} {version}.",
                            f"This work is licensed under a Creative Commons {words} {version} "
                            "International License."]
    return dict(known)


def tokens(text: str) -> list[str]:
    return TOKEN.findall(lowered(text))


def lowered(text: str) -> str:
    """Lower case with the same positions; only a dotted capital I would become longer."""
    return text.replace("\u0130", "i").lower().replace("licence", "license")


def ranks(values: np.ndarray) -> np.ndarray:
    """How often each value occurs before its place."""
    order = np.argsort(values, kind="stable")
    new = np.ones(len(values), bool)
    np.not_equal(values[order][1:], values[order][:-1], out=new[1:])
    starts = np.flatnonzero(new)
    out = np.empty(len(values), np.int64)
    out[order] = np.arange(len(values)) - np.repeat(starts, np.diff(np.append(starts, len(values))))
    return out


@dataclass(frozen=True)
class Template:
    """A template's bigrams with their counts, its first and last word, and its size.

    Its start and end count as bigrams too, and so do those of a run that is compared with it.
    """

    name: str
    grams: np.ndarray
    counts: np.ndarray
    first: int
    last: int
    size: int


class Text:
    """A text's words and bigrams as seen by one template, for comparing runs of its words."""

    def __init__(self, words: np.ndarray, grams: np.ndarray, hits: np.ndarray, template: Template) -> None:
        self.template, self.grams, self.hits = template, grams, hits
        self.allowed = np.zeros(len(grams), np.int64)
        self.allowed[hits] = template.counts[np.searchsorted(template.grams, grams[hits])]
        self.opens, self.closes = words == template.first, words == template.last

    def shared(self, start: int, stop: int, back: bool = False) -> np.ndarray:
        """Bigrams shared by the runs of 1, 2, ... words from `start`, or back from `stop` - 1."""
        step = -1 if back else 1
        grams, allowed = (x[start:stop - 1][::step] for x in (self.grams, self.allowed))
        near, far = (self.closes, self.opens) if back else (self.opens, self.closes)
        total = far[start:stop][::step].astype(np.int64) + near[stop - 1 if back else start]
        hits = np.flatnonzero(allowed)
        new = np.zeros(len(allowed), np.int64)
        new[hits] = ranks(grams[hits]) < allowed[hits]
        total[1:] += np.cumsum(new)
        return total

    def runs(self, least: float) -> Iterator[tuple[int, int, float]]:
        """Runs like enough to the template as (first word, word after the last, dice).

        They do not overlap, and no other start or end alone would make them more alike.
        """
        size = self.template.size
        longest = int(size * (2 - least) / least + 1e-9) - 1
        ahead = size // 4 + 1
        starts = np.union1d(self.hits, np.flatnonzero(self.opens | self.closes))
        inside = np.searchsorted(self.hits, starts + longest - 1) - np.searchsorted(self.hits, starts)
        starts = starts[inside >= needed(size, least) - 2]
        at, free = 0, 0
        while at < len(starts):
            start = int(starts[at])
            shared = self.shared(start, min(start + longest + ahead, len(self.opens)))
            sizes = np.arange(2, len(shared) + 2) + size
            dice = 2 * shared / sizes
            if dice.max() < least:
                # A start k words later shares one more at most, with runs k words shorter.
                lacking = (least * sizes / 2 - shared).min() - 1
                after = start + min(max(1, int(lacking / (least / 2))), ahead)
            else:
                stop, best = start + int(dice.argmax()) + 1, dice.max()
                while True:
                    low = max(free, stop - longest)
                    dice = 2 * (x := self.shared(low, stop, True)) / (np.arange(2, len(x) + 2) + size)
                    start = stop - int(dice.argmax()) - 1
                    x = self.shared(start, min(start + longest, len(self.opens)))
                    dice = 2 * x / (np.arange(2, len(x) + 2) + size)
                    stop = start + int(dice.argmax()) + 1
                    if dice.max() <= best:
                        break
                    best = dice.max()
                yield start, stop, float(dice.max())
                after = free = max(stop, int(starts[at]) + 1)
            at = int(np.searchsorted(starts, after))


def needed(size: int, least: float) -> int:
    """Bigrams that a run must share with a template of `size` bigrams."""
    return math.ceil(size * least / (2 - least) - 1e-9)


def distinct(found: list[tuple[int, int, str, float]]) -> Iterator[tuple[int, int, str, float]]:
    """Of notices on about the same words the most alike one, and none inside a longer one of its name."""
    found.sort()
    at = 0
    while at < len(found):
        end, stop = found[at][1], at + 1
        while stop < len(found) and found[stop][0] < end:
            end, stop = max(end, found[stop][1]), stop + 1
        kept: list[tuple[int, int, str, float]] = []
        for a, b, name, dice in sorted(found[at:stop], key=lambda n: (-n[3], n[0] - n[1], n[2])):
            if not any(2 * (min(b, y) - max(a, x)) > max(b - a, y - x) for x, y, *_ in kept):
                kept.append((a, b, name, dice))
        for a, b, name, dice in sorted(kept):
            if not any(x <= a and b <= y and y - x > b - a and n == name for x, y, n, _ in kept):
                yield a, b, name, dice
        at = stop


class Templates:
    """Licence templates, with the set of those that have each bigram."""

    def __init__(self, texts: Mapping[str, str | Sequence[str]], least: float) -> None:
        self.least = least
        named = [(name, tokens(text)) for name, some in texts.items()
                 for text in ([some] if isinstance(some, str) else some)]
        named = [(name, words) for name, words in named if words]
        self.ids = {w: i for i, w in enumerate(sorted({w for _, words in named for w in words}), 1)}
        coded = [np.array([self.ids[w] for w in words], np.int64) for _, words in named]
        pairs = [self.pairs(words) for words in coded]
        self.known = np.unique(np.concatenate([*pairs, np.zeros(1, np.int64)]))
        having = np.zeros((len(self.known), len(named)), bool)
        self.templates = []
        for i, ((name, _), words, pair) in enumerate(zip(named, coded, pairs)):
            grams, counts = np.unique(np.searchsorted(self.known, pair), return_counts=True)
            having[grams, i] = True
            self.templates.append(Template(name, grams, counts, int(words[0]), int(words[-1]),
                                           len(words) + 1))
        self.having = np.packbits(having, axis=1, bitorder="little")
        self.least_hits = np.array([needed(t.size, least) - 2 for t in self.templates], np.int64)

    def pairs(self, words: np.ndarray) -> np.ndarray:
        """Numbers of neighbouring words as one number; 0 if one is in no template."""
        return np.where((words[:-1] > 0) & (words[1:] > 0), words[:-1] * (len(self.ids) + 1) + words[1:], 0)

    def scan(self, text: str) -> Iterator[tuple[int, int, str, float]]:
        """Notices in a text as (start, end, name, dice), from the first word's start to the last's end."""
        low = lowered(text)
        words = np.array([self.ids.get(w, 0) for w in TOKEN.findall(low)], np.int64)
        if not len(words) or not self.templates:
            return
        pairs = self.pairs(words)
        places = np.flatnonzero(pairs)
        grams = np.zeros(len(pairs), np.int64)
        grams[places] = np.searchsorted(self.known, pairs[places])
        grams[places[self.known[np.minimum(grams[places], len(self.known) - 1)] != pairs[places]]] = 0
        places = places[grams[places] > 0]
        having = self.having[grams[places]]
        each, count = np.unique(grams[places], return_counts=True)
        total = count @ np.unpackbits(self.having[each], axis=1, count=len(self.templates),
                                      bitorder="little")
        found = []
        for i in np.flatnonzero(total >= self.least_hits).tolist():
            hits = places[having[:, i >> 3] >> (i & 7) & 1 > 0]
            found += [(a, b, self.templates[i].name, dice)
                      for a, b, dice in Text(words, grams, hits, self.templates[i]).runs(self.least)]
        if found:
            spans = [m.span() for m in TOKEN.finditer(low)]
            for a, b, name, dice in distinct(found):
                yield spans[a][0], spans[b - 1][1], name, dice


def licence_notices(docs: DataFrame, templates: Mapping[str, str | Sequence[str]] | None = None,
                    least: float = 0.8, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """Find licence notices anywhere in texts.

    Returns one row per notice: id, start and end (characters), licence and dice, the coefficient,
    at least `least`. Null and empty texts have none; repeated rows are scanned as often.
    """
    known = Templates(standard_templates() if templates is None else templates, least)
    names = ["id", "start", "end", "licence", "dice"]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(i, *notice) for i, body in enumerate(batch["text"])
                     for notice in known.scan(body.as_py() or "")]
            at, start, end, name, dice = zip(*found) if found else ((),) * 5
            yield pa.RecordBatch.from_arrays(
                [batch["id"].take(pa.array(at, pa.int64())), pa.array(start, pa.int64()),
                 pa.array(end, pa.int64()), pa.array(name, pa.string()),
                 pa.array(dice, pa.float64())], names)

    rows = docs.select(F.col(id_col).alias("id"), F.col(text).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(scan, f"id {kind}, start long, end long, licence string, dice double")


def licensed_documents_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence notices in all documents: (doc_id, start, end, licence, dice)."""
    return licence_notices(read_table(spark, tables_dir, "documents")).withColumnRenamed(
        "id", "doc_id")
