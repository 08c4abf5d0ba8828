"""Licences of files, by likeness to known notices and by folder.

Known are one-line notices, the headers that licences ask for, and full licence
texts. Lines and runs of neighbouring lines of a file, and the whole of a licence
file, are compared with them by the cosine of their TF-IDF vectors. Word
frequencies come from all files. An SPDX-License-Identifier line counts as it
stands. A file without a notice of its own takes the licence of the nearest
folder above it that has a licence file.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from importlib import resources

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postpulse.llm.words import ALNUM_FOLDED

#: Short notices by SPDX licence name.
NOTICES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
    "BSD-3-Clause": "Use of this source code is governed by a BSD-style 3-clause license.",
    "CC-BY-4.0": "Licensed under CC BY 4.0.",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3.",
    "MIT": "Released under the MIT License.",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, version 2.0.",
}

_GNU = (
    "{this} is free software: you can redistribute it and/or modify it under the terms of the GNU {name} as published by "
    "the Free Software Foundation, either version {version} of the License, or (at your option) any later version. {this} is "
    "distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of "
    "MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {name} for more details. You should have received a "
    "copy of the GNU {name} along with {this}. If not, see <https://www.gnu.org/licenses/>."
)
_CREATIVE_COMMONS = (
    "This work is licensed under the Creative Commons {name} 4.0 International License. To view a copy of this license, "
    "visit http://creativecommons.org/licenses/{code}/4.0/"
)
_FOUND_IN_FILE = "This source code is licensed under the {name} license found in the LICENSE file in the root directory of this source tree."

#: Headers of source files by SPDX licence name.
HEADERS = [
    (
        "Apache-2.0",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with '
        "the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless required by "
        'applicable law or agreed to in writing, software distributed under the License is distributed on an "AS IS" BASIS, '
        "WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language "
        "governing permissions and limitations under the License.",
    ),
    ("GPL-1.0", _GNU.format(this="This program", name="General Public License", version="1")),
    ("GPL-2.0", _GNU.format(this="This program", name="General Public License", version="2")),
    ("GPL-3.0", _GNU.format(this="This program", name="General Public License", version="3")),
    ("LGPL-2.0", _GNU.format(this="This library", name="Library General Public License", version="2")),
    ("LGPL-2.1", _GNU.format(this="This library", name="Lesser General Public License", version="2.1")),
    ("LGPL-3.0", _GNU.format(this="This library", name="Lesser General Public License", version="3")),
    ("AGPL-3.0", _GNU.format(this="This program", name="Affero General Public License", version="3")),
    (
        "MPL-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not "
        "distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/.",
    ),
    ("BSD-3-Clause", "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file."),
    ("BSD-3-Clause", _FOUND_IN_FILE.format(name="BSD-style")),
    ("MIT", _FOUND_IN_FILE.format(name="MIT")),
    ("MIT", "Use of this source code is governed by an MIT-style license that can be found in the LICENSE file."),
    ("CC-BY-4.0", _CREATIVE_COMMONS.format(name="Attribution", code="by")),
    ("CC-BY-SA-4.0", _CREATIVE_COMMONS.format(name="Attribution-ShareAlike", code="by-sa")),
    ("CC-BY-NC-4.0", _CREATIVE_COMMONS.format(name="Attribution-NonCommercial", code="by-nc")),
]
#: Up to this length a full text is looked for like a header, as short licences stand at the top of source files.
HEADER_WORDS = 400
LICENCE_FILES = ["license", "licence", "copying", "notice"]


_SPDX_NAME = r"\(*[A-Za-z0-9](?:[\w.+:-]*[\w+])?\)*"
_SPDX_LINE = re.compile(rf"SPDX-License-Identifier:[ \t]*({_SPDX_NAME}(?:[ \t]+(?:AND|OR|WITH)[ \t]+{_SPDX_NAME})*)", re.ASCII)


def full_texts() -> list[tuple[str, str]]:
    """SPDX licence names and the texts of the licences."""
    files = sorted((resources.files("postpulse.llm") / "licence_texts").iterdir(), key=lambda file: file.name)
    return [(file.name.removesuffix(".txt"), file.read_text(encoding="utf-8")) for file in files]


def _words(text: str) -> list[bytes]:
    return text.encode().translate(ALNUM_FOLDED).split()


def _notice_frequencies(files: DataFrame, vocabulary: set[bytes]) -> tuple[int, dict[bytes, int]]:
    """The number of files, and in how many each word of the notices occurs."""

    def count(batches):
        seen, total = Counter(), 0
        for batch in batches:
            total += batch.num_rows
            for text in batch.column(0).to_pylist():
                seen.update(vocabulary.intersection(_words(text or "")))
        rows = [("", total), *((word.decode(), n) for word, n in seen.items())]
        yield pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows]), pa.array([r[1] for r in rows], pa.int64())], names=["word", "n"])

    counts = files.select("text").mapInArrow(count, "word string, n bigint").groupBy("word").agg(F.sum("n")).collect()
    by_word = {word.encode(): n for word, n in counts}
    return by_word.pop(b"", 0), by_word


class NoticeMatcher:
    """Cosines with known texts; words that none of them has weigh as much as the rarest."""

    def __init__(self, known: list[tuple[str, str]], files: int, frequencies: dict[bytes, int], least_cosine: float):
        self.names, self.least = [name for name, _ in known], least_cosine
        counts = [Counter(_words(text)) for _, text in known]
        self.sizes = [sum(own.values()) for own in counts]
        self.vocabulary = {word: i for i, word in enumerate(sorted(set().union(*counts)))}
        weight = lambda n: math.log((files + 1) / (n + 1)) + 1
        self.weights = np.array([weight(frequencies.get(word, 0)) for word in self.vocabulary])
        self.other = weight(0)
        self.vectors = np.zeros((len(self.vocabulary), len(known)))
        for i, own in enumerate(counts):
            at = [self.vocabulary[word] for word in own]
            self.vectors[at, i] = np.array(list(own.values())) * self.weights[at]
        self.vectors /= np.sqrt((self.vectors**2).sum(axis=0))
        self.shares = self.vectors**2

    def best(self, text: str, whole: bool) -> tuple[float, str | None]:
        """The likest known text and its cosine, or 0 and None below the least cosine.

        Compared are lines, runs of lines about as long as a header, and with
        `whole` all of the text.
        """
        if stated := _SPDX_LINE.search(text):
            return 1.0, stated[1]
        # No cosine exceeds the root of the share that the common words have in a known text.
        common = [self.vocabulary[word] for word in self.vocabulary.keys() & set(_words(text))]
        likely = np.flatnonzero(self.shares[common].sum(axis=0) >= self.least**2 - 1e-9)
        if not len(likely):
            return 0.0, None
        lines = [words for line in text.split("\n") if (words := _words(line))]
        ends = np.cumsum([len(words) for words in lines])
        starts = np.r_[0, ends[:-1]]
        numbers = dict(self.vocabulary)
        words = np.array([numbers.setdefault(word, len(numbers)) for line in lines for word in line])
        weights = np.r_[self.weights, np.full(len(numbers) - len(self.weights), self.other)]
        squares = np.r_[0, np.cumsum(weights[words] ** 2)]
        found = (0.0, 0, None)
        for i in likely.tolist():
            vector = np.r_[self.vectors[:, i], np.zeros(len(weights) - len(self.weights))] * weights
            runs = [(starts, ends)]
            if self.sizes[i] <= HEADER_WORDS:
                last = np.minimum(np.searchsorted(ends, starts + self.sizes[i]), len(ends) - 1)
                runs += [(starts, ends[last]), (starts, ends[np.maximum(last - 1, np.arange(len(ends)))])]
            if whole:
                runs.append((np.array([0]), ends[-1:]))
            first, after = np.unique(np.concatenate([np.stack(run) for run in runs], axis=1), axis=1)
            sums = np.r_[0, np.cumsum(vector[words])]
            # Repeated words only lengthen a run's vector, so this is the most that its cosine can be.
            most = (sums[after] - sums[first]) / np.sqrt(squares[after] - squares[first]) + 1e-9
            for run in np.argsort(-most, kind="stable"):
                if most[run] < max(self.least, found[0]):
                    break
                own, counts = np.unique(words[first[run] : after[run]], return_counts=True)
                cosine = (vector[own] @ counts) / np.sqrt(((counts * weights[own]) ** 2).sum())
                if cosine >= self.least - 1e-9:
                    found = max(found, (round(float(cosine), 9), -int(first[run]), self.names[i]), key=lambda f: (f[:2], f[2] or ""))
        return found[0], found[2]


def scan_licences(files: DataFrame, known: list[tuple[str, str]] | None = None, least_cosine: float = 0.8) -> DataFrame:
    """For each row of files (path, text): path, licence, cosine, licence_from.

    licence_from is the path itself if the file has a notice, else the licence
    file that it inherits from; files without either have nulls. Of several
    notices in a file the likest counts, and of several licence files in a
    folder the first by name. Licence files may have any ending and case.

    `known` has licence names with their texts; by default these are NOTICES,
    HEADERS and full_texts(). Texts of more than HEADER_WORDS words are only found
    as the whole of a licence file. The expression of an SPDX line is returned as
    it is written, with cosine 1.

    A null text has no notice. Rows with a null path inherit nothing. Repeated
    rows get equal results.
    """
    known = [*NOTICES.items(), *HEADERS, *full_texts()] if known is None else known
    vocabulary = {word for _, text in known for word in _words(text)}
    matcher = files.sparkSession.sparkContext.broadcast(
        NoticeMatcher(known, *_notice_frequencies(files, vocabulary), least_cosine)
    )
    kind = pa.struct({"cosine": pa.float64(), "licence": pa.string()})

    @F.arrow_udf("struct<cosine: double, licence: string>")
    def match(texts: pa.Array, whole: pa.Array) -> pa.Array:
        rows = []
        for text, is_licence in zip(texts.to_pylist(), whole.to_pylist()):
            cosine, name = matcher.value.best(text or "", bool(is_licence))
            rows.append({"cosine": cosine if name else None, "licence": name})
        return pa.array(rows, kind)

    base = F.lower(F.regexp_extract("path", r"([^/.]*)[^/]*$", 1))
    rows = files.select("path", F.regexp_replace("path", r"/?[^/]*$", "").alias("folder"), "text", base.isin(LICENCE_FILES).alias("whole"))
    rows = rows.select("path", "folder", "whole", match("text", "whole").alias("own")).select("path", "folder", "whole", "own.*")
    sources = rows.where("whole and licence is not null").groupBy("folder").agg(
        F.min(F.struct("path", "licence", "cosine")).alias("source")
    )
    # Every folder above a folder, itself included; the empty one is above all.
    steps = F.split("folder", "/")
    above = F.transform(F.sequence(F.lit(0), F.size(steps)), lambda n: F.array_join(F.slice(steps, F.lit(1), n), "/"))
    folders = rows.where("folder is not null").select("folder").distinct()
    nearest = (
        folders.select("folder", F.explode(F.array_distinct(above)).alias("above"))
        .join(sources.withColumnRenamed("folder", "above"), "above")
        .groupBy("folder")
        .agg(F.max_by("source", F.length("above")).alias("source"))
    )
    has_own = F.col("licence").isNotNull()
    return rows.join(nearest, "folder", "left").select(
        "path",
        F.coalesce("licence", "source.licence").alias("licence"),
        F.coalesce("cosine", "source.cosine").alias("cosine"),
        F.when(has_own, F.col("path")).otherwise(F.col("source.path")).alias("licence_from"),
    )
